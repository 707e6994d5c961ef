"""Tests for safe table replacement and the shared scratch directory for intermediate results."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import SparkRuntimeException

from normwright.errors import InputError
from normwright.sources.scratch import materialize, scratch_scope, get_shared_folder
from normwright.sources.storage import Location
from normwright.sources.tables import read_table, replace_table, require_disjoint_paths
from tests.support import collect_sorted_rows


@pytest.fixture
def table(spark, tmp_path) -> Path:
    spark.range(3).write.parquet(str(tmp_path / "table"))
    return tmp_path / "table"


def mock_publish_failure(monkeypatch, error_type: type[BaseException]) -> None:
    original_rename = Location.rename

    def failing_rename(source, target):
        if source.name.endswith(".new"):
            raise error_type
        original_rename(source, target)

    monkeypatch.setattr(Location, "rename", failing_rename)


def test_replace_table_can_overwrite_its_source_and_keeps_backup(spark, table):
    replaced_df = replace_table(
        read_table(spark, table).selectExpr("id * 10 AS id"), table
    )
    assert (
        collect_sorted_rows(replaced_df)
        == collect_sorted_rows(read_table(spark, table))
        == [(0,), (10,), (20,)]
    )
    (backup_dir,) = table.parent.glob(".table.*")
    assert collect_sorted_rows(spark.read.parquet(str(backup_dir))) == [
        (0,),
        (1,),
        (2,),
    ]


def test_failed_write_preserves_table_and_removes_staging_files(spark, table):
    with pytest.raises(SparkRuntimeException):
        replace_table(
            read_table(spark, table).selectExpr(
                "if(id = 2, raise_error('no'), id) AS id"
            ),
            table,
        )
    assert list(table.parent.iterdir()) == [table]
    assert read_table(spark, table).count() == 3


def test_failed_rename_rolls_back_to_original_table(spark, table, monkeypatch):
    mock_publish_failure(monkeypatch, OSError)
    with pytest.raises(OSError):
        replace_table(spark.range(1), table)
    assert spark.read.parquet(str(table)).count() == 3


def test_next_read_completes_replacement_interrupted_between_renames(
    spark, table, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(SystemExit):
        mock_publish_failure(patch, SystemExit)
        replace_table(spark.range(1), table)
    assert not table.exists()
    assert read_table(spark, table).count() == 1


def test_replace_table_supports_csv(spark, tmp_path):
    replace_table(spark.range(2), tmp_path / "table", "csv")
    assert collect_sorted_rows(read_table(spark, tmp_path / "table", "csv"), "id") == [
        ("0",),
        ("1",),
    ]


@pytest.mark.parametrize("output", ["table", "table/inside", ".", "other/../table"])
def test_rejects_overlapping_input_and_output_paths(spark, tmp_path, output):
    require_disjoint_paths(spark, [tmp_path / "table2"], [tmp_path / "table"])
    with pytest.raises(InputError):
        require_disjoint_paths(spark, [tmp_path / output], [tmp_path / "table"])


def test_materialize_uses_checkpoint_dir_and_cleans_up_on_scope_exit(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    outer_df = materialize(spark.range(2))
    paths_before = set(checkpoint_dir.iterdir())
    with scratch_scope(spark):
        assert all(
            str(checkpoint_dir) in path
            for path in materialize(spark.range(2)).inputFiles()
        )
    assert set(checkpoint_dir.iterdir()) == paths_before
    assert outer_df.count() == 2


def test_cluster_requires_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(InputError, match="spark.checkpoint.dir"):
        get_shared_folder(cluster_session)
