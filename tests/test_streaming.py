"""Tests that streaming jobs match the batch result regardless of input order, batching and restarts."""

from pathlib import Path
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from normwright import streaming
from normwright.sources.storage import Location
from normwright.streaming import sinks
from tests import sites_by_hand
from tests.sheets import BOQ_HEADERS, EXPORT_HEADERS, build_workbook
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    create_dataframe,
    collect_sorted_rows,
)

JOBS = {
    "stream_assignment_state": (streaming.AssignmentState, ["assignment_changes"], []),
    "stream_derived_units": (
        streaming.DerivedUnits,
        ["assignment_changes"],
        ["assignments", "boq_norms"],
    ),
    "stream_daily_earned_units": (
        streaming.DailyEarnedUnits,
        ["material_progress"],
        ["boq_norms"],
    ),
    "stream_progress_at_norm_in_force": (
        streaming.ProgressAtNormInForce,
        ["material_progress", "norm_revisions"],
        ["boq_norms"],
    ),
    "stream_material_overruns": (
        streaming.MaterialOverruns,
        ["material_progress"],
        ["assignments"],
    ),
    "stream_workbook_intake": (streaming.WorkbookIntake, ["workbook_files"], []),
}


def run_with_restart(spark, job_name: str, data_dir: str, work_dir: Path):
    """Run a job on three shuffled, overlapping batches, failing the second after its write but before its commit."""
    job_class, sources, static_tables = JOBS[job_name]
    inputs = [
        *(work_dir / source for source in sources),
        *(f"{data_dir}/{table}.parquet" for table in static_tables),
    ]

    class FailingJob(job_class):
        def apply(self, batch_df, batch_id):
            super().apply(batch_df, batch_id)
            raise ConnectionError("stopped for the test")

    def write_input_batch(batch_index: int) -> None:
        for source in sources:
            source_table = pq.read_table(f"{data_dir}/{source}.parquet")
            indices = Random(source).sample(range(len(source_table)), len(source_table))
            (work_dir / source).mkdir(exist_ok=True)
            pq.write_table(
                source_table.take(indices[batch_index::3] + indices[:5]),
                work_dir / source / f"{batch_index}.parquet",
            )

    write_input_batch(0)
    job_class(spark, *inputs, output=work_dir / "out").catch_up()
    write_input_batch(1)
    with pytest.raises(StreamingQueryException, match="stopped for the test"):
        FailingJob(spark, *inputs, output=work_dir / "out").catch_up()
    write_input_batch(2)
    job = job_class(spark, *inputs, output=work_dir / "out", files_per_batch=1)
    job.catch_up()
    return job


@pytest.mark.parametrize(
    "name",
    [
        "stream_assignment_state",
        "stream_derived_units",
        "stream_progress_at_norm_in_force",
        "stream_material_overruns",
    ],
)
def test_restart_does_not_lose_or_duplicate_rows(spark, awkward, tmp_path, name):
    assert_matches_sql(
        run_with_restart(spark, name, awkward, tmp_path).result(), name, awkward
    )


def test_earned_units_and_rejected_reports_are_recorded_exactly_once(
    spark, awkward, tmp_path
):
    job = run_with_restart(spark, "stream_daily_earned_units", awkward, tmp_path)
    assert_matches_sql(job.result(), "stream_daily_earned_units", awkward)
    rejected = collect_sorted_rows(job.rejected.read(), "report_id", "reason")
    assert len(rejected) == len(dict(rejected))
    assert {reason for _, reason in rejected} == {"unparseable_qty", "no_norm"}


def test_workbook_ingestion_is_independent_of_arrival_order(spark, awkward, tmp_path):
    job = run_with_restart(spark, "stream_workbook_intake", awkward, tmp_path)
    assert_same_rows(
        collect_sorted_rows(job.result()),
        sites_by_hand.stream_workbook_intake(sites_by_hand.load_sites(awkward)),
    )
    ignored = collect_sorted_rows(job.ignored(), "path", "reason")
    assert len(ignored) == len(dict(ignored))
    assert dict(ignored)["broken/after.xlsx"] == "unreadable: the file is empty"


def test_directory_source_handles_modified_empty_and_superseded_files(spark, tmp_path):
    site_dir = tmp_path / "sites" / "north 1"
    site_dir.mkdir(parents=True)
    job = streaming.WorkbookIntake(
        spark, site_dir.parent, loose_files=True, output=tmp_path / "out"
    )
    assert job.result().isEmpty()

    (site_dir / "boq.xlsx").write_bytes(
        build_workbook(BOQ_HEADERS, ["B1", "E1", "Nonlabor", 2])
    )
    (site_dir / "assignments.xlsx").write_bytes(
        build_workbook(EXPORT_HEADERS, ["T1", "M1", "Material", "B1", 3, 2, 1])
    )
    assert collect_sorted_rows(job.catch_up()) == [
        ("north 1", "E1", "north 1/assignments.xlsx", 6, 4, 2)
    ]
    (site_dir / "boq.xlsx").write_bytes(
        build_workbook(BOQ_HEADERS, ["B1", "E1", "Nonlabor", 10])
    )
    (site_dir / "after.xlsx").touch()
    assert collect_sorted_rows(job.catch_up()) == [
        ("north 1", "E1", "north 1/assignments.xlsx", 30, 20, 10)
    ]
    assert collect_sorted_rows(job.ignored(), "path", "reason") == [
        ("north 1/after.xlsx", "unreadable: the file is empty")
    ]
    (site_dir / "after.xlsx").write_bytes(build_workbook(EXPORT_HEADERS))
    assert job.catch_up().isEmpty()


def test_keyed_table_upserts_deletes_and_compacts(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(sinks, "COMPACT_AFTER", 2)
    schema, rng, expected = "key string, value int", Random(8), {}
    table = sinks.KeyedTable(
        spark, str(tmp_path), schema, ["key"], ["key"], partitions=2
    )
    for batch_id in range(6):
        batch = {
            key: rng.sample(range(9), rng.randint(0, 2))
            for key in rng.sample(["a", "b", "", None], 3)
        }
        batch_df = create_dataframe(
            spark,
            schema,
            [(key, value) for key, values in batch.items() for value in values],
        )
        for _ in range(2 if batch_id == 2 else 1):
            table.upsert(
                batch_id,
                batch_df,
                touched=create_dataframe(spark, "key string", zip(batch)),
            )
        expected |= batch
        assert_same_rows(
            collect_sorted_rows(table.read()),
            [(key, value) for key, values in expected.items() for value in values],
        )
    assert len({Path(file).parent for file in table.read().inputFiles()}) <= 4


def test_small_batch_reads_and_rewrites_only_its_partition_after_forty_batches(
    spark, tmp_path, monkeypatch
):
    def get_partition_names(files) -> set[str]:
        return {Path(file).parent.name for file in files}

    table = sinks.KeyedTable(
        spark, str(tmp_path), "key bigint, value int", ["key"], ["key"], partitions=16
    )
    table.upsert(0, spark.range(200).selectExpr("id AS key", "0 AS value"))
    single_key_df = spark.range(7, 8, numPartitions=1).toDF("key")
    # Batches must not list the table's directories, because their number keeps growing.
    monkeypatch.delattr(Location, "names")
    for batch_id in range(1, 40):
        table.upsert(batch_id, single_key_df.selectExpr("key", f"{batch_id} AS value"))
    assert collect_sorted_rows(table.read(before=40)) == [
        (key, 39 * (key == 7)) for key in range(200)
    ]

    matched_df = table.matching(single_key_df, before=40)
    assert collect_sorted_rows(matched_df) == [(7, 39)]
    assert len(matched_df.inputFiles()) == 40 // sinks.COMPACT_AFTER
    incremental_files = [
        file
        for folder in sorted(tmp_path.iterdir())[1:]
        for file in folder.rglob("*.parquet")
    ]
    assert (
        get_partition_names(incremental_files)
        == get_partition_names(matched_df.inputFiles())
        and len(get_partition_names(incremental_files)) == 1
    )
