"""Tests for writing DataFrames to workbooks and reading them back."""

from datetime import date, datetime
from math import inf
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from normwright.errors import InvalidRowsError
from normwright.sources import files
from normwright.sources.files import TaskFolder
from normwright.sources.storage import Location
from normwright.sources.tables import generate_run_id
from normwright.sources.workbooks import (
    read_written_sheets,
    read_workbooks,
    write_workbooks,
)
from tests.sheets import parse_first_sheet, build_workbook
from tests.support import create_arrow_table, create_dataframe, collect_sorted_rows


def list_files_recursively(folder) -> list[str]:
    return sorted(
        str(path.relative_to(folder)) for path in folder.rglob("*") if path.is_file()
    )


def test_typed_values_round_trip_exactly(spark, tmp_path):
    schema = "id bigint, `BOQ Item No.` string, qty double, ok boolean, start timestamp_ntz, day date"
    rows = [
        (
            1,
            "1.10",
            0.1 + 0.2,
            True,
            datetime(2025, 3, 3, 8, 0, 1, 500000),
            date(1999, 12, 31),
        ),
        (2, "101.0", -inf, False, None, None),
        (2**62 + 1, " 足場\t", 1e-300, None, None, None),
    ]
    assert (
        write_workbooks(
            create_dataframe(spark, schema, rows), tmp_path / "out", order_by=["id"]
        )
        == 1
    )
    result_df = read_workbooks(spark, tmp_path / "out/table.xlsx", schema)
    assert collect_sorted_rows(result_df.drop("path", "sheet_row", "row_id")) == rows


def test_large_tables_split_in_order_and_rerun_removes_stale_files(
    spark, as_if_huge, tmp_path
):
    rows = [
        (row_id, "../a" if row_id < 25 else None, f"row {row_id}")
        for row_id in range(27)
    ]
    df = create_dataframe(spark, "row_id int, site string, text string", rows[::-1])
    output = tmp_path / "out"

    write_workbooks(df, output, ["site"], columns=["text"], rows_per_workbook=10)
    part_files = [
        f"site=..%2Fa/table{suffix}.xlsx" for suffix in ("", "_000002", "_000003")
    ]
    assert list_files_recursively(output) == ["site/table.xlsx", *part_files]
    sheets = [
        parse_first_sheet((output / part_file).read_bytes()) for part_file in part_files
    ]
    assert sheets == [
        [["text"], *([text] for _, _, text in rows[:25][start : start + 10])]
        for start in (0, 10, 20)
    ]

    write_workbooks(df.limit(0), output)
    assert list_files_recursively(output) == ["table.xlsx"]
    assert parse_first_sheet((output / "table.xlsx").read_bytes()) == [
        ["row_id", "site", "text"]
    ]


def test_different_schemas_are_merged_by_header_name(spark, tmp_path):
    (tmp_path / "b.xlsx").write_bytes(
        build_workbook(["qty", "zone", "item"], [5, "north", 101.0])
    )
    (tmp_path / "a.xlsx").write_bytes(
        build_workbook(["item", "qty"], ["1.10", "tbd"], [], ["2"])
    )
    (tmp_path / "~$a.xlsx").write_bytes(b"lock")
    (backup_dir := tmp_path / f"site/.{generate_run_id()}.old").mkdir(parents=True)
    (backup_dir / "a.xlsx").write_bytes(build_workbook(["item"], ["archived"]))
    assert collect_sorted_rows(
        read_workbooks(spark, tmp_path),
        "row_id",
        "path",
        "sheet_row",
        "item",
        "qty",
        "zone",
    ) == [
        (1, "a.xlsx", 2, "1.10", "tbd", None),
        (2, "a.xlsx", 3, None, None, None),
        (3, "a.xlsx", 4, "2", None, None),
        (4, "b.xlsx", 2, "101", "5", "north"),
    ]


def test_conflicting_headers_get_unique_column_names(spark, tmp_path):
    (tmp_path / "a.xlsx").write_bytes(
        build_workbook(["Name", "name", "cells", "row_id"], ["a", "b", "c", 7])
    )
    result_df = read_workbooks(spark, tmp_path)
    assert result_df.columns == [
        "path",
        "sheet_row",
        "row_id",
        "Name",
        "name_",
        "cells",
        "row_id_",
    ]
    assert collect_sorted_rows(result_df) == [("a.xlsx", 2, 1, "a", "b", "c", "7")]


def test_unreadable_workbook_raises_unless_skipped(spark, tmp_path):
    (tmp_path / "empty.xlsx").touch()
    with pytest.raises(InvalidRowsError, match="empty.xlsx"):
        read_workbooks(spark, tmp_path, "item string")
    assert read_workbooks(
        spark, tmp_path, "item string", skip_unreadable=True
    ).isEmpty()


def test_failed_write_does_not_publish_partial_file(spark, tmp_path):
    (tmp_path / "site.xlsx").write_bytes(b"old")
    with pytest.raises(ConnectionError), TaskFolder(Location(spark, tmp_path)).create(
        "site.xlsx"
    ) as stream:
        stream.write(b"half")
        raise ConnectionError
    assert [path.read_bytes() for path in tmp_path.rglob("*.xlsx")] == [b"old"]


def test_retried_task_does_not_overwrite_backup(spark, tmp_path):
    folder = TaskFolder(Location(spark, tmp_path))
    for content in (b"original", b"first attempt"):
        (tmp_path / "site.xlsx").write_bytes(content)
        folder.back_up("site.xlsx")
    assert [path.read_bytes() for path in tmp_path.glob(".*.old/site.xlsx")] == [
        b"original"
    ]


@pytest.mark.parametrize(
    "path", ["../outside.xlsx", "a/../../outside.xlsx", "/outside.xlsx"]
)
def test_rejects_path_traversal(spark, tmp_path, path):
    with pytest.raises(ValueError, match="leads out"):
        TaskFolder(Location(spark, tmp_path)).locate(path)


def test_file_listing_runs_in_parallel_and_skips_only_internal_paths(
    spark, tmp_path, monkeypatch
):
    expected_paths = [
        ".north/a",
        "x/_reports/a",
        "top",
        *(f"one/site {number}/deep/a" for number in range(40)),
    ]
    for path in [*expected_paths, "_reports/a", f"x/.table.{generate_run_id()}.new/a"]:
        (tmp_path / path).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / path).touch()
    monkeypatch.setattr(files, "FOLDERS_PER_TASK", 5)
    _, files_df = files.list_files(spark, tmp_path)
    assert collect_sorted_rows(files_df, "path") == sorted(zip(expected_paths))
    # Each listing task writes one output file.
    assert len(files_df.inputFiles()) >= 8


def test_read_written_sheets_plan_has_one_map_in_arrow_and_no_content_column(
    spark, tmp_path, capsys
):
    rows = [(1, "north"), (2, "south")]
    write_workbooks(
        create_dataframe(spark, "row_id int, site string", rows),
        tmp_path / "out",
        ["site"],
    )
    result_df = read_written_sheets(
        spark, tmp_path / "out", "table", "row_id int, site string"
    )
    result_df.explain()
    plan = capsys.readouterr().out
    assert plan.count("MapInArrow") == 1 and "content#" not in plan
    assert collect_sorted_rows(result_df, "row_id", "site") == rows


def test_resolve_files_limits_bytes_per_partition(spark, tmp_path):
    # The file contents are synthetic random bytes.
    file_rows = [
        (f"site {number}/boq.xlsx", Random(number).randbytes(16 << 10))
        for number in range(3000)
    ]
    pq.write_table(
        create_arrow_table("path string, content binary", file_rows),
        tmp_path / "files.parquet",
    )
    files_df = files.resolve_files(
        spark, spark.read.parquet(str(tmp_path / "files.parquet"))
    )
    partition_sizes = [
        size
        for _, size in collect_sorted_rows(
            files_df.groupBy(F.spark_partition_id()).agg(F.sum(F.length("content")))
        )
    ]
    assert sum(partition_sizes) == 3000 * (16 << 10) and max(partition_sizes) < 4 << 20
