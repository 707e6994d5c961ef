"""Test the outputs, input validation and idempotency of jobs that run on stored tables."""

from datetime import datetime
from pathlib import Path
from unittest.mock import Mock

import pyarrow.parquet as pq
import pytest

from normwright.cli import JOBS, STREAMS, main
from normwright.columns import QUANTITY_COLUMNS
from normwright.errors import InputError, InvalidRowsError
from normwright.jobs import cycle, reconcile, schedules, upkeep
from normwright.plans.versions import snapshot_changes
from normwright.queries.data_folder import get_table_paths, create_working_copy
from normwright.sources.tables import read_table
from normwright.streaming.job import (
    CHANGE_FEED_SCHEMA,
    REPORT_FEED_SCHEMA,
    REVISION_FEED_SCHEMA,
)
from tests.support import create_arrow_table, assert_matches_sql, collect_sorted_rows
from tests.worked_example import (
    ASSIGNMENT_SCHEMA,
    ASSIGNMENTS,
    INVALID_TYPE_NORM,
    NORM_SCHEMA,
    NORMS,
    DUPLICATE_NORM,
)

MONDAY = datetime(2025, 3, 3)
TUESDAY = datetime(2025, 3, 4)


@pytest.fixture
def store(tmp_path):
    def write_table(name: str, schema: str, rows) -> Path:
        (tmp_path / name).mkdir()
        pq.write_table(
            create_arrow_table(schema, rows), tmp_path / name / "rows.parquet"
        )
        return tmp_path / name

    return write_table


@pytest.fixture
def assignments(spark, store) -> Path:
    return store("assignments", ASSIGNMENT_SCHEMA, ASSIGNMENTS)


@pytest.fixture
def norms(spark, store) -> Path:
    return store("norms", NORM_SCHEMA, [*NORMS, DUPLICATE_NORM, INVALID_TYPE_NORM])


def test_recalculation_overwrites_input_and_reports_rejected_projects(
    spark, assignments, norms, tmp_path
):
    with pytest.raises(InvalidRowsError, match="P1"):
        schedules.recalculate_equipment(
            spark, assignments, norms, tmp_path / "refusals", strict=True
        )
    columns = read_table(spark, assignments).columns

    first_run_rows = collect_sorted_rows(
        schedules.recalculate_equipment(
            spark, assignments, norms, tmp_path / "refusals"
        )
    )
    assert read_table(spark, assignments).columns == [*columns, "refused"]
    rejected_df = read_table(spark, tmp_path / "refusals")
    assert collect_sorted_rows(
        rejected_df, "proj_id", "boq_item", "resource_id", "norm_rows"
    ) == [("P1", "B1", "E1", 2)]
    assert (
        collect_sorted_rows(
            schedules.recalculate_equipment(
                spark, assignments, norms, tmp_path / "refusals"
            )
        )
        == first_run_rows
    )


def test_generation_quarantines_invalid_norms_or_fails_fast_in_strict_mode(
    spark, assignments, norms, tmp_path
):
    output_paths = tmp_path / "result", tmp_path / "rejected"
    with pytest.raises(InvalidRowsError):
        schedules.generate_resources(
            spark, assignments, norms, *output_paths, strict=True
        )
    assert not any(path.exists() for path in output_paths)

    assert (
        schedules.generate_resources(spark, assignments, norms, *output_paths).count()
        == 25
    )
    assert collect_sorted_rows(
        read_table(spark, output_paths[1]), "resource_id", "resource_type"
    ) == [("E7", "Non-Labor")]
    with pytest.raises(InputError, match="overlaps"):
        schedules.generate_equipment(spark, assignments, norms, assignments)


def test_snapshot_diff_writes_all_tables_when_no_rows_match(
    spark, assignments, store, tmp_path
):
    after_path = store(
        "after", "task_id string, rsrc_id string, note string", [("T9", "E1", "new")]
    )
    result = schedules.snapshot_diff(spark, assignments, after_path, tmp_path / "diff")
    assert result.counts == {"removed": 8, "added": 1, "common": 0}
    assert {
        path.name: read_table(spark, path).count()
        for path in (tmp_path / "diff").iterdir()
    } == result.counts
    assert (
        read_table(spark, tmp_path / "diff/removed").columns
        == read_table(spark, assignments).columns
    )
    assert collect_sorted_rows(read_table(spark, tmp_path / "diff/added")) == [
        ("T9", "E1", "new")
    ]


def test_merge_reports_action_counts_and_is_idempotent(spark, assignments, store):
    def make_change(change_id, changed_at, row_id, delete_flag=None):
        return {
            "change_id": change_id,
            "changed_at": changed_at,
            "row_id": row_id,
            "delete_record_flag": delete_flag,
        }

    delete_and_restore = [
        make_change(2, MONDAY, 3, "d"),
        make_change(1, TUESDAY, 3),
        make_change(1, TUESDAY, 3),
    ]
    other_changes = [
        make_change(3, MONDAY, 4, " D"),
        make_change(4, MONDAY, 77),
        make_change(5, MONDAY, 88, "d"),
    ]
    changes_path = store(
        "changes", CHANGE_FEED_SCHEMA, delete_and_restore + other_changes
    )

    result = upkeep.merge_assignment_changes(spark, assignments, changes_path)
    assert result.counts == {"inserted": 1, "updated": 1, "deleted": 1}
    upserted_rows = collect_sorted_rows(
        result.table.filter("change_id IS NOT NULL"),
        "row_id",
        "task_id",
        "TASK__status_code",
    )
    assert upserted_rows == [(3, None, "Completed"), (77, None, None)]
    first_run_rows = collect_sorted_rows(result.table)
    assert (
        collect_sorted_rows(
            upkeep.merge_assignment_changes(spark, assignments, changes_path).table
        )
        == first_run_rows
    )


def test_late_arriving_revision_does_not_overwrite_newer_rate(
    spark, norms, store, tmp_path
):
    invalid_row = (3, TUESDAY, TUESDAY, "B2", "E2", "machine", "9")
    newer_path = store(
        "newer",
        REVISION_FEED_SCHEMA,
        [(1, TUESDAY, TUESDAY, "B1", "E1", "Nonlabor", "7"), invalid_row, invalid_row],
    )
    older_path = store(
        "older",
        REVISION_FEED_SCHEMA,
        [(2, MONDAY, TUESDAY, "B1", "E1", "Nonlabor", "6"), invalid_row],
    )
    for feed_path in (newer_path, older_path):
        current_df = upkeep.upsert_norm_revisions(
            spark, norms, feed_path, tmp_path / "current", tmp_path / "rejected"
        )
        rates = collect_sorted_rows(current_df, "resource_id", "norm", "action")
        assert rates == [("E1", 7, "updated"), ("E2", 4, "kept"), ("L1", 2, "kept")]
    assert collect_sorted_rows(
        read_table(spark, tmp_path / "rejected"), "row_id", "revision_id"
    ) == [(None, 3), (5, None)]


@pytest.mark.parametrize("table", [".", "rows.parquet"], ids=["folder", "single file"])
def test_missing_resources_are_appended_once_with_new_ids(
    spark, assignments, norms, table
):
    added_df = upkeep.generate_missing_resources(spark, assignments / table, norms)
    assert collect_sorted_rows(added_df) == [
        ("T1", "B1", "L1", "Labor", "P1", "In Progress", 240, 80, 160)
    ]
    assert upkeep.generate_missing_resources(
        spark, assignments / table, norms
    ).isEmpty()
    assert collect_sorted_rows(read_table(spark, assignments / table), "row_id") == [
        (row_id,) for row_id in range(1, 10)
    ]


def test_reloading_snapshot_overwrites_only_its_partition(
    spark, assignments, store, tmp_path
):
    history_path = tmp_path / "history"
    wider_path = store(
        "wider", f"{ASSIGNMENT_SCHEMA}, note string", [(*ASSIGNMENTS[0], "new")]
    )
    for export_path, name in (
        (assignments, "2025-03-03"),
        (assignments, "März/2"),
        (wider_path, "März/2"),
    ):
        upkeep.stack_snapshot(spark, export_path, name, history_path)
    expected = [("2025-03-03", None)] * 8 + [("März/2", "new")]
    assert (
        collect_sorted_rows(
            upkeep.read_snapshots(spark, history_path), "snapshot_name", "note"
        )
        == expected
    )
    assert (
        collect_sorted_rows(
            spark.read.parquet(str(history_path), mergeSchema=True),
            "snapshot_name",
            "note",
        )
        == expected
    )


def test_interrupted_update_cycle_reuses_completed_stages(
    spark, awkward, tmp_path, monkeypatch
):
    def interrupt(*_):
        raise SystemExit

    input_paths = get_table_paths(
        awkward, "assignments", "assignment_changes", "boq_norms", "norm_revisions"
    )
    with monkeypatch.context() as patch, pytest.raises(SystemExit):
        patch.setattr(cycle, "only_after", interrupt)
        cycle.update_cycle(spark, *input_paths, tmp_path)
    completed_files = set(tmp_path.glob("*/*.parquet"))

    assert_matches_sql(
        cycle.update_cycle(spark, *input_paths, tmp_path), "update_cycle", awkward
    )
    assert completed_files < set(tmp_path.glob("[!.]*/*.parquet"))
    ids = collect_sorted_rows(read_table(spark, tmp_path / "assignments"), "row_id")
    assert len(ids) == len(set(ids))


def test_update_cycle_diffs_only_affected_rows(
    spark, awkward, as_if_huge, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        cycle, "only_before", only_before_spy := Mock(wraps=cycle.only_before)
    )
    monkeypatch.setattr(
        cycle, "only_after", only_after_spy := Mock(wraps=cycle.only_after)
    )
    input_paths = get_table_paths(
        awkward, "assignments", "assignment_changes", "boq_norms", "norm_revisions"
    )
    assert_matches_sql(
        cycle.update_cycle(spark, *input_paths, tmp_path), "update_cycle", awkward
    )

    existing_ids, changed_ids = (
        set(collect_sorted_rows(read_table(spark, path), "row_id"))
        for path in input_paths[:2]
    )
    compared_ids = collect_sorted_rows(
        only_before_spy.call_args.args[0], "row_id"
    ) + collect_sorted_rows(only_after_spy.call_args.args[1], "row_id")
    assert (
        len((existing_ids - changed_ids).intersection(compared_ids))
        < len(existing_ids) / 100
    )


def test_merge_preserves_existing_action_column(spark, store):
    table_path = store(
        "own",
        f"{ASSIGNMENT_SCHEMA}, action string",
        [(*row, "deleted") for row in ASSIGNMENTS],
    )
    result = upkeep.merge_assignment_changes(
        spark, table_path, store("none", CHANGE_FEED_SCHEMA, [])
    )
    assert collect_sorted_rows(result.table, "action") == [("deleted",)] * len(
        ASSIGNMENTS
    )


def test_history_table_merges_snapshot_schemas(spark, awkward, tmp_path):
    for name, export_path in zip(
        ["before", "after"],
        get_table_paths(awkward, "assignments", "assignments_revised"),
    ):
        upkeep.stack_snapshot(spark, export_path, name, tmp_path / "history")
    assert len(read_table(spark, tmp_path / "history").columns) == 22


def test_reports_are_posted_exactly_once_after_interruption(
    spark, assignments, norms, store, tmp_path, monkeypatch
):
    reports = [(1, "T1", "12"), (1, "T1", "12"), (2, "T1", "junk"), (3, "T2", "5")]
    rows = [
        (report_id, MONDAY, MONDAY, "P1", task, "B1", qty)
        for report_id, task, qty in reports
    ]
    job_args = (
        spark,
        assignments,
        store("reports", REPORT_FEED_SCHEMA, rows),
        norms,
        tmp_path / "ledger",
    )
    with monkeypatch.context() as patch:
        patch.setattr(reconcile, "_book_receipt", lambda *_: None)
        first_run_rows = collect_sorted_rows(
            reconcile.post_site_progress(*job_args), "row_id", *QUANTITY_COLUMNS
        )
    assert first_run_rows[:5] == [
        (1, 100, 50, 50),
        (2, 20, 2, 18),
        (3, 7, 52, 68),
        (4, 5, 0, 0),
        (5, 3, 3, 3),
    ]
    assert (
        collect_sorted_rows(
            reconcile.post_site_progress(*job_args), "row_id", *QUANTITY_COLUMNS
        )
        == first_run_rows
    )
    assert collect_sorted_rows(read_table(spark, tmp_path / "ledger/posted")) == [(1,)]
    rejected_df = read_table(spark, tmp_path / "ledger/rejected")
    assert collect_sorted_rows(rejected_df, "report_id", "reason") == [
        (2, "unparseable_qty"),
        (3, "no_material"),
    ]


def test_merging_change_feed_reproduces_later_snapshot(spark, awkward, tmp_path):
    before_path = create_working_copy(spark, awkward, "assignments")
    after_path = f"{awkward}/assignments_revised.parquet"
    counts = reconcile.snapshot_change_feed(
        spark, before_path, after_path, tmp_path / "feed"
    ).counts
    result = upkeep.merge_assignment_changes(spark, before_path, tmp_path / "feed")
    assert (
        counts.pop("unchanged") + counts["updated"] + counts["inserted"]
        == read_table(spark, after_path).count()
    )
    assert result.counts == counts
    assert snapshot_changes(result.table, read_table(spark, after_path)).isEmpty()


def test_merge_conflict_is_quarantined_with_all_three_versions(spark, store, tmp_path):
    base_rows = ASSIGNMENTS[2:4]
    changed_values = ("P1", "T1", "E1", "Nonlabor", "B1", "8", "7", "7", None)
    changes_path = store(
        "changes", CHANGE_FEED_SCHEMA, [(1, MONDAY, MONDAY, 3, *changed_values)]
    )
    revised_path = store(
        "revised",
        ASSIGNMENT_SCHEMA,
        [(*base_rows[0][:7], "9", "7", "7"), ASSIGNMENTS[4]],
    )
    reconcile.merge_concurrent_edits(
        spark,
        store("base", ASSIGNMENT_SCHEMA, base_rows),
        changes_path,
        revised_path,
        tmp_path / "out",
    )
    assert collect_sorted_rows(read_table(spark, tmp_path / "out/merged")) == [
        ("P1", "T2", "B1", "E1", "revised", 3, 3, 3)
    ]
    conflicts_df = read_table(spark, tmp_path / "out/conflicts")
    assert collect_sorted_rows(conflicts_df) == [
        ("P1", "T1", "B1", "E1", 7, 7, 7, 8, 7, 7, 9, 7, 7)
    ]


def test_stage_cache_is_invalidated_when_input_changes(spark, assignments, tmp_path):
    def run_stage(num_rows: int) -> int:
        return (
            cycle.StageCache(spark, tmp_path / "run", [assignments])
            .table("stage", lambda: spark.range(num_rows))
            .count()
        )

    assert (run_stage(1), run_stage(2)) == (1, 1)
    pq.write_table(
        create_arrow_table(ASSIGNMENT_SCHEMA, []), assignments / "more.parquet"
    )
    assert run_stage(3) == 3


def test_cli_runs_job_and_reports_invalid_input(
    spark, assignments, norms, tmp_path, capsys
):
    report_args = [
        "equipment-report",
        "--assignments",
        str(assignments),
        "--output",
        str(tmp_path / "report"),
        "--norms",
    ]
    assert [main([*report_args, str(norms)]) for _ in range(2)] == [0, 0]
    assert read_table(spark, tmp_path / "report").count() == 9
    assert main([*report_args, str(assignments)]) == 2
    assert (
        "boq_norms lacks required columns: boq_item, resource_id, norm"
        in capsys.readouterr().err
    )
    assert main([*report_args, str(tmp_path / "nowhere")]) == 2


def test_cli_writes_query_result(spark, awkward, tmp_path, capsys):
    assert (
        main(
            [
                "query",
                "--name",
                "diff_counts",
                "--data-dir",
                awkward,
                "--output",
                str(tmp_path / "counts"),
            ]
        )
        == 0
    )
    assert read_table(spark, tmp_path / "counts").count() == 3
    assert main(["list"]) == 0
    assert "diff_counts" in capsys.readouterr().out


@pytest.mark.parametrize("command", [*JOBS, *STREAMS])
def test_cli_prints_help_for_every_command(command, capsys):
    with pytest.raises(SystemExit, match="0"):
        main([command, "--help"])
    assert f"usage: normwright {command}" in capsys.readouterr().out
