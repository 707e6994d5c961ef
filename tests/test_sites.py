"""Tests for the workbook jobs: results against a brute-force reference, output files and reports."""

from pathlib import Path

import pytest

from normwright.errors import InputError
from normwright.jobs import sites
from normwright.queries.catalog import all_queries
from normwright.sources.files import FILE_SCHEMA
from normwright.sources.tables import read_table
from tests import sites_by_hand
from tests.sheets import (
    BOQ_HEADERS,
    EXPORT_HEADERS,
    build_edge_case_sites,
    parse_first_sheet,
    build_workbook,
)
from tests.support import assert_same_rows, create_dataframe, collect_sorted_rows

SITE = "region a/site%1"
HEADERS = [*EXPORT_HEADERS, "target_cost", "zone", "zone", None]


@pytest.fixture
def delivered(tmp_path) -> Path:
    for path, content in build_edge_case_sites().items():
        (tmp_path / "sites ü" / path).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "sites ü" / path).write_bytes(content)
    return tmp_path / "sites ü"


def read_first_sheet(path: Path) -> list[list]:
    return parse_first_sheet(path.read_bytes())


def read_workbook_files(folder: Path) -> dict[str, bytes]:
    contents_by_path = {
        str(path.relative_to(folder)): path.read_bytes()
        for path in folder.rglob("*.xlsx")
    }
    return {
        path: content
        for path, content in contents_by_path.items()
        if not path.startswith(".")
    }


@pytest.mark.parametrize(
    "name", [name for name in all_queries() if hasattr(sites_by_hand, name)]
)
def test_query_matches_per_folder_reference(spark, awkward, name):
    expected = list(getattr(sites_by_hand, name)(sites_by_hand.load_sites(awkward)))
    assert expected
    assert_same_rows(collect_sorted_rows(all_queries()[name](spark, awkward)), expected)


def test_report_includes_all_columns_from_both_workbooks(spark, delivered, tmp_path):
    run = sites.workbook_equipment_report(spark, delivered, tmp_path / "out")
    headers, *rows = read_first_sheet(tmp_path / "out" / SITE / "equipment_report.xlsx")
    assert list(zip(headers, rows[2])) == [
        ("Activity ID", "T1"),
        ("Resource ID", "E1"),
        ("Resource Type", "nonlabor"),
        ("BOQ Item No.", "101"),
        ("Budgeted Units", 7),
        ("Actual Units", 7),
        ("Remaining Units", 7),
        ("TASK__status_code", " In Progress"),
        ("target_cost", "unpriced"),
        ("zone", "1.10"),
        ("zone", None),
        (None, "beyond the headers"),
        ("Budgeted Units_MAT", 100),
        ("Actual Units_MAT", 40),
        ("Remaining Units_MAT", 60),
        ("Resource Type_boq", "nonlabor"),
        ("Qty/Unit (Norms)", 0.5),
        ("zone_boq", "deep"),
        ("Calc Budgeted Units", 50),
        ("Calc Actual Units", 20),
        ("Calc Remaining Units", 30),
        ("CALC_OK", True),
    ]
    reasons = dict(
        collect_sorted_rows(read_table(spark, tmp_path / "out/_reports/refused"))
    )
    assert reasons.pop("strays") == "assignments.xlsx: absent; boq.xlsx: absent"
    assert reasons["broken"].startswith("assignments.xlsx: unreadable")
    assert reasons.pop("broken").endswith(
        "boq.xlsx: missing headers: BOQ Item No., Resource ID"
    )
    assert (reasons, run.written) == ({}, 5)


def test_rerun_writes_only_missing_or_stale_outputs(spark, delivered, tmp_path):
    output = tmp_path / "out"
    sites.workbook_generate_equipment(spark, delivered, output)
    original_mtime = (output / SITE / "equipment_import.xlsx").stat().st_mtime_ns

    (output / "headers only/equipment_import.xlsx").unlink()
    (delivered / "mistyped/boq.xlsx").write_bytes(build_workbook(BOQ_HEADERS))
    (delivered / "_répété/boq.xlsx").write_bytes(b"")
    (output / "departed").mkdir()
    (output / "departed/equipment_import.xlsx").write_bytes(
        build_workbook(EXPORT_HEADERS)
    )
    assert sites.workbook_generate_equipment(spark, delivered, output).written == 2

    assert (
        output / SITE / "equipment_import.xlsx"
    ).stat().st_mtime_ns == original_mtime
    assert read_first_sheet(output / "headers only/equipment_import.xlsx") == [
        EXPORT_HEADERS
    ]
    assert len(read_first_sheet(output / "mistyped/equipment_import.xlsx")) == 9
    assert (
        not {"_répété/equipment_import.xlsx", "departed/equipment_import.xlsx"}
        & read_workbook_files(output).keys()
    )
    assert len(list(output.glob(".*.old/*/equipment_import.xlsx"))) == 3


def test_overwrite_preserves_headers_other_cells_and_rejected_files(spark, delivered):
    before = read_workbook_files(delivered)
    run = sites.workbook_recalculate_equipment(spark, delivered)
    after = read_workbook_files(delivered)

    rewritten_paths = {
        f"{folder}assignments.xlsx"
        for folder in ("", f"{SITE}/", "mistyped/", "headers only/")
    }
    assert {path for path in after if after[path] != before[path]} == rewritten_paths
    (backup_dir,) = delivered.glob(".*.old")
    assert read_workbook_files(backup_dir) == {
        path: before[path] for path in rewritten_paths
    }
    assert read_first_sheet(delivered / SITE / "assignments.xlsx")[:3] == [
        HEADERS,
        ["T1", "M1", "Material", "101", 100, 40, 60, None, 12.5, "north", 7, None],
        [
            "T1",
            "E1",
            "nonlabor",
            "101",
            50,
            20,
            30,
            " In Progress",
            "unpriced",
            "1.10",
            None,
            "beyond the headers",
        ],
    ]
    assert "several norm rows" in dict(collect_sorted_rows(run.refused))["_répété"]
    duplicate_norms_df = read_table(spark, delivered / "_reports/repeated_norms")
    assert collect_sorted_rows(duplicate_norms_df, "boq_item", "resource_id") == [
        ("101", "E1")
    ]

    assert sites.workbook_recalculate_equipment(spark, delivered).written == 0
    assert read_workbook_files(delivered) == after


def test_generated_rows_have_zero_cost_and_invalid_types_are_reported(
    spark, delivered, tmp_path
):
    sites.workbook_generate_resources(spark, delivered, tmp_path / "out")
    rows = read_first_sheet(tmp_path / "out" / SITE / "resource_import.xlsx")
    assert rows[0] == HEADERS
    assert rows[10] == [
        "T1",
        "L1",
        "Labor",
        "101",
        200,
        80,
        120,
        " In Progress",
        0,
        None,
        None,
        None,
    ]
    invalid_norms_df = read_table(spark, tmp_path / "out/_reports/invalid_norms")
    assert collect_sorted_rows(invalid_norms_df) == [
        ("mistyped", 2, "101", "E1", "Non-Labor"),
        ("mistyped", 3, "101", "E3", None),
    ]


def test_snapshot_diff_writes_three_workbooks_per_folder(spark, delivered, tmp_path):
    output = tmp_path / "out"
    diff = sites.workbook_snapshot_diff(spark, delivered, output)
    assert collect_sorted_rows(diff.counts) == [
        ("_répété", 8, 1, 0),
        ("headers only", 0, 0, 0),
        (SITE, 6, 1, 3),
    ]
    assert len(read_workbook_files(output)) == 9
    assert read_first_sheet(output / SITE / "removed.xlsx")[0] == HEADERS[:-1]
    assert read_first_sheet(output / SITE / "added.xlsx") == [
        ["note", "rsrc_id", "task_id", "zone"],
        [1, "E1", "t2", None],
    ]
    headers, *common_rows = read_first_sheet(output / SITE / "common.xlsx")
    assert headers == [
        *EXPORT_HEADERS,
        "target_cost",
        "zone_before",
        "zone_before",
        None,
        "note",
        "zone_after",
    ]
    assert [(row[0], row[-2]) for row in common_rows] == [
        ("T1", "x"),
        ("T1", "y"),
        (None, "z"),
    ]


def test_single_folder_supports_custom_file_names(spark, delivered):
    folder = delivered / SITE
    (folder / "assignments.xlsx").rename(folder / "Site's export (Jan).xlsx")
    assert (
        sites.workbook_recalculate_equipment(
            spark, folder, export="Site's export (Jan).xlsx"
        ).written
        == 1
    )
    assert read_first_sheet(folder / "Site's export (Jan).xlsx")[2][4:7] == [50, 20, 30]


@pytest.mark.parametrize(
    "job", [sites.workbook_generate_equipment, sites.unpack_and_recalculate]
)
def test_rejects_unsafe_paths_and_accepts_unusual_folder_names(spark, tmp_path, job):
    safe_paths = [".north", "ok", "x/_reports"]
    unsafe_paths = ["../up", "/abs", "_reports", "a//b", "n" * 300]
    contents = {
        name: build_edge_case_sites()[f"{SITE}/{name}"]
        for name in ("assignments.xlsx", "boq.xlsx")
    }
    files = [
        (f"{folder}/{name}", None, content)
        for folder in safe_paths + unsafe_paths
        for name, content in contents.items()
    ]
    run = job(spark, create_dataframe(spark, FILE_SCHEMA, files), tmp_path / "out")
    assert (run.written, collect_sorted_rows(run.accepted)) == (
        3,
        list(zip(safe_paths)),
    )
    reasons = dict(
        collect_sorted_rows(read_table(spark, tmp_path / "out/_reports/refused"))
    )
    assert list(reasons) == unsafe_paths and all(
        "unsafe path" in reason for reason in reasons.values()
    )


def test_shared_boq_gives_same_result_as_per_site_boq(spark, delivered, tmp_path):
    site_dir = delivered / SITE
    boq_path = delivered / SITE / "boq.xlsx"
    export_only_dir = tmp_path / "alone"
    export_only_dir.mkdir()
    (export_only_dir / "assignments.xlsx").write_bytes(
        (site_dir / "assignments.xlsx").read_bytes()
    )
    sites.workbook_equipment_report(spark, site_dir, tmp_path / "own")
    sites.workbook_equipment_report(
        spark, export_only_dir, tmp_path / "shared", shared_boq=boq_path
    )
    assert read_first_sheet(
        tmp_path / "shared/equipment_report.xlsx"
    ) == read_first_sheet(tmp_path / "own/equipment_report.xlsx")
    assert (
        sites.workbook_recalculate_equipment(
            spark, export_only_dir, shared_boq=boq_path
        ).written
        == 1
    )
    assert read_first_sheet(export_only_dir / "assignments.xlsx")[2][4:7] == [
        50,
        20,
        30,
    ]


@pytest.mark.parametrize(
    ("bill", "complaint"),
    [
        ("broken/after.xlsx", "unreadable"),
        ("broken/boq.xlsx", "Resource Type"),
        ("mistyped/boq.xlsx", "Non-Labor"),
    ],
)
def test_invalid_shared_boq_fails_before_writing_output(
    spark, delivered, tmp_path, bill, complaint
):
    with pytest.raises(InputError, match=complaint):
        sites.workbook_shared_boq(spark, delivered, delivered / bill, tmp_path / "out")
    assert not (tmp_path / "out").exists()
