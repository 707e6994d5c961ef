"""Validate incoming workbooks and load them as tables. The input is a DataFrame of files, as returned by `resolve_files`."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from normwright.columns import (
    ASSIGNMENT_COLUMNS,
    BOQ_HEADERS,
    COST_COLUMNS,
    DERIVED_TYPES,
    NORM_COLUMNS,
    NORM_KEY,
    QUANTITY_COLUMNS,
    STATUS_COLUMN,
    STATUS_HEADER,
)
from normwright.functions.sql import has_type, literal, string_array_literal
from normwright.operators.cleaning import clean_columns, prepare_norms
from normwright.operators.frames import with_columns, aggregate_by
from normwright.operators.joins import anti_join, join_on
from normwright.sources.files import split_path
from normwright.sources.workbooks import (
    decode_workbooks,
    file_rejection_reason_sql,
    missing_headers_sql,
    assign_row_ids,
)

# Expected file names in a site's folder.
EXPORT_FILE = "assignments.xlsx"
LATER_EXPORT_FILE = "after.xlsx"
BOQ_FILE = "boq.xlsx"

# The columns of a full export, in the scheduler's order.
EXPORT_COLUMNS = (
    "rsrc_id",
    "task_id",
    STATUS_COLUMN,
    "role_id",
    "acct_id",
    "rsrc_type",
    "rsrc__rsrc_name",
    *COST_COLUMNS,
    *QUANTITY_COLUMNS,
    "user_field_130",
    "user_field_131",
    "delete_record_flag",
)


class FileLayout(NamedTuple):
    """Expected layout of a job's input file in a site's folder: the file name and the header of each required column."""

    name: str
    headers: Mapping[str, str]

    @property
    def problem(self) -> str:
        """SQL expression for a decoded file's rejection reason, or null if the file is valid."""
        return file_rejection_reason_sql(list(self.headers.values()))


class LoadResult(NamedTuple):
    """Rows loaded from valid files, and the `path` and `reason` of each rejected file."""

    rows: DataFrame
    refused: DataFrame


def export_layout(
    name: str = EXPORT_FILE, columns: Sequence[str] = ASSIGNMENT_COLUMNS
) -> FileLayout:
    """Build the layout of an assignments export with the required `columns`."""
    return FileLayout(
        name,
        {
            column: STATUS_HEADER if column == STATUS_COLUMN else column
            for column in columns
        },
    )


def boq_layout(
    name: str = BOQ_FILE, columns: Sequence[str] = NORM_COLUMNS
) -> FileLayout:
    """Build the layout of a bill of quantities (BOQ) with the required `columns`."""
    return FileLayout(name, {column: BOQ_HEADERS[column] for column in columns})


def has_file_name(*names: str) -> str:
    """Build a SQL predicate that checks whether the file name is in `names`."""
    return f"array_contains({string_array_literal(names)}, name)"


def check_workbook_columns(files: DataFrame) -> DataFrame:
    """Report each file's role, readability, data row count and missing headers required by any job."""
    export = export_layout(columns=[*ASSIGNMENT_COLUMNS, STATUS_COLUMN])
    boq = boq_layout(columns=list(BOQ_HEADERS))
    role_headers = {
        "export": list(export.headers.values()),
        "boq": list(boq.headers.values()),
        "other": [],
    }
    role_expr = f"if({has_file_name(EXPORT_FILE, LATER_EXPORT_FILE)}, 'export', if({has_file_name(BOQ_FILE)}, 'boq', 'other'))"
    when_clauses = " ".join(
        f"WHEN {literal(name)} THEN {missing_headers_sql(headers)}"
        for name, headers in role_headers.items()
    )
    file_metadata = with_columns(
        decode_workbooks(files.select("path", "content")).files(), role=role_expr
    )
    return file_metadata.selectExpr(
        "path",
        "role",
        "error IS NULL AS readable",
        "data_rows",
        f"CASE role {when_clauses} END AS missing_headers",
    )


def load_assignment_workbooks(files: DataFrame) -> LoadResult:
    """Load all exports into one typed table, assigning `row_id` in path and sheet order.

    Text is preserved as is, missing columns are null and unknown headers are ignored. Only unreadable files are rejected.
    """
    headers = export_layout(columns=EXPORT_COLUMNS).headers
    sheets = decode_workbooks(
        _filter_files_by_name(files, EXPORT_FILE, LATER_EXPORT_FILE),
        list(headers.values()),
    ).materialized()
    assignments = clean_columns(
        assign_row_ids(sheets, headers), numbers=[*COST_COLUMNS, *QUANTITY_COLUMNS]
    )
    return LoadResult(
        assignments, _get_rejected_files(sheets.files(), file_rejection_reason_sql([]))
    )


def load_boq_workbooks(files: DataFrame) -> LoadResult:
    """Load all BOQ workbooks into one cleaned norms table.

    `type_ok` flags labor and nonlabor norms. `superseded` flags rows whose key appears again later in the same BOQ.
    """
    sheets = decode_workbooks(
        _filter_files_by_name(files, BOQ_FILE), list(BOQ_HEADERS.values())
    ).materialized()
    rejected_files = _get_rejected_files(sheets.files(), boq_layout().problem)
    norms = prepare_norms(
        join_on(sheets.rows(BOQ_HEADERS), rejected_files, ["path"], "anti")
    )
    key_columns = ["folder", *NORM_KEY]
    flagged_norms = join_on(
        norms, aggregate_by(norms, key_columns, last_row="max(sheet_row)"), key_columns
    ).selectExpr(
        "folder",
        "sheet_row",
        *NORM_KEY,
        "resource_type",
        "norm",
        f"{has_type(*DERIVED_TYPES, column='resource_type')} AS type_ok",
        "sheet_row < last_row AS superseded",
    )
    return LoadResult(flagged_norms, rejected_files)


def find_largest_boq(files: DataFrame) -> str | None:
    """Return the path of the BOQ with the most rows that is valid for generation, or None. Ties go to the lowest path."""
    layout = boq_layout(columns=list(BOQ_HEADERS))
    sheets = decode_workbooks(
        _filter_files_by_name(files, BOQ_FILE), [BOQ_HEADERS["resource_type"]]
    ).materialized()
    resource_types = prepare_norms(
        sheets.rows({"resource_type": BOQ_HEADERS["resource_type"]})
    )
    invalid_type_rows = resource_types.filter(
        f"NOT {has_type(*DERIVED_TYPES, column='resource_type')}"
    )
    valid_files = anti_join(
        sheets.files().filter(f"{layout.problem} IS NULL"), invalid_type_rows, ["path"]
    )
    return valid_files.selectExpr("min_by(path, struct(-data_rows, path))").first()[0]


def _filter_files_by_name(files: DataFrame, *names: str) -> DataFrame:
    return split_path(files).filter(has_file_name(*names)).select("path", "content")


def _get_rejected_files(files: DataFrame, reason_expr: str) -> DataFrame:
    return files.selectExpr("path", f"{reason_expr} AS reason").filter(
        "reason IS NOT NULL"
    )
