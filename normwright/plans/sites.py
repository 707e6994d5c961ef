"""Load the workbooks of all site folders as tables keyed by `folder`, and define the output sheet layouts.

Columns and column order vary by site. Each row therefore keeps its original `cells`, and each folder's headers
determine where the recalculated values are written.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from typing import NamedTuple

from pyspark.sql import DataFrame

from normwright.columns import (
    BOQ_HEADERS,
    COST_COLUMNS,
    KEY_TEXT_COLUMNS,
    NORM_KEY,
    QUANTITY_COLUMNS,
    REPORT_HEADERS,
    SNAPSHOT_KEY,
    STATUS_COLUMN,
    STATUS_HEADER,
)
from normwright.errors import InputError
from normwright.functions.cells import flag_cell, number_cell, text_cell
from normwright.functions.sql import literal, string_array_literal
from normwright.operators.derivation import MATERIAL_TOTALS
from normwright.operators.diff import Comparison
from normwright.operators.frames import with_columns, aggregate_by
from normwright.operators.joins import join_on
from normwright.plans.intake import FileLayout, has_file_name
from normwright.sources.files import IS_UNSAFE_PATH
from normwright.sources.scratch import materialize, materialize_with_metrics
from normwright.sources.workbooks import Sheets, decode_workbooks

SCOPE = ("folder",)

_ORIGINAL_CELL_SQL = "get(cells, position)"
_CLEANED_CELLS = {
    **{name: text_cell(name) for name in KEY_TEXT_COLUMNS},
    **{name: number_cell(name) for name in QUANTITY_COLUMNS},
}
_CLEANED_KEY_CELLS = {name: text_cell(name) for name in SNAPSHOT_KEY}


@dataclass(frozen=True)
class SiteInputs:
    """The decoded files that a job needs from every folder, by role.

    `folders` has one row per folder, with a struct of `headers` and `digest` per role and a rejection `reason`,
    which is null for accepted folders. `most_rows` is an upper bound on the rows that any job produces for one
    folder. `shared` holds the rows of the roles for which all folders use the same file.
    """

    sheets: Sheets
    layouts: Mapping[str, FileLayout]
    folders: DataFrame
    most_rows: int
    shared: Mapping[str, DataFrame] = field(default_factory=dict)

    def accepted(self) -> DataFrame:
        return self.folders.filter("reason IS NULL")

    def refused(self) -> DataFrame:
        return self.folders.filter("reason IS NOT NULL").select("folder", "reason")

    def table(self, role: str) -> DataFrame:
        """Return the rows of one role's files in the accepted folders, with the sheet row number as `row_id`."""
        if role in self.shared:
            return self.shared[role]
        layout = self.layouts[role]
        rows = self.sheets.rows(layout.headers).filter(has_file_name(layout.name))
        columns = ["folder", "sheet_row AS row_id", "cells", *layout.headers]
        return join_on(rows.selectExpr(*columns), self.refused(), SCOPE, "anti")

    def sharing(self, role: str, layout: FileLayout, file: DataFrame) -> SiteInputs:
        """Return a copy in which every folder uses the workbook in the `file` table for `role`.

        Raises `InputError` unless `file` contains exactly one workbook and it is valid.
        """
        sheets = _decode_site_files(file, layout.headers.values())
        file_metadata = (
            sheets.files()
            .selectExpr("path", "headers", "digest", "data_rows", layout.problem)
            .take(2)
        )
        if len(file_metadata) != 1:
            raise InputError(f"the shared {role} must be a single file")
        path, headers, digest, data_rows, problem = file_metadata[0]
        if problem:
            raise InputError(f"{path}: {problem}")
        headers_sql = ", ".join(
            "NULL" if header is None else literal(header) for header in headers
        )
        return replace(
            self,
            layouts={**self.layouts, role: layout},
            folders=with_columns(
                self.folders,
                **{
                    role: f"struct(array({headers_sql}) AS headers, '{digest}' AS digest)"
                },
            ),
            most_rows=self.most_rows * (data_rows + 1),
            shared={
                role: sheets.rows(layout.headers).selectExpr(
                    "sheet_row AS row_id", "cells", *layout.headers
                )
            },
        )

    def refuse(self, invalid_rows: DataFrame, reason: str) -> SiteInputs:
        """Return a copy that also rejects the folders that appear in `invalid_rows`."""
        rejections = with_columns(
            invalid_rows.select("folder").distinct(), new_reason=literal(reason)
        )
        updated_folders = with_columns(
            join_on(self.folders, rejections, SCOPE, "left"),
            reason="coalesce(reason, new_reason)",
        )
        return replace(self, folders=materialize(updated_folders.drop("new_reason")))


class SheetSpec(NamedTuple):
    """Specification of a workbook to write in every accepted folder.

    `per_folder` holds SQL expressions over `SiteInputs.folders`: the `headers`, and any folder-level values that
    `cells` references. `order` holds three numeric SQL expressions that form the sort key of `rows`.
    """

    name: str
    rows: DataFrame
    per_folder: Mapping[str, str]
    cells: str
    order: Sequence[str] = ("0", "row_id", "0L")


def load_sites(files: DataFrame, **layouts: FileLayout) -> SiteInputs:
    """Decode the files in `layouts` once, and reject folders where one is missing, unreadable or lacks a header.

    Paths that cannot be written under an output folder, such as absolute paths, are also rejected.
    """
    sheets = _decode_site_files(
        files,
        (header for layout in layouts.values() for header in layout.headers.values()),
    )

    metadata_sql = "headers, digest, data_rows"
    files = with_columns(
        sheets.files(), unsafe=f"if({IS_UNSAFE_PATH}, 'unsafe path', NULL)"
    )
    role_exprs = {
        role: f"first(struct({metadata_sql}, nvl(unsafe, {layout.problem}) AS problem)) FILTER (WHERE {has_file_name(layout.name)})"
        for role, layout in layouts.items()
    }
    problems_sql = ", ".join(
        f"concat({literal(layout.name)}, ': ', if({role} IS NULL, 'absent', {role}.problem))"
        for role, layout in layouts.items()
    )
    folders = with_columns(
        aggregate_by(files, SCOPE, **role_exprs),
        reason=f"nullif(concat_ws('; ', {problems_sql}), '')",
    )
    cross_join_size_sql = " * ".join(f"({role}.data_rows + 1)" for role in layouts)
    materialized_folders, metrics = materialize_with_metrics(
        folders, most_rows=f"coalesce(max({cross_join_size_sql}), 0)"
    )
    return SiteInputs(sheets, layouts, materialized_folders, metrics["most_rows"])


def build_recalculated_sheet(name: str, rows: DataFrame) -> SheetSpec:
    """Build a sheet of the export's original headers and rows, with cleaned keys and recalculated quantities."""
    return SheetSpec(
        name,
        rows,
        _original_header_exprs("export", _CLEANED_CELLS),
        _replace_cells_sql(_CLEANED_CELLS.values()),
    )


def build_generated_sheet(name: str, rows: DataFrame) -> SheetSpec:
    """Build a sheet that appends the generated rows to the export, with 0 for their costs and unset cells blank."""
    new_row_cells = {cost: number_cell("0") for cost in COST_COLUMNS}
    if STATUS_COLUMN in rows.columns:
        new_row_cells[STATUS_HEADER] = text_cell(STATUS_COLUMN)
    cell_exprs = _CLEANED_CELLS | {
        name: f"if(norm_row_id IS NULL, {_ORIGINAL_CELL_SQL}, {cell})"
        for name, cell in new_row_cells.items()
    }
    order = ["int(norm_row_id IS NOT NULL)", "row_id", "norm_row_id"]
    return SheetSpec(
        name,
        rows,
        _original_header_exprs("export", cell_exprs),
        _replace_cells_sql(cell_exprs.values()),
        order,
    )


def build_report_sheet(name: str, rows: DataFrame) -> SheetSpec:
    """Build the report sheet, with material rows followed by equipment rows.

    The columns are the export's under their logical headers, then material totals, BOQ columns and calculated values.
    """
    header_mapping_sql = ", ".join(
        map(literal, (text for pair in REPORT_HEADERS.items() for text in pair))
    )
    measures = [REPORT_HEADERS[quantity] for quantity in QUANTITY_COLUMNS]
    per_folder = {
        "slots": _replacement_slots_sql("export", _CLEANED_CELLS),
        "own_headers": f"transform(export.headers, header -> coalesce(try_element_at(map({header_mapping_sql}), header), header))",
        "others": _non_key_positions_sql("boq", [BOQ_HEADERS[key] for key in NORM_KEY]),
        "norm_position": f"array_position(boq.headers, {literal(BOQ_HEADERS['norm'])}) - 1",
        "headers": f"""concat(
            own_headers,
            {string_array_literal(f"{measure}_MAT" for measure in measures)},
            transform(others, position -> {_suffix_on_conflict_sql("boq.headers[position]", "own_headers", "_boq")}),
            {string_array_literal([*(f"Calc {measure}" for measure in measures), "CALC_OK"])})""",
    }
    cells_sql = f"""concat(
        {_replace_cells_sql(_CLEANED_CELLS.values())},
        array({", ".join(map(number_cell, MATERIAL_TOTALS.values()))}),
        transform(others, position -> if(position = norm_position, {number_cell("norm")}, get(cells_boq, position))),
        array({", ".join(number_cell(f"calc_{quantity}") for quantity in QUANTITY_COLUMNS)}, {flag_cell("calc_ok")}))"""
    return SheetSpec(
        name,
        rows,
        per_folder,
        cells_sql,
        ["int(calc_ok IS NOT NULL)", "row_id", "norm_row_id"],
    )


def build_diff_sheets(diff: Comparison) -> list[SheetSpec]:
    """Build the removed and added sheets with their source headers, and the common sheet with shared ones suffixed."""
    shared_headers_sql = f"array_except(array_intersect(before.headers, after.headers), {string_array_literal(SNAPSHOT_KEY)})"
    common_exprs = {
        "slots": _replacement_slots_sql("before", _CLEANED_KEY_CELLS),
        "others": _non_key_positions_sql("after", SNAPSHOT_KEY),
        "headers": f"""concat(
            transform(before.headers, header -> {_suffix_on_conflict_sql("header", shared_headers_sql, "_before")}),
            transform(others, position -> {_suffix_on_conflict_sql("after.headers[position]", shared_headers_sql, "_after")}))""",
    }
    cells_sql = _replace_cells_sql(_CLEANED_KEY_CELLS.values())
    common_cells_sql = f"concat({cells_sql}, transform(others, position -> get(cells_after, position)))"
    common_rows = diff.common.withColumnRenamed("cells_before", "cells")
    return [
        SheetSpec(
            "removed",
            diff.removed,
            _original_header_exprs("before", _CLEANED_KEY_CELLS),
            cells_sql,
        ),
        SheetSpec(
            "added",
            diff.added,
            _original_header_exprs("after", _CLEANED_KEY_CELLS),
            cells_sql,
        ),
        SheetSpec(
            "common",
            common_rows,
            common_exprs,
            common_cells_sql,
            ["0", "row_id_before", "row_id_after"],
        ),
    ]


def _decode_site_files(files: DataFrame, headers: Iterable[str]) -> Sheets:
    with_digest = files.selectExpr("path", "content", "sha2(content, 256) AS digest")
    return decode_workbooks(with_digest, list(headers), keep_cells=True).materialized()


def _original_header_exprs(
    role: str, replaced_headers: Iterable[str]
) -> dict[str, str]:
    return {
        "headers": f"{role}.headers",
        "slots": _replacement_slots_sql(role, replaced_headers),
    }


def _replacement_slots_sql(role: str, replaced_headers: Iterable[str]) -> str:
    """Build SQL for each column's 1-based index in `replaced_headers`; 0 if absent or if it repeats an earlier header."""
    is_first_sql = f"array_position({role}.headers, header) = position + 1"
    slot_sql = f"int(array_position({string_array_literal(replaced_headers)}, header))"
    return f"transform({role}.headers, (header, position) -> if({is_first_sql}, {slot_sql}, 0))"


def _replace_cells_sql(values: Iterable[str]) -> str:
    """Build SQL for a row's cells, substituting `values` in the columns selected by the folder's `slots`."""
    return f"transform(slots, (slot, position) -> elt(slot + 1, {_ORIGINAL_CELL_SQL}, {', '.join(values)}))"


def _non_key_positions_sql(role: str, keys: Iterable[str]) -> str:
    key_positions_sql = f"transform({string_array_literal(keys)}, key -> int(array_position({role}.headers, key)) - 1)"
    return f"array_except(sequence(0, size({role}.headers) - 1), {key_positions_sql})"


def _suffix_on_conflict_sql(header: str, existing_headers: str, suffix: str) -> str:
    return f"if(array_contains({existing_headers}, {header}), concat({header}, {literal(suffix)}), {header})"
