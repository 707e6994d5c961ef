"""Pure-Python reference implementations that compute the expected workbook job outputs per site folder."""

import re
from collections import defaultdict
from math import isnan
from typing import NamedTuple

import pyarrow.parquet as pq

from tests.sheets import BOQ_HEADERS, EXPORT_HEADERS, parse_first_sheet

KEYS = EXPORT_HEADERS[:4]
QUANTITIES = EXPORT_HEADERS[4:7]
STATUS = EXPORT_HEADERS[7]
ITEM, RESOURCE, TYPE, NORM = BOQ_HEADERS


class WorkbookFile(NamedTuple):
    path: str
    modified_at: object
    headers: list | None
    rows: list[dict]

    def has(self, *headers: str) -> bool:
        return self.headers is not None and set(headers) <= set(self.headers)


MISSING_FILE = WorkbookFile("", None, None, [])


def load_sites(data_dir: str) -> dict[str, dict[str, WorkbookFile]]:
    sites = defaultdict(dict)
    for file in pq.read_table(f"{data_dir}/workbook_files.parquet").to_pylist():
        headers, *raw_rows = parse_first_sheet(file["content"]) or [None]
        text_rows = (
            [
                repr(cell).removesuffix(".0") if type(cell) is float else cell
                for cell in cells
            ]
            for cells in raw_rows
        )
        rows = [
            defaultdict(lambda: None, zip(headers, cells), sheet_row=row_number)
            for row_number, cells in enumerate(text_rows, 2)
        ]
        folder, _, name = file["path"].rpartition("/")
        sites[folder][name] = WorkbookFile(
            file["path"], file["modified_at"], headers, rows
        )
    return sites


def strip(text):
    return text and text.strip()


def number(text, missing=None):
    pattern = r"[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)(e[+-]?[0-9]+)?|inf|infinity)"
    return (
        float(strip(text))
        if re.fullmatch(pattern, strip(text) or "", re.IGNORECASE)
        else missing
    )


def kind(text):
    return (strip(text) or "").lower()


def units(totals, norm, missing=None):
    if totals is None or norm is None:
        return [missing] * 3
    return [None if isnan(total * norm) else total * norm for total in totals]


class Site:
    """A site's assignment export and bill of quantities (BOQ), with the lookups shared by all workflows."""

    def __init__(self, export: WorkbookFile, boq: WorkbookFile):
        self.export = export
        self.boq = boq
        self.totals = {}
        self.norms = defaultdict(list)
        self.usable = export.has(*KEYS, *QUANTITIES) and boq.has(ITEM, RESOURCE, NORM)
        for row in self.rows_of("material"):
            group_key = strip(row["task_id"]), strip(row["user_field_130"])
            running_totals = self.totals.get(group_key, [0] * 3)
            self.totals[group_key] = [
                total + number(row[name], 0)
                for total, name in zip(running_totals, QUANTITIES)
            ]
        for row in boq.rows:
            self.norms[strip(row[ITEM]), strip(row[RESOURCE])].append(row[NORM])

    def rows_of(self, resource_type):
        return [
            row for row in self.export.rows if kind(row["rsrc_type"]) == resource_type
        ]

    def basis(self, row):
        task, resource, _, item = (strip(row[key]) for key in KEYS)
        return self.totals.get((task, item)), self.norms.get((item, resource), [])

    def line(self, row, derived_types=(), missing=None):
        totals, norms = self.basis(row)
        derived_quantities = units(
            totals, number(norms[-1], missing) if norms else None, missing
        )
        source_quantities = [number(row[name], missing) for name in QUANTITIES]
        quantities = (
            derived_quantities
            if kind(row["rsrc_type"]) in derived_types
            else source_quantities
        )
        return [*(strip(row[key]) or None for key in KEYS), *quantities]

    def generated(self, get_resource_type):
        statuses = {
            strip(row["task_id"]): row[STATUS]
            for row in self.export.rows[::-1]
            if row[STATUS] is not None
        }
        return self.export.rows + [
            row
            | {
                "rsrc_id": norm[RESOURCE],
                "rsrc_type": get_resource_type(norm),
                STATUS: statuses.get(strip(row["task_id"])),
            }
            for row in self.export.rows
            for norm in self.boq.rows
            if strip(norm[ITEM]) == strip(row["user_field_130"])
        ]


def sheet_per_site(lines_of):
    def iter_rows(sites):
        for folder, files in sites.items():
            site = Site(
                files.get("assignments.xlsx", MISSING_FILE),
                files.get("boq.xlsx", MISSING_FILE),
            )
            if site.usable:
                yield from (
                    (folder, row_number, *values)
                    for row_number, values in enumerate(lines_of(site), 2)
                )

    return iter_rows


@sheet_per_site
def workbook_equipment_report(site):
    yield from (site.line(row) + [None] * 5 for row in site.rows_of("material"))
    for row in site.rows_of("nonlabor"):
        totals, norms = site.basis(row)
        for norm in map(number, norms or [None]):
            yield *site.line(row), norm, *units(
                totals, norm
            ), totals is not None and norm is not None


@sheet_per_site
def workbook_recalculate_equipment(site):
    if all(len(site.basis(row)[1]) < 2 for row in site.rows_of("nonlabor")):
        yield from (site.line(row, ["nonlabor"]) for row in site.export.rows)


@sheet_per_site
def workbook_generate_equipment(site):
    return (
        site.line(row, ["nonlabor"]) for row in site.generated(lambda norm: "Nonlabor")
    )


@sheet_per_site
def workbook_generate_resources(site):
    resource_types = ["labor", "nonlabor"]
    if (
        site.export.has(STATUS)
        and site.boq.has(TYPE)
        and all(kind(norm[TYPE]) in resource_types for norm in site.boq.rows)
    ):
        for row in site.generated(lambda norm: kind(norm[TYPE]).title()):
            values = site.line(row, resource_types, 0)
            yield *values[:3], row[STATUS], *values[3:]


def workbook_shared_boq(sites):
    def is_valid_boq(boq):
        return boq.has(*BOQ_HEADERS) and all(
            kind(norm[TYPE]) in ("labor", "nonlabor") for norm in boq.rows
        )

    valid_boqs = filter(
        is_valid_boq, (files.get("boq.xlsx", MISSING_FILE) for files in sites.values())
    )
    shared_boq = min(valid_boqs, key=lambda boq: (-len(boq.rows), boq.path))
    exports = (
        files[name]
        for files in sites.values()
        for name in ("assignments.xlsx", "after.xlsx")
        if name in files
    )
    sites_by_export = {
        export.path: {"assignments.xlsx": export, "boq.xlsx": shared_boq}
        for export in exports
    }
    return (
        (path, row_number, shared_boq.path, *values)
        for path, row_number, *values in workbook_generate_resources(sites_by_export)
    )


def workbook_snapshot_diff(sites):
    for folder, files in sites.items():
        snapshots = files.get("assignments.xlsx", MISSING_FILE), files.get(
            "after.xlsx", MISSING_FILE
        )
        row_numbers_by_key = defaultdict(lambda: ([], []))
        for i, snapshot in enumerate(
            snapshots
            if all(snapshot.has("task_id", "rsrc_id") for snapshot in snapshots)
            else []
        ):
            for row in snapshot.rows:
                row_numbers_by_key[strip(row["task_id"]), strip(row["rsrc_id"])][
                    i
                ].append(row["sheet_row"])
        for key, (before, after) in row_numbers_by_key.items():
            change_type = (
                "common" if before and after else "removed" if before else "added"
            )
            yield from (
                (folder, change_type, *key, old, new)
                for old in before or [None]
                for new in after or [None]
            )


def _parse_export_values(row):
    text_columns = [
        "rsrc_id",
        "task_id",
        STATUS,
        "role_id",
        "acct_id",
        "rsrc_type",
        "rsrc__rsrc_name",
    ]
    numeric_columns = ["target_cost", "act_cost", "remain_cost", *QUANTITIES]
    columns = [
        *text_columns,
        *numeric_columns,
        "user_field_130",
        "user_field_131",
        "delete_record_flag",
    ]
    return [
        number(row[name]) if name in numeric_columns else row[name] for name in columns
    ]


def read_assignment_workbooks(sites):
    for row_id, (path, row) in enumerate(
        _iter_rows_by_path(sites, "assignments.xlsx", "after.xlsx"), 1
    ):
        yield path, row["sheet_row"], row_id, *_parse_export_values(row)


def read_workbooks(sites):
    file_names = {name for files in sites.values() for name in files}
    for row_id, (path, row) in enumerate(_iter_rows_by_path(sites, *file_names), 1):
        boq_values = row[ITEM], row[RESOURCE], number(row[NORM]), row[TYPE]
        yield path, row["sheet_row"], row_id, *_parse_export_values(row), *boq_values


def read_boq_workbooks(sites):
    for folder, files in sites.items():
        boq = files.get("boq.xlsx", MISSING_FILE)
        keys = [(strip(row[ITEM]), strip(row[RESOURCE])) for row in boq.rows]
        for i, row in enumerate(boq.rows if boq.has(ITEM, RESOURCE, NORM) else []):
            flags = kind(row[TYPE]) in ("labor", "nonlabor"), keys[i] in keys[i + 1 :]
            yield folder, row["sheet_row"], *keys[i], strip(row[TYPE]), number(
                row[NORM]
            ), *flags


def check_workbook_columns(sites):
    file_specs = {
        "assignments.xlsx": ("export", EXPORT_HEADERS),
        "after.xlsx": ("export", EXPORT_HEADERS),
        "boq.xlsx": ("boq", BOQ_HEADERS),
    }
    for files in sites.values():
        for name, file in files.items():
            role, required_headers = file_specs.get(name, ("other", []))
            check_results = (
                (len(file.rows), sorted(set(required_headers) - set(file.headers)))
                if file.has()
                else (None, None)
            )
            yield file.path, role, file.has(), *check_results


def require_columns(sites):
    for path, role, *_, missing in check_workbook_columns(sites):
        yield from ((path, role, header) for header in missing or [])


def stream_workbook_intake(sites):
    for folder, files in sites.items():
        exports = (
            files.get(name, MISSING_FILE) for name in ("after.xlsx", "assignments.xlsx")
        )
        valid_exports = [export for export in exports if export.has(*KEYS, *QUANTITIES)]
        site = Site(
            max(
                valid_exports,
                key=lambda export: export.modified_at,
                default=MISSING_FILE,
            ),
            files.get("boq.xlsx", MISSING_FILE),
        )
        demand_by_resource = defaultdict(list)
        for (item, resource), norms in site.norms.items() if site.usable else []:
            for totals in (
                totals
                for (_, scheduled_item), totals in site.totals.items()
                if scheduled_item == item
            ):
                demand_by_resource[resource].append(units(totals, number(norms[-1], 0)))
        for resource, rows in demand_by_resource.items():
            yield folder, resource, site.export.path, *(
                sum(filter(None, column)) for column in zip(*rows)
            )


def _iter_rows_by_path(sites, *file_names):
    files = sorted(
        file
        for files in sites.values()
        for name, file in files.items()
        if name in file_names
    )
    return ((file.path, row) for file in files for row in file.rows)
