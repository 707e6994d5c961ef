"""Workbook-to-workbook jobs that process any number of site folders in one run.

`sites` is a directory with one folder per site, a single site folder, or a DataFrame of files. A folder that cannot be
processed is recorded in `<output>/_reports/refused` with the reason, and the remaining folders are still processed.
If `shared_boq` is the path of a bill of quantities (BOQ), folders do not need their own; a job fails before writing
any output if the shared BOQ is invalid.

Each workbook is written atomically and ends with a fingerprint of its job and inputs. A rerun skips workbooks whose
fingerprint still matches. Stale workbooks, and those of sites no longer in the input, are archived to the hidden
folder `<output>/.<run>.old`.
"""

import logging
from collections.abc import Sequence
from dataclasses import replace
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from normwright import __version__
from normwright.columns import (
    ASSIGNMENT_COLUMNS,
    BOQ_HEADERS,
    NORM_KEY,
    SNAPSHOT_KEY,
    STATUS_COLUMN,
)
from normwright.errors import InputError
from normwright.functions.sql import literal
from normwright.operators.checks import require_no_rows
from normwright.operators.diff import OUTCOMES, Comparison
from normwright.operators.frames import (
    with_columns,
    observe,
    aggregate_by,
    union_widening,
)
from normwright.operators.joins import join_on
from normwright.plans import snapshots, workflows
from normwright.plans.intake import (
    BOQ_FILE,
    EXPORT_FILE,
    LATER_EXPORT_FILE,
    FileLayout,
    boq_layout,
    export_layout,
    has_file_name,
)
from normwright.plans.sites import (
    SCOPE,
    SheetSpec,
    SiteInputs,
    build_diff_sheets,
    build_generated_sheet,
    load_sites,
    build_recalculated_sheet,
    build_report_sheet,
)
from normwright.sources.files import (
    IS_UNSAFE_PATH,
    REPORTS_FOLDER,
    resolve_files,
    has_entries,
    read_files,
    archive_files,
    split_path,
    write_files,
)
from normwright.sources.scratch import materialize
from normwright.sources.storage import Location, PathLike
from normwright.sources.tables import replace_table
from normwright.sources.workbooks import is_workbook_part, write_sheets

log = logging.getLogger(__name__)

# Base names (without `.xlsx`) of the workbooks written for each folder.
EQUIPMENT_REPORT = "equipment_report"
EQUIPMENT_IMPORT = "equipment_import"
RESOURCE_IMPORT = "resource_import"

_FINGERPRINT_LENGTH = 64
_ASSIGNMENT_COLUMNS_WITH_STATUS = (*ASSIGNMENT_COLUMNS, STATUS_COLUMN)
_INVALID_NORM_COLUMNS = ("sheet_row", *NORM_KEY, "resource_type")


class SiteRun(NamedTuple):
    """Result of a run: the `accepted` and `refused` folders and the number of workbooks written."""

    accepted: DataFrame
    refused: DataFrame
    written: int


class SiteDiff(NamedTuple):
    """Result of diffing each site's exports: the run result, the diff rows and row counts by folder and outcome."""

    run: SiteRun
    comparison: Comparison
    counts: DataFrame


def workbook_equipment_report(
    spark: SparkSession,
    sites: PathLike | DataFrame,
    output: PathLike,
    export: str = EXPORT_FILE,
    boq: str = BOQ_FILE,
    shared_boq: PathLike | None = None,
) -> SiteRun:
    """Write `equipment_report.xlsx` for each site, from its workbooks named `export` and `boq`."""
    inputs = _open_sites_with_boq(
        spark, sites, export_layout(export), boq_layout(boq), shared_boq
    )
    report = workflows.equipment_report(
        inputs.table("export"), inputs.table("boq"), SCOPE
    )
    return _publish_workbooks(
        inputs, [build_report_sheet(EQUIPMENT_REPORT, report)], output
    )


def workbook_recalculate_equipment(
    spark: SparkSession,
    sites: PathLike,
    export: str = EXPORT_FILE,
    boq: str = BOQ_FILE,
    shared_boq: PathLike | None = None,
) -> SiteRun:
    """Overwrite each site's export in place with recalculated equipment quantities, backing up the original.

    A site whose equipment matches multiple norm rows is rejected; the keys are written to `_reports/repeated_norms`.
    """
    if not export.endswith(".xlsx"):
        raise InputError(f"only .xlsx files can be overwritten, not {export}")
    return _overwrite_exports(
        _open_sites_with_boq(
            spark, sites, export_layout(export), boq_layout(boq), shared_boq
        ),
        sites,
    )


def unpack_and_recalculate(
    spark: SparkSession, files: DataFrame, sites: PathLike
) -> SiteRun:
    """Unpack a DataFrame of files into `sites` and recalculate the exports in place. Unsafe paths are rejected."""
    write_files(files.filter(f"NOT {IS_UNSAFE_PATH}"), sites)
    unsafe_paths = files.filter(IS_UNSAFE_PATH).select("path")
    site_files = union_widening(
        read_files(spark, sites, has_file_name(EXPORT_FILE, BOQ_FILE)), unsafe_paths
    )
    return _overwrite_exports(
        load_sites(site_files, export=export_layout(), boq=boq_layout()), sites
    )


def workbook_generate_equipment(
    spark: SparkSession,
    sites: PathLike | DataFrame,
    output: PathLike,
    export: str = EXPORT_FILE,
    boq: str = BOQ_FILE,
    shared_boq: PathLike | None = None,
) -> SiteRun:
    """Write `equipment_import.xlsx` for each site: its export, with equipment rows created from its bill."""
    inputs = _open_sites_with_boq(
        spark, sites, export_layout(export), boq_layout(boq), shared_boq
    )
    generated = workflows.generate_equipment(
        inputs.table("export"), inputs.table("boq"), SCOPE
    )
    return _publish_workbooks(
        inputs, [build_generated_sheet(EQUIPMENT_IMPORT, generated)], output
    )


def workbook_generate_resources(
    spark: SparkSession,
    sites: PathLike | DataFrame,
    output: PathLike,
    export: str = EXPORT_FILE,
    boq: str = BOQ_FILE,
) -> SiteRun:
    """Write `resource_import.xlsx` for each site: its export, with labor and equipment rows created from its bill.

    A site whose bill has a row of another type is refused; the rows are in `_reports/invalid_norms`.
    """
    inputs = _open(
        spark,
        sites,
        export=export_layout(export, _ASSIGNMENT_COLUMNS_WITH_STATUS),
        boq=boq_layout(boq, list(BOQ_HEADERS)),
    )
    invalid = _write_report(
        _find_invalid_norms(inputs).select(*SCOPE, *_INVALID_NORM_COLUMNS),
        output,
        "invalid_norms",
    )
    return _generate_resources(
        inputs.refuse(invalid, f"{boq}: resource types other than labor and nonlabor"),
        output,
    )


def workbook_shared_boq(
    spark: SparkSession,
    sites: PathLike | DataFrame,
    shared_boq: PathLike | DataFrame,
    output: PathLike,
) -> SiteRun:
    """Generate labor and equipment rows from a shared BOQ for the before and after exports of every site.

    Each export is treated as a separate site, named by its path without `.xlsx`. For example, `north/after.xlsx`
    produces `<output>/north/after/resource_import.xlsx`, or is rejected as `north/after`.
    """
    is_export = has_file_name(EXPORT_FILE, LATER_EXPORT_FILE)
    exports = split_path(resolve_files(spark, sites, is_export)).filter(is_export)
    site_files = with_columns(
        exports, path=r"regexp_replace(path, r'\.xlsx\z', '/export')"
    )
    inputs = load_sites(
        site_files, export=export_layout("export", _ASSIGNMENT_COLUMNS_WITH_STATUS)
    )
    inputs = inputs.sharing(
        "boq", boq_layout(columns=list(BOQ_HEADERS)), resolve_files(spark, shared_boq)
    )
    require_no_rows(
        _find_invalid_norms(inputs).select(*_INVALID_NORM_COLUMNS),
        "the bill's types must be labor or nonlabor",
    )
    return _generate_resources(inputs, output)


def workbook_snapshot_diff(
    spark: SparkSession,
    sites: PathLike | DataFrame,
    output: PathLike,
    before: str = EXPORT_FILE,
    after: str = LATER_EXPORT_FILE,
) -> SiteDiff:
    """Write `removed.xlsx`, `added.xlsx` and `common.xlsx` for each site, and their sizes to `_reports/counts`."""
    inputs = _open(
        spark,
        sites,
        before=export_layout(before, SNAPSHOT_KEY),
        after=export_layout(after, SNAPSHOT_KEY),
    )
    diff = snapshots.snapshot_diff(
        inputs.table("before"), inputs.table("after"), [*SCOPE, *SNAPSHOT_KEY]
    )
    comparison = replace(diff, rows=materialize(diff.rows))
    run = _publish_workbooks(inputs, build_diff_sheets(comparison), output)

    outcomes = union_widening(comparison.rows.select("folder", "outcome"), run.accepted)
    counts = aggregate_by(
        outcomes, SCOPE, **{name: f"count_if(outcome = '{name}')" for name in OUTCOMES}
    )
    return SiteDiff(run, comparison, _write_report(counts, output, "counts"))


def _open(
    spark: SparkSession, sites: PathLike | DataFrame, **layouts: FileLayout
) -> SiteInputs:
    file_filter = has_file_name(*(layout.name for layout in layouts.values()))
    return load_sites(resolve_files(spark, sites, file_filter), **layouts)


def _open_sites_with_boq(
    spark: SparkSession,
    sites: PathLike | DataFrame,
    export: FileLayout,
    boq: FileLayout,
    shared_boq: PathLike | None,
) -> SiteInputs:
    if shared_boq is None:
        return _open(spark, sites, export=export, boq=boq)
    return _open(spark, sites, export=export).sharing(
        "boq", boq, resolve_files(spark, shared_boq)
    )


def _overwrite_exports(inputs: SiteInputs, root: PathLike) -> SiteRun:
    assignments = inputs.table("export")
    norms = inputs.table("boq")
    ambiguous = _write_report(
        workflows.find_ambiguous_norms(assignments, norms, "folder", SCOPE),
        root,
        "repeated_norms",
    )
    recalculated = workflows.recalculate_equipment(
        assignments, norms, "folder", SCOPE, ambiguous
    )
    validated = inputs.refuse(
        ambiguous, f"{inputs.layouts['boq'].name}: equipment matches several norm rows"
    )
    sheet = build_recalculated_sheet(
        inputs.layouts["export"].name.removesuffix(".xlsx"), recalculated
    )
    return _publish_workbooks(validated, [sheet], root, in_place="export")


def _find_invalid_norms(inputs: SiteInputs) -> DataFrame:
    return workflows.find_rejected_norms(inputs.table("boq")).withColumnRenamed(
        "row_id", "sheet_row"
    )


def _generate_resources(inputs: SiteInputs, output: PathLike) -> SiteRun:
    generated = workflows.generate_resources(
        inputs.table("export"), inputs.table("boq"), SCOPE
    )
    return _publish_workbooks(
        inputs, [build_generated_sheet(RESOURCE_IMPORT, generated)], output
    )


def _write_report(df: DataFrame, output: PathLike, name: str) -> DataFrame:
    return replace_table(df, f"{output}/{REPORTS_FOLDER}/{name}")


def _publish_workbooks(
    sites: SiteInputs,
    sheets: Sequence[SheetSpec],
    output: PathLike,
    in_place: str | None = None,
) -> SiteRun:
    """Report rejected folders and write missing or stale workbooks. `in_place` names the input role to overwrite."""
    names = [sheet.name for sheet in sheets]
    digests = ", ".join(f"{role}.digest" for role in sites.layouts if role != in_place)
    fingerprint = f"if(reason IS NULL, sha2(concat({literal(' '.join([__version__, *names]))}, {digests}), 256), NULL)"
    folders = with_columns(sites.folders, stamp=fingerprint)
    up_to_date = _reconcile_existing_output(folders, names, output, retire=not in_place)
    observed, observation = observe(sites.refused(), folders="count(*)")
    rejected = _write_report(observed, output, "refused")
    if count := observation.get["folders"]:
        log.warning(
            "refused %d folder(s); the reasons are in %s/%s/refused",
            count,
            output,
            REPORTS_FOLDER,
        )

    sort_columns = ["section", "first_row", "second_row"]
    workbook_dfs = []
    row_dfs = []
    for sheet in sheets:
        workbook_path = f"concat_ws('/', nullif(folder, ''), {literal(sheet.name)})"
        workbooks = with_columns(
            folders.filter("reason IS NULL"), book=workbook_path, **sheet.per_folder
        )
        sort_keys = (f"{key} AS {name}" for name, key in zip(sort_columns, sheet.order))
        row_dfs.append(
            join_on(sheet.rows, workbooks, SCOPE).selectExpr(
                "book", f"{sheet.cells} AS cells", *sort_keys
            )
        )
        workbook_dfs.append(workbooks.select("book", "headers", "stamp"))
    rows = union_widening(*row_dfs)
    workbooks = union_widening(*workbook_dfs)
    num_written = write_sheets(
        rows,
        workbooks,
        output,
        sort_columns,
        finished=up_to_date,
        back_up=bool(in_place),
        most_rows=sites.most_rows,
    )
    log.info("wrote %d workbook(s) below %s", num_written, output)
    return SiteRun(sites.accepted().select("folder"), rejected, num_written)


def _reconcile_existing_output(
    folders: DataFrame, names: Sequence[str], output: PathLike, retire: bool
) -> DataFrame | None:
    """Return the output paths whose fingerprint matches their folder's. If `retire` is set, archive the rest."""
    spark = folders.sparkSession
    if not has_entries(Location(spark, output)):
        return None
    fingerprints = split_path(
        read_files(spark, output, is_workbook_part(*names), _FINGERPRINT_LENGTH)
    ).filter("content IS NOT NULL")
    joined = join_on(fingerprints, folders.select("folder", "stamp"), SCOPE, "left")
    file_status = materialize(
        joined.selectExpr("path", "content <=> binary(stamp) AS is_current")
    )
    if retire:
        archive_files(file_status.filter("NOT is_current"), output)
    return file_status.filter("is_current")
