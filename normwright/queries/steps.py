"""Individual workflow steps exposed as queries, for tracing how a value is derived."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from normwright import functions
from normwright.columns import (
    ASSIGNMENT_COLUMNS,
    BOQ_HEADERS,
    COST_COLUMNS,
    DERIVED_TYPES,
    KEY_TEXT_COLUMNS,
    LOGICAL_NAMES,
    MATERIAL,
    NONLABOR,
    NORM_KEY,
    QUANTITY_COLUMNS,
    SNAPSHOT_KEY,
    STATUS_COLUMN,
)
from normwright.operators import (
    checks,
    cleaning,
    derivation,
    diff,
    frames,
    generation,
    ordering,
    updates,
)
from normwright.plans import intake
from normwright.plans.norms import REVISION_ORDER
from normwright.queries.data_folder import table, tables, create_working_copy
from normwright.sources import tables as stored_tables
from normwright.sources import workbooks
from normwright.sources.files import resolve_files
from normwright.sources.scratch import new_scratch_path

_ID_COLUMNS = ("row_id", "task_id", "user_field_130", "rsrc_id")


def read_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the export and BOQ columns from every readable workbook, parsing numeric columns."""
    headers = {
        **intake.export_layout(columns=intake.EXPORT_COLUMNS).headers,
        **BOQ_HEADERS,
    }
    numeric_cols = (*COST_COLUMNS, *QUANTITY_COLUMNS, "norm")
    schema = ", ".join(
        f"`{header}` {'double' if name in numeric_cols else 'string'}"
        for name, header in headers.items()
    )
    df = workbooks.read_workbooks(
        spark, table(spark, data_dir, "workbook_files"), schema, skip_unreadable=True
    )
    return frames.rename_columns(df, {header: name for name, header in headers.items()})


def write_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the cleaned norms in sheet order to workbooks of at most 50,000 rows, then read them back."""
    norms = _load_norms(spark, data_dir)
    output_dir = f"{new_scratch_path(spark)}/norms"
    workbooks.write_workbooks(
        norms,
        output_dir,
        order_by=["norm_row_id"],
        name="norms",
        rows_per_workbook=50_000,
    )
    return workbooks.read_written_sheets(
        spark, output_dir, "norms", norms.schema.toDDL()
    ).drop("folder")


def replace_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite a copy of the assignments table with its cleaned rows and return the result."""
    copy_path = create_working_copy(spark, data_dir, "assignments")
    return stored_tables.replace_table(
        cleaning.prepare_assignments(stored_tables.read_table(spark, copy_path)),
        copy_path,
    )


def require_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per required header missing from a readable export or BOQ workbook."""
    check_results = intake.check_workbook_columns(
        resolve_files(spark, table(spark, data_dir, "workbook_files"))
    )
    return check_results.selectExpr(
        "path", "role", "explode(missing_headers) AS missing_header"
    )


def validate_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return assignments whose title-cased type is not Material, Labor or Nonlabor."""
    normalized = frames.with_columns(
        _load_assignments(spark, data_dir), rsrc_type=functions.title_case("rsrc_type")
    )
    return checks.filter_outside_domain(
        normalized, "rsrc_type", ["Material", "Labor", "Nonlabor"]
    ).select(*_ID_COLUMNS, "rsrc_type")


def clean_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim the key and type columns of every assignment."""
    trim_exprs = {name: functions.clean_text(name) for name in KEY_TEXT_COLUMNS}
    return (
        table(spark, data_dir, "assignments")
        .withColumns(trim_exprs)
        .select("row_id", *KEY_TEXT_COLUMNS)
    )


def fold_case(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each assignment's type alongside its lowercase form."""
    types = _load_assignments(spark, data_dir).select("row_id", "rsrc_type")
    return frames.with_columns(types, folded_type=functions.fold_case("rsrc_type"))


def title_case(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each norm's type alongside its title-cased form."""
    types = _load_norms(spark, data_dir).select("norm_row_id", "resource_type")
    return frames.with_columns(types, titled_type=functions.title_case("resource_type"))


def to_number(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the quantities of every assignment as numbers."""
    parse_exprs = {name: functions.to_number(name) for name in QUANTITY_COLUMNS}
    return (
        table(spark, data_dir, "assignments")
        .withColumns(parse_exprs)
        .select("row_id", *QUANTITY_COLUMNS)
    )


def fill_zero(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return assignment quantities and costs with missing values filled with 0."""
    return frames.fill_zero(
        _load_assignments(spark, data_dir), [*QUANTITY_COLUMNS, *COST_COLUMNS]
    ).select("row_id", *QUANTITY_COLUMNS, *COST_COLUMNS)


def rename_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rename the raw export's columns to their logical names."""
    return frames.rename_columns(table(spark, data_dir, "assignments"), LOGICAL_NAMES)


def project_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the columns required by the workflows from the raw export."""
    return frames.project_columns(
        table(spark, data_dir, "assignments"), ["row_id", *ASSIGNMENT_COLUMNS]
    )


def align_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align the revised export to the schema of the earlier one."""
    before, after = tables(spark, data_dir, "assignments", "assignments_revised")
    return frames.align_schema(after, before.schema)


def append_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the revisions to the norms, keeping the schema of the norms table."""
    return frames.append_rows(*tables(spark, data_dir, "boq_norms", "norm_revisions"))


def union_widening(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the two raw exports, keeping all columns from both."""
    return frames.union_widening(
        *tables(spark, data_dir, "assignments", "assignments_revised")
    )


def with_row_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a row number to each assignment, ordered by item, activity and row ID."""
    assignments = _load_assignments(spark, data_dir).select(*_ID_COLUMNS)
    return ordering.with_row_id(
        assignments, ["user_field_130", "task_id", "row_id"], "position"
    )


def filter_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the material assignments."""
    return cleaning.filter_type(_load_assignments(spark, data_dir), MATERIAL).select(
        "row_id", *ASSIGNMENT_COLUMNS
    )


def filter_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the labor and equipment assignments."""
    return cleaning.filter_types(
        _load_assignments(spark, data_dir), DERIVED_TYPES
    ).select("row_id", *ASSIGNMENT_COLUMNS)


def material_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum material quantities by activity and item. These totals are the basis of all derived units."""
    return derivation.aggregate_material_totals(_load_assignments(spark, data_dir))


def attach_material_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each equipment row to the material totals for its activity and item."""
    assignments = _load_assignments(spark, data_dir)
    return derivation.attach_material_totals(
        _select_equipment(assignments),
        derivation.aggregate_material_totals(assignments),
    )


def attach_norms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each equipment row to every norm row for its item and resource."""
    return derivation.attach_norms(
        _select_equipment(_load_assignments(spark, data_dir)),
        _load_norms(spark, data_dir),
    )


def lookup_norm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the single effective rate for each equipment row."""
    return derivation.lookup_norm(
        _select_equipment(_load_assignments(spark, data_dir)),
        _load_norms(spark, data_dir),
    )


def flag_calc_ok(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each equipment row has both a norm and a material budget."""
    flagged = derivation.flag_calc_ok(_load_equipment_basis(spark, data_dir))
    return flagged.select(*_ID_COLUMNS, "target_qty_mat", "norm", "calc_ok")


def derive_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the quantities of each equipment row."""
    derived = _load_equipment_basis(spark, data_dir).withColumns(
        derivation.derived_quantities()
    )
    return derived.select(*_ID_COLUMNS, *QUANTITY_COLUMNS)


def update_where(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite equipment quantities with derived values where `calc_ok` is true, leaving other rows unchanged."""
    flagged = derivation.flag_calc_ok(_load_equipment_basis(spark, data_dir))
    updated = updates.update_where(
        flagged, F.col("calc_ok"), derivation.derived_quantities()
    )
    return updated.select(*_ID_COLUMNS, *QUANTITY_COLUMNS)


def update_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each norm row with the rate from the latest revision for its key."""
    revisions = cleaning.prepare_norms(table(spark, data_dir, "norm_revisions"))
    return updates.update_by_key(
        _load_norms(spark, data_dir), revisions, NORM_KEY, REVISION_ORDER, ["norm"]
    )


def first_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first status of each activity."""
    return generation.first_status(_load_assignments(spark, data_dir))


def inherit_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each assignment's status alongside the status inherited by rows generated from it."""
    assignments = _load_assignments(spark, data_dir)
    return generation.inherit_status(
        assignments.select("row_id", "task_id", STATUS_COLUMN),
        generation.first_status(assignments),
    )


def expand_by_boq(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each assignment to every norm row for its item."""
    sources = _load_assignments(spark, data_dir).select(
        "row_id", "task_id", "user_field_130"
    )
    return generation.expand_by_boq(
        sources, _load_norms(spark, data_dir).drop("remarks")
    )


def build_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the new equipment rows without deriving their quantities."""
    return generation.build_assignments(
        expand_by_boq(spark, data_dir), F.lit("Nonlabor"), F.lit("")
    )


def only_before(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rows whose (activity, resource) key appears only in the earlier export."""
    return diff.only_before(*_load_exports(spark, data_dir), SNAPSHOT_KEY)


def only_after(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rows whose (activity, resource) key appears only in the revised export."""
    return diff.only_after(*_load_exports(spark, data_dir), SNAPSHOT_KEY)


def in_both(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner join the two exports on activity and resource."""
    return diff.join_common_rows(*_load_exports(spark, data_dir), SNAPSHOT_KEY)


def _load_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.prepare_assignments(table(spark, data_dir, "assignments"))


def _load_norms(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.prepare_norms(table(spark, data_dir, "boq_norms"))


def _select_equipment(rows: DataFrame) -> DataFrame:
    return cleaning.filter_type(rows, NONLABOR).select(*_ID_COLUMNS)


def _load_equipment_basis(spark: SparkSession, data_dir: str) -> DataFrame:
    return derivation.attach_derivation_inputs(
        _load_assignments(spark, data_dir), _load_norms(spark, data_dir), [NONLABOR]
    )


def _load_exports(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    exports = tables(spark, data_dir, "assignments", "assignments_revised")
    return [cleaning.clean_columns(export, SNAPSHOT_KEY) for export in exports]
