"""Clean raw exports, norms and feeds by trimming keys and parsing numeric quantities."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StructField

from normwright.columns import (
    DERIVED_TYPES,
    KEY_TEXT_COLUMNS,
    LABOR,
    NORM_KEY,
    QUANTITY_COLUMNS,
)
from normwright.functions import number_text, title_case, to_number
from normwright.functions.sql import has_type, nan_to_null
from normwright.functions.text import clean_resource_type, strip_text
from normwright.operators.frames import with_columns, fill_zero


def clean_columns(
    df: DataFrame,
    text: Sequence[str] = (),
    numbers: Sequence[str] = (),
    *,
    zero_fill: bool = False,
) -> DataFrame:
    """Trim the `text` columns and parse the `numbers` columns, skipping any that are not in `df`.

    Unparseable values become null, or 0 with `zero_fill`. Both kinds of column accept string or numeric input, so
    the operation is idempotent.
    """
    cleaned_columns, parsed_names = {}, []
    for field in df.schema:
        name = field.name
        if name.lower() in text:
            cleaned_columns[name] = _as_clean_text(field)
        elif name.lower() in numbers:
            is_numeric = isinstance(field.dataType, NumericType)
            cleaned_columns[name] = (
                F.expr(nan_to_null(f"double({name})"))
                if is_numeric
                else to_number(name)
            )
            parsed_names.append(name)
    result = df.withColumns(cleaned_columns)
    return fill_zero(result, parsed_names) if zero_fill else result


def _as_clean_text(field: StructField) -> Column:
    if isinstance(field.dataType, NumericType):
        return number_text(field.name)
    return (
        clean_resource_type(field.name)
        if field.name in ("rsrc_type", "resource_type")
        else strip_text(field.name)
    )


def prepare_assignments(
    assignments: DataFrame, *, zero_fill: bool = False
) -> DataFrame:
    """Trim the keys and resource type and parse the quantities of assignments or assignment edits."""
    return clean_columns(
        assignments, KEY_TEXT_COLUMNS, QUANTITY_COLUMNS, zero_fill=zero_fill
    )


def prepare_norms(
    norms: DataFrame, *, zero_fill: bool = False, strip_type: bool = True
) -> DataFrame:
    """Trim the keys and resource type and parse the rate of norms or norm revisions.

    `row_id` is renamed to `norm_row_id` to avoid colliding with the assignment's `row_id` in joins.
    """
    text_columns = [*NORM_KEY, "resource_type"] if strip_type else NORM_KEY
    return clean_columns(
        norms, text_columns, ["norm"], zero_fill=zero_fill
    ).withColumnRenamed("row_id", "norm_row_id")


def prepare_reports(reports: DataFrame, *, zero_fill: bool = False) -> DataFrame:
    """Trim the keys and parse the quantity in site reports of installed material."""
    return clean_columns(reports, ["task_id", "boq_item"], ["qty"], zero_fill=zero_fill)


def filter_types(assignments: DataFrame, types: Sequence[str]) -> DataFrame:
    """Filter prepared assignments to the given resource `types`, ignoring case."""
    return assignments.filter(has_type(*types))


def filter_type(assignments: DataFrame, resource_type: str) -> DataFrame:
    """Filter prepared assignments to one resource type, ignoring case."""
    return filter_types(assignments, [resource_type])


def split_by_norm_type(norms: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split prepared norms into valid rows (type normalized to Labor or Nonlabor) and rejects (type title-cased)."""
    is_valid = has_type(*DERIVED_TYPES, column="resource_type")
    normalized_type = (
        f"if({has_type(LABOR, column='resource_type')}, 'Labor', 'Nonlabor')"
    )
    return (
        with_columns(norms.filter(is_valid), resource_type=normalized_type),
        with_columns(
            norms.filter(f"NOT {is_valid}"), resource_type=title_case("resource_type")
        ),
    )
