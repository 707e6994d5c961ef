"""Column functions for parsing and formatting spreadsheet numbers and deriving resource units from material."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from normwright.functions.sql import (
    begins_and_ends_within,
    isolate_codegen,
    literal,
    quoted,
)

_PADDING = r"[\t-\r\x1c-\x1f\x85\p{Z}]*+"
_DECIMAL = r"(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"
_NUMBER = rf"^{_PADDING}([+-]?(?:{_DECIMAL}|(?i:infinity|inf))){_PADDING}\z"


def to_number(col: Column | str) -> Column:
    """Parse a string as a double, returning null if it is invalid.

    Accepts only ASCII decimals, scientific notation and infinity, with an optional sign. A plain cast would also
    accept `1d` (a duration), `0x1p3` and `NaN`. Both approaches agree on non-hexadecimal strings that start and end
    with a digit, so those values skip the regex when the column is passed by name.
    """
    if isinstance(col, Column):
        return F.regexp_extract(col, _NUMBER, 1).try_cast("double")
    text = f"CAST({quoted(col)} AS string)"
    is_cast_safe = (
        f"{begins_and_ends_within(text, '0', '9')} AND ({text} >= '1' OR {text} < '0X')"
    )
    validated = f"CASE WHEN {is_cast_safe} THEN {text} WHEN {text} != '' THEN regexp_extract({text}, {literal(_NUMBER)}) END"
    return F.expr(isolate_codegen(f"try_cast({validated} AS double)"))


def number_text(col: Column | str) -> Column:
    """Format a numeric key as it was entered: item 101.0 becomes `101`, never `101.0` or `1.01E2`."""
    number = _to_column(col)
    integer = number.try_cast("bigint")
    return F.when(integer == number, integer.cast("string")).when(
        ~F.isnan(number), number.cast("string")
    )


def derive_units(
    total: Column | str, norm: Column | str, if_missing: float | None = None
) -> Column:
    """Compute resource units as the unrounded product of `total` and `norm`, or `if_missing` when either is null.

    Infinity times zero returns null, so NaN is never written to a table.
    """
    product = _to_column(total) * _to_column(norm)
    return F.nanvl(
        product if if_missing is None else F.coalesce(product, F.lit(if_missing)),
        F.lit(None),
    )


def _to_column(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col
