"""String functions for normalizing and tokenizing spreadsheet keys, types and descriptions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from normwright.functions.numbers import number_text
from normwright.functions.sql import (
    begins_and_ends_within,
    isolate_codegen,
    literal,
    quoted,
)

# All Unicode whitespace characters; the last one is the ideographic space (U+3000).
WHITE_SPACE = "".join(filter(str.isspace, map(chr, range(0x3000 + 1))))


def clean_text(col: Column | str) -> Column:
    """Convert a key of any type to a trimmed string. Fractional types use `number_text`, so 101.0 becomes `101`."""
    value = F.col(quoted(col)) if isinstance(col, str) else col
    number_str = number_text(value.cast("string").try_cast("double"))
    return F.when(
        F.typeof(value).rlike(r"^(double|float|decimal\(\d+,[1-9])"), number_str
    ).otherwise(strip_text(col))


def strip_text(col: Column | str) -> Column:
    """Strip leading and trailing whitespace, including the tabs, newlines and no-break spaces that `trim` ignores.

    Trimming a set of characters costs several times as much as reading the value. When the column is passed by name,
    trimming is skipped for strings that start and end with visible ASCII, as nearly all keys do.
    """
    if isinstance(col, Column):
        return F.btrim(col, F.lit(WHITE_SPACE))
    text = f"CAST({quoted(col)} AS string)"
    is_trimmed = begins_and_ends_within(text, "!", "z")
    return F.expr(
        isolate_codegen(
            f"if({is_trimmed}, {text}, btrim({text}, {literal(WHITE_SPACE)}))"
        )
    )


def clean_resource_type(name: str) -> Column:
    """Trim a resource type column like `strip_text`, with an expression small enough to inline in every filter."""
    is_canonical = f"{name} IN ('Labor', 'Material', 'Nonlabor')"
    return F.expr(f"if({is_canonical}, {name}, btrim({name}, {literal(WHITE_SPACE)}))")


def fold_case(col: Column | str) -> Column:
    """Lowercase text for case-insensitive comparison."""
    return F.lower(col)


def title_case(col: Column | str) -> Column:
    """Capitalize each sequence of letters, so `non-labor` becomes `Non-Labor`; `initcap` only splits on spaces."""
    segments = F.regexp_extract_all(col, F.lit(r"\p{L}+|\P{L}+"), 0)
    return F.array_join(F.transform(segments, F.initcap), "")


def words(col: Column | str) -> Column:
    """Extract the distinct lowercase words from text. Null returns an empty array."""
    return F.array_distinct(_extract_matches(col, r"[\p{L}\p{M}\p{N}]+"))


def clauses(col: Column | str) -> Column:
    """The lower-cased clauses of a description, in order: `Tile floors, light duty` has two. None for null."""
    return F.transform(_extract_matches(col, r"[^,;:\s][^,;:\n]*"), strip_text)


def _extract_matches(col: Column | str, pattern: str) -> Column:
    return F.regexp_extract_all(
        fold_case(F.coalesce(col, F.lit(""))), F.lit(pattern), 0
    )
