"""Spark SQL expression builders for use in `selectExpr`, `filter`, `with_columns` and `aggregate_by`."""

from collections.abc import Iterable


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, since headers such as `BOQ Item No.` contain dots."""
    return "`" + name.replace("`", "``") + "`"


def literal(text: str) -> str:
    """Escape and quote `text` as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def string_array_literal(values: Iterable[str]) -> str:
    """Build an `array<string>` literal from `values`, which may be empty."""
    return f"CAST(array({', '.join(map(literal, values))}) AS array<string>)"


def nan_to_null(expr: str) -> str:
    """Build an expression that replaces NaN in `expr` with null."""
    return f"nanvl({expr}, NULL)"


def sum_or_zero(expr: str, where: str | None = None) -> str:
    """Build a sum of `expr` over rows matching `where`, ignoring null and NaN values and defaulting to 0."""
    filter_clause = f" FILTER (WHERE {where})" if where else ""
    return nan_to_null(f"coalesce(sum({nan_to_null(expr)}){filter_clause}, 0D)")


def is_finite(expr: str) -> str:
    """Build a predicate checking that `expr` is a number other than infinity or NaN."""
    return f"(abs({expr}) < double('inf'))"


def begins_and_ends_within(text: str, low: str, high: str) -> str:
    """Build a predicate checking that `text` starts and ends in an ASCII range. Compares bytes without decoding."""
    last_byte = f"substring(CAST({text} AS binary), -1)"
    stop = ord(high) + 1
    return f"{text} >= '{low}' AND {text} < '{chr(stop)}' AND {last_byte} >= X'{ord(low):x}' AND {last_byte} < X'{stop:x}'"


def isolate_codegen(expr: str) -> str:
    """Reference `expr` twice so that subexpression elimination evaluates it once, in a separate generated method.

    Inlining seven cleaned columns into one method costs many seconds of JVM compilation in every stage.
    """
    return f"least({expr}, {expr})"


def has_type(*types: str, column: str = "rsrc_type") -> str:
    """Build a case-insensitive predicate checking that a trimmed resource type is in `types`. Never evaluates to null.

    The column is referenced only once: Spark inlines its cleaning expression at each reference, and oversized
    generated code is not compiled.
    """
    type_literals = ", ".join(literal(name.lower()) for name in types)
    return (
        f"coalesce(lower({column}) IN ({type_literals}), false)" if types else "false"
    )
