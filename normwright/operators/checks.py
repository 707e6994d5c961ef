"""Input validation that runs before a job starts processing."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from normwright.errors import InvalidRowsError, MissingColumnsError
from normwright.functions.sql import quoted

MAX_ROWS_IN_MESSAGE = 20


def require_inputs(**inputs: tuple[DataFrame, Iterable[str]]) -> None:
    """Validate inputs given as `label=(df, columns)`, raising a single error that lists all missing columns.

    Names are compared case-insensitively, as Spark resolves them. No data is read.
    """
    errors = []
    for label, (df, columns) in inputs.items():
        existing_columns = {name.lower() for name in df.columns}
        if missing := [
            name
            for name in dict.fromkeys(columns)
            if name.lower() not in existing_columns
        ]:
            errors.append(f"{label} lacks required columns: {', '.join(missing)}")
    if errors:
        raise MissingColumnsError("; ".join(errors))


def require_columns(df: DataFrame, columns: Iterable[str], label: str) -> None:
    """Raise an error listing any `columns` missing from `df`. `label` identifies the input in the message."""
    require_inputs(**{label: (df, columns)})


def filter_outside_domain(
    df: DataFrame, column: str, allowed: Sequence[str]
) -> DataFrame:
    """Return the rows where `column` is null or not in `allowed`."""
    return df.filter(~F.coalesce(F.col(quoted(column)).isin(*allowed), F.lit(False)))


def validate_domain(df: DataFrame, column: str, allowed: Sequence[str]) -> None:
    """Raise an error if `column` contains a null or a value not in `allowed`."""
    require_no_rows(
        filter_outside_domain(df, column, allowed),
        f"{column} must be one of {', '.join(allowed)}",
    )


def require_no_rows(invalid_rows: DataFrame, rule: str) -> None:
    """Raise an error with the violated `rule`, the row count and sample rows if `invalid_rows` is not empty."""
    if sample_rows := invalid_rows.take(MAX_ROWS_IN_MESSAGE):
        count = (
            len(sample_rows)
            if len(sample_rows) < MAX_ROWS_IN_MESSAGE
            else invalid_rows.count()
        )
        formatted_rows = "\n".join(f"  {row.asDict()}" for row in sample_rows)
        raise InvalidRowsError(
            f"{rule}; {count} offending row(s), among them:\n{formatted_rows}"
        )
