"""Basic DataFrame operators: projections, unions and aggregations."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from normwright.functions.sql import quoted


def with_columns(df: DataFrame, /, **columns: Column | str) -> DataFrame:
    """Add or replace columns, each given as a Column or a SQL expression."""
    return df.withColumns(
        {
            name: F.expr(value) if isinstance(value, str) else value
            for name, value in columns.items()
        }
    )


def aggregate_by(df: DataFrame, keys: Iterable[str], /, **aggregates: str) -> DataFrame:
    """Group by `keys` and compute the named SQL aggregates. Spark partially aggregates before the shuffle."""
    return df.groupBy(*keys).agg(
        *(F.expr(f"{expr} AS {name}") for name, expr in aggregates.items())
    )


def observe(df: DataFrame, /, **aggregates: str) -> tuple[DataFrame, Observation]:
    """Attach named SQL aggregates to `df` as metrics, collected by its first action without an extra pass."""
    observation = Observation()
    return (
        df.observe(
            observation,
            *(F.expr(f"{expr} AS {name}") for name, expr in aggregates.items()),
        ),
        observation,
    )


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename all columns at once, so names can be swapped. Names missing from `df` are ignored."""
    lowercase_mapping = {old.lower(): new for old, new in mapping.items()}
    return df.toDF(*(lowercase_mapping.get(name.lower(), name) for name in df.columns))


def project_columns(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Select `columns` in the given order. Names are quoted, so dots are treated literally."""
    return df.selectExpr(*map(quoted, columns))


def fill_zero(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace null with 0 in numeric `columns`."""
    return df.fillna(0, subset=[quoted(name) for name in columns])


def align_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select, reorder and cast the columns of `df` to match `schema`, filling missing columns with null."""
    existing_columns = {name.lower() for name in df.columns}
    padded_df = df.withColumns(
        {
            field.name: F.lit(None)
            for field in schema
            if field.name.lower() not in existing_columns
        }
    )
    current_types = {field.name.lower(): field.dataType for field in padded_df.schema}
    casts = {
        field.name: F.col(quoted(field.name)).cast(field.dataType)
        for field in schema
        if current_types[field.name.lower()] != field.dataType
    }
    return project_columns(padded_df.withColumns(casts), schema.names)


def append_rows(df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Align `new_df` to the schema of `df` and append its rows without deduplicating."""
    return df.union(align_schema(new_df, df.schema))


def union_widening(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )
