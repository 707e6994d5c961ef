"""Updates expressed as projections and joins, and deduplication to the latest row per key."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from normwright.functions.sql import quoted
from normwright.operators.frames import aggregate_by
from normwright.operators.joins import join_on


def get_latest_by_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], **aggregates: str
) -> DataFrame:
    """Return the latest row per key according to the SQL expressions in `order`, plus any named aggregates.

    Uses an aggregate rather than a window, so a hot key is reduced to one row per task before the shuffle. Also
    works on streaming DataFrames in update mode.
    """
    value_columns_sql = ", ".join(
        quoted(name) for name in df.columns if name not in keys
    )
    latest_df = aggregate_by(
        df,
        keys,
        _winner=f"max_by(struct({value_columns_sql}), struct({', '.join(order)}))",
        **aggregates,
    )
    return latest_df.select(*keys, "_winner.*", *aggregates)


def update_where(
    df: DataFrame, condition: Column, values: Mapping[str, Column]
) -> DataFrame:
    """Overwrite columns with `values`, including nulls, on rows where `condition` is true."""
    return df.withColumns(
        {
            name: F.when(condition, value).otherwise(F.col(quoted(name)))
            for name, value in values.items()
        }
    )


def update_by_key(
    df: DataFrame,
    updates: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    columns: Sequence[str],
) -> DataFrame:
    """Overwrite `columns` on rows whose key is in `updates`, using the latest update by `order`, including nulls."""
    latest_updates = aggregate_by(
        updates,
        keys,
        _update=f"max_by(struct({', '.join(columns)}), struct({', '.join(order)}))",
    )
    values = {name: F.expr(f"_update.{name}") for name in columns}
    return update_where(
        join_on(df, latest_updates, keys, "left"), F.expr("_update IS NOT NULL"), values
    ).drop("_update")
