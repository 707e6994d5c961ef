"""Ordered computations that avoid sending a whole table or a whole skewed group to one task.

A window function processes each group in a single task. Here, large groups are first range-partitioned into slices
of consecutive rows. Each slice is scanned independently, and one summary row per slice carries state between them.
"""

from collections.abc import Sequence
from itertools import accumulate
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from normwright.operators.frames import with_columns, aggregate_by, union_widening
from normwright.operators.joins import join_on, join_salted
from normwright.sources.scratch import materialize, materialize_with_count

ROWS_PER_WINDOW = 100_000
VERSIONS_PER_JOIN = 32

_OFFSETS_SCHEMA = pa.schema(
    {"_slice": pa.int32(), "_lowest": pa.int64(), "_start": pa.int64()}
)
_FRAME_THROUGH_CURRENT_ROW = "ROWS UNBOUNDED PRECEDING"
_FRAME_BEFORE_CURRENT_ROW = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"


class ScanExpression(NamedTuple):
    """A window computation, defined by SQL templates for the four steps of a sliced scan."""

    within: str
    summary: str
    across: str
    merge: str


def running_sum(value: str) -> ScanExpression:
    """Build a per-group cumulative sum of `value`, including the current row. `value` must be non-null."""
    return ScanExpression(
        within=f"sum({value}) OVER ({{window}} {_FRAME_THROUGH_CURRENT_ROW})",
        summary=f"sum({value})",
        across=f"sum({{summary}}) OVER ({{window}} {_FRAME_BEFORE_CURRENT_ROW})",
        merge="{within} + coalesce({across}, 0)",
    )


def running_max(value: str) -> ScanExpression:
    """Build a per-group cumulative maximum of `value`, including the current row and ignoring nulls."""
    return ScanExpression(
        within=f"max({value}) OVER ({{window}} {_FRAME_THROUGH_CURRENT_ROW})",
        summary=f"max({value})",
        across=f"max({{summary}}) OVER ({{window}} {_FRAME_BEFORE_CURRENT_ROW})",
        merge="greatest({within}, {across})",
    )


def previous_row(*columns: str) -> ScanExpression:
    """Build a struct of `columns` from the previous row in the group; null on the first row."""
    return _adjacent_row("lag", "max_by", columns)


def next_row(*columns: str) -> ScanExpression:
    """Build a struct of `columns` from the next row in the group; null on the last row."""
    return _adjacent_row("lead", "min_by", columns)


def _adjacent_row(
    offset_fn: str, boundary_fn: str, columns: Sequence[str]
) -> ScanExpression:
    struct_sql = f"struct({', '.join(columns)})"
    return ScanExpression(
        within=f"{offset_fn}({struct_sql}) OVER ({{window}})",
        summary=f"{boundary_fn}({struct_sql}, struct({{order}}))",
        across=f"{offset_fn}({{summary}}) OVER ({{window}})",
        merge="coalesce({within}, {across})",
    )


def scan_groups(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    /,
    **columns: ScanExpression,
) -> DataFrame:
    """Add window `columns` partitioned by `keys`. `order_by` must order each group without ties.

    Group sizes are checked first: if none exceeds `ROWS_PER_WINDOW`, a plain window function is used.
    """
    if (
        aggregate_by(df, keys, _rows="count(*)")
        .filter(f"_rows > {ROWS_PER_WINDOW}")
        .isEmpty()
    ):
        return _scan_with_window(df, keys, order_by, columns)
    return scan_sliced(df, keys, order_by, **columns)


def scan_sliced(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    /,
    **columns: ScanExpression,
) -> DataFrame:
    """Like `scan_groups`, for groups that are known to be too large for one task."""
    # Range bounds are sampled and can change on recomputation, so materialize the slices before using them.
    sliced_df = materialize(
        with_columns(
            df.repartitionByRange(*keys, *order_by), _slice="spark_partition_id()"
        )
    )
    slice_keys = [*keys, "_slice"]
    carry_columns = {f"_carried_{name}": scan for name, scan in columns.items()}
    order_sql = ", ".join(order_by)
    cross_slice_window = _window_spec_sql(keys, ["_slice"])

    summary_exprs = {
        name: scan.summary.format(order=order_sql)
        for name, scan in carry_columns.items()
    }
    summaries = aggregate_by(sliced_df, slice_keys, **summary_exprs)
    carry_df = summaries.selectExpr(
        *slice_keys,
        f"count(*) OVER (PARTITION BY {', '.join(keys)}) AS _slices",
        *(
            f"{scan.across.format(summary=name, window=cross_slice_window)} AS {name}"
            for name, scan in carry_columns.items()
        ),
    )
    # Only a slice's first and last groups can span other slices, so at most two rows per slice are broadcast.
    cross_slice_df = F.broadcast(carry_df.filter("_slices > 1"))

    scanned_df = join_on(
        _scan_with_window(sliced_df, slice_keys, order_by, columns),
        cross_slice_df,
        slice_keys,
        "left",
    )
    merge_exprs = {
        name: scan.merge.format(within=name, across=f"_carried_{name}")
        for name, scan in columns.items()
    }
    return with_columns(scanned_df, **merge_exprs).drop(
        "_slice", "_slices", *carry_columns
    )


def with_row_id(
    df: DataFrame,
    order_by: Sequence[str],
    name: str = "row_id",
    *,
    first: int = 1,
    span: str | None = None,
) -> DataFrame:
    """Assign consecutive row ids starting at `first`, ordered by the `order_by` columns.

    If given, the `span` column sets how many ids each row reserves, e.g. one per line for a row representing a file.
    """
    # Range bounds are sampled and can change on recomputation, so materialize slices and positions before using them.
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    sliced_df = materialize(
        with_columns(
            sorted_df,
            _slice="spark_partition_id()",
            _place="monotonically_increasing_id()",
        )
    )
    slice_stats = sorted(
        aggregate_by(
            sliced_df, ["_slice"], _rows=f"sum({span or 1})", _lowest="min(_place)"
        ).collect()
    )
    start_ids = accumulate((row._rows for row in slice_stats), initial=first)
    offsets = pa.Table.from_pylist(
        [
            {**row.asDict(), "_start": start}
            for row, start in zip(slice_stats, start_ids)
        ],
        _OFFSETS_SCHEMA,
    )

    row_offset_sql = (
        f"sum({span}) OVER ({_window_spec_sql(['_slice'], ['_place'])}) - {span}"
        if span
        else "_place - _lowest"
    )
    joined_df = sliced_df.join(
        F.broadcast(df.sparkSession.createDataFrame(offsets)), "_slice"
    )
    return with_columns(joined_df, **{name: f"_start + ({row_offset_sql})"}).drop(
        "_place", *_OFFSETS_SCHEMA.names
    )


def with_next_row_ids(
    new: DataFrame, existing: DataFrame, order_by: Sequence[str]
) -> DataFrame:
    """Assign row ids to `new`, starting after the highest `row_id` in `existing`."""
    return with_row_id(new, order_by, first=get_max_row_id(existing) + 1)


def get_max_row_id(df: DataFrame) -> int:
    """Return the highest `row_id`, or 0 if there is none."""
    return df.selectExpr("max(row_id)").first()[0] or 0


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], n: int, place: str
) -> DataFrame:
    """Return the first `n` rows of each group, with their 1-based rank in the column named by `place`.

    Spark turns the limit into a partial top-k before the shuffle, so skewed groups are reduced on the map side.
    """
    return with_columns(
        df, **{place: f"row_number() OVER ({_window_spec_sql(keys, order_by)})"}
    ).filter(f"{place} <= {n}")


def compute_exact_medians(
    df: DataFrame, keys: Sequence[str], value_column: str
) -> DataFrame:
    """Compute each group's exact `median` and its count of non-null values as `size`.

    Uses ranking because Spark's built-in `median` holds all distinct values of a group in one task's memory.
    """
    value_counts = materialize(
        aggregate_by(
            df.filter(f"{value_column} IS NOT NULL"),
            [*keys, value_column],
            _copies="count(*)",
        )
    )
    ranked_df = scan_groups(
        value_counts, keys, [value_column], _rank=running_sum("_copies")
    )
    ranked_with_size = join_on(
        ranked_df, aggregate_by(value_counts, keys, size="sum(_copies)"), keys
    )
    middle_values = ranked_with_size.filter(
        "size / 2 BETWEEN _rank - _copies AND _rank"
    )
    return aggregate_by(
        middle_values, keys, size="max(size)", median=f"avg({value_column})"
    )


def as_of_join(
    facts: DataFrame,
    versions: DataFrame,
    keys: Sequence[str],
    time_column: str,
    version_order: Sequence[str],
) -> DataFrame:
    """Join each fact to the version of its key in effect at its non-null `time_column`, dropping unmatched facts.

    The first column of `version_order` is the effective-from time (null means unbounded); the rest break ties. Keys
    with few versions are joined to their validity intervals. For keys with many versions that join would fan out,
    so their facts and versions are unioned into one timeline instead, costing facts + versions rows.
    """
    payload_columns = [
        *version_order,
        *(name for name in versions.columns if name not in (*keys, *version_order)),
    ]
    deduplicated_df = aggregate_by(
        versions,
        [*keys, version_order[0]],
        _version=f"max(struct({', '.join(payload_columns)}))",
    )
    version_starts = deduplicated_df.withColumnRenamed(version_order[0], "_time")
    version_counts = aggregate_by(versions, keys, _versions="count(*)")
    heavy_keys, heavy_key_count = materialize_with_count(
        version_counts.filter(f"_versions > {VERSIONS_PER_JOIN}")
    )

    def filter_by_heavy_keys(df: DataFrame, how: str) -> DataFrame:
        return join_on(df, heavy_keys, keys, how) if heavy_key_count else df

    intervals = with_columns(
        filter_by_heavy_keys(version_starts, "anti"),
        _until=f"lead(_time) OVER ({_window_spec_sql(keys, ['_time'])})",
    )
    in_interval_sql = f"coalesce(_time <= {time_column}, true) AND coalesce({time_column} < _until, true)"
    matched_df = join_salted(
        filter_by_heavy_keys(facts, "anti"), intervals, keys, spread_by=facts.columns
    ).filter(in_interval_sql)
    if heavy_key_count:
        timeline = union_widening(
            with_columns(
                filter_by_heavy_keys(facts, "semi"),
                _time=time_column,
                _is_fact="true",
                _spread="xxhash64(*)",
            ),
            with_columns(
                filter_by_heavy_keys(version_starts, "semi"), _is_fact="false"
            ),
        )
        scanned_df = scan_sliced(
            timeline,
            keys,
            ["_time", "_is_fact", "_spread"],
            _version=running_max("_version"),
        )
        matched_df = union_widening(
            matched_df, scanned_df.filter("_is_fact AND _version IS NOT NULL")
        )
    return matched_df.select(*facts.columns, "_version.*")


def _scan_with_window(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    columns: dict[str, ScanExpression],
) -> DataFrame:
    window = _window_spec_sql(keys, order_by)
    return with_columns(
        df,
        **{name: scan.within.format(window=window) for name, scan in columns.items()},
    )


def _window_spec_sql(keys: Sequence[str], order_by: Sequence[str]) -> str:
    return f"PARTITION BY {', '.join(keys)} ORDER BY {', '.join(order_by)}"
