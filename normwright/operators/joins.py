"""Null-safe equi-joins: null keys match each other, as blank cells do in a spreadsheet lookup.

Only a fixed-size bitmap is broadcast explicitly. Spark broadcasts a join side only when it is below the threshold.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from normwright.functions.sql import quoted
from normwright.operators.frames import with_columns, aggregate_by, union_widening
from normwright.operators.skew import (
    NO_HOT_VALUES,
    HotValues,
    sample_hot_values,
    is_small_for_cluster,
    is_unsafe_to_broadcast,
    get_parallelism,
    will_be_broadcast,
)
from normwright.sources.scratch import materialize, materialize_with_count

# A column name shared by both sides, or a (left, right) pair of names.
JoinKey = str | tuple[str, str]

ROWS_PER_TILE = 100_000

# Use several salts per task so a hot key is distributed evenly despite hash collisions.
_SALTS_PER_TASK = 8

# The key bitmap takes at most 16 MB. With 14 million keys, its false positive rate is about 10%.
BITMAP_BITS = 1 << 27
_BITS_PER_ROW = 4096


def join_on(
    left: DataFrame, right: DataFrame, keys: Sequence[JoinKey], how: str = "inner"
) -> DataFrame:
    """Perform a null-safe inner, left, semi or anti join, dropping the right key columns."""
    if how not in ("inner", "left", "semi", "anti"):
        raise ValueError(f"unsupported join type: {how}")
    aliases = {
        right_key: f"_right_{position}"
        for position, (_, right_key) in enumerate(_normalize_join_keys(keys))
    }
    condition = " AND ".join(
        f"{quoted(left_key)} <=> {aliases[right_key]}"
        for left_key, right_key in _normalize_join_keys(keys)
    )
    return left.join(right.withColumnsRenamed(aliases), F.expr(condition), how).drop(
        *aliases.values()
    )


def join_salted(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[JoinKey],
    how: str = "inner",
    *,
    hot: HotValues | None = None,
    spread_by: Sequence[str] = ("row_id",),
    fans_out: bool = False,
) -> DataFrame:
    """Join like `join_on`, salting hot keys to handle a large, skewed left side.

    Left rows with a hot key are salted by a hash of `spread_by`, and matching right rows are replicated per salt.
    Adaptive query execution alone detects this skew late, because it measures bytes and such rows compress well.

    Hot values are sampled from `left` unless `hot` is given. If `left` is itself a join result, pass the hot values
    of its source table. Set `fans_out` when the join multiplies rows, so that even a small input uses all cores.
    A right side flagged by `is_unsafe_to_broadcast` is shuffled instead of broadcast.
    """
    if is_unsafe_to_broadcast(right):
        right = right.hint("merge")
    elif hot != NO_HOT_VALUES and not fans_out and will_be_broadcast(right):
        return join_on(left, right, keys, how)
    key_pairs = _normalize_join_keys(keys)
    hot = (
        sample_hot_values(left, [left_key for left_key, _ in key_pairs])
        if hot is None
        else hot
    )
    join_fn = (
        _join_with_fixed_partitions
        if fans_out and is_small_for_cluster(left)
        else join_on
    )
    if not all(hot.get(left_key) for left_key, _ in key_pairs):
        return join_fn(left, right, keys, how)

    def is_hot_sql(side_index: int) -> str:
        key_types = dict(left.select(*(left_key for left_key, _ in key_pairs)).dtypes)
        return " AND ".join(
            f"xxhash64(CAST({pair[side_index]} AS {key_types[pair[0]]})) IN ({', '.join(f'{value}L' for value in hot[pair[0]])})"
            for pair in key_pairs
        )

    num_salts = _SALTS_PER_TASK * get_parallelism(left.sparkSession)
    salt_columns_sql = (
        ", ".join(name for name in spread_by if name in left.columns) or "*"
    )
    salted_left = with_columns(
        left,
        _salt=f"if({is_hot_sql(0)}, pmod(xxhash64({salt_columns_sql}), {num_salts}), 0)",
    )
    replicated_right = with_columns(
        right, _salt=f"explode(sequence(0L, if({is_hot_sql(1)}, {num_salts - 1}, 0)))"
    )
    return join_fn(salted_left, replicated_right, [*keys, "_salt"], how).drop("_salt")


def semi_join(
    rows: DataFrame,
    other: DataFrame,
    keys: Sequence[JoinKey],
    hot: HotValues | None = NO_HOT_VALUES,
) -> DataFrame:
    """Return the `rows` whose key occurs at least once in `other`. Salt the `hot` values, sampling them if None."""
    return join_salted(rows, _distinct_keys(other, keys), keys, "semi", hot=hot)


def anti_join(
    rows: DataFrame,
    other: DataFrame,
    keys: Sequence[JoinKey],
    hot: HotValues = NO_HOT_VALUES,
) -> DataFrame:
    """Return the `rows` whose key does not occur in `other`. Salt the `hot` values."""
    return join_salted(rows, _distinct_keys(other, keys), keys, "anti", hot=hot)


def split_join_candidates(
    rows: DataFrame, other: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split `rows`, without shuffling them, into possible matches and definite non-matches for the keys in `other`."""
    common_types = rows.select(*keys).union(other.select(*keys)).dtypes
    bit_index_sql = (
        f"pmod(xxhash64({_struct_key_sql(keys, common_types)}), {BITMAP_BITS})"
    )
    bit_columns = {
        "_bucket": f"{bit_index_sql} DIV {_BITS_PER_ROW}",
        "_bit": f"{bit_index_sql} % {_BITS_PER_ROW}",
    }
    set_bits = (
        with_columns(other, **bit_columns).select(*bit_columns).repartition("_bucket")
    )
    bitmap = aggregate_by(
        set_bits,
        ["_bucket"],
        _bits=f"substring(bitmap_construct_agg(_bit), 1, {_BITS_PER_ROW // 8})",
    )

    probed_df = with_columns(rows, **bit_columns).join(
        F.broadcast(materialize(bitmap)), "_bucket", "left"
    )
    is_bit_set = F.expr(
        "getbit(int(conv(hex(substring(_bits, int(_bit DIV 8) + 1, 1)), 16, 10)), int(_bit % 8)) <=> 1"
    )
    return probed_df.filter(is_bit_set).drop("_bits", *bit_columns), probed_df.filter(
        ~is_bit_set
    ).drop("_bits", *bit_columns)


def join_sparse(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Left join on an id that few left rows match, shuffling only candidate rows. Null keys never match."""
    if will_be_broadcast(right) and not is_unsafe_to_broadcast(right):
        return left.join(right, key, "left")
    candidates_df, unmatched_df = split_join_candidates(left, right, [key])
    return union_widening(
        candidates_df.join(right.hint("merge"), key, "left"), unmatched_df
    )


def count_rows_by_key(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Count `left_rows` and `right_rows` for each key in either table, in one shuffle of partial counts."""
    tagged_keys = left.selectExpr(*keys, "true AS _left").union(
        right.selectExpr(*keys, "false AS _left")
    )
    return aggregate_by(
        tagged_keys, keys, left_rows="count_if(_left)", right_rows="count_if(NOT _left)"
    )


def join_many_to_many(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Full outer join on keys that may be skewed on both sides. `in_left` and `in_right` flag the sides present.

    A key with a few thousand rows per side produces millions of pairs, which neither sampling nor input size
    reveals, and adaptive query execution cannot split a full outer join. Keys are therefore counted exactly, and
    each heavy key is split into a grid of tiles of about `ROWS_PER_TILE` output rows. A left row is assigned to one
    grid row (band) and a right row to one grid column, so each pair is joined in exactly one tile.
    """
    grids, heavy_key_count = materialize_with_count(
        _plan_heavy_key_grids(left, right, keys)
    )
    if heavy_key_count:
        sides = [
            _place(left, grids, keys, "_band", "_column"),
            _place(right, grids, keys, "_column", "_band"),
        ]
        tile_columns = [*keys, "_band", "_column"]
    else:
        sides, tile_columns = [
            with_columns(side, _paired="false") for side in (left, right)
        ], keys
    tile_sql = _struct_key_sql(tile_columns, sides[0].select(*tile_columns).dtypes)
    # Structs have no sort prefix for fast comparisons, so lead the join key with the struct's hash.
    sides = [
        with_columns(side, _hash=f"xxhash64({tile_sql})", _tile=tile_sql).drop(
            *tile_columns
        )
        for side in sides
    ]
    if heavy_key_count:
        # An explicit partition count stops Spark from coalescing the tiles based on their small input size.
        sides = [
            side.repartition(get_parallelism(left.sparkSession), "_hash", "_tile")
            for side in sides
        ]

    tiled_left = sides[0].withColumnRenamed("_paired", "_left")
    tiled_right = sides[1].withColumnRenamed("_paired", "_right")
    joined_df = tiled_left.join(tiled_right, ["_hash", "_tile"], "full")
    flagged_df = with_columns(
        joined_df, in_left="_left IS NOT NULL", in_right="_right IS NOT NULL"
    )
    result_df = flagged_df.filter("in_left AND in_right OR NOT coalesce(_left, _right)")
    return result_df.selectExpr(
        *(f"_tile.{key}" for key in keys), "* EXCEPT (_hash, _tile, _left, _right)"
    )


def _place(
    df: DataFrame, grids: DataFrame, keys: Sequence[str], hash_axis: str, other: str
) -> DataFrame:
    """Assign heavy-key rows to grid tiles by hashing along `hash_axis` and replicating along the `other` axis.

    `_paired` flags heavy-key rows that have a match on the other side, even if a given tile contains none.
    """
    coordinates = {
        hash_axis: f"pmod(xxhash64({', '.join(map(quoted, df.columns))}), coalesce({hash_axis}s, 1))",
        other: f"explode(sequence(0L, coalesce({other}s, 1) - 1))",
    }
    return with_columns(
        join_on(df, grids, keys, "left"), _paired="_paired <=> true", **coordinates
    ).drop("_bands", "_columns")


def _plan_heavy_key_grids(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the keys whose join output exceeds `ROWS_PER_TILE`, with grid dimensions `_bands` and `_columns`."""

    def split_count_sql(row_count: str, other: str) -> str:
        return f"greatest(1, ceil({row_count} / greatest(sqrt({ROWS_PER_TILE}), {ROWS_PER_TILE} / greatest({other}, 1))))"

    output_rows_sql = "double(greatest(left_rows, 1)) * greatest(right_rows, 1)"
    heavy_keys = count_rows_by_key(left, right, keys).filter(
        f"{output_rows_sql} > {ROWS_PER_TILE}"
    )
    return heavy_keys.selectExpr(
        *keys,
        f"{split_count_sql('left_rows', 'right_rows')} AS _bands",
        f"{split_count_sql('right_rows', 'left_rows')} AS _columns",
        "least(left_rows, right_rows) > 0 AS _paired",
    )


def _join_with_fixed_partitions(
    left: DataFrame, right: DataFrame, keys: Sequence[JoinKey], how: str
) -> DataFrame:
    """Join like `join_on` with a fixed partition count. This adds no extra shuffle unless `right` is broadcast."""
    left_keys, right_keys = zip(*_normalize_join_keys(keys))
    key_types = left.select(*left_keys).dtypes
    partitioned_df = with_columns(
        left, _key=_struct_key_sql(left_keys, key_types)
    ).repartition(get_parallelism(left.sparkSession), "_key")
    return partitioned_df.join(
        with_columns(right, _key=_struct_key_sql(right_keys, key_types)).drop(
            *right_keys
        ),
        "_key",
        how,
    ).drop("_key")


def _struct_key_sql(columns: Sequence[str], dtypes: Sequence[tuple[str, str]]) -> str:
    """Build the SQL for a struct used as both partition key and join key. Its null fields compare equal.

    Both sides must have identical types, or the join would cast the key and shuffle again.
    """
    return f"CAST(struct({', '.join(columns)}) AS struct<{', '.join(f'{name}: {dtype}' for name, dtype in dtypes)}>)"


def _normalize_join_keys(keys: Sequence[JoinKey]) -> list[tuple[str, str]]:
    return [(key, key) if isinstance(key, str) else key for key in keys]


def _distinct_keys(right: DataFrame, keys: Sequence[JoinKey]) -> DataFrame:
    """Deduplicate the right join keys, since Spark cannot split a hot key on the right of a semi or anti join."""
    return right.select(
        *(right_key for _, right_key in _normalize_join_keys(keys))
    ).distinct()
