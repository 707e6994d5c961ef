"""An exact set containment join between token sets and corpus blocks, in pure Spark SQL.

Tokens are ordered by corpus frequency, rarest first. A block that contains `needed` of a template's `size` tokens
must contain one of its first `size - needed + 1`, so only those are joined (prefix filter). The block must have at
least `needed` tokens (length filter), and so must both sides from their first common token onward (positional
filter). The remaining candidates are verified by set intersection.
"""

from pyspark.sql import DataFrame

from normwright.errors import InputError
from normwright.llm.corpus import ROW_KEY, look_up
from normwright.operators.frames import with_columns, aggregate_by
from normwright.sources.scratch import materialize

_TOKENS_RAREST_FIRST_SQL = "sort_array(collect_set(struct(frequency, token))).token"


def set_containment_join(
    occurrences: DataFrame, templates: DataFrame, threshold: float, stride: int
) -> DataFrame:
    """Return (block, template) pairs where the block has at least a `threshold` fraction of the template's token set.

    `occurrences` has a row key, a position (`place`) and a `token` for each corpus token that appears in any template,
    and may include other tokens. `templates` has a `template_id` and its `tokens`. Block n of a text spans positions
    n * `stride` up to (n + 2) * `stride`, so any span of `stride` positions fits in the block in whose first half it
    starts.

    The result has the row key, `block`, its `places` as sorted (place, token) pairs, the template's columns, its
    distinct token count (`size`), the minimum overlap (`needed`) and the actual `overlap`.
    """
    if not 0 < threshold <= 1:
        raise InputError("a containment threshold lies above 0 and is at most 1")
    frequencies = materialize(
        aggregate_by(occurrences, ["token"], frequency="count(*)")
    )
    with_frequency = look_up(occurrences, frequencies, ["token"], "inner", ROW_KEY)
    block_tokens = with_columns(
        with_frequency,
        block=f"explode(sequence(greatest(place DIV {stride} - 1, 0), place DIV {stride}))",
    )
    sorted_positions_sql = "sort_array(collect_set(struct(place, token)))"
    blocks = aggregate_by(
        block_tokens,
        [*ROW_KEY, "block"],
        held=_TOKENS_RAREST_FIRST_SQL,
        places=sorted_positions_sql,
    )

    probes = blocks.selectExpr("*", "posexplode(held) AS (held_rank, token)")
    candidates = look_up(
        probes,
        _build_prefix_index(templates, frequencies, threshold),
        ["token"],
        "inner",
        ROW_KEY,
    )
    length_filtered = candidates.filter("size(held) >= needed")
    position_filtered = length_filtered.filter(
        "least(size(held) - held_rank, size - rank) >= needed"
    )
    # The join emits a pair once per common prefix token; deduplicate by keeping only the first.
    deduplicated = with_columns(
        position_filtered, common="array_intersect(wanted, held)"
    ).filter("get(common, 0) = token")
    matches = with_columns(deduplicated, overlap="size(common)").filter(
        "overlap >= needed"
    )
    return matches.select(
        *ROW_KEY, "block", "places", *templates.columns, "size", "needed", "overlap"
    )


def _build_prefix_index(
    templates: DataFrame, frequencies: DataFrame, threshold: float
) -> DataFrame:
    """Return one row per template and prefix `token`, with its `rank` in the template's sorted tokens (`wanted`)."""
    tokens = templates.selectExpr("template_id", "explode(tokens) AS token")
    with_frequency = look_up(
        tokens, frequencies, ["token"], "left", ["template_id"]
    ).fillna(0, ["frequency"])
    with_sorted_tokens = aggregate_by(
        with_frequency, ["template_id"], wanted=_TOKENS_RAREST_FIRST_SQL
    ).join(templates, "template_id")
    with_min_overlap = with_columns(
        with_sorted_tokens,
        size="size(wanted)",
        needed=f"int(ceil(size(wanted) * {threshold}D * (1 - 1e-12)))",
    )
    return with_min_overlap.selectExpr(
        "*", "posexplode(slice(wanted, 1, size - needed + 1)) AS (rank, token)"
    )
