"""Recommend resources for BOQ items and cluster items by resource mix."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from normwright.columns import NORM_KEY
from normwright.functions import clauses, words
from normwright.functions.sql import is_finite
from normwright.models.rates import train_test_split_sql
from normwright.operators.cleaning import prepare_norms
from normwright.operators.derivation import get_latest_norms
from normwright.operators.frames import with_columns, aggregate_by
from normwright.operators.joins import join_on, join_salted
from normwright.operators.ordering import top_n_per_group, with_row_id
from normwright.plans.norms import get_first_boq_lines
from normwright.sources.scratch import materialize, materialize_with_count

# Pseudo-count added to each feature's support, so that a rule based on two items does not outrank one based on fifty.
_RULE_PRIOR = 3


def recommend_item_resources(
    items: DataFrame, norms: DataFrame, count: int = 5
) -> DataFrame:
    """Rank the top `count` resources for each item without norms (`new`) and each held-out (`test`) item.

    Association rules are mined from the `train` items, e.g. "items described as `tile floors` need a tiler in 9 of 10
    cases". A resource's score is the highest confidence among its matching rules. An item's top resources are
    therefore among the top resources of its features, so pruning to `count` rules per feature is lossless.
    """
    item_resources = prepare_norms(norms).select(*NORM_KEY).dropna().distinct()
    items_with_norms = with_columns(
        item_resources.select("boq_item").distinct(), has_norms="true"
    )
    boq_lines = join_on(
        get_first_boq_lines(items, ["description", "unit"]),
        items_with_norms,
        ["boq_item"],
        "left",
    )
    split_sql = f"if(has_norms, {train_test_split_sql('line_id')}, 'new') AS split"
    features = materialize(
        _with_features(boq_lines).selectExpr(
            "boq_item", split_sql, "explode(traits) AS trait"
        )
    )

    train_features = features.filter("split = 'train'")
    cooccurrences = aggregate_by(
        join_on(train_features, item_resources, ["boq_item"]),
        ["trait", "resource_id"],
        together="count(*)",
    )
    rules = join_on(
        cooccurrences,
        aggregate_by(train_features, ["trait"], support="count(*)"),
        ["trait"],
    )
    top_rules = top_n_per_group(
        rules, ["trait"], ["together DESC", "resource_id"], count, "rank"
    )

    matched_rules = join_salted(
        features.filter("split != 'train'"),
        top_rules,
        ["trait"],
        spread_by=["boq_item"],
    )
    confidence_sql = f"together / (support + {_RULE_PRIOR})"
    scores = aggregate_by(
        matched_rules,
        ["boq_item", "split", "resource_id"],
        score=f"max({confidence_sql})",
    )
    recommendations = top_n_per_group(
        scores, ["boq_item"], ["score DESC", "resource_id"], count, "place"
    )
    return recommendations.select("boq_item", "place", "split", "resource_id")


def _with_features(boq_lines: DataFrame) -> DataFrame:
    """Add the `traits` feature array: words, clauses, clause bigrams, the unit, and `:any` as a popularity fallback."""
    features_sql = """array_distinct(concat(
        words,
        clauses,
        transform(clauses, (clause, position) -> concat_ws(', ', clause, get(clauses, position + 1))),
        array(concat_ws(': ', ':unit', unit), ':any')))"""
    return with_columns(
        with_columns(
            boq_lines, words=words("description"), clauses=clauses("description")
        ),
        traits=features_sql,
    )


def cluster_items_by_resource_mix(
    norms: DataFrame, clusters: int = 20, seed: int = 0
) -> DataFrame:
    """Cluster items with k-means on each resource's share of the item's norms.

    `distance` is the exact Euclidean distance, over all resources, from an item's resource mix to its cluster centroid.
    """
    rates = (
        get_latest_norms(prepare_norms(norms))
        .dropna()
        .filter(f"norm > 0 AND {is_finite('norm')}")
    )
    item_totals = aggregate_by(rates, ["boq_item"], summed="sum(norm)")
    shares = join_on(rates, item_totals, ["boq_item"]).selectExpr(
        *NORM_KEY, "norm / summed AS share"
    )
    mixes, row_count = materialize_with_count(shares)
    if not row_count:
        return mixes.selectExpr(
            "boq_item", "0L AS resources", "0 AS cluster_id", "0D AS distance"
        )

    vectors = materialize(_build_mix_vectors(mixes))
    model = KMeans(
        k=clusters,
        seed=seed,
        maxIter=100,
        featuresCol="mix",
        predictionCol="cluster_id",
    ).fit(vectors)
    return _compute_centroid_distances(
        mixes, materialize(model.transform(vectors).drop("mix"))
    )


def _build_mix_vectors(mixes: DataFrame) -> DataFrame:
    """Build one sparse vector per item. A JSON round trip is the only way to do so without a Python call per row."""
    resources = mixes.select("resource_id").distinct()
    resource_index, num_resources = materialize_with_count(
        with_row_id(resources, ["resource_id"], "axis", first=0)
    )
    indexed = join_salted(
        mixes, resource_index, ["resource_id"], spread_by=["boq_item"]
    )
    entries = aggregate_by(
        indexed, ["boq_item"], entries="sort_array(collect_list(struct(axis, share)))"
    )
    vector_sql = f"struct(0 AS type, {num_resources} AS size, entries.axis AS indices, entries.share AS values)"
    parsed = F.from_json(
        F.expr(f"to_json(struct({vector_sql} AS mix))"),
        StructType().add("mix", VectorUDT()),
    )
    return entries.select("boq_item", parsed["mix"].alias("mix"))


def _compute_centroid_distances(
    mixes: DataFrame, item_clusters: DataFrame
) -> DataFrame:
    """Compute each item's Euclidean distance to its cluster centroid.

    Resources missing from an item contribute the centroid's squared length minus its squared components for the
    resources that the item has.
    """
    entries = join_on(mixes, item_clusters, ["boq_item"])
    cluster_sizes = aggregate_by(item_clusters, ["cluster_id"], size="count(*)")
    share_totals = aggregate_by(
        entries, ["cluster_id", "resource_id"], summed="sum(share)"
    )
    centroids = materialize(
        with_columns(
            join_on(share_totals, cluster_sizes, ["cluster_id"]), mean="summed / size"
        )
    )
    centroid_stats = aggregate_by(
        centroids, ["cluster_id"], squared_length="sum(mean * mean)", spanned="count(*)"
    )

    item_stats = aggregate_by(
        join_on(entries, centroids, ["cluster_id", "resource_id"]),
        ["boq_item", "cluster_id"],
        resources="count(*)",
        on_own="sum((share - mean) * (share - mean))",
        covered="sum(mean * mean)",
    )
    missing_terms_sql = (
        "if(resources = spanned, 0D, greatest(squared_length - covered, 0D))"
    )
    return join_on(item_stats, centroid_stats, ["cluster_id"]).selectExpr(
        "boq_item",
        "resources",
        "cluster_id",
        f"sqrt(on_own + {missing_terms_sql}) AS distance",
    )
