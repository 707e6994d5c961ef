"""Cluster near-duplicate documents using ProbMinHash signatures, LSH banding and exact verification.

Texts whose signatures match in a band share a *bucket*, and are linked if their exact similarity meets the threshold.
The clusters are the same as if every pair in every bucket were verified, but the pairs are never materialized:

1. Deduplicate identical texts.
2. Compare each text with the pivot (most central text) of each of its buckets. This resolves most clusters of any size.
3. In buckets that still span several clusters, prune texts with too much unique shingle weight to match any other.
   Compare the remaining texts outside the bucket's largest cluster with the whole bucket.

Comparisons run in tiles of bounded size, and each tile emits only the edges that merge two of its clusters.
"""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from normwright.llm.components import connected_components
from normwright.llm.corpus import (
    look_up,
    map_text_batches,
    release_freed_memory,
    row_key,
    sanitize_text,
)
from normwright.llm.probminhash import (
    band_keys,
    probability_jaccard,
    compute_signatures,
    similarity_upper_bounds,
    weighted_shingles,
)
from normwright.llm.words import to_struct_list_array, to_struct_array
from normwright.operators.frames import with_columns, aggregate_by
from normwright.operators.skew import get_parallelism
from normwright.sources.scratch import (
    materialize,
    materialize_with_count,
    materialize_with_metrics,
)

# Size limits for each side of a tile. Tiles shrink within the TILE_TEXTS range until every task has work.
TILE_BYTES = 2 << 20
TILE_TEXTS = (128, 1024)

_ROUNDING_TOLERANCE = 1e-9


class SimilarityConfig(NamedTuple):
    """Similarity threshold, shingle size and LSH banding parameters for near-duplicate detection.

    A pair with similarity s shares no bucket with probability (1 - s ** rows) ** bands: by default 1 in 20,000 at 0.8
    and 2e-10 at 0.9. A lower threshold needs fewer rows or more bands.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 25
    rows: int = 5


def cluster_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return one row per `doc_id` with its `class_id`, the smallest id in its connected component of near duplicates.

    Similarity is the probability Jaccard index of weighted word shingles, ignoring ASCII case and punctuation. A text
    shorter than the shingle size is a single shingle. Texts without words match only exact duplicates, so null and
    empty texts form one cluster. Rows with a null id are excluded. An id that occurs with different texts gets the
    smallest of their cluster ids and may merge those clusters. Other columns are ignored, and empty input produces
    empty output.
    """
    return _assign_clusters(documents, similarity).drop("id_rows")


def drop_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the row with the smallest id in each cluster, plus all rows with a null id. All columns are preserved.

    If several rows share the smallest id, the one with the lowest text hash is kept.
    """
    duplicates_df, metrics = materialize_with_metrics(
        _assign_clusters(documents, similarity).filter(
            "class_id != doc_id OR id_rows > 1"
        ),
        kept="count_if(class_id = doc_id)",
    )
    keyed_df = documents.select(*row_key(), F.struct("*").alias("row"))
    join_on_doc_id = partial(
        look_up, keyed_df, keys=["doc_id"], spread_by=["text_hash"], wide=True
    )
    retained_df = join_on_doc_id(duplicates_df.select("doc_id"), how="anti").select(
        "row.*"
    )
    if not metrics["kept"]:
        return retained_df
    tied_rows_df = join_on_doc_id(
        duplicates_df.filter("class_id = doc_id").select("doc_id"), how="semi"
    )
    return retained_df.union(
        aggregate_by(tied_rows_df, ["doc_id"], row="min_by(row, text_hash)").select(
            "row.*"
        )
    )


def _assign_clusters(documents: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return the cluster id and row count for each `doc_id`."""
    texts = documents.filter("doc_id IS NOT NULL").select(
        F.col("doc_id").cast("long"), sanitize_text().alias("text")
    )
    sketch_col = map_text_batches(
        partial(_compute_sketches, similarity),
        "content binary, bytes long, buckets array<long>",
    )
    sketches_df = materialize(
        texts.select("doc_id", sketch_col.alias("sketch")).select("doc_id", "sketch.*")
    )
    content_aggs = {
        "doc_id": "min(doc_id)",
        "copies": "count(*)",
        "buckets": "first(buckets)",
    }
    distinct_sketches_df = materialize(
        aggregate_by(sketches_df, ["content", "bytes"], **content_aggs)
    )

    clustered_df = _attach_cluster_ids(
        distinct_sketches_df.select("content", "doc_id", "copies"),
        _find_duplicate_components(distinct_sketches_df, texts, similarity),
    )
    cluster_lookup_df = clustered_df.filter("copies > 1 OR class_id != doc_id").select(
        "content", "class_id"
    )
    assignments_df = look_up(
        sketches_df.select("doc_id", "content"),
        cluster_lookup_df,
        ["content"],
        "left",
        ["doc_id"],
    )
    return aggregate_by(
        assignments_df,
        ["doc_id"],
        class_id="min(coalesce(class_id, doc_id))",
        id_rows="count(*)",
    )


def _find_duplicate_components(
    distinct_sketches_df: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the connected components of all verified near-duplicate edges between distinct texts."""
    members_df, member_count = materialize_with_count(
        _get_bucket_members(distinct_sketches_df)
    )
    candidate_ids_df = members_df.select("doc_id").distinct()
    texts = materialize(
        look_up(
            texts, candidate_ids_df, ["doc_id"], "semi", ["text"], wide=True
        ).distinct()
    )
    pivot_buckets_df = members_df.selectExpr(
        "pivot AS bucket", "doc_id", "bytes", "doc_id AS class_id"
    ).distinct()
    components_df = connected_components(
        _find_cluster_edges(
            with_columns(pivot_buckets_df, asks="doc_id = bucket"),
            member_count,
            texts,
            similarity,
        )
    )

    non_pivots_df = _attach_cluster_ids(
        members_df.filter("doc_id != pivot").drop("pivot"), components_df
    )
    unresolved_df, member_count = materialize_with_count(
        _filter_multi_cluster_buckets(non_pivots_df)
    )
    if not member_count:
        return components_df
    unmatchable_ids_df = _find_unmatchable_ids(
        texts.join(unresolved_df.select("doc_id").distinct(), "doc_id", "semi"),
        similarity,
    )
    remaining_df = _filter_multi_cluster_buckets(
        look_up(
            unresolved_df.drop("asks"),
            unmatchable_ids_df,
            ["doc_id"],
            "anti",
            ["bucket"],
        )
    )
    return connected_components(
        components_df.union(
            _find_cluster_edges(remaining_df, member_count, texts, similarity)
        )
    )


def _get_bucket_members(distinct_sketches_df: DataFrame) -> DataFrame:
    """Return each multi-text bucket's members and its `pivot`, the member with the largest sum of bucket sizes."""
    exploded_df = distinct_sketches_df.selectExpr(
        "explode(buckets) AS bucket", "doc_id", "bytes"
    )
    shared_buckets_df = aggregate_by(exploded_df, ["bucket"], texts="count(*)").filter(
        "texts > 1"
    )
    members_df = look_up(
        exploded_df, shared_buckets_df, ["bucket"], "inner", ["doc_id"]
    )
    centrality_df = materialize(
        aggregate_by(
            members_df,
            ["doc_id", "bytes"],
            company="sum(texts)",
            buckets="collect_set(bucket)",
        )
    )
    members_df = centrality_df.selectExpr(
        "explode(buckets) AS bucket", "doc_id", "bytes", "company"
    )
    pivots_df = aggregate_by(
        members_df, ["bucket"], pivot="min_by(doc_id, struct(-company, doc_id))"
    )
    return look_up(
        members_df.drop("company"), pivots_df, ["bucket"], "inner", ["doc_id"]
    )


def _attach_cluster_ids(rows: DataFrame, components_df: DataFrame) -> DataFrame:
    joined_df = rows.join(components_df.toDF("doc_id", "class_id"), "doc_id", "left")
    return with_columns(joined_df, class_id="coalesce(class_id, doc_id)")


def _filter_multi_cluster_buckets(members_df: DataFrame) -> DataFrame:
    """Keep members of multi-cluster buckets, flagging those outside the largest cluster as queries (`asks`)."""
    cluster_sizes_df = aggregate_by(
        members_df, ["bucket", "class_id"], texts="count(*)"
    )
    bucket_stats_df = aggregate_by(
        cluster_sizes_df,
        ["bucket"],
        classes="count(*)",
        largest="max_by(class_id, struct(texts, class_id))",
    )
    multi_cluster_df = look_up(
        members_df,
        bucket_stats_df.filter("classes > 1").drop("classes"),
        ["bucket"],
        "inner",
        ["doc_id"],
    )
    return with_columns(multi_cluster_df, asks="class_id != largest").drop("largest")


def _find_unmatchable_ids(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return ids that cannot match any other text, using shared shingle weight as an upper bound on similarity."""
    weights_col = map_text_batches(
        partial(_compute_shingle_weights, similarity),
        "array<struct<shingle: long, share: double>>",
    )
    shingle_arrays_df = texts.select(
        "doc_id", F.hash("text").alias("version"), weights_col.alias("shingles")
    )
    shingles_df = shingle_arrays_df.selectExpr("doc_id", "version", "inline(shingles)")
    shingle_aggs = {name: f"max({name})" for name in ("doc_id", "version", "share")}
    unique_shingles_df = aggregate_by(
        shingles_df, ["shingle"], holders="count(*)", **shingle_aggs
    ).filter("holders = 1")
    unique_weights_df = aggregate_by(
        unique_shingles_df, ["doc_id", "version"], share="sum(share)"
    )
    unmatchable_ids_df = unique_weights_df.filter(
        f"1 - share < {similarity.threshold - 2 * _ROUNDING_TOLERANCE}"
    ).select("doc_id")
    return unmatchable_ids_df.join(
        aggregate_by(texts, ["doc_id"], versions="count(*)").filter("versions > 1"),
        "doc_id",
        "anti",
    )


def _find_cluster_edges(
    members_df: DataFrame,
    member_count: int,
    texts: DataFrame,
    similarity: SimilarityConfig,
) -> DataFrame:
    """Compare each query text (`asks`) with its whole bucket and return the pairs of clusters to merge.

    Each bucket is partitioned into a grid of tiles. Query texts are replicated across one row, and all texts across
    one column. `member_count` is an upper bound on the rows in `members_df`, used to size the tiles.
    """
    num_partitions = get_parallelism(members_df.sparkSession)
    min_text_bytes = TILE_BYTES // np.clip(
        member_count // (2 * num_partitions), *TILE_TEXTS
    )
    num_splits_template = (
        f"ceil(sum(if({{}}, greatest(bytes, {min_text_bytes}), 0)) / {TILE_BYTES})"
    )
    grids_df = aggregate_by(
        members_df,
        ["bucket"],
        height=num_splits_template.format("asks"),
        width=num_splits_template.format("true"),
    ).filter("width > 1")
    with_grid_df = look_up(members_df, grids_df, ["bucket"], "left", ["doc_id"]).fillna(
        1, ["height", "width"]
    )
    with_coords_df = with_columns(
        with_grid_df,
        y="pmod(xxhash64(doc_id, 1), height)",
        x="pmod(xxhash64(doc_id, 2), width)",
    )
    row_tiles_sql = "sequence(y * width, y * width + width - 1)"
    column_tiles_sql = "sequence(x, x + (height - 1) * width, width)"
    replicated_df = with_columns(
        with_coords_df.join(texts, "doc_id"),
        tile=f"explode(array_union(if(asks, {row_tiles_sql}, array()), {column_tiles_sql}))",
    )
    entry_sql = "struct(class_id, asks AND tile DIV width = y AS asks, tile % width = x AS answers, binary(text) AS text)"
    # Near duplicates compress so well that Spark would coalesce the partitions without an explicit partition count.
    repartitioned_df = replicated_df.repartition(num_partitions, "bucket", "tile")
    tiles_df = aggregate_by(
        repartitioned_df, ["bucket", "tile"], entries=f"collect_list({entry_sql})"
    ).select("entries")
    return tiles_df.mapInArrow(
        partial(_compare_tiles, similarity), "one long, other long"
    )


def _compute_sketches(similarity: SimilarityConfig, texts: list[bytes]) -> pa.Array:
    shingles = weighted_shingles(texts, similarity.shingle_words)
    bucket_keys = band_keys(
        compute_signatures(shingles, similarity.bands * similarity.rows),
        similarity.bands,
    )
    has_words = np.diff(shingles.bounds) > 0
    offsets = pa.array(np.cumsum([0, *has_words * similarity.bands]), pa.int32())
    return to_struct_array(
        content=pa.array(map(xxhash.xxh3_128_digest, texts), pa.binary()),
        bytes=pa.array(map(len, texts), pa.int64()),
        buckets=pa.ListArray.from_arrays(offsets, bucket_keys[has_words].ravel()),
    )


def _compute_shingle_weights(
    similarity: SimilarityConfig, texts: list[bytes]
) -> pa.Array:
    shingles = weighted_shingles(texts, similarity.shingle_words)
    return to_struct_list_array(
        shingles.bounds, shingle=shingles.hashes.view(np.int64), share=shingles.shares
    )


def _compare_tiles(
    similarity: SimilarityConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        edges = np.hstack(
            [
                np.zeros((2, 0), np.int64),
                *(_compare_tile(similarity, tile.values) for tile in batch[0]),
            ]
        )
        yield pa.record_batch({"one": edges[0], "other": edges[1]})
    release_freed_memory()


def _compare_tile(similarity: SimilarityConfig, tile: pa.StructArray) -> np.ndarray:
    """Return the tile's merges as a two-row array: original cluster ids and the smaller ids they merge into."""
    original_cluster_ids, is_query, is_candidate = (
        tile.field(name).to_numpy(False) for name in ("class_id", "asks", "answers")
    )
    shingles = weighted_shingles(
        tile.field("text").to_pylist(), similarity.shingle_words
    )
    cluster_ids = original_cluster_ids.copy()
    query_indices = np.flatnonzero(is_query)
    min_similarity = similarity.threshold - _ROUNDING_TOLERANCE
    for query, upper_bounds in zip(
        query_indices, similarity_upper_bounds(shingles, query_indices)
    ):
        candidates = np.flatnonzero(is_candidate & (upper_bounds >= min_similarity))
        while len(
            candidates := candidates[cluster_ids[candidates] != cluster_ids[query]]
        ):
            candidate = candidates[0]
            candidates = candidates[1:]
            if probability_jaccard(shingles, query, candidate) >= min_similarity:
                smaller_id, larger_id = sorted(cluster_ids[[query, candidate]])
                cluster_ids[cluster_ids == larger_id] = smaller_id
    return np.array([original_cluster_ids, cluster_ids])[
        :, original_cluster_ids != cluster_ids
    ]
