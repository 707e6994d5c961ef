"""Tests for ProbMinHash and near-duplicate clustering against exact all-pairs similarity."""

import math
from collections import Counter
from itertools import combinations
from random import Random

import numpy as np
import pytest

from normwright.llm import near_duplicates
from normwright.llm.components import connected_components
from normwright.llm.near_duplicates import drop_near_duplicates, cluster_near_duplicates
from normwright.llm.probminhash import (
    probability_jaccard,
    compute_signatures,
    similarity_upper_bounds,
    weighted_shingles,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    reference_tokenize,
    generate_words,
    runs,
)
from tests.support import create_dataframe, collect_sorted_rows


def weights(text: str | None, ngram_size: int = 5) -> dict:
    words = reference_tokenize(text)
    return {
        ngram: 1 + math.log(count)
        for ngram, count in Counter(
            runs(words, min(ngram_size, len(words) or 1))
        ).items()
    }


def compute_probability_jaccard(left: dict, right: dict) -> float:
    x, y = (
        np.array([side.get(ngram, 0) for ngram in left | right])
        for side in (left, right)
    )
    shared_mask = (x > 0) & (y > 0)
    return (
        1 / np.maximum(x / x[shared_mask, None], y / y[shared_mask, None]).sum(axis=1)
    ).sum()


def find_connected_components(nodes, edges) -> dict:
    roots = {node: node for node in nodes}
    for src, dst in edges:
        min_root, max_root = sorted([roots[src], roots[dst]])
        roots = {
            node: min_root if root == max_root else root for node, root in roots.items()
        }
    return roots


def apply_random_edits(words: list[str], rng: Random, num_edits: int) -> list[str]:
    words = words.copy()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"e{rng.randrange(3)}"
    return words


def test_signatures_approximate_exact_similarity_and_upper_bounds_hold():
    texts = [
        " ".join(generate_words(seed, length, 12))
        for seed, length in enumerate([1, 3, 8, 30, 30, 200, 3000])
    ]
    shingles = weighted_shingles([text.encode() for text in texts], 1)
    signatures = compute_signatures(shingles, 4000)
    upper_bounds = similarity_upper_bounds(shingles, np.arange(len(texts)))
    for i, j in combinations(range(len(texts)), 2):
        exact = compute_probability_jaccard(weights(texts[i], 1), weights(texts[j], 1))
        assert probability_jaccard(shingles, i, j) == pytest.approx(exact)
        assert (signatures[i] == signatures[j]).mean() == pytest.approx(exact, abs=0.03)
        assert upper_bounds[i, j] >= exact
    assert (
        compute_signatures(weighted_shingles([texts[3].encode()], 1), 4000)[0]
        == signatures[3]
    ).all()


@pytest.mark.parametrize("route", ["broadcast", "shuffled in small tiles"])
def test_clusters_match_all_pairs_comparison(spark, request, monkeypatch, route):
    if route != "broadcast":
        request.getfixturevalue("never_broadcast")
        monkeypatch.setattr(near_duplicates, "TILE_TEXTS", (12, 12))
    rng = Random(4)
    template = generate_words("template", 110)
    passage = generate_words("passage", 70)
    chain = [generate_words("chain", 100)]
    for _ in range(15):
        chain.append(apply_random_edits(chain[-1], rng, 2))
    variants = [apply_random_edits(template, rng, rng.randint(1, 4)) for _ in range(70)]
    overlapping = [
        passage + generate_words(seed, rng.randint(2, 40)) for seed in range(30)
    ]
    repetitive = [
        generate_words("line", 9) * count + generate_words("tail", 30)
        for count in (1, 2, 3, 40)
    ]
    texts = [
        " ".join(words)
        for words in [*chain, *variants, *variants[:9], *overlapping, *repetitive]
    ]
    texts += [*EDGE_CASE_TEXTS, "ONE!", "one two", "?!", "?!"]
    texts_by_id = dict(zip(rng.sample(range(1000), len(texts)), texts))

    weights_by_id = {doc_id: weights(text) for doc_id, text in texts_by_id.items()}
    edges = [
        (src, dst)
        for src, dst in combinations(texts_by_id, 2)
        if (texts_by_id[src] or "") == (texts_by_id[dst] or "")
        or compute_probability_jaccard(weights_by_id[src], weights_by_id[dst])
        >= 0.8 - 1e-9
    ]
    assert dict(
        collect_sorted_rows(
            cluster_near_duplicates(documents(spark, texts_by_id.items()))
        )
    ) == find_connected_components(texts_by_id, edges)


def test_deduplication_keeps_one_row_per_cluster_and_preserves_columns(spark):
    long_text = " ".join(generate_words("long", 100_000))
    other_text = "a different text of several words"
    rows = [
        (5, long_text),
        (3, f"{long_text} more"),
        (3, f"{long_text} more"),
        (None, other_text),
        (8, other_text),
        (9, None),
        (10, ""),
    ]
    deduplicated_df = drop_near_duplicates(docs := documents(spark, rows))
    assert deduplicated_df.columns == docs.columns
    assert collect_sorted_rows(deduplicated_df, "doc_id", "class_id") == [
        (None, "own"),
        (3, "own"),
        (8, "own"),
        (9, "own"),
    ]


def test_connected_components_on_path_and_star_graphs(spark):
    nodes = Random(1).sample(range(500), 60)
    edges = [
        *zip(nodes[:20], nodes[1:21]),
        *((nodes[-1], node) for node in nodes[25:]),
        (nodes[22], nodes[22]),
    ]
    expected = {
        node: root
        for node, root in find_connected_components(nodes, edges).items()
        if node != root
    }
    assert (
        dict(
            collect_sorted_rows(
                connected_components(create_dataframe(spark, "a long, b long", edges))
            )
        )
        == expected
    )
