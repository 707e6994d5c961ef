"""Tests for repeated passage removal, using a brute-force n-gram reference."""

from math import inf
from random import Random

import pytest

from normwright.llm import substrings
from normwright.llm.substrings import remove_repeated_passages
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, generate_words, runs
from tests.support import sort_rows, collect_sorted_rows


def deduplicate_by_brute_force(rows: list[tuple], window: int) -> list[tuple]:
    tokenized = [
        (doc_id, inf if doc_id is None else doc_id, (text or "").encode().split())
        for doc_id, text in rows
    ]
    min_rank_by_ngram = {}
    for _, rank, words in tokenized:
        for ngram in runs(words, window):
            min_rank_by_ngram[ngram] = min(rank, min_rank_by_ngram.get(ngram, rank))
    results = []
    for doc_id, rank, words in tokenized:
        starts = [
            start
            for start, ngram in enumerate(runs(words, window))
            if min_rank_by_ngram[ngram] < rank
        ]
        removed = {start + offset for start in starts for offset in range(window)}
        results.append(
            (
                doc_id,
                len(words),
                len(removed),
                [w for i, w in enumerate(words) if i not in removed],
            )
        )
    return sort_rows(results)


@pytest.mark.parametrize(
    ("window", "vocabulary"), [(1, 500), (2, 40), (7, 3), (12, 2), (50, 1000)]
)
def test_removes_all_ngrams_seen_in_earlier_documents(spark, window, vocabulary):
    rng = Random(window)
    texts = [generate_words(seed, 130, vocabulary) for seed in range(4)]
    for seed in range(60):
        excerpts = [
            rng.choice(texts)[rng.randrange(60) :][: rng.randint(45, 75)]
            for _ in range(2)
        ]
        texts.append(
            generate_words(seed, rng.randrange(30), vocabulary)
            + excerpts[0]
            + excerpts[1]
        )
    joined_texts = [
        rng.choice([" ", "\n", " \t"]).join(words) for words in texts
    ] + EDGE_CASE_TEXTS * 2
    rows = list(zip(rng.sample(range(-40, 40), len(joined_texts)), joined_texts))
    rows += [
        rows[0],
        (None, joined_texts[1]),
        (None, joined_texts[1]),
        (rows[2][0], joined_texts[3]),
    ]

    results = remove_repeated_passages(
        documents(spark, rows), window, shard_bytes=20_000
    ).collect()
    actual = [
        (row.doc_id, row.n_words, row.n_removed, row.text.encode().split())
        for row in results
    ]
    assert sort_rows(actual) == deduplicate_by_brute_force(rows, window)


def test_detects_only_full_window_repeats_at_any_offset(spark):
    source = generate_words("source", 120)
    copies = [
        (100 * length + start, " ".join(source[start : start + length]))
        for start in range(30)
        for length in (49, 50)
    ]
    result_df = remove_repeated_passages(
        documents(spark, [(0, " ".join(source)), *copies])
    )
    assert collect_sorted_rows(result_df.filter("n_removed > 0"), "doc_id", "text") == [
        (5000 + start, "") for start in range(30)
    ]


def test_reports_maximal_repeats_with_source_and_preserves_whitespace(spark):
    passage = " ".join(generate_words("passage", 80))
    rows = [
        (1, f"a b c {passage}"),
        (2, f"Title\n\n{passage}\nend  here"),
        *((doc_id, passage) for doc_id in range(3, 400)),
    ]
    by_id = {
        row.doc_id: row
        for row in remove_repeated_passages(documents(spark, rows)).collect()
    }
    assert (by_id[1].text, by_id[1].repeats) == (rows[0][1], [])
    assert (by_id[2].text, by_id[2].repeats) == ("Title\n\nend  here", [(1, 80, 1, 3)])
    assert all(by_id[doc_id].repeats == [(0, 80, 1, 3)] for doc_id in range(3, 400))


def test_preserves_passthrough_columns(spark, configure):
    configure({"spark.sql.session.timeZone": "Asia/Tokyo"})
    extra_columns = {
        "seen.at": "timestamp_seconds(doc_id)",
        "tags": "map('a', array(doc_id))",
        "other_1": "nullif(doc_id, 1)",
    }
    docs_df = documents(spark, [(2, "a b c"), (1, "a b")])
    docs_df = docs_df.selectExpr(
        "*", *(f"{expr} AS `{name}`" for name, expr in extra_columns.items())
    )
    result_df = remove_repeated_passages(docs_df, window=2)
    columns = ["doc_id", "shard", *extra_columns]
    assert collect_sorted_rows(result_df, *columns) == collect_sorted_rows(
        docs_df, *columns
    )
    assert collect_sorted_rows(result_df, "doc_id", "text", "n_words") == [
        (1, "a b", 2),
        (2, "c", 3),
    ]


def test_handles_very_long_text_and_empty_input(spark):
    text = " ".join(generate_words("long", 300_000))
    result_df = remove_repeated_passages(
        documents(spark, [(1, text), (2, f"new {text}")])
    )
    assert collect_sorted_rows(result_df, "doc_id", "n_removed") == [
        (1, 0),
        (2, 300_000),
    ]
    assert remove_repeated_passages(documents(spark, [])).collect() == []


def test_tasks_process_multiple_shards_when_task_count_is_capped(spark, monkeypatch):
    monkeypatch.setattr(substrings, "MOST_TASKS", 3)
    rows = [(doc_id, " ".join(generate_words(doc_id, 60, 3))) for doc_id in range(100)]
    result_df = remove_repeated_passages(documents(spark, rows), 8, shard_bytes=500)
    results = result_df.selectExpr("*", "spark_partition_id() AS task").collect()
    assert {row.task for row in results} == {0, 1, 2}
    actual = sort_rows(
        (row.doc_id, row.n_words, row.n_removed, row.text.encode().split())
        for row in results
    )
    assert actual == deduplicate_by_brute_force(rows, 8)
