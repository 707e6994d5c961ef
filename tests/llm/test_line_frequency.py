"""Tests for document quality metrics and per-host removal of frequent lines."""

import pytest

from normwright.llm.line_frequency import (
    METRIC_COLUMNS,
    QualityThresholds,
    evaluate_document_quality,
    remove_frequent_lines,
)
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, generate_words
from tests.support import collect_sorted_rows

DOCUMENT_SCHEMA = "doc_id long, source string, text string"


def test_quality_metrics_for_edge_case_texts(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "a b c\n\n \na b c\n \nA b c $<>",
        "go go go go " + " ".join(generate_words(0, 46)),
    ]
    quality_df = evaluate_document_quality(
        documents(
            spark, [(i, None, text) for i, text in enumerate(texts)], DOCUMENT_SCHEMA
        )
    )
    assert [
        row[1:]
        for row in collect_sorted_rows(quality_df, "doc_id", *METRIC_COLUMNS, "kept")
    ] == [
        *[(0, 0, 0, 0, 0, False)] * 3,
        (1, 3, 0, 0, 0, False),
        (8, 9, 0, 0, 0, False),
        (1, 100_000, 0, 0, 0, False),
        (10, 12, 3, 1, 6, False),
        (50, len(texts[-1].replace(" ", "")), 0, 0, 4, True),
    ]
    assert (
        evaluate_document_quality(documents(spark, [], DOCUMENT_SCHEMA)).collect() == []
    )


@pytest.mark.parametrize("route", ["broadcast", "shuffled"])
def test_removes_frequent_lines_per_host(spark, request, route):
    if route == "shuffled":
        request.getfixturevalue("never_broadcast")
    bodies = [" ".join(generate_words(seed, 60)) for seed in range(40)]
    legal_notice = " ".join(generate_words("legal", 55))
    frequent = [
        (i, "hot", f"Page {i % 10} of  THE site\n\n{bodies[i]}\npage 0 of the site")
        for i in range(20)
    ]
    rare = [(i, "hot", f"Seldom seen\n{bodies[i]}") for i in range(20, 23)]
    small_host = [(i, None, f"Seldom seen\n{bodies[i]}") for i in range(23, 26)]
    other_host = [(26, "other", f"Page 1 of the site\n{bodies[26]}")]
    duplicates = [(i, "other", bodies[27]) for i in [27, 27, None, *range(100, 110)]]
    mostly_boilerplate = [
        (i, "hot", f"{legal_notice}\nonly {'x' * i}") for i in range(30, 36)
    ]
    docs = documents(
        spark,
        frequent + rare + small_host + other_host + duplicates + mostly_boilerplate,
        DOCUMENT_SCHEMA,
    )

    cleaned_df = remove_frequent_lines(
        docs, limits=QualityThresholds(documents=5, host_share=0.5)
    )
    expected = [(i, f"\n{bodies[i]}") for i in range(20)] + [
        (i, bodies[i]) for i in range(23, 26)
    ]
    expected += [(doc_id, text) for doc_id, _, text in rare + other_host + duplicates]
    assert cleaned_df.columns == docs.columns
    assert sorted(collect_sorted_rows(cleaned_df, "doc_id", "text"), key=str) == sorted(
        expected, key=str
    )
