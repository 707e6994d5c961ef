"""Tests for the toxicity classifier chain on held-out documents. The insults are synthetic test data."""

from random import Random

import numpy as np

from normwright.llm.classifier_chain import (
    ClassifierChain,
    TermMatrix,
    fit_chain_models,
    predict_out_of_fold,
)
from normwright.llm.toxicity import drop_toxic, toxicity_scores, train_toxicity_chain
from normwright.queries.data_folder import tables
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, generate_words
from tests.support import get_data_dir, create_dataframe, collect_sorted_rows

LABEL_SCHEMA = "doc_id long, toxic int"


def test_classifies_held_out_documents(spark):
    docs_df, labels_df = tables(spark, get_data_dir("sf0.1"), "documents", "labels")
    chain = train_toxicity_chain(docs_df, labels_df.filter("doc_id % 4 != 0"))
    # Exclude low-quality toxic documents, where noise may have replaced the words the label was based on.
    held_out_df = docs_df.join(
        labels_df.filter("doc_id % 4 = 0 AND (quality = 1 OR toxic = 0)"), "doc_id"
    )
    y_true, y_score = np.array(
        collect_sorted_rows(
            held_out_df.select("toxic", toxicity_scores(chain)["toxic"].alias("score"))
        )
    ).T
    assert (y_score[y_true == 1] >= 0.5).mean() >= 0.97
    assert (y_score[y_true == 0] >= 0.5).mean() <= 0.005


def test_out_of_fold_predictions_do_not_leak_labels():
    row_indices = np.arange(120)
    labels = np.arange(120)[:, None] % 12 == 0
    # Each term occurs in only one fold, so it has no predictive value for the other folds.
    probabilities = predict_out_of_fold(
        TermMatrix(120, row_indices, row_indices % 12, np.ones(120)),
        12,
        labels.astype(float),
        folds=3,
    )
    assert probabilities[labels].max() < 0.5


def test_later_classifier_uses_earlier_predictions():
    rng = Random(2)
    keywords = [rng.choice(["", "", "", "", "rude", "menace"]) for _ in range(400)]
    texts = [
        " ".join([*generate_words(i, 30, 50), keyword]).encode()
        for i, keyword in enumerate(keywords)
    ]
    labels = np.array(
        [
            [keyword == "rude", keyword == "menace", keyword != ""]
            for keyword in keywords
        ],
        float,
    )
    chain = ClassifierChain(
        ("insult", "threat", "toxic"), *fit_chain_models(texts, labels)
    )
    assert (chain.links[-1].earlier > 0).all()
    assert (chain.predict([b"so RUDE", b"a menace", b"w1 w2"]) >= 0.5).tolist() == [
        [1, 0, 1],
        [0, 1, 1],
        [0, 0, 0],
    ]


def test_handles_edge_case_documents_and_labels(spark):
    rows = [
        (i, " ".join(generate_words(i, 20, 30)) + " idiot" * (i % 4 == 0))
        for i in range(80)
    ]
    edge_cases = [
        *((None, text) for text in EDGE_CASE_TEXTS),
        rows[0],
        rows[1],
        (90, "w1 " * 200_000 + "IDIOT! " * 40),
    ]
    labels = [
        *((i, int(i % 4 == 0)) for i in range(60)),
        (0, 0),
        (1, None),
        (None, 1),
        (500, 1),
    ]
    docs_df = documents(spark, rows + edge_cases)
    clean_df = drop_toxic(
        docs_df,
        train_toxicity_chain(
            docs_df, documents(spark, labels, LABEL_SCHEMA), max_rows=50
        ),
    )
    assert clean_df.columns == docs_df.columns
    assert [doc_id for (doc_id,) in collect_sorted_rows(clean_df, "doc_id")] == [
        *[None] * 6,
        1,
        *(i for i in range(80) if i % 4),
    ]
    assert drop_toxic(
        docs_df,
        train_toxicity_chain(docs_df, create_dataframe(spark, LABEL_SCHEMA, [])),
    ).count() == len(rows + edge_cases)
