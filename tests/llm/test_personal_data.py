"""Tests for PII detection rules and the skip-chain CRF. All names, addresses, numbers and credentials are synthetic."""

import re
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from normwright.llm.identifiers import find_identifiers
from normwright.llm.personal_data import (
    SPANS_SCHEMA,
    Tokens,
    find_spans,
    personal_spans,
    redact_personal_data,
    train_tagger,
)
from normwright.llm.skip_chain import propagate_beliefs
from normwright.llm.starter_examples import generate_starter_examples
from normwright.queries.data_folder import table
from tests.llm.corpora import EDGE_CASE_TEXTS, documents
from tests.support import get_data_dir, create_dataframe, collect_sorted_rows

CARD_NUMBER = "4111 1111 1111 1111"


def extract_digits(text: str) -> list[int]:
    return [int(digit) for digit in re.findall("[0-9]", text)]


def passes_luhn(digits: list[int]) -> bool:
    return (
        sum(digits[::-2]) + sum(2 * digit - 9 * (digit > 4) for digit in digits[-2::-2])
    ) % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda match: max(map(int, match.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda match: 16 <= len(extract_digits(match)) <= 19
        and passes_luhn(extract_digits(match)),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda match: 8 <= len(extract_digits(match)) <= 15,
    ),
}


@pytest.fixture(scope="module")
def tagger(spark):
    return train_tagger(table(spark, get_data_dir("sf0.001"), "documents"))


def extract_tagged_spans(tagger, text: str) -> list[tuple[str, str]]:
    return [
        (kind, text[start:end])
        for kind, start, end in find_spans(tagger, [text.encode()])[0]
    ]


@settings(deadline=None, database=None, max_examples=500)
@given(
    st.lists(
        st.sampled_from(
            [*"@@..+- (_aé٣0", "a@b.c", "1.2.", "255", "256", "+1", "0000", CARD_NUMBER]
        )
    ).map("".join)
)
def test_identifier_rules_match_reference_regexes(text):
    matches = (
        (kind, match, is_valid)
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text)
    )
    assert find_identifiers(text) == [
        (kind, *match.span()) for kind, match, is_valid in matches if is_valid(match[0])
    ]


@pytest.mark.parametrize(
    ("skip", "tolerance"),
    [([[0], [4]], 1e-9), ([[0, 1], [4, 3]], 0.02)],
    ids=["tree", "loop"],
)
def test_belief_propagation_matches_brute_force_marginals(skip, tolerance):
    rng = np.random.default_rng(0)
    edges = [np.array([[0, 1, 2], [1, 2, 3]]), np.array(skip)]
    unary = rng.normal(size=(3, 5))
    pairwise = rng.normal(size=(2, 3, 3)) / 2
    marginals = np.zeros((3, 5))
    counts = np.zeros((2, 3, 3))
    for labels in product(range(3), repeat=5):
        one_hot = np.eye(3)[:, labels]
        pair_counts = np.array(
            [one_hot[:, src] @ one_hot[:, dst].T for src, dst in edges]
        )
        weight = np.exp((unary * one_hot).sum() + (pairwise * pair_counts).sum())
        marginals = marginals + weight * one_hot
        counts = counts + weight * pair_counts
    actual_marginals, actual_counts = propagate_beliefs(
        unary, pairwise, edges, rounds=20
    )
    assert actual_marginals == pytest.approx(
        marginals / marginals[:, 0].sum(), abs=tolerance
    )
    assert actual_counts == pytest.approx(
        counts / marginals[:, 0].sum(), abs=2 * tolerance
    )


def test_high_recall_on_held_out_mentions_requires_skip_edges(tagger):
    texts, spans = zip(*generate_starter_examples(200, seed=99))
    tokens = Tokens([text.encode() for text in texts])
    graph = tokens.graph()
    labels = tokens.labels_of(spans)[tokens.marked]
    no_rule_match = tokens.ruled == 0
    with_skip, without_skip = (
        tagger.marginals(g).argmax(axis=0)
        for g in (graph, graph._replace(skip=graph.skip[:, :0]))
    )
    assert (
        (with_skip == labels)[labels > 0].mean()
        > 0.9
        > 0.7
        > (without_skip == labels)[labels > 0].mean()
    )
    assert (with_skip > 0)[no_rule_match & (labels == 0)].mean() < 0.01


def test_context_cue_propagates_only_within_same_document(tagger):
    uncued_text = "Später we saw Okafor near Lisbon."
    assert extract_tagged_spans(tagger, f"Née Dr. Émile Okafor. {uncued_text}") == [
        ("name", "Émile Okafor"),
        ("name", "Okafor"),
    ]
    assert find_spans(tagger, [b"Ask Dr. Okafor", uncued_text.encode()])[1] == []


@pytest.mark.parametrize("mention", ["Müllers", "MÜLLER", "Muller", "Mu\u0308ller"])
def test_context_cue_propagates_to_spelling_variants(tagger, mention):
    spans = extract_tagged_spans(
        tagger, f"Ask Dr. Müller. Later we saw {mention} near Mülheim."
    )
    assert spans == [("name", "Müller"), ("name", mention)]


@pytest.mark.parametrize(
    "mention",
    ["Okafor’s", "“Okafor”", "«\u00a0Okafor\u00a0»", "it—Okafor…", "¿Okafor?"],
)
def test_detects_mentions_next_to_unicode_punctuation(tagger, mention):
    assert (
        extract_tagged_spans(
            tagger, f"Ask Dr.\u00a0Okafor. Later we saw {mention} near it."
        )
        == [("name", "Okafor")] * 2
    )


def test_detects_credentials_and_accounts_in_prose_with_few_false_positives(
    spark, tagger
):
    docs = table(spark, get_data_dir("sf0.01"), "documents")
    num_false_positive_docs = 0
    for text, spans in docs.select("text", personal_spans(tagger)).collect():
        secrets = [text[start:end] for kind, start, end in spans if kind == "secret"]
        assert secrets == re.findall(r'(?i)token = "(\w+)"', text)
        accounts = {
            text[start:end].lower() for kind, start, end in spans if kind == "account"
        }
        assert accounts <= set(re.findall(r"(\w+)\.\d+@", text.lower()))
        num_false_positive_docs += any(
            kind in ("name", "number") for kind, _, _ in spans
        )
    assert num_false_positive_docs <= 0.003 * docs.count()


def test_redaction_handles_edge_case_rows(spark, tagger):
    texts = [
        *EDGE_CASE_TEXTS,
        f"é a@b.example, {CARD_NUMBER}; +10.20.30.40 🙂",
        "1" * 200_000 + " at 10.0.0.1",
        "one",
    ]
    redacted_df = redact_personal_data(
        docs := documents(spark, [(None, text) for text in texts]), tagger
    )
    expected = [
        "",
        *EDGE_CASE_TEXTS[1:],
        "é [EMAIL], [CARD]; [PHONE] 🙂",
        "1" * 200_000 + " at [IP]",
        "one",
    ]
    assert (redacted_df.columns, collect_sorted_rows(redacted_df, "text")) == (
        docs.columns,
        sorted(zip(expected)),
    )


def test_custom_annotations_replace_starter_examples(spark):
    names = map("".join, product("ABCD", "aeiou", "lmn"))
    rows = [
        (f"by Agent {name} in Town{name}", [{"kind": "name", "start": 9, "end": 12}])
        for name in names
    ]
    annotated_df = create_dataframe(
        spark, f"text string, spans {SPANS_SCHEMA}", [*rows, (None, None)]
    )
    tagger = train_tagger(documents(spark, []), annotated_df)
    assert extract_tagged_spans(tagger, "by Agent Zed in Townsville") == [
        ("name", "Zed")
    ]
