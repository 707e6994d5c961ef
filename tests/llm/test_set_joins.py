"""Tests for the set containment join, license scanning and decontamination, using brute-force references."""

from random import Random

import pytest

from normwright.errors import InputError
from normwright.llm import key_filter
from normwright.llm.decontamination import (
    flag_contamination,
    drop_contaminated,
    find_passages,
    attach_item_ids,
    map_passages_to_items,
)
from normwright.llm.licenses import TEMPLATES, scan_licenses
from normwright.llm.set_join import set_containment_join
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    reference_tokenize,
    generate_words,
    runs,
)
from tests.support import create_dataframe, sort_rows, collect_sorted_rows

ITEM_SCHEMA = "item_id long, text string"


@pytest.mark.parametrize("threshold", [0.3, 0.7, 1.0])
def test_containment_join_matches_brute_force(spark, threshold):
    rng, stride = Random(5), 10
    templates = dict(
        enumerate(rng.choices(range(25), k=rng.randint(1, stride)) for _ in range(25))
    )
    texts = dict(
        enumerate(
            rng.choices(range(24), range(1, 25), k=rng.randrange(70)) for _ in range(30)
        )
    )
    expected = [
        (doc_id, start // stride, template_id, overlap)
        for doc_id, text in texts.items()
        for start in range(0, len(text), stride)
        for template_id, tokens in templates.items()
        if (overlap := len(set(tokens) & set(text[start : start + 2 * stride])))
        / len(set(tokens))
        >= threshold
    ]
    token_rows = [
        (doc_id, 0, pos, token)
        for doc_id, text in texts.items()
        for pos, token in enumerate(text)
    ]
    occurrences_df = create_dataframe(
        spark, "doc_id long, text_hash long, place int, token int", token_rows
    )
    templates_df = create_dataframe(
        spark, "template_id int, tokens array<int>", templates.items()
    )
    result_df = set_containment_join(occurrences_df, templates_df, threshold, stride)
    assert collect_sorted_rows(
        result_df, "doc_id", "block", "template_id", "overlap"
    ) == sort_rows(expected)


def test_license_scan_detects_rewrapped_and_reworded_notices_in_long_text(spark):
    mit_text = max((text for label, text in TEMPLATES if label == "mit"), key=len)
    reworded = (
        mit_text.upper().replace("SOFTWARE AND", "PROGRAM AND").replace(", ", ",\n * ")
    )
    rows = [
        (1, " ".join([*generate_words(1, 100_000), reworded, *generate_words(2, 30)])),
        (2, mit_text[:120]),
        (
            3,
            "Licensed under CC BY-NC 4.0. See the mit-license or the General\nPublic License",
        ),
        (4, "It ends in mit"),
        (5, "License? All reserved rights. Permit license."),
        *[(None, "Licensed under the Apache License, Version 2.0.")] * 2,
        *((9, text) for text in EDGE_CASE_TEXTS),
    ]
    results = scan_licenses(documents(spark, rows)).collect()
    labelled = sort_rows(
        (row.doc_id, row.labels) for row in results if row.labels or row.score
    )
    assert labelled == [
        (None, ["apache"]),
        (None, ["apache"]),
        (1, ["mit"]),
        (3, ["cc-by-nc", "gpl", "mit"]),
    ]
    by_id = {row.doc_id: row for row in results}
    assert len(results) == len(rows) and 0.9 < by_id[1].score < 1
    assert (100_000, 100_000 + len(reference_tokenize(mit_text))) in [
        notice[:2] for notice in by_id[1].notices
    ]
    assert by_id[3].mentions == [(9, "mit"), (13, "gpl")]


def test_license_scan_handles_empty_input_and_rejects_short_templates(spark):
    assert scan_licenses(documents(spark, [])).collect() == []
    with pytest.raises(InputError, match="at least 3 words"):
        scan_licenses(documents(spark, []), [("short", "two words")])


@pytest.mark.parametrize("route", ["broadcast", "shuffled with a full filter"])
def test_contamination_hits_match_brute_force(spark, request, monkeypatch, route):
    if route != "broadcast":
        request.getfixturevalue("never_broadcast")
        monkeypatch.setattr(key_filter, "WORDS", 4)
    rng = Random(6)
    items = [
        (i, " ".join(generate_words(i, length, 3)))
        for i, length in enumerate([4, 5, 9, 12, 13, 14, 40, 40])
    ]
    items += [
        (20, "É é"),
        (21, "ONE"),
        (22, None),
        (23, "?"),
        (24, "a " * 20),
        (None, "no id"),
    ]
    items += [(25, items[6][1]), items[7]]
    texts = [*EDGE_CASE_TEXTS, "é é", "a " * 12, "a, " * 3000, "No id."]
    for seed in range(60):
        excerpt = (
            rng.choice(items[:8])[1]
            .upper()
            .split()[rng.randrange(3) :][: rng.randint(10, 40)]
        )
        texts.append(
            ", ".join(
                [
                    *generate_words(seed, rng.randrange(40), 4),
                    *excerpt,
                    *generate_words(seed, rng.randrange(900)),
                ]
            )
        )
    rows = [*enumerate(texts), (None, texts[-1]), (10, texts[10]), (10, texts[11])]

    ngram_index = {}
    for item_id, text in items:
        for ngram in runs(
            reference_tokenize(text), min(13, len(reference_tokenize(text)) or 1)
        ):
            ngram_index.setdefault(ngram, set()).add(item_id)
    expected = []
    for doc_id, text in rows:
        words, ngram_sizes = reference_tokenize(text), set(map(len, ngram_index))
        matches = [
            (start, ngram)
            for n in ngram_sizes
            for start, ngram in enumerate(runs(words, n))
            if ngram in ngram_index
        ]
        n_hit = len(
            {start + offset for start, ngram in matches for offset in range(len(ngram))}
        )
        item_ids = sorted(
            {item_id for _, ngram in matches for item_id in ngram_index[ngram]} - {None}
        )
        expected.append(
            (
                doc_id,
                len(words),
                n_hit,
                item_ids,
                n_hit > 0 and 20 * n_hit >= len(words),
            )
        )

    benchmark_df = documents(spark, items, ITEM_SCHEMA)
    flagged_df = flag_contamination(
        attach_item_ids(
            find_passages(documents(spark, rows), benchmark_df), benchmark_df
        )
    )
    assert collect_sorted_rows(
        flagged_df, "doc_id", "n_words", "n_hit", "item_ids", "contaminated"
    ) == sort_rows(expected)


def test_words_are_split_only_on_ascii_delimiters(spark):
    rows = [
        (code, f"a{chr(code)}b")
        for code in [*range(0x100), 0x2028, 0xD7FF, 0xE000, 0xFFFF, 0x1F642, 0x10FFFF]
    ]
    result_df = find_passages(
        documents(spark, rows), create_dataframe(spark, ITEM_SCHEMA, [])
    )
    assert collect_sorted_rows(result_df, "doc_id", "n_words") == [
        (code, len(reference_tokenize(text))) for code, text in rows
    ]


def test_prefix_shared_by_many_items_does_not_duplicate_matches(spark):
    instruction = " ".join(generate_words("instruction", 13))
    items_df = create_dataframe(
        spark, ITEM_SCHEMA, [(i, f"{instruction} q{i}") for i in range(5000)]
    )
    (result,) = attach_item_ids(
        find_passages(documents(spark, [(1, f"{instruction} and")]), items_df), items_df
    ).collect()
    assert [match[:4] for match in result.matches] == [
        (0, 13, 1.0, True),
        (1, 13, 8 / 9, False),
    ]
    assert result.item_ids == list(range(5000))
    clean_df = drop_contaminated(
        documents(spark, [(1, f"{instruction} and " * 2000), (2, "clean")]), items_df
    )
    assert collect_sorted_rows(clean_df, "doc_id") == [(2,)]


def test_whole_item_match_tolerates_an_edit_but_not_a_large_gap(spark):
    item = generate_words("item", 44)
    texts = [
        ["x", *item],
        [*item[:20], "changed", *item[21:]],
        [*item[:22], *generate_words("gap", 20), *item[22:]],
    ]
    docs_df = documents(spark, enumerate(map(" ".join, texts)))
    items_df = create_dataframe(spark, ITEM_SCHEMA, [(7, " ".join(item))])
    ((passage_id, item_id),) = collect_sorted_rows(
        map_passages_to_items(items_df, window=None)
    )
    first_matches = {
        row.doc_id: row.matches[:1]
        for row in find_passages(docs_df, items_df, window=None).collect()
    }
    assert first_matches == {
        0: [(1, 45, 1.0, True, passage_id)],
        1: [(0, 44, 35 / 40, False, passage_id)],
        2: [],
    }
    assert item_id == 7


def test_drop_contaminated_filters_rows_and_is_noop_for_empty_benchmark(spark):
    item = " ".join(generate_words("item", 13))
    texts = [f"{item} {'pad ' * 247}", f"{item} {'pad ' * 248}", None]
    docs_df = documents(spark, [*enumerate(texts), (None, item), (None, "clean")])
    clean_df = drop_contaminated(
        docs_df, create_dataframe(spark, ITEM_SCHEMA, [(1, item)])
    )
    assert (clean_df.columns, collect_sorted_rows(clean_df, "doc_id")) == (
        docs_df.columns,
        [(None,), (1,), (2,)],
    )
    assert (
        drop_contaminated(docs_df, create_dataframe(spark, ITEM_SCHEMA, [])).count()
        == 5
    )
