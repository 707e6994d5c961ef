"""Tests for byte-level BPE, using tiktoken as the reference implementation."""

import base64
from random import Random

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from normwright.errors import InputError
from normwright.llm import bpe
from normwright.llm.prefix_table import PrefixTable, load_vocabulary
from normwright.llm.queries import default_vocabulary
from tests.llm.corpora import EDGE_CASE_TEXTS, documents
from tests.support import create_dataframe, collect_sorted_rows

VOCABULARY = default_vocabulary()
REFERENCE_ENCODING = tiktoken.Encoding(
    "oracle",
    pat_str=bpe.PRETOKEN_PATTERN.pattern,
    mergeable_ranks=VOCABULARY.ranks,
    special_tokens={},
)
UNSPLIT_ENCODING = tiktoken.Encoding(
    "unsplit", pat_str=r"[\s\S]+", mergeable_ranks=VOCABULARY.ranks, special_tokens={}
)

FRAGMENTS = [
    *" \t\n\r\x0b\x1c\x85 　'.!-0a7sAé漢🙂",
    "'ll",
    "'re",
    "the",
    "ing",
    "  ",
    "aaaa",
    "<|endoftext|>",
]
TEXTS = st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join)


def encode_to_token_ids(*texts: str) -> list[list[int]]:
    return bpe.encode_texts(
        VOCABULARY, PrefixTable(VOCABULARY), [text.encode() for text in texts]
    ).to_pylist()


@settings(deadline=None, database=None, max_examples=300)
@given(st.lists(TEXTS, min_size=1, max_size=4))
def test_encoding_matches_tiktoken(texts):
    assert encode_to_token_ids(*texts) == REFERENCE_ENCODING.encode_ordinary_batch(
        texts, num_threads=1
    )


def test_code_point_classification_matches_tiktoken():
    code_points = [*range(0xD800), *range(0xE000, 0x20000), *range(0x20000, 0x34000, 7)]
    texts = [f"{chr(code_point)}'s" for code_point in code_points]
    assert [
        text
        for text, ids in zip(texts, encode_to_token_ids(*texts))
        if ids != REFERENCE_ENCODING.encode_ordinary(text)
    ] == []


def test_prefix_table_encodes_every_prefix_after_appends_and_rewrites():
    rng, table = Random(3), PrefixTable(VOCABULARY)
    tokens = [token for token in VOCABULARY.ranks if token.isascii()]
    for _ in range(400):
        table.rewrite(table.data[: rng.randrange(12)] + rng.choice(tokens))
        table.append(rng.choice(tokens) * rng.randint(1, 3))
        for end in range(len(table.data) + 1):
            assert table.ids(end) == UNSPLIT_ENCODING.encode_ordinary(
                table.data[:end].decode()
            )


@settings(deadline=None, database=None, max_examples=300)
@given(TEXTS, TEXTS, st.integers(0, 40), st.integers(0, 5))
def test_splice_ids_matches_encoding_of_edited_text(text, replacement, start, length):
    spliced = bpe.splice_ids(
        VOCABULARY,
        PrefixTable(VOCABULARY),
        encode_to_token_ids(text)[0],
        start,
        start + length,
        replacement,
    )
    assert spliced == REFERENCE_ENCODING.encode_ordinary(
        text[:start] + replacement + text[start + length :]
    )


def test_round_trip_and_append_handle_edge_case_rows(spark):
    texts = [
        *EDGE_CASE_TEXTS[:-1],
        "x" * 20_000,
        "It's a long text. " * 5000,
        "twice",
        "twice",
    ]
    df = documents(spark, [(None, text) for text in texts]).withColumn(
        "token", bpe.encode("text", VOCABULARY)
    )
    result_df = df.select(
        "text",
        "token",
        bpe.decode("token", VOCABULARY),
        bpe.append("token", "text", VOCABULARY),
    )
    rows = result_df.collect()
    assert len(rows) == len(texts)
    for text, ids, decoded, appended_ids in rows:
        assert (ids, decoded.decode()) == (
            REFERENCE_ENCODING.encode_ordinary(text or ""),
            text or "",
        )
        assert appended_ids == REFERENCE_ENCODING.encode_ordinary(2 * (text or ""))
    assert (
        documents(spark, [])
        .select(bpe.decode(bpe.encode("text", VOCABULARY), VOCABULARY))
        .collect()
        == []
    )


def test_invalid_token_ids_decode_to_null(spark):
    ids_df = create_dataframe(
        spark,
        "at int, ids array<int>",
        enumerate([[], encode_to_token_ids("ok")[0], None, [None], [-1], [10**6]]),
    )
    decoded_df = ids_df.select("at", bpe.decode("ids", VOCABULARY).alias("bytes"))
    assert [value for _, value in collect_sorted_rows(decoded_df)] == [
        b"",
        b"ok",
        None,
        None,
        None,
        None,
    ]


def test_load_vocabulary_rejects_missing_bytes_and_invalid_merge_order(tmp_path):
    byte_tokens = [bytes([byte]) for byte in range(256)]
    for message, tokens in (
        ("every byte", byte_tokens[1:]),
        ("not the order", [*byte_tokens, b"abc", b"ab"]),
    ):
        (tmp_path / message).write_bytes(
            b"\n".join(base64.b64encode(t) + b" %d" % i for i, t in enumerate(tokens))
        )
        with pytest.raises(InputError, match=message):
            load_vocabulary(str(tmp_path / message))
