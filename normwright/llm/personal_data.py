"""Detect and redact personal data (PII) using identifier rules and a skip-chain conditional random field (CRF).

The CRF labels names, secrets, and identifier fragments that recur outside their recognizable format: the local part of
an email address, or the last digits of a card or phone number. Skip edges propagate evidence between all mentions of a
word in a text, including variants that differ in case, accents or a trailing s.
Only candidate (`marked`) words can be labeled as PII: those that are capitalized, contain a digit, are part of an
identifier, or follow an equals sign or colon. Other words only provide context.
"""

import re
import unicodedata
from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Row

from normwright.llm.corpus import sample_rows, map_text_batches, limit_sample_bytes
from normwright.llm.identifiers import Span, find_identifiers
from normwright.llm.skip_chain import SkipChainCRF, TokenGraph, fit_crf
from normwright.llm.starter_examples import (
    NAME_CUES,
    SECRET_CUES,
    Example,
    generate_starter_examples,
)
from normwright.llm.words import (
    ALPHANUMERIC,
    GOLDEN,
    TokenizedTexts,
    run_start_mask,
    hash_spans,
    mix64,
)

LABELS = ("other", "name", "secret", "account", "number")
SPANS_SCHEMA = "array<struct<kind: string, start: long, end: long>>"

_SPANS_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
)
_LABEL_OF_KIND = {
    "email": "account",
    "ip": "number",
    "card": "number",
    "phone": "number",
}
_CUE_PATTERN = re.compile(
    "|".join(rf"\b{re.escape(cue)}\W" for cue in NAME_CUES + SECRET_CUES), re.IGNORECASE
)
# Shorter words get no skip edges because they often repeat by chance.
_SHORTEST_WORD, _SHORTEST_ACCOUNT = 3, 5
_MIN_STEM_LENGTH = 4
_ACCENTS = re.compile("[\u0300-\u036f]")
# Maps each ASCII character to the typographic variants that are normalized to it.
_PUNCTUATION_VARIANTS = {
    '"': "“”„«»",
    "'": "‘’‚‹›",
    "-": "‐‑",
    ",": "–—",
    ".": "…",
    " ": "\u00a0\u2009\u202f\u3000¡¿•",
}
_PUNCTUATION_TO_ASCII = {
    variant.encode(): ascii_char.encode()
    for ascii_char, variants in _PUNCTUATION_VARIANTS.items()
    for variant in variants
}
_TYPOGRAPHIC_PATTERN = re.compile(b"|".join(_PUNCTUATION_TO_ASCII))
# One- and two-byte UTF-8 encodings of uppercase letters, as big-endian integers.
_UPPERCASE_CODES = np.array(
    [int.from_bytes(chr(code).encode()) for code in range(0x800) if chr(code).isupper()]
)


def train_tagger(
    documents: DataFrame,
    annotated: DataFrame | None = None,
    max_rows: int = 200,
    max_bytes: int = 128 << 10,
) -> SkipChainCRF:
    """Train the CRF on annotated texts, plus negative examples from `documents` to learn the non-PII vocabulary.

    `annotated` has `text` and `spans` columns, with span kinds from `LABELS`; it defaults to the starter examples.
    At most `max_rows` rows and `max_bytes` of text are sampled from each DataFrame. Either may be empty.
    """

    def collect_sample(df: DataFrame, key: str) -> list[Row]:
        return limit_sample_bytes(
            sample_rows(df, key, max_rows).drop("doc_id"), max_bytes
        ).collect()

    if annotated is None:
        examples = generate_starter_examples()
    else:
        rows = collect_sample(annotated.select("text", "spans"), "text")
        examples = [
            (text.decode(), [Span(**span.asDict()) for span in spans or []])
            for text, spans in rows
        ]
    texts = (
        text.decode()
        for (text,) in collect_sample(documents.select("doc_id", "text"), "doc_id")
    )
    texts_without_cues = [text for text in texts if not _CUE_PATTERN.search(text)]
    return fit_tagger(
        [
            *examples,
            *((text, []) for text in texts_without_cues if not find_identifiers(text)),
        ]
    )


def fit_tagger(examples: Sequence[Example]) -> SkipChainCRF:
    """Fit the CRF on (text, spans) examples. Identifiers are labeled by rules and need no annotation."""
    tokens = Tokens([text.encode() for text, _ in examples])
    annotated_labels = tokens.labels_of([spans for _, spans in examples])[tokens.marked]
    return fit_crf(
        tokens.graph(),
        np.where(tokens.ruled > 0, tokens.ruled, annotated_labels),
        len(LABELS),
    )


def personal_spans(tagger: SkipChainCRF, text: Column | str = "text") -> Column:
    """Return a column of PII spans as code point offsets, ordered by kind (identifiers first) and then by start.

    Identifiers of different kinds may overlap; CRF spans never overlap another span. Null and empty texts have no
    spans, and even a long text is processed as one graph. The result is independent of other rows and columns, so
    duplicate rows get identical spans.
    """
    return map_text_batches(
        lambda texts: pa.array(find_spans(tagger, texts), _SPANS_TYPE),
        SPANS_SCHEMA,
        text,
    )


def redact_personal_data(documents: DataFrame, tagger: SkipChainCRF) -> DataFrame:
    """Replace each of the `personal_spans` in `text` with a placeholder for its kind, such as `[EMAIL]`.

    Overlapping spans share the first span's placeholder. All rows and other columns are preserved. Null text becomes
    an empty string.
    """
    return documents.withColumn(
        "text", map_text_batches(partial(_redact, tagger), "string")
    )


def find_spans(tagger: SkipChainCRF, texts: Sequence[bytes]) -> list[list[Span]]:
    """Return the PII spans of each UTF-8 text; see `personal_spans`."""
    tokens = Tokens(texts)
    labels = np.where(
        tokens.ruled > 0, 0, tagger.marginals(tokens.graph()).argmax(axis=0)
    )
    return [
        rule_spans + crf_spans
        for rule_spans, crf_spans in zip(tokens.identifiers, tokens.spans_of(labels))
    ]


class Tokens:
    """Tokenized texts with the indices of candidate words (`marked`) and their rule-based labels (`ruled`, or 0)."""

    def __init__(self, texts: Sequence[bytes]):
        self.identifiers = [find_identifiers(text.decode()) for text in texts]
        self._words = words = TokenizedTexts(
            [_normalize_punctuation(text) for text in texts], ALPHANUMERIC
        )
        data = np.frombuffer(words.data, np.uint8)
        self._continuations = np.flatnonzero(data >> 6 == 2)

        first_bytes = data[words.starts].astype(np.int64)
        is_capitalized = np.isin(
            np.where(
                first_bytes < 128,
                first_bytes,
                first_bytes << 8 | data[words.starts + 1],
            ),
            _UPPERCASE_CODES,
        )
        digit_counts = self._per_word(np.flatnonzero(data - ord("0") < 10))
        is_value = (
            self._per_word(np.flatnonzero((data == ord("=")) | (data == ord(":")))) > 0
        )
        rule_labels = self.labels_of(self.identifiers)
        self._shapes = (
            1
            + is_capitalized
            + 2 * (digit_counts > 0)
            + 2 * (digit_counts == words.ends - words.starts)
        )
        self.marked = np.flatnonzero(
            (self._shapes > 1) | (rule_labels > 0) | is_value & (words.places() > 0)
        )
        self.ruled, self._owners = rule_labels[self.marked], words.owners()[self.marked]

    def graph(self) -> TokenGraph:
        """Build the CRF graph over the candidate words.

        Chain edges connect adjacent candidates in a phrase. Skip edges connect each candidate to the first one with
        the same stem in its text.
        """
        words = self._words
        candidates = self.marked
        lowercase_data = self._words.data.lower()
        starts = words.starts[candidates]
        ends = words.ends[candidates]
        word_hashes = hash_spans(lowercase_data, starts, ends)
        shapes = self._shapes[candidates]

        def get_neighbors(offset: int) -> tuple[np.ndarray, np.ndarray]:
            """Return the word index at `offset` from each candidate (its own if outside the text) and a validity mask."""
            in_bounds = (candidates + offset >= words.bounds[self._owners]) & (
                candidates + offset < words.bounds[self._owners + 1]
            )
            return candidates + offset * in_bounds, in_bounds

        (
            (prev2_indices, has_prev2),
            (prev_indices, has_prev),
            (next_indices, has_next),
        ) = map(get_neighbors, (-2, -1, 1))
        prev_hashes = (
            hash_spans(
                lowercase_data, words.starts[prev_indices], words.ends[prev_indices]
            )
            * has_prev
        )
        prev2_hashes = (
            hash_spans(
                lowercase_data, words.starts[prev2_indices], words.ends[prev2_indices]
            )
            * has_prev2
        )
        gap_before = hash_spans(
            lowercase_data, np.where(has_prev, words.ends[prev_indices], starts), starts
        )
        gap_after = hash_spans(
            lowercase_data, ends, np.where(has_next, words.starts[next_indices], ends)
        )
        length_bins = np.log2(ends - starts).astype(np.int64).clip(max=5)
        word_features = [
            [word_hashes],
            [shapes],
            [shapes, length_bins],
            [gap_before],
            [gap_after],
        ]
        # Inside an identifier, use the rule label as the cue so that the preceding words are not mistaken for cues.
        cues = np.where(self.ruled > 0, self.ruled.astype(np.uint64), prev_hashes)
        cue_features = [
            [cues],
            [cues, shapes],
            [cues, gap_before],
            [cues, prev2_hashes],
        ]
        feature_hashes = np.array(
            [
                _combine_hashes(feature_id, parts)
                for feature_id, parts in enumerate(word_features + cue_features)
            ]
        )

        node_ids = np.arange(len(candidates))
        chain_sources = np.flatnonzero(
            (next_indices[:-1] == candidates[1:]) & (starts[1:] - ends[:-1] == 1)
        )
        min_lengths = np.where(
            self.ruled == LABELS.index("account"), _SHORTEST_ACCOUNT, _SHORTEST_WORD
        )
        _, unique_indices, inverse_indices = np.unique(
            word_hashes, return_index=True, return_inverse=True
        )
        stem_hashes = np.array(
            [
                _hash_stem(lowercase_data[start:end])
                for start, end in zip(starts[unique_indices], ends[unique_indices])
            ],
            np.uint64,
        )
        mention_keys = _combine_hashes(
            0,
            [
                stem_hashes[inverse_indices],
                np.where(ends - starts >= min_lengths, self._owners, ~node_ids),
            ],
        )
        _, first_mentions, group_ids, group_sizes = np.unique(
            mention_keys, return_index=True, return_inverse=True, return_counts=True
        )
        skip_edges = np.array([first_mentions[group_ids], node_ids])[
            :, first_mentions[group_ids] != node_ids
        ]
        chain_edges = np.array([chain_sources, chain_sources + 1])
        return TokenGraph(
            feature_hashes[: len(word_features)],
            1 / group_sizes[group_ids],
            feature_hashes[len(word_features) :],
            chain_edges,
            skip_edges,
        )

    def labels_of(self, spans: Sequence[Sequence[Span]]) -> np.ndarray:
        """Return the label index of a span overlapping each word, or 0 if there is none."""
        words = self._words
        labels = np.zeros(len(self._words.starts), np.int64)
        flat_spans = [
            (text_index, *span)
            for text_index, text_spans in enumerate(spans)
            for span in text_spans
        ]
        if flat_spans:
            text_indices, kinds, *span_bounds = zip(*flat_spans)
            code_point_offsets = self._code_points(
                words.offsets[list(text_indices)]
            ) + np.array(span_bounds)
            starts, ends = code_point_offsets + np.searchsorted(
                self._code_points(self._continuations), code_point_offsets, "right"
            )
            start_indices = np.searchsorted(words.ends, starts, "right")
            end_indices = np.searchsorted(words.starts, ends)
            for kind, start_index, end_index in zip(kinds, start_indices, end_indices):
                labels[start_index:end_index] = LABELS.index(
                    _LABEL_OF_KIND.get(kind, kind)
                )
        return labels

    def spans_of(self, labels: np.ndarray) -> list[list[Span]]:
        """Return each text's spans, merging candidate words that share a label and are one character apart."""
        words = self._words
        tagged_indices = np.flatnonzero(labels)
        tagged_indices = tagged_indices[
            np.argsort(labels[tagged_indices], kind="stable")
        ]
        text_indices = self._owners[tagged_indices]
        labels = labels[tagged_indices]
        word_indices = self.marked[tagged_indices]
        starts, ends = self._code_points(
            np.array([words.starts[word_indices], words.ends[word_indices]])
        )
        is_span_start = (
            run_start_mask(text_indices)
            | run_start_mask(labels)
            | (starts != np.roll(ends, 1) + 1)
        )
        text_offsets = self._code_points(words.offsets)
        spans = [[] for _ in words.counts]
        for text_index, label, start, end in zip(
            text_indices[is_span_start],
            labels[is_span_start],
            starts[is_span_start],
            ends[np.roll(is_span_start, -1)],
        ):
            spans[text_index].append(
                Span(
                    LABELS[label],
                    int(start - text_offsets[text_index]),
                    int(end - text_offsets[text_index]),
                )
            )
        return spans

    def _per_word(self, byte_offsets: np.ndarray) -> np.ndarray:
        """Count the `byte_offsets` that fall in each word or in the gap before it."""
        num_words = len(self._words.ends)
        return np.bincount(
            np.searchsorted(self._words.ends, byte_offsets, "right"),
            minlength=num_words + 1,
        )[:num_words]

    def _code_points(self, byte_offsets: np.ndarray) -> np.ndarray:
        return byte_offsets - np.searchsorted(self._continuations, byte_offsets)


def _normalize_punctuation(text: bytes) -> bytes:
    """Convert typographic punctuation to ASCII. Code points are replaced one-to-one, preserving span offsets."""
    return (
        text
        if text.isascii()
        else _TYPOGRAPHIC_PATTERN.sub(
            lambda match: _PUNCTUATION_TO_ASCII[match[0]], text
        )
    )


def _hash_stem(word: bytes) -> int:
    """Hash a word, ignoring case, accents and a plural or possessive s. ASCII letters must already be lowercase."""
    if not word.isascii():
        word = _ACCENTS.sub(
            "", unicodedata.normalize("NFKD", word.decode()).casefold()
        ).encode()
    return xxhash.xxh3_64_intdigest(
        word.removesuffix(b"s")
        if len(word) > _MIN_STEM_LENGTH and word.isalpha()
        else word
    )


def _combine_hashes(seed: int, parts: list[np.ndarray]) -> np.ndarray:
    hashes = np.full(len(parts[0]), seed + 1, np.uint64)
    for part in parts:
        hashes = mix64(hashes * GOLDEN + part.astype(np.uint64))
    return hashes


def _redact(tagger: SkipChainCRF, texts: list[bytes]) -> pa.Array:
    redacted = []
    for text, spans in zip(map(bytes.decode, texts), find_spans(tagger, texts)):
        segments, cursor = [], 0
        for kind, start, end in sorted(spans, key=lambda span: (span.start, -span.end)):
            segments += (
                [text[cursor:start], f"[{kind.upper()}]"] if start >= cursor else []
            )
            cursor = max(cursor, end)
        redacted.append("".join(segments) + text[cursor:])
    return pa.array(redacted, pa.string())
