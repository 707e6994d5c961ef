"""Column functions for byte-level BPE: encoding, decoding and incremental re-encoding after an edit.

None of them shuffles or depends on other rows or columns, so duplicate rows produce identical results.
"""

import re
from array import array
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

from normwright.llm.corpus import map_text_batches, release_freed_memory, sanitize_text
from normwright.llm.prefix_table import PrefixTable, Vocabulary
from normwright.llm.words import iter_batch_slices, to_struct_array

# Matches pretokens, which are encoded independently: contractions, letters, digits, symbols and whitespace.
PRETOKEN_PATTERN = regex.compile(
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Letters and digits added after Unicode 16. They are treated as symbols, matching tiktoken, so that token ids do not
# depend on the installed version of `regex`.
_NEWER_UNICODE_LETTERS = re.compile(
    r"[\u0558\u058b\u058c\u088f\u0c5c\u0cdc\u208f\u209d-\u209f\ua7ce\ua7cf\ua7d2\ua7d4\ua7dd-\ua7f1\uab6c-\uab6f"
    r"\U000107bb-\U000107ff\U00010940-\U0001097f\U00010ec5-\U00010efb\U00011b0a-\U00011bbf\U00011db0-\U00011edf"
    r"\U0001246f\U00012475-\U0001247f\U00012550-\U00012f8f\U00016ea0-\U00016eff\U00016ff2-\U00016fff"
    r"\U000187f8-\U000187ff\U00018cd6-\U00018cfe\U00018d09-\U0001afef\U0001b123-\U0001b131\U0001b168-\U0001b16f"
    r"\U0001d6a6\U0001df1f-\U0001df24\U0001df2b-\U0001dfff\U0001e600-\U0001e7df\U0002b73a-\U0002b73f"
    r"\U0002b81e\U0002b81f\U0002cea2-\U0002ceaf\U000323b0-\U0003ffff]"
)

# ASCII whitespace ranks 0, letters 2 and other ASCII 1. A drop in rank is a pretoken boundary regardless of context.
_BYTE_CLASS_RANKS = bytes(
    0 if bytes([byte]).isspace() else 1 + bytes([byte]).isalpha() for byte in range(128)
)
_RANK_BEFORE = _BYTE_CLASS_RANKS + b"\0" * 128
_RANK_AFTER = _BYTE_CLASS_RANKS + b"\2" * 128

_BATCH_BYTES = 4 << 20
_BATCH_TOKENS = 1 << 19
_STRING_BATCH_SIZE = 4096


def encode(text: Column | str, vocabulary: Vocabulary) -> Column:
    """Encode text as token ids in linear time, without special tokens. Null or empty text yields an empty array."""
    return map_text_batches(
        partial(encode_texts, vocabulary, PrefixTable(vocabulary)),
        "array<int>",
        text,
        _BATCH_BYTES,
    )


def decode(ids: Column | str, vocabulary: Vocabulary) -> Column:
    """Decode token ids to bytes. The result is null if the array is null or contains a null or unknown id."""
    tokens = pa.array(vocabulary.tokens, pa.binary())

    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for batch_slice in iter_batch_slices(
                batch.value_lengths().fill_null(0).to_numpy(), _BATCH_TOKENS
            ):
                yield _decode_lists(tokens, batch[batch_slice])

    return F.arrow_udf(decode_batches, "binary")(ids)


def round_trip(text: Column | str, vocabulary: Vocabulary) -> Column:
    """Encode and decode text into a struct of `ids` and `decoded` bytes, using one Python worker instead of two."""
    table = PrefixTable(vocabulary)
    tokens = pa.array(vocabulary.tokens, pa.binary())

    def encode_and_decode(texts: list[bytes]) -> pa.Array:
        ids = encode_texts(vocabulary, table, texts)
        return to_struct_array(ids=ids, decoded=_decode_lists(tokens, ids))

    return map_text_batches(
        encode_and_decode, "ids array<int>, decoded binary", text, _BATCH_BYTES
    )


def splice(
    ids: Column | str,
    start: Column | str,
    end: Column | str,
    replacement: Column | str,
    vocabulary: Vocabulary,
) -> Column:
    """Replace code points `start` to `end` (exclusive) of an encoded text and return the updated token ids.

    The result equals encoding the new text from scratch, but only the pretokens around the edit are re-encoded. A
    position that is null or past the end means the end of the text, and an `end` before `start` removes nothing. Null
    ids and a null replacement are treated as empty. The ids must have been produced by `encode`.
    """

    def splice_batch(*columns: pa.Array) -> pa.Array:
        table = PrefixTable(vocabulary)
        rows = zip(*(column.to_pylist() for column in columns))
        return pa.array(
            [
                splice_ids(vocabulary, table, old_ids or [], *edit)
                for old_ids, *edit in rows
            ],
            pa.list_(pa.int32()),
        )

    return F.arrow_udf(splice_batch, "array<int>")(
        ids, start, end, sanitize_text(replacement)
    )


def append(ids: Column | str, text: Column | str, vocabulary: Vocabulary) -> Column:
    """Append `text` to an encoded text and return the updated token ids; see `splice`."""
    return splice(
        ids, F.lit(None).cast("int"), F.lit(None).cast("int"), text, vocabulary
    )


def encode_texts(
    vocabulary: Vocabulary, table: PrefixTable, texts: Sequence[bytes]
) -> pa.ListArray:
    """Encode a batch of UTF-8 texts, encoding each distinct word only once.

    Words are processed in sorted order so that the prefix table can reuse the prefix shared with the previous word.
    """
    words, text_offsets = _words(texts)
    order = pc.sort_indices(words.dictionary)
    # Splitting a large batch leaves several times its size in the allocators, which the long loop below cannot reuse.
    if len(order) > _STRING_BATCH_SIZE:
        release_freed_memory()

    ids, offsets = array("i"), array("i", [0])
    for word in _iter_strings(words.dictionary.take(order)):
        for pretoken in map(
            str.encode,
            (
                [word]
                if word.isascii() and word.removeprefix(" ").isalpha()
                else _pretokenize(word)
            ),
        ):
            if pretoken in vocabulary.ranks:
                ids.append(vocabulary.ranks[pretoken])
            else:
                table.rewrite(pretoken)
                ids.fromlist(table.ids())
        offsets.append(len(ids))
    unique_encodings = pa.ListArray.from_arrays(np.asarray(offsets), np.asarray(ids))
    encoded = unique_encodings.take(
        pc.sort_indices(order).cast(pa.int32()).take(words.indices)
    )
    return pa.ListArray.from_arrays(encoded.offsets.take(text_offsets), encoded.values)


def splice_ids(
    vocabulary: Vocabulary,
    table: PrefixTable,
    ids: list[int],
    start: int | None,
    end: int | None,
    replacement: str,
) -> list[int]:
    """Apply an edit by re-encoding only the span between the nearest safe boundaries on either side of it."""
    tokens = [vocabulary.tokens[token_id] for token_id in ids]
    data = b"".join(tokens)
    offsets = np.cumsum([0, *map(len, tokens)])
    start, end = (
        len(data if pos is None else data.decode()[: max(pos, 0)].encode())
        for pos in (start, end)
    )
    end, boundaries = max(start, end), np.flatnonzero(_find_safe_boundaries(data))
    left = boundaries[boundaries < start].max(initial=0)
    right = boundaries[boundaries > end].min(initial=len(data))
    reencoded = encode_texts(
        vocabulary, table, [data[left:start] + replacement.encode() + data[end:right]]
    )
    return (
        ids[: np.searchsorted(offsets, left)]
        + reencoded[0].as_py()
        + ids[np.searchsorted(offsets, right) :]
    )


def _decode_lists(tokens: pa.Array, id_lists: pa.ListArray) -> pa.Array:
    flat_ids = id_lists.flatten().fill_null(-1).to_numpy()
    token_bytes = tokens.take(
        pa.array(flat_ids, mask=(flat_ids < 0) | (flat_ids >= len(tokens)))
    )
    offsets = pa.array(
        np.cumsum([0, *id_lists.value_lengths().fill_null(0).to_numpy()]), pa.int32()
    )
    return pc.binary_join(
        pa.ListArray.from_arrays(offsets, token_bytes, mask=id_lists.is_null()), b""
    )


def _words(texts: Sequence[bytes]) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Split texts at safe boundaries. Return the dictionary-encoded words and the word offsets delimiting each text."""
    data = b"".join(texts)
    offsets = np.cumsum([0, *map(len, texts)])
    is_boundary = _find_safe_boundaries(data)
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary).astype(np.int32)
    words = pa.StringArray.from_buffers(
        len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(data)
    )
    return words.dictionary_encode(), np.searchsorted(
        boundaries, offsets.astype(np.int32)
    )


def _iter_strings(values: pa.StringArray) -> Iterator[str]:
    for start in range(0, len(values), _STRING_BATCH_SIZE):
        yield from values.slice(start, _STRING_BATCH_SIZE).to_numpy(
            zero_copy_only=False
        )


def _pretokenize(text: str) -> list[str]:
    if text.isascii() or not _NEWER_UNICODE_LETTERS.search(text):
        return PRETOKEN_PATTERN.findall(text)
    return [
        text[slice(*match.span())]
        for match in PRETOKEN_PATTERN.finditer(_NEWER_UNICODE_LETTERS.sub("?", text))
    ]


def _find_safe_boundaries(data: bytes) -> np.ndarray:
    """Return a mask of the offsets where the two adjacent bytes alone guarantee a pretoken boundary."""
    before, after = (
        np.frombuffer(data.translate(ranks), np.uint8)
        for ranks in (_RANK_BEFORE, _RANK_AFTER)
    )
    is_boundary = np.zeros(len(data) + 1, np.bool_)
    is_boundary[1:-1] = before[:-1] > after[1:]
    return is_boundary
