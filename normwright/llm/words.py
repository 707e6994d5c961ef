"""Words of many texts at once, as arrays of byte offsets and 64-bit hashes, for use inside tasks."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Which bytes belong to words: all but ASCII white space, or letters, digits and everything beyond ASCII.
NON_SPACE = bytes(not bytes([byte]).isspace() for byte in range(256))
ALPHANUMERIC = bytes(byte > 127 or bytes([byte]).isalnum() for byte in range(256))

# The increment and the multipliers of the SplitMix64 generator.
GOLDEN = 0x9E3779B97F4A7C15
_FIRST = 0xBF58476D1CE4E5B9
_SECOND = 0x94D049BB133111EB

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_MAX_SHORT_WORD_BYTES = 32


class TokenizedTexts:
    """The words of UTF-8 `texts`, laid end to end in `data`.

    Word `i` is `data[starts[i]:ends[i]]`. Text `t` begins at `offsets[t]` and owns words `bounds[t]:bounds[t + 1]`.
    """

    def __init__(self, texts: Sequence[bytes], word_bytes: bytes):
        self.data = b"\n".join([b"", *texts, b"\n" * 8])
        self.offsets = np.cumsum([1, *(len(text) + 1 for text in texts)])
        inside = np.frombuffer(self.data.translate(word_bytes), np.bool_)
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        self.starts = edges[0::2] + 1
        self.ends = edges[1::2] + 1
        self.bounds = np.searchsorted(self.starts, self.offsets)
        self.counts = np.diff(self.bounds)

    def hashes(self, lower: bool = False) -> np.ndarray:
        """A hash of each word; with `lower`, A to Z count as a to z."""
        return hash_spans(
            self.data.lower() if lower else self.data, self.starts, self.ends
        )

    def owners(self) -> np.ndarray:
        """The number of each word's text."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def places(self) -> np.ndarray:
        """The number of each word within its text, from 0."""
        return np.arange(len(self.starts)) - np.repeat(self.bounds[:-1], self.counts)

    def fit(self, width: int) -> np.ndarray:
        """Whether the window of `width` words that starts at each word ends within the same text."""
        return np.arange(len(self.starts)) <= np.repeat(
            self.bounds[1:] - width, self.counts
        )


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit values one to one, so that every bit depends on all others."""
    values = values ^ (values >> 30)
    values *= _FIRST
    values ^= values >> 27
    values *= _SECOND
    values ^= values >> 31
    return values


def hash_spans(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of each `data[start:end]`, read eight bytes at a time; `data` must go on for eight bytes more."""
    eights = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    lengths = ends - starts
    hashes = mix64(
        (eights[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
        + lengths.view(np.uint64) * GOLDEN
    )
    longer = np.flatnonzero(lengths > 8)
    for done in range(8, _MAX_SHORT_WORD_BYTES, 8):
        left = lengths[longer] - done
        hashes[longer] = mix64(
            hashes[longer]
            ^ (eights[starts[longer] + done] & _LOW_BYTE_MASKS[np.minimum(left, 8)])
        )
        longer = longer[left > 8]
    hashes[longer] = [
        xxhash.xxh3_64_intdigest(data[start:end])
        for start, end in zip(starts[longer], ends[longer])
    ]
    return hashes


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """A polynomial hash of the `width` values from each position on, built by doubling. Zeros follow the last."""
    padded = np.concatenate([hashes, np.zeros(width, np.uint64)])
    windows, size = padded, 1
    for bit in bin(width)[3:]:
        windows = windows[:-size] * pow(GOLDEN, size, 1 << 64) + windows[size:]
        size = 2 * size
        if bit == "1":
            windows = windows[:-1] * GOLDEN + padded[size:]
            size = size + 1
    return mix64(windows[:-1])


def window_coverage_mask(starts: np.ndarray, width: int) -> np.ndarray:
    """Whether each position lies in a window of `width` that begins where the mask `starts` is true."""
    begun = np.cumsum(starts)
    return begun > np.concatenate([np.zeros(width, begun.dtype), begun])[: len(begun)]


def segment_sum(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The sum of `values` between each two neighboring `bounds`; 0 where they are equal."""
    return np.diff(np.concatenate([[0], np.cumsum(values)])[bounds])


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Whether each value differs from the one before it; the first does."""
    differs = np.ones(len(values), np.bool_)
    differs[1:] = values[1:] != values[:-1]
    return differs


def index_in(values: np.ndarray, known: np.ndarray) -> np.ndarray:
    """The first position of each value in `known`, or -1."""
    return pc.index_in(pa.array(values), pa.array(known)).fill_null(-1).to_numpy()


def iter_batch_slices(sizes: Sequence[int] | np.ndarray, limit: int) -> Iterator[slice]:
    """Cut a sequence into consecutive slices that each exceed `limit` by less than their last item."""
    firsts = np.flatnonzero(
        run_start_mask((np.cumsum(sizes) - sizes) // limit)
    ).tolist()
    return map(slice, firsts, [*firsts[1:], len(sizes)])


def to_struct_list_array(
    bounds: np.ndarray, **fields: np.ndarray | pa.Array
) -> pa.ListArray:
    """Lists of structs from flat `fields`, cut at `bounds`."""
    return pa.ListArray.from_arrays(
        pa.array(bounds, pa.int32()), to_struct_array(**fields)
    )


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Structs from `fields` of equal length."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
