"""Weighted shingling, ProbMinHash signatures and exact probability Jaccard similarity."""

from collections.abc import Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from normwright.llm.words import (
    ALPHANUMERIC,
    GOLDEN,
    TokenizedTexts,
    run_start_mask,
    mix64,
    window_hashes,
)

_LOW_32_BITS_MASK = 0xFFFFFFFF
_EMPTY_REGISTER = int(np.float32(np.inf).view(np.uint32)) << 32
_COLUMN_BATCH_SIZE = 2048


class Shingles(NamedTuple):
    """Distinct shingles for a batch of texts, sorted by text and hash. Text `t` occupies `bounds[t]:bounds[t + 1]`."""

    bounds: np.ndarray
    owners: np.ndarray
    hashes: np.ndarray
    shares: np.ndarray


def weighted_shingles(texts: Sequence[bytes], shingle_size: int) -> Shingles:
    """Build weighted shingles of `shingle_size` consecutive lowercased words.

    A shingle that occurs n times has weight 1 + ln n, and each text's weights are normalized to sum to 1. A text with
    at least one word but fewer than `shingle_size` produces a single shingle.
    """
    words = TokenizedTexts(texts, ALPHANUMERIC)
    word_hashes = words.hashes(lower=True)
    is_valid_window = words.fit(shingle_size)
    hashes = window_hashes(word_hashes, shingle_size)
    for short_text_index in np.flatnonzero(
        (words.counts > 0) & (words.counts < shingle_size)
    ):
        start, end = words.bounds[short_text_index : short_text_index + 2]
        hashes[start], is_valid_window[start] = (
            window_hashes(word_hashes[start:end], shingle_size)[0],
            True,
        )
    hashes = hashes[is_valid_window]
    text_indices = words.owners()[is_valid_window]
    text_range = np.arange(len(texts) + 1)
    for start, end in pairwise(np.searchsorted(text_indices, text_range).tolist()):
        hashes[start:end].sort()
    run_starts = np.flatnonzero(run_start_mask(hashes) | run_start_mask(text_indices))
    weights = 1 + np.log(np.diff(run_starts, append=len(hashes)))
    text_indices = text_indices[run_starts]
    normalized_weights = weights / np.bincount(text_indices, weights)[text_indices]
    return Shingles(
        np.searchsorted(text_indices, text_range),
        text_indices,
        hashes[run_starts],
        normalized_weights,
    )


def compute_signatures(shingles: Shingles, num_registers: int) -> np.ndarray:
    """Compute each text's ProbMinHash signature: a 32-bit tag of the first shingle to arrive at each register.

    Each shingle seeds a Poisson process whose rate is its normalized weight, and each arrival is assigned to a random
    register. Two texts match in a register with probability equal to their probability Jaccard similarity. Sampling
    for a shingle stops once its arrival time exceeds the maximum register time for its text, which for long texts
    happens after the first arrival.
    """
    # Pack the arrival time into the high bits and the tag into the low bits so a single minimum updates both.
    registers = np.full(
        (len(shingles.bounds) - 1, num_registers), _EMPTY_REGISTER, np.uint64
    )
    text_indices = shingles.owners
    seeds = shingles.hashes
    rates = shingles.shares
    last_arrivals, num_draws = np.zeros(len(seeds)), 0
    while len(seeds):
        draw_indices = np.arange(
            num_draws + 1, num_draws + 2 + num_draws // 3, dtype=np.uint64
        )[:, None]
        random_bits = mix64(seeds + draw_indices * GOLDEN)
        times = -np.log1p((random_bits >> 32).view(np.int64) * -(2.0**-32)) / rates
        for arrivals in times:
            arrivals += last_arrivals
            last_arrivals = arrivals
        register_indices = text_indices * num_registers + (
            (random_bits & _LOW_32_BITS_MASK) * num_registers >> 32
        ).view(np.int64)
        packed_arrivals = (
            times.astype(np.float32).view(np.uint32).astype(np.uint64) << 32
            | seeds & _LOW_32_BITS_MASK
        )
        np.minimum.at(
            registers.ravel(), register_indices.ravel(), packed_arrivals.ravel()
        )
        active = np.flatnonzero(
            packed_arrivals[-1] < registers.max(axis=1)[text_indices]
        )
        text_indices = text_indices[active]
        seeds = seeds[active]
        rates = rates[active]
        last_arrivals = last_arrivals[active]
        num_draws += len(draw_indices)
    return registers & _LOW_32_BITS_MASK


def band_keys(signatures: np.ndarray, num_bands: int) -> np.ndarray:
    """Split each signature into `num_bands` equal LSH bands and return one hash per band."""
    keys = np.arange(1, num_bands + 1, dtype=np.uint64)
    for registers in signatures.reshape(len(signatures), num_bands, -1).transpose(
        2, 0, 1
    ):
        keys = mix64(keys * GOLDEN + registers)
    return keys.view(np.int64)


def probability_jaccard(shingles: Shingles, left_index: int, right_index: int) -> float:
    """Return the exact probability Jaccard similarity of two texts.

    For normalized weights x and y, this is the sum over common shingles i of 1 / sum(max(x / x[i], y / y[i])).
    """
    left_slice, right_slice = (
        slice(*shingles.bounds[text_index : text_index + 2])
        for text_index in (left_index, right_index)
    )
    _, left_matches, right_matches = np.intersect1d(
        shingles.hashes[left_slice], shingles.hashes[right_slice], True, True
    )
    x = shingles.shares[left_slice][left_matches]
    y = shingles.shares[right_slice][right_matches]
    # After sorting by x / y, the maximum is the y term before shingle i and the x term from i onward.
    order = np.argsort(x / y)
    x, y = x[order], y[order]
    return float(
        np.sum(1 / ((1 - np.cumsum(x) + x) / x + (1 - y.sum() + np.cumsum(y) - y) / y))
    )


def similarity_upper_bounds(
    shingles: Shingles, query_indices: np.ndarray
) -> np.ndarray:
    """Return an upper bound on the similarity between each text in `query_indices` and every text.

    The bound is ab / (a + b - ab), where a and b are the two texts' total normalized weights on common shingles. It is
    exact if neither text has a repeated shingle.
    """
    _, column_indices, doc_frequencies = np.unique(
        shingles.hashes, return_inverse=True, return_counts=True
    )
    is_shared_with_query = (doc_frequencies > 1) & (
        np.bincount(
            column_indices,
            np.isin(shingles.owners, query_indices),
            len(doc_frequencies),
        )
        > 0
    )
    column_indices = np.where(
        is_shared_with_query, np.cumsum(is_shared_with_query) - 1, -1
    )[column_indices]
    num_texts = len(shingles.bounds) - 1
    query_overlap, candidate_overlap = np.zeros((2, len(query_indices), num_texts))
    for batch_start in range(0, is_shared_with_query.sum(), _COLUMN_BATCH_SIZE):
        weights = np.zeros(
            (
                num_texts,
                min(_COLUMN_BATCH_SIZE, is_shared_with_query.sum() - batch_start),
            ),
            np.float32,
        )
        batch_indices = np.flatnonzero(
            (column_indices >= batch_start)
            & (column_indices < batch_start + _COLUMN_BATCH_SIZE)
        )
        weights[
            shingles.owners[batch_indices], column_indices[batch_indices] - batch_start
        ] = shingles.shares[batch_indices]
        indicators = np.sign(weights)
        query_overlap += weights[query_indices] @ indicators.T
        candidate_overlap += indicators[query_indices] @ weights.T
    # Add a margin to cover rounding error in the float32 sums.
    return (
        query_overlap
        * candidate_overlap
        / np.maximum(
            query_overlap + candidate_overlap - query_overlap * candidate_overlap, 1e-30
        )
        + 1e-3
    )
