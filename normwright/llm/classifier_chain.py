"""A chain of bag-of-words logistic models, each using the probabilities of the preceding models as extra features."""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

from normwright.llm.descent import minimize
from normwright.llm.words import (
    ALPHANUMERIC,
    TokenizedTexts,
    hash_spans,
    index_in,
    iter_batch_slices,
)

# Approximate stemming: word prefixes of these lengths are also terms, so inflected forms share features.
STEM_BYTES = (5, 7)

# Feature selection thresholds: the minimum number of positive texts containing a term, its minimum lift over negative
# texts, and the minimum likelihood-ratio test statistic.
_SUPPORT, _LIFT, _SIGNIFICANCE = 2, 4, 7.5
_SPARSITY, _SHRINKAGE = 0.1, 0.03
# One occurrence per `_USUAL_WORDS` words has value 1. The text length used to normalize is capped at `_DILUTING_WORDS`.
_USUAL_WORDS = 200
_DILUTING_WORDS = 1500
_HIGHEST_VALUE = 3.0


class TermMatrix(NamedTuple):
    """A sparse document-term matrix for `count` texts, in coordinate (COO) format with no duplicate entries."""

    count: int
    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray


class LogisticModel(NamedTuple):
    """A logistic regression model: term weights, weights for the preceding models' probabilities, and a bias."""

    terms: np.ndarray
    earlier: np.ndarray
    bias: float

    def predict(self, terms: TermMatrix, prev_probs: np.ndarray) -> np.ndarray:
        term_scores = np.bincount(
            terms.rows, self.terms[terms.columns] * terms.values, terms.count
        )
        return 0.5 + 0.5 * np.tanh(
            (term_scores + (prev_probs * self.earlier).sum(axis=1) + self.bias) / 2
        )


class ClassifierChain(NamedTuple):
    """One model per category, in chain order, sharing a `vocabulary` of term hashes."""

    categories: tuple[str, ...]
    vocabulary: np.ndarray
    links: list[LogisticModel]

    def predict(self, texts: Sequence[bytes]) -> np.ndarray:
        """Return predicted probabilities, with one row per text and one column per category."""
        terms = _build_term_matrix(texts, self.vocabulary)
        probabilities = np.zeros((len(texts), len(self.links)))
        for i, model in enumerate(self.links):
            probabilities[:, i] = model.predict(terms, probabilities[:, :i])
        return probabilities


def fit_chain_models(
    texts: Sequence[bytes], labels: np.ndarray, folds: int = 3
) -> tuple[np.ndarray, list[LogisticModel]]:
    """Fit a shared vocabulary and one model per column of `labels`. Labels are 1, 0, or NaN if unknown."""
    vocabulary = _vocabulary(
        [text for text, row in zip(texts, labels) if (row == 1).any()]
    )
    terms = _build_term_matrix(texts, vocabulary)
    oof_probs = predict_out_of_fold(terms, len(vocabulary), labels[:, :-1], folds)
    models = [
        _fit_logistic_model(terms, len(vocabulary), oof_probs[:, :i], target)
        for i, target in enumerate(labels.T)
    ]
    is_used = np.any([model.terms for model in models], axis=0)
    return vocabulary[is_used], [
        model._replace(terms=model.terms[is_used]) for model in models
    ]


def predict_out_of_fold(
    terms: TermMatrix, vocab_size: int, labels: np.ndarray, folds: int
) -> np.ndarray:
    """Return out-of-fold probabilities, with both feature selection and fitting done on the other folds.

    Later models train on these because in-sample predictions are more accurate than those seen at inference time.
    """
    fold_ids = np.arange(terms.count) % folds
    probabilities = np.zeros(labels.shape)
    for i, target in enumerate(labels.T):
        prev_probs = probabilities[:, :i]
        for held_out in (fold_ids == fold for fold in range(folds)):
            model = _fit_logistic_model(
                terms, vocab_size, prev_probs, np.where(held_out, np.nan, target)
            )
            probabilities[held_out, i] = model.predict(terms, prev_probs)[held_out]
    return probabilities


def _fit_logistic_model(
    terms: TermMatrix, vocab_size: int, prev_probs: np.ndarray, target: np.ndarray
) -> LogisticModel:
    """Fit a class-balanced model. Weights are non-negative so that benign words cannot offset toxic ones."""
    positive = target == 1
    negative = target == 0
    weights = np.zeros(vocab_size)
    if not (positive.any() and negative.any()):
        return LogisticModel(weights, np.zeros(prev_probs.shape[1]), -np.inf)
    is_selected = _select_significant_terms(terms, vocab_size, positive, negative)
    entries = np.flatnonzero(is_selected[terms.columns])
    feature_indices = (np.cumsum(is_selected) - 1)[terms.columns[entries]]
    features = TermMatrix(
        terms.count, terms.rows[entries], feature_indices, terms.values[entries]
    )
    sample_weights = (
        (positive / positive.sum() + negative / negative.sum())
        * (positive | negative).sum()
        / 2
    )
    num_selected = int(is_selected.sum())

    def to_model(params: np.ndarray) -> LogisticModel:
        return LogisticModel(params[:num_selected], params[num_selected:-1], params[-1])

    def gradient(params: np.ndarray) -> np.ndarray:
        errors = sample_weights * (
            to_model(params).predict(features, prev_probs) - positive
        )
        grad = np.concatenate(
            [
                np.bincount(features.columns, errors[features.rows], num_selected),
                errors @ prev_probs,
            ]
        )
        return np.append(grad + _SPARSITY + _SHRINKAGE * params[:-1], errors.sum())

    lower_bounds = np.append(np.zeros(num_selected + prev_probs.shape[1]), -np.inf)
    model = to_model(
        minimize(gradient, np.zeros(len(lower_bounds)), steps=200, floor=lower_bounds)
    )
    weights[is_selected] = model.terms
    return model._replace(terms=weights)


def _select_significant_terms(
    terms: TermMatrix, vocab_size: int, positive: np.ndarray, negative: np.ndarray
) -> np.ndarray:
    """Return a mask of the terms that are significantly more frequent in positive texts."""
    n_pos, n_neg = (
        np.bincount(terms.columns[mask[terms.rows]], minlength=vocab_size)
        for mask in (positive, negative)
    )
    prior = positive.sum() / (positive | negative).sum()
    total = np.maximum(n_pos + n_neg, 1)
    log_ratio = n_pos * np.log(np.maximum(n_pos, 1) / (total * prior))
    log_ratio += n_neg * np.log(np.maximum(n_neg, 1) / (total * (1 - prior)))
    return (
        (n_pos >= _SUPPORT)
        & (n_pos / prior >= _LIFT * n_neg / (1 - prior))
        & (2 * log_ratio >= _SIGNIFICANCE)
    )


def _extract_term_hashes(words: TokenizedTexts) -> tuple[np.ndarray, np.ndarray]:
    """Return the text indices and hashes of all lowercased words and their stems."""
    lowercased = words.data.lower()
    text_indices = words.owners()
    lengths = words.ends - words.starts
    parts = [(text_indices, hash_spans(lowercased, words.starts, words.ends))]
    for stem_length in STEM_BYTES:
        starts = words.starts[lengths > stem_length]
        parts.append(
            (
                text_indices[lengths > stem_length],
                hash_spans(lowercased, starts, starts + stem_length),
            )
        )
    return tuple(map(np.concatenate, zip(*parts)))


def _tokenize_in_batches(
    texts: Sequence[bytes],
) -> Iterator[tuple[int, TokenizedTexts]]:
    for batch_slice in iter_batch_slices([len(text) for text in texts], 1 << 20):
        yield batch_slice.start, TokenizedTexts(texts[batch_slice], ALPHANUMERIC)


def _vocabulary(positive_texts: Sequence[bytes]) -> np.ndarray:
    """Return the hashes of terms frequent enough in positive texts to be candidates for feature selection."""
    parts = (
        _extract_term_hashes(words)[1]
        for _, words in _tokenize_in_batches(positive_texts)
    )
    hashes, counts = np.unique(
        np.concatenate([np.zeros(0, np.uint64), *parts]), return_counts=True
    )
    return hashes[counts >= _SUPPORT]


def _build_term_matrix(texts: Sequence[bytes], vocabulary: np.ndarray) -> TermMatrix:
    """Build length-normalized term frequency features. Length is capped to limit dilution of a toxic passage."""
    parts = [(np.zeros(0, np.int32), np.zeros(0, np.int32), np.zeros(0, np.float32))]
    for row_offset, words in _tokenize_in_batches(texts):
        text_indices, hashes = _extract_term_hashes(words)
        columns = index_in(hashes, vocabulary)
        pairs, counts = np.unique(
            text_indices[columns >= 0] << 32 | columns[columns >= 0], return_counts=True
        )
        rows = (pairs >> 32).astype(np.int32)
        frequencies = (
            counts * _USUAL_WORDS / np.minimum(words.counts[rows], _DILUTING_WORDS)
        )
        values = np.sqrt(frequencies, dtype=np.float32).clip(max=_HIGHEST_VALUE)
        parts.append((rows + row_offset, pairs.astype(np.int32), values))
    return TermMatrix(len(texts), *map(np.concatenate, zip(*parts)))
