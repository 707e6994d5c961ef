"""Score documents for toxicity with a classifier chain that predicts each subcategory, then the overall label."""

from collections.abc import Iterator, Mapping, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from normwright.llm.classifier_chain import (
    ClassifierChain,
    LogisticModel,
    fit_chain_models,
)
from normwright.llm.corpus import sample_rows, map_text_batches, limit_sample_bytes
from normwright.llm.words import (
    ALPHANUMERIC,
    TokenizedTexts,
    index_in,
    to_struct_list_array,
    iter_batch_slices,
    to_struct_array,
    segment_sum,
)
from normwright.operators.frames import aggregate_by
from normwright.sources.scratch import materialize

# Keywords for weak labeling: a text labeled toxic is assigned to a subcategory if it contains any of its words.
SEED_WORDS = {
    "insult": "clown dumb fool idiot imbecile loser moron stupid",
    "contempt": "disgusting filth garbage pathetic scum trash vermin worthless",
    "threat": "hurt kill murder punch shoot stab strangle",
}

_MODEL_SCHEMA = "vocabulary binary, links array<struct<terms: array<double>, earlier: array<double>, bias: double>>"


def train_toxicity_chain(
    documents: DataFrame,
    labels: DataFrame,
    categories: Sequence[str] = ("toxic",),
    seed_words: Mapping[str, str] = SEED_WORDS,
    max_rows: int = 8000,
    max_bytes: int = 24 << 20,
    folds: int = 3,
) -> ClassifierChain:
    """Train a classifier chain in a single task on a bounded sample of the labeled documents.

    `labels` has `doc_id` and a 0/1 column for each of the `categories`, the last of which is the overall label.
    Labels for unlabeled subcategories are derived from `seed_words`, and these come first in the chain. The sample is
    limited to `max_rows` rows, half of them toxic if enough are available, and `max_bytes` of text.

    Null labels are treated as unknown, and duplicate labels for an id resolve to the maximum. Labels with no matching
    document are ignored. A category that lacks positive or negative examples, as with empty tables, always gets
    probability 0.
    """
    valid_labels = labels.filter(f"doc_id IS NOT NULL AND {categories[-1]} IS NOT NULL")
    merged_labels = materialize(
        aggregate_by(
            valid_labels,
            ["doc_id"],
            **{name: f"double(max(int({name})) > 0)" for name in categories},
        )
    )
    toxic, non_toxic = (
        sample_rows(
            merged_labels.filter(f"{categories[-1]} = {label}"), "doc_id", max_rows // 2
        )
        for label in (1, 0)
    )
    labeled_documents = documents.select("doc_id", "text").join(
        F.broadcast(toxic.union(non_toxic)), "doc_id"
    )
    sample = limit_sample_bytes(
        labeled_documents.select("text", *categories), max_bytes
    )

    model_row = sample.mapInArrow(
        partial(_fit_partition, list(seed_words.values()), len(categories), folds),
        _MODEL_SCHEMA,
    ).first()
    models = [
        LogisticModel(np.array(term_weights), np.array(chain_weights), bias)
        for term_weights, chain_weights, bias in model_row.links
    ]
    return ClassifierChain(
        (*seed_words, *categories),
        np.frombuffer(model_row.vocabulary, np.uint64),
        models,
    )


def toxicity_scores(chain: ClassifierChain, text: Column | str = "text") -> Column:
    """Return a struct of per-category probabilities, assuming equal priors for toxic and non-toxic texts.

    Texts are never truncated. Null and empty texts score the same as a text with no informative words.
    """
    return map_text_batches(
        partial(_score_texts, chain),
        ", ".join(f"`{name}` double" for name in chain.categories),
        text,
    )


def drop_toxic(
    documents: DataFrame, chain: ClassifierChain, threshold: float = 0.5
) -> DataFrame:
    """Keep rows whose last category scores below `threshold`, preserving all columns. Rows are scored independently."""
    return documents.filter(toxicity_scores(chain)[chain.categories[-1]] < threshold)


def _fit_partition(
    word_lists: list[str], labels: int, folds: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    rows = [tuple(row.values()) for batch in batches for row in batch.to_pylist()]
    texts = [row[0] for row in rows]
    targets = np.array([row[1:] for row in rows], float).reshape(-1, labels)
    weak_targets = [
        targets[:, -1] * has_seed_word
        for has_seed_word in _match_word_lists(texts, word_lists)
    ]
    vocabulary, models = fit_chain_models(
        texts, np.column_stack([*weak_targets, targets]), folds
    )
    term_weights, chain_weights, biases = zip(*models)
    to_list_array = partial(pa.array, type=pa.list_(pa.float64()))
    serialized_models = to_struct_list_array(
        np.array([0, len(models)]),
        terms=to_list_array(term_weights),
        earlier=to_list_array(chain_weights),
        bias=np.array(biases),
    )
    yield pa.record_batch(
        {"vocabulary": [vocabulary.tobytes()], "links": serialized_models}
    )


def _score_texts(chain: ClassifierChain, texts: list[bytes]) -> pa.Array:
    return to_struct_array(**dict(zip(chain.categories, chain.predict(texts).T.copy())))


def _match_word_lists(texts: list[bytes], word_lists: list[str]) -> np.ndarray:
    """Return a boolean matrix with one row per word list, marking the texts that contain any of its words."""
    matches = np.zeros((len(word_lists), len(texts)), np.bool_)
    for batch_slice in iter_batch_slices([len(text) for text in texts], 1 << 20):
        words = TokenizedTexts(texts[batch_slice], ALPHANUMERIC)
        hashes = words.hashes(lower=True)
        for row, word_list in zip(matches, word_lists):
            seed_hashes = TokenizedTexts([word_list.encode()], ALPHANUMERIC).hashes(
                lower=True
            )
            row[batch_slice] = (
                segment_sum(index_in(hashes, seed_hashes) >= 0, words.bounds) > 0
            )
    return matches
