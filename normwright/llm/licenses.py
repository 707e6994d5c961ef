"""Detect license names by exact phrase matching, and full license notices by a set-similarity join.

Notices are often rewrapped, prefixed with comment markers or lightly reworded, so a template matches any text block
that contains most of its word shingles. `set_join` finds these blocks exactly, without comparing all pairs.
"""

from collections.abc import Mapping, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from normwright.errors import InputError
from normwright.llm.corpus import ROW_KEY, map_text_batches, row_key
from normwright.llm.set_join import set_containment_join
from normwright.llm.words import (
    ALPHANUMERIC,
    TokenizedTexts,
    index_in,
    to_struct_list_array,
    to_struct_array,
    window_hashes,
)
from normwright.operators.frames import with_columns, aggregate_by
from normwright.operators.joins import join_on
from normwright.sources.scratch import materialize

# Maps each license name to its label.
PHRASES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}

# Pairs of license label and standard notice text.
TEMPLATES = (
    ("agpl", "under the terms of the GNU Affero General Public License"),
    ("all-rights-reserved", "All rights reserved."),
    ("apache", "Licensed under the Apache License, Version 2.0"),
    ("apache", "SPDX-License-Identifier: Apache-2.0"),
    (
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met: Redistributions of source code must retain the above copyright "
        "notice, this list of conditions and the following disclaimer.",
    ),
    ("bsd", "SPDX-License-Identifier: BSD"),
    ("cc-by", "CC BY 4.0"),
    ("cc-by", "Creative Commons Attribution 4.0 International License"),
    ("cc-by-nc", "CC BY-NC"),
    ("cc-by-nc", "Creative Commons Attribution-NonCommercial"),
    ("cc-by-nd", "CC BY-ND"),
    ("cc-by-nd", "Creative Commons Attribution-NoDerivatives"),
    ("cc-by-sa", "CC BY-SA"),
    ("cc-by-sa", "Creative Commons Attribution-ShareAlike"),
    ("cc0", "CC0 1.0 Universal"),
    ("gpl", "licensed under the GNU General Public License"),
    ("gpl", "the terms of the GNU General Public License as published"),
    ("gpl", "SPDX-License-Identifier: GPL"),
    (
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ),
    ("lgpl", "under the terms of the GNU Lesser General Public License"),
    ("mit", "under the MIT License"),
    (
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        'associated documentation files (the "Software"), to deal in the Software without restriction, including '
        "without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell "
        "copies of the Software",
    ),
    ("mit", "SPDX-License-Identifier: MIT"),
    (
        "mpl",
        "This Source Code Form is subject to the terms of the Mozilla Public License",
    ),
    (
        "unlicense",
        "This is free and unencumbered software released into the public domain.",
    ),
)

_SCAN_SCHEMA = "n_words long, mentions array<struct<start: long, label: string>>, known array<struct<place: long, token: long>>"


def scan_licenses(
    documents: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    phrases: Mapping[str, str] = PHRASES,
    threshold: float = 0.8,
    shingle_words: int = 3,
) -> DataFrame:
    """Return one row per input row with `doc_id`, `n_words`, and the licenses detected in its text.

    `mentions` lists the start offset of each occurrence of one of the `phrases`. `notices` lists, for each template,
    every block that contains at least a `threshold` fraction of its shingles, with the 0-based word offsets `start`
    and `end` of those shingles, the `label` and the `containment`. Blocks are twice as long as the longest template
    and overlap by half; notices with identical spans are deduplicated across blocks. `labels` is the sorted union of
    the mention and notice labels, and `score` is the highest containment, or 0. ASCII case and punctuation are ignored.

    Null and empty texts have no words and no labels. Duplicate rows are preserved, including those with null ids.
    Other columns are ignored, and empty input produces no rows.
    """
    template_tokens = [_hash_shingles(text, shingle_words) for _, text in templates]
    vocabulary = np.concatenate([np.zeros(0, np.int64), *template_tokens])
    scan_col = map_text_batches(
        partial(_scan_texts, phrases, vocabulary, shingle_words), _SCAN_SCHEMA
    )
    scanned = materialize(
        documents.select(*row_key(), scan_col.alias("scan")).select(*ROW_KEY, "scan.*")
    )

    template_columns = {
        "template_id": np.arange(len(templates)),
        "label": pa.array([label for label, _ in templates], pa.string()),
        "tokens": pa.array(template_tokens, pa.list_(pa.int64())),
    }
    templates_df = documents.sparkSession.createDataFrame(pa.table(template_columns))
    occurrences = scanned.selectExpr(*ROW_KEY, "inline(known)")
    blocks = set_containment_join(
        occurrences,
        templates_df,
        threshold,
        stride=max(map(len, template_tokens), default=1),
    )
    block_hits = with_columns(
        blocks,
        hits="filter(places, found -> array_contains(tokens, found.token)).place",
    )
    notice_sql = f"struct(hits[0] AS start, array_max(hits) + {shingle_words} AS end, label, overlap / size AS containment)"
    notices_by_doc = aggregate_by(
        block_hits, ROW_KEY, notices=f"sort_array(collect_set({notice_sql}))"
    )

    all_docs = with_columns(
        join_on(scanned, notices_by_doc, ROW_KEY, "left"),
        notices="coalesce(notices, array())",
    )
    return all_docs.selectExpr(
        "doc_id",
        "n_words",
        "mentions",
        "notices",
        "sort_array(array_union(mentions.label, notices.label)) AS labels",
        "coalesce(array_max(notices.containment), 0D) AS score",
    )


def _hash_shingles(text: str, width: int) -> np.ndarray:
    words = TokenizedTexts([text.encode()], ALPHANUMERIC)
    if words.counts[0] < width:
        raise InputError(f"a template needs at least {width} words: {text!r}")
    return window_hashes(words.hashes(lower=True), width)[words.fit(width)].view(
        np.int64
    )


def _scan_texts(
    phrases: Mapping[str, str], vocabulary: np.ndarray, width: int, texts: list[bytes]
) -> pa.Array:
    """Return each text's word count, mentions and `known` template shingles. Other shingles cannot affect containment."""
    words = TokenizedTexts(texts, ALPHANUMERIC)
    hashes = words.hashes(lower=True)
    positions = words.places()
    tokens = window_hashes(hashes, width).view(np.int64)
    known_indices = np.flatnonzero(
        (index_in(tokens, vocabulary) >= 0) & words.fit(width)
    )
    mentions = sorted(
        (start, label)
        for phrase, label in phrases.items()
        for start in _find_phrase_starts(phrase, words, hashes)
    )
    starts = np.array([start for start, _ in mentions], np.int64)
    labels = pa.array([label for _, label in mentions], pa.string())
    return to_struct_array(
        n_words=words.counts,
        mentions=to_struct_list_array(
            np.searchsorted(starts, words.bounds), start=positions[starts], label=labels
        ),
        known=to_struct_list_array(
            np.searchsorted(known_indices, words.bounds),
            place=positions[known_indices],
            token=tokens[known_indices],
        ),
    )


def _find_phrase_starts(
    phrase: str, words: TokenizedTexts, hashes: np.ndarray
) -> np.ndarray:
    first_hash, *remaining_hashes = TokenizedTexts(
        [phrase.encode()], ALPHANUMERIC
    ).hashes(lower=True)
    starts = np.flatnonzero(
        (hashes == first_hash) & words.fit(1 + len(remaining_hashes))
    )
    for offset, word_hash in enumerate(remaining_hashes, 1):
        starts = starts[hashes[starts + offset] == word_hash]
    return starts
