"""Find benchmark passages in a corpus with a prefix-filtered set join, implemented entirely in Spark SQL.

A *passage* is a word n-gram of a benchmark item, or the whole item. Its shingles are joined to the corpus blocks,
rarest first (see `set_join`). Within each candidate block, containment is then verified over every window of the
passage's length. A bounded-size Bloom filter first prunes shingles that occur in no passage. The remaining shingles
are compared as strings, so hash collisions cannot affect the result.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from normwright.llm.corpus import ROW_KEY, drop_rows, look_up, row_key, sanitize_text
from normwright.llm.key_filter import flag_candidates
from normwright.llm.set_join import set_containment_join
from normwright.operators.frames import with_columns, aggregate_by
from normwright.operators.joins import join_on
from normwright.sources.scratch import materialize, materialize_with_metrics

# Matches digits, a-z and all non-ASCII characters in lowercased text. The equivalent negated class is much slower.
WORD_PATTERN = r"[a-z0-9\x80-\x{10FFFF}]+"

_PASSAGE_ID_SQL = "unhex(md5(array_join(words, ' ')))"
_VERBATIM_MATCHES_SQL = "filter(matches, match -> match.verbatim)"


def find_passages(
    documents: DataFrame,
    items: DataFrame,
    window: int | None = 13,
    threshold: float = 0.8,
    shingle_words: int = 5,
) -> DataFrame:
    """Return one row per document row, with its row key, `n_words`, and `matches` ordered by position.

    Passages are all `window`-word n-grams of `items` (`item_id`, `text`). A shorter item is a single passage, as is
    every item if `window` is None. A match is a span of the passage's length that starts with one of its shingles
    and contains at least a `threshold` fraction of them. Each match has 0-based word offsets `start` and `end`, its
    `containment`, a `verbatim` flag, and a `passage_id`, which `map_passages_to_items` resolves to items.
    A span that matches several passages reports only the best, so the match count does not grow with benchmark size.

    Null and empty texts in either input have no words and never match. Duplicate document rows are preserved,
    including those with null ids. Passages are deduplicated across items, with or without an id. Other columns are
    ignored. Empty `items` produces no matches, and empty `documents` produces no rows.
    """
    passages, metrics = materialize_with_metrics(
        _build_passage_templates(items, window, shingle_words),
        stride="max(size(tokens))",
        widths="bit_or(shiftleft(1L, width))",
    )
    widths = [
        width
        for width in range(1, shingle_words + 1)
        if (metrics["widths"] or 0) >> width & 1
    ]
    scanned = materialize(
        _find_candidate_shingles(documents, passages, widths or [shingle_words])
    )
    occurrences = scanned.filter("token IS NOT NULL").select(*ROW_KEY, "place", "token")

    stride = metrics["stride"] or 1
    windows = _verify_windows(
        set_containment_join(occurrences, passages, threshold, stride), stride
    )
    best_matches = aggregate_by(
        windows,
        [*ROW_KEY, "start", "end"],
        best="max(struct(verbatim, containment, passage_id))",
    )
    match_sql = "struct(start, end, best.containment, best.verbatim, best.passage_id)"
    matches_by_doc = aggregate_by(
        best_matches, ROW_KEY, matches=f"sort_array(collect_list({match_sql}))"
    )
    all_docs = join_on(
        scanned.filter("is_first").select(*ROW_KEY, "n_words"),
        matches_by_doc,
        ROW_KEY,
        "left",
    )
    return with_columns(all_docs, matches="coalesce(matches, array())")


def flag_contamination(matches_by_doc: DataFrame, percent: int = 5) -> DataFrame:
    """Flag contaminated documents in the output of `find_passages`, based on verbatim matches.

    Adds `n_hit`, the number of words covered by verbatim matches, and `contaminated`, which is true if `n_hit` is
    positive and at least `percent` percent of the word count. `n_near` counts the words covered by any match.
    """
    coverage = with_columns(
        matches_by_doc,
        n_hit=_covered_word_count_sql(_VERBATIM_MATCHES_SQL),
        n_near=_covered_word_count_sql("matches"),
    )
    return with_columns(
        coverage, contaminated=f"n_hit > 0 AND 100 * n_hit >= {percent} * n_words"
    )


def map_passages_to_items(items: DataFrame, window: int | None = 13) -> DataFrame:
    """Return the distinct (`passage_id`, `item_id`) pairs, excluding items with a null id."""
    item_passages = _extract_item_passages(items.filter("item_id IS NOT NULL"), window)
    return item_passages.selectExpr(
        f"{_PASSAGE_ID_SQL} AS passage_id", "item_id"
    ).distinct()


def attach_item_ids(
    matches_by_doc: DataFrame, items: DataFrame, window: int | None = 13
) -> DataFrame:
    """Add `item_ids` to the output of `find_passages`: the sorted ids of the items with a verbatim passage match.

    Item ids are joined in only at this stage, as rows. An instruction prefix shared by thousands of items is thus a
    single passage in the set join, and each row collects only the ids of the items that its document quotes.
    """
    materialized = materialize(matches_by_doc)
    verbatim_passages = materialized.selectExpr(
        *ROW_KEY,
        f"explode(array_distinct({_VERBATIM_MATCHES_SQL}.passage_id)) AS passage_id",
    )
    matched_items = look_up(
        verbatim_passages,
        map_passages_to_items(items, window),
        ["passage_id"],
        "inner",
        ROW_KEY,
    )
    item_ids_by_doc = aggregate_by(
        matched_items, ROW_KEY, item_ids="sort_array(collect_set(item_id))"
    )
    return with_columns(
        join_on(materialized, item_ids_by_doc, ROW_KEY, "left"),
        item_ids="coalesce(item_ids, array())",
    )


def drop_contaminated(
    documents: DataFrame, items: DataFrame, window: int | None = 13, percent: int = 5
) -> DataFrame:
    """Drop the rows of `documents` that `flag_contamination` flags, preserving all columns."""
    # Only verbatim matches count, and they contain every shingle of their passage, so a threshold of 1 is enough.
    flagged = flag_contamination(
        find_passages(documents, items, window, threshold=1), percent
    )
    return drop_rows(documents, flagged.filter("contaminated"))


def _words() -> Column:
    """Tokenize `text` into ASCII-lowercased words. Avoids `lower`, which would also change non-ASCII letters."""
    return F.regexp_extract_all(
        F.translate(sanitize_text(), ascii_uppercase, ascii_lowercase),
        F.lit(WORD_PATTERN),
        0,
    )


def _extract_item_passages(items: DataFrame, window: int | None) -> DataFrame:
    """Explode items into one row per passage, with its `item_id` and `words`."""
    tokenized = items.select("item_id", _words().alias("words")).filter(
        "size(words) > 0"
    )
    length_sql = "size(words)" if window is None else f"least(size(words), {window})"
    return tokenized.selectExpr(
        "item_id", f"explode({_ngrams_sql('words', length_sql)}) AS words"
    )


def _build_passage_templates(
    items: DataFrame, window: int | None, shingle_words: int
) -> DataFrame:
    """Build one set-join template per distinct passage, with its `width`-word shingles in text order."""
    distinct_passages = _extract_item_passages(items, window).select("words").distinct()
    return with_columns(
        distinct_passages, width=f"least(size(words), {shingle_words})"
    ).selectExpr(
        f"{_PASSAGE_ID_SQL} AS template_id",
        f"transform({_ngrams_sql('words', 'width')}, run -> array_join(run, ' ')) AS tokens",
        "width",
    )


def _ngrams_sql(words: str, length: str) -> str:
    return f"transform(sequence(1, size({words}) - {length} + 1), start -> slice({words}, start, {length}))"


def _find_candidate_shingles(
    documents: DataFrame, passages: DataFrame, widths: list[int]
) -> DataFrame:
    """Return the shingles that pass the Bloom filter, plus one `is_first` row per document, in a single scan."""
    tokenized = documents.select(*row_key(), _words().alias("words"))
    slices_sql = ", ".join(
        f"slice(words, {offset + 1}, size(words))" for offset in range(max(widths))
    )
    ngrams = tokenized.selectExpr(
        *ROW_KEY,
        "bigint(size(words)) AS n_words",
        f"posexplode_outer(arrays_zip({slices_sql})) AS (place, run)",
    )
    shingle_fields = [
        [f"run.`{offset}`" for offset in range(width)] for width in widths
    ]
    hashes_sql = ", ".join(
        f"xxhash64({', '.join(fields)})" for fields in shingle_fields
    )
    hashed = ngrams.selectExpr("*", f"posexplode(array({hashes_sql})) AS (kind, hash)")
    # Hashing an array gives the same value as passing its elements as separate arguments.
    passage_hashes = passages.selectExpr("explode(tokens) AS token").selectExpr(
        "xxhash64(split(token, ' '))"
    )
    flagged = with_columns(
        flag_candidates(hashed, "hash", passage_hashes),
        is_first="coalesce(place, 0) = 0 AND kind = 0",
    )
    # An n-gram truncated by the end of the text contains nulls, so it concatenates to null and yields no shingle.
    shingles_sql = ", ".join(" || ' ' || ".join(fields) for fields in shingle_fields)
    return flagged.filter("is_first OR is_candidate").selectExpr(
        *ROW_KEY,
        "n_words",
        "is_first",
        "place",
        f"if(is_candidate, elt(kind + 1, {shingles_sql}), NULL) AS token",
    )


def _verify_windows(blocks: DataFrame, stride: int) -> DataFrame:
    """Return the passage-length windows that start in the first half of a block and meet the containment threshold."""
    matched = with_columns(
        blocks, places="filter(places, found -> array_contains(tokens, found.token))"
    )
    starts = with_columns(matched, start="explode(places.place)").filter(
        f"start DIV {stride} = block"
    )
    windows = with_columns(
        starts,
        inside="filter(places, found -> found.place - start BETWEEN 0 AND size(tokens) - 1).token",
    )
    verified = with_columns(windows, overlap="size(array_distinct(inside))").filter(
        "overlap >= needed"
    )
    return verified.selectExpr(
        *ROW_KEY,
        "start",
        "array_max(filter(places.place, place -> place < start + size(tokens))) + width AS end",
        "overlap / size AS containment",
        "inside = tokens AS verbatim",
        "template_id AS passage_id",
    )


def _covered_word_count_sql(matches: str) -> str:
    """Build SQL that counts the words in the union of the match spans, which must be sorted by start offset."""
    new_words_sql = "greatest(match.end - greatest(match.start, seen.end), 0)"
    merge_sql = f"named_struct('words', seen.words + {new_words_sql}, 'end', greatest(seen.end, match.end))"
    return f"aggregate({matches}, named_struct('words', 0L, 'end', 0), (seen, match) -> {merge_sql}).words"
