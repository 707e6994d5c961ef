"""Queries that run the corpus operators on full tables in a data directory, replacing long outputs with digests."""

import os
from datetime import UTC, datetime
from importlib import resources

from pyspark.sql import DataFrame, SparkSession

from normwright.llm import bpe, decontamination, identifiers, personal_data, toxicity
from normwright.llm.corpus import repartition_small_input
from normwright.llm.html_text import extract_main_text
from normwright.llm.licenses import scan_licenses
from normwright.llm.line_frequency import METRIC_COLUMNS, evaluate_document_quality
from normwright.llm.near_duplicates import cluster_near_duplicates
from normwright.llm.prefix_table import Vocabulary, load_vocabulary
from normwright.llm.substrings import remove_repeated_passages
from normwright.llm.warc_captures import (
    assemble_captures,
    page_records,
    resolve_revisits,
)
from normwright.llm.warc_files import read_warc, write_warc
from normwright.operators.frames import with_columns
from normwright.queries.data_folder import table
from normwright.sources.scratch import materialize, new_scratch_path

RANK_FILE = "byte_bpe_multi_50k.tiktoken"


def warc_captures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip all pages through WARC files and return each capture's payload size, digest and revisited page."""
    archive_path = new_scratch_path(spark, "archives")
    timestamp = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    write_warc(page_records(_read_pages(spark, data_dir), timestamp), archive_path)
    page_id_sql = (
        r"nullif(regexp_extract(string(payload), r'(?m)^page-id: (-?\d+)'), '')"
    )
    records = read_warc(spark, archive_path).selectExpr(
        "record_id",
        "record_type",
        "concurrent_to",
        "refers_to",
        "target_uri",
        "bigint(length(payload)) AS payload_bytes",
        "sha1(payload) AS payload_digest",
        f"if(record_type = 'metadata', bigint({page_id_sql}), NULL) AS page_id",
    )
    return resolve_revisits(assemble_captures(materialize(records))).selectExpr(
        "get(metadata, 0).page_id AS page_id",
        "coalesce(original.response, response).payload_bytes AS payload_bytes",
        "coalesce(original.response, response).payload_digest AS payload_digest",
        "response.record_type",
        "get(original.metadata, 0).page_id AS refers_to",
        "get(requests, 0).target_uri AS requested_url",
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words in 50-word passages duplicated from an earlier document, and hash the rest."""
    normalized_text_sql = r"trim(regexp_replace(text, r'\s{2,}+|[\x09-\x0D]', ' '))"
    return remove_repeated_passages(
        table(spark, data_dir, "documents").select("doc_id", "text")
    ).selectExpr(
        "doc_id",
        "n_words",
        "n_removed",
        f"sha2({normalized_text_sql}, 256) AS kept_sha256",
        "bigint(size(repeats)) AS n_repeats",
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, returning digests of the token ids and the decoded bytes."""
    tokenized = _read_documents(spark, data_dir).select(
        "doc_id", bpe.round_trip("text", default_vocabulary()).alias("both")
    )
    return tokenized.select("doc_id", "both.*").selectExpr(
        "doc_id",
        "bigint(size(ids)) AS n_tokens",
        "sha2(array_join(CAST(ids AS array<string>), ','), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and whether it is kept as the cluster's representative."""
    return with_columns(
        cluster_near_duplicates(_read_documents(spark, data_dir)),
        kept="class_id = doc_id",
    )


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's license mention positions, and the labels of its mentions and full notices."""
    return scan_licenses(_read_documents(spark, data_dir)).selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(mentions)) AS n_base",
        "array_min(mentions.start) AS first_word",
        "array_max(mentions.start) AS last_word",
        "array_join(sort_array(array_distinct(mentions.label)), ',') AS base_labels",
        "array_join(labels, ',') AS labels",
        "score",
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of the rule-based identifier matches."""
    tagger = personal_data.train_tagger(table(spark, data_dir, "documents"))
    tagged = _read_documents(spark, data_dir).select(
        "doc_id", personal_data.personal_spans(tagger).alias("found")
    )
    span_list_template = "array_join(transform({}, span -> concat_ws(':', span.kind, span.start, span.end)), ',')"
    rule_spans_sql = (
        f"filter(found, span -> span.kind IN {identifiers.IDENTIFIER_KINDS})"
    )
    return tagged.selectExpr(
        "doc_id",
        *(
            f"bigint(size(filter(found, span -> span.kind = '{kind}'))) AS n_{kind}"
            for kind in identifiers.IDENTIFIER_KINDS
        ),
        f"sha2({span_list_template.format(rule_spans_sql)}, 256) AS base_sha256",
        f"{span_list_template.format('found')} AS spans",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, filter result and counts from per-source frequent-line removal."""
    return evaluate_document_quality(_read_documents(spark, data_dir)).selectExpr(
        "doc_id",
        *METRIC_COLUMNS,
        "base_failed",
        "kept",
        "bigint(size(removed_lines)) AS n_lines_removed",
        "n_words_left",
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document's 13-gram overlap with benchmark items and flag contaminated documents."""
    benchmark_items = table(spark, data_dir, "benchmark")
    matches = decontamination.find_passages(
        _read_documents(spark, data_dir), benchmark_items
    )
    return decontamination.flag_contamination(
        decontamination.attach_item_ids(matches, benchmark_items)
    ).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(sort_array(CAST(item_ids AS array<string>)), ','), 256) AS items_sha256",
        "contaminated",
        "n_near",
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    texts = extract_main_text(
        _read_pages(spark, data_dir).select("page_id", "url", "html")
    )
    return with_columns(texts, n_chars="bigint(length(text))")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity flag, with the overall and per-category probabilities."""
    chain = toxicity.train_toxicity_chain(
        table(spark, data_dir, "documents"), table(spark, data_dir, "labels")
    )
    scored = _read_documents(spark, data_dir).select(
        "doc_id", toxicity.toxicity_scores(chain).alias("scores")
    )
    return scored.selectExpr(
        "doc_id",
        "scores.toxic >= 0.5 AS toxic",
        *(
            f"scores.{category} AS p_{category}"
            for category in reversed(chain.categories)
        ),
    )


def default_vocabulary(folder: str | None = None) -> Vocabulary:
    """Load the multilingual byte-level vocabulary from `folder`, which defaults to `$TOKENIZER_DIR`."""
    return load_vocabulary(
        os.path.join(folder or os.environ["TOKENIZER_DIR"], RANK_FILE)
    )


def equivalent_sql(name: str) -> str:
    """Return the DuckDB reference SQL for a query's exactly specified columns. It favors clarity over scale."""
    return (resources.files(__package__) / "sql" / f"{name}.sql").read_text(
        encoding="utf-8"
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_small_input(table(spark, data_dir, "documents"), "doc_id")


def _read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_small_input(table(spark, data_dir, "pages"), "page_id")
