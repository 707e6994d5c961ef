"""Path-based jobs for the corpus operators. Each job validates its inputs first and fully overwrites its output."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from normwright.llm import (
    bpe,
    decontamination,
    html_text,
    licenses,
    line_frequency,
    near_duplicates,
    personal_data,
    substrings,
    toxicity,
)
from normwright.llm.corpus import repartition_small_input
from normwright.llm.prefix_table import load_vocabulary
from normwright.llm.warc_captures import (
    assemble_captures,
    page_records,
    resolve_revisits,
)
from normwright.llm.warc_files import read_warc, write_warc
from normwright.operators.checks import require_inputs
from normwright.operators.frames import with_columns
from normwright.sources.scratch import materialize
from normwright.sources.storage import PathLike
from normwright.sources.tables import read_table, replace_table, require_disjoint_paths


def archive_pages(
    spark: SparkSession,
    pages: PathLike,
    output: PathLike,
    date: str,
    revisit_bytes: int = 1000,
) -> int:
    """Write pages as WARC transactions to a new directory.

    `date` is the capture timestamp, such as 2025-03-03T12:00:00Z. Identical payloads of at least `revisit_bytes` bytes
    are deduplicated. Returns the number of archives.
    """
    pages_df = _read_input(spark, pages, output, ["page_id", "url", "html"])
    return write_warc(page_records(pages_df, date, revisit_bytes), output)


def read_captures(
    spark: SparkSession, archives: PathLike, output: PathLike, damaged: PathLike
) -> DataFrame:
    """Load WARC archives as one nested row per capture, and list truncated or corrupt files in `damaged`."""
    require_disjoint_paths(spark, [output, damaged], [archives])
    records_df = materialize(read_warc(spark, archives))
    replace_table(
        records_df.filter("record_type = 'damaged'").selectExpr(
            "path", "string(payload) AS reason"
        ),
        damaged,
    )
    return replace_table(resolve_revisits(assemble_captures(records_df)), output)


def extract_text(spark: SparkSession, pages: PathLike, output: PathLike) -> DataFrame:
    """Extract the main text of each page as a document, using `page_id` as `doc_id`."""
    docs_df = html_text.extract_main_text(
        _read_input(spark, pages, output, ["page_id", "html"])
    )
    return replace_table(with_columns(docs_df, doc_id="page_id"), output)


def remove_frequent_lines(
    spark: SparkSession, documents: PathLike, output: PathLike, host: str = "source"
) -> DataFrame:
    """Remove lines shared by many documents of a host, and drop low-quality documents and those with little text left."""
    docs_df = _read_documents(spark, documents, output, host)
    return replace_table(line_frequency.remove_frequent_lines(docs_df, host), output)


def drop_toxic(
    spark: SparkSession,
    documents: PathLike,
    labels: PathLike,
    output: PathLike,
    threshold: float = 0.5,
) -> DataFrame:
    """Fit a classifier chain on the labeled documents, and drop all documents that score at or above `threshold`."""
    docs_df = _read_documents(spark, documents, output)
    labels_df = _read_input(spark, labels, output, ["doc_id", "toxic"])
    return replace_table(
        toxicity.drop_toxic(
            docs_df, toxicity.train_toxicity_chain(docs_df, labels_df), threshold
        ),
        output,
    )


def drop_near_duplicates(
    spark: SparkSession, documents: PathLike, output: PathLike
) -> DataFrame:
    """Keep the document with the smallest id in each cluster of near-duplicates."""
    return replace_table(
        near_duplicates.drop_near_duplicates(_read_documents(spark, documents, output)),
        output,
    )


def remove_repeated_passages(
    spark: SparkSession, documents: PathLike, output: PathLike, window: int = 50
) -> DataFrame:
    """Remove passages that already occur in earlier documents, and record their sources."""
    docs_df = _read_input(spark, documents, output, ["doc_id", "text"])
    return replace_table(substrings.remove_repeated_passages(docs_df, window), output)


def drop_contaminated(
    spark: SparkSession,
    documents: PathLike,
    benchmark: PathLike,
    output: PathLike,
    window: int = 13,
    percent: int = 5,
) -> DataFrame:
    """Drop documents in which benchmark passages cover at least `percent` percent of the words."""
    docs_df = _read_documents(spark, documents, output)
    items_df = _read_input(spark, benchmark, output, ["item_id", "text"])
    return replace_table(
        decontamination.drop_contaminated(docs_df, items_df, window, percent), output
    )


def scan_licenses(
    spark: SparkSession, documents: PathLike, output: PathLike, threshold: float = 0.8
) -> DataFrame:
    """Report the license names and notices in each document."""
    return replace_table(
        licenses.scan_licenses(
            _read_documents(spark, documents, output), threshold=threshold
        ),
        output,
    )


def redact_personal_data(
    spark: SparkSession,
    documents: PathLike,
    output: PathLike,
    annotated: PathLike | None = None,
) -> DataFrame:
    """Replace PII with its entity type, using a tagger optionally trained on a table of annotated texts."""
    docs_df = _read_documents(spark, documents, output)
    annotated_df = (
        None
        if annotated is None
        else _read_input(spark, annotated, output, ["text", "spans"])
    )
    return replace_table(
        personal_data.redact_personal_data(
            docs_df, personal_data.train_tagger(docs_df, annotated_df)
        ),
        output,
    )


def tokenize(
    spark: SparkSession, documents: PathLike, ranks: str, output: PathLike
) -> DataFrame:
    """Add `token_ids` to each document, using a local file of byte-level BPE ranks."""
    docs_df = _read_documents(spark, documents, output)
    return replace_table(
        with_columns(docs_df, token_ids=bpe.encode("text", load_vocabulary(ranks))),
        output,
    )


def _read_documents(
    spark: SparkSession, path: PathLike, output: PathLike, *extra_columns: str
) -> DataFrame:
    return repartition_small_input(
        _read_input(spark, path, output, ["doc_id", "text", *extra_columns]), "doc_id"
    )


def _read_input(
    spark: SparkSession,
    path: PathLike,
    output: PathLike,
    required_columns: Sequence[str],
) -> DataFrame:
    require_disjoint_paths(spark, [output], [path])
    df = read_table(spark, path)
    require_inputs(**{str(path): (df, required_columns)})
    return df
