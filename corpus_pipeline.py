"""Corpus pipeline: drop toxic, near-duplicate and contaminated documents, then redact PII and tokenize the rest.

Each stage takes the Spark session, the previous stage's output, and the data directory containing the other tables.
"""

import sys
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from normwright.commands import JobCli, run_command
from normwright.jobs.cycle import StageCache
from normwright.llm import bpe
from normwright.llm.corpus import repartition_small_input
from normwright.llm.decontamination import drop_contaminated
from normwright.llm.near_duplicates import drop_near_duplicates
from normwright.llm.personal_data import redact_personal_data, train_tagger
from normwright.llm.queries import default_vocabulary
from normwright.llm.toxicity import drop_toxic, train_toxicity_chain
from normwright.operators.checks import require_inputs
from normwright.operators.frames import with_columns
from normwright.queries.data_folder import path, get_table_paths, table
from normwright.sources.scratch import materialize
from normwright.sources.tables import read_table, require_disjoint_paths

INPUTS = {
    "documents": ["doc_id", "text"],
    "labels": ["doc_id", "toxic"],
    "benchmark": ["item_id", "text"],
}


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier chain trained on the labelled ones. Null and empty texts are kept."""
    return drop_toxic(
        repartition_small_input(docs, "doc_id"),
        train_toxicity_chain(docs, table(spark, sf_dir, "labels")),
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate cluster, choosing the smallest id. Null and empty texts form one cluster."""
    return drop_near_duplicates(repartition_small_input(docs, "doc_id"))


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with at least 5% of their words covered by benchmark 13-grams. Texts without words are kept."""
    return drop_contaminated(
        repartition_small_input(docs, "doc_id"), table(spark, sf_dir, "benchmark")
    )


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with its entity type and recompute `n_chars`. All rows are kept; null text becomes empty."""
    redacted_df = redact_personal_data(
        repartition_small_input(docs, "doc_id"), train_tagger(docs)
    )
    return with_columns(redacted_df, n_chars="bigint(length(text))")


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add or overwrite the `token_ids` and `n_tokens` columns. Null texts produce no tokens."""
    encoded_df = with_columns(
        repartition_small_input(docs, "doc_id"),
        token_ids=bpe.encode("text", default_vocabulary()),
    )
    return with_columns(encoded_df, n_tokens="bigint(size(token_ids))")


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("personal_data", redact),
    ("byte_pair_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing each result in the shared scratch directory."""
    docs = table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def prepare(spark: SparkSession, data_dir: str, output: str) -> DataFrame:
    """Run all stages, writing each result to a table named after its stage in the output directory.

    A restart reuses completed stages as long as the input tables are unchanged. Changing the vocabulary requires a
    new output directory. Returns the final table.
    """
    require_disjoint_paths(spark, [output], get_table_paths(data_dir, *INPUTS))
    require_inputs(
        **{
            name: (read_table(spark, path(data_dir, name)), columns)
            for name, columns in INPUTS.items()
        }
    )
    stage_cache = StageCache(spark, output, get_table_paths(data_dir, *INPUTS))
    docs = table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stage_cache.table(name, partial(stage, spark, docs, data_dir))
    return docs


def main(argv: list[str] | None = None) -> int:
    """Run the pipeline from the command line. Returns exit code 2 if the inputs are invalid."""
    cli = JobCli("corpus_pipeline.py", "Turn raw documents into token ids.")
    cli.add("prepare", prepare)
    name, options = cli.parse(argv)
    return run_command(name, partial(prepare, **options))


if __name__ == "__main__":
    sys.exit(main())
