"""Tests comparing corpus queries with reference SQL on the sample tables, plus end-to-end pipeline tests."""

import html
import re

import duckdb
import pyarrow as pa
import pytest

import corpus_pipeline
from normwright.llm import queries
from normwright.queries.data_folder import table
from normwright.sources.scratch import materialize
from tests.llm.corpora import documents, generate_words
from tests.support import get_data_dir, create_dataframe, collect_sorted_rows

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.mark.parametrize(
    "name",
    [
        "warc_captures",
        "repeated_passages",
        "license_notices",
        "quality_verdicts",
        "benchmark_contamination",
    ],
)
def test_query_matches_reference_sql(spark, name):
    data_dir = get_data_dir("sf0.001")
    with duckdb.connect() as connection:
        for view in ("documents", "pages", "benchmark"):
            connection.read_parquet(f"{data_dir}/{view}.parquet").create_view(view)
        expected = pa.table(connection.sql(queries.equivalent_sql(name)))
    assert collect_sorted_rows(
        getattr(queries, name)(spark, data_dir), *expected.column_names
    ) == collect_sorted_rows(expected)


def test_page_texts_extracts_article_blocks(spark):
    data_dir, expected = get_data_dir("sf0.1"), []
    for page_id, page in collect_sorted_rows(
        table(spark, data_dir, "pages"), "page_id", "html"
    ):
        blocks = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        text = "\n".join(
            " ".join(html.unescape(block).split()) for block in blocks if block.strip()
        )
        expected.append((page_id, text, len(text)))
    assert (
        collect_sorted_rows(
            queries.page_texts(spark, data_dir), "page_id", "text", "n_chars"
        )
        == expected
    )


def test_each_pipeline_stage_produces_expected_output(spark, tmp_path):
    # The insults and email address are synthetic test data.
    texts = {
        i: " ".join(generate_words(i, 80, 200)).translate(
            str.maketrans("0123456789", "abcdefghij")
        )
        for i in range(41)
    }
    benchmark_text = texts.pop(40)
    texts |= {i: f"{texts[i]} idiot" for i in range(10)}
    texts |= {
        40: f"{texts[10]} again",
        41: benchmark_text,
        42: "write to a@b.example",
        43: None,
        44: "",
        45: "word " * 50_000,
    }
    rows = [
        {"doc_id": doc_id, "text": text}
        for doc_id, text in [*texts.items(), (11, texts[11]), (None, "no id")]
    ]
    labels = [(i, int(i < 10)) for i in range(2, 30)]
    create_dataframe(spark, "doc_id long, toxic int", labels).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    create_dataframe(
        spark, "item_id long, text string", [(1, benchmark_text)]
    ).write.parquet(f"{tmp_path}/benchmark.parquet")

    docs = documents(spark, rows, DOCUMENT_SCHEMA)
    columns = docs.columns
    remaining_ids = set(texts)
    dropped_by_stage = []
    for _, stage in corpus_pipeline.STAGES:
        assert docs.columns == columns
        docs = materialize(stage(spark, docs, str(tmp_path)))
        dropped_by_stage.append(
            remaining_ids
            - {doc_id for (doc_id,) in collect_sorted_rows(docs, "doc_id")}
        )
        remaining_ids -= dropped_by_stage[-1]
    assert dropped_by_stage == [set(range(10)), {40, 44}, {41}, set(), set()]
    assert docs.count() == len(remaining_ids) + 1
    ((text, n_chars, ids),) = collect_sorted_rows(
        docs.filter("doc_id = 42"), "text", "n_chars", "token_ids"
    )
    assert (text, n_chars) == ("write to [EMAIL]", 16)
    assert (
        b"".join(
            queries.default_vocabulary().tokens[token_id] for token_id in ids
        ).decode()
        == text
    )


def test_pipeline_accepts_empty_tables(spark, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        table(spark, get_data_dir("sf0.001"), name).limit(0).write.parquet(
            f"{tmp_path}/{name}.parquet"
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


def test_restarted_pipeline_skips_completed_stages(spark, tmp_path, monkeypatch):
    started_stages = []

    def filter_even_ids(spark, docs, sf_dir):
        started_stages.append("even")
        return docs.filter("doc_id % 2 = 0")

    def fail_stage(spark, docs, sf_dir):
        raise RuntimeError("stopped")

    data_dir = get_data_dir("sf0.001")
    args = ["prepare", "--data-dir", data_dir, "--output", str(tmp_path)]
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("even", filter_even_ids), ("tokens", fail_stage)]
    )
    with pytest.raises(RuntimeError, match="stopped"):
        corpus_pipeline.main(args)
    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [("even", filter_even_ids), ("tokens", corpus_pipeline.tokenize)],
    )
    assert corpus_pipeline.main(args) == 0 and started_stages == ["even"]
    expected_df = table(spark, data_dir, "documents").filter("doc_id % 2 = 0")
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/tokens"), "doc_id"
    ) == collect_sorted_rows(expected_df, "doc_id")
