"""End-to-end CLI tests for the corpus jobs."""

import os

from normwright.llm.__main__ import main
from normwright.llm.queries import RANK_FILE, default_vocabulary
from tests.llm.corpora import generate_words
from tests.support import create_dataframe, collect_sorted_rows

PAGE_SCHEMA = "page_id long, url string, html string"


def run_command(command: str, **options) -> int:
    return main([command, *(f"--{name}={value}" for name, value in options.items())])


def test_warc_round_trip_preserves_pages_and_reports_corrupt_files(spark, tmp_path):
    pages, archives, captures, corrupt = (
        f"{tmp_path}/{name}" for name in ("pages", "warc", "captures", "damaged")
    )
    create_dataframe(
        spark, PAGE_SCHEMA, [(i, f"http://a.example/{i}", "x" * 1000) for i in (1, 2)]
    ).write.parquet(pages)
    assert (
        run_command(
            "archive-pages", pages=pages, output=archives, date="2025-03-03T12:00:00Z"
        )
        == 0
    )
    # Simulate a truncated archive.
    (tmp_path / "warc" / "cut.warc").write_bytes(
        b"WARC/1.1\r\nContent-Length: 99\r\n\r\nshort"
    )
    assert (
        run_command(
            "read-captures", archives=archives, output=captures, damaged=corrupt
        )
        == 0
    )
    payload_expr = "string(coalesce(original.response, response).payload) AS payload"
    captures_df = spark.read.parquet(captures).selectExpr(
        "response.record_type", payload_expr
    )
    assert collect_sorted_rows(captures_df) == [
        ("response", "x" * 1000),
        ("revisit", "x" * 1000),
    ]
    assert collect_sorted_rows(spark.read.parquet(corrupt), "path") == [("cut.warc",)]


def test_each_job_consumes_previous_job_output(spark, tmp_path):
    # The insults and email address are synthetic test data.
    texts = [
        " ".join(generate_words(i, 60, 200)).translate(
            str.maketrans("0123456789", "abcdefghij")
        )
        for i in range(24)
    ]
    overlapping_text = f"MIT License a@b.example {texts[10]} {texts[11]}"
    bodies = [
        *(f"{text} idiot" for text in texts[:8]),
        *texts[8:],
        texts[9],
        overlapping_text,
    ]
    rows = [
        (i, "one host", f"<article><p>{body}<p>Thanks for reading</article>")
        for i, body in enumerate(bodies)
    ]
    create_dataframe(spark, PAGE_SCHEMA, rows).write.parquet(f"{tmp_path}/pages")
    create_dataframe(
        spark, "doc_id long, toxic int", [(i, int(i < 8)) for i in range(24)]
    ).write.parquet(f"{tmp_path}/labels")
    create_dataframe(spark, "item_id long, text string", [(1, texts[8])]).write.parquet(
        f"{tmp_path}/items"
    )

    latest_path = f"{tmp_path}/texts"
    assert (
        run_command("extract-text", pages=tmp_path / "pages", output=latest_path) == 0
    )
    for command, options in {
        "remove-frequent-lines": {"host": "url"},
        "drop-toxic": {"labels": tmp_path / "labels", "threshold": 0.6},
        "drop-near-duplicates": {},
        "drop-contaminated": {"benchmark": tmp_path / "items"},
        "remove-repeated-passages": {},
        "redact-personal-data": {},
        "tokenize": {"ranks": os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE)},
    }.items():
        assert (
            run_command(
                command, documents=latest_path, output=tmp_path / command, **options
            )
            == 0
        )
        latest_path = f"{tmp_path}/{command}"

    tokens = default_vocabulary().tokens
    encoded = collect_sorted_rows(
        spark.read.parquet(latest_path), "doc_id", "token_ids"
    )
    decoded = {
        doc_id: b"".join(tokens[token_id] for token_id in ids).decode()
        for doc_id, ids in encoded
    }
    assert decoded == {i: texts[i] for i in range(9, 24)} | {25: "MIT License [EMAIL] "}
    assert (
        run_command(
            "scan-licenses", documents=latest_path, output=tmp_path / "licenses"
        )
        == 0
    )
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/licenses").filter("size(labels) > 0"), "doc_id"
    ) == [(25,)]


def test_invalid_inputs_are_rejected_before_writing(spark, tmp_path, capsys):
    create_dataframe(spark, PAGE_SCHEMA, []).write.parquet(f"{tmp_path}/pages")
    assert (
        run_command(
            "drop-near-duplicates",
            documents=tmp_path / "pages",
            output=tmp_path / "out",
        )
        == 2
    )
    assert "doc_id" in capsys.readouterr().err
    assert (
        run_command("extract-text", pages=tmp_path / "pages", output=tmp_path / "pages")
        == 2
    )
    assert os.listdir(tmp_path) == ["pages"]
