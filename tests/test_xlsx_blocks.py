"""Tests that the block reader matches the row reader. All workbooks are synthetic, and some are deliberately corrupted."""

from io import BytesIO
from unittest.mock import patch
from zipfile import ZipFile

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from normwright.sources import workbooks, xlsx, xlsx_blocks
from tests.test_xlsx import written

HEADERS = ["a", "b", "c"]
HEADER_ROW = [f"s{header}" for header in HEADERS]

EDGE_CASE_TEXTS = st.sampled_from(
    ["", "NA", " x ", "_x0041_", "a<b&c>", "&amp;", "\r\n", "\x01", "</row>", "\uffff"]
)
CELLS = st.one_of(
    st.sampled_from(
        [None, "b0", "b1", "n007", "n-0.0", "n1.0E-7", "n1.2345678E7", "d5000000"]
    ),
    (st.text() | EDGE_CASE_TEXTS).map("s{}".format),
    (st.integers() | st.floats(allow_nan=False, allow_infinity=False)).map(
        lambda number: "n" + str(number).upper().replace("+", "")
    ),
    st.floats(1, 60_000).map("d{}".format),
)


def records(content: bytes, *, row_by_row: bool = False) -> list[dict]:
    file_batch = pa.record_batch({"path": ["made-up.xlsx"], "content": [content]})
    batches = workbooks._decode_partition(
        [*HEADERS[::-1], "absent"], row_by_row, iter([file_batch])
    )
    return pa.Table.from_batches(batches).drop_columns("cells").to_pylist()


def test_written_sheet_is_read_without_per_row_parsing():
    content = written(
        [
            HEADER_ROW,
            *(
                [f"s a&{row}\r", f"n{row}.50", "d45719.5", "b1"]
                for row in range(30_000)
            ),
        ]
    )
    with patch.object(xlsx, "_cells", wraps=xlsx._cells) as row_parser_spy:
        *rows, summary_record = records(content)
    assert row_parser_spy.call_count == 1
    assert (summary_record["headers"], summary_record["data_rows"]) == (
        [*HEADERS, None],
        30_000,
    )
    assert [
        (row["sheet_row"], row["text_0"], row["text_1"], row["text_2"]) for row in rows
    ] == [
        (row + 2, "2025-03-03 12:00:00", f"{row}.5", f" a&{row}\r")
        for row in range(30_000)
    ]


@settings(deadline=None, database=None)
@given(
    st.lists(st.lists(CELLS, max_size=5), max_size=12),
    st.sampled_from([40, 300, 1 << 20]),
)
def test_block_reader_matches_row_reader_for_any_block_size(rows, block_size):
    content = written([HEADER_ROW, *rows])
    with patch.object(xlsx_blocks, "BYTES_PER_BLOCK", block_size):
        assert records(content) == records(content, row_by_row=True)


@pytest.mark.parametrize(
    ("old", "new"),
    [
        (b"<v>30</v>", b"<f>15*2</f><v>30</v>"),
        (b"<v>30</v>", b"<v>30"),
        (b'<row r="32">', b'<row r="3">'),
        (b'<row r="41">', b'<row r="50">'),
        (b'r="B32"', b'r="A32"'),
        (b'r="B32"', b'r="AB32"'),
        (b'r="B32"', b'r="ZZZ32"'),
        (b"text 30", b"text \xff"),
        (b"</worksheet>", b""),
    ],
)
def test_unsupported_or_corrupt_xml_mid_sheet_falls_back_to_row_reader(
    monkeypatch, old, new
):
    monkeypatch.setattr(xlsx_blocks, "BYTES_PER_BLOCK", 300)
    original = written(
        [HEADER_ROW, *([f"n{row}", f"stext {row}"] for row in range(40))]
    )
    modified = BytesIO()
    with ZipFile(BytesIO(original)) as source, ZipFile(modified, "w") as target:
        for name in source.namelist():
            target.writestr(name, source.read(name).replace(old, new))
    assert records(modified.getvalue()) == records(modified.getvalue(), row_by_row=True)
