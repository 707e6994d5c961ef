"""Unit tests for the XLSX reader and writer. All workbooks are synthetic, and some are deliberately corrupted."""

from io import BytesIO
from zipfile import ZIP64_VERSION, ZipFile

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from normwright.sources import xlsx
from normwright.sources.xlsx import (
    CORRUPT_WORKBOOK_ERRORS,
    NULL_MARKERS,
    cell_text,
    read_rows,
    write_rows,
)
from tests.sheets import parse_first_sheet, build_xlsx_package, build_workbook


def written(*chunks) -> bytes:
    buffer = BytesIO()
    write_rows(
        buffer,
        (pa.array([[], *rows], pa.list_(pa.string()))[1:] for rows in chunks),
        "stamp",
    )
    return buffer.getvalue()


def texts(content: bytes) -> list[list]:
    return [[cell and cell_text(cell) for cell in row] for row in read_rows(content)]


def test_reads_all_cell_value_encodings():
    shared_strings = "<si><t>plain</t></si><si><r><t>ri</t></r><r><rPr><b/></rPr><t>ch</t></r><rPh><t>guide</t></rPh></si>"
    cells = [
        '<c t="s"><v>0</v></c>',
        '<c t="s"><v>1</v></c>',
        '<c t="inlineStr"><is><t xml:space="preserve"> 1.10_x000D_</t></is></c>',
        '<c t="str"><f>A1</f><v>result</v></c>',
        "<c><f>1+1</f><v>2</v></c>",
        '<c t="e"><v>#DIV/0!</v></c>',
        "<c/>",
        '<c t="b"><v>1</v></c>',
    ]
    rows = texts(build_xlsx_package(f"<row>{''.join(cells)}</row>", shared_strings))
    assert rows == [["plain", "rich", " 1.10\r", "result", "2", None, None, "True"]]


def test_numbers_are_normalized_to_shortest_decimal_form():
    raw_values = [
        "101.0",
        "1.01E2",
        "007",
        "0.10000000000000001",
        "-0.0",
        "1E-5",
        "1.2345678E7",
        "1E21",
    ]
    (row,) = texts(
        build_xlsx_package(
            "<row>"
            + "".join(f"<c><v>{number}</v></c>" for number in raw_values)
            + "</row>"
        )
    )
    assert row == ["101", "101", "7", "0.1", "0", "0.00001", "12345678", "1" + "0" * 21]


def test_only_trailing_blank_rows_are_dropped():
    content = build_workbook(["NA"], [], [None, "N/A", " NA"], sorted(NULL_MARKERS), [])
    assert texts(content) == [["NA"], [], [None, None, " NA"]]
    assert texts(build_xlsx_package('<row r="3"><c r="AB3"><v>1</v></c></row>')) == [
        [],
        [],
        [*[None] * 27, "1"],
    ]


@pytest.mark.parametrize(
    ("properties", "day"),
    [("", "2025-03-03"), ('<workbookPr date1904="1"/>', "2029-03-04")],
)
def test_dates_are_detected_by_number_format(properties, day):
    number_formats = '<numFmt numFmtId="164" formatCode="dd/mm/yy"/><numFmt numFmtId="165" formatCode="[Red]0&quot; m&quot;"/>'
    cell_formats = "".join(
        f'<xf numFmtId="{format_id}"/>' for format_id in (14, 164, 165)
    )
    styles = f"<numFmts>{number_formats}</numFmts><cellXfs>{cell_formats}</cellXfs>"
    cells = "".join(f'<c s="{style}"><v>45719.5</v></c>' for style in range(3))
    content = build_xlsx_package(
        f"<row>{cells}</row>", styles=styles, properties=properties
    )
    assert texts(content) == [[f"{day} 12:00:00", f"{day} 12:00:00", "45719.5"]]


@pytest.mark.parametrize(
    "content",
    [
        b"",
        b"item,resource\n",
        build_workbook(["a"])[:-40],
        build_workbook(["a"], trailer="<row>"),
        build_xlsx_package('<row><c t="s"><v>5</v></c></row>'),
        build_xlsx_package('<row r="99999999999"><c><v>1</v></c></row>'),
        build_xlsx_package('<row><c r="ZZZZZZ1"><v>1</v></c></row>'),
    ],
    ids=[
        "empty",
        "text",
        "cut off",
        "bad xml",
        "unknown string",
        "row too far",
        "column too far",
    ],
)
def test_corrupt_workbook_raises(content):
    with pytest.raises(CORRUPT_WORKBOOK_ERRORS):
        list(read_rows(content))


def test_independent_reader_parses_written_values():
    content = written([["stext", None, "s 1.10"]], *[[["n1.5E3", "b1", "sa<b&c"]]] * 4)
    assert parse_first_sheet(content) == [
        ["text", None, " 1.10"],
        *[[1500.0, True, "a<b&c"]] * 4,
    ]
    assert content.endswith(b"stamp")


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.lists(
            st.text()
            | st.sampled_from(["_x0041", "_", "\x01", "\r\n", "]]>", "\uffff"])
        ),
        max_size=30,
    )
)
def test_arbitrary_text_round_trips(text_fragments):
    row = [
        f"s{text}" for text in map("".join, text_fragments) if text not in NULL_MARKERS
    ] + ["s" + "long " * 9000]
    assert list(read_rows(written([["sheader"], row]))) == [["sheader"], row]


def test_invalid_date_cells_fall_back_to_raw_values():
    cells = "".join(
        f'<c s="0"><v>{value}</v></c>' for value in (5000000, -800000, "soon", 45719)
    )
    content = build_xlsx_package(
        f"<row>{cells}</row>", styles='<cellXfs><xf numFmtId="14"/></cellXfs>'
    )
    assert texts(content) == [["5000000", "-800000", "soon", "2025-03-03 00:00:00"]]


def test_zip64_is_used_only_when_sheet_exceeds_size_limit(monkeypatch):
    def uses_zip64(content: bytes) -> bool:
        return (
            ZipFile(BytesIO(content))
            .getinfo("xl/worksheets/sheet1.xml")
            .extract_version
            >= ZIP64_VERSION
        )

    chunks = [[["n1"]] * 1000] * 50
    assert not uses_zip64(written(*chunks)) and len(texts(written(*chunks))) == 50_000
    monkeypatch.setattr(xlsx, "ZIP64_LIMIT", 1000)
    assert uses_zip64(written(chunks[0]))
