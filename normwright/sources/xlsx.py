"""Streaming reader and writer for the cell values of a single XLSX file, run inside a Spark task.

A cell is encoded as a string with a one-character type prefix: `s` string, `n` number, `b` boolean, or `d` date as a
serial day number. Blank cells are null. Formatting, formulas and additional sheets are not preserved.
"""

import posixpath
import re
import zlib
from collections.abc import Iterator
from datetime import datetime, timedelta
from io import BytesIO
from typing import BinaryIO
from xml.etree.ElementTree import (
    Element,
    ParseError,
    TreeBuilder,
    XMLParser,
    fromstring,
)
from zipfile import ZIP64_LIMIT, ZIP_DEFLATED, BadZipFile, ZipFile

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

MAX_ROWS = 1_048_576
MAX_COLUMNS = 16_384

# Strings that represent null in exported sheets.
NULL_MARKERS = frozenset(
    [
        "",
        "#N/A",
        "#N/A N/A",
        "#NA",
        "-1.#IND",
        "-1.#QNAN",
        "-NaN",
        "-nan",
        "1.#IND",
        "1.#QNAN",
        "<NA>",
        "N/A",
        "NA",
        "NULL",
        "NaN",
        "None",
        "n/a",
        "nan",
        "null",
    ]
)

# Exceptions raised by the ZIP and XML readers for a corrupt or non-XLSX file.
CORRUPT_WORKBOOK_ERRORS = (
    BadZipFile,
    zlib.error,
    ParseError,
    LookupError,
    ValueError,
    OverflowError,
    EOFError,
    OSError,
    RuntimeError,
)

SHEET_PART = "xl/worksheets/sheet1.xml"

_MAX_BUFFERED_BYTES = 8 << 20
_EXCEL_EPOCH = datetime(1899, 12, 30)
_FIRST_DAY = (datetime.min - _EXCEL_EPOCH).days
_LAST_DAY = (datetime.max - _EXCEL_EPOCH).days + 86_399 / 86_400
_DAYS_FROM_1900_TO_1904 = 1462
_BUILT_IN_DATE_FORMATS = frozenset(map(str, [*range(14, 23), *range(45, 48)]))
_FORMAT_LITERALS = re.compile(r'"[^"]*"|\[[^\]]*\]|[\\_*].')
_ESCAPED_CHAR_PATTERN = re.compile("_x(?![dD][89a-fA-F])([0-9a-fA-F]{4})_")
_INVALID_XML_CHAR_PATTERN = "[\\x00-\\x08\\x0b\\x0c\\x0e-\\x1f\ufffe\uffff]"
_ASCII_SPACE = np.isin(np.arange(256), list(b" \t\n\v\f\r"))
_XML_SAFE_BYTES = bytes({*b"\t\n", *range(32, 256)} - {*b"&<>\xef"})

_OPEN_XML_BASE_URI = "http://schemas.openxmlformats.org"
_SPREADSHEET_XMLNS = f'xmlns="{_OPEN_XML_BASE_URI}/spreadsheetml/2006/main"'
_RELATIONSHIPS_NS = f"{_OPEN_XML_BASE_URI}/officeDocument/2006/relationships"
_CONTENT_TYPE_PREFIX = "application/vnd.openxmlformats-officedocument.spreadsheetml"
_XML_DECLARATION = '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>\n'
SHEET_START = f"{_XML_DECLARATION}<worksheet {_SPREADSHEET_XMLNS}><sheetData>".encode()
SHEET_END = b"</sheetData></worksheet>"
_FIXED_PARTS = {
    "[Content_Types].xml": f'<Types xmlns="{_OPEN_XML_BASE_URI}/package/2006/content-types">'
    '<Default Extension="rels" ContentType="application/vnd.openxmlformats-package.relationships+xml"/>'
    '<Default Extension="xml" ContentType="application/xml"/>'
    f'<Override PartName="/xl/workbook.xml" ContentType="{_CONTENT_TYPE_PREFIX}.sheet.main+xml"/>'
    f'<Override PartName="/xl/worksheets/sheet1.xml" ContentType="{_CONTENT_TYPE_PREFIX}.worksheet+xml"/>'
    f'<Override PartName="/xl/styles.xml" ContentType="{_CONTENT_TYPE_PREFIX}.styles+xml"/></Types>',
    "_rels/.rels": f'<Relationships xmlns="{_OPEN_XML_BASE_URI}/package/2006/relationships">'
    f'<Relationship Id="rId1" Type="{_RELATIONSHIPS_NS}/officeDocument" Target="xl/workbook.xml"/></Relationships>',
    "xl/workbook.xml": f'<workbook {_SPREADSHEET_XMLNS} xmlns:r="{_RELATIONSHIPS_NS}">'
    '<sheets><sheet name="Sheet1" sheetId="1" r:id="rId1"/></sheets></workbook>',
    "xl/_rels/workbook.xml.rels": f'<Relationships xmlns="{_OPEN_XML_BASE_URI}/package/2006/relationships">'
    f'<Relationship Id="rId1" Type="{_RELATIONSHIPS_NS}/worksheet" Target="worksheets/sheet1.xml"/>'
    f'<Relationship Id="rId2" Type="{_RELATIONSHIPS_NS}/styles" Target="styles.xml"/></Relationships>',
    "xl/styles.xml": f'<styleSheet {_SPREADSHEET_XMLNS}><fonts><font><sz val="11"/><name val="Calibri"/></font></fonts>'
    '<fills><fill><patternFill patternType="none"/></fill></fills><borders><border/></borders>'
    '<cellStyleXfs><xf/></cellStyleXfs><cellXfs><xf/><xf numFmtId="22" applyNumberFormat="1"/></cellXfs></styleSheet>',
}
_CELL_MARKUP = {
    "s": ('" t="inlineStr"><is><t>', "</t></is></c>"),
    "padded": ('" t="inlineStr"><is><t xml:space="preserve">', "</t></is></c>"),
    "n": ('"><v>', "</v></c>"),
    "b": ('" t="b"><v>', "</v></c>"),
    "d": ('" s="1"><v>', "</v></c>"),
}


def read_rows(content: bytes) -> Iterator[list[str | None]]:
    """Yield the rows of the first sheet in tab order, from row 1 through the last non-blank row.

    Error cells and null markers are read as blank. An invalid workbook raises one of `CORRUPT_WORKBOOK_ERRORS`.
    """
    with ZipFile(BytesIO(content)) as archive:
        book_part = dict(_read_relationships(archive, "").values())["officeDocument"]
        book = fromstring(archive.read(book_part))
        rels = _read_relationships(archive, book_part)
        ns = book.tag.removesuffix("workbook")
        parts = dict(rels.values())
        sheets = [
            rels[rel_id]
            for sheet in book.iter(f"{ns}sheet")
            for key, rel_id in sheet.items()
            if key.endswith("}id")
        ]
        sheet_part = [part for rel_type, part in sheets if rel_type == "worksheet"][0]
        strings = [
            _extract_text(item, ns)
            for item in _iter_children(archive, parts.get("sharedStrings"), f"{ns}sst")
        ]
        date_styles = (
            _parse_date_styles(fromstring(archive.read(parts["styles"])), book, ns)
            if "styles" in parts
            else {}
        )

        row_number, last_emitted, positions = 0, 0, {}
        for row in _iter_children(archive, sheet_part, f"*/{ns}sheetData"):
            row_number = int(row.get("r", row_number + 1))
            if cells := _cells(
                row,
                ns,
                strings,
                date_styles,
                positions,
                NULL_MARKERS if row_number > 1 else ("",),
            ):
                if not last_emitted < row_number <= MAX_ROWS:
                    raise ValueError(f"row {row_number} is out of place")
                yield from ([] for _ in range(row_number - last_emitted - 1))
                yield cells
                last_emitted = row_number


def cell_text(cell: str) -> str:
    """Format a cell as text: strings unchanged, numbers in shortest form, booleans as True/False, dates as ISO."""
    cell_type, value = cell[0], cell[1:]
    if cell_type == "d":
        return str(
            _EXCEL_EPOCH + timedelta(milliseconds=round(float(value) * 86_400_000))
        )
    return str(value == "1") if cell_type == "b" else value


def _read_relationships(archive: ZipFile, part: str) -> dict[str, tuple[str, str]]:
    """Map each relationship ID of `part` to its type and target part name."""
    folder, name = posixpath.split(part)
    return {
        rel.attrib["Id"]: (
            posixpath.basename(rel.attrib["Type"]),
            posixpath.normpath(
                posixpath.join("/", folder, rel.attrib["Target"])
            ).lstrip("/"),
        )
        for rel in fromstring(
            archive.read(posixpath.join(folder, "_rels", f"{name}.rels"))
        )
    }


def _iter_children(archive: ZipFile, part: str | None, path: str) -> Iterator[Element]:
    """Yield the children of the element at `path`, releasing them once consumed. Much faster than `iterparse`."""
    if not part:
        return
    builder = TreeBuilder()
    document = builder.start("document", {})
    parser = XMLParser(target=builder)
    with archive.open(part) as stream:
        while chunk := stream.read(1 << 14):
            parser.feed(chunk)
            for parent in document.iterfind(path):
                yield from parent[:-1]
                del parent[:-1]
    parser.close()
    yield from document.iterfind(f"{path}/*")


def _extract_text(item: Element, ns: str) -> str:
    """Extract the text of a plain or rich-text string, excluding phonetic guides."""
    return decode_text(
        item.findtext(ns + "t")
        or "".join(run.findtext(ns + "t", "") for run in item.iter(ns + "r"))
    )


def decode_text(text: str) -> str:
    """Decode `_x0001_`-style escape sequences."""
    return (
        _ESCAPED_CHAR_PATTERN.sub(lambda match: chr(int(match[1], 16)), text)
        if "_x" in text
        else text
    )


def _parse_date_styles(styles: Element, book: Element, ns: str) -> dict[str, int]:
    """Map the ID of each date-formatted cell style to the day offset of the workbook's date system."""
    format_codes = {
        entry.get("numFmtId"): entry.get("formatCode", "")
        for entry in styles.iter(f"{ns}numFmt")
    }
    date_formats = {
        key
        for key, code in format_codes.items()
        if re.search("[dmyhs]", _FORMAT_LITERALS.sub("", code).lower())
    }
    uses_1904_epoch = any(
        entry.get("date1904") in ("1", "true") for entry in book.iter(f"{ns}workbookPr")
    )
    return {
        str(index): _DAYS_FROM_1900_TO_1904 * uses_1904_epoch
        for index, style in enumerate(styles.iterfind(f"{ns}cellXfs/{ns}xf"))
        if style.get("numFmtId") in date_formats | _BUILT_IN_DATE_FORMATS
    }


def _cells(
    row: Element, ns: str, strings: list[str], dates: dict, positions: dict, blanks
) -> list[str | None]:
    """Parse a row's cells in column order, omitting trailing blanks. `positions` caches column indices by letters."""
    cells = []
    position = -1
    value_tag = f"{ns}v"
    inline_tag = f"{ns}is"
    for element in row:
        letters = element.get("r", "").rstrip("0123456789")
        if letters and letters not in positions:
            positions[letters] = (
                sum(
                    (ord(letter) - 64) * 26**power
                    for power, letter in enumerate(letters[::-1])
                )
                - 1
            )
        position = positions[letters] if letters else position + 1
        cell_type = element.get("t", "n")
        inline = element.find(inline_tag) if cell_type == "inlineStr" else None
        value = (
            element.findtext(value_tag) if inline is None else _extract_text(inline, ns)
        )
        if not value or cell_type == "e":
            continue
        if cell_type == "n":
            cell = parse_numeric_cell(value, dates.get(element.get("s")))
        elif cell_type == "b":
            cell = "b" + value
        else:
            text = strings[int(value)] if cell_type == "s" else value
            if text in blanks:
                continue
            cell = "s" + text
        if position != len(cells):
            if not len(cells) < position < MAX_COLUMNS:
                raise ValueError(f"cell {element.get('r')} is out of place")
            cells += [None] * (position - len(cells))
        cells.append(cell)
    return cells


def parse_numeric_cell(value: str, day_offset: int | None) -> str:
    """Parse a value as a date if it has a date style and is in range, else as a number, falling back to a string."""
    try:
        if (
            day_offset is not None
            and _FIRST_DAY <= (serial_day := float(value) + day_offset) <= _LAST_DAY
        ):
            return f"d{serial_day}"
        return "n" + _format_number(value)
    except ValueError:
        return "s" + value


def _format_number(number: str) -> str:
    if number.isdigit():
        return number.lstrip("0") or "0"
    text = repr(float(number) + 0.0)
    return (
        np.format_float_positional(float(number), trim="-")
        if "e" in text
        else text.removesuffix(".0")
    )


def iter_fixed_parts() -> Iterator[tuple[str, bytes]]:
    """Yield the name and content of each static part that `write_rows` writes alongside the sheet."""
    return (
        (name, (_XML_DECLARATION + xml).encode()) for name, xml in _FIXED_PARTS.items()
    )


def write_rows(
    file: BinaryIO, chunks: Iterator[pa.ListArray], comment: str = ""
) -> None:
    """Write chunks of rows, header first, as a single-sheet workbook. `comment` is the trailing ZIP comment."""
    # Older spreadsheet applications reject ZIP64 entries, so compute the sheet size before writing it.
    buffered_chunks = []
    rows_written = 0
    sheet_size = 0
    for rows in chunks:
        xml = _render_rows_xml(rows, rows_written + 1)
        rows_written = rows_written + len(rows)
        sheet_size = sheet_size + xml.size
        should_compress = sheet_size > _MAX_BUFFERED_BYTES
        buffered_chunks.append(
            (pa.compress(xml, "zstd", asbytes=True), xml.size)
            if should_compress
            else (xml, None)
        )
    needs_zip64 = 1.05 * sheet_size > ZIP64_LIMIT
    with ZipFile(file, "w", ZIP_DEFLATED, compresslevel=1) as archive:
        archive.comment = comment.encode()
        for name, xml in iter_fixed_parts():
            archive.writestr(name, xml)
        with archive.open(SHEET_PART, "w", force_zip64=needs_zip64) as sheet:
            sheet.write(SHEET_START)
            for chunk, uncompressed_size in buffered_chunks:
                sheet.write(
                    pa.decompress(chunk, uncompressed_size, "zstd")
                    if uncompressed_size
                    else chunk
                )
            sheet.write(SHEET_END)


def _render_rows_xml(rows: pa.ListArray, start_row: int) -> pa.Buffer:
    """Render rows as XML with a single `take` over an array of fragments, avoiding per-cell Python objects."""
    cells = rows.flatten().cast(pa.string())
    offsets = rows.offsets.to_numpy() - rows.offsets[0].as_py()
    non_blank = np.flatnonzero(pc.binary_length(cells).fill_null(0).to_numpy())
    row_indices = np.arange(len(rows))
    cells = cells.take(non_blank)
    cell_rows = np.repeat(row_indices, np.diff(offsets))[non_blank]
    cell_cols = non_blank - offsets[cell_rows]
    markup_indices = _get_markup_indices(cells)
    fragments = [
        pa.array(['<row r="', '">', "</row>"]),
        pa.array(start_row + row_indices).cast(pa.string()),
        pa.array(
            [
                f'<c r="{_column_letters(position)}'
                for position in range(cell_cols.max(initial=0) + 1)
            ]
        ),
        *map(pa.array, zip(*_CELL_MARKUP.values())),
        _escape(pc.binary_replace_slice(cells, 0, 1, "")),
    ]
    row_base, col_base, open_base, close_base, value_base = np.cumsum(
        [len(group) for group in fragments[:-1]]
    )
    cell_fragment_ids = [
        col_base + cell_cols,
        row_base + cell_rows,
        open_base + markup_indices,
        value_base + np.arange(len(cells)),
    ]
    row_fragment_ids = np.column_stack(
        np.broadcast_arrays(0, row_base + row_indices, 1, 2)
    )

    # Each cell has five fragments. Each row adds three before its first cell and one after its last.
    row_bounds = 5 * np.searchsorted(non_blank, offsets)
    insert_at = np.column_stack([row_bounds[:-1]] * 3 + [row_bounds[1:]])
    order = np.insert(
        np.stack([*cell_fragment_ids, close_base + markup_indices], 1, dtype=np.int32),
        insert_at.ravel(),
        row_fragment_ids.ravel(),
    )
    return _get_string_buffers(pa.concat_arrays(fragments).take(order))[1]


def _get_markup_indices(cells: pa.Array) -> np.ndarray:
    """Return the index of each cell's type in `_CELL_MARKUP`. Cells must be non-blank."""
    bounds, content = _get_string_buffers(cells)
    data = np.frombuffer(content, np.uint8)
    starts = bounds[:-1]
    last_indices = bounds[1:] - 1
    is_padded = (
        _ASCII_SPACE[data[np.minimum(starts + 1, last_indices)]]
        | _ASCII_SPACE[data[last_indices]]
    )
    index_by_prefix = np.zeros(256, np.int32)
    index_by_prefix[[ord(cell_type[0]) for cell_type in _CELL_MARKUP]] = range(
        len(_CELL_MARKUP)
    )
    return index_by_prefix[np.where(is_padded, ord("p"), data[starts])]


def _get_string_buffers(texts: pa.Array) -> tuple[np.ndarray, pa.Buffer]:
    """Return a string array's offsets, rebased to zero, and the matching slice of its data buffer."""
    _, offsets, content = texts.buffers()
    bounds = np.frombuffer(offsets, np.int32, len(texts) + 1, 4 * texts.offset)
    return bounds - bounds[0], content[int(bounds[0]) : int(bounds[-1])]


def _column_letters(position: int) -> str:
    return (_column_letters(position // 26 - 1) if position >= 26 else "") + chr(
        65 + position % 26
    )


def _escape(texts: pa.Array) -> pa.Array:
    """Escape strings for XML, using `_x0001_`-style escapes for invalid characters and text resembling such escapes."""
    content = _get_string_buffers(texts)[1].to_pybytes()
    unsafe_bytes = set(content.translate(None, _XML_SAFE_BYTES))
    if unsafe_bytes - set(b"&<>\r") or b"_x" in content:
        needs_escape = pc.match_substring_regex(
            texts, f"{_INVALID_XML_CHAR_PATTERN}|_x[0-9a-fA-F]{{4}}"
        )
        pattern = re.compile(f"{_INVALID_XML_CHAR_PATTERN}|_(?=x[0-9a-fA-F]{{4}})")
        escaped = [
            pattern.sub(lambda match: f"_x{ord(match[0]):04X}_", text)
            for text in texts.filter(needs_escape).tolist()
        ]
        texts = pc.replace_with_mask(
            texts, needs_escape, pa.array(escaped, pa.string())
        )
    for character, entity in (
        ("&", "&amp;"),
        ("<", "&lt;"),
        (">", "&gt;"),
        ("\r", "&#13;"),
    ):
        if ord(character) in unsafe_bytes:
            texts = pc.replace_substring(texts, character, entity)
    return texts
