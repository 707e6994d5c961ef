"""Vectorized fast path that reads a sheet's cell text one block of rows at a time.

Only the markup produced by `xlsx.write_rows` is supported, and each block is validated against that grammar first.
Anything else, including corrupt files, must fall back to the general-purpose `xlsx.read_rows`.
"""

from collections.abc import Callable, Iterator, Sequence
from contextlib import suppress
from io import BytesIO
from typing import NamedTuple
from xml.sax.saxutils import unescape
from zipfile import ZipFile

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from normwright.sources import xlsx

BYTES_PER_BLOCK = 2 << 20

_TEXT_PATTERN = r"(?:[^<>&\x00-\x08\x0b-\x1f\x{fffe}\x{ffff}]|&(?:amp|lt|gt|#13);)*"
_TEXT_CELL_PATTERN = (
    rf' t="inlineStr"><is><t(?: xml:space="preserve")?>{_TEXT_PATTERN}</t></is>'
)
_VALUE_CELL_PATTERN = r'(?: t="b"| s="1")?><v>-?[0-9]+(?:\.[0-9]+)?(?:E-?[0-9]+)?</v>'
_ROWS_PATTERN = rf'^(?:<row r="[0-9]+">(?:<c r="[A-Z]{{1,3}}[0-9]+"(?:{_TEXT_CELL_PATTERN}|{_VALUE_CELL_PATTERN})</c>)*</row>)+$'


class RowBlock(NamedTuple):
    """Consecutive data rows, with their row `numbers`, the `texts` of each selected column and the maximum `width`."""

    numbers: np.ndarray
    texts: list[pa.Array]
    width: int


def read_blocks(content: bytes, positions: Sequence[int]) -> Iterator[RowBlock]:
    """Yield blocks of data rows, skipping the header.

    Each block is yielded only once the markup after it is validated. A final empty block signals a complete read.
    """
    with suppress(*xlsx.CORRUPT_WORKBOOK_ERRORS), ZipFile(BytesIO(content)) as archive:
        if any(archive.read(name) != xml for name, xml in xlsx.iter_fixed_parts()):
            return
        with archive.open(xlsx.SHEET_PART) as sheet:
            if sheet.read(len(xlsx.SHEET_START)) != xlsx.SHEET_START:
                return
            remainder, next_row, pending = b"", 1, []
            while chunk := sheet.read(BYTES_PER_BLOCK):
                rows_xml, row_end, remainder = (remainder + chunk).rpartition(b"</row>")
                if row_end:
                    block, header_rows = _parse_block(
                        rows_xml + row_end, next_row, positions
                    ), int(next_row == 1)
                    yield from pending
                    next_row += len(block.numbers)
                    if next_row > 2:
                        pending = [
                            RowBlock(
                                block.numbers[header_rows:],
                                [texts[header_rows:] for texts in block.texts],
                                block.width,
                            )
                        ]
        if remainder == xlsx.SHEET_END:
            yield from pending
            yield RowBlock(np.arange(0), [], 0)


def _parse_block(xml: bytes, start_row: int, positions: Sequence[int]) -> RowBlock:
    """Parse complete XML rows into columns.

    Raises `ValueError` for unsupported markup, out-of-order or out-of-range rows or cells, or a blank last row.
    """
    if not pc.match_substring_regex(_slices(xml, [0], [len(xml)]), _ROWS_PATTERN)[
        0
    ].as_py():
        raise ValueError("other markup")
    data = np.frombuffer(xml, np.uint8)
    tags = np.flatnonzero(data == ord("<"))
    tag_initials = data[tags + 1]
    rows = np.flatnonzero(tag_initials == ord("r"))
    cells = np.flatnonzero(tag_initials == ord("c"))
    row_numbers = (
        _slices(xml, tags[rows] + len('<row r="'), tags[rows + 1] - len('">'))
        .cast(pa.int64())
        .to_numpy()
    )
    cell_rows = np.repeat(
        np.arange(len(rows)), np.diff(np.searchsorted(cells, rows), append=len(cells))
    )
    cell_cols = _columns(data, tags[cells] + len('<c r="'))
    texts, text_indices = _extract_cell_texts(
        xml, tags, cells, tag_initials[cells + 1] == ord("i")
    )
    has_value = ~pc.is_in(texts, pa.array(xlsx.NULL_MARKERS, pa.string())).to_numpy(
        zero_copy_only=False
    )[text_indices]

    rows_valid = (
        np.array_equal(row_numbers, start_row + np.arange(len(rows)))
        and row_numbers[-1] <= xlsx.MAX_ROWS
    )
    cells_valid = np.all(cell_cols < xlsx.MAX_COLUMNS) and np.all(
        np.diff(cell_rows * xlsx.MAX_COLUMNS + cell_cols) > 0
    )
    if not (rows_valid and cells_valid and has_value[cell_rows == len(rows) - 1].any()):
        raise ValueError("rows or cells out of place")

    def build_column(position: int) -> pa.Array:
        take_indices = np.full(len(rows), -1)
        matches = np.flatnonzero(has_value & (cell_cols == position))
        take_indices[cell_rows[matches]] = text_indices[matches]
        return texts.take(pa.array(take_indices, mask=take_indices < 0))

    return RowBlock(
        row_numbers,
        [build_column(position) for position in positions],
        int(cell_cols[has_value].max()) + 1,
    )


def _columns(data: np.ndarray, ref_offsets: np.ndarray) -> np.ndarray:
    """Convert the one to three column letters at each of `ref_offsets` to a zero-based column index."""
    column, in_letters = 0, True
    for offset in range(3):
        letter = data[ref_offsets + offset].astype(np.int32) - ord("A") + 1
        in_letters = in_letters & (letter > 0)
        column = np.where(in_letters, column * 26 + letter, column)
    return column - 1


def _extract_cell_texts(
    xml: bytes, tags: np.ndarray, cells: np.ndarray, is_text: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    """Return the text of `cells`, grouped by cell type, and each cell's index into that array."""
    data = np.frombuffer(xml, np.uint8)
    value_tags = cells + 1 + is_text
    tag_starts = tags[value_tags]
    ends = tags[value_tags + 1]
    after_cell_tag = tags[cells + 1]
    starts = tag_starts + np.where(
        data[tag_starts + 2] == ord(">"), len("<t>"), len('<t xml:space="preserve">')
    )
    attribute = np.where(
        data[after_cell_tag - len('="b">')] == ord("="),
        data[after_cell_tag - len('b">')],
        0,
    )
    type_masks = [
        is_text,
        ~is_text & (attribute == 0),
        attribute == ord("1"),
        attribute == ord("b"),
    ]
    indices_by_type = [np.flatnonzero(mask) for mask in type_masks]
    texts, numbers, dates, booleans = (
        _slices(xml, starts[indices], ends[indices]) for indices in indices_by_type
    )
    if b"&" in xml or b"_x" in texts.buffers()[2].to_pybytes():
        is_escaped = pc.or_(
            pc.match_substring(texts, "&"), pc.match_substring(texts, "_x")
        )
        decoded = _map_distinct(
            texts.filter(is_escaped),
            lambda text: xlsx.decode_text(unescape(text, {"&#13;": "\r"})),
        )
        texts = pc.replace_with_mask(texts, is_escaped, decoded)
    dates = _map_distinct(
        dates, lambda serial_day: xlsx.cell_text(xlsx.parse_numeric_cell(serial_day, 0))
    )
    booleans = pc.if_else(pc.equal(booleans, "1"), "True", "False")
    text_indices = np.empty(len(cells), np.int64)
    text_indices[np.concatenate(indices_by_type)] = np.arange(len(cells))
    return (
        pa.concat_arrays([texts, _format_numbers(numbers), dates, booleans]),
        text_indices,
    )


def _format_numbers(numbers: pa.Array) -> pa.Array:
    """Format numbers in shortest form, avoiding Arrow's scientific notation for very large or very small values."""
    values = numbers.cast(pa.float64()).to_numpy() + 0.0
    texts = pa.array(values).cast(pa.string())
    is_extreme = (abs(values) >= 1e9) | ((abs(values) < 1e-5) & (values != 0))
    if not is_extreme.any():
        return texts
    formatted = _map_distinct(
        numbers.filter(is_extreme),
        lambda number: xlsx.cell_text(xlsx.parse_numeric_cell(number, None)),
    )
    return pc.replace_with_mask(texts, pa.array(is_extreme), formatted)


def _map_distinct(texts: pa.Array, convert: Callable[[str], str]) -> pa.Array:
    encoded = texts.dictionary_encode()
    return pa.array(map(convert, encoded.dictionary.to_pylist()), pa.string()).take(
        encoded.indices
    )


def _slices(xml: bytes, starts: Sequence[int], ends: Sequence[int]) -> pa.Array:
    """Slice `xml` into strings at ascending start and end offsets. Raises `ValueError` for invalid UTF-8."""
    bounds = np.append(np.column_stack([starts, ends]), len(xml)).astype(np.int32)
    segments = pa.Array.from_buffers(
        pa.binary(), len(bounds) - 1, [None, pa.py_buffer(bounds), pa.py_buffer(xml)]
    )
    return segments.take(np.arange(0, len(segments), 2)).cast(pa.string())
