"""Build and read small workbooks without the library, as an independent check of its reader and writer."""

import re
from collections.abc import Sequence
from io import BytesIO
from xml.dom.minidom import parseString
from xml.parsers.expat import ExpatError
from xml.sax.saxutils import escape
from zipfile import BadZipFile, ZipFile

from pandas._libs.parsers import STR_NA_VALUES

_OPEN_XML_BASE_URI = "http://schemas.openxmlformats.org"
_MAIN_XMLNS = f'xmlns="{_OPEN_XML_BASE_URI}/spreadsheetml/2006/main"'
_RELATIONSHIPS_URI = f"{_OPEN_XML_BASE_URI}/officeDocument/2006/relationships"

EXPORT_HEADERS = "task_id rsrc_id rsrc_type user_field_130 target_qty act_qty remain_qty TASK__status_code".split()
BOQ_HEADERS = ["BOQ Item No.", "Resource ID", "Resource Type", "Qty/Unit (Norms)"]


def build_xlsx_package(
    rows_xml: str, shared_strings: str = "", styles: str = "", properties: str = ""
) -> bytes:
    """Build an XLSX package whose first tab is stored in sheet2.xml, with dummy data in sheet1.xml."""

    def build_relationships_xml(*targets: tuple[str, str]) -> str:
        entries = (
            f'<Relationship Id="r{i}" Type="{_RELATIONSHIPS_URI}/{rel_type}" Target="{target}"/>'
            for i, (rel_type, target) in enumerate(targets)
        )
        return f'<Relationships xmlns="{_OPEN_XML_BASE_URI}/package/2006/relationships">{"".join(entries)}</Relationships>'

    parts = {
        "_rels/.rels": build_relationships_xml(("officeDocument", "xl/workbook.xml")),
        "xl/_rels/workbook.xml.rels": build_relationships_xml(
            ("worksheet", "worksheets/sheet1.xml"),
            ("worksheet", "/xl/worksheets/sheet2.xml"),
            ("sharedStrings", "sharedStrings.xml"),
            ("styles", "styles.xml"),
        ),
        "xl/workbook.xml": f'<workbook {_MAIN_XMLNS} xmlns:r="{_RELATIONSHIPS_URI}">{properties}'
        '<sheets><sheet name="Data" r:id="r1"/><sheet name="Decoy" r:id="r0"/></sheets></workbook>',
        "xl/worksheets/sheet1.xml": f"<worksheet {_MAIN_XMLNS}><sheetData><row><c><v>0</v></c></row></sheetData></worksheet>",
        "xl/worksheets/sheet2.xml": f"<worksheet {_MAIN_XMLNS}><sheetData>{rows_xml}</sheetData></worksheet>",
        "xl/sharedStrings.xml": f"<sst {_MAIN_XMLNS}>{shared_strings}</sst>",
        "xl/styles.xml": f"<styleSheet {_MAIN_XMLNS}>{styles}</styleSheet>",
    }
    buffer = BytesIO()
    with ZipFile(buffer, "w") as archive:
        for name, xml in parts.items():
            archive.writestr(name, xml)
    return buffer.getvalue()


def build_workbook(*rows: Sequence, trailer: str = "") -> bytes:
    """Build a workbook of text and numeric cells, omitting cells whose value is None."""

    def format_cell(cell_ref: str, value) -> str:
        if isinstance(value, str):
            return f'<c r="{cell_ref}" t="inlineStr"><is><t xml:space="preserve">{escape(value)}</t></is></c>'
        return "" if value is None else f'<c r="{cell_ref}"><v>{value}</v></c>'

    def format_row_cells(row_number: int, row: Sequence) -> str:
        return "".join(
            format_cell(f"{chr(65 + column)}{row_number}", value)
            for column, value in enumerate(row)
        )

    return build_xlsx_package(
        "".join(
            f'<row r="{n}">{format_row_cells(n, row)}</row>'
            for n, row in enumerate(rows, 1)
        )
        + trailer
    )


def parse_first_sheet(content: bytes) -> list[list] | None:
    """Parse the first sheet into equal-length rows of str, float, bool or None. Return None for an invalid workbook."""
    try:
        archive = ZipFile(BytesIO(content))
        parts = {name: parseString(archive.read(name)) for name in archive.namelist()}
    except (BadZipFile, ExpatError):
        return None
    first_sheet_rel_id = (
        parts["xl/workbook.xml"].getElementsByTagName("sheet")[0].getAttribute("r:id")
    )
    relationships = parts["xl/_rels/workbook.xml.rels"].getElementsByTagName(
        "Relationship"
    )
    target = next(
        rel.getAttribute("Target")
        for rel in relationships
        if rel.getAttribute("Id") == first_sheet_rel_id
    )
    shared_strings = (
        parts["xl/sharedStrings.xml"].getElementsByTagName("si")
        if "xl/sharedStrings.xml" in parts
        else []
    )

    values = {}
    for cell in parts["xl/" + target.removeprefix("/xl/")].getElementsByTagName("c"):
        letters, row = re.fullmatch(r"([A-Z]+)(\d+)", cell.getAttribute("r")).groups()
        if (
            value := _parse_cell_value(cell, shared_strings)
        ) is not None and value not in STR_NA_VALUES:
            values[int(row) - 1, ord(letters[-1]) - 65 + 26 * (len(letters) - 1)] = (
                value
            )
    height, width = (
        max((position[axis] + 1 for position in values), default=0) for axis in (0, 1)
    )
    return [
        [values.get((row, column)) for column in range(width)] for row in range(height)
    ]


def _parse_cell_value(cell, shared_strings):
    def get_text(node, tag: str) -> str:
        return "".join(
            child.data
            for element in node.getElementsByTagName(tag)
            for child in element.childNodes
        )

    raw_value = get_text(cell, "v")
    match cell.getAttribute("t"):
        case "s":
            return get_text(shared_strings[int(raw_value)], "t")
        case "inlineStr":
            return get_text(cell, "t")
        case "str":
            return raw_value
        case "b":
            return raw_value == "1"
        case "e":
            return None
    return float(raw_value) if raw_value else None


def build_edge_case_sites() -> dict[str, bytes]:
    """Return file contents by path for synthetic site folders, including deliberately corrupted files."""
    export = build_workbook(
        [*EXPORT_HEADERS, "target_cost", "zone", "zone"],
        [" T1 ", "M1", "Material", 101, 100, " 40", 60, None, 12.5, "north", 7],
        [
            "T1",
            "E1",
            "nonlabor",
            "101",
            7,
            7,
            7,
            " In Progress",
            "unpriced",
            "1.10",
            None,
            "beyond the headers",
        ],
        [],
        ["T1", "E9", "Nonlabor", "1.10", 5, "tbd", 5, "Completed"],
        [None, "M2", "MATERIAL", None, 3, "inf", "NA"],
        [None, "E2", "Nonlabor", " ", 1, 1, 1],
        [None, "E2", "Nonlabor", "N/A", 1, 1, 1],
        ["T2", "L1", "Labor", 101, 8, 8, 0, "Not Started"],
    )
    norms = [
        [101.0, "E1 ", "nonlabor", 0.5, "deep"],
        ["101", "L1", " LABOR", "2"],
        [None, "E2", "Nonlabor", 4],
    ]
    after_rows = [["x", "E1", "T1"], ["y", "E1", " T1"], ["z"], [1, "E1", "t2"]]
    after_export = build_workbook(["note", "rsrc_id", "task_id", "zone"], *after_rows)
    return {
        "region a/site%1/assignments.xlsx": export,
        "region a/site%1/boq.xlsx": build_workbook([*BOQ_HEADERS, "zone"], *norms),
        "region a/site%1/after.xlsx": after_export,
        "_répété/assignments.xlsx": export,
        "_répété/boq.xlsx": build_workbook(
            BOQ_HEADERS, *(norm[:4] for norm in norms), [101, "E1", "Nonlabor", "tbd"]
        ),
        "_répété/after.xlsx": build_workbook(
            EXPORT_HEADERS, ["T9", "M1", "Material", 101, 1, 2, 3]
        ),
        "mistyped/assignments.xlsx": export,
        "mistyped/boq.xlsx": build_workbook(
            BOQ_HEADERS, [101, "E1", "non-labor", 1], [101, "E3", None, 1]
        ),
        "headers only/assignments.xlsx": build_workbook(EXPORT_HEADERS),
        "headers only/boq.xlsx": build_workbook(BOQ_HEADERS),
        "headers only/after.xlsx": build_workbook(EXPORT_HEADERS),
        "broken/assignments.xlsx": build_workbook(
            EXPORT_HEADERS, *[["T1", "M1", "Material", 101, 1]] * 200, trailer="<row>"
        ),
        "broken/boq.xlsx": build_workbook(
            ["Resource ID ", "boq item no.", "Qty/Unit (Norms)"], ["E1", 101, 1]
        ),
        "broken/after.xlsx": b"",
        "strays/readme.txt": b"nothing to plan here",
        "assignments.xlsx": export,
        "boq.xlsx": build_workbook(BOQ_HEADERS),
    }
