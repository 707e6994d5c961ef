"""Synthetic low-cardinality data that exercises combinations of nulls, blanks, ties, duplicates and cycles."""

from datetime import datetime, timedelta
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq

from tests.sheets import build_edge_case_sites
from tests.support import get_data_dir

FIRST_ID = 10**7
TABLES = (
    "assignments",
    "assignments_revised",
    "boq_norms",
    "boq_items",
    "assignment_changes",
    "norm_revisions",
    "material_progress",
    "workbook_files",
    "resource_catalog",
    "crew_members",
)

_TIMESTAMPS = [
    datetime(2025, 3, 2, 23, 59) + timedelta(hours=hours)
    for hours in (0, 1, 24, 25, 200, 700, 1500)
]
_BOQ_ITEMS = ["X1", " X1\t", "X2", "X2.0", "x2", "X3", "X4", "", "\u00a0", None]
_RESOURCE_IDS = [
    "R1",
    "R1\n",
    "r1",
    "R12",
    "R2",
    "Q7",
    "GANG",
    "MT-110",
    "MT-117",
    "LB-HELP-2",
    "",
    None,
]
_RESOURCE_TYPES = [
    "Material",
    "Material",
    " MATERIAL",
    "Labor",
    "labor\u3000",
    "Nonlabor",
    "NonLabor",
    "non-labor",
    "",
    None,
]
_NUMERIC_STRINGS = [
    "1",
    "2.5",
    " 4 ",
    "+.25",
    "8.",
    "1e2",
    "640",
    "-3",
    "0",
    "tbd",
    "1d",
    "0x1p3",
    "NaN",
    "",
    None,
]
_IDS = range(FIRST_ID, FIRST_ID + 260)
_VALUES_BY_COLUMN = {
    "proj_id": ["P/1", "p 2", "Ü%3"],
    "task_id": ["T1", "\u2009T1", "t1", "T2", "T3", "T4", "T5", "", None],
    "task__status_code": [
        "Completed",
        " Completed",
        "In Progress",
        "Not Started",
        "",
        None,
        None,
    ],
    "user_field_131": ["a < b & c", "line\r\nbreak", " _x0041_ \x01", "NA", None],
    "delete_record_flag": ["d", " D", "x", "", None, None, None],
    "description": ["Tile floors, light duty", "TILE FLOORS; wet", "", None],
    "unit": ["m2", "M2", None],
    "contract_qty": [0.0, 640.0, 5000.0, None],
    "parent_id": [*_IDS[:32], None],
    "row_id": _IDS[150:],
    **dict.fromkeys(["user_field_130", "boq_item"], _BOQ_ITEMS),
    **dict.fromkeys(["rsrc_id", "resource_id"], _RESOURCE_IDS),
    **dict.fromkeys(["rsrc_type", "resource_type"], _RESOURCE_TYPES),
    **dict.fromkeys(
        ["target_qty", "act_qty", "remain_qty", "norm", "qty"], _NUMERIC_STRINGS
    ),
    **dict.fromkeys(
        ["changed_at", "effective_at", "worked_at", "received_at"], _TIMESTAMPS
    ),
    **dict.fromkeys(["start_date", "end_date"], [*_TIMESTAMPS, None]),
}
_TABLE_ROW_COUNTS = {
    "assignments": 240,
    "assignments_revised": 120,
    "boq_norms": 40,
    "boq_items": 30,
}
_FEED_ROW_COUNTS = {
    "assignment_changes": 150,
    "norm_revisions": 120,
    "material_progress": 120,
}
_CREWS = [
    ("GANG", " TEAM", 2.0),
    ("GANG", "R1", 1.0),
    ("GANG ", "R1", 0.5),
    ("TEAM", "GANG", 3.0),
    ("TEAM", "TEAM", 3.0),
    ("TEAM", "R1", 4.0),
    ("TEAM", "R9", None),
]


def write_edge_case_dataset(output_dir: Path, seed: int = 1) -> None:
    rng = Random(seed)
    for name in TABLES:
        table = pq.read_table(f"{get_data_dir('sf0.001')}/{name}.parquet")
        extra_rows = pa.Table.from_pylist(
            _generate_extra_rows(name, table.column_names, rng), table.schema
        )
        pq.write_table(
            pa.concat_tables([table, extra_rows]), output_dir / f"{name}.parquet"
        )


def _generate_extra_rows(
    table_name: str, columns: list[str], rng: Random
) -> list[dict]:
    if table_name == "crew_members":
        return [dict(zip(columns, row)) for row in _CREWS]
    if table_name == "workbook_files":
        return [
            dict(zip(columns, (path, _TIMESTAMPS[0], content)))
            for path, content in build_edge_case_sites().items()
        ]
    rows = [
        {
            column: rng.choice(_VALUES_BY_COLUMN.get(column, [None]))
            for column in columns
        }
        | {columns[0]: row_id}
        for row_id in _IDS[: (_TABLE_ROW_COUNTS | _FEED_ROW_COUNTS).get(table_name, 0)]
    ]
    redelivered = rng.sample(rows, 20) if table_name in _FEED_ROW_COUNTS else []
    return rng.sample(rows + redelivered, len(rows) + len(redelivered))
