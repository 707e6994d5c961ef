"""Read multiple workbooks into one DataFrame, and write a DataFrame as multiple workbooks.

Workbooks are not splittable, so the file is the unit of parallelism. File size is bounded by the sheet limit, and
tasks stream rows on both read and write. Everything between decoding and encoding uses regular DataFrame operations.
"""

import re
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import chain, groupby, islice
from math import inf

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from normwright.errors import InputError
from normwright.functions import to_number
from normwright.functions.cells import text_cell, typed_cell
from normwright.functions.sql import literal, quoted, string_array_literal
from normwright.operators.checks import require_no_rows
from normwright.operators.frames import (
    with_columns,
    project_columns,
    aggregate_by,
    union_widening,
)
from normwright.operators.joins import join_on
from normwright.operators.ordering import running_sum, scan_sliced, with_row_id
from normwright.operators.skew import get_parallelism
from normwright.sources.files import (
    TaskFolder,
    resolve_files,
    apply_file_action,
    read_file_content,
    list_files,
    split_path,
)
from normwright.sources.scratch import (
    materialize,
    materialize_with_count,
    materialize_with_metrics,
)
from normwright.sources.storage import PathLike
from normwright.sources.tables import replacing
from normwright.sources.xlsx import (
    CORRUPT_WORKBOOK_ERRORS,
    MAX_COLUMNS,
    MAX_ROWS,
    cell_text,
    read_rows,
    write_rows,
)
from normwright.sources.xlsx_blocks import RowBlock, read_blocks

ROWS_PER_WORKBOOK = MAX_ROWS - 1

# Exclude the `~$...` lock files that spreadsheet applications create next to open workbooks.
IS_WORKBOOK = (
    "lower(right(name, 5)) IN ('.xlsx', '.xlsm') AND NOT startswith(name, '~$')"
)

_PART_SUFFIX_PATTERN = r"(?:_(\d{6,}))?\.xlsx\z"
_ROW_ID_COLUMNS = ("path", "sheet_row", "row_id")
_ROW_FIELDS = pa.schema({"sheet_row": pa.int64(), "cells": pa.list_(pa.string())})
_FILE_FIELDS = pa.schema(
    {"headers": pa.list_(pa.string()), "data_rows": pa.int64(), "error": pa.string()}
)
_RECORDS_PER_BATCH = 4096
_MISSING_CONTENT_ERRORS = {
    None: "the file could not be opened",
    b"": "the file is empty",
}


@dataclass(frozen=True)
class Sheets:
    """The decoded first sheet of each file, as one record per data row plus a trailing summary record per file."""

    records: DataFrame
    headers: Sequence[str]

    def files(self) -> DataFrame:
        """Return one row per file, with its `headers` and `data_rows` count, or an `error` if it is unreadable."""
        return self.records.filter("sheet_row IS NULL").drop(
            *_ROW_FIELDS.names, *_text_columns(self.headers)
        )

    def rows(self, columns: Mapping[str, str]) -> DataFrame:
        """Return the data rows, with `sheet_row`, `cells` and the cell text for each header in `columns`.

        Files that fail partway through decoding also produce rows, so join with the accepted `files` to exclude them.
        """
        column_by_header = dict(zip(self.headers, _text_columns(self.headers)))
        excluded_columns = ", ".join([*_FILE_FIELDS.names, *column_by_header.values()])
        select_exprs = (
            f"{column_by_header[header]} AS {quoted(name)}"
            for name, header in columns.items()
        )
        return self.records.filter("sheet_row IS NOT NULL").selectExpr(
            f"* EXCEPT ({excluded_columns})", *select_exprs
        )

    def materialized(self) -> "Sheets":
        """Materialize the records so that callers can reuse the sheets without decoding them again."""
        return Sheets(materialize(self.records), self.headers)


def decode_workbooks(
    files: DataFrame,
    headers: Sequence[str] = (),
    *,
    keep_cells: bool = False,
    root: TaskFolder | None = None,
) -> Sheets:
    """Decode files as partitioned by `resolve_files`. Other columns, `folder` and `name` are copied to every record.

    The cell text for `headers` is extracted from each data row; without headers, only file summaries are produced.
    `keep_cells` also retains full rows, for jobs that write them back out. Unreadable files never fail the job. Files
    listed under `root` need no `content` column: the decoding task reads them one at a time.
    """
    unique_headers = list(dict.fromkeys(headers))
    input_df = split_path(files)
    record_schema = from_arrow_schema(_build_record_schema(unique_headers))
    schema = StructType(
        [
            *(field for field in input_df.schema if field.name != "content"),
            *record_schema,
        ]
    )
    return Sheets(
        input_df.mapInArrow(
            partial(_decode_partition, unique_headers, keep_cells, root=root), schema
        ),
        unique_headers,
    )


def missing_headers_sql(required: Sequence[str]) -> str:
    """Return SQL for the sorted `required` headers missing from a file, or null if the file is unreadable."""
    return f"array_sort(array_except({string_array_literal(required)}, headers))"


def file_rejection_reason_sql(required: Sequence[str]) -> str:
    """Return SQL for a file's rejection reason, or null if it is readable and has the `required` headers."""
    missing_expr = f"nullif(array_join({missing_headers_sql(required)}, ', '), '')"
    return f"coalesce(concat('unreadable: ', error), concat('missing headers: ', {missing_expr}))"


def parse_cells(rows: DataFrame, schema: StructType) -> DataFrame:
    """Cast cell text to the types in `schema`. Values that cannot be cast become null."""
    casts = {}
    for field in schema:
        if isinstance(field.dataType, DoubleType):
            casts[field.name] = to_number(field.name)
        elif not isinstance(field.dataType, StringType):
            casts[field.name] = F.col(quoted(field.name)).try_cast(field.dataType)
    return rows.withColumns(casts)


def assign_row_ids(sheets: Sheets, columns: Mapping[str, str]) -> DataFrame:
    """Return the rows of readable files with a 1-based `row_id`, ordered by path and then by sheet row.

    Only the file list is sorted: each row's ID is an offset from the first ID of its file.
    """
    readable_files = sheets.files().filter("error IS NULL").select("path", "data_rows")
    file_offsets = with_row_id(
        readable_files, ["path"], "_first_id", span="data_rows"
    ).drop("data_rows")
    rows = with_columns(
        join_on(sheets.rows(columns), file_offsets, ["path"]),
        row_id="_first_id + sheet_row - 2",
    )
    return project_columns(rows, [*_ROW_ID_COLUMNS, *columns])


def read_workbooks(
    spark: SparkSession,
    source: PathLike | DataFrame,
    schema: StructType | str | None = None,
    *,
    skip_unreadable: bool = False,
) -> DataFrame:
    """Read a workbook, a folder of workbooks or a table of files as a DataFrame with `path`, `sheet_row` and `row_id`.

    Columns are matched by header, in any order, and are null where a sheet lacks them. Without a `schema`, an extra
    pass infers the headers and every column is a string. Conflicting column names get an underscore suffix.
    """
    files = (
        split_path(resolve_files(spark, source, IS_WORKBOOK))
        .filter(IS_WORKBOOK)
        .select("path", "content")
    )
    schema = (
        StructType.fromDDL(schema)
        if isinstance(schema, str)
        else schema or _infer_schema(files)
    )
    sheets = decode_workbooks(files, schema.names).materialized()
    if not skip_unreadable:
        require_no_rows(
            sheets.files().select("path", "error").dropna(),
            "every workbook must be readable",
        )

    positional_schema = StructType(
        [StructField(f"column_{i}", field.dataType) for i, field in enumerate(schema)]
    )
    rows = parse_cells(
        assign_row_ids(sheets, dict(zip(positional_schema.names, schema.names))),
        positional_schema,
    )
    return rows.toDF(*_make_names_unique([*_ROW_ID_COLUMNS, *schema.names]))


def write_workbooks(
    df: DataFrame,
    path: PathLike,
    partition_by: Sequence[str] = (),
    order_by: Sequence[str] = ("row_id",),
    *,
    columns: Sequence[str] | None = None,
    name: str = "table",
    rows_per_workbook: int = ROWS_PER_WORKBOOK,
) -> int:
    """Write `df` as workbooks, replacing the folder `path`, and return the number of files written.

    Each `partition_by` value gets a `<column>=<value>` folder containing `<name>.xlsx`, split into parts as described
    in `write_sheets`. Rows are sorted by `order_by`, whose columns need not be among the output `columns`.
    """
    columns = list(columns or df.columns)
    folder_exprs = (
        f"concat_ws('=', {literal(key)}, url_encode(string({quoted(key)})))"
        for key in partition_by
    )
    book_expr = f"concat_ws('/', {', '.join([*folder_exprs, literal(name)])}) AS book"
    aliases = {
        column: f"column_{position}"
        for position, column in enumerate(dict.fromkeys([*order_by, *columns]))
    }
    rows = df.selectExpr(
        book_expr,
        *(f"{quoted(column)} AS {alias}" for column, alias in aliases.items()),
    )
    cells_expr = f"array({', '.join(typed_cell(aliases[column], df.schema[column].dataType) for column in columns)})"

    row_counts = aggregate_by(df, map(quoted, partition_by), _rows="count(*)")
    partitions, metrics = materialize_with_metrics(
        row_counts, most_rows="coalesce(max(_rows), 0)"
    )
    workbooks = partitions.selectExpr(
        book_expr, f"{string_array_literal(columns)} AS headers", "'' AS stamp"
    )
    sort_columns = [aliases[column] for column in order_by]
    with replacing(df.sparkSession, path) as staging:
        return write_sheets(
            rows,
            workbooks,
            staging.path,
            sort_columns,
            cells=cells_expr,
            rows_per_workbook=rows_per_workbook,
            **metrics,
        )


def write_sheets(
    rows: DataFrame,
    workbooks: DataFrame,
    root: PathLike,
    order_by: Sequence[str],
    *,
    cells: str = "cells",
    finished: DataFrame | None = None,
    back_up: bool = False,
    most_rows: float = inf,
    rows_per_workbook: int = ROWS_PER_WORKBOOK,
) -> int:
    """Write `<root>/<book>.xlsx` for each row of `workbooks`, even without data rows, and return the file count.

    `workbooks` has `book`, `headers` and a `stamp` written at the end of the file. `rows` has `book`, the `order_by`
    columns and any columns used by the SQL expression `cells`. Rows beyond the sheet limit roll over into
    `<book>_000002.xlsx` and so on, each written by its own task. Paths listed in `finished` are skipped. With
    `back_up`, each file is archived before it is overwritten. `most_rows` is an upper bound on the row count of any
    workbook; if it fits in one sheet, the counting pass is skipped.
    """
    if not 1 <= rows_per_workbook <= ROWS_PER_WORKBOOK:
        raise InputError(f"a workbook holds from 1 to {ROWS_PER_WORKBOOK} data rows")
    rows = with_columns(rows, part="1L")
    workbooks = with_columns(workbooks, part="1L")
    if most_rows > rows_per_workbook:
        rows, workbooks = _split_into_parts(
            rows, workbooks, order_by, rows_per_workbook
        )
    path_expr = (
        "concat(book, if(part = 1, '', format_string('_%06d', part)), '.xlsx') AS path"
    )
    output_rows = union_widening(
        workbooks.selectExpr(path_expr, "headers", "stamp"),
        rows.selectExpr(path_expr, "* EXCEPT (book, part)"),
    )
    if finished is not None:
        output_rows = join_on(output_rows, finished, ["path"], "anti")
    partitioned_rows = output_rows.repartition(
        get_parallelism(rows.sparkSession), "path"
    )
    # Sort by hash first: paths share a common prefix, which defeats Spark's sort prefix comparison.
    sorted_rows = with_columns(
        partitioned_rows, _hash="xxhash64(path)"
    ).sortWithinPartitions("_hash", "path", F.isnull("headers"), *order_by)
    cells_expr = f"if(headers IS NULL, {cells}, transform(headers, header -> {text_cell('header')})) AS cells"
    return apply_file_action(
        sorted_rows.selectExpr("path", "stamp", cells_expr),
        root,
        partial(_encode_partition, back_up),
    )


def is_workbook_part(*names: str) -> str:
    """Return a SQL predicate that matches the workbooks in `names` and their overflow part files."""
    return "name RLIKE " + literal(
        rf"^(?:{'|'.join(map(re.escape, names))}){_PART_SUFFIX_PATTERN}"
    )


def read_written_sheets(
    spark: SparkSession,
    root: PathLike,
    name: str,
    schema: str,
    headers: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read the workbooks called `name` that `write_sheets` wrote under `root`, in a single pass.

    Each row has `folder`, `part`, `sheet_row` and the columns of `schema`. A column is read from the header of the
    same name unless `headers` maps it to another.
    """
    parsed_schema = StructType.fromDDL(schema)
    columns = {
        column: (headers or {}).get(column, column) for column in parsed_schema.names
    }
    folder, listing = list_files(spark, root)
    files = split_path(listing).filter(is_workbook_part(name)).select("path")
    rows = parse_cells(
        decode_workbooks(files, list(columns.values()), root=folder).rows(columns),
        parsed_schema,
    )
    part_expr = f"coalesce(try_cast(regexp_extract(name, {literal(_PART_SUFFIX_PATTERN)}) AS int), 1) AS part"
    return rows.selectExpr(
        "folder", part_expr, "sheet_row", *map(quoted, parsed_schema.names)
    )


def _split_into_parts(
    rows: DataFrame, workbooks: DataFrame, order_by: Sequence[str], rows_per_part: int
) -> tuple[DataFrame, DataFrame]:
    """Assign `part` numbers for workbooks that exceed the sheet limit. Only their rows need to be ranked."""
    part_counts = aggregate_by(
        rows, ["book"], parts=f"ceil(count(*) / {rows_per_part})"
    )
    oversized, oversized_count = materialize_with_count(part_counts.filter("parts > 1"))
    if not oversized_count:
        return rows, workbooks
    ranked_rows = scan_sliced(
        join_on(rows, oversized, ["book"], "semi"),
        ["book"],
        order_by,
        part=running_sum("1"),
    )
    single_part_rows = join_on(rows, oversized, ["book"], "anti")
    return (
        single_part_rows.unionByName(
            with_columns(ranked_rows, part=f"(part - 1) DIV {rows_per_part} + 1")
        ),
        with_columns(
            join_on(workbooks, oversized, ["book"], "left"),
            part="explode(sequence(1L, coalesce(parts, 1L)))",
        ),
    )


def _infer_schema(files: DataFrame) -> StructType:
    """Return a schema with one string column per distinct header across all sheets, ordered by position."""
    header_positions = (
        decode_workbooks(files)
        .files()
        .selectExpr("posexplode(headers) AS (position, header)")
        .dropna()
    )
    headers = (
        aggregate_by(header_positions, ["header"], position="min(position)")
        .orderBy("position", "header")
        .take(MAX_COLUMNS + 1)
    )
    if len(headers) > MAX_COLUMNS:
        raise InputError(
            f"the workbooks have more than {MAX_COLUMNS} different headers; pass a schema"
        )
    return StructType([StructField(row.header, StringType()) for row in headers])


def _make_names_unique(names: Sequence[str]) -> list[str]:
    unique_names = {}
    for name in names:
        while name.lower() in unique_names:
            name += "_"
        unique_names[name.lower()] = name
    return list(unique_names.values())


def _text_columns(headers: Sequence[str]) -> list[str]:
    return [f"text_{position}" for position in range(len(headers))]


def _build_record_schema(wanted: Sequence[str]) -> pa.Schema:
    return pa.schema(
        [
            *_FILE_FIELDS,
            *_ROW_FIELDS,
            *((name, pa.string()) for name in _text_columns(wanted)),
        ]
    )


def _decode_partition(
    wanted: Sequence[str],
    keep_cells: bool,
    batches: Iterator[pa.RecordBatch],
    root: TaskFolder | None = None,
) -> Iterator[pa.RecordBatch]:
    record_schema = _build_record_schema(wanted)
    for batch in batches:
        if root is None:
            metadata, contents = batch.drop_columns(["content"]), (
                content.as_py() for content in batch["content"]
            )
        else:
            metadata, contents = batch, (
                read_file_content(root, path) for path in batch["path"].to_pylist()
            )
        records = (
            (file_index, record)
            for file_index, content in enumerate(contents)
            for record in _iter_file_records(content, wanted, keep_cells)
        )
        for file_indices, columns in _to_column_batches(records, record_schema):
            yield pa.record_batch(
                [*metadata.take(file_indices).columns, *columns],
                pa.schema([*metadata.schema, *record_schema]),
            )


def _to_column_batches(
    records: Iterator[tuple[int, tuple]], schema: pa.Schema
) -> Iterator[tuple[pa.Array, list[pa.Array]]]:
    """Yield records in columnar batches: the source file index of each record, and one array per field."""
    for is_block, group in groupby(
        records, key=lambda pair: isinstance(pair[1], RowBlock)
    ):
        if is_block:
            for file_index, (row_numbers, texts, _) in group:
                block_columns = dict(
                    zip(
                        ["sheet_row", *_text_columns(texts)],
                        [pa.array(row_numbers), *texts],
                    )
                )
                columns = [
                    block_columns.get(field.name)
                    or pa.nulls(len(row_numbers), field.type)
                    for field in schema
                ]
                yield pa.repeat(file_index, len(row_numbers)), columns
        else:
            while chunk := list(islice(group, _RECORDS_PER_BATCH)):
                file_indices, values = zip(*chunk)
                columns = [
                    pa.array(column, field.type)
                    for field, column in zip(schema, zip(*values), strict=True)
                ]
                yield pa.array(file_indices), columns


def _iter_file_records(
    content: bytes | None, wanted: Sequence[str], keep_cells: bool
) -> Iterator[tuple | RowBlock]:
    """Yield one file's records as tuples matching the record schema, or as blocks where `read_blocks` supports them."""
    file_nulls = (None,) * len(_FILE_FIELDS)
    row_nulls = (None,) * (len(_ROW_FIELDS) + len(wanted))
    try:
        rows = read_rows(content or b"")
        headers = [cell and cell_text(cell) for cell in next(rows, [])]
        positions = [
            headers.index(header) if header in headers else MAX_COLUMNS
            for header in wanted
        ]
        sheet_row = 1
        for block in (
            read_blocks(content, positions) if wanted and not keep_cells else ()
        ):
            if block.numbers.size:
                sheet_row += block.numbers.size
                headers += [None] * (block.width - len(headers))
                yield block
            else:
                rows.close()
        for sheet_row, cells in islice(enumerate(rows, 2), sheet_row - 1, None):
            width = len(cells)
            headers += [None] * (width - len(headers))
            if wanted:
                texts = [
                    cell_text(cells[i]) if i < width and cells[i] else None
                    for i in positions
                ]
                yield *file_nulls, sheet_row, cells if keep_cells else None, *texts
        yield headers, sheet_row - 1, None, *row_nulls
    except CORRUPT_WORKBOOK_ERRORS as error:
        yield None, None, _MISSING_CONTENT_ERRORS.get(
            content
        ) or f"{type(error).__name__}: {error}", *row_nulls


def _encode_partition(
    back_up: bool, folder: TaskFolder, batches: Iterator[pa.RecordBatch]
) -> Iterator[str]:
    for path, file_batches in groupby(
        _split_batches_by_path(batches), key=lambda batch: batch["path"][0].as_py()
    ):
        first = next(file_batches)
        if back_up:
            folder.back_up(path)
        with folder.create(path) as stream:
            write_rows(
                stream,
                (batch["cells"] for batch in chain([first], file_batches)),
                first["stamp"][0].as_py(),
            )
        yield path


def _split_batches_by_path(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        run_ends = pc.run_end_encode(batch["path"]).run_ends.to_pylist()
        yield from (batch[start:end] for start, end in zip([0, *run_ends], run_ends))
