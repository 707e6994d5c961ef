"""Helpers to build small test tables and compare results, with tolerance for floating-point summation order."""

import math
import os
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from normwright.queries.catalog import get_equivalent_sql, expand_sql_template


def get_data_dir(scale: str) -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def create_arrow_table(schema: str, rows: Iterable[Sequence | dict]) -> pa.Table:
    """Create an Arrow table from tuples or dicts. Columns missing from a dict are null."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def create_dataframe(
    spark: SparkSession, schema: str, rows: Iterable[Sequence | dict]
) -> DataFrame:
    return spark.createDataFrame(
        create_arrow_table(schema, rows), StructType.fromDDL(schema)
    )


def collect_sorted_rows(table: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect rows as tuples sorted with nulls first, selecting only `columns` if given."""
    arrow_table = table.toArrow() if isinstance(table, DataFrame) else table
    return sort_rows(
        zip(
            *(
                arrow_table[name].to_pylist()
                for name in columns or arrow_table.column_names
            )
        )
    )


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    def sort_key(value):
        return value is not None, (
            float(f"{value:.7g}") if isinstance(value, float) else value
        )

    return sorted(rows, key=lambda row: [sort_key(value) for value in row])


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    actual = sort_rows(actual)
    expected = sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"got {actual_row}, expected {expected_row}"
    assert len(actual) == len(expected)


def assert_matches_sql(result_df: DataFrame, query_name: str, data_dir: str) -> int:
    """Assert that `result_df` matches the output of the query's equivalent SQL, and return the row count."""
    expected = _run_sql(data_dir, get_equivalent_sql(query_name))
    assert sorted(result_df.columns) == sorted(expected.column_names)
    columns_floats_last = sorted(
        result_df.columns,
        key=lambda column: pa.types.is_floating(expected[column].type),
    )
    assert_same_rows(
        collect_sorted_rows(result_df, *columns_floats_last),
        collect_sorted_rows(expected, *columns_floats_last),
    )
    return expected.num_rows


def query_cleaned_tables(data_dir: str, query: str) -> list[tuple]:
    """Run a DuckDB query over the cleaned tables used by the catalog's SQL, and return the sorted rows."""
    return collect_sorted_rows(_run_sql(data_dir, expand_sql_template(query)))


def _run_sql(data_dir: str, statement: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(table_path)).create_view(table_path.stem)
        return pa.table(connection.sql(statement))


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, int | float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted
