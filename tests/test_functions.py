"""Test column functions against Python's built-in string and number handling."""

import re
import sys
from itertools import product
from math import inf, nan

import pytest
from pyspark.sql import functions as F

from normwright.functions import (
    clauses,
    clean_text,
    derive_units,
    fold_case,
    number_text,
    title_case,
    to_number,
    words,
)
from normwright.functions.sql import has_type, literal, sum_or_zero
from normwright.functions.text import WHITE_SPACE
from normwright.operators.frames import aggregate_by
from tests.support import create_dataframe, collect_sorted_rows

parametrize_name_or_column = pytest.mark.parametrize(
    "given", [str, F.col], ids=["name", "column"]
)


def apply_column_function(spark, function, values, data_type="string"):
    df = create_dataframe(spark, f"position int, value {data_type}", enumerate(values))
    return [
        value
        for _, value in collect_sorted_rows(
            df.select("position", function("value").alias("result"))
        )
    ]


def generate_all_strings(alphabet, max_length):
    return [
        "".join(chars)
        for length in range(max_length + 1)
        for chars in product(alphabet, repeat=length)
    ]


@parametrize_name_or_column
def test_clean_text_strips_like_python(spark, given):
    spaces = [char for char in map(chr, range(sys.maxunicode + 1)) if char.isspace()]
    texts = [f"{space}a{space}b{space}" for space in spaces] + generate_all_strings(
        " \u00a0\u200b\x01!z~é足", 3
    )
    result = apply_column_function(
        spark, lambda name: clean_text(given(name)), [*texts, None]
    )
    assert result == [*(text.strip() for text in texts), None]


@parametrize_name_or_column
def test_to_number_parses_only_decimals_and_infinity(spark, given):
    texts = generate_all_strings("01.e-xd ", 4) + [
        "0x1p3",
        "0X1P3",
        "1_000",
        "1,250",
        "5%",
        "NaN",
        "١٢",
        "1١2",
        "1\x01",
        "2f",
    ]
    texts += [
        "\u00a0+2\n",
        "1E+3",
        "inf",
        "-Infinity",
        "+INF",
        "infinit",
        "1e999",
        "9" * 5000 + "x",
    ]
    texts += [f"{space}7{space}" for space in WHITE_SPACE]
    number_pattern = re.compile(
        r"[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)(e[+-]?[0-9]+)?|inf|infinity)", re.IGNORECASE
    )
    expected = [
        float(text.strip()) if number_pattern.fullmatch(text.strip()) else None
        for text in texts
    ]
    assert apply_column_function(
        spark, lambda name: to_number(given(name)), [*texts, None]
    ) == [*expected, None]


def test_title_case_matches_python_title(spark):
    texts = ["non-labor", "NON labor", "x2y", "éTÉ_chaud", "", " "]
    assert apply_column_function(spark, title_case, [*texts, None]) == [
        *(text.title() for text in texts),
        None,
    ]


def test_fold_case(spark):
    assert apply_column_function(spark, fold_case, ["NonLabor", "É", None]) == [
        "nonlabor",
        "é",
        None,
    ]


def test_has_type_ignores_case_and_is_never_null(spark):
    types = [
        "Labor",
        "LABOR",
        "Nonlabor",
        "nonLabor",
        "Material",
        "labor\n",
        "Labour",
        "",
        None,
    ]
    result = apply_column_function(
        spark, lambda name: F.expr(has_type("labor", "nonlabor", column=name)), types
    )
    assert result == [True] * 4 + [False] * 5


def test_number_text_omits_trailing_zero_and_exponent(spark):
    result = apply_column_function(
        spark, number_text, [101.0, 12345678.0, 1.1, -2.0, nan, None], "double"
    )
    assert result == ["101", "12345678", "1.1", "-2", None, None]


def test_words_and_clauses_tokenize_full_description(spark):
    texts = ["Tile FLOORS, light duty;\u00a0tile m² ", None]
    assert apply_column_function(spark, words, texts) == [
        ["tile", "floors", "light", "duty", "m²"],
        [],
    ]
    assert apply_column_function(spark, clauses, texts) == [
        ["tile floors", "light duty", "tile m²"],
        [],
    ]


def test_derived_units_are_never_nan(spark):
    df = create_dataframe(
        spark,
        "id int, total double, norm double",
        [(1, 3, 0.5), (2, None, 2), (3, inf, 0), (4, inf, None)],
    )
    derived_df = df.select(
        "id",
        derive_units("total", "norm").alias("a"),
        derive_units("total", "norm", 0.0).alias("b"),
    )
    assert collect_sorted_rows(derived_df) == [
        (1, 1.5, 1.5),
        (2, None, 0),
        (3, None, None),
        (4, None, 0),
    ]


def test_sum_or_zero_returns_zero_for_all_nulls_and_null_for_undefined_sum(spark):
    df = create_dataframe(
        spark,
        "id int, value double",
        [(1, None), (2, 1), (2, nan), (3, inf), (3, -inf)],
    )
    assert collect_sorted_rows(aggregate_by(df, ["id"], sum=sum_or_zero("value"))) == [
        (1, 0),
        (2, 1),
        (3, None),
    ]


def test_literal_escapes_quotes_and_backslashes(spark):
    text = "it's a \\n 'test' \\"
    assert spark.range(1).selectExpr(literal(text)).first()[0] == text
