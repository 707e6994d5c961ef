"""Test that salting hot keys preserves join results and reduces partition skew."""

from random import Random

import pytest
from pyspark.sql import functions as F

from normwright.operators import joins
from normwright.operators.joins import join_many_to_many, join_on, join_salted
from normwright.operators.skew import sample_hot_values
from tests.support import create_dataframe, sort_rows, collect_sorted_rows


def generate_keyed_rows(seed, num_rows, keys):
    rng = Random(seed)
    return [(rng.choice(keys), row_id) for row_id in range(num_rows)]


def get_largest_partition_fraction(df):
    sizes = [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(sizes) / sum(sizes)


def test_null_key_matches_null_but_not_empty_string(spark):
    left_df = create_dataframe(spark, "key string", [(None,), ("",), ("a",)])
    right_df = create_dataframe(spark, "other string, found int", [(None, 1), ("A", 2)])
    assert collect_sorted_rows(
        join_on(left_df, right_df, [("key", "other")], "left")
    ) == [(None, 1), ("", None), ("a", None)]


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_join_matches_unsalted_join(spark, as_if_huge, how):
    left_df = create_dataframe(
        spark,
        "key string, row_id int",
        [*generate_keyed_rows(1, 300, ["a", "a", None, "", "lone"]), ("cold", 300)],
    )
    right_df = create_dataframe(
        spark,
        "key string, rate int",
        [("a", 1), ("a", 2), (None, 3), ("cold", 4), ("unused", 5)],
    )
    assert collect_sorted_rows(
        join_salted(left_df, right_df, ["key"], how)
    ) == collect_sorted_rows(join_on(left_df, right_df, ["key"], how))


def test_hot_key_is_detected_and_spread_across_partitions(spark, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    left_df = spark.range(600_000).selectExpr(
        "id AS row_id", "if(id % 3 = 0, NULL, id % 5000) AS key"
    )
    right_df = spark.range(5000).selectExpr("nullif(int(id), 0) AS key")
    assert len(sample_hot_values(left_df, ["key", "row_id"])["key"]) == 1
    assert get_largest_partition_fraction(join_on(left_df, right_df, ["key"])) > 0.33
    assert get_largest_partition_fraction(join_salted(left_df, right_df, ["key"])) < 0.2


def test_aqe_handles_skew_in_unsalted_join_with_aggregate(spark, configure, capsys):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
        }
    )
    df = spark.range(200_000).selectExpr("id", "if(id % 10 > 0, NULL, id) AS key")
    joined_df = join_on(df, df.groupBy("key").count(), ["key"], "left")
    assert joined_df.toArrow().num_rows == 200_000
    joined_df.explain()
    assert "skew=true" in capsys.readouterr().out


def test_many_to_many_join_emits_each_pair_and_unmatched_row_once(spark, as_if_huge):
    left_rows = [
        *generate_keyed_rows(2, 60, ["both", "both", None, "left only"]),
        ("cold", 60),
        ("wide", 61),
        ("cold left", 62),
    ]
    right_rows = [
        *generate_keyed_rows(3, 70, ["both", None, "right only", "wide"]),
        ("cold", 70),
    ]
    expected = [
        (key, a, b)
        for key, a in left_rows
        for right_key, b in right_rows
        if key == right_key
    ]
    expected += [(key, a, None) for key, a in left_rows if key not in dict(right_rows)]
    expected += [(key, None, b) for key, b in right_rows if key not in dict(left_rows)]
    left_df = create_dataframe(spark, "key string, a int", left_rows)
    right_df = create_dataframe(spark, "key string, b int", right_rows)
    joined_df = join_many_to_many(left_df, right_df, ["key"])
    assert collect_sorted_rows(joined_df, "key", "a", "b") == sort_rows(expected)


def test_high_fanout_join_of_small_inputs_is_spread_across_partitions(spark):
    left_df, right_df = (
        spark.range(1500).selectExpr("'blank' AS key", f"id AS {name}") for name in "ab"
    )
    joined_df = join_many_to_many(left_df, right_df, ["key"])
    assert joined_df.count() == 1500 * 1500
    assert get_largest_partition_fraction(joined_df) < 0.3


@pytest.mark.parametrize("bits", [64, 1 << 27])
def test_sparse_join_matches_left_join_regardless_of_bitmap_size(
    spark, as_if_huge, monkeypatch, bits
):
    monkeypatch.setattr(joins, "BITMAP_BITS", bits)
    left_df = create_dataframe(
        spark, "key int, a int", generate_keyed_rows(4, 400, [None, *range(-100, 100)])
    )
    right_df = create_dataframe(
        spark,
        "key bigint, b int",
        generate_keyed_rows(5, 40, [None, *range(-150, 150, 10)]),
    )
    assert collect_sorted_rows(
        joins.join_sparse(left_df, right_df, "key")
    ) == collect_sorted_rows(left_df.join(right_df, "key", "left"))
