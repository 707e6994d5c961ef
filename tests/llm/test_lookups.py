"""Tests for the Bloom filter and for lookup strategies, using a plain join as the reference."""

import pytest

from normwright.llm import key_filter
from normwright.llm.corpus import look_up
from normwright.llm.key_filter import flag_candidates
from normwright.operators.joins import join_on
from tests.support import create_dataframe, collect_sorted_rows


@pytest.mark.parametrize(
    ("keys_per_word", "false_share"), [(0, 0), (2, 0.002), (16, 0.2)]
)
def test_bloom_filter_has_no_false_negatives_and_few_false_positives(
    spark, monkeypatch, keys_per_word, false_share
):
    monkeypatch.setattr(key_filter, "WORDS", 1000)
    num_keys = 1000 * keys_per_word
    num_absent = 100_000
    flagged_df = flag_candidates(
        spark.range(num_keys + num_absent),
        "xxhash64(id)",
        spark.range(num_keys).selectExpr("xxhash64(id)"),
    )
    true_positives, num_candidates = (
        flagged_df.filter("is_candidate")
        .selectExpr(f"count_if(id < {num_keys})", "count(*)")
        .first()
    )
    assert flagged_df.columns == ["id", "is_candidate"]
    assert (
        true_positives == num_keys
        and num_candidates - true_positives <= false_share * num_absent
    )


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_wide_lookup_with_shuffle_bypass_matches_plain_join(
    spark, never_broadcast, monkeypatch, how
):
    monkeypatch.setattr(key_filter, "WORDS", 2)
    df = create_dataframe(
        spark, "id int, key long", enumerate([*range(200), *[3, 4, None] * 40])
    )
    lookup_df = create_dataframe(
        spark,
        "key int, value string",
        [(key, f"for {key}") for key in (None, *range(0, 150, 3))],
    )
    assert collect_sorted_rows(
        look_up(df, lookup_df, ["key"], how, ["id"], wide=True)
    ) == collect_sorted_rows(join_on(df, lookup_df, ["key"], how))
