"""Diff two tables by key. Non-key values are not compared, and duplicate rows are preserved."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from normwright.operators.frames import (
    with_columns,
    project_columns,
    rename_columns,
    aggregate_by,
    union_widening,
)
from normwright.operators.joins import anti_join, join_many_to_many, count_rows_by_key
from normwright.operators.skew import sample_hot_values

# Maps each outcome to (predicate selecting its keys, row count per key).
OUTCOMES = {
    "removed": ("right_rows = 0", "left_rows"),
    "added": ("left_rows = 0", "right_rows"),
    "common": ("left_rows > 0 AND right_rows > 0", "left_rows * right_rows"),
}
_RESERVED_COLUMNS = ("outcome", "in_left", "in_right")


@dataclass(frozen=True)
class Comparison:
    """A diff result: `rows` labeled by `outcome`, plus each side's mapping from input to output column names.

    Key columns appear once. Non-key columns get a `_before` or `_after` suffix if they exist on both sides or
    collide with a reserved column name.
    """

    rows: DataFrame
    before_names: Mapping[str, str]
    after_names: Mapping[str, str]

    @property
    def removed(self) -> DataFrame:
        """Rows whose key exists only in `before`, with their original columns."""
        return self._one_side("removed", self.before_names)

    @property
    def added(self) -> DataFrame:
        """Rows whose key exists only in `after`, with their original columns."""
        return self._one_side("added", self.after_names)

    @property
    def common(self) -> DataFrame:
        """Row pairs with matching keys. A key with m rows before and n rows after produces m * n pairs."""
        return self.rows.filter("outcome = 'common'").drop("outcome")

    def reassembled(
        self, removed: DataFrame, added: DataFrame, common: DataFrame
    ) -> "Comparison":
        """Rebuild this comparison from its three persisted outcome tables."""
        combined_df = union_widening(
            with_columns(
                rename_columns(removed, self.before_names), outcome="'removed'"
            ),
            with_columns(rename_columns(added, self.after_names), outcome="'added'"),
            with_columns(common, outcome="'common'"),
        )
        return replace(self, rows=project_columns(combined_df, self.rows.columns))

    def _one_side(self, outcome: str, column_mapping: Mapping[str, str]) -> DataFrame:
        return project_columns(
            self.rows.filter(f"outcome = '{outcome}'"), column_mapping.values()
        ).toDF(*column_mapping)


def compare(before: DataFrame, after: DataFrame, keys: Sequence[str]) -> Comparison:
    """Compute removed, added and common rows in a single join, so each side is shuffled once."""
    after_value_columns = {name.lower() for name in after.columns} - {
        key.lower() for key in keys
    }
    shared_columns = {
        name.lower(): name
        for name in before.columns
        if name.lower() in after_value_columns
    }
    sides = []
    column_mappings = []
    column_order = list(keys)
    for side, suffix in ((before, "_before"), (after, "_after")):
        conflicts = shared_columns | {
            name.lower(): name
            for name in side.columns
            if name.lower() in _RESERVED_COLUMNS
        }
        suffixed_names = {
            lower_name: name + suffix for lower_name, name in conflicts.items()
        }
        sides.append(rename_columns(side, {**suffixed_names, **dict(zip(keys, keys))}))
        column_mappings.append(dict(zip(side.columns, sides[-1].columns)))
        column_order += [*suffixed_names.values(), *sides[-1].columns]
    outcome_sql = "if(in_left AND in_right, 'common', if(in_left, 'removed', 'added'))"
    diff_df = with_columns(join_many_to_many(*sides, keys), outcome=outcome_sql)
    return Comparison(
        project_columns(diff_df, dict.fromkeys(["outcome", *column_order])),
        *column_mappings,
    )


def only_before(before: DataFrame, after: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows of `before` whose key is absent from `after`. Only the key columns of `after` are read."""
    return anti_join(before, after, keys, sample_hot_values(before, keys))


def only_after(before: DataFrame, after: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows of `after` whose key is absent from `before`."""
    return only_before(after, before, keys)


def join_common_rows(
    before: DataFrame, after: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the row pairs with matching keys."""
    return compare(before, after, keys).common


def diff_counts(
    before: DataFrame,
    after: DataFrame,
    keys: Sequence[str],
    group_by: Sequence[str] = (),
) -> DataFrame:
    """Return three rows per `group_by` group, with the `key_count` and `row_count` of each outcome.

    Common pairs are counted by multiplying per-key row counts, without materializing the pairs.
    """
    outcome_structs = ", ".join(
        f"struct('{outcome}' AS outcome, count_if({predicate}) AS key_count,"
        f" coalesce(sum({row_count_sql}) FILTER (WHERE {predicate}), 0) AS row_count)"
        for outcome, (predicate, row_count_sql) in OUTCOMES.items()
    )
    counts = aggregate_by(
        count_rows_by_key(before, after, [*group_by, *keys]),
        group_by,
        outcomes=f"array({outcome_structs})",
    )
    return counts.selectExpr(*group_by, "inline(outcomes)")
