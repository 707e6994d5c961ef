"""Test physical plans, simulating tables that are too large to broadcast."""

import re

import pytest

from normwright.operators import skew
from normwright.plans import changes, demand, quality, snapshots, workflows
from normwright.queries.data_folder import tables
from normwright.sources.scratch import materialize
from tests.support import assert_matches_sql, create_dataframe, collect_sorted_rows


@pytest.fixture
def plan_of(configure, capsys):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})

    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture
def mistyped(spark):
    """Return synthetic assignments and norms, with one misspelled resource ID and one missing BOQ item."""
    key_schema = "row_id bigint, task_id string, rsrc_id string, rsrc_type string, user_field_130 string"
    rows = [
        (1, "A", "M1", "Material", "7"),
        (2, "A", "CRAN", "Nonlabor", "7.0"),
        (3, "A", "CRANE", "Nonlabor", None),
    ]
    quantity_schema = "target_qty string, act_qty string, remain_qty string"
    return (
        create_dataframe(
            spark,
            f"{key_schema}, {quantity_schema}",
            [(*row, "10", "0", "10") for row in rows],
        ),
        create_dataframe(
            spark,
            "row_id bigint, boq_item string, resource_id string, norm string",
            [(1, "7", "CRANE", "2")],
        ),
    )


@pytest.fixture
def checks_as_if_compressed(monkeypatch):
    """Simulate tables that are small on disk but too large to broadcast, and print the plans the quality checks materialize."""

    def explain_and_materialize(df):
        df.explain("formatted")
        return materialize(df)

    monkeypatch.setattr(skew, "BROADCAST_INPUT_BYTES", 0, raising=False)
    monkeypatch.setattr(quality, "materialize", explain_and_materialize)


def list_plan_operators(plan: str) -> list[str]:
    """Return the plan's operator names in post-order (children before parents)."""
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


@pytest.mark.parametrize(
    "workflow",
    [
        workflows.equipment_report,
        workflows.recalculate_equipment,
        workflows.generate_equipment,
        workflows.generate_resources,
    ],
)
def test_workflows_avoid_forced_broadcasts_windows_and_python_udfs(
    spark, awkward, plan_of, workflow
):
    operators = list_plan_operators(
        plan_of(workflow(*tables(spark, awkward, "assignments", "boq_norms")))
    )
    assert "SortMergeJoin" in operators
    assert not [
        name
        for name in operators
        if re.search("Broadcast|Cartesian|Window|Python|Arrow", name)
    ]


def test_generated_rows_are_not_shuffled(spark, awkward, plan_of):
    operators = list_plan_operators(
        plan_of(
            workflows.generate_resources(
                *tables(spark, awkward, "assignments", "boq_norms")
            )
        )
    )
    assert operators[-4:] == ["SortMergeJoin", "Project", "Union", "AdaptiveSparkPlan"]


def test_recalculation_salts_every_shuffle_by_project(
    spark, awkward, plan_of, as_if_huge
):
    recalculated_df = workflows.recalculate_equipment(
        *tables(spark, awkward, "assignments", "boq_norms")
    )
    project_shuffles = [
        keys
        for keys in re.findall("hashpartitioning(.*)", plan_of(recalculated_df))
        if "proj_id" in keys
    ]
    assert project_shuffles and all("_salt" in keys for keys in project_shuffles)
    assert_matches_sql(recalculated_df, "recalculate_equipment", awkward)


def test_generation_scans_assignments_three_times_after_initial_aggregation(
    spark, awkward, plan_of
):
    plan = plan_of(
        workflows.generate_resources(
            *tables(spark, awkward, "assignments", "boq_norms")
        )
    )
    assert len(re.findall("ReadSchema: .*user_field_130", plan)) == 3


def test_small_change_feed_is_merged_without_shuffle(spark, awkward, capsys):
    changes.merge_changes(
        *tables(spark, awkward, "assignments", "assignment_changes")
    ).explain("formatted")
    assert "Exchange" not in list_plan_operators(capsys.readouterr().out)


def test_snapshot_diff_shuffles_each_side_once(spark, awkward, plan_of):
    diff = snapshots.snapshot_diff(
        *tables(spark, awkward, "assignments", "assignments_revised")
    )
    assert list_plan_operators(plan_of(diff.rows)).count("Exchange") == 2


def test_top_demand_activities_prunes_unused_columns(spark, awkward, plan_of):
    plan = plan_of(
        demand.top_demand_activities(
            *tables(spark, awkward, "assignments", "boq_norms")
        )
    )
    scanned_columns = [
        set(re.findall(r"(\w+):", fields))
        for fields in re.findall("ReadSchema: struct<(.*)>", plan)
    ]
    assert scanned_columns == [
        {"task_id", "user_field_130", "rsrc_type", "remain_qty"},
        {"row_id", "boq_item", "resource_id", "norm"},
    ]


def test_fuzzy_matching_does_not_broadcast_norm_keys_or_variants(
    mistyped, checks_as_if_compressed, capsys
):
    near_misses_df = quality.near_miss_norm_keys(*mistyped)
    near_misses_df.explain("formatted")
    assert "BroadcastExchange" not in list_plan_operators(capsys.readouterr().out)
    assert collect_sorted_rows(near_misses_df) == [
        ("7.0", "CRAN", 1, "7", "CRANE", 1, 1)
    ]


def test_key_repair_does_not_broadcast_tables_that_scale_with_schedule(
    mistyped, checks_as_if_compressed, capsys
):
    repairs_df = quality.repair_assignment_keys(*mistyped)
    repairs_df.explain("formatted")
    assert "BroadcastExchange" not in list_plan_operators(capsys.readouterr().out)
    assert collect_sorted_rows(
        repairs_df, "row_id", "repair", "user_field_130", "rsrc_id", "calc_target_qty"
    ) == [
        (2, "near_miss", "7", "CRANE", 20.0),
        (3, "missing_item", "7", "CRANE", 20.0),
    ]
