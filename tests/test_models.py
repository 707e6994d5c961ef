"""Evaluate the fitted models on held-out data."""

from random import Random

import numpy as np
import pandas as pd
import pytest

from normwright.models.balance import balance_productivity
from normwright.models.items import cluster_items_by_resource_mix
from normwright.models.rates import predict_final_units, predict_missing_norms
from normwright.operators.frames import with_columns
from normwright.queries import models
from normwright.queries.data_folder import tables
from tests.support import (
    assert_same_rows,
    get_data_dir,
    create_dataframe,
    query_cleaned_tables,
    collect_sorted_rows,
)
from tests.worked_example import ASSIGNMENT_SCHEMA, NORM_SCHEMA


@pytest.fixture(scope="module")
def folder() -> str:
    return get_data_dir("sf0.01")


def compute_median_abs_log_error(predicted, actual) -> float:
    return np.abs(np.log(predicted / actual)).median()


def assert_balanced(fitted_pdf: pd.DataFrame) -> None:
    assert (fitted_pdf[["project_factor", "resource_factor"]] > 0).all(axis=None)
    assert np.allclose(
        fitted_pdf.fitted_units,
        fitted_pdf.earned_units
        * fitted_pdf.project_factor
        * fitted_pdf.resource_factor,
    )
    for key, factor in (
        ("proj_id", "project_factor"),
        ("resource_id", "resource_factor"),
    ):
        groups = fitted_pdf.groupby(key, dropna=False)
        assert (groups[factor].nunique() == 1).all()
        assert np.allclose(
            groups.fitted_units.sum(), groups.spent_units.sum(), rtol=1e-5, atol=0
        )


def test_predicted_norms_beat_median_baseline_without_leakage(spark, folder):
    norms_df, items_df = tables(spark, folder, "boq_norms", "boq_items")
    predictions_df = predict_missing_norms(norms_df, items_df)
    pdf = predictions_df.toPandas()
    test_pdf = pdf[pdf.split == "test"]
    train_pdf = pdf[pdf.split == "train"]
    assert len(test_pdf) > 100
    assert compute_median_abs_log_error(
        test_pdf.predicted_norm, test_pdf.norm
    ) < 0.3 * compute_median_abs_log_error(train_pdf.norm.median(), test_pdf.norm)

    perturbed_df = predict_missing_norms(
        with_columns(norms_df, norm="if(row_id % 5 = 0, '999', norm)"), items_df
    )
    assert_same_rows(
        collect_sorted_rows(perturbed_df, "row_id", "predicted_norm"),
        collect_sorted_rows(predictions_df, "row_id", "predicted_norm"),
    )


def test_forecasts_beat_norm_baseline_without_leakage(spark, folder):
    assignments_df, norms_df = tables(spark, folder, "assignments", "boq_norms")
    predictions_df = predict_final_units(assignments_df, norms_df)
    test_pdf = predictions_df.filter("split = 'test'").toPandas()
    assert len(test_pdf) > 200
    baseline_error = compute_median_abs_log_error(
        test_pdf.derived_units, test_pdf.actual_units
    )
    assert (
        compute_median_abs_log_error(test_pdf.predicted_units, test_pdf.actual_units)
        < 0.5 * baseline_error
    )

    is_non_training = (
        "row_id % 5 = 0 OR rsrc_type = 'Material' OR task__status_code = 'In Progress'"
    )
    perturbed_df = predict_final_units(
        with_columns(
            assignments_df,
            act_qty=f"if({is_non_training}, '7', act_qty)",
            remain_qty="'1'",
        ),
        norms_df,
    )
    assert_same_rows(
        collect_sorted_rows(perturbed_df, "row_id", "predicted_units"),
        collect_sorted_rows(predictions_df, "row_id", "predicted_units"),
    )


def test_edge_case_rows_get_expected_split_and_positive_prediction(spark, awkward):
    norms_df = models.predict_missing_norms(spark, awkward)
    units_df = models.predict_final_units(spark, awkward)
    split_expr = "if(row_id % 5 = 0, 'test', 'train')"
    norms_sql = f"SELECT row_id, boq_item, resource_id, norm, if(norm > 0, {split_expr}, 'fill') FROM norms"
    units_sql = f"""
        SELECT row_id, target_qty_mat * norm AS derived,
            if(strip(task__status_code) = 'Completed' AND act_qty > 0, act_qty, NULL) AS actual,
            if(actual IS NULL, 'forecast', {split_expr})
        FROM based WHERE kind IN ('labor', 'nonlabor') AND derived > 1e-6"""
    for rows, query in (
        (collect_sorted_rows(norms_df), norms_sql),
        (collect_sorted_rows(units_df), units_sql),
    ):
        assert_same_rows(
            (row[:-1] for row in rows), query_cleaned_tables(awkward, query)
        )
        assert all(0 < row[-1] < np.inf for row in rows)


def test_recommendations_beat_popularity_baseline(spark, folder):
    recommendations_pdf = models.recommend_item_resources(spark, folder).toPandas()
    query = "SELECT DISTINCT boq_item, resource_id FROM norms JOIN first_lines USING (boq_item)"
    ground_truth_pdf = pd.DataFrame(
        query_cleaned_tables(folder, query), columns=["boq_item", "resource_id"]
    ).dropna()
    is_held_out = ground_truth_pdf.boq_item.isin(recommendations_pdf.boq_item)
    top_resources = ground_truth_pdf[~is_held_out].resource_id.value_counts().index[:5]
    assert (
        len(ground_truth_pdf.merge(recommendations_pdf))
        > 3 * ground_truth_pdf[is_held_out].resource_id.isin(top_resources).sum()
    )


def test_new_and_held_out_items_get_five_distinct_recommendations(spark, awkward):
    recommendations = (
        models.recommend_item_resources(spark, awkward)
        .toPandas()
        .groupby(["boq_item", "split"])
    )
    expected = query_cleaned_tables(
        awkward,
        """SELECT boq_item, if(count(resource_id) = 0, 'new', 'test') AS split
           FROM first_lines LEFT JOIN norms USING (boq_item)
           GROUP BY boq_item, line_id HAVING split = 'new' OR line_id % 5 = 0""",
    )
    assert sorted(recommendations.groups) == expected
    assert all(
        sorted(group.place) == [1, 2, 3, 4, 5] and group.resource_id.nunique() == 5
        for _, group in recommendations
    )


def test_clusters_are_compact_with_correct_centroid_distances(spark, folder):
    clusters_pdf = (
        models.cluster_items_by_resource_mix(spark, folder)
        .toPandas()
        .set_index("boq_item")
        .sort_index()
    )
    rates = query_cleaned_tables(
        folder, "SELECT boq_item, resource_id, norm FROM rates WHERE norm > 0"
    )
    norms_pdf = pd.DataFrame(rates).dropna().pivot(index=0, columns=1, values=2)
    features = norms_pdf.fillna(0).div(norms_pdf.sum(axis=1), axis=0)
    assert clusters_pdf.resources.to_dict() == norms_pdf.count(axis=1).to_dict()

    centroids = features.groupby(clusters_pdf.cluster_id).mean()
    distances = np.linalg.norm(features.values[:, None] - centroids.values, axis=2)
    assigned_distances = distances[
        np.arange(len(features)), centroids.index.get_indexer(clusters_pdf.cluster_id)
    ]
    assert clusters_pdf.cluster_id.between(0, 19).all()
    assert np.allclose(clusters_pdf.distance, assigned_distances)
    assert (assigned_distances <= distances.min(axis=1) + 1e-9).mean() >= 0.99
    assert (assigned_distances**2).sum() < 0.75 * (
        (features - features.mean()) ** 2
    ).values.sum()


def test_clustering_uses_one_dimension_per_resource_at_high_cardinality(spark):
    rng, features = Random(1), np.zeros((600, 10_200), np.float32)
    for item, vector in enumerate(features):
        vector[17 * item : 17 * item + 17] = 1
        vector[rng.sample(range(10_000, 10_040), 2)] = rng.randint(5, 40)
    rows = [
        (0, f"{item:03}", f"R{resource:05}", None, str(features[item, resource]))
        for item, resource in np.argwhere(features)
    ]
    clusters_df = cluster_items_by_resource_mix(
        create_dataframe(spark, NORM_SCHEMA, rows)
    )
    labels = np.array(
        [
            label
            for _, label in collect_sorted_rows(clusters_df, "boq_item", "cluster_id")
        ]
    )
    features /= features.sum(axis=1, keepdims=True)
    distances = [
        np.linalg.norm(features - features[labels == label].mean(axis=0), axis=1)
        for label in np.unique(labels)
    ]
    assert (np.unique(labels)[np.argmin(distances, axis=0)] == labels).mean() >= 0.99


def test_clustering_handles_invalid_norms_and_fewer_items_than_clusters(spark):
    keys = zip(
        ["a", "a", " b", "b", "", "c", "c", None, "d"],
        ["x", "y", "x", "y", "z", "x", "y", "x", None],
    )
    rates = ["1", "3", "2", "6", "5", "inf", "-1", "1", "1"]
    norms_df = create_dataframe(
        spark,
        NORM_SCHEMA,
        [
            (row_id, *key, None, rate)
            for row_id, (key, rate) in enumerate(zip(keys, rates))
        ],
    )
    blank_item, item_a, item_b = collect_sorted_rows(
        cluster_items_by_resource_mix(norms_df)
    )
    assert (blank_item[:2], item_a[:2], item_b[:2]) == (("", 1), ("a", 2), ("b", 2))
    assert item_a[2] == item_b[2] != blank_item[2]
    assert blank_item[3] == item_a[3] == 0


def test_balanced_units_match_project_and_resource_totals(spark, awkward):
    fitted_df = models.balance_productivity(spark, awkward)
    assert_balanced(fitted_df.toPandas())
    query = """SELECT proj_id, resource_id, sum(act_units) AS earned, sum(act_qty) AS spent
               FROM (FROM demand_z UNION ALL BY NAME
                     SELECT proj_id, rsrc_id AS resource_id, act_qty FROM assigned WHERE kind IN ('labor', 'nonlabor'))
               GROUP BY ALL HAVING earned > 1e-6 AND spent > 1e-6"""
    assert_same_rows(
        collect_sorted_rows(fitted_df, *fitted_df.columns[:4]),
        query_cleaned_tables(awkward, query),
    )


def test_balancing_converges_when_projects_form_a_chain(spark):
    rng, rows = Random(9), []
    for project in range(6):
        for resource in (f"R{project}", f"R{project + 1}"):
            base_row = {
                "proj_id": f"P{project}",
                "rsrc_id": resource,
                "user_field_130": resource,
            }
            for resource_type in ("Material", "Labor"):
                rows.append(
                    base_row
                    | {"rsrc_type": resource_type, "act_qty": str(rng.randint(5, 50))}
                )
    norms_df = create_dataframe(
        spark, NORM_SCHEMA, [(i, f"R{i}", f"R{i}", "Labor", "1") for i in range(7)]
    )
    assert_balanced(
        balance_productivity(
            create_dataframe(spark, ASSIGNMENT_SCHEMA, rows), norms_df, max_steps=40
        ).toPandas()
    )
