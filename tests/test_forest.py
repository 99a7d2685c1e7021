"""Tests for isolation forest training and scoring on synthetic data."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from outfall.operators import forest, trees
from outfall.operators.features import assemble_numeric_features
from outfall.operators.forest import ForestSettings, TooFewRowsError
from tests.builders import values
from tests.plain_forest import (
    assert_calibrated,
    reference_scores,
    rank_correlation,
    score_by_traversal,
)

INLIERS = np.random.default_rng(0).normal(size=(995, 3))
OUTLIERS = np.array([[9, 9, 9], [-9, 9, -9], [9, -9, 9], [-9, -9, -9], [12, 12, -12]])
POINTS = np.vstack([OUTLIERS, INLIERS])


def make_features_df(spark, points, **columns):
    return spark.createDataFrame(
        pa.table(
            {
                "id": range(len(points)),
                "features": np.array(points, float).tolist(),
                **columns,
            }
        )
    )


def test_injected_outliers_score_lowest(spark):
    scored_pdf = (
        forest.fit_and_score(make_features_df(spark, POINTS), ["id"])
        .orderBy("id")
        .toPandas()
    )
    assert set(scored_pdf.nsmallest(5, "anomaly_score").id) == set(range(5))
    assert scored_pdf.is_anomaly.sum() == 10
    assert_calibrated(scored_pdf)
    assert (
        rank_correlation(scored_pdf.raw_score, reference_scores(POINTS, POINTS)) > 0.9
    )


def test_vectorized_scoring_matches_tree_traversal():
    nodes = pa.concat_tables(
        trees.build_isolation_tree(POINTS[tree_id : tree_id + 100], 1, tree_id)
        for tree_id in range(7)
    )
    nodes_by_id = {
        (node["tree_id"], node["node_id"]): node for node in nodes.to_pylist()
    }
    first_three = {key: node for key, node in nodes_by_id.items() if key[0] < 3}
    expected = [
        [score_by_traversal(first_three, point), score_by_traversal(nodes_by_id, point)]
        for point in POINTS[:200]
    ]
    assert trees.PackedForest(nodes).raw_scores(POINTS[:200], [3, 7]) == pytest.approx(
        np.array(expected)
    )


def test_splits_adjacent_floating_point_values():
    points = np.array([[1.0], [np.nextafter(1.0, 2)]])
    assert {
        tuple(trees.build_isolation_tree(points, 0, tree_id)["size"].to_pylist())
        for tree_id in range(20)
    } == {(2, 1, 1)}


def test_trees_depend_on_seed_not_partitioning_or_tree_count(spark):
    features_df = make_features_df(spark, POINTS)
    nodes = forest.fit_isolation_forest(features_df, ["id"], ForestSettings(10))
    repartitioned_nodes = forest.fit_isolation_forest(
        features_df.repartition(5).sortWithinPartitions(F.desc("id")),
        ["id"],
        ForestSettings(20),
    )
    assert repartitioned_nodes.slice(0, len(nodes)) == nodes
    assert (
        forest.fit_isolation_forest(features_df, ["id"], ForestSettings(10, seed=1))
        != nodes
    )


def test_samples_are_uniform_independent_and_without_replacement(spark):
    row_count = 5_000
    settings = ForestSettings(n_estimators=400)
    features_df = spark.range(row_count).select("id", F.col("id").alias("features"))
    samples = values(
        forest.draw_samples(features_df, ["id"], F.lit(row_count), settings)
    )
    assert len(set(samples)) == len(samples)
    assert Counter(tree_id for tree_id, _ in samples) == dict.fromkeys(range(400), 256)
    # Per-row sample counts are binomial only if the trees sample uniformly and independently.
    probability = 256 / row_count
    sample_counts = np.bincount([row_id for _, row_id in samples], minlength=row_count)
    assert sample_counts.var() == pytest.approx(
        400 * probability * (1 - probability), rel=0.1
    )


def test_identical_rows_are_not_anomalies(spark):
    scored_df = forest.fit_and_score(make_features_df(spark, np.ones((300, 2))), ["id"])
    assert set(values(scored_df, "anomaly_score", "is_anomaly")) == {(0.0, 0)}
    assert values(scored_df, "raw_score") == pytest.approx([-0.5] * 300)


def test_training_requires_at_least_two_rows(spark):
    single_row_df = make_features_df(spark, [[1.0]])
    with pytest.raises(TooFewRowsError, match="at least two"):
        forest.fit_isolation_forest(single_row_df, ["id"], ForestSettings())
    assert values(
        forest.fit_and_score(single_row_df, ["id"]), "anomaly_score", "is_anomaly"
    ) == [(None, 0)]


def test_groups_are_scored_independently(spark):
    features_df = make_features_df(
        spark, POINTS, service=["large"] * 900 + [None] * 97 + ["pair"] * 2 + ["lone"]
    )
    scored_df = forest.fit_and_score_groups(
        features_df, ["id"], ["service"], slice_rows=250
    )
    for service in ("large", None, "pair", "lone"):
        in_group = F.col("service").eqNullSafe(service)
        expected_df = forest.fit_and_score(features_df.where(in_group), ["id"])
        assert values(scored_df.where(in_group), *expected_df.columns) == values(
            expected_df
        )


def test_feature_assembly_requires_numeric_columns(spark):
    with pytest.raises(ValueError, match="No numeric features"):
        assemble_numeric_features(
            spark.range(3).withColumn("name", F.lit("a")), exclude=["id"]
        )


@pytest.mark.parametrize(
    "settings",
    [
        {"n_estimators": 0},
        {"contamination": 0.6},
        {"n_estimators": 10**6},
        {"max_samples": 1},
    ],
)
def test_rejects_invalid_settings(settings):
    with pytest.raises(ValueError):
        ForestSettings(**settings)
