"""Tests for named queries that fit forests: invariants, mutual consistency and agreement with a reference forest."""

import math
from datetime import timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from outfall.operators.billing import (
    COST_COLUMN,
    COST_KEYS,
    DAILY_COST_COLUMNS,
    USAGE_COLUMN,
)
from outfall.plans import costs_sql, detection, features_sql, response_sql, traffic_sql
from tests.comparison import assert_same_rows, run_sql
from tests.plain_forest import (
    assert_calibrated,
    reference_scores,
    rank_correlation,
    score_by_traversal,
)

KEYS = list(COST_KEYS)


@pytest.fixture(scope="module", params=["medium_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def matrix(data_dir):
    return run_sql(features_sql.COST_FEATURE_MATRIX, data_dir)


@pytest.fixture(scope="module")
def scores(spark, data_dir):
    return detection.cost_anomaly_scores(spark, data_dir)


@pytest.fixture(scope="module")
def scored_features(scores, matrix):
    return scores.toPandas().merge(
        matrix.to_pandas()[[*KEYS, "features"]], on=KEYS, validate="1:1"
    )


def test_scores_cover_all_feature_rows_and_correlate_with_reference(
    scores, matrix, scored_features
):
    assert_same_rows(
        scores.select(*DAILY_COST_COLUMNS), matrix.drop_columns("features")
    )
    assert scored_features.raw_score.between(-1, 0).all()
    assert_calibrated(scored_features)
    features = scored_features.features
    assert (
        rank_correlation(
            scored_features.raw_score, reference_scores(features, features)
        )
        > 0.7
    )


def test_saved_trees_are_well_formed_and_reproduce_scores(
    spark, data_dir, scored_features
):
    saved_nodes = (
        detection.isolation_forest_training(spark, data_dir).toArrow().to_pylist()
    )
    nodes = {(node["tree_id"], node["node_id"]): node for node in saved_nodes}
    sample_size = min(256, len(scored_features))
    assert [nodes[tree_id, 1]["size"] for tree_id in range(100)] == [sample_size] * 100
    for (tree_id, node_id), node in nodes.items():
        child_sizes = [
            nodes[key]["size"]
            for key in ((tree_id, 2 * node_id), (tree_id, 2 * node_id + 1))
            if key in nodes
        ]
        assert (
            node["depth"]
            == math.floor(math.log2(node_id))
            <= math.ceil(math.log2(sample_size))
        )
        assert (
            (node["threshold"] is None)
            == (node["feature_index"] is None)
            == (not child_sizes)
        )
        assert not child_sizes or (
            len(child_sizes) == 2
            and min(child_sizes) > 0
            and sum(child_sizes) == node["size"]
        )
    sample_pdf = scored_features.head(40)
    assert [
        score_by_traversal(nodes, point) for point in sample_pdf.features
    ] == pytest.approx(list(sample_pdf.raw_score))


def test_summary_matches_scoring_run(spark, data_dir, scored_features):
    assert detection.detection_run_summary(spark, data_dir).first().asDict() == {
        "training_status": "success",
        "row_count": len(scored_features),
        "skipped_count": len(run_sql(costs_sql.DAILY_EGRESS_COSTS, data_dir))
        - len(scored_features),
        "num_features": len(scored_features.features[0]),
        "anomaly_count": scored_features.is_anomaly.sum(),
        "score_offset": pytest.approx(np.quantile(scored_features.raw_score, 0.01)),
    }


def test_parameter_sweep_is_consistent_with_default_model(
    spark, data_dir, scored_features
):
    sweep_pdf = (
        detection.forest_parameter_sweep(spark, data_dir)
        .orderBy("n_estimators", "contamination_permille")
        .toPandas()
    )
    raw_scores = scored_features.raw_score
    flagged_count = scored_features.is_anomaly.sum()
    assert list(sweep_pdf.n_estimators) == [50] * 3 + [100] * 3 + [200] * 3
    assert set(sweep_pdf.row_count) == {len(raw_scores)}
    assert (
        sweep_pdf.shared_with_default
        <= np.minimum(sweep_pdf.anomaly_count, flagged_count)
    ).all()
    for _, group_pdf in sweep_pdf.groupby("n_estimators"):
        assert all(
            group_pdf[name].is_monotonic_increasing for name in group_pdf.columns
        )
    for row in sweep_pdf[sweep_pdf.n_estimators == 100].itertuples():
        assert row.score_offset == pytest.approx(
            np.quantile(raw_scores, row.contamination_permille / 1000)
        )
        assert row.anomaly_count == (raw_scores < row.score_offset).sum()
        assert row.shared_with_default == min(row.anomaly_count, flagged_count)


def test_chain_alerts_on_flagged_rows_with_context(spark, data_dir, scores):
    events_df = detection.billing_to_alerts(spark, data_dir)
    flagged_df = scores.where("is_anomaly = 1").select(
        *KEYS, F.col(COST_COLUMN).alias("cost_impact"), "anomaly_score"
    )
    assert_same_rows(events_df.select(flagged_df.columns), flagged_df)
    changes, calls = (
        run_sql(sql, data_dir).to_pandas()
        for sql in (response_sql.CONFIG_CHANGES, response_sql.API_CALLS)
    )
    events = events_df.toArrow().to_pylist()
    assert len({event["event_id"] for event in events}) == len(events) > 0
    for event in events:
        resource_id = event["resource_id"]
        midnight = pd.Timestamp(event["usage_date"])
        is_prior = (changes.resource_id == resource_id) & (
            changes.capture_time <= midnight
        )
        name_matches = calls.resource_name == (resource_id or "").rpartition("/")[2]
        is_recent = (
            name_matches
            & (calls.resource_name != "")
            & calls.call_time.between(midnight - timedelta(days=1), midnight)
        )
        assert (event["change_count"], event["call_count"]) == (
            min(5, is_prior.sum()) if resource_id else 0,
            min(5, is_recent.sum()),
        )
        assert event["event_time"] == midnight.tz_localize("UTC")
        assert event["event_resource_id"] == (
            "unknown" if resource_id is None else resource_id
        )
        assert (event["anomaly_type"], event["route"]) == (
            "EgressCostSpike",
            "manual_review",
        )
        assert event["subject"] == "Egress Anomaly: Manual Review Required"


def test_fits_separate_forest_per_service(spark, data_dir, matrix):
    scored_df = detection.per_service_anomaly_scores(spark, data_dir)
    assert_same_rows(
        scored_df.select(*DAILY_COST_COLUMNS), matrix.drop_columns("features")
    )
    for _, service_pdf in scored_df.toPandas().groupby("service_code", dropna=False):
        points = service_pdf[[COST_COLUMN, USAGE_COLUMN]].to_numpy()
        if len(service_pdf) == 1:
            assert (
                service_pdf.anomaly_score.isna().all()
                and not service_pdf.is_anomaly.any()
            )
        else:
            assert_calibrated(service_pdf)
        if len(service_pdf) >= 200:
            assert (
                rank_correlation(
                    service_pdf.anomaly_score, reference_scores(points, points)
                )
                > 0.7
            )


def test_scores_hourly_traffic_per_interface(spark, data_dir):
    scored_df = detection.traffic_anomaly_scores(spark, data_dir)
    hourly_traffic = run_sql(traffic_sql.INTERFACE_HOURS, data_dir)
    assert_same_rows(scored_df.select(hourly_traffic.column_names), hourly_traffic)
    scored_df = scored_df.toPandas()
    points = scored_df[hourly_traffic.column_names[2:]].to_numpy()
    assert_calibrated(scored_df)
    assert (
        rank_correlation(scored_df.anomaly_score, reference_scores(points, points))
        > 0.7
    )


def with_reference_scores(scored_pdf: pd.DataFrame, matrix, days: int) -> pd.DataFrame:
    """Add ``plain`` scores from a reference forest fit on earlier rows. ``scored_pdf`` must be the last ``days`` days."""
    rows = matrix.to_pandas()
    is_recent = rows.usage_date > rows.usage_date.max() - timedelta(days=days)
    assert len(scored_pdf) == is_recent.sum()
    assert (scored_pdf.is_anomaly == (scored_pdf.anomaly_score < 0)).all()
    # An isolation forest is scale-invariant and never splits on a category absent from its training data.
    recent_pdf = rows[is_recent].assign(
        plain=reference_scores(rows[~is_recent].features, rows[is_recent].features)
    )
    merged_pdf = scored_pdf.merge(
        recent_pdf, on=KEYS, suffixes=("_scored", ""), validate="1:1"
    )
    assert len(merged_pdf) == len(scored_pdf)
    return merged_pdf


def test_detector_scores_only_latest_day(spark, data_dir, matrix):
    latest_pdf = with_reference_scores(
        detection.latest_batch_detection(spark, data_dir).toPandas(), matrix, 1
    )
    assert (latest_pdf.cost_impact == latest_pdf[COST_COLUMN]).all()
    assert (
        latest_pdf.event_resource_id == latest_pdf.resource_id.fillna("unknown")
    ).all()
    assert list(latest_pdf.anomaly_type) == [
        "EgressCostSpike" if flagged else None for flagged in latest_pdf.is_anomaly
    ]
    assert (
        len(latest_pdf) < 50
        or rank_correlation(latest_pdf.anomaly_score, latest_pdf.plain) > 0.5
    )


def test_explained_spikes_match_flagged_rows(spark, data_dir, scores):
    spikes_df = detection.spikes_to_analysis(spark, data_dir)
    assert_same_rows(
        spikes_df.select(*KEYS, "anomaly_score"),
        scores.where("is_anomaly = 1").select(*KEYS, "anomaly_score"),
    )
    for row in spikes_df.collect():
        assert row.route == "analyze" and row.account_id
        assert row.prompt.endswith(f"{row.context_text}\n{row.snippet_text}")
