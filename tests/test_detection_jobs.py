"""Tests for the output, error handling and idempotency of the feature, training and detection jobs."""

import json
from dataclasses import replace
from datetime import date

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from outfall.jobs import detection, response, training
from outfall.jobs.aggregation import with_processing_time
from outfall.operators.billing import daily_egress_costs
from outfall.operators.detection import CostModel, detect_anomalies, run_summary
from outfall.operators.forest import ForestSettings
from outfall.operators.preprocessing import Preprocessor
from outfall.sources import stores
from outfall.sources.columns import MissingColumnsError
from outfall.sources.readers import NoInputError, table_path
from outfall.sources.versions import new_version
from outfall.streaming.monitors import start_anomaly_scoring
from tests.builders import (
    api_call,
    config_change,
    list_data_files,
    create_data_folder,
    make_dataframe,
    line,
    values,
)
from tests.comparison import assert_same_rows
from tests.restarts import remove_last_commit

SETTINGS = ForestSettings(n_estimators=30, contamination=0.005)
SPIKE = line("2025-01-03 00:00:00", "900", amount="900000", resource="x/spike")
LINES = [
    SPIKE,
    *(
        line(f"2025-01-0{1 + n % 3} 00:00:00", f"1.{n:03}", resource=f"i-{n}")
        for n in range(150)
    ),
]


def run_chain(spark, base_dir, retrain=False):
    sources = (
        table_path(base_dir / "raw", name)
        for name in ("billing_line_items", "config_history", "audit_events")
    )
    return detection.run_detection_chain(
        spark, *sources, str(base_dir), settings=SETTINGS, retrain=retrain
    )


@pytest.fixture(scope="module")
def chain(spark, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("chain")
    create_data_folder(
        base_dir / "raw",
        billing_line_items=LINES,
        config_history=[
            config_change(1, "2024-01-01", "x/spike"),
            config_change(2, "2025-01-03 00:00:01", "x/spike"),
        ],
        audit_events=[api_call(7, "2025-01-02 12:00", "spike")],
    )
    run_chain(spark, base_dir)
    return base_dir


def make_daily_costs_df(spark, lines):
    return daily_egress_costs(make_dataframe(spark, "billing_line_items", lines))


def test_chain_reruns_do_not_duplicate_events_or_alerts(spark, chain):
    run_chain(spark, chain)
    assert not list(chain.glob("*/version=2"))
    run_chain(spark, chain, retrain=True)
    events_df = spark.read.parquet(str(chain / "events"))
    actual = values(
        events_df,
        "details.daily_egress_cost_usd",
        "route",
        "changes.change_id",
        "calls.audit_id",
    )
    assert actual == [(900.0, "manual_review", [1], [7])]
    (message,) = values(spark.read.parquet(str(chain / "outbox")), "message")
    assert "Resource ID: x/spike, Cost Impact: 900.00" in message
    steps = ("daily_costs", "features/version=2", "scores/version=2")
    assert [spark.read.parquet(str(chain / step)).count() for step in steps] == [
        151
    ] * 3


def test_triage_of_detector_events_produces_same_alerts(spark, chain, tmp_path):
    security_groups_path = table_path(chain / "raw", "security_groups")
    output_dirs = (str(tmp_path / name) for name in ("actions", "queue", "outbox"))
    response.run_triage(
        spark, str(chain / "events"), security_groups_path, *output_dirs
    )
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "outbox")),
        spark.read.parquet(str(chain / "outbox")),
    )


def test_training_writes_metrics(chain):
    metrics = json.loads((chain / "model" / "metrics.json").read_text())
    assert (
        metrics["training_status"],
        metrics["num_features"],
        metrics["n_estimators"],
    ) == ("success", 9, 30)


def test_saved_model_scores_match_in_memory_model(spark, chain):
    stored_df = stores.SCORES.at(spark, str(chain / "scores" / "version=1")).read()
    assert values(stored_df) == values(
        detect_anomalies(make_daily_costs_df(spark, LINES[::-1]), SETTINGS)
    )


def test_loads_latest_complete_model_version(spark, chain, tmp_path):
    model = CostModel.load(spark, str(chain / "model"))
    for offset in (-0.1, -0.2, -0.3):
        replace(model, offset=offset).save(spark, str(tmp_path))
    (tmp_path / "version=3" / "_version.json").unlink()
    assert CostModel.load(spark, str(tmp_path)).offset == -0.2


def test_preprocessor_round_trips_and_ignores_unseen_categories(spark, tmp_path):
    fitted = Preprocessor.fit(
        make_daily_costs_df(
            spark,
            [
                line("2024-10-01 00:00:00", "1", region=None),
                line("2025-02-04 00:00:00", "3"),
            ],
        )
    )
    fitted.save(spark, str(tmp_path / "saved"))
    assert Preprocessor.load(spark, str(tmp_path / "saved")) == fitted
    assert (fitted.categories["month"], fitted.categories["region"]) == (
        ("2", "10"),
        ("us-east-1", None),
    )
    features_df = fitted.transform(
        make_daily_costs_df(
            spark, [line("2025-10-01 00:00:00", "3", service=None, region=None)]
        )
    )
    assert features_df.select("features", fitted.unseen_count()).first() == (
        [1, 0, 0, 0, 1, 1, 0, 0, 1],
        2,
    )


def test_new_days_extend_feature_table_without_refitting(spark, tmp_path):
    costs_table = stores.DAILY_COSTS.at(spark, str(tmp_path / "costs"))
    features_dir = str(tmp_path / "features")
    costs_table.write(
        with_processing_time(
            make_daily_costs_df(spark, [line(cost="1"), line(cost="3", resource="i-2")])
        )
    )
    training.build_features(spark, costs_table.path, features_dir)
    existing_files = list_data_files(features_dir)
    costs_table.write(
        with_processing_time(
            make_daily_costs_df(spark, [line("2025-01-08 00:00:00", "10")])
        )
    )
    extended_table = training.extend_features(
        spark, costs_table.path, features_dir, date(2025, 1, 8)
    )
    assert values(extended_table.read(), "features")[-1] == [8, 0, 1, 1, 1, 0, 1]
    assert existing_files < list_data_files(features_dir)


def test_too_many_categories_raises_instead_of_truncating(spark):
    with pytest.raises(ValueError, match="More than 5 categories"):
        Preprocessor.fit(make_daily_costs_df(spark, LINES), max_categories=5)
    assert (
        Preprocessor.fit(make_daily_costs_df(spark, [line()]), max_categories=5).width
        == 7
    )


def test_preprocessor_uses_unit_scale_for_empty_or_constant_input(spark):
    costs_df = make_daily_costs_df(
        spark, [line(cost="3"), line(cost="3", resource="i-2")]
    )
    assert Preprocessor.fit(costs_df).scaling["daily_egress_cost_usd"] == (3, 1)
    empty_preprocessor = Preprocessor.fit(costs_df.limit(0))
    assert list(empty_preprocessor.scaling.values()) == [(0, 1), (0, 1)]
    assert not any(empty_preprocessor.categories.values())


def test_jobs_raise_clear_errors_on_missing_or_invalid_input(spark, tmp_path):
    source = str(tmp_path)
    target = str(tmp_path / "target")
    for job, message in [
        (training.build_features, "No input files"),
        (training.train_model, "No stored features"),
    ]:
        with pytest.raises(NoInputError, match=message):
            job(spark, source, target)
    with pytest.raises(NoInputError, match="No saved model"):
        CostModel.load(spark, source)
    with new_version(spark, source) as version_dir:
        pq.write_table(
            pa.table({"resource_id": ["i-1"]}), f"{version_dir}/rows.parquet"
        )
    with pytest.raises(MissingColumnsError, match="features"):
        training.train_model(spark, source, target)


@pytest.mark.parametrize(
    ("lines", "counts"),
    [([line("soon")], (0, 1, 0)), ([line(), line(cost="", resource="b")], (1, 1, 7))],
)
def test_summary_reports_too_few_rows_status(spark, lines, counts):
    assert values(run_summary(make_daily_costs_df(spark, lines))) == [
        ("too_few_rows", *counts, 0, None)
    ]


def test_records_are_scored_by_column_name(spark, chain, tmp_path):
    (tmp_path / "in.csv").write_text(
        "note,daily_egress_usage_amount,daily_egress_cost_usd\nbig,900000,900\nblank,,1\n"
    )
    detection.score_record_files(
        spark,
        str(chain / "model"),
        str(tmp_path / "in.csv"),
        str(tmp_path / "out"),
        "csv",
        "json",
    )
    (output_file,) = (tmp_path / "out").glob("part-*")
    outlier, incomplete = map(json.loads, output_file.read_text().splitlines())
    assert list(outlier) == [
        "note",
        "daily_egress_usage_amount",
        "daily_egress_cost_usd",
        "anomaly_score",
        "is_anomaly",
    ]
    assert (
        outlier["is_anomaly"],
        incomplete["is_anomaly"],
        incomplete["anomaly_score"],
    ) == (1, 0, None)


def test_rejects_unsupported_formats_and_missing_amount_column(spark, chain, tmp_path):
    (tmp_path / "in.json").write_text('[{"daily_egress_cost_usd": 1}]')
    paths = (str(chain / "model"), str(tmp_path / "in.json"), str(tmp_path / "out"))
    for formats in (["xml"], ["json", "parquet"]):
        with pytest.raises(ValueError, match="Unsupported record format"):
            detection.score_record_files(spark, *paths, *formats)
    with pytest.raises(MissingColumnsError, match="daily_egress_usage_amount"):
        detection.score_record_files(spark, *paths, "json")


def test_detector_emits_latest_batch_events_once(spark, chain, tmp_path):
    paths = [
        str(path)
        for path in (
            chain / "model",
            chain / "features",
            tmp_path / "events",
            tmp_path / "outbox",
        )
    ]
    for _ in range(2):
        scored_df = detection.detect_latest_batch(spark, *paths)
    assert values(scored_df, "usage_date") == [date(2025, 1, 3)] * 51
    assert values(
        spark.read.parquet(paths[2]), "anomaly_type", "details.resource_id"
    ) == [("EgressCostSpike", "x/spike")]


def test_detector_is_noop_without_batches_and_alerts_on_failure(spark, chain, tmp_path):
    missing_dir, events_dir, outbox_dir = (
        str(tmp_path / name) for name in ("missing", "events", "outbox")
    )
    with pytest.raises(ValueError, match="model, events"):
        detection.detect_latest_batch(spark, "", missing_dir, None, outbox_dir)
    assert detection.detect_latest_batch(
        spark, missing_dir, missing_dir, events_dir, outbox_dir
    ).isEmpty()
    with pytest.raises(NoInputError):
        detection.detect_latest_batch(
            spark, missing_dir, str(chain / "features"), events_dir, outbox_dir
        )
    ((subject, message),) = values(spark.read.parquet(outbox_dir), "subject", "message")
    assert subject.startswith("CRITICAL") and "No saved model" in message


def test_streaming_scores_match_batch_scores_after_replay(spark, chain, tmp_path):
    batch_df = stores.SCORES.at(spark, str(chain / "scores" / "version=1")).read()
    source, scores, events, checkpoint = (
        str(tmp_path / name) for name in ("inbox", "scores", "events", "checkpoint")
    )

    def run_stream():
        start_anomaly_scoring(
            spark, str(chain / "model"), source, scores, events, checkpoint
        ).awaitTermination()

    for is_latest_day in (False, True):
        input_df = batch_df.filter(
            (F.col("usage_date") == "2025-01-03") == is_latest_day
        )
        input_df.select(*stores.DAILY_COST_TYPES).write.mode("append").parquet(source)
        run_stream()
    remove_last_commit(checkpoint)
    run_stream()
    assert_same_rows(stores.SCORES.at(spark, scores).read(), batch_df)
    assert values(spark.read.parquet(events), "resource_id") == ["x/spike"]


def test_feature_job_enforces_max_categories(spark, chain, tmp_path):
    with pytest.raises(ValueError, match="More than 3 categories"):
        training.build_features(
            spark, str(chain / "daily_costs"), str(tmp_path), max_categories=3
        )
