"""Cost and traffic anomaly detection with isolation forests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from outfall.jobs import detection as jobs
from outfall.jobs.training import store_features, train_model
from outfall.operators import detection, forest
from outfall.operators.billing import COST_KEYS
from outfall.operators.detection import CostModel
from outfall.operators.features import (
    filter_feature_rows,
    assemble_numeric_features,
    split_recent,
)
from outfall.operators.preprocessing import Preprocessor
from outfall.operators.traffic_reports import aggregate_by_interface_hour
from outfall.plans.inputs import (
    compute_daily_costs,
    load_egress_traffic,
    build_feature_table,
    prepare_model_input,
)
from outfall.sources import stores
from outfall.sources.readers import table_path
from outfall.workspace import new_temp_path


def isolation_forest_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the training job on the feature table and return the saved model's tree nodes."""
    features_path = new_temp_path(spark, "features")
    model_path = new_temp_path(spark, "model")
    build_feature_table(spark, data_dir, features_path)
    train_model(spark, features_path, model_path)
    return detection.read_latest_model_nodes(spark, model_path)


def cost_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every resource-day with a saved model and flag the most anomalous 1%."""
    work_dir = new_temp_path(spark, "scoring")
    input_df = prepare_model_input(spark, data_dir)
    scores_table = stores.SCORES.at(spark, f"{work_dir}/scores")
    scores_table.write(detection.fit_save_and_score(input_df, f"{work_dir}/model"))
    return scores_table.read()


def latest_batch_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the latest day with the scheduled detector, using a model trained on the preceding days."""
    work_dir = new_temp_path(spark, "detector")
    input_df = prepare_model_input(spark, data_dir)
    model_path = f"{work_dir}/model"
    features_path = f"{work_dir}/features"
    train_df, _ = split_recent(input_df, days=1)
    if not train_df.isEmpty():
        with jobs.critical_alert_on_failure(
            spark, f"{work_dir}/outbox", jobs.DETECTOR_NAME
        ):
            model = CostModel.fit(train_df)
        model.save(spark, model_path)
        store_features(input_df, model.preprocessor, features_path)
    scored_df = jobs.detect_latest_batch(
        spark, model_path, features_path, f"{work_dir}/events", f"{work_dir}/outbox"
    )
    return detection.with_event_fields(scored_df).select(
        *COST_KEYS,
        "event_resource_id",
        "cost_impact",
        "event_time",
        "anomaly_score",
        "is_anomaly",
        "anomaly_type",
    )


def billing_to_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the detection pipeline and return routed anomaly events with their config change and API call counts."""
    source_paths = (
        table_path(data_dir, name)
        for name in ("billing_line_items", "config_history", "audit_events")
    )
    return jobs.run_detection_chain(
        spark, *source_paths, new_temp_path(spark, "chain")
    ).select(
        *(F.col("details")[name].alias(name) for name in COST_KEYS),
        "anomaly_type",
        "route",
        "subject",
        F.col("resource_id").alias("event_resource_id"),
        "cost_impact",
        "event_time",
        F.zeroifnull(F.array_size("changes")).alias("change_count"),
        F.zeroifnull(F.array_size("calls")).alias("call_count"),
        "event_id",
        "anomaly_score",
    )


def spikes_to_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each detected cost spike with its account, evidence and generated root-cause prompt."""
    table_names = (
        "billing_line_items",
        "config_history",
        "audit_events",
        "flow_logs",
        "raw_log_files",
    )
    spikes_df = jobs.explain_spikes(
        spark,
        *(table_path(data_dir, name) for name in table_names),
        new_temp_path(spark, "spikes"),
    )
    return spikes_df.select(
        *(F.col("details")[name].alias(name) for name in COST_KEYS),
        *(
            "event_id",
            "route",
            "account_id",
            "cost_impact",
            "anomaly_score",
            "context_text",
            "snippet_text",
            "prompt",
        ),
    )


def detection_run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize a training and scoring run in one row: rows used and skipped, features, threshold and anomalies."""
    return detection.run_summary(compute_daily_costs(spark, data_dir))


def forest_parameter_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sweep tree count and contamination, reporting flagged row counts and agreement with the default model."""
    input_df = prepare_model_input(spark, data_dir)
    return forest.sweep_parameters(
        Preprocessor.fit(input_df).transform(input_df), COST_KEYS
    )


def per_service_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score cost and usage with one forest per service, so large services do not mask spikes in small ones."""
    features_df = assemble_numeric_features(
        filter_feature_rows(compute_daily_costs(spark, data_dir))
    )
    return forest.fit_and_score_groups(
        features_df, COST_KEYS, by=["service_code"]
    ).drop("raw_score")


def traffic_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score hourly egress traffic per interface to detect spikes before they appear in billing data."""
    features_df = assemble_numeric_features(
        aggregate_by_interface_hour(load_egress_traffic(spark, data_dir))
    )
    return forest.fit_and_score(
        features_df, ["network_interface_id", "hour_start"]
    ).drop("raw_score")
