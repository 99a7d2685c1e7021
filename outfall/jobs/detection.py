"""Jobs that score daily costs with a saved model and emit events for the detected anomalies."""

import logging
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from outfall.functions.times import DateRange, start_timestamp
from outfall.jobs.aggregation import build_daily_costs
from outfall.jobs.analysis import load_template, with_log_snippets
from outfall.jobs.training import (
    build_features,
    extend_features,
    get_latest_feature_table,
    train_model,
    read_feature_rows,
)
from outfall.operators import alerts, context, triage
from outfall.operators.billing import (
    COST_COLUMN,
    COST_KEYS,
    USAGE_COLUMN,
    with_primary_account,
)
from outfall.operators.detection import COST_SPIKE, CostModel, anomaly_events
from outfall.operators.forest import ForestSettings
from outfall.sources import records, stores
from outfall.sources.columns import require_columns
from outfall.sources.readers import NoInputError, read_billing, read_input
from outfall.sources.schemas import ACCOUNT_COST_COLUMNS, AUDIT_EVENTS, CONFIG_HISTORY
from outfall.sources.tables import StoredTable, empty_dataframe
from outfall.sources.versions import find_latest_version, new_version
from outfall.workspace import materialize

logger = logging.getLogger(__name__)

DETECTOR_NAME = "Egress Anomaly Detector"


def score_features(
    spark: SparkSession, model: str, features: str, target: str
) -> StoredTable:
    """Score all stored feature rows with the saved model and write a new version of the score table."""
    scored = CostModel.load(spark, model).score(
        get_latest_feature_table(spark, features).read()
    )
    with new_version(spark, target) as folder:
        table = stores.SCORES.at(spark, folder)
        table.write(scored, clustered=True)
    return table


def score_record_files(
    spark: SparkSession,
    model: str,
    source: str,
    target: str,
    input_format: str,
    output_format: str | None = None,
    schema: str | None = None,
) -> None:
    """Score raw daily cost records in JSON or CSV and write them with their score and anomaly flag.

    Cost and usage columns are required. Missing key columns are treated as null, and extra columns
    pass through. Providing a ``schema`` for JSON input avoids the schema inference scan.
    """
    output_format = records.resolve_record_format(output_format or input_format)
    costs = records.read_records(
        spark, source, input_format, stores.DAILY_COST_TYPES, schema
    )
    require_columns(costs.columns, (COST_COLUMN, USAGE_COLUMN), "records")
    missing_keys = {
        name: F.lit(None).cast(stores.DAILY_COST_TYPES[name])
        for name in COST_KEYS
        if name not in costs.columns
    }
    scored = CostModel.load(spark, model).score(costs.withColumns(missing_keys))
    records.write_records(
        scored.drop("raw_score", *missing_keys), target, output_format
    )


@contextmanager
def critical_alert_on_failure(
    spark: SparkSession, outbox: str, job: str
) -> Iterator[None]:
    """Write an alert to the outbox and re-raise on error, so a failed run is not mistaken for one with no anomalies."""
    try:
        yield
    except Exception as error:
        failure = spark.range(1, numPartitions=1).select(
            F.lit(uuid.uuid4().hex).alias("run_id"),
            F.current_timestamp().alias("failed_at"),
            F.lit(triage.MANUAL_REVIEW).alias("route"),
            F.lit("failed").alias("outcome"),
            F.lit(f"CRITICAL: {job} Failed").alias("subject"),
            F.lit(f"{type(error).__name__}: {error}").alias("message"),
        )
        alert = alerts.build_outbox_rows(
            alerts.with_origin(failure, "run", "run_id", "failed_at")
        )
        stores.OUTBOX.at(spark, outbox).write(alert, mode="append")
        raise


def read_latest_feature_batch(spark: SparkSession, features: str) -> DataFrame | None:
    """Return the latest feature batch, or None if there is none. Only that batch's partition is read."""
    try:
        table = get_latest_feature_table(spark, features)
    except NoInputError:
        return None
    partitions = table.partitions()
    return table.read(partitions[-1:]) if partitions else None


def detect_latest_batch(
    spark: SparkSession,
    model: str,
    features: str,
    events: str,
    outbox: str,
    anomaly_type: str = COST_SPIKE,
) -> DataFrame:
    """Score the latest feature batch and emit an event for each anomaly. Intended to run on a schedule.

    This is a no-op if no batch exists. The event table feeds triage, which routes events by
    ``anomaly_type``. Returns the scored rows.
    """
    locations = {
        "model": model,
        "features": features,
        "events": events,
        "outbox": outbox,
    }
    if missing := [name for name, location in locations.items() if not location]:
        raise ValueError(f"The detector needs a location for: {', '.join(missing)}")
    with critical_alert_on_failure(spark, outbox, DETECTOR_NAME):
        latest_batch = read_latest_feature_batch(spark, features)
        if latest_batch is None:
            logger.warning(
                "There is no feature batch in %s, so nothing is scored.", features
            )
            return empty_dataframe(spark, stores.SCORES.columns)
        scored = materialize(
            CostModel.load(spark, model).score(latest_batch.drop("features"))
        )
        stores.ANOMALY_EVENTS.at(spark, events).append_new(
            anomaly_events(scored, anomaly_type)
        )
        return scored


def raise_alerts(
    scored: DataFrame, history: DataFrame, audit: DataFrame, events: str, outbox: str
) -> DataFrame:
    """Write a routed event and an alert per flagged row, enriching events with recent config changes and API calls.

    Returns the events with the ``subject`` and ``message`` of their alerts.
    """
    spark = scored.sparkSession
    anomalies = materialize(anomaly_events(scored))
    # Look up context by the original resource ID, because the event replaces a null ID with a placeholder.
    event_keys = anomalies.select("event_id", "details.resource_id", "event_time")
    changes = context.with_recent_changes(event_keys, history)
    calls = context.with_recent_calls(event_keys, audit)
    messages = triage.build_alert_messages(
        anomalies.withColumn("details", F.to_json("details"))
    )
    routed = materialize(
        anomalies.join(changes.select("event_id", "changes"), "event_id")
        .join(calls.select("event_id", "calls"), "event_id")
        .join(messages.select("event_id", "route", "subject", "message"), "event_id")
    )
    stores.ROUTED_ANOMALIES.at(spark, events).append_new(routed)
    notifications = alerts.with_origin(
        routed, "triage", "event_id", "event_time"
    ).withColumn("outcome", F.lit("notified"))
    stores.OUTBOX.at(spark, outbox).append_new(alerts.build_outbox_rows(notifications))
    return routed


def _score_billing(
    spark: SparkSession,
    billing: str,
    folder: str,
    run_time: datetime | None,
    settings: ForestSettings,
    dates: DateRange,
    retrain: bool,
) -> DataFrame:
    """Refresh the daily costs, features and scores in ``folder`` for ``dates``, and return those scores.

    With a saved model, only those dates are read and written. Training builds new versions from all stored dates.
    """
    daily_costs, features, model, scores = (
        f"{folder}/{step}" for step in ("daily_costs", "features", "model", "scores")
    )
    build_daily_costs(spark, billing, daily_costs, run_time, dates=dates)
    retrain = retrain or not find_latest_version(spark, model)
    if retrain or not find_latest_version(spark, features):
        build_features(spark, daily_costs, features)
    else:
        extend_features(spark, daily_costs, features, dates.first_date, dates.last_date)
    if retrain:
        train_model(spark, features, model, settings)
    if retrain or not (version := find_latest_version(spark, scores)):
        return (
            score_features(spark, model, features, scores)
            .read()
            .filter(dates.holds(F.col("usage_date")))
        )
    scored = materialize(
        CostModel.load(spark, model).score(read_feature_rows(spark, daily_costs, dates))
    )
    stores.SCORES.at(spark, version.folder).write(scored, clustered=True)
    return scored


def run_detection_chain(
    spark: SparkSession,
    billing: str,
    config_history: str,
    audit_events: str,
    folder: str,
    run_time: datetime | None = None,
    settings: ForestSettings = ForestSettings(),
    dates: DateRange = DateRange(),
    retrain: bool = False,
) -> DataFrame:
    """Run the pipeline from raw billing line items to alerts, writing each step's output to a subfolder.

    The first run trains a model, which is reused unless ``retrain`` is set. For scheduled runs, pass only new dates.
    Every step is deterministic, and events and alerts are deduplicated by ID,
    so an interrupted run can be resumed by rerunning the pipeline.
    """
    history = read_input(spark, config_history, CONFIG_HISTORY)
    audit = read_input(spark, audit_events, AUDIT_EVENTS)
    scored = _score_billing(spark, billing, folder, run_time, settings, dates, retrain)
    return raise_alerts(scored, history, audit, f"{folder}/events", f"{folder}/outbox")


def explain_spikes(
    spark: SparkSession,
    billing: str,
    config_history: str,
    audit_events: str,
    flow_logs: str,
    log_files: str,
    folder: str,
    routes: dict[str, str] | None = None,
    template: str = "with_logs",
    settings: ForestSettings = ForestSettings(),
    dates: DateRange = DateRange(),
    retrain: bool = False,
) -> DataFrame:
    """Detect cost spikes in raw billing line items and build root-cause analysis prompts for them.

    Detection is the same as in :func:`run_detection_chain`. Each spike is written to ``spikes`` with its highest-cost
    account, its context as of the end of the day, and that day's largest transfers. ``routes`` maps anomaly types to
    routes and sends spikes to analysis by default. Those spikes get a prompt in ``prompts`` for the narrative job;
    unrouted types get a manual-review alert in ``outbox``. Returns the spikes with a nullable ``prompt`` column.
    """
    template_text = load_template(spark, template)
    line_items = read_billing(
        spark,
        billing,
        ACCOUNT_COST_COLUMNS,
        dates.from_earlier(context.COST_LOOKBACK_DAYS),
    )
    history = read_input(spark, config_history, CONFIG_HISTORY)
    audit = read_input(spark, audit_events, AUDIT_EVENTS)
    anomalies = anomaly_events(
        _score_billing(spark, billing, folder, None, settings, dates, retrain)
    )
    events = materialize(
        triage.route_anomalies(
            anomalies, {COST_SPIKE: triage.ANALYZE} if routes is None else routes
        )
    )

    # Look up context by the original resource ID, because the event replaces a null ID with a placeholder.
    end_of_day = F.timestamp_micros(
        F.unix_micros(start_timestamp(F.date_add("usage_date", 1))) - 1
    ).alias("event_time")
    spike_costs = with_primary_account(
        events.select("event_id", "details.*"), line_items
    )
    event_keys = materialize(
        spike_costs.select("event_id", "account_id", "resource_id", end_of_day)
    )
    snippets = with_log_snippets(event_keys, flow_logs, log_files, seconds=None).select(
        "event_id", "snippet_text"
    )
    event_context = context.with_context_text(
        event_keys, history, audit, line_items
    ).drop("resource_id", "event_time")
    spikes = materialize(
        events.join(event_context, "event_id").join(snippets, "event_id")
    )

    rendered = spikes.withColumns(
        {
            "scored_row": F.col("details"),
            "details": F.to_json("details", {"ignoreNullFields": "false"}),
        }
    )
    rendered = rendered.withColumn(
        "prompt",
        F.when(
            F.col("route") == triage.ANALYZE,
            alerts.render_event_template(template_text),
        ),
    )
    unrouted = rendered.filter(F.col("route") == triage.MANUAL_REVIEW).select(
        "*", F.inline(F.array(alerts.MANUAL_REVIEW.render()))
    )
    notifications = alerts.with_origin(
        unrouted, "triage", "event_id", "event_time"
    ).withColumn("outcome", F.lit("notified"))
    stores.EXPLAINED_ANOMALIES.at(spark, f"{folder}/spikes").append_new(spikes)
    stores.PROMPTS.at(spark, f"{folder}/prompts").append_new(
        rendered.filter("prompt IS NOT NULL")
    )
    stores.OUTBOX.at(spark, f"{folder}/outbox").append_new(
        alerts.build_outbox_rows(notifications)
    )
    return rendered.drop("details").withColumnRenamed("scored_row", "details")
