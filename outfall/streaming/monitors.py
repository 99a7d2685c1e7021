"""Streaming cost and traffic monitors that emit notifications and anomaly events."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from outfall.functions.amounts import two_decimals
from outfall.functions.text import fill_template
from outfall.functions.times import start_timestamp
from outfall.operators import alarms, alerts
from outfall.operators.alarms import ALARM_KEYS, AlarmRule
from outfall.operators.detection import CostModel, anomaly_events
from outfall.operators.features import filter_feature_rows
from outfall.operators.joins import lookup_join
from outfall.operators.traffic_reports import (
    merge_destination_observations,
    to_destination_observations,
)
from outfall.sources import stores
from outfall.sources.schemas import ACCOUNT_COST_COLUMNS, BILLING, FLOW_LOGS
from outfall.sources.tables import BatchId
from outfall.streaming.runtime import file_stream, for_each_batch
from outfall.workspace import materialize

_ALARM_SUBJECT = "{state}: daily egress cost of account {account_id} on {usage_date}"
_ALARM_MESSAGE = "The blended cost of {usage_date} stands at {cost} USD, against a threshold of {threshold} USD."


def start_cost_alarm(
    spark: SparkSession,
    source: str,
    target: str,
    notices: str,
    outbox: str,
    checkpoint: str,
    interval: str | None = None,
    rule: AlarmRule = AlarmRule(),
) -> StreamingQuery:
    """Maintain each account's daily alarm state, emitting a notification and an alert when a delivery changes it.

    A late line item can change a past day's state, and therefore whether a later day is a transition. The accounts in
    a batch are re-evaluated from its earliest date onward, seeded with their prior transitions, and the changed days
    are upserted. Deliveries are evaluated one at a time, regardless of batch boundaries.
    """

    def update_alarm_states(batch_df: DataFrame, batch: BatchId) -> None:
        session = batch_df.sparkSession
        state_table = stores.ALARM_STATES.at(batch_df.sparkSession, target)
        if batch.is_among(state_table.recover()):
            return
        accounts_df = materialize(
            batch_df.groupBy("account_id").agg(
                F.min(F.unix_date("usage_date")).alias("earliest")
            )
        )
        earliest_date = F.date_from_unix_date(
            F.lit(accounts_df.agg(F.min("earliest")).first()[0])
        )
        states_df = state_table.read()
        is_recent = F.col("usage_date") >= earliest_date
        history_df = states_df.filter(is_recent).union(
            states_df.filter(~is_recent & F.col("is_transition"))
        )
        revisions_df = materialize(
            alarms.revisions(
                lookup_join(history_df, accounts_df, ["account_id"], "left_semi"),
                batch_df,
                rule,
            )
        )
        # Write the states last, so a batch replayed before they are committed computes the same changes.
        stores.ALARM_NOTIFICATIONS.at(session, notices).append(
            alarms.notices(revisions_df), batch
        )
        stores.OUTBOX.at(session, outbox).append_new(
            _build_alarm_alerts(alarms.notices(revisions_df), rule, batch)
        )
        state_table.upsert(revisions_df.filter("is_final"), batch)

    costs_df = alarms.get_monitored_costs(
        file_stream(spark, source, BILLING, require=ACCOUNT_COST_COLUMNS), rule
    )
    return for_each_batch(costs_df, update_alarm_states, checkpoint, interval)


def _build_alarm_alerts(
    notices: DataFrame, rule: AlarmRule, batch: BatchId
) -> DataFrame:
    values = {name: F.col(name) for name in (*ALARM_KEYS, "state")}
    values |= {
        "cost": two_decimals(F.col("blended_cost_usd")),
        "threshold": two_decimals(F.lit(rule.threshold)),
    }
    notices = notices.withColumns(
        {
            "notice_id": F.concat_ws(
                "/",
                *ALARM_KEYS,
                F.unix_micros("delivered_at"),
                F.lit(f"{batch.stream}/{batch.number}"),
            ),
            "day_start": start_timestamp(F.col("usage_date")),
            "route": F.lit("alarm"),
            "outcome": F.col("state"),
            "subject": fill_template(_ALARM_SUBJECT, values),
            "message": fill_template(_ALARM_MESSAGE, values),
        }
    )
    return alerts.build_outbox_rows(
        alerts.with_origin(notices, "alarm", "notice_id", "day_start")
    )


def start_anomaly_scoring(
    spark: SparkSession,
    model: str,
    source: str,
    target: str,
    events: str,
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Score incoming daily cost rows with the saved model and emit an event for each anomaly.

    The model is loaded once at startup. Each key keeps the score from its first arrival.
    """
    detector = CostModel.load(spark, model)

    def write_scores_and_events(scored_df: DataFrame, batch: BatchId) -> None:
        scored_df = materialize(scored_df)
        stores.SCORES.at(scored_df.sparkSession, target).append_new(scored_df)
        stores.ANOMALY_EVENTS.at(scored_df.sparkSession, events).append_new(
            anomaly_events(scored_df)
        )

    costs_df = filter_feature_rows(file_stream(spark, source, stores.DAILY_COST_ROWS))
    return for_each_batch(
        detector.score(costs_df), write_scores_and_events, checkpoint, interval
    )


def start_destination_watch(
    spark: SparkSession,
    source: str,
    target: str,
    notices: str,
    checkpoint: str,
    interval: str | None = None,
    buckets: int = stores.BUCKETS,
) -> StreamingQuery:
    """Track each VPC's external destination IPs, emitting one notification per new (VPC, destination) pair.

    Writes are append-only. The number of ``buckets`` must not change after the table is created.
    """
    layout = stores.known_destinations_layout(buckets)

    def append_destinations(batch_df: DataFrame, batch: BatchId) -> None:
        destinations_df = materialize(merge_destination_observations(batch_df))
        replace(layout, merge=None).at(
            destinations_df.sparkSession, notices
        ).append_new(destinations_df)
        layout.at(destinations_df.sparkSession, target).append(destinations_df, batch)

    return for_each_batch(
        to_destination_observations(file_stream(spark, source, FLOW_LOGS)),
        append_destinations,
        checkpoint,
        interval,
    )
