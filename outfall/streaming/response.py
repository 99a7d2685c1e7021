"""Streaming jobs that process anomaly events as they arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from outfall.functions.identifiers import resource_name
from outfall.functions.times import start_timestamp, utc_date
from outfall.operators import alerts
from outfall.operators.context import deduplicate_events, with_recent_calls
from outfall.operators.triage import triage
from outfall.sources import stores
from outfall.sources.readers import concat_batches, read_input
from outfall.sources.schemas import ANY_EVENTS, AUDIT_EVENTS, SECURITY_GROUPS
from outfall.sources.tables import BatchId
from outfall.streaming.runtime import file_stream, for_each_batch
from outfall.workspace import materialize

_EVENT_COLUMNS = ["event_id", "resource_id", "event_time"]


def start_alert_outbox(
    spark: SparkSession,
    source: str,
    groups: str,
    outbox: str,
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Triage incoming events and write one alert per event to the outbox, even if the event is redelivered.

    Alert IDs match those of the batch triage job, so both jobs can share an outbox.
    """

    def write_alerts(events: DataFrame, batch_id: BatchId) -> None:
        events = alerts.with_origin(events, "triage", "event_id", "event_time")
        outcomes = triage(
            deduplicate_events(events),
            read_input(events.sparkSession, groups, SECURITY_GROUPS),
        )
        stores.OUTBOX.at(events.sparkSession, outbox).append_new(
            alerts.build_outbox_rows(outcomes), made_from=events
        )

    return for_each_batch(
        file_stream(spark, source, ANY_EVENTS), write_alerts, checkpoint, interval
    )


def _expand_to_adjacent_day(df: DataFrame, offset_days: int) -> DataFrame:
    """Emit each row twice, with ``event_time`` set to the start of its day and of the day ``offset_days`` away."""
    day = utc_date(F.col("event_time"))
    return df.withColumn(
        "event_time",
        F.explode(
            F.array(start_timestamp(day), start_timestamp(F.date_add(day, offset_days)))
        ),
    )


def start_call_context(
    spark: SparkSession,
    events: str,
    audit_events: str,
    target: str,
    call_history: str,
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain the latest API calls for each event, regardless of the order in which events and calls arrive.

    A stream-stream join would have to drop late calls, so both sides are stored in daily partitions instead. A
    call can only affect events on the same day or the next, so each micro-batch recomputes only those events and
    reads only the calls from each event's day and the day before.
    """

    def upsert_context(batch_df: DataFrame, batch_id: BatchId) -> None:
        batch_df = materialize(batch_df.distinct())
        new_calls = batch_df.filter(F.col("audit_id").isNotNull())
        calls_table = stores.API_CALLS.at(batch_df.sparkSession, call_history)
        calls_table.append_new(new_calls)

        context_table = stores.CALL_CONTEXT.at(batch_df.sparkSession, target)
        context_table.recover()
        expanded_calls = _expand_to_adjacent_day(new_calls, 1)
        affected_keys = expanded_calls.select(
            "resource_name", utc_date(F.col("event_time")).alias("day")
        ).distinct()
        join_condition = [
            resource_name(F.col("resource_id")) == F.col("resource_name"),
            utc_date(F.col("event_time")) == F.col("day"),
        ]
        stale_events = context_table.read(
            context_table.partitions_of(expanded_calls)
        ).join(affected_keys, join_condition, "left_semi")
        new_events = batch_df.filter(F.col("event_id").isNotNull())
        affected_events = materialize(
            stale_events.select(_EVENT_COLUMNS)
            .union(new_events.select(_EVENT_COLUMNS))
            .distinct()
        )

        candidate_calls = calls_table.read(
            calls_table.partitions_of(_expand_to_adjacent_day(affected_events, -1))
        )
        context_table.upsert(
            materialize(with_recent_calls(affected_events, candidate_calls))
        )

    event_stream = file_stream(spark, events, ANY_EVENTS).select(_EVENT_COLUMNS)
    combined_stream = concat_batches(
        event_stream, file_stream(spark, audit_events, AUDIT_EVENTS)
    )
    return for_each_batch(combined_stream, upsert_context, checkpoint, interval)
