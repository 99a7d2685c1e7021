"""Streaming aggregation of egress into finalized hourly windows, with a backfill for late records."""

import re
from datetime import UTC, date, datetime
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from outfall.functions.times import SECONDS_PER_HOUR, DateRange
from outfall.jobs.aggregation import with_processing_time
from outfall.operators.flows import (
    FLOW_KEYS,
    FLOW_COUNT_COLUMN,
    MEASURE_COLUMNS,
    egress_flows,
    egress_traffic,
    hourly_egress_flows,
    sum_traffic,
)
from outfall.sources import files, stores
from outfall.sources.readers import concat_batches, conform_to_schema
from outfall.sources.schemas import FLOW_LOGS
from outfall.sources.stores import MISSED_MEASURES
from outfall.sources.tables import BatchId, StoredTable, empty_dataframe
from outfall.streaming.runtime import file_stream, for_each_batch, stream_reader
from outfall.workspace import materialize

LATENESS_SECONDS = 7_200


def is_on_time(lateness_seconds: int = LATENESS_SECONDS) -> Column:
    """Return whether a record was delivered at or after its start time and within the allowed lateness."""
    delivered_epoch = F.unix_micros("delivered_at").cast("decimal(20)") / 1_000_000
    return (
        (delivered_epoch - F.col("start_epoch"))
        .between(0, lateness_seconds)
        .eqNullSafe(True)
    )


def start_hourly_windows(
    spark: SparkSession,
    source: str,
    target: str,
    late_records: str,
    checkpoint: str,
    interval: str | None = None,
    lateness_seconds: int = LATENESS_SECONDS,
    delivered_through: datetime | None = None,
) -> StreamingQuery:
    """Aggregate on-time flow records into hourly windows and write the rest to ``late_records`` for backfill.

    Lateness is based on each record's ``delivered_at``, so the result is independent of micro-batch boundaries as long
    as files arrive in that order. If a file arrives out of order, its records for already closed windows are also
    treated as late.

    The watermark advances as records arrive. If the source is idle or finished, pass ``delivered_through``, a guarantee
    that delivery is complete up to that time, to close the windows whose allowed lateness has expired by then.
    """
    records = file_stream(spark, source, FLOW_LOGS, require=("delivered_at",))
    on_time = is_on_time(lateness_seconds)
    traffic_df = egress_traffic(records.filter(on_time)).select(
        "start_epoch", *FLOW_KEYS, *MEASURE_COLUMNS, "_metadata.file_path"
    )
    combined_df = concat_batches(
        traffic_df, _heartbeat_stream(spark, f"{checkpoint}/clock", delivered_through)
    )
    combined_df = combined_df.withColumn(
        "start_time", F.timestamp_seconds("start_epoch")
    )
    watermarked_df = combined_df.withWatermark(
        "start_time", f"{lateness_seconds} seconds"
    )
    windowed_df = sum_traffic(
        watermarked_df, [F.window("start_time", "1 hour"), *FLOW_KEYS]
    ).filter(F.col(FLOW_COUNT_COLUMN).isNotNull())
    output_df = concat_batches(
        windowed_df.select(F.struct(*FLOW_KEYS, *MEASURE_COLUMNS).alias("closed")),
        records.filter(~on_time).select(F.struct("*").alias("late")),
        combined_df.select("file_path", "start_epoch"),
    )

    def write_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        session, batch_df = batch_df.sparkSession, materialize(batch_df)
        closed_df, late_df = (
            batch_df.filter(f"{name} IS NOT NULL").select(f"{name}.*")
            for name in ("closed", "late")
        )
        stats = batch_df.selectExpr(
            "count(closed) closed",
            "count(late) late",
            "min(start_epoch) earliest",
            "max(start_epoch) latest",
        ).first()
        watermark = _advance_watermark(
            session,
            f"{checkpoint}/watermark",
            batch_id,
            (stats.latest or 0) - lateness_seconds,
        )
        if (
            out_of_order := stats.earliest is not None
            and stats.earliest // SECONDS_PER_HOUR < watermark // SECONDS_PER_HOUR
        ):
            late_df = late_df.unionByName(
                egress_flows(
                    _read_late_records(batch_df, closed_df, watermark).filter(on_time)
                )
            )
        if stats.late or out_of_order:
            stores.LATE_FLOW_RECORDS.at(session, late_records).append(late_df, batch_id)
        if stats.closed:
            # Each window closes in a single batch, so rewriting its partition after a restart is idempotent.
            closed_df = closed_df.withColumns(
                dict.fromkeys(MISSED_MEASURES, F.lit(None))
            )
            stores.WINDOWED_FLOWS.at(session, target).write(
                with_processing_time(closed_df)
            )

    return for_each_batch(output_df, write_batch, checkpoint, interval)


def _advance_watermark(
    spark: SparkSession, state_dir: str, batch_id: BatchId, candidate_watermark: int
) -> int:
    """Return this batch's watermark in epoch seconds, which Spark does not expose to batch handlers.

    Also persists the next batch's watermark, alternating between two files so a replayed batch reads its original value.
    """
    current_watermark = (
        files.read_json(spark, f"{state_dir}/{batch_id.number % 2}.json")["second"]
        if batch_id.number
        else 0
    )
    files.write_json(
        spark,
        f"{state_dir}/{(batch_id.number + 1) % 2}.json",
        {"second": max(current_watermark, candidate_watermark)},
    )
    return current_watermark


def _read_late_records(
    batch_df: DataFrame, closed_df: DataFrame, watermark: int
) -> DataFrame:
    """Re-read this batch's records for windows closed by an earlier batch, scanning only the files that contain them."""
    spark = batch_df.sparkSession
    hour = F.floor(F.col("start_epoch") / SECONDS_PER_HOUR).alias("hour")
    closing_hours = closed_df.select(
        (F.unix_date("flow_date") * 24 + F.col("flow_hour")).alias("hour")
    ).distinct()
    expired_file_hours = (
        batch_df.select("file_path", hour)
        .filter(F.col("hour") < watermark // SECONDS_PER_HOUR)
        .dropna()
        .distinct()
    )
    late_file_hours = expired_file_hours.join(closing_hours, "hour", "left_anti")
    paths = [
        re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", unquote(path))
        for (path,) in late_file_hours.select("file_path").distinct().collect()
    ]
    if not paths:
        return empty_dataframe(spark, FLOW_LOGS.columns)
    records = conform_to_schema(
        spark.read.parquet(*paths, mergeSchema=True),
        FLOW_LOGS,
        keep=[F.col("_metadata.file_path")],
    )
    return (
        records.select("*", hour)
        .join(late_file_hours, ["file_path", "hour"], "left_semi")
        .drop("file_path", "hour")
    )


def _heartbeat_stream(
    spark: SparkSession, heartbeat_dir: str, heartbeat_time: datetime | None
) -> DataFrame:
    """Return a stream of heartbeat rows that advance the watermark without adding traffic."""
    files.make_folder(spark, heartbeat_dir)
    if heartbeat_time is not None:
        heartbeat_epoch = int(
            heartbeat_time.replace(tzinfo=heartbeat_time.tzinfo or UTC).timestamp()
        )
        spark.range(heartbeat_epoch, heartbeat_epoch + 1, numPartitions=1).toDF(
            "start_epoch"
        ).write.mode("append").parquet(heartbeat_dir)
    return stream_reader(spark).schema("start_epoch bigint").parquet(heartbeat_dir)


def backfill_late_flows(
    spark: SparkSession, late_records: str, target: str, since: date | None = None
) -> StoredTable:
    """Merge late records dated ``since`` or later into the windowed table.

    Each row tracks how much of its totals came from late records, and only the remaining delta is appended. The
    backfill is therefore idempotent and never rewrites existing rows.
    """
    table = stores.WINDOWED_FLOWS.at(spark, target)
    table.recover()
    late_df = (
        stores.LATE_FLOW_RECORDS.at(spark, late_records)
        .scan()
        .filter(DateRange(since).holds(F.col("flow_date")))
    )
    late_totals = materialize(hourly_egress_flows(late_df))
    column_pairs = list(zip(MEASURE_COLUMNS, MISSED_MEASURES, strict=True))
    backfilled_df = table.read(table.partitions_of(late_totals)).filter(
        "missed_count > 0"
    )
    negated_totals = backfilled_df.select(
        *FLOW_KEYS,
        *(
            (-F.col(missed_col)).alias(total_col)
            for total_col, missed_col in column_pairs
        ),
    )
    deltas = sum_traffic(late_totals.union(negated_totals)).filter(
        F.col(FLOW_COUNT_COLUMN) != 0
    )
    table.append(
        with_processing_time(
            deltas.withColumns(
                {missed_col: F.col(total_col) for total_col, missed_col in column_pairs}
            )
        )
    )
    return table


def get_backfill_changes(windowed_df: DataFrame) -> DataFrame:
    """Return the windowed rows that a backfill ``inserted`` or ``updated``, with the amounts it added."""
    change_type = F.when(
        F.col(FLOW_COUNT_COLUMN) > F.col("missed_count"), "updated"
    ).otherwise("inserted")
    backfilled_df = windowed_df.filter("missed_count > 0")
    return backfilled_df.select(
        *FLOW_KEYS,
        *MEASURE_COLUMNS,
        "missed_bytes",
        "missed_count",
        change_type.alias("repair"),
    )
