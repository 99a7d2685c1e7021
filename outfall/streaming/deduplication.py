"""Streaming deduplication of redelivered flow records."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from outfall.functions.times import epoch_date, epoch_hour, start_timestamp
from outfall.operators.flows import deduplicate_deliveries, is_egress, sums
from outfall.sources import stores
from outfall.sources.schemas import FLOW_LOGS
from outfall.sources.tables import BatchId
from outfall.streaming.runtime import file_stream, for_each_batch
from outfall.workspace import materialize

# About 100 MB of full records, small enough for a task to sort in memory.
RECORDS_PER_TASK = 250_000


def _aggregate_hourly_stats(records: DataFrame, name: str) -> DataFrame:
    start = F.col("start_epoch")
    return records.groupBy(
        start_timestamp(epoch_date(start), epoch_hour(start)).alias("hour_start")
    ).agg(
        F.count("*").alias(f"{name}_count"),
        F.sum(F.when(is_egress(), F.col("bytes")).otherwise(0)).alias(
            f"{name}_egress_bytes"
        ),
    )


def _count_records_by_hour(
    stats_df: DataFrame, existing_df: DataFrame
) -> dict[int, int]:
    """Count delivered plus stored records per hour. Stored counts need only partition paths and Parquet footers."""
    existing_hours_df = existing_df.select(
        start_timestamp(F.col("flow_date"), F.col("flow_hour")), F.lit(1)
    )
    counts_df = stats_df.select(
        "hour_start", F.col("delivered_count").alias("records")
    ).union(existing_hours_df)
    return dict(
        counts_df.groupBy(F.zeroifnull(F.unix_seconds("hour_start")))
        .sum("records")
        .collect()
    )


def _task_count(hour_sizes: Mapping[int, int], cores: int) -> int:
    """Return a task count that avoids sort spills. Small batches get at most one task per hour to limit file count."""
    return max(
        min(len(hour_sizes), cores), sum(hour_sizes.values()) // RECORDS_PER_TASK + 1
    )


def start_flow_deduplication(
    spark: SparkSession,
    source: str,
    target: str,
    tallies: str,
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Deduplicate flow records, keeping the first delivery, and write hourly stats for all deliveries.

    Duplicates can arrive arbitrarily late, so a watermark cannot be used to expire state. They share a start time,
    though, so each batch is compared only with the stored digests of the affected hours. A single shuffle both
    co-locates duplicates and clusters the records by hour for writing.
    """

    def deduplicate_batch(records: DataFrame, batch: BatchId) -> None:
        stats_df = materialize(_aggregate_hourly_stats(records, "delivered"))
        stores.DELIVERY_STATS.at(records.sparkSession, tallies).append(stats_df, batch)
        hours_df = stats_df.select(F.unix_seconds("hour_start").alias("start_epoch"))
        table = stores.UNIQUE_FLOW_RECORDS.at(records.sparkSession, target)
        existing_df = table.scan(table.partitions_of(hours_df))
        hour_sizes = _count_records_by_hour(stats_df, existing_df)
        num_tasks = _task_count(hour_sizes, spark.sparkContext.defaultParallelism)
        table.write(
            deduplicate_deliveries(records, existing_df, num_tasks, hour_sizes),
            mode="append",
            clustered=True,
        )

    return for_each_batch(
        file_stream(spark, source, FLOW_LOGS, with_others=True),
        deduplicate_batch,
        checkpoint,
        interval,
    )


def redelivery_report(spark: SparkSession, target: str, tallies: str) -> DataFrame:
    """Return hourly delivered and deduplicated record counts, and the egress bytes dropped as duplicates."""
    delivered_stats_df = stores.DELIVERY_STATS.at(spark, tallies).read()
    unique_stats_df = _aggregate_hourly_stats(
        stores.UNIQUE_FLOW_RECORDS.at(spark, target).read(), "kept"
    )
    return (
        delivered_stats_df.unionByName(unique_stats_df, allowMissingColumns=True)
        .groupBy("hour_start")
        .agg(
            *sums("delivered_count", "kept_count", "kept_egress_bytes"),
            (F.sum("delivered_egress_bytes") - F.sum("kept_egress_bytes")).alias(
                "dropped_egress_bytes"
            ),
        )
    )
