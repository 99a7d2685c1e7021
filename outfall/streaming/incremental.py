"""Incremental updates to the cost and flow tables, counting each delivered file exactly once."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from outfall.jobs.aggregation import (
    exclude_restated_costs,
    restate,
    with_processing_time,
)
from outfall.jobs.ingestion import store_flow_lines
from outfall.operators import billing, flows
from outfall.operators.text_logs import FLOW_PREFIX
from outfall.sources import stores
from outfall.sources.readers import read_whole_text_files
from outfall.sources.schemas import BILLING, FLOW_LOGS
from outfall.sources.tables import BatchId
from outfall.streaming.runtime import file_stream, for_each_batch, stream_reader
from outfall.workspace import materialize


def start_daily_costs(
    spark: SparkSession,
    source: str,
    target: str,
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Aggregate new billing deliveries into the daily cost table, including arbitrarily late line items.

    Line items already covered by a restatement are excluded to avoid double counting.
    """

    def append_costs(batch_df: DataFrame, batch: BatchId) -> None:
        table = stores.DAILY_COSTS.at(batch_df.sparkSession, target)
        table.append(
            with_processing_time(
                billing.sum_costs(exclude_restated_costs(batch_df, table))
            ),
            batch,
        )

    costs_df = billing.egress_costs(file_stream(spark, source, BILLING))
    return for_each_batch(
        costs_df.select(*billing.DAILY_COST_COLUMNS, "delivered_at"),
        append_costs,
        checkpoint,
        interval,
    )


def start_hourly_flows(
    spark: SparkSession,
    source: str,
    target: str,
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Aggregate new flow files into the hourly flow table, including arbitrarily late records."""

    def append_flows(batch_df: DataFrame, batch: BatchId) -> None:
        stores.HOURLY_FLOWS.at(batch_df.sparkSession, target).append(
            with_processing_time(flows.sum_traffic(batch_df)), batch
        )

    egress_df = flows.egress_traffic(file_stream(spark, source, FLOW_LOGS))
    return for_each_batch(
        egress_df.select(*flows.HOURLY_FLOW_COLUMNS), append_flows, checkpoint, interval
    )


def start_restatements(
    spark: SparkSession,
    source: str,
    target: str,
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Apply billing restatements to the daily cost table as they arrive.

    A restatement may span several files and batches. Each file's totals are stored under the checkpoint directory,
    so a batch can recompute the affected dates without rereading earlier files.
    """

    def apply_restatements(batch_df: DataFrame, batch: BatchId) -> None:
        totals_table = stores.REPORT_TOTALS.at(
            batch_df.sparkSession, f"{checkpoint}/reports"
        )
        totals_df = materialize(billing.aggregate_restatements(batch_df))
        totals_table.append(totals_df, batch)
        restate(
            stores.DAILY_COSTS.at(batch_df.sparkSession, target),
            totals_table.read(totals_table.partitions_of(totals_df)),
        )

    return for_each_batch(
        file_stream(spark, source, BILLING, require=("delivered_at",)),
        apply_restatements,
        checkpoint,
        interval,
    )


def start_flow_text_ingest(
    spark: SparkSession,
    source: str,
    target: str,
    quarantine: str,
    checkpoint: str,
    interval: str | None = None,
    prefix: str = FLOW_PREFIX,
) -> StreamingQuery:
    """Ingest new flow-log text files from a landing zone into the typed table, skipping processed files."""
    files_df = read_whole_text_files(spark, stream_reader(spark), source)
    return for_each_batch(
        files_df.filter(files_df["object_key"].startswith(prefix)),
        lambda batch_df, batch: store_flow_lines(batch_df, target, quarantine, prefix),
        checkpoint,
        interval,
    )
