"""Jobs that ingest raw billing reports, flow logs and access logs into typed tables.

A log source is a table with one row per file or, if ``from_files`` is set, the root folder of the log files.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from outfall.operators import billing, text_logs
from outfall.operators.text_logs import FLOW_PREFIX
from outfall.sources import stores
from outfall.sources.csv_reports import list_csv_files
from outfall.sources.readers import (
    concat_batches,
    read_csv_input,
    read_input,
    read_log_tree,
)
from outfall.sources.schemas import BILLING, LOG_FILES
from outfall.sources.tables import TableLayout, StoredTable
from outfall.workspace import materialize


def _read_files(spark: SparkSession, source: str, from_files: bool) -> DataFrame:
    return (
        read_log_tree(spark, source)
        if from_files
        else read_input(spark, source, LOG_FILES)
    )


def _store_lines(
    lines: DataFrame, layout: TableLayout, target: str, quarantine: str
) -> None:
    """Append valid lines to the typed table and quarantine the rest, skipping existing rows. Parses the text once."""
    is_valid = F.col("status") == "ok"
    lines = materialize(lines.withColumn("line", F.when(~is_valid, F.col("line"))))
    layout.at(lines.sparkSession, target).append_new(lines.filter(is_valid))
    stores.QUARANTINED_LINES.at(lines.sparkSession, quarantine).append_new(
        lines.filter(~is_valid).withColumnRenamed("status", "reason")
    )


def read_stored_lines(
    spark: SparkSession, layout: TableLayout, target: str, quarantine: str
) -> DataFrame:
    """Return the union of a typed table and its quarantine table, with each line's ``status``."""
    return concat_batches(
        layout.at(spark, target).read().withColumn("status", F.lit("ok")),
        stores.QUARANTINED_LINES.at(spark, quarantine)
        .read()
        .withColumnRenamed("reason", "status"),
    )


def ingest_billing_csv(spark: SparkSession, source: str, target: str) -> StoredTable:
    """Ingest the plain or GZIP CSV billing reports under a folder into a typed table of line items.

    Unparseable dates and amounts become null. Files that have already been ingested are skipped.
    """
    table = stores.BILLING_LINES.at(spark, target)
    table.recover()
    source_files = list_csv_files(spark, source)
    new_files = source_files.join(
        table.read().select("source_file").distinct(), "source_file", "left_anti"
    )
    # There are few rows but each file is expensive to read, so restore the listing's size-based partition count.
    new_files = new_files.repartition(max(source_files.rdd.getNumPartitions(), 1))
    table.append(billing.normalize_billing(read_csv_input(new_files, BILLING)))
    return table


def ingest_flow_text(
    spark: SparkSession,
    source: str,
    target: str,
    quarantine: str,
    from_files: bool = False,
    prefix: str = FLOW_PREFIX,
) -> DataFrame:
    """Ingest text flow logs with any field layout into one typed table and quarantine malformed lines.

    The typed table is a valid source for any job that reads flow records. Lines already present in either
    table are skipped. Returns the union of both tables, with each line's ``status``.
    """
    store_flow_lines(_read_files(spark, source, from_files), target, quarantine, prefix)
    return read_stored_lines(spark, stores.TEXT_FLOW_RECORDS, target, quarantine)


def store_flow_lines(
    files: DataFrame, target: str, quarantine: str, prefix: str = FLOW_PREFIX
) -> None:
    """Parse ``files`` and append each line to the typed flow table or the quarantine table, skipping existing rows."""
    lines = text_logs.parse_flow_lines(files, prefix).withColumn(
        "log_kind", F.lit("flow")
    )
    _store_lines(lines, stores.TEXT_FLOW_RECORDS, target, quarantine)


def ingest_access_logs(
    spark: SparkSession,
    source: str,
    target: str,
    quarantine: str,
    from_files: bool = False,
) -> DataFrame:
    """Ingest bucket and CDN access logs into one typed table of requests and quarantine malformed lines.

    Lines already present in either table are skipped. Returns the union of both tables, with each line's ``status``.
    """
    files = _read_files(spark, source, from_files)
    _store_lines(
        text_logs.parse_bucket_lines(files).union(text_logs.parse_cdn_lines(files)),
        stores.ACCESS_REQUESTS,
        target,
        quarantine,
    )
    return read_stored_lines(spark, stores.ACCESS_REQUESTS, target, quarantine)


def catalog_logs(
    spark: SparkSession,
    source: str,
    target: str,
    from_files: bool = False,
    prefix: str = FLOW_PREFIX,
) -> StoredTable:
    """Upsert each log folder's date, size and merged schema into the log catalog."""
    catalog = stores.LOG_CATALOG.at(spark, target)
    catalog.upsert(
        materialize(
            text_logs.catalog_folders(_read_files(spark, source, from_files), prefix)
        )
    )
    return catalog
