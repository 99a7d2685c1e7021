"""Jobs that build and correct the daily cost table and the hourly flow table."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from outfall.functions.addresses import PRIVATE_RANGES
from outfall.functions.times import DateRange
from outfall.operators import billing, flows
from outfall.operators.billing import DAILY_COST_COLUMNS
from outfall.operators.joins import broadcast_if_small, top_n_per_group, lookup_join
from outfall.sources import stores
from outfall.sources.readers import read_billing, read_flow_logs
from outfall.sources.tables import StoredTable
from outfall.workspace import materialize


def with_processing_time(df: DataFrame, run_time: datetime | None = None) -> DataFrame:
    """Add a constant ``processing_timestamp`` from ``run_time`` (default: now). Naive datetimes are treated as UTC."""
    run_time = run_time or datetime.now(UTC)
    return df.withColumn(
        "processing_timestamp", F.lit(run_time.replace(tzinfo=run_time.tzinfo or UTC))
    )


def _get_applied_reports_table(table: StoredTable) -> StoredTable:
    """Return the sidecar table with the rows of the last report applied to each date, including dates left empty."""
    return stores.REPORT_TOTALS.at(table.spark, f"{table.path}/_restatements/applied")


def _get_latest_reports(report_totals: DataFrame) -> DataFrame:
    """Return the latest report's ``delivered_at`` and ``line_count`` for each ``usage_date``."""
    line_counts = report_totals.groupBy("usage_date", "delivered_at").agg(
        F.sum("line_count").alias("line_count")
    )
    return top_n_per_group(
        line_counts, ["usage_date"], [F.desc("delivered_at")], 1
    ).drop("place")


def exclude_restated_costs(costs: DataFrame, table: StoredTable) -> DataFrame:
    """Drop cost lines superseded by a restatement of ``table``, keeping other dates and later deliveries."""
    applied_table = _get_applied_reports_table(table)
    if not applied_table.exists():
        return costs
    restatement_times = (
        applied_table.read()
        .groupBy("usage_date")
        .agg(F.max("delivered_at").alias("restated_at"))
    )
    joined = costs.join(broadcast_if_small(restatement_times), "usage_date", "left")
    return joined.filter("restated_at IS NULL OR delivered_at > restated_at").select(
        costs.columns
    )


def _write_table(
    table: StoredTable, df: DataFrame, dates: DateRange, date_expr: str
) -> None:
    if dates:
        table.replace(
            materialize(df),
            table.partitions_of(table.scan().filter(dates.holds(F.expr(date_expr)))),
        )
    else:
        table.write(df)


def build_daily_costs(
    spark: SparkSession,
    source: str,
    target: str,
    run_time: datetime | None = None,
    allow_region_prefix: bool = False,
    dates: DateRange = DateRange(),
) -> StoredTable:
    """Aggregate billing line items into the daily egress cost table.

    Overwrites the given date range, or the dates present in the source if no range is given. The source must therefore
    contain complete days; use the incremental job to load deliveries one at a time. Restated dates are rebuilt
    from the applied report plus any line items delivered after it.
    """
    table = stores.DAILY_COSTS.at(spark, target)
    line_items = billing.egress_costs(
        read_billing(spark, source, dates=dates), allow_region_prefix
    )
    restated = (
        _get_applied_reports_table(table)
        .read()
        .filter(dates.holds(F.col("usage_date")) & F.col("usage_type").isNotNull())
    )
    if not dates:
        restated = restated.join(
            line_items.select("usage_date").distinct(), "usage_date", "left_semi"
        )
    # Amounts are strings in line items and doubles in reports. Union them as strings to avoid losing precision.
    costs = exclude_restated_costs(line_items, table).select(*DAILY_COST_COLUMNS)
    daily = billing.sum_costs(
        costs.union(
            restated.select([F.col(name).cast(dtype) for name, dtype in costs.dtypes])
        )
    )
    _write_table(table, with_processing_time(daily, run_time), dates, "usage_date")
    return table


def build_hourly_flows(
    spark: SparkSession,
    source: str,
    target: str,
    run_time: datetime | None = None,
    internal_ranges: tuple[str, ...] = PRIVATE_RANGES,
    dates: DateRange = DateRange(),
) -> StoredTable:
    """Aggregate flow records into the hourly egress flow table.

    Overwrites the given date range, or the hours present in the source if no range is given. The source must
    therefore contain complete hours; use the incremental job to load files as they arrive.
    """
    table = stores.HOURLY_FLOWS.at(spark, target)
    hourly = flows.hourly_egress_flows(
        read_flow_logs(spark, source, dates=dates), internal_ranges
    )
    _write_table(
        table,
        with_processing_time(hourly, run_time),
        dates,
        "make_date(year, month, day)",
    )
    return table


def compact_table(
    spark: SparkSession, kind: str, target: str, buckets: int = stores.BUCKETS
) -> StoredTable:
    """Compact a table, merging rows appended by streams and backfills into one row per key.

    Supported kinds are daily-costs, hourly-flows, windows and destinations. This library merges rows on read.
    Run compaction between streaming runs, before other tools read the files or when the file count grows large.
    """
    layouts = {
        "daily-costs": stores.DAILY_COSTS,
        "hourly-flows": stores.HOURLY_FLOWS,
        "windows": stores.WINDOWED_FLOWS,
        "destinations": stores.known_destinations_layout(buckets),
    }
    if kind not in layouts:
        raise ValueError(
            f"There is no kind of table called {kind!r}. Choose from: {', '.join(layouts)}"
        )
    table = layouts[kind].at(spark, target)
    table.compact()
    return table


def validate_billing(spark: SparkSession, source: str, bad_lines: str) -> DataFrame:
    """Count data quality issues per billing delivery and copy invalid line items to a quarantine table."""
    line_items = read_billing(
        spark, source, require=("delivered_at", "line_item_blended_cost")
    )
    stores.INVALID_BILLING_LINES.at(spark, bad_lines).write(
        billing.get_invalid_lines(line_items)
    )
    return billing.delivery_quality(line_items)


def apply_restatements(
    spark: SparkSession, source: str, target: str, run_time: datetime | None = None
) -> StoredTable:
    """Overwrite the dates in the daily cost table that are restated by updated billing reports.

    Line items with the same ``delivered_at`` form one report. Reports may arrive out of order or more than once.
    """
    table = stores.DAILY_COSTS.at(spark, target)
    restate(
        table,
        materialize(
            billing.aggregate_restatements(
                read_billing(spark, source, require=("delivered_at",))
            )
        ),
        run_time,
    )
    return table


def restate(
    table: StoredTable, reports: DataFrame, run_time: datetime | None = None
) -> None:
    """Overwrite each date with its latest report, processing all aggregated ``reports`` in one pass.

    A date is rewritten only if its report is newer than the last one applied, or has gained line items. Reports are
    marked as applied in the final step, so a retry completes an interrupted run.
    """
    applied_table = _get_applied_reports_table(table)
    latest_reports = materialize(_get_latest_reports(reports))
    applied_reports = _get_latest_reports(
        applied_table.read(applied_table.partitions_of(latest_reports))
    )
    report_version = F.struct("delivered_at", "line_count")
    applied_versions = applied_reports.select(
        "usage_date", report_version.alias("applied")
    )
    is_newer = F.isnull("applied") | (report_version > F.col("applied"))
    pending_reports = broadcast_if_small(
        latest_reports.join(applied_versions, "usage_date", "left").filter(is_newer)
    )
    if partitions := table.partitions_of(pending_reports):
        updates = lookup_join(
            reports, pending_reports, ["usage_date", "delivered_at"], "left_semi"
        )
        replacement = with_processing_time(
            billing.sum_costs(updates.filter("usage_type IS NOT NULL")), run_time
        )
        table.rewrite(partitions, lambda existing: replacement)
        applied_table.write(updates)
