"""Jobs that report on cost and traffic: the threshold alarm, the standard charts and ad-hoc SQL."""

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from outfall.operators import exploration, text_logs
from outfall.operators.alarms import AlarmRule, cost_alarm
from outfall.sources import stores
from outfall.sources.readers import read_billing
from outfall.sources.schemas import ACCOUNT_COST_COLUMNS
from outfall.sources.tables import TableLayout
from outfall.sources.versions import new_version

logger = logging.getLogger(__name__)

COSTS_VIEW = "daily_egress_costs"
FLOWS_VIEW = "hourly_egress_flows"


def judge_cost_alarm(
    spark: SparkSession, source: str, rule: AlarmRule = AlarmRule()
) -> DataFrame:
    """Evaluate each account's daily blended cost for one service and usage type against a threshold."""
    return cost_alarm(read_billing(spark, source, require=ACCOUNT_COST_COLUMNS), rule)


def _read_or_warn(spark: SparkSession, layout: TableLayout, path: str) -> DataFrame:
    table = layout.at(spark, path)
    if not table.exists():
        logger.warning("There is no table in %s, so it is taken to be empty.", path)
    return table.scan()


def build_report(
    spark: SparkSession, daily_costs: str, hourly_flows: str, target: str
) -> DataFrame:
    """Write the data for the five standard charts as a new version of the report.

    If a table is missing, a warning is logged and only its charts are omitted.
    """
    costs = exploration.cost_charts(
        _read_or_warn(spark, stores.DAILY_COSTS, daily_costs)
    )
    traffic = exploration.traffic_charts(
        _read_or_warn(spark, stores.HOURLY_FLOWS, hourly_flows)
    )
    with new_version(spark, target) as folder:
        costs.unionByName(traffic).hint("rebalance").write.parquet(folder, "append")
    return spark.read.parquet(folder)


def report_bucket_egress(spark: SparkSession, requests: str) -> DataFrame:
    """Aggregate the stored access requests into bytes sent per bucket, day and client type."""
    return text_logs.bucket_egress(
        _read_or_warn(spark, stores.ACCESS_REQUESTS, requests)
    )


def report_cache_misses(spark: SparkSession, requests: str) -> DataFrame:
    """Aggregate the stored access requests into total and cache-miss traffic per CDN path."""
    return text_logs.cache_misses(
        _read_or_warn(spark, stores.ACCESS_REQUESTS, requests)
    )


def register_views(tables: Mapping[str, DataFrame]) -> None:
    """Register each DataFrame as a temporary view in its Spark session."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)


def ask(
    spark: SparkSession, daily_costs: str, hourly_flows: str, question: str
) -> DataFrame:
    """Run a SQL query against the ``daily_egress_costs`` and ``hourly_egress_flows`` views.

    Filters on ``usage_date``, and on the flows' ``year``, ``month``, ``day`` and ``hour``, enable partition pruning.
    """
    register_views(
        {
            COSTS_VIEW: _read_or_warn(spark, stores.DAILY_COSTS, daily_costs),
            FLOWS_VIEW: _read_or_warn(spark, stores.HOURLY_FLOWS, hourly_flows),
        }
    )
    return spark.sql(question)
