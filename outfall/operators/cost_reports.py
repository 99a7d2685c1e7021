"""Egress cost reports.

Parameter names indicate the expected grain: ``daily_costs`` requires daily aggregates, ``line_items``
requires individual line items, and ``costs`` accepts either.
"""

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from outfall.functions.amounts import (
    merge_exact_sums,
    as_double,
    difference,
    exact_sum,
    multiply_exact_sum,
    safe_divide,
    total,
)
from outfall.functions.text import has_text, null_if_empty
from outfall.operators.billing import (
    COST_COLUMN,
    COST_KEYS,
    USAGE_COLUMN,
    normalize_billing,
)
from outfall.operators.joins import top_k
from outfall.operators.quantiles import approximate_quantiles, exact_quantiles
from outfall.workspace import materialize

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}

BREAKDOWNS = {
    "service_code": ("service_code",),
    "region": ("region",),
    "usage_type": ("usage_type",),
    "application": ("application",),
    "resource_id": ("resource_id",),
    "service_region": ("service_code", "region"),
    "service_region_usage_type": ("service_code", "region", "usage_type"),
}


def dated(costs: DataFrame) -> DataFrame:
    """Filter to rows whose start time parsed to a non-null ``usage_date``."""
    return costs.filter(F.col("usage_date").isNotNull())


def daily_cost_trend(costs: DataFrame) -> DataFrame:
    """Return total cost, total usage and the number of distinct non-empty resource IDs per date."""
    return (
        dated(costs)
        .groupBy("usage_date")
        .agg(
            total(COST_COLUMN).alias("total_cost_usd"),
            total(USAGE_COLUMN).alias("total_usage_amount"),
            F.count_distinct(null_if_empty(F.col("resource_id"))).alias(
                "resource_count"
            ),
        )
    )


def cost_by_service(costs: DataFrame) -> DataFrame:
    """Return each service's cost, usage and share of total cost."""
    service_totals = materialize(
        costs.groupBy("service_code").agg(
            exact_sum(COST_COLUMN).alias("cost"),
            total(USAGE_COLUMN).alias("total_usage_amount"),
        )
    )
    return service_totals.select(
        "service_code",
        as_double(F.col("cost")).alias("total_cost_usd"),
        "total_usage_amount",
        safe_divide(
            as_double(F.col("cost")),
            service_totals.agg(as_double(merge_exact_sums(F.col("cost")))).scalar(),
        ).alias("cost_share"),
    )


def cost_breakdown(
    line_items: DataFrame, breakdowns: Mapping[str, Sequence[str]] = BREAKDOWNS
) -> DataFrame:
    """Return cost and line item counts for each named grouping, plus a ``total`` row even for empty input.

    Line items are pre-aggregated at the finest grain, so only the aggregates are replicated for each grouping.
    """
    dimensions = list(
        dict.fromkeys(name for columns in breakdowns.values() for name in columns)
    )
    preaggregated = line_items.groupBy(*dimensions).agg(
        exact_sum(COST_COLUMN).alias(COST_COLUMN), F.count("*").alias("line_count")
    )
    groupings = [
        F.struct(
            F.lit(breakdown).alias("breakdown"),
            *(
                F.col(name) if name in columns else F.lit(None).alias(name)
                for name in dimensions
            ),
        )
        for breakdown, columns in {"total": (), **breakdowns}.items()
    ]
    empty_total = line_items.sparkSession.range(1, numPartitions=1).selectExpr(
        "'total' AS breakdown", "0L AS line_count"
    )
    return (
        preaggregated.select(F.inline(F.array(*groupings)), COST_COLUMN, "line_count")
        .unionByName(empty_total, allowMissingColumns=True)
        .groupBy("breakdown", *dimensions)
        .agg(
            as_double(merge_exact_sums(F.col(COST_COLUMN))).alias("total_cost_usd"),
            F.sum("line_count").alias("line_count"),
        )
    )


def daily_cost_snapshot(billing: DataFrame) -> DataFrame:
    """Roll up each account's daily blended cost for all usage: overall, by service, and by service and usage type."""
    day_keys = ("account_id", "usage_date")
    detail_keys = (*day_keys, "service_code", "usage_type")
    grain = F.when(F.grouping("service_code") == 1, "day").when(
        F.grouping("usage_type") == 1, "service"
    )
    return (
        dated(normalize_billing(billing))
        .groupBy(*detail_keys)
        .agg(exact_sum("blended_cost").alias("cost"))
        .groupingSets(
            [day_keys, (*day_keys, "service_code"), detail_keys], *detail_keys
        )
        .agg(
            grain.otherwise("usage_type").alias("grain"),
            as_double(merge_exact_sums(F.col("cost"))).alias("blended_cost_usd"),
        )
        .select(*day_keys, "grain", "service_code", "usage_type", "blended_cost_usd")
    )


def top_spenders(costs: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` resources by cost with their billed day counts, excluding rows without a resource ID."""
    resource_totals = (
        costs.filter(has_text(F.col("resource_id")))
        .groupBy("resource_id")
        .agg(
            total(COST_COLUMN).alias("total_cost_usd"),
            F.count_distinct("usage_date").cast("int").alias("active_days"),
        )
    )
    return top_k(
        resource_totals.filter(F.col("total_cost_usd").isNotNull()),
        "total_cost_usd",
        "resource_id",
        k,
    )


def cost_seasonality(line_items: DataFrame) -> DataFrame:
    """Return total cost by service, weekday (Monday is 0) and hour, and the mean over dates with line items."""
    return (
        dated(line_items)
        .groupBy(
            "service_code",
            F.weekday("usage_date").alias("day_of_week"),
            F.col("usage_hour").alias("hour_of_day"),
        )
        .agg(
            total(COST_COLUMN).alias("total_cost_usd"),
            F.count_distinct("usage_date").cast("int").alias("day_count"),
        )
        .withColumn("mean_cost_usd", F.col("total_cost_usd") / F.col("day_count"))
    )


def _compute_iqr_fences(daily_costs: DataFrame, k: float) -> tuple[Row, Column, Column]:
    """Return the daily cost quartiles and the outlier fences ``q1 - k * IQR`` and ``q3 + k * IQR``."""
    quartiles = exact_quantiles(daily_costs, COST_COLUMN, QUARTILES).first()
    q1 = F.lit(quartiles.q1).cast("double")
    q3 = F.lit(quartiles.q3).cast("double")
    return quartiles, q1 - k * (q3 - q1), q3 + k * (q3 - q1)


def cost_distribution(daily_costs: DataFrame, k: float = 1.5) -> DataFrame:
    """Return exact box plot statistics for daily cost as a single row."""
    daily_costs = materialize(daily_costs.select(COST_COLUMN))
    quartiles, low_fence, high_fence = _compute_iqr_fences(daily_costs, k)
    within_fences = F.col(COST_COLUMN).between(low_fence, high_fence)
    return daily_costs.agg(
        F.count(COST_COLUMN).alias("row_count"),
        *(F.lit(quartiles[name]).cast("double").alias(name) for name in QUARTILES),
        F.min(F.when(within_fences, F.col(COST_COLUMN))).alias("whisker_low"),
        F.max(F.when(within_fences, F.col(COST_COLUMN))).alias("whisker_high"),
        F.count_if(~within_fences).alias("outlier_count"),
    )


def cost_outliers(daily_costs: DataFrame, k: float = 1.5) -> DataFrame:
    """Return daily rows whose cost is outside the IQR fences, with the fence that each crossed."""
    daily_costs = materialize(daily_costs.select(*COST_KEYS, COST_COLUMN))
    _, low_fence, high_fence = _compute_iqr_fences(daily_costs, k)
    is_low = F.col(COST_COLUMN) < low_fence
    return daily_costs.filter(is_low | (F.col(COST_COLUMN) > high_fence)).withColumns(
        {
            "side": F.when(is_low, "low").otherwise("high"),
            "fence_usd": F.when(is_low, low_fence).otherwise(high_fence),
        }
    )


def approximate_cost_quartiles(daily_costs: DataFrame) -> DataFrame:
    """Estimate the quartiles and 99th percentile of daily cost per service and region."""
    return (
        daily_costs.filter(F.col(COST_COLUMN).isNotNull())
        .groupBy("service_code", "region")
        .agg(
            F.count("*").alias("row_count"),
            *approximate_quantiles(COST_COLUMN, {**QUARTILES, "p99": 0.99}),
        )
    )


def baseline_spikes(
    costs: DataFrame, window_size: int = 7, factor: float = 5
) -> DataFrame:
    """Return the days on which a resource's cost exceeds ``factor`` times its rolling baseline.

    The baseline is the mean cost of the preceding ``window_size`` billed days. Costs are first aggregated
    by resource and date, so each row in the window represents one day.
    """
    numerator, denominator = Fraction(str(factor)).as_integer_ratio()
    daily_totals = (
        dated(costs)
        .filter(has_text(F.col("resource_id")))
        .groupBy("resource_id", "usage_date")
        .agg(exact_sum(COST_COLUMN).alias("cost"))
        .filter(F.col("cost").isNotNull())
    )
    baseline_window = (
        Window.partitionBy("resource_id")
        .orderBy("usage_date")
        .rowsBetween(-window_size, -1)
    )
    has_baseline = F.count("*").over(baseline_window) == window_size
    daily_totals = daily_totals.withColumn(
        "earlier",
        F.when(has_baseline, merge_exact_sums(F.col("cost"), baseline_window)),
    )
    cost = F.col("cost")
    baseline_sum = F.col("earlier")
    is_spike = (
        difference(
            multiply_exact_sum(cost, window_size * denominator),
            multiply_exact_sum(baseline_sum, numerator),
        )
        > 0
    )
    cost_usd = as_double(cost)
    baseline_usd = as_double(baseline_sum) / window_size
    return daily_totals.filter((baseline_usd > 0) & is_spike).select(
        "resource_id",
        "usage_date",
        cost_usd.alias("cost_usd"),
        baseline_usd.alias("baseline_usd"),
        safe_divide(cost_usd, baseline_usd).alias("spike_ratio"),
        (cost_usd - baseline_usd).alias("excess_usd"),
    )
