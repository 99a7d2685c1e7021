"""Transform raw billing line items into daily egress costs."""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from outfall.functions.amounts import (
    as_double,
    difference,
    exact_sum_literal,
    exact_sum,
    is_negative,
    parse_amount,
    total,
)
from outfall.functions.text import has_text
from outfall.functions.times import billing_date, billing_hour
from outfall.operators.joins import broadcast_if_small, top_n_per_group, lookup_join

# The usage types under which outbound data is billed.
EGRESS_USAGE_TYPES = (
    "DataTransfer-Out-Bytes",
    "CloudFront-Bytes-Out",
    "S3-Bytes-Out",
    "EC2-Instances-DataTransfer-Out-Bytes",
    "RDS-DataTransfer-Out-Bytes",
    "VPN-DataTransfer-Out-Bytes",
    "DataTransfer-Out-Bytes (Internet)",
    "DataTransfer-Out-Bytes (Region-to-Region)",
    "DataTransfer-Out-Bytes (Inter-Region)",
    "DataTransfer-Out-Bytes (AZ-to-AZ)",
)

# Matches a usage type's region prefix, such as EU or USW2.
_REGION_PREFIX_PATTERN = r"\A[A-Z]{2,4}\d?-"

COST_KEYS = ("usage_date", "service_code", "usage_type", "region", "resource_id")
COST_COLUMN = "daily_egress_cost_usd"
USAGE_COLUMN = "daily_egress_usage_amount"
DAILY_COST_COLUMNS = (*COST_KEYS, COST_COLUMN, USAGE_COLUMN)


def egress_line_items(
    billing: DataFrame,
    usage_types: Sequence[str] = EGRESS_USAGE_TYPES,
    allow_region_prefix: bool = False,
) -> DataFrame:
    """Filter raw line items to exact matches of ``usage_types``, optionally allowing a region prefix."""
    usage_type = F.col("line_item_usage_type")
    is_egress = usage_type.isin(*usage_types)
    if allow_region_prefix:
        is_egress |= usage_type.rlike(
            rf"{_REGION_PREFIX_PATTERN}(?:{'|'.join(map(re.escape, usage_types))})\z"
        )
    return billing.filter(is_egress)


def normalize_billing(billing: DataFrame) -> DataFrame:
    """Rename raw billing columns and add parsed date, hour and amount columns. Unparseable values become null."""
    usage_start = F.col("line_item_usage_start_date")
    return billing.withColumnsRenamed(
        {
            "line_item_usage_account_id": "account_id",
            "product_servicecode": "service_code",
            "line_item_usage_type": "usage_type",
            "product_region": "region",
            "line_item_resource_id": "resource_id",
            "resource_tags_user_application": "application",
        }
    ).withColumns(
        {
            "usage_date": billing_date(usage_start),
            "usage_hour": billing_hour(usage_start),
            "unblended_cost": parse_amount(F.col("line_item_unblended_cost")),
            "blended_cost": parse_amount(F.col("line_item_blended_cost")),
            "usage_amount": parse_amount(F.col("line_item_usage_amount")),
        }
    )


def egress_costs(billing: DataFrame, allow_region_prefix: bool = False) -> DataFrame:
    """Return one row per egress line item, using the column names of the daily cost table.

    Reports that only sum costs can use these rows in place of daily aggregates to avoid a shuffle.
    """
    line_items = normalize_billing(
        egress_line_items(billing, allow_region_prefix=allow_region_prefix)
    )
    return line_items.withColumnsRenamed(
        {"unblended_cost": COST_COLUMN, "usage_amount": USAGE_COLUMN}
    )


def sum_costs(costs: DataFrame, keys: Sequence[str] = COST_KEYS) -> DataFrame:
    """Sum cost and usage by ``keys``. A sum is null only if all of its inputs are null."""
    return costs.groupBy(*keys).agg(
        total(COST_COLUMN).alias(COST_COLUMN), total(USAGE_COLUMN).alias(USAGE_COLUMN)
    )


def daily_egress_costs(
    billing: DataFrame,
    extra_keys: Sequence[str] = (),
    allow_region_prefix: bool = False,
) -> DataFrame:
    """Aggregate egress cost and usage by date, service, usage type, region, resource and any ``extra_keys``."""
    return sum_costs(
        egress_costs(billing, allow_region_prefix), (*COST_KEYS, *extra_keys)
    )


def split_region_prefix(costs: DataFrame) -> DataFrame:
    """Split ``usage_type`` into ``base_usage_type`` and ``region_prefix``.

    Types in ``EGRESS_USAGE_TYPES`` are not split, so a service prefix such as ``RDS`` is not mistaken for a region.
    """
    usage_type = F.col("usage_type")
    has_prefix = ~usage_type.isin(*EGRESS_USAGE_TYPES)
    return costs.withColumns(
        {
            "base_usage_type": F.when(
                has_prefix, F.regexp_replace(usage_type, _REGION_PREFIX_PATTERN, "")
            ).otherwise(usage_type),
            "region_prefix": F.when(has_prefix, F.substring_index(usage_type, "-", 1)),
        }
    )


def _build_quality_checks() -> dict[str, Column]:
    return {
        "bad_start": billing_date(F.col("line_item_usage_start_date")).isNull(),
        "bad_unblended_cost": parse_amount(F.col("line_item_unblended_cost")).isNull(),
        "bad_blended_cost": parse_amount(F.col("line_item_blended_cost")).isNull(),
        "bad_usage_amount": parse_amount(F.col("line_item_usage_amount")).isNull(),
    }


def get_invalid_lines(billing: DataFrame) -> DataFrame:
    """Return line items with a missing or unparseable start date or amount, listing failed checks in ``reasons``."""
    reasons = F.concat_ws(
        ",",
        *(
            F.when(is_invalid, name)
            for name, is_invalid in _build_quality_checks().items()
        ),
    )
    return billing.filter(reasons != "").withColumn("reasons", F.split(reasons, ","))


def delivery_quality(billing: DataFrame) -> DataFrame:
    """Count line items, failures of each data quality check, missing resource IDs and credits per delivery."""
    checks = _build_quality_checks()
    return (
        billing.withColumns(checks)
        .groupBy("delivered_at")
        .agg(
            F.count("*").alias("line_count"),
            *(F.count_if(name).alias(name) for name in checks),
            F.count_if(F.greatest(*checks)).alias("bad_lines"),
            F.count_if(~has_text(F.col("line_item_resource_id"))).alias(
                "missing_resource"
            ),
            F.count_if(
                is_negative(parse_amount(F.col("line_item_unblended_cost")))
            ).alias("credit_lines"),
        )
    )


def restated_dates(restatements: DataFrame) -> DataFrame:
    """Return the latest ``delivered_at`` for each restated ``usage_date``, including non-egress usage."""
    dated_items = normalize_billing(restatements).filter(
        F.col("usage_date").isNotNull()
    )
    return dated_items.groupBy("usage_date").agg(
        F.max("delivered_at").alias("delivered_at")
    )


def aggregate_restatements(restatements: DataFrame) -> DataFrame:
    """Aggregate each restatement into daily cost rows with ``delivered_at`` and ``line_count``.

    Non-egress line items collapse into one row per date with a null usage type, which records that the
    restatement covers that date.
    """
    line_items = normalize_billing(restatements).dropna(
        subset=["usage_date", "delivered_at"]
    )
    is_egress = F.col("usage_type").isin(*EGRESS_USAGE_TYPES)
    line_items = line_items.withColumns(
        {
            name: F.when(is_egress, F.col(name))
            for name in (*COST_KEYS[1:], "unblended_cost", "usage_amount")
        }
    )
    return line_items.groupBy(*COST_KEYS, "delivered_at").agg(
        total("unblended_cost").alias(COST_COLUMN),
        total("usage_amount").alias(USAGE_COLUMN),
        F.count("*").alias("line_count"),
    )


def with_primary_account(daily_costs: DataFrame, billing: DataFrame) -> DataFrame:
    """Add the ``account_id`` that contributes the most cost to each daily row, breaking ties by lowest ID."""
    line_items = lookup_join(
        egress_costs(billing), daily_costs.select(*COST_KEYS), COST_KEYS, "left_semi"
    )
    account_costs = line_items.groupBy(*COST_KEYS, "account_id").agg(
        exact_sum(COST_COLUMN).alias("cost")
    )
    order_by = [
        as_double(F.col("cost")).desc_nulls_last(),
        F.desc("cost"),
        F.asc_nulls_last("account_id"),
    ]
    return lookup_join(
        daily_costs,
        top_n_per_group(account_costs, COST_KEYS, order_by, 1).drop("cost", "place"),
        COST_KEYS,
    )


def restatement_deltas(billing: DataFrame, restatements: DataFrame) -> DataFrame:
    """Return the daily cost rows added, removed or changed in cost by the latest restatement of each date.

    Both versions are unioned and aggregated together, so null keys match and costs are compared as exact sums.
    """
    latest_deliveries = broadcast_if_small(restated_dates(restatements))
    original = lookup_join(
        egress_costs(billing), latest_deliveries, ["usage_date"], "left_semi"
    )
    restated = lookup_join(
        egress_costs(restatements),
        latest_deliveries,
        ["usage_date", "delivered_at"],
        "left_semi",
    )
    versions = original.select(
        *COST_KEYS, F.col(COST_COLUMN).alias("old"), F.lit(False).alias("restated")
    ).unionByName(
        restated.select(
            *COST_KEYS, F.col(COST_COLUMN).alias("new"), F.lit(True).alias("restated")
        ),
        allowMissingColumns=True,
    )
    comparison = versions.groupBy(*COST_KEYS).agg(
        exact_sum("old").alias("old"),
        exact_sum("new").alias("new"),
        F.bool_and("restated").alias("only_new"),
        F.bool_or("restated").alias("any_new"),
    )
    old_cost, new_cost = F.col("old"), F.col("new")
    delta = difference(
        F.coalesce(new_cost, exact_sum_literal(0)),
        F.coalesce(old_cost, exact_sum_literal(0)),
    )
    change_type = (
        F.when(F.col("only_new"), "added")
        .when(~F.col("any_new"), "removed")
        .when((delta != 0) | (old_cost.isNull() != new_cost.isNull()), "changed")
    )
    return comparison.filter(change_type.isNotNull()).select(
        *COST_KEYS,
        change_type.alias("difference"),
        as_double(old_cost).alias("old_cost_usd"),
        as_double(new_cost).alias("new_cost_usd"),
        delta.alias("delta_usd"),
    )
