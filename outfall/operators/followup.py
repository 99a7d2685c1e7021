"""Compare egress costs before and after planned remediations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from outfall.functions.amounts import (
    merge_exact_sums,
    as_double,
    difference,
    exact_sum_literal,
    exact_sum,
)
from outfall.functions.identifiers import bucket_name
from outfall.functions.text import has_text
from outfall.functions.times import utc_date
from outfall.operators.billing import COST_COLUMN
from outfall.operators.cost_reports import dated
from outfall.operators.joins import lookup_join
from outfall.operators.remediation import REMEDIATE_BUCKET, REMEDIATE_SECURITY_GROUP
from outfall.workspace import materialize


def compare_remediation_costs(
    plan: DataFrame, interfaces: DataFrame, costs: DataFrame, days: int = 7
) -> DataFrame:
    """Compare affected resources' costs in the ``days`` before and after each planned remediation's request date.

    A bucket remediation affects that bucket; a security group remediation affects the resources that own its
    interfaces. Costs are pre-aggregated by target and day before the join to the requests. ``is_complete``
    indicates whether the billing data spans both periods.
    """
    daily_costs = materialize(
        dated(costs)
        .groupBy("resource_id", "usage_date")
        .agg(exact_sum(COST_COLUMN).alias("cost"))
    )
    resource_costs = daily_costs.filter(has_text(F.col("resource_id")))
    group_members = interfaces.select(
        F.explode("group_ids").alias("target"), "resource_id"
    ).distinct()
    group_costs = lookup_join(
        group_members, resource_costs, ["resource_id"], "inner"
    ).withColumn("action", F.lit(REMEDIATE_SECURITY_GROUP))
    bucket_costs = resource_costs.withColumns(
        {"action": F.lit(REMEDIATE_BUCKET), "target": bucket_name(F.col("resource_id"))}
    )
    join_keys = ["action", "target", "usage_date"]
    target_costs = (
        group_costs.unionByName(bucket_costs)
        .groupBy(join_keys)
        .agg(merge_exact_sums(F.col("cost")).alias("cost"))
    )

    planned = plan.filter("status = 'planned'").withColumn(
        "request_date", utc_date(F.col("requested_at"))
    )
    remediations = planned.groupBy("action", "target", "request_date").agg(
        F.count_distinct("request_id").alias("request_count")
    )
    comparison_days = remediations.withColumn(
        "offset", F.explode(F.lit([*range(-days, 0), *range(1, days + 1)]))
    )
    joined = lookup_join(
        comparison_days.withColumn("usage_date", F.date_add("request_date", "offset")),
        target_costs,
        join_keys,
    )
    cost_before, cost_after = (
        F.coalesce(
            merge_exact_sums(F.when(F.col("offset") * sign > 0, F.col("cost"))),
            exact_sum_literal(0),
        )
        for sign in (-1, 1)
    )
    min_date, max_date = (
        daily_costs.agg(agg_func("usage_date")).scalar() for agg_func in (F.min, F.max)
    )
    is_complete = (
        F.col("request_date")
        .between(F.date_add(min_date, days), F.date_sub(max_date, days))
        .eqNullSafe(True)
    )
    return (
        joined.groupBy(remediations.columns)
        .agg(
            as_double(cost_before).alias("before_usd"),
            as_double(cost_after).alias("after_usd"),
            difference(cost_after, cost_before).alias("change_usd"),
        )
        .withColumn("is_complete", is_complete)
    )
