"""Attribute costs by joining billed cost, observed traffic and the network interface inventory.

Traffic is always aggregated before it is joined, so high-volume interfaces contribute few rows to a join.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from outfall.functions.amounts import safe_divide, total
from outfall.functions.identifiers import parse_arn, bucket_name, resource_name
from outfall.functions.text import has_text
from outfall.operators.billing import COST_COLUMN, USAGE_COLUMN
from outfall.operators.cost_reports import dated
from outfall.operators.flows import (
    BYTES_COLUMN,
    FLOW_COUNT_COLUMN,
    PACKETS_COLUMN,
    sums,
)
from outfall.operators.joins import broadcast_if_small, lookup_join
from outfall.workspace import materialize

_RESOURCE_DAY_KEYS = ["resource_id", "usage_date"]


def join_costs_and_flows(daily_costs: DataFrame, traffic: DataFrame) -> DataFrame:
    """Join each daily cost row to the traffic totals for its date."""
    daily_traffic = (
        traffic.groupBy(F.col("flow_date").alias("usage_date"))
        .agg(
            F.sum(BYTES_COLUMN).alias("day_egress_bytes"),
            F.sum(PACKETS_COLUMN).alias("day_egress_packets"),
            F.sum(FLOW_COUNT_COLUMN).alias("day_flow_count"),
        )
        .transform(dated)
    )
    return lookup_join(daily_costs, broadcast_if_small(daily_traffic), ["usage_date"])


def with_owners(traffic: DataFrame, interfaces: DataFrame) -> DataFrame:
    """Add the ``resource_id`` and ``application`` that own each row's interface, and a ``known_interface`` flag."""
    owners = interfaces.select("interface_id", "resource_id", "application")
    joined = traffic.join(
        owners, F.col("network_interface_id") == F.col("interface_id"), "left"
    )
    return joined.withColumn("known_interface", F.col("interface_id").isNotNull()).drop(
        "interface_id"
    )


def flows_by_owner(traffic: DataFrame, interfaces: DataFrame) -> DataFrame:
    """Aggregate daily traffic by owning resource and application. Unknown interfaces form a separate group."""
    per_interface = traffic.groupBy("flow_date", "network_interface_id").agg(
        *sums(BYTES_COLUMN, FLOW_COUNT_COLUMN)
    )
    return (
        with_owners(per_interface, interfaces)
        .groupBy("flow_date", "known_interface", "resource_id", "application")
        .agg(
            *sums(BYTES_COLUMN, FLOW_COUNT_COLUMN),
            F.count("*").alias("interface_count"),
        )
    )


def _aggregate_owned_traffic(traffic: DataFrame, interfaces: DataFrame) -> DataFrame:
    """Aggregate traffic by date, destination and interface, keeping interfaces with a non-blank ``resource_id``."""
    usage_date = F.col("flow_date").alias("usage_date")
    totals = traffic.groupBy("network_interface_id", usage_date, "destination_ip").agg(
        *sums(BYTES_COLUMN, FLOW_COUNT_COLUMN)
    )
    owned_traffic = with_owners(totals, interfaces).filter(
        has_text(F.col("resource_id"))
    )
    return owned_traffic.select(
        *_RESOURCE_DAY_KEYS, "destination_ip", BYTES_COLUMN, FLOW_COUNT_COLUMN
    )


def reconcile_billed_and_observed(
    costs: DataFrame, traffic: DataFrame, interfaces: DataFrame
) -> DataFrame:
    """Compare billed and observed egress per resource and day, keeping unmatched rows from both sides."""
    billed = (
        dated(costs)
        .filter(has_text(F.col("resource_id")))
        .groupBy(*_RESOURCE_DAY_KEYS)
        .agg(
            total(COST_COLUMN).alias("cost_usd"),
            total(USAGE_COLUMN).alias("billed_bytes"),
        )
    )
    observed = (
        _aggregate_owned_traffic(traffic, interfaces)
        .groupBy(*_RESOURCE_DAY_KEYS)
        .agg(
            F.sum(BYTES_COLUMN).alias("observed_bytes"),
            *sums(FLOW_COUNT_COLUMN),
            F.count_distinct("destination_ip").alias("destination_count"),
        )
    )
    return (
        billed.join(observed, _RESOURCE_DAY_KEYS, "full")
        .fillna(0, ["observed_bytes", FLOW_COUNT_COLUMN, "destination_count"])
        .withColumn(
            "observed_share",
            safe_divide(F.col("observed_bytes"), F.col("billed_bytes")),
        )
    )


def cost_by_destination(
    costs: DataFrame, traffic: DataFrame, interfaces: DataFrame
) -> DataFrame:
    """Allocate each resource's daily cost to its destinations in proportion to the bytes sent.

    Cost without observed traffic is assigned to a null destination, so daily totals still match the billed cost.
    """
    owned_traffic = materialize(
        _aggregate_owned_traffic(traffic, interfaces).drop(FLOW_COUNT_COLUMN)
    )
    billed = (
        dated(costs)
        .groupBy(*_RESOURCE_DAY_KEYS)
        .agg(total(COST_COLUMN).alias("cost"))
        .filter(F.col("cost").isNotNull())
    )
    daily_bytes = owned_traffic.groupBy(*_RESOURCE_DAY_KEYS).agg(
        F.sum(BYTES_COLUMN).alias("day_bytes")
    )
    billed = materialize(billed.join(daily_bytes, _RESOURCE_DAY_KEYS, "left"))

    allocated_costs = lookup_join(
        owned_traffic, billed, _RESOURCE_DAY_KEYS, "inner"
    ).select(
        "usage_date",
        "destination_ip",
        (F.col("cost") * safe_divide(F.col(BYTES_COLUMN), F.col("day_bytes"))).alias(
            "cost"
        ),
        BYTES_COLUMN,
    )
    unallocated_costs = billed.filter(F.col("day_bytes").isNull()).select(
        "usage_date", "cost", F.lit(0).alias(BYTES_COLUMN)
    )
    return (
        allocated_costs.unionByName(unallocated_costs, allowMissingColumns=True)
        .groupBy("usage_date", "destination_ip")
        .agg(
            F.sum("cost").alias("attributed_cost_usd"),
            F.sum(BYTES_COLUMN).alias("attributed_bytes"),
        )
    )


def resource_id_parts(resource_ids: DataFrame) -> DataFrame:
    """Parse each distinct non-blank ``resource_id`` into the names and types used for lookups and remediation."""
    resource_id = F.col("resource_id")
    return (
        resource_ids.select(resource_id)
        .filter(has_text(resource_id))
        .distinct()
        .withColumns(
            {
                "resource_name": resource_name(resource_id),
                "bucket_name": F.when(
                    resource_id.contains(":::"), bucket_name(resource_id)
                ),
                **parse_arn(resource_id),
            }
        )
    )
