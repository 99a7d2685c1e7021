"""Egress traffic reports. ``traffic`` parameters accept either hourly aggregates or individual flow records."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from outfall.functions.amounts import decimal_literal, safe_divide
from outfall.functions.times import SECONDS_PER_HOUR, start_timestamp
from outfall.operators.flows import (
    BYTES_COLUMN,
    FLOW_COUNT_COLUMN,
    MEASURE_COLUMNS,
    PACKETS_COLUMN,
    egress_traffic,
    sum_traffic,
    sums,
)
from outfall.operators.joins import lookup_join, top_k
from outfall.operators.quantiles import approximate_quantiles
from outfall.workspace import materialize

# 2**14 HyperLogLog registers give a standard error of 0.8 percent.
_DISTINCT_SKETCH_BITS = 14


def _hour_start() -> Column:
    return start_timestamp(F.col("flow_date"), F.col("flow_hour")).alias("hour_start")


def hourly_bytes_trend(traffic: DataFrame) -> DataFrame:
    """Sum bytes, packets and flow counts per hour."""
    return sum_traffic(traffic, ("flow_date", "flow_hour")).select(
        _hour_start(), *MEASURE_COLUMNS
    )


def aggregate_by_interface_hour(traffic: DataFrame) -> DataFrame:
    """Aggregate volume and distinct destinations per interface and hour as non-null detector training features."""
    return traffic.groupBy("network_interface_id", _hour_start()).agg(
        F.sum(BYTES_COLUMN).alias(BYTES_COLUMN),
        F.zeroifnull(F.sum(PACKETS_COLUMN)).alias(PACKETS_COLUMN),
        F.sum(FLOW_COUNT_COLUMN).alias(FLOW_COUNT_COLUMN),
        F.count_distinct("destination_ip").alias("destination_count"),
    )


def traffic_profile(
    traffic: DataFrame,
    dimensions: Sequence[str] = ("source_ip", "destination_ip", "destination_port"),
) -> DataFrame:
    """Aggregate traffic by each dimension and compute each value's share of total bytes."""
    dimension_structs = [
        F.struct(
            F.lit(name).alias("dimension"),
            F.col(name).cast("string").alias("dimension_value"),
        )
        for name in dimensions
    ]
    unpivoted = traffic.select(F.inline(F.array(*dimension_structs)), *MEASURE_COLUMNS)
    profile = materialize(sum_traffic(unpivoted, ("dimension", "dimension_value")))
    total_bytes = (
        profile.filter(F.col("dimension") == dimensions[0])
        .agg(F.sum(BYTES_COLUMN))
        .scalar()
    )
    return profile.withColumn(
        "byte_share", safe_divide(F.col(BYTES_COLUMN), total_bytes)
    )


def top_destinations(traffic: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` destination IPs by bytes, with the distinct source interface count for each."""
    destinations = traffic.groupBy("destination_ip").agg(
        *sums(BYTES_COLUMN, FLOW_COUNT_COLUMN),
        F.count_distinct("network_interface_id").alias("interface_count"),
    )
    return top_k(destinations, BYTES_COLUMN, "destination_ip", k)


def heavy_hitter_destinations(traffic: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Return the destinations that receive at least ``min_share`` of a day's bytes.

    The sums are exact. Partial aggregation already reduces the shuffle as a frequency sketch would,
    and Spark's built-in sketch counts rows and cannot weight them by bytes.
    """
    destinations = traffic.groupBy("flow_date", "destination_ip").agg(
        F.sum(BYTES_COLUMN).alias("estimated_bytes")
    )
    daily_totals = destinations.groupBy("flow_date").agg(
        F.sum("estimated_bytes").alias("day_egress_bytes")
    )
    return (
        lookup_join(destinations, daily_totals, ["flow_date"])
        .filter(
            F.zeroifnull("estimated_bytes")
            >= decimal_literal(min_share) * F.zeroifnull("day_egress_bytes")
        )
        .select("flow_date", "destination_ip", "day_egress_bytes", "estimated_bytes")
    )


def approximate_distinct_destinations(traffic: DataFrame) -> DataFrame:
    """Estimate distinct destinations per VPC and day, plus a null-date rollup row for the whole period.

    The rollup is the union of the daily HLL sketches, so the input is scanned only once.
    """
    daily_sketches = traffic.groupBy("vpc_id", "flow_date").agg(
        *sums(FLOW_COUNT_COLUMN),
        F.hll_sketch_agg("destination_ip", _DISTINCT_SKETCH_BITS).alias("sketch"),
    )
    rollup_dates = F.explode(F.array_distinct(F.array("flow_date", F.lit(None))))
    estimate = F.hll_sketch_estimate(F.hll_union_agg("sketch"))
    return (
        daily_sketches.withColumn("flow_date", rollup_dates)
        .groupBy("vpc_id", "flow_date")
        .agg(*sums(FLOW_COUNT_COLUMN), estimate.alias("destination_estimate"))
    )


def approximate_flow_sizes(records: DataFrame) -> DataFrame:
    """Compute the approximate p50, p90 and p99 and the exact maximum of egress flow size per port and protocol."""
    return (
        egress_traffic(records)
        .groupBy("destination_port", "protocol")
        .agg(
            *sums(FLOW_COUNT_COLUMN),
            F.max(BYTES_COLUMN).alias("max_bytes"),
            *approximate_quantiles(BYTES_COLUMN, {"p50": 0.5, "p90": 0.9, "p99": 0.99}),
        )
    )


def sustained_transfers(
    records: DataFrame, gap_seconds: int = 600, min_seconds: int = SECONDS_PER_HOUR
) -> DataFrame:
    """Sessionize egress by interface and destination, keeping sessions that last at least ``min_seconds``.

    A gap longer than ``gap_seconds`` starts a new session. Records that start in the same ``gap_seconds`` time
    bucket always share a session, so they are pre-aggregated. The window sees one row per bucket, even for hot keys.
    """
    session_keys = ("interface_id", "destination_ip")
    start, end = F.col("start"), F.col("end")
    time_buckets = (
        egress_traffic(records)
        .withColumnRenamed("network_interface_id", "interface_id")
        .groupBy(*session_keys, F.floor(F.col("start_epoch") / gap_seconds))
        .agg(
            F.min("start_epoch").alias("start"),
            F.max(F.greatest("start_epoch", "end_epoch")).alias("end"),
            *sums(BYTES_COLUMN, FLOW_COUNT_COLUMN),
        )
    )
    window_spec = Window.partitionBy(*session_keys).orderBy(start)
    max_previous_end = F.max(end).over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        time_buckets.withColumn("after_pause", start - gap_seconds > max_previous_end)
        .withColumn("transfer", F.count_if("after_pause").over(window_spec))
        .groupBy(*session_keys, "transfer")
        .agg(
            F.min(start).alias("start"),
            F.max(end).alias("end"),
            *sums(BYTES_COLUMN, FLOW_COUNT_COLUMN),
        )
        .filter(end >= start + min_seconds)
        .select(
            *session_keys,
            F.timestamp_seconds(start).alias("transfer_start"),
            F.timestamp_seconds(end).alias("transfer_end"),
            BYTES_COLUMN,
            FLOW_COUNT_COLUMN,
        )
    )


def to_destination_observations(records: DataFrame) -> DataFrame:
    """Convert each egress record to a timestamped observation of its VPC and destination IP."""
    return egress_traffic(records).select(
        "vpc_id",
        "destination_ip",
        *(
            F.timestamp_seconds("start_epoch").alias(name)
            for name in ("first_seen", "last_seen")
        ),
        F.col("network_interface_id").alias("first_interface_id"),
    )


def sighting_span() -> list[Column]:
    """Return aggregate expressions for the first and last seen times and the earliest observation's interface."""
    earliest = F.min(F.struct("first_seen", "first_interface_id"))
    return [
        earliest["first_seen"].alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        earliest["first_interface_id"].alias("first_interface_id"),
    ]


def merge_destination_observations(observations: DataFrame) -> DataFrame:
    """Compute the first and last seen times and the first source interface per VPC and destination IP.

    The result can be merged with further :func:`to_destination_observations` output, and merging is idempotent.
    """
    return observations.groupBy("vpc_id", "destination_ip").agg(*sighting_span())
