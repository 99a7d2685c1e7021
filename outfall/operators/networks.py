"""Classify traffic by destination network and trace relay paths through internal networks."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from outfall.functions.addresses import (
    ipv4_to_long,
    long_to_ipv4,
    in_ranges,
    is_ipv4,
    is_ipv4_cidr,
    is_private,
    cidr_bounds,
)
from outfall.functions.times import epoch_date
from outfall.operators.flows import accepted_flows
from outfall.operators.graph import find_nearest_origins
from outfall.operators.joins import broadcast_if_small
from outfall.workspace import materialize

# Bucket ranges by every /16 block they overlap to turn a range join into an equi-join.
_BLOCK_BITS = 16


def _remove_nested_ranges(
    vpc_ranges: DataFrame, scope_keys: Sequence[str]
) -> DataFrame:
    """Return the valid CIDR ranges per ``scope_keys`` and block, dropping ranges contained in another.

    CIDR ranges are either nested or disjoint, so an address matches at most one remaining range.
    """
    range_start, range_end = cidr_bounds(F.col("cidr"))
    blocks = F.sequence(
        F.shiftright("first", _BLOCK_BITS), F.shiftright("last", _BLOCK_BITS)
    )
    block_window = Window.partitionBy(*scope_keys, "block").orderBy(
        "first", F.desc("last")
    )
    max_previous_end = F.max("last").over(
        block_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        vpc_ranges.filter(is_ipv4_cidr(F.col("cidr")))
        .select(*scope_keys, range_start.alias("first"), range_end.alias("last"))
        .distinct()
        .withColumn("block", F.explode(blocks))
        .withColumn("covered_to", F.coalesce(max_previous_end, F.lit(-1)))
        .filter("last > covered_to")
        .select(F.struct(*scope_keys, "block", "first", "last").alias("range"))
    )


def _mark_in_range(
    records: DataFrame,
    flag_column: str,
    vpc_ranges: DataFrame,
    scope_keys: Sequence[str],
) -> DataFrame:
    address = F.col("_address")
    ip_range = F.col("range")
    join_conditions = [
        *(F.col(column) == ip_range[column] for column in scope_keys),
        F.shiftright(address, _BLOCK_BITS) == ip_range["block"],
        address.between(ip_range["first"], ip_range["last"]),
    ]
    joined = records.join(
        broadcast_if_small(_remove_nested_ranges(vpc_ranges, scope_keys)),
        join_conditions,
        "left",
    )
    return joined.withColumn(flag_column, ip_range.isNotNull()).drop("range")


def with_reach(records: DataFrame, vpc_ranges: DataFrame) -> DataFrame:
    """Filter to records with a valid IPv4 destination and add ``reach``: own_vpc, other_vpc, private or public."""
    destination = F.col("dstaddr")
    flagged = records.filter(is_ipv4(destination)).withColumn(
        "_address", ipv4_to_long(destination)
    )
    flagged = _mark_in_range(flagged, "_own", vpc_ranges, ["vpc_id"])
    flagged = _mark_in_range(flagged, "_listed", vpc_ranges, [])
    reach = (
        F.when(F.col("_own"), "own_vpc")
        .when(F.col("_listed"), "other_vpc")
        .when(in_ranges(destination), "private")
    )
    return flagged.withColumn("reach", reach.otherwise("public")).drop(
        "_address", "_own", "_listed"
    )


def traffic_by_reach(records: DataFrame, vpc_ranges: DataFrame) -> DataFrame:
    """Aggregate accepted traffic by date, VPC and ``reach``."""
    return (
        with_reach(accepted_flows(records), vpc_ranges)
        .groupBy(epoch_date(F.col("start_epoch")).alias("flow_date"), "vpc_id", "reach")
        .agg(F.sum("bytes").alias("total_bytes"), F.count("*").alias("flow_count"))
    )


def compute_relay_hops(records: DataFrame) -> DataFrame:
    """Find each private address's nearest exit node (an address with egress traffic) and the hop count to it.

    Runs a multi-source BFS from the exit nodes over the reversed internal traffic graph. Addresses are encoded
    as integers during the search, which keeps rows small and breaks ties by the numerically lowest exit address.
    """
    source = F.col("srcaddr")
    destination = F.col("dstaddr")
    # Map external destinations to null so each exit node's egress deduplicates to a single row.
    edges = materialize(
        accepted_flows(records)
        .filter(is_private(source) & is_ipv4(destination))
        .select(source, F.when(in_ranges(destination), destination).alias("dstaddr"))
        .distinct()
        .select(
            ipv4_to_long(source).alias("sender"),
            ipv4_to_long(destination).alias("receiver"),
        )
    )
    is_internal = F.col("receiver").isNotNull()
    exit_nodes = edges.filter(~is_internal).select(F.col("sender").alias("node"))
    reversed_edges = edges.filter(is_internal).select(
        F.col("receiver").alias("node"), F.col("sender").alias("neighbour")
    )
    addresses = (
        edges.select(F.explode(F.array("sender", "receiver")).alias("node"))
        .dropna()
        .distinct()
    )
    return addresses.join(
        find_nearest_origins(exit_nodes, reversed_edges), "node", "left"
    ).select(
        long_to_ipv4(F.col("node")).alias("private_ip"),
        "hops",
        long_to_ipv4(F.col("origin")).alias("exit_ip"),
    )
