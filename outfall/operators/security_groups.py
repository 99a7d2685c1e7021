"""Detection of security groups exposed to the internet, directly or through other groups."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from outfall.operators.flows import BYTES_COLUMN, FLOW_COUNT_COLUMN, sums
from outfall.operators.graph import find_nearest_origins

# CIDR ranges that allow traffic from any address. Also pass "::/0" to cover IPv6.
OPEN_RANGES = ("0.0.0.0/0",)

_RULE_FIELDS = ("protocol", "from_port", "to_port")


def _is_open(permission: Column, open_ranges: Sequence[str]) -> Column:
    return F.arrays_overlap(permission["cidrs"], F.lit(list(open_ranges))).eqNullSafe(
        True
    )


def _non_open_ranges(permission: Column, open_ranges: Sequence[str]) -> Column:
    return F.filter(
        permission["cidrs"], lambda cidr: cidr.isNull() | ~cidr.isin(*open_ranges)
    )


def open_rules(open_ranges: Sequence[str] = OPEN_RANGES) -> Column:
    """Return an array of a group's open rules, each with its index and count of other CIDR ranges. Never null."""

    def build_open_rule(permission: Column, index: Column) -> Column:
        other_range_count = F.array_size(
            F.array_compact(_non_open_ranges(permission, open_ranges))
        )
        fields = (permission[name].alias(name) for name in _RULE_FIELDS)
        rule = F.struct(
            index.alias("rule_index"), *fields, other_range_count.alias("other_ranges")
        )
        return F.when(_is_open(permission, open_ranges), rule)

    return F.array_compact(
        F.transform(F.coalesce("permissions", F.array()), build_open_rule)
    )


def find_open_ingress_rules(
    groups_df: DataFrame, open_ranges: Sequence[str] = OPEN_RANGES
) -> DataFrame:
    """Return one row per ingress rule that is open to the internet, regardless of port."""
    rules_df = groups_df.select("group_id", "vpc_id", F.inline(open_rules(open_ranges)))
    return rules_df.select(
        "group_id", "rule_index", "vpc_id", *_RULE_FIELDS, "other_ranges"
    )


def find_open_groups(
    groups_df: DataFrame, open_ranges: Sequence[str] = OPEN_RANGES
) -> DataFrame:
    """Return the ``group_id`` of each group with at least one open rule."""
    return groups_df.filter(
        F.exists("permissions", lambda rule: _is_open(rule, open_ranges))
    ).select("group_id")


def find_exposed_interfaces(
    interfaces_df: DataFrame, groups_df: DataFrame, traffic_df: DataFrame
) -> DataFrame:
    """Return the network interfaces that belong to an open group, with their egress totals."""
    memberships_df = interfaces_df.select(
        "interface_id",
        "resource_id",
        F.explode(F.array_distinct("group_ids")).alias("group_id"),
    )
    exposed_df = (
        memberships_df.join(find_open_groups(groups_df), "group_id", "left_semi")
        .groupBy("interface_id", "resource_id")
        .agg(F.count("*").cast("int").alias("open_group_count"))
    )
    egress_df = traffic_df.groupBy(
        F.col("network_interface_id").alias("interface_id")
    ).agg(*sums(BYTES_COLUMN, FLOW_COUNT_COLUMN))
    return exposed_df.join(egress_df, "interface_id", "left").fillna(
        0, [BYTES_COLUMN, FLOW_COUNT_COLUMN]
    )


def find_indirect_exposure(groups_df: DataFrame) -> DataFrame:
    """For each group, find the nearest open group whose members can reach it through a chain of ingress rules."""
    source_groups = F.flatten(F.array_compact("permissions.source_groups"))
    edges_df = groups_df.select(
        F.explode(source_groups).alias("node"), F.col("group_id").alias("neighbour")
    )
    reachable_df = find_nearest_origins(
        find_open_groups(groups_df).toDF("node"), edges_df
    ).toDF("group_id", "hops", "origin_group_id")
    return groups_df.select("group_id").join(reachable_df, "group_id", "left")


def _with_revised_permissions(
    groups_df: DataFrame, targets_df: DataFrame, open_ranges: Sequence[str]
) -> DataFrame:
    """Add a ``revisions`` array holding each permission after revocation and the resulting ``effect``."""

    def revise_permission(permission: Column) -> Column:
        is_revoked = F.col("targeted").isNotNull() & _is_open(permission, open_ranges)
        remaining_cidrs = _non_open_ranges(permission, open_ranges)
        has_no_sources = (
            F.array_size(remaining_cidrs)
            + F.zeroifnull(F.array_size(permission["source_groups"]))
            == 0
        )
        return F.struct(
            F.when(is_revoked, permission.withField("cidrs", remaining_cidrs))
            .otherwise(permission)
            .alias("permission"),
            F.when(~is_revoked, "unchanged")
            .when(has_no_sources, "removed")
            .otherwise("narrowed")
            .alias("effect"),
        )

    target_flags_df = (
        targets_df.select("group_id").distinct().withColumn("targeted", F.lit(True))
    )
    return groups_df.join(target_flags_df, "group_id", "left").withColumn(
        "revisions", F.transform("permissions", revise_permission)
    )


def revocation_effects(
    groups_df: DataFrame,
    targets_df: DataFrame,
    open_ranges: Sequence[str] = OPEN_RANGES,
) -> DataFrame:
    """Return every rule as it would be after revoking the open ranges from the groups in ``targets_df``."""
    rules_df = _with_revised_permissions(groups_df, targets_df, open_ranges).select(
        "group_id", F.posexplode("revisions").alias("rule_index", "revision")
    )
    fields = (f"revision.permission.{name}" for name in (*_RULE_FIELDS, "cidrs"))
    return rules_df.filter("revision.permission IS NOT NULL").select(
        "group_id", "rule_index", *fields, "revision.effect"
    )


def revoke_open_ranges(
    groups_df: DataFrame,
    targets_df: DataFrame,
    open_ranges: Sequence[str] = OPEN_RANGES,
) -> DataFrame:
    """Remove open ranges from the target groups, preserving other ranges and dropping rules left with no sources."""
    retained_rules = F.filter(
        "revisions", lambda revision: revision["effect"] != "removed"
    )["permission"]
    return (
        _with_revised_permissions(groups_df, targets_df, open_ranges)
        .withColumn("permissions", retained_rules)
        .select(groups_df.columns)
    )
