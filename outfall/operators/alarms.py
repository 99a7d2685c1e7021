"""Static daily cost threshold alarms per account, as a backstop for the learned anomaly detector."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from outfall.functions.amounts import (
    merge_exact_sums,
    as_double,
    difference,
    exact_sum_literal,
    exact_sum,
)
from outfall.operators.billing import normalize_billing

OK = "OK"
ALARM = "ALARM"
INSUFFICIENT_DATA = "INSUFFICIENT_DATA"

ALARM_KEYS = ("account_id", "usage_date")

# Sentinel timestamps in microseconds that sort before and after all deliveries. Null delivery times map to _AFTER.
_BEFORE, _AFTER = -(1 << 63), (1 << 63) - 1


@dataclass(frozen=True)
class AlarmRule:
    """The line items to monitor and the daily blended cost in USD above which the alarm triggers."""

    threshold: float = 100.0
    service: str = "Elastic Compute Cloud"
    usage_type: str = "DataTransfer-Out-Bytes"


def get_monitored_costs(billing: DataFrame, rule: AlarmRule) -> DataFrame:
    """Return the account, date, ``delivered_at`` and ``blended_cost`` of dated line items that match the rule."""
    matches_rule = (F.col("service_code") == rule.service) & (
        F.col("usage_type") == rule.usage_type
    )
    line_items = normalize_billing(billing).filter(
        matches_rule & F.col("usage_date").isNotNull()
    )
    return line_items.select(*ALARM_KEYS, "delivered_at", "blended_cost")


def _with_alarm_state(daily_costs: DataFrame, rule: AlarmRule) -> DataFrame:
    """Add ``state`` and ``blended_cost_usd``, derived from the exact sum in ``blended_cost``."""
    cost = F.col("blended_cost")
    exceeds_threshold = difference(cost, exact_sum_literal(rule.threshold)) > 0
    state = (
        F.when(cost.isNull(), INSUFFICIENT_DATA)
        .when(exceeds_threshold, ALARM)
        .otherwise(OK)
    )
    return daily_costs.withColumns(
        {"blended_cost_usd": as_double(cost), "state": state}
    )


def cost_alarm(billing: DataFrame, rule: AlarmRule = AlarmRule()) -> DataFrame:
    """Compute the monitored cost and alarm state per account and day."""
    daily_costs = (
        get_monitored_costs(billing, rule)
        .groupBy(*ALARM_KEYS)
        .agg(exact_sum("blended_cost").alias("blended_cost"))
    )
    return _with_alarm_state(daily_costs, rule).drop("blended_cost")


def mark_transitions(
    alarm_states: DataFrame, partition_cols: Sequence[str] = ("account_id",)
) -> DataFrame:
    """Add ``previous_state`` and ``is_transition``.

    Each series starts in the OK state, and the last known state carries forward over days without data.
    """
    known_state = F.nullif(F.col("state"), F.lit(INSUFFICIENT_DATA))
    preceding_window = (
        Window.partitionBy(*partition_cols)
        .orderBy("usage_date")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    previous_state = F.coalesce(
        F.last(known_state, ignorenulls=True).over(preceding_window), F.lit(OK)
    )
    return alarm_states.withColumn("previous_state", previous_state).withColumn(
        "is_transition",
        known_state.isNotNull() & (known_state != F.col("previous_state")),
    )


def alarm_transitions(alarm_states: DataFrame) -> DataFrame:
    """Return the days on which an account entered ALARM or returned to OK."""
    transitions = mark_transitions(alarm_states).filter("is_transition")
    return transitions.select(
        *ALARM_KEYS, "previous_state", "state", "blended_cost_usd"
    )


def revisions(
    existing_totals: DataFrame, costs: DataFrame, rule: AlarmRule
) -> DataFrame:
    """Compute the changes that each delivery of monitored ``costs`` makes to its accounts' daily ``existing_totals``.

    Returns one row per ``delivered_at`` and day whose cost, state or transition changed. ``before`` holds the previous
    values and ``is_final`` marks the day's last revision. Line items are pre-aggregated by account, day and delivery.
    """
    by_delivery = costs.groupBy(
        *ALARM_KEYS,
        F.coalesce(F.unix_micros("delivered_at"), F.lit(_AFTER)).alias("since"),
    )
    partial_sums = by_delivery.agg(exact_sum("blended_cost").alias("part")).union(
        existing_totals.select(*ALARM_KEYS, F.lit(_BEFORE), "blended_cost")
    )
    snapshots = (
        partial_sums.withColumn(
            "moments", F.collect_set("since").over(Window.partitionBy("account_id"))
        )
        .withColumn(
            "moment", F.explode(F.filter("moments", lambda ts: ts >= F.col("since")))
        )
        .groupBy(*ALARM_KEYS, "moment")
        .agg(merge_exact_sums(F.col("part")).alias("blended_cost"))
    )
    tracked_values = F.struct("blended_cost", "state", "is_transition")
    delivery_window = Window.partitionBy(*ALARM_KEYS).orderBy("moment")
    return (
        mark_transitions(_with_alarm_state(snapshots, rule), ("account_id", "moment"))
        .withColumn("before", F.lag(tracked_values).over(delivery_window))
        .filter(
            (F.col("moment") != _BEFORE) & ~tracked_values.eqNullSafe(F.col("before"))
        )
        .withColumn("is_final", F.lead("moment").over(delivery_window).isNull())
        .withColumn(
            "delivered_at", F.timestamp_micros(F.nullif(F.col("moment"), F.lit(_AFTER)))
        )
    )


def notices(alarm_revisions: DataFrame) -> DataFrame:
    """Build notifications for the :func:`revisions` that add, reverse or withdraw a state transition."""
    transition, previous_transition = (
        F.when(F.col(f"{prefix}is_transition"), F.col(f"{prefix}state"))
        for prefix in ("", "before.")
    )
    notice = (
        F.when(transition == ALARM, "entered_alarm")
        .when(transition == OK, "returned_to_ok")
        .otherwise("withdrawn")
    )
    is_revision = F.col("before").isNotNull().alias("is_revision")
    return alarm_revisions.filter(~transition.eqNullSafe(previous_transition)).select(
        "delivered_at",
        *ALARM_KEYS,
        notice.alias("notice"),
        "state",
        "blended_cost_usd",
        is_revision,
    )
