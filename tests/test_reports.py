"""Test reporting operators against hand-computed results, including options the named queries leave at default."""

from datetime import date, timedelta

from pyspark.sql import functions as F

from outfall.operators import (
    alarms,
    billing,
    context,
    cost_reports,
    features,
    flows,
    security_groups,
    triage,
)
from outfall.operators.alarms import AlarmRule
from outfall.operators.policy import FUNCTION, Policy, audit_resources
from tests.builders import (
    config_change,
    event,
    flow,
    make_dataframe,
    group,
    line,
    permission,
    values,
)
from tests.odd_rows import planned


def make_billing_df(spark, rows):
    return make_dataframe(spark, "billing_line_items", rows)


def make_daily_costs_df(spark, rows):
    return billing.daily_egress_costs(make_billing_df(spark, rows))


def daily_billing_lines(costs, **columns):
    return [
        line(f"2025-01-{day:02} 00:00:00", cost, amount=cost, **columns)
        for day, cost in enumerate(costs, 1)
        if cost
    ]


def test_egress_usage_types_match_exactly_unless_region_prefix_is_allowed(spark):
    usage_types = [
        *billing.EGRESS_USAGE_TYPES,
        "EU-DataTransfer-Out-Bytes",
        "datatransfer-out-bytes",
        None,
    ]
    billing_df = make_billing_df(
        spark, [line(usage_type=usage_type) for usage_type in usage_types]
    )
    assert billing.egress_line_items(billing_df).count() == 10
    assert billing.egress_line_items(billing_df, allow_region_prefix=True).count() == 11


def test_daily_costs_include_credits_and_ignore_invalid_amounts(spark):
    daily_df = make_daily_costs_df(
        spark,
        [
            line(cost="5"),
            line(cost="-2"),
            line(cost="abc"),
            line(cost="abc", resource=None),
        ],
    )
    assert values(daily_df, "resource_id", billing.COST_COLUMN) == [
        (None, None),
        ("i-1", 3.0),
    ]


def test_flows_are_grouped_by_start_hour(spark):
    flows_df = make_dataframe(
        spark,
        "flow_logs",
        [flow(f"2025-02-01 {time}") for time in ("10:00:00", "10:59:59", "11:00:00")],
    )
    assert values(flows.hourly_egress_flows(flows_df), "flow_hour", "flow_count") == [
        (10, 2),
        (11, 1),
    ]


def test_egress_flows_supports_custom_cidrs_and_source_filter(spark):
    flows_df = make_dataframe(
        spark,
        "flow_logs",
        [
            flow(bytes=1),
            flow(bytes=2, srcaddr="198.51.100.1"),
            flow(bytes=3, dstaddr="100.64.0.1"),
        ],
    )
    assert values(flows.egress_flows(flows_df, internal_source=True), "bytes") == [1, 3]
    assert values(
        flows.egress_flows(flows_df, ["10.0.0.0/8", "100.64.0.0/10"]), "bytes"
    ) == [1, 2]


def test_box_plot_statistics_and_outliers(spark):
    daily_df = make_daily_costs_df(spark, daily_billing_lines(["1", "2", "3", "10"]))
    assert values(cost_reports.cost_distribution(daily_df)) == [
        (4, 1.75, 2.5, 4.75, 1.0, 3.0, 1)
    ]
    assert values(
        cost_reports.cost_outliers(daily_df, k=0.1), billing.COST_COLUMN, "side"
    ) == [(1.0, "low"), (10.0, "high")]


def test_top_spenders_breaks_ties_by_resource_id(spark):
    line_items = [
        line(cost=cost, resource=name)
        for name, cost in [("c", "0.3"), ("b", "0.1"), ("b", "0.2"), ("a", "0.3")]
    ]
    top_df = cost_reports.top_spenders(make_daily_costs_df(spark, line_items), k=2)
    assert values(top_df, "place", "resource_id") == [(1, "a"), (2, "b")]


def test_cost_breakdown_returns_total_row_for_empty_input(spark):
    breakdown_df = cost_reports.cost_breakdown(
        billing.egress_costs(make_billing_df(spark, []))
    )
    assert values(breakdown_df, "breakdown", "total_cost_usd", "line_count") == [
        ("total", None, 0)
    ]


def test_cost_alarm_triggers_strictly_above_threshold(spark):
    billing_df = make_billing_df(
        spark,
        daily_billing_lines(["100", "100.01", "n/a", "150", "20"])
        + daily_billing_lines(["30"], service="S3"),
    )
    alarm_df = alarms.cost_alarm(billing_df)
    assert [state for _, state in values(alarm_df, "usage_date", "state")] == [
        "OK",
        "ALARM",
        "INSUFFICIENT_DATA",
        "ALARM",
        "OK",
    ]
    assert values(alarms.alarm_transitions(alarm_df), "usage_date", "state") == [
        (date(2025, 1, 2), "ALARM"),
        (date(2025, 1, 5), "OK"),
    ]
    assert values(alarms.cost_alarm(billing_df, AlarmRule(29.99, "S3")), "state") == [
        "ALARM"
    ]


def test_lags_use_calendar_days_and_rolling_average_uses_rows(spark):
    daily_df = make_daily_costs_df(
        spark, daily_billing_lines(["1", "2", None, "4", "5", "6", "7", "10"])
    )
    lags = values(
        features.lag_features(daily_df), "usage_amount", "usage_lag_1d", "usage_lag_7d"
    )
    assert (lags[2], lags[-1]) == ((4.0, None, None), (10.0, 7.0, 1.0))
    assert values(features.rolling_average(daily_df), "rolling_avg_7") == [None] * 6 + [
        5.0
    ]


def test_calendar_features_count_from_monday_and_use_iso_weeks(spark):
    dates_df = spark.createDataFrame(
        [(date(2024, 1, 6),), (date(2024, 12, 30),)], "usage_date date"
    )
    assert values(features.calendar_features(dates_df).drop("usage_date")) == [
        (0, 30, 12, 1, 0),
        (5, 6, 1, 1, 1),
    ]


def test_recent_config_changes_respects_lookback(spark):
    events_df = make_dataframe(
        spark, "workflow_events", [event(1, "2025-01-07 12:00"), event(2, "2025-03-01")]
    )
    history_df = make_dataframe(
        spark,
        "config_history",
        [config_change(1, "2025-01-06 11:59:59"), config_change(2, "2025-01-06 12:00")],
    )
    changes_df = context.recent_config_changes(
        events_df, history_df, lookback=timedelta(days=1)
    )
    assert values(changes_df, "event_id", "change_id") == [(1, 2), (2, None)]


def test_route_anomalies_accepts_custom_routes(spark):
    events_df = make_dataframe(
        spark,
        "workflow_events",
        [
            event(1, anomaly_type="EgressCostSpike"),
            event(2),
            event(3, anomaly_type=None),
        ],
    )
    routed_df = triage.route_anomalies(events_df, {"EgressCostSpike": "analyze"})
    assert values(routed_df, "event_id", "route") == [
        (1, "analyze"),
        (2, "manual_review"),
        (3, "manual_review"),
    ]


def test_build_alert_messages_accepts_custom_analyses(spark):
    events = [
        event(1),
        event(2),
        event(3, resource_id=None),
        event(4, anomaly_type=None),
        event(5, anomaly_type="S3_Public_Access"),
    ]
    analyses_df = spark.createDataFrame(
        [(1, "A {resource_id} loop"), (2, ""), (9, "unrelated")],
        "event_id long, analysis string",
    )
    alerts = values(
        triage.build_alert_messages(
            make_dataframe(spark, "workflow_events", events), analyses_df
        ),
        "event_id",
        "kind",
        "message",
    )
    assert [kind for _, kind, _ in alerts] == [
        "enriched",
        "analysis_failed",
        "analysis_failed",
        "manual_review",
    ]
    assert (
        "Cost Impact: $12.50\n" in alerts[0][2]
        and "---\nA {resource_id} loop\n\n" in alerts[0][2]
    )
    assert (
        alerts[3][2]
        == "Anomaly Type: N/A, Resource ID: i-1, Cost Impact: 12.50. Full details: {}"
    )


def test_open_ipv6_range_detection_is_opt_in(spark):
    groups_df = make_dataframe(
        spark, "security_groups", [group("sg-1", permission("::/0", "10.0.0.0/8"))]
    )
    assert security_groups.find_open_ingress_rules(groups_df).isEmpty()
    assert values(
        security_groups.find_open_ingress_rules(groups_df, ["0.0.0.0/0", "::/0"]),
        "other_ranges",
    ) == [1]


def test_policy_scope_and_limits_are_configurable(spark):
    changes_df = make_dataframe(
        spark,
        "resource_changes",
        [planned(FUNCTION, "f", {"function_name": "shop", "memory_size": 2048})],
    )
    assert audit_resources(changes_df).isEmpty()
    results_df = audit_resources(changes_df, Policy(scope="shop", max_memory_mb=2048))
    assert (
        results_df.count(),
        values(results_df.filter(F.col("passed")), "rule_name"),
    ) == (5, ["function_memory"])
