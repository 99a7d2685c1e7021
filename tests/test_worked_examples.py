"""Test named queries on small inputs against hand-computed results. All log text is synthetic."""

import json
from datetime import date

import pytest

from outfall.operators.forest import TooFewRowsError
from outfall.plans.catalog import discover_queries
from tests.builders import (
    at,
    config_change,
    create_data_folder,
    flow,
    group,
    line,
    log_file,
    permission,
    request,
    values,
)

JANUARY_7 = date(2025, 1, 7)
FEBRUARY_1 = date(2025, 2, 1)


@pytest.fixture
def query(spark, tmp_path):
    """Run a named query over the given tables in a new Spark session and return its sorted rows."""

    def run_query(name, *columns, **tables):
        return values(
            discover_queries()[name](
                spark.newSession(), create_data_folder(tmp_path, **tables)
            ),
            *columns,
        )

    return run_query


def billing_line_on_day(day, cost, **columns):
    return line(f"2025-01-{day:02} 00:00:00", cost, **columns)


def s3_access_log_line(
    client_ip, requester, bytes_sent, timestamp="01/Feb/2025:23:59:59 +0000"
):
    return f'owner media [{timestamp}] {client_ip} {requester} id REST.GET a%20b "GET /a b" 200 - {bytes_sent} 9 1 1 "-" "x" -'


def test_bucket_egress(query):
    lines = [
        *[s3_access_log_line("203.0.113.1", "-", 100)] * 2,
        s3_access_log_line("203.0.113.2", "alice", 7),
        s3_access_log_line("172.31.0.1", "-", "-"),
        s3_access_log_line("2001:db8::1", "alice", 1),
        s3_access_log_line("203.0.113.1", "-", -5),
        s3_access_log_line("203.0.113.1", "-", 5, "30/Feb/2025:00:00:00 +0000"),
    ]
    assert query(
        "bucket_access_egress",
        raw_log_files=[log_file("s3_access_logs/a", "\r\n".join(lines))],
    ) == [
        (FEBRUARY_1, "media", "private", 1, 0, 0),
        (FEBRUARY_1, "media", "public", 3, 207, 200),
        (FEBRUARY_1, "media", "unknown", 1, 1, 0),
    ]


def test_cache_misses(query):
    header = (
        "#Version: 1.0\n#Fields: sc-bytes x-edge-result-type cs(Host) cs-uri-stem\n"
    )
    body = (
        header + "10\tMiss\th\t/a\n20\tHit\th\t/a\n30\tmiss\th\t/a\n40\tMiss\th\t/a\n"
    )
    body += "5\tHit\th\t/A\n-\tMiss\th\t/a\n1\tMiss\th"
    assert query(
        "cdn_cache_misses", raw_log_files=[log_file("cloudfront_access_logs/a", body)]
    ) == [
        ("h", "/A", 1, 5, 0, 0, 0),
        ("h", "/a", 4, 100, 2, 50, 0.5),
    ]


def test_sustained_transfers(query):
    flows_within_gap_limit = [
        flow("2025-02-01 23:30", duration=1800),
        flow("2025-02-01 23:35"),
        flow("2025-02-02 00:10", duration=1200),
    ]
    flows_over_gap_limit = [
        flow("2025-02-03 10:00", duration=1800),
        flow("2025-02-03 10:40:01", duration=3599),
    ]
    assert query(
        "sustained_transfers", flow_logs=flows_within_gap_limit + flows_over_gap_limit
    ) == [
        ("eni-1", "203.0.113.9", at("2025-02-01 23:30"), at("2025-02-02 00:30"), 300, 3)
    ]


def test_egress_is_classified_by_vpc_cidr_ranges(query):
    vpc_cidrs = [
        ("vpc-1", "10.0.3.7/16"),
        ("vpc-1", "10.0.0.0/24"),
        ("vpc-2", "100.64.0.0/20"),
        ("vpc-2", "8.0.0.0/33"),
    ]
    records = [
        flow(dstaddr=address)
        for address in (
            "10.0.0.0",
            "10.0.255.255",
            "10.1.0.0",
            "100.64.15.255",
            "8.0.0.1",
        )
    ]
    tables = {
        "flow_logs": [*records, flow(dstaddr="10.0.0.1", vpc_id=None)],
        "vpc_cidrs": [{"vpc_id": vpc_id, "cidr": cidr} for vpc_id, cidr in vpc_cidrs],
    }
    assert query("vpc_aware_egress", "vpc_id", "reach", "total_bytes", **tables) == [
        (None, "other_vpc", 100),
        ("vpc-1", "other_vpc", 100),
        ("vpc-1", "own_vpc", 200),
        ("vpc-1", "private", 100),
        ("vpc-1", "public", 100),
    ]


def test_restatement_deltas(query):
    old_costs = [
        ("same", "0.1"),
        ("same", "0.2"),
        ("gone", "4"),
        ("repriced", "5"),
        ("filled in", "n/a"),
    ]
    new_costs = [("same", "0.3"), ("repriced", "3.5"), ("filled in", "0"), (None, "2")]
    original_lines, restated_lines = (
        [billing_line_on_day(7, cost, resource=resource) for resource, cost in costs]
        for costs in (old_costs, new_costs)
    )
    columns = ("resource_id", "difference", "old_cost_usd", "new_cost_usd", "delta_usd")
    tables = {
        "billing_line_items": [*original_lines, billing_line_on_day(8, "9")],
        "billing_restatements": restated_lines,
    }
    assert query("restatement_deltas", *columns, **tables) == [
        (None, "added", None, 2, 2),
        ("filled in", "changed", None, 0, 0),
        ("gone", "removed", 4, None, -4),
        ("repriced", "changed", 5, 3.5, -1.5),
    ]


def test_baseline_spikes(query):
    last_day_costs = {"at the limit": "10", "above": "11", "huge": "1e20"}
    lines = [
        billing_line_on_day(day, "2", resource=resource)
        for resource in last_day_costs
        for day in (1, 2, 3, 5, 8, 13, 21)
    ]
    lines += [
        billing_line_on_day(30, cost, resource=resource)
        for resource, cost in last_day_costs.items()
    ] + [billing_line_on_day(1, "1"), billing_line_on_day(2, "900")]
    assert query("resource_baseline_spikes", billing_line_items=lines) == [
        ("above", date(2025, 1, 30), 11, 2, 5.5, 9),
        ("huge", date(2025, 1, 30), 1e20, 2, 5e19, 1e20),
    ]


def test_cost_by_destination(query):
    records = [
        flow("2025-01-07", bytes=300),
        flow("2025-01-07", dstaddr="1.1.1.1"),
        flow("2025-01-09"),
    ]
    assert query(
        "destination_cost_attribution",
        billing_line_items=[
            billing_line_on_day(7, "8"),
            billing_line_on_day(7, "-1", resource="i-2"),
        ],
        flow_logs=records,
        network_interfaces=[{"interface_id": "eni-1", "resource_id": "i-1"}],
    ) == [
        (JANUARY_7, None, -1, 0),
        (JANUARY_7, "1.1.1.1", 2, 100),
        (JANUARY_7, "203.0.113.9", 6, 300),
    ]


def test_alarm_and_validation_use_full_cost_precision(query):
    lines = [
        billing_line_on_day(1, "100"),
        billing_line_on_day(2, "100.0000000000001"),
        billing_line_on_day(3, "1e30"),
        billing_line_on_day(4, "-4e-13"),
        billing_line_on_day(5, "-0.0"),
    ]
    assert [
        state
        for _, state in query(
            "daily_cost_alarm", "usage_date", "state", billing_line_items=lines
        )
    ] == ["OK", "ALARM", "ALARM", "OK", "OK"]
    assert query(
        "billing_validation", "bad_lines", "credit_lines", billing_line_items=lines
    ) == [(0, 1)]


def test_audit_checks_json_with_duplicate_keys_and_skips_malformed_json(query):
    json_by_plan_id = {
        "repeated": '{"name":"netspend","x":1,"x":1}',
        "broken": '{"name":"netspend"},{"end_of_document":1}]',
    }
    base_change = {
        "account_id": "1",
        "address": "topic",
        "type": "aws_sns_topic",
        "actions": ["create"],
    }
    changes = [
        base_change | {"plan_id": plan_id, "after": text}
        for plan_id, text in json_by_plan_id.items()
    ]
    assert query(
        "audit_jobs_and_topics", "plan_id", "passed", resource_changes=changes
    ) == [("repeated", False)]


def test_detector_returns_no_rows_for_single_batch_and_raises_on_insufficient_training_data(
    query,
):
    assert (
        query(
            "latest_batch_detection", billing_line_items=[billing_line_on_day(1, "1")]
        )
        == []
    )
    with pytest.raises(TooFewRowsError):
        query(
            "latest_batch_detection",
            billing_line_items=[
                billing_line_on_day(1, "1"),
                billing_line_on_day(2, "1"),
            ],
        )


def test_cost_before_and_after_remediation(query):
    bucket_arn = "arn:aws:s3:::media"
    lines = [
        billing_line_on_day(1, "1"),
        billing_line_on_day(6, "2"),
        billing_line_on_day(7, "50"),
        billing_line_on_day(14, "0.5"),
        billing_line_on_day(15, "70"),
        billing_line_on_day(8, "3", resource=bucket_arn),
    ]
    remediation_requests = [request(1, "remediate_security_group", "x/sg-1")] * 2 + [
        request(2, "remediate_s3_public_access", bucket_arn)
    ]
    assert query(
        "remediation_cost_followup",
        *(
            "target",
            "request_count",
            "before_usd",
            "after_usd",
            "change_usd",
            "is_complete",
        ),
        billing_line_items=lines,
        remediation_requests=remediation_requests,
        security_groups=[group("sg-1", permission("0.0.0.0/0"))],
        network_interfaces=[
            {
                "interface_id": interface_id,
                "resource_id": "i-1",
                "group_ids": ["sg-1"] * 2,
            }
            for interface_id in "ab"
        ],
    ) == [("media", 1, 0, 3, 3, False), ("sg-1", 1, 3, 0.5, -2.5, False)]


def test_setting_changes(query):
    history = [
        (
            5,
            "2025-01-01 10:00",
            '{"n": 100, "tags": {"a/b~": "x"}, "list": [1, {"p": 1, "q": 2}], "on": true}',
        ),
        (
            2,
            "2025-01-01 10:30",
            '{"on": true, "list": [1.0, {"q": 2, "p": 1}], "tags": {"a\\/b~": "\\u0078"}, "n": 1e2}',
        ),
        (3, "2025-01-02 00:00", '{"n": NaN}'),
        (4, "2025-01-02 00:00", "[]"),
        (
            6,
            "2025-01-03 00:00",
            '{"n": 1, "n": "100", "tags": null, "list": [1, {"p": 1, "q": 2}], "on": 1, "new": {}}',
        ),
        (
            7,
            "2025-01-03 00:00",
            '{"n": "100", "tags": null, "list": [{"p": 1, "q": 2}, 1], "on": 1}',
        ),
    ]
    changes = [
        config_change(change_id, timestamp, configuration=text)
        for change_id, timestamp, text in history
    ]
    columns = (
        "change_id",
        "setting",
        "previous_change_id",
        "difference",
        "old_value",
        "new_value",
    )
    result_rows = query(
        "config_setting_changes",
        *columns,
        config_history=[
            *changes,
            config_change(9, "2025-01-02", "i-2", configuration="{}"),
        ],
    )
    assert [
        (*row[:4], *(text and [json.loads(text)] for text in row[4:]))
        for row in result_rows
    ] == [
        (6, "/n", 2, "changed", [100], ["100"]),
        (6, "/on", 2, "changed", [True], [1]),
        (6, "/tags", 2, "added", None, [None]),
        (6, "/tags/a~1b~0", 2, "removed", ["x"], None),
        (7, "/list", 6, "changed", [[1, {"p": 1, "q": 2}]], [[{"p": 1, "q": 2}, 1]]),
    ]
