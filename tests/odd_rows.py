"""Edge-case rows for the input tables. All data is synthetic, including the corrupted text."""

import json

from outfall.operators.billing import EGRESS_USAGE_TYPES
from tests.builders import (
    api_call,
    config_change,
    epoch_seconds,
    event,
    flow,
    group,
    line,
    log_file,
    permission,
    request,
)

INSTANCE_ARN = "arn:aws:ec2:us-east-1:000000000001:instance/i-1"
OPEN_CIDR = "0.0.0.0/0"

AMOUNTS = [
    "1.5",
    " 2 ",
    "-0.25",
    "+3",
    "1e2",
    "1.5E-3",
    ".5",
    "5.",
    "",
    " ",
    None,
    "NaN",
    "Infinity",
    "1,204.50",
    "1d",
    "\t1",
]
TIMESTAMPS = [
    "2024-12-30T23:59:59Z",
    "2025-02-30 00:00:00",
    "2025-01-07",
    "2025-01-07 24:00:00",
    "2025-01-07T13:00:00",
    "",
    None,
]
BORDERLINE_USAGE_TYPES = [
    "EU-S3-Bytes-Out",
    "USW2-RDS-DataTransfer-Out-Bytes",
    "RDS-S3-Bytes-Out",
    "eu-S3-Bytes-Out",
    "S3-Bytes-Out ",
    None,
]
NAMES = [
    None,
    "",
    " ",
    "null",
    "None",
    "Shop",
    "caf\u00e9",
    "cafe\u0301",
    "\U0001f600",
    "\uff5e",
    'a,"b"\\',
]
RESOURCE_IDS = [
    INSTANCE_ARN,
    "arn:aws:s3:::logs",
    "arn:aws:rds:eu:1:db:main",
    "arn:aws:s3::::x",
    "arn:too:few:colons",
    "ends/",
    "a:::b:::c",
]
IP_ADDRESSES = [
    *(
        "9.255.255.255",
        "10.0.0.0",
        "10.255.255.255",
        "11.0.0.0",
        "172.15.255.255",
        "172.16.0.0",
        "172.31.255.255",
    ),
    *(
        "172.32.0.0",
        "192.167.255.255",
        "192.168.0.0",
        "192.169.0.0",
        "0.0.0.0",
        "255.255.255.255",
        "100.64.15.255",
    ),
    *("256.1.1.1", "1.2.3", "01.2.3.4", " 1.2.3.4", "1.2.3.4\n", "::1", "-", "", None),
]

BILLING = [
    *(
        line(cost=amount, amount=amount, resource=f"amount {index}")
        for index, amount in enumerate(AMOUNTS)
    ),
    *(line(start) for start in TIMESTAMPS),
    *(
        line(usage_type=usage_type, service="S3")
        for usage_type in [*EGRESS_USAGE_TYPES, *BORDERLINE_USAGE_TYPES]
    ),
    *(
        line(service=name, region=name, resource=name, application=name, cost="7")
        for name in NAMES
    ),
    *(line(resource=resource, cost="900") for resource in [*RESOURCE_IDS, None, ""]),
    *(
        line(f"2025-01-{day:02} 00:00:00", "0.1", resource="steady", amount=str(day))
        for day in range(8, 20)
        if day != 11
    ),
    line("2025-01-20 00:00:00", "0.5", resource="steady", amount="n/a"),
    line("2025-01-22 00:00:00", "50", resource="steady"),
    *(
        line("2025-01-01 00:00:00", cost, account="2")
        for cost in ("33.3", "33.3", "33.4")
    ),
    *(
        line(f"2025-01-0{day} 00:00:00", cost, account="2")
        for day, cost in enumerate(("100.01", "n/a", "150", "-20"), 2)
    ),
    line("2025-01-06 00:00:00", "-0.005", account="2", usage_type="BoxUsage"),
    *(
        line(
            "2025-02-01 00:00:00",
            cost,
            resource=INSTANCE_ARN,
            region="new",
            amount=cost,
        )
        for cost in ("4", "-4")
    ),
    line("2025-02-01 00:00:00", "3", resource="i-2"),
]

RESTATEMENTS = [
    line("2025-01-08 00:00:00", "9", resource="steady", delivered="2025-03-01"),
    line("2025-01-08 00:00:00", "0.10", resource="steady", delivered="2025-03-02"),
    line("2025-01-08 00:00:00", None, resource=None, delivered="2025-03-02"),
    line("2025-01-09 00:00:00", usage_type="BoxUsage", delivered="2025-03-01"),
    line("2025-01-10 00:00:00", "n/a", resource="steady", delivered="2025-03-01"),
    line("2025-02-20 00:00:00", delivered="2025-03-01"),
    line("pending", "77", delivered="2025-03-02"),
]

_BASE_EPOCH_SECONDS = epoch_seconds("2025-02-01 10:00")
FLOWS = [
    *(flow(dstaddr=address, srcaddr=address) for address in IP_ADDRESSES),
    *(flow(action=action) for action in ("REJECT", "accept", "-", None)),
    *(
        flow(bytes=size, packets=None, dstport=None, vpc_id=None)
        for size in (None, 0, -5, 100, 2**40)
    ),
    *(
        flow(_BASE_EPOCH_SECONDS + offset, bytes=5000)
        for offset in (-3601, -3600, 3599, 3600, 3600, 3601)
    ),
    *(
        flow(_BASE_EPOCH_SECONDS + 660 * step, interface_id="eni-2", instance_id="-")
        for step in range(7)
    ),
    *(
        flow(_BASE_EPOCH_SECONDS + 661 * step, interface_id="eni-3", instance_id="")
        for step in range(7)
    ),
    flow("2025-02-01 23:30", interface_id="eni-9", duration=3600),
    flow("2025-02-01 23:31", interface_id="eni-9", duration=-500),
    *(
        flow(srcaddr=f"10.9.0.{host}", dstaddr=f"10.9.0.{relay}")
        for host, relay in [(1, 2), (2, 1), (2, 9), (2, 10), (7, 8)]
    ),
    *(flow(srcaddr=f"10.9.0.{host}") for host in (9, 10)),
    *(
        flow("2025-02-01 03:00", delay=delay)
        for delay in (-1, 0, 7200, 7200.5, 400_000)
    ),
]

_FLOW_LOG_HEADER = (
    "interface-id srcaddr dstaddr dstport protocol bytes packets start action"
)
_format_access_log_line = (
    'owner logs [{} +0000] {} {} ID GET key "GET /a b HTTP/1.1" 200 - {} rest'.format
)
_CDN_LOG_HEADER = (
    "#Version: 1.0\r\n#Fields: cs(Host) cs-uri-stem sc-bytes x-edge-result-type\r\n"
)
LOG_FILES = [
    log_file(
        "vpc_flow_logs/2025/02/01/a",
        f"{_FLOW_LOG_HEADER}\r\neni-1 10.0.0.1 203.0.113.9 443 6 100 1 {_BASE_EPOCH_SECONDS} ACCEPT\r\n\r\n{_FLOW_LOG_HEADER}\n"
        "eni-1 - 203.0.113.9 - - 007 - - ACCEPT\neni-1 torn\n eni-1 a b 1 1 1 1 1 ACCEPT\n"
        "eni-1 a b 2147483648 6 1 1 1 ACCEPT\neni-1 a b 1 6 -1 1 1 ACCEPT\neni-1  b 1 6 1 1 1 ACCEPT\n"
        "eni-1 a b 1  1 1 1 ACCEPT\neni-1 a b 1 6 9223372036854775808 1 1 ACCEPT",
    ),
    log_file(
        "vpc_flow_logs/2025/02/01/b", "bytes bytes  srcport vpc-id\n1 x y z vpc-1\n"
    ),
    log_file("vpc_flow_logs/2025/02/01/c", f"{_FLOW_LOG_HEADER}\n"),
    log_file("vpc_flow_logs/2025/02/30/empty", ""),
    log_file("vpc_flow_logs/replayed/headless", "\nalone\ntwo words\n"),
    log_file("vpc_flow_logs_old/2025/02/01/other", f"{_FLOW_LOG_HEADER}\nignored\n"),
    log_file(
        "s3_access_logs/2025/02/01/a",
        "\r\n".join(
            [
                *(
                    _format_access_log_line("07/Feb/2025:23:59:59", client, "-", "10")
                    for client in ("10.0.0.1", "192.0.2.1", "::1")
                ),
                *(
                    _format_access_log_line(
                        "07/Feb/2025:00:00:00", "192.0.2.1", "me", bytes_sent
                    )
                    for bytes_sent in ("-", "5", "5x", "1" * 19)
                ),
                *(
                    _format_access_log_line(time, "192.0.2.1", "-", "1")
                    for time in ("30/Feb/2025:00:00:00", "07/feb/2025:00:00:00")
                ),
                _format_access_log_line("07/Feb/2025:00:00:00", "192.0.2.1", "", "1"),
                _format_access_log_line(
                    "07/Feb/2025:00:00:00", "192.0.2.1", "-", "1"
                ).removesuffix(" rest"),
                "",
            ]
        ),
    ),
    log_file(
        "cloudfront_access_logs/2025/02/01/a",
        f"h\t/early\t1\tHit\n{_CDN_LOG_HEADER}h\t/a\t5\tMiss\r\nh\t/a\t7\tmiss\nh\t/A\t-\tMiss\nh\t/a\t5\n#Fields: other\n\t\t0\t",
    ),
    log_file(
        "cloudfront_access_logs/2025/02/01/b",
        "#Fields: cs(Host) cs-uri-stem sc-bytes\nh\t/a\t5\n",
    ),
    log_file("cloudfront_access_logs/2025/02/01/c", "h\t/a\t5\tMiss\n"),
]

INTERFACES = [
    {
        "interface_id": "eni-1",
        "resource_id": INSTANCE_ARN,
        "application": "shop",
        "group_ids": ["sg-a", "sg-a", "sg-b", None],
    },
    {
        "interface_id": "eni-2",
        "resource_id": None,
        "application": None,
        "group_ids": ["sg-gone", "sg-c"],
    },
    {"interface_id": "eni-3", "resource_id": "", "application": "", "group_ids": None},
    {
        "interface_id": "eni-4",
        "resource_id": "i-2",
        "application": "idle",
        "group_ids": ["sg-b"],
    },
]

CIDR_RANGES = [
    *(
        {"vpc_id": "vpc-1", "cidr": cidr}
        for cidr in ("10.0.0.7/24", "10.0.0.0/24", "10.0.0.0/30", "172.16.0.0/12")
    ),
    *(
        {"vpc_id": "vpc-2", "cidr": cidr}
        for cidr in (
            "10.0.0.0/24",
            "100.64.0.0/20",
            "11.0.0.0/32",
            "255.255.255.254/31",
        )
    ),
    *(
        {"vpc_id": "vpc-2", "cidr": cidr}
        for cidr in ("9.0.0.0/33", "9.0.0.0", "::/0", "", None)
    ),
]

SECURITY_GROUPS = [
    group(
        "sg-a",
        None,
        permission(OPEN_CIDR, OPEN_CIDR),
        permission("10.0.0.0/8", None, OPEN_CIDR),
        permission(OPEN_CIDR, groups=["sg-a"]),
    ),
    group("sg-b", permission(OPEN_CIDR, port=None), permission(OPEN_CIDR, port=None)),
    group(
        "sg-c",
        permission(
            "::/0",
            f" {OPEN_CIDR}",
            None,
            groups=["sg-b", "sg-a", "sg-d", None, "sg-gone"],
        ),
    ),
    group("sg-d", permission(groups=["sg-c", "sg-d"]), permission() | {"cidrs": None}),
    group("sg-e"),
    group("sg-f") | {"permissions": None},
]

CONFIG_CHANGES = [
    *(
        config_change(change_id, "2025-01-07 12:00", INSTANCE_ARN)
        for change_id in range(1, 5)
    ),
    config_change(
        9, "2020-01-01 00:00:00.999", INSTANCE_ARN, change_type=None, status=None
    ),
    config_change(8, "2019-01-01", INSTANCE_ARN),
    config_change(10, "2025-01-07 12:00:00.000001", INSTANCE_ARN),
    config_change(11, "2025-01-08", INSTANCE_ARN),
    config_change(12, "2025-01-07", ""),
]

API_CALLS = [
    *(api_call(1, "2025-01-06 12:00", username=None) for _ in range(3)),
    api_call(2, "2025-01-06 11:59:59.999999"),
    *(
        api_call(call_id, "2025-01-07 12:00", username="zo\u00eb {x} $1 \\")
        for call_id in (3, 4)
    ),
    *(api_call(5 + index, "2025-01-07", name) for index, name in enumerate(("", None))),
]

EVENTS = [
    *(
        event(1, resource_id=INSTANCE_ARN, details="{resource_id} $0 \\n {")
        for _ in range(2)
    ),
    event(2, None, cost_impact=None, details=None),
    *(
        event(10 + index, resource_id=name, account_id=name)
        for index, name in enumerate((None, "", "ends/", "x/-"))
    ),
    *(
        event(20 + index, account_id="2", cost_impact=cost)
        for index, cost in enumerate(
            (2.675, -0.005, -0.001, 1e20, float("nan"), float("-inf"))
        )
    ),
    *(
        event(30 + index, time)
        for index, time in enumerate(("2025-02-01 10:00", "2025-02-01 10:00:00.5"))
    ),
    event(32, "2025-02-01 10:00", resource_id="x/-"),
    *(
        event(40 + index, anomaly_type=anomaly_type)
        for index, anomaly_type in enumerate(
            (None, "s3_public_access", "EgressCostSpike")
        )
    ),
    *(
        event(50 + index, time, anomaly_type="S3_Public_Access", resource_id=name)
        for index, (name, time) in enumerate(
            [
                ("logs", None),
                (RESOURCE_IDS[1], "2025-01-01"),
                ("a:::", None),
                ("", None),
            ]
        )
    ),
    *(
        event(
            60 + index, anomaly_type="OverlyPermissive_SecurityGroup", resource_id=name
        )
        for index, name in enumerate(("x/sg-a", "sg-f", "sg-gone", None))
    ),
]

REQUESTS = [
    *(request(1, "remediate_security_group", "x/sg-a") for _ in range(2)),
    *(
        request(10 + index, "remediate_security_group", name)
        for index, name in enumerate(
            ("sg-a", "sg-c", "sg-f", "sg-gone", "ends/", "", None)
        )
    ),
    *(
        request(20 + index, "remediate_s3_public_access", name)
        for index, name in enumerate([*RESOURCE_IDS, "sg-b"])
    ),
    *(
        request(30 + index, action, "sg-b")
        for index, action in enumerate((None, "", " ", "Remediate_Security_Group"))
    ),
]


def planned(
    resource_type: str, name: str, after, plan_id="p1", actions=("create",), account="1"
) -> dict:
    """Build a Terraform resource change row, serializing ``after`` to JSON if it is a dict."""
    after_json = json.dumps(after) if isinstance(after, dict) else after
    address = f"{resource_type}.{name}"
    return {
        "plan_id": plan_id,
        "account_id": account,
        "address": address,
        "type": resource_type,
        "actions": actions,
        "after": after_json,
    }


def _resource_variants(
    resource_type: str, base: dict, attribute: str, values: list
) -> list[dict]:
    return [
        planned(resource_type, f"{attribute}{index}", base | {attribute: value})
        for index, value in enumerate(values)
    ]


def _policy_documents(*statements) -> list:
    return [json.dumps({"Statement": statement}) for statement in statements] + [
        "{torn",
        "{}",
        None,
        {"Statement": []},
    ]


_NAME_ATTRIBUTES = {"name": "netspend-x"}
_ALLOW_ALL_STATEMENT = {"Effect": "Allow", "Action": "*", "Resource": "*"}
_ASSUME_ROLE_STATEMENT = {
    "Effect": "Deny",
    "Action": "sts:AssumeRole",
    "Principal": {"AWS": "*"},
}
_PUBLIC_ACCESS_BLOCK = dict.fromkeys(
    (
        "block_public_acls",
        "block_public_policy",
        "ignore_public_acls",
        "restrict_public_buckets",
    ),
    True,
)
_PRODUCTION_VARIANT = {"instance_type": "ml.t2.large", "volume_kms_key_id": "k"}
_HTTPS_ONLY_BEHAVIOR = {"viewer_protocol_policy": "https-only"}
_LAMBDA_ATTRIBUTES = {
    "function_name": "netspend",
    "runtime": "python3.9",
    "s3_bucket": "b",
}
RESOURCE_CHANGES = [
    *(
        planned(
            "aws_s3_bucket", "a", {"bucket": "my-netspend", "acl": "private"}, plan_id
        )
        for plan_id in ("p1", "p1", "p2")
    ),
    planned(
        "aws_s3_bucket",
        "b",
        '{ "acl" : "Private", "bucket": "net\\u0073pend" }',
        account=None,
    ),
    *(
        planned("aws_s3_bucket", f"skipped{index}", after, "p3")
        for index, after in enumerate(
            (
                '{"bucket":"netspend"',
                '{"bucket":"netspend"} x',
                {"bucket": ["netspend"]},
                None,
            )
        )
    ),
    planned("aws_s3_bucket", "deleted", {"bucket": "netspend"}, "p3", ("delete", None)),
    planned(
        "aws_s3_bucket_server_side_encryption_configuration",
        "a",
        {"bucket": "aws_s3_bucket.a"},
        actions=(),
    ),
    *_resource_variants(
        "aws_s3_bucket_versioning",
        {"bucket": "aws_s3_bucket.a"},
        "versioning_configuration",
        [[{"status": "Suspended"}], [{"status": "Enabled"}]],
    ),
    planned(
        "aws_s3_bucket_versioning",
        "b",
        {
            "bucket": "aws_s3_bucket.b",
            "versioning_configuration": {"status": "Enabled"},
        },
    ),
    planned(
        "aws_s3_bucket_public_access_block",
        "a",
        _PUBLIC_ACCESS_BLOCK | {"bucket": "aws_s3_bucket.a"},
    ),
    planned(
        "aws_s3_bucket_public_access_block",
        "b",
        _PUBLIC_ACCESS_BLOCK
        | {"bucket": "aws_s3_bucket.b", "block_public_acls": "true"},
    ),
    *_resource_variants(
        "aws_iam_role",
        _NAME_ATTRIBUTES,
        "assume_role_policy",
        _policy_documents(
            [],
            _ASSUME_ROLE_STATEMENT,
            [None, 1, _ASSUME_ROLE_STATEMENT],
            [_ASSUME_ROLE_STATEMENT | {"Principal": "*"}],
            "text",
            None,
        ),
    ),
    *_resource_variants(
        "aws_iam_role_policy",
        _NAME_ATTRIBUTES,
        "policy",
        _policy_documents(
            _ALLOW_ALL_STATEMENT,
            [_ALLOW_ALL_STATEMENT | {"Resource": ["*"]}],
            [_ALLOW_ALL_STATEMENT | {"Effect": "Deny"}],
        ),
    ),
    *(
        planned(
            "aws_iam_role_policy",
            f"exempt{index}",
            _NAME_ATTRIBUTES
            | {"policy": policy, "role_arn": "x/service-role/AWSGlueServiceRole"},
        )
        for index, policy in enumerate(_policy_documents(_ALLOW_ALL_STATEMENT))
    ),
    *_resource_variants(
        "aws_lambda_function",
        _LAMBDA_ATTRIBUTES,
        "memory_size",
        [1024, 1024.5, 1e3, -1, "128", None, True],
    ),
    *_resource_variants(
        "aws_lambda_function", _LAMBDA_ATTRIBUTES, "timeout", [600, 601]
    ),
    *_resource_variants(
        "aws_lambda_function", _LAMBDA_ATTRIBUTES, "runtime", ["Python3.9"]
    ),
    *_resource_variants(
        "aws_lambda_function", _LAMBDA_ATTRIBUTES, "s3_key", ["k", "", 5]
    ),
    *_resource_variants(
        "aws_lambda_function",
        _LAMBDA_ATTRIBUTES,
        "dead_letter_config",
        [[{"target_arn": "q"}], [], {"target_arn": "q"}],
    ),
    *_resource_variants(
        "aws_sagemaker_endpoint_configuration",
        {"name_prefix": "netspend"},
        "production_variants",
        [
            [],
            [_PRODUCTION_VARIANT],
            [_PRODUCTION_VARIANT, None],
            [_PRODUCTION_VARIANT | {"volume_kms_key_id": ""}],
            _PRODUCTION_VARIANT,
            "[]",
            None,
        ],
    ),
    *_resource_variants(
        "aws_cloudfront_distribution",
        {"comment": "netspend", "default_cache_behavior": [_HTTPS_ONLY_BEHAVIOR]},
        "ordered_cache_behavior",
        [
            None,
            [],
            [_HTTPS_ONLY_BEHAVIOR, {"viewer_protocol_policy": "allow-all"}],
            _HTTPS_ONLY_BEHAVIOR,
            "",
        ],
    ),
    *_resource_variants(
        "aws_cloudfront_distribution",
        {"comment": "netspend"},
        "default_cache_behavior",
        [[], None, _HTTPS_ONLY_BEHAVIOR],
    ),
    *_resource_variants(
        "aws_glue_job",
        _NAME_ATTRIBUTES | {"security_configuration": "s"},
        "worker_type",
        ["G.1X", "g.1x"],
    ),
    *_resource_variants(
        "aws_glue_job", _NAME_ATTRIBUTES, "security_configuration", ["", False]
    ),
    *_resource_variants(
        "aws_sns_topic", _NAME_ATTRIBUTES, "kms_master_key_id", ["k", "", 7]
    ),
]

TABLES = {
    "billing_line_items": BILLING,
    "billing_restatements": RESTATEMENTS,
    "flow_logs": FLOWS,
    "raw_log_files": LOG_FILES,
    "network_interfaces": INTERFACES,
    "vpc_cidrs": CIDR_RANGES,
    "security_groups": SECURITY_GROUPS,
    "config_history": CONFIG_CHANGES,
    "audit_events": API_CALLS,
    "workflow_events": EVENTS,
    "remediation_requests": REQUESTS,
    "resource_changes": RESOURCE_CHANGES,
}
