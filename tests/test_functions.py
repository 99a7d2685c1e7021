"""Test column expressions against hand-computed values and the Python standard library."""

from datetime import UTC, date, datetime
from ipaddress import IPv4Address, IPv4Network

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from outfall.functions import addresses, amounts, documents, identifiers, text, times

few_examples = settings(max_examples=10, deadline=None, database=None, derandomize=True)


def evaluate(spark, column_fn, inputs, data_type="string") -> list:
    df = spark.createDataFrame([(value,) for value in inputs], f"value {data_type}")
    return [row[0] for row in df.select(column_fn(F.col("value"))).collect()]


def assert_maps(spark, column_fn, expected: dict, data_type="string") -> None:
    assert (
        dict(
            zip(expected, evaluate(spark, column_fn, expected, data_type), strict=True)
        )
        == expected
    )


def test_parse_amount_accepts_only_finite_decimals(spark):
    valid = [
        " 1.5 ",
        "-.5",
        "+2.",
        "1.1647E-01",
        "1e20",
        "1e30",
        "4e-13",
        "0e999999999",
    ]
    invalid = [
        "",
        None,
        "n/a",
        "NaN",
        "Infinity",
        "1,204.50",
        "$1",
        "1\n",
        "0x10",
        "1e",
        "\u0661",
    ]
    assert_maps(
        spark,
        amounts.parse_amount,
        {value: value for value in valid} | dict.fromkeys(invalid),
    )


def test_total_sums_amounts_of_any_magnitude(spark):
    cases = [
        ([" 1.5 ", "-.5", "+2.", "1.1647E-01", None], 3.11647),
        (["1e30"], 1e30),
        (["4e-13"], 4e-13),
        (["9e25", "9e25"], 1.8e26),
        (["1e30", "0.1", "-1e30", "0.2"], 0.3),
        (["100.00000000000000001", "-100"], 1e-17),
        (["999999999999999.9999999999999", "1e-999999999", "0e999999999"], 1e15),
        (["1e999999999"], float("inf")),
        ([None], None),
    ]
    df = spark.createDataFrame(
        [(case, cost) for case, (costs, _) in enumerate(cases) for cost in costs],
        "case int, cost string",
    )
    totals_df = df.groupBy("case").agg(amounts.total("cost"))
    assert sorted(totals_df.collect()) == [
        (case, total) for case, (_, total) in enumerate(cases)
    ]


def test_total_does_not_accumulate_floating_point_error(spark):
    df = spark.range(1000).select(F.lit(0.1).alias("cost"))
    assert df.agg(amounts.total("cost")).first()[0] == 100.0


def test_two_decimals_rounds_half_away_from_zero(spark):
    expected = {
        2.675: "2.68",
        -0.005: "-0.01",
        -0.001: "0.00",
        1234567.0: "1234567.00",
        1e40: "1" + "0" * 40 + ".00",
    }
    assert_maps(
        spark,
        amounts.two_decimals,
        expected | dict.fromkeys([None, float("nan"), float("inf")]),
        "double",
    )


def test_billing_date_accepts_only_two_timestamp_formats(spark):
    valid = {
        "2024-02-29 23:59:59": date(2024, 2, 29),
        "2025-03-09T02:30:00Z": date(2025, 3, 9),
    }
    invalid = [
        "2025-02-29 00:00:00",
        "2025-01-07 24:00:00",
        "2025-01-07",
        "2025-01-07 13:00:00Z",
        "2025-1-7 13:00:00",
    ]
    assert_maps(spark, times.billing_date, valid | dict.fromkeys(invalid))


@few_examples
@given(st.lists(st.integers(-2 * 10**9, 4 * 10**9), min_size=20))
def test_epoch_conversions_use_utc(spark, epochs):
    def time_parts(epoch):
        return F.struct(
            times.epoch_date(epoch),
            times.epoch_hour(epoch),
            times.format_utc_timestamp(F.timestamp_seconds(epoch)),
        )

    timestamps = [datetime.fromtimestamp(epoch, UTC) for epoch in epochs]
    assert evaluate(spark, time_parts, epochs, "long") == [
        (ts.date(), ts.hour, f"{ts:%Y-%m-%d %H:%M:%S}") for ts in timestamps
    ]


def test_epoch_date_is_null_for_out_of_range_values(spark):
    assert (
        evaluate(spark, times.epoch_date, [2**63 - 1, -(2**63), None], "long")
        == [None] * 3
    )


def test_address_class_respects_private_range_boundaries(spark):
    ips_by_class = {
        "private": [
            "10.0.0.0",
            "10.255.255.255",
            "172.16.0.0",
            "172.31.255.255",
            "192.168.0.0",
            "192.168.255.255",
        ],
        "public": [
            "9.255.255.255",
            "11.0.0.0",
            "172.15.255.255",
            "172.32.0.0",
            "192.167.255.255",
            "192.169.0.0",
        ],
        "unknown": [
            None,
            "-",
            "1.2.3",
            "256.1.1.1",
            "::1",
            "010.0.0.1",
            "10.0.0.1 ",
            "10.0.0.1\n",
        ],
    }
    assert_maps(
        spark,
        addresses.address_class,
        {ip: name for name, ips in ips_by_class.items() for ip in ips},
    )


@few_examples
@given(
    st.lists(
        st.tuples(st.integers(0, 2**32 - 1), st.integers(0, 32)), min_size=1, max_size=4
    )
)
def test_cidr_functions_match_standard_library(spark, prefixes):
    cidrs = [f"{IPv4Address(base)}/{length}" for base, length in prefixes]
    networks = [IPv4Network(cidr, strict=False) for cidr in cidrs]
    bounds = [(int(network[0]), int(network[-1])) for network in networks]
    boundary_ips = [
        IPv4Address((bound + offset) % 2**32)
        for pair in bounds
        for bound in pair
        for offset in (-1, 0, 1)
    ]

    def describe_address(address):
        ip_long = addresses.ipv4_to_long(address)
        return F.struct(
            addresses.in_ranges(address, cidrs),
            ip_long,
            addresses.long_to_ipv4(ip_long),
        )

    expected = [
        (any(ip in network for network in networks), int(ip), str(ip))
        for ip in boundary_ips
    ]
    assert evaluate(spark, describe_address, map(str, boundary_ips)) == expected
    assert (
        evaluate(spark, lambda cidr: F.struct(*addresses.cidr_bounds(cidr)), cidrs)
        == bounds
    )


def test_parse_arn_extracts_components(spark):
    expected = {
        "arn:aws:ec2:eu:1:instance/i-1": ("ec2", "eu", "1", "instance"),
        "arn:aws:rds:eu:1:db:main": ("rds", "eu", "1", "db"),
        "arn:aws:s3:::logs": ("s3", None, None, None),
        "arn:aws:s3::": (None,) * 4,
        "i-1": (None,) * 4,
    }
    assert_maps(
        spark, lambda value: F.struct(*identifiers.parse_arn(value).values()), expected
    )


def test_stable_id_does_not_collide_on_similar_keys(spark):
    keys = [
        ("a", None),
        (None, "a"),
        ("a", ""),
        ("a", "null"),
        ("a,b", "c"),
        ("a", "b,c"),
    ]
    ids_df = spark.createDataFrame(keys, "x string, y string").select(
        identifiers.stable_id(F.col("x"), F.col("y"))
    )
    assert ids_df.distinct().count() == len(keys)


def test_fill_template_ignores_placeholders_in_substituted_values(spark):
    def render(value):
        return text.fill_template("${a} {b} {other}", {"a": value, "b": F.lit("B")})

    assert_maps(
        spark, render, {"{b} $1 \\": "${b} $1 \\ B {other}", None: "$N/A B {other}"}
    )


def test_json_extraction_preserves_types(spark):
    null_cases = [
        '{"a":null}',
        '{"a":[1]}',
        '{"A":1}',
        '{"a":1',
        '{"a":1} x',
        '{"a":1}]',
        '{"a":1},2',
        "{'a':1}",
        "",
        None,
    ]
    expected = {
        '{"a":"1"}': ("1", None, None),
        ' {"a":1.5e1}\n': (None, 15.0, None),
        '{"a":true}': (None, None, True),
    }
    expected |= dict.fromkeys(null_cases, (None, None, None))
    json_df = spark.createDataFrame(
        [(json_text,) for json_text in expected], "text string"
    )
    typed_columns = (
        extract(F.col("document"), "$.a")
        for extract in (documents.text_at, documents.number_at, documents.boolean_at)
    )
    parsed_df = documents.with_document(json_df, "document", F.col("text"))
    assert (
        dict(parsed_df.select("text", F.struct(*typed_columns)).collect()) == expected
    )
