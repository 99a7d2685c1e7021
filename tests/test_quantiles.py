"""Test exact quantiles against NumPy and approximate aggregates against their error bounds."""

import math
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from outfall.operators.quantiles import exact_quantiles
from outfall.operators.traffic_reports import approximate_distinct_destinations
from outfall.plans import costs, costs_sql, traffic, traffic_sql
from tests.comparison import run_sql

PROBABILITIES = {"least": 0, "low": 0.01, "middle": 0.5, "high": 0.75, "greatest": 1}
RANDOM = np.random.default_rng(1)
SAMPLES = {
    "heavy tail": RANDOM.lognormal(0, 3, 701),
    "one frequent value": np.concatenate(
        [np.full(400, 2.5), RANDOM.normal(2.5, 1, 300)]
    ),
    "constant": np.full(50, -1.0),
    "neighbouring doubles": np.repeat([1.0, np.nextafter(1.0, 2)], 40),
    "pair": np.array([1.0, 3.0]),
    None: np.array([7.0]),
}


@pytest.mark.parametrize("cells", [32, 65_536])
def test_grouped_quantiles_match_numpy(spark, cells):
    rows = [
        {"name": name, "x": x}
        for name, sample in SAMPLES.items()
        for x in [*sample, None, math.nan]
    ]
    result_df = exact_quantiles(
        spark.createDataFrame(pa.Table.from_pylist(rows)),
        "x",
        PROBABILITIES,
        ["name"],
        cells,
    )
    actual = {name: stats for name, *stats in result_df.collect()}
    assert actual == {
        name: pytest.approx(
            [len(sample), *np.quantile(sample, list(PROBABILITIES.values()))], rel=1e-12
        )
        for name, sample in SAMPLES.items()
    }


def test_integer_rank_returns_exact_value(spark):
    # In double precision, 0.01 * 700 is slightly greater than 7.
    df = spark.range(701).select((F.col("id") * 1e9).alias("x"))
    assert exact_quantiles(df, "x", {"q": 0.01}, cells=16).first() == (701, 7e9)


def test_empty_input_returns_null_quantile(spark):
    assert exact_quantiles(spark.range(0), "id", {"q": 0.5}).collect() == [(0, None)]


def collect_values_by_key(
    sql: str, data_dir: str, keys: list[str], column: str
) -> dict[tuple, list]:
    groups = defaultdict(list)
    for row in run_sql(sql, data_dir).select([*keys, column]).to_pylist():
        if row[column] is not None:
            groups[tuple(row[key] for key in keys)].append(row[column])
    return groups


def assert_within_rank_error(
    sample: list, estimates: list, probabilities: list[float]
) -> None:
    sorted_sample, n = sorted(sample), len(sample)
    assert estimates == sorted(estimates)
    for estimate, p in zip(estimates, probabilities, strict=True):
        min_rank = max(1, math.floor((p - 0.001) * n))
        max_rank = min(n, math.ceil((p + 0.001) * n) + 1)
        assert sorted_sample[min_rank - 1] <= estimate <= sorted_sample[max_rank - 1]


@pytest.mark.parametrize("folder", ["medium_dir", "odd_dir"])
class TestApproximateAggregates:
    def test_cost_quartiles(self, spark, request, folder):
        data_dir = request.getfixturevalue(folder)
        groups = collect_values_by_key(
            costs_sql.DAILY_EGRESS_COSTS,
            data_dir,
            ["service_code", "region"],
            "daily_egress_cost_usd",
        )
        for service, region, count, *estimates in costs.approx_cost_quartiles(
            spark, data_dir
        ).collect():
            sample = groups.pop((service, region))
            assert count == len(sample)
            assert_within_rank_error(sample, estimates, [0.25, 0.5, 0.75, 0.99])
        assert not groups

    def test_flow_size_percentiles(self, spark, request, folder):
        data_dir = request.getfixturevalue(folder)
        groups = collect_values_by_key(
            traffic_sql.EGRESS_RECORDS, data_dir, ["dstport", "protocol"], "bytes"
        )
        for (
            port,
            protocol,
            count,
            max_bytes,
            *estimates,
        ) in traffic.approx_flow_size_percentiles(spark, data_dir).collect():
            sample = groups.pop((port, protocol))
            assert (count, max_bytes) == (len(sample), max(sample))
            assert_within_rank_error(sample, estimates, [0.5, 0.9, 0.99])
        assert not groups

    def test_distinct_destinations(self, spark, request, folder):
        data_dir = request.getfixturevalue(folder)
        groups = collect_values_by_key(
            traffic_sql.EGRESS_RECORDS, data_dir, ["vpc_id", "flow_date"], "dstaddr"
        )
        for (vpc_id, _), sample in list(groups.items()):
            groups[vpc_id, None] += sample
        for vpc_id, flow_date, count, estimate in traffic.approx_distinct_destinations(
            spark, data_dir
        ).collect():
            sample = groups.pop((vpc_id, flow_date))
            assert count == len(sample)
            assert estimate == pytest.approx(len(set(sample)), rel=0.05, abs=2)
        assert not groups


def test_approximate_distinct_count_is_accurate_beyond_sketch_capacity(spark):
    overlapping_destinations_df = spark.range(600_000).selectExpr(
        "'vpc-1' AS vpc_id",
        "date_add(DATE'2025-02-01', CAST(id % 2 AS INT)) AS flow_date",
        "CAST(id DIV 2 + 100000 * (id % 2) AS STRING) AS destination_ip",
        "1L AS flow_count",
    )
    estimates = sorted(
        row.destination_estimate
        for row in approximate_distinct_destinations(
            overlapping_destinations_df
        ).collect()
    )
    assert estimates == pytest.approx([300_000, 300_000, 400_000], rel=0.05)
