"""Test the physical plan properties that queries need to perform well at scale."""

import re
from contextlib import contextmanager
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from outfall.functions.times import DateRange
from outfall.operators import context, features, remediation
from outfall.operators.joins import broadcast_if_small
from outfall.operators.temporal import top_n_per_span
from outfall.plans.catalog import discover_queries
from outfall.sources.readers import load_table, read_billing
from tests.builders import event, make_dataframe, line, values, write_parquet_file

QUERIES = discover_queries()


def final_plan(df) -> str:
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def count_shuffled_rows(df) -> int:
    """Return the total number of shuffle records written by the final plan."""

    def count_written(node) -> int:
        if node.nodeName().endswith("QueryStage"):
            return count_written(node.plan())
        node_records = (
            node.metrics().apply("shuffleRecordsWritten").value()
            if node.nodeName() == "Exchange"
            else 0
        )
        return node_records + sum(
            count_written(node.children().apply(index))
            for index in range(node.children().size())
        )

    df.collect()
    return count_written(df._jdf.queryExecution().executedPlan().executedPlan())


@contextmanager
def configured(spark, settings):
    original_settings = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)


@pytest.mark.parametrize(
    ("name", "pushed", "column_count"),
    [
        ("top_spenders", "In(line_item_usage_type", 4),
        ("daily_cost_alarm", "EqualTo(product_servicecode,Elastic Compute Cloud)", 5),
        ("hourly_bytes_trend", "EqualTo(action,ACCEPT), GreaterThan(bytes,0)", 5),
        ("cdn_cache_misses", "StringStartsWith(object_key,cloudfront_access_logs/)", 2),
        ("audit_functions", "EqualTo(type,aws_lambda_function)", 5),
        ("public_access_block_plan", "EqualTo(anomaly_type,S3_Public_Access)", 4),
    ],
)
def test_scan_uses_predicate_pushdown_and_column_pruning(
    spark, small_dir, name, pushed, column_count
):
    with configured(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        (scan,) = re.findall(
            r"PushedFilters: (.*), ReadSchema: struct<(.*)>",
            final_plan(QUERIES[name](spark, small_dir)),
        )
    assert pushed in scan[0]
    assert len(scan[1].split(",")) == column_count


@pytest.mark.parametrize(
    ("name", "column"),
    [
        ("region_usage_share", "line_item_usage_type"),
        ("cost_breakdown", "line_item_usage_type"),
        ("approx_heavy_destinations", "dstaddr"),
        ("approx_distinct_destinations", "dstaddr"),
        ("vpc_aware_egress", "dstaddr"),
        ("flow_context", "dstaddr"),
        ("recent_config_changes", "change_id"),
        ("recent_audit_events", "audit_id"),
        ("policy_pass_rates", "after"),
    ],
)
def test_large_table_is_scanned_once_without_expensive_operators(
    spark, small_dir, name, column
):
    plan = final_plan(QUERIES[name](spark, small_dir))
    assert len(re.findall(rf"FileScan parquet \[[^\]]*{column}#", plan)) == 1
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|EvalPython|SinglePartition", plan
    )


def test_anomaly_context_text_scans_each_table_once(spark, small_dir):
    plan = final_plan(QUERIES["anomaly_context_text"](spark, small_dir))
    assert plan.count("FileScan parquet") == 4 and plan.count("- Exchange") <= 20


@pytest.mark.parametrize(
    ("name", "max_jobs"),
    [
        ("cost_feature_matrix", 16),
        ("cost_anomaly_scores", 29),
        ("analysis_prompts", 40),
        ("refresh_daily_costs", 36),
    ],
)
def test_expensive_queries_stay_within_job_limit(spark, small_dir, name, max_jobs):
    sc = spark.sparkContext
    job_group = f"jobs of {name}"
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        QUERIES[name](spark, small_dir).write.format("noop").mode("overwrite").save()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert 0 < len(sc.statusTracker().getJobIdsForGroup(job_group)) <= max_jobs


def test_date_range_prunes_partitions(spark, tmp_path):
    for day in ("2025-01-06", "2025-01-07"):
        write_parquet_file(
            tmp_path / f"usage_date={day}" / "part.parquet",
            "billing_line_items",
            [line(f"{day} 00:00:00")],
        )
    with configured(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        billing_df = read_billing(
            spark, str(tmp_path), dates=DateRange(date(2025, 1, 7))
        )
        assert re.search(
            r"PartitionFilters: \[[^\]]*usage_date#\d+ >= 2025-01-07",
            final_plan(billing_df),
        )
        assert billing_df.count() == 1


def test_text_lines_are_split_once_despite_downstream_filters(spark, small_dir):
    assert (
        final_plan(QUERIES["hourly_flows_all_sources"](spark, small_dir)).count(
            "split(line#"
        )
        == 1
    )


@pytest.mark.parametrize(
    ("max_rows", "join"), [(100, "BroadcastHashJoin"), (99, "SortMergeJoin")]
)
def test_broadcast_if_small_uses_row_count_not_size_estimate(spark, max_rows, join):
    exploded_df = spark.range(1).select(
        F.explode(F.sequence("id", F.lit(99))).alias("id")
    )
    assert join in final_plan(
        spark.range(2_000_000).join(
            broadcast_if_small(exploded_df, max_rows), "id", "left_semi"
        )
    )


@pytest.mark.parametrize(
    ("name", "searches"), [("anomaly_log_snippets", 2), ("flow_context", 1)]
)
def test_per_event_time_buckets_are_not_broadcast(spark, small_dir, name, searches):
    with configured(spark, {"spark.sql.adaptive.enabled": "false"}):
        plan = final_plan(QUERIES[name](spark, small_dir))
    assert (
        re.findall(r"(\w+Join) \[key#\d+, width#", plan) == ["SortMergeJoin"] * searches
    )


@pytest.mark.parametrize(("broadcast_cells", "broadcasts"), [(50, 1), (49, 0)])
def test_searched_time_buckets_are_broadcast_only_within_threshold(
    spark, broadcast_cells, broadcasts
):
    spans_df = spark.range(50).selectExpr("id AS key", "10L AS first", "70L AS last")
    items_df = spark.range(6000).selectExpr(
        "id DIV 100 AS key", "id % 100 AS second", "id AS item"
    )
    top_df = top_n_per_span(spans_df, items_df, 1, 60, broadcast_cells)
    assert final_plan(top_df).count("BroadcastExchange") == broadcasts
    assert values(top_df, "key", "item") == [(key, 100 * key + 10) for key in range(50)]


@pytest.fixture
def nothing_is_small(spark):
    """Disable auto-broadcast and lower AQE thresholds so a few thousand rows are planned like billions."""
    with configured(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "200",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
        },
    ):
        yield


@pytest.mark.usefixtures("nothing_is_small")
def test_history_is_shuffled_about_once_for_resources_with_few_events(spark):
    events_df = spark.range(200).selectExpr(
        "id AS event_id",
        "string(id % 100) AS resource_id",
        "timestamp_seconds(id * 100) AS event_time",
    )
    base_df = spark.range(20_000, numPartitions=2).selectExpr(
        "id", "string(id % 100)", "timestamp_seconds(id)", "1", "2"
    )
    history_df = base_df.toDF(
        "change_id", "resource_id", "capture_time", "change_type", "status"
    )
    audit_df = base_df.toDF(
        "audit_id", "resource_name", "event_time", "event_name", "username"
    )
    assert (
        20_000
        <= count_shuffled_rows(context.recent_config_changes(events_df, history_df))
        < 30_000
    )
    assert (
        20_000
        <= count_shuffled_rows(
            context.recent_audit_events(
                events_df, audit_df, lookback=timedelta(minutes=15)
            )
        )
        < 30_000
    )


@pytest.mark.parametrize(
    ("broadcast_cells", "joined_by_shuffle"), [(100, 0), (0, 20_000)]
)
def test_isolated_span_shuffles_only_top_n_items_after_join(
    spark, broadcast_cells, joined_by_shuffle
):
    spans_df = spark.range(10).selectExpr(
        "id AS key", "4000L AS first", "11200L AS last"
    )
    items_df = spark.range(20_000, numPartitions=2).selectExpr(
        "id % 10 AS key", "id AS second", "id AS item"
    )
    assert (
        count_shuffled_rows(
            top_n_per_span(spans_df, items_df, 5, 7200, broadcast_cells)
        )
        < joined_by_shuffle + 1000
    )


@pytest.mark.usefixtures("nothing_is_small")
class TestSkewJoinSplitsHotKey:
    @pytest.fixture
    def rows(self, spark):
        skewed_key = F.when(F.col("id") % 3 == 0, "hot").otherwise(
            F.col("id").cast("string")
        )
        return spark.range(60_000, numPartitions=8).withColumns(
            {
                **dict.fromkeys(("resource_id", "account_id", "region"), skewed_key),
                "event_id": F.col("id"),
                "event_time": F.timestamp_seconds(F.length(skewed_key) * 86_400),
            }
        )

    def test_recent_config_changes_with_skewed_events(self, spark, rows, small_dir):
        history_df = load_table(spark, small_dir, "config_history")
        assert "skew=true" in final_plan(
            context.recent_config_changes(rows, history_df)
        )

    def test_recent_config_changes_with_skewed_history(self, spark, rows):
        history_df = rows.selectExpr(
            "id AS change_id",
            "resource_id",
            "timestamp_seconds(id) AS capture_time",
            "'' change_type",
            "'' status",
        )
        events_df = make_dataframe(
            spark, "workflow_events", [event(1, resource_id="hot")]
        )
        assert "skew=true" in final_plan(
            context.recent_config_changes(events_df, history_df)
        )

    def test_cost_context_with_skewed_events(self, spark, rows, small_dir):
        assert "skew=true" in final_plan(
            context.cost_context(
                rows, load_table(spark, small_dir, "billing_line_items")
            )
        )

    def test_remediation_plan_with_skewed_requests(self, spark, rows, small_dir):
        requests_df = rows.withColumn(
            "action", F.lit(remediation.REMEDIATE_SECURITY_GROUP)
        )
        groups_df = load_table(spark, small_dir, "security_groups")
        assert "skew=true" in final_plan(
            remediation.build_remediation_plan(requests_df, groups_df)
        )

    def test_region_share_with_skewed_region(self, rows):
        daily_df = rows.selectExpr(
            "CAST(event_time AS DATE) AS usage_date",
            "'S3' AS service_code",
            "'S3-Bytes-Out' AS usage_type",
            "region",
            "CAST(id AS STRING) AS resource_id",
            "CAST(id AS DOUBLE) AS daily_egress_usage_amount",
        )
        assert "skew=true" in final_plan(features.region_share(daily_df))
