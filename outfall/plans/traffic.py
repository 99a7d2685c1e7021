"""Egress traffic queries over flow logs and access logs."""

from pyspark.sql import DataFrame, SparkSession

from outfall.jobs import ingestion
from outfall.operators import flows, networks, text_logs, traffic_reports
from outfall.operators.flows import HOURLY_FLOW_COLUMNS
from outfall.plans.inputs import (
    load_egress_traffic,
    load_flow_records,
    build_hourly_flow_table,
)
from outfall.sources.readers import load_table, table_path
from outfall.workspace import new_temp_path


def hourly_egress_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return accepted traffic to public addresses per hour and connection, as stored by the flow job."""
    return build_hourly_flow_table(spark, data_dir).read().select(*HOURLY_FLOW_COLUMNS)


def flow_address_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize all flow records by accept status and address class to show what the egress filter keeps and drops."""
    return flows.summarize_by_address_class(load_flow_records(spark, data_dir))


def hourly_bytes_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total egress traffic per hour."""
    return traffic_reports.hourly_bytes_trend(load_egress_traffic(spark, data_dir))


def traffic_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate egress traffic separately by source address, destination address and port."""
    return traffic_reports.traffic_profile(load_egress_traffic(spark, data_dir))


def top_destinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten public destination addresses by egress bytes."""
    return traffic_reports.top_destinations(load_egress_traffic(spark, data_dir))


def approx_heavy_destinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which destinations account for at least one percent of a day's egress bytes."""
    return traffic_reports.heavy_hitter_destinations(
        load_egress_traffic(spark, data_dir)
    )


def approx_distinct_destinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each network's distinct public destination count, per day and over the whole period."""
    return traffic_reports.approximate_distinct_destinations(
        load_egress_traffic(spark, data_dir)
    )


def approx_flow_size_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate egress flow size percentiles per port and protocol."""
    return traffic_reports.approximate_flow_sizes(load_flow_records(spark, data_dir))


def sustained_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find continuous transfers lasting an hour or more, such as runaway loops or exfiltration."""
    return traffic_reports.sustained_transfers(load_flow_records(spark, data_dir))


def vpc_aware_egress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily traffic by whether its destination is in the same VPC, another known VPC, or neither."""
    return networks.traffic_by_reach(
        load_flow_records(spark, data_dir), load_table(spark, data_dir, "vpc_cidrs")
    )


def egress_relay_hops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exit address and hop count from each private address to the public internet."""
    return networks.compute_relay_hops(load_flow_records(spark, data_dir))


def flow_text_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the flow-log text files and return every line, whether parsed or quarantined."""
    output_dir = new_temp_path(spark, "flow-text")
    source = table_path(data_dir, "raw_log_files")
    return ingestion.ingest_flow_text(
        spark, source, f"{output_dir}/records", f"{output_dir}/quarantine"
    ).select(
        *(
            "object_key",
            "line_no",
            "status",
            "start_epoch",
            "interface_id",
            "srcaddr",
            "dstaddr",
            "dstport",
        ),
        *("protocol", "bytes", "packets", "action", "vpc_id", "instance_id"),
    )


def hourly_flows_all_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate hourly egress over the union of typed flow records and records parsed from text logs."""
    text_flows_df = text_logs.parse_flow_records(
        load_table(spark, data_dir, "raw_log_files")
    )
    return flows.hourly_flows_by_source(
        load_flow_records(spark, data_dir), text_flows_df
    )


def raw_log_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the flow-log folders with their dates, sizes and merged schemas, as stored by the catalog job."""
    source = table_path(data_dir, "raw_log_files")
    return ingestion.catalog_logs(
        spark, source, new_temp_path(spark, "log-catalog")
    ).read()


def access_log_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the bucket and CDN access logs and return every line, whether parsed or quarantined."""
    output_dir = new_temp_path(spark, "access-logs")
    source = table_path(data_dir, "raw_log_files")
    lines_df = ingestion.ingest_access_logs(
        spark, source, f"{output_dir}/requests", f"{output_dir}/quarantine"
    )
    return lines_df.select(
        "object_key", "line_no", "log_kind", "status", *text_logs.REQUEST_COLUMNS
    )


def bucket_access_egress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bytes sent per bucket, day and client address class, from the bucket access logs."""
    return text_logs.bucket_egress(
        text_logs.parse_bucket_requests(load_table(spark, data_dir, "raw_log_files"))
    )


def cdn_cache_misses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize cache misses, which cause origin egress, for each CDN path."""
    return text_logs.cache_misses(
        text_logs.parse_cdn_requests(load_table(spark, data_dir, "raw_log_files"))
    )
