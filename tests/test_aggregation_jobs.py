"""Tests for the stored output and idempotency of the billing, flow, ingestion and reporting jobs."""

import gzip
import os
from datetime import date

import pyarrow.parquet as pq

from outfall.jobs import aggregation, ingestion, reporting
from outfall.operators.billing import COST_COLUMN
from outfall.sources.readers import table_path
from tests import odd_rows
from tests.builders import (
    at,
    list_data_files,
    flow,
    line,
    log_file,
    values,
    write_parquet_file,
)
from tests.comparison import assert_same_rows

RUN_TIME = at("2025-03-01 06:00")


def write_billing_file(tmp_path, name, lines):
    return write_parquet_file(tmp_path / f"{name}.parquet", "billing_line_items", lines)


def read_in_stored_order(directory, *columns):
    rows = (
        row
        for path in sorted(directory.glob("*.parquet"))
        for row in pq.ParquetFile(path).read(columns).to_pylist()
    )
    return [tuple(row.values()) for row in rows]


def test_daily_costs_are_timestamped_partitioned_and_sorted(spark, tmp_path):
    pairs = [
        ("S3", "S3-Bytes-Out"),
        ("RDS", "S3-Bytes-Out"),
        ("S3", "CloudFront-Bytes-Out"),
    ]
    source = write_billing_file(
        tmp_path,
        "lines",
        [line("pending"), *(line(service=s, usage_type=t) for s, t in pairs)],
    )
    for _ in range(2):
        table = aggregation.build_daily_costs(
            spark, source, str(tmp_path / "costs"), RUN_TIME.replace(tzinfo=None)
        )
    assert values(table.read(), "processing_timestamp") == [RUN_TIME] * 4
    assert read_in_stored_order(
        tmp_path / "costs" / "usage_date=2025-01-07", "service_code", "usage_type"
    ) == sorted(pairs)


def test_hourly_flows_are_timestamped_partitioned_and_sorted(spark, tmp_path):
    source = write_parquet_file(
        tmp_path / "flows.parquet",
        "flow_logs",
        [flow(bytes=size, dstport=size) for size in (30, 10, 20)],
    )
    for _ in range(2):
        table = aggregation.build_hourly_flows(
            spark, source, str(tmp_path / "hourly"), RUN_TIME
        )
    assert values(table.read(), "processing_timestamp") == [RUN_TIME] * 3
    partition_dir = tmp_path / "hourly/year=2025/month=2/day=1/hour=10"
    assert read_in_stored_order(partition_dir, "total_egress_bytes") == [
        (10,),
        (20,),
        (30,),
    ]


def test_invalid_billing_lines_are_quarantined_unchanged_with_reasons(spark, tmp_path):
    source = write_billing_file(
        tmp_path,
        "lines",
        [line(), line("soon", amount="n/a"), line("soon", amount="n/a")],
    )
    for _ in range(2):
        aggregation.validate_billing(spark, source, str(tmp_path / "bad"))
    quarantined_rows = values(
        spark.read.parquet(str(tmp_path / "bad")),
        "line_item_usage_start_date",
        "reasons",
    )
    assert quarantined_rows == [("soon", ["bad_start", "bad_usage_amount"])] * 2


def test_older_report_does_not_overwrite_newer_report(spark, tmp_path):
    def make_line(day, cost, **columns):
        return line(f"2025-01-0{day} 00:00:00", cost, **columns)

    target = str(tmp_path / "costs")
    aggregation.build_daily_costs(
        spark,
        write_billing_file(
            tmp_path, "first", [make_line(day, "1") for day in (1, 2, 3, 4)]
        ),
        target,
    )
    untouched_files = {path for path in list_data_files(target) if "01-04" in str(path)}
    newer = [
        make_line(1, "3", delivered="2025-02-02"),
        make_line(2, "3", delivered="2025-02-02", usage_type="BoxUsage"),
    ]
    older = [make_line(day, "2", delivered="2025-02-01") for day in (1, 2, 3)]
    for name, report in [("newer", newer), ("older", older), ("newer again", newer)]:
        table = aggregation.apply_restatements(
            spark, write_billing_file(tmp_path, name, report), target
        )
        if name != "newer":
            assert values(table.read(), "usage_date", COST_COLUMN) == [
                (date(2025, 1, d), c) for d, c in [(1, 3), (3, 2), (4, 1)]
            ]
    assert untouched_files < list_data_files(target)


def test_gzip_ingestion_matches_table_ingestion_and_is_idempotent(
    spark, tmp_path, odd_dir
):
    for file in odd_rows.LOG_FILES:
        path = tmp_path / "landing" / f"{file['object_key']}.gz"
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(gzip.compress(file["body"].encode()))
        os.utime(path, (0, file["delivered_at"].timestamp()))
    landing, typed, quarantine, scratch = (
        str(tmp_path / name) for name in ("landing", "typed", "quarantine", "other")
    )
    table_df = ingestion.ingest_flow_text(
        spark, table_path(odd_dir, "raw_log_files"), f"{scratch}/a", f"{scratch}/b"
    )
    for _ in range(2):
        files_df = ingestion.ingest_flow_text(
            spark, landing, typed, quarantine, from_files=True
        )
    assert_same_rows(files_df.drop("object_key"), table_df.drop("object_key"))
    truncated_row = ("vpc_flow_logs/2025/02/01/a.gz", 6, "eni-1 torn", "field_count")
    assert truncated_row in values(
        spark.read.parquet(quarantine), "object_key", "line_no", "line", "reason"
    )
    hourly_table = aggregation.build_hourly_flows(spark, typed, f"{scratch}/hourly")
    assert values(hourly_table.read(), "flow_hour", "total_egress_bytes") == [
        (None, 7),
        (10, 100),
    ]


def test_catalog_upserts_folders(spark, tmp_path):
    def update_catalog(name, keys):
        files = [
            log_file(f"vpc_flow_logs/2025/02/{key}", f"field-{key[-1]}\nx\n")
            for key in keys
        ]
        return ingestion.catalog_logs(
            spark,
            write_parquet_file(tmp_path / name, "raw_log_files", files),
            str(tmp_path / "catalog"),
        )

    update_catalog("first", ["01/a", "02/a"])
    catalog_df = update_catalog("second", ["02/a", "02/b", "03/c"]).read()
    assert [
        row[1:] for row in values(catalog_df, "folder", "file_count", "field_names")
    ] == [
        (1, "field-a"),
        (2, "field-a,field-b"),
        (1, "field-c"),
    ]


def test_reports_and_sql_tolerate_missing_table_with_warning(spark, tmp_path, caplog):
    costs_path = aggregation.build_daily_costs(
        spark, write_billing_file(tmp_path, "lines", [line()]), str(tmp_path / "costs")
    ).path
    missing_path = str(tmp_path / "missing")
    report_df = reporting.build_report(
        spark, costs_path, missing_path, str(tmp_path / "report")
    )
    assert set(values(report_df, "section")) == {
        "daily_cost",
        "service_cost",
        "cost_box",
    }
    assert missing_path in caplog.text
    query = "SELECT (SELECT count(*) FROM daily_egress_costs) AS costs, (SELECT count(*) FROM hourly_egress_flows)"
    assert reporting.ask(spark, costs_path, missing_path, query).first() == (1, 0)
