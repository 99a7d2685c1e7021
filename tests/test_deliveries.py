"""Tests for CSV billing ingestion, access logs and date-range runs. All log text is synthetic."""

import csv
import gzip
from datetime import date

import pytest

from outfall.functions.times import DateRange
from outfall.jobs import aggregation, ingestion, reporting
from outfall.operators.billing import COST_COLUMN
from outfall.plans import traffic
from outfall.sources.columns import MissingColumnsError
from outfall.sources.readers import read_billing
from tests import odd_rows
from tests.builders import (
    list_data_files,
    flow,
    make_dataframe,
    line,
    values,
    write_parquet_file,
)
from tests.comparison import assert_same_rows


def write_csv(path, lines, columns):
    path.parent.mkdir(parents=True, exist_ok=True)
    with gzip.open(path, "wt", encoding="utf-8-sig", newline="") as file:
        writer = csv.DictWriter(
            file,
            columns,
            restval="extra",
            extrasaction="ignore",
            quoting=csv.QUOTE_NOTNULL,
        )
        writer.writeheader()
        writer.writerows(
            row | {"delivered_at": row["delivered_at"].replace(tzinfo=None)}
            for row in lines
        )


def test_csv_reports_match_parquet_and_ingest_idempotently(spark, tmp_path):
    lines = [
        line(application=text)
        for text in (None, "", " 007 ", 'a,"b"\\', "two\r\nlines\n", "é\U0001f600")
    ]
    csv_dir = tmp_path / "reports"
    target = str(tmp_path / "lines")
    columns = list(lines[0])
    write_csv(csv_dir / "2025/01/a.csv.gz", lines[:3], columns)
    write_csv(csv_dir / "2025/01/header only.csv.gz", [], columns)
    ingestion.ingest_billing_csv(spark, str(csv_dir), target)
    write_csv(csv_dir / "b.csv.gz", lines[3:], ["unknown", *reversed(columns)])
    for _ in range(2):
        table = ingestion.ingest_billing_csv(spark, str(csv_dir), target)
    assert values(table.read(), "unblended_cost") == [1] * 6
    assert_same_rows(
        read_billing(spark, str(csv_dir)),
        make_dataframe(spark, "billing_line_items", lines),
    )
    assert values(
        aggregation.build_daily_costs(
            spark, str(csv_dir), str(tmp_path / "costs")
        ).read(),
        COST_COLUMN,
    ) == [6]

    write_csv(
        csv_dir / "short.csv.gz",
        lines,
        [name for name in columns if name != "product_region"],
    )
    with pytest.raises(
        MissingColumnsError, match="short.csv.gz lack required columns: product_region"
    ):
        read_billing(spark, str(csv_dir))


def test_access_log_ingestion_is_idempotent_and_feeds_both_reports(
    spark, tmp_path, odd_dir
):
    for index, file in enumerate(odd_rows.LOG_FILES):
        path = tmp_path / "landing" / (file["object_key"] + ".gz" * (index % 2))
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(
            gzip.compress(file["body"].encode()) if index % 2 else file["body"].encode()
        )
    landing_dir, requests_dir, quarantine_dir = (
        str(tmp_path / name) for name in ("landing", "requests", "quarantine")
    )
    for _ in range(2):
        lines_df = ingestion.ingest_access_logs(
            spark, landing_dir, requests_dir, quarantine_dir, from_files=True
        )
    assert lines_df.count() == traffic.access_log_ingest(spark, odd_dir).count()
    assert_same_rows(
        reporting.report_bucket_egress(spark, requests_dir),
        traffic.bucket_access_egress(spark, odd_dir),
    )
    assert_same_rows(
        reporting.report_cache_misses(spark, requests_dir),
        traffic.cdn_cache_misses(spark, odd_dir),
    )


@pytest.mark.parametrize(
    ("build", "table", "row", "measure"),
    [
        (
            aggregation.build_daily_costs,
            "billing_line_items",
            lambda time, size: line(time, str(size)),
            COST_COLUMN,
        ),
        (
            aggregation.build_hourly_flows,
            "flow_logs",
            lambda time, size: flow(time, bytes=size),
            "total_egress_bytes",
        ),
    ],
)
def test_date_range_overwrites_only_partitions_in_range(
    spark, tmp_path, build, table, row, measure
):
    def write_source(name, sizes_by_day):
        return write_parquet_file(
            tmp_path / name,
            table,
            [
                row(f"2025-01-0{day} 23:59:59", size)
                for day, size in sizes_by_day.items()
            ],
        )

    target = str(tmp_path / "target")
    build(spark, write_source("first", {1: 1, 4: 4}), target)
    out_of_range_files = list_data_files(target)
    build(spark, write_source("second", {2: 2, 3: 3}), target)
    for end_day in (2, 3):
        output_table = build(
            spark,
            write_source("third", {1: 10, 2: 20, 4: 40}),
            target,
            dates=DateRange(date(2025, 1, 2), date(2025, 1, end_day)),
        )
    assert values(output_table.read(), measure) == [
        1,
        4,
        20,
    ] and out_of_range_files < list_data_files(target)
