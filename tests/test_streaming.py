"""Streaming tests for late data, redelivery and a crash between writing and committing a batch."""

import gzip
import os
import time
from datetime import date
from itertools import count, permutations
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from outfall.jobs import aggregation, training
from outfall.operators.billing import COST_COLUMN
from outfall.operators.context import explode_by_recency
from outfall.operators.flows import (
    HOURLY_FLOW_COLUMNS,
    deduplicate_deliveries,
    hourly_egress_flows,
)
from outfall.sources import stores
from outfall.streaming import deduplication, incremental, monitors, response, windows
from outfall.streaming.runtime import BATCH_BYTES_SETTING
from tests.builders import (
    arrow_table,
    at,
    api_call,
    list_data_files,
    event,
    flow,
    line,
    values,
    write_parquet_file,
)
from tests.comparison import assert_same_rows
from tests.restarts import remove_last_commit


@pytest.fixture
def place(tmp_path):
    return lambda *names: [str(tmp_path / name) for name in names]


@pytest.fixture
def arrive(tmp_path):
    """Return a function that writes rows as Parquet to a new date directory under the table's directory."""
    days = count(1)
    return lambda table, *rows: write_parquet_file(
        tmp_path / table / f"2025/02/{next(days):02}/part.parquet", table, rows
    )


def run_and_replay_last_batch(start_stream, *args):
    """Run a stream, then replay its last batch. The last argument must be the checkpoint path."""
    start_stream(*args).awaitTermination()
    remove_last_commit(args[-1])
    start_stream(*args).awaitTermination()


def test_billing_deliveries_are_counted_exactly_once(spark, place, arrive):
    paths = place("billing_line_items", "costs", "checkpoint")
    arrive(
        "billing_line_items",
        line(cost="0.1"),
        line(None, "n/a", resource=None),
        line("2025-01-08 00:00:00", "5"),
    )
    incremental.start_daily_costs(spark, *paths).awaitTermination()
    unaffected_files = {
        path for path in list_data_files(paths[1]) if "01-08" in str(path)
    }

    arrive(
        "billing_line_items",
        line(cost="0.1"),
        line(cost="0.1"),
        line(None, "n/a", resource=None),
    )
    run_and_replay_last_batch(incremental.start_daily_costs, spark, *paths)
    written_files = list_data_files(paths[1])
    incremental.start_daily_costs(spark, *paths).awaitTermination()
    assert values(stores.DAILY_COSTS.at(spark, paths[1]).read(), COST_COLUMN) == [
        None,
        0.3,
        5.0,
    ]
    assert values(training.read_feature_rows(spark, paths[1]), COST_COLUMN) == [
        0.3,
        5.0,
    ] and written_files == list_data_files(paths[1])

    aggregation.compact_table(spark, "daily-costs", paths[1])
    assert values(spark.read.parquet(paths[1]), COST_COLUMN) == [
        None,
        0.3,
        5.0,
    ] and unaffected_files < list_data_files(paths[1])


def test_late_flow_files_merge_into_hourly_aggregates(spark, place, arrive):
    paths = place("flow_logs", "hourly", "checkpoint")
    arrive("flow_logs", flow(vpc_id=None, packets=None), flow("2025-02-05 00:00"))
    incremental.start_hourly_flows(spark, *paths).awaitTermination()
    unaffected_files = {
        path for path in list_data_files(paths[1]) if "day=5" in str(path)
    }

    arrive("flow_logs", flow(vpc_id=None, packets=4, delay=900_000))
    run_and_replay_last_batch(incremental.start_hourly_flows, spark, *paths)
    aggregation.compact_table(spark, "hourly-flows", paths[1])
    assert values(
        spark.read.parquet(paths[1]), "day", "total_egress_packets", "flow_count"
    ) == [(1, 4, 2), (5, 1, 1)]
    assert unaffected_files < list_data_files(paths[1])


def test_restatement_split_across_batches_fully_replaces_its_dates(
    spark, place, arrive
):
    paths = place("billing_restatements", "costs", "checkpoint")
    arrive("billing_restatements", line(cost="1", delivered="2025-02-02"))
    incremental.start_restatements(spark, *paths).awaitTermination()
    arrive(
        "billing_restatements",
        line(cost="2", delivered="2025-02-02"),
        line(cost="50", delivered="2025-02-01"),
    )
    run_and_replay_last_batch(incremental.start_restatements, spark, *paths)
    assert values(spark.read.parquet(paths[1]), COST_COLUMN) == [3.0]


def test_chained_streams_load_text_files_into_hourly_table(spark, tmp_path, place):
    # Synthetic log text with one truncated line.
    for day, body in [
        ("01", "start dstaddr bytes action\n0 1.1.1.1 5 ACCEPT\ntorn"),
        ("02", "bytes\n7\n"),
    ]:
        path = tmp_path / "landing" / f"vpc_flow_logs/2025/02/{day}/delivery.log.gz"
        path.parent.mkdir(parents=True)
        path.write_bytes(gzip.compress(body.encode()))
        run_and_replay_last_batch(
            incremental.start_flow_text_ingest,
            spark,
            *place("landing", "typed", "quarantine", "ingest"),
        )
        incremental.start_hourly_flows(
            spark, *place("typed", "hourly", "merge")
        ).awaitTermination()
    assert values(
        spark.read.parquet(*place("typed")).filter("delivered_at IS NOT NULL"), "bytes"
    ) == [5, 7]
    assert values(spark.read.parquet(*place("quarantine")), "line") == ["torn"]
    assert values(spark.read.parquet(*place("hourly")), "total_egress_bytes") == [5]


def test_sources_with_separate_checkpoints_add_to_same_table(spark, tmp_path, place):
    for source_name in ("east", "west"):
        write_parquet_file(
            tmp_path / source_name / "part.parquet", "billing_line_items", [line()]
        )
        incremental.start_daily_costs(
            spark, *place(source_name, "costs", f"{source_name} checkpoint")
        ).awaitTermination()
    assert values(
        stores.DAILY_COSTS.at(spark, *place("costs")).read(), COST_COLUMN
    ) == [2.0]


def test_windows_are_emitted_once_and_backfill_adds_late_records(spark, place, arrive):
    source_path, target_path, late_path, checkpoint_path = place(
        "flow_logs", "windows", "late", "checkpoint"
    )
    table = stores.WINDOWED_FLOWS.at(spark, target_path)

    def run_and_count_state_rows(**options):
        query = windows.start_hourly_windows(
            spark, source_path, target_path, late_path, checkpoint_path, **options
        )
        query.awaitTermination()
        return query.lastProgress.stateOperators[0].numRowsTotal

    arrive(
        "flow_logs",
        flow("2025-02-01 01:00", packets=None),
        flow("2025-02-01 02:00"),
        flow("2025-02-01 06:00", delay=0),
    )
    assert run_and_count_state_rows() == 1
    closed_window_files = list_data_files(target_path)
    assert values(table.read(), "flow_hour") == [1, 2]

    on_time_flow = flow("2025-02-01 04:00", delay=7200)
    future_flow = flow("2025-02-09 09:00", delay=-700_000)
    arrive(
        "flow_logs",
        on_time_flow,
        future_flow,
        flow("2025-02-01 01:30", delay=20_000, packets=None),
    )
    run_and_count_state_rows(delivered_through=at("2025-02-01 09:00"))
    remove_last_commit(checkpoint_path)
    run_and_count_state_rows()
    assert values(table.read(), "flow_hour", "flow_count") == [
        (1, 1),
        (2, 1),
        (4, 1),
        (6, 1),
    ]
    assert (
        closed_window_files < list_data_files(target_path)
        and spark.read.parquet(late_path).count() == 2
    )

    windows.backfill_late_flows(spark, late_path, target_path, since=date(2025, 2, 2))
    assert values(
        windows.get_backfill_changes(table.read()), "flow_hour", "repair"
    ) == [(9, "inserted")]
    windows.backfill_late_flows(spark, late_path, target_path)
    arrive("flow_logs", flow("2025-02-01 01:45", delay=90_000))
    run_and_count_state_rows()
    windows.backfill_late_flows(spark, late_path, target_path)
    backfilled_files = list_data_files(target_path)
    windows.backfill_late_flows(spark, late_path, target_path)
    all_flows_df = spark.read.parquet(source_path, recursiveFileLookup=True)
    assert_same_rows(
        table.read().select(*HOURLY_FLOW_COLUMNS), hourly_egress_flows(all_flows_df)
    )
    assert (
        {path for path in closed_window_files if "hour=2" in str(path)}
        < backfilled_files
        == list_data_files(target_path)
    )


@pytest.mark.parametrize("one_run", [False, True])
def test_backfill_completes_windows_for_out_of_order_files(
    spark, tmp_path, place, one_run
):
    session = spark.newSession()
    paths = place("flow logs", "windows", "late", "checkpoint")
    session.conf.set(BATCH_BYTES_SETTING, "1")
    for file_index, hours in enumerate([(20,), (3, 17, 19), (3, 23), (19, 20, 21)]):
        records = [flow(f"2025-02-01 {hour:02}:30") for hour in hours]
        os.utime(
            write_parquet_file(
                tmp_path / "flow logs" / f"part [{file_index}].parquet",
                "flow_logs",
                records,
            ),
            (file_index, file_index),
        )
        if not one_run or file_index == 3:
            run_and_replay_last_batch(windows.start_hourly_windows, session, *paths)
    backfilled_table = windows.backfill_late_flows(spark, paths[2], paths[1])
    assert values(backfilled_table.read(), "flow_hour", "flow_count") == [
        (3, 2),
        (17, 1),
        (19, 2),
        (20, 2),
    ]
    windows.start_hourly_windows(
        session, *paths, delivered_through=at("2025-02-03")
    ).awaitTermination()
    assert_same_rows(
        backfilled_table.read().select(*HOURLY_FLOW_COLUMNS),
        hourly_egress_flows(spark.read.parquet(paths[0])),
    )


def test_replayed_batch_writes_late_records_once(spark, place, arrive):
    paths = place("flow_logs", "windows", "late", "checkpoint")
    arrive("flow_logs", flow(delay=90_000), flow(delay=90_000))
    run_and_replay_last_batch(windows.start_hourly_windows, spark, *paths)
    assert values(
        windows.backfill_late_flows(spark, paths[2], paths[1]).read(), "missed_count"
    ) == [2]


def test_removes_duplicates_regardless_of_delivery_delay(spark, place, arrive):
    paths = place("flow_logs", "kept", "tallies", "checkpoint")
    arrive(
        "flow_logs",
        flow(delay=600, vpc_id=None),
        flow(delay=300, vpc_id=None),
        flow(vpc_id=""),
    )
    deduplication.start_flow_deduplication(spark, *paths).awaitTermination()
    arrive(
        "flow_logs",
        flow(delay=9_000_000, vpc_id=None),
        flow(action="REJECT", delay=9_000_000),
    )
    run_and_replay_last_batch(deduplication.start_flow_deduplication, spark, *paths)
    assert values(
        spark.read.parquet(paths[1]).filter("vpc_id IS NULL"), "delivered_at"
    ) == [at("2025-02-01 10:05")]
    assert values(deduplication.redelivery_report(spark, *paths[1:3])) == [
        (at("2025-02-01 10:00"), 5, 3, 200, 200)
    ]


def test_deduplication_shuffles_once_with_no_sort_before_shuffle(
    spark, place, arrive, monkeypatch
):
    paths = place("flow_logs", "kept", "tallies", "checkpoint")
    plans = []
    original_parquet = DataFrameWriter.parquet

    def capture_plan_and_write(writer, path, *args):
        if path == paths[1]:
            plans.append(writer._df._jdf.queryExecution().executedPlan().toString())
        original_parquet(writer, path, *args)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    for port in (80, 81):
        arrive("flow_logs", flow(), flow(dstport=port))
        deduplication.start_flow_deduplication(spark, *paths).awaitTermination()
    assert [plan.count("Exchange") for plan in plans] == [1, 1]
    assert not any("Sort" in plan.partition("Exchange")[2] for plan in plans)
    assert values(spark.read.parquet(paths[1]), "dstport") == [80, 81, 443]


def test_removes_duplicates_when_skewed_timestamp_is_split_across_tasks(
    spark, place, arrive, monkeypatch
):
    monkeypatch.setattr(deduplication, "RECORDS_PER_TASK", 100)
    paths = place("flow_logs", "kept", "tallies", "checkpoint")
    arrive(
        "flow_logs",
        *(
            flow(dstport=port, delay=delay)
            for port in range(200)
            for delay in (600, 300)
        ),
    )
    deduplication.start_flow_deduplication(spark, *paths).awaitTermination()
    assert len(list_data_files(paths[1])) == 5
    arrive("flow_logs", *(flow(dstport=port, delay=900) for port in range(100, 300)))
    deduplication.start_flow_deduplication(spark, *paths).awaitTermination()
    assert values(spark.read.parquet(paths[1]), "dstport", "delivered_at") == [
        (port, at("2025-02-01 10:05" if port < 200 else "2025-02-01 10:15"))
        for port in range(300)
    ]


def test_deduplication_scans_batch_once_to_count_and_once_to_write(
    spark, place, arrive
):
    paths = place("flow_logs", "kept", "tallies", "checkpoint")
    arrive("flow_logs", *(flow(f"2025-02-01 {hour}:00:00") for hour in range(10, 20)))
    query = deduplication.start_flow_deduplication(spark, *paths)
    query.awaitTermination()
    assert sum(progress.numInputRows for progress in query.recentProgress) == 2 * 10


def test_hourly_counts_balance_partitions_despite_timestamp_skew(spark):
    start_epoch = F.when(F.col("id") < 4000, F.col("id") * 9).otherwise(7200)
    records_df = spark.range(8000).withColumns(
        {"start_epoch": start_epoch, "delivered_at": F.lit(0)}
    )
    hourly_counts = dict.fromkeys(range(0, 36_000, 3600), 400) | {7200: 4400}
    partition_counts_df = (
        deduplicate_deliveries(records_df, tasks=8, hour_sizes=hourly_counts)
        .groupBy(F.spark_partition_id())
        .count()
    )
    assert values(partition_counts_df, "count") == pytest.approx([1000] * 8, rel=0.1)


def test_removes_duplicates_with_invalid_start_times_across_empty_batch(
    spark, place, arrive
):
    paths = place("flow_logs", "kept", "tallies", "checkpoint")
    # Synthetic start times: null, outside the timestamp range, or at the Unix epoch boundary.
    start_epochs = (None, -(2**63), -1, 0, 2**63 - 1)
    for delays in ((600, 300), (), (900,)):
        arrive(
            "flow_logs",
            *(
                flow(start_epoch=start, delay=delay)
                for start in start_epochs
                for delay in delays
            ),
        )
        deduplication.start_flow_deduplication(spark, *paths).awaitTermination()
    deduplicated_df = stores.UNIQUE_FLOW_RECORDS.at(spark, paths[1]).read()
    assert values(deduplicated_df, "start_epoch", "delivered_at") == [
        (start, at("2025-02-01 10:05")) for start in start_epochs
    ]
    assert values(deduplication.redelivery_report(spark, *paths[1:3])) == [
        (None, 9, 3, 300, 600),
        (at("1969-12-31 23:00"), 3, 1, 100, 200),
        (at("1970-01-01 00:00"), 3, 1, 100, 200),
    ]


def test_late_credit_revises_alarm_state(spark, place, arrive):
    paths = place("billing_line_items", "states", "notices", "outbox", "checkpoint")
    arrive(
        "billing_line_items",
        line("2024-12-31 00:00:00", "150"),
        line("2025-01-02 00:00:00", "150"),
        line(account="2"),
    )
    run_and_replay_last_batch(monitors.start_cost_alarm, spark, *paths)
    arrive("billing_line_items", line("2024-12-31 00:00:00", "-50"))
    run_and_replay_last_batch(monitors.start_cost_alarm, spark, *paths)
    states = values(
        spark.read.parquet(paths[1]),
        "usage_date",
        "blended_cost_usd",
        "state",
        "is_transition",
    )
    assert [state[1:] for state in states] == [
        (100, "OK", False),
        (150, "ALARM", True),
        (1, "OK", False),
    ]
    notifications = [
        (outcome, subject[-10:])
        for outcome, subject in values(
            spark.read.parquet(paths[3]), "outcome", "subject"
        )
    ]
    assert notifications == [
        ("ALARM", "2024-12-31"),
        ("ALARM", "2025-01-02"),
        ("OK", "2024-12-31"),
    ]
    assert values(
        spark.read.parquet(paths[2]), "usage_date", "notice", "is_revision"
    ) == [
        (date(2024, 12, 31), "entered_alarm", False),
        (date(2024, 12, 31), "withdrawn", True),
        (date(2025, 1, 2), "entered_alarm", True),
    ]


def test_late_record_updates_first_seen_without_duplicate_notification(
    spark, place, arrive
):
    paths = place("flow_logs", "known", "notices", "checkpoint")
    arrive("flow_logs", flow("2025-02-02", vpc_id=None))
    monitors.start_destination_watch(spark, *paths).awaitTermination()
    arrive(
        "flow_logs",
        flow("2025-02-01", vpc_id=None, interface_id="eni-9"),
        flow("2025-02-03"),
    )
    run_and_replay_last_batch(monitors.start_destination_watch, spark, *paths)
    aggregation.compact_table(spark, "destinations", paths[1])
    known_destinations = values(
        spark.read.parquet(paths[1]),
        "vpc_id",
        "first_seen",
        "last_seen",
        "first_interface_id",
    )
    assert known_destinations[0] == (None, at("2025-02-01"), at("2025-02-02"), "eni-9")
    assert values(spark.read.parquet(paths[2]), "vpc_id", "first_seen") == [
        (None, at("2025-02-02")),
        ("vpc-1", at("2025-02-03")),
    ]


def test_redelivered_event_does_not_duplicate_alert(spark, tmp_path, place, arrive):
    groups_path = write_parquet_file(tmp_path / "groups.parquet", "security_groups", [])
    source_path, outbox_path, checkpoint_path = place(
        "workflow_events", "outbox", "checkpoint"
    )
    arrive("workflow_events", event(1), event(1), event(2, None))
    response.start_alert_outbox(
        spark, source_path, groups_path, outbox_path, checkpoint_path
    ).awaitTermination()
    initial_files = list_data_files(outbox_path)
    arrive("workflow_events", event(2, None), event(3, "2020-01-01"))
    run_and_replay_last_batch(
        response.start_alert_outbox,
        spark,
        source_path,
        groups_path,
        outbox_path,
        checkpoint_path,
    )
    assert values(spark.read.parquet(outbox_path), "origin_id") == ["1", "2", "3"]
    assert initial_files < list_data_files(outbox_path)


def test_calls_join_to_events_regardless_of_arrival_order(spark, place, arrive):
    paths = place("workflow_events", "audit_events", "context", "history", "checkpoint")
    arrive(
        "workflow_events",
        event(1, "2025-01-07 00:30"),
        event(2, resource_id="i-2"),
        event(3, None),
    )
    arrive(
        "audit_events",
        *(api_call(audit_id, f"2025-01-06 1{audit_id}:00") for audit_id in range(1, 6)),
    )
    response.start_call_context(spark, *paths).awaitTermination()

    arrive("workflow_events", event(4, "2025-01-06 11:00"), event(3, None))
    arrive(
        "audit_events",
        api_call(9, "2025-01-06 23:00"),
        api_call(5, "2025-01-06 15:00"),
        api_call(8, "2025-01-06 12:00", "i-2"),
    )
    run_and_replay_last_batch(response.start_call_context, spark, *paths)
    context_rows = values(
        explode_by_recency(spark.read.parquet(paths[2]), "calls"),
        "event_id",
        "recency",
        "audit_id",
    )
    assert [(int(event_id), audit_id) for event_id, _, audit_id in context_rows] == [
        *((1, audit_id) for audit_id in (9, 5, 4, 3, 2)),
        *[(2, 8), (3, None), (4, 1)],
    ]


def test_year_old_files_are_processed_exactly_once(spark, tmp_path, place, arrive):
    for age_seconds in (0, 365 * 86_400):
        text_file = tmp_path / "landing" / "vpc_flow_logs" / f"{age_seconds}.log"
        text_file.parent.mkdir(parents=True, exist_ok=True)
        text_file.write_text("bytes\n7\n")
        for path in (text_file, arrive("flow_logs", flow())):
            os.utime(path, (0, time.time() - age_seconds))
        run_and_replay_last_batch(
            incremental.start_hourly_flows,
            spark,
            *place("flow_logs", "hourly", "merge"),
        )
        run_and_replay_last_batch(
            incremental.start_flow_text_ingest,
            spark,
            *place("landing", "typed", "quarantine", "ingest"),
        )
    assert values(
        stores.HOURLY_FLOWS.at(spark, *place("hourly")).read(), "flow_count"
    ) == [2]
    assert values(spark.read.parquet(*place("typed")), "bytes") == [7, 7]


def test_stream_fails_on_file_missing_required_column(spark, tmp_path, place, arrive):
    arrive("flow_logs", flow())
    pq.write_table(
        arrow_table("flow_logs", [flow()]).drop_columns("action"),
        tmp_path / "flow_logs" / "short.parquet",
    )
    with pytest.raises(
        StreamingQueryException, match="short.parquet lack required columns: action"
    ):
        incremental.start_hourly_flows(
            spark, *place("flow_logs", "hourly", "checkpoint")
        ).awaitTermination()


def test_backlog_is_split_into_batches_and_late_record_is_appended_without_rewrite(
    spark, place, arrive
):
    session = spark.newSession()
    paths = place("flow_logs", "hourly", "checkpoint")
    session.conf.set(BATCH_BYTES_SETTING, "1")
    for file_index in range(3):
        arrive(
            "flow_logs",
            *(
                flow(dstport=port, bytes=port + 1)
                for port in range(file_index, 30_000, 3)
            ),
        )
    query = incremental.start_hourly_flows(session, *paths)
    query.awaitTermination()
    initial_files = list_data_files(paths[1])

    arrive("flow_logs", flow(delay=900_000))
    incremental.start_hourly_flows(session, *paths).awaitTermination()
    (new_file,) = list_data_files(paths[1]) - initial_files
    assert query.lastProgress.batchId == 2 and initial_files < list_data_files(paths[1])
    assert Path(paths[1], new_file).stat().st_size < 5000
    assert values(
        stores.HOURLY_FLOWS.at(spark, paths[1]).read().filter("destination_port = 443"),
        "flow_count",
    ) == [2]


@pytest.mark.parametrize(
    "order", [*permutations(["build", "increment", "restate"])], ids="-".join
)
def test_restated_cost_is_independent_of_write_order(spark, place, arrive, order):
    line_items_path, restatements_path, costs_path, checkpoint_path = place(
        "billing_line_items", "billing_restatements", "costs", "checkpoint"
    )
    arrive(
        "billing_line_items", line(cost="10"), line(cost="2", delivered="2025-01-09")
    )
    arrive("billing_restatements", line(cost="9", delivered="2025-01-09"))
    writers = {
        "build": lambda: aggregation.build_daily_costs(
            spark, line_items_path, costs_path
        ),
        "increment": lambda: incremental.start_daily_costs(
            spark, line_items_path, costs_path, checkpoint_path
        ).awaitTermination(),
        "restate": lambda: aggregation.apply_restatements(
            spark, restatements_path, costs_path
        ),
    }
    for name in order:
        writers[name]()
    assert values(stores.DAILY_COSTS.at(spark, costs_path).read(), COST_COLUMN) == [9]

    arrive("billing_line_items", line(cost="0.5", delivered="2025-01-10"))
    for name in ("increment", order[0]):
        writers[name]()
        assert values(stores.DAILY_COSTS.at(spark, costs_path).read(), COST_COLUMN) == [
            9.5
        ]


def test_deduplication_key_includes_undeclared_columns_and_report_combines_sources(
    spark, tmp_path, place
):
    for source_name, zones in [("east", ["a", "a", "b"]), ("west", ["b"])]:
        (tmp_path / source_name).mkdir()
        records = arrow_table("flow_logs", [flow()] * len(zones)).append_column(
            "zone", [zones]
        )
        pq.write_table(records, tmp_path / source_name / "part.parquet")
        deduplication.start_flow_deduplication(
            spark, *place(source_name, "kept", "tallies", f"{source_name} progress")
        ).awaitTermination()
    report_df = deduplication.redelivery_report(spark, *place("kept", "tallies"))
    assert values(report_df, "delivered_count", "kept_count") == [(4, 2)]
