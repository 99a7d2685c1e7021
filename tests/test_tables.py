"""Tests for stored tables, with a focus on recovery from crashes during writes."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from outfall.sources import files
from outfall.sources.tables import BatchId, TableLayout, StoredTable
from tests.builders import list_data_files, values

LAYOUT = TableLayout(
    {"name": "string", "amount": "int", "day": "date"},
    key=("name", "day"),
    partition_by=("day",),
)
MONDAY = date(2025, 1, 6)
TUESDAY = date(2025, 1, 7)
FIRST = BatchId("stream", 0)
SECOND = BatchId("stream", 1)
ROWS = [(None, 1, None), ("", 2, MONDAY), ("a", 3, TUESDAY)]


class SimulatedCrash(Exception):
    """Raised to simulate the process being killed."""


def make_table_df(spark, rows):
    return spark.createDataFrame(rows, "name string, amount int, day date")


def add_ten(stored):
    return stored.withColumn("amount", F.col("amount") + 10)


@pytest.fixture
def table(spark, tmp_path):
    stored = LAYOUT.at(spark, str(tmp_path / "a table"))
    stored.write(make_table_df(spark, ROWS))
    return stored


def test_missing_table_reads_as_empty(spark, tmp_path):
    missing_table = LAYOUT.at(spark, str(tmp_path / "missing"))
    assert (
        missing_table.exists(),
        missing_table.partitions(),
        missing_table.read().collect(),
    ) == (False, [], [])


def test_partitions_are_identified_by_directory_name(table):
    assert table.partitions() == table.partitions_of(table.read())
    assert values(
        table.read(["day=2025-01-07", "day=1999-01-01", table.partitions()[-1]])
    ) == [ROWS[0], ROWS[2]]


def test_write_overwrites_only_affected_partitions(spark, table):
    table.write(make_table_df(spark, [("b", 9, TUESDAY)]))
    assert values(table.read()) == [*ROWS[:2], ("b", 9, TUESDAY)]


def test_append_new_skips_existing_keys_and_distinguishes_null_from_empty_string(
    spark, table
):
    table.append_new(
        make_table_df(spark, [(None, 9, None), ("", 9, MONDAY), (None, 4, MONDAY)])
    )
    assert values(table.read(), "amount") == [1, 2, 3, 4]


def test_upsert_replaces_by_key_and_preserves_other_partitions(spark, table):
    unaffected_files = {
        path for path in list_data_files(table.path) if "01-06" in str(path)
    }
    table.upsert(make_table_df(spark, [(None, 7, None), ("b", 8, TUESDAY)]))
    assert values(table.read(), "amount") == [2, 3, 7, 8]
    assert unaffected_files < list_data_files(table.path)


def test_rewrite_can_empty_a_partition(spark, table):
    table.rewrite(
        ["day=2025-01-06", "day=2025-01-07"], lambda stored: stored.filter("amount = 3")
    )
    assert values(spark.read.parquet(table.path)) == [ROWS[0], ROWS[2]]


def test_batch_is_idempotent_across_interleaved_writes(table):
    for batch_id in (FIRST, BatchId("another stream", 0), None, FIRST):
        table.rewrite(table.partitions(), add_ten, batch_id)
    assert values(table.read(), "amount") == [31, 32, 33]


@pytest.mark.parametrize("torn_file", ["staged.json", "published.json"])
def test_batch_is_applied_exactly_once_after_crash_during_metadata_write(
    table, monkeypatch, torn_file
):
    table.rewrite(table.partitions(), add_ten, FIRST)
    original_write_text = files.write_text

    def write_truncated_and_crash(spark, path, text):
        if not path.endswith(torn_file):
            return original_write_text(spark, path, text)
        original_write_text(spark, path, text[:5])
        raise SimulatedCrash

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(files, "write_text", write_truncated_and_crash)
        table.rewrite(table.partitions(), add_ten, SECOND)
    table.rewrite(table.partitions(), add_ten, SECOND)
    assert values(table.read(), "amount") == [21, 22, 23]


@pytest.fixture
def half_rewritten(spark, table, monkeypatch):
    original_write = StoredTable._write

    def corrupt_partition_and_crash(self, df):
        original_write(self, make_table_df(spark, [("half written", 0, TUESDAY)]))
        raise SimulatedCrash

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(StoredTable, "_write", corrupt_partition_and_crash)
        table.rewrite(table.partitions(), add_ten, SECOND)
    return table


def test_recovery_repairs_partition_corrupted_by_crash(half_rewritten):
    assert SECOND.is_among(half_rewritten.recover())
    assert values(half_rewritten.read(), "amount") == [11, 12, 13]


def test_recovery_preserves_later_write(spark, half_rewritten):
    half_rewritten.write(make_table_df(spark, [("rebuilt", 99, MONDAY)]))
    half_rewritten.recover()
    assert values(half_rewritten.read(), "amount") == [11, 13, 99]


def test_append_is_applied_exactly_once_after_crash_during_file_move(
    spark, table, monkeypatch
):
    new_rows_df = make_table_df(spark, [("b", 8, MONDAY), ("b", 9, TUESDAY)])
    original_move_contents = files.move_contents

    def move_one_partition_and_crash(session, source, target):
        original_move_contents(
            session, f"{source}/day={MONDAY}", f"{target}/day={MONDAY}"
        )
        raise SimulatedCrash

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(files, "move_contents", move_one_partition_and_crash)
        table.append(new_rows_df, FIRST)
    table.append(new_rows_df, FIRST)
    assert values(table.read(), "amount") == [1, 2, 3, 8, 9]
