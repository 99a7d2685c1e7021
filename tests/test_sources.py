"""Test source readers, record file I/O and the shared checkpoint directory."""

import gzip
import json
from datetime import date, datetime
from types import SimpleNamespace
from unittest.mock import Mock, call

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from outfall import workspace
from outfall.operators.billing import daily_egress_costs
from outfall.sources import readers, records
from outfall.sources.columns import MissingColumnsError
from outfall.sources.readers import NoInputError
from tests.builders import (
    arrow_table,
    at,
    flow,
    make_dataframe,
    line,
    values,
    write_parquet_file,
)
from tests.comparison import assert_same_rows


def test_reads_from_catalog_table_or_nested_directories(spark, tmp_path):
    make_dataframe(spark, "billing_line_items", [line(), line()]).selectExpr(
        "*", "1 AS extra"
    ).createOrReplaceTempView("bills")
    for day in ("07", "08"):
        write_parquet_file(
            tmp_path / "2025" / "01" / day / "lines.parquet",
            "billing_line_items",
            [line()],
        )
    assert_same_rows(
        readers.read_billing(spark, "bills"), readers.read_billing(spark, str(tmp_path))
    )


def test_error_lists_missing_required_columns(spark, tmp_path):
    billing_table = arrow_table("billing_line_items", [line()]).drop_columns(
        ["product_region", "line_item_blended_cost"]
    )
    pq.write_table(billing_table, tmp_path / "lines.parquet")
    with pytest.raises(MissingColumnsError, match="columns: product_region$"):
        readers.read_billing(spark, str(tmp_path))
    with pytest.raises(
        MissingColumnsError, match="line_item_blended_cost, product_region"
    ):
        readers.read_billing(spark, str(tmp_path), require=["line_item_blended_cost"])


@pytest.mark.parametrize("name", ["a", "z"])
@pytest.mark.parametrize("column", ["line_item_usage_type", "delivered_at"])
def test_error_lists_column_missing_from_single_file(spark, tmp_path, name, column):
    write_parquet_file(tmp_path / "m.parquet", "billing_line_items", [line()])
    pq.write_table(
        arrow_table("billing_line_items", [line(cost="5")]).drop_columns(column),
        tmp_path / f"{name}.parquet",
    )
    with pytest.raises(MissingColumnsError, match=f"columns: {column}$"):
        readers.read_billing(spark, str(tmp_path), require=["delivered_at"])


@pytest.mark.parametrize(
    "start", [at("2025-01-07 00:30"), datetime(2025, 1, 7, 23, 30, 0, 5)]
)
def test_read_billing_accepts_native_types_and_missing_optional_columns(
    spark, tmp_path, start
):
    typed_table = pa.Table.from_pylist([line(start, 0.25, amount=4096)])
    pq.write_table(
        typed_table.drop_columns(["line_item_blended_cost", "delivered_at"]),
        tmp_path / "lines.parquet",
    )
    (row,) = values(daily_egress_costs(readers.read_billing(spark, str(tmp_path))))
    assert (row[0], *row[-2:]) == (date(2025, 1, 7), 0.25, 4096.0)


def test_read_flow_logs_accepts_start_and_end_column_aliases(spark, tmp_path):
    renamed_table = arrow_table("flow_logs", [flow(1000)]).rename_columns(
        {"start_epoch": "start", "end_epoch": "end"}
    )
    pq.write_table(renamed_table, tmp_path / "flows.parquet")
    assert values(
        readers.read_flow_logs(spark, str(tmp_path)), "start_epoch", "end_epoch"
    ) == [(1000, 1060)]


def test_read_dataset_merges_schemas_and_requires_input_files(spark, tmp_path):
    for directory in (tmp_path, tmp_path / "missing"):
        with pytest.raises(NoInputError):
            readers.read_dataset(spark, str(directory))
    pq.write_table(pa.table({"a": [1], "b": [2]}), tmp_path / "old.parquet")
    pq.write_table(pa.table({"c": [5], "a": [3]}), tmp_path / "new.parquet")
    assert values(readers.read_dataset(spark, str(tmp_path)), "a", "b", "c") == [
        (1, 2, None),
        (3, None, 5),
    ]


def test_read_log_tree_returns_whole_files_by_object_key(spark, tmp_path):
    root = tmp_path / "landing zone"
    bodies = {
        "logs/2025/02/01/a+b c%.log.gz": "x\r\ny\n",
        "logs/replayed/\u00e9.gz": "",
        "logs/plain.log": "z",
    }
    bodies |= {"logs/zero.log": "", "logs/2025/_d.log.gz": "hidden from Spark"}
    for key, body in (
        bodies | {"logs/_SUCCESS": "", "logs/.upload": "", "logs/_temporary/part": ""}
    ).items():
        (root / key).parent.mkdir(parents=True, exist_ok=True)
        (root / key).write_bytes(
            gzip.compress(body.encode()) if key.endswith(".gz") else body.encode()
        )
    assert (
        dict(values(readers.read_log_tree(spark, f"{root}/"), "object_key", "body"))
        == bodies
    )


@pytest.mark.parametrize("format_name", ["json", "text/csv"])
def test_records_round_trip(spark, tmp_path, format_name):
    texts = [
        None,
        "",
        " ",
        " padded ",
        "a,b",
        '"',
        'say "hi"',
        "back\\",
        "a\nb",
        "a\r\nb",
        "#x",
        "null",
        "007",
        "\U0001f600",
    ]
    column_types = {"text": "string", "day": "date", "amount": "double"}
    rows = [(text, date(2025, 1, 7), 0.1 + 0.2) for text in [*texts, "\uffff"]] + [
        (None, None, None)
    ]
    expected_df = spark.createDataFrame(rows, "text string, day date, amount double")
    records.write_records(expected_df, str(tmp_path / "out"), format_name)
    assert_same_rows(
        records.read_records(
            spark, str(tmp_path / "out"), format_name, column_types
        ).select(*column_types),
        expected_df,
    )


@pytest.mark.parametrize(
    "text",
    [
        json.dumps([{"a": 1}, {"a": 2}], indent=2),
        '{"a":1}\n{"a":2}\n',
        '[{"a":1},{"a":"2"}]',
    ],
)
def test_read_records_accepts_json_arrays_and_json_lines(spark, tmp_path, text):
    (tmp_path / "records.json").write_text(text)
    assert values(
        records.read_records(spark, str(tmp_path), "application/json", {"a": "double"})
    ) == [(1.0,), (2.0,)]


def fake_cluster_session(settings: dict, checkpoint_dir: str | None = None):
    sc = Mock(master="yarn", **{"getCheckpointDir.return_value": checkpoint_dir})
    return SimpleNamespace(sparkContext=sc, conf=settings)


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.shared_folder(fake_cluster_session({}))


@pytest.mark.parametrize(
    ("current", "is_set"),
    [(None, True), ("file:/tmp/1", True), ("hdfs://host/shared/1", False)],
)
def test_configured_checkpoint_dir_is_set_only_once(current, is_set):
    session = fake_cluster_session({"spark.checkpoint.dir": "hdfs:///shared/"}, current)
    workspace.shared_folder(session)
    assert (
        session.sparkContext.setCheckpointDir.call_args_list
        == [call("hdfs:///shared/")] * is_set
    )
