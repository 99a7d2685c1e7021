"""Tests for the command-line interface."""

import json

import pytest

from outfall import cli
from outfall.sources.readers import table_path
from tests.builders import at, line, values, write_parquet_file


@pytest.fixture
def run(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda name: spark)
    return lambda *args: cli.main([str(arg) for arg in args])


@pytest.mark.parametrize("command", cli.COMMANDS)
def test_every_command_prints_help(command, capsys):
    with pytest.raises(SystemExit) as exc_info:
        cli.main([command, "--help"])
    assert exc_info.value.code == 0 and "--" in capsys.readouterr().out


def test_jobs_accept_paths_timestamps_and_settings(spark, run, tmp_path):
    source = write_parquet_file(
        tmp_path / "lines.parquet",
        "billing_line_items",
        [line(), line(cost="2", resource="i-2")],
    )
    costs_dir, features_dir, model_dir = (
        tmp_path / name for name in ("costs", "features", "model")
    )
    assert (
        run(
            "daily-costs",
            "--source",
            source,
            "--target",
            costs_dir,
            "--run-time",
            "2025-03-01T06:00Z",
        )
        == 0
    )
    assert run("features", "--daily-costs", costs_dir, "--target", features_dir) == 0
    assert (
        run(
            "train",
            "--features",
            features_dir,
            "--model",
            model_dir,
            "--n-estimators",
            3,
            "--contamination",
            0.1,
        )
        == 0
    )
    assert (
        values(spark.read.parquet(str(costs_dir)), "processing_timestamp")
        == [at("2025-03-01 06:00")] * 2
    )
    assert json.loads((model_dir / "metrics.json").read_text())["node_count"] == 9


def test_stream_command_processes_available_data_and_exits(spark, run, tmp_path):
    write_parquet_file(
        tmp_path / "inbox" / "lines.parquet", "billing_line_items", [line()]
    )
    run(
        "stream-daily-costs",
        "--source",
        tmp_path / "inbox",
        "--target",
        tmp_path / "costs",
        "--checkpoint",
        tmp_path / "c",
    )
    assert spark.read.parquet(str(tmp_path / "costs")).count() == 1


def test_policy_gate_sets_exit_code(run, tmp_path, odd_dir):
    args = (
        "policy-gate",
        "--source",
        table_path(odd_dir, "resource_changes"),
        "--target",
        tmp_path / "verdicts",
    )
    assert (run(*args), run(*args, "--scope", "elsewhere", "--runtimes", "a", "b")) == (
        1,
        0,
    )


def test_named_query_prints_or_writes_results(spark, run, tmp_path, odd_dir, capsys):
    run("query", "--name", "top_spenders", "--data-dir", odd_dir)
    assert "total_cost_usd" in capsys.readouterr().out
    run(
        "query",
        "--name",
        "top_spenders",
        "--data-dir",
        odd_dir,
        "--output",
        tmp_path / "top",
    )
    assert spark.read.parquet(str(tmp_path / "top")).count() == 10
    with pytest.raises(SystemExit) as exc_info:
        run("query", "--name", "nonsense", "--data-dir", odd_dir)
    assert exc_info.value.code == 2 and "top_spenders" in capsys.readouterr().err
