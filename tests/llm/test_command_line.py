"""Tests for the corpus jobs CLI."""

import pytest

from outfall import cli
from outfall.llm.__main__ import COMMANDS
from outfall.llm.shards import read_shards
from outfall.sources.readers import table_path


@pytest.mark.parametrize("command", COMMANDS)
def test_every_command_prints_help(command, capsys):
    with pytest.raises(SystemExit) as exc_info:
        cli.main([command, "--help"], COMMANDS)
    assert exc_info.value.code == 0 and "--source" in capsys.readouterr().out


def test_samples_mix_and_writes_shards(spark, small_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda name: spark)
    source_path = table_path(small_dir, "documents")
    mix_path = str(tmp_path / "mix")
    shards_path = str(tmp_path / "shards")
    assert (
        cli.main(
            [
                "mix",
                "--source",
                source_path,
                "--weights",
                '{"src1": 1}',
                "--output",
                mix_path,
            ],
            COMMANDS,
        )
        == 0
    )
    assert (
        cli.main(
            [
                "write-shards",
                "--source",
                mix_path,
                "--target",
                shards_path,
                "--sequence-length",
                "64",
            ],
            COMMANDS,
        )
        == 0
    )
    assert (
        spark.read.parquet(mix_path).count()
        == 2 * spark.read.parquet(source_path).filter("source = 'src1'").count()
    )
    assert len(read_shards(spark, shards_path).first().token_ids) == 64
