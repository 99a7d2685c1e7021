"""Test source targets against iterative reallocation, samples against their distribution, and the mix against its targets."""

import math
import random
import re
from collections import Counter
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from outfall.llm import mixing, queries
from outfall.llm.documents import attach_rows, read_table
from tests.builders import values
from tests.llm.corpora import EDGE_CASE_ROWS, documents, sort_rows, edge_case_documents

RECIPE = replace(queries.TRAINING_MIX, block_words=40, shard_blocks=8)
SOURCES = ["hot"] * 6 + ["Z", "", "é", "🙂", "￮", None]
ROWS = [
    (doc_id, "word\t" * (doc_id % 23), None, random.Random(doc_id).choice(SOURCES))
    for doc_id in range(600)
]


def reference_targets(sizes):
    sources = sorted(sizes, key=lambda source: (source is None, source))
    weights, targets = {
        source: (3, 1, 2)[index % 3] for index, source in enumerate(sources)
    }, {}
    while True:
        scale = (1.5 * sum(sizes.values()) - sum(targets.values())) / sum(
            weights.values()
        )
        if not (
            capped_sources := [
                source
                for source in weights
                if weights[source] * scale > 2 * sizes[source]
            ]
        ):
            return targets | {
                source: weight * scale for source, weight in weights.items()
            }
        targets |= {source: 2 * sizes[source] for source in capped_sources}
        weights = {
            source: weight
            for source, weight in weights.items()
            if source not in capped_sources
        }


def assert_meets_targets(shares, doc_rows):
    sizes, sampled_words = Counter(), Counter()
    for row in shares:
        sizes[row.source] += row.size
        sampled_words[row.source] += row.taken
    targets = reference_targets(sizes)
    max_doc_size = max(row.size for row in shares)
    assert sorted((row.doc_id, row.size) for row in shares) == [
        (doc_id, len(text.split())) for doc_id, text in doc_rows
    ]
    for row in shares:
        assert row.source_size == sizes[row.source] and row.target == pytest.approx(
            targets[row.source]
        )
        assert (
            row.taken in (0, row.size, 2 * row.size)
            and abs(sampled_words[row.source] - row.target) <= max_doc_size / 2
        )


def test_source_mix_query_meets_targets_without_python_udfs(spark, small_dir, capsys):
    shares_df = queries.source_mix(spark, small_dir)
    assert_meets_targets(
        shares_df.collect(), values(read_table(spark, small_dir), "doc_id", "text")
    )
    shares_df.explain()
    plan = capsys.readouterr().out
    assert not any(
        operator in plan
        for operator in ("Python", "Arrow", "Pandas", "Cartesian", "NestedLoop")
    )


def test_mix_matches_shares_regardless_of_partitioning(spark):
    shares = mixing.compute_mix_shares(documents(spark, ROWS), RECIPE).collect()
    assert_meets_targets(shares, [row[:2] for row in ROWS])
    mixed_df = mixing.mix_sources(documents(spark, ROWS[::-1], partitions=7), RECIPE)
    assert values(mixed_df, "row.doc_id", "shard") == sorted(
        (row.doc_id, shard) for row in shares for shard in row.shards
    )


def test_shares_are_computed_from_attached_and_shuffled_texts(
    spark, monkeypatch, capsys
):
    def attach_truncated_rows(selections_df, docs):
        truncated_row = F.col("row").withField("text", F.substring("row.text", 1, 4))
        return attach_rows(selections_df, docs).withColumn("row", truncated_row)

    monkeypatch.setattr(mixing, "attach_rows", attach_truncated_rows)
    shares_df = mixing.compute_mix_shares(documents(spark, ROWS), queries.TRAINING_MIX)
    assert {(row.taken, len(row.shards)) for row in shares_df.collect()} == {
        (0, 0),
        (1, 1),
        (2, 2),
    }
    shares_df.explain()
    assert re.search(r"Sort \[shard#.*, turn#", capsys.readouterr().out)


@pytest.mark.parametrize(
    "population, marked, drawn",
    [(20, 7, 12), (10, 9, 8), (3000, 4, 1500), (5, 0, 3), (0, 0, 0)],
)
def test_samples_follow_hypergeometric_distribution(spark, population, marked, drawn):
    sample = mixing.sample_hypergeometric(
        *(F.lit(value).cast("long") for value in (population, marked, drawn)),
        F.col("id"),
    )
    frequencies = dict(
        spark.range(20_000).groupBy(sample.alias("draw")).count().collect()
    )
    for count in range(min(marked, drawn) + 1):
        probability = (
            math.comb(marked, count)
            * math.comb(population - marked, drawn - count)
            / math.comb(population, drawn)
        )
        assert frequencies.get(count, 0) / 20_000 == pytest.approx(
            probability, abs=0.012
        )


def test_samples_from_billions_of_blocks_have_expected_mean_and_stddev(spark):
    sample = mixing.sample_hypergeometric(
        F.lit(12 * 10**9), F.lit(6 * 10**9), F.lit(6 * 10**9), F.col("id")
    )
    mean, stddev = (
        spark.range(24)
        .select(sample.alias("draw"))
        .agg(F.avg("draw"), F.std("draw"))
        .first()
    )
    assert mean == pytest.approx(3 * 10**9, abs=25_000) and stddev == pytest.approx(
        27_386, rel=0.5
    )


def test_blocks_are_assigned_once_and_shards_are_full_and_mixed(spark):
    quotas = [2000, 0, 1, 1000, 717]
    targets_df = spark.createDataFrame(enumerate(quotas), "place int, quota long")
    assignments = values(
        mixing.assign_blocks_to_shards(targets_df, replace(RECIPE, shard_blocks=100))
    )
    assert [row[:2] for row in assignments] == [
        (source_index, block)
        for source_index, quota in enumerate(quotas)
        for block in range(quota)
    ]
    assert Counter(shard for *_, shard in assignments) == dict(
        enumerate([100] * 37 + [18])
    )
    first_source_counts = Counter(
        shard
        for source_index, _, shard in assignments
        if source_index == 0 and shard < 37
    ).values()
    assert 34 < min(first_source_counts) < 50 and 58 < max(first_source_counts) < 74


def test_named_weights_exclude_unlisted_sources_and_respect_max_passes(spark):
    recipe = replace(RECIPE, weigh=mixing.named_weights({"Z": 1}), max_passes=3)
    shares = mixing.compute_mix_shares(documents(spark, ROWS), recipe).collect()
    assert all(
        row.taken == (3 * row.size if row.source == "Z" else 0) for row in shares
    )
    with pytest.raises(ValueError, match="max_sources"):
        mixing.compute_mix_shares(
            documents(spark, ROWS), replace(RECIPE, max_sources=3)
        )


def test_handles_edge_case_rows_null_text_and_empty_input(spark):
    docs = edge_case_documents(spark)
    two_pass_recipe = replace(queries.TRAINING_MIX, total=2)
    sizes = [(doc_id, len((text or "").split())) for doc_id, text in EDGE_CASE_ROWS]
    shares_df = mixing.compute_mix_shares(docs, two_pass_recipe)
    assert values(shares_df, "doc_id", "taken") == sort_rows(
        (doc_id, 2 * size) for doc_id, size in sizes
    )
    mixed_df = mixing.mix_sources(docs, two_pass_recipe).select("row.*")
    assert mixed_df.dtypes == docs.dtypes and values(
        mixed_df, "doc_id", "text"
    ) == sort_rows(EDGE_CASE_ROWS[3:] * 2)
    assert values(mixing.compute_mix_shares(documents(spark, [(1, None)]), RECIPE)) == [
        (1, 0, 0, 0, 0, None, [])
    ]
    assert mixing.compute_mix_shares(documents(spark, []), RECIPE).isEmpty()
