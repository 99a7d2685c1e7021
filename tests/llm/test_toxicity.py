"""Test the CRF against brute-force enumeration of tag sequences, and the toxicity classifier on unseen documents."""

import random
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from outfall.llm import crf, queries, toxicity
from outfall.llm.documents import held_out, read_table
from tests.builders import values
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    sort_rows,
    edge_case_documents,
    random_text,
    with_conflicting_columns,
)

# Synthetic insults used only for testing.
INSULTS = ["grobnik", "grobniks", "zürfel"]
NEUTRAL_WORDS = random_text(0, 300).split()


def random_sentence(seed, num_insults=0):
    rng = random.Random(seed)
    words = rng.choices(NEUTRAL_WORDS, k=rng.randint(20, 80)) + rng.choices(
        INSULTS, k=num_insults
    )
    return " ".join(rng.sample(words, len(words)))


@pytest.fixture(scope="module")
def corpus(spark):
    docs = documents(
        spark,
        [
            (doc_id, random_sentence(doc_id, 3 * (doc_id % 4 == 0)))
            for doc_id in range(100, 400)
        ]
        + EDGE_CASE_ROWS,
    )
    labels = [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(100, 400)] + [
        (1, 0),
        (2, None),
        (None, 1),
        (100, 0),
        (999, 1),
    ]
    return with_conflicting_columns(docs), spark.createDataFrame(
        labels, "doc_id long, toxic int"
    )


@pytest.fixture(scope="module")
def model(corpus):
    return toxicity.fit_toxicity(*corpus)


@pytest.mark.parametrize("coupling", [-2.0, 0.0, 3.0])
def test_marginals_match_brute_force_enumeration(coupling):
    scores = np.random.default_rng(0).normal(0, 3, 11)
    offsets = np.array([0, 0, 6, 7, 11, 11])
    tags = np.array([*product((0, 1), repeat=11)])
    pairs = tags[:, 1:] * tags[:, :-1] * ~np.isin(np.arange(1, 11), offsets)
    weights = np.exp(tags @ scores + coupling * pairs.sum(axis=1))
    unary_marginals, pairwise_marginals = crf.forward_backward(
        scores, offsets, coupling
    )
    assert unary_marginals == pytest.approx(weights @ tags / weights.sum())
    assert pairwise_marginals == pytest.approx(weights @ pairs / weights.sum())


def test_million_word_sequence_does_not_overflow_or_underflow():
    scores = np.repeat([40.0, -40.0], 500_000)
    assert (
        crf.forward_backward(scores, np.array([0, len(scores)]), 5.0)[0]
        .round(6)
        .tolist()
        == (scores > 0).tolist()
    )


def test_classifies_unseen_documents(spark, model):
    docs = documents(
        spark,
        [
            (doc_id, random_sentence(doc_id, 3 * (doc_id % 2)))
            for doc_id in range(1000, 1100)
        ],
    )
    assert values(toxicity.drop_toxic(docs, model), "doc_id") == [*range(1000, 1100, 2)]


def test_spans_use_code_point_offsets_and_reach_end_of_long_text(spark, model):
    texts = [
        "é🙂 Zürfel, grobnik",
        "grobnik " + random_sentence(1),
        f"{' '.join(NEUTRAL_WORDS * 200)} grobniks!",
    ]
    scored_rows = toxicity.score_toxicity(
        documents(spark, enumerate(texts), partitions=1), model
    ).collect()
    span_texts = sorted(
        (row.doc_id, texts[row.doc_id][span.start : span.end])
        for row in scored_rows
        for span in row.spans
    )
    assert span_texts == [(0, "Zürfel, grobnik"), (1, "grobnik"), (2, "grobniks")]


def test_span_annotations_are_used_as_word_labels(spark):
    docs = documents(
        spark,
        [
            (doc_id, f"{'you utter turnip ' * (doc_id % 2)}{random_sentence(doc_id)}")
            for doc_id in range(60)
        ],
    )
    rows = [(doc_id, doc_id % 2, [(4, 16)] * (doc_id % 2)) for doc_id in range(60)]
    labels_df = spark.createDataFrame(
        rows, "doc_id long, toxic int, spans array<struct<start: int, end: int>>"
    )
    scores_df = toxicity.score_toxicity(
        docs.filter("doc_id < 2"), toxicity.fit_toxicity(docs, labels_df)
    )
    assert values(scores_df, "doc_id", "spans") == [
        (0, []),
        (1, [{"start": 4, "end": 16}]),
    ]


def test_training_sample_is_bounded_and_independent_of_partitioning(corpus, model):
    docs, labels_df = corpus
    sampled_model, repartitioned_model = (
        toxicity.fit_toxicity(
            docs.repartition(num_partitions), labels_df, max_documents=6, max_bytes=2000
        )
        for num_partitions in (1, 5)
    )
    assert len(sampled_model.tagger.features) < len(model.tagger.features)
    assert (
        sampled_model.tagger.weights.tolist()
        == repartitioned_model.tagger.weights.tolist()
    )


def test_handles_edge_case_rows_and_empty_input(spark, model):
    docs = edge_case_documents(spark)
    non_toxic_df = toxicity.drop_toxic(docs, model)
    assert non_toxic_df.dtypes == docs.dtypes and values(
        non_toxic_df, "doc_id", "text"
    ) == sort_rows(EDGE_CASE_ROWS)
    blank_scores_df = toxicity.score_toxicity(docs.filter("doc_id <= 3"), model)
    assert values(blank_scores_df) == [(doc_id, 0, 0, []) for doc_id in (1, 2, 3)]
    assert toxicity.score_toxicity(documents(spark, []), model).isEmpty()


@pytest.mark.parametrize("kept_labels", ["false", "toxic = 0"])
def test_model_trained_without_toxic_examples_drops_no_documents(corpus, kept_labels):
    docs, labels_df = corpus
    assert (
        toxicity.drop_toxic(
            docs, toxicity.fit_toxicity(docs, labels_df.filter(kept_labels))
        ).count()
        == docs.count()
    )


def test_toxicity_scores_query_is_accurate_on_held_out_documents_without_label_leakage(
    spark, medium_dir, tmp_path
):
    labels_df = read_table(spark, medium_dir, "labels")
    scores_df = queries.toxicity_scores(spark, medium_dir)
    outcomes = values(
        scores_df.filter("held_out").join(labels_df, "doc_id"), "toxic", "predicted"
    )
    assert sum(toxic == predicted for toxic, predicted in outcomes) > 0.93 * len(
        outcomes
    )
    assert outcomes.count((1, 1)) > outcomes.count((1, 0))

    read_table(spark, medium_dir).write.parquet(str(tmp_path / "documents.parquet"))
    flipped_labels_df = labels_df.withColumn(
        "toxic", F.when(held_out(), 1 - F.col("toxic")).otherwise(F.col("toxic"))
    )
    flipped_labels_df.write.parquet(str(tmp_path / "labels.parquet"))
    assert values(
        queries.toxicity_scores(spark, str(tmp_path)), "score"
    ) == pytest.approx(values(scores_df, "score"))
