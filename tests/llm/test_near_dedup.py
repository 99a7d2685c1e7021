"""Test MinHash signatures against weighted Jaccard similarity, and clusters against brute-force pairwise comparison."""

import math
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from outfall.llm import darts, near_dedup, queries
from outfall.llm.components import connected_components
from outfall.llm.documents import read_table
from tests.builders import values
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    sort_rows,
    edge_case_documents,
    random_text,
)


def brute_force_clusters(rows):
    def compute_shingle_weights(text):
        words = text.lower().split()
        counts = Counter(tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1)))
        return {shingle: 1 + math.log(count) for shingle, count in counts.items()}

    weighted_sets, labels = {
        doc_id: compute_shingle_weights(text) for doc_id, text in rows
    }, {doc_id: doc_id for doc_id, _ in rows}
    totals = {
        doc_id: sum(weights.values()) for doc_id, weights in weighted_sets.items()
    }
    for left, right in combinations(weighted_sets, 2):
        overlap = sum(
            min(weighted_sets[left][shingle], weighted_sets[right][shingle])
            for shingle in weighted_sets[left].keys() & weighted_sets[right].keys()
        )
        if overlap >= 0.8 * (totals[left] + totals[right] - overlap) - 1e-9:
            min_label, max_label = sorted((labels[left], labels[right]))
            labels = {
                doc_id: min_label if label == max_label else label
                for doc_id, label in labels.items()
            }
    return sorted(labels.items())


def apply_random_edits(text, seed, num_edits):
    words, rng = text.split(), random.Random(seed)
    for i in rng.sample(range(len(words)), num_edits):
        words[i] = f"edit{seed}"
    return " ".join(words)


def make_weighted_sets(*weight_lists):
    elements = np.concatenate(
        [np.flatnonzero(weights) for weights in weight_lists]
    ).astype(np.uint64)
    weights = np.concatenate(weight_lists)
    return darts.WeightedSets(
        elements,
        weights[weights > 0],
        np.cumsum([0, *map(np.count_nonzero, weight_lists)]),
    )


@pytest.mark.parametrize(
    "size, scale", [(1, 1.0), (3, 50.0), (200, 0.2), (20_000, 4.0)]
)
def test_signature_match_rate_approximates_weighted_jaccard_similarity(size, scale):
    left, right = np.random.default_rng(size).random((2, size)) * scale
    signatures = darts.compute_minhash_signatures(make_weighted_sets(left, right), 4096)
    similarity = np.minimum(left, right).sum() / np.maximum(left, right).sum()
    assert (signatures[0] == signatures[1]).mean() == pytest.approx(
        similarity, abs=0.03
    )
    assert (
        np.isfinite(signatures).all()
        and (
            darts.compute_minhash_signatures(make_weighted_sets(right), 4096)[0]
            == signatures[1]
        ).all()
    )


def test_connected_components_handles_long_chain_star_and_self_loop(spark):
    chain = random.Random(0).sample(range(60), 60)
    edges = [
        *zip(chain, chain[1:]),
        *((500, leaf) for leaf in range(100, 200)),
        (7000, 7000),
    ]
    expected = [(node, 0) for node in range(1, 60)] + [
        (node, 100) for node in [*range(101, 200), 500]
    ]
    assert (
        values(
            connected_components(spark.createDataFrame(edges, "one long, other long"))
        )
        == expected
    )


@pytest.mark.parametrize(
    "block_bytes", [near_dedup.SimilarityConfig().block_bytes, 12_000]
)
def test_clusters_match_brute_force_near_threshold(spark, block_bytes):
    original = random_text(0, 120)
    passage = random_text(1, 80)
    chain = [random_text(2, 100)]
    for step in range(12):
        chain.append(apply_random_edits(chain[-1], step, 2))
    texts = [
        *(apply_random_edits(original, seed, 1 + seed % 3) for seed in range(90)),
        *(f"{passage} {random_text(100 + i, 6 + i % 20)}" for i in range(60)),
        *chain,
        *[random_text(3, 50)] * 40,
        random_text(3, 50).upper(),
        *(f"{'spam ' * 400}{random_text(seed, 10)}" for seed in (4, 5)),
    ]
    rows = [*enumerate(random.Random(0).sample(texts, len(texts)))]
    clusters_df = near_dedup.find_near_duplicates(
        documents(spark, rows), near_dedup.SimilarityConfig(block_bytes=block_bytes)
    )
    assert values(clusters_df, "doc_id", "class_id") == brute_force_clusters(rows)


def test_near_copies_query_matches_brute_force(spark, small_dir):
    rows = values(read_table(spark, small_dir), "doc_id", "text")
    assert values(
        queries.near_copies(spark, small_dir), "doc_id", "class_id"
    ) == brute_force_clusters(rows)


def test_similarity_threshold_is_inclusive(spark):
    rows = [
        (1, random_text(0, 8)),
        (2, random_text(0, 9)),
        (3, random_text(1, 7)),
        (4, random_text(1, 8)),
    ]
    clusters_df = near_dedup.find_near_duplicates(documents(spark, rows))
    assert values(clusters_df) == [
        (1, 1, 2, True),
        (2, 1, 2, False),
        (3, 3, 1, True),
        (4, 4, 1, True),
    ]


def test_handles_edge_case_rows_and_empty_input(spark):
    docs = edge_case_documents(spark)
    deduplicated_df = near_dedup.drop_near_duplicates(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    assert values(deduplicated_df, "doc_id", "text") == sort_rows(
        set(EDGE_CASE_ROWS) - set(EDGE_CASE_ROWS[1:3])
    )
    assert near_dedup.find_near_duplicates(documents(spark, [])).isEmpty()
