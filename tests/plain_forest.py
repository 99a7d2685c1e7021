"""A naive reference isolation forest and assertions for invariants of anomaly scores."""

import math
import random

import numpy as np
import pandas as pd


def average_path_length(size: int) -> float:
    return (
        size - 1
        if size <= 2
        else 2 * (math.log(size - 1) + 0.5772156649) - 2 * (size - 1) / size
    )


def reference_scores(train_points, points, seed: int = 7) -> np.ndarray:
    """Return raw scores for ``points`` from 100 trees that share no code or random state with the library."""
    train_points, points, rng = (
        np.array(list(train_points), float),
        np.array(list(points), float),
        random.Random(seed),
    )
    sample_size = min(256, len(train_points))
    path_lengths = np.zeros(len(points))

    def accumulate_path_lengths(
        sample: np.ndarray, indices: np.ndarray, depth: int
    ) -> None:
        varying_features = np.flatnonzero(np.ptp(sample, axis=0))
        if depth >= math.ceil(math.log2(sample_size)) or not len(varying_features):
            path_lengths[indices] += depth + average_path_length(len(sample))
            return
        feature = rng.choice(varying_features)
        split = rng.uniform(sample[:, feature].min(), sample[:, feature].max())
        accumulate_path_lengths(
            sample[sample[:, feature] <= split],
            indices[points[indices, feature] <= split],
            depth + 1,
        )
        accumulate_path_lengths(
            sample[sample[:, feature] > split],
            indices[points[indices, feature] > split],
            depth + 1,
        )

    for _ in range(100):
        accumulate_path_lengths(
            train_points[rng.sample(range(len(train_points)), sample_size)],
            np.arange(len(points)),
            0,
        )
    return -(2 ** (-path_lengths / 100 / average_path_length(sample_size)))


def score_by_traversal(nodes: dict, point) -> float:
    """Compute a point's raw score by traversing ``nodes``, which are keyed by (tree ID, node ID)."""
    path_lengths = []
    for tree_id in {tree_id for tree_id, _ in nodes}:
        node = nodes[tree_id, 1]
        while node["threshold"] is not None:
            node = nodes[
                tree_id,
                2 * node["node_id"]
                + (point[node["feature_index"]] > node["threshold"]),
            ]
        path_lengths.append(node["depth"] + average_path_length(node["size"]))
    return -(2 ** (-np.mean(path_lengths) / average_path_length(nodes[0, 1]["size"])))


def rank_correlation(first, second) -> float:
    return pd.Series(list(first)).rank().corr(pd.Series(list(second)).rank())


def assert_calibrated(scored_pdf: pd.DataFrame) -> None:
    """Assert that the first percentile of the scores is zero and exactly the rows below zero are flagged."""
    assert abs(np.quantile(scored_pdf.anomaly_score, 0.01)) < 1e-12
    assert (scored_pdf.is_anomaly == (scored_pdf.anomaly_score < 0)).all()
    assert scored_pdf.is_anomaly.sum() <= math.ceil(len(scored_pdf) / 100)
