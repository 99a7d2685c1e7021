"""Isolation forests over a ``features`` column of fixed-length arrays of finite doubles.

Spark draws each tree's sample, builds the trees in parallel and scores all rows in Arrow batches. The size
of a forest depends only on its settings: at most 511 nodes per tree at the default sample size.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from outfall.functions.identifiers import row_hash
from outfall.operators import trees
from outfall.operators.joins import broadcast_if_small, top_n_per_group, lookup_join
from outfall.operators.quantiles import exact_quantiles
from outfall.operators.trees import PackedForest, as_matrix, build_isolation_tree
from outfall.sources.schemas import to_ddl
from outfall.workspace import materialize

# Serialize the tree code with the task closure so executors do not need this package installed.
cloudpickle.register_pickle_by_value(trees)

NODE_COLUMNS = {
    "tree_id": "int",
    "node_id": "int",
    "depth": "int",
    "size": "int",
    "feature_index": "int",
    "threshold": "double",
}

# Upper bound on n_estimators * max_samples. Limits a broadcast forest to 100 MB.
MAX_SAMPLED_ROWS = 1 << 20

# Approximate number of rows from one group that a task scores at a time when using per-group forests.
SLICE_ROWS = 50_000


class TooFewRowsError(ValueError):
    """Raised when the training data has fewer than two rows."""


@dataclass(frozen=True)
class ForestSettings:
    """Isolation forest hyperparameters. ``contamination`` is the fraction of training rows to flag as anomalies."""

    n_estimators: int = 100
    contamination: float = 0.01
    seed: int = 42
    max_samples: int = 256

    def __post_init__(self):
        if self.n_estimators < 1 or self.max_samples < 2:
            raise ValueError("A forest needs at least one tree and two rows per tree")
        if self.n_estimators * self.max_samples > MAX_SAMPLED_ROWS:
            raise ValueError(
                f"n_estimators times max_samples must not exceed {MAX_SAMPLED_ROWS}"
            )
        if not 0 < self.contamination <= 0.5:
            raise ValueError("contamination must be above 0 and at most 0.5")


def _hash_uniform(*seeds: Column | str) -> Column:
    """Hash ``seeds`` to a deterministic uniform value in the open interval (0, 1)."""
    return (F.shiftrightunsigned(F.xxhash64(*seeds), 12) + 0.5) / 2.0**52


def draw_samples(
    df: DataFrame,
    keys: Sequence[str],
    row_count: Column,
    settings: ForestSettings,
    by: Sequence[str] = (),
) -> DataFrame:
    """Draw a uniform sample of ``max_samples`` rows per ``tree_id``, or all rows if there are fewer.

    Sampling is based on a hash of the seed and the row's unique ``keys``, so a tree's sample is
    independent of row order, task retries and the number of trees.

    Candidates are oversampled for each tree, and those with the smallest hashes are kept. To avoid
    evaluating every row-tree pair, the first tree to select each row is drawn from a geometric
    distribution. This filters out nearly all rows of a large table before the explode.
    """
    # At this rate, the probability of getting fewer than max_samples candidates is below 1e-30.
    sampling_rate = (2 * settings.max_samples + 100) / row_count
    skipped_trees = F.floor(F.log(_hash_uniform("identity")) / F.log1p(-sampling_rate))
    candidates = (
        df.withColumn("identity", row_hash(settings.seed, keys))
        .withColumn("first_tree", F.when(sampling_rate < 1, skipped_trees).otherwise(0))
        .filter(F.col("first_tree") < settings.n_estimators)
        .withColumn(
            "tree_id",
            F.explode(
                F.sequence(
                    F.col("first_tree").cast("int"), F.lit(settings.n_estimators - 1)
                )
            ),
        )
        .filter(
            (F.col("tree_id") == F.col("first_tree"))
            | (_hash_uniform("identity", "tree_id") < sampling_rate)
        )
        .select(
            *by,
            "tree_id",
            F.xxhash64("tree_id", "identity").alias("priority"),
            "features",
        )
    )
    return top_n_per_group(
        candidates, (*by, "tree_id"), ["priority"], settings.max_samples
    ).drop("priority", "place")


def _build_trees(samples: DataFrame, seed: int, by: Sequence[str] = ()) -> DataFrame:
    def build_tree(sample: pa.Table) -> pa.Table:
        nodes = build_isolation_tree(
            as_matrix(sample["features"]), seed, sample["tree_id"][0].as_py()
        )
        for name in by:
            nodes = nodes.append_column(name, pa.repeat(sample[name][0], len(nodes)))
        return nodes

    columns = {
        **NODE_COLUMNS,
        **{name: dtype for name, dtype in samples.dtypes if name in by},
    }
    return samples.groupBy(*by, "tree_id").applyInArrow(build_tree, to_ddl(columns))


def fit_isolation_forest(
    df: DataFrame, keys: Sequence[str], settings: ForestSettings
) -> pa.Table:
    """Fit a forest and return its nodes. ``keys`` must uniquely identify each row. Scans ``df`` twice."""
    row_count = df.count()
    if row_count < 2:
        raise TooFewRowsError(
            f"Training needs at least two feature rows, but there are {row_count}"
        )
    nodes = _build_trees(
        draw_samples(df, keys, F.lit(row_count), settings), settings.seed
    ).toArrow()
    return nodes.sort_by([("tree_id", "ascending"), ("node_id", "ascending")])


def raw_scores(
    spark: SparkSession, nodes: pa.Table, features: Column, tree_counts: Sequence[int]
) -> Column:
    """Return an array of raw scores for ``features``, using the first k trees for each k in ``tree_counts``."""
    broadcast_nodes = spark.sparkContext.broadcast(nodes)

    @F.arrow_udf("array<double>")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        forest = PackedForest(broadcast_nodes.value)
        for vectors in batches:
            scores = forest.raw_scores(as_matrix(vectors), tree_counts)
            yield pa.ListArray.from_arrays(
                np.arange(0, scores.size + 1, len(tree_counts)), scores.ravel()
            )

    return score(features)


def compute_score_offset(scored: DataFrame, contamination: float) -> float:
    """Return the exact, interpolated ``contamination`` quantile of ``raw_score``."""
    return (
        exact_quantiles(scored, "raw_score", {"offset": contamination}).first().offset
    )


def flag_anomalies(scored: DataFrame, offset: Column | float) -> DataFrame:
    """Add ``anomaly_score`` (raw score minus offset) and ``is_anomaly`` (1 if that is negative, otherwise 0)."""
    anomaly_score = F.col("raw_score") - offset
    return scored.withColumns(
        {
            "anomaly_score": anomaly_score,
            "is_anomaly": F.when(anomaly_score < 0, 1).otherwise(0),
        }
    )


class Training(NamedTuple):
    """A fitted forest, its training rows with their ``raw_score``, and the offset calibrated on those scores."""

    nodes: pa.Table
    scored: DataFrame
    offset: float


def train(
    df: DataFrame,
    keys: Sequence[str],
    settings: ForestSettings,
    keep: Sequence[str] = (),
) -> Training:
    """Fit and calibrate a forest on all rows, retaining the ``keep`` columns with the scores. Scans ``df`` three times."""
    nodes = fit_isolation_forest(df, keys, settings)
    raw_score = raw_scores(
        df.sparkSession, nodes, F.col("features"), [settings.n_estimators]
    )[0]
    scored = materialize(df.select(*keep, raw_score.alias("raw_score")))
    return Training(nodes, scored, compute_score_offset(scored, settings.contamination))


def fit_and_score(
    df: DataFrame, keys: Sequence[str], settings: ForestSettings = ForestSettings()
) -> DataFrame:
    """Fit a forest on ``df`` and score the same rows. A single-row input gets a null score and is not flagged."""
    df = materialize(df)
    without_features = df.drop("features")
    try:
        training = train(df, keys, settings, keep=without_features.columns)
    except TooFewRowsError:
        return flag_anomalies(
            without_features.withColumn("raw_score", F.lit(None).cast("double")), 0.0
        )
    return flag_anomalies(training.scored, training.offset)


def fit_and_score_groups(
    df: DataFrame,
    keys: Sequence[str],
    by: Sequence[str],
    settings: ForestSettings = ForestSettings(),
    slice_rows: int = SLICE_ROWS,
) -> DataFrame:
    """Apply :func:`fit_and_score` per group, supporting any number of groups of any size.

    The total size of the forests scales with the data, so they are neither collected nor broadcast. Each group
    is salted into slices of bounded size, and each slice is cogrouped with a replica of the group's forest.
    """
    tree_counts = [settings.n_estimators]

    def score_slice(rows: pa.Table, nodes: pa.Table) -> pa.Table:
        scores = pa.nulls(len(rows), pa.float64())
        if len(rows) and len(nodes):
            scores = pa.array(
                PackedForest(nodes).raw_scores(
                    as_matrix(rows["features"]), tree_counts
                )[:, 0]
            )
        return rows.drop_columns(["features", "slice"]).append_column(
            "raw_score", scores
        )

    df = materialize(df)
    group_sizes = broadcast_if_small(
        df.groupBy(*by).agg(F.count("*").alias("group_rows"))
    )
    with_group_size = lookup_join(df, group_sizes, by)
    slice_count = F.ceil(F.col("group_rows") / slice_rows)
    slices = with_group_size.withColumn(
        "slice", F.pmod(F.xxhash64(*keys), slice_count)
    ).drop("group_rows")

    samples = draw_samples(
        with_group_size.filter("group_rows > 1"),
        keys,
        F.col("group_rows"),
        settings,
        by,
    )
    forests = lookup_join(_build_trees(samples, settings.seed, by), group_sizes, by)
    forest_replicas = forests.withColumn(
        "slice", F.explode(F.sequence(F.lit(0), slice_count - 1))
    )

    schema = df.drop("features").schema.add("raw_score", "double")
    scored = materialize(
        slices.groupBy(*by, "slice")
        .cogroup(forest_replicas.groupBy(*by, "slice"))
        .applyInArrow(score_slice, schema)
    )
    offsets = exact_quantiles(
        scored, "raw_score", {"offset": settings.contamination}, by
    ).drop("row_count")
    return flag_anomalies(
        lookup_join(scored, broadcast_if_small(offsets), by), F.col("offset")
    ).drop("offset")


def sweep_parameters(
    df: DataFrame,
    keys: Sequence[str],
    tree_counts: Sequence[int] = (50, 100, 200),
    permilles: Sequence[int] = (5, 10, 50),
    default_settings: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Compute the offset, anomaly count and overlap with the default settings per tree count and contamination.

    A smaller forest is a prefix of a larger one, so only the largest is fitted, and it is traversed once.
    Scans ``df`` three times.
    """
    forest_sizes = sorted({*tree_counts, default_settings.n_estimators})
    nodes = fit_isolation_forest(
        df, keys, replace(default_settings, n_estimators=forest_sizes[-1])
    )
    scored = materialize(
        df.select(
            raw_scores(df.sparkSession, nodes, F.col("features"), forest_sizes).alias(
                "scores"
            )
        )
    )
    scores_by_forest = scored.select(
        F.explode(F.map_from_arrays(F.lit(forest_sizes), "scores")).alias(
            "n_estimators", "raw_score"
        ),
        F.col("scores")[forest_sizes.index(default_settings.n_estimators)].alias(
            "default_score"
        ),
    )

    quantiles = {f"permille_{permille}": permille / 1000 for permille in permilles}
    offsets = exact_quantiles(
        scores_by_forest,
        "raw_score",
        {**quantiles, "offset": default_settings.contamination},
        ["n_estimators"],
    )
    default_offset = (
        offsets.filter(F.col("n_estimators") == default_settings.n_estimators)
        .first()
        .offset
    )
    thresholds = F.explode(
        F.map_from_arrays(F.lit(list(permilles)), F.array(*quantiles))
    )
    is_anomaly = F.col("raw_score") < F.col("score_offset")
    return (
        lookup_join(scores_by_forest, broadcast_if_small(offsets), ["n_estimators"])
        .select("*", thresholds.alias("contamination_permille", "score_offset"))
        .groupBy("n_estimators", "contamination_permille", "row_count", "score_offset")
        .agg(
            F.count_if(is_anomaly).alias("anomaly_count"),
            F.count_if(is_anomaly & (F.col("default_score") < default_offset)).alias(
                "shared_with_default"
            ),
        )
    )
