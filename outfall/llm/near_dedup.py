"""Cluster near-duplicates using LSH over DartMinHash signatures, verifying every edge against the full texts.

Identical texts collapse into one node. Texts that share a band are candidates. The first text in a bucket is its
pivot, and buckets with the same pivot form one group, so sharing many bands does not cause repeated comparisons.
Comparisons run in bounded-size tiles, which skip already connected texts and emit only edges that merge two clusters:

1. Split each group into blocks, each forming a tile with the pivot. Most groups fit in one block and finish here,
   and a large group of duplicates collapses almost entirely into one cluster.
2. If a multi-block group still contains several clusters, compare those clusters with each other.

The result is equivalent to an all-pairs comparison within each group, without materializing the pairs.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from outfall.llm.arrays import (
    SLICE_BYTES,
    to_list_array,
    row_sums,
    slice_batches,
    ragged_indices,
)
from outfall.llm.components import connected_components
from outfall.llm.darts import (
    compute_band_hashes,
    damped_count,
    build_shingle_sets,
    compute_minhash_signatures,
)
from outfall.llm.documents import attach_rows, doc_id, row_key, sanitized_text
from outfall.operators.joins import lookup_join
from outfall.workspace import materialize

# Even the shortest text needs about a thousand DartMinHash darts, so limit batches by row count as well as bytes.
_SKETCH_BATCH_SIZE = 256
# Overhead added to each text's byte size, which limits the number of short texts in a tile.
_TILE_ROW_OVERHEAD_BYTES = 512


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for matching texts whose word shingles have a weighted Jaccard similarity of at least ``threshold``.

    ``weigh`` maps a shingle's count to its weight; ``numpy.sign`` gives unweighted Jaccard similarity. A pair with
    similarity ``s`` shares no band with probability ``(1 - s**band_width)**bands``, by default 3 in a million at 0.8.
    ``block_bytes`` limits the text size on each side of a tile and does not affect the result.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    weigh: Callable[[np.ndarray], np.ndarray] = damped_count
    bands: int = 32
    band_width: int = 5
    seed: int = 0
    block_bytes: int = SLICE_BYTES // 2


def _compute_lsh_buckets(
    batches: Iterator[pa.RecordBatch], config: SimilarityConfig
) -> Iterator[pa.RecordBatch]:
    """Replace ``text`` with ``buckets``, the band hashes of its MinHash signature."""
    for chunk in slice_batches(batches, "text"):
        for start in range(0, len(chunk), _SKETCH_BATCH_SIZE):
            batch = chunk.slice(start, _SKETCH_BATCH_SIZE)
            shingles = build_shingle_sets(
                batch["text"], config.shingle_words, config.weigh
            )
            hashes = compute_band_hashes(
                compute_minhash_signatures(
                    shingles, config.bands * config.band_width, config.seed
                ),
                config.bands,
            )
            buckets = to_list_array(
                hashes.ravel(), np.arange(len(batch) + 1) * config.bands
            )
            yield batch.drop_columns("text").append_column("buckets", buckets)


def _find_tile_edges(tile: pa.Table, config: SimilarityConfig) -> pa.Table:
    """Compare each probe with the targets outside its cluster and return edges between matching clusters."""
    shingles = build_shingle_sets(
        tile["text"].combine_chunks(), config.shingle_words, config.weigh
    )
    codes, unique_shingles = pd.factorize(shingles.elements)
    shared = np.flatnonzero(np.bincount(codes)[codes] > 1)
    codes = codes[shared]
    weights = shingles.weights[shared]
    offsets = shared.searchsorted(shingles.offsets)

    # A text's overlap is bounded by the weight of the shingles it shares within the tile, which prunes most pairs.
    total_weight = row_sums(shingles.weights, shingles.offsets)
    max_overlap = row_sums(weights, offsets)
    threshold = config.threshold * (1 - 1e-12)
    can_match = max_overlap >= threshold * total_weight
    labels = tile["label"].to_numpy().copy()
    is_pending = can_match & tile["target"].to_numpy()
    edges = []
    probe_weights = np.zeros(len(unique_shingles))
    for probe in np.flatnonzero(can_match & tile["probe"].to_numpy()):
        is_pending[probe] = False
        candidates = np.flatnonzero(is_pending & (labels != labels[probe]))
        required_overlap = (
            (total_weight[candidates] + total_weight[probe])
            * threshold
            / (1 + threshold)
        )
        is_feasible = (
            np.minimum(max_overlap[candidates], max_overlap[probe]) >= required_overlap
        )
        if not is_feasible.any():
            continue
        candidates = candidates[is_feasible]
        probe_slice = slice(offsets[probe], offsets[probe + 1])
        candidate_idx, positions = ragged_indices(
            offsets[candidates + 1] - offsets[candidates]
        )
        flat_idx = offsets[candidates][candidate_idx] + positions
        probe_weights[codes[probe_slice]] = weights[probe_slice]
        overlap = np.bincount(
            candidate_idx,
            np.minimum(probe_weights[codes[flat_idx]], weights[flat_idx]),
            len(candidates),
        )
        probe_weights[codes[probe_slice]] = 0
        matched_labels = np.unique(
            labels[candidates[overlap >= required_overlap[is_feasible]]]
        )
        edges += [(labels[probe], label) for label in matched_labels]
        labels[np.isin(labels, matched_labels)] = labels[probe]
    return pa.table(list(np.array(edges, np.int64).reshape(-1, 2).T), ["node", "root"])


def _find_similarity_edges(
    tile_assignments: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Join texts to their tile assignments and return the similarity edges found in each tile."""
    tiles = tile_assignments.join(texts, "node").groupBy("group", "probes", "targets")
    return tiles.applyInArrow(
        lambda tile: _find_tile_edges(tile, config), "node long, root long"
    )


def _build_pivot_tiles(members: DataFrame, groups: DataFrame) -> DataFrame:
    """Build one tile per block of group members, replicating the group's pivot into each."""
    member_blocks = lookup_join(members, groups, ["group"], "inner").select(
        "group", "node", F.pmod(F.xxhash64("node"), "blocks")
    )
    pivots = groups.select(
        "group",
        F.col("group").alias("node"),
        F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)),
    )
    tile_cols = {
        "targets": F.col("probes"),
        "label": F.col("node"),
        "probe": F.lit(True),
        "target": F.lit(True),
    }
    return (
        pivots.union(member_blocks)
        .toDF("group", "node", "probes")
        .withColumns(tile_cols)
    )


def _build_remaining_tiles(members: DataFrame, block_bytes: int) -> DataFrame:
    """Build tiles covering every pair of group members with different cluster labels.

    If a group needs multiple tiles, its largest cluster gets dedicated trailing blocks that are never compared with
    each other.
    """
    clusters = members.groupBy("group", "label").agg(F.sum("load").alias("load"))
    size_aggs = F.sum("load").alias("total"), F.max(F.struct("load", "label")).alias(
        "largest"
    )
    unresolved = lookup_join(
        members,
        clusters.groupBy("group").agg(*size_aggs).where("total > largest.load"),
        ["group"],
        "inner",
    )

    needs_split = F.col("total") > 2 * block_bytes
    use_dedicated = needs_split & (F.col("label") == F.col("largest.label"))
    shared_blocks = F.when(
        needs_split, F.ceil((F.col("total") - F.col("largest.load")) / block_bytes)
    ).otherwise(1)
    dedicated_blocks = F.when(
        needs_split, F.ceil(F.col("largest.load") / block_bytes)
    ).otherwise(0)
    node_hash = F.xxhash64("node")
    block = F.when(
        use_dedicated, shared_blocks + F.pmod(node_hash, dedicated_blocks)
    ).otherwise(F.pmod(node_hash, shared_blocks))
    partner_blocks = F.sequence(
        F.lit(0),
        shared_blocks + F.when(use_dedicated, 0).otherwise(dedicated_blocks) - 1,
    )
    return unresolved.select(
        "group",
        "node",
        "label",
        block.alias("block"),
        F.explode(partner_blocks).alias("partner"),
    ).select(
        "group",
        F.least("block", "partner").alias("probes"),
        F.greatest("block", "partner").alias("targets"),
        "node",
        "label",
        (F.col("block") <= F.col("partner")).alias("probe"),
        (F.col("block") >= F.col("partner")).alias("target"),
    )


def _with_cluster_label(nodes: DataFrame, roots: DataFrame) -> DataFrame:
    """Add ``label``: the node's cluster root, or the node itself if it is not connected to a smaller node ID."""
    return (
        nodes.join(roots, "node", "left")
        .withColumn("label", F.coalesce("root", "node"))
        .drop("root")
    )


def _sketch_rows(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Replace each text with its LSH ``buckets`` and add a ``row`` ID that is stable across retries."""
    schema = "doc_id long, row_key long, digest binary, load long, buckets array<long>"
    sketches = texts.mapInArrow(
        lambda batches: _compute_lsh_buckets(batches, config), schema
    )
    return materialize(sketches.withColumn("row", F.monotonically_increasing_id()))


def _with_node_id(sketches: DataFrame) -> DataFrame:
    """Add ``node``, the smallest row ID with the same text, which represents all of its exact duplicates."""
    return lookup_join(
        sketches,
        sketches.groupBy("digest").agg(F.min("row").alias("node")),
        ["digest"],
        "inner",
    )


def _get_candidate_groups(nodes: DataFrame) -> DataFrame:
    """Pair each ``node`` with every pivot it shares a bucket with, using the pivot as the ``group`` ID."""
    bucket_members = nodes.select("node", "load", F.explode("buckets").alias("bucket"))
    shared_buckets = (
        bucket_members.groupBy("bucket")
        .agg(F.min("node").alias("pivot"), F.count("*").alias("seats"))
        .where("seats > 1")
    )
    non_pivots = lookup_join(
        bucket_members, shared_buckets.drop("seats"), ["bucket"], "inner"
    ).where("node != pivot")
    return materialize(
        non_pivots.select(F.col("pivot").alias("group"), "node", "load").distinct()
    )


def _get_candidate_texts(
    texts: DataFrame, sketches: DataFrame, members: DataFrame
) -> DataFrame:
    """Return the ``text`` of each ``node`` that is a group member or pivot."""
    join_key = F.struct("doc_id", "digest").alias("address")
    candidates = sketches.join(
        members.select(F.explode(F.array("node", "group")).alias("row")).distinct(),
        "row",
    )
    candidate_texts = texts.select(join_key, "text").join(
        candidates.select(join_key, F.col("row").alias("node")), "address"
    )
    return materialize(candidate_texts.drop("address").dropDuplicates(["node"]))


def _find_cluster_roots(
    members: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Compare texts within each group and map each connected ``node`` to its cluster ``root``."""
    groups = members.groupBy("group").agg(
        F.ceil(F.sum("load") / config.block_bytes).alias("blocks")
    )
    roots = connected_components(
        _find_similarity_edges(_build_pivot_tiles(members, groups), texts, config)
    )
    large_groups = groups.where("blocks > 1")
    if not large_groups.count():
        return roots
    unresolved = _with_cluster_label(
        lookup_join(members, large_groups, ["group"], "left_semi"), roots
    )
    return connected_components(
        roots.union(
            _find_similarity_edges(
                _build_remaining_tiles(unresolved, config.block_bytes), texts, config
            )
        )
    )


def _assign_cluster_ids(labelled: DataFrame) -> DataFrame:
    """Mark the first row of each cluster as ``kept`` and use its ``doc_id`` as the cluster ID."""
    labelled = materialize(labelled.select("doc_id", "row_key", "row", "label"))
    sort_key = F.struct(F.col("doc_id").isNull(), "doc_id", "row_key", "row")
    clusters = labelled.groupBy("label").agg(
        F.min(sort_key).alias("first"), F.count("*").alias("class_size")
    )
    cluster_cols = (
        F.col("first.doc_id").alias("class_id"),
        "class_size",
        F.expr("row = first.row").alias("kept"),
    )
    return lookup_join(labelled, clusters, ["label"], "inner").select(
        "doc_id", "row_key", *cluster_cols
    )


def _cluster_documents(
    docs: DataFrame, key: Column, config: SimilarityConfig
) -> DataFrame:
    texts = docs.select(doc_id(), key.alias("row_key"), sanitized_text()).withColumns(
        {
            "digest": F.substring(F.unhex(F.sha2("text", 256)), 1, 16),
            "load": F.octet_length("text").cast("long") + _TILE_ROW_OVERHEAD_BYTES,
        }
    )
    sketches = _sketch_rows(texts, config)
    doc_nodes = _with_node_id(sketches)
    members = _get_candidate_groups(doc_nodes.where("row = node"))
    roots = _find_cluster_roots(
        members, _get_candidate_texts(texts, sketches, members), config
    )
    return _assign_cluster_ids(_with_cluster_label(doc_nodes, roots))


def find_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Cluster near-duplicates, returning ``doc_id``, ``class_id``, ``class_size`` and a ``kept`` flag for each row.

    A cluster is a connected component of the similarity graph, identified by its retained document: the smallest
    ``doc_id``, nulls last. Only one row is retained even if that row is duplicated. Texts shorter than one shingle
    match only texts with the same words, so null, empty and blank texts form one cluster. Texts are compared in full
    regardless of length, other columns are ignored, and empty input returns no rows.
    """
    return _cluster_documents(docs, F.lit(0).cast("long"), config).drop("row_key")


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the rows marked as kept by :func:`find_near_duplicates`, with all their original columns."""
    retained_keys = (
        _cluster_documents(docs, row_key(docs), config)
        .where("kept")
        .select("doc_id", "row_key")
    )
    return attach_rows(retained_keys, docs).select("row.*")
