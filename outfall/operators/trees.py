"""NumPy routines run by isolation forest tasks: building a single tree and scoring batches of rows.

See Liu, Ting and Zhou, "Isolation Forest", ICDM 2008. Nodes use binary heap indexing: the root is 1 and
the children of node i are 2i and 2i + 1.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa

NODE_SCHEMA = pa.schema(
    [
        (name, pa.int32())
        for name in ("tree_id", "node_id", "depth", "size", "feature_index")
    ]
    + [("threshold", pa.float64())]
)

_EULER_GAMMA = 0.5772156649

# Rows are scored in blocks of this many row-tree pairs, which keeps the working arrays in the CPU cache.
_BLOCK_PAIRS = 32_768


def as_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty Arrow column of equal-length lists to a 2D NumPy array."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)


def average_path_length(size: np.ndarray) -> np.ndarray:
    """Return the expected number of additional splits needed to isolate one of ``size`` rows."""
    clamped_size = np.maximum(size, 3)
    return np.where(
        size > 2,
        2 * (np.log(clamped_size - 1) + _EULER_GAMMA)
        - 2 * (clamped_size - 1) / clamped_size,
        size - 1,
    )


def build_isolation_tree(points: np.ndarray, seed: int, tree_id: int) -> pa.Table:
    """Build one isolation tree and return its nodes. The result does not depend on the order of ``points``."""
    rng = np.random.default_rng([seed % 2**64, tree_id])
    max_depth = (len(points) - 1).bit_length()
    nodes, stack = [], [(1, points)]
    while stack:
        node_id, node_points = stack.pop()
        depth = node_id.bit_length() - 1
        feature = None
        threshold = None
        if depth < max_depth and len(node_points) > 1:
            feature_mins = node_points.min(axis=0)
            feature_maxes = node_points.max(axis=0)
            splittable_features = np.flatnonzero(feature_mins < feature_maxes)
            if len(splittable_features):
                feature = int(
                    splittable_features[rng.integers(len(splittable_features))]
                )
                low = feature_mins[feature]
                high = feature_maxes[feature]
                # A value sampled between adjacent doubles can round up to the maximum, leaving the right child empty.
                threshold = float(min(rng.uniform(low, high), np.nextafter(high, low)))
                right_mask = node_points[:, feature] > threshold
                stack += [
                    (2 * node_id, node_points[~right_mask]),
                    (2 * node_id + 1, node_points[right_mask]),
                ]
        nodes.append((tree_id, node_id, depth, len(node_points), feature, threshold))
    return pa.table(
        [list(column) for column in zip(*nodes, strict=True)], schema=NODE_SCHEMA
    )


class PackedForest:
    """A forest stored level by level as complete binary trees, for branchless scoring.

    In every tree, the children of position p are at 2p and 2p + 1 on the next level. A leaf above the
    bottom level gets an infinite threshold, so traversal always continues left, and its path length is
    stored at the resulting bottom-level position.
    """

    def __init__(self, nodes: pa.Table):
        tree_id, node_id, depth, size = (
            nodes[name].to_numpy().astype(np.intp) for name in NODE_SCHEMA.names[:4]
        )
        feature = nodes["feature_index"].fill_null(0).to_numpy()
        threshold = nodes["threshold"].fill_null(np.inf).to_numpy()
        position = ((tree_id - 1) << depth) + node_id
        height = depth.max()
        self.tree_count = tree_id.max() + 1
        self.typical_length = float(average_path_length(size.max()))

        self.levels = []
        for level in range(height):
            level_mask = depth == level
            width = self.tree_count << level
            features = np.zeros(width, np.intp)
            thresholds = np.full(width, np.inf)
            features[position[level_mask]], thresholds[position[level_mask]] = (
                feature[level_mask],
                threshold[level_mask],
            )
            self.levels.append((features, thresholds))

        is_leaf = np.isinf(threshold)
        self.lengths = np.zeros(self.tree_count << height)
        self.lengths[(position << (height - depth))[is_leaf]] = (
            depth + average_path_length(size)
        )[is_leaf]

    def raw_scores(self, points: np.ndarray, tree_counts: Sequence[int]) -> np.ndarray:
        """Score each point from -1 (most anomalous) to 0 using the first k trees, for each k in ``tree_counts``."""
        mean_lengths = np.empty((len(points), len(tree_counts)))
        block_size = max(1, _BLOCK_PAIRS // self.tree_count)
        for start in range(0, len(points), block_size):
            lengths = self._path_lengths(points[start : start + block_size])
            for column, tree_count in enumerate(tree_counts):
                mean_lengths[start : start + block_size, column] = lengths[
                    :, :tree_count
                ].mean(axis=1)
        return -np.exp2(-mean_lengths / self.typical_length)

    def _path_lengths(self, points: np.ndarray) -> np.ndarray:
        flat_points = points.ravel()
        row_offsets = np.arange(0, points.size, points.shape[1])[:, None]
        position = np.tile(np.arange(self.tree_count), (len(points), 1))
        # All indices are in range. mode="wrap" is used only because it is NumPy's fastest bounds-handling mode.
        for features, thresholds in self.levels:
            values = flat_points.take(
                features.take(position, mode="wrap") + row_offsets, mode="wrap"
            )
            right_mask = values > thresholds.take(position, mode="wrap")
            position += position
            position += right_mask
        return self.lengths.take(position)
