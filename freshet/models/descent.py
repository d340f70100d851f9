"""Vectorised traversal of tree ensembles over batches of rows.

The trees of an ensemble share the same few hundred split conditions. Each is evaluated once per
batch into a bitmask, and the top levels of every tree are traversed bitwise, eight rows per byte.
"""

from collections.abc import Iterator, Sequence, Sized

import numpy as np
import pyarrow as pa

# Deeper levels have so many nodes that per-row traversal is cheaper than bitmasks.
TOP_LEVELS = 7
# In smaller batches, the overhead of calling NumPy for each level of each tree dominates.
_ROWS_AT_ONCE = 50_000


def top_levels(left: np.ndarray, right: np.ndarray) -> list[np.ndarray]:
    """Return, for each top level, the node reached by each path (see :func:`ways_down`).

    A leaf is its own ``left`` and ``right`` child, so rows that reach a leaf stay there.
    """
    levels = [np.zeros(1, np.intp)]
    while len(levels) <= TOP_LEVELS and (left[levels[-1]] != levels[-1]).any():
        levels.append(
            np.concatenate([left[levels[-1]], right[levels[-1]]], dtype=np.intp)
        )
    return levels


def ways_down(
    answers: np.ndarray, tests: Sequence[np.ndarray], rows: int
) -> np.ndarray:
    """Encode each row's path through the top levels: bit n is set if it goes right at level n.

    ``answers`` holds a packed bitmask per split, marking the rows that go right. ``tests`` holds,
    for each level, the split ID of the node that each path reaches.
    """
    masks = np.empty((2 ** len(tests), answers.shape[1]), np.uint8)
    paths = np.zeros(rows, np.uint8)
    masks[0] = 255
    for split_ids in tests:
        left = masks[: len(split_ids)]
        right = masks[len(split_ids) : 2 * len(split_ids)]
        answers.take(split_ids, axis=0, out=right, mode="wrap")
        right &= left
        left ^= right
        paths += np.unpackbits(np.bitwise_or.reduce(right), count=rows) * np.uint8(
            len(split_ids)
        )
    return paths


def by_feature(records: pa.ListArray) -> np.ndarray:
    """Convert equal-length Arrow lists to a matrix of shape ``(num_features, num_rows)``."""
    return (
        records.flatten()
        .to_numpy(zero_copy_only=False)
        .reshape(len(records), -1)
        .T.copy()
    )


def coalesce_batches(batches: Iterator[Sized]) -> Iterator[list]:
    """Group consecutive Arrow ``batches`` into lists large enough to amortise traversal overhead."""
    buffer, num_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        if (num_rows := num_rows + len(batch)) >= _ROWS_AT_ONCE:
            yield buffer
            buffer, num_rows = [], 0
    if num_rows:
        yield buffer


class TreeTraverser:
    """Traverses fitted trees given as arrays of features, thresholds and (right, left) children."""

    def __init__(self, trees: Sequence[tuple]):
        self._trees = [tree[:3] for tree in trees]
        tree_levels = [
            top_levels(children[1::2], children[::2]) for _, _, children in self._trees
        ]
        split_ids: dict[tuple, int] = {}

        def assign_split_ids(
            features: np.ndarray, thresholds: np.ndarray
        ) -> np.ndarray:
            # Leaves have no threshold, so use 0 as a placeholder; the outcome does not matter.
            splits = zip(
                features.tolist(),
                np.where(np.isnan(thresholds), 0, thresholds).tolist(),
            )
            return np.array(
                [split_ids.setdefault(split, len(split_ids)) for split in splits]
            )

        self._tops = [
            (
                [
                    assign_split_ids(feature[nodes], threshold[nodes])
                    for nodes in levels
                ],
                end_nodes,
            )
            for (feature, threshold, _), (*levels, end_nodes) in zip(
                self._trees, tree_levels
            )
        ]
        self._tests = list(split_ids)

    def leaves(self, matrix: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the leaf node of each row, per tree. ``matrix`` comes from :func:`by_feature`."""
        for end_nodes, paths in self._arrivals(matrix):
            yield paths if end_nodes is None else end_nodes.take(paths)

    def probabilities(
        self, matrix: np.ndarray, log_odds: Sequence[np.ndarray]
    ) -> np.ndarray:
        """Return each row's probability, given each tree's per-node ``log_odds`` contributions."""
        margin = np.zeros(matrix.shape[1])
        for values, (end_nodes, paths) in zip(log_odds, self._arrivals(matrix)):
            margin += (values if end_nodes is None else values[end_nodes]).take(
                paths, mode="wrap"
            )
        return 1 - 1 / (1 + np.exp(margin))

    def _arrivals(
        self, matrix: np.ndarray
    ) -> Iterator[tuple[np.ndarray | None, np.ndarray]]:
        """Yield (leaf per path, path per row) for each tree, or (None, leaf per row) if deep."""
        num_rows = matrix.shape[1]
        flat_values = matrix.ravel()
        rows = np.arange(num_rows)
        masks = np.empty((len(self._tests), -(-num_rows // 8)), np.uint8)
        for mask, (feature, threshold) in zip(masks, self._tests):
            np.invert(np.packbits(matrix[feature] <= threshold), out=mask)
        for (feature, threshold, children), (split_ids, end_nodes) in zip(
            self._trees, self._tops
        ):
            paths = ways_down(masks, split_ids, num_rows)
            if len(split_ids) < TOP_LEVELS:
                yield end_nodes, paths
                continue
            nodes = end_nodes.take(paths)
            previous = None
            offsets = feature * np.intp(num_rows)
            children = children.astype(np.intp)
            while not np.array_equal(previous, nodes):
                goes_left = flat_values.take(
                    offsets.take(nodes) + rows
                ) <= threshold.take(nodes)
                previous = nodes
                nodes = children.take(nodes + nodes + goes_left)
            yield None, nodes
