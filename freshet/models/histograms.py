"""NumPy kernels for level-wise tree growth: per-block histograms and split finding.

Histograms hold integers, so their sum does not depend on how blocks are partitioned across tasks.
"""

import gc
import zlib
from typing import NamedTuple

import numpy as np

from freshet.models.descent import top_levels, ways_down

_BIN_BITS, _BINS_PER_WORD = 5, 3
BINS = 2**_BIN_BITS
# Residuals lie in [-4, 4]. At this fixed-point scale, the sum and count of 2**16 residuals fit in
# one 64-bit word.
RESIDUAL_UNIT = 2.0**-26
_ROUNDING_ERROR = 1e-16
# Imported modules exceed this object count, while a training task creates far fewer.
_MAX_GC_TRACKED_OBJECTS = 20_000
# glibc's dynamic mmap threshold adapts to freed allocations of up to 32 MiB.
_RETAINED_MEMORY_BYTES = 30 * 2**20


class Block(NamedTuple):
    """A batch of examples: a random seed ``key``, one row of ``bins`` per feature, and labels."""

    key: tuple[int, int]
    bins: np.ndarray
    labels: np.ndarray


class Tree(NamedTuple):
    """Tree nodes in level order. Bins up to ``cut`` go to ``left``, the rest to ``left + 1``.

    ``left`` is -1 for leaves. ``totals`` holds each node's row count, total weight and weighted
    target sums. The targets are either the residual or one indicator per class.
    """

    feature: np.ndarray
    cut: np.ndarray
    left: np.ndarray
    gain: np.ndarray
    totals: np.ndarray


def pack_block(block: Block) -> tuple:
    """Bit-pack a block with binary labels, storing three of a row's bins per 16-bit word."""
    words, width = [], len(block.bins)
    for chunk in np.split(block.bins, range(_BINS_PER_WORD, width, _BINS_PER_WORD)):
        widened = chunk.astype(np.min_scalar_type(BINS ** len(chunk) - 1))
        words.append(sum(bins << _BIN_BITS * slot for slot, bins in enumerate(widened)))
    return block.key, width, words, np.packbits(block.labels)


def unpacked(
    key: tuple[int, int],
    width: int,
    words: list[np.ndarray],
    labels: np.ndarray,
    rows: np.ndarray | None = None,
) -> Block:
    """Unpack the output of :func:`pack_block`, optionally selecting only the given ``rows``."""
    labels = np.unpackbits(labels, count=len(words[0]))
    if rows is not None:
        labels, *words = (_take_unchecked(values, rows) for values in (labels, *words))
    bins = np.empty((width, len(labels)), np.uint16)
    for feature in range(width):
        word, slot = divmod(feature, _BINS_PER_WORD)
        np.right_shift(words[word], _BIN_BITS * slot, out=bins[feature])
    bins &= BINS - 1
    return Block(key, bins, labels)


def make_leaf_nodes(totals: np.ndarray) -> Tree:
    """Create one leaf node per row of ``totals``."""
    feature, cut, left = np.full((3, len(totals)), -1, np.int32)
    return Tree(feature, cut, left, np.full(len(totals), -1.0), totals)


def find_best_splits(
    nodes: np.ndarray, features: np.ndarray, totals: np.ndarray, min_rows: int
) -> tuple[np.ndarray, ...]:
    """Return the ``nodes`` with positive gain and their best feature, cut, gain and child totals.

    ``totals`` is indexed by node, the node's candidate ``features`` and bin. Gain is the reduction
    in target variance, which for class indicators equals the reduction in Gini impurity.
    """
    left = totals.cumsum(axis=2)
    parent = left[:, :, -1:]
    right = parent - left
    with np.errstate(divide="ignore", invalid="ignore"):
        mean_diffs = left[..., 2:] / left[..., 1:2] - right[..., 2:] / right[..., 1:2]
        gains = (
            (mean_diffs**2).sum(axis=-1)
            * left[..., 1]
            * right[..., 1]
            / parent[..., 1] ** 2
        )
    is_valid = np.minimum(left[..., 0], right[..., 0]) >= min_rows
    gains = np.where(is_valid, gains, 0).reshape(len(nodes), -1)
    node_idx = np.flatnonzero(gains.max(axis=1) > _ROUNDING_ERROR)
    feature_idx, cut = np.divmod(gains[node_idx].argmax(axis=1), BINS)
    child_totals = np.stack(
        [left[node_idx, feature_idx, cut], right[node_idx, feature_idx, cut]], axis=1
    )
    return (
        nodes[node_idx],
        features[node_idx, feature_idx],
        cut,
        gains[node_idx].max(axis=1),
        child_totals,
    )


def split(tree: Tree, splits: tuple[np.ndarray, ...]) -> Tree:
    """Return ``tree`` with two new leaves for each split from :func:`find_best_splits`."""
    nodes, features, cuts, gains, child_totals = splits
    grown = Tree(
        *map(
            np.concatenate,
            zip(
                tree, make_leaf_nodes(child_totals.reshape(-1, child_totals.shape[-1]))
            ),
        )
    )
    grown.feature[nodes], grown.cut[nodes], grown.gain[nodes] = features, cuts, gains
    grown.left[nodes] = len(tree.left) + 2 * np.arange(len(nodes))
    return grown


def prune_tree(tree: Tree) -> Tree:
    """Collapse the subtrees of a classification tree whose leaves all predict the same class."""
    left = tree.left.copy()
    keep_mask = np.ones(len(tree.left), bool)
    prediction = tree.totals[:, 2:].argmax(axis=1)
    while True:
        parents = np.flatnonzero(left >= 0)
        left_ids = left[parents]
        right_ids = left[parents] + 1
        prunable = (
            (left[left_ids] < 0)
            & (left[right_ids] < 0)
            & (prediction[left_ids] == prediction[right_ids])
        )
        if not prunable.any():
            renumbered = np.where(
                left < 0, -1, keep_mask.cumsum(dtype=np.int32)[left] - 1
            )
            return Tree(*(field[keep_mask] for field in tree._replace(left=renumbered)))
        left[parents[prunable]] = -1
        keep_mask[left_ids[prunable]] = keep_mask[right_ids[prunable]] = False


def assign_rows_to_nodes(
    tests: tuple, nodes: np.ndarray, stored: tuple, among: np.ndarray | int
) -> np.ndarray:
    """Return the 1-based index in ``nodes`` that each row of a packed block reaches, or 0 if none.

    ``tests`` holds a shallow tree's ``feature``, ``cut`` and ``left`` arrays. Only rows set in the
    ``among`` bitmap are routed. Traversal operates on bitmaps, eight rows per byte.
    """
    (_, _, words, labels), node_positions = stored, np.arange(1, len(nodes) + 1)
    masks = np.empty((len(tests[0]), len(labels)), np.uint8)
    masks[0] = among
    for mask, feature, cut, left in zip(masks, *(field.tolist() for field in tests)):
        if left >= 0:
            word, slot = divmod(feature, _BINS_PER_WORD)
            goes_left = words[word] & (BINS - 1) * BINS**slot <= cut * BINS**slot
            np.bitwise_and(mask, np.packbits(goes_left), out=masks[left])
            np.bitwise_xor(mask, masks[left], out=masks[left + 1])
    positions = np.zeros(len(words[0]), np.min_scalar_type(len(nodes)))
    for bit in (2**power for power in range(len(nodes).bit_length())):
        has_bit = np.bitwise_or.reduce(masks[nodes[node_positions & bit > 0]])
        positions += np.unpackbits(
            has_bit, count=len(positions)
        ) * positions.dtype.type(bit)
    return positions


def predict_leaf_means(tree: Tree, stored: tuple) -> np.ndarray:
    """Return a shallow regression tree's prediction for each row of a packed block."""
    leaves = np.flatnonzero(tree.left < 0)
    _, weights, targets = tree.totals[leaves].T
    means = (targets / np.where(weights, weights, 1)).astype(np.float32)
    return _take_unchecked(
        means, assign_rows_to_nodes(tree[:3], leaves, stored, among=255) - 1
    )


def residual_histograms(
    stored: tuple,
    margins: np.ndarray | None,
    drawn: np.ndarray,
    tests: tuple,
    nodes: np.ndarray,
) -> np.ndarray:
    """Compute row counts and residual sums for the sampled rows in the ``drawn`` bitmap.

    The result is indexed by node, feature, bin, statistic (count or sum) and label. Only rows that
    :func:`assign_rows_to_nodes` routes to ``nodes`` are unpacked. The first tree has no
    ``margins`` and is fitted directly to the labels.
    """
    positions = assign_rows_to_nodes(tests, nodes, stored, drawn)
    rows = np.flatnonzero(positions > 0)
    _, bins, labels = unpacked(*stored, rows)
    residuals = signs = 2 * labels.astype(np.float32) - 1
    if margins is not None:
        residuals = 2 * (signs - np.tanh(_take_unchecked(margins, rows)))
    count_bits = len(rows).bit_length()
    packed_stats = np.rint(residuals / RESIDUAL_UNIT).astype(np.int64) << count_bits | 1
    index_dtype = np.min_scalar_type(2 * len(nodes) * BINS**2)
    groups = 2 * (_take_unchecked(positions, rows) - 1).astype(index_dtype) + labels
    sums = _sums_by_bin(packed_stats, bins, groups, 2 * len(nodes)).reshape(
        -1, len(nodes), 2, BINS
    )
    return np.array([sums & (2**count_bits - 1), sums >> count_bits]).transpose(
        2, 1, 4, 0, 3
    )


def _sums_by_bin(
    values: np.ndarray, bins: np.ndarray, groups: np.ndarray, group_count: int
) -> np.ndarray:
    """Sum ``values`` by feature, group and bin.

    When rows outnumber the cells of a joint histogram, features are processed two per pass.
    """
    sums = np.zeros((len(bins), group_count, BINS), np.int64)
    paired_count = len(bins) // 2 * 2 if len(values) > group_count * BINS**2 else 0
    offsets = groups * BINS
    for feature in range(0, paired_count, 2):
        joint = np.zeros((group_count, BINS, BINS), np.int64)
        flat_idx = (offsets + bins[feature]) * BINS + bins[feature + 1]
        np.add.at(joint.reshape(-1), flat_idx.astype(np.intp), values)
        sums[feature], sums[feature + 1] = np.einsum("gab->ga", joint), np.einsum(
            "gab->gb", joint
        )
    for feature in range(paired_count, len(bins)):
        np.add.at(
            sums[feature].reshape(-1), (offsets + bins[feature]).astype(np.intp), values
        )
    return sums


def compress_sums(sums: np.ndarray) -> tuple[tuple[int, ...], bytes]:
    """Compress 64-bit ``sums`` for transfer to the driver.

    Byte-shuffling groups the high-order bytes together, which compresses well.
    """
    byte_planes = sums.ravel().view(np.uint8).reshape(-1, sums.shape[-1] * 8).T
    compressor = zlib.compressobj(strategy=zlib.Z_RLE)
    return sums.shape, compressor.compress(byte_planes.tobytes()) + compressor.flush()


def inflated(sent: tuple[tuple[int, ...], bytes]) -> np.ndarray:
    """Decompress the output of :func:`compress_sums`."""
    shape, compressed = sent
    byte_planes = np.frombuffer(zlib.decompress(compressed), np.uint8).reshape(
        shape[-1] * 8, -1
    )
    return byte_planes.T.copy().view(np.int64).reshape(shape)


class Route(NamedTuple):
    """Lookup tables that route rows to selected nodes on one level of a deep tree.

    ``tests`` routes rows through the top levels to ``ends``. Each of the remaining ``steps`` adds
    the row's bin for its node's ``feature`` to ``onward``; a bin above the cut produces a carry
    that selects the right child. ``place`` indexes the selected nodes and is -1 for all others.
    """

    tests: list[np.ndarray]
    ends: np.ndarray
    steps: int
    feature: np.ndarray
    onward: np.ndarray
    place: np.ndarray


def build_route(
    feature: np.ndarray,
    cut: np.ndarray,
    left: np.ndarray,
    nodes: np.ndarray,
    depth: int,
) -> Route:
    """Build the route to ``nodes`` on a tree's last level, ``depth`` splits below the root."""
    is_split = left >= 0
    positions = np.full(len(left), -1)
    positions[nodes] = np.arange(len(nodes))
    feature, cut = np.where(is_split, feature, 0).astype(np.intp), np.where(
        is_split, cut, BINS - 1
    )
    left = np.where(is_split, left, np.arange(len(left)))
    *levels, ends = top_levels(left, left + is_split)
    tests = [feature[level] * BINS + cut[level] for level in levels]
    return Route(
        tests, ends, depth - len(tests), feature, (left + 1) * BINS - 1 - cut, positions
    )


def build_cut_bitmaps(bins: np.ndarray) -> np.ndarray:
    """Build one bitmap per feature and cut, marking the rows whose bin is above the cut."""
    bitmaps = np.zeros((len(bins), BINS, -(-bins.shape[1] // 8)), np.uint8)
    for bit in (2**power for power in range(_BIN_BITS)):
        # Where the bin and cut match on this bit, the lower bits determine the comparison.
        is_set = np.packbits(bins & np.uint8(bit), axis=1)[:, None]
        np.bitwise_and(bitmaps[:, :bit], is_set, out=bitmaps[:, bit : 2 * bit])
        bitmaps[:, :bit] |= is_set
    return bitmaps.reshape(len(bins) * BINS, -1)


def count_classes(
    counts: np.ndarray,
    block: Block,
    cut_bitmaps: np.ndarray,
    sample_counts: np.ndarray,
    route: Route,
    features: np.ndarray,
) -> None:
    """Accumulate ``sample_counts`` into ``counts`` by node, candidate ``features``, class and bin.

    Only the nodes selected by ``route`` are counted. ``cut_bitmaps`` is the output of
    :func:`build_cut_bitmaps` for the block.
    """
    rows, bins, row_count = (
        np.flatnonzero(sample_counts > 0),
        block.bins.ravel(),
        len(sample_counts),
    )

    def gather_bins(offsets: np.ndarray, index: np.ndarray) -> np.ndarray:
        flat_idx = _take_unchecked(offsets, index)
        flat_idx += rows
        return _take_unchecked(bins, flat_idx)

    node = _take_unchecked(
        route.ends,
        _take_unchecked(ways_down(cut_bitmaps, route.tests, row_count), rows),
    )
    split_offsets = route.feature * row_count
    for _ in range(route.steps):
        row_bins = gather_bins(split_offsets, node)
        node = _take_unchecked(route.onward, node)
        node += row_bins
        node >>= _BIN_BITS
    positions = _take_unchecked(route.place, node)
    if not (is_selected := positions >= 0).all():
        selected = np.flatnonzero(is_selected)
        rows, positions = _take_unchecked(rows, selected), _take_unchecked(
            positions, selected
        )
    count_offsets = _take_unchecked(
        np.arange(0, counts.size, counts[0].size), positions
    )
    count_offsets += _take_unchecked(block.labels, rows) * np.uint16(BINS)
    weights = _take_unchecked(sample_counts, rows).astype(counts.dtype)
    flat_counts = counts.reshape(-1)
    for feature_offsets in features.T.astype(np.intp, order="C") * row_count:
        np.add.at(
            flat_counts,
            count_offsets + gather_bins(feature_offsets, positions),
            weights,
        )
        flat_counts = flat_counts[counts[0, 0].size :]


def sample_features(
    seeds: list[int], nodes: int, features: int, wanted: int
) -> np.ndarray:
    """Sample ``wanted`` feature indices per node without replacement, in ascending order."""
    order = np.random.default_rng(seeds).random((nodes, features)).argsort(axis=1)
    return np.sort(order[:, :wanted], axis=1).astype(np.int16)


def freeze_imported_objects() -> None:
    """Exclude a Python worker's imported objects from the garbage collection after each task.

    Scanning them takes longer than building one level's histograms, and a fit runs thousands of
    tasks.
    """
    if len(gc.get_objects()) > _MAX_GC_TRACKED_OBJECTS:
        gc.collect()
        gc.freeze()


def retain_freed_memory() -> None:
    """Make a Python worker's allocator reuse array memory between blocks.

    Until an array of that size has been allocated and freed, the C allocator returns freed memory
    to the OS, which then has to zero it again page by page.
    """
    np.empty(_RETAINED_MEMORY_BYTES, np.uint8)


def _take_unchecked(values: np.ndarray, index: np.ndarray) -> np.ndarray:
    """Return ``values[index]`` using NumPy's fastest lookup. ``index`` must be in bounds."""
    return values.take(index, mode="wrap")
