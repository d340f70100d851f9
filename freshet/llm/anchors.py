"""Hamming-distance self-join of 64-bit fingerprints using anchor points (Afrati et al., 2012).

The anchors are the codewords of a covering code: every value has a home anchor within the covering
radius. A value within some threshold of another is therefore within radius plus threshold of the
other's home anchor. Replicating each value to all anchors in that range co-locates every close pair.

A code over all 64 bits would need thousands of replicas per fingerprint. Instead, the bits are
split into blocks, each with its own code and a share of the threshold, such that close fingerprints
are within the threshold of at least one block. There are no false negatives.
"""

import math
from dataclasses import dataclass
from functools import reduce
from itertools import combinations, pairwise
from operator import xor

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from freshet.llm.arrays import (
    Batches,
    flatten_lists,
    lengths_to_offsets,
    segment_ids,
    chunk_by_size,
    concat_ranges,
)
from freshet.llm.components import EDGE_SCHEMA, build_star_edges
from freshet.llm.corpus import stored
from freshet.operators.combine import union_all

COVERING_RADIUS = 1
TILE_SIDE = 1024
_COMPARISON_BATCH_SIZE = 1 << 20
# Approximate cost of replicating a fingerprint to one more anchor, measured in comparisons.
_REPLICATION_COST = 100


@dataclass(frozen=True)
class CoveringCode:
    """A covering code over ``width`` bits of a fingerprint, starting at ``first_bit``.

    Its anchors are the codewords of the longest Hamming code that fits; other bits take any value.
    """

    first_bit: int
    width: int
    threshold: int

    @property
    def length(self) -> int:
        """The length of the Hamming code in bits."""
        return 2 ** ((self.width + 1).bit_length() - 1) - 1

    @property
    def n_anchors(self) -> int:
        """The number of anchors."""
        return 2**self.width // (self.length + 1)

    @property
    def copies(self) -> float:
        """The replication factor: the mean number of anchors per fingerprint."""
        distances = range(COVERING_RADIUS + self.threshold + 1)
        return sum(math.comb(self.width, distance) for distance in distances) / (
            self.length + 1
        )

    def flips_by_syndrome(self) -> list[list[int]]:
        """Return, per syndrome, the XOR masks that yield the anchors in range, home anchor first."""
        masks = [[] for _ in range(self.length + 1)]
        for distance in range(COVERING_RADIUS + self.threshold + 1):
            for bits in combinations(range(self.width), distance):
                syndrome = reduce(
                    xor, [bit + 1 for bit in bits if bit < self.length], 0
                )
                masks[syndrome].append(sum(1 << bit for bit in bits))
        return masks

    def anchors_near(self, fingerprint: Column) -> Column:
        """Return the anchors within the covering radius plus threshold, home anchor first."""
        block_bits = F.shiftrightunsigned(fingerprint, self.first_bit).bitwiseAND(
            2**self.width - 1
        )
        syndrome = F.lit(0)
        for parity_bit in range(self.length.bit_length()):
            parity_mask = sum(
                1 << bit for bit in range(self.length) if (bit + 1) >> parity_bit & 1
            )
            syndrome += F.shiftleft(
                F.bit_count(block_bits.bitwiseAND(parity_mask)) % 2, parity_bit
            )
        masks = F.from_json(F.lit(str(self.flips_by_syndrome())), "array<array<long>>")
        return F.transform(masks[syndrome], lambda mask: block_bits.bitwiseXOR(mask))


def build_covering_codes(max_distance: int, n_blocks: int) -> list[CoveringCode]:
    """Build per-block codes such that ``max_distance`` differing bits cannot exceed every threshold."""
    if n_blocks < 2:
        raise ValueError("fingerprints must be cut into at least two blocks")
    bounds = pairwise(64 * block // n_blocks for block in range(n_blocks + 1))
    return [
        CoveringCode(start, end - start, (max_distance - block) // n_blocks)
        for block, (start, end) in enumerate(bounds)
        if block <= max_distance
    ]


def choose_num_blocks(n_fingerprints: int, max_distance: int) -> int:
    """Choose the cheapest number of blocks for joining ``n_fingerprints`` distinct fingerprints.

    At distance 4, three blocks replicate each fingerprint about 30 times and compare one pair in
    4,500. Two blocks replicate it about 190 times and compare one pair in 700,000, which is cheaper
    above about 70 million fingerprints. Both find the same matches.
    """

    def estimate_cost(n_blocks: int) -> float:
        codes = build_covering_codes(max_distance, n_blocks)
        return sum(
            code.copies * (_REPLICATION_COST + n_fingerprints / code.n_anchors)
            for code in codes
        )

    return min((3, 2), key=estimate_cost)


def find_near_duplicate_edges(
    fingerprints: DataFrame,
    max_distance: int,
    n_blocks: int,
    tile_side: int = TILE_SIDE,
) -> DataFrame:
    """Return edges connecting all ``fingerprint`` values within Hamming distance ``max_distance``.

    The values should be distinct. Tasks reduce the pairs they find to a spanning forest, so a dense
    cluster does not produce an edge for every pair.
    """
    replicas = union_all(
        fingerprints.select(
            "fingerprint",
            F.lit(block).alias("block"),
            F.posexplode(code.anchors_near(F.col("fingerprint"))).alias(
                "rank", "anchor"
            ),
        ).select(
            "fingerprint", "block", "anchor", (F.col("rank") == 0).alias("at_home")
        )
        for block, code in enumerate(build_covering_codes(max_distance, n_blocks))
    )

    def compare_candidates(batches: Batches) -> Batches:
        for batch in batches:
            probes, n_probes = flatten_lists(batch["hosts"])
            candidates, n_candidates = flatten_lists(batch["guests"])
            probes = probes.to_numpy()
            candidates = candidates.to_numpy()
            tile_ids = segment_ids(n_probes)
            candidate_starts = lengths_to_offsets(n_candidates)[tile_ids]
            n_comparisons = n_candidates[tile_ids]
            for chunk in chunk_by_size(n_comparisons, _COMPARISON_BATCH_SIZE):
                left = np.repeat(probes[chunk], n_comparisons[chunk])
                right = candidates[
                    concat_ranges(candidate_starts[chunk], n_comparisons[chunk])
                ]
                distance = np.bitwise_count((left ^ right).view(np.uint64))
                is_edge = (distance <= max_distance) & (left < right)
                yield build_star_edges(left[is_edge], right[is_edge])

    return _build_tiles(replicas, tile_side).mapInArrow(compare_candidates, EDGE_SCHEMA)


def _build_tiles(replicas: DataFrame, tile_side: int) -> DataFrame:
    """Group fingerprints by anchor into probes (``hosts``) and candidates (``guests``).

    An anchor's probes have it as their home anchor; its candidates are everything replicated to it.
    To handle skew, a hot anchor is salted into a grid of tiles with about ``tile_side`` probes and
    candidates each. A probe is replicated across its row and a candidate across its column, so each
    pair lands in exactly one tile.
    """
    hot_anchors = (
        replicas.groupBy("block", "anchor")
        .agg(
            F.ceil(F.count_if("at_home") / tile_side).alias("n_rows"),
            F.ceil(F.count("*") / tile_side).alias("n_columns"),
        )
        .where("n_columns > 1")
    )
    n_rows = F.greatest("n_rows", F.lit(1))
    n_columns = F.greatest("n_columns", F.lit(1))
    salt = F.xxhash64("fingerprint")

    def assign_tiles(
        start: Column, step: Column, count: Column, is_probe: bool
    ) -> Column:
        tiles = F.sequence(start, start + (count - 1) * step, step)
        probe_flag = F.lit(is_probe).alias("is_host")
        return F.transform(tiles, lambda tile: F.struct(tile.alias("tile"), probe_flag))

    probe_tiles = assign_tiles(
        F.pmod(salt, n_rows) * n_columns, F.lit(1).cast("long"), n_columns, True
    )
    candidate_tiles = assign_tiles(F.pmod(salt, n_columns), n_columns, n_rows, False)
    tile_assignments = F.when(
        F.col("at_home"), F.concat(probe_tiles, candidate_tiles)
    ).otherwise(candidate_tiles)
    return (
        replicas.join(stored(hot_anchors), ["block", "anchor"], "left")
        .select("fingerprint", "block", "anchor", F.inline(tile_assignments))
        .repartition("block", "anchor", "tile")
        .groupBy("block", "anchor", "tile")
        .agg(
            F.collect_list(F.when(F.col("is_host"), F.col("fingerprint"))).alias(
                "hosts"
            ),
            F.collect_list(F.when(~F.col("is_host"), F.col("fingerprint"))).alias(
                "guests"
            ),
        )
        .where("size(hosts) > 0 AND size(guests) > 1")
        .select("hosts", "guests")
    )
