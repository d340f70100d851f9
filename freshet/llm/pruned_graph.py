"""A robust-pruned neighbour graph over one shard of unit vectors (Subramanya et al., 2019).

Searches and insertions run in batches, with each step vectorized across the batch. All arrays of
node ids use -1 as padding.
"""

from dataclasses import dataclass

import numpy as np

from freshet.llm.arrays import changes

_BATCH_ROWS = 256
_ENTRY_NODES = 16


@dataclass(frozen=True)
class GraphOptions:
    """Graph construction parameters.

    Pruning keeps up to ``degree`` edges per node, with room for 50% more before it is pruned again.
    Candidates come from a beam search of width ``build_beam``. A candidate is pruned if a selected
    neighbour is ``relaxation`` times closer to it than the node is; values above 1 preserve some
    long-range edges.
    """

    degree: int = 32
    build_beam: int = 48
    relaxation: float = 1.2


@dataclass
class PrunedGraph:
    """A graph of unit ``vectors``, with their out-neighbour lists and the search entry points."""

    vectors: np.ndarray
    edges: np.ndarray
    entries: np.ndarray

    @classmethod
    def build(cls, vectors: np.ndarray, options: GraphOptions) -> "PrunedGraph":
        """Build the graph, inserting the medoid first and the rest in a seeded random order."""
        order = np.random.default_rng(0).permutation(len(vectors))
        medoid = np.argmax(vectors @ vectors.mean(axis=0))
        order = np.append(medoid, order[order != medoid])
        edges = np.full((len(vectors), options.degree * 3 // 2), -1, np.int32)
        graph = cls(vectors, edges, order[:1])
        n_inserted = 1
        while len(
            new_nodes := order[n_inserted : n_inserted + min(n_inserted, _BATCH_ROWS)]
        ):
            _, visited = graph._search(vectors[new_nodes], options.build_beam)
            graph._prune(new_nodes, visited, options)
            graph._link_back(new_nodes, options)
            n_inserted += len(new_nodes)
            graph.entries = order[: min(n_inserted, _ENTRY_NODES)]
        graph.entries = np.append(graph.entries, graph._unreachable())
        return graph

    def nearest(self, queries: np.ndarray, beam_width: int) -> np.ndarray:
        """Return the ``beam_width`` approximate nearest neighbours of each unit query vector."""
        return self._search(queries, beam_width)[0]

    def _search(
        self, queries: np.ndarray, beam_width: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run a beam search, expanding each beam's nearest unexpanded node until none remain.

        Returns the final beams and all nodes that were expanded.
        """
        rows = np.arange(len(queries))[:, None]
        seen = np.zeros((len(queries), len(self.vectors) + 1), bool)
        seen[:, self.entries] = seen[:, -1] = True
        nodes = np.tile(self.entries.astype(np.int32), (len(queries), 1))
        distances = 1 - queries @ self.vectors[self.entries].T
        is_open, expanded = np.ones(nodes.shape, bool), []
        while True:
            best = (
                np.argsort(distances, axis=1, kind="stable")[:, :beam_width]
                + rows * nodes.shape[1]
            )
            nodes = nodes.take(best)
            distances = distances.take(best)
            is_open = is_open.take(best)
            if not is_open.any():
                return nodes, np.hstack(expanded)
            first_open = is_open.argmax(axis=1)[:, None]
            expanded.append(
                current := np.where(
                    is_open[rows, first_open], nodes[rows, first_open], -1
                )
            )
            is_open[rows, first_open] = False

            neighbours = self.edges[current[:, 0]]
            is_new = ~seen[rows, neighbours] & (current >= 0)
            query_rows = np.nonzero(is_new)[0]
            new_nodes = neighbours[is_new]
            seen[query_rows, new_nodes] = True
            new_distances = np.full(neighbours.shape, np.inf, np.float32)
            new_distances[is_new] = 1 - np.einsum(
                "ij,ij->i", self.vectors[new_nodes], queries[query_rows]
            )
            nodes = np.hstack([nodes, np.where(is_new, neighbours, -1)])
            distances = np.hstack([distances, new_distances])
            is_open = np.hstack([is_open, is_new])

    def _prune(
        self, nodes: np.ndarray, candidates: np.ndarray, options: GraphOptions
    ) -> None:
        """Link nodes to their nearest candidates, pruning those close to a selected neighbour."""
        rows = np.arange(len(nodes))
        points = self.vectors[candidates]
        distances = 1 - np.einsum("ijk,ik->ij", points, self.vectors[nodes])
        distances[candidates < 0] = np.inf
        # For unit vectors, cosine distance is half the squared Euclidean distance.
        scaled_pair_distances = options.relaxation**2 * (
            1 - points @ points.transpose(0, 2, 1)
        )
        self.edges[nodes] = -1
        for slot in range(options.degree):
            nearest = distances.argmin(axis=1)
            has_candidate = np.isfinite(distances[rows, nearest])
            self.edges[nodes[has_candidate], slot] = candidates[rows, nearest][
                has_candidate
            ]
            distances[scaled_pair_distances[rows, nearest] <= distances] = np.inf
            distances[rows, nearest] = np.inf

    def _link_back(self, new_nodes: np.ndarray, options: GraphOptions) -> None:
        """Add reverse edges for the new nodes, and prune nodes whose adjacency lists overflow."""
        sources, slots = np.nonzero(self.edges[new_nodes] >= 0)
        targets = self.edges[new_nodes][sources, slots]
        order = np.lexsort([slots, targets])
        sources = new_nodes[sources[order]]
        targets = targets[order]
        is_first = changes(targets)
        width = self.edges.shape[1]
        nodes = targets[is_first]
        row = np.cumsum(is_first) - 1
        rank = np.arange(len(targets)) - np.flatnonzero(is_first)[row]
        reverse_edges = np.full((len(nodes), width), -1, np.int32)
        in_bounds = rank < width
        reverse_edges[row[in_bounds], rank[in_bounds]] = sources[in_bounds]

        merged = -np.sort(-np.hstack([self.edges[nodes], reverse_edges]), axis=1)
        self.edges[nodes] = merged[:, :width]
        overflow_rows = np.flatnonzero(merged[:, width] >= 0)
        for start in range(0, len(overflow_rows), _BATCH_ROWS):
            batch = overflow_rows[start : start + _BATCH_ROWS]
            self._prune(
                nodes[batch], merged[batch][:, merged[batch].max(axis=0) >= 0], options
            )

    def _unreachable(self) -> np.ndarray:
        """Return the nodes that pruning has left unreachable from the entry points."""
        is_reached = np.zeros(len(self.vectors) + 1, bool)
        is_reached[-1], frontier = True, self.entries
        while len(frontier):
            is_reached[frontier] = True
            neighbours = np.unique(self.edges[frontier])
            frontier = neighbours[~is_reached[neighbours]]
        return np.flatnonzero(~is_reached)
