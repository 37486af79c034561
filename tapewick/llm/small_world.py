"""Hierarchical navigable small-world (HNSW) graph for one shard (Malkov and Yashunin, IEEE TPAMI 2020).

Queries are searched in batches so that each step is a single vectorised operation. Nodes are inserted
in batches for the same reason, and nodes in the same batch are candidate neighbours of each other.
"""

from __future__ import annotations

import numpy as np

_NO_NODE = -1
_BATCH_SIZE = 256


def squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the squared Euclidean distances between corresponding vectors."""
    difference = left - right
    return np.square(difference, out=difference).sum(axis=-1)


class HnswGraph:
    """HNSW graph in which layer i contains the first `layer_sizes[i]` vectors, so node 0 is in every layer.

    `neighbours` holds the flattened adjacency lists, ordered by layer and then node. Each node has
    `degree` slots, or twice as many on layer 0. Unused slots hold -1.
    """

    def __init__(
        self,
        vectors: np.ndarray,
        layer_sizes: list[int],
        degree: int,
        neighbours: np.ndarray | None = None,
    ):
        self.vectors = vectors
        self.layer_sizes = layer_sizes
        self.degree = degree
        self._squared_norms = np.square(vectors).sum(axis=1)
        slots_per_layer = np.array([2 * layer_sizes[0], *layer_sizes[1:]]) * degree
        self.neighbours = (
            np.full(slots_per_layer.sum(), _NO_NODE, np.int32)
            if neighbours is None
            else neighbours
        )
        flat_layers = np.split(self.neighbours, np.cumsum(slots_per_layer)[:-1])
        self._layers = [
            flat.reshape(size, -1)
            for flat, size in zip(flat_layers, layer_sizes, strict=True)
        ]

    @classmethod
    def build(
        cls, vectors: np.ndarray, degree: int, beam_width: int, rng: np.random.Generator
    ) -> HnswGraph:
        """Build a graph from pre-shuffled vectors. Nodes are promoted to the next layer with probability 1 / `degree`."""
        levels = rng.geometric(1 - 1 / degree, len(vectors))
        graph = cls(
            vectors,
            [int((levels > layer).sum()) for layer in range(levels.max())],
            degree,
        )
        num_inserted = 1
        while num_inserted < len(vectors):
            batch = np.arange(
                num_inserted,
                min(len(vectors), num_inserted + min(num_inserted, _BATCH_SIZE)),
            )
            graph._insert(batch, beam_width)
            num_inserted += len(batch)
        return graph

    def search(self, queries: np.ndarray, beam_width: int) -> np.ndarray:
        """Return the `beam_width` nearest nodes found for each query, padded with -1."""
        results = []
        for start in range(0, len(queries), _BATCH_SIZE):
            batch = queries[start : start + _BATCH_SIZE]
            nodes = np.zeros((len(batch), 1), np.int32)
            for adjacency in reversed(self._layers):
                nodes = self._explore(
                    adjacency,
                    batch,
                    nodes[:, 0],
                    beam_width if adjacency is self._layers[0] else 1,
                )
            results.append(nodes)
        return np.concatenate(results)

    def _explore(
        self,
        adjacency: np.ndarray,
        queries: np.ndarray,
        entry_points: np.ndarray,
        beam_width: int,
    ) -> np.ndarray:
        """Run best-first search on one layer until each query has expanded its `beam_width` nearest nodes."""
        active = np.arange(len(queries))
        visited = np.zeros((len(queries), len(adjacency) + 1), bool)
        visited[:, _NO_NODE] = visited[active, entry_points] = True
        nodes = np.full((len(queries), beam_width), _NO_NODE, np.int32)
        distances = np.full(nodes.shape, np.nan)
        nodes[:, 0], distances[:, 0] = entry_points, squared_distances(
            self.vectors[entry_points], queries
        )
        frontier = nodes != _NO_NODE
        while len(active := active[frontier[active].any(axis=1)]):
            nearest = frontier[active].argmax(axis=1)
            frontier[active, nearest] = False
            neighbours = adjacency[nodes[active, nearest]]
            is_new = ~visited[active[:, None], neighbours]
            query_idx = active[is_new.nonzero()[0]]
            new_nodes = neighbours[is_new]
            visited[query_idx, new_nodes] = True
            # NaN marks an empty slot because it sorts after every distance.
            new_distances = np.full(neighbours.shape, np.nan)
            new_distances[is_new] = squared_distances(
                self.vectors[new_nodes], queries[query_idx]
            )
            best_idx = np.hstack([distances[active], new_distances]).argsort(
                axis=1, kind="stable"
            )[:, :beam_width]
            for current, added in (
                (distances, new_distances),
                (nodes, np.where(is_new, neighbours, _NO_NODE)),
                (frontier, is_new),
            ):
                current[active] = np.take_along_axis(
                    np.hstack([current[active], added]), best_idx, axis=1
                )
        return nodes

    def _insert(self, batch: np.ndarray, beam_width: int) -> None:
        entry_points = np.zeros(len(batch), np.int32)
        for adjacency in reversed(self._layers):
            new_nodes = batch[batch < len(adjacency)]
            nearest = self._explore(
                adjacency,
                self.vectors[batch],
                entry_points,
                beam_width if len(new_nodes) else 1,
            )
            entry_points = nearest[:, 0]
            if len(new_nodes):
                candidates = np.hstack(
                    [nearest[: len(new_nodes)], self._nearest_earlier(new_nodes)]
                )
                selected = self._diverse(new_nodes, candidates, self.degree)
                adjacency[new_nodes, : selected.shape[1]] = selected
                self._link_back(adjacency, new_nodes, selected)

    def _mutual_distances(self, nodes: np.ndarray) -> np.ndarray:
        """Return pairwise squared distances between the nodes along the last axis."""
        vectors = self.vectors[nodes]
        norms = self._squared_norms[nodes]
        return (
            norms[..., None]
            + norms[..., None, :]
            - 2 * vectors @ vectors.swapaxes(-1, -2)
        )

    def _nearest_earlier(self, batch: np.ndarray) -> np.ndarray:
        """Return each node's nearest predecessors in the batch, which graph search cannot reach yet."""
        distances = np.where(
            batch < batch[:, None], self._mutual_distances(batch), np.nan
        )
        nearest = batch[distances.argsort(axis=1)[:, : self.degree]]
        return np.where(nearest < batch[:, None], nearest, _NO_NODE)

    def _diverse(
        self, nodes: np.ndarray, candidates: np.ndarray, max_neighbours: int
    ) -> np.ndarray:
        """Select each node's neighbours using the HNSW diversity heuristic.

        Candidates closer to an already selected neighbour than to the node are pruned. Any remaining
        slots are filled with the nearest pruned candidates.
        """
        distances = squared_distances(
            self.vectors[candidates], self.vectors[nodes][:, None]
        )
        distances[candidates == _NO_NODE] = np.nan
        order = distances.argsort(axis=1)
        candidates = np.take_along_axis(candidates, order, 1)
        distances = np.take_along_axis(distances, order, 1)
        dominates = np.triu(
            self._mutual_distances(candidates) < distances[:, None, :], 1
        )
        is_pruned = candidates == _NO_NODE
        for rank in range(candidates.shape[1]):
            is_pruned |= dominates[:, rank] & ~is_pruned[:, rank, None]
        return np.take_along_axis(
            candidates, is_pruned.argsort(axis=1, kind="stable")[:, :max_neighbours], 1
        )

    def _link_back(
        self, adjacency: np.ndarray, new_nodes: np.ndarray, selected: np.ndarray
    ) -> None:
        """Add reverse edges from the selected neighbours to the new nodes, then prune their adjacency lists."""
        row, slot = np.nonzero(selected != _NO_NODE)
        order = np.argsort(selected[row, slot], kind="stable")
        sources = new_nodes[row[order]]
        targets, starts, counts = np.unique(
            selected[row, slot][order], return_index=True, return_counts=True
        )
        count_order = np.argsort(counts, kind="stable")
        for batch in np.split(
            count_order, range(_BATCH_SIZE, len(targets), _BATCH_SIZE)
        ):
            offsets = np.arange(counts[batch].max())
            incoming = np.where(
                offsets < counts[batch, None],
                sources.take(starts[batch, None] + offsets, mode="clip"),
                _NO_NODE,
            )
            adjacency[targets[batch]] = self._diverse(
                targets[batch],
                np.hstack([adjacency[targets[batch]], incoming]),
                adjacency.shape[1],
            )
