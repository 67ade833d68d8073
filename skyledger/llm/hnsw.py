"""Hierarchical navigable small world (HNSW) graph for one shard (Malkov and Yashunin, 2016).

Nodes arrive in random order, so each layer is simply the first 1/degree of the layer below, and
node 0 is the entry point. Each layer is an adjacency table of node indices, padded with -1. Inserts
and searches are vectorized, advancing a whole batch one hop at a time. Similarity is the inner
product.
"""

from itertools import pairwise

import numpy as np

from skyledger.llm.arrays import lengths_to_offsets

BATCH_SIZE = 256

# Each beam entry is packed into an int64 so that a single sort orders the beam: the negated score
# in the high 32 bits, then the node index, then an "expanded" flag in the lowest bit.
_EMPTY_ENTRY = np.iinfo(np.int64).max


class HnswGraph:
    """HNSW graph whose layers are views of the flat `neighbours` array (no edges by default)."""

    def __init__(
        self, vectors: np.ndarray, degree: int, neighbours: np.ndarray | None = None
    ):
        self.vectors = (vectors / np.abs(vectors).max()).astype(np.float32)
        self.degree = degree
        shapes = [(len(vectors), 2 * degree)]
        while shapes[-1][0] > degree:
            shapes.append((-(-shapes[-1][0] // degree), degree))
        offsets = lengths_to_offsets([num_nodes * width for num_nodes, width in shapes])
        self.neighbours = (
            np.full(offsets[-1], -1, np.int32) if neighbours is None else neighbours
        )
        spans = zip(pairwise(offsets), shapes, strict=True)
        self.layers = [
            self.neighbours[start:end].reshape(shape) for (start, end), shape in spans
        ]

    def insert_all(self, beam: int) -> None:
        """Insert all nodes, in batches that at most double the graph and stay within one level."""
        start = 1
        while start < len(self.vectors):
            level_end = min(len(layer) for layer in self.layers if len(layer) > start)
            batch = np.arange(start, min(2 * start, start + BATCH_SIZE, level_end))
            entry_points = np.zeros(len(batch), np.int32)
            for layer in reversed(self.layers):
                in_layer = start < len(layer)
                beams = self._explore(
                    layer, self.vectors[batch], entry_points, beam if in_layer else 1
                )
                entry_points = _decode_nodes(beams[:, 0])
                if in_layer:
                    self._connect(layer, batch, beams)
            start += len(batch)

    def search(self, queries: np.ndarray, beam: int) -> np.ndarray:
        """Return the `beam` approximate nearest nodes for each query, padded with -1."""
        queries = (queries / np.abs(queries).max(axis=1, keepdims=True)).astype(
            np.float32
        )
        entry_points = np.zeros(len(queries), np.int32)
        for layer in reversed(self.layers[1:]):
            entry_points = _decode_nodes(
                self._explore(layer, queries, entry_points, 1)[:, 0]
            )
        return _decode_nodes(self._explore(self.layers[0], queries, entry_points, beam))

    def _explore(
        self,
        layer: np.ndarray,
        queries: np.ndarray,
        entry_points: np.ndarray,
        beam_width: int,
    ) -> np.ndarray:
        """Run a best-first search of one layer until every node in each beam has been expanded."""
        active = np.arange(len(queries))
        beams = np.full((len(queries), beam_width), _EMPTY_ENTRY)
        beams[:, 0] = _encode_entries(
            np.vecdot(self.vectors[entry_points], queries), entry_points
        )
        visited = np.zeros((len(queries), len(layer) + 1), bool)
        visited[active, entry_points] = visited[:, -1] = True
        while len(active):
            current = beams[active]
            to_expand = np.arange(len(active)), (current & 1 == 0).argmax(axis=1)
            neighbours = layer[_decode_nodes(current[to_expand])]
            current[to_expand] |= 1
            row, column = np.nonzero(~visited[active[:, None], neighbours])
            query, node = active[row], neighbours[row, column]
            visited[query, node] = True
            candidates = np.full(neighbours.shape, _EMPTY_ENTRY)
            scores = np.vecdot(
                self.vectors.take(node, axis=0), queries.take(query, axis=0)
            )
            candidates[row, column] = _encode_entries(scores, node)
            beams[active] = current = np.sort(np.hstack([current, candidates]))[
                :, :beam_width
            ]
            active = active[(current & 1 == 0).any(axis=1)]
        return beams

    def _connect(self, layer: np.ndarray, batch: np.ndarray, beams: np.ndarray) -> None:
        """Add bidirectional edges for a batch of new nodes, pruning lists that overflow."""
        intra_batch = _encode_entries(
            self.vectors[batch] @ self.vectors[batch].T, batch
        )
        intra_batch[batch[:, None] <= batch] = _EMPTY_ENTRY
        candidates = _decode_nodes(
            np.sort(np.hstack([beams, intra_batch]))[:, : beams.shape[1]]
        )
        selected = self._diverse(batch, candidates, self.degree)
        layer[batch, : selected.shape[1]] = selected

        row, column = np.nonzero(selected >= 0)
        order = np.lexsort((column, selected[row, column]))
        source = batch[row[order]]
        target = selected[row, column][order]
        nodes, first_idx, node_idx = np.unique(
            target, return_index=True, return_inverse=True
        )
        width = layer.shape[1]
        slot = np.arange(len(target)) - first_idx[node_idx]
        incoming = np.full((len(nodes), min(width, slot.max() + 1)), -1, np.int32)
        incoming[node_idx[slot < width], slot[slot < width]] = source[slot < width]
        adjacency = -np.sort(-np.hstack([layer[nodes], incoming]))
        overflow = adjacency[:, width] >= 0
        layer[nodes] = adjacency[:, :width]
        layer[nodes[overflow]] = self._diverse(
            nodes[overflow], adjacency[overflow], width
        )

    def _diverse(
        self, nodes: np.ndarray, candidates: np.ndarray, count: int
    ) -> np.ndarray:
        """Select `count` neighbours per node with the HNSW diversity heuristic.

        Candidates closer to the node than to any already selected neighbour take priority.
        """
        if len(nodes) > BATCH_SIZE:
            halves = zip(
                np.array_split(nodes, 2), np.array_split(candidates, 2), strict=True
            )
            return np.vstack([self._diverse(*half, count) for half in halves])
        scores = np.vecdot(self.vectors[candidates], self.vectors[nodes, None])
        order = np.argsort(np.where(candidates < 0, np.inf, -scores), kind="stable")
        candidates, scores = (
            np.take_along_axis(array, order, 1) for array in (candidates, scores)
        )
        vectors = self.vectors[candidates]
        dominates = vectors @ vectors.transpose(0, 2, 1) > scores[:, None, :]
        pruned = candidates < 0
        for i in range(candidates.shape[1]):
            pruned[:, i + 1 :] |= dominates[:, i, i + 1 :] & ~pruned[:, i, None]
        return np.take_along_axis(
            candidates, np.argsort(pruned, kind="stable")[:, :count], 1
        )


def _encode_entries(scores: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    bits = (-scores).view(np.int32)
    # Flip the non-sign bits of negative floats so that integer order matches float order.
    return (bits ^ (bits >> 31 & 0x7FFFFFFF)).astype(np.int64) << 32 | nodes << 1


def _decode_nodes(entries: np.ndarray) -> np.ndarray:
    return entries.astype(np.int32) >> 1
