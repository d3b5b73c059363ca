"""A hierarchical navigable small-world (HNSW) graph (Malkov and Yashunin, 2018) over one shard's points.

Points are numbered so that each layer holds a prefix of them, which lets a layer be stored as a single
fixed-width adjacency array. Searches run in lockstep and points are inserted in batches, so that both
operations are vectorized.
"""

from __future__ import annotations

import numpy as np

NO_POINT = -1
BATCH_SIZE = 128


class HnswGraph:
    """``layers[level][point]`` lists a point's neighbors, padded with ``NO_POINT``. Point 0 is the entry point."""

    def __init__(self, points: np.ndarray, layers: list[np.ndarray]):
        # Center the points: distances are computed from inner products, which are most precise near the origin.
        self._origin = np.median(points, axis=0)
        self._points = points - self._origin
        self._norms = np.einsum("ij,ij->i", self._points, self._points)
        self.layers = layers

    @classmethod
    def build(cls, points: np.ndarray, degree: int, beam: int) -> HnswGraph:
        """Build a graph from distinct, pre-shuffled points: each layer is the first ``1 / degree`` of the one below."""
        sizes = [len(points)]
        while sizes[-1] > degree:
            sizes.append(sizes[-1] // degree)
        shapes = [
            (size, degree if level else 2 * degree) for level, size in enumerate(sizes)
        ]
        layers = [np.full(shape, NO_POINT, np.int32) for shape in shapes]
        graph, n_inserted = cls(points, layers), 1
        while n_inserted < len(points):
            end = min(
                n_inserted + min(n_inserted, BATCH_SIZE),
                *(size for size in sizes if size > n_inserted),
            )
            graph._insert(np.arange(n_inserted, end), degree, beam)
            n_inserted = end
        return graph

    def search(self, queries: np.ndarray, beam: int) -> np.ndarray:
        """Return ``beam`` approximate nearest neighbors per query, nearest first, padded with ``NO_POINT``."""
        queries, nearest = queries - self._origin, np.zeros((len(queries), 1), np.int32)
        for level in reversed(range(len(self.layers))):
            nearest, _ = self._explore(
                self.layers[level], queries, nearest, 1 if level else beam
            )
        return nearest

    def _insert(self, new_ids: np.ndarray, degree: int, beam: int) -> None:
        points = self._points[new_ids]
        nearest = np.zeros((len(new_ids), 1), np.int32)
        # Points in the same batch aren't reachable through the graph yet, so add them as candidates directly.
        batch_distances = self._norms[new_ids] - 2 * points @ points.T
        np.fill_diagonal(batch_distances, np.inf)
        for layer in reversed(self.layers):
            in_layer = new_ids[0] < len(layer)
            nearest, distances = self._explore(
                layer, points, nearest, beam if in_layer else 1
            )
            if in_layer:
                candidates = np.hstack(
                    [nearest, np.broadcast_to(new_ids, batch_distances.shape)]
                )
                candidates, distances = _select_nearest(
                    candidates, np.hstack([distances, batch_distances]), beam
                )
                neighbors = self._diverse(
                    candidates, distances + self._norms[new_ids, None], degree
                )
                layer[new_ids, : neighbors.shape[1]] = neighbors
                self._link_back(layer, new_ids, neighbors)
                nearest = nearest[:, :1]

    def _explore(
        self,
        layer: np.ndarray,
        queries: np.ndarray,
        entry_points: np.ndarray,
        beam: int,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run a best-first search of one layer. Distances are squared L2, minus the query's squared norm."""
        nearest = np.full((len(queries), beam), NO_POINT, np.int32)
        distances = np.full(nearest.shape, np.inf)
        # Allocate an extra column so that the NO_POINT sentinel can be used as an index.
        visited, expanded = np.zeros((2, len(queries), len(layer) + 1), bool)
        visited[:, NO_POINT] = expanded[:, NO_POINT] = True
        active = np.arange(len(queries))
        candidates = entry_points
        while len(active):
            unvisited = ~visited[active[:, None], candidates]
            visited[active[:, None], candidates] = True
            products = (self._points[candidates] @ queries[active, :, None])[:, :, 0]
            new_distances = np.where(
                unvisited, self._norms[candidates] - 2 * products, np.inf
            )
            closer = np.flatnonzero(new_distances.min(axis=1) < distances[active, -1])
            rows = active[closer]
            merged = np.hstack([nearest[rows], candidates[closer]]), np.hstack(
                [distances[rows], new_distances[closer]]
            )
            nearest[rows], distances[rows] = _select_nearest(*merged, beam)

            frontier = ~expanded[active[:, None], nearest[active]]
            has_frontier = frontier.any(axis=1)
            active, next_ids = (
                active[has_frontier],
                nearest[active, frontier.argmax(axis=1)][has_frontier],
            )
            expanded[active, next_ids] = True
            candidates = layer[next_ids]
        return nearest, distances

    def _diverse(
        self, candidates: np.ndarray, distances: np.ndarray, max_degree: int
    ) -> np.ndarray:
        """Select diverse neighbors from rows of candidates sorted by distance.

        A candidate is pruned if it is closer to an already selected neighbor than to the point itself, which
        preserves edges between clusters. Remaining slots are filled with the nearest pruned candidates.
        """
        points = self._points[candidates]
        norms = self._norms[candidates]
        occludes = (
            norms[:, :, None]
            + norms[:, None, :]
            - 2 * points @ points.transpose(0, 2, 1)
            < distances[:, None, :]
        )
        pruned = candidates == NO_POINT
        for column in range(candidates.shape[1] - 1):
            pruned[:, column + 1 :] |= (
                occludes[:, column, column + 1 :] & ~pruned[:, column, None]
            )
        return np.take_along_axis(
            candidates,
            np.argsort(pruned, axis=1, kind="stable")[:, :max_degree],
            axis=1,
        )

    def _link_back(
        self, layer: np.ndarray, new_ids: np.ndarray, neighbors: np.ndarray
    ) -> None:
        """Add reverse edges to the new points, and reselect neighbors for any adjacency list that overflows."""
        rows, columns = np.nonzero(neighbors != NO_POINT)
        sources = new_ids[rows]
        targets = neighbors[rows, columns]
        missing = np.flatnonzero((layer[targets] != sources[:, None]).all(axis=1))
        missing = missing[np.argsort(targets[missing], kind="stable")]
        sources = np.append(sources[missing], NO_POINT)
        max_degree = layer.shape[1]
        targets, starts, counts = np.unique(
            targets[missing], return_index=True, return_counts=True
        )
        # Bucket the lists by number of new edges, so that one hub doesn't inflate the padding for all of them.
        buckets = np.ceil(np.log2(counts) / 2).astype(int)
        for bucket in np.unique(buckets):
            in_bucket = buckets == bucket
            slots = np.arange(4**bucket)
            added = sources[
                np.where(
                    slots < counts[in_bucket, None],
                    starts[in_bucket, None] + slots,
                    NO_POINT,
                )
            ]
            points = targets[in_bucket]
            candidates = -np.sort(
                -np.hstack([layer[targets[in_bucket]], added]), axis=1
            )
            layer[points] = candidates[:, :max_degree]
            overflows = candidates[:, max_degree] != NO_POINT
            points = points[overflows]
            candidates = candidates[overflows]
            products = (self._points[candidates] @ self._points[points, :, None])[
                :, :, 0
            ]
            distances = (
                self._norms[candidates] + self._norms[points, None] - 2 * products
            )
            distances[candidates == NO_POINT] = np.inf
            layer[points] = self._diverse(
                *_select_nearest(candidates, distances, candidates.shape[1]), max_degree
            )


def _select_nearest(
    points: np.ndarray, distances: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's ``k`` nearest points and distances in order, with ``NO_POINT`` for infinite distances."""
    order = (
        np.argsort(distances, axis=1, kind="stable")[:, :k]
        + points.shape[1] * np.arange(len(points))[:, None]
    )
    distances = distances.take(order)
    return np.where(distances == np.inf, NO_POINT, points.take(order)), distances
