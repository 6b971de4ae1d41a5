"""A pruned neighbour graph over vectors, built and searched for many points at once."""

from __future__ import annotations

import numpy as np

NONE = -1


def _distances(vectors: np.ndarray, squares: np.ndarray, points: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Squared distances of each point to its own row of ids, less the point's own square; infinite where there is no id."""
    found = squares[ids] - 2 * np.matmul(vectors[ids], points[:, :, None])[:, :, 0]
    found[ids == NONE] = np.inf
    return found


class VectorGraph:
    """A directed graph in which greedy walks lead to near neighbours.

    Points are inserted in batches. A beam search of the graph so far proposes
    each point's neighbours; pruning keeps the nearest, drops those that are
    closer to it than to the point by the factor ``slack``, and goes on, so the
    ``degree`` edges that stay point in different directions. Each
    edge is also offered in reverse and pruned in the same way.

    Distances are compared in single precision, so vectors are first moved to
    their median and divided by the greatest component left: vectors far from
    the origin, very large or very small ones are told apart as well as others.
    """

    def __init__(self, vectors: np.ndarray, edges: np.ndarray | None = None, degree: int = 24, beam: int = 48, slack: float = 1.2):
        self.centre = np.median(vectors, axis=0)
        self.scale = np.abs(vectors - self.centre).max() or 1.0
        self.vectors = np.ascontiguousarray((vectors - self.centre) / self.scale, np.float32)
        self.squares = (self.vectors * self.vectors).sum(axis=1)
        self.degree, self.beam, self.slack = degree, beam, slack
        self.edges = np.full((len(vectors), degree), NONE, np.int32) if edges is None else edges
        if edges is None:
            done = 0
            while done < len(vectors):
                end = min(len(vectors), done + min(512, max(degree, done // 4)))
                self._insert(np.arange(done, end), done)
                done = end

    def _insert(self, new: np.ndarray, done: int) -> None:
        points = self.vectors[new]
        among = np.broadcast_to(new, (len(new), len(new)))
        proposed = np.concatenate([among, self._walk(points, self.beam, done)], axis=1) if done else among.copy()
        proposed = np.where(proposed == new[:, None], NONE, proposed)
        self.edges[new] = self._prune(points, proposed)
        sources, targets = np.repeat(new, self.degree), self.edges[new].ravel()
        sources, targets = sources[targets != NONE], targets[targets != NONE]
        order = np.argsort(targets, kind="stable")
        sources, targets = sources[order], targets[order]
        changed, first, count = np.unique(targets, return_index=True, return_counts=True)
        if len(changed):
            offered = np.full((len(changed), count.max()), NONE, np.int32)
            offered[np.repeat(np.arange(len(changed)), count), np.arange(len(targets)) - np.repeat(first, count)] = sources
            for i in range(0, len(changed), 512):
                part = changed[i : i + 512]
                both = np.concatenate([self.edges[part], offered[i : i + 512]], axis=1)
                self.edges[part] = self._prune(self.vectors[part], both)

    def _prune(self, points: np.ndarray, ids: np.ndarray) -> np.ndarray:
        """Up to ``degree`` diverse neighbours for each point, from its row of proposed ids."""
        ids = np.sort(ids, axis=1)
        ids[:, 1:][ids[:, 1:] == ids[:, :-1]] = NONE
        distance = _distances(self.vectors, self.squares, points, ids) + (points * points).sum(axis=1)[:, None]
        nearest = np.argsort(distance, axis=1)[:, : 2 * self.beam]
        ids, distance = np.take_along_axis(ids, nearest, 1), np.take_along_axis(distance, nearest, 1)
        near = self.vectors[ids]
        between = self.squares[ids][:, :, None] + self.squares[ids][:, None, :] - 2 * np.matmul(near, near.transpose(0, 2, 1))
        rows, kept = np.arange(len(ids)), np.full((len(ids), self.degree), NONE, np.int32)
        left = distance.copy()
        for slot in range(self.degree):
            best = left.argmin(axis=1)
            found = np.isfinite(left[rows, best])
            if not found.any():
                break
            kept[found, slot] = ids[rows, best][found]
            left[self.slack**2 * between[rows, best] <= distance] = np.inf
            left[rows, best] = np.inf
        return kept

    def search(self, points: np.ndarray, beam: int) -> np.ndarray:
        """For each point, the ids of the ``beam`` nearest graph points that a greedy walk meets, nearest first."""
        points = (points - self.centre) / self.scale
        # From very far away only the direction decides, so such points are drawn nearer before they overflow.
        far = np.maximum(np.abs(points).max(axis=1, keepdims=True) / 1e6, 1.0)
        return self._walk(np.ascontiguousarray(points / far, np.float32), beam, len(self.vectors))

    def _walk(self, points: np.ndarray, beam: int, size: int) -> np.ndarray:
        step = 4
        starts = np.unique(np.linspace(0, size - 1, min(size, beam)).astype(np.int64))
        ids = np.full((len(points), beam), NONE, np.int64)
        ids[:, : len(starts)] = starts
        distance = _distances(self.vectors, self.squares, points, ids)
        rows = np.arange(len(points))[:, None]
        seen = np.zeros((len(points), size + 1), bool)  # the last column takes the missing ids
        seen[rows, ids] = True
        open_ = ids != NONE
        while open_.any():
            turn = np.argsort(np.where(open_, distance, np.inf), axis=1)[:, :step]
            asked = np.where(np.take_along_axis(open_, turn, 1), np.take_along_axis(ids, turn, 1), NONE)
            np.put_along_axis(open_, turn, False, 1)
            around = np.where(asked[:, :, None] == NONE, NONE, self.edges[asked]).reshape(len(points), -1).astype(np.int64)
            around[seen[rows, around]] = NONE
            around.sort(axis=1)
            around[:, 1:][around[:, 1:] == around[:, :-1]] = NONE
            seen[rows, around] = True
            ids = np.concatenate([ids, around], axis=1)
            distance = np.concatenate([distance, _distances(self.vectors, self.squares, points, around)], axis=1)
            open_ = np.concatenate([open_, around != NONE], axis=1)
            best = np.argsort(distance, axis=1)[:, :beam]
            ids, distance, open_ = (np.take_along_axis(x, best, 1) for x in (ids, distance, open_))
            open_ &= np.isfinite(distance)
        return ids
