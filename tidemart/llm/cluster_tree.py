"""A tree of k-means clusters over a sample of vectors, for searches by largest inner product."""

from __future__ import annotations

import heapq
from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class ClusterTree:
    """Nodes with their centres and child nodes; a node without children is a leaf.

    Vectors get one more component that makes all of them ``longest`` long. The
    largest inner product then belongs to the smallest distance.
    """

    centres: np.ndarray
    children: list[np.ndarray]
    longest: float

    @classmethod
    def build(cls, sample: np.ndarray, longest: float, leaf_size: int, branches: int = 8) -> ClusterTree:
        """Split the sample by k-means until clusters have at most ``leaf_size`` vectors."""
        tree = cls(np.zeros((1, sample.shape[1] + 1)), [], longest)
        lifted, rng = tree._lift(sample), np.random.default_rng(7)
        centres, children, members = [np.zeros(lifted.shape[1])], [], [np.arange(len(lifted))]
        for node in members:
            kids = []
            if len(node) > leaf_size:
                means, nearest = _k_means(lifted[node], branches, rng)
                found = np.unique(nearest)
                if len(found) > 1:
                    kids = list(range(len(centres), len(centres) + len(found)))
                    centres += [means[i] for i in found]
                    members += [node[nearest == i] for i in found]
            children.append(np.array(kids, np.int64))
        return cls(np.array(centres), children, longest)

    def _lift(self, vectors: np.ndarray) -> np.ndarray:
        rest = np.maximum(self.longest**2 - (vectors**2).sum(axis=1), 0)
        return np.column_stack((vectors, np.sqrt(rest)))

    def leaf_of(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf of each vector: from the root down to the nearest child."""
        lifted, leaves = self._lift(vectors), np.zeros(len(vectors), np.int64)
        open_nodes = [(0, np.arange(len(vectors)))]
        while open_nodes:
            node, rows = open_nodes.pop()
            kids = self.children[node]
            if len(kids) and len(rows):
                nearest = _nearest(lifted[rows], self.centres[kids])
                open_nodes += [(kid, rows[nearest == i]) for i, kid in enumerate(kids)]
            else:
                leaves[rows] = node
        return leaves

    def leaves_by_nearness(self, query: np.ndarray):
        """All leaves, best bin first: a priority queue always opens the nearest node seen so far."""
        aim = np.append(query * (self.longest / np.linalg.norm(query)), 0.0)
        queue = [(0.0, 0)]
        while queue:
            node = heapq.heappop(queue)[1]
            kids = self.children[node]
            if len(kids):
                for distance, kid in zip(((self.centres[kids] - aim) ** 2).sum(axis=1).tolist(), kids.tolist()):
                    heapq.heappush(queue, (distance, kid))
            else:
                yield node


def _nearest(vectors: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return ((centres**2).sum(axis=1) - 2 * vectors @ centres.T).argmin(axis=1)


def _k_means(vectors: np.ndarray, k: int, rng: np.random.Generator, steps: int = 10) -> tuple[np.ndarray, np.ndarray]:
    """Centres and the nearest of them for each vector; unused centres stay where they are."""
    centres = vectors[rng.choice(len(vectors), min(k, len(vectors)), replace=False)]
    for _ in range(steps):
        nearest = _nearest(vectors, centres)
        for i in np.unique(nearest):
            centres[i] = vectors[nearest == i].mean(axis=0)
    return centres, _nearest(vectors, centres)
