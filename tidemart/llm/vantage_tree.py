"""Vantage-point tree over 64-bit fingerprints under Hamming distance.

A node holds a vantage point and a radius: fingerprints within the radius go to
its near side, the others to its far side. By the triangle inequality a search
ball that lies wholly on one side cannot have a member on the other, so that
side is pruned. Routing works on whole arrays at once, one tree level per step.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class VantageTree:
    """A complete binary tree in heap order; leaves are numbered from 0."""

    depth: int
    points: np.ndarray
    radii: np.ndarray

    @classmethod
    def build(cls, sample: np.ndarray, leaf_size: int, seed: int = 7) -> VantageTree:
        """Split ``sample`` at median distances until leaves hold about ``leaf_size``."""
        depth = max(0, int(np.ceil(np.log2(max(len(sample), 1) / leaf_size))))
        points, radii = np.zeros(2**depth, np.uint64), np.zeros(2**depth, np.int64)
        rng = np.random.default_rng(seed)
        members = {1: sample}
        for node in range(1, 2**depth):
            own = members.pop(node)
            if len(own):
                points[node] = own[rng.integers(len(own))]
                distance = np.bitwise_count(own ^ points[node])
                radii[node] = int(np.median(distance))
            else:
                distance = np.zeros(0, np.int64)
            near = distance <= radii[node]
            members[2 * node], members[2 * node + 1] = own[near], own[~near]
        return cls(depth, points, radii)

    def route(self, fingerprints: np.ndarray, reach: int = 0) -> tuple[np.ndarray, np.ndarray]:
        """Index and leaf of every leaf that a fingerprint's ball of radius ``reach`` overlaps."""
        index, node = np.arange(len(fingerprints)), np.ones(len(fingerprints), np.int64)
        for _ in range(self.depth):
            distance = np.bitwise_count(fingerprints[index] ^ self.points[node]).astype(np.int64)
            near, far = distance - reach <= self.radii[node], distance + reach > self.radii[node]
            index = np.concatenate((index[near], index[far]))
            node = np.concatenate((2 * node[near], 2 * node[far] + 1))
        return index, node - 2**self.depth


def pairs_within(points: np.ndarray, queries: np.ndarray, reach: int, leaf_size: int = 128):
    """All pairs of a query and a point at most ``reach`` bits apart, as two index arrays, in parts."""
    tree = VantageTree.build(points, leaf_size)
    home, home_leaf = tree.route(points)
    order = np.argsort(home_leaf, kind="stable")
    home, starts = home[order], np.searchsorted(home_leaf[order], np.arange(2**tree.depth + 1))
    for at in range(0, len(queries), 4096):
        visitor, leaf = tree.route(queries[at : at + 4096], reach)
        order = np.argsort(leaf, kind="stable")
        visitor, leaf = visitor[order] + at, leaf[order]
        cuts = np.flatnonzero(np.diff(leaf)) + 1
        for group in np.split(np.arange(len(leaf)), cuts):
            if not len(group):
                continue
            there = home[starts[leaf[group[0]]] : starts[leaf[group[0]] + 1]]
            for part in np.array_split(there, len(there) // 4096 + 1):
                close = np.bitwise_count(queries[visitor[group], None] ^ points[part]) <= reach
                q, p = np.nonzero(close)
                yield visitor[group][q], part[p]
