"""Gradient-boosted trees in numpy: fitted on a bounded sample, scored as flat node arrays."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class Trees:
    """All trees in one set of arrays; a node whose ``feature`` is -1 is a leaf.

    ``left`` and ``left + 1`` are a node's children; a row goes left when its
    feature is at most ``limit``.
    """

    feature: np.ndarray
    limit: np.ndarray
    left: np.ndarray
    value: np.ndarray
    roots: np.ndarray
    depth: int

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row, all rows stepping down a tree together."""
        total = np.zeros(len(rows))
        every = np.arange(len(rows))
        for root in self.roots:
            node = np.full(len(rows), root)
            for _ in range(self.depth):
                feature = self.feature[node]
                right = rows[every, np.maximum(feature, 0)] > self.limit[node]
                node = np.where(feature < 0, node, self.left[node] + right)
            total += self.value[node]
        return 1 / (1 + np.exp(-total))


def fit(rows: np.ndarray, labels: np.ndarray, monotone: np.ndarray, trees: int = 60, depth: int = 4,
        rate: float = 0.2, bins: int = 64, smooth: float = 1.0, least: float = 5.0) -> Trees:
    """Boost trees for the logistic loss.

    ``monotone`` has 1 (the score may only rise with the feature), -1 (only
    fall) or 0 per feature.  A split against its sign is refused, and the
    middle of its two children bounds all leaves below either, so the
    constraint holds for whole trees and their sum.  Without both labels every
    score is the share of label 1, smoothed.
    """
    share = (labels.sum() + 0.5) / (len(labels) + 1)
    nodes: list[list[float]] = [[-1, 0.0, 0, float(np.log(share / (1 - share)))]]
    roots = [0]
    if len(np.unique(labels)) == 2:
        cuts = [np.unique(np.quantile(c, np.linspace(0, 1, bins + 1)[1:-1])) for c in rows.T]
        binned = np.stack([np.searchsorted(c, x, side="left") for c, x in zip(cuts, rows.T, strict=True)], axis=1)
        margin = np.full(len(rows), nodes[0][3])
        for _ in range(trees):
            guess = 1 / (1 + np.exp(-margin))
            slope, curve = labels - guess, guess * (1 - guess)
            roots.append(len(nodes))
            nodes.append([-1, 0.0, 0, 0.0])
            queue = [(roots[-1], np.arange(len(rows)), 0, -np.inf, np.inf)]
            while queue:
                at, own, level, low, high = queue.pop()
                g, h = slope[own].sum(), curve[own].sum()
                best = (1e-6, -1, 0, 0.0)
                for f, limits in enumerate(cuts if level < depth else []):
                    if not len(limits):
                        continue
                    gl = np.cumsum(np.bincount(binned[own, f], slope[own], len(limits) + 1))[:-1]
                    hl = np.cumsum(np.bincount(binned[own, f], curve[own], len(limits) + 1))[:-1]
                    a = np.clip(gl / (hl + smooth), low, high)
                    b = np.clip((g - gl) / (h - hl + smooth), low, high)
                    gain = (gl * a - a * a * (hl + smooth) / 2 + (g - gl) * b - b * b * (h - hl + smooth) / 2
                            - g * g / (h + smooth) / 2)
                    gain[((b - a) * monotone[f] < 0) | (hl < least / 4) | (h - hl < least / 4)] = -1
                    k = int(gain.argmax())
                    if gain[k] > best[0]:
                        best = (gain[k], f, k, (a[k] + b[k]) / 2)
                _, f, k, middle = best
                if f < 0:
                    nodes[at][3] = rate * float(np.clip(g / (h + smooth), low, high))
                    margin[own] += nodes[at][3]
                    continue
                nodes[at][:3] = [f, float(cuts[f][k]), len(nodes)]
                nodes += [[-1, 0.0, 0, 0.0], [-1, 0.0, 0, 0.0]]
                goes_left = binned[own, f] <= k
                sides = [(low, high), (low, high)]
                if monotone[f]:
                    sides = [(low, middle), (middle, high)][::int(monotone[f])]
                queue += [(len(nodes) - 2, own[goes_left], level + 1, *sides[0]),
                          (len(nodes) - 1, own[~goes_left], level + 1, *sides[1])]
    feature, limit, left, value = zip(*nodes, strict=True)
    return Trees(np.array(feature, np.int64), np.array(limit), np.array(left, np.int64), np.array(value),
                 np.array(roots), depth)
