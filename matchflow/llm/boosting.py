"""Small gradient-boosted trees on numpy arrays: fitting, monotonic constraints, vectorised scoring."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class Trees:
    """All trees as flat node arrays: inner nodes name a feature, leaves point to themselves."""

    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray
    roots: np.ndarray
    depth: int
    base: float

    def probability(self, x: np.ndarray) -> np.ndarray:
        """Chance of label 1 for each row of ``x``; all rows walk down all trees level by level."""
        at = np.broadcast_to(self.roots, (len(x), len(self.roots)))
        rows = np.arange(len(x))[:, None]
        for _ in range(self.depth):
            at = np.where(x[rows, self.feature[at]] <= self.threshold[at], self.left[at], self.right[at])
        return 1 / (1 + np.exp(-(self.base + self.value[at].sum(1))))


def fit(x: np.ndarray, y: np.ndarray, constraints: list[int], trees: int = 60, depth: int = 3,
        rate: float = 0.2, bins: int = 64, least: int = 10, ridge: float = 1.0) -> Trees:
    """Fit trees to the log loss of labels ``y`` (0 or 1).

    ``constraints`` has one entry per feature: 1 if the score may only rise with it, -1 if only fall, else 0.
    A split that breaks its constraint is not taken, and the middle between its two values bounds
    everything below it, so the whole model is monotonic. With one class only, there are no splits.
    """
    cuts = [np.unique(np.quantile(c, np.linspace(0, 1, bins + 1)[1:-1])) if len(c) else np.zeros(0) for c in x.T]
    binned = np.stack([np.searchsorted(c, v, side="left") for c, v in zip(cuts, x.T)], 1) if len(x) else x.astype(int)
    share = np.clip(y.mean() if len(y) else 0.5, 1e-3, 1 - 1e-3)
    base = float(np.log(share / (1 - share)))
    nodes: list[list] = []
    roots, margin = [], np.full(len(x), base)

    def grow(rows: np.ndarray, g: np.ndarray, h: np.ndarray, level: int, low: float, high: float) -> int:
        here = len(nodes)
        own = float(np.clip(-g[rows].sum() / (h[rows].sum() + ridge), low, high))
        nodes.append([0, np.inf, here, here, own * rate])
        best = (1e-6, None)
        if level < depth and len(rows) >= 2 * least:
            for f, c in enumerate(cuts):
                if not len(c):
                    continue
                b = binned[rows, f]
                gs, hs, ns = (np.cumsum(np.bincount(b, w, len(c) + 1))[:-1] for w in (g[rows], h[rows], None))
                gr, hr = g[rows].sum() - gs, h[rows].sum() - hs
                vl, vr = (np.clip(-a / (q + ridge), low, high) for a, q in ((gs, hs), (gr, hr)))
                gain = -(gs * vl + (hs + ridge) * vl ** 2 / 2 + gr * vr + (hr + ridge) * vr ** 2 / 2) + (
                    g[rows].sum() * own + (h[rows].sum() + ridge) * own ** 2 / 2)
                gain[(ns < least) | (len(rows) - ns < least) | (constraints[f] * (vr - vl) < 0)] = 0
                k = int(gain.argmax())
                if gain[k] > best[0]:
                    best = (gain[k], (f, k, (vl[k] + vr[k]) / 2))
        if best[1] is None:
            margin[rows] += own * rate
            return here
        f, k, middle = best[1]
        to_left = binned[rows, f] <= k
        bounds = {1: ((low, middle), (middle, high)), -1: ((middle, high), (low, middle)), 0: ((low, high),) * 2}[constraints[f]]
        nodes[here][:4] = [f, cuts[f][k], grow(rows[to_left], g, h, level + 1, *bounds[0]),
                           grow(rows[~to_left], g, h, level + 1, *bounds[1])]
        return here

    for _ in range(trees if 0 < y.sum() < len(y) else 0):
        p = 1 / (1 + np.exp(-margin))
        roots.append(grow(np.arange(len(x)), p - y, p * (1 - p), 0, -4.0, 4.0))
    columns = list(zip(*nodes)) or [()] * 5
    kinds = (np.int64, float, np.int64, np.int64, float)
    return Trees(*(np.array(c, k) for c, k in zip(columns, kinds)), np.array(roots, np.int64), depth, base)
