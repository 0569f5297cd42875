"""Seeded k-means with k-means++ starts, for the small keyword tables of one group.

This is the per-group kernel run by ``applyInPandas``: a group holds at most a
vocabulary's worth of keywords (tens of rows), so clustering it in numpy inside
one task is both exact and cheap; Spark distributes the groups.
"""

from __future__ import annotations

import numpy as np

from revlens.session import ship_by_value

ship_by_value(__name__)


def char_ngram_matrix(texts: list[str], n_min: int = 2, n_max: int = 4) -> np.ndarray:
    """Counts of character n-grams (spaces included) per text, one row per text."""
    index: dict[str, int] = {}
    rows: list[dict[int, int]] = []
    for text in texts:
        counts: dict[int, int] = {}
        norm = " ".join(text.lower().split())
        for n in range(n_min, n_max + 1):
            for i in range(len(norm) - n + 1):
                j = index.setdefault(norm[i:i + n], len(index))
                counts[j] = counts.get(j, 0) + 1
        rows.append(counts)
    mat = np.zeros((len(texts), max(len(index), 1)), dtype=float)
    for r, counts in enumerate(rows):
        for j, c in counts.items():
            mat[r, j] = c
    return mat


def _plus_plus(x: np.ndarray, k: int, rng: np.random.Generator) -> np.ndarray:
    n = x.shape[0]
    centers = [x[rng.integers(n)]]
    closest = ((x - centers[0]) ** 2).sum(axis=1)
    trials = 2 + int(np.log(k))
    for _ in range(1, k):
        total = closest.sum()
        if total <= 0:
            centers.append(x[rng.integers(n)])
            continue
        cand = rng.choice(n, size=trials, p=closest / total)
        dists = ((x[cand, None, :] - x[None, :, :]) ** 2).sum(axis=2)
        pots = np.minimum(closest[None, :], dists).sum(axis=1)
        best = int(np.argmin(pots))
        centers.append(x[cand[best]])
        closest = np.minimum(closest, dists[best])
    return np.array(centers)


def kmeans(x: np.ndarray, k: int, seed: int = 42, n_init: int = 10, max_iter: int = 300,
           tol: float = 1e-4) -> np.ndarray:
    """Cluster labels of the best of ``n_init`` seeded Lloyd runs (lowest inertia)."""
    n = x.shape[0]
    k = max(1, min(k, n))
    rng = np.random.default_rng(seed)
    threshold = tol * float(np.mean(np.var(x, axis=0))) if n > 1 else 0.0
    best_labels, best_inertia = np.zeros(n, dtype=int), np.inf
    for _ in range(n_init):
        centers = _plus_plus(x, k, rng)
        labels = np.zeros(n, dtype=int)
        for _ in range(max_iter):
            d = ((x[:, None, :] - centers[None, :, :]) ** 2).sum(axis=2)
            labels = np.argmin(d, axis=1)
            new = np.array([x[labels == c].mean(axis=0) if np.any(labels == c) else centers[c]
                            for c in range(k)])
            shift = float(((new - centers) ** 2).sum())
            centers = new
            if shift <= threshold:
                break
        d = ((x[:, None, :] - centers[None, :, :]) ** 2).sum(axis=2)
        labels = np.argmin(d, axis=1)
        inertia = float(d[np.arange(n), labels].sum())
        if inertia < best_inertia - 1e-12:
            best_labels, best_inertia = labels, inertia
    return best_labels
