"""Brute-force, single-machine reference implementations of the graph and model computations."""

from __future__ import annotations

from collections.abc import Hashable, Iterable, Sequence

import numpy as np
import pandas as pd


def components(edges: Iterable[tuple[Hashable, Hashable]]) -> list[frozenset]:
    component_by_node: dict[Hashable, set] = {}
    for left, right in edges:
        endpoint_components = [
            component_by_node.setdefault(node, {node}) for node in (left, right)
        ]
        smaller, larger = sorted(endpoint_components, key=len)
        if smaller is not larger:
            larger |= smaller
            component_by_node |= dict.fromkeys(smaller, larger)
    unique_components = {
        id(component): component for component in component_by_node.values()
    }
    return [frozenset(component) for component in unique_components.values()]


def pagerank(edges: Iterable[tuple[Hashable, Hashable]], damping: float = 0.85) -> dict:
    """Return PageRank of a bipartite graph's left nodes by power iteration to machine precision."""
    node_ids: dict[tuple, int] = {}
    endpoints = np.array(
        [
            [node_ids.setdefault(key, len(node_ids)) for key in enumerate(edge)]
            for edge in set(edges)
        ]
    )
    sources, targets = np.concatenate([endpoints, endpoints[:, ::-1]]).T
    degrees, scores = np.bincount(sources), np.zeros(len(node_ids))
    for _ in range(250):
        inflow = np.bincount(targets, (scores / degrees)[sources])
        scores = (1 - damping) / len(node_ids) + damping * inflow
    return {
        node: scores[index] for (side, node), index in node_ids.items() if side == 0
    }


def area_under_roc(labels: Sequence[bool], scores: Sequence[float]) -> float:
    labels = np.array(labels)
    scores = np.array(scores)
    return (np.sign(np.subtract.outer(scores[labels], scores[~labels])).mean() + 1) / 2


def residuals(design: np.ndarray, values: np.ndarray) -> np.ndarray:
    return values - design @ np.linalg.lstsq(design, values)[0]


def clustered_fit(x: Sequence[float], y: Sequence[float], clusters: Sequence) -> tuple:
    """Return the no-intercept OLS slope, clustered standard error, row count and cluster count."""
    x, y = np.array(x), np.array(y)
    slope = x @ y / (x @ x)
    scores = pd.Series(x * (y - slope * x)).groupby(np.array(clusters)).sum()
    return float(slope), float(np.sqrt(scores @ scores) / (x @ x)), len(x), len(scores)


def fixed_effects_slope(
    x: pd.Series, y: pd.Series, effects: Sequence[pd.Series]
) -> tuple:
    """Run ``clustered_fit`` controlling for fixed-effect dummies, clustered by the first effect."""
    design = np.hstack([pd.get_dummies(effect) for effect in effects]).astype(float)
    x, y = (residuals(design, values.to_numpy(float)) for values in (x, y))
    return clustered_fit(x, y, effects[0])
