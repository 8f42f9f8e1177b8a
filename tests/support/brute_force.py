"""Brute-force reference implementations of geometry and graph algorithms."""

from __future__ import annotations

from collections import defaultdict
from fractions import Fraction

import numpy as np


def pairwise_distances_m(lat, lon, other_lat, other_lon) -> np.ndarray:
    """Return the matrix of haversine distances, in meters, between two sets of points."""
    lat = np.asarray(lat)[:, None]
    lon = np.asarray(lon)[:, None]
    other_lat = np.asarray(other_lat)
    other_lon = np.asarray(other_lon)
    delta_lat = np.radians(other_lat - lat)
    delta_lon = np.radians(other_lon - lon)
    cos_lat_product = np.cos(np.radians(lat)) * np.cos(np.radians(other_lat))
    haversine = (
        np.sin(delta_lat / 2) ** 2 + cos_lat_product * np.sin(delta_lon / 2) ** 2
    )
    return 2 * 6_371_000 * np.arcsin(np.sqrt(haversine.clip(max=1)))


def contains(rings, x: float, y: float) -> bool:
    """Test point-in-polygon by exact northward ray casting (even-odd rule), excluding the boundary."""
    x, y, inside = Fraction(x), Fraction(y), False
    for ring in rings or []:
        vertices = [(Fraction(px), Fraction(py)) for px, py in ring]
        for edge in zip(vertices, vertices[1:] + vertices[:1]):
            (x1, y1), (x2, y2) = sorted(edge)
            if x1 == x2 == x and y1 <= y <= y2:
                return False
            if x1 <= x <= x2 and x1 < x2:
                intersection_y = y1 + (y2 - y1) * (x - x1) / (x2 - x1)
                if intersection_y == y:
                    return False
                inside ^= intersection_y > y and x < x2
    return inside


def components(edges) -> dict:
    """Map each node in the edge list to the smallest node in its connected component."""
    adjacency = defaultdict(list)
    for a, b in edges:
        adjacency[a].append(b)
        adjacency[b].append(a)
    labels = {}
    for root in sorted(adjacency):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in labels:
                labels[node] = root
                stack += adjacency[node]
    return labels


def density_clusters(points, radius_m: float, min_points: int) -> list[tuple]:
    """Run DBSCAN on (key, latitude, longitude) points and return sorted (key, role, cluster) rows."""
    keys, lat, lon = zip(*points)
    neighbors = [
        np.flatnonzero(pairwise_distances_m([y], [x], lat, lon)[0] <= radius_m)
        for _, y, x in points
    ]
    core_indices = {
        i for i, neighborhood in enumerate(neighbors) if len(neighborhood) >= min_points
    }
    labels = components(
        (keys[i], keys[j])
        for i in core_indices
        for j in neighbors[i]
        if j in core_indices
    )
    result = []
    for i, key in enumerate(keys):
        cluster = min(
            (labels[keys[j]] for j in neighbors[i] if j in core_indices), default=None
        )
        role = "core" if i in core_indices else "noise" if cluster is None else "border"
        result.append((key, role, cluster))
    return sorted(result)


def area_under_roc(labels, scores) -> float:
    """Return ROC AUC: the probability that a positive outscores a negative, counting ties as half."""
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    return (np.sign(scores[labels == 1, None] - scores[labels == 0]).mean() + 1) / 2
