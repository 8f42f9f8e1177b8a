"""Equal-area point sampling to estimate how much of a polygon is covered by discs."""

from __future__ import annotations

import numpy as np

NUM_SCAN_LINES = 160
POINTS_PER_LINE = 128

_INVERSE_GOLDEN_RATIO = (5**0.5 - 1) / 2
_MAX_CROSSINGS_PER_BATCH = 2**23


class AreaSample:
    """Evenly distributed sample points inside the polygon defined by `rings` (even-odd rule).

    The points lie on horizontal scan lines that divide the polygon into bands of equal area. Unlike
    a grid over the bounding box, this samples thin shapes and distant parts proportionally.

    Attributes:
        area: The polygon's area.
    """

    def __init__(self, rings: list[np.ndarray]) -> None:
        self._starts = np.concatenate(rings)
        self._ends = np.concatenate([np.roll(ring, -1, axis=0) for ring in rings])
        # Between consecutive vertex heights, the width changes linearly unless edges intersect.
        heights = np.unique(self._starts[:, 1])
        subdivisions = max(1, 4 * NUM_SCAN_LINES // len(heights))
        positions = np.arange((len(heights) - 1) * subdivisions + 1) / subdivisions
        band_edges = np.interp(positions, np.arange(len(heights)), heights)
        midpoints = (band_edges[:-1] + band_edges[1:]) / 2
        max_crossings = len(midpoints) * len(self._starts)
        batches = np.array_split(
            midpoints, 1 + max_crossings // _MAX_CROSSINGS_PER_BATCH
        )
        widths = np.concatenate([self._widths(batch) for batch in batches])
        cum_area = np.concatenate([[0], np.cumsum(widths * np.diff(band_edges))])
        self.area = float(cum_area[-1])

        self._y = np.interp(
            (np.arange(NUM_SCAN_LINES) + 0.5) / NUM_SCAN_LINES * self.area,
            cum_area,
            band_edges,
        )
        lines, west, east = self._spans(self._y)
        cum_length = np.concatenate([[0], np.cumsum(east - west)])
        line_offsets = np.searchsorted(lines, np.arange(NUM_SCAN_LINES + 1))
        jitter = (np.arange(NUM_SCAN_LINES)[:, None] * _INVERSE_GOLDEN_RATIO + 0.5) % 1
        fractions = (np.arange(POINTS_PER_LINE) + jitter) / POINTS_PER_LINE
        distances = (
            cum_length[line_offsets[:-1], None]
            + fractions * np.diff(cum_length[line_offsets])[:, None]
        )
        span_indices = np.searchsorted(cum_length, distances, side="right") - 1
        self._x = (
            np.append(west, np.inf)[span_indices] + distances - cum_length[span_indices]
        )

    def covered(self, x: np.ndarray, y: np.ndarray, radius: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the sample points that lie inside any of the discs."""
        coverage_deltas = np.zeros((NUM_SCAN_LINES, POINTS_PER_LINE + 1), np.int32)
        half_chord_sq = radius**2 - (self._y[:, None] - y) ** 2
        lines, discs = np.nonzero(half_chord_sq >= 0)
        half_chord = np.sqrt(half_chord_sq[lines, discs])
        for endpoint, delta in (
            (x[discs] - half_chord, 1),
            (x[discs] + half_chord, -1),
        ):
            np.add.at(
                coverage_deltas, (lines, self._points_before(lines, endpoint)), delta
            )
        return coverage_deltas.cumsum(axis=1)[:, :-1].ravel() > 0

    def _points_before(self, lines: np.ndarray, x: np.ndarray) -> np.ndarray:
        """Count the sample points left of `x` on each line, using a vectorized binary search."""
        count = np.zeros(len(lines), np.intp)
        for bit in reversed(range(POINTS_PER_LINE.bit_length())):
            candidate = np.minimum(count + (1 << bit), POINTS_PER_LINE)
            count = np.where(self._x[lines, candidate - 1] < x, candidate, count)
        return count

    def _widths(self, heights: np.ndarray) -> np.ndarray:
        lines, west, east = self._spans(heights)
        return np.bincount(lines, east - west, len(heights))

    def _spans(self, heights: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the interior spans of scan lines at ascending `heights` as (line, west, east)."""
        (x1, y1), (x2, y2) = self._starts.T, self._ends.T
        start, end = (
            np.searchsorted(heights, ufunc(y1, y2))
            for ufunc in (np.minimum, np.maximum)
        )
        edges = np.repeat(np.arange(len(start)), end - start)
        lines = np.arange(len(edges)) + (end - np.cumsum(end - start))[edges]
        x = (
            x1[edges]
            + (heights[lines] - y1[edges]) / (y2 - y1)[edges] * (x2 - x1)[edges]
        )
        order = np.lexsort((x, lines))
        return lines[order[::2]], x[order[::2]], x[order[1::2]]
