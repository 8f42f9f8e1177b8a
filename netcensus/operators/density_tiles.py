"""Density clustering within overlapping tiles, which avoids shuffling or materializing site pairs."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from netcensus.functions.columns import sql_double
from netcensus.functions.sphere import (
    AXES,
    EARTH_RADIUS_M,
    TOLERANCE_M,
    arc_to_chord_m,
    with_cartesian,
)

SITE_COLUMNS = ["lat", "lon", "smallest", "points"]

# Tile side length, in multiples of the radius.
_TILE_SIZE_IN_RADII = 32

# Approximate number of site pairs that a task compares per batch.
_MAX_PAIRS_PER_BATCH = 2**18


def cube_side_m(radius_m: float) -> float:
    """Return the side length of a cubic cell in which any two points are within `radius_m`."""
    return (arc_to_chord_m(radius_m) - TOLERANCE_M) / math.sqrt(3)


def cluster_within_tiles(
    sites: DataFrame, radius_m: float, min_points: int
) -> DataFrame:
    """Cluster each tile plus a halo of `radius_m`. The number of `sites` per cell must be bounded.

    Returns `SITE_COLUMNS` with one row per local cluster (`group`) that has a core site within the
    radius, or a null `group` if there is none. `core` indicates whether the site itself is core
    within that tile. A group's ID is the `smallest` key of its core sites.
    """
    chord_m = arc_to_chord_m(radius_m)
    cell_size_m = cube_side_m(radius_m)

    def expand_counts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each index `i` repeated `counts[i]` times, and the 0-based offset of each repeat."""
        index = np.repeat(np.arange(len(counts)), counts)
        return index, np.arange(len(index)) - (counts.cumsum() - counts)[index]

    def build_grid_index(coords: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each site's cell ID and the pairs of cells that may contain neighbouring sites."""
        cells = np.floor(coords / cell_size_m).astype(np.int64)
        cells -= cells.min(axis=1, keepdims=True)
        width, deltas = cells.max() + 5, np.arange(-2, 3)
        cell_keys, cell_ids = np.unique(
            [width**2, width, 1] @ cells, return_inverse=True
        )
        range_centres = np.add.outer(
            cell_keys, np.add.outer(deltas * width, deltas) * width
        ).ravel()
        range_starts = cell_keys.searchsorted(range_centres - 2)
        range_index, offset = expand_counts(
            cell_keys.searchsorted(range_centres + 3) - range_starts
        )
        return cell_ids, np.stack(
            [range_index // len(deltas) ** 2, range_starts[range_index] + offset]
        )

    def cluster_tile(tile: pa.Table) -> pa.Table:
        tile = tile.select(SITE_COLUMNS).sort_by("smallest")
        lat, lon, point_counts = (
            tile[name].to_numpy() for name in ("lat", "lon", "points")
        )
        lat_rad = np.radians(lat)
        lon_rad = np.radians(lon)
        cos_lat = np.cos(lat_rad)
        coords = EARTH_RADIUS_M * np.stack(
            [cos_lat * np.cos(lon_rad), cos_lat * np.sin(lon_rad), np.sin(lat_rad)]
        )
        cell_ids, neighbour_cells = build_grid_index(coords)
        sites_by_cell, root = cell_ids.argsort(), np.arange(cell_ids.max() + 1)

        def is_within_radius(i: np.ndarray, j: np.ndarray) -> np.ndarray:
            distance = np.sqrt(sum((axis[i] - axis[j]) ** 2 for axis in coords))
            in_radius = distance <= chord_m
            is_borderline = abs(distance - chord_m) <= TOLERANCE_M
            i, j = i[is_borderline], j[is_borderline]
            hav_lat, hav_lon = (
                np.sin(np.radians(angle[j] - angle[i]) / 2) ** 2 for angle in (lat, lon)
            )
            half_angle = np.arcsin(
                np.sqrt(np.minimum(hav_lat + cos_lat[i] * cos_lat[j] * hav_lon, 1))
            )
            in_radius[is_borderline] = 2 * EARTH_RADIUS_M * half_angle <= radius_m
            return in_radius

        def get_cell_members(
            mask: np.ndarray, cells: np.ndarray, limit: int
        ) -> tuple[np.ndarray, ...]:
            sizes = np.bincount(cell_ids[mask], minlength=len(root))
            starts = sizes.cumsum() - sizes
            return (
                sites_by_cell[mask[sites_by_cell]],
                starts[cells],
                np.minimum(sizes[cells], limit),
            )

        def iter_neighbour_pairs(
            left: np.ndarray,
            right: np.ndarray,
            cell_pairs: np.ndarray,
            limit: int = len(tile),
        ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
            """Yield batches of neighbouring (`left`, `right`) sites, using the first `limit` per cell."""
            left, left_start, left_size = get_cell_members(left, cell_pairs[0], limit)
            right, right_start, right_size = get_cell_members(
                right, cell_pairs[1], limit
            )
            pair_counts = left_size * right_size
            non_empty = np.flatnonzero(pair_counts)
            split_indices = (
                np.flatnonzero(
                    np.diff(pair_counts[non_empty].cumsum() // _MAX_PAIRS_PER_BATCH)
                )
                + 1
            )
            for batch in np.split(non_empty, split_indices):
                index, offset = expand_counts(pair_counts[batch])
                row, column = np.divmod(offset, right_size[batch][index])
                i = left[left_start[batch][index] + row]
                j = right[right_start[batch][index] + column]
                in_radius = is_within_radius(i, j)
                yield i[in_radius], j[in_radius]

        is_dense = np.bincount(cell_ids, point_counts)[cell_ids] >= min_points
        neighbour_counts = np.zeros(len(tile))
        for i, j in iter_neighbour_pairs(
            ~is_dense, np.ones_like(is_dense), neighbour_cells
        ):
            neighbour_counts += np.bincount(i, point_counts[j], len(tile))
        is_core = is_dense | (neighbour_counts >= min_points)

        # Union-find over cells. A few sites per cell are enough to connect most cells, so only the
        # pairs that remain disconnected are compared exhaustively.
        disconnected = neighbour_cells[:, neighbour_cells[0] < neighbour_cells[1]]
        for limit in (1, 8, len(tile)):
            disconnected = disconnected[
                :, root[disconnected[0]] != root[disconnected[1]]
            ]
            for i, j in iter_neighbour_pairs(is_core, is_core, disconnected, limit):
                a, b = root[cell_ids[i]], root[cell_ids[j]]
                while (a != b).any():
                    np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
                    while (root[root] != root).any():
                        root = root[root]
                    a, b = root[a], root[b]

        min_core_site = np.full(len(root), len(tile))
        np.minimum.at(min_core_site, root[cell_ids[is_core]], np.flatnonzero(is_core))
        border_keys = [
            np.unique(i * len(root) + root[cell_ids[j]])
            for i, j in iter_neighbour_pairs(~is_core, is_core, neighbour_cells)
        ]
        border_sites, border_roots = np.divmod(
            np.unique(np.concatenate(border_keys)), len(root)
        )
        other_sites = np.delete(np.arange(len(tile)), border_sites)
        site = np.r_[border_sites, other_sites]
        group = min_core_site[np.r_[border_roots, root[cell_ids[other_sites]]]]
        is_noise = np.r_[np.zeros(len(border_sites), bool), ~is_core[other_sites]]
        result = tile.take(site).append_column("core", pa.array(is_core[site]))
        return result.append_column(
            "group", tile["smallest"].take(pa.array(group, mask=is_noise))
        )

    tile_size = sql_double(_TILE_SIZE_IN_RADII * chord_m)
    halo = sql_double(chord_m + TOLERANCE_M)
    tile_cols = [f"tile_{axis}" for axis in AXES]
    tiled_sites = with_cartesian(sites.select(*SITE_COLUMNS))
    for tile_col, axis in zip(tile_cols, AXES):
        first = f"floor(({axis} - {halo}) / {tile_size})"
        last = f"floor(({axis} + {halo}) / {tile_size})"
        tiled_sites = tiled_sites.withColumn(
            tile_col, F.expr(f"explode(sequence({first}, {last}))")
        )
    key_type = sites.schema["smallest"].dataType.simpleString()
    schema = f"lat double, lon double, smallest {key_type}, points bigint, core boolean, group {key_type}"
    return (
        tiled_sites.drop(*AXES).groupBy(*tile_cols).applyInArrow(cluster_tile, schema)
    )
