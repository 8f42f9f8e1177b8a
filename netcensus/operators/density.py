"""Exact density clustering (DBSCAN) on the sphere, with cost linear in the number of positions.

Space is divided into cubic cells small enough that any two points in a cell are within the radius.
A cell with at least `min_points` points is dense (`crowded`): all its points are core, with no
distance computation. Only the few sites in sparse cells need a neighbourhood query, and two dense
cells are connected if any pair of their sites is within the radius. This is the grid method of Gan
and Tao, "DBSCAN revisited".

A site is a distinct position. Sites are clustered per tile, and local clusters that share a core
site are then merged. Hot cells, which have too many sites for this, are excluded from the tiles.
They and their neighbourhoods are clustered with joins and a nearest-neighbour search, which scale
to any number of tasks. Each node of that graph is either a dense cell or a site in a sparse cell.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from netcensus.functions.columns import sql_double, union_all
from netcensus.functions.sphere import (
    AXES,
    TOLERANCE_M,
    bounding_box_aggregates,
    haversine_distance_m,
    distance_to_box,
    with_cartesian,
)
from netcensus.operators.components import connected_components, with_component
from netcensus.operators.density_tiles import (
    SITE_COLUMNS,
    cube_side_m,
    cluster_within_tiles,
)
from netcensus.operators.joins import LookupTable
from netcensus.operators.nearest import find_nearest
from netcensus.workspace import checkpoint, checkpoint_with_metrics, run_concurrently

_POSITION_COLUMNS = ["lat", "lon"]
_CELL_COLUMNS = [f"cell_{axis}" for axis in AXES]

# Side length of the grid cells used as neighbour join keys, in multiples of the search radius.
_CELL_SIZE_IN_RADII = 4

# Cells with more sites than this are hot. The rest total at most about two million sites per tile.
_PACKED_SITES = 256

# Maximum number of cells spanned by twice the radius.
_SURROUNDING_CUBES = 4


def density_clusters(
    points: DataFrame, key: str, radius_m: float, min_points: int
) -> DataFrame:
    """Return the DBSCAN `role` and `cluster` of each point, given `lat`, `lon` and a unique `key`.

    A point is 'core' if at least `min_points` points, including itself, are within `radius_m`;
    'border' if it is not core but is within `radius_m` of a core point; and 'noise' otherwise.
    Neighbouring core points share a cluster, whose ID is its smallest core key. A border point gets
    the smallest cluster ID among its core neighbours. `points` is scanned several times.
    """
    points = points.select(
        key, *[F.col(name).cast("double") for name in _POSITION_COLUMNS]
    )
    has_position = F.expr("coalesce(abs(lat + lon) < double('inf'), false)")
    by_position = points.filter(has_position).groupBy(*_POSITION_COLUMNS)
    sites = checkpoint(
        by_position.agg(F.min(key).alias("smallest"), F.count("*").alias("points"))
    )
    roles = _merge_tile_clusters(_groups(sites, radius_m, min_points))

    # Most sites have a single point and already hold its key, so only the rest need a join.
    single_point = roles.filter("points = 1").select(
        F.col("smallest").alias(key), "role", "cluster"
    )
    multi_point = LookupTable(
        roles.filter("points > 1").drop("smallest", "points"), _POSITION_COLUMNS
    )
    invalid_points = points.filter(~has_position).selectExpr(key, "'noise' AS role")
    return union_all(
        [
            single_point,
            multi_point.join(points).drop(*_POSITION_COLUMNS),
            invalid_points,
        ]
    )


def _groups(sites: DataFrame, radius_m: float, min_points: int) -> DataFrame:
    """Compute local clusters like `cluster_within_tiles`, with no limit on site density."""
    cell_size = sql_double(cube_side_m(radius_m))
    cell_exprs = {
        cell: F.expr(f"floor({axis} / {cell_size})")
        for cell, axis in zip(_CELL_COLUMNS, AXES)
    }
    sites = with_cartesian(sites).withColumns(cell_exprs)
    cell_counts = sites.groupBy(*_CELL_COLUMNS).count()
    hot_cells = LookupTable(
        cell_counts.filter(F.col("count") > _PACKED_SITES).drop("count"), _CELL_COLUMNS
    )
    if not hot_cells.size:
        return cluster_within_tiles(sites, radius_m, min_points)

    # Tiles undercount the neighbours of sites near a hot cell, so the join-based path also takes
    # those sites and everything within their radius.
    block_cols = [f"block_{axis}" for axis in AXES]
    hot_blocks = hot_cells.table
    for block, cell in zip(block_cols, _CELL_COLUMNS):
        block_index = F.floor(F.col(cell) / _SURROUNDING_CUBES)
        hot_blocks = hot_blocks.withColumn(
            block, F.explode(F.sequence(block_index - 1, block_index + 1))
        )
        sites = sites.withColumn(block, block_index)
    nearby_sites = LookupTable(
        hot_blocks.select(*block_cols).distinct(), block_cols
    ).join(sites, "semi")
    tile_clusters = cluster_within_tiles(
        hot_cells.join(sites, "anti"), radius_m, min_points
    )
    return tile_clusters.unionByName(
        _cluster_with_joins(nearby_sites.drop(*block_cols), radius_m, min_points)
    )


def _merge_tile_clusters(local_clusters: DataFrame) -> DataFrame:
    """Merge the per-tile results into a final `role` and `cluster` for each site."""
    sites = checkpoint(
        local_clusters.groupBy(*SITE_COLUMNS).agg(
            F.expr(
                "if(any(core), 'core', if(count(group) > 0, 'border', 'noise')) AS role"
            ),
            F.collect_set("group").alias("groups"),
        )
    )
    shared_core = sites.filter("role = 'core' AND size(groups) > 1")
    edges = shared_core.selectExpr(
        "array_min(groups) AS a", "explode(groups) AS b"
    ).distinct()
    cluster_ids = LookupTable(
        connected_components(checkpoint(edges)).toDF("group", "cluster"), ["group"]
    )

    def resolve_cluster_id(df: DataFrame, group: Column) -> DataFrame:
        joined = cluster_ids.join(
            df.select(*SITE_COLUMNS, "role", group.alias("group")), "left"
        )
        return joined.selectExpr(
            *SITE_COLUMNS, "role", "coalesce(cluster, group) AS cluster"
        )

    is_ambiguous = F.expr("role = 'border' AND size(groups) > 1")
    candidates = resolve_cluster_id(
        sites.filter(is_ambiguous), F.explode("groups")
    ).groupBy(*SITE_COLUMNS, "role")
    return resolve_cluster_id(sites.filter(~is_ambiguous), F.array_min("groups")).union(
        candidates.agg(F.min("cluster"))
    )


def _cluster_with_joins(
    sites: DataFrame, radius_m: float, min_points: int
) -> DataFrame:
    """Use joins to compute the output of `cluster_within_tiles`, treating all `sites` as one tile."""
    sites = _with_node_ids(sites, min_points)
    (pairs, non_core_nodes), dense_edges = run_concurrently(
        sites.sparkSession,
        lambda: _find_sparse_site_neighbours(sites, radius_m, min_points),
        lambda: _link_dense_nodes(sites.filter("crowded"), radius_m),
    )
    # A non-core node is a single site, so join on `site`: dense cells make `node` a skewed key.
    core_sites, non_core_sites = (
        sites.join(non_core_nodes.toDF("site"), "site", how) for how in ("anti", "semi")
    )
    sparse_edges = (
        pairs.filter("other_crowded OR other_node < node")
        .join(non_core_nodes, "node", "anti")
        .join(non_core_nodes.toDF("other_node"), "other_node", "anti")
        .selectExpr("node AS a", "other_node AS b")
    )
    clusters = LookupTable(
        _assign_cluster_ids(core_sites, checkpoint(sparse_edges.union(dense_edges))),
        ["node"],
    )

    core_members = core_sites.selectExpr(*SITE_COLUMNS, "node", "true AS core")
    border_candidates = (
        pairs.drop("points").join(non_core_sites, "node").filter("other_node != node")
    )
    members = clusters.join(
        core_members.union(
            border_candidates.selectExpr(*SITE_COLUMNS, "other_node", "false")
        )
    )
    unassigned = non_core_sites.selectExpr(*SITE_COLUMNS, "false AS core")
    return union_all(
        [members.selectExpr(*SITE_COLUMNS, "core", "cluster AS group"), unassigned]
    )


def _with_node_ids(sites: DataFrame, min_points: int) -> DataFrame:
    """Add a unique `site` ID, a graph `node` ID and a `crowded` flag for sites in dense cells."""
    # Assign IDs from south to north so that most edges stay within one range of node IDs.
    sites = checkpoint(
        sites.repartitionByRange(*_POSITION_COLUMNS).withColumn(
            "site", F.monotonically_increasing_id()
        )
    )
    cells = sites.groupBy(*_CELL_COLUMNS).agg(
        F.min("site").alias("crowd"), F.sum("points").alias("size")
    )
    dense_cells = LookupTable(
        cells.filter(F.col("size") >= min_points).drop("size"), _CELL_COLUMNS
    )
    node_exprs = {"node": F.coalesce("crowd", "site"), "crowded": F.isnotnull("crowd")}
    return checkpoint(
        dense_cells.join(sites, "left")
        .withColumns(node_exprs)
        .drop("crowd", *_CELL_COLUMNS)
    )


def _join_candidate_neighbours(
    sparse_df: DataFrame, other_df: DataFrame, radius_m: float
) -> DataFrame:
    """Join spatially sparse rows to candidate neighbours, whose columns get the prefix `other_`."""
    cell_size = sql_double(_CELL_SIZE_IN_RADII * radius_m)
    radius = sql_double(radius_m + TOLERANCE_M)
    other_df = other_df.toDF(*[f"other_{name}" for name in other_df.columns])
    for cell, axis in zip(_CELL_COLUMNS, AXES):
        first = f"floor(({axis} - {radius}) / {cell_size})"
        last = f"floor(({axis} + {radius}) / {cell_size})"
        sparse_df = sparse_df.withColumn(
            cell, F.expr(f"explode(sequence({first}, {last}))")
        )
        other_df = other_df.withColumn(
            cell, F.expr(f"floor(other_{axis} / {cell_size})")
        )
    bbox_condition = " AND ".join(
        f"abs({axis} - other_{axis}) <= {radius}" for axis in AXES
    )
    return LookupTable(sparse_df, _CELL_COLUMNS).join(other_df, where=bbox_condition)


def _is_within_radius(radius_m: float) -> Column:
    return haversine_distance_m("lat", "lon", "other_lat", "other_lon") <= radius_m


def _find_sparse_site_neighbours(
    sites: DataFrame, radius_m: float, min_points: int
) -> tuple[DataFrame, DataFrame]:
    """Return the (`node`, `other_node`) neighbour pairs of sparse sites, and the non-core nodes.

    The number of nodes within the radius of any site is bounded, so the pair count is linear and
    neither node column is skewed.
    """
    sparse_sites = sites.filter("NOT crowded").select("node", *_POSITION_COLUMNS, *AXES)
    pairs = checkpoint(
        _join_candidate_neighbours(
            sparse_sites, sites.drop("smallest", "site"), radius_m
        )
        .filter(_is_within_radius(radius_m))
        .groupBy("node", "other_node", "other_crowded")
        .agg(F.sum("other_points").alias("points"))
    )
    neighbour_counts = pairs.groupBy("node").agg(F.sum("points").alias("points"))
    non_core_nodes = neighbour_counts.filter(F.col("points") < min_points).select(
        "node"
    )
    return pairs, LookupTable(non_core_nodes, ["node"]).hinted


def _link_dense_nodes(sites: DataFrame, radius_m: float) -> DataFrame:
    """Return edges (`a`, `b`) between dense cells that have a pair of sites within the radius."""
    first_site_aggs = [
        F.expr(f"max(if(site = node, {n}, NULL)) AS {n}")
        for n in (*_POSITION_COLUMNS, *AXES)
    ]
    dense_cells = checkpoint(
        sites.groupBy("node").agg(*first_site_aggs, *bounding_box_aggregates())
    )
    bbox_cols = [f"{agg}_{axis}" for agg in ("min", "max") for axis in AXES]
    candidates = (
        _join_candidate_neighbours(dense_cells, dense_cells, 3 * radius_m)
        .filter("other_node < node")
        .withColumnsRenamed({"other_node": "a", "node": "b"})
        .select("a", "b", *bbox_cols, _is_within_radius(radius_m).alias("settled"))
    )
    confirmed_edges = candidates.filter("settled").select("a", "b")

    # If the cells' first sites are too far apart, run a nearest-neighbour search from each site of
    # one cell against the other cell.
    unresolved = LookupTable(candidates.filter("NOT settled"), ["a"]).join(
        sites.withColumnRenamed("node", "a")
    )
    queries, metrics = checkpoint_with_metrics(
        unresolved.filter(distance_to_box() <= radius_m).select(
            "a", "b", *_POSITION_COLUMNS
        ),
        size=F.count("*"),
    )
    if not metrics["size"]:
        return confirmed_edges
    target_nodes = LookupTable(queries.select("b").distinct(), ["b"])
    targets = target_nodes.join(
        sites.selectExpr("node AS b", *_POSITION_COLUMNS, "site AS label"), "semi"
    )
    matches = find_nearest(queries, targets, within=["b"], max_m=radius_m)
    return confirmed_edges.union(
        queries.join(matches, ["b", *_POSITION_COLUMNS], "semi").select("a", "b")
    )


def _assign_cluster_ids(core_sites: DataFrame, edges: DataFrame) -> DataFrame:
    """Return the `cluster` of each core `node`: the smallest key in its connected component."""
    nodes = core_sites.groupBy("node").agg(F.min("smallest").alias("smallest"))
    components = checkpoint(with_component(nodes, "node", edges, "component"))
    cluster_ids = components.groupBy("component").agg(
        F.min("smallest").alias("cluster")
    )
    return (
        LookupTable(cluster_ids, ["component"])
        .join(components)
        .select("node", "cluster")
    )
