"""Read and write polygon records as GeoJSON (RFC 7946) for use in GIS tools."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from netcensus.functions import plane
from netcensus.functions.columns import with_columns_once, create_small_dataframe
from netcensus.operators.segments import segment_sql
from netcensus.sources import files

_GEOMETRY_TYPE = "struct<type: string, coordinates: array<array<array<array<double>>>>>"

# Maximum distance, in degrees, at which a point is considered to lie on an edge.
_ON_EDGE_TOLERANCE = "1e-12"


def write_feature_collections(
    polygons: DataFrame, output_dir: str, partition_col: str
) -> None:
    """Write one `.geojson` file per value of `partition_col` to a new directory.

    Each record becomes a MultiPolygon feature, with all columns except `rings` as its properties.
    Files are streamed line by line, so they do not need to fit in memory.
    """
    properties = F.struct(*[name for name in polygons.columns if name != "rings"])
    feature = F.struct(
        F.lit("Feature").alias("type"), properties.alias("properties"), "geometry"
    )
    # The hash suffix disambiguates values that differ only in case or filename-unsafe characters.
    slug = F.substring(
        F.regexp_replace(F.lower(partition_col), "[^a-z0-9]+", "-"), 1, 60
    )
    features = _with_geometry(polygons).select(
        F.concat_ws(
            "-",
            F.lit(partition_col),
            slug,
            F.substring(F.sha2(partition_col, 256), 1, 12),
        ).alias("file"),
        F.to_json(feature, {"ignoreNullFields": "false"}).alias("feature"),
    )
    file_window = Window.partitionBy("file").orderBy("feature")
    is_first, is_last = (
        F.isnull(func("feature").over(file_window)) for func in (F.lag, F.lead)
    )
    line = F.concat(
        F.when(is_first, '{"type":"FeatureCollection","features":[\n').otherwise(""),
        "feature",
        F.when(is_last, "\n]}").otherwise(","),
    )
    lines = features.withColumn("line", line).sortWithinPartitions("file", "feature")
    lines.drop("feature").write.option("maxRecordsPerFile", 0).partitionBy("file").text(
        output_dir
    )

    spark = polygons.sparkSession
    for path in files.glob_paths(spark, output_dir, "file=*/part-*"):
        name = posixpath.dirname(path).rpartition("file=")[2]
        files.move_file(spark, path, f"{posixpath.dirname(path)}/{name}.geojson")


def read_features(
    spark: SparkSession, input_dir: str, properties_schema: StructType
) -> DataFrame:
    """Read the features written by `write_feature_collections`.

    Returns the property columns, `polygon_count`, `hole_count`, and `geometry` as a JSON string.
    """
    fields_ddl = properties_schema.toNullable().toDDL()
    schema = f"features array<struct<properties: struct<{fields_ddl}>, geometry: {_GEOMETRY_TYPE}>>"
    collections = create_small_dataframe(spark, [], schema)
    if paths := files.glob_paths(spark, input_dir, "file=*/*.geojson"):
        collections = spark.read.json(paths, schema, multiLine=True, mode="FAILFAST")
    return collections.selectExpr("inline(features)").selectExpr(
        "properties.*",
        "coalesce(array_size(geometry.coordinates), 0) AS polygon_count",
        "coalesce(array_size(flatten(geometry.coordinates)), 0) - polygon_count AS hole_count",
        "to_json(geometry) AS geometry",
    )


def _with_geometry(polygons: DataFrame) -> DataFrame:
    """Add a MultiPolygon `geometry` from `rings`, or null if no ring has three distinct vertices.

    A ring nested in an odd number of larger rings is a hole of the smallest enclosing exterior
    ring. Exterior rings are oriented anticlockwise and holes clockwise.
    """
    valid_rings = f"filter(rings, r -> NOT {plane.is_degenerate_ring('r')})"
    ring_indices = "transform(loops, (r, j) -> j)"
    edge_sql = segment_sql("r[i - 1]", "r[i]")
    exterior_parents = "filter(parents, j -> size(around[j]) % 2 = 0)"
    column_exprs = {
        "loops": f"transform({valid_rings}, r -> {plane.close_ring('r')})",
        "areas": f"transform(loops, ring -> {plane.signed_area('array(ring)')})",
        "edges": f"transform(loops, r -> transform(sequence(1, size(r) - 1), i -> {edge_sql}))",
        "around": f"""transform(edges, (own, i) -> filter({ring_indices},
            j -> abs(areas[j]) > abs(areas[i]) AND {_ring_within_sql("own", "edges[j]")}))""",
        "owners": f"""transform(around, (parents, i) -> if(size(parents) % 2 = 0, i,
            array_min(transform({exterior_parents}, j -> named_struct('area', abs(areas[j]), 'j', j))).j))""",
        "turned": """transform(loops, (r, i) -> transform(
            if((areas[i] > 0) = (owners[i] = i), r, reverse(r)), p -> array(p.x, p.y)))""",
        "coordinates": """transform(filter(owners, (owner, i) -> owner = i), owner -> concat(
            array(turned[owner]), filter(turned, (r, i) -> owners[i] = owner AND i != owner)))""",
    }
    df = polygons
    for name, expr in column_exprs.items():
        df = with_columns_once(df, **{name: F.expr(expr)})
    geometry = "if(array_size(coordinates) > 0, struct('MultiPolygon' AS type, coordinates), NULL)"
    return df.select(*polygons.columns, F.expr(geometry).alias("geometry"))


def _ring_within_sql(inner_edges: str, outer_edges: str) -> str:
    """Return a SQL predicate for whether `inner_edges` lie inside or on the ring `outer_edges`."""

    def covers_point_sql(x: str, y: str) -> str:
        crosses_ray = (
            f"b.y1 <= {y} AND {y} < b.y2 AND {plane.side_of_segment('b', x, y)} > 0"
        )
        on_edge = f"exists({outer_edges}, b -> {plane.distance_to_segment('b', x, y)} <= {_ON_EDGE_TOLERANCE})"
        return f"(size(filter({outer_edges}, b -> {crosses_ray})) % 2 = 1 OR {on_edge})"

    points = [
        ("a.x1", "a.y1"),
        ("a.x2", "a.y2"),
        ("((a.x1 + a.x2) / 2)", "((a.y1 + a.y2) / 2)"),
    ]
    return f"forall({inner_edges}, a -> {' AND '.join(covers_point_sql(*point) for point in points)})"
