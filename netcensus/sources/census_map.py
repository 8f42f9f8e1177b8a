"""Read census polygons with their commune, zone and block from Parquet or shapefiles."""

from __future__ import annotations

import logging
import posixpath
import re
from collections.abc import Callable, Iterator
from urllib.parse import quote, unquote

import pyarrow as pa
import pyarrow.fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from netcensus.functions.columns import union_all
from netcensus.functions.plane import DEFAULT_CRS, RINGS_TYPE
from netcensus.operators.ordering import with_row_number
from netcensus.operators.partitions import repartition_to_cores
from netcensus.sources import shapefile_records
from netcensus.sources.coordinate_systems import (
    Projection,
    UnsupportedCRSError,
    parse_crs,
)
from netcensus.sources.dumps import require_columns
from netcensus.sources.files import exists, glob_paths, read_text, write_table
from netcensus.sources.shapefile_records import (
    FILE_HEADER_BYTES,
    INDEX_ENTRY_BYTES,
    read_chunk,
    decode_chunk,
)
from netcensus.workspace import checkpoint

cloudpickle.register_pickle_by_value(shapefile_records)

# Census attributes to keep, mapped to their internal column name and type.
AREA_ATTRIBUTES = {
    "DES_COMU": ("commune", "string"),
    "COD_ZON": ("zone", "bigint"),
    "COD_ENT": ("block", "bigint"),
}
RECORDS_PER_CHUNK = 1000

_CHUNK_SCHEMA = (
    "layer string, cpg string, first bigint, "
    "index binary, shapes binary, header binary, rows binary"
)
_RECORD_SCHEMA = (
    f"layer string, record_no bigint, attributes array<string>, rings {RINGS_TYPE}"
)

_log = logging.getLogger(__name__)


def read_census_map(spark: SparkSession, path: str) -> DataFrame:
    """Read the census map as `fid`, `commune`, `zone`, `block` and `rings`.

    A `path` ending in `.parquet` is read as the published table. Any other path is read as one or
    more shapefiles, with records numbered in layer order. The area columns are join keys, so for
    shapefiles a null commune is filled with an empty string and a null code with -1.
    """
    if not path.endswith(".parquet"):
        records = checkpoint(read_shapefiles(spark, path).fillna("").fillna(-1))
        return with_row_number(records, ["layer", "record_no"], "fid").drop(
            "layer", "record_no"
        )
    published_df = spark.read.parquet(path)
    renames = {
        source.lower(): internal for source, (internal, _) in AREA_ATTRIBUTES.items()
    }
    require_columns(published_df, ["fid", *renames, "rings"], path)
    polygons = published_df.select("fid", *renames, "rings").withColumnsRenamed(renames)
    return _reproject_to_degrees(polygons, None)


def to_published_schema(polygons: DataFrame) -> DataFrame:
    """Rename columns to match the published table, as expected by `read_census_map`."""
    renames = {
        internal: source.lower() for source, (internal, _) in AREA_ATTRIBUTES.items()
    }
    return polygons.withColumnsRenamed(renames)


class Shapefiles:
    """Reader for a single polygon shapefile (a `.shp` path) or all shapefiles in a directory.

    Each layer's CRS comes from its `.prj` file. Layers without one are assumed to be in degrees.

    Attributes:
        refused: Rejection reason by layer name, for layers with an unreadable or unsupported CRS.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.refused: dict[str, str] = {}
        self._layers: dict[Projection | None, list[str]] = {}
        for layer in _layers(spark, path):
            prj_path = f"{layer}.prj"
            try:
                crs = (
                    parse_crs(read_text(spark, prj_path))
                    if exists(spark, prj_path)
                    else None
                )
            except (UnsupportedCRSError, UnicodeDecodeError) as error:
                self.refused[posixpath.basename(layer)] = str(error)
                _log.warning("the layer %s is refused: %s", layer, error)
            else:
                self._layers.setdefault(crs, []).append(layer)

    def polygons(self, run_size: int = RECORDS_PER_CHUNK) -> DataFrame:
        """Read the records of all layers not in `refused`, with vertices reprojected to degrees.

        Returns:
            `layer`, `record_no` (1-based, counting deleted records), `commune`, `zone`, `block` and
            `rings`, which is null for a null shape.
        """
        return union_all(
            _reproject_to_degrees(_read_layers(self.spark, layers, run_size), crs)
            for crs, layers in (self._layers or {None: []}).items()
        )


def read_shapefiles(
    spark: SparkSession, path: str, run_size: int = RECORDS_PER_CHUNK
) -> DataFrame:
    """Return `Shapefiles.polygons`, raising `UnsupportedCRSError` if any layer is rejected."""
    shapefiles = Shapefiles(spark, path)
    if shapefiles.refused:
        raise UnsupportedCRSError(
            f"these layers at {path} cannot be placed: {shapefiles.refused}"
        )
    return shapefiles.polygons(run_size)


def load_shapefiles(spark: SparkSession, path: str, table_path: str) -> DataFrame:
    """Write the shapefiles at `path` to a polygon table so that they are decoded only once."""
    return write_table(read_shapefiles(spark, path), table_path)


def decode_layers(layers: DataFrame, run_size: int = RECORDS_PER_CHUNK) -> DataFrame:
    """Like `read_shapefiles`, but decode rows of `layer`, `shp`, `shx`, `dbf` and `cpg`."""

    def split_into_chunks(layer: dict) -> Iterator[dict]:
        def read_bytes(extension: str, offset: int, size: int) -> bytes:
            return layer[extension][offset : offset + size]

        record_count = (len(layer["shx"]) - FILE_HEADER_BYTES) // INDEX_ENTRY_BYTES
        for start in range(0, record_count, run_size):
            yield read_chunk(read_bytes, layer["layer"], layer["cpg"], start, run_size)

    chunks = _flat_map(layers, split_into_chunks, _CHUNK_SCHEMA)
    return _reproject_to_degrees(
        _decode_chunks(repartition_to_cores(chunks, "layer", "first")), None
    )


def _layers(spark: SparkSession, path: str) -> list[str]:
    """List the shapefile paths at `path` without extension. Each needs its `.shx` and `.dbf`."""
    directory, filename = (
        posixpath.split(path) if path.endswith(".shp") else (path, None)
    )
    file_paths = glob_paths(spark, directory or ".", "*.{shp,shx,dbf}")
    suffix = f"/{filename}" if filename else ".shp"
    layers = [file.removesuffix(".shp") for file in file_paths if file.endswith(suffix)]
    if not layers:
        raise FileNotFoundError(f"there is no shapefile at {path}")
    if missing := {f"{layer}.{ext}" for layer in layers for ext in ("shx", "dbf")} - {
        *file_paths
    }:
        raise FileNotFoundError(
            f"these parts of shapefiles are missing: {sorted(missing)}"
        )
    return layers


def _read_layers(spark: SparkSession, layers: list[str], run_size: int) -> DataFrame:
    """Read layers in chunks planned from the `.shx` size. Tasks read only their own byte ranges."""
    index_files = spark.read.load([f"{layer}.shx" for layer in layers], "binaryFile")
    count_sql = f"(length - {FILE_HEADER_BYTES}) div {INDEX_ENTRY_BYTES}"
    chunk_starts = index_files.where(f"{count_sql} > 0").selectExpr(
        "_metadata.file_path AS uri",
        f"explode(sequence(0L, {count_sql} - 1, {run_size})) AS first",
    )

    def fetch_chunk(row: dict) -> Iterator[dict]:
        uri = re.sub("^s3[an]:", "s3:", row["uri"].removesuffix(".shx"))
        fs, base_path = pyarrow.fs.FileSystem.from_uri(quote(uri, safe="%/:@"))

        def read_bytes(extension: str, offset: int, size: int) -> bytes:
            with fs.open_input_file(f"{base_path}.{extension}") as file:
                return file.read_at(size, offset)

        cpg = (
            read_bytes("cpg", 0, 64).decode()
            if fs.get_file_info(f"{base_path}.cpg").is_file
            else None
        )
        yield read_chunk(
            read_bytes, unquote(uri.rpartition("/")[2]), cpg, row["first"], run_size
        )

    return _decode_chunks(
        _flat_map(
            repartition_to_cores(chunk_starts, "uri", "first"),
            fetch_chunk,
            _CHUNK_SCHEMA,
        )
    )


def _reproject_to_degrees(
    polygons: DataFrame, projection: Projection | None
) -> DataFrame:
    if projection:
        rings_sql = f"transform(rings, ring -> transform(ring, p -> {projection.to_degrees('p')}))"
        polygons = polygons.withColumn("rings", F.expr(rings_sql))
    return polygons.withMetadata("rings", {"crs": DEFAULT_CRS})


def _decode_chunks(chunks: DataFrame) -> DataFrame:
    field_names = list(AREA_ATTRIBUTES)
    records = _flat_map(
        chunks, lambda chunk: decode_chunk(chunk, field_names), _RECORD_SCHEMA
    )
    area_cols = []
    for index, (name, dtype) in enumerate(AREA_ATTRIBUTES.values()):
        text = F.get("attributes", index)
        # Numeric dBASE fields may be written with decimals, as in '12.000'.
        value = (
            text
            if dtype == "string"
            else text.try_cast("decimal(38, 0)").try_cast(dtype)
        )
        area_cols.append(value.alias(name))
    return records.select("layer", "record_no", *area_cols, "rings")


def _flat_map(
    df: DataFrame, func: Callable[[dict], Iterator[dict]], ddl: str
) -> DataFrame:
    """Apply `func` to each row and flatten the results, transferring data as Arrow batches."""
    schema = StructType.fromDDL(ddl)
    arrow_schema = to_arrow_schema(schema)

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                yield pa.RecordBatch.from_pylist(list(func(row)), arrow_schema)

    return df.mapInArrow(map_batches, schema)
