"""Helpers for writing small polygon shapefiles."""

from __future__ import annotations

import struct
from itertools import accumulate
from pathlib import Path

DBF_FIELDS = (
    ("COD_ENT", "N", 12),
    ("REGION", "C", 4),
    ("DES_COMU", "C", 30),
    ("COD_ZON", "N", 9),
)


def build_layer(
    name: str, records: list[dict], cpg: str | None = None, fields=DBF_FIELDS
) -> dict:
    """Encode a layer's files from records with `rings`, attributes and an optional `deleted` flag."""
    shp_body, shx_body = b"", b""
    for record_number, record in enumerate(records, 1):
        content = _encode_shape(record["rings"], record.get("shape_type", 5))
        shx_body += struct.pack(">2i", 50 + len(shp_body) // 2, len(content) // 2)
        shp_body += struct.pack(">2i", record_number, len(content) // 2) + content
    dbf = _encode_attribute_table(records, fields, cpg or "ISO-8859-1")
    return {
        "layer": name,
        "shp": _add_file_header(shp_body),
        "shx": _add_file_header(shx_body),
        "dbf": dbf,
        "cpg": cpg,
    }


def write(directory: Path, *layers: dict) -> str:
    """Write each layer's files to `directory` and return its path."""
    directory.mkdir(parents=True, exist_ok=True)
    for layer in layers:
        for extension in ("shp", "shx", "dbf"):
            (directory / f"{layer['layer']}.{extension}").write_bytes(layer[extension])
        if layer["cpg"]:
            (directory / f"{layer['layer']}.cpg").write_text(layer["cpg"])
    return str(directory)


def _add_file_header(body: bytes) -> bytes:
    return (
        struct.pack(">i20xi", 9994, 50 + len(body) // 2)
        + struct.pack("<2i64x", 1000, 5)
        + body
    )


def _encode_shape(rings, shape_type: int) -> bytes:
    if rings is None:
        return struct.pack("<i", 0)
    *ring_offsets, num_points = accumulate(map(len, rings), initial=0)
    coordinates = [value for ring in rings for point in ring for value in point]
    struct_format = f"<i32x2i{len(ring_offsets)}i{len(coordinates)}d"
    return struct.pack(
        struct_format, shape_type, len(rings), num_points, *ring_offsets, *coordinates
    )


def _encode_attribute_table(records: list[dict], fields, encoding: str) -> bytes:
    row_size = 1 + sum(width for _, _, width in fields)
    dbf = struct.pack("<B3xI2H20x", 3, len(records), 33 + 32 * len(fields), row_size)
    for name, field_type, width in fields:
        dbf += struct.pack("11sc4xB15x", name.encode(), field_type.encode(), width)
    dbf += b"\r"
    for record in records:
        dbf += b"*" if record.get("deleted") else b" "
        for name, field_type, width in fields:
            encoded_value = str(record.get(name, "")).encode(encoding)
            dbf += (
                encoded_value.rjust(width)
                if field_type == "N"
                else encoded_value.ljust(width)
            )
    return dbf + b"\x1a"
