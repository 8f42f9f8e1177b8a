"""The byte layout of polygon shapefiles, after the published technical description.

These functions run in tasks, each on one run of records. They import nothing else from the
package, so that they can be sent to executors on which it is not installed.
"""

from __future__ import annotations

import struct
from collections.abc import Callable, Iterator, Sequence

import numpy as np

FILE_HEADER_BYTES = 100
INDEX_ENTRY_BYTES = 8

_RECORD_HEADER_BYTES = 8
_NULL_SHAPE, _POLYGON = 0, 5
_DESCRIPTOR_BYTES = 32
_DESCRIPTOR_TERMINATOR = 0x0D
_DELETED_FLAG = b"*"

# Reads (extension, offset, size) from one of a layer's files.
ByteRangeReader = Callable[[str, int, int], bytes]


def read_chunk(
    read: ByteRangeReader, layer: str, cpg: str | None, first: int, count: int
) -> dict:
    """The bytes needed to decode `count` records from the zero-based position `first` on."""
    index = read(
        "shx", FILE_HEADER_BYTES + first * INDEX_ENTRY_BYTES, count * INDEX_ENTRY_BYTES
    )
    starts, sizes = _content_ranges(index)
    header_size, row_size = struct.unpack("<HH", read("dbf", 8, 4))
    return {
        "layer": layer,
        "cpg": cpg,
        "first": first,
        "index": index,
        "shapes": read(
            "shp", int(starts.min()), int((starts + sizes).max() - starts.min())
        ),
        "header": read("dbf", 0, header_size),
        "rows": read("dbf", header_size + first * row_size, len(starts) * row_size),
    }


def decode_chunk(run: dict, attributes: Sequence[str]) -> Iterator[dict]:
    """The records of a run that are not flagged deleted, with the named attributes as text."""
    layer, rows = run["layer"], run["rows"]
    encoding = "utf-8" if (run["cpg"] or "").strip() == "UTF-8" else "iso-8859-1"
    (row_size,) = struct.unpack_from("<H", run["header"], 10)
    fields = _field_slices(run["header"])
    if missing := [name for name in attributes if name not in fields]:
        raise ValueError(
            f"layer {layer} lacks the attributes {missing}; it has {list(fields)}"
        )
    starts, _ = _content_ranges(run["index"])
    if len(rows) < len(starts) * row_size:
        raise ValueError(f"layer {layer} has fewer attribute rows than shapes")

    for position, start in enumerate((starts - starts.min()).tolist()):
        row = rows[position * row_size : (position + 1) * row_size]
        if row.startswith(_DELETED_FLAG):
            continue
        record_no = run["first"] + position + 1
        texts = [
            row[fields[name]].strip(b" \0").decode(encoding, "replace")
            for name in attributes
        ]
        yield {
            "layer": layer,
            "record_no": record_no,
            "attributes": [text or None for text in texts],
            "rings": _decode_rings(
                run["shapes"], start, f"record {record_no} of layer {layer}"
            ),
        }


def _content_ranges(index: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Where each record's content starts in the geometry file, and its size, in bytes."""
    words = np.frombuffer(index, ">u4").astype(np.int64)
    return words[0::2] * 2 + _RECORD_HEADER_BYTES, words[1::2] * 2


def _field_slices(header: bytes) -> dict[str, slice]:
    """Each attribute's place in a row, whose first byte is the deletion flag."""
    fields, offset = {}, 1
    for at in range(_DESCRIPTOR_BYTES, len(header), _DESCRIPTOR_BYTES):
        if header[at] == _DESCRIPTOR_TERMINATOR:
            break
        name, width = struct.unpack_from("11s5xB", header, at)
        fields[name.split(b"\0")[0].decode("iso-8859-1").upper()] = slice(
            offset, offset + width
        )
        offset += width
    return fields


def _decode_rings(
    shapes: bytes, start: int, origin: str
) -> list[list[tuple[float, float]]] | None:
    (shape_type,) = struct.unpack_from("<i", shapes, start)
    if shape_type == _NULL_SHAPE:
        return None
    if shape_type != _POLYGON:
        raise ValueError(
            f"{origin} has shape type {shape_type}; only polygons are supported"
        )
    counts = struct.Struct("<36xii")
    ring_count, point_count = counts.unpack_from(shapes, start)
    firsts = struct.unpack_from(f"<{ring_count}i", shapes, start + counts.size)
    points = np.frombuffer(
        shapes, "<f8,<f8", point_count, start + counts.size + 4 * ring_count
    )
    return [points[a:b].tolist() for a, b in zip(firsts, (*firsts[1:], point_count))]
