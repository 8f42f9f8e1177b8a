"""Synthetic town dataset covering edge cases. All addresses, names and defects are fictional.

Its map lies on a grid of binary fractions of a degree, so that points can sit exactly on
vertices and edges, diagonal ones included, and on the boundaries of the joins' grid cells.
"""

from __future__ import annotations

import csv
import io
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.support import shapefiles

ARRIS = "ARRIS Group, Inc."
CISCO = "Cisco Systems, Inc"
TECHNICOLOR = "Technicolor CH USA Inc."
CLONED_BSSID = "020003000000"

_TEXT, _NUMBER = pa.string(), pa.int64()
_DUMP_SCHEMA = {
    "id": _NUMBER,
    **dict.fromkeys(["bssid", "lat", "lon", "updated", "data"], _TEXT),
}
_LEGACY_DUMP_SCHEMA = {
    name.replace("data", "data_source"): dtype for name, dtype in _DUMP_SCHEMA.items()
}
_RINGS_TYPE = pa.list_(pa.list_(pa.struct({"x": pa.float64(), "y": pa.float64()})))
_SCHEMAS = {
    "wifi_2017": {"range": _TEXT, **_LEGACY_DUMP_SCHEMA, "created": _TEXT},
    "wifi_2018": _DUMP_SCHEMA,
    "wifi_2019": _DUMP_SCHEMA,
    "wifi_updates": {
        "update_id": _NUMBER,
        **_DUMP_SCHEMA,
        "received": pa.timestamp("us", "UTC"),
    },
    "dump_lines": {"file_name": _TEXT, "line_no": _NUMBER, "line": _TEXT},
    "oui_lines": {"line_no": _NUMBER, "line": _TEXT},
    "census_blocks": {
        "fid": _NUMBER,
        "des_comu": _TEXT,
        "cod_zon": _NUMBER,
        "cod_ent": _NUMBER,
        "rings": _RINGS_TYPE,
    },
    "map_layers": {
        "layer": _TEXT,
        **dict.fromkeys(["shp", "shx", "dbf"], pa.binary()),
        "cpg": _TEXT,
    },
}

_OUI_REGISTRY_LINES = [
    "OUI (hex) and base 16 values\r",
    None,
    "",
    "02-00-03   (hex)\t\tOld Name\r",
    "020003     (base 16)\t\tOld Name\r",
    f"020000     (base 16)\t\t{ARRIS}\r",
    f"020001     (base 16)\t\t{ARRIS}\u00a0\t\r",
    f"020002     (base 16)\t\t{CISCO}\r",
    f"020003     (base 16)\t\t{CISCO}\r",
    f"020004     (base 16)\t\t{TECHNICOLOR}\r",
    f"020004     (base 16)\t\t{TECHNICOLOR}\r",
    "020005     (base 16)\t\tCISCO SYSTEMS, INC.\r",
    "020006     (base 16)\t\tNamed Once\r",
    "020006     (base 16)\t\t\r",
    '020007     (base 16)\t\tAcme "Net", Ltd\\ (base 16)\r',
    "020008     (base 16)\t\tNULL\r",
    "02000a     (base 16)\t\t\U0001d4dcüller\r",
    "02:00:03:00(base 16)Ｍüller",
    "\u2003(base 16)\t\tNo Prefix\r",
    "#1 (base 16) ...",
    "0E1000 (base 16) ---",
]
_EDGE_CASE_BSSIDS = [
    *(
        None,
        "",
        " ",
        "020003",
        "0200030",
        "020003 00001",
        " 020003000001",
        "020003000001FF",
    ),
    *(
        "02000a000001",
        "02:00:03:00:00:01",
        "02-00-04-0a-0b-0c",
        "0200.0900.0001",
        "not an address",
    ),
    *(
        "020002\U0001d4dc00001",
        "020002Ｍ00001",
        "#1ABCDEF",
        "020002FFFFFF",
        "FFFFFFFFFFFF",
    ),
]
_EDGE_CASE_COORDINATES = [
    *[
        (lat, "-70.7495")
        for lat in (None, "", "n/a", "NaN", "-Infinity", "1e400", "-33,4995")
    ],
    *[
        (lat, "-70.7495")
        for lat in ("-33.4995d", "-0x1.0bfp5", "-3_3.4995", "\x0b-33.4995", ".")
    ],
    *[
        (lat, "-70.7495")
        for lat in (" -33.4995\t", "-334995E-4", "-33.49950", "-.334995e+2")
    ],
    *[("0", "0"), ("-0", "0.0"), ("+0.", "-0e5")],
    *[("90", "180"), ("-90", "-180"), ("91.5", "1e300")],
    *[
        ("-70.7495", "-33.4995"),
        ("-33.65", "-70.81"),
        ("-33.6500001", "-70.81"),
        ("-33.4", None),
    ],
]
_EDGE_CASE_TIMESTAMPS = [
    None,
    "",
    "0",
    "unknown",
    "1577836800000",
    "-5",
    " 1577840000",
    "0000000007",
]
_DATA_FIELD_VALUES = [*"0123", None, "", 'said "hi", then \\ left ', "ñ" * 3000]


def grid_to_lon_lat(east: float, north: float) -> tuple[float, float]:
    """Convert a grid point to longitude and latitude; one grid step is about 25 m."""
    return -70.75 + east / 4096, -33.5 + north / 4096


def make_rectangle(
    west: float, south: float, east: float, north: float
) -> list[tuple[float, float]]:
    """Build a closed clockwise ring from grid bounds."""
    return make_ring(
        (west, south), (west, north), (east, north), (east, south), (west, south)
    )


def make_ring(*points: tuple[float, float]) -> list[tuple[float, float]]:
    """Convert grid points to a ring of (lon, lat) vertices."""
    return [grid_to_lon_lat(*point) for point in points]


BLOCKS = [
    (1, "Ñuñoa", 1, 1, [make_rectangle(0, 0, 8, 8), make_rectangle(3, 3, 5, 5)[::-1]]),
    (2, "Ñuñoa", 1, 2, [make_ring((8, 0), (8, 8), (12, 4), (16, 8), (16, 0), (8, 0))]),
    (3, "Ñuñoa", 2, 1, [make_rectangle(17, 0, 20, 8), make_rectangle(21, 0, 24, 8)]),
    (-4, "Norte", 1, 1, [make_rectangle(4, 6, 10, 14)]),
    (5, "Norte", 1, 2, [make_rectangle(11, 9, 16, 16)[:-1]]),
    (6, "Norte", 2, 1, [make_ring((17, 9), (23, 15), (23, 9), (17, 15), (17, 9))]),
    (7, "norte", 1, 1, [make_rectangle(0, 17, 8, 24)]),
    (8, "norte", 1, 1, [make_rectangle(0, 17, 8, 24)]),
    (9, "norte", 3, 7, [make_rectangle(0, 17, 8, 24)]),
    (10, "", 0, 0, [make_rectangle(9, 17, 16, 24)]),
    (11, "", 0, 0, [make_rectangle(16, 17, 24, 24)]),
    (2**62, "", -1, 5, [make_rectangle(18, 19, 20, 21)]),
    (12, "Sur", 1, 1, [make_ring((0, 10), (2, 12), (0, 10))]),
    (13, "Sur", 1, 2, [make_ring((1, 16))]),
    (14, "Sur", 1, 3, None),
    (15, "Sur", 1, 4, []),
    (16, "Sur", 1, 5, []),
    (17, "Sur", 1, 6, [[]]),
    (18, "Sur", 1, 7, [[]]),
    (19, "Sur", 2, 1, [make_rectangle(-250, -620, -240, -610)]),
    (20, "Lejos", 1, 1, [make_rectangle(9000, 9000, 9008, 9008)]),
]


def write(directory: Path, **overrides) -> str:
    """Write the tables as Parquet and return the directory; `overrides` replaces a table's rows."""
    directory.mkdir(exist_ok=True)
    for name, rows in {**generate_tables(), **overrides}.items():
        schema = pa.schema(_SCHEMAS[name])
        records = [dict(zip(schema.names, row)) for row in rows]
        pq.write_table(
            pa.Table.from_pylist(records, schema), directory / f"{name}.parquet"
        )
    return str(directory)


def generate_tables() -> dict[str, list[tuple]]:
    """Generate the rows of every table deterministically."""
    rng = random.Random(7)
    base_positions = [_random_position(rng) for _ in range(500)]
    return {
        "wifi_2017": [
            ("-1", *row, None)
            for row in _generate_dump_rows(rng, base_positions, 1_500_000_000)
        ],
        "wifi_2018": _generate_dump_rows(rng, base_positions, 1_500_000_000),
        "wifi_2019": _generate_dump_rows(rng, base_positions[:450], 1_577_750_400),
        "wifi_updates": _generate_reports(rng, base_positions),
        "dump_lines": _generate_dump_lines(rng, base_positions[:60]),
        "oui_lines": list(enumerate(_OUI_REGISTRY_LINES, 1))[::-1],
        "census_blocks": BLOCKS,
        "map_layers": [tuple(layer.values()) for layer in build_revised_layers()],
    }


def build_revised_records() -> dict[str, list[dict]]:
    """Return the records of a revised version of the map, keyed by layer."""
    return {
        "b": [
            {"rings": [make_rectangle(0, 0, 30, 6)], "DES_COMU": "Ñuñoa", "COD_ZON": 1},
            {"rings": None, "COD_ENT": 2},
            {
                "rings": [make_rectangle(0, 0, 30, 6)],
                "DES_COMU": "Norte",
                "COD_ENT": "3.000",
            },
        ],
        "a": [
            {"rings": [make_rectangle(0, 0, 30, 30)], "deleted": True},
            {
                "rings": [
                    make_rectangle(2, 2, 14, 20),
                    make_rectangle(5, 5, 7, 7)[::-1],
                ],
                "COD_ZON": -2,
            },
        ],
    }


def build_revised_layers() -> list[dict]:
    """Serialize the output of `build_revised_records` as shapefiles in two character encodings."""
    records = build_revised_records()
    return [
        shapefiles.build_layer("b", records["b"], "UTF-8"),
        shapefiles.build_layer("a", records["a"]),
    ]


def _random_position(rng: random.Random) -> tuple[str, str]:
    if rng.random() < 0.15:
        lon, lat = grid_to_lon_lat(rng.randrange(25), rng.randrange(25))
        return repr(lat), repr(lon)
    if rng.random() < 0.25:
        return "-33.4997", "-70.7497"
    lon, lat = grid_to_lon_lat(rng.uniform(-3, 27), rng.uniform(-3, 27))
    return f"{lat:.7f}", f"{lon:.7f}"


def _generate_dump_rows(
    rng: random.Random, base_positions: list[tuple], start_epoch: int
) -> list[tuple]:
    """Generate dump rows with edge-case values, duplicates and a cloned BSSID on a third of them.

    Most networks are placed at a base position.
    """
    base_rows = []
    for i, base_position in enumerate(base_positions):
        bssid = f"02000{i // 4 % 11:X}{i + 1:06X}"
        if rng.random() < 0.7:
            position = base_positions[i - i % 4] if i % 3 else base_position
            base_rows.append(
                (i, bssid, *(position if rng.random() < 0.8 else _random_position(rng)))
            )
        if rng.random() < 0.1:
            base_rows.append(
                (i + rng.choice([-1, 0, 1]), bssid, *_random_position(rng))
            )
        if rng.random() < 0.5:
            base_rows.append((2**63 - 1 - i, CLONED_BSSID, *_random_position(rng)))
    for i, bssid in enumerate(_EDGE_CASE_BSSIDS):
        base_rows.append((-(2**63) + i, bssid, "-33.4996", "-70.749"))
    for i, position in enumerate(_EDGE_CASE_COORDINATES * 3):
        base_rows.append((900 + i, f"020002AA00{i // 2:02}", *position))

    timestamps = [
        str(start_epoch + hours * 3600) for hours in range(0, 120, 4)
    ] + _EDGE_CASE_TIMESTAMPS
    rows = [
        (*row, rng.choice(timestamps), rng.choice(_DATA_FIELD_VALUES))
        for row in base_rows + base_rows[::9]
    ]
    return rng.sample(rows + rows[::7], len(rows + rows[::7]))


def _generate_reports(rng: random.Random, base_positions: list[tuple]) -> list[tuple]:
    rows = _generate_dump_rows(
        rng, base_positions, 1_577_750_400
    ) + _generate_dump_rows(rng, base_positions[::-1], 1_577_750_400)
    start_time = datetime(2020, 1, 1, tzinfo=UTC)
    reports = [
        (
            update_id,
            *row,
            start_time
            + timedelta(hours=4 * rng.randrange(30), microseconds=update_id % 2),
        )
        for update_id, row in enumerate(rows, -50)
    ]
    return reports + reports[::5] + reports[:1] * 200


def _generate_dump_lines(
    rng: random.Random, base_positions: list[tuple]
) -> list[tuple]:
    def generate_csv_lines(
        header: str, quoting: int = csv.QUOTE_MINIMAL, end: str = ""
    ) -> list[str]:
        buffer = io.StringIO()
        writer = csv.DictWriter(
            buffer, header.split(","), extrasaction="ignore", quoting=quoting
        )
        writer.writeheader()
        for row in _generate_dump_rows(rng, base_positions, 1_580_000_000):
            writer.writerow(dict(zip(_DUMP_SCHEMA, row), data_source=row[-1]))
        return [line + end for line in buffer.getvalue().split("\r\n")]

    default_header = ",".join(_DUMP_SCHEMA)
    valid_prefix = "1,020004000001,-33.4996,-70.749,5"
    malformed_lines = [
        None,
        "\r",
        " ",
        default_header,
        valid_prefix,
        f"{valid_prefix},a,b",
    ]
    malformed_lines += [
        f'{valid_prefix},a"b',
        f'{valid_prefix},"a"b',
        f'{valid_prefix},"a',
    ]
    files = {
        "wifi_2020-01-28_0.csv": [
            *generate_csv_lines(default_header),
            *malformed_lines,
            f'{valid_prefix},""',
            f'{valid_prefix},""""\r',
        ],
        "wifi_2020-01-28_1.csv": generate_csv_lines(
            "lon,range,data_source,id,lat,bssid,updated", end="\r"
        ),
        "wifi_2020-02-28.csv": generate_csv_lines("id,bssid,lat,updated,data"),
        "wifi_2020-03-28_of_2021-01-01.csv": generate_csv_lines(
            default_header, csv.QUOTE_ALL
        ),
        "wifi_2020-04-28.csv": generate_csv_lines(f"{default_header},data_source"),
        "wifi_2020-05-28.csv": ["", *generate_csv_lines(default_header)],
        "wifi_2020-06-28.csv": [None, *generate_csv_lines(default_header)],
        "wifi_2020-07-28.csv": [default_header],
        "wifi_2020-08-28.csv": generate_csv_lines(default_header),
        "undated.csv": generate_csv_lines(default_header),
    }
    numbered_lines = [
        (name, 5 + 2 * i, line) for name in files for i, line in enumerate(files[name])
    ]
    return rng.sample(numbered_lines, len(numbered_lines))
