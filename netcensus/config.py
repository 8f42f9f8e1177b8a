"""Study configuration: the city's bounding box, the tracked vendors and the dump years."""

from __future__ import annotations

import re
from collections.abc import Mapping
from dataclasses import dataclass, field
from itertools import combinations, pairwise

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Box:
    """A latitude/longitude bounding box in degrees, with inclusive bounds."""

    south: float
    north: float
    west: float
    east: float

    def __post_init__(self) -> None:
        if not (self.south <= self.north and self.west <= self.east):
            raise ValueError(f"{self} is empty")

    def contains(self, lat: str = "lat", lon: str = "lon") -> Column:
        """Check whether the position in two numeric columns is inside the box; null if unknown."""
        return F.col(lat).between(self.south, self.north) & F.col(lon).between(
            self.west, self.east
        )


WORLD = Box(south=-90.0, north=90.0, west=-180.0, east=180.0)

# Study defaults: Santiago's bounding box and the tracked vendors, spelled as in the OUI registry.
SANTIAGO = Box(south=-33.65, north=-33.28, west=-70.81, east=-70.50)
TRACKED_VENDORS = {
    "arris": "ARRIS Group, Inc.",
    "cisco": "Cisco Systems, Inc",
    "technicolor": "Technicolor CH USA Inc.",
}


@dataclass(frozen=True)
class Study:
    """The parameters shared by all jobs.

    Attributes:
        box: The city's bounding box.
        vendors: Tracked vendors, mapping the short name used in column names to the registry name.
        target: Short name of the tracked vendor that the models predict.
        years: The years with a dump, ascending. Two-year comparisons use the last two.
        normalise_addresses: Whether to upper-case the addresses in the yearly dumps and strip their
            separators first. Otherwise they must match the registry as is.
        networks_table: Path to a table written by the `located_networks` job for this study. If
            set, other jobs read it instead of recomputing the locations from the dumps.
    """

    box: Box = SANTIAGO
    vendors: Mapping[str, str] = field(default_factory=lambda: dict(TRACKED_VENDORS))
    target: str = "cisco"
    years: tuple[int, ...] = (2017, 2018, 2019)
    normalise_addresses: bool = False
    networks_table: str | None = None

    def __post_init__(self) -> None:
        if len(self.years) < 2 or any(a >= b for a, b in pairwise(self.years)):
            raise ValueError(
                f"years must be two or more and ascending, not {self.years}"
            )
        if self.target not in self.vendors:
            raise ValueError(
                f"target {self.target!r} is not among {list(self.vendors)}"
            )
        if len(set(self.vendors.values())) < len(self.vendors):
            raise ValueError("a vendor is tracked under two short names")
        for short_name in self.vendors:
            if not re.fullmatch(r"[a-z][a-z0-9_]*", short_name):
                raise ValueError(
                    f"short name {short_name!r} cannot be part of a column name"
                )

    @property
    def before(self) -> int:
        """The year of the second-to-last dump."""
        return self.years[-2]

    @property
    def latest(self) -> int:
        """The year of the last dump."""
        return self.years[-1]

    @property
    def compared(self) -> tuple[int, int]:
        """The last two years."""
        return self.before, self.latest

    @property
    def steps(self) -> list[tuple[int, int]]:
        """All pairs of consecutive dump years."""
        return list(pairwise(self.years))

    @property
    def spans(self) -> list[tuple[int, int]]:
        """All (earlier, later) pairs of dump years."""
        return list(combinations(self.years, 2))

    @property
    def vendor_names(self) -> list[str]:
        """The registry names of the tracked vendors."""
        return list(self.vendors.values())

    @property
    def target_name(self) -> str:
        """The registry name of the target vendor."""
        return self.vendors[self.target]


DEFAULT_STUDY = Study()
