"""Raw dump files with a date in their names, and the changes between any two such dates."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from netcensus.analytics import areas
from netcensus.analytics.networks import ReferenceData, locate_networks
from netcensus.sources.raw_dumps import accepted_rows, validate_lines
from netcensus.workspace import checkpoint_with_metrics

_DATE_PATTERN = "[0-9]{4}-[0-9]{2}-[0-9]{2}"


class DatedDumps:
    """Raw numbered lines, grouped into dumps by the first date in each file name.

    Files without a date in their name are ignored.

    Attributes:
        dates: The dates of all dumps, ascending.
    """

    def __init__(self, lines: DataFrame) -> None:
        self._lines = lines
        self._files = defaultdict(list)
        for (file_name,) in lines.select("file_name").distinct().collect():
            if date_match := re.search(_DATE_PATTERN, file_name or ""):
                self._files[date_match[0]].append(file_name)
        self.dates = sorted(self._files)

    def networks(
        self, reference_data: ReferenceData, dates: Sequence[str]
    ) -> DataFrame:
        """Run `locate_networks` per `dump_date` for the given dates. Other files are not read."""
        if unknown_dates := sorted({*dates} - {*self.dates}):
            raise ValueError(
                f"there is no dump dated {unknown_dates}; the dates are {self.dates}"
            )
        file_names = [file_name for date in dates for file_name in self._files[date]]
        valid_rows = accepted_rows(
            validate_lines(self._lines.filter(F.col("file_name").isin(file_names)))
        )
        dated_rows = valid_rows.withColumn(
            "dump_date", F.regexp_extract("file_name", _DATE_PATTERN, 0)
        )
        return locate_networks(dated_rows, reference_data, "dump_date")

    def area_changes(
        self, reference_data: ReferenceData, dates: Sequence[str] | None = None
    ) -> DataFrame:
        """Compare each vendor's network count and share per area between pairs of dates.

        Each of the `dates` (all by default) is paired with every later one. Dumps with no networks
        are skipped.
        """
        dates = sorted({*(self.dates if dates is None else dates)})
        date_array = F.lit(dates).cast("array<string>")
        # The `areas` functions identify dumps by an integer `year`, so pass the date's index as one.
        date_index = F.array_position(date_array, F.col("dump_date")).cast("int")
        counts = areas.count_networks_by_vendor(
            self.networks(reference_data, dates).withColumn("year", date_index)
        )
        shares, metrics = checkpoint_with_metrics(
            areas.with_vendor_share(counts), dumps=F.collect_set("year")
        )
        before_after = (
            areas.explode_year_pairs(
                shares, list(combinations(sorted(metrics["dumps"]), 2))
            )
            .groupBy("year_before", "year_after", *areas.AREA_KEY_COLUMNS, "vendor")
            .agg(
                *areas.before_after_aggregates("networks", "count"),
                *areas.before_after_aggregates("share", "share"),
            )
        )
        return before_after.select(
            F.element_at(date_array, F.col("year_before")).alias("date_before"),
            F.element_at(date_array, F.col("year_after")).alias("date_after"),
            *areas.AREA_KEY_COLUMNS,
            "vendor",
            "count_before",
            "count_after",
            F.expr("count_after - count_before AS count_change"),
            "share_before",
            "share_after",
            F.expr("share_after - share_before AS share_change"),
        )
