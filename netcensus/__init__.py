"""Wi-Fi network census on Spark: vendors, locations and changes over time."""

from netcensus.config import DEFAULT_STUDY, Box, Study
from netcensus.session import build_session

__all__ = ["DEFAULT_STUDY", "Box", "Study", "build_session"]
