"""MAC address helpers. An address has 12 hex digits; the first six (the OUI) identify the vendor."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_BSSID_PATTERN = r"^[0-9A-F]{12}\z"


def extract_oui(bssid_col: str = "bssid") -> Column:
    """Extract the vendor prefix: all but the last six characters. The address is not validated."""
    return F.expr(f"left({bssid_col}, length({bssid_col}) - 6)")


def extract_device_id(bssid_col: str = "bssid") -> Column:
    """Extract the device id: all but the first six characters. The address is not validated."""
    return F.expr(f"substring({bssid_col}, 7)")


def is_well_formed(bssid_col: str = "bssid") -> Column:
    """Check whether the address is exactly twelve upper-case hexadecimal digits."""
    return F.col(bssid_col).rlike(_BSSID_PATTERN)


def normalise_bssid(bssid_col: str = "bssid") -> Column:
    """Upper-case the address and strip separators and spaces; null if it is still malformed."""
    normalised = F.translate(bssid_col, "abcdef:-. ", "ABCDEF")
    return F.when(normalised.rlike(_BSSID_PATTERN), normalised)


def bssid_to_long(bssid_col: str = "bssid") -> Column:
    """Convert the address to its 48-bit integer value; null if it is malformed."""
    return F.conv(F.when(is_well_formed(bssid_col), F.col(bssid_col)), 16, 10).cast(
        "long"
    )
