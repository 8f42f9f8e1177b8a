"""Network, vendor and area analyses, implemented as DataFrame transformations."""
