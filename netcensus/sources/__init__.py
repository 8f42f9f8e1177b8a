"""Readers and writers for dump files, the vendor registry, shapefiles and stored tables."""
