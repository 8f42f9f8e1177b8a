"""Tests for the netcensus library."""
