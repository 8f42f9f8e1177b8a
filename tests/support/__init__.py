"""Synthetic test data and brute-force reference implementations for verifying job output."""
