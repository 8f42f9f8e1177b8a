"""CLI entry point. Run with `python -m netcensus`, or pass this file to spark-submit."""

from netcensus.cli import main

main()
