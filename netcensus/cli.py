"""The command line: run the whole study from raw files, or a single job on a folder of tables."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from netcensus.config import DEFAULT_STUDY, Box, Study
from netcensus.plans.catalog import all_jobs
from netcensus.session import build_session
from netcensus.study import prepare_tables, run_study

_PATH_OPTION_HELP = {
    "input_dir": "the raw files: wifi_<year>.csv, oui.txt and the census map",
    "data_dir": "the folder of input tables",
    "output_dir": "where the job keeps the tables and models that it stores",
    "model_dir": "a model that score_next_year saved",
    "map_path": "the census map as a .shp file, a folder of them or a .parquet table",
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the command given in `argv`, then show the result or write it to Parquet."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    job_kwargs = {
        name: value
        for name, value in vars(args).items()
        if name in (*_PATH_OPTION_HELP, "dates")
    }
    if "years" in args:
        try:
            job_kwargs["study"] = _build_study(args)
        except ValueError as error:
            parser.error(str(error))

    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("netcensus").setLevel(logging.INFO)
    result_df = args.job(build_session(), **job_kwargs)
    if args.save_as:
        result_df.write.parquet(args.save_as)
    else:
        result_df.show(truncate=40)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="netcensus", description=__doc__)
    subparsers = parser.add_subparsers(metavar="COMMAND", required=True)
    for name, job in {
        "study": run_study,
        "prepare": prepare_tables,
        **all_jobs(),
    }.items():
        summary = inspect.getdoc(job).partition("\n")[0]
        _add_options(
            subparsers.add_parser(name, help=summary, description=summary), job
        )
    return parser


def _add_options(
    subparser: argparse.ArgumentParser, job: Callable[..., DataFrame]
) -> None:
    """Add command-line options for the parameters in the job's signature."""
    subparser.set_defaults(job=job)
    parameters = inspect.signature(job).parameters
    for name, help_text in _PATH_OPTION_HELP.items():
        if name in parameters:
            required = parameters[name].default is inspect.Parameter.empty
            subparser.add_argument(
                f"--{name.replace('_', '-')}", required=required, help=help_text
            )
    if "dates" in parameters:
        subparser.add_argument(
            "--dates", nargs="+", metavar="DATE", help="the dumps to compare"
        )
    subparser.add_argument(
        "--save-as", metavar="PATH", help="store the result as a Parquet table"
    )
    if "study" not in parameters:
        return

    study_group = subparser.add_argument_group("study")
    study_group.add_argument(
        "--box", nargs=4, type=float, metavar=("SOUTH", "NORTH", "WEST", "EAST")
    )
    study_group.add_argument(
        "--years", nargs="+", type=int, default=DEFAULT_STUDY.years, metavar="YEAR"
    )
    study_group.add_argument(
        "--vendor",
        nargs=2,
        action="append",
        metavar=("SHORT", "NAME"),
        help="track this vendor, named as in the registry; may be repeated",
    )
    study_group.add_argument("--target", metavar="SHORT", help="the vendor to predict")
    study_group.add_argument(
        "--normalise-addresses", action="store_true", help="accept 0a:1b:2c:..."
    )
    study_group.add_argument(
        "--networks-table", metavar="PATH", help="as stored by located_networks"
    )


def _build_study(args: argparse.Namespace) -> Study:
    vendors = dict(args.vendor or DEFAULT_STUDY.vendors)
    default_target = (
        DEFAULT_STUDY.target if DEFAULT_STUDY.target in vendors else next(iter(vendors))
    )
    return Study(
        box=Box(*args.box) if args.box else DEFAULT_STUDY.box,
        vendors=vendors,
        target=args.target or default_target,
        years=tuple(args.years),
        normalise_addresses=args.normalise_addresses,
        networks_table=args.networks_table,
    )
