"""Command-line interface: ``python -m oddsmill JOB ...``, with job parameters as arguments."""

from __future__ import annotations

import argparse
import inspect
import logging
import typing
from collections.abc import Mapping, Sequence
from datetime import datetime, timezone
from types import ModuleType

import oddsmill
from oddsmill.functions.times import DEFAULT_RUN_TIME
from oddsmill.jobs import JOBS, Job
from oddsmill.runtime.session import build_session


def build_parser(
    jobs: Mapping[str, Job] = JOBS, package: ModuleType = oddsmill
) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog=package.__name__, description=package.__doc__)
    subparsers = parser.add_subparsers(title="jobs", metavar="JOB", required=True)
    for name, job in jobs.items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name.replace("_", "-"),
            help=description.partition("\n")[0],
            description=description,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        _add_parameters(subparser, job)
        subparser.add_argument(
            "--show", type=int, default=20, help="rows to print (default: 20)"
        )
        subparser.add_argument(
            "--save", help="write the result to this new Parquet folder instead"
        )
        subparser.set_defaults(job=job)
    return parser


def _add_parameters(subparser: argparse.ArgumentParser, job: Job) -> None:
    """Add a job's required parameters as positional arguments and the rest as options."""
    _session, *parameters = inspect.signature(job, eval_str=True).parameters.values()
    for parameter in parameters:
        param_type, *_ = typing.get_args(parameter.annotation) or [parameter.annotation]
        parse = datetime.fromisoformat if param_type is datetime else param_type
        option = "--" + parameter.name.replace("_", "-")
        default = parameter.default
        if default is parameter.empty:
            subparser.add_argument(parameter.name, type=parse)
        elif param_type is bool:
            subparser.add_argument(
                option, action=argparse.BooleanOptionalAction, default=default
            )
        elif default is DEFAULT_RUN_TIME:
            now = datetime.now(timezone.utc)
            subparser.add_argument(
                option, type=parse, default=now, help="ISO time (default: now)"
            )
        else:
            subparser.add_argument(
                option, type=parse, default=default, help="(default: %(default)s)"
            )


def main(
    argv: Sequence[str] | None = None, parser: argparse.ArgumentParser | None = None
) -> None:
    options = vars((parser or build_parser()).parse_args(argv))
    job = options.pop("job")
    num_rows = options.pop("show")
    output_path = options.pop("save")
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("oddsmill").setLevel(logging.INFO)
    result = job(build_session(f"oddsmill {job.__name__}"), **options)
    if output_path:
        result.write.parquet(output_path)
    else:
        result.show(num_rows, truncate=80)
