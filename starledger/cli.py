"""Run one job from the command line: ``python -m starledger JOB SOURCE [options]``."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from types import NoneType
from typing import get_args

from starledger.jobs import JOBS, Job
from starledger.plans.loading.customer_edits import KeyConflictError
from starledger.plans.reports.customer_ids import AmbiguousCustomerError
from starledger.session import build_session
from starledger.sources.schema import SchemaError
from starledger.sources.scratch import scratch_scope


def _get_option_converter(parameter: inspect.Parameter) -> Callable[[str], object]:
    """Return a converter for the parameter's type. Optional types parse ``none`` as None."""
    types = get_args(parameter.annotation) or (parameter.annotation,)
    parse = next(
        (numeric_type for numeric_type in (int, float) if numeric_type in types), str
    )

    def value(text: str) -> object:
        return None if NoneType in types and text == "none" else parse(text)

    return value


def _add_job_subparser(subparsers: argparse.Action, name: str, job: Job) -> None:
    description = inspect.getdoc(job)
    parser = subparsers.add_parser(
        name, help=description.splitlines()[0], description=description
    )
    parser.add_argument(
        "source", help="the warehouse: a Parquet folder, or catalog:SCHEMA"
    )
    parser.add_argument(
        "--output", help="a new folder for the result; else 20 rows are shown"
    )
    parser.add_argument(
        "--format", default="parquet", choices=["parquet", "orc", "json"]
    )
    for parameter in list(inspect.signature(job).parameters.values())[2:]:
        option = f"--{parameter.name.replace('_', '-')}"
        default = parameter.default
        if default is False:
            parser.add_argument(option, action="store_true")
        else:
            parser.add_argument(
                option,
                type=_get_option_converter(parameter),
                default=default,
                help=f"default: {default}",
            )


def main(argv: Sequence[str] | None = None) -> None:
    """Run the named job and show or write its result."""
    parser = argparse.ArgumentParser(
        prog="starledger", description="Run one warehouse job."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in JOBS.items():
        _add_job_subparser(subparsers, name, job)
    options = vars(parser.parse_args(argv))
    name, output_path, output_format = (
        options.pop(key) for key in ("job", "output", "format")
    )

    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("starledger").setLevel(logging.INFO)
    spark = build_session(f"starledger {name}")
    with scratch_scope(spark):
        try:
            result = JOBS[name](spark, **options)
        except (SchemaError, AmbiguousCustomerError, KeyConflictError) as error:
            parser.exit(1, f"{name}: {error}\n")
        if output_path is None:
            result.show(truncate=60)
        else:
            result.write.format(output_format).save(output_path)
