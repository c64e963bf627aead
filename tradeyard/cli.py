"""Command-line interface for running jobs via ``python -m tradeyard`` or ``spark-submit``."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
import sys
from collections.abc import Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tradeyard.errors import DataQualityError, InvalidRequest
from tradeyard.plans.parameters import parse_parameters
from tradeyard.plans.sequence import Step, find_job, run_sequence
from tradeyard.registry import JOBS
from tradeyard.runtime.session import build_session

EXIT_CHECK_FAILED = 1
EXIT_INVALID_REQUEST = 2


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return its exit code. Spark starts only after argument validation."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("tradeyard").setLevel(logging.INFO)
    try:
        options.command(options, spark)
    except (InvalidRequest, DataQualityError) as error:
        print(f"tradeyard: {error}", file=sys.stderr)
        return (
            EXIT_INVALID_REQUEST
            if isinstance(error, InvalidRequest)
            else EXIT_CHECK_FAILED
        )
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tradeyard", description="Run back-office data jobs."
    )
    subparsers = parser.add_subparsers(required=True)

    jobs_parser = subparsers.add_parser("jobs", help="list all jobs, or describe one")
    jobs_parser.add_argument("job", nargs="?")
    jobs_parser.set_defaults(command=_describe_job)

    run_parser = subparsers.add_parser("run", help="run one job")
    run_parser.add_argument("job")
    run_parser.add_argument("parameters", nargs="*", metavar="NAME=VALUE")
    run_parser.add_argument(
        "--output", help="write the rows that the job returns to this Parquet folder"
    )
    run_parser.set_defaults(command=_run_job)

    sequence_parser = subparsers.add_parser(
        "sequence", help="run or resume the steps of a plan file"
    )
    sequence_parser.add_argument(
        "plan", type=Path, help='a JSON list of {"job": ..., "parameters": ...}'
    )
    sequence_parser.add_argument(
        "--state-dir", required=True, help="where finished steps are recorded"
    )
    sequence_parser.add_argument("--stop-after", metavar="JOB")
    sequence_parser.set_defaults(command=_run_plan)
    return parser


def _describe_job(options: argparse.Namespace, _: SparkSession | None) -> None:
    if options.job is None:
        for name, job in JOBS.items():
            print(f"{name:<36}{inspect.getdoc(job).splitlines()[0]}")
        return
    job = find_job(JOBS, options.job)
    print(inspect.getdoc(job), "", "Parameters:", sep="\n")
    for parameter in list(inspect.signature(job).parameters.values())[1:]:
        default = (
            "" if parameter.default is parameter.empty else f" = {parameter.default!r}"
        )
        print(f"  {parameter.name}: {parameter.annotation}{default}")


def _run_job(options: argparse.Namespace, spark: SparkSession | None) -> None:
    if not all("=" in parameter for parameter in options.parameters):
        raise InvalidRequest("parameters are written NAME=VALUE")
    raw_parameters = dict(parameter.split("=", 1) for parameter in options.parameters)
    step = Step(
        options.job, parse_parameters(find_job(JOBS, options.job), raw_parameters)
    )
    step.check(JOBS)

    result = step.run(spark or build_session(options.job), JOBS)
    if isinstance(result, DataFrame) and options.output:
        result.write.parquet(options.output)
    elif isinstance(result, DataFrame):
        # Print only the schema: rows may contain PII, and stdout usually ends up in logs.
        print(
            f"{options.job} returned {result.schema.simpleString()}; save it with --output"
        )
    elif result is not None:
        print(result)


def _run_plan(options: argparse.Namespace, spark: SparkSession | None) -> None:
    try:
        steps = [Step(**entry) for entry in json.loads(options.plan.read_text())]
    except (OSError, TypeError, json.JSONDecodeError) as error:
        raise InvalidRequest(f"cannot read the plan {options.plan}: {error}") from None
    for step in steps:
        step.check(JOBS)
    spark = spark or build_session(options.plan.stem)
    run_sequence(spark, JOBS, steps, options.state_dir, options.stop_after)
