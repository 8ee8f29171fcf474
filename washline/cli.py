"""CLI: ``python -m washline <job> --data DIR [options]``. Each job's keyword arguments are exposed as options."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from washline.catalog import jobs
from washline.session import build_session
from washline.sources.exports import with_business_exports
from washline.sources.inputs import Inputs
from washline.sources.targets import ON_EMPTY_CHOICES
from washline.sources.workspace import Workspace
from washline.streaming.runner import TriggerConfig

FORMATS = ("parquet", "json", "csv")


def instant(text: str) -> datetime:
    """Parse an ISO 8601 timestamp, which must include a UTC offset."""
    parsed = datetime.fromisoformat(text)
    if parsed.tzinfo is None:
        raise argparse.ArgumentTypeError(
            f"{text!r} needs an offset, as in 2025-03-15T06:30-03:00"
        )
    return parsed


# Job parameters that can be set from the command line.
_OPTIONS: dict[str, dict[str, Any]] = {
    "as_of": {"type": instant, "help": "the run time (default: now)"},
    "tenant_id": {"help": "this account only"},
    "campaign": {"help": "the campaign's name"},
    "cnpjs": {"nargs": "+", "help": "these businesses only"},
    "on_empty": {
        "choices": ON_EMPTY_CHOICES,
        "help": "what happens to a snapshot whose audience is empty",
    },
    "start": {
        "type": date.fromisoformat,
        "help": "the first day of the loyalty period",
    },
    "days": {"type": int, "help": "how many days"},
    "control_days": {
        "type": int,
        "help": "the days between two unmessaged moments of a customer",
    },
    "source": {"help": "the folder of the exports to import"},
    "share": {"type": float, "help": "a fraction from 0 to 1"},
    "min_uplift": {
        "type": float,
        "help": "the gain in purchase probability that is worth a message",
    },
}


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, using the job's docstring as help text."""
    parser = argparse.ArgumentParser(
        prog="washline", description="Run one of the campaign jobs on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in sorted(jobs().items()):
        description = inspect.getdoc(job).replace("``", "")
        _add_options(
            subparsers.add_parser(
                name, help=description.splitlines()[0], description=description
            ),
            job,
        )
    return parser


def run(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run the selected job, passing only the options it accepts."""
    job = jobs()[args.job]
    parameters = inspect.signature(job).parameters
    inputs = Inputs(spark, args.data)
    if args.exports:
        quarantine_dir = args.out_dir and f"{args.out_dir}/quarantined_exports"
        inputs = with_business_exports(
            inputs, args.exports, args.exports_format, quarantine_dir
        )
    if args.out_dir and "out_dir" not in parameters:
        inputs = Workspace(inputs, args.out_dir).inputs
    options = {
        "as_of": datetime.now(UTC),
        **{name: value for name, value in vars(args).items() if value is not None},
    }
    options["pace"] = TriggerConfig(
        options.get("every"), options.get("files_per_batch")
    )
    keywords = (
        name
        for name, parameter in parameters.items()
        if parameter.kind is parameter.KEYWORD_ONLY
    )
    return job(
        spark, inputs, **{name: options[name] for name in keywords if name in options}
    )


def main(argv: Sequence[str] | None = None) -> None:
    """Run a job, and show or save its result."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("washline").setLevel(logging.INFO)
    result = run(build_session(args.master), args)
    if args.save:
        result.write.format(args.format).option("header", True).save(args.save)
    else:
        result.show(args.show, truncate=40)


def _add_options(
    parser: argparse.ArgumentParser, job: Callable[..., DataFrame]
) -> None:
    parameters = inspect.signature(job).parameters
    parser.add_argument("--data", required=True, help="the folder of the input tables")
    parser.add_argument(
        "--out-dir", help="the folder of the live targets, history and other outputs"
    )
    for name in parameters:
        if name in _OPTIONS:
            parser.add_argument(f"--{name.replace('_', '-')}", **_OPTIONS[name])
    if "pace" in parameters:
        parser.add_argument(
            "--every",
            help="keep running, and look for new files at this interval, as in '1 minute'",
        )
        parser.add_argument(
            "--files-per-batch",
            type=int,
            help="the most input files in one micro-batch",
        )
    parser.add_argument(
        "--exports",
        help="take customers, sales and history from these per-business exports",
    )
    parser.add_argument(
        "--exports-format", choices=("parquet", "json"), default="parquet"
    )
    parser.add_argument(
        "--save", help="write the result to this new folder instead of showing it"
    )
    parser.add_argument(
        "--format", choices=FORMATS, default="parquet", help="the format for --save"
    )
    parser.add_argument(
        "--show", type=int, default=20, help="how many rows of the result to show"
    )
    parser.add_argument(
        "--master", help="the Spark master; leave it out under spark-submit"
    )
