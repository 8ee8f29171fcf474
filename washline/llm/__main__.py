"""CLI for the corpus jobs: ``python -m washline.llm <job> --data DIR [--save DIR]``."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from washline.llm import jobs
from washline.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Run a corpus job, and show or save its result."""
    parser = argparse.ArgumentParser(
        prog="washline.llm", description="Run one of the corpus jobs on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in inspect.getmembers(jobs, inspect.isfunction):
        if name.endswith("_job"):
            description = inspect.getdoc(job).replace("``", "")
            subparser = subparsers.add_parser(
                name.removesuffix("_job"), help=description, description=description
            )
            subparser.add_argument(
                "--data",
                required=True,
                help="the folder of documents.parquet or pages.parquet",
            )
            subparser.add_argument(
                "--save",
                help="write the result to this new folder instead of showing it",
            )
            subparser.add_argument(
                "--master", help="the Spark master; leave it out under spark-submit"
            )
            subparser.set_defaults(job=job)
    args = parser.parse_args(argv)
    result = args.job(build_session(args.master), args.data)
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show(truncate=40)


if __name__ == "__main__":
    main()
