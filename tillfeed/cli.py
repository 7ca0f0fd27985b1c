"""Run one of the library's jobs from the command line."""

from __future__ import annotations

import argparse
import inspect
import json
from collections.abc import Callable, Sequence
from typing import Any

from pyspark.sql import DataFrame

from tillfeed.jobs import (
    corrections,
    dimensions,
    files,
    intake,
    lines,
    mail,
    models,
    quality,
    sales,
    streams,
    warehouse,
)
from tillfeed.session import build_session

_LOAD_MODULES = (
    intake,
    mail,
    files,
    lines,
    dimensions,
    warehouse,
    corrections,
    streams,
)
_REPORT_MODULES = (quality, sales, models)
JOBS: dict[str, Callable[..., DataFrame]] = {
    name: job
    for module in (*_LOAD_MODULES, *_REPORT_MODULES)
    for name, job in vars(module).items()
    if inspect.isfunction(job)
    and job.__module__ == module.__name__
    and not name.startswith("_")
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    args = parser.parse_args(argv)
    job, options = JOBS[args.job], dict(args.set)
    for name in ("out_dir", "batch_id", "every"):
        if getattr(args, name) is not None:
            options[name] = getattr(args, name)
    try:
        inspect.signature(job).bind(None, args.data_dir, **options)
    except TypeError as error:
        parser.error(f"{args.job} {error}")
    result_df = job(build_session(args.master), args.data_dir, **options)
    if args.save:
        result_df.write.parquet(args.save)
    else:
        result_df.show(truncate=40)


def _build_parser() -> argparse.ArgumentParser:
    summaries = (
        f"  {name:28}{inspect.getdoc(job).splitlines()[0]}"
        for name, job in JOBS.items()
    )
    parser = argparse.ArgumentParser(
        prog="tillfeed",
        description=__doc__,
        epilog="\n".join(["jobs:", *summaries]),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "job", choices=JOBS, metavar="job", help="one of the jobs below"
    )
    parser.add_argument("data_dir", help="the folder of input tables")
    parser.add_argument(
        "--out-dir", help="where the job keeps its output; by default, in scratch"
    )
    parser.add_argument(
        "--batch-id", help="names a load of staged rows, so a replay adds nothing"
    )
    parser.add_argument(
        "--every", help="keep a stream running on this interval, e.g. '2 minutes'"
    )
    parser.add_argument(
        "--save", help="write the result to this new folder instead of showing it"
    )
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    parser.add_argument(
        "--set",
        type=_option,
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="an option of the settings, e.g. reject_unmatched=true",
    )
    return parser


def _option(text: str) -> tuple[str, Any]:
    """Parse ``NAME=VALUE``, decoding the value as JSON and falling back to a plain string."""
    name, _, value = text.partition("=")
    try:
        return name, json.loads(value)
    except ValueError:
        return name, value
