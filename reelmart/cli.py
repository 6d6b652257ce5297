"""Command-line interface for listing and running jobs."""

import argparse
import inspect
import json
import logging
from collections.abc import Mapping, Sequence
from pathlib import Path

from reelmart.registry import JOBS, Job
from reelmart.session import start_session


def main(argv: Sequence[str] | None = None, jobs: Mapping[str, Job] = JOBS) -> None:
    """Parse ``argv`` (``sys.argv[1:]`` by default), then list ``jobs`` or run one of them."""
    parser = _build_parser(jobs)
    args = parser.parse_args(argv)
    if args.command == "list":
        print("\n".join(_describe_job(name, job) for name, job in jobs.items()))
        return

    job = jobs[args.job]
    try:
        settings = _settings(job, args)
    except ValueError as error:
        parser.error(str(error))
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("reelmart").setLevel(logging.INFO)

    result_df = job(start_session(), args.data, **settings)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(args.rows, truncate=60)


def _build_parser(jobs: Mapping[str, Job]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="reelmart", description="Run jobs on Spark.")
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="describe all jobs and their settings")

    run_parser = subparsers.add_parser("run", help="run one job")
    run_parser.add_argument(
        "job", choices=jobs, metavar="job", help="a name that 'list' shows"
    )
    run_parser.add_argument(
        "--data", default=".", help="folder of input tables, or an earlier target"
    )
    run_parser.add_argument(
        "--target", help="folder for the tables that the job maintains"
    )
    run_parser.add_argument(
        "--set", action="append", default=[], metavar="NAME=VALUE", help="a setting"
    )
    run_parser.add_argument(
        "--settings", type=Path, help="JSON file of settings, such as a connection"
    )
    run_parser.add_argument(
        "--output", help="new folder for the result as Parquet; else it is printed"
    )
    run_parser.add_argument(
        "--rows", type=int, default=20, help="how many rows to print"
    )
    return parser


def _get_default_params(job: Job) -> dict[str, object]:
    parameters = inspect.signature(job).parameters.values()
    return {
        param.name: param.default
        for param in parameters
        if param.default is not param.empty
    }


def _describe_job(name: str, job: Job) -> str:
    settings = ", ".join(
        f"{setting}={value!r}" for setting, value in _get_default_params(job).items()
    )
    return f"{name}({settings})\n    {inspect.getdoc(job).splitlines()[0]}"


def _settings(job: Job, args: argparse.Namespace) -> dict[str, object]:
    """Build the job's kwargs. A ``--set`` value is parsed as JSON if its default is a number, bool or tuple."""
    defaults = _get_default_params(job)
    settings = (
        json.loads(args.settings.read_text(encoding="utf-8")) if args.settings else {}
    )
    for assignment in args.set:
        name, separator, raw_value = assignment.partition("=")
        if not separator:
            raise ValueError(f"--set takes NAME=VALUE, not {assignment!r}")
        settings[name] = (
            json.loads(raw_value)
            if isinstance(defaults.get(name), int | float | tuple)
            else raw_value
        )
    if args.target:
        settings["target"] = args.target
    if unknown_keys := sorted(settings.keys() - defaults.keys()):
        raise ValueError(f"{job.__name__} has no setting {', '.join(unknown_keys)}")
    return settings
