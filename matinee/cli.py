"""Run the library's jobs from a shell."""

import argparse
import inspect
import json
import logging
from collections.abc import Sequence
from dataclasses import fields, replace
from typing import Any

from matinee.jobs import JOBS
from matinee.models.snapshot import expire_versions
from matinee.session import build_session
from matinee.settings import Settings
from matinee.sources.deliveries import Delivery
from matinee.sources.outputs import MissingOutputError, Workspace
from matinee.sources.scratch import temporary_scratch
from matinee.stages.comparison import read_metrics
from matinee.stages.deliverables import audit
from matinee.stages.full_run import (
    REPORT,
    REPORT_OUTPUT,
    StageFailed,
    all_stages,
    run_stages,
)

logger = logging.getLogger(__name__)


def _list_jobs(_: argparse.Namespace) -> int:
    for name, job in JOBS.items():
        print(f"{name:32}{inspect.getdoc(job).splitlines()[0]}")
    return 0


def _settings_from_args(arguments: argparse.Namespace) -> dict[str, Any]:
    overrides = {
        field.name: getattr(arguments, field.name)
        for field in fields(Settings)
        if field.name in arguments
    }
    return {
        name: tuple(value) if isinstance(value, list) else value
        for name, value in overrides.items()
    }


def _run_job(arguments: argparse.Namespace) -> int:
    spark = build_session(arguments.master)
    job = JOBS[arguments.name]
    overrides = _settings_from_args(arguments)
    parameters = inspect.signature(job).parameters
    options = dict(arguments.option)
    with temporary_scratch(spark):
        workspace = Workspace(spark, arguments.output)
        if overrides:
            replace(Settings.of(workspace), **overrides).store(workspace)
        if overrides and "settings" in parameters:
            options["settings"] = Settings.of(workspace)
        if "output_dir" in parameters and (overrides or arguments.output):
            options["output_dir"] = workspace.path
        result = job(spark, arguments.tables, **options)
        if arguments.output:
            result = workspace.output(f"results/{arguments.name}").write(result)
        result.show(arguments.show, truncate=60)
    return 0


def _run_stages(arguments: argparse.Namespace) -> int:
    workspace = Workspace(build_session(arguments.master), arguments.output)
    Settings(**_settings_from_args(arguments)).store(workspace)
    try:
        run_stages(workspace, all_stages(Delivery(arguments.ratings, arguments.titles)))
    except (StageFailed, MissingOutputError):
        logger.exception("the run failed")
        return 1
    finally:
        workspace.output(REPORT_OUTPUT).read(REPORT).orderBy("position").show()
    read_metrics(workspace).show()
    return 0


def _run_audit(arguments: argparse.Namespace) -> int:
    report = audit(Workspace(build_session(arguments.master), arguments.output))
    report.show(truncate=False)
    return 0 if report.first().passed else 1


def _run_expire(arguments: argparse.Namespace) -> int:
    for version in expire_versions(
        Workspace(build_session(arguments.master), arguments.output), arguments.keep
    ):
        print(f"{version.fate:12}{version.path}")
    return 0


def _parse_core_size(text: str) -> int | None:
    return None if text == "all" else int(text)


def _parse_option(text: str) -> tuple[str, Any]:
    name, _, value = text.partition("=")
    return name, json.loads(value)


def _add_settings_arguments(parser: argparse.ArgumentParser, description: str) -> None:
    group = parser.add_argument_group(
        "settings", description, argument_default=argparse.SUPPRESS
    )
    group.add_argument(
        "--core-users",
        type=_parse_core_size,
        help="how many of the most active users to keep, or 'all'",
    )
    group.add_argument(
        "--core-movies",
        type=_parse_core_size,
        help="how many of the most rated movies to keep, or 'all'",
    )
    group.add_argument(
        "--test-share", type=float, help="the share of each user's ratings to hold out"
    )
    group.add_argument(
        "--relevant-stars",
        type=float,
        help="the stars from which a list should have foreseen a rating",
    )
    group.add_argument(
        "--n-neighbours", type=int, help="the number of neighbours behind a prediction"
    )
    group.add_argument(
        "--alpha", type=float, help="the factor model's share of a hybrid score"
    )
    group.add_argument(
        "--n-factors",
        type=int,
        nargs="+",
        help="the numbers of factors to try in tuning",
    )
    group.add_argument(
        "--n-passes", type=int, nargs="+", help="the numbers of passes to try in tuning"
    )
    group.add_argument(
        "--regularisation", type=float, nargs="+", help="the penalties to try in tuning"
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="matinee", description=__doc__)
    parser.add_argument(
        "--master",
        help="the Spark master; by default Spark's own configuration decides",
    )
    subparsers = parser.add_subparsers(required=True)

    subparsers.add_parser("list", help="name and describe all jobs").set_defaults(
        command=_list_jobs
    )

    job_cmd = subparsers.add_parser(
        "job", help="run one job on a folder of input tables"
    )
    job_cmd.add_argument("name", choices=JOBS, metavar="NAME")
    job_cmd.add_argument(
        "--tables",
        required=True,
        help="the folder that holds ratings.parquet, movies.parquet and so on",
    )
    job_cmd.add_argument(
        "--output", help="the workspace that keeps the result, models and rejected rows"
    )
    job_cmd.add_argument(
        "--show", type=int, default=20, help="the number of result rows to print"
    )
    job_cmd.add_argument(
        "--option",
        type=_parse_option,
        action="append",
        default=[],
        help="a job's parameter as NAME=NUMBER",
    )
    _add_settings_arguments(
        job_cmd,
        "Those given are stored in the workspace; the others stay as they are there.",
    )
    job_cmd.set_defaults(command=_run_job)

    run_cmd = subparsers.add_parser(
        "run", help="run or resume all stages from raw files to exported lists"
    )
    run_cmd.add_argument(
        "--ratings", required=True, nargs="+", help="rating files, or folders of them"
    )
    run_cmd.add_argument("--titles", required=True, help="the title file")
    run_cmd.add_argument("--output", required=True, help="the workspace")
    _add_settings_arguments(
        run_cmd,
        "Those left out take their defaults. Stages that a change does not reach are reused.",
    )
    run_cmd.set_defaults(command=_run_stages)

    audit_cmd = subparsers.add_parser(
        "audit", help="report which deliverables of a workspace are complete"
    )
    audit_cmd.add_argument("--output", required=True, help="the workspace")
    audit_cmd.set_defaults(command=_run_audit)

    expire_cmd = subparsers.add_parser(
        "expire",
        help="expire old ratings, models and lists, and name the unneeded folders",
    )
    expire_cmd.add_argument("--output", required=True, help="the workspace")
    expire_cmd.add_argument(
        "--keep",
        type=int,
        default=2,
        help="how many versions of each to keep beside those in use",
    )
    expire_cmd.set_defaults(command=_run_expire)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("matinee").setLevel(logging.INFO)
    return arguments.command(arguments)
