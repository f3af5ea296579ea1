"""The command line: run the build or any of its stages, or run a query on a data folder."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Sequence

from giftloom.catalog import discover_queries
from giftloom.jobs.analyse import analyse
from giftloom.jobs.build import Build, Inputs
from giftloom.jobs.refresh import refresh
from giftloom.session import build_session
from giftloom.sources.progress import STAGES, IncompleteStageError
from giftloom.sources.workspace import publish

logger = logging.getLogger("giftloom")


def _create_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="giftloom",
        description=__doc__,
        epilog="Arguments can be kept in a file, one per line, and passed as @FILE.",
        fromfile_prefix_chars="@",
    )
    subparsers = parser.add_subparsers(required=True)

    build = subparsers.add_parser(
        "build", help="turn the delivered files into curated tables"
    )
    build.set_defaults(run=_run_build)
    build.add_argument(
        "--donations", required=True, help="CSV file, folder or .parquet file table"
    )
    build.add_argument("--fundraisers", required=True, help="like --donations")
    build.add_argument(
        "--lists", required=True, help="folder of ID lists or .parquet file table"
    )
    build.add_argument(
        "--in-place", action="store_true", help="read the lists where they lie"
    )
    build.add_argument("--out", required=True, help="the build folder")
    build.add_argument(
        "--stage", choices=STAGES, action="append", help="run only these stages"
    )
    build.add_argument(
        "--resume", action="store_true", help="skip the stages that have finished"
    )
    build.add_argument(
        "--zone", default="UTC", help="the time zone in which donations are dated"
    )

    analysis = subparsers.add_parser(
        "analyse", help="add marts and panels to a finished build"
    )
    analysis.set_defaults(run=_run_analyse)
    analysis.add_argument("folder", help="the build folder")

    query = subparsers.add_parser("query", help="run one query and show its first rows")
    query.set_defaults(run=_query)
    query.add_argument("name", choices=discover_queries(), metavar="NAME")
    query.add_argument(
        "--data", required=True, help="a folder of tables, or a build folder"
    )
    query.add_argument(
        "--out", help="where to store result.parquet and the job's other output"
    )

    subparsers.add_parser("list", help="describe every query").set_defaults(
        run=_list_queries
    )
    return parser


def _run_build(arguments: argparse.Namespace) -> None:
    build = Build(build_session(), arguments.out)
    try:
        refresh(
            build,
            Inputs(
                arguments.donations,
                arguments.fundraisers,
                arguments.lists,
                arguments.in_place,
            ),
            arguments.stage or STAGES,
            resume=arguments.resume,
            zone=arguments.zone,
            on_progress=lambda step: logger.info("Finished %s", step),
        )
    finally:
        statuses = (f"{stage} {build.progress.status(stage)}" for stage in STAGES)
        logger.info("Stages of %s: %s", build.folder, ", ".join(statuses))


def _run_analyse(arguments: argparse.Namespace) -> None:
    for output in analyse(Build(build_session(), arguments.folder)):
        logger.info("Wrote %d rows to %s", output.row_count, output.path)


def _query(arguments: argparse.Namespace) -> None:
    query = discover_queries()[arguments.name]
    accepts_out_dir = "out_dir" in inspect.signature(query).parameters
    options = {"out_dir": arguments.out} if accepts_out_dir else {}
    result = query(build_session(), arguments.data, **options)
    if arguments.out:
        result = publish(result, arguments.out, "result")
    result.show(truncate=40)


def _list_queries(_: argparse.Namespace) -> None:
    for name, query in discover_queries().items():
        print(f"{name}: {inspect.getdoc(query).splitlines()[0]}")


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return the exit status."""
    arguments = _create_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s: %(message)s")
    logger.setLevel(logging.INFO)
    try:
        arguments.run(arguments)
    except (OSError, ValueError, IncompleteStageError) as error:
        logger.error("%s", error)
        return 1
    return 0
