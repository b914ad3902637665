"""Command-line interface: `python -m stewardry {list,refresh,run,sql,publish,superseded}`."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.sql import DataFrame

from stewardry.jobs import JOBS, MODULES, discover_jobs
from stewardry.plans.refresh import build_inventory, refresh
from stewardry.rules import Rules
from stewardry.session import build_session
from stewardry.sources.scratch import temporary_scratch
from stewardry.sources.views import publish_views, register_views
from stewardry.sources.warehouse import TARGETS, Warehouse
from stewardry.streaming.runner import Pace

# Options shared by all jobs that write tables.
_BUILD_OPTIONS = ("root", "target", "run_id", "rules", "resume", "view_prefix")

# Job-specific options, each with its type and help text.
_JOB_OPTIONS = {
    "source_dir": (
        str,
        "the source tables, for a report on a warehouse that also needs them",
    ),
    "key": (str, "the logical table to drill into"),
    "table_name": (str, "the bare table name to resolve"),
    "placeholder": (str, "the storage location that links no tables"),
    "rows": (int, "the length of a preview"),
    "min_names": (int, "the fewest column names that make a layout"),
    "segment_count": (int, "the number of segments to find"),
}


def _get_doc_summary(obj: object) -> str:
    return inspect.getdoc(obj).splitlines()[0]


def _rules_file(path: str) -> Rules:
    try:
        return Rules.from_json(Path(path).read_text("utf-8"))
    except (OSError, TypeError, ValueError) as error:
        raise argparse.ArgumentTypeError(str(error)) from error


def _validate_job_options(job: Callable, args: argparse.Namespace) -> dict:
    """Validate the supplied CLI options against the job's signature and return them."""
    arg_values = {
        name: vars(args).get(name) for name in (*_BUILD_OPTIONS, *_JOB_OPTIONS, "pace")
    }
    options = {name: value for name, value in arg_values.items() if value is not None}
    _, _, *accepted = inspect.signature(job).parameters
    if "options" in accepted:
        accepted += _BUILD_OPTIONS
        if "root" not in options:
            args.parser.error(f"{job.__name__} stores tables and needs --root")
    if unsupported := [name for name in options if name not in accepted]:
        args.parser.error(f"{job.__name__} does not take: {', '.join(unsupported)}")
    return options


def _write_or_show(result: DataFrame, args: argparse.Namespace) -> None:
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(args.show, truncate=False)


def _list(_: argparse.Namespace) -> None:
    """List all jobs and reports."""
    for module in MODULES:
        print(f"\n{_get_doc_summary(module)}")
        for name, job in discover_jobs(module).items():
            print(f"  {name:<30}{_get_doc_summary(job)}")


def _refresh(args: argparse.Namespace) -> None:
    """Ingest an extract and rebuild Silver and Gold from it."""
    options = _validate_job_options(refresh, args)
    _write_or_show(
        build_inventory(refresh(build_session(), args.extract, **options)), args
    )


def _run(args: argparse.Namespace) -> None:
    """Run one job or report."""
    if args.interval or args.files_per_batch:
        args.pace = Pace(args.interval, args.files_per_batch)
    job = JOBS[args.job]
    options = _validate_job_options(job, args)
    spark = build_session()
    with temporary_scratch(spark):
        _write_or_show(job(spark, args.folder, **options), args)


def _sql(args: argparse.Namespace) -> None:
    """Query the stored tables by name."""
    spark = build_session()
    register_views(Warehouse(spark, args.warehouse))
    _write_or_show(spark.sql(args.statement), args)


def _publish(args: argparse.Namespace) -> None:
    """Publish the stored tables as views in the cluster's catalog."""
    for view in publish_views(Warehouse(build_session(), args.warehouse), args.prefix):
        print(view)


def _superseded(args: argparse.Namespace) -> None:
    """List the directories no longer needed by any job or report."""
    for path in Warehouse(build_session(), args.warehouse).superseded():
        print(path)


def _build_parser() -> argparse.ArgumentParser:
    build_options, output_options, warehouse_options = (
        argparse.ArgumentParser(add_help=False) for _ in range(3)
    )
    build_options.add_argument(
        "--root", help="the folder that holds the warehouse of each target"
    )
    build_options.add_argument(
        "--target", choices=TARGETS, help="the environment; dev by default"
    )
    build_options.add_argument(
        "--run-id", help="names the run; repeating it skips what is finished"
    )
    build_options.add_argument(
        "--resume",
        action="store_const",
        const=True,
        help="finish a stopped refresh, if any",
    )
    build_options.add_argument(
        "--rules", type=_rules_file, help="a JSON file of fields and thresholds"
    )
    build_options.add_argument(
        "--view-prefix", help="goes before the schema names that a refresh publishes"
    )
    output_options.add_argument(
        "--output", help="write the whole result to this new Parquet folder"
    )
    output_options.add_argument(
        "--show", type=int, default=20, help="how many rows to print otherwise"
    )
    warehouse_options.add_argument(
        "warehouse", help="a built warehouse: <root>/<target>"
    )

    parser = argparse.ArgumentParser(
        "stewardry", description="Governance scoring for catalogs."
    )
    subparsers = parser.add_subparsers(required=True)

    def add_command(name: str, action: Callable, *parents) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, parents=parents, help=_get_doc_summary(action)
        )
        subparser.set_defaults(action=action, parser=subparser)
        return subparser

    add_command("list", _list)
    refresh_parser = add_command("refresh", _refresh, build_options, output_options)
    refresh_parser.add_argument(
        "extract", help="a Parquet, .xlsx, .csv or .jsonl file or folder"
    )
    run_parser = add_command("run", _run, build_options, output_options)
    run_parser.add_argument(
        "job", choices=JOBS, metavar="job", help="a name that `list` shows"
    )
    run_parser.add_argument(
        "folder", help="the source tables or, for a report, a built warehouse"
    )
    run_parser.add_argument(
        "--interval", help="keep a stream running, such as '1 minute'"
    )
    run_parser.add_argument(
        "--files-per-batch", type=int, help="the most files in a batch of a stream"
    )
    for name, (arg_type, help_text) in _JOB_OPTIONS.items():
        run_parser.add_argument(
            f"--{name.replace('_', '-')}", type=arg_type, help=help_text
        )
    add_command("sql", _sql, warehouse_options, output_options).add_argument(
        "statement"
    )
    publish_parser = add_command("publish", _publish, warehouse_options)
    publish_parser.add_argument(
        "--prefix", default="", help="goes before each schema name, such as dev_"
    )
    add_command("superseded", _superseded, warehouse_options)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. A failed job raises, so a scheduler sees a non-zero exit code."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("stewardry").setLevel(logging.INFO)
    args.action(args)
