"""Command-line interface: search and ``ingest`` commands for TLE catalog files, ``report`` for the standard tables."""

import argparse
import ast
import importlib
import inspect
import json
import logging
import pkgutil
from collections.abc import Callable, Sequence
from dataclasses import asdict
from datetime import datetime
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from skypass import plans
from skypass.operators.records import MalformedRecordError
from skypass.operators.regions import InvalidRegionError
from skypass.plans.catalog import ingest_folder, read_rejected
from skypass.plans.search import (
    Regions,
    archive_folder,
    count_folder,
    follow_folder,
    search_folder,
)
from skypass.session import build_session
from skypass.sources.text import HiddenFileError


def get_standard_reports() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the jobs that depend only on the standard tables, keyed by name."""
    module_names = (
        info.name
        for info in pkgutil.iter_modules(plans.__path__)
        if info.name != "standard"
    )
    modules = (
        importlib.import_module(f"{plans.__name__}.{name}") for name in module_names
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if list(inspect.signature(function).parameters) == ["spark", "data_dir"]
    }


def _load_regions(spark: SparkSession, regions_arg: str) -> Regions:
    return (
        ast.literal_eval(regions_arg)
        if regions_arg.lstrip().startswith("[")
        else spark.read.parquet(regions_arg)
    )


def _get_search_options(args: argparse.Namespace) -> dict[str, Any]:
    return {
        "start": args.start,
        "step_seconds": args.step,
        "days": args.days,
        "parallelism": args.parallelism,
        "strict": not args.quarantine,
        "deep_space": not args.near_earth_only,
    }


def _search(spark: SparkSession, args: argparse.Namespace) -> dict[str, Any]:
    regions = _load_regions(spark, args.regions)
    options = _get_search_options(args)
    result = search_folder(
        spark,
        args.catalog,
        regions,
        args.output,
        max_records=args.max_records,
        **options,
    )
    return asdict(result.samples)


def _count(spark: SparkSession, args: argparse.Namespace) -> dict[str, Any]:
    regions = _load_regions(spark, args.regions)
    options = _get_search_options(args)
    _, summary = count_folder(spark, args.catalog, regions, args.output, **options)
    return summary.asDict()


def _archive(spark: SparkSession, args: argparse.Namespace) -> dict[str, Any]:
    archive = archive_folder(
        spark,
        args.catalog,
        _load_regions(spark, args.regions),
        args.output,
        **_get_search_options(args),
    )
    return dict(zip(("hits", "bytes"), archive.size(), strict=True))


def _follow(spark: SparkSession, args: argparse.Namespace) -> dict[str, Any]:
    grid_options = {
        "start": args.start,
        "step_seconds": args.step,
        "days": args.days,
        "mark_ticks": args.every,
    }
    regions = _load_regions(spark, args.regions)
    search = follow_folder(
        spark,
        args.catalog,
        regions,
        args.output,
        strict=not args.quarantine,
        **grid_options,
    )
    return {"hits": search.hits().count()}


def _ingest(spark: SparkSession, args: argparse.Namespace) -> dict[str, Any]:
    catalog = ingest_folder(
        spark, args.catalog, args.output, strict=not args.quarantine
    )
    return {
        "accepted": catalog.count(),
        "rejected": read_rejected(spark, args.output).count(),
    }


def _report(spark: SparkSession, args: argparse.Namespace) -> dict[str, Any]:
    get_standard_reports()[args.name](spark, args.data).write.parquet(args.output)
    return {"rows": spark.read.parquet(args.output).count()}


def _build_parser() -> argparse.ArgumentParser:
    output_parser = argparse.ArgumentParser(add_help=False)
    output_parser.add_argument(
        "--output", required=True, help="a folder that does not exist yet"
    )

    catalog_parser = argparse.ArgumentParser(add_help=False, parents=[output_parser])
    catalog_parser.add_argument(
        "catalog", help="a file or folder of two-line element sets"
    )
    catalog_parser.add_argument(
        "--quarantine",
        action="store_true",
        help="set bad input aside instead of stopping",
    )

    grid_parser = argparse.ArgumentParser(add_help=False, parents=[catalog_parser])
    grid_parser.add_argument(
        "--regions",
        required=True,
        help="[[(lat, lon), ...], ...] or a Parquet table of regions",
    )
    grid_parser.add_argument(
        "--step", type=float, default=1, help="seconds between ticks (default: 1)"
    )
    grid_parser.add_argument(
        "--days", type=float, default=5, help="length of the search (default: 5)"
    )

    sampling_parser = argparse.ArgumentParser(add_help=False, parents=[grid_parser])
    sampling_parser.add_argument(
        "--start", type=datetime.fromisoformat, help="first tick, in UTC (default: now)"
    )
    sampling_parser.add_argument(
        "--parallelism",
        type=int,
        help="number of tasks (default: by the amount of work)",
    )
    sampling_parser.add_argument(
        "--near-earth-only",
        action="store_true",
        help="skip orbits of 225 minutes or more",
    )

    parser = argparse.ArgumentParser(
        prog="skypass", description="Find when satellites are over regions."
    )
    commands = parser.add_subparsers(required=True)
    search = commands.add_parser(
        "search",
        parents=[sampling_parser],
        help="store every hit with its state and subpoint",
    )
    search.add_argument("--max-records", type=int, help="search only the first records")
    search.set_defaults(run=_search)
    commands.add_parser(
        "count", parents=[sampling_parser], help="count each satellite's hits"
    ).set_defaults(run=_count)
    commands.add_parser(
        "archive", parents=[sampling_parser], help="store every hit compactly"
    ).set_defaults(run=_archive)
    follow = commands.add_parser(
        "follow",
        parents=[grid_parser],
        help="search with a progress log; run it again to resume",
    )
    follow.add_argument(
        "--start", type=datetime.fromisoformat, required=True, help="first tick, in UTC"
    )
    follow.add_argument(
        "--every",
        type=int,
        default=40_000,
        help="ticks between two marks (default: 40000)",
    )
    follow.set_defaults(run=_follow)
    commands.add_parser(
        "ingest", parents=[catalog_parser], help="load text into a typed table"
    ).set_defaults(run=_ingest)
    report = commands.add_parser(
        "report", parents=[output_parser], help="run a job on the standard tables"
    )
    report.add_argument(
        "name",
        choices=sorted(get_standard_reports()),
        metavar="name",
        help="one of: %(choices)s",
    )
    report.add_argument(
        "--data", required=True, help="the folder that holds the tables"
    )
    report.set_defaults(run=_report)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command and print its summary as a single line of JSON."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("skypass").setLevel(logging.INFO)
    try:
        print(json.dumps(args.run(build_session(), args)))
    except (MalformedRecordError, InvalidRegionError, HiddenFileError) as error:
        raise SystemExit(f"{error}; --quarantine would set it aside") from error
