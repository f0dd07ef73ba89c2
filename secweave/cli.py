"""The command line: load, build, refresh, test and validate, or run any ready-made job.

Only `build` and `nightly` are told where the raw tables are; the other commands find them from the destination.
The exit status is 1 if a check failed or could not run, and 2 if an argument or an input is missing.
"""

from __future__ import annotations

import argparse
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence
from datetime import UTC, datetime
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from secweave import queries
from secweave.operators.lookups import union_tiers
from secweave.plans import build, extract, nightly
from secweave.plans.change_feed import ChangeFeed, OutOfStep
from secweave.plans.options import Options
from secweave.plans.status import build_status
from secweave.plans.target import FALLBACK_CLASS_LABEL
from secweave.plans.warehouse import Warehouse
from secweave.quality import suites, summaries
from secweave.quality.freshness import source_freshness
from secweave.quality.runner import run_suite
from secweave.quality.validation import (
    Mode,
    Run,
    append_results,
    get_checks_for_mode,
    validate,
)
from secweave.session import build_session
from secweave.sources.csv_feeds import FEEDS, load_seed
from secweave.sources.files import Folder
from secweave.sources.loading import FeedTables, LoadedSource
from secweave.sources.raw import (
    DEFAULT_DATABASE,
    DEFAULT_SCHEMA,
    CatalogSource,
    FolderSource,
    Source,
)

MAX_DISPLAY_ROWS = 100


def main(arguments: Sequence[str] | None = None) -> int:
    parser = _build_parser()
    parsed = parser.parse_args(arguments)
    logging.basicConfig(format="%(message)s")
    logging.getLogger("secweave").setLevel(logging.INFO)
    try:
        return parsed.command(
            SparkSession.getActiveSession() or build_session(), parsed
        )
    except FileNotFoundError as missing:
        parser.error(str(missing))
    except OutOfStep as misfit:
        print(f"Refused: {misfit}")
        return 1


def get_builtin_jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """The jobs of `secweave.queries` by name."""
    modules = (
        import_module(found.name)
        for found in pkgutil.iter_modules(queries.__path__, f"{queries.__name__}.")
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if not name.startswith("_")
        and list(inspect.signature(function).parameters) == ["spark", "data_dir"]
    }


def _load(spark: SparkSession, args: argparse.Namespace) -> int:
    """Load a landing folder: append new source files to their raw tables, and replace the crosswalks."""
    delivered = [
        name
        for name in args.feed or FEEDS
        if Folder(spark, f"{args.landing}/{name}").exists()
    ]
    if not delivered:
        raise FileNotFoundError(
            f"{args.landing} has no subfolder named after a feed to load"
        )
    manifests = []
    for feed in map(FEEDS.get, delivered):
        tables = FeedTables(spark, args.destination, feed)
        if tables.is_replaced:
            tables.load_in_full(args.landing)
        else:
            tables.load_new(args.landing, args.recheck)
        manifests.append(tables.manifest.read())
    totals = [
        F.count("*").alias("files"),
        *(F.sum(name).alias(name) for name in ("rows_loaded", "rows_rejected")),
    ]
    _show(
        union_tiers(*manifests)
        .groupBy("feed", "status")
        .agg(*totals)
        .sort("feed", "status")
    )
    return 0


def _build(spark: SparkSession, args: argparse.Namespace) -> int:
    """Build and publish every layer under the declared tests or, with a history, under all checks."""
    warehouse = _create_warehouse(spark, args)
    source = _get_explicit_source(spark, args) or (
        warehouse.source() if warehouse.knows_source() else _resolve_source(spark, args)
    )
    if args.keep_master:
        source = warehouse.keep_raw({"securities": source["securities"]}, beside=source)
    checks = get_checks_for_mode(volume=tuple(args.volume)) if args.history else None
    results = build.build(source, warehouse, _build_options(args), args.resume, checks)
    if args.history:
        append_results(results, args.history, Run(args.book, args.run_time))
    return _get_exit_code(results)


def _nightly(spark: SparkSession, args: argparse.Namespace) -> int:
    """Apply a table of delivered files to the raw master and taxonomy, then build and test every layer."""
    source = _resolve_source(spark, args)
    deliveries = spark.read.parquet(args.deliveries)
    return _get_exit_code(
        nightly.build_from_deliveries(
            source, deliveries, _create_warehouse(spark, args), _build_options(args)
        )
    )


def _mart(spark: SparkSession, args: argparse.Namespace) -> int:
    """Rebuild only the mart, by the maps as they were published, and test it."""
    tests = build.create_mart_check_run()
    return _get_exit_code(
        tests.results(
            build.rebuild_mart(
                _create_warehouse(spark, args), _build_options(args), tests
            )
        )
    )


def _refresh(spark: SparkSession, args: argparse.Namespace) -> int:
    """Reload one crosswalk, rebuild what depends on it, and test the mart."""
    warehouse = _create_warehouse(spark, args)
    if args.csv:
        parsed = load_seed(spark, args.csv, FEEDS[args.crosswalk].schema)
        entries = parsed.rows()
        if entries.isEmpty() or not parsed.rejects().isEmpty():
            print(
                f"Nothing was refreshed: {args.csv} is empty or has these faulty lines."
            )
            _show(parsed.rejects())
            return 1
    else:
        entries = (_get_explicit_source(spark, args) or warehouse.source())[
            args.crosswalk
        ]
    return _get_exit_code(
        build.refresh_crosswalk(
            warehouse, args.crosswalk, entries, _build_options(args)
        )
    )


def _test(spark: SparkSession, args: argparse.Namespace) -> int:
    """Run the declared tests on a published build, all of them or by relation or tag."""
    layers = build.open_build(_create_warehouse(spark, args))
    return _get_exit_code(
        run_suite(layers, suites.declared_tests(), args.tag, args.relation)
    )


def _validate(spark: SparkSession, args: argparse.Namespace) -> int:
    """Validate a published build, keep the results in a history, and give the verdict."""
    layers = (
        {}
        if args.mode == Mode.REPORT
        else build.open_build(_create_warehouse(spark, args))
    )
    results = validate(
        spark,
        layers,
        args.history,
        Run(args.book, args.run_time),
        args.mode,
        tuple(args.volume),
    )
    _show(summaries.summarize_run(results).sort("suite"))
    _show(summaries.summarize_categories(results).drop("run_id"))
    return _get_exit_code(results.withColumnRenamed("message", "observed"))


def _freshness(spark: SparkSession, args: argparse.Namespace) -> int:
    """Check the age of each source table's newest load."""
    source = (
        Warehouse(spark, args.destination).source()
        if args.destination
        else _resolve_source(spark, args)
    )
    ages = source_freshness(source, args.run_time).collect()
    for age in ages:
        print(
            f"{age.source_table}: {age.status}, last loaded {age.newest_loaded_at or 'never'}"
        )
    return int(any(age.status == "fail" for age in ages))


def _status(spark: SparkSession, args: argparse.Namespace) -> int:
    """Compare the mart with its raw tables as they stand now."""
    status = build_status(_create_warehouse(spark, args))
    status.show(vertical=True)
    return int(
        status.filter("source_rows = staged_rows AND source_rows = mart_rows").isEmpty()
    )


def _extract(spark: SparkSession, args: argparse.Namespace) -> int:
    """Store the mart's inserts, updates and deletions since its last version, or since another build."""
    mart = _create_warehouse(spark, args).table(suites.MART)
    if args.since:
        old = Warehouse(spark, args.since)[suites.MART]
    elif len(versions := mart.versions()) > 1:
        old = mart.read_version(versions[1])
    else:
        raise FileNotFoundError(f"{mart.path} has no earlier version to compare with")
    _show_changes(extract.publish_change_extract(old, mart.read(), args.output))
    return 0


def _send(spark: SparkSession, args: argparse.Namespace) -> int:
    """Add the mart's changes since they were last sent to a feed, however many builds ago that was."""
    _show_changes(
        ChangeFeed(spark, args.changes).send(
            _create_warehouse(spark, args)[suites.MART]
        )
    )
    return 0


def _receive(spark: SparkSession, args: argparse.Namespace) -> int:
    """Bring a downstream copy of the mart up to date from a feed, or refuse one that does not fit it."""
    print(
        f"{args.copy} is up to date, with {ChangeFeed(spark, args.changes).receive(args.copy).count()} rows."
    )
    return 0


def _run(spark: SparkSession, args: argparse.Namespace) -> int:
    """Run a ready-made job on a folder of Parquet tables."""
    result = get_builtin_jobs()[args.job](spark, args.data)
    if args.output:
        result.write.parquet(args.output)
    else:
        _show(result)
    return 0


def _resolve_source(spark: SparkSession, args: argparse.Namespace) -> Source:
    return _get_explicit_source(spark, args) or CatalogSource(spark, args.database)


def _get_explicit_source(
    spark: SparkSession, args: argparse.Namespace
) -> Source | None:
    if args.source:
        return FolderSource(spark, args.source)
    if args.loaded:
        return LoadedSource(spark, args.loaded)
    return CatalogSource(spark, args.database, args.schema) if args.schema else None


def _create_warehouse(spark: SparkSession, args: argparse.Namespace) -> Warehouse:
    return Warehouse(spark, args.destination, args.namespace, args.staging_schema)


def _build_options(args: argparse.Namespace) -> Options:
    return Options(args.run_time, args.strict, args.fill_unknown, args.fallback_label)


def _show(rows: DataFrame) -> None:
    rows.show(MAX_DISPLAY_ROWS, truncate=False)


def _show_changes(changes: DataFrame) -> None:
    _show(changes.groupBy("change").agg(F.sum("copies").alias("rows")).sort("change"))


def _get_exit_code(results: DataFrame) -> int:
    _show(results.select("check_name", "status", "observed"))
    return int(not results.filter(F.col("status").isin("fail", "error")).isEmpty())


def _build_parser() -> argparse.ArgumentParser:
    timed = argparse.ArgumentParser(add_help=False)
    timed.add_argument(
        "--run-time",
        type=datetime.fromisoformat,
        default=datetime.now(UTC),
        help="default: now",
    )

    def add_origins(
        parser: argparse.ArgumentParser, or_build: bool = False
    ) -> argparse.ArgumentParser:
        origin = parser.add_mutually_exclusive_group()
        origin.add_argument("--source", help="a folder of Parquet tables")
        origin.add_argument("--loaded", help="the destination of the load command")
        origin.add_argument(
            "--schema", help=f"a catalog schema; the last resort is {DEFAULT_SCHEMA}"
        )
        if or_build:
            origin.add_argument(
                "--destination",
                help="a build, to take the raw tables that it was made from",
            )
        parser.add_argument(
            "--database",
            default=DEFAULT_DATABASE,
            help="the schema's catalog (default: %(default)s)",
        )
        return parser

    def add_history(parser: argparse.ArgumentParser, required: bool) -> None:
        parser.add_argument(
            "--history", required=required, help="the folder of the JSON results"
        )
        parser.add_argument(
            "--book", default="master", help="the name under which the results are kept"
        )
        parser.add_argument(
            "--volume",
            nargs=2,
            type=int,
            default=suites.EXPECTED_VOLUME,
            metavar=("LEAST", "MOST"),
        )

    published = argparse.ArgumentParser(add_help=False, parents=[timed])
    published.add_argument(
        "--destination", required=True, help="the folder of the published layers"
    )
    published.add_argument(
        "--namespace",
        help="also name the tables in the catalog, as <namespace>_<layer>.<table>",
    )
    published.add_argument(
        "--staging-schema",
        help="the schema of the staging views (default: <namespace>_staging)",
    )

    converting = argparse.ArgumentParser(add_help=False, parents=[published])
    converting.add_argument(
        "--strict", action="store_true", help="stop on a value that does not convert"
    )
    converting.add_argument(
        "--fill-unknown",
        action="store_true",
        help="send unknown classes to the fallback",
    )
    converting.add_argument(
        "--fallback-label", default=FALLBACK_CLASS_LABEL, help="default: %(default)s"
    )

    parser = argparse.ArgumentParser(prog="secweave", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(
        action: Callable, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        name = action.__name__.lstrip("_")
        subparser = commands.add_parser(
            name, parents=parents, help=action.__doc__, description=action.__doc__
        )
        subparser.set_defaults(command=action)
        return subparser

    load = command(_load)
    load.add_argument(
        "--landing",
        required=True,
        help="a folder with one subfolder of CSV files per feed",
    )
    load.add_argument(
        "--destination", required=True, help="the folder of the raw tables"
    )
    load.add_argument(
        "--feed",
        action="append",
        choices=FEEDS,
        help="default: all that have a subfolder",
    )
    load.add_argument(
        "--recheck",
        action="store_true",
        help="also list the days that were finished and loaded",
    )

    full = add_origins(command(_build, converting))
    add_history(full, required=False)
    resume_help = (
        "keep the tables that a stopped build with the same --run-time finished"
    )
    full.add_argument("--resume", action="store_true", help=resume_help)
    keep_help = "build from a copy of the raw master that is bucketed by id, so that refreshes need not shuffle it"
    full.add_argument("--keep-master", action="store_true", help=keep_help)

    deliveries_help = "a Parquet table of feed, file_name, delivered_at and content"
    add_origins(command(_nightly, converting)).add_argument(
        "--deliveries", required=True, help=deliveries_help
    )
    command(_mart, converting)

    refresh = add_origins(command(_refresh, converting))
    refresh.add_argument("crosswalk", choices=build.DOWNSTREAM_RELATIONS)
    refresh.add_argument(
        "--csv",
        help="take the entries from this file, not from a source or the build's own",
    )

    test = command(_test, published)
    test.add_argument("--relation", action="append", choices=suites.RELATION_TAGS)
    test.add_argument("--tag", action="append")

    validation = command(_validate, published)
    add_history(validation, required=True)
    validation.add_argument("--mode", type=Mode, choices=list(Mode), default=Mode.ALL)

    add_origins(command(_freshness, timed), or_build=True)
    command(_status, published)

    changes = command(_extract, published)
    changes.add_argument(
        "--output", required=True, help="the folder of the extract's table"
    )
    changes.add_argument("--since", help="the destination of the build to compare with")

    fed = argparse.ArgumentParser(add_help=False)
    fed.add_argument("--changes", required=True, help="the folder of the change feed")
    command(_send, published, fed)
    command(_receive, fed).add_argument(
        "--copy", required=True, help="the folder of the downstream table"
    )

    run = command(_run)
    run.add_argument(
        "job",
        choices=sorted(get_builtin_jobs()),
        metavar="job",
        help="one of: %(choices)s",
    )
    run.add_argument("--data", required=True, help="a folder of Parquet tables")
    run.add_argument(
        "--output", help="write the result to this new folder instead of showing it"
    )
    return parser
