"""Copy relational tables into a keyed target, keep it current from a change log, and prove both agree.

A command whose validation fails exits with status 1.
"""

import argparse
import inspect
import logging
import os
from collections.abc import Callable, Sequence
from datetime import datetime
from functools import partial
from typing import Any

from pyspark.sql import SparkSession

from keyferry.catalog import CHUNK_WIDTH, CONSUMER_GROUP, COPY_WORKERS, TABLE_NAMES
from keyferry.operators.progress import compute_migration_status
from keyferry.operators.readings import QUIET_SECONDS
from keyferry.operators.synthetic import DEFAULT_SIZES
from keyferry.plans.copy import BulkCopy, checkpoint_files
from keyferry.plans.export import DeltaExport, export_documents, generate_tables
from keyferry.plans.migration import migrate
from keyferry.plans.validate import Verdict, repair, validate
from keyferry.queries.registry import QUERIES
from keyferry.session import session_builder
from keyferry.sources.database import DatabaseSource
from keyferry.sources.feeds import ChangeFeed, FileFeed, KafkaFeed
from keyferry.sources.inputs import EXPORT_TIME_SETTING
from keyferry.sources.tables import ParquetSource, Source, read_export_time
from keyferry.storage.target import (
    FIELD_CHANGES,
    LOG_ORDER_METADATA_KEY,
    FieldTarget,
    LogOrderTarget,
    Target,
)
from keyferry.streaming.consumer import consume, get_progress
from keyferry.streaming.runner import Limits, stop_on_signals

Options = argparse.Namespace


def main(
    arguments: Sequence[str] | None = None, spark: SparkSession | None = None
) -> int:
    """Run one command and return its exit status."""
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("keyferry").setLevel(logging.INFO)
    verdict = options.command(spark or session_builder().getOrCreate(), options)
    if verdict is None:
        return 0
    verdict.checks.orderBy("check_name", "table_name").show(100, truncate=False)
    return 0 if verdict.passed else 1


def _migrate(spark: SparkSession, options: Options) -> Verdict:
    """Copy the tables, replay the log until it is drained, and validate."""
    return migrate(
        _create_bulk_copy(spark, options),
        _create_change_feed(spark, options),
        options.group,
    )


def _copy(spark: SparkSession, options: Options) -> None:
    """Copy the tables into the target, or continue an interrupted copy."""
    _print_summary(_create_bulk_copy(spark, options).run())


def _replay(spark: SparkSession, options: Options) -> None:
    """Apply the change log to the target: until it is drained, for a set time, or without end."""
    timed = options.timeout is not None
    with stop_on_signals() as stop:
        limits = Limits(
            options.follow or timed,
            options.timeout,
            QUIET_SECONDS if timed else None,
            stop,
        )
        consume(
            _create_change_feed(spark, options),
            _create_target(spark, options),
            limits,
            options.group,
        )


def _validate(spark: SparkSession, options: Options) -> Verdict:
    """Compare the target with the source and write a report."""
    target = _create_target(spark, options)
    return validate(
        _create_source(spark, options), target.rows(), target.reports, options.screen
    )


def _repair(spark: SparkSession, options: Options) -> Verdict:
    """Rewrite the target's wrong rows from the source and validate again."""
    return repair(_create_source(spark, options), _create_target(spark, options))[1]


def _status(spark: SparkSession, options: Options) -> None:
    """Show counts, percent complete, checkpoints and the consumer's counters."""
    target = _create_target(spark, options)
    status = compute_migration_status(
        _create_source(spark, options).keys(), target.keys(), checkpoint_files(target)
    )
    status.orderBy("table_name").show(truncate=False)
    print("consumer:", get_progress(target) or "not started")


def _compact(spark: SparkSession, options: Options) -> None:
    """Fold the target's changes into its base, and list the folders that can be expired afterwards."""
    target = _create_target(spark, options)
    target.compact()
    print(*target.unused_parts(), sep="\n")


def _export(spark: SparkSession, options: Options) -> None:
    """Write the target as JSON documents for a document store, one folder per table."""
    rows = _create_target(spark, options).rows()
    if options.delta:
        DeltaExport(spark, options.output).export(rows)
    else:
        export_documents(rows, options.output)


def _generate(spark: SparkSession, options: Options) -> None:
    """Write invented source tables for a rehearsal."""
    sizes = {name: getattr(options, name) for name in TABLE_NAMES}
    _print_summary(generate_tables(spark, options.output, sizes, options.seed))


def _query(spark: SparkSession, options: Options) -> None:
    """Run a ready-made query on an input folder, and show or save its result."""
    if options.exported_at:
        spark.conf.set(EXPORT_TIME_SETTING, options.exported_at.isoformat())
    query = QUERIES[options.name]
    result = query(
        spark,
        options.inputs,
        **{p.name: getattr(options, p.name) for p in _get_query_parameters(query)},
    )
    if options.save:
        result.write.parquet(options.save)
    else:
        result.show(options.show, truncate=False)


def _create_source(spark: SparkSession, options: Options) -> Source:
    if options.source.startswith("jdbc:"):
        login = {
            "user": os.environ.get("KEYFERRY_DB_USER"),
            "password": os.environ.get("KEYFERRY_DB_PASSWORD"),
        }
        given = {name: value for name, value in login.items() if value}
        return DatabaseSource(
            spark,
            options.source,
            given,
            connections=getattr(options, "workers", COPY_WORKERS),
        )
    exported_at = options.exported_at or read_export_time(spark, options.source)
    if exported_at is None:
        raise SystemExit(
            f"{options.source} has no export.json, so say with --exported-at when it was exported"
        )
    return ParquetSource(spark, options.source, exported_at)


def _create_target(spark: SparkSession, options: Options) -> Target:
    """A target keeps the way of merging that its consumer began with."""
    target = Target(spark, options.target)
    asked = getattr(options, "merging", None)
    begun = FieldTarget if target.folders(FIELD_CHANGES) else Target
    begun = LogOrderTarget if target.notes.get(LOG_ORDER_METADATA_KEY) else begun
    if asked not in (None, begun) and get_progress(target).get("applied"):
        raise SystemExit(
            f"{options.target} has been merging in another way, so this one needs a new target"
        )
    return (asked or begun)(spark, options.target)


def _create_bulk_copy(spark: SparkSession, options: Options) -> BulkCopy:
    source = _create_source(spark, options)
    waves = 1 if isinstance(source, DatabaseSource) else options.workers
    return BulkCopy(
        source,
        _create_target(spark, options),
        options.run,
        chunk_width=options.chunk_width,
        workers=waves,
    )


def _create_change_feed(spark: SparkSession, options: Options) -> ChangeFeed:
    if options.log:
        return FileFeed(spark, options.log, batch_size=options.batch_size)
    return KafkaFeed(spark, options.kafka, options.batch_size)


def _print_summary(summary: list[dict[str, Any]]) -> None:
    for line in summary:
        print(
            "{table:<12} {records:>15,} rows {seconds:>9.1f} s {rows_per_second:>13,.0f} rows/s".format(
                **line
            )
        )


def _build_parser() -> argparse.ArgumentParser:
    source, copy, feed, target, output = (
        argparse.ArgumentParser(add_help=False) for _ in range(5)
    )
    source.add_argument(
        "--source", required=True, help="a folder of src_<table>.parquet, or a JDBC URL"
    )
    source.add_argument(
        "--exported-at",
        type=datetime.fromisoformat,
        help="the time of the export (default: from export.json)",
    )
    origin = feed.add_mutually_exclusive_group(required=True)
    origin.add_argument("--log", help="a Parquet file or folder of deliveries")
    origin.add_argument(
        "--kafka", metavar="SERVERS", help="the bootstrap servers of a Kafka cluster"
    )
    feed.add_argument(
        "--batch-size",
        type=int,
        metavar="MESSAGES",
        help="about how many to commit at a time",
    )
    feed.add_argument(
        "--group",
        default=CONSUMER_GROUP,
        help="the consumer group; a new one reads from the start",
    )
    merging = partial(
        feed.add_mutually_exclusive_group().add_argument,
        action="store_const",
        dest="merging",
    )
    merging(
        "--merge-fields",
        const=FieldTarget,
        help="let an upsert set only the fields that it holds",
    )
    merging(
        "--log-order",
        const=LogOrderTarget,
        help="let a row's last change decide, whatever its clock",
    )
    copy.add_argument(
        "--run",
        type=int,
        default=1,
        help="a new number disregards the checkpoints of earlier runs",
    )
    copy.add_argument(
        "--chunk-width", type=int, default=CHUNK_WIDTH, help="ids per recorded chunk"
    )
    copy.add_argument(
        "--workers",
        type=int,
        default=COPY_WORKERS,
        help="database connections, or waves at a time",
    )
    target.add_argument("--target", required=True, help="the target's folder")
    output.add_argument("--output", required=True, help="the folder to write to")

    parser = argparse.ArgumentParser(prog="keyferry", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(
        function: Callable, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        name = function.__name__.lstrip("_")
        summary = function.__doc__
        added = commands.add_parser(
            name, parents=parents, help=summary, description=summary
        )
        added.set_defaults(command=function)
        return added

    command(_migrate, source, copy, feed, target)
    command(_copy, source, copy, target)
    replay = command(_replay, feed, target)
    replay.add_argument(
        "--follow", action="store_true", help="keep reading until SIGINT or SIGTERM"
    )
    replay.add_argument(
        "--timeout",
        type=float,
        help=f"follow for so many seconds, or until idle for {QUIET_SECONDS}",
    )
    validation = command(_validate, source, target)
    validation.add_argument(
        "--screen", action="store_true", help="compare rows only where digests differ"
    )
    command(_repair, source, target)
    command(_status, source, target)
    command(_compact, target)
    export = command(_export, target, output)
    export.add_argument(
        "--delta",
        action="store_true",
        help="write only what changed since the last such export",
    )
    generate = command(_generate, output)
    generate.add_argument("--seed", type=int, default=0)
    for name, size in DEFAULT_SIZES.items():
        generate.add_argument(
            f"--{name.replace('_', '-')}", type=int, default=size, metavar="ROWS"
        )
    _add_query_subcommands(command(_query))
    return parser


def _add_query_subcommands(parser: argparse.ArgumentParser) -> None:
    """A subcommand per query, with an option for each of its parameters."""
    readers = {datetime: datetime.fromisoformat, int: int, float: float}
    readers |= {kind | None: reader for kind, reader in readers.items()}
    names = parser.add_subparsers(dest="name", required=True, metavar="NAME")
    for name, function in QUERIES.items():
        description = inspect.getdoc(function)
        query = names.add_parser(
            name,
            help=description.splitlines()[0].replace("%", "%%"),
            description=description,
        )
        query.add_argument("inputs", help="the input folder")
        query.add_argument(
            "--exported-at",
            type=datetime.fromisoformat,
            help="when its source tables were exported",
        )
        query.add_argument(
            "--save", metavar="FOLDER", help="write the whole result there as Parquet"
        )
        query.add_argument(
            "--show",
            metavar="ROWS",
            type=int,
            default=50,
            help="how many rows to print otherwise",
        )
        for parameter in _get_query_parameters(function):
            option, reader = f"--{parameter.name.replace('_', '-')}", readers.get(
                parameter.annotation, str
            )
            query.add_argument(
                option,
                type=reader,
                default=parameter.default,
                help="default: %(default)s",
            )


def _get_query_parameters(query: Callable) -> list[inspect.Parameter]:
    """A query's parameters after the session and the input folder."""
    return list(inspect.signature(query).parameters.values())[2:]
