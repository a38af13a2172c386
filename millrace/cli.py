"""Command-line interface with one subcommand per job, for use with a scheduler or ``spark-submit``."""

from __future__ import annotations

import json
from argparse import ArgumentParser, BooleanOptionalAction, Namespace
from collections.abc import Callable, Sequence
from dataclasses import fields

from pyspark.errors import StreamingQueryException
from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from millrace.functions.naming import table_name_for
from millrace.jobs import ingest, refine, repair, upkeep
from millrace.jobs.archive import archive_messages
from millrace.jobs.capture import capture_snapshots
from millrace.jobs.downstream import (
    LIVE_TABLES,
    REBUILT_TABLES,
    Inputs,
    rebuild_table,
    start_live_table,
)
from millrace.jobs.replicate import replicate
from millrace.operators.decode import MODES, PERMISSIVE
from millrace.operators.reconcile import reconcile
from millrace.schemas import (
    CARDS,
    CLIENTS,
    PLATFORM_TABLES,
    RAW_CDC_CLIENT,
    TENANT_COLUMN,
)
from millrace.session import ROCKSDB_STATE_STORE_CONF, build_session, materialize
from millrace.sources.registry import SchemaRegistry
from millrace.sources.topics import (
    EARLIEST,
    LATEST,
    KafkaTopicSource,
    ParquetTopicSource,
    TopicSource,
)
from millrace.streaming.sinks import AVAILABLE_NOW, DEFAULT_TRIGGER, await_all
from millrace.tables.compaction import TARGET_FILE_BYTES
from millrace.tables.feed import is_schema_change_error
from millrace.tables.keyed import KeyedTable
from millrace.tables.lake import Lake
from millrace.tables.table import Table

_REFINERS = {
    "append": refine.append_refined,
    "new-columns": refine.append_refined_with_new_columns,
    "mirror": refine.mirror_refined,
}
_COLLECTIONS = {"client": CLIENTS, "payment_source": CARDS}


def _build_source(lake: Lake, args: Namespace) -> TopicSource:
    if args.broker:
        return KafkaTopicSource(lake.spark, args.broker, args.source_options)
    return ParquetTopicSource(lake.spark, args.log, args.source_options)


def _load_registry(lake: Lake, args: Namespace) -> SchemaRegistry | None:
    return (
        SchemaRegistry(lake.spark.read.parquet(args.schemas)) if args.schemas else None
    )


def _build_ingest_settings(args: Namespace) -> ingest.IngestSettings:
    field_names = {field.name for field in fields(ingest.IngestSettings)}
    return ingest.IngestSettings(
        **{name: value for name, value in vars(args).items() if name in field_names}
    )


def _build_ingestor(lake: Lake, args: Namespace) -> ingest.TopicIngestor:
    return ingest.create_ingestor(
        lake,
        args.data_type,
        args.topic_name,
        _load_registry(lake, args),
        _build_ingest_settings(args),
    )


def _create_tables(lake: Lake, args: Namespace) -> None:
    """Create the zones and platform tables if they do not exist."""
    lake.create(PLATFORM_TABLES)


def _ingest(lake: Lake, args: Namespace) -> list[StreamingQuery]:
    """Stream a topic into its raw table."""
    return [_build_ingestor(lake, args).follow(_build_source(lake, args))]


def _ingest_all(lake: Lake, args: Namespace) -> list[StreamingQuery]:
    """Stream each configured topic into its own raw table."""
    ingestors = ingest.create_ingestors(
        lake, args.topics, _load_registry(lake, args), _build_ingest_settings(args)
    )
    return [ingestor.follow(_build_source(lake, args)) for ingestor in ingestors]


def _backfill(lake: Lake, args: Namespace) -> None:
    """Replay a topic's offset range and backfill the messages missing from its raw table."""
    messages = _build_source(lake, args).read(
        args.topic_name, args.starting_offsets, args.ending_offsets
    )
    _build_ingestor(lake, args).backfill(messages)


def _replay_rejects(lake: Lake, args: Namespace) -> None:
    """Retry an event topic's quarantined messages using the schema ids in their headers."""
    ingestor = ingest.EventIngestor(lake, args.topic_name, _load_registry(lake, args))
    ingestor.replay_rejects().groupBy("outcome").count().show()


def _archive(lake: Lake, args: Namespace) -> list[StreamingQuery]:
    """Stream the undecoded messages of one or all topics into raw.message."""
    starting_offsets = args.starting_offsets
    return [
        archive_messages(
            lake,
            _build_source(lake, args),
            args.topic_name,
            starting_offsets=starting_offsets,
            trigger=args.trigger,
        )
    ]


def _refine(lake: Lake, args: Namespace) -> list[StreamingQuery]:
    """Stream a raw event table's changes into its flattened, typed refined table."""
    spec = refine.refined_spec(lake, args.table_name)
    return [
        _REFINERS[args.how](
            lake, lake.follow(f"raw.{args.table_name}", spec.name), spec, args.trigger
        )
    ]


def _replicate(lake: Lake, args: Namespace) -> list[StreamingQuery]:
    """Stream a collection's raw CDC events into a refined table of its current documents."""
    collection = _COLLECTIONS[args.collection]
    events = lake.follow(
        f"raw.{args.cdc_prefix}{args.collection}", collection.table_name
    )
    return [replicate(lake, events, collection, args.trigger)]


def _maintain(lake: Lake, args: Namespace) -> list[StreamingQuery]:
    """Incrementally update live tables downstream of the refined payments."""
    inputs = Inputs(lake, args.client_changes, args.card_exports)
    return [start_live_table(inputs, name, args.trigger) for name in args.tables]


def _rebuild(lake: Lake, args: Namespace) -> None:
    """Fully refresh report tables from their inputs."""
    inputs = Inputs(lake, args.client_changes, args.card_exports, args.receipts)
    for name in args.tables:
        rebuild_table(inputs, name)


def _capture(lake: Lake, args: Namespace) -> None:
    """Load a source's dated full snapshots into a table with a change feed."""
    capture_snapshots(
        lake,
        args.table,
        lake.spark.read.parquet(args.exports),
        args.key,
        args.date_column,
    )


def _compact(lake: Lake, args: Namespace) -> None:
    """Compact small files in tables. Stop their streams first."""
    for name in args.tables or lake.names():
        table = lake.open(name)
        if isinstance(table, KeyedTable):
            table.fold()
        elif isinstance(table, Table):
            table.compact(args.target_mib * 1024 * 1024)


def _vacuum(lake: Lake, args: Namespace) -> None:
    """Expire old table history and print the directories that are now unused. Streams can keep running."""
    for name in args.tables or lake.names():
        if (spec := lake.spec(name)).change_feed and not spec.left_to_spark:
            upkeep.vacuum(lake.feed(name), args.retention_hours)
        for folder in lake.unused_folders(name):
            print(folder)


def _purge(lake: Lake, args: Namespace) -> None:
    """Purge deleted clients' rows from tables, processing live tables last. Stop their streams first."""
    deleted_clients = materialize(
        upkeep.find_deleted_documents(lake.read(args.client_changes)).toDF(
            TENANT_COLUMN
        )
    )
    for name in sorted(args.tables, key=LIVE_TABLES.__contains__):
        if name not in LIVE_TABLES:
            upkeep.purge(lake.table(lake.spec(name)), deleted_clients)
            continue
        start_live_table(
            Inputs(lake, args.client_changes, args.card_exports), name, AVAILABLE_NOW
        ).awaitTermination()
        for existing_name in {name, f"{name}_ledger"} & set(lake.names()):
            if isinstance(table := lake.open(existing_name), KeyedTable):
                table.fold()


def _reconcile(lake: Lake, args: Namespace) -> None:
    """Report missing, duplicate or orphaned payment messages across a topic and its raw and refined tables."""
    ingestor = ingest.EventIngestor(lake, args.topic_name, _load_registry(lake, args))
    decoded = ingestor.decode(
        _build_source(lake, args).read(args.topic_name, args.starting_offsets)
    )
    refined_feed = lake.feed(f"refined.{table_name_for(args.topic_name)}")
    findings = reconcile(
        decoded, ingest.is_accepted(), ingestor.table.feed.read(), refined_feed.read()
    )
    lake.save(args.save_as, findings).read().groupBy(
        "raw_finding", "refined_finding"
    ).count().show()


def _repair(lake: Lake, args: Namespace) -> None:
    """Repair a raw table from its event topic, then the refined table from the raw table. Stop their streams first."""
    ingestor = ingest.EventIngestor(lake, args.topic_name, _load_registry(lake, args))
    messages = _build_source(lake, args).read(args.topic_name, args.starting_offsets)
    repair.repair_raw(ingestor, messages).groupBy("action").count().show()
    refined_table = lake.table(lake.spec(f"refined.{table_name_for(args.topic_name)}"))
    repair.repair_refined(ingestor.table, refined_table).groupBy(
        "action"
    ).count().show()


def _sql(lake: Lake, args: Namespace) -> None:
    """Run a SQL statement against the lake's tables."""
    result = lake.sql(args.statement)
    if args.save_as:
        lake.save(args.save_as, result)
    else:
        result.show(args.show, truncate=False)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="millrace", description=__doc__, fromfile_prefix_chars="@"
    )
    parser.add_argument(
        "--lake", required=True, help="the zones' folder, or a path with {zone} in it"
    )
    parser.add_argument(
        "--prefix", default="", help="put before the zones' database names"
    )
    parser.add_argument(
        "--table_format",
        default="parquet",
        help="of new tables: orc, or one that the cluster has",
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable, *parents: ArgumentParser
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, parents=parents, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        return subparser

    (
        stream_args,
        source_args,
        cdc_args,
        ingest_args,
        topic_args,
        event_args,
        client_args,
        card_args,
    ) = (ArgumentParser(add_help=False) for _ in range(8))
    stream_args.add_argument(
        "--trigger", default=DEFAULT_TRIGGER, help=f"an interval, or {AVAILABLE_NOW}"
    )
    source_group = source_args.add_mutually_exclusive_group(required=True)
    source_group.add_argument("--broker", help="Kafka bootstrap servers")
    source_group.add_argument("--log", help="messages stored as Parquet")
    source_args.add_argument(
        "--source_options", type=json.loads, default={}, help="JSON, for Spark's source"
    )
    source_args.add_argument("--starting_offsets", default=EARLIEST)
    cdc_args.add_argument(
        "--cdc_prefix",
        default=ingest.IngestSettings.cdc_prefix,
        help="of raw change tables",
    )
    ingest_args.add_argument(
        "--schemas", help="the registered schemas as Parquet, for event topics"
    )
    ingest_args.add_argument("--mode", choices=MODES, default=PERMISSIVE)
    ingest_args.add_argument(
        "--merge_schema", action=BooleanOptionalAction, default=True
    )
    ingest_args.add_argument(
        "--compact_at",
        type=int,
        default=ingest.IngestSettings.compact_at,
        help="so many small files",
    )
    topic_args.add_argument("--data_type", required=True, choices=ingest.DATA_TYPES)
    topic_args.add_argument("--topic_name", required=True)
    event_args.add_argument("--topic_name", required=True)
    event_args.add_argument(
        "--schemas", required=True, help="the registered schemas as Parquet"
    )
    client_args.add_argument(
        "--client_changes", default=RAW_CDC_CLIENT.name, help="the clients' raw table"
    )
    card_args.add_argument(
        "--card_exports", help="the card register's exports as Parquet"
    )

    add_command("create-tables", _create_tables)
    add_command(
        "ingest", _ingest, topic_args, source_args, cdc_args, ingest_args, stream_args
    )
    command = add_command(
        "ingest-all", _ingest_all, source_args, cdc_args, ingest_args, stream_args
    )
    command.add_argument(
        "--topics",
        type=json.loads,
        default=ingest.PLATFORM_TOPICS,
        help="JSON: topic to data type",
    )
    command = add_command(
        "backfill", _backfill, topic_args, source_args, cdc_args, ingest_args
    )
    command.add_argument("--ending_offsets", default=LATEST)
    add_command("replay-rejects", _replay_rejects, event_args)
    command = add_command("archive", _archive, source_args, stream_args)
    command.add_argument("--topic_name")
    command = add_command("refine", _refine, stream_args)
    command.add_argument("--table_name", required=True, help="without its zone")
    command.add_argument("--how", choices=_REFINERS, default="append")
    command = add_command("replicate", _replicate, cdc_args, stream_args)
    command.add_argument("collection", choices=_COLLECTIONS)
    command = add_command("maintain", _maintain, client_args, card_args, stream_args)
    command.add_argument(
        "tables", nargs="+", choices=LIVE_TABLES, metavar="table", help="%(choices)s"
    )
    command = add_command("rebuild", _rebuild, client_args, card_args)
    command.add_argument(
        "tables", nargs="+", choices=REBUILT_TABLES, metavar="table", help="%(choices)s"
    )
    command.add_argument("--receipts", help="raw receipts with JSON data, as Parquet")
    command = add_command("capture", _capture)
    command.add_argument("table")
    command.add_argument(
        "--exports", required=True, help="the dated exports, as Parquet"
    )
    command.add_argument("--key", required=True, nargs="+")
    command.add_argument("--date_column", default="snapshot_date")
    command = add_command("compact", _compact)
    command.add_argument("tables", nargs="*", help="all by default")
    command.add_argument("--target_mib", type=int, default=TARGET_FILE_BYTES >> 20)
    command = add_command("vacuum", _vacuum)
    command.add_argument("tables", nargs="*", help="all by default")
    command.add_argument(
        "--retention_hours", type=float, default=upkeep.RETENTION_HOURS
    )
    command = add_command("purge", _purge, client_args, card_args)
    command.add_argument("tables", nargs="+")
    command = add_command("reconcile", _reconcile, event_args, source_args)
    command.add_argument("--save_as", default="curated.reconciliation")
    add_command("repair", _repair, event_args, source_args)
    command = add_command("sql", _sql)
    command.add_argument("statement")
    command.add_argument(
        "--save_as", help="store the answer as this table instead of showing it"
    )
    command.add_argument("--show", type=int, default=50, help="how many rows to show")
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run a command and await its streaming queries, restarting them when a source gains columns."""
    args = _build_parser().parse_args(argv)
    lake = Lake(
        spark or build_session(ROCKSDB_STATE_STORE_CONF),
        args.lake,
        args.prefix,
        args.table_format,
    )
    while True:
        try:
            return await_all(args.run(lake, args) or [])
        except StreamingQueryException as error:
            if not is_schema_change_error(error):
                raise
