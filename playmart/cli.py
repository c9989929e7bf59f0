"""Command-line interface for running jobs and reports by name."""

from __future__ import annotations

import inspect
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date
from typing import get_args, get_type_hints

from pyspark.sql import DataFrame

from playmart.audits import inventory, sanity, volumes
from playmart.audits import queries as audit_queries
from playmart.models import queries as model_queries
from playmart.plans import building, compaction, evolution, refresh, removals, staging
from playmart.plans import queries as job_queries
from playmart.plans.derived import DERIVED_TABLES, sync_catalog
from playmart.reports import queries as report_queries
from playmart.session import session_builder
from playmart.sources import raw
from playmart.sources.feeds import SONG_FEED, Feed, log_feed, read_jsonpaths_file
from playmart.star import queries as star_queries
from playmart.star.model import Star
from playmart.storage.catalog import Namespaces
from playmart.storage.warehouse import Warehouse
from playmart.streaming import dedupe, hourly, ingest, trending, upgrades, users, visits
from playmart.streaming.batches import watch_events
from playmart.tables import STAGING_TABLES, STAR_TABLES

QUERIES = {
    name: function
    for module in (
        job_queries,
        star_queries,
        audit_queries,
        report_queries,
        model_queries,
    )
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
LINE_STREAMS = {
    "staging": ingest.stage_log_files,
    "plays": ingest.append_plays_from_files,
}
EVENT_STREAMS = {
    "distinct-events": dedupe.keep_first_copies,
    "users": users.track_users,
    "hourly-plays": hourly.count_hourly_plays,
    "trending-titles": trending.rank_trending_titles,
    "visits": visits.track_visits,
    "upgrades": upgrades.pair_listens_with_upgrades,
}
ALL_TABLES = (*map(staging.with_origin, STAGING_TABLES), *STAR_TABLES, *DERIVED_TABLES)

_OPTIONS = {
    "logs": {"required": True, "help": "folder of JSON Lines log files"},
    "songs": {"required": True, "help": "folder of one-song JSON files"},
    "paths": {"required": True, "help": 'file with the log\'s {"jsonpaths": [...]}'},
    "events": {
        "required": True,
        "help": "folder that receives Parquet files of staged events",
    },
    "user": {"required": True, "type": int, "help": "the user's number"},
    "delivery": {
        "required": True,
        "help": "a folder within the loaded one, like 2025/03/29",
    },
    "columns": {
        "required": True,
        "help": "like 'build int $.client.build; tag string(9) $.tag'",
    },
    "strict": {
        "action": "store_true",
        "help": "fail on bad input instead of reporting it",
    },
    "dense-ids": {
        "action": "store_true",
        "help": "number the plays 1, 2, 3, ... in time order",
    },
    "since": {"type": int, "help": "a version number; by default the last but one"},
    "every": {"help": "keep running, like '5 minutes'; by default stop when caught up"},
    "files-per-batch": {"type": int, "help": "the most files to publish at once"},
}


def _refresh(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Rebuild the warehouse from raw JSON and run sanity checks."""
    result = refresh.refresh(
        warehouse.spark,
        args.logs,
        args.songs,
        read_jsonpaths_file(warehouse.spark, args.paths),
        warehouse.root,
        _get_namespaces(args),
        args.strict,
        args.dense_ids,
    )
    for check in result.checks:
        print(check.kind, check.subject, check.row_json or check.row_count)
    return inventory.summarize_warehouse(result.snapshot)


def _reset(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Replace the seven warehouse tables with empty ones."""
    return inventory.summarize_warehouse(
        refresh.reset(warehouse, _get_namespaces(args))
    )


def _load_logs(warehouse: Warehouse, args: Namespace) -> None:
    """Overwrite the log staging table."""
    _load(
        warehouse,
        _resolve_log_feed(warehouse, args),
        raw.read_lines(warehouse.spark, args.logs),
        args,
    )


def _load_songs(warehouse: Warehouse, args: Namespace) -> None:
    """Overwrite the song staging table."""
    _load(warehouse, SONG_FEED, raw.read_documents(warehouse.spark, args.songs), args)


def _load_clean_folders(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Overwrite staging from folders with no invalid records, and report which folders failed."""
    spark = warehouse.spark
    records_by_feed = {
        _resolve_log_feed(warehouse, args): raw.with_empty_files(
            raw.read_lines(spark, args.logs), args.logs
        ),
        SONG_FEED: raw.with_empty_files(
            raw.read_documents(spark, args.songs), args.songs
        ),
    }
    return staging.load_clean_folders(warehouse, records_by_feed)


def _pack_songs(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Compact the single-song files into a few large files."""
    documents = raw.read_documents(warehouse.spark, args.songs)
    packed_df = compaction.pack_song_files(warehouse, documents, _get_namespaces(args))
    return packed_df.selectExpr("count(*) AS packed_files")


def _load_packed_songs(warehouse: Warehouse, args: Namespace) -> None:
    """Overwrite the song staging table from the packed files."""
    packed_df = warehouse.current().require(compaction.PACKED_SONG_FILES)
    _load(warehouse, SONG_FEED, compaction.unpack_song_files(packed_df), args)


def _build(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Rebuild the star schema from staging."""
    star = Star.from_snapshot(warehouse.current())
    snapshot = building.publish_star(
        warehouse, star.stage_logs, star.stage_songs, args.strict, args.dense_ids
    )
    return inventory.summarize_star_tables(Star.from_snapshot(snapshot))


def _check(warehouse: Warehouse, _: Namespace) -> DataFrame:
    """Show row counts and previews of the published star tables."""
    return sanity.run_sanity_checks(Star.from_snapshot(warehouse.current()))


def _diff(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Count the star table rows added and removed since an earlier version."""
    current = warehouse.current()
    base_version = max(current.version - 1, 0) if args.since is None else args.since
    return volumes.diff_versions(warehouse.snapshot(base_version), current)


def _update(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Incrementally load a delivery's new records into the staging, star and summary tables."""
    logs, songs = vars(args).get("logs"), vars(args).get("songs")
    jsonpaths = read_jsonpaths_file(warehouse.spark, args.paths) if logs else []
    before = warehouse.current()
    result = refresh.update(
        warehouse.spark, logs, songs, jsonpaths, warehouse.root, _get_namespaces(args)
    )
    for load in result.loads:
        _print_load_summary(*load)
    return volumes.diff_versions(before, result.snapshot)


def _withdraw_logs(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Roll back a faulty log delivery from the staging and star tables."""
    before = warehouse.current()
    after = removals.withdraw_logs(warehouse, args.delivery)
    return volumes.diff_versions(before, after)


def _withdraw_songs(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Roll back a faulty song catalog delivery and the plays derived from it."""
    before = warehouse.current()
    after = removals.withdraw_songs(warehouse, args.delivery)
    return volumes.diff_versions(before, after)


def _erase_user(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Remove a user from every table, and list the old folders that still need to be deleted."""
    return removals.erase_user(warehouse, args.user).read(removals.FOLDERS_TO_DELETE)


def _add_log_columns(warehouse: Warehouse, args: Namespace) -> None:
    """Add JSON fields as columns of the log staging table, to be populated by later loads."""
    draft = warehouse.draft()
    evolution.add_log_columns(draft, evolution.parse_columns(args.columns))
    draft.publish()


def _watch_logs(warehouse: Warehouse, args: Namespace) -> None:
    """Load raw log files as they arrive."""
    lines = raw.stream_lines(warehouse.spark, args.logs, args.files_per_batch)
    LINE_STREAMS[args.into](
        warehouse, _resolve_log_feed(warehouse, args), lines, args.every
    ).awaitTermination()


def _watch_events(warehouse: Warehouse, args: Namespace) -> None:
    """Update a table from a stream of incoming events."""
    events = watch_events(warehouse.spark, args.events, args.files_per_batch)
    EVENT_STREAMS[args.into](warehouse, events, args.every).awaitTermination()


def _compact(warehouse: Warehouse, _: Namespace) -> None:
    """Compact the small folders created by appends, and list the folders no longer in use."""
    compaction.compact_tables(warehouse, ALL_TABLES)
    print(*warehouse.unused_paths(), sep="\n")


def _sql(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Run a Spark SQL query on the current version, e.g. select * from data.dim_user."""
    sync_catalog(warehouse.current(), _get_namespaces(args))
    return warehouse.spark.sql(args.statement)


def _load(
    warehouse: Warehouse, feed: Feed, records: DataFrame, args: Namespace
) -> None:
    snapshot = staging.load_staging(warehouse, feed, records, args.strict)
    _print_load_summary(
        feed.name,
        snapshot.read(feed.table).count(),
        snapshot.read(feed.quarantine).count(),
    )


def _print_load_summary(source: str, staged_count: int, rejected_count: int) -> None:
    print(f"{source}: {staged_count} staged, {rejected_count} rejected")


def _resolve_log_feed(warehouse: Warehouse, args: Namespace) -> Feed:
    return log_feed(read_jsonpaths_file(warehouse.spark, args.paths))


def _get_namespaces(args: Namespace) -> Namespaces:
    return Namespaces(args.staging_namespace, args.star_namespace)


def build_parser() -> ArgumentParser:
    output_parser = ArgumentParser(add_help=False)
    output_parser.add_argument(
        "--output", help="write the result as Parquet to this new folder"
    )
    output_parser.add_argument(
        "--rows", type=int, default=40, help="how many rows to print otherwise"
    )
    warehouse_parser = ArgumentParser(add_help=False, parents=[output_parser])
    warehouse_parser.add_argument("warehouse", help="the warehouse's folder")
    warehouse_parser.add_argument("--staging-namespace", default=Namespaces.staging)
    warehouse_parser.add_argument("--star-namespace", default=Namespaces.star)

    parser = ArgumentParser(
        prog="playmart", description="A star-schema warehouse of song plays."
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(name: str, job: Callable, *options: str) -> ArgumentParser:
        subparser = commands.add_parser(
            name, parents=[warehouse_parser], help=job.__doc__
        )
        subparser.set_defaults(job=job, query=None)
        for option in options:
            subparser.add_argument(f"--{option}", **_OPTIONS[option])
        return subparser

    add_command("refresh", _refresh, "logs", "songs", "paths", "strict", "dense-ids")
    add_command("reset", _reset)
    add_command("load-logs", _load_logs, "logs", "paths", "strict")
    add_command("load-songs", _load_songs, "songs", "strict")
    add_command("load-clean-folders", _load_clean_folders, "logs", "songs", "paths")
    add_command("pack-songs", _pack_songs, "songs")
    add_command("load-packed-songs", _load_packed_songs, "strict")
    add_command("build", _build, "strict", "dense-ids")
    add_command("check", _check)
    add_command("diff", _diff, "since")
    add_command("update", _update, "logs", "songs", "paths")
    add_command("add-logs", _update, "logs", "paths")
    add_command("add-songs", _update, "songs")
    add_command("withdraw-logs", _withdraw_logs, "delivery")
    add_command("withdraw-songs", _withdraw_songs, "delivery")
    add_command("erase-user", _erase_user, "user")
    add_command("add-log-columns", _add_log_columns, "columns")
    watch_parser = add_command(
        "watch-logs", _watch_logs, "logs", "paths", "every", "files-per-batch"
    )
    watch_parser.add_argument("--into", choices=LINE_STREAMS, required=True)
    watch_parser = add_command(
        "watch-events", _watch_events, "events", "every", "files-per-batch"
    )
    watch_parser.add_argument("--into", choices=EVENT_STREAMS, required=True)
    add_command("compact", _compact)
    add_command("sql", _sql).add_argument("statement")

    run_parser = commands.add_parser(
        "run", help="Run a report, audit, model or job by name."
    )
    query_commands = run_parser.add_subparsers(required=True, metavar="NAME")
    for name, query in QUERIES.items():
        _add_parameters(
            query_commands.add_parser(
                name, parents=[output_parser], help=query.__doc__
            ),
            query,
        )
    return parser


def _add_parameters(parser: ArgumentParser, query: Callable) -> None:
    """Add the folder argument and an option for each query parameter that has a default."""
    parser.set_defaults(query=query)
    parser.add_argument("folder", help="a warehouse or a data folder")
    hints = get_type_hints(query)
    for name, parameter in inspect.signature(query).parameters.items():
        if parameter.default is parameter.empty:
            continue
        flag = f"--{name.replace('_', '-')}"
        param_type = (*get_args(hints[name]), hints[name])[0]
        if param_type is bool:
            parser.add_argument(flag, action="store_true")
        else:
            converter = date.fromisoformat if param_type is date else param_type
            help_text = None if parameter.default is None else "default: %(default)s"
            parser.add_argument(
                flag, type=converter, default=parameter.default, help=help_text
            )


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    spark = session_builder().getOrCreate()
    if args.query:
        _, *parameters = inspect.signature(args.query).parameters
        result = args.query(spark, **{name: getattr(args, name) for name in parameters})
        if vars(args).get("target") and args.query is not job_queries.delivery_impact:
            sync_catalog(Warehouse(spark, args.target).current(), Namespaces())
    else:
        warehouse = Warehouse(spark, args.warehouse)
        previous_version = warehouse.current().version
        result = args.job(warehouse, args)
        if (current := warehouse.current()).version != previous_version:
            sync_catalog(current, _get_namespaces(args))
    if result is not None and args.output:
        result.write.parquet(args.output)
    elif result is not None:
        result.show(args.rows, truncate=False)
