"""The command line: one sub-command per job.

A job prints its report as one line of JSON. A job that refuses its settings or its input exits
with status 1.
"""

import argparse
import json
import logging
import sys
from argparse import Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from cardlake import tables
from cardlake.errors import CardlakeError, InputError, SettingsError
from cardlake.plans import (
    accounts,
    changes,
    exports,
    holdings,
    importing,
    load,
    loader,
    maintenance,
    publish,
)
from cardlake.plans.service_database import apply_requests
from cardlake.queries.registry import discover_queries
from cardlake.session import get_session
from cardlake.sources.database import SETTINGS_PREFIX, Database
from cardlake.sources.files import Location
from cardlake.sources.scans import read_table
from cardlake.sources.store import Store
from cardlake.streaming.feed import stream_feed
from cardlake.streaming.holdings import stream_changes
from cardlake.streaming.inbox import read_inbox
from cardlake.streaming.monitors import stream_editing_sessions, stream_request_outcomes
from cardlake.streaming.pages import stream_card_pages
from cardlake.streaming.signups import stream_signups

# Each stream with the input that it reads and the settings that it takes.
_STREAMING_JOBS = {
    "feed": (stream_feed, tables.CARD_FEED, ()),
    "pages": (stream_card_pages, tables.API_RESPONSES, ()),
    "changes": (stream_changes, tables.COLLECTION_REQUESTS, ("card_ref", "alerts")),
    "outcomes": (stream_request_outcomes, tables.COLLECTION_REQUESTS, ("card_ref",)),
    "sessions": (stream_editing_sessions, tables.COLLECTION_REQUESTS, ()),
    "signups": (stream_signups, tables.ACCOUNT_REQUESTS, ("rules",)),
}


def _adopt(spark: SparkSession, args: Namespace) -> object:
    """Start a warehouse from a folder of Parquet tables, without copying them."""
    known = tables.INPUT_TABLES + tables.SUPPORT_TABLES + tables.WAREHOUSE_TABLES
    paths = {table.name: f"{args.data}/{table.name}.parquet" for table in known}
    found = {
        name: [path] for name, path in paths.items() if Location(spark, path).exists()
    }
    if not found:
        raise InputError(f"there are no tables in {args.data}")
    Store(spark, args.warehouse).adopt(found)
    return {"adopted": list(found)}


def _load(spark: SparkSession, args: Namespace) -> object:
    """Load what is new in a bulk dump, or sync the catalog from saved responses."""
    settings = loader.LoaderSettings(
        args.strategy, args.warehouse, args.snapshot, args.delivery, args.responses
    )
    return vars(loader.run_loader(spark, settings))


def _upsert_cards(spark: SparkSession, args: Namespace) -> object:
    """Insert a snapshot's new cards and apply its corrections to the stored ones."""
    return vars(
        load.upsert_cards(
            _open_existing_store(spark, args.warehouse), _read_snapshot(spark, args)
        )
    )


def _update_collections(spark: SparkSession, args: Namespace) -> object:
    """Judge a log of collection requests and apply the accepted ones."""
    requests = _read_log(spark, tables.COLLECTION_REQUESTS, args.requests)
    return holdings.update_collections(
        _open_existing_store(spark, args.warehouse),
        requests,
        args.card_ref,
        settle=args.settle,
    )


def _replay_rejected(spark: SparkSession, args: Namespace) -> object:
    """Retry the requests that named cards which were not stored yet."""
    return holdings.replay_rejected(
        _open_existing_store(spark, args.warehouse), args.card_ref
    )


def _register_accounts(spark: SparkSession, args: Namespace) -> object:
    """Judge a log of sign-ups and create the accepted accounts."""
    signups = _read_log(spark, tables.ACCOUNT_REQUESTS, args.signups)
    return {
        "created": accounts.register_accounts(
            _open_existing_store(spark, args.warehouse),
            signups,
            _build_signup_rules(args),
        )
    }


def _stream(spark: SparkSession, args: Namespace) -> object:
    """Run a streaming job on the files that land in a folder."""
    start, table, takes = _STREAMING_JOBS[args.name]
    settings = {
        "card_ref": args.card_ref,
        "alerts": args.alerts,
        "rules": _build_signup_rules(args),
    }
    chosen = {name: settings[name] for name in takes}
    query = start(
        Store(spark, args.warehouse),
        read_inbox(spark, table, args.inbox),
        every=args.every,
        **chosen,
    )
    query.awaitTermination()
    return {"last_batch": query.lastProgress and query.lastProgress["batchId"]}


def _export(spark: SparkSession, args: Namespace) -> object:
    """Publish a table for consumers, in place of its previous version."""
    target = Store(spark, args.target)
    return {
        "rows": exports.EXPORTS[args.name](
            _open_existing_store(spark, args.warehouse), target
        ),
        "folders": target.contents(),
    }


def _publish(spark: SparkSession, args: Namespace) -> object:
    """Append the sets and cards that it lacks to the SQL database in the Spark settings, then the freshness stamp."""
    warehouse = _open_existing_store(spark, args.warehouse)
    database = _get_database(spark)
    added = publish.publish_to_database(warehouse, database)
    publish.publish_freshness(warehouse, database)
    return added


def _sync_database(spark: SparkSession, args: Namespace) -> object:
    """Make the catalog in that database equal the warehouse's, sending only what differs."""
    return vars(
        publish.sync_to_database(
            _open_existing_store(spark, args.warehouse),
            _get_database(spark),
            verify=args.verify,
        )
    )


def _import_database(spark: SparkSession, args: Namespace) -> object:
    """Start a warehouse from the tables of that database."""
    return importing.import_from_database(
        _get_database(spark), Store(spark, args.warehouse)
    )


def _apply_to_database(spark: SparkSession, args: Namespace) -> object:
    """Apply logs of collection requests and sign-ups to the accounts and holdings in that database."""
    logs = _read_log(spark, tables.COLLECTION_REQUESTS, args.requests), _read_log(
        spark, tables.ACCOUNT_REQUESTS, args.signups
    )
    catalog = map(
        _open_existing_store(spark, args.warehouse).read, (tables.CARDS, tables.SETS)
    )
    return apply_requests(
        _get_database(spark),
        *logs,
        *catalog,
        card_ref=args.card_ref,
        rules=_build_signup_rules(args),
    )


def _audit(spark: SparkSession, args: Namespace) -> object:
    """Check all keys of the warehouse and write out the offending rows."""
    totals = maintenance.audit_warehouse(
        _open_existing_store(spark, args.warehouse), Store(spark, args.findings)
    )
    return [check.asDict() for check in totals.collect()]


def _compact_links(spark: SparkSession, args: Namespace) -> object:
    """Rewrite the links without repeats and orphans."""
    return {
        "removed": maintenance.compact_links(
            _open_existing_store(spark, args.warehouse)
        )
    }


def _repair_type_lines(spark: SparkSession, args: Namespace) -> object:
    """Rebuild damaged type lines from a snapshot."""
    return {
        "repaired": maintenance.repair_type_lines(
            _open_existing_store(spark, args.warehouse), _read_snapshot(spark, args)
        )
    }


def _remove_withdrawn(spark: SparkSession, args: Namespace) -> object:
    """Delete the stored cards that a snapshot no longer has."""
    return {
        "removed": maintenance.remove_withdrawn_cards(
            _open_existing_store(spark, args.warehouse), _read_snapshot(spark, args)
        )
    }


def _merge_keys(spark: SparkSession, args: Namespace) -> object:
    """Merge the names and set codes that are stored under several ids."""
    return {
        "merged": maintenance.merge_duplicate_keys(
            _open_existing_store(spark, args.warehouse)
        )
    }


def _tidy(spark: SparkSession, args: Namespace) -> object:
    """Rewrite the tables that many appends have scattered over small files."""
    return {
        "merged": maintenance.merge_small_files(
            _open_existing_store(spark, args.warehouse), args.spare_files
        )
    }


def _query(spark: SparkSession, args: Namespace) -> object:
    """Run a report, or a job as a dry run, on a data folder or a warehouse."""
    result = discover_queries()[args.name](spark, args.data)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=40)
    return {"query": args.name, "output": args.output}


def _get_database(spark: SparkSession) -> Database:
    if database := Database.from_settings(spark):
        return database
    raise SettingsError(f"set {SETTINGS_PREFIX}.url")


def _open_existing_store(spark: SparkSession, root: str) -> Store:
    store = Store(spark, root)
    if not store.contents():
        raise InputError(f"there are no tables in {root}")
    return store


def _read_snapshot(spark: SparkSession, args: Namespace) -> DataFrame:
    return _open_existing_store(spark, args.snapshot).read(tables.CARD_FEED)


def _read_log(spark: SparkSession, table: tables.Table, path: str) -> DataFrame:
    if not Location(spark, path).exists():
        raise InputError(f"there is no log at {path}")
    return read_table(spark, table, path)


def _build_signup_rules(args: Namespace) -> accounts.SignupRules:
    return accounts.SignupRules(args.min_username_length, args.min_password_length)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="cardlake", description="Run a job of the card warehouse."
    )
    parser.add_argument(
        "--log-level", default="INFO", choices=("DEBUG", "INFO", "WARNING", "ERROR")
    )
    commands = parser.add_subparsers(required=True, metavar="JOB")

    def command(run: Callable, *locations: str) -> argparse.ArgumentParser:
        sub = commands.add_parser(
            run.__name__.strip("_").replace("_", "-"),
            help=run.__doc__,
            description=run.__doc__,
        )
        sub.set_defaults(run=run)
        for location in locations:
            sub.add_argument(f"--{location}", required=True, metavar="PATH")
        return sub

    command(_adopt, "warehouse", "data")
    loading = command(_load, "warehouse")
    loading.add_argument("--strategy", required=True, choices=loader.STRATEGIES)
    for location in ("delivery", "snapshot"):
        loading.add_argument(f"--{location}", metavar="PATH")
    loading.add_argument("--responses", metavar="PATH", nargs="+")
    command(_upsert_cards, "warehouse", "snapshot")

    updating = command(_update_collections, "warehouse", "requests")
    updating.add_argument(
        "--no-settle",
        dest="settle",
        action="store_false",
        help="don't rewrite the holdings",
    )
    replaying = command(_replay_rejected, "warehouse")
    registering = command(_register_accounts, "warehouse", "signups")
    streaming = command(_stream, "warehouse", "inbox")
    streaming.add_argument("name", choices=_STREAMING_JOBS)
    streaming.add_argument(
        "--every",
        help='such as "1 minute"; by default, stop when the inbox is worked off',
    )
    streaming.add_argument(
        "--alerts", action="store_true", help="record overdrawn holdings"
    )
    applying = command(_apply_to_database, "warehouse", "requests", "signups")
    for sub in (updating, replaying, streaming, applying):
        sub.add_argument(
            "--card-ref", default=changes.CARD_REFS[0], choices=changes.CARD_REFS
        )
    for sub in (registering, streaming, applying):
        sub.add_argument(
            "--min-username-length",
            type=int,
            default=accounts.DEFAULT_RULES.min_username_length,
        )
        sub.add_argument(
            "--min-password-length",
            type=int,
            default=accounts.DEFAULT_RULES.min_password_length,
        )

    command(_export, "warehouse", "target").add_argument(
        "name", choices=exports.EXPORTS
    )
    command(_publish, "warehouse")
    command(_sync_database, "warehouse").add_argument(
        "--verify", action="store_true", help="compare every row"
    )
    command(_import_database, "warehouse")
    command(_audit, "warehouse", "findings")
    command(_compact_links, "warehouse")
    command(_repair_type_lines, "warehouse", "snapshot")
    command(_remove_withdrawn, "warehouse", "snapshot")
    command(_merge_keys, "warehouse")
    command(_tidy, "warehouse").add_argument(
        "--spare-files", type=int, default=64, help="how many are tolerated"
    )
    querying = command(_query, "data")
    querying.add_argument(
        "name", choices=discover_queries(), metavar="NAME", help="one of %(choices)s"
    )
    querying.add_argument(
        "--output",
        metavar="PATH",
        help="a new folder for the result; by default it is shown",
    )
    return parser


def main(arguments: Sequence[str] | None = None) -> int:
    """Run the job that the arguments name and return the exit status."""
    args = build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("cardlake").setLevel(args.log_level)
    try:
        report = args.run(get_session(), args)
    except CardlakeError as error:
        print(f"cardlake: {error}", file=sys.stderr)
        return 1
    print(json.dumps(report))
    return 0
