"""Command-line interface with one subcommand per job. Exits with a non-zero status on failure."""

import inspect
import logging
import os
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame

from assaylake.catalog import QUERIES, STREAM_JOBS
from assaylake.feeds import FEEDS, LOGS
from assaylake.plans.audit import audit_lake
from assaylake.plans.bronze import (
    Sources,
    bronze_counts,
    preview_clients,
    read_raw,
    refresh_bronze,
)
from assaylake.plans.compaction import MAX_FILE_ROWS, compact, describe_files
from assaylake.plans.daily import DailyLoad
from assaylake.plans.deliveries import FileLanding
from assaylake.plans.erasure import erase_clients
from assaylake.plans.gate import QualityGate
from assaylake.plans.gold import build_gold_from_silver, refresh_gold
from assaylake.plans.lake import Lake
from assaylake.plans.publishing import VersionedGoldStore
from assaylake.plans.refresh import refresh_lake
from assaylake.plans.replay import replay_quarantine
from assaylake.plans.retention import RETENTION_DAYS, QuarantineRetention
from assaylake.plans.silver import cleaning_counts, refresh_silver
from assaylake.reports.dashboard import build_dashboard, export_dashboard
from assaylake.scratch import materialize
from assaylake.session import build_session
from assaylake.sources.database import DatabaseTable
from assaylake.sources.files import read_whole_files
from assaylake.sources.parquet import ParquetTable
from assaylake.streaming.inbox import LandingZone

# Read credentials from the environment to keep them out of process lists and shell history.
CREDENTIAL_ENV_VARS = {"user": "ASSAYLAKE_DB_USER", "password": "ASSAYLAKE_DB_PASSWORD"}
MAX_DISPLAY_ROWS = 50
FEEDS_BY_NAME = {feed.name: feed for feed in FEEDS}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the subcommand given in `argv`, or on the command line."""
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("assaylake").setLevel(logging.INFO)
    args = _build_parser().parse_args(argv)
    args.run(args)


def _refresh(args: Namespace) -> None:
    """Run the full pipeline: sources to bronze, silver, quarantine and gold."""
    _show(refresh_lake(_build_lake(args), _build_sources(args), args.batch_id))


def _land(args: Namespace) -> None:
    """Run only the bronze ingestion stage and preview the ingested clients."""
    lake = _build_lake(args)
    refresh_bronze(lake, _build_sources(args))
    _show(preview_clients(lake.bronze_clients().read()))


def _ingest_new_files(args: Namespace) -> None:
    """Ingest branch files with new content and record every file in the manifest."""
    lake = _build_lake(args)
    landing = FileLanding(lake)
    landing.land(read_whole_files(lake.spark, args.folder))
    _show(landing.manifest.read_or_empty().groupBy("status").count().orderBy("status"))


def _clean(args: Namespace) -> None:
    """Run only the cleaning stage on the stored bronze tables."""
    lake = _build_lake(args)
    feeds = [feed for feed in FEEDS if feed is not LOGS or lake.bronze(feed).exists()]
    refresh_silver(lake, args.batch_id, feeds)
    _show(cleaning_counts(lake).orderBy("feed"))


def _aggregate(args: Namespace) -> None:
    """Run only the aggregation stage on the stored silver tables."""
    print("replaced:", ", ".join(refresh_gold(_build_lake(args))))


def _audit(args: Namespace) -> None:
    """Run reconciliation checks across the lake's zones and fail on any mismatch."""
    lake = _build_lake(args)
    checks = materialize(audit_lake(lake, bronze_counts(lake)))
    _show(checks.orderBy("check_name"))
    if not checks.filter(~checks.passed).isEmpty():
        raise SystemExit("the zones of the lake disagree")


def _publish(args: Namespace) -> None:
    """Build the gold tables from stored silver and publish them as a single new version."""
    lake = _build_lake(args)
    print(
        "published version",
        VersionedGoldStore(lake).publish(build_gold_from_silver(lake)),
    )


def _replay_quarantine(args: Namespace) -> None:
    """Move sales rejected only for locale-specific formatting from quarantine to silver."""
    print("recovered sales:", replay_quarantine(_build_lake(args)).count())


def _expire_quarantine(args: Namespace) -> None:
    """Purge quarantine batches past the retention period, keeping their row counts."""
    lake = _build_lake(args)
    for feed in FEEDS:
        expired = QuarantineRetention(lake, feed).expire(args.today, args.days)
        print(f"{feed.name}: {len(expired)} expired")


def _dashboard(args: Namespace) -> None:
    """Print the business, quality and monitoring panels of a lake, or write them as Parquet."""
    if args.output:
        print("written:", ", ".join(export_dashboard(_build_lake(args), args.output)))
        return
    for name, panel in build_dashboard(_build_lake(args)).items():
        print(name)
        panel.show(args.rows or panel.count(), truncate=60)


def _load_incremental(args: Namespace) -> None:
    """Incrementally load new sales files from a folder through to the gold tables."""
    DailyLoad(_build_lake(args)).run(args.folder)


def _run_quality_gate(args: Namespace) -> None:
    """Clean a feed's bronze batches that pass the quality gate and hold the rest for review."""
    gate = QualityGate(_build_lake(args), FEEDS_BY_NAME[args.feed])
    gate.admit(read_raw(gate.lake, gate.feed))
    _show(gate.report().orderBy("batch_date", ascending=False))


def _release_batch(args: Namespace) -> None:
    """Publish a batch held by the quality gate after it has been reviewed."""
    QualityGate(_build_lake(args), FEEDS_BY_NAME[args.feed]).release(args.day)


def _erase_clients(args: Namespace) -> None:
    """Delete the clients in a Parquet table of client_id, and their sales, then recompute gold."""
    lake = _build_lake(args)
    erase_clients(lake, lake.spark.read.parquet(args.clients))


def _compact(args: Namespace) -> None:
    """Compact a Parquet table into a few large files per month, sorted by date."""
    table = ParquetTable(build_session(args.master), args.table.rstrip("/"))
    compact(table, args.date_column, args.file_rows)
    _show(describe_files(table, args.date_column).orderBy("month", ascending=False))


def _stream(args: Namespace) -> None:
    """Run a streaming job until all available data is processed, or indefinitely with --every."""
    lake = _build_lake(args)
    job = STREAM_JOBS[args.job](
        LandingZone(lake.spark, args.inbox, args.max_bytes), lake
    )
    if args.every:
        job.start(processingTime=args.every)
        lake.spark.streams.awaitAnyTermination()
    else:
        job.catch_up()


def _run_query(args: Namespace) -> None:
    """Run one query on a folder of raw tables; print its first rows or write it as Parquet."""
    result = QUERIES[args.name](build_session(args.master), args.data_dir)
    if args.output:
        result.write.parquet(args.output)
    else:
        _show(result)


def _list_queries(args: Namespace) -> None:
    """List the available queries."""
    for name, query in QUERIES.items():
        print(f"{name:30}{inspect.getdoc(query).splitlines()[0]}")


def _build_lake(args: Namespace) -> Lake:
    return Lake(build_session(args.master), args.lake)


def _build_sources(args: Namespace) -> Sources:
    options = {
        option: os.environ[env_var]
        for option, env_var in CREDENTIAL_ENV_VARS.items()
        if env_var in os.environ
    }
    options.update(option.split("=", 1) for option in args.db_option)
    clients = DatabaseTable(
        args.db_url, args.db_table, options, args.db_key, args.db_connections
    )
    return Sources(args.sales, args.events, clients, args.logs)


def _show(df: DataFrame) -> None:
    df.show(MAX_DISPLAY_ROWS, truncate=60)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="assaylake")
    parser.add_argument(
        "--master", help="Spark master URL; leave it out under spark-submit"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    lake_args = ArgumentParser(add_help=False)
    lake_args.add_argument("--lake", required=True, help="root folder of the lake")
    batch_args = ArgumentParser(add_help=False)
    batch_args.add_argument(
        "--batch-id", required=True, help="usually the day, as yyyy-MM-dd"
    )
    source_args = ArgumentParser(add_help=False)
    source_args.add_argument("--sales", required=True, help="CSV file or folder")
    source_args.add_argument(
        "--events", required=True, help="JSON Lines file or folder"
    )
    source_args.add_argument("--logs", help="text file or folder; skipped if missing")
    source_args.add_argument(
        "--db-url", required=True, help="JDBC URL of the client database"
    )
    source_args.add_argument("--db-table", default="clients")
    source_args.add_argument("--db-key", help="integer column to split the read on")
    source_args.add_argument(
        "--db-connections", type=int, default=DatabaseTable.connections
    )
    source_args.add_argument(
        "--db-option", action="append", default=[], metavar="NAME=VALUE"
    )

    def add_command(
        name: str, handler: Callable, *parents: ArgumentParser
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(name, parents=parents, help=handler.__doc__)
        subparser.set_defaults(run=handler)
        return subparser

    add_command("refresh", _refresh, lake_args, batch_args, source_args)
    add_command("land", _land, lake_args, source_args)
    add_command("land-new", _ingest_new_files, lake_args).add_argument("folder")
    add_command("clean", _clean, lake_args, batch_args)
    add_command("aggregate", _aggregate, lake_args)
    add_command("audit", _audit, lake_args)
    add_command("publish", _publish, lake_args)
    add_command("replay", _replay_quarantine, lake_args)
    add_command("load", _load_incremental, lake_args).add_argument("folder")
    add_command("gate", _run_quality_gate, lake_args).add_argument(
        "feed", choices=FEEDS_BY_NAME
    )
    add_command("erase", _erase_clients, lake_args).add_argument("clients")
    add_command("list", _list_queries)

    dashboard = add_command("dashboard", _dashboard, lake_args)
    dashboard.add_argument("--output", help="a folder for the whole panels")
    dashboard.add_argument(
        "--rows", type=int, help="print only this many rows of each panel"
    )

    release = add_command("release", _release_batch, lake_args)
    release.add_argument("feed", choices=FEEDS_BY_NAME)
    release.add_argument("day", type=date.fromisoformat)

    compaction = add_command("compact", _compact)
    compaction.add_argument("table")
    compaction.add_argument("date_column")
    compaction.add_argument("--file-rows", type=int, default=MAX_FILE_ROWS)

    expire = add_command("expire", _expire_quarantine, lake_args)
    expire.add_argument("--days", type=int, default=RETENTION_DAYS)
    expire.add_argument(
        "--today", type=date.fromisoformat, default=datetime.now(UTC).date()
    )

    stream = add_command("stream", _stream, lake_args)
    stream.add_argument("job", choices=STREAM_JOBS)
    stream.add_argument(
        "--inbox", required=True, help="folder that the feeds are delivered to"
    )
    stream.add_argument(
        "--max-bytes", type=int, help="micro-batch size of jobs without event time"
    )
    stream.add_argument("--every", help="trigger interval, such as '1 minute'")

    query = add_command("query", _run_query)
    query.add_argument("name", choices=QUERIES, metavar="name")
    query.add_argument("data_dir")
    query.add_argument("--output", help="a new folder for the whole result")
    return parser
