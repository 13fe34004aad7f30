"""Command-line interface for scheduled and manual runs. See ``python -m assayer --help``."""

from __future__ import annotations

import json
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date, datetime
from functools import partial
from pathlib import Path

from pyspark.sql import DataFrame

from assayer.model import RunClock
from assayer.operators.cleansing import add_arrival_timestamp
from assayer.operators.corrections import Corrections
from assayer.plans import refresh, validation
from assayer.plans.catalog_merge import CATALOG_SEGMENT_ROWS, merge_catalog
from assayer.plans.entity_upsert import EntityUpsert
from assayer.plans.harvest import harvest_catalog
from assayer.plans.promotion import promote
from assayer.plans.release import release_quarantine
from assayer.plans.takeover import take_over
from assayer.queries.registry import all_queries
from assayer.queries.snapshot import AS_OF_SETTING
from assayer.session import build_session, overridden
from assayer.sources.layers import Lakehouse, Layer
from assayer.sources.scratch import workspace
from assayer.sources.table_group import SEGMENT_ROWS
from assayer.standards.corrections import CORRECTIONS
from assayer.standards.deliveries import LAYOUTS
from assayer.standards.entities import ENTITIES
from assayer.streaming import cleansing, monitors
from assayer.streaming.ingest import start_bronze_ingest
from assayer.streaming.matching import start_payment_matching
from assayer.streaming.runner import AVAILABLE_NOW, Trigger, read_parquet_stream

_ENTITIES = {entity.name: entity for entity in ENTITIES}
_ENTITY_STREAM_STARTERS = {
    "route": cleansing.start_routing,
    "upsert": cleansing.start_upserts,
    "deduplicate": cleansing.start_deduplication,
    "alert": monitors.start_quality_alerts,
}
_MAX_DISPLAY_ROWS = 100
_SEGMENT_HELP = "the most rows that a later change to one record has to rewrite"


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit status. Exceptions from failed jobs propagate."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("assayer").setLevel(logging.INFO)
    return args.run(args) or 0


def _load(args: Namespace) -> None:
    """Load a CSV delivery into bronze, then rebuild silver and gold."""
    paths = {source: f"{args.delivery}/{source}" for source in LAYOUTS}
    clock = _clock(args)
    summary_df = refresh.files_to_gold(
        _lakehouse(args),
        paths,
        clock,
        _build_retry_policy(args),
        multi_line=not args.single_line,
        by_header=not args.by_position,
        received_at=clock.loaded_at,
    )
    _show(summary_df)


def _refresh(args: Namespace) -> None:
    """Rebuild silver from bronze and, if that succeeds, gold from silver."""
    job = take_over if args.report_changes else refresh.daily_refresh
    _show(job(_lakehouse(args), _clock(args), _build_retry_policy(args)))


def _validate(args: Namespace) -> int:
    """Validate the stored silver and gold tables. Exit with status 1 if a silver check fails."""
    lakehouse = _lakehouse(args)
    validators = {
        "silver": validation.validate_silver,
        "gold": validation.validate_gold,
    }
    for layer, validate in validators.items():
        table = f"{layer}_validation"
        lakehouse.audit.replace(
            table, validate(lakehouse), f"The last check of the {layer} layer."
        )
        _show(lakehouse.audit.read(table))
    return (
        0
        if lakehouse.audit.read("silver_validation").filter("status <> 'OK'").isEmpty()
        else 1
    )


def _audit_keys(args: Namespace) -> int:
    """List duplicate or incorrectly quarantined keys. Exit with status 1 if any are found."""
    lakehouse = _lakehouse(args)
    if args.doubled:
        findings = validation.find_duplicate_keys(lakehouse.silver, *args.doubled)
    elif args.quarantine:
        findings = validation.quarantine_mismatches(lakehouse.silver, *args.quarantine)
    else:
        findings = validation.audit_stored_keys(lakehouse.silver)
    lakehouse.audit.replace(
        "key_findings", findings, "What the last audit of keys found."
    )
    _show(lakehouse.audit.read("key_findings"))
    return 0 if lakehouse.audit.read("key_findings").isEmpty() else 1


def _release_quarantine(args: Namespace) -> None:
    """Correct the quarantined records, and release those that then pass every rule."""
    corrections = CORRECTIONS
    if args.corrections:
        corrections = Corrections(
            **json.loads(args.corrections.read_text(encoding="utf-8"))
        )
    _show(release_quarantine(_lakehouse(args), corrections, _clock(args)))


def _harvest_metadata(args: Namespace) -> None:
    """Harvest column metadata and invalid counts from the stored silver entities."""
    _show(harvest_catalog(_lakehouse(args), _clock(args)))


def _promote(args: Namespace) -> None:
    """Copy tables from a working schema into their target layers."""
    lakehouse = _lakehouse(args)
    working_layer = Layer.open(lakehouse.spark, args.schema, args.location)
    _show(promote(working_layer, lakehouse, refresh=args.refresh))


def _merge(args: Namespace) -> None:
    """Upsert a Parquet batch of an entity's bronze rows into its silver and quarantine tables."""
    lakehouse, clock = _lakehouse(args), _clock(args)
    batch = add_arrival_timestamp(
        lakehouse.spark.read.parquet(args.batch), clock.loaded_at
    )
    upsert = EntityUpsert(
        lakehouse, _ENTITIES[args.entity], batch.schema, clock, args.segment_rows
    )
    _report_merge(upsert.merge(args.batch_id, batch))


def _merge_catalog(args: Namespace) -> None:
    """Merge a full Parquet extract of the catalog into the silver catalog and the gold tables."""
    lakehouse = _lakehouse(args)
    extract = lakehouse.spark.read.parquet(args.extract)
    _report_merge(
        merge_catalog(lakehouse, extract, _clock(args).loaded_at, args.segment_rows)
    )


def _stream_files(args: Namespace) -> None:
    """Append new CSV files from a directory to a source's bronze table."""
    table = f"bronze_{args.source}"
    layout = LAYOUTS[args.source]
    start = partial(
        start_bronze_ingest, multi_line=not args.single_line, stamp_arrivals=True
    )
    query = start(_lakehouse(args), table, args.folder, layout, _build_trigger(args))
    query.awaitTermination()


def _stream_entity(args: Namespace) -> None:
    """Route, upsert, deduplicate or monitor bronze rows streamed from a Parquet directory."""
    df = read_parquet_stream(build_session(), args.folder)
    start = _ENTITY_STREAM_STARTERS[args.job]
    start(
        df, _lakehouse(args), _ENTITIES[args.entity], trigger=_build_trigger(args)
    ).awaitTermination()


def _stream_catalog(args: Namespace) -> None:
    """Update compliance metrics as catalog rows stream in from a Parquet directory."""
    df = read_parquet_stream(build_session(), args.folder)
    monitors.start_compliance_summary(
        df, _lakehouse(args), _build_trigger(args)
    ).awaitTermination()


def _stream_matching(args: Namespace) -> None:
    """Flag streamed payments whose matching order does not arrive in time."""
    streams = (
        read_parquet_stream(build_session(), path)
        for path in (args.orders, args.payments)
    )
    start_payment_matching(
        *streams, _lakehouse(args), trigger=_build_trigger(args)
    ).awaitTermination()


def _run_query(args: Namespace) -> None:
    """Run a named query against the lakehouse layers or a snapshot directory."""
    spark = build_session()
    with workspace(spark), overridden(spark, {AS_OF_SETTING: args.as_of.isoformat()}):
        result = all_queries()[args.name](spark, args.data, **dict(args.set))
        if args.output:
            result.write.parquet(args.output)
        else:
            _show(result)


def _list_queries(args: Namespace) -> None:
    """List the named queries."""
    for name, query in sorted(all_queries().items()):
        print(f"{name}: {query.__doc__}")


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        "assayer", description="Data quality and catalog governance."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, run: Callable, *option_groups: Callable[[Callable], None]
    ) -> Callable:
        """Register a subcommand with shared option groups and return its ``add_argument``."""
        subparser = subparsers.add_parser(
            name, help=run.__doc__, description=run.__doc__
        )
        subparser.set_defaults(run=run)
        for add_options in option_groups:
            add_options(subparser.add_argument)
        return subparser.add_argument

    add = add_command(
        "load", _load, _add_lakehouse_options, _add_clock_options, _add_retry_options
    )
    add("--delivery", required=True, help="folder with one subfolder per source")
    add("--single-line", action="store_true", help="no field holds a line break")
    add(
        "--by-position",
        action="store_true",
        help="ignore headers and assume the standard layouts",
    )

    add = add_command(
        "refresh",
        _refresh,
        _add_lakehouse_options,
        _add_clock_options,
        _add_retry_options,
    )
    add(
        "--report-changes", action="store_true", help="count the rows added and removed"
    )

    add_command("validate", _validate, _add_lakehouse_options)
    add_command(
        "harvest", _harvest_metadata, _add_lakehouse_options, _add_clock_options
    )

    add = add_command("audit-keys", _audit_keys, _add_lakehouse_options)
    add("--doubled", nargs=2, metavar=("TABLE", "KEY"), help="run only this check")
    add(
        "--quarantine",
        nargs=3,
        metavar=("TABLE", "QUARANTINE", "KEY"),
        help="run only this check",
    )

    add = add_command(
        "release", _release_quarantine, _add_lakehouse_options, _add_clock_options
    )
    add(
        "--corrections", type=Path, help="JSON file with 'values' and 'day_first_dates'"
    )

    add = add_command("promote", _promote, _add_lakehouse_options)
    add("--schema", required=True, help="name of the working schema")
    add("--location", help="its folder, if no metastore knows the schema")
    add("--refresh", action="store_true", help="also replace existing targets")

    add = add_command("merge", _merge, _add_lakehouse_options, _add_clock_options)
    add("entity", choices=_ENTITIES)
    add("batch")
    add(
        "--batch-id",
        required=True,
        help="a batch that was merged under this id is skipped",
    )
    add("--segment-rows", type=int, default=SEGMENT_ROWS, help=_SEGMENT_HELP)

    add = add_command(
        "merge-catalog", _merge_catalog, _add_lakehouse_options, _add_clock_options
    )
    add("extract")
    add("--segment-rows", type=int, default=CATALOG_SEGMENT_ROWS, help=_SEGMENT_HELP)

    add = add_command(
        "stream-files", _stream_files, _add_lakehouse_options, _add_trigger_options
    )
    add("source", choices=LAYOUTS)
    add("folder")
    add("--single-line", action="store_true", help="no field holds a line break")

    add = add_command(
        "stream-entity", _stream_entity, _add_lakehouse_options, _add_trigger_options
    )
    add("job", choices=_ENTITY_STREAM_STARTERS)
    add("entity", choices=_ENTITIES)
    add("folder")

    add = add_command(
        "stream-catalog", _stream_catalog, _add_lakehouse_options, _add_trigger_options
    )
    add("folder")

    add = add_command(
        "stream-matching",
        _stream_matching,
        _add_lakehouse_options,
        _add_trigger_options,
    )
    add("orders")
    add("payments")

    add = add_command("query", _run_query)
    add("name", choices=sorted(all_queries()), metavar="name")
    add(
        "--data",
        required=True,
        help="the layers' root, or a folder of <table>.parquet files",
    )
    add("--as-of", type=datetime.fromisoformat, default=RunClock.now().loaded_at)
    add("--set", nargs=2, action="append", default=[], metavar=("PARAMETER", "VALUE"))
    add("--output", help="new folder for the result, instead of printing its start")

    add_command("list", _list_queries)
    return parser


def _add_lakehouse_options(add: Callable) -> None:
    add("--root", required=True, help="folder that holds the layers")
    add("--prefix", default="", help="prefix of the schema names")


def _lakehouse(args: Namespace) -> Lakehouse:
    return Lakehouse.open(build_session(), args.root, args.prefix)


def _add_clock_options(add: Callable) -> None:
    add(
        "--loaded-at",
        type=datetime.fromisoformat,
        help="load time (default: now, in UTC)",
    )
    add("--run-date", type=date.fromisoformat, help="default: the day of the load time")


def _clock(args: Namespace) -> RunClock:
    loaded_at = args.loaded_at or RunClock.now().loaded_at
    return RunClock(args.run_date or loaded_at.date(), loaded_at)


def _add_retry_options(add: Callable) -> None:
    defaults = refresh.RetryPolicy()
    add(
        "--retries",
        type=int,
        default=defaults.retries,
        help="repeats of a failed stage",
    )
    add(
        "--retry-pause",
        type=float,
        default=defaults.pause_seconds,
        help="seconds before a repeat",
    )
    add(
        "--queue",
        type=float,
        default=defaults.queue_seconds,
        help="seconds to wait for another run",
    )


def _build_retry_policy(args: Namespace) -> refresh.RetryPolicy:
    return refresh.RetryPolicy(args.retries, args.retry_pause, args.queue)


def _add_trigger_options(add: Callable) -> None:
    add(
        "--every",
        help="keep running at an interval such as '5 minutes' (default: drain and stop)",
    )


def _build_trigger(args: Namespace) -> Trigger:
    return {"processingTime": args.every} if args.every else AVAILABLE_NOW


def _report_merge(was_applied: bool) -> None:
    print("merged" if was_applied else "already merged")


def _show(df: DataFrame) -> None:
    df.show(_MAX_DISPLAY_ROWS, truncate=False)
