"""The ``starloom`` command: load, repair, check and report on a warehouse."""

import json
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date, datetime
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode, lit

from starloom.audits import constraints, customers, loads, orders
from starloom.audits.integrity import check_star_schema
from starloom.functions.dates import DateRange
from starloom.operators.checks import (
    DUPLICATE_KEY,
    MISSING_VALUE,
    TOO_LONG,
    UNKNOWN_KEY,
)
from starloom.plans.facts import preview_facts
from starloom.plans.refresh import refresh_warehouse
from starloom.plans.repairs import backfill_year, retry_quarantined
from starloom.plans.resync import resync_facts
from starloom.plans.run import LoadError, LoadOptions, Run
from starloom.reports.kpis import all_kpis
from starloom.reports.publishing import (
    publish_kpis,
    refresh_monthly_summary,
    report_totals,
)
from starloom.session import build_session
from starloom.sources.jdbc import Database
from starloom.sources.order_database import Marks, database_sources
from starloom.sources.order_system import ORDER_DETAILS, Sources
from starloom.sources.store import TableStore
from starloom.streaming.facts import stream_facts
from starloom.streaming.feeds import read_change_stream
from starloom.warehouse.drill import get_sales_by_dates, get_sales_by_ids
from starloom.warehouse.extracts import DEFAULT_CALENDAR
from starloom.warehouse.mirror import publish_changes
from starloom.warehouse.schema import CONTROL, QUARANTINE, WAREHOUSE_TABLES
from starloom.warehouse.state import Warehouse

log = logging.getLogger(__name__)

AUDITS: dict[str, Callable[[Sources, Run, DateRange], DataFrame]] = {
    "repeated-keys": lambda source, *_: constraints.find_duplicate_source_keys(source),
    "missing-values": lambda source, *_: constraints.count_sales_nulls(source),
    "dangling-keys": lambda source, *_: constraints.find_orphaned_source_keys(source),
    "misfits": lambda source, *_: constraints.conform_extracts(source).misfits,
    "fan-out": lambda source, *_: customers.find_customer_fanout(source),
    "addresses": lambda source, *_: customers.resolve_owner_addresses(source),
    "charges": lambda source, *_: orders.reconcile_order_charges(source),
    "offer-terms": lambda source, _, days: orders.find_offer_violations(source, days),
    "preview": lambda source, run, _: preview_facts(run, source),
    "reconcile": lambda source, run, days: loads.reconcile_months(
        source, run.warehouse, days
    ),
    "late-changes": lambda source, run, _: loads.changes_behind_mark(
        source, run.warehouse
    ),
    "stale-customers": lambda source, run, _: customers.find_stale_attributes(
        source, run.warehouse
    ),
    "drift": lambda source, run, _: loads.frozen_column_drift(source, run.warehouse),
    "closed-versions": lambda _, run, __: loads.revenue_by_version_state(run.warehouse),
}


class CommandError(RuntimeError):
    """A command cannot do what was asked, or has found a fault."""


def _database(settings_file: str) -> Database:
    return Database.from_settings(json.loads(Path(settings_file).read_text()))


def _open_sources(
    spark: SparkSession, args: Namespace, marks: Marks | None = None
) -> Sources:
    if args.source_database:
        return database_sources(spark, args.source_database, marks)
    return Sources.from_parquet(spark, args.source).at(args.clock)


def _open_warehouse(spark: SparkSession, args: Namespace) -> Warehouse:
    warehouse = Warehouse(spark, args.warehouse)
    if not warehouse.exists(CONTROL):
        raise CommandError(f"there is no warehouse at {warehouse.location}")
    return warehouse


def _write_or_show(rows: DataFrame, args: Namespace) -> None:
    if args.output:
        rows.write.parquet(args.output)
    else:
        rows.show(args.rows, truncate=False)


def create(spark: SparkSession, args: Namespace) -> None:
    """Create the empty tables and seed the control table."""
    Warehouse(spark, args.warehouse).create()


def reset(spark: SparkSession, args: Namespace) -> None:
    """Drop the eight warehouse tables and create them anew."""
    Warehouse(spark, args.warehouse).reset()


def load(spark: SparkSession, args: Namespace) -> None:
    """Load what has changed in the source since the last run."""
    sources = _open_sources(
        spark, args, Warehouse(spark, args.warehouse).source_marks()
    )
    options = LoadOptions(frozenset(args.fail_on), args.months_per_batch)
    refresh_warehouse(
        sources, args.warehouse, DateRange(*args.calendar), args.clock, options
    )


def stream(spark: SparkSession, args: Namespace) -> None:
    """Merge the order-line changes that have landed in a folder into the fact."""
    changes = read_change_stream(spark, args.landing, ORDER_DETAILS)
    run = Run(_open_warehouse(spark, args), args.clock)
    stream_facts(changes, _open_sources(spark, args), run, args.checkpoint)


def backfill(spark: SparkSession, args: Namespace) -> None:
    """Reload one sale year regardless of the mark."""
    run = Run(_open_warehouse(spark, args), args.clock)
    log.info(
        "lines per action: %s",
        backfill_year(run, _open_sources(spark, args), args.year),
    )


def retry(spark: SparkSession, args: Namespace) -> None:
    """Extend the calendar and try the quarantined lines again."""
    run = Run(_open_warehouse(spark, args), args.clock)
    outcomes = retry_quarantined(
        run, _open_sources(spark, args), DateRange(*args.calendar)
    )
    outcomes.groupBy("outcome").count().show()


def resync(spark: SparkSession, args: Namespace) -> None:
    """Insert, correct and delete facts until they equal the source."""
    run = Run(_open_warehouse(spark, args), args.clock)
    resync_facts(run, _open_sources(spark, args)).groupBy("merge_action").count().show()


def drill(spark: SparkSession, args: Namespace) -> None:
    """Show or save the stored sales of some days, orders or lines."""
    warehouse = _open_warehouse(spark, args)
    if args.days:
        _write_or_show(get_sales_by_dates(warehouse, DateRange(*args.days)), args)
    else:
        key, ids = (
            ("nk_pedido", args.orders) if args.orders else ("nk_detalhe", args.lines)
        )
        _write_or_show(
            get_sales_by_ids(warehouse, key, spark.range(1).select(explode(lit(ids)))),
            args,
        )


def status(spark: SparkSession, args: Namespace) -> None:
    """Show each loader's mark, counters and last message."""
    _open_warehouse(spark, args).status().orderBy("id").show(truncate=False)


def check(spark: SparkSession, args: Namespace) -> None:
    """Check the stored tables against their constraints; fail if a key is repeated or unknown."""
    findings = check_star_schema(_open_warehouse(spark, args)).collect()
    for finding in sorted(findings):
        print(*finding, sep="\t")
    if any(finding.problem in (DUPLICATE_KEY, UNKNOWN_KEY) for finding in findings):
        raise CommandError("the warehouse's keys are damaged")


def kpi(spark: SparkSession, args: Namespace) -> None:
    """Show or save one KPI."""
    report = all_kpis(args.clock.date())[f"kpi_{args.name}"]
    _write_or_show(report(_open_warehouse(spark, args)), args)


def audit(spark: SparkSession, args: Namespace) -> None:
    """Show or save one audit of the source, or of the warehouse against it."""
    run = Run(_open_warehouse(spark, args), args.clock)
    _write_or_show(
        AUDITS[args.name](_open_sources(spark, args), run, DateRange(*args.calendar)),
        args,
    )


def report(spark: SparkSession, args: Namespace) -> None:
    """Publish the ten KPIs and the monthly summary as tables."""
    warehouse = _open_warehouse(spark, args)
    reports = TableStore(spark, args.reports)
    refresh_monthly_summary(warehouse, reports)
    report_totals(reports, publish_kpis(warehouse, reports, args.clock.date())).show(
        truncate=False
    )


def export(spark: SparkSession, args: Namespace) -> None:
    """Send what has changed in the eight warehouse tables to a relational database."""
    for table, sent in publish_changes(
        _open_warehouse(spark, args), args.database
    ).items():
        log.info("%s: %d inserted, %d updated, %d deleted", table.name, *sent)


def compact(spark: SparkSession, args: Namespace) -> None:
    """Merge the pieces in which loads have left the tables."""
    log.info("%d folders are obsolete", len(_open_warehouse(spark, args).tidy()))


def obsolete(spark: SparkSession, args: Namespace) -> None:
    """List the folders that no table uses. They may be removed while no job is running."""
    warehouse = _open_warehouse(spark, args)
    for table in (*WAREHOUSE_TABLES, QUARANTINE):
        for folder in warehouse.obsolete_folders(table):
            print(folder)


def _build_shared_parsers() -> dict[str, ArgumentParser]:
    names = ("source", "clock", "calendar", "output")
    options = {name: ArgumentParser(add_help=False) for name in names}
    origin = options["source"].add_mutually_exclusive_group(required=True)
    origin.add_argument(
        "--source", help="folder with a NAME.parquet for each source table"
    )
    origin.add_argument(
        "--source-database", type=_database, help="JSON file of JDBC settings"
    )
    options["clock"].add_argument(
        "--clock",
        type=datetime.fromisoformat,
        default=datetime.now(),
        help="the time that counts as now, on the source's clock",
    )
    options["calendar"].add_argument(
        "--calendar",
        type=date.fromisoformat,
        nargs=2,
        metavar=("FIRST", "LAST"),
        default=(DEFAULT_CALENDAR.first, DEFAULT_CALENDAR.last),
        help="the days that the date dimension must hold",
    )
    options["output"].add_argument(
        "--output", help="a new folder for all rows, as Parquet"
    )
    options["output"].add_argument(
        "--rows", type=int, default=50, help="rows to show otherwise"
    )
    return options


def build_parser() -> ArgumentParser:
    """One subcommand per function above, with the function's docstring as its help."""
    parser = ArgumentParser(prog="starloom", description=__doc__)
    commands = parser.add_subparsers(required=True)
    shared = _build_shared_parsers()

    def add(
        action: Callable[[SparkSession, Namespace], None], *options: str
    ) -> ArgumentParser:
        parents = [shared[name] for name in options]
        command = commands.add_parser(
            action.__name__, help=action.__doc__, parents=parents
        )
        command.add_argument("warehouse", help="the warehouse's folder")
        command.set_defaults(action=action)
        return command

    for action in (create, reset, status, check, compact, obsolete):
        add(action)
    loading = add(load, "source", "clock", "calendar")
    problems = (MISSING_VALUE, TOO_LONG, DUPLICATE_KEY, UNKNOWN_KEY)
    loading.add_argument(
        "--fail-on",
        nargs="+",
        choices=problems,
        default=(),
        help="violations that stop the load",
    )
    loading.add_argument(
        "--months-per-batch", type=int, help="publish the facts in parts"
    )
    streaming = add(stream, "source", "clock")
    streaming.add_argument(
        "landing", help="the folder in which Parquet files of changes land"
    )
    streaming.add_argument(
        "checkpoint", help="the folder that remembers the stream's progress"
    )
    add(backfill, "source", "clock").add_argument("year", type=int)
    add(retry, "source", "clock", "calendar")
    add(resync, "source", "clock")
    request = add(drill, "output").add_mutually_exclusive_group(required=True)
    request.add_argument(
        "--days", type=date.fromisoformat, nargs=2, metavar=("FIRST", "LAST")
    )
    request.add_argument("--orders", type=int, nargs="+", metavar="ID")
    request.add_argument("--lines", type=int, nargs="+", metavar="ID")
    showing = add(kpi, "clock", "output")
    showing.add_argument(
        "name", choices=[name.removeprefix("kpi_") for name in all_kpis(date.min)]
    )
    add(audit, "source", "clock", "calendar", "output").add_argument(
        "name", choices=AUDITS
    )
    add(report, "clock").add_argument(
        "reports", help="the folder for the report tables"
    )
    add(export).add_argument(
        "database", type=_database, help="JSON file of JDBC settings"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the process's exit status."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("starloom").setLevel(logging.INFO)
    try:
        args.action(SparkSession.getActiveSession() or build_session(), args)
    except (CommandError, LoadError) as error:
        log.error("%s", error, exc_info=error.__cause__)
        return 1
    return 0
