"""Load, build, check, publish and query operational extracts with Spark."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tallywright.catalog import QUERIES
from tallywright.diagnosis import surveillance
from tallywright.incremental.attendance import merge_marks
from tallywright.incremental.cards import find_card_exceptions, merge_card_exceptions
from tallywright.incremental.diagnosis import merge_visits
from tallywright.incremental.merged import MergedTable
from tallywright.plans import loading
from tallywright.plans.builds import DOMAINS, build_and_publish, build_report
from tallywright.plans.quarantine import quarantine_and_publish, build_quarantine_report
from tallywright.plans.reclassification import reclassify
from tallywright.plans.refresh import RefreshBlockedError, refresh
from tallywright.plans.restatements import SUMMARY_KEYS, compare_releases
from tallywright.session import get_session
from tallywright.settings import Settings
from tallywright.sources.csv_files import InvalidExtractError
from tallywright.sources.raw import MissingSourceError, RawTables
from tallywright.sources.releases import TableNotPublishedError, ReleaseLog
from tallywright.sources.scratch import materialize, scratch_location
from tallywright.streaming import attendance, cafe, flu, registers
from tallywright.streaming.feeds import read_feed

log = logging.getLogger(__name__)

DONE, BLOCKED, BAD_INPUT = 0, 3, 4

MERGE_DOMAINS = {
    "attendance": "attendance",
    "diagnosis-counts": "diagnosis",
    "card-exceptions": "retail",
}
STREAM_DOMAINS = {
    "attendance-quality": "attendance",
    "chronic-absence": "attendance",
    "flu-alerts": "diagnosis",
    "register-sales": "retail",
    "price-alerts": "retail",
    "cafe-settlement": "retail",
}

Arguments = argparse.Namespace


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(level=logging.WARNING, format="%(levelname)s %(message)s")
    if arguments.command == "list":
        for name, query in QUERIES.items():
            print(f"{name:32}{inspect.getdoc(query).splitlines()[0]}")
        return DONE
    try:
        return (
            arguments.run(SparkSession.getActiveSession() or get_session(), arguments)
            or DONE
        )
    except (InvalidExtractError, MissingSourceError, TableNotPublishedError) as error:
        log.error("%s", error)
        return BAD_INPUT


def _show(df: DataFrame, limit: int = 200) -> None:
    df.show(limit, truncate=False)


def _open_raw_tables(
    spark: SparkSession, arguments: Arguments, domain: str
) -> RawTables:
    return loading.open_input(
        spark, arguments.input, [domain], scratch_location(spark, "extracts")
    )


def _query(spark: SparkSession, arguments: Arguments) -> None:
    """Run a query on a directory of raw Parquet tables using the default settings."""
    result = QUERIES[arguments.name](spark, arguments.input)
    if arguments.output:
        result.write.parquet(arguments.output)
    else:
        _show(result, arguments.rows)


def _load(spark: SparkSession, arguments: Arguments) -> None:
    """Load a domain's directory of CSV extracts into a warehouse."""
    tables = loading.load_extracts(
        spark, arguments.domain, arguments.input, arguments.output
    )
    _show(loading.build_load_report(arguments.domain, tables))


def _load_lists(spark: SparkSession, arguments: Arguments) -> None:
    """Load the store crosswalk and the code lists into a warehouse."""
    _show(
        loading.load_reference_tables(spark, arguments.input, arguments.output)[
            "key_problems"
        ]
    )


def _surveillance(spark: SparkSession, arguments: Arguments) -> None:
    """Publish the weekly flu surveillance series from a directory of JSON responses."""
    surveillance.ingest(
        surveillance.read_responses(spark, arguments.input), arguments.output
    )


def _build(spark: SparkSession, arguments: Arguments) -> int:
    """Build and test one domain, and publish it if it passes."""
    domain = arguments.settings.domain(arguments.domain)
    result = build_and_publish(
        domain, _open_raw_tables(spark, arguments, domain.name), arguments.output
    )
    _show(build_report(spark, result))
    return DONE if result.passed else BLOCKED


def _quarantine(spark: SparkSession, arguments: Arguments) -> int:
    """Quarantine attendance rows that block publishing, then build, test and publish the remaining rows."""
    domain = arguments.settings.domain("attendance")
    result = quarantine_and_publish(
        _open_raw_tables(spark, arguments, domain.name), arguments.output, domain
    )
    _show(build_quarantine_report(spark, result))
    return DONE if result.published else BLOCKED


def _reclassify(spark: SparkSession, arguments: Arguments) -> None:
    """Write journal entries for revenue booked to the wrong store or department, then rerun the reconciliation."""
    _show(
        reclassify(
            arguments.settings.retail_tables(
                _open_raw_tables(spark, arguments, "retail")
            ),
            arguments.output,
        )
    )


def _diff(spark: SparkSession, arguments: Arguments) -> None:
    """Compare the summary marts of two releases, value by value."""
    differences = compare_releases(
        spark, arguments.old, arguments.new, arguments.output, arguments.marts
    )
    _show(
        differences.groupBy("table_name", "change", "column_name")
        .count()
        .orderBy("table_name", "change")
    )


def _refresh(spark: SparkSession, arguments: Arguments) -> int:
    """Build and test the domains, then export and publish all of them or none."""
    domains = [arguments.settings.domain(name) for name in arguments.domains]
    try:
        _show(
            refresh(spark, arguments.input, arguments.output, domains, arguments.run_id)
        )
    except RefreshBlockedError as error:
        _show(error.run_record)
        log.error("%s", error)
        return BLOCKED
    return DONE


def _merge(spark: SparkSession, arguments: Arguments) -> None:
    """Merge an incremental batch into a target table, reading its rows and current lookups from the input directory."""
    raw = _open_raw_tables(spark, arguments, MERGE_DOMAINS[arguments.job])
    settings = arguments.settings
    target = MergedTable(spark, arguments.output)
    match arguments.job:
        case "attendance":
            merge_marks(
                target,
                arguments.delivery,
                raw["attendance_daily"],
                settings.attendance_tables(raw),
            )
        case "diagnosis-counts":
            merge_visits(
                target,
                arguments.delivery,
                raw["encounters"],
                settings.diagnosis_tables(raw),
            )
        case "card-exceptions":
            merge_card_exceptions(
                target,
                arguments.delivery,
                find_card_exceptions(settings.retail_tables(raw)),
            )


def _stream(spark: SparkSession, arguments: Arguments) -> None:
    """Update a target table from streaming feeds. Static tables are read from the input directory."""
    domain = arguments.settings.domain(STREAM_DOMAINS[arguments.job])
    static_tables = domain.tables(_open_raw_tables(spark, arguments, domain.name))
    sink_args = (arguments.output, arguments.interval)

    def read_stream(source: str) -> DataFrame:
        return read_feed(spark, source, f"{arguments.feeds}/{source}")

    match arguments.job:
        case "attendance-quality":
            query = attendance.start_quality_monitor(
                read_stream("attendance_daily"), static_tables, *sink_args
            )
        case "chronic-absence":
            query = attendance.start_absence_tracking(
                read_stream("attendance_daily"), static_tables, *sink_args
            )
        case "flu-alerts":
            baselines = materialize(
                flu.compute_off_season_baselines(
                    static_tables, arguments.baseline_year
                ),
                "baselines",
            )
            query = flu.start_flu_alerts(
                read_stream("encounters"), static_tables, baselines, *sink_args
            )
        case "register-sales":
            query = registers.start_daily_receipts(
                read_stream("retail_pos_lines"), static_tables, *sink_args
            )
        case "price-alerts":
            query = registers.start_price_alerts(
                read_stream("retail_pos_lines"), static_tables, *sink_args
            )
        case _:
            query = cafe.start_settlement_tracking(
                read_stream("cafe_shifts"),
                read_stream("bank_transactions"),
                static_tables,
                *sink_args,
            )
    query.awaitTermination()


def _superseded(spark: SparkSession, arguments: Arguments) -> None:
    """List directories in an output location that recent releases no longer reference."""
    for location in ReleaseLog(spark, arguments.location).superseded(arguments.keep):
        print(location)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tallywright",
        description=__doc__,
        epilog=f"Exit code {BLOCKED} means that checks blocked publishing, and {BAD_INPUT} that input is missing.",
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="List the queries.")

    def add_command(
        name: str, handler: Callable, configurable: bool = False
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        subparser.add_argument("--input", required=True, help="where to read")
        subparser.add_argument(
            "--output", required=handler is not _query, help="where to write"
        )
        if configurable:
            subparser.add_argument(
                "--settings",
                type=Settings.read,
                default=Settings(),
                help="a TOML file of rules",
            )
        return subparser

    subparser = add_command("query", _query)
    subparser.add_argument(
        "name", choices=QUERIES, metavar="name", help="one of those shown by 'list'"
    )
    subparser.add_argument(
        "--rows",
        type=int,
        default=20,
        help="how many rows to print if there is no output",
    )

    add_command("load", _load).add_argument("domain", choices=DOMAINS)
    add_command("load-lists", _load_lists)
    add_command("surveillance", _surveillance)
    add_command("build", _build, configurable=True).add_argument(
        "domain", choices=DOMAINS
    )
    add_command("quarantine", _quarantine, configurable=True)
    add_command("reclassify", _reclassify, configurable=True)

    subparser = add_command("refresh", _refresh, configurable=True)
    subparser.add_argument(
        "--domains", nargs="+", choices=DOMAINS, default=list(DOMAINS)
    )
    subparser.add_argument(
        "--run-id",
        help="give a restart the same id to keep the domains that were finished",
    )

    subparser = add_command("merge", _merge, configurable=True)
    subparser.add_argument("job", choices=MERGE_DOMAINS)
    subparser.add_argument(
        "--delivery",
        type=int,
        required=True,
        help="its number; a repeat changes nothing",
    )

    subparser = add_command("stream", _stream, configurable=True)
    subparser.add_argument("job", choices=STREAM_DOMAINS)
    subparser.add_argument(
        "--feeds",
        required=True,
        help="a folder with a subfolder of Parquet files per raw table",
    )
    subparser.add_argument(
        "--interval",
        help="such as '5 minutes'; without it, work off what has arrived and stop",
    )
    subparser.add_argument(
        "--baseline-year",
        type=int,
        default=2025,
        help="the off-season behind the flu baselines",
    )

    subparser = subparsers.add_parser(
        "diff", help=_diff.__doc__, description=_diff.__doc__
    )
    subparser.set_defaults(run=_diff)
    for release_option in ("--old", "--new"):
        subparser.add_argument(
            release_option,
            required=True,
            help="an output folder, or a manifest under its releases/",
        )
    subparser.add_argument(
        "--marts", nargs="+", choices=SUMMARY_KEYS, default=list(SUMMARY_KEYS)
    )
    subparser.add_argument("--output", required=True, help="where to write")

    subparser = subparsers.add_parser("superseded", help=_superseded.__doc__)
    subparser.set_defaults(run=_superseded)
    subparser.add_argument("location")
    subparser.add_argument(
        "--keep",
        type=int,
        default=2,
        help="how many releases readers may still be using",
    )
    return parser
