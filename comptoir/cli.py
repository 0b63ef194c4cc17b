"""Command-line interface. Every command exits with 0 on success and 1 on failure."""

import argparse
import dataclasses
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from comptoir.plans.loading.full_load import full_load, refresh_marts
from comptoir.plans.loading.publishing import publish_to_database, row_counts
from comptoir.plans.quality.constraints import ConstraintError, enforce_constraints
from comptoir.plans.quality.integrity import build_integrity_report
from comptoir.plans.star import layout
from comptoir.registry import discover_jobs
from comptoir.rules import DEFAULT_RULES, Rules
from comptoir.session import build_session
from comptoir.sources.shop import ShopSources
from comptoir.sources.tables import SourceError, Tables
from comptoir.storage.database import Database
from comptoir.storage.warehouse import Snapshot, Warehouse
from comptoir.streaming.jobs import STREAMS, start_stream
from comptoir.streaming.sink import WarehouseSink

log = logging.getLogger("comptoir")

_FILE_SOURCE_OPTIONS = ("orders", "customers", "products", "cities")


class CommandError(Exception):
    """An expected command failure, logged without a traceback."""


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return the exit code."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    try:
        options.command(options)
    except (CommandError, ConstraintError, SourceError) as error:
        log.error("%s", error)
        return 1
    except Exception:
        log.exception("the command failed")
        return 1
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="comptoir", description="An online shop's sales warehouse on Spark."
    )
    parser.add_argument(
        "--master", help="Spark master; by default the one given to spark-submit"
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable[[argparse.Namespace], None]
    ) -> argparse.ArgumentParser:
        sub_parser = commands.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        sub_parser.set_defaults(command=handler)
        return sub_parser

    load = add_command("load", _load_warehouse)
    refresh = add_command("refresh", _refresh_marts)
    check = add_command("check", _check_warehouse)
    follow = add_command("follow", _run_stream)
    for sub_parser in (load, refresh, check, follow):
        sub_parser.add_argument(
            "--warehouse", required=True, help="root folder of the warehouse"
        )
    for sub_parser in (load, refresh, follow):
        sub_parser.add_argument(
            "--calendar-start",
            type=date.fromisoformat,
            default=DEFAULT_RULES.calendar_start,
        )
        sub_parser.add_argument(
            "--calendar-end",
            type=date.fromisoformat,
            default=DEFAULT_RULES.calendar_end,
        )
    load.add_argument(
        "--tables", help="data folder that holds the sources as Parquet tables"
    )
    for name in (*_FILE_SOURCE_OPTIONS, "aliases"):
        load.add_argument(
            f"--{name}",
            help=f"file or folder with the exported {name}, instead of --tables",
        )
    load.add_argument(
        "--run-date",
        type=date.fromisoformat,
        default=date.today(),
        help="by default today",
    )
    load.add_argument(
        "--load-id", help="name of this load; repeat it to resume after a failure"
    )
    load.add_argument(
        "--check",
        action="store_true",
        help="publish nothing if an integrity check finds a problem",
    )
    load.add_argument(
        "--enforce-constraints",
        action="store_true",
        help="publish nothing if a constraint is violated",
    )
    load.add_argument(
        "--database", metavar="JDBC_URL", help="also load the tables into this database"
    )
    load.add_argument(
        "--star-schema",
        default="dwh",
        help="the database's schema for the dimensions and the fact",
    )
    load.add_argument(
        "--report-schema",
        default="reporting",
        help="the database's schema for the marts or views",
    )
    load.add_argument(
        "--view",
        action="append",
        default=[],
        help="materialized view of the database to refresh",
    )

    follow.add_argument("stream", choices=STREAMS)
    follow.add_argument(
        "--inbox", required=True, help="folder in which the feed's files land"
    )
    follow.add_argument(
        "--tables",
        required=True,
        help="data folder with the tables that the stream looks up",
    )
    follow.add_argument(
        "--interval",
        help="such as '1 minute'; by default, stop after the files that are there",
    )

    add_command("jobs", _list_jobs)
    run = add_command("run", _run_job)
    run.add_argument("job", choices=discover_jobs(), metavar="job")
    run.add_argument("--tables", required=True, help="data folder")
    run.add_argument(
        "--warehouse",
        help="where the job keeps the tables that it stores; by default they are temporary",
    )
    run.add_argument(
        "--run-date",
        type=date.fromisoformat,
        help="the day on which new versions and sales are dated",
    )
    run.add_argument(
        "--output",
        help="new folder for the result as Parquet; by default its first rows are shown",
    )
    return parser


def _build_rules(options: argparse.Namespace) -> Rules:
    overrides = {
        name: value
        for name, value in vars(options).items()
        if hasattr(DEFAULT_RULES, name)
    }
    return dataclasses.replace(DEFAULT_RULES, **overrides)


def _read_sources(spark: SparkSession, options: argparse.Namespace) -> ShopSources:
    paths = [getattr(options, name) for name in _FILE_SOURCE_OPTIONS]
    if options.tables and not any([*paths, options.aliases]):
        return ShopSources.from_tables(spark, options.tables)
    if all(paths) and not options.tables:
        return ShopSources.from_files(spark, *paths, options.aliases)
    raise CommandError(
        "give either --tables, or all of --orders, --customers, --products and --cities"
    )


def _show_report(report_df: DataFrame) -> None:
    report_df.show(truncate=False)


def _require_integrity(snapshot: Snapshot) -> None:
    checks = sorted(
        build_integrity_report(
            {name: snapshot.read(name) for name in layout.PRIMARY_KEYS}
        ).collect()
    )
    for check_number, name, num_violations in checks:
        log.log(
            logging.ERROR if num_violations else logging.INFO,
            "check %d, %s: %d problems",
            check_number,
            name,
            num_violations,
        )
    failed_checks = [check.check_name for check in checks if check.nb_problemes]
    if failed_checks:
        raise CommandError(f"the star fails the checks {', '.join(failed_checks)}")


def _load_warehouse(options: argparse.Namespace) -> None:
    """Rebuild the warehouse from the sources."""

    def validate_facts(phase: str, snapshot: Snapshot) -> None:
        if options.check and phase == "facts":
            _require_integrity(snapshot)
        if options.enforce_constraints and phase == "facts":
            enforce_constraints(snapshot)

    spark = build_session(options.master)
    sources = _read_sources(spark, options)
    warehouse = Warehouse(spark, options.warehouse)
    loaded_snapshot = full_load(
        sources,
        warehouse,
        _build_rules(options),
        load_id=options.load_id,
        after_phase=validate_facts,
    )
    if options.database:
        database = Database(spark, options.database)
        _show_report(
            publish_to_database(
                loaded_snapshot,
                database,
                options.view,
                options.star_schema,
                options.report_schema,
            )
        )
    else:
        _show_report(row_counts(loaded_snapshot, layout.ALL_TABLES))


def _refresh_marts(options: argparse.Namespace) -> None:
    """Recompute the three data marts from the published star schema."""
    with Warehouse(
        build_session(options.master), options.warehouse
    ).release() as release:
        refresh_marts(release, _build_rules(options))
    _show_report(row_counts(release, layout.MARTS))


def _check_warehouse(options: argparse.Namespace) -> None:
    """Show row counts for the published tables and fail on any integrity or constraint violation."""
    snapshot = Warehouse(build_session(options.master), options.warehouse).snapshot()
    _show_report(row_counts(snapshot, layout.ALL_TABLES))
    _require_integrity(snapshot)
    enforce_constraints(snapshot)


def _run_stream(options: argparse.Namespace) -> None:
    """Start or resume a stream from an inbox folder into a warehouse."""
    spark = build_session(options.master)
    sink = WarehouseSink(Warehouse(spark, options.warehouse), options.interval)
    start_stream(
        options.stream,
        options.inbox,
        Tables(spark, options.tables),
        sink,
        _build_rules(options),
    ).awaitTermination()


def _list_jobs(_: argparse.Namespace) -> None:
    """List the jobs available to `run`."""
    print(
        "\n".join(
            f"{name}: {inspect.getdoc(job).splitlines()[0]}"
            for name, job in discover_jobs().items()
        )
    )


def _run_job(options: argparse.Namespace) -> None:
    """Run a single job on the tables in a data directory."""
    spark = build_session(options.master)
    job = discover_jobs()[options.job]
    job_kwargs = {}
    if options.warehouse:
        job_kwargs["warehouse"] = Warehouse(spark, options.warehouse)
    if options.run_date:
        job_kwargs["rules"] = _build_rules(options)
    if unsupported := job_kwargs.keys() - inspect.signature(job).parameters.keys():
        raise CommandError(f"{options.job} takes no {' or '.join(sorted(unsupported))}")
    result_df = job(spark, options.tables, **job_kwargs)
    if options.output:
        result_df.write.parquet(options.output)
    else:
        _show_report(result_df)
