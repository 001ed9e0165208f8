"""The command line. It exits with 0 even if quality checks fail, and with 1 on any error."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from marginkit import (
    analytics,
    models,
    plans,
    quality,
    seeding,
    streaming,
    views,
    warehouse,
)
from marginkit.assumptions import DEFAULT_SEED
from marginkit.seeding.accounts import rebuild_users_and_billing
from marginkit.session import build_session
from marginkit.sources.store import Store
from marginkit.sources.tables import Source
from marginkit.views.publish import publish_tables, publish_views
from marginkit.warehouse.backup import back_up, restore
from marginkit.warehouse.layout import compact

log = logging.getLogger(__name__)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: getattr(package, name)
    for package in (
        views,
        analytics,
        quality,
        models,
        seeding,
        warehouse,
        streaming,
        plans,
    )
    for name in package.__all__
}

Options = argparse.Namespace


def _setup(spark: SparkSession, options: Options) -> DataFrame:
    """Load an export into a warehouse, quarantining the rows that break a constraint."""
    return warehouse.setup_warehouse(spark, options.export, target=options.warehouse)


def _validate(spark: SparkSession, options: Options) -> DataFrame:
    """Write the quality report and the profitability report."""
    target = options.target or options.warehouse
    return plans.validate_and_report(
        spark, _resolve_source(spark, options), target=target, as_of=options.as_of
    )


def _query(spark: SparkSession, options: Options) -> DataFrame:
    """Show the profitability report."""
    return analytics.current_profitability(
        spark, _resolve_source(spark, options), as_of=options.as_of
    )


def _all(spark: SparkSession, options: Options) -> DataFrame:
    """Do setup and then validate; safe to start again after a stop."""
    return plans.run_end_to_end(
        spark, options.export, target=options.warehouse, as_of=options.as_of
    )


def _seed(spark: SparkSession, options: Options) -> DataFrame:
    """Fill a warehouse with generated accounts, billing and activity."""
    store = Store(spark, options.warehouse)
    seed_kwargs = {"seed": options.seed, "as_of": options.as_of}
    rebuild_users_and_billing(store, options.users, **seed_kwargs)
    seeding.seed_activity(spark, store, target=store.root, **seed_kwargs)
    return warehouse.table_row_counts(spark, store)


def _backup(spark: SparkSession, options: Options) -> None:
    """Copy all tables into a new time-stamped folder, and print its name."""
    print(back_up(spark, _resolve_source(spark, options), options.folder))


def _restore(spark: SparkSession, options: Options) -> None:
    """Replace a warehouse's tables by those of a backup."""
    restore(spark, options.folder, options.warehouse)


def _compact(spark: SparkSession, options: Options) -> None:
    """Merge the many small folders that appends leave in a month."""
    with Store(spark, options.warehouse).transaction() as transaction:
        log.info("compacting: %s", compact(transaction))


def _sql(spark: SparkSession, options: Options) -> DataFrame:
    """Run a SQL statement on the tables and the vw_ views."""
    source = _resolve_source(spark, options)
    publish_tables(spark, source)
    publish_views(spark, source)
    return spark.sql(options.statement)


def _run(spark: SparkSession, options: Options) -> DataFrame:
    """Run any job by name."""
    job = JOBS[options.job]
    cli_kwargs = {"as_of": options.as_of, "target": options.target}
    job_params = inspect.signature(job).parameters
    job_kwargs = {
        name: value
        for name, value in cli_kwargs.items()
        if value and name in job_params
    }
    return job(spark, _resolve_source(spark, options), **job_kwargs)


def _resolve_source(spark: SparkSession, options: Options) -> Source:
    return options.export or Store(spark, options.warehouse)


_ARGUMENTS = {
    "--export": dict(help="folder of raw <table>.parquet files", required=True),
    "--warehouse": dict(help="folder of the loaded tables", required=True),
    "--target": dict(help="folder for the tables that the job keeps"),
    "--as-of": dict(help="reporting date (default: today)", type=date.fromisoformat),
    "--output": dict(
        help="write the result to this new Parquet folder instead of showing it"
    ),
    "--users": dict(
        help="number of accounts (default: %(default)s)", type=int, default=10_000
    ),
    "--seed": dict(help="equal seeds give equal rows", type=int, default=DEFAULT_SEED),
    "folder": dict(help="where the backup goes, or the backup to restore"),
    "statement": dict(help="a Spark SQL statement"),
    "job": dict(
        help="a name that the action `jobs` lists", choices=JOBS, metavar="job"
    ),
}
_SOURCE_ARGUMENTS = ("--export", "--warehouse")
_ACTIONS = {
    "setup": (_setup, ["--export", "--warehouse"]),
    "validate": (_validate, [_SOURCE_ARGUMENTS, "--target", "--as-of"]),
    "query": (_query, [_SOURCE_ARGUMENTS, "--as-of", "--output"]),
    "all": (_all, ["--export", "--warehouse", "--as-of", "--output"]),
    "seed": (_seed, ["--warehouse", "--users", "--seed", "--as-of"]),
    "backup": (_backup, ["folder", _SOURCE_ARGUMENTS]),
    "restore": (_restore, ["folder", "--warehouse"]),
    "compact": (_compact, ["--warehouse"]),
    "sql": (_sql, ["statement", _SOURCE_ARGUMENTS, "--output"]),
    "run": (_run, ["job", _SOURCE_ARGUMENTS, "--target", "--as-of", "--output"]),
}
_MAX_DISPLAY_ROWS = 60


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="marginkit", description=__doc__)
    subparsers = parser.add_subparsers(dest="action", required=True)
    subparsers.add_parser("jobs", help="List the jobs that `run` accepts.")
    for name, (handler, arguments) in _ACTIONS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(perform=handler, output=None, as_of=date.today())
        for argument in arguments:
            if argument == _SOURCE_ARGUMENTS:
                source_group = subparser.add_mutually_exclusive_group(required=True)
                for flag in argument:
                    source_group.add_argument(flag, help=_ARGUMENTS[flag]["help"])
            else:
                subparser.add_argument(argument, **_ARGUMENTS[argument])
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run the requested subcommand and return the exit code."""
    options = _build_parser().parse_args(argv)
    if options.action == "jobs":
        for name, job in JOBS.items():
            print(f"{name}\n    {inspect.getdoc(job).splitlines()[0]}")
        return 0
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("marginkit").setLevel(logging.INFO)
    try:
        result = options.perform(
            SparkSession.getActiveSession() or build_session(), options
        )
        if options.output:
            result.write.parquet(options.output)
        elif result is not None:
            result.show(_MAX_DISPLAY_ROWS, truncate=False)
    except Exception:
        log.exception("%s failed", options.action)
        return 1
    return 0
