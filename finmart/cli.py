"""Command-line interface. Each command runs as one Spark application and exits with code 1 on failure."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime, timedelta, timezone
from decimal import Decimal
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from finmart.analytics import forecast, fraud_model
from finmart.analytics import queries as analytics_queries
from finmart.models import queries as model_queries
from finmart.models.calendar import Calendar
from finmart.operators.frames import materialize_locally
from finmart.plans import bootstrap, build
from finmart.plans import queries as plan_queries
from finmart.plans.calendar import set_calendar, load_calendar
from finmart.plans.daily import RunFailed, run_daily_pipeline
from finmart.plans.ingest import (
    FEED_TABLES,
    Landing,
    LoadFailed,
    load_feeds,
    load_responses,
)
from finmart.plans.usage_review import review_usage
from finmart.quality import failures, raw_tables, reconciliation
from finmart.quality import queries as quality_queries
from finmart.quality.checks import ChecksFailed, require_passed, run_checks
from finmart.quality.suites import mart_checks, staging_checks
from finmart.reports import dashboards, usage
from finmart.reports import queries as report_queries
from finmart.session import get_session
from finmart.sources import queries as source_queries
from finmart.sources.audits import audit_folder
from finmart.sources.backfill import build_feed_windows
from finmart.sources.exports import read_export
from finmart.sources.seeds import STARTER_SEEDS
from finmart.storage.scratch import temporary
from finmart.streaming import monitors, tables
from finmart.streaming import queries as stream_queries
from finmart.warehouse import FACTS, LAYOUT, RAW_TABLES, Warehouse

log = logging.getLogger(__name__)

MAX_DISPLAY_ROWS = 100

STREAMS = {
    "csv-ingest": tables.CsvIngest,
    "latest-transactions": tables.LatestTransactions,
    "customer-versions": tables.CustomerVersions,
    "price-returns": tables.PriceReturns,
    "euro-revenue": tables.EuroRevenue,
    "fraud-scores": tables.FraudScores,
    "hourly-fraud": monitors.HourlyFraud,
    "card-bursts": monitors.CardBursts,
}

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in (
        plan_queries,
        source_queries,
        model_queries,
        quality_queries,
        report_queries,
        stream_queries,
        analytics_queries,
    )
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("finmart").setLevel(logging.INFO)
    try:
        options.run(
            SparkSession.getActiveSession() or get_session(settings=dict(options.conf)),
            options,
        )
    except (LoadFailed, RunFailed, ChecksFailed) as exc:
        log.error("%s", exc, exc_info=exc.__cause__)
        return 1
    return 0


def _import(spark: SparkSession, options: argparse.Namespace) -> None:
    """Overwrite the warehouse's raw tables from an export."""
    bootstrap.copy_raw_tables(_warehouse(spark, options), options.export)


def _ingest(spark: SparkSession, options: argparse.Namespace) -> None:
    """Load the landed feeds into the raw tables."""
    load_feeds(
        _warehouse(spark, options),
        _build_landing(options),
        options.run_time,
        options.feed or list(FEED_TABLES),
    )


def _ingest_responses(spark: SparkSession, options: argparse.Namespace) -> None:
    """Load raw price and exchange-rate response files and show the load results per file."""
    warehouse = _warehouse(spark, options)
    _write_or_show(
        load_responses(
            warehouse, options.price_files, options.rate_files, options.run_time
        ),
        options,
    )


def _set_calendar(spark: SparkSession, options: argparse.Namespace) -> None:
    """Show the calendar bounds, or persist new bounds and update the date keys in the fact tables."""
    log.info("%s", load_calendar(_open_warehouse_with_calendar(spark, options)))


def _partition_by_day(spark: SparkSession, options: argparse.Namespace) -> None:
    """Partition transactions by day so a correction rewrites only its partition. Run before the first build."""
    _warehouse(spark, options).partition_by_day()


def _build(spark: SparkSession, options: argparse.Namespace) -> None:
    """Build the star schema from the raw tables and validate it."""
    warehouse = _open_warehouse_with_calendar(spark, options)
    results = build.build(
        warehouse, options.seeds, options.run_time, full_refresh=options.full_refresh
    )
    _fail_unless(results, "passed", "some data checks did not pass")


def _seed(spark: SparkSession, options: argparse.Namespace) -> None:
    """Load only the seed files."""
    build.load_seeds(_warehouse(spark, options), options.seeds)


def _snapshot(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run only the customer history snapshot."""
    warehouse = _warehouse(spark, options).recover()
    n_changed = build.snapshot_customers(
        warehouse, warehouse.read("stg_transactions"), options.run_time
    )
    log.info("%d customer versions were opened or closed", n_changed)


def _marts(spark: SparkSession, options: argparse.Namespace) -> None:
    """Update only the fact tables and their dimensions, without running checks."""
    warehouse = _open_warehouse_with_calendar(spark, options)
    facts = options.fact or FACTS
    with build.open_staging_reader(warehouse, facts) as read_table:
        build.build_marts(
            warehouse,
            read_table,
            options.run_time.date(),
            facts,
            full_refresh=options.full_refresh,
        )


def _catch_up(spark: SparkSession, options: argparse.Namespace) -> None:
    """Rebuild the dimensions and merge newly loaded rows into each fact table sequentially."""
    warehouse = _open_warehouse_with_calendar(spark, options)
    for name in options.fact or FACTS:
        with build.open_staging_reader(warehouse, [name]) as read_table:
            build.load_fact_incrementally(
                warehouse, read_table, name, options.run_time.date()
            )


def _daily(spark: SparkSession, options: argparse.Namespace) -> None:
    """Load, build, check and reconcile. Rerun with the same run time to resume an interrupted run."""
    warehouse = _open_warehouse_with_calendar(spark, options)
    landing = _build_landing(options)
    try:
        report = run_daily_pipeline(
            warehouse,
            landing,
            options.seeds,
            options.run_time,
            full_refresh=options.full_refresh,
        )
    except RunFailed as exc:
        _write_or_show(exc.report.summary, options)
        raise
    _write_or_show(report.summary, options)


def _check(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run the declared data quality checks."""
    suites = {
        "staging": staging_checks(),
        "marts": mart_checks(options.run_time.date()),
    }
    checks = [check for name in options.suite or suites for check in suites[name]]
    warehouse = _warehouse(spark, options)
    results = materialize_locally(run_checks(spark, warehouse.read, checks))
    if options.store_failures:
        failures.store_failures(warehouse, checks)
    _write_or_show(results, options)
    require_passed(results)


def _failures(spark: SparkSession, options: argparse.Namespace) -> None:
    """List the failures stored by the last check run: full rows for one table, or an index of all failures."""
    warehouse = _warehouse(spark, options)
    if options.of:
        _write_or_show(
            failures.read_failures(warehouse, *options.of.split(".")), options
        )
    else:
        _write_or_show(failures.build_failure_index(warehouse), options)


def _sources(spark: SparkSession, options: argparse.Namespace) -> None:
    """Check that the raw tables are fresh, match their declared schemas and are not empty."""
    warehouse = _warehouse(spark, options)
    raw_dfs = {name: warehouse.read(name) for name in RAW_TABLES}
    results = materialize_locally(
        raw_tables.check_freshness(raw_dfs, options.run_time).join(
            raw_tables.smoke_test(raw_dfs), "table_name"
        )
    )
    _write_or_show(results, options)
    _fail_unless(
        results, "passed AND status <> 'error'", "some raw tables are stale or unsound"
    )


def _reconcile(spark: SparkSession, options: argparse.Namespace) -> None:
    """Count the rows in each layer and warn about mismatches between fact and staging tables."""
    warehouse = _warehouse(spark, options)
    if options.by_month:
        _write_or_show(
            reconciliation.reconcile_months(warehouse).orderBy(
                "passed", "table_name", "month_start"
            ),
            options,
        )
        return
    counts = reconciliation.count_rows(warehouse)
    _write_or_show(reconciliation.build_row_count_report(spark, counts), options)
    log.info(
        "reconciliation: %s",
        reconciliation.run_status(reconciliation.reconcile(counts)),
    )


def _docs(spark: SparkSession, options: argparse.Namespace) -> None:
    """List the published tables and columns with their descriptions."""
    warehouse = _warehouse(spark, options)
    _write_or_show(
        warehouse.data_dictionary([name for name in LAYOUT if warehouse.has(name)]),
        options,
    )


def _audit(spark: SparkSession, options: argparse.Namespace) -> None:
    """Audit the landed CSV files before a load."""
    _write_or_show(
        audit_folder(spark, Landing.under(options.landing).transactions), options
    )


def _fetch_plan(spark: SparkSession, options: argparse.Namespace) -> None:
    """List the requests needed to bring the price and exchange-rate feeds up to date."""
    input_dfs = map(
        _warehouse(spark, options).read, ("security_list", "raw_prices", "raw_rates")
    )
    _write_or_show(build_feed_windows(*input_dfs, options.run_time.date()), options)


def _profile(spark: SparkSession, options: argparse.Namespace) -> None:
    """Profile null counts, distinct counts and skew for every column of the selected tables."""
    warehouse = _warehouse(spark, options)
    _write_or_show(
        raw_tables.profile_columns(
            {name: warehouse.read(name) for name in options.table or RAW_TABLES}
        ),
        options,
    )


def _sql(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a SQL statement on the warehouse's tables."""
    _write_or_show(_warehouse(spark, options).sql(options.statement), options)


def _report(spark: SparkSession, options: argparse.Namespace) -> None:
    """Compute a report from the warehouse."""
    _write_or_show(
        dashboards.report(_warehouse(spark, options), options.report, options.run_time),
        options,
    )


def _dashboards(spark: SparkSession, options: argparse.Namespace) -> None:
    """Publish the dashboard report tables."""
    names = options.dashboard or list(dashboards.DASHBOARDS)
    _write_or_show(
        dashboards.refresh(_warehouse(spark, options), options.run_time, names), options
    )


def _usage_review(spark: SparkSession, options: argparse.Namespace) -> None:
    """Review the exported usage logs as of the run time, store the reports, and show the review history."""
    read_table = partial(read_export, spark, options.export)
    _write_or_show(
        review_usage(
            _warehouse(spark, options),
            read_table,
            options.run_time,
            options.price,
            options.budget,
        ),
        options,
    )


def _train(spark: SparkSession, options: argparse.Namespace) -> None:
    """Train and save a fraud model, then score the holdout transactions."""
    transactions = _warehouse(spark, options).read("stg_transactions")
    with temporary(spark, "examples") as scratch:
        _write_or_show(
            fraud_model.train_and_score(
                transactions, options.until, options.save_as, scratch
            ),
            options,
        )


def _forecast(spark: SparkSession, options: argparse.Namespace) -> None:
    """Forecast four weeks of daily transaction counts per category, starting from the run date."""
    counts = forecast.daily_counts(_warehouse(spark, options).read("fact_transactions"))
    with temporary(spark, "counts") as scratch:
        _write_or_show(
            forecast.backtest(scratch.store(counts), options.run_time.date()), options
        )


def _query(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a query on an export, without a warehouse."""
    _write_or_show(QUERIES[options.query](spark, options.export), options)


def _stream(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a streaming job that updates a table as files land in a directory."""
    job_cls = STREAMS[options.stream]
    job_kwargs = {}
    if job_cls is tables.EuroRevenue:
        job_kwargs["rates"] = _require_option(options, "rates")
    elif job_cls is tables.FraudScores:
        job_kwargs["model"] = _require_option(options, "model")
    job = job_cls(spark, options.watch, options.state, **job_kwargs)
    if options.every is None:
        job.drain()
    else:
        job.start(timedelta(seconds=options.every))
        spark.streams.awaitAnyTermination()


def _build_parser() -> argparse.ArgumentParser:
    now = datetime.now(timezone.utc).replace(tzinfo=None, microsecond=0)
    argument_specs = {
        "--conf": {
            "action": "append",
            "type": _setting,
            "default": [],
            "help": "a Spark setting, as NAME=VALUE",
        },
        "--warehouse": {"required": True, "help": "root folder of the warehouse"},
        "--prefix": {
            "default": "finmart",
            "help": "start of the warehouse's namespace names",
        },
        "--export": {
            "required": True,
            "help": "folder with one <table>.parquet per input table",
        },
        "--landing": {
            "required": True,
            "help": "folder with transactions/, price_payloads.* and fx_payloads.*",
        },
        "--payload-format": {
            "choices": ["parquet", "json", "responses"],
            "default": "parquet",
        },
        "--append": {
            "action": "store_true",
            "help": "add the CSV files to earlier loads instead of replacing those",
        },
        "--fact": {"action": "append", "choices": FACTS, "help": "default: all"},
        "--table": {
            "action": "append",
            "choices": LAYOUT,
            "metavar": "NAME",
            "help": "default: the raw tables",
        },
        "--by-month": {
            "action": "store_true",
            "help": "compare rows and amounts month by month",
        },
        "--feed": {"action": "append", "choices": FEED_TABLES, "help": "default: all"},
        "--seeds": {
            "default": STARTER_SEEDS,
            "help": "folder with currency_codes.csv and security_list.csv",
        },
        "--run-time": {
            "type": datetime.fromisoformat,
            "default": now,
            "help": "without a zone; default: now, UTC",
        },
        "--full-refresh": {
            "action": "store_true",
            "help": "rebuild the facts instead of merging into them",
        },
        "--calendar-start": {"type": date.fromisoformat, "help": "kept for later runs"},
        "--calendar-end": {
            "type": date.fromisoformat,
            "help": "excluded; kept for later runs",
        },
        "--multiline": {
            "action": "store_true",
            "help": "quoted CSV fields may hold line breaks",
        },
        "--price-files": {
            "required": True,
            "help": "folder of price responses with their manifest.csv",
        },
        "--rate-files": {
            "required": True,
            "help": "folder of exchange-rate responses with their manifest.csv",
        },
        "--store-failures": {
            "action": "store_true",
            "help": "keep the failing rows and values",
        },
        "--of": {
            "metavar": "TABLE[.COLUMN[.CHECK]]",
            "help": "such as fact_daily_prices.close_price.not_null",
        },
        "--dashboard": {
            "action": "append",
            "choices": dashboards.DASHBOARDS,
            "help": "default: all",
        },
        "--price": {
            "type": Decimal,
            "default": usage.CREDIT_PRICE,
            "help": "dollars per credit",
        },
        "--budget": {"type": Decimal, "default": usage.BUDGET, "help": "dollars"},
        "--suite": {
            "action": "append",
            "choices": ["staging", "marts"],
            "help": "default: both",
        },
        "--output": {
            "help": f"new folder for the result as Parquet; default: show {MAX_DISPLAY_ROWS} rows"
        },
        "--watch": {
            "required": True,
            "help": "folder in which the stream's files land",
        },
        "--state": {
            "required": True,
            "help": "folder for the stream's table and checkpoint",
        },
        "--rates": {"help": "folder of fact_exchange_rates, for euro-revenue"},
        "--model": {"help": "folder of a trained fraud model, for fraud-scores"},
        "--save-as": {"required": True, "help": "new folder for the model"},
        "--until": {
            "required": True,
            "type": datetime.fromisoformat,
            "help": "hold out transactions from then on",
        },
        "--every": {
            "type": float,
            "help": "seconds between batches; default: take what is waiting and stop",
        },
        "report": {
            "choices": dashboards.REPORTS,
            "metavar": "NAME",
            "help": "one of: %(choices)s",
        },
        "query": {"choices": QUERIES, "metavar": "NAME", "help": "one of: %(choices)s"},
        "stream": {"choices": STREAMS},
        "statement": {"help": "Spark SQL in which tables go by their plain names"},
    }
    warehouse_flags = ("--warehouse", "--prefix")
    landing_flags = ("--landing", "--payload-format", "--append", "--multiline")
    calendar_flags = ("--calendar-start", "--calendar-end")
    date_flags = ("--run-time", *calendar_flags)
    build_flags = (*date_flags, "--full-refresh")
    commands = {
        "import": (_import, (*warehouse_flags, "--export")),
        "ingest": (_ingest, (*warehouse_flags, *landing_flags, "--feed", "--run-time")),
        "ingest-responses": (
            _ingest_responses,
            (
                *warehouse_flags,
                "--price-files",
                "--rate-files",
                "--run-time",
                "--output",
            ),
        ),
        "calendar": (_set_calendar, (*warehouse_flags, *calendar_flags)),
        "partition-by-day": (_partition_by_day, warehouse_flags),
        "build": (_build, (*warehouse_flags, "--seeds", *build_flags)),
        "seed": (_seed, (*warehouse_flags, "--seeds")),
        "snapshot": (_snapshot, (*warehouse_flags, "--run-time")),
        "marts": (_marts, (*warehouse_flags, "--fact", *build_flags)),
        "catch-up": (_catch_up, (*warehouse_flags, "--fact", *date_flags)),
        "daily": (
            _daily,
            (*warehouse_flags, *landing_flags, "--seeds", *build_flags, "--output"),
        ),
        "check": (
            _check,
            (*warehouse_flags, "--suite", "--store-failures", "--run-time", "--output"),
        ),
        "failures": (_failures, (*warehouse_flags, "--of", "--output")),
        "sources": (_sources, (*warehouse_flags, "--run-time", "--output")),
        "reconcile": (_reconcile, (*warehouse_flags, "--by-month", "--output")),
        "profile": (_profile, (*warehouse_flags, "--table", "--output")),
        "docs": (_docs, (*warehouse_flags, "--output")),
        "audit": (_audit, ("--landing", "--output")),
        "fetch-plan": (_fetch_plan, (*warehouse_flags, "--run-time", "--output")),
        "sql": (_sql, ("statement", *warehouse_flags, "--output")),
        "report": (_report, ("report", *warehouse_flags, "--run-time", "--output")),
        "dashboards": (
            _dashboards,
            (*warehouse_flags, "--dashboard", "--run-time", "--output"),
        ),
        "usage-review": (
            _usage_review,
            (
                *warehouse_flags,
                "--export",
                "--run-time",
                "--price",
                "--budget",
                "--output",
            ),
        ),
        "train": (_train, (*warehouse_flags, "--until", "--save-as", "--output")),
        "forecast": (_forecast, (*warehouse_flags, "--run-time", "--output")),
        "query": (_query, ("query", "--export", "--output")),
        "stream": (
            _stream,
            ("stream", "--watch", "--state", "--rates", "--model", "--every"),
        ),
    }
    parser = argparse.ArgumentParser(prog="finmart")
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, (handler, flags) in commands.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for flag in (*flags, "--conf"):
            subparser.add_argument(flag, **argument_specs[flag])
    return parser


def _setting(text: str) -> tuple[str, str]:
    name, value = text.split("=", 1)
    return name, value


def _warehouse(spark: SparkSession, options: argparse.Namespace) -> Warehouse:
    return Warehouse(spark, options.warehouse, options.prefix).reopen()


def _open_warehouse_with_calendar(
    spark: SparkSession, options: argparse.Namespace
) -> Warehouse:
    """Open and recover the warehouse, then apply any given calendar bounds. Omitted bounds are unchanged."""
    warehouse = _warehouse(spark, options).recover()
    stored_calendar = load_calendar(warehouse)
    set_calendar(
        warehouse,
        Calendar(
            options.calendar_start or stored_calendar.start,
            options.calendar_end or stored_calendar.end,
        ),
    )
    return warehouse


def _build_landing(options: argparse.Namespace) -> Landing:
    csv_options = {"only_new_files": options.append, "multiline": options.multiline}
    return Landing.under(options.landing, options.payload_format, **csv_options)


def _require_option(options: argparse.Namespace, name: str) -> str:
    if not (value := getattr(options, name)):
        raise SystemExit(f"this stream needs --{name}")
    return value


def _write_or_show(df: DataFrame, options: argparse.Namespace) -> None:
    if options.output:
        df.write.parquet(options.output)
    else:
        df.show(MAX_DISPLAY_ROWS, truncate=False)


def _fail_unless(results: DataFrame, condition: str, message: str) -> None:
    if not results.filter(f"NOT ({condition})").isEmpty():
        raise ChecksFailed(message)
