"""Warehouse job entry points. Each runs against an export in a new scratch warehouse and returns its output."""

from collections.abc import Sequence
from dataclasses import astuple
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from finmart import defaults
from finmart.models.calendar import DEFAULT_CALENDAR, Calendar
from finmart.operators.frames import create_local_df
from finmart.plans import bootstrap, ingest
from finmart.plans.build import (
    build,
    build_marts,
    publish_staging,
    snapshot_customers,
    staged_once,
)
from finmart.plans.calendar import set_calendar
from finmart.plans.daily import RunFailed, run_daily_pipeline
from finmart.plans.usage_review import review_usage
from finmart.quality import failures, reconciliation
from finmart.quality.suites import mart_checks, staging_checks
from finmart.reports import dashboards
from finmart.sources.exports import export_path, read_export
from finmart.sources.seeds import OPTIONAL_SEEDS, SEEDS
from finmart.warehouse import DIMENSIONS, FACTS, RAW_TABLES, STAGING_VIEWS, Warehouse

WIDE_CALENDAR = Calendar(date(2018, 1, 1), date(2031, 1, 1))


def ingest_transactions(
    spark: SparkSession, data_dir: str, run_time: datetime = defaults.RUN_TIME
) -> DataFrame:
    """Fully reload the raw transaction table from the landed CSV files and return it."""
    table = Warehouse.scratch(spark).table("raw_transactions")
    with bootstrap.unpacked_landing(spark, data_dir) as landing:
        ingest.load_transactions(table, landing.transactions, run_time)
    return table.read()


def append_transactions(
    spark: SparkSession, data_dir: str, run_time: datetime = defaults.RUN_TIME
) -> DataFrame:
    """Append the landed CSV files to the existing raw transaction table and return it."""
    warehouse = Warehouse.scratch(spark)
    bootstrap.copy_raw_tables(warehouse, data_dir, ["raw_transactions"])
    table = warehouse.table("raw_transactions")
    with bootstrap.unpacked_landing(spark, data_dir) as landing:
        ingest.load_transactions(table, landing.transactions, run_time, append=True)
    return table.read()


def ingest_market_prices(
    spark: SparkSession, data_dir: str, run_time: datetime = defaults.RUN_TIME
) -> DataFrame:
    """Upsert the landed price payloads into the raw price table and return it."""
    warehouse = Warehouse.scratch(spark)
    bootstrap.copy_raw_tables(warehouse, data_dir, ["raw_prices"])
    table = warehouse.table("raw_prices")
    rejects_table = warehouse.table("rejected_price_payloads")
    ingest.load_market_prices(
        table, rejects_table, export_path(data_dir, "price_payloads"), run_time
    )
    return table.read()


def ingest_exchange_rates(
    spark: SparkSession, data_dir: str, run_time: datetime = defaults.RUN_TIME
) -> DataFrame:
    """Upsert the landed exchange-rate payloads into the raw rate table and return it."""
    warehouse = Warehouse.scratch(spark)
    bootstrap.copy_raw_tables(warehouse, data_dir, ["raw_rates"])
    table = warehouse.table("raw_rates")
    rejects_table = warehouse.table("rejected_fx_payloads")
    ingest.load_exchange_rates(
        table, rejects_table, export_path(data_dir, "fx_payloads"), run_time
    )
    return table.read()


def ingest_all_feeds(
    spark: SparkSession, data_dir: str, run_time: datetime = defaults.RUN_TIME
) -> DataFrame:
    """Ingest all three feeds in one job and return each feed's load metrics and resulting table row count."""
    warehouse = Warehouse.scratch(spark)
    bootstrap.copy_raw_tables(warehouse, data_dir, ["raw_prices", "raw_rates"])
    with bootstrap.unpacked_landing(spark, data_dir) as landing:
        reports = ingest.load_feeds(warehouse, landing, run_time)
    row_counts = reconciliation.count_rows(warehouse, RAW_TABLES)
    rows = [
        (feed, *astuple(report), row_counts[ingest.FEED_TABLES[feed]])
        for feed, report in reports.items()
    ]
    metric_columns = dict.fromkeys(
        ("units_succeeded", "units_failed", "rows_loaded", "table_rows"), "bigint"
    )
    return create_local_df(spark, rows, {"feed": "string", **metric_columns})


def build_star(
    spark: SparkSession, data_dir: str, run_time: datetime = defaults.RUN_TIME
) -> DataFrame:
    """Run an initial build from the raw tables and return row counts and measure totals per published table."""
    warehouse = Warehouse.scratch(spark)
    bootstrap.attach_tables(warehouse, data_dir, RAW_TABLES)
    with bootstrap.unpacked_seeds(spark, data_dir) as seeds:
        build(warehouse, seeds, run_time)
    return reconciliation.compute_control_totals(warehouse)


def daily_run(
    spark: SparkSession, data_dir: str, run_time: datetime = defaults.RUN_TIME
) -> DataFrame:
    """Perform an initial daily run and return each table's row count, failed checks and reconciliation status."""
    warehouse = Warehouse.scratch(spark)
    bootstrap.copy_raw_tables(warehouse, data_dir, ["raw_prices", "raw_rates"])
    with bootstrap.unpacked_landing(
        spark, data_dir
    ) as landing, bootstrap.unpacked_seeds(spark, data_dir) as seeds:
        try:
            return run_daily_pipeline(warehouse, landing, seeds, run_time).summary
        except RunFailed as error:
            if error.report.checks is None:
                raise
            return error.report.summary


def calendar_extension(
    spark: SparkSession,
    data_dir: str,
    calendar: Calendar = WIDE_CALENDAR,
    run_time: datetime = defaults.RUN_TIME,
) -> DataFrame:
    """Build, extend the calendar and rebuild, then return the date dimension with daily row counts per fact table."""
    warehouse = Warehouse.scratch(spark)
    bootstrap.attach_tables(warehouse, data_dir, RAW_TABLES)
    with bootstrap.unpacked_seeds(spark, data_dir) as seeds:
        build(warehouse, seeds, run_time)
        set_calendar(warehouse, calendar)
        build(warehouse, seeds, run_time)
    return reconciliation.count_rows_per_day(warehouse)


def dashboard_refresh(
    spark: SparkSession,
    data_dir: str,
    calendar: Calendar = WIDE_CALENDAR,
    run_time: datetime = defaults.RUN_TIME,
) -> DataFrame:
    """Publish all dashboard reports from the stored marts and return each report's row count and totals."""
    warehouse = _build_scratch_warehouse(
        spark, data_dir, run_time.date(), FACTS, calendar
    )
    bootstrap.attach_tables(warehouse, data_dir, OPTIONAL_SEEDS)
    return dashboards.refresh(warehouse, run_time)


def store_check_failures(
    spark: SparkSession, data_dir: str, run_time: datetime = defaults.RUN_TIME
) -> DataFrame:
    """Build a warehouse, store the rows and values that fail data quality checks, and return the failure index."""
    warehouse = _build_scratch_warehouse(
        spark, data_dir, run_time.date(), FACTS, snapshot_at=run_time
    )
    failures.store_failures(
        warehouse, [*staging_checks(), *mart_checks(run_time.date())]
    )
    return failures.build_failure_index(warehouse)


def usage_review(
    spark: SparkSession,
    data_dir: str,
    times: Sequence[datetime] = defaults.REVIEW_TIMES,
) -> DataFrame:
    """Run a cost review at each time and return the history of credits, cost and slowest query per compute pool."""
    warehouse = Warehouse.scratch(spark)
    return [
        review_usage(warehouse, partial(read_export, spark, data_dir), as_of)
        for as_of in times
    ][-1]


def row_count_census(
    spark: SparkSession, data_dir: str, as_of: date = defaults.AS_OF
) -> DataFrame:
    """Return row counts for all raw, staging and mart tables after a build that omits the last fact table."""
    warehouse = _build_scratch_warehouse(spark, data_dir, as_of, FACTS[:-1])
    return reconciliation.build_row_count_report(
        spark, reconciliation.count_rows(warehouse)
    )


def reconcile_counts(
    spark: SparkSession, data_dir: str, as_of: date = defaults.AS_OF
) -> DataFrame:
    """Compare row counts between each fact table and its staging view, and report the resulting run status."""
    counts = reconciliation.count_rows(
        _build_scratch_warehouse(spark, data_dir, as_of, FACTS),
        (*STAGING_VIEWS, *FACTS),
    )
    return reconciliation.build_reconciliation_report(
        spark, reconciliation.reconcile(counts)
    )


def reconcile_amounts(
    spark: SparkSession, data_dir: str, as_of: date = defaults.AS_OF
) -> DataFrame:
    """Compare monthly row counts and measure totals between each fact table and its staging view."""
    return reconciliation.reconcile_months(
        _build_scratch_warehouse(spark, data_dir, as_of, FACTS)
    )


def persist_docs(
    spark: SparkSession, data_dir: str, as_of: date = defaults.AS_OF
) -> DataFrame:
    """Build the marts and return their data dictionary, read from the catalog comments."""
    return _build_scratch_warehouse(spark, data_dir, as_of, FACTS).data_dictionary(
        (*DIMENSIONS, *FACTS)
    )


def _build_scratch_warehouse(
    spark: SparkSession,
    data_dir: str,
    as_of: date,
    facts: tuple[str, ...],
    calendar: Calendar = DEFAULT_CALENDAR,
    snapshot_at: datetime | None = None,
) -> Warehouse:
    """Build a scratch warehouse: raw tables, staging, the given facts, their dimensions and an optional snapshot."""
    warehouse = Warehouse.scratch(spark)
    bootstrap.attach_tables(warehouse, data_dir, (*RAW_TABLES, *SEEDS))
    set_calendar(warehouse, calendar)
    publish_staging(warehouse)
    with staged_once(spark, warehouse.read) as read_table:
        build_marts(warehouse, read_table, as_of, facts)
        if snapshot_at:
            snapshot_customers(warehouse, read_table("stg_transactions"), snapshot_at)
    return warehouse
