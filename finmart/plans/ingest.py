"""Ingest the transaction, market price and exchange rate feeds into their raw tables."""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from finmart.functions.dates import timestamp_ntz_literal
from finmart.operators.frames import cached, create_empty_df
from finmart.operators.ranking import latest_per_key
from finmart.plans.kept_staging import enable_persisted_staging
from finmart.schemas import INPUT_TABLES, LOADED_AT
from finmart.session import try_run_concurrently
from finmart.sources import payloads
from finmart.sources.landing import read_feed
from finmart.storage.merging import merge_into, upsert_into
from finmart.storage.scratch import temporary
from finmart.storage.table import Table
from finmart.warehouse import Warehouse

log = logging.getLogger(__name__)

FEED_TABLES = {
    "transactions": "raw_transactions",
    "market_prices": "raw_prices",
    "exchange_rates": "raw_rates",
}


@dataclass(frozen=True)
class Landing:
    """Landing zone paths for the feeds: a folder of CSV files and two payload tables.

    The CSV files are a full extract and overwrite the raw table, unless ``only_new_files`` is set.
    With ``multiline``, quoted fields may contain line breaks.
    """

    transactions: str
    price_payloads: str
    fx_payloads: str
    only_new_files: bool = False
    multiline: bool = False

    @classmethod
    def under(
        cls, folder: str, payload_format: str = "parquet", **csv_options: bool
    ) -> "Landing":
        """Return the default layout, with all feeds under one folder."""
        payload_paths = (
            f"{folder}/{name}.{payload_format}"
            for name in ("price_payloads", "fx_payloads")
        )
        return cls(f"{folder}/transactions", *payload_paths, **csv_options)


@dataclass(frozen=True)
class LoadReport:
    """Load metrics for one feed. A unit is a file for transactions and a payload for the other feeds."""

    units_succeeded: int
    units_failed: int
    rows_loaded: int


class LoadFailed(RuntimeError):
    """Raised when one or more feeds fail to load. ``reports`` holds the results of the successful feeds."""

    def __init__(
        self, errors: Mapping[str, BaseException], reports: Mapping[str, LoadReport]
    ):
        super().__init__(f"could not load {', '.join(errors)}")
        self.errors = errors
        self.reports = reports


def load_transactions(
    table: Table,
    folder: str,
    run_time: datetime,
    *,
    append: bool = False,
    multiline: bool = False,
) -> LoadReport:
    """Overwrite the raw transactions with the records of all CSV files selected from a landing folder.

    With ``append``, the records are appended instead; use this when the folder contains only new files.
    If there are no files or records, the table is left unchanged, or created empty if it does not exist.
    """
    with temporary(table.spark, "headers") as scratch:
        feed = read_feed(table.spark, folder, scratch, multiline=multiline)
        if feed.records.isEmpty():
            log.warning("no transactions have landed in %s", folder)
            if not table.recover():
                table.overwrite(
                    create_empty_df(table.spark, INPUT_TABLES["raw_transactions"])
                )
            return _log_load_report(table, LoadReport(feed.count, 0, 0))
        rows = _to_raw_rows(feed.records, "raw_transactions", run_time)
        rows_written = (
            table.append(_exclude_already_loaded(rows, table, run_time))
            if append
            else table.overwrite(rows)
        )
    return _log_load_report(table, LoadReport(feed.count, 0, rows_written))


def load_market_prices(
    table: Table,
    quarantine_table: Table,
    path: str,
    run_time: datetime,
    ledger: Table | None = None,
) -> LoadReport:
    """Upsert price bars from the payloads at ``path``, keeping the most recently fetched per ticker and date."""
    keys = ["ticker", "date"]
    raw_payloads = payloads.read_payloads(table.spark, path, "price_payloads")
    with cached(payloads.parse_price_payloads(raw_payloads)) as parsed:
        payload_counts = payloads.quarantine(parsed, quarantine_table)
        bars = payloads.explode_price_bars(parsed)
        latest_bars = latest_per_key(bars, keys, ["fetched_at", "payload_id", "bar_no"])
        rows_merged = upsert_into(
            table, _to_raw_rows(latest_bars, "raw_prices", run_time), keys
        )
        if ledger:
            _update_payload_ledger(ledger, "market_prices", parsed, bars, latest_bars)
    return _log_load_report(
        table, LoadReport(payload_counts.accepted, payload_counts.rejected, rows_merged)
    )


def load_exchange_rates(
    table: Table,
    quarantine_table: Table,
    path: str,
    run_time: datetime,
    ledger: Table | None = None,
) -> LoadReport:
    """Upsert rates from the payloads at ``path``, keeping the most recently fetched per currency pair and date."""
    keys = ["base_currency", "target_currency", "date"]
    raw_payloads = payloads.read_payloads(table.spark, path, "fx_payloads")
    with cached(payloads.parse_fx_payloads(raw_payloads)) as parsed:
        payload_counts = payloads.quarantine(parsed, quarantine_table)
        rates = payloads.explode_fx_rates(parsed)
        latest_rates = latest_per_key(rates, keys, ["fetched_at", "payload_id", "rate"])
        rows_merged = upsert_into(
            table, _to_raw_rows(latest_rates, "raw_rates", run_time), keys
        )
        if ledger:
            _update_payload_ledger(
                ledger, "exchange_rates", parsed, rates, latest_rates
            )
    return _log_load_report(
        table, LoadReport(payload_counts.accepted, payload_counts.rejected, rows_merged)
    )


def load_responses(
    warehouse: Warehouse, price_folder: str, rate_folder: str, run_time: datetime
) -> DataFrame:
    """Upsert price and rate responses from their folders, and return the ledger of all responses loaded this way.

    For each response, the ledger records whether it was ``accepted``, its row count and date range, and how many
    of its rows remained after deduplication within the load. Reloading a response replaces its entry.
    """
    table = warehouse.table
    ledger = warehouse.output("ledgers", "responses")
    load_market_prices(
        table("raw_prices"),
        table("rejected_price_payloads"),
        price_folder,
        run_time,
        ledger,
    )
    load_exchange_rates(
        table("raw_rates"), table("rejected_fx_payloads"), rate_folder, run_time, ledger
    )
    return ledger.read()


def load_feeds(
    warehouse: Warehouse,
    landing: Landing,
    run_time: datetime,
    feeds: Sequence[str] = tuple(FEED_TABLES),
) -> dict[str, LoadReport]:
    """Load the feeds concurrently with the same run time, and return a report for each.

    A failing feed does not block the others; ``LoadFailed`` is raised once all have finished. Rejected
    payloads do not fail the load: they are quarantined in the warehouse's ``rejected_*`` tables. Once
    transactions have been appended, later builds stage them incrementally.
    """
    if landing.only_new_files and "transactions" in feeds:
        enable_persisted_staging(warehouse)
    table = warehouse.table
    loaders = {
        "transactions": lambda: load_transactions(
            table("raw_transactions"),
            landing.transactions,
            run_time,
            append=landing.only_new_files,
            multiline=landing.multiline,
        ),
        "market_prices": lambda: load_market_prices(
            table("raw_prices"),
            table("rejected_price_payloads"),
            landing.price_payloads,
            run_time,
        ),
        "exchange_rates": lambda: load_exchange_rates(
            table("raw_rates"),
            table("rejected_fx_payloads"),
            landing.fx_payloads,
            run_time,
        ),
    }
    futures = try_run_concurrently(
        warehouse.spark, {feed: loaders[feed] for feed in feeds}
    )
    errors = {
        feed: future.exception()
        for feed, future in futures.items()
        if future.exception()
    }
    reports = {
        feed: future.result() for feed, future in futures.items() if feed not in errors
    }
    for feed, error in errors.items():
        log.error("the %s feed failed", feed, exc_info=error)
    if errors:
        raise LoadFailed(errors, reports) from next(iter(errors.values()))
    return reports


def _update_payload_ledger(
    ledger: Table, feed: str, parsed: DataFrame, rows: DataFrame, latest_rows: DataFrame
) -> None:
    payload_stats = rows.groupBy("payload_id").agg(
        F.expr("count(*) AS row_count"),
        F.expr("min(`date`) AS first_date"),
        F.expr("max(`date`) AS last_date"),
    )
    with_stats = parsed.join(payload_stats, "payload_id", "left").join(
        latest_rows.groupBy("payload_id").count(), "payload_id", "left"
    )
    entries = with_stats.selectExpr(
        f"'{feed}' AS feed",
        "payload_id",
        "rejection IS NULL AS accepted",
        "coalesce(row_count, 0) AS row_count",
        "first_date",
        "last_date",
        "coalesce(count, 0) AS merged_rows",
    )
    merge_into(ledger, entries, ["feed", "payload_id"])


def _to_raw_rows(rows: DataFrame, table_name: str, run_time: datetime) -> DataFrame:
    """Set ``LOADED_AT`` to the run time on all rows, including updates, so incremental facts pick up corrections."""
    return rows.withColumn(LOADED_AT, timestamp_ntz_literal(run_time)).select(
        *INPUT_TABLES[table_name]
    )


def _exclude_already_loaded(
    rows: DataFrame, table: Table, run_time: datetime
) -> DataFrame:
    """Exclude rows appended by an earlier attempt of the same run. Duplicate rows are matched one for one."""
    if not table.recover():
        return rows
    already_loaded = (
        table.read()
        .filter(F.col(LOADED_AT) == timestamp_ntz_literal(run_time))
        .select(rows.columns)
    )
    return rows if already_loaded.isEmpty() else rows.exceptAll(already_loaded)


def _log_load_report(table: Table, report: LoadReport) -> LoadReport:
    log.info("loaded %s: %s", table.path, report)
    return report
