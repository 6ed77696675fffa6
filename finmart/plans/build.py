"""Build the star schema from the raw tables."""

import logging
from collections.abc import Callable, Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager
from dataclasses import dataclass
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from finmart.models import dimensions, facts
from finmart.models.calendar import dim_dates
from finmart.models.customers import CUSTOMER_HISTORY, customer_extract, latest_profiles
from finmart.models.staging import MODELS, TRANSACTIONS
from finmart.operators.frames import cached, materialize_locally
from finmart.operators.series import DailySeries
from finmart.plans.calendar import load_calendar
from finmart.plans.kept_staging import refresh_persisted_staging, is_staging_persisted
from finmart.quality.checks import report_failures, run_checks
from finmart.quality.suites import (
    FOREIGN_KEYS,
    PRIMARY_KEYS,
    mart_checks,
    staging_checks,
)
from finmart.schemas import LOADED_AT, SOURCE_LOADED_AT
from finmart.session import run_concurrently
from finmart.sources.seeds import OPTIONAL_SEEDS, SEEDS, read_seed
from finmart.storage import files
from finmart.storage.merging import (
    get_high_water_mark,
    merge_extract,
    merge_into,
    filter_newer_than,
    read_series_context,
)
from finmart.storage.scratch import temporary
from finmart.warehouse import DIMENSIONS, FACTS, STAGING_VIEWS, Warehouse

log = logging.getLogger(__name__)

# Reads a raw table, seed or staging model by name: ``Warehouse.read`` or ``Star.read``.
Reader = Callable[[str], DataFrame]


@dataclass(frozen=True)
class FactSpec:
    """A fact table's staging model, and the function that builds it from staged rows and dimension lookups."""

    staging: str
    model: Callable[..., DataFrame]
    lookups: tuple[str, ...]
    series: DailySeries | None = None


FACT_SPECS = {
    "fact_transactions": FactSpec(
        "stg_transactions", facts.fact_transactions, ("dim_dates", "dim_currencies")
    ),
    "fact_daily_prices": FactSpec(
        "stg_market_prices",
        facts.fact_daily_prices,
        ("dim_dates", "dim_securities", "dim_currencies"),
        facts.PRICE_SERIES,
    ),
    "fact_exchange_rates": FactSpec(
        "stg_exchange_rates",
        facts.fact_exchange_rates,
        ("dim_dates", "dim_currencies"),
        facts.RATE_SERIES,
    ),
}


def build(
    warehouse: Warehouse,
    seed_folder: str,
    run_time: datetime,
    *,
    full_refresh: bool = False,
) -> DataFrame:
    """Publish seeds, staging, customer history, dimensions and facts in order, then run data quality checks.

    Returns the result of every check. Failed checks are logged and do not trigger a rollback. The build is
    idempotent: rerunning or restarting it with the same run time gives the same tables. ``full_refresh`` rebuilds
    the facts from scratch; the customer history is never rebuilt, since the raw tables no longer contain it.
    """
    warehouse.recover()
    load_seeds(warehouse, seed_folder)
    publish_staging(warehouse)
    with open_staging_reader(warehouse) as read:
        snapshot_customers(warehouse, read("stg_transactions"), run_time)
        build_marts(warehouse, read, run_time.date(), full_refresh=full_refresh)
        results = materialize_locally(
            run_checks(
                warehouse.spark,
                read,
                [*staging_checks(), *mart_checks(run_time.date())],
            )
        )
    report_failures(results)
    return results


def load_seeds(warehouse: Warehouse, folder: str, names: Sequence[str] = SEEDS) -> None:
    """Overwrite each seed table from ``<name>.csv`` in ``folder``, including optional seeds whose file exists."""

    def load_seed(name: str) -> int:
        return warehouse.table(name).overwrite(
            read_seed(warehouse.spark, f"{folder}/{name}.csv", name)
        )

    optional_seeds = [
        name
        for name in OPTIONAL_SEEDS
        if files.exists(warehouse.spark, f"{folder}/{name}.csv")
    ]
    run_concurrently(
        warehouse.spark,
        {name: partial(load_seed, name) for name in (*names, *optional_seeds)},
    )


def publish_staging(warehouse: Warehouse) -> None:
    """Publish the staging views over the raw tables."""
    for name in STAGING_VIEWS:
        warehouse.publish_view(name)


@contextmanager
def staged_once(
    spark: SparkSession, read: Reader, names: Sequence[str] = FACTS
) -> Iterator[Reader]:
    """Wrap ``read`` so that transactions are deduplicated once for all models, if a named fact needs them.

    Only the top-ranked versions of duplicated transactions are materialized. The other rows are read from the raw
    table, which must not change while the context is open.
    """
    if "fact_transactions" not in names:
        yield read
        return
    with temporary(spark, "staged") as scratch:
        with _open_cached_reader(
            read, TRANSACTIONS.stage(read(TRANSACTIONS.source), keep=scratch.store)
        ) as cached_reader:
            yield cached_reader


def open_staging_reader(
    warehouse: Warehouse, names: Sequence[str] = FACTS
) -> AbstractContextManager[Reader]:
    """Like ``staged_once``, but for a warehouse. If staging is persisted, only new transactions are staged."""
    if "fact_transactions" in names and is_staging_persisted(warehouse):
        return _open_cached_reader(warehouse.read, refresh_persisted_staging(warehouse))
    return staged_once(warehouse.spark, warehouse.read, names)


@contextmanager
def _open_cached_reader(read: Reader, staged: DataFrame) -> Iterator[Reader]:
    # Spark reuses this cached plan for both the customer history and the customer dimension.
    with cached(latest_profiles(staged)):
        yield lambda name: staged if name == "stg_transactions" else read(name)


def snapshot_customers(
    warehouse: Warehouse, staged_transactions: DataFrame, run_time: datetime
) -> int:
    """Merge a full extract into the customer history; return the number of versions opened or closed."""
    extract = customer_extract(staged_transactions)
    return merge_extract(
        warehouse.table("snap_customers"), CUSTOMER_HISTORY, extract, run_time
    )


def build_marts(
    warehouse: Warehouse,
    read: Reader,
    as_of: date,
    names: Sequence[str] = FACTS,
    *,
    full_refresh: bool = False,
) -> dict[str, int]:
    """Rebuild the dimensions of the named facts, then update those facts; return the merged row counts."""
    required_dimensions = {
        dimension for name in names for dimension in FOREIGN_KEYS[name].values()
    }
    rebuild_dimensions(warehouse, read, as_of, sorted(required_dimensions))
    jobs = {
        name: partial(merge_fact, warehouse, read, name, full_refresh=full_refresh)
        for name in names
    }
    return run_concurrently(warehouse.spark, jobs)


def rebuild_dimensions(
    warehouse: Warehouse, read: Reader, as_of: date, names: Sequence[str] = DIMENSIONS
) -> None:
    """Overwrite the named dimension tables concurrently. The date dimension uses the warehouse's stored calendar."""
    calendar = load_calendar(warehouse)
    models = {
        "dim_dates": lambda: dim_dates(warehouse.spark, calendar),
        "dim_currencies": lambda: dimensions.dim_currencies(read("currency_codes")),
        "dim_customers": lambda: dimensions.dim_customers(
            read("stg_transactions"), as_of
        ),
        "dim_merchants": lambda: dimensions.dim_merchants(read("stg_transactions")),
        "dim_securities": lambda: dimensions.dim_securities(
            read("stg_market_prices"), read("security_list")
        ),
    }

    def rebuild_dimension(name: str) -> int:
        return warehouse.table(name).overwrite(models[name]())

    run_concurrently(
        warehouse.spark, {name: partial(rebuild_dimension, name) for name in names}
    )


def merge_fact(
    warehouse: Warehouse, read: Reader, name: str, *, full_refresh: bool = False
) -> int:
    """Merge staged rows newer than a fact table's high-water mark; return the number of rows written.

    A missing or empty table gets a full load. In a time series, the row following a late or revised row is
    also rewritten, since its change is calculated from that row.
    """
    spec = FACT_SPECS[name]
    high_water_mark = (
        None
        if full_refresh
        else get_high_water_mark(warehouse.table(name), SOURCE_LOADED_AT)
    )
    rows = filter_newer_than(read(spec.staging), SOURCE_LOADED_AT, high_water_mark)
    # After a reload every transaction is new, so they are re-read from ``staged_once`` rather than cached.
    return _merge_staged(
        warehouse, name, spec, rows, high_water_mark, cache=spec.series is not None
    )


def load_fact_incrementally(
    warehouse: Warehouse,
    read: Reader,
    name: str,
    as_of: date,
    *,
    spec: FactSpec | None = None,
) -> int:
    """Rebuild a fact table's dimensions, then merge newly loaded raw rows; return the number of rows written.

    Later loads always take precedence, so the high-water mark filter is pushed down to the scan instead of being
    applied after deduplication. ``spec`` overrides the fact's entry in ``FACT_SPECS``.
    """
    spec = spec or FACT_SPECS[name]
    model = MODELS[spec.staging]
    rebuild_dimensions(warehouse, read, as_of, sorted({*FOREIGN_KEYS[name].values()}))
    high_water_mark = get_high_water_mark(warehouse.table(name), SOURCE_LOADED_AT)
    rows = (
        read(spec.staging)
        if high_water_mark is None
        else model.stage(
            filter_newer_than(read(model.source), LOADED_AT, high_water_mark)
        )
    )
    return _merge_staged(warehouse, name, spec, rows, high_water_mark, cache=True)


def _merge_staged(
    warehouse: Warehouse,
    name: str,
    spec: FactSpec,
    rows: DataFrame,
    high_water_mark: datetime | None,
    cache: bool,
) -> int:
    table = warehouse.table(name)
    if series := spec.series:
        rows = (
            series.resolve(rows)
            if high_water_mark is None
            else series.splice(read_series_context(table, series, rows), rows)
        )
    elif high_water_mark is None:
        # Repartition first: rows are much smaller before the model adds their hashed keys.
        rows = table.gather(rows)
    delta = spec.model(rows, *map(warehouse.read, spec.lookups))
    # A series' natural key includes its date, so the merge can find the affected partitions without a table scan.
    merge_keys = [*series.keys, series.date] if series else [PRIMARY_KEYS[name]]
    if high_water_mark is None:
        rows_written = table.overwrite(delta, gathered=not series)
    else:
        rows_written = merge_into(table, delta, merge_keys, cache=cache)
    log.info(
        "%s: %d rows %s",
        name,
        rows_written,
        "loaded" if high_water_mark is None else f"merged after {high_water_mark}",
    )
    return rows_written
