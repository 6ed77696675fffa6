"""Queries that build each model from an export in a new scratch warehouse and read it back."""

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from finmart import defaults
from finmart.models import customers, staging
from finmart.models.star import StarSchema
from finmart.plans import bootstrap, build
from finmart.sources.exports import read_export, split_by_load_time
from finmart.warehouse import Warehouse


def stg_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the card transaction staging view: cleaned, typed and deduplicated to the latest version."""
    return _view(spark, data_dir, "stg_transactions")


def stg_market_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the price bar staging view: cleaned and typed, but not deduplicated."""
    return _view(spark, data_dir, "stg_market_prices")


def stg_exchange_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exchange-rate staging view: cleaned and typed, but not deduplicated."""
    return _view(spark, data_dir, "stg_exchange_rates")


def dim_currencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the currency seed file into its seed table and build the currency dimension."""
    warehouse = Warehouse.scratch(spark)
    seed_names = ["currency_codes"]
    with bootstrap.unpacked_seeds(spark, data_dir, seed_names) as seed_dir:
        build.load_seeds(warehouse, seed_dir, seed_names)
    build.rebuild_dimensions(
        warehouse, warehouse.read, defaults.AS_OF, ["dim_currencies"]
    )
    return warehouse.read("dim_currencies")


def dim_customers(
    spark: SparkSession, data_dir: str, as_of: date = defaults.AS_OF
) -> DataFrame:
    """Build the customer dimension: the latest profile per card, with the cardholder's age group at ``as_of``."""
    return _dimension(spark, data_dir, "dim_customers", as_of)


def dim_merchants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the merchant dimension: each merchant with its most frequent category and location."""
    return _dimension(spark, data_dir, "dim_merchants")


def dim_securities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the security dimension: each ticker in the price feed with its name, sector, exchange and currency."""
    return _dimension(spark, data_dir, "dim_securities")


def fact_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full refresh of the transaction fact table after building its dimensions."""
    return _fact(spark, data_dir, "fact_transactions")


def fact_daily_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full refresh of the price fact table, with daily returns, after building its dimensions."""
    return _fact(spark, data_dir, "fact_daily_prices")


def fact_exchange_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full refresh of the exchange-rate fact table, with daily changes, after building its dimensions."""
    return _fact(spark, data_dir, "fact_exchange_rates")


def fact_transactions_incremental(
    spark: SparkSession,
    data_dir: str,
    cutoffs: Sequence[datetime] = defaults.BACKFILL_CUTOFFS,
) -> DataFrame:
    """Backfill the transaction fact table by merging new, late-arriving and corrected rows up to each cutoff."""
    return _fact(spark, data_dir, "fact_transactions", cutoffs)


def fact_daily_prices_incremental(
    spark: SparkSession,
    data_dir: str,
    cutoffs: Sequence[datetime] = defaults.BACKFILL_CUTOFFS,
) -> DataFrame:
    """Backfill the price fact table incrementally, recomputing returns affected by late or revised bars."""
    return _fact(spark, data_dir, "fact_daily_prices", cutoffs)


def fact_exchange_rates_incremental(
    spark: SparkSession,
    data_dir: str,
    cutoffs: Sequence[datetime] = defaults.BACKFILL_CUTOFFS,
) -> DataFrame:
    """Backfill the exchange-rate fact table incrementally, recomputing changes affected by late or revised rates."""
    return _fact(spark, data_dir, "fact_exchange_rates", cutoffs)


def snap_customers(
    spark: SparkSession,
    data_dir: str,
    run_times: Sequence[datetime] = defaults.EXTRACT_TIMES,
) -> DataFrame:
    """Build the customer history with one snapshot per run time, using the rows loaded since the previous run."""
    warehouse = Warehouse.scratch(spark)
    raw_df = read_export(spark, data_dir, "raw_transactions")
    for run_time, extract in zip(run_times, split_by_load_time(raw_df, run_times[:-1])):
        build.snapshot_customers(
            warehouse, staging.TRANSACTIONS.stage(extract), run_time
        )
    return warehouse.read("snap_customers")


def point_in_time_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each transaction to the customer version that was valid at the transaction time."""
    star = StarSchema(spark, data_dir)
    transactions = star.transactions("trans_num", "card_number", "transaction_at")
    return customers.point_in_time_lookup(transactions, star.snap_customers)


def _view(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    warehouse = Warehouse.scratch(spark)
    bootstrap.attach_tables(warehouse, data_dir, [staging.MODELS[name].source])
    warehouse.publish_view(name)
    return warehouse.read(name)


def _dimension(
    spark: SparkSession, data_dir: str, name: str, as_of: date = defaults.AS_OF
) -> DataFrame:
    warehouse = Warehouse.scratch(spark)
    build.rebuild_dimensions(warehouse, StarSchema(spark, data_dir).read, as_of, [name])
    return warehouse.read(name)


def _fact(
    spark: SparkSession, data_dir: str, name: str, cutoffs: Sequence[datetime] = ()
) -> DataFrame:
    """Update a fact table and its dimensions with the rows loaded before each cutoff, then with all rows."""
    warehouse = Warehouse.scratch(spark)
    for cutoff in cutoffs:
        with build.staged_once(
            spark, StarSchema(spark, data_dir, loaded_before=cutoff).read, [name]
        ) as read:
            build.load_fact_incrementally(warehouse, read, name, defaults.AS_OF)
    with build.staged_once(spark, StarSchema(spark, data_dir).read, [name]) as read:
        build.build_marts(
            warehouse, read, defaults.AS_OF, [name], full_refresh=not cutoffs
        )
    return warehouse.read(name)
