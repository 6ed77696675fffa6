"""Queries on an export's feeds: payload parsing, delivery audits and backfill planning."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from finmart import defaults
from finmart.models.star import StarSchema
from finmart.operators.frames import union_by_name
from finmart.sources import backfill, payloads
from finmart.sources.exports import read_export
from finmart.storage.scratch import Scratch
from finmart.storage.table import Table


def ohlcv_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return typed OHLCV bars from valid price payloads. Invalid payloads are quarantined with a warning."""
    parsed_df = payloads.parse_price_payloads(
        read_export(spark, data_dir, "price_payloads")
    )
    return payloads.explode_price_bars(_quarantine_to_scratch(parsed_df))


def fx_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten valid exchange-rate payloads into rows. Invalid payloads are quarantined with a warning."""
    parsed_df = payloads.parse_fx_payloads(read_export(spark, data_dir, "fx_payloads"))
    return payloads.explode_fx_rates(_quarantine_to_scratch(parsed_df))


def rejected_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rejected payloads from both feeds with their rejection reasons, so they can be refetched."""
    parsed_by_feed = {
        "market_prices": payloads.parse_price_payloads(
            read_export(spark, data_dir, "price_payloads")
        ),
        "exchange_rates": payloads.parse_fx_payloads(
            read_export(spark, data_dir, "fx_payloads")
        ),
    }
    combined_df = union_by_name(
        df.drop("bars", "rates").selectExpr("*", f"'{feed}' AS feed")
        for feed, df in parsed_by_feed.items()
    )
    return combined_df.filter("rejection IS NOT NULL").select(
        "feed", "payload_id", "ticker", "fetched_at", "rejection"
    )


def resume_date_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the start date of the next price fetch for each ticker in the security list."""
    securities_df = read_export(spark, data_dir, "security_list")
    return backfill.get_resume_dates_by_key(
        securities_df, read_export(spark, data_dir, "raw_prices"), "ticker"
    )


def backfill_windows(
    spark: SparkSession, data_dir: str, end: date = defaults.AS_OF
) -> DataFrame:
    """Return the date ranges to backfill for each feed, in windows of about one year per request."""
    input_dfs = (
        read_export(spark, data_dir, name)
        for name in ("security_list", "raw_prices", "raw_rates")
    )
    return backfill.build_feed_windows(*input_dfs, end)


def feed_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps of three or more weekdays left by failed fetches within price and rate series."""
    star = StarSchema(spark, data_dir)
    return backfill.feed_gaps(star.stg_market_prices, star.stg_exchange_rates)


def _quarantine_to_scratch(parsed_df: DataFrame) -> DataFrame:
    """Materialize the payloads so they are parsed only once, and write rejected ones to a scratch table."""
    scratch = Scratch(parsed_df.sparkSession, "payloads")
    materialized_df = scratch.store(parsed_df.drop("body"))
    payloads.quarantine(
        materialized_df, Table(parsed_df.sparkSession, f"{scratch.path}/rejected")
    )
    return materialized_df
