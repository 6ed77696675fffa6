"""Data quality checks on an export. The suites return failure counts; the other queries return failure details."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from finmart import defaults
from finmart.models.facts import transaction_key
from finmart.models.star import KeysOnlyStarSchema, StarSchema
from finmart.operators.frames import union_by_name
from finmart.operators.merge import replace_by_key
from finmart.quality import raw_tables, suites, violations
from finmart.quality.checks import run_checks
from finmart.schemas import SOURCE_LOADED_AT
from finmart.sources.exports import export_path, read_export
from finmart.sources.landing import land_lines, read_feed
from finmart.storage.scratch import Scratch
from finmart.warehouse import RAW_TABLES

DIMENSIONS_BUILT_AT = datetime(2025, 7, 1)

# Business rules by staging view: name, condition, and the entity, date and value reported for a violation.
BUSINESS_RULES = {
    "stg_transactions": (
        "amount_positive",
        "transaction_amount > 0",
        ("trans_num", "transaction_date", "transaction_amount"),
    ),
    "stg_market_prices": (
        "high_not_below_low",
        "high_price >= low_price",
        ("ticker_symbol", "price_date", "high_price - low_price"),
    ),
    "stg_exchange_rates": (
        "rate_positive",
        "exchange_rate > 0",
        ("concat(base_currency, '/', target_currency)", "rate_date", "exchange_rate"),
    ),
}

# Each feed's natural key columns, mapped to their names in the report.
NATURAL_KEYS = {
    "raw_transactions": {"trans_num": "key_1"},
    "stg_market_prices": {"ticker_symbol": "key_1", "price_date": "key_date"},
    "stg_exchange_rates": {
        "base_currency": "key_1",
        "target_currency": "key_2",
        "rate_date": "key_date",
    },
}


def check_suite_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all checks on the raw tables, the currency seed and the staging views."""
    return run_checks(spark, StarSchema(spark, data_dir).read, suites.staging_checks())


def check_suite_marts(
    spark: SparkSession, data_dir: str, as_of: date = defaults.AS_OF
) -> DataFrame:
    """Run all checks on the dimensions, the fact tables and the customer history."""
    return run_checks(
        spark, StarSchema(spark, data_dir, as_of).read, suites.mart_checks(as_of)
    )


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return staged transactions with nulls in required columns, one row per null value."""
    required_columns = suites.REQUIRED_TRANSACTION_COLUMNS
    staged_df = StarSchema(spark, data_dir).transactions(
        *required_columns, SOURCE_LOADED_AT
    )
    return violations.find_null_values(staged_df, required_columns).select(
        "trans_num", "column_name", SOURCE_LOADED_AT
    )


def check_unique_combination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the duplicate natural keys in each feed."""
    star = StarSchema(spark, data_dir)
    duplicates_df = union_by_name(
        violations.find_duplicate_keys(star.read(table), list(key_aliases))
        .withColumnsRenamed(key_aliases)
        .selectExpr("*", f"'{table}' AS table_name")
        for table, key_aliases in NATURAL_KEYS.items()
    )
    return duplicates_df.select("table_name", "key_1", "key_2", "key_date", "row_count")


def check_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return currencies, genders and fraud labels outside their accepted values, with their row counts."""
    domains = (*suites.STAGING_DOMAINS, *suites.MART_DOMAINS)
    return violations.find_unaccepted_values(StarSchema(spark, data_dir).read, domains)


def check_relationships(
    spark: SparkSession,
    data_dir: str,
    dimensions_built_at: datetime = DIMENSIONS_BUILT_AT,
) -> DataFrame:
    """Return current fact rows with no matching key in the stale dimensions built at ``dimensions_built_at``."""
    current_star = KeysOnlyStarSchema(spark, data_dir)
    stale_star = KeysOnlyStarSchema(spark, data_dir, loaded_before=dimensions_built_at)
    scratch = Scratch(spark, "missing-keys")
    return violations.find_orphan_rows(
        current_star.read,
        stale_star.read,
        suites.RELATIONSHIPS,
        suites.PRIMARY_KEYS,
        scratch,
    )


def check_no_future(
    spark: SparkSession, data_dir: str, as_of: date = defaults.AS_OF
) -> DataFrame:
    """Return transactions dated after the run date."""
    output_columns = ("trans_num", "transaction_date", SOURCE_LOADED_AT)
    future_df = (
        StarSchema(spark, data_dir)
        .transactions(*output_columns)
        .filter(suites.no_future_transactions(as_of).rows)
    )
    return future_df.select(transaction_key(), *output_columns)


def check_positive_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return current price bars whose close price is null, zero or negative."""
    invalid_df = StarSchema(spark, data_dir).prices.filter(suites.POSITIVE_PRICES.rows)
    return invalid_df.select("price_key", "ticker_symbol", "price_date", "close_price")


def check_positive_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return current exchange rates that are null, zero or negative."""
    invalid_df = StarSchema(spark, data_dir).rates.filter(suites.POSITIVE_RATES.rows)
    return invalid_df.select(
        "rate_key", "base_currency", "target_currency", "rate_date", "exchange_rate"
    )


def check_count_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stale rows that would remain in the transaction fact table after a reload from the landed files.

    A reload overwrites the raw table, but the merge into the fact table never deletes rows. Only keys are compared.
    """
    scratch = Scratch(spark, "reload")
    landing_dir = f"{scratch.path}/landing"
    land_lines(read_export(spark, data_dir, "txn_csv_lines"), landing_dir)
    staged_keys_df = (
        read_feed(spark, landing_dir, scratch).records.select("trans_num").distinct()
    )
    fact_keys_df = (
        read_export(spark, data_dir, "raw_transactions").select("trans_num").distinct()
    )
    return violations.find_count_mismatch(
        replace_by_key(fact_keys_df, staged_keys_df, ["trans_num"]), staged_keys_df
    )


def check_expression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return staged rows that violate a business rule, with the observed value."""
    star = StarSchema(spark, data_dir)
    projected_tables = {
        "stg_transactions": star.transactions(
            "trans_num", "transaction_date", "transaction_amount"
        )
    }
    return union_by_name(
        violations.find_rule_violations(
            projected_tables.get(table) or star.read(table), condition
        ).selectExpr(
            f"'{table}' AS table_name",
            f"'{rule_name}' AS rule_name",
            f"{entity_expr} AS entity",
            f"{date_expr} AS row_date",
            f"CAST({observed_expr} AS decimal(18,6)) AS observed",
        )
        for table, (
            rule_name,
            condition,
            (entity_expr, date_expr, observed_expr),
        ) in BUSINESS_RULES.items()
    )


def check_raw_contract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each stored raw table matches its declared schema, is non-empty and has no all-null rows."""
    return raw_tables.smoke_test(
        {name: spark.read.parquet(export_path(data_dir, name)) for name in RAW_TABLES}
    )


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile null counts, distinct counts and skew for every column of the raw tables."""
    return raw_tables.profile_columns(
        {name: read_export(spark, data_dir, name) for name in RAW_TABLES}
    )


def source_freshness(
    spark: SparkSession, data_dir: str, as_of: datetime = defaults.RUN_TIME
) -> DataFrame:
    """Return each raw table's freshness status, based on the age of its latest load."""
    return raw_tables.check_freshness(
        {name: read_export(spark, data_dir, name) for name in RAW_TABLES}, as_of
    )
