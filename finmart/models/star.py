"""The star schema of an export as lazy DataFrames, for queries that do not need a materialized warehouse."""

from collections.abc import Sequence
from datetime import date, datetime
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from finmart import defaults
from finmart.models import calendar, customers, dimensions, facts, staging
from finmart.operators.merge import conform_to_schema
from finmart.schemas import INPUT_TABLES
from finmart.sources.exports import read_export


class StarSchema:
    """Lazy, unmaterialized models over the tables in ``data_dir``, exposed under their warehouse names.

    ``transactions``, ``prices`` and ``rates`` are the three fact tables without their dimension lookups,
    which Spark would otherwise run even for a report that uses no foreign keys.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        as_of: date = defaults.AS_OF,
        loaded_before: datetime | None = None,
        extract_times: Sequence[datetime] = defaults.EXTRACT_TIMES,
    ):
        self.spark = spark
        self.data_dir = data_dir
        self.as_of = as_of
        self.loaded_before = loaded_before
        self.extract_times = extract_times

    def read(self, name: str) -> DataFrame:
        """Return an input table or model by name."""
        if name in INPUT_TABLES:
            return read_export(self.spark, self.data_dir, name, self.loaded_before)
        return getattr(self, name)

    def transactions(self, *columns: str) -> DataFrame:
        """Return ``columns`` from the deduplicated transactions, reading only the required raw columns."""
        return staging.TRANSACTIONS.stage(self.read("raw_transactions"), columns)

    @cached_property
    def prices(self) -> DataFrame:
        return facts.price_measures(facts.PRICE_SERIES.resolve(self.stg_market_prices))

    @cached_property
    def rates(self) -> DataFrame:
        return facts.rate_measures(facts.RATE_SERIES.resolve(self.stg_exchange_rates))

    @cached_property
    def stg_transactions(self) -> DataFrame:
        return staging.TRANSACTIONS.stage(self.read("raw_transactions"))

    @cached_property
    def stg_market_prices(self) -> DataFrame:
        return staging.MARKET_PRICES.stage(self.read("raw_prices"))

    @cached_property
    def stg_exchange_rates(self) -> DataFrame:
        return staging.EXCHANGE_RATES.stage(self.read("raw_rates"))

    @cached_property
    def snap_customers(self) -> DataFrame:
        return customers.customer_history(
            self.read("raw_transactions"), self.extract_times
        )

    @cached_property
    def dim_dates(self) -> DataFrame:
        return calendar.dim_dates(self.spark)

    @cached_property
    def dim_currencies(self) -> DataFrame:
        return dimensions.dim_currencies(self.read("currency_codes"))

    @cached_property
    def dim_customers(self) -> DataFrame:
        return dimensions.dim_customers(self.stg_transactions, self.as_of)

    @cached_property
    def dim_merchants(self) -> DataFrame:
        return dimensions.dim_merchants(self.stg_transactions)

    @cached_property
    def dim_securities(self) -> DataFrame:
        return dimensions.dim_securities(
            self.stg_market_prices, self.read("security_list")
        )

    @cached_property
    def fact_transactions(self) -> DataFrame:
        return facts.fact_transactions(
            self.stg_transactions, self.dim_dates, self.dim_currencies
        )

    @cached_property
    def fact_daily_prices(self) -> DataFrame:
        bars = facts.PRICE_SERIES.resolve(self.stg_market_prices)
        return facts.fact_daily_prices(
            bars, self.dim_dates, self.dim_securities, self.dim_currencies
        )

    @cached_property
    def fact_exchange_rates(self) -> DataFrame:
        rates = facts.RATE_SERIES.resolve(self.stg_exchange_rates)
        return facts.fact_exchange_rates(rates, self.dim_dates, self.dim_currencies)


class KeysOnlyStarSchema(StarSchema):
    """A cheaper star schema for key-only queries. Transaction columns not needed to derive keys are null."""

    @cached_property
    def stg_transactions(self) -> DataFrame:
        key_source_columns = (
            "trans_num",
            "transaction_at",
            "transaction_date",
            "card_number",
            "merchant_name",
        )
        column_types = dict(
            staging.TRANSACTIONS.clean(self.read("raw_transactions")).dtypes
        )
        return conform_to_schema(self.transactions(*key_source_columns), column_types)
