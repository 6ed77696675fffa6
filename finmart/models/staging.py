"""Staging models that rename, cast and clean the raw feeds.

Each model is a list of SQL expressions, so one definition serves both DataFrames and catalog views.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from finmart.functions.numbers import decimal_sql
from finmart.operators.ranking import latest_per_key_few_duplicates, latest_per_key
from finmart.operators.sieve import Transform, flag_duplicate_keys_sql, unchanged
from finmart.schemas import LOADED_AT, SOURCE_LOADED_AT

# For transactions, the leading ranking columns are load time, transaction time, date and amount.
_LEADING_COLUMNS = 4


@dataclass(frozen=True)
class StagingModel:
    """A cleaned projection of a raw table, deduplicated to the latest version per ``key`` if one is set."""

    source: str
    columns: Mapping[str, str]
    key: str | None = None

    @property
    def ranking(self) -> tuple[str, ...]:
        """The deduplication sort columns: load time, then all other non-key columns, so only exact duplicates tie."""
        return SOURCE_LOADED_AT, *(
            name for name in self.columns if name not in (self.key, SOURCE_LOADED_AT)
        )

    def clean(self, raw_df: DataFrame) -> DataFrame:
        """Apply the column expressions to every raw row, without deduplicating."""
        return raw_df.selectExpr(*self._projection())

    def stage(
        self,
        raw_df: DataFrame,
        columns: Sequence[str] | None = None,
        *,
        each_load: bool = False,
        keep: Transform = unchanged,
    ) -> DataFrame:
        """Return the staged rows, optionally limited to ``columns``. ``each_load`` deduplicates within each load.

        Passing ``columns`` is cheaper than selecting them later: Spark cannot prune ranking columns, even
        though those after the last requested column cannot affect the result. Full rows are shuffled only
        if their key may be duplicated, and ``keep`` can materialize that subset after deduplication.
        """
        output_columns = list(columns or self.columns)
        df = self.clean(raw_df)
        if self.key:
            last_index = max(
                (
                    index
                    for index, name in enumerate(self.ranking)
                    if name in output_columns
                ),
                default=0,
            )
            keys = [self.key, SOURCE_LOADED_AT] if each_load else [self.key]
            ranking = self.ranking[: last_index + 1]
            df = (
                latest_per_key(df, keys, ranking)
                if columns
                else latest_per_key_few_duplicates(df, keys, ranking, keep)
            )
        return df.select(output_columns) if columns else df

    def view_sql(self, raw_table: str) -> str:
        """Return the SQL query for a staging view over a catalog table.

        The columns a query will select are unknown when the view is defined. One aggregation therefore finds
        the latest version twice: by the leading ranking columns and by all ranking columns. Spark prunes the
        expensive second aggregate from queries that only count rows or use the leading columns. Rows whose
        key is known to be unique bypass the aggregation.
        """
        cleaned_sql = f"SELECT {', '.join(self._projection())} FROM {raw_table}"
        if not self.key:
            return cleaned_sql
        leading_columns = self.ranking[:_LEADING_COLUMNS]

        def latest_value_sql(name: str) -> str:
            return f"max(struct({', '.join(leading_columns if name in leading_columns else self.ranking)})).{name} AS {name}"

        select_exprs = (
            name if name == self.key else latest_value_sql(name)
            for name in self.columns
        )
        return (
            f"WITH versions AS ({flag_duplicate_keys_sql(cleaned_sql, [self.key])})"
            f" SELECT {', '.join(self.columns)} FROM versions WHERE NOT _caught"
            f" UNION ALL SELECT {', '.join(select_exprs)} FROM versions WHERE _caught GROUP BY {self.key}"
        )

    def _projection(self) -> list[str]:
        # Avoid "x AS x": Spark removes the alias in only some plan branches, which prevents shuffle reuse.
        return [
            name if sql == name else f"{sql} AS {name}"
            for name, sql in self.columns.items()
        ]


# The feed prefixes most merchant names with "fraud" and one separator, even for legitimate transactions.
_HAS_FEED_PREFIX = "lower(left(merchant, 5)) = 'fraud' AND length(merchant) >= 6"

TRANSACTIONS = StagingModel(
    source="raw_transactions",
    key="trans_num",
    columns={
        "trans_num": "trans_num",
        "transaction_at": "trans_date_trans_time",
        "transaction_date": "CAST(trans_date_trans_time AS date)",
        "transaction_amount": decimal_sql("amt", 10, 2),
        "card_number": "cc_num",
        "merchant_name": f"trim(if({_HAS_FEED_PREFIX}, substring(merchant, 7), merchant))",
        "category": "lower(trim(category))",
        "first_name": "trim(`first`)",
        "last_name": "trim(`last`)",
        "gender": "upper(trim(gender))",
        "street": "trim(street)",
        "city": "trim(city)",
        "state": "upper(trim(state))",
        "zip_code": "trim(zip)",
        "latitude": "lat",
        "longitude": "`long`",
        "city_pop": "city_pop",
        "job": "trim(job)",
        "date_of_birth": "dob",
        "merchant_latitude": "merch_lat",
        "merchant_longitude": "merch_long",
        "is_fraud": "is_fraud",
        SOURCE_LOADED_AT: LOADED_AT,
    },
)

MARKET_PRICES = StagingModel(
    source="raw_prices",
    columns={
        "ticker_symbol": "upper(trim(ticker))",
        "price_date": "`date`",
        "open_price": decimal_sql("`open`", 12, 4),
        "high_price": decimal_sql("high", 12, 4),
        "low_price": decimal_sql("low", 12, 4),
        "close_price": decimal_sql("`close`", 12, 4),
        "adjusted_close_price": decimal_sql("adj_close", 12, 4),
        "volume": "volume",
        SOURCE_LOADED_AT: LOADED_AT,
    },
)

EXCHANGE_RATES = StagingModel(
    source="raw_rates",
    columns={
        "base_currency": "upper(trim(base_currency))",
        "target_currency": "upper(trim(target_currency))",
        "rate_date": "`date`",
        "exchange_rate": decimal_sql("rate", 12, 6),
        SOURCE_LOADED_AT: LOADED_AT,
    },
)

MODELS = {
    "stg_transactions": TRANSACTIONS,
    "stg_market_prices": MARKET_PRICES,
    "stg_exchange_rates": EXCHANGE_RATES,
}
