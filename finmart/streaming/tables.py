"""Streaming jobs that maintain tables. The table itself holds the state, so late rows are never dropped."""

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from finmart.analytics import fraud_model
from finmart.models.customers import CUSTOMER_HISTORY, customer_snapshots
from finmart.models.facts import PRICE_SERIES, price_measures
from finmart.models.staging import MARKET_PRICES, TRANSACTIONS
from finmart.operators.frames import cached
from finmart.reports.currency import monthly_revenue_eur
from finmart.schemas import INPUT_TABLES, LOADED_AT, SOURCE_LOADED_AT
from finmart.sources.landing import parse_micro_batch, read_lines
from finmart.storage.merging import (
    HISTORY_PARTITIONING,
    keep_latest,
    latest_after,
    merge_into,
    merge_observations,
    read_series_context,
)
from finmart.storage.scratch import temporary
from finmart.storage.table import Partitioning, Table
from finmart.streaming.job import StreamJob

_TRANSACTION_KEY = [TRANSACTIONS.key]


class CsvIngest(StreamJob):
    """Appends each CSV file of the transaction feed to a raw table, with the batch timestamp as its load time.

    Each batch is written to its own partition, so a replayed batch overwrites its previous output.
    """

    partitioning = Partitioning("_batch_id", "_batch_id")

    def arrivals(self, spark: SparkSession) -> DataFrame:
        return read_lines(spark, self.landing, streaming=True)

    def transform(self, source_df: DataFrame) -> DataFrame:
        return source_df.withColumn(LOADED_AT, F.localtimestamp())

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        with temporary(self.spark, "headers") as scratch:
            records = parse_micro_batch(
                batch_df, self.landing, scratch, keep=[LOADED_AT]
            )
            self.table.overwrite_new_periods(
                records.withColumn("_batch_id", F.lit(batch_id))
            )

    def result(self) -> DataFrame:
        return self.table.read().select("file_name", *INPUT_TABLES["raw_transactions"])


class LatestTransactions(StreamJob):
    """Upserts the highest-ranking cleaned version of each transaction, regardless of arrival order."""

    partitioning = Partitioning.by_month("transaction_date")

    def transform(self, source_df: DataFrame) -> DataFrame:
        return TRANSACTIONS.clean(source_df)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        keep_latest(self.table, batch_df, _TRANSACTION_KEY, TRANSACTIONS.ranking)


class CustomerVersions(StreamJob):
    """Maintains SCD Type 2 customer history per load. Loads must arrive complete and in load-time order.

    Versions are dated by load time rather than processing time, so batching and replays do not affect the result.
    A load is not a full extract, so the current version of a card missing from it stays open.
    """

    partitioning = HISTORY_PARTITIONING

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(customer_snapshots(batch_df, F.col(SOURCE_LOADED_AT))) as snapshots:
            merge_observations(self.table, CUSTOMER_HISTORY, snapshots)


class PriceReturns(StreamJob):
    """Updates closing prices and daily returns, handling late, out-of-order and revised bars."""

    source = "raw_prices"
    partitioning = Partitioning.by_month("price_date")

    def transform(self, source_df: DataFrame) -> DataFrame:
        return MARKET_PRICES.clean(source_df)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.table.recover():
            bars = PRICE_SERIES.splice(
                read_series_context(self.table, PRICE_SERIES, batch_df), batch_df
            )
        else:
            bars = PRICE_SERIES.resolve(batch_df)
        merge_into(
            self.table,
            price_measures(bars).drop("price_key"),
            ["ticker_symbol", "price_date"],
        )

    def result(self) -> DataFrame:
        return self.table.read().select(
            "ticker_symbol",
            "price_date",
            "close_price",
            "daily_return",
            SOURCE_LOADED_AT,
        )


class EuroRevenue(StreamJob):
    """Maintains monthly revenue in euros using the exchange-rate fact table ``rates``.

    Pass ``rates`` as a path if it is rewritten while the stream runs; its files are then relisted for every batch.

    A ledger stores the date and amount of each transaction's current version. Totals are recomputed from it
    for every month in which a batch adds or removes a version, which retracts superseded amounts. The ledger
    is written last, so a batch replayed before that write finds the same changes and writes the same totals.
    """

    # The leading columns of the transaction ranking, which are enough to determine the date and amount.
    _RANKING = TRANSACTIONS.ranking[
        : TRANSACTIONS.ranking.index("transaction_amount") + 1
    ]

    def __init__(
        self, spark: SparkSession, landing: str, root: str, rates: DataFrame | str
    ):
        super().__init__(spark, landing, root)
        self.rates = rates
        self.ledger = Table(
            spark, f"{root}/ledger", Partitioning.by_month("transaction_date")
        )

    def transform(self, source_df: DataFrame) -> DataFrame:
        return TRANSACTIONS.clean(source_df).select(*_TRANSACTION_KEY, *self._RANKING)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        rates = (
            self.spark.read.parquet(self.rates)
            if isinstance(self.rates, str)
            else self.rates
        )
        with latest_after(
            self.ledger, batch_df, _TRANSACTION_KEY, self._RANKING
        ) as ledger_update:
            totals = monthly_revenue_eur(ledger_update.outcome, rates)
            if self.table.recover() and ledger_update.touched is not None:
                is_recomputed = (
                    Partitioning.by_month("month_start")
                    .period()
                    .isin(ledger_update.touched)
                )
                totals = totals.unionByName(self.table.read().filter(~is_recomputed))
            self.table.overwrite(totals)
            ledger_update.write_to(self.ledger)


class FraudScores(LatestTransactions):
    """Upserts the latest version of each transaction with its ``fraud_score`` from the model saved at ``model``."""

    def __init__(self, spark: SparkSession, landing: str, root: str, model: str):
        super().__init__(spark, landing, root)
        self.model = PipelineModel.load(model)

    def transform(self, source_df: DataFrame) -> DataFrame:
        columns = list(TRANSACTIONS.columns)
        return fraud_model.score(
            self.model,
            fraud_model.features(super().transform(source_df), columns),
            columns,
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        # Materialize the batch to avoid rescoring it on every read.
        with temporary(self.spark, "scored") as scratch:
            super().apply(scratch.store(batch_df), batch_id)
