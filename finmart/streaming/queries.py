"""Backfill each streaming job from an export.

The exported rows are landed in a few batches (``waves``). The job stops after each batch, and a new instance
resumes using only the checkpoint and stored tables. The result is the job's table after the last batch.
"""

from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from finmart import defaults
from finmart.models.star import StarSchema
from finmart.sources.exports import read_export, split_by_load_time
from finmart.sources.landing import land_lines
from finmart.storage.files import parquet_writer
from finmart.storage.scratch import Scratch, temporary
from finmart.streaming.job import StreamJob
from finmart.streaming.monitors import CardBursts, HourlyFraud
from finmart.streaming.tables import (
    CsvIngest,
    CustomerVersions,
    EuroRevenue,
    LatestTransactions,
    PriceReturns,
)


def stream_csv_ingest(spark: SparkSession, data_dir: str, waves: int = 3) -> DataFrame:
    """Ingest each feed file exactly once as it arrives and return the raw transactions."""
    lines = read_export(spark, data_dir, "txn_csv_lines")
    file_bucket_expr = f"width_bucket(crc32(file_name), 0, {2**32}, {waves})"
    batches = [
        lines.filter(f"{file_bucket_expr} = {batch_index + 1}")
        for batch_index in range(waves)
    ]
    return _run_in_waves(spark, CsvIngest, batches, land_lines)


def stream_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest cleaned version of each transaction."""
    return _backfill(spark, data_dir, LatestTransactions)


def stream_scd2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the SCD Type 2 history of customer profiles, versioned per load."""
    return _backfill(spark, data_dir, CustomerVersions)


def stream_price_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return closing prices and daily returns, recomputed as late and revised bars arrive."""
    return _backfill(spark, data_dir, PriceReturns)


def stream_fraud_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct transactions and frauds per hour and category."""
    return _backfill(
        spark,
        data_dir,
        HourlyFraud,
        state_partitions=spark.sparkContext.defaultParallelism,
    )


def stream_card_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect bursts of closely spaced transactions on the same card."""
    return _backfill(
        spark,
        data_dir,
        CardBursts,
        state_partitions=spark.sparkContext.defaultParallelism,
    )


def stream_revenue_eur(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly revenue in euros, retracting the amounts of superseded transaction versions."""
    with temporary(spark, "rates") as scratch:
        return _backfill(
            spark,
            data_dir,
            EuroRevenue,
            rates=scratch.store(StarSchema(spark, data_dir).rates),
        )


def _backfill(
    spark: SparkSession,
    data_dir: str,
    job: type[StreamJob],
    cutoffs: Sequence[datetime] = defaults.BACKFILL_CUTOFFS,
    **arguments,
) -> DataFrame:
    """Stream an exported raw table through a job in load order, pausing at each cutoff."""
    batches = split_by_load_time(read_export(spark, data_dir, job.source), cutoffs)
    return _run_in_waves(spark, job, batches, _land_parquet, **arguments)


def _land_parquet(rows: DataFrame, folder: str) -> None:
    parquet_writer(rows).mode("append").parquet(folder)


def _run_in_waves(
    spark: SparkSession,
    job: type[StreamJob],
    waves: Sequence[DataFrame],
    land: Callable[[DataFrame, str], None],
    **arguments,
) -> DataFrame:
    root = Scratch(spark, "stream").path
    with temporary(spark, "landing") as landing:
        for batch_df in waves:
            land(batch_df, landing.path)
            job_instance = job(spark, landing.path, root, **arguments)
            job_instance.drain()
    return job_instance.result()
