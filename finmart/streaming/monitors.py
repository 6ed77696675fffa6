"""Streaming jobs that monitor recent transactions. Files must arrive in load-time order.

A row is on time if its transaction time is within ``MAX_DELAY`` before its own load time. Filtering on
load time before applying the watermark has two effects: an incorrectly future-dated row cannot
advance the watermark, and no on-time row is ever behind the watermark.

The state store is used only for deduplication. Aggregates are stored in the table, where each row records
the ID of the last batch that updated it, so replayed batches can be detected.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from finmart.functions.dates import as_utc_timestamp, hour_start, timestamp_ntz_literal
from finmart.models.staging import TRANSACTIONS
from finmart.operators.sessions import merge_sessions, build_partial_sessions
from finmart.schemas import INPUT_TABLES, LOADED_AT, to_ddl
from finmart.storage.table import Partitioning
from finmart.streaming.job import StatefulStreamJob

MAX_DELAY = timedelta(hours=72)
BURST_GAP = timedelta(minutes=30)
MIN_BURST_EVENTS = 3

# Add one hour for timestamps truncated to the hour, and another because a row exactly at the watermark is late.
_WATERMARK_DELAY = f"{(MAX_DELAY + timedelta(hours=2)).total_seconds():.0f} seconds"


def is_valid_on_time_event() -> Column:
    """Return a predicate for raw rows that have a transaction number and are on time."""
    loaded_at = F.col(LOADED_AT)
    is_on_time = F.col("trans_date_trans_time").between(
        loaded_at - F.lit(MAX_DELAY), loaded_at
    )
    return F.col("trans_num").isNotNull() & is_on_time.eqNullSafe(True)


def deduplicate_stream(events: DataFrame, event_time_col: str) -> DataFrame:
    """Deduplicate a stream of on-time events, emitting each distinct row in the batch where it first appears.

    ``dropDuplicates`` would shuffle all copies of a row to one task. An aggregation combines them map-side first.
    """
    timestamped_df = events.withColumns(
        {
            "_event_time": as_utc_timestamp(F.col(event_time_col)),
            "_batch_time": F.current_timestamp(),
        }
    )
    aggregated_df = (
        timestamped_df.withWatermark("_event_time", _WATERMARK_DELAY)
        .groupBy("_event_time", *events.columns)
        .agg(
            F.min("_batch_time").alias("_first_seen"),
            F.max("_batch_time").alias("_last_seen"),
        )
    )
    return aggregated_df.filter("_first_seen = _last_seen").select(events.columns)


def _is_batch_written(existing_df: DataFrame, batch_id: int) -> bool:
    return not existing_df.filter(f"_batch_id >= {batch_id}").isEmpty()


class HourlyFraud(StatefulStreamJob):
    """Counts distinct transactions and frauds per hour and category. Invalid or late rows go to a side output."""

    partitioning = Partitioning.by_month("window_start")

    def transform(self, source_df: DataFrame) -> DataFrame:
        # Streaming does not support distinct counts. Instead, emit one marker row per transaction and
        # a second one for fraud, then deduplicate the markers and count them.
        markers = TRANSACTIONS.clean(source_df.filter(is_valid_on_time_event())).select(
            hour_start(F.col("transaction_at")).alias("window_start"),
            "category",
            "trans_num",
            F.expr(
                "explode(if(is_fraud = 1, array(false, true), array(false))) AS as_fraud"
            ),
        )
        return deduplicate_stream(markers, "window_start")

    def summarize(self, batch_df: DataFrame) -> DataFrame:
        return batch_df.groupBy("window_start", "category").agg(
            F.expr("count_if(NOT as_fraud) AS transaction_count"),
            F.expr("count_if(as_fraud) AS fraud_count"),
        )

    def add(self, summary_df: DataFrame, batch_id: int) -> None:
        counts = summary_df.withColumn("_batch_id", F.lit(batch_id))
        if not self.table.recover():
            self.table.overwrite(counts)
            return
        months = [
            month
            for (month,) in counts.select(self.partitioning.period())
            .distinct()
            .collect()
        ]
        existing_df = self.table.read(months)
        if months and not _is_batch_written(existing_df, batch_id):
            grouped_counts = existing_df.unionByName(counts).groupBy(
                "window_start", "category"
            )
            totals = grouped_counts.agg(
                F.sum("transaction_count").alias("transaction_count"),
                F.sum("fraud_count").alias("fraud_count"),
                F.max("_batch_id").alias("_batch_id"),
            )
            self.table.overwrite(totals, months)

    def result(self) -> DataFrame:
        return self.table.read().drop("_batch_id")

    def writers(self, source_df: DataFrame) -> dict[str, DataStreamWriter]:
        rejected_writer = (
            source_df.filter(~is_valid_on_time_event())
            .writeStream.format("parquet")
            .option("path", f"{self.root}/set_aside")
        )
        return {**super().writers(source_df), "set_aside": rejected_writer}

    def set_aside(self) -> DataFrame:
        """Return the raw rows rejected as invalid or late."""
        return self.spark.read.schema(to_ddl(INPUT_TABLES[self.source])).parquet(
            f"{self.root}/set_aside"
        )


class CardBursts(StatefulStreamJob):
    """Detects bursts: at least ``MIN_BURST_EVENTS`` transactions on a card, with gaps of at most ``BURST_GAP``.

    Spark's session windows would delay the latest sessions and send a hot card to a single task. Instead,
    sessions are merged in the table, which also stores open sessions that are still below the threshold.
    """

    partitioning = Partitioning.by_month("last_at")

    def transform(self, source_df: DataFrame) -> DataFrame:
        events = TRANSACTIONS.clean(
            source_df.filter(is_valid_on_time_event()).filter("cc_num IS NOT NULL")
        )
        return deduplicate_stream(
            events.select("card_number", "trans_num", "transaction_at"),
            "transaction_at",
        )

    def summarize(self, batch_df: DataFrame) -> DataFrame:
        return build_partial_sessions(
            batch_df, "card_number", "transaction_at", BURST_GAP
        )

    def add(self, summary_df: DataFrame, batch_id: int) -> None:
        min_event_time, max_event_time = summary_df.agg(
            F.min("first_at"), F.max("last_at")
        ).first()
        if not self.table.recover():
            self.table.overwrite(
                self._worth_keeping(self._merged(summary_df, batch_id), max_event_time)
            )
            return
        if min_event_time is None:
            return
        merge_cutoff = min_event_time - BURST_GAP
        months = [
            month
            for month in self.table.periods()
            if month >= merge_cutoff.year * 100 + merge_cutoff.month
        ]
        existing_df = self.table.read(months)
        if not _is_batch_written(existing_df, batch_id):
            is_mergeable = F.col("last_at") >= timestamp_ntz_literal(merge_cutoff)
            sessions = self._merged(
                summary_df.unionByName(
                    existing_df.filter(is_mergeable).drop("_batch_id")
                ),
                batch_id,
            )
            self.table.overwrite(
                self._worth_keeping(
                    sessions.unionByName(existing_df.filter(~is_mergeable)),
                    max_event_time,
                ),
                months,
            )

    def result(self) -> DataFrame:
        return (
            self.table.read()
            .filter(f"event_count >= {MIN_BURST_EVENTS}")
            .drop("_batch_id")
        )

    @staticmethod
    def _merged(partial_sessions: DataFrame, batch_id: int) -> DataFrame:
        return merge_sessions(partial_sessions, "card_number", BURST_GAP).withColumn(
            "_batch_id", F.lit(batch_id)
        )

    @staticmethod
    def _worth_keeping(
        sessions: DataFrame, max_event_time: datetime | None
    ) -> DataFrame:
        """Return the bursts, plus the shorter sessions that an on-time event could still extend."""
        if max_event_time is None:
            return sessions
        is_open = F.col("last_at") >= timestamp_ntz_literal(
            max_event_time - MAX_DELAY - BURST_GAP
        )
        return sessions.filter(is_open | (F.col("event_count") >= MIN_BURST_EVENTS))
