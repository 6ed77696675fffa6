"""Base classes for streaming jobs, each with a landing directory, a checkpoint and a target table."""

from abc import ABC, abstractmethod
from contextlib import suppress
from datetime import timedelta

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from finmart.operators.frames import create_empty_df
from finmart.schemas import INPUT_TABLES, to_ddl
from finmart.storage.scratch import temporary
from finmart.storage.table import Partitioning, Table


class StreamJob(ABC):
    """Incrementally updates a table under ``root`` from the files that arrive in ``landing``.

    Spark's checkpoint assigns each file to exactly one micro-batch, but that batch may be replayed after a
    restart. ``apply`` must therefore be idempotent to guarantee exactly-once processing.
    """

    # The input table that defines the schema of the landed Parquet files.
    source = "raw_transactions"
    partitioning: Partitioning | None = None
    output_mode = "append"

    def __init__(self, spark: SparkSession, landing: str, root: str):
        self.spark = spark
        self.landing = landing
        self.root = root
        self.table = Table(spark, f"{root}/table", self.partitioning)

    def arrivals(self, session: SparkSession) -> DataFrame:
        """Read the landing directory as a stream."""
        return session.readStream.schema(to_ddl(INPUT_TABLES[self.source])).parquet(
            self.landing
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        """Transform the input stream. Each resulting micro-batch is passed to ``apply``."""
        return stream_df

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch to the target table."""

    def result(self) -> DataFrame:
        """Return the job's output so far."""
        return self.table.read()

    def start(self, trigger_interval: timedelta | None = None) -> list[StreamingQuery]:
        """Resume from the checkpoint, polling at ``trigger_interval``. If unset, process available files and stop."""
        trigger = (
            {"processingTime": f"{trigger_interval.total_seconds()} seconds"}
            if trigger_interval
            else {"availableNow": True}
        )
        return [
            writer.trigger(**trigger)
            .option("checkpointLocation", f"{self.root}/checkpoints/{name}")
            .start()
            for name, writer in self.writers(self.arrivals(self._session())).items()
        ]

    def drain(self) -> None:
        """Process all files that have landed, then stop."""
        queries = self.start()
        try:
            for query in queries:
                query.awaitTermination()
        finally:
            for query in queries:
                query.stop()
        if not self.table.exists():
            columns = dict(self.transform(self.arrivals(self.spark)).dtypes)
            self.apply(create_empty_df(self.spark, columns), 0)

    def writers(self, stream_df: DataFrame) -> dict[str, DataStreamWriter]:
        """Return the job's stream writers, keyed by checkpoint name."""
        writer = self.transform(stream_df).writeStream.outputMode(self.output_mode)
        return {"table": writer.foreachBatch(self.apply)}

    def _session(self) -> SparkSession:
        return self.spark


class StatefulStreamJob(StreamJob):
    """A job whose ``transform`` keeps watermarked state in Spark's state store.

    ``state_partitions`` defaults to the session's shuffle partition count and cannot change after the first
    run. State partitions are never coalesced, and each one writes files in every micro-batch.
    """

    output_mode = "update"

    def __init__(
        self,
        spark: SparkSession,
        landing: str,
        root: str,
        state_partitions: int | None = None,
    ):
        super().__init__(spark, landing, root)
        self.state_partitions = state_partitions

    @abstractmethod
    def summarize(self, batch_df: DataFrame) -> DataFrame:
        """Reduce a micro-batch to the summary needed to update the target table."""

    @abstractmethod
    def add(self, summary_df: DataFrame, batch_id: int) -> None:
        """Add a micro-batch summary to the target table, unless it has already been applied."""

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        # Every action on the batch would update the state again, so materialize it exactly once.
        with temporary(self.spark, "batch") as scratch:
            self.add(scratch.store(self.summarize(batch_df)), batch_id)

    def _session(self) -> SparkSession:
        """Return a copy of the session with configuration specific to this stream."""
        session = self.spark.newSession()
        inherited_conf = session.conf.getAll
        for name, value in self.spark.conf.getAll.items():
            if inherited_conf.get(name) != value:
                # Attaching to a running session also records static configs, which cannot be set at runtime.
                with suppress(AnalysisException):
                    session.conf.set(name, value)
        # No output waits for the watermark to advance, so no-data micro-batches would emit nothing.
        session.conf.set("spark.sql.streaming.noDataMicroBatches.enabled", "false")
        if self.state_partitions:
            session.conf.set("spark.sql.shuffle.partitions", self.state_partitions)
        return session
