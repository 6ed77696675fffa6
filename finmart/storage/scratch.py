"""Scratch storage that is shared by all executors and survives executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from finmart.storage import files

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def is_local_session(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode, where all tasks share the same disk."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def get_checkpoint_root(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, falling back to a temporary directory only in local mode."""
    root = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if root:
        return root.rstrip("/")
    if not is_local_session(spark):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="finmart-"))
    return spark.sparkContext.getCheckpointDir()


class Scratch:
    """A new, uniquely named directory under ``parent``, which defaults to the session's checkpoint directory.

    These are the only directories the library deletes, and only through the instance that created them.
    """

    def __init__(self, spark: SparkSession, label: str, parent: str | None = None):
        self._spark = spark
        self._path = f"{parent or get_checkpoint_root(spark)}/{label}-{uuid4().hex}"

    @property
    def path(self) -> str:
        """The directory path."""
        return self._path

    def store(self, df: DataFrame) -> DataFrame:
        """Materialize a DataFrame in the directory and read it back, truncating its lineage."""
        path = f"{self._path}/{uuid4().hex}"
        files.parquet_writer(df).parquet(path)
        return self._spark.read.schema(df.schema).parquet(path)

    def store_counted(self, df: DataFrame) -> tuple[DataFrame, int]:
        """Like ``store``, but also return the row count observed during the write."""
        observation = Observation()
        materialized_df = self.store(
            df.observe(observation, F.expr("count(*) AS rows"))
        )
        return materialized_df, observation.get["rows"]

    def discard(self) -> None:
        """Delete the directory. DataFrames read from it can no longer be used."""
        fs, hadoop_path = files.resolve_hadoop_path(self._spark, self._path)
        fs.delete(hadoop_path, True)


@contextmanager
def temporary(spark: SparkSession, label: str) -> Iterator[Scratch]:
    """Yield a scratch directory for intermediate results and delete it on exit."""
    scratch = Scratch(spark, label)
    try:
        yield scratch
    finally:
        scratch.discard()
