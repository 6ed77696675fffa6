"""Readers for exports: directories that store each input table as ``<name>.parquet``."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from finmart.functions.dates import timestamp_ntz_literal
from finmart.schemas import INPUT_TABLES, LOADED_AT, to_ddl


def export_path(data_dir: str, name: str) -> str:
    """Return the Parquet path of an exported table."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_export(
    spark: SparkSession, data_dir: str, name: str, loaded_before: datetime | None = None
) -> DataFrame:
    """Read an exported table with its declared schema.

    ``loaded_before`` gives a point-in-time view of a raw table. Other tables have no load timestamp and ignore it.
    """
    columns = INPUT_TABLES[name]
    df = spark.read.schema(to_ddl(columns)).parquet(export_path(data_dir, name))
    if loaded_before is not None and LOADED_AT in columns:
        df = df.filter(F.col(LOADED_AT) < timestamp_ntz_literal(loaded_before))
    return df


def split_by_load_time(
    raw_df: DataFrame, cutoffs: Sequence[datetime]
) -> list[DataFrame]:
    """Split rows by load time into one batch per ascending, exclusive cutoff, plus a batch of the remaining rows."""
    batches = []
    for cutoff in cutoffs:
        is_before_cutoff = F.col(LOADED_AT) < timestamp_ntz_literal(cutoff)
        batches.append(raw_df.filter(is_before_cutoff))
        raw_df = raw_df.filter(~is_before_cutoff)
    return [*batches, raw_df]
