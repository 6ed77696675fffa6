"""Seeds: small, manually maintained reference tables stored as CSV files with a header."""

from collections.abc import Mapping
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from finmart.schemas import INPUT_TABLES, to_ddl

SEEDS = ("currency_codes", "security_list")
# Used by some reports but not by any model. Loaded only if their files exist.
OPTIONAL_SEEDS = ("market_holidays",)

# Starter seeds: the euro with the six currencies fetched against it, and eight US and European stocks.
# On a cluster, copy them to a directory that the executors can read.
STARTER_SEEDS = Path(__file__).parent.as_uri()

# Read values verbatim: whitespace is preserved, and a quoted empty field is an empty string.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "nullValue": r"\N",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def read_seed(spark: SparkSession, path: str, seed_name: str) -> DataFrame:
    """Read a seed using its declared schema."""
    return read_strict_csv(spark, path, INPUT_TABLES[seed_name])


def read_strict_csv(
    spark: SparkSession, path: str, columns: Mapping[str, str]
) -> DataFrame:
    """Read a CSV with the given schema, failing on a header mismatch or a malformed record."""
    reader = spark.read.schema(to_ddl(columns)).options(**_CSV_OPTIONS)
    return reader.csv(path, multiLine=True, enforceSchema=False, mode="FAILFAST")


def write_seed(df: DataFrame, path: str) -> None:
    """Write a DataFrame to a new directory in the CSV format that ``read_seed`` expects."""
    df.write.options(
        **_CSV_OPTIONS, timestampNTZFormat="yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
    ).csv(path)
