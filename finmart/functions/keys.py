"""Surrogate keys."""

from pyspark.sql import Column
from pyspark.sql import functions as F

UNKNOWN_KEY = "-1"
NULL_TOKEN = "_null_"


def surrogate_key(*key_parts: Column | str) -> Column:
    """Return the MD5 hash of the natural key columns joined by ``-``, with nulls replaced by ``NULL_TOKEN``."""
    columns = (F.col(part) if isinstance(part, str) else part for part in key_parts)
    string_columns = (
        F.coalesce(column.cast("string"), F.lit(NULL_TOKEN)) for column in columns
    )
    return F.md5(F.concat_ws("-", *string_columns))


def coalesce_key(key: Column | str) -> Column:
    """Map a null foreign key to the dimension's unknown member."""
    return F.coalesce(key, F.lit(UNKNOWN_KEY))


def foreign_key(natural_key: str) -> Column:
    """Return the surrogate key for a natural key known to exist in its dimension, or ``UNKNOWN_KEY`` if null."""
    return coalesce_key(F.md5(F.col(natural_key).cast("string")))
