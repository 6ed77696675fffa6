"""Column expressions and DataFrame helpers shared by several operators."""

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Matches a sequence of digits, lowercase ASCII letters and non-ASCII characters.
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# Matches a sequence of any characters except ASCII whitespace.
WHITESPACE_DELIMITED_WORD = r"[^\x20\x09-\x0D]+"

MAX_LONG = 2**63 - 1


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce("text", F.lit(""))


def text_bytes() -> Column:
    """Return ``text`` as UTF-8 bytes. Python tasks take bytes so that malformed text cannot fail them."""
    return text_or_empty().cast("binary")


def words(text: Column) -> Column:
    """Tokenize text into words, lowercasing ASCII letters only."""
    return F.regexp_extract_all(
        F.translate(text, ascii_uppercase, ascii_lowercase), F.lit(WORD), 0
    )


def lowercase_words(text: Column) -> Column:
    """Tokenize like ``words`` but lowercase all letters, which is much faster in Spark."""
    return F.regexp_extract_all(F.lower(text), F.lit(WORD), 0)


def row_key() -> Column:
    """Build a join key that distinguishes different texts even when ``doc_id`` is null or duplicated."""
    return F.struct(
        F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("digest")
    )


def hex_digits(fingerprint: Column | str) -> Column:
    """Format a 64-bit value as 16 lowercase hexadecimal digits."""
    return F.lpad(F.lower(F.hex(fingerprint)), 16, "0")


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once. Spark would otherwise inline it in every use and lambda."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    name = f"_{name}"
    while name in existing_names:
        name = f"_{name}"
    return name


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of a struct expression as columns, replacing existing columns with the same names."""
    temp_col = unique_column_name(df, "fields")
    df = df.withColumn(temp_col, struct)
    return df.withColumns(
        {name: F.col(temp_col)[name] for name in df.schema[temp_col].dataType.names}
    ).drop(temp_col)


def binary_labels(labels: DataFrame, column: str) -> DataFrame:
    """Return one 0/1 ``label`` per ``doc_id``. Other values and null IDs are dropped; conflicts resolve to 1."""
    valid_labels = labels.select("doc_id", F.col(column).cast("int").alias("label"))
    valid_labels = valid_labels.filter("doc_id IS NOT NULL AND label IN (0, 1)")
    return valid_labels.groupBy("doc_id").agg(F.max("label").alias("label"))
