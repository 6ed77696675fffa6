"""Readers and writers for the transaction feed's landing folder.

A delivery is a top-level entry in the folder: either a single file such as ``fraud_01.csv``, or a partition
directory ``file_name=fraud_01.csv`` from a distributed write, whose part files each start with the header.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from finmart.operators.frames import create_empty_df
from finmart.operators.skew import skew_join
from finmart.schemas import TRANSACTION_FEED, to_ddl
from finmart.sources.csv_lines import (
    column_positions,
    feed_file_glob,
    is_csv,
    is_feed_file,
    parse_records,
    typed_records,
)
from finmart.storage import files
from finmart.storage.scratch import Scratch

# Bounds on the number of lines per part file. The upper bound is roughly 128 MB.
MIN_LINES_PER_PART = 10_000
MAX_LINES_PER_PART = 500_000

_FOLDER_PREFIX = "file_name="


@dataclass(frozen=True)
class Deliveries:
    """The ``count`` of selected deliveries and their typed ``records``, each with its source ``file_name``."""

    count: int
    records: DataFrame


def land_lines(
    lines: DataFrame, folder: str, lines_per_part: int | None = None
) -> None:
    """Append deliveries to a landing folder from rows of ``file_name``, ``line_no`` and ``line_text``.

    Large files are split into part files to distribute the write across tasks.
    """
    if lines_per_part is None:
        lines_per_core = (
            lines.count() // lines.sparkSession.sparkContext.defaultParallelism
        )
        lines_per_part = min(
            max(lines_per_core // 2, MIN_LINES_PER_PART), MAX_LINES_PER_PART
        )
    partitioned = lines.selectExpr("*", f"line_no div {lines_per_part} AS part")
    first_lines = partitioned.groupBy("file_name", "part").agg(
        F.expr("min(struct(line_no, line_text)) AS start")
    )
    repeated_headers = (
        first_lines.selectExpr(
            "*", "min(start) OVER (PARTITION BY file_name) AS header"
        )
        .filter("header.line_no < start.line_no")
        .select("file_name", "header.*", "part")
    )
    (
        partitioned.unionByName(repeated_headers)
        .repartition("file_name", "part")
        .sortWithinPartitions("file_name", "part", "line_no")
        .drop("line_no")
        .write.mode("append")
        .partitionBy("file_name", "part")
        .text(folder)
    )


def read_lines(spark: SparkSession, folder: str, streaming: bool = False) -> DataFrame:
    """Read every line in a landing folder, including headers and blank lines, with its source file ``path``.

    Lines end in LF or CRLF (flagged by ``crlf``). A standalone carriage return is treated as data.
    """
    reader = spark.readStream if streaming else spark.read
    text_df = reader.schema("value string").text(
        folder, lineSep="\n", recursiveFileLookup=True
    )
    return text_df.select(
        F.expr("_metadata.file_path AS path"),
        F.expr("_metadata.file_block_start AS block"),
        F.col("value").endswith("\r").alias("crlf"),
        _strip_carriage_return(F.col("value")).alias("line_text"),
    )


def add_line_numbers(lines: DataFrame) -> DataFrame:
    """Add a ``line_no`` sort key to the output of ``read_lines`` to order the lines within each ``path``."""
    return lines.selectExpr(
        "*", "struct(block, monotonically_increasing_id()) AS line_no"
    ).drop("block")


def delivery_name(spark: SparkSession, folder: str) -> Column:
    """Extract the delivery name from the ``path`` of a file in the landing folder."""

    def percent_decode(text: Column) -> Column:
        return F.url_decode(F.replace(text, F.lit("+"), F.lit("%2B")))

    depth = len(
        [segment for segment in files.qualified(spark, folder).split("/") if segment]
    )
    entry = percent_decode(
        F.regexp_extract("path", f"^(?:[^/]++/++){{{depth}}}([^/]++)", 1)
    )
    partition_value = percent_decode(F.substr(entry, F.lit(len(_FOLDER_PREFIX) + 1)))
    return F.when(entry.startswith(_FOLDER_PREFIX), partition_value).otherwise(entry)


def read_feed(
    spark: SparkSession, folder: str, scratch: Scratch, *, multiline: bool = False
) -> Deliveries:
    """Read deliveries matching the transaction feed's file name pattern, falling back to all CSV deliveries.

    A first pass materializes each file's header in ``scratch``; records are then joined to their headers.
    With ``multiline``, quoted fields may contain line breaks. Opening quotes must then have no leading whitespace,
    and each file is read by a single task, so large exports should be split into many files.
    """
    for pattern, predicate in (
        (f"{folder}/{feed_file_glob()}", is_feed_file),
        (f"{folder}/*.csv", is_csv),
    ):
        if not files.has_glob_match(spark, pattern):
            continue
        headers, file_count = scratch.store_counted(
            _extract_headers(
                add_line_numbers(read_lines(spark, pattern)), folder, predicate
            )
        )
        if file_count:
            if multiline:
                records = _read_multiline_records(spark, pattern, headers, file_count)
            else:
                records = _parse_line_records(
                    read_lines(spark, pattern), headers, file_count, scratch
                )
            return Deliveries(headers.select("file_name").distinct().count(), records)
    return Deliveries(
        0, create_empty_df(spark, {"file_name": "string", **TRANSACTION_FEED})
    )


def parse_micro_batch(
    lines: DataFrame, folder: str, scratch: Scratch, keep: Sequence[str] = ()
) -> DataFrame:
    """Parse the feed files in a ``read_lines`` micro-batch into typed records with their ``file_name``."""
    headers, file_count = scratch.store_counted(
        _extract_headers(add_line_numbers(lines), folder, is_feed_file)
    )
    return _parse_line_records(lines, headers, file_count, scratch, keep)


def _parse_line_records(
    lines: DataFrame,
    headers: DataFrame,
    file_count: int,
    scratch: Scratch,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Parse lines into typed records, skipping each file's header.

    Line numbers can differ between scans, so headers are filtered by text and any later duplicates are restored.
    """
    columns = ["path", "file_name", "positions", "line_text", *keep]
    joined = skew_join(
        lines, headers, ["path"], "inner", spread_by="line_text", lookup_rows=file_count
    )
    matches_header = F.expr("block = 0 AND line_text = header_text")
    duplicate_counts = scratch.store(
        joined.filter(matches_header).groupBy(*columns).count().filter("count > 1")
    )
    duplicate_headers = duplicate_counts.withColumn(
        "count", F.expr("explode(sequence(2, count))")
    )
    data_lines = (
        joined.filter(~matches_header)
        .select(*columns)
        .union(duplicate_headers.select(*columns))
    )
    return parse_records(data_lines, TRANSACTION_FEED, keep=["file_name", *keep])


def _read_multiline_records(
    spark: SparkSession, pattern: str, headers: DataFrame, file_count: int
) -> DataFrame:
    """Read positional fields with Spark's CSV reader, then map them to columns using each file's header."""
    field_names = [
        f"field_{index}"
        for index in range(
            headers.selectExpr("max(array_max(positions))").first()[0] + 2
        )
    ]
    reader = spark.read.schema(to_ddl(dict.fromkeys(field_names, "string")))
    csv_df = reader.csv(
        pattern,
        header=True,
        multiLine=True,
        escape='"',
        lineSep="\n",
        recursiveFileLookup=True,
    )
    is_blank_line = (
        F.col(field_names[0]).rlike(r"\A *\r?\z")
        & F.coalesce(*field_names[1:]).isNull()
    )
    records = csv_df.filter(~is_blank_line.eqNullSafe(True)).select(
        F.expr("_metadata.file_path AS path"), F.array(*field_names).alias("fields")
    )
    joined = skew_join(
        records, headers, ["path"], "inner", spread_by="fields", lookup_rows=file_count
    )
    last_index = F.array_max(
        F.transform("fields", lambda field, index: F.when(field.isNotNull(), index))
    )

    def clean_field(field: Column, index: Column) -> Column:
        # With CRLF line endings, the reader leaves a trailing carriage return on the record's last field.
        has_trailing_cr = (
            F.col("has_crlf") & field.endswith("\r") & (index == last_index)
        )
        return F.trim(
            F.when(has_trailing_cr, _strip_carriage_return(field)).otherwise(field)
        )

    return typed_records(
        joined, F.transform("fields", clean_field), TRANSACTION_FEED, keep=["file_name"]
    )


def _strip_carriage_return(text: Column) -> Column:
    return F.when(text.endswith("\r"), F.left(text, F.length(text) - 1)).otherwise(text)


def _extract_headers(
    lines: DataFrame, folder: str, predicate: Callable[[Column], Column]
) -> DataFrame:
    """Return the header line and column positions of each file whose delivery name satisfies ``predicate``."""
    first_lines = (
        lines.filter("line_no.block = 0")
        .groupBy("path")
        .agg(F.expr("min(struct(line_no, line_text, crlf)) AS header"))
    )
    headers = first_lines.select(
        "path",
        delivery_name(lines.sparkSession, folder).alias("file_name"),
        F.expr("header.line_text AS header_text"),
        F.expr("header.crlf AS has_crlf"),
        column_positions("header.line_text", list(TRANSACTION_FEED)).alias("positions"),
    )
    return headers.filter(predicate(headers.file_name))
