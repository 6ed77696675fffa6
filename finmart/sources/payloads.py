"""Read and parse landed JSON responses from the price and exchange-rate feeds.

Parsing adds a ``rejection`` column: null for accepted payloads, otherwise the rejection reason. A rejected
payload produces no rows and never affects other payloads.
"""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from finmart.operators.frames import create_empty_df, ensure_parallelism
from finmart.schemas import INPUT_TABLES, to_ddl
from finmart.sources.seeds import read_strict_csv
from finmart.storage import files
from finmart.storage.table import Table

log = logging.getLogger(__name__)

BASE_CURRENCY = "EUR"
MANIFEST = "manifest.csv"
PRICE_FIELDS = ("open", "high", "low", "close", "adj_close")


@dataclass(frozen=True)
class PayloadCounts:
    """Counts of accepted and rejected payloads."""

    accepted: int
    rejected: int


def read_payloads(spark: SparkSession, path: str, table_name: str) -> DataFrame:
    """Read the landed payloads for an input table, or return an empty DataFrame if ``path`` does not exist.

    A directory with a ``MANIFEST`` stores each response as a plain ``.json`` file. The manifest provides
    ``file_name`` and the table's other columns; a listed file that is missing gets an empty body. Otherwise, a
    path ending in ``.json`` is read as JSON (one payload or an array per file), and any other path as Parquet.
    """
    columns = INPUT_TABLES[table_name]
    if not files.exists(spark, path):
        log.warning("nothing has landed at %s", path)
        return create_empty_df(spark, columns)
    if files.exists(spark, f"{path}/{MANIFEST}"):
        return _read_response_files(spark, path, columns)
    reader = spark.read.schema(to_ddl(columns))
    if path.rstrip("/").endswith(".json"):
        return reader.json(path, multiLine=True, mode="FAILFAST")
    return reader.parquet(path)


def parse_price_payloads(payloads_df: DataFrame) -> DataFrame:
    """Parse price payloads, adding typed ``bars`` and a ``rejection`` reason.

    JSON keys are matched ignoring case and surrounding spaces. A bar's date is the first ten characters of its
    timestamp, which is the exchange-local date; time zone conversion would shift European bars back a day.
    """

    def get_field_sql(name: str) -> str:
        return f"get(bar.items, CAST(array_position(bar.names, '{name}') AS int) - 1)"

    def cast_numeric_field_sql(name: str, data_type: str) -> str:
        # to_json keeps the quotes around strings, so only JSON numbers cast successfully.
        return f"try_cast(to_json({get_field_sql(name)}) AS {data_type})"

    normalized_keys_sql = (
        "transform(map_keys(bar), name -> replace(lower(trim(name)), ' ', '_'))"
    )
    bars_sql = f"transform(content, bar -> struct({normalized_keys_sql} AS names, map_values(bar) AS items))"
    field_exprs = [
        f"left(try_cast({get_field_sql('date')} AS string), 10) AS day",
        *(
            f"{cast_numeric_field_sql(name, 'double')} AS `{name}`"
            for name in PRICE_FIELDS
        ),
        f"{cast_numeric_field_sql('volume', 'decimal(38,18)')} AS volume",
    ]
    parsed_df = _parse_body(
        payloads_df, "array<map<string, variant>>", allow_nan=True
    ).selectExpr(
        *payloads_df.columns,
        "rejection",
        f"transform({bars_sql}, bar -> struct({', '.join(field_exprs)})) AS bars",
    )
    has_invalid_date = f"exists(bars, bar -> {_parse_date_sql('bar.day')} IS NULL)"
    return parsed_df.withColumn(
        "rejection",
        F.expr(f"coalesce(rejection, if({has_invalid_date}, 'invalid date', NULL))"),
    )


def explode_price_bars(parsed_df: DataFrame) -> DataFrame:
    """Explode accepted price payloads into one row per bar, numbered from 1 within each payload."""
    bars_df = parsed_df.selectExpr(
        "payload_id",
        "ticker",
        "fetched_at",
        "posexplode(if(rejection IS NULL, bars, NULL)) AS (place, bar)",
    )
    return bars_df.selectExpr(
        "payload_id",
        "place + 1 AS bar_no",
        "ticker",
        "fetched_at",
        "CAST(bar.day AS date) AS `date`",
        *(f"bar.`{name}`" for name in PRICE_FIELDS),
        "CASE WHEN bar.volume = floor(bar.volume) THEN try_cast(bar.volume AS bigint) END AS volume",
    )


def parse_fx_payloads(payloads_df: DataFrame) -> DataFrame:
    """Parse exchange-rate payloads, adding ``rates`` keyed by date and currency and a ``rejection`` reason."""
    parsed_df = _parse_body(
        payloads_df, "struct<rates: map<string, map<string, double>>>", allow_nan=False
    )
    rejection_sql = f"""
        CASE WHEN rejection IS NOT NULL THEN rejection
             WHEN exists(map_values(content.rates), quotes -> quotes IS NULL) THEN 'unexpected shape'
             WHEN exists(map_keys(content.rates), day -> {_parse_date_sql("day")} IS NULL) THEN 'invalid date' END"""
    return parsed_df.selectExpr(
        *payloads_df.columns, f"{rejection_sql} AS rejection", "content.rates"
    )


def explode_fx_rates(parsed_df: DataFrame) -> DataFrame:
    """Explode accepted payloads into one row per date and currency, labeled with the requested base currency.

    If an object has duplicate date or currency keys, the last value is kept, as in most JSON parsers.
    """
    rates_df = parsed_df.selectExpr(
        "payload_id", "fetched_at", "if(rejection IS NULL, rates, NULL) AS rates"
    )
    daily_df = rates_df.selectExpr(
        "payload_id",
        "fetched_at",
        f"inline({_deduplicate_map_entries_sql('rates')}) AS (day, quotes)",
    )
    return daily_df.selectExpr(
        "*",
        f"inline({_deduplicate_map_entries_sql('quotes')}) AS (target_currency, rate)",
    ).selectExpr(
        "payload_id",
        "fetched_at",
        f"'{BASE_CURRENCY}' AS base_currency",
        "target_currency",
        "CAST(day AS date) AS `date`",
        "rate",
    )


def quarantine(parsed_df: DataFrame, table: Table) -> PayloadCounts:
    """Overwrite ``table`` with the rejected payloads, including bodies and reasons, and warn if there are any."""
    observation = Observation()
    payloads_df = parsed_df.drop("bars", "rates").observe(
        observation, F.expr("count(*) AS payloads")
    )
    rejected_count = table.overwrite(payloads_df.filter("rejection IS NOT NULL"))
    if rejected_count:
        log.warning(
            "%d payloads were rejected; they are listed in %s",
            rejected_count,
            table.path,
        )
    return PayloadCounts(
        accepted=observation.get["payloads"] - rejected_count, rejected=rejected_count
    )


def _read_response_files(
    spark: SparkSession, directory: str, columns: dict[str, str]
) -> DataFrame:
    manifest_columns = {
        "file_name": "string",
        **{name: data_type for name, data_type in columns.items() if name != "body"},
    }
    raw_df = spark.read.schema("value string").text(
        directory, wholetext=True, pathGlobFilter="*.json"
    )
    bodies_df = raw_df.selectExpr(
        "url_decode(replace(_metadata.file_name, '+', '%2B')) AS file_name", "value"
    )
    joined_df = read_strict_csv(
        spark, f"{directory}/{MANIFEST}", manifest_columns
    ).join(bodies_df, "file_name", "left")
    return joined_df.withColumn("body", F.expr("coalesce(value, '')")).select(*columns)


def _deduplicate_map_entries_sql(map_sql: str) -> str:
    """Build SQL for the entries of a map parsed from JSON, keeping only the last occurrence of each key."""
    entries = f"map_entries({map_sql})"
    keys = f"map_keys({map_sql})"
    deduplicated = f"filter({entries}, (entry, place) -> array_position(reverse({keys}), entry.key) = size({keys}) - place)"
    return f"if(size(array_distinct({keys})) = size({keys}), {entries}, {deduplicated})"


def _parse_body(payloads_df: DataFrame, schema_ddl: str, allow_nan: bool) -> DataFrame:
    """Parse each body into ``content`` using ``schema_ddl``, setting ``rejection`` if it does not conform.

    The body is parsed inside a wrapper object. Otherwise, trailing text would be ignored and a single
    object would be accepted as an array. To catch trailing text that validly continues the wrapper object,
    the body must also parse as the only element of an array.
    """
    parsed_wrapper = F.from_json(
        F.concat(F.lit('{"content":'), "body", F.lit(',"complete":true}')),
        f"content {schema_ddl}, complete boolean, malformed string",
        {
            "columnNameOfCorruptRecord": "malformed",
            "allowSingleQuotes": "false",
            "allowNonNumericNumbers": str(allow_nan).lower(),
        },
    )
    value_count_sql = "json_array_length('[' || regexp_replace(body, 'NaN|[+]?(Infinity|INF)', '0') || ']')"
    rejection_sql = f"""
        CASE WHEN body IS NULL THEN 'no body'
             WHEN _outer.complete IS NULL OR NOT {value_count_sql} <=> 1 THEN 'not complete JSON'
             WHEN _outer.malformed IS NOT NULL OR _outer.content IS NULL THEN 'unexpected shape' END"""
    return (
        ensure_parallelism(payloads_df)
        .withColumn("_outer", parsed_wrapper)
        .selectExpr(
            *payloads_df.columns, "_outer.content", f"{rejection_sql} AS rejection"
        )
    )


def _parse_date_sql(expr: str) -> str:
    return rf"CASE WHEN {expr} RLIKE r'\A\d{{4}}-\d\d-\d\d\z' THEN try_cast({expr} AS date) END"
