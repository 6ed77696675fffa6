"""SQL versions of the most common column functions. Spark inlines them, so they add no runtime overhead."""

from pyspark.sql import SparkSession

from finmart.functions.keys import NULL_TOKEN, UNKNOWN_KEY

# Maps each function signature to its body.
SQL_FUNCTIONS = {
    "surrogate_key(natural_key STRING)": f"md5(coalesce(natural_key, '{NULL_TOKEN}'))",
    "coalesce_key(foreign_key STRING)": f"coalesce(foreign_key, '{UNKNOWN_KEY}')",
    "safe_divide(numerator DOUBLE, denominator DOUBLE)": "round(try_divide(numerator, denominator), 6)",
    "cents_to_dollars(cents DECIMAL(19, 0))": "CAST(cents / 100 AS DECIMAL(19, 2))",
    "mask_card(card STRING)": "lpad(right(card, 4), length(card), '*')",
}


def register_sql_functions(spark: SparkSession) -> None:
    """Register ``SQL_FUNCTIONS`` as session-scoped temporary functions."""
    for signature, body in SQL_FUNCTIONS.items():
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {signature} RETURN {body}")
