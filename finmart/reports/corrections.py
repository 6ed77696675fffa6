"""Reports on how resent and late-arriving transactions changed previously reported figures.

The fact table holds only the latest version of each transaction, so these reports read the raw table.
"""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from finmart.functions.dates import month_start, timestamp_ntz_literal
from finmart.models.staging import TRANSACTIONS
from finmart.schemas import LOADED_AT, SOURCE_LOADED_AT

# Month-end close takes effect at the start of this day of the following month.
CLOSING_DAY = 5

_TRACKED_COLUMNS = ("transaction_at", "transaction_amount", "category", "is_fraud")


def transaction_corrections(raw_transactions: DataFrame) -> DataFrame:
    """Build a change log of the loads that altered a transaction's timestamp, amount, category or fraud label.

    Rows with a null ``trans_num`` are excluded.
    """
    keyed_transactions = raw_transactions.filter("trans_num IS NOT NULL")
    versions = TRANSACTIONS.stage(
        keyed_transactions,
        ["trans_num", SOURCE_LOADED_AT, *_TRACKED_COLUMNS],
        each_load=True,
    )
    load_window = Window.partitionBy("trans_num").orderBy(SOURCE_LOADED_AT)
    changed_columns = (
        F.when(~F.equal_null(column, f"before.{column}"), column)
        for column in _TRACKED_COLUMNS
    )
    return (
        versions.withColumn(
            "before",
            F.lag(F.struct(SOURCE_LOADED_AT, *_TRACKED_COLUMNS)).over(load_window),
        )
        .filter("before IS NOT NULL")
        .select(
            "trans_num",
            F.col(SOURCE_LOADED_AT).alias("corrected_at"),
            F.col(f"before.{SOURCE_LOADED_AT}").alias("previous_loaded_at"),
            F.concat_ws(",", *changed_columns).alias("changed_columns"),
            F.expr("transaction_amount - before.transaction_amount AS amount_change"),
            F.expr("before.is_fraud AS previous_is_fraud"),
            "is_fraud",
        )
        .filter("changed_columns <> ''")
    )


def revenue_restatements(
    raw_transactions: DataFrame, as_of: datetime, closing_day: int = CLOSING_DAY
) -> DataFrame:
    """Compare each month's transaction count and revenue at month-end close with their values at ``as_of``.

    The reported figures and the restatement are null for months that are still open at ``as_of``.
    """
    loaded = raw_transactions.filter(F.col(LOADED_AT) <= timestamp_ntz_literal(as_of))
    columns = ["trans_num", SOURCE_LOADED_AT, "transaction_date", "transaction_amount"]
    month = month_start("transaction_date")
    versions = TRANSACTIONS.stage(loaded, columns, each_load=True).withColumns(
        {
            "replaced_at": F.lead(SOURCE_LOADED_AT).over(
                Window.partitionBy("trans_num").orderBy(SOURCE_LOADED_AT)
            ),
            "month_start": month,
            "closed_at": F.date_add(F.add_months(month, 1), closing_day - 1).cast(
                "timestamp_ntz"
            ),
        }
    )
    is_current = "replaced_at IS NULL"
    is_reported = (
        f"{SOURCE_LOADED_AT} < closed_at AND ({is_current} OR replaced_at >= closed_at)"
    )
    sum_template = "coalesce(sum(transaction_amount) FILTER (WHERE {}), 0)"
    return (
        versions.filter(f"month_start IS NOT NULL AND ({is_current} OR {is_reported})")
        .withColumn("is_closed", F.col("closed_at") <= timestamp_ntz_literal(as_of))
        .groupBy("month_start", "closed_at", "is_closed")
        .agg(
            F.expr(f"if(is_closed, count_if({is_reported}), NULL) AS reported_count"),
            F.expr(f"count_if({is_current}) AS current_count"),
            F.expr(
                f"if(is_closed, {sum_template.format(is_reported)}, NULL) AS reported_amount"
            ),
            F.expr(f"{sum_template.format(is_current)} AS current_amount"),
        )
        .selectExpr(
            "*",
            "CAST(current_amount - reported_amount AS decimal(20,2)) AS restated_by",
        )
    )
