"""Reports on card retention, churn and migration between states."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from finmart.functions.dates import month_start


def card_retention(transactions: DataFrame) -> DataFrame:
    """Compute monthly retention for card cohorts, defined by the month of first use.

    Transactions are first deduplicated by card and month, so each card's window is bounded by the calendar.
    """
    card_months = (
        transactions.select(
            "card_number", month_start("transaction_date").alias("month")
        )
        .dropna()
        .distinct()
    )
    cohorts = (
        card_months.withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("card_number"))
        )
        .groupBy(
            "cohort_month",
            F.expr("CAST(months_between(month, cohort_month) AS int) AS months_later"),
        )
        .agg(F.expr("count(*) AS active_cards"))
    )
    with_cohort_size = cohorts.withColumn(
        "cohort_size", F.max("active_cards").over(Window.partitionBy("cohort_month"))
    )
    return with_cohort_size.selectExpr("*", "active_cards / cohort_size AS retention")


def customer_flows(history: DataFrame) -> DataFrame:
    """Count the cards that joined, moved or lapsed per snapshot run and state, with a running card count.

    A card that reappears after a gap counts as ``joined`` again. Job changes and moves within a state are ignored.
    """
    version_window = Window.partitionBy("card_number").orderBy("valid_from")
    version = F.struct("state", "valid_from", "valid_to")
    inflow_sql = """
        CASE WHEN NOT (earlier.valid_to <=> valid_from) THEN 'joined'
             WHEN NOT (earlier.state <=> state) THEN 'moved_in' END"""
    outflow_sql = """
        CASE WHEN NOT (later.valid_from <=> valid_to) THEN 'lapsed'
             WHEN NOT (later.state <=> state) THEN 'moved_out' END"""
    flows = (
        history.withColumns(
            {
                "earlier": F.lag(version).over(version_window),
                "later": F.lead(version).over(version_window),
            }
        )
        .selectExpr(
            "state",
            f"stack(2, valid_from, {inflow_sql}, valid_to, {outflow_sql}) AS (run_time, flow)",
        )
        .dropna(subset=["run_time", "flow"])
        .groupBy("run_time", "state")
        .agg(
            *(
                F.count_if(F.col("flow") == flow).alias(flow)
                for flow in ("joined", "moved_in", "moved_out", "lapsed")
            )
        )
    )
    return flows.selectExpr(
        "*",
        "sum(joined + moved_in - moved_out - lapsed) OVER (PARTITION BY state ORDER BY run_time) AS card_count",
    )
