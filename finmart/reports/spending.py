"""Reports on card spending and fraud.

Transactions are heavily skewed by card and merchant, so facts are pre-aggregated by key before dimension joins.
"""

from datetime import timedelta
from itertools import pairwise

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from finmart.functions.dates import month_start
from finmart.functions.geo import degree_cell, great_circle_km
from finmart.functions.numbers import safe_divide
from finmart.functions.text import mask_all_but_last
from finmart.models.calendar import DEFAULT_CALENDAR, Calendar
from finmart.models.customers import with_customer_version
from finmart.operators.skew import find_hot_keys, skew_join
from finmart.operators.trailing import add_rolling_aggregates

# Lower bounds of the distance bands, in kilometres.
DISTANCE_BANDS = (0, 10, 50, 200, 1000)
VELOCITY_SPANS = {"1h": timedelta(hours=1), "24h": timedelta(hours=24)}

_MEASURES = ("transaction_count", "total_amount", "fraud_count")


def transaction_volume(
    transactions: DataFrame, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Return daily and monthly transaction counts and amounts within the calendar's date range."""
    periods = transactions.filter(calendar.holds("transaction_date")).selectExpr(
        "stack(2, 'day', transaction_date, 'month', trunc(transaction_date, 'month')) AS (grain, period_start)",
        "transaction_amount",
    )
    return periods.groupBy("grain", "period_start").agg(
        F.expr("count(*) AS transaction_count"),
        F.expr("sum(transaction_amount) AS total_amount"),
    )


def fraud_rate_trend(
    transactions: DataFrame, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Return spending and fraud rate by calendar month and category."""
    grouped = transactions.filter(calendar.holds("transaction_date")).groupBy(
        F.expr("year(transaction_date) AS year_number"),
        F.expr("month(transaction_date) AS month_number"),
        "category",
    )
    return _aggregate_measures(grouped).withColumn("fraud_rate", _fraud_rate(places=6))


def top_categories(
    transactions: DataFrame, merchants: DataFrame, top: int = 10
) -> DataFrame:
    """Return the ``top`` categories by spending, using the category from the merchant dimension."""
    merchant_totals = _aggregate_measures(transactions.groupBy("merchant_key"))
    categorized = merchant_totals.join(
        merchants.select("merchant_key", "category"), "merchant_key", "left"
    )
    order = (F.desc_nulls_last("total_amount"), F.asc_nulls_last("category"))
    top_n = (
        _roll_up_measures(categorized.groupBy("category"), "count(*) AS merchant_count")
        .orderBy(*order)
        .limit(top)
    )
    return top_n.select(
        F.row_number().over(Window.orderBy(*order)).alias("category_rank"),
        "category",
        "transaction_count",
        "merchant_count",
        "total_amount",
    )


def geo_activity(transactions: DataFrame, customers: DataFrame) -> DataFrame:
    """Aggregate spending and fraud by the state and one-degree grid cell of the customer's current address."""
    grouped = _aggregate_by_customer(transactions, customers).groupBy(
        "state",
        degree_cell("latitude").alias("lat_cell"),
        degree_cell("longitude").alias("long_cell"),
    )
    return _roll_up_measures(grouped).withColumn("fraud_rate", _fraud_rate())


def customer_segments(transactions: DataFrame, customers: DataFrame) -> DataFrame:
    """Aggregate customer counts, spending and fraud by current age group and gender."""
    segments = _aggregate_by_customer(transactions, customers).groupBy(
        "age_group", "gender"
    )
    return _roll_up_measures(
        segments, "count(card_number) AS customer_count"
    ).withColumn("fraud_rate", _fraud_rate())


def fraud_by_historic_state(
    transactions: DataFrame, history: DataFrame, customers: DataFrame
) -> DataFrame:
    """Aggregate spending and fraud by year and the customer's state at transaction time.

    ``moved_count`` counts the transactions for which that state differs from the customer's current state.
    """
    versioned = with_customer_version(transactions, history, ["valid_from", "state"])
    card_totals = _aggregate_measures(
        versioned.filter("valid_from IS NOT NULL").groupBy(
            "card_number", F.expr("year(transaction_at) AS year_number"), "state"
        )
    )
    enriched = card_totals.join(
        customers.selectExpr("card_number", "state AS state_now"), "card_number", "left"
    )
    moved_count_expr = (
        "sum(if(state <=> state_now, 0, transaction_count)) AS moved_count"
    )
    return _roll_up_measures(
        enriched.groupBy("year_number", "state"), moved_count_expr
    ).select(
        "year_number",
        "state",
        *_MEASURES,
        _fraud_rate().alias("fraud_rate"),
        "moved_count",
    )


def transaction_cube(transactions: DataFrame, customers: DataFrame) -> DataFrame:
    """Build a cube of totals and exact distinct card counts over month, category and current customer state.

    ``rollup_level`` is a bitmask of the rolled-up dimensions: 4 for month, 2 for category and 1 for state.
    Each card belongs to one state, so card counts are additive across states. Only month and category need
    to be rolled up per card; state is rolled up last, on the small aggregated result.
    """
    dimension_cols = ("month_start", "category")
    card_totals = _aggregate_measures(
        transactions.groupBy(
            "customer_key",
            month_start("transaction_date").alias("month_start"),
            "category",
        )
    )
    customer_states = customers.selectExpr(
        "customer_key", "state", "card_number IS NOT NULL AS is_card"
    )
    card_cols = ("customer_key", "state", "is_card")
    grouping_sets = [
        [*card_cols, *subset]
        for subset in (dimension_cols, dimension_cols[:1], dimension_cols[1:], ())
    ]
    rolled_up = _roll_up_measures(
        card_totals.join(customer_states, "customer_key", "left").groupingSets(
            grouping_sets, *card_cols, *dimension_cols
        ),
        "CAST(grouping(month_start) * 4 + grouping(category) * 2 AS int) AS rollup_level",
    )
    state_totals = _roll_up_measures(
        rolled_up.groupBy("rollup_level", *dimension_cols, "state"),
        "count_if(is_card) AS cards",
    )
    with_state_rollup = state_totals.selectExpr(
        "stack(2, rollup_level, state, rollup_level + 1, NULL) AS (rollup_level, state)",
        *dimension_cols,
        *_MEASURES,
        "cards",
    )
    group_cols = ("rollup_level", *dimension_cols, "state")
    return _roll_up_measures(
        with_state_rollup.groupBy(*group_cols), "sum(cards) AS card_count"
    ).select(*group_cols, *_MEASURES, "card_count")


def card_velocity(transactions: DataFrame) -> DataFrame:
    """Return rolling 1-hour and 24-hour card activity for each transaction with a non-null card and timestamp."""
    output_cols = ("trans_num", "card_number", "transaction_at")
    events = transactions.select(*output_cols, "transaction_amount").dropna(
        subset=["card_number", "transaction_at"]
    )
    activity = add_rolling_aggregates(
        events, "card_number", "transaction_at", "transaction_amount", VELOCITY_SPANS
    )
    return activity.selectExpr(
        *output_cols,
        "count_1h",
        "count_24h",
        "CAST(sum_24h AS decimal(20,2)) AS amount_24h",
        "seconds_since_previous",
    )


def fraud_by_distance(staged_transactions: DataFrame) -> DataFrame:
    """Aggregate spending and fraud by home-to-merchant distance band, using each transaction's coordinates."""
    distance_km = great_circle_km(
        "latitude", "longitude", "merchant_latitude", "merchant_longitude"
    )
    when_clauses = " ".join(
        f"WHEN km < {high} THEN '{low}-{high}'"
        for low, high in pairwise(DISTANCE_BANDS)
    )
    band_expr = f"CASE WHEN km IS NULL THEN 'unknown' {when_clauses} ELSE '{DISTANCE_BANDS[-1]}+' END AS distance_band"
    grouped = staged_transactions.withColumn("km", distance_km).groupBy(
        F.expr(band_expr)
    )
    return _aggregate_measures(grouped).withColumn("fraud_rate", _fraud_rate())


def masked_extract(
    transactions: DataFrame, customers: DataFrame, merchants: DataFrame
) -> DataFrame:
    """Return a denormalized transaction extract with all but the last four digits of each card masked.

    ``customer_key`` is excluded because the card number could be recovered from it by brute force.
    """
    enriched = transactions
    for dimension, join_key, attributes in (
        (merchants, "merchant_key", ["merchant_name"]),
        (customers, "customer_key", ["state", "age_group"]),
    ):
        lookup = dimension.select(join_key, *attributes)
        hot_keys = find_hot_keys(transactions, [join_key])
        enriched = skew_join(
            enriched.drop(*attributes),
            lookup,
            [join_key],
            "left",
            spread_by="transaction_key",
            hot=hot_keys,
        )
    return enriched.select(
        "transaction_key",
        "transaction_date",
        mask_all_but_last(F.col("card_number")).alias("masked_card"),
        "merchant_name",
        "category",
        "state",
        "age_group",
        "transaction_amount",
        "is_fraud",
    )


def _aggregate_measures(transactions: GroupedData) -> DataFrame:
    """Compute the additive measures for each group of transactions."""
    return transactions.agg(
        F.expr("count(*) AS transaction_count"),
        F.expr("sum(transaction_amount) AS total_amount"),
        F.expr("count_if(is_fraud = 1) AS fraud_count"),
    )


def _roll_up_measures(totals: GroupedData, *extra_aggs: str) -> DataFrame:
    """Roll up ``_aggregate_measures`` output to a coarser grain, with the SQL aggregates ``extra_aggs`` first."""
    return totals.agg(
        *map(F.expr, extra_aggs),
        F.expr("sum(transaction_count) AS transaction_count"),
        F.expr("CAST(sum(total_amount) AS decimal(20,2)) AS total_amount"),
        F.expr("sum(fraud_count) AS fraud_count"),
    )


def _fraud_rate(places: int | None = None) -> Column:
    return safe_divide(F.col("fraud_count"), F.col("transaction_count"), places)


def _aggregate_by_customer(transactions: DataFrame, customers: DataFrame) -> DataFrame:
    return _aggregate_measures(transactions.groupBy("customer_key")).join(
        customers, "customer_key", "left"
    )
