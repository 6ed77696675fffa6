from datetime import date, datetime
from decimal import Decimal

import pytest

from finmart.models import dimensions, facts
from finmart.models.calendar import Calendar, dim_dates
from finmart.models.staging import MARKET_PRICES, TRANSACTIONS
from finmart.sources.exports import read_export
from tests.support import to_multiset, make_input_table, raw_transactions

LOAD_TIME = datetime(2025, 6, 1)


def test_merchant_prefix_is_removed_before_trimming(spark):
    expected_by_raw_name = {
        "fraud_Acme ": "Acme",
        "FRAUD_Acme": "Acme",
        "Fraudster": "ter",
        " fraud_Acme": "fraud_Acme",
        "fraud": "fraud",
        "fraud_": "",
        "\tAcme": "\tAcme",
    }
    cleaned_df = TRANSACTIONS.clean(
        raw_transactions(spark, *({"merchant": name} for name in expected_by_raw_name))
    )
    assert [row.merchant_name for row in cleaned_df.collect()] == list(
        expected_by_raw_name.values()
    )


def test_amounts_round_to_cents_from_string_representation(spark):
    amounts = [1.005, -2.675, 99999999.994, 99999999.995, float("nan"), float("inf")]
    cleaned_df = TRANSACTIONS.clean(
        raw_transactions(spark, *({"amt": amount} for amount in amounts))
    )
    expected = [
        Decimal("1.01"),
        Decimal("-2.68"),
        Decimal("99999999.99"),
        None,
        None,
        None,
    ]
    assert [row.transaction_amount for row in cleaned_df.collect()] == expected


@pytest.mark.parametrize("partitions", [1, 3])
def test_deduplication_keeps_latest_version_regardless_of_partitioning(
    spark, partitions
):
    raw_df = raw_transactions(
        spark,
        {"amt": 99.0},
        {"amt": None, "_loaded_at": LOAD_TIME},
        {"amt": 5.0, "_loaded_at": LOAD_TIME},
        {"amt": 5.0, "_loaded_at": LOAD_TIME, "is_fraud": 1},
    )
    staged_df = TRANSACTIONS.stage(raw_df.repartition(partitions))
    assert to_multiset(
        staged_df.select("transaction_amount", "is_fraud")
    ) == to_multiset([(Decimal(5), 1)])


def test_staging_prunes_columns_without_changing_results(spark, rough_export, capsys):
    raw_df = read_export(spark, rough_export, "raw_transactions")
    columns = ["transaction_date", "transaction_amount"]
    pruned_df = TRANSACTIONS.stage(raw_df, columns)
    assert to_multiset(pruned_df) == to_multiset(
        TRANSACTIONS.stage(raw_df).select(columns)
    )
    pruned_df.explain("formatted")
    assert "merchant" not in capsys.readouterr().out


def test_unmatched_fact_rows_are_kept_with_unknown_member_key(spark):
    unmatched_row = {
        "cc_num": None,
        "merchant": None,
        "trans_date_trans_time": datetime(2018, 12, 31),
    }
    staged_df = TRANSACTIONS.stage(raw_transactions(spark, unmatched_row))
    currencies_df = dimensions.dim_currencies(
        make_input_table(spark, "currency_codes", [("EUR", "Euro", "Europe")])
    )
    fact_df = facts.fact_transactions(staged_df, dim_dates(spark), currencies_df)
    assert to_multiset(
        fact_df.select("date_key", "currency_key", "customer_key", "merchant_key")
    ) == to_multiset([("-1",) * 4])


def test_daily_return_uses_previous_bar_across_date_gaps(spark):
    close_by_day = {1: 100.0, 2: 110.0, 9: 0.0, 10: 50.0, 11: None, 12: 60.0}
    raw_rows = [
        {
            "ticker": "t",
            "date": date(2025, 1, day),
            "close": close,
            "_loaded_at": LOAD_TIME,
        }
        for day, close in close_by_day.items()
    ]
    bars_df = facts.PRICE_SERIES.resolve(
        MARKET_PRICES.stage(make_input_table(spark, "raw_prices", raw_rows))
    )
    daily_returns = [
        row.daily_return
        for row in facts.price_measures(bars_df).orderBy("price_date").collect()
    ]
    assert daily_returns == [None, 0.1, -1.0, None, None, None]


def test_calendar_end_date_is_exclusive(spark):
    dates_df = dim_dates(spark, Calendar(date(2020, 12, 31), date(2021, 1, 3)))
    assert to_multiset(
        dates_df.select("day_of_week", "week_of_year", "is_year_end", "is_trading_day")
    ) == to_multiset([(3, 53, True, True), (4, 53, False, True), (5, 53, False, False)])
