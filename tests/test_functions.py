import math
import random
from datetime import date, datetime, timedelta, timezone
from decimal import ROUND_HALF_UP, Decimal
from hashlib import md5

import pytest
from pyspark.sql import functions as F

from finmart.functions import dates, geo, keys, numbers, text
from finmart.functions.sql import register_sql_functions
from tests.support import make_df


def evaluate(spark, schema, rows, column):
    return [row[0] for row in make_df(spark, schema, rows).select(column).collect()]


def test_surrogate_key_concatenates_columns_with_null_placeholder(spark):
    rows = [("AAPL", date(2024, 1, 2)), (None, date(2024, 1, 2)), ("é", None)]
    hash_inputs = ["AAPL-2024-01-02", "_null_-2024-01-02", "é-_null_"]
    actual = evaluate(spark, "a string, b date", rows, keys.surrogate_key("a", "b"))
    assert actual == [md5(value.encode()).hexdigest() for value in hash_inputs]


def test_foreign_key_maps_null_to_unknown_member(spark):
    actual = evaluate(
        spark,
        "card decimal(20,0)",
        [(Decimal("9" * 20),), (None,)],
        keys.foreign_key("card"),
    )
    assert actual == [md5(b"9" * 20).hexdigest(), "-1"]


@pytest.mark.parametrize(("precision", "scale"), [(10, 2), (12, 4), (12, 6), (20, 4)])
def test_double_to_decimal_rounds_string_representation_half_up(
    spark, precision, scale
):
    rng = random.Random(1)
    unscaled_values = [
        rng.randrange(-(10**digits), 10**digits)
        for digits in range(1, 14)
        for _ in range(150)
    ]
    midpoints = [
        float((Decimal(unscaled) + Decimal("0.5")).scaleb(-scale))
        for unscaled in unscaled_values
    ]
    values = [
        value
        for midpoint in midpoints
        for value in (midpoint, math.nextafter(midpoint, 0), midpoint * rng.random())
    ]

    def to_expected_decimal(value):
        rounded = Decimal(repr(value)).quantize(
            Decimal(1).scaleb(-scale), ROUND_HALF_UP
        )
        return rounded if abs(rounded) < 10 ** (precision - scale) else None

    rows = [(value,) for value in (*values, None, math.nan, -math.inf, 1e300)]
    actual = evaluate(
        spark, "x double", rows, F.expr(numbers.decimal_sql("x", precision, scale))
    )
    assert actual == [*map(to_expected_decimal, values), None, None, None, None]


def test_safe_divide_returns_null_for_zero_or_null_denominator(spark):
    quotient = numbers.safe_divide(F.col("n"), F.col("d"))
    assert evaluate(spark, "n int, d int", [(1, 3), (1, 0), (1, None)], quotient) == [
        0.333333,
        None,
        None,
    ]


def test_exact_divide_avoids_double_rounding(spark):
    # The third quotient is less than 1e-17 below a rounding midpoint.
    pairs = [
        ("0.0001", "200"),
        ("-0.0001", "200"),
        ("49.9999", "99999800.0001"),
        ("1", "0"),
    ]
    rows = [
        (Decimal(numerator), Decimal(denominator)) for numerator, denominator in pairs
    ]
    quotient = numbers.exact_divide(F.col("n"), F.col("d"), 6)
    actual = evaluate(spark, "n decimal(12,4), d decimal(12,4)", rows, quotient)
    assert actual == [Decimal("0.000001"), Decimal("-0.000001"), Decimal(0), None]


def test_cents_to_dollars_is_exact(spark):
    rows = [(12345,), (-1,), (2**63 - 1,), (None,)]
    actual = evaluate(
        spark, "cents bigint", rows, numbers.cents_to_dollars(F.col("cents"))
    )
    assert actual == [
        Decimal("123.45"),
        Decimal("-0.01"),
        Decimal("92233720368547758.07"),
        None,
    ]


def test_correlation_with_constant_column_is_null(spark):
    rows = [(0.1, 1.0), (0.1, 2.0), (0.1, 4.0)]
    assert evaluate(
        spark, "x double, y double", rows, numbers.correlation("x", "y")
    ) == [None]


def test_age_group_uses_calendar_year_difference(spark):
    birth_dates = [
        date(2000, 12, 31),
        date(2001, 1, 1),
        date(2015, 1, 1),
        date(1960, 12, 31),
        None,
    ]
    actual = evaluate(
        spark,
        "born date",
        [(day,) for day in birth_dates],
        dates.age_group("born", date(2025, 1, 1)),
    )
    assert actual == ["25-34", "18-24", "18-24", "65+", "Unknown"]


def test_weekdays_between_matches_brute_force_count(spark):
    start_dates = [date(1969, 12, 25) + timedelta(days=offset) for offset in range(16)]
    date_ranges = [
        (start, start + timedelta(days=length))
        for start in start_dates
        for length in range(1, 17)
    ]
    expected = [
        sum(
            (start + timedelta(days=n)).weekday() < 5
            for n in range(1, (end - start).days)
        )
        for start, end in date_ranges
    ]
    assert (
        evaluate(spark, "a date, b date", date_ranges, dates.weekdays_between("a", "b"))
        == expected
    )


def test_timestamp_in_dst_gap_is_not_shifted(spark):
    dst_gap_time = datetime(2025, 3, 9, 2, 30, 0, 250)
    timestamp_col = dates.timestamp_ntz_literal(dst_gap_time)
    row = (
        spark.range(1)
        .select(
            dates.epoch_micros(timestamp_col),
            dates.hour_start(timestamp_col),
            dates.format_timestamp(timestamp_col),
        )
        .first()
    )
    expected_micros = dates.micros(dst_gap_time - datetime(1970, 1, 1))
    assert tuple(row) == (
        expected_micros,
        datetime(2025, 3, 9, 2),
        "2025-03-09 02:30:00",
    )


def test_timestamp_ntz_literal_rejects_timezone_aware_datetime(spark):
    with pytest.raises(ValueError, match="without a zone"):
        dates.timestamp_ntz_literal(datetime(2025, 1, 1, tzinfo=timezone.utc))


def test_great_circle_distance_requires_valid_coordinates(spark):
    rows = [
        (0.0, 0.0, 0.0, 180.0),
        (10.0, 5.0, 10.0, 5.0),
        (91.0, 0.0, 0.0, 0.0),
        (float("nan"), 0.0, 0.0, None),
    ]
    actual = evaluate(
        spark,
        "a double, b double, c double, d double",
        rows,
        geo.great_circle_km("a", "b", "c", "d"),
    )
    assert actual == [pytest.approx(20015.087), 0, None, None]


def test_degree_cell_floors_valid_coordinates(spark):
    rows = [(-86.2,), (180.0,), (180.5,), (float("nan"),), (1e300,)]
    assert evaluate(spark, "x double", rows, geo.degree_cell("x")) == [
        -87,
        180,
        None,
        None,
        None,
    ]


def test_masking_preserves_length_and_last_four_digits(spark):
    rows = [(Decimal(1234567),), (Decimal(123),), (None,)]
    assert evaluate(
        spark, "n decimal(20,0)", rows, text.mask_all_but_last(F.col("n"))
    ) == ["***4567", "123", None]


@pytest.mark.parametrize(
    ("call", "twin"),
    [
        ("surrogate_key(n)", lambda: keys.surrogate_key("n")),
        ("coalesce_key(n)", lambda: keys.coalesce_key(F.col("n").cast("string"))),
        ("safe_divide(1, n)", lambda: numbers.safe_divide(F.lit(1), F.col("n"))),
        ("cents_to_dollars(n)", lambda: numbers.cents_to_dollars(F.col("n"))),
        ("mask_card(n)", lambda: text.mask_all_but_last(F.col("n"))),
    ],
)
def test_sql_functions_match_column_api_equivalents(spark, call, twin):
    register_sql_functions(spark)
    rows = [(None,), (0,), (-3,), (1234567,)]
    assert evaluate(spark, "n bigint", rows, F.expr(call)) == evaluate(
        spark, "n bigint", rows, twin()
    )
