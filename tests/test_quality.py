"""Verify that each type of data quality check fails on invalid data and passes on valid data."""

from datetime import date, datetime, timedelta
from pathlib import Path
from types import SimpleNamespace

import pytest

from finmart.quality import checks, raw_tables, reconciliation, suites, violations
from finmart.warehouse import Warehouse
from tests.support import to_multiset, make_df, raw_transactions

NOW = datetime(2025, 12, 3, 6)
QUALITY_CHECKS = [
    *checks.not_null("fact", "parent"),
    checks.unique("fact", "id"),
    checks.accepted_values("fact", "flag", ["y", "it's"]),
    checks.relationship("fact", "parent", "dimension", "key"),
    checks.count_match("fact", "dimension"),
    checks.Check("fact", "id", "positive", rows="id <= 0"),
]


def run_quality_checks(spark, fact_rows, dimension_keys):
    tables = {"fact": make_df(spark, "id int, flag string, parent string", fact_rows)}
    if dimension_keys is not None:
        tables["dimension"] = make_df(
            spark, "key string", [(key,) for key in dimension_keys]
        )
    return checks.run_checks(
        spark, lambda name: tables.get(name) or spark.table(name), QUALITY_CHECKS
    )


@pytest.mark.parametrize(
    ("rows", "keys"), [([(1, "it's", "a"), (2, None, "a")], "ab"), ([], "")]
)
def test_valid_and_empty_tables_pass(spark, rows, keys):
    results = run_quality_checks(spark, rows, keys)
    assert to_multiset(results.select("failures", "passed")) == {
        (0, True): len(QUALITY_CHECKS)
    }
    checks.require_passed(results)


def test_counts_violations_per_check(spark):
    rows = [
        (0, "Y", "x"),
        (0, "Y", "x"),
        (0, "", "y"),
        (None, "y", None),
        (None, "y", "a"),
    ]
    results = run_quality_checks(spark, rows, "aa")
    assert dict(results.select("check_name", "failures").collect()) == {
        "not_null": 1,
        "unique": 1,
        "accepted_values": 2,
        "relationships": 3,
        "count_match": 1,
        "positive": 3,
    }
    with pytest.raises(checks.ChecksFailed, match="6 data checks"):
        checks.require_passed(results)


def test_missing_table_fails_only_dependent_checks(spark):
    failed_checks = run_quality_checks(spark, [(1, "y", "a")], None).filter(
        "NOT passed"
    )
    assert dict(failed_checks.select("check_name", "failures").collect()) == {
        "relationships": None,
        "count_match": None,
    }


def test_suites_have_no_duplicate_checks():
    staging_checks = suites.staging_checks()
    mart_checks = suites.mart_checks(date(2025, 12, 3))
    assert (len(staging_checks), len(mart_checks)) == (29, 55)
    assert (
        len(
            {
                (check.table, check.column, check.name)
                for check in staging_checks + mart_checks
            }
        )
        == 84
    )


def test_count_mismatch_is_reported_only_when_counts_differ(spark):
    assert violations.find_count_mismatch(spark.range(3), spark.range(3)).isEmpty()
    assert to_multiset(
        violations.find_count_mismatch(spark.range(0), spark.range(2))
    ) == to_multiset([(0, 2, -2)])


def test_freshness_thresholds_are_inclusive(spark):
    ages = {
        "week": timedelta(days=7, milliseconds=900),
        "over a week": timedelta(days=7, seconds=1),
        "month": timedelta(days=30),
        "over a month": timedelta(days=31),
        "future": timedelta(seconds=-1.5),
    }
    tables = {
        name: make_df(spark, "_loaded_at timestamp_ntz", [(NOW - age,)])
        for name, age in ages.items()
    }
    results = raw_tables.check_freshness(
        {**tables, "empty": tables["week"].limit(0)}, NOW
    )
    assert {
        row.table_name: (row.age_seconds, row.status) for row in results.collect()
    } == {
        "week": (604800, "pass"),
        "over a week": (604801, "warn"),
        "month": (2592000, "warn"),
        "over a month": (2678400, "error"),
        "future": (-1, "pass"),
        "empty": (None, "error"),
    }


def test_smoke_test_reports_schema_drift(spark, caplog):
    valid_df = raw_transactions(spark, {})
    drifted_df = valid_df.drop("job").withColumn("zip", valid_df.zip.cast("int"))
    results = [
        raw_tables.smoke_test({"raw_transactions": df}).first()
        for df in (valid_df, drifted_df, valid_df.limit(0))
    ]
    assert [(row.schema_ok, row.passed) for row in results] == [
        (True, True),
        (False, False),
        (True, False),
    ]
    assert "removed: job; retyped: zip" in caplog.text


def test_count_rows_marks_corrupt_or_missing_tables_as_unreadable(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path), "damaged")
    for name in ("dim_dates", "dim_merchants"):
        warehouse.table(name).overwrite(spark.range(3))
    for path in Path(tmp_path, "marts", "dim_merchants").glob("*.parquet"):
        path.write_text("deliberately corrupted for the test")
    counts = reconciliation.count_rows(
        warehouse, ["dim_dates", "dim_merchants", "dim_customers"]
    )
    assert counts == {"dim_dates": 3, "dim_merchants": -1, "dim_customers": -1}


def test_reconciliation_fails_when_both_tables_are_unreadable():
    counts = dict.fromkeys(reconciliation.COUNTED_TABLES, 5)
    assert reconciliation.run_status(reconciliation.reconcile(counts)) == "COMPLETED"
    comparisons = reconciliation.reconcile(
        {**counts, "stg_transactions": -1, "fact_transactions": -1}
    )
    assert [comparison.passed for comparison in comparisons] == [False, True, True]
    assert reconciliation.run_status(comparisons) == "COMPLETED WITH WARNINGS"


def test_reconcile_months_detects_wrong_amount_or_month_despite_equal_counts(spark):
    january, february, march = (date(2025, month, 1) for month in (1, 2, 3))
    schema = "transaction_date date, transaction_amount decimal(10,2)"
    staging_df = make_df(spark, schema, [(january, 10), (february, 5), (None, None)])
    fact_df = make_df(spark, schema, [(january, 11), (march, 5), (None, None)])
    warehouse = SimpleNamespace(
        read=lambda name: (
            staging_df if name in reconciliation.STAGING_TO_FACT else fact_df
        )
    )
    results = reconciliation.reconcile_months(
        warehouse, {"stg_transactions": "fact_transactions"}
    )
    passed_by_month = dict(results.select("month_start", "passed").collect())
    assert passed_by_month == {
        january: False,
        february: False,
        march: False,
        None: True,
    }
