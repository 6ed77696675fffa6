"""Tests for ingestion, builds and daily runs, using synthetic landing files and API responses."""

from dataclasses import replace
from datetime import date
from uuid import uuid4

import pytest
from pyspark.sql import functions as F

from finmart.definitions import definition
from finmart.models.calendar import Calendar
from finmart.models.staging import MODELS
from finmart.models.star import StarSchema
from finmart.plans import build, calendar, ingest, kept_staging, queries
from finmart.plans.daily import RunFailed, run_daily_pipeline
from finmart.quality.checks import run_checks
from finmart.quality.reconciliation import reconcile_months
from finmart.quality.suites import RELATIONSHIPS
from finmart.reports.dashboards import DASHBOARDS
from finmart.sources.seeds import STARTER_SEEDS
from finmart.storage.table import PERIOD, Table
from finmart.warehouse import Warehouse
from tests.deliveries import (
    DAY_1,
    DAY_2,
    FIRST_LINES,
    SECOND_LINES,
    write_landing_files,
)
from tests.support import (
    assert_same_rows,
    to_multiset,
    make_df,
    open_export,
    with_feeds_loaded,
)


def reopen_warehouse(spark, root):
    """Reopen the warehouse at ``root`` from an empty catalog, as a new Spark application would."""
    return Warehouse(spark, str(root), f"test_{uuid4().hex}").reopen()


@pytest.fixture
def warehouse(spark, tmp_path):
    return reopen_warehouse(spark, tmp_path / "ware house")


@pytest.fixture
def first_landing(tmp_path):
    return write_landing_files(
        tmp_path / "day1", FIRST_LINES, {"2025-02-28": 100, "2025-03-03": 110}
    )


def test_empty_reload_leaves_table_unchanged(spark, tmp_path, first_landing):
    table = Table(spark, str(tmp_path / "raw"))
    assert ingest.load_transactions(
        table, str(tmp_path / "nowhere"), DAY_1
    ) == ingest.LoadReport(0, 0, 0)
    assert table.read().isEmpty()
    assert ingest.load_transactions(
        table, first_landing.transactions, DAY_1
    ) == ingest.LoadReport(1, 0, 2)
    header_only_path = write_landing_files(tmp_path / "day2", [], {}).transactions
    assert ingest.load_transactions(
        table, header_only_path, DAY_2
    ) == ingest.LoadReport(1, 0, 0)
    assert to_multiset(table.read().select("trans_num", "_loaded_at")) == to_multiset(
        [("t1", DAY_1), ("t2", DAY_1)]
    )


def test_append_preserves_earlier_loads_and_retry_adds_only_missing_rows(
    spark, tmp_path, first_landing
):
    table = Table(spark, str(tmp_path / "raw"))
    partial_path = write_landing_files(
        tmp_path / "half", SECOND_LINES[:1], {}
    ).transactions
    complete_path = write_landing_files(
        tmp_path / "whole", [*SECOND_LINES, SECOND_LINES[0]], {}
    ).transactions
    attempts = [
        (first_landing.transactions, DAY_1),
        (partial_path, DAY_2),
        (complete_path, DAY_2),
        (complete_path, DAY_2),
    ]
    assert [
        ingest.load_transactions(table, *attempt, append=True).rows_loaded
        for attempt in attempts
    ] == [2, 1, 2, 0]
    stored_rows = to_multiset(table.read().select("trans_num", "_loaded_at"))
    assert stored_rows == {
        ("t1", DAY_1): 1,
        ("t2", DAY_1): 1,
        ("t1", DAY_2): 2,
        ("t3", DAY_2): 1,
    }


def test_overwrite_preserves_catalog_entry_unless_schema_changes(spark, warehouse):
    table = warehouse.table("raw_rates")
    name = warehouse.qualified("raw_rates")

    def overwrite_and_get_steward(schema, row):
        table.overwrite(make_df(spark, schema, [row]))
        assert to_multiset(warehouse.read("raw_rates")) == to_multiset([row])
        return dict(spark.sql(f"SHOW TBLPROPERTIES {name}").collect()).get("steward")

    overwrite_and_get_steward("date date", (date(2024, 1, 2),))
    spark.sql(f"ALTER TABLE {name} SET TBLPROPERTIES ('steward' = 'finance')")
    assert overwrite_and_get_steward("date date", (date(2025, 1, 2),)) == "finance"
    assert (
        overwrite_and_get_steward("date date, rate double", (date(2025, 1, 2), 1.1))
        is None
    )


def test_feed_failure_aborts_run_after_other_feeds_load(
    warehouse, tmp_path, first_landing
):
    (tmp_path / "day1" / "price_payloads.json").write_text("{ cut off")
    with pytest.raises(ingest.LoadFailed) as exc_info:
        run_daily_pipeline(warehouse, first_landing, STARTER_SEEDS, DAY_1)
    assert list(exc_info.value.errors) == ["market_prices"]
    assert [
        warehouse.read(name).count() for name in ("raw_transactions", "raw_rates")
    ] == [2, 1]
    assert not warehouse.has("currency_codes") and not warehouse.has("stg_transactions")


def test_failed_build_is_still_reconciled_and_summarized(
    warehouse, tmp_path, first_landing
):
    with pytest.raises(RunFailed, match="build failed") as exc_info:
        run_daily_pipeline(warehouse, first_landing, str(tmp_path / "no seeds"), DAY_1)
    summary = {
        row.table_name: row[1:] for row in exc_info.value.report.summary.collect()
    }
    assert summary["raw_transactions"] == (2, None, None, "COMPLETED WITH WARNINGS")
    assert summary["fact_transactions"] == (-1, None, False, "COMPLETED WITH WARNINGS")


def test_incremental_run_recovers_from_interrupted_write(
    spark, warehouse, tmp_path, first_landing
):
    first_report = run_daily_pipeline(warehouse, first_landing, STARTER_SEEDS, DAY_1)
    assert to_multiset(first_report.summary.select("failed_checks", "run_status")) == {
        (0, "COMPLETED"): 14
    }

    landing = write_landing_files(tmp_path / "day2", SECOND_LINES, {"2025-02-28": 88})
    fact_table = warehouse.table("fact_transactions")

    def move_march_then_interrupt(staging_dir, entries):
        Table._move_in(fact_table, staging_dir, [f"{PERIOD}=202503"])
        raise KeyboardInterrupt

    fact_table._move_in = move_march_then_interrupt
    with pytest.raises(KeyboardInterrupt):
        run_daily_pipeline(warehouse, landing, STARTER_SEEDS, DAY_2)

    reopened = reopen_warehouse(spark, warehouse.root)
    with pytest.raises(RunFailed) as exc_info:
        run_daily_pipeline(reopened, landing, STARTER_SEEDS, DAY_2)
    # The reload dropped t2, which remains in the fact table with an orphaned customer key.
    failed_checks = exc_info.value.report.checks.filter("NOT passed")
    assert to_multiset(failed_checks.select("check_name", "failures")) == to_multiset(
        [("count_match", 1), ("relationships", 1)]
    )
    amounts = reopened.read("fact_transactions").select(
        "trans_num", "transaction_amount"
    )
    assert to_multiset(amounts) == to_multiset([("t1", 11), ("t2", 20), ("t3", 30)])
    returns = reopened.read("fact_daily_prices").select(
        "price_date", "daily_return", "_source_loaded_at"
    )
    assert to_multiset(returns) == to_multiset(
        [(date(2025, 2, 28), None, DAY_2), (date(2025, 3, 3), 0.25, DAY_1)]
    )
    versions = reopened.read("snap_customers").select("card_number", "city", "valid_to")
    assert to_multiset(versions) == to_multiset(
        [(9901, "Oldtown", DAY_2), (9901, "Newtown", None), (9902, "Oldtown", DAY_2)]
    )
    assert reopened.data_dictionary(["fact_transactions"]).dropna().count() == 13

    build.merge_fact(reopened, reopened.read, "fact_transactions", full_refresh=True)
    assert to_multiset(
        reopened.read("fact_transactions").select("trans_num")
    ) == to_multiset([("t1",), ("t3",)])


def test_build_recovers_interrupted_load_first(
    spark, warehouse, tmp_path, first_landing
):
    ingest.load_feeds(warehouse, first_landing, DAY_1)
    raw_table = warehouse.table("raw_transactions")

    def interrupt_before_move(staging_dir, entries):
        raise KeyboardInterrupt

    raw_table._move_in = interrupt_before_move
    with pytest.raises(KeyboardInterrupt):
        ingest.load_transactions(
            raw_table,
            write_landing_files(tmp_path / "day2", SECOND_LINES, {}).transactions,
            DAY_2,
        )
    reopened = reopen_warehouse(spark, warehouse.root)
    assert not reopened.has("raw_transactions")
    build.build(reopened, STARTER_SEEDS, DAY_2)
    assert to_multiset(
        reopened.read("fact_transactions").select("trans_num")
    ) == to_multiset([("t1",), ("t3",)])


@pytest.mark.parametrize("name", build.FACT_SPECS)
def test_incremental_load_matches_full_build_and_rerun_is_noop(
    spark, warehouse, rough_export, name
):
    def load_incrementally(loaded_before=None):
        read = StarSchema(spark, rough_export, loaded_before=loaded_before).read
        return build.load_fact_incrementally(warehouse, read, name, DAY_1.date())

    source = MODELS[build.FACT_SPECS[name].staging].source
    [(median_loaded_at,)] = (
        open_export(rough_export)
        .sql(f"SELECT median(DISTINCT _loaded_at) FROM {source}")
        .fetchall()
    )
    assert load_incrementally(median_loaded_at)
    foreign_key_checks = [
        check
        for check in RELATIONSHIPS
        if check.table == name and check.column != "date_key"
    ]
    assert to_multiset(
        run_checks(spark, warehouse.read, foreign_key_checks).select("failures")
    ) == {(0,): len(foreign_key_checks)}
    assert load_incrementally()
    written_files = set(warehouse.table(name).read().inputFiles())
    assert load_incrementally() == 0
    assert set(warehouse.table(name).read().inputFiles()) == written_files
    assert_same_rows(
        warehouse.read(name), open_export(rough_export).sql(definition(name))
    )


def test_daily_summary_matches_sql_definition_over_loaded_tables(spark, rough_export):
    expected = with_feeds_loaded(open_export(rough_export)).sql(
        definition("daily_summary")
    )
    assert_same_rows(queries.daily_run(spark, rough_export), expected)


def test_every_mart_column_has_catalog_comment(spark, rough_export):
    data_dictionary = queries.persist_docs(spark, rough_export).collect()
    assert (
        len({(row.table_name, row.column_name) for row in data_dictionary})
        == len(data_dictionary)
        == 85
    )
    assert len({(row.table_name, row.table_comment) for row in data_dictionary}) == 8
    assert all(row.table_comment and row.column_comment for row in data_dictionary)


def test_loads_large_currency_seed(spark, warehouse, tmp_path):
    lines = [
        "currency_code,currency_name,region",
        *(f"C{n},Coin {n},Nowhere" for n in range(20_000)),
    ]
    (tmp_path / "currency_codes.csv").write_text("\n".join(lines))
    build.load_seeds(warehouse, str(tmp_path), ["currency_codes"])
    build.rebuild_dimensions(
        warehouse, warehouse.read, DAY_1.date(), ["dim_currencies"]
    )
    assert warehouse.read("dim_currencies").count() == 20_001


def test_reconcile_months_allows_superseded_bars_and_flags_wrong_close_price(
    warehouse, first_landing
):
    ingest.load_feeds(warehouse, first_landing, DAY_1)
    raw_table = warehouse.table("raw_prices")
    fact_table = warehouse.table("fact_daily_prices")
    raw_table.append(raw_table.read().withColumn("close", F.lit(1.0)))
    build.build(warehouse, STARTER_SEEDS, DAY_1)
    assert to_multiset(
        reconcile_months(warehouse).select("superseded_rows", "passed")
    ) == {(0, True): 3, (1, True): 2}

    fact_table.overwrite(fact_table.read().replace(110, 111, "close_price"))
    failed_months = (
        reconcile_months(warehouse)
        .filter("NOT passed")
        .select("table_name", "month_start")
    )
    assert to_multiset(failed_months) == to_multiset(
        [("fact_daily_prices", date(2025, 3, 1))]
    )


def test_next_run_completes_interrupted_calendar_change(
    spark, warehouse, first_landing
):
    run_daily_pipeline(warehouse, first_landing, STARTER_SEEDS, DAY_1)
    march_calendar = Calendar(date(2025, 3, 1), date(2025, 4, 1))

    def interrupt(*_):
        raise KeyboardInterrupt

    warehouse.table("fact_transactions").overwrite = interrupt
    with pytest.raises(KeyboardInterrupt):
        calendar.set_calendar(warehouse, march_calendar)
    reopened = reopen_warehouse(spark, warehouse.root)
    assert (
        calendar.load_calendar(reopened)
        == march_calendar
        == Calendar.of(reopened.read("dim_dates"))
    )
    date_key_matches = reopened.read("fact_transactions").selectExpr(
        "trans_num", "date_key <> '-1'"
    )
    assert to_multiset(date_key_matches) == to_multiset([("t1", False), ("t2", True)])


def get_wide_calendar_definition(name):
    return (
        definition(name)
        .replace("2019-01-01", "2018-01-01")
        .replace("2026-12-31", "2031-01-01")
    )


def test_calendar_extension_assigns_date_keys_to_all_rows_in_range(spark, rough_export):
    count_exprs = (
        f"(SELECT count(*) FROM ({definition(fact)}) WHERE {prefix}_date = days.date_day) AS {prefix}_count"
        for fact, prefix in zip(build.FACT_SPECS, ("transaction", "price", "rate"))
    )
    expected = open_export(rough_export).sql(
        f"SELECT *, {', '.join(count_exprs)} FROM ({get_wide_calendar_definition('dim_dates')}) days"
    )
    assert_same_rows(queries.calendar_extension(spark, rough_export), expected)


def test_published_dashboards_match_sql_definitions_for_stored_calendar(
    spark, rough_export
):
    expected = []
    for dashboard, report_names in DASHBOARDS.items():
        for name in report_names:
            report = open_export(rough_export).sql(get_wide_calendar_definition(name))
            sum_exprs = (
                f"sum({c})" if c in report.columns else "NULL"
                for c in ("transaction_count", "total_amount")
            )
            expected.append(
                (
                    dashboard,
                    name,
                    *report.aggregate(f"count(*), {', '.join(sum_exprs)}").fetchall()[
                        0
                    ],
                )
            )
    assert to_multiset(queries.dashboard_refresh(spark, rough_export)) == to_multiset(
        expected
    )


def test_stored_failures_match_failure_count_per_check(spark, rough_export):
    stored_failures = queries.store_check_failures(spark, rough_export)
    expected_counts = [
        row[:4]
        for suite in ("check_suite_staging", "check_suite_marts")
        for row in open_export(rough_export)
        .sql(definition(suite))
        .filter("failures > 0")
        .fetchall()
    ]
    assert to_multiset(
        stored_failures.groupBy("table_name", "column_name", "check_name").count()
    ) == to_multiset(expected_counts)
    assert stored_failures.filter(
        "bad_value IS NOT NULL AND coalesce(entity, string(row_date)) IS NOT NULL"
    ).isEmpty()
    assert stored_failures.filter(
        "table_name = 'raw_rates' AND bad_value IS NULL AND entity NOT LIKE '%/%'"
    ).isEmpty()


def test_appended_loads_are_staged_without_reading_earlier_loads(
    warehouse, tmp_path, first_landing
):
    def load_and_stage(landing, run_time):
        ingest.load_feeds(warehouse, landing, run_time, ["transactions"])
        return to_multiset(
            kept_staging.refresh_persisted_staging(warehouse).select(
                "trans_num", "transaction_amount"
            )
        )

    assert load_and_stage(
        replace(first_landing, only_new_files=True), DAY_1
    ) == to_multiset([("t1", 10), ("t2", 20)])
    first_load_files = list(tmp_path.glob("*/raw/raw_transactions/*.parquet"))
    second_landing = replace(
        write_landing_files(tmp_path / "day2", SECOND_LINES, {}), only_new_files=True
    )
    ingest.load_feeds(warehouse, second_landing, DAY_2, ["transactions"])
    for file in first_load_files:
        # Corrupt the file so that any attempt to read it fails.
        file.write_text("no longer Parquet")
    staged = kept_staging.refresh_persisted_staging(warehouse).select(
        "trans_num", "transaction_amount"
    )
    assert first_load_files and to_multiset(staged) == to_multiset(
        [("t1", 11), ("t2", 20), ("t3", 30)]
    )
    assert load_and_stage(first_landing, DAY_2) == to_multiset([("t1", 10), ("t2", 20)])
