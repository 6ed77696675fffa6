"""Test the CLI against warehouses built from small input batches."""

import json
from datetime import date, datetime
from decimal import Decimal
from itertools import count
from uuid import uuid4

import pytest

from finmart import cli, defaults
from finmart.definitions import defined_names, definition
from finmart.plans.bootstrap import unpacked_seeds
from finmart.reports import dashboards
from finmart.sources.exports import read_export
from finmart.sources.seeds import OPTIONAL_SEEDS, SEEDS
from finmart.warehouse import LAYOUT
from tests.deliveries import (
    DAY_1,
    DAY_2,
    FIRST_LINES,
    SECOND_LINES,
    write_landing_files,
)
from tests.support import assert_same_rows, to_multiset, make_input_table, open_export


class CommandRunner:
    """Runs CLI commands against a single warehouse."""

    def __init__(self, spark, base_dir):
        self.spark = spark
        self.folder = base_dir
        self._target = (
            "--warehouse",
            base_dir / "warehouse",
            "--prefix",
            f"test_{uuid4().hex}",
        )
        self._outputs = (str(base_dir / f"output-{index}") for index in count())

    def exit_code(self, *args):
        return cli.main([str(arg) for arg in (*args, *self._target)])

    def result(self, *args):
        output_path = next(self._outputs)
        assert self.exit_code(*args, "--output", output_path) == 0
        return self.spark.read.parquet(output_path)

    def landing(self, lines, close_prices):
        landing_dir = self.folder / f"landing-{uuid4().hex}"
        write_landing_files(landing_dir, lines, close_prices)
        return "--landing", landing_dir, "--payload-format", "json"


@pytest.fixture(scope="module")
def first_day(spark, tmp_path_factory):
    runner = CommandRunner(spark, tmp_path_factory.mktemp("first-day"))
    landing_args = runner.landing(FIRST_LINES, {"2025-02-28": 100, "2025-03-03": 110})
    assert runner.exit_code("daily", *landing_args, "--run-time", DAY_1) == 0
    return runner


@pytest.fixture(scope="module")
def imported(spark, rough_export, tmp_path_factory):
    runner = CommandRunner(spark, tmp_path_factory.mktemp("imported"))
    assert runner.exit_code("import", "--export", rough_export) == 0
    with unpacked_seeds(spark, rough_export, (*SEEDS, *OPTIONAL_SEEDS)) as seeds_dir:
        assert (
            runner.exit_code(
                "build", "--seeds", seeds_dir, "--run-time", defaults.RUN_TIME
            )
            == 1
        )
    return runner


def test_stale_sources_and_failed_checks_exit_with_code_one(first_day):
    assert first_day.exit_code("sources", "--run-time", DAY_2) == 0
    assert first_day.exit_code("sources", "--run-time", "2026-01-01") == 1
    assert (
        first_day.exit_code("check", "--suite", "marts", "--run-time", "2025-02-01")
        == 1
    )


def test_consistent_warehouse_passes_reconciliation(first_day):
    assert first_day.exit_code("reconcile") == 0
    assert to_multiset(
        first_day.result("reconcile", "--by-month").select("passed")
    ) == {(True,): 5}


def test_catch_up_without_new_data_does_not_rewrite_fact_files(first_day):
    def list_fact_files():
        return set(first_day.folder.glob("warehouse/marts/fact_*/*/*.parquet"))

    files_before = list_fact_files()
    assert first_day.exit_code("catch-up", "--run-time", DAY_1) == 0
    assert files_before and list_fact_files() == files_before


def test_data_dictionary_documents_every_table_and_column(first_day):
    data_dictionary = first_day.result("docs").collect()
    assert {row.table_name for row in data_dictionary} == LAYOUT.keys() - {
        *OPTIONAL_SEEDS
    }
    assert [
        row for row in data_dictionary if not (row.table_comment and row.column_comment)
    ] == []


def test_sql_resolves_unqualified_table_names_and_registered_functions(first_day):
    query = """
        SELECT mask_card(f.card_number), safe_divide(transaction_amount, 3)
        FROM fact_transactions f JOIN dim_customers c ON c.customer_key = surrogate_key(f.card_number)"""
    assert to_multiset(first_day.result("sql", query)) == to_multiset(
        [("9901", 3.333333), ("9902", 6.666667)]
    )


def test_reports_profiles_and_fetch_plans_read_stored_tables(first_day):
    assert first_day.result("report", "monthly_revenue_eur").count() == 2
    profile_df = first_day.result("profile", "--table", "dim_merchants").filter(
        "column_name = 'merchant_name'"
    )
    assert to_multiset(profile_df) == to_multiset(
        [("dim_merchants", "merchant_name", 2, 0, 2, 0.5)]
    )
    requests_df = first_day.result("fetch-plan", "--run-time", DAY_2).filter(
        "series = 'AAPL'"
    )
    assert to_multiset(requests_df.select("window_start", "window_end")) == to_multiset(
        [(date(2025, 3, 4), DAY_2.date())]
    )


def test_landing_files_are_audited_without_warehouse(spark, tmp_path, capsys):
    write_landing_files(tmp_path, FIRST_LINES, {})
    assert cli.main(["audit", "--landing", str(tmp_path)]) == 0
    assert "fraud.csv" in capsys.readouterr().out


def test_two_daily_appends_can_run_as_separate_steps(spark, tmp_path):
    runner = CommandRunner(spark, tmp_path)
    assert runner.exit_code("seed") == 0
    for run_time, lines in ((DAY_1, FIRST_LINES), (DAY_2, SECOND_LINES)):
        ingest_args = (
            "ingest",
            *runner.landing(lines, {}),
            "--append",
            "--feed",
            "transactions",
        )
        for step_args in (
            ingest_args,
            ("snapshot",),
            ("marts", "--fact", "fact_transactions"),
        ):
            assert runner.exit_code(*step_args, "--run-time", run_time) == 0
    amounts_df = runner.result(
        "sql", "SELECT trans_num, transaction_amount FROM fact_transactions"
    )
    assert to_multiset(amounts_df) == to_multiset([("t1", 11), ("t2", 20), ("t3", 30)])
    versions_df = runner.result(
        "sql", "SELECT card_number, city, valid_to FROM snap_customers"
    )
    assert to_multiset(versions_df) == to_multiset(
        [(9901, "Oldtown", DAY_2), (9901, "Newtown", None), (9902, "Oldtown", None)]
    )


@pytest.mark.parametrize("name", dashboards.REPORTS)
def test_report_on_stored_tables_matches_sql_definition(imported, rough_export, name):
    actual_df = imported.result("report", name, "--run-time", defaults.RUN_TIME)
    # The SQL definitions build customer history from four snapshot runs; the stored table has only one.
    if name in defined_names() and "snap_customers" not in dashboards.REPORTS[name][1]:
        expected = open_export(rough_export).sql(definition(name))
        assert_same_rows(actual_df.select(expected.columns), expected)
    else:
        assert not actual_df.isEmpty()


def test_streaming_scores_match_batch_holdout_scores(
    spark, imported, rough_export, tmp_path
):
    model_dir, landing_dir, state_dir = (
        str(tmp_path / name) for name in ("model", "landing", "state")
    )
    holdout_df = imported.result(
        "train", "--until", "2025-06-01", "--save-as", model_dir
    )
    read_export(spark, rough_export, "raw_transactions").write.parquet(landing_dir)
    stream_args = [
        "stream",
        "fraud-scores",
        "--watch",
        landing_dir,
        "--state",
        state_dir,
    ]
    with pytest.raises(SystemExit, match="needs --model"):
        cli.main(stream_args)
    assert cli.main([*stream_args, "--model", model_dir]) == 0
    streamed_df = spark.read.parquet(f"{state_dir}/table").filter(
        "transaction_date >= '2025-06-01'"
    )
    assert to_multiset(streamed_df.select(holdout_df.columns)) == to_multiset(
        holdout_df
    )


def test_forecast_starts_on_run_date(imported):
    dates_df = (
        imported.result("forecast", "--run-time", "2025-11-01T06:00")
        .select("forecast_date")
        .distinct()
    )
    assert to_multiset(dates_df) == to_multiset(
        [(date(2025, 11, day),) for day in range(1, 29)]
    )


def test_calendar_setting_persists_and_applies_to_dependent_reports(
    spark, rough_export, tmp_path
):
    runner = CommandRunner(spark, tmp_path)
    landing_args = runner.landing(
        ["t9,2027-01-05 10:00:00,9901,Shop,food,10,F,Oldtown,0"], {}
    )
    bars_json = json.dumps(
        [{"Date": "2027-01-04", "Close": 100}, {"Date": "2027-01-05", "Close": 110}]
    )
    responses = [
        {
            "payload_id": n,
            "ticker": f"T{n}",
            "fetched_at": "2027-01-06",
            "body": bars_json,
        }
        for n in (1, 2)
    ]
    (landing_args[1] / "price_payloads.json").write_text(json.dumps(responses))
    with unpacked_seeds(spark, rough_export, (*SEEDS, *OPTIONAL_SEEDS)) as seeds_dir:
        daily_args = (
            "daily",
            *landing_args,
            "--seeds",
            seeds_dir,
            "--run-time",
            "2027-01-06",
        )
        assert runner.exit_code(*daily_args, "--calendar-end", "2030-01-01") == 0
        assert runner.exit_code(*daily_args) == 0
    calendar_reports = [
        name for name, (_, inputs) in dashboards.REPORTS.items() if "calendar" in inputs
    ]
    assert [
        name
        for name in calendar_reports
        if "2027" in str(runner.result("report", name).collect())
    ] == calendar_reports
    assert len(calendar_reports) == 6


def test_failing_rows_are_listed_until_their_check_passes(first_day):
    check_args = ("check", "--suite", "marts", "--store-failures", "--run-time")
    assert first_day.exit_code(*check_args, "2025-02-01") == 1
    failures_df = first_day.result(
        "failures", "--of", "fact_transactions.transaction_date.check_no_future"
    )
    assert to_multiset(
        failures_df.select("trans_num", "transaction_amount", "row_count")
    ) == to_multiset([("t2", 20, 1)])
    assert first_day.exit_code(*check_args, DAY_1) == 0
    assert first_day.result("failures").isEmpty()


def test_usage_review_rerun_replaces_only_rows_for_same_run_time(spark, tmp_path):
    first_run = datetime(2025, 1, 10)
    second_run = datetime(2025, 2, 10)
    query_rows = [
        ("b", 5, first_run),
        ("a", 5, datetime(2025, 1, 3)),
        ("0", None, first_run),
        ("old", 9, datetime(2025, 1, 2)),
    ]
    tables = {
        "pool_metering": [
            ("etl", first_run, Decimal(2)),
            ("etl", first_run, Decimal(2)),
            ("etl", second_run, Decimal(1)),
        ],
        "query_history": [
            dict(zip(("query_id", "total_elapsed_time", "start_time"), row))
            for row in query_rows
        ],
        "compute_pools": [],
    }
    for name, rows in tables.items():
        make_input_table(spark, name, rows).write.parquet(f"{tmp_path}/{name}.parquet")
    runner = CommandRunner(spark, tmp_path)
    for run_time, price in ((first_run, 1), (second_run, 1), (first_run, 3)):
        review_args = ("--run-time", run_time, "--price", price, "--budget", 10)
        history_df = runner.result("usage-review", "--export", tmp_path, *review_args)
    assert to_multiset(history_df) == to_multiset(
        [
            (first_run, "etl", 4, 12, -2, 0, None),
            (first_run, None, 0, 0, -2, 3, "a"),
            (second_run, "etl", 5, 5, 5, 0, None),
            (second_run, None, 0, 0, 5, 0, None),
        ]
    )


def test_raw_response_files_are_ingested_and_recorded_in_ledger(spark, tmp_path):
    bar_template = '{"Date": "2025-03-03",\n "Close": %d}'
    price_date = date(2025, 3, 3)
    manifest_entries = (
        "early,1,T,2025-03-04T01:00",
        "late +1,2,T,2025-03-04T02:00",
        "empty,3,T,2025-03-04T03:00",
    )
    file_contents = {
        "prices/manifest.csv": "\n".join(
            [
                "file_name,payload_id,ticker,fetched_at",
                *(line.replace(",", ".json,", 1) for line in manifest_entries),
            ]
        ),
        "prices/early.json": f"[{bar_template % 1}]",
        "prices/late +1.json": f"[\n{bar_template % 2}\n]\n",
        "prices/empty.json": "",
        "rates/manifest.csv": "file_name,payload_id,fetched_at\ntwo.json,1,2025-03-04T01:00",
        "rates/two.json": "{} {}",
    }
    for name, content in file_contents.items():
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_text(content)
    runner = CommandRunner(spark, tmp_path)
    ingest_args = (
        "ingest-responses",
        "--price-files",
        tmp_path / "prices",
        "--rate-files",
        tmp_path / "rates",
    )
    expected = [
        ("market_prices", 1, True, 1, price_date, price_date, 0),
        ("market_prices", 2, True, 1, price_date, price_date, 1),
        ("market_prices", 3, False, 0, None, None, 0),
        ("exchange_rates", 1, False, 0, None, None, 0),
    ]
    assert (
        to_multiset(runner.result(*ingest_args))
        == to_multiset(runner.result(*ingest_args))
        == to_multiset(expected)
    )
    assert to_multiset(
        runner.result("sql", "SELECT ticker, close FROM raw_prices")
    ) == to_multiset([("T", 2)])
