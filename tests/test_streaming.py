"""Tests for streaming jobs with out-of-order data and failures that trigger micro-batch replay."""

from datetime import datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.errors import StreamingQueryException

from finmart.definitions import definition
from finmart.models.star import StarSchema
from finmart.session import get_session
from finmart.sources.exports import read_export, split_by_load_time
from finmart.storage.table import Table
from finmart.streaming import queries
from finmart.streaming.monitors import CardBursts, HourlyFraud
from finmart.streaming.tables import (
    CsvIngest,
    CustomerVersions,
    EuroRevenue,
    LatestTransactions,
    PriceReturns,
)
from tests.support import (
    assert_same_rows,
    to_multiset,
    make_df,
    open_export,
    raw_transactions,
)

LOADED_AT = datetime(2025, 3, 10, 6)


def stop_before_commit(job):
    """Run the job and inject a failure after it applies a batch but before Spark commits it."""
    original_apply = job.apply

    def apply_and_fail(batch_df, batch_id):
        original_apply(batch_df, batch_id)
        raise RuntimeError("stopped on purpose")

    job.apply = apply_and_fail
    with pytest.raises(StreamingQueryException, match="stopped on purpose"):
        job.drain()


def run_with_replay(spark, folder, job_cls, batches, **job_kwargs):
    """Write each batch to the landing folder and process it with a new job. The last batch is applied twice."""

    def create_job():
        return job_cls(
            spark, str(folder / "landing"), str(folder / "state"), **job_kwargs
        )

    for batch_df in batches:
        batch_df.write.mode("append").parquet(str(folder / "landing"))
        if batch_df is batches[-1]:
            stop_before_commit(create_job())
        create_job().drain()
    return create_job()


def split_by_hash(df):
    return [df.filter("xxhash64(*) < 0"), df.filter("xxhash64(*) >= 0")]


@pytest.mark.parametrize(
    ("kind", "expected"),
    [(LatestTransactions, "stg_transactions"), (PriceReturns, "stream_price_returns")],
)
def test_tables_do_not_depend_on_order_or_replays(
    spark, rough_export, tmp_path, kind, expected
):
    job = run_with_replay(
        spark,
        tmp_path,
        kind,
        split_by_hash(read_export(spark, rough_export, kind.source)),
    )
    assert_same_rows(job.result(), open_export(rough_export).sql(definition(expected)))


def test_revenue_does_not_depend_on_order_or_replays(
    spark, rough_export, tmp_path, scratch
):
    star = StarSchema(spark, rough_export)
    batches = split_by_hash(star.read("raw_transactions"))
    job = run_with_replay(
        spark, tmp_path, EuroRevenue, batches, rates=scratch.store(star.rates)
    )
    assert_same_rows(
        job.result(), open_export(rough_export).sql(definition("monthly_revenue_eur"))
    )


def test_revenue_removes_empty_month_after_failure_between_writes(spark, tmp_path):
    schema = "base_currency string, target_currency string, rate_date date, exchange_rate decimal(12,6)"
    rates_df = make_df(
        spark, schema, [("EUR", "USD", datetime(2025, 1, 1).date(), Decimal(2))]
    )
    job, restarted_job = (
        EuroRevenue(spark, "unused", str(tmp_path), rates_df) for _ in range(2)
    )
    april = datetime(2025, 4, 1)
    correction_df = job.transform(
        raw_transactions(spark, {"trans_date_trans_time": april, "_loaded_at": april})
    )
    job.apply(job.transform(raw_transactions(spark, {})), 0)

    def raise_interrupt(*_):
        raise KeyboardInterrupt

    job.ledger.overwrite = raise_interrupt
    with pytest.raises(KeyboardInterrupt):
        job.apply(correction_df, 1)
    restarted_job.apply(correction_df, 1)
    assert to_multiset(restarted_job.result()) == to_multiset(
        [(april.date(), 1, 0, 10, 5)]
    )


def test_customer_versions_job_is_idempotent_on_replay(spark, rough_export, tmp_path):
    batches = split_by_load_time(
        read_export(spark, rough_export, "raw_transactions"), [datetime(2025, 3, 11, 1)]
    )
    job = run_with_replay(spark, tmp_path, CustomerVersions, batches)
    assert_same_rows(
        job.result(), open_export(rough_export).sql(definition("stream_scd2"))
    )


def test_each_csv_file_is_appended_once(spark, tmp_path):
    landing = tmp_path / "landing"
    landing.mkdir()

    def create_job():
        return CsvIngest(spark, str(landing), str(tmp_path / "state"))

    create_job().drain()
    assert create_job().result().isEmpty()
    (landing / "fraud_1.csv").write_text("amt,zip\n1,a\n1,a\n")
    (landing / "other.csv").write_text("amt\n9\n")
    create_job().drain()
    (landing / "fraud_2.csv").write_text("ZIP,AMT\nb,2\n")
    stop_before_commit(create_job())
    create_job().drain()
    loaded_rows = to_multiset(create_job().result().select("file_name", "amt", "zip"))
    assert loaded_rows == {("fraud_1.csv", 1.0, "a"): 2, ("fraud_2.csv", 2.0, "b"): 1}


def test_streaming_csv_parsing_matches_batch_reload(spark, rough_export):
    loaded_df = queries.stream_csv_ingest(spark, rough_export)
    expected_records = open_export(rough_export).sql(definition("csv_records"))
    assert_same_rows(
        loaded_df.drop("_loaded_at"),
        expected_records.filter("is_named").select("* EXCLUDE (is_named, selected)"),
    )
    file_load_times = loaded_df.select("file_name", "_loaded_at").distinct().collect()
    assert len(dict(file_load_times)) == len(file_load_times) and all(
        loaded_at for _, loaded_at in file_load_times
    )


def make_event(trans_num, event_time, loaded_at=LOADED_AT, **overrides):
    return {
        "trans_num": trans_num,
        "trans_date_trans_time": event_time,
        "_loaded_at": loaded_at,
        **overrides,
    }


def test_hourly_fraud_counts_on_time_rows_and_quarantines_late_or_invalid_rows(
    spark, tmp_path
):
    lateness_cutoff = LOADED_AT - timedelta(hours=72)
    first_batch = [
        make_event("new", LOADED_AT),
        make_event("old", lateness_cutoff),
        make_event("future", datetime(2030, 1, 1)),
        make_event(None, LOADED_AT),
    ]
    second_batch = [
        make_event("new", LOADED_AT, category=None),
        make_event("undated", None),
    ]
    third_batch = [
        make_event("old", lateness_cutoff, is_fraud=1),
        make_event("late", lateness_cutoff, category=" FOOD "),
        make_event("too late", lateness_cutoff - timedelta(microseconds=1)),
    ]
    batches = [
        raw_transactions(spark, *rows)
        for rows in (first_batch, second_batch, third_batch)
    ]
    job = run_with_replay(spark, tmp_path, HourlyFraud, batches)
    assert to_multiset(job.result()) == to_multiset(
        [
            (lateness_cutoff, "food", 2, 1),
            (LOADED_AT, "food", 1, 0),
            (LOADED_AT, None, 1, 0),
        ]
    )
    assert to_multiset(job.set_aside().select("trans_num")) == to_multiset(
        [("future",), (None,), ("undated",), ("too late",)]
    )


def test_late_event_merges_sessions_across_month_boundary(spark, tmp_path):
    midnight = datetime(2025, 3, 1)
    loaded_at = datetime(2025, 3, 2)

    def make_event_at(minutes):
        return make_event(
            f"t{minutes}", midnight + timedelta(minutes=minutes), loaded_at
        )

    batches = [
        raw_transactions(
            spark, make_event_at(-30), make_event_at(30), make_event_at(61)
        ),
        raw_transactions(spark, make_event_at(0), make_event_at(0), make_event_at(30)),
    ]
    bursts_df = (
        run_with_replay(spark, tmp_path, CardBursts, batches)
        .result()
        .drop("card_number")
    )
    half_hour = timedelta(minutes=30)
    assert to_multiset(bursts_df) == to_multiset(
        [(midnight - half_hour, midnight + half_hour, 3)]
    )


@pytest.mark.parametrize("monitor", [HourlyFraud, CardBursts])
def test_monitors_run_in_existing_spark_session(spark, tmp_path, monitor):
    settings = {
        "spark.checkpoint.dir": str(tmp_path / "shared"),
        "spark.sql.session.timeZone": "America/New_York",
    }
    original_settings = {name: spark.conf.get(name) for name in settings}
    try:
        job = monitor(
            get_session(settings=settings),
            str(tmp_path / "landing"),
            str(tmp_path / "state"),
            2,
        )
        raw_transactions(
            spark, *(make_event(f"t{n}", LOADED_AT) for n in range(3))
        ).write.parquet(job.landing)
        job.drain()
    finally:
        get_session(settings=original_settings)
    assert job.result().count() == 1


def test_revenue_job_handles_overwritten_rates_table(spark, tmp_path):
    schema = "base_currency string, target_currency string, rate_date date, exchange_rate decimal(12,6)"
    rates_table = Table(spark, str(tmp_path / "rates"))
    job = EuroRevenue(spark, "unused", str(tmp_path / "state"), rates_table.path)
    for batch_id, rate in enumerate((2, 4)):
        rates_table.overwrite(
            make_df(
                spark,
                schema,
                [("EUR", "USD", datetime(2025, 1, 1).date(), Decimal(rate))],
            )
        )
        job.apply(
            job.transform(raw_transactions(spark, {"trans_num": f"t{batch_id}"})),
            batch_id,
        )
    assert to_multiset(
        job.result().select("revenue_usd", "revenue_eur")
    ) == to_multiset([(20, 5)])
