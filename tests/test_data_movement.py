"""Test how much data the jobs shuffle and write. All test data is synthetic."""

from datetime import datetime
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from finmart.models import queries as models
from finmart.models.customers import latest_profiles
from finmart.models.staging import TRANSACTIONS
from finmart.operators import merge
from finmart.operators.ranking import (
    latest_per_key_few_duplicates,
    latest_per_key_many_duplicates,
    latest_per_key,
)
from finmart.operators.skew import DEFAULT_LIMITS, SkewLimits
from finmart.plans import bootstrap
from finmart.quality import checks, failures
from finmart.storage import merging
from finmart.storage.table import Partitioning, Table
from finmart.streaming.queries import stream_upsert
from finmart.warehouse import Warehouse
from tests.support import (
    to_multiset,
    make_input_table,
    raw_transactions,
    make_wide_transactions,
)

ROW_COUNT = 4000
# Lower bound on the bytes needed to shuffle all wide transactions once.
TOTAL_PAYLOAD_BYTES = ROW_COUNT * 1024


@pytest.fixture(scope="module")
def wide_export(spark, tmp_path_factory):
    """Export wide transactions split across three loads, plus one transaction with a new version in each load."""
    export_path = tmp_path_factory.mktemp("wide")
    load_times = [datetime(2024, 6, 1), datetime(2025, 6, 1), datetime(2025, 11, 1)]
    load_times_sql = ", ".join(
        f"TIMESTAMP_NTZ '{load_time}'" for load_time in load_times
    )
    wide_df = make_wide_transactions(spark, ROW_COUNT).withColumn(
        "_loaded_at", F.expr(f"array({load_times_sql})[crc32(trans_num) % 3]")
    )
    corrections_df = raw_transactions(
        spark,
        *(
            {"amt": float(n), "_loaded_at": load_time}
            for n, load_time in enumerate(load_times)
        ),
    )
    wide_df.unionByName(corrections_df).write.parquet(
        f"{export_path}/raw_transactions.parquet"
    )
    make_input_table(
        spark, "currency_codes", [("USD", "Dollar", "West")]
    ).write.parquet(f"{export_path}/currency_codes.parquet")
    return str(export_path)


def assert_current(transactions_df):
    summary_df = transactions_df.selectExpr(
        "count(*)", "sum(transaction_amount) FILTER (WHERE trans_num = 't1')"
    )
    assert to_multiset(summary_df) == to_multiset([(ROW_COUNT + 1, 2)])


@pytest.mark.parametrize(
    "limits",
    [DEFAULT_LIMITS, SkewLimits(broadcast_rows=4), SkewLimits(broadcast_rows=0)],
)
def test_latest_per_key_few_duplicates_is_exact_for_any_broadcast_limit(spark, limits):
    df = spark.range(600).selectExpr(
        "nullif(id % 500, 7) AS k", "nullif(id % 3, 0) AS v", "id"
    )
    assert to_multiset(
        latest_per_key_few_duplicates(df, ["k"], ["v", "id"], limits=limits)
    ) == to_multiset(latest_per_key(df, ["k"], ["v", "id"]))


def test_latest_per_key_many_duplicates_handles_ties_and_nulls(spark):
    df = spark.range(600).selectExpr(
        "nullif(id % 10, 7) AS k", "if(id % 10 = 1, NULL, nullif(id % 3, 0)) AS v", "id"
    )
    assert to_multiset(
        latest_per_key_many_duplicates(df, ["k"], ["v"], ["id"])
    ) == to_multiset(latest_per_key(df, ["k"], ["v", "id"]))


def test_backfill_does_not_shuffle_full_rows_for_unique_keys(
    spark, wide_export, shuffled
):
    assert (
        shuffled(
            lambda: assert_current(
                models.fact_transactions_incremental(spark, wide_export)
            )
        )
        < TOTAL_PAYLOAD_BYTES / 2
    )


def test_profile_is_shuffled_once_when_card_spans_partitions(spark, shuffled):
    card_col = F.expr(
        f"CAST(monotonically_increasing_id() % {ROW_COUNT // 4} AS decimal(20,0))"
    )
    timestamp_col = F.expr(
        "trans_date_trans_time + crc32(trans_num) % 86400 * INTERVAL 1 SECOND"
    )
    raw_df = make_wide_transactions(spark, ROW_COUNT).withColumns(
        {"cc_num": card_col, "trans_date_trans_time": timestamp_col}
    )
    staged_df = TRANSACTIONS.clean(raw_df).localCheckpoint()
    assert shuffled(latest_profiles(staged_df).collect) < TOTAL_PAYLOAD_BYTES / 2


def test_hexadecimal_keys_are_stored_compressed(spark, tmp_path):
    table = Table(spark, str(tmp_path / "keys"))
    table.overwrite(spark.range(0, ROW_COUNT, 1, 1).selectExpr("md5(string(id)) AS k"))
    assert (
        sum(file.stat().st_size for file in Path(table.path).glob("*.parquet"))
        < ROW_COUNT * 24
    )


@pytest.fixture(
    params=[DEFAULT_LIMITS, SkewLimits(broadcast_rows=0)], ids=["broadcast", "shuffled"]
)
def wide_table(spark, tmp_path, monkeypatch, request):
    """Create a table with one month of wide transactions, parametrized over the broadcast and shuffle merge paths."""
    monkeypatch.setattr(merge, "DEFAULT_LIMITS", request.param)
    table = Table(
        spark, str(tmp_path / "table"), Partitioning.by_month("transaction_date")
    )
    table.overwrite(
        TRANSACTIONS.clean(
            make_wide_transactions(spark, ROW_COUNT).union(
                raw_transactions(spark, {"amt": 1.0})
            )
        )
    )
    return table


@pytest.mark.parametrize("dropped", [[], ["category"]])
def test_merge_does_not_shuffle_unmatched_target_rows(
    spark, wide_table, shuffled, dropped
):
    correction_df = raw_transactions(
        spark, {"amt": 2.0, "trans_date_trans_time": datetime(2020, 1, 1)}
    )
    delta_df = TRANSACTIONS.clean(correction_df).drop(*dropped)
    assert (
        shuffled(lambda: merging.merge_into(wide_table, delta_df, ["trans_num"]))
        < TOTAL_PAYLOAD_BYTES / 10
    )
    assert wide_table.read().columns == delta_df.columns
    assert_current(wide_table.read())


@pytest.mark.parametrize("kind", ["int", "bigint"])
def test_large_delta_replaces_rows_with_null_and_widened_keys(spark, kind):
    target_df = spark.range(4).selectExpr("int(nullif(id, 0)) AS k", "'old' AS v")
    delta_df = spark.range(0, 5, 2).selectExpr(
        f"{kind}(nullif(id, 0)) AS k", "'new' AS v"
    )
    expected = [(None, "new"), (1, "old"), (2, "new"), (3, "old"), (4, "new")]
    assert to_multiset(merge.replace_by_key(target_df, delta_df, ["k"])) == to_multiset(
        expected
    )


def test_upsert_does_not_shuffle_unmatched_target_rows(spark, wide_table, shuffled):
    batch_df = TRANSACTIONS.clean(raw_transactions(spark, {"amt": 2.0})).select(
        "trans_num", "transaction_amount"
    )
    assert (
        shuffled(lambda: merging.upsert_into(wide_table, batch_df, ["trans_num"]))
        < TOTAL_PAYLOAD_BYTES / 10
    )
    assert_current(wide_table.read())


def test_store_failures_does_not_shuffle_full_view_or_unique_values(
    spark, wide_export, shuffled
):
    warehouse = Warehouse.scratch(spark)
    view_name = "stg_transactions"
    bootstrap.attach_tables(warehouse, wide_export, ["raw_transactions"])
    warehouse.publish_view(view_name)
    length_check = checks.Check(
        view_name, "trans_num", "long_enough", rows="length(trans_num) < 32"
    )
    suite = [
        length_check,
        checks.unique(view_name, "street"),
        checks.unique(view_name, "job"),
    ]
    assert (
        shuffled(lambda: failures.store_failures(warehouse, suite))
        < TOTAL_PAYLOAD_BYTES / 10
    )
    failures_df = failures.read_failures(warehouse, view_name).select(
        "bad_value", "row_count", "transaction_amount"
    )
    assert to_multiset(failures_df) == to_multiset(
        [(None, 1, 2), ("Tester", ROW_COUNT + 1, None)]
    )


def test_stream_upsert_shuffles_each_new_transaction_once(spark, wide_export, shuffled):
    assert (
        shuffled(lambda: assert_current(stream_upsert(spark, wide_export)))
        < TOTAL_PAYLOAD_BYTES * 1.5
    )


def test_correction_shuffles_only_incoming_and_matched_rows(
    spark, wide_table, shuffled
):
    updates_df = TRANSACTIONS.clean(raw_transactions(spark, {"amt": 2.0}, {"amt": 0.0}))
    shuffle_bytes = shuffled(
        lambda: merging.keep_latest(
            wide_table, updates_df, ["trans_num"], TRANSACTIONS.ranking
        )
    )
    assert shuffle_bytes < TOTAL_PAYLOAD_BYTES / 10
    assert_current(wide_table.read())


def test_uniqueness_check_shuffles_only_candidate_duplicates(
    spark, wide_export, shuffled
):
    raw_df = spark.read.parquet(f"{wide_export}/raw_transactions.parquet")
    results_df = checks.run_checks(
        spark, lambda _: raw_df, [checks.unique("raw", "street")]
    )
    result_rows = []
    assert (
        shuffled(lambda: result_rows.extend(results_df.collect()))
        < TOTAL_PAYLOAD_BYTES / 10
    )
    assert [row.failures for row in result_rows] == [1]
