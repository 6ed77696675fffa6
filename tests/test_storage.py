from datetime import date, datetime
from functools import partial
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from finmart.operators.history import VersionHistory
from finmart.operators.series import DailySeries
from finmart.storage import merging
from finmart.storage.scratch import get_checkpoint_root, temporary
from finmart.storage.table import PERIOD, Partitioning, Table
from tests.support import to_multiset, make_df

SCHEMA = "k string, day date, v int"
JANUARY, FEBRUARY, MARCH = (date(2025, month, 1) for month in (1, 2, 3))
EXISTING_ROWS = [
    ("a", JANUARY, 1),
    ("b", FEBRUARY, 2),
    ("c", MARCH, 3),
    (None, None, 4),
]


def create_monthly_table(spark, folder, table_cls=Table):
    return table_cls(spark, str(folder / "table"), Partitioning.by_month("day"))


@pytest.fixture
def table(spark, tmp_path):
    monthly_table = create_monthly_table(spark, tmp_path)
    monthly_table.overwrite(make_df(spark, SCHEMA, EXISTING_ROWS))
    return monthly_table


def list_data_files(folder):
    return set(Path(folder).rglob("*.parquet"))


class SimulatedFailure(Exception):
    pass


class PartialWriteTable(Table):
    """A table that fails after writing only the March partition."""

    def _move_in(self, draft, entries):
        super()._move_in(draft, [f"{PERIOD}=202503"])
        raise SimulatedFailure

    def _write(self, df, whole):
        super()._write(df.filter(f"{PERIOD} = 202503"), whole)
        raise SimulatedFailure


def test_merge_moves_rows_across_partitions_without_rewriting_others(spark, table):
    february_files = list_data_files(f"{table.path}/{PERIOD}=202502")
    updates = [("a", MARCH, None), (None, MARCH, 5), ("d", date(2026, 1, 1), 6)]
    assert merging.merge_into(table, make_df(spark, SCHEMA, updates), ["k"]) == 3
    assert to_multiset(table.read()) == to_multiset([*EXISTING_ROWS[1:3], *updates])
    assert list_data_files(f"{table.path}/{PERIOD}=202502") == february_files
    assert not list_data_files(f"{table.path}.drafts")


@pytest.mark.parametrize("merge", [merging.merge_into, merging.upsert_into])
def test_merge_skips_empty_batch_and_requires_keys(spark, table, merge):
    files_before = list_data_files(table.path)
    assert merge(table, make_df(spark, SCHEMA, []), ["k"]) == 0
    with pytest.raises(ValueError, match="at least one key"):
        merge(table, make_df(spark, SCHEMA, EXISTING_ROWS), [])
    assert list_data_files(table.path) == files_before


def test_upsert_rejects_duplicate_keys_and_unknown_columns(spark, table):
    with pytest.raises(ValueError, match="repeats a key"):
        merging.upsert_into(
            table, make_df(spark, "k string, v int", [("a", 1), ("a", 1)]), ["k"]
        )
    with pytest.raises(ValueError, match="no column other"):
        merging.upsert_into(
            table, make_df(spark, "k string, other int", [("a", 1)]), ["k"]
        )


def test_upsert_matches_rows_without_partition_column(spark, table):
    batch_df = make_df(
        spark, "k string, v int", [("b", None), ("z", 9), (None, 7), (None, 7)]
    )
    assert merging.upsert_into(table, batch_df, ["k"]) == 4
    inserted = [("z", None, 9), (None, None, 7), (None, None, 7)]
    assert to_multiset(table.read()) == to_multiset(
        [EXISTING_ROWS[0], ("b", FEBRUARY, None), *EXISTING_ROWS[2:], *inserted]
    )


def test_append_resolves_columns_by_name_and_preserves_existing_files(spark, table):
    files_before = list_data_files(table.path)
    assert table.append(make_df(spark, SCHEMA, [])) == 0
    assert list_data_files(table.path) == files_before
    assert table.append(make_df(spark, "day date, k string", [(JANUARY, "a")] * 2)) == 2
    assert to_multiset(table.read()) == to_multiset(
        [*EXISTING_ROWS, *[("a", JANUARY, None)] * 2]
    )
    assert list_data_files(table.path) > files_before
    with pytest.raises(ValueError, match="no column other"):
        table.append(make_df(spark, "other int", [(1,)]))


def test_append_ignores_task_output_from_aborted_append(spark, table):
    stale_task_path = f"{table.path}/_temporary/0/task_202501010000000000_0001_m_000000/{PERIOD}=202501"
    make_df(spark, SCHEMA, EXISTING_ROWS[:1]).write.parquet(stale_task_path)
    table.append(make_df(spark, SCHEMA, EXISTING_ROWS[:1]))
    assert to_multiset(table.read()) == to_multiset([*EXISTING_ROWS, EXISTING_ROWS[0]])


def test_keep_latest_replaces_rows_only_with_higher_ranked_updates(spark, table):
    updates = [
        ("a", MARCH, 0),
        ("b", MARCH, 9),
        (None, MARCH, 5),
        (None, MARCH, 6),
        ("d", None, None),
    ]
    merging.keep_latest(table, make_df(spark, SCHEMA, updates), ["k"], ["v"])
    assert to_multiset(table.read()) == to_multiset(
        [
            EXISTING_ROWS[0],
            EXISTING_ROWS[2],
            ("b", MARCH, 9),
            (None, MARCH, 6),
            ("d", None, None),
        ]
    )


@pytest.fixture
def long_history(spark, tmp_path):
    """Create a table spanning three years, with ten keys per month, each prefixed with its month."""
    monthly_table = create_monthly_table(spark, tmp_path)
    months = [
        date(year, month, 1) for year in (2022, 2023, 2024) for month in range(1, 13)
    ]
    monthly_table.overwrite(
        make_df(
            spark, SCHEMA, [(f"{day}/{n}", day, 1) for day in months for n in range(10)]
        )
    )
    return monthly_table


@pytest.mark.parametrize(
    "merge",
    [
        merging.merge_into,
        merging.upsert_into,
        partial(merging.keep_latest, ranking=["v"]),
    ],
)
def test_daily_merge_appends_new_rows_and_rewrites_only_updated_partition(
    spark, long_history, merge
):
    files_before = list_data_files(long_history.path)
    daily_batch = [(f"new/{n}", date(2024, 12, 31), 1) for n in range(5)] + [
        ("2023-06-01/0", date(2023, 6, 1), 2)
    ]
    merge(long_history, make_df(spark, SCHEMA, daily_batch), ["k"])
    files_after = list_data_files(long_history.path)
    assert {file.parent.name for file in files_before - files_after} == {
        f"{PERIOD}=202306"
    }
    assert spark.read.parquet(*map(str, files_after - files_before)).count() == 5 + 10
    assert to_multiset(long_history.read().select("v")) == {(1,): 364, (2,): 1}


def test_keep_latest_skips_write_for_duplicate_or_stale_rows(spark, table):
    files_before = list_data_files(table.path)
    merging.keep_latest(
        table, make_df(spark, SCHEMA, [*EXISTING_ROWS, ("b", MARCH, 0)]), ["k"], ["v"]
    )
    assert list_data_files(table.path) == files_before


def test_series_context_limits_lookback_to_preceding_rows(spark, long_history):
    series = DailySeries(("k",), "day", "v", ("v",))
    last_month = date(2024, 12, 1)
    next_day_df = make_df(spark, SCHEMA, [(f"{last_month}/0", date(2024, 12, 2), 7)])
    assert merging.read_series_context(long_history, series, next_day_df).count() <= 20

    updates_df = make_df(
        spark, SCHEMA, [("2022-01-01/0", last_month, 8), ("never seen", last_month, 9)]
    )
    context_df = merging.read_series_context(long_history, series, updates_df)
    assert context_df.count() < 180
    assert to_multiset(
        series.splice(context_df, updates_df).select("v", "_previous")
    ) == to_multiset([(8, 1), (9, None)])


def test_merge_evolves_table_schema_to_match_updates(spark, table, tmp_path):
    updates_df = make_df(
        spark, "k string, day date, note string", [("a", JANUARY, "new")]
    )
    merging.merge_into(table, updates_df, ["k"])
    reloaded_df = create_monthly_table(spark, tmp_path).read()
    assert reloaded_df.dtypes == updates_df.dtypes
    assert to_multiset(reloaded_df) == to_multiset(
        [
            ("a", JANUARY, "new"),
            *((key, day, None) for key, day, _ in EXISTING_ROWS[1:]),
        ]
    )


def test_overwrite_leaves_table_unchanged_when_evaluation_fails(spark, table):
    failing_df = table.read().withColumn(
        "v", F.expr("if(k = 'c', raise_error('stop'), v + 1)")
    )
    with pytest.raises(SparkRuntimeException):
        table.overwrite(failing_df)
    assert table.recover()
    assert to_multiset(table.read()) == to_multiset(EXISTING_ROWS)


def test_write_interrupted_between_partitions_is_recovered_exactly_once(
    spark, table, tmp_path
):
    updates = [("a", MARCH, 10), ("b", FEBRUARY, 20)]
    with pytest.raises(SimulatedFailure):
        merging.merge_into(
            create_monthly_table(spark, tmp_path, PartialWriteTable),
            make_df(spark, SCHEMA, updates),
            ["k"],
        )
    assert (
        to_multiset(table.read()) == to_multiset([updates[0], *EXISTING_ROWS[2:]])
        and not table.exists()
    )

    reopened_table = create_monthly_table(spark, tmp_path)
    merging.merge_into(
        reopened_table, make_df(spark, SCHEMA, [("b", FEBRUARY, 30)]), ["k"]
    )
    reopened_table.recover()
    assert to_multiset(reopened_table.read()) == to_multiset(
        [updates[0], ("b", FEBRUARY, 30), *EXISTING_ROWS[2:]]
    )


def test_interrupted_initial_write_is_treated_as_missing_table(spark, tmp_path):
    with pytest.raises(SimulatedFailure):
        create_monthly_table(spark, tmp_path, PartialWriteTable).overwrite(
            make_df(spark, SCHEMA, EXISTING_ROWS)
        )
    reopened_table = create_monthly_table(spark, tmp_path)
    assert merging.get_high_water_mark(reopened_table, "day") is None
    merging.merge_into(reopened_table, make_df(spark, SCHEMA, EXISTING_ROWS), ["k"])
    assert to_multiset(reopened_table.read()) == to_multiset(EXISTING_ROWS)


def test_empty_table_preserves_schema_and_has_no_high_water_mark(
    spark, table, tmp_path
):
    table.overwrite(make_df(spark, SCHEMA, []))
    reopened_table = create_monthly_table(spark, tmp_path)
    assert reopened_table.read().columns == ["k", "day", "v"]
    assert merging.get_high_water_mark(reopened_table, "day") is None


def test_high_water_mark_scans_only_modified_partitions(spark, tmp_path):
    scanned_periods = []

    class ReadTrackingTable(Table):
        def read(self, periods=None):
            scanned_periods.extend(periods or [])
            return super().read(periods)

    def get_mark_and_scanned_periods():
        scanned_periods.clear()
        return merging.get_high_water_mark(
            create_monthly_table(spark, tmp_path, ReadTrackingTable), "at"
        ), sorted(scanned_periods)

    schema = "day date, at timestamp_ntz"
    timestamps = [datetime(2025, 4, day, 6, 0, 0, day) for day in (1, 2, 3)]
    table = create_monthly_table(spark, tmp_path)
    table.overwrite(
        make_df(
            spark,
            schema,
            [(JANUARY, timestamps[1]), (FEBRUARY, timestamps[0]), (None, None)],
        )
    )
    assert get_mark_and_scanned_periods() == (timestamps[1], [0, 202501, 202502])
    assert get_mark_and_scanned_periods() == (timestamps[1], [])
    table.append(make_df(spark, schema, [(FEBRUARY, timestamps[2])]))
    assert get_mark_and_scanned_periods() == (timestamps[2], [202502])
    table.overwrite(make_df(spark, schema, [(FEBRUARY, timestamps[0])]), [202502])
    assert get_mark_and_scanned_periods() == (timestamps[1], [202502])
    # Simulate a corrupt high-water mark cache file.
    Path(f"{table.path}.marks/at.json").write_text('{"cut')
    assert get_mark_and_scanned_periods() == (timestamps[1], [0, 202501, 202502])


def test_filter_newer_than_excludes_rows_at_high_water_mark(spark):
    high_water_mark = datetime(2025, 1, 1)
    df = make_df(
        spark,
        "t timestamp_ntz",
        [(high_water_mark,), (high_water_mark.replace(microsecond=1),)],
    )
    assert [
        merging.filter_newer_than(df, "t", since).count()
        for since in (high_water_mark, None)
    ] == [1, 2]


def test_scd2_opens_closes_and_reopens_versions_ignoring_untracked_changes(
    spark, tmp_path
):
    table = Table(spark, str(tmp_path / "history"), merging.HISTORY_PARTITIONING)
    history = VersionHistory("card", ("job",))
    timestamps = [datetime(2025, month, 1) for month in range(1, 6)]
    extracts = [
        [(1, "cook", "old")],
        [(1, "cook", "new")],
        [(1, None, "new")],
        [],
        [(1, None, "back")],
    ]

    def apply_extract(rows, extracted_at):
        return merging.merge_extract(
            table,
            history,
            make_df(spark, "card int, job string, street string", rows),
            extracted_at,
        )

    assert [
        apply_extract(rows, extracted_at)
        for rows, extracted_at in zip(extracts, timestamps)
    ] == [1, 0, 2, 1, 1]
    assert apply_extract(extracts[-1], timestamps[-1]) == 0
    with pytest.raises(ValueError, match="earlier"):
        apply_extract(extracts[0], timestamps[3])
    expected_versions = [
        ("old", timestamps[0], timestamps[2]),
        ("new", timestamps[2], timestamps[3]),
        ("back", timestamps[4], None),
    ]
    assert to_multiset(
        table.read().select("street", "valid_from", "valid_to")
    ) == to_multiset(expected_versions)


def test_scratch_dir_is_created_under_checkpoint_dir_and_cleaned_up(spark):
    with temporary(spark, "test") as scratch:
        assert scratch.store_counted(spark.range(3))[1] == 3
        assert scratch.path.startswith(spark.conf.get("spark.checkpoint.dir"))
    assert not Path(scratch.path).exists()
    assert Path(scratch.path).parent.exists()


def test_checkpoint_dir_is_required_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_root(cluster_session)
