"""Compare every query expressible in SQL with its SQL definition and inspect its physical plans."""

from pathlib import Path

import pytest

from finmart.cli import QUERIES
from finmart.definitions import defined_names, definition
from finmart.models.calendar import dim_dates
from finmart.models.star import StarSchema
from tests.support import assert_same_rows, open_export

# Incremental and streaming queries that must produce the same result as their batch equivalents.
DEFINITION_ALIASES = {
    "fact_transactions_incremental": "fact_transactions",
    "fact_daily_prices_incremental": "fact_daily_prices",
    "fact_exchange_rates_incremental": "fact_exchange_rates",
    "stream_upsert": "stg_transactions",
    "stream_revenue_eur": "monthly_revenue_eur",
}
UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "EvalPython",
    "InPandas",
)


@pytest.fixture
def explained_writes(spark, monkeypatch):
    """Print the plan of every DataFrame written, since the plan of a materialized result shows only a file scan."""
    df_class = type(spark.range(0))
    get_writer = df_class.write.fget
    monkeypatch.setattr(
        df_class, "write", property(lambda df: df.explain() or get_writer(df))
    )


@pytest.mark.parametrize(
    "name",
    [name for name in QUERIES if DEFINITION_ALIASES.get(name, name) in defined_names()],
)
def test_query_matches_sql_definition(
    spark, rough_export, explained_writes, capsys, name
):
    result_df = QUERIES[name](spark, rough_export)
    assert_same_rows(
        result_df,
        open_export(rough_export).sql(definition(DEFINITION_ALIASES.get(name, name))),
    )
    result_df.explain()
    plan = capsys.readouterr().out
    assert [operator for operator in UNSCALABLE_OPERATORS if operator in plan] == []


def test_calendar_matches_sql_definition(spark, rough_export):
    assert_same_rows(
        dim_dates(spark), open_export(rough_export).sql(definition("dim_dates"))
    )


def test_single_pass_history_matches_sequential_snapshots(spark, rough_export):
    expected = open_export(rough_export).sql(definition("snap_customers"))
    assert_same_rows(StarSchema(spark, rough_export).snap_customers, expected)


def test_every_query_is_documented():
    query_docs = (Path(__file__).parents[1] / "docs" / "queries.md").read_text()
    assert [name for name in QUERIES if f"| `{name}` |" not in query_docs] == []
