from datetime import date, datetime

import pytest

from finmart.cli import main
from finmart.plans.build import build_marts, load_seeds, open_staging_reader
from finmart.plans.kept_staging import enable_persisted_staging
from finmart.sources.seeds import STARTER_SEEDS
from finmart.storage.table import PERIOD
from finmart.warehouse import Warehouse
from tests.support import to_multiset, make_df, raw_transactions


def make_transaction(transaction_id, day, **overrides):
    return {
        "trans_num": f"t{transaction_id}",
        "trans_date_trans_time": datetime(2025, 2, day),
        **overrides,
    }


def test_date_correction_rewrites_only_original_partition(spark, tmp_path):
    assert (
        main(["partition-by-day", "--warehouse", str(tmp_path), "--prefix", "by_day"])
        == 0
    )
    warehouse = Warehouse(spark, str(tmp_path), "by_day")
    load_seeds(warehouse, STARTER_SEEDS, ["currency_codes"])
    enable_persisted_staging(warehouse)

    def load_and_list_files(*transactions):
        warehouse.table("raw_transactions").append(
            raw_transactions(spark, *transactions)
        )
        with open_staging_reader(warehouse) as read_staging:
            build_marts(
                warehouse, read_staging, date(2025, 4, 1), ["fact_transactions"]
            )
        return set(tmp_path.rglob(f"{PERIOD}=*/*.parquet"))

    files_before = load_and_list_files(
        *(make_transaction(day, day) for day in (1, 2, 3, 4))
    )
    files_after = load_and_list_files(
        make_transaction(2, 4, amt=7.0, _loaded_at=datetime(2025, 3, 3, 6))
    )
    assert {file.parent.name for file in files_before - files_after} == {
        f"{PERIOD}=20250202"
    }
    stored_df = warehouse.read("fact_transactions").selectExpr(
        "day(transaction_date)", "int(transaction_amount)"
    )
    assert to_multiset(stored_df) == to_multiset([(1, 10), (3, 10), (4, 10), (4, 7)])


def test_partition_by_day_rejects_fact_already_partitioned_by_month(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path), "by_month")
    warehouse.table("fact_transactions").overwrite(
        make_df(spark, "transaction_date date", [(date(2025, 2, 1),)])
    )
    with pytest.raises(ValueError, match="already stored by month"):
        warehouse.partition_by_day()
    assert not warehouse.is_partitioned_by_day()
