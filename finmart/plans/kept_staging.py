"""Persisted staging table for transactions, maintained incrementally from an append-only raw table.

Each run cleans and deduplicates only the new raw files, instead of shuffling and rewriting the full history.
A manifest next to the table lists the raw files already processed. File names are never reused, so a missing
file means the raw table was overwritten, which triggers a full refresh.
"""

import logging

from pyspark.sql import DataFrame

from finmart.models.staging import TRANSACTIONS
from finmart.storage import files
from finmart.storage.merging import keep_latest
from finmart.warehouse import Warehouse

log = logging.getLogger(__name__)

_FOLDER = "kept_staging"


def enable_persisted_staging(warehouse: Warehouse) -> None:
    """Persist staged transactions in all subsequent builds."""
    if not is_staging_persisted(warehouse):
        files.write_text(warehouse.spark, _get_manifest_path(warehouse), "")


def is_staging_persisted(warehouse: Warehouse) -> bool:
    """Return whether persisted staging is enabled."""
    return files.exists(warehouse.spark, _get_manifest_path(warehouse))


def refresh_persisted_staging(warehouse: Warehouse) -> DataFrame:
    """Refresh the persisted staging table from the raw table and return it.

    The manifest is written last and the merge is idempotent, so an interrupted call is safe to retry.
    """
    spark = warehouse.spark
    raw_table = warehouse.table(TRANSACTIONS.source)
    table_name = (
        "transactions_by_day" if warehouse.is_partitioned_by_day() else "transactions"
    )
    table = warehouse.output(
        _FOLDER, table_name, warehouse.table("fact_transactions").partitioning
    )
    raw_files = {*raw_table.entries()}
    processed_files = {
        *files.read_text(spark, _get_manifest_path(warehouse)).splitlines()
    }
    if not (table.recover() and processed_files and processed_files <= raw_files):
        table.overwrite(TRANSACTIONS.stage(raw_table.read()))
    elif new_files := raw_files - processed_files:
        new_df = spark.read.schema(raw_table.schema).parquet(
            *(f"{raw_table.path}/{name}" for name in new_files)
        )
        keep_latest(
            table, TRANSACTIONS.clean(new_df), [TRANSACTIONS.key], TRANSACTIONS.ranking
        )
        log.info(
            "staged %d of %d raw transaction files", len(new_files), len(raw_files)
        )
    files.write_text(spark, _get_manifest_path(warehouse), "\n".join(sorted(raw_files)))
    return table.read()


def _get_manifest_path(warehouse: Warehouse) -> str:
    return f"{warehouse.root}/{_FOLDER}/raw_files.txt"
