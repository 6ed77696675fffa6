"""Bootstrap a warehouse from an export."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import partial

from pyspark.sql import SparkSession

from finmart.plans.ingest import Landing
from finmart.session import run_concurrently
from finmart.sources.exports import export_path, read_export
from finmart.sources.landing import land_lines
from finmart.sources.seeds import SEEDS, write_seed
from finmart.storage.scratch import temporary
from finmart.warehouse import RAW_TABLES, Warehouse


def attach_tables(warehouse: Warehouse, data_dir: str, names: Sequence[str]) -> None:
    """Register exported tables in place, for jobs that only read them."""
    for name in names:
        warehouse.attach(name, export_path(data_dir, name))


def copy_raw_tables(
    warehouse: Warehouse, data_dir: str, names: Sequence[str] = RAW_TABLES
) -> None:
    """Copy exported raw tables into the warehouse, for jobs that load into them."""

    def copy_table(name: str) -> int:
        return warehouse.table(name).overwrite(
            read_export(warehouse.spark, data_dir, name)
        )

    run_concurrently(
        warehouse.spark, {name: partial(copy_table, name) for name in names}
    )


@contextmanager
def unpacked_seeds(
    spark: SparkSession, data_dir: str, names: Sequence[str] = SEEDS
) -> Iterator[str]:
    """Yield a temporary folder containing an export's manually maintained reference data as seed files."""
    with temporary(spark, "seeds") as folder:

        def unpack_seed(name: str) -> None:
            write_seed(read_export(spark, data_dir, name), f"{folder.path}/{name}.csv")

        run_concurrently(spark, {name: partial(unpack_seed, name) for name in names})
        yield folder.path


@contextmanager
def unpacked_landing(spark: SparkSession, data_dir: str) -> Iterator[Landing]:
    """Yield a ``Landing`` with an export's pending CSV files in a temporary folder. Payloads are read in place."""
    with temporary(spark, "landing") as folder:
        land_lines(read_export(spark, data_dir, "txn_csv_lines"), folder.path)
        yield Landing(
            folder.path,
            export_path(data_dir, "price_payloads"),
            export_path(data_dir, "fx_payloads"),
        )
