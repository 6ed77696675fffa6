"""Warehouse table definitions, storage layout and catalog registration for SQL access."""

import hashlib
import json
from collections.abc import Collection, Sequence
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from finmart.functions.sql import register_sql_functions
from finmart.models.docs import COLUMN_DOCS, TABLE_DOCS
from finmart.models.staging import MODELS
from finmart.operators.frames import create_local_df
from finmart.schemas import INPUT_TABLES
from finmart.storage import files
from finmart.storage.merging import HISTORY_PARTITIONING
from finmart.storage.scratch import Scratch
from finmart.storage.table import PERIOD, Partitioning, Table


@dataclass(frozen=True)
class TableLayout:
    """The layer that a table or view belongs to, and how a table is partitioned."""

    layer: str
    partitioning: Partitioning | None = None


LAYOUT = {
    "raw_transactions": TableLayout("raw"),
    "raw_prices": TableLayout("raw", Partitioning.by_month("date")),
    "raw_rates": TableLayout("raw", Partitioning.by_year("date")),
    "rejected_price_payloads": TableLayout("raw"),
    "rejected_fx_payloads": TableLayout("raw"),
    "currency_codes": TableLayout("seeds"),
    "security_list": TableLayout("seeds"),
    "market_holidays": TableLayout("seeds"),
    "stg_transactions": TableLayout("staging"),
    "stg_market_prices": TableLayout("staging"),
    "stg_exchange_rates": TableLayout("staging"),
    "snap_customers": TableLayout("snapshots", HISTORY_PARTITIONING),
    "dim_dates": TableLayout("marts"),
    "dim_currencies": TableLayout("marts"),
    "dim_customers": TableLayout("marts"),
    "dim_merchants": TableLayout("marts"),
    "dim_securities": TableLayout("marts"),
    "fact_transactions": TableLayout(
        "marts", Partitioning.by_month("transaction_date")
    ),
    "fact_daily_prices": TableLayout("marts", Partitioning.by_month("price_date")),
    "fact_exchange_rates": TableLayout("marts", Partitioning.by_year("rate_date")),
}

RAW_TABLES = ("raw_transactions", "raw_prices", "raw_rates")
STAGING_VIEWS = tuple(MODELS)
DIMENSIONS = tuple(name for name in LAYOUT if name.startswith("dim_"))
FACTS = tuple(name for name in LAYOUT if name.startswith("fact_"))

_DAILY_PARTITIONING = Partitioning.by_day("transaction_date")

# Table property that stores a hash of the DDL used to create the catalog entry.
_DEFINITION_PROPERTY = "finmart.definition"


class Warehouse:
    """Tables under ``root/<layer>/<name>``, registered in the catalog as ``<prefix>_<layer>.<name>``.

    The files are the source of truth. Tables are external and ``reopen`` can restore their catalog entries,
    so the warehouse works the same with a metastore and with an in-memory catalog.
    """

    def __init__(self, spark: SparkSession, root: str, prefix: str = "finmart"):
        if not prefix.isidentifier():
            raise ValueError(f"{prefix!r} cannot begin the name of a namespace")
        self.spark = spark
        self.root = files.qualified(spark, root)
        self.prefix = prefix
        self._by_day_marker = f"{self.root}/settings/transactions_by_day"
        self._tables = {
            name: WarehouseTable(self, name)
            for name in LAYOUT
            if name not in STAGING_VIEWS
        }

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse with unique namespaces in the session's checkpoint directory."""
        return cls(
            spark, Scratch(spark, "warehouse").path, f"finmart_{uuid4().hex[:12]}"
        )

    def reopen(self) -> "Warehouse":
        """Register the stored tables and staging views that are missing from the session's catalog.

        A table left partially written by an interrupted run is skipped until ``recover`` completes it.
        """
        for name, table in self._tables.items():
            if not self.has(name) and table.exists():
                table.register()
        for name, model in MODELS.items():
            if not self.has(name) and self.has(model.source):
                self.publish_view(name)
        return self

    def recover(self) -> "Warehouse":
        """Complete interrupted writes so that no model is built from a partially written table."""
        for table in self._tables.values():
            table.recover()
        return self.reopen()

    def partition_by_day(self) -> None:
        """Permanently partition transactions by day instead of month, so a correction rewrites only its day.

        This suits feeds with gigabytes of data per day. Call it before the transaction fact table is built.
        """
        fact_table = self.table("fact_transactions")
        if fact_table.recover() and not self.is_partitioned_by_day():
            raise ValueError(f"{fact_table.path} is already stored by month")
        files.write_text(self.spark, self._by_day_marker, "")
        fact_table.partitioning = _DAILY_PARTITIONING

    def is_partitioned_by_day(self) -> bool:
        """Return whether transactions are partitioned by day."""
        return files.exists(self.spark, self._by_day_marker)

    def qualified(self, name: str) -> str:
        """Return the qualified catalog name of a table or view."""
        return f"{self._namespace(name)}.{name}"

    def has(self, name: str) -> bool:
        """Return whether a table or view exists in the catalog."""
        return self.spark.catalog.tableExists(self.qualified(name))

    def read(self, name: str) -> DataFrame:
        """Read a registered table or view, dropping its partition column."""
        return self.spark.table(self.qualified(name)).drop(PERIOD)

    def sql(self, statement: str) -> DataFrame:
        """Run a SQL statement that can use unqualified table names and the library's SQL functions."""
        register_sql_functions(self.spark)
        for name in filter(self.has, LAYOUT):
            self.read(name).createOrReplaceTempView(name)
        return self.spark.sql(statement)

    def table(self, name: str) -> Table:
        """Return the underlying ``Table`` for writing. Each write also updates the catalog."""
        return self._tables[name]

    def output(
        self, subdir: str, name: str, partitioning: Partitioning | None = None
    ) -> Table:
        """Return a job output table, such as a published report, stored outside the layers and the catalog."""
        return Table(self.spark, f"{self.root}/{subdir}/{name}", partitioning)

    def attach(self, name: str, path: str) -> None:
        """Register external Parquet data as an input table. The data is never copied or modified."""
        self.register(name, INPUT_TABLES[name], files.qualified(self.spark, path))

    def register(
        self,
        name: str,
        columns: dict[str, str],
        path: str,
        written_periods: Collection[int] | None = None,
    ) -> None:
        """Register a directory in the catalog as an external table, with table and column comments.

        An entry whose definition is unchanged is only refreshed, so it keeps its grants and stays available.
        If only the partitions in ``written_periods`` can be new, they are added without listing the directory.
        """
        column_definitions = ", ".join(
            f"`{column}` {data_type}{_comment_clause(column)}"
            for column, data_type in columns.items()
        )
        partition_clause = f"PARTITIONED BY ({PERIOD})" if PERIOD in columns else ""
        definition = f"({column_definitions}) USING parquet {partition_clause} LOCATION {_quote_sql_string(path)} COMMENT {_quote_sql_string(TABLE_DOCS[name])}"
        digest = hashlib.sha256(definition.encode()).hexdigest()
        table = self.qualified(name)
        if (
            self.has(name)
            and self._describe(name)
            .get("table_properties", {})
            .get(_DEFINITION_PROPERTY)
            == digest
        ):
            self.spark.catalog.refreshTable(table)
        else:
            self.spark.sql(f"DROP TABLE IF EXISTS {self._prepare(name)}")
            self.spark.sql(
                f"CREATE TABLE {table} {definition} TBLPROPERTIES ('{_DEFINITION_PROPERTY}' = '{digest}')"
            )
            written_periods = None
        if partition_clause and written_periods is None:
            self.spark.sql(f"REPAIR TABLE {table} SYNC PARTITIONS")
        elif partition_clause and written_periods:
            partition_specs = " ".join(
                f"PARTITION ({PERIOD} = {period})" for period in written_periods
            )
            self.spark.sql(f"ALTER TABLE {table} ADD IF NOT EXISTS {partition_specs}")

    def publish_view(self, name: str) -> None:
        """Create or replace a staging view over its raw table."""
        model = MODELS[name]
        columns = ", ".join(
            f"`{column}`{_comment_clause(column)}" for column in model.columns
        )
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {self._prepare(name)} ({columns}) COMMENT {_quote_sql_string(TABLE_DOCS[name])}"
            f" AS {model.view_sql(self.qualified(model.source))}"
        )

    def data_dictionary(self, table_names: Sequence[str]) -> DataFrame:
        """Return one row per column of the given tables, with their comments from the catalog."""
        rows = []
        for name in table_names:
            metadata = self._describe(name)
            rows += [
                (name, column["name"], metadata.get("comment"), column.get("comment"))
                for column in metadata["columns"]
                if column["name"] != PERIOD
            ]
        columns = ("table_name", "column_name", "table_comment", "column_comment")
        return create_local_df(self.spark, rows, dict.fromkeys(columns, "string"))

    def _describe(self, name: str) -> dict:
        return json.loads(
            self.spark.sql(f"DESCRIBE EXTENDED {self.qualified(name)} AS JSON").first()[
                0
            ]
        )

    def _namespace(self, name: str) -> str:
        return f"{self.prefix}_{LAYOUT[name].layer}"

    def _prepare(self, name: str) -> str:
        """Ensure that a table's namespace exists and return the table's qualified name."""
        location = _quote_sql_string(f"{self.root}/{LAYOUT[name].layer}")
        self.spark.sql(
            f"CREATE SCHEMA IF NOT EXISTS {self._namespace(name)} LOCATION {location}"
        )
        return self.qualified(name)


class WarehouseTable(Table):
    """A stored table whose catalog entry is kept in sync with its files."""

    def __init__(self, warehouse: Warehouse, name: str):
        layout = LAYOUT[name]
        super().__init__(
            warehouse.spark,
            f"{warehouse.root}/{layout.layer}/{name}",
            layout.partitioning,
        )
        if name == "fact_transactions" and warehouse.is_partitioned_by_day():
            self.partitioning = _DAILY_PARTITIONING
        self._warehouse = warehouse
        self._name = name

    def register(self, written_periods: Collection[int] | None = None) -> None:
        """Update the table's schema and partitions in the catalog."""
        columns = {field.name: field.dataType.simpleString() for field in self.schema}
        self._warehouse.register(self._name, columns, self.path, written_periods)

    def _changed(self, written_periods: Collection[int] | None) -> None:
        self.register(written_periods)


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _comment_clause(column: str) -> str:
    return (
        f" COMMENT {_quote_sql_string(COLUMN_DOCS[column])}"
        if column in COLUMN_DOCS
        else ""
    )
