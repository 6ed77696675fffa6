"""A Parquet table that can be safely overwritten from its own data and recovers from interrupted writes."""

import json
import logging
import random
from collections.abc import Collection
from dataclasses import dataclass
from functools import partial
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from finmart.operators.frames import create_empty_df
from finmart.operators.merge import conform_to_schema, require_known_columns
from finmart.schemas import to_ddl
from finmart.session import run_concurrently
from finmart.storage import files
from finmart.storage.scratch import Scratch

log = logging.getLogger(__name__)

PERIOD = "_period"
NO_PERIOD = 0


@dataclass(frozen=True)
class Partitioning:
    """Derives an integer partition value from a SQL expression over one column. Nulls map to ``NO_PERIOD``."""

    column: str
    expression: str

    @classmethod
    def by_day(cls, column: str) -> "Partitioning":
        """Partition by day, e.g. 20251130."""
        return cls(
            column, f"year({column}) * 10000 + month({column}) * 100 + day({column})"
        )

    @classmethod
    def by_month(cls, column: str) -> "Partitioning":
        """Partition by month, e.g. 202511."""
        return cls(column, f"year({column}) * 100 + month({column})")

    @classmethod
    def by_year(cls, column: str) -> "Partitioning":
        """Partition by year, e.g. 2025."""
        return cls(column, f"year({column})")

    def period(self) -> Column:
        """Return the column expression for each row's partition value."""
        return F.expr(
            f"CAST(coalesce({self.expression}, {NO_PERIOD}) AS int) AS {PERIOD}"
        )


class Table:
    """A single-writer directory of Parquet files, optionally partitioned by period.

    Spark cannot safely overwrite files that the same job reads, and its overwrite is not atomic. Changes
    to an existing table are therefore first written to a sibling staging directory, then committed by
    clearing the replaced data and moving the staged files in. An interruption during staging leaves the table
    unchanged; an interrupted commit is completed from the staged files by the next writer. Readers may see the
    replaced partitions as missing during the commit, which only renames files.
    """

    def __init__(
        self, spark: SparkSession, path: str, partitioning: Partitioning | None = None
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self.partitioning = partitioning
        self._drafts = f"{self.path}.drafts"
        self._creating = f"{self._drafts}/_CREATING"
        self._schema: StructType | None = None

    @property
    def schema(self) -> StructType:
        """The stored schema, including the partition column."""
        if self._schema is None:
            self._schema = self.spark.read.parquet(self.path).schema
        return self._schema

    @property
    def columns(self) -> dict[str, str]:
        """The names and types of the columns that ``read`` returns."""
        return {
            field.name: field.dataType.simpleString()
            for field in self.schema
            if field.name != PERIOD
        }

    def read(self, partitions: Collection[int] | None = None) -> DataFrame:
        """Read the whole table, or only ``partitions``. Files in other partitions are never listed."""
        if partitions is None or not self.partitioning:
            return self.spark.read.schema(self.schema).parquet(self.path).drop(PERIOD)
        partition_dirs = [
            self._folder(partition)
            for partition in self.periods()
            if partition in partitions
        ]
        if not partition_dirs:
            return create_empty_df(self.spark, self.columns)
        return self.spark.read.schema(to_ddl(self.columns)).parquet(*partition_dirs)

    def periods(self) -> list[int]:
        """List the partition values that have a directory."""
        return [
            int(name.partition("=")[2])
            for name in self.entries()
            if name.startswith(f"{PERIOD}=")
        ]

    def entries(self, directory: str | None = None) -> list[str]:
        """List data file and partition directory names in ``directory``, which defaults to the table path."""
        names = (
            path.rpartition("/")[2]
            for path in files.list_directory(self.spark, directory or self.path)
        )
        return [name for name in names if name.startswith(("part-", f"{PERIOD}="))]

    def exists(self) -> bool:
        """Return whether the table exists and has no incomplete creation or pending commit."""
        is_created = files.has_content(self.spark, self.path) and not files.exists(
            self.spark, self._creating
        )
        return is_created and not self._unpublished()

    def recover(self) -> bool:
        """Complete any interrupted commit and return whether the table exists.

        Writers call this before reading the table to compute their own changes.
        """
        for staging_path in self._unpublished():
            log.warning(
                "completing an interrupted write to %s from %s", self.path, staging_path
            )
            self._publish(staging_path)
        return self.exists()

    def gather(self, df: DataFrame) -> DataFrame:
        """Rebalance rows by partition to avoid small files, while still splitting large partitions across tasks."""
        if not self.partitioning:
            return df
        return (
            df.select("*", self.partitioning.period())
            .hint("rebalance", PERIOD)
            .drop(PERIOD)
        )

    def overwrite(
        self,
        df: DataFrame,
        partitions: Collection[int] | None = None,
        gathered: bool = False,
    ) -> int:
        """Overwrite the table, or only ``partitions``, and return the row count. ``df`` may read from this table.

        Rows for other partitions are appended in the same commit, without rewriting those partitions.
        Set ``gathered`` to skip rebalancing if ``df`` comes from ``gather`` or directly from the table's files.
        """
        df, observation = self._laid_out(df if gathered else self.gather(df))
        if not self.recover():
            self._create(df)
            return observation.get["rows"]

        staging_dir = Scratch(self.spark, "draft", parent=self._drafts)
        try:
            self._save(df, staging_dir.path)
        except Exception:
            staging_dir.discard()
            raise
        existing_partitions = {*self.periods()}
        is_full_overwrite = (
            partitions is None
            or not self.partitioning
            or existing_partitions <= {*partitions}
        )
        commit_plan = {
            "schema": df.schema.jsonValue(),
            "replaced": (
                None
                if is_full_overwrite
                else sorted(existing_partitions & {*partitions})
            ),
            "filled": observation.get["periods"],
        }
        files.write_text(
            self.spark, f"{staging_dir.path}/_PLAN", json.dumps(commit_plan)
        )
        files.rename(
            self.spark, f"{staging_dir.path}/_PLAN", f"{staging_dir.path}/_READY"
        )
        self._publish(staging_dir.path)
        staging_dir.discard()
        return observation.get["rows"]

    def append(self, df: DataFrame) -> int:
        """Append rows, matching columns by name, and return the row count. Missing columns are filled with nulls."""
        if not self.recover():
            return self.overwrite(df)
        require_known_columns(df, self.columns)
        if df.isEmpty():
            return 0
        df, observation = self._laid_out(
            self.gather(conform_to_schema(df, self.columns))
        )
        # With the default attempt ID, this job would also commit files left behind by a killed job.
        writer = files.parquet_writer(df).option(
            "mapreduce.job.application.attempt.id", random.randrange(1, 2**31)
        )
        writer.parquet(
            self.path, mode="append", partitionBy=PERIOD if self.partitioning else None
        )
        self._changed(observation.get["periods"])
        return observation.get["rows"]

    def overwrite_new_periods(self, df: DataFrame) -> None:
        """Write complete partitions using dynamic partition overwrite. ``df`` must not read from this table.

        No staging is needed, because retrying the call repairs an interrupted write.
        """
        df = df.select("*", self.partitioning.period())
        if self.recover():
            self._write(df, whole=False)
        else:
            self._create(df)

    def _unpublished(self) -> list[str]:
        staging_paths = files.list_directory(self.spark, self._drafts)
        return [
            path for path in staging_paths if files.exists(self.spark, f"{path}/_READY")
        ]

    def _folder(self, partition: int) -> str:
        return f"{self.path}/{PERIOD}={partition}"

    def _laid_out(self, df: DataFrame) -> tuple[DataFrame, Observation]:
        """Add the partition column if needed, and attach an observation of the row count and partition values."""
        if self.partitioning:
            df = df.select("*", self.partitioning.period())
        observation = Observation()
        partitions_sql = (
            f"collect_set({PERIOD if self.partitioning else NO_PERIOD}) AS periods"
        )
        return (
            df.observe(observation, F.expr("count(*) AS rows"), F.expr(partitions_sql)),
            observation,
        )

    def _create(self, df: DataFrame) -> None:
        files.write_text(self.spark, self._creating, "")
        self._write(df, whole=True)
        files.rename(
            self.spark, self._creating, f"{self._drafts}/_CREATED-{uuid4().hex}"
        )

    def _write(self, df: DataFrame, whole: bool) -> None:
        self._save(df, self.path, "static" if whole else "dynamic")
        self._settle(df.schema, None)

    def _save(self, df: DataFrame, path: str, overwrite_mode: str = "static") -> None:
        writer = files.parquet_writer(df).option(
            "partitionOverwriteMode", overwrite_mode
        )
        writer.parquet(
            path, mode="overwrite", partitionBy=PERIOD if PERIOD in df.columns else None
        )

    def _publish(self, staging_path: str) -> None:
        """Commit a staged write to the table. Each step is safe to retry until the next one has started."""
        commit_plan = json.loads(files.read_text(self.spark, f"{staging_path}/_READY"))
        schema = StructType.fromJson(commit_plan["schema"])
        is_full_overwrite = commit_plan["replaced"] is None
        if not files.exists(self.spark, f"{staging_path}/_MOVING"):
            empty_df = self._no_rows(schema)
            paths_to_clear = (
                [self.path]
                if is_full_overwrite
                else map(self._folder, commit_plan["replaced"])
            )
            run_concurrently(
                self.spark,
                {path: partial(self._save, empty_df, path) for path in paths_to_clear},
            )
            files.write_text(self.spark, f"{staging_path}/_MOVING", "")
        self._move_in(staging_path, self.entries(staging_path))
        self._settle(schema, None if is_full_overwrite else commit_plan["filled"])
        files.rename(self.spark, f"{staging_path}/_READY", f"{staging_path}/_DONE")

    def _move_in(self, staging_path: str, entries: Collection[str]) -> None:
        for entry in entries:
            target_exists = files.exists(self.spark, f"{self.path}/{entry}")
            for relative_path in (
                [f"{entry}/{file}" for file in self.entries(f"{staging_path}/{entry}")]
                if target_exists
                else [entry]
            ):
                files.rename(
                    self.spark,
                    f"{staging_path}/{relative_path}",
                    f"{self.path}/{relative_path}",
                )

    def _no_rows(self, schema: StructType) -> DataFrame:
        return create_empty_df(
            self.spark, {field.name: field.dataType.simpleString() for field in schema}
        )

    def _settle(
        self, schema: StructType, written_partitions: Collection[int] | None
    ) -> None:
        if (
            self.partitioning
            and not written_partitions
            and not files.has_glob_match(self.spark, f"{self.path}/{PERIOD}=*/part-*")
        ):
            # An empty partitioned write produces no data files, so write one to preserve the schema.
            self._save(self._no_rows(schema).drop(PERIOD), self._folder(NO_PERIOD))
        self._schema = schema
        self._changed(written_partitions)

    def _changed(self, written_partitions: Collection[int] | None) -> None:
        """Post-write hook. Receives the partitions written, or ``None`` if any may have been added or removed."""
