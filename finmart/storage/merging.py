"""Table merge operations. Each rewrites only the partitions where it replaces rows, and appends to the others."""

import hashlib
import json
import logging
from collections import defaultdict
from collections.abc import Collection, Iterator, Sequence
from contextlib import contextmanager, nullcontext
from dataclasses import dataclass
from datetime import datetime

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from finmart.functions.dates import timestamp_ntz_literal
from finmart.operators.frames import cached, join_null_safe
from finmart.operators.history import VALID_FROM, VALID_TO, VersionHistory
from finmart.operators.merge import (
    conform_to_schema,
    is_broadcastable,
    select_keys,
    replace_by_key,
    require_keys,
    schema_changes,
    upsert,
)
from finmart.operators.ranking import latest_per_key_few_duplicates, latest_per_key
from finmart.operators.series import DailySeries
from finmart.operators.sieve import (
    HASH_COLUMN,
    KeyBloomFilter,
    get_same_type_keys,
    key_hash_sql,
    build_common_key_filter,
)
from finmart.operators.skew import DEFAULT_LIMITS
from finmart.storage import files
from finmart.storage.scratch import temporary
from finmart.storage.table import NO_PERIOD, PERIOD, Partitioning, Table

log = logging.getLogger(__name__)

# Open versions have a null end time, so they share one partition and versions closed long ago are never rewritten.
HISTORY_PARTITIONING = Partitioning.by_month(VALID_TO)
_OPEN_VERSION_PARTITIONS = [NO_PERIOD]


def get_high_water_mark(table: Table, column: str) -> datetime | None:
    """Return the maximum value of a timestamp column, or ``None`` if the table is missing or empty.

    Each partition's maximum is cached in a sidecar file, keyed by a digest of its file names, which are never reused.
    Only partitions written since the last call are scanned, and a missing or stale cache affects only performance.
    """
    if not table.recover():
        return None
    if not table.partitioning:
        return table.read().agg(F.max(column)).first()[0]
    cache_path = f"{table.path}.marks/{column}.json"
    max_by_digest, digests = _read_cached_high_water_marks(
        table, cache_path
    ), _compute_partition_digests(table)
    if changed_partitions := [
        partition
        for partition, digest in digests.items()
        if digest not in max_by_digest
    ]:
        max_by_partition = dict(
            table.read(changed_partitions)
            .groupBy(table.partitioning.period())
            .agg(F.max(column))
            .collect()
        )
        max_by_digest |= {
            digests[partition]: max_by_partition.get(partition)
            and max_by_partition[partition].isoformat()
            for partition in changed_partitions
        }
        files.write_text(
            table.spark,
            cache_path,
            json.dumps({digest: max_by_digest[digest] for digest in digests.values()}),
        )
    return max(
        (
            datetime.fromisoformat(max_by_digest[digest])
            for digest in digests.values()
            if max_by_digest[digest]
        ),
        default=None,
    )


def _read_cached_high_water_marks(
    table: Table, cache_path: str
) -> dict[str, str | None]:
    """Read the cached high-water marks, or return an empty dict if the cache is missing or partially written."""
    try:
        return (
            json.loads(files.read_text(table.spark, cache_path))
            if files.exists(table.spark, cache_path)
            else {}
        )
    except (json.JSONDecodeError, Py4JJavaError):
        log.warning("%s is unreadable, so all of %s is scanned", cache_path, table.path)
        return {}


def _compute_partition_digests(table: Table) -> dict[int, str]:
    digests = defaultdict(hashlib.sha256)
    for path in sorted(table.read().inputFiles()):
        _, partition_dir, file_name = path.rsplit("/", 2)
        digests[int(partition_dir.partition("=")[2])].update(
            f"{partition_dir}/{file_name}".encode()
        )
    return {partition: digest.hexdigest() for partition, digest in digests.items()}


def filter_newer_than(
    df: DataFrame, column: str, high_water_mark: datetime | None
) -> DataFrame:
    """Return rows strictly after the high-water mark, or all rows if it is ``None``."""
    return (
        df
        if high_water_mark is None
        else df.filter(F.col(column) > timestamp_ntz_literal(high_water_mark))
    )


def merge_into(
    table: Table,
    delta: DataFrame,
    keys: Sequence[str],
    *,
    among: Collection[int] | None = None,
    cache: bool = True,
) -> int:
    """Merge ``delta`` by key, replacing matched rows and inserting the rest. Return its row count.

    Keys in ``delta`` must be unique, and matching is null-safe. The table's schema evolves to match
    ``delta``: added columns are null in existing rows, removed columns are dropped and changed types are cast.
    If the caller knows which partitions can contain matches, ``among`` limits the search to them. ``delta`` is
    read several times, but ``cache`` can be disabled if it comes directly from files.
    """
    require_keys(keys)
    if not table.recover():
        return table.overwrite(delta)
    with cached(delta) if cache else nullcontext():
        row_count, _, matched_partitions = _find_affected_partitions(
            table, delta, keys, among
        )
        if schema_diff := schema_changes(table.columns, dict(delta.dtypes)):
            log.info("the schema of %s follows its model (%s)", table.path, schema_diff)
            table.overwrite(
                replace_by_key(table.read(), delta, keys, row_count, table.gather),
                gathered=True,
            )
        elif row_count:
            merged_df = replace_by_key(
                table.read(matched_partitions),
                delta.select(*table.columns),
                keys,
                row_count,
                table.gather,
            )
            table.overwrite(merged_df, matched_partitions, gathered=True)
        return row_count


def upsert_into(table: Table, batch: DataFrame, keys: Sequence[str]) -> int:
    """Upsert a batch that may contain only a subset of the table's columns. Return its row count.

    Null keys never match, and duplicate keys in the batch raise ``ValueError``. A missing table is created with
    the batch's schema; an empty batch leaves an existing table unchanged.
    """
    require_keys(keys)
    with cached(batch):
        row_bytes = F.octet_length(F.struct("*").cast("string"))
        key_stats_df = batch.groupBy(*keys).agg(
            F.count("*").alias("_rows"), F.sum(row_bytes).alias("_bytes")
        )
        keys_not_null = " AND ".join(f"`{key}` IS NOT NULL" for key in keys)
        max_rows_per_key, total_bytes = key_stats_df.selectExpr(
            f"max(if({keys_not_null}, _rows, 1))", "sum(_bytes)"
        ).first()
        if (max_rows_per_key or 0) > 1:
            raise ValueError(
                f"the batch repeats a key {max_rows_per_key} times in ({', '.join(keys)})"
            )
        if not table.recover():
            return table.overwrite(batch)
        conformed_df = conform_to_schema(batch, table.columns)
        row_count, _, matched_partitions = _find_affected_partitions(
            table, conformed_df, keys
        )
        if row_count:
            effective_row_count = max(
                row_count, total_bytes // DEFAULT_LIMITS.narrow_row_bytes
            )
            candidates_df, unmatched_df = KeyBloomFilter(
                conformed_df.selectExpr(key_hash_sql(keys)), keys
            ).split(table.read(matched_partitions))
            upserted_df = table.gather(
                upsert(candidates_df, batch, keys, batch_rows=effective_row_count)
            )
            table.overwrite(
                unmatched_df.unionByName(upserted_df), matched_partitions, gathered=True
            )
        log.info("upserted a batch of %d rows into %s", row_count, table.path)
        return row_count


@dataclass(frozen=True)
class MergePlan:
    """A pending merge: the ``rows`` to write, already rebalanced, and the partitions to overwrite (``replaced``).

    ``touched`` lists the affected partitions and ``outcome`` holds their merged rows. ``None`` means the whole table.
    """

    rows: DataFrame
    replaced: list[int] | None
    touched: list[int] | None
    outcome: DataFrame

    def write_to(self, table: Table) -> None:
        """Apply the merge to the table it was planned for."""
        table.overwrite(self.rows, self.replaced, True)


def keep_latest(
    table: Table, arrivals: DataFrame, keys: Sequence[str], ranking: Sequence[str]
) -> None:
    """Merge ``arrivals`` into the table, keeping the highest-ranked existing or incoming row for each key."""
    if not table.recover():
        table.overwrite(latest_per_key_few_duplicates(arrivals, keys, ranking))
        return
    with latest_after(table, arrivals, keys, ranking) as plan:
        if plan.touched != []:
            plan.write_to(table)


@contextmanager
def latest_after(
    table: Table, arrivals: DataFrame, keys: Sequence[str], ranking: Sequence[str]
) -> Iterator[MergePlan]:
    """Yield the merge plan that ``keep_latest`` would apply. It is valid only inside the ``with`` block.

    Only rows that may share a key are ranked. An incoming row must outrank the existing row to replace it,
    so a replayed batch writes no rows. ``arrivals`` is read more than once and must be deterministic.
    """
    with temporary(table.spark, "arrivals") as scratch:
        deduplicated_df = latest_per_key_few_duplicates(
            arrivals, keys, ranking, scratch.store
        )
        if not table.recover():
            yield MergePlan(table.gather(deduplicated_df), None, None, deduplicated_df)
            return
        _, incoming_partitions, matched_partitions = _find_affected_partitions(
            table, deduplicated_df, keys
        )
        if matched_partitions == []:
            yield MergePlan(
                table.gather(deduplicated_df),
                [],
                incoming_partitions,
                deduplicated_df.unionByName(table.read(incoming_partitions)),
            )
            return
        bloom_filter = build_common_key_filter(
            table.read(matched_partitions), deduplicated_df, keys, scratch.store
        )
        existing_candidates_df, (incoming_candidates_df, inserts_df) = (
            bloom_filter.caught(table.read(matched_partitions)),
            bloom_filter.split(deduplicated_df),
        )
        candidates_df = existing_candidates_df.selectExpr(
            "*", "true AS _stored"
        ).unionByName(incoming_candidates_df.selectExpr("*", "false AS _stored"))
        latest_df = latest_per_key(candidates_df, keys, [*ranking, "_stored"])
        upserts_df = scratch.store(latest_df.filter("NOT _stored").drop("_stored"))
        row_count, incoming_partitions, matched_partitions = _find_affected_partitions(
            table, upserts_df, keys, among=matched_partitions
        )
        merged_df = replace_by_key(
            table.read(matched_partitions), upserts_df, keys, row_count, table.gather
        )
        write_df = merged_df.unionByName(table.gather(inserts_df))
        result_df = merged_df.unionByName(inserts_df)
        if matched_partitions is None:
            yield MergePlan(write_df, None, None, result_df)
        else:
            incoming_partitions += [
                row[PERIOD]
                for row in inserts_df.select(table.partitioning.period())
                .distinct()
                .collect()
            ]
            append_partitions = {*incoming_partitions} - {*matched_partitions}
            yield MergePlan(
                write_df,
                matched_partitions,
                [*matched_partitions, *append_partitions],
                result_df.unionByName(table.read(append_partitions)),
            )


def read_series_context(
    table: Table, series: DailySeries, arrivals: DataFrame
) -> DataFrame:
    """Read the existing rows that ``series.splice`` needs for ``arrivals``, from a table partitioned by series date.

    Reads all partitions from the earliest incoming date onward, plus those holding the row that precedes each series'
    incoming rows. The lookback uses growing windows, scans only keys, and stops once every series has such a row.
    """
    keys = list(series.keys)
    with temporary(table.spark, "starts") as scratch:
        start_dates_df = scratch.store(
            arrivals.groupBy(*keys).agg(F.min(series.date).alias(series.date))
        )
        first_partition, pending_count = (
            start_dates_df.select(table.partitioning.period())
            .agg(F.min(PERIOD), F.count("*"))
            .first()
        )
        partitions = sorted(table.periods(), reverse=True) if pending_count else []
        required_partitions = {
            partition for partition in partitions if partition >= first_partition
        }
        pending_df, lookback = (
            start_dates_df.withColumnRenamed(series.date, "_start"),
            len(required_partitions) + 1,
        )
        while pending_count and not required_partitions.issuperset(partitions):
            earlier_df = (
                table.read(partitions[:lookback])
                .join(pending_df, keys)
                .filter(f"{series.date} < _start")
            )
            previous_dates_df = earlier_df.groupBy(*keys).agg(
                F.max(series.date).alias(series.date)
            )
            counts_by_partition = dict(
                previous_dates_df.groupBy(table.partitioning.period()).count().collect()
            )
            (
                required_partitions,
                pending_count,
            ) = required_partitions | counts_by_partition.keys(), pending_count - sum(
                counts_by_partition.values()
            )
            pending_df, partitions, lookback = (
                pending_df.join(previous_dates_df, keys, "left_anti"),
                partitions[lookback:],
                4 * lookback,
            )
    return table.read(required_partitions)


def merge_extract(
    table: Table, history: VersionHistory, extract_df: DataFrame, run_time: datetime
) -> int:
    """Merge a full extract into an SCD Type 2 table. Return the number of versions opened or closed.

    A run time equal to the latest change is treated as a replay and is a no-op. An earlier run time raises
    ``ValueError``, because its versions would overlap the existing ones.
    """
    open_versions_df = None
    if table.recover():
        recent_versions_df = table.read(
            [*_OPEN_VERSION_PARTITIONS, max(table.periods())]
        )
        last_change_time = recent_versions_df.agg(
            F.max(F.greatest(VALID_FROM, VALID_TO))
        ).first()[0]
        if last_change_time is not None and run_time < last_change_time:
            raise ValueError(
                f"run time {run_time} is earlier than the history's latest change at {last_change_time}"
            )
        if run_time == last_change_time:
            log.info("%s already holds the run of %s", table.path, run_time)
            return 0
        open_versions_df = table.read(_OPEN_VERSION_PARTITIONS)
    changes_df = history.changes_from_extract(open_versions_df, extract_df, run_time)
    return merge_into(
        table, changes_df, [history.key, VALID_FROM], among=_OPEN_VERSION_PARTITIONS
    )


def merge_observations(
    table: Table, history: VersionHistory, observations_df: DataFrame
) -> int:
    """Merge observations of some keys into an SCD Type 2 table. Return the number of versions opened or closed."""
    open_versions_df = table.read(_OPEN_VERSION_PARTITIONS) if table.recover() else None
    changes_df = history.changes_from_sightings(open_versions_df, observations_df)
    return merge_into(
        table, changes_df, [history.key, VALID_FROM], among=_OPEN_VERSION_PARTITIONS
    )


def _find_affected_partitions(
    table: Table,
    delta: DataFrame,
    keys: Sequence[str],
    among: Collection[int] | None = None,
) -> tuple[int, list[int] | None, list[int] | None]:
    """Return the delta's row count, its destination partitions, and the partitions that currently hold its keys.

    Scans only key columns, pruned to ``among`` or, if the partition column is a key, to the delta's partitions.
    Key sets too large to broadcast are compared by hash; a collision can at worst add an extra partition.
    """
    if not table.partitioning:
        return delta.count(), None, None
    partition_col = table.partitioning.period()
    counts_by_partition = dict(delta.groupBy(partition_col).count().collect())
    row_count = sum(counts_by_partition.values())
    if not row_count:
        return 0, [], []
    candidate_partitions = {
        *(
            counts_by_partition
            if table.partitioning.column in keys
            else table.periods() if among is None else among
        )
    }
    existing_df = table.read(candidate_partitions)
    if is_broadcastable(row_count):
        matched_df = join_null_safe(
            existing_df, select_keys(delta, keys, row_count), keys, "left_semi"
        ).select(partition_col)
    else:
        key_hash = F.expr(key_hash_sql(get_same_type_keys(existing_df, delta, keys)))
        delta_hashes_df = delta.select(key_hash).distinct().hint("merge")
        matched_df = (
            existing_df.select(key_hash, partition_col)
            .join(delta_hashes_df, HASH_COLUMN, "left_semi")
            .drop(HASH_COLUMN)
        )
    return (
        row_count,
        sorted(counts_by_partition),
        sorted(row[PERIOD] for row in matched_df.distinct().collect()),
    )
