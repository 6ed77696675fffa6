"""Key-based merges and schema reconciliation between a batch and a target table."""

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from finmart.operators.frames import join_null_safe
from finmart.operators.sieve import Transform, build_common_key_filter, unchanged
from finmart.operators.skew import DEFAULT_LIMITS, SkewLimits, skew_join


@dataclass(frozen=True)
class SchemaChanges:
    """Differences between two schemas, ignoring column order. Falsy when the schemas match."""

    added: tuple[str, ...]
    removed: tuple[str, ...]
    retyped: tuple[str, ...]

    def __bool__(self) -> bool:
        return bool(self.added or self.removed or self.retyped)

    def __str__(self) -> str:
        return "; ".join(
            f"{change_type}: {', '.join(names)}"
            for change_type, names in vars(self).items()
            if names
        )


def schema_changes(old: Mapping[str, str], new: Mapping[str, str]) -> SchemaChanges:
    """Compare two schemas given as mappings from column names to types."""
    return SchemaChanges(
        added=tuple(name for name in new if name not in old),
        removed=tuple(name for name in old if name not in new),
        retyped=tuple(name for name in new if name in old and old[name] != new[name]),
    )


def conform_to_schema(rows: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """Cast a DataFrame to the given schema, filling missing columns with nulls and dropping extra columns."""
    quoted_columns = {name: f"`{name}`" for name in rows.columns}
    return rows.selectExpr(
        *(
            f"CAST({quoted_columns.get(name, 'NULL')} AS {dtype}) AS `{name}`"
            for name, dtype in columns.items()
        )
    )


def require_keys(keys: Sequence[str]) -> None:
    """Raise ``ValueError`` if no merge keys are given."""
    if not keys:
        raise ValueError("a merge needs at least one key column")


def require_known_columns(batch: DataFrame, columns: Collection[str]) -> None:
    """Raise ``ValueError`` if the batch has columns missing from the target, since their values would be lost."""
    if unknown_columns := [name for name in batch.columns if name not in columns]:
        raise ValueError(f"the target has no column {', '.join(unknown_columns)}")


def is_broadcastable(row_count: int | None) -> bool:
    """Return whether the row count is known and within the broadcast threshold."""
    return row_count is not None and row_count <= DEFAULT_LIMITS.broadcast_rows


def select_keys(
    rows: DataFrame, keys: Sequence[str], row_count: int | None
) -> DataFrame:
    """Select the key columns, adding a broadcast hint if ``row_count`` is known and small enough."""
    return (
        F.broadcast(rows.select(*keys))
        if is_broadcastable(row_count)
        else rows.select(*keys)
    )


def replace_by_key(
    target: DataFrame,
    delta: DataFrame,
    keys: Sequence[str],
    delta_rows: int | None = None,
    repartition: Transform = unchanged,
) -> DataFrame:
    """Delete target rows whose key appears in the delta, then insert the delta. Key matching is null-safe.

    The result has the delta's schema, with new columns set to null on retained target rows. If ``delta_rows`` is
    within the broadcast threshold, the target is not shuffled; otherwise only its potentially matching rows are.
    ``repartition`` is applied to all result rows except the target rows that bypass the shuffle.
    """
    require_keys(keys)
    column_types = dict(delta.dtypes)
    if is_broadcastable(delta_rows):
        passthrough = join_null_safe(
            target, select_keys(delta, keys, delta_rows), keys, "left_anti"
        )
        to_repartition = delta
    else:
        key_filter = build_common_key_filter(target, delta, keys)
        candidates, passthrough = key_filter.split(target)
        false_positives = join_null_safe(
            candidates, key_filter.caught(delta.select(*keys)), keys, "left_anti"
        )
        to_repartition = conform_to_schema(false_positives, column_types).unionByName(
            delta
        )
    return conform_to_schema(passthrough, column_types).unionByName(
        repartition(to_repartition)
    )


def upsert(
    target: DataFrame,
    batch: DataFrame,
    keys: Sequence[str],
    *,
    batch_rows: int | None = None,
    limits: SkewLimits = DEFAULT_LIMITS,
) -> DataFrame:
    """Update matching target rows and insert unmatched batch rows. Batch keys must be unique.

    Matched rows take the batch's values, including nulls, and keep their values for columns not in the batch.
    Null keys never match, and duplicate keys in the target are preserved.

    Uses a left join and an anti join because a full outer join cannot be broadcast or salted.
    If ``batch_rows`` is within the broadcast threshold, the batch is broadcast and target rows are not shuffled.
    """
    require_keys(keys)
    column_types = dict(target.dtypes)
    require_known_columns(batch, column_types)
    batch = conform_to_schema(
        batch, {name: column_types[name] for name in batch.columns}
    )
    update_exprs = {
        name: f"if(_update IS NULL, `{name}`, _update.`{name}`) AS `{name}`"
        for name in batch.columns
        if name not in keys
    }
    # Salt by partition ID, since rows sharing a key may be exact duplicates that no column can distinguish.
    update_structs = batch.selectExpr(*keys, "struct(*) AS _update")
    joined = skew_join(
        target,
        update_structs,
        keys,
        "left",
        spread_by="spark_partition_id()",
        lookup_rows=batch_rows,
        limits=limits,
    )
    updated = joined.selectExpr(
        *(update_exprs.get(name, f"`{name}`") for name in column_types)
    )
    inserted = batch.join(target.select(*keys).distinct(), list(keys), "left_anti")
    return updated.unionByName(conform_to_schema(inserted, column_types))
