"""As-of joins that match each row to the latest row of another table at or before its timestamp."""

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from finmart.operators.frames import join_null_safe, union_by_name
from finmart.operators.skew import (
    DEFAULT_LIMITS,
    SALT,
    SkewLimits,
    build_salt_array,
    find_hot_keys,
    assign_salt,
    skew_join,
)


def asof_join(
    facts: DataFrame,
    versions: DataFrame,
    keys: Sequence[str],
    *,
    at: str,
    since: str,
    until: str | None = None,
    spread_by: str,
    limits: SkewLimits = DEFAULT_LIMITS,
) -> DataFrame:
    """Join each fact to the latest version of its key with ``since`` at or before ``at``.

    If given, ``until`` names the version's exclusive end column, and an expired version does not match.
    Unmatched facts, including those with a null key or timestamp, are kept with null version columns.

    Both tables are unioned and sorted by time per key, and versions are forward-filled. This costs one
    sort instead of comparing every fact with every version. Hot keys are salted: each salt bucket gets
    all of the key's versions and a subset of its facts.
    """
    attributes = [column for column in versions.columns if column not in keys]
    version_structs = versions.dropna(subset=[*keys, since]).selectExpr(
        *keys,
        f"{since} AS _time",
        "false AS _is_fact",
        f"struct({', '.join(attributes)}) AS _version",
    )
    combined = union_by_name(
        [facts.selectExpr("*", f"{at} AS _time", "true AS _is_fact"), version_structs]
    )
    salts = F.when(F.col("_is_fact"), F.array(assign_salt(spread_by))).otherwise(
        build_salt_array()
    )
    salted = join_null_safe(
        combined, find_hot_keys(facts, keys, limits), keys, "left"
    ).withColumn(SALT, F.explode(salts))
    fill_window = (
        Window.partitionBy(*keys, SALT)
        .orderBy("_time", "_is_fact")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    matched = salted.withColumn(
        "_version", F.last("_version", ignorenulls=True).over(fill_window)
    )
    if until:
        is_valid_sql = f"_version.{until} IS NULL OR _version.{until} > _time"
        matched = matched.withColumn(
            "_version", F.expr(f"CASE WHEN {is_valid_sql} THEN _version END")
        )
    return matched.filter("_is_fact").select(*facts.columns, "_version.*")


def daily_asof_join(
    facts: DataFrame,
    series: DataFrame,
    key: str,
    key_values: Collection[str],
    *,
    on: str,
    since: str,
    limits: SkewLimits = DEFAULT_LIMITS,
) -> DataFrame:
    """Join each fact to the latest series row for its key whose ``since`` date is no later than the ``on`` date.

    Intended for a few daily series selected by ``key_values``, such as exchange rates, with one row per key and
    date. Forward-filling turns the lookup into equi-joins. Rows are filled daily to the end of their own year and
    yearly after that, so even very long gaps are cheap. If the estimated row counts of the filled lookups are
    small enough, they are broadcast and the facts are neither shuffled nor sorted.
    """
    attributes = [column for column in series.columns if column != key]
    series = series.filter(F.col(key).isin(sorted(key_values)))
    series_year = F.year(since)
    key_year_count, min_year, max_year = series.agg(
        F.count_distinct(key, series_year), F.min(series_year), F.max(series_year)
    ).first()
    # Later fact years are clamped to this year for the lookup.
    final_year = (max_year or 0) + 1
    intervals = series.select(
        key,
        F.struct(*attributes).alias("_row"),
        F.col(since).alias("_since"),
        F.lead(since).over(Window.partitionBy(key).orderBy(since)).alias("_next"),
    )
    year_end = "last_day(add_months(trunc(_since, 'year'), 11))"
    daily_lookup = intervals.selectExpr(
        key,
        f"explode(sequence(_since, least(date_sub(_next, 1), {year_end}))) AS _day",
        "_row",
    )
    year_range = f"sequence(year(_since), coalesce(year(_next), {final_year}))"
    yearly_lookup = intervals.selectExpr(
        key,
        f"explode(array_remove({year_range}, year(_since))) AS _year",
        "_row AS _carried",
    )

    lookup_year = f"if(year({on}) > {final_year}, {final_year}, year({on}))"
    matched = facts.selectExpr("*", f"{on} AS _day", f"{lookup_year} AS _year")
    fact_columns_sql = ", ".join(f"`{column}`" for column in facts.columns)
    lookups = (
        (daily_lookup, "_day", 366 * key_year_count),
        (yearly_lookup, "_year", len(key_values) * (final_year - (min_year or 0))),
    )
    for lookup, period, max_rows in lookups:
        matched = skew_join(
            matched,
            lookup,
            [key, period],
            "left",
            spread_by=fact_columns_sql,
            lookup_rows=max_rows,
            limits=limits,
        )
    return matched.withColumn("_row", F.coalesce("_row", "_carried")).select(
        *facts.columns, "_row.*"
    )
