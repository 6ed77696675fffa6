"""SCD Type 2 history: one row per version of a key, valid over the interval [``valid_from``, ``valid_to``)."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from finmart.functions.dates import format_timestamp, timestamp_ntz_literal
from finmart.functions.keys import surrogate_key
from finmart.operators.frames import union_by_name

VALID_FROM = "valid_from"
VALID_TO = "valid_to"

# Timestamp of the next full extract. A key that is not observed again by then is treated as deleted.
_EXPECTED_AT = "_expected_at"


@dataclass(frozen=True)
class VersionHistory:
    """An SCD Type 2 history in which a change to any ``tracked`` column starts a new version of ``key``.

    Input rows are observations: at most one per key and timestamp, with the timestamp in ``valid_from``. Each
    key's window partition is therefore bounded by the number of loads, not the number of source rows.
    """

    key: str
    tracked: tuple[str, ...]

    def from_extracts(
        self, observations: DataFrame, extract_times: Sequence[datetime]
    ) -> DataFrame:
        """Build the complete history in one pass from full extracts. ``extract_times`` must be ascending."""
        later_times = (
            F.when(
                F.col(VALID_FROM) < timestamp_ntz_literal(time),
                timestamp_ntz_literal(time),
            )
            for time in extract_times
        )
        return self._versions(
            observations.withColumn(_EXPECTED_AT, F.coalesce(*later_times))
        )

    def changes_from_extract(
        self,
        open_versions: DataFrame | None,
        extract: DataFrame,
        extract_time: datetime,
    ) -> DataFrame:
        """Return the versions opened or closed by a full extract. Keys missing from the extract are closed."""
        observations = extract.withColumn(
            VALID_FROM, timestamp_ntz_literal(extract_time)
        )
        if open_versions is None:
            return self._versions(observations)
        timeline = self._timeline(
            open_versions.withColumn(_EXPECTED_AT, timestamp_ntz_literal(extract_time)),
            observations,
        )
        return self._changes(timeline)

    def changes_from_sightings(
        self, open_versions: DataFrame | None, observations: DataFrame
    ) -> DataFrame:
        """Return the versions opened or closed by observations of a subset of keys. Missing keys stay open.

        Observations at or before the start of the key's open version were already applied and are ignored.
        """
        if open_versions is None:
            return self._versions(observations)
        matched_versions = open_versions.join(
            observations.select(self.key), self.key, "left_semi"
        )
        opened_at = f"max(CASE WHEN _stored THEN {VALID_FROM} END) OVER (PARTITION BY {self.key})"
        timeline = (
            self._timeline(matched_versions, observations)
            .selectExpr("*", f"{opened_at} AS _opened_at")
            .filter(f"_stored OR _opened_at IS NULL OR {VALID_FROM} > _opened_at")
        )
        return self._changes(timeline.drop("_opened_at"))

    @staticmethod
    def _timeline(open_versions: DataFrame, observations: DataFrame) -> DataFrame:
        stored = open_versions.drop("scd_id", "updated_at", VALID_TO)
        return union_by_name(
            [
                observations.selectExpr("*", "false AS _stored"),
                stored.selectExpr("*", "true AS _stored"),
            ]
        )

    def _changes(self, timeline: DataFrame) -> DataFrame:
        return (
            self._versions(timeline)
            .filter(f"NOT _stored OR {VALID_TO} IS NOT NULL")
            .drop("_stored")
        )

    def _versions(self, observations: DataFrame) -> DataFrame:
        """Collapse each consecutive run of unchanged observations into its first row, valid until the run ends."""
        if _EXPECTED_AT not in observations.columns:
            observations = observations.selectExpr(
                "*", f"CAST(NULL AS timestamp_ntz) AS {_EXPECTED_AT}"
            )
        attributes = [
            name
            for name in observations.columns
            if name not in (VALID_FROM, _EXPECTED_AT)
        ]
        tracked_struct = f"struct({', '.join(self.tracked)})"
        asc_window = f"OVER (PARTITION BY {self.key} ORDER BY {VALID_FROM})"
        desc_window = f"OVER (PARTITION BY {self.key} ORDER BY {VALID_FROM} DESC ROWS UNBOUNDED PRECEDING)"
        with_change_flags = observations.selectExpr(
            "*",
            f"NOT (lag({tracked_struct}) {asc_window} <=> {tracked_struct}) OR lag({_EXPECTED_AT}) {asc_window} < {VALID_FROM}"
            " AS _opens",
            f"NOT (lead({tracked_struct}) {asc_window} <=> {tracked_struct}) AS _next_differs",
            f"lead({VALID_FROM}) {asc_window} AS _next_at",
        )
        ends_at = f"""
            CASE WHEN _next_at IS NULL OR _next_at > {_EXPECTED_AT} THEN {_EXPECTED_AT}
                 WHEN _next_differs THEN _next_at END"""
        return (
            with_change_flags.selectExpr(
                "*", f"min({ends_at}) {desc_window} AS {VALID_TO}"
            )
            .filter("_opens")
            .select(
                *attributes,
                surrogate_key(self.key, format_timestamp(F.col(VALID_FROM))).alias(
                    "scd_id"
                ),
                F.col(VALID_FROM).alias("updated_at"),
                VALID_FROM,
                VALID_TO,
            )
        )
