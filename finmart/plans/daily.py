"""The daily pipeline: ingest landed files, then build, validate and reconcile the star schema."""

import logging
from collections import Counter
from collections.abc import Mapping
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame

from finmart.operators.frames import materialize_locally, create_local_df
from finmart.plans.build import build
from finmart.plans.ingest import Landing, LoadReport, load_feeds
from finmart.quality.raw_tables import check_freshness
from finmart.quality.reconciliation import count_rows, reconcile, run_status
from finmart.warehouse import RAW_TABLES, Warehouse

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class DailyReport:
    """Results of a pipeline run. ``checks`` is ``None`` if the build failed before the checks could run."""

    loads: Mapping[str, LoadReport]
    freshness: DataFrame
    checks: DataFrame | None
    summary: DataFrame


class RunFailed(RuntimeError):
    """Raised when the build or a check fails. The run is still reconciled, and ``report`` summarizes it."""

    def __init__(self, reason: str, report: DailyReport):
        super().__init__(reason)
        self.report = report


def run_daily_pipeline(
    warehouse: Warehouse,
    landing: Landing,
    seed_folder: str,
    run_time: datetime,
    *,
    full_refresh: bool = False,
) -> DailyReport:
    """Load the feeds, check source freshness, then build, validate and reconcile the star schema.

    A failed load raises ``LoadFailed`` before any model is updated. A failed build or check raises
    ``RunFailed`` only after the summary is created. Stale sources and failed reconciliations only log warnings.
    To resume a run interrupted at any point, call this again with the same run time.
    """
    load_reports = load_feeds(warehouse, landing, run_time)
    freshness = materialize_locally(
        check_freshness({name: warehouse.read(name) for name in RAW_TABLES}, run_time)
    )
    for source in freshness.filter("status <> 'pass'").collect():
        log.warning(
            "%s is stale (%s): last loaded at %s",
            source.table_name,
            source.status,
            source.max_loaded_at,
        )

    try:
        checks = build(warehouse, seed_folder, run_time, full_refresh=full_refresh)
    except Exception as error:
        report = DailyReport(load_reports, freshness, None, _summarize(warehouse, None))
        raise RunFailed("the build failed", report) from error

    failure_counts = Counter(
        row.table_name for row in checks.filter("NOT passed").collect()
    )
    report = DailyReport(
        load_reports, freshness, checks, _summarize(warehouse, failure_counts)
    )
    if failure_counts:
        raise RunFailed(f"{failure_counts.total()} data checks did not pass", report)
    return report


def _summarize(warehouse: Warehouse, failure_counts: Counter | None) -> DataFrame:
    row_counts = count_rows(warehouse)
    comparisons = reconcile(row_counts)
    reconciled = {
        comparison.target_table: comparison.passed for comparison in comparisons
    }
    status = run_status(comparisons)
    log.info("reconciliation: %s", status)
    rows = [
        (
            name,
            count,
            None if failure_counts is None else failure_counts[name],
            reconciled.get(name),
            status,
        )
        for name, count in row_counts.items()
    ]
    schema = {
        "table_name": "string",
        "row_count": "bigint",
        "failed_checks": "bigint",
        "reconciled": "boolean",
        "run_status": "string",
    }
    return create_local_df(warehouse.spark, rows, schema)
