"""Store the calendar's date range as a warehouse setting and keep fact date keys in sync with it."""

import logging
from functools import partial

from pyspark.sql import functions as F

from finmart.functions.keys import UNKNOWN_KEY
from finmart.models.calendar import DEFAULT_CALENDAR, Calendar, dim_dates
from finmart.models.facts import with_date_key
from finmart.operators.frames import create_local_df
from finmart.session import run_concurrently
from finmart.storage.table import PERIOD
from finmart.warehouse import FACTS, Warehouse

log = logging.getLogger(__name__)

_COLUMNS = {"start_day": "date", "end_day": "date", "is_applied": "boolean"}


def load_calendar(warehouse: Warehouse) -> Calendar:
    """Return the stored calendar, or the default if none is set. An interrupted update is completed first."""
    settings_table = warehouse.output("settings", "calendar")
    if not settings_table.recover():
        return DEFAULT_CALENDAR
    start, end, is_applied = settings_table.read().first()
    if not is_applied:
        _apply_calendar(warehouse, Calendar(start, end))
    return Calendar(start, end)


def set_calendar(warehouse: Warehouse, calendar: Calendar) -> None:
    """Set the calendar for this and all later runs, rebuilding the date dimension and updating fact date keys.

    Only partitions with rows that enter or leave the calendar's date range are rewritten.
    """
    if calendar != load_calendar(warehouse):
        _save_calendar(warehouse, calendar, is_applied=False)
        _apply_calendar(warehouse, calendar)


def _save_calendar(warehouse: Warehouse, calendar: Calendar, is_applied: bool) -> None:
    settings = create_local_df(
        warehouse.spark, [(calendar.start, calendar.end, is_applied)], _COLUMNS
    )
    warehouse.output("settings", "calendar").overwrite(settings)


def _apply_calendar(warehouse: Warehouse, calendar: Calendar) -> None:
    warehouse.table("dim_dates").overwrite(dim_dates(warehouse.spark, calendar))
    run_concurrently(
        warehouse.spark,
        {name: partial(_update_date_keys, warehouse, name, calendar) for name in FACTS},
    )
    _save_calendar(warehouse, calendar, is_applied=True)


def _update_date_keys(warehouse: Warehouse, name: str, calendar: Calendar) -> None:
    table = warehouse.table(name)
    if not table.recover():
        return
    date_col = table.partitioning.column
    in_calendar = calendar.holds(date_col)
    has_unknown_key = F.col("date_key") == UNKNOWN_KEY
    stale_rows = table.read().filter(
        (in_calendar & has_unknown_key) | (~in_calendar & ~has_unknown_key)
    )
    if periods := [
        row[PERIOD]
        for row in stale_rows.select(table.partitioning.period()).distinct().collect()
    ]:
        rekeyed = with_date_key(
            table.read(periods).drop("date_key"), date_col, warehouse.read("dim_dates")
        )
        table.overwrite(rekeyed.select(*table.columns), periods)
        log.info("%s: %d periods now follow the calendar", name, len(periods))
