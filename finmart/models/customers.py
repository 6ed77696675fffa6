"""Customer profiles and their SCD Type 2 history. The feed has no customer id, so card number is the natural key."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from finmart.functions.dates import timestamp_ntz_literal
from finmart.models.staging import TRANSACTIONS
from finmart.operators.asof import asof_join
from finmart.operators.history import VALID_FROM, VALID_TO, VersionHistory
from finmart.operators.ranking import latest_per_key_many_duplicates, latest_per_key
from finmart.schemas import SOURCE_LOADED_AT

PROFILE_COLUMNS = (
    "first_name",
    "last_name",
    "gender",
    "street",
    "city",
    "state",
    "zip_code",
    "latitude",
    "longitude",
    "city_pop",
    "job",
    "date_of_birth",
)

# Only changes to the tracked location and job columns create a new version.
CUSTOMER_HISTORY = VersionHistory(
    key="card_number", tracked=("city", "state", "zip_code", "job")
)


def latest_profiles(staged: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """Return the profile from the most recently loaded transaction for each card and ``per`` group."""
    latest = latest_per_key_many_duplicates(
        staged,
        ["card_number", *per],
        [SOURCE_LOADED_AT, "transaction_at"],
        ["trans_num"],
    )
    return latest.select("card_number", *PROFILE_COLUMNS, SOURCE_LOADED_AT, *per)


def customer_extract(staged: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """Return the latest profiles with a non-null card number, as the source for SCD change detection."""
    return latest_profiles(staged, per).filter("card_number IS NOT NULL")


def extract_time(loaded_at: str, times: Sequence[datetime]) -> Column:
    """Return the first extract time after ``loaded_at``, falling back to the last. ``times`` must be ascending."""
    cases = (
        F.when(
            F.col(loaded_at) < timestamp_ntz_literal(time), timestamp_ntz_literal(time)
        )
        for time in times[:-1]
    )
    return F.coalesce(*cases, timestamp_ntz_literal(times[-1]))


def customer_snapshots(raw_transactions: DataFrame, snapshot_time: Column) -> DataFrame:
    """Return one profile per card and ``snapshot_time``, deduplicating transactions within each snapshot."""
    cleaned = TRANSACTIONS.clean(raw_transactions).withColumn(VALID_FROM, snapshot_time)
    staged = latest_per_key(
        cleaned, [TRANSACTIONS.key, VALID_FROM], TRANSACTIONS.ranking
    )
    return customer_extract(staged, per=[VALID_FROM])


def customer_history(
    raw_transactions: DataFrame, times: Sequence[datetime]
) -> DataFrame:
    """Backfill in a single pass the history that snapshot runs at ``times`` would have produced."""
    snapshots = customer_snapshots(
        raw_transactions, extract_time(SOURCE_LOADED_AT, times)
    )
    return CUSTOMER_HISTORY.from_extracts(snapshots, times)


def with_customer_version(
    transactions: DataFrame, history: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Add ``columns`` from the customer version valid at transaction time, or nulls if no version matches.

    Existing transaction columns with the same names are replaced.
    """
    transactions = transactions.drop(*columns)
    versions = history.select(
        *dict.fromkeys(["card_number", VALID_FROM, VALID_TO, *columns])
    )
    joined = asof_join(
        transactions,
        versions,
        ["card_number"],
        at="transaction_at",
        since=VALID_FROM,
        until=VALID_TO,
        spread_by="trans_num",
    )
    return joined.select(*transactions.columns, *columns)


def point_in_time_lookup(transactions: DataFrame, history: DataFrame) -> DataFrame:
    """Look up the customer version's id, start time and tracked columns as of each transaction."""
    events = transactions.select("trans_num", "card_number", "transaction_at")
    return with_customer_version(
        events, history, ["scd_id", VALID_FROM, *CUSTOMER_HISTORY.tracked]
    )
