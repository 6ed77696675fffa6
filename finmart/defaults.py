"""Default dates for jobs that run against an export.

Transformations take the time as an argument and never read the system clock, so every run is reproducible.
The CLI passes the current time unless it is overridden.
"""

from datetime import datetime

# Timestamp and business date of the daily run that an export corresponds to.
RUN_TIME = datetime(2025, 12, 3, 6)
AS_OF = RUN_TIME.date()

# Load-time cutoffs at which a backfill merges the rows read so far.
BACKFILL_CUTOFFS = (datetime(2025, 1, 1), datetime(2025, 10, 1))

# Timestamps of the full customer extracts used to rebuild the customer history.
EXTRACT_TIMES = (
    datetime(2024, 4, 1),
    datetime(2024, 10, 1),
    datetime(2025, 4, 1),
    datetime(2025, 12, 3),
)

# Timestamps of the monthly compute cost reviews.
REVIEW_TIMES = (datetime(2025, 11, 3, 6), RUN_TIME)
