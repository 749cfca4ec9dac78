"""Default reporting dates and timestamps for the named datasets.

The datasets never read the wall clock, so their output is deterministic for the same input
tables. Each accepts these values as keyword arguments.
"""

from datetime import date, datetime, timezone

# As-of timestamp and date of the stored tables.
NOW = datetime(2026, 2, 20, 20, 30, tzinfo=timezone.utc)
TODAY = date(2026, 2, 20)

# Previous refresh, one week earlier: the last date covered and its end-of-day timestamp.
LAST_REFRESH_DAY = date(2026, 2, 13)
LAST_REFRESH_AT = datetime(2026, 2, 13, 21, tzinfo=timezone.utc)
REFRESH_FROM = date(2026, 2, 10)
LAST_WINDOW_END = "2026-02-20T15:55:00Z"

# The week of pages that landed after NOW and are pending ingestion.
PENDING_DAY = date(2026, 2, 27)
PENDING_NOW = datetime(2026, 2, 27, 16, tzinfo=timezone.utc)
PENDING_END = datetime(2026, 2, 28, tzinfo=timezone.utc)
BACKFILL_FROM = datetime(2026, 1, 15, tzinfo=timezone.utc)
BACKFILL_TO = datetime(2026, 2, 22, 23, 59, 59, tzinfo=timezone.utc)

# Journal lookup ranges: the last two days by ingestion time, and one morning by modification time.
RECENT_INGESTS = tuple(
    datetime(2026, 2, day, 21, tzinfo=timezone.utc) for day in (18, 20)
)
INSPECTED_CHANGES = tuple(
    datetime(2026, 2, 15, hour, tzinfo=timezone.utc) for hour in (0, 12)
)

# First-seen date cutoffs for the models' holdout sets and for closure outcomes not yet known.
HOLD_OUT_FROM = date(2026, 2, 10)
CLOSURE_HOLD_OUT_FROM = date(2026, 1, 26)
CLOSURE_UNKNOWN_FROM = date(2026, 2, 6)
