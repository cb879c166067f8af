"""Default reference timestamps for the predefined queries."""

from datetime import UTC, datetime

NOW = datetime(2026, 5, 1, tzinfo=UTC)
LAST_MINUTE = datetime(2026, 4, 30, 23, 59, tzinfo=UTC)
LAST_MONTH = datetime(2026, 4, 1, tzinfo=UTC)
RETENTION_RUN = datetime(2026, 5, 1, 12, tzinfo=UTC)
OUTAGE = (datetime(2026, 3, 1, tzinfo=UTC), datetime(2026, 3, 15, tzinfo=UTC))
