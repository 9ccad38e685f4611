"""Default job parameters. Batch jobs never read the system clock."""

from datetime import UTC, datetime, timedelta

from pitlens.functions.time import DAY, TimeRange

# The night of play to analyse and the dashboard's default one-day range, both ending at AS_OF.
AS_OF = datetime(2025, 3, 15, 3, tzinfo=UTC)
NIGHT = TimeRange(AS_OF - timedelta(hours=6), AS_OF)
LAST_DAY = TimeRange(AS_OF - DAY, AS_OF)

# Default gaming table for the feed panel.
FIRST_TABLE = "TABLE_000001"
