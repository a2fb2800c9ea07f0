"""Date expressions that are independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Reject year 0000, which is not a valid calendar year.
_ISO_DATE = "^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_SECONDS_PER_DAY = 86_400


def publication_date(published_at: Column) -> Column:
    """Parse the local date from the first ten characters, or return null if they are not a valid ``yyyy-MM-dd``."""
    return F.when(
        published_at.rlike(_ISO_DATE), F.substring(published_at, 1, 10).try_cast("date")
    )


def utc_day(instant: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(instant) / _SECONDS_PER_DAY).cast("int")
    )
