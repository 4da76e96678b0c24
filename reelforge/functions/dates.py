"""Date expressions that never raise and do not depend on the session's time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_SECONDS_PER_DAY = 86_400


def parse_date(text: Column) -> Column:
    """Parse a year-month-day string, returning null for invalid dates, including year 0000."""
    is_well_formed = text.rlike(r"^(?!0000)[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z")
    return F.when(is_well_formed, text.try_cast("date"))


def parse_dump_date(path: Column | str) -> Column:
    """Extract the date from a ``FEED_YYYY-MM-DD.tsv`` file name, or null if it is invalid."""
    return parse_date(
        F.regexp_extract(path, r"_([0-9]{4}-[0-9]{2}-[0-9]{2})\.tsv(?:\.gz)?\z", 1)
    )


def week_start(epoch_seconds: Column) -> Column:
    """Truncate a Unix timestamp to the Monday of its UTC week."""
    utc_date = F.date_from_unix_date(
        F.floor(epoch_seconds / _SECONDS_PER_DAY).cast("int")
    )
    return F.trunc(utc_date, "week")
