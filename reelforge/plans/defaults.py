"""Default processing dates for jobs called from Python without explicit dates.

Jobs never read the system clock, so reruns are deterministic. A scheduler passes its own dates; the
CLI passes today as the run date and requires the user to supply the new-ratings start date.
"""

from datetime import date

RUN_DATE = date(2024, 2, 1)
NEW_RATINGS_SINCE = date(2024, 1, 1)
