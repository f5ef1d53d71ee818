"""Date and time expressions for timezone-naive timestamps.

Names and labels are looked up rather than formatted, because ``date_format`` would first convert
the timestamp to the session time zone and is much slower.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

MONTH_NAMES = (
    "January",
    "February",
    "March",
    "April",
    "May",
    "June",
    "July",
    "August",
    "September",
    "October",
    "November",
    "December",
)
WEEKDAY_NAMES = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)

# Chart labels, spelled as they appear in the reports, and each daypart's last hour (inclusive).
WEEKDAY_LABELS = ("Lun", "Mar", "Mier", "Jue", "Vier", "Sab", "Dom")
DAYPART_LABELS = ("Madrugrada", "Mañana", "Tarde", "Noche")
DAYPART_LAST_HOURS = (6, 12, 18, 23)


def label_at(index: Column, labels: Sequence[str]) -> Column:
    """Return the label at a zero-based index, or null if the index is out of range."""
    return F.get(F.lit(list(labels)), index)


def month_name(month: Column) -> Column:
    """Return the English name of a month number (1 to 12)."""
    return label_at(month - 1, MONTH_NAMES)


def weekday_name(weekday_index: Column) -> Column:
    """Return the English name of a weekday index (Monday = 0, Sunday = 6)."""
    return label_at(weekday_index, WEEKDAY_NAMES)


def month_label(year: Column, month: Column) -> Column:
    """Format a year and month as ``yyyyMM``."""
    return F.lpad((year * 100 + month).cast("string"), 6, "0")


def year_month(timestamp: Column) -> Column:
    """Format a timestamp as ``yyyyMM``."""
    return month_label(F.year(timestamp), F.month(timestamp))


def year_month_day(timestamp: Column) -> Column:
    """Format a timestamp as ``yyyyMMdd``."""
    return F.concat(
        year_month(timestamp), F.lpad(F.dayofmonth(timestamp).cast("string"), 2, "0")
    )


def daypart_index(
    hour: Column, last_hours: Sequence[int] = DAYPART_LAST_HOURS
) -> Column:
    """Return the zero-based daypart index. The last hour is inclusive, so 06:59 maps to 0."""
    return F.coalesce(
        *(F.when(hour <= last, index) for index, last in enumerate(last_hours))
    )


def daypart(
    hour: Column,
    last_hours: Sequence[int] = DAYPART_LAST_HOURS,
    labels: Sequence[str] = DAYPART_LABELS,
) -> Column:
    """Return the daypart label for an hour of the day."""
    if len(last_hours) != len(labels):
        raise ValueError("Each part of the day needs one last hour and one label")
    return label_at(daypart_index(hour, last_hours), labels)


def seconds_between(start: Column, end: Column) -> Column:
    """Return wall-clock seconds from ``start`` to ``end``, counting 86,400 for every day."""
    return (end - start).cast("bigint")


def is_late(delivered_at: Column, promised_at: Column) -> Column:
    """Check whether the delivery date is after the promised date; null if either is null."""
    return delivered_at.cast("date") > promised_at.cast("date")


def is_after_year(timestamp: Column, year: int) -> Column:
    """Check whether a timestamp is after ``year``, using a range predicate for Parquet pushdown."""
    return timestamp >= F.lit(f"{year + 1:04d}-01-01 00:00:00").cast("timestamp_ntz")
