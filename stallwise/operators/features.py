"""Row-level calendar and delivery features."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stallwise.functions import dates
from stallwise.schemas import DELIVERED, PURCHASED_AT

# Trading began late in this year, so year-over-year comparisons start after it.
OPENING_YEAR = 2016


def calendar_features(df: DataFrame, time_column: str = PURCHASED_AT) -> DataFrame:
    """Add calendar and daypart columns derived from the purchase timestamp."""
    timestamp = F.col(time_column)
    hour = F.hour(timestamp)
    month_name = dates.month_name(F.month(timestamp))
    weekday_name = dates.weekday_name(F.weekday(timestamp))
    return df.withColumns(
        {
            "purchase_year": F.year(timestamp),
            "purchase_month": F.month(timestamp),
            "purchase_day": F.dayofmonth(timestamp),
            "purchase_hour": hour,
            "weekday_no": F.weekday(timestamp),
            "month_name": month_name,
            "month_short": month_name.substr(1, 3),
            "weekday_name": weekday_name,
            "weekday_short": weekday_name.substr(1, 3),
            "year_month": dates.year_month(timestamp),
            "year_month_day": dates.year_month_day(timestamp),
            "daypart_no": dates.daypart_index(hour),
            "daypart": dates.daypart(hour),
        }
    )


def filter_sales_after_year(df: DataFrame, year: int = OPENING_YEAR) -> DataFrame:
    """Keep the orders or fact rows purchased after ``year``."""
    return df.filter(dates.is_after_year(F.col(PURCHASED_AT), year))


def delivery_time(df: DataFrame) -> DataFrame:
    """Add the ``delivery_seconds`` from purchase to delivery. Negative durations are kept."""
    seconds = dates.seconds_between(F.col(PURCHASED_AT), F.col(DELIVERED))
    return df.withColumn("delivery_seconds", seconds)


def add_shipping_date_parts(items: DataFrame) -> DataFrame:
    """Add the date, year, month and day of each item's shipping deadline."""
    date = F.col("shipping_limit_date").cast("date")
    return items.withColumns(
        {
            "shipping_date": date,
            "shipping_year": F.year(date),
            "shipping_month": F.month(date),
            "shipping_day": F.dayofmonth(date),
        }
    )
