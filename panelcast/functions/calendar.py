"""Calendar columns of a date, as the boosted models use them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

CALENDAR_COLUMNS = ("dayofweek", "day", "month", "dayofyear", "weekofyear", "year", "quarter")


def calendar_columns(ds: Column) -> list[Column]:
    """Day of week with Monday = 0, day of month, month, day of year, ISO
    week, calendar year (not the ISO year) and quarter, all ``int``."""
    return [
        F.weekday(ds).cast("int").alias("dayofweek"),
        F.dayofmonth(ds).alias("day"),
        F.month(ds).alias("month"),
        F.dayofyear(ds).alias("dayofyear"),
        F.weekofyear(ds).alias("weekofyear"),
        F.year(ds).alias("year"),
        F.quarter(ds).alias("quarter"),
    ]
