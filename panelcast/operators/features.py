"""Model features: calendar, nearest event, event windows, holidays,
lags and prior-day rolling statistics.

Day-level features (event distance, holiday flags) are computed once per
distinct day and joined to the series by ``ds``. The distinct days of a
panel are bounded by its date span, not by its row count, which is why
that join may broadcast them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelcast import KEYS
from panelcast.functions.calendar import calendar_columns

LAGS = (1, 2, 3, 7, 14, 30)
ROLLING = (7, 30)

# The 18 model features in the fixed order the boosted models use.
FEATURE_COLUMNS = (
    "dayofweek", "day", "month", "dayofyear", "weekofyear", "year", "quarter", "event_distance",
    "lag_1", "lag_2", "lag_3", "lag_7", "lag_14", "lag_30",
    "rollmean_7", "rollstd_7", "rollmean_30", "rollstd_30",
)


def event_dates(calendar: DataFrame) -> Column:
    """Scalar subquery: the distinct event days, ascending, each with the
    least event name on that day. Its size is the calendar's, a few rows per
    year, evaluated once and shared by every task."""
    per_day = calendar.groupBy("event_ds").agg(F.min("event").alias("event"))
    return per_day.agg(F.sort_array(F.collect_list(F.struct("event_ds", "event"))).alias("_ev")).scalar()


def nearest_event(ds: Column, events: Column) -> Column:
    """Struct (distance, event) of the nearest event day to ``ds``.

    distance = ds - event day, negative before the event. Candidates are
    ordered by (|distance|, event day), so a tie goes to the earlier event
    and the distance comes out positive.
    """
    best = F.array_min(F.transform(events, lambda e: F.struct(
        F.abs(F.datediff(ds, e["event_ds"])).alias("ad"), e["event_ds"].alias("eds"), e["event"].alias("name"))))
    return F.struct(F.datediff(ds, best["eds"]).alias("event_distance"), best["name"].alias("nearest_event"))


def day_features(days: DataFrame, calendar: DataFrame) -> DataFrame:
    """Per distinct day: event distance and nearest event name."""
    with_ev = days.select("ds").distinct().select("ds", event_dates(calendar).alias("_ev"))
    ne = nearest_event(F.col("ds"), F.col("_ev"))
    return with_ev.select("ds", ne["event_distance"].alias("event_distance"),
                          ne["nearest_event"].alias("nearest_event"))


def with_event_distance(rows: DataFrame, calendar: DataFrame, days: DataFrame | None = None) -> DataFrame:
    """Adds ``event_distance``, computed per day and joined back.

    ``days`` (a ``ds`` column covering the rows' days) avoids deriving the
    day table from ``rows`` themselves, which would evaluate their whole
    lineage a second time."""
    per_day = day_features(rows if days is None else days, calendar).select("ds", "event_distance")
    return rows.join(F.broadcast(per_day), "ds", "left")


def day_span(valid_rows: DataFrame) -> DataFrame:
    """Every day from the least to the greatest ds of ``valid_rows``."""
    span = valid_rows.agg(F.struct(F.min("ds").alias("lo"), F.max("ds").alias("hi"))).scalar()
    return valid_rows.sparkSession.range(1).select(F.explode(F.sequence(span["lo"], span["hi"])).alias("ds"))


def event_window_flags(span: DataFrame, calendar: DataFrame) -> DataFrame:
    """Days inside each distinct event's window, with the offset from it."""
    ev = calendar.distinct().select(
        "event", "event_ds", F.explode(F.sequence("lower_window", "upper_window")).alias("offset"))
    tagged = ev.select(F.date_add("event_ds", F.col("offset")).alias("ds"), "event", "event_ds", "offset")
    return tagged.join(F.broadcast(span), "ds", "left_semi")


def holiday_flags(span: DataFrame, holidays: DataFrame) -> DataFrame:
    """Per day of the span: any holiday, and how many distinct names."""
    per_day = holidays.groupBy("ds").agg(F.count_distinct("holiday").cast("int").alias("_n"))
    j = span.join(F.broadcast(per_day), "ds", "left")
    return j.select("ds", F.col("_n").isNotNull().alias("is_holiday"),
                    F.coalesce("_n", F.lit(0)).alias("n_holidays"))


def lag_columns(keys=KEYS) -> list[Column]:
    w = Window.partitionBy(*keys).orderBy("ds")
    return [F.lag("y", n).over(w).alias(f"lag_{n}") for n in LAGS]


def rolling_columns(keys=KEYS) -> list[Column]:
    """Mean and sample std of the ``n`` rows before the current one; NULL
    until ``n`` earlier rows exist."""
    out = []
    for n in ROLLING:
        f = Window.partitionBy(*keys).orderBy("ds").rowsBetween(-n, -1)
        full = F.count("y").over(f) == n
        out.append(F.when(full, F.avg("y").over(f)).alias(f"rollmean_{n}"))
        out.append(F.when(full, F.stddev_samp("y").over(f)).alias(f"rollstd_{n}"))
    return out


def feature_matrix(series: DataFrame, calendar: DataFrame, keys=KEYS, days: DataFrame | None = None) -> DataFrame:
    """Series rows with the 18 features. All windows share one partitioning
    and ordering, so Spark evaluates them in a single sorted pass."""
    base = series.select(*keys, "ds", "y", *calendar_columns(F.col("ds")), *lag_columns(keys), *rolling_columns(keys))
    with_ev = with_event_distance(base, calendar, days)
    return with_ev.select(*keys, "ds", "y", *FEATURE_COLUMNS)


def training_rows(features: DataFrame) -> DataFrame:
    """Rows where y and all 18 features are present."""
    cond = F.col("y").isNotNull()
    for c in FEATURE_COLUMNS:
        cond = cond & F.col(c).isNotNull()
    return features.where(cond)


def future_frame(last: DataFrame, horizon: int, calendar: DataFrame, keys=KEYS) -> DataFrame:
    """``horizon`` days after each series' last day ``last_ds``, with the
    calendar and event-distance columns a forecast needs."""
    if horizon < 1:
        raise ValueError("horizon must be at least 1")
    steps = last.select(*keys, "last_ds", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("step"))
    fut = steps.select(*keys, "step", F.date_add("last_ds", F.col("step")).alias("ds"))
    fut = fut.select("*", *calendar_columns(F.col("ds")))
    return with_event_distance(fut, calendar)
