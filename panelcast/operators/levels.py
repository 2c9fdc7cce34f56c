"""Price levels: around events, between regions, and without typing slips."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def event_profile(national: DataFrame, calendar: DataFrame) -> DataFrame:
    """Mean price level per item, event and day offset, over all years.

    Each occurrence is aligned on the day before its window opens, which
    counts as 100. Occurrences without a price on that day are left out, as
    are single days outside the series. The days of all windows are few, so
    they are joined to the series and not the other way round.
    """
    occurrences = calendar.dropDuplicates(["event", "event_ds"]).where("lower_window <= upper_window")
    base_day = F.date_add("event_ds", F.col("lower_window") - 1)
    base = national.join(occurrences.select("event", "event_ds", base_day.alias("ds")), "ds")
    base = base.select("item", "event", "event_ds", F.col("y").alias("base"))
    days = occurrences.select("event", "event_ds", F.explode(F.sequence("lower_window", "upper_window")).alias("offset"))
    days = days.withColumn("ds", F.date_add("event_ds", F.col("offset")))
    levels = national.join(days, "ds").join(base, ["item", "event", "event_ds"])
    return levels.groupBy("item", "event", "offset").agg(
        F.avg(100 * F.col("y") / F.col("base")).alias("mean_level"), F.count(F.lit(1)).alias("n_events"))


def regional_index(panel: DataFrame) -> DataFrame:
    """Monthly mean of each region's daily price as a percentage of the mean over all regions reporting that day."""
    day = Window.partitionBy("item", "ds")
    level = panel.withColumn("level", 100 * F.col("price") / F.avg("price").over(day))
    return level.groupBy("item", "region", F.trunc("ds", "month").alias("month")).agg(
        F.avg("level").alias("price_index"), F.count(F.lit(1)).alias("n_days"))


def median(values: Column) -> Column:
    """The median of an array, NULL if it is empty."""
    ordered, n = F.array_sort(values), F.size(values)
    return F.when(n > 0, (F.get(ordered, F.floor((n - 1) / 2).cast("int")) + F.get(ordered, F.floor(n / 2).cast("int"))) / 2)


def without_slips(panel: DataFrame, neighbours: int = 3, factor: float = 5.0) -> DataFrame:
    """Adds ``adjusted``: the price, or the median of its neighbours where it is a typing slip.

    Neighbours are the observations on either side in the same series, as they
    were typed. A price at least ``factor`` times above or below their median
    is a slip.
    """
    turn = Window.partitionBy("item", "region").orderBy("ds")
    around = F.concat(F.collect_list("price").over(turn.rowsBetween(-neighbours, -1)),
                      F.collect_list("price").over(turn.rowsBetween(1, neighbours)))
    with_median = panel.withColumn("around", around).withColumn("around", median(F.col("around")))
    is_slip = (F.col("price") >= factor * F.col("around")) | (factor * F.col("price") <= F.col("around"))
    return with_median.withColumn("adjusted", F.when(is_slip, F.col("around")).otherwise(F.col("price"))).withColumn(
        "is_slip", F.coalesce(is_slip, F.lit(False))).drop("around")


def adjusted_national_mean(panel: DataFrame) -> DataFrame:
    """National daily mean with slips replaced, the plain mean, their difference and the number of slips."""
    means = without_slips(panel).groupBy("item", "ds").agg(
        F.avg("adjusted").alias("adjusted"), F.avg("price").alias("raw_y"), F.count_if("is_slip").alias("n_slips"))
    y = F.when(F.col("n_slips") > 0, F.col("adjusted")).otherwise(F.col("raw_y"))
    return means.select("item", "ds", y.alias("y"), "raw_y", (y - F.col("raw_y")).alias("change"), "n_slips")


def run_status(log: DataFrame) -> DataFrame:
    """Per forecast run the series that ended ok, skipped or failed, and the error texts with their counts.

    Only the last attempt at a series in a run counts.
    """
    last = log.groupBy("run_id", "item", "region").agg(F.max_by(F.struct("status", "error"), "status_no").alias("s")).select("run_id", "s.*")
    text = F.when(F.col("status").isin("skipped", "failed"), F.col("error"))
    counts = last.groupBy("run_id", text.alias("error")).agg(
        *[F.count_if(F.col("status") == s).alias(f"n_{s}") for s in ("ok", "skipped", "failed")], F.count(F.lit(1)).alias("n"))
    listed = F.sort_array(F.collect_list(F.when(F.col("error").isNotNull(), F.struct((-F.col("n")).alias("order"), "error"))))
    errors = F.transform(listed, lambda e: F.struct(e["error"].alias("error"), (-e["order"]).alias("n_series")))
    return counts.groupBy("run_id").agg(*[F.sum(c).alias(c) for c in ("n_ok", "n_skipped", "n_failed")], errors.alias("errors"))
