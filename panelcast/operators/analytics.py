"""Descriptive views: trend cards, summaries, snapshots, decomposition."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelcast import KEYS, NATIONAL
from panelcast.operators.series import min_history, series_tail


def trend_cards(series: DataFrame, n_days: int = 90, keys=KEYS) -> DataFrame:
    """Per series with at least ``n_days`` rows, over its last ``n_days``:
    last value, first-to-last % change (0 if the first is 0), volatility
    (100 x sample std / mean, 0 if the mean is 0) and the ordered points.

    The points array is bounded by ``n_days``, so collecting it per series
    is safe at any data size.
    """
    tail = series_tail(min_history(series, n_days, keys), n_days, keys)
    agg = tail.groupBy(*keys).agg(
        F.max_by("y", "ds").alias("last_y"),
        F.min_by("y", "ds").alias("_first"),
        F.avg("y").alias("_mean"),
        F.stddev_samp("y").alias("_std"),
        F.sort_array(F.collect_list(F.struct("ds", "y"))).alias("points"),
    )
    change = F.when(F.col("_first") == 0, F.lit(0.0)).otherwise(
        F.lit(100.0) * (F.col("last_y") - F.col("_first")) / F.col("_first"))
    vol = F.when(F.col("_mean") == 0, F.lit(0.0)).otherwise(
        F.lit(100.0) * F.col("_std") / F.col("_mean"))
    return agg.select(*keys, "last_y", change.alias("change_pct"), vol.alias("volatility_pct"), "points")


def dataset_summary(panel: DataFrame) -> DataFrame:
    """One row: rows, distinct items and regions, first and last day."""
    return panel.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("item").alias("n_items"),
        F.count_distinct("region").alias("n_regions"),
        F.min("ds").alias("first_ds"),
        F.max("ds").alias("last_ds"),
    )


def approx_dataset_summary(rows: DataFrame, rsd: float = 0.02) -> DataFrame:
    """Like :func:`dataset_summary` but with HyperLogLog++ distinct counts,
    which need one pass and fixed memory however large the table."""
    return rows.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.approx_count_distinct("item", rsd).alias("n_items"),
        F.approx_count_distinct("region", rsd).alias("n_regions"),
        F.min("ds").alias("first_ds"),
        F.max("ds").alias("last_ds"),
    )


def approx_price_quantiles(panel: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per item: exact row count and approximate 10/50/90th percentiles.

    ``percentile_approx`` keeps a mergeable sketch per group, so the cost per
    item is bounded even when one item holds a large share of the rows.
    """
    q = F.percentile_approx("price", [0.1, 0.5, 0.9], accuracy)
    return panel.groupBy("item").agg(F.count(F.lit(1)).alias("n_rows"), q.alias("_q")).select(
        "item", "n_rows",
        F.col("_q")[0].alias("p10"), F.col("_q")[1].alias("p50"), F.col("_q")[2].alias("p90"),
    )


def sorted_positions(values: DataFrame, col: str, start: int = 1) -> DataFrame:
    """Number distinct values of ``col`` from ``start`` in code-point order.

    The window is global, but it runs over the distinct values only (items
    or regions), a set whose size does not grow with the rows.
    """
    w = Window.orderBy(col)
    return values.select(col).distinct().select(
        col, (F.row_number().over(w) + (start - 1)).cast("int").alias("position"))


def item_list(valid_rows: DataFrame) -> DataFrame:
    return sorted_positions(valid_rows, "item")


def region_list(valid_rows: DataFrame, label: str = NATIONAL) -> DataFrame:
    """The national label first, then the other regions in sorted order."""
    spark = valid_rows.sparkSession
    head = spark.createDataFrame([(label, 1)], "region string, position int")
    rest = sorted_positions(valid_rows.where(F.col("region") != F.lit(label)), "region", start=2)
    return head.unionByName(rest)


def fingerprint_expr(min_ds, max_ds, n_rows, n_items):
    """First 12 hex digits of MD5 over min and max day (as midnight
    timestamps), row count and item count, with no separators. Prices do
    not enter it."""
    text = F.concat(
        F.date_format(min_ds, "yyyy-MM-dd 00:00:00"),
        F.date_format(max_ds, "yyyy-MM-dd 00:00:00"),
        n_rows.cast("string"),
        n_items.cast("string"),
    )
    return F.substring(F.md5(text), 1, 12)


def data_fingerprint(panel: DataFrame, with_content: bool = False) -> DataFrame:
    """One row: day span, row and item counts and the 12-digit fingerprint.

    With ``with_content``, also ``content_hash``: the XOR of a 64-bit hash
    of every (ds, region, item, price) row. It is order-independent (any
    partitioning gives the same value) and changes when a price changes,
    which the fingerprint alone does not notice."""
    aggs = [F.min("ds").alias("min_ds"), F.max("ds").alias("max_ds"),
            F.count(F.lit(1)).alias("n_rows"), F.count_distinct("item").alias("n_items")]
    if with_content:
        aggs.append(F.bit_xor(F.xxhash64("ds", "region", "item", "price")).alias("content_hash"))
    agg = panel.agg(*aggs)
    return agg.select(
        "*", fingerprint_expr(F.col("min_ds"), F.col("max_ds"), F.col("n_rows"), F.col("n_items")).alias("fingerprint"))


def canonical_order(panel: DataFrame) -> DataFrame:
    """Global index in (item, region, ds) order plus per-series position.

    A global ``row_number`` would pull the whole table into one task. Instead
    each row adds up the rows of earlier items, those of its item's earlier
    regions, and its position in the series. The items' totals, one number for
    each, reach every task; regions are numbered within their item.
    """
    w = Window.partitionBy("item", "region").orderBy("ds")
    pos = panel.withColumn("series_pos", F.row_number().over(w) - 1)
    counts = panel.groupBy("item", "region").agg(F.count(F.lit(1)).alias("_cnt"))
    totals = counts.groupBy("item").agg(F.sum("_cnt").alias("_cnt")).agg(F.collect_list(F.struct("item", "_cnt"))).scalar()
    earlier = F.aggregate(F.filter("_totals", lambda t: t["item"] < F.col("item")), F.lit(0).cast("long"), lambda n, t: n + t["_cnt"])
    run = Window.partitionBy("item").orderBy("region").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_totals", totals).select("item", "region", (earlier + F.coalesce(F.sum("_cnt").over(run), F.lit(0))).alias("_off"))
    return pos.join(offsets, ["item", "region"]).select(
        "item", "region", "ds", "price",
        (F.col("_off") + F.col("series_pos")).cast("long").alias("idx"),
        F.col("series_pos").cast("long"),
    )


def latest_observed(panel: DataFrame, as_of: dt.date | None = None) -> DataFrame:
    """Per (item, region): the raw price on its greatest ds on or before
    ``as_of`` (the item's own latest day when None). No interpolation and no
    staleness limit; series without a row by then drop out.

    With the item's latest day as cutoff every row qualifies, so the as-of
    reduces to a ``max_by`` per series with no join at all.
    """
    rows = panel if as_of is None else panel.where(F.col("ds") <= F.lit(as_of))
    return rows.groupBy("item", "region").agg(F.max_by(F.struct("ds", "price"), "ds").alias("_l")).select(
        "item", "region", F.col("_l.ds").alias("ds"), F.col("_l.price").alias("price"))


def snapshot_scale(snapshot: DataFrame) -> DataFrame:
    """Marker size 10 + (s - min s) / (max s - min s + 1e-9) x 30 with
    s = sqrt(price), min and max over each item's rows."""
    wi = Window.partitionBy("item")
    s = F.sqrt("price")
    lo, hi = F.min(s).over(wi), F.max(s).over(wi)
    return snapshot.withColumn("size", F.lit(10.0) + (s - lo) / (hi - lo + F.lit(1e-9)) * F.lit(30.0))


def geo_enrich(snapshot: DataFrame, coords: DataFrame) -> DataFrame:
    """Inner join to coordinates by exact region name. The coordinates grow
    with the number of regions, so no broadcast is forced: AQE broadcasts
    them only when their measured size is below the threshold."""
    return snapshot.join(coords.select("region", "lat", "lon"), "region", "inner")


def regions_without_coords(valid_rows: DataFrame, coords: DataFrame) -> DataFrame:
    """Regions with prices but no exactly matching coordinates, with the
    single case-insensitive match if there is exactly one."""
    regions = valid_rows.groupBy("region").agg(F.count(F.lit(1)).alias("n_rows"))
    missing = regions.join(coords.select("region"), "region", "left_anti")
    lowered = coords.groupBy(F.lower("region").alias("_lc")).agg(
        F.count(F.lit(1)).alias("_k"), F.min("region").alias("_name"))
    return missing.join(lowered, F.lower(missing["region"]) == lowered["_lc"], "left").select(
        "region", F.when(F.col("_k") == 1, F.col("_name")).alias("case_match"), "n_rows")


def seasonal_decompose(series: DataFrame, period: int = 365, keys=("item",)) -> DataFrame:
    """Centred moving-average trend, repeating seasonal profile, residual.

    With n rows, p = min(period, n // 2); trend_i is the mean of y over rows
    i - p//2 .. i + (p-1)//2, NULL unless all exist. The frame width varies
    by series, which a window frame cannot express, so each series is held
    as one ordered array (bounded by its day span) of running sums, and a
    moving sum is the difference of two: a row costs the same whatever the
    period. The seasonal step is a plain window:
    raw = mean of (y - trend) per phase i mod p (0 if none), minus the mean
    of raw over all n rows.
    """
    so_far = F.sum("y").over(Window.partitionBy(*keys).orderBy("ds").rowsBetween(Window.unboundedPreceding, 0))
    arr = series.select(*keys, "ds", "y", so_far.alias("sum")).groupBy(*keys).agg(
        F.sort_array(F.collect_list(F.struct("ds", "y", "sum"))).alias("_a"))
    n = F.size("_a")
    p = F.least(F.lit(period), F.floor(n / 2).cast("int"))
    arr = arr.select(*keys, "_a", n.alias("_n"), p.alias("_p"))
    arr = arr.select(
        *keys, "_a", "_n", "_p",
        F.expr("""
            transform(_a, (s, i) -> CASE
                WHEN _p >= 1 AND i - div(_p, 2) >= 0 AND i + div(_p - 1, 2) < _n
                THEN (get(_a, i + CAST(div(_p - 1, 2) AS INT)).sum - coalesce(get(_a, i - CAST(div(_p, 2) AS INT) - 1).sum, 0D)) / _p
            END)""").alias("_t"),
    )
    rows = arr.select(*keys, "_n", "_p", F.posexplode(F.arrays_zip("_a", "_t")).alias("i", "_z")).select(
        *keys, "_n", "_p", "i",
        F.col("_z._a.ds").alias("ds"), F.col("_z._a.y").alias("y"), F.col("_z._t").alias("trend"))
    phase = F.when(F.col("_p") >= 1, F.col("i") % F.col("_p"))
    rows = rows.withColumn("_phase", phase)
    raw = F.coalesce(F.avg(F.col("y") - F.col("trend")).over(Window.partitionBy(*keys, "_phase")), F.lit(0.0))
    rows = rows.withColumn("_raw", raw)
    seasonal = F.when(F.col("_n") >= 2, F.col("_raw") - F.avg("_raw").over(Window.partitionBy(*keys)))
    rows = rows.withColumn("seasonal", seasonal)
    residual = F.col("y") - F.col("trend") - F.col("seasonal")
    return rows.select(*keys, "ds", "y", "trend", "seasonal", residual.alias("residual"))


def price_slips(panel: DataFrame, radius: int = 7, factor: float = 5.0) -> DataFrame:
    """Observed prices at least ``factor`` times above or below the median
    of the observations within ``radius`` rows on either side (itself
    included) in the same (item, region) series: likely typing slips.

    The median runs over a bounded sliding frame of one series, so the
    cost per row is fixed however long the series."""
    w = Window.partitionBy("item", "region").orderBy("ds").rowsBetween(-radius, radius)
    vals = panel.withColumn("_v", F.array_sort(F.collect_list("price").over(w)))
    m = F.size("_v")
    mid = F.when(m % 2 == 1, F.element_at("_v", ((m + 1) / 2).cast("int"))).otherwise(
        (F.element_at("_v", (m / 2).cast("int")) + F.element_at("_v", (m / 2 + 1).cast("int"))) / 2)
    med = vals.withColumn("neighbour_median", mid).drop("_v")
    ratio = F.col("price") / F.col("neighbour_median")
    med = med.withColumn("ratio", ratio)
    slip = F.when(F.col("ratio") >= factor, F.lit("high")).when(F.col("ratio") <= 1.0 / factor, F.lit("low"))
    return med.withColumn("slip", slip).where(F.col("slip").isNotNull()).select(
        "ds", "region", "item", "price", "neighbour_median", "ratio", "slip")
