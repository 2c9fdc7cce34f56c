"""Regions typed in several spellings, and the store under one name for each."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelcast import NATIONAL
from panelcast.operators.cleaning import latest_per_key

# White space of every kind, no-break spaces and line separators included.
BLANKS = r"[\s\p{Z}\x1c-\x1f\x85]+"


def plain_name(region: Column) -> Column:
    """The name in lower case, without white space at its ends and with single blanks inside."""
    return F.trim(F.regexp_replace(F.lower(region), BLANKS, " "))


def spellings(prices: DataFrame, coords: DataFrame) -> DataFrame:
    """One row per spelling of a region in the prices or the coordinates.

    ``region`` is the spelling with the most prices, or the first in code point
    order among equals. ``n_clashes`` counts the spelling's prices on days when
    another spelling has one for the item too. Blank names and the national
    label are no regions.
    """
    named = prices.withColumn("plain", plain_name(F.col("region")))
    rivals = F.count(F.lit(1)).over(Window.partitionBy("plain", "ds", "item"))
    counted = named.withColumn("clash", rivals > 1).groupBy(F.col("region").alias("spelling")).agg(
        F.count(F.lit(1)).alias("n_prices"), F.count_if("clash").alias("n_clashes"))
    located = coords.select(F.col("region").alias("spelling"), F.lit(True).alias("located")).distinct()
    known = counted.join(located, "spelling", "full").withColumn("plain", plain_name(F.col("spelling")))
    known = known.where(~F.col("plain").isin("", NATIONAL.lower()))
    group = Window.partitionBy("plain")
    n = F.coalesce("n_prices", F.lit(0))
    best = F.min(F.struct((-n).alias("order"), "spelling")).over(group)["spelling"]
    return known.select(
        "spelling", best.alias("region"), n.alias("n_prices"), F.coalesce("n_clashes", F.lit(0)).alias("n_clashes"),
        F.coalesce(F.max("located").over(group), F.lit(False)).alias("has_coords"))


def under_one_name(ordered_prices: DataFrame, names: DataFrame) -> DataFrame:
    """Prices with each region's chosen spelling; where spellings clash, the price written later (``written``) wins.

    Prices of blank names stay as they are.
    """
    chosen = ordered_prices.join(names.select(F.col("spelling"), F.col("region").alias("chosen")), F.col("region") == F.col("spelling"), "left")
    renamed = chosen.select("ds", F.coalesce("chosen", "region").alias("region"), "item", "price", F.struct("written", "region").alias("written"))
    return latest_per_key(renamed, ("ds", "region", "item"), ["written"], ["price"])
