"""Price cell parsing and validity predicates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number filling the whole cell: optional sign, digits, an
# optional fraction and an optional exponent. Thousands separators, unit
# suffixes, 'NaN', 'inf', dashes and blanks do not match, nor does a cell with
# a line break behind the number.
PLAIN_NUMBER = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"

INF = float("inf")


def parse_price_text(text: Column) -> Column:
    """The cell's value as a double when the whole text is a plain number.

    Spark's own cast is more lenient (it accepts '15d' and 'NaN'), so the
    text is checked against :data:`PLAIN_NUMBER` first.
    """
    return F.when(text.rlike(PLAIN_NUMBER), text.try_cast("double"))


def is_valid_price(price: Column) -> Column:
    """True for a finite price above zero. NaN compares above +inf in Spark,
    so ``price < inf`` also excludes it."""
    return (price > F.lit(0.0)) & (price < F.lit(INF)) & ~F.isnan(price)


def is_valid_store_row(region: Column, price: Column) -> Column:
    return region.isNotNull() & is_valid_price(price)
