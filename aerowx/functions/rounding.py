"""Exact decimal rounding of means of tenths.

Weather measures are whole tenths. Averaging the doubles and rounding the result
misplaces exact ties (a mean of 0.125 held as 0.12499999...). Summing whole tenths
and dividing once in decimal arithmetic rounds every tie to the even digit.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def tenths(x: Column) -> Column:
    """The value as a whole number of tenths."""
    return F.round(x * 10).cast("bigint")


def mean_2dp_half_even(sum_tenths: Column, n: Column) -> Column:
    """``sum_tenths / 10 / n`` rounded to two decimals, exact halves to even; null when n is 0."""
    hundredths = F.bround(
        (sum_tenths * 10).cast("decimal(38,0)") / n.cast("decimal(38,0)"), 0
    )
    return F.when(n > 0, (hundredths / 100).cast("double"))
