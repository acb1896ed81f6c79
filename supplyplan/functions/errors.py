"""Forecast error measures as aggregate expressions.

Each takes the actual and forecast columns and yields an aggregate, so they run
inside a grouped ``agg`` with partial (map-side) aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from supplyplan.functions.numeric import col_of


def wape(actual, forecast) -> Column:
    """``sum|y - p| / sum(y) * 100``; 0 when the actuals sum to 0."""
    y, p = col_of(actual), col_of(forecast)
    den = F.sum(y)
    num = F.sum(F.abs(y - p))
    return F.when(den == 0, F.lit(0.0)).otherwise(num / F.when(den == 0, F.lit(1.0)).otherwise(den) * 100.0)


def mae(actual, forecast) -> Column:
    y, p = col_of(actual), col_of(forecast)
    return F.avg(F.abs(y - p))


def rmse(actual, forecast) -> Column:
    y, p = col_of(actual), col_of(forecast)
    return F.sqrt(F.avg((y - p) * (y - p)))


def smape(actual, forecast) -> Column:
    """Mean of ``|y - p| / ((|y| + |p|) / 2) * 100``; rows with a zero denominator count 0."""
    y, p = col_of(actual), col_of(forecast)
    d = (F.abs(y) + F.abs(p)) / 2.0
    term = F.when(d > 0, F.abs(y - p) / F.when(d > 0, d).otherwise(F.lit(1.0))).otherwise(F.lit(0.0))
    return F.avg(term) * 100.0
