"""Forecasts per SKU, plant, product group and in total that add up."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from supplyplan.functions import errors
from supplyplan.operators.production import plants_and_groups
from supplyplan.session import materialize

SKU, PLANT, GROUP, TOTAL = "sku", "plant", "group", "total"


def _series(level: str, name: Column) -> Column:
    """A series of the hierarchy; ``key`` tells a missing name from an empty one."""
    return F.struct(F.concat_ws(":", F.lit(level), name).alias("key"), F.lit(level).alias("Level"), name.alias("Name"))


def memberships(skus: DataFrame, mappings: DataFrame) -> DataFrame:
    """Per SKU its own series and ``above``, the plant, product group and total it adds to."""
    placed = skus.join(plants_and_groups(mappings), "SkuId", "left")
    above = F.array(_series(PLANT, F.col("PlantId")), _series(GROUP, F.col("ProductGroup")), _series(TOTAL, F.lit(None).cast("string")))
    return placed.select("SkuId", _series(SKU, F.col("SkuId")).alias("own"), above.alias("above"))


def every_day(daily: DataFrame) -> DataFrame:
    """Daily sales with 0 on each day between the first and the last of all on which a SKU sold nothing."""
    first, last = daily.agg(F.min("Date"), F.max("Date")).first()
    days = F.explode(F.sequence(F.lit(first).cast("date"), F.lit(last).cast("date")))
    calendar = daily.select("SkuId").distinct().withColumn("Date", days)
    return calendar.join(daily, ["SkuId", "Date"], "left").select("SkuId", "Date", F.coalesce("SalesOrderQty", F.lit(0.0)).alias("SalesOrderQty"))


def hierarchy_totals(daily: DataFrame, members: DataFrame, value: str) -> DataFrame:
    """``value`` per day of every series (key, Level, Name), summed from its SKUs."""
    series = F.explode(F.concat(F.array("own"), "above")).alias("s")
    rows = daily.join(members, "SkuId").select("Date", value, series)
    return rows.groupBy("s.key", "s.Level", "s.Name", "Date").agg(F.sum(value).alias(value))


def coherent_forecast(base: DataFrame, members: DataFrame) -> DataFrame:
    """Change forecasts (key, Date, BaseQty) as little as possible, in sum of squares over all series, so that they add up.

    In the best solution, a SKU's change is the sum of one correction for each
    series above it. So only as many unknowns have to be solved for as there are
    plants and product groups, and their equations need nothing but the numbers
    of SKUs that two of these series share. Returns ``key``, ``Level``, ``Name``,
    ``Date`` and ``ForecastQty``.
    """
    links = members.select("SkuId", F.col("own.key").alias("own"), F.explode("above.key").alias("key"))
    own = materialize(base.join(members.select("SkuId", F.col("own.key").alias("key")), "key").select("SkuId", "Date", "BaseQty"))
    summed = own.join(links, "SkuId").groupBy("key", "Date").agg(F.sum("BaseQty").alias("summed"))
    gaps = summed.join(base, ["key", "Date"]).select("key", "Date", (F.col("summed") - F.col("BaseQty")).alias("gap"))

    both = links.select("SkuId", "key").join(links.select("SkuId", F.col("key").alias("other")), "SkuId")
    shared = both.groupBy("key", "other").count().toPandas().pivot(index="key", columns="other", values="count").fillna(0)
    equations, names = shared.to_numpy(float) + np.eye(len(shared)), list(shared.index)

    def corrections(day: pd.DataFrame) -> pd.DataFrame:
        gap = day.set_index("key")["gap"].reindex(names).to_numpy()
        return pd.DataFrame({"key": names, "Date": day["Date"].iloc[0], "correction": np.linalg.solve(equations, gap)})

    solved = gaps.groupBy("Date").applyInPandas(corrections, "key string, Date date, correction double")
    change = links.join(solved, "key").groupBy("SkuId", "Date").agg(F.sum("correction").alias("change"))
    adjusted = own.join(change, ["SkuId", "Date"]).select("SkuId", "Date", (F.col("BaseQty") - F.col("change")).alias("ForecastQty"))
    return hierarchy_totals(adjusted, members, "ForecastQty")


@dataclass
class CoherentForecast:
    """The forecasts before and after, and the WAPE of both per level."""

    forecast: DataFrame
    accuracy: DataFrame


def compare_levels(actual: DataFrame, base: DataFrame, adjusted: DataFrame) -> CoherentForecast:
    """Put base and adjusted forecasts beside each other, and measure both against what was sold."""
    both = materialize(adjusted.join(base, ["key", "Date"]))
    scored = both.join(actual.select("key", "Date", "SalesOrderQty"), ["key", "Date"])
    y = F.col("SalesOrderQty")
    accuracy = scored.groupBy("Level").agg(errors.wape(y, F.col("BaseQty")).alias("WAPE_Before"), errors.wape(y, F.col("ForecastQty")).alias("WAPE_After"))
    return CoherentForecast(both.select("Level", "Name", "Date", "BaseQty", "ForecastQty"), accuracy)
