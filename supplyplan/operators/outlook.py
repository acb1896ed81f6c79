"""Looking ahead from the end of each SKU's history: future demand, replenishment orders and a rolling backtest."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from supplyplan.config import BASELINE_MODELS, NAIVE, ROLLING, SEASONAL, ForecastConfig
from supplyplan.functions import errors
from supplyplan.functions.numeric import settle
from supplyplan.operators.demand import model_priority, positioned_history


def _model_values(tail: Column, step: Column) -> dict[str, Column]:
    """Each baseline model's forecast for ``step`` rows ahead (0 = next), from the last season's quantities."""
    season = F.size(tail)
    mean = F.aggregate(tail, F.lit(0.0), lambda total, y: total + y) / season
    cycle = F.element_at(tail, (step % season + 1).cast("int"))
    return dict(zip(BASELINE_MODELS, (F.element_at(tail, -1), mean, cycle), strict=True))


def demand_outlook(facts: DataFrame, selection: DataFrame, days: int = 30, cfg: ForecastConfig = ForecastConfig()) -> DataFrame:
    """Forecast of each selected SKU for the calendar days after its last fact row.

    The baseline model chosen on validation rows is applied to the whole history;
    a SKU with any other model fails the job. Only the last season's rows of a
    SKU are gathered.
    """
    last = positioned_history(facts, cfg).where(F.col("FromEnd") <= cfg.season)
    tails = last.groupBy("SkuId").agg(
        F.max("Date").alias("_end"), F.transform(F.sort_array(F.collect_list(F.struct("Date", "y"))), lambda r: r["y"]).alias("_tail")
    )
    ahead = tails.join(selection.select("SkuId", "SelectedModel"), "SkuId").withColumn("_h", F.explode(F.sequence(F.lit(0), F.lit(days - 1))))
    model, values = F.col("SelectedModel"), _model_values(F.col("_tail"), F.col("_h"))
    quantity = F.when(model == NAIVE, values[NAIVE]).when(model == ROLLING, values[ROLLING]).when(model == SEASONAL, values[SEASONAL])
    quantity = quantity.otherwise(F.raise_error(F.concat(F.lit("no outlook for the model "), model)).cast("double"))
    ahead = ahead.withColumn("ForecastQty", quantity)
    return ahead.select(
        "SkuId",
        F.date_add("_end", F.col("_h") + 1).alias("Date"),
        "SelectedModel",
        "ForecastQty",
        F.greatest(F.lit(0.0), F.col("ForecastQty") * cfg.band_lower).alias("CI_Lower"),
        (F.col("ForecastQty") * cfg.band_upper).alias("CI_Upper"),
    )


def opening_stock(facts: DataFrame) -> DataFrame:
    """The latest known stock of each SKU that has one."""
    return facts.where(F.col("OnHandQty").isNotNull()).groupBy("SkuId").agg(F.max_by("OnHandQty", "Date").alias("Stock"))


def replenishment_plan(facts: DataFrame, outlook: DataFrame, packs: DataFrame) -> DataFrame:
    """The days on which a SKU's stock would run out, with the fewest packs that prevent it.

    Opening stock is the latest known ``OnHandQty``, 0 without any. Stock is
    kept at 6 decimals from day to day.
    """
    days = outlook.groupBy("SkuId").agg(F.sort_array(F.collect_list(F.struct("Date", "ForecastQty"))).alias("_days"))
    pack = F.col("RecommendedPackQty")

    def next_day(state: Column, day: Column) -> Column:
        left = F.round(F.element_at(state, -1)["StockAfter"] - day["ForecastQty"], 6)
        needed = F.when(left < 0, F.ceil(-left / pack)).otherwise(F.lit(0)).cast("long")
        today = F.struct(day["Date"].alias("Date"), needed.alias("Packs"), F.round(left + needed * pack, 6).alias("StockAfter"))
        return F.concat(state, F.array(today))

    opening = F.struct(
        F.lit(None).cast("date").alias("Date"), F.lit(0).cast("long").alias("Packs"), F.coalesce("Stock", F.lit(0.0)).alias("StockAfter")
    )
    course = F.aggregate("_days", F.array(opening), next_day)
    return (
        days.join(packs.select("SkuId", "RecommendedPackQty"), "SkuId")
        .join(opening_stock(facts), "SkuId", "left")
        .select("SkuId", "RecommendedPackQty", F.explode(F.filter(course, lambda d: d["Packs"] > 0)).alias("d"))
        .select("SkuId", "d.Date", "d.Packs", (F.col("d.Packs") * pack).cast("long").alias("OrderQty"), "d.StockAfter")
    )


def rolling_backtest(facts: DataFrame, cfg: ForecastConfig = ForecastConfig()) -> DataFrame:
    """Errors of the baseline models over every validation-sized block of history, and the best model.

    Blocks are cut backwards from the test rows; each one with enough rows
    before it for training is forecast from those rows. Everything after the
    shuffle by SKU stays in its partition.
    """
    size = cfg.validation_rows
    block = F.floor((F.col("FromEnd") - cfg.test_rows - 1) / size)
    blocks = (
        positioned_history(facts, cfg)
        .where(F.col("FromEnd") > cfg.test_rows)
        .groupBy("SkuId", "Rows", block.alias("_block"))
        .agg(F.transform(F.sort_array(F.collect_list(F.struct("Date", "y"))), lambda r: r["y"]).alias("_ys"))
    )
    earlier = F.lead("_ys").over(Window.partitionBy("SkuId").orderBy("_block"))
    folds = F.floor((F.col("Rows") - cfg.required_rows) / size) + 1
    rows = (
        blocks.select("SkuId", "_block", "_ys", folds.alias("Folds"), F.slice(earlier, -cfg.season, cfg.season).alias("_tail"))
        .where(F.col("_block") < F.col("Folds"))
        .select("SkuId", "Folds", "_tail", F.posexplode("_ys").alias("_step", "y"))
    )
    values = _model_values(F.col("_tail"), F.col("_step"))
    guesses = F.array(*(F.struct(F.lit(m).alias("Model"), v.alias("p")) for m, v in values.items()))
    scored = (
        rows.select("SkuId", "Folds", "y", F.explode(guesses).alias("g"))
        .groupBy("SkuId", F.col("g.Model").alias("Model"), "Folds")
        .agg(errors.wape(F.col("y"), F.col("g.p")).alias("WAPE"))
    )
    best = Window.partitionBy("SkuId").orderBy(settle("WAPE", 6), model_priority(F.col("Model")))
    return scored.select("SkuId", "Model", F.col("Folds").cast("long").alias("Folds"), "WAPE", (F.row_number().over(best) == 1).alias("Selected"))
