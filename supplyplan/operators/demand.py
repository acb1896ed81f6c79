"""Demand forecasting as a backtest: eligibility, positional split, baseline
models, error measures, model selection, refit and published forecast.

All per-SKU work runs over one hash partitioning by ``SkuId``: the split is a
window, the baseline models are whole-partition window aggregates over that
same window, and the later aggregates group on keys that start with
``SkuId``. A SKU holds at most one row per calendar day, so no group grows
with the size of the catalogue.

Two forecast origins are evaluated: ``validation`` forecasts the validation
rows from the training rows, ``test`` forecasts the test rows from training
plus validation rows. A forecast never reads a value after its origin.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from supplyplan.config import (
    FOREST,
    MODEL_ORDER,
    NAIVE,
    ROLLING,
    SEASONAL,
    ForecastConfig,
)
from supplyplan.functions import errors
from supplyplan.functions.numeric import round_even, settle
from supplyplan.schemas import require_columns

TRAIN, VALIDATION, TEST = "train", "validation", "test"
ORIGINS = (VALIDATION, TEST)


def _origin_offset(cfg: ForecastConfig, origin: str) -> int:
    """Rows after the origin, counted from the end of the series."""
    return cfg.test_rows + cfg.validation_rows if origin == VALIDATION else cfg.test_rows


def history_eligibility(facts: DataFrame, cfg: ForecastConfig = ForecastConfig()) -> DataFrame:
    """Per SKU: fact rows present, rows required and whether it can be forecast."""
    require_columns(facts, ("SkuId", "Date"), "history_eligibility")
    return facts.groupBy("SkuId").agg(F.count("*").alias("Rows")).select(
        "SkuId",
        "Rows",
        F.lit(cfg.required_rows).cast("long").alias("Required"),
        (F.col("Rows") >= cfg.required_rows).alias("Eligible"),
    )


def positioned_history(facts: DataFrame, cfg: ForecastConfig = ForecastConfig()) -> DataFrame:
    """Eligible SKUs' rows with their position: ``Rows``, ``FromEnd`` (1 = last), ``Split`` and ``Step``.

    One shuffle by ``SkuId``; the row count and the position are windows over
    it, and ineligible SKUs are dropped between the two.
    """
    require_columns(facts, ("SkuId", "Date", "SalesOrderQty"), "positioned_history")
    t, v = cfg.test_rows, cfg.validation_rows
    whole = Window.partitionBy("SkuId")
    latest_first = Window.partitionBy("SkuId").orderBy(F.col("Date").desc())
    rows = (
        facts.select("SkuId", "Date", F.col("SalesOrderQty").cast("double").alias("y"))
        .where(F.col("SkuId").isNotNull())
        .withColumn("Rows", F.count("*").over(whole))
        .where(F.col("Rows") >= cfg.required_rows)
        .withColumn("FromEnd", F.row_number().over(latest_first))
    )
    from_end = F.col("FromEnd")
    return rows.withColumns(
        {
            "Split": F.when(from_end <= t, TEST).when(from_end <= t + v, VALIDATION).otherwise(TRAIN),
            "Step": F.when(from_end <= t, t - from_end)
            .when(from_end <= t + v, t + v - from_end)
            .otherwise(F.col("Rows") - from_end)
            .cast("long"),
        }
    )


def chronological_split(facts: DataFrame, cfg: ForecastConfig = ForecastConfig()) -> DataFrame:
    """Each eligible SKU's rows cut by position into train, validation and test."""
    return positioned_history(facts, cfg).select("SkuId", "Date", "y", "Split", "Step")


def _tail_stats(origin: str, cfg: ForecastConfig) -> dict[str, Column]:
    """Whole-partition window aggregates over the last ``season`` history rows of one origin."""
    off = _origin_offset(cfg, origin)
    whole = Window.partitionBy("SkuId")
    from_end, y = F.col("FromEnd"), F.col("y")
    in_tail = (from_end > off) & (from_end <= off + cfg.season)
    return {
        f"_{origin}_last": F.max(F.when(from_end == off + 1, y)).over(whole),
        f"_{origin}_mean": F.avg(F.when(in_tail, y)).over(whole),
        f"_{origin}_n": F.count(F.when(in_tail, F.lit(1))).over(whole),
        f"_{origin}_tail": F.collect_list(F.when(in_tail, F.struct(F.col("Date"), y))).over(whole),
    }


def baseline_forecasts(positioned: DataFrame, cfg: ForecastConfig = ForecastConfig()) -> DataFrame:
    """Validation and test rows with the three baseline forecasts as columns.

    ``naive_last`` repeats the last history value, ``rolling_mean_7d`` the mean
    of the last seven (a flat line), ``seasonal_naive_7d`` cycles through the
    last seven oldest first; with an empty history all are 0, and with fewer
    than seven rows the seasonal model equals the naive one.
    """
    stats = {}
    for origin in ORIGINS:
        stats.update(_tail_stats(origin, cfg))
    rows = positioned.withColumns(stats).where(F.col("Split") != TRAIN)
    is_val = F.col("Split") == VALIDATION

    def pick(name: str) -> Column:
        return F.when(is_val, F.col(f"_{VALIDATION}_{name}")).otherwise(F.col(f"_{TEST}_{name}"))

    naive = F.coalesce(pick("last"), F.lit(0.0))
    tail = F.transform(F.sort_array(pick("tail")), lambda e: e["y"])
    seasonal = F.when(
        pick("n") >= cfg.season,
        F.element_at(tail, (F.pmod(F.col("Step"), F.lit(cfg.season)) + 1).cast("int")),
    ).otherwise(naive)
    return rows.select(
        "SkuId",
        F.col("Split").alias("Origin"),
        "Date",
        "Step",
        F.col("y").alias("Actual"),
        naive.alias(NAIVE),
        F.coalesce(pick("mean"), F.lit(0.0)).alias(ROLLING),
        seasonal.alias(SEASONAL),
    )


def lag_features(positioned: DataFrame, cfg: ForecastConfig = ForecastConfig()) -> DataFrame:
    """Training examples of the learned forecaster from train and validation rows.

    Per SKU in date order the first ``season`` rows are dropped; ``Lag1`` and
    ``Lag7`` are the values one and seven rows earlier.
    """
    by_date = Window.partitionBy("SkuId").orderBy("Date")
    rows = positioned.where(F.col("Split") != TEST)
    return (
        rows.withColumns(
            {
                "_pos": F.row_number().over(by_date),
                "Lag1": F.lag("y", 1).over(by_date),
                "Lag7": F.lag("y", cfg.season).over(by_date),
            }
        )
        .where(F.col("_pos") > cfg.season)
        .select("SkuId", "Date", "Lag1", "Lag7", "y", "Split")
    )


def candidate_forecasts(
    positioned: DataFrame,
    cfg: ForecastConfig = ForecastConfig(),
    forest: DataFrame | None = None,
) -> DataFrame:
    """Long table of every configured model's forecast: one row per SKU, origin, date and model.

    ``forest`` carries random-forest forecasts (``SkuId, Origin, Date,
    ForecastQty``) when that model is configured; it may cover only some
    SKUs or origins.
    """
    wide = baseline_forecasts(positioned, cfg)
    baselines = [m for m in cfg.ordered_models() if m != FOREST]
    long = wide.unpivot(
        ["SkuId", "Origin", "Date", "Step", "Actual"], baselines, "Model", "ForecastQty"
    )
    if FOREST in cfg.models and forest is not None:
        learned = wide.select("SkuId", "Origin", "Date", "Step", "Actual").join(
            forest.select("SkuId", "Origin", "Date", "ForecastQty"), ["SkuId", "Origin", "Date"]
        )
        long = long.unionByName(learned.withColumn("Model", F.lit(FOREST)))
    return long


def model_errors(candidates: DataFrame, origin: str = VALIDATION) -> DataFrame:
    """WAPE, MAE, RMSE and sMAPE per ``(SkuId, Model)`` over one origin's forecast rows."""
    y, p = F.col("Actual"), F.col("ForecastQty")
    return (
        candidates.where(F.col("Origin") == origin)
        .groupBy("SkuId", "Model")
        .agg(
            errors.wape(y, p).alias("WAPE"),
            errors.mae(y, p).alias("MAE"),
            errors.rmse(y, p).alias("RMSE"),
            errors.smape(y, p).alias("sMAPE"),
        )
    )


def model_priority(model: Column) -> Column:
    pairs = []
    for i, name in enumerate(MODEL_ORDER):
        pairs += [F.lit(name), F.lit(i)]
    return F.element_at(F.create_map(*pairs), model)


def select_model(errors_by_model: DataFrame) -> DataFrame:
    """Winner and runner-up per SKU by validation WAPE rounded to 6 dp, ties in model order."""
    ranked = errors_by_model.groupBy("SkuId").agg(
        F.sort_array(
            F.collect_list(
                F.struct(
                    settle("WAPE", 6).alias("k"),
                    model_priority(F.col("Model")).alias("p"),
                    F.col("Model").alias("m"),
                    F.col("WAPE").alias("w"),
                )
            )
        ).alias("r")
    )
    first, second = F.get("r", 0), F.get("r", 1)
    return ranked.select(
        "SkuId",
        first["m"].alias("SelectedModel"),
        first["w"].alias("Validation_WAPE"),
        second["m"].alias("RunnerUp"),
        second["w"].alias("RunnerUp_WAPE"),
    )


def model_accuracy(errors_by_model: DataFrame, selection: DataFrame, margin: float = 1.0) -> DataFrame:
    """Per model over all scored SKUs: SKUs, wins, mean validation WAPE and SKUs near the winner.

    Judges the model list as a whole rather than SKU by SKU: a model that
    seldom wins but is usually within ``margin`` WAPE points of the winner is
    a safe default, while one that is never close adds nothing. WAPEs are
    compared at 6 dp, as in model selection, so the winner itself always
    counts as near.
    """
    best = selection.select(
        "SkuId", F.col("SelectedModel").alias("_winner"), F.col("Validation_WAPE").alias("_best")
    )
    gap = settle("WAPE", 6) - settle("_best", 6)
    return (
        errors_by_model.join(best, "SkuId")
        .groupBy("Model")
        .agg(
            F.count("*").cast("long").alias("SKUs"),
            F.count_if(F.col("Model") == F.col("_winner")).cast("long").alias("Wins"),
            F.avg("WAPE").alias("Mean_Validation_WAPE"),
            F.count_if(gap <= float(margin)).cast("long").alias("Near_Winner_SKUs"),
        )
    )


def refit_forecast(candidates: DataFrame, selection: DataFrame) -> DataFrame:
    """Test rows forecast by each SKU's selected model, refitted at the test origin."""
    chosen = selection.select("SkuId", F.col("SelectedModel").alias("Model"))
    return (
        candidates.where(F.col("Origin") == TEST)
        .join(chosen, ["SkuId", "Model"])
        .select(
            "SkuId",
            "Date",
            F.col("Model").alias("SelectedModel"),
            "ForecastQty",
            "Actual",
        )
    )


def forecast_bands(refit: DataFrame, cfg: ForecastConfig = ForecastConfig()) -> DataFrame:
    """The published forecast table with the fixed ratio band."""
    p = F.col("ForecastQty")
    return refit.select(
        "Date",
        "SkuId",
        "ForecastQty",
        "SelectedModel",
        F.greatest(F.lit(0.0), p * cfg.band_lower).alias("CI_Lower"),
        (p * cfg.band_upper).alias("CI_Upper"),
    )


def forecast_metrics(positioned: DataFrame, selection: DataFrame, refit: DataFrame) -> DataFrame:
    """Per SKU: chosen model, validation WAPE, four test errors and each split's date range."""
    y, p = F.col("Actual"), F.col("ForecastQty")
    test_errors = refit.groupBy("SkuId").agg(
        errors.wape(y, p).alias("Test_WAPE"),
        errors.mae(y, p).alias("Test_MAE"),
        errors.rmse(y, p).alias("Test_RMSE"),
        errors.smape(y, p).alias("Test_sMAPE"),
        F.count("*").cast("long").alias("Test_Observation_Count"),
    )
    split = F.col("Split")
    ranges = positioned.groupBy("SkuId").agg(
        F.min(F.when(split == TRAIN, F.col("Date"))).alias("Train_Start"),
        F.max(F.when(split == TRAIN, F.col("Date"))).alias("Train_End"),
        F.min(F.when(split == VALIDATION, F.col("Date"))).alias("Val_Start"),
        F.max(F.when(split == VALIDATION, F.col("Date"))).alias("Val_End"),
        F.min(F.when(split == TEST, F.col("Date"))).alias("Test_Start"),
        F.max(F.when(split == TEST, F.col("Date"))).alias("Test_End"),
    )
    return (
        selection.select("SkuId", "SelectedModel", "Validation_WAPE")
        .join(test_errors, "SkuId")
        .join(ranges, "SkuId")
        .select(
            "SkuId",
            "SelectedModel",
            "Validation_WAPE",
            "Test_WAPE",
            "Test_MAE",
            "Test_RMSE",
            "Test_sMAPE",
            "Train_Start",
            "Train_End",
            "Val_Start",
            "Val_End",
            "Test_Start",
            "Test_End",
            "Test_Observation_Count",
        )
    )


def demand_summary(metrics: DataFrame, eligibility: DataFrame) -> DataFrame:
    """One row: mean test WAPE and MAE over SKUs, SKUs forecast and excluded, forest win rate."""
    m = metrics.agg(
        F.avg("Test_WAPE").alias("wape"),
        F.avg("Test_MAE").alias("mae"),
        F.count("*").alias("n"),
        F.count_if(F.col("SelectedModel") == FOREST).alias("rf"),
    )
    e = eligibility.agg(F.count_if(~F.col("Eligible")).alias("excluded"))
    has = F.col("n") > 0
    return m.crossJoin(e).select(
        F.when(has, round_even("wape", 2)).alias("Global_Test_WAPE"),
        F.when(has, round_even("mae", 2)).alias("Global_Test_MAE"),
        F.when(has, F.col("n")).cast("long").alias("SKUs_Forecasted"),
        F.col("excluded").cast("long").alias("Excluded_SKUs"),
        F.when(has, round_even(F.col("rf") * 100.0 / F.greatest(F.col("n"), F.lit(1)), 1)).alias(
            "RF_Win_Rate"
        ),
    )


def mean_daily_forecast(forecast: DataFrame) -> DataFrame:
    """Mean forecast quantity per SKU (unrounded), the demand rate of packs and production."""
    return forecast.groupBy("SkuId").agg(F.avg("ForecastQty").alias("Demand"))


def model_win_counts(metrics: DataFrame) -> DataFrame:
    """SKUs won per model, most first, ties by model name."""
    return (
        metrics.groupBy("SelectedModel")
        .agg(F.count("*").cast("long").alias("Wins"))
        .orderBy(F.desc("Wins"), F.asc("SelectedModel"))
    )
