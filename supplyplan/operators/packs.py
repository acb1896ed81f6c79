"""Pack sizing: velocity classes by tercile cuts, coverage targets and whole-case packs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from supplyplan.config import FAST, MEDIUM, SLOW, PackConfig
from supplyplan.functions.numeric import round_even, settle
from supplyplan.functions.quantiles import exact_quantiles
from supplyplan.schemas import require_columns
from supplyplan.session import materialize


def velocity_classes(demand: DataFrame) -> DataFrame:
    """``slow_mover`` up to the 1/3 cut, ``medium_mover`` up to the 2/3 cut, else ``fast_mover``.

    The cuts are exact quantiles (linear interpolation) of the demand rounded
    to 6 dp, so equal demands always share a class; with two SKUs or fewer
    every SKU is medium.

    The exact cuts read the demand table several times (bracket, check,
    rank, classify), so it is materialised once first: one row per SKU, and
    the forecast behind it is not recomputed for every pass.
    """
    require_columns(demand, ("SkuId", "Demand"), "velocity_classes")
    x = materialize(demand.select("SkuId", "Demand", settle("Demand", 6).alias("x")))
    q = exact_quantiles(x, "x", [1.0 / 3.0, 2.0 / 3.0])
    cuts = q.agg(
        F.max(F.when(F.col("prob_id") == 0, F.col("value"))).alias("q1"),
        F.max(F.when(F.col("prob_id") == 1, F.col("value"))).alias("q2"),
    ).crossJoin(x.agg(F.count("*").alias("n")))
    xc = F.col("x")
    cls = (
        F.when(F.col("n") <= 2, F.lit(MEDIUM))
        .when(xc <= F.col("q1"), F.lit(SLOW))
        .when(xc <= F.col("q2"), F.lit(MEDIUM))
        .otherwise(F.lit(FAST))
    )
    return x.crossJoin(F.broadcast(cuts)).select("SkuId", "Demand", cls.alias("VelocityClass"))


def coverage_targets(classes: DataFrame, cfg: PackConfig = PackConfig()) -> DataFrame:
    """Days of cover for the SKU's class (``other_days`` if unlisted) and the raw stock target."""
    pairs = []
    for name, days in cfg.coverage().items():
        pairs += [F.lit(name), F.lit(days)]
    days = F.coalesce(
        F.try_element_at(F.create_map(*pairs), F.col("VelocityClass")), F.lit(cfg.other_days)
    ).cast("long")
    return classes.withColumn("CoverageDays", days).withColumn(
        "RawTarget", F.col("Demand") * F.col("CoverageDays")
    )


def pack_recommendations(targets: DataFrame, cfg: PackConfig = PackConfig()) -> DataFrame:
    """Pack quantity: the target in whole cases (half-to-even), at least one case and at least the MOQ.

    ``CasesNeeded`` truncates the pack to whole cases, so an MOQ that is not a
    case multiple yields fewer units in cases than the pack (100 -> 8 cases).
    """
    case = float(cfg.case_size)
    cases = F.rint(settle(F.col("RawTarget") / case, 6))
    qty = F.greatest(F.lit(float(cfg.moq)), F.greatest(F.lit(1.0), cases) * case).cast("long")
    return targets.select(
        "SkuId",
        "VelocityClass",
        round_even("Demand", 2).alias("MeanDailyDemand"),
        "CoverageDays",
        round_even("RawTarget", 2).alias("RawTarget"),
        qty.alias("RecommendedPackQty"),
        F.floor(qty / F.lit(case)).cast("long").alias("CasesNeeded"),
    )


def velocity_counts(packs: DataFrame) -> DataFrame:
    """One row with the number of SKUs in each class, 0 for an empty class."""
    cls = F.col("VelocityClass")
    return packs.agg(
        F.count_if(cls == FAST).cast("long").alias("fast_movers"),
        F.count_if(cls == MEDIUM).cast("long").alias("medium_movers"),
        F.count_if(cls == SLOW).cast("long").alias("slow_movers"),
    )


def stock_cover(facts: DataFrame, targets: DataFrame) -> DataFrame:
    """Days of cover of each forecast SKU's latest stock reading at its mean daily forecast.

    The reading is the fact row with the latest date among those carrying
    ``OnHandQty``. Cover is stock divided by demand, null without a reading
    or without positive demand; ``Below_Target`` flags cover under the SKU's
    class coverage days (null when cover is null), the SKUs whose packs are
    due now. The reading is a grouped ``max_by``, so one SKU's history never
    has to meet in one task.
    """
    require_columns(facts, ("SkuId", "Date", "OnHandQty"), "stock_cover")
    require_columns(targets, ("SkuId", "VelocityClass", "Demand", "CoverageDays"), "stock_cover")
    latest = (
        facts.where(F.col("OnHandQty").isNotNull())
        .groupBy("SkuId")
        .agg(F.max_by(F.struct("Date", "OnHandQty"), "Date").alias("s"))
    )
    demand = F.col("Demand")
    cover = F.when(demand > 0, F.col("s.OnHandQty") / F.when(demand > 0, demand))
    return targets.join(latest, "SkuId", "left").select(
        "SkuId",
        "VelocityClass",
        "CoverageDays",
        F.col("s.Date").alias("Stock_Date"),
        F.col("s.OnHandQty").alias("OnHandQty"),
        "Demand",
        cover.alias("Cover_Days"),
        (cover < F.col("CoverageDays")).alias("Below_Target"),
    )
