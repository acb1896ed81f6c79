"""Production planning: plant assignment, economic batch size, schedule and plant load."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from supplyplan.config import ProductionConfig
from supplyplan.functions.numeric import round_even

UNKNOWN_PLANT = "UnknownPlant"


def single_plants(mappings: DataFrame) -> DataFrame:
    """Per mapped SKU: its number of mapping rows and the plant when there is exactly one row."""
    return mappings.groupBy("SkuId").agg(
        F.count("*").alias("MappingRows"),
        F.first("PlantId", ignorenulls=False).alias("_plant"),
    ).select(
        "SkuId",
        "MappingRows",
        F.when(F.col("MappingRows") == 1, F.col("_plant")).alias("PlantId"),
    )


def assign_plants(demand: DataFrame, mappings: DataFrame | None) -> DataFrame:
    """Each forecast SKU with its plant; null when unmapped, mapped twice or mapped to a null plant.

    Without any mapping table every SKU is planned at ``UnknownPlant``.
    """
    base = demand.select("SkuId", F.col("Demand").alias("DailyDemand"))
    if mappings is None:
        return base.select("SkuId", F.lit(UNKNOWN_PLANT).alias("PlantId"), "DailyDemand")
    return base.join(single_plants(mappings).select("SkuId", "PlantId"), "SkuId", "left").select(
        "SkuId", "PlantId", "DailyDemand"
    )


def unmapped_skus(skus: DataFrame, mappings: DataFrame) -> DataFrame:
    """SKUs planned under a null plant, with the reason: no_mapping, multiple_rows or null_plant."""
    joined = skus.select("SkuId").join(single_plants(mappings), "SkuId", "left")
    reason = (
        F.when(F.col("MappingRows").isNull(), F.lit("no_mapping"))
        .when(F.col("MappingRows") > 1, F.lit("multiple_rows"))
        .otherwise(F.lit("null_plant"))
    )
    return joined.where(F.col("PlantId").isNull()).select("SkuId", reason.alias("Reason"))


def economic_batch_size(demand: DataFrame, cfg: ProductionConfig = ProductionConfig()) -> DataFrame:
    """Economic order quantity from annual demand, capped at daily capacity (flagged when capped)."""
    annual = F.col("Demand") * float(cfg.days_per_year)
    raw = F.when(annual > 0, F.sqrt(annual * (2.0 * cfg.setup_cost / cfg.holding_cost))).otherwise(F.lit(0.0))
    cap = F.lit(float(cfg.daily_capacity))
    return demand.select("SkuId", annual.alias("AnnualDemand"), raw.alias("_eoq")).select(
        "SkuId",
        "AnnualDemand",
        F.least(F.col("_eoq"), cap).alias("EOQ"),
        (F.col("_eoq") <= cap).alias("CapacityFeasible"),
    )


def production_schedule(
    assigned: DataFrame, batches: DataFrame, cfg: ProductionConfig = ProductionConfig()
) -> DataFrame:
    """Per SKU: plant, demand, batch size and buffered daily target, both rounded half-to-even."""
    return assigned.join(batches, "SkuId").select(
        "SkuId",
        "PlantId",
        "DailyDemand",
        "AnnualDemand",
        round_even("EOQ").alias("OptimalBatchSize_EOQ"),
        round_even(F.col("DailyDemand") * float(cfg.target_buffer)).alias("TargetDailyProduction"),
        "CapacityFeasible",
    )


def plant_utilisation(schedule: DataFrame, cfg: ProductionConfig = ProductionConfig()) -> DataFrame:
    """Unrounded buffered load per plant (null plants together) against the shared capacity."""
    cap = float(cfg.daily_capacity)
    return (
        schedule.groupBy("PlantId")
        .agg(F.sum(F.col("DailyDemand") * float(cfg.target_buffer)).alias("TotalDailyLoad"))
        .select(
            "PlantId",
            "TotalDailyLoad",
            F.lit(cap).alias("Capacity"),
            round_even(F.col("TotalDailyLoad") / cap * 100.0, 2).alias("TargetUtilisationPct"),
        )
    )


def plants_and_groups(mappings: DataFrame) -> DataFrame:
    """Plant and product group of every SKU with exactly one mapping row.

    Group labels are compared without case and surrounding white space.
    """
    label = F.upper(F.regexp_replace("ProductGroup", r"^\s+|\s+$", ""))
    return (
        mappings.groupBy("SkuId")
        .agg(F.count("*").alias("n"), F.first("PlantId").alias("PlantId"), F.first(label).alias("_label"))
        .where("n = 1")
        .select("SkuId", "PlantId", F.when(F.col("_label") != "", F.col("_label")).alias("ProductGroup"))
    )


def plant_group_load(demand: DataFrame, mappings: DataFrame, cfg: ProductionConfig = ProductionConfig()) -> DataFrame:
    """Buffered daily load and its share of plant capacity, per plant and product group.

    SKUs without exactly one mapping row have neither plant nor group.
    """
    load = F.sum(F.col("Demand") * float(cfg.target_buffer))
    return (
        demand.join(plants_and_groups(mappings), "SkuId", "left")
        .groupBy("PlantId", "ProductGroup")
        .agg(F.count("*").alias("Skus"), load.alias("TargetDailyProduction"))
        .withColumn("CapacitySharePct", F.col("TargetDailyProduction") / float(cfg.daily_capacity) * 100.0)
    )


def production_summary(utilisation: DataFrame) -> DataFrame:
    """Plants analysed and the mean of the rounded utilisation percentages (0 with no plants)."""
    return utilisation.agg(
        F.count("*").cast("long").alias("plants_analysed"),
        F.coalesce(round_even(F.avg("TargetUtilisationPct"), 2), F.lit(0.0)).alias("avg_target_utilisation"),
    )


def due_batches(schedule: DataFrame, stock: DataFrame, first: Column, days: Column) -> DataFrame:
    """Dated production batches of every SKU with a plant, for ``days`` days from the day ``first``.

    Takes the opening ``stock`` (SkuId, Stock); a missing one is 0. A batch is due
    on the day on which demand uses up the stock and all batches before it.
    """
    demand, size = F.col("DailyDemand"), F.col("OptimalBatchSize_EOQ")
    need = F.round(days * demand, 6) - F.coalesce("Stock", F.lit(0.0))
    rows = schedule.where("PlantId is not null and DailyDemand > 0 and OptimalBatchSize_EOQ > 0").join(stock, "SkuId", "left")
    most = F.ceil(F.greatest(need / size, F.lit(0.0))).cast("long") + 1
    rows = rows.withColumn("Batch", F.explode(F.sequence(F.lit(1).cast("long"), most)))
    covered = F.round(F.coalesce("Stock", F.lit(0.0)) + (F.col("Batch") - 1) * size, 6)
    guess = F.floor(covered / demand)
    near = F.sequence(F.greatest(guess - 1, F.lit(1).cast("long")), F.greatest(guess, F.lit(0).cast("long")) + 2)
    rows = rows.withColumn("_covered", covered).withColumn("_near", near)
    due = F.get(F.filter("_near", lambda k: F.round(k * demand, 6) > F.col("_covered")), F.lit(0))
    return rows.withColumn("_day", due).where(F.col("_day") <= days).select(
        "PlantId", "SkuId", "Batch", size.alias("Units"), F.date_add(first, (F.col("_day") - 1).cast("int")).alias("DueDate")
    )


def production_calendar(batches: DataFrame, shifts: DataFrame) -> DataFrame:
    """When each plant finishes its batches within the capacity of its planned shifts, and how late that is.

    A plant works through its batches in the order of their due dates without
    pause. What it has made before a batch is the sum of its earlier days and of
    the batches before it on the same day, so no task holds a plant's whole calendar.
    """
    by_day = batches.groupBy("PlantId", "DueDate").agg(F.sum("Units").alias("_units"))
    earlier = Window.partitionBy("PlantId").orderBy("DueDate").rowsBetween(Window.unboundedPreceding, -1)
    by_day = by_day.select("PlantId", "DueDate", F.coalesce(F.sum("_units").over(earlier), F.lit(0.0)).alias("_before"))
    turn = Window.partitionBy("PlantId", "DueDate").orderBy("SkuId", "Batch").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    made = F.round(F.col("_before") + F.sum("Units").over(turn), 6)

    daily = shifts.groupBy("PlantId", "Date").agg(F.coalesce(F.sum("Capacity"), F.lit(0.0)).alias("_capacity"))
    so_far = Window.partitionBy("PlantId").orderBy("Date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ends = daily.select("PlantId", F.struct("Date", F.round(F.sum("_capacity").over(so_far), 6).alias("made")).alias("d"))
    ends = ends.groupBy("PlantId").agg(F.sort_array(F.collect_list("d")).alias("_ends"))

    placed = batches.join(by_day, ["PlantId", "DueDate"]).withColumn("_made", made).join(ends, "PlantId", "left")
    finish = F.get(F.filter("_ends", lambda d: d["made"] >= F.col("_made")), F.lit(0))["Date"]
    return placed.withColumn("FinishDate", finish).select(
        "PlantId", "SkuId", "Batch", "Units", "DueDate", "FinishDate",
        F.when(F.col("FinishDate").isNotNull(), F.greatest(F.datediff("FinishDate", "DueDate"), F.lit(0))).cast("long").alias("DaysLate"),
    )
