import datetime as dt

import pytest
from pyspark.sql import functions as F

from supplyplan.config import FOUR_MODELS, ForecastConfig
from supplyplan.functions import errors
from supplyplan.operators import demand as dm
from supplyplan.operators.forest import forest_forecasts
from supplyplan.plans import jobs

SMALL = ForecastConfig(validation_rows=10, test_rows=10, min_train_rows=30)
START = dt.date(2023, 1, 1)


def facts_df(spark, series, start=START, step_days=1):
    rows = []
    for sku, values in series.items():
        for i, v in enumerate(values):
            rows.append((start + dt.timedelta(days=i * step_days), sku, float(v)))
    return spark.createDataFrame(rows, "Date date, SkuId string, SalesOrderQty double")


def test_wape_cases(spark):
    df = spark.createDataFrame([(10.0, 12.0), (20.0, 18.0), (30.0, 30.0)], "y double, p double")
    assert df.agg(errors.wape("y", "p")).first()[0] == pytest.approx(6.6667, abs=1e-3)
    perfect = spark.createDataFrame([(5.0, 5.0), (7.0, 7.0)], "y double, p double")
    assert perfect.agg(errors.wape("y", "p")).first()[0] == 0.0
    zeros = spark.createDataFrame([(0.0, 3.0), (0.0, 9.0)], "y double, p double")
    assert zeros.agg(errors.wape("y", "p")).first()[0] == 0.0


def test_smape_keeps_zero_rows_in_the_mean(spark):
    df = spark.createDataFrame([(0.0, 0.0), (10.0, 0.0)], "y double, p double")
    # The all-zero row counts 0 and stays in the mean: (0 + 200) / 2.
    assert df.agg(errors.smape("y", "p")).first()[0] == pytest.approx(100.0)


def test_split_sizes_and_order(spark):
    facts = facts_df(spark, {"A": range(10, 70)})
    split = dm.chronological_split(facts, SMALL).collect()
    by_part = {}
    for r in split:
        by_part.setdefault(r.Split, []).append(r)
    assert {k: len(v) for k, v in by_part.items()} == {"train": 40, "validation": 10, "test": 10}
    assert max(r.Date for r in by_part["train"]) < min(r.Date for r in by_part["validation"])
    assert max(r.Date for r in by_part["validation"]) < min(r.Date for r in by_part["test"])
    for rows in by_part.values():
        ordered = sorted(rows, key=lambda r: r.Date)
        assert [r.Step for r in ordered] == list(range(len(ordered)))


def test_positions_count_rows_not_days(spark):
    # Every other day only: the split is by rows, not calendar days.
    facts = facts_df(spark, {"A": range(60)}, step_days=2)
    split = dm.chronological_split(facts, SMALL)
    assert split.where("Split = 'test'").count() == 10


def test_test_values_never_change_the_choice(spark):
    results = []
    for tail in (100.0, 999.0):
        facts = facts_df(spark, {"A": [50.0] * 50 + [tail] * 10})
        sel = jobs.run_demand(facts, SMALL).selection.first()
        refit = jobs.run_demand(facts, SMALL).refit.agg(F.max("ForecastQty")).first()[0]
        results.append((sel.SelectedModel, refit))
    assert results[0] == results[1]
    assert results[0][0] == "naive_last"


def test_short_history_is_excluded(spark):
    facts = facts_df(spark, {"A": [1.0] * 40, "B": [2.0] * 50})
    elig = {r.SkuId: r for r in dm.history_eligibility(facts, SMALL).collect()}
    assert not elig["A"].Eligible and elig["A"].Rows == 40 and elig["A"].Required == 50
    assert elig["B"].Eligible
    result = jobs.run_demand(facts, SMALL)
    assert {r.SkuId for r in result.forecast.collect()} == {"B"}
    summary = result.summary.first()
    assert summary.SKUs_Forecasted == 1 and summary.Excluded_SKUs == 1


def test_no_eligible_sku_sets_only_the_excluded_count(spark):
    facts = facts_df(spark, {"A": [1.0] * 20})
    s = jobs.run_demand(facts, SMALL).summary.first()
    assert s.Excluded_SKUs == 1
    assert s.Global_Test_WAPE is None and s.SKUs_Forecasted is None and s.RF_Win_Rate is None


def test_baselines_from_both_origins(spark):
    values = list(range(1, 51))
    facts = facts_df(spark, {"A": values})
    wide = dm.baseline_forecasts(dm.positioned_history(facts, SMALL), SMALL)
    rows = {(r.Origin, r.Step): r for r in wide.collect()}
    train = values[:30]
    hist = values[:40]
    v0 = rows[("validation", 0)]
    assert v0.naive_last == train[-1]
    assert v0.rolling_mean_7d == pytest.approx(sum(train[-7:]) / 7)
    for h in range(10):
        assert rows[("validation", h)].seasonal_naive_7d == train[-7:][h % 7]
        assert rows[("test", h)].seasonal_naive_7d == hist[-7:][h % 7]
        assert rows[("test", h)].naive_last == hist[-1]
        assert rows[("test", h)].Actual == values[40 + h]


def test_seasonal_equals_naive_with_short_history(spark):
    cfg = ForecastConfig(validation_rows=5, test_rows=5, min_train_rows=3)
    facts = facts_df(spark, {"A": [3, 1, 4, 1, 5, 9, 2, 6, 5, 3, 5, 8, 9]})
    wide = dm.baseline_forecasts(dm.positioned_history(facts, cfg), cfg).where("Origin = 'validation'")
    for r in wide.collect():
        assert r.seasonal_naive_7d == r.naive_last


def test_ties_go_to_the_earlier_model(spark):
    facts = facts_df(spark, {"Z": [0.0] * 50})
    sel = jobs.run_demand(facts, SMALL).selection.first()
    assert sel.SelectedModel == "naive_last" and sel.Validation_WAPE == 0.0
    assert sel.RunnerUp == "rolling_mean_7d"


def test_bands(spark):
    refit = spark.createDataFrame(
        [("A", START, "naive_last", 10.0, 1.0), ("A", START + dt.timedelta(days=1), "naive_last", 0.0, 2.0)],
        "SkuId string, Date date, SelectedModel string, ForecastQty double, Actual double",
    )
    rows = dm.forecast_bands(refit).collect()
    assert rows[0].CI_Lower == pytest.approx(8.0) and rows[0].CI_Upper == pytest.approx(12.0)
    assert rows[1].CI_Lower == 0.0
    for r in rows:
        assert r.CI_Lower <= r.ForecastQty <= r.CI_Upper


def test_lag_features(spark):
    facts = facts_df(spark, {"A": range(50)})
    lags = sorted(dm.lag_features(dm.positioned_history(facts, SMALL), SMALL).collect(), key=lambda r: r.Date)
    assert len(lags) == 40 - 7
    first = lags[0]
    assert (first.y, first.Lag1, first.Lag7) == (7.0, 6.0, 0.0)
    assert {r.Split for r in lags} == {"train", "validation"}


def test_metrics_ranges_and_counts(spark):
    facts = facts_df(spark, {"A": range(60)})
    m = jobs.run_demand(facts, SMALL).metrics.first()
    assert m.Test_Observation_Count == 10
    assert m.Train_Start == START and m.Test_End == START + dt.timedelta(days=59)
    assert m.Val_Start == START + dt.timedelta(days=40)


def test_result_does_not_depend_on_partitioning(spark):
    facts = facts_df(spark, {f"S{i}": [float((i * 7 + d) % 11) for d in range(60)] for i in range(6)})
    a = sorted(map(tuple, jobs.run_demand(facts, SMALL).forecast.collect()))
    b = sorted(map(tuple, jobs.run_demand(facts.repartition(5), SMALL).forecast.collect()))
    assert a == b


def test_four_model_job_runs_the_forest(spark):
    series = {f"S{i}": [float((d * (i + 1)) % 13 + (d % 7) * 2) for d in range(80)] for i in range(3)}
    facts = facts_df(spark, series)
    cfg = ForecastConfig(validation_rows=10, test_rows=10, min_train_rows=30, models=FOUR_MODELS.models)
    result = jobs.run_demand(facts, cfg)
    models = {r.Model for r in result.errors.collect()}
    assert models == {"naive_last", "rolling_mean_7d", "seasonal_naive_7d", "random_forest"}
    assert result.forecast.count() == 30
    assert all(r.ForecastQty >= 0 for r in result.forecast.collect())


def test_model_accuracy_counts_wins_and_near_misses(spark):
    errs = spark.createDataFrame(
        [
            ("A", "naive_last", 10.0), ("A", "rolling_mean_7d", 10.5), ("A", "seasonal_naive_7d", 20.0),
            ("B", "naive_last", 5.0), ("B", "rolling_mean_7d", 3.0), ("B", "seasonal_naive_7d", 4.0),
            ("C", "naive_last", 0.0), ("C", "rolling_mean_7d", 0.0), ("C", "seasonal_naive_7d", 0.0),
        ],
        "SkuId string, Model string, WAPE double",
    )
    sel = dm.select_model(errs.withColumns({"MAE": F.lit(0.0), "RMSE": F.lit(0.0), "sMAPE": F.lit(0.0)}))
    got = {r.Model: (r.SKUs, r.Wins, r.Near_Winner_SKUs, r.Mean_Validation_WAPE) for r in dm.model_accuracy(errs, sel).collect()}
    # C ties at 0 everywhere: naive wins by model order and the others are near.
    # On B naive is 2 points behind the winner, seasonal exactly 1 (still near).
    assert got["naive_last"] == (3, 2, 2, 5.0)
    assert got["rolling_mean_7d"] == (3, 1, 3, pytest.approx(13.5 / 3))
    assert got["seasonal_naive_7d"] == (3, 0, 2, 8.0)


def test_test_values_never_reach_the_forest_or_the_choice(spark):
    cfg = ForecastConfig(validation_rows=10, test_rows=10, min_train_rows=30, models=FOUR_MODELS.models)
    base = {f"S{i}": [float((d * (i + 1)) % 13 + (d % 7) * 2) for d in range(70)] for i in range(3)}
    outcomes = []
    for scale in (1.0, 50.0):
        # Only the last 10 rows (the test period) differ between the two runs.
        series = {k: v[:60] + [x * scale for x in v[60:]] for k, v in base.items()}
        result = jobs.run_demand(facts_df(spark, series), cfg)
        # Sums may differ in the last bit with the summation order, so compare at 9 dp.
        choice = sorted((r.SkuId, r.SelectedModel, round(r.Validation_WAPE, 9)) for r in result.selection.collect())
        forecast = sorted((r.SkuId, str(r.Date), round(r.ForecastQty, 9)) for r in result.forecast.collect())
        outcomes.append((choice, forecast))
    assert outcomes[0] == outcomes[1]


def test_forest_forecasts_do_not_depend_on_partitioning(spark):
    cfg = ForecastConfig(validation_rows=10, test_rows=10, min_train_rows=30, models=FOUR_MODELS.models)
    series = {f"S{i}": [float((d * (i + 3)) % 17 + (d % 7)) for d in range(75)] for i in range(4)}
    facts = facts_df(spark, series)

    def forest(df):
        positioned = dm.positioned_history(df, cfg)
        rows = forest_forecasts(positioned, cfg, dm.VALIDATION).collect()
        return sorted((r.SkuId, str(r.Date), r.ForecastQty) for r in rows)

    assert forest(facts.repartition(7)) == forest(facts.coalesce(1))


def test_model_accuracy_matches_a_python_count(spark):
    import random

    rnd = random.Random(5)
    order = ["naive_last", "rolling_mean_7d", "seasonal_naive_7d"]
    rows = []
    for k in range(40):
        # Values on a coarse grid, so ties and exact 1-point gaps occur.
        rows += [(f"S{k}", m, rnd.randint(0, 12) * 0.5) for m in order]
    errs = spark.createDataFrame(rows, "SkuId string, Model string, WAPE double")
    sel = dm.select_model(errs.withColumns({"MAE": F.lit(0.0), "RMSE": F.lit(0.0), "sMAPE": F.lit(0.0)}))
    got = {r.Model: (r.SKUs, r.Wins, r.Near_Winner_SKUs) for r in dm.model_accuracy(errs, sel).collect()}
    by_sku = {}
    for sku, m, w in rows:
        by_sku.setdefault(sku, {})[m] = w
    want = {m: [0, 0, 0] for m in order}
    for scores in by_sku.values():
        winner = min(order, key=lambda m: (scores[m], order.index(m)))
        for m in order:
            want[m][0] += 1
            want[m][1] += m == winner
            want[m][2] += scores[m] - scores[winner] <= 1.0
    assert got == {m: tuple(v) for m, v in want.items()}
