import os

import pytest

from supplyplan.config import PlanConfig
from supplyplan.operators.quality import DuplicateKeyError
from supplyplan.plans import reports
from supplyplan.plans.run import dataset_plan_run, plan_rows_from_output, supply_plan_run
from supplyplan.sources.facts import resolve_facts
from supplyplan.sources.results import audit_results
from supplyplan.sources.tables import read_table


@pytest.fixture(scope="module")
def run_output(spark, data_dir, tmp_path_factory):
    root = f"{data_dir}/sf0.001"
    out = str(tmp_path_factory.mktemp("plan-run"))
    result = supply_plan_run(
        spark,
        read_table(spark, root, "sku_daily"),
        read_table(spark, root, "sku_plants"),
        read_table(spark, root, "network_edges"),
        read_table(spark, root, "scenarios"),
        out,
        PlanConfig(),
    )
    return result


def test_full_run_writes_every_table_and_a_valid_manifest(spark, run_output):
    audit = {r.Table: r for r in audit_results(spark, run_output.out_dir).collect()}
    assert "demand_intelligence_forecast_df" in audit and "financial_impact_financial_table_df" in audit
    assert all(r.Status == "ok" and r.Valid for r in audit.values())
    metrics = run_output.read(spark, "pipeline_metrics").collect()
    assert len(metrics) == 17
    assert [r.ValueText for r in metrics if r.Metric == "Scenario"] == ["base"]


def test_plan_rows_cover_every_sku_and_scenario(spark, run_output, data_dir):
    plan = plan_rows_from_output(spark, run_output)
    skus = run_output.read(spark, "demand_intelligence_metrics_df").count()
    scenarios = read_table(spark, f"{data_dir}/sf0.001", "scenarios").count()
    assert plan.count() == skus * scenarios
    base = [r for r in plan.collect() if r.Scenario == "base"]
    assert all(abs(r.Total_Contribution_Change) < 1e-6 for r in base)


def test_kpi_overview_reads_the_metrics(spark, run_output):
    kpi = reports.kpi_overview(run_output.read(spark, "pipeline_metrics")).first()
    assert kpi.Scenario == "base" and kpi.Contribution_Change_Pct == 0.0 and kpi.Revenue_Change_Pct == 0.0


def test_decision_trace_formats(spark, run_output):
    trace = run_output.read(spark, "orchestration_trace").collect()
    routes = [r for r in trace if r.agent == "Dispatch Optimization"]
    assert routes and all(" candidates. Cost: " in r.details for r in routes)
    cost = routes[0].details.split("Cost: ")[1].split(".")[0]
    assert cost.isdigit()
    assert any(r.action.startswith("Model Selection (") for r in trace)


def test_audit_flags_missing_and_empty_tables(spark, run_output, tmp_path):
    import shutil

    copy = str(tmp_path / "copy")
    shutil.copytree(run_output.out_dir, copy)
    tables = os.path.join(copy, os.path.relpath(run_output.tables_dir, run_output.out_dir))
    shutil.rmtree(os.path.join(tables, "financial_impact_financial_table_df"))
    schema = spark.read.parquet(os.path.join(tables, "pipeline_metrics")).schema
    shutil.rmtree(os.path.join(tables, "pipeline_metrics"))
    spark.createDataFrame([], schema).write.parquet(os.path.join(tables, "pipeline_metrics"))
    audit = {r.Table: r for r in audit_results(spark, copy).collect()}
    assert audit["financial_impact_financial_table_df"].Status == "missing"
    assert audit["financial_impact_financial_table_df"].Rows is None
    assert audit["pipeline_metrics"].Status == "empty"
    assert not any(r.Valid for r in audit.values())


def test_rerun_without_scenarios_leaves_no_financial_table(spark, data_dir, run_output, tmp_path):
    import shutil

    out = str(tmp_path / "set")
    shutil.copytree(run_output.out_dir, out)
    assert all(r.Valid for r in audit_results(spark, out).collect())
    facts = read_table(spark, f"{data_dir}/sf0.001", "sku_daily")
    rerun = supply_plan_run(spark, facts, None, None, None, out)
    audit = {r.Table: r for r in audit_results(spark, out).collect()}
    assert {t for t, r in audit.items() if r.Status != "ok"} == {"financial_impact_financial_table_df"}
    assert set(audit) == {*rerun.tables, "financial_impact_financial_table_df"}
    assert not any(r.Valid for r in audit.values())


def test_audit_without_manifest_is_invalid(spark, tmp_path):
    audit = audit_results(spark, str(tmp_path)).collect()
    assert {r.Status for r in audit} == {"missing"} and not any(r.Valid for r in audit)


def test_csv_result_set_is_complete_and_matches_parquet(spark, data_dir, run_output, tmp_path_factory):
    root = f"{data_dir}/sf0.001"
    out = str(tmp_path_factory.mktemp("plan-run-csv"))
    csv_run = supply_plan_run(
        spark,
        read_table(spark, root, "sku_daily"),
        read_table(spark, root, "sku_plants"),
        read_table(spark, root, "network_edges"),
        read_table(spark, root, "scenarios"),
        out,
        PlanConfig(),
        fmt="csv",
    )
    assert sorted(csv_run.tables) == sorted(run_output.tables)
    assert all(r.Valid for r in audit_results(spark, csv_run.out_dir).collect())

    def routes(run):
        rows = run.read(spark, "dispatch_optimization_path_df").collect()
        return sorted((r.Source, r.Destination, r.Selected_Route) for r in rows)

    assert routes(csv_run) == routes(run_output)


def test_long_dataset_is_merged_priced_and_planned_without_a_network(spark, data_dir, tmp_path):
    source, folder = read_table(spark, f"{data_dir}/sf0.001", "sku_daily"), str(tmp_path / "data")
    resolve_facts(source).drop("LoadedAt").write.option("header", True).csv(f"{folder}/facts.csv")
    run = dataset_plan_run(spark, folder, str(tmp_path / "plan"))
    plan = plan_rows_from_output(spark, run).collect()
    assert plan and {(r.Scenario, r.PlantId) for r in plan} == {("base", "UnknownPlant")}
    trace = run.read(spark, "orchestration_trace").where("action = 'Stage skipped'").collect()
    assert [r.agent for r in trace] == ["Dispatch Optimization"]
    assert "dispatch_optimization_path_df" not in run.tables
    assert all(r.Valid for r in audit_results(spark, run.out_dir).collect())


def test_repeated_fact_keys_stop_a_dataset_run_before_it_writes(spark, data_dir, tmp_path):
    facts = resolve_facts(read_table(spark, f"{data_dir}/sf0.001", "sku_daily")).drop("LoadedAt")
    facts.unionByName(facts.limit(1)).write.option("header", True).csv(f"{tmp_path}/data/facts.csv")
    with pytest.raises(DuplicateKeyError):
        dataset_plan_run(spark, f"{tmp_path}/data", f"{tmp_path}/plan")
    assert not os.path.exists(f"{tmp_path}/plan")
