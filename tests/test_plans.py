"""Plan checks: native expressions everywhere but the per-curve fit, rows never gathered
into one task, filters and column pruning reaching the Parquet scan."""

from __future__ import annotations

import pytest

from loadcurve.plans import curves, fitting, reports, sweeps, telemetry, testplans
from tests.helpers import data_root

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas",
                "PythonUDF")
FIT_JOBS = {"fit_polynomial", "fitted_curve", "poly_eval", "chart_series"}

JOBS = {
    **{n: getattr(curves, n) for n in (
        "run_records", "discover_runs", "parse_run_path", "parse_scenario", "format_run_path",
        "parse_totals", "round_load", "clean_curves", "merged_generations", "latency_cutoffs",
        "pivot_cutoffs", "curve_peaks", "peak_run", "scenario_summary", "order_curve",
        "adjacent_gaps", "curve_crossings", "report_order", "failed_runs", "retry_outcomes",
        "curve_knees", "campaign_sessions", "sweep_changes")},
    **{n: getattr(telemetry, n) for n in (
        "parse_node_samples", "parse_qos_samples", "node_averages", "qos_averages",
        "pivot_nodes", "active_samples", "parse_percent", "latency_to_ms", "telemetry_coverage",
        "qos_latency_quantiles", "peak_telemetry", "latency_drivers", "workload_pivot")},
    **{n: getattr(sweeps, n) for n in (
        "probe_peaks", "saturation_targets", "latency_floor_search", "bisect_latency_gap",
        "bisect_load_gap", "untried_candidates", "incremental_sweep_targets",
        "campaign_progress")},
    **{n: getattr(testplans, n) for n in ("read_test_plan", "profile_changes", "resume_test_plan")},
    **{n: getattr(fitting, n) for n in ("resample_curve", "fit_polynomial", "fitted_curve",
                                        "poly_eval")},
    **{n: getattr(reports, n) for n in (
        "read_curves", "import_archived_runs", "archived_report", "all_system_summaries",
        "common_scenarios", "cutoff_comparison_matrix", "comparison_report", "chart_series",
        "bad_line_report")},
}


def physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(JOBS))
def test_plan_shape(spark, name):
    plan = physical_plan(JOBS[name](spark, f"{data_root()}/sf0.001"))
    uses_python = any(node in plan for node in PYTHON_NODES)
    assert uses_python == (name in FIT_JOBS), name
    lines = plan.splitlines()
    for i, line in enumerate(lines):
        if "Exchange SinglePartition" in line:
            # Only global totals may meet in one task, and only as partial aggregates.
            assert "partial_" in lines[i + 1], (name, lines[i + 1])


@pytest.mark.parametrize("job, most", [
    (reports.cutoff_comparison_matrix, 8), (reports.comparison_report, 8), (reports.chart_series, 2), (curves.sweep_changes, 1)])
def test_tables_are_scanned_few_times(spark, job, most):
    assert physical_plan(job(spark, f"{data_root()}/sf0.001")).count("FileScan parquet") <= most


def test_scan_reads_only_the_columns_it_needs(spark):
    plan = physical_plan(telemetry.qos_averages(spark, f"{data_root()}/sf0.001"))
    assert "ReadSchema: struct<run_id:bigint,line_no:int,line:string>" in plan
    plan = physical_plan(curves.failed_runs(spark, f"{data_root()}/sf0.001"))
    assert "landed_at" in plan and "ReadSchema" in plan


def test_line_filter_is_pushed_to_the_scan(spark):
    plan = physical_plan(telemetry.parse_qos_samples(spark, f"{data_root()}/sf0.001"))
    assert "PushedFilters: [IsNotNull(line), StringContains(line,total-)]" in plan


def test_reading_node_lines_holds_none_in_memory(spark):
    plan = physical_plan(telemetry.parse_node_samples(spark, f"{data_root()}/sf0.001"))
    reading = plan.split("Exchange hashpartitioning", 1)[1]
    assert "FileScan parquet" in reading
    assert not any(node in reading for node in ("Aggregate", "Sort", "GroupLimit")), reading
