"""Written test plans, run definitions, repaired curves and system rankings on made-up runs."""

from __future__ import annotations

import datetime as dt

import pytest

from loadcurve.operators.compare import check_curves, rank_systems
from loadcurve.schemas import PLAN_LINES
from loadcurve.sources.testplans import read_test_plan

AT = dt.datetime(2024, 3, 1)
CURVE = "system string, dedup_ratio int, compression_ratio int, scenario_name string"
RUN = f"run_id long, {CURVE}, target_iops long, is_max boolean, run_ts timestamp_ntz, iops double, throughput double, resp_time double"


def run(i, system, scenario, target, iops, latency=1.0, profile=(1, 1), day=0):
    return (i, system, *profile, scenario, target, target is None, AT + dt.timedelta(days=day or i), iops, 1.0, latency)


def test_systems_are_ranked_where_two_or_more_measured(spark):
    def points(system, scenario, *pairs):
        return [(system, 1, 1, scenario, None, i, float(x), y) for i, (x, y) in enumerate(pairs)]
    rows = [*points("a", "s", (100, 0.5), (300, 2.5)), *points("b", "s", (100, 0.5), (200, 1.5)),
            *points("c", "s", (900, 0.2)), *points("d", "s", (50, None)), *points("a", "alone", (10, 1.0), (20, 3.0))]
    got = rank_systems(spark.createDataFrame(rows, f"{CURVE}, line_no int, target_iops long, iops double, resp_time double")).collect()
    assert {r.scenario_name for r in got} == {"s"} and {r.systems for r in got} == {4} and len(got) == 16
    by = {(r.system, r.threshold_ms): (r.cutoff_iops, r.load_rank, r.always_below) for r in got}
    assert by["a", 1.0] == (150.0, 1, False) and by["b", 1.0] == (150.0, 1, False)
    assert by["a", 2.0] == (250.0, 1, False) and by["b", 2.0] == (None, None, True)
    assert by["c", 1.0] == (None, None, True) and by["d", 4.0] == (None, None, False)


def test_equal_loads_follow_their_line(spark):
    rows = [("a", 1, 1, "s", n, 5, 100.0, y) for n, y in ((3, 0.5), (2, 5.0), (4, 0.5))] + [("b", 1, 1, "s", 1, 1, 1.0, 1.0)]
    rows += [("a", 1, 1, "s", 5, 9, 200.0, 1.5)]
    got = rank_systems(spark.createDataFrame(rows, f"{CURVE}, line_no int, target_iops long, iops double, resp_time double"), [1.0])
    # In order of lines: 5 ms, 0.5, 0.5 at load 100, then 1.5 ms at 200.
    assert got.where("system = 'a'").first().cutoff_iops == 100.0


@pytest.fixture(scope="module")
def archive(spark):
    runs = [run(1, "x", "kept", 10, 9.9), run(2, "x", "retested", 10, 9.9, day=1), run(3, "x", "retested", 10, 8.8, day=5),
            run(4, "x", "unfinished", 20, 1.0), run(5, "x", "unfinished", 10, 2.0, None), run(6, "x", "unfinished", None, 99.0),
            run(7, "x", "failed", 10, None)]
    found = [("x", 1, 1, s, 10, AT + dt.timedelta(days=d), v, 1.0, 1.0)
             for s, d, v in (("kept", 1, 9.9 * (1 + 1e-12)), ("retested", 1, 9.9), ("failed", 7, 5.0))]
    columns = "target_iops long, run_ts timestamp_ntz, iops double, throughput double, resp_time double"
    return spark.createDataFrame(runs, RUN), spark.createDataFrame(found, f"{CURVE}, {columns}")


def plan_rows(spark, *lines):
    text = ["dedup_ratio,compression_ratio,scenario,iops", *lines]
    return read_test_plan(spark.createDataFrame([("x/plans/p.csv", i, t) for i, t in enumerate(text, 1)], PLAN_LINES))
