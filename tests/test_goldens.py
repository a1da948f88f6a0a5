"""Golden cases for curve cleaning, cutoffs, rounding, sweep rules and telemetry means.

Every input here is made up for the test.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from loadcurve.functions import round_load
from loadcurve.operators import curves as C
from loadcurve.operators import sweeps as S
from loadcurve.operators import telemetry as TM
from loadcurve.operators.campaigns import campaign_sessions
from loadcurve.operators.curves import crossing
from loadcurve.operators.fitting import review_curves, rising_latency
from loadcurve.sources import telemetry as ST

T0 = dt.datetime(2024, 1, 1, 12, 0, 0)
RUN_SCHEMA = ("system string, dedup_ratio int, compression_ratio int, scenario_name string, "
              "run_id bigint, run_ts timestamp_ntz, is_max boolean, target_iops bigint, "
              "iops double, throughput double, resp_time double")


def runs_df(spark, rows, scenario="rand-bs4k-read100", system="sysA"):
    """rows: (minute, target or None for max, iops, resp_time)."""
    data = [(system, 1, 1, scenario, i + 1, T0 + dt.timedelta(minutes=m), t is None, t,
             None if io is None else float(io), None, None if rt is None else float(rt))
            for i, (m, t, io, rt) in enumerate(rows)]
    return spark.createDataFrame(data, RUN_SCHEMA)


def curve(spark, points):
    """A clean curve from (iops, resp_time) pairs; targets are the point order."""
    return runs_df(spark, [(i, (i + 1) * 1000, x, y) for i, (x, y) in enumerate(points)])


def cutoffs(spark, points, thresholds):
    out = C.latency_cutoffs(curve(spark, points), thresholds).orderBy("threshold_ms").collect()
    return [r.cutoff_iops for r in out]


RISING = [(10000, 0.5), (20000, 0.8), (30000, 1.6), (40000, 3.0), (45000, 3.5)]


def test_cutoff_goldens(spark):
    got = cutoffs(spark, RISING, [1, 2, 3, 4])
    assert got[0] == pytest.approx(22500)
    assert got[1] == pytest.approx(32857.142857)
    assert got[2] == pytest.approx(40000)
    assert got[3] is None
    slow = cutoffs(spark, [(100, 2.5), (1000, 0.5), (5000, 1.5)], [1, 2, 3])
    assert slow[0] == pytest.approx(775) and slow[1] == pytest.approx(325) and slow[2] is None
    assert cutoffs(spark, [(100, 5), (200, 6)], [1]) == [None]
    assert cutoffs(spark, [(100, 1), (200, 1)], [1]) == [None]
    assert cutoffs(spark, [(100, 0.5), (100, 1.5)], [1]) == [100]
    assert cutoffs(spark, [(100, 1)], [1]) == [None]


def test_two_series_meet_at_their_crossing(spark):
    # (0, 0)-(1, 1) against (0, 1)-(1, 0): the difference goes from -1 to 1.
    x = spark.range(1).select(crossing(F.lit(0.0), F.lit(-1.0), F.lit(1.0), F.lit(1.0), 0.0)
                              .alias("x")).first().x
    assert x == pytest.approx(0.5)


def test_cleaning_order(spark):
    runs = runs_df(spark, [(1, None, 52340, 9.0), (2, 10000, 9990, 0.5), (3, 10000, 9995, 0.6),
                           (4, 10000, None, None), (5, 20000, 19990, 0.9), (6, 20000, 0, 0.0)])
    kept = {(r.target_iops, r.iops) for r in C.clean_curves(runs).collect()}
    assert kept == {(10000, 9995.0), (20000, 0.0)}
    failed = {r.run_id: r.reason for r in C.failed_runs(runs).collect()}
    assert failed == {4: "no_result", 6: "no_load"}
    again = C.clean_curves(C.clean_curves(runs))
    assert {(r.target_iops, r.iops) for r in again.collect()} == kept


def test_round_load_goldens(spark):
    values = [5.5, 125, 135, 1250, 99499, 99500, 100500, 101500, 123456, 1234567]
    expected = [5, 120, 140, 1200, 99000, 100000, 100000, 102000, 123000, 1230000]
    df = spark.createDataFrame([(float(v),) for v in values], "x double")
    assert [r.r for r in df.select(round_load("x").alias("r")).collect()] == expected


def test_round_load_uses_the_exact_double(spark):
    # 0.95 is stored just below 0.95, so rounding to one decimal gives 0.9, then 0.
    df = spark.createDataFrame([(0.95,), (9.96,), (48500.0,), (None,)], "x double")
    assert [r.r for r in df.select(round_load("x").alias("r")).collect()] == [0, 10, 48000, None]


def probe_runs(spark, peak, rest):
    return runs_df(spark, [(0, None, peak, 9.0)] + [(i + 1, t, io, rt)
                                                    for i, (t, io, rt) in enumerate(rest)])


def test_incremental_ladder(spark):
    runs = probe_runs(spark, 52340, [])
    loads = S.incremental_targets(runs).orderBy("target_iops").collect()
    assert [r.target_iops for r in loads] == list(range(10000, 70001, 10000))


def test_saturation_targets(spark):
    runs = probe_runs(spark, 250000, [])
    got = S.saturation_targets(runs).orderBy("step").collect()
    assert [r.target_iops for r in got] == [250000, 262000]
    assert S.saturation_targets(runs, extra_pct=0).count() == 1


def test_halving_chain(spark):
    chain = spark.range(1).select(S.halving_chain(F.lit(250000), 100, links=7).alias("c")).first().c
    assert chain == [250000, 125000, 62000, 31000, 16000, 8000, 4000, 2000]


def test_floor_search_stops_at_the_plateau(spark):
    runs = probe_runs(spark, 250000, [(250000, 249000, 8.0), (125000, 124000, 2.0),
                                      (62000, 61900, 1.0), (31000, 30900, 0.97)])
    row = S.latency_floor_search(runs).first()
    assert (row.status, row.target_iops, row.chain_points) == ("plateau", 31000, 3)


def test_floor_search_names_the_next_halving(spark):
    runs = probe_runs(spark, 250000, [(250000, 249000, 8.0), (125000, 124000, 2.0)])
    row = S.latency_floor_search(runs).first()
    assert (row.status, row.target_iops) == ("next", 62000)


def test_floor_search_without_measured_peak_gives_no_row(spark):
    runs = probe_runs(spark, 250000, [(125000, 124000, 2.0)])
    assert S.latency_floor_search(runs).count() == 0


def test_floor_search_ends_where_the_chain_repeats(spark):
    runs = probe_runs(spark, 250000, [(250000, 249000, 8.0), (125000, 124000, 2.0), (62000, 61900, 1.0)])
    row = S.latency_floor_search(runs, min_iops=62000).first()
    assert (row.status, row.target_iops, row.chain_points) == ("floor", 62000, 3)


def test_floor_search_stops_when_the_curve_has_enough_points(spark):
    runs = probe_runs(spark, 250000, [(250000, 249000, 8.0), (125000, 124000, 2.0)])
    row = S.latency_floor_search(runs, min_count=2).first()
    assert (row.status, row.target_iops, row.chain_points) == ("count_reached", 62000, 1)


def rising_runs(spark):
    return runs_df(spark, [(i, int(x), x, y) for i, (x, y) in enumerate(RISING)])


def test_bisect_latency_gap(spark):
    row = S.bisect_latency_gap(rising_runs(spark)).first()
    assert row.midpoint_iops == 35000 and row.proposed and row.point_count == 5


def test_bisect_load_gap(spark):
    row = S.bisect_load_gap(rising_runs(spark)).first()
    assert row.midpoint_iops == 15000 and row.proposed


def test_node_means_skip_idle_samples(spark):
    line = " {cpu}% 0 0 0 {io} 0 0 0 0 0 0 >60 90% 1% T f 5%" + " 0" * 13
    rows = [(1, "x-01_sysstat-x.log", i + 1, line.format(cpu=c, io=io))
            for i, (io, c) in enumerate([(0, 5), (1000, 40), (3000, 60)])]
    rows.append((1, "x-01_sysstat-x.log", 2, line.format(cpu=40, io=1000)))  # delivered twice
    lines = spark.createDataFrame(rows, "run_id bigint, file_name string, line_no int, line string")
    means = {r.metric: r.mean_value for r in TM.node_averages(ST.parse_node_samples(lines)).collect()}
    assert means["storage_iops"] == pytest.approx(2000) and means["CPU"] == pytest.approx(50)


def test_qos_means_keep_rows_with_a_missing_gate(spark):
    rest = " 0ms" * 11
    rows = [(1, i + 1, f"-total- {a} {b}{rest}")
            for i, (a, b) in enumerate([("0ms", "9ms"), ("500.00us", "1ms"), ("1.50ms", "2ms"),
                                        ("2.0s", "6ms")])]
    lines = spark.createDataFrame(rows, "run_id bigint, line_no int, line string")
    means = {r.metric: r.mean_ms for r in TM.qos_averages(ST.parse_qos_samples(lines)).collect()}
    assert means["storage_latency"] == pytest.approx(1.0)
    assert means["network_latency"] == pytest.approx(3.0)


def status_of(spark, rows):
    row = S.sweep_status(runs_df(spark, rows)).first()
    return row.phase, row.next_target_iops, row.no_peak, row.low_range_unexplored, row.budget_exhausted


def test_sweep_status_follows_the_sweep_order(spark):
    assert status_of(spark, [(1, 10000, 9990, 0.5)])[:2] == ("probe", None)
    assert status_of(spark, [(1, None, 0, None)])[:3] == ("no_peak", None, True)
    assert status_of(spark, [(1, None, 250000, 9.0)])[:2] == ("saturation", 250000)
    assert status_of(spark, [(1, None, 250000, 9.0), (2, 250000, 249000, 8.0)])[:2] == \
        ("saturation", 262000)
    after_saturation = [(1, None, 250000, 9.0), (2, 250000, 249000, 8.0), (3, 262000, 250500, 9.0)]
    assert status_of(spark, after_saturation)[:2] == ("floor", 125000)


def test_sweep_status_bisects_after_the_plateau(spark):
    measured = [(1, None, 250000, 9.0), (2, 250000, 249000, 8.0)]
    # The largest latency jump lies between the two lower loads.
    assert status_of(spark, measured + [(3, 262000, 250500, 7.9), (4, 125000, 124000, 7.7)])[:2] == \
        ("latency_gap", 186000)
    # The largest jump lies at the top, where its middle rounds to a load already tried.
    assert status_of(spark, measured + [(3, 262000, 250500, 9.0), (4, 125000, 124000, 7.9)])[:2] == \
        ("load_gap", 186000)


def test_a_plateau_found_by_the_tenth_point_leaves_the_low_range_unexplored(spark):
    # Max probe, peak, the load beyond it, then halvings whose latency falls until the last.
    rows = [(1, None, 250000, 9.0), (2, 250000, 249000, 8.0), (3, 262000, 250500, 9.0)]
    halvings = [125000, 62000, 31000, 16000, 8000, 4000, 2000]
    latency = [4.0, 3.0, 2.0, 1.0, 0.5, 0.25, 0.25]
    rows += [(4 + i, t, t - 10, latency[i]) for i, t in enumerate(halvings)]
    chain = S.latency_floor_search(runs_df(spark, rows)).first()
    assert (chain.status, chain.target_iops, chain.chain_points) == ("plateau", 2000, 7), chain
    assert status_of(spark, rows)[3]
    # One halving fewer: the plateau is the ninth point.
    assert not status_of(spark, rows[:8] + [(9, 4000, 3990, 0.5)])[3]


def test_sweep_changes_compare_with_the_latest_earlier_sweep(spark):
    rows = [(1, 1000, 1000.0, 0.5), (2, 1000, 800.0, 0.5), (3, 1000, 500.0, 0.5), (4, 2000, 2000.0, 1.5)]
    runs = runs_df(spark, rows).withColumn("generation", F.when(F.col("run_id") == 2, 2).when(F.col("run_id") == 3, 1).otherwise(0))
    got = {r.measure: (r.previous_generation, r.previous_iops, r.current_iops, r.change_pct) for r in C.sweep_changes(runs).collect()}
    assert got["max_iops"] == (2, 800.0, 2000.0, 150.0) and got["1ms_cutoff"] == (2, None, 1500.0, None)
    assert len(got) == 5


def test_sweep_status_flags_the_budget(spark):
    # Twenty measured loads with small latency steps: the gap rules stop, the budget is spent.
    rows = [(1, None, 200000, 9.0), (2, 200000, 199000, 1.0), (3, 210000, 200100, 1.01)]
    rows += [(4 + i, 100000 + 5000 * i, 100000 + 5000 * i - 10, 0.5 + 0.001 * i) for i in range(18)]
    phase, _, no_peak, low, exhausted = status_of(spark, rows)
    assert phase == "done" and not no_peak and exhausted and low


def test_the_max_probe_counts_as_a_test(spark):
    # Ten tests with the probe, latency falling all the way: the walk ends there.
    rows = [(1, None, 250000, 9.0), (2, 250000, 249000, 8.0), (3, 262000, 250500, 9.0)]
    rows += [(4 + i, t, t - 10, 4.0 / 2 ** i) for i, t in enumerate([125000, 62000, 31000, 16000, 8000, 4000, 2000])]
    assert status_of(spark, rows[:-1])[0] == "floor" and not status_of(spark, rows[:-1])[3]
    assert status_of(spark, rows)[0] != "floor" and status_of(spark, rows)[3]
    # Twenty tests with the probe spend the budget, nineteen don't.
    rows = [(1, None, 200000, 9.0), (2, 200000, 199000, 1.0), (3, 210000, 200100, 1.01)]
    rows += [(4 + i, 100000 + 5000 * i, 100000 + 5000 * i - 10, 0.5 + 0.001 * i) for i in range(17)]
    assert status_of(spark, rows)[4] and not status_of(spark, rows[:-1])[4]


def knee(spark, points):
    r = C.curve_knees(curve(spark, points)).first()
    return r.knee_iops, r.knee_ms, r.max_iops, r.headroom_pct


def test_knees_lie_furthest_below_the_line(spark):
    assert knee(spark, [(0, 0), (60, 0.5), (80, 1), (100, 10)]) == (80, 1, 100, 20)
    assert knee(spark, [(0, 1), (10, 0.9), (20, 0.9), (30, 1)]) == (10, 0.9, 30, pytest.approx(200 / 3))
    assert knee(spark, [(100, 1), (100, 5)]) == knee(spark, [(100, 1)]) == (None, None, 100, None)
    assert knee(spark, [(1, 1), (2, 2), (3, 3)])[:2] == (None, None)
    assert knee(spark, [(0, 0), (50, 1), (50, 3), (100, 10)])[:2] == (50, 2)
    assert C.curve_knees(curve(spark, [(1, None)])).count() == 0


def test_expected_latency_is_the_best_series_that_never_falls():
    pick = np.random.default_rng(3)
    for n in range(1, 12):
        loads, latency = pick.integers(0, 6, n).astype(float), pick.integers(0, 5, n).astype(float)
        mean = lambda a, b: latency[(loads >= a) & (loads <= b)].mean()
        best = [max(min(mean(a, b) for b in loads if b >= x) for a in loads if a <= x) for x in loads]
        assert rising_latency(loads, latency) == pytest.approx(best)


def test_points_off_their_curve_are_measured_again(spark):
    got = {r.target_iops: (r.expected_ms, r.retest) for r in review_curves(
        runs_df(spark, [(1, 0, 10, 9.0), (2, 100, 100, 1.0), (3, 200, 200, 2.0), (4, 300, 300, None)])).collect()}
    assert got == {0: (4.0, False), 100: (4.0, True), 200: (4.0, True)}
    exact = runs_df(spark, [(1, 100, 100, 1.05), (2, 200, 200, 0.95)])  # 5 percent off is still within bounds
    assert not any(r.retest for r in review_curves(exact).collect())


def sessions(spark, starts):
    """Sessions of one system whose runs start at these seconds."""
    df = spark.createDataFrame([("s", T0 + dt.timedelta(seconds=s)) for s in starts], "system string, run_ts timestamp_ntz")
    return [((r.started_at - T0).total_seconds(), (r.ended_at - T0).total_seconds(), r.runs, r.busy_seconds, r.idle_seconds)
            for r in campaign_sessions(df).orderBy("session_no").collect()]


def test_sessions_end_after_an_idle_hour(spark):
    starts = [0, 0, 100, 490, 490 + 390 + 3600, 490 + 2 * (390 + 3600) + 1]
    expected = [(0, 4870, 5, 490 + 390 + 390, 3600), (8471, 8861, 1, 390, 0)]
    assert sessions(spark, starts) == expected
    long = sessions(spark, range(0, 390 * 1000, 390))
    assert long == [(0, 390_000, 1000, 390_000, 0)]
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Europe/Berlin")  # a change of clocks costs no time
    try:
        spring = dt.datetime(2024, 3, 31, 1, 30)
        df = spark.createDataFrame([("s", spring), ("s", spring + dt.timedelta(hours=2))], "system string, run_ts timestamp_ntz")
        assert [r.runs for r in campaign_sessions(df).collect()] == [1, 1]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_drivers_need_values_that_vary(spark):
    rows = [(1, "a", 1.0), (1, "flat", 5.0), (1, "none", None), (2, "a", 3.0), (2, "flat", 5.0), (3, "a", None), (9, "a", 7.0)]
    points = runs_df(spark, [(1, 1, 1, 1.0), (2, 2, 2, 2.0), (3, 3, 3, 9.0)])
    got = {r.metric: (r.points, r.correlation) for r in
           TM.latency_drivers(points, spark.createDataFrame(rows, "run_id long, metric string, value double")).collect()}
    assert got == {"a": (2, pytest.approx(1.0)), "flat": (2, None), "none": (0, None)}


def test_running_totals_cross_bucket_edges(spark):
    from loadcurve.operators.ordering import total_within
    df = spark.createDataFrame([("g", o, o) for o in (1, 2, 5, 9, 30)] + [("h", 7, 1)], "g string, o int, v int")
    got = total_within(df, ["g"], "o", "v", "t", width=4).orderBy("g", "o").collect()
    assert [r.t for r in got] == [1, 3, 8, 17, 47, 1]


def test_positions_and_previous_rows_cross_bucket_edges(spark):
    from loadcurve.operators.ordering import number_within, previous_within
    # Made-up rows: one group spread over several tiny buckets, with gaps in the order values.
    orders = [1, 2, 5, 9, 10, 11, 30, 31]
    df = spark.createDataFrame([("g", o, o * 10) for o in orders] + [("h", 7, 1)],
                               "g string, o int, v int")
    got = number_within(df, ["g"], "o", "pos", width=4).orderBy("g", "o").collect()
    assert [r.pos for r in got] == list(range(1, len(orders) + 1)) + [1]
    prev = previous_within(df, ["g"], "o", ["v"], "p", width=4).orderBy("g", "o").collect()
    assert [None if r.p is None else r.p.v for r in prev] == [None] + [o * 10 for o in orders[:-1]] + [None]


def test_chart_guides_fall_back_to_the_peak_load(spark, tmp_path):
    import pyarrow as pa
    import pyarrow.parquet as pq

    from loadcurve.plans.reports import chart_series
    # Made-up landings: one curve whose only run has an unparsable latency field.
    line = "12:00:00.000 avg_31-330 5000.0 19.5 4096 100.00 - 0.5 0.0 1.0 0.0 0.1 1.0 1.0 1.0"
    table = pa.table({
        "run_id": pa.array([1], pa.int64()), "system": ["s1"],
        "run_path": ["dedup1_comp1/rand-bs4k-read100/rand-bs4k-read100-iops5000_20240101-120000"],
        "totals_line": [line], "landed_at": pa.array([T0], pa.timestamp("us"))})
    pq.write_table(table, str(tmp_path / "run_logs.parquet"))
    rows = chart_series(spark, str(tmp_path)).collect()
    guides = sorted((r.seq, r.iops) for r in rows if r.series == "guide")
    assert guides == [(1, 5000.0), (2, 5000.0), (3, 5000.0), (4, 5000.0)]
    assert not [r for r in rows if r.series == "cutoff"]


def test_series_crossings_meet_where_the_lines_cross(spark):
    # Made-up series: (0, 0)-(1, 1) against (0, 1)-(1, 0).
    df = spark.createDataFrame([("a", 0.0, 0.0, 1.0), ("a", 1.0, 1.0, 0.0)],
                               "k string, x double, y1 double, y2 double")
    row = C.series_crossings(df, ["k"], "x", "y1", "y2").first()
    assert (row.x, row.y) == (pytest.approx(0.5), pytest.approx(0.5))


def test_current_generation_keeps_the_unsuffixed_sweep(spark):
    runs = runs_df(spark, [(1, 1000, 990, 0.5), (2, 1000, 995, 0.6)]).withColumn(
        "generation", F.when(F.col("run_id") == 1, 1).otherwise(0))
    assert [r.run_id for r in C.current_generation(runs, "rename").collect()] == [2]
    assert C.current_generation(runs, "merge").count() == 2
