"""Properties: row order and partition count never change a result, cleaning is idempotent,
and a cutoff lies within its curve's load range."""

from __future__ import annotations

import os

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from loadcurve.operators import curves as C
from loadcurve.plans.curves import summarise
from loadcurve.session import read_table
from loadcurve.sources.runs import run_records
from tests.helpers import assert_same_rows, data_root


def landed(spark):
    """The small table copy with odd rows when present, else the smallest scale factor."""
    folder = f"{data_root()}/odd"
    if not os.path.isdir(folder):
        folder = f"{data_root()}/sf0.001"
    return read_table(spark, folder, "run_logs")


@settings(max_examples=4, deadline=None)
@given(seed=st.integers(0, 10 ** 6), parts=st.integers(1, 13))
def test_row_order_and_partitions_do_not_change_the_summary(spark_session_for_hypothesis,
                                                            seed, parts):
    spark = spark_session_for_hypothesis
    base = summarise(C.clean_curves(run_records(landed(spark)))).toPandas()
    shuffled = landed(spark).orderBy(F.rand(seed)).repartition(parts)
    assert_same_rows(summarise(C.clean_curves(run_records(shuffled))), base)


def test_cleaning_is_idempotent(spark):
    once = C.clean_curves(run_records(landed(spark)))
    assert_same_rows(C.clean_curves(once), once.toPandas())


def test_cutoffs_lie_within_the_curve_range(spark):
    points = C.clean_curves(run_records(landed(spark)))
    ranges = (points.where("resp_time IS NOT NULL").groupBy("system", "dedup_ratio",
                                                            "compression_ratio", "scenario_name")
              .agg(F.min("iops").alias("lo"), F.max("iops").alias("hi")))
    outside = (C.latency_cutoffs(points)
               .join(ranges, ["system", "dedup_ratio", "compression_ratio", "scenario_name"])
               .where("cutoff_iops < lo OR cutoff_iops > hi"))
    assert outside.count() == 0
    crossings = C.curve_crossings(points)
    smallest = crossings.groupBy("system", "dedup_ratio", "compression_ratio", "scenario_name",
                                 "threshold_ms").agg(F.min("crossing_iops").alias("cutoff_iops"))
    assert_same_rows(smallest, C.latency_cutoffs(points).where("cutoff_iops IS NOT NULL")
                     .toPandas())


def brute_force_cutoff(points, level):
    """Smallest crossing of `level` along points sorted by (iops, target), or None."""
    def sign(v):
        return (v > 0) - (v < 0)

    pts = sorted(points, key=lambda p: (p[0], p[2]))
    best = None
    for (x0, y0, _), (x1, y1, _) in zip(pts, pts[1:]):
        d0, d1 = y0 - level, y1 - level
        if sign(d0) != sign(d1):
            x = x0 + d0 * (x1 - x0) / (d0 - d1)
            best = x if best is None else min(best, x)
    return best


@settings(max_examples=6, deadline=None)
@given(curves=st.lists(st.lists(st.tuples(st.integers(1, 50), st.sampled_from(
    [0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 4.0, 6.0])), min_size=1, max_size=8), min_size=1, max_size=4))
def test_cutoffs_match_a_brute_force(spark_session_for_hypothesis, curves):
    # Made-up curves: loads in thousands, latencies on a coarse grid so that touching,
    # flat segments and equal loads all occur.
    spark = spark_session_for_hypothesis
    rows, expected = [], {}
    for c, pts in enumerate(curves):
        points = [(x * 1000.0, y, t) for t, (x, y) in enumerate(pts)]
        for x, y, t in points:
            rows.append(("s", 1, 1, f"rand-bs4k-read{c}", t, x, y))
        for level in (1.0, 2.0, 3.0, 4.0):
            expected[(f"rand-bs4k-read{c}", level)] = brute_force_cutoff(points, level)
    df = spark.createDataFrame(rows, "system string, dedup_ratio int, compression_ratio int, "
                                     "scenario_name string, target_iops bigint, iops double, "
                                     "resp_time double")
    got = {(r.scenario_name, r.threshold_ms): r.cutoff_iops
           for r in C.latency_cutoffs(df).collect()}
    assert got.keys() == expected.keys()
    for key, value in expected.items():
        assert (got[key] is None) == (value is None), key
        if value is not None:
            assert abs(got[key] - value) <= 1e-9 * max(1.0, abs(value)), key


def test_odd_number_tokens_are_null(spark):
    from loadcurve.functions import latency_to_ms, parse_percent, to_number
    # Made-up tokens, including forms a plain cast would accept.
    tokens = ["12.5", "-3", "+.5", "1e3", "NaN", "Infinity", "1.0d", "0x1p3", "", "1.2.3", "-"]
    df = spark.createDataFrame([(t,) for t in tokens], "t string")
    got = [r.v for r in df.select(to_number("t").alias("v")).collect()]
    assert got == [12.5, -3.0, 0.5, 1000.0, None, None, None, None, None, None, None]
    pct = spark.createDataFrame([("45%",), ("-",), ("45%%",)], "t string")
    assert [r.v for r in pct.select(parse_percent("t").alias("v")).collect()] == [45.0, None, None]
    ms = spark.createDataFrame([("250.00us",), ("1.25ms",), ("0ms",), ("1.50s",), ("-",)],
                               "t string")
    assert [r.v for r in ms.select(latency_to_ms("t").alias("v")).collect()] == \
        [0.25, 1.25, 0.0, None, None]
