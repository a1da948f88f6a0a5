"""Fits against an independent solution, approximate quantiles against exact ranks,
path round trips, written reports and idempotent ingest."""

from __future__ import annotations

import datetime as dt
import math
import os
import tempfile

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from loadcurve.functions import format_run_path, parse_run_path
from loadcurve.plans import curves as PC
from loadcurve.plans import fitting as PF
from loadcurve.plans import reports as PR
from loadcurve.plans import telemetry as PT
from loadcurve.schemas import CURVE_KEY
from tests.helpers import data_root


def _key(row) -> tuple:
    return tuple(row[k] for k in CURVE_KEY)


def test_fitted_values_match_an_independent_least_squares(spark):
    data_dir = f"{data_root()}/sf0.01"
    points = PC.clean_curves(spark, data_dir).where("resp_time IS NOT NULL").toPandas()
    fits = {_key(r): r for r in PF.fit_polynomial(spark, data_dir).collect()}
    assert fits
    for key, pts in points.groupby(CURVE_KEY):
        x, y = pts["iops"].to_numpy(float), pts["resp_time"].to_numpy(float)
        xs = np.unique(x)
        if len(xs) < 3:
            assert key not in fits
            continue
        fit = fits[key]
        lo, hi = xs[0], xs[-1]
        grid = lo + np.arange(100) * (hi - lo) / 99
        target = np.interp(grid, xs, [y[x == v].mean() for v in xs])
        errors = {}
        for degree in range(2, min(10, len(xs) - 1) + 1):
            poly = np.polynomial.Legendre.fit(x, y, degree, domain=[lo, hi])
            errors[degree] = float(np.sum((poly(grid) - target) ** 2))
        assert math.isclose(fit.fit_error, errors[fit.degree], rel_tol=1e-6, abs_tol=1e-9)
        assert fit.fit_error <= min(errors.values()) * (1 + 1e-6) + 1e-9
        mine = np.polyval(fit.coefficients, (2 * grid - lo - hi) / (hi - lo))
        theirs = np.polynomial.Legendre.fit(x, y, fit.degree, domain=[lo, hi])(grid)
        assert np.allclose(mine, theirs, rtol=1e-6, atol=1e-8)


def test_fitted_curve_and_residuals_use_the_fit(spark):
    data_dir = f"{data_root()}/sf0.01"
    fits = PF.fit_polynomial(spark, data_dir)
    accepted = fits.where("fit_error < 100").count()
    assert PF.fitted_curve(spark, data_dir).count() == 100 * accepted
    residuals = PF.poly_eval(spark, data_dir).toPandas()
    assert np.allclose(residuals["resp_time"] - residuals["fitted"], residuals["residual"])


def test_quantiles_lie_within_one_percent_of_the_exact_rank(spark):
    data_dir = f"{data_root()}/sf0.01"
    samples = PT.parse_qos_samples(spark, data_dir).where(
        "storage_latency IS NOT NULL AND storage_latency <> 0").toPandas()
    got = {r.run_id: r for r in PT.qos_latency_quantiles(spark, data_dir).collect()}
    assert set(got) == set(samples["run_id"])
    for run_id, group in samples.groupby("run_id"):
        values = np.sort(group["storage_latency"].to_numpy())
        n = len(values)
        row = got[run_id]
        assert row.samples == n and row.min_ms == values[0] and row.max_ms == values[-1]
        for q, value in ((0.5, row.p50_ms), (0.99, row.p99_ms)):
            exact = min(max(math.ceil(q * n), 1), n)
            ranks = np.nonzero(values == value)[0] + 1
            assert len(ranks) and np.min(np.abs(ranks - exact)) <= 0.01 * n + 1e-9


@settings(max_examples=40, deadline=None)
@given(d=st.integers(0, 999), c=st.integers(0, 999), pattern=st.sampled_from(["rand", "seq"]),
       bs=st.integers(1, 4096), rd=st.integers(0, 100),
       target=st.one_of(st.none(), st.integers(0, 10 ** 9)),
       ts=st.datetimes(min_value=dt.datetime(1970, 1, 1), max_value=dt.datetime(2999, 12, 31)))
def test_format_then_parse_gives_back_the_fields(spark_session_for_hypothesis, d, c, pattern,
                                                 bs, rd, target, ts):
    spark = spark_session_for_hypothesis
    ts = ts.replace(microsecond=0)
    scenario = f"{pattern}-bs{bs}k-read{rd}"
    row = (d, c, scenario, target, target is None, ts)
    df = spark.createDataFrame([row], "d int, c int, s string, t bigint, m boolean, ts timestamp_ntz")
    out = df.select(parse_run_path(format_run_path("d", "c", "s", "t", "m", "ts")).alias("p")).first().p
    assert out.valid
    assert (out.dedup_ratio, out.compression_ratio, out.scenario_name, out.target_iops,
            out.is_max, out.run_ts) == row


def test_formatted_path_equals_the_landed_path(spark):
    data_dir = f"{data_root()}/sf0.01"
    joined = (PC.format_run_path(spark, data_dir)
              .join(PC.discover_runs(spark, data_dir).where("status = 'current'"), "run_id"))
    assert joined.where(F.col("formatted_path") != F.col("run_path")).count() == 0


def test_formatted_path_ignores_the_session_time_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    path = "dedup1_comp3/rand-bs4k-read100/rand-bs4k-read100-iops5000_20240310-023000"
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")  # skips this hour of that day
        p = spark.createDataFrame([(path,)], "p string").select(parse_run_path("p").alias("r")).select("r.*")
        made = p.select(format_run_path("dedup_ratio", "compression_ratio", "scenario_name", "target_iops",
                                        "is_max", "run_ts")).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert made == path


def landings(folder, rows):
    """Write made-up landings of (run_id, system, profile, iops, latency, day) as a data folder."""
    line = "12:00:00.000 avg_31-330 {} 19.5 4096 100.00 {} 0.5 0.0 1.0 0.0 0.1 1.0 1.0 1.0"
    run = "{}/rand-bs4k-read100/rand-bs4k-read100-iops5000_20240101-1200{:02d}"
    tables = {
        "run_logs": pa.table({
            "run_id": pa.array([r[0] for r in rows], pa.int64()), "system": [r[1] for r in rows],
            "run_path": [run.format(r[2], r[0]) for r in rows], "totals_line": [line.format(r[3], r[4]) for r in rows],
            "landed_at": pa.array([dt.datetime(2024, 1, r[5]) for r in rows], pa.timestamp("us"))}),
        "node_lines": pa.table({"run_id": pa.array([], pa.int64()), "file_name": pa.array([], pa.string()),
                                "line_no": pa.array([], pa.int32()), "line": pa.array([], pa.string())}),
        "qos_lines": pa.table({"run_id": pa.array([], pa.int64()), "line_no": pa.array([], pa.int32()),
                               "line": pa.array([], pa.string())}),
        "result_files": pa.table({"file_path": pa.array([], pa.string()), "line_no": pa.array([], pa.int32()),
                                  "line": pa.array([], pa.string())})}
    folder.mkdir()
    for name, table in tables.items():
        pq.write_table(table, str(folder / f"{name}.parquet"))
    return str(folder)


def test_comparison_keeps_systems_without_a_latency(spark, tmp_path):
    data_dir = landings(tmp_path / "c", [(1, "a", "dedup1_comp1", 5000.0, 0.5, 1), (2, "b", "dedup1_comp1", 5000.0, "-", 1)])
    row = PR.cutoff_comparison_matrix(spark, data_dir, ["a", "b"]).where("threshold_ms = 1").first()
    assert row.cutoffs == {"a": None, "b": None}
    kinds = PR.comparison_report(spark, data_dir, ["a", "b"]).groupBy("system", "kind").count().collect()
    assert {(r.system, r.kind): r["count"] for r in kinds} == {
        ("a", "actual"): 1, ("a", "cutoff"): 4, ("b", "actual"): 1, ("b", "cutoff"): 4}


@pytest.mark.parametrize("systems", [["nas00-legacy", "nas00-pilot"], ["nas00-legacy", "nas00-west"]])
def test_archived_systems_are_compared(spark, systems):
    data_dir = f"{data_root()}/sf0.1"
    common = PR.common_scenarios(spark, data_dir, systems).count()
    rows = PR.comparison_report(spark, data_dir, systems)
    assert common > 0
    assert {r.system for r in rows.select("system").distinct().collect()} == set(systems)
    assert rows.where("kind = 'cutoff'").count() >= common * 2 * 4


def test_ingest_twice_stores_each_run_once(spark):
    data_dir = f"{data_root()}/sf0.001"
    out = tempfile.mkdtemp(prefix="ingest-")
    first = PT.ingest(spark, data_dir, out).count()
    second = PT.ingest(spark, data_dir, out)
    assert second.count() == first == PC.run_records(spark, data_dir).count()
    assert second.select("run_id").distinct().count() == first
    with_maps = second.where("node_means IS NOT NULL").first()
    assert with_maps is not None and all("_" in k for k in with_maps.node_means)
