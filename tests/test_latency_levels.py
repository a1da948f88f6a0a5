"""Latency means without warm-up, and latency quantiles of runs, curves, profiles and systems."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from loadcurve.operators import telemetry as TM
from loadcurve.plans import curves, telemetry
from loadcurve.schemas import QOS_METRICS
from tests.helpers import data_root


def samples(spark, runs: dict[int, list[float | None]], partitions: int = 4):
    """Made-up samples: every component equals the run's storage latency."""
    rows = pd.DataFrame([(run, i + 7, *[v] * len(QOS_METRICS)) for run, values in runs.items() for i, v in enumerate(values)])
    rows = rows.astype(object).where(rows.notna(), None).values.tolist()
    rows = [(int(r), int(i), *v) for r, i, *v in rows]
    return spark.createDataFrame(rows, "run_id long, line_no long, " + ", ".join(f"{m} double" for m in QOS_METRICS)).repartition(partitions)


def test_warm_up_is_left_out(spark):
    pick = np.random.default_rng(0)
    noise = lambda n, level: (level + 0.1 * pick.normal(size=n)).tolist()
    runs = {1: noise(60, 3) + noise(400, 1), 2: noise(400, 1), 3: [5.0, 5.0, 1.0, 1.0, 1.0, 1.0], 4: [2.0] * 30, 5: [1.0], 6: [0.0, None],
            7: noise(300, 1) + noise(100, 3), 8: noise(3000, 3) + noise(17000, 1)}
    got = {r.run_id: r for r in TM.steady_averages(samples(spark, runs)).where("metric = 'storage_latency'").collect()}
    assert {k: r.warmup_samples for k, r in got.items() if k != 8} == {1: 60, 2: 0, 3: 2, 4: 0, 5: 0, 6: 0, 7: 0}
    assert abs(got[8].warmup_samples - 3000) <= 20 and got[8].active_samples == 20000  # a step has 20 lines
    assert got[1].warmup_end_line == 66 and got[2].warmup_end_line is None
    assert got[6].active_samples == 1 and got.pop(6).mean_ms is None  # a missing latency counts as active
    for run, row in got.items():
        assert row.mean_ms == pytest.approx(np.mean(runs[run]))
        assert row.steady_ms == pytest.approx(np.mean(runs[run][row.warmup_samples:]))


def test_means_with_warm_up_are_the_plain_means(spark):
    data = f"{data_root()}/sf0.001"
    plain = {(r.run_id, r.metric): r.mean_ms for r in telemetry.qos_averages(spark, data).where("active_samples > 0").collect()}
    got = {(r.run_id, r.metric): r.mean_ms for r in telemetry.steady_averages(spark, data).collect()}
    assert got and all(got[k] == pytest.approx(plain[k]) for k in got)


def test_quantiles_of_every_level_are_within_their_error(spark):
    data = f"{data_root()}/sf0.01"
    points = curves.clean_curves(spark, data)
    active = telemetry.parse_qos_samples(spark, data).where(TM.is_active("storage_latency") & F.col("storage_latency").isNotNull())
    values = active.select("run_id", "storage_latency").join(points, "run_id").toPandas()
    keys = {"run": ["run_id"], "curve": ["system", "dedup_ratio", "compression_ratio", "scenario_name"],
            "profile": ["system", "dedup_ratio", "compression_ratio"], "system": ["system"]}
    got = telemetry.latency_levels(spark, data).toPandas()
    for level, by in keys.items():
        exact = {k: np.sort(g.to_numpy()) for k, g in values.groupby(by)["storage_latency"]}
        found = got[got["level"] == level]
        assert len(found) == len(exact)
        for row in found.itertuples():
            ordered = exact[tuple(getattr(row, k) for k in by)]
            assert row.samples == len(ordered)
            for q, value in ((0.5, row.p50_ms), (0.9, row.p90_ms), (0.99, row.p99_ms)):
                low, high = np.searchsorted(ordered, value, "left"), np.searchsorted(ordered, value, "right")
                slack = 0.01 * len(ordered) + 1
                assert low - slack <= q * len(ordered) <= high + slack
