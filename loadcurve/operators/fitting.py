"""Resampling and polynomial fits of load/latency curves.

Resampling is a window job: grid loads are interleaved with a curve's points
and each grid load finds its neighbouring points with running windows, so no
grid point is paired with every segment.  The least-squares fit is the one
step Spark's built-ins cannot express; it runs per curve in a grouped pandas
function on that curve's few points only.
"""

from __future__ import annotations

import warnings
from collections.abc import Sequence

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loadcurve.functions import poly_eval, scaled_load
from loadcurve.schemas import CURVE_KEY

# A higher degree must beat the best lower one by more than this relative margin.
DEGREE_MARGIN = 1e-9

# The per-curve fit runs in Python workers; ship this module's code with the
# function rather than requiring the package to be installed on every executor.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def distinct_load_points(points: DataFrame, keys: Sequence[str] = CURVE_KEY) -> DataFrame:
    """Points with a latency, one per distinct iops per curve (mean latency of ties)."""
    return (points.where(F.col("resp_time").isNotNull())
            .groupBy(*keys, "iops").agg(F.avg("resp_time").alias("resp_time")))


def grid_loads(ranges: DataFrame, n: int, keys: Sequence[str] = CURVE_KEY,
               carry: Sequence[str] = ()) -> DataFrame:
    """n evenly spaced loads per curve from x_min to x_max: grid_no, iops (plus `carry` columns)."""
    step = (F.col("grid_no") - 1) * (F.col("x_max") - F.col("x_min")) / (n - 1)
    return (ranges.select(*keys, "x_min", "x_max", *carry,
                          F.explode(F.sequence(F.lit(1), F.lit(n))).alias("grid_no"))
            .withColumn("iops", F.col("x_min") + step))


def resample_curve(points: DataFrame, n: int = 100,
                   keys: Sequence[str] = CURVE_KEY) -> DataFrame:
    """Piecewise-linear latency at n evenly spaced loads per curve, both ends included.

    Curves need two distinct loads.  Grid rows and point rows are sorted
    together per curve (points first on equal load); a running window gives
    each grid row the last point at or below it and a reversed running window
    the first point above it.  Outside the points' range the end value is held.
    """
    pts = distinct_load_points(points, keys)
    ranges = (pts.groupBy(*keys).agg(F.min("iops").alias("x_min"), F.max("iops").alias("x_max"),
                                     F.count(F.lit(1)).alias("n_points"))
              .where(F.col("n_points") >= 2))
    grid = grid_loads(ranges, n, keys).select(*keys, "grid_no", "iops",
                                              F.lit(None).cast("double").alias("resp_time"))
    data = (pts.join(ranges.select(*keys), list(keys), "left_semi")
            .select(*keys, F.lit(None).cast("int").alias("grid_no"), "iops", "resp_time"))
    rows = grid.unionByName(data).withColumn("is_grid", F.col("grid_no").isNotNull())
    point = F.when(~F.col("is_grid"), F.struct(F.col("iops").alias("x"), F.col("resp_time").alias("y")))
    up = Window.partitionBy(*keys).orderBy("iops", "is_grid").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    down = Window.partitionBy(*keys).orderBy(F.col("iops").desc(), F.col("is_grid").desc()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    near = (rows.withColumn("lo", F.last(point, ignorenulls=True).over(up))
            .withColumn("hi", F.last(point, ignorenulls=True).over(down))
            .where(F.col("is_grid")))
    x, lo, hi = F.col("iops"), F.col("lo"), F.col("hi")
    slope = (hi["y"] - lo["y"]) / (hi["x"] - lo["x"])
    value = (F.when(lo.isNull(), hi["y"]).when(hi.isNull(), lo["y"])
             .when(lo["x"] == x, lo["y"]).when(hi["x"] == lo["x"], lo["y"])
             .otherwise(slope * (x - lo["x"]) + lo["y"]))
    return near.select(*keys, F.col("grid_no").cast("int").alias("grid_no"), "iops",
                       value.alias("resp_time"))


FIT_FIELDS = [
    T.StructField("degree", T.IntegerType()),
    T.StructField("fit_error", T.DoubleType()),
    T.StructField("x_min", T.DoubleType()),
    T.StructField("x_max", T.DoubleType()),
    T.StructField("coefficients", T.ArrayType(T.DoubleType())),
]


def fit_one_curve(x: np.ndarray, y: np.ndarray, max_degree: int, n: int) -> dict | None:
    """Least-squares fits of degree 2..max_degree in z = scaled load; keep the one closest to
    the piecewise-linear interpolant on an n-point grid.  None below three distinct loads."""
    xs = np.unique(x)
    if len(xs) < 3:
        return None
    x_min, x_max = float(xs[0]), float(xs[-1])
    ys = np.array([y[x == v].mean() for v in xs])
    grid = x_min + np.arange(n) * (x_max - x_min) / (n - 1)
    target = np.interp(grid, xs, ys)
    z = (2 * x - x_min - x_max) / (x_max - x_min)
    zg = (2 * grid - x_min - x_max) / (x_max - x_min)
    best = None
    for degree in range(2, min(max_degree, len(xs) - 1) + 1):
        with warnings.catch_warnings():
            warnings.simplefilter("ignore")
            coefficients = np.polyfit(z, y, degree)
        error = float(np.sum((np.polyval(coefficients, zg) - target) ** 2))
        if best is None or error < best["fit_error"] - DEGREE_MARGIN * abs(best["fit_error"]):
            best = {"degree": degree, "fit_error": error, "x_min": x_min, "x_max": x_max,
                    "coefficients": [float(c) for c in coefficients]}
    return best


def fit_polynomial(points: DataFrame, max_degree: int = 10, n: int = 100,
                   keys: Sequence[str] = CURVE_KEY) -> DataFrame:
    """Per curve with three or more distinct loads: the chosen degree, its error against the
    interpolant, the load range and coefficients (highest power first, in scaled load)."""
    key_fields = [f for f in points.schema.fields if f.name in keys]
    schema = T.StructType([*key_fields, *FIT_FIELDS])
    names = [f.name for f in schema.fields]

    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        result = fit_one_curve(pdf["iops"].to_numpy(float), pdf["resp_time"].to_numpy(float),
                               max_degree, n)
        if result is None:
            return pd.DataFrame(columns=names)
        row = {k: pdf[k].iloc[0] for k in keys}
        row.update(result)
        return pd.DataFrame([row], columns=names)

    usable = points.where(F.col("resp_time").isNotNull()).select(*keys, "iops", "resp_time")
    return usable.groupBy(*keys).applyInPandas(fit, schema)


def rising_latency(iops: np.ndarray, latency: np.ndarray) -> np.ndarray:
    """The series closest to `latency`, by least squares, that never falls as the load rises.

    Points of equal load share one value. Neighbours that break the order are pooled into their mean.
    """
    loads, place = np.unique(iops, return_inverse=True)
    pools: list[list[float]] = []  # sum, points and loads of each pool
    for total, n in zip(np.bincount(place, latency, len(loads)), np.bincount(place, minlength=len(loads))):
        pools.append([total, n, 1])
        while len(pools) > 1 and pools[-2][0] * pools[-1][1] >= pools[-1][0] * pools[-2][1]:
            last = pools.pop()
            pools[-1] = [a + b for a, b in zip(pools[-1], last)]
    return np.repeat([total / n for total, n, _ in pools], [int(width) for *_, width in pools])[place]


def review_curves(points: DataFrame, threshold_pct: float = 5, keys: Sequence[str] = CURVE_KEY) -> DataFrame:
    """Each measured point with the latency that its curve leads to expect, and whether to measure it again.

    A point stands out when its latency is off by more than `threshold_pct` percent either way. Load 0
    stands for the max probe in test plans, so such a point is never measured again.
    """
    given = points.where(F.col("resp_time").isNotNull()).select(*keys, "target_iops", "iops", "resp_time")
    schema = T.StructType([*given.schema.fields, T.StructField("expected_ms", T.DoubleType())])

    def expect(curve: pd.DataFrame) -> pd.DataFrame:
        return curve.assign(expected_ms=rising_latency(curve["iops"].to_numpy(float), curve["resp_time"].to_numpy(float)))

    allowed = F.abs("expected_ms") * (threshold_pct / 100) * (1 + DEGREE_MARGIN)
    stands_out = F.abs(F.col("resp_time") - F.col("expected_ms")) > allowed
    return (given.groupBy(*keys).applyInPandas(expect, schema)
            .withColumn("retest", stands_out & ~F.col("target_iops").eqNullSafe(0)))


def fitted_curve(fits: DataFrame, max_error: float = 100, n: int = 100,
                 keys: Sequence[str] = CURVE_KEY) -> DataFrame:
    """Accepted fits (error strictly below max_error) sampled at n evenly spaced loads."""
    grid = grid_loads(fits.where(F.col("fit_error") < max_error), n, keys, ["coefficients"])
    z = scaled_load("iops", "x_min", "x_max")
    return grid.select(*keys, "grid_no", "iops",
                       poly_eval(F.col("coefficients"), z).alias("resp_time"))


def evaluate_fits(points: DataFrame, fits: DataFrame,
                  keys: Sequence[str] = CURVE_KEY) -> DataFrame:
    """Fitted latency and residual at each measured point of a fitted curve."""
    z = scaled_load("iops", "x_min", "x_max")
    return (points.where(F.col("resp_time").isNotNull())
            .join(fits.select(*keys, "x_min", "x_max", "coefficients"), list(keys))
            .withColumn("fitted", poly_eval(F.col("coefficients"), z))
            .select(*keys, "target_iops", "iops", "resp_time", "fitted",
                    (F.col("resp_time") - F.col("fitted")).alias("residual")))
