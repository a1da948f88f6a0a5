"""Fit jobs: resampled curves, polynomial fits, fitted curves and residuals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loadcurve.operators import fitting as FT
from loadcurve.plans.curves import CURVE_CTES, KEY, clean_curves
from loadcurve.schemas import GRID_POINTS, MAX_DEGREE, MAX_FIT_ERROR


def resample_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each curve's latency interpolated at 100 evenly spaced loads."""
    return FT.resample_curve(clean_curves(spark, data_dir), GRID_POINTS)


def fit_polynomial(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each curve's least-squares polynomial, the degree closest to the interpolant."""
    return FT.fit_polynomial(clean_curves(spark, data_dir), MAX_DEGREE, GRID_POINTS)


def fitted_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted fits sampled at 100 loads for drawing beside the measured points."""
    return FT.fitted_curve(fit_polynomial(spark, data_dir), MAX_FIT_ERROR, GRID_POINTS)


def poly_eval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each fitted curve's polynomial at its measured loads, with residuals."""
    points = clean_curves(spark, data_dir)
    return FT.evaluate_fits(points, FT.fit_polynomial(points, MAX_DEGREE, GRID_POINTS))


# Reference SQL (DuckDB): resampling restated with ASOF joins; see loadcurve.plans.curves.
RESAMPLE_CURVE_SQL = f"""WITH {CURVE_CTES},
pts AS (SELECT {KEY}, iops, avg(resp_time) AS resp_time FROM clean_points
          WHERE resp_time IS NOT NULL GROUP BY ALL),
rng AS (SELECT {KEY}, min(iops) AS x_min, max(iops) AS x_max FROM pts GROUP BY ALL
        HAVING count(*) >= 2),
grid AS (SELECT {KEY}, CAST(g AS INTEGER) AS grid_no, x_min + (g - 1) * (x_max - x_min) / 99 AS x
         FROM rng CROSS JOIN range(1, 101) r(g)),
lo AS (SELECT g.*, p.iops AS x0, p.resp_time AS y0 FROM grid g
       ASOF LEFT JOIN pts p ON g.system = p.system AND g.dedup_ratio = p.dedup_ratio
         AND g.compression_ratio = p.compression_ratio AND g.scenario_name = p.scenario_name
         AND g.x >= p.iops),
hi AS (SELECT l.*, p.iops AS x1, p.resp_time AS y1 FROM lo l
       ASOF LEFT JOIN pts p ON l.system = p.system AND l.dedup_ratio = p.dedup_ratio
         AND l.compression_ratio = p.compression_ratio AND l.scenario_name = p.scenario_name
         AND l.x <= p.iops)
SELECT {KEY}, grid_no, x AS iops,
       CASE WHEN x0 IS NULL THEN y1 WHEN x1 IS NULL THEN y0 WHEN x0 = x OR x1 = x0 THEN y0
            ELSE (y1 - y0) / (x1 - x0) * (x - x0) + y0 END AS resp_time
FROM hi"""

REFERENCE_SQL = {"resample_curve": RESAMPLE_CURVE_SQL}
