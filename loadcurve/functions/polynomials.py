"""Polynomial evaluation as a native higher-order Column expression."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def scaled_load(x: Column | str, x_min: Column | str, x_max: Column | str) -> Column:
    """Map a load onto [-1, 1] over a curve's load range: z = (2x - min - max) / (max - min)."""
    return (2 * _col(x) - _col(x_min) - _col(x_max)) / (_col(x_max) - _col(x_min))


def poly_eval(coefficients: Column | str, z: Column | str) -> Column:
    """Evaluate a polynomial given highest power first, by Horner's rule."""
    return F.aggregate(_col(coefficients), F.lit(0.0).cast("double"),
                       lambda acc, c: acc * _col(z) + c)
