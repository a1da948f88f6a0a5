"""Numeric parsing and rounding as native Column expressions (no Python UDFs)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits with an optional fraction, optional exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"
# A duration value with its unit, e.g. 250.00us or 1.25ms.
DURATION_PATTERN = r"([0-9.]+)(us|ms)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def to_number(token: Column | str) -> Column:
    """Read a text token as a double; NULL when absent, unparsable or NaN.

    Spark's own string-to-double cast accepts 'NaN', 'Infinity' and Java suffixes
    such as '1.0d', so the token is checked against a decimal pattern first.
    """
    t = _col(token)
    return F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("double"))


def parse_percent(token: Column | str) -> Column:
    """'45%' -> 45.0: remove one trailing '%' and read the rest as a number."""
    return to_number(F.regexp_replace(_col(token), "%$", ""))


def latency_to_ms(token: Column | str) -> Column:
    """'250.00us' -> 0.25, '1.25ms' -> 1.25; other units ('1.50s', '-') -> NULL.

    The first run of digits and dots directly followed by 'us' or 'ms' is taken.
    """
    t = _col(token)
    number = F.regexp_extract(t, DURATION_PATTERN, 1).try_cast("double")
    unit = F.regexp_extract(t, DURATION_PATTERN, 2)
    return (F.when(unit == "us", number / 1000.0)
            .when(unit == "ms", number))


def _digit_count(a: Column) -> Column:
    """Digits of the integer part of a non-negative double, with 0 counting as one digit."""
    return F.length(F.floor(a).cast("string"))


def round_load(value: Column | str) -> Column:
    """Round a load to the coarse values sweeps use as targets (BIGINT).

    Two significant digits below 100,000 and three from there up: with n the
    digit count of the integer part of |x|, round half to even to 3 - n decimal
    places when n >= 6, else 2 - n, then drop any fraction.  The rounding is
    decided on the double's exact value:

    * n >= 2 rounds to a multiple of p = 10^k (k = n - 2 or n - 3).  q = |x| / p
      is correctly rounded, so only q landing exactly on a half needs a second
      look, and that is settled by comparing |x| with the exact half (m + 0.5) * p.
    * n = 1 rounds to one decimal and truncates, which moves the integer part up
      only when the fraction exceeds 0.95 (never exactly representable).
    """
    x = _col(value).cast("double")
    a = F.abs(x)
    n = _digit_count(a)
    k = F.when(n >= 6, n - 3).otherwise(n - 2)
    p = F.pow(F.lit(10.0), k)
    q = a / p
    m = F.floor(q).cast("double")
    frac = q - m
    half = (m + 0.5) * p
    up = (F.when(frac > 0.5, 1.0).when(frac < 0.5, 0.0)
          .when(a > half, 1.0).when(a < half, 0.0)
          .otherwise(m - 2.0 * F.floor(m / 2.0)))
    whole = F.floor(a).cast("double")
    one_digit = whole + F.when(a - whole > F.lit(0.95), 1.0).otherwise(0.0)
    magnitude = F.when(n == 1, one_digit).otherwise((m + up) * p)
    return F.when(x.isNotNull(), (F.signum(x) * magnitude).try_cast("bigint"))
