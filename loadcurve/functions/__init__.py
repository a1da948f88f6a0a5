"""Scalar functions: each returns a native Column expression."""

from loadcurve.functions.numbers import latency_to_ms, parse_percent, round_load, to_number
from loadcurve.functions.paths import (
    format_run_path,
    is_scenario_name,
    parse_run_path,
    parse_scenario,
    parse_stamp,
    strip_folder_suffixes,
)
from loadcurve.functions.polynomials import poly_eval, scaled_load

__all__ = [
    "format_run_path", "is_scenario_name", "latency_to_ms", "parse_percent",
    "parse_run_path", "parse_scenario", "parse_stamp", "poly_eval", "round_load",
    "scaled_load", "strip_folder_suffixes", "to_number",
]
