"""Test-plan CSV files: one requested run per line, in order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadcurve.functions import is_scenario_name
from loadcurve.operators.ordering import number_within

def to_integer(token: Column) -> Column:
    """An optionally signed run of digits as BIGINT; anything else NULL."""
    return F.when(token.rlike(r"^[+-]?[0-9]+\z"), token.try_cast("bigint"))


def clean_line(line: Column) -> Column:
    """Drop a leading byte-order mark and a trailing carriage return."""
    return F.regexp_replace(F.regexp_replace(line, "^\ufeff", ""), "\r\\z", "")


def read_test_plan(plan_lines: DataFrame) -> DataFrame:
    """Plan rows with plan_file, system, seq and typed fields.

    Per file, after removing a BOM and trailing CR and skipping empty lines, the
    first line is the header (fields in any order) and each later line a row;
    seq is its 1-based position.  Scenario spellings with '_' are normalised to
    '-'; iops 0 is the max probe (is_max true, no target).  The header is found
    by an aggregate and rows are numbered in buckets, so one very long plan file
    is spread over many tasks.
    """
    lines = (plan_lines.select("plan_file", "line_no", clean_line(F.col("line")).alias("text"))
             .where(F.col("text") != ""))
    headers = lines.groupBy("plan_file").agg(F.min("line_no").alias("_header_no"),
                                             F.min_by("text", "line_no").alias("header"))
    rows = (lines.join(headers, "plan_file").where(F.col("line_no") > F.col("_header_no")))
    numbered = number_within(rows, ["plan_file"], "line_no", "seq")
    header = F.transform(F.split("header", ",", -1), lambda h: F.trim(h))
    values = F.transform(F.split("text", ",", -1), lambda v: F.trim(v))

    def field(name):
        return F.get(values, F.array_position(header, F.lit(name)).cast("int") - 1)

    scenario = F.translate(field("scenario"), "_", "-")
    iops = to_integer(field("iops"))
    return numbered.select(
        "plan_file",
        F.substring_index("plan_file", "/", 1).alias("system"),
        F.col("seq").cast("int").alias("seq"),
        to_integer(field("dedup_ratio")).cast("int").alias("dedup_ratio"),
        to_integer(field("compression_ratio")).cast("int").alias("compression_ratio"),
        F.when(is_scenario_name(scenario), scenario).alias("scenario_name"),
        F.when(iops != 0, iops).alias("target_iops"),
        (iops == 0).alias("is_max"))
