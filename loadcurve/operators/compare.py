"""Cross-system comparison: common scenarios and side-by-side cutoffs.

A comparison only overlays curves; it computes no ratios or differences.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loadcurve.operators.curves import cutoff_aggs, scenario_summary, threshold_name, unpivot_cutoffs, with_next_measured
from loadcurve.schemas import CURVE_KEY, THRESHOLDS_MS, TRIPLE_KEY


def union_results(*tables: DataFrame) -> DataFrame:
    """Bag union by column name; columns missing from a table are NULL in its rows."""
    out = tables[0]
    for t in tables[1:]:
        out = out.unionByName(t, allowMissingColumns=True)
    return out


def common_triples(points: DataFrame, systems: DataFrame) -> DataFrame:
    """(dedup_ratio, compression_ratio, scenario_name) where every chosen system has a point.

    `systems` holds one row per chosen system name; the required count is taken
    from it as a one-row aggregate, never collected.
    """
    wanted = systems.agg(F.count_distinct("system").alias("wanted"))
    have = (points.join(systems, "system", "left_semi")
            .select("system", *TRIPLE_KEY).distinct()
            .groupBy(*TRIPLE_KEY).agg(F.count(F.lit(1)).alias("have")))
    # One row with one number, so the broadcast is bounded and no task gets all counts of one value.
    return (have.join(F.broadcast(wanted), have["have"] == wanted["wanted"])
            .select(*TRIPLE_KEY))


def common_curves(points: DataFrame, systems: DataFrame, thresholds: Sequence[float]) -> DataFrame:
    """Chosen systems' curves on the triples that all of them measured, each with its points and cutoffs.

    A curve is reduced to one row first: what systems have in common is then found among few rows.
    `line_no` orders points of equal loads.
    """
    pairs = with_next_measured(points.join(systems, "system", "left_semi"), along=("iops", "target_iops", "line_no"))
    curves = pairs.groupBy(*CURVE_KEY).agg(
        F.collect_list(F.struct("target_iops", "iops", "resp_time")).alias("points"),
        *cutoff_aggs(thresholds, F.col("iops"), F.col("resp_time"), F.col("next_iops"), F.col("next_resp")))
    wanted = systems.agg(F.count_distinct("system").alias("wanted"))
    counted = curves.withColumn("have", F.count("*").over(Window.partitionBy(*TRIPLE_KEY)))
    # One row with one number, so the broadcast is bounded.
    return counted.join(F.broadcast(wanted), F.col("have") == F.col("wanted")).drop("have", "wanted")


def cutoff_matrix(points: DataFrame, systems: DataFrame,
                  thresholds: Sequence[float] = THRESHOLDS_MS) -> DataFrame:
    """Per common triple and threshold: a map from each chosen system to its cutoff."""
    return (unpivot_cutoffs(common_curves(points, systems, thresholds), thresholds)
            .groupBy(*TRIPLE_KEY, "threshold_ms")
            .agg(F.map_from_entries(F.array_sort(F.collect_list(
                F.struct("system", "cutoff_iops")))).alias("cutoffs")))


def comparison_rows(points: DataFrame, systems: DataFrame,
                    thresholds: Sequence[float] = THRESHOLDS_MS) -> DataFrame:
    """'actual' rows for every point and 'cutoff' rows per threshold, for common triples only."""
    def row(kind: str, threshold: Column, target: Column, iops: Column, latency: Column) -> Column:
        return F.struct(F.lit(kind).alias("kind"), threshold.cast("double").alias("threshold_ms"),
                        target.cast("bigint").alias("target_iops"), iops.alias("iops"), latency.alias("resp_time"))

    none = F.lit(None)
    actual = F.transform("points", lambda p: row("actual", none, p["target_iops"], p["iops"], p["resp_time"]))
    cutoffs = F.array(*(row("cutoff", F.lit(float(t)), none, F.col(f"`{threshold_name(t)}`"), F.lit(float(t))) for t in thresholds))
    return common_curves(points, systems, thresholds).select(*CURVE_KEY, F.inline(F.concat(actual, cutoffs)))


def rank_systems(points: DataFrame, thresholds: Sequence[float] = THRESHOLDS_MS) -> DataFrame:
    """Systems ranked by the load they carry at each latency, wherever two or more have points.

    Rank 1 carries the most. A system that never meets a latency has no rank; `always_below` tells
    whether that is because all its latencies lie below. `line_no` orders points of equal loads.
    """
    curves = scenario_summary(points, thresholds, tiebreak=("line_no",), peak_fields=(),
                              along=("iops", "target_iops", "line_no"))
    measured = curves.withColumn("systems", F.count("*").over(Window.partitionBy(*TRIPLE_KEY))).where("systems > 1")
    cutoffs = unpivot_cutoffs(measured, thresholds, [*CURVE_KEY, "systems", "max_iops", "max_latency"])
    most_first = Window.partitionBy(*TRIPLE_KEY, "threshold_ms").orderBy(F.desc_nulls_last("cutoff_iops"))
    return cutoffs.select(
        *TRIPLE_KEY, "threshold_ms", "system", "systems", "cutoff_iops",
        F.when(F.col("cutoff_iops").isNotNull(), F.rank().over(most_first)).alias("load_rank"),
        F.coalesce(F.col("max_latency") < F.col("threshold_ms"), F.lit(False)).alias("always_below"), "max_iops")


def check_curves(expected: DataFrame, found: DataFrame) -> DataFrame:
    """Finished curves held against the runs they should show: one row per curve with its status.

    'missing' curves have no finished points and 'orphan' ones no runs; 'current' ones show exactly
    the expected points, metrics within a relative 1e-9, and all others are 'stale'.
    """
    metrics = ("iops", "throughput", "resp_time")
    point = [*CURVE_KEY, "target_iops", "run_ts"]
    same = F.lit(True)
    for m in metrics:
        a, b = F.col(m), F.col(f"found_{m}")
        close = F.abs(a - b) <= 1e-9 * F.greatest(F.abs(a), F.abs(b))
        same = same & (a.eqNullSafe(b) | F.coalesce(close, F.lit(False)))
    shown = found.select(*point, *(F.col(m).alias(f"found_{m}") for m in metrics), F.lit(True).alias("found"))
    matched = (expected.select(*point, *metrics).join(shown, point, "left")
               .groupBy(*point).agg(F.max(F.col("found").isNotNull() & same).alias("matched"))
               .groupBy(*CURVE_KEY).agg(F.count("*").alias("expected_points"), F.count_if("matched").alias("matched_points")))
    finished = found.groupBy(*CURVE_KEY).agg(F.count("*").alias("file_points"))
    n, files, hits = (F.coalesce(c, F.lit(0)) for c in ("expected_points", "file_points", "matched_points"))
    return matched.join(finished, list(CURVE_KEY), "full").select(
        *CURVE_KEY, n.alias("expected_points"), files.alias("file_points"), hits.alias("matched_points"),
        F.when(files == 0, "missing").when(n == 0, "orphan").when((n == files) & (n == hits), "current")
        .otherwise("stale").alias("status"))
