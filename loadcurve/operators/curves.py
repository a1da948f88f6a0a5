"""Load/latency curve operators over run records.

A curve is one system's sweep of one scenario on one data profile; its points
are the cleaned runs, one per target load.  Every operator works on all curves
at once: windows are partitioned by the curve key and nothing loops on the
driver.  Curves hold tens of points, so per-curve windows stay small; the one
step that sees every attempt (keeping the newest run per target) is a top-1
per (curve, target) that Spark limits before its shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loadcurve.schemas import CURVE_KEY, PROFILE_KEY, THRESHOLDS_MS


def threshold_name(t: float) -> str:
    """Column name of a latency cutoff: 1.0 -> '1ms_cutoff', 0.5 -> '0.5ms_cutoff'."""
    text = str(int(t)) if float(t).is_integer() else repr(float(t))
    return f"{text}ms_cutoff"


def drop_failed_runs(runs: DataFrame) -> DataFrame:
    """Remove runs without a measured load (NULL iops); zero IOPS is kept."""
    return runs.where(F.col("iops").isNotNull())


def drop_max_probes(runs: DataFrame) -> DataFrame:
    """Remove unthrottled max probes, whose latency is an outlier."""
    return runs.where(~F.coalesce(F.col("is_max"), F.lit(False)))


def latest_per_target(runs: DataFrame, keys: Sequence[str] = CURVE_KEY,
                      newest_first: Sequence[Column] | None = None) -> DataFrame:
    """Keep the newest run per (curve, target_iops): latest run_ts, ties to the greatest run_id.

    A top-1 per key, which Spark limits within each task before the shuffle.
    """
    order = list(newest_first) if newest_first is not None else [
        F.col("run_ts").desc(), F.col("run_id").desc()]
    w = Window.partitionBy(*keys, "target_iops").orderBy(*order)
    return (runs.withColumn("_newest", F.row_number().over(w))
            .where(F.col("_newest") == 1).drop("_newest"))


def clean_curves(runs: DataFrame, keys: Sequence[str] = CURVE_KEY,
                 newest_first: Sequence[Column] | None = None) -> DataFrame:
    """Curve points: drop failed runs (NULL iops) and max probes, then keep the newest
    run per (curve, target_iops).

    The order matters: a failed retest never displaces a good run, while a later
    zero-IOPS retest does.
    """
    return latest_per_target(drop_max_probes(drop_failed_runs(runs)), keys, newest_first)


def current_generation(runs: DataFrame, mode: str = "rename") -> DataFrame:
    """Runs that count for their curve, by the sweep generation of their scenario folder.

    Generation 0 is the current, unsuffixed folder; renaming a folder to
    '<scenario>.<n>' sets its sweep aside as generation n.  'rename' mode keeps
    only the current sweep, 'merge' mode every sweep.
    """
    if mode == "merge":
        return runs
    if mode != "rename":
        raise ValueError("mode must be 'rename' or 'merge'")
    return runs.where(F.col("generation") == 0)


def series_crossings(df: DataFrame, keys: Sequence[str], x: str, y1: str, y2: str,
                     order: Sequence[str] | None = None) -> DataFrame:
    """Every intersection (x, y) of two series sharing an x axis, per group `keys`.

    Consecutive rows (ordered by `order`, default x) form segments; with
    d = y1 - y2 a segment crosses where sign(d) differs at its ends.
    """
    w = Window.partitionBy(*keys).orderBy(*(order or [x]))
    d = F.col(y1) - F.col(y2)
    seg = df.select(*keys, F.col(x).alias("_x0"), d.alias("_d0"), F.col(y1).alias("_a0"),
                    F.lead(F.col(x)).over(w).alias("_x1"), F.lead(d).over(w).alias("_d1"),
                    F.lead(F.col(y1)).over(w).alias("_a1"))
    at = crossing(F.col("_x0"), F.col("_d0"), F.col("_x1"), F.col("_d1"), 0.0)
    return (seg.withColumn("x", at).where(F.col("x").isNotNull())
            .withColumn("y", F.col("_a0") + (F.col("x") - F.col("_x0"))
                        * F.try_divide(F.col("_a1") - F.col("_a0"), F.col("_x1") - F.col("_x0")))
            .withColumn("y", F.coalesce("y", F.col("_a0")))
            .select(*keys, "x", "y"))


def order_curve(points: DataFrame, keys: Sequence[str] = CURVE_KEY) -> DataFrame:
    """Number each curve's points by achieved load (iops, then target_iops): point_no."""
    w = Window.partitionBy(*keys).orderBy("iops", "target_iops")
    return points.withColumn("point_no", F.row_number().over(w))


def latency_points(points: DataFrame) -> DataFrame:
    """Points usable on a latency curve: those with a measured response time."""
    return points.where(F.col("resp_time").isNotNull())


def with_next_point(points: DataFrame, keys: Sequence[str] = CURVE_KEY) -> DataFrame:
    """Add point_no and the next point's load and latency (next_iops, next_resp) along each curve."""
    w = Window.partitionBy(*keys).orderBy("iops", "target_iops")
    return (points
            .withColumn("point_no", F.row_number().over(w))
            .withColumn("next_iops", F.lead("iops").over(w))
            .withColumn("next_resp", F.lead("resp_time").over(w)))


def crossing(x0: Column, y0: Column, x1: Column, y1: Column, level: Column | float) -> Column:
    """Load at which the segment (x0, y0)-(x1, y1) meets latency `level`, else NULL.

    With d = y - level, the segment crosses when sign(d) differs at its ends
    (the sign of 0 being 0): touching counts, lying flat on the level does not.
    """
    lv = level if isinstance(level, Column) else F.lit(float(level))
    d0 = y0 - lv
    d1 = y1 - lv
    crosses = F.signum(d0) != F.signum(d1)
    return F.when(crosses, x0 + d0 * (x1 - x0) / (d0 - d1))


def cutoff_aggs(thresholds: Sequence[float], x0: Column, y0: Column,
                 x1: Column, y1: Column) -> list[Column]:
    return [F.min(crossing(x0, y0, x1, y1, t)).alias(threshold_name(t)) for t in thresholds]


def pivot_cutoffs(points: DataFrame, thresholds: Sequence[float] = THRESHOLDS_MS,
                  keys: Sequence[str] = CURVE_KEY) -> DataFrame:
    """One row per curve with points of measured latency; one '<t>ms_cutoff' column per threshold.

    The cutoff is the smallest crossing of the curve (points ordered by iops,
    then target_iops), interpolated linearly; NULL when the curve never meets
    the threshold.  Nothing is extrapolated.
    """
    seg = with_next_point(latency_points(points), keys)
    return seg.groupBy(*keys).agg(*cutoff_aggs(
        thresholds, F.col("iops"), F.col("resp_time"), F.col("next_iops"), F.col("next_resp")))


def unpivot_cutoffs(wide: DataFrame, thresholds: Sequence[float] = THRESHOLDS_MS,
                    keys: Sequence[str] = CURVE_KEY) -> DataFrame:
    """'<t>ms_cutoff' columns -> rows (threshold_ms, cutoff_iops); no shuffle."""
    pairs = F.array(*[F.struct(F.lit(float(t)).alias("threshold_ms"),
                               F.col(f"`{threshold_name(t)}`").alias("cutoff_iops"))
                      for t in thresholds])
    return (wide.select(*keys, F.inline(pairs)))


def latency_cutoffs(points: DataFrame, thresholds: Sequence[float] = THRESHOLDS_MS,
                    keys: Sequence[str] = CURVE_KEY) -> DataFrame:
    """One row per (curve, threshold): the lowest interpolated load meeting the latency."""
    return unpivot_cutoffs(pivot_cutoffs(points, thresholds, keys), thresholds, keys)


def curve_crossings(points: DataFrame, thresholds: Sequence[float] = THRESHOLDS_MS,
                    keys: Sequence[str] = CURVE_KEY) -> DataFrame:
    """Every crossing of every threshold, in either direction, with the pair's first point_no."""
    seg = with_next_point(latency_points(points), keys)
    levels = F.explode(F.array(*[F.lit(float(t)) for t in thresholds]))
    x = crossing(F.col("iops"), F.col("resp_time"), F.col("next_iops"), F.col("next_resp"),
                 F.col("threshold_ms"))
    return (seg.select(*keys, "point_no", "iops", "resp_time", "next_iops", "next_resp",
                       levels.alias("threshold_ms"))
            .select(*keys, "threshold_ms", "point_no", x.alias("crossing_iops"),
                    F.when(F.col("next_resp") > F.col("resp_time"), F.lit("up"))
                    .otherwise(F.lit("down")).alias("direction"))
            .where(F.col("crossing_iops").isNotNull()))


def adjacent_gaps(points: DataFrame, keys: Sequence[str] = CURVE_KEY) -> DataFrame:
    """Load step and absolute latency jump between neighbouring points (point_no >= 2)."""
    w = Window.partitionBy(*keys).orderBy("iops", "target_iops")
    return (latency_points(points)
            .select(*keys, "target_iops", "iops", "resp_time",
                    F.row_number().over(w).alias("point_no"),
                    F.lag("target_iops").over(w).alias("prev_target_iops"),
                    F.lag("iops").over(w).alias("prev_iops"),
                    F.lag("resp_time").over(w).alias("prev_resp"))
            .where(F.col("point_no") >= 2)
            .select(*keys, "point_no", "target_iops", "prev_target_iops",
                    (F.col("iops") - F.col("prev_iops")).alias("iops_gap"),
                    F.abs(F.col("resp_time") - F.col("prev_resp")).alias("latency_gap")))


def _peak_order(tiebreak: Sequence[str]) -> Column:
    """Largest iops first; ties to the oldest run, then the given tie-break columns."""
    return F.struct((-F.col("iops")).alias("neg_iops"), *[F.col(c) for c in tiebreak])


def _peak_aggs(tiebreak: Sequence[str], record: Sequence[str]) -> list[Column]:
    slow_first = F.when(F.col("resp_time").isNotNull(),
                        F.struct((-F.col("resp_time")).alias("neg_resp"),
                                 *[F.col(c) for c in tiebreak]))
    return [
        F.max("iops").alias("max_iops"),
        F.min_by(F.struct(*[F.col(c) for c in record]), _peak_order(tiebreak)).alias("_peak"),
        F.max("resp_time").alias("max_latency"),
        F.min_by("iops", slow_first).alias("iops_at_max_latency"),
    ]


def curve_peaks(points: DataFrame, keys: Sequence[str] = CURVE_KEY,
                tiebreak: Sequence[str] = ("run_ts", "run_id")) -> DataFrame:
    """Highest load with its latency, and highest latency with its load, per curve.

    Ties go to the oldest run_ts, then the smallest run_id; max probes never count.
    """
    return (points.groupBy(*keys).agg(*_peak_aggs(tiebreak, ["resp_time"]))
            .select(*keys, "max_iops", F.col("_peak.resp_time").alias("latency_at_max_iops"),
                    "max_latency", "iops_at_max_latency"))


def peak_run(points: DataFrame, record: Sequence[str], keys: Sequence[str] = CURVE_KEY,
             tiebreak: Sequence[str] = ("run_ts", "run_id")) -> DataFrame:
    """The whole record (columns `record`) of each curve's point with the largest iops."""
    return (points.groupBy(*keys)
            .agg(F.min_by(F.struct(*[F.col(c) for c in record]), _peak_order(tiebreak)).alias("_p"))
            .select(*keys, "_p.*"))


def with_next_measured(points: DataFrame, keys: Sequence[str] = CURVE_KEY,
                       along: Sequence[str] = ("iops", "target_iops")) -> DataFrame:
    """Add the next point's load and latency (next_iops, next_resp); points without a latency sort last."""
    w = Window.partitionBy(*keys).orderBy("_no_latency", *along)
    return (points.withColumn("_no_latency", F.col("resp_time").isNull())
            .select("*", F.lead("iops").over(w).alias("next_iops"),
                    F.lead("resp_time").over(w).alias("next_resp")))


def scenario_summary(points: DataFrame, thresholds: Sequence[float] = THRESHOLDS_MS,
                     keys: Sequence[str] = CURVE_KEY,
                     tiebreak: Sequence[str] = ("run_ts", "run_id"),
                     peak_fields: Sequence[str] = ("run_id", "target_iops", "run_ts", "throughput"),
                     along: Sequence[str] = ("iops", "target_iops")) -> DataFrame:
    """One row per curve with at least one point: cutoffs, peaks and the peak run's fields.

    A single pass: one shuffle on the curve key feeds a window that pairs each
    point of measured latency with the next such point, and one aggregate that
    computes every cutoff and peak together.  Points without a latency sort
    last in the window, so they never pair with a measured point.  `along` orders
    the points of a curve.
    """
    seg = with_next_measured(points, keys, along)
    record = ["resp_time", *peak_fields]
    out = seg.groupBy(*keys).agg(
        *cutoff_aggs(thresholds, F.col("iops"), F.col("resp_time"),
                      F.col("next_iops"), F.col("next_resp")),
        *_peak_aggs(tiebreak, record))
    return out.select(
        *keys, *[F.col(f"`{threshold_name(t)}`") for t in thresholds],
        "max_iops", F.col("_peak.resp_time").alias("latency_at_max_iops"),
        "max_latency", "iops_at_max_latency",
        *[F.col(f"_peak.{c}").alias(f"peak_{c}") for c in peak_fields])


def report_order(summaries: DataFrame, profile: Sequence[str] = PROFILE_KEY) -> DataFrame:
    """Report position of each curve summary within its profile.

    Order: random_sequential ascending, block_size_kb ascending, read_ratio
    descending, scenario_name ascending.  report_rank is the position, grid_row the
    dense rank of (random_sequential, block_size_kb), grid_col the position in its grid row.
    """
    order = [F.col("random_sequential").asc(), F.col("block_size_kb").asc(),
             F.col("read_ratio").desc(), F.col("scenario_name").asc()]
    w = Window.partitionBy(*profile).orderBy(*order)
    wg = Window.partitionBy(*profile).orderBy(F.col("random_sequential").asc(),
                                              F.col("block_size_kb").asc())
    wc = Window.partitionBy(*profile, "random_sequential", "block_size_kb").orderBy(*order[2:])
    return (summaries
            .withColumn("report_rank", F.row_number().over(w))
            .withColumn("grid_row", F.dense_rank().over(wg))
            .withColumn("grid_col", F.row_number().over(wc)))


def failed_runs(runs: DataFrame) -> DataFrame:
    """Attempts failing the success test iops > 0 (max probes included); nothing is deleted."""
    return (runs.where(~F.coalesce(F.col("iops") > 0, F.lit(False)))
            .withColumn("reason", F.when(F.col("iops").isNull(), F.lit("no_result"))
                        .otherwise(F.lit("no_load"))))


def _null_safe_join(left: DataFrame, right: DataFrame, on: Sequence[str], how: str) -> DataFrame:
    """Join on columns that may be NULL on both sides (NULL matches NULL); keeps left's key columns."""
    r = right.select(*[F.col(c).alias(f"_r_{c}") for c in on],
                     *[c for c in right.columns if c not in on])
    cond = [left[c].eqNullSafe(r[f"_r_{c}"]) for c in on]
    return left.join(r, cond, how).drop(*[f"_r_{c}" for c in on])


def retry_outcomes(runs: DataFrame, max_retry: int = 3,
                   keys: Sequence[str] = CURVE_KEY) -> DataFrame:
    """Per (curve, is_max, target_iops): attempts, first successful attempt, budget exhausted, last ok.

    Attempts are ordered by (run_ts, run_id) and succeed when iops > 0.  The
    first success's number is the count of attempts up to it, so everything is
    an aggregate combined map-side: a target retried very many times never
    needs all its attempts in one task.  Max probes have no target, so groups
    are matched null-safely.
    """
    group = [*keys, "is_max", "target_iops"]
    order = F.struct("run_ts", "run_id")
    ok = F.coalesce(F.col("iops") > 0, F.lit(False))
    first = (runs.groupBy(*group)
             .agg(F.count(F.lit(1)).alias("attempts"),
                  F.min(F.when(ok, order)).alias("_first_ok"),
                  F.max_by(ok, order).alias("last_ok")))
    succeeded = first.select(*group, "_first_ok").where(F.col("_first_ok").isNotNull())
    attempts = runs.select(*group, order.alias("_at"))
    position = (_null_safe_join(attempts, succeeded, group, "inner")
                .where(F.col("_at") <= F.col("_first_ok"))
                .groupBy(*group).agg(F.count(F.lit(1)).cast("int").alias("first_success")))
    return (_null_safe_join(first, position, group, "left")
            .select(*group, "attempts", "first_success",
                    (~F.coalesce(F.col("first_success") <= max_retry, F.lit(False))).alias("exhausted"),
                    "last_ok"))


def sweep_changes(runs: DataFrame, thresholds: Sequence[float] = THRESHOLDS_MS,
                  keys: Sequence[str] = CURVE_KEY) -> DataFrame:
    """Each curve's cutoffs and peak load in its current sweep beside those of the sweep before.

    `runs` carry the generation of their sweep: 0 is the current one, and of the others the highest
    is the latest. Curves without clean points in both give no row.
    """
    summaries = scenario_summary(clean_curves(runs, [*keys, "generation"]), thresholds, [*keys, "generation"], peak_fields=())
    names = [*map(threshold_name, thresholds), "max_iops"]
    values = F.array(*[F.struct(F.lit(c).alias("measure"), F.col(f"`{c}`").alias("value")) for c in names])
    sweeps = summaries.groupBy(*keys).agg(
        F.max(F.when(F.col("generation") == 0, values)).alias("current"),
        F.max_by(values, F.when(F.col("generation") > 0, F.col("generation"))).alias("previous"),
        F.max(F.when(F.col("generation") > 0, F.col("generation"))).cast("int").alias("previous_generation"))
    change = 100 * (F.col("current_iops") - F.col("previous_iops"))
    return (sweeps.where("current IS NOT NULL AND previous_generation IS NOT NULL")
            .select(*keys, "previous_generation", F.explode(F.arrays_zip("previous", "current")).alias("m"))
            .select(*keys, "m.current.measure", "previous_generation", F.col("m.previous.value").alias("previous_iops"),
                    F.col("m.current.value").alias("current_iops"))
            .select("*", F.when(F.col("previous_iops") != 0, change / F.nullif("previous_iops", F.lit(0.0))).alias("change_pct")))


def curve_knees(points: DataFrame, keys: Sequence[str] = CURVE_KEY, least_ms: float = 1e-9) -> DataFrame:
    """Per curve, the point from which latency climbs steeply, and how much load lies beyond it.

    It is the point furthest below the straight line from the lowest load to the highest, the lowest
    load of equals. A curve without a point more than `least_ms` below that line has no knee.
    """
    at = Window.partitionBy(*keys)
    point = F.struct("iops", "resp_time")
    ends = (latency_points(points).groupBy(*keys, "iops").agg(F.avg("resp_time").alias("resp_time"))
            .withColumns({"low": F.min(point).over(at), "high": F.max(point).over(at)}))
    rise = F.try_divide(F.col("high.resp_time") - F.col("low.resp_time"), F.col("high.iops") - F.col("low.iops"))
    depth = F.col("low.resp_time") + (F.col("iops") - F.col("low.iops")) * rise - F.col("resp_time")
    deepest = (ends.withColumn("depth", depth).withColumn("most", F.max("depth").over(at)))
    # Rounding must not decide between points that are equally far below the line.
    knee = F.min(F.when((F.col("most") > least_ms) & (F.col("depth") >= F.col("most") - least_ms), point))
    found = deepest.groupBy(*keys).agg(knee.alias("knee"), F.max("iops").alias("max_iops"))
    return found.select(*keys, F.col("knee.iops").alias("knee_iops"), F.col("knee.resp_time").alias("knee_ms"), "max_iops",
                        F.try_divide(100 * (F.col("max_iops") - F.col("knee.iops")), F.col("max_iops")).alias("headroom_pct"))


WORKLOAD = ("system", "dedup_ratio", "compression_ratio", "random_sequential", "block_size_kb", "read_ratio")


def workload_pivot(summaries: DataFrame, means: Sequence[str], dimensions: Sequence[str] = WORKLOAD) -> DataFrame:
    """Curve summaries totalled by every combination of the dimensions, the grand total included.

    `grouped_by` names the dimensions of a row's combination; the others are NULL in it. `means` are the
    columns to average, over the summaries that have a value.
    """
    names = F.concat_ws(",", *(F.when(F.grouping(d) == 0, F.lit(d)) for d in dimensions))
    return (summaries.cube(*dimensions)
            .agg(names.alias("grouped_by"), F.count("*").alias("curves"), F.max("max_iops").alias("best_max_iops"),
                 *(F.avg(F.col(f"`{m}`")).alias(f"mean_{m}") for m in means))
            .select("grouped_by", *dimensions, "curves", "best_max_iops", *(f"mean_{m}" for m in means)))
