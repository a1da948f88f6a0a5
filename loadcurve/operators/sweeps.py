"""Next-load decisions of adaptive sweeps, for every curve in one query.

A sweep starts with an unthrottled max probe, measures the rounded peak and a
load a little beyond it, walks a halving chain down until latency stops
falling, then bisects the largest latency jump and the widest load gap until
its point budget is spent.  These operators infer where each curve stands from
the runs recorded so far and return the loads worth measuring next.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loadcurve.functions import parse_scenario, round_load
from loadcurve.schemas import (
    COMPRESSION_RATIOS,
    CURVE_KEY,
    DEDUP_RATIOS,
    RANDOM_BLOCK_SIZES_KB,
    READ_RATIOS,
    SEQUENTIAL_BLOCK_SIZES_KB,
)

# Longest halving chain considered: enough to halve any 64-bit load down to the minimum.
CHAIN_LINKS = 64


def curve_sweeps(runs: DataFrame, keys: Sequence[str] = CURVE_KEY) -> DataFrame:
    """One row per curve with all that the sweep rules look at.

    `loads` holds the latest attempt (latest run_ts, then greatest run_id) at each target load
    tried, whatever its outcome: a sweep has tens of them. Attempts are reduced per load before
    curves are gathered, so a load retried very often costs no more than any other.
    `probe_attempts` is NULL without a max probe; `probe` is the latest with a positive load.
    """
    newest = F.struct("run_ts", "run_id")
    tries = (runs.groupBy(*keys, "is_max", "target_iops")
             .agg(F.count(F.lit(1)).alias("attempts"),
                  F.max_by(F.struct("iops", "resp_time"), newest).alias("last"),
                  F.max_by(F.struct("run_id", "iops"), F.when(F.col("iops") > 0, newest)).alias("best")))
    load = F.struct("target_iops", "last.iops", "last.resp_time", F.col("best").isNotNull().alias("succeeded"))
    return (tries.groupBy(*keys)
            .agg(F.sum(F.when(F.col("is_max"), F.col("attempts"))).alias("probe_attempts"),
                 F.max(F.when(F.col("is_max"), F.col("best"))).alias("probe"),
                 F.collect_list(F.when(~F.col("is_max"), load)).alias("loads"))
            .withColumn("peak_iops", round_load(F.col("probe.iops"))))


def is_tried(target: Column) -> Column:
    """Whether a curve of `curve_sweeps` has an attempt at load `target`."""
    return F.coalesce(F.array_contains(F.col("loads.target_iops"), target), F.lit(False))


def probe_peaks(runs: DataFrame, keys: Sequence[str] = CURVE_KEY) -> DataFrame:
    """Per curve with a max probe: attempts, the latest successful probe and its rounded peak."""
    return (curve_sweeps(runs.where(F.col("is_max")), keys)
            .select(*keys, "probe_attempts", F.col("probe.run_id").alias("probe_run_id"),
                    F.col("probe.iops").alias("probe_iops"), "peak_iops",
                    F.col("probe").isNull().alias("no_peak")))


def _saturation_steps(extra_pct: float) -> Column:
    """The steps of `saturation_targets` as an array; a step left out has a NULL load."""
    peak = F.col("peak_iops")
    beyond = round_load(peak * (1 + extra_pct / 100))
    loads = [peak, F.when(beyond != peak, beyond)] if extra_pct else [peak]
    return F.array(*[F.struct(F.lit(i).alias("step"), load.alias("target_iops"))
                     for i, load in enumerate(loads, start=1)])


def saturation_targets(runs: DataFrame, extra_pct: float = 5,
                       keys: Sequence[str] = CURVE_KEY) -> DataFrame:
    """Step 1: the rounded peak; step 2: the peak plus extra_pct percent, rounded again.

    Step 2 is omitted when extra_pct is 0 or when it rounds back to the peak.
    """
    return (curve_sweeps(runs, keys).select(*keys, "loads", F.inline(_saturation_steps(extra_pct)))
            .where(F.col("target_iops").isNotNull())
            .select(*keys, "step", "target_iops", is_tried(F.col("target_iops")).alias("measured")))


def halving_chain(peak: Column, min_iops: int, links: int = CHAIN_LINKS) -> Column:
    """[c0, c1, ...]: c0 = peak, c(k+1) = max(round_load(c(k) / 2), min_iops), up to its first repeat.

    Each link halves the previous rounded link, so the chain is not peak / 2^k.
    """
    def step(acc, _):
        last = F.element_at(acc, -1)
        nxt = F.greatest(round_load(last / 2), F.lit(min_iops).cast("bigint"))
        return F.when(F.get(acc, F.size(acc) - 2) == last, acc).otherwise(F.concat(acc, F.array(nxt)))
    return F.aggregate(F.sequence(F.lit(1), F.lit(links)), F.array(peak.cast("bigint")), step)


def _with_floor(sweeps: DataFrame, threshold_pct: float, min_iops: int, min_count: int) -> DataFrame:
    """Add `point_count` and `floor`, the end of the walk down the halving chain.

    `floor` is NULL where the peak itself isn't measured yet.
    """
    measured = F.filter("loads", lambda t: (t["iops"] > 0) & t["resp_time"].isNotNull())
    latency_at = F.map_from_entries(F.transform(measured, lambda t: F.struct(t["target_iops"], t["resp_time"])))

    def state(load: Column, latency: Column, points: Column, end: Column) -> Column:
        return F.struct(load.alias("target_iops"), latency.alias("latency"), points.alias("chain_points"),
                        end.alias("status"))

    def step(at: Column, load: Column) -> Column:
        latency = F.try_element_at(F.col("latency_at"), load)
        falls = at["latency"] - latency > threshold_pct / 100.0 * at["latency"]
        end = (F.when(load == at["target_iops"], "floor").when(latency.isNull(), "unmeasured")
               .when(falls, F.lit(None)).otherwise("plateau"))
        return F.when(at["status"].isNotNull(), at).otherwise(
            state(load, latency, at["chain_points"] + latency.isNotNull().cast("int"), end))

    at_peak = F.try_element_at(F.col("latency_at"), F.col("peak_iops"))
    start = state(F.col("peak_iops"), at_peak, F.lit(0), F.lit(None).cast("string"))
    status = (F.when(F.col("walk.status") != "unmeasured", F.col("walk.status"))
              .when(F.col("point_count") < min_count, "next").otherwise("count_reached"))
    return (sweeps.withColumn("latency_at", latency_at).withColumn("point_count", F.size("latency_at").cast("bigint"))
            .withColumn("chain", halving_chain(F.col("peak_iops"), min_iops))
            .withColumn("walk", F.when(at_peak.isNotNull(), F.aggregate(
                F.slice("chain", 2, F.greatest(F.size("chain"), F.lit(0))), start, step)))
            .withColumn("floor", F.when(F.col("walk").isNotNull(), F.struct(
                status.alias("status"), F.col("walk.target_iops"), F.col("walk.chain_points"))))
            .drop("latency_at", "chain", "walk"))


def latency_floor_search(runs: DataFrame, threshold_pct: float = 5, min_iops: int = 100,
                         min_count: int = 10, keys: Sequence[str] = CURVE_KEY) -> DataFrame:
    """Walk each curve's halving chain down from the peak.

    Status per curve: 'plateau' where latency stopped falling by more than
    threshold_pct percent, 'floor' where the chain repeats at min_iops, 'next'
    naming the next halving to measure, or 'count_reached' when that halving is
    unmeasured but the curve already has min_count points.
    """
    return (_with_floor(curve_sweeps(runs, keys), threshold_pct, min_iops, min_count)
            .where(F.col("floor").isNotNull()).select(*keys, "floor.*"))


def _with_gaps(sweeps: DataFrame, threshold_ms: float, min_count: int, max_count: int) -> DataFrame:
    """Add `gap_points`, the number of points with a latency, and the rules `latency_gap` and `load_gap`.

    Each rule holds the widest gap between neighbours in load order (the first of equals), the
    rounded load in its middle and whether to measure that. Both are NULL with under two points.
    """
    timed = F.filter("loads", lambda t: t["iops"].isNotNull() & t["resp_time"].isNotNull())
    ordered = F.array_sort(F.transform(timed, lambda t: F.struct(t["iops"], t["target_iops"], t["resp_time"])))
    n = F.col("gap_points")
    pairs = F.zip_with(F.slice("points", 1, F.greatest(n - 1, F.lit(0))), F.slice("points", 2, F.greatest(n - 1, F.lit(0))),
                       lambda a, b: F.struct(F.abs(b["resp_time"] - a["resp_time"]).alias("latency"),
                                             (b["iops"] - a["iops"]).alias("load"),
                                             ((b["iops"] + a["iops"]) / 2).alias("middle")))

    def widest(gap: str) -> Column:
        return F.array_min(F.transform("pairs", lambda p, i: F.struct((-p[gap]).alias("below"), i.alias("at"), p["middle"])))

    def rule(gap: str, wanted: Column) -> Column:
        middle = F.col(f"{gap}_middle")
        return F.when(n >= 2, F.struct((-F.col(f"{gap}_widest.below")).alias("gap"), middle.alias("midpoint_iops"),
                                       (wanted & ~is_tried(middle)).alias("proposed")))

    slow = ~((n > min_count) & (-F.col("latency_widest.below") < threshold_ms))
    return (sweeps.withColumn("points", ordered).withColumn("gap_points", F.size("points"))
            .withColumn("pairs", pairs)
            .withColumns({"latency_widest": widest("latency"), "load_widest": widest("load")})
            .withColumns({f"{g}_middle": round_load(F.col(f"{g}_widest.middle")) for g in ("latency", "load")})
            .withColumns({"latency_gap": rule("latency", (n < max_count) & slow), "load_gap": rule("load", n < min_count)})
            .drop("points", "pairs", *(f"{g}_{c}" for g in ("latency", "load") for c in ("widest", "middle"))))


def bisect_latency_gap(runs: DataFrame, threshold_ms: float = 20, min_count: int = 10,
                       max_count: int = 20, keys: Sequence[str] = CURVE_KEY) -> DataFrame:
    """Rounded midpoint of the neighbours with the largest latency jump, and whether to measure it."""
    return (_with_gaps(curve_sweeps(runs, keys), threshold_ms, min_count, max_count)
            .where(F.col("latency_gap").isNotNull())
            .select(*keys, F.col("gap_points").cast("bigint").alias("point_count"),
                    F.col("latency_gap.gap").alias("latency_gap"), "latency_gap.midpoint_iops", "latency_gap.proposed"))


def bisect_load_gap(runs: DataFrame, min_count: int = 10,
                    keys: Sequence[str] = CURVE_KEY) -> DataFrame:
    """Rounded midpoint of the widest load gap, proposed while the curve has too few points."""
    return (_with_gaps(curve_sweeps(runs, keys), 0, min_count, 0).where(F.col("load_gap").isNotNull())
            .select(*keys, F.col("gap_points").cast("bigint").alias("point_count"),
                    F.col("load_gap.gap").alias("iops_gap"), "load_gap.midpoint_iops", "load_gap.proposed"))


def untried_candidates(runs: DataFrame, extra_pct: float = 5, threshold_pct: float = 5,
                       min_iops: int = 100, latency_gap_ms: float = 20, min_count: int = 10,
                       max_count: int = 20, keys: Sequence[str] = CURVE_KEY) -> DataFrame:
    """Loads proposed by any sweep rule and not yet tried on that curve, with the rules proposing them."""
    sweeps = _with_gaps(_with_floor(curve_sweeps(runs, keys), threshold_pct, min_iops, min_count),
                        latency_gap_ms, min_count, max_count)
    return (sweeps.select(*keys, F.inline(_untried(extra_pct)))
            .groupBy(*keys, "target_iops").agg(F.array_sort(F.collect_set("source")).alias("source")))


def _untried(extra_pct: float) -> Column:
    """The untried loads that the rules of a curve propose, each with its rule, as an array."""
    def proposal(source: str, load: Column) -> Column:
        return F.struct(load.alias("target_iops"), F.lit(source).alias("source"))
    proposals = F.concat(
        F.transform(_saturation_steps(extra_pct), lambda s: proposal("saturation", s["target_iops"])),
        F.array(proposal("floor", F.when(F.col("floor.status") == "next", F.col("floor.target_iops"))),
                *(proposal(gap, F.when(F.col(f"{gap}.proposed"), F.col(f"{gap}.midpoint_iops")))
                  for gap in ("latency_gap", "load_gap"))))
    return F.filter(proposals, lambda p: p["target_iops"].isNotNull() & ~is_tried(p["target_iops"]))


def incremental_targets(runs: DataFrame, start: int = 10000, step: int = 10000,
                        keys: Sequence[str] = CURVE_KEY) -> DataFrame:
    """The incremental ladder start, start + step, ... up to (floor(peak / step) + 2) * step."""
    stop = ((F.floor(F.col("probe.iops") / step) + 2) * step).cast("bigint")
    ladder = F.when(F.lit(start) <= stop,
                    F.sequence(F.lit(start).cast("bigint"), stop, F.lit(step).cast("bigint")))
    return (curve_sweeps(runs, keys)
            .select(*keys, "loads", F.col("probe.iops").alias("peak_iops"), F.explode(ladder).alias("target_iops"))
            .select(*keys, "target_iops", "peak_iops", is_tried(F.col("target_iops")).alias("measured")))


def _scenarios(random_block_sizes: Sequence[int], sequential_block_sizes: Sequence[int],
               read_ratios: Sequence[int]) -> Column:
    """The planned scenarios as one literal array of structs."""
    patterns = ([("rand", bs) for bs in random_block_sizes]
                + [("seq", bs) for bs in sequential_block_sizes])
    return F.array(*[
        F.struct(F.lit(f"{pat}-bs{bs}k-read{rd}").alias("scenario_name"),
                 F.lit(pat).alias("random_sequential"), F.lit(bs).alias("block_size_kb"),
                 F.lit(rd).alias("read_ratio"), F.lit(100 if pat == "rand" else 0).alias("seekpct"))
        for pat, bs in patterns for rd in read_ratios])


def spread_matrix(df: DataFrame, dedup_ratios: Sequence[int] = DEDUP_RATIOS,
                  compression_ratios: Sequence[int] = COMPRESSION_RATIOS,
                  random_block_sizes: Sequence[int] = RANDOM_BLOCK_SIZES_KB,
                  sequential_block_sizes: Sequence[int] = SEQUENTIAL_BLOCK_SIZES_KB,
                  read_ratios: Sequence[int] = READ_RATIOS) -> DataFrame:
    """Each row of df repeated for every planned (profile, scenario).

    Profiles cross data-reduction ratios; scenarios cross each access pattern's
    block sizes with the read ratios.  The product is built by successive
    explodes of the small parameter lists, so its size is fixed by them.
    """
    return (df.withColumn("dedup_ratio", F.explode(F.array(*[F.lit(d) for d in dedup_ratios])))
            .withColumn("compression_ratio",
                        F.explode(F.array(*[F.lit(c) for c in compression_ratios])))
            .withColumn("_scenario", F.explode(_scenarios(random_block_sizes,
                                                          sequential_block_sizes, read_ratios)))
            .select(*df.columns, "dedup_ratio", "compression_ratio", "_scenario.*"))


def planned_workloads(systems: DataFrame, scenario_list: Sequence[str] = (), **params) -> DataFrame:
    """Every workload each system is to measure, with the load tool's access settings, in order.

    The plan has a fixed size, so numbering it per system needs no large group.
    """
    plan = spread_matrix(systems.select("system").distinct(), **params)
    if scenario_list:
        plan = plan.where(F.col("scenario_name").isin(*scenario_list))
    order = Window.partitionBy("system").orderBy(
        "dedup_ratio", "compression_ratio", "random_sequential", "block_size_kb", F.desc("read_ratio"))
    return plan.select("system", "dedup_ratio", "compression_ratio", "scenario_name", "seekpct",
                       F.col("block_size_kb").alias("xfersize_kb"), F.col("read_ratio").alias("rdpct"),
                       F.row_number().over(order).alias("plan_no"))


def next_measurements(systems: DataFrame, runs: DataFrame, extra_pct: float = 5, threshold_pct: float = 5,
                      min_iops: int = 100, latency_gap_ms: float = 20, min_count: int = 10, max_count: int = 20,
                      keys: Sequence[str] = CURVE_KEY) -> DataFrame:
    """What each system should measure next, as the rows of a test plan in order.

    A curve without a successful max probe owes that first, written as load 0. Every other curve gives
    the loads that never succeeded and those that the sweep rules propose. `seq` runs through a
    system's plan, one data profile after another; a plan holds what one system can measure serially.
    """
    sweeps = _with_gaps(_with_floor(curve_sweeps(runs, keys), threshold_pct, min_iops, min_count),
                        latency_gap_ms, min_count, max_count)
    failed = F.filter("loads", lambda t: ~t["succeeded"])
    loads = F.array_union(F.transform(_untried(extra_pct), lambda p: p["target_iops"]), F.transform(failed, lambda t: t["target_iops"]))
    wanted = sweeps.select(*keys, F.when(F.col("probe").isNotNull(), F.filter(loads, lambda load: load > 0)).alias("wanted"))
    curves = spread_matrix(systems.select("system").distinct()).select(*keys)
    probe = F.array(F.lit(0).cast("bigint"))
    return numbered_plan(curves.join(wanted, list(keys), "full")
                         .select(*keys, F.explode(F.coalesce("wanted", probe)).alias("iops")))


def numbered_plan(rows: DataFrame) -> DataFrame:
    """Curves and loads to measure as the rows of one test plan per system: `seq` is the order of measuring."""
    s = parse_scenario("scenario_name")
    order = Window.partitionBy("system").orderBy(
        "dedup_ratio", "compression_ratio", s["random_sequential"], s["block_size_kb"], s["read_ratio"].desc(),
        "scenario_name", "iops")
    return rows.select("system", F.row_number().over(order).alias("seq"), "dedup_ratio", "compression_ratio",
                       F.col("scenario_name").alias("scenario"), "iops")


def scenario_names() -> list[str]:
    """The scenarios that the load tool has definitions for."""
    return [f"{pattern}-bs{size}k-read{ratio}"
            for pattern, sizes in (("rand", RANDOM_BLOCK_SIZES_KB), ("seq", SEQUENTIAL_BLOCK_SIZES_KB))
            for size in sizes for ratio in READ_RATIOS]


def campaign_progress(systems: DataFrame, runs: DataFrame, points: DataFrame,
                      keys: Sequence[str] = CURVE_KEY, **params) -> DataFrame:
    """Per system and planned curve: runs, clean points and status (not_started, failed_only, measured).

    The fixed-size plan is exploded onto each system row (a generator, not a
    join), and per-curve counts are reduced before the left joins.
    """
    plan = spread_matrix(systems.select("system").distinct(), **params).select(*keys)
    run_counts = runs.groupBy(*keys).agg(F.count(F.lit(1)).alias("runs"))
    point_counts = points.groupBy(*keys).agg(F.count(F.lit(1)).alias("points"))
    out = (plan.join(run_counts, list(keys), "left").join(point_counts, list(keys), "left")
           .select(*keys, F.coalesce("runs", F.lit(0)).cast("bigint").alias("runs"),
                   F.coalesce("points", F.lit(0)).cast("bigint").alias("points")))
    return out.withColumn("status", F.when(F.col("runs") == 0, F.lit("not_started"))
                          .when(F.col("points") == 0, F.lit("failed_only"))
                          .otherwise(F.lit("measured")))


def sweep_status(runs: DataFrame, extra_pct: float = 5, threshold_pct: float = 5,
                 min_iops: int = 100, latency_gap_ms: float = 20, min_count: int = 10,
                 max_count: int = 20, keys: Sequence[str] = CURVE_KEY) -> DataFrame:
    """Where each curve's adaptive sweep stands and the next load it would measure.

    Phases in sweep order: 'probe' (no max probe yet), 'no_peak' (no probe
    reached a positive load), 'saturation' (a saturation load untried), 'floor'
    (the halving chain names its next load), 'latency_gap' and 'load_gap' (a
    proposed bisection), else 'done'.  Flags: low_range_unexplored when the
    halving walk ended with min_count tests or more, even on a plateau,
    budget_exhausted when the curve has had max_count tests.  The max probe is a
    test too, although it isn't a point of the curve.  All rules read one row per
    curve, so the runs are scanned and shuffled once.
    """
    # What is left for points when the probe has taken its share.
    min_points, max_points = min_count - 1, max_count - 1
    sweeps = _with_gaps(_with_floor(curve_sweeps(runs, keys), threshold_pct, min_iops, min_points),
                        latency_gap_ms, min_points, max_points)
    untried = F.filter(_saturation_steps(extra_pct),
                       lambda s: s["target_iops"].isNotNull() & ~is_tried(s["target_iops"]))
    no_peak = F.col("probe_attempts").isNotNull() & F.col("probe").isNull()
    sweeps = sweeps.withColumn("saturation_next", F.get(untried, F.lit(0))["target_iops"])
    # The max probe, the peak and, if wanted, the load beyond it are measured before the walk.
    before_chain = 3 if extra_pct else 2
    no_load = F.lit(None).cast("bigint")
    rules = [  # (condition, phase, next load), in sweep order
        (F.col("probe_attempts").isNull(), "probe", no_load),
        (no_peak, "no_peak", no_load),
        (F.col("saturation_next").isNotNull(), "saturation", F.col("saturation_next")),
        (F.col("floor.status") == "next", "floor", F.col("floor.target_iops")),
        (F.col("latency_gap.proposed"), "latency_gap", F.col("latency_gap.midpoint_iops")),
        (F.col("load_gap.proposed"), "load_gap", F.col("load_gap.midpoint_iops")),
    ]
    cond, name, value = rules[0]
    phase, target = F.when(cond, F.lit(name)), F.when(cond, value)
    for cond, name, value in rules[1:]:
        phase, target = phase.when(cond, F.lit(name)), target.when(cond, value)
    phase = phase.otherwise(F.lit("done"))
    return sweeps.select(
        *keys, phase.alias("phase"), target.alias("next_target_iops"),
        F.col("point_count").cast("bigint").alias("point_count"),
        no_peak.alias("no_peak"),
        F.coalesce((F.col("floor.status") == "count_reached")
                   | (F.col("floor.status").isin("plateau", "floor")
                      & (F.col("floor.chain_points") + before_chain >= min_count)), F.lit(False))
        .alias("low_range_unexplored"),
        (F.col("point_count") >= max_points).alias("budget_exhausted"))
