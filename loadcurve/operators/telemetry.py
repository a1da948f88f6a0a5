"""Telemetry aggregates: per-run and per-node means over active samples.

Aggregates are algebraic (sums and counts), so Spark combines them map-side
before the shuffle: a run whose collector was never stopped and holds a large
share of all lines costs one partial row per task, not one task for all of it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loadcurve.schemas import CURVE_KEY, NODE_METRICS, PROFILE_KEY, QOS_METRICS


def is_active(gate: str) -> Column:
    """A sample is active unless its gate is exactly 0; a missing gate counts as active."""
    return ~F.col(gate).eqNullSafe(0)


def node_means_wide(samples: DataFrame) -> DataFrame:
    """Per (run_id, node): the mean of each of the 27 metrics over active samples, and their count."""
    active = is_active("storage_iops")
    return samples.groupBy("run_id", "node").agg(
        *[F.avg(F.when(active, F.col(m))).alias(m) for m in NODE_METRICS],
        F.count(F.when(active, F.lit(1))).alias("active_samples"))


def qos_means_wide(samples: DataFrame) -> DataFrame:
    """Per run_id: the mean of each of the 13 latency components over active samples (ms)."""
    active = is_active("storage_latency")
    return samples.groupBy("run_id").agg(
        *[F.avg(F.when(active, F.col(m))).alias(m) for m in QOS_METRICS],
        F.count(F.when(active, F.lit(1))).alias("active_samples"))


def _long(wide: DataFrame, keys: list[str], metrics: list[str], value: str) -> DataFrame:
    pairs = F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias(value))
                      for m in metrics])
    return wide.select(*keys, F.inline(pairs), "active_samples")


def node_averages(samples: DataFrame) -> DataFrame:
    """One row per (run_id, node, metric): mean_value and the node's active sample count."""
    return _long(node_means_wide(samples), ["run_id", "node"], NODE_METRICS, "mean_value")


def qos_averages(samples: DataFrame) -> DataFrame:
    """One row per (run_id, metric): mean_ms and the run's active sample count."""
    return _long(qos_means_wide(samples), ["run_id"], QOS_METRICS, "mean_ms")


def node_entries(wide: DataFrame) -> Column:
    """Array of ('<node>_<metric>', mean) entries of one (run_id, node) row."""
    return F.array(*[F.struct(F.concat(F.col("node"), F.lit(f"_{m}")).alias("key"),
                              F.col(m).cast("double").alias("value")) for m in NODE_METRICS])


def pivot_nodes(wide: DataFrame) -> DataFrame:
    """Per run_id: sorted node ids and a map '<node>_<metric>' -> mean (NULL means kept)."""
    return (wide.groupBy("run_id")
            .agg(F.array_sort(F.collect_list("node")).alias("nodes"),
                 F.map_from_entries(F.array_sort(F.flatten(F.collect_list(node_entries(wide)))))
                 .alias("node_means")))


def qos_map(wide: DataFrame) -> DataFrame:
    """Per run_id: a map from each latency component's name to its mean (ms)."""
    entries = F.array(*[F.struct(F.lit(m).alias("key"), F.col(m).cast("double").alias("value"))
                        for m in QOS_METRICS])
    return wide.select("run_id", F.map_from_entries(entries).alias("qos_means"))


def sample_counts(node_samples: DataFrame, qos_samples: DataFrame) -> DataFrame:
    """Per run and log: samples read, idle samples (gate exactly 0) and active samples."""
    node = (node_samples.groupBy("run_id", "node")
            .agg(F.count(F.lit(1)).alias("samples"),
                 F.count(F.when(F.col("storage_iops") == 0, F.lit(1))).alias("idle"))
            .select("run_id", F.lit("node").alias("source"), "node", "samples", "idle"))
    qos = (qos_samples.groupBy("run_id")
           .agg(F.count(F.lit(1)).alias("samples"),
                F.count(F.when(F.col("storage_latency") == 0, F.lit(1))).alias("idle"))
           .select("run_id", F.lit("qos").alias("source"), F.lit(None).cast("string").alias("node"),
                   "samples", "idle"))
    return (node.unionByName(qos)
            .withColumn("active", F.col("samples") - F.col("idle")))


def latency_quantiles(qos_samples: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per run: approximate median and 99th percentile of active storage latency, exact count/min/max.

    percentile_approx keeps a mergeable quantile summary per task, so a run
    with very many samples never needs all its values in one place; with the
    default accuracy the rank error is at most n / accuracy.
    """
    active = qos_samples.where(is_active("storage_latency") & F.col("storage_latency").isNotNull())
    q = F.percentile_approx("storage_latency", [0.5, 0.99], accuracy)
    return (active.groupBy("run_id")
            .agg(F.count(F.lit(1)).alias("samples"), q.alias("_q"),
                 F.min("storage_latency").alias("min_ms"), F.max("storage_latency").alias("max_ms"))
            .select("run_id", "samples", F.col("_q")[0].alias("p50_ms"),
                    F.col("_q")[1].alias("p99_ms"), "min_ms", "max_ms"))


def load_bottlenecks(points: DataFrame, node_samples: DataFrame, qos_samples: DataFrame) -> DataFrame:
    """Each curve point with its largest latency component and its busiest node.

    Ties go to the component named first and to the smallest node id. Samples are reduced to one
    row per run before they meet the points.
    """
    parts = [m for m in QOS_METRICS if m != "storage_latency"]
    largest = F.array_max(F.array(*[
        F.when(F.col(m) > 0, F.struct(F.col(m).alias("ms"), F.lit(-i).alias("place"), F.lit(m).alias("name")))
        for i, m in enumerate(parts)]))
    qos = (qos_means_wide(qos_samples).select("run_id", "storage_latency", largest.alias("top")))
    nodes = (node_means_wide(node_samples).where(F.col("CPU").isNotNull()).groupBy("run_id")
             .agg(F.min(F.struct((-F.col("CPU")).alias("idle"), "node")).alias("busiest")))
    return (points.join(qos, "run_id", "left").join(nodes, "run_id", "left")
            .select(*points.columns, "storage_latency", F.col("top.name").alias("top_component"),
                    F.col("top.ms").alias("top_ms"), F.col("busiest.node").alias("busiest_node"),
                    (-F.col("busiest.idle")).alias("busiest_cpu")))


def run_metrics(node_samples: DataFrame, qos_samples: DataFrame) -> DataFrame:
    """All telemetry means of each run as rows: the latency components, and '<node>_<metric>' for each node."""
    qos = qos_averages(qos_samples).select("run_id", "metric", F.col("mean_ms").alias("value"))
    return qos.unionByName(node_averages(node_samples).select(
        "run_id", F.concat("node", F.lit("_"), "metric").alias("metric"), F.col("mean_value").alias("value")))


def latency_drivers(points: DataFrame, metrics: DataFrame, least: float = 1e-9) -> DataFrame:
    """How closely each metric follows latency over all of a system's points, by Pearson's coefficient.

    It is NULL where a metric, or latency, is the same on all points but for a share of `least`.
    """
    both = (points.where(F.col("resp_time").isNotNull()).select("system", "run_id", "resp_time").join(metrics, "run_id")
            .withColumn("latency", F.when(F.col("value").isNotNull(), F.col("resp_time"))))

    def varies(c: str) -> Column:
        return F.max(c) - F.min(c) > least * F.greatest(F.abs(F.max(c)), F.abs(F.min(c)))

    # The built-in coefficient fails on a metric that doesn't vary.
    correlation = F.try_divide(F.covar_pop("value", "latency"), F.stddev_pop("value") * F.stddev_pop("latency"))
    return both.groupBy("system", "metric").agg(
        F.count("value").alias("points"), F.when(varies("value") & varies("latency"), correlation).alias("correlation"))


def steady_averages(samples: DataFrame, steps: int = 1000, evidence: float = 8.0) -> DataFrame:
    """Each run's latency means over all active samples and over those after its warm-up.

    A run's log is cut into at most `steps` steps of equally many lines. The warm-up ends after the
    step that best splits storage latency into two levels, judged by running sums. There is none if
    that step lies in the second half of the samples, or if the split explains no more than
    `evidence` * ln(samples) times the variance left over for each sample. Lines are summed by step
    before they meet, so a run with very many samples is spread over tasks.
    """
    active = samples.where(is_active("storage_latency"))
    spans = samples.groupBy("run_id").agg(F.min("line_no").alias("first_line"), F.max("line_no").alias("last_line"))
    step = F.floor((F.col("line_no") - F.col("first_line")) / F.ceil((F.col("last_line") - F.col("first_line") + 1) / steps))
    by_step = (active.join(spans, "run_id").groupBy("run_id", step.alias("step")).agg(
        F.count(F.lit(1)).alias("rows"), F.count("storage_latency").alias("n"), F.sum(F.col("storage_latency") ** 2).alias("squares"), F.max("line_no").alias("line_no"),
        *[F.struct(F.sum(m).alias("sum"), F.count(m).alias("n")).alias(m) for m in QOS_METRICS]))
    run = Window.partitionBy("run_id")
    so_far = run.orderBy("step").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    total, n, before = F.sum("storage_latency.sum"), F.sum("n"), F.col("n_before")
    mean_of_all = F.try_divide("total", "samples")
    between = F.try_divide((F.col("sum_before") - before * mean_of_all) ** 2 * F.col("samples"),
                           before * (F.col("samples") - before))
    spread = F.col("all_squares") - F.col("total") * mean_of_all
    shifts = (between > 1e-9 * F.col("all_squares")) & (
        between * (F.col("samples") - 2) > evidence * F.log("samples") * (spread - between))
    best = F.max(F.when(shifts, F.struct(between.alias("between"), (before * 2 <= F.col("samples")).alias("early"), "step"))).over(run)
    marked = (by_step.select("*", n.over(so_far).alias("n_before"), total.over(so_far).alias("sum_before"),
                             n.over(run).alias("samples"), total.over(run).alias("total"), F.sum("squares").over(run).alias("all_squares"))
              .withColumn("cut", F.when(best["early"], best["step"])))
    warm = F.coalesce(F.col("step") <= F.col("cut"), F.lit(False))

    def mean(m: str, rows: Column) -> Column:
        return F.try_divide(F.sum(F.when(rows, F.col(m)["sum"])), F.sum(F.when(rows, F.col(m)["n"])))

    means = marked.groupBy("run_id").agg(
        F.sum("rows").alias("active_samples"), F.coalesce(F.sum(F.when(warm, F.col("rows"))), F.lit(0)).alias("warmup_samples"),
        F.max(F.when(warm, F.col("line_no"))).alias("warmup_end_line"),
        *[F.struct(F.lit(m).alias("metric"), mean(m, F.lit(True)).alias("mean_ms"), mean(m, ~warm).alias("steady_ms")).alias(m)
          for m in QOS_METRICS])
    return means.select("run_id", F.inline(F.array(*QOS_METRICS)), "active_samples", "warmup_samples", "warmup_end_line")


def latency_sketches(samples: DataFrame, size: int = 1000) -> DataFrame:
    """One KLL sketch of active storage latency per run, to be merged into quantiles of any group of runs."""
    active = samples.where(is_active("storage_latency") & F.col("storage_latency").isNotNull())
    return active.groupBy("run_id").agg(F.kll_sketch_agg_double("storage_latency", size).alias("sketch"))


def latency_levels(points: DataFrame, sketches: DataFrame, quantiles: Sequence[float] = (0.5, 0.9, 0.99),
                   size: int = 1000) -> DataFrame:
    """Latency quantiles of every run, curve, data profile and system, from the runs' sketches.

    Each level merges the sketches of the level below, so no sample is read again. A value's rank is
    within 1 % of the samples of the one asked for; sketches draw at random, so reruns may differ by that.
    """
    key = [*CURVE_KEY, "run_id"]
    levels = {"run": key, "curve": CURVE_KEY, "profile": PROFILE_KEY, "system": ["system"]}
    merged, parts = points.select(*key).join(sketches, "run_id"), []
    for level, keys in levels.items():
        if level != "run":
            merged = merged.groupBy(*keys).agg(F.kll_merge_agg_double("sketch", size).alias("sketch"))
        parts.append(merged.select(F.lit(level).alias("level"), *[
            (F.col(k) if k in keys else F.lit(None).cast(points.schema[k].dataType)).alias(k) for k in key], "sketch"))
    rows = parts[0]
    for part in parts[1:]:
        rows = rows.unionByName(part)
    return rows.select("level", *key, F.kll_sketch_get_n_double("sketch").alias("samples"), *[
        F.kll_sketch_get_quantile_double("sketch", F.lit(float(q))).alias(f"p{q * 100:g}_ms") for q in quantiles])
