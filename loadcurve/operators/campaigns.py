"""When systems were under test, from the start times of their runs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadcurve.operators.ordering import previous_within, total_within

# Warm-up, test and cool-down of a run.
RUN_SECONDS = 30 + 300 + 60
MAX_IDLE = 3600


def seconds(ts: Column) -> Column:
    """Seconds of a zoneless time since 1970, the same in every session time zone."""
    return (F.unix_date(ts.cast("date")) * F.lit(86400).cast("long") + F.hour(ts) * 3600 + F.minute(ts) * 60
            + F.floor(F.second(ts)))


def campaign_sessions(runs: DataFrame, max_idle: int = MAX_IDLE, run_seconds: int = RUN_SECONDS) -> DataFrame:
    """Each system's sessions: from the first of a row of runs to the end of the last.

    A session ends when nothing runs for more than `max_idle` seconds. Runs that overlap keep the system
    busy once. Start times are compared in stretches of time, so a system under test for very long is
    spread over many tasks.
    """
    starts = runs.groupBy("system", "run_ts").agg(F.count("*").alias("runs")).withColumn("at", seconds(F.col("run_ts")))
    since = F.col("at") - F.col("before.at")
    gaps = (previous_within(starts, ["system"], "at", ["at"], "before")
            .withColumn("opens", F.when(since <= run_seconds + max_idle, 0).otherwise(1))
            .withColumn("busy", F.when(F.col("opens") == 0, F.least(since, F.lit(run_seconds))).otherwise(run_seconds)))
    sessions = (total_within(gaps, ["system"], "at", "opens", "session_no").groupBy("system", "session_no")
                .agg(F.min("run_ts").alias("started_at"), F.max("run_ts").alias("last"), F.sum("runs").alias("runs"),
                     F.sum("busy").alias("busy_seconds"), (F.max("at") - F.min("at") + run_seconds).alias("whole")))
    return sessions.select("system", F.col("session_no").cast("int").alias("session_no"), "started_at",
                           (F.col("last") + F.make_dt_interval(secs=F.lit(run_seconds))).alias("ended_at"), "runs",
                           "busy_seconds", (F.col("whole") - F.col("busy_seconds")).alias("idle_seconds"))
