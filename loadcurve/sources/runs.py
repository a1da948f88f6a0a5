"""Run directories as they land: latest landing, path decoding, totals parsing, run records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loadcurve.functions import (
    parse_run_path,
    parse_scenario,
    strip_folder_suffixes,
    to_number,
)
from loadcurve.schemas import TOTALS_FIELDS

_TOKEN = r"\S+"


def tokens(line: Column | str) -> Column:
    """Split a text line on runs of white space (leading and trailing space ignored)."""
    c = F.col(line) if isinstance(line, str) else line
    return F.regexp_extract_all(c, F.lit(_TOKEN), 0)


def latest_landings(run_logs: DataFrame) -> DataFrame:
    """One row per run_id: its latest landing by landed_at.

    Rows sharing run_id and landed_at are copies, so any of them will do.  The
    top-1 per key is planned as a partial limit before the shuffle.
    """
    w = Window.partitionBy("run_id").orderBy(F.col("landed_at").desc())
    return (run_logs.withColumn("_landing", F.row_number().over(w))
            .where(F.col("_landing") == 1).drop("_landing"))


def totals_metrics(line: Column | str) -> list[Column]:
    """The thirteen numeric fields of a totals line, as named columns.

    The line is split on white space and field k read by position; a field is
    NULL when absent, unparsable or NaN, so a NULL, empty or non-data line gives
    all NULL.  Extra fields are ignored.
    """
    values = F.transform(tokens(line), lambda tok: to_number(tok))
    cols = []
    for pos, name in enumerate(TOTALS_FIELDS):
        if name in ("time", "interval"):
            continue
        out = "cpu_sys_u" if name == "cpu_sys+u" else name
        cols.append(F.get(values, pos).alias(out))
    return cols


def parse_totals(run_logs: DataFrame) -> DataFrame:
    """Per run_id (latest landing): the thirteen totals metrics as doubles."""
    return latest_landings(run_logs).select("run_id", *totals_metrics("totals_line"))


def parse_run_paths(run_logs: DataFrame) -> DataFrame:
    """One row per distinct run_path with its decoded fields (NULL when invalid)."""
    return (run_logs.select("run_path").distinct()
            .select("run_path", parse_run_path("run_path").alias("p"))
            .select("run_path", "p.*"))


def parse_scenario_folders(run_logs: DataFrame) -> DataFrame:
    """One row per distinct scenario folder (second path level) with its decoded fields."""
    parts = F.split("run_path", "/", -1)
    return (run_logs.where(F.size(parts) >= 2)
            .select(parts.getItem(1).alias("scenario_folder")).distinct()
            .select("scenario_folder", parse_scenario("scenario_folder").alias("s"))
            .select("scenario_folder", "s.*"))


def _suffix_generation(path: Column) -> Column:
    """Generation of the scenario folder: digits after its first '.', 0 without one."""
    folder = F.split(path, "/", -1).getItem(1)
    suffix = F.regexp_extract(folder, r"^[^.]*[.](.+)\z", 1)
    return (F.when(~folder.contains("."), F.lit(0))
            .when(suffix.rlike(r"^[0-9]+\z"), suffix.try_cast("int")))


def discover_runs(run_logs: DataFrame) -> DataFrame:
    """Every landed run directory (latest landing) with its status and keys.

    status is 'current' for a valid path, 'set_aside' when the path becomes
    valid once '.<suffix>' is removed from the scenario folder, the run folder or
    both (the documented way to exclude runs), and 'malformed' otherwise.  The
    latest totals line rides along for the jobs that parse it.
    """
    latest = latest_landings(run_logs)
    as_is = parse_run_path("run_path")
    stripped = parse_run_path(strip_folder_suffixes("run_path"))
    status = (F.when(as_is.getField("valid"), F.lit("current"))
              .when(stripped.getField("valid"), F.lit("set_aside"))
              .otherwise(F.lit("malformed")))
    return (latest
            .select("run_id", "system", "run_path", "totals_line", status.alias("status"),
                    stripped.alias("k"))
            .select("run_id", "system", "run_path", "status",
                    "k.dedup_ratio", "k.compression_ratio", "k.scenario_name",
                    "k.target_iops", "k.is_max", "k.run_ts",
                    F.when(F.col("status") != "malformed", _suffix_generation(F.col("run_path")))
                    .cast("int").alias("generation"),
                    "totals_line"))


def run_records(run_logs: DataFrame) -> DataFrame:
    """One record per run of the current report.

    Latest landing per run_id, kept when its path is valid; keys from the path,
    scenario fields from the scenario name, metrics from the totals line.
    """
    p = parse_run_path("run_path")
    decoded = (latest_landings(run_logs)
               .select("run_id", "system", "totals_line", p.alias("p"))
               .where(F.col("p.valid")))
    s = parse_scenario(F.col("p.scenario_name"))
    return decoded.select(
        "run_id", "system", "p.dedup_ratio", "p.compression_ratio", "p.scenario_name",
        s.getField("random_sequential").alias("random_sequential"),
        s.getField("block_size_kb").alias("block_size_kb"),
        s.getField("read_ratio").alias("read_ratio"),
        "p.target_iops", "p.is_max", "p.run_ts",
        *totals_metrics("totals_line"),
    )
