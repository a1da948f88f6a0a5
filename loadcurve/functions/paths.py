"""Decoding and encoding of report-tree paths as native Column expressions.

A report tree is laid out as::

    dedup<D>_comp<C>/<S>/<S>-iops<T>_<YYYYMMDD>-<HHMMSS>
    <S> = <rand|seq>-bs<B>k-read<R>

Operators set a run or a whole sweep aside by appending a suffix such as
'.old' or '.001' to its folder.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_SCENARIO_FOLDER = r"^((rand|seq)-bs([0-9]+)k-read([0-9]+))([.]([0-9]+))?\z"
_SCENARIO_EXACT = r"^(rand|seq)-bs[0-9]+k-read[0-9]+\z"
# Whole run path; \3 requires the run folder to repeat the scenario folder's name.
_RUN_PATH = (
    r"^dedup([0-9]+)_comp([0-9]+)/((?:rand|seq)-bs[0-9]+k-read[0-9]+)/\3"
    r"-iops([0-9]+|max)_([0-9]{4})([0-9]{2})([0-9]{2})-([01][0-9]|2[0-3])([0-5][0-9])([0-5][0-9])\z"
)
_STAMP = r"^([0-9]{4})([0-9]{2})([0-9]{2})-([01][0-9]|2[0-3])([0-5][0-9])([0-5][0-9])\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_stamp(stamp: Column | str) -> Column:
    """'YYYYMMDD-HHMMSS' -> TIMESTAMP_NTZ; NULL unless a real calendar date and time."""
    s = _col(stamp)
    def part(i):
        return F.regexp_extract(s, _STAMP, i).try_cast("int")

    ts = F.try_make_timestamp_ntz(part(1), part(2), part(3), part(4), part(5),
                                  F.regexp_extract(s, _STAMP, 6).try_cast("decimal(8,6)"))
    return F.when(s.rlike(_STAMP), ts)


def is_scenario_name(name: Column | str) -> Column:
    """True when the text is exactly '<rand|seq>-bs<digits>k-read<digits>'."""
    return F.coalesce(_col(name).rlike(_SCENARIO_EXACT), F.lit(False))


def parse_scenario(folder: Column | str) -> Column:
    """Scenario folder -> struct(scenario_name, random_sequential, block_size_kb, read_ratio, generation).

    The folder is '<S>' or '<S>.<digits>'; generation is the suffix as an integer,
    0 without a suffix.  Any other folder gives NULL in every field.
    """
    f = _col(folder)
    ok = F.coalesce(f.rlike(_SCENARIO_FOLDER), F.lit(False))
    def g(i):
        return F.regexp_extract(f, _SCENARIO_FOLDER, i)

    return F.struct(
        F.when(ok, g(1)).alias("scenario_name"),
        F.when(ok, g(2)).alias("random_sequential"),
        F.when(ok, g(3).try_cast("int")).alias("block_size_kb"),
        F.when(ok, g(4).try_cast("int")).alias("read_ratio"),
        F.when(ok, F.when(g(6) == "", F.lit(0)).otherwise(g(6).try_cast("int"))).alias("generation"),
    )


def parse_run_path(path: Column | str) -> Column:
    """Run folder path -> struct(valid, dedup_ratio, compression_ratio, scenario_name,
    target_iops, is_max, run_ts).

    Case-sensitive and untrimmed: any extra character makes the path invalid, and
    invalid paths give NULL in every decoded field.
    """
    p = _col(path)
    def g(i):
        return F.regexp_extract(p, _RUN_PATH, i)

    ts = F.try_make_timestamp_ntz(g(5).try_cast("int"), g(6).try_cast("int"), g(7).try_cast("int"),
                                  g(8).try_cast("int"), g(9).try_cast("int"),
                                  g(10).try_cast("decimal(8,6)"))
    valid = F.coalesce(p.rlike(_RUN_PATH), F.lit(False)) & ts.isNotNull()
    return F.struct(
        valid.alias("valid"),
        F.when(valid, g(1).try_cast("int")).alias("dedup_ratio"),
        F.when(valid, g(2).try_cast("int")).alias("compression_ratio"),
        F.when(valid, g(3)).alias("scenario_name"),
        F.when(valid & (g(4) != "max"), g(4).try_cast("bigint")).alias("target_iops"),
        F.when(valid, g(4) == "max").alias("is_max"),
        F.when(valid, ts).alias("run_ts"),
    )


def strip_folder_suffixes(path: Column | str) -> Column:
    """Remove a '.<anything>' suffix from the scenario and run folders of a three-level path.

    Paths with any other number of levels are returned unchanged.
    """
    p = _col(path)
    parts = F.split(p, "/", -1)
    def strip(c):
        return F.regexp_replace(c, r"[.][^/]+\z", "")

    return F.when(
        F.size(parts) == 3,
        F.concat_ws("/", parts.getItem(0), strip(parts.getItem(1)), strip(parts.getItem(2))),
    ).otherwise(p)


def format_run_path(dedup_ratio: Column | str, compression_ratio: Column | str,
                    scenario_name: Column | str, target_iops: Column | str,
                    is_max: Column | str, run_ts: Column | str) -> Column:
    """Inverse of parse_run_path: fields -> 'dedup<D>_comp<C>/<S>/<S>-iops<T>_<YYYYMMDD-HHMMSS>'."""
    s = _col(scenario_name)
    target = F.when(_col(is_max), F.lit("max")).otherwise(_col(target_iops).cast("string"))
    return F.concat(
        F.lit("dedup"), _col(dedup_ratio).cast("string"),
        F.lit("_comp"), _col(compression_ratio).cast("string"),
        F.lit("/"), s, F.lit("/"), s, F.lit("-iops"), target, F.lit("_"),
        # The zoneless time's own text: formatting it as a date would pass through the session's zone.
        F.translate(F.substring(_col(run_ts).cast("string"), 1, 19), " -:", "-"),
    )
