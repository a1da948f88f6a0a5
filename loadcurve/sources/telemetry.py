"""Raw telemetry log lines -> typed samples.

Lines can be delivered twice; a line's identity is (run_id, file_name, line_no)
for node logs and (run_id, line_no) for latency-breakdown logs, and rows sharing
an identity are exact copies.  De-duplicating whole rows therefore drops exactly
the repeated deliveries, and shuffles on the full line, so one run with a huge log
is spread over many tasks rather than landing on one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loadcurve.functions import latency_to_ms, parse_percent, to_number
from loadcurve.schemas import NODE_DROPPED, NODE_FIELDS, NODE_PERCENT, QOS_FIELDS
from loadcurve.sources.runs import tokens

# '<anything>-<digits>_sysstat-x.log': the digits are the node id.
NODE_FILE_PATTERN = r"^.*-([0-9]+)_sysstat-x[.]log\z"


def node_id(file_name: Column | str) -> Column:
    """Node id from a node log's file name (leading zeros kept); NULL when it has none."""
    f = F.col(file_name) if isinstance(file_name, str) else file_name
    return F.when(f.rlike(NODE_FILE_PATTERN), F.regexp_extract(f, NODE_FILE_PATTERN, 1))


def node_sample_lines(node_lines: DataFrame) -> DataFrame:
    """Distinct sample lines (containing '%') of files that carry a node id, with the node id.

    A line is kept when no copy stands before it.  Few lines are delivered twice, so
    `distinct`, which first looks for copies among the lines that each task reads, would
    hold nearly all of them in memory there and save no shuffling.  Half of a line is
    padding between its columns, most of which is dropped before lines are moved.
    """
    columns = ["run_id", "file_name", "line_no", "line"]
    copies = Window.partitionBy(*columns).orderBy("line_no")
    return (node_lines
            .where(F.col("line").contains("%") & F.col("file_name").rlike(NODE_FILE_PATTERN))
            .withColumn("line", F.replace(F.replace("line", F.lit(" " * 4), F.lit(" ")), F.lit(" " * 2), F.lit(" ")))
            .select(*columns, F.lag(F.lit(True)).over(copies).alias("_repeated"))
            .where(F.col("_repeated").isNull()).drop("_repeated")
            .withColumn("node", node_id("file_name")))


def node_columns(line: Column | str) -> list[Column]:
    """The 27 metric columns of a node sample line, by position.

    The line's tokens are parsed once as an array (percent fields with their '%'
    removed) and each metric is picked from it by position.
    """
    percent = [i for i, name in enumerate(NODE_FIELDS) if name in NODE_PERCENT]
    values = F.transform(tokens(line), lambda tok, i: F.when(
        i.isin(percent), parse_percent(tok)).otherwise(to_number(tok)))
    return [F.get(values, pos).alias(name)
            for pos, name in enumerate(NODE_FIELDS) if name not in NODE_DROPPED]


def parse_node_samples(node_lines: DataFrame) -> DataFrame:
    """One typed row per distinct node sample line: run_id, file_name, node, line_no, 27 metrics."""
    return node_sample_lines(node_lines).select(
        "run_id", "file_name", "node", "line_no", *node_columns("line"))


def qos_sample_lines(qos_lines: DataFrame) -> DataFrame:
    """Distinct whole-system sample lines (containing 'total-')."""
    return (qos_lines.where(F.col("line").contains("total-"))
            .select("run_id", "line_no", "line").distinct())


def qos_columns(line: Column | str) -> list[Column]:
    """The 13 latency components of a whole-system sample line, in milliseconds.

    Tokens are converted once as an array and each component picked by position.
    """
    values = F.transform(tokens(line), lambda tok: latency_to_ms(tok))
    return [F.get(values, pos).alias(name) for pos, name in enumerate(QOS_FIELDS) if pos >= 1]


def parse_qos_samples(qos_lines: DataFrame) -> DataFrame:
    """One typed row per distinct whole-system sample line: run_id, line_no, 13 latencies in ms."""
    return qos_sample_lines(qos_lines).select("run_id", "line_no", *qos_columns("line"))
