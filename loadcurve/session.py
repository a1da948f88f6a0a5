"""Reading the landed tables and locating the shared working folder."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadcurve.schemas import RAW_SCHEMAS


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one landed table '<data_dir>/<name>.parquet' with its declared schema."""
    reader = spark.read
    if name in RAW_SCHEMAS:
        reader = reader.schema(RAW_SCHEMAS[name])
    return reader.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def data_key(data_dir: str) -> str:
    """A short stable name for an input folder, to keep its outputs apart."""
    return hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:12]


def source_key(spark: SparkSession, path: str) -> str:
    """A name for what has landed at `path`, a file or a folder of files, to keep a stream's state by.

    A folder that grows keeps its name. When its first file is replaced, or a single file is, the name
    changes, since what was derived from the old rows no longer holds.
    """
    first = (spark.read.format("binaryFile").load(path)
             .agg(F.min(F.struct("modificationTime", "path", "length"))).first()[0])
    return data_key(f"{path} {first}")


def work_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and materialised tables.

    Taken from the session's 'spark.checkpoint.dir' (the cluster's shared
    checkpoint folder), else from the SparkContext's checkpoint directory.
    Jobs that persist state refuse to run without one rather than falling back
    to a machine-local folder.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "no shared working folder: set spark.checkpoint.dir "
            "(or SparkContext.setCheckpointDir) to a folder every executor can reach")
    return path.rstrip("/")
