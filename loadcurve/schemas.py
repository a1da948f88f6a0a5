"""Declared schemas, field lists and default parameters.

The field lists below must match the text formats the load tool and the
storage telemetry collectors write; they are stated here once, in the order
the tools write them.
"""

from __future__ import annotations

from pyspark.sql import types as T

# A curve is one system's load/latency sweep of one scenario on one data profile.
CURVE_KEY = ["system", "dedup_ratio", "compression_ratio", "scenario_name"]
PROFILE_KEY = ["system", "dedup_ratio", "compression_ratio"]
# The same curve identity without the system, used when systems are compared.
TRIPLE_KEY = ["dedup_ratio", "compression_ratio", "scenario_name"]

# Fields of the load tool's totals line, in the order the tool writes them.
TOTALS_FIELDS = [
    "time", "interval", "iops", "throughput", "blocksize", "read_pct", "resp_time",
    "read_resp", "write_resp", "read_max", "write_max", "resp_stddev", "queue_depth",
    "cpu_sys+u", "cpu_sys",
]
# The thirteen numeric totals kept per run ('cpu_sys+u' is stored as cpu_sys_u).
TOTALS_METRICS = [
    "iops", "throughput", "blocksize", "read_pct", "resp_time", "read_resp",
    "write_resp", "read_max", "write_max", "resp_stddev", "queue_depth",
    "cpu_sys_u", "cpu_sys",
]

# Columns of a per-node performance log sample line, in the order the collector writes them.
NODE_FIELDS = [
    "CPU", "NFS", "CIFS", "HTTP", "storage_iops", "net_in", "net_out", "disk_read",
    "disk_write", "tape_read", "tape_write", "cache_age", "cache_hit", "cp_time",
    "cp_type", "cp_ph", "disk_util", "other", "FCP", "iSCSI", "FCP_in", "FCP_out",
    "iSCSI_in", "iSCSI_out", "NVMeF", "NVMeF_in", "NVMeF_out", "NVMeT", "NVMeT_in",
    "NVMeT_out",
]
# Node fields that are not metrics, and the metrics written as percentages.
NODE_DROPPED = ["cache_age", "cp_type", "cp_ph"]
NODE_PERCENT = ["CPU", "cache_hit", "cp_time", "disk_util"]
NODE_METRICS = [f for f in NODE_FIELDS if f not in NODE_DROPPED]

# Columns of a whole-system latency-breakdown sample line, in the order the collector writes them.
QOS_FIELDS = [
    "qos_policy", "storage_latency", "network_latency", "cluster_latency",
    "data_latency", "disk_latency", "qos_max", "qos_min", "nvram_latency",
    "cloud_latency", "flexcache_latency", "SM_sync_latency", "VA_latency",
    "AV_scan_latency",
]
QOS_METRICS = QOS_FIELDS[1:]

# Default analysis parameters.
THRESHOLDS_MS = (1.0, 2.0, 3.0, 4.0)      # latency cutoffs reported per curve
DEDUP_RATIOS = (1, 3, 5)                  # data profiles of a default campaign
COMPRESSION_RATIOS = (1, 3, 5)
READ_RATIOS = (100, 70, 50, 30, 0)        # read percentages per scenario
RANDOM_BLOCK_SIZES_KB = (4, 8, 16, 32)
SEQUENTIAL_BLOCK_SIZES_KB = (32, 64, 128)
MAX_RETRY = 3
INCREMENTAL_START = 10000
INCREMENTAL_STEP = 10000
EXTRA_PCT = 5
MIN_IOPS = 100
FLOOR_THRESHOLD_PCT = 5.0
LATENCY_GAP_MS = 20.0
MIN_COUNT = 10
MAX_COUNT = 20
MAX_DEGREE = 10
MAX_FIT_ERROR = 100.0
GRID_POINTS = 100

# Raw tables as they land.
RUN_LOGS = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("system", T.StringType()),
    T.StructField("run_path", T.StringType()),
    T.StructField("totals_line", T.StringType()),
    T.StructField("landed_at", T.TimestampNTZType()),
])
NODE_LINES = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("line", T.StringType()),
])
QOS_LINES = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("line", T.StringType()),
])
PLAN_LINES = T.StructType([
    T.StructField("plan_file", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("line", T.StringType()),
])
RESULT_FILES = T.StructType([
    T.StructField("file_path", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("line", T.StringType()),
])

RAW_SCHEMAS = {
    "run_logs": RUN_LOGS,
    "node_lines": NODE_LINES,
    "qos_lines": QOS_LINES,
    "plan_lines": PLAN_LINES,
    "result_files": RESULT_FILES,
}
