"""loadcurve: load-test analytics on Spark.

Turns raw load-tool totals, per-node performance logs and latency-breakdown
logs into one record per run, cleans run records into load/latency curves and
computes latency cutoffs, peaks, polynomial fits, cross-system comparisons and
the next loads worth measuring -- for every curve at once, as DataFrame
operators.  See README.md for the module map.
"""

__version__ = "0.1.0"
