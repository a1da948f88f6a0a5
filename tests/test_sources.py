"""Hard input cases for the readers: mixed CSV headers and dirty test plans.

Every input here is made up for the test.
"""

from __future__ import annotations

import datetime as dt
from loadcurve.sources.testplans import read_test_plan

LINES = "file_path string, line_no int, line string"


def test_dirty_plan_lines(spark):
    plan = "sysB/plans/p.csv"
    rows = [(plan, 1, "\ufeffscenario,iops,dedup_ratio,compression_ratio\r"),
            (plan, 2, "rand_bs4k_read100, 0 ,1,1\r"),
            (plan, 3, ""),
            (plan, 4, "rand-bsXk-read100,5000,1,3"),
            (plan, 5, "seq-bs64k-read0,,5,5"),
            (plan, 6, "seq-bs64k-read0, 7000 ,5,x"),
            (plan, 7, "\r")]
    got = read_test_plan(spark.createDataFrame(rows, "plan_file string, line_no int, line string"))
    out = [(r.seq, r.system, r.dedup_ratio, r.compression_ratio, r.scenario_name, r.target_iops,
            r.is_max) for r in got.orderBy("seq").collect()]
    assert out == [
        (1, "sysB", 1, 1, "rand-bs4k-read100", None, True),
        (2, "sysB", 1, 3, None, 5000, False),
        (3, "sysB", 5, 5, "seq-bs64k-read0", None, None),
        (4, "sysB", 5, None, "seq-bs64k-read0", 7000, False),
    ]
