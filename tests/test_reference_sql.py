"""Every job with reference SQL returns the rows its DuckDB statement states."""

from __future__ import annotations

import pytest

from loadcurve.plans import curves, fitting, reports, sweeps, telemetry, testplans
from loadcurve.streaming import landings
from loadcurve.streaming import runs as run_stream
from loadcurve.streaming import summaries as summary_stream
from loadcurve.streaming import telemetry as telemetry_stream
from tests.helpers import assert_same_rows, data_dirs, duck

JOBS = {name: (getattr(module, name), sql)
        for module in (curves, telemetry, sweeps, testplans, reports, fitting, landings,
                       run_stream, summary_stream, telemetry_stream)
        for name, sql in module.REFERENCE_SQL.items()}


@pytest.mark.parametrize("data_dir", data_dirs())
@pytest.mark.parametrize("name", sorted(JOBS))
def test_matches_reference_sql(spark, name, data_dir):
    job, sql = JOBS[name]
    expected = duck(data_dir).sql(sql).df()
    assert_same_rows(job(spark, data_dir), expected)
