"""Delay reports against reference SQL, and the columns that reports read."""

from __future__ import annotations

import pytest
from cleanstar.plans import delay_sql as sql
from cleanstar.plans import rescheduling_reports as rr


def test_site_report_does_not_read_the_reasons(spark, odd):
    plan = rr.reschedulings_by_site_month(spark, odd)._jdf.queryExecution().executedPlan().toString()
    assert "nombre_faena" in plan and "motivo_no_cumplimiento" not in plan
