"""Rescheduling queries against reference SQL on the small and the dirty tables."""

from __future__ import annotations

import pytest

from cleanstar.plans import loads
from cleanstar.plans import purchase_queries as pq
from cleanstar.plans import purchase_sql as psql
from cleanstar.plans import rescheduling_queries as q
from cleanstar.plans import rescheduling_reports as rr
from cleanstar.plans import rescheduling_sql as sql
from tests.compare import assert_same_rows
from tests.conftest import duck_for, sf_dir

CASES = [
    (q.history_extract, sql.HISTORY_EXTRACT_SQL, True),
    (q.reason_imputation, sql.REASON_IMPUTATION_SQL, False),
    (q.reason_mode_by_activity, sql.REASON_MODE_BY_ACTIVITY_SQL, False),
    (q.reason_mode_by_state, sql.REASON_MODE_BY_STATE_SQL, False),
    (loads.reason_dimension_load, sql.REASON_DIMENSION_SQL, False),
    (q.rescheduling_fact, sql.RESCHEDULING_FACT_SQL, False),
    (q.rescheduling_load_counts, sql.RESCHEDULING_LOAD_COUNTS_SQL, False),
    (q.work_order_occurrences, sql.WORK_ORDER_OCCURRENCES_SQL, False),
    (q.first_schedule_per_order, sql.FIRST_SCHEDULE_SQL, False),
    (q.imputation_coverage, sql.IMPUTATION_COVERAGE_SQL, False),
    (q.unimputed_reschedulings, sql.UNIMPUTED_SQL, False),
    (q.orphan_reschedulings, sql.ORPHANS_SQL, False),
    (q.reason_cleaning_yield, sql.REASON_CLEANING_YIELD_SQL, False),
    (q.duplicate_master_numbers, sql.DUPLICATE_MASTER_SQL, False),
    (q.reason_case_variants, sql.CASE_VARIANTS_SQL, False),
    (q.history_repeated_records, sql.REPEATED_RECORDS_SQL, False),
    (q.history_prefix_exclusions, sql.PREFIX_EXCLUSIONS_SQL, False),
    (rr.reschedulings_by_site_month, sql.RESCHEDULINGS_BY_SITE_MONTH_SQL, False),
    (rr.reason_share_by_site, sql.REASON_SHARE_BY_SITE_SQL, False),
    (rr.equipment_reschedule_ranking, sql.EQUIPMENT_RANKING_SQL, False),
    (rr.reschedule_delay_by_activity, sql.DELAY_BY_ACTIVITY_SQL, False),
    (rr.reschedule_gap_days, sql.GAP_DAYS_SQL, False),
    (rr.work_order_last_reason, sql.LAST_REASON_SQL, False),
    (rr.reschedulings_per_work_order, sql.PER_WORK_ORDER_SQL, False),
    (rr.rescheduling_report, sql.REPORT_SQL, False),
    (rr.top_rescheduled_work_orders, sql.TOP_WORK_ORDERS_SQL, True),
    (rr.activity_reschedule_profile, sql.ACTIVITY_PROFILE_SQL, False),
    (rr.master_orders_never_rescheduled, sql.NEVER_RESCHEDULED_SQL, False),
    (rr.work_order_activity_summary, sql.ACTIVITY_SUMMARY_SQL, False),
    (rr.late_arrivals_by_site, sql.LATE_ARRIVALS_SQL, False),
    (rr.reason_trend_by_month, sql.REASON_TREND_SQL, False),
    (loads.reason_dimension_diff, sql.DIMENSION_DIFF_SQL, False),
    (loads.reason_dimension_upsert, sql.DIMENSION_UPSERT_SQL, False),
    (loads.rescheduling_load, sql.RESCHEDULING_FACT_SQL, False),
    (pq.purchase_extract, psql.PURCHASE_EXTRACT_SQL, False),
    (pq.purchase_repeated_lines, psql.REPEATED_LINES_SQL, False),
    (pq.purchase_orphan_lines, psql.ORPHAN_LINES_SQL, False),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("query,reference,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, folder, query, reference, ordered):
    path = sf_dir(folder)
    assert_same_rows(query(spark, path), duck_for(path), reference, ordered)
