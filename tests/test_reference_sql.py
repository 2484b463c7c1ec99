"""Each job against the reference SQL stated beside it, run by DuckDB on the same tables."""

from __future__ import annotations

import os

import pytest

from caskcast import jobs
from caskcast.functions import calendar as cal
from caskcast.plans import analysis as an
from caskcast.plans import features as feat
from caskcast.plans import profiling as prof
from caskcast.plans import quality as qual
from conftest import data_root
from oracle import assert_same_rows

CHEAP = [
    ("profile_sales", prof.PROFILE_SALES_SQL),
    ("top_categories", prof.TOP_CATEGORIES_SQL),
    ("top_stores", prof.TOP_STORES_SQL),
    ("top_stores_in_scope", prof.TOP_STORES_IN_SCOPE_SQL),
    ("category_year_coverage", prof.CATEGORY_YEAR_COVERAGE_SQL),
    ("late_arrival_profile", prof.LATE_ARRIVAL_PROFILE_SQL),
    ("duplicate_delivery_report", prof.DUPLICATE_DELIVERY_REPORT_SQL),
    ("approx_heavy_stores", prof.APPROX_HEAVY_STORES_SQL),
    ("audit_staged_sales", feat.AUDIT_STAGED_SALES_SQL),
    ("audit_model_input", feat.AUDIT_MODEL_INPUT_SQL),
    ("quarantine_invalid_lines", qual.QUARANTINE_SQL),
    ("latest_line_versions", qual.LATEST_LINE_VERSIONS_SQL),
    ("daily_sales_latest", qual.DAILY_SALES_LATEST_SQL),
    ("store_name_history", qual.STORE_NAME_HISTORY_SQL),
    ("derive_store_name_map", qual.DERIVE_STORE_NAME_MAP_SQL),
    ("category_name_variants", qual.CATEGORY_NAME_VARIANTS_SQL),
    ("directory_mismatch_report", qual.DIRECTORY_MISMATCH_REPORT_SQL),
    ("line_consistency_check", qual.LINE_CONSISTENCY_CHECK_SQL),
    ("catalog_mismatch_report", qual.CATALOG_MISMATCH_REPORT_SQL),
    ("exclusion_impact_report", qual.EXCLUSION_IMPACT_REPORT_SQL),
    ("correction_impact_weekly", qual.CORRECTION_IMPACT_WEEKLY_SQL),
    ("daily_calendar", cal.DAILY_CALENDAR_SQL),
    ("weekly_calendar_flags", cal.WEEKLY_CALENDAR_FLAGS_SQL),
    ("holiday_week_indicators", cal.HOLIDAY_WEEK_INDICATORS_SQL),
    ("order_weekday_profile", an.ORDER_WEEKDAY_PROFILE_SQL),
    ("category_seasonal_index", an.CATEGORY_SEASONAL_INDEX_SQL),
    ("calendar_effect_summary", an.CALENDAR_EFFECT_SUMMARY_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name, sql", CHEAP, ids=[c[0] for c in CHEAP])
def test_job_matches_reference_sql(spark, folder, name, sql):
    data_dir = os.path.join(data_root(), folder)
    assert_same_rows(getattr(jobs, name)(spark, data_dir), data_dir, sql)


def test_staged_table_and_restatement(spark, small_dir):
    assert_same_rows(jobs.stage_sales(spark, small_dir), small_dir, feat.STAGE_SALES_SQL)
    assert_same_rows(jobs.restate_staged_partitions(spark, small_dir), small_dir,
                     feat.STAGE_SALES_SQL)


def test_dense_daily_table(spark, small_dir):
    daily = jobs.daily_model_input(spark, small_dir)
    assert daily.count() == daily.select("store_number", "category_name").distinct().count() * 2922
    audit = jobs.audit_model_input(spark, small_dir)
    assert audit.where("total_rows <> 2922").count() == 0
