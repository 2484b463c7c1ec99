"""Physical plans: filters reach the scan, bounded tables are broadcast, nothing pairs all rows."""

from __future__ import annotations

import contextlib
import io
import tempfile

from caskcast import jobs
from caskcast.plans import features as feat
from caskcast.plans import profiling as prof
from caskcast.sources import tables


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="extended")
    return out.getvalue().split("== Physical Plan ==")[-1]


def test_date_bounds_are_pushed_into_the_scan(spark, small_dir):
    staged = feat.stage(tables.invoice_lines(spark, small_dir))
    plan = plan_of(staged)
    assert "PushedFilters" in plan and "GreaterThanOrEqual(date,2017-01-01)" in plan
    assert "LessThanOrEqual(date,2024-12-31)" in plan
    top = plan_of(prof.top_categories(tables.invoice_lines(spark, small_dir)))
    assert "GreaterThanOrEqual(date,2020-01-01)" in top
    assert "TakeOrderedAndProject" in top


def test_scans_read_only_needed_columns(spark, small_dir):
    plan = plan_of(prof.top_categories(tables.invoice_lines(spark, small_dir)))
    schema_line = [line for line in plan.splitlines() if "ReadSchema" in line][0]
    assert "item_description" not in schema_line and "invoice_line_id" not in schema_line


def test_dense_daily_plan_has_no_cartesian_product(spark, small_dir):
    plan = plan_of(jobs.daily_model_input(spark, small_dir))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "BroadcastHashJoin" in plan and "Generate explode" in plan


def test_weekly_direct_and_future_grid_have_no_cartesian_product(spark, small_dir):
    lines, _, exclusions, holidays = jobs._inputs(spark, small_dir)
    weekly = feat.weekly_direct(feat.stage(lines), exclusions, holidays)
    future = feat.future_regressors(feat.model_series(feat.stage(lines), exclusions), holidays)
    for df in (weekly, future):
        plan = plan_of(df)
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_daily_table_reads_the_lines_once_and_shuffles_only_sparse_rows(spark, small_dir):
    plan = jobs.daily_model_input(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("invoice_lines.parquet") == 1
    after_filling = plan[:plan.index("Generate explode(CASE WHEN")]
    assert "Exchange hashpartitioning" not in after_filling and "SortMergeJoin" not in after_filling
