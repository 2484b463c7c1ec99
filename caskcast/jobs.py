"""Runnable jobs: each takes a session and the folder holding the raw tables.

``data_dir`` holds ``invoice_lines.parquet``, ``store_directory.parquet``,
``name_exclusions.parquet``, ``holiday_calendar.parquet`` and
``products.parquet``.  Jobs that write tables write them under a fresh
folder of the session's checkpoint root (see ``caskcast.session``), so two
runs never share files; the DataFrame returned is read back from what was
written.  The function names are the job names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caskcast.functions import calendar as cal
from caskcast.plans import adjusted_history as adj
from caskcast.plans import analysis as an
from caskcast.plans import features as feat
from caskcast.plans import profiling as prof
from caskcast.plans import quality as qual
from caskcast.plans import forecasting as fc
from caskcast.plans import holiday_models as hol
from caskcast.plans import incremental as inc
from caskcast.plans import late_lines as late
from caskcast.plans import outlook as out
from caskcast.plans import panel as pan
from caskcast.plans import pipeline as pipe
from caskcast.plans import pooled
from caskcast.plans import purchasing as buy
from caskcast.plans import reconciliation as rec
from caskcast.plans import refits
from caskcast.plans import scheduled_runs as runs
from caskcast.plans import selection as sel
from caskcast.operators import fitting
from caskcast.operators.relational import latest_versions
from caskcast.session import new_run_root
from caskcast.streaming import lines as streams
from caskcast.sources import sinks, tables


# ---------------------------------------------------------------- profiling

def preview_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return prof.preview(tables.invoice_lines(spark, data_dir))


def profile_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return prof.profile(tables.invoice_lines(spark, data_dir))


def approx_profile_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return prof.profile(tables.invoice_lines(spark, data_dir), approximate=True)


def top_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    return prof.top_categories(tables.invoice_lines(spark, data_dir))


def top_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    return prof.top_stores(tables.invoice_lines(spark, data_dir))


def top_stores_in_scope(spark: SparkSession, data_dir: str) -> DataFrame:
    return prof.top_stores_in_scope(tables.invoice_lines(spark, data_dir))


def category_year_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return prof.category_year_coverage(tables.invoice_lines(spark, data_dir))


def approx_category_year_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return prof.category_year_coverage(tables.invoice_lines(spark, data_dir), approximate=True)


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return prof.late_arrival_profile(tables.invoice_lines(spark, data_dir))


def duplicate_delivery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return prof.duplicate_delivery_report(tables.invoice_lines(spark, data_dir))


def sampled_category_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return prof.sampled_category_sales(tables.invoice_lines(spark, data_dir))


def approx_heavy_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    return prof.heavy_stores(tables.invoice_lines(spark, data_dir))


# ---------------------------------------------------------------- feature tables

def _inputs(spark: SparkSession, data_dir: str):
    return (tables.invoice_lines(spark, data_dir), tables.store_directory(spark, data_dir),
            tables.name_exclusions(spark, data_dir), tables.holiday_calendar(spark, data_dir))


def stage_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    path = new_run_root(spark, "stage_sales") + "/staged"
    feat.write_staged(feat.stage(tables.invoice_lines(spark, data_dir)), path)
    return feat.read_staged(spark, path)


def audit_staged_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.audit_staged(feat.stage(tables.invoice_lines(spark, data_dir)))


def build_daily_model_input(spark: SparkSession, data_dir: str) -> DataFrame:
    lines, directory, exclusions, holidays = _inputs(spark, data_dir)
    path = new_run_root(spark, "build_daily_model_input") + "/daily"
    feat.write_daily(feat.build_daily(feat.stage(lines), directory, exclusions, holidays), path)
    return feat.read_daily(spark, path)


def daily_model_input(spark: SparkSession, data_dir: str,
                      config: feat.FeatureConfig = feat.FeatureConfig()) -> DataFrame:
    """The daily table as a lazy plan, for jobs that read it without storing it."""
    lines, directory, exclusions, holidays = _inputs(spark, data_dir)
    return feat.build_daily(feat.stage(lines, config), directory, exclusions, holidays, config)


def weekly_model_input(spark: SparkSession, data_dir: str,
                       config: feat.FeatureConfig = feat.FeatureConfig()) -> DataFrame:
    """The weekly table as a lazy plan, straight from the lines: no dense daily rows are made."""
    lines, _, exclusions, holidays = _inputs(spark, data_dir)
    return feat.weekly_direct(feat.stage(lines, config), exclusions, holidays, config)


def audit_model_input(spark: SparkSession, data_dir: str) -> DataFrame:
    lines, directory, exclusions, _ = _inputs(spark, data_dir)
    config = feat.FeatureConfig()
    return feat.audit_sums(feat.named_sums(feat.stage(lines, config), directory, exclusions, config), *config.spine)


def build_weekly_model_input(spark: SparkSession, data_dir: str) -> DataFrame:
    path = new_run_root(spark, "build_weekly_model_input") + "/weekly"
    feat.write_weekly(weekly_model_input(spark, data_dir), path)
    return feat.read_weekly(spark, path)


def weekly_panel_direct(spark: SparkSession, data_dir: str) -> DataFrame:
    path = new_run_root(spark, "weekly_panel_direct") + "/weekly"
    feat.write_weekly(weekly_model_input(spark, data_dir), path)
    return feat.read_weekly(spark, path)


def checked_weekly_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the weekly panel that models may trust and check that no week is missing or repeated."""
    return _checked_panel(spark, data_dir, new_run_root(spark, "checked_weekly_panel"))


def _checked_panel(spark: SparkSession, data_dir: str, root: str) -> DataFrame:
    lines, _, exclusions, holidays = _inputs(spark, data_dir)
    pan.write_panel(pan.build_panel(lines, exclusions, holidays), f"{root}/panel")
    panel = pan.read_panel(spark, f"{root}/panel")
    pan.check_panel(panel)
    return panel


def build_future_regressors(spark: SparkSession, data_dir: str) -> DataFrame:
    lines, _, exclusions, holidays = _inputs(spark, data_dir)
    path = new_run_root(spark, "build_future_regressors") + "/future"
    series = feat.model_series(feat.stage(lines), exclusions)
    feat.write_future(feat.future_regressors(series, holidays), path)
    return feat.read_future(spark, path)


# ---------------------------------------------------------------- data quality

def ingest_invoice_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    root = new_run_root(spark, "ingest_invoice_lines")
    lines = tables.invoice_lines(spark, data_dir)
    return qual.ingest(lines, f"{root}/clean", f"{root}/quarantine")


def quarantine_invalid_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return qual.invalid_lines(tables.invoice_lines(spark, data_dir))


def latest_line_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    return latest_versions(tables.invoice_lines(spark, data_dir))


def daily_sales_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    return qual.daily_latest(latest_versions(tables.invoice_lines(spark, data_dir)))


def store_name_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return qual.store_name_history(tables.invoice_lines(spark, data_dir))


def derive_store_name_map(spark: SparkSession, data_dir: str) -> DataFrame:
    return qual.derive_store_names(tables.invoice_lines(spark, data_dir),
                                   tables.name_exclusions(spark, data_dir),
                                   tables.store_directory(spark, data_dir))


def category_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    return qual.category_variants(tables.invoice_lines(spark, data_dir),
                                  tables.products(spark, data_dir))


def directory_mismatch_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return qual.directory_mismatches(tables.invoice_lines(spark, data_dir),
                                     tables.store_directory(spark, data_dir))


def line_consistency_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return qual.line_consistency(tables.invoice_lines(spark, data_dir))


def catalog_mismatch_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return qual.catalog_mismatches(tables.invoice_lines(spark, data_dir),
                                   tables.products(spark, data_dir))


def exclusion_impact_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return qual.exclusion_impact(feat.stage(tables.invoice_lines(spark, data_dir)),
                                 tables.name_exclusions(spark, data_dir))


def correction_impact_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    return qual.weekly_all_rows_vs_latest(tables.invoice_lines(spark, data_dir))


# ---------------------------------------------------------------- forecasting

def _weekly_table(spark: SparkSession, data_dir: str, root: str,
                  config: feat.FeatureConfig = feat.FeatureConfig(),
                  name: str = "weekly") -> DataFrame:
    """Write the weekly table once under ``root`` and read it back.

    Built by the direct weekly route (equal to rolling up the dense daily
    table, at a seventh of the grid); writing it cuts the lineage, so every
    later stage starts from stored weekly rows.
    """
    lines, _, exclusions, holidays = _inputs(spark, data_dir)
    path = f"{root}/{name}"
    feat.write_weekly(feat.weekly_direct(feat.stage(lines, config), exclusions, holidays, config),
                      path)
    return feat.read_weekly(spark, path)


def _backtest(spark: SparkSession, data_dir: str, label: str):
    root = new_run_root(spark, label)
    weekly = _weekly_table(spark, data_dir, root)
    fc.save_models(fc.train(weekly), f"{root}/models")
    models = fc.load_models(spark, f"{root}/models")
    regressor_rows = fc.window(weekly, fc.HOLDOUT_START, fc.HOLDOUT_END)
    forecasts = fc.forecast_from_models(models, regressor_rows)
    return root, weekly, models, forecasts


def train_sales_models(spark: SparkSession, data_dir: str) -> DataFrame:
    root = new_run_root(spark, "train_sales_models")
    weekly = _weekly_table(spark, data_dir, root)
    fc.save_models(fc.train(weekly), f"{root}/models")
    return fc.public_models(fc.load_models(spark, f"{root}/models"))


def forecast_from_saved_models(spark: SparkSession, data_dir: str) -> DataFrame:
    _, _, _, forecasts = _backtest(spark, data_dir, "forecast_from_saved_models")
    return forecasts


def evaluate_holdout_mape(spark: SparkSession, data_dir: str) -> DataFrame:
    _, weekly, _, forecasts = _backtest(spark, data_dir, "evaluate_holdout_mape")
    return fc.evaluate(fc.matched_holdout(weekly, forecasts))


def interval_coverage_and_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    _, weekly, _, forecasts = _backtest(spark, data_dir, "interval_coverage_and_bias")
    return fc.coverage_and_bias(fc.matched_holdout(weekly, forecasts))


def holdout_wape_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    _, weekly, _, forecasts = _backtest(spark, data_dir, "holdout_wape_by_category")
    return fc.wape_by_category(fc.matched_holdout(weekly, forecasts))


def baseline_mape_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    _, weekly, _, forecasts = _backtest(spark, data_dir, "baseline_mape_comparison")
    model_mape = fc.evaluate(fc.matched_holdout(weekly, forecasts))
    return fc.baseline_comparison(model_mape, weekly, fc.random_walk(weekly),
                                  fc.seasonal_naive(weekly))


def regression_on_calendar_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    root = new_run_root(spark, "regression_on_calendar_flags")
    return fc.calendar_regression(_weekly_table(spark, data_dir, root))


def random_walk_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    root = new_run_root(spark, "random_walk_forecast")
    return fc.random_walk(_weekly_table(spark, data_dir, root))


def seasonal_naive_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    root = new_run_root(spark, "seasonal_naive_forecast")
    return fc.seasonal_naive(_weekly_table(spark, data_dir, root))


def fixed_order_arimax_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    root = new_run_root(spark, "fixed_order_arimax_fit")
    weekly = fc.window(_weekly_table(spark, data_dir, root), "2017-01-02", fc.TRAIN_END)
    return fitting.fit_ar1_models(weekly, feat.SERIES_KEYS, "week_start", "weekly_sales")


def series_without_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Series of the weekly table are exactly the series that get a model."""
    lines, _, exclusions, _ = _inputs(spark, data_dir)
    modelled = feat.model_series(feat.stage(lines), exclusions)
    return fc.series_without_models(lines, modelled)


def _published(spark: SparkSession, data_dir: str, root: str) -> DataFrame:
    holidays = tables.holiday_calendar(spark, data_dir)
    config = feat.extended_config("2025-01-05")
    weekly = _weekly_table(spark, data_dir, root, config, name="weekly_production")
    fc.save_models(fc.train(weekly, "2017-01-02", "2024-12-30"), f"{root}/models_production")
    models = fc.load_models(spark, f"{root}/models_production")
    future = feat.future_regressors(weekly, holidays)
    feat.write_future(future, f"{root}/future_regressors")
    future = feat.read_future(spark, f"{root}/future_regressors")
    published = fc.publish(fc.forecast_from_models(models, future))
    fc.write_published(published, f"{root}/sales_forecast")
    return spark.read.schema(fc.PUBLISHED_SCHEMA).parquet(f"{root}/sales_forecast")


def publish_sales_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return _published(spark, data_dir, new_run_root(spark, "publish_sales_forecast"))


def store_total_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    root = new_run_root(spark, "store_total_forecast")
    return fc.store_totals(_published(spark, data_dir, root))


def published_forecast_tracking(spark: SparkSession, data_dir: str) -> DataFrame:
    root = new_run_root(spark, "published_forecast_tracking")
    published = _published(spark, data_dir, root)
    actuals = _weekly_table(spark, data_dir, root, feat.extended_config("2025-03-09"),
                            name="weekly_actuals")
    return fc.tracking(published, actuals, "2025-01-06", "2025-03-03")


def _fit_with_holidays(spark: SparkSession, data_dir: str, root: str, fits):
    """Fit, save and load the chosen fits; returns the weekly rows with all terms, models, names and forecasts."""
    holidays = tables.holiday_calendar(spark, data_dir)
    names = hol.trained_holidays(holidays)
    weekly = hol.with_terms(_weekly_table(spark, data_dir, root), holidays, names)
    held_out = fc.window(weekly, fc.HOLDOUT_START, hol.LAST_FORECAST)
    models, forecasts = {}, {}
    for fit in fits:
        terms = hol.fit_terms(names)[fit]
        fc.save_models(fc.train(weekly, hol.FIRST_WEEK, regressors=terms), f"{root}/models_{fit}")
        models[fit] = fc.load_models(spark, f"{root}/models_{fit}")
        forecasts[fit] = fc.forecast_from_models(models[fit], held_out, regressors=terms)
    return weekly, names, models, forecasts


def holiday_indicator_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the two-flag models with ones that know named holidays and the time of year."""
    root = new_run_root(spark, "holiday_indicator_model")
    weekly, names, _, forecasts = _fit_with_holidays(spark, data_dir, root, ("flags", "holidays", "seasonal"))
    return hol.compare_fits(weekly, forecasts, names)


def explain_holdout_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the holdout forecasts of the named-holiday models into their parts."""
    root = new_run_root(spark, "explain_holdout_forecast")
    weekly, names, models, _ = _fit_with_holidays(spark, data_dir, root, ("holidays",))
    held_out = fc.window(weekly, fc.HOLDOUT_START, hol.LAST_FORECAST)
    return hol.explain(models["holidays"], held_out, tables.holiday_calendar(spark, data_dir), names)


def adjusted_history_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find one-off weeks and level shifts, and fit models to the histories without them.

    The models, and each series' holdout error with and without the adjustment, are saved
    beside the events (``models_adjusted`` and ``holdout_errors``).
    """
    root = new_run_root(spark, "adjusted_history_models")
    panel = _checked_panel(spark, data_dir, root).where("modelled")
    history = fc.window(panel, pan.FIRST_WEEK, fc.TRAIN_END)
    sinks.replace_table(adj.history_events(history), f"{root}/events")
    events = spark.read.schema(adj.EVENT_SCHEMA).parquet(f"{root}/events")
    forecasts = {}
    for name, weeks in (("plain", history), ("adjusted", adj.adjust_history(history, events))):
        sinks.replace_table(weeks, f"{root}/history_{name}")
        fc.save_models(fc.train(pan.read_panel(spark, f"{root}/history_{name}")), f"{root}/models_{name}")
        forecasts[name] = fc.forecast_from_models(fc.load_models(spark, f"{root}/models_{name}"),
                                                  fc.window(panel, fc.HOLDOUT_START, hol.LAST_FORECAST))
    sinks.replace_table(adj.compare_errors(panel, forecasts["plain"], forecasts["adjusted"]), f"{root}/holdout_errors")
    return events


def best_method_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """From raw lines to a published forecast by each series' best method."""
    root = new_run_root(spark, "best_method_forecast")
    panel = _checked_panel(spark, data_dir, root)
    return sel.publish_best(spark, panel, tables.holiday_calendar(spark, data_dir), root)


def weekly_forecast_runs(spark: SparkSession, data_dir: str, run_dates=runs.RUN_DATES) -> DataFrame:
    """Replay the weekly runs as they would have gone, and put what was sold beside their forecasts."""
    root = new_run_root(spark, "weekly_forecast_runs")
    lines, _, exclusions, holidays = _inputs(spark, data_dir)
    history = runs.continue_runs(spark, lines, exclusions, holidays, root, run_dates)
    return runs.with_actuals(history, _checked_panel(spark, data_dir, root))


def forecast_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast every series, store and category, and make the totals equal the sums of their series."""
    root = new_run_root(spark, "forecast_reconciliation")
    weekly = _weekly_table(spark, data_dir, root, feat.extended_config("2025-01-05"))
    sinks.replace_table(rec.level_panel(weekly), f"{root}/levels")
    levels = spark.read.parquet(f"{root}/levels")
    fc.save_models(fc.train(levels, "2017-01-02", "2024-12-30", keys=rec.LEVEL_KEYS), f"{root}/models")
    models = fc.load_models(spark, f"{root}/models", rec.LEVEL_KEYS)
    future = feat.future_regressors(levels, tables.holiday_calendar(spark, data_dir), keys=rec.LEVEL_KEYS)
    sinks.replace_table(rec.base_forecasts(fc.forecast_from_models(models, future, keys=rec.LEVEL_KEYS)), f"{root}/base")
    return rec.reconcile(spark.read.schema(rec.BASE_SCHEMA).parquet(f"{root}/base"), f"{root}/equations")


def twelve_week_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the total sales of the coming twelve weeks per series and store, with a 90% range."""
    root = new_run_root(spark, "twelve_week_outlook")
    panel = _checked_panel(spark, data_dir, root)
    fc.save_models(fc.train(panel, pan.FIRST_WEEK, pan.LAST_WEEK), f"{root}/models")
    return out.total_outlook(fc.load_models(spark, f"{root}/models"), panel, tables.holiday_calendar(spark, data_dir))


def complete_recent_weeks(spark: SparkSession, data_dir: str, as_of=late.AS_OF) -> DataFrame:
    """Estimate the full sales of the latest weeks, and write the panel that a forecast of that date starts from."""
    root = new_run_root(spark, "complete_recent_weeks")
    lines, _, exclusions, holidays = _inputs(spark, data_dir)
    sinks.replace_table(late.seen_by_age(lines, exclusions, as_of), f"{root}/first_seen")
    seen = spark.read.parquet(f"{root}/first_seen")
    sinks.replace_table(late.estimate_recent(seen, as_of), f"{root}/estimates")
    estimates = spark.read.parquet(f"{root}/estimates")
    pan.write_panel(late.complete_panel(pan.panel_on(seen, as_of, holidays), estimates), f"{root}/panel")
    return estimates


def refresh_stale_models(spark: SparkSession, data_dir: str, models_as_of=refits.MODELS_AS_OF) -> DataFrame:
    """Fit models to the lines loaded before a date, then refit those that later loads made stale."""
    root = new_run_root(spark, "refresh_stale_models")
    lines, _, exclusions, holidays = _inputs(spark, data_dir)
    sinks.replace_table(pan.first_seen(lines, exclusions, [models_as_of, pan.ALL_LOADED], last=fc.TRAIN_END),
                        f"{root}/first_seen")
    seen = spark.read.parquet(f"{root}/first_seen")
    pan.write_panel(pan.panel_on(seen, models_as_of, holidays, last=fc.TRAIN_END), f"{root}/panel")
    fc.save_models(fc.train(pan.read_panel(spark, f"{root}/panel"), pan.FIRST_WEEK, fc.TRAIN_END), f"{root}/models")
    sinks.replace_table(refits.history_changes(seen, models_as_of), f"{root}/changes")
    changes = spark.read.parquet(f"{root}/changes")
    refits.refresh_models(spark, seen, changes, holidays, f"{root}/models", f"{root}/refresh")
    return changes


def pooled_series_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the holdout weeks by one model of all series, beside what was sold."""
    root = new_run_root(spark, "pooled_series_forecast")
    panel = _checked_panel(spark, data_dir, root)
    pooled.train(panel, f"{root}/model")
    held_out = fc.window(panel.where("modelled"), fc.HOLDOUT_START, fc.TRAIN_END + fc.HORIZON * pan.WEEK)
    return pooled.forecast(spark, f"{root}/model", held_out)


def item_purchase_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Turn the published forecast into bottles and cases per store and item."""
    root = new_run_root(spark, "item_purchase_plan")
    totals = buy.forecast_totals(best_method_forecast(spark, data_dir))
    sinks.replace_table(buy.item_mix(tables.invoice_lines(spark, data_dir)), f"{root}/item_mix")
    mix = spark.read.parquet(f"{root}/item_mix")
    sinks.replace_table(buy.series_without_items(totals, mix), f"{root}/series_without_items")
    sinks.replace_table(buy.purchase_plan(totals, mix, tables.products(spark, data_dir)), f"{root}/purchase_plan")
    return spark.read.parquet(f"{root}/purchase_plan")


# ---------------------------------------------------------------- calendars and diagnostics

def daily_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    return cal.daily_calendar(spark, tables.holiday_calendar(spark, data_dir),
                              "2017-01-01", "2024-12-31")


def weekly_calendar_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    return cal.weekly_calendar_flags(spark, tables.holiday_calendar(spark, data_dir))


def holiday_week_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    return cal.holiday_week_indicators(spark, tables.holiday_calendar(spark, data_dir))


def _sparse(spark: SparkSession, data_dir: str):
    lines, _, exclusions, _ = _inputs(spark, data_dir)
    cleaned = feat.clean_lines(feat.stage(lines), exclusions)
    return feat.daily_sums(cleaned), cleaned.select(*feat.SERIES_KEYS).distinct()


def series_sparsity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    root = new_run_root(spark, "series_sparsity_report")
    sums, series = _sparse(spark, data_dir)
    return an.series_sparsity(sums, series, _weekly_table(spark, data_dir, root))


def intermittency_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    root = new_run_root(spark, "intermittency_classes")
    return an.intermittency(_weekly_table(spark, data_dir, root))


def calendar_effect_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    sums, series = _sparse(spark, data_dir)
    calendar = cal.daily_calendar(spark, tables.holiday_calendar(spark, data_dir),
                                  "2017-01-01", "2024-12-31")
    return an.calendar_effects(sums, series, calendar)


def order_weekday_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return an.order_weekdays(feat.stage(tables.invoice_lines(spark, data_dir)))


def category_seasonal_index(spark: SparkSession, data_dir: str) -> DataFrame:
    sums, series = _sparse(spark, data_dir)
    return an.seasonal_index(sums, series)


def approx_sales_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    sums, _ = _sparse(spark, data_dir)
    return an.sales_quantiles(sums)


# ---------------------------------------------------------------- restartable runs

def run_forecast_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    lines, directory, exclusions, holidays = _inputs(spark, data_dir)
    config = pipe.RunConfig(root=new_run_root(spark, "run_forecast_end_to_end"))
    return pipe.run_end_to_end(spark, lines, directory, exclusions, holidays, config)


def refresh_feature_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    lines, directory, exclusions, holidays = _inputs(spark, data_dir)
    root = new_run_root(spark, "refresh_feature_tables")
    return pipe.refresh_features(spark, lines, directory, exclusions, holidays, root)


def resume_model_training(spark: SparkSession, data_dir: str) -> DataFrame:
    root = new_run_root(spark, "resume_model_training")
    weekly = _weekly_table(spark, data_dir, root)
    return fc.public_models(pipe.train_in_groups(spark, weekly, root))


def rolling_origin_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    root = new_run_root(spark, "rolling_origin_backtest")
    return pipe.rolling_origin(spark, _weekly_table(spark, data_dir, root), root)


# ---------------------------------------------------------------- incremental maintenance

def merge_load_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    root = new_run_root(spark, "merge_load_batches")
    return inc.merge_batches(spark, tables.invoice_lines(spark, data_dir), root)


def incremental_daily_refresh(spark: SparkSession, data_dir: str,
                              cutoff=inc.DEFAULT_CUTOFF) -> DataFrame:
    """Initial load of daily totals from lines loaded before ``cutoff``, then the update."""
    root = new_run_root(spark, "incremental_daily_refresh")
    lines = tables.invoice_lines(spark, data_dir)
    path = f"{root}/daily_latest"
    initial = lines.where(F.col("loaded_at") < F.lit(cutoff))
    inc.write_daily_latest(qual.daily_latest(latest_versions(initial)), path, cutoff)
    return inc.refresh_daily(spark, lines, path, f"{root}/staging")


def restate_staged_partitions(spark: SparkSession, data_dir: str,
                              cutoff=inc.DEFAULT_CUTOFF) -> DataFrame:
    """Initial staging of lines loaded before ``cutoff``, then restating touched dates."""
    root = new_run_root(spark, "restate_staged_partitions")
    lines = tables.invoice_lines(spark, data_dir)
    path = f"{root}/staged"
    feat.write_staged(feat.stage(lines.where(F.col("loaded_at") < F.lit(cutoff))), path)
    inc.restate_partitions(lines, path, cutoff)
    return feat.read_staged(spark, path)


# ---------------------------------------------------------------- streams

# The line files of a data folder, as the stream source sees them.
LINES_FILE = "invoice_lines*.parquet"

def stream_ingest_invoice_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    root = new_run_root(spark, "stream_ingest_invoice_lines")
    return streams.ingest_stream(spark, data_dir, root, glob=LINES_FILE)


def stream_daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    root = new_run_root(spark, "stream_daily_sales")
    return streams.daily_totals_stream(spark, data_dir, root, glob=LINES_FILE)


def stream_weekly_sales_late_cutoff(spark: SparkSession, data_dir: str) -> DataFrame:
    root = new_run_root(spark, "stream_weekly_sales_late_cutoff")
    return streams.weekly_late_cutoff_stream(spark, data_dir, root, glob=LINES_FILE)
