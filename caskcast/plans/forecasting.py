"""Training, forecasting, scoring and publishing the weekly series models.

The backtest fits every series on weeks up to a cut-off and scores twelve
weeks after it by MAPE against the held-out actuals; the production run
refits on all history and publishes twelve future weeks with 90% bounds.
Baselines (least squares on the calendar flags, the random walk and the
seasonal naive forecast) are pure Spark aggregations and joins.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from caskcast.functions.dates import DateLike, as_date, date_lit
from caskcast.functions.text import round2
from caskcast.operators import fitting
from caskcast.operators.relational import check_periods
from caskcast.sources import sinks
from caskcast.sources.schemas import SERIES_KEYS

REGRESSORS = ("has_holiday", "has_payday")
TRAIN_START = dt.date(2017, 1, 1)
TRAIN_END = dt.date(2024, 9, 30)
HOLDOUT_START = dt.date(2024, 10, 7)
HOLDOUT_END = dt.date(2024, 12, 30)
HORIZON = 12


def window(weekly: DataFrame, start: DateLike, end: DateLike) -> DataFrame:
    """Weekly rows with week_start inside an inclusive range."""
    return weekly.where(F.col("week_start").between(date_lit(start), date_lit(end)))


# ---------------------------------------------------------------- holiday effects

def holiday_names(holidays: DataFrame, region: str = "US") -> list[str]:
    """Names of a region's holidays (the calendar is a small, fixed-size table)."""
    rows = (holidays.where(F.col("region") == region).select("holiday_name").distinct()
            .orderBy("holiday_name").collect())
    return [r["holiday_name"] for r in rows]


def holiday_columns(names: Sequence[str]) -> list[str]:
    return [f"hol_{n}" for n in names]


def with_holiday_indicators(df: DataFrame, holidays: DataFrame, region: str,
                            names: Sequence[str]) -> DataFrame:
    """Add one 0/1 column per named holiday: 1 when the Monday week holds its date.

    Actual and observed dates both count.  The indicator table has one row
    per holiday week of the calendar, so it is broadcast; the pivot is given
    its values, so no extra pass discovers them.
    """
    from caskcast.functions.dates import week_start
    weeks = (holidays.where(F.col("region") == region)
             .select(week_start("holiday_date").alias("week_start"), "holiday_name").distinct())
    wide = (weeks.groupBy("week_start").pivot("holiday_name", list(names))
            .agg(F.lit(1)))
    cols = holiday_columns(names)
    wide = wide.select("week_start", *[F.col(f"`{n}`").alias(c) for n, c in zip(names, cols)])
    out = df.join(F.broadcast(wide), "week_start", "left")
    return out.fillna(0, subset=cols).select(
        *df.columns, *[F.col(c).cast("int").alias(c) for c in cols])


# ---------------------------------------------------------------- models

def train(weekly: DataFrame, start: DateLike = TRAIN_START, end: DateLike = TRAIN_END,
          keys: Sequence[str] = SERIES_KEYS, regressors: Sequence[str] = REGRESSORS,
          horizon: int = HORIZON, order: tuple[int, int, int] | None = None,
          holiday_region: str = "US", partitions: int | None = None,
          holidays: DataFrame | None = None) -> DataFrame:
    """Fit one automatically ordered ARIMA model with regressors per series.

    With a ``holidays`` calendar, one indicator per named holiday of
    ``holiday_region`` joins the regressors (columns ``hol_<name>``);
    indicators that duplicate ``has_holiday`` or never occur are dropped
    per series by the rank check of the fit.

    A series with a missing or repeated week is an error, since its other
    weeks would be fitted as neighbours.  A table that says which series are
    ``modelled`` has only those fitted.
    """
    panel = window(weekly, start, end)
    if "modelled" in panel.columns:
        panel = panel.where("modelled")
    check_periods(panel, keys, "week_start", 7)
    regs = list(regressors)
    if holidays is not None:
        names = holiday_names(holidays, holiday_region)
        panel = with_holiday_indicators(panel, holidays, holiday_region, names)
        regs += holiday_columns(names)
    return fitting.fit_models(panel, keys, "week_start", "weekly_sales", regs, horizon=horizon,
                              order=order, holiday_region=holiday_region, partitions=partitions)


def public_models(models: DataFrame, keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    return models.select(*keys, *fitting.PUBLIC_MODEL_COLUMNS)


def save_models(models: DataFrame, path: str) -> None:
    """Replace the model table (one row per series, forecast state included)."""
    sinks.replace_table(models, path, cluster_by=list(SERIES_KEYS))


def load_models(spark: SparkSession, path: str, keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    return spark.read.schema(fitting.model_schema(keys)).parquet(path)


def forecast_from_models(models: DataFrame, regressor_rows: DataFrame, horizon: int = HORIZON,
                         confidence: float = 0.9, keys: Sequence[str] = SERIES_KEYS,
                         regressors: Sequence[str] = REGRESSORS,
                         holidays: DataFrame | None = None,
                         holiday_region: str = "US") -> DataFrame:
    """Forecast from saved models; pass the same ``holidays`` used for training."""
    regs = list(regressors)
    if holidays is not None:
        names = holiday_names(holidays, holiday_region)
        regressor_rows = with_holiday_indicators(regressor_rows, holidays, holiday_region, names)
        regs += holiday_columns(names)
    return fitting.forecast(models, regressor_rows, keys, regs, horizon, confidence)


# ---------------------------------------------------------------- scoring

def mape(actual: Column, predicted: Column) -> Column:
    return round2(F.avg(F.abs(actual - predicted) / F.when(actual != 0, actual)) * F.lit(100))


def matched_holdout(weekly: DataFrame, forecasts: DataFrame, start: DateLike = HOLDOUT_START,
                    end: DateLike = HOLDOUT_END, keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    """Forecast rows joined to actual weekly sales by series and week."""
    actual = window(weekly, start, end).select(*keys, "week_start",
                                               F.col("weekly_sales").cast("double").alias("actual"))
    f = forecasts.withColumn("week_start", F.to_date("forecast_timestamp"))
    return f.join(actual, list(keys) + ["week_start"])


def evaluate(matched: DataFrame, keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    """Per series: MAPE (zero actuals skipped, signed divisor), means and weeks.

    Sorted by MAPE, lowest first, series without a MAPE last.
    """
    a, f = F.col("actual"), F.col("forecast_value")
    return (matched.groupBy(*keys)
            .agg(mape(a, f).alias("mape_pct"),
                 round2(F.avg(a)).alias("avg_actual_sales"),
                 round2(F.avg(f)).alias("avg_predicted_sales"),
                 F.count(F.lit(1)).alias("weeks_evaluated"))
            .orderBy(F.col("mape_pct").asc_nulls_last(), *keys))


def coverage_and_bias(matched: DataFrame, keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    """Per series: share of weeks inside the interval, mean error and mean absolute error."""
    a, f = F.col("actual"), F.col("forecast_value")
    inside = (F.col("prediction_interval_lower_bound") <= a) & (
        a <= F.col("prediction_interval_upper_bound"))
    return (matched.groupBy(*keys)
            .agg(F.count(F.lit(1)).alias("weeks_evaluated"),
                 F.avg(F.when(inside, 1.0).otherwise(0.0)).alias("coverage"),
                 F.avg(f - a).alias("mean_error"),
                 F.avg(F.abs(f - a)).alias("mean_abs_error")))


def wape_by_category(matched: DataFrame) -> DataFrame:
    """Per category: series scored, WAPE over all their weeks, total actual sales."""
    a, f = F.col("actual"), F.col("forecast_value")
    den = F.sum(F.abs(a))
    return (matched.groupBy("category_name")
            .agg(F.count_distinct("store_number").alias("series"),
                 round2(F.when(den != 0, F.lit(100) * F.sum(F.abs(a - f)) / den)).alias("wape_pct"),
                 F.sum(a).alias("total_actual")))


# ---------------------------------------------------------------- publishing

def publish(forecasts: DataFrame, generated_at: dt.datetime | None = None,
            keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    """The published forecast rows: Monday date, rounded value and 90% bounds, run time."""
    stamp = F.lit(generated_at).cast("timestamp") if generated_at else F.current_timestamp()
    return forecasts.select(
        F.to_date("forecast_timestamp").alias("forecast_date"), *keys,
        round2(F.col("forecast_value")).alias("predicted_sales"),
        round2(F.col("prediction_interval_lower_bound")).alias("lower_90"),
        round2(F.col("prediction_interval_upper_bound")).alias("upper_90"),
        stamp.alias("generated_at"))


PUBLISHED_SCHEMA = ("forecast_date date, store_number string, category_name string, "
                    "predicted_sales double, lower_90 double, upper_90 double, "
                    "generated_at timestamp")


def write_published(published: DataFrame, path: str) -> None:
    sinks.replace_table(published, path, cluster_by=list(SERIES_KEYS) + ["forecast_date"])


def store_totals(published: DataFrame) -> DataFrame:
    """Published category forecasts summed per store and week (bounds are not summed)."""
    return (published.groupBy("store_number", "forecast_date")
            .agg(F.sum("predicted_sales").alias("total_predicted"),
                 F.count(F.lit(1)).alias("categories")))


def tracking(published: DataFrame, weekly_actuals: DataFrame, start: DateLike,
             end: DateLike, keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    """Published forecast against weekly actuals per series and week."""
    act = window(weekly_actuals, start, end).select(
        *keys, F.col("week_start").alias("forecast_date"),
        F.col("weekly_sales").cast("double").alias("actual_sales"))
    pub = published.where(F.col("forecast_date").between(date_lit(start), date_lit(end)))
    j = pub.join(act, list(keys) + ["forecast_date"])
    a, p = F.col("actual_sales"), F.col("predicted_sales")
    return j.select(*keys, "forecast_date", "actual_sales", "predicted_sales", "lower_90",
                    "upper_90",
                    ((F.col("lower_90") <= a) & (a <= F.col("upper_90"))).alias("inside"),
                    F.when(a != 0, F.lit(100) * F.abs(a - p) / a).alias("abs_pct_error"))


# ---------------------------------------------------------------- baselines

def calendar_regression(weekly: DataFrame, start: DateLike = "2017-01-02",
                        end: DateLike = TRAIN_END, keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    """Per series OLS of weekly sales on an intercept, has_holiday and has_payday.

    The normal equations need only seven sums per series (the flags are 0/1,
    so their squares are themselves), computed by one aggregation with
    map-side combining; the 3 x 3 system is solved by Cramer's rule in
    column expressions.  The residual sum of squares is a second pass over
    the same rows with the coefficients joined back by series key.
    """
    rows = window(weekly, start, end).select(
        *keys, F.col("weekly_sales").cast("double").alias("y"),
        F.col("has_holiday").cast("double").alias("h"),
        F.col("has_payday").cast("double").alias("p"))
    s = rows.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"), F.sum("h").alias("sh"), F.sum("p").alias("sp"),
        F.sum(F.col("h") * F.col("p")).alias("shp"), F.sum("y").alias("sy"),
        F.sum(F.col("h") * F.col("y")).alias("shy"), F.sum(F.col("p") * F.col("y")).alias("spy"))
    n, sh, sp, shp = F.col("n").cast("double"), F.col("sh"), F.col("sp"), F.col("shp")
    sy, shy, spy = F.col("sy"), F.col("shy"), F.col("spy")
    # Matrix [[n, sh, sp], [sh, sh, shp], [sp, shp, sp]] times (c, b1, b2) = (sy, shy, spy).

    def det3(a11, a12, a13, a21, a22, a23, a31, a32, a33):
        return (a11 * (a22 * a33 - a23 * a32) - a12 * (a21 * a33 - a23 * a31)
                + a13 * (a21 * a32 - a22 * a31))
    det = det3(n, sh, sp, sh, sh, shp, sp, shp, sp)
    c = det3(sy, sh, sp, shy, sh, shp, spy, shp, sp) / det
    b1 = det3(n, sy, sp, sh, shy, shp, sp, spy, sp) / det
    b2 = det3(n, sh, sy, sh, sh, shy, sp, shp, spy) / det
    coef = s.select(*keys, c.alias("intercept"), b1.alias("beta_holiday"),
                    b2.alias("beta_payday"), F.col("n").cast("int").alias("n_obs"))
    resid = F.col("y") - F.col("intercept") - F.col("beta_holiday") * F.col("h") \
        - F.col("beta_payday") * F.col("p")
    rss = (rows.join(coef, list(keys)).groupBy(*keys)
           .agg(F.sum(resid * resid).alias("_rss")))
    return (coef.join(rss, list(keys))
            .select(*keys, "intercept", "beta_holiday", "beta_payday",
                    (F.col("_rss") / (F.col("n_obs") - 3)).alias("sigma2"), "n_obs"))


def random_walk(weekly: DataFrame, start: DateLike = "2017-01-02", end: DateLike = TRAIN_END,
                horizon: int = HORIZON, confidence: float = 0.9,
                keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    """ARIMA(0,1,0) without drift: repeat the last week, error grows with sqrt(h).

    sigma2 is the mean squared week-on-week change, summed exactly in
    decimals; the previous week of each row comes from a lag over the
    series' own weeks.
    """
    rows = window(weekly, start, end).select(*keys, "week_start", "weekly_sales")
    w = Window.partitionBy(*keys).orderBy("week_start")
    change = F.col("weekly_sales") - F.lag("weekly_sales").over(w)
    per = (rows.withColumn("_chg", change)
           .groupBy(*keys)
           .agg((F.sum(F.col("_chg") * F.col("_chg")).cast("double")
                 / F.count("_chg")).alias("sigma2"),
                F.max_by("weekly_sales", "week_start").cast("double").alias("forecast_value"),
                F.max("week_start").alias("_last")))
    z = fitting.z_value(confidence)
    se = F.sqrt(F.col("sigma2") * F.col("step"))
    return (per.withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(horizon))))
            .select(*keys, F.date_add("_last", F.col("step") * 7).alias("forecast_date"),
                    "step", "forecast_value", se.alias("standard_error"),
                    (F.col("forecast_value") - F.lit(z) * se).alias("lower_90"),
                    (F.col("forecast_value") + F.lit(z) * se).alias("upper_90")))


RANDOM_WALK_FORECAST_SQL_TEMPLATE = """
WITH weekly AS ({weekly}),
w AS (SELECT * FROM weekly WHERE week_start BETWEEN DATE '2017-01-02' AND DATE '2024-09-30'),
c AS (SELECT store_number, category_name,
             weekly_sales - lag(weekly_sales) OVER (PARTITION BY store_number, category_name
                                                    ORDER BY week_start) AS chg FROM w),
s AS (SELECT store_number, category_name,
             CAST(sum(chg * chg) AS DOUBLE) / count(chg) AS sigma2 FROM c GROUP BY 1, 2),
l AS (SELECT store_number, category_name, CAST(weekly_sales AS DOUBLE) AS forecast_value
      FROM w WHERE week_start = DATE '2024-09-30'),
st AS (SELECT range AS step FROM range(1, 13))
SELECT s.store_number, s.category_name,
       CAST(DATE '2024-09-30' + INTERVAL (7 * step) DAY AS DATE) AS forecast_date,
       CAST(step AS INTEGER) AS step, forecast_value, sqrt(sigma2 * step) AS standard_error,
       forecast_value - {z} * sqrt(sigma2 * step) AS lower_90,
       forecast_value + {z} * sqrt(sigma2 * step) AS upper_90
FROM s JOIN l USING (store_number, category_name), st
"""


def seasonal_naive(weekly: DataFrame, cutoff: DateLike = TRAIN_END, horizon: int = HORIZON,
                   keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    """Forecast each week after the cut-off with the same series 52 weeks earlier.

    The lagged weeks are an equi-join on (series, week - 364 days): each
    forecast row finds exactly one history row, nothing is paired beyond it.
    """
    c = as_date(cutoff)
    series = weekly.select(*keys).distinct()
    steps = (series.withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(horizon))))
             .withColumn("forecast_date", F.date_add(F.lit(c), F.col("step") * 7))
             .withColumn("week_start", F.date_sub("forecast_date", 364)))
    first = c - dt.timedelta(days=364 - 7)
    last = c + dt.timedelta(days=7 * horizon - 364)
    hist = window(weekly, first, last).select(*keys, "week_start",
                                              F.col("weekly_sales").cast("double")
                                              .alias("forecast_value"))
    return (steps.join(hist, list(keys) + ["week_start"], "left")
            .select(*keys, "forecast_date", "step", "forecast_value"))


SEASONAL_NAIVE_FORECAST_SQL_TEMPLATE = """
WITH weekly AS ({weekly}),
series AS (SELECT DISTINCT store_number, category_name FROM weekly),
st AS (SELECT range AS step FROM range(1, 13))
SELECT s.store_number, s.category_name,
       CAST(DATE '2024-09-30' + INTERVAL (7 * step) DAY AS DATE) AS forecast_date,
       CAST(step AS INTEGER) AS step, CAST(w.weekly_sales AS DOUBLE) AS forecast_value
FROM series s CROSS JOIN st
LEFT JOIN weekly w ON w.store_number = s.store_number AND w.category_name = s.category_name
 AND w.week_start = CAST(DATE '2024-09-30' + INTERVAL (7 * step - 364) DAY AS DATE)
"""


def _weekly_sql() -> str:
    from caskcast.plans.features import BUILD_WEEKLY_MODEL_INPUT_SQL
    return BUILD_WEEKLY_MODEL_INPUT_SQL


RANDOM_WALK_FORECAST_SQL = RANDOM_WALK_FORECAST_SQL_TEMPLATE.format(
    weekly=_weekly_sql(), z=repr(fitting.z_value(0.9)))
SEASONAL_NAIVE_FORECAST_SQL = SEASONAL_NAIVE_FORECAST_SQL_TEMPLATE.format(weekly=_weekly_sql())


def baseline_comparison(model_mape: DataFrame, weekly: DataFrame, rw: DataFrame,
                        sn: DataFrame, start: DateLike = HOLDOUT_START,
                        end: DateLike = dt.date(2024, 12, 23),
                        keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    """Holdout MAPE of the models next to the random-walk and seasonal naive MAPE."""
    actual = window(weekly, start, end).select(
        *keys, F.col("week_start").alias("forecast_date"),
        F.col("weekly_sales").cast("double").alias("actual"))

    def mape_of(fc: DataFrame, name: str) -> DataFrame:
        j = fc.select(*keys, "forecast_date", "forecast_value").join(
            actual, list(keys) + ["forecast_date"])
        return j.groupBy(*keys).agg(mape(F.col("actual"), F.col("forecast_value")).alias(name))

    m = model_mape.select(*keys, F.col("mape_pct").alias("mape_model"))
    out = (m.join(mape_of(rw, "mape_random_walk"), list(keys), "full")
           .join(mape_of(sn, "mape_seasonal_naive"), list(keys), "full"))
    names = [("model", "mape_model"), ("random_walk", "mape_random_walk"),
             ("seasonal_naive", "mape_seasonal_naive")]
    least = F.least(*[F.col(c) for _, c in names])
    best = None
    for label, col in names:
        cond = F.col(col).isNotNull() & (F.col(col) == least)
        best = F.when(cond, F.lit(label)) if best is None else best.when(cond, F.lit(label))
    return out.select(*keys, "mape_model", "mape_random_walk", "mape_seasonal_naive",
                      best.alias("best_method"))


def series_without_models(lines: DataFrame, models: DataFrame, cutoff: DateLike = TRAIN_END,
                          keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    """Series trading after the cut-off that have no fitted model.

    Lines after the cut-off are reduced to one row per series before the
    anti join with the model keys.
    """
    after = (lines.where(F.col("date").isNotNull() & F.col("store_number").isNotNull()
                         & F.col("category_name").isNotNull()
                         & (F.col("date") > date_lit(cutoff)))
             .groupBy(*keys)
             .agg(F.min("date").alias("first_date"), F.count(F.lit(1)).alias("rows_after_cutoff"),
                  F.coalesce(F.sum("sale_dollars"), F.lit(0)).cast("decimal(18,2)")
                  .alias("sales_after_cutoff")))
    return after.join(models.select(*keys), list(keys), "left_anti")
