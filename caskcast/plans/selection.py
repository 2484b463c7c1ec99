"""Publish each series' forecast by the method that forecast its holdout best.

Three methods compete on the weeks after a cut-off: the automatic ARIMA model,
the sales of a year before, and the last week's sales.  Only the winner of a
series forecasts its coming weeks, from all its weeks; models are refitted for
the series that the ARIMA model won.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from caskcast.functions.dates import date_lit
from caskcast.functions.text import round2
from caskcast.operators import fitting
from caskcast.plans import forecasting as fc
from caskcast.plans import panel as pan
from caskcast.sources import sinks
from caskcast.sources.schemas import SERIES_KEYS

# In order of preference when their errors are about equal.
METHODS = ("arima", "seasonal_naive", "random_walk")
TOLERANCE = 0.005
YEAR_WEEKS = 52

PUBLISHED_SCHEMA = ("forecast_date date, store_number string, category_name string, method string, "
                    "predicted_sales double, lower_90 double, upper_90 double, mae_arima double, "
                    "mae_seasonal_naive double, mae_random_walk double, generated_at timestamp")


def method_forecasts(panel: DataFrame, last: dt.date, horizon: int = fc.HORIZON) -> dict[str, DataFrame]:
    """The forecasts of the two methods that need no model: value and standard error by date.

    The error of a year-old value is the root mean square of all differences
    to the year before.
    """
    w = Window.partitionBy(*SERIES_KEYS).orderBy("week_start")
    sales = F.col("weekly_sales").cast("double")
    change = sales - F.lag(sales, YEAR_WEEKS).over(w)
    errors = (panel.where(F.col("week_start") <= date_lit(last)).withColumn("_change", change)
              .groupBy(*SERIES_KEYS)
              .agg(F.sqrt(F.avg(F.col("_change") * F.col("_change"))).alias("standard_error")))
    columns = [*SERIES_KEYS, "forecast_date", "forecast_value", "standard_error"]
    return {"seasonal_naive": (fc.seasonal_naive(panel, last, horizon).join(errors, SERIES_KEYS)
                               .select(*columns)),
            "random_walk": fc.random_walk(panel, pan.FIRST_WEEK, last, horizon).select(*columns)}


def arima_forecasts(models: DataFrame, rows: DataFrame, horizon: int = fc.HORIZON) -> DataFrame:
    return (fc.forecast_from_models(models, rows, horizon)
            .select(*SERIES_KEYS, F.to_date("forecast_timestamp").alias("forecast_date"),
                    "forecast_value", "standard_error"))


def union_methods(forecasts: dict[str, DataFrame]) -> DataFrame:
    parts = [f.withColumn("method", F.lit(name)) for name, f in forecasts.items()]
    together = parts[0]
    for part in parts[1:]:
        together = together.unionByName(part)
    return together


def choose_methods(panel: DataFrame, forecasts: dict[str, DataFrame],
                   methods: Sequence[str] = METHODS, tolerance: float = TOLERANCE) -> DataFrame:
    """Per series: each method's mean absolute error as ``mae_<method>``, and the ``method`` chosen.

    The first method wins whose error is within ``tolerance`` of the least.
    """
    actual = panel.select(*SERIES_KEYS, F.col("week_start").alias("forecast_date"),
                          F.col("weekly_sales").cast("double").alias("actual"))
    error = F.abs(F.col("actual") - F.col("forecast_value"))
    scored = (union_methods(forecasts).join(actual, [*SERIES_KEYS, "forecast_date"])
              .groupBy(*SERIES_KEYS)
              .agg(*[F.avg(F.when(F.col("method") == m, error)).alias(f"mae_{m}") for m in methods]))
    least = F.least(*[F.col(f"mae_{m}") for m in methods])
    chosen = F.coalesce(*[F.when(F.col(f"mae_{m}") <= least + tolerance, F.lit(m)) for m in methods])
    return scored.withColumn("method", chosen)


def publish_best(spark: SparkSession, panel: DataFrame, holidays: DataFrame, root: str,
                 cutoff: dt.date = fc.TRAIN_END, last: dt.date = pan.LAST_WEEK,
                 horizon: int = fc.HORIZON, confidence: float = 0.9) -> DataFrame:
    """Choose a method per modelled series of a stored panel, refit the winners and publish.

    Tables under ``root``: ``models_holdout``, ``methods``, ``models_refitted`` and
    ``sales_forecast``, each replaced whole.
    """
    modelled = panel.where("modelled")
    fc.save_models(fc.train(panel, pan.FIRST_WEEK, cutoff, horizon=horizon), f"{root}/models_holdout")
    held_out = fc.window(modelled, cutoff + pan.WEEK, cutoff + horizon * pan.WEEK)
    arima = arima_forecasts(fc.load_models(spark, f"{root}/models_holdout"), held_out, horizon)
    sinks.replace_table(choose_methods(held_out, {"arima": arima, **method_forecasts(modelled, cutoff, horizon)}),
                        f"{root}/methods")
    methods = spark.read.parquet(f"{root}/methods")

    won = panel.join(methods.where("method = 'arima'").select(*SERIES_KEYS), SERIES_KEYS, "left_semi")
    fc.save_models(fc.train(won, pan.FIRST_WEEK, last, horizon=horizon), f"{root}/models_refitted")
    coming = pan.coming_weeks(won, holidays, last + pan.WEEK, horizon)
    forecasts = {"arima": arima_forecasts(fc.load_models(spark, f"{root}/models_refitted"), coming, horizon),
                 **method_forecasts(modelled, last, horizon)}
    value, half = F.col("forecast_value"), F.col("standard_error") * fitting.z_value(confidence)
    published = union_methods(forecasts).join(methods, [*SERIES_KEYS, "method"]).select(
        "forecast_date", *SERIES_KEYS, "method", round2(value).alias("predicted_sales"),
        round2(value - half).alias("lower_90"), round2(value + half).alias("upper_90"),
        *[f"mae_{m}" for m in METHODS], F.current_timestamp().alias("generated_at"))
    sinks.replace_table(published, f"{root}/sales_forecast", cluster_by=[*SERIES_KEYS, "forecast_date"])
    return spark.read.schema(PUBLISHED_SCHEMA).parquet(f"{root}/sales_forecast")
