"""One sales model trained on all series together.

A sparse or young series says little about the seasons, but all series
together say much.  The model has two parts: a seasonal curve that every
series shares, and a level per series.  Sales of a week are forecast as the
series' level times the curve at that week.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caskcast.functions.dates import date_lit
from caskcast.plans import forecasting as fc
from caskcast.plans import holiday_models as hol
from caskcast.plans import panel as pan
from caskcast.sources import sinks
from caskcast.sources.schemas import MONEY, SERIES_KEYS

YEAR_WEEKS = 52
TERMS = ["one", *fc.REGRESSORS, *hol.CYCLE]
# The curve cannot fall below this share of a usual week.
LEAST_SEASON = 0.1
# How many weeks of its plain yearly mean each level is mixed with: a few weeks of sales alone say little.
PRIOR_WEEKS = 2.0
CURVE_SCHEMA = "terms array<string>, beta array<double>"
LEVELS_SCHEMA = "store_number string, category_name string, level double, recent_mean double"


def _with_terms(weeks: DataFrame) -> DataFrame:
    return hol.with_year_cycle(weeks).withColumn("one", F.lit(1.0))


def season(beta: list[float]) -> Column:
    """The shared curve at a row with the model's terms."""
    total = sum((F.col(t).cast("double") * b for t, b in zip(TERMS, beta, strict=True)), F.lit(0.0))
    return F.greatest(total, F.lit(LEAST_SEASON))


def fit_season(panel: DataFrame, last: dt.date = fc.TRAIN_END) -> list[float]:
    """Coefficients of the seasonal curve, fitted to the sales of all series.

    Every series is cut into years of 52 weeks, counted back from ``last``.  In a
    year that it traded throughout, its mean week is a level free of seasons.
    The sums of sales and of these levels, one pair per week of the calendar,
    are all that the least-squares fit needs.
    """
    year = F.floor(F.datediff(date_lit(last), "week_start") / (7 * YEAR_WEEKS))
    weeks = panel.where(F.col("week_start") <= date_lit(last))
    started = weeks.where("lines > 0").groupBy(*SERIES_KEYS).agg(F.min("week_start").alias("started"))
    years = (weeks.groupBy(*SERIES_KEYS, year.alias("year"))
             .agg(F.avg("weekly_sales").cast("double").alias("level"), F.min("week_start").alias("begins"),
                  F.count(F.lit(1)).alias("weeks"))
             .join(started, SERIES_KEYS)
             .where((F.col("started") <= F.col("begins")) & (F.col("weeks") == YEAR_WEEKS)))
    sums = (weeks.withColumn("year", year).join(years.select(*SERIES_KEYS, "year", "level"), [*SERIES_KEYS, "year"])
            .groupBy("week_start", *fc.REGRESSORS)
            .agg(F.sum("weekly_sales").cast("double").alias("sales"), F.sum("level").alias("level")))
    rows = _with_terms(sums).select("sales", "level", *[F.col(t).cast("double") for t in TERMS]).orderBy("week_start").collect()
    if not rows:
        return [1.0] + [0.0] * (len(TERMS) - 1)
    data = np.array(rows, float)
    return [float(b) for b in np.linalg.lstsq(data[:, 2:] * data[:, 1:2], data[:, 0], rcond=None)[0]]


def fit_levels(panel: DataFrame, beta: list[float], last: dt.date = fc.TRAIN_END) -> DataFrame:
    """Each series' level over its latest year, or over the weeks after its first sale if these are fewer.

    The week of the first sale is left out, since it has sales by definition.
    A series that has not sold yet has level 0.
    """
    weeks = panel.where(F.col("week_start") <= date_lit(last))
    started = weeks.where("lines > 0").groupBy(*SERIES_KEYS).agg(F.min("week_start").alias("started"))
    recent = _with_terms(weeks.where(F.col("week_start") > date_lit(last - YEAR_WEEKS * pan.WEEK)))
    counted, sales = F.col("week_start") > F.col("started"), F.col("weekly_sales").cast("double")
    sums = recent.join(started, SERIES_KEYS, "left").groupBy(*SERIES_KEYS).agg(
        F.avg(sales).alias("recent_mean"),
        F.coalesce(F.sum(F.when(counted, sales)), F.lit(0.0)).alias("sales"),
        F.coalesce(F.sum(F.when(counted, season(beta))), F.lit(0.0)).alias("seasons"))
    level = (F.col("sales") + PRIOR_WEEKS * F.col("recent_mean")) / (F.col("seasons") + PRIOR_WEEKS)
    return sums.select(*SERIES_KEYS, level.alias("level"), "recent_mean")


def train(panel: DataFrame, path: str, last: dt.date = fc.TRAIN_END) -> None:
    """Fit the model to the modelled series of a panel up to ``last`` and save it under ``path``."""
    panel = panel.where("modelled")
    beta = fit_season(panel, last)
    sinks.replace_table(panel.sparkSession.createDataFrame([(TERMS, beta)], CURVE_SCHEMA), f"{path}/season")
    sinks.replace_table(fit_levels(panel, beta, last), f"{path}/levels")


def forecast(spark: SparkSession, path: str, weeks: DataFrame) -> DataFrame:
    """Forecast series weeks, given with their calendar flags, from a saved model."""
    curve = spark.read.schema(CURVE_SCHEMA).parquet(f"{path}/season").first()
    levels = spark.read.schema(LEVELS_SCHEMA).parquet(f"{path}/levels")
    value = F.col("level") * season(curve["beta"])
    return (_with_terms(weeks).join(levels, SERIES_KEYS)
            .select(*SERIES_KEYS, F.col("week_start").alias("forecast_date"), value.alias("forecast_value"),
                    F.col("weekly_sales").cast(MONEY).alias("actual_sales"), "recent_mean"))
