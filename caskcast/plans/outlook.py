"""Total sales of the coming weeks with a range, per series and per store.

The weekly bounds of a forecast cannot be added up: a series' errors go
together from week to week, and those of different series partly cancel.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caskcast.operators import fitting
from caskcast.plans import forecasting as fc
from caskcast.plans import panel as pan
from caskcast.sources.schemas import MONEY, SERIES_KEYS

YEAR = 52 * pan.WEEK


def total_outlook(models: DataFrame, panel: DataFrame, holidays: DataFrame, last: dt.date = pan.LAST_WEEK,
                  horizon: int = fc.HORIZON, confidence: float = 0.9) -> DataFrame:
    """Sales of the ``horizon`` weeks after ``last``: one row per series, and one per store without a category.

    ``models`` are fitted up to ``last``.  Within a series the errors of the
    weeks correlate as its model implies; series are taken as independent.
    """
    start = last + pan.WEEK
    coming = fc.forecast_from_models(models, pan.coming_weeks(panel, holidays, start, horizon), horizon)
    totals = coming.groupBy(*SERIES_KEYS).agg(F.sum("forecast_value").alias("total_sales"))
    year_ago = (fc.window(panel, start - YEAR, start - YEAR + (horizon - 1) * pan.WEEK)
                .groupBy(*SERIES_KEYS).agg(F.sum("weekly_sales").alias("year_ago_sales")))
    errors = models.select(*SERIES_KEYS, "p", "d", "q", "sigma2",
                           fitting.total_standard_error(horizon).alias("standard_error"))
    series = totals.join(errors, SERIES_KEYS).join(year_ago, SERIES_KEYS, "left")
    # One pass gives both levels: each series counts for itself and for its store.
    levels = series.withColumn("category_name", F.explode(F.array("category_name", F.lit(None).cast("string"))))
    own = F.col("category_name").isNotNull()
    half = F.col("standard_error") * fitting.z_value(confidence)
    return (levels.groupBy(*SERIES_KEYS)
            .agg(F.sum("total_sales").alias("total_sales"),
                 F.sqrt(F.sum(F.col("standard_error") * F.col("standard_error"))).alias("standard_error"),
                 *[F.max(F.when(own, F.col(c))).alias(c) for c in ("p", "d", "q", "sigma2")],
                 F.sum("year_ago_sales").cast(MONEY).alias("year_ago_sales"))
            .select(*SERIES_KEYS, "total_sales", "standard_error",
                    (F.col("total_sales") - half).alias("lower_90"), (F.col("total_sales") + half).alias("upper_90"),
                    "p", "d", "q", "sigma2", "year_ago_sales"))
