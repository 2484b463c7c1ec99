"""Weekly models with named holidays and a yearly cycle, and what each holiday does.

Three fits of every series are compared on the holdout: on the two calendar
flags, with one term per named holiday as well, and with a smooth cycle of a
year on top.  The second one also splits its forecasts into the series' own
course, the holidays' effect and the paydays' effect.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caskcast.functions.calendar import holiday_week_indicators
from caskcast.functions.dates import DateLike
from caskcast.operators import fitting
from caskcast.plans import forecasting as fc
from caskcast.sources.schemas import SERIES_KEYS

FIRST_WEEK = "2017-01-02"
LAST_FORECAST = "2024-12-23"
YEAR_DAYS = 365.25
HARMONICS = 2
CYCLE = [f"year_{wave}_{k}" for k in range(1, HARMONICS + 1) for wave in ("sin", "cos")]


def trained_holidays(holidays: DataFrame, region: str = "US", start: DateLike = FIRST_WEEK,
                     end: DateLike = fc.TRAIN_END) -> list[str]:
    """Names of the region's holidays that fall in a training week (a handful), in order."""
    weeks = holiday_week_indicators(holidays.sparkSession, holidays, region, start, end)
    return sorted(r[0] for r in weeks.select("holiday_name").distinct().collect())


def with_year_cycle(df: DataFrame, time: str = "week_start") -> DataFrame:
    """Add the sine and cosine of each harmonic of a 365.25-day year."""
    turn = F.date_diff(F.col(time), F.lit("2000-01-01").cast("date")) * (2 * math.pi / YEAR_DAYS)
    waves = {"sin": F.sin, "cos": F.cos}
    return df.withColumns({name: waves[name.split("_")[1]](turn * int(name.split("_")[2]))
                           for name in CYCLE})


def fit_terms(names: Sequence[str]) -> dict[str, list[str]]:
    """The regressors of each fit."""
    flags = list(fc.REGRESSORS)
    named = flags + fc.holiday_columns(names)
    return {"flags": flags, "holidays": named, "seasonal": named + CYCLE}


def with_terms(weekly: DataFrame, holidays: DataFrame, names: Sequence[str],
               region: str = "US") -> DataFrame:
    """The weekly rows with the terms of all fits."""
    return with_year_cycle(fc.with_holiday_indicators(weekly, holidays, region, names))


def compare_fits(weekly: DataFrame, forecasts: dict[str, DataFrame], names: Sequence[str],
                 keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    """Per series: the holdout MAPE of each fit, as ``mape_<fit>``."""
    parts = [f.withColumn("fit", F.lit(name)) for name, f in forecasts.items()]
    together = parts[0]
    for part in parts[1:]:
        together = together.unionByName(part)
    a, value = F.col("actual"), F.col("forecast_value")
    mapes = [fc.mape(a, F.when(F.col("fit") == name, value)).alias(f"mape_{name}") for name in forecasts]
    matched = fc.matched_holdout(weekly, together, fc.HOLDOUT_START, LAST_FORECAST, keys)
    return (matched.groupBy(*keys)
            .agg(*mapes, F.avg(F.when(F.col("fit") == next(iter(forecasts)), a)).alias("avg_actual_sales"))
            .select(*keys, F.lit(list(names)).cast("array<string>").alias("holiday_terms"),
                    *[f"mape_{name}" for name in forecasts], "avg_actual_sales"))


def explain(models: DataFrame, rows: DataFrame, holidays: DataFrame, names: Sequence[str],
            region: str = "US", horizon: int = fc.HORIZON,
            keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    """Split each forecast of saved models into baseline, holiday effect and payday effect.

    A model adds up its terms times their coefficients and the path of its
    noise, also when the series was differenced to fit it.  The baseline is
    therefore the noise and the intercept: the forecast of that week with
    every regressor at 0.  ``rows`` holds the terms of the forecast weeks.
    """
    terms = fit_terms(names)["holidays"]
    steps = fitting.model_steps(models, keys, horizon).join(
        rows.select(*keys, "week_start", *terms), [*keys, "week_start"])
    beta = F.map_from_arrays("terms", "beta")

    def coefficient(term: str) -> Column:
        return F.coalesce(F.element_at(beta, F.lit(term)), F.lit(0.0))

    effects = {t: coefficient(t) * F.col(t) for t in terms}
    payday = effects.pop("has_payday")
    holiday = sum(effects.values(), F.lit(0.0))
    baseline = F.col("noise") + coefficient("intercept")
    weeks = (holidays.where(F.col("region") == region)
             .groupBy(F.trunc("holiday_date", "week").alias("week_start"))
             .agg(F.sort_array(F.collect_set("holiday_name")).alias("holidays")))
    return (steps.join(F.broadcast(weeks), "week_start", "left")
            .select(F.col("week_start").alias("forecast_date"), *keys,
                    (baseline + holiday + payday).alias("forecast_value"), baseline.alias("baseline"),
                    holiday.alias("holiday_effect"), payday.alias("payday_effect"),
                    F.coalesce("holidays", F.array().cast("array<string>")).alias("holidays")))
