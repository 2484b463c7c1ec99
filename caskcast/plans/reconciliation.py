"""Reconcile series, store and category forecasts, so that totals equal the sums of their series.

Every level has forecasts of its own.  Per week, the reconciled values are
those nearest to them, each distance measured in standard errors, among all
that add up.  Each store and each category gives one equation for how far it
and its series must give way.  A store meets other stores only through the
categories, so stores are eliminated one by one, which leaves one equation per
category:

1. buckets of stores add up what their series contribute to the category equations;
2. one small system per week is solved, of as many equations as there are categories;
3. each bucket puts the solution back into its own stores.

No task ever holds more than one bucket's series of the forecast weeks, or one
week's pairs of categories.

With base errors that are independent, the solved equations also give the
standard errors of the reconciled values; none exceeds the error it started from.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caskcast.operators import fitting
from caskcast.session import ship_package
from caskcast.sources import sinks
from caskcast.sources.schemas import SERIES_KEYS

LEVEL_KEYS = ["level", *SERIES_KEYS]
LEAST_ERROR = 0.01
STORES_PER_BUCKET = 256

BASE_SCHEMA = ("level string, store_number string, category_name string, forecast_date date, "
               "base_forecast double, base_error double")
_RESULT = BASE_SCHEMA + ", reconciled double, reconciled_error double"
_RESULT_COLUMNS = [c.split()[0] for c in _RESULT.split(", ")]
_EQUATIONS = ("forecast_date date, category_name string, other string, weight double, pushed double, "
              "base_sum double")
_SOLVED = _RESULT + ", pull double, pulls array<double>"


def level_panel(weekly: DataFrame) -> DataFrame:
    """The weekly table of every series, store total and category total; '' stands for all."""
    def total(level: str, key: str) -> DataFrame:
        other = next(k for k in SERIES_KEYS if k != key)
        return (weekly.groupBy(key, "week_start")
                .agg(F.sum("weekly_sales").alias("weekly_sales"), F.max("has_holiday").alias("has_holiday"),
                     F.max("has_payday").alias("has_payday"))
                .withColumns({"level": F.lit(level), other: F.lit("")}))

    columns = [*LEVEL_KEYS, "week_start", "weekly_sales", "has_holiday", "has_payday"]
    return (weekly.withColumn("level", F.lit("series")).select(*columns)
            .unionByName(total("store", "store_number").select(*columns))
            .unionByName(total("category", "category_name").select(*columns)))


def base_forecasts(forecasts: DataFrame) -> DataFrame:
    """Forecasts of all levels with their standard errors, which are at least a cent."""
    return forecasts.select(*LEVEL_KEYS, F.to_date("forecast_timestamp").alias("forecast_date"),
                            F.col("forecast_value").alias("base_forecast"),
                            F.greatest("standard_error", F.lit(LEAST_ERROR)).alias("base_error"))


class Bucket:
    """The forecasts of some stores as arrays by week, store and category.

    ``spread`` holds the series' variances, 0 where a store lacks a category.
    """

    def __init__(self, rows: pd.DataFrame, categories: np.ndarray | None = None):
        series = rows[rows["level"] == "series"]
        totals = rows[rows["level"] == "store"]
        self.weeks = np.unique(rows["forecast_date"])
        self.stores = np.unique(rows["store_number"])
        self.categories = np.unique(series["category_name"]) if categories is None else categories
        self.series, self.totals = series, totals
        self.at = (np.searchsorted(self.weeks, series["forecast_date"]),
                   np.searchsorted(self.stores, series["store_number"]),
                   np.searchsorted(self.categories, series["category_name"]))
        self.total_at = (np.searchsorted(self.weeks, totals["forecast_date"]),
                         np.searchsorted(self.stores, totals["store_number"]))
        shape = len(self.weeks), len(self.stores), len(self.categories)
        self.spread, self.base = np.zeros(shape), np.zeros(shape)
        self.spread[self.at] = series["base_error"] ** 2
        self.base[self.at] = series["base_forecast"]
        self.total_spread, total_base = np.ones(shape[:2]), np.zeros(shape[:2])
        self.total_spread[self.total_at] = totals["base_error"] ** 2
        total_base[self.total_at] = totals["base_forecast"]
        self.gap = total_base - self.base.sum(axis=2)
        self.pivot = self.total_spread + self.spread.sum(axis=2)


def _category_equations(rows: pd.DataFrame) -> pd.DataFrame:
    """What a bucket's stores contribute to each pair of categories, and to each category."""
    b = Bucket(rows)
    share = b.spread / b.pivot[:, :, None]
    between = np.einsum("wsc,wsd->wcd", share, b.spread)
    each = np.arange(len(b.categories))
    # A category's own coefficient is kept as its surplus over the others', which loses no digits.
    between[:, each, each] = np.einsum("wsc,ws->wc", share, b.total_spread)
    week, one, other = np.nonzero(between)
    own = one == other
    return pd.DataFrame({
        "forecast_date": b.weeks[week], "category_name": b.categories[one], "other": b.categories[other],
        "weight": between[week, one, other],
        "pushed": np.where(own, np.einsum("wsc,ws->wc", share, b.gap)[week, one], 0.0),
        "base_sum": np.where(own, b.base.sum(axis=1)[week, one], 0.0)})


def _solve_week(rows: pd.DataFrame) -> pd.DataFrame:
    """How far each category pulls its series, and how each pull answers to the others."""
    own = rows[rows["category_name"] == rows["other"]].sort_values("category_name")
    categories = own["category_name"].to_numpy()
    matrix = np.zeros((len(categories), len(categories)))
    matrix[np.searchsorted(categories, rows["category_name"]), np.searchsorted(categories, rows["other"])] = -rows["weight"]
    np.fill_diagonal(matrix, 0.0)
    spread = own["base_error"].to_numpy() ** 2
    np.fill_diagonal(matrix, spread + own["weight"].to_numpy() - matrix.sum(axis=1))
    scale = 1 / np.sqrt(np.diag(matrix))
    inverse = np.linalg.inv(matrix * scale[:, None] * scale) * scale[:, None] * scale
    pull = inverse @ (own["base_forecast"] - own["base_sum"] - own["pushed"]).to_numpy()
    left = np.clip(spread - spread ** 2 * np.diag(inverse), 0, spread)
    return own.assign(level="category", store_number="", reconciled=own["base_forecast"] - spread * pull,
                      reconciled_error=np.sqrt(left), pull=pull, pulls=list(inverse))[[*_RESULT_COLUMNS, "pull", "pulls"]]


def _reconcile_bucket(rows: pd.DataFrame, solved: pd.DataFrame) -> pd.DataFrame:
    """Reconciled values and errors of a bucket's series and store totals."""
    if rows.empty:
        return pd.DataFrame(columns=_RESULT_COLUMNS)
    solved = solved.sort_values(["forecast_date", "category_name"])
    b = Bucket(rows, np.unique(solved["category_name"]))
    shape = len(b.weeks), len(b.categories)
    pull = solved["pull"].to_numpy().reshape(shape)
    pulls = np.stack(solved["pulls"].to_list()).reshape(*shape, shape[1])
    share = b.spread / b.pivot[:, :, None]
    store_pull = b.gap / b.pivot - np.einsum("wsc,wc->ws", share, pull)
    answer = np.einsum("wsc,wcd->wsd", share, pulls)
    store_gain = 1 / b.pivot + (answer * share).sum(axis=2)
    gain = store_gain[:, :, None] + np.einsum("wcc->wc", pulls)[:, None, :] - 2 * answer
    values = b.base + b.spread * (store_pull[:, :, None] + pull[:, None, :])
    spread = b.spread - b.spread ** 2 * gain
    total_spread = b.total_spread - b.total_spread ** 2 * store_gain
    out = pd.concat([
        b.series.assign(reconciled=values[b.at], reconciled_error=spread[b.at]),
        b.totals.assign(reconciled=values.sum(axis=2)[b.total_at], reconciled_error=total_spread[b.total_at])])
    out["reconciled_error"] = np.sqrt(np.clip(out["reconciled_error"], 0, out["base_error"] ** 2))
    return out[_RESULT_COLUMNS]


def reconcile(base: DataFrame, folder: str, confidence: float = 0.9,
              stores_per_bucket: int = STORES_PER_BUCKET) -> DataFrame:
    """Reconcile stored base forecasts of all levels.

    Every series needs both its totals, and all must forecast the same weeks.
    The solved category equations are written to ``folder``.
    """
    spark = base.sparkSession
    ship_package(spark)
    stores = base.where("level = 'store'").select("store_number").distinct().count()
    buckets = max(1, -(-stores // stores_per_bucket))
    below = (base.where("level <> 'category'")
             .withColumn("bucket", F.pmod(F.xxhash64("store_number"), F.lit(buckets)).cast("int")))
    equations = (below.groupBy("bucket").applyInPandas(_category_equations, _EQUATIONS)
                 .groupBy("forecast_date", "category_name", "other")
                 .agg(*[F.sum(c).alias(c) for c in ("weight", "pushed", "base_sum")]))
    totals = base.where("level = 'category'").drop("level", "store_number")
    sinks.replace_table(equations.join(totals, ["forecast_date", "category_name"])
                        .groupBy("forecast_date").applyInPandas(_solve_week, _SOLVED), folder)
    solved = spark.read.schema(_SOLVED).parquet(folder)
    each = solved.withColumn("bucket", F.explode(F.sequence(F.lit(0), F.lit(buckets - 1))))
    lower = below.groupBy("bucket").cogroup(each.groupBy("bucket")).applyInPandas(_reconcile_bucket, _RESULT)
    half = F.col("reconciled_error") * fitting.z_value(confidence)
    return lower.unionByName(solved.select(*_RESULT_COLUMNS)).select(
        "forecast_date", "level", *[F.nullif(F.col(k), F.lit("")).alias(k) for k in SERIES_KEYS],
        "base_forecast", "base_error", "reconciled",
        (F.col("reconciled") - half).alias("lower_90"), (F.col("reconciled") + half).alias("upper_90"))
