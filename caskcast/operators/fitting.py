"""Fit and forecast many series at once.

Rows are hash-partitioned by series key into a fixed number of partitions (so
adaptive execution cannot merge the CPU-heavy fits into a few tasks) and gathered
into one row per series, which is much cheaper to hand to Python than a row for each
week.  Each task gives its series to the NumPy kernel up to some thousands at a time, since
one call for many series costs far less than a call for each.

Forecasting needs no Python: each model row stores its noise forecast and
standard error for every step up to its horizon, so a forecast is a join of
model steps to regressor rows plus ``beta . x``, all in JVM expressions.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from statistics import NormalDist

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from caskcast.operators import arima
from caskcast.session import ship_package

MODEL_FIELDS = [
    T.StructField("p", T.IntegerType()),
    T.StructField("d", T.IntegerType()),
    T.StructField("q", T.IntegerType()),
    T.StructField("terms", T.ArrayType(T.StringType())),
    T.StructField("beta", T.ArrayType(T.DoubleType())),
    T.StructField("ar", T.ArrayType(T.DoubleType())),
    T.StructField("ma", T.ArrayType(T.DoubleType())),
    T.StructField("sigma2", T.DoubleType()),
    T.StructField("aicc", T.DoubleType()),
    T.StructField("n_obs", T.IntegerType()),
    T.StructField("first_week", T.DateType()),
    T.StructField("last_week", T.DateType()),
    T.StructField("horizon", T.IntegerType()),
    T.StructField("holiday_region", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("noise_forecast", T.ArrayType(T.DoubleType())),
    T.StructField("forecast_se", T.ArrayType(T.DoubleType())),
]

#: Rows that a task gathers before it fits their series: some 2,000 series of eight years.
ROWS_AT_ONCE = 800_000
#: Series that are unpacked together on the way there.
SERIES_AT_ONCE = 64

# The model columns a caller sees; the rest carry the forecast state.
PUBLIC_MODEL_COLUMNS = ["p", "d", "q", "terms", "beta", "sigma2", "aicc", "n_obs",
                        "first_week", "last_week", "status"]


def model_schema(keys: Sequence[str], key_types: dict[str, T.DataType] | None = None) -> T.StructType:
    key_types = key_types or {}
    return T.StructType([T.StructField(k, key_types.get(k, T.StringType())) for k in keys]
                        + MODEL_FIELDS)


def z_value(confidence: float) -> float:
    """Two-sided normal quantile, 1.644854 at 0.9."""
    if not 0 < confidence < 1:
        raise ValueError("confidence must lie in (0, 1)")
    return NormalDist().inv_cdf(0.5 + confidence / 2)


def unpacked(batches: Iterator[pa.RecordBatch], keys: Sequence[str], packed: str) -> Iterator[pa.RecordBatch]:
    """Turn batches of one row per series, whose rows are a list in ``packed``, back into the rows."""
    for batch in batches:
        for start in range(0, len(batch), SERIES_AT_ONCE):
            series = batch[start:start + SERIES_AT_ONCE]
            owner = pc.list_parent_indices(series[packed])
            rows = pa.RecordBatch.from_struct_array(series[packed].flatten())
            yield pa.RecordBatch.from_arrays([series[k].take(owner) for k in keys] + rows.columns,
                                             [*keys, *rows.schema.names])


def _series_starts(rows: pa.Table, keys: Sequence[str]) -> np.ndarray:
    """Where each series begins in rows sorted by series."""
    new = np.zeros(len(rows), bool)
    new[:1] = True
    for key in keys:
        codes = rows[key].combine_chunks().dictionary_encode("encode").indices.to_numpy()
        new[1:] |= codes[1:] != codes[:-1]
    return np.flatnonzero(new)


def whole_series(batches: Iterator[pa.RecordBatch], keys: Sequence[str],
                 rows_at_once: int = ROWS_AT_ONCE) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Cut sorted rows into tables of whole series, each with the places where its series begin."""
    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        waiting.append(batch)
        if sum(map(len, waiting)) >= rows_at_once:
            rows = pa.Table.from_batches(waiting)
            starts = _series_starts(rows, keys)
            if len(starts) > 1:  # the last series may go on in the next batch
                yield rows[:starts[-1]], starts[:-1]
                waiting = rows[starts[-1]:].to_batches()
    if sum(map(len, waiting)):
        rows = pa.Table.from_batches(waiting)
        yield rows, _series_starts(rows, keys)


def _fit_all(panel: DataFrame, keys: list[str], time: str, value: str, regressors: list[str],
             fit: Callable[[np.ndarray, np.ndarray], list[dict]], schema: T.StructType,
             partitions: int | None) -> DataFrame:
    """One row per series: its keys and what ``fit`` returns for it.

    ``fit`` gets the values of several series, a row each, and the regressors that they
    share.  Rows also get ``first_week`` and ``last_week`` where the schema has them.
    """
    n = partitions or int(panel.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    week = F.struct(time, *[F.col(c).cast("double").alias(c) for c in [value, *regressors]])
    series = (panel.select(*keys, week.alias("_weeks")).repartition(n, *keys)
              .groupBy(*keys).agg(F.sort_array(F.collect_list("_weeks")).alias("_weeks")))
    arrow_schema = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, starts in whole_series(unpacked(batches, keys, "_weeks"), keys):
            y = rows[value].to_numpy()
            x = np.column_stack([rows[r].to_numpy() for r in regressors]) if regressors else np.zeros((len(y), 0))
            ends = np.append(starts[1:], len(y))
            alike: dict[tuple, list[int]] = {}  # series of as many weeks with the same regressors
            for i, (start, end) in enumerate(zip(starts, ends)):
                alike.setdefault((end - start, x[start:end].tobytes()), []).append(i)
            found = [row | {"first_week": first, "last_week": last} for row, first, last in zip(
                rows.select(keys).take(starts).to_pylist(), rows[time].take(starts).to_pylist(),
                rows[time].take(ends - 1).to_pylist())]
            for (weeks, _), members in alike.items():
                first = starts[members]
                fits = fit(y[first[:, None] + np.arange(weeks)], x[first[0]:first[0] + weeks])
                for i, fitted in zip(members, fits):
                    found[i].update(fitted)
            yield pa.RecordBatch.from_pylist(found, schema=arrow_schema)

    ship_package(panel.sparkSession)
    return series.mapInArrow(run, schema)


def fit_models(panel: DataFrame, keys: Sequence[str], time: str, value: str,
               regressors: Sequence[str], horizon: int = 12,
               order: tuple[int, int, int] | None = None, holiday_region: str = "US",
               partitions: int | None = None) -> DataFrame:
    """One fitted model row per series of ``panel``.

    ``panel`` must already be restricted to the training window and hold
    one row per series and week.  Only the needed columns are shuffled.
    """
    keys, regs = list(keys), list(regressors)
    key_types = {f.name: f.dataType for f in panel.schema.fields if f.name in keys}

    def fit(y: np.ndarray, x: np.ndarray) -> list[dict]:
        return [vars(f) | {"horizon": horizon, "holiday_region": holiday_region}
                for f in arima.fit_many(y, x, regs, horizon=horizon, order=order)]

    return _fit_all(panel, keys, time, value, regs, fit, model_schema(keys, key_types), partitions)


def regressor_value(terms_col: str, beta_col: str, regressors: Sequence[str]) -> Column:
    """Sum of beta times regressor value over a model's terms (intercept = 1); a missing or null value is an error."""
    pairs = [F.lit("intercept"), F.lit(1.0)]
    for r in regressors:
        pairs += [F.lit(r), F.col(r).cast("double")]
    values = F.create_map(*pairs)
    # Written out by regressor this is compiled; the loop over terms below takes several times as
    # long, and is left for rows that lack a value, to tell whether the model needs it.
    beta = F.map_from_arrays(terms_col, beta_col)
    unknown = F.size(F.array_except(terms_col, F.array(*pairs[::2])))
    total = F.coalesce(F.element_at(beta, F.lit("intercept")), F.lit(0.0)) + F.when(unknown == 0, 0.0)
    for r in regressors:
        total = total + F.coalesce(F.element_at(beta, F.lit(r)), F.lit(0.0)) * F.col(r).cast("double")
    return F.coalesce(total, F.aggregate(
        F.arrays_zip(F.col(terms_col).alias("t"), F.col(beta_col).alias("b")),
        F.lit(0.0),
        lambda acc, x: acc + x["b"] * F.coalesce(F.element_at(values, x["t"]), F.raise_error(
            F.concat(F.lit("no value of regressor "), x["t"])).cast("double"))))


def total_standard_error(horizon: int) -> Column:
    """Standard error of the sum of a model's first ``horizon`` forecasts, coefficients taken as known.

    The innovation of a step enters every later step with the weights of the
    model's moving-average form, so it enters the sum with their running total.
    Summing once more for each difference turns the ARMA weights into those of
    the undifferenced series.
    """
    zero = F.lit(0.0)

    def running(values: Column) -> Column:
        return F.aggregate(values, F.array().cast("array<double>"), lambda done, v: F.concat(
            done, F.array(v + F.coalesce(F.get(done, F.size(done) - 1), zero))))

    def next_weight(weights: Column, k: Column) -> Column:
        products = F.zip_with("ar", F.reverse(weights), lambda a, w: F.coalesce(a * w, zero))
        return F.concat(weights, F.array(F.coalesce(F.get("ma", k), zero)
                                         + F.aggregate(products, zero, lambda total, x: total + x)))

    later = F.sequence(F.lit(0), F.lit(horizon - 2)) if horizon > 1 else F.array().cast("array<int>")
    arma = F.aggregate(later, F.array(F.lit(1.0)), next_weight)
    weights = F.aggregate(F.sequence(F.lit(0), F.col("d")), arma, lambda w, _: running(w))
    return F.sqrt(F.col("sigma2") * F.aggregate(weights, zero, lambda total, w: total + w * w))


def model_steps(models: DataFrame, keys: Sequence[str], horizon: int) -> DataFrame:
    """One row per model and forecast step with the stored noise path and error."""
    too_far = models.where(F.col("horizon") < horizon).select(*keys).limit(1).collect()
    if too_far:
        raise ValueError(f"horizon {horizon} exceeds the stored horizon of series "
                         f"{tuple(too_far[0])}")
    return (models.select(*keys, "last_week", "terms", "beta",
                          F.posexplode(F.arrays_zip("noise_forecast", "forecast_se"))
                          .alias("pos", "path"))
            .where(F.col("pos") < horizon)
            .select(*keys, "terms", "beta", (F.col("pos") + 1).alias("step"),
                    F.date_add("last_week", (F.col("pos") + 1) * 7).alias("week_start"),
                    F.col("path.noise_forecast").alias("noise"),
                    F.col("path.forecast_se").alias("standard_error")))


def forecast(models: DataFrame, future: DataFrame, keys: Sequence[str],
             regressors: Sequence[str], horizon: int = 12, confidence: float = 0.9,
             check: bool = True) -> DataFrame:
    """Forecast ``horizon`` weeks per model from a table of future regressors.

    Step h of a series falls on the Monday h weeks after its last training
    week.  A needed regressor week missing for a series is an error naming
    the series and week; extra regressor rows are ignored.
    """
    keys = list(keys)
    steps = model_steps(models, keys, horizon)
    regs = future.select(*keys, "week_start", *regressors)
    if check:
        missing = (steps.select(*keys, "week_start")
                   .join(regs.select(*keys, "week_start"), keys + ["week_start"], "left_anti")
                   .limit(1).collect())
        if missing:
            row = missing[0].asDict()
            raise ValueError("no regressor row for series "
                             f"{tuple(row[k] for k in keys)} week {row['week_start']}")
    z = z_value(confidence)
    joined = steps.join(regs, keys + ["week_start"])
    value = F.col("noise") + regressor_value("terms", "beta", regressors)
    return (joined.select(
        *keys,
        F.col("week_start").cast("timestamp_ntz").alias("forecast_timestamp"),
        value.alias("forecast_value"),
        (value - F.lit(z) * F.col("standard_error")).alias("prediction_interval_lower_bound"),
        (value + F.lit(z) * F.col("standard_error")).alias("prediction_interval_upper_bound"),
        F.col("standard_error")))


# ---------------------------------------------------------------- fixed order

def _fit_ar1(y: np.ndarray, x: np.ndarray) -> list[dict]:
    n = y.shape[1]
    rows = [{"intercept": float(v.mean()), "beta_holiday": 0.0, "beta_payday": 0.0, "phi": 0.0, "sigma2": 0.0,
             "n_obs": n, "status": "fallback"} for v in y]
    varied = np.flatnonzero(np.ptp(y, axis=1) != 0)
    for i, (coef, phi, sse) in zip(varied, arima.fit_ar1_many(y[varied], x) if len(varied) else []):
        rows[i].update(intercept=float(coef[0]), beta_holiday=float(coef[1]), beta_payday=float(coef[2]),
                       phi=phi, sigma2=sse / max(n - 5, 1), status="ok")
    return rows


def fit_ar1_models(panel: DataFrame, keys: Sequence[str], time: str, value: str,
                   regressors: Sequence[str] = ("has_holiday", "has_payday"),
                   partitions: int | None = None) -> DataFrame:
    """Regression on two regressors with AR(1) errors of fixed order, per series."""
    keys = list(keys)
    schema = T.StructType([T.StructField(k, T.StringType()) for k in keys] + [
        T.StructField("intercept", T.DoubleType()), T.StructField("beta_holiday", T.DoubleType()),
        T.StructField("beta_payday", T.DoubleType()), T.StructField("phi", T.DoubleType()),
        T.StructField("sigma2", T.DoubleType()), T.StructField("n_obs", T.IntegerType()),
        T.StructField("status", T.StringType())])
    return _fit_all(panel, keys, time, value, list(regressors), _fit_ar1, schema, partitions)
