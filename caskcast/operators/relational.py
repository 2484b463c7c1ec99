"""Reusable DataFrame operators built from Spark's own relational operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caskcast.functions.dates import DateLike, check_range, date_lit


def top_k(df: DataFrame, metric: str, k: int, tie_cols: Sequence[str]) -> DataFrame:
    """The ``k`` rows with the greatest ``metric``, greatest first.

    Ties are broken by ``tie_cols`` ascending with nulls first, and a null
    metric ranks last.  Spark plans this as TakeOrderedAndProject: each task
    keeps its own top ``k`` and only those rows reach the final merge.
    """
    order = [F.col(metric).desc_nulls_last()] + [F.col(c).asc_nulls_first() for c in tie_cols]
    return df.orderBy(*order).limit(k)


def latest_versions(df: DataFrame, key: str = "invoice_line_id",
                    version: str = "loaded_at") -> DataFrame:
    """One row per ``key``: the row with the greatest ``version``.

    Rows equal in key and version are identical copies, so the choice among
    them does not matter.  The rank filter lets Spark cut each key to one
    row inside every task before the shuffle.
    """
    w = Window.partitionBy(key).orderBy(F.col(version).desc())
    return (df.withColumn("_version_rank", F.row_number().over(w))
            .where(F.col("_version_rank") == 1)
            .drop("_version_rank"))


def with_series_dates(series: DataFrame, start: DateLike, end: DateLike,
                      name: str = "date", step_days: int = 1) -> DataFrame:
    """Give every series row each date from ``start`` to ``end``.

    The dates are generated per series with ``sequence``; no cross join is
    planned and each output row is a row the dense table needs.
    """
    s, e = check_range(start, end)
    return series.withColumn(
        name, F.explode(F.sequence(F.lit(s), F.lit(e), F.expr(f"INTERVAL {step_days} DAYS"))))


def fill_gaps(sparse: DataFrame, keys: Sequence[str], time: str, measures: Sequence[str],
              start: DateLike, end: DateLike, step_days: int = 1) -> DataFrame:
    """Give every series one row per period from ``start`` to ``end``, with 0 where it has none.

    ``sparse`` holds at most one row per series and period.  Each row is
    repeated for the empty periods up to the series' next row, so only sparse
    rows are shuffled and no grid is joined.  A series without a period in
    the range keeps its place by a row whose ``time`` is null.  Columns other
    than ``measures`` must be constant per series.
    """
    s, e = check_range(start, end)
    w = Window.partitionBy(*keys).orderBy(F.col(time).asc_nulls_first())
    first = F.when(F.row_number().over(w) == 1, F.lit(s)).otherwise(F.col(time))
    last = F.coalesce(F.date_sub(F.lead(time).over(w), step_days), F.lit(e))
    periods = F.when(F.col("_first") <= F.col("_last"), F.sequence(
        "_first", "_last", F.expr(f"INTERVAL {step_days} DAYS")))
    spread = (sparse.withColumns({"_first": first, "_last": last})
              .withColumn("_period", F.explode(periods)))
    types = {f.name: f.dataType for f in sparse.schema.fields}
    own = F.col("_period") == F.col(time)
    filled = {m: F.coalesce(F.when(own, F.col(m)), F.lit(0)).cast(types[m]) for m in measures}
    return spread.select(*[F.col("_period").alias(c) if c == time else
                           filled[c].alias(c) if c in filled else F.col(c) for c in sparse.columns])


def _periods_complete(df: DataFrame, keys: Sequence[str], time: str, step_days: int,
                      first: DateLike | None, last: DateLike | None) -> bool:
    """Whether every series has each period between its first and last exactly once.

    Each period sets one bit of a word that holds 64 of them, so a few words per series are
    shuffled and no rows are sorted.
    """
    day = F.date_diff(time, F.lit("1970-01-01").cast("date"))
    period = F.floor(day / step_days)
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod(period, F.lit(64)).cast("int"))
    words = (df.select(*keys, day.alias("_day"), F.pmod(day, F.lit(step_days)).alias("_phase"),
                       F.floor(period / 64).alias("_word"), bit.alias("_bit"))
             .groupBy(*keys, "_phase", "_word")
             .agg(F.count(F.lit(1)).alias("_rows"), F.bit_count(F.bit_or("_bit")).alias("_periods"),
                  F.min("_day").alias("_first"), F.max("_day").alias("_last")))
    rows, start, end = F.sum("_rows"), F.min("_first"), F.max("_last")
    complete = ((F.sum("_periods") == rows) & (end - start == (rows - 1) * step_days)
                & (F.min("_phase") == F.max("_phase")) & (F.count("_phase") == F.count(F.lit(1))))
    for found, due in ((start, first), (end, last)):
        if due is not None:
            complete = complete & (found == F.date_diff(date_lit(due), F.lit("1970-01-01").cast("date")))
    return (words.groupBy(*keys).agg(complete.alias("_complete"))
            .where(~F.coalesce("_complete", F.lit(False))).isEmpty())


def check_periods(df: DataFrame, keys: Sequence[str], time: str, step_days: int,
                  first: DateLike | None = None, last: DateLike | None = None) -> None:
    """Raise ValueError naming a series and period that is missing or stands twice.

    Without ``first`` and ``last`` a series may start and end anywhere.  Rows are only
    put in order, to name the fault, when there is one.
    """
    if _periods_complete(df, keys, time, step_days, first, last):
        return
    w = Window.partitionBy(*keys).orderBy(time)
    at, before, after = F.col(time), F.lag(time).over(w), F.lead(time).over(w)
    next_due = F.date_add(before, step_days)

    def named(period: Column, what: str) -> Column:
        return F.struct(period.alias("period"), F.lit(what).alias("what"))

    fault = (F.when(at == before, named(at, "stands twice"))
             .when(at != next_due, named(next_due, "is missing")))
    if first is not None:
        fault = fault.when(before.isNull() & (at != date_lit(first)),
                           named(date_lit(first), "is missing"))
    if last is not None:
        fault = fault.when(after.isNull() & (at != date_lit(last)),
                           named(F.date_add(at, step_days), "is missing"))
    found = df.select(*keys, fault.alias("_fault")).where("_fault IS NOT NULL").limit(1).collect()
    if found:
        *series, (period, what) = found[0]
        raise ValueError(f"series {tuple(series)}: {time} {period} {what}")


def exclude_listed_names(lines: DataFrame, exclusions: DataFrame) -> DataFrame:
    """Drop lines of a listed store whose name is null or equals a listed raw name.

    The test is three-valued like ``NOT (store = s AND name = n)``: a listed
    store also loses its null-named lines.  Written as a left anti join on
    the store number, so the exclusion list may be of any size: Catalyst
    broadcasts it when its estimated size is below the broadcast threshold
    and falls back to a shuffled join beyond it.
    """
    ex = (exclusions.select(F.col("store_number").alias("_ex_store"),
                            F.col("raw_store_name").alias("_ex_name"))
          .dropDuplicates())
    cond = (F.col("store_number") == F.col("_ex_store")) & (
        F.col("store_name").isNull() | (F.col("store_name") == F.col("_ex_name")))
    return lines.join(ex, cond, "left_anti")
