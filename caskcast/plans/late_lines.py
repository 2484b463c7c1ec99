"""Full sales of the latest weeks, estimated while their lines are still arriving.

A week that has just ended looks weak, because some of its lines arrive weeks
later.  How much of a week is known at each age is measured on a year of older
weeks, as they stood at that age, and the latest weeks are scaled up by it.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caskcast.functions.dates import date_lit
from caskcast.operators.relational import with_series_dates
from caskcast.plans import panel as pan
from caskcast.sources.schemas import MONEY, SERIES_KEYS

AS_OF = dt.date(2024, 10, 7)
RECENT_WEEKS = 12
# The year of weeks that completeness is measured on, counted back from the run:
# old enough for nearly all of their lines to have arrived.
SETTLED_WEEKS = (31, 82)


def seen_by_age(lines: DataFrame, exclusions: DataFrame, as_of: dt.date = AS_OF) -> DataFrame:
    """Weekly sums by the date that first saw them, for every date that the estimates compare."""
    if as_of.weekday():
        raise ValueError("as_of must be a Monday")
    newest, oldest = SETTLED_WEEKS
    dates = [as_of - i * pan.WEEK for i in range(newest - RECENT_WEEKS, oldest)]
    return pan.first_seen(lines, exclusions, [*dates, as_of, pan.ALL_LOADED], last=pan.LAST_WEEK)


def completeness_by_age(seen: DataFrame, as_of: dt.date = AS_OF) -> DataFrame:
    """The share of a week's sales that is known ``age_weeks`` after its Monday; null without sales."""
    newest, oldest = SETTLED_WEEKS
    settled = seen.where(F.col("week_start").between(date_lit(as_of - oldest * pan.WEEK), date_lit(as_of - newest * pan.WEEK)))

    def known_on(day: Column) -> Column:
        return F.sum(F.when(F.col("seen_on") <= day, F.col("weekly_sales")))

    early = F.array(*[known_on(F.date_add("week_start", 7 * k)) for k in range(1, RECENT_WEEKS + 1)])
    return (settled.agg(known_on(date_lit(as_of)).alias("full"), early.alias("early"))
            .select("full", F.posexplode("early").alias("pos", "known"))
            .select((F.col("pos") + 1).alias("age_weeks"),
                    F.when((F.col("full") > 0) & (F.col("known") > 0),
                           F.col("known").cast("double") / F.col("full").cast("double")).alias("completeness")))


def estimate_recent(seen: DataFrame, as_of: dt.date = AS_OF,
                    unmodelled: Sequence[str] = pan.UNMODELLED_STORES) -> DataFrame:
    """The weeks before ``as_of`` of each modelled series: seen, estimated and final sales."""
    seen = seen.where(~F.col("store_number").isin(list(unmodelled)))
    by_then = F.col("seen_on") <= date_lit(as_of)
    first, last = as_of - RECENT_WEEKS * pan.WEEK, as_of - pan.WEEK
    series = (seen.where(by_then).groupBy(*SERIES_KEYS).agg(F.sum("lines").alias("lines"))
              .where("lines > 0").select(*SERIES_KEYS))
    sums = (seen.where(F.col("week_start").between(date_lit(first), date_lit(last)))
            .groupBy(*SERIES_KEYS, "week_start")
            .agg(F.sum(F.when(by_then, F.col("weekly_sales"))).alias("seen"), F.sum("weekly_sales").alias("final")))
    age = F.datediff(date_lit(as_of), "week_start") / 7
    return (with_series_dates(series, first, last, "week_start", 7)
            .join(sums, [*SERIES_KEYS, "week_start"], "left")
            .withColumn("age_weeks", age.cast("int"))
            .withColumn("seen_sales", F.coalesce("seen", F.lit(0)).cast(MONEY))
            .join(F.broadcast(completeness_by_age(seen, as_of)), "age_weeks")
            .select(*SERIES_KEYS, "week_start", "age_weeks", "seen_sales", "completeness",
                    (F.col("seen_sales").cast("double") / F.col("completeness")).alias("estimated_sales"),
                    F.coalesce("final", F.lit(0)).cast(MONEY).alias("final_sales")))


def complete_panel(panel: DataFrame, estimates: DataFrame) -> DataFrame:
    """The panel with estimated sales in its latest weeks; weeks without an estimate stay as seen."""
    keys = [*SERIES_KEYS, "week_start"]
    return (panel.join(estimates.select(*keys, "estimated_sales"), keys, "left")
            .withColumn("weekly_sales", F.coalesce(F.col("estimated_sales").cast(MONEY), "weekly_sales"))
            .select(*panel.columns))


COMPLETE_RECENT_WEEKS_SQL = """
WITH versions AS (
  SELECT *, lead(loaded_at) OVER (PARTITION BY invoice_line_id ORDER BY loaded_at) AS replaced_at
  FROM invoice_lines),
usable AS (
  SELECT store_number, upper(regexp_replace(trim(category_name), ' {2,}', ' ', 'g')) AS category_name,
         CAST(date_trunc('week', date) AS DATE) AS week_start, coalesce(sale_dollars, 0) AS sale_dollars,
         loaded_at, coalesce(replaced_at, TIMESTAMPTZ '9999-01-01 00:00:00+00') AS replaced_at
  FROM versions v
  WHERE date BETWEEN DATE '2017-01-02' AND DATE '2025-01-05'
    AND store_number <> '4417' AND category_name IS NOT NULL
    AND NOT EXISTS (
      SELECT 1 FROM name_exclusions e
      WHERE e.store_number = v.store_number
        AND (v.store_name IS NULL OR v.store_name = e.raw_store_name))),
known AS (
  SELECT * FROM usable
  WHERE loaded_at < TIMESTAMPTZ '2024-10-07 00:00:00+00' AND replaced_at >= TIMESTAMPTZ '2024-10-07 00:00:00+00'),
ages AS (SELECT CAST(k AS INTEGER) AS age_weeks FROM range(1, 13) t(k)),
early AS (
  SELECT age_weeks, sum(sale_dollars) AS s
  FROM usable, ages
  WHERE week_start BETWEEN DATE '2024-10-07' - 82 * 7 AND DATE '2024-10-07' - 31 * 7
    AND loaded_at < CAST(week_start + 7 * age_weeks AS TIMESTAMPTZ)
    AND replaced_at >= CAST(week_start + 7 * age_weeks AS TIMESTAMPTZ)
  GROUP BY 1),
complete AS (
  SELECT age_weeks, CASE WHEN e.s > 0 AND f.s > 0 THEN CAST(e.s AS DOUBLE) / CAST(f.s AS DOUBLE) END AS completeness
  FROM ages LEFT JOIN early e USING (age_weeks), (
    SELECT sum(sale_dollars) AS s FROM known
    WHERE week_start BETWEEN DATE '2024-10-07' - 82 * 7 AND DATE '2024-10-07' - 31 * 7) f),
series AS (SELECT DISTINCT store_number, category_name FROM known),
seen AS (SELECT store_number, category_name, week_start, sum(sale_dollars) AS s FROM known GROUP BY 1, 2, 3),
final AS (
  SELECT store_number, category_name, week_start, sum(sale_dollars) AS s
  FROM usable WHERE replaced_at = TIMESTAMPTZ '9999-01-01 00:00:00+00' GROUP BY 1, 2, 3),
grid AS (SELECT *, CAST(DATE '2024-10-07' - 7 * age_weeks AS DATE) AS week_start FROM series, complete)
SELECT store_number, category_name, week_start, age_weeks,
       CAST(coalesce(seen.s, 0) AS DECIMAL(18, 2)) AS seen_sales, completeness,
       CAST(coalesce(seen.s, 0) AS DOUBLE) / completeness AS estimated_sales,
       CAST(coalesce(final.s, 0) AS DECIMAL(18, 2)) AS final_sales
FROM grid LEFT JOIN seen USING (store_number, category_name, week_start)
LEFT JOIN final USING (store_number, category_name, week_start)
"""
