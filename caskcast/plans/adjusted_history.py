"""Models of histories from which one-off events are taken out.

A bulk order or a closed week says nothing about the coming weeks, and sales from
before a lasting shift stand at a level that no longer holds.  Both are found per series,
taken out of the history, and the models are fitted to what is left.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from caskcast.operators.events import find_events
from caskcast.plans import forecasting as fc
from caskcast.session import ship_package
from caskcast.sources.schemas import MONEY, SERIES_KEYS

EVENT_SCHEMA = "store_number string, category_name string, week_start date, kind string, effect double, weekly_sales decimal(18,2)"


def _events_of_series(weeks: pd.DataFrame) -> pd.DataFrame:
    weeks = weeks.sort_values("week_start", ignore_index=True)
    store, category = weeks.loc[0, SERIES_KEYS]
    found = find_events(weeks["weekly_sales"].to_numpy(float), weeks["has_holiday"].to_numpy(bool))
    rows = [(store, category, weeks.at[at, "week_start"], kind, effect, weeks.at[at, "weekly_sales"]) for at, kind, effect in found]
    return pd.DataFrame(rows, columns=[field.split()[0] for field in EVENT_SCHEMA.split(", ")])


def history_events(panel: DataFrame) -> DataFrame:
    """Each week of a series with an event: its ``kind``, ``effect`` in dollars and ``weekly_sales``.

    ``panel`` has every week of each series once; a task handles one series' weeks at a time.
    """
    ship_package(panel.sparkSession)
    parts = int(panel.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (panel.select(*SERIES_KEYS, "week_start", "weekly_sales", "has_holiday")
            .repartition(parts, *SERIES_KEYS).groupBy(*SERIES_KEYS).applyInPandas(_events_of_series, EVENT_SCHEMA))


def adjust_history(panel: DataFrame, events: DataFrame) -> DataFrame:
    """The panel without its spikes and dips, and with the weeks before a shift at the later level.

    Weeks without sales before a downward shift become negative, as the whole level moves.
    """
    later = Window.partitionBy(*SERIES_KEYS).orderBy("week_start").rowsBetween(1, Window.unboundedFollowing)
    shift = F.when(F.col("kind") == "level_shift", F.col("effect"))
    once = F.when(F.col("kind") != "level_shift", F.col("effect"))
    adjusted = F.col("weekly_sales") - F.coalesce(once, F.lit(0.0)) + F.coalesce(F.sum(shift).over(later), F.lit(0.0))
    return (panel.join(events.select(*SERIES_KEYS, "week_start", "kind", "effect"), [*SERIES_KEYS, "week_start"], "left")
            .withColumn("weekly_sales", adjusted.cast(MONEY)).select(*panel.columns))


def compare_errors(panel: DataFrame, plain: DataFrame, adjusted: DataFrame) -> DataFrame:
    """Per series: the mean absolute error on the holdout weeks of both forecasts."""
    def error(forecasts: DataFrame, name: str) -> DataFrame:
        scored = fc.coverage_and_bias(fc.matched_holdout(panel, forecasts))
        return scored.select(*SERIES_KEYS, F.col("mean_abs_error").alias(name))

    return error(plain, "error_plain").join(error(adjusted, "error_adjusted"), SERIES_KEYS)
