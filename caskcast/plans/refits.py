"""Refit only the models whose history changed.

Lines that arrive late or corrected move the history of few series.  The
others keep their models, which a new fit to the same weeks would only repeat.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caskcast.functions.dates import date_lit
from caskcast.plans import forecasting as fc
from caskcast.plans import panel as pan
from caskcast.sources.schemas import MONEY, SERIES_KEYS

MODELS_AS_OF = dt.date(2024, 10, 7)


def history_changes(seen: DataFrame, models_as_of: dt.date = MODELS_AS_OF,
                    unmodelled: Sequence[str] = pan.UNMODELLED_STORES) -> DataFrame:
    """What has changed in each modelled series since ``models_as_of``, and what to do with its model.

    ``seen`` holds the weekly sums by the date that first saw them.  ``action`` is
    ``fit`` for a new series, ``drop`` for one without a line left, ``refit`` where
    some week's sales differ, else ``keep``.
    """
    before = F.col("seen_on") <= date_lit(models_as_of)
    weeks = (seen.where(~F.col("store_number").isin(list(unmodelled)))
             .groupBy(*SERIES_KEYS, "week_start")
             .agg(F.coalesce(F.sum(F.when(before, F.col("weekly_sales"))), F.lit(0)).alias("old"),
                  F.sum("weekly_sales").alias("new"),
                  F.coalesce(F.sum(F.when(before, F.col("lines"))), F.lit(0)).alias("old_lines"),
                  F.sum("lines").alias("new_lines")))
    was, now = F.sum("old_lines") > 0, F.sum("new_lines") > 0
    changed = F.count_if(F.col("old") != F.col("new"))
    return (weeks.groupBy(*SERIES_KEYS)
            .agg(changed.alias("changed_weeks"), F.sum(F.col("new") - F.col("old")).cast(MONEY).alias("sales_change"),
                 F.when(was & now, F.when(changed > 0, "refit").otherwise("keep"))
                 .when(now, "fit").when(was, "drop").alias("action"))
            .where("action IS NOT NULL"))


def refresh_models(spark: SparkSession, seen: DataFrame, changes: DataFrame, holidays: DataFrame, path: str,
                   staging: str, last: dt.date = fc.TRAIN_END, horizon: int = fc.HORIZON) -> None:
    """Bring the model table at ``path`` up to date with all rows of ``seen``.

    Only series to fit or refit are fitted.  The new table is complete under
    ``staging`` before it replaces the old one.
    """
    due = changes.where("action IN ('fit', 'refit')").select(*SERIES_KEYS)
    panel = pan.panel_on(seen.join(due, SERIES_KEYS, "left_semi"), pan.ALL_LOADED, holidays, last=last)
    pan.write_panel(panel, f"{staging}/panel")
    fc.save_models(fc.train(pan.read_panel(spark, f"{staging}/panel"), pan.FIRST_WEEK, last, horizon=horizon),
                   f"{staging}/fitted")
    kept = fc.load_models(spark, path).join(changes.where("action = 'keep'").select(*SERIES_KEYS), SERIES_KEYS, "left_semi")
    fc.save_models(kept.unionByName(fc.load_models(spark, f"{staging}/fitted")), f"{staging}/models")
    fc.save_models(fc.load_models(spark, f"{staging}/models"), path)
