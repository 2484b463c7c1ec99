"""Joins whose frequent keys do not gather in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_SHARE = 10_000


def join_by_frequency(rows: DataFrame, table: DataFrame, keys: list[str], frequency: str, total: int, how: str = "inner") -> DataFrame:
    """Join ``rows`` with a ``table`` that has one row per key and says how many of the ``total`` rows have it.

    At most 10,000 keys can each have a ten-thousandth of all rows.  That part of the table is
    broadcast, so its rows stay where they are; the other keys are joined as Spark sees fit.
    ``how`` is ``inner`` or ``left``.
    """
    frequent = F.col(frequency) * _SHARE >= total
    often = F.broadcast(table.where(frequent))
    rest = rows.join(often.select(keys), keys, "left_anti")
    return rows.join(often, keys).unionByName(rest.join(table.where(~frequent), keys, how))
