"""Bounded samples for fitting small models, and the folds that keep rows out of them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(key: str, folds: int) -> Column:
    """The row's fold: the CRC-32 of its key as text, modulo ``folds``."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % folds


def bounded_sample(df: DataFrame, key: str, group: str, rows_per_group: int) -> DataFrame:
    """About ``rows_per_group`` rows of each group, or all if it has fewer.

    A row is taken when the hash of its key is below its group's rate, so
    the same rows are taken whatever the partitions.  ``group`` must have few
    distinct values, such as class labels or languages.
    """
    sizes = {r[0]: r[1] for r in df.groupBy(group).count().collect() if r[0] is not None}
    if not sizes:
        return df.limit(0)
    rate = F.lit(0.0)
    for value, size in sizes.items():
        rate = F.when(F.col(group) == value, rows_per_group / size).otherwise(rate)
    place = F.pmod(F.xxhash64(F.col(key)), F.lit(1 << 30)) / float(1 << 30)
    return df.where(place < rate)
