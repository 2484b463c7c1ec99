"""Text and number expressions shared by the jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from caskcast.sources.schemas import MONEY


def normalise_name(col: Column | str) -> Column:
    """Trim outer spaces, collapse inner runs of spaces to one, upper-case."""
    c = F.col(col) if isinstance(col, str) else col
    return F.upper(F.regexp_replace(F.trim(c), " {2,}", " "))


def money_sum(col: str) -> Column:
    """Sum of a decimal(18,2) measure, kept as decimal(18,2)."""
    return F.sum(F.col(col)).cast(MONEY)


def money_sum_zero(col: str) -> Column:
    """As ``money_sum`` but an empty or all-null sum is 0."""
    return F.coalesce(F.sum(F.col(col)), F.lit(0)).cast(MONEY)


def round_money(col: Column) -> Column:
    """Round half away from zero to cents, as decimal(18,2)."""
    return F.round(col, 2).cast(MONEY)


def flag(cond: Column) -> Column:
    """A 0/1 integer flag from a predicate; a null predicate gives 0."""
    return F.when(cond, F.lit(1)).otherwise(F.lit(0)).cast("int")


def round2(col: Column) -> Column:
    """Round a number half away from zero to two decimals, as a double.

    Spark rounds a double through its shortest decimal text, so 1.005
    becomes 1.01 rather than falling to 1.0 by its binary representation.
    """
    return F.round(col, 2).cast("double")
