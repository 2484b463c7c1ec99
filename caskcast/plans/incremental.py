"""Incremental maintenance: batch upserts, daily refreshes and partition restatements.

Three ways to absorb new and corrected lines without rebuilding everything:

- ``merge_batches`` commits the load batches it has not seen in order and reads the
  latest version of every line over all of them.
- ``refresh_daily`` recomputes the stored daily totals of those days that new
  line versions touch, and rewrites only their date partitions.
- ``restate_partitions`` rebuilds only the date partitions of the staged
  table that a reload touches, from all rows of those dates.
"""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException

from caskcast.operators.relational import latest_versions
from caskcast.plans import features as feat
from caskcast.sources import sinks
from caskcast.sources.schemas import INVOICE_LINES, MONEY

DAILY_LATEST_SCHEMA = ("store_number string, category_name string, date date, "
                       "daily_sales decimal(18,2), daily_bottles bigint, "
                       "daily_liters decimal(18,2), lines bigint")
DAILY_LATEST_COLUMNS = ["store_number", "category_name", "date", "daily_sales",
                        "daily_bottles", "daily_liters", "lines"]
DEFAULT_CUTOFF = dt.datetime(2024, 7, 1, tzinfo=dt.timezone.utc)


def _read_record(spark: SparkSession, path: str) -> str | None:
    try:
        rows = spark.read.schema("params string").json(f"{path}/{sinks.PARAMS_FOLDER}").collect()
    except AnalysisException:
        return None
    return rows[0]["params"] if rows else None


# ---------------------------------------------------------------- batch upserts

def merge_batches(spark: SparkSession, lines: DataFrame, root: str,
                  batches_per_commit: int = 500) -> DataFrame:
    """Upsert the load batches that are not committed yet; return the current lines.

    Batches are applied in the order of their first row's ``loaded_at``.  A
    commit appends the rows of the next ``batches_per_commit`` batches as one
    load and then records their ids; a nightly run has one new batch, and only
    the first run has thousands.  Earlier loads are never rewritten.  A load
    without its record is not read and is written again, so a stop keeps all
    commits before it and leaves nothing twice and nothing out.  As an upsert
    keeps the version with the greatest ``loaded_at``, the latest versions over
    all loads are what applying the batches one at a time gives.
    """
    loads, done = [], spark.createDataFrame([], "batch_id bigint")
    while sinks.is_complete(spark, _load_path(root, len(loads)), {"load": len(loads)}):
        path = _load_path(root, len(loads))
        done = done.union(spark.read.schema("batch_id bigint").parquet(f"{path}/batches"))
        loads.append(f"{path}/lines")
    # One row per nightly load.
    arrived = lines.groupBy("batch_id").agg(F.min("loaded_at").alias("first"))
    new = [r["batch_id"] for r in (
        arrived.join(done.toDF("known"), F.col("batch_id").eqNullSafe(F.col("known")), "left_anti")
        .orderBy("first", "batch_id").collect())]
    for at in range(0, len(new), batches_per_commit):
        path, ids = _load_path(root, len(loads)), new[at:at + batches_per_commit]
        held = F.col("batch_id").isin([i for i in ids if i is not None])
        if None in ids:
            held = held | F.col("batch_id").isNull()
        sinks.replace_table(lines.where(held).select(*[f.name for f in INVOICE_LINES.fields]), f"{path}/lines")
        sinks.replace_table(spark.createDataFrame([(i,) for i in ids], "batch_id bigint"), f"{path}/batches")
        sinks.mark_complete(spark, path, {"load": len(loads)})
        loads.append(f"{path}/lines")
    if not loads:
        return spark.createDataFrame([], INVOICE_LINES)
    return latest_versions(spark.read.schema(INVOICE_LINES).parquet(*loads))


def _load_path(root: str, number: int) -> str:
    return f"{root}/loads/{number:06d}"


# ---------------------------------------------------------------- daily refresh

def _micros(t: dt.datetime) -> int:
    if t.tzinfo is None:
        raise ValueError("cut-off times must carry a time zone")
    return int(round(t.timestamp() * 1_000_000))


def write_daily_latest(daily: DataFrame, path: str, loaded_before: dt.datetime) -> None:
    """Store daily totals partitioned by date and record the load cut-off they cover."""
    spark = daily.sparkSession
    sinks.replace_table(daily, path, partition_by=["date"],
                        cluster_by=["store_number", "category_name"])
    sinks.mark_complete(spark, path, {"loaded_before_micros": _micros(loaded_before)})


def read_daily_latest(spark: SparkSession, path: str) -> DataFrame:
    """Stored daily totals; keys whose last line was retracted are kept as
    zero-line rows in storage and left out here."""
    return (spark.read.schema(DAILY_LATEST_SCHEMA).parquet(path)
            .where(F.col("lines") > 0).select(*DAILY_LATEST_COLUMNS))


def _contributions(versions: DataFrame) -> DataFrame:
    keyed = versions.where(F.col("date").isNotNull() & F.col("store_number").isNotNull()
                           & F.col("category_name").isNotNull())
    return keyed.select("store_number", "category_name", "date", F.coalesce("sale_dollars", F.lit(0)).alias("ds"),
                        F.coalesce("bottles_sold", F.lit(0)).alias("db"), F.coalesce("volume_sold_liters", F.lit(0)).alias("dl"))


def refresh_daily(spark: SparkSession, lines: DataFrame, path: str, staging: str) -> DataFrame:
    """Apply lines loaded since the table's recorded cut-off to stored daily totals.

    The touched days are those of the current versions, before and after, of
    every line with a new row.  Their totals are recomputed from current
    versions, written to ``staging`` (so the table is never read while it is
    rewritten), and replace exactly those partitions.  The new cut-off is
    recorded last; a run stopped before that does the same again.
    """
    record = _read_record(spark, path)
    if record is None:
        raise ValueError(f"{path} has no recorded load cut-off")
    cutoff = F.timestamp_micros(F.lit(json.loads(record)["loaded_before_micros"]))
    new = lines.where(F.col("loaded_at") >= cutoff)
    bound = new.agg(F.max(F.unix_micros("loaded_at"))).collect()[0][0]
    if bound is None:
        return read_daily_latest(spark, path)
    ids = new.select("invoice_line_id").distinct()
    old = lines.where(F.col("loaded_at") < cutoff).join(ids, "invoice_line_id", "left_semi")
    before = latest_versions(old)
    after = latest_versions(old.unionByName(new))
    dates = before.select("date").union(after.select("date")).where("date is not null").distinct()
    on_dates = lines.join(dates, "date", "left_semi").select("invoice_line_id").distinct()
    current = latest_versions(lines.join(on_dates, "invoice_line_id", "left_semi")).join(dates, "date", "left_semi")
    keys = ["store_number", "category_name", "date"]
    totals = (_contributions(current).groupBy(*keys)
              .agg(F.sum("ds").cast(MONEY).alias("daily_sales"), F.sum("db").alias("daily_bottles"),
                   F.sum("dl").cast(MONEY).alias("daily_liters"), F.count("*").alias("lines")))
    emptied = (spark.read.schema(DAILY_LATEST_SCHEMA).parquet(path).join(dates, "date", "left_semi")
               .join(totals, keys, "left_anti")
               .select(*keys, F.lit(0).cast(MONEY).alias("daily_sales"), F.lit(0).cast("bigint").alias("daily_bottles"),
                       F.lit(0).cast(MONEY).alias("daily_liters"), F.lit(0).cast("bigint").alias("lines")))
    updated = totals.unionByName(emptied)
    # Keys that lose their last line stay as zero-line rows, so a touched
    # date always has rows in the rewrite and its old files are replaced.
    sinks.replace_table(updated, staging, partition_by=["date"],
                        cluster_by=["store_number", "category_name"])
    staged_new = spark.read.schema(DAILY_LATEST_SCHEMA).parquet(staging)
    (staged_new.select("store_number", "category_name", "daily_sales", "daily_bottles",
                       "daily_liters", "lines", "date")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("date").parquet(path))
    sinks.mark_complete(spark, path, {"loaded_before_micros": int(bound) + 1})
    return read_daily_latest(spark, path)


# ---------------------------------------------------------------- staged restatement

def restate_partitions(lines: DataFrame, path: str, loaded_since: dt.datetime,
                       config: feat.FeatureConfig = feat.FeatureConfig()) -> None:
    """Rebuild the date partitions of the staged table that a reload touches.

    The touched dates are those of staged-scope rows loaded since
    ``loaded_since``; each is rebuilt from all rows of that date (a semi join
    with the touched dates, never a list on the driver) and written with
    dynamic partition overwrite, so other date folders are not rewritten.
    """
    staged_all = feat.stage(lines, config)
    touched = (feat.stage(lines.where(F.col("loaded_at") >= F.lit(loaded_since)), config)
               .select("date").distinct())
    rebuilt = staged_all.join(touched, "date", "left_semi")
    cols = [c for c in feat.STAGED_COLUMNS if c != "date"] + ["date"]
    (rebuilt.repartitionByRange("date", "store_number", "category_name")
     .sortWithinPartitions("date", "store_number", "category_name")
     .select(*cols)
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("date").parquet(path))
