"""Structured Streaming jobs over the invoice-line feed.

All jobs read the delivered line files with ``readStream`` and a declared
schema.  Each micro-batch is merged into a table of lines with one folder per month:
of its lines, those newer than the stored version replace it, and only the folders
where such lines stand or stood are rewritten.  The table itself tells which version
of a line is the newest, so nothing grows in memory as lines pile up.

Totals are added up anew for the months of a micro-batch, so a replaced version drops
out of the total it was in.  Rows that only need to be kept, such as invalid and late
ones, go to plain file sinks.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caskcast.functions.dates import utc_date, week_start
from caskcast.functions.text import money_sum_zero
from caskcast.operators.relational import latest_versions
from caskcast.plans import quality as qual
from caskcast.sources import sinks
from caskcast.sources.schemas import INVOICE_LINES, MONEY

KEYS = ["store_number", "category_name"]
LINE_COLUMNS = [f.name for f in INVOICE_LINES.fields]

#: Bytes of the files that one micro-batch takes.  Each rewrites the months it touches, so neither
#: many small files nor a long backlog must make many micro-batches.
BATCH_BYTES = 1 << 33
#: The month of lines without a date.
NO_MONTH = "1900-01-01"


def line_stream(spark: SparkSession, folder: str, glob: str | None = None,
                files_per_batch: int | None = None) -> DataFrame:
    """Line files arriving in ``folder``, or in its files and folders that match ``glob``, as a stream.

    Files are read with the declared schema, ``files_per_batch`` or else ``BATCH_BYTES`` of
    them per micro-batch, in the order the file source discovers them.
    """
    limit = ("maxBytesPerTrigger", BATCH_BYTES) if files_per_batch is None else ("maxFilesPerTrigger", files_per_batch)
    reader = spark.readStream.schema(INVOICE_LINES).option(*limit)
    if glob:
        # In the path, the pattern matches a table's file as well as its folder of part files.
        folder = f"{folder.rstrip('/')}/{glob}"
        spark.read.schema(INVOICE_LINES).parquet(folder)  # fails when nothing matches
    return reader.parquet(folder)


def _stored(spark: SparkSession, path: str) -> DataFrame | None:
    """The table at ``path``, or None while nothing has been written there."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


# ---------------------------------------------------------------- sinks

def append_rows(rows: DataFrame, path: str, checkpoint: str) -> None:
    """Append everything available to a Parquet table, each row exactly once, and stop."""
    (rows.writeStream.format("parquet").option("path", path).option("checkpointLocation", checkpoint)
     .trigger(availableNow=True).start().awaitTermination())


def merge_rows(rows: DataFrame, handle: Callable[[DataFrame, int], None], checkpoint: str) -> None:
    """Hand everything available to ``handle``, one micro-batch at a time, and stop."""
    (rows.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
     .trigger(availableNow=True).start().awaitTermination())


def by_folder(rows: DataFrame, folder: str, keys: list[str]) -> DataFrame:
    """Deal rows out so that few tasks write to each folder.

    Streams run without adaptive execution, which ignores rebalance hints: every task would
    write a file to every folder.
    """
    return rows.repartition(F.col(folder), F.pmod(F.xxhash64(*keys), F.lit(4)))


# ---------------------------------------------------------------- current lines

def month_of(date: str) -> Column:
    return F.coalesce(F.trunc(date, "month"), F.lit(NO_MONTH).cast("date"))


def upsert_days(batch: DataFrame, batch_id: int, path: str, date: str) -> None:
    """Merge delivered lines into the table of current lines, which has one folder per month of ``date``.

    The version with the greatest ``loaded_at`` stands, in whatever order versions arrive.  A
    correction may move a line to another month; the folder that it leaves keeps the old row, no
    longer current.  The new folders are first written aside and recorded as complete.  A
    micro-batch that is repeated after a stop copies them again, so folders that the stop left
    half replaced lose no row.
    """
    spark, staged, record = batch.sparkSession, f"{path}_staged", {"batch": batch_id}
    arrived = latest_versions(batch).withColumns({"is_current": F.lit(True), "month": month_of(date)})
    stored = _stored(spark, path)
    if stored is not None:
        if not sinks.is_complete(spark, staged, record):
            known = stored.where("is_current").select(F.col("invoice_line_id").alias("_id"), F.col("loaded_at").alias("_loaded"),
                                                      F.col("month").alias("_left"))
            newer = F.col("_id").isNull() | (F.col("loaded_at") > F.col("_loaded")) | (
                F.col("loaded_at").isNotNull() & F.col("_loaded").isNull())
            changed = arrived.join(known, F.col("invoice_line_id") == F.col("_id"), "left").where(newer).persist()
            months = [r[0] for r in changed.select(F.explode(F.array("month", "_left")).alias("month"))
                      .where("month IS NOT NULL").distinct().collect()]  # as many as the calendar has
            moved = changed.select(F.col("invoice_line_id").alias("_id"), F.col("month").alias("_to"))
            kept = (stored.where(F.col("month").isin(months))
                    .join(moved, F.col("invoice_line_id") == F.col("_id"), "left")
                    .where(F.col("_id").isNull() | (F.col("month") != F.col("_to")))
                    .withColumn("is_current", F.col("is_current") & F.col("_id").isNull()))
            rows = kept.select(*arrived.columns).unionByName(changed.select(*arrived.columns))
            sinks.replace_table(by_folder(rows, "month", ["invoice_line_id"]), staged, ["month"])
            sinks.mark_complete(spark, staged, record)
            changed.unpersist()
        arrived = spark.read.schema(arrived.schema).parquet(staged)
    (by_folder(arrived, "month", ["invoice_line_id"]).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("month").parquet(path))


def touched_months(batch: DataFrame, batch_id: int, path: str, date: str) -> list:
    """Every month whose lines a merged micro-batch may have changed; as many as the calendar has."""
    spark, staged = batch.sparkSession, f"{path}_staged"
    months = batch.select(month_of(date).alias("month"))
    if sinks.is_complete(spark, staged, {"batch": batch_id}):
        months = months.union(spark.read.schema("month date").parquet(staged))
    return [r[0] for r in months.distinct().collect()]


def ingest_stream(spark: SparkSession, source: str, root: str, glob: str | None = None,
                  files_per_batch: int | None = None) -> DataFrame:
    """Validate the stream, quarantine invalid rows, upsert valid rows by line id."""
    lines = qual.with_reason(line_stream(spark, source, glob, files_per_batch))
    append_rows(lines.where("reason IS NOT NULL"), f"{root}/quarantine", f"{root}/checkpoints/quarantine")
    merge_rows(lines.where("reason IS NULL").select(*LINE_COLUMNS),
               lambda batch, batch_id: upsert_days(batch, batch_id, f"{root}/current_lines", "date"),
               f"{root}/checkpoints/current_lines")
    return read_current_lines(spark, root)


def read_current_lines(spark: SparkSession, root: str) -> DataFrame:
    stored = _stored(spark, f"{root}/current_lines")
    return spark.createDataFrame([], INVOICE_LINES) if stored is None else stored.where("is_current").select(*LINE_COLUMNS)


# ---------------------------------------------------------------- totals

def maintain_totals(lines: DataFrame, root: str, period_name: str, period: Column,
                    after: Callable[[DataFrame, int], None] = lambda batch, batch_id: None) -> DataFrame:
    """Drain a stream of lines into the table of totals per series and period; return the table.

    Versions without a period, store or category are in no total.
    """
    spark = lines.sparkSession
    counts = reduce(Column.__and__, [F.col(c).isNotNull() for c in [*KEYS, period_name]], F.col("is_current"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        upsert_days(batch, batch_id, f"{root}/counted_lines", period_name)
        months = touched_months(batch, batch_id, f"{root}/counted_lines", period_name)
        if not months:
            return
        # Lines that left a month stay in it with nothing to count, so each month has a row to replace its folder with.
        totals = (spark.read.parquet(f"{root}/counted_lines").where(F.col("month").isin(months))
                  .groupBy(*KEYS, F.when(counts, F.col(period_name)).alias(period_name), "month")
                  .agg(money_sum_zero("sale_dollars").alias("sales"),
                       F.coalesce(F.sum("bottles_sold"), F.lit(0)).cast("long").alias("bottles"),
                       money_sum_zero("volume_sold_liters").alias("liters"),
                       F.count(F.when(counts, 1)).alias("lines")))
        (by_folder(totals, "month", KEYS).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("month").parquet(f"{root}/totals"))
        after(batch, batch_id)

    columns = ["invoice_line_id", *KEYS, period_name, "sale_dollars", "bottles_sold", "volume_sold_liters", "loaded_at"]
    merge_rows(lines.withColumn(period_name, period).select(*columns), handle, f"{root}/checkpoints/totals")
    return read_totals(spark, root, period_name)


def read_totals(spark: SparkSession, root: str, period_name: str) -> DataFrame:
    """Current totals of all series and periods that have a line."""
    stored = _stored(spark, f"{root}/totals")
    if stored is None:
        stored = spark.createDataFrame([], f"store_number string, category_name string, sales decimal(18,2), "
                                           f"bottles long, liters decimal(18,2), lines long, {period_name} date")
    return stored.where("lines > 0")


def daily_totals_stream(spark: SparkSession, source: str, root: str, glob: str | None = None,
                        files_per_batch: int | None = None) -> DataFrame:
    """Per-series daily totals where each line id counts once, with its latest version."""
    totals = maintain_totals(line_stream(spark, source, glob, files_per_batch), root, "date", F.col("date"))
    return totals.select(*KEYS, "date", F.col("sales").alias("daily_sales"), F.col("bottles").alias("daily_bottles"),
                         F.col("liters").alias("daily_liters"), "lines")


def finalise_weeks(batch: DataFrame, batch_id: int, root: str, max_lag_days: int) -> None:
    """Copy weeks that can no longer change into the final weekly table.

    Lines arrive in the order of their load dates.  A week is final once a line was
    loaded more than ``max_lag_days`` after its Sunday: any later line for it would be
    late.  Each final week is written once, in the folder of the micro-batch that reached
    it, so a first load of many years makes no folder for each week.
    """
    spark, final = batch.sparkSession, f"{root}/final_weeks"
    reached = batch.agg(utc_date(F.max("loaded_at"))).first()[0]
    ready = read_totals(spark, root, "week_start").where(F.date_add("week_start", 6 + max_lag_days) < F.lit(reached))
    done = _stored(spark, final)
    if done is not None:  # a repeated micro-batch replaces its own folder
        earlier = done.where(F.col("batch") != batch_id).select("week_start").distinct()
        ready = ready.join(F.broadcast(earlier), "week_start", "left_anti")  # as many as the calendar has
    (ready.withColumn("batch", F.lit(batch_id)).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("batch").parquet(final))


def weekly_late_cutoff_stream(spark: SparkSession, source: str, root: str,
                              glob: str | None = None, max_lag_days: int = 28,
                              files_per_batch: int | None = None) -> DataFrame:
    """Weekly totals of valid lines that arrive at most ``max_lag_days`` after their date.

    Late rows go to a side table and never count; per line id the counted
    version is the latest valid on-time one.  A week can still change while
    on-time lines for it may arrive, i.e. until ``max_lag_days`` after its
    Sunday; after that its totals are final.
    """
    valid = qual.valid_lines(line_stream(spark, source, glob, files_per_batch))
    late = F.datediff(utc_date("loaded_at"), F.col("date")) > max_lag_days
    append_rows(valid.where(late), f"{root}/late_lines", f"{root}/checkpoints/late_lines")
    totals = maintain_totals(valid.where(~late), root, "week_start", week_start("date"),
                             lambda batch, batch_id: finalise_weeks(batch, batch_id, root, max_lag_days))
    return totals.select(*KEYS, "week_start", F.col("sales").alias("weekly_sales"), F.col("bottles").alias("weekly_bottles"),
                         F.col("lines").alias("counted_lines"))


STREAM_INGEST_SQL = """
WITH v AS (""" + qual.VALID_LINES_SQL.strip() + """)
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY invoice_line_id ORDER BY loaded_at DESC) AS rn
  FROM v) WHERE rn = 1
"""

STREAM_WEEKLY_LATE_CUTOFF_SQL = """
WITH v AS (""" + qual.VALID_LINES_SQL.strip() + """),
ok AS (SELECT * FROM v WHERE CAST(timezone('UTC', loaded_at) AS DATE) - date <= 28),
cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY invoice_line_id ORDER BY loaded_at DESC) AS rn
    FROM ok) WHERE rn = 1)
SELECT store_number, category_name, CAST(date_trunc('week', date) AS DATE) AS week_start,
       CAST(coalesce(sum(sale_dollars), 0) AS DECIMAL(18, 2)) AS weekly_sales,
       CAST(coalesce(sum(bottles_sold), 0) AS BIGINT) AS weekly_bottles,
       count(*) AS counted_lines
FROM cur GROUP BY 1, 2, 3
"""
