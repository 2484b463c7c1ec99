"""Stopped, resumed and replayed runs end with the same tables as uninterrupted ones."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
import time

import pytest
from pyspark.errors import AnalysisException, StreamingQueryException
from pyspark.sql import functions as F

from caskcast import jobs
from caskcast.operators.relational import latest_versions
from caskcast.plans import incremental as inc
from caskcast.plans import quality as qual
from caskcast.sources import sinks, tables
from caskcast.streaming import lines as streams


def rows(df, drop=()):
    return sorted(tuple(r) for r in df.drop(*drop).collect())


def fresh(label):
    return tempfile.mkdtemp(prefix=f"caskcast-{label}-")


def test_stream_resumes_and_replays_without_loss_or_doubling(spark, odd_dir):
    lines = tables.invoice_lines(spark, odd_dir)
    feed = fresh("feed")
    # Split the delivered lines into load-ordered files by batch, a few
    # batches per file, so the stream sees many micro-batches.
    parts = (lines.withColumn("_part", (F.col("batch_id") / 400).cast("int"))
             .select("_part").distinct().orderBy("_part").collect())
    root = fresh("stream")
    for i, p in enumerate(parts):
        (lines.where((F.col("batch_id") / 400).cast("int") == p["_part"])
         .coalesce(1).write.parquet(os.path.join(feed, f"part_{i:04d}")))
        if i == len(parts) // 2:
            streams.daily_totals_stream(spark, os.path.join(feed, "*"), root, files_per_batch=2)
    got = streams.daily_totals_stream(spark, os.path.join(feed, "*"), root, files_per_batch=2)
    expected = qual.daily_latest(latest_versions(lines))
    assert rows(got) == rows(expected)
    again = streams.daily_totals_stream(spark, os.path.join(feed, "*"), root, files_per_batch=2)
    assert rows(again) == rows(expected)


@pytest.mark.parametrize("stop_before_copy", [True, False])
def test_stopped_micro_batches_are_repeated_without_loss_or_doubling(spark, odd_dir, monkeypatch, stop_before_copy):
    """Corrections arrive in a later micro-batch, which stops once before and once after its table is changed."""
    lines = tables.invoice_lines(spark, odd_dir).where("date >= '2024-06-01' OR date IS NULL")
    feed, root, upsert, mark = fresh("replay-feed"), fresh("replay"), streams.upsert_days, sinks.mark_complete
    again = lines.where("crc32(invoice_line_id) % 5 = 0").withColumns({  # made up: later versions, half of them on another date
        "loaded_at": F.col("loaded_at") + F.expr("INTERVAL 40 DAYS"), "bottles_sold": F.col("bottles_sold") * 2,
        "date": F.when(F.expr("crc32(invoice_line_id) % 2 = 0"), F.date_sub("date", 1)).otherwise(F.col("date"))})

    def drain():
        return (streams.ingest_stream(spark, f"{feed}/*", f"{root}/lines"), streams.daily_totals_stream(spark, f"{feed}/*", f"{root}/daily"))

    lines.coalesce(1).write.parquet(f"{feed}/first")
    drain()
    again.coalesce(1).write.parquet(f"{feed}/second")

    def stopped(*args):
        (mark if stop_before_copy else upsert)(*args)
        raise RuntimeError("stopped")

    monkeypatch.setattr(*((sinks, "mark_complete") if stop_before_copy else (streams, "upsert_days")), stopped)
    for stream, name in ((streams.ingest_stream, "lines"), (streams.daily_totals_stream, "daily")):
        with pytest.raises(StreamingQueryException, match="stopped"):
            stream(spark, f"{feed}/*", f"{root}/{name}")
    monkeypatch.undo()
    current, daily = drain()
    everything = lines.unionByName(again)
    assert rows(current) == rows(latest_versions(qual.valid_lines(everything)))
    assert rows(daily) == rows(qual.daily_latest(latest_versions(everything)))
    assert rows(spark.read.parquet(f"{root}/lines/quarantine")) == rows(qual.invalid_lines(everything))


def files_of(folder):
    return {os.path.join(d, f) for d, _, names in os.walk(folder) for f in names if f.endswith(".parquet")}


def test_merge_takes_in_later_batches_and_resumes_after_a_stop(spark, odd_dir):
    lines = tables.invoice_lines(spark, odd_dir)
    middle = lines.selectExpr("percentile(batch_id, 0.5)").first()[0]
    root = fresh("merge")
    early = lines.where(f"batch_id <= {middle}")
    assert rows(inc.merge_batches(spark, early, root)) == rows(latest_versions(early))
    loads = len(os.listdir(os.path.join(root, "loads")))
    first_load = files_of(os.path.join(root, "loads", "000000", "lines"))
    full = rows(inc.merge_batches(spark, lines, root))
    assert full == rows(latest_versions(lines))
    assert first_load == files_of(os.path.join(root, "loads", "000000", "lines"))
    # Forget the last commit, as if the run had stopped before it.
    after = len(os.listdir(os.path.join(root, "loads")))
    assert after > loads
    sinks.mark_complete(spark, os.path.join(root, "loads", f"{after - 1:06d}"), {"stopped": True})
    assert rows(inc.merge_batches(spark, lines, root)) == full
    assert rows(inc.merge_batches(spark, lines, root)) == full
    assert len(os.listdir(os.path.join(root, "loads"))) == after


def test_merge_stopped_between_two_commits_keeps_the_first(spark, odd_dir, monkeypatch):
    lines = tables.invoice_lines(spark, odd_dir).where("loaded_at < '2017-06-01'")
    lines = lines.withColumn("batch_id", F.when(F.col("batch_id") % 50 != 0, F.col("batch_id")))  # some ids are null
    root, commits, mark = fresh("merge-stop"), [], sinks.mark_complete

    def stop_at_second(*args):
        commits.append(args)
        if len(commits) == 2:
            raise RuntimeError("stopped")
        mark(*args)

    monkeypatch.setattr(sinks, "mark_complete", stop_at_second)
    with pytest.raises(RuntimeError):
        inc.merge_batches(spark, lines, root, batches_per_commit=150)
    kept = files_of(os.path.join(root, "loads", "000000"))
    want = rows(latest_versions(lines))
    assert rows(inc.merge_batches(spark, lines, root, batches_per_commit=150)) == want
    assert kept == files_of(os.path.join(root, "loads", "000000"))
    made = len(os.listdir(os.path.join(root, "loads")))
    assert made > 2 and rows(inc.merge_batches(spark, lines, root)) == want
    assert len(os.listdir(os.path.join(root, "loads"))) == made
    first = spark.read.parquet(f"{root}/loads/000000/lines").groupBy("batch_id").agg(F.min("loaded_at")).agg(F.max("min(loaded_at)")).first()[0]
    second = spark.read.parquet(f"{root}/loads/000001/lines").groupBy("batch_id").agg(F.min("loaded_at")).agg(F.min("min(loaded_at)")).first()[0]
    assert first <= second


def test_daily_refresh_stopped_before_its_record_is_repeated_harmlessly(spark, odd_dir):
    lines = tables.invoice_lines(spark, odd_dir).where("date >= '2024-05-01'")
    want = rows(qual.daily_latest(latest_versions(lines)))
    path, staging = fresh("daily") + "/table", fresh("staging") + "/days"
    inc.write_daily_latest(qual.daily_latest(latest_versions(lines.where(F.col("loaded_at") < F.lit(inc.DEFAULT_CUTOFF)))),
                           path, inc.DEFAULT_CUTOFF)
    assert rows(inc.refresh_daily(spark, lines, path, staging)) == want
    sinks.mark_complete(spark, path, {"loaded_before_micros": inc._micros(inc.DEFAULT_CUTOFF)})
    kept = files_of(os.path.join(path, "date=2024-05-02"))
    assert rows(inc.refresh_daily(spark, lines, path, staging)) == want
    assert kept == files_of(os.path.join(path, "date=2024-05-02"))


def test_streams_read_a_table_that_is_a_folder(spark, odd_dir):
    folder = fresh("folder-table")
    lines = tables.invoice_lines(spark, odd_dir)
    lines.repartition(3).write.parquet(f"{folder}/invoice_lines.parquet")
    assert jobs.stream_ingest_invoice_lines(spark, folder).count() == jobs.stream_ingest_invoice_lines(spark, odd_dir).count() > 0
    with pytest.raises(AnalysisException):
        jobs.stream_ingest_invoice_lines(spark, fresh("nothing"))


def test_final_weeks_equal_their_totals_and_are_past_the_bound(spark, odd_dir):
    root = fresh("weeks")
    got = streams.weekly_late_cutoff_stream(spark, odd_dir, root, glob="invoice_lines*.parquet")
    final = spark.read.parquet(f"{root}/final_weeks")
    assert final.count() > 0
    current = {(r.store_number, r.category_name, r.week_start): (r.weekly_sales, r.counted_lines)
               for r in got.collect()}
    bound = tables.invoice_lines(spark, odd_dir).agg(F.max(F.to_date("loaded_at"))).collect()[0][0]
    for r in final.where("lines > 0").collect():
        assert current[(r.store_number, r.category_name, r.week_start)] == (r.sales, r.lines)
        assert (bound - r.week_start).days > 6 + 28
