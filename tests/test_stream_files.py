"""Streams over many small files write few files, and lines that move between months are counted once."""

from __future__ import annotations

import datetime as dt
import glob
import tempfile
from decimal import Decimal

from caskcast.sources.schemas import INVOICE_LINES
from caskcast.streaming import lines as streams


def line(number, date, version, bottles=1):
    """An invoice line made up for the test."""
    return (f"line-{number}", date, "1", "SHOP", "TOWN", "COUNTY", "RUM", 7, "RUM 7", 750, Decimal("9.00"), bottles,
            Decimal(9 * bottles), Decimal("0.75"), version, dt.datetime(2024, 5, version, tzinfo=dt.timezone.utc))


def test_small_files_share_a_micro_batch_and_a_folder_gets_few_files(spark):
    feed, root = tempfile.mkdtemp(prefix="caskcast-feed-"), tempfile.mkdtemp(prefix="caskcast-stream-")
    days = [dt.date(2024, 1 + i % 3, 1 + i % 28) for i in range(300)]
    rows = [line(i, day, 1) for i, day in enumerate(days)]
    spark.createDataFrame(rows, INVOICE_LINES).repartition(6).write.parquet(f"{feed}/first")
    streams.daily_totals_stream(spark, f"{feed}/*", root)
    assert [p.rsplit("/", 1)[1] for p in glob.glob(f"{root}/checkpoints/totals/commits/*")] == ["0"]
    for folder in glob.glob(f"{root}/totals/month=*"):
        assert len(glob.glob(f"{folder}/*.parquet")) <= 4


def test_a_month_that_loses_its_only_line_has_no_total(spark):
    feed, root = tempfile.mkdtemp(prefix="caskcast-feed-"), tempfile.mkdtemp(prefix="caskcast-stream-")
    for name, rows in (("a", [line(1, dt.date(2024, 1, 31), 1), line(2, dt.date(2024, 2, 1), 1)]),
                       ("b", [line(1, dt.date(2024, 2, 1), 2, bottles=5)]), ("c", [line(2, None, 3)])):
        spark.createDataFrame(rows, INVOICE_LINES).coalesce(1).write.parquet(f"{feed}/{name}")
        totals = streams.daily_totals_stream(spark, f"{feed}/*", root)
    assert [(r["date"], r["daily_bottles"], r["lines"]) for r in totals.collect()] == [(dt.date(2024, 2, 1), 5, 1)]


def test_ingest_puts_small_files_into_few(spark):
    feed, root = tempfile.mkdtemp(prefix="caskcast-feed-"), tempfile.mkdtemp(prefix="caskcast-stream-")
    rows = [line(i, dt.date(2024, 1 + i % 3, 1 + i % 28), 1) for i in range(300)]
    spark.createDataFrame(rows, INVOICE_LINES).repartition(6).write.parquet(f"{feed}/first")
    assert streams.ingest_stream(spark, f"{feed}/*", root).count() == 300
    assert len(glob.glob(f"{root}/current_lines/*/*.parquet")) <= 3 * 4


def test_weekly_totals_put_small_files_into_few(spark):
    feed, root = tempfile.mkdtemp(prefix="caskcast-feed-"), tempfile.mkdtemp(prefix="caskcast-stream-")
    rows = [line(i, dt.date(2024, 4, 8 + i % 21), 1) for i in range(210)]
    spark.createDataFrame(rows, INVOICE_LINES).repartition(6).write.parquet(f"{feed}/first")
    totals = streams.weekly_late_cutoff_stream(spark, f"{feed}/*", root)
    assert sorted(r["counted_lines"] for r in totals.collect()) == [70, 70, 70]
    assert len(glob.glob(f"{root}/totals/*/*.parquet")) <= 4


def versions_in_any_order(spark, feed):
    """Files made up for the test: an older version arrives after a newer one, and a correction moves a line to another month."""
    may = dt.date(2024, 5, 1)
    for name, rows in (("a", [line(1, may, 5, bottles=5), line(2, may, 1)]), ("b", [line(1, dt.date(2024, 4, 30), 4), line(2, may, 1)]),
                       ("c", [line(2, dt.date(2024, 4, 1), 6, bottles=2)])):
        spark.createDataFrame(rows, INVOICE_LINES).coalesce(1).write.parquet(f"{feed}/{name}")
        yield name


def test_current_lines_are_told_by_the_table_and_not_kept_in_memory(spark):
    feed, root = tempfile.mkdtemp(prefix="caskcast-feed-"), tempfile.mkdtemp(prefix="caskcast-stream-")
    for _ in versions_in_any_order(spark, feed):
        current = streams.ingest_stream(spark, f"{feed}/*", root)
    assert sorted((r["invoice_line_id"], r["date"], r["bottles_sold"]) for r in current.collect()) == [
        ("line-1", dt.date(2024, 5, 1), 5), ("line-2", dt.date(2024, 4, 1), 2)]
    assert not glob.glob(f"{root}/checkpoints/*/state/*")


def test_weekly_totals_follow_the_newest_version_without_keeping_lines_in_memory(spark):
    feed, root = tempfile.mkdtemp(prefix="caskcast-feed-"), tempfile.mkdtemp(prefix="caskcast-stream-")
    for _ in versions_in_any_order(spark, feed):
        totals = streams.weekly_late_cutoff_stream(spark, f"{feed}/*", root, max_lag_days=90)
    assert sorted((r["week_start"], r["weekly_bottles"]) for r in totals.collect()) == [
        (dt.date(2024, 4, 1), 2), (dt.date(2024, 4, 29), 5)]
    assert not glob.glob(f"{root}/checkpoints/*/state/*")


def test_final_weeks_are_written_once_and_share_the_folder_of_their_micro_batch(spark):
    """Each line, made up for the test, is loaded the day after its date."""
    feed, root = tempfile.mkdtemp(prefix="caskcast-feed-"), tempfile.mkdtemp(prefix="caskcast-stream-")
    weeks = [dt.date(2023, 11, 6) + dt.timedelta(weeks=i) for i in range(22)]
    for folders, (sold, final) in enumerate([(weeks[:20], weeks[:15]), (weeks[20:], weeks[:17])], 1):
        rows = [(*line(str(day), day, 1)[:-1], dt.datetime(day.year, day.month, day.day, tzinfo=dt.timezone.utc) + dt.timedelta(1))
                for day in sold]
        spark.createDataFrame(rows, INVOICE_LINES).coalesce(1).write.parquet(f"{feed}/{folders}")
        streams.weekly_late_cutoff_stream(spark, f"{feed}/*", root)
        assert sorted(r["week_start"] for r in spark.read.parquet(f"{root}/final_weeks").collect()) == final
        assert len(glob.glob(f"{root}/final_weeks/*/")) == folders
