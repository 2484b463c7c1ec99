"""Every file of an input table must match its declared schema."""

from __future__ import annotations

from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from caskcast.session import new_run_root
from caskcast.sources import tables


@pytest.fixture(scope="module")
def lines(spark, small_dir):
    return tables.invoice_lines(spark, small_dir)


def write_parts(parts, root):
    """Write each part as files of the same table, in order of their names."""
    for i, part in enumerate(parts):
        part.coalesce(1).write.parquet(f"{root}/invoice_lines.parquet/part={i}")
    return root


@pytest.mark.parametrize("bad", [0, 1, 2])
@pytest.mark.parametrize("change", ["missing", "type"])
def test_one_bad_file_fails_by_name(spark, lines, bad, change):
    part = lines.limit(10)
    other = part.drop("city") if change == "missing" else part.withColumn("city", F.lit(1))
    root = write_parts([other if i == bad else part for i in range(3)], new_run_root(spark, "bad file"))
    with pytest.raises(tables.SchemaMismatch, match=rf"part={bad}.*city" if bad else "city"):
        tables.invoice_lines(spark, root)


def test_matching_files_are_read_whole(spark, lines):
    root = write_parts([lines, lines.limit(5)], new_run_root(spark, "good files"))
    assert tables.invoice_lines(spark, root).count() == lines.count() + 5


def test_a_store_that_only_spark_can_open_still_has_its_types_checked(spark, lines, monkeypatch):
    def refuse(uri):
        raise tables.pa.ArrowInvalid("unknown file system")

    part = lines.limit(10)
    good = write_parts([part, part], new_run_root(spark, "spark only"))
    monkeypatch.setattr(tables, "fs", SimpleNamespace(FileSystem=SimpleNamespace(from_uri=refuse)))
    assert tables.invoice_lines(spark, good).count() == 20
