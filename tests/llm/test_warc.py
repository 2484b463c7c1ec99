"""WARC archives: exact round trips and damaged archives."""

from __future__ import annotations

import gzip
import io

import pytest

from caskcast.llm import frequent_keys, warc
from caskcast.session import new_run_root

PAGES = [(1, "http://a/1", "<p>same</p>"), (2, "http://a/2", "<p>same</p>"), (5, "http://a/5", "<p>same</p>"), (3, None, None), (4, "http://a/\r\nX: y z", ""),
         (6, "http://a/ü", "Ünï 漢字\r\n\r\nWARC/1.1\r\n"), (7, "u", "x" * 3_000_000), (None, "u", "no key"), (8, "u", "twice"), (8, "u", "twice")]
SCHEMA = "page_id long, url string, html string, key string, digest string"


@pytest.fixture(scope="module")
def pages(spark):
    return spark.createDataFrame([(*p, "k", "d") for p in PAGES], SCHEMA).repartition(3)


def round_trip(spark, pages, **options):
    return warc.read_archives(warc.write_archives(pages, new_run_root(spark, "warc-test"), **options))


def test_every_page_comes_back(spark, pages):
    rows = round_trip(spark, pages).collect()
    assert len(rows) == len(PAGES) and all(r["verified"] for r in rows)
    by_id = {r["record_id"]: r for r in rows}
    for key, _, html in PAGES:
        row, body = by_id[f"urn:record:{'' if key is None else key}"], (html or "").encode()
        original = {1: 5, 2: 5, 3: 4}.get(key)
        assert row["record_type"] == ("revisit" if original else "response")
        assert row["refers_to"] == (f"urn:record:{original}" if original else None)
        assert row["payload"] == (None if original else body)
        assert (row["payload_bytes"], row["payload_digest"]) == (len(body), warc.digest(body))
    assert by_id["urn:record:4"]["target_uri"] == "http://a/%0D%0AX:%20y%20z"


def test_short_payloads_are_stored_whole(spark, pages):
    kinds = {r["record_id"]: r["record_type"] for r in round_trip(spark, pages, least_revisit=5).collect()}
    assert (kinds["urn:record:3"], kinds["urn:record:1"]) == ("response", "revisit")


def test_archives_are_bounded(spark, pages):
    archives = warc.write_archives(pages.coalesce(1), new_run_root(spark, "warc-test"), archive_bytes=1).collect()
    assert [a["records"] for a in archives] == [1] * len(PAGES)


def test_empty_table(spark):
    assert round_trip(spark, spark.createDataFrame([], SCHEMA)).count() == 0


def test_other_tools_can_read_a_record():
    lines = gzip.decompress(warc.page_record(1, "u", b"body", None, "2024-01-01T00:00:00Z")).split(b"\r\n")
    assert lines[0] == b"WARC/1.1" and lines[-3] == b"body" and lines[-2:] == [b"", b""]


def test_damage_is_noticed():
    record = warc.page_record(1, "u", b"body", None, "2024-01-01T00:00:00Z")
    with pytest.raises(ValueError, match="ends inside"):
        list(warc.members(io.BytesIO(record + record[:-9])))
    plain = gzip.decompress(record)
    assert warc.parse_record(plain)["verified"]
    assert not warc.parse_record(plain.replace(b"\r\n\r\nbody", b"\r\n\r\nbodY"))["verified"]
    with pytest.raises(ValueError, match="not as long"):
        warc.parse_record(plain.replace(b"body", b"bod"))


@pytest.mark.parametrize("how", ["inner", "left"])
def test_frequent_and_rare_keys_join_alike(spark, how):
    rows = spark.createDataFrame([(i, k) for i, k in enumerate(["hot"] * 30_000 + ["rare", "none", None])], "i int, k string")
    table = spark.createDataFrame([("hot", 30_000), ("rare", 1)], "k string, n long")
    got = frequent_keys.join_by_frequency(rows, table, ["k"], "n", 30_001, how).groupBy("k", "n").count().collect()
    assert {tuple(r) for r in got} == {("hot", 30_000, 30_000), ("rare", 1, 1)} | ({("none", None, 1), (None, None, 1)} if how == "left" else set())
