"""Benchmark passages in training texts, found by spaced seeds.

A seed is a few words of a fixed mask; the words at the other positions of the
mask are ignored.  The seeds of the benchmark items and those of the texts are
joined by hash, and each pair lines an item up with a text.  The item's words are
then compared along that line, and the item counts as leaked when some stretch of
``STRETCH`` words, or the whole of a shorter item, agrees in at least 80 % of its
words.  The masks are chosen so that each such stretch has a hit, wherever its
other words are.

Items under ``SHORTEST`` words are too short for the masks and count as leaked
only where all their words stand in a row.

Texts send only those seeds to the join whose low bits some item's seed has.  That
filter has a fixed size, so it saves less for a very large benchmark, but no seed
with a partner is ever left out.

Defined cases: a null or empty text has no leak; an item without words or without
an id is in no text; repeated benchmark rows count once; a document that stands
twice has its leaks twice.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caskcast.llm.text_arrays import column_bytes, hash_runs, hash_words, prepare_session, row_blocks, text_function
from caskcast.session import new_run_root

MASKS = ((0, 1, 2, 3, 5), (0, 1, 2, 5, 6), (0, 1, 3, 6, 7))
STRETCH = 13
SHORTEST = 8
FILTER_BITS = 22
# Over how many parts the places of a frequent seed are spread in the join.
SPREAD = 8
_SEED = pa.struct({"seed": pa.int64(), "place": pa.int64()})
_LEAK = pa.struct({"item_id": pa.int64(), "first_word": pa.int64(), "same_words": pa.int64(), "item_words": pa.int64()})
_FACTORS = np.random.default_rng(5).integers(1, 1 << 63, 8, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_LOW_BITS = np.uint64((1 << FILTER_BITS) - 1)


def _masked(words: np.ndarray, mask: tuple[int, ...]) -> np.ndarray:
    """The hash of the masked words at every place where the mask fits."""
    n = max(0, len(words) - mask[-1])
    total = np.zeros(n, np.uint64)
    for k, place in enumerate(mask):
        total += words[place:place + n] * _FACTORS[k]
    return total ^ (total >> np.uint64(32))


def _spans(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    ends = np.cumsum(sizes)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - (ends - sizes), sizes)


def _kind(struct: pa.StructType) -> str:
    return "array<struct<" + ", ".join(f"{name}: bigint" for name in struct.names) + ">>"


def _lists(rows: np.ndarray, n: int, values: list[np.ndarray], struct: pa.StructType) -> pa.Array:
    """One list of structs for each of ``n`` rows; ``rows`` is sorted."""
    bounds = np.append(0, np.cumsum(np.bincount(rows, minlength=n))).astype(np.int32)
    return pa.ListArray.from_arrays(bounds, pa.StructArray.from_arrays([pa.array(v, pa.int64()) for v in values], struct.names))


def _item_seeds(texts: pa.Array) -> pa.Array:
    """The seeds of each item: those of all masks, or its whole text if it is short."""
    words, first = hash_words(*column_bytes(texts))
    sizes = np.diff(first)
    row = np.repeat(np.arange(len(sizes)), sizes)
    found = [(m[-1] + 1, _masked(words, m)) for m in MASKS] + [(n, hash_runs(words, n)) for n in range(1, SHORTEST)]
    rows, seeds, places = [], [], []
    for number, (span, hashes) in enumerate(found):
        at = np.flatnonzero(row[:len(hashes)] == row[span - 1:][:len(hashes)])
        size = sizes[row[at]]
        at = at[size >= SHORTEST if number < len(MASKS) else size == span]
        rows.append(row[at])
        seeds.append(hashes[at].view(np.int64))
        places.append(at - first[row[at]])
    rows, seeds, places = map(np.concatenate, (rows, seeds, places))
    order = np.argsort(rows, kind="stable")
    return _lists(rows[order], len(sizes), [seeds[order], places[order]], _SEED)


def _text_seeds(texts: pa.Array, known: np.ndarray, short: list[int]) -> pa.Array:
    """The seeds of each text that pass the filter."""
    data, offsets = column_bytes(texts)
    rows, seeds, places = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for start, stop in row_blocks(offsets):
        words, first = hash_words(data, offsets[start:stop + 1])
        parts = []
        for span, hashes in [(m[-1] + 1, _masked(words, m)) for m in MASKS] + [(n, hash_runs(words, n)) for n in short]:
            at = np.flatnonzero(known[hashes & _LOW_BITS])
            row = np.searchsorted(first, at, "right") - 1
            inside = at + span <= first[row + 1]
            parts.append((row[inside], hashes[at[inside]].view(np.int64), at[inside] - first[row[inside]]))
        row, seed, place = map(np.concatenate, zip(*parts, strict=True))
        order = np.argsort(row, kind="stable")
        rows.append(row[order] + start)
        seeds.append(seed[order])
        places.append(place[order])
    return _lists(np.concatenate(rows), len(texts), [np.concatenate(seeds), np.concatenate(places)], _SEED)


def _compare(texts: pa.Array, lines: pa.Array) -> pa.Array:
    """Each text's leaked items by their best line-up, from all line-ups that the seeds gave."""
    words, first = hash_words(*column_bytes(texts))
    row = np.repeat(np.arange(len(lines)), lines.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))
    item, item_id, start, own = lines.flatten().flatten()
    item, item_id = item.to_numpy(zero_copy_only=False), item_id.to_numpy(zero_copy_only=False)
    start = start.to_numpy(zero_copy_only=False) + first[row]
    sizes = own.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    own = own.flatten().to_numpy(zero_copy_only=False).view(np.uint64)
    ends = np.cumsum(sizes)
    at = _spans(start, sizes)
    line = np.repeat(np.arange(len(sizes)), sizes)
    inside = (at >= first[row][line]) & (at < first[row + 1][line])
    same = np.zeros(len(at), bool)
    same[inside] = words[at[inside]] == own[inside]
    sums = np.append(0, np.cumsum(same))
    stretch = np.minimum(sizes, STRETCH)[line]
    stop = np.arange(len(at)) + stretch
    best = np.where(stop <= ends[line], sums[np.minimum(stop, len(at))] - sums[:-1], 0)
    found = np.zeros(len(sizes), bool)
    np.logical_or.at(found, line, best * 10 >= stretch * 8)
    total = sums[ends] - sums[ends - sizes]
    found &= (sizes >= SHORTEST) | (total == sizes)
    order = np.flatnonzero(found)
    order = order[np.lexsort((start[order], -total[order], item[order], item_id[order], row[order]))]
    new = np.ones(len(order), bool)
    new[1:] = (row[order][1:] != row[order][:-1]) | (item[order][1:] != item[order][:-1])
    order = order[new]
    return _lists(row[order], len(texts), [item_id[order], (start - first[row])[order], total[order], sizes[order]], _LEAK)


def _word_hashes(texts: pa.Array) -> pa.Array:
    words, first = hash_words(*column_bytes(texts))
    return pa.ListArray.from_arrays(first.astype(np.int32), pa.array(words.view(np.int64)))


def find_leaks(docs: DataFrame, benchmark: DataFrame, text: str = "text", item: str = "item_id",
               item_text: str = "text", name: str = "leaks") -> DataFrame:
    """``docs`` with each text's leaked items as the array column ``name``, empty if there are none.

    An entry has ``item_id``, ``first_word`` (where the item starts in the text, negative if
    cut), ``same_words`` and ``item_words``.  The seeds and the line-ups are
    kept as tables in the session's checkpoint folder.
    """
    spark, folder = docs.sparkSession, new_run_root(docs.sparkSession, "benchmark-seeds")
    prepare_session(spark)
    items = (benchmark.select(F.col(item).cast("long").alias("item_id"), F.col(item_text).cast("string").alias("text"))
             .where("item_id IS NOT NULL AND text IS NOT NULL").distinct()
             .withColumn("item", F.xxhash64("item_id", "text")))
    (items.select("item", "item_id", text_function(lambda: _word_hashes, "array<bigint>")("text").alias("words"))
     .write.parquet(f"{folder}/items"))
    (items.select("item", F.inline(text_function(lambda: _item_seeds, _kind(_SEED))("text")))
     .write.parquet(f"{folder}/seeds"))
    items, seeds = spark.read.parquet(f"{folder}/items"), spark.read.parquet(f"{folder}/seeds")

    # At most 2 ** FILTER_BITS numbers, however large the benchmark is.
    low = seeds.select(F.col("seed").bitwiseAND(int(_LOW_BITS)).alias("low")).distinct().toArrow()["low"].to_numpy()
    known = np.zeros(1 << FILTER_BITS, bool)
    known[low] = True
    short = [r[0] for r in items.select(F.size("words").alias("n")).where(F.col("n").between(1, SHORTEST - 1)).distinct().collect()]
    shared = spark.sparkContext.broadcast(known)

    def start() -> object:
        return lambda texts: _text_seeds(texts, shared.value, short)

    key = F.xxhash64(F.col(text))
    hits = (docs.select(key.alias("key"), F.inline(text_function(start, _kind(_SEED))(text)))
            .withColumn("part", F.pmod(F.xxhash64("key", "place"), F.lit(SPREAD))))
    spread = seeds.withColumnRenamed("place", "item_place").withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(SPREAD - 1).cast("long"))))
    lines = (hits.join(spread, ["seed", "part"])
             .select("key", "item", (F.col("place") - F.col("item_place")).alias("start")).distinct()
             .join(items, "item")
             .groupBy("key").agg(F.collect_list(F.struct("item", "item_id", "start", "words")).alias("lines")))
    lines.write.parquet(f"{folder}/lines")
    lines = spark.read.parquet(f"{folder}/lines").select(F.col("key").alias("_text_key"), F.col("lines").alias("_lines"))

    # Only texts that may have a line-up are joined with them; the others stay where they are.
    # The table that tells them apart has at most 2 ** FILTER_BITS rows as well.
    low = F.broadcast(lines.select(F.col("_text_key").bitwiseAND(int(_LOW_BITS)).alias("_low")).distinct())
    same_low = key.bitwiseAND(int(_LOW_BITS)) == F.col("_low")
    checked = (docs.join(low, same_low, "left_semi").join(lines, key == F.col("_text_key"), "left")
               .withColumn(name, F.arrow_udf(_compare, _kind(_LEAK))(F.col(text), F.col("_lines")))
               .drop("_text_key", "_lines"))
    return checked.unionByName(docs.join(low, same_low, "left_anti").withColumn(name, F.array().cast(_kind(_LEAK))))
