"""Near duplicates by an exact Jaccard join of word n-gram sets.

Two texts link when their sets of distinct n-grams are alike to at least the
threshold.  The join finds every link between different sets:

1. Equal sets are one member, whatever the number of copies.
2. All n-grams are counted.  Those that occur in two texts or more go to sorted
   arrays in the shared folder, which the workers map.
3. Each text's n-grams are ordered by rising frequency.  Two texts that link
   share one of their first few (the prefix), so texts meet on prefix n-grams
   only.  N-grams of one text alone are left out, and most texts with them.
4. Pairs must pass the length filter, the positional filter and a suffix filter:
   both sets are split into the same parts, and each part that is odd in one set
   and even in the other shows at least one n-gram that they do not share.  What
   is left is verified once on the whole sets.

A large group of alike texts would meet in all pairs.  So at first each text is
compared with a few hubs of its n-gram only, and the links found form groups.
Then those pairs are compared whose two texts are still in different groups:
all of them, so no link between groups is lost, while links inside a group, which
change nothing, are not looked for.

Defined cases: a text with fewer words than ``n`` is one n-gram of all its
words.  A null text or one without words has an empty set, links with nothing
and is its own group.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caskcast.llm.shared_arrays import map_array, write_array
from caskcast.llm.text_arrays import column_bytes, hash_runs, hash_words, mix, prepare_session, row_blocks, text_function
from caskcast.session import new_run_root

_PART_BITS = 9
_HUBS = 8
_KEPT = 2_000_000
_PER_SHARD = 4_000_000


def gram_sets(texts: pa.Array, n: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Blocks of texts: their distinct n-gram hashes, text by text, and the bounds of each text's own."""
    data, offsets = column_bytes(texts)
    for start, stop in row_blocks(offsets):
        words, first = hash_words(data, offsets[start:stop + 1])
        counts = np.diff(first)
        grams = hash_runs(words, n)
        rows = np.repeat(np.arange(len(counts)), counts)
        inside = np.flatnonzero(rows[:len(grams)] == rows[n - 1:]) if len(grams) else np.zeros(0, np.int64)
        short = np.flatnonzero((counts > 0) & (counts < n))
        whole = [hash_runs(words[first[r]:first[r + 1]], int(counts[r]))[0] ^ np.uint64(counts[r]) for r in short]
        rows = np.concatenate([rows[inside], short])
        grams = np.concatenate([grams[inside], np.array(whole, np.uint64)])
        if len(short):
            order = np.argsort(rows, kind="stable")
            rows, grams = rows[order], grams[order]
        bounds = np.searchsorted(rows, np.arange(len(counts) + 1))
        for a, b in zip(bounds[:-1], bounds[1:], strict=True):
            grams[a:b].sort()
        new = np.append(True, (grams[1:] != grams[:-1]) | (rows[1:] != rows[:-1]))[:len(grams)]
        yield grams[new], np.searchsorted(rows[new], np.arange(len(counts) + 1))


def set_signature(text: Column, n: int) -> Column:
    """``size`` of a text's n-gram set and two numbers, ``a`` and ``b``, that are equal for equal sets."""
    def each(texts: pa.Array) -> pa.Array:
        sizes, sums = [np.zeros(0, np.int64)], [np.zeros((0, 2), np.int64)]
        for grams, bounds in gram_sets(texts, n):
            total = np.zeros((len(grams) + 1, 2), np.uint64)
            np.cumsum(np.column_stack([mix(grams + np.uint64(1)), mix(grams ^ np.uint64(0x5851F42D4C957F2D))]), axis=0, out=total[1:])
            sizes.append(np.diff(bounds))
            sums.append((total[bounds[1:]] - total[bounds[:-1]]).view(np.int64))
        found = np.concatenate(sums)
        return pa.StructArray.from_arrays([pa.array(np.concatenate(sizes)), pa.array(found[:, 0].copy()), pa.array(found[:, 1].copy())], ["size", "a", "b"])

    return text_function(lambda: each, "size long, a long, b long")(text)


def _split(grams: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """An n-gram's shard, from its first bits, and its key there, from the next 32."""
    shards = (grams >> np.uint64(64 - bits)).astype(np.int64) if bits else np.zeros(len(grams), np.int64)
    return shards, (grams >> np.uint64(32 - bits)).astype(np.uint32)


def count_grams(texts: DataFrame, n: int, bits: int, folder: str) -> None:
    """Write the n-grams that two texts or more hold, with the number of texts, to ``2 ** bits`` shards."""
    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []

        def sums() -> pa.RecordBatch:
            found, counts = np.unique(np.concatenate([np.zeros(0, np.uint64), *held]), return_counts=True)
            held.clear()
            shards, keys = _split(found, bits)
            bounds = np.searchsorted(shards, np.arange((1 << bits) + 1))
            spans = [(s, a, b) for s, (a, b) in enumerate(zip(bounds[:-1], bounds[1:], strict=True)) if b > a]
            counts = np.minimum(counts, 2 ** 16 - 1).astype(np.uint16)
            return pa.RecordBatch.from_arrays(
                [pa.array([s for s, _, _ in spans], pa.int32()), pa.array([keys[a:b].tobytes() for _, a, b in spans], pa.binary()),
                 pa.array([counts[a:b].tobytes() for _, a, b in spans], pa.binary())], names=["shard", "keys", "counts"])

        for batch in batches:
            for grams, _ in gram_sets(batch.column(0), n):
                held.append(grams)
                if sum(map(len, held)) > _KEPT:
                    yield sums()
        yield sums()

    def merge(table: pa.Table) -> pa.Table:
        keys = np.concatenate([np.frombuffer(x.as_py(), np.uint32) for x in table["keys"]])
        counts = np.concatenate([np.frombuffer(x.as_py(), np.uint16) for x in table["counts"]])
        order = np.argsort(keys, kind="stable")
        keys, counts = keys[order], counts[order]
        starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
        totals = np.add.reduceat(counts, starts, dtype=np.uint32)
        shared, shard = totals > 1, table["shard"][0].as_py()
        write_array(folder, f"{shard}-keys", keys[starts[shared]])
        write_array(folder, f"{shard}-counts", totals[shared])
        return pa.table({"shard": pa.array([shard], pa.int32()), "kept": pa.array([int(shared.sum())], pa.int64())})

    (texts.mapInArrow(parts, "shard int, keys binary, counts binary").groupBy("shard")
     .applyInArrow(merge, "shard int, kept long").agg(F.sum("kept")).collect())


class _Frequencies:
    def __init__(self, folder: str, bits: int):
        self.bits = bits
        self.shards = [(map_array(folder, f"{s}-keys", np.uint32), map_array(folder, f"{s}-counts", np.uint32))
                       for s in range(1 << bits)]

    def of(self, grams: np.ndarray) -> np.ndarray:
        order = np.argsort(grams)
        shards, keys = _split(grams[order], self.bits)
        bounds = np.searchsorted(shards, np.arange((1 << self.bits) + 1))
        out = np.ones(len(grams), np.int64)
        for (known, counts), a, b in zip(self.shards, bounds[:-1], bounds[1:], strict=True):
            if b > a and len(known):
                at = np.minimum(np.searchsorted(known, keys[a:b]), len(known) - 1)
                out[order[a:b]] = np.where(known[at] == keys[a:b], counts[at], 1)
        return out


def _parities(grams: np.ndarray) -> np.ndarray:
    """One bit for each part of a set: whether it has an odd number of n-grams."""
    parts = np.bincount((grams >> np.uint64(64 - _PART_BITS)).astype(np.int64), minlength=1 << _PART_BITS)
    return np.packbits(parts & 1).view(np.int64)


def prefixes(text: Column, n: int, threshold: int, folder: str, bits: int) -> Column:
    """What a text is joined by, or null if no other text can link with it.

    ``prefix`` holds its first n-grams by rising frequency that other texts hold
    too, ``places`` their places in that order, ``parities`` whether each part of the
    set is odd, and ``grams`` the whole set.
    """
    def start() -> Callable[[pa.Array], pa.Array]:
        frequencies = _Frequencies(folder, bits)

        def each(texts: pa.Array) -> pa.Array:
            rows: list[dict | None] = []
            for grams, bounds in gram_sets(texts, n):
                counts = frequencies.of(grams)
                alone = np.append(0, np.cumsum(counts == 1))
                for a, b in zip(bounds[:-1], bounds[1:], strict=True):
                    length = (b - a) - -(-threshold * (b - a) // 100) + 1
                    if b == a or alone[b] - alone[a] >= length:
                        rows.append(None)
                        continue
                    own = grams[a:b]
                    order = np.lexsort((own, counts[a:b]))[:length]
                    places = np.flatnonzero(counts[a:b][order] > 1)
                    rows.append({"prefix": own[order[places]].view(np.int64), "places": places.astype(np.int32),
                                 "parities": _parities(own),
                                 "grams": own.view(np.int64)})
            return pa.array(rows, _PREFIX_TYPE)

        return each

    return text_function(start, "prefix array<long>, places array<int>, parities array<long>, grams array<long>")(text)


_PREFIX_TYPE = pa.struct({"prefix": pa.list_(pa.int64()), "places": pa.list_(pa.int32()), "parities": pa.list_(pa.int64()),
                          "grams": pa.list_(pa.int64())})


def components(links: DataFrame, save: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The smallest node that each node of ``links`` (``left``, ``right``) can reach, as ``node`` and ``root``."""
    both = save(links.union(links.select("right", "left")).distinct().toDF("node", "other"))
    roots = save(both.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("root")))
    while True:
        near = both.join(roots.toDF("other", "near"), "other").groupBy("node").agg(F.min("near").alias("near"))
        lower = roots.join(near, "node").select("node", F.least("root", "near").alias("next"), "root")
        # A root's own root is at least as small: follow it, so that long chains shorten by half.
        jump = roots.toDF("next", "further")
        moved = save(lower.join(jump, "next").select("node", F.least("next", "further").alias("root"), F.col("root").alias("last")))
        roots = moved.select("node", "root")
        if moved.where("root <> last").isEmpty():
            return roots


def _filters(threshold: int) -> Column:
    """Whether a pair that meets on an n-gram can reach the threshold."""
    need = F.ceil(F.lit(threshold) * (F.col("l.size") + F.col("r.size")) / (100 + threshold))
    apart = sum((F.bit_count(F.col("l.parities")[i].bitwiseXOR(F.col("r.parities")[i])) for i in range((1 << _PART_BITS) // 64)), F.lit(0))
    return ((F.least("l.size", "r.size") * 100 >= F.greatest("l.size", "r.size") * threshold)
            & (F.least(F.col("l.size") - F.col("l.place"), F.col("r.size") - F.col("r.place")) >= need)
            & (apart <= F.col("l.size") + F.col("r.size") - 2 * need))


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", n: int = 5, threshold: int = 80) -> DataFrame:
    """One row per text: its key, ``n_shingles`` (its set's size) and ``component_id`` (the smallest key it is linked to).

    ``threshold`` is the least Jaccard similarity in percent.  Keys must be whole numbers without repeats.
    """
    spark: SparkSession = docs.sparkSession
    prepare_session(spark)
    root, tables = new_run_root(spark, "near-duplicates"), iter(range(10 ** 6))

    def save(df: DataFrame) -> DataFrame:
        df.write.parquet(path := f"{root}/{next(tables)}")
        return spark.read.schema(df.schema).parquet(path)

    docs = docs.select(F.col(key).alias("id"), F.col(text).cast("string").alias("text"))
    signed = save(docs.select("id", set_signature(F.col("text"), n).alias("s")).select("id", "s.*"))
    total = signed.agg(F.sum("size")).first()[0] or 0
    bits = min(16, max(4, int(total // _PER_SHARD).bit_length() + 1))
    count_grams(docs.select("text"), n, bits, f"{root}/counts")
    # Filtered after it is stored: Spark would work out the prefixes once more to filter by them.
    held = (save(docs.select("id", prefixes(F.col("text"), n, threshold, f"{root}/counts", bits).alias("p")))
            .where("p is not null").select("id", "p.*"))
    first = signed.where("size > 0").groupBy("size", "a", "b").agg(F.min("id").alias("first"))
    members = held.join(first.select(F.col("first").alias("id"), "size"), "id")
    postings = save(members.select("id", "size", "parities", F.explode(F.arrays_zip("prefix", "places")).alias("x"))
                    .select("id", "size", "parities", F.col("x.prefix").alias("gram"), F.col("x.places").alias("place")))
    grams = held.select("id", "grams")

    def verified(pairs: DataFrame) -> DataFrame:
        common = F.size(F.array_intersect("lg", "rg"))
        return (pairs.join(grams.toDF("left", "lg"), "left").join(grams.toDF("right", "rg"), "right")
                .where(common * 100 >= (F.size("lg") + F.size("rg") - common) * threshold).select("left", "right"))

    def pairs(left: DataFrame, right: DataFrame, condition: Column) -> DataFrame:
        return (left.alias("l").join(right.alias("r"), "gram").where(condition & _filters(threshold))
                .select(F.least("l.id", "r.id").alias("left"), F.greatest("l.id", "r.id").alias("right")).distinct())

    order = F.struct(F.xxhash64("id"), F.struct("id", "size", "parities", "place"))
    hubs = (postings.groupBy("gram", F.pmod(F.xxhash64("id", F.lit(1)), F.lit(_HUBS)).alias("part"))
            .agg(F.min(order)["col2"].alias("hub")).select("gram", "hub.*"))
    compared = save(pairs(postings, hubs, F.col("l.id") != F.col("r.id")))
    links = save(verified(compared))
    groups = components(links, save)

    # Texts in the largest group of an n-gram meet only those outside it.
    placed = save(postings.join(groups.toDF("id", "root"), "id", "left").withColumn("root", F.coalesce("root", "id")))
    largest = (placed.groupBy("gram", "root").agg(F.count("*").alias("n")).groupBy("gram")
               .agg(F.max(F.struct("n", "root"))["root"].alias("main"), F.count("*").alias("groups")).where("groups > 1").drop("groups"))
    mixed = placed.join(largest, "gram")
    apart = (F.col("l.root") != F.col("r.root")) & ((F.col("r.root") == F.col("r.main")) | (F.col("l.id") < F.col("r.id")))
    rest = verified(pairs(mixed.where("root <> main"), mixed, apart).join(compared, ["left", "right"], "left_anti"))
    groups = components(save(links.union(rest)), save)

    named = first.join(groups.toDF("first", "root"), "first", "left").select("size", "a", "b", F.coalesce("root", "first").alias("root"))
    return signed.join(named, ["size", "a", "b"], "left").select(
        F.col("id").alias(key), F.col("size").alias("n_shingles"), F.coalesce("root", "id").alias("component_id"))
