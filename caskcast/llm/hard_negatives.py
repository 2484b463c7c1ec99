"""Hard negatives for contrastive training, ranked by exact integer inner products.

Vectors are scaled and rounded down to integers.  Their inner products come from
matrix products in float32, one for each of several small primes: components are
reduced modulo the prime, so small that every sum stays exact, and the signed score
is rebuilt from its remainders by the Chinese remainder theorem.  The largest squared
length of a vector bounds all scores and so says how many primes are needed.

Anchors are dealt over blocks and rows over shards; each pair of a block and a shard
is one group of bounded size.  A first pass finds each anchor's positives.  A second
one takes, for each positive, the best rows of other labels inside its score window.

Defined cases: rows without a key or label, and vectors that are null, hold a null, a
NaN or an infinity, have another length than most, or are so long that scores would
pass 64 bits, take no part.  Of rows that share a key, the one with the smallest label
and then vector counts.  Equal scores go to the smaller key.  A positive with a
negative score has no window and so no negatives.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caskcast.session import new_run_root, ship_package

_EXACT = 1 << 24  # float32 holds all whole numbers up to here
_WIDTH = 1024     # columns of one matrix product
_TILE = 1 << 21   # scores held at a time
_LONGEST = 2.0 ** 61


def choose_primes(width: int, bound: int) -> list[int]:
    """Odd primes that keep products over ``width`` columns exact and tell scores from -bound to bound apart."""
    largest = 2 * isqrt(_EXACT // min(width, _WIDTH)) + 1
    found, product = [], 1
    for p in range(largest, 2, -2):
        if product > 2 * bound:
            break
        if all(p % d for d in range(3, isqrt(p) + 1, 2)):
            found.append(p)
            product *= p
    return found


def centred(values: np.ndarray, p: int) -> np.ndarray:
    """Remainders modulo an odd ``p``, from -(p-1)/2 to (p-1)/2."""
    return (values + p // 2) % p - p // 2


class ExactProducts:
    """Inner products of integer vectors with a fixed set of rows."""

    def __init__(self, rows: np.ndarray, primes: list[int]):
        self.primes = primes
        self.rows = [centred(rows, p).astype(np.float32).T for p in primes]

    def __call__(self, vectors: np.ndarray) -> np.ndarray:
        digits: list[np.ndarray] = []
        for p, rows in zip(self.primes, self.rows, strict=True):
            own = centred(vectors, p).astype(np.float32)
            digit = np.zeros((len(own), rows.shape[1]), np.int64)
            for at in range(0, len(rows), _WIDTH):
                digit += (own[:, at:at + _WIDTH] @ rows[at:at + _WIDTH]).astype(np.int64)
            for q, lower in zip(self.primes, digits):  # remove the digits found so far
                digit = (digit - lower) % p * pow(q, -1, p)
            digits.append(centred(digit, p))
        scores = np.zeros_like(digits[0])
        for p, digit in zip(reversed(self.primes), reversed(digits), strict=True):
            scores = scores * p + digit
        return scores


def first_rows(at: np.ndarray, scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """The ``k`` places of ``at`` with the highest scores, ties to smaller ids."""
    if len(at) > k:
        edge = np.partition(scores[at], len(at) - k)[len(at) - k]
        at = at[scores[at] >= edge]
    return at[np.lexsort((ids[at], -scores[at]))[:k]]


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    values = column.combine_chunks()
    return values.flatten().to_numpy(zero_copy_only=False).reshape(len(values), -1)


Picks = Iterable[tuple[int, int, np.ndarray]]  # positive, its score, places of the rows picked


def _pick(primes: list[int], choose: Callable[[dict, np.ndarray, np.ndarray, np.ndarray], Picks]) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """A function of a block of anchors and a shard of rows that lists what ``choose`` picks for each anchor."""
    names = ["anchor_id", "positive_id", "positive_score", "row", "score"]

    def run(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        out = [np.zeros((5, 0), np.int64)]
        if len(anchors) and len(rows):
            ids, labels = np.array(rows["row"]), np.array(rows["held_label"])
            products, wanted = ExactProducts(_matrix(rows["held"]), primes), _matrix(anchors["wanted"])
            asked = anchors.drop_columns("wanted").to_pylist()
            step = max(1, _TILE // len(ids))
            for start in range(0, len(asked), step):
                for anchor, scores in zip(asked[start:start + step], products(wanted[start:start + step])):
                    for positive, positive_score, at in choose(anchor, scores, ids, labels):
                        part = np.empty((5, len(at)), np.int64)
                        part[0], part[1], part[2], part[3], part[4] = anchor["anchor"], positive, positive_score, ids[at], scores[at]
                        out.append(part)
        return pa.table(dict(zip(names, np.concatenate(out, axis=1), strict=True)))

    return run


def mine(vectors: DataFrame, is_anchor: str, key: str = "vec_id", vector: str = "embedding", label: str = "label", scale: int = 256,
         positives: int = 5, negatives: int = 10, low: int = 30, high: int = 90, shard_rows: int = 32_768, block_rows: int = 8_192) -> DataFrame:
    """For each anchor and each of its nearest rows of the same label, the nearest rows of other labels
    whose scores lie between ``low`` and ``high`` percent of the positive's.

    ``is_anchor`` is a SQL condition on ``vectors``.  Returns ``anchor_id``, ``positive_id``, ``rank``,
    ``negative_id``, ``positive_score`` and ``negative_score``.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    whole = F.transform(F.col(vector), lambda x: F.floor(x.cast("double") * scale))
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x.cast("double")) < float("inf")))
    length = F.aggregate(vector, F.lit(0.0), lambda total, x: total + F.pow(F.floor(x.cast("double") * scale), F.lit(2.0)))
    path = new_run_root(spark, "hard_negatives")
    (vectors.where(F.col(key).isNotNull() & F.col(label).isNotNull() & finite & (length < _LONGEST))
     .select(F.col(key).cast("long").alias("id"), F.struct(F.col(label).cast("long").alias("label"), whole.alias("vector"),
                                                           length.alias("length"), F.coalesce(F.expr(is_anchor), F.lit(False)).alias("asks")).alias("row"))
     .groupBy("id").agg(F.min("row").alias("row")).select("id", "row.*").write.parquet(f"{path}/rows"))
    rows = spark.read.parquet(f"{path}/rows")
    sizes = (rows.groupBy(F.size("vector").alias("size")).agg(F.count("*").alias("n"), F.count_if("asks").alias("asks"), F.max("length").alias("length"))
             .where("size > 0").orderBy(F.desc("n"), "size").first())
    if sizes is None:
        return spark.createDataFrame([], "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")
    rows = rows.where(F.size("vector") == sizes["size"])
    primes = choose_primes(sizes["size"], int(sizes["length"] * 1.001) + 1)
    shards = max(-(-sizes["n"] // shard_rows), spark.sparkContext.defaultParallelism)
    blocks = max(1, -(-sizes["asks"] // block_rows))

    def spread(parts: int, seed: int) -> Column:
        return F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(parts)).cast("int")

    def every(parts: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))

    def search(anchors: DataFrame, choose: Callable, k: int) -> DataFrame:
        left = anchors.select(F.col("id").alias("anchor"), F.col("label").alias("own_label"), F.col("vector").alias("wanted"),
                              *[c for c in anchors.columns if c == "found"], spread(blocks, 1).alias("block"), every(shards).alias("shard"))
        right = rows.select(F.col("id").alias("row"), F.col("label").alias("held_label"), F.col("vector").alias("held"),
                            spread(shards, 2).alias("shard"), every(blocks).alias("block"))
        picked = left.groupBy("shard", "block").cogroup(right.groupBy("shard", "block")).applyInArrow(
            _pick(primes, choose), "anchor_id long, positive_id long, positive_score long, row long, score long")
        order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "row")
        return picked.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)

    def same_label(anchor: dict, scores: np.ndarray, ids: np.ndarray, labels: np.ndarray) -> Picks:
        at = np.flatnonzero((labels == anchor["own_label"]) & (ids != anchor["anchor"]))
        yield anchor["anchor"], 0, first_rows(at, scores, ids, positives)

    def in_window(anchor: dict, scores: np.ndarray, ids: np.ndarray, labels: np.ndarray) -> Picks:
        others = np.flatnonzero(labels != anchor["own_label"])
        for positive in anchor["found"]:
            best = positive["score"]  # whole bounds: no product of a score can pass 64 bits
            least, most = -(-best * low // 100), best * high // 100
            at = others[(scores[others] >= least) & (scores[others] <= most)]
            yield positive["row"], best, first_rows(at, scores, ids, negatives)

    anchors = rows.where("asks")
    found = search(anchors, same_label, positives).groupBy(F.col("anchor_id").alias("id")).agg(F.collect_list(F.struct("row", "score")).alias("found"))
    found.write.parquet(f"{path}/positives")
    return (search(anchors.join(spark.read.parquet(f"{path}/positives"), "id"), in_window, negatives)
            .select("anchor_id", "positive_id", "rank", F.col("row").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")))
