"""Nearest neighbours by multi-index hashing of learned binary codes.

A rotation learned on a bounded sample turns each vector into a binary code whose
bits follow the vector's main directions.  A code is split into substrings, each
with an index of its own.  If two codes differ in at most ``radius`` bits, then by
the pigeonhole principle one of their substrings differs in at most ``radius``
divided by the number of substrings, so looking up all such substrings finds every
code within the radius.  Their vectors are then ranked by inner product.

Vectors are dealt evenly over shards by their key, and queries over blocks; each
pair of a shard and a block is one group of bounded size.  Queries that find fewer
than ``k`` neighbours within the radius are searched again without a radius.

Defined cases: vectors that are null or zero, hold a null, a NaN or an infinity, or
have another length than most take no part.  Equal scores go to the smaller key.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caskcast.llm.samples import bounded_sample
from caskcast.session import new_run_root, ship_package

SUBSTRING_BITS = 8
_VALUES = np.arange(256, dtype=np.uint8)
_ONES = np.unpackbits(_VALUES[:, None], axis=1).sum(axis=1).astype(np.uint8)


def learn_rotation(sample: np.ndarray, bits: int, rounds: int = 30) -> np.ndarray:
    """The rotation of the main directions whose signs lose least, by alternating projections."""
    rng = np.random.default_rng(11)
    _, _, axes = np.linalg.svd(sample, full_matrices=False)
    axes = axes[:bits].T
    reduced = sample @ axes
    turn = np.linalg.qr(rng.normal(size=(axes.shape[1], axes.shape[1])))[0]
    for _ in range(rounds):
        left, _, right = np.linalg.svd(reduced.T @ np.where(reduced @ turn >= 0, 1.0, -1.0))
        turn = left @ right
    return axes @ turn


def codes(vectors: np.ndarray, rotation: np.ndarray) -> np.ndarray:
    """Binary codes as rows of bytes, one byte per substring."""
    return np.packbits(vectors @ rotation >= 0, axis=1)


@dataclass(frozen=True)
class CodeIndex:
    """For each substring, the rows sorted by its value, and where each value starts."""

    codes: np.ndarray
    rows: list[np.ndarray]
    starts: list[np.ndarray]

    @staticmethod
    def build(own: np.ndarray) -> CodeIndex:
        rows = [np.argsort(column, kind="stable") for column in own.T]
        return CodeIndex(own, rows, [np.searchsorted(column[r], np.arange(257)) for column, r in zip(own.T, rows, strict=True)])

    def within(self, code: np.ndarray, radius: int) -> np.ndarray:
        """All rows whose codes differ from ``code`` in at most ``radius`` bits."""
        near = radius // len(code)
        found = np.zeros(len(self.codes), bool)
        for value, rows, starts in zip(code, self.rows, self.starts, strict=True):
            for probe in np.flatnonzero(_ONES[_VALUES ^ value] <= near):
                found[rows[starts[probe]:starts[probe + 1]]] = True
        at = np.flatnonzero(found)
        return at[_ONES[self.codes[at] ^ code].sum(axis=1, dtype=np.int64) <= radius]


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    values = column.combine_chunks()
    return values.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(values), -1)


def _search(queries: pa.Table, vectors: pa.Table, rotation: np.ndarray, k: int, radius: int | None) -> pa.Table:
    ids = np.array(vectors["row"])
    out: dict[str, list[np.ndarray]] = {"query_id": [np.zeros(0, np.int64)], "vec_id": [np.zeros(0, np.int64)], "score": [np.zeros(0)]}
    if len(ids) and len(queries):
        own, wanted = _matrix(vectors["held"]), _matrix(queries["wanted"])
        index = CodeIndex.build(codes(own, rotation))
        for query, vector, code in zip(np.array(queries["query"]), wanted, codes(wanted, rotation), strict=True):
            at = np.arange(len(ids)) if radius is None else index.within(code, radius)
            at = at[ids[at] != query]
            scores = (own[at] * vector).sum(axis=1)
            if len(at) > k:
                edge = np.partition(scores, len(at) - k)[len(at) - k]
                at, scores = at[scores >= edge], scores[scores >= edge]
            best = np.lexsort((ids[at], -scores))[:k]
            for name, values in (("query_id", np.full(len(best), query)), ("vec_id", ids[at[best]]), ("score", scores[best])):
                out[name].append(values)
    return pa.table({name: np.concatenate(values) for name, values in out.items()})


def nearest(vectors: DataFrame, is_query: str, key: str = "vec_id", vector: str = "embedding", k: int = 20, bits: int = 64,
            radius: int = 30, sample_rows: int = 10_000, shard_rows: int = 8_192, block_rows: int = 2_048) -> DataFrame:
    """The ``k`` nearest found of every row that meets ``is_query``: ``query_id``, ``rank``, ``vec_id`` and ``score``."""
    ship_package(vectors.sparkSession)
    values = F.col(vector).cast("array<double>")
    usable = (vectors.select(F.col(key).cast("long").alias("id"), values.alias("vector"), F.expr(is_query).alias("asks"))
              .where(F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("vector", lambda x: x != 0)))
    sizes = usable.groupBy(F.size("vector").alias("size")).agg(F.count("*").alias("n"), F.count_if("asks").alias("asks")).orderBy(F.desc("n"), "size").first()
    if sizes is None:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    usable = usable.where(F.size("vector") == sizes["size"])
    sample = bounded_sample(usable.withColumn("all", F.lit(1)), "id", "all", sample_rows).select("vector").toArrow()
    rotation = learn_rotation(_matrix(sample["vector"]), bits)
    shards, blocks = max(32, -(-sizes["n"] // shard_rows)), max(1, -(-sizes["asks"] // block_rows))

    def spread(parts: int, seed: int) -> Column:
        return F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(parts)).cast("int")

    def search(queries: DataFrame, radius: int | None) -> DataFrame:
        left = (queries.select(F.col("id").alias("query"), F.col("vector").alias("wanted"), spread(blocks, 1).alias("block"), F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard")))
        right = usable.select(F.col("id").alias("row"), F.col("vector").alias("held"), F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"), spread(shards, 2).alias("shard"))
        found = left.groupBy("shard", "block").cogroup(right.groupBy("shard", "block")).applyInArrow(
            lambda q, v: _search(q, v, rotation, k, radius), "query_id long, vec_id long, score double")
        best = F.slice(F.sort_array(F.collect_list(F.struct((-F.col("score")).alias("s"), "vec_id", "score"))), 1, k)
        return found.groupBy("query_id").agg(best.alias("best"))

    queries = usable.where("asks")
    path = new_run_root(vectors.sparkSession, "neighbours")
    search(queries, radius).write.parquet(path)
    first = vectors.sparkSession.read.parquet(path)
    enough = min(k, sizes["n"] - 1)
    short = queries.join(first.where(F.size("best") >= enough).select(F.col("query_id").alias("id")), "id", "left_anti")
    return (first.where(F.size("best") >= enough).union(search(short, None))
            .select("query_id", F.posexplode("best").alias("place", "x"))
            .select("query_id", (F.col("place") + 1).alias("rank"), F.col("x.vec_id").alias("vec_id"), F.col("x.score").alias("score")))
