"""Toxicity by a factorization machine over hashed terms.

A text's terms are its words and the first four to six letters of the longer ones,
so that unseen endings of a known insult still count.  A beginning that two or four
different words share gives a further term each, as one such word may be chance and
many are not.  Terms are hashed; the texts of either class that hold each hash are
counted, and the hashes that tell the classes apart best enter the machine.  It learns a
weight for each and a short vector whose products weigh pairs, such as an
insult beside the mention of a group.

Counts and machine come from a bounded sample of labelled texts
(``rows_per_class``).

Defined cases: a null, empty or wordless text holds no term and gets the score
of the constant alone.  Rows whose label is null do not train.  Without any row
of one class every text gets the share of toxic rows, half a row added to each.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caskcast.llm.samples import bounded_sample
from caskcast.llm.text_arrays import prepare_session, text_function, text_pieces

BUCKETS = 1 << 18
#: Terms that so many words of a text share count again, each time as another term.
SHARED_BY = (1, 2, 4)
_WORD = re.compile(r"[^\W\d_]+")
_CACHED_WORDS = 100_000


def word_terms(word: str) -> tuple[int, ...]:
    """The hashes of a word and of its beginnings."""
    terms = {"=" + word, word[:4], word[:5], word[:6]} if len(word) > 4 else {"=" + word}
    return tuple(sorted({zlib.crc32(t.encode()) % BUCKETS for t in terms}))


class _Terms(dict):
    """Words to their terms; of a text's terms only ``chosen`` ones are kept, if given."""

    def __init__(self, chosen: dict[int, int] | None = None):
        self.chosen = chosen
        self.useful = None if chosen is None else {t % BUCKETS for t in chosen}

    def __missing__(self, word: str) -> tuple[int, ...]:
        terms = word_terms(word)
        if self.useful is not None:
            terms = tuple(t for t in terms if t in self.useful)
        if len(self) > _CACHED_WORDS:
            self.clear()
        self[word] = terms
        return terms

    def of(self, text: str | None) -> set[int]:
        words: set[str] = set()
        for piece in text_pieces(text or ""):
            words.update(_WORD.findall(piece.lower()))
        held = Counter(chain.from_iterable(map(self.__getitem__, words)))
        terms = {t + k * BUCKETS for t, n in held.items() for k, least in enumerate(SHARED_BY) if n >= least}
        return terms if self.chosen is None else {self.chosen[t] for t in terms if t in self.chosen}


@dataclass(frozen=True)
class ToxicityModel:
    """The chosen term hashes, the constant, their weights and their vectors."""

    chosen: np.ndarray
    constant: float
    weights: np.ndarray
    vectors: np.ndarray

    def score(self, terms: Iterable[int]) -> float:
        """The probability that a text with these chosen terms is toxic."""
        at = np.fromiter(terms, np.int64)
        v = self.vectors[at]
        z = self.constant + self.weights[at].sum() + 0.5 * (v.sum(axis=0) ** 2 - (v ** 2).sum(axis=0)).sum()
        return float(1 / (1 + np.exp(-np.clip(z, -60, 60))))


def _term_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    terms, counts = _Terms(), np.zeros((2, BUCKETS * len(SHARED_BY)), np.int64)
    for batch in batches:
        for text, mark in zip(batch.column("text"), batch.column("mark").to_pylist(), strict=True):
            counts[mark, list(terms.of(text.as_py()))] += 1
    at = np.flatnonzero(counts.any(axis=0))
    yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(counts[0, at]), pa.array(counts[1, at])],
                                     names=["term", "clean", "toxic"])


def _chosen_terms(places: dict[int, int]) -> Callable[[pa.Array], pa.Array]:
    terms = _Terms(places)
    return lambda texts: pa.array([sorted(terms.of(x.as_py())) for x in texts], pa.list_(pa.int32()))


def train_machine(rows: list[np.ndarray], marks: np.ndarray, n_terms: int, rank: int = 8, epochs: int = 30,
                  step: float = 0.05, decay: float = 1e-3) -> tuple[float, np.ndarray, np.ndarray]:
    """Constant, weights and vectors that lower the logistic loss, by Adam over small batches with a falling step."""
    rng = np.random.default_rng(7)
    theta = np.concatenate([np.zeros((n_terms + 1, 1)), rng.normal(0, 0.01, (n_terms + 1, rank))], axis=1)
    theta[-1, 1:] = 0
    mean, square, t = np.zeros_like(theta), np.zeros_like(theta), 0
    n_parts = max(1, len(rows) // 256)
    for _ in range(epochs):
        for part in np.array_split(rng.permutation(len(rows)), n_parts):
            x = np.zeros((len(part), n_terms + 1))
            for i, k in enumerate(part):
                x[i, rows[k]] = 1
            x[:, -1] = 1  # the constant
            v = theta[:, 1:]
            s = x @ v
            z = x @ theta[:, 0] + 0.5 * (s ** 2 - x @ v ** 2).sum(axis=1)
            error = (1 / (1 + np.exp(-np.clip(z, -60, 60))) - marks[part]) / len(part)
            grad = np.column_stack([x.T @ error, x.T @ (error[:, None] * s) - v * (x.T @ error)[:, None]]) + decay * theta
            grad[-1] = [error.sum(), *np.zeros(rank)]
            t += 1
            mean = 0.9 * mean + 0.1 * grad
            square = 0.999 * square + 0.001 * grad ** 2
            theta = theta - step * (1 - t / (epochs * n_parts + 1)) * (mean / (1 - 0.9 ** t)) / (np.sqrt(square / (1 - 0.999 ** t)) + 1e-8)
    return float(theta[-1, 0]), theta[:-1, 0], theta[:-1, 1:]


def fit(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "toxic",
        n_terms: int = 1024, rows_per_class: int = 8_000) -> ToxicityModel:
    """Fit on the texts of ``docs`` that have a 0 or 1 in ``labels``."""
    prepare_session(docs.sparkSession)
    marks = labels.where(F.col(label).isin(0, 1)).select(F.col(key).alias("key"), F.col(label).cast("int").alias("mark"))
    marks = marks.join(docs.select(F.col(key).alias("key")), "key")
    sample = F.broadcast(bounded_sample(marks, "key", "mark", rows_per_class))  # of a fixed size, so no text is moved
    rows = docs.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text")).join(sample, "key")
    sizes = {r["mark"]: r["count"] for r in marks.groupBy("mark").count().collect()}
    if len(sizes) < 2:
        constant = np.log(sizes.get(1, 0) + 0.5) - np.log(sizes.get(0, 0) + 0.5)
        return ToxicityModel(np.zeros(0, np.int64), float(constant), np.zeros(0), np.zeros((0, 1)))
    counts = (rows.select("text", "mark").mapInArrow(_term_counts, "term long, clean long, toxic long")
              .groupBy("term").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")))
    taken = {mark: min(size, rows_per_class) for mark, size in sizes.items()}
    clean, toxic = (F.col("clean") + 0.5) / (taken[0] + 1), (F.col("toxic") + 0.5) / (taken[1] + 1)
    gap = F.abs(toxic - clean) / F.sqrt(clean * (1 - clean) / taken[0] + toxic * (1 - toxic) / taken[1] + 1e-12)
    chosen = np.array(sorted(r["term"] for r in counts.where("clean + toxic > 2").orderBy(gap.desc(), "term").limit(n_terms).collect()), np.int64)
    places = {int(t): i for i, t in enumerate(chosen)}

    held = text_function(lambda: _chosen_terms(places), "array<int>")
    found = rows.select(held("text").alias("terms"), "mark").collect()
    constant, weights, vectors = train_machine([np.array(r["terms"], np.int64) for r in found],
                                               np.array([r["mark"] for r in found], float), len(chosen))
    constant += np.log(sizes[1] / taken[1]) - np.log(sizes[0] / taken[0])  # the classes' true shares
    return ToxicityModel(chosen, constant, weights, vectors)


def score(text: Column, model: ToxicityModel) -> Column:
    """Each text's score from 0 to 1, higher for more toxic texts."""
    places = {int(t): i for i, t in enumerate(model.chosen)}

    def start() -> Callable[[pa.Array], pa.Array]:
        terms = _Terms(places)
        return lambda texts: pa.array([model.score(terms.of(x.as_py())) for x in texts], pa.float64())

    return text_function(start, "double")(text)
