"""Text quality by regularised quadratic discriminant analysis.

Each text becomes a short vector of transformed statistics.  Good and bad
texts get a normal density each, whose covariance is shrunk towards the one
pooled over both and towards its own diagonal, so that few or equal training
rows still give an invertible matrix.  A text's score is the probability of
the good class, from the difference of the log densities.

The class sums, counts and cross products come from one pass over all labelled
texts; only these sums, whose size does not depend on the data, reach the
driver.

Defined cases: a null or empty text has all statistics zero and is scored like
any other.  Rows whose label is null do not train.  Without any row of one
class every text gets the share of good rows, half a row added to each class.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caskcast.llm.text_arrays import SPACES, column_bytes, hash_words, mix, row_blocks, text_function

STATISTICS = ("length", "word_length", "letters", "capitals", "digits", "stops", "symbols", "line_length",
              "distinct_words", "distinct_lines", "stopped_words", "symbol_words")

# Every byte is of one kind: white space, letter, capital, digit, stop or other symbol.
_SPACE, _LETTER, _CAPITAL, _DIGIT, _STOP, _SYMBOL, _KINDS = range(7)
_KIND = np.full(256, _SYMBOL, np.uint8)
_KIND[97:123] = _KIND[128:] = _LETTER
_KIND[65:91] = _CAPITAL
_KIND[48:58] = _DIGIT
_KIND[list(b".,;:!?'\"()-")] = _STOP
_KIND[SPACES] = _SPACE


def _kind_counts(kinds: np.ndarray, rows: np.ndarray, n_rows: int) -> np.ndarray:
    return np.bincount(rows * _KINDS + kinds, minlength=n_rows * _KINDS).reshape(n_rows, _KINDS).T


def _distinct(hashes: np.ndarray, rows: np.ndarray, n_rows: int) -> np.ndarray:
    """How many hashes differ in each row, by their first 40 bits."""
    keys = np.sort((rows.astype(np.uint64) << np.uint64(40)) | (hashes >> np.uint64(24)))
    new = np.append(True, keys[1:] != keys[:-1])[:len(keys)]
    return np.bincount((keys[new] >> np.uint64(40)).astype(np.int64), minlength=n_rows)


def _share(part: np.ndarray, whole: np.ndarray) -> np.ndarray:
    """The arcsine of the root of a share, whose spread hardly depends on the share; 0 for an empty whole."""
    return np.arcsin(np.sqrt(np.minimum(part / np.maximum(whole, 1), 1)))


def text_statistics(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One row of ``STATISTICS`` per text."""
    words, first = hash_words(data, offsets)
    data, offsets = data[offsets[0]:offsets[-1]], offsets - offsets[0]
    n, size, n_words = len(offsets) - 1, np.diff(offsets), np.diff(first)
    kinds, row = _KIND[data], np.repeat(np.arange(n), size)
    counts = _kind_counts(kinds, row, n)
    chars = size - counts[_SPACE]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    solid = np.append(kinds != _SPACE, False)
    ends = np.flatnonzero(solid[:-1] & (edge[1:] | ~solid[1:]))
    last = _kind_counts(kinds[ends], row[ends], n)
    # A line's hash is the sum of the hashes of its words.
    breaks = np.flatnonzero(data == 10) + 1
    edge[breaks] = True
    lines = np.flatnonzero(edge[:-1])
    sums = np.append(np.uint64(0), np.cumsum(words, dtype=np.uint64))
    line_sums = sums[np.searchsorted(ends, np.append(lines, len(data)))]
    line_row = row[lines]
    n_lines = np.bincount(line_row, minlength=n)
    return np.column_stack([
        np.log1p(size), np.log1p(chars / np.maximum(n_words, 1)),
        *(_share(counts[k], chars) for k in (_LETTER, _CAPITAL, _DIGIT, _STOP, _SYMBOL)),
        np.log1p(size / np.maximum(n_lines, 1)),
        _share(_distinct(words, np.repeat(np.arange(n), n_words), n), n_words),
        _share(_distinct(mix(np.diff(line_sums)), line_row, n), n_lines),
        _share(last[_STOP], n_words), _share(last[_SYMBOL], n_words)])


def _all_statistics(texts: pa.Array) -> np.ndarray:
    data, offsets = column_bytes(texts)
    blocks = [text_statistics(data, offsets[start:stop + 1]) for start, stop in row_blocks(offsets)]
    return np.concatenate([np.zeros((0, len(STATISTICS))), *blocks])


def _statistics_lists(texts: pa.Array) -> pa.Array:
    values = _all_statistics(texts)
    return pa.ListArray.from_arrays(np.arange(len(values) + 1, dtype=np.int32) * len(STATISTICS), values.ravel())


@dataclass(frozen=True)
class QualityModel:
    """Means, inverse Cholesky factors and log weights of the bad and the good class."""

    means: np.ndarray
    factors: np.ndarray
    constants: np.ndarray

    def scores(self, values: np.ndarray) -> np.ndarray:
        """The probability that each row of statistics belongs to the good class."""
        bad, good = (c - 0.5 * (((values - m) @ f.T) ** 2).sum(axis=1)
                     for m, f, c in zip(self.means, self.factors, self.constants, strict=True))
        return 1 / (1 + np.exp(np.clip(bad - good, -700, 700)))


def solve(counts: np.ndarray, sums: np.ndarray, products: np.ndarray, pooled: float, diagonal: float) -> QualityModel:
    """The model from each class's row count, sums and cross products of the statistics."""
    if (counts < 1).any():
        flat = np.zeros((2, sums.shape[1]))
        return QualityModel(flat, flat[:, :, None] * flat[:, None, :], np.log((counts + 0.5) / (counts.sum() + 1)))
    means = sums / counts[:, None]
    scatter = products - counts[:, None, None] * means[:, :, None] * means[:, None, :]
    shared = scatter.sum(axis=0) / counts.sum()
    factors, constants = [], []
    for n, own in zip(counts, scatter, strict=True):
        cov = (1 - pooled) * own / n + pooled * shared
        cov = (1 - diagonal) * cov + diagonal * np.diag(np.diag(cov)) + 1e-3 * np.eye(len(cov))
        lower = np.linalg.cholesky(cov)
        factors.append(np.linalg.inv(lower))
        constants.append(np.log(n / counts.sum()) - np.log(np.diag(lower)).sum())
    return QualityModel(means, np.array(factors), np.array(constants))


def fit(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "quality",
        pooled: float = 0.3, diagonal: float = 0.1) -> QualityModel:
    """Fit on every text of ``docs`` that has a 0 or 1 in ``labels``."""
    marks = labels.where(F.col(label).isin(0, 1)).select(F.col(key).alias("key"), F.col(label).alias("mark"))
    found = text_function(lambda: _statistics_lists, "array<double>")(F.col(text).cast("string"))
    rows = (docs.select(F.col(key).alias("key"), found.alias("found")).join(marks, "key")
            .select("mark", *[F.col("found")[i].alias(s) for i, s in enumerate(STATISTICS)]))
    pairs = [(a, b) for i, a in enumerate(STATISTICS) for b in STATISTICS[i:]]
    totals = rows.groupBy("mark").agg(
        F.count("*").alias("n"), *[F.sum(s).alias(f"s_{s}") for s in STATISTICS],
        *[F.sum(F.col(a) * F.col(b)).alias(f"p_{a}_{b}") for a, b in pairs]).collect()
    d = len(STATISTICS)
    counts, sums, products = np.zeros(2), np.zeros((2, d)), np.zeros((2, d, d))
    for r in totals:
        k = int(r["mark"])
        counts[k], sums[k] = r["n"], [r[f"s_{s}"] for s in STATISTICS]
        for a, b in pairs:
            i, j = STATISTICS.index(a), STATISTICS.index(b)
            products[k, i, j] = products[k, j, i] = r[f"p_{a}_{b}"]
    return solve(counts, sums, products, pooled, diagonal)


def score(text: Column, model: QualityModel) -> Column:
    """Each text's score from 0 to 1, higher for better texts."""
    return text_function(lambda: lambda texts: pa.array(model.scores(_all_statistics(texts))), "double")(text)
