"""The word-pair model against counts by hand, and counts beyond 32 bits."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from caskcast.llm import ngram_lm


def smoothed_log(texts, scored):
    """Interpolated Kneser-Ney with three discounts, straight from its definition."""
    def pairs_of(text):
        words = [*(text or "").lower().split(), "</s>"]
        return list(zip(["<s>", *words[:-1]], words, strict=True))

    pairs = Counter(p for text in texts for p in pairs_of(text))
    n1, n2, n3, n4 = (max(1, sum(c == k for c in pairs.values())) for k in (1, 2, 3, 4))
    y = n1 / (n1 + 2 * n2)
    discounts = [0] + [min(max(k - (k + 1) * y * high / low, 0.1), k - 0.1) for k, low, high in ((1, n1, n2), (2, n2, n3), (3, n3, n4))]
    vocabulary = len({own for _, own in pairs})
    logs = []
    for text in scored:
        log = 0
        for before, own in pairs_of(text):
            followers = [c for (b, _), c in pairs.items() if b == before]
            kinds = sum(w == own for _, w in pairs)
            low = (max(kinds - discounts[1], 0) + discounts[1] * vocabulary / (vocabulary + 1)) / len(pairs)
            left = sum(discounts[min(c, 3)] for c in followers) / sum(followers) if followers else 1
            seen = pairs[before, own]
            log += math.log10((seen - discounts[min(seen, 3)]) / max(1, sum(followers)) + left * low)
        logs.append(log)
    return logs


def test_scores_equal_the_definition(spark):
    rng = np.random.default_rng(4)
    texts = [" ".join(f"w{k}" for k in rng.zipf(1.6, n) % 40) for n in rng.integers(0, 30, 60)] + [None, "", "Same same SAME"]
    scored = texts[::5] + ["never seen w1", "w1 w1 w1 w1"]
    model = ngram_lm.fit(spark.createDataFrame([(t,) for t in texts], "text string"))
    asked = spark.createDataFrame(list(enumerate(scored)), "n long, text string")
    got = [r[0] for r in asked.orderBy("n").select(ngram_lm.score(F.col("text"), model)["score"]).collect()]
    assert got == pytest.approx(smoothed_log(texts, scored))


def test_counts_beyond_32_bits(tmp_path):
    before, own = (np.array(x, np.uint64) for x in ([5, 5, 9], [7, 8, 7]))
    counts = np.array([4_000_000_000, 1, 2], np.uint32)
    parts = pa.table({"shard": [0] * 3, "before": [before.tobytes()] * 3, "own": [own.tobytes()] * 3, "counts": [counts.tobytes()] * 3})
    words = ngram_lm._merge_pairs(parts, str(tmp_path), 4)
    assert ngram_lm._merge_words(words, str(tmp_path))["tokens"].to_pylist() == [3 * int(counts.sum(dtype=np.uint64))]
    arrays = ngram_lm._Arrays(ngram_lm.PairModel(str(tmp_path), 4, (0.5, 1, 1.5), 3, 1, 1, 2))
    keys = np.sort(ngram_lm._pair_keys(before, own))
    found = arrays._find("pairs", np.zeros(3, np.int64), keys, 1)[:, 0]
    assert sorted(found) == [3, 6, 12_000_000_000]
    assert arrays.word_values(np.array([5], np.uint64))[0].tolist() == [12_000_000_003, 0, 0, 2, 0]
