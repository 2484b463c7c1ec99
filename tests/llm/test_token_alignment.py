"""Token alignment against a walk along both token lists."""

from __future__ import annotations

import os
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from caskcast.llm import token_alignment as ta

TEXTS = [None, "", " ", "x", "x" * 5000, "a  b\n\n c ", "Ünï CÖDE 漢字 K½ 🙂", "it's <s> <|endoftext|>", "same words here", "same words here",
         "a▁b is not a space", "\r\n\t tabs\t", "12345 3.14159 naïve café", "the end of the word " * 400]


@pytest.fixture(scope="module")
def paths():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")


def walk(a, b):
    """Groups and links of two lists of (id, bytes)."""
    groups, links, i, j, end_a, end_b, own, others = [], [], 0, 0, 0, 0, [], []
    while i < len(a):
        links.append((a[i][0], b[j][0]))
        next_a, next_b = end_a + len(a[i][1]), end_b + len(b[j][1])
        if next_a <= next_b:
            own.append(str(a[i][0]))
            i, end_a = i + 1, next_a
        if next_b <= next_a:
            others.append(str(b[j][0]))
            j, end_b = j + 1, next_b
        if next_a == next_b:
            groups.append(",".join(own) + "|" + ",".join(others))
            own, others = [], []
    return ";".join(groups), links


def test_groups_links_and_their_weights(spark, paths):
    reference = Tokenizer.from_file(paths[0])
    reference.encode_special_tokens = True
    vocabularies = ta.ByteTokens(paths[0]), ta.PieceTokens(paths[1])
    expected = []
    for text in TEXTS:
        ids = [reference.encode(f" {text}", add_special_tokens=False).ids, vocabularies[1].encode([text or ""])[0]]
        a, b = ([(i, v.tokens[i]) for i in own] for own, v in zip(ids, vocabularies))
        same = text and all(b"".join(t for _, t in tokens) == f" {text}".encode() for tokens in (a, b))
        expected.append((len(a), len(b), *walk(a, b)) if same else (0, 0, "", []))
    rows = Counter(pair for *_, links in expected for pair in set(links))
    best = {a: max(n for (own, _), n in rows.items() if own == a) for a, _ in rows}

    docs = spark.createDataFrame([(i, t, "k", 1) for i, t in enumerate(TEXTS)], "doc_id int, text string, a string, rows int").repartition(3)
    aligned = docs.select("doc_id", "a", ta.align(F.col("text"), *paths).alias("found")).select("doc_id", "a", "found.*")
    got = {r["doc_id"]: r for r in ta.weigh_links(aligned).collect()}
    assert len(got) == len(TEXTS)
    for i, (n_a, n_b, groups, links) in enumerate(expected):
        r = got[i]
        assert (r["n_a"], r["n_b"], r["groups"], r["n_links"]) == (n_a, n_b, groups, len(links)), TEXTS[i]
        assert r["n_groups"] == (groups.count(";") + 1 if groups else 0)
        assert r["n_best"] == sum(rows[link] == best[link[0]] for link in links)
        assert r["count_sum"] == sum(rows[link] for link in links)


def test_cuts_are_all_shared_ends():
    rng = np.random.default_rng(5)
    for sparse in (2, 40, 2000):
        ends_a, ends_b = (np.unique(np.append(rng.integers(1, 4000, 4000 // sparse), [1000, 4000])) for _ in range(2))
        bounds = np.array([0, np.searchsorted(ends_a, 1000) + 1, len(ends_a)])
        assert (ends_a[ta.find_cuts(ends_a, ends_b, bounds) - 1] == np.intersect1d(ends_a, ends_b)).all()


def test_empty_table(spark, paths):
    docs = spark.createDataFrame([], "text string")
    assert ta.weigh_links(docs.select(ta.align(F.col("text"), *paths).alias("found")).select("found.*")).count() == 0
