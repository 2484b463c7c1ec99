"""Corpus operators on small made-up rows: brute force, exact round trips and held-out accuracy."""

from __future__ import annotations

import base64
import math
import os
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from caskcast.llm import (
    byte_bpe,
    decontaminate,
    language_id,
    license_scan,
    ngram_join,
    ngram_lm,
    quality,
    text_arrays,
    token_count,
    toxicity,
    vector_search,
)

ODD_TEXTS = [None, "", " \n\t ", "x", "x" * 3000, "a  b\n\n c ", "Ünï CÖDE 漢字 K½", "same same same " * 50, "it's <s> <|endoftext|>"]
SCHEMA = "doc_id long, text string, key string, id string"


@pytest.fixture(scope="module")
def odd(spark):
    """Texts that are null, empty, long or repeated, beside columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, "k", None) for i, t in enumerate([*ODD_TEXTS, *ODD_TEXTS])], SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def made_up_text(rng, n, extra=()):
    words = [f"w{k}" for k in rng.integers(0, 400, n)] + list(extra)
    rng.shuffle(words)
    return " ".join(words) + "."


def labelled(spark, rng, bad):
    """Made-up texts, each second one changed by ``bad``, with their labels."""
    rows = [(i, made_up_text(rng, 40) if i % 2 else bad(made_up_text(rng, 40)), i % 2) for i in range(200)]
    docs = spark.createDataFrame([(i, t) for i, t, _ in rows], "doc_id long, text string")
    return docs, spark.createDataFrame([(i, good, 1 - good) for i, _, good in rows] + [(999, None, None)], "doc_id long, quality int, toxic int")


def test_word_hashes_follow_words():
    rng = np.random.default_rng(1)
    texts = [*ODD_TEXTS, "y " * 600_000, *("".join(rng.choice(list("aB \n"), 40)) for _ in range(200))]
    data, offsets = text_arrays.column_bytes(pa.array(texts))
    hashes, first = text_arrays.hash_words(data, offsets)
    seen = {}
    for text, a, b in zip(texts, first[:-1], first[1:], strict=True):
        words = (text or "").encode().lower().split()
        assert len(words) == b - a
        assert all(seen.setdefault(w, h) == h for w, h in zip(words, hashes[a:b].tolist(), strict=True))
    assert len(set(seen.values())) == len(seen)


def test_quality_on_held_out_texts(spark, odd, empty):
    docs, labels = labelled(spark, np.random.default_rng(2), lambda t: t.replace(" ", "### "))
    model = quality.fit(docs.where("doc_id < 120"), labels)
    scores = {r[0]: r[1] for r in docs.select("doc_id", quality.score(F.col("text"), model)).collect()}
    assert all((scores[i] > 0.5) == bool(i % 2) for i in range(120, 200))
    assert all(0 <= r[0] <= 1 for r in odd.select(quality.score(F.col("text"), model)).collect())
    prior = quality.fit(empty, labels)
    assert {r[0] for r in odd.select(quality.score(F.col("text"), prior)).collect()} == {0.5}


def test_toxicity_on_held_out_texts(spark, odd, empty):
    docs, labels = labelled(spark, np.random.default_rng(3), lambda t: t + " badword" + "xyz"[len(t) % 3])
    model = toxicity.fit(docs.where("doc_id < 120"), labels)
    scores = {r[0]: r[1] for r in docs.select("doc_id", toxicity.score(F.col("text"), model)).collect()}
    assert all((scores[i] < 0.5) == bool(i % 2) for i in range(120, 200))
    assert all(0 <= r[0] <= 1 for r in odd.select(toxicity.score(F.col("text"), model)).collect())
    assert toxicity.fit(empty, labels).constant == 0


def test_machine_learns_a_pair_that_no_weights_can():
    rows = [np.array(r, np.int64) for r in ([], [0], [1], [0, 1])] * 60
    marks = np.array([1.0, 0, 0, 1] * 60)
    constant, weights, vectors = toxicity.train_machine(rows, marks, 2, epochs=400, decay=0)
    model = toxicity.ToxicityModel(np.arange(2), constant, weights, vectors)
    assert [model.score(r) > 0.5 for r in ([], [0], [1], [0, 1])] == [True, False, False, True]


def test_language_backs_off_for_unseen_words(spark, odd, empty):
    rows = [(i, " ".join(f"{s}{a}{b}" for a in "aeiou" for b in "xyz"[i % 2:]), lang)
            for i in range(20) for s, lang in (("th", "en"), ("sch", "de"))]
    docs = spark.createDataFrame([(i, t, lang) for i, (_, t, lang) in enumerate(rows)] + [(99, "zz", None)], "doc_id long, text string, lang string")
    model = language_id.fit(docs)
    unseen = spark.createDataFrame([("thoo thuu",), ("schoo",), ("12 34",), (None,)], "text string")
    found = [r[0] for r in unseen.select(language_id.identify(F.col("text"), model)["lang_pred"]).collect()]
    assert found == ["en", "de", "und", "und"]
    unspaced = spark.createDataFrame([("schoo" * 50 + "thoo" * 200,), ("thoo" * 60 + "schoo" * 200,)], "text string")
    assert [r[0] for r in unspaced.select(language_id.identify(F.col("text"), model)["lang_pred"]).collect()] == ["en", "de"]
    assert odd.select(language_id.identify(F.col("text"), model).alias("x")).where("x.score between 0 and 1").count() == odd.count()
    nothing = language_id.fit(empty.withColumn("lang", F.lit("en")))
    assert {r[0] for r in odd.select(language_id.identify(F.col("text"), nothing)["lang_pred"]).collect()} == {"und"}


def tokenizer(name):
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, name)


def test_token_counts_equal_the_librarys(spark, odd):
    import sentencepiece

    path = tokenizer("piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    for text, n in odd.select("text", token_count.count_tokens(F.col("text"), path)).collect():
        assert n == len(library.encode(text or "")), text


def test_token_ids_equal_the_librarys_and_decode(spark, odd):
    import tiktoken

    path = tokenizer("byte_bpe_multi_50k.tiktoken")
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    library = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    ids = odd.select("text", byte_bpe.encode(F.col("text"), path).alias("ids"))
    for text, own, data in ids.select("text", "ids", byte_bpe.decode(F.col("ids"), path)).collect():
        assert own == library.encode_ordinary(text or "")
        assert bytes(data).decode() == (text or "")


def test_pair_model_is_a_distribution_and_counts_exactly(spark, odd, empty):
    texts = ["a b a", "a b c", "B a", None, "c c c c a b"]
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    model = ngram_lm.fit(docs)
    tokens = [w for t in texts for w in [*(t or "").lower().split(), "</s>"]]
    counts = Counter(tokens)
    assert (model.tokens, model.vocabulary) == (len(tokens), len(counts))
    for text, s in docs.select("text", ngram_lm.score(F.col("text"), model).alias("s")).collect():
        own = [*(text or "").lower().split(), "</s>"]
        base = sum(math.log10((counts[w] + 1) / (len(tokens) + len(counts) + 1)) for w in own)
        assert (s["n_tokens"], s["n_known"]) == (len(own), len(own)) and s["base_score"] == pytest.approx(base)
    words, _ = text_arrays.hash_words(*text_arrays.column_bytes(pa.array(["a b c unseen"])))
    every = np.append(words, ngram_lm.END)
    for before in np.append(words, ngram_lm.START):
        logs, _ = ngram_lm._Arrays(model).log_probabilities(np.full(len(every), before), every)
        assert (10 ** logs).sum() == pytest.approx(1)
    assert odd.select(ngram_lm.score(F.col("text"), model).alias("s")).where("s.score <= 0").count() == odd.count()
    assert ngram_lm.fit(empty).tokens == 0


def test_license_phrases_and_templates(spark, odd, empty):
    texts = {1: "Under the MIT\nLicense, mit-license", 2: "x GNU General Public License", 3: "Licensed under CC BY-NC 4.0.", 4: "summit license", 5: "license mit"}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = {r["doc_id"]: r for r in license_scan.scan_licenses(docs).collect()}
    assert [(found[i]["n_words"], found[i]["n_base"], found[i]["first_word"], found[i]["last_word"]) for i in texts] == [
        (6, 2, 2, 4), (5, 1, 2, 2), (7, 0, None, None), (2, 0, None, None), (2, 0, None, None)]
    assert [found[i]["labels"] for i in texts] == [["mit"], ["gpl"], ["cc-by-nc"], [], []]
    assert license_scan.scan_licenses(odd).count() == odd.count()
    assert license_scan.scan_licenses(empty).count() == 0


def test_template_join_equals_comparing_every_block(spark):
    rng = np.random.default_rng(5)
    words = sorted({w for _, t in license_scan.TEMPLATES for w in t.split()})
    lines = [" ".join(set(t.split()) - set(rng.choice(words, 3))) + " " + made_up_text(rng, 5) for _, t in license_scan.TEMPLATES * 8]
    docs = spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string")
    want = Counter()
    for i, line in enumerate(lines):
        for label, wording in license_scan.TEMPLATES:
            own = set(wording.split())
            want[i, label] += len(own & set(line.replace(".", "").split())) * 100 >= license_scan.CONTAINMENT * len(own)
    assert Counter((r["id"], r["label"]) for r in license_scan.match_templates(docs).collect()) == +want


@pytest.mark.parametrize(("notice", "label"), [
    ("This work is licensed under the GNU General Public License, version 3.", "gpl"),
    ("All rights reserved.", "proprietary"),
    ("Licensed under CC BY-NC 4.0.", "cc-by-nc"),
    ("Released under the MIT License.", "mit"),
    ("Licensed under the Apache License, Version 2.0.", "apache"),
])
def test_short_notices_get_their_label(spark, notice, label):
    docs = spark.createDataFrame([(1, notice), (2, f"Some text.\n{notice}\nMore text.")], "doc_id long, text string")
    assert [(r["labels"], r["score"]) for r in license_scan.scan_licenses(docs).collect()] == [([label], 1.0)] * 2


def test_notices_match_across_line_breaks_but_not_scattered(spark):
    rng = np.random.default_rng(8)
    notices = [(label, wording.split()) for label, wording in license_scan.TEMPLATES]
    texts = []
    for _, own in notices:
        for before in (0, license_scan.STEP - 3, license_scan.STEP + 1):
            half = len(own) // 2
            texts.append(made_up_text(rng, before) + "\n# " + " ".join(own[:half]) + "\n# " + " ".join(own[half:]) + "\n" + made_up_text(rng, 300))
    scattered = [" ".join(word + " " + made_up_text(rng, 9) for word in own) for _, own in notices]
    docs = spark.createDataFrame(list(enumerate(texts + scattered)), "doc_id long, text string")
    found = {r["doc_id"]: r for r in license_scan.scan_licenses(docs).collect()}
    for i in range(len(texts)):
        assert notices[i // 3][0] in found[i]["labels"] and found[i]["score"] == 1
    assert not any(found[len(texts) + i]["labels"] for i in range(len(scattered)))


def test_nearest_vectors_against_brute_force(spark):
    rng = np.random.default_rng(6)
    vectors = np.repeat(rng.normal(size=(60, 16)), 5, axis=0) + rng.normal(0, 0.05, (300, 16))
    vectors[7] = vectors[5]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(900, None), (920, [0.0] * 16), (940, [float("nan")] * 16), (960, [1.0, None]), (980, [1.0])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = vector_search.nearest(df, "vec_id % 20 = 0", k=4, bits=16, radius=6).collect()
    assert Counter(r["query_id"] for r in found) == {q: 4 for q in range(0, 300, 20)}
    hits = 0
    for q in range(0, 300, 20):
        scores = vectors @ vectors[q]
        scores[q] = -np.inf
        hits += len(set(np.lexsort((np.arange(300), -scores))[:4]) & {r["vec_id"] for r in found if r["query_id"] == q})
    assert hits >= 0.9 * len(found)
    assert vector_search.nearest(df.limit(0), "true").count() == 0


@pytest.mark.parametrize(("n", "threshold"), [(3, 90), (5, 80), (1, 50)])
def test_near_duplicates_equal_comparing_all_pairs(spark, odd, n, threshold):
    rng = np.random.default_rng(7)
    texts = []
    for size in (40, 80, 3, 2):
        base = made_up_text(rng, size).split()
        for _ in range(25):
            own = list(base)
            for at in rng.integers(0, size, rng.integers(0, 4)):
                own[at] = f"n{rng.integers(1000)}"
            texts.append(" ".join(own))
    texts += ODD_TEXTS * 2
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    words = [(t or "").encode().lower().split() for t in texts]
    sets = [{tuple(w[k:k + n]) for k in range(max(1, len(w) - n + 1))} if w else set() for w in words]
    root = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        both = len(sets[a] & sets[b])
        if both and both * 100 >= threshold * (len(sets[a]) + len(sets[b]) - both) and root[a] != root[b]:
            low, high = sorted((root[a], root[b]))
            root = [low if r == high else r for r in root]
    found = {r["doc_id"]: r for r in ngram_join.near_duplicates(docs, n=n, threshold=threshold).collect()}
    assert [found[i]["component_id"] for i in range(len(texts))] == root
    assert [found[i]["n_shingles"] for i in range(len(texts))] == [len(s) for s in sets]


def test_every_leak_within_tolerance_is_found(spark, odd, empty):
    rng = np.random.default_rng(8)
    items = [[f"i{k}_{j}" for j in range(size)] for k, size in enumerate((8, 10, 13, 30, 5))]
    benchmark = spark.createDataFrame([(k, " ".join(i)) for k, i in enumerate(items)] + [(77, None)], "item_id long, text string")
    rows = []
    for item in (0, 1, 2):
        size = len(items[item])
        for changed in combinations(range(size), size // 5):
            own = ["other" if j in changed else w for j, w in enumerate(items[item])]
            rows.append((len(rows), " ".join(["x y z", *own, made_up_text(rng, 5)]), item))
    rows.append((len(rows), " ".join(items[3][10:24]), 3))
    clean = [" ".join(items[3][:6]), " ".join(items[4][:4]), made_up_text(rng, 300)]
    docs = spark.createDataFrame([r[:2] for r in rows] + [(1000 + i, t) for i, t in enumerate(clean)], "doc_id long, text string")
    found = decontaminate.find_leaks(docs, benchmark.unionAll(benchmark)).select("doc_id", F.explode("leaks").alias("leak")).collect()
    assert sorted((r["doc_id"], r["leak"]["item_id"]) for r in found) == [(i, item) for i, _, item in rows]
    kept = decontaminate.find_leaks(odd, benchmark)
    assert kept.columns == [*odd.columns, "leaks"] and kept.where(F.size("leaks") == 0).count() == odd.count()
    assert decontaminate.find_leaks(docs, benchmark.limit(0)).where(F.size("leaks") > 0).count() == 0
    assert decontaminate.find_leaks(empty, benchmark).count() == 0


def test_short_items_leak_only_whole_and_in_order(spark):
    items = ["one two three", "yes", "a b c d e f g", "", None, "one two three"]
    texts = ["x one TWO three y", "one two", "three one two four", "a b c d e f", "a b c d e f g", "g yes", None, "", "one two x three"]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id int, text string")
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string").coalesce(1)
    found = decontaminate.find_leaks(docs, benchmark).select("doc_id", F.explode("leaks").alias("leak"))
    assert sorted((r["doc_id"], r["leak"]["item_id"], r["leak"]["first_word"]) for r in found.collect()) == [(0, 0, 1), (0, 5, 1), (4, 2, 0), (5, 1, 1)]
