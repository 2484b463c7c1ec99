"""License notices in texts: phrases, and an exact set-similarity join with templates.

A text matches a template when at least ``CONTAINMENT`` percent of the template's
distinct words stand in a run of words at most twice as long as the template.  Line
breaks do not matter, so wrapped notices are found, and words scattered over a long
text are none.  A text's blocks start every ``STEP`` words and overlap, so that each
run lies whole in the block where it starts.  The join is exact:

- all template words are ordered by how many blocks of the whole corpus hold them,
  the rarest first;
- a matching block must hold one of a template's first few words in that order (the
  prefix), so blocks and templates meet on these words only;
- the length filter drops blocks with too few template words, and the positional
  filter those with too few from the shared word on;
- a pair is verified once, at the first word that both have, over all runs that
  start in the block's own ``STEP`` words.

Everything is built from DataFrame functions.  The templates are constants, so the
side that is broadcast never grows.

Defined cases: a null or empty text has no words, no places and no labels.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Phrases whose words stand one after the other, and the license each names.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

#: The wording of common license notices.
TEMPLATES = [
    ("mit", "released under the mit license"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software"),
    ("apache", "licensed under the apache license version 2 0"),
    ("gpl", "licensed under the gnu general public license version 3"),
    ("gpl", "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted"),
    ("mpl", "subject to the terms of the mozilla public license v 2 0"),
    ("cc-by-sa", "licensed under cc by sa 4 0"),
    ("cc-by-nc", "licensed under cc by nc 4 0"),
    ("cc-by", "licensed under a creative commons attribution 4 0 international license"),
    ("proprietary", "copyright all rights reserved"),
    ("proprietary", "all rights reserved"),
]
CONTAINMENT = 90
STEP = 200

_WORD = r"[0-9A-Za-z\x{80}-\x{10FFFF}]"
_GAP = r"[^0-9A-Za-z\x{80}-\x{10FFFF}]+"


def words(text: Column) -> Column:
    """The words of a text: runs of digits, Latin letters and all characters beyond ASCII."""
    return F.array_remove(F.split(text, _GAP), "")


def phrase_places(text: Column, n_words: Column, phrase: str) -> Column:
    """How often a phrase stands in a text (``n``), and at which word first and last."""
    pattern = rf"(?i)(?<!{_WORD})" + _GAP.join(phrase.split()) + rf"(?!{_WORD})"
    parts = F.split(text, pattern)
    found = F.size(parts) > 1
    return F.struct((F.size(parts) - 1).cast("long").alias("n"),
                    F.when(found, F.size(words(parts[0])).cast("long")).alias("first"),
                    F.when(found, n_words - len(phrase.split()) - F.size(words(F.element_at(parts, -1)))).alias("last"))


def find_phrases(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per text: ``n_words``, ``n_base``, ``first_word``, ``last_word`` and ``base_labels`` (an array)."""
    value = F.coalesce(F.col(text).cast("string"), F.lit(""))
    likely = F.col("text").rlike("(?i)license")
    found = docs.select(F.col(key).alias("id"), value.alias("text")).withColumn("n_words", F.size(words(F.col("text"))).cast("long"))
    found = found.select("id", "n_words", *[F.when(likely, phrase_places(F.col("text"), F.col("n_words"), p)).alias(name) for p, name in PHRASES.items()])
    names = list(PHRASES.values())
    return found.select(
        "id", "n_words", sum((F.coalesce(F.col(n)["n"], F.lit(0)) for n in names), F.lit(0).cast("long")).alias("n_base"),
        F.least(*[F.col(n)["first"] for n in names]).alias("first_word"), F.greatest(*[F.col(n)["last"] for n in names]).alias("last_word"),
        F.array_compact(F.array(*[F.when(F.col(n)["n"] > 0, F.lit(n)) for n in names])).alias("base_labels"))


def fullest_run(block: Column, own: Column, span: Column) -> Column:
    """The most words of ``own`` in one run of ``span`` words that starts in the block's first ``STEP`` words."""
    return F.array_max(F.transform(F.slice(block, 1, STEP), lambda word, at: F.when(
        F.array_contains(own, word), F.size(F.array_intersect(own, F.slice(block, at + 1, span))))))


def match_templates(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Every block and template that match: ``id``, ``block`` (its number), ``label`` and ``containment``."""
    spark = docs.sparkSession
    vocabulary = sorted({w for _, t in TEMPLATES for w in t.split()})
    longest = max(2 * len(t.split()) for _, t in TEMPLATES)
    texts = docs.select(F.col(key).alias("id"), words(F.lower(F.col(text).cast("string"))).alias("words"))
    starts = F.sequence(F.lit(0), F.greatest(F.size("words") - 1, F.lit(0)), F.lit(STEP))
    blocks = texts.select("id", F.posexplode(F.transform(starts, lambda at: F.slice("words", at + 1, STEP + longest - 1))).alias("block", "words"))
    counts = dict.fromkeys(vocabulary, 0)
    counts.update((r["word"], r["count"]) for r in
                  blocks.select(F.explode(F.array_intersect(F.array(*map(F.lit, vocabulary)), "words")).alias("word")).groupBy("word").count().collect())
    ordered = sorted(vocabulary, key=lambda w: (counts[w], w))
    place = {w: i for i, w in enumerate(ordered)}
    rows = []
    for number, (label, wording) in enumerate(TEMPLATES):
        own = sorted(set(wording.split()), key=place.__getitem__)
        need = -(-CONTAINMENT * len(own) // 100)
        rows += [(number, label, own, 2 * len(wording.split()), need, i, w) for i, w in enumerate(own[:len(own) - need + 1])]
    prefixes = F.broadcast(spark.createDataFrame(rows, "template int, label string, own array<string>, span int, need int, place int, word string"))
    prefix_words = [w for w in ordered if any(w == r[6] for r in rows)]
    known = blocks.select("id", "block", "words", F.array_intersect(F.array(*map(F.lit, ordered)), "words").alias("known"))
    common = F.array_intersect("own", "known")
    return (known.where(F.size("known") >= min(r[4] for r in rows))
            .select("*", F.explode(F.array_intersect(F.array(*map(F.lit, prefix_words)), "known")).alias("word"))
            .join(prefixes, "word")
            .where((F.size("known") - F.array_position("known", F.col("word")) + 1 >= F.col("need"))
                   & (F.size("own") - F.col("place") >= F.col("need")))
            .where((common[0] == F.col("word")) & (F.size(common) >= F.col("need")))
            .select("id", "block", "label", "own", "need", fullest_run(F.col("words"), F.col("own"), F.col("span")).alias("held"))
            .where(F.col("held") >= F.col("need"))
            .select("id", "block", "label", (F.col("held") / F.size("own")).alias("containment")))


def scan_licenses(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """What ``find_phrases`` finds, with ``labels`` of phrases and templates, and ``score``.

    The score is the largest containment of a matching template, 1 where a phrase
    stands, and 0 without either.
    """
    blocks = match_templates(docs, key, text).groupBy("id").agg(F.collect_set("label").alias("more"), F.max("containment").alias("best"))
    joined = find_phrases(docs, key, text).join(blocks, "id", "left")
    return joined.select(
        F.col("id").alias(key), "n_words", "n_base", "first_word", "last_word", "base_labels",
        F.array_union("base_labels", F.coalesce("more", F.array().cast("array<string>"))).alias("labels"),
        F.when(F.col("n_base") > 0, 1.0).otherwise(F.coalesce("best", F.lit(0.0))).alias("score"))
