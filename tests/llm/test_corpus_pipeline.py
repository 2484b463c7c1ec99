"""The corpus pipeline on made-up documents: what each stage drops and what it keeps."""

from __future__ import annotations

import os
import sys

import numpy as np
import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__)))))

import corpus_pipeline
from caskcast.session import new_run_root

ENGLISH = [f"en{k}word" for k in range(300)]
GERMAN = [f"deut{k}schen" for k in range(300)]
SCHEMA = "doc_id long, text string, lang string, source string"


@pytest.fixture(scope="module")
def folder(spark):
    """Two invented languages, invented insults, a near copy, a benchmark passage and texts without letters."""
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    rng = np.random.default_rng(9)

    def text(words, extra=()):
        return " ".join([*rng.choice(words, 60), *extra])

    docs = [(i, text(GERMAN if i % 2 else ENGLISH, ["zorkhead", "vile"] if i % 5 == 0 else []), "de" if i % 2 else "en", "web") for i in range(200)]
    item = text(ENGLISH)
    docs += [(200, docs[1][1] + " more", "de", "web"), (201, item, "en", "web"), (202, None, None, "web"), (203, "", None, None), (204, "12 345 !", "en", "web")]
    root = new_run_root(spark, "corpus-test")
    spark.createDataFrame(docs, SCHEMA).write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame([(i, 1, int(i % 5 == 0)) for i in range(200)], "doc_id long, quality int, toxic int").write.parquet(f"{root}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{root}/benchmark.parquet")
    return root


def test_each_stage_drops_its_own_documents(spark, folder):
    docs, dropped = spark.read.parquet(f"{folder}/documents.parquet"), {}
    for n, (name, stage) in enumerate(corpus_pipeline.STAGES):
        before = {r[0] for r in docs.select("doc_id").collect()}
        after = stage(spark, docs, folder)
        if n < len(corpus_pipeline.STAGES) - 1:
            assert after.columns == docs.columns
        after.write.parquet(path := new_run_root(spark, "stage-test"))
        docs = spark.read.parquet(path)
        dropped[name] = before - {r[0] for r in docs.select("doc_id").collect()}
    assert dropped == {"language": {202, 203, 204}, "toxicity": {i for i in range(200) if i % 5 == 0}, "near_duplicates": {200},
                       "decontamination": {201}, "encoding": set()}
    assert docs.where("lossless AND n_tokens = size(ids)").count() == 160


def test_run_gives_the_last_stage_and_takes_empty_tables(spark, folder):
    assert corpus_pipeline.run(spark, folder).count() == 160
    empty = new_run_root(spark, "corpus-test")
    for name in ("documents", "labels", "benchmark"):
        spark.read.parquet(f"{folder}/{name}.parquet").limit(0).write.parquet(f"{empty}/{name}.parquet")
    assert corpus_pipeline.run(spark, empty).count() == 0
