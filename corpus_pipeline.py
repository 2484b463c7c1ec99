"""Prepare a training corpus: from raw documents to token ids.

Each stage takes the documents that the one before it kept, and its result is
written and read again before the next.  All stages but the last return the
columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caskcast.llm import byte_bpe, decontaminate, language_id, ngram_join, toxicity
from caskcast.llm.jobs import TOXIC_SCORE, read_table, vocabulary_file
from caskcast.session import new_run_root


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without a letter and those that no learned language fits better than all others together."""
    found = language_id.identify(F.col("text"), language_id.fit(docs))
    return docs.where((found["lang_pred"] != language_id.UNKNOWN) & (found["score"] >= 0.5))


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that score as toxic."""
    model = toxicity.fit(docs, read_table(spark, data_dir, "labels"))
    return docs.where(toxicity.score(F.col("text"), model) < TOXIC_SCORE)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates."""
    copies = ngram_join.near_duplicates(docs).where("component_id <> doc_id").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    found = decontaminate.find_leaks(docs, read_table(spark, data_dir, "benchmark"), name="_leaks")
    return found.where(F.size("_leaks") == 0).select(docs.columns)


def encode_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Each document's token ids, and whether decoding them gives its bytes again."""
    path = vocabulary_file("byte_bpe_multi_50k.tiktoken")
    text, folder = F.coalesce("text", F.lit("")), new_run_root(spark, "token-ids")
    # Stored before they are decoded, so that no task runs two Python workers at once.
    (docs.select("doc_id", "lang", "source", F.sha2(text.cast("binary"), 256).alias("digest"), byte_bpe.encode(text, path).alias("ids"))
     .write.parquet(folder))
    return (spark.read.parquet(folder)
            .select("doc_id", "lang", "source", "ids", F.size("ids").cast("long").alias("n_tokens"),
                    (F.sha2(byte_bpe.decode(F.col("ids"), path), 256) == F.col("digest")).alias("lossless")))


STAGES = [
    ("language", keep_known_languages),
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("encoding", encode_documents),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of ``data_dir``."""
    folder = new_run_root(spark, "corpus")
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
