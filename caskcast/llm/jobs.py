"""One entry point per corpus job: each takes a session and the folder of the tables.

Folds that a model must not learn from are kept out by the CRC-32 of the key, so
that held-out accuracy can be measured on the returned rows.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caskcast.llm import (
    byte_bpe,
    decontaminate,
    language_id,
    license_scan,
    ngram_join,
    ngram_lm,
    quality,
    token_alignment,
    token_count,
    toxicity,
    vector_search,
    warc,
)
from caskcast.llm.samples import fold
from caskcast.session import new_run_root

MAX_TOKENS = 4096
GOOD_SCORE = 0.7
TOXIC_SCORE = 0.5


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def vocabulary_file(name: str) -> str:
    """A tokenizer file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's quality with the discriminant fitted on the labelled ones outside the held-out fold."""
    docs, held_out = read_table(spark, data_dir, "documents"), fold("doc_id", 4) == 2
    model = quality.fit(docs.where(~held_out), read_table(spark, data_dir, "labels"))
    return (docs.select("doc_id", held_out.alias("held_out"), quality.score(F.col("text"), model).alias("score"))
            .withColumn("predicted", (F.col("score") >= GOOD_SCORE).cast("int")))


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's tokens and mark those over the context limit."""
    text = F.coalesce("text", F.lit(""))
    return (read_table(spark, data_dir, "documents")
            .select("doc_id", F.octet_length(text).cast("long").alias("n_bytes"),
                    token_count.count_tokens(text, vocabulary_file("piece_bpe_32k.model")).alias("n_tokens"))
            .withColumn("over_limit", F.col("n_tokens") > MAX_TOKENS))


def document_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document, decode it again, and return digests of the ids and of the bytes."""
    path = vocabulary_file("byte_bpe_multi_50k.tiktoken")
    return (read_table(spark, data_dir, "documents").select("doc_id", byte_bpe.encode(F.col("text"), path).alias("ids"))
            .select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                    F.sha2(byte_bpe.ids_text(F.col("ids")), 256).alias("ids_sha256"),
                    F.sha2(byte_bpe.decode(F.col("ids"), path), 256).alias("decoded_sha256")))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's toxicity with the machine fitted on the labelled ones outside the held-out fold."""
    docs, held_out = read_table(spark, data_dir, "documents"), fold("doc_id", 5) == 0
    model = toxicity.fit(docs.where(~held_out), read_table(spark, data_dir, "labels"))
    return (docs.select("doc_id", held_out.alias("held_out"), toxicity.score(F.col("text"), model).alias("score"))
            .withColumn("predicted", (F.col("score") >= TOXIC_SCORE).cast("int")))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language from the texts outside the held-out fold."""
    docs, held_out = read_table(spark, data_dir, "documents"), fold("doc_id", 5) == 0
    model = language_id.fit(docs.where(~held_out))
    return (docs.select("doc_id", held_out.alias("held_out"), language_id.identify(F.col("text"), model).alias("found"))
            .select("doc_id", "held_out", "found.*"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose sets of three-word shingles are alike to 90 % or more."""
    return ngram_join.near_duplicates(read_table(spark, data_dir, "documents"), n=3, threshold=90)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the benchmark items that occur in documents, with the place and the number of equal words."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return (decontaminate.find_leaks(docs, read_table(spark, data_dir, "benchmark"))
            .select("doc_id", F.explode("leaks").alias("leak")).select("doc_id", "leak.*"))


def document_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document by a word-pair model of the documents outside the held-out fold."""
    docs, held_out = read_table(spark, data_dir, "documents"), fold("doc_id", 7) == 2
    model = ngram_lm.fit(docs.where(~held_out))
    return (docs.select("doc_id", held_out.alias("held_out"), ngram_lm.score(F.col("text"), model).alias("s"))
            .select("doc_id", "held_out", "s.n_tokens", "s.n_known", F.lit(model.tokens).cast("long").alias("train_tokens"), "s.base_score", "s.score"))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the license phrases and notices of every document."""
    def joined(labels: str) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(labels)), ",")

    found = license_scan.scan_licenses(read_table(spark, data_dir, "documents"))
    return found.withColumns({"base_labels": joined("base_labels"), "labels": joined("labels")})


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours of every twentieth embedding among all others."""
    return vector_search.nearest(read_table(spark, data_dir, "embeddings"), "vec_id % 20 = 0")


def aligned_tokenizers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align two tokenizers on every document, and weigh its links by how usual they are in the corpus."""
    found = token_alignment.align(F.col("text"), vocabulary_file("byte_bpe_50k.json"), vocabulary_file("piece_bpe_32k.model"))
    digest = F.when(F.col("found.n_a") > 0, F.sha2("found.groups", 256)).otherwise("")
    return token_alignment.weigh_links(
        read_table(spark, data_dir, "documents").select("doc_id", found.alias("found"))
        .select("doc_id", "found.n_a", "found.n_b", "found.n_groups", "found.n_links", digest.alias("groups_sha256"), "found.links"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every page to WARC archives, read them back, and list the records."""
    archives = warc.write_archives(read_table(spark, data_dir, "pages"), new_run_root(spark, "archives"))
    def key(name: str) -> Column:
        return F.substring_index(name, ":", -1).cast("long")

    return (warc.read_archives(archives, payloads=False).where(F.col("record_type").isin("response", "revisit"))
            .select(key("record_id").alias("page_id"), "payload_bytes", F.substring_index("payload_digest", ":", -1).alias("payload_digest"),
                    "record_type", key("refers_to").alias("refers_to"), "verified"))
