"""One entry point per job over a folder of document tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barflow.llm import (embedding_dedup, exact_dedup, lexical_search, license_scan, mixing, piece_encoding, quality,
                         simhash_dedup, token_counts, toxicity, url_filter, vector_search, whitening)


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document a mix by source weight takes."""
    placed, passages = mixing.mix_sources(read(spark, tables_dir, "documents"))
    taken = passages.groupBy("row", "copy").agg(F.sum("n_words").alias("taken"))
    return placed.join(taken, ["row", "copy"], "left").select(
        "doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken"))


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's group of equal texts and which document stays."""
    return exact_dedup.find_copies(read(spark, tables_dir, "documents")).select(
        "doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))


def near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's SimHash fingerprint and its group of near copies."""
    found = simhash_dedup.find_near_copies(read(spark, tables_dir, "documents"), shingle_words=3, max_bits=2)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


#: Address rules: a host with all its subdomains, and the start of a path.
URL_RULES = [
    ("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"), ("com", "/de/", "block"),
]


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which pages' addresses may be used, by rule or by their host's links."""
    return url_filter.judge_urls(read(spark, tables_dir, "pages"), URL_RULES)


def licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence wording found in every document."""
    found = license_scan.scan_licenses(read(spark, tables_dir, "documents"))
    base = F.filter("matches", lambda m: m["base"])
    starts = F.transform(base, lambda m: m["start"])
    joined = lambda matches: F.array_join(F.array_sort(F.array_distinct(F.transform(matches, lambda m: m["label"]))), ",")
    return found.select(
        "doc_id", "n_words", F.size(base).cast("long").alias("n_base"),
        F.array_min(starts).cast("long").alias("first_word"), F.array_max(starts).cast("long").alias("last_word"),
        joined(base).alias("base_labels"), joined(F.col("matches")).alias("labels"),
        F.coalesce(F.array_max(F.transform("matches", lambda m: m["agreement"])), F.lit(0.0)).alias("score"))


def near_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding's near neighbours of its label, and which one of a group stays."""
    found = embedding_dedup.find_near_vectors(read(spark, tables_dir, "embeddings"), least_cosine=0.98)
    return found.withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def token_lengths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's length in tokens, and whether it exceeds a context of 1024."""
    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    counted = token_counts.count_tokens(read(spark, tables_dir, "documents"), file)
    return counted.withColumn("over_limit", F.col("n_tokens") > 1024)


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's quality, learnt from labelled ones."""
    scored = quality.score_quality(read(spark, tables_dir, "documents"), read(spark, tables_dir, "labels"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's toxicity, learnt from confirmed toxic ones and unlabelled text."""
    scored = toxicity.score_toxicity(read(spark, tables_dir, "documents"), read(spark, tables_dir, "labels"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def piece_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document as SentencePiece numbers, checked by decoding them."""
    file = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return piece_encoding.encode_documents(read(spark, tables_dir, "documents"), file)


def whitened_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding on the 32 principal directions, without correlations."""
    done = whitening.whiten(read(spark, tables_dir, "embeddings"), components=32)
    explained = F.array(*map(F.lit, done.explained))
    return (done.rows.select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened"))
            .select("vec_id", (F.col("at") + 1).alias("component"), F.lit(done.n).cast("long").alias("n"),
                    F.col("deviation").cast("long").alias("deviation"), "whitened",
                    explained[F.col("at")].alias("explained"), F.lit(done.identity_error).alias("identity_error")))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten embeddings nearest to every hundredth one."""
    vectors = read(spark, tables_dir, "embeddings")
    return vector_search.nearest_vectors(vectors, vectors.where("vec_id % 100 = 0"), k=10)


def ranked_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item's words best."""
    return lexical_search.search(read(spark, tables_dir, "documents"), read(spark, tables_dir, "benchmark"), k=10)
