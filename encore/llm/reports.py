"""Corpus reports over a data folder, one function (spark, data_dir) each.

Tables read: documents (doc_id, text, lang, source, n_chars), benchmark
(item_id, text), labels (doc_id, quality), pages (page_id, url) and embeddings
(vec_id, embedding, label).
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm import (
    benchmark_overlap,
    byte_bpe,
    importance,
    language,
    licenses,
    quality,
    repeats,
    search,
    simhash,
    token_counts,
    url_rules,
    vector_codes,
    vector_neighbours,
)
from encore.llm.texts import share, tokenizer_file
from encore.session import checkpointed

RANKS = "byte_bpe_multi_50k.tiktoken"
TOKENIZER = "byte_bpe_50k.json"
TOKEN_LIMIT = 512
QUERY_STEP = 100  # every document whose id this divides is a search query


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def _part(doc_id: str, parts: int) -> Column:
    """Which of ``parts`` parts a document belongs to, by its id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % parts, F.lit(0))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    groups = simhash.near_duplicate_groups(_documents(spark, data_dir).select("doc_id", "text"))
    return groups.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document encoded to token ids and decoded again, as digests."""
    ranks = share(spark, tokenizer_file(RANKS))
    ids = byte_bpe.add_token_ids(_documents(spark, data_dir).select("doc_id", "text"), ranks)
    return ids.select("doc_id", "n_tokens", byte_bpe.ids_digest(F.col("token_ids")).alias("ids_sha256"),
                      F.sha2(byte_bpe.decoder(ranks)(F.col("token_ids")), 256).alias("decoded_sha256"))


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences named or quoted in every document."""
    return licenses.add_licenses(_documents(spark, data_dir).select("doc_id", "text")).drop("text")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict on every page's URL."""
    return url_rules.judge_urls(spark.read.parquet(f"{data_dir}/pages.parquet").select("page_id", "url")).drop("url")


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best matches, among all documents, of every hundredth document."""
    docs = _documents(spark, data_dir).select("doc_id", "text")
    return search.more_like_these(docs, docs.where(F.col("doc_id") % QUERY_STEP == 0))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Places of passages that several documents share."""
    return repeats.repeated_passages(_documents(spark, data_dir))


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds the token limit."""
    docs = _documents(spark, data_dir).select("doc_id", "text")
    return token_counts.add_token_counts(docs, share(spark, tokenizer_file(TOKENIZER))).select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), "n_tokens",
        (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"))


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document; a quarter of them is held out from learning."""
    docs = _documents(spark, data_dir).select("doc_id", "text", "lang")
    held_out = _part("doc_id", 4) == 2
    model = language.learn_languages(docs.where(~held_out), tokenizer_file(RANKS))
    return language.add_language(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", F.col("lang_score").alias("score"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document; a third of them is held out from learning."""
    docs = _documents(spark, data_dir).select("doc_id", "text")
    held_out = _part("doc_id", 3) == 1
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").select("doc_id", "quality").where(~held_out)
    scored = quality.add_quality(docs, quality.learn_quality(docs, labels))
    return scored.select("doc_id", held_out.alias("held_out"), F.col("quality_score").alias("score"),
                         (F.col("quality_score") >= 0.5).cast("int").alias("predicted"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, with the place."""
    return benchmark_overlap.benchmark_overlaps(
        _documents(spark, data_dir), spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def near_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and group of every vector; the one with the group's smallest id is kept."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    return vector_neighbours.near_duplicate_vectors(vectors).withColumn("kept", F.expr("vec_id = component_id"))


def target_like_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """A twentieth of the documents, drawn for their likeness to the benchmark's texts."""
    drawn = importance.resample(_documents(spark, data_dir).select("doc_id", "text"),
                                spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    return drawn.select("doc_id", "n_features", "weight", "score", "rank")


def compressed_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Code and error of every vector, the error of its whole label, and the codebooks' digest."""
    rows, codebooks = vector_codes.compress(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
    rows = checkpointed(rows)
    by_label = rows.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel())).encode()).hexdigest()
    return rows.join(by_label, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
