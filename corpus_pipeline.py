"""Prepares a corpus for language-model training, stage by stage.

Each stage takes (spark, docs, data_dir) and returns the documents it keeps,
with the columns of the table documents; the last returns their token ids.
Stages are joined by Parquet tables in the session's shared folder.

Every stage takes an empty table, null in any column, repeated rows and further
columns, which it passes on unless it says otherwise. Rows without doc_id stay.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm import benchmark_overlap, byte_bpe, language, repeats, simhash
from encore.llm.reports import RANKS
from encore.llm.texts import share, tokenizer_file
from encore.session import new_work_dir


def identify_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Sets each document's language; documents without one (null or no letters) go."""
    model = language.learn_languages(docs, tokenizer_file(RANKS))
    found = language.add_language(docs, model).where(F.col("lang_pred") != language.UNKNOWN)
    return found.withColumn("lang", F.col("lang_pred")).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of each group of near duplicates.
    Texts without words, null included, are one group."""
    return simhash.drop_near_duplicates(docs)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cuts passages that an earlier document has; the document itself stays."""
    return repeats.drop_repeated_passages(docs).withColumn("n_chars", F.length("text").cast("long"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents that hold a benchmark item."""
    return benchmark_overlap.drop_contaminated(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def encode_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of each document, with its id, language and source; a null text has none."""
    ids = byte_bpe.add_token_ids(docs, share(spark, tokenizer_file(RANKS)))
    return ids.select("doc_id", "lang", "source", "n_tokens", "token_ids")


STAGES = [
    ("language", identify_language),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", drop_repeated_passages),
    ("benchmark leaks", drop_benchmark_leaks),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the table documents in ``data_dir``."""
    docs, folder = spark.read.parquet(f"{data_dir}/documents.parquet"), new_work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
