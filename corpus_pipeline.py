"""From raw documents to token ids: language, near duplicates, benchmark leaks, secrets, tokens.

Each stage takes (spark, docs, data_dir) and returns what is left of the documents; the last one
returns their token ids. Stages are written to the shared checkpoint folder one after another, so
a lost executor costs at most the stage that was running.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.llm import byte_bpe, decontamination, language, secrets, simhash
from tallyframe.llm.text import stored


def identify_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep documents that are mostly in one language the corpus labels know."""
    return language.keep_identified(docs, language.train_languages(docs))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of every near-duplicate group: that with the smallest id, nulls last.

    Rows count by themselves, so ids may be missing or shared by different texts.
    """
    rows = stored(docs.withColumn("_row", F.monotonically_increasing_id()))
    groups = simhash.near_duplicates(rows, shingle=3, radius=3, id_col="_row").select(F.col("doc_id").alias("_row"), "component_id")
    order = F.struct(F.col("doc_id").isNull(), "doc_id", F.xxhash64("text"), "_row")
    kept = rows.select("_row", order.alias("order")).join(groups, "_row").groupBy("component_id").agg(F.min("order")["_row"].alias("_row"))
    return rows.join(kept, "_row", "left_semi").drop("_row")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    index = decontamination.index_benchmark(spark.read.parquet(f"{data_dir}/benchmark.parquet"), docs)
    return decontamination.drop_leaks(docs, index)


def mask_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Mask credentials inside the texts; no document is dropped."""
    return secrets.redact_secrets(docs, length_col="n_chars")


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document, and the digest of the bytes they decode to."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    return byte_bpe.encode_texts(docs, model, with_decoded=True).select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), "ids", F.sha2("decoded", 256).alias("text_sha256"))


STAGES = [
    ("language", identify_language),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("secrets", mask_secrets),
    ("tokens", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of a folder."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir))
    return docs
