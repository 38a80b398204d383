"""Each operator over the text tables of a folder: (spark, data_dir) -> DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.llm import byte_bpe, decontamination, language, ngram_join, quality, repeats, resampling, secrets, simhash, token_files
from tallyframe.llm.text import span_list, stored
from tallyframe.session import checkpoint_root

END_OF_TEXT = 2


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document: counts and a digest of the fixed patterns, and all spans."""
    base = F.filter("spans", lambda s: s["kind"] != "novel")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    return secrets.find_secrets(documents(spark, data_dir)).select(
        "doc_id", count("assign").alias("n_assign"), count("access").alias("n_access"), count("hex").alias("n_hex"),
        F.sha2(span_list(base), 256).alias("base_sha256"), span_list(F.col("spans")).alias("spans"),
        count("novel").alias("n_novel"))


def language_identification(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from the two thirds that are not held out."""
    docs = documents(spark, data_dir)
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = language.train_languages(docs.where(~held_out))
    return language.label_languages(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "spans")


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statistics of every document and the verdict of a fixed floor and the learned rules."""
    counts = stored(quality.text_statistics(documents(spark, data_dir)))
    rules = quality.fit_rules(counts, spark.read.parquet(f"{data_dir}/labels.parquet"))
    base_failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    failed = quality.failed_rule(rules)
    return counts.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         base_failed.alias("base_failed"), (~base_failed & failed.isNull()).alias("kept"),
                         failed.alias("failed_rule"))


def byte_bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token ids of every document under the multilingual vocabulary, and what they decode to."""
    model = vocabulary("byte_bpe_multi_50k.tiktoken")
    return byte_bpe.encode_texts(documents(spark, data_dir), model, with_decoded=True).select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def simhash_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of documents: three-word shingles, at most three differing bits."""
    found = simhash.near_duplicates(documents(spark, data_dir), shingle=3, radius=3)
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def token_id_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token files and report what the files hold."""
    files = token_files.write_token_files(
        documents(spark, data_dir), token_files.new_folder(checkpoint_root(spark)),
        vocabulary("byte_bpe_50k.json"), end_id=END_OF_TEXT)
    return token_files.read_token_files(spark, files).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, whole or reworded, with the item."""
    docs = documents(spark, data_dir)
    index = decontamination.index_benchmark(spark.read.parquet(f"{data_dir}/benchmark.parquet"), docs)
    return decontamination.find_leaks(docs, index)


def repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without 50-byte strings that an earlier one holds."""
    size = lambda s: s["end"] - s["start"]
    return repeats.remove_repeats(documents(spark, data_dir)).select(
        "doc_id", "n_bytes", F.aggregate("removed", F.lit(0).cast("long"), lambda n, s: n + size(s)).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def ngram_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose sets of four-word shingles have a Jaccard similarity of 0.85 or more."""
    return ngram_join.similar_documents(documents(spark, data_dir), size=4, percent=85)


def benchmark_like_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """A tenth of the documents, drawn by how much their words look like those of the benchmark."""
    return resampling.resample(documents(spark, data_dir), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
