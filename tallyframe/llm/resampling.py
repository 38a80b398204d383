"""Importance resampling: draw the documents that look most like a target collection.

Every run of words is a feature, counted in one of a fixed number of buckets by its CRC-32. A
document is scanned once: with its words set apart by single spaces, the running CRC is kept where
words begin and end. The CRC of any run of words then follows from two of these values, since the
earlier one, shifted by the length of the run, cancels everything before it.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyframe.llm.text import FOLDED, bounded, documents_of, encoded_texts, stored

# Bytes outside words become spaces, capital letters A-Z small ones.
SEPARATED = bytes(int(b) or 32 for b in FOLDED)
# Text scanned at once; the running CRC goes on from one piece to the next.
PIECE = 1 << 20
POLYNOMIAL = 0xEDB88320


@lru_cache(maxsize=1)
def byte_table() -> np.ndarray:
    """What one zero byte makes of each low byte of a CRC."""
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = np.where(table & 1, table >> np.uint32(1) ^ np.uint32(POLYNOMIAL), table >> np.uint32(1))
    return table


@lru_cache(maxsize=64)
def shift_tables(k: int) -> np.ndarray:
    """Four tables, one per byte of a CRC, that append 2**k zero bytes."""
    bits = np.uint32(1) << np.arange(32, dtype=np.uint32)
    column = (bits >> np.uint32(8)) ^ byte_table()[bits & 255] if k == 0 else shifted_by(shifted_by(bits, k - 1), k - 1)
    values = np.arange(256)
    return np.array([np.bitwise_xor.reduce(np.where(values[:, None] >> np.arange(8) & 1, column[8 * i: 8 * i + 8], 0), axis=1)
                     for i in range(4)], np.uint32)


def shifted_by(crc: np.ndarray, k: int) -> np.ndarray:
    t = shift_tables(k)
    return t[0][crc & 255] ^ t[1][crc >> 8 & 255] ^ t[2][crc >> 16 & 255] ^ t[3][crc >> 24]


def shifted(crc: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Each CRC multiplied by x**(8 * length), as if that many zero bytes followed."""
    crc = crc.copy()
    for k in range(int(lengths.max(initial=0)).bit_length()):
        at = np.flatnonzero(lengths >> k & 1)
        crc[at] = shifted_by(crc[at], k)
    return crc


def running_crcs(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """The CRC of the space-separated words so far, and their length, at the end of each word."""
    text, crcs, lengths, last, lo = text.translate(SEPARATED), [], [], 0, 0
    while lo < len(text):
        hi = text.find(b" ", lo + PIECE)
        hi = len(text) if hi < 0 else hi
        words = text[lo:hi].split()
        if words:
            lengths.append(np.fromiter(map(len, words), np.int64, len(words)) + 1)
            # Every word but the first of the text follows a space.
            pieces = [*words[:not crcs], *(b" " + w for w in words[not crcs:])]
            crcs.append(np.fromiter(accumulate(pieces, lambda crc, w: crc32(w, crc), initial=last), np.uint32, len(words) + 1)[1:])
            last = int(crcs[-1][-1])
        lo = hi
    if not crcs:
        return np.zeros(0, np.uint32), np.zeros(0, np.int64)
    return np.concatenate(crcs), np.cumsum(np.concatenate(lengths)) - 1


def run_crcs(text: bytes, most_words: int) -> tuple[int, np.ndarray]:
    """The number of words, and the CRC-32 of every run of 1 to `most_words` words."""
    ends, places = running_crcs(text)
    if not len(ends):
        return 0, ends
    # Before a word stand all earlier ones and a space.
    before = np.bitwise_not(ends[:-1])
    before = np.concatenate([np.zeros(1, np.uint32), np.bitwise_not(before >> np.uint32(8) ^ byte_table()[(before ^ 32) & 255])])
    begins = np.concatenate([[0], places[:-1] + 1])
    runs = [ends[n:] ^ shifted(before[:len(ends) - n], places[n:] - begins[:len(ends) - n]) for n in range(min(most_words, len(ends)))]
    return len(ends), np.concatenate(runs)


def bucket_counts(docs: DataFrame, buckets: int, most_words: int) -> np.ndarray:
    """How many features of all texts fall into each bucket."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in bounded(batches, "text"):
            for text in encoded_texts(batch, "text"):
                total += np.bincount(run_crcs(text, most_words)[1] % buckets, minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    counts = np.zeros(buckets, np.int64)
    for row in docs.select("text").mapInArrow(run, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        counts[row["bucket"]] = row["n"]
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths by which the log-likelihood of a feature is higher in the target, floored; one is added to every count."""
    size, corpus_all, target_all = len(corpus), float(corpus.sum()), float(target.sum())
    return np.array([math.floor(1000 * math.log((t + 1) * (corpus_all + size) / ((s + 1) * (target_all + size))))
                     for s, t in zip(corpus.tolist(), target.tolist())], np.int64)


def weigh(docs: DataFrame, gains: np.ndarray, most_words: int) -> DataFrame:
    """doc_id, n_words, n_features and weight, the floored mean gain of the document's features."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches, "text"):
            rows = []
            for text in encoded_texts(batch, "text"):
                n_words, crcs = run_crcs(text, most_words)
                rows.append((n_words, len(crcs), int(gains[crcs % len(gains)].sum()) // max(len(crcs), 1)))
            columns = np.array(rows, np.int64).reshape(-1, 3).T
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *map(pa.array, columns)],
                                             ["doc_id", "n_words", "n_features", "weight"])

    return docs.mapInArrow(run, "doc_id long, n_words long, n_features long, weight long")


def noise(doc_id: Column, seed: int) -> Column:
    """Thousandths of a Gumbel variate that depends on the seed and the id alone."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256)
    h = F.conv(F.substring(digest, 1, 8), 16, 10).cast("double")
    return F.floor(-1000 * F.log(-F.log((h + 0.5) / 4294967296.0)))


def resample(docs: DataFrame, target: DataFrame, percent: int = 10, min_words: int = 20, most_words: int = 1,
             buckets: int = 10_000, seed: int = 2024, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """doc_id, n_features, weight, score and rank of every document; rank is null where it is not drawn.

    Weight plus Gumbel noise ranks the documents, so the highest scores are a draw without
    replacement in proportion to the likelihood ratio. Of the documents with `min_words` words or
    more, `percent` hundredths are drawn, rounded down. Equal scores rank by id, a missing id last.
    Null texts count as empty; without features the weight is 0.
    """
    docs = documents_of(docs, id_col, text_col)
    target = target.select(F.col(text_col).cast("string").alias("text"))
    gains = bucket_gains(bucket_counts(docs, buckets, most_words), bucket_counts(target, buckets, most_words))
    scored = stored(weigh(docs, gains, most_words).withColumn("score", F.col("weight") + noise(F.col("doc_id"), seed)))

    # Scores are logarithms in thousandths: some ten thousand values, however many documents there are.
    higher = Window.orderBy(F.desc("score"))
    levels = scored.where(F.col("n_words") >= min_words).groupBy("score").agg(F.count("*").alias("n")).select(
        "score", (F.sum("n").over(higher) - F.col("n")).alias("before"),
        F.floor(F.sum("n").over(Window.partitionBy()) * percent / 100).alias("drawn"))
    placed = scored.join(F.broadcast(levels.where("before < drawn")), "score", "left").withColumn(
        "near", (F.col("n_words") >= min_words) & F.col("before").isNotNull())
    place = F.col("before") + F.row_number().over(Window.partitionBy("score").orderBy(F.asc_nulls_last("doc_id")))
    columns = ["doc_id", "n_features", "weight", "score"]
    drawn = placed.where("near").select(*columns, "drawn", place.alias("place")).select(
        *columns, F.when(F.col("place") <= F.col("drawn"), F.col("place")).cast("long").alias("rank"))
    return drawn.union(placed.where("not near").select(*columns, F.lit(None).cast("long").alias("rank")))
