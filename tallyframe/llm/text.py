"""Shared pieces of the text operators: bounded Arrow batches, words and span digests."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyframe.session import checkpoint_root

# Text handled at once inside a task; one longer text forms a batch of its own.
BATCH_BYTES = 8 << 20

WHITESPACE = b" \t\n\x0b\x0c\r"
CONTINUATION = bytes(range(0x80, 0xC0))


def bounded(batches: Iterator[pa.RecordBatch], column: str, max_bytes: int = BATCH_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most about `max_bytes` of the given text column."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(sizes, dtype=np.int64) // max_bytes
        cuts = np.flatnonzero(np.diff(part)) + 1
        for lo, hi in zip([0, *cuts], [*cuts, batch.num_rows]):
            yield batch.slice(lo, hi - lo)


def texts_of(batch: pa.RecordBatch, column: str) -> list[str]:
    """The column's texts; null counts as empty."""
    return [t or "" for t in batch.column(column).to_pylist()]


def encoded_texts(batch: pa.RecordBatch, column: str) -> list[bytes]:
    """The column's texts as UTF-8 bytes; null counts as empty."""
    return [t or b"" for t in batch.column(column).cast(pa.binary()).to_pylist()]


def joined_bytes(batch: pa.RecordBatch, column: str) -> tuple[np.ndarray, np.ndarray]:
    """All UTF-8 bytes of the column end to end, and the offsets of its rows (one more than rows)."""
    texts = pc.fill_null(batch.column(column).cast(pa.large_binary()), b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset: texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0]: offsets[-1]], offsets - offsets[0]


def documents_of(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Only (doc_id, text), whatever else the table carries."""
    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))


def span_list(spans: Column) -> Column:
    """`kind:start:end` of each span, joined with commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def stored(df: DataFrame) -> DataFrame:
    """The rows written once to the session's shared checkpoint folder and read from there."""
    path = f"{checkpoint_root(df.sparkSession)}/stored-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


# Bytes of words, with capital letters folded: ASCII letters and digits and everything beyond ASCII.
FOLDED = np.zeros(256, np.uint8)
for _byte in [*b"0123456789abcdefghijklmnopqrstuvwxyz", *range(0x80, 0x100)]:
    FOLDED[_byte] = _byte
FOLDED[ord("A"): ord("Z") + 1] = FOLDED[ord("a"): ord("z") + 1]

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


@dataclass
class HashedWords:
    """The words of some texts, end to end: a 64-bit hash, the bytes they take, and how many each text has."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    per_text: np.ndarray

    @property
    def firsts(self) -> np.ndarray:
        """Where each text's words begin, and the end."""
        return np.concatenate([[0], np.cumsum(self.per_text)])


def hashed_words(data: np.ndarray, offsets: np.ndarray) -> HashedWords:
    """Split UTF-8 texts into folded words and hash each with a polynomial over its bytes."""
    folded = FOLDED[data]
    inside = folded > 0
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    text_starts = offsets[:-1][offsets[:-1] < offsets[1:]]
    begins[text_starts] = inside[text_starts]
    closes = inside.copy()
    closes[:-1] &= ~inside[1:] | begins[1:]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(closes) + 1
    with np.errstate(over="ignore"):
        value = (folded.astype(np.uint64) + np.uint64(0x5851F42D)) * np.uint64(0xD6E8FEB86659FD93)
        value ^= value >> np.uint64(32)
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(value * powers(_BASE, len(data)))])
        hashes = (sums[ends] - sums[starts]) * powers(_INVERSE, len(data))[starts]
        hashes = (hashes ^ (hashes >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
        hashes ^= hashes >> np.uint64(32)
    return HashedWords(hashes, starts, ends, np.diff(np.searchsorted(starts, offsets)))


POWERS = 1 << 18


@lru_cache(maxsize=4)
def _powers(base: int, size: int) -> np.ndarray:
    out = np.full(size, base, np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


def powers(base: np.uint64, n: int) -> np.ndarray:
    """base**0 .. base**(n-1), modulo 2**64."""
    return _powers(int(base), -(-max(int(n), 1) // POWERS) * POWERS)[:n]
