"""SimHash near-duplicates by meet-in-the-middle ball hashing.

Two fingerprints within `radius` bits share a variant that lies half way between them. Every
fingerprint therefore emits all variants within half the radius, fingerprints with a common
variant meet in one task, and pairs are verified there. An odd radius leaves one bit over: it is
taken by clearing one of four 16-bit blocks in turn, so the halves on either side are whole bits
again. Fingerprints are made distinct first, and tasks report chains of links instead of all
pairs, so large groups stay linear.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyframe.llm.graph import components, forest
from tallyframe.llm.text import bounded, documents_of, encoded_texts, stored

SEED = 42
BITS = 64
BLOCK = 16


def fingerprint(text: bytes, shingle: int) -> int:
    """The SimHash of the text's word shingles, repeats included; 0 for a text without words."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]).tolist()
    size = min(shingle, len(words))
    hashes = [xxhash.xxh64_intdigest(joined[a: b - 1], SEED) for a, b in zip([0, *ends], ends[size - 1:])]
    bits = np.unpackbits(np.array(hashes, "<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    set_bits = 2 * bits.sum(0, dtype=np.int64) > len(hashes)
    return int(np.packbits(set_bits, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """doc_id and fingerprint (as a signed 64-bit integer) of every text; null counts as empty."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches, "text"):
            values = np.array([fingerprint(t, shingle) for t in encoded_texts(batch, "text")], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(values.view(np.int64))], ["doc_id", "fingerprint"])

    return documents_of(docs, id_col, text_col).mapInArrow(run, "doc_id long, fingerprint long")


def flips(bits: range, most: int) -> np.ndarray:
    """All masks with at most `most` of the given bits set."""
    return np.array([sum(1 << b for b in chosen) for k in range(most + 1) for chosen in combinations(bits, k)], np.uint64)


def variants(radius: int) -> tuple[np.ndarray, np.ndarray]:
    """(bits kept, bits flipped) of every variant: one family for an even radius, four for an odd one."""
    if radius % 2 == 0:
        masks = flips(range(BITS), radius // 2)
        return np.full(len(masks), 2**BITS - 1, np.uint64), masks
    kept, masks = [], []
    for low in range(0, BITS, BLOCK):
        cleared = range(low, low + BLOCK)
        own = flips([b for b in range(BITS) if b not in cleared], radius // 2)
        kept.append(np.full(len(own), (2**BITS - 1) ^ sum(1 << b for b in cleared), np.uint64))
        masks.append(own)
    return np.concatenate(kept), np.concatenate(masks)


def near_pairs(keys: np.ndarray, prints: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect fingerprints under the same key (keys sorted) which lie within the radius.

    All fingerprints are compared with the one `step` places on, for growing steps, as long as any
    key has so many; what is found is kept as a forest, so it never outgrows the fingerprints.
    """
    a = b = np.zeros(0, np.uint64)
    left, step = np.arange(len(keys)), 1
    while len(left):
        left = left[left + step < len(keys)]
        left = left[keys[left] == keys[left + step]]
        near = left[np.bitwise_count(prints[left] ^ prints[left + step]) <= radius]
        if len(near):
            a, b = np.concatenate([a, prints[near]]), np.concatenate([b, prints[near + step]])
            if len(a) > 4 * len(keys):
                a, b = forest(a, b)
        step += 1
    return forest(a, b)


def linked(prints: DataFrame, radius: int) -> DataFrame:
    """Links (a, b) that connect all fingerprints within `radius` bits of each other."""
    kept, masks = variants(radius)
    parts = int(prints.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def keys_of(values: np.ndarray, variant: np.ndarray) -> np.ndarray:
        return (values & kept[variant]) ^ masks[variant]

    def scatter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for lo in range(0, whole.num_rows, 10_000):
                own = whole.slice(lo, 10_000).column("fingerprint").to_numpy().view(np.uint64)
                values = np.repeat(own, len(masks))
                variant = np.tile(np.arange(len(masks), dtype=np.uint16), len(own))
                with np.errstate(over="ignore"):
                    part = (keys_of(values, variant) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(33)) % np.uint64(parts)
                order = np.argsort(part, kind="stable")
                at = np.searchsorted(part[order], np.arange(parts + 1))
                values, variant = values[order], variant[order]
                pack = lambda x: pa.array([x[i:j].tobytes() for i, j in zip(at, at[1:])], pa.binary())
                yield pa.RecordBatch.from_arrays([pa.array(np.arange(parts), pa.int32()), pack(values), pack(variant)],
                                                 ["part", "prints", "variants"])

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        values, variant = [], []
        for batch in batches:
            values += batch.column("prints").to_pylist()
            variant += batch.column("variants").to_pylist()
        if values:
            values = np.frombuffer(b"".join(values), np.uint64)
            keys = keys_of(values, np.frombuffer(b"".join(variant), np.uint16))
            order = np.argsort(keys, kind="stable")
            a, b = near_pairs(keys[order], values[order], radius)
            yield pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["a", "b"])

    # Dealt out by count, not by size: each value grows to hundreds of variants.
    return (prints.select("fingerprint").distinct().repartition(parts).mapInArrow(scatter, "part int, prints binary, variants binary")
            .repartitionById(parts, F.col("part")).mapInArrow(link, "a long, b long"))


def near_duplicates(docs: DataFrame, shingle: int = 3, radius: int = 3, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """doc_id, fingerprint and component_id (smallest doc_id reachable over links) of every document.

    Texts without words share fingerprint 0. Repeated rows are all kept; a null id never names a
    component unless nothing else does.
    """
    own = stored(fingerprints(docs, shingle, id_col, text_col))
    joined = components(linked(own, radius))
    names = own.groupBy("fingerprint").agg(F.min("doc_id").alias("smallest"))
    grouped = names.join(joined, names["fingerprint"] == joined["node"], "left").select(
        "fingerprint", "smallest", F.coalesce("component", "fingerprint").alias("component"))
    smallest = grouped.groupBy("component").agg(F.min("smallest").alias("component_id"))
    found = grouped.join(smallest, "component").select("fingerprint", "component_id")
    return own.join(found, "fingerprint").select("doc_id", "fingerprint", "component_id")
