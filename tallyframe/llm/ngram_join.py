"""Documents with nearly the same set of word n-grams, by vertical partitioning.

All n-grams stand in one global order, rarest first, which is cut into fragments at powers of two
of document frequency. A document's set falls into one segment per fragment. The overlap of two
documents is counted fragment by fragment and summed per pair, so no task ever holds a whole long
document beside another one.

Only documents that can have a partner come that far. Jaccard similarity of `percent` leaves a set
of n members room for n - ceil(percent * n) that a partner lacks:

* over a fixed slice of all n-grams, a document with more members than that which no other
  document has is done;
* the others meet only over the rarest members of their sets, as many as may be missing plus one.

Documents with equal sets count as one. Under each shared n-gram every document is first compared
with the one that holds the fewest members of its own; pairs still in different groups after that
are all compared. A group of near copies therefore costs a few comparisons a document, and no link
between different groups is lost.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyframe.llm.graph import components
from tallyframe.llm.text import bounded, documents_of, encoded_texts, stored

SEED = 7
# The slice of all n-grams that is looked at first, as a share of the hash range.
FIRST_SLICE = 0.3
# N-grams that one task of the first slice holds at once.
TASK_NGRAMS = 4_000_000
# Stands for "several documents of this batch".
SEVERAL = np.uint64(0)
# Bits that tell most texts without a partner apart while texts are read again, however many there are.
MARKS = 1 << 24


def ngram_hashes(text: bytes, size: int) -> np.ndarray:
    """Sorted hashes of the distinct word n-grams of a text; a shorter text is one n-gram, an empty one none."""
    words = text.lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]).tolist()
    size = min(size, len(words))
    return np.unique(np.array(
        [xxhash.xxh64_intdigest(joined[a: b - 1], SEED) for a, b in zip([0, *ends], ends[size - 1:])], np.uint64))


def set_key(hashes: np.ndarray) -> int:
    """One number for the whole set, never SEVERAL."""
    return xxhash.xxh3_64_intdigest(hashes.tobytes(), SEED) or 1


def room(n: Column, percent: int) -> Column:
    """How many of a set's n members a partner may lack."""
    return n - F.floor((n * percent + 99) / 100)


def ngram_sets(docs: DataFrame, size: int) -> DataFrame:
    """doc_id, the number of distinct n-grams, and the key of the set."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches, "text"):
            sets = [ngram_hashes(t, size) for t in encoded_texts(batch, "text")]
            keys = np.array([set_key(s) for s in sets], np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()), pa.array(keys)],
                ["doc_id", "n", "key"])

    return docs.mapInArrow(run, "doc_id long, n long, key long")


def unmatched_members(docs: DataFrame, size: int, parts: int) -> DataFrame:
    """key and the number of n-grams in the first slice that no other set has; sets without any are left out.

    N-grams that several sets of a batch share are sent once for the batch, so a phrase that
    every document holds never gathers in one task.
    """
    width = math.ceil(FIRST_SLICE * 2**64 / parts)
    cuts = np.array([i * width for i in range(parts)] + [int(FIRST_SLICE * 2**64)], np.uint64)

    def scatter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches, "text"):
            sets = {}
            for text in encoded_texts(batch, "text"):
                hashes = ngram_hashes(text, size)
                sets[set_key(hashes)] = hashes[:np.searchsorted(hashes, cuts[-1])]
            keys = np.array([SEVERAL, *sets], np.uint64)
            hashes = np.concatenate([np.zeros(0, np.uint64), *sets.values()])
            owner = np.repeat(np.arange(1, len(keys), dtype=np.uint16), [len(s) for s in sets.values()])
            order = np.argsort(hashes, kind="stable")
            hashes, first, times = np.unique(hashes[order], return_index=True, return_counts=True)
            owner = np.where(times > 1, np.uint16(0), owner[order][first])
            at = np.searchsorted(hashes, cuts)
            at[-1] = len(hashes)
            rows = [(p, *np.unique(owner[i:j], return_inverse=True), hashes[i:j])
                    for p, (i, j) in enumerate(zip(at, at[1:])) if i < j]
            yield pa.RecordBatch.from_arrays(
                [pa.array([r[0] for r in rows], pa.int32()), pa.array([keys[r[1]].tobytes() for r in rows], pa.binary()),
                 pa.array([r[2].astype(np.uint16).tobytes() for r in rows], pa.binary()),
                 pa.array([r[3].tobytes() for r in rows], pa.binary())], ["part", "keys", "owner", "hashes"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, hashes = [np.zeros(0, np.uint64)], [np.zeros(0, np.uint64)]
        for batch in batches:
            for own, owner, values in zip(*(batch.column(c).to_pylist() for c in ("keys", "owner", "hashes"))):
                keys.append(np.frombuffer(own, np.uint64)[np.frombuffer(owner, np.uint16)])
                hashes.append(np.frombuffer(values, np.uint64))
        keys, hashes = np.concatenate(keys), np.concatenate(hashes)
        order = np.argsort(hashes, kind="stable")
        keys, hashes = keys[order], hashes[order]
        # An n-gram is unmatched when all its entries name the same single set.
        starts = np.flatnonzero(np.concatenate([[True], hashes[1:] != hashes[:-1]])[:len(hashes)])
        if len(starts):
            low, high = np.minimum.reduceat(keys, starts), np.maximum.reduceat(keys, starts)
            found, times = np.unique(low[(low == high) & (low != SEVERAL)], return_counts=True)
            part = found % np.uint64(parts)
            order = np.argsort(part, kind="stable")
            at = np.searchsorted(part[order], np.arange(parts + 1))
            pack = lambda x: pa.array([x[order[i:j]].tobytes() for i, j in zip(at, at[1:])], pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(parts), pa.int32()), pack(found), pack(times.astype(np.uint32))],
                                             ["part", "keys", "times"])

    def total(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, times = [], []
        for batch in batches:
            keys += batch.column("keys").to_pylist()
            times += batch.column("times").to_pylist()
        keys, at = np.unique(np.frombuffer(b"".join(keys), np.uint64), return_inverse=True)
        sums = np.bincount(at, np.frombuffer(b"".join(times), np.uint32), len(keys)).astype(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(sums)], ["key", "unmatched"])

    return (docs.mapInArrow(scatter, "part int, keys binary, owner binary, hashes binary")
            .repartitionById(parts, F.col("part")).mapInArrow(count, "part int, keys binary, times binary")
            .repartitionById(parts, F.col("part")).mapInArrow(total, "key long, unmatched long"))


def mark(doc_id: pa.Array, key: np.ndarray) -> np.ndarray:
    """The bit of a document and its set."""
    ids = pc.fill_null(doc_id, 0).to_numpy().view(np.uint64)
    with np.errstate(over="ignore"):
        return ((ids * np.uint64(0x9E3779B97F4A7C15) ^ key) * np.uint64(0xD6E8FEB86659FD93)) >> np.uint64(64 - MARKS.bit_length() + 1)


def marks_of(chosen: DataFrame) -> np.ndarray:
    """A table of MARKS bits, with those of the chosen documents set."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = mark(batch.column("doc_id"), batch.column("key").to_numpy().view(np.uint64)).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(bits >> 5), pa.array(1 << (bits & 31))], ["word", "bits"])

    words = np.zeros(MARKS >> 5, np.uint32)
    found = chosen.mapInArrow(run, "word long, bits long").groupBy("word").agg(F.bit_or("bits").alias("bits")).toPandas()
    words[found["word"].to_numpy(np.int64)] = found["bits"].to_numpy(np.int64)
    return words


def segments_of(docs: DataFrame, chosen: DataFrame, size: int, percent: int) -> DataFrame:
    """id, n, fragment, start, members: the chosen sets cut along the global order.

    Members that only one set has are left out; `start` counts them and the members of earlier
    fragments. Sets with too many members of their own are left out too.
    """

    marks = marks_of(chosen)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches, "text"):
            sets = [ngram_hashes(t, size) for t in encoded_texts(batch, "text")]
            keys = np.array([set_key(s) for s in sets], np.uint64)
            bits = mark(batch.column("doc_id"), keys)
            own = np.flatnonzero(marks[bits >> np.uint64(5)] >> (bits & np.uint64(31)).astype(np.uint32) & 1)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(own)), pa.array(keys[own].view(np.int64)),
                 pa.array([len(sets[i]) for i in own], pa.int64()), pa.array([sets[i].view(np.int64) for i in own], pa.list_(pa.int64()))],
                ["doc_id", "id", "n", "members"])

    # Documents that only share a bit with a chosen one go here; repeated rows count once.
    sets = docs.mapInArrow(run, "doc_id long, id long, n long, members array<long>").join(
        chosen.withColumnRenamed("key", "id"), ["doc_id", "id"], "left_semi").drop("doc_id").dropDuplicates(["id"])
    members = stored(sets).select("id", "n", F.explode("members").alias("member"))
    order = stored(members.groupBy("member").agg(F.count("*").alias("df")).where("df > 1").select(
        "member", F.floor(F.log2("df")).cast("int").alias("fragment")))
    cut = members.join(order, "member").repartition("id").groupBy("id", "n", "fragment").agg(
        F.array_sort(F.collect_list("member")).alias("members"))
    return stored(cut.selectExpr(
        "id", "n", "fragment", "members",
        "n - sum(size(members)) over (partition by id) as own",
        "n - sum(size(members)) over (partition by id order by fragment desc) as start").where(F.col("own") <= room(F.col("n"), percent)))


def overlapping(pairs: DataFrame, segments: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) that are similar enough: partial overlaps of each fragment, summed per pair."""
    left = segments.select(F.col("id").alias("a"), F.col("n").alias("n_a"), "fragment", F.col("members").alias("of_a"))
    right = segments.select(F.col("id").alias("b"), F.col("n").alias("n_b"), "fragment", F.col("members").alias("of_b"))
    partial = pairs.join(left, "a").join(right, ["b", "fragment"]).select(
        "a", "b", "n_a", "n_b", F.size(F.array_intersect("of_a", "of_b")).alias("common"))
    total = partial.groupBy("a", "b", "n_a", "n_b").agg(F.sum("common").alias("common"))
    return total.where(100 * F.col("common") >= percent * (F.col("n_a") + F.col("n_b") - F.col("common"))).select("a", "b")


def possible(percent: int) -> Column:
    """Whether documents x and y, which meet at places x.place and y.place, can still be similar enough."""
    common = F.least(F.col("x.n") - F.col("x.place"), F.col("y.n") - F.col("y.place"))
    return 100 * common >= percent * (F.col("x.n") + F.col("y.n") - common)


def similar_sets(segments: DataFrame, percent: int) -> DataFrame:
    """(node, component) over the sets that have a similar one."""
    rarest = stored(segments.where(F.col("start") <= room(F.col("n"), percent)).select(
        "id", "n", "start", "own", F.posexplode(F.slice("members", F.lit(1), (room(F.col("n"), percent) - F.col("start") + 1).cast("int")))
    ).select("id", "n", "own", F.col("col").alias("member"), (F.col("start") + F.col("pos")).alias("place")))
    pair = [F.least("x.id", "y.id").alias("a"), F.greatest("x.id", "y.id").alias("b")]

    centers = stored(rarest.groupBy("member").agg(
        F.min(F.struct(F.col("own") / F.col("n"), "id", "n", "place")).alias("c"), F.count("*").alias("sets"))
        .where("sets > 1").select("member", "c.id", "c.n", "c.place"))
    near = rarest.alias("x").join(centers.alias("y"), "member").where((F.col("x.id") != F.col("y.id")) & possible(percent))
    links = stored(overlapping(near.select(*pair).distinct(), segments, percent))

    groups = stored(components(links))
    placed = stored(rarest.join(groups, rarest["id"] == groups["node"], "left").select(
        "id", "n", "member", "place", F.coalesce("component", "id").alias("component")))
    mixed = placed.groupBy("member", "component").agg(F.count("*").alias("sets")).groupBy("member").agg(
        F.max(F.struct("sets", "component"))["component"].alias("largest"), F.count("*").alias("groups")).where("groups > 1")
    apart = stored(placed.join(mixed.select("member", "largest"), "member"))
    # One side of a pair is always outside the n-gram's largest group.
    rest = apart.where("component <> largest").alias("x").join(apart.alias("y"), "member").where(
        (F.col("x.component") != F.col("y.component")) & possible(percent)
        & ((F.col("y.component") == F.col("y.largest")) | (F.col("x.id") < F.col("y.id"))))
    more = overlapping(rest.select(*pair).distinct(), segments, percent)
    return components(stored(links.union(more)))


def similar_documents(docs: DataFrame, size: int = 4, percent: int = 85, id_col: str = "doc_id",
                      text_col: str = "text") -> DataFrame:
    """doc_id, n_shingles and component_id (smallest doc_id reachable over links) of every document.

    Two documents link when their sets of `size`-word n-grams have a Jaccard similarity of
    `percent` hundredths or more. Capital letters A-Z count as small ones; a text of fewer words is
    one n-gram. Null and blank texts have no n-grams and link with nothing. Repeated rows are all
    kept. Rows without an id join the group of equal sets that have one, and else stay without a group.
    """
    docs = documents_of(docs, id_col, text_col)
    own = stored(ngram_sets(docs, size))
    sets = own.where("n > 0").groupBy("key").agg(F.min("doc_id").alias("doc_id"), F.first("n").alias("n"))
    total = own.agg(F.sum("n")).first()[0] or 0
    parts = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), math.ceil(total * FIRST_SLICE / TASK_NGRAMS))
    alone = unmatched_members(docs, size, parts)
    chosen = stored(sets.join(alone, "key", "left").where(
        F.col("doc_id").isNotNull() & (F.coalesce("unmatched", F.lit(0)) <= room(F.col("n"), percent))).select("doc_id", "key"))
    groups = similar_sets(segments_of(docs, chosen, size, percent), percent)
    named = stored(sets.join(groups, sets["key"] == groups["node"], "left").select(
        "key", "doc_id", F.coalesce("component", "key").alias("component")))
    names = named.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    found = stored(named.join(names, "component").select("key", "component_id"))
    return own.join(found, "key", "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"))
