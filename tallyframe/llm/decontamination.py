"""Benchmark decontamination by latent semantic retrieval.

Benchmark items are cut into passages, weighted by TF-IDF with document frequencies of the whole
corpus, and a randomised SVD of the passages, summed over Spark tasks, gives a small latent space.
Every stretch of every document is projected into it and compared with all benchmark passages in
blocks; close ones are candidates. The more passages there are, the less of each fits into that space,
so passages it represents poorly are also compared word by word over an index of their telling words.
A candidate counts as a leak if the longest common subsequence
of words covers most of the item, and also most of its answer, the part that ends it. So reworded
or interrupted copies are found, and texts that only share a topic are not.
Items too short for that are looked up whole, word for word.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyframe.llm.text import HashedWords, bounded, documents_of, hashed_words, joined_bytes

BINS = 1 << 16
WINDOW = 32    # words of a passage
STRIDE = 8     # words between the stretches compared
RANK = 256
PASSES = 2     # power iterations
MIN_WORDS = 8  # shorter items say too little to be recognised in other words; they are found word for word
MIN_DROPPED = 5  # even shorter ones stand in many texts by chance, so they are reported but drop no document

MIN_COSINE = 0.42
ROUNDING = 1e-4  # sums of single-precision products may be off by this share
MIN_KEPT = 0.9     # length that a passage keeps in the latent space; others are also compared word by word
MAX_LIGHT = 0.02   # share of a passage's squared length in its lightest words, which that comparison leaves out
MIN_COMMON = 0.6
MIN_ANSWER = 0.5
ANSWER_SHARE = 4  # the answer is the last quarter of an item, three words at least


@dataclass(frozen=True)
class BenchmarkIndex:
    """Items as word hashes, and their passages in the latent space."""

    item_ids: np.ndarray
    items: tuple[np.ndarray, ...]
    weights: np.ndarray   # of each bin
    places: np.ndarray    # of each bin in the basis, -1 for words that no item has
    basis: np.ndarray     # [words of items, rank], weighted
    passages: np.ndarray  # [passages, rank], unit length before projection
    owners: np.ndarray    # position of each passage's item
    rare: np.ndarray      # passages that the basis represents poorly
    entries: np.ndarray   # where the entries of each word of items begin, and the end
    entry_of: np.ndarray  # position in `rare`
    entry_weights: np.ndarray
    short: dict[int, tuple[np.ndarray, np.ndarray]]  # by number of words: sorted hashes of whole short items, and their positions
    reach: np.ndarray     # the most that each word of items adds to a stretch's product with any passage


def bins_of(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(48)).astype(np.int64)


def word_weights(docs: DataFrame) -> np.ndarray:
    """Inverse document frequency of every bin, counted over all documents."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, total = np.zeros(BINS, np.int64), 0
        for batch in bounded(batches, "text", 1 << 20):
            words = hashed_words(*joined_bytes(batch, "text"))
            seen = np.zeros((64, BINS), bool)
            first = words.firsts
            for lo in range(0, batch.num_rows, 64):
                hi = min(lo + 64, batch.num_rows)
                seen[:] = False
                seen[np.repeat(np.arange(hi - lo), words.per_text[lo:hi]), bins_of(words.hashes[first[lo]: first[hi]])] = True
                found += seen.sum(0)
            total += batch.num_rows
        yield pa.RecordBatch.from_arrays([pa.array([0]), pa.array([np.append(found, total).tobytes()], pa.binary())], ["k", "counts"])

    counts = _summed(docs.mapInArrow(count, "k long, counts binary"), np.int64).get(0, np.zeros(BINS + 1, np.int64))
    return np.log((counts[-1] + 1) / (counts[:-1] + 0.5)).clip(0).astype(np.float32)


def _summed(parts: DataFrame, kind: type) -> dict[int, np.ndarray]:
    """The arrays of rows (k, counts) added up by key: in a few tasks first, then on the driver."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for k, counts in zip(batch.column("k").to_pylist(), batch.column("counts").to_pylist()):
                values = np.frombuffer(counts, kind)
                sums[k] = sums[k] + values if k in sums else values
        yield pa.RecordBatch.from_arrays([pa.array(list(sums), pa.int64()), pa.array([v.tobytes() for v in sums.values()], pa.binary())],
                                         ["k", "counts"])

    sums: dict[int, np.ndarray] = {}
    for row in parts.repartition(4).mapInArrow(add, "k long, counts binary").collect():
        values = np.frombuffer(row.counts, kind)
        sums[row.k] = sums[row.k] + values if row.k in sums else values
    return sums


def passage_matrix(words: HashedWords, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Passages of WINDOW words (the last one shorter): owner, and the entries row, bin, unit-length weight."""
    owners, rows, bins, values = [], [], [], []
    for text, (lo, hi) in enumerate(zip(words.firsts, words.firsts[1:])):
        if hi - lo < MIN_WORDS:
            continue
        for start in range(lo, max(lo + 1, hi - MIN_WORDS + 1), WINDOW):
            own, counts = np.unique(bins_of(words.hashes[start: min(start + WINDOW, hi)]), return_counts=True)
            weight = counts * weights[own]
            rows.append(np.full(len(own), len(owners)))
            bins.append(own)
            values.append(weight / max(np.linalg.norm(weight), 1e-9))
            owners.append(text)
    join = lambda parts, kind: np.concatenate(parts).astype(kind) if parts else np.zeros(0, kind)
    return np.array(owners, np.int64), join(rows, np.int64), join(bins, np.int64), join(values, np.float64)


def latent_basis(benchmark: DataFrame, weights: np.ndarray, places: np.ndarray, rank: int = RANK,
                 seed: int = 11) -> np.ndarray:
    """The leading right singular vectors of the TF-IDF passages, by randomised power iteration.

    Each pass multiplies a thin random matrix by the passages' Gram matrix, a sum over tasks.
    """
    spark = benchmark.sparkSession
    size = int(places.max()) + 1
    width = min(size, rank + 16)
    basis = np.random.default_rng(seed).normal(size=(size, width))
    for _ in range(PASSES + 1):
        shared = spark.sparkContext.broadcast(basis)

        def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            out = np.zeros((size, width))
            for batch in bounded(batches, "text", 1 << 20):
                owners, row, column, value = passage_matrix(hashed_words(*joined_bytes(batch, "text")), weights)
                projected = np.zeros((len(owners), width))
                np.add.at(projected, row, value[:, None] * shared.value[places[column]])
                np.add.at(out, places[column], value[:, None] * projected[row])
            yield pa.RecordBatch.from_arrays([pa.array([0]), pa.array([out.tobytes()], pa.binary())], ["k", "counts"])

        product = _summed(benchmark.mapInArrow(multiply, "k long, counts binary"), np.float64)[0].reshape(size, width)
        basis, sizes, _ = np.linalg.svd(product, full_matrices=False)
    return basis[:, :rank] * (sizes[:rank] > 1e-9)


def index_benchmark(benchmark: DataFrame, docs: DataFrame, item_col: str = "item_id", id_col: str = "doc_id",
                    text_col: str = "text", rank: int = RANK) -> BenchmarkIndex:
    """Prepare the items for the search. The set of items must fit in memory; the corpus need not.

    Items without text or an id are left out.
    """
    items = documents_of(benchmark, item_col, text_col).dropna()
    weights = word_weights(documents_of(docs, id_col, text_col))
    rows = items.orderBy("doc_id", "text").toArrow().combine_chunks().to_batches() or [
        pa.RecordBatch.from_pydict({"doc_id": pa.array([], pa.int64()), "text": pa.array([], pa.string())})]
    words = hashed_words(*joined_bytes(rows[0], "text"))
    owners, row, column, value = passage_matrix(words, weights)
    places = np.full(BINS, -1)
    known = np.unique(bins_of(words.hashes))
    places[known] = np.arange(len(known))
    basis = latent_basis(items.select("text"), weights, places, rank) if len(owners) else np.zeros((len(known), 1))
    passages = np.zeros((len(owners), basis.shape[1]))
    np.add.at(passages, row, value[:, None] * basis[places[column]])
    kept = np.linalg.norm(passages, axis=1)
    passages /= np.maximum(kept, 1e-9)[:, None]
    rare = np.flatnonzero(kept < MIN_KEPT)
    basis, passages = (basis * weights[known, None]).astype(np.float32), passages.astype(np.float32)
    entries = word_entries(rare, row, places[column], value, weights[known])
    return BenchmarkIndex(rows[0].column("doc_id").to_numpy(), tuple(np.split(words.hashes, words.firsts[1:-1])), weights, places,
                          basis, passages, owners, rare, *entries, short_items(words), word_reach(basis, passages, *entries))


def run_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """One hash for each run of `size` words, in order."""
    n = max(0, len(hashes) - size + 1)
    runs = np.zeros(n, np.uint64)
    for k in range(size):
        runs = (runs ^ hashes[k: k + n]) * np.uint64(0x9E3779B97F4A7C15)
        runs ^= runs >> np.uint64(29)
    return runs


def short_items(words: HashedWords) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """Whole items of fewer than MIN_WORDS words, by their number of words."""
    found = {}
    for size in range(1, MIN_WORDS):
        own = np.flatnonzero(words.per_text == size)
        if len(own):
            hashes = np.array([run_hashes(words.hashes[a: a + size], size)[0] for a in words.firsts[own]])
            order = np.argsort(hashes, kind="stable")
            found[size] = hashes[order], own[order]
    return found


def short_leaks(words: HashedWords, index: BenchmarkIndex, least: int, found: dict[int, dict[int, tuple[float, int, int]]]) -> None:
    """Note the first place of every short item, of `least` words or more, that a text holds word for word."""
    firsts = words.firsts
    text_of = np.repeat(np.arange(len(words.per_text)), words.per_text)
    for size, (hashes, items) in index.short.items():
        runs = run_hashes(words.hashes, size) if size >= least else np.zeros(0, np.uint64)
        lo, hi = np.searchsorted(hashes, runs), np.searchsorted(hashes, runs, side="right")
        hits = np.flatnonzero(hi > lo)
        hits = hits[hits + size <= firsts[text_of[hits] + 1]]
        _, first = np.unique(text_of[hits] * len(hashes) + lo[hits], return_index=True)
        for at in hits[first].tolist():
            for item in items[lo[at]: hi[at]].tolist():
                found.setdefault(int(text_of[at]), {})[item] = (1.0, at, at + size)


def word_reach(basis: np.ndarray, passages: np.ndarray, entries: np.ndarray, entry_of: np.ndarray, entry_weights: np.ndarray) -> np.ndarray:
    """For each word of items the largest product with a passage, in the latent space or over words; never below zero."""
    reach = np.zeros(len(basis))
    for first in range(0, len(passages), 1024):
        np.maximum(reach, (basis @ passages[first: first + 1024].T).max(axis=1), out=reach)
    np.maximum.at(reach, np.repeat(np.arange(len(basis)), np.diff(entries)), entry_weights)
    return reach


def word_entries(rare: np.ndarray, row: np.ndarray, place: np.ndarray, value: np.ndarray,
                 weights: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The telling words of the `rare` passages, by word: where each word's entries begin, their passage and weight."""
    mine = np.flatnonzero(np.isin(row, rare))
    mine = mine[np.lexsort((value[mine], row[mine]))]
    owner = np.searchsorted(rare, row[mine])
    sums = np.concatenate([[0], np.cumsum(value[mine] ** 2)])
    telling = sums[1:] - sums[np.searchsorted(owner, owner)] > MAX_LIGHT
    mine, owner = mine[telling], owner[telling]
    order = np.argsort(place[mine], kind="stable")
    mine, owner = mine[order], owner[order]
    return (np.searchsorted(place[mine], np.arange(len(weights) + 1)), owner.astype(np.int32),
            (value[mine] * weights[place[mine]]).astype(np.float32))


def close_by_words(places: np.ndarray, n: np.ndarray, lengths: np.ndarray, index: BenchmarkIndex) -> Iterator[tuple[int, int]]:
    """(stretch, passage) with a high cosine over words, for stretches of `n` known words each and the `rare` passages."""
    width = len(index.rare)
    if not width:
        return
    ends = np.cumsum(n)
    step = max(1, (1 << 20) // width)
    for lo in range(0, len(n), step):
        hi = min(lo + step, len(n))
        own = places[ends[lo] - n[lo]: ends[hi - 1]]
        first = index.entries[own]
        count = index.entries[own + 1] - first
        entry = np.repeat(first - np.cumsum(count) + count, count) + np.arange(count.sum())
        stretch = np.repeat(np.repeat(np.arange(hi - lo), n[lo:hi]), count)
        sums = np.bincount(stretch * width + index.entry_of[entry], index.entry_weights[entry], (hi - lo) * width).reshape(-1, width)
        for k, passage in np.argwhere(sums >= MIN_COSINE * lengths[lo:hi, None]).tolist():
            yield lo + k, int(index.rare[passage])


def common_words(a: np.ndarray, b: np.ndarray) -> int:
    """Length of the longest common subsequence, with one bit of an integer for each word of `a`."""
    places: dict[int, int] = defaultdict(int)
    for i, word in enumerate(a.tolist()):
        places[word] |= 1 << i
    whole = row = (1 << len(a)) - 1
    for word in b.tolist():
        hit = row & places.get(word, 0)
        row = ((row + hit) | (row - hit)) & whole
    return len(a) - row.bit_count()


def leaks_in(words: HashedWords, index: BenchmarkIndex, least: int = 1) -> dict[int, dict[int, tuple[float, int, int]]]:
    """For each text with leaks of items of `least` words or more: item position -> (share of the item found, first word, last word)."""
    found: dict[int, dict[int, tuple[float, int, int]]] = {}
    if not len(words.hashes):
        return found
    short_leaks(words, index, least, found)
    if not len(index.owners):
        return found
    # Blocks of STRIDE words; a stretch is a run of blocks of one text.
    per_block = -(-words.per_text // STRIDE)
    block_text = np.repeat(np.arange(len(words.per_text)), per_block)
    number = np.arange(len(block_text)) - np.repeat(np.cumsum(per_block) - per_block, per_block)
    firsts = words.firsts
    block_start = firsts[block_text] + number * STRIDE
    bins = bins_of(words.hashes)
    weight = index.weights[bins] ** 2
    is_known = index.places[bins] >= 0
    after = np.minimum(np.arange(len(block_text)) + WINDOW // STRIDE, np.cumsum(per_block)[block_text])

    def over_stretch(values: np.ndarray) -> np.ndarray:
        sums = np.concatenate([[0], np.cumsum(np.add.reduceat(values, block_start, dtype=np.float64))])
        return sums[after] - sums[:-1]

    mass = over_stretch(weight)
    # What the words of a stretch can reach together bounds its cosine with every passage; the rest need no projection.
    reach = np.zeros(len(bins))
    reach[is_known] = index.reach[index.places[bins[is_known]]]
    chosen = np.flatnonzero(over_stretch(reach) >= (1 - ROUNDING) * MIN_COSINE * np.sqrt(np.maximum(mass, 0)))
    known = np.flatnonzero(is_known)
    place = index.places[bins[known]]
    begin = np.searchsorted(known, block_start[chosen])
    end = np.searchsorted(known, np.append(block_start, len(bins))[after[chosen]])
    for lo in range(0, len(chosen), 1024):
        a, n = begin[lo: lo + 1024], (end - begin)[lo: lo + 1024]
        filled = np.flatnonzero(n)
        if not len(filled):
            continue
        a, n = a[filled], n[filled]
        firsts_in = np.cumsum(n) - n
        own = place[np.repeat(a - firsts_in, n) + np.arange(n.sum())]
        vectors = np.add.reduceat(index.basis[own], firsts_in)
        stretch = chosen[lo + filled]
        # Repeated words make a stretch longer than the sum of squares says; its projection is a lower bound.
        lengths = np.maximum(np.sqrt(np.maximum(mass[stretch], 1e-9)), np.linalg.norm(vectors, axis=1))
        vectors /= lengths[:, None]
        close = {(k, int(index.owners[passage])) for k, passage in close_by_words(own, n, lengths, index)}
        for passages in range(0, len(index.owners), 4096):
            near = np.argwhere(vectors @ index.passages[passages: passages + 4096].T >= MIN_COSINE)
            close.update((k, int(index.owners[passages + passage])) for k, passage in near.tolist())
        for k, item in sorted(close):
            text = int(block_text[stretch[k]])
            verify(words.hashes, int(firsts[text]), int(firsts[text + 1]), index, text, int(block_start[stretch[k]]), item, found)
    return found


def verify(hashes: np.ndarray, first: int, last: int, index: BenchmarkIndex, text: int, start: int, item: int,
           found: dict) -> None:
    """Compare the item with the words around a candidate, and note it if enough of both parts is there."""
    own = index.items[item]
    seen = found.get(text, {}).get(item)
    if seen and seen[1] <= start < seen[2]:
        return
    lo, hi = max(first, start - len(own)), min(last, start + WINDOW + len(own))
    around = hashes[lo:hi]
    share = common_words(own, around) / len(own)
    answer = own[-max(3, len(own) // ANSWER_SHARE):]
    if share >= MIN_COMMON and common_words(answer, around) >= MIN_ANSWER * len(answer) and (not seen or share > seen[0]):
        found.setdefault(text, {})[item] = (share, lo, hi)


def find_leaks(docs: DataFrame, index: BenchmarkIndex, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """doc_id, item_id, common (share of the item's words found in order), and the bytes searched around it.

    One row for each document and item it holds. Null and empty texts hold none; repeated rows are
    reported each. Items of fewer than MIN_WORDS words are reported where they stand whole, word for word.
    """
    shared = docs.sparkSession.sparkContext.broadcast(index)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = shared.value
        for batch in bounded(batches, "text", 1 << 20):
            data, offsets = joined_bytes(batch, "text")
            words = hashed_words(data, offsets)
            ids = batch.column("doc_id").to_pylist()
            rows = [(ids[t], int(own.item_ids[i]), share, int(words.starts[lo] - offsets[t]), int(words.ends[hi - 1] - offsets[t]))
                    for t, items in leaks_in(words, own).items() for i, (share, lo, hi) in items.items()]
            yield pa.RecordBatch.from_pylist([dict(zip(schema.names, r)) for r in rows], schema)

    schema = pa.schema([("doc_id", pa.int64()), ("item_id", pa.int64()), ("common", pa.float64()),
                        ("start_byte", pa.int64()), ("end_byte", pa.int64())])
    return documents_of(docs, id_col, text_col).mapInArrow(
        search, "doc_id long, item_id long, common double, start_byte long, end_byte long")


def drop_leaks(docs: DataFrame, index: BenchmarkIndex, text_col: str = "text") -> DataFrame:
    """The rows whose text holds no benchmark item of MIN_DROPPED words or more, with all their columns; null texts stay."""
    shared = docs.sparkSession.sparkContext.broadcast(index)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches, text_col, 1 << 20):
            mask = np.ones(batch.num_rows, bool)
            mask[list(leaks_in(hashed_words(*joined_bytes(batch, text_col)), shared.value, MIN_DROPPED))] = False
            yield batch.filter(pa.array(mask))

    return docs.mapInArrow(keep, docs.schema)
