"""Removal of byte strings that an earlier document already holds, by blockwise suffix sorting.

Suffixes of all documents are compared over their first LENGTH bytes. Sorting every suffix of a
corpus would multiply it many times, so the work goes in two steps.

The first uses a difference cover: a set of offsets modulo PERIOD such that any two positions, moved
on by the same small distance, both land on it. If two suffixes tie over LENGTH bytes, they share the
short string at such a sampled place. Samples are grouped over the corpus, and suffixes near none
that repeats are settled: they are unique.

The second sorts the remaining suffixes, one bucket at a time. The bucket of a suffix is given by the
gram with the lowest hash within its first LENGTH bytes, so neighbours mostly share one and travel as
one piece of text, and equal suffixes always meet. Documents are packed into chunks in id order, so
the order of chunks tells which copy came first.

Chunks live as files in the shared folder; only samples, candidate text and one bit for each answer
are shuffled.
"""

from __future__ import annotations

import io
import uuid
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyframe.llm.text import documents_of, encoded_texts, stored
from tallyframe.llm.token_files import store_of
from tallyframe.session import checkpoint_root

LENGTH = 50
PERIOD = 31
COVER = (0, 1, 3, 8, 12, 18)        # every difference modulo PERIOD occurs between two of them
SAMPLE = LENGTH - PERIOD + 1        # bytes that two tied suffixes share from a sampled place on
GRAM = 16
CHUNK_BYTES = 4 << 20
BLOCK = 1 << 14                     # positions hashed at once, so that the steps between stay in the processor's cache

MIX = np.uint64(0x9E3779B97F4A7C15)


def rolled(data: np.ndarray, width: int, base: int = 0xD6E8FEB86659FD93) -> np.ndarray:
    """A 64-bit hash of the `width` bytes from every position on (0 where fewer are left)."""
    out = np.zeros(len(data), np.uint64)
    for lo in range(0, len(data) - width + 1, BLOCK):
        hashes = rolled_block(data[lo: lo + BLOCK + width - 1], width, base)
        out[lo: lo + len(hashes)] = hashes
    return out


def rolled_block(data: np.ndarray, width: int, base: int) -> np.ndarray:
    """The hash at every position that has `width` bytes."""
    with np.errstate(over="ignore"):
        part = (data.astype(np.uint64) + np.uint64(0x5851F42D)) * np.uint64(base)
        part ^= part >> np.uint64(31)
        scale, size, done, total = np.uint64(base | 1), 1, 0, None
        while True:
            if width & size:
                if total is None:
                    total, done = part, size
                else:
                    n = len(data) - done - size + 1
                    total, done = total[:n] * scale + part[done: done + n], done + size
            if size * 2 > width:
                break
            n = len(part) - size
            part, scale, size = part[:n] * scale + part[size: size + n], scale * scale, size * 2
        total = (total ^ (total >> np.uint64(32))) * MIX
        return total ^ (total >> np.uint64(29))


def lowest_gram(grams: np.ndarray) -> np.ndarray:
    """For the suffix at every position, where the gram with the lowest hash starts in its first LENGTH bytes.

    Equal hashes go to the leftmost gram, so equal suffixes agree.
    """
    places, span = np.uint64((1 << 32) - 1), LENGTH - GRAM + 1
    out = np.empty(len(grams), np.int64)
    for lo in range(0, len(grams), BLOCK):
        low = (grams[lo: lo + BLOCK + span - 1] & ~places) | np.arange(lo, min(lo + BLOCK + span - 1, len(grams)), dtype=np.uint64)
        low, size = np.append(low, np.full(span - 1, ~np.uint64(0))), 1
        while size * 2 <= span:
            low = np.minimum(low[:-size], low[size:])
            size *= 2
        if size < span:
            low = np.minimum(low[:size - span], low[span - size:])
        out[lo: lo + BLOCK] = low[:min(BLOCK, len(grams) - lo)] & places
    return out


def distinct(keys: np.ndarray) -> np.ndarray:
    """The keys in order, each once. Sorting numbers is several times faster than `numpy.unique`, which hashes them."""
    keys = np.sort(keys)
    return keys[np.append(True, keys[1:] != keys[:-1])[:len(keys)]]


class Chunk:
    """Some documents in id order, end to end."""

    def __init__(self, data: np.ndarray, lengths: np.ndarray, doc_ids: np.ndarray):
        self.data, self.lengths, self.doc_ids = data, lengths, doc_ids
        self.ends = np.cumsum(lengths)
        self.starts = self.ends - lengths
        # Rows that share an id count as one document.
        self.rank = np.cumsum(np.concatenate([[0], doc_ids[1:] != doc_ids[:-1]])) if len(doc_ids) else doc_ids

    def per_byte(self, values: np.ndarray) -> np.ndarray:
        return np.repeat(values.astype(np.int32), self.lengths)

    def pack(self) -> bytes:
        return packed(data=self.data, lengths=self.lengths, doc_ids=self.doc_ids)


def packed(**arrays: np.ndarray) -> bytes:
    out = io.BytesIO()
    np.savez(out, **arrays)
    return zstandard.ZstdCompressor(level=3).compress(out.getvalue())


def unpacked(blob: bytes) -> dict[str, np.ndarray]:
    return dict(np.load(io.BytesIO(zstandard.ZstdDecompressor().decompress(blob))))


class Folder:
    """Files that all executors reach. Names are new for every attempt, so a task that runs again disturbs none."""

    def __init__(self, uri: str):
        self.store, self.path = store_of(uri)

    def write(self, blob: bytes) -> str:
        name = uuid.uuid4().hex
        with self.store.open_output_stream(f"{self.path}/{name}") as file:
            file.write(blob)
        return name

    def read(self, name: str) -> dict[str, np.ndarray]:
        with self.store.open_input_stream(f"{self.path}/{name}") as file:
            return unpacked(file.read())

    def chunk(self, name: str) -> Chunk:
        return Chunk(**self.read(name))


def sample_keys(chunk: Chunk, parts: int) -> tuple[np.ndarray, np.ndarray]:
    """Sampled places, and the key of the string there: its part in the upper half, 32 bits of hash below."""
    offset = np.arange(len(chunk.data), dtype=np.int32) - chunk.per_byte(chunk.starts)
    sampled = np.isin(np.arange(PERIOD), COVER)[offset % PERIOD] & (offset + SAMPLE <= chunk.per_byte(chunk.lengths))
    at = np.flatnonzero(sampled)
    hashes = rolled(chunk.data, SAMPLE)[at]
    return at, ((hashes >> np.uint64(32)) % np.uint64(parts) << np.uint64(32)) | (hashes & np.uint64(0xFFFFFFFF))


def by_part(keys: np.ndarray, parts: int) -> np.ndarray:
    """Where each part begins in sorted keys, and the end."""
    return np.searchsorted(keys, np.arange(parts + 1, dtype=np.uint64) << np.uint64(32))


def earlier_in_chunk(chunk: Chunk, at: np.ndarray) -> np.ndarray:
    """Which of the suffixes at `at` tie with one of a document before theirs in the same chunk."""
    first, second = rolled(chunk.data, LENGTH)[at], rolled(chunk.data, LENGTH, 0xC2B2AE3D27D4EB4F)[at]
    rank = chunk.per_byte(chunk.rank)[at]
    return after_first(first, second, rank)


def after_first(first: np.ndarray, second: np.ndarray, rank: np.ndarray) -> np.ndarray:
    """Which strings, given by two hashes, also occur at a lower rank."""
    out = np.zeros(len(first), bool)
    # Most strings occur once. Sorting the upper bits of a hash with the place below them finds the others fast.
    places = np.uint64((1 << len(first).bit_length()) - 1)
    packed = np.sort((first & ~places) | np.arange(len(first), dtype=np.uint64))
    alike = (packed[1:] ^ packed[:-1]) <= places
    some = (packed[np.append(False, alike) | np.append(alike, False)] & places).astype(np.int64) if len(first) else np.zeros(0, np.int64)
    if not len(some):
        return out
    first, second, rank = first[some], second[some], rank[some]
    order = np.lexsort((rank, second, first))
    a, b, rank = first[order], second[order], rank[order]
    new = np.ones(len(order), bool)
    new[1:] = (a[1:] != a[:-1]) | (b[1:] != b[:-1])
    lowest = rank[np.flatnonzero(new)][np.cumsum(new) - 1]
    out[some[order]] = rank > lowest
    return out


def covered(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Which of `size` places lie in one of the stretches (ends exclusive)."""
    return np.cumsum(np.bincount(starts, minlength=size + 1)[:size] - np.bincount(ends, minlength=size + 1)[:size]) > 0


def write_chunks(docs: DataFrame, uri: str, parts: int, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Write (doc_id, text) as chunk files in id order: one row (number, name) for each.

    Numbers ascend with the ids; their upper half is the range of ids, of which there are `parts`.
    """
    store, path = store_of(uri)
    store.create_dir(path, recursive=True)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        folder, held, size, number = Folder(uri), [], 0, TaskContext.get().partitionId() << 32

        def close() -> pa.RecordBatch:
            chunk = Chunk(np.frombuffer(b"".join(t for _, t in held), np.uint8), np.array([len(t) for _, t in held]),
                          np.array([i for i, _ in held], np.int64))
            return pa.RecordBatch.from_pydict({"number": [number], "name": [folder.write(chunk.pack())]})

        for batch in batches:
            ids = batch.column("doc_id").fill_null(np.iinfo(np.int64).min).to_pylist()
            for doc_id, text in zip(ids, encoded_texts(batch, "text")):
                if held and size + len(text) > chunk_bytes and doc_id != held[-1][0]:
                    yield close()
                    held, size, number = [], 0, number + 1
                held.append((doc_id, text))
                size += len(text)
        if held:
            yield close()

    order = F.col("doc_id").asc_nulls_first()
    return stored(docs.repartitionByRange(parts, order).sortWithinPartitions(order).mapInArrow(write, "number long, name string"))


HOME = "cast(shiftright(number, 32) as int)"  # chunks of one range stay in one task


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """doc_id, n_bytes, kept and removed of every document.

    A byte is removed if a string of LENGTH bytes covers it that also starts in a document with a
    smaller id; `removed` lists the maximal runs (start, end exclusive), `kept` holds the other bytes.
    Strings never cross documents and are judged on the input. Null and empty texts stay empty; rows
    that repeat an id never remove each other's text; null ids count as one id below all others.
    """
    spark = docs.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    uri = f"{checkpoint_root(spark)}/repeats-{uuid.uuid4().hex}"

    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for number, name in (n for batch in batches for n in zip(batch.column("number").to_pylist(), batch.column("name").to_pylist())):
            keys = distinct(sample_keys(Folder(uri).chunk(name), parts)[1])
            at = by_part(keys, parts)
            low = keys.astype("<u4")
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.arange(parts), pa.int32()), pa.array([name] * parts), pa.array([number] * parts, pa.int64()),
                 pa.array([low[a:b].tobytes() for a, b in zip(at, at[1:])], pa.binary())], ["part", "name", "number", "bits"])

    def mark_shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [row for batch in batches for row in zip(*(batch.column(c).to_pylist() for c in ("part", "name", "number", "bits")))]
        if rows:
            keys = np.sort(np.frombuffer(b"".join(row[-1] for row in rows), "<u4"))
            shared = np.append(distinct(keys[1:][keys[1:] == keys[:-1]]), np.uint32(0xFFFFFFFF))
            for part, name, number, bits in rows:
                own = np.frombuffer(bits, "<u4")
                found = shared[np.searchsorted(shared, own)] == own
                yield pa.RecordBatch.from_pydict({"part": pa.array([part], pa.int32()), "name": [name], "number": [number],
                                                  "bits": pa.array([np.packbits(found).tobytes()], pa.binary())})

    def answers(batches: Iterator[pa.RecordBatch]) -> dict[tuple, dict[int, bytes]]:
        """The bits of each chunk by part."""
        out: dict[tuple, dict[int, bytes]] = defaultdict(dict)
        for batch in batches:
            keys = [c for c in batch.schema.names if c not in ("part", "bits")]
            for row in batch.to_pylist():
                own = out[tuple(row[k] for k in keys)]
                if row["part"] is not None:
                    own[row["part"]] = row["bits"]
        return out

    def candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        folder = Folder(uri)
        for (name, number), bits in answers(batches).items():
            chunk = folder.chunk(name)
            at, keys = sample_keys(chunk, parts)
            known, inverse = np.unique(keys, return_inverse=True)
            bounds = by_part(known, parts)
            shared = np.zeros(len(known), bool)
            for part, own in bits.items():
                a, b = bounds[part], bounds[part + 1]
                shared[a:b] = np.unpackbits(np.frombuffer(own, np.uint8), count=b - a)
            rank = chunk.per_byte(chunk.rank)[at]
            # Ranks ascend with the places, and of several values for one key the last one stays.
            lowest, highest = np.empty(len(known), rank.dtype), np.empty(len(known), rank.dtype)
            lowest[inverse[::-1]], highest[inverse] = rank[::-1], rank
            hits = at[(shared | (highest > lowest))[inverse]]
            # Every suffix that has such a sample among its first PERIOD places.
            near = covered(np.maximum(hits - PERIOD + 1, 0), hits + 1, len(chunk.data))
            offset = np.arange(len(chunk.data), dtype=np.int32)
            open_ = np.flatnonzero(near & (offset + LENGTH <= chunk.per_byte(chunk.ends)))
            local = earlier_in_chunk(chunk, open_)
            sent = open_[~local]
            grams = rolled(chunk.data, GRAM)
            gram = lowest_gram(grams)[sent]
            new = np.ones(len(sent), bool)
            new[1:] = (np.diff(sent) != 1) | (np.diff(gram) != 0)
            begin = np.flatnonzero(new)
            counts = np.diff(np.append(begin, len(sent)))
            part = (grams[gram[begin]] >> np.uint64(7)).astype(np.int64) % parts
            order = np.argsort(part, kind="stable")
            start, counts, bounds = sent[begin][order], counts[order], np.searchsorted(part[order], np.arange(parts + 1))
            plan = folder.write(packed(local=open_[local].astype(np.int32), start=start.astype(np.int32),
                                       counts=counts.astype(np.uint8), bounds=bounds))
            compress = zstandard.ZstdCompressor(level=3).compress
            texts = []
            for a, b in zip(bounds, bounds[1:]):
                sizes = counts[a:b] + LENGTH - 1
                places = np.repeat(start[a:b] - (np.cumsum(sizes) - sizes), sizes) + np.arange(sizes.sum())
                texts.append(compress(counts[a:b].astype(np.uint8).tobytes() + chunk.data[places].tobytes()))
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.arange(parts), pa.int32()), pa.array([name] * parts), pa.array([plan] * parts),
                 pa.array([number] * parts, pa.int64()), pa.array(np.diff(bounds), pa.int32()), pa.array(texts, pa.binary())],
                ["part", "name", "plan", "number", "pieces", "bits"])

    def sort_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        expand = zstandard.ZstdDecompressor().decompress
        rows, firsts, seconds = [], [], []
        for batch in batches:
            for row in batch.to_pylist():
                blob = np.frombuffer(expand(row["bits"]), np.uint8)
                counts, text = blob[:row["pieces"]].astype(np.int64), blob[row["pieces"]:]
                sizes = counts + LENGTH - 1
                at = np.repeat((np.cumsum(sizes) - sizes) - (np.cumsum(counts) - counts), counts) + np.arange(counts.sum())
                firsts.append(rolled(text, LENGTH)[at])
                seconds.append(rolled(text, LENGTH, 0xC2B2AE3D27D4EB4F)[at])
                rows.append((row["part"], row["name"], row["plan"], row["number"]))
        if not rows:
            return
        sizes = np.array([len(f) for f in firsts])
        numbers = np.unique([r[3] for r in rows], return_inverse=True)[1].astype(np.int32)
        repeated = after_first(np.concatenate(firsts), np.concatenate(seconds), np.repeat(numbers, sizes))
        for (part, name, plan, number), own in zip(rows, np.split(repeated, np.cumsum(sizes)[:-1])):
            yield pa.RecordBatch.from_pydict({"part": pa.array([part], pa.int32()), "name": [name], "plan": [plan], "number": [number],
                                              "bits": pa.array([np.packbits(own).tobytes()], pa.binary())})

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        folder = Folder(uri)
        span = pa.struct([("start", pa.int64()), ("end", pa.int64())])
        for (name, plan, _), bits in answers(batches).items():
            chunk, known = folder.chunk(name), folder.read(plan)
            counts = known["counts"].astype(np.int64)
            suffixes = np.repeat(known["start"] - (np.cumsum(counts) - counts), counts) + np.arange(counts.sum())
            bounds = np.concatenate([[0], np.cumsum(counts)])[known["bounds"]]
            repeated = np.zeros(len(suffixes), bool)
            for part, own in bits.items():
                a, b = bounds[part], bounds[part + 1]
                repeated[a:b] = np.unpackbits(np.frombuffer(own, np.uint8), count=b - a)
            starts = np.concatenate([known["local"], suffixes[repeated]]).astype(np.int64)
            gone = covered(starts, starts + LENGTH, len(chunk.data))
            ids = pa.array(chunk.doc_ids, mask=chunk.doc_ids == np.iinfo(np.int64).min)
            for lo in range(0, len(ids), 1000):
                kept, runs = [], []
                for a, b in zip(chunk.starts[lo: lo + 1000], chunk.ends[lo: lo + 1000]):
                    edges = np.flatnonzero(np.diff(np.concatenate([[False], gone[a:b], [False]]).astype(np.int8)))
                    kept.append(chunk.data[a:b][~gone[a:b]].tobytes())
                    runs.append([{"start": s, "end": e} for s, e in edges.reshape(-1, 2).tolist()])
                yield pa.RecordBatch.from_arrays(
                    [ids[lo: lo + 1000], pa.array(chunk.lengths[lo: lo + 1000], pa.int64()), pa.array(kept, pa.binary()),
                     pa.array(runs, pa.list_(span))], ["doc_id", "n_bytes", "kept", "removed"])

    chunks = write_chunks(documents_of(docs, id_col, text_col), uri, parts, chunk_bytes)
    home = F.expr(HOME)
    reply = "part int, name string, number long, bits binary"
    shared = (chunks.repartitionById(parts, home).mapInArrow(sample, reply)
              .repartitionById(parts, F.col("part")).mapInArrow(mark_shared, reply))
    texts = shared.repartitionById(parts, home).mapInArrow(
        candidates, "part int, name string, plan string, number long, pieces int, bits binary")
    repeated = texts.repartitionById(parts, F.col("part")).mapInArrow(
        sort_bucket, "part int, name string, plan string, number long, bits binary")
    return repeated.repartitionById(parts, home).mapInArrow(
        cut, "doc_id long, n_bytes long, kept binary, removed array<struct<start:long,end:long>>")
