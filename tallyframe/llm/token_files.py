"""Token ids as flat binary files for training loaders.

A data set is a folder of shards in document order. `<shard>.ids` holds the unsigned ids of its
documents end to end, little-endian, 16 bits each where the vocabulary allows it and 32 otherwise;
`<shard>.offsets` holds one unsigned 64-bit offset for each document plus the end, counted in ids
from the start of the whole data set, so shards can be memory-mapped independently. `<shard>.docs`
holds the document ids as signed 64-bit integers.

Documents are sorted by id over range partitions and each partition writes one shard. Offsets need
the number of ids in all shards before, so shards are first counted, and the prefix sums of these
counts are the bases.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.llm.byte_bpe import TOGETHER, codec, model_text
from tallyframe.llm.text import bounded, documents_of, texts_of


@dataclass(frozen=True)
class TokenFiles:
    """A written data set: its folder, the width of an id, and each shard with its first offset."""

    folder: str
    id_type: str
    shards: tuple[tuple[str, int], ...]


def store_of(folder: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(folder if "://" in folder or folder.startswith("file:") else f"file://{folder}")


def _mapped(store: fs.FileSystem, path: str, kind: str) -> np.ndarray:
    """The file's numbers: memory-mapped where it is local or mounted, else read."""
    if isinstance(store, fs.LocalFileSystem):
        return np.memmap(path, kind, "r") if store.get_file_info(path).size else np.zeros(0, kind)
    with store.open_input_file(path) as file:
        return np.frombuffer(file.read(), kind)


def write_token_files(docs: DataFrame, folder: str, model_path: str, end_id: int | None = None,
                      shards: int | None = None, id_col: str = "doc_id", text_col: str = "text") -> TokenFiles:
    """Encode every text, append `end_id` to each document, and write the ids in ascending id order.

    `folder` must be reachable from every executor and not hold files of the same names. Null and
    empty texts hold only the end id; rows that repeat an id are all kept, next to each other; rows
    without an id come first. A task that runs again writes files under a new name, and only the
    names that successful tasks report belong to the data set.
    """
    spark = docs.sparkSession
    text = model_text(model_path)
    model = spark.sparkContext.broadcast(text)
    top = max([*json.loads(text)["model"]["vocab"].values(),
               *(t["id"] for t in json.loads(text).get("added_tokens") or []), end_id or 0])
    id_type = "<u2" if top < 1 << 16 else "<u4"
    folder = folder.rstrip("/")
    store, path = store_of(folder)
    store.create_dir(path, recursive=True)
    rows = documents_of(docs, id_col, text_col)
    shards = shards or int(spark.conf.get("spark.sql.shuffle.partitions"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = codec(model.value)
        store, path = store_of(folder)
        name = f"{TaskContext.get().partitionId():06d}-{uuid.uuid4().hex}"
        doc_ids, counts, total = [], [], 0
        with store.open_output_stream(f"{path}/{name}.ids") as out:
            for batch in bounded(batches, "text", TOGETHER):
                ids, at = own.encode(texts_of(batch, "text"))
                if end_id is not None:
                    ids = np.insert(ids, at[1:], end_id)
                    at = at + np.arange(len(at))
                out.write(ids.astype(id_type).tobytes())
                doc_ids.append(batch.column("doc_id").fill_null(np.iinfo(np.int64).min).to_numpy(zero_copy_only=False))
                counts.append(np.diff(at))
                total += int(at[-1])
        if not counts:
            store.delete_file(f"{path}/{name}.ids")
            return
        for suffix, values in ((".docs", np.concatenate(doc_ids).astype("<i8")),
                               (".counts", np.concatenate(counts).astype("<u8"))):
            with store.open_output_stream(f"{path}/{name}{suffix}") as out:
                out.write(values.tobytes())
        yield pa.RecordBatch.from_pydict({"shard": [name], "n_ids": [total]})

    written = sorted((r.shard, r.n_ids) for r in rows.repartitionByRange(shards, F.col("doc_id").asc_nulls_first())
                     .sortWithinPartitions(F.col("doc_id").asc_nulls_first())
                     .mapInArrow(write, "shard string, n_ids long").collect())
    bases = np.concatenate([[0], np.cumsum([n for _, n in written], dtype=np.int64)])
    files = TokenFiles(folder, id_type, tuple((name, int(base)) for (name, _), base in zip(written, bases)))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = store_of(folder)
        for batch in batches:
            for name, base in zip(batch.column("shard").to_pylist(), batch.column("base").to_pylist()):
                counts = _mapped(store, f"{path}/{name}.counts", "<u8")
                with store.open_output_stream(f"{path}/{name}.offsets") as out:
                    out.write(np.concatenate([[base], base + np.cumsum(counts)]).astype("<u8").tobytes())
            yield pa.RecordBatch.from_arrays([batch.column("shard")], ["shard"])

    _shard_rows(spark, files).mapInArrow(place, "shard string").count()
    return files


def _shard_rows(spark: SparkSession, files: TokenFiles) -> DataFrame:
    rows = spark.createDataFrame(list(files.shards), "shard string, base long")
    return rows.repartition(max(1, len(files.shards)), "shard")


def read_token_files(spark: SparkSession, files: TokenFiles) -> DataFrame:
    """One row for each document of the files: doc_id, start, and its ids as packed unsigned 32-bit integers."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = store_of(files.folder)
        for batch in batches:
            for name in batch.column("shard").to_pylist():
                ids = _mapped(store, f"{path}/{name}.ids", files.id_type)
                offsets = _mapped(store, f"{path}/{name}.offsets", "<u8").astype(np.int64)
                doc_ids = _mapped(store, f"{path}/{name}.docs", "<i8")
                for lo in range(0, len(doc_ids), 1000):
                    at = offsets[lo: lo + 1001]
                    own = np.array(doc_ids[lo: lo + 1000])
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(own, mask=own == np.iinfo(np.int64).min), pa.array(at[:-1]),
                         pa.array([ids[a:b].astype("<u4").tobytes() for a, b in zip(at - offsets[0], at[1:] - offsets[0])], pa.binary())],
                        ["doc_id", "start", "ids"])

    return _shard_rows(spark, files).mapInArrow(read, "doc_id long, start long, ids binary")


def new_folder(parent: str) -> str:
    """A folder name under `parent` that no other run uses."""
    return f"{parent}/tokens-{uuid.uuid4().hex}"
