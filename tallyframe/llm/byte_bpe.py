"""Byte-level BPE encoding and decoding with the tokenizers library.

Texts are cut at single spaces, where no token can cross, so that each batch encodes every
distinct word once and the ids are laid out by gathering. Decoding reverses the byte table of
the vocabulary; characters split between tokens come together again because whole documents
are decoded at the byte level.
"""

from __future__ import annotations

import base64
import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import BinaryType, StructType
from tokenizers import Regex, Tokenizer, models, pre_tokenizers

from tallyframe.llm.text import bounded, documents_of, texts_of

# The split pattern that belongs to the rank files.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# The only places to cut: a space before something that no reading takes for white space.
CUT = re.compile("\x20(?=[^\\s\x1c-\x1f\x85\\u180e\\u200b\\u2060\\ufeff])")
SPACE_RUN = re.compile("\x20[\\s\x1c-\x1f\x85\\u180e\\u200b\\u2060\\ufeff]")
JOINED = 50
KEPT_WORDS = 2 << 20  # distinct words a worker remembers before it starts afresh
TOGETHER = 1 << 20    # bytes of text encoded at once


def byte_characters() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    spare = iter(range(256, 512))
    return [chr(b) if b in shown else chr(next(spare)) for b in range(256)]


def tokenizer_from_ranks(lines: list[bytes], pattern: str = SPLIT) -> Tokenizer:
    """A tokenizers model that merges as the ranks say: always the pair whose union ranks lowest."""
    ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    chars = byte_characters()
    shown = {token: "".join(chars[b] for b in token) for token in ranks}
    merges = [(shown[token[:i]], shown[token[i:]]) for token in sorted(ranks, key=ranks.get)
              for i in range(1, len(token)) if token[:i] in ranks and token[i:] in ranks]
    tokenizer = Tokenizer(models.BPE(vocab={shown[t]: r for t, r in ranks.items()}, merges=merges, ignore_merges=True))
    tokenizer.pre_tokenizer = pre_tokenizers.Sequence([
        pre_tokenizers.Split(Regex(pattern), "isolated"),
        pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])
    return tokenizer


def model_text(path: str) -> str:
    """A tokenizer in the library's JSON form, from a .json or a .tiktoken rank file."""
    if path.endswith(".tiktoken"):
        with open(path, "rb") as file:
            return tokenizer_from_ranks(file.read().splitlines()).to_str()
    with open(path, encoding="utf-8") as file:
        return file.read()


def words_of(text: str) -> list[str]:
    """The text (without NUL) cut where no token can cross, each part with the space before it."""
    marked = CUT.sub("\0 ", text) if SPACE_RUN.search(text) else text.replace(" ", "\0 ")
    return marked.split("\0")


class Pieces:
    """The bytes of every token of a vocabulary, end to end."""

    def __init__(self, model: str):
        parsed = json.loads(model)
        values = {c: b for b, c in enumerate(byte_characters())}
        special = {t["content"]: t["id"] for t in parsed.get("added_tokens") or []}
        vocabulary = parsed["model"]["vocab"] | special
        pieces = [b""] * (max(vocabulary.values(), default=-1) + 1)
        for token, i in vocabulary.items():
            pieces[i] = token.encode() if token in special else bytes(values[c] for c in token)
        self.starts = np.concatenate([[0], np.cumsum([len(p) for p in pieces], dtype=np.int64)])
        self.data = np.frombuffer(b"".join(pieces), np.uint8)

    def decode(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The bytes of the ids end to end, and the byte offset after each id."""
        lengths = self.starts[ids.astype(np.int64) + 1] - self.starts[ids]
        ends = np.cumsum(lengths)
        total = int(ends[-1]) if len(ends) else 0
        return self.data[np.repeat(self.starts[ids] - (ends - lengths), lengths) + np.arange(total)], ends


class Codec:
    """Encodes batches of texts, remembering the words it has met."""

    def __init__(self, model: str):
        # A task has one core; a thread for each of the machine's would only take memory from other tasks.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(model)
        self.tokenizer.encode_special_tokens = True
        self.pieces = Pieces(model)
        self._forget()

    def _forget(self) -> None:
        """Empty the store: sorted 64-bit hashes of words, and for each where its ids lie."""
        self.known = np.zeros(0, np.int64)
        self.starts = np.zeros(0, np.int64)
        self.lengths = np.zeros(0, np.int32)
        self.ids = np.zeros(1 << 20, np.uint32)
        self.used = 0

    def _place(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where the ids of each distinct word lie in the store, and how many; new words are encoded and added."""
        if len(self.known) + len(words) > KEPT_WORDS:
            self._forget()
        hashes = np.fromiter(map(hash, words), np.int64, len(words))
        order = np.argsort(hashes)
        at = np.searchsorted(self.known, hashes[order])
        hit = np.zeros(len(words), bool)
        if len(self.known):
            hit = self.known[np.minimum(at, len(self.known) - 1)] == hashes[order]
        if not hit.all():
            missing = order[~hit]
            starts, lengths = self._encode_new(words[missing])
            self.known = np.insert(self.known, at[~hit], hashes[missing])
            self.starts = np.insert(self.starts, at[~hit], starts)
            self.lengths = np.insert(self.lengths, at[~hit], lengths)
            at = np.searchsorted(self.known, hashes[order])
        back = np.empty(len(words), np.int64)
        back[order] = at
        return self.starts[back], self.lengths[back]

    def _encode_new(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        # Words that begin with their space stay apart when joined, so a few dozen share one call.
        apart = np.fromiter((w[:1] == " " and not SPACE_RUN.match(w) for w in words), bool, len(words))
        order = np.concatenate([np.flatnonzero(apart), np.flatnonzero(~apart)])
        new, joinable = words[order].tolist(), int(apart.sum())
        runs = ["".join(new[i: min(i + JOINED, joinable)]) for i in range(0, joinable, JOINED)] + new[joinable:]
        encoded = [e.ids for e in self.tokenizer.encode_batch_fast(runs, add_special_tokens=False)]
        ids = np.fromiter(chain.from_iterable(encoded), np.uint32)
        word_ends = np.cumsum(np.fromiter((len(w.encode()) for w in new), np.int64, len(new)))
        token_ends = np.cumsum(self.pieces.starts[ids.astype(np.int64) + 1] - self.pieces.starts[ids])
        ends = np.searchsorted(token_ends, word_ends, "right")
        if self.used + len(ids) > len(self.ids):
            self.ids = np.concatenate([self.ids[:self.used], np.zeros(self.used // 2 + 2 * len(ids), np.uint32)])
        self.ids[self.used: self.used + len(ids)] = ids
        starts, lengths = np.empty(len(new), np.int64), np.empty(len(new), np.int32)
        starts[order] = self.used + np.concatenate([[0], ends[:-1]])
        lengths[order] = np.diff(ends, prepend=0)
        self.used += len(ids)
        return starts, lengths

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts end to end, and the offsets of the texts in them."""
        if any("\0" in text for text in texts):  # the cutting mark and the table of words need NUL for themselves
            encoded = [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
            return (np.fromiter(chain.from_iterable(encoded), np.uint32),
                    np.concatenate([[0], np.cumsum([len(ids) for ids in encoded], dtype=np.int64)]))
        words: list[str] = []
        counts = np.zeros(len(texts), np.int64)
        for i, text in enumerate(texts):
            if text:
                own = words_of(text)
                counts[i] = len(own)
                words += own
        if not words:
            return np.zeros(0, np.uint32), np.zeros(len(texts) + 1, np.int64)
        codes, distinct = pd.factorize(np.array(words, dtype=object))
        starts, lengths = (values[codes] for values in self._place(distinct))
        ends = np.cumsum(lengths, dtype=np.int64)
        ids = self.ids[np.repeat(starts - (ends - lengths), lengths) + np.arange(ends[-1])]
        return ids, np.concatenate([[0], ends])[np.concatenate([[0], np.cumsum(counts)])]


def character_offsets(text: bytes | np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The characters (start, end exclusive) that each token touches, from its end in bytes.

    Tokens that share a split character all report it.
    """
    data = np.frombuffer(text, np.uint8) if isinstance(text, bytes) else text
    begun = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    starts = np.concatenate([[0], ends[:-1]]).astype(np.int64) if len(ends) else ends
    inside = np.zeros(len(starts), np.int64)
    if len(data):
        inside = ((data[np.minimum(starts, len(data) - 1)] & 0xC0) == 0x80).astype(np.int64)
    return begun[starts] - inside, begun[ends]


@lru_cache(maxsize=1)
def codec(model: str) -> Codec:
    """One codec for each model in a worker process."""
    return Codec(model)


def encode_texts(docs: DataFrame, model_path: str, id_col: str = "doc_id", text_col: str = "text",
                 with_offsets: bool = False, with_decoded: bool = False) -> DataFrame:
    """doc_id and ids (unsigned 32-bit little-endian, packed) of every text, without special tokens.

    with_offsets adds char_starts and char_ends, the characters each token touches; with_decoded adds
    `decoded`, what decode_ids would return, without a second pass through Python. A null or empty
    text has no ids; repeated rows give repeated results; an empty table gives none.
    """
    spark = docs.sparkSession
    model = spark.sparkContext.broadcast(model_text(model_path))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = codec(model.value)
        for batch in bounded(batches, "text", TOGETHER):
            texts = texts_of(batch, "text")
            ids, at = own.encode(texts)
            columns = [batch.column("doc_id"), pa.array([ids[a:b].astype("<u4").tobytes() for a, b in zip(at, at[1:])], pa.binary())]
            names = ["doc_id", "ids"]
            if with_offsets:
                spans = [character_offsets(t.encode(), own.pieces.decode(ids[a:b])[1]) for t, a, b in zip(texts, at, at[1:])]
                columns += [pa.array([s[k] for s in spans], pa.list_(pa.int64())) for k in (0, 1)]
                names += ["char_starts", "char_ends"]
            if with_decoded:
                data, ends = own.pieces.decode(ids)
                ends = np.concatenate([[0], ends])[at]
                columns.append(pa.array([data[a:b].tobytes() for a, b in zip(ends, ends[1:])], pa.binary()))
                names.append("decoded")
            yield pa.RecordBatch.from_arrays(columns, names)

    extra = ", char_starts array<long>, char_ends array<long>" if with_offsets else ""
    extra += ", decoded binary" if with_decoded else ""
    return documents_of(docs, id_col, text_col).mapInArrow(run, f"doc_id long, ids binary{extra}")


def decode_ids(encoded: DataFrame, model_path: str) -> DataFrame:
    """Every column of `encoded` and `decoded`, the exact bytes that its packed `ids` stand for."""
    pieces = encoded.sparkSession.sparkContext.broadcast(Pieces(model_text(model_path)))
    schema = StructType([f for f in encoded.schema if f.name != "decoded"]).add("decoded", BinaryType())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches, "ids"):
            packed = [p or b"" for p in batch.column("ids").to_pylist()]
            data, ends = pieces.value.decode(np.frombuffer(b"".join(packed), "<u4"))
            at = np.concatenate([[0], ends])[np.concatenate([[0], np.cumsum([len(p) // 4 for p in packed])]).astype(np.int64)]
            kept = [n for n in batch.schema.names if n != "decoded"]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(n) for n in kept), pa.array([data[a:b].tobytes() for a, b in zip(at, at[1:])], pa.binary())],
                [*kept, "decoded"])

    return encoded.mapInArrow(run, schema)
