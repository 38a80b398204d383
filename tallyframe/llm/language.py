"""Language identification for texts that may mix languages.

Words are runs of letters. The script of a word narrows the languages it may belong to, character
n-grams score it under each of them, and a Viterbi pass over the words of a text, with a penalty
for every switch, labels spans of one language. Languages are learned from labelled texts by
counting n-grams in every task and adding the counts up.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyframe.llm.text import bounded, documents_of, texts_of

BINS = 1 << 16
BLOCKS = 16
ORDERS = 4
UNDETERMINED = "und"

SWITCH_PENALTY = 12.0
WRONG_SCRIPT = -50.0
MIN_SCRIPT_SHARE = 0.001

PORTION = 1 << 20    # characters scored at once
TOGETHER = 12 << 20  # bytes of text that one Viterbi pass takes

# First code points of the stretches that belong to one script, and the script from there on.
SCRIPTS = [
    (0x0000, "latin"), (0x0370, "greek"), (0x0400, "cyrillic"), (0x0530, "armenian"), (0x0590, "hebrew"),
    (0x0600, "arabic"), (0x0780, "other"), (0x0900, "devanagari"), (0x0980, "bengali"), (0x0A00, "other"),
    (0x0B80, "tamil"), (0x0C00, "other"), (0x0E00, "thai"), (0x0E80, "other"), (0x10A0, "georgian"),
    (0x1100, "hangul"), (0x1200, "ethiopic"), (0x13A0, "other"), (0x1E00, "latin"), (0x1F00, "greek"),
    (0x2000, "other"), (0x3040, "kana"), (0x3100, "other"), (0x3400, "han"), (0xA000, "other"),
    (0xAC00, "hangul"), (0xD7B0, "other"), (0xF900, "han"), (0xFB00, "latin"), (0xFB07, "other"),
    (0xFF21, "latin"), (0xFF66, "kana"), (0xFFA0, "other"), (0x20000, "han"), (0x32000, "other"),
]
SCRIPT_NAMES = sorted({name for _, name in SCRIPTS})


@lru_cache(maxsize=1)
def letter_table() -> np.ndarray:
    """The lower-case code point of every letter, and 0 for anything else."""
    table = np.zeros(0x110000, np.uint32)
    for code in range(0x110000):
        char = chr(code)
        if char.isalpha():
            low = char.lower()
            table[code] = ord(low) if len(low) == 1 else code
    return table


@dataclass(frozen=True)
class LanguageModel:
    """Log-probabilities of n-gram bins and, for each script, which languages use it."""

    languages: tuple[str, ...]
    table: np.ndarray    # [bins, languages], float32
    allowed: np.ndarray  # [scripts, languages], bool


@dataclass
class Words:
    """The words of some texts: n-gram bins of each, and where they lie."""

    bins: np.ndarray       # of every n-gram, word after word
    first: np.ndarray      # first n-gram of each word
    starts: np.ndarray     # in code points from the start of the text
    lengths: np.ndarray
    scripts: np.ndarray
    per_text: np.ndarray   # words of each text


def words_in(texts: list[str]) -> Words:
    """Split texts into words and hash their n-grams of one to ORDERS characters, edges included."""
    letters = letter_table()[np.frombuffer("\n".join([*texts, ""]).encode("utf-32-le", "surrogatepass"), np.uint32)]
    is_letter = letters > 0
    edges = np.flatnonzero(np.diff(np.concatenate([[False], is_letter]).astype(np.int8)))
    starts, ends = edges[::2], edges[1::2]
    text_starts = np.cumsum([0, *(len(t) + 1 for t in texts)])
    owner = np.searchsorted(text_starts, starts, "right") - 1
    # Each word contributes its letters and the place after its last one.
    taken = is_letter.copy()
    taken[ends] = True
    at = np.flatnonzero(taken)
    value, inside = letters[at].astype(np.uint64), np.ones(len(at), bool)
    hashes = []
    with np.errstate(over="ignore"):
        for order in range(1, ORDERS + 1):
            hashes.append(((value + np.uint64(order)) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(48))
            back = np.maximum(at - order, 0)
            value = value * np.uint64(0x100000001B3) + np.where(inside & (at >= order), letters[back], 0).astype(np.uint64)
            inside &= is_letter[back]
    first = np.searchsorted(at, starts) * ORDERS
    bounds = np.array([code for code, _ in SCRIPTS])
    names = np.array([SCRIPT_NAMES.index(name) for _, name in SCRIPTS])
    return Words(np.stack(hashes, 1).astype(np.int32).ravel(), first, starts - text_starts[owner], ends - starts,
                 names[np.searchsorted(bounds, letters[starts], "right") - 1], np.bincount(owner, minlength=len(texts)))


def train_languages(docs: DataFrame, text_col: str = "text", lang_col: str = "lang") -> LanguageModel:
    """Learn from every text with a language; null languages and texts are ignored.

    What reaches the driver is one row of counts for each language and block of bins.
    """
    rows = docs.select(F.col(text_col).cast("string").alias("text"), F.col(lang_col).cast("string").alias("lang")).dropna()
    size = BINS // BLOCKS
    schema = "lang string, block int, counts binary"

    def emit(sums: dict[tuple[str, int], np.ndarray]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array([k[0] for k in sums], pa.string()), pa.array([k[1] for k in sums], pa.int32()),
             pa.array([v.astype("<i8").tobytes() for v in sums.values()], pa.binary())], ["lang", "block", "counts"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = defaultdict(lambda: np.zeros(BINS + len(SCRIPT_NAMES), np.int64))
        for batch in bounded(batches, "text", PORTION):
            langs = np.array(batch.column("lang").to_pylist(), dtype=object)
            texts = np.array(texts_of(batch, "text"), dtype=object)
            for lang in set(langs):
                words = words_in(texts[langs == lang].tolist())
                sums[lang][:BINS] += np.bincount(words.bins, minlength=BINS)
                sums[lang][BINS:] += np.bincount(words.scripts, words.lengths, len(SCRIPT_NAMES)).astype(np.int64)
        blocks = {(lang, b): v[b * size: (b + 1) * size if b < BLOCKS else None] for lang, v in sums.items() for b in range(BLOCKS + 1)}
        if blocks:
            yield emit(blocks)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[tuple[str, int], np.ndarray] = {}
        for batch in batches:
            for lang, block, counts in zip(*(batch.column(c).to_pylist() for c in ("lang", "block", "counts"))):
                counts = np.frombuffer(counts, "<i8")
                sums[lang, block] = sums[lang, block] + counts if (lang, block) in sums else counts
        if sums:
            yield emit(sums)

    found = rows.mapInArrow(count, schema).repartition("lang", "block").mapInArrow(add, schema).collect()
    languages = tuple(sorted({r.lang for r in found}))
    counts = np.zeros((BINS, len(languages)))
    scripts = np.zeros((len(SCRIPT_NAMES), len(languages)))
    for r in found:
        values, column = np.frombuffer(r.counts, "<i8"), languages.index(r.lang)
        if r.block < BLOCKS:
            counts[r.block * size: (r.block + 1) * size, column] = values
        else:
            scripts[:, column] = values
    table = np.log((counts + 0.5) / (counts.sum(0) + 0.5 * BINS)).astype(np.float32)
    return LanguageModel(languages, table, scripts >= MIN_SCRIPT_SHARE * np.maximum(scripts.sum(0), 1))


def word_scores(words: Words, model: LanguageModel) -> np.ndarray:
    """[words, languages]: log-likelihoods, with languages ruled out that do not use the word's script."""
    if not len(words.first):
        return np.zeros((0, len(model.languages)), np.float32)
    scores = np.stack([np.add.reduceat(model.table[:, k][words.bins], words.first) for k in range(len(model.languages))], 1)
    scores /= ORDERS  # overlapping n-grams repeat the same evidence
    allowed = model.allowed[words.scripts]
    scores[~allowed & allowed.any(1)[:, None]] += WRONG_SCRIPT
    return scores


def viterbi(scores: np.ndarray, per_text: np.ndarray, penalty: float = SWITCH_PENALTY) -> np.ndarray:
    """The best language of every word when each switch within a text costs `penalty`.

    All texts advance together, one word a step, longest first, so that a step is a few array operations.
    """
    path = np.zeros(len(scores), np.int16)
    if not len(scores):
        return path
    order = np.argsort(-per_text, kind="stable")
    lengths = per_text[order]
    starts = (np.cumsum(per_text) - per_text)[order]
    active = np.searchsorted(-lengths, -np.arange(lengths[0]), "left")  # texts with more than so many words
    came = np.zeros(scores.shape, np.int16)
    own = np.arange(scores.shape[1], dtype=np.int16)
    best = scores[starts[:active[0]]].copy()
    for step in range(1, len(active)):
        best = best[:active[step]]
        top = best.argmax(1)
        switched = best[np.arange(len(best)), top] - penalty
        stay = best >= switched[:, None]
        at = starts[:active[step]] + step
        came[at] = np.where(stay, own, top[:, None])
        best = np.where(stay, best, switched[:, None]) + scores[at]
        final = active[step + 1] if step + 1 < len(active) else 0
        path[at[final:]] = best[final:].argmax(1)
    single = slice(active[1] if len(active) > 1 else 0, active[0])
    path[starts[single]] = scores[starts[single]].argmax(1)
    for step in range(len(active) - 1, 0, -1):
        at = starts[:active[step]] + step
        path[at - 1] = came[at, path[at]]
    return path


@dataclass
class Labelled:
    """The labelled words of some texts, and what they say about each text."""

    per_text: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    path: np.ndarray
    language: np.ndarray  # names
    score: np.ndarray


def identify(texts: list[str], model: LanguageModel, penalty: float = SWITCH_PENALTY) -> Labelled:
    """Label every word of the texts; scoring goes in small portions, the Viterbi pass takes all texts at once."""
    sizes = np.cumsum([len(t) for t in texts])
    portion = np.searchsorted(sizes, np.arange(0, sizes[-1] + PORTION, PORTION)) if texts else []
    cuts = sorted({0, *map(int, portion), len(texts)})
    parts, scores = [], []
    for lo, hi in zip(cuts, cuts[1:]):
        words = words_in(texts[lo:hi] if model.languages else [""] * (hi - lo))
        scores.append(word_scores(words, model))
        words.bins = words.first = None
        parts.append(words)
    gather = lambda field: np.concatenate([getattr(p, field) for p in parts])
    per_text, lengths, starts = gather("per_text"), gather("lengths"), gather("starts")
    path = viterbi(np.concatenate(scores), per_text, penalty)
    names = np.array([*model.languages, UNDETERMINED], dtype=object)
    owner = np.repeat(np.arange(len(per_text)), per_text)
    letters = np.bincount(owner * len(names) + path, lengths, len(per_text) * len(names)).reshape(-1, len(names))
    total = letters.sum(1)
    score = letters.max(1) / np.maximum(total, 1)
    letters[total == 0, -1] = 1
    return Labelled(per_text, starts, lengths, path, names[letters.argmax(1)], score)


def label_languages(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text",
                    penalty: float = SWITCH_PENALTY) -> DataFrame:
    """doc_id, lang_pred, score and spans of every text.

    lang_pred is the language with most letters, score its share of them, spans the stretches of one
    language (start and end in code points). Null texts and texts without a letter get `und`, score 0
    and no spans, as does everything under a model without languages. Repeated rows are all kept.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    span = pa.struct([("lang", pa.string()), ("start", pa.int64()), ("end", pa.int64())])

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array(shared.value.languages, dtype=object)
        for batch in bounded(batches, "text", TOGETHER):
            found = identify(texts_of(batch, "text"), shared.value, penalty)
            owner = np.repeat(np.arange(batch.num_rows), found.per_text)
            change = np.flatnonzero(np.diff(owner * (len(names) + 1) + found.path, prepend=-1))
            last = np.append(change[1:], len(found.path))[:len(change)] - 1
            spans = pa.ListArray.from_arrays(
                pa.array(np.searchsorted(owner[change], np.arange(batch.num_rows + 1)), pa.int32()),
                pa.StructArray.from_arrays(
                    [pa.array(names[found.path[change]], pa.string()), pa.array(found.starts[change], pa.int64()),
                     pa.array(found.starts[last] + found.lengths[last], pa.int64())], fields=list(span)))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(found.language, pa.string()), pa.array(found.score, pa.float64()), spans],
                ["doc_id", "lang_pred", "score", "spans"])

    return documents_of(docs, id_col, text_col).mapInArrow(
        label, "doc_id long, lang_pred string, score double, spans array<struct<lang:string,start:long,end:long>>")


def keep_identified(docs: DataFrame, model: LanguageModel, min_score: float = 0.5, text_col: str = "text",
                    penalty: float = SWITCH_PENALTY) -> DataFrame:
    """The rows whose text is mostly in one known language, with all their columns.

    Null texts and texts without a letter are dropped.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches, text_col, TOGETHER):
            found = identify(texts_of(batch, text_col), shared.value, penalty)
            yield batch.filter(pa.array((found.language != UNDETERMINED) & (found.score >= min_score), pa.bool_()))

    return docs.mapInArrow(keep, docs.schema)
