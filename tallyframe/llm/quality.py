"""Quality rules: text statistics and a decision list learned from labelled documents.

The list is learned by sequential covering. Each rule is a conjunction of thresholds that marks
poor text: it grows on two thirds of the remaining labelled rows by information gain, is pruned
on the other third, and the rows it covers are set aside before the next one. The ordered rules
become one conditional Spark expression.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyframe.llm.text import CONTINUATION, WHITESPACE, bounded, documents_of, encoded_texts

SYMBOLS = b"#*$%&|<>"
CAPITALS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_capitals")

# What the rules test, as Spark expressions over the counts.
MEASURES = {
    "word_length": "word_chars / greatest(n_words, 1)",
    "symbols_per_word": "n_symbols / greatest(n_words, 1)",
    "repeated_words": "n_repeat_words / greatest(n_words, 1)",
    "repeated_lines": "n_dup_lines / greatest(n_lines, 1)",
    "capitals": "n_capitals / greatest(word_chars, 1)",
    "words_per_line": "n_words / greatest(n_lines, 1)",
    "words": "cast(n_words as double)",
}


def repeated_words(words: list[bytes], counts: np.ndarray) -> np.ndarray:
    """For each text, its words inside three-word windows that occur twice or more in it."""
    owner = np.repeat(np.arange(len(counts)), counts)
    if len(words) < 3:
        return np.zeros(len(counts), np.int64)
    codes = pd.factorize(np.array(words, dtype=object))[0].astype(np.int64)
    size = int(codes.max()) + 1
    pairs = pd.factorize(codes[:-2] * size + codes[1:-1])[0].astype(np.int64)
    windows = pd.factorize(pairs * size + codes[2:])[0].astype(np.int64)
    whole = owner[:-2] == owner[2:]
    twice = np.zeros(len(windows), bool)
    twice[whole] = pd.Series(windows[whole] * len(counts) + owner[:-2][whole]).duplicated(keep=False)
    covered = np.zeros(len(words), bool)
    for shift in range(3):
        covered[shift: len(words) - 2 + shift] |= twice
    return np.bincount(owner[covered], minlength=len(counts))


def repeated_lines(text: bytes) -> tuple[int, int]:
    """Lines with a word that equal an earlier line, and all lines with a word."""
    lines = [line for line in text.split(b"\n") if line and not line.isspace()]
    return len(lines) - len(set(lines)), len(lines)


def text_statistics(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The counts of each text; words are runs of anything but ASCII white space.

    One row for each input row, repeated ones included; null and empty texts count zero throughout.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches, "text"):
            texts = encoded_texts(batch, "text")
            words, n_words = [], np.zeros(len(texts), np.int64)
            for i, text in enumerate(texts):
                own = text.split()
                n_words[i] = len(own)
                words += own
            lines = np.array([repeated_lines(t) for t in texts], np.int64).reshape(-1, 2)
            left = lambda drop: np.array([len(t.translate(None, drop)) for t in texts], np.int64)
            lengths = left(b"")
            columns = [n_words, left(WHITESPACE + CONTINUATION), lengths - left(SYMBOLS), lines[:, 0],
                       repeated_words(words, n_words), lines[:, 1], lengths - left(CAPITALS)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *(pa.array(c, pa.int64()) for c in columns)],
                                             ["doc_id", *COUNTS])

    return documents_of(docs, id_col, text_col).mapInArrow(
        count, "doc_id long, " + ", ".join(f"{c} long" for c in COUNTS))


@dataclass(frozen=True)
class Rule:
    """A conjunction of (measure, at least?, threshold) that marks poor text."""

    conditions: tuple[tuple[str, bool, float], ...]

    def expression(self) -> Column:
        """Whether the rule marks a row, over the counts."""
        tests = [F.expr(MEASURES[m]) >= t if above else F.expr(MEASURES[m]) <= t for m, above, t in self.conditions]
        out = tests[0]
        for test in tests[1:]:
            out = out & test
        return out

    def covers(self, values: dict[str, np.ndarray], upto: int | None = None) -> np.ndarray:
        """The rows that meet the first `upto` conditions (all by default)."""
        out = np.ones(len(next(iter(values.values()))), bool)
        for measure, above, threshold in self.conditions[:upto]:
            out &= values[measure] >= threshold if above else values[measure] <= threshold
        return out


def _grow(values: dict[str, np.ndarray], poor: np.ndarray, steps: int, longest: int) -> Rule:
    conditions: list[tuple[str, bool, float]] = []
    inside = np.ones(len(poor), bool)
    while len(conditions) < longest and (~poor[inside]).any() and poor[inside].any():
        p, n = int(poor[inside].sum()), int((~poor[inside]).sum())
        best, gained = None, 1e-9
        for measure, column in values.items():
            for threshold in np.unique(np.quantile(column[inside], np.linspace(0, 1, steps), method="nearest")):
                for above in (True, False):
                    hit = inside & (column >= threshold if above else column <= threshold)
                    p1 = int((hit & poor).sum())
                    if p1 and p1 + (n1 := int((hit & ~poor).sum())) < p + n:
                        gain = p1 * (np.log2(p1 / (p1 + n1)) - np.log2(p / (p + n)))
                        if gain > gained:
                            best, gained = (measure, above, float(threshold)), gain
        if best is None:
            break
        conditions.append(best)
        inside &= Rule((best,)).covers(values)
    return Rule(tuple(conditions))


def _prune(rule: Rule, values: dict[str, np.ndarray], poor: np.ndarray) -> tuple[Rule, float]:
    """The beginning of the rule that does best on rows it has not seen, and its precision there."""
    best, worth, precision = rule, -2.0, 0.0
    for k in range(1, len(rule.conditions) + 1):
        hit = rule.covers(values, k)
        p, n = int((hit & poor).sum()), int((hit & ~poor).sum())
        if p + n and (p - n) / (p + n) >= worth:
            best, worth, precision = Rule(rule.conditions[:k]), (p - n) / (p + n), p / (p + n)
    return best, precision


def learn_rules(values: dict[str, np.ndarray], poor: np.ndarray, min_precision: float = 0.9,
                steps: int = 33, longest: int = 4, seed: int = 7) -> list[Rule]:
    """Rules in the order found, until one fails to reach `min_precision` on the rows kept for pruning."""
    rules: list[Rule] = []
    turn = np.random.default_rng(seed)
    while poor.sum() >= 3:
        held = turn.random(len(poor)) < 1 / 3
        part = lambda mask: ({k: v[mask] for k, v in values.items()}, poor[mask])
        grown = _grow(*part(~held), steps, longest)
        if not grown.conditions:
            break
        rule, precision = _prune(grown, *part(held))
        covered = rule.covers(values)
        if precision < min_precision or not (covered & poor).any():
            break
        rules.append(rule)
        values, poor = {k: v[~covered] for k, v in values.items()}, poor[~covered]
    return rules


def fit_rules(statistics: DataFrame, labels: DataFrame, label_col: str = "quality",
              max_rows: int = 50_000, **options) -> list[Rule]:
    """Learn the list from labelled documents (label 0 is poor, null is ignored).

    At most `max_rows` labelled rows are used, chosen by a hash of their id, so the rows that reach
    the driver stay bounded. Without labelled rows there are no rules.
    """
    known = labels.select(F.col("doc_id").cast("long").alias("doc_id"), F.col(label_col).alias("label")).dropna()
    rows = (statistics.join(known, "doc_id").orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(max_rows)
            .select("label", *(F.expr(e).alias(m) for m, e in MEASURES.items())).toPandas())
    if rows.empty:
        return []
    return learn_rules({m: rows[m].to_numpy(np.float64) for m in MEASURES}, rows["label"].to_numpy() == 0, **options)


def failed_rule(rules: list[Rule]) -> Column:
    """The number of the first rule that marks a row, from 1; null if none does."""
    out = F.lit(None).cast("int")
    for i in range(len(rules), 0, -1):
        out = F.when(rules[i - 1].expression(), F.lit(i)).otherwise(out)
    return out
