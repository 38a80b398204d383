import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from tallyframe.llm import quality
from tests.llm.conftest import phrases


def by_definition(text):
    text = text or ""
    words = re.findall("[^\x20\x09-\x0d]+", text)
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    often = Counter(windows)
    covered = {j for i, w in enumerate(windows) if often[w] > 1 for j in (i, i + 1, i + 2)}
    lines = [line for line in text.split("\n") if re.search("[^\x20\x09-\x0d]", line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered))


def test_statistics_match_their_definition(odd_docs, no_docs):
    texts = {r.doc_id: r.text for r in odd_docs.collect()}
    rows = quality.text_statistics(odd_docs).collect()
    assert len(rows) == odd_docs.count()
    for r in rows:
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == by_definition(texts[r.doc_id])
    assert quality.text_statistics(no_docs).count() == 0


def test_rules_learned_from_labels_hold_on_other_rows(spark):
    clean = phrases(1, 300, 60)
    noisy = [" ".join(w + "###" for w in t.split()) if i // 2 % 2 else t.upper() for i, t in enumerate(phrases(2, 300, 60))]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(clean + noisy)], "doc_id long, text string")
    statistics = quality.text_statistics(docs)
    labels = spark.createDataFrame([(i, None if i % 50 == 0 else int(i < 300)) for i in range(0, 600, 2)], "doc_id long, quality int")
    rules = quality.fit_rules(statistics, labels)
    assert rules
    found = statistics.select("doc_id", quality.failed_rule(rules).alias("rule")).where(F.col("doc_id") % 2 == 1).collect()
    assert np.mean([(r.rule is None) == (r.doc_id < 300) for r in found]) > 0.97
    assert quality.fit_rules(statistics, labels.limit(0)) == []
    assert statistics.where(quality.failed_rule([]).isNull()).count() == 600
