import itertools
import random

import numpy as np

from tallyframe.llm import decontamination
from tests.llm.conftest import phrases


def test_common_words_is_the_longest_common_subsequence():
    turn = random.Random(2)
    for _ in range(50):
        a = np.array([turn.randrange(4) for _ in range(turn.randint(1, 7))])
        b = np.array([turn.randrange(4) for _ in range(turn.randint(0, 9))], int)
        best = max(k for k in range(len(a) + 1) for own in itertools.combinations(a.tolist(), k)
                   if all(any(x == y for y in it) for it in [iter(b.tolist())] for x in own))
        assert decontamination.common_words(a, b) == best


def test_whole_and_reworded_items_are_found_and_others_left(spark, odd_docs, no_docs):
    texts = phrases(7, 240, 120)
    items = phrases(8, 40, 36)
    turn = random.Random(1)
    leaked = {}
    for i in range(0, 80, 2):
        words = items[i // 2].split()
        if i % 4:  # reworded: every sixth word is another one, in capitals
            words = [turn.choice(texts[200].split()) if k % 6 == 3 else w.upper() for k, w in enumerate(words)]
        at = turn.randrange(100)
        own = texts[i].split()
        texts[i] = " ".join(own[:at] + words + own[at:])
        leaked[i] = i // 2
    docs = spark.createDataFrame([*enumerate(texts), (999, None), (998, "")], "doc_id long, text string").repartition(4)
    benchmark = spark.createDataFrame([*enumerate(items), (77, None), (78, "too short to match")], "item_id long, text string").repartition(3)
    index = decontamination.index_benchmark(benchmark, docs)
    assert {(r.doc_id, r.item_id) for r in decontamination.find_leaks(docs, index).collect()} == set(leaked.items())
    kept = {r.doc_id for r in decontamination.drop_leaks(docs, index).collect()}
    assert kept == {*range(240), 999, 998} - set(leaked)
    assert decontamination.drop_leaks(odd_docs, index).count() == odd_docs.count()
    nothing = decontamination.index_benchmark(benchmark.limit(0), no_docs)
    assert decontamination.find_leaks(docs, nothing).count() == 0


def test_copies_are_found_however_many_items_there_are(spark):
    items = phrases(41, 3000, 32, vocabulary=6000)
    texts = [" ".join([a, item, b]) for a, item, b in zip(phrases(42, 150, 43), items[::20], phrases(43, 150, 40))]
    docs = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string").repartition(4)
    benchmark = spark.createDataFrame([*enumerate(items)], "item_id long, text string")
    index = decontamination.index_benchmark(benchmark, docs)
    assert {(r.doc_id, r.item_id) for r in decontamination.find_leaks(docs, index).collect()} == {(i, 20 * i) for i in range(150)}


def test_short_items_are_found_word_for_word(spark):
    items = ["Who wrote it?", "who wrote", "wrote it", "where is the old mill", "Where is the old mill", "a", "one two three four five six seven"]
    texts = ["So: who WROTE it, and who wrote it?", "who wrote", "it", "Where is the -- old mill?", "where is the mill", "a a a a", None, "",
             "one two three four five six", "seven; one two three four five six seven"]
    docs = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string").repartition(2)
    benchmark = spark.createDataFrame([*enumerate(items)], "item_id long, text string")
    index = decontamination.index_benchmark(benchmark, docs)
    found = decontamination.find_leaks(docs, index).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == [(0, 0), (0, 1), (0, 2), (1, 1), (3, 3), (3, 4), (5, 5), (9, 6)]
    assert {(r.start_byte, r.end_byte) for r in found if r.item_id == 0} == {(4, 16)}
    assert {r.doc_id for r in decontamination.drop_leaks(docs, index).collect()} == {*range(10)} - {3, 9}
