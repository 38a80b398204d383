import random

import numpy as np

from tallyframe.llm import repeats


def by_definition(rows):
    """Mark every byte of every 50-byte string that also starts in a document with a smaller id."""
    out = {}
    for key, (doc_id, text) in enumerate(rows):
        data = (text or "").encode()
        before = {o[i:i + 50] for d, t in rows if d < doc_id for o in [(t or "").encode()] for i in range(len(o) - 49)}
        gone = set()
        for i in range(len(data) - 49):
            if data[i:i + 50] in before:
                gone.update(range(i, i + 50))
        runs = sum(1 for i in gone if i - 1 not in gone)
        out[key] = (doc_id, len(data), bytes(b for i, b in enumerate(data) if i not in gone), runs)
    return sorted(out.values())


def test_removal_matches_its_definition(spark, odd_docs, no_docs):
    turn = random.Random(9)
    passages = ["".join(turn.choice("abé \n") for _ in range(turn.choice((45, 49, 50, 51, 70, 200)))) for _ in range(12)]
    rows = [(turn.randrange(200), "".join(turn.choice([*passages, "".join(turn.choice("xyz ") for _ in range(turn.randrange(60)))])
                                          for _ in range(turn.randrange(6)))) for _ in range(120)]
    rows += [(500, "a" * 300), (501, "a" * 49), (502, "b" + "a" * 50), (503, None), (504, ""), rows[0]]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    found = sorted((r.doc_id, r.n_bytes, bytes(r.kept), len(r.removed)) for r in repeats.remove_repeats(docs, chunk_bytes=500).collect())
    assert found == by_definition(rows)
    assert repeats.remove_repeats(odd_docs).count() == odd_docs.count()
    assert repeats.remove_repeats(no_docs).count() == 0


def test_cover_holds_every_difference():
    assert {(a - b) % repeats.PERIOD for a in repeats.COVER for b in repeats.COVER} == set(range(repeats.PERIOD))


def test_later_strings_are_told_from_others_with_nearly_the_same_hash():
    first = np.array([8, 9, 8, 1 << 40, 8, 9], np.uint64)  # 8 and 9 differ only in bits that the fast sort leaves out
    second = np.array([1, 1, 1, 1, 2, 1], np.uint64)
    assert repeats.after_first(first, second, np.array([0, 0, 1, 1, 2, 2])).tolist() == [False, False, True, False, False, True]
    assert repeats.after_first(first[:0], second[:0], np.zeros(0, int)).tolist() == []
    assert repeats.distinct(np.array([3, 1, 3], np.uint32)).tolist() == [1, 3]
    assert repeats.covered(np.array([1, 2, 6]), np.array([3, 4, 8]), 7).tolist() == [False, True, True, True, False, False, True]
