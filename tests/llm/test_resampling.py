import hashlib
import math
import random
import re
from collections import Counter
from zlib import crc32

from tallyframe.llm import resampling
from tests.llm.conftest import ODD_TEXTS, phrases


def features(text, most):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return len(words), [" ".join(words[i:i + n]).encode() for n in range(1, most + 1) for i in range(len(words) - n + 1)]


def test_runs_have_the_crc_of_their_bytes(monkeypatch):
    monkeypatch.setattr(resampling, "PIECE", 7)  # texts are scanned in several pieces
    for text in [*ODD_TEXTS, "x" * 5000 + " A-b c", *phrases(3, 5, 40)]:
        n_words, wanted = features(text, 3)
        found = resampling.run_crcs((text or "").encode(), 3)
        assert found[0] == n_words and Counter(found[1].tolist()) == Counter(map(crc32, wanted))


def by_definition(docs, target, percent, most, buckets=10_000):
    count = lambda texts: Counter(crc32(f) % buckets for t in texts for f in features(t, most)[1])
    s, t = count([d[1] for d in docs]), count(target)
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * (s.total() + buckets) / ((s[b] + 1) * (t.total() + buckets))))
    rows = []
    for doc_id, text in docs:
        n_words, found = features(text, most)
        weight = sum(gain(crc32(f) % buckets) for f in found) // max(len(found), 1)
        h = int(hashlib.sha256(f"2024:{doc_id}".encode()).hexdigest()[:8], 16)
        rows.append([doc_id, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), None, n_words])
    able = sorted((r for r in rows if r[5] >= 20), key=lambda r: (-r[3], r[0]))
    for rank, row in enumerate(able[:percent * len(able) // 100], 1):
        row[4] = rank
    return sorted((tuple(r[:5]) for r in rows), key=repr)


def test_draw_equals_its_definition(spark, no_docs):
    turn = random.Random(2)
    docs = [(i * 3, t) for i, t in enumerate(phrases(1, 150, 30) + phrases(2, 80, 25, vocabulary=60) + ODD_TEXTS)]
    turn.shuffle(docs)
    target = [*phrases(2, 9, 12, vocabulary=60), None, ""]
    table = spark.createDataFrame([(i, t, "x") for i, t in docs], "doc_id long, text string, score string").repartition(4)
    aim = spark.createDataFrame([(t,) for t in target], "text string")
    for percent, most in ((10, 1), (40, 2)):
        found = resampling.resample(table, aim, percent=percent, most_words=most).collect()
        assert sorted(map(tuple, found), key=repr) == by_definition(docs, target, percent, most)
    assert resampling.resample(no_docs, aim).count() == 0
    assert resampling.resample(table, no_docs).where("rank is not null").count() == 23
