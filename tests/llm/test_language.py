import itertools
import random

import numpy as np

from tallyframe.llm import language

# Made-up vocabularies that stand in for languages.
ENDINGS = {"aa": ["ation", "ing", "the"], "bb": ["keit", "ung", "sch"], "cc": ["ский", "ого", "ть"]}


def sentence(lang, words, turn):
    return " ".join("".join(turn.choice(ENDINGS[lang]) for _ in range(2)) for _ in range(words))


def test_viterbi_finds_the_best_path():
    turn = np.random.default_rng(5)
    per_text = np.array([0, 1, 6, 3, 0, 5])
    scores = turn.normal(size=(per_text.sum(), 3)).astype(np.float32)
    path = language.viterbi(scores, per_text, penalty=0.7)
    worth = lambda own, p: own[np.arange(len(p)), list(p)].sum() - 0.7 * sum(a != b for a, b in zip(p, p[1:]))
    for start, n in zip(np.cumsum(per_text) - per_text, per_text):
        own = scores[start:start + n]
        best = max(worth(own, p) for p in itertools.product(range(3), repeat=n))
        assert np.isclose(worth(own, path[start:start + n]), best, atol=1e-5)


def test_many_languages_keep_their_numbers():
    scores = np.full((6, 200), -9, np.float32)
    wanted = [199, 199, 130, 130, 7, 128]
    scores[np.arange(6), wanted] = 0
    assert language.viterbi(scores, np.array([5, 1]), penalty=0.7).tolist() == wanted


def test_mixed_texts_get_spans(spark, odd_docs, no_docs):
    turn = random.Random(3)
    rows = [(i, sentence(lang, 30, turn), lang) for i, lang in enumerate(list(ENDINGS) * 20)] + [(99, None, "aa"), (98, "x", None)]
    model = language.train_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    assert model.languages == ("aa", "bb", "cc")
    first, second = sentence("aa", 20, turn), sentence("bb", 12, turn)
    mixed = spark.createDataFrame([(1, f"{first} {second}"), (2, sentence("cc", 9, turn)), (3, "12 34!"), (4, None)], "doc_id long, text string")
    found = {r.doc_id: r for r in language.label_languages(mixed, model).collect()}
    assert [tuple(s) for s in found[1].spans] == [("aa", 0, len(first)), ("bb", len(first) + 1, len(first) + 1 + len(second))]
    assert found[1].lang_pred == "aa" and 0.5 < found[1].score < 1
    assert found[2].lang_pred == "cc" and found[2].score == 1
    assert all(found[i].lang_pred == "und" and found[i].score == 0 and not found[i].spans for i in (3, 4))
    assert [r.doc_id for r in language.keep_identified(mixed, model).orderBy("doc_id").collect()] == [1, 2]
    assert language.label_languages(odd_docs, model).count() == odd_docs.count()
    assert language.label_languages(no_docs, model).count() == 0
    untrained = language.train_languages(spark.createDataFrame([], "text string, lang string"))
    assert {r.lang_pred for r in language.label_languages(mixed, untrained).collect()} == {"und"}
