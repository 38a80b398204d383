import random

from tallyframe.llm.ngram_join import similar_documents
from tests.llm.conftest import phrases
from tests.llm.test_simhash import groups


def by_definition(text):
    words = (text or "").encode().lower().split()
    return {tuple(words[i:i + 4]) for i in range(max(1, len(words) - 3))} if words else set()


def expected(rows):
    sets = {r[0]: by_definition(r[1]) for r in rows}
    near = lambda a, b: bool(sets[a]) and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])
    root = groups(sorted(sets), near)
    return {i: (len(sets[i]), root[i]) for i in sets}


def test_components_equal_a_comparison_of_all_pairs(spark):
    turn = random.Random(8)
    rows, common = [], phrases(5, 3, 24)
    for text in phrases(1, 14, 120) + phrases(2, 10, 9):
        for _ in range(turn.choice((1, 2, 9))):
            words = text.split()
            for _ in range(turn.randint(0, 3)):
                words[turn.randrange(len(words))] = f"w{turn.randrange(10**6)}"
            rows.append((len(rows) * 7, " ".join(words[turn.randint(0, 3):])))
    # A line that many documents hold, around few words of their own.
    rows += [(10_000 + i, f"{common[i % 3]} own{i % 11} {common[(i + 1) % 3] if i % 2 else ''}") for i in range(60)]
    found = similar_documents(spark.createDataFrame(rows, "doc_id long, text string").repartition(5)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == expected(rows)
    assert len({r.component_id for r in found}) < len(found) - 20


def test_odd_documents(spark, odd_docs, no_docs):
    rows = similar_documents(odd_docs).collect()
    want = expected([(r.doc_id, r.text) for r in odd_docs.collect()])
    assert len(rows) == odd_docs.count()
    assert all((r.n_shingles, r.component_id) == want[r.doc_id] for r in rows)
    assert similar_documents(no_docs).count() == 0
    # Without an id: a copy joins its group, another text has none. Texts that share an id are told apart.
    odd = spark.createDataFrame([(None, "a b c d e"), (4, "a b c d e"), (None, "x y"), (5, "p q r s t"), (5, "k l m n o")],
                                "doc_id long, text string")
    assert sorted((str(r.doc_id), str(r.component_id)) for r in similar_documents(odd).collect()) == [
        ("4", "4"), ("5", "5"), ("5", "5"), ("None", "4"), ("None", "None")]
