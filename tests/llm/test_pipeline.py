import corpus_pipeline
from tests.llm.conftest import phrases


def test_every_stage_takes_effect(spark, scratch):
    texts, items = phrases(21, 40, 80), phrases(22, 3, 30)
    secret = "token = 'kq81Zx77Pq0LmT5v'"  # made up for this test
    rows = [(i, t, "xx", "a", len(t)) for i, t in enumerate(texts)]
    rows += [(100, texts[3] + " end", "xx", "b", 0), (101, "123 456", "xx", "b", 7), (102, None, None, None, None),
             (103, f"{texts[5][::-1]} {items[0]}", "xx", "b", 0), (104, f"{texts[6][::-1]} {secret}", "xx", "b", 0), rows[0]]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([*enumerate(items)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    docs = spark.read.parquet(f"{scratch}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before, docs = docs.columns, stage(spark, docs, scratch)
        assert set(docs.columns) == set(before)
    kept = {r.doc_id: r.text for r in docs.collect()}
    assert set(kept) - {100} == {*range(40), 104} and docs.count() == len(kept)
    assert kept[104].endswith("[secret]'") and kept[1] == texts[1]
    final = corpus_pipeline.run(spark, scratch)
    assert {r.doc_id for r in final.collect()} == set(kept)


def test_one_document_of_every_group_stays_whatever_its_id(spark, scratch):
    a, b, c, d = phrases(23, 4, 80)
    rows = [(None, a), (None, b), (7, c), (7, d), (None, c), (3, d), (9, a + " end")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, scratch).collect()
    assert {(r.doc_id, r.text) for r in kept} == {(9, a + " end"), (None, b), (7, c), (3, d)} and len(kept) == 4
