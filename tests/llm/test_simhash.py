import random

import xxhash
from pyspark.sql import functions as F

from tallyframe.llm import simhash
from tallyframe.llm.graph import components


def by_definition(text):
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    shingles = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(nodes, near):
    """Smallest node reachable from each node, comparing all pairs."""
    root = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a in nodes:
            for b in nodes:
                if root[a] < root[b] and near(a, b):
                    root[b], changed = root[a], True
    return root


def test_links_connect_all_fingerprints_within_three_bits(spark):
    turn = random.Random(4)
    prints = {0}
    for _ in range(12):
        center = turn.getrandbits(64)
        prints.add(center)
        for _ in range(8):
            center ^= sum(1 << b for b in turn.sample(range(turn.choice((64, 16))), turn.randint(1, 4)))
            prints.add(center)
    signed = lambda x: x - (1 << 64) if x >> 63 else x
    nodes = sorted(map(signed, prints))
    df = spark.createDataFrame([(n,) for n in nodes], "fingerprint long")
    found = {r.node: r.component for r in components(simhash.linked(df, 3)).collect()}
    expected = groups(nodes, lambda a, b: ((a ^ b) & (2**64 - 1)).bit_count() <= 3)
    assert {n: found.get(n, n) for n in nodes} == expected
    even = {r.node: r.component for r in components(simhash.linked(df, 2)).collect()}
    assert {n: even.get(n, n) for n in nodes} == groups(nodes, lambda a, b: ((a ^ b) & (2**64 - 1)).bit_count() <= 2)


def test_documents_get_the_smallest_id_of_their_group(odd_docs, no_docs):
    rows = simhash.near_duplicates(odd_docs).collect()
    assert len(rows) == odd_docs.count()
    texts = {r.doc_id: r.text for r in odd_docs.collect()}
    expected = groups(sorted(texts), lambda a, b: (by_definition(texts[a]) ^ by_definition(texts[b])).bit_count() <= 3)
    for r in rows:
        assert r.fingerprint & (2**64 - 1) == by_definition(texts[r.doc_id])
        assert r.component_id == expected[r.doc_id]
    assert simhash.near_duplicates(no_docs).count() == 0


def test_components_of_a_long_chain_and_a_hub(spark):
    chain = spark.range(0, 300).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    hub = spark.range(1001, 1400).select(F.lit(1000).cast("long").alias("a"), F.col("id").alias("b"))
    found = {r.node: r.component for r in components(chain.union(hub)).collect()}
    assert found == {**{n: 0 for n in range(301)}, **{n: 1000 for n in range(1000, 1400)}}
