import hashlib
import random

from tallyframe.llm.prefix_trie import prefix_trie


def by_definition(turns, conversations=()):
    """Every node found by comparing whole prefixes."""
    talks = {c: [] for c in conversations}
    for conv, turn, role, text in turns:
        talks.setdefault(conv, []).append((turn is not None, turn or 0, role or "", text or ""))
    talks = {c: tuple(t[2:] for t in sorted(rows)) for c, rows in talks.items()}
    nodes = {}
    for conv, talk in talks.items():
        for depth in range(len(talk) + 1):
            nodes.setdefault(talk[:depth], []).append(conv)
    rows = []
    for path, members in nodes.items():
        inside = [p for p in nodes if p[:len(path)] == path]
        children = [p for p in inside if len(p) == len(path) + 1]
        leaf = lambda p: not any(q[:-1] == p for q in inside if len(q) == len(p) + 1)
        ends = ",".join(str(c) for c in sorted(members) if talks[c] == path)
        rows.append((min(members), len(path), min(nodes[path[:-1]]) if path else None, len(members), len(children), sum(map(leaf, inside)),
                     sum((len(nodes[p]) - 1) * len(p[-1][1].encode()) for p in inside if p), hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=repr)


def found(spark, turns, conversations=None, **options):
    table = spark.createDataFrame([(*t, 1) for t in turns], "conv_id long, turn long, role string, text string, depth int").repartition(4)
    others = conversations and spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    return sorted(map(tuple, prefix_trie(table, others, **options).collect()), key=repr)


def made_up_turns(seed, convs):
    """Made-up chat turns from few texts, so that many conversations start alike."""
    turn = random.Random(seed)
    return [(c, i, turn.choice(("user", "assistant")), turn.choice(("héllo", "a", "b " * 30))) for c in turn.sample(range(-50, 9000), convs)
            for i in range(turn.choice((1, 2, 3, 5, 9)))]


def test_nodes_equal_their_definition(spark):
    turns = made_up_turns(1, 90) + [(7_777, i, "user", "long talk") for i in range(300)]  # one conversation has most of the turns
    assert found(spark, turns, [5_000_001, 7_777]) == by_definition(turns, [5_000_001])


def test_splicing_gives_the_same_sums(spark):
    turns = made_up_turns(3, 70)
    assert found(spark, turns, few=12) == by_definition(turns)


def test_odd_turns(spark):
    turns = [(1, None, None, None), (1, 0, "user", ""), (1, 0, "user", ""), (2, None, "", ""), (2, 0, "user", "x" * 5000), (3, 4, "user", None)]
    assert found(spark, turns + [(None, 1, "user", "nobody's")]) == by_definition(turns)
    assert found(spark, []) == []
    assert found(spark, [], [4, 4, 9]) == by_definition([], [4, 9])
