"""What conversations share at their start: a trie of their turns, measured over its Euler tour.

Every distinct sequence of first turns is a node. The tour enters each node, visits its children
in the order of their smallest conversation and leaves the node again, one arc each time. The list
of arcs is ranked in parallel: each task joins the stretches of the tour that lie in its own range
of conversations, the stretches are spliced together at random until few are left, and their
places then run back to the arcs. Sums up to an arc give the totals of any subtree as the
difference between leaving and entering its top.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyframe.llm.text import stored

# Stretches of the tour that one task may put in order by itself.
FEW = 500_000
# Arcs that one task joins at first.
TASK_ARCS = 4_000_000
# Places of a node's number that count within its range of conversations.
IN_BLOCK = 33
# Conversations of one node whose ids are written into one text.
IDS_BITS = 12


def shuffle_parts(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def in_blocks(rows: DataFrame, blocks: int, *order: Column | str) -> DataFrame:
    """The rows in `blocks` ranges of the given order, stored with the number of their range, sorted in each."""
    return stored(rows.repartitionByRange(blocks, *order).sortWithinPartitions(*order).withColumn("block", F.spark_partition_id()))


def numbered(rows: DataFrame, group: str, *order: str) -> DataFrame:
    """The rows with their `position` in the group, from 1.

    A group may be of any size: ranges of rows are numbered apart. At most one group runs on into
    each range, so what came before fits into a small table.
    """
    placed = in_blocks(rows, shuffle_parts(rows), group, *order)
    counts = placed.groupBy(group, "block").agg(F.count("*").alias("n"))
    before = counts.withColumn("before", F.sum("n").over(Window.partitionBy(group).orderBy("block")) - F.col("n")).where("before > 0")
    inside = F.row_number().over(Window.partitionBy(group, "block").orderBy(*order))
    return placed.withColumn("inside", inside).join(F.broadcast(before.drop("n")), [group, "block"], "left").withColumn(
        "position", (F.col("inside") + F.coalesce("before", F.lit(0))).cast("long")).drop("inside", "before")


def prefixes(turns: DataFrame) -> DataFrame:
    """conv_id, depth, bytes of the last text, and two 64-bit keys of the first `depth` turns and of one less."""
    text, role = F.coalesce(F.col("text").cast("string"), F.lit("")), F.coalesce(F.col("role").cast("string"), F.lit(""))
    rows = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"), "turn", F.substring(role, 1, 32).alias("role"), F.substring(text, 1, 32).alias("head"),
        F.xxhash64(role, text).alias("a"), F.xxhash64(text, F.lit("turn"), role).alias("b"), F.octet_length(text).cast("long").alias("bytes"))
    ordered = stored(numbered(rows, "conv_id", "turn", "role", "head", "a").select(
        "conv_id", "block", F.col("position").alias("depth"), "bytes",
        F.xxhash64("position", "a").alias("a"), F.xxhash64("b", "position").alias("b")))
    # Keys are sums without carry, so ranges of one conversation are joined like their counts.
    sums = ordered.groupBy("conv_id", "block").agg(F.bit_xor("a").alias("a"), F.bit_xor("b").alias("b"))
    earlier = Window.partitionBy("conv_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    carried = sums.select("conv_id", "block", F.bit_xor("a").over(earlier).alias("from_a"), F.bit_xor("b").over(earlier).alias("from_b")).where("from_a is not null")
    inside = Window.partitionBy("conv_id", "block").orderBy("depth").rowsBetween(Window.unboundedPreceding, 0)
    keyed = ordered.select("*", F.bit_xor("a").over(inside).alias("in_a"), F.bit_xor("b").over(inside).alias("in_b")).join(
        F.broadcast(carried), ["conv_id", "block"], "left")
    with_earlier = lambda x: F.col(f"in_{x}").bitwiseXOR(F.coalesce(f"from_{x}", F.lit(0)))
    return stored(keyed.select("conv_id", "depth", "bytes", with_earlier("a").alias("key_a"), with_earlier("b").alias("key_b"),
                               with_earlier("a").bitwiseXOR(F.col("a")).alias("up_a"), with_earlier("b").bitwiseXOR(F.col("b")).alias("up_b")))


def id_digests(ends: DataFrame) -> DataFrame:
    """key_a, key_b and the SHA-256 of the ascending conversation ids that end there, joined with commas."""
    texts = ends.groupBy("key_a", "key_b", F.shiftright("conv_id", IDS_BITS).alias("part")).agg(
        F.array_join(F.array_sort(F.collect_list("conv_id")), ",").alias("ids"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, digest = None, None
        for batch in batches:
            done = []
            for *key, ids in zip(*(batch.column(c).to_pylist() for c in ("key_a", "key_b", "ids"))):
                if key != last:
                    if last:
                        done.append((*last, digest.hexdigest()))
                    last, digest = key, hashlib.sha256(ids.encode())
                else:
                    digest.update(b"," + ids.encode())
            yield rows_of(done)
        if last:
            yield rows_of([(*last, digest.hexdigest())])

    def rows_of(done: list) -> pa.RecordBatch:
        a, b, sha = zip(*done) if done else ((), (), ())
        return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64()), pa.array(sha, pa.string())],
                                          ["key_a", "key_b", "ends_sha256"])

    return texts.repartition("key_a", "key_b").sortWithinPartitions("key_a", "key_b", "part").mapInArrow(
        run, "key_a long, key_b long, ends_sha256 string")


def join_stretches(arc: np.ndarray, after: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For sorted arcs: the first arc of each one's stretch, the sums up to and with each arc, and which arcs end a stretch."""
    at = np.searchsorted(arc, after)
    at[at == len(arc)] = 0
    inside = arc[at] == after if len(arc) else np.zeros(0, bool)
    back = np.arange(len(arc))
    back[at[inside]] = np.flatnonzero(inside)
    sums = np.where((back == np.arange(len(arc)))[:, None], 0, weights[back])
    # Each step doubles how far back an arc looks; a stretch's first arc looks at itself and adds nothing.
    while True:
        further = back[back]
        if (further == back).all():
            break
        sums += sums[back]
        back = further
    return arc[back], sums + weights, ~inside


def stretches(arcs: DataFrame, blocks: int) -> DataFrame:
    """Join the arcs within each range of nodes.

    Gives for each node the stretches of its two arcs and the sums from entering to leaving it, as
    far as both start, and for each stretch (node null) its first arc, what follows, and its sums.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(list(batches), schema=pa.schema([(c, pa.int64()) for c in ("arc", "after", "leaves", "saved")]))
        arc, after, leaves, saved = (table.column(c).to_numpy() for c in table.column_names)
        order = np.argsort(arc)
        arc, after, weights = arc[order], after[order], np.stack([leaves[order], saved[order]], axis=1)
        first, sums, last = join_stretches(arc, after, weights)
        # Both arcs of a node have numbers next to each other, entering first.
        subtree = sums[1::2] - sums[::2] + weights[::2]
        columns = [np.concatenate(x) for x in (
            (arc[::2] >> 1, arc[last]), (first[::2], first[last]), (first[1::2], after[last]),
            (subtree[:, 0], sums[last, 0]), (subtree[:, 1], sums[last, 1]))]
        none = np.concatenate([np.zeros(len(arc) // 2, bool), np.ones(last.sum(), bool)])
        yield pa.RecordBatch.from_arrays([pa.array(columns[0], mask=none), *map(pa.array, columns[1:])],
                                         ["node", "first", "second", "leaves", "saved"])

    return stored(arcs.repartitionById(blocks, (F.shiftright("arc", IN_BLOCK + 1) % blocks).cast("int")).mapInArrow(
        run, "node long, first long, second long, leaves long, saved long"))


def ranked(chain: DataFrame, few: int) -> DataFrame:
    """id and the sums of everything before it, for a list of (id, after, leaves, saved).

    Neighbours are spliced together where two coins fall apart, about a quarter of them each time,
    until one task can order the rest.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(list(batches), schema=pa.schema([(c, pa.int64()) for c in ("id", "after", "leaves", "saved")]))
        own, after, leaves, saved = (table.column(c).to_numpy() for c in table.column_names)
        order = np.argsort(own)
        weights = np.stack([leaves, saved], axis=1)[order]
        _, sums, _ = join_stretches(own[order], after[order], weights)
        yield pa.RecordBatch.from_arrays([pa.array(own[order]), *map(pa.array, (sums - weights).T)], ["id", "leaves", "saved"])

    taken, turn = [], 0
    while chain.count() > few:
        coin = lambda c, turn=turn: F.xxhash64(c, F.lit(turn)) % 2 == 0
        a, b = chain.alias("a"), chain.where(~coin("id")).alias("b")
        both = stored(a.join(b, coin("a.id") & (F.col("a.after") == F.col("b.id")), "left").select(
            "a.id", F.col("b.id").alias("taken"), F.coalesce("b.after", "a.after").alias("after"),
            F.col("a.leaves").alias("own_leaves"), F.col("a.saved").alias("own_saved"),
            (F.col("a.leaves") + F.coalesce("b.leaves", F.lit(0))).alias("leaves"),
            (F.col("a.saved") + F.coalesce("b.saved", F.lit(0))).alias("saved")))
        gone = both.where("taken is not null").select("taken", "id", "own_leaves", "own_saved")
        taken.append(gone)
        chain = stored(both.select("id", "after", "leaves", "saved").join(gone.select(F.col("taken").alias("id")), "id", "left_anti"))
        turn += 1
    places = stored(chain.select("id", "after", "leaves", "saved").repartition(1).mapInArrow(run, "id long, leaves long, saved long"))
    for gone in reversed(taken):
        back = gone.join(places, "id").select(F.col("taken").alias("id"), (F.col("leaves") + F.col("own_leaves")).alias("leaves"),
                                              (F.col("saved") + F.col("own_saved")).alias("saved"))
        places = stored(places.union(back))
    return places


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, few: int = FEW) -> DataFrame:
    """One row per distinct sequence of first turns, named by its smallest conversation and its depth.

    `turns` holds conv_id, turn, role and text; `conversations`, if given, lists conv_ids that may
    have no turn. Columns: conv_id, depth, parent_conv_id, n_convs that start so, n_children,
    n_leaves below or at the node, saved_tokens (bytes of last texts that later conversations
    repeat, over the subtree) and ends_sha256, a digest of the conversations that end there.

    Turns stand in order of `turn`, nulls first, then of role and text; repeated rows are turns of
    their own. Null roles and texts count as empty; rows without conv_id are left out. The node of
    depth 0 has every conversation; without conversations there are no nodes.
    """
    rows = prefixes(turns)
    lengths = rows.groupBy("conv_id").agg(F.max(F.struct("depth", "key_a", "key_b")).alias("end"))
    if conversations is not None:
        lengths = lengths.join(conversations.select(F.col("conv_id").cast("long").alias("conv_id")).where("conv_id is not null").distinct(),
                               "conv_id", "full")
    ends = stored(lengths.select("conv_id", F.coalesce("end.key_a", F.lit(0)).alias("key_a"), F.coalesce("end.key_b", F.lit(0)).alias("key_b")))
    root = ends.agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")).where("n_convs > 0")
    zero = F.lit(0).cast("long")
    found = rows.groupBy("key_a", "key_b", "depth").agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.max("bytes").alias("bytes"), F.first("up_a").alias("up_a"),
        F.first("up_b").alias("up_b")).unionByName(root.select(
            "conv_id", "n_convs", *(zero.alias(c) for c in ("key_a", "key_b", "depth", "bytes", "up_a", "up_b"))))
    found = stored(found)
    parts = max(shuffle_parts(turns), -(-2 * found.count() // TASK_ARCS))
    # Numbers follow conversation and depth, so most steps of the tour stay in one range.
    nodes = in_blocks(found, parts, "conv_id", "depth").withColumn("row", F.row_number().over(
        Window.partitionBy("block").orderBy("conv_id", "depth"))).withColumn(
            "node", F.shiftleft(F.col("block").cast("long"), IN_BLOCK) + F.col("row")).drop("row")
    nodes = stored(nodes)

    up = nodes.select(F.col("key_a").alias("up_a"), F.col("key_b").alias("up_b"), (F.col("depth") + 1).alias("depth"),
                      F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    below = stored(nodes.where("depth > 0").select("node", "block", "depth", "up_a", "up_b").join(up, ["up_a", "up_b", "depth"]).select(
        "node", "block", "parent", "parent_conv_id"))
    # Children are linked within each range first, then range by range.
    next_inside = below.select("node", F.lead("node").over(Window.partitionBy("parent", "block").orderBy("node")).alias("next")).where("next is not null")
    runs = stored(below.groupBy("parent", "block").agg(F.min("node").alias("first"), F.max("node").alias("last"), F.count("*").alias("n")))
    next_run = runs.select("last", "parent", F.lead("first").over(Window.partitionBy("parent").orderBy("block")).alias("next"))
    enter, leave = lambda c: F.col(c) * 2, lambda c: F.col(c) * 2 + 1
    leaving = next_inside.select(F.col("node"), enter("next").alias("after")).union(
        next_run.select("last", F.coalesce(enter("next"), leave("parent")))).union(
        nodes.where("depth = 0").select("node", F.lit(-1).cast("long")))
    children = runs.groupBy("parent").agg(F.min("first").alias("child"), F.sum("n").alias("n_children"))
    tree = stored(nodes.join(children, nodes["node"] == children["parent"], "left").drop("parent").withColumn(
        "n_children", F.coalesce("n_children", zero)))
    arcs = tree.select(enter("node").alias("arc"), F.coalesce(enter("child"), leave("node")).alias("after"),
                       (F.col("n_children") == 0).cast("long").alias("leaves"), ((F.col("n_convs") - 1) * F.col("bytes")).alias("saved")).union(
        leaving.select(leave("node"), "after", zero, zero))

    joined = stretches(arcs, parts)
    whole = joined.where("node is not null and first = second").select("node", "leaves", "saved")
    split = joined.where("node is not null and first <> second")
    places = ranked(joined.where("node is null").select(F.col("first").alias("id"), F.col("second").alias("after"), "leaves", "saved"), few)
    place = lambda name: places.select(F.col("id").alias(name), F.col("leaves").alias(f"{name}_leaves"), F.col("saved").alias(f"{name}_saved"))
    split = split.join(place("first"), "first").join(place("second"), "second").select(
        "node", (F.col("leaves") + F.col("second_leaves") - F.col("first_leaves")).alias("leaves"),
        (F.col("saved") + F.col("second_saved") - F.col("first_saved")).alias("saved"))
    return (tree.join(whole.union(split), "node").join(below.select("node", "parent_conv_id"), "node", "left")
            .join(id_digests(ends), ["key_a", "key_b"], "left").select(
                "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", F.col("leaves").alias("n_leaves"),
                F.col("saved").alias("saved_tokens"), F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256")))
