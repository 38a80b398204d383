"""Frequent itemsets over baskets (``line_id, txn_id, items``).

An itemset is frequent when ``freq / N >= min_support``, compared exactly:
the support is taken as the decimal it is written as, so 7 of 100 baskets
meets 0.07. All itemsets of every size come from Spark MLlib's parallel
FP-growth; the level-wise path (candidate combinations per basket, pruning
by the previous level, counting) gives single levels and is used to check
the other. Only scalars (N, level sizes) come back to the driver.

Size bound used for broadcasts: every frequent k-itemset has freq >= s*N,
and the baskets hold sum(C(n_b, k)) k-itemsets in all, so a level holds at
most mean(C(n_b, k)) / s itemsets, independent of N. The bound is still
checked by counting before anything is broadcast.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from decimal import Decimal

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


# Largest previous level that is broadcast to every task during pruning.
BROADCAST_LEVEL_ROWS = 200_000
# Most allowed items written into the plan as a literal set; beyond it a semi-join is used.
LITERAL_ITEMS = 10_000


def check_support(min_support: float) -> Decimal:
    """The support as an exact decimal; it must lie in [0, 1]."""
    s = Decimal(repr(float(min_support))) if not isinstance(min_support, Decimal) else min_support
    if not (Decimal(0) <= s <= Decimal(1)):
        raise ValueError(f"min_support must be within 0 and 1, got {min_support}")
    return s


def min_count(min_support: float, n_baskets: int) -> int:
    """Least count m >= 1 with m / N >= s, in exact arithmetic."""
    s = check_support(min_support)
    return max(1, math.ceil(s * n_baskets))


def basket_total(baskets: DataFrame) -> DataFrame:
    """``total``: the number of baskets (rows), the denominator of support."""
    return baskets.agg(F.count(F.lit(1)).alias("total"))


def count_baskets(baskets: DataFrame) -> int:
    """N, failing when there are no baskets."""
    n = baskets.count()
    if n == 0:
        raise ValueError("there are no baskets to mine")
    return n


def frequent_single_items(baskets: DataFrame, min_support: float, n_baskets: int | None = None) -> DataFrame:
    """``items, freq`` for single items held by at least the support share of baskets."""
    n = count_baskets(baskets) if n_baskets is None else n_baskets
    m = min_count(min_support, n)
    return (
        baskets.select(F.explode(F.array_distinct("items")).alias("item"))
        .groupBy("item").agg(F.count(F.lit(1)).alias("freq"))
        .where(F.col("freq") >= m)
        .select(F.array("item").alias("items"), "freq")
    )


def basket_combinations(baskets: DataFrame, k: int) -> DataFrame:
    """``line_id, txn_id, items``: every k-item combination of every basket (C(n, k) rows).

    Expanded by k chained generators: each step picks one more item from
    those after the last one picked, so combinations come out sorted when
    the basket is, and only C(n, j) partial rows exist at step j. No shuffle.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    n = F.size("items")
    out = baskets.select("line_id", "txn_id", "items", F.posexplode("items").alias("p", "x0"))
    picked = ["x0"]
    for j in range(1, k):
        rest = F.slice("items", F.col("p") + 2, n - F.col("p") - 1)
        out = out.select(*picked, "line_id", "txn_id", "items", "p", F.posexplode(rest).alias("o", f"x{j}")) \
            .withColumn("p", F.col("p") + 1 + F.col("o")).drop("o")
        picked.append(f"x{j}")
    return out.select("line_id", "txn_id", F.array(*picked).alias("items"))


def _keep_items(baskets: DataFrame, itemsets: DataFrame, k: int) -> DataFrame:
    """Baskets cut down to items that occur in ``itemsets``, keeping baskets with >= k of them.

    The allowed items are few (bounded as in the module notes) and are
    checked by count before being inlined into the expression.
    """
    allowed = itemsets.select(F.explode("items").alias("item")).distinct()
    n_allowed = allowed.count()
    if n_allowed <= LITERAL_ITEMS:
        keep = [r["item"] for r in allowed.collect()]
        cut = F.array_intersect("items", F.array(*[F.lit(x) for x in keep]).cast("array<string>")) if keep \
            else F.array().cast("array<string>")
        out = baskets.select("line_id", "txn_id", F.array_sort(cut).alias("items"))
    else:
        # A popular item may be in a third of all baskets: broadcast the
        # counted item set when it fits, else let adaptive skew handling split it.
        if n_allowed <= BROADCAST_LEVEL_ROWS:
            allowed = F.broadcast(allowed)
        exploded = baskets.select("line_id", "txn_id", F.explode("items").alias("item"))
        out = (exploded.join(allowed, "item", "left_semi")
               .groupBy("line_id", "txn_id").agg(F.array_sort(F.collect_list("item")).alias("items")))
    return out.where(F.size("items") >= k)


def prune_candidates(candidates: DataFrame, previous: DataFrame, k: int) -> DataFrame:
    """Keep k-item candidates whose every (k-1)-subset is in ``previous`` (``items``).

    One semi-join per dropped position; ``previous`` is broadcast when its
    counted size is within :data:`BROADCAST_LEVEL_ROWS`, else shuffled.
    """
    prev = previous.select(F.col("items").alias("sub"))
    if prev.count() <= BROADCAST_LEVEL_ROWS:
        prev = F.broadcast(prev)
    out = candidates
    for i in range(k):
        out = out.join(prev, _without_position("items", i) == prev["sub"], "left_semi")
    return out


def _without_position(items: str, i: int):
    """The array with the element at 0-based position ``i`` removed."""
    return F.filter(items, lambda x, j: j != F.lit(i))


def pruned_candidates(baskets: DataFrame, previous: DataFrame, k: int) -> DataFrame:
    """``line_id, items``: k-item candidates of each basket whose (k-1)-subsets are all frequent.

    Baskets are first cut to the items of ``previous``; for pairs that alone
    is the whole test, larger candidates are also checked subset by subset.
    """
    cut = _keep_items(baskets, previous, k)
    cands = basket_combinations(cut, k).select("line_id", "items")
    return cands if k == 2 else prune_candidates(cands, previous, k)


def count_level(candidates: DataFrame, m: int) -> DataFrame:
    """``items, freq``: candidates counted over baskets, kept when freq >= m."""
    return candidates.groupBy("items").agg(F.count(F.lit(1)).alias("freq")).where(F.col("freq") >= m)


def frequent_levels(baskets: DataFrame, min_support: float, max_k: int | None = None,
                    checkpoint: bool = True):
    """Yield ``(k, itemsets)`` level by level until a level is empty (Apriori).

    Each level is checkpointed (to the session's checkpoint folder) when
    ``checkpoint`` is set, so lineage does not grow with the level count.
    """
    baskets = baskets.select("line_id", "txn_id", "items").persist()
    try:
        n = count_baskets(baskets)
        m = min_count(min_support, n)
        level = frequent_single_items(baskets, min_support, n)
        k = 1
        while True:
            if checkpoint and baskets.sparkSession.sparkContext.getCheckpointDir():
                level = level.checkpoint()
            else:
                level = level.persist()
            if level.isEmpty():
                return
            yield k, level
            k += 1
            if max_k is not None and k > max_k:
                return
            level = count_level(pruned_candidates(baskets, level, k), m)
    finally:
        baskets.unpersist()


def frequent_level(baskets: DataFrame, min_support: float, k: int) -> DataFrame:
    """``items, freq``: the frequent itemsets with exactly k items."""
    for level_k, level in frequent_levels(baskets, min_support, max_k=k):
        if level_k == k:
            return level
    return baskets.sparkSession.createDataFrame([], "items array<string>, freq bigint")


def merge_levels(*levels: DataFrame) -> DataFrame:
    """UNION ALL of itemset levels."""
    out = levels[0]
    for lv in levels[1:]:
        out = out.unionByName(lv)
    return out


def frequent_itemsets_levelwise(baskets: DataFrame, min_support: float) -> DataFrame:
    """All frequent itemsets by the level-wise path."""
    levels = [lv for _, lv in frequent_levels(baskets, min_support)]
    if not levels:
        return baskets.sparkSession.createDataFrame([], "items array<string>, freq bigint")
    return merge_levels(*levels)


def frequent_itemsets(baskets: DataFrame, min_support: float, num_partitions: int | None = None) -> DataFrame:
    """``items, freq``: all frequent itemsets of every size, items sorted by UTF-8 bytes.

    Counts the baskets first (failing when there are none) and rejects a
    support outside [0, 1]. FP-growth's cut-off is ceil(support * N), so it
    is given (m - 0.5) / N for the exact least count m.
    """
    check_support(min_support)
    n = count_baskets(baskets)
    m = min_count(min_support, n)
    fp = FPGrowth(itemsCol="items", minSupport=(m - 0.5) / n, minConfidence=1.0)
    if num_partitions:
        fp = fp.setNumPartitions(num_partitions)
    model = fp.fit(baskets.select(F.array_distinct("items").alias("items")))
    return model.freqItemsets.select(F.array_sort("items").alias("items"), F.col("freq").cast("bigint").alias("freq"))


def association_rules(itemsets: DataFrame, n_baskets: int, min_confidence: float = 0.5) -> DataFrame:
    """``antecedent, consequent, confidence, lift, support`` from frequent itemsets.

    For every itemset S of 2+ items and item y in S, X = S - {y}: confidence
    = freq(S) / freq(X), lift = confidence / (freq({y}) / N), support =
    freq(S) / N. Subsets of frequent itemsets are frequent, so the lookups
    are equi-joins on the sorted item arrays.
    """
    big = itemsets.where(F.size("items") >= 2)
    split = big.select(F.col("freq").alias("freq_s"), "items", F.explode("items").alias("consequent")).select(
        F.filter("items", lambda x: x != F.col("consequent")).alias("antecedent"), "consequent", "freq_s")
    ante = itemsets.select(F.col("items").alias("antecedent"), F.col("freq").alias("freq_x"))
    single = itemsets.where(F.size("items") == 1).select(F.col("items")[0].alias("consequent"),
                                                          F.col("freq").alias("freq_y"))
    conf = F.col("freq_s") / F.col("freq_x")
    return (
        split.join(ante, "antecedent").join(single, "consequent")
        .select("antecedent", "consequent",
                conf.alias("confidence"),
                (conf / (F.col("freq_y") / F.lit(n_baskets))).alias("lift"),
                (F.col("freq_s") / F.lit(n_baskets)).alias("support"))
        .where(F.col("confidence") >= min_confidence)
    )


def maximal_itemsets(itemsets: DataFrame) -> DataFrame:
    """``items, freq``: frequent itemsets that no larger frequent itemset contains.

    By downward closure, S is contained in a larger frequent itemset exactly
    when S is some frequent T minus one item, so one anti-join suffices.
    """
    covered = itemsets.where(F.size("items") >= 2).select(
        F.posexplode("items").alias("pos", "x"), "items"
    ).select(F.filter("items", lambda x, j: j != F.col("pos")).alias("items")).distinct()
    return itemsets.join(covered, "items", "left_anti")


def count_itemsets(baskets: DataFrame, itemsets: DataFrame, singles: DataFrame, weight: Column | None = None) -> DataFrame:
    """``items, freq``: in how many baskets each of the given itemsets stands, in one pass over the baskets.

    Itemsets have two items or more, all of them in ``singles`` (``items, freq``).
    One is looked for only in baskets with its two rarest items. Itemsets that
    no basket holds are left out. ``weight``, an expression over the array ``basket``, is summed as ``most``.
    """
    rarity = singles.select(F.col("items")[0].alias("item"), "freq")
    rarest = F.array_sort(F.collect_list(F.struct("freq", "item")))
    keyed = itemsets.select("items", F.explode("items").alias("item")).join(rarity, "item").groupBy("items").agg(rarest.alias("r")).select(
        "items", F.least(F.col("r")[0]["item"], F.col("r")[1]["item"]).alias("x"),
        F.greatest(F.col("r")[0]["item"], F.col("r")[1]["item"]).alias("y")).checkpoint()
    if keyed.count() <= BROADCAST_LEVEL_ROWS:
        keyed = F.broadcast(keyed)
    sums = [] if weight is None else [F.sum("weight").alias("most")]
    cut = _keep_items(baskets, singles, 2).select(F.col("items").alias("basket"))
    cut = cut if weight is None else cut.withColumn("weight", weight)
    pairs = cut.select("*", F.posexplode("basket").alias("p", "x")).select(
        *cut.columns, "x", F.explode(F.slice("basket", F.col("p") + 2, F.size("basket"))).alias("y"))
    held = pairs.join(keyed, ["x", "y"]).where((F.size("items") == 2) | (F.size(F.array_except("items", "basket")) == 0))
    return held.groupBy("items").agg(F.count(F.lit(1)).alias("freq"), *sums)


def next_candidates(frequent: DataFrame) -> DataFrame:
    """``items``: the itemsets with one item more than frequent ones whose every smaller subset is frequent."""
    start = lambda c: F.slice(c, F.lit(1), F.size(c) - 1)
    a, b = (frequent.select(F.col("items").alias(c), start("items").alias("start")) for c in ("a", "b"))
    grown = a.join(b, "start").where(F.element_at("a", -1) < F.element_at("b", -1)).select(
        F.concat("a", F.array(F.element_at("b", -1))).alias("items"))
    smaller = grown.select("items", F.posexplode("items").alias("p", "x")).select("items", F.filter("items", lambda x, j: j != F.col("p")).alias("sub"))
    known = frequent.select(F.col("items").alias("sub"))
    return smaller.join(known, "sub").groupBy("items").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") == F.size("items")).select("items")


def high_value_itemsets(baskets: DataFrame, item_cost: Callable[[Column], Column], min_share: float) -> DataFrame:
    """``items, freq, value``: itemsets worth at least ``min_share`` of all items of all baskets.

    An itemset's value is the number of baskets that hold it times the summed
    cost of its items. That may grow with a further item, so itemsets are
    pruned by a bound that can not: what all promising items together cost in
    the baskets that hold the set. Sets grow item by item as long as their
    bound reaches the limit.
    """
    share = check_support(min_share)
    if share == 0:
        raise ValueError("min_share must be above 0")
    cost = lambda items: F.aggregate(items, F.lit(0).cast("decimal(38,1)"), lambda s, x: (s + item_cost(x)).cast("decimal(38,1)"))
    total = baskets.agg(F.sum(cost(F.col("items")))).first()[0]
    if total is None:
        return baskets.sparkSession.createDataFrame([], "items array<string>, freq bigint, value double")
    limit = F.lit(share * total)

    def singles_of(rows: DataFrame) -> DataFrame:
        return rows.select(F.explode("items").alias("item"), cost(F.col("items")).alias("most")).groupBy("item").agg(
            F.count(F.lit(1)).alias("freq"), F.sum("most").alias("most")).where(F.col("most") >= limit).select(F.array("item").alias("items"), "freq", "most")

    # Without the items that can be in no valuable set, the baskets cost less, and more items fall away.
    kept = _keep_items(baskets, singles_of(baskets).checkpoint(), 1).checkpoint()
    singles = singles_of(kept).checkpoint()
    level, found = singles, singles
    while not level.isEmpty():
        level = count_itemsets(kept, next_candidates(level), singles, cost(F.col("basket"))).where(F.col("most") >= limit).checkpoint()
        found = found.union(level)
    worth = F.col("freq") * cost(F.col("items"))
    return found.where(worth >= limit).select("items", "freq", worth.cast("double").alias("value"))


def sample_size(min_support: float, slack: float) -> int:
    """Baskets after which an itemset at the support falls ``slack`` short of it once in a thousand samples (Chernoff)."""
    return math.ceil(2 * float(min_support) / slack**2 * math.log(1000)) if slack > 0 else 2**63


def approx_frequent_itemsets(baskets: DataFrame, min_support: float, error: float, sample_baskets: int | None = None) -> DataFrame:
    """``items, est_freq`` within the error bound: every itemset with freq / N >= s is
    reported, none below s - error, each estimate within error * N.

    A sample of the baskets is mined at a support lowered by ``error`` (at most
    to half), and what is found there is counted once over all baskets. The
    larger the error, the smaller the sample: its size does not depend on N.
    A sample may miss a frequent itemset, but then a smallest one it missed has
    only frequent subsets. Those candidates are counted too, until no new one
    is frequent, so the bounds hold for every sample.
    """
    check_support(min_support)
    if not 0 <= error <= float(min_support):
        raise ValueError("error must lie within 0 and min_support")
    n = count_baskets(baskets)
    m = min_count(min_support, n)
    slack = min(error, float(min_support) / 2)
    share = min(1.0, (sample_baskets or sample_size(min_support, slack)) / n)
    sample = baskets if share == 1 else baskets.where(F.pmod(F.xxhash64("line_id"), F.lit(1_000_000)) < math.ceil(share * 1_000_000))
    singles = frequent_single_items(baskets, min_support, n).checkpoint()
    found = singles
    if not sample.isEmpty():
        mined = frequent_itemsets(sample, float(min_support) - slack).where(F.size("items") > 1).select("items")
        counted = count_itemsets(baskets, mined, singles).checkpoint()
        found = found.union(counted.where(F.col("freq") >= m)).checkpoint()
    else:
        counted = found
    while True:
        missed = next_candidates(found).join(counted.select("items"), "items", "left_anti").join(found.select("items"), "items", "left_anti")
        more = count_itemsets(baskets, missed, singles).checkpoint()
        counted = counted.union(more)
        more = more.where(F.col("freq") >= m)
        if more.isEmpty():
            return found.select("items", F.col("freq").alias("est_freq"))
        found = found.union(more).checkpoint()
