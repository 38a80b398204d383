"""Models learned from the typed tables with Spark MLlib."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyframe.operators import itemsets as I

_FLAG_FEATURES = ["same_area", "same_exchange", "caller_area", "callee_area", "hour", "seconds", "weekday"]


def call_features(calls: DataFrame) -> DataFrame:
    """Numeric features of a call from its numbers and times.

    Numbers are 10-digit strings (area, exchange, line); the area and
    exchange prefixes and whether they agree carry most of the signal.
    """
    c1 = F.trim(F.col("caller"))
    c2 = F.trim(F.col("callee"))
    return calls.select(
        "*",
        (F.substring(c1, 1, 3) == F.substring(c2, 1, 3)).cast("double").alias("same_area"),
        (F.substring(c1, 1, 5) == F.substring(c2, 1, 5)).cast("double").alias("same_exchange"),
        F.coalesce(F.substring(c1, 1, 3).try_cast("double"), F.lit(-1.0)).alias("caller_area"),
        F.coalesce(F.substring(c2, 1, 3).try_cast("double"), F.lit(-1.0)).alias("callee_area"),
        F.hour("start_ts").cast("double").alias("hour"),
        F.expr("(end_ts - start_ts) div interval '1' second").cast("double").alias("seconds"),
        F.dayofweek("start_ts").cast("double").alias("weekday"),
    )


def _held_out(digit: int) -> Column:
    return F.pmod(F.col("line_id"), F.lit(10)) == digit


def fit_flag_model(calls: DataFrame, model_path: str, holdout_digit: int = 0) -> None:
    """Learn the long-distance flag and save the model to the new folder ``model_path``.

    A depth-5 decision tree learns from calls with flag '0' or '1' whose
    line_id mod 10 is not ``holdout_digit``. Fails when the folder exists.
    """
    labelled = calls.where(F.col("flag").isin("0", "1") & ~_held_out(holdout_digit))
    # Tree fitting passes over the training rows once per level: parse them once.
    train = call_features(labelled).select(F.col("flag").cast("double").alias("label"), *_FLAG_FEATURES).persist()
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=_FLAG_FEATURES, outputCol="features", handleInvalid="keep"),
        DecisionTreeClassifier(labelCol="label", featuresCol="features", maxDepth=5, seed=7),
    ])
    pipeline.fit(train).save(model_path)
    train.unpersist()


def score_flags(calls: DataFrame, model_path: str) -> DataFrame:
    """``line_id, flag, predicted`` for every call, from the saved model alone; the flag is not an input."""
    scored = PipelineModel.load(model_path).transform(call_features(calls))
    return scored.select("line_id", "flag",
                         F.when(F.col("prediction") >= 0.5, F.lit("1")).otherwise(F.lit("0")).alias("predicted"))


def score_held_out(calls: DataFrame, model_path: str, holdout_digit: int = 0) -> DataFrame:
    """Score the calls with flag '0' or '1' that the saved model did not learn from."""
    return score_flags(calls.where(F.col("flag").isin("0", "1") & _held_out(holdout_digit)), model_path)


def _best_in_basket(baskets: DataFrame, rules: DataFrame, top_n: int) -> DataFrame:
    """``line_id, txn_id, item, score`` of each basket's best missing items, found where the basket lies.

    The rules travel to every basket as one map, so that of a basket's many candidates only the best are shuffled.
    """
    by_item = rules.groupBy("x").agg(F.collect_list(F.struct((-F.col("confidence")).alias("cost"), "y")).alias("found")).agg(
        F.map_from_entries(F.collect_list(F.struct("x", "found"))).alias("rules"))
    known = F.filter(F.transform("items", lambda x: F.try_element_at("rules", x)), lambda found: found.isNotNull())
    missing = F.array_sort(F.filter(F.flatten(known), lambda rule: ~F.array_contains("items", rule["y"])))
    best = F.aggregate(missing, F.array().cast("array<struct<cost:double,y:string>>"), lambda kept, rule: F.when(
        (F.size(kept) < top_n) & ~F.exists(kept, lambda k: k["y"] == rule["y"]), F.concat(kept, F.array(rule))).otherwise(kept))
    return baskets.crossJoin(F.broadcast(by_item)).select("line_id", "txn_id", F.explode(best).alias("best")).select(
        "line_id", "txn_id", F.col("best.y").alias("item"), (-F.col("best.cost")).alias("score"))


def basket_item_recommender(baskets: DataFrame, min_support: float, top_n: int = 3) -> DataFrame:
    """``line_id, txn_id, item, score, rank``: items a basket is likely missing.

    Rules x -> y come from frequent item pairs (confidence = freq(x, y) /
    freq(x)). A basket's candidates are the consequents of rules whose
    antecedent it holds and which it lacks; the score is the best such
    confidence and the ``top_n`` best candidates are kept per basket. Single
    items and pairs come from one level-wise run.
    """
    levels = dict(I.frequent_levels(baskets, min_support, max_k=2))
    empty = baskets.sparkSession.createDataFrame([], "items array<string>, freq bigint")
    singles = levels.get(1, empty).select(F.col("items")[0].alias("x"), F.col("freq").alias("fx"))
    pairs = levels.get(2, empty)
    directed = pairs.select(F.col("items")[0].alias("x"), F.col("items")[1].alias("y"), "freq").unionByName(
        pairs.select(F.col("items")[1].alias("x"), F.col("items")[0].alias("y"), "freq"))
    rules = directed.join(singles, "x").select("x", "y", (F.col("freq") / F.col("fx")).alias("confidence"))
    held = baskets.select("line_id", "txn_id", "items")
    if rules.count() <= I.BROADCAST_LEVEL_ROWS:
        found = _best_in_basket(held, rules, top_n)
    else:
        found = (held.withColumn("x", F.explode("items")).join(rules, "x").where(~F.array_contains("items", F.col("y")))
                 .select("line_id", "txn_id", F.col("y").alias("item"), F.col("confidence").alias("score")))
    cands = found.repartition("line_id").groupBy("line_id", "txn_id", "item").agg(F.max("score").alias("score"))
    w = Window.partitionBy("line_id").orderBy(F.desc("score"), F.asc("item"))
    return cands.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= top_n)
