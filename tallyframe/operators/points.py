"""One-dimensional points: nearest centers, k-means and distances.

Center assignment is a per-row expression over a short literal list of
centers, so it needs no join and no shuffle. Differences are taken in
64-bit arithmetic, so extreme 32-bit values cannot overflow.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.sources.state import finished_rounds, round_path

# Starting centers of the k-means step, in priority order for ties.
DEFAULT_CENTERS = (4, 12, 24)


def nearest_center(value: Column | str, centers: Sequence[float]) -> Column:
    """The center with the least absolute difference; a tie goes to the earlier center."""
    if not centers:
        raise ValueError("at least one center is needed")
    v = (F.col(value) if isinstance(value, str) else value)
    whole = all(isinstance(c, int) for c in centers)
    v = v.cast("bigint") if whole else v.cast("double")
    cands = F.array(*[
        F.struct(F.abs(v - F.lit(c)).alias("d"), F.lit(i).alias("i"), F.lit(c).alias("c"))
        for i, c in enumerate(centers)
    ])
    return F.array_min(cands)["c"]


def nearest_centers(points: DataFrame, centers: Sequence[int] = DEFAULT_CENTERS) -> DataFrame:
    """``line_id, label, value, center``: each point with its nearest center."""
    return points.select("line_id", "label", "value", nearest_center("value", centers).cast("int").alias("center"))


def center_update_step(points: DataFrame, centers: Sequence[int] = DEFAULT_CENTERS) -> DataFrame:
    """``center, new_center, members``: one k-means step with member labels.

    Centers that receive no point give no row. Members are sorted by UTF-8
    bytes, one entry per point. A member list holds a whole cluster; use
    :func:`cluster_sizes` where only sizes and means are needed.
    """
    assigned = nearest_centers(points, centers)
    return assigned.groupBy("center").agg(
        F.avg(F.col("value").cast("bigint")).alias("new_center"),
        F.array_sort(F.collect_list("label")).alias("members"),
    )


def cluster_sizes(points: DataFrame, centers: Sequence[int] = DEFAULT_CENTERS) -> DataFrame:
    """``center, n_points, new_center``: one k-means step without member lists."""
    assigned = nearest_centers(points, centers)
    return assigned.groupBy("center").agg(
        F.count(F.lit(1)).alias("n_points"),
        F.avg(F.col("value").cast("bigint")).alias("new_center"),
    )


def point_distances(points: DataFrame, query: int) -> DataFrame:
    """``line_id, label, value, distance``: |value - query| as a 64-bit integer."""
    if not isinstance(query, int) or isinstance(query, bool):
        raise TypeError("the query point must be an integer")
    return points.select("line_id", "label", "value",
                         F.abs(F.col("value").cast("bigint") - F.lit(query)).alias("distance"))


def distance_groups(points: DataFrame, query: int) -> DataFrame:
    """``distance, members``: labels at each distance, sorted by UTF-8 bytes, repeats kept."""
    return point_distances(points, query).groupBy("distance").agg(
        F.array_sort(F.collect_list("label")).alias("members")
    )


def distance_counts(points: DataFrame, query: int) -> DataFrame:
    """``distance, n_points``: how many points lie at each distance."""
    return point_distances(points, query).groupBy("distance").agg(F.count(F.lit(1)).alias("n_points"))


ROUND_COLUMNS = "start_center double, center double, n_points bigint, stable boolean"


def run_kmeans(spark: SparkSession, points: DataFrame, state_dir: str,
               centers: Sequence[float] = DEFAULT_CENTERS, max_rounds: int = 100) -> int:
    """Run 1-D k-means until no center moves or ``max_rounds`` are done; returns the last round's number.

    Each round assigns points to the nearest center (ties to the smaller),
    moves every center to its points' mean and removes centers without
    points. Every finished round is written to ``state_dir/round=<r>``, and a
    call with the same ``state_dir`` goes on after the last finished one.
    Points are counted per value first, so a round reads each distinct value
    once; only the few centers travel to the driver.
    """
    current = [(float(c), float(c)) for c in sorted(set(centers))]
    done = finished_rounds(spark, state_dir)
    r = done[-1] if done else 0
    if done:
        last = spark.read.schema(ROUND_COLUMNS).parquet(round_path(state_dir, r)).collect()
        current = sorted(((x["start_center"], x["center"]) for x in last), key=lambda c: c[1])
        if not current or last[0]["stable"]:
            return r
    if r >= max_rounds:
        return r
    # Recomputed from the source if an executor holding them is lost.
    counts = points.groupBy("value").agg(F.count(F.lit(1)).alias("n")).persist()
    total = F.sum(F.col("value").cast("decimal(20,0)") * F.col("n")).cast("double")
    while r < max_rounds and current:
        origin = {}
        for start, center in current:
            origin.setdefault(center, start)
        stats = counts.groupBy(nearest_center("value", [c for _, c in current]).alias("old")).agg(
            (total / F.sum("n")).alias("center"), F.sum("n").alias("n_points"))
        rows = sorted(stats.collect(), key=lambda x: x["old"])
        moved = [(origin[x["old"]], x["center"]) for x in rows]
        stable = moved == current
        r += 1
        spark.createDataFrame(
            [(start, center, x["n_points"], stable) for (start, center), x in zip(moved, rows)], ROUND_COLUMNS,
        ).coalesce(1).write.mode("overwrite").parquet(round_path(state_dir, r))
        current = moved
        if stable:
            break
    counts.unpersist()
    return r


def kmeans_rounds(spark: SparkSession, state_dir: str) -> DataFrame:
    """``round, start_center, center, n_points, stable`` of every finished round under ``state_dir``."""
    paths = [round_path(state_dir, r) for r in finished_rounds(spark, state_dir)]
    columns = ROUND_COLUMNS + ", round int"
    saved = (spark.read.option("basePath", state_dir).schema(columns).parquet(*paths) if paths
             else spark.createDataFrame([], columns))
    return saved.select("round", "start_center", "center", "n_points", "stable")


def kmeans_converged(spark: SparkSession, points: DataFrame, state_dir: str,
                     centers: Sequence[float] = DEFAULT_CENTERS, max_rounds: int = 100) -> DataFrame:
    """``center, n_points, rounds`` once no center moves (see :func:`run_kmeans`)."""
    last = run_kmeans(spark, points, state_dir, centers, max_rounds)
    return kmeans_rounds(spark, state_dir).where(F.col("round") == last).select(
        "center", "n_points", F.col("round").alias("rounds"))
