"""Results over a folder of landing tables.

Each function takes ``(spark, data_dir)``, where ``data_dir`` holds the
landing tables as ``<name>.parquet`` (columns ``line_id, file_name,
landed_at, line``), reads what it needs and returns the result DataFrame.
Most return a lazy plan; the ones that must know something first run
Spark jobs before returning: itemset jobs count the baskets (and FP-growth
fits), k-means runs its rounds, the classifier fits and saves its model,
and the heavy-hitter sketch writes its merged summaries. Only scalars and
bounded results (centres, level sizes, allowed items) reach the driver.
Parameters carry the defaults the jobs are run with.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.operators import calls as C
from tallyframe.operators import files, forecast, images, network, prices, sequences
from tallyframe.operators import itemsets as I
from tallyframe.operators import joins as J
from tallyframe.operators import learning as L
from tallyframe.operators import points as P
from tallyframe.operators import sketches as K
from tallyframe.operators import stats as S
from tallyframe.operators import transactions as T
from tallyframe.plans.ingest import read_typed_tables, write_typed_tables
from tallyframe.session import checkpoint_root, lasting_root, path_exists
from tallyframe.sources import readers as R
from tallyframe.sources.lines import load_line_table
from tallyframe.sources.state import finished_rounds, round_path

LANDING_TABLES = ("order_item_lines", "basket_lines", "group_value_lines", "point_lines",
                  "pixel_lines", "call_lines", "food_lines")

# Query point, support and combination size the jobs use unless told otherwise.
QUERY_POINT = 10
MIN_SUPPORT = 0.01
COMBINATION_SIZE = 2


def lines(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The landing table ``name`` from ``data_dir``."""
    return load_line_table(spark, f"{data_dir.rstrip('/')}/{name}.parquet")


def _orders(spark, d):
    return R.order_item_rows(lines(spark, d, "order_item_lines"))


def _calls(spark, d, with_landed_at=False):
    return R.call_records(lines(spark, d, "call_lines"), with_landed_at=with_landed_at)


def _call_lines_as_read(spark, d, with_landed_at=False):
    """Valid call rows with reloads still in; the operators narrow, then dedupe."""
    return R.call_records(lines(spark, d, "call_lines"), with_landed_at=with_landed_at, dedupe=False)


def _points(spark, d):
    return R.point_rows(lines(spark, d, "point_lines"))


def _baskets(spark, d):
    return R.basket_rows(lines(spark, d, "basket_lines"))


def _food(spark, d):
    return R.food_tagged_rows(lines(spark, d, "food_lines"))


# --- typed tables -------------------------------------------------------------------

def order_item_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return _orders(spark, data_dir)


def group_value_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.group_value_rows(lines(spark, data_dir, "group_value_lines"))


def point_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return _points(spark, data_dir)


def pixel_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.pixel_cells(lines(spark, data_dir, "pixel_lines"))


def call_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return _calls(spark, data_dir)


def food_tagged_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return _food(spark, data_dir)


def basket_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return _baskets(spark, data_dir)


def rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.rejected_lines({name: lines(spark, data_dir, name) for name in LANDING_TABLES})


def typed_table_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all typed tables and the quarantine under the checkpoint folder; their rows as read back."""
    target = f"{checkpoint_root(spark)}/typed-{uuid.uuid4().hex}"
    write_typed_tables({name: lines(spark, data_dir, name) for name in LANDING_TABLES}, target)
    return read_typed_tables(spark, target, list(LANDING_TABLES))


def delivered_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every delivered file with the first file of its table that has the same content."""
    checkpoint_root(spark)
    return files.delivered_files({name: lines(spark, data_dir, name) for name in LANDING_TABLES})


# --- transactions -------------------------------------------------------------------

def txn_item_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.txn_item_ranking(_orders(spark, data_dir))


def item_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.item_counts(_orders(spark, data_dir))


def item_line_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.item_line_costs(_orders(spark, data_dir))


def txn_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.txn_cost(_orders(spark, data_dir))


def txn_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.txn_summary(_orders(spark, data_dir))


def repeated_item_index(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.repeated_item_index(R.first_tab_item_rows(lines(spark, data_dir, "order_item_lines")))


def item_txn_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.item_txn_counts(_orders(spark, data_dir))


def txn_feed_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.txn_feed_reconciliation(_orders(spark, data_dir), _baskets(spark, data_dir))


def top_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.top_items(_orders(spark, data_dir), 20)


def approx_item_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    return K.heavy_hitters(_orders(spark, data_dir), "item", 0.001, 0.0005)


def order_item_frequent_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    return I.frequent_itemsets(T.txn_baskets(_orders(spark, data_dir)), MIN_SUPPORT)


def purchase_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    checkpoint_root(spark)
    return sequences.purchase_sequences(_orders(spark, data_dir), MIN_SUPPORT)


# --- grouped readings and pixels -------------------------------------------------------

def group_mean_median(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.group_mean_median(group_value_rows(spark, data_dir))


def approx_group_median(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.approx_group_median(group_value_rows(spark, data_dir))


def group_outliers(spark: SparkSession, data_dir: str, k: float = 5) -> DataFrame:
    """Readings farther from their group's median than ``k`` times the group's median distance."""
    checkpoint_root(spark)
    return S.group_outliers(group_value_rows(spark, data_dir), k)


def equalized_images(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Write the equalized images to ``target`` (or under the checkpoint folder); their lines as read back."""
    target = target or f"{checkpoint_root(spark)}/equalized-{uuid.uuid4().hex}"
    checkpoint_root(spark)
    images.equalized_images(lines(spark, data_dir, "pixel_lines")).write.parquet(target)
    return spark.read.parquet(target)


def image_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The connected bright areas of every image."""
    checkpoint_root(spark)
    return images.image_regions(lines(spark, data_dir, "pixel_lines"))


def pixel_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.dense_histogram(pixel_cells(spark, data_dir).select("value"))


def per_file_pixel_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.per_file_histogram(pixel_cells(spark, data_dir))


def approx_pixel_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.approx_percentiles(pixel_cells(spark, data_dir))


# --- points ------------------------------------------------------------------------------

def nearest_centers(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.nearest_centers(_points(spark, data_dir))


def center_update_step(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.center_update_step(_points(spark, data_dir))


def cluster_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.cluster_sizes(_points(spark, data_dir))


def point_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.point_distances(_points(spark, data_dir), QUERY_POINT)


def distance_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.distance_groups(_points(spark, data_dir), QUERY_POINT)


def distance_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.distance_counts(_points(spark, data_dir), QUERY_POINT)


def kmeans_converged(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Converged k-means; round state goes under ``state_dir`` or the checkpoint folder."""
    state = state_dir or f"{checkpoint_root(spark)}/kmeans-{uuid.uuid4().hex}"
    return P.kmeans_converged(spark, _points(spark, data_dir), state)


def kmeans_resume(spark: SparkSession, data_dir: str, stop_after: int = 3, state_dir: str | None = None) -> DataFrame:
    """Every round of k-means that stops after a given round and is resumed from its saved rounds."""
    state = state_dir or f"{checkpoint_root(spark)}/kmeans-{uuid.uuid4().hex}"
    stopped = P.run_kmeans(spark, _points(spark, data_dir), state, max_rounds=stop_after)
    P.run_kmeans(spark, _points(spark, data_dir), state)
    return P.kmeans_rounds(spark, state).select(
        "round", F.col("start_center").cast("int").alias("start_center"), "center", "n_points",
        (F.col("round") > stopped).alias("resumed"))


# --- calls --------------------------------------------------------------------------------

def std_call_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.std_call_minutes(_call_lines_as_read(spark, data_dir), dedupe=True)


def heavy_std_callers(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.heavy_std_callers(_call_lines_as_read(spark, data_dir), dedupe=True)


def caller_daily_std_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.caller_daily_std_minutes(_call_lines_as_read(spark, data_dir), dedupe=True)


def caller_callee_std_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.caller_callee_std_minutes(_call_lines_as_read(spark, data_dir), dedupe=True)


def call_minutes_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.call_minutes_histogram(_call_lines_as_read(spark, data_dir), dedupe=True)


def hourly_call_load(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.hourly_call_load(_call_lines_as_read(spark, data_dir), dedupe=True)


def distinct_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.distinct_calls(_calls(spark, data_dir))


def peak_concurrent_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.peak_concurrent_calls(_call_lines_as_read(spark, data_dir))


def overlapping_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.overlapping_calls(distinct_calls(spark, data_dir))


def subscriber_rank(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Rank of every number; rounds go under ``state_dir`` or the checkpoint folder."""
    state = state_dir or f"{checkpoint_root(spark)}/ranks-{uuid.uuid4().hex}"
    checkpoint_root(spark)
    return network.subscriber_rank(spark, _call_lines_as_read(spark, data_dir), state)


def call_load_forecast(spark: SparkSession, data_dir: str, origin: dt.datetime = dt.datetime(2023, 3, 25)) -> DataFrame:
    """Calls in each hour of the week from ``origin`` on, as forecast from earlier calls and as they were."""
    checkpoint_root(spark)
    return forecast.forecast_calls(_call_lines_as_read(spark, data_dir), origin)


def late_call_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.late_call_lines(_call_lines_as_read(spark, data_dir, with_landed_at=True), dedupe=True)


def approx_distinct_callees(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.approx_distinct_callees(_call_lines_as_read(spark, data_dir), dedupe=True)


def _fit_flag_model(spark: SparkSession, data_dir: str, model_dir: str | None) -> str:
    """Fit the flag model to a new folder and return its path; one under the checkpoint folder is noted as the data's latest."""
    root = lasting_root(spark)
    path = model_dir or f"{root}/flag-model-{uuid.uuid4().hex}"
    L.fit_flag_model(_calls(spark, data_dir), path)
    if not model_dir:
        name = _flag_model_name(data_dir)
        last = finished_rounds(spark, root, name)[-1:] or [0]
        spark.createDataFrame([(path,)], "path string").coalesce(1).write.parquet(round_path(root, last[0] + 1, name))
    return path


def _flag_model_name(data_dir: str) -> str:
    return "flag-model-of-" + hashlib.sha256(data_dir.rstrip("/").encode()).hexdigest()[:16]


def _saved_flag_model(spark: SparkSession, data_dir: str, model_dir: str | None) -> str | None:
    """The model in ``model_dir``, or the one last fitted for the data folder, if there is one."""
    if model_dir:
        return model_dir if path_exists(spark, model_dir) else None
    root, name = lasting_root(spark), _flag_model_name(data_dir)
    saved = finished_rounds(spark, root, name)
    return spark.read.parquet(round_path(root, saved[-1], name)).first()["path"] if saved else None


def std_flag_classifier(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """Fit (and save) the flag model on calls whose line_id does not end in 0; score the rest."""
    return L.score_held_out(_calls(spark, data_dir), _fit_flag_model(spark, data_dir, model_dir))


def std_flag_scoring(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """Predict every call's flag with the saved model; it is fitted first only where none is saved yet.

    Without ``model_dir`` that is the model last fitted for this data folder, also by an earlier
    session with the same ``spark.checkpoint.dir``.
    """
    path = _saved_flag_model(spark, data_dir, model_dir) or _fit_flag_model(spark, data_dir, model_dir)
    return L.score_flags(_calls(spark, data_dir), path)


# --- food joins ----------------------------------------------------------------------------

def one_value_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    return J.one_value_per_key(_food(spark, data_dir))


def food_left_join(spark: SparkSession, data_dir: str) -> DataFrame:
    return J.left_join(R.food_int_rows(lines(spark, data_dir, "food_lines")))


def food_right_join(spark: SparkSession, data_dir: str) -> DataFrame:
    return J.right_join(_food(spark, data_dir))


def food_inner_join(spark: SparkSession, data_dir: str) -> DataFrame:
    return J.inner_join(R.food_space_rows(lines(spark, data_dir, "food_lines")))


def food_full_join(spark: SparkSession, data_dir: str) -> DataFrame:
    return J.full_join(_food(spark, data_dir))


def food_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return J.food_revenue(R.food_int_rows(lines(spark, data_dir, "food_lines")))


def food_price_history(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Write every dish's prices over time to ``target`` (or under the checkpoint folder); the rows as read back."""
    target = target or f"{checkpoint_root(spark)}/price-history-{uuid.uuid4().hex}"
    checkpoint_root(spark)
    food = lines(spark, data_dir, "food_lines")
    resends = files.delivered_files({"food_lines": food}).where("file_name != original_file")
    rows = R.food_int_rows(food, keep=("file_name", "landed_at")).where(F.col("tag") == J.PRICE_TAG)
    prices.price_history(rows, resends).write.parquet(target)
    return spark.read.parquet(target)


# --- itemsets -----------------------------------------------------------------------------

def basket_total(spark: SparkSession, data_dir: str) -> DataFrame:
    return I.basket_total(_baskets(spark, data_dir))


def frequent_single_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return I.frequent_single_items(_baskets(spark, data_dir), MIN_SUPPORT)


def basket_combinations(spark: SparkSession, data_dir: str) -> DataFrame:
    return I.basket_combinations(_baskets(spark, data_dir), COMBINATION_SIZE)


def pruned_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    baskets = _baskets(spark, data_dir)
    pairs = I.frequent_level(baskets, MIN_SUPPORT, 2)
    return I.pruned_candidates(baskets, pairs, 3)


def frequent_level(spark: SparkSession, data_dir: str) -> DataFrame:
    return I.frequent_level(_baskets(spark, data_dir), MIN_SUPPORT, COMBINATION_SIZE)


def frequent_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    return I.frequent_itemsets(_baskets(spark, data_dir), MIN_SUPPORT)


def approx_frequent_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    checkpoint_root(spark)
    return I.approx_frequent_itemsets(_baskets(spark, data_dir), MIN_SUPPORT, 0.002)


def high_value_itemsets(spark: SparkSession, data_dir: str, min_share: float = 0.02) -> DataFrame:
    """Itemsets that make up at least ``min_share`` of what all baskets cost."""
    checkpoint_root(spark)
    return I.high_value_itemsets(_baskets(spark, data_dir), T.item_cost, min_share)


def _mined_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """The frequent itemsets, written to the checkpoint folder for results that read them several times."""
    checkpoint_root(spark)
    return frequent_itemsets(spark, data_dir).checkpoint()


def association_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    n = I.count_baskets(_baskets(spark, data_dir))
    return I.association_rules(_mined_once(spark, data_dir), n, 0.5)


def maximal_frequent_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    return I.maximal_itemsets(_mined_once(spark, data_dir))


def basket_item_recommender(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.basket_item_recommender(_baskets(spark, data_dir), MIN_SUPPORT)
