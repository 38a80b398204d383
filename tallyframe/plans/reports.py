"""Text-in, report-out jobs.

Each job reads a folder (or file, or glob) of delivered text lines, applies
the table's reading rules, computes its result and writes a text report:
one line per result row in key order across ordered part files. A job
fails when the output folder exists unless ``mode='overwrite'`` is passed
(the itemset report is the one meant to be rerun in place). The food joins
take "first" and "last" in file-name order, then position in the file.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from tallyframe.functions.text import java_double_text
from tallyframe.operators import calls as C
from tallyframe.operators import itemsets as I
from tallyframe.operators import joins as J
from tallyframe.operators import points as P
from tallyframe.operators import stats as S
from tallyframe.operators import transactions as T
from tallyframe.sources import readers as R
from tallyframe.sources.lines import scan_lines
from tallyframe.sources.sinks import write_report

TAB = "\t"


def _num(c: str) -> Column:
    """A number as text: integers plainly, doubles in shortest round-trip form ('92.0')."""
    return java_double_text(c)


def _or_null(c: str) -> Column:
    return F.coalesce(F.col(c).cast("string"), F.lit("null"))


def two_decimals(c: str) -> Column:
    return F.format_string("%.2f", F.col(c))


def whole_or_two_decimals(c: str) -> Column:
    """A whole number without decimals ('10'), else two decimals ('6.50')."""
    x = F.col(c)
    return F.when(x == F.floor(x), F.floor(x).cast("bigint").cast("string")).otherwise(F.format_string("%.2f", x))


def txn_item_ranking_report(spark: SparkSession, input_path: str, output_path: str, mode: str = "errorifexists"):
    """``txn<TAB>[item, n] [item, n] ...`` per transaction, ordered by txn_id."""
    ranked = T.txn_item_ranking(R.order_item_rows(scan_lines(spark, input_path)))
    groups = F.array_join(F.transform("items", lambda s: F.format_string("[%s, %d]", s["item"], s["count"])), " ")
    write_report(ranked, output_path, F.concat_ws(TAB, "txn_id", groups), ["txn_id"], mode)


def txn_cost_report(spark: SparkSession, input_path: str, output_path: str, mode: str = "errorifexists"):
    """``txn<TAB>cost`` per transaction, ordered by txn_id."""
    cost = T.txn_cost(R.order_item_rows(scan_lines(spark, input_path)))
    write_report(cost, output_path, F.concat_ws(TAB, "txn_id", _num("cost")), ["txn_id"], mode)


def repeated_item_index_report(spark: SparkSession, input_path: str, output_path: str,
                               mode: str = "errorifexists"):
    """``item<TAB>txn<TAB>txn ...`` for items in two or more transactions, ordered by item."""
    index = T.repeated_item_index(R.first_tab_item_rows(scan_lines(spark, input_path)))
    write_report(index, output_path, F.concat_ws(TAB, "item", F.array_join("txn_ids", TAB)), ["item"], mode)


def group_mean_median_report(spark: SparkSession, input_path: str, output_path: str,
                             mode: str = "errorifexists"):
    """``label<TAB>mean<TAB>median`` with two decimals, a whole median without any."""
    stats = S.group_mean_median(R.group_value_rows(scan_lines(spark, input_path)))
    line = F.concat_ws(TAB, "label", two_decimals("mean"), whole_or_two_decimals("median"))
    write_report(stats, output_path, line, ["label"], mode)


def center_update_step_report(spark: SparkSession, input_path: str, output_path: str,
                              centers=P.DEFAULT_CENTERS, mode: str = "errorifexists"):
    """``center<TAB>mean<TAB>p p p`` per non-empty cluster, ordered by center."""
    step = P.center_update_step(R.point_rows(scan_lines(spark, input_path)), centers)
    line = F.concat_ws(TAB, _num("center"), _num("new_center"), F.array_join("members", " "))
    write_report(step, output_path, line, ["center"], mode)


def distance_groups_report(spark: SparkSession, input_path: str, output_path: str, query: int,
                           mode: str = "errorifexists"):
    """``distance<TAB>p p p`` per distance from the required query point, nearest first."""
    groups = P.distance_groups(R.point_rows(scan_lines(spark, input_path)), query)
    line = F.concat_ws(TAB, _num("distance"), F.array_join("members", " "))
    write_report(groups, output_path, line, ["distance"], mode)


def pixel_histogram_report(spark: SparkSession, input_path: str, output_path: str, mode: str = "errorifexists"):
    """``value<TAB>count`` for every value from 0 to the largest, zero-filled."""
    hist = S.dense_histogram(R.pixel_cells(scan_lines(spark, input_path)).select("value"))
    write_report(hist, output_path, F.concat_ws(TAB, _num("value"), _num("count")), ["value"], mode)


def heavy_std_callers_report(spark: SparkSession, input_path: str, output_path: str,
                             mode: str = "errorifexists"):
    """``caller<TAB>minutes`` for callers over 60 long-distance minutes, ordered by caller."""
    heavy = C.heavy_std_callers(R.call_records(scan_lines(spark, input_path)))
    write_report(heavy, output_path, F.concat_ws(TAB, "caller", _num("minutes")), ["caller"], mode)


def food_left_join_report(spark: SparkSession, input_path: str, output_path: str, mode: str = "errorifexists"):
    """``key price quantity<TAB>`` per priced key; a missing quantity leaves the field empty."""
    joined = J.left_join(R.food_int_rows(scan_lines(spark, input_path, with_order=True)), order="seq")
    line = F.concat(F.col("key"), F.lit(" "), _num("price"), F.lit(" "),
                    F.coalesce(_num("quantity"), F.lit("")), F.lit(TAB))
    write_report(joined, output_path, line, ["key"], mode)


def food_right_join_report(spark: SparkSession, input_path: str, output_path: str, mode: str = "errorifexists"):
    """``key<TAB>price<TAB>quantity`` per quantity row, a missing price printed as null."""
    joined = J.right_join(R.food_tagged_rows(scan_lines(spark, input_path, with_order=True)), order="seq")
    line = F.concat_ws(TAB, "key", _or_null("price"), "quantity")
    write_report(joined, output_path, line, ["key"], mode)


def food_inner_join_report(spark: SparkSession, input_path: str, output_path: str, mode: str = "errorifexists"):
    """``key price quantity`` for keys with both sides, ordered by key."""
    joined = J.inner_join(R.food_space_rows(scan_lines(spark, input_path, with_order=True)), order="seq")
    write_report(joined, output_path, F.concat_ws(" ", "key", "price", "quantity"), ["key"], mode)


def food_full_join_report(spark: SparkSession, input_path: str, output_path: str, mode: str = "errorifexists"):
    """``key<TAB>price<TAB>quantity`` for keys on either side, missing values printed as null."""
    joined = J.full_join(R.food_tagged_rows(scan_lines(spark, input_path, with_order=True)), order="seq")
    write_report(joined, output_path, F.concat_ws(TAB, "key", _or_null("price"), _or_null("quantity")), ["key"], mode)


def itemset_line() -> Column:
    return F.concat_ws(TAB, F.array_join("items", " "), _num("freq"))


def frequent_itemsets_report(spark: SparkSession, input_path: str, output_path: str, min_support: float,
                             overwrite: bool = False):
    """``item item ...<TAB>count`` for every frequent itemset, ordered by that text.

    The support is checked and the baskets counted (failing when there are
    none) before any mining; an existing output is replaced only when
    ``overwrite`` is set.
    """
    I.check_support(min_support)
    found = I.frequent_itemsets(R.basket_rows(scan_lines(spark, input_path)), min_support)
    write_itemset_report(found, output_path, overwrite)


def write_itemset_report(itemsets, output_path: str, overwrite: bool = False):
    """Write ``items, freq`` rows as ``item item ...<TAB>count`` lines, ordered by that text."""
    write_report(itemsets.withColumn("text", itemset_line()), output_path, F.col("text"), ["text"],
                 "overwrite" if overwrite else "errorifexists")


def reload_itemsets(spark: SparkSession, report_path: str):
    """``items, freq`` read back from a folder written by :func:`frequent_itemsets_report`."""
    return R.read_itemsets(scan_lines(spark, report_path))
