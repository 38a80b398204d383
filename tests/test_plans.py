"""Physical plans: filters and columns reach the scan, readers do not shuffle,
and the hot paths carry no Python."""

from __future__ import annotations

from tallyframe.operators import calls as C
from tallyframe.operators import points as P
from tallyframe.plans import landing
from tallyframe.sources import readers as R
from tallyframe.sources.lines import load_line_table


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scan_reads_only_needed_columns(spark, sf001):
    lines = load_line_table(spark, f"{sf001}/point_lines.parquet")
    text = plan(P.nearest_centers(R.point_rows(lines)))
    assert "ReadSchema: struct<line_id:bigint,line:string>" in text


def test_readers_and_row_operators_do_not_shuffle(spark, sf0001):
    for name in ("point_rows", "pixel_cells", "basket_rows", "food_tagged_rows", "nearest_centers",
                 "point_distances", "basket_combinations"):
        df = getattr(landing, name)(spark, sf0001)
        text = plan(df)
        assert "hashpartitioning" not in text, name


def test_no_python_in_the_batch_jobs(spark, sf0001):
    for name in ("txn_item_ranking", "txn_cost", "group_mean_median", "heavy_std_callers", "food_full_join",
                 "pixel_histogram", "distance_groups", "repeated_item_index"):
        text = plan(getattr(landing, name)(spark, sf0001))
        assert "Python" not in text and "ArrowEval" not in text, name


def test_repeated_lines_dedupe_by_hash_aggregate(spark, sf0001):
    text = plan(landing.order_item_rows(spark, sf0001))
    assert "SortAggregate" not in text and "HashAggregate" in text


def test_aggregations_combine_before_the_shuffle(spark, sf0001):
    text = plan(C.heavy_std_callers(R.call_records(landing.lines(spark, sf0001, "call_lines"))))
    assert text.count("HashAggregate") >= 2 and "partial_sum" in text


def test_two_branch_jobs_scan_their_table_once(spark, sf0001):
    for name in ("group_mean_median", "pixel_histogram", "call_minutes_histogram"):
        df = getattr(landing, name)(spark, sf0001)
        df.collect()
        final = df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
        assert final.count("FileScan") == 1, name


def test_last_value_food_joins_need_no_join(spark, sf0001):
    for name in ("food_full_join", "food_left_join", "food_inner_join"):
        text = plan(getattr(landing, name)(spark, sf0001))
        assert "Join" not in text, name
        assert text.count("FileScan") == 1, name
