"""Text folders in, ordered text reports out, on small made-up input files."""

from __future__ import annotations

import glob
import os

import pytest

from tallyframe.plans import reports as RP


def write_files(folder: str, files: dict[str, str]) -> str:
    os.makedirs(folder, exist_ok=True)
    for name, text in files.items():
        with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as fh:
            fh.write(text)
    return folder


def report_lines(folder: str) -> list[str]:
    out = []
    for part in sorted(glob.glob(os.path.join(folder, "part-*"))):
        with open(part, encoding="utf-8") as fh:
            out.extend(fh.read().split("\n")[:-1])
    return out


def test_ranking_report_layout_and_order(spark, scratch):
    src = write_files(f"{scratch}/in", {
        "a.txt": "t02\teggs\nt01\tmilk bottle\r\nt01\teggs\n",
        "b.txt": "t01\teggs\nt01 bad line\nt10\tsoda",     # no final newline
    })
    RP.txn_item_ranking_report(spark, src, f"{scratch}/out")
    assert report_lines(f"{scratch}/out") == [
        "t01\t[eggs, 2] [milk bottle, 1]", "t02\t[eggs, 1]", "t10\t[soda, 1]"]
    with pytest.raises(Exception):
        RP.txn_item_ranking_report(spark, src, f"{scratch}/out")


def test_cost_and_stats_layouts(spark, scratch):
    src = write_files(f"{scratch}/orders", {"o.txt": "t1\tab c\nt1\tde*\nt2\teggs\n"})
    RP.txn_cost_report(spark, src, f"{scratch}/cost")
    assert report_lines(f"{scratch}/cost") == ["t1\t4.6", "t2\t4.0"]
    groups = write_files(f"{scratch}/groups", {"g.txt": "g1\t5\ng1\t8\ng2\t10\ng2\t10\ng2\t11\ng3\t1\ng3\t2\n"})
    RP.group_mean_median_report(spark, groups, f"{scratch}/stats")
    assert report_lines(f"{scratch}/stats") == ["g1\t6.50\t6.50", "g2\t10.33\t10", "g3\t1.50\t1.50"]


def test_point_reports(spark, scratch):
    src = write_files(f"{scratch}/pts", {"p.txt": "p1\t8\np2\t18\np3\t30\np10\t4\np2\t12\n"})
    RP.center_update_step_report(spark, src, f"{scratch}/step")
    assert report_lines(f"{scratch}/step") == ["4\t6.0\tp1 p10", "12\t15.0\tp2 p2", "24\t30.0\tp3"]
    RP.distance_groups_report(spark, src, f"{scratch}/dist", query=10)
    assert report_lines(f"{scratch}/dist") == ["2\tp1 p2", "6\tp10", "8\tp2", "20\tp3"]


def test_histogram_and_caller_reports(spark, scratch):
    src = write_files(f"{scratch}/img", {"a.txt": "3 1\n1 x -2\n", "b.txt": "5\n"})
    RP.pixel_histogram_report(spark, src, f"{scratch}/hist")
    assert report_lines(f"{scratch}/hist") == ["0\t0", "1\t2", "2\t0", "3\t1", "4\t0", "5\t1"]
    # Made-up phone numbers and calls, for the test only.
    calls = write_files(f"{scratch}/cdr", {"c.txt": (
        "7310042211|1|2023-01-16 08:00:00|2023-01-16 08:50:59|1\n"
        "7310042211|1|2023-01-16 09:00:00|2023-01-16 09:11:00|1\n"
        "2040608101|1|2023-01-16 08:00:00|2023-01-16 09:00:00|1\n"
        "2040608101|1|2023-01-16 10:00:00|2023-01-16 11:00:00|0\n")})
    RP.heavy_std_callers_report(spark, calls, f"{scratch}/heavy")
    assert report_lines(f"{scratch}/heavy") == ["7310042211\t61"]


def test_join_reports(spark, scratch):
    # Made-up menus: a dish without a quantity, one without a price, one that is repriced and counted again in another file.
    src = write_files(f"{scratch}/food", {
        "1.txt": "FoodQuantity Borscht 120\nFoodPrice Ramen 31\nFoodQuantity Ramen 17\nFoodPrice Arepa 70\nFoodPrice Ramen -1\n",
        "2.txt": "FoodQuantity Ramen 60\nFoodPrice Dosa 46\nFoodQuantity Dosa 25\n",
    })
    RP.food_left_join_report(spark, src, f"{scratch}/left")
    assert report_lines(f"{scratch}/left") == ["Arepa 70 \t", "Dosa 46 25\t", "Ramen -1 60\t"]
    RP.food_right_join_report(spark, src, f"{scratch}/right")
    right = report_lines(f"{scratch}/right")
    assert sorted(right) == ["Borscht\tnull\t120", "Dosa\t46\t25", "Ramen\t31\t17", "Ramen\t31\t60"]
    assert [line.split("\t")[0] for line in right] == ["Borscht", "Dosa", "Ramen", "Ramen"]
    RP.food_inner_join_report(spark, src, f"{scratch}/inner")
    assert report_lines(f"{scratch}/inner") == ["Dosa 46 25", "Ramen -1 60"]
    RP.food_full_join_report(spark, src, f"{scratch}/full")
    assert report_lines(f"{scratch}/full") == ["Arepa\t70\tnull", "Borscht\tnull\t120", "Dosa\t46\t25", "Ramen\t-1\t60"]


def test_itemset_report_round_trip_and_overwrite(spark, scratch):
    src = write_files(f"{scratch}/baskets", {"b.txt": "t1\trye figs nuts\nt2\tfigs nuts\n\nt3\tfigs\n"})
    out = f"{scratch}/items"
    RP.frequent_itemsets_report(spark, src, out, 0.5)
    lines = report_lines(out)
    assert lines == sorted(lines)
    assert lines == ["figs\t3", "figs nuts\t2", "nuts\t2"]
    with pytest.raises(Exception):
        RP.frequent_itemsets_report(spark, src, out, 0.5)
    RP.frequent_itemsets_report(spark, src, out, 0.3, overwrite=True)
    back = sorted((tuple(r["items"]), r["freq"]) for r in RP.reload_itemsets(spark, out).collect())
    assert (("figs", "nuts", "rye"), 1) in back
    with pytest.raises(ValueError):
        RP.frequent_itemsets_report(spark, src, f"{scratch}/bad", 1.2)
    empty = write_files(f"{scratch}/none", {"e.txt": "\n\n"})
    with pytest.raises(ValueError):
        RP.frequent_itemsets_report(spark, empty, f"{scratch}/empty", 0.5)


def test_inverted_index_report(spark, scratch):
    src = write_files(f"{scratch}/orders", {"o.txt": " t1\tbread \nt2\tbread\nt1\tbread\nt3\tsoda\tcan\nt4\tsoda\tcan\nt5 x\n"})
    RP.repeated_item_index_report(spark, src, f"{scratch}/index")
    assert report_lines(f"{scratch}/index") == ["bread\tt1\tt2", "soda\tcan\tt3\tt4"]


def test_report_is_ordered_across_part_files(spark, scratch):
    # Made-up transactions spread over several files so the sort spans several tasks.
    files = {f"f{i}.txt": "".join(f"t{(i * 7919 + j * 104729) % 997:03d}\titem{j % 13}\n" for j in range(400))
             for i in range(4)}
    src = write_files(f"{scratch}/many", files)
    key = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(key)
    spark.conf.set(key, "false")
    try:
        RP.txn_cost_report(spark, src, f"{scratch}/costs")
    finally:
        spark.conf.set(key, before)
    parts = glob.glob(os.path.join(f"{scratch}/costs", "part-*"))
    keys = [line.split("\t")[0] for line in report_lines(f"{scratch}/costs")]
    assert len(parts) > 1
    assert keys == sorted(keys) and len(keys) == len(set(keys))


def test_scan_order_follows_file_name_then_position(spark, scratch):
    from tallyframe.sources.lines import scan_lines

    # Made-up files of different sizes, so split packing would reorder them.
    src = write_files(f"{scratch}/ordered", {"a.txt": "a1\na2\n", "b.txt": "b1\nb2\nb3 long line here\n",
                                             "c.txt": "c1\n"})
    lines = scan_lines(spark, src, with_order=True)
    got = [r["line"] for r in lines.orderBy("seq").collect()]
    assert got == ["a1", "a2", "b1", "b2", "b3 long line here", "c1"]
    assert lines.select("line_id").distinct().count() == 6


def test_food_reports_take_last_in_file_name_order(spark, scratch):
    # Made-up menu files; the later-named one is larger, so split packing reads it first.
    filler = "".join(f"FoodRating Dish{i} {i}\n" for i in range(200))
    src = write_files(f"{scratch}/menus", {"a.txt": "FoodPrice Tagine 52\nFoodQuantity Tagine 14\n",
                                           "b.txt": filler + "FoodPrice Tagine 57\nFoodQuantity Tagine 15\n"})
    RP.food_full_join_report(spark, src, f"{scratch}/full")
    assert report_lines(f"{scratch}/full") == ["Tagine\t57\t15"]
    RP.food_right_join_report(spark, src, f"{scratch}/right")
    assert sorted(report_lines(f"{scratch}/right")) == ["Tagine\t52\t14", "Tagine\t52\t15"]
