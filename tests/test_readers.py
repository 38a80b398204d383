"""Reading rules of every landing table.

All lines here are made up for the tests, including the deliberately
malformed ones and the phone-number-like fields.
"""

from __future__ import annotations

import datetime as dt

from tallyframe.sources import readers as R
from tests.conftest import make_lines


def _rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_order_item_rows_dialect(spark):
    lines = make_lines(spark, [
        "t1\tmilk bottle",        # kept
        "t1 eggs",                # space instead of tab: dropped
        "t2\teggs\t",             # trailing tab: kept
        "\tbread",                # leading tab: empty txn
        "t3\tbread\tgift",        # third field: dropped
        "t3\t\tbread",            # doubled tab: dropped
        "t4\t  Crème*  \r",       # padding and CR trimmed, text kept
        "",                       # empty line
        "t5\t茶 a*",
    ])
    got = _rows(R.order_item_rows(lines), "line_id", "txn_id", "item")
    assert got == [(1, "t1", "milk bottle"), (3, "t2", "eggs"), (4, "", "bread"), (7, "t4", "Crème*"),
                   (9, "t5", "茶 a*")]


def test_order_item_rows_repeated_line_id_counts_once(spark):
    lines = make_lines(spark, [(1, "t1\ta"), (1, "t1\ta"), (2, "t1\ta")])
    assert R.order_item_rows(lines).count() == 2


def test_first_tab_reading_keeps_inner_tabs(spark):
    lines = make_lines(spark, ["  t1\ta\tb  ", "t2 a", "t3\ta"])
    assert _rows(R.first_tab_item_rows(lines), "txn_id", "item") == [("t1", "a\tb"), ("t3", "a")]


def test_group_value_rows(spark):
    lines = make_lines(spark, [
        "g1\t 42", "g1\t+7", "g1\t4.5", "g1\tabc", "g1\t", "g1\t99999999999", "g1\t４２",
        " G1 \t-2147483648 \r", "g1 5", "g2\t2147483647\t",
    ])
    got = _rows(R.group_value_rows(lines), "label", "value")
    assert got == [("G1", -2147483648), ("g1", 7), ("g1", 42), ("g2", 2147483647)]


def test_point_rows_strict(spark):
    lines = make_lines(spark, [" p1\t7 ", "p2\t 7", "p3\t+7", "p4\t-0", "p5\t7.0", "p6\tx7", "p7\t3000000000",
                               "p8 7", "p1\t8\r"])
    got = _rows(R.point_rows(lines), "line_id", "label", "value")
    assert got == [(1, "p1", 7), (3, "p3", 7), (4, "p4", 0), (9, "p1", 8)]


def test_pixel_cells(spark):
    lines = make_lines(spark, ["  1 2\t\t3  ", "4 NaN 255.0 0x1F -1", "99999999999 ５ 7", "", "8  9\r"])
    got = _rows(R.pixel_cells(lines), "line_id", "position", "value")
    assert got == [(1, 0, 1), (1, 1, 2), (1, 2, 3), (2, 0, 4), (2, 4, -1), (3, 2, 7), (5, 0, 8), (5, 1, 9)]
    rejected = _rows(R.rejected_pixel_lines(lines), "line_id", "reason")
    assert rejected == [(2, "bad_token"), (3, "bad_token"), (4, "no_cells")]


def test_call_records(spark):
    lines = make_lines(spark, [
        "111|222|2023-01-01 10:00:00|2023-01-01 10:05:30|1",
        " 111|222|2023-01-01 10:00:00|2023-01-01 10:05:30| 1 ",   # leading space kept in caller
        "111|222|2023-02-30 10:00:00|2023-02-30 10:05:00|1",      # no such day
        "111|222|2023-01-01 24:00:00|2023-01-02 00:05:00|1",      # hour 24
        "111|222|2023-1-5 9:3:0|2023-01-05 09:05:00|1",           # single digits
        "111|222|2023-01-05T09:03:00|2023-01-05 09:05:00|1",      # T separator
        "111|222|2023-01-01 10:00:00|2023-01-01 10:05:30|1|roam", # sixth field
        "0123|222|2023-01-01 10:05:00|2023-01-01 10:00:00|Y\r",   # end before start, CR flag
        "111|222|2023-01-01 10:00:00|2023-01-01 10:05:30|1||",    # trailing empty fields dropped
    ])
    got = _rows(R.call_records(lines), "line_id", "caller", "flag")
    assert got == [(1, "111", "1"), (2, " 111", "1"), (8, "0123", "Y"), (9, "111", "1")]
    r = R.call_records(lines).where("line_id = 1").first()
    assert r["start_ts"] == dt.datetime(2023, 1, 1, 10, 0, 0)


def test_food_readings(spark):
    lines = make_lines(spark, [
        "FoodPrice Laksa 88", "  FoodPrice Pasta 12", "FoodQuantity Laksa  36", "FoodPrice Cake\t-1",
        "FoodPrice Cake null", "FoodRating Laksa 5", "FoodQuantity Sushi 1 extra", "FoodPrice Soup 12.5 ",
        "FoodQuantity Laksa 47\r",
    ])
    tagged = _rows(R.food_tagged_rows(lines), "line_id", "tag", "key", "value")
    assert (2, "FoodPrice", "Pasta", "12") in tagged
    assert (3, "FoodQuantity", "Laksa", "36") in tagged
    assert (6, "FoodRating", "Laksa", "5") in tagged
    assert all(t[0] != 7 for t in tagged)
    ints = _rows(R.food_int_rows(lines), "line_id", "value")
    assert ints == [(1, 88), (3, 36), (4, -1), (6, 5), (9, 47)]
    spaced = _rows(R.food_space_rows(lines), "line_id", "key", "value")
    assert (3, "Laksa", "") in spaced            # a doubled space shifts fields
    assert (9, "Laksa", "47\r") in spaced         # CR stays in the value
    assert (2, "", "FoodPrice") in spaced        # leading spaces give empty tag and key


def test_basket_rows(spark):
    lines = make_lines(spark, ["t1\tb a  b", "t2\t", "", "t3\tMILK milk", "t4\ta\tpromo", "t5 a b", "t1\tc \r"])
    got = _rows(R.basket_rows(lines), "line_id", "txn_id", "items")
    assert got == [(1, "t1", ["a", "b"]), (4, "t3", ["MILK", "milk"]), (7, "t1", ["c"])]


def test_read_itemsets(spark):
    lines = make_lines(spark, ["b a\t3", "c\t18446744073709551616", "d\t-1", "e", "f g\t2\t1", " h \t7 ", "i\t 7"])
    assert _rows(R.read_itemsets(lines), "items", "freq") == [(["a", "b"], 3), (["h"], 7)]


def test_rejected_lines_partition_every_line(spark):
    lines = make_lines(spark, ["t1\ta", "bad", "", "t2\tb\tc"])
    rej = R.rejected_lines({"order_item_lines": lines})
    assert _rows(rej, "line_id", "reason") == [(2, "field_count"), (3, "field_count"), (4, "field_count")]
    assert R.order_item_rows(lines).count() + rej.count() == lines.count()
