"""Typed tables and the quarantine beside them; routing rows by tag."""

from __future__ import annotations

from tallyframe.operators.joins import split_tagged
from tallyframe.plans import landing
from tallyframe.plans.ingest import write_typed_tables
from tests.conftest import make_lines


def test_typed_tables_and_quarantine(spark, scratch):
    tables = {
        "order_item_lines": make_lines(spark, ["t1\ta", "t1 a", "t2\tb"]),
        "point_lines": make_lines(spark, ["p1\t4", "p2\tx"]),
        "pixel_lines": make_lines(spark, ["1 2 x", "3"]),
    }
    write_typed_tables(tables, f"{scratch}/typed")
    assert spark.read.parquet(f"{scratch}/typed/order_item_rows").count() == 2
    assert spark.read.parquet(f"{scratch}/typed/point_rows").count() == 1
    assert spark.read.parquet(f"{scratch}/typed/pixel_cells").count() == 3
    rej = sorted((r["source"], r["line_id"]) for r in spark.read.parquet(f"{scratch}/typed/rejected_lines").collect())
    assert rej == [("order_item_lines", 2), ("pixel_lines", 1), ("point_lines", 2)]


def test_all_typed_tables_read_back_as_written(spark, sf0001):
    loaded = landing.typed_table_load(spark, sf0001).cache()
    for name in ("order_item_rows", "basket_rows", "group_value_rows", "point_rows", "pixel_cells", "call_records",
                 "food_tagged_rows", "rejected_lines"):
        rows = getattr(landing, name)(spark, sf0001)
        own = loaded.where(f"table_name = '{name}'")
        own = own.drop("value").withColumnRenamed("text_value", "value") if name == "food_tagged_rows" else own
        own = own.select(*rows.columns)
        assert own.count() == rows.count() > 0
        assert own.exceptAll(rows).isEmpty()


def test_split_tagged_is_exact(spark):
    rows = spark.createDataFrame([(1, "FoodPrice", "A", "1"), (2, "foodprice", "A", "2"), (3, "FoodQuantity", "A", "3")],
                                 "line_id bigint, tag string, key string, value string")
    parts = split_tagged(rows)
    assert [r["line_id"] for r in parts["FoodPrice"].collect()] == [1]
    assert [r["line_id"] for r in parts["FoodQuantity"].collect()] == [3]
