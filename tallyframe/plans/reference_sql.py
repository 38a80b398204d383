"""Reference SQL (DuckDB dialect) over the landing tables, used to test the jobs.

Each constant states one job's result independently of the Spark code, with
the landing tables available as views under their own names. The reading
rules are written once as common table expressions and composed into each
statement.
"""

from __future__ import annotations


def _trim(x: str) -> str:
    """Remove U+0000..U+0020 at both ends."""
    return f"regexp_replace({x}, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g')"


def _split(x: str, sep_regex: str, sep_literal: str | None = None) -> str:
    """Split without trailing empty fields."""
    stripped = f"regexp_replace({x}, '({sep_regex})+$', '')"
    if sep_literal is not None:
        return f"string_split({stripped}, {sep_literal})"
    return f"regexp_split_to_array({stripped}, '{sep_regex}')"


def _int(x: str) -> str:
    return f"(CASE WHEN regexp_full_match({x}, '[+-]?[0-9]+') THEN TRY_CAST({x} AS INTEGER) END)"


_WS = "[ \\t\\n\\x0B\\f\\r]+"
_TS = "[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
_TAB = "chr(9)"


def _ts(x: str) -> str:
    return f"(CASE WHEN regexp_full_match({x}, '{_TS}') THEN TRY_CAST({x} AS TIMESTAMP) END)"


ORDER_ROWS = f"""order_rows AS (
  SELECT DISTINCT line_id, {_trim('f[1]')} AS txn_id, {_trim('f[2]')} AS item
  FROM (SELECT line_id, {_split('line', '\\t', _TAB)} AS f FROM order_item_lines)
  WHERE len(f) = 2)"""

ORDER_COSTS = f"""{ORDER_ROWS},
order_costs AS (
  SELECT line_id, txn_id, item,
         CASE WHEN contains(item, '*') THEN (length(replace(item, ' ', '')) - 1) * 0.8
              ELSE CAST(length(replace(item, ' ', '')) AS DECIMAL(14,1)) END AS cost
  FROM order_rows)"""

GROUP_ROWS = f"""group_rows AS (
  SELECT line_id, label, value FROM (
    SELECT line_id, {_trim('f[1]')} AS label, {_int(_trim('f[2]'))} AS value, f
    FROM (SELECT line_id, {_split(_trim('line'), '\\t', _TAB)} AS f FROM group_value_lines))
  WHERE len(f) = 2 AND value IS NOT NULL)"""

POINT_ROWS = f"""point_rows AS (
  SELECT line_id, label, value FROM (
    SELECT line_id, f[1] AS label, {_int('f[2]')} AS value, f
    FROM (SELECT line_id, {_split(_trim('line'), '\\t', _TAB)} AS f FROM point_lines))
  WHERE len(f) = 2 AND value IS NOT NULL)"""

PIXEL_CELLS = f"""pixel_tokens AS (
  SELECT line_id, file_name, f, unnest(range(len(f))) AS i
  FROM (SELECT line_id, file_name, regexp_split_to_array({_trim('line')}, '{_WS}') AS f FROM pixel_lines)),
pixel_cells AS (
  SELECT line_id, file_name, CAST(i AS INTEGER) AS position, {_int('f[i + 1]')} AS value
  FROM pixel_tokens WHERE {_int('f[i + 1]')} IS NOT NULL)"""

CALL_ROWS = f"""call_parts AS (
  SELECT line_id, landed_at, f, {_trim('f[3]')} AS s, {_trim('f[4]')} AS e, {_trim('f[5]')} AS flag
  FROM (SELECT line_id, landed_at, {_split('line', '\\|', "'|'")} AS f FROM call_lines)),
call_rows AS (
  SELECT DISTINCT line_id, f[1] AS caller, f[2] AS callee, {_ts('s')} AS start_ts, {_ts('e')} AS end_ts, flag, landed_at
  FROM call_parts WHERE len(f) = 5 AND {_ts('s')} IS NOT NULL AND {_ts('e')} IS NOT NULL),
std_calls AS (
  SELECT *, date_diff('second', start_ts, end_ts) // 60 AS minutes FROM call_rows WHERE flag = '1')"""

FOOD_ROWS = f"""food_rows AS (
  SELECT line_id, landed_at, f[1] AS tag, f[2] AS key, f[3] AS value
  FROM (SELECT line_id, landed_at, regexp_split_to_array({_trim('line')}, '{_WS}') AS f FROM food_lines)
  WHERE len(f) = 3)"""

FOOD_INT_ROWS = f"""food_int_rows AS (
  SELECT line_id, tag, key, value FROM (
    SELECT line_id, {_trim('f[1]')} AS tag, {_trim('f[2]')} AS key, {_int(_trim('f[3]'))} AS value, f
    FROM (SELECT line_id, {_split('line', _WS)} AS f FROM food_lines))
  WHERE len(f) = 3 AND value IS NOT NULL)"""

FOOD_SPACE_ROWS = f"""food_space_rows AS (
  SELECT line_id, f[1] AS tag, f[2] AS key, f[3] AS value
  FROM (SELECT line_id, {_split('line', ' ', "' '")} AS f FROM food_lines)
  WHERE len(f) >= 3)"""

BASKET_ROWS = f"""basket_rows AS (
  SELECT line_id, txn_id, items FROM (
    SELECT line_id, f[1] AS txn_id,
           list_sort(list_distinct(list_filter(string_split(f[2], ' '), lambda x: x <> ''))) AS items, f
    FROM (SELECT line_id, {_split(_trim('line'), '\\t', _TAB)} AS f FROM basket_lines))
  WHERE len(f) = 2 AND len(items) > 0),
basket_n AS (SELECT count(*) AS n FROM basket_rows),
basket_items AS (
  SELECT line_id, txn_id, items, unnest(items) AS item FROM basket_rows),
single_freq AS (
  SELECT item, count(*) AS freq FROM basket_items GROUP BY item),
pair_freq AS (
  SELECT a.item AS x, b.item AS y, count(*) AS freq
  FROM basket_items a JOIN basket_items b ON a.line_id = b.line_id AND a.item < b.item
  GROUP BY a.item, b.item)"""


def _with(*ctes: str) -> str:
    return "WITH " + ",\n".join(ctes) + "\n"


ORDER_ITEM_ROWS_SQL = _with(ORDER_ROWS) + "SELECT line_id, txn_id, item FROM order_rows"

ITEM_COUNTS_SQL = _with(ORDER_ROWS) + "SELECT txn_id, item, count(*) AS count FROM order_rows GROUP BY txn_id, item"

TXN_ITEM_RANKING_SQL = _with(ORDER_ROWS) + """,
counted AS (SELECT txn_id, item, count(*) AS cnt FROM order_rows GROUP BY txn_id, item)
SELECT txn_id, list(struct_pack(item := item, count := cnt) ORDER BY cnt DESC, item ASC) AS items
FROM counted GROUP BY txn_id"""

ITEM_LINE_COSTS_SQL = _with(ORDER_COSTS) + "SELECT line_id, txn_id, item, CAST(cost AS DOUBLE) AS cost FROM order_costs"

TXN_COST_SQL = _with(ORDER_COSTS) + "SELECT txn_id, CAST(sum(cost) AS DOUBLE) AS cost FROM order_costs GROUP BY txn_id"

TXN_SUMMARY_SQL = _with(ORDER_COSTS) + """SELECT txn_id, count(*) AS n_lines, count(DISTINCT item) AS n_items,
  count(*) FILTER (WHERE contains(item, '*')) AS n_starred, CAST(sum(cost) AS DOUBLE) AS cost
FROM order_costs GROUP BY txn_id"""

REPEATED_ITEM_INDEX_SQL = f"""WITH t AS (SELECT line_id, {_trim('line')} AS t FROM order_item_lines),
pairs AS (
  SELECT DISTINCT line_id, {_trim(f"substr(t, 1, strpos(t, {_TAB}) - 1)")} AS txn_id,
         {_trim(f"substr(t, strpos(t, {_TAB}) + 1)")} AS item
  FROM t WHERE strpos(t, {_TAB}) > 0),
d AS (SELECT DISTINCT item, txn_id FROM pairs)
SELECT item, list(txn_id ORDER BY txn_id) AS txn_ids FROM d GROUP BY item HAVING count(*) >= 2"""

ITEM_TXN_COUNTS_SQL = _with(ORDER_ROWS) + """SELECT item, count(DISTINCT txn_id) AS n_txns, count(*) AS n_lines
FROM order_rows GROUP BY item"""

TOP_ITEMS_SQL = _with(ORDER_ROWS) + """,
c AS (SELECT item, count(*) AS n_lines FROM order_rows GROUP BY item)
SELECT CAST(row_number() OVER (ORDER BY n_lines DESC, item ASC) AS INTEGER) AS rank, item, n_lines
FROM c ORDER BY n_lines DESC, item ASC LIMIT 20"""

GROUP_VALUE_ROWS_SQL = _with(GROUP_ROWS) + "SELECT line_id, label, value FROM group_rows"

GROUP_MEAN_MEDIAN_SQL = _with(GROUP_ROWS) + """SELECT label, CAST(sum(value) AS DOUBLE) / count(*) AS mean,
  CAST(median(CAST(value AS BIGINT)) AS DOUBLE) AS median
FROM group_rows GROUP BY label"""

POINT_ROWS_SQL = _with(POINT_ROWS) + "SELECT line_id, label, value FROM point_rows"

_NEAREST = """CASE WHEN abs(CAST(value AS BIGINT) - 4) <= abs(CAST(value AS BIGINT) - 12)
                AND abs(CAST(value AS BIGINT) - 4) <= abs(CAST(value AS BIGINT) - 24) THEN 4
           WHEN abs(CAST(value AS BIGINT) - 12) <= abs(CAST(value AS BIGINT) - 24) THEN 12 ELSE 24 END"""

NEAREST_CENTERS_SQL = _with(POINT_ROWS) + f"SELECT line_id, label, value, CAST({_NEAREST} AS INTEGER) AS center FROM point_rows"

CENTER_UPDATE_STEP_SQL = _with(POINT_ROWS) + f""",
a AS (SELECT label, value, CAST({_NEAREST} AS INTEGER) AS center FROM point_rows)
SELECT center, avg(value) AS new_center, list(label ORDER BY label) AS members FROM a GROUP BY center"""

CLUSTER_SIZES_SQL = _with(POINT_ROWS) + f""",
a AS (SELECT value, CAST({_NEAREST} AS INTEGER) AS center FROM point_rows)
SELECT center, count(*) AS n_points, avg(value) AS new_center FROM a GROUP BY center"""

POINT_DISTANCES_SQL = _with(POINT_ROWS) + """SELECT line_id, label, value, abs(CAST(value AS BIGINT) - 10) AS distance
FROM point_rows"""

DISTANCE_GROUPS_SQL = _with(POINT_ROWS) + """SELECT abs(CAST(value AS BIGINT) - 10) AS distance,
  list(label ORDER BY label) AS members FROM point_rows GROUP BY 1"""

DISTANCE_COUNTS_SQL = _with(POINT_ROWS) + """SELECT abs(CAST(value AS BIGINT) - 10) AS distance, count(*) AS n_points
FROM point_rows GROUP BY 1"""

PIXEL_CELLS_SQL = _with(PIXEL_CELLS) + "SELECT line_id, file_name, position, value FROM pixel_cells"

PIXEL_HISTOGRAM_SQL = _with(PIXEL_CELLS) + """,
c AS (SELECT value, count(*) AS n FROM pixel_cells WHERE value >= 0 GROUP BY value),
m AS (SELECT max(value) AS mx FROM pixel_cells WHERE value >= 0),
r AS (SELECT unnest(range(0, mx + 1)) AS v FROM m WHERE mx IS NOT NULL)
SELECT CAST(r.v AS INTEGER) AS value, coalesce(c.n, 0) AS count FROM r LEFT JOIN c ON c.value = r.v"""

PER_FILE_PIXEL_HISTOGRAM_SQL = _with(PIXEL_CELLS) + """SELECT file_name, value, count(*) AS count
FROM pixel_cells WHERE value >= 0 GROUP BY file_name, value"""

CALL_RECORDS_SQL = _with(CALL_ROWS) + "SELECT line_id, caller, callee, start_ts, end_ts, flag FROM call_rows"

STD_CALL_MINUTES_SQL = _with(CALL_ROWS) + "SELECT line_id, caller, minutes FROM std_calls"

HEAVY_STD_CALLERS_SQL = _with(CALL_ROWS) + """SELECT caller, sum(minutes)::BIGINT AS minutes FROM std_calls
GROUP BY caller HAVING sum(minutes) > 60"""

CALLER_DAILY_STD_MINUTES_SQL = _with(CALL_ROWS) + """SELECT caller, CAST(start_ts AS DATE) AS call_date,
  count(*) AS n_calls, sum(minutes)::BIGINT AS minutes FROM std_calls GROUP BY 1, 2"""

CALLER_CALLEE_STD_MINUTES_SQL = _with(CALL_ROWS) + """SELECT caller, callee, count(*) AS n_calls,
  sum(minutes)::BIGINT AS minutes FROM std_calls GROUP BY 1, 2"""

CALL_MINUTES_HISTOGRAM_SQL = _with(CALL_ROWS) + """,
c AS (SELECT minutes, count(*) AS n FROM std_calls WHERE minutes >= 0 GROUP BY minutes),
m AS (SELECT max(minutes) AS mx FROM std_calls WHERE minutes >= 0),
r AS (SELECT unnest(range(0, mx + 1)) AS v FROM m WHERE mx IS NOT NULL)
SELECT CAST(r.v AS BIGINT) AS minutes, coalesce(c.n, 0) AS n_calls FROM r LEFT JOIN c ON c.minutes = r.v"""

HOURLY_CALL_LOAD_SQL = _with(CALL_ROWS) + """SELECT CAST(hour(start_ts) AS INTEGER) AS hour, flag, count(*) AS n_calls,
  sum(date_diff('second', start_ts, end_ts))::BIGINT AS seconds FROM call_rows GROUP BY 1, 2"""

DISTINCT_CALLS_SQL = _with(CALL_ROWS) + """SELECT caller, callee, start_ts, end_ts, flag, min(line_id) AS first_line_id,
  count(*) AS n_copies FROM call_rows GROUP BY 1, 2, 3, 4, 5"""

LATE_CALL_LINES_SQL = _with(CALL_ROWS) + """,
l AS (SELECT line_id, caller, end_ts, landed_at,
  CAST(floor(epoch(landed_at)) AS BIGINT) - CAST(epoch(end_ts) AS BIGINT) AS lateness_seconds
  FROM call_rows WHERE landed_at IS NOT NULL)
SELECT * FROM l WHERE lateness_seconds > 86400"""

FOOD_TAGGED_ROWS_SQL = _with(FOOD_ROWS) + "SELECT line_id, landed_at, tag, key, value FROM food_rows"

ONE_VALUE_PER_KEY_SQL = _with(FOOD_ROWS) + """SELECT tag, key, arg_min(value, line_id) AS first_value,
  arg_max(value, line_id) AS last_value, count(*) AS n_rows, count(DISTINCT value) AS n_distinct
FROM food_rows WHERE tag IN ('FoodPrice', 'FoodQuantity') GROUP BY tag, key"""

_SIDES = """SELECT key,
  arg_max(value, line_id) FILTER (WHERE tag = 'FoodPrice') AS price,
  arg_max(value, line_id) FILTER (WHERE tag = 'FoodQuantity') AS quantity
FROM {src} WHERE tag IN ('FoodPrice', 'FoodQuantity') GROUP BY key"""

FOOD_LEFT_JOIN_SQL = _with(FOOD_INT_ROWS) + f"SELECT * FROM ({_SIDES.format(src='food_int_rows')}) WHERE price IS NOT NULL"

FOOD_INNER_JOIN_SQL = _with(FOOD_SPACE_ROWS) + f"""SELECT * FROM ({_SIDES.format(src='food_space_rows')})
WHERE price IS NOT NULL AND quantity IS NOT NULL"""

FOOD_FULL_JOIN_SQL = _with(FOOD_ROWS) + _SIDES.format(src="food_rows")

FOOD_RIGHT_JOIN_SQL = _with(FOOD_ROWS) + """,
p AS (SELECT key, arg_min(value, line_id) AS price FROM food_rows WHERE tag = 'FoodPrice' GROUP BY key)
SELECT q.key, p.price, q.value AS quantity FROM food_rows q LEFT JOIN p ON p.key = q.key WHERE q.tag = 'FoodQuantity'"""

FOOD_REVENUE_SQL = _with(FOOD_INT_ROWS) + f"""SELECT key, price, quantity, CAST(price AS BIGINT) * quantity AS revenue
FROM ({_SIDES.format(src='food_int_rows')}) WHERE price IS NOT NULL AND quantity IS NOT NULL"""

BASKET_ROWS_SQL = _with(BASKET_ROWS) + "SELECT line_id, txn_id, items FROM basket_rows"

BASKET_TOTAL_SQL = _with(BASKET_ROWS) + "SELECT n AS total FROM basket_n"

FREQUENT_SINGLE_ITEMS_SQL = _with(BASKET_ROWS) + """SELECT [item] AS items, freq FROM single_freq, basket_n
WHERE freq * 100 >= n"""

FREQUENT_LEVEL_SQL = _with(BASKET_ROWS) + """SELECT [x, y] AS items, freq FROM pair_freq, basket_n WHERE freq * 100 >= n"""

BASKET_COMBINATIONS_SQL = _with(BASKET_ROWS) + """SELECT a.line_id, a.txn_id, [a.item, b.item] AS items
FROM basket_items a JOIN basket_items b ON a.line_id = b.line_id AND a.item < b.item"""

PRUNED_CANDIDATES_SQL = _with(BASKET_ROWS) + """,
fp AS (SELECT x, y FROM pair_freq, basket_n WHERE freq * 100 >= n)
SELECT a.line_id, [a.item, b.item, c.item] AS items
FROM basket_items a
JOIN basket_items b ON a.line_id = b.line_id AND a.item < b.item
JOIN basket_items c ON b.line_id = c.line_id AND b.item < c.item
JOIN fp p1 ON p1.x = a.item AND p1.y = b.item
JOIN fp p2 ON p2.x = a.item AND p2.y = c.item
JOIN fp p3 ON p3.x = b.item AND p3.y = c.item"""

# The streaming jobs end in the same state as their batch counterparts.
QUERIES: dict[str, str] = {
    "order_item_rows": ORDER_ITEM_ROWS_SQL,
    "item_counts": ITEM_COUNTS_SQL,
    "txn_item_ranking": TXN_ITEM_RANKING_SQL,
    "item_line_costs": ITEM_LINE_COSTS_SQL,
    "txn_cost": TXN_COST_SQL,
    "txn_summary": TXN_SUMMARY_SQL,
    "repeated_item_index": REPEATED_ITEM_INDEX_SQL,
    "item_txn_counts": ITEM_TXN_COUNTS_SQL,
    "top_items": TOP_ITEMS_SQL,
    "group_value_rows": GROUP_VALUE_ROWS_SQL,
    "group_mean_median": GROUP_MEAN_MEDIAN_SQL,
    "point_rows": POINT_ROWS_SQL,
    "nearest_centers": NEAREST_CENTERS_SQL,
    "center_update_step": CENTER_UPDATE_STEP_SQL,
    "cluster_sizes": CLUSTER_SIZES_SQL,
    "point_distances": POINT_DISTANCES_SQL,
    "distance_groups": DISTANCE_GROUPS_SQL,
    "distance_counts": DISTANCE_COUNTS_SQL,
    "pixel_cells": PIXEL_CELLS_SQL,
    "pixel_histogram": PIXEL_HISTOGRAM_SQL,
    "per_file_pixel_histogram": PER_FILE_PIXEL_HISTOGRAM_SQL,
    "call_records": CALL_RECORDS_SQL,
    "std_call_minutes": STD_CALL_MINUTES_SQL,
    "heavy_std_callers": HEAVY_STD_CALLERS_SQL,
    "caller_daily_std_minutes": CALLER_DAILY_STD_MINUTES_SQL,
    "caller_callee_std_minutes": CALLER_CALLEE_STD_MINUTES_SQL,
    "call_minutes_histogram": CALL_MINUTES_HISTOGRAM_SQL,
    "hourly_call_load": HOURLY_CALL_LOAD_SQL,
    "distinct_calls": DISTINCT_CALLS_SQL,
    "late_call_lines": LATE_CALL_LINES_SQL,
    "food_tagged_rows": FOOD_TAGGED_ROWS_SQL,
    "one_value_per_key": ONE_VALUE_PER_KEY_SQL,
    "food_left_join": FOOD_LEFT_JOIN_SQL,
    "food_right_join": FOOD_RIGHT_JOIN_SQL,
    "food_inner_join": FOOD_INNER_JOIN_SQL,
    "food_full_join": FOOD_FULL_JOIN_SQL,
    "food_revenue": FOOD_REVENUE_SQL,
    "basket_rows": BASKET_ROWS_SQL,
    "basket_total": BASKET_TOTAL_SQL,
    "frequent_single_items": FREQUENT_SINGLE_ITEMS_SQL,
    "frequent_level": FREQUENT_LEVEL_SQL,
    "basket_combinations": BASKET_COMBINATIONS_SQL,
    "pruned_candidates": PRUNED_CANDIDATES_SQL,
}

SINGLE_ITEM_BASKETS_SQL = _with(BASKET_ROWS) + "SELECT item, freq AS n_baskets FROM single_freq"

HOURLY_STD_MINUTES_SQL = _with(CALL_ROWS) + """,
g AS (SELECT landed_at, max(start_ts) AS gmax FROM std_calls GROUP BY landed_at),
w AS (SELECT landed_at, max(gmax) OVER (ORDER BY landed_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
         - INTERVAL 24 HOUR AS wm FROM g)
SELECT date_trunc('hour', s.start_ts) AS window_start, count(*) AS n_calls, sum(s.minutes)::BIGINT AS minutes
FROM std_calls s JOIN w ON w.landed_at = s.landed_at
WHERE w.wm IS NULL OR s.start_ts >= w.wm
GROUP BY 1"""
