"""Typed readers for the seven landing line tables.

Every reader has a ``parse_*`` step that keeps all lines and adds a
``reason`` column (NULL when the line is accepted). The public reader keeps
the accepted lines; :func:`rejected_lines` keeps the others. Reading rules
are exact: which characters are trimmed, how fields are split, and which
numbers and times are accepted are spelled out on each reader.

Tables whose ``line_id`` may repeat (exact reloads of the same line) are
deduplicated by ``line_id`` after parsing and filtering, on the narrow typed
columns; line ids are uniformly spread, so that shuffle is not skewed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyframe.functions.text import (
    WHITESPACE_CHARS,
    WHITESPACE_RUN,
    split_fields,
    strict_int,
    strict_long,
    strict_timestamp,
    trim_ctrl,
)


def _reason(*checks: tuple[Column, str]) -> Column:
    """First failing check's code, or NULL when every check passes."""
    expr = None
    for ok, code in reversed(checks):
        expr = F.when(~ok, F.lit(code)) if expr is None else F.when(~ok, F.lit(code)).otherwise(expr)
    return expr


def _once(value: Column, name: str) -> Column:
    """``value`` computed once per row.

    A generated column is not inlined into later filters and projections, so
    costly splits and number or time checks do not run again for each of them.
    """
    return F.explode(F.array(value)).alias(name)


def one_per_line_id(rows: DataFrame) -> DataFrame:
    """Rows with a repeated line_id are exact copies: keep one.

    In batch this is a hash aggregation over all typed columns (with a
    map-side pass); a stream keeps only the line ids as state.
    """
    return rows.dropDuplicates(["line_id"]) if rows.isStreaming else rows.distinct()


def _order_columns(lines: DataFrame) -> list[str]:
    """The optional file-order column of text scans, carried through when present."""
    return ["seq"] if "seq" in lines.columns else []


def _accepted(parsed: DataFrame, columns: list[str], dedupe: bool) -> DataFrame:
    rows = parsed.where(F.col("reason").isNull()).select(*columns, *_order_columns(parsed))
    return one_per_line_id(rows) if dedupe else rows


# --- order items: "txn<TAB>item" ---------------------------------------------

def parse_order_items(lines: DataFrame) -> DataFrame:
    """Split the untrimmed line at every tab (no trailing empty fields); exactly 2 fields, each trimmed."""
    f = split_fields("line", "\t")
    return lines.select(
        "line_id", "file_name", "landed_at", "line",
        trim_ctrl(F.get(f, 0)).alias("txn_id"),
        trim_ctrl(F.get(f, 1)).alias("item"),
        _reason((F.size(f) == 2, "field_count")).alias("reason"),
    )


def order_item_rows(lines: DataFrame) -> DataFrame:
    """Typed ``line_id, txn_id, item`` rows, one per distinct line_id.

    A trailing tab is accepted, a leading tab gives an empty txn_id; a space
    instead of the tab, a doubled tab, a third field and empty lines are
    dropped. Case, inner spaces, stars and non-ASCII text are kept as is.
    """
    return _accepted(parse_order_items(lines), ["line_id", "txn_id", "item"], dedupe=True)


def first_tab_item_rows(lines: DataFrame, dedupe: bool = True) -> DataFrame:
    """The inverted-index reading of order lines: ``line_id, txn_id, item``.

    The line is trimmed and split at the first tab only, so further tabs stay
    inside the item; a line without a tab is dropped; both parts are trimmed.
    """
    t = trim_ctrl("line")
    f = F.split(t, "\t", 2)
    rows = (
        lines.select("line_id", f.alias("f"))
        .where(F.size("f") == 2)
        .select("line_id", trim_ctrl(F.get("f", 0)).alias("txn_id"), trim_ctrl(F.get("f", 1)).alias("item"))
    )
    return one_per_line_id(rows) if dedupe else rows


# --- grouped readings: "group<TAB>int" ----------------------------------------

def parse_group_values(lines: DataFrame) -> DataFrame:
    """Trim the line, split at tabs, exactly 2 fields, trim both; the value must be a strict 32-bit int."""
    f = split_fields(trim_ctrl("line"), "\t")
    value = strict_int(trim_ctrl(F.get(f, 1)))
    return lines.select(
        "line_id", "file_name", "landed_at", "line",
        trim_ctrl(F.get(f, 0)).alias("label"),
        value.alias("value"),
        _reason((F.size(f) == 2, "field_count"), (value.isNotNull(), "bad_integer")).alias("reason"),
    )


def group_value_rows(lines: DataFrame) -> DataFrame:
    """Typed ``line_id, label, value`` readings.

    ' 42' reads as 42 and '+7' as 7; '4.5', 'abc', '', out-of-range numbers
    and full-width digits drop the line. Labels keep their case.
    """
    return _accepted(parse_group_values(lines), ["line_id", "label", "value"], dedupe=False)


# --- points: "label<TAB>int", strict -------------------------------------------

def parse_points(lines: DataFrame) -> DataFrame:
    """Trim the line, split at tabs, exactly 2 fields, not trimmed; the value must be a strict 32-bit int."""
    f = split_fields(trim_ctrl("line"), "\t")
    value = strict_int(F.get(f, 1))
    return lines.select(
        "line_id", "file_name", "landed_at", "line",
        F.get(f, 0).alias("label"),
        value.alias("value"),
        _reason((F.size(f) == 2, "field_count"), (value.isNotNull(), "bad_integer")).alias("reason"),
    )


def point_rows(lines: DataFrame) -> DataFrame:
    """Typed ``line_id, label, value`` points.

    A space before the number, '7.0', 'x7' and out-of-range numbers drop the
    line; '-0' reads as 0; padding outside the line is accepted.
    """
    return _accepted(parse_points(lines), ["line_id", "label", "value"], dedupe=False)


# --- pixel matrices: white-space separated ints ---------------------------------

def _pixel_tokens(lines: DataFrame) -> DataFrame:
    tokens = F.split(trim_ctrl("line"), WHITESPACE_RUN)
    return lines.select("line_id", "file_name", "line", F.posexplode(tokens).alias("position", "token"))


def pixel_cells(lines: DataFrame) -> DataFrame:
    """One row per integer cell: ``line_id, file_name, position, value``.

    Tokens are numbered from 0 in the trimmed line; a token that is not a
    strict 32-bit integer is dropped alone and keeps its number. Ragged rows
    and header lines count like any other. Negative values are kept.
    """
    return (
        _pixel_tokens(lines)
        .select("line_id", "file_name", F.col("position").cast("int").alias("position"),
                strict_int("token").alias("value"))
        .where(F.col("value").isNotNull())
    )


def rejected_pixel_lines(lines: DataFrame) -> DataFrame:
    """Pixel lines with at least one dropped token, or with no cell at all.

    Decided per line with array functions, so no shuffle is needed.
    """
    tokens = F.split(trim_ctrl("line"), WHITESPACE_RUN)
    values = F.transform(tokens, lambda t: strict_int(t))
    n_bad = F.size(F.filter(values, lambda v: v.isNull()))
    n_good = F.size(tokens) - n_bad
    return (
        lines.select("line_id", "file_name", "line",
                     F.when(n_good == 0, F.lit("no_cells"))
                     .when(n_bad > 0, F.lit("bad_token")).alias("reason"))
        .where(F.col("reason").isNotNull())
    )


# --- call records: "caller|callee|start|end|flag" -------------------------------

def parse_calls(lines: DataFrame) -> DataFrame:
    """Split the untrimmed line at '|' (no trailing empty fields); exactly 5 fields; strict times."""
    f = F.col("f")
    start, end = F.col("times.start"), F.col("times.end")
    split = lines.select("line_id", "file_name", "landed_at", "line", _once(split_fields("line", "|"), "f"))
    timed = split.select("*", _once(F.struct(strict_timestamp(trim_ctrl(F.get(f, 2))).alias("start"),
                                             strict_timestamp(trim_ctrl(F.get(f, 3))).alias("end")), "times"))
    return timed.select(
        "line_id", "file_name", "landed_at", "line",
        F.get(f, 0).alias("caller"),
        F.get(f, 1).alias("callee"),
        start.alias("start_ts"),
        end.alias("end_ts"),
        trim_ctrl(F.get(f, 4)).alias("flag"),
        _reason((F.size(f) == 5, "field_count"), (start.isNotNull(), "bad_start"),
                (end.isNotNull(), "bad_end")).alias("reason"),
    )


CALL_COLUMNS = ["line_id", "caller", "callee", "start_ts", "end_ts", "flag"]


def call_records(lines: DataFrame, with_landed_at: bool = False, dedupe: bool = True) -> DataFrame:
    """Typed call records, one per distinct line_id.

    Caller and callee are kept untrimmed; times must be exactly
    'yyyy-MM-dd HH:mm:ss' forming a real calendar time with hour 00-23
    (so '2023-02-30', '24:00:00', '2023-1-5 9:3:0' and 'T' separators drop
    the line); the flag is trimmed and otherwise free text. A call ending
    before it starts is kept.

    With ``dedupe=False`` reloaded lines are kept, for callers that narrow
    and filter first and then keep one row per line_id themselves (see
    :mod:`tallyframe.operators.calls`), which shuffles far less.
    """
    cols = CALL_COLUMNS + (["landed_at"] if with_landed_at else [])
    return _accepted(parse_calls(lines), cols, dedupe=dedupe)


# --- tagged food rows: "Tag key value" -------------------------------------------

def parse_food(lines: DataFrame) -> DataFrame:
    """Trim the line, split on runs of white space, exactly 3 fields kept as text."""
    f = F.split(trim_ctrl("line"), WHITESPACE_RUN)
    return lines.select(
        "line_id", "file_name", "landed_at", "line", *_order_columns(lines),
        F.get(f, 0).alias("tag"), F.get(f, 1).alias("key"), F.get(f, 2).alias("value"),
        _reason((F.size(f) == 3, "field_count")).alias("reason"),
    )


def food_tagged_rows(lines: DataFrame) -> DataFrame:
    """Typed ``line_id, landed_at, tag, key, value`` rows; every tag is kept."""
    return _accepted(parse_food(lines), ["line_id", "landed_at", "tag", "key", "value"], dedupe=False)


def food_int_rows(lines: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """The integer reading of food lines: ``line_id, tag, key, value int``, and the columns of the line table in ``keep``.

    The untrimmed line is split on runs of white space without trailing empty
    fields, so leading white space loses the line; exactly 3 fields, each
    trimmed; the value must be a strict 32-bit integer (-1 is a value).
    """
    f = split_fields("line", WHITESPACE_CHARS)
    extra = [*_order_columns(lines), *keep]
    return (
        lines.select("line_id", *extra, f.alias("f"))
        .where(F.size("f") == 3)
        .select("line_id", *extra,
                trim_ctrl(F.get("f", 0)).alias("tag"),
                trim_ctrl(F.get("f", 1)).alias("key"),
                strict_int(trim_ctrl(F.get("f", 2))).alias("value"))
        .where(F.col("value").isNotNull())
    )


def food_space_rows(lines: DataFrame) -> DataFrame:
    """The single-space reading of food lines: ``line_id, tag, key, value`` text.

    The line is not trimmed; it is split at every single space without
    trailing empty fields; lines with at least 3 fields use the first three
    untouched, so a doubled space shifts fields and a trailing CR stays.
    """
    f = split_fields("line", " ")
    extra = _order_columns(lines)
    return (
        lines.select("line_id", *extra, f.alias("f"))
        .where(F.size("f") >= 3)
        .select("line_id", *extra, F.get("f", 0).alias("tag"), F.get("f", 1).alias("key"), F.get("f", 2).alias("value"))
    )


# --- baskets: "txn<TAB>item item ..." ---------------------------------------------

def parse_baskets(lines: DataFrame) -> DataFrame:
    """Trim the line, split at tabs, exactly 2 fields; items split at single spaces."""
    f = split_fields(trim_ctrl("line"), "\t")
    items = F.array_sort(F.array_distinct(F.array_remove(F.split(F.get(f, 1), " "), "")))
    return lines.select(
        "line_id", "file_name", "landed_at", "line",
        F.get(f, 0).alias("txn_id"),
        items.alias("items"),
        _reason((F.size(f) == 2, "field_count"), (F.size(items) > 0, "no_items")).alias("reason"),
    )


def basket_rows(lines: DataFrame) -> DataFrame:
    """Typed baskets ``line_id, txn_id, items``: each line a sorted set of items.

    Items keep their case. Empty lines, lines without a tab or with a third
    field, and lines with no items are dropped. Repeated txn_ids stay
    separate baskets.
    """
    return _accepted(parse_baskets(lines), ["line_id", "txn_id", "items"], dedupe=False)


# --- saved itemset reports: "item item ...<TAB>count" --------------------------------

def read_itemsets(lines: DataFrame) -> DataFrame:
    """Itemsets ``items, freq`` from report lines.

    Each line is trimmed and split at tabs; lines without exactly 2 fields or
    whose count is not ASCII digits within 64-bit range are dropped; items
    are the first field split at single spaces, empty tokens dropped, sorted.
    """
    f = F.split(trim_ctrl("line"), "\t")
    count_text = F.get(f, 1)
    freq = F.when(count_text.rlike(r"^[0-9]+\z"), strict_long(count_text))
    return (
        lines.select(f.alias("f"), freq.alias("freq"))
        .where((F.size("f") == 2) & F.col("freq").isNotNull())
        .select(F.array_sort(F.array_remove(F.split(F.get("f", 0), " "), "")).alias("items"), "freq")
    )


# --- quarantine ----------------------------------------------------------------------

_QUARANTINE = ["source", "line_id", "file_name", "line", "reason"]


def rejected_lines(tables: dict[str, DataFrame]) -> DataFrame:
    """Every line its table's reading rejects: ``source, line_id, file_name, line, reason``.

    ``tables`` maps a landing table name to its line table; any subset of the
    seven sources may be given. Repeated line_ids are reported once.
    """
    parsers = {
        "order_item_lines": parse_order_items,
        "basket_lines": parse_baskets,
        "group_value_lines": parse_group_values,
        "point_lines": parse_points,
        "call_lines": parse_calls,
        "food_lines": parse_food,
    }
    # Only these two tables may carry exact reloads of a line under the same id.
    repeating = {"order_item_lines", "call_lines"}
    parts = []
    for name, lines in tables.items():
        if name == "pixel_lines":
            rej = rejected_pixel_lines(lines)
        elif name in parsers:
            rej = parsers[name](lines).where(F.col("reason").isNotNull())
        else:
            raise ValueError(f"unknown landing table: {name}")
        rej = rej.select(F.lit(name).alias("source"), "line_id", "file_name", "line", "reason")
        parts.append(one_per_line_id(rej) if name in repeating else rej)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(*_QUARANTINE)
