"""Delivered files, outliers, equalized images and overlapping calls, against plain Python."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict
from fractions import Fraction
from statistics import median

import pytest

from tallyframe.functions.text import WHITESPACE_CHARS
from tallyframe.operators.calls import distinct_calls, overlapping_calls
from tallyframe.operators.files import delivered_files
from tallyframe.operators.images import equalized_images
from tallyframe.operators.stats import group_outliers
from tallyframe.plans import landing
from tests.conftest import rows_of

LINES = "line_id bigint, file_name string, landed_at timestamp, line string"


def catalogue(tables):
    want = []
    for source, rows in tables.items():
        files = defaultdict(dict)
        for line_id, name, _, line in rows:
            files[name][line_id] = line
        same = defaultdict(list)
        for name, held in files.items():
            same[frozenset(Counter(held.values()).items())].append((min(held), name))
        want += [(source, name, min(group)[1], len(files[name])) for group in same.values() for _, name in group]
    return sorted(want, key=repr)


def test_files_with_the_same_lines_are_traced(spark):
    # Made-up files: same lines in another order, a line more often, reversed and blank lines, a reload, and another table.
    held = {"a": ["x", "y", "y", ""], "b": ["y", "", "x", "y"], "c": ["x", "x", "y", ""], "d": ["x", "y", "y"], "e": ["xy"], "f": ["yx"],
            "g": ["x ", "y", "y", ""], "h": ["xy"], "i": [""], "j": ["", ""]}
    rows, ids = [], iter(random.Random(1).sample(range(1000), 100))
    for name, lines in held.items():
        rows += [(next(ids), name, None, line) for line in lines]
    tables = {"one": rows + rows[:3], "two": rows[:9]}
    found = delivered_files({k: spark.createDataFrame(v, LINES).repartition(3) for k, v in tables.items()})
    assert rows_of(found) == catalogue(tables)


def test_delivered_files_of_the_tables(spark, sf0001):
    tables = {name: [tuple(r) for r in landing.lines(spark, sf0001, name).collect()] for name in landing.LANDING_TABLES}
    assert rows_of(landing.delivered_files(spark, sf0001)) == catalogue(tables)


def outliers(rows, k):
    groups = defaultdict(list)
    for _, label, value in rows:
        groups[label].append(value)
    want = []
    for label, values in groups.items():
        middle = Fraction(median(map(Fraction, values)))
        mad = median(abs(v - middle) for v in values)
        want += [(i, g, v, float(middle), float(mad)) for i, g, v in rows if g == label and abs(v - middle) > k * mad]
    return sorted(want, key=repr)


@pytest.mark.parametrize("k", [5, 0, 1.5])
def test_outliers_equal_their_definition(spark, sf0001, k):
    turn, low, high = random.Random(5), -2**31, 2**31 - 1
    groups = {"flat": [7] * 9 + [8, -3], "one": [high], "ends": [low, low, high, high, 0, 1], "half": [1, 2, 3, 4, 90],
              "wide": [turn.choice((low, high, turn.randint(-70_000, 140_000))) for _ in range(300)]}
    rows = [(i, g, v) for i, (g, v) in enumerate((g, v) for g, values in groups.items() for v in values)]
    assert rows_of(group_outliers(spark.createDataFrame(rows, "line_id bigint, label string, value int"), k)) == outliers(rows, k)
    if k == 5:
        rows = [tuple(r) for r in landing.group_value_rows(spark, sf0001).collect()]
        assert rows_of(landing.group_outliers(spark, sf0001)) == outliers(rows, k)


def equalized(cells, tokens):
    counts = defaultdict(Counter)
    for line_id, name, position, value in cells:
        if value >= 0:
            counts[name][value] += 1
    new = {}
    for name, own in counts.items():
        n, least, so_far = own.total(), own[min(own)], 0
        for value in sorted(own):
            so_far += own[value]
            new[name, value] = 0 if n == least else int(Fraction(255 * (so_far - least), n - least) + Fraction(1, 2))
    at = {(i, p): new.get((name, v)) for i, name, p, v in cells}
    return sorted(((i, name, tuple(at.get((i, p)) for p in range(n))) for i, name, n in tokens if n), key=repr)


def test_equalized_images_equal_their_definition(spark, sf0001):
    odd = spark.createDataFrame([(1, "a", None, "5 5\t5"), (2, "a", None, " "), (3, "b", None, "-1 NaN"), (4, "c", None, " 0  1 -7 2 x 2 65535 "),
                                 (5, "c", None, "3 ٣")], LINES)
    for lines, found in ((odd, equalized_images(odd)), (landing.lines(spark, sf0001, "pixel_lines"), landing.equalized_images(spark, sf0001))):
        from tallyframe.sources.readers import pixel_cells
        blank = "".join(map(chr, range(33)))
        count = lambda line: len(line.strip(blank).translate({ord(c): " " for c in WHITESPACE_CHARS}).split(" ")) - \
            sum(not t for t in line.strip(blank).translate({ord(c): " " for c in WHITESPACE_CHARS}).split(" "))
        tokens = [(r["line_id"], r["file_name"], count(r["line"])) for r in lines.collect()]
        assert rows_of(found) == equalized([tuple(r) for r in pixel_cells(lines).collect()], tokens)


def test_overlapping_calls_equal_a_comparison_of_all_pairs(spark, sf0001):
    turn, start = random.Random(6), dt.datetime(2023, 1, 1, 22)
    calls = []
    for caller in "abc":  # made-up calls around midnight; some last days, some seconds
        for i in range(40):
            begin = start + dt.timedelta(seconds=turn.choice((turn.randint(0, 90), turn.randint(0, 400_000))))
            calls.append((caller, f"x{i}", begin, begin + dt.timedelta(seconds=turn.choice((-5, 0, 1, 30, 200_000))), "0", len(calls)))
    made_up = spark.createDataFrame(calls, "caller string, callee string, start_ts timestamp_ntz, end_ts timestamp_ntz, flag string, first_line_id bigint")
    for table, found in ((made_up, overlapping_calls(made_up)), (distinct_calls(landing.call_records(spark, sf0001)), landing.overlapping_calls(spark, sf0001))):
        by_caller, want = defaultdict(list), []
        for r in table.where("end_ts > start_ts").collect():
            by_caller[r["caller"]].append((r["start_ts"], r["end_ts"], r["first_line_id"]))
        for caller, own in by_caller.items():
            own.sort()
            for s, e, line_id in own:
                others = [(max(s, a), min(e, b)) for a, b, i in own if i != line_id and a < e and s < b]
                seconds, last = 0, s
                for a, b in sorted(others):
                    seconds += max(0, int((b - max(a, last)).total_seconds()))
                    last = max(last, b)
                if others:
                    want.append((line_id, caller, len(others), seconds))
        assert rows_of(found) == sorted(want, key=repr)
