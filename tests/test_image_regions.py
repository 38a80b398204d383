"""Bright regions of images against a flood fill in plain Python."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest

from tallyframe.operators.images import image_regions
from tallyframe.plans import landing
from tallyframe.sources.readers import pixel_cells
from tests.conftest import make_lines, rows_of


def flood_filled(lines):
    rows, images = defaultdict(list), defaultdict(dict)
    for r in lines.collect():
        if r["line"].strip("".join(map(chr, range(33)))):
            rows[r["file_name"]].append(r["line_id"])
    number = {(name, line): i for name, ids in rows.items() for i, line in enumerate(sorted(ids))}
    for c in pixel_cells(lines).where("value >= 0").collect():
        images[c["file_name"]][number[c["file_name"], c["line_id"]], c["position"]] = c["value"]
    found = []
    for name, pixels in images.items():
        total = sum(pixels.values())
        bright = {at for at, value in pixels.items() if value * len(pixels) > total}
        for at in sorted(bright):
            if at not in bright:
                continue
            bright.remove(at)
            area, n = [at], 0
            while area:
                row, column = area.pop()
                n += 1
                for near in ((row + 1, column), (row - 1, column), (row, column + 1), (row, column - 1)):
                    if near in bright:
                        bright.remove(near)
                        area.append(near)
            found.append((name, *at, n))
    return sorted(found, key=repr)


def spiral(size):
    """An image whose one bright region winds from the edge to the middle."""
    image = [[0] * size for _ in range(size)]
    row, column, down, right = 0, -1, 0, 1
    for length in [size] + [n for n in range(size - 1, 0, -2) for _ in (0, 1)]:
        for _ in range(length):
            row, column = row + down, column + right
            image[row][column] = 9
        down, right = right, -down
    return [" ".join(map(str, line)) for line in image]


@pytest.mark.parametrize("tile, line_block", [(3, 4), (5, 1000), (1024, 4096)])
def test_regions_do_not_depend_on_how_images_are_cut(spark, tile, line_block):
    turn = random.Random(tile)
    noise = [" ".join(str(turn.choice([0, 1, 9])) for _ in range(turn.randrange(1, 14))) for _ in range(12)]
    # Made-up lines with gaps: empty, unreadable, negative and out-of-range tokens.
    odd = ["9 9 x 9", "", "9 -4 9\t9 0", "  ", "99999999999 9 0 0 9", "NaN", "9 0"]
    lines = make_lines(spark, spiral(13), file_name="spiral")
    for i, (name, image) in enumerate({"noise": noise, "odd": odd, "flat": ["7 7", "7"], "dark": ["-1 -2", "x"]}.items(), start=1):
        lines = lines.union(make_lines(spark, [(1000 * i + 3 * k, line) for k, line in enumerate(image)], file_name=name))
    found = rows_of(image_regions(lines, tile, line_block))
    assert found == flood_filled(lines)
    assert [r[0] for r in found].count("spiral") == 1 and not {"flat", "dark"} & {r[0] for r in found}


def test_regions_of_stored_images(spark, sf0001):
    assert rows_of(landing.image_regions(spark, sf0001)) == flood_filled(landing.lines(spark, sf0001, "pixel_lines"))


def test_no_images_have_no_regions(spark):
    assert image_regions(make_lines(spark, [(1, "")])).count() == 0
