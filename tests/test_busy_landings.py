"""The landing that makes a group busy, searched for many groups together, against a check of every landing."""

import numpy as np
import pandas as pd

from tallyframe.streaming.alerts import alert_rows, first_busy_landings


def made_up(n, seed=4):
    turn = np.random.default_rng(seed)
    calls = pd.DataFrame({"caller": [f"n{i}" for i in np.sort(turn.integers(0, n // 6, n))], "day": turn.integers(0, 2, n), "landed": turn.integers(0, 9, n), "start": turn.integers(0, 90, n)})
    return calls.assign(end=calls["start"] + turn.integers(1, 30, n)).sort_values(["caller", "day"], ignore_index=True)


def by_definition(own, limit):
    for landed in sorted(set(own["landed"])):
        seen = own[own["landed"] <= landed]
        if any(((seen["start"] <= t) & (t < seen["end"])).sum() >= limit for t in seen["start"]):
            return landed


def test_rows_in_frames_of_any_size_give_each_first_landing():
    calls = made_up(600)
    for limit in (1, 2, 4):
        want = {key: by_definition(own, limit) for key, own in calls.groupby(["caller", "day"])}
        for size in (1, 7, 600):
            found = pd.concat(alert_rows(limit)(calls.iloc[i: i + size] for i in range(0, 600, size)))
            assert {(r.caller, r.day): r.landed for r in found.itertuples()} == {k: v for k, v in want.items() if v is not None}


def test_hundred_thousand_groups_are_searched_in_one_go():
    group = np.repeat(np.arange(100_000), 2)
    start = np.tile([0, 5], 100_000)
    assert (first_busy_landings(group, start, start, start + 6, 2) == np.arange(1, 200_000, 2)).all()
