"""When a number is first seen to run several calls at once, worked out for many callers and days together."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd

ALERT_ROW = "caller string, day int, landed long"


def first_busy_landings(group: np.ndarray, landed: np.ndarray, start: np.ndarray, end: np.ndarray, limit: int) -> np.ndarray:
    """For each group, which call is the first to land that makes ``limit`` of its calls run at once; -1 if none is.

    ``group`` counts up from 0. A call ends just before its end. All groups are searched by halves at the same time.
    """
    n = len(group)
    call, step = np.tile(np.arange(n), 2), np.repeat([1, -1], n)
    order = np.lexsort((step, np.concatenate([start, end]), group[call]))
    call, step = call[order], step[order]
    by_landing = np.lexsort((landed, group))
    rank = np.empty(n, np.int64)
    rank[by_landing] = np.arange(n)
    low = np.searchsorted(group, np.arange(group[-1] + 1))
    high, events = np.append(low[1:], n) - 1, 2 * low

    def busy(last: np.ndarray) -> np.ndarray:
        # Each group's steps add up to nothing, so the next one starts from none.
        running = np.cumsum(np.where(rank[call] <= last[group[call]], step, 0))
        return np.maximum.reduceat(running, events) >= limit

    found = busy(high)
    low = np.where(found, low, high)
    while (low < high).any():
        middle = (low + high) // 2
        enough = busy(middle)
        low, high = np.where(enough, low, np.minimum(middle + 1, high)), np.where(enough, middle, high)
    return np.where(found, by_landing[high], -1)


def alerts_of(calls: pd.DataFrame, limit: int) -> pd.DataFrame:
    """One row for each caller and day with ``limit`` calls at once; rows of one caller and day lie together."""
    caller, day = calls["caller"].to_numpy(), calls["day"].to_numpy()
    group = np.cumsum(np.append(False, (caller[1:] != caller[:-1]) | (day[1:] != day[:-1])))
    at = first_busy_landings(group, *(calls[c].to_numpy() for c in ("landed", "start", "end")), limit)
    return calls.iloc[at[at >= 0]][["caller", "day", "landed"]]


def alert_rows(limit: int) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """The alerts of calls sorted by caller and day; a caller's day may go on in the next frame."""

    def update(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[pd.DataFrame] = []
        for frame in frames:
            if frame.empty:
                continue
            last = ((frame["caller"] == frame["caller"].iloc[-1]) & (frame["day"] == frame["day"].iloc[-1])).to_numpy()
            if not last.all():
                yield alerts_of(pd.concat([*held, frame[~last]]), limit)
                held = []
            held.append(frame[last])
        if held:
            yield alerts_of(pd.concat(held), limit)

    return update
