"""One-off weeks and lasting level shifts in the history of one series.

A level is the mean of the weeks between two shifts.  Noise is measured by the
changes from week to week, which neither a few odd weeks nor a shift can inflate.
"""

from __future__ import annotations

import numpy as np

#: Weeks that a level must last on both sides of a shift: a year, so that a season is no shift.
LASTING = 52
#: How many standard deviations a single week, and the difference of two levels, must exceed.
ODD_WEEK = 4.5
SHIFT = 5.0
_NEAR = 9


def noise_scale(y: np.ndarray) -> float:
    """The standard deviation of the noise, by the median change; weeks without a change do not count."""
    changes = np.abs(np.diff(y))
    changes = changes[changes > 0]
    return float(np.median(changes)) / (0.6744898 * 2 ** 0.5) if len(changes) else 0.0


def running_median(y: np.ndarray) -> np.ndarray:
    """The median of the nine weeks around each week; at the ends, of the nearest nine."""
    if len(y) < _NEAR:
        return np.full(len(y), np.median(y))
    inner = np.median(np.lib.stride_tricks.sliding_window_view(y, _NEAR), axis=1)
    return np.pad(inner, _NEAR // 2, mode="edge")


def shifts(y: np.ndarray, scale: float) -> list[int]:
    """Where new levels start: split at the clearest shift, then look at both sides of it."""
    n = len(y)
    if n < 2 * LASTING:
        return []
    at = np.arange(LASTING, n - LASTING + 1)
    before = np.cumsum(y)[at - 1]
    gap = np.abs((y.sum() - before) / (n - at) - before / at) / np.sqrt(1 / at + 1 / (n - at))
    best = int(np.argmax(gap))
    if gap[best] <= SHIFT * scale:
        return []
    start = int(at[best])
    return [*shifts(y[:start], scale), start, *(start + k for k in shifts(y[start:], scale))]


def find_events(y: np.ndarray, holiday: np.ndarray) -> list[tuple[int, str, float]]:
    """Events as (week, kind, effect), at most one a week: ``spike``, ``dip`` or ``level_shift``.

    What holiday weeks have in common is taken out first and is no event.  A constant
    series has no events.
    """
    if not len(y):
        return []
    aside = y - running_median(y)
    if holiday.any() and not holiday.all():
        y = y - holiday * (np.median(aside[holiday]) - np.median(aside[~holiday]))
    scale = noise_scale(y)
    if not scale:
        return []
    near = running_median(y)
    calm = np.where(np.abs(y - near) > ODD_WEEK * scale, near, y)
    starts = shifts(calm, scale)
    bounds = [0, *starts, len(y)]
    levels = np.array([calm[a:b].mean() for a, b in zip(bounds[:-1], bounds[1:], strict=True)])
    rest = y - np.repeat(levels, np.diff(bounds))
    found = {int(k): ("spike" if rest[k] > 0 else "dip", float(rest[k])) for k in np.flatnonzero(np.abs(rest) > ODD_WEEK * scale)}
    found |= {k: ("level_shift", float(step)) for k, step in zip(starts, np.diff(levels), strict=True)}
    return [(k, *found[k]) for k in sorted(found)]
