"""Suffix arrays by induced sorting, and common prefixes of neighbouring suffixes, on numpy arrays.

Suffixes that are smaller than the one after them, but come after a larger one, are sorted first: by the
same procedure, on a shorter text in which each piece between them is one symbol. All other suffixes
follow from theirs in two scans. A scan moves forward by as many entries at once as do not place anything
among themselves.
"""

from __future__ import annotations

import numpy as np


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Starts of all suffixes in order; the last symbol must be the only smallest one, symbols are from 0.

    Symbols that follow each other in the text should not mostly be neighbours in value, or the scans move slowly.
    """
    if len(text) == 1:
        return np.zeros(1, dtype=np.int32)
    text = text.astype(np.min_scalar_type(int(text.max())))  # narrow symbols are read and sorted faster
    smaller = _smaller_than_next(text)
    starts = np.flatnonzero(smaller[1:] & ~smaller[:-1]) + 1  # the leftmost of each run of smaller suffixes
    pieces = _induce(text, smaller, starts)
    is_start = np.zeros(len(text), dtype=bool)
    is_start[starts] = True
    names, count = _names(text, starts, pieces[is_start[pieces]])
    order = np.argsort(names) if count == len(starts) else suffix_array(names)
    return _induce(text, smaller, starts[order])


def _smaller_than_next(text: np.ndarray) -> np.ndarray:
    """Whether each suffix is smaller than the next one; within a run of one symbol, what follows decides."""
    changes = np.flatnonzero(text[:-1] != text[1:])
    rises = text[changes] < text[changes + 1]
    return np.append(np.repeat(rises, np.diff(changes, prepend=-1)), True)


def _names(text: np.ndarray, starts: np.ndarray, ordered: np.ndarray) -> tuple[np.ndarray, int]:
    """A number for each piece from one start to the next, in text order, equal for equal pieces; and how many there are."""
    length = np.zeros(len(text), dtype=np.int64)
    length[starts[:-1]] = np.diff(starts) + 1
    length[starts[-1]] = 1
    left, right = ordered[:-1], ordered[1:]
    differs = length[left] != length[right]
    same = np.flatnonzero(~differs)
    at = 0
    while len(same):
        unequal = text[left[same] + at] != text[right[same] + at]
        differs[same[unequal]] = True
        at += 1
        same = same[~unequal & (length[left[same]] > at)]
    name_at = np.zeros(len(text), dtype=np.int32)
    name_at[ordered] = np.concatenate([[0], np.cumsum(differs)])
    return name_at[starts], int(differs.sum()) + 1


def _induce(text: np.ndarray, smaller: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """All suffixes in order, given some that are; from unordered starts, their pieces come out in order."""
    ends = np.cumsum(np.bincount(text))
    heads = np.concatenate([[0], ends[:-1]])
    found = np.zeros(len(text), dtype=np.int32)  # places still empty hold 0, before which nothing comes
    symbols = text[starts]
    by_symbol = _stable_order(symbols)
    found[_places(symbols[by_symbol], ends - np.bincount(symbols, minlength=len(ends)))] = starts[by_symbol]
    _scan(text, ~smaller, found, heads)
    # Smaller suffixes fill their symbol's places from the end; the same scan, seen from the other side.
    found[smaller[found]] = 0
    found[0] = len(text) - 1
    mirrored = found[::-1]
    _scan(text, smaller, mirrored, len(text) - ends)
    return found


def _stable_order(symbols: np.ndarray) -> np.ndarray:
    """Positions by symbol; narrow symbols are sorted in linear time."""
    return np.argsort(symbols, kind="stable")


def _places(ordered: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Places for symbols that come in order: from `first` of each symbol on."""
    at = np.arange(len(ordered))
    opens = at.copy()
    opens[1:][ordered[1:] == ordered[:-1]] = 0
    return first[ordered] + at - np.maximum.accumulate(opens)


def _scan(text: np.ndarray, wanted: np.ndarray, found: np.ndarray, free: np.ndarray) -> None:
    """Go through `found` and place the suffix before each entry, if wanted, in its symbol's next free place."""
    free = free.copy()
    changes = np.flatnonzero(np.concatenate([[True], text[1:] != text[:-1]]))
    alike = np.arange(len(text)) - np.repeat(changes, np.diff(changes, append=len(text)))  # equal symbols right before
    # One number tells a suffix's symbol, and whether the next suffix has the same; -1 if it isn't wanted.
    codes = np.full(len(text), -1, dtype=np.int32)
    codes[:-1] = np.where(wanted[:-1], 2 * text[:-1].astype(np.int32) + (text[:-1] == text[1:]), -1)
    run_done = np.zeros(len(free), dtype=bool)
    at, step = 0, 1024
    while at < len(found):
        block = found[at:at + step]
        taken = len(block)
        before = block - 1
        code = codes[before]
        which = np.flatnonzero(code >= 0)
        if len(which):
            code, before = code[which], before[which]
            symbols = code >> 1
            within = (code & 1).astype(bool)
            if within.any():
                # Places under the own symbol: all that a run of it leads to is placed at once, when its turn comes.
                waiting = np.flatnonzero(within & ~run_done[symbols])
                if len(waiting):
                    keep = int(waiting[0])
                    taken = int(which[keep])
                    if taken == 0:
                        symbol = symbols[0]
                        run_done[symbol] = True
                        free[symbol] = _place_runs(found, at, int(free[symbol]), alike)
                        continue
                    before, symbols, within, which = before[:keep], symbols[:keep], within[:keep], which[:keep]
                others = ~within
                before, symbols, which = before[others], symbols[others], which[others]
        if len(which):
            # Stop before the first place that this block fills itself.
            limit = int(free[symbols].min()) - at
            if limit < taken:
                keep = int(np.searchsorted(which, limit))
                before, symbols, taken = before[:keep], symbols[:keep], limit
            order = _stable_order(symbols.astype(text.dtype))
            ordered = symbols[order]
            places = _places(ordered, free)
            found[places] = before[order]
            free[ordered] = places + 1  # of equal symbols the last one counts
        at += taken
        step = min(1 << 16, 2 * step) if taken == step else max(256, step // 2) if taken < step // 8 else step


def _place_runs(found: np.ndarray, at: int, free: int, alike: np.ndarray) -> int:
    """Place what comes before the entries from `at` to `free` within their runs, one step back at a time."""
    ends = found[at:free]
    steps = alike[ends]
    total = int(steps.sum())
    back = np.arange(total) - np.repeat(np.cumsum(steps) - steps, steps) + 1
    found[free:free + total] = (np.repeat(ends, steps) - back)[np.argsort(back, kind="stable")]
    return free + total


def common_prefixes(text: np.ndarray, order: np.ndarray, room: np.ndarray) -> np.ndarray:
    """For each place in `order`, how many symbols its suffix shares with the one before, `room[start]` at most.

    Worked out in text order: after a suffix that shares n symbols, the next one shares n - 1 unless the
    symbols before the two differ, so only the latter are compared. `room` must fall by one from each
    start to the next, or rise where a new passage begins.
    """
    previous = np.full(len(text), -1, dtype=np.int64)
    previous[order[1:]] = order[:-1]
    own = np.arange(len(text))
    fresh = (own == 0) | (previous <= 0) | (text[own - 1] != text[previous - 1]) | (room != np.roll(room, 1) - 1)
    starts = np.flatnonzero(fresh)
    shared = np.zeros(len(text), dtype=np.int64)
    active = starts[previous[starts] >= 0]
    at = 0
    while len(active):
        active = active[(room[active] > at) & (np.maximum(active, previous[active]) + at < len(text))]
        active = active[text[active + at] == text[previous[active] + at]]
        at += 1
        shared[active] = at
    last = np.maximum.accumulate(np.where(fresh, own, 0))
    return np.maximum(shared[last] - (own - last), 0)[order]
