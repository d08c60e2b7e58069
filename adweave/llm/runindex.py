"""A run-length compressed Burrows-Wheeler index over many short byte strings.

Repetitive strings give a transform of few runs. The index keeps one entry per
run, with the text positions at which its first and last row begin, and finds
by them how far a string that is read from its end matches anything indexed.
"""

from __future__ import annotations

import numpy as np


def _ordered(first: np.ndarray, second: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions by both keys and then by place, and where the keys change in that order."""
    bits = max(len(first), 257).bit_length()
    if 3 * bits <= 63:  # keys and place fit one number, which sorts several times faster
        packed = np.sort((((first << bits) | second) << bits) | np.arange(len(first)))
        keys = packed >> bits
        return packed & ((1 << bits) - 1), keys[1:] != keys[:-1]
    keys = (first << 32) | second
    order = np.argsort(keys, kind="stable")
    return order, keys[order][1:] != keys[order][:-1]


class RunLengthIndex:
    """Index over ``texts``; ``labels`` rank them, as document ids do.

    ``width`` is the match length of interest: for it the smallest label among
    all occurrences is kept, once for each stretch of rows that agree in as
    many bytes.
    """

    def __init__(self, texts: list[bytes], labels: np.ndarray, width: int):
        self.width = width
        sizes = np.fromiter(map(len, texts), dtype=np.int64, count=len(texts))
        ends = np.cumsum(sizes + 1) - 1
        data = np.frombuffer(b"\0".join(texts) + b"\0", dtype=np.uint8).astype(np.int64) + 1
        data[ends] = 0  # smaller than every byte
        n = len(data)
        end = np.repeat(ends, sizes + 1)
        self._data = np.append(data, np.zeros(int(sizes.max(initial=0)) + 2, dtype=np.int64))
        self._longest = int(sizes.max(initial=0))

        # Suffixes by their bytes up to the end of their text, equal ones by position.
        # ``halves`` tells apart what differs in the first ``half`` bytes.
        place, half = np.arange(n), 1 << (width.bit_length() - 1)
        rank, known = data, 1
        halves = rank
        while known <= max(self._longest, half):
            if known == half:
                halves = rank
            ahead = place + known
            after = np.where(ahead <= end, rank[np.minimum(ahead, n - 1)] + 1, 0)
            order, changes = _ordered(rank, after)
            rank = np.empty(n, dtype=np.int64)
            rank[order] = np.concatenate(([0], np.cumsum(changes)))
            known *= 2

        before = np.where(order > 0, data[order - 1], 0)
        heads = np.flatnonzero(np.concatenate(([True], before[1:] != before[:-1])))
        self.symbols, self.starts = before[heads], heads
        self._last = np.append(heads[1:], n) - 1
        self._first_place, self._last_place = order[heads], order[self._last]
        by_symbol = np.argsort(self.symbols, kind="stable")
        lengths = (self._last - heads + 1)[by_symbol]
        # Rows that begin with a run's symbol, counted up to that run.
        self._target = np.empty(len(heads), dtype=np.int64)
        self._target[by_symbol] = np.cumsum(lengths) - lengths
        self._runs = self.symbols[by_symbol] * (len(heads) + 1) + by_symbol
        self._by_symbol = by_symbol

        # Rows that agree in their first ``width`` bytes, and their smallest label.
        text = np.repeat(np.arange(len(texts)), sizes + 1)
        rest = np.where(place + width <= end, halves[np.minimum(place + width - half, n - 1)], -1 - place)
        first, rest = halves[order], rest[order]
        agree = (first[1:] == first[:-1]) & (rest[1:] == rest[:-1])
        self._groups = np.flatnonzero(np.concatenate(([True], ~agree)))
        self._smallest = np.minimum.reduceat(labels[text[order]], self._groups)

    def _shared(self, a: np.ndarray, b: np.ndarray, limit: int) -> np.ndarray:
        """How many bytes from positions ``a`` and ``b`` on agree, up to ``limit``."""
        length, going = np.zeros(len(a), dtype=np.int64), np.arange(len(a))
        for k in range(limit):
            here, there = self._data[a[going] + k], self._data[b[going] + k]
            going = going[(here == there) & (here > 0)]
            if not len(going):
                break
            length[going] += 1
        return length

    def matches(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """``text, position, label`` of every stretch of ``width`` bytes that is indexed.

        Matching statistics, computed for all texts side by side, one byte
        from the end at a time: the row of the longest match is kept, and where
        it is not preceded by the next byte, the nearest run that is takes its
        place, above or below, whichever agrees for longer.
        """
        sizes = np.fromiter(map(len, texts), dtype=np.int64, count=len(texts))
        ends = np.cumsum(sizes)
        data = np.frombuffer(b"".join(texts), dtype=np.uint8).astype(np.int64) + 1
        row = np.zeros(len(texts), dtype=np.int64)
        place = np.full(len(texts), self._first_place[0] if len(self._first_place) else 0)
        length = np.zeros(len(texts), dtype=np.int64)
        found = []
        for back in range(1, int(sizes.max(initial=0)) + 1):
            live = np.flatnonzero(sizes >= back)
            symbol = data[ends[live] - back]
            run = np.searchsorted(self.starts, row[live], side="right") - 1
            lost = np.flatnonzero(self.symbols[run] != symbol)
            if len(lost):
                who, want = live[lost], symbol[lost]
                next_run = np.searchsorted(self._runs, want * (len(self.starts) + 1) + run[lost])
                options = []
                for at, rows, places in (
                    (next_run - 1, self._last, self._last_place),
                    (next_run, self.starts, self._first_place),
                ):
                    option = self._by_symbol[np.clip(at, 0, len(self._runs) - 1)]
                    fits = (at >= 0) & (at < len(self._runs)) & (self.symbols[option] == want)
                    reach = np.minimum(self._shared(place[who], places[option], self._longest), length[who])
                    options.append((np.where(fits, reach, -1), rows[option], places[option], option))
                up = options[0][0] >= options[1][0]
                reach, new_row, new_place, new_run = (np.where(up, a, b) for a, b in zip(*options))
                length[who], row[who], place[who] = np.maximum(reach, 0), new_row, new_place
                run[lost] = new_run
                known = np.ones(len(live), dtype=bool)
                known[lost[reach < 0]] = False  # a byte that is nowhere in the index
                row[who[reach < 0]] = 0
                place[who[reach < 0]] = self._first_place[0]
                live, run = live[known], run[known]
            row[live] = self._target[run] + row[live] - self.starts[run]
            place[live] -= 1
            length[live] += 1
            hit = live[length[live] >= self.width]
            if len(hit):
                group = np.searchsorted(self._groups, row[hit], side="right") - 1
                found.append((hit, sizes[hit] - back, self._smallest[group]))
        if not found:
            return (np.empty(0, dtype=np.int64),) * 3
        return tuple(np.concatenate(part) for part in zip(*found))
