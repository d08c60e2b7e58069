"""Words, lines and their hashes for many whole texts at once.

Texts are laid end to end as UTF-8 bytes, one newline after each, so numpy
handles a few megabytes per call instead of one word at a time. Words are
the longest runs of bytes other than the six ASCII white-space characters.
Hashes have 64 bits: a polynomial over the bytes, so that the hash of any
stretch comes from two prefix sums, followed by a mixing step.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

# The C library's call for this; not all have one.
_trim = getattr(ctypes.CDLL(None), "malloc_trim", None)

BLOCK_BYTES = 1 << 20
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))

WHITE_SPACE = np.zeros(256, dtype=bool)
WHITE_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True

_powers = {"up": np.ones(1, dtype=np.uint64), "down": np.ones(1, dtype=np.uint64)}


def use_small_batches(spark: SparkSession) -> None:
    """Hand texts to Python tasks 500 or 4 megabytes at a time instead of 10,000.

    Whole documents are long; at the default, one batch can take more memory
    than all that is computed from it.
    """
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "500")
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(4 << 20))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the information of each 64-bit value over all of its bits."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_powers["up"]) < n:
        size = max(n, BLOCK_BYTES + 1)
        for name, base in (("up", _BASE), ("down", _INVERSE)):
            table = np.full(size, base, dtype=np.uint64)
            table[0] = 1
            _powers[name] = np.multiply.accumulate(table)
    return _powers["up"], _powers["down"]


def blocks(texts: Sequence[str | None], limit: int = BLOCK_BYTES) -> Iterator[tuple[int, list[bytes]]]:
    """Cut a column of texts into runs of about ``limit`` bytes, NULL as empty.

    Yields the position of a run's first text and the run's encoded texts.
    A text longer than the limit forms a run of its own. When all are done, freed
    memory goes back to the system: Spark keeps Python workers for later steps,
    beside those that it starts for them.
    """
    run: list[bytes] = []
    first = size = 0
    for i, text in enumerate(texts):
        raw = text.encode("utf-8", "surrogatepass") if isinstance(text, str) else b""
        if run and size + len(raw) > limit:
            yield first, run
            run, first, size = [], i, 0
        run.append(raw)
        size += len(raw) + 1
    if run:
        yield first, run
    del run
    release_memory()


def release_memory() -> None:
    """Return memory that this process has freed but still holds."""
    pa.default_memory_pool().release_unused()
    if _trim is not None:
        _trim(0)


class TextBlock:
    """Encoded texts laid end to end, with hashes of any stretch."""

    def __init__(self, texts: Sequence[bytes]):
        self.n = len(texts)
        self.data = np.frombuffer(b"\n".join(texts) + b"\n", dtype=np.uint8)
        lengths = np.fromiter(map(len, texts), dtype=np.int64, count=self.n)
        self.ends = np.cumsum(lengths + 1) - 1
        self.starts = self.ends - lengths
        self._prefix: np.ndarray | None = None

    def owner(self, positions: np.ndarray) -> np.ndarray:
        """Index of the text that holds each byte position."""
        return np.searchsorted(self.ends, positions, side="left")

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """64-bit hash of the bytes in each half-open stretch."""
        prefix, down = self._sums()
        return mix((prefix[ends] - prefix[starts]) * down[starts])

    def rolling(self, width: int) -> np.ndarray:
        """Hash of the ``width`` bytes from every position on, less well mixed in its low bits."""
        prefix, down = self._sums()
        found = prefix[width:] - prefix[:-width]
        found *= down[: len(found)]
        found ^= found >> np.uint64(32)
        found *= np.uint64(0xD6E8FEB86659FD93)
        return found

    def _sums(self) -> tuple[np.ndarray, np.ndarray]:
        up, down = _power_tables(len(self.data) + 1)
        if self._prefix is None:
            self._prefix = np.zeros(len(self.data) + 1, dtype=np.uint64)
            np.cumsum((self.data + np.uint64(1)) * up[: len(self.data)], out=self._prefix[1:])
        return self._prefix, down

    def words(self) -> tuple[np.ndarray, np.ndarray]:
        """Start and end of every word, in order; no word crosses two texts."""
        inside = np.zeros(len(self.data) + 2, dtype=np.int8)
        inside[1:-1] = ~WHITE_SPACE[self.data]
        edges = np.flatnonzero(np.diff(inside))
        return edges[::2], edges[1::2]


def windows(words: np.ndarray, owner: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash and first word of every ``width`` consecutive words of one text.

    ``words`` holds word hashes in order, ``owner`` the text of each word.
    """
    count = len(words) - width + 1
    if count <= 0:
        return np.empty(0, dtype=np.uint64), np.empty(0, dtype=np.int64)
    total = np.zeros(count, dtype=np.uint64)
    for k in range(width):
        total = total * _BASE + words[k : k + count]
    first = np.flatnonzero(owner[:count] == owner[width - 1 :])
    return mix(total[first]), first


def shingles(block: TextBlock, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash and text of every word shingle; a text shorter than one shingle has one."""
    starts, ends = block.words()
    owner = block.owner(starts)
    words = block.hashes(starts, ends)
    found, first = windows(words, owner, width)
    per_text = np.bincount(owner, minlength=block.n)
    short = np.flatnonzero((per_text > 0) & (per_text < width))
    if len(short):
        keep = np.isin(owner, short)
        rank = np.arange(len(words)) - np.searchsorted(owner, owner)
        own = np.zeros(block.n, dtype=np.uint64)
        np.add.at(own, owner[keep], mix(words[keep] + rank[keep].astype(np.uint64)))
        found = np.concatenate([found, mix(own[short])])
        first = np.concatenate([first, np.searchsorted(owner, short)])
    return found, owner[first] if len(first) else first
