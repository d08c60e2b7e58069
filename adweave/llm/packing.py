"""Pack documents of tokens into training sequences of one fixed length.

Two packers share the tokenizing step:

* :func:`packed_matrices` packs within each input partition, so no token is
  shuffled, and writes ready rows of ids;
* :func:`packed_pieces` places the lengths of all documents and shuffles
  nothing but those, for the fewest sequences.

Only documents longer than a sequence are cut, into full pieces and a rest, so
joining the pieces of a document gives back its ids.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adweave.llm.exact_ids import map_documents, whole_numbers
from adweave.llm.textblock import blocks
from adweave.llm.tokens import WordTokenizer

LENGTH = 4096
SHARD_PIECES = 32_768
CHUNK_TOKENS = 8_000_000


def _pieces(batch: pd.DataFrame, tokenizer: WordTokenizer, end_id: int, length: int) -> Iterator[tuple]:
    """``doc_id, piece, start, ids`` for each piece of each document, in order."""
    docs = batch["doc_id"].tolist()
    for first, texts in blocks(batch["text"]):
        ids, ends = tokenizer.encode(texts, end_id)
        begin = 0
        for doc, end in zip(docs[first : first + len(texts)], ends.tolist()):
            for piece, start in enumerate(range(0, end - begin, length)):
                yield doc, piece, start, ids[begin + start : min(begin + start + length, end)]
            begin = end


class CapacityTree:
    """Counts of open rows by free space, searched for the tightest fit.

    A segment tree over the values 0 to ``capacity``; each node holds the number
    of rows below it, so the smallest free space of at least a wanted size is
    found in as many steps as the tree is high.
    """

    def __init__(self, capacity: int):
        self._width = 1 << capacity.bit_length()
        self._count = [0] * (2 * self._width)

    def add(self, free: int, change: int = 1) -> None:
        node = free + self._width
        while node:
            self._count[node] += change
            node >>= 1

    def tightest(self, size: int) -> int | None:
        """The smallest free space that holds ``size``, or None."""
        node = size + self._width
        if self._count[node]:
            return size
        while node > 1:
            if not node & 1 and self._count[node + 1]:
                node += 1
                break
            node >>= 1
        else:
            return None
        while node < self._width:
            node *= 2
            if not self._count[node]:
                node += 1
        return node - self._width


def best_fit_decreasing(sizes: list[int], capacity: int) -> list[list[int]]:
    """Positions of the sizes in each row, longest first, each in the tightest row that holds it."""
    tree, open_rows, rows = CapacityTree(capacity), [[] for _ in range(capacity + 1)], []
    for i in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        free = tree.tightest(sizes[i])
        if free is None:
            row, free = len(rows), capacity
            rows.append([])
        else:
            row = open_rows[free].pop()
            tree.add(free, -1)
        rows[row].append(i)
        if free > sizes[i]:
            open_rows[free - sizes[i]].append(row)
            tree.add(free - sizes[i])
    return rows


def _matrix_rows(pieces: list[tuple], length: int, pad_id: int) -> Iterator[pd.DataFrame]:
    rows = best_fit_decreasing([len(p[3]) for p in pieces], length)
    for at in range(0, len(rows), 256):
        part = rows[at : at + 256]
        ids = np.full((len(part), length), pad_id, dtype="<u4")
        positions = np.zeros((len(part), length), dtype="<u4")
        bounds = []
        for r, row in enumerate(part):
            end = 0
            bound = [0]
            for i in row:
                start, end = end, end + len(pieces[i][3])
                ids[r, start:end] = pieces[i][3]
                positions[r, start:end] = np.arange(end - start)
                bound.append(end)
            bounds.append(bound)
        yield pd.DataFrame(
            {
                "doc_ids": [[pieces[i][0] for i in row] for row in part],
                "doc_starts": [[pieces[i][2] for i in row] for row in part],
                "ids": [x.tobytes() for x in ids],
                "segment_bounds": bounds,
                "positions": [x.tobytes() for x in positions],
            }
        )


def packed_matrices(
    docs: DataFrame, tokenizer_path: str, end_id: int, length: int = LENGTH, pad_id: int = 0
) -> DataFrame:
    """Rows of exactly ``length`` token ids, best-fit-decreasing packed.

    ``docs`` has ``doc_id`` (long) and ``text``; other columns are ignored.
    Returns ``row_id, doc_ids, doc_starts, ids, segment_bounds, positions``:
    ``ids`` and ``positions`` hold ``length`` little-endian unsigned 32-bit
    numbers; segment i of a row covers ``segment_bounds[i]`` up to
    ``segment_bounds[i + 1]``, belongs to ``doc_ids[i]`` and starts
    ``doc_starts[i]`` ids into that document; ``positions`` count from 0 in
    each segment. What lies past the last bound is padding.

    Packing happens in the task that reads the documents, over about eight
    million tokens at a time, so memory is bounded, no token is shuffled and a
    lost task is simply run again. A NULL or empty text is its end id alone;
    repeated rows and rows without a doc_id are packed like any other.
    """

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokenizer = WordTokenizer.shared(tokenizer_path)
        waiting, size = [], 0
        for batch in batches:
            ids = pd.Series([None if i is None else int(i) for i in batch["doc_id"]], dtype=object)
            for piece in _pieces(batch.assign(doc_id=ids), tokenizer, end_id, length):
                waiting.append(piece)
                size += len(piece[3])
                if size >= CHUNK_TOKENS:
                    yield from _matrix_rows(waiting, length, pad_id)
                    waiting, size = [], 0
        yield from _matrix_rows(waiting, length, pad_id)

    schema = "doc_ids array<long>, doc_starts array<long>, ids binary, segment_bounds array<int>, positions binary"
    packed = map_documents(docs.select("doc_id", "text"), pack, schema)
    return packed.select(F.monotonically_increasing_id().alias("row_id"), "*")


def token_pieces(
    docs: DataFrame, tokenizer_path: str, end_id: int, length: int = LENGTH, with_ids: bool = False
) -> DataFrame:
    """One row ``doc_id, piece, start, length, ids_crc32`` per piece of each document.

    ``ids_crc32`` is the checksum of the piece's ids as little-endian unsigned
    32-bit numbers; ``with_ids`` adds these bytes as ``ids``.
    """

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokenizer = WordTokenizer.shared(tokenizer_path)
        for batch in batches:
            for at in range(0, len(batch), 1000):
                rows = []
                for doc, piece, start, ids in _pieces(batch.iloc[at : at + 1000], tokenizer, end_id, length):
                    raw = ids.astype("<u4").tobytes()
                    rows.append((doc, piece, start, len(ids), zlib.crc32(raw), *([raw] if with_ids else [])))
                if rows:
                    yield pd.DataFrame(rows, columns=names)

    schema = "doc_id long, piece int, start long, length long, ids_crc32 long" + ", ids binary" * with_ids
    names = [part.split()[0] for part in schema.split(", ")]
    return map_documents(docs.select("doc_id", "text"), cut, schema)


def sum_of_squares_places(sizes: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and offset of each size, keeping the gaps of open rows evenly spread.

    Sizes are placed longest first. Each goes where the sum over all gaps of the
    squared number of open rows with that gap becomes smallest; a new row is
    opened only where no open one has room.
    """
    count = np.zeros(capacity + 1)
    open_rows: list[list[int]] = [[] for _ in range(capacity + 1)]
    rows, offsets = np.zeros(len(sizes), dtype=np.int64), np.zeros(len(sizes), dtype=np.int64)
    made = 0
    for i in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[i])
        # Half the change of the sum when a row's gap g becomes g - size.
        change = count[: capacity + 1 - size] - count[size:] + 1.0
        change[0] = 0.5 - count[size]
        change[count[size:] == 0] = np.inf
        best = int(change.argmin())
        if change[best] == np.inf:
            row, gap = made, capacity
            made += 1
        else:
            gap = best + size
            row = open_rows[gap].pop()
            count[gap] -= 1
        rows[i], offsets[i] = row, capacity - gap
        if gap > size:
            open_rows[gap - size].append(row)
            count[gap - size] += 1
    return rows, offsets


def packed_pieces(docs: DataFrame, tokenizer_path: str, end_id: int, length: int = LENGTH) -> DataFrame:
    """Place every piece of every document: ``token_pieces`` plus ``sequence_id, offset``.

    The pieces of a sequence follow each other from offset 0 without gaps.
    Documents are tokenized once; their lengths, a few bytes each, are dealt by
    hash into shards of about 32,000 pieces that are packed independently, which
    costs a few sequences in ten thousand. NULL and empty texts are their end id
    alone, and repeated rows are packed as often as they occur.
    """
    pieces = token_pieces(docs, tokenizer_path, end_id, length).checkpoint()
    shards = max(1, round(pieces.count() / SHARD_PIECES))

    def place(shard: pd.DataFrame) -> pd.DataFrame:
        shard = shard.assign(doc_id=whole_numbers(shard["doc_id"])).sort_values(["doc_id", "piece"], kind="stable")
        row, offset = sum_of_squares_places(shard["length"].to_numpy(), length)
        return shard.assign(sequence_id=(shard["shard"].to_numpy() << 32) + row, offset=offset).drop(columns="shard")

    schema = "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long"
    shard = F.pmod(F.xxhash64("doc_id", "piece", F.monotonically_increasing_id()), F.lit(shards))
    dealt = pieces.withColumn("shard", shard).withColumn("doc_id", F.col("doc_id").cast("string"))
    return dealt.groupBy("shard").applyInPandas(place, schema)


def sequence_ids(placed: DataFrame, pieces: DataFrame) -> DataFrame:
    """The token ids of each sequence, from places and the pieces' ids.

    ``placed`` comes from :func:`packed_pieces`, ``pieces`` from
    :func:`token_pieces` with ids; documents need unique ids. Returns
    ``sequence_id, ids`` with the bytes of all pieces by offset.
    """
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    joined = F.aggregate(parts, F.lit(b""), lambda done, part: F.concat(done, part["ids"]))
    ids = pieces.select("doc_id", "piece", "ids")
    return placed.join(ids, ["doc_id", "piece"]).groupBy("sequence_id").agg(joined.alias("ids"))
