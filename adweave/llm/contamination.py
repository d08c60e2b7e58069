"""Test items that occur in training documents, copied or edited.

Word sequences of a test item that are too rare to meet by chance serve as
seeds. Where a document holds a seed, the passage around it is aligned with the
item by the Smith-Waterman method over words, so that changed, missing and
added words lower the score instead of hiding the copy.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adweave.llm.exact_ids import map_documents
from adweave.llm.textblock import TextBlock, blocks, windows

SEED_WORDS = 4
MIN_SCORE = 0.5
BLOCK_ITEMS = 20_000
MATCH, MISMATCH, GAP = 2, -1, -1

_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[65:91] += 32
_FOLD[[i for i in range(33, 127) if not chr(i).isalnum()]] = 32


def _folded(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, int]:
    """Word hashes without regard to case and ASCII signs, their text, and the number of texts."""
    block = TextBlock(texts)
    block.data = _FOLD[block.data]
    starts, ends = block.words()
    return block.hashes(starts, ends), block.owner(starts), block.n


@dataclass
class Items:
    """Words and seeds of a block of test items."""

    ids: np.ndarray
    words: list[np.ndarray]
    seeds: np.ndarray
    seed_item: np.ndarray
    seed_at: np.ndarray


def alignment(item: np.ndarray, passage: np.ndarray) -> tuple[int, int]:
    """Best local alignment score of two word sequences and where it ends in the passage."""
    steps = np.arange(len(passage) + 1) * GAP
    row, best, end = np.zeros(len(passage) + 1), 0.0, 0
    for word in item:
        here = np.maximum(row + GAP, 0)
        here[1:] = np.maximum(here[1:], row[:-1] + np.where(passage == word, MATCH, MISMATCH))
        row = np.maximum.accumulate(here - steps) + steps
        top = int(row.argmax())
        if row[top] > best:
            best, end = float(row[top]), top
    return int(best), end


def _word_counts(vocabulary: np.ndarray):
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total, found = 0, np.zeros(len(vocabulary), dtype=np.int64)
        for batch in batches:
            for _, texts in blocks(batch["text"]):
                words, _, _ = _folded(texts)
                total += len(words)
                at = np.minimum(np.searchsorted(vocabulary, words), len(vocabulary) - 1)
                found += np.bincount(at[vocabulary[at] == words], minlength=len(vocabulary))
        used = np.flatnonzero(found)
        yield pd.DataFrame({"word": np.append(used, -1), "n": np.append(found[used], total)})

    return count


def _prepare(docs: DataFrame, rows: pd.DataFrame) -> Items | None:
    words, owner, n = _folded([t.encode() if isinstance(t, str) else b"" for t in rows["text"]])
    vocabulary = np.unique(words)
    if not len(vocabulary):
        return None
    counted = docs.select("text").mapInPandas(_word_counts(vocabulary), "word long, n long").groupBy("word").sum("n")
    counts = {r[0]: r[1] for r in counted.collect()}
    total = max(counts.pop(-1, 0), 1)
    share = np.full(len(vocabulary), 0.5 / total)
    for at, seen in counts.items():
        share[at] = seen / total
    seeds, first = windows(words, owner, SEED_WORDS)
    chance = np.log(share)[np.searchsorted(vocabulary, words)]
    expected = np.log(total) + sum((chance[first + k] for k in range(SEED_WORDS)), np.zeros(len(first)))
    item = owner[first]
    rarest = np.full(n, np.inf)
    np.minimum.at(rarest, item, expected)
    rare = expected <= np.maximum(0.0, rarest[item])
    start = np.searchsorted(owner, np.arange(n + 1))
    order = np.argsort(seeds[rare], kind="stable")
    return Items(
        rows["item_id"].to_numpy(),
        [words[start[i] : start[i + 1]] for i in range(n)],
        seeds[rare][order],
        item[rare][order],
        (first - start[item])[rare][order],
    )


def _matches(items: Items, texts: list[bytes]) -> Iterator[tuple[int, int, float, int]]:
    """``text, item, score, end`` for every passage of a text that aligns with an item."""
    words, owner, n = _folded(texts)
    start = np.searchsorted(owner, np.arange(n + 1))
    found, first = windows(words, owner, SEED_WORDS)
    low, high = np.searchsorted(items.seeds, found), np.searchsorted(items.seeds, found, side="right")
    hit = np.flatnonzero(high > low)
    times = (high - low)[hit]
    at = np.repeat(low[hit], times) + np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
    word = np.repeat(first[hit], times)
    text, item, begin = owner[word], items.seed_item[at], word - items.seed_at[at]
    done = (-1, -1, -1)
    for i in np.lexsort((begin, item, text)).tolist():
        known = items.words[item[i]]
        if (text[i], item[i]) == done[:2] and begin[i] + len(known) <= done[2]:
            continue  # the passage aligned last holds this one too
        low_end = max(begin[i] - len(known) // 2, start[text[i]])
        high_end = min(begin[i] + 2 * len(known), start[text[i] + 1])
        score, end = alignment(known, words[low_end:high_end])
        done = (text[i], item[i], high_end)
        yield int(text[i]), int(item[i]), score / (MATCH * len(known)), int(low_end - start[text[i]] + end)


def contaminated_documents(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row ``doc_id, item_id, score, end_word`` per document and test item found in it.

    ``docs`` has ``doc_id`` (long) and ``text``, ``benchmark`` has ``item_id``
    (long) and ``text``; other columns are ignored. ``score`` is the alignment
    score as a share of that of an exact copy, at least 0.5; ``end_word`` tells
    after how many words of the document the best such passage ends.

    A four-word sequence is a seed if fewer than one occurrence is expected
    from how often its words occur in all documents; an item without one uses
    its rarest. Test items are taken in blocks of 20,000, each small enough to
    send to every task, and each block is compared with every document.

    Case and ASCII punctuation are ignored. NULL, empty and shorter items match
    nothing, nor do NULL and empty documents. Repeated documents and items give
    repeated matches once per distinct pair of ids.
    """
    spark = docs.sparkSession
    schema = "doc_id long, item_id long, score double, end_word long"
    items = benchmark.select("item_id", "text").where("text IS NOT NULL")
    parts = -(-items.count() // BLOCK_ITEMS)
    found = spark.createDataFrame([], schema)
    for part in range(parts):
        own = items.where(F.pmod(F.xxhash64("text"), F.lit(parts)) == part)
        prepared = _prepare(docs, own.toPandas())
        if prepared is None:
            continue
        shared = spark.sparkContext.broadcast(prepared)

        def search(batches: Iterator[pd.DataFrame], shared=shared) -> Iterator[pd.DataFrame]:
            for batch in batches:
                for first, texts in blocks(batch["text"]):
                    hits = [h for h in _matches(shared.value, texts) if h[2] >= MIN_SCORE]
                    if hits:
                        text, item, score, end = zip(*hits)
                        yield pd.DataFrame(
                            {
                                "doc_id": batch["doc_id"].iloc[[first + t for t in text]].to_numpy(),
                                "item_id": shared.value.ids[list(item)],
                                "score": score,
                                "end_word": end,
                            }
                        )

        found = found.unionByName(map_documents(docs.select("doc_id", "text"), search, schema))
    best = F.max(F.struct("score", "end_word"))
    return found.groupBy("doc_id", "item_id").agg(best.alias("best")).select("doc_id", "item_id", "best.*")


def without_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents, with all their columns, less those that hold a test item."""
    found = contaminated_documents(docs, benchmark).select("doc_id").distinct()
    return docs.join(found, "doc_id", "left_anti")
