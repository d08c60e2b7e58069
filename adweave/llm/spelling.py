"""Group spelling variants of the words of a corpus.

Two words are near if one inserted, deleted or replaced letter turns one into the
other. One letter can only touch one half of a word, so the search has two parts:
match the first half exactly and go on to the right with one error allowed, or
match the second half exactly and go on to the left. The vocabulary is indexed for
reading in both directions (:class:`WordIndex` over the words, and over the words
reversed); each part of the search keeps to one of them.

Near words share their first or their last letters. Spark deals the vocabulary by
these letters, once for each direction, into tiles of words to search for and words
to search in. A run of letters with too many words for one index has several tiles,
so no task holds more than a bounded share of the vocabulary.
"""

from __future__ import annotations

import string

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LETTERS = "[A-Za-zÀ-ÿ]+"
MIN_LETTERS = 6
MIN_COUNT = 5
# A word yields to a near one that is this many times as frequent.
RATIO = 5
INDEX_LETTERS = 1 << 17
QUERIES = 4096


def word_runs(docs: DataFrame) -> DataFrame:
    """``doc_id, word``: every run of letters in every text, with A to Z in lower case.

    A NULL or empty text has none. Other columns of ``docs`` are ignored.
    """
    lower = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    return docs.select("doc_id", F.explode(F.regexp_extract_all(lower, F.lit(LETTERS), 0)).alias("word"))


class WordIndex:
    """FM-index over distinct words with a mark between them, read from left to right.

    For every place in the text the letters before it, last one first and back to
    the mark, are a context; ``following`` holds the letter after each context in
    sorted order. The contexts that end in what was read so far form an interval
    of ranks, and reading another letter maps it to the next interval.
    """

    def __init__(self, words: list[str]):
        text = np.frombuffer("\0".join(["", *words]).encode("utf-32-le"), dtype=np.uint32)
        self.letters, code = np.unique(text, return_inverse=True)
        self.size = len(text)
        starts = np.flatnonzero(code == 0)
        word = np.cumsum(code == 0) - 1
        before = np.arange(self.size) - starts[word]
        # Contexts are ranked by 1, 2, 4, ... of their letters.
        rank, reach = code.astype(np.int64), 1
        while reach <= before.max(initial=0):
            further = np.where(before >= reach, np.roll(rank, reach) + 1, 0)
            rank = np.unique(rank * (self.size + 2) + further, return_inverse=True)[1]
            reach *= 2
        order = np.argsort(rank, kind="stable")
        self.following = np.append(code[1:], 0)[order].astype(np.int64)
        self.places = np.sort(self.following * self.size + np.arange(self.size))
        self.ended = word[order[self.places[: len(words)]]]

    def encode(self, text: np.ndarray) -> np.ndarray:
        """Letter codes; letters that no word holds get a code that is never found."""
        at = np.minimum(np.searchsorted(self.letters, text), len(self.letters) - 1)
        return np.where(self.letters[at] == text, at, len(self.letters))

    def read(self, letter: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The intervals after one more letter; empty ones have equal ends."""
        return np.searchsorted(self.places, letter * self.size + low), np.searchsorted(self.places, letter * self.size + high)

    def branches(self, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs ``interval number, letter`` for the letters that can follow; wide intervals list all letters."""
        count = len(self.letters)
        wide = np.flatnonzero(high - low > count)
        narrow = np.flatnonzero(high - low <= count)
        size = (high - low)[narrow]
        rank = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size - low[narrow], size)
        met = np.unique(np.repeat(narrow, size) * count + self.following[rank])
        met = np.concatenate([met, (wide[:, None] * count + np.arange(count)).ravel()])
        met = met[met % count > 0]
        return met // count, met % count

    def one_error(self, words: list[str], exact: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs ``word number, indexed word`` one edit apart, the edit behind the first ``exact`` letters.

        All words are read in step. States without an error branch into every
        insertion, deletion and replacement; those with one go on exactly.
        """
        length = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
        begin = np.cumsum(length + 1) - length - 1
        text = self.encode(np.frombuffer("\0".join([*words, ""]).encode("utf-32-le"), dtype=np.uint32))
        clean = np.arange(len(words)), np.zeros(len(words), dtype=np.int64), np.full(len(words), int((self.places < self.size).sum()))
        wrong = tuple(np.empty(0, dtype=np.int64) for _ in range(3))
        found = []

        def on(state, letter):
            low, high = self.read(letter, state[1], state[2])
            alive = low < high
            return state[0][alive], low[alive], high[alive]

        def joined(*states):
            return tuple(np.concatenate(parts) for parts in zip(*states))

        def where(state, mask):
            return tuple(part[mask] for part in state)

        for at in range(int(length.max(initial=0)) + 1):
            branching = where(clean, exact[clean[0]] <= at)
            branch, letter = self.branches(branching[1], branching[2])
            wide = where(branching, branch)
            wrong = joined(wrong, on(wide, letter))
            over = length[wrong[0]] == at
            word, low, high = on(where(wrong, over), np.zeros(int(over.sum()), dtype=np.int64))
            found.append((word, self.ended[low]))
            wrong, clean = where(wrong, ~over), where(clean, length[clean[0]] > at)
            more = length[branching[0]] > at
            skipped = where(branching, more)
            replaced = more[branch] & (letter != text[begin[wide[0]] + at])
            wrong = joined(on(wrong, text[begin[wrong[0]] + at]), skipped, on(where(wide, replaced), letter[replaced]))
            clean = on(clean, text[begin[clean[0]] + at])
            if not len(clean[0]) and not len(wrong[0]):
                break
        return joined(*found)


def _searched(tile: pd.DataFrame) -> pd.DataFrame:
    """``word, near, near_n`` for one tile; words are given in reading direction."""
    targets, queries = tile[tile["target"]], tile.loc[~tile["target"], "word"].tolist()
    index, parts = WordIndex(targets["word"].tolist()), []
    for i in range(0, len(queries), QUERIES):
        some = queries[i : i + QUERIES]
        exact = tile.loc[~tile["target"], "exact"].to_numpy()[i : i + QUERIES]
        word, near = index.one_error(some, exact)
        rows = targets.iloc[near].reset_index(drop=True)
        parts.append(pd.DataFrame({"word": np.array(some, dtype=object)[word], "near": rows["word"], "near_n": rows["n"]}))
    return pd.concat(parts) if parts else pd.DataFrame({"word": [], "near": [], "near_n": []})


def _near_words(vocabulary: DataFrame, letters: int, shared: int) -> DataFrame:
    """Near words whose edit lies behind the first half of ``word``; ``exact`` is that half's length."""
    buckets = letters // INDEX_LETTERS + 1
    dealt = vocabulary.withColumn("bucket", F.pmod(F.xxhash64(F.substring("word", 1, shared)), F.lit(buckets)))
    size = dealt.groupBy("bucket").agg(F.ceil(F.sum(F.length("word") + 1) / INDEX_LETTERS).cast("int").alias("parts"))
    own = F.pmod(F.xxhash64("word"), F.col("parts")).cast("int")
    met = dealt.join(size, "bucket").withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    roles = F.array(
        F.struct(F.col("own").alias("row"), F.col("other").alias("column"), F.lit(False).alias("target")),
        F.struct(F.col("other").alias("row"), F.col("own").alias("column"), F.lit(True).alias("target")),
    )
    tiles = met.select("bucket", "word", "n", "exact", F.inline(roles))
    return tiles.groupBy("bucket", "row", "column").applyInPandas(_searched, "word string, near string, near_n long")


def near_words(vocabulary: DataFrame, min_letters: int = MIN_LETTERS) -> DataFrame:
    """``word, near, near_n``: every ordered pair of words one edit apart, once.

    ``vocabulary`` has distinct words of at least ``min_letters`` code points with
    their count ``n``.
    """
    letters = vocabulary.agg(F.sum(F.length("word") + 1)).first()[0] or 0
    half = F.floor(F.length("word") / 2)
    back = vocabulary.select(F.reverse("word").alias("word"), "n", (F.length("word") - half).alias("exact"))
    right = _near_words(vocabulary.withColumn("exact", half), letters, min_letters // 2)
    left = _near_words(back, letters, min_letters // 2)
    both = right.unionByName(left.withColumns({"word": F.reverse("word"), "near": F.reverse("near")}))
    return both.groupBy("word", "near").agg(F.max("near_n").alias("near_n"))


def _roots(forms: DataFrame) -> DataFrame:
    """``word, root``: where the chain of forms that starts at each word ends.

    Every form is more frequent than its word, so chains end. Each pass doubles the
    length of chain that is followed.
    """
    state = forms.select("word", F.col("form").alias("root")).checkpoint()
    while True:
        ahead = state.select(F.col("word").alias("root"), F.col("root").alias("next"))
        step = state.join(ahead, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")
        ).checkpoint()
        state = step.select("word", "root")
        if step.where("moved").isEmpty():
            return state


def spelling_groups(words: DataFrame, min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT, ratio: int = RATIO) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` for each word with enough letters and occurrences.

    ``words`` has one row per occurrence in its column ``word``; NULL and short
    ones are left out, other columns are ignored. ``n_near`` counts the near words.
    ``form`` is the most frequent of them, the first in code-point order among
    equals, if it occurs at least ``ratio`` times as often as the word, else NULL.
    ``root`` is the end of the chain of forms, or the word itself.
    """
    counted = words.where(F.length("word") >= min_letters).groupBy("word").agg(F.count("*").alias("n"))
    vocabulary = counted.where(F.col("n") >= min_count).checkpoint()
    best = near_words(vocabulary, min_letters).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("rank"), "near")).alias("best")
    )
    joined = vocabulary.join(best, "word", "left")
    strong = -F.col("best.rank") >= ratio * F.col("n")
    judged = joined.select(
        "word", F.when(strong, F.col("best.near")).alias("form"), "n",
        F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"), F.when(strong, -F.col("best.rank")).alias("form_n"),
    ).checkpoint()
    roots = _roots(judged.where("form IS NOT NULL"))
    return judged.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
