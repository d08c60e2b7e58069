"""Toxicity scores by the nearest labelled examples.

Texts are compared by TF-IDF cosine over pieces of words. Labelled rows first
choose the pieces: all five-letter pieces that toxic texts hold more often than
chance explains (chi-square). Word beginnings and ends count as letters, so
compounds and inflected forms share pieces with the words they derive from. All
words together are one more term of small weight; it tells a long text that holds a
piece once, by chance, from one that is full of them.

The examples form an inverted index whose postings are cut into blocks of
neighbouring examples, each with the largest weight that a piece has in it. A
search visits blocks by falling upper bound and ends when no block left can
improve the nearest examples, so the result is that of a full comparison. The
votes of the nearest examples, weighted by closeness, are turned into
probabilities by a monotone fit on the examples themselves, each judged
without its own vote.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PIECE = 5
MAX_EXAMPLES = 8_000
MIN_TEXTS = 4
# Chi-square of a piece; chance alone gets this far in one of 100,000 pieces.
EVIDENCE = 20
WORD_WEIGHT = 0.1
NEIGHBOURS = 9
BLOCK = 64
THRESHOLD = 0.7

_BREAKS = {i: " " for i in range(128) if not chr(i).isalnum()}


def _plain(text: str | None) -> str:
    """Lower case, one space for each ASCII sign or blank, a space at both ends."""
    return f" {text.lower().translate(_BREAKS)} " if isinstance(text, str) else "  "


def _pieces(text: str | None) -> set[str]:
    found = set()
    for word in set(_plain(text).split()):
        word = f" {word} "
        found.update(word[i : i + PIECE] for i in range(len(word) - PIECE + 1))
    return found


def _piece_counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    toxic: Counter[str] = Counter()
    clean: Counter[str] = Counter()
    for batch in batches:
        for text, label in zip(batch["text"], batch["label"]):
            (toxic if label else clean).update(_pieces(text))
    pieces = list(toxic.keys() | clean.keys())
    for i in range(0, len(pieces), 50_000):
        part = pieces[i : i + 50_000]
        yield pd.DataFrame({"piece": part, "toxic": [toxic[p] for p in part], "clean": [clean[p] for p in part]})


class Vocabulary:
    """The chosen pieces, found in a text in one pass over it."""

    def __init__(self, pieces: list[str], idf: np.ndarray):
        self.pieces, self.idf = pieces, idf
        self._finder = None

    def __getstate__(self):
        return {"pieces": self.pieces, "idf": self.idf, "_finder": None}

    def vector(self, text: str | None) -> tuple[np.ndarray, np.ndarray]:
        """Piece numbers, ascending, and TF-IDF weights of unit length; none for a text without pieces.

        The number after the last piece stands for all words.
        """
        if self._finder is None:
            self._finder = ahocorasick.Automaton()
            for i, piece in enumerate(self.pieces):
                self._finder.add_word(piece, i)
            self._finder.make_automaton()
        plain = _plain(text)
        counts = Counter(i for _, i in self._finder.iter(plain)) if self.pieces else {}
        if not counts:
            return np.empty(0, dtype=np.int64), np.empty(0)
        found = np.array(sorted(counts), dtype=np.int64)
        weights = np.array([counts[i] for i in found.tolist()]) * self.idf[found]
        weights = np.append(weights, WORD_WEIGHT * len(plain.split()))
        return np.append(found, len(self.pieces)), weights / np.sqrt((weights**2).sum())


@dataclass
class BlockMaxIndex:
    """Inverted index over the vectors of the examples, in blocks of ``BLOCK`` of them.

    ``weights[b, t]`` are the postings of piece t within block b, one place per
    example; ``most[t, b]`` is the largest of them.
    """

    weights: np.ndarray
    most: np.ndarray

    @classmethod
    def build(cls, vectors: list[tuple[np.ndarray, np.ndarray]], terms: int) -> BlockMaxIndex:
        weights = np.zeros((len(vectors) // BLOCK + 1, terms, BLOCK), dtype=np.float32)
        for i, (term, weight) in enumerate(vectors):
            weights[i // BLOCK, term, i % BLOCK] = weight
        return cls(weights, np.ascontiguousarray(weights.max(axis=2).T))

    def nearest(self, terms: np.ndarray, weights: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` examples of the highest cosine and these cosines; fewer where fewer share a piece."""
        bounds = weights @ self.most[terms]
        order = np.argsort(-bounds, kind="stable")
        best, score = np.empty(0, dtype=np.int64), np.empty(0)
        done, step = 0, 8
        while done < len(order) and bounds[order[done]] > 0 and (len(score) < k or bounds[order[done]] > score[-1]):
            visit = order[done : done + step]
            sums = weights @ self.weights[visit[:, None], terms]
            rows, columns = np.nonzero(sums)
            best = np.concatenate([best, visit[rows] * BLOCK + columns])
            score = np.concatenate([score, sums[rows, columns]])
            keep = np.lexsort((best, -score))[:k]
            best, score = best[keep], score[keep]
            done, step = done + step, step * 2
        return best, score


@dataclass
class ToxicityModel:
    """Vocabulary, indexed examples with their labels, and the fitted curve from votes to scores."""

    vocabulary: Vocabulary
    index: BlockMaxIndex
    labels: np.ndarray
    ids: np.ndarray
    silent: float
    votes: np.ndarray
    scores: np.ndarray

    def _vote(self, terms: np.ndarray, weights: np.ndarray, but: int = -1) -> tuple[float, np.ndarray, np.ndarray]:
        near, cosine = self.index.nearest(terms, weights, NEIGHBOURS + (but >= 0))
        near, cosine = near[near != but][:NEIGHBOURS], cosine[near != but][:NEIGHBOURS]
        pull = 1 / (1.001 - np.minimum(cosine, 1))
        # A prior vote keeps distant neighbours from deciding alone.
        return (pull @ self.labels[near] + self.silent) / (pull.sum() + 1), near, cosine

    def score(self, text: str | None) -> tuple[float, list[int]]:
        """Score from 0 to 1 and the ids of the nearest examples, closest first."""
        terms, weights = self.vocabulary.vector(text)
        if not len(terms):
            return self.silent, []
        vote, near, _ = self._vote(terms, weights)
        return float(np.interp(vote, self.votes, self.scores)), self.ids[near].tolist()


def _rising(values: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The non-decreasing step fit of ``wanted`` over ``values`` (pooled neighbours)."""
    groups: list[list[float]] = []
    for value, target in sorted(zip(values.tolist(), wanted.tolist())):
        groups.append([value, target, 1.0])
        while len(groups) > 1 and groups[-2][1] / groups[-2][2] >= groups[-1][1] / groups[-1][2]:
            value, total, n = groups.pop()
            groups[-1] = [(groups[-1][0] * groups[-1][2] + value * n) / (groups[-1][2] + n), groups[-1][1] + total, groups[-1][2] + n]
    return np.array([g[0] for g in groups]), np.array([(g[1] + 0.01) / (g[2] + 0.02) for g in groups])


def labelled_examples(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id, text, label`` of at most ``MAX_EXAMPLES`` (8,000) rows that teach.

    Rows of ``labels`` (``doc_id``, ``toxic``) without a label of 0 or 1 or without a
    document are left out, and so is the held-out third: a document whose id, as
    text, has a CRC-32 that leaves 1 when divided by 3. It never helps to score
    itself or others. The rows are drawn by a hash of the id, among ids alone; only
    the texts of those drawn are then picked out of the table.
    """
    teach = labels.where(~held_out(F.col("doc_id")) & F.col("toxic").isin(0, 1))
    teach = teach.select("doc_id", F.col("toxic").cast("int").alias("label"))
    drawn = teach.join(docs.select("doc_id"), "doc_id", "left_semi").orderBy(F.xxhash64("doc_id"), "doc_id").limit(MAX_EXAMPLES)
    return docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id")


def fit_toxicity(examples: DataFrame) -> ToxicityModel:
    """A model from labelled texts: ``doc_id, text, label`` with a label of 0 or 1.

    :func:`labelled_examples` bounds their number, and with it the index. Texts stay
    on the executors; the driver gets their vectors. Without any labelled row every
    score is 0.5.
    """
    sample = examples.checkpoint()
    totals = {r["label"]: r["count"] for r in sample.groupBy("label").count().collect()}
    toxic, clean = totals.get(1, 0), totals.get(0, 0)
    n = toxic + clean
    counts = (
        sample.repartition(16, F.xxhash64("text"))
        .mapInPandas(_piece_counts, "piece string, toxic long, clean long")
        .groupBy("piece")
        .agg(F.sum("toxic").alias("t"), F.sum("clean").alias("c"))
        .where(F.col("t") + F.col("c") >= MIN_TEXTS)
    )
    seen = F.col("t") + F.col("c")
    lean = F.col("t") * (clean - F.col("c")) - F.col("c") * (toxic - F.col("t"))
    power = lean * lean.cast("double") * n / (seen * (n - seen + 1).cast("double") * max(toxic * clean, 1))
    rows = counts.where((lean > 0) & (power > EVIDENCE)).select("piece", seen.alias("n")).orderBy("piece").collect()

    idf = np.log((n + 1) / np.array([r["n"] for r in rows], dtype=float)) if rows else np.empty(0)
    vocabulary = Vocabulary([r["piece"] for r in rows], idf)

    @F.pandas_udf("terms array<long>, weights array<double>")
    def vector(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([vocabulary.vector(text) for text in texts], columns=["terms", "weights"])

    table = sample.select("doc_id", "label", vector("text").alias("v")).select("doc_id", "label", "v.*").orderBy("doc_id").collect()
    labels = np.array([r["label"] for r in table], dtype=float)
    silent = np.array([not r["terms"] for r in table], dtype=bool)
    base = (labels[silent].sum() + 0.5) / (silent.sum() + 1)
    heard = np.flatnonzero(~silent)
    vectors = [(np.array(table[i]["terms"]), np.array(table[i]["weights"])) for i in heard]
    ids = np.array([table[i]["doc_id"] for i in heard], dtype=np.int64)
    index = BlockMaxIndex.build(vectors, len(rows) + 1)
    model = ToxicityModel(vocabulary, index, labels[heard], ids, float(base), np.zeros(1), np.full(1, float(base)))
    if len(heard):
        votes = np.array([model._vote(*v, but=at)[0] for at, v in enumerate(vectors)])
        model.votes, model.scores = _rising(votes, model.labels)
    return model


def toxicity_scores(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """One row ``doc_id, score, predicted, evidence`` per document.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. ``predicted`` is
    1 from a score of 0.7; ``evidence`` lists the doc_ids of the nearest labelled
    examples, closest first, of equally close ones the smaller id. Texts that hold
    none of the model's pieces (NULL and empty ones among them) get the share of
    toxic ones among such examples and no evidence. The model, bounded in size, goes
    to every executor once.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("score double, evidence array<long>")
    def judge(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([shared.value.score(text) for text in texts], columns=["score", "evidence"])

    return docs.select("doc_id", judge("text").alias("judged")).select(
        "doc_id", "judged.score", (F.col("judged.score") >= THRESHOLD).cast("int").alias("predicted"), "judged.evidence"
    )


def held_out(doc_id):
    """Whether a document id belongs to the third kept for evaluation."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 3 == 1, F.lit(False))


def without_toxic(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """The documents, with all their columns, less those with a score of 0.7 or more."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series([shared.value.score(text)[0] for text in texts], dtype=float)

    return docs.where(score("text") < THRESHOLD)
