"""Quality rules: documents whose statistics are far from those of their peers.

Every text gets a few counts. Two fixed rules reject texts that are too short
or mostly repeat themselves. The others are judged by a robust distance: for
each language and source, the minimum covariance determinant estimate finds
the centre and spread of the most compact three quarters of the documents, so
that junk cannot widen the limits by which it is judged.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from statistics import NormalDist

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adweave.llm.exact_ids import map_documents
from adweave.llm.textblock import WHITE_SPACE, TextBlock, blocks, windows

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
REPEAT_WORDS = 5
CORE_SHARE = 0.75
MIN_GROUP = 500
TAIL = 1e-9
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_capitals", "n_marks"]

_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))
_MARK = np.isin(np.arange(256), list(b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"))
_CAPITAL = np.isin(np.arange(256), list(range(65, 91)))

# The statistics that the distance compares: a name, the ratio it takes, and
# the least standard deviation it is given, so that a count that is zero in
# most texts does not make every other value an outlier. Ratios to words add
# ten plain words, since a single mark says little in a text of ten.
_FEATURES = {
    "word_length": (lambda c: F.log((c("word_chars") + 50) / (c("n_words") + 10)), 0.08),
    "symbols": (lambda c: c("n_symbols") / (c("n_words") + 10), 0.03),
    "marks": (lambda c: c("n_marks") / (c("n_words") + 10), 0.06),
    "capitals": (lambda c: c("n_capitals") / c("word_chars"), 0.02),
    "repeats": (lambda c: c("n_repeat_words") / c("n_words"), 0.03),
    "copied_lines": (lambda c: c("n_dup_lines") / c("n_lines"), 0.1),
}


def _repeated(owner: np.ndarray, found: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Flags per entry: equal to another of its text, and equal to an earlier one."""
    key = (owner.astype(np.uint64) << np.uint64(48)) | (found & np.uint64((1 << 48) - 1))
    order = np.argsort(key, kind="stable")
    same = key[order][1:] == key[order][:-1]
    again, later = np.zeros(len(key), dtype=bool), np.zeros(len(key), dtype=bool)
    later[order[1:][same]] = True
    again[order[1:][same]] = True
    again[order[:-1][same]] = True
    return again, later


def text_counts(texts: list[bytes]) -> dict[str, np.ndarray]:
    """The counts named in ``COUNTS`` for each encoded text."""
    block = TextBlock(texts)
    data, n = block.data, block.n
    starts, ends = block.words()
    owner = block.owner(starts)
    tally = lambda flags: np.diff(np.concatenate(([0], np.cumsum(flags)))[np.append(block.starts, len(data))])

    line_ends = np.flatnonzero(data == 10)
    line_starts = np.concatenate(([0], line_ends[:-1] + 1))
    filled = np.concatenate(([0], np.cumsum(~WHITE_SPACE[data])))
    lines = np.flatnonzero(filled[line_ends] > filled[line_starts])
    line_owner = block.owner(line_ends[lines])
    _, copied = _repeated(line_owner, block.hashes(line_starts[lines], line_ends[lines]))

    found, first = windows(block.hashes(starts, ends), owner, REPEAT_WORDS)
    again, _ = _repeated(owner[first], found)
    cover = np.zeros(len(starts) + 1, dtype=np.int64)
    np.add.at(cover, first[again], 1)
    np.add.at(cover, first[again] + REPEAT_WORDS, -1)
    inside = np.cumsum(cover)[:-1] > 0
    return {
        "n_words": np.bincount(owner, minlength=n),
        "word_chars": tally(~WHITE_SPACE[data] & ((data & 0xC0) != 0x80)),
        "n_symbols": tally(_SYMBOL[data]),
        "n_dup_lines": np.bincount(line_owner[copied], minlength=n),
        "n_repeat_words": np.bincount(owner[inside], minlength=n),
        "n_lines": np.bincount(line_owner, minlength=n),
        "n_capitals": tally(_CAPITAL[data]),
        "n_marks": tally(_MARK[data]),
    }


def _counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for first, texts in blocks(batch["text"]):
            rows = batch.iloc[first : first + len(texts)]
            keys = {c: rows[c].to_numpy() for c in ("doc_id", "lang", "source")}
            yield pd.DataFrame(keys | text_counts(texts))


def _inverse(moments: pd.Series, rows: pd.Series, size: int, floor: np.ndarray) -> pd.Series:
    """Mean and inverse covariance of each group, from its sums, as one flat list."""
    out = []
    for sums, n in zip(moments, rows):
        sums = np.asarray(sums, dtype=float) / max(n, 1)
        mean, second = sums[:size], np.zeros((size, size))
        second[np.triu_indices(size)] = sums[size:]
        second += np.triu(second, 1).T
        spread = second - np.outer(mean, mean) + np.diag(floor**2)
        out.append(np.concatenate([mean, np.linalg.inv(spread).ravel()]).tolist())
    return pd.Series(out)


def _chi_square(p: int, share: float) -> float:
    """Quantile of the chi-square distribution (Wilson and Hilferty's approximation)."""
    v = 2 / (9 * p)
    return p * (1 - v + NormalDist().inv_cdf(share) * v**0.5) ** 3


def _distance(size: int) -> Column:
    gap = [F.col("x")[i] - F.col("fit")[i] for i in range(size)]
    terms = [gap[i] * gap[j] * F.col("fit")[size + i * size + j] for i in range(size) for j in range(size)]
    return reduce(lambda a, b: a + b, terms)


def robust_distances(vectors: DataFrame, floor: list[float], steps: int = 4) -> DataFrame:
    """Add ``distance``, the squared robust distance of ``x`` within its ``peers``.

    ``x`` is an array of as many numbers as ``floor`` has least deviations.
    ``groups`` names all groups whose estimate a row takes part in; ``peers`` is
    the one by which it is judged, and may be wider than the rows judged by it.
    The estimate starts at the medians. Each concentration step takes the
    three quarters of a group that lie nearest to the last estimate and
    computes mean and covariance from them. Distances are scaled so that
    their median is that of normally distributed data. Groups are only ever
    aggregated, so one that holds most of the rows is summed in parts.
    """
    size = len(floor)
    fit = F.pandas_udf(lambda m, n: _inverse(m, n, size, np.asarray(floor)), "array<double>")
    sample = vectors.select(F.explode("groups").alias("peers"), "x")
    middle = sample.groupBy("peers").agg(*[F.percentile_approx(F.col("x")[i], 0.5).alias(f"m{i}") for i in range(size)])
    start = [F.lit(1 / s**2 if i == j else 0.0) for i, s in enumerate(floor) for j in range(size)]
    fits = middle.select("peers", F.array(*[F.col(f"m{i}") for i in range(size)], *start).alias("fit"))
    products = [F.col("x")[i] for i in range(size)]
    products += [F.col("x")[i] * F.col("x")[j] for i in range(size) for j in range(i, size)]
    for _ in range(steps):
        measured = sample.join(fits, "peers").select("peers", "x", _distance(size).alias("d"))
        limits = measured.groupBy("peers").agg(F.percentile_approx("d", CORE_SHARE).alias("limit"))
        core = measured.join(limits, "peers").where("d <= limit")
        sums = core.groupBy("peers").agg(
            F.array(*[F.sum(p) for p in products]).alias("moments"), F.count("*").cast("double").alias("n")
        )
        fits = sums.select("peers", fit("moments", "n").alias("fit")).checkpoint()
    scale = (
        sample.join(fits, "peers")
        .select("peers", _distance(size).alias("d"))
        .groupBy("peers")
        .agg(F.percentile_approx("d", 0.5).alias("middle"))
    )
    measured = vectors.join(fits, "peers").withColumn("d", _distance(size)).drop("fit")
    # The median may only widen the distances' unit: in a group tighter than the
    # least deviations it is smaller, and shrinking the unit would undo them.
    unit = F.greatest(F.lit(1.0), F.col("middle") / _chi_square(size, 0.5))
    return measured.join(scale, "peers").withColumn("distance", F.col("d") / unit).drop("d", "middle")


def quality_verdicts(docs: DataFrame) -> DataFrame:
    """One row per document with its counts and whether the rules keep it.

    ``docs`` has ``doc_id``, ``text``, ``lang`` and ``source``; other columns
    are ignored. Returns ``doc_id, n_words, word_chars, n_symbols,
    n_dup_lines, n_repeat_words, base_failed, kept, distance``.

    ``base_failed`` marks texts of fewer than 10 words and texts of which more
    than a fifth of the words lie in repeated five-word windows; ``distance``
    is NULL for them. Others are kept unless their distance passes the limit
    that one normally distributed document in a billion would pass. Sources
    with fewer than 500 such documents are judged by the estimate of their whole
    language, large sources included, and small languages by that of all documents. NULL texts count as empty, NULL
    languages and sources form a group like any other, repeated rows stay.
    """
    keys = "doc_id long, lang string, source string, "
    counted = map_documents(
        docs.select("doc_id", "text", "lang", "source"), _counted, keys + ", ".join(f"{c} long" for c in COUNTS)
    )
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    counted = counted.withColumn("base_failed", failed).checkpoint()

    passed = counted.where("NOT base_failed")
    sizes = passed.groupBy("lang", "source").agg(F.count("*").alias("n"))
    languages = sizes.groupBy(F.col("lang").alias("language")).agg(
        F.sum("n").alias("n_lang"), F.min("n").alias("least_source")
    )
    table = languages.agg(F.min("n_lang").alias("least_language"))
    of_source = F.to_json(F.struct("lang", "source"), {"ignoreNullFields": "false"})
    of_language = F.to_json(F.struct("lang"), {"ignoreNullFields": "false"})
    own, whole = F.col("n") >= MIN_GROUP, F.col("n_lang") >= MIN_GROUP
    peers = F.when(own, of_source).when(whole, of_language).otherwise("{}")
    # A wider group is estimated only where some small source is judged by it.
    estimated = F.array_compact(
        F.array(
            F.when(own, of_source),
            F.when(whole & (F.col("least_source") < MIN_GROUP), of_language),
            F.when(F.col("least_language") < MIN_GROUP, "{}"),
        )
    )
    groups = (
        sizes.join(languages, F.col("lang").eqNullSafe(F.col("language")))
        .crossJoin(table)
        .select("lang", "source", peers.alias("peers"), estimated.alias("groups"))
        .checkpoint()
    )
    rows, marks = passed.alias("r"), groups.alias("g")
    same = F.col("r.lang").eqNullSafe(F.col("g.lang")) & F.col("r.source").eqNullSafe(F.col("g.source"))
    vector = F.array(*[make(F.col).cast("double") for make, _ in _FEATURES.values()])
    vectors = rows.join(marks, same).select("r.*", "peers", "groups", vector.alias("x"))
    judged = robust_distances(vectors, [least for _, least in _FEATURES.values()])
    limit = _chi_square(len(_FEATURES), 1 - TAIL)
    judged = judged.withColumn("kept", F.col("distance") <= limit)
    rest = counted.where("base_failed").withColumns({"distance": F.lit(None).cast("double"), "kept": F.lit(False)})
    columns = ["doc_id", *COUNTS[:5], "base_failed", "kept", "distance"]
    return judged.select(columns).unionByName(rest.select(columns))
