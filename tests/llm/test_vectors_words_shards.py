"""Vector clusters, spelling groups and shuffled shards against plain versions of each.

All vectors, words and texts are made up for the tests.
"""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import numpy as np
import pytest

from adweave.llm import spelling
from adweave.llm.centroids import BallSearch, cluster_vectors
from adweave.llm.shards import read_shards, write_shuffled
from adweave.llm.spelling import WordIndex, spelling_groups, word_runs

BIG = 2**60 + 1


def plain_clusters(points: dict[int, np.ndarray], k: int, rounds: int, seed: int):
    order = sorted(points, key=lambda i: hashlib.sha256(f"{seed}:{i}".encode()).hexdigest())[:k]
    centroids = np.array([points[i] for i in order])
    all_points = np.array(list(points.values()))

    def nearest():
        gaps = ((all_points[:, None] - centroids[None]) ** 2).sum(axis=2)
        return gaps.argmin(axis=1), gaps.min(axis=1)

    for _ in range(rounds):
        near, _ = nearest()
        for c in set(near.tolist()):
            centroids[c] = all_points[near == c].sum(axis=0) // (near == c).sum()
    near, distance = nearest()
    return dict(zip(points, zip(near.tolist(), distance.tolist()))), centroids.tolist()


def test_clusters_equal_a_full_comparison(spark):
    rng = np.random.default_rng(3)
    middles = rng.normal(size=(12, 8))
    vectors = {BIG + i: middles[i % 12] + rng.normal(scale=0.3, size=8) for i in range(900)}
    vectors |= {i: np.round(rng.normal(size=8)) / 4 for i in range(300)}  # many equal distances
    odd = [(5000, None), (5001, [1.0]), (5002, [float("nan")] * 8), (5003, [None] * 8), (5004, [1e30] * 8), (None, [0.5] * 8)]
    rows = [(i, v.tolist(), "x") for i, v in vectors.items()] + [(i, v, None) for i, v in odd[:-1]]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, near string").repartition(5)
    got = cluster_vectors(table, k=20, rounds=4, dimensions=8, seed=9)
    points = {i: np.floor(256 * v).astype(np.int64) for i, v in vectors.items()}
    want, centroids = plain_clusters(points, 20, 4, 9)
    members = {r.vec_id: (r.cluster, r.distance) for r in got.members.collect()}
    assert members == want and got.centroids == centroids
    assert sum(got.inertia) == sum(d for _, d in want.values())
    lone = cluster_vectors(spark.createDataFrame([odd[-1]], "vec_id long, embedding array<double>"), dimensions=8)
    assert lone.members.collect() == [(None, 0, 0)] and lone.centroids == [[128] * 8]
    assert cluster_vectors(table.limit(0), dimensions=8).members.count() == 0


def test_ball_search_keeps_the_two_nearest_from_any_start():
    rng = np.random.default_rng(4)
    centroids, points = rng.integers(-9, 9, (30, 3)), rng.integers(-9, 9, (500, 3))
    search = BallSearch(centroids)
    first = rng.integers(0, 30, 500)
    other = (first + rng.integers(1, 30, 500)) % 30
    near, second, *_ = search.nearest_two(points, first, other, search.squared(points, first))
    gaps = ((points[:, None] - centroids[None]) ** 2).sum(axis=2)
    assert (np.stack([near, second], axis=1) == np.argsort(gaps, axis=1, kind="stable")[:, :2]).all()


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def made_up_words(n: int) -> list[str]:
    draw = random.Random(5)
    words = {"".join(draw.choice("abé") for _ in range(draw.randint(6, 9))) for _ in range(n)}
    return sorted(words | {"a" * 40, "a" * 41, "ÀÉÎÕÜÿ", "ÀÉÎÕÜ÷"})


def test_word_index_finds_every_edit_behind_the_first_half():
    words = made_up_words(400)
    half = np.array([len(w) // 2 for w in words])
    word, near = WordIndex(words).one_error(words, half)
    found = {(words[a], words[b]) for a, b in zip(word, near)}
    want = {(a, b) for a, h in zip(words, half) for b in words if one_edit(a, b) and a[:h] == b[:h]}
    assert want <= found and all(one_edit(a, b) for a, b in found)


@pytest.mark.parametrize("index_letters", [1 << 17, 600])
def test_spelling_groups_equal_a_full_comparison(spark, monkeypatch, index_letters):
    monkeypatch.setattr(spelling, "INDEX_LETTERS", index_letters)  # a small index needs tiles
    draw = random.Random(6)
    counts = {w: draw.choice([1, 4, 5, 6, 30, 200, 1500]) for w in made_up_words(300)}
    rows = [(w, None) for w, n in counts.items() for _ in range(n)] + [(None, "x"), ("short", "x")] * 9
    table = spark.createDataFrame(rows, "word string, n string").repartition(4)
    got = {r.word: tuple(r)[1:] for r in spelling_groups(table).collect()}
    known = {w: n for w, n in counts.items() if n >= 5}
    near = {a: [b for b in known if one_edit(a, b)] for a in known}
    best = {a: min(near[a], key=lambda b: (-known[b], b), default=None) for a in known}
    form = {a: b if b and known[b] >= 5 * known[a] else None for a, b in best.items()}

    def root(word):
        return root(form[word]) if form[word] else word

    assert got == {w: (form[w], root(w), n, len(near[w]), known.get(form[w])) for w, n in known.items()}
    assert spelling_groups(table.limit(0)).count() == 0


def test_word_runs(spark):
    docs = spark.createDataFrame([(1, "Été x2ABC-ÿ", "w"), (2, None, "w"), (3, "", "w")], "doc_id long, text string, word string")
    assert sorted(tuple(r) for r in word_runs(docs).collect()) == [(1, "abc"), (1, "x"), (1, "Été"), (1, "ÿ")]


def test_shuffled_shards_hold_every_row_once(spark, scratch_dir):
    rows = [(BIG + i, "word " * (i % 50), i) for i in range(700)] + [(None, None, 1), (None, None, 1), (7, "", None), (7, "x" * 100_000, 2)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, shard int").repartition(6)
    write_shuffled(docs, f"{scratch_dir}/a", shards=9, seed=1, bucket_bytes=20_000)
    got = read_shards(docs, f"{scratch_dir}/a")
    assert got.columns == ["doc_id", "text", "slot", "shard"]
    found = [tuple(r) for r in got.collect()]
    assert Counter(r[:2] for r in found) == Counter(r[:2] for r in rows)
    sizes = Counter(r[3] for r in found)
    assert set(sizes) == set(range(9)) and max(sizes.values()) - min(sizes.values()) <= 1
    assert {r[2:] for r in found} == {(slot, shard) for shard, n in sizes.items() for slot in range(n)}
    write_shuffled(docs.repartition(2), f"{scratch_dir}/b", shards=9, seed=1, bucket_bytes=20_000)
    assert Counter(found) == Counter(tuple(r) for r in read_shards(docs, f"{scratch_dir}/b").collect())
    order = [r[0] for r in sorted(found, key=lambda r: (r[3], r[2])) if r[0] and r[0] > BIG - 1]
    assert abs(np.corrcoef(np.argsort(order), np.arange(len(order)))[0, 1]) < 0.2
    write_shuffled(docs.limit(0), f"{scratch_dir}/none")
    assert read_shards(docs, f"{scratch_dir}/none").count() == 0
