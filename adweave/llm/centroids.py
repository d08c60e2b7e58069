"""Exact k-means over whole-number vectors with bounded, ball-shaped searches.

Every vector remembers its nearest and its second-nearest centroid, a ceiling for
the distance to the first and a floor for the distance to all others. When the
centroids move, both bounds move by as much; while the ceiling stays below the
floor, the vector keeps its centroid and nothing is measured. Otherwise the search
starts from the closer of the two remembered centroids and walks through that
one's neighbours from near to far. No centroid further from the start than
``distance to the start + second-best distance`` can matter, and this ball shrinks
with every better centroid found. The centroids it meets are compared by squared
distances in integers, so ties are real ties.

One pass over the vectors per round writes their state and, beside it, one row of
sums per task and cluster; only these sums and the centroids, both bounded by the
number of clusters, reach the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adweave.session import new_work_dir, remove_own_folder, scoped_conf

SCALE = 256
# Squared distances of 64 components below this size fit 64 bits.
LARGEST = 1 << 27
ROWS_PER_BATCH = "20000"
# Bounds are doubles; anything closer than this is measured in integers.
SLACK = 1e-9

_STATE = (
    "vec_id long, point array<int>, near int, second int, ceiling double, floor double, "
    "distance long, n long, total array<long>"
)


@dataclass
class Clustering:
    """``members`` holds ``vec_id, cluster, distance``; the lists have one place per cluster.

    ``distance`` is squared, and ``inertia`` its sum over a cluster.
    """

    members: DataFrame
    centroids: list[list[int]]
    inertia: list[int]


def whole_points(vectors: DataFrame, dimensions: int) -> DataFrame:
    """``vec_id, point``: vectors as whole numbers, ``floor(256 * x)`` for each component.

    Vectors of another length, or with a component that is NULL, not finite or
    beyond 524,288 in size (its distances would not fit 64 bits), are left out.
    """
    scaled = F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE))
    usable = F.forall("embedding", lambda x: F.coalesce(F.abs(x.cast("double")) * SCALE < LARGEST, F.lit(False)))
    return (
        vectors.select("vec_id", "embedding")
        .where((F.size("embedding") == dimensions) & usable)
        .select("vec_id", scaled.cast("array<int>").alias("point"))
    )


def first_centroids(points: DataFrame, k: int, seed: int) -> list[list[int]]:
    """The ``k`` points whose ``seed:vec_id`` has the smallest SHA-256; fewer where there are fewer."""
    draw = F.sha2(F.concat_ws(":", F.lit(str(seed)), F.col("vec_id").cast("string")), 256)
    rows = points.orderBy(draw, F.col("point")).limit(k).select("point").collect()
    return [list(r.point) for r in rows]


class BallSearch:
    """Nearest and second-nearest centroids of many points, by way of sorted neighbours."""

    def __init__(self, centroids: np.ndarray):
        self.centroids = centroids
        gaps = np.sqrt(((centroids[:, None] - centroids[None]) ** 2).sum(axis=2).astype(float))
        np.fill_diagonal(gaps, -1)
        self.order = np.argsort(gaps, axis=1, kind="stable")[:, 1:]
        self.gaps = np.take_along_axis(gaps, self.order, axis=1)

    def squared(self, points: np.ndarray, centroid: np.ndarray) -> np.ndarray:
        step = points - self.centroids[centroid]
        return np.einsum("ij,ij->i", step, step)

    def nearest_two(
        self, points: np.ndarray, first: np.ndarray, other: np.ndarray, measured: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """``near, second`` and their squared distances; equal distances go to the smaller number.

        ``first`` and ``other`` are the remembered centroids, two different ones,
        and ``measured`` is the squared distance to ``first``.
        """
        second_d = self.squared(points, other)
        swap = (second_d < measured) | ((second_d == measured) & (other < first))
        near, second = np.where(swap, other, first), np.where(swap, first, other)
        near_d, second_d = np.where(swap, second_d, measured), np.where(swap, measured, second_d)
        start, reach = near.copy(), np.sqrt(near_d.astype(float))
        inside = np.arange(len(points))
        for rank in range(self.order.shape[1]):
            ball = (reach[inside] + np.sqrt(second_d[inside].astype(float))) * (1 + SLACK) + SLACK
            inside = inside[self.gaps[start[inside], rank] <= ball]
            if not len(inside):
                break
            met = self.order[start[inside], rank]
            met_d = self.squared(points[inside], met)
            best = (met_d < near_d[inside]) | ((met_d == near_d[inside]) & (met < near[inside]))
            at = inside[best]
            second[at], second_d[at] = near[at], near_d[at]
            near[at], near_d[at] = met[best], met_d[best]
            better = ~best & ((met_d < second_d[inside]) | ((met_d == second_d[inside]) & (met < second[inside])))
            at = inside[better]
            second[at], second_d[at] = met[better], met_d[better]
        return near, second, near_d, second_d


def _sums(points: np.ndarray, near: np.ndarray, k: int) -> np.ndarray:
    order = np.argsort(near, kind="stable")
    found, first = np.unique(near[order], return_index=True)
    total = np.zeros((k, points.shape[1]), dtype=np.int64)
    total[found] = np.add.reduceat(points[order], first, axis=0)
    return total


def _assigned(state: DataFrame, before: np.ndarray | None, centroids: np.ndarray, last: bool) -> DataFrame:
    """The state after a move of the centroids, and a row of sums per task and cluster."""
    k, dimensions = centroids.shape
    columns = ["vec_id", "point"] + ([] if before is None else ["near", "second", "ceiling", "floor"])

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search = BallSearch(centroids)
        if before is not None:
            moved = np.sqrt(((centroids - before) ** 2).sum(axis=1).astype(float))
            # For each cluster, the longest way that any other centroid went.
            others = np.full(k, np.sort(moved)[-1])
            others[np.argmax(moved)] = np.sort(moved)[-2] if k > 1 else 0
        total, n, spread = np.zeros((k, dimensions), dtype=np.int64), np.zeros(k, dtype=np.int64), np.zeros(k, dtype=np.int64)
        for batch in batches:
            if not batch.num_rows:
                continue
            flat = batch.column("point").flatten().to_numpy(zero_copy_only=False)
            points = flat.reshape(-1, dimensions).astype(np.int64)
            if before is None:
                near = np.zeros(len(points), dtype=np.int64)
                second = np.full(len(points), min(1, k - 1))
                ceiling, floor = np.full(len(points), np.inf), np.full(len(points), 0.0 if k > 1 else np.inf)
            else:
                near, second = (batch.column(c).to_numpy().astype(np.int64) for c in ("near", "second"))
                ceiling = batch.column("ceiling").to_numpy() + moved[near]
                floor = batch.column("floor").to_numpy() - others[near]
            unsure = np.flatnonzero(ceiling * (1 + SLACK) + SLACK >= floor) if k > 1 else np.empty(0, dtype=np.int64)
            measured = search.squared(points[unsure], near[unsure])
            ceiling[unsure] = np.sqrt(measured.astype(float))
            still = ceiling[unsure] * (1 + SLACK) + SLACK >= floor[unsure]
            at = unsure[still]
            near[at], second[at], near_d, second_d = search.nearest_two(points[at], near[at], second[at], measured[still])
            ceiling[at], floor[at] = np.sqrt(near_d.astype(float)), np.sqrt(second_d.astype(float))
            distance = search.squared(points, near) if last else np.zeros(len(points), dtype=np.int64)
            total += _sums(points, near, k)
            n += np.bincount(near, minlength=k)
            np.add.at(spread, near, distance)
            yield _rows(
                len(points), vec_id=batch.column("vec_id"), point=None if last else batch.column("point"),
                near=near, second=second, ceiling=ceiling, floor=floor, distance=distance,
            )
        yield _rows(k, near=np.arange(k), distance=spread, n=n, total=pa.array(total.tolist(), pa.list_(pa.int64())))

    return state.select(columns).mapInArrow(assign, _STATE)


_ARROW = pa.schema(
    [
        ("vec_id", pa.int64()), ("point", pa.list_(pa.int32())), ("near", pa.int32()), ("second", pa.int32()),
        ("ceiling", pa.float64()), ("floor", pa.float64()), ("distance", pa.int64()), ("n", pa.int64()),
        ("total", pa.list_(pa.int64())),
    ]
)


def _rows(size: int, **columns) -> pa.RecordBatch:
    """A batch of the state's columns; those not given are NULL."""
    filled = []
    for field in _ARROW:
        value = columns.get(field.name)
        if value is None:
            value = pa.nulls(size, field.type)
        filled.append((value if isinstance(value, pa.Array) else pa.array(value)).cast(field.type))
    return pa.RecordBatch.from_arrays(filled, schema=_ARROW)


def _cluster_sums(state: DataFrame, k: int, dimensions: int) -> tuple[np.ndarray, list[int], list[int]]:
    """Sum of the points, number of points and summed distance of each cluster."""
    sums = state.where("total IS NOT NULL")
    cells = sums.select("near", F.posexplode("total")).groupBy("near", "pos").agg(F.sum("col").alias("value")).collect()
    total = np.zeros((k, dimensions), dtype=object)
    for cell in cells:
        total[cell.near, cell.pos] = cell.value
    n, spread = [0] * k, [0] * k
    for row in sums.groupBy("near").agg(F.sum("n").alias("n"), F.sum("distance").alias("distance")).collect():
        n[row.near], spread[row.near] = row.n, row.distance
    return total, n, spread


def cluster_vectors(
    vectors: DataFrame, k: int = 40, rounds: int = 5, dimensions: int = 64, seed: int = 2
) -> Clustering:
    """Assign vectors to ``k`` centroids that move ``rounds`` times to the floor of their mean.

    ``vectors`` has ``vec_id`` (long) and ``embedding`` (array of numbers); other
    columns are ignored. :func:`whole_points` says which vectors are left out, and
    :func:`first_centroids` where the centroids start. Equal distances go to the
    centroid with the smaller number, and a centroid without vectors stays where it
    is. Repeated rows count each time. With fewer vectors than ``k`` there are as
    many centroids as vectors; without any, the result is empty.

    The state of one round lies in the shared checkpoint folder until the next one
    is written; that of the last stays, since the result is read from it.
    """
    spark = vectors.sparkSession
    points = whole_points(vectors, dimensions)
    start = first_centroids(points, k, seed)
    if not start:
        none = spark.createDataFrame([], "vec_id long, cluster int, distance long")
        return Clustering(none, [], [])
    centroids, before = np.array(start, dtype=np.int64), None
    k = len(centroids)
    state, folder = points, None
    with scoped_conf(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": ROWS_PER_BATCH}):
        for turn in range(rounds + 1):
            written = new_work_dir(spark, "clusters")
            _assigned(state, before, centroids, last=turn == rounds).write.parquet(written)
            if folder:
                remove_own_folder(spark, folder)
            folder = written
            rows = spark.read.parquet(folder)
            total, n, spread = _cluster_sums(rows, k, dimensions)
            state = rows.where("total IS NULL")
            if turn < rounds:
                before = centroids
                moved = [[int(v) // n[c] for v in total[c]] if n[c] else before[c].tolist() for c in range(k)]
                centroids = np.array(moved, dtype=np.int64)
    members = state.select("vec_id", F.col("near").alias("cluster"), "distance")
    return Clustering(members, centroids.tolist(), spread)
