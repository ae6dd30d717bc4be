"""Centroid clustering of integer vectors by a tournament of bisectors.

A pair of centroids a < b is parted by the plane of points as near to one as to
the other.  With its integer normal ``2 (b - a)`` and threshold ``b.b - a.a``, a
vector x is nearer to b exactly if ``x . normal > threshold``; zero difference
favours a, the smaller number.  Normals and thresholds of all pairs are computed
once for each set of centroids.  A vector then finds its centroid in k - 1 such
tests: the first centroid meets the second, the winner the third, and so on.
Only the last winner's distance is computed, exactly.

Vectors are read in Arrow batches and never grouped: a task adds up its own
vectors for each cluster, so a cluster of any size costs a row for each batch
and component.  Centroids, k times the number of components, are all that the
driver holds.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidlens.tables import stored

#: Scaled components beyond this would not leave room for exact 64-bit sums.
LARGEST = 1 << 24


class Bisectors:
    """Normals and thresholds of all pairs of centroids."""

    def __init__(self, centroids: np.ndarray):
        self.centroids = c = np.asarray(centroids, np.int64)
        self.normals = 2 * (c[None, :, :] - c[:, None, :])
        square = (c * c).sum(1)
        self.thresholds = square[None, :] - square[:, None]

    def nearest(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number of the nearest centroid of each row of ``x``, ties to the smaller one, and its squared distance."""
        winner = np.zeros(len(x), np.int64)
        for other in range(1, len(self.centroids)):
            side = np.einsum("ij,ij->i", x, self.normals[winner, other]) - self.thresholds[winner, other]
            winner[side > 0] = other
        gap = x - self.centroids[winner]
        return winner, np.einsum("ij,ij->i", gap, gap)


def whole_numbers(column: pa.Array, size: int, scale: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the usable vectors of an Arrow column, and ``floor(scale * x)`` of their components."""
    fits = np.flatnonzero(pc.equal(pc.list_value_length(column), size).fill_null(False).to_numpy(zero_copy_only=False))
    flat = column.take(pa.array(fits)).flatten().cast(pa.float64())
    x = np.floor(flat.to_numpy(zero_copy_only=False).reshape(-1, size) * scale)  # a null is NaN here
    usable = (np.abs(x) <= LARGEST).all(1)
    return fits[usable], x[usable].astype(np.int64)


def _first_centroids(vectors: DataFrame, key: str, vector: str, k: int, size: int, scale: int) -> np.ndarray:
    """The ``k`` usable vectors with the smallest hash of their key."""
    def usable(batches: Iterator[pa.RecordBatch]):
        for batch in batches:
            at, x = whole_numbers(batch.column(1), size, scale)
            hashes = batch.column(0).take(pa.array(at)).to_numpy(zero_copy_only=False)
            low = hashes <= np.sort(hashes)[:k][-1] if len(hashes) else slice(0)
            yield pa.RecordBatch.from_arrays([pa.array(hashes[low], pa.string()), pa.array(list(x[low]), pa.list_(pa.int64()))], ["hash", "x"])

    hashed = vectors.filter(F.col(key).isNotNull()).select(F.sha2(F.concat(F.lit("1:"), F.col(key).cast("string")), 256).alias("hash"), vector)
    first = hashed.mapInArrow(usable, "hash string, x array<long>").orderBy("hash", "x").limit(k).collect()
    return np.array([r["x"] for r in first], np.int64).reshape(-1, size)


def _moved(vectors: DataFrame, vector: str, bisectors: Bisectors, scale: int) -> np.ndarray:
    """The centroids after each has become the floor of its vectors' mean; those without vectors stay."""
    k, size = bisectors.centroids.shape

    def added(batches: Iterator[pa.RecordBatch]):
        sums, counts = np.zeros((k, size), np.int64), np.zeros(k, np.int64)
        for batch in batches:
            _, x = whole_numbers(batch.column(0), size, scale)
            cluster, _ = bisectors.nearest(x)
            np.add.at(sums, cluster, x)
            counts += np.bincount(cluster, minlength=k)
        cluster, part = np.divmod(np.arange(k * size), size)
        yield pa.RecordBatch.from_arrays([pa.array(a) for a in (cluster, part, sums.ravel(), counts[cluster])], ["cluster", "part", "total", "n"])

    whole = lambda c: F.sum(F.col(c).cast("decimal(38,0)")).alias(c)
    totals = vectors.select(vector).mapInArrow(added, "cluster long, part long, total long, n long").groupBy("cluster", "part").agg(whole("total"), whole("n"))
    out = bisectors.centroids.copy()
    for r in totals.filter("n > 0").collect():  # k times size rows
        out[r["cluster"], r["part"]] = int(r["total"]) // int(r["n"])
    return out


def cluster(
    vectors: DataFrame, k: int = 16, rounds: int = 3, size: int = 64, scale: int = 64, key: str = "vec_id", vector: str = "embedding"
) -> DataFrame:
    """``vec_id, cluster, distance, cluster_inertia, inertia, centroid_sha256`` for each usable vector.

    Usable are vectors of ``size`` components, none of them null, not finite or
    beyond 2**24 once multiplied by ``scale``; others are left out.  Centroids
    start as the ``k`` vectors whose keys have the smallest SHA-256 (fewer, if
    there are fewer vectors) and move ``rounds`` times.  A row with a null key
    is clustered but starts no centroid; of rows that share a key each counts.
    ``distance`` is squared; ``cluster_inertia`` and ``inertia`` add it up over
    the cluster and over all vectors.  Other columns are not returned.
    """
    centroids = _first_centroids(vectors, key, vector, k, size, scale)
    for _ in range(rounds if len(centroids) else 0):
        centroids = _moved(vectors, vector, Bisectors(centroids), scale)
    bisectors = Bisectors(centroids)

    def assign(batches: Iterator[pa.RecordBatch]):
        for batch in batches:
            at, x = whole_numbers(batch.column(1), size, scale)
            if len(centroids):
                number, distance = bisectors.nearest(x)
                yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(at)), pa.array(number, pa.int32()), pa.array(distance)], ["vec_id", "cluster", "distance"])

    rows = vectors.select(F.col(key).cast("long").alias("vec_id"), vector)
    rows = stored(rows.mapInArrow(assign, "vec_id long, cluster int, distance long"), "clusters")
    sums = {r["cluster"]: int(r["total"]) for r in rows.groupBy("cluster").agg(F.sum("distance").alias("total")).collect()}
    digest = lambda c: hashlib.sha256(",".join(map(str, c.tolist())).encode()).hexdigest()
    facts = [(c, total, sum(sums.values()), digest(centroids[c])) for c, total in sums.items()]
    facts = rows.sparkSession.createDataFrame(facts, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return rows.join(F.broadcast(facts), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
