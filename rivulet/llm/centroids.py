"""Centroid clustering of vectors, in exact integer arithmetic.

Components become integers, so sums, ties and distances are the same on any
cluster. To save most of the exact distances, vectors are rotated to their
principal axes: the distance between the leading coordinates plus the squared
difference of the lengths of what is left is never more than the full distance.
Only centroids that this bound cannot rule out are compared in integers.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.llm.common import land, read_corpus
from rivulet.session import ship_package

DIMENSIONS, CENTROIDS, ROUNDS, LEADING = 64, 8, 10, 12
SCALE = 1024
#: Components of larger vectors are cut to this size: beyond it, squared distances leave 64 bits.
LARGEST = 1 << 27


def _matrix(column: pa.Array, kind: type, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(kind, copy=False).reshape(len(column), width)


def whole_vectors(vectors: DataFrame, dimensions: int = DIMENSIONS) -> DataFrame:
    """``vec_id`` and ``v``, the components as integers, of the complete vectors."""
    x = F.col("embedding")
    complete = (F.size(x) == dimensions) & ~F.exists(x, lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == float("inf")))
    whole = F.transform(x, lambda c: F.least(F.greatest(F.floor(c.cast("double") * SCALE), F.lit(-LARGEST)), F.lit(LARGEST)).cast("bigint"))
    return vectors.where(F.coalesce(complete, F.lit(False))).select("vec_id", whole.alias("v"))


def _column_sums(rows: DataFrame, parts: Callable[[pa.RecordBatch], dict[int, np.ndarray]]) -> dict[int, np.ndarray]:
    """Exact sums over all rows of the integer vectors that ``parts`` finds in each
    batch under a number. A task sends one row for each number and position."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for k, part in parts(batch).items():
                sums[k] = sums.get(k, 0) + part.astype(object)
        found = [(k, i, str(v)) for k, part in sums.items() for i, v in enumerate(part)]
        if found:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*found, strict=True), (pa.int32(), pa.int32(), pa.string()), strict=True)],
                                             ["k", "i", "total"])

    totals = (rows.mapInArrow(add, "k int, i int, total string").groupBy("k", "i")
              .agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total")).orderBy("k", "i").collect())
    sums: dict[int, list[int]] = {}
    for r in totals:
        sums.setdefault(r.k, []).append(int(r.total))
    return {k: np.array(v, object) for k, v in sums.items()}


def principal_axes(rows: DataFrame, dimensions: int = DIMENSIONS) -> np.ndarray:
    """An orthogonal matrix whose first columns are the directions of largest variance."""
    def products(batch: pa.RecordBatch) -> dict[int, np.ndarray]:
        v = _matrix(batch.column(1), np.float64, dimensions)
        # Rounded, as the axes need no exact sums.
        return {0: np.array([len(v)]), 1: np.rint(v.sum(axis=0)).astype(object), 2: np.array([int(x) for x in np.rint((v.T @ v).ravel())], object)}

    sums = {k: v.astype(np.float64) for k, v in _column_sums(rows, products).items()}
    if not sums:
        return np.eye(dimensions)
    mean = sums[1] / sums[0]
    _, axes = np.linalg.eigh(sums[2].reshape(dimensions, dimensions) / sums[0] - np.outer(mean, mean))
    return axes[:, ::-1]


def rotate(rows: DataFrame, axes: np.ndarray, leading: int = LEADING) -> DataFrame:
    """``rows`` with ``lead``, the leading rotated coordinates, and ``rest``, the length of the others."""
    def turn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            turned = _matrix(batch.column(1), np.float64, len(axes)) @ axes
            lead = pa.array(turned[:, :leading].ravel())
            offsets = pa.array(np.arange(len(turned) + 1, dtype=np.int32) * leading)
            rest = pa.array(np.linalg.norm(turned[:, leading:], axis=1))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.ListArray.from_arrays(offsets, lead), rest], ["vec_id", "v", "lead", "rest"])

    return rows.mapInArrow(turn, f"vec_id {rows.schema['vec_id'].dataType.simpleString()}, v array<bigint>, lead array<double>, rest double")


def nearest(v: np.ndarray, lead: np.ndarray, rest: np.ndarray, centroids: np.ndarray, axes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centroid of each vector (the first one of equals) and its squared distance."""
    turned = centroids.astype(np.float64) @ axes
    width = lead.shape[1]
    bound = (((lead[:, None] - turned[None, :, :width]) ** 2).sum(axis=2)
             + (rest[:, None] - np.linalg.norm(turned[:, width:], axis=1)) ** 2)
    # Less what rounding can add, which grows with the vectors and not with their distance.
    size = np.sqrt((lead**2).sum(axis=1) + rest**2)[:, None] + np.linalg.norm(turned, axis=1)
    bound -= 1e-12 * size**2 + 1
    best = bound.argmin(axis=1)
    least = ((v - centroids[best]) ** 2).sum(axis=1)
    for k, centroid in enumerate(centroids):
        open_ = np.flatnonzero((bound[:, k] <= least) & (best != k))
        distance = ((v[open_] - centroid) ** 2).sum(axis=1)
        better = (distance < least[open_]) | (distance == least[open_]) & (k < best[open_])
        best[open_[better]], least[open_[better]] = k, distance[better]
    return best, least


def cluster(vectors: DataFrame, seed: int = 3, centroids: int = CENTROIDS, rounds: int = ROUNDS, dimensions: int = DIMENSIONS,
            leading: int = LEADING) -> tuple[DataFrame, np.ndarray]:
    """``vec_id``, ``cluster`` and squared ``distance`` of every complete vector,
    and the final centroids.

    ``vectors`` has vec_id and embedding. Vectors with a null, a component that is
    null or not finite, or another number of components are left out. Every row
    counts, whatever its id. The first centroids are the vectors whose ids have
    the smallest hashes with ``seed`` (of equal ids, the smaller vector first);
    there are fewer centroids than asked for if there are fewer vectors. In each
    round a centroid moves to the mean of its vectors, rounded down; one without
    vectors stays.
    """
    ship_package(vectors.sparkSession)
    rows = whole_vectors(vectors, dimensions)
    axes = principal_axes(rows, dimensions)
    rows = land(rotate(rows, axes, leading), "rotated-vectors")
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit("null"))), 256)
    first = rows.select("v", order.alias("order")).orderBy("order", "v").limit(centroids).collect()
    now = np.array([r.v for r in first], np.int64).reshape(-1, dimensions)

    def assign(batch: pa.RecordBatch, near: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        v = _matrix(batch.column(1), np.int64, dimensions)
        return v, *nearest(v, _matrix(batch.column(2), np.float64, leading), batch.column(3).to_numpy(), near, axes)

    for _ in range(rounds if len(now) else 0):
        def members(batch: pa.RecordBatch, near: np.ndarray = now) -> dict[int, np.ndarray]:
            v, best, _ = assign(batch, near)
            return {int(k): np.append(v[best == k].sum(axis=0), (best == k).sum()) for k in np.unique(best)}

        sums = _column_sums(rows, members)
        now = np.array([[int(x) // int(sums[k][-1]) for x in sums[k][:-1]] if k in sums else c for k, c in enumerate(now.tolist())], np.int64)

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b for b in batches if b.num_rows):
            _, best, least = assign(batch, now)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(best, pa.int32()), pa.array(least)], ["vec_id", "cluster", "distance"])

    kind = rows.schema["vec_id"].dataType.simpleString()
    return rows.mapInArrow(label, f"vec_id {kind}, cluster int, distance bigint"), now


def cluster_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clusters of the embeddings, with the summed distances of each cluster and of
    all, and a digest of each final centroid."""
    found, centroids = cluster(read_corpus(spark, data_dir, "embeddings").select("vec_id", "embedding"))
    found = land(found, "clusters")
    digests = [(k, hashlib.sha256(",".join(map(str, c)).encode()).hexdigest()) for k, c in enumerate(centroids.tolist())]
    sums = found.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)")).alias("cluster_inertia"))
    total = sums.agg(F.sum("cluster_inertia")).first()[0]
    about = (sums.join(spark.createDataFrame(digests, "cluster int, centroid_sha256 string"), "cluster")
             .select("cluster", F.col("cluster_inertia").cast("bigint"), F.lit(total).cast("bigint").alias("inertia"), "centroid_sha256"))
    # At most one row for each centroid.
    return found.join(F.broadcast(about), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
