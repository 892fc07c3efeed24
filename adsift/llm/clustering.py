"""Clustering of vectors around centroids, with distances computed only where they can matter.

Every vector remembers its squared distance to each centroid and the round in which it was
measured.  Since then the centroid moved by the length of its total displacement, however it got
there, so today's distance differs from the remembered one by no more than that (Newling and Fleuret,
*Fast k-means with accurate bounds*, ICML 2016).  Centroids that these bounds rule out are
skipped; all others are measured again.  Coordinates are whole numbers, which makes every
distance and every mean exact.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adsift.llm.common import stored
from adsift.session import ship_package
from adsift.sources.tables import read_table

DIMENSIONS = 64
SCALE = 64  # steps of the coordinate grid per unit
CENTROIDS = 16
ROUNDS = 3
LARGEST = 1 << 27  # coordinates within this keep squared distances in 64 bits for up to 100 dimensions
SLACK = 1e-9  # relative error allowed to square roots


def grid_points(vectors: DataFrame, dimensions: int = DIMENSIONS, scale: int = SCALE, id_col: str = "vec_id",
                vector_col: str = "embedding") -> DataFrame:
    """``vec_id`` and ``point``, the vector rounded down to a grid of whole numbers.

    Vectors that are null, have another number of components, or have one that is null, not finite
    or beyond :data:`LARGEST` grid steps are left out.
    """
    scaled = F.transform(vectors[vector_col], lambda x: x.cast("double") * scale)
    usable = F.forall("scaled", lambda x: F.coalesce(F.abs(x) <= LARGEST, F.lit(False)))  # NaN is larger than any number
    rows = vectors.select(vectors[id_col].alias("vec_id"), scaled.alias("scaled"))
    return rows.where((F.size("scaled") == dimensions) & usable) \
        .select("vec_id", F.transform("scaled", lambda x: F.floor(x).cast("int")).alias("point"))


def first_centroids(points: DataFrame, count: int = CENTROIDS, seed: int = 1) -> np.ndarray:
    """The points of the ``count`` ids that come first by a hash; rows that repeat an id come in the order of their points."""
    place = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    rows = points.select("point", place.alias("place")).orderBy(F.asc_nulls_last("place"), "point").limit(count).collect()
    return np.array([row.point for row in rows], np.int64)


def _squares(points: np.ndarray, centroid: np.ndarray) -> np.ndarray:
    away = points - centroid
    return np.einsum("ij,ij->i", away, away)


def nearest(points: np.ndarray, history: list[np.ndarray], cluster: np.ndarray, squares: np.ndarray,
            measured: np.ndarray) -> np.ndarray:
    """The nearest centroid of every point, the first of several.

    ``cluster`` was the nearest before.  ``squares`` holds the squared distance to each centroid as of
    the round in ``measured``, -1 for never; both are brought up to date where a distance is measured.
    """
    now, rows, numbers = len(history) - 1, np.arange(len(points)), np.arange(len(history[-1]))
    moved = np.array([np.sqrt(_squares(old.astype(float), history[-1])) for old in history] + [np.full(len(numbers), np.inf)])
    roots, drift = np.sqrt(squares), moved[measured, numbers]

    def possible(limit: np.ndarray) -> np.ndarray:
        """Centroids that may lie within ``limit`` of each point."""
        return roots - drift <= limit[:, None] + (roots + limit[:, None]) * SLACK

    unsure = possible(roots[rows, cluster] + drift[rows, cluster]).sum(1) > 1  # more than its own
    own = np.flatnonzero(unsure)
    squares[own, cluster[own]] = _squares(points[own], history[-1][cluster[own]])
    measured[own, cluster[own]] = now
    roots, drift = np.sqrt(squares), moved[measured, numbers]
    candidates = possible(roots[rows, cluster]) & unsure[:, None]
    for number, centroid in enumerate(history[-1]):
        again = np.flatnonzero(candidates[:, number] & (measured[:, number] != now))
        squares[again, number] = _squares(points[again], centroid)
        measured[again, number] = now
    closest = np.where(candidates, squares, np.iinfo(np.int64).max).argmin(1)
    return np.where(unsure, closest, cluster)


def _matrix(column: pa.ListArray, width: int) -> np.ndarray:
    return column.flatten().to_numpy().reshape(-1, width)


def _lists(matrix: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1], matrix.ravel())


def assign(state: DataFrame, history: list[np.ndarray]) -> DataFrame:
    """Every vector with its nearest centroid in the last round of ``history``, and the squared ``distance`` to it."""
    count, dimensions = history[-1].shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = _matrix(batch["point"], dimensions).astype(np.int64)
            if len(history) == 1:  # nothing was measured yet
                cluster = np.zeros(len(points), np.int32)
                squares, measured = np.zeros((len(points), count), np.int64), np.full((len(points), count), -1, np.int8)
            else:
                cluster = batch["cluster"].to_numpy()
                squares, measured = (_matrix(batch[c], count).copy() for c in ("squares", "measured"))
            cluster = nearest(points, history, cluster, squares, measured).astype(np.int32)
            distance = pa.array(_squares(points, history[-1][cluster]))
            yield pa.RecordBatch.from_arrays([batch["vec_id"], batch["point"], pa.array(cluster), distance, _lists(squares), _lists(measured)],
                                             names=["vec_id", "point", "cluster", "distance", "squares", "measured"])

    id_type = state.schema["vec_id"].dataType.simpleString()
    return state.mapInArrow(run, f"vec_id {id_type}, point array<int>, cluster int, distance long, "
                                   "squares array<long>, measured array<tinyint>")


def means(assigned: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """The mean of each cluster, rounded down; a centroid without vectors stays where it is."""
    sums = [F.sum(F.get("point", F.lit(i))).alias(f"s{i}") for i in range(centroids.shape[1])]
    moved = centroids.copy()
    for cluster, size, *total in assigned.groupBy("cluster").agg(F.count(F.lit(1)), *sums).collect():  # a row per centroid
        moved[cluster] = [value // size for value in total]
    return moved


def cluster_points(points: DataFrame, centroids: np.ndarray, rounds: int = ROUNDS) -> tuple[DataFrame, np.ndarray]:
    """Move the centroids ``rounds`` times, then assign every vector once more.

    Returns ``vec_id``, ``cluster`` and ``distance`` (squared) for every row, and the final centroids.
    """
    ship_package(points.sparkSession)
    history, state = [centroids], points
    for _ in range(rounds):
        state = stored(assign(state, history), "clusters")
        history.append(means(state, history[-1]))
    return assign(state, history).select("vec_id", "cluster", "distance"), history[-1]


def cluster_embeddings_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cluster, distance and the cluster's figures for every usable vector of the ``embeddings`` table."""
    points = stored(grid_points(read_table(spark, tables_dir, "embeddings")), "points")
    centroids = first_centroids(points)
    schema = "cluster int, cluster_inertia long, inertia long, centroid_sha256 string"
    if not len(centroids):
        return points.select("vec_id", F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance")) \
            .join(spark.createDataFrame([], schema), "cluster").select("vec_id", "cluster", "distance", *schema.split()[2::2])
    assigned, centroids = cluster_points(points, centroids)
    assigned = stored(assigned, "assigned")
    inertia = {row.cluster: row.inertia for row in assigned.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    figures = [(number, inertia[number], sum(inertia.values()), hashlib.sha256(",".join(map(str, centroids[number].tolist())).encode()).hexdigest())
               for number in sorted(inertia)]
    return assigned.join(F.broadcast(spark.createDataFrame(figures, schema)), "cluster") \
        .select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
