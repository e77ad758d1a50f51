"""Clusters whole-number vectors around centroids with the threshold algorithm.

To find a vector's nearest centroid, the centroids are sorted once by each
component. From the vector's own value, every component's list is walked outward
one centroid at a time. Each centroid met for the first time is measured in full.
Those not met yet are, in every component, at least as far as the list has come
(its frontier), so the search ends once the frontiers' squared distances add up to
more than the best centroid's. Ties can't be lost, since a sum equal to the best
goes on.

Components are whole numbers, so that distances, sums and new centroids are exact
and don't depend on how Spark deals out the rows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.llm.common import read_table, stage

CLUSTERS = 8
ROUNDS = 10
COMPONENTS = 64
SCALE = 1024
#: Vectors searched at a time in a task.
BLOCK = 2048
#: Differences of components up to twice this size can be squared and added up in 64 bits.
LARGEST = 1 << 27


def whole_vectors(vectors: DataFrame, components: int = COMPONENTS, scale: int = SCALE) -> DataFrame:
    """vec_id and `point`, the components times `scale`, rounded down.

    Keeps vectors of exactly `components` components, none of them null or not
    finite. Those with a component whose scaled size is above LARGEST, which could
    not be measured exactly, are left out too.
    """
    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x.cast("double")) * scale < LARGEST))
    return vectors.where((F.size("embedding") == components) & usable).select(
        "vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * scale)).alias("point")
    )


def first_centroids(points: DataFrame, clusters: int = CLUSTERS, seed: int = 3) -> np.ndarray:
    """The points with the smallest SHA-256 of `<seed>:<vec_id>`; rows without a
    vec_id come last, and rows that repeat one are ordered by their points."""
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    chosen = points.orderBy(order.asc_nulls_last(), "point").limit(clusters).collect()
    return np.array([r["point"] for r in chosen], dtype=np.int64)


def nearest_centroids(points: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number and squared distance of each point's nearest centroid; ties go to
    the smaller number."""
    count, width = centroids.shape
    order = np.argsort(centroids, axis=0, kind="stable").T
    values = np.take_along_axis(centroids.T, order, axis=1)
    # A row of sentinels at both ends, farther away than any centroid.
    far = 4 * LARGEST
    values = np.column_stack([np.full(width, -far), values, np.full(width, far)])
    order = np.column_stack([np.zeros(width, np.int64), order, np.zeros(width, np.int64)])
    column = np.arange(width)
    above = np.stack([np.searchsorted(v[1:-1], p) for v, p in zip(values, points.T)], axis=1) + 1
    below = above - 1
    met = np.zeros((len(points), count), bool)
    cluster = np.zeros(len(points), np.int64)
    best = np.full(len(points), np.iinfo(np.int64).max)
    going = np.arange(len(points))
    for _ in range(count):
        own = points[going]
        down, up = own - values[column, below[going]], values[column, above[going]] - own
        lower = down <= up
        place = np.where(lower, below[going], above[going])
        below[going] -= lower
        above[going] += ~lower
        seen = np.zeros((len(going), count), bool)
        seen[np.arange(len(going))[:, None], order[column, place]] = True
        row, number = np.nonzero(seen & ~met[going])
        met[going] |= seen
        distance = np.full((len(going), count), np.iinfo(np.int64).max)
        distance[row, number] = ((own[row] - centroids[number]) ** 2).sum(axis=1)
        near = distance.argmin(axis=1)
        found = distance[np.arange(len(going)), near]
        closer = (found < best[going]) | ((found == best[going]) & (near < cluster[going]))
        cluster[going[closer]], best[going[closer]] = near[closer], found[closer]
        frontier = (np.minimum(down, up) ** 2).sum(axis=1)
        going = going[(frontier <= best[going]) & ~met[going].all(axis=1)]
        if not len(going):
            break
    return cluster, best


def _searched(batches: Iterator[pd.DataFrame], centroids: np.ndarray) -> Iterator[tuple[pd.DataFrame, np.ndarray, np.ndarray, np.ndarray]]:
    for batch in batches:
        for begin in range(0, len(batch), BLOCK):
            part = batch.iloc[begin : begin + BLOCK]
            points = np.stack(part["point"].to_numpy())
            yield part, points, *nearest_centroids(points, centroids)


def moved_centroids(points: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Each centroid moved to the mean of its points, rounded down; one without
    points stays. Every task adds up its own points first."""
    count, width = centroids.shape

    def totals(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        size, total = np.zeros(count, np.int64), np.zeros((count, width), np.int64)
        for _, own, cluster, _ in _searched(batches, centroids):
            size += np.bincount(cluster, minlength=count)
            for number in np.unique(cluster):
                total[number] += own[cluster == number].sum(axis=0)
        held = np.flatnonzero(size)
        if len(held):
            yield pd.DataFrame({"cluster": held, "size": size[held], "total": list(total[held])})

    sums = points.select("point").mapInPandas(totals, "cluster int, size long, total array<long>")
    each = sums.select("cluster", "size", F.posexplode("total").alias("component", "total"))
    # Decimal sums don't overflow, however many points there are.
    exact = each.groupBy("cluster", "component").agg(F.sum(F.col("total").cast("decimal(38, 0)")).alias("total"), F.sum("size").alias("size"))
    moved = centroids.copy()
    for row in exact.collect():  # one row for each component of a centroid
        moved[row["cluster"], row["component"]] = int(row["total"]) // row["size"]
    return moved


def cluster_vectors(vectors: DataFrame, clusters: int = CLUSTERS, rounds: int = ROUNDS, components: int = COMPONENTS, scale: int = SCALE) -> tuple[DataFrame, np.ndarray]:
    """Assigns each vector to one of `clusters` centroids, moved `rounds` times.

    `vectors` has vec_id and embedding. Returns vec_id, cluster and distance
    (squared, between the scaled whole numbers), and the final centroids. Every
    row of a usable vector counts, also one that repeats another. With fewer
    vectors than clusters, each is a centroid; without any, the table is empty.
    """
    points = stage(whole_vectors(vectors, components, scale), "points")
    centroids = first_centroids(points, clusters)
    if not len(centroids):
        return points.select("vec_id", F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance")), centroids
    for _ in range(rounds):
        centroids = moved_centroids(points, centroids)

    def assigned(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part, _, cluster, distance in _searched(batches, centroids):
            yield pd.DataFrame({"vec_id": part["vec_id"], "cluster": cluster, "distance": distance})

    id_type = vectors.schema["vec_id"].dataType.simpleString()
    return points.mapInPandas(assigned, f"vec_id {id_type}, cluster int, distance long"), centroids


def embedding_clusters(spark: SparkSession, table_dir: str) -> DataFrame:
    """Each embedding's cluster, with the spread of its cluster and of all."""
    assigned, centroids = cluster_vectors(read_table(spark, table_dir, "embeddings"))
    assigned = stage(assigned, "clusters")
    inertia = {r["cluster"]: r["inertia"] for r in assigned.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    digest = lambda number: hashlib.sha256(",".join(map(str, centroids[number].tolist())).encode()).hexdigest()
    facts = spark.createDataFrame(
        [(number, own, sum(inertia.values()), digest(number)) for number, own in inertia.items()],
        "cluster int, cluster_inertia long, inertia long, centroid_sha256 string",
    )  # one row for each cluster
    return assigned.join(F.broadcast(facts), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
