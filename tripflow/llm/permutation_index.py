"""Nearest vectors by the order in which they see a set of pivots.

Every vector is represented by the pivots ordered from nearest to farthest. The
index is dealt out in shards, and a shard's inverted file holds, for each pivot,
its place in the order of every vector. A query adds up over the pivots how far
its own places are from those posted (the footrule distance), and the vectors
with the smallest sums are ranked again by their inner product.

Equal vectors are indexed once, with the smallest ids that share them.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripflow.llm.common import read_table, stage

#: Pivots are a sample of this many vectors, whatever the size of the input.
PIVOTS = 128
SHARD_ROWS = 16_384
QUERY_ROWS = 4_096
#: A shard of n vectors ranks EFFORT * sqrt(n) of them by inner product.
EFFORT = 8


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """vec_id and embedding (doubles) of the vectors that can be compared.

    Leaves out null and zero vectors, those with a null or non-finite component,
    and those of another length than most.
    """
    value = F.col("embedding")
    finite = F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    kept = vectors.select("vec_id", value.cast("array<double>").alias("embedding")).where(
        F.col("vec_id").isNotNull() & finite & F.exists(value, lambda x: x != 0)
    )
    length = kept.groupBy(F.size("embedding").alias("length")).count().orderBy(F.desc("count"), "length").limit(1)
    return kept.join(F.broadcast(length.select("length")), F.size("embedding") == F.col("length")).drop("length")


def build_index(distinct: DataFrame) -> DataFrame:
    """Adds `places` to class_id and embedding: for each pivot, its place in the
    vector's order from nearest to farthest.

    Pivots are told by angle after a component is added that makes all vectors
    equally long, so that a large inner product means near.
    """
    chosen = distinct.orderBy(F.xxhash64("class_id"), "class_id").limit(PIVOTS).collect()
    longest = distinct.agg(F.max(F.sqrt(F.aggregate("embedding", F.lit(0.0), lambda a, x: a + x * x)))).first()[0]
    pivots = _even(np.array([r["embedding"] for r in chosen], dtype=np.float64), longest) if chosen else None

    def place(batches):
        for batch in batches:
            near = _even(np.stack(batch["embedding"]), longest) @ pivots.T
            order = np.argsort(-near, axis=1, kind="stable")
            places = np.empty_like(order, dtype=np.uint8)
            np.put_along_axis(places, order, np.arange(order.shape[1], dtype=np.uint8)[None, :], axis=1)
            yield batch.assign(places=[p.tobytes() for p in places])

    return stage(distinct.mapInPandas(place, "class_id long, embedding array<double>, places binary"), "vector-index")


def _even(vectors: np.ndarray, longest: float) -> np.ndarray:
    rest = np.sqrt(np.maximum(0, 1 - ((vectors / longest) ** 2).sum(axis=1)))
    return np.column_stack([vectors / longest, rest])


def _searcher(count: int) -> Callable[[tuple, pd.DataFrame, pd.DataFrame], pd.DataFrame]:
    """Finds the `count` best of a shard for each query of a block."""

    def search(_: tuple, shard: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        if shard.empty or queries.empty:
            return pd.DataFrame({"query": [], "class_id": [], "score": []})
        vectors, ids = np.stack(shard["embedding"]), shard["class_id"].to_numpy()
        # One row for each pivot: the places it has among the shard's vectors.
        posted = np.ascontiguousarray(np.stack([np.frombuffer(p, np.uint8) for p in shard["places"]]).T).astype(np.int16)
        tried = min(len(ids), max(count, math.ceil(EFFORT * math.sqrt(len(ids)))))
        found = []
        for query, vector, places in zip(queries["query_class_id"], queries["query_embedding"], queries["query_places"]):
            distance = np.zeros(len(ids), np.int16)
            for postings, own in zip(posted, np.frombuffer(places, np.uint8).astype(np.int16)):
                distance += np.abs(postings - own)
            near = np.argpartition(distance, tried - 1)[:tried]
            score = (vectors[near] * vector).sum(axis=1)
            best = np.lexsort((ids[near], -score))[:count]
            found.append(pd.DataFrame({"query": query, "class_id": ids[near][best], "score": score[best]}))
        return pd.concat(found)

    return search


def nearest_vectors(vectors: DataFrame, is_query, neighbours: int = 20) -> DataFrame:
    """The nearest vectors found for each query, by largest inner product.

    `vectors` has vec_id and embedding, `is_query` is a condition on them.
    Returns query_id, rank (from 1), vec_id and score; ties go to the smaller
    vec_id, and a query's own row is no candidate. Rows that repeat a vec_id
    with the same vector count once.
    """
    rows = stage(usable_vectors(vectors), "vectors")
    distinct = stage(rows.groupBy("embedding").agg(F.min("vec_id").alias("class_id")), "distinct-vectors")
    members = stage(
        rows.join(distinct, "embedding").select("class_id", "vec_id", is_query.alias("is_query")).distinct(), "vector-ids"
    )
    index = build_index(distinct.select("class_id", "embedding"))
    queries = members.where("is_query").select("class_id").distinct()
    shards = max(1, math.ceil(index.count() / SHARD_ROWS))
    blocks = max(1, math.ceil(queries.count() / QUERY_ROWS))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    dealt = lambda n: F.pmod(F.xxhash64("class_id"), F.lit(n)).cast("int")
    data = index.withColumn("shard", dealt(shards)).withColumn("block", every(blocks))
    asked = (
        index.join(queries, "class_id", "left_semi")
        .withColumn("query_block", dealt(blocks))
        .withColumn("query_shard", every(shards))
        .select("query_shard", "query_block", *[F.col(c).alias(f"query_{c}") for c in ("class_id", "embedding", "places")])
    )
    # One more than asked for, since a query's own row is among them.
    found = (
        data.groupBy("shard", "block")
        .cogroup(asked.groupBy("query_shard", "query_block"))
        .applyInPandas(_searcher(neighbours + 1), "query long, class_id long, score double")
    )
    best = Window.partitionBy("query").orderBy(F.desc("score"), "class_id")
    classes = found.withColumn("nth", F.row_number().over(best)).where(F.col("nth") <= neighbours + 1)
    by_id = Window.partitionBy("class_id").orderBy("vec_id")
    first = members.select("class_id", "vec_id").withColumn("nth", F.row_number().over(by_id)).where(F.col("nth") <= neighbours + 1)
    best_ids = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
    ids = (
        classes.drop("nth").join(first.drop("nth"), "class_id")
        .withColumn("nth", F.row_number().over(best_ids))
        .where(F.col("nth") <= neighbours + 1)
        .select("query", "vec_id", "score")
    )
    ranked = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        members.where("is_query")
        .select(F.col("vec_id").alias("query_id"), F.col("class_id").alias("query"))
        .join(ids, "query")
        .where("vec_id != query_id")
        .withColumn("rank", F.row_number().over(ranked))
        .where(F.col("rank") <= neighbours)
        .select("query_id", "rank", "vec_id", "score")
    )


def embedding_neighbours(spark: SparkSession, table_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every 20th one."""
    return nearest_vectors(read_table(spark, table_dir, "embeddings"), F.col("vec_id") % 20 == 0)
