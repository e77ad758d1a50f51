"""Links vectors of equal label whose cosine reaches a threshold, by an epsilon
grid order join.

Two unit vectors with a cosine of c lie at most sqrt(2 - 2c) apart, and no farther
apart on any axis. So the leading principal axes of all vectors are cut into cells
of that width, and the vectors are sorted by label and by their cells, axis after
axis. Blocks of the sorted sequence then cover small boxes. Intervals of the sequence
are joined recursively: beginning with the whole, a pair of intervals is split into
its parts unless their boxes are farther apart than two linked vectors can be. Only
the blocks that are left are compared, and inside them runs of a few vectors are
skipped in the same way.

Equal vectors are compared once. Links are counted, and not listed: a task that
compares two blocks returns a sum for each vector and which groups are connected.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.ml.feature import PCA
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.llm.common import join_skewed, read_table, stage
from tripflow.llm.near_duplicates import connected_components
from tripflow.operators.ordering import number_in_order

SIMILAR = 0.98
#: Leading principal axes that order the vectors.
AXES = 8
BLOCK_BYTES = 2 << 20
#: Vectors that share a box inside a block.
RUN = 64
#: Parts that an interval of the sequence is split into.
PARTS = 8


def _comparable() -> Column:
    """Whether a row has an id, a label, and a vector with a direction."""
    value = F.col("embedding")
    finite = F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    known = F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite & F.exists(value, lambda x: x != 0)
    return F.coalesce(known, F.lit(False))


def _units(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        # Divided by the largest component first, so that no square overflows.
        scaled = [v / np.abs(v).max() for v in batch.pop("embedding")]
        yield batch.assign(unit=[v / np.sqrt((v * v).sum()) for v in scaled])


def principal_axes(units: DataFrame, axes: int = AXES) -> np.ndarray:
    """The leading principal axes of the column `unit`, as columns.

    They are taken from the vectors of the most frequent length. Any axes at right
    angles give right results, so vectors of other lengths use these too.
    """
    lengths = units.groupBy(F.size("unit").alias("length")).count().orderBy(F.desc("count"), "length").first()
    if lengths is None or lengths["count"] < 2:
        return np.eye(lengths["length"] if lengths else 1)[:, :axes]
    usual = units.where(F.size("unit") == lengths["length"]).select(array_to_vector("unit").alias("unit"))
    return PCA(k=min(axes, lengths["length"]), inputCol="unit").fit(usual).pc.toArray()


def _places(vectors: np.ndarray, axes: np.ndarray) -> np.ndarray:
    width = min(vectors.shape[1], len(axes))
    return vectors[:, :width] @ axes[:width]


def _boxes(places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    starts = np.arange(0, len(places), RUN)
    return np.minimum.reduceat(places, starts), np.maximum.reduceat(places, starts)


def _linked(left: np.ndarray, right: np.ndarray, axes: np.ndarray, similar: float) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """For each run of `left`: the run, the numbers of the vectors of `right` that
    could be near, and which pairs of them are linked."""
    low_a, high_a = _boxes(_places(left, axes))
    low_b, high_b = _boxes(_places(right, axes))
    run_of = np.arange(len(right)) // RUN
    for number in range(len(low_a)):
        gap = np.maximum(0, np.maximum(low_a[number] - high_b, low_b - high_a[number]))
        others = np.flatnonzero(((gap**2).sum(axis=1) <= _reach(similar) ** 2)[run_of])
        if len(others):
            run = slice(number * RUN, (number + 1) * RUN)
            yield run, others, left[run] @ right[others].T >= similar


def _reach(similar: float) -> float:
    """How far apart linked unit vectors can be, with room for rounding."""
    return math.sqrt(2 - 2 * similar) + 1e-9


def connect(names: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Connects items a[i] and b[i]. An item's name is the smallest item that it is
    connected with; `names` holds those known so far."""
    while (names[a] != names[b]).any():
        low = np.minimum(names[a], names[b])
        names = names.copy()
        np.minimum.at(names, names[a], low)
        np.minimum.at(names, names[b], low)
        while (names[names] != names).any():
            names = names[names]
    return names


def _block(rows: pd.DataFrame, axes: np.ndarray, similar: float) -> dict:
    """A run of the sorted sequence as one row, with the links inside it."""
    vectors = np.stack(rows["unit"].to_numpy())
    ids, copies = rows["class_id"].to_numpy(np.int64), rows["copies"].to_numpy(np.int64)
    links, names = np.zeros(len(ids), np.int64), np.arange(len(ids))
    for run, others, linked in _linked(vectors, vectors, axes, similar):
        links[run] += linked @ copies[others]
        a, b = np.nonzero(linked)
        names = connect(names, a + run.start, others[b])
    smallest = np.full(len(ids), np.iinfo(np.int64).max)
    np.minimum.at(smallest, names, ids)
    places = _places(vectors, axes)
    # A vector of one class reaches all of its copies but itself.
    return {
        "label": rows["label"].iloc[0], "width": vectors.shape[1], "low": places.min(axis=0), "high": places.max(axis=0),
        "ids": ids, "copies": copies, "links": links - 1, "parts": smallest[names], "vectors": vectors.tobytes(),
    }


def sorted_blocks(classes: DataFrame, axes: np.ndarray, similar: float = SIMILAR, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """The vectors in epsilon grid order, in blocks of one label and length."""
    label = classes.schema["label"].dataType.simpleString()

    def placed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for _, rows in batch.groupby(batch["unit"].str.len()):
                cells = np.floor(_places(np.stack(rows["unit"].to_numpy()), axes) / _reach(similar)).astype(np.int32)
                yield rows.assign(cells=list(cells), width=len(rows["unit"].iloc[0]))

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        task, number, held = TaskContext.get().partitionId(), 0, None
        for batch in batches:
            for _, rows in batch.groupby(["label", "width"], sort=False):
                same = held is not None and (held[["label", "width"]].iloc[0] == rows[["label", "width"]].iloc[0]).all()
                ready = [] if same or held is None else [held]
                held = pd.concat([held, rows]) if same else rows
                size = max(RUN, block_bytes // (8 * int(rows["width"].iloc[0])))
                while len(held) > size:
                    ready.append(held.iloc[:size])
                    held = held.iloc[size:]
                for block in ready:
                    yield pd.DataFrame([{"task": task, "number": number, **_block(block, axes, similar)}])
                    number += 1
        if held is not None:
            yield pd.DataFrame([{"task": task, "number": number, **_block(held, axes, similar)}])

    cells = stage(
        classes.mapInPandas(placed, f"label {label}, class_id long, copies long, unit array<double>, cells array<int>, width int"), "grid-cells"
    )
    order = ["label", "width", "cells", "class_id"]
    tasks = max(int(classes.sparkSession.conf.get("spark.sql.shuffle.partitions")), cells.count() // 65_536 + 1)
    schema = (
        f"task int, number int, label {label}, width int, low array<double>, high array<double>, "
        "ids array<long>, copies array<long>, links array<long>, parts array<long>, vectors binary"
    )
    blocks = stage(cells.repartitionByRange(tasks, *order).sortWithinPartitions(*order).mapInPandas(cut, schema), "grid-blocks")
    boxes = number_in_order(blocks.select("task", "number", F.struct("label", "width").alias("group"), "low", "high"), ["task", "number"], "at")
    return stage(blocks.join(boxes.select("task", "number", "at"), ["task", "number"]).drop("task", "number"), "numbered-blocks")


def near_blocks(blocks: DataFrame, axes: int, similar: float = SIMILAR, parts: int = PARTS) -> DataFrame:
    """Pairs (a, b), a < b, of the blocks that can hold linked vectors."""
    group = F.struct("label", "width")
    levels = [blocks.select("at", group.alias("first"), group.alias("last"), "low", "high")]
    last = blocks.agg(F.max("at")).first()[0] or 0
    while last:
        last //= parts
        every = lambda f, side: F.array(*[f(F.col(side)[k]) for k in range(axes)]).alias(side)
        above = levels[-1].groupBy(F.floor(F.col("at") / parts).alias("at")).agg(
            F.min("first").alias("first"), F.max("last").alias("last"), every(F.min, "low"), every(F.max, "high")
        )
        levels.append(stage(above, "intervals"))
    pairs = blocks.sparkSession.createDataFrame([(0, 0)], "a long, b long")
    for level in reversed(levels[:-1]):
        side = lambda s: level.select(F.floor(F.col("at") / parts).alias(s), *[F.col(c).alias(f"{s}_{c}") for c in level.columns])
        gap = [F.greatest(F.lit(0.0), F.col("a_low")[k] - F.col("b_high")[k], F.col("b_low")[k] - F.col("a_high")[k]) for k in range(axes)]
        near = sum(g * g for g in gap) <= _reach(similar) ** 2
        meet = (F.col("a_at") <= F.col("b_at")) & (F.col("a_first") <= F.col("b_last")) & (F.col("b_first") <= F.col("a_last"))
        pairs = pairs.join(side("a"), "a").join(side("b"), "b").where(meet & near).select(F.col("a_at").alias("a"), F.col("b_at").alias("b"))
        pairs = stage(pairs, "near-intervals")
    return pairs.where("a < b")


def compared_blocks(blocks: DataFrame, pairs: DataFrame, axes: np.ndarray, similar: float = SIMILAR) -> DataFrame:
    """What the pairs of blocks have in common: rows (id, links, null) add to a
    vector's links, rows (id, null, other) connect two parts."""

    def compare(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        a, b = left.iloc[0], right.iloc[0]
        first, second = (np.frombuffer(x["vectors"]).reshape(-1, x["width"]) for x in (a, b))
        links_a, links_b = np.zeros(len(first), np.int64), np.zeros(len(second), np.int64)
        parts, part_of = np.unique(np.concatenate([a["parts"], b["parts"]]), return_inverse=True)
        names = np.arange(len(parts))
        for run, others, linked in _linked(first, second, axes, similar):
            links_a[run] += linked @ b["copies"][others]
            links_b[others] += a["copies"][run] @ linked
            i, j = np.nonzero(linked)
            names = connect(names, part_of[i + run.start], part_of[len(first) + others[j]])
        ids, links = np.concatenate([a["ids"], b["ids"]]), np.concatenate([links_a, links_b])
        moved = np.flatnonzero(names != np.arange(len(names)))
        return pd.concat([
            pd.DataFrame({"id": ids[links > 0], "links": links[links > 0], "other": None}),
            pd.DataFrame({"id": parts[moved], "links": None, "other": parts[names[moved]]}),
        ])

    kept = ["width", "ids", "copies", "parts", "vectors"]
    # The second side has names of its own, as cogroup takes two tables apart by them.
    data = blocks.select("at", *kept)
    left = pairs.join(data, pairs["a"] == data["at"]).select("a", "b", *kept)
    right = pairs.join(data, pairs["b"] == data["at"]).select(F.col("a").alias("of"), F.col("b").alias("at"), *[F.col(c).alias(c) for c in kept])
    return stage(left.groupBy("a", "b").cogroup(right.groupBy("of", "at")).applyInPandas(compare, "id long, links long, other long"), "compared-blocks")


def link_vectors(vectors: DataFrame, similar: float = SIMILAR, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """How many vectors each vector is linked with, and what they connect to.

    `vectors` has vec_id, embedding and label. Vectors of equal label and length are
    linked when their cosine is at least `similar`. Returns for each row vec_id,
    n_links (other rows linked directly, its copies included) and component_id (the
    smallest vec_id that links lead to, itself included). Rows without a label or an
    id, and vectors that are null, zero or hold a null or non-finite component, have
    no links.
    """
    known = vectors.where(_comparable()).select("vec_id", "label", F.col("embedding").cast("array<double>").alias("embedding"))
    classes = stage(known.groupBy("label", "embedding").agg(F.min("vec_id").alias("class_id"), F.count("*").alias("copies")), "vector-classes")
    label = classes.schema["label"].dataType.simpleString()
    units = stage(classes.mapInPandas(_units, f"label {label}, class_id long, copies long, unit array<double>"), "unit-vectors")
    axes = principal_axes(units)
    blocks = sorted_blocks(units, axes, similar, block_bytes)
    found = compared_blocks(blocks, near_blocks(blocks, axes.shape[1], similar), axes, similar)
    own = blocks.select(F.inline(F.arrays_zip("ids", "links", "parts")))
    more = found.where("other is null").groupBy("id").agg(F.sum("links").alias("more"))
    joined = connected_components(found.where("other is not null").select(F.col("id").alias("a"), F.col("other").alias("b")))
    linked = (
        own.join(more, own["ids"] == more["id"], "left")
        .join(joined, own["parts"] == joined["node"], "left")
        .select(
            F.col("ids").alias("class_id"), (F.col("links") + F.coalesce("more", F.lit(0))).alias("n_links"),
            F.coalesce("component", "parts").alias("component_id"),
        )
    )
    facts = stage(classes.join(linked, "class_id"), "linked-vectors")
    alone = vectors.where(~_comparable()).select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return join_skewed(known, facts, ["label", "embedding"], "copies").select("vec_id", "n_links", "component_id").unionByName(alone)


def linked_embeddings(spark: SparkSession, table_dir: str) -> DataFrame:
    """Links of every embedding, and whether it is kept when one of each connected
    group stays."""
    links = link_vectors(read_table(spark, table_dir, "embeddings"))
    return links.withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
