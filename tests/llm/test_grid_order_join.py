"""Linked vectors against a comparison of all pairs."""

from __future__ import annotations

import math

import numpy as np
import pytest

from tripflow.llm import grid_order_join as join


def brute_force(rows, similar):
    good = [
        i for i, (vec, v, label) in enumerate(rows)
        if vec is not None and label is not None and v and all(x is not None and math.isfinite(x) for x in v) and any(v)
    ]
    unit = {i: np.array(rows[i][1]) / np.linalg.norm(rows[i][1]) for i in good}
    near = {i: [j for j in good if j != i and rows[i][2] == rows[j][2] and len(unit[i]) == len(unit[j]) and unit[i] @ unit[j] >= similar] for i in good}
    result = []
    for i, (vec, _, _) in enumerate(rows):
        seen, todo = {i}, [i]
        while todo:
            more = set(near.get(todo.pop(), [])) - seen
            seen |= more
            todo += more
        result.append((vec, len(near.get(i, [])), min((rows[j][0] for j in seen), default=None) if vec is not None else None))
    return sorted(result, key=str)


@pytest.mark.parametrize("width, block_bytes", [(6, 8 * 6 * 64), (12, 1 << 20)])
def test_links_match_all_pairs(spark, width, block_bytes):
    rng = np.random.default_rng(width)
    centres = rng.normal(size=(60, width))
    # Chains of near vectors around few centres, and a vector with many copies.
    vectors = centres[rng.integers(0, 60, 1500)] + rng.normal(size=(1500, width)) * 0.12
    vectors[200:500] = vectors[1]
    labels = rng.choice([1, 2, 2, 2, None], 1500)
    rows = [(i * 7 % 1500, v.tolist(), None if k is None else int(k)) for i, (v, k) in enumerate(zip(vectors, labels))]
    one = [1.0] * width
    rows += [(2000, None, 1), (2001, [0.0] * width, 1), (2002, [float("nan")] * width, 1), (2003, [None, *one[1:]], 2), (2004, [], 2)]
    rows += [(2005, [1.0] * 3, 2), (2006, [2.0] * 3, 2), (2007, [1e300] * width, 2), (2008, [1.0] * width, 2), (None, one, 2), (2008, one, 2)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int").repartition(7)
    rows = [(v, None if e == [1e300] * width else e, k) for v, e, k in rows]
    found = {r[0]: tuple(r) for r in join.link_vectors(table, 0.98, block_bytes).collect() if r[0] == 2007}
    assert found[2007][1] >= 2  # its copies by direction
    rows = [r for r in rows if r[0] != 2007]
    got = join.link_vectors(table.where("vec_id is null or vec_id != 2007"), 0.98, block_bytes).collect()
    assert sorted(map(tuple, got), key=str) == brute_force(rows, 0.98)


def test_distant_blocks_are_skipped(spark):
    rng = np.random.default_rng(3)
    angle = rng.random(4000) * 2 * math.pi
    rows = [(i, [math.cos(a), math.sin(a)], 1) for i, a in enumerate(angle.tolist())]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    units = table.selectExpr("label", "vec_id AS class_id", "1L AS copies", "embedding AS unit")
    axes = join.principal_axes(units)
    blocks = join.sorted_blocks(units, axes, block_bytes=8 * 2 * 64)
    count = blocks.count()
    assert join.near_blocks(blocks, 2).count() < count * count / 8


def test_no_vectors(spark):
    table = spark.createDataFrame([(1, None, 1)], "vec_id long, embedding array<float>, label int")
    assert [tuple(r) for r in join.link_vectors(table).collect()] == [(1, 0, 1)]
    assert join.link_vectors(table.limit(0)).isEmpty()
