"""Near-duplicate documents by ProbMinHash, banding and exact verification.

The five-word shingles of a text, weighted by how often they occur (on a
logarithmic scale), arrive as
Poisson processes at the registers of a signature; each register keeps its
first arrival, and a text is done once no later arrival can be first anywhere.
Registers of two texts agree with the probability Jaccard similarity of their
shingles. Texts that agree on all registers of a band meet, and the Jaccard
similarity of their shingle sets decides whether they are linked.

Groups can hold any share of the corpus, so they are never paired off. In each
round documents are put in a random order, and each is compared with the first and
the last of all that it meets. That connects most copies at once, however large
their groups are. Rounds go on as long as a good part of the compared pairs is alike.

An exact join finds the links that the rounds have left. With the shingles of all
sets in one order, two similar sets share one among the first fifth of each. The
order begins with the rarest, which few documents share, so pages that have only a
template in common don't meet. Documents that share a rare shingle are compared in
rounds first, too, so that only those still apart are paired. Of these pairs, sketches
of the sets rule out most that differ too much.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.llm.common import free_name, read_table, stage, text_of

WORDS = 5
SIMILAR = 0.8
#: At a similarity of 0.8 all 20 bands miss a pair once in 30,000 times.
BANDS, ROWS = 20, 4
#: Part of a round's pairs that must be alike for another round.
ALIKE = 0.1
#: Counters that tell rare shingles from frequent ones. Shingles can share one.
COUNTERS = 1 << 18
#: Numbers of 64 bits in the sketch of a shingle set.
SKETCH = 16

_MIX1, _MIX2, _STEP = (np.uint64(c) for c in (0xBF58476D1CE4E5B9, 0x94D049BB133111EB, 0x9E3779B97F4A7C15))
#: A random number for each byte; white space counts as nothing.
_BYTE = np.random.default_rng(5).integers(1, 2**63, 256).astype(np.uint64)
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_BYTE[_SPACE] = 0


def _mix(x: np.ndarray) -> np.ndarray:
    """A well-spread 64-bit hash of 64-bit numbers (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * _MIX1
    x = (x ^ (x >> np.uint64(27))) * _MIX2
    return x ^ (x >> np.uint64(31))


def shingles(texts: list[str], words: int = WORDS) -> tuple[np.ndarray, np.ndarray]:
    """(text number, hash) of every run of `words` words, in order.

    A text of fewer words is one shingle; a text without words has none.
    """
    data = [t.encode("utf-8", "replace") + b" " for t in texts]
    if not data:
        return np.empty(0, np.int64), np.empty(0, np.uint64)
    flat = np.frombuffer(b"".join(data), np.uint8)
    space = _SPACE[flat]
    starts = np.flatnonzero(~space & np.concatenate([[True], space[:-1]]))
    if not len(starts):
        return np.empty(0, np.int64), np.empty(0, np.uint64)
    lengths = np.diff(np.append(starts, len(flat)))
    power = np.cumprod(np.full(lengths.max(), _STEP | np.uint64(1), np.uint64))
    place = np.arange(starts[0], len(flat)) - np.repeat(starts, lengths)
    word = _mix(np.add.reduceat(_BYTE[flat[starts[0] :]] * power[place], starts - starts[0]))
    of = np.searchsorted(np.cumsum([len(d) for d in data]), starts, side="right")
    count = np.bincount(of, minlength=len(texts))
    first = np.cumsum(count) - count
    # Places beyond a short text's last word count as nothing.
    padded = np.concatenate([word, np.zeros(words, np.uint64)])
    left = (first + count)[of] - np.arange(len(word))
    total = np.zeros(len(word), np.uint64)
    for k in range(words):
        total = _mix(total + _STEP) + np.where(left > k, padded[k : k + len(word)], np.uint64(0))
    whole = (left >= words) | (np.arange(len(word)) == first[of])
    return of[whole], _mix(total)[whole]


def signatures(texts: list[str], registers: int = BANDS * ROWS) -> np.ndarray:
    """ProbMinHash signature of each text; all 0 for a text without words."""
    of, item = shingles(texts)
    result = np.zeros((len(texts), registers), np.uint64)
    if not len(of):
        return result
    order = np.lexsort((item, of))
    of, item = of[order], item[order]
    new = np.concatenate([[True], (of[1:] != of[:-1]) | (item[1:] != item[:-1])])
    # Repeats count less and less, so that one phrase said over and over does not
    # make two texts alike that the verification would tell apart.
    rate = 1 + np.log(np.diff(np.append(np.flatnonzero(new), len(of))))
    of, item = of[new], item[new]
    first = np.full(len(texts) * registers, np.inf)
    sign = result.reshape(-1)
    now, turn = np.zeros(len(of)), np.zeros(1, np.uint64)
    while len(of):
        turn += _STEP
        draw = _mix(item + turn)
        now = now - np.log(((draw >> np.uint64(11)).astype(np.float64) + 0.5) / 2**53) / rate
        at = of * registers + (_mix(draw) % np.uint64(registers)).astype(np.int64)
        np.minimum.at(first, at, now)
        won = first[at] == now
        sign[at[won]] = item[won]
        # Later arrivals of an element matter only before the last register's first.
        last = first.reshape(-1, registers).max(axis=1)
        going = now < last[of]
        of, item, rate, now = of[going], item[going], rate[going], now[going]
    return result


def _banded(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for begin in range(0, len(batch), 1000):
            part = batch.iloc[begin : begin + 1000]
            sign = signatures(part["text"].tolist())
            band = np.zeros((len(part), BANDS), np.uint64)
            for row in range(ROWS):
                band = _mix(band + sign[:, row::ROWS] + _STEP)
            band = _mix(band + np.arange(BANDS, dtype=np.uint64) * _STEP).view(np.int64)
            known = sign.any(axis=1)
            yield pd.DataFrame(
                {"doc_id": part["doc_id"], "text_hash": part["text_hash"], "bands": [b if k else [] for b, k in zip(band, known)]}
            )


def _shingle_sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for begin in range(0, len(batch), 1000):
            part = batch.iloc[begin : begin + 1000]
            of, item = shingles(part["text"].tolist())
            ends = np.searchsorted(of, np.arange(1, len(part)))
            sets = [np.unique(s).view(np.int64) for s in np.split(item, ends)]
            yield pd.DataFrame({"doc_id": part["doc_id"], "shingles": sets})


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of the links (a, b); a component is
    named by its smallest node.

    Each pass takes the smallest name among a node's neighbours, then the name
    that this name has itself, so that long chains halve.
    """
    links = stage(links.select("a", "b").union(links.select("b", "a")).distinct(), "links")
    names = stage(links.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.col("a")).alias("component")), "names")
    while True:
        near = (
            links.join(names, links["b"] == names["node"])
            .groupBy("a")
            .agg(F.min("component").alias("near"))
        )
        lower = names.join(near, names["node"] == near["a"]).select(
            "node", F.least("component", "near").alias("component"), F.col("component").alias("was")
        )
        above = names.select(F.col("node").alias("above"), F.col("component").alias("top"))
        moved = stage(
            lower.join(above, lower["component"] == above["above"])
            .select("node", F.least("component", "top").alias("component"), "was"),
            "names",
        )
        names = moved.select("node", "component")
        if moved.where("component != was").isEmpty():
            return names


def near_duplicate_classes(docs: DataFrame) -> DataFrame:
    """The class of every document: doc_id, class_id.

    A class holds the documents connected by links of at least 0.8 similarity,
    and is named by its smallest doc_id. Equal texts are one class, null and
    empty texts included. Rows without a doc_id are not compared and have a
    null class_id. Rows that repeat a doc_id are one document.
    """
    texts = docs.select("doc_id", text_of(docs).alias("text")).withColumn("text_hash", F.unhex(F.md5("text")))
    sketches = stage(
        texts.where("doc_id is not null").mapInPandas(_banded, "doc_id long, text_hash binary, bands array<long>"),
        "sketches",
    )
    first = stage(sketches.groupBy("text_hash").agg(F.min("doc_id").alias("first")), "texts")
    members = sketches.join(first, "text_hash").select("doc_id", "first")
    met = (
        sketches.join(first, "text_hash")
        .where("doc_id = first")
        .select(F.explode("bands").alias("band"), F.col("first").alias("doc"))
        .distinct()
    )
    sizes = met.groupBy("band").agg(F.count("*").alias("size")).where("size > 1")
    met = stage(met.join(sizes, "band", "left_semi"), "bands")
    needed = met.select(F.col("doc").alias("needed")).distinct()
    sets = stage(
        texts.join(needed, texts["doc_id"] == needed["needed"])
        .select("doc_id", "text")
        .mapInPandas(_shingle_sets, "doc_id long, shingles array<long>"),
        "shingles",
    )
    parts = _connected(met, sets)
    lead = members.groupBy("doc_id").agg(F.min("first").alias("first"))
    # A doc_id that repeats with other texts connects the classes of both.
    same = members.join(lead.withColumnRenamed("first", "lead"), "doc_id").where("first != lead").select(F.col("lead").alias("a"), F.col("first").alias("b"))
    if not same.isEmpty():
        parts = connected_components(same.union(parts.select("node", "component")))
    found = lead.join(parts, lead["first"] == parts["node"], "left").select(
        F.col("doc_id").alias("member"), F.coalesce("component", "first").alias("class_id")
    )
    return docs.select("doc_id").join(found, docs["doc_id"] == found["member"], "left").select("doc_id", "class_id")


def _connected(met: DataFrame, sets: DataFrame) -> DataFrame:
    """(node, component) of the documents that meet in a band."""
    names = met.select(F.col("doc").alias("node"), F.col("doc").alias("component")).distinct()
    names, groups = _compared_in_rounds(names, met.withColumn("part", F.col("doc")), sets)
    if groups.isEmpty():
        return names
    sharing = _rare_shingles(groups, sets).select(F.col("shingle").alias("band"), "doc")
    names, groups = _compared_in_rounds(names, _unconnected(sharing, names), sets)
    if groups.isEmpty():
        return names
    links = stage(_between_parts(_similar(_sharing_rare_shingles(groups, sets), sets)), "links")
    return names if links.isEmpty() else stage(_renamed(names, links), "parts")


def _compared_in_rounds(names: DataFrame, groups: DataFrame, sets: DataFrame) -> tuple[DataFrame, DataFrame]:
    """`names` after each document was compared with two of those it meets in `groups`
    (band, doc, part), again and again, and the groups that are still not connected."""
    order, alike = np.zeros(1, np.uint64), 1.0
    while alike >= ALIKE and not groups.isEmpty():
        order += _STEP
        # XOR with a constant puts the ids in another order, and twice undoes it.
        key = F.lit(int(_mix(order)[0] >> np.uint64(1)))
        place = F.struct(F.col("doc").bitwiseXOR(key).alias("doc"), "part")
        ends = groups.groupBy("band").agg(F.min(place).alias("low"), F.max(place).alias("high"))
        other = lambda end: F.when(F.col(f"{end}.part") != F.col("part"), F.col(end))
        pairs = stage(
            groups.join(ends, "band")
            .groupBy("doc", "part")
            .agg(F.min(other("low")).alias("low"), F.max(other("high")).alias("high"))
            .select("doc", "part", F.explode(F.array("low", "high")).alias("end"))
            .where("end is not null")
            .select(F.col("doc").alias("a"), F.col("end.doc").bitwiseXOR(key).alias("b"), F.col("part").alias("part_a"), F.col("end.part").alias("part_b"))
            .distinct(),
            "pairs",
        )
        links = stage(_similar(pairs, sets), "links")
        alike = links.count() / max(pairs.count(), 1)
        if alike:
            names = stage(_renamed(names, _between_parts(links)), "parts")
            groups = _unconnected(groups.select("band", "doc"), names)
    return names, groups


def _between_parts(links: DataFrame) -> DataFrame:
    return links.select(F.col("part_a").alias("a"), F.col("part_b").alias("b")).distinct()


def _sketches(of: np.ndarray, item: np.ndarray, rows: int) -> np.ndarray:
    """For each set 64 * SKETCH bits, which say whether an odd number of its items has
    this bit's number.

    What two sets share cancels out, so they differ in at least as many items as bits.
    """
    bits = 64 * SKETCH
    number = (_mix(item.view(np.uint64)) % np.uint64(bits)).astype(np.int64)
    odd = (np.bincount(of * bits + number, minlength=rows * bits) & 1).astype(np.uint8)
    return np.packbits(odd.reshape(rows, bits), axis=1).view(np.int64)


def _first_shingles(counts: np.ndarray):
    """Maps documents to the shingles of which any similar document has one."""

    def first(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            size = batch["shingles"].str.len().to_numpy(np.int64)
            item = np.concatenate([*batch["shingles"], np.empty(0, np.int64)]).astype(np.int64)
            of = np.repeat(np.arange(len(batch)), size)
            order = np.lexsort((item, counts[item & (COUNTERS - 1)], of))
            rank = np.arange(len(item)) - np.repeat(np.cumsum(size) - size, size)
            # Shingles that a similar set shares at least, and one that is no smaller.
            any_size, no_smaller = (np.ceil(part * size - 1e-6).astype(np.int64) for part in (SIMILAR, 2 * SIMILAR / (1 + SIMILAR)))
            kept = np.flatnonzero(rank <= (size - any_size)[of])
            row = of[kept]
            sketch = _sketches(of, item, len(batch))
            yield pd.DataFrame(
                {
                    "shingle": item[order][kept], "doc": batch["doc"].to_numpy()[row], "part": batch["part"].to_numpy()[row],
                    "size": size[row], "rest": size[row] - rank[kept], "early": rank[kept] <= (size - no_smaller)[row],
                    **{f"sketch{k}": sketch[row, k] for k in range(SKETCH)},
                }
            )

    return first


def _rare_shingles(groups: DataFrame, sets: DataFrame) -> DataFrame:
    """The documents of `groups`, once for each of their rarest shingles.

    Two documents that reach the threshold have one of these in common.
    """
    members = groups.select("doc", "part").distinct()
    held = stage(sets.join(members, sets["doc_id"] == members["doc"]).select("doc", "part", "shingles"), "open-documents")
    counted = held.select(F.explode("shingles").alias("shingle")).groupBy(F.col("shingle").bitwiseAND(F.lit(COUNTERS - 1)).alias("counter")).count()
    counts = np.zeros(COUNTERS, np.int64)
    for counter, count in counted.collect():
        counts[counter] = count
    sketch = "".join(f", sketch{k} long" for k in range(SKETCH))
    return stage(
        held.mapInPandas(_first_shingles(counts), "shingle long, doc long, part long, size long, rest long, early boolean" + sketch), "first-shingles"
    )


def _sharing_rare_shingles(groups: DataFrame, sets: DataFrame) -> DataFrame:
    """Pairs (a, b) of documents in different parts, with part_a and part_b.

    Every pair of `groups` that reaches the threshold is among them.
    """
    firsts = _rare_shingles(groups, sets)
    # Members of one part are connected already. So those of a shingle's largest part
    # (side 0) meet only the others (side 1), and these meet everyone.
    shared = (
        firsts.groupBy("shingle", "part").agg(F.count("*").alias("members"))
        .groupBy("shingle").agg(F.max_by("part", F.struct("members", "part")).alias("largest"), F.count("*").alias("parts"))
        .where("parts > 1").select("shingle", "largest")
    )
    met = stage(firsts.join(shared, "shingle").withColumn("side", (F.col("part") != F.col("largest")).cast("int")), "shared-shingles")
    sketch = [f"sketch{k}" for k in range(SKETCH)]
    named = lambda df, end: df.select("shingle", "side", *[F.col(c).alias(f"{c}_{end}") for c in ("doc", "part", "size", "rest", *sketch)])
    sides = F.when(F.col("side") == 0, F.array(F.lit(1))).otherwise(F.array(F.lit(0), F.lit(1)))
    smaller = named(met.where("early").withColumn("side", F.explode(sides)), "a")
    # No more can be shared than what follows the first shared shingle in either set.
    enough = F.least("rest_a", "rest_b") * (1 + SIMILAR) >= SIMILAR * (F.col("size_a") + F.col("size_b")) - 1e-6
    apart = sum((F.bit_count(F.col(f"{c}_a").bitwiseXOR(F.col(f"{c}_b"))) for c in sketch), F.lit(0))
    near = apart * (1 + SIMILAR) <= (1 - SIMILAR) * (F.col("size_a") + F.col("size_b")) + 1e-6
    return (
        smaller.join(named(met, "b"), ["shingle", "side"])
        .where((F.col("part_a") != F.col("part_b")) & (F.struct("size_a", "doc_a") < F.struct("size_b", "doc_b")) & enough & near)
        .select(F.col("doc_a").alias("a"), F.col("doc_b").alias("b"), "part_a", "part_b")
        .distinct()
    )


def _renamed(names: DataFrame, links: DataFrame) -> DataFrame:
    """`names` after the links (a, b) between components have joined them."""
    joined = connected_components(links).select(F.col("node").alias("old"), F.col("component").alias("new"))
    return names.join(joined, names["component"] == joined["old"], "left").select(
        "node", F.coalesce("new", "component").alias("component")
    )


def _unconnected(met: DataFrame, names: DataFrame) -> DataFrame:
    """band, doc and part of the groups whose members are not all connected."""
    named = met.join(names, met["doc"] == names["node"]).select("band", "doc", F.col("component").alias("part"))
    split = named.groupBy("band").agg(F.min("part").alias("low"), F.max("part").alias("high")).where("low < high")
    return stage(named.join(split.select("band"), "band"), "open-groups")


def _similar(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (a, b) whose shingle sets reach the threshold.

    Many pairs share their `b`, so its set is the one that travels with them: equal
    sets follow each other in the shuffle and compress well.
    """
    left = sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("left"))
    right = sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("right"))
    shared = F.size(F.array_intersect("left", "right"))
    either = F.size("left") + F.size("right") - shared
    return pairs.join(right, "b").join(left, "a").where(shared >= SIMILAR * either).drop("left", "right")


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """One document of each class, the one with the smallest doc_id; rows
    without a doc_id stay. Has the columns of `docs`. Of rows that repeat the
    kept doc_id, one stays."""
    keeper = free_name(docs, "keeper")
    classes = near_duplicate_classes(docs).where("doc_id = class_id").select(F.col("doc_id").alias(keeper)).distinct()
    known = docs.where(docs["doc_id"].isNotNull())
    kept = known.join(classes, known["doc_id"] == classes[keeper], "left_semi").dropDuplicates(["doc_id"])
    return kept.unionByName(docs.where(docs["doc_id"].isNull()))


def document_classes(spark: SparkSession, table_dir: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return near_duplicate_classes(read_table(spark, table_dir, "documents"))
