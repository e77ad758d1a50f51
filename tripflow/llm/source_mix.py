"""Mixes document sources to target weights by Pareto order sampling.

Every source gets a share of all words in proportion to its weight, but at most
`max_copies` times its own words; what it cannot use goes to the others. A
document is taken as often as its source's target exceeds the source's size:
the whole part of that ratio as certain copies, and one more copy for a sample.
The sample takes documents in the order of random odds divided by inclusion
odds until the source's target is met.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripflow.llm.common import read_table, stage, text_of, uniform_draw

WORD = r"[^\x20\x09-\x0D]+"
SOURCE_WEIGHTS = (5, 2, 1)
#: Ranks are first summed by cell; only the cell in which a source meets its
#: target is sorted row by row.
RANK_CELLS = 1 << 16


def source_targets(
    sizes: DataFrame, weights: Sequence[int] = SOURCE_WEIGHTS, max_copies: int = 3
) -> DataFrame:
    """Target words per source: (source, turn, source_size, target).

    `sizes` has source and size. Sources take the weights in turn, ordered by
    code point with null last. The limit `max_copies * source_size` binds the
    sources with the least size per weight first, so one pass in that order
    finds the level at which all targets add up to all words.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, weights)), F.col("turn") % len(weights) + 1)
    sources = (
        sizes.groupBy("source")
        .agg(F.sum("size").alias("source_size"))
        .withColumn("turn", F.row_number().over(by_name) - 1)
        .withColumn("weight", weight)
        .withColumn("limit", F.col("source_size") * max_copies)
    )
    by_room = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    before = by_room.rowsBetween(Window.unboundedPreceding, -1)
    onward = by_room.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy()
    total = F.sum("source_size").over(everything)
    level = (total - F.coalesce(F.sum("limit").over(before), F.lit(0))) / F.sum("weight").over(onward)
    return (
        sources.withColumn("level", level)
        .withColumn("full", F.col("limit") <= F.col("level") * F.col("weight"))
        .withColumn("shared", F.max(F.when(~F.col("full"), F.col("level"))).over(everything))
        .select(
            "source",
            "turn",
            "source_size",
            F.when(F.col("full"), F.col("limit").cast("double"))
            .otherwise(F.col("shared") * F.col("weight"))
            .alias("target"),
        )
    )


def pareto_rank() -> Column:
    """Random odds over inclusion odds, from `draw` and `inclusion`."""
    odds = F.col("inclusion") / (1 - F.col("inclusion"))
    return F.col("draw") / (1 - F.col("draw")) / odds


def _with_source(rows: DataFrame, sources: DataFrame) -> DataFrame:
    """Adds what is known of each row's source; null is a source too."""
    named = sources.withColumnRenamed("source", "name")
    return rows.join(named, rows["source"].eqNullSafe(named["name"])).drop("name")


def _sample_limits(sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """Per source: certain copies, and which ranks the extra sample takes.

    Documents up to rank `last_rank` are taken, and those at `fill_ranks`, which
    make up for the words then still missing.
    """
    ratio = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    shares = targets.withColumn("whole", F.floor(ratio)).select(
        "*",
        (ratio - F.col("whole")).alias("inclusion"),
        (F.col("target") - F.col("whole") * F.col("source_size")).alias("wanted"),
    )
    ranked = (
        _with_source(sizes, shares)
        .where("inclusion > 0")
        .select("turn", "size", "wanted", pareto_rank().alias("rank"), F.floor(F.col("draw") * RANK_CELLS).alias("cell"))
    )
    running = Window.partitionBy("turn").orderBy("cell")
    meeting = (
        ranked.groupBy("turn", "cell", "wanted")
        .agg(F.sum("size").alias("words"))
        .withColumn("before", F.sum("words").over(running) - F.col("words"))
        .where((F.col("before") <= F.col("wanted")) & (F.col("before") + F.col("words") > F.col("wanted")))
        .select("turn", "cell", "before")
    )
    # Rows of equal rank are repeats of one document and are taken together.
    upto = F.col("before") + F.sum("size").over(Window.partitionBy("turn").orderBy("rank"))
    fits = F.col("upto") <= F.col("wanted")
    taken = (
        ranked.join(meeting, ["turn", "cell"])
        .withColumn("upto", upto)
        .groupBy("turn")
        .agg(
            # When nothing of the cell fits, the sample stops just before it.
            F.coalesce(F.max(F.when(fits, F.col("rank"))), F.min("rank") * (1 - 1e-15)).alias("last_rank"),
            (F.first("wanted") - F.coalesce(F.max(F.when(fits, F.col("upto"))), F.first("before"))).alias("missing"),
        )
    )
    # What is still missing is made up of at most one document of each size class
    # (powers of two), the first by rank, from the largest class that fits down.
    offered = (
        ranked.join(taken, "turn")
        .where((F.col("rank") > F.col("last_rank")) & F.col("size").between(1, 2 * F.col("missing")))
        .groupBy("turn", "missing", F.floor(F.log2("size")).alias("class"))
        .agg(F.min(F.struct("rank", "size")).alias("doc"))
        .groupBy("turn", "missing")
        .agg(F.sort_array(F.collect_list(F.struct("doc.size", "doc.rank")), asc=False).alias("docs"))
    )
    none = F.struct(F.col("missing").alias("left"), F.array().cast("array<double>").alias("ranks"))
    add = lambda so_far, doc: F.when(
        doc["size"] <= so_far["left"],
        F.struct((so_far["left"] - doc["size"]).alias("left"), F.array_append(so_far["ranks"], doc["rank"]).alias("ranks")),
    ).otherwise(so_far)

    def finish(so_far: Column) -> Column:
        """One more document, if going beyond the target brings the mix closer."""
        gaps = F.transform("docs", lambda d: F.struct(F.abs(d["size"] - so_far["left"]).alias("gap"), d["rank"].alias("rank")))
        best = F.array_min(F.filter(gaps, lambda g: (g["gap"] < so_far["left"]) & ~F.array_contains(so_far["ranks"], g["rank"])))
        return F.when(best.isNull(), so_far["ranks"]).otherwise(F.array_append(so_far["ranks"], best["rank"]))

    fill = offered.select("turn", F.aggregate("docs", none, add, finish).alias("fill_ranks"))
    return (
        shares.join(taken.drop("missing"), "turn", "left")
        .join(fill, "turn", "left")
        .select("source", "source_size", "target", "whole", "inclusion", "last_rank", F.coalesce("fill_ranks", F.array().cast("array<double>")).alias("fill_ranks"))
    )


def _copies() -> Column:
    """How often a row is taken, by its draw and its source's limits."""
    rank = pareto_rank()
    # A source whose words never exceed the target has no last rank.
    sampled = F.col("last_rank").isNull() | (rank <= F.col("last_rank")) | F.array_contains("fill_ranks", rank)
    return F.col("whole") + F.when(F.col("inclusion") > 0, sampled.cast("long")).otherwise(0)


def _measured(docs: DataFrame, seed: int) -> DataFrame:
    return docs.select(
        "doc_id",
        "source",
        F.regexp_count(text_of(docs), F.lit(WORD)).cast("long").alias("size"),
        uniform_draw(F.lit(seed), docs["doc_id"], docs["text"]).alias("draw"),
    )


def _limits(sizes: DataFrame, weights: Sequence[int], max_copies: int) -> DataFrame:
    targets = stage(source_targets(sizes, weights, max_copies), "mix-targets")
    return stage(_sample_limits(sizes, targets), "mix-limits")


def plan_mix(
    docs: DataFrame, weights: Sequence[int] = SOURCE_WEIGHTS, max_copies: int = 3, seed: int = 7
) -> DataFrame:
    """One row per document: doc_id, size, source_size, target, copies.

    Size counts words (null text: 0). Equal rows share one draw, so all or none
    of them get the extra copy. Documents of a source without any words get no
    copies. Empty input gives no rows.
    """
    sizes = stage(_measured(docs, seed), "mix-sizes")
    planned = _with_source(sizes, _limits(sizes, weights, max_copies))
    return planned.select("doc_id", "size", "source_size", "target", _copies().alias("copies"))


def mix_sources(
    docs: DataFrame, weights: Sequence[int] = SOURCE_WEIGHTS, max_copies: int = 3, seed: int = 7
) -> DataFrame:
    """The mixed corpus: every document as many times as the mix takes it, with
    all columns of `docs` and no others."""
    sizes = stage(_measured(docs, seed), "mix-sizes")
    draw = uniform_draw(F.lit(seed), docs["doc_id"], docs["text"]).alias("draw")
    rows = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"), docs["source"], draw)
    copied = _with_source(rows, _limits(sizes, weights, max_copies)).withColumn("copies", _copies().cast("int"))
    return copied.where("copies > 0").select("row", F.explode(F.sequence(F.lit(1), "copies"))).select("row.*")


def mixed_documents(spark: SparkSession, table_dir: str) -> DataFrame:
    """How many words of each document a mix of all sources takes, with the
    weights 5, 2, 1 in turn and no document more than three times."""
    return plan_mix(read_table(spark, table_dir, "documents")).select(
        "doc_id", "size", "source_size", "target",
        (F.col("copies") * F.col("size")).alias("taken"), "copies",
    )
