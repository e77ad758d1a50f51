"""Aligns the tokens of two tokenizers by the bytes that they cover.

Both token sequences of a text spell the same bytes. Wherever a token of each ends
at the same byte, the sequences can be cut: the tokens between two cuts form a
group, and the two tokens that end there are linked. How often two ids are linked in
the whole corpus tells which token of one vocabulary stands for which of the other.

A task works on Arrow tables of many texts at once: token lists are flattened with
the number of their text, running sums of the tokens' lengths give the byte where
each one ends, and a hash join on text and end finds the cuts. Links are first
counted in each table, and Spark adds these counts up.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripflow.llm.common import join_skewed, read_table, stage, text_of

#: How a byte-level tokenizer splits a text before it merges bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Texts aligned in one table, in characters; also the length of the pieces in which
#: a longer text is encoded.
TABLE_CHARS = 1_000_000


class ByteTokens:
    """A byte-level BPE vocabulary from the definition of a tokenizer.

    With `specials`, the strings of special tokens in a text become those tokens;
    without, they are plain text.
    """

    def __init__(self, definition: str, specials: bool = False):
        import tiktoken

        parts = json.loads(definition)
        split = parts["pre_tokenizer"]
        if parts["normalizer"] or split["type"] != "ByteLevel" or split["add_prefix_space"]:
            raise ValueError("the tokenizer must be a plain byte-level one")
        # Printable bytes stand for themselves, the others for characters from 256 on.
        printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
        others = [b for b in range(256) if b not in printable]
        byte = {chr(b): b for b in printable} | {chr(256 + n): b for n, b in enumerate(others)}
        special = {t["content"]: t["id"] for t in parts["added_tokens"]}
        ranks = {bytes(byte[c] for c in token): i for token, i in parts["model"]["vocab"].items() if token not in special}
        self.encoding = tiktoken.Encoding("bytes", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=special if specials else {})
        spelled = {i: token for token, i in ranks.items()}
        self.bytes = [spelled.get(i, b"") for i in range(max(spelled) + 1)]

    def encode(self, piece: str) -> np.ndarray:
        return self.encoding.encode_to_numpy(piece, allowed_special="all", disallowed_special=())


class PieceTokens:
    """A SentencePiece vocabulary, which puts a space before every text itself."""

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor

        self.model = SentencePieceProcessor(model_proto=model)
        name = self.model.id_to_piece
        if any("▁" in name(i).lstrip("▁") for i in range(self.model.get_piece_size())):
            raise ValueError("the second tokenizer must keep words apart")
        self.bytes = [
            bytes([int(name(i)[3:-1], 16)]) if self.model.is_byte(i) else name(i).replace("▁", " ").encode()
            for i in range(self.model.get_piece_size())
        ]

    def encode(self, piece: str) -> np.ndarray:
        return np.array(self.model.encode(piece[1:], num_threads=1), dtype=np.uint32)


@lru_cache(maxsize=2)
def _vocabularies(definition: str, model: bytes) -> tuple:
    both = ByteTokens(definition), PieceTokens(model)
    size = max(len(v.bytes) for v in both)
    # Every id as text, followed by each of the four things that can come after it.
    written = pa.array([f"{i}{after}" for i in range(size) for after in (",", "|", ";", "")])
    return *both, written


def cut_pieces(text: str, size: int = TABLE_CHARS) -> list[str]:
    """Pieces of at least `size` characters, cut before single spaces inside the text.

    Neither tokenizer has a token that reaches over such a place, so the pieces'
    tokens are those of the whole text.
    """
    cuts = [0]
    at = text.find(" ", size)
    while 0 < at < len(text) - 1:
        if text[at - 1].isspace() or text[at + 1].isspace():
            at = text.find(" ", at + 1)
        else:
            cuts.append(at)
            at = text.find(" ", at + size)
    return [text[a:b] for a, b in zip(cuts, [*cuts[1:], len(text)])]


def _token_lists(vocabulary, texts: list[list[str]]) -> pa.ListArray:
    encoded = [np.concatenate([vocabulary.encode(piece) for piece in pieces]) for pieces in texts]
    ends = np.cumsum([0, *map(len, encoded)], dtype=np.int32)
    return pa.ListArray.from_arrays(ends, np.concatenate(encoded).astype(np.int32))


def _spells(tokens: pa.ListArray, vocabulary, texts: pa.Array) -> pa.Array:
    spelled = pa.array(vocabulary.bytes, pa.binary()).take(tokens.values)
    return pc.equal(pc.binary_join(pa.ListArray.from_arrays(tokens.offsets, spelled), b""), texts)


def _ends(tokens: pa.ListArray, vocabulary, side: str) -> pa.Table:
    """One row per token: the text it is in, the byte where it ends, its id and place."""
    ids, text = pc.list_flatten(tokens), pc.list_parent_indices(tokens)
    width = pa.array([len(b) for b in vocabulary.bytes], pa.int64()).take(ids)
    total = pa.concat_arrays([pa.array([0]), pc.cumulative_sum(width)])
    # What was added up before a text's first token belongs to earlier texts.
    end = pc.subtract(total[1:], total.take(tokens.offsets[:-1]).take(text))
    return pa.table({"text": text, "end": end, side: ids, f"{side}_at": np.arange(len(ids))})


def _written(a: pa.ListArray, b: pa.ListArray, cuts: pa.Table, written: pa.Array) -> pa.Array:
    """The groups of each text as `a1,a2|b1;a3|b2,b3`."""
    text, last_a, last_b = (cuts[c].to_numpy() for c in ("text", "a_at", "b_at"))
    size_a, size_b = np.diff(last_a, prepend=-1), np.diff(last_b, prepend=-1)
    ids_a, ids_b = (pc.list_flatten(tokens).to_numpy() * 4 for tokens in (a, b))
    ids_a[last_a] += 1
    ids_b[last_b] += np.where(text != np.append(text[1:], -1), 3, 2)
    # A group's first side follows the second side of all groups before it.
    order = np.empty(len(ids_a) + len(ids_b), np.int64)
    order[np.arange(len(ids_a)) + np.repeat(last_b + 1 - size_b, size_a)] = ids_a
    order[np.arange(len(ids_b)) + np.repeat(last_a + 1, size_b)] = ids_b
    return pc.binary_join(pa.ListArray.from_arrays(pc.add(a.offsets, b.offsets), written.take(pa.array(order))), "")


def align_texts(texts: list[str], definition: str, model: bytes) -> pa.Table:
    """One row per text: n_a, n_b and n_groups, the groups, and each pair of linked
    ids with the number of its links. All are null for a text that a tokenizer
    does not spell exactly."""
    first, second, written = _vocabularies(definition, model)
    spaced = [" " + t if t else "" for t in texts]
    pieces = [cut_pieces(t) for t in spaced]
    a, b = _token_lists(first, pieces), _token_lists(second, pieces)
    given = pa.array([t.encode() for t in spaced], pa.binary())
    exact = pc.and_(_spells(a, first, given), _spells(b, second, given))
    a, b = a.filter(exact), b.filter(exact)
    cuts = _ends(a, first, "a").join(_ends(b, second, "b"), ["text", "end"], join_type="inner", use_threads=False).sort_by("a_at")
    pair = pc.bit_wise_or(pc.shift_left(cuts["a"].cast(pa.int64()), 32), cuts["b"].cast(pa.int64()))
    linked = pa.TableGroupBy(pa.table({"text": cuts["text"], "pair": pair}), ["text", "pair"], use_threads=False)
    linked = linked.aggregate([([], "count_all")]).sort_by([("text", "ascending"), ("pair", "ascending")]).combine_chunks()
    starts = pa.array(np.searchsorted(linked["text"].to_numpy(), np.arange(len(a) + 1)).astype(np.int32))
    lists = {c: pa.ListArray.from_arrays(starts, pa.concat_arrays(linked[c].chunks or [pa.array([], pa.int64())])) for c in ("pair", "count_all")}
    aligned = pa.table({
        "n_a": pc.list_value_length(a).cast(pa.int64()), "n_b": pc.list_value_length(b).cast(pa.int64()),
        "n_groups": np.bincount(cuts["text"].to_numpy(), minlength=len(a)), "groups": _written(a, b, cuts, written),
        "pairs": lists["pair"], "times": lists["count_all"],
    })
    row = np.cumsum(exact.to_numpy(zero_copy_only=False)) - 1
    return aligned.take(pc.if_else(exact, pa.array(row), None))


def _in_tables(texts: list[str]) -> Iterator[slice]:
    begin = size = 0
    for i, text in enumerate(texts):
        size += len(text)
        if size >= TABLE_CHARS or i == len(texts) - 1:
            yield slice(begin, i + 1)
            begin, size = i + 1, 0


def align_tokens(docs: DataFrame, tokenizer_file: str | None = None, model_file: str | None = None) -> DataFrame:
    """The groups and links of every text under two tokenizers.

    The files default to byte_bpe_50k.json and piece_bpe_32k.model in $TOKENIZER_DIR.
    Both tokenizers see the text with a space before it; strings of special tokens are
    plain text. Returns for each row of `docs` doc_id, `row` (a number of its own),
    n_a, n_b and n_groups, groups (`a1,a2|b1;a3|b2,b3`: the ids of each group), and
    the linked ids in `pairs` (first id * 2^32 + second) with their links in `times`.
    Null and empty texts, and those that a tokenizer does not spell exactly, have no
    tokens: their numbers are 0 and the rest is empty.
    """
    folder = os.environ.get("TOKENIZER_DIR", "")
    definition = Path(tokenizer_file or os.path.join(folder, "byte_bpe_50k.json")).read_text("utf-8")
    model = Path(model_file or os.path.join(folder, "piece_bpe_32k.model")).read_bytes()

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch["text"].to_pylist()
            keys = pa.Table.from_batches([batch]).drop_columns("text")
            for part in _in_tables(texts):
                found = align_texts(texts[part], definition, model)
                own = keys.slice(part.start, part.stop - part.start)
                yield from pa.table(dict(zip([*own.column_names, *found.column_names], [*own.columns, *found.columns]))).combine_chunks().to_batches()

    id_type = docs.schema["doc_id"].dataType.simpleString()
    rows = docs.select("doc_id", F.monotonically_increasing_id().alias("row"), text_of(docs).alias("text"))
    schema = f"doc_id {id_type}, row long, n_a long, n_b long, n_groups long, groups string, pairs array<long>, times array<long>"
    found = rows.mapInArrow(align, schema)
    numbers = {c: F.coalesce(c, F.lit(0)) for c in ("n_a", "n_b", "n_groups")}
    none = F.array().cast("array<long>")
    return found.withColumns(numbers | {"groups": F.coalesce("groups", F.lit("")), "pairs": F.coalesce("pairs", none), "times": F.coalesce("times", none)})


def count_links(aligned: DataFrame) -> DataFrame:
    """Each pair of linked ids: its links in all texts, the number of texts that have
    it, and whether no other pair with the same second id has more links."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            links = pa.table({"pair": pc.list_flatten(batch["pairs"]), "links": pc.list_flatten(batch["times"])})
            total = pa.TableGroupBy(links, "pair", use_threads=False).aggregate([("links", "sum"), ("links", "count")])
            yield from total.select(["pair", "links_sum", "links_count"]).rename_columns(["pair", "links", "texts"]).combine_chunks().to_batches()

    parts = aligned.select("pairs", "times").mapInArrow(counted, "pair long, links long, texts long")
    counts = parts.groupBy("pair").agg(F.sum("links").alias("links"), F.sum("texts").alias("texts"))
    same_second = Window.partitionBy(F.col("pair").bitwiseAND(F.lit((1 << 32) - 1)))
    return counts.withColumn("is_best", F.col("links") == F.max("links").over(same_second))


def aligned_documents(spark: SparkSession, table_dir: str) -> DataFrame:
    """How well the tokens of two vocabularies stand for each other in every document."""
    docs = read_table(spark, table_dir, "documents")
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256)).alias("groups_sha256")
    aligned = stage(align_tokens(docs).select("row", "doc_id", "n_a", "n_b", "n_groups", digest, "pairs", "times"), "aligned-tokens")
    counts = stage(count_links(aligned), "link-counts")
    links = aligned.select("row", F.inline(F.arrays_zip("pairs", "times"))).withColumnRenamed("pairs", "pair")
    scores = join_skewed(links, counts, ["pair"], "texts").groupBy("row").agg(
        F.sum("times").alias("n_links"), F.sum(F.when(F.col("is_best"), F.col("times"))).alias("n_best"), F.sum(F.col("times") * F.col("links")).alias("count_sum")
    )
    number = lambda c: F.coalesce(c, F.lit(0)).alias(c)
    return aligned.join(scores, "row", "left").select(
        "doc_id", "n_a", "n_b", "n_groups", number("n_links"), number("n_best"), number("count_sum"), "groups_sha256"
    )
