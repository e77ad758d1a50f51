"""Byte-pair encoding and decoding of whole texts, with long ones in parallel.

A long text is cut into pieces that are encoded apart, in different tasks. Then
neighbours are joined, pairs first and pairs of pairs next, up to the whole: at
each join a window of tokens from both sides is encoded again and grows until
its first tokens are those of the left side and its last tokens those of the
right. From there on both sides are what one pass over the whole text gives.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.llm.common import read_table, text_of
from tripflow.llm.token_alignment import ByteTokens

PIECE_CHARS = 32_768
#: Texts encoded in one call, in characters; bounds the memory of a task.
BATCH_CHARS = 2_000_000
#: Tokens on each side of a join that must come out unchanged.
AGREE = 3


class Codec:
    """A plain byte-level tokenizer that can also join encoded neighbours."""

    def __init__(self, definition: str):
        added = json.loads(definition)["added_tokens"]
        if any(t["single_word"] or t["lstrip"] or t["rstrip"] for t in added):
            raise ValueError("special tokens must stand for their string alone")
        self.special = {t["content"]: t["id"] for t in added}
        self.tokens = ByteTokens(definition, specials=True)
        spelled = dict(enumerate(self.tokens.bytes)) | {i: s.encode() for s, i in self.special.items()}
        self.width = np.array([len(spelled.get(i, b"")) for i in range(max(spelled) + 1)])

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        return [self.tokens.encode(text).astype("<u4", copy=False) for text in texts]

    def decode(self, ids: list[np.ndarray]) -> list[str]:
        return [self.tokens.encoding.decode(i.tolist()) for i in ids]

    def join(self, left: tuple[bytes, np.ndarray], right: tuple[bytes, np.ndarray], reach: int = 8) -> tuple[bytes, np.ndarray]:
        """The tokens of both texts together, as one pass would give them."""
        (text_l, ids_l), (text_r, ids_r) = left, right
        text = text_l + text_r
        ends_l = np.concatenate([[0], np.cumsum(self.width[ids_l])])
        ends_r = np.concatenate([[0], np.cumsum(self.width[ids_r])])
        while True:
            i, j = max(0, len(ids_l) - reach), min(len(ids_r), reach)
            while i > 0 and _inside_character(text_l, ends_l[i]):
                i -= 1
            while j < len(ids_r) and _inside_character(text_r, ends_r[j]):
                j += 1
            window = text[ends_l[i] : len(text_l) + ends_r[j]]
            (ids,) = self.encode([window.decode("utf-8")])
            starts = i == 0 or np.array_equal(ids[:AGREE], ids_l[i : i + AGREE])
            ends = j == len(ids_r) or np.array_equal(ids[-AGREE:], ids_r[max(0, j - AGREE) : j])
            if starts and ends:
                return text, np.concatenate([ids_l[:i], ids, ids_r[j:]])
            reach *= 2

    def join_all(self, pieces: list[tuple[bytes, np.ndarray]]) -> np.ndarray:
        while len(pieces) > 1:
            pairs = [self.join(a, b) for a, b in zip(pieces[::2], pieces[1::2])]
            pieces = pairs + pieces[len(pairs) * 2 :]
        return pieces[0][1]


def _inside_character(text: bytes, at: int) -> bool:
    return at < len(text) and text[at] & 0xC0 == 0x80


@lru_cache(maxsize=4)
def _codec(definition: str) -> Codec:
    return Codec(definition)


def _in_batches(texts: list[str]) -> Iterator[slice]:
    begin = size = 0
    for i, text in enumerate(texts):
        size += len(text)
        if size >= BATCH_CHARS or i == len(texts) - 1:
            yield slice(begin, i + 1)
            begin, size = i + 1, 0


def read_definition(tokenizer_file: str | None = None) -> str:
    """The tokenizer's JSON; by default byte_bpe_50k.json in $TOKENIZER_DIR."""
    return Path(tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")).read_text("utf-8")


def encode_documents(
    docs: DataFrame, tokenizer_file: str | None = None, piece_chars: int = PIECE_CHARS
) -> DataFrame:
    """Token ids of every text, and the text decoded from them.

    Returns one row per row of `docs`: doc_id, token_ids (binary, little-endian
    unsigned 32-bit integers) and decoded. A null text counts as empty and has
    no tokens. Strings of special tokens in a text become those tokens.
    """
    definition = read_definition(tokenizer_file)
    longest_special = max([len(s) for s in _codec(definition).special], default=1)
    rows = docs.select("doc_id", text_of(docs).alias("text"))
    short = rows.where(F.length("text") <= piece_chars)

    def encode_short(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        codec = _codec(definition)
        for batch in batches:
            texts = batch["text"].tolist()
            for part in _in_batches(texts):
                ids = codec.encode(texts[part])
                yield pd.DataFrame(
                    {"doc_id": batch["doc_id"].iloc[part], "token_ids": [i.tobytes() for i in ids], "decoded": codec.decode(ids)}
                )

    def encode_pieces(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        codec = _codec(definition)
        for batch in batches:
            texts = batch.pop("piece").tolist()
            for part in _in_batches(texts):
                ids = codec.encode(texts[part])
                yield batch.iloc[part].assign(
                    piece=[t.encode() for t in texts[part]], token_ids=[i.tobytes() for i in ids]
                )

    def join_pieces(group: pd.DataFrame) -> pd.DataFrame:
        codec = _codec(definition)
        ordered = group.sort_values("at")
        ids = codec.join_all([(t, np.frombuffer(i, "<u4")) for t, i in zip(ordered["piece"], ordered["token_ids"])])
        return pd.DataFrame(
            {"doc_id": ordered["doc_id"].iloc[:1], "token_ids": [ids.tobytes()], "decoded": codec.decode([ids]), "copies": ordered["copies"].iloc[:1]}
        )

    # Equal rows are joined once; `copies` restores them.
    long_texts = (
        rows.where(F.length("text") > piece_chars)
        .groupBy("doc_id", "text")
        .agg(F.count("*").alias("copies"))
        .withColumn("text_hash", F.sha2("text", 256))
    )
    specials = sorted(_codec(definition).special)

    @F.pandas_udf("array<string>")
    def cut(texts: pd.Series) -> pd.Series:
        return texts.map(lambda text: cut_text(text, piece_chars, specials, longest_special))

    id_type = docs.schema["doc_id"].dataType.simpleString()
    joined = (
        long_texts.select("doc_id", "text_hash", "copies", F.posexplode(cut("text")).alias("at", "piece"))
        .repartition("doc_id", "text_hash", "at")
        .mapInPandas(encode_pieces, f"doc_id {id_type}, text_hash string, copies long, at int, piece binary, token_ids binary")
        .groupBy("doc_id", "text_hash")
        .applyInPandas(join_pieces, f"doc_id {id_type}, token_ids binary, decoded string, copies long")
        .select("doc_id", "token_ids", "decoded", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))).alias("copy"))
        .drop("copy")
    )
    return short.mapInPandas(encode_short, f"doc_id {id_type}, token_ids binary, decoded string").unionByName(joined)


def cut_text(text: str, piece_chars: int, specials: list[str], longest: int) -> list[str]:
    """Pieces of about equal length, a power of two in number, none of which
    ends inside a special token's string."""
    count = 1
    while len(text) > count * piece_chars:
        count *= 2
    cuts = [0]
    for k in range(1, count):
        at = max(len(text) * k // count, cuts[-1])
        for special in specials:
            begin = text.find(special, max(0, at - longest + 1), at + longest - 1)
            if 0 <= begin < at < begin + len(special):
                at = begin + len(special)
        cuts.append(at)
    return [p for p in (text[a:b] for a, b in zip(cuts, [*cuts[1:], len(text)])) if p]


def encoded_documents(spark: SparkSession, table_dir: str) -> DataFrame:
    """Number and digest of every document's tokens, and digest of the text
    decoded from them."""
    return token_digests(encode_documents(read_table(spark, table_dir, "documents")))


def token_digests(encoded: DataFrame, *kept: str) -> DataFrame:
    return encoded.select(
        "doc_id",
        *kept,
        (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )
