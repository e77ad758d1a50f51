"""Aligned tokens against both tokenizers' own output, one token at a time."""

from __future__ import annotations

import os
import random
from collections import Counter

import pytest

from tripflow.llm import token_alignment as ta


@pytest.fixture(scope="module")
def tokenizers():
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    first = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    first.encode_special_tokens = True
    return first, SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")


def plainly_aligned(text, first, second):
    """Groups of (first ids, second ids), by walking along both token sequences."""
    if not text or "▁" in text:
        return []
    given = " " + text
    ids = first.encode(given, add_special_tokens=False).ids
    byte = {c: b for b, c in enumerate(_byte_characters())}
    a = [(i, bytes(byte[c] for c in first.id_to_token(i))) for i in ids]
    name = second.id_to_piece
    b = [(i, bytes([int(name(i)[3:5], 16)]) if second.is_byte(i) else name(i).replace("▁", " ").encode()) for i in second.encode(text)]
    assert b"".join(t for _, t in a) == b"".join(t for _, t in b) == given.encode()
    groups, left, right, at_a, at_b = [], [], [], 0, 0
    while a or b:
        if at_a <= at_b and a:
            i, t = a.pop(0)
            left.append(i)
            at_a += len(t)
        else:
            i, t = b.pop(0)
            right.append(i)
            at_b += len(t)
        if at_a == at_b:
            groups.append((left, right))
            left, right = [], []
    return groups


def _byte_characters():
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = iter(range(256, 512))
    return [chr(b) if b in shown else chr(next(hidden)) for b in range(256)]


def test_alignment_matches_a_plain_walk(spark, tokenizers):
    # Made-up texts with control strings, rare characters and odd white space.
    rng = random.Random(4)
    parts = ["the ", "straße ", "it's", "  ", "\n\n", "\t", "<|endoftext|>", "<s>", "</s>", "<0x0A>", "🙂", "ﬁ", "漢字", "1234", "...", " ", "unbelievable", "\x1c", "\xa0"]
    texts = ["".join(rng.choices(parts, k=rng.randint(1, 30))) for _ in range(150)] + ["", None, "a▁b", " ", "x", "the the the"] * 2
    docs = spark.createDataFrame([(i // 2, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, row int").repartition(4)
    found = ta.align_tokens(docs).join(docs.select("doc_id", "text"), "doc_id").collect()
    expected = {t: plainly_aligned(t, *tokenizers) for t in texts}
    shown = lambda groups: ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in groups)
    written = {shown(g) for g in expected.values()}
    assert {r["groups"] for r in found} == written
    for text, groups in expected.items():
        row = next(r for r in found if r["groups"] == shown(groups))
        assert (row["n_a"], row["n_b"], row["n_groups"]) == (sum(len(a) for a, _ in groups), sum(len(b) for _, b in groups), len(groups))
        assert dict(zip(row["pairs"], row["times"])) == Counter((a[-1] << 32) + b[-1] for a, b in groups)
    total = Counter((a[-1] << 32) + b[-1] for t in texts for a, b in expected[t])
    best = Counter()
    for pair, count in total.items():
        best[pair % 2**32] = max(best[pair % 2**32], count)
    counts = {r["pair"]: (r["links"], r["is_best"]) for r in ta.count_links(ta.align_tokens(docs)).collect()}
    assert counts == {p: (n, n == best[p % 2**32]) for p, n in total.items()}


def test_pieces_of_long_texts_change_nothing(tokenizers):
    rng = random.Random(5)
    text = " " + "".join(rng.choices(["word", " ", "  ", "a b", "\n", "'s", "x y z", "."], k=3000)) + " "
    pieces = ta.cut_pieces(text, 50)
    assert len(pieces) > 50 and "".join(pieces) == text and ta.cut_pieces("", 5) == [""]
    first, second = tokenizers
    assert [i for p in pieces for i in first.encode(p, add_special_tokens=False).ids] == first.encode(text, add_special_tokens=False).ids
    assert [i for p in pieces for i in second.encode(p[1:])] == second.encode(text[1:])


def test_no_documents(spark, tmp_path):
    docs = spark.createDataFrame([(1, None)], "doc_id long, text string")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    assert [tuple(r) for r in ta.aligned_documents(spark, str(tmp_path)).collect()] == [(1, 0, 0, 0, 0, 0, 0, "")]
    assert ta.align_tokens(docs.limit(0)).isEmpty()
