"""The text operators against plain Python, on small made-up texts."""

from __future__ import annotations

import hashlib
import itertools
import random
import re
import tracemalloc
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tripflow.llm import bpe, compression_quality, line_templates, near_duplicates, repeated_passages, source_mix
from tripflow.llm import weighted_fingerprints as fingerprints

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, keep string, row string"


def _words(rng: random.Random, count: int) -> str:
    return " ".join("".join(rng.choices("abcdefgh", k=rng.randint(2, 7))) for _ in range(count))


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    """Made-up texts: prose, near and exact copies, shared passages, odd ones."""
    rng = random.Random(3)
    found: dict[int, str | None] = {i: _words(rng, 60) for i in range(30)}
    for i in range(30, 50):
        words = found[i % 4].split()
        words[rng.randrange(60)] = "changed"
        found[i] = " ".join(words)
    passage = _words(rng, 20)
    for i in range(5, 12):
        found[i] = f"{found[i]}\n{passage} {_words(rng, 5)}"
    return found | {60: found[0], 61: found[0], 62: None, 63: "", 64: " ", 65: "é漢🙂 " * 30, 66: "x" * 5000, 67: found[66 - 60] + "x" * 400}


@pytest.fixture(scope="module")
def docs(spark, texts):
    """The texts as documents, with nulls, a repeated row and columns whose
    names the operators use themselves."""
    rows = [(i, t, None, None if i % 7 == 0 else f"s{i % 3}", None, "k", "r") for i, t in texts.items()]
    return spark.createDataFrame([*rows, rows[3], (None, "without id", None, None, None, None, None)], SCHEMA).repartition(5)


def test_near_duplicate_classes_match_brute_force(docs, texts):
    sets = {}
    for i, t in texts.items():
        w = (t or "").split()
        sets[i] = {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    name = {i: i for i in texts}

    def top(i):
        return i if name[i] == i else top(name[i])

    for a, b in itertools.combinations(sorted(texts), 2):
        both = len(sets[a] & sets[b])
        if (texts[a] or "") == (texts[b] or "") or both and both / len(sets[a] | sets[b]) >= 0.8:
            low, high = sorted((top(a), top(b)))
            name[high] = low
    found = near_duplicates.near_duplicate_classes(docs).collect()
    assert len(found) == docs.count()
    assert {r["doc_id"]: r["class_id"] for r in found} == {**{i: top(i) for i in texts}, None: None}
    kept = near_duplicates.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert Counter(r["doc_id"] for r in kept.collect()) == Counter([*{top(i) for i in texts}, None])


def test_signatures_agree_as_often_as_texts_are_alike():
    rng = random.Random(1)
    words = _words(rng, 400).split()
    one, other = " ".join(words), " ".join(words[:300] + _words(rng, 100).split())
    signs = near_duplicates.signatures([one, other, one, ""], 2000)
    assert (signs[0] == signs[2]).all() and not signs[3].any()
    # 296 of the 496 shingles in either text are in both.
    assert np.mean(signs[0] == signs[1]) == pytest.approx(296 / 496, abs=0.05)


def test_large_groups_are_connected(spark):
    rng = random.Random(5)
    base = _words(rng, 200).split()
    rows = []
    for i in range(120):
        words = list(base)
        words[rng.randrange(200)] = f"w{i}"
        rows.append((i, " ".join(words)))
    classes = near_duplicates.near_duplicate_classes(spark.createDataFrame(rows, "doc_id long, text string"))
    assert classes.select("class_id").distinct().count() == 1


def test_pairs_among_pages_of_one_template_are_found(spark):
    rng = random.Random(12)
    template = _words(rng, 160)
    rows = []
    for i in range(0, 160, 2):
        # Pages share 0.78 of their shingles with any other, and 0.83 within a pair.
        both = _words(rng, 6)
        rows += [(i + k, f"{template} {both} {_words(rng, 16)}") for k in (0, 1)]
    found = near_duplicates.near_duplicate_classes(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r["doc_id"]: r["class_id"] for r in found} == {i: i - i % 2 for i, _ in rows}


def test_documents_that_share_rare_shingles_but_differ_are_not_paired(spark):
    rng = random.Random(13)
    base = [rng.getrandbits(63) for _ in range(300)]
    # Any two share 0.68 of their shingles, apart from the last one and the first.
    sets = [rng.sample(base, 270) + [rng.getrandbits(63) for _ in range(30)] for _ in range(60)]
    sets.append(sets[0][:-10] + [rng.getrandbits(63) for _ in range(10)])
    groups = spark.createDataFrame([(0, i, i) for i in range(61)], "band long, doc long, part long")
    held = spark.createDataFrame(list(enumerate(sets)), "doc_id long, shingles array<long>")
    found = near_duplicates._sharing_rare_shingles(groups, held).collect()
    assert [tuple(r) for r in found] == [(0, 60, 0, 60)]


def _without_repeats(texts: dict[int, str | None]) -> dict[int, tuple[bytes, list[tuple[int, int]]]]:
    """What is left of each text and the spans that go, by comparing all strings."""
    seen: set[bytes] = set()
    expected = {}
    for i in sorted(texts):
        data = (texts[i] or "").encode()
        gone = bytearray(len(data))
        strings = [data[k : k + 50] for k in range(len(data) - 49)]
        for k, s in enumerate(strings):
            if s in seen:
                gone[k : k + 50] = b"\1" * 50
        seen.update(strings)
        expected[i] = (bytes(b for b, g in zip(data, gone) if not g), [m.span() for m in re.finditer(b"\1+", gone)])
    return expected


def _spans_by_batch(texts: dict[int, str], parts: int = 1, frequent: tuple[int, ...] = ()) -> dict[int, list[tuple[int, int]]]:
    """The spans that go when the texts are sent in batches and compared by bucket."""
    frame = pd.DataFrame({"row": list(texts), "doc": list(texts), "text": list(texts.values())})
    sent = pd.concat(repeated_passages._send(np.empty(0, np.uint64), parts, np.array(frequent, np.uint64))(iter([frame])))
    spans = pd.concat(repeated_passages._compare(group) for _, group in sent.groupby("bucket"))
    whole = repeated_passages._runs(*(spans[c].to_numpy() for c in ("row", "begin", "end")))
    found: dict[int, list[tuple[int, int]]] = {i: [] for i in texts}
    for row, begin, end in whole.itertuples(index=False):
        found[row].append((begin, end))
    return found


def test_copies_inside_a_document_go_when_another_batch_has_the_passage(monkeypatch):
    monkeypatch.setattr(repeated_passages, "BATCH_BYTES", 1)
    rng = random.Random(8)
    line = _words(rng, 40)
    texts = {1: f"{_words(rng, 20)}\n{line}\n{_words(rng, 20)}", 2: "\n".join([line, _words(rng, 9)] * 4), 3: _words(rng, 50)}
    assert _spans_by_batch(texts) == {i: spans for i, (_, spans) in _without_repeats(texts).items()}


def test_passages_of_few_different_words_match_brute_force(monkeypatch):
    monkeypatch.setattr(repeated_passages, "BATCH_BYTES", 1)
    rng = random.Random(9)
    for _ in range(150):
        # Strings of eight bytes recur within a few places.
        words = [_words(rng, 1) for _ in range(4)]
        texts = {i: " ".join(rng.choices(words, k=rng.randint(10, 40))) for i in range(12)}
        assert _spans_by_batch(texts) == {i: spans for i, (_, spans) in _without_repeats(texts).items()}


def test_frequent_tokens_and_settled_spans_spread_over_buckets(monkeypatch):
    monkeypatch.setattr(repeated_passages, "BATCH_BYTES", 2000)
    rng = random.Random(10)
    passage = _words(rng, 14)
    texts = {i: f"{_words(rng, 30)} {passage[i % 9 :]} {_words(rng, 30)}" for i in range(60)}
    texts |= {i: texts[i - 1] for i in range(1, 60, 3)}
    data = [t.encode() for t in texts.values()]
    tokens = repeated_passages._stretches(np.frombuffer(b"".join(data), np.uint8), np.array([len(d) for d in data]))[3]
    frequent = tuple(int(t) for t, n in Counter(tokens.tolist()).items() if n > 5)
    expected = {i: spans for i, (_, spans) in _without_repeats(texts).items()}
    assert frequent and _spans_by_batch(texts, 16, frequent) == expected
    frame = pd.DataFrame({"row": list(texts), "doc": list(texts), "text": list(texts.values())})
    sent = pd.concat(repeated_passages._send(np.empty(0, np.uint64), 16, np.array(frequent, np.uint64))(iter([frame])))
    assert sent.loc[sent["found"].str.len() > 0, "bucket"].nunique() > 1


def test_repeated_passages_match_brute_force(docs, texts):
    expected = _without_repeats(texts)
    found = [r for r in repeated_passages.remove_repeats(docs).collect() if r["doc_id"] is not None]
    assert len(found) == len(texts) + 1
    for r in found:
        assert (bytes(r["kept"]), [tuple(s) for s in r["removed"]]) == expected[r["doc_id"]]


def test_encoding_in_pieces_equals_one_pass(docs, texts):
    codec = bpe.Codec(bpe.read_definition())
    found = bpe.encode_documents(docs, piece_chars=64).collect()
    assert len(found) == docs.count()
    for r in found:
        if r["doc_id"] is not None:
            text = texts[r["doc_id"]] or ""
            assert bytes(r["token_ids"]) == codec.encode([text])[0].tobytes() and r["decoded"] == text


def test_tokens_and_texts_are_those_of_the_tokenizers_library(texts):
    library = Tokenizer.from_str(bpe.read_definition())
    codec, rng = bpe.Codec(bpe.read_definition()), random.Random(8)
    # Made-up texts: special tokens, whole and broken, between letters, signs and white space.
    parts = ["<|endoftext|>", "<|endof", "text|>", " ", "  ", "\n", "'s", "é", "日本", "🙂", "\u00a0", "7", "word", "\0"]
    hostile = ["".join(rng.choices(parts, k=rng.randrange(40))) for _ in range(300)]
    for text in [t or "" for t in texts.values()] + hostile:
        (ids,) = codec.encode([text])
        assert ids.tolist() == library.encode(text, add_special_tokens=False).ids
        assert codec.decode([ids]) == [library.decode(ids.tolist(), skip_special_tokens=False)]


def test_joined_pieces_of_hostile_texts():
    codec, rng = bpe.Codec(bpe.read_definition()), random.Random(2)
    parts = ["the ", " ", "\n", "\t", "'s", "'", "a", "ab", "é", "漢", "🙂", "12", "<|endoftext|>", "!!", "　", "'re"]
    for _ in range(400):
        text = "".join(rng.choices(rng.sample(parts, rng.randint(1, 8)), k=rng.choice([5, 30, 200])))
        pieces = bpe.cut_text(text, rng.choice([3, 8, 20]), list(codec.special), 13)
        joined = codec.join_all([(p.encode(), i) for p, i in zip(pieces, codec.encode(pieces))])
        assert "".join(pieces) == text and np.array_equal(joined, codec.encode([text])[0])


def test_mix_meets_targets(spark):
    rng = random.Random(4)
    rows = [(i, _words(rng, rng.randint(1, 60)), ("a", "b", "c", None)[min(3, i % 9)]) for i in range(900)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    plan = source_mix.plan_mix(docs).join(docs.select("doc_id", "source"), "doc_id").collect()
    size, target, taken = Counter(), {}, Counter()
    for r in plan:
        assert r["size"] == len((dict((a, b) for a, b, _ in rows)[r["doc_id"]]).split()) and 0 <= r["copies"] <= 3
        size[r["source"]] += r["size"]
        taken[r["source"]] += r["copies"] * r["size"]
        target[r["source"]] = r["target"]
    # Weights 5, 2, 1, 5; a source whose share exceeds three times its size stops there.
    left, weight, want = sum(size.values()), {"a": 5, "b": 2, "c": 1, None: 5}, {}
    while full := [s for s in weight if s not in want and left * weight[s] / sum(w for k, w in weight.items() if k not in want) > 3 * size[s]]:
        for s in full:
            want[s] = 3 * size[s]
        left = sum(size.values()) - sum(want.values())
    rest = sum(w for k, w in weight.items() if k not in want)
    want |= {s: left * weight[s] / rest for s in weight if s not in want}
    assert target == pytest.approx(want)
    assert all(abs(taken[s] - want[s]) <= 0.01 * want[s] for s in want)
    mixed = source_mix.mix_sources(docs)
    assert mixed.columns == docs.columns and mixed.count() == sum(r["copies"] for r in plan)


def test_recurring_templates_go_and_copies_stay(spark):
    rng = random.Random(6)
    rows = []
    for i in range(40):
        lines = [_words(rng, 12) for _ in range(5)]
        lines.insert(i % 5, f"Page {i} of the printed edition by {_words(rng, 1)} press")
        rows.append((i, "\n".join(lines)))
    copy = "\n".join(_words(rng, 12) for _ in range(5))
    rows += [(100 + i, copy) for i in range(30)] + [(200, None), (201, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r["doc_id"]: r for r in line_templates.drop_recurring_lines(docs, dropped="gone").collect()}
    assert len(found) == len(rows)
    for i, text in rows:
        assert found[i]["gone"] == ([i % 5] if i < 40 else [])
        assert found[i]["text"] == (text if i >= 40 else "\n".join(x for x in text.split("\n") if "printed" not in x))


def test_short_lines_that_recur_go(spark):
    rng = random.Random(13)
    rows = []
    for i in range(30):
        lines = [_words(rng, 12), "", "All rights reserved.", _words(rng, 2), f"Page {i}", *[_words(rng, 12) for _ in range(8)]]
        rows.append((i, "\n".join(lines)))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = line_templates.drop_recurring_lines(docs, dropped="gone").collect()
    assert len(found) == 30 and all(r["gone"] == [2] for r in found)


def test_quality_on_held_out_texts(spark):
    rng = random.Random(7)
    good = lambda: " ".join(rng.choices("the of and to in is that it was for on are with as".split(), k=40))
    bad = lambda: "".join(rng.choices("#$%&*!|~", k=160))
    rows = [(i, good() if i % 2 else bad(), i % 2) for i in range(400)]
    labelled = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    model = compression_quality.fit_quality_model(labelled.where("doc_id < 300"))
    scored = compression_quality.score_quality(labelled.where("doc_id >= 300"), model).collect()
    assert all((r["score"] >= 0.7) == (r["quality"] == 1) for r in scored)
    odd = spark.createDataFrame([(1, None, "x"), (2, "", "y")], "doc_id long, text string, Score string")
    assert all(0 <= r["score"] <= 1 for r in compression_quality.score_quality(odd, model).collect())


def test_fingerprints_estimate_weighted_likeness(spark):
    one, other = Counter(), Counter()
    for i in range(60):
        one[f"w{i}"], other[f"w{i}"] = 1 + i % 4, 1 + (i * 7) % 5
    text = lambda c: " ".join(w for w, n in c.items() for _ in range(n))
    rows = [(1, text(one)), (2, text(other)), (3, text(one)), (4, None), (5, "")]
    signed = fingerprints.fingerprint(spark.createDataFrame(rows, "doc_id long, text string"), ["doc_id"], samples=2000)
    sign = {r["doc_id"]: r["signature"] for r in signed.collect()}
    true = sum((one & other).values()) / sum((one | other).values())
    assert sign[1] == sign[3] and sign[4] == sign[5]
    assert np.mean([a == b for a, b in zip(sign[1], sign[2])]) == pytest.approx(true, abs=0.05)


def test_fingerprints_tell_likenesses_apart(spark):
    rows = []
    for i in range(80):
        shared = [f"s{i}-{k}" for k in range(40)]
        rows += [(i, half, " ".join(shared + [f"{half}{i}-{k}" for k in range(20)])) for half in "ab"]
    texts = spark.createDataFrame(rows, "pair long, half string, text string")
    signed = fingerprints.fingerprint(texts, ["pair", "half"])
    one, other = (signed.where(F.col("half") == h).select("pair", F.col("signature").alias(h)) for h in "ab")
    found = [r[0] for r in one.join(other, "pair").select(fingerprints.likeness(F.col("a"), F.col("b"))).collect()]
    # 40 of the 80 words in either text are in both.
    assert len(found) == 80 and np.sqrt(np.mean((np.array(found) - 0.5) ** 2)) < 0.08


def test_empty_tables(docs):
    none = docs.limit(0)
    assert near_duplicates.near_duplicate_classes(none).isEmpty()
    assert repeated_passages.remove_repeats(none).isEmpty()
    assert bpe.encode_documents(none).isEmpty()
    assert source_mix.plan_mix(none).isEmpty() and source_mix.mix_sources(none).isEmpty()
    assert line_templates.drop_recurring_lines(none).isEmpty()
    assert fingerprints.fingerprint(none, ["doc_id"]).isEmpty()


def test_all_operators_keep_odd_documents(docs):
    assert sorted(map(str, line_templates.drop_recurring_lines(docs).collect())) == sorted(map(str, docs.collect()))
    assert source_mix.mix_sources(docs).columns == docs.columns
    digest = bpe.token_digests(bpe.encode_documents(docs.where("doc_id = 62"))).first()
    assert digest["n_tokens"] == 0 and digest["ids_sha256"] == hashlib.sha256(b"").hexdigest()


def test_passages_of_documents_with_ids_of_their_own(spark, texts):
    some = {i: t for i, t in texts.items() if i not in (62, 63)} | {-4: None, 2**40: texts[5]}
    rows = spark.createDataFrame([*some.items(), (None, texts[6])], "doc_id long, text string").repartition(3)
    expected = _without_repeats(some | {2**63 - 1: texts[6]})
    found = {r["doc_id"]: (bytes(r["kept"]), [tuple(s) for s in r["removed"]]) for r in repeated_passages.remove_repeats(rows).collect()}
    assert found == {**{i: expected[i] for i in some}, None: expected[2**63 - 1]}
    # Their ids name them, and rows that share an id are told apart by their text.
    key = repeated_passages.row_key(rows)
    assert {r[0] for r in rows.where("doc_id is not null").select(key).collect()} == set(some)
    twice = spark.createDataFrame([(1, "one"), (1, "other")], "doc_id long, text string")
    assert twice.select(repeated_passages.row_key(twice)).distinct().count() == 2


def test_places_of_stretches_take_little_of_what_is_sent():
    rng = random.Random(14)
    ids = np.arange(400)
    frame = pd.DataFrame({"row": ids, "doc": ids, "text": [_words(rng, 400) for _ in ids]})
    sent = pd.concat(repeated_passages._send(np.empty(0, np.uint64), 20, np.empty(0, np.uint64))(iter([frame])))
    assert sent["facts"].str.len().sum() < 0.115 * sent["text"].str.len().sum()


def test_search_for_shared_stretches_takes_little_memory():
    rng = np.random.default_rng(5)
    text = rng.integers(97, 123, 6_000_000, np.uint8)
    text[3_000_000:3_007_000] = text[:7_000]
    begin = np.arange(0, len(text), 100)
    length, doc = np.full(len(begin), 100), np.arange(len(begin))
    word = repeated_passages._words(text)
    tracemalloc.start()
    shared = repeated_passages._may_repeat(word, begin, length, doc)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert np.flatnonzero(shared).tolist() == [*range(70), *range(30_000, 30_070)]
    assert peak < 8 * len(text)
