"""Removes passages that a document with a smaller id already has.

A byte goes when it lies in a string of `LENGTH` bytes that also starts in a
document with a smaller doc_id. To find such strings, suffixes of all texts are
sorted, and equal ones stand next to each other:

1. Every string of `LENGTH` bytes holds a token of eight bytes, the one with the
   smallest hash, that leads it to a bucket. Neighbouring strings mostly share
   their token and travel together, as one stretch of text.
2. Splitters taken from a sample divide the tokens into ranges. Strings of one
   token never lie on both sides of a border, so equal strings always meet. Tokens
   that would fill more than a range go to buckets by the text around them.
3. A bucket sorts its suffixes by multikey quicksort: by their first eight bytes,
   then those that are still equal by the next eight, up to `LENGTH`.

Stretches that repeat within one batch of documents are settled there, and only
those of the document with the smallest id are sent. So a text that any number of
documents have doesn't fill a bucket.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.llm.common import free_name, read_table, text_of

LENGTH = 50
TOKEN = 8
#: Text that one task looks at together, before and after the shuffle.
BATCH_BYTES = 8 << 20
BUCKET_BYTES = 6 << 20
WINDOW_BYTES = 1 << 20
SAMPLE_ROWS = 300
MAX_RANGES = 4096

_ODD = np.uint64(0x9E3779B97F4A7C15)
_LAST = np.iinfo(np.int64).max


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def _words(flat: np.ndarray) -> np.ndarray:
    """At each place the next eight bytes as a number that sorts like them."""
    word = np.concatenate([flat, np.zeros(8, np.uint8)]).astype(np.uint64)
    for step in (1, 2, 4):
        word = (word[:-step] << np.uint64(8 * step)) | word[step:]
    return word[: len(flat)]


def _leaders(flat: np.ndarray, ends: np.ndarray, first: int, last: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text number, start in `flat`, token) of the strings that start from `first`
    up to `last`."""
    least = _mix(_words(flat[first : last + LENGTH - 1]))
    span, width = LENGTH - TOKEN + 1, 1
    while width < span:  # the smallest hash of the next `width` places
        step = min(width, span - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    at = np.arange(first, last)
    of = np.searchsorted(ends, at, side="right")
    inside = at + LENGTH <= ends[of]
    return of[inside], at[inside], least[at[inside] - first]


def _stretches(flat: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(text number, start in `flat`, number of strings, token) of the stretches
    of neighbouring strings that share a token."""
    ends, found = np.cumsum(sizes), []
    # The text is looked at in windows, as hashing takes many times its memory.
    for first in range(0, len(flat), WINDOW_BYTES):
        of, at, token = _leaders(flat, ends, first, min(first + WINDOW_BYTES, len(flat)))
        new = np.flatnonzero(np.concatenate([[True], (token[1:] != token[:-1]) | (of[1:] != of[:-1])])[: len(of)])
        found.append((of[new], at[new], np.diff(np.append(new, len(of))), token[new]))
    if not found:
        none = np.empty(0, np.int64)
        return none, none, none, np.empty(0, np.uint64)
    of, at, count, token = (np.concatenate(x) for x in zip(*found))
    # A stretch that goes on in the next window is one.
    new = np.flatnonzero(np.concatenate([[True], (token[1:] != token[:-1]) | (of[1:] != of[:-1])])[: len(of)])
    return of[new], at[new], np.add.reduceat(count, new) if len(new) else count, token[new]


def _digests(flat: np.ndarray, start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """A hash of each stretch, from one running sum over the bytes of a window.
    The stretches are in order."""
    digest = np.empty(len(start), np.uint64)
    power = np.cumprod(np.full(WINDOW_BYTES + int(length.max(initial=0)) + 1, _ODD, np.uint64))
    for first in range(0, len(flat), WINDOW_BYTES):
        some = slice(*np.searchsorted(start, [first, first + WINDOW_BYTES]))
        if some.start == some.stop:
            continue
        begin, end = start[some] - first, (start + length)[some] - first
        data = flat[first : first + end.max()].astype(np.uint64)
        running = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_mix(data + _ODD) * power[: len(data)])])
        # Multiplying up to the same place makes sums from different places alike.
        digest[some] = (running[end] - running[begin]) * power[WINDOW_BYTES - begin]
    return _mix(digest) ^ length.astype(np.uint64)


def equal_suffixes(word: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which of the suffixes at `at` equal another one in their first `LENGTH`
    bytes: (index into `at`, number of the group), by group. `word` has the next
    eight bytes at each place."""
    index, group = np.arange(len(at)), np.zeros(len(at), np.int64)
    for depth in [*range(0, LENGTH - 8, 8), LENGTH - 8]:
        key = word[at[index] + depth]
        if depth:
            # Groups whose next bytes are all the same are in order.
            parted = np.zeros(int(group.max(initial=0)) + 1, bool)
            parted[group[1:][(key[1:] != key[:-1]) & (group[1:] == group[:-1])]] = True
            some = np.flatnonzero(parted[group])
            order = some[np.lexsort((key[some], group[some]))]
            index[some], key[some] = index[order], key[order]
        else:
            index = np.argsort(key)
            key = key[index]
        new = np.concatenate([[True], (key[1:] != key[:-1]) | (group[1:] != group[:-1])])[: len(key)]
        group = np.cumsum(new)
        alike = np.bincount(group, minlength=1)[group] > 1
        index, group = index[alike], group[alike]
    return index, group


def _runs(row: np.ndarray, begin: np.ndarray, end: np.ndarray) -> pd.DataFrame:
    """Overlapping and touching spans of a row put together."""
    order = np.lexsort((begin, row))
    row, begin, end = row[order], begin[order], end[order]
    if not len(row):
        return pd.DataFrame({"row": row, "begin": begin, "end": end})
    first = np.concatenate([[True], row[1:] != row[:-1]])
    # Spans of one row are shifted apart from the next row's for one running maximum.
    shift = np.cumsum(first) * (int(end.max()) + 1)
    reach = np.maximum.accumulate(end + shift)
    new = np.flatnonzero(np.concatenate([[True], (begin + shift)[1:] > reach[:-1]]) | first)
    last = np.append(new[1:], len(row)) - 1
    return pd.DataFrame({"row": row[new], "begin": begin[new], "end": (reach - shift)[last]})


def _pack(values: np.ndarray) -> bytes:
    """The compressed numbers, their first bytes side by side, then their second ones and so on."""
    data = np.ascontiguousarray(values).view(np.uint8).reshape(-1, values.itemsize)
    return zstandard.ZstdCompressor(level=3).compress(data.T.tobytes())


def _unpack(blobs: pd.Series, dtype, rows: int = 1) -> np.ndarray:
    """The arrays of all blobs side by side; each blob has `rows` rows."""
    read, width = zstandard.ZstdDecompressor().decompress, np.dtype(dtype).itemsize
    parts = [np.frombuffer(np.frombuffer(read(b), np.uint8).reshape(width, -1).T.tobytes(), dtype).reshape(rows, -1) for b in blobs if b]
    return np.concatenate(parts or [np.empty((rows, 0), dtype)], axis=1)


def _cut(text: bytes, start: np.ndarray, length: np.ndarray) -> bytes:
    """Stretches of the text side by side."""
    return b"".join([text[a:b] for a, b in zip(start.tolist(), (start + length).tolist())])


def _batches(frames: Iterator[pd.DataFrame]) -> Iterator[tuple[np.ndarray, np.ndarray, list[bytes]]]:
    """Row keys, ids and texts of about BATCH_BYTES at a time."""
    rows, ids, texts, size = [], [], [], 0
    for frame in frames:
        for row, doc, text in zip(frame["row"], frame["doc"], frame["text"]):
            data = text.encode("utf-8", "replace")
            rows.append(row), ids.append(doc), texts.append(data)
            size += len(data)
            if size >= BATCH_BYTES:
                yield np.array(rows, np.int64), np.array(ids, np.int64), texts
                rows, ids, texts, size = [], [], [], 0
    if rows:
        yield np.array(rows, np.int64), np.array(ids, np.int64), texts


def _send(splitters: np.ndarray, parts: int, frequent: np.ndarray):
    buckets = np.uint64((len(splitters) + 1) * parts)

    def send(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows, ids, texts in _batches(frames):
            joined = b"".join(texts)
            flat = np.frombuffer(joined, np.uint8)
            sizes = np.array([len(t) for t in texts])
            begins = np.cumsum(sizes) - sizes
            of, start, count, token = _stretches(flat, sizes)
            if not len(of):
                continue
            length = count + LENGTH - 1
            # Of equal stretches those in the document with the smallest id go on, every
            # one of them, as a document of another batch can have the passage before.
            digest = _digests(flat, start, length)
            order = np.lexsort((ids[of], digest))
            first = np.concatenate([[True], digest[order][1:] != digest[order][:-1]])
            source = ids[of][order[first]][np.cumsum(first) - 1]
            later = order[ids[of][order] > source]
            found = _runs(rows[of[later]], (start - begins[of])[later], (start - begins[of] + length)[later])
            # In the order of the text, so that ids and places compress well.
            sent = np.sort(order[ids[of][order] == source])
            bucket = np.searchsorted(splitters, token[sent], side="right") * parts + (_mix(token[sent]) % np.uint64(parts)).astype(np.int64)
            often = np.isin(token[sent], frequent)
            if often.any():
                # Their pieces spread the stretches of a frequent token over all buckets.
                some = sent[often]
                text = np.frombuffer(_cut(joined, start[some], length[some]), np.uint8)
                piece, key = _pieces(_words(text), np.cumsum(length[some]) - length[some], length[some])
                spread = np.unique(np.stack([some[piece], (key % buckets).astype(np.int64)]), axis=1)
                sent, bucket = np.concatenate([sent[~often], spread[0]]), np.concatenate([bucket[~often], spread[1]])
            by_bucket = np.argsort(bucket, kind="stable")
            sent, bucket = sent[by_bucket], bucket[by_bucket]
            result = []
            for part in np.split(np.arange(len(sent)), np.flatnonzero(np.diff(bucket)) + 1):
                some = sent[part]
                text = _cut(joined, start[some], length[some])
                facts = np.stack([rows[of[some]], ids[of[some]], start[some] - begins[of[some]], length[some]])
                result.append((bucket[part[0]], zstandard.ZstdCompressor(level=6).compress(text), _pack(facts), b""))
            if len(found):
                # Any bucket will do, so each batch takes another one.
                any_bucket = int(_mix(rows[:1].astype(np.uint64))[0] % buckets)
                result.append((any_bucket, b"", b"", _pack(found.to_numpy(np.int64).T)))
            yield pd.DataFrame(result, columns=["bucket", "text", "facts", "found"])

    return send


def _pieces(word: np.ndarray, begin: np.ndarray, length: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(stretch, hash) of the longer pieces that end or begin with a token.

    `begin` and `length` are those of stretches side by side. A string that two of
    them have in common holds the token with half of what is left of `LENGTH` before
    or behind it, so one of these pieces is in both.
    """
    half = (LENGTH - TOKEN) // 2
    if not len(begin):
        return np.empty(0, np.int64), np.empty(0, np.uint64)
    hashed = _mix(word)
    # The last places of a stretch have words that go on into the next one.
    hashed[((begin + length)[:, None] - np.arange(1, TOKEN)).ravel()] = np.iinfo(np.uint64).max
    # A token can occur more than once, anywhere in the stretch, and each place counts.
    at = np.flatnonzero(hashed == np.repeat(np.minimum.reduceat(hashed, begin), length))
    of = np.searchsorted(begin, at, side="right") - 1
    before = at - half >= begin[of]
    behind = at + TOKEN + half <= (begin + length)[of]
    place = np.concatenate([at[before] - half, at[behind]])
    key = np.repeat(np.array([0, 1], np.uint64), [before.sum(), behind.sum()])
    for step in [*range(0, half, 8), half]:
        key = _mix(key + _ODD) ^ word[place + step]
    return np.concatenate([of[before], of[behind]]), _mix(key)


def _may_repeat(word: np.ndarray, begin: np.ndarray, length: np.ndarray, doc: np.ndarray) -> np.ndarray:
    """Which stretches can have a string in common with another document's."""
    found = [(np.empty(0, np.int64), np.empty(0, np.uint64))]
    # The text is looked at in windows of whole stretches, as hashing takes many times its memory.
    cuts = np.unique(np.append(np.searchsorted(begin, np.arange(0, len(word), WINDOW_BYTES)), len(begin)))
    for first, last in zip(cuts[:-1], cuts[1:]):
        start, end = begin[first], begin[last - 1] + length[last - 1]
        piece, key = _pieces(word[start:end], begin[first:last] - start, length[first:last])
        found.append((piece + first, key))
    piece, key = (np.concatenate(x) for x in zip(*found))
    _, same = np.unique(key, return_inverse=True)
    low, high = np.full(len(piece), _LAST), np.full(len(piece), -_LAST)
    np.minimum.at(low, same, doc[piece])
    np.maximum.at(high, same, doc[piece])
    shared = np.zeros(len(begin), bool)
    shared[piece[low[same] < high[same]]] = True
    return shared


def _compare(group: pd.DataFrame) -> pd.DataFrame:
    """The spans to remove, from all stretches of a bucket."""
    settled = _unpack(group["found"], np.int64, 3).T
    flat = _unpack(group["text"], np.uint8)[0]
    row, doc, start, length = _unpack(group["facts"], np.int64, 4)
    begin = np.cumsum(length) - length
    word = _words(flat)
    shared = _may_repeat(word, begin, length, doc)
    row, doc, start, length, begin = (x[shared] for x in (row, doc, start, length, begin))
    strings = length - LENGTH + 1
    of = np.repeat(np.arange(len(row)), strings)
    inside = np.arange(len(of)) - np.repeat(np.cumsum(strings) - strings, strings)
    index, equal = equal_suffixes(word, begin[of] + inside)
    smallest = np.full(int(equal.max(initial=0)) + 1, _LAST)
    np.minimum.at(smallest, equal, doc[of[index]])
    index = index[doc[of[index]] > smallest[equal]]
    first = start[of[index]] + inside[index]
    found = _runs(row[of[index]], first, first + LENGTH)
    return pd.concat([found, pd.DataFrame(settled, columns=["row", "begin", "end"])]).astype("int64")


def _order(docs: DataFrame) -> Column:
    """The doc_id, or for rows without one a number behind all others."""
    return F.coalesce(docs["doc_id"].cast("long"), F.lit(_LAST))


def row_key(docs: DataFrame) -> Column:
    """A number that tells the documents apart.

    It travels with every stretch. Ids in order compress to almost nothing, so a
    hash of doc_id and text is taken only when rows share an id.
    """
    rows, ids = docs.agg(F.count("*"), F.count_distinct(_order(docs))).first()
    return _order(docs) if rows == ids else F.xxhash64(docs["doc_id"], docs["text"])


def repeated_spans(docs: DataFrame, key: Column) -> DataFrame:
    """Bytes that an earlier document has: row (the document's `key`), begin, end."""
    rows = docs.select(key.alias("row"), _order(docs).alias("doc"), text_of(docs).alias("text")).where(F.octet_length("text") >= LENGTH)
    total = rows.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    # A stretch is about three times as long as the number of its strings.
    buckets = math.ceil(3 * total / BUCKET_BYTES) or 1
    ids = rows.select("row").distinct().orderBy(F.xxhash64("row"), "row").limit(SAMPLE_ROWS)
    sample = rows.where(F.length("text") <= 20_000).join(F.broadcast(ids), "row").select("text").collect()
    texts = [r["text"].encode("utf-8", "replace") for r in sample]
    tokens = np.sort(_stretches(np.frombuffer(b"".join(texts), np.uint8), np.array([len(t) for t in texts], np.int64))[3]) if texts else np.empty(0, np.uint64)
    ranges = min(buckets, MAX_RANGES)
    borders = tokens[np.linspace(0, len(tokens), ranges + 1)[1:-1].astype(int)] if len(tokens) else tokens
    splitters, times = np.unique(borders, return_counts=True)
    return (
        rows.mapInPandas(_send(splitters, math.ceil(buckets / ranges), splitters[times > 1]), "bucket long, text binary, facts binary, found binary")
        .groupBy("bucket")
        .applyInPandas(_compare, "row long, begin long, end long")
    )


def remove_repeats(docs: DataFrame) -> DataFrame:
    """One row per row of `docs`: doc_id, kept (binary), removed (spans).

    `removed` lists (begin, end) in bytes of the UTF-8 text, apart from each
    other and in order. Null texts are empty. Rows with the same doc_id don't
    remove each other's passages, and rows without one come after all others.
    """
    row, key = free_name(docs, "row"), row_key(docs)
    spans = repeated_spans(docs, key).groupBy("row").agg(F.sort_array(F.collect_list(F.struct("begin", "end"))).alias("spans"))
    whole = docs.select("doc_id", text_of(docs).cast("binary").alias("data"), key.alias(row))
    apart = F.aggregate(
        "spans",
        F.array().cast("array<struct<begin:bigint,end:bigint>>"),
        lambda done, s: F.when(
            (F.size(done) > 0) & (F.get(done, F.size(done) - 1)["end"] >= s["begin"]),
            F.array_append(
                F.slice(done, 1, F.size(done) - 1),
                F.struct(F.get(done, F.size(done) - 1)["begin"].alias("begin"), F.greatest(F.get(done, F.size(done) - 1)["end"], s["end"]).alias("end")),
            ),
        ).otherwise(F.array_append(done, s)),
    )
    joined = whole.join(spans, whole[row] == spans["row"], "left").select("doc_id", "data", F.coalesce(apart, F.array()).alias("removed"))
    last = F.get("removed", F.size("removed") - 1)["end"]
    pieces = F.transform("removed", lambda s, i: F.substring(F.col("data"), (F.coalesce(F.get("removed", i - 1)["end"], F.lit(0)) + 1).cast("int"), (s["begin"] - F.coalesce(F.get("removed", i - 1)["end"], F.lit(0))).cast("int")))
    rest = F.substring(F.col("data"), (F.coalesce(last, F.lit(0)) + 1).cast("int"), F.octet_length("data"))
    return joined.select("doc_id", F.octet_length("data").cast("long").alias("n_bytes"), F.aggregate(pieces, F.lit(b""), lambda a, p: F.concat(a, p), lambda a: F.concat(a, rest)).alias("kept"), "removed")


def documents_without_repeats(spark: SparkSession, table_dir: str) -> DataFrame:
    """How much of each document an earlier one already has, and a digest of
    what is left."""
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["begin"])
    return remove_repeats(read_table(spark, table_dir, "documents")).select(
        "doc_id", "n_bytes", removed.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256")
    )
