"""Vector index, chat formatting, revisits and the pipeline on small rows."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np
from pyspark.sql import functions as F

from tripflow.llm import chat_format, permutation_index, revisits


def test_neighbours_match_brute_force(spark):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(1500, 16))
    vectors[700:760] = vectors[3]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(2000, None), (2001, [0.0] * 16), (2002, [float("nan")] * 16), (2003, [None] + [1.0] * 15), (2020, [1.0] * 3)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    found = permutation_index.nearest_vectors(table, F.col("vec_id") % 20 == 0).collect()
    got: dict[int, list] = {}
    for r in sorted(found, key=lambda r: (r["query_id"], r["rank"])):
        got.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
    assert sorted(got) == list(range(0, 1500, 20))
    hits = 0
    for q, near in got.items():
        score = vectors @ vectors[q]
        best = [i for i in np.lexsort((np.arange(1500), -score.round(9))) if i != q][:20]
        hits += len({i for i, _ in near} & set(best))
        assert len(near) == 20 and np.allclose([s for _, s in near], score[[i for i, _ in near]])
        assert near == sorted(near, key=lambda x: (-x[1], x[0]))
    assert hits / len(got) / 20 >= 0.9
    few = permutation_index.nearest_vectors(table.where("vec_id < 5"), F.col("vec_id") == 0)
    assert few.count() == 4
    assert permutation_index.nearest_vectors(table.limit(0), F.col("vec_id") == 0).isEmpty()


def test_chat_texts_come_back(spark):
    # Made-up turns, full of the template's own control strings.
    rng = random.Random(1)
    parts = ["<s>", "</s>", "<\\s>", "<\\\\/s>", "[ROLE]", "[/ROLE]", "[\\ROLE]", "<", "[", "\\", "hi\n", "é🙂", "[INST]", "]", ">"]
    rows = [(c, t, rng.choice(["user", "assistant", "<s>", None]), rng.choice([None, "".join(rng.choices(parts, k=6))])) for c in range(60) for t in range(4)]
    rows += [rows[0], (None, None, None, None)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    out = chat_format.format_conversations(turns).select(
        "conv_id", chat_format.parse(F.col("formatted")).alias("turns"), chat_format.loss_text(F.col("formatted"), F.col("loss_spans")).alias("loss")
    )
    key = lambda r: (r[1] is None, r[1] or 0, r[2] or "", r[3] or "")
    for r in out.collect():
        mine = [(x[2] or "", x[3] or "") for x in sorted((x for x in rows if x[0] == r["conv_id"]), key=key)]
        assert [tuple(t) for t in r["turns"]] == mine
        assert r["loss"] == "".join(t for role, t in mine if role == "assistant")
    assert chat_format.format_conversations(turns.limit(0)).isEmpty()


def test_revisits_match_a_plain_search(spark):
    rng = random.Random(2)
    start = dt.datetime(2024, 1, 1)
    rows = []
    for i in range(3000):
        # One page has most of the records, so that it fills several ranges.
        page = 0 if rng.random() < 0.6 else rng.randint(1, 40)
        kind = "response" if rng.random() < 0.05 else "revisit"
        url = rng.choice([f"http://www.a.org/{page}/", f"https://a.org/{page}#x", f"https://A.org:443/{page}?utm_source=f"])
        headers = {"ETag": f'"{rng.randint(1, 2)}"', "Date": str(i), "Content-Length": str(i)}
        rows.append((i, kind, url, start + dt.timedelta(seconds=rng.randint(0, 900)), headers, page))
    schema = "record_id long, kind string, url string, time timestamp, headers map<string, string>, page int"
    records = spark.createDataFrame([*rows, (9000, "revisit", None, None, None, None)], schema)
    found = {r["record_id"]: r for r in revisits.resolve_revisits(records).collect()}
    assert found.pop(9000)["status"] == "missing"
    assert len(found) == sum(r[1] == "revisit" for r in rows)
    for i, r in found.items():
        own = rows[i]
        earlier = [x for x in rows if x[1] == "response" and x[5] == own[5] and (x[3], x[0]) < (own[3], i)]
        last = max(earlier, key=lambda x: (x[3], x[0]), default=None)
        status = "missing" if last is None else "resolved" if last[4]["ETag"] == own[4]["ETag"] else "changed"
        assert (r["status"], r["response_id"]) == (status, last[0] if status == "resolved" else None)
        if status == "resolved":
            assert r["headers"] == {"etag": own[4]["ETag"], "date": str(i), "content-length": str(last[0])}


def test_pipeline_keeps_clean_documents(spark, data_root):
    import corpus_pipeline

    folder = str(data_root / "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, apply in corpus_pipeline.STAGES[:-1]:
        out = apply(spark, docs, folder)
        assert out.columns == docs.columns and out.count() > 0.7 * docs.count(), name
        docs = out
    tokens = corpus_pipeline.run(spark, folder)
    assert tokens.where("n_tokens > 0").count() > 0
