"""The draw by likeness to a target, against a plain calculation of each step."""

import hashlib
import math
import re
from collections import Counter
from zlib import crc32

import pytest
from pyspark.sql import functions as F

from eraflow.llm import importance
from eraflow.llm.importance import importance_ranks, radix_sorted, resampled
from tests.llm.conftest import ODD_TEXTS

TARGET = ["What force keeps the planets in orbit around the sun?", None, "Gravity keeps planets in ORBIT"]


def plain_ranks(texts, target, percent, least, buckets, length, seed):
    def words(text):
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        return re.findall(r"[0-9a-z\u0080-\U0010ffff]+", text)

    def features(text):
        found = words(text)
        return [crc32(" ".join(found[i : i + n]).encode()) % buckets for n in range(1, length + 1) for i in range(len(found) - n + 1)]

    s, t = (Counter(f for text in corpus for f in features(text)) for corpus in (texts, target))
    size, aim = s.total() + buckets, t.total() + buckets
    out = {}
    for i, text in enumerate(texts):
        own = features(text)
        total = sum(math.floor(1000 * math.log((t[f] + 1) * size / ((s[f] + 1) * aim))) for f in own)
        weight = total // len(own) if own else 0
        h = int(hashlib.sha256(f"{seed}:{i}".encode()).hexdigest()[:8], 16)
        out[i] = [len(own), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), None]
    fit = sorted((i for i in out if len(words(texts[i])) >= least), key=lambda i: (-out[i][2], i))
    for rank, i in enumerate(fit[: len(fit) * percent // 100], 1):
        out[i][3] = rank
    return out


@pytest.mark.parametrize("length", [1, 3])
def test_ranks_equal_a_plain_calculation(documents, monkeypatch, length):
    monkeypatch.setattr(importance, "PIECE_BYTES", 50)
    texts = [*ODD_TEXTS, *(f"planets and moons {i} in orbit " * (i % 9) for i in range(200))]
    docs = documents(texts)
    target = documents(TARGET)
    got = importance_ranks(docs, target, percent=30, least_words=10, buckets=500, length=length, seed=7)
    assert got.columns == ["doc_id", "n_features", "weight", "score", "rank"]
    assert {r.doc_id: list(r)[1:] for r in got.collect()} == plain_ranks(texts, TARGET, 30, 10, 500, length, 7)
    drawn = resampled(docs, got).orderBy("rank").collect()
    assert [r["rank"] for r in drawn] == list(range(1, len(drawn) + 1)) and len(drawn) > 10
    assert all(r.text == texts[r.doc_id] and r.score == "other" for r in drawn)


def test_documents_like_the_target_are_drawn_more_often(documents):
    texts = ["the planets keep in orbit " * 5, "an invoice for office chairs " * 5] * 300
    ranks = importance_ranks(documents(texts), documents(["planets in orbit " * 500]), percent=20).where("rank is not null")
    assert ranks.where("doc_id % 2 = 0").count() > 0.9 * ranks.count()


def test_rows_without_id_and_empty_tables(spark, documents):
    docs = documents(["word " * 30] * 10).withColumn("doc_id", F.when(F.col("doc_id") > 4, F.col("doc_id")))
    got = importance_ranks(docs, docs, percent=100).collect()
    assert sorted(r["rank"] for r in got if r.doc_id is not None) == [1, 2, 3, 4, 5]
    assert [(r.score, r["rank"]) for r in got if r.doc_id is None] == [(None, None)] * 5
    empty = docs.where("false")
    assert importance_ranks(empty, docs, percent=10).count() == 0
    assert importance_ranks(docs, empty, percent=10).count() == 10


def test_radix_sort_takes_any_whole_numbers(spark, monkeypatch):
    monkeypatch.setattr(importance, "BLOCK_BITS", 4)
    ends = [-(2**63), 2**63 - 1, -1, 0, 1, 2**40, -(2**40)]
    rows = [(a, b) for a in [*ends, 5, 5] for b in ends]
    df = spark.createDataFrame(rows, "a long, b long").repartition(5)
    got = radix_sorted(df, [F.col("a"), F.col("b")]).orderBy("place").collect()
    assert [(r.a, r.b) for r in got] == sorted(rows) and [r.place for r in got] == list(range(len(rows)))
