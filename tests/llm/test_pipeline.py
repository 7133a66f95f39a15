"""The whole pipeline over small folders of texts invented for the test."""

import random

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.conftest import ODD_TEXTS

INSULT = "you are a stupid worthless idiot"


@pytest.fixture(scope="module")
def invented():
    """Clean texts, insults in one of every four, and copies with one word changed."""
    rng = random.Random(3)
    words = ["".join(rng.choices("abcdefghijklmnop", k=6)) for _ in range(300)]
    texts = [" ".join(rng.choices(words, k=60)) for _ in range(60)]
    toxic = [i % 4 == 0 for i in range(60)]
    texts = [f"{t} {INSULT} {t[:50]}" if bad else t for t, bad in zip(texts, toxic, strict=True)]
    near = [texts[i].rsplit(" ", 1)[0] + " other" for i in (1, 2, 3)]
    return texts + near + ODD_TEXTS, toxic


@pytest.fixture
def stored_folder(spark, documents, scratch):
    def store(texts, toxic):
        docs = documents(texts).selectExpr("*", "cast(length(text) as long) as n_chars", "'en' as lang")
        docs.drop("length").write.parquet(f"{scratch}/documents.parquet")
        labels = [(i, 1, int(bad)) for i, bad in enumerate(toxic)]
        spark.createDataFrame(labels, "doc_id long, quality long, toxic long").write.parquet(f"{scratch}/labels.parquet")
        return scratch

    return store


def test_sequences_hold_the_ids_of_clean_distinct_texts(spark, stored_folder, invented, tokenizer):
    texts, toxic = invented
    rows = corpus_pipeline.run(spark, stored_folder(texts, toxic)).collect()
    kept = {r.doc_id for r in rows}
    assert not kept & {i for i, bad in enumerate(toxic) if bad}
    assert not kept & {60, 61, 62} and len(kept & set(range(60))) > 35

    sequences = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        held = sequences.setdefault(r.sequence_id, [])
        assert r.offset == len(held) and len(r.ids) == 4 * r.length
        held += np.frombuffer(r.ids, "<u4").tolist()
    assert max(map(len, sequences.values())) <= 1024

    decode = Tokenizer.from_file(tokenizer).decode
    whole = {r.doc_id: decode(np.frombuffer(r.ids, "<u4")[:-1].tolist()) for r in rows if r.length == r.doc_tokens}
    assert whole.keys() & set(range(60))
    # the mix may take only some runs of words from a text
    assert all(run in texts[i] for i, text in whole.items() if i < 60 for run in text.split("\n"))


def test_no_documents_give_no_sequences(spark, stored_folder):
    assert corpus_pipeline.run(spark, stored_folder([], [])).count() == 0
