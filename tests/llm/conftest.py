import os

import pytest
from pyspark.sql import functions as F

ODD_TEXTS = [
    None,
    "",
    " \t\n",
    "one",
    "two words",
    "Two  Words\n",
    "naïve café — 漢字 🙂 " * 3,
    "x" * 3000,
    "a long text that goes on and on " * 4000,
    "the same words in the same order every single time, more than once " * 3,
    "the same words in the same order every single time, more than once " * 3,
]


@pytest.fixture(scope="session")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture
def documents(spark):
    """Makes documents of texts invented for the tests, with columns whose names
    operators might use themselves."""

    def make(texts, sources=None):
        sources = sources or [None if i % 5 == 4 else f"s{i % 3}" for i in range(len(texts))]
        rows = [(i, t, s) for i, (t, s) in enumerate(zip(texts, sources, strict=True))]
        docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
        clashing = ("id", "size", "n_tokens", "score", "length", "start", "kept", "ids", "words", "row", "spans", "component_id")
        return docs.withColumns({name: F.lit("other") for name in clashing})

    return make
