"""Token counts of documents without making their token ids.

A byte-level BPE splits a text into pre-tokens and never merges across them.
Each distinct pre-token group is encoded once in a task; a document's count is
the sum of its groups' piece counts, weighted by how often each occurs in it.
The lookup happens beside the text, so nothing is shuffled.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eraflow.llm.tokens import TokenEncoder, encoder

# In the byte-level split pattern, a space before printable ASCII or a Latin
# letter starts a new pre-token, whatever stands before it.
GROUP_START = re.compile(r" (?=[!-~À-ɏ])")
OTHER_SPACE = re.compile(r" (?![!-~À-ɏ])")
KEPT_GROUPS = 400_000


class PieceCounts(dict):
    """Pre-token group -> its number of pieces, counted on first use. The first
    ``KEPT_GROUPS`` are kept, among them the frequent ones; later ones are
    counted each time, which bounds memory."""

    def __init__(self, encoder: TokenEncoder):
        super().__init__()
        self.encoder = encoder

    def __missing__(self, group: str) -> int:
        n = len(self.encoder.bpe.encode_ordinary(" " + group))
        if len(self) < KEPT_GROUPS:
            self[group] = n
        return n

    def of(self, text: str) -> int:
        """The number of tokens of a whole text."""
        if not self.encoder.is_plain(text):
            return len(self.encoder.ids(text))
        groups = text.split(" ") if OTHER_SPACE.search(text) is None else GROUP_START.split(text)
        first = len(self.encoder.bpe.encode_ordinary(groups[0]))
        return first + sum(map(self.__getitem__, groups[1:]))


def token_counts(
    docs: DataFrame, tokenizer_path: str, limit: int = 1024, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row for each row of ``docs``: its id, ``n_bytes`` (UTF-8),
    ``n_tokens`` and whether they are more than ``limit`` (``over_limit``).

    A null text counts as empty: 0 bytes, 0 tokens. Repeated rows and ids stay
    as they are; other columns are not read.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = PieceCounts(encoder(tokenizer_path))
        for batch in batches:
            n_tokens = [pieces.of(t) for t in batch.column("text").to_pylist()]
            n_bytes = pa.compute.binary_length(batch.column("text")).cast(pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), n_bytes, pa.array(n_tokens, pa.int64())], names=["id", "n_bytes", "n_tokens"]
            )

    id_type = texts.schema["id"].dataType.simpleString()
    counted = texts.mapInArrow(count, f"id {id_type}, n_bytes long, n_tokens long")
    return counted.select(
        F.col("id").alias(id_col), "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit")
    )
