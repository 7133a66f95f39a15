"""The operators of this package over a folder of stored tables."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eraflow.llm.importance import importance_ranks
from eraflow.llm.main_text import main_texts
from eraflow.llm.mixing import taken_words
from eraflow.llm.near_duplicates import near_duplicates
from eraflow.llm.one_bit_codes import nearest_by_cosine
from eraflow.llm.packing import harmonic_sequences, token_pieces
from eraflow.llm.repeats import without_repeats
from eraflow.llm.segment_search import largest_products
from eraflow.llm.sharding import shard_of, sharded
from eraflow.llm.token_counts import token_counts
from eraflow.llm.toxicity import held_out, toxicity_scores, train_on
from eraflow.llm.training_order import write_training_order
from eraflow.llm.vector_codes import compressed
from eraflow.session import stored, work_path

VOCABULARY = "byte_bpe_50k.json"


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def tokenizer_path() -> str:
    """The byte-level BPE file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 5 nearest embeddings by cosine of every fiftieth one."""
    embeddings = table(spark, tables_dir, "embeddings")
    return nearest_by_cosine(embeddings, embeddings.where(F.col("vec_id") % 50 == 0), k=5)


def strongest_embedding_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 10 embeddings with the largest integer inner product with every
    hundredth one."""
    embeddings = table(spark, tables_dir, "embeddings")
    return largest_products(embeddings, embeddings.where(F.col("vec_id") % 100 == 0), k=10)


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of each tokenized document lies in sequences of 1024
    tokens, with a checksum of its ids."""
    pieces = token_pieces(table(spark, tables_dir, "documents"), tokenizer_path(), capacity=1024, end_id=0)
    pieces = pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    columns = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]
    return harmonic_sequences(pieces, ["doc_id", "start"], capacity=1024).select(columns)


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of every document, and which exceed a context of 1024."""
    return token_counts(table(spark, tables_dir, "documents"), tokenizer_path(), limit=1024)


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near-duplicates each document belongs to, by two-word
    shingles, and the one of each group to keep."""
    return near_duplicates(table(spark, tables_dir, "documents"), words=2, percent=80)


def main_texts_of_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The article text of every web page."""
    return main_texts(table(spark, tables_dir, "pages"))


def mixed_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a mix of one and a half times the corpus
    takes, with sources weighing 5, 2 and 1 in turn."""
    return taken_words(table(spark, tables_dir, "documents"), share=1.5)


def toxic_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely each document is toxic, learnt from four fifths of the labels."""
    documents = table(spark, tables_dir, "documents")
    labels = table(spark, tables_dir, "labels").where(~held_out("doc_id"))
    scores = toxicity_scores(documents, train_on(documents, labels))
    return scores.select("doc_id", held_out("doc_id").alias("held_out"), "score", "predicted")


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document without strings of 100 bytes that also
    start earlier, as a checksum."""
    left = without_repeats(table(spark, tables_dir, "documents").select("doc_id", "text"), least=100)
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def documents_in_training_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents as token sequences in binary shards, and where each
    sequence lies. The shards go to the session's shared folder."""
    folder = work_path(spark, "training_order")
    return write_training_order(table(spark, tables_dir, "documents"), folder, tokenizer_path(), length=1024)


def compressed_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A code of 16 bytes for every embedding, its error and that of its label, and a
    checksum of the codebooks."""
    coded, books = compressed(table(spark, tables_dir, "embeddings"), keep=["label"])
    coded = stored(coded)
    by_label = coded.groupBy(F.col("label").alias("same")).agg(F.sum("error").alias("label_error"))
    digits = ",".join(map(str, books.ravel().tolist()))
    return coded.join(by_label, F.col("label").eqNullSafe(F.col("same"))).select(
        "vec_id",
        F.lower(F.hex("code")).alias("code"),
        "error",
        "label_error",
        F.lit(hashlib.sha256(digits.encode()).hexdigest()).alias("codebooks_sha256"),
    )


def documents_in_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shard of 16 that each document belongs to, its slot there, and the shard it
    would have if there were one more."""
    text = F.coalesce("text", F.lit(""))
    documents = table(spark, tables_dir, "documents").select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
    )
    return sharded(documents, weights=[1.0] * 16).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("key").alias("law"),
        "shard",
        "slot",
        shard_of(F.col("doc_id"), [1.0] * 17).alias("grown_shard"),
    )


def documents_like_benchmark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The tenth of the documents drawn for their likeness to the benchmark."""
    return importance_ranks(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"), percent=10)
