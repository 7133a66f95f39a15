"""Sharding: a gapless place for every row, and few moves when shards change."""

import glob

import pytest
from pyspark.sql import functions as F

from eraflow.llm.sharding import shard_of, sharded, write_shards
from tests.llm.conftest import ODD_TEXTS


def test_every_row_has_its_own_slot(documents):
    docs = documents(ODD_TEXTS * 30).withColumn("Slot", F.lit("own"))
    got = sharded(docs, [1.0] * 4).collect()
    assert sorted(r.doc_id for r in got) == list(range(len(ODD_TEXTS) * 30))
    assert {r.kept for r in got} == {"other"} and "Slot" not in got[0].asDict()
    for shard in range(4):
        slots = sorted(r.slot for r in got if r.shard == shard)
        assert slots and slots == list(range(len(slots)))


def test_slots_do_not_depend_on_how_the_input_is_split(documents):
    docs = documents(["text"] * 200)
    places = [{(r.doc_id, r.shard, r.slot) for r in sharded(docs.repartition(n), [1.0] * 3).collect()} for n in (1, 7)]
    assert places[0] == places[1]


def test_weights_and_changes_of_shards(spark):
    keys = spark.range(40_000).select(
        shard_of(F.col("id"), [1.0, 1.0, 2.0]).alias("before"),
        shard_of(F.col("id"), [1.0, 1.0, 2.0, 4.0]).alias("after"),
        shard_of(F.col("id"), [1.0, 1.0]).alias("fewer"),
    )
    rows = keys.collect()
    assert all(r.after in (r.before, 3) for r in rows)
    assert all(r.fewer == r.before for r in rows if r.before < 2)
    share = [sum(r.before == s for r in rows) / len(rows) for s in range(3)]
    assert share == pytest.approx([0.25, 0.25, 0.5], abs=0.01)
    assert sum(r.after == 3 for r in rows) / len(rows) == pytest.approx(0.5, abs=0.01)


def test_a_key_that_many_rows_share(spark):
    rows = spark.range(3000).select(F.lit(None).cast("string").alias("host"), "id")
    got = sharded(rows, [1.0] * 5, key="host", within=["id"]).collect()
    assert len({r.shard for r in got}) == 1 and sorted(r.slot for r in got) == list(range(3000))


def test_empty_tables_and_wrong_weights(documents):
    empty = documents(["one"]).where("doc_id < 0")
    assert sharded(empty, [1.0]).count() == 0
    for weights in ([], [1.0, 0.0]):
        with pytest.raises(ValueError):
            sharded(empty, weights)


def test_written_shards_read_back_in_order(spark, documents, tmp_path):
    placed = sharded(documents(ODD_TEXTS * 20), [1.0, 3.0])
    write_shards(placed, str(tmp_path / "shards"))
    assert len(glob.glob(str(tmp_path / "shards" / "shard=*"))) == 2
    back = spark.read.parquet(str(tmp_path / "shards"))
    columns = ["doc_id", "text", "shard", "slot"]
    assert sorted(back.select(columns).collect(), key=str) == sorted(placed.select(columns).collect(), key=str)
