"""Resumable era builds and the incremental drug era refresh."""

import glob
import os

import pytest

from eraflow.operators import changes as C
from eraflow.operators import eras as E
from eraflow.operators import prepare as P
from eraflow.operators import vocabulary as V
from eraflow.plans import build as B
from eraflow.sources import sinks
from eraflow.sources import store as store_module
from eraflow.sources.tables import DRUG_EXPOSURE_COLUMNS, read_table


def _files(path):
    return {p: os.path.getmtime(p) for p in glob.glob(os.path.join(path, "*"))}


def _tables(spark, data_root):
    d = os.path.join(data_root, "sf0.001")
    return [read_table(spark, d, t) for t in ("condition_occurrence", "drug_exposure", "concept", "concept_ancestor")]


def test_resume_writes_only_missing_tables(spark, data_root, scratch):
    co, de, concept, ancestor = _tables(spark, data_root)
    first = sinks.write_era_csv(spark, E.condition_era(P.typed_conditions(co)), "condition_era", scratch, "s1")
    before = _files(first)
    counts = {r["table_name"]: r["row_count"] for r in B.build_all_eras(spark, co, de, concept, ancestor, scratch, "s1", resume=True).collect()}
    assert _files(first) == before
    fresh = {r["table_name"]: r["row_count"] for r in B.build_all_eras(spark, co, de, concept, ancestor, scratch, "s2").collect()}
    assert counts == fresh and set(counts) == set(B.ERA_TABLES)
    for t in B.ERA_TABLES:
        assert sinks.is_complete(spark, sinks.export_path(scratch, t, "s1"))
    # a second full run under a used suffix is refused, not written over
    with pytest.raises(FileExistsError):
        B.build_all_eras(spark, co, de, concept, ancestor, scratch, "s2")


def test_refresh_reads_and_replaces_only_touched_buckets(spark, data_root, scratch):
    d = os.path.join(data_root, "sf0.001")
    de = read_table(spark, d, "drug_exposure")
    updates = read_table(spark, d, "exposure_updates")
    mapping = V.drug_ingredient_map(read_table(spark, d, "concept"), read_table(spark, d, "concept_ancestor"))
    path = os.path.join(scratch, "store")
    by_id = C.one_row_per_id(de, "drug_exposure_id", DRUG_EXPOSURE_COLUMNS)
    B.write_drug_era_store(E.drug_era(P.ingredient_exposures(by_id, mapping)), path, person_buckets=256)
    before = B.drug_era_store(spark, path)
    changed = B.refresh_drug_era_store(spark, path, de, updates, mapping)
    after = B.drug_era_store(spark, path)
    touched = after.touched(changed)
    assert after.state["buckets"] == 256 and 0 < len(touched) < 256
    moved = {b for b, v in after.state["versions"]["eras"].items() if before.state["versions"]["eras"].get(b) != v}
    assert moved <= {str(b) for b in touched}
    read = {f.split("bucket=")[1].split("/")[0] for f in before.read("eras", touched).inputFiles()}
    assert read <= {str(b) for b in touched}
    got = sorted(tuple(r) for r in B.read_drug_era_store(spark, path).select(*E.DRUG_ERA_COLUMNS).collect())
    want = sorted(tuple(r) for r in E.drug_era(P.ingredient_exposures(C.apply_exposure_changes(de, updates), mapping)).collect())
    assert got == want


def test_refresh_after_an_interrupted_one_and_from_an_empty_store(spark, data_root, scratch, monkeypatch):
    d = os.path.join(data_root, "sf0.001")
    de, updates = read_table(spark, d, "drug_exposure"), read_table(spark, d, "exposure_updates")
    mapping = V.drug_ingredient_map(read_table(spark, d, "concept"), read_table(spark, d, "concept_ancestor"))
    path = os.path.join(scratch, "store")
    nothing = E.drug_era(P.ingredient_exposures(de.limit(0), mapping))
    B.write_drug_era_store(nothing, path, person_buckets=4)
    assert B.read_drug_era_store(spark, path).count() == 0
    monkeypatch.setattr(store_module, "rename_path", lambda *_: False)
    with pytest.raises(OSError):
        B.refresh_drug_era_store(spark, path, de, updates, mapping)
    assert B.read_drug_era_store(spark, path).count() == 0
    monkeypatch.undo()
    changed = B.refresh_drug_era_store(spark, path, de, updates, mapping)
    merged = E.drug_era(P.ingredient_exposures(C.apply_exposure_changes(de, updates), mapping))
    want = merged.join(changed, merged.person_id.eqNullSafe(changed.person_id), "left_semi").count()
    assert B.read_drug_era_store(spark, path).count() == want > 0


def test_saved_map_replaces_vocabulary(spark, data_root, scratch):
    from eraflow.plans import queries as Q

    src = os.path.join(data_root, "sf0.001")
    tables = os.path.join(scratch, "tables")
    read_table(spark, src, "drug_exposure").write.parquet(os.path.join(tables, "drug_exposure.parquet"))
    for t in ("concept", "concept_ancestor"):
        v = read_table(spark, src, t)
        spark.createDataFrame([], v.schema).write.parquet(os.path.join(tables, f"{t}.parquet"))
    location = os.path.join(scratch, "map")
    Q.ingredient_map_reuse(spark, src, location)
    expected = sorted(tuple(r) for r in Q.drug_era_non_stockpile(spark, src).collect())
    assert sorted(tuple(r) for r in Q.drug_era_non_stockpile(spark, tables).collect()) == []
    spark.conf.set(Q.MAP_LOCATION_SETTING, location)
    try:
        got = sorted(tuple(r) for r in Q.drug_era_non_stockpile(spark, tables).collect())
    finally:
        spark.conf.unset(Q.MAP_LOCATION_SETTING)
    assert got == expected and got
