"""Plan shape: no Python in era plans, one scan, bounded shuffles."""

import os

from eraflow.plans import queries as Q


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_condition_era_plan(spark, data_root):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = _plan(Q.condition_era(spark, os.path.join(data_root, "sf0.001")))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert plan.count("FileScan parquet") == 1
    # pre-aggregation shuffle and the keyed window shuffle, nothing more
    assert plan.count("Exchange hashpartitioning") == 2
    assert "SortMergeJoin" not in plan and "CartesianProduct" not in plan
    # both window steps share one sort
    assert plan.count("Sort [") == 1 and plan.count("Window [") == 2


def test_drug_era_plan(spark, data_root):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = _plan(Q.drug_era_non_stockpile(spark, os.path.join(data_root, "sf0.001")))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan
    assert plan.count("FileScan parquet") == 3
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    # the typed exposures are filtered at the scan
    assert "PushedFilters" in plan


def test_counted_records_are_added_up_in_the_sort(spark, data_root):
    plan = _plan(Q.condition_interval_merge(spark, os.path.join(data_root, "sf0.001")))
    # hash tables only for the eras, not for all records of a task
    clustered = plan[: plan.index("Exchange hashpartitioning")]
    assert clustered.count("HashAggregate(") == 2


def test_exposure_scan_prunes_columns(spark, data_root):
    df = Q.drug_era_non_stockpile(spark, os.path.join(data_root, "sf0.001"))
    plan = _plan(df)
    assert "sig" not in plan.split("drug_exposure.parquet")[0].split("FileScan")[-1]


def test_era_plans_parse_each_date_once(spark, data_root):
    tables_dir = os.path.join(data_root, "sf0.001")
    for job in (Q.condition_era, Q.dose_era, Q.drug_era_non_stockpile, Q.drug_era_stockpile):
        plan = job(spark, tables_dir)._jdf.queryExecution().optimizedPlan().toString()
        assert plan.count("try_to_date") == 2
