"""Command line and column helpers."""

import os

from pyspark.sql import functions as F

from eraflow.__main__ import main
from eraflow.functions.csvtext import split_fields, typed_decimal, typed_integer
from eraflow.functions.dates import strict_date


def test_cli_lists_and_runs(spark, data_root, scratch, capsys):
    assert main(["list"]) == 0
    listed = capsys.readouterr().out
    assert "condition_era:" in listed and "drug_era_stockpile:" in listed
    out = os.path.join(scratch, "ce")
    assert main(["run", "condition_era", "--tables", os.path.join(data_root, "sf0.001"), "--out", out]) == 0
    assert spark.read.parquet(out).count() > 0


def test_field_and_value_helpers(spark):
    # made-up field texts for the test, including corrupted ones
    df = spark.createDataFrame(
        [("12", "1.5", "20100101", "a,,b,\r"), ("1x", "1e3", "2010-01-01", ""), (" 7", ".5", "00000000", ",")],
        "i string, q string, d string, line string",
    )
    rows = df.select(
        typed_integer(F.col("i")).alias("i"),
        typed_decimal(F.col("q")).alias("q"),
        strict_date(F.col("d")).alias("d"),
        F.size(split_fields(F.col("line"))).alias("n"),
    ).collect()
    assert [r["i"] for r in rows] == [12, None, None]
    assert [r["q"] for r in rows] == [1.5, None, 0.5]
    assert [r["d"] is not None for r in rows] == [True, False, False]
    assert [r["n"] for r in rows] == [4, 1, 2]
