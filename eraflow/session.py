"""Session settings and shared work folders.

The caller owns the SparkSession. :func:`local_session` is a convenience for
scripts and tests on one machine; on a cluster, use the cluster's session and
its configured ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every era job relies on: UTC calendar days and adaptive execution
# (runtime broadcast conversion by measured size, partition coalescing, skew
# splitting of sort-merge joins).
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # a positional CSV read must drop ragged lines whatever columns it selects
    "spark.sql.csv.parser.columnPruning.enabled": "false",
}


def local_session(cores: int | str = "*", shuffle_partitions: int = 8, app_name: str = "eraflow") -> SparkSession:
    """A local SparkSession with the recommended settings and no web UI."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.driver.memory", "8g")
    )
    for k, v in RECOMMENDED_CONF.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder the session names, if any."""
    d = spark.sparkContext.getCheckpointDir()
    if d:
        return d
    return spark.conf.get("spark.checkpoint.dir", None) or None


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, setting one only when unset.

    On a cluster the folder must be shared storage named by
    ``spark.checkpoint.dir``; a folder of the local machine is chosen only
    for a local master.
    """
    d = checkpoint_dir(spark)
    if d:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(d)
        return spark.sparkContext.getCheckpointDir() or d
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running era jobs")
    d = tempfile.mkdtemp(prefix="eraflow-checkpoint-")
    spark.sparkContext.setCheckpointDir(d)
    return spark.sparkContext.getCheckpointDir() or d


def work_path(spark: SparkSession, *parts: str) -> str:
    """A fresh path under the shared checkpoint folder, for tables a job writes
    to cut lineage or to hand over between steps."""
    base = ensure_checkpoint_dir(spark)
    return "/".join([base.rstrip("/"), *parts, uuid.uuid4().hex])


def stored(df: DataFrame) -> DataFrame:
    """``df`` written once as Parquet under the shared checkpoint folder and read
    back: cuts the lineage like a checkpoint, in less space."""
    path = work_path(df.sparkSession, "stored")
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def default_output_dir(spark: SparkSession) -> str:
    """Output folder for exports when the caller names none: the session's
    ``eraflow.output.dir`` setting, else a folder under the checkpoint folder."""
    d = spark.conf.get("eraflow.output.dir", None)
    if d:
        return d
    return work_path(spark, "exports")


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, on any Hadoop-supported file system."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf).exists(p)


def list_names(spark: SparkSession, path: str) -> list[str]:
    """The names of the files and folders in ``path``; none if it doesn't exist."""
    if not path_exists(spark, path):
        return []
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    found = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(p)
    return [f.getPath().getName() for f in found]


def rename_path(spark: SparkSession, src: str, dst: str) -> bool:
    """Atomically rename ``src`` to ``dst`` on the Hadoop file system; missing
    folders above ``dst`` are made."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    s, d = jvm.org.apache.hadoop.fs.Path(src), jvm.org.apache.hadoop.fs.Path(dst)
    system = s.getFileSystem(conf)
    system.mkdirs(d.getParent())
    return system.rename(s, d)
