"""Session helpers: a tuned SparkSession and shared scratch locations.

Scratch data (lineage-cutting checkpoints, materialised job outputs) always
goes under the folder the cluster names in ``spark.checkpoint.dir``.  Only when
that setting is absent, as in local runs and tests, is a fresh local folder
created and registered in its place.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def get_session(master: str | None = None, app: str = "chatlytics",
                shuffle_partitions: int | None = None,
                extra: dict | None = None) -> SparkSession:
    """Return (or create) a SparkSession with the settings this library expects."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for k, v in conf.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job outputs.

    Reads ``spark.checkpoint.dir`` from the session.  When it is unset and the
    session runs in local mode, a new local folder is created and registered;
    on a cluster an unset folder is an error, because a folder on one
    machine's disk is not visible to the executors of another.
    """
    sc = spark.sparkContext
    base = sc.getConf().get("spark.checkpoint.dir", None)
    if not base:
        try:
            base = spark.conf.get("spark.checkpoint.dir")
        except Exception:
            base = None
    if not base:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set: name a folder on storage that every "
                "executor can reach, e.g. --conf spark.checkpoint.dir=hdfs:///tmp/chatlytics")
        base = tempfile.mkdtemp(prefix="chatlytics-")
        spark.conf.set("spark.checkpoint.dir", base)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(base)
    return base.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique path under the checkpoint root for one run's output."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def write_round(df: DataFrame, name: str = "round") -> str:
    """Write ``df`` as Parquet to a new folder under the checkpoint root; return the path."""
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return path


def write_counted(df: DataFrame, name: str, partition_by: str | None = None,
                  **counts) -> tuple[str, dict]:
    """Write ``df`` like :func:`write_round` and return aggregate metrics of
    the written rows, observed during the same job (no second pass).

    ``counts`` maps a metric name to an aggregate column, e.g.
    ``pending=F.count_if(F.col("nr").isNull())``.
    """
    obs = Observation(f"{name}-{uuid.uuid4().hex[:8]}")
    metrics = {k: v.alias(k) for k, v in counts.items()} or {"rows": F.count(F.lit(1)).alias("rows")}
    observed = df.observe(obs, *metrics.values())
    path = scratch_path(df.sparkSession, name)
    writer = observed.write
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.parquet(path)
    return path, obs.get


def cut_lineage(df: DataFrame, name: str = "round") -> DataFrame:
    """Materialise ``df`` as Parquet in the shared checkpoint folder and read it back.

    Used by iterative operators so that each round's plan stays small and a
    lost executor only recomputes from the last written round.  A written
    table (rather than ``Dataset.checkpoint``) also gives the next round a
    plain file scan with fresh statistics and prunable columns.
    """
    return df.sparkSession.read.parquet(write_round(df, name))


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on its (possibly remote) file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme, for callers that need an OS path."""
    return path[len("file:"):] if path.startswith("file:") else os.fspath(path)
