"""Session helpers: a sensible local session and the shared checkpoint folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job assumes: UTC wall clock (all timestamps are zone-less),
# adaptive execution for runtime re-planning of joins, partition counts and skew.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "marketlens") -> SparkSession:
    """A local session for tests and small runs; clusters pass their own session."""
    builder = SparkSession.builder.master(f"local[{cores}]").appName(app)
    for key, value in DEFAULT_CONF.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    builder = builder.config("spark.driver.memory", "8g")
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    When the setting is absent in a local session, a fresh folder under the system
    temp area is made and recorded in the session, so later calls agree. On a cluster
    no machine's own folder would do, so there the setting is required.
    """
    sc = spark.sparkContext
    value = sc.getCheckpointDir() or sc.getConf().get("spark.checkpoint.dir", None)
    if not value:
        if not sc.master.split("[")[0] == "local":
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        import tempfile

        value = tempfile.mkdtemp(prefix="marketlens-ckpt-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(value)
    return sc.getCheckpointDir() or value


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Point ``SparkContext`` at the checkpoint root so ``DataFrame.checkpoint`` works."""
    return checkpoint_root(spark)


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique path below the checkpoint root for a job's own stage tables."""
    root = ensure_checkpoint_dir(spark).rstrip("/")
    return f"{root}/{name}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` reliably in the checkpoint folder and cut its lineage.

    Reliable checkpoints survive the loss of an executor, unlike local ones.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def _hadoop_path(spark: SparkSession, path: str):
    """``path`` and its file system: local, HDFS or an object store."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def finished_folders(spark: SparkSession, pattern: str) -> list[str]:
    """Folders matching ``pattern`` whose write has finished."""
    hpath, fs = _hadoop_path(spark, f"{pattern}/_SUCCESS")
    return [str(status.getPath().getParent()) for status in fs.globStatus(hpath) or []]


def delete_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that the calling job made itself in this run."""
    hpath, fs = _hadoop_path(spark, path)
    fs.delete(hpath, True)
