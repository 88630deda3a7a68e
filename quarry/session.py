"""Session helpers: building a session and finding the shared work folder."""

from __future__ import annotations

import os
import tempfile
import uuid
import weakref

from pyspark.sql import DataFrame, SparkSession

#: Folders that ``materialize`` wrote in this process, by the table read back from them.
_written: weakref.WeakKeyDictionary[DataFrame, str] = weakref.WeakKeyDictionary()


def build_session(master: str = "local[*]", app: str = "quarry", shuffle_partitions: int = 8,
                  extra: dict | None = None) -> SparkSession:
    """A session with adaptive execution on, UTC time and the web UI off."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def _is_local(spark: SparkSession) -> bool:
    try:
        return spark.sparkContext.master.startswith("local")
    except Exception:
        return False


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder of the session.

    The folder the cluster names in ``spark.checkpoint.dir`` is used as it is.
    Only a local-mode session without one gets a fresh folder of its own; a
    cluster session without one is an error, since a machine-local folder is
    not visible to other executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not _is_local(spark):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        configured = tempfile.mkdtemp(prefix="quarry-ckpt-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def work_dir(spark: SparkSession, job: str) -> str:
    """A new, unused folder for one run of ``job`` under the shared checkpoint folder."""
    root = ensure_checkpoint_dir(spark).rstrip("/")
    return f"{root}/quarry/{job}/{uuid.uuid4().hex}"


def table_path(input_dir: str, name: str) -> str:
    return os.path.join(input_dir, f"{name}.parquet")


def spread(df):
    """Round-robin ``df`` over the cluster's cores when its scan yields fewer partitions than cores.

    Tokenizing whole files runs per scan task, so a corpus stored as one large
    row group would otherwise be tokenized by one task; the round-robin
    exchange costs less than the tokenizing it spreads. Large inputs split
    into many partitions already and are returned unchanged. (Light per-row
    parsing does not pay for the extra exchange and is not spread.)
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df._jdf.rdd().getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def read_table(spark: SparkSession, input_dir: str, name: str, spread_out: bool = False):
    """Read one Parquet table of an input folder, optionally spread over the cores (see ``spread``)."""
    df = spark.read.parquet(table_path(input_dir, name))
    return spread(df) if spread_out else df


def materialize(df, job: str):
    """Cut the lineage of ``df`` by writing it once as Parquet under the shared checkpoint folder.

    Unlike ``DataFrame.checkpoint`` (which computes its input once for the
    action and again for the checkpoint files unless it is cached) this runs
    one job, and the read-back carries file statistics for adaptive planning.
    """
    spark = df.sparkSession
    path = work_dir(spark, f"stage/{job}")
    df.write.parquet(path)
    table = spark.read.parquet(path)
    _written[table] = path
    return table


def discard(table: DataFrame) -> None:
    """Remove the files of a table that ``materialize`` returned, once nothing reads it any more."""
    path = table.sparkSession._jvm.org.apache.hadoop.fs.Path(_written.pop(table))
    path.getFileSystem(table.sparkSession._jsparkSession.sessionState().newHadoopConf()).delete(path, True)
