"""Session settings and the shared folders jobs write to.

Jobs cut lineage and keep resumable state in the folder the cluster names in
``spark.checkpoint.dir``. It must be shared storage (HDFS, S3, ...), never a
machine-local temporary folder, because executors can be lost at any time.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def build_session(master: str = "local[*]", partitions: int = 8, checkpoint_dir: str | None = None,
                  app_name: str = "linkrank") -> SparkSession:
    """Session for local runs and tests: AQE on, UI off, UTC session time zone."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(partitions))
        .config("spark.default.parallelism", str(partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "8g")
        # Streaming deduplication keeps every block id (nothing is dropped for
        # lateness), so its state lives in RocksDB on local disk, not the heap.
        .config("spark.sql.streaming.stateStore.providerClass",
                "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    )
    if checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    if checkpoint_dir and not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session.

    Taken from the SparkContext, else from ``spark.checkpoint.dir``. When
    neither is set, a cluster session raises (there is no safe default) and a
    local session gets a fresh temporary folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
        # A single-machine session: its own temporary folder is as shared as storage gets.
        configured = tempfile.mkdtemp(prefix="linkrank-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir().rstrip("/")


def job_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job, inside the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/linkrank/{job}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame, path: str | None = None) -> DataFrame:
    """Materialise ``df`` on shared storage and return a DataFrame reading it.

    With a ``path`` the rows are written there as Parquet (a table a later run
    can resume from); otherwise a reliable ``checkpoint`` in the session's
    checkpoint folder is used, which keeps ``df``'s partitioning.
    """
    if path is None:
        checkpoint_root(df.sparkSession)
        return df.checkpoint(eager=True)
    publish_whole(df.sparkSession, path, df.write.parquet)
    return df.sparkSession.read.parquet(path)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


def is_complete_table(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds a table whose write finished (its ``_SUCCESS`` marker exists)."""
    fs, p = _fs(spark, path.rstrip("/") + "/_SUCCESS")
    return bool(fs.exists(p))


def publish_whole(spark: SparkSession, path: str, write: Callable[[str], object]) -> None:
    """Let ``write`` fill a new folder beside ``path``, then rename it to ``path``.

    A job stopped during the write leaves ``path`` absent, so a rerun just writes it again. What the
    stopped attempt left stays in its ``_attempt-...`` folder, which Spark's readers pass over.
    """
    attempt = f"{path.rstrip('/').rpartition('/')[0]}/_attempt-{uuid.uuid4().hex}"
    write(attempt)
    fs, target = _fs(spark, path)
    if fs.exists(target):
        raise FileExistsError(f"{path} already exists")
    if not fs.rename(_fs(spark, attempt)[1], target):
        raise OSError(f"cannot rename {attempt} to {path}")


def publish_once(spark: SparkSession, path: str, write: Callable[[str], object]) -> None:
    """``publish_whole``, unless an earlier run of the same job already completed ``path``."""
    if not is_complete_table(spark, path):
        publish_whole(spark, path, write)


def refuse_existing(spark: SparkSession, path: str) -> None:
    """Raise when ``path`` exists, as a job must not overwrite earlier results."""
    fs, target = _fs(spark, path)
    if fs.exists(target):
        raise FileExistsError(f"output already exists: {path}")


def claim_folder(spark: SparkSession, folder: str, made_from: str) -> None:
    """Bind ``folder`` to what its tables are made from; raise when it holds the state of something else."""
    path = f"{folder.rstrip('/')}_inputs"
    publish_once(spark, path, spark.range(1).select(F.lit(made_from).alias("made_from")).write.parquet)
    if spark.read.parquet(path).first()["made_from"] != made_from:
        raise ValueError(f"{folder} holds saved steps of other input or settings; name a new folder")


def resume_or_cut(df: DataFrame, path: str | None) -> DataFrame:
    """Like ``cut_lineage``, but reuse ``path`` when an earlier run already completed it."""
    if path is not None and is_complete_table(df.sparkSession, path):
        return df.sparkSession.read.parquet(path)
    return cut_lineage(df, path)


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
