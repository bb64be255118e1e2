"""Session settings and shared folders.

Analyses never need a special session, but large runs benefit from adaptive
execution (runtime partition coalescing, skew-join splitting and
broadcast conversion measured on real shuffle sizes) and a UTC session zone
for anything that renders timestamps.
"""

from __future__ import annotations

import gc
import os
import tempfile
import uuid
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def cluster_conf(total_cores: int) -> dict[str, str]:
    """Settings for large clusters, to pass as ``build_session(conf=...)``.

    - Shuffles start at three partitions per core and adaptive execution
      coalesces them towards 256 MB, so a 100 TB aggregate neither spills
      giant partitions nor schedules millions of empty tasks.
    - Skewed join partitions above 512 MB (and 5x the median) are split.
    - Tables under 64 MB after filtering are broadcast by Spark's own size
      check.
    - Scans read 256 MB splits.
    - Streaming state goes to RocksDB, which keeps large per-key state off
      the heap.
    """
    return {
        "spark.sql.shuffle.partitions": str(3 * total_cores),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "5",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "512m",
        "spark.sql.autoBroadcastJoinThreshold": "64m",
        "spark.sql.files.maxPartitionBytes": "256m",
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    }


def build_session(master: str | None = None, app_name: str = "ledgerlens",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Return a session with the defaults above; explicit conf wins."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Iterative jobs cut their lineage there and jobs that must write
    intermediate tables keep them there.  A folder already set on the
    SparkContext is used when the setting is absent.  On a local master an
    unset setting is filled with a fresh temporary folder; on a cluster it
    must be set, because a machine-local folder is not visible to other
    executors.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not _is_local(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder shared by all executors")
        # The setting cannot change in a running session; give the context
        # a fresh local folder instead (local master only).
        root = tempfile.mkdtemp(prefix="ledgerlens-ckpt-")
        sc.setCheckpointDir(root)
    elif sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root


#: Folders that ``scratch_dir`` made in this process.
_made: set[str] = set()


def scratch_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the checkpoint root for one job run."""
    root = checkpoint_root(spark)
    sep = "" if root.endswith("/") else "/"
    path = f"{root}{sep}ledgerlens/{name}-{uuid.uuid4().hex[:12]}"
    if "://" not in path or path.startswith("file:"):
        os.makedirs(path.removeprefix("file:"), exist_ok=True)
    _made.add(path)
    return path


def remove_scratch(spark: SparkSession, path: str) -> None:
    """Delete a folder that ``scratch_dir`` made in this process, once nothing reads it any more."""
    if path not in _made:
        raise ValueError(f"{path} was not made by this run")
    _made.remove(path)
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def free_shuffle_files(spark: SparkSession) -> None:
    """Let Spark delete the shuffle files of finished steps now.

    Spark deletes them once the JVM has collected the plans they belong to, which a large
    heap may put off until the disks are full.  Call it between the steps of a long job,
    after their results are written.
    """
    gc.collect()
    spark.sparkContext._jvm.System.gc()


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` into the shared checkpoint folder and drop its lineage.

    The rows are cached while the checkpoint is written, so the plan runs once
    (an uncached reliable checkpoint computes it twice: once to count, once
    to write).  The result no longer depends on executors that held the
    input, unlike a local checkpoint.
    """
    checkpoint_root(df.sparkSession)
    cached = df.persist()
    out = cached.checkpoint(eager=True)
    cached.unpersist()
    return out


@contextmanager
def shuffle_width(spark: SparkSession, partitions: int):
    """Plan shuffles with ``partitions`` partitions inside the block, then
    restore the session's setting.  Iterative jobs size their width from the
    data so that small graphs do not run hundreds of empty tasks per round
    and large ones keep partitions of a bounded size."""
    key = "spark.sql.shuffle.partitions"
    old = spark.conf.get(key)
    spark.conf.set(key, str(partitions))
    try:
        yield
    finally:
        spark.conf.set(key, old)
