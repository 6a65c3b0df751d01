"""Session-level helpers: the shared scratch folder and run folders inside it."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Intermediate tables and new snapshots are written below it, so they survive the loss of an
    executor. A machine-local temporary folder is never used as a fallback: on a cluster it
    would not be visible to the other machines.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            f"{CHECKPOINT_CONF} is not set; point it at a folder shared by all executors"
        )
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession, fallback: str) -> str:
    """Use the session's checkpoint folder, or ``fallback`` when the session names none.

    Meant for tests and single-machine runs; on a cluster the setting is already present.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        spark.conf.set(CHECKPOINT_CONF, fallback)
        root = fallback
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` below the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/easel-runs/{job}-{uuid.uuid4().hex[:12]}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether there is a file or folder at ``path``, in any storage that Spark can reach."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def unused_path(spark: SparkSession, path: str) -> str:
    """``path`` if there is nothing yet, else the same with the first free number at its end."""
    at, k = path, 0
    while path_exists(spark, at):
        k += 1
        at = f"{path}-{k}"
    return at


def cut_lineage(df):
    """Materialise ``df`` in the shared checkpoint folder and return the reloaded frame.

    Used inside iterative jobs (tree walks, label propagation) so that each round starts from
    stored data instead of replaying all previous rounds, and so that a lost executor only
    costs the current round. An eager checkpoint computes the plan once while writing it, and
    unlike ``persist`` it leaves no cache entry for later plans to be matched against.
    """
    if not df.sparkSession.sparkContext.getCheckpointDir():
        df.sparkSession.sparkContext.setCheckpointDir(checkpoint_root(df.sparkSession))
    return df.checkpoint(eager=True)
