"""Session-level helpers: shared scratch space and table access.

Jobs that must cut lineage (stable row ordinals) or keep state between runs
(fragment layouts, stream checkpoints) need a folder every executor can reach.
On a cluster that is the folder the cluster names in ``spark.checkpoint.dir``;
this module reads it from the session and never falls back to a machine-local
temporary folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

_FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class ScratchSpaceMissing(RuntimeError):
    """Raised when the session names no shared checkpoint folder."""


def checkpoint_root(spark: SparkSession) -> str:
    """Return the session's shared checkpoint folder (``spark.checkpoint.dir``)."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise ScratchSpaceMissing(
            "set spark.checkpoint.dir to a folder shared by all executors"
        )
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Point ``SparkContext`` at the configured checkpoint folder and return it."""
    root = checkpoint_root(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the shared checkpoint folder for one run."""
    return f"{checkpoint_root(spark)}/tessera-{name}-{uuid.uuid4().hex[:12]}"


def stable(df: DataFrame) -> DataFrame:
    """Materialise ``df`` reliably to the checkpoint folder and cut its lineage.

    Used where two passes over the same rows must see the same partitions in
    the same order (for example numbering rows after a distributed sort). The
    data survives executor loss because it sits in the shared folder.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df: DataFrame, name: str, free_shuffles: bool = False) -> DataFrame:
    """Write ``df`` once to the shared folder and read it back.

    Cuts the lineage: later steps read the files, also after executors are
    lost, and see the same rows each time. With ``free_shuffles``, what the
    write shuffled leaves the disk when it ends, not when the driver next
    collects its garbage; meanwhile this holds for all queries of the session.
    """
    spark, path = df.sparkSession, scratch_path(df.sparkSession, name)
    before = spark.conf.get(_FREE_SHUFFLES, None)
    if free_shuffles:
        spark.conf.set(_FREE_SHUFFLES, "true")
    try:
        df.write.parquet(path)
    finally:
        if free_shuffles:
            spark.conf.unset(_FREE_SHUFFLES) if before is None else spark.conf.set(_FREE_SHUFFLES, before)
    return spark.read.schema(df.schema).parquet(path)
