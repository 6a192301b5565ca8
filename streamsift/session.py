"""Session settings and run folders.

Jobs that write tables take their output folder as an argument.  When a
caller wants a fresh folder, ``run_dir`` makes one under the cluster's shared
checkpoint folder (``spark.checkpoint.dir``), so that every executor sees it
and a lost executor never takes written data with it.
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: adaptive execution re-plans joins from runtime
# sizes (broadcasting only a side measured below the threshold) and splits
# skewed shuffle partitions; UTC keeps any implicit rendering stable.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}

# A table saved with a known number of rows has about this many in each file.
FILE_ROWS = 1_000_000


def configure(spark: SparkSession) -> SparkSession:
    """Apply the recommended runtime settings to an existing session."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder the session names.

    A session that runs in one process (master ``local[...]``) and names none
    gets a new temporary folder.  On a cluster an unset folder is an error:
    writing to a machine-local folder would lose data with the executor that
    holds it.
    """
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root and re.fullmatch(r"local(\[[^\]]*\])?", spark.sparkContext.master):
        root = tempfile.mkdtemp(prefix="streamsift-")
        spark.conf.set("spark.checkpoint.dir", root)
        spark.sparkContext.setCheckpointDir(root)
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; jobs need a shared folder for "
            "their tables and stream checkpoints"
        )
    return root.rstrip("/")


def run_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the checkpoint root for one run."""
    return f"{checkpoint_root(spark)}/streamsift/{name}/{uuid.uuid4().hex}"


def saved(df: DataFrame, name: str, rows: int | None = None) -> DataFrame:
    """Write ``df`` once under the checkpoint root and return it as read back.

    This cuts the lineage with files that every executor sees, so a lost
    executor costs a reread, not a rerun, and the planner knows the table's size.

    ``rows``, about the most rows that the last step of ``df`` handles, keeps a
    small table in few files, however many partitions it comes in.  There are
    as many files as cores or more, so every core still writes.
    """
    path = run_dir(df.sparkSession, name)
    files = df if rows is None else df.coalesce(max(df.sparkSession.sparkContext.defaultParallelism, -(-rows // FILE_ROWS)))
    files.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
