"""Session helpers shared by jobs: scratch locations and the few settings jobs rely on."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs that must cut lineage or stage intermediate tables write below this folder, so that
    every executor sees the same files and a lost executor loses nothing. The setting is
    read from the session; it is an error for a job to run without it.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError("spark.checkpoint.dir is not set; jobs need a shared folder for staging")
    return path.rstrip("/")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder below the shared folder for one run of one job."""
    return f"{shared_dir(spark)}/eventide/{purpose}/{uuid.uuid4().hex}"


def table_path(base: str, name: str) -> str:
    """Location of the parquet table ``name`` inside the folder ``base``."""
    return f"{base.rstrip('/')}/{name}.parquet"


def materialize(df):
    """Checkpoint ``df`` to ``spark.checkpoint.dir`` (reliable, eager) and continue from it.

    Used where a job reads the same derived rows in several branches (a summary pass and a
    detail pass): the expensive upstream work - decoding JSON payloads - then runs once, the
    written copy survives the loss of any executor, the lineage is cut, and the copy keeps
    the upstream partitioning. Without a checkpoint folder in the session the rows are
    recomputed per branch instead, with the same result.
    """
    sc = df.sparkSession.sparkContext
    if not sc.getCheckpointDir():
        return df
    return df.checkpoint(eager=True)


def stored(df, purpose: str):
    """``df`` written as a table below the shared folder and read back.

    For loops: unlike a checkpoint, the copy has its true size, which Spark would otherwise estimate
    from all earlier rounds, as a number that grows with each of them.
    """
    path = new_work_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
