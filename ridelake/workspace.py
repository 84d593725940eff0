"""Where jobs put their datasets, checkpoints and table files.

Jobs write under the folder the cluster names in ``spark.checkpoint.dir``: it
is shared storage that every executor and the driver can reach, and it is where
Spark itself cuts lineage with ``DataFrame.checkpoint()``. A session with no
such setting gets a fresh local folder only when it runs in local mode; on a
cluster the setting is required, because a machine-local folder would not be
visible to the other machines.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, set up in local mode if missing."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at shared storage the cluster can reach"
            )
        root = tempfile.mkdtemp(prefix="ridelake-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def job_folder(spark: SparkSession, label: str) -> str:
    """A new, unused folder for one run of a job, under the checkpoint root."""
    return f"{checkpoint_root(spark)}/ridelake/{label}-{uuid.uuid4().hex[:12]}"


def local_path(path: str) -> str | None:
    """The local file-system path of ``path``, or None for remote storage."""
    if path.startswith("file:"):
        return path[len("file:") :] if not path.startswith("file://") else path[len("file://") :]
    if "://" in path:
        return None
    return os.path.abspath(path)


def table_path(tables_dir: str, name: str) -> str:
    """Path of the Parquet table ``name`` in a folder of tables."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str):
    """Read the Parquet table ``name`` from a folder of tables."""
    return spark.read.parquet(table_path(tables_dir, name))


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written once as Parquet to the session's shared folder and read back.

    This cuts the lineage in a way that survives lost executors, fixes results
    that a repeated task might compute differently, and tells Spark the table's
    real size before it plans the next join.
    """
    path = job_folder(df.sparkSession, label)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.parquet(path)
