"""Intermediate tables that every executor can read.

Jobs that use a result several times, or loop over it, keep it in the folder
the cluster names in ``spark.checkpoint.dir``. That cuts lineage, and a lost
executor costs only its running tasks.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder.

    Only a session that runs on one machine may leave ``spark.checkpoint.dir``
    unset; it then gets a fresh temporary folder. On a cluster such a folder
    would be out of the other machines' reach, so an unset one is an error.
    """
    context = spark.sparkContext
    if context.getCheckpointDir() is None:
        folder = context.getConf().get("spark.checkpoint.dir")
        if folder is None:
            if context.master != "local" and not context.master.startswith("local["):
                raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
            folder = tempfile.mkdtemp(prefix="revshift-")
        context.setCheckpointDir(folder)
    return context.getCheckpointDir()


def saved(df: DataFrame, by: str | None = None) -> DataFrame:
    """Write ``df`` once as Parquet in the shared folder and read it from there.

    Unlike ``checkpoint()`` this keeps column pruning, and Spark knows the
    table's true size when it plans joins with it. Later filters on column
    ``by`` read only the files with its values.
    """
    spark = df.sparkSession
    path = f"{shared_dir(spark)}/{uuid.uuid4().hex}"
    df.write.partitionBy(*[by] if by else []).parquet(path)
    return spark.read.schema(df.schema).parquet(path)
