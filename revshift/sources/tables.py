"""Reading the source tables.

Every table is one Parquet file (or folder) named ``<table>.parquet`` under a
source folder. Readers select only the columns a step needs so that Parquet
column pruning and predicate pushdown reach the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

SUBSCRIPTION_TABLES = {
    "tv": "subscription_tv",
    "broadband": "subscription_broadband",
    "talk": "subscription_talk",
}


def table_path(source_dir: str, name: str) -> str:
    return os.path.join(source_dir, f"{name}.parquet")


def read_table(spark: SparkSession, source_dir: str, name: str, columns=None) -> DataFrame:
    """Read one source table, optionally projecting ``columns`` at the scan."""
    df = spark.read.parquet(table_path(source_dir, name))
    if columns is not None:
        missing = [c for c in columns if c not in df.columns]
        if missing:
            raise ValueError(f"table {name} lacks columns {missing}")
        df = df.select(*columns)
    return df


def table_stamp(spark: SparkSession, source_dir: str, name: str) -> tuple[int, int]:
    """Size and time of change of a source table, in any store that Spark reads."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(table_path(source_dir, name))
    store = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return store.getContentSummary(path).getLength(), store.getFileStatus(path).getModificationTime()
