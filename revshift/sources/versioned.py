"""Written tables that are replaced whole or period by period.

A table is a folder of numbered versions, each partitioned by ``event_dt``. A
*build* replaces the whole table, an *update* only the periods it holds.
Readers take each period from the newest version that has it, back to the last
build. A version counts once Spark has marked it complete, so a failed run
changes nothing for readers, and a run that still reads an older version keeps
its files. Versions that are no longer read can be removed at any time; this
module never removes one.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """Names in a folder of any store that Spark reads; none if it doesn't exist."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return sorted(s.getPath().getName() for s in fs.listStatus(hadoop_path)) if fs.exists(hadoop_path) else []


def _versions(spark: SparkSession, table: str) -> list[str]:
    """Complete versions since the last build, oldest first."""
    names = [n for n in folder_names(spark, table) if n.startswith("v") and "_SUCCESS" in folder_names(spark, f"{table}/{n}")]
    builds = [i for i, n in enumerate(names) if n.split("-")[1] == "build"]
    return names[builds[-1]:] if builds else names


def write_version(df: DataFrame, table: str, build: bool) -> None:
    """Write ``df`` as the next version of ``table``: the whole table, or only the periods it holds.

    Rows meet by period first, so a period has few files; Spark spreads a large
    period over several tasks.
    """
    spark = df.sparkSession
    numbers = [int(n[1:].split("-")[0]) for n in folder_names(spark, table) if n.startswith("v")]
    name = f"v{max(numbers, default=0) + 1:08d}-{'build' if build else 'update'}-{uuid.uuid4().hex[:8]}"
    df.hint("rebalance", F.col("event_dt")).write.partitionBy("event_dt").parquet(f"{table}/{name}")


def read_versions(spark: SparkSession, table: str, schema: StructType | None = None) -> DataFrame | None:
    """The table's current rows, or None if it holds none.

    With ``schema``, a table that was written without rows is an empty result
    of that kind. The files are fixed when this is called: later versions don't
    change what the result reads.
    """
    newest, versions = {}, _versions(spark, table)
    for version in versions:
        for name in folder_names(spark, f"{table}/{version}"):
            if name.startswith("event_dt="):
                newest[name] = version
    out = None
    for version in sorted(set(newest.values())):
        held = [dt.date.fromisoformat(name.split("=")[1]) for name, v in newest.items() if v == version]
        rows = spark.read.parquet(f"{table}/{version}").where(F.col("event_dt").isin(held))
        out = rows if out is None else out.unionByName(rows)
    return spark.createDataFrame([], schema) if out is None and versions and schema is not None else out
