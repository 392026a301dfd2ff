"""Results that several queries of a session share."""

from __future__ import annotations

import hashlib
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from revshift.sources.shared import shared_dir
from revshift.sources.tables import table_stamp


def work_dir(spark: SparkSession) -> str:
    """Shared folder for state and progress: the session's checkpoint folder."""
    return shared_dir(spark)


def stage(df: DataFrame, name: str) -> DataFrame:
    """Store ``df`` in the shared folder and return it; it is also the temporary view ``name``."""
    shared_dir(df.sparkSession)
    df = df.checkpoint(eager=True)
    df.createOrReplaceTempView(name)
    return df


def kept(spark: SparkSession, name: str, source_dir: str, tables: list[str], build: Callable[[], DataFrame], *parameters) -> DataFrame:
    """The session's result ``name``; ``build`` makes and stores it when it is first asked for.

    It is found again as long as the parameters and the source tables (their
    place, size and time of change) are the same, and nobody has emptied the
    shared folder. The one asked for last is also the temporary view ``name``.
    """
    facts = repr([name, source_dir, [table_stamp(spark, source_dir, t) for t in tables], parameters])
    view = f"{name}_{hashlib.sha256(facts.encode()).hexdigest()[:16]}"
    mark = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{shared_dir(spark)}/{view}")
    store = mark.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not (spark.catalog.tableExists(view) and store.exists(mark)):
        build().createOrReplaceTempView(view)
        store.create(mark).close()
    spark.table(view).createOrReplaceTempView(name)
    return spark.table(view)
