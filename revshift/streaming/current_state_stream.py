"""Streaming upkeep of the subscription current-state table.

The three subscription tables are read as file streams (new Parquet files
in their folders are new rows). Each micro-batch is reduced to the best row
per key and merged into the snapshot state table of
:mod:`revshift.plans.current_state`. Progress is saved in the query's
checkpoint folder, so a stopped query resumes where it left off; a batch
replayed after a crash is merged again, which changes nothing because the
merge takes a maximum.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revshift.plans.current_state import STATE_COLUMNS, latest_versions, merge_state, read_state
from revshift.plans.stages import work_dir
from revshift.sources.tables import SUBSCRIPTION_TABLES, read_table, table_path


def version_stream(spark: SparkSession, source_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Union of the three subscription tables as one tagged stream."""
    out = None
    cols = [c for c in STATE_COLUMNS if c != "source"]
    for source, table in SUBSCRIPTION_TABLES.items():
        schema = read_table(spark, source_dir, table).schema
        reader = spark.readStream.schema(schema)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        df = reader.parquet(_stream_path(table_path(source_dir, table)))
        df = df.select(F.lit(source).alias("source"), *cols)
        out = df if out is None else out.unionByName(df)
    return out


def _stream_path(path: str) -> str:
    # A table stored as one file is streamed through a glob on its name.
    return path if os.path.isdir(path) else path + "*"


def start_current_state_stream(spark: SparkSession, source_dir: str, state_dir: str, checkpoint: str,
                               available_now: bool = True, max_files_per_trigger: int | None = None):
    """Start the upsert stream; returns the StreamingQuery."""

    def upsert(batch: DataFrame, batch_id: int) -> None:
        best = latest_versions(batch)
        merge_state(batch.sparkSession, state_dir, best)

    writer = (version_stream(spark, source_dir, max_files_per_trigger).writeStream
              .foreachBatch(upsert).option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def subscription_current_state_stream(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    """Run the stream over everything available and return the resulting state table."""
    base = os.path.join(work_dir(spark), "current_state_stream")
    import uuid
    run = os.path.join(base, uuid.uuid4().hex)
    q = start_current_state_stream(spark, source_dir, os.path.join(run, "state"), os.path.join(run, "checkpoint"))
    q.awaitTermination()
    state = read_state(spark, os.path.join(run, "state"))
    if state is None:
        return spark.createDataFrame([], latest_versions(version_stream_schema_df(spark, source_dir)).schema)
    return state


def version_stream_schema_df(spark: SparkSession, source_dir: str) -> DataFrame:
    from revshift.plans.current_state import tagged_versions
    return tagged_versions(spark, source_dir).limit(0)
