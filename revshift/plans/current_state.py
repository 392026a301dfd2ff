"""Current state of every subscription, kept as a merged table.

The state holds one row per (source, subscription_id): the greatest version
by effective_from_dt, history_order, effective_to_dt, then account_number,
portfolio_id, status_code, catalogue_product_name, catalogue_product_price
(nulls lowest, text by code point). ``max(struct(...))`` computes exactly
that order and is combined map-side, so a subscription with very many
versions never sorts in one task.

Subscriptions are spread over ``PARTS`` parts by a hash of their key, and the
table lives in a folder of snapshots. A merge reads the newest copy of the parts
that its rows belong to, takes the max per key over both, and writes these parts
as a new snapshot; all others stay as they are. Because ``max`` is idempotent,
merging the same rows again leaves the content unchanged, and a batch re-applied
after a restart changes nothing.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revshift.sources.shared import shared_dir
from revshift.sources.tables import SUBSCRIPTION_TABLES, read_table
from revshift.sources.versioned import folder_names

STATE_COLUMNS = ["source", "subscription_id", "account_number", "portfolio_id", "effective_from_dt",
                 "effective_to_dt", "history_order", "status_code", "catalogue_product_name",
                 "catalogue_product_price"]
_RANK = ["effective_from_dt", "history_order", "effective_to_dt", "account_number", "portfolio_id",
         "status_code", "catalogue_product_name", "catalogue_product_price"]
KEY = ["source", "subscription_id"]
#: Parts of the stored table. A batch rewrites only those that it touches.
PARTS = 64


def latest_versions(rows: DataFrame) -> DataFrame:
    """One row per (source, subscription_id): the greatest under the state order."""
    best = rows.groupBy(*KEY).agg(F.max(F.struct(*[F.col(c) for c in _RANK])).alias("_b"))
    return best.select(*KEY, *[F.col(f"_b.{c}").alias(c) for c in _RANK]).select(*STATE_COLUMNS)


def tagged_versions(spark: SparkSession, source_dir: str) -> DataFrame:
    out = None
    for source, table in SUBSCRIPTION_TABLES.items():
        df = read_table(spark, source_dir, table, [c for c in STATE_COLUMNS if c != "source"])
        df = df.select(F.lit(source).alias("source"), *[c for c in STATE_COLUMNS if c != "source"])
        out = df if out is None else out.unionByName(df)
    return out


def subscription_current_state(spark: SparkSession, source_dir: str, as_of=None, state_dir: str | None = None) -> DataFrame:
    """Latest version of every subscription across TV, broadband and talk.

    The source rows are merged into the table at ``state_dir``, which is then
    returned; a new one in the session's shared folder if none is given.
    """
    state_dir = state_dir or f"{shared_dir(spark)}/current-state-{uuid.uuid4().hex}"
    rows = tagged_versions(spark, source_dir)
    merge_state(spark, state_dir, rows)
    state = read_state(spark, state_dir)
    return state if state is not None else latest_versions(rows)


# ------------------------------------------------------------ snapshot table

def _part() -> Column:
    return F.pmod(F.xxhash64(*KEY), F.lit(PARTS)).cast("int")


def _snapshots(spark: SparkSession, state_dir: str) -> list[str]:
    """Complete snapshots, oldest first."""
    return [n for n in folder_names(spark, state_dir) if n.startswith("snapshot_") and "_SUCCESS" in folder_names(spark, f"{state_dir}/{n}")]


def read_state(spark: SparkSession, state_dir: str, parts: list[int] | None = None) -> DataFrame | None:
    """The state table as it is now, or some of its parts; None if it holds no row."""
    wanted, newest = set(range(PARTS) if parts is None else parts), {}
    for snapshot in reversed(_snapshots(spark, state_dir)):
        for name in folder_names(spark, f"{state_dir}/{snapshot}"):
            if name.startswith("part="):
                newest.setdefault(int(name.split("=")[1]), f"{state_dir}/{snapshot}/{name}")
        if wanted <= newest.keys():
            break
    paths = [path for part, path in sorted(newest.items()) if part in wanted]
    return spark.read.parquet(*paths).select(STATE_COLUMNS) if paths else None


def merge_state(spark: SparkSession, state_dir: str, rows: DataFrame) -> None:
    """Upsert ``rows`` (state columns) into the state table.

    Each snapshot is numbered above the newest one, whoever wrote that. Merging
    rows again changes nothing, so a stream may replay a batch. Names also carry
    a random suffix, so a retry never touches an existing folder.
    """
    rows = rows.select(*STATE_COLUMNS)
    touched = [r["part"] for r in rows.select(_part().alias("part")).distinct().collect()]
    current = read_state(spark, state_dir, touched)
    merged = latest_versions(rows if current is None else current.unionByName(rows)).withColumn("part", _part())
    numbers = [int(n.split("_")[1]) for n in folder_names(spark, state_dir) if n.startswith("snapshot_")]
    path = f"{state_dir}/snapshot_{max(numbers, default=-1) + 1:012d}_{uuid.uuid4().hex[:8]}"
    merged.hint("rebalance", F.col("part")).write.partitionBy("part").parquet(path)
