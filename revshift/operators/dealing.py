"""Steps by account or subscription that find their rows in place.

A history is far smaller than its rows for each period. So rows are dealt out by
key once, before they are spread onto a grid; rankings, look-backs, sums and
lookups of the same key then need no further shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def deal(rows: DataFrame, *key: str) -> DataFrame:
    """Move the rows of each ``key``, one or more columns, to one part.

    The number of parts is fixed, as Spark would join parts that are small only
    until their rows are spread onto a grid.
    """
    return rows.repartition(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), *key)


def with_matches(rows: DataFrame, others: DataFrame, key: str, also: Sequence[str]) -> DataFrame:
    """Left join of ``rows`` and ``others`` on ``key`` and the columns ``also``.

    Spark's own join would move both sides by all of these columns. Here each
    ``key`` has one row with all its matches, so sides dealt by ``key`` stay where
    they are.
    """
    values = [c for c in others.columns if c not in (key, *also)]
    found = others.dropna(subset=[key, *also]).groupBy(key, *also).agg(F.collect_list(F.struct(*values)).alias("_rows"))
    found = found.groupBy(key).agg(F.map_from_entries(F.collect_list(F.struct(F.struct(*also), "_rows"))).alias("_found"))
    return rows.join(found.hint("merge"), key, "left").select(*rows.columns, F.inline_outer(F.element_at("_found", F.struct(*also))))
