"""Top-ranked rows per group without sorting a whole group in one task.

When one key holds a large share of all rows (a commercial account with
thousands of sites), a plain ranking sorts them all in one task. These
operators drop losing rows before the shuffle, as Spark does for a filter on the
first row number or rank.

Order keys are ``(column, descending)`` pairs. A descending key puts nulls
last, an ascending key puts nulls first, as SQL does by default.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

OrderKey = tuple[str, bool]


def _sort_keys(order: Sequence[OrderKey]) -> list[Column]:
    return [F.col(c).desc_nulls_last() if desc else F.col(c).asc_nulls_first() for c, desc in order]


def top_one(df: DataFrame, partition: Sequence[str], order: Sequence[OrderKey]) -> DataFrame:
    """One row per ``partition`` group: the first under ``order``.

    Rows that tie on every order key are told apart by all remaining columns,
    so the choice is deterministic and repeatable after a task retry. Spark
    keeps one row of each group and task before the shuffle.
    """
    rest = [(c, True) for c in df.columns if c not in {*partition, *(name for name, _ in order)}]
    w = Window.partitionBy(*partition).orderBy(*_sort_keys([*order, *rest]))
    return df.withColumn("_nth", F.row_number().over(w)).where(F.col("_nth") == 1).drop("_nth")


def rank_one(df: DataFrame, partition: Sequence[str], order: Sequence[OrderKey]) -> DataFrame:
    """All rows ranked first in their ``partition`` group, ties kept.

    Rows without a partition value are left out. Spark keeps only the first rows
    of each group and task before the shuffle.
    """
    w = Window.partitionBy(*partition).orderBy(*_sort_keys(order))
    rows = df.dropna(subset=list(partition))
    return rows.withColumn("_nth", F.rank().over(w)).where(F.col("_nth") == 1).drop("_nth")


def window_rank(df: DataFrame, partition: Sequence[str], order: Sequence[OrderKey],
                name: str, fn: str = "row_number") -> DataFrame:
    """Add a ``row_number`` or ``rank`` column over a window (for small groups)."""
    w = Window.partitionBy(*partition).orderBy(*_sort_keys(order))
    f = F.row_number() if fn == "row_number" else F.rank()
    return df.withColumn(name, f.over(w))
