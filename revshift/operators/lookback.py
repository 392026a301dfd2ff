"""Look-backs: values from an earlier row of a series.

``lag`` reads the previous *row*, not the previous period: a period with no
row is skipped. When a series can hold two rows for one date (an account in
two portfolios, two sub-products of one product) the order is completed by a
fixed tie-break, and then by every other column, so the result does not
depend on shuffle order and a task retry or an incremental run that sees the
same rows gives the same look-backs.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

TIE_BREAK = ("portfolio_id", "account_number", "account_type", "account_sub_type", "product", "sub_product")


def add_lags(df: DataFrame, partition: Sequence[str], lags: Mapping[str, str], order: str = "event_dt",
             offset: int = 1) -> DataFrame:
    """Add ``new = lag(src, offset)`` for every ``new: src`` over one window.

    One window spec means one sort for all look-backs of a series.
    """
    tie = [c for c in TIE_BREAK if c in df.columns and c not in partition]
    rest = sorted(c for c in df.columns if c not in tie and c not in partition and c != order)
    w = Window.partitionBy(*partition).orderBy(F.col(order), *[F.col(c).asc_nulls_first() for c in tie + rest])
    return df.select("*", *[F.lag(F.col(src), offset).over(w).alias(new) for new, src in lags.items()])
