"""Period grids and the interval explode that replaces range joins.

A grid is the list of period ends a job reports on: month, quarter or
Sunday-to-Saturday week ends, stepping from a start date ``S`` and kept while
the period end is on or before the run date ``as_of``. Its size depends only
on these parameters (a few hundred rows at most), never on the data.

Instead of cross-joining accounts with the grid and range-joining the result
to a history table, every history interval is turned into the grid indexes it
covers (``sequence`` + ``explode``). All later joins then become equi-joins
on ``(key, event_dt)`` and work grows with matched rows, not with
accounts x periods x versions.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from revshift.functions.dates import today_utc

GRAINS = ("month", "quarter", "week")


def _add_months(d: _dt.date, n: int) -> _dt.date:
    y, m = divmod(d.month - 1 + n, 12)
    year, month = d.year + y, m + 1
    last = _month_last_day(year, month)
    return _dt.date(year, month, min(d.day, last))


def _month_last_day(year: int, month: int) -> int:
    nxt = _dt.date(year + (month == 12), month % 12 + 1, 1)
    return (nxt - _dt.timedelta(days=1)).day


def _period_end(d: _dt.date, grain: str) -> _dt.date:
    if grain == "month":
        return _dt.date(d.year, d.month, _month_last_day(d.year, d.month))
    if grain == "quarter":
        q_last_month = ((d.month - 1) // 3) * 3 + 3
        return _dt.date(d.year, q_last_month, _month_last_day(d.year, q_last_month))
    # Sunday-to-Saturday weeks: Python weekday() is Monday=0 .. Sunday=6.
    days_to_saturday = (5 - d.weekday()) % 7
    return d + _dt.timedelta(days=days_to_saturday)


@dataclass(frozen=True)
class PeriodGrid:
    """Period ends from ``start`` by ``grain`` up to ``as_of``.

    ``k`` numbers the periods from 0. For month and quarter the k-th period
    starts ``k`` (or ``3k``) months after ``start``; for weeks ``7k`` days
    after. Consecutive k are consecutive calendar periods, which is what
    makes the index arithmetic below exact.
    """

    grain: str
    start: _dt.date
    as_of: _dt.date

    def __post_init__(self):
        if self.grain not in GRAINS:
            raise ValueError(f"grain must be one of {GRAINS}")

    @staticmethod
    def of(grain: str, start, as_of=None) -> "PeriodGrid":
        if isinstance(start, str):
            start = _dt.date.fromisoformat(start)
        if as_of is None:
            as_of = today_utc()
        elif isinstance(as_of, str):
            as_of = _dt.date.fromisoformat(as_of)
        return PeriodGrid(grain, start, as_of)

    # ---- driver-side parameter arithmetic (tiny, data independent) ----
    def period_start_py(self, k: int) -> _dt.date:
        if self.grain == "month":
            return _add_months(self.start, k)
        if self.grain == "quarter":
            return _add_months(self.start, 3 * k)
        return self.start + _dt.timedelta(days=7 * k)

    def periods(self) -> list[tuple[_dt.date, _dt.date]]:
        """[(period_start, event_dt)] of the grid, in order."""
        out = []
        k = 0
        while True:
            ps = self.period_start_py(k)
            if ps > self.as_of:
                break
            end = _period_end(ps, self.grain)
            if end > self.as_of:
                break
            out.append((ps, end))
            k += 1
        return out

    @property
    def size(self) -> int:
        return len(self.periods())

    def to_df(self, spark: SparkSession) -> DataFrame:
        """The grid as a small DataFrame (k, period_start, event_dt)."""
        schema = T.StructType([
            T.StructField("k", T.IntegerType(), False),
            T.StructField("period_start", T.DateType(), False),
            T.StructField("event_dt", T.DateType(), False),
        ])
        rows = [(k, ps, end) for k, (ps, end) in enumerate(self.periods())]
        return spark.createDataFrame(rows, schema)

    # ---- column expressions ----
    def _calendar_index(self, d: Column) -> Column:
        if self.grain == "month":
            return F.year(d) * 12 + F.month(d) - 1
        if self.grain == "quarter":
            return F.year(d) * 4 + F.floor((F.month(d) - 1) / 3).cast("int")
        # 1970-01-04 was a Sunday: weeks counted from it start on Sunday.
        return F.floor((F.unix_date(d) - 3) / 7).cast("int")

    def _calendar_index_py(self, d: _dt.date) -> int:
        if self.grain == "month":
            return d.year * 12 + d.month - 1
        if self.grain == "quarter":
            return d.year * 4 + (d.month - 1) // 3
        return ((d - _dt.date(1970, 1, 1)).days - 3) // 7

    def index_of(self, d: Column) -> Column:
        """k of the grid period holding date ``d`` (may fall outside 0..K-1)."""
        return self._calendar_index(d) - F.lit(self._calendar_index_py(self.start))

    def event_dt_of(self, k: Column) -> Column:
        """Period end of index ``k``."""
        if self.grain == "month":
            return F.last_day(F.add_months(F.lit(self.start), k))
        if self.grain == "quarter":
            return F.last_day(F.add_months(F.trunc(F.add_months(F.lit(self.start), k * 3), "quarter"), 2))
        first_end = _period_end(self.start, "week")
        return F.date_add(F.lit(first_end), k * 7)

    def period_start_of(self, k: Column) -> Column:
        if self.grain == "month":
            return F.add_months(F.lit(self.start), k)
        if self.grain == "quarter":
            return F.add_months(F.lit(self.start), k * 3)
        return F.date_add(F.lit(self.start), k * 7)

    def span(self, df: DataFrame, lo: Column, hi: Column, closed: bool = True) -> DataFrame:
        """Add the numbers ``first`` and ``last`` of the grid ends ``d`` with ``lo <= d <= hi``.

        With ``closed=False`` the upper bound is excluded (``lo <= d < hi``).
        Rows with a null bound, or covering no grid end, are left out.
        """
        K = self.size
        if K == 0:
            return df.limit(0).withColumn("first", F.lit(0)).withColumn("last", F.lit(0))
        last_end = self.periods()[-1][1]
        # Bound hi to the last grid end so that far-future open ends
        # (9999-12-31) never overflow the date arithmetic; this does not
        # change which grid ends are covered.
        if closed:
            hi_excl = F.date_add(F.least(hi, F.lit(last_end)), 1)
        else:
            hi_excl = F.least(hi, F.date_add(F.lit(last_end), 1))
        # least/greatest skip nulls, so a null bound is rejected explicitly.
        return (
            df.where(lo.isNotNull() & hi.isNotNull())
            .withColumn("first", F.greatest(self.index_of(lo), F.lit(0)))
            .withColumn("last", F.least(self.index_of(hi_excl) - 1, F.lit(K - 1)))
            .where(F.col("first") <= F.col("last"))
        )

    def cover(self, df: DataFrame, lo: Column, hi: Column, closed: bool = True,
              with_period_start: bool = False) -> DataFrame:
        """Each row once per grid end between its bounds, as in ``span``.

        Adds ``event_dt`` (and ``period_start`` when asked).
        """
        out = self.span(df, lo, hi, closed).withColumn("_k", F.explode(F.sequence("first", "last")))
        out = out.withColumn("event_dt", self.event_dt_of(F.col("_k")))
        if with_period_start:
            out = out.withColumn("period_start", self.period_start_of(F.col("_k")))
        return out.drop("first", "last", "_k")

    def covers(self, lo: Column, hi: Column, closed: bool = True) -> Column:
        """True when ``[lo, hi]`` (or ``[lo, hi)``) holds at least one grid end.

        The same bounds as ``cover`` without exploding, for existence tests.
        """
        K = self.size
        if K == 0:
            return F.lit(False)
        last_end = self.periods()[-1][1]
        if closed:
            hi_excl = F.date_add(F.least(hi, F.lit(last_end)), 1)
        else:
            hi_excl = F.least(hi, F.date_add(F.lit(last_end), 1))
        k_first = F.greatest(self.index_of(lo), F.lit(0))
        k_last = F.least(self.index_of(hi_excl) - 1, F.lit(K - 1))
        return lo.isNotNull() & hi.isNotNull() & (k_first <= k_last)

    def every_end(self, df: DataFrame, with_period_start: bool = False) -> DataFrame:
        """Each row once per grid end (a generator, not a join)."""
        K = self.size
        out = df.withColumn("_k", F.explode(F.sequence(F.lit(0), F.lit(K - 1)))) if K else df.limit(0).withColumn("_k", F.lit(0))
        out = out.withColumn("event_dt", self.event_dt_of(F.col("_k")))
        if with_period_start:
            out = out.withColumn("period_start", self.period_start_of(F.col("_k")))
        return out.drop("_k")

    def contains(self, d: Column) -> Column:
        """True when ``d`` is one of the grid's period ends."""
        k = self.index_of(d)
        return (k >= 0) & (k < self.size) & (self.event_dt_of(k) == d)
