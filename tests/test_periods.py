"""Period grids and the interval explode, checked against direct enumeration."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from revshift.operators.periods import PeriodGrid

D = dt.date.fromisoformat


def test_quarter_grid_from_september_gives_quarter_ends():
    g = PeriodGrid.of("quarter", "2019-09-01", "2020-06-29")
    assert [e for _, e in g.periods()] == [D("2019-09-30"), D("2019-12-31"), D("2020-03-31")]
    assert g.periods()[0][0] == D("2019-09-01")


def test_week_grid_ends_on_saturdays():
    g = PeriodGrid.of("week", "2019-09-01", "2019-09-30")
    ends = [e for _, e in g.periods()]
    assert ends[0] == D("2019-09-07")
    assert all(e.weekday() == 5 for e in ends)
    assert ends[-1] == D("2019-09-28")


def test_month_grid_keeps_only_closed_months():
    g = PeriodGrid.of("month", "2018-10-01", "2019-01-30")
    assert [e for _, e in g.periods()] == [D("2018-10-31"), D("2018-11-30"), D("2018-12-31")]


def test_grid_expressions_match_periods(spark):
    for grain, start in [("month", "2019-09-01"), ("quarter", "2019-09-01"), ("quarter", "2018-10-01"), ("week", "2019-09-01")]:
        g = PeriodGrid.of(grain, start, "2026-12-31")
        df = g.every_end(spark.range(1), with_period_start=True)
        got = [(r.period_start, r.event_dt) for r in df.orderBy("event_dt").collect()]
        assert got == g.periods()
        chk = g.to_df(spark).select(g.contains(F.col("event_dt")).alias("c")).where(~F.col("c")).count()
        assert chk == 0


@pytest.mark.parametrize("grain", ["month", "quarter", "week"])
@pytest.mark.parametrize("closed", [True, False])
def test_cover_equals_brute_force(spark, grain, closed):
    g = PeriodGrid.of(grain, "2019-09-01", "2021-12-31")
    ends = [e for _, e in g.periods()]
    rnd = random.Random(7)
    rows = []
    base = D("2019-01-01")
    for i in range(300):
        lo = base + dt.timedelta(days=rnd.randint(0, 1300))
        hi = lo + dt.timedelta(days=rnd.choice([0, 1, 5, 30, 31, 90, 400, 3000]))
        rows.append((i, lo, hi))
    # Odd rows: null bounds, reversed bounds and far-future open ends.
    rows += [(1000, None, D("2020-01-01")), (1001, D("2020-01-01"), None), (1002, D("2020-05-05"), D("2020-01-01")),
             (1003, D("2019-12-31"), D("9999-12-31")), (1004, D("2019-12-31"), D("2019-12-31"))]
    schema = T.StructType([T.StructField("i", T.IntegerType()), T.StructField("lo", T.DateType()),
                           T.StructField("hi", T.DateType())])
    df = spark.createDataFrame(rows, schema)
    got = sorted((r.i, r.event_dt) for r in g.cover(df, F.col("lo"), F.col("hi"), closed).collect())
    want = sorted((i, e) for i, lo, hi in rows if lo is not None and hi is not None
                  for e in ends if lo <= e and (e <= hi if closed else e < hi))
    assert got == want
    has = {r.i for r in df.where(g.covers(F.col("lo"), F.col("hi"), closed)).collect()}
    assert has == {i for i, _ in want}
