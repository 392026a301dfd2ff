"""Top-1 and rank-1 operators equal the window functions they replace."""

import datetime as dt
import random

from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from revshift.operators.dedupe import rank_one, top_one

SCHEMA = T.StructType([
    T.StructField("g", T.StringType()), T.StructField("a", T.IntegerType()),
    T.StructField("d", T.DateType()), T.StructField("s", T.StringType()), T.StructField("x", T.IntegerType()),
])


def _rows(n=2000, seed=3):
    rnd = random.Random(seed)
    rows = []
    for _ in range(n):
        # One hot group holds about a third of the rows.
        g = "hot" if rnd.random() < 0.33 else f"g{rnd.randint(0, 150)}"
        a = rnd.choice([None, 1, 2, 3])
        d = rnd.choice([None, dt.date(2020, 1, 1), dt.date(2021, 6, 30), dt.date(2019, 3, 3)])
        s = rnd.choice([None, "a", "b", "é"])
        rows.append((g, a, d, s, rnd.randint(0, 3)))
    return rows


ORDER = [("a", True), ("d", False), ("s", True)]


def _window_cols():
    return [F.col("a").desc_nulls_last(), F.col("d").asc_nulls_first(), F.col("s").desc_nulls_last()]


def test_rank_one_equals_rank(spark):
    df = spark.createDataFrame(_rows(), SCHEMA)
    w = Window.partitionBy("g").orderBy(*_window_cols())
    want = sorted(df.withColumn("r", F.rank().over(w)).where("r = 1").drop("r").collect())
    got = sorted(rank_one(df, ["g"], ORDER).collect())
    assert got == want


def test_top_one_picks_the_first_row_under_a_total_order(spark):
    df = spark.createDataFrame(_rows(), SCHEMA).distinct()
    w = Window.partitionBy("g").orderBy(*_window_cols(), F.col("x").desc_nulls_last())
    want = sorted(df.withColumn("r", F.row_number().over(w)).where("r = 1").drop("r").collect())
    got = sorted(top_one(df, ["g"], ORDER).collect())
    assert got == want
    assert len(got) == df.select("g").distinct().count()
