"""Poisson chances, shares after mixing, and odd rows."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from revshift.llm.mixing import mix_sources, poisson_chances


@pytest.mark.parametrize("mean", [0.01, 1.0, 7.5, 900.0])
def test_chances_are_poisson(mean):
    chances = poisson_chances(mean)
    want = [math.exp(k * math.log(mean) - mean - math.lgamma(k + 1)) for k in range(len(chances))]
    np.testing.assert_allclose(np.diff([0, *chances]), want, atol=1e-9)
    draws = np.searchsorted(chances, np.random.default_rng(1).random(200_000), "right")
    assert abs(draws.mean() - mean) < 0.02 * mean + 0.002 and abs(draws.var() - mean) < 0.05 * mean + 0.002


def test_shares_meet_the_weights_and_a_rerun_gives_the_same(spark):
    rows = spark.range(6000).select(F.col("id").alias("doc_id"), F.repeat(F.lit("x"), 20).alias("text"),
                                    F.when(F.col("id") < 5000, "big").when(F.col("id") < 5900, "small").otherwise(None).alias("source"), F.lit(0).alias("copy"))
    got = mix_sources(rows, {"big": 1, "small": 2, None: 1})
    share = {r.source: r["count"] / 6000 for r in got.groupBy("source").count().collect()}
    assert abs(share["big"] - 0.25) < 0.03 and abs(share["small"] - 0.5) < 0.05 and abs(share[None] - 0.25) < 0.04
    key = ["doc_id", "copy"]
    assert got.columns == ["doc_id", "text", "source", "copy"] and got.select(*key).distinct().count() == got.count()
    assert got.exceptAll(mix_sources(rows.repartition(7), {"big": 1, "small": 2, None: 1})).count() == 0
    assert {r.source for r in mix_sources(rows, {"small": 1}).select("source").distinct().collect()} == {"small"}


def test_odd_rows(spark):
    frame = spark.createDataFrame([(None, None, None), (1, "", "a"), (1, "", "a"), (2, None, "a")], "doc_id long, text string, source string")
    assert mix_sources(frame).count() >= 0
    assert mix_sources(frame.limit(0)).count() == 0
