"""Lookups by key give what Spark's own join gives. All rows are made up for these tests."""

from revshift.operators.dealing import deal, with_matches
from tests.compare import rows_spark


def test_matches_are_those_of_a_join(spark):
    rows = spark.createDataFrame([("a", 1, "x"), ("a", 1, "x"), ("a", 2, "y"), ("b", 1, "z"), ("c", None, "n"), (None, 1, "m")], "account string, k int, name string")
    others = spark.createDataFrame([("a", 1, 5), ("a", 1, 5), ("a", 1, None), ("b", 2, 6), ("c", None, 7), (None, 1, 8)], "account string, k int, value int")
    expected = rows_spark(rows.join(others, ["account", "k"], "left").select("account", "k", "name", "value"))
    assert rows_spark(with_matches(rows, others, "account", ["k"])) == expected
    assert rows_spark(with_matches(deal(rows, "account"), deal(others, "account"), "account", ["k"])) == expected
