"""Results that a session keeps are made once, and anew when anything they depend on has changed."""

from pathlib import Path

from revshift.plans.stages import kept
from revshift.sources.shared import shared_dir


def test_kept_until_a_source_changes(spark, tmp_path):
    made = []

    def result(day, source=str(tmp_path)):
        return kept(spark, "kept_test", source, ["t"], lambda: made.append(day) or spark.range(len(made)), day).count()

    spark.range(3).write.parquet(str(tmp_path / "t.parquet"))
    assert [result(1), result(1), result(2), result(1)] == [1, 1, 2, 1] and made == [1, 2]
    assert spark.table("kept_test").count() == 1
    spark.range(30).write.mode("append").parquet(str(tmp_path / "t.parquet"))
    assert result(1) == 3
    for mark in Path(shared_dir(spark).removeprefix("file:")).glob("kept_test_*"):
        mark.unlink()
    assert result(1) == 4 and result(1) == 4
