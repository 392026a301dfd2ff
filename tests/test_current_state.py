"""The state of subscriptions, merged batch by batch, equals the one of all rows at once."""

from revshift.plans.current_state import PARTS, latest_versions, merge_state, read_state, tagged_versions
from revshift.sources.tables import SUBSCRIPTION_TABLES, table_path
from revshift.sources.versioned import folder_names
from revshift.streaming.current_state_stream import start_current_state_stream
from tests.compare import rows_spark


def test_a_merge_rewrites_only_the_parts_it_touches(spark, data_root, tmp_path):
    rows, state = tagged_versions(spark, f"{data_root}/odd"), str(tmp_path / "state")
    assert read_state(spark, state) is None
    early = rows.where("history_order = 1")
    merge_state(spark, state, early)
    assert rows_spark(read_state(spark, state)) == rows_spark(latest_versions(early))
    one = rows.where("subscription_id is not null").orderBy("subscription_id", "source").limit(1).select("source", "subscription_id")
    merge_state(spark, state, rows.join(one, ["source", "subscription_id"], "left_semi"))
    written = [n for n in folder_names(spark, f"{state}/{folder_names(spark, state)[-1]}") if n.startswith("part=")]
    assert len(written) == 1 < PARTS
    merge_state(spark, state, rows)
    merge_state(spark, state, early)  # rows that come again change nothing
    assert rows_spark(read_state(spark, state)) == rows_spark(latest_versions(rows))


def test_a_stopped_stream_goes_on_where_it_was(spark, data_root, tmp_path):
    source, state, progress = tmp_path / "source", str(tmp_path / "state"), str(tmp_path / "progress")
    tables = {t: spark.read.parquet(table_path(f"{data_root}/sf0.001", t)) for t in SUBSCRIPTION_TABLES.values()}
    for condition in ("history_order <= 1", "history_order > 1 or history_order is null"):
        for name, rows in tables.items():
            rows.where(condition).write.mode("append").parquet(table_path(str(source), name))
        start_current_state_stream(spark, str(source), state, progress).awaitTermination()
    want = latest_versions(tagged_versions(spark, f"{data_root}/sf0.001"))
    assert rows_spark(read_state(spark, state)) == rows_spark(want)
    snapshots = folder_names(spark, state)
    start_current_state_stream(spark, str(source), state, progress).awaitTermination()
    assert folder_names(spark, state) == snapshots  # nothing new, nothing done again
