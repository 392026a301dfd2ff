"""Tables of versions: builds replace everything, updates single periods."""

import datetime as dt
import tempfile

from revshift.sources.versioned import read_versions, write_version

JAN, FEB, MAR = dt.date(2026, 1, 31), dt.date(2026, 2, 28), dt.date(2026, 3, 31)


def test_builds_and_updates(spark):
    table = tempfile.mkdtemp(prefix="revshift-test-tables-") + "/table"

    def write(rows, build):
        write_version(spark.createDataFrame(rows, "x int, event_dt date"), table, build)

    def held():
        return sorted((r.event_dt, r.x) for r in read_versions(spark, table).collect())

    assert read_versions(spark, table) is None
    write([(1, JAN), (2, FEB), (2, FEB)], build=True)
    before = read_versions(spark, table)
    write([(3, FEB), (4, MAR)], build=False)
    assert held() == [(JAN, 1), (FEB, 3), (MAR, 4)]
    assert sorted(r.x for r in before.collect()) == [1, 2, 2]
    write([(5, JAN)], build=True)
    assert held() == [(JAN, 5)]
