"""The monthly refresh adds closed months with the rows a full rebuild gives."""

import os
import tempfile

import pytest

from revshift.plans import bb
from revshift.plans.jobs import run_job
from revshift.sources.versioned import read_versions
from tests.compare import rows_spark

SCALES = ["sf0.001", "odd"]


def _source(data_root, scale):
    return os.path.join(data_root, scale)


def test_written_job_tables_read_back_whole(spark, data_root):
    source = _source(data_root, "odd")
    tables = tempfile.mkdtemp(prefix="revshift-test-tables-")
    out = run_job(spark, source, tables, "bb_quarterly", "2026-12-31")
    want = bb.bb_revenue_change_quarterly(spark, source, "2026-12-31")
    got = out["bb_revenue_change_quarterly"].select(*want.columns)
    assert rows_spark(got)[1] == rows_spark(want)[1]
