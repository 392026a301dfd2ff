"""The five revenue-change jobs as written tables.

Each job writes two tables, replaced whole on every run: the base table
(priced, deduplicated holdings) and the revenue-change table read by finance.
The base table is written once and read back for the later stages. A job stops
before any write when a source column is missing or mistyped, and writes the
subscription versions that it ignores to a table of their own.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Callable

from pyspark.sql import DataFrame, SparkSession

from revshift.plans import bb, tv
from revshift.plans.quality import write_quarantine
from revshift.plans.refresh import read_months
from revshift.sources.schemas import require_sources
from revshift.sources.versioned import write_version


@dataclass(frozen=True)
class Job:
    base_table: str
    change_table: str
    base: Callable[[SparkSession, str, object], DataFrame]
    change: Callable[[SparkSession, str, DataFrame], DataFrame]


def _tv(opts):
    return Job(f"tv_base_{opts.grain}ly", f"tv_revenue_change_{opts.grain}ly",
               lambda spark, src, as_of: tv.tv_base(spark, src, opts, as_of),
               lambda spark, src, base: tv.tv_revenue_change_from_base(base, opts))


def _bb(opts):
    return Job(f"bb_base_{opts.grain}ly", f"bb_revenue_change_{opts.grain}ly",
               lambda spark, src, as_of: bb.bb_base(spark, src, opts, as_of),
               lambda spark, src, base: bb.bb_revenue_change_from_base(spark, src, base, opts))


JOBS = {
    "tv_monthly": _tv(tv.TV_MONTHLY),
    "tv_quarterly": _tv(tv.TV_QUARTERLY),
    "tv_weekly": _tv(tv.TV_WEEKLY),
    "bb_monthly": _bb(bb.BB_MONTHLY),
    "bb_quarterly": _bb(bb.BB_QUARTERLY),
}


def run_job(spark: SparkSession, source_dir: str, tables_dir: str, job: str, as_of=None) -> dict[str, DataFrame]:
    """Rebuild one job's two tables under ``tables_dir``; returns them as read back."""
    spec = JOBS[job]
    require_sources(spark, source_dir)
    write_quarantine(spark, source_dir, tables_dir)
    write_version(spec.base(spark, source_dir, as_of), f"{tables_dir}/{spec.base_table}", build=True)
    base = read_months(spark, tables_dir, spec.base_table)
    write_version(spec.change(spark, source_dir, base), f"{tables_dir}/{spec.change_table}", build=True)
    return {name: read_months(spark, tables_dir, name) for name in (spec.base_table, spec.change_table)}
