"""Eligible accounts, account spines and active-base sizes.

An account and portfolio pair is *eligible* when one of its versions passes
the spine test (active status as stored, base pack or broadband line, GBP,
not zero-length) and covers at least one grid end. The spine pairs every
eligible pair with every grid end; it is generated per pair (``explode`` of
the grid indexes), not by a join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revshift.operators.periods import PeriodGrid
from revshift.plans import inputs
from revshift.plans.bb import BB_MONTHLY, BB_QUARTERLY, bb_eligible_accounts
from revshift.plans.stages import kept
from revshift.sources.shared import saved
from revshift.plans.tv import TV_MONTHLY, TV_QUARTERLY, TV_WEEKLY, tv_eligible_accounts


def eligible_accounts_tv_quarterly(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    """Pairs with an active GBP base-TV version at a quarter end, both ends included."""
    return tv_eligible_accounts(spark, source_dir, TV_QUARTERLY, as_of)


def eligible_accounts_tv_monthly(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    """Pairs with an active GBP base-TV version at a month end, the version's end day excluded."""
    return tv_eligible_accounts(spark, source_dir, TV_MONTHLY, as_of)


def eligible_accounts_tv_weekly(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    """Pairs with an active GBP base-TV version at a Saturday week end."""
    return tv_eligible_accounts(spark, source_dir, TV_WEEKLY, as_of)


def eligible_accounts_bb_monthly(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    """Pairs with an active GBP broadband line at a month end."""
    return bb_eligible_accounts(spark, source_dir, BB_MONTHLY, as_of)


def eligible_accounts_bb_quarterly(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    """Pairs with an active GBP broadband line at a quarter end."""
    return bb_eligible_accounts(spark, source_dir, BB_QUARTERLY, as_of)


def tv_spine(spark, source_dir, opts, as_of=None) -> DataFrame:
    grid = opts.grid(as_of)
    pairs = tv_eligible_accounts(spark, source_dir, opts, as_of)
    return grid.every_end(pairs).select("event_dt", "account_number", "portfolio_id")


def bb_spine(spark, source_dir, opts, as_of=None) -> DataFrame:
    grid = opts.grid(as_of)
    pairs = bb_eligible_accounts(spark, source_dir, opts, as_of)
    return grid.every_end(pairs, with_period_start=True).select("period_start", "event_dt", "account_number", "portfolio_id")


def tv_spine_quarterly(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    """Every eligible TV pair at every quarter end, kept as session stage ``tv_spine_quarterly``."""
    return kept(spark, "tv_spine_quarterly", source_dir, ["subscription_tv"],
                lambda: saved(tv_spine(spark, source_dir, TV_QUARTERLY, as_of)), TV_QUARTERLY.grid(as_of))


def bb_spine_monthly(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    """Every eligible broadband pair at every month, kept as session stage ``bb_spine_monthly``."""
    return kept(spark, "bb_spine_monthly", source_dir, ["subscription_broadband"],
                lambda: saved(bb_spine(spark, source_dir, BB_MONTHLY, as_of)), BB_MONTHLY.grid(as_of))


def _active_pairs_at(versions: DataFrame, grid: PeriodGrid, closed: bool) -> DataFrame:
    """Distinct (account, portfolio, event_dt) with a covering version."""
    return (inputs.versions_at(versions.select("account_number", "portfolio_id", "from_date", "to_date"), grid, closed)
            .select("account_number", "portfolio_id", "event_dt").distinct())


def _per_grid_end(spark, grid: PeriodGrid, counts: DataFrame, cols) -> DataFrame:
    g = grid.to_df(spark).select("event_dt")
    out = F.broadcast(g).join(counts, "event_dt", "left")
    return out.select("event_dt", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in cols])


def tv_active_base_by_quarter(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    """Active base-TV pairs and accounts at each quarter end, zero rows included."""
    grid = TV_QUARTERLY.grid(as_of)
    sub = inputs.tv_spine_test(inputs.read_versions(spark, source_dir, "subscription_tv", with_account_type=True))
    act = _active_pairs_at(sub, grid, closed=True)
    counts = act.groupBy("event_dt").agg(F.count(F.lit(1)).alias("active_pairs"),
                                         F.countDistinct("account_number").alias("active_accounts"))
    return _per_grid_end(spark, grid, counts, ["active_pairs", "active_accounts"])


def bb_active_base_by_month(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    """Active broadband line pairs at each month end, zero rows included."""
    grid = BB_MONTHLY.grid(as_of)
    bb = inputs.bb_spine_test(inputs.read_versions(spark, source_dir, "subscription_broadband"))
    act = _active_pairs_at(bb, grid, closed=True)
    counts = act.groupBy("event_dt").agg(F.count(F.lit(1)).alias("active_pairs"))
    return _per_grid_end(spark, grid, counts, ["active_pairs"])


def tv_base_joiners_leavers_quarterly(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    """Pairs joining, leaving and staying in the active base between consecutive quarter ends."""
    grid = TV_QUARTERLY.grid(as_of)
    K = grid.size
    sub = inputs.tv_spine_test(inputs.read_versions(spark, source_dir, "subscription_tv", with_account_type=True))
    act = _active_pairs_at(sub, grid, closed=True).withColumn("k", grid.index_of(F.col("event_dt"))).drop("event_dt")
    now = act.withColumn("now", F.lit(True))
    before = act.select("account_number", "portfolio_id", (F.col("k") + 1).alias("k"), F.lit(True).alias("before"))
    both = now.join(before, ["account_number", "portfolio_id", "k"], "full_outer").where(F.col("k").between(1, K - 1))
    n, b = F.coalesce(F.col("now"), F.lit(False)), F.coalesce(F.col("before"), F.lit(False))
    counts = both.groupBy("k").agg(
        F.sum((n & ~b).cast("bigint")).alias("joiners"),
        F.sum((~n & b).cast("bigint")).alias("leavers"),
        F.sum((n & b).cast("bigint")).alias("stayers"),
    ).withColumn("event_dt", grid.event_dt_of(F.col("k")))
    g = grid.to_df(spark).where(F.col("k") >= 1).select("event_dt")
    out = F.broadcast(g).join(counts, "event_dt", "left")
    return out.select("event_dt", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                                    for c in ["joiners", "leavers", "stayers"]])


def approx_active_accounts_monthly(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    """Estimated distinct accounts with an active base-TV version per month end (HyperLogLog++, 1% rsd)."""
    grid = TV_MONTHLY.grid(as_of)
    sub = inputs.tv_spine_test(inputs.read_versions(spark, source_dir, "subscription_tv", with_account_type=True))
    rows = inputs.versions_at(sub.select("account_number", "from_date", "to_date"), grid, closed=False)
    est = rows.groupBy("event_dt").agg(F.approx_count_distinct("account_number", 0.01).alias("approx_accounts"))
    g = grid.to_df(spark).select("event_dt")
    out = F.broadcast(g).join(est, "event_dt", "left")
    return out.select("event_dt", F.coalesce(F.col("approx_accounts"), F.lit(0)).cast("double").alias("approx_accounts"))
