"""Rows for each month are many more than Spark expects from the files they come from, so no plan may broadcast them."""

import os
import re

import pytest

from revshift.plans import asof, bb, revenue_reports, tv

QUERIES = [
    bb.bb_base_monthly,
]


# Queries whose rows for each period stay where their account, subscription or portfolio was dealt to.
IN_PLACE = {
    revenue_reports.broadband_margin_monthly: "account_number|subscription_id",
    revenue_reports.contract_end_outcomes_monthly: "account_number|subscription_id",
    bb.bb_base_quarterly: "account_number|subscription_id",
    bb.bb_revenue_change_monthly: "account_number|subscription_id",
    bb.bb_revenue_change_quarterly: "account_number|subscription_id",
    revenue_reports.tv_package_moves_monthly: "account_number|subscription_id",
    tv.tv_revenue_change_quarterly: "account_number|subscription_id|portfolio_id",
    tv.tv_revenue_change_monthly: "account_number|subscription_id",
}


# Queries in which the histories of a subscription meet in one place, each moved there once.
HISTORIES = [
    bb.bb_base_quarterly,
    bb.bb_base_monthly,
    tv.tv_base_monthly,
    tv.tv_base_weekly,
    asof.bb_offer_split_monthly,
]


def broadcast_parts(plan: str) -> list[str]:
    """The text of each part of a plan that is broadcast."""
    lines, parts = plan.split("\n"), []
    depth = [len(re.match(r"[\s:+\-|]*", line).group()) for line in lines]
    for i, line in enumerate(lines):
        if "BroadcastExchange" in line:
            end = next((j for j in range(i + 1, len(lines)) if depth[j] <= depth[i]), len(lines))
            parts.append("\n".join(lines[i:end]))
    return parts


@pytest.mark.parametrize("query", QUERIES, ids=lambda q: q.__name__)
def test_rows_of_each_month_are_not_broadcast(spark, data_root, query):
    plan = query(spark, os.path.join(data_root, "sf0.001"), as_of="2026-12-31")._jdf.queryExecution().executedPlan().toString()
    for part in broadcast_parts(plan):
        assert "Generate" not in part and "_monthly.parquet" not in part


@pytest.mark.parametrize("query", IN_PLACE, ids=lambda q: q.__name__)
def test_rows_are_not_moved_by_key_and_period(spark, data_root, query):
    plan = query(spark, os.path.join(data_root, "sf0.001"), as_of="2026-12-31")._jdf.queryExecution().executedPlan().toString()
    moves = [keys for keys in re.findall(r"Exchange hashpartitioning\((.*?)\), ", plan) if re.search(IN_PLACE[query], keys)]
    assert moves and not [keys for keys in moves if re.search(r"\b(event_dt|_?k)#", keys)]


@pytest.mark.parametrize("query", HISTORIES, ids=lambda q: q.__name__)
def test_histories_move_by_their_key_alone(spark, data_root, query):
    plan = query(spark, os.path.join(data_root, "sf0.001"), as_of="2026-12-31")._jdf.queryExecution().executedPlan().toString()
    moves = [re.findall(r"(\w+)#", keys) for keys in re.findall(r"Exchange hashpartitioning\((.*?)\), ", plan)]
    assert ["subscription_id"] in moves and not [keys for keys in moves if "subscription_id" in keys and len(keys) > 1]
