"""As-of views: what was in force at each period end.

Each query attaches one history (versions, agreements, offers, account
versions, contacts, customer attributes, rates) to a spine or grid as of its
period ends. Intervals are exploded onto the grid ends they cover and joined
on equal keys; where a spine row must survive without a match, the spine rows
with no match are added back with an anti join instead of a range left join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revshift.functions.dates import utc_date
from revshift.functions.rules import BB_ACTIVE, TV_ACTIVE, flag, upper_in
from revshift.operators.periods import PeriodGrid
from revshift.plans import inputs
from revshift.plans.bb import BB_MONTHLY, bb_eligible_accounts, bb_offers, bridging_accounts, rate_map
from revshift.plans.spine import tv_spine_quarterly
from revshift.plans.tv import CONTACT_COLUMNS, TV_MONTHLY, TV_QUARTERLY, tv_eligible_accounts, tv_offers
from revshift.sources.schemas import ATTRIBUTE_COLUMNS
from revshift.sources.tables import read_table

DEC = "decimal(18,2)"
SPINE_KEY = ["account_number", "portfolio_id", "event_dt"]


def _with_unmatched(spine: DataFrame, matched: DataFrame, null_cols: dict) -> DataFrame:
    """``matched`` plus one row with nulls for every spine row it does not cover."""
    missing = spine.select(*SPINE_KEY).join(matched.select(*SPINE_KEY).hint("merge"), SPINE_KEY, "left_anti")
    missing = missing.select(*SPINE_KEY, *[F.lit(None).cast(t).alias(c) for c, t in null_cols.items()])
    return matched.unionByName(missing)


def tv_versions_as_of_quarterly(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    """Every TV version of a spine pair in force at each quarter end, ends included."""
    grid = TV_QUARTERLY.grid(as_of)
    pairs = tv_eligible_accounts(spark, source_dir, TV_QUARTERLY, as_of)
    sub = inputs.read_versions(spark, source_dir, "subscription_tv", with_account_type=True)
    sub = sub.join(pairs.hint("merge"), ["account_number", "portfolio_id"], "left_semi")
    cols = {"subscription_id": "string", "history_order": "int", "effective_from_dt": "timestamp",
            "effective_to_dt": "timestamp", "status_code": "string", "sub_type": "string",
            "catalogue_product_price": DEC}
    matched = inputs.versions_at(sub, grid, closed=True).select(*SPINE_KEY, *cols)
    return _with_unmatched(tv_spine_quarterly(spark, source_dir, as_of), matched, cols)


def tv_base_versions_as_of_monthly(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    """Active GBP base-TV versions of spine pairs at each month end, version end excluded."""
    grid = TV_MONTHLY.grid(as_of)
    pairs = tv_eligible_accounts(spark, source_dir, TV_MONTHLY, as_of)
    sub = inputs.tv_spine_test(inputs.read_versions(spark, source_dir, "subscription_tv", with_account_type=True))
    sub = sub.join(pairs.hint("merge"), ["account_number", "portfolio_id"], "left_semi")
    return inputs.versions_at(sub, grid, closed=False).select(
        *SPINE_KEY, "subscription_id", "history_order", "effective_from_dt", "effective_to_dt",
        "status_code", "catalogue_product_name", "catalogue_product_price")


def contracts_in_force_quarterly(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    """Minimum-term agreements in force at each quarter end."""
    c = inputs.contracts_at(spark, source_dir, TV_QUARTERLY.grid(as_of))
    return c.select(F.col("c_id").alias("id"), "subscription_id", "event_dt",
                    F.col("c_start").alias("contract_start_date"), F.col("c_end").alias("contract_end_date"))


def tv_offer_split_quarterly(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    """Discounts live at each quarter end, split into in-contract and other offers."""
    grid = TV_QUARTERLY.grid(as_of)
    return inputs.offer_sums_at(tv_offers(spark, source_dir, grid), grid, in_contract_discount="_ic", software_offer="_sw")


def bb_offer_split_monthly(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    """Discounts live at each month end, split into TV-funded, in-contract and other offers."""
    grid = BB_MONTHLY.grid(as_of)
    return inputs.offer_sums_at(bb_offers(spark, source_dir, grid), grid, tvfbbo="_fund", in_contract_discount="_ic", software_offer="_sw")


def account_sub_type_as_of_quarterly(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    """Account sub-type of each quarterly TV spine row (null when no account version is in force)."""
    grid = TV_QUARTERLY.grid(as_of)
    spine = tv_spine_quarterly(spark, source_dir, as_of)
    acc = inputs.accounts_at(spark, source_dir, grid)
    matched = acc.join(spine.select(*SPINE_KEY).hint("merge"), SPINE_KEY, "inner")
    return _with_unmatched(spine, matched, {"account_sub_type": "string"})


def bb_rate_as_of_monthly(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    """Speed, technology and line rental of each broadband/talk version at each month end."""
    grid = BB_MONTHLY.grid(as_of)
    pairs = bb_eligible_accounts(spark, source_dir, BB_MONTHLY, as_of)
    v = inputs.read_bb_talk_versions(spark, source_dir).join(pairs.hint("merge"), ["account_number", "portfolio_id"], "left_semi")
    rows = inputs.versions_at(v, grid, closed=True)
    rm = rate_map(spark, source_dir).withColumnRenamed("entitlement", "_m_entitlement")
    rows = rows.join(rm, (F.col("entitlement") == F.col("_m_entitlement")) & (F.col("event_dt") == F.col("effective_month")),
                     "left")
    zero = F.lit(0).cast(DEC)
    return rows.select(
        *SPINE_KEY, "subscription_id", "entitlement", "bb_speed_category", "bb_tech_category",
        F.col("speed").alias("bb_speed"),
        F.coalesce(F.when(upper_in("status_code", BB_ACTIVE), F.col("rate")).otherwise(zero), zero).cast(DEC)
        .alias("or_rental"))


def bridging_accounts_monthly(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    """Bridging-cohort accounts by the month end of their bridging week."""
    return bridging_accounts(spark, source_dir, "month")


def bridging_accounts_quarterly(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    """Bridging-cohort accounts by the quarter end of their bridging week."""
    return bridging_accounts(spark, source_dir, "quarter")


def minimum_terms(spark: SparkSession, source_dir: str) -> DataFrame:
    """Agreements with a minimum term, with its first day and the day it ends."""
    ag = read_table(spark, source_dir, "agreement_item", [
        "id", "subscription_id", "start_dt", "end_dt", "calculated_minimum_term_end_dt", "minimum_term_months"])
    return (ag.where(F.col("minimum_term_months") > 0)
            .withColumn("contract_start_date", utc_date("start_dt"))
            .withColumn("contract_end_date", F.coalesce(utc_date("end_dt"), utc_date("calculated_minimum_term_end_dt"))))


def contract_end_outlook(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    """Subscriptions leaving their minimum term in each coming month, as of the run date."""
    from revshift.functions.dates import today_utc
    import datetime as _dt
    a = today_utc() if as_of is None else (_dt.date.fromisoformat(as_of) if isinstance(as_of, str) else as_of)
    ag = minimum_terms(spark, source_dir).where(
        (F.col("contract_start_date") <= F.lit(a)) & (F.lit(a) < F.col("contract_end_date")))
    per_sub = ag.groupBy("subscription_id").agg(F.max("contract_end_date").alias("term_end"))
    return (per_sub.groupBy(F.last_day("term_end").alias("contract_end_month"))
            .agg(F.count(F.lit(1)).alias("subscriptions")))


def contracts_added_monthly(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    """Agreements starting within a month and still in force at its end."""
    grid = BB_MONTHLY.grid(as_of)
    ag = minimum_terms(spark, source_dir)
    k = grid.index_of(F.col("contract_start_date"))
    ag = ag.withColumn("_k", k).where((F.col("_k") >= 0) & (F.col("_k") < grid.size))
    ag = ag.withColumn("period_start", grid.period_start_of(F.col("_k"))).withColumn("event_dt", grid.event_dt_of(F.col("_k")))
    ag = ag.where((F.col("period_start") <= F.col("contract_start_date"))
                  & (F.col("contract_start_date") <= F.col("event_dt"))
                  & (F.col("event_dt") < F.col("contract_end_date")))
    return ag.select("id", "subscription_id", "period_start", "event_dt", "contract_start_date", "contract_end_date")


def tv_version_net_revenue_quarterly(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    """Rack rate, discounts and net revenue of every TV version at each quarter end, before dedupe."""
    grid = TV_QUARTERLY.grid(as_of)
    pairs = tv_eligible_accounts(spark, source_dir, TV_QUARTERLY, as_of)
    sub = inputs.read_versions(spark, source_dir, "subscription_tv", with_account_type=True)
    sub = sub.join(pairs.hint("merge"), ["account_number", "portfolio_id"], "left_semi")
    v = inputs.versions_at(sub, grid, closed=True)
    split = tv_offer_split_quarterly(spark, source_dir, as_of).drop("offer_rows")
    v = v.join(split.hint("merge"), ["account_number", "portfolio_id", "subscription_id", "event_dt"], "left")
    act = upper_in("status_code", TV_ACTIVE)
    zero = F.lit(0).cast(DEC)
    rack = F.when(act, F.coalesce(F.col("catalogue_product_price"), zero)).otherwise(zero).cast(DEC)
    ic = F.when(act, F.coalesce(F.col("in_contract_discount"), zero)).otherwise(zero).cast(DEC)
    sw = F.when(act, F.coalesce(F.col("software_offer"), zero)).otherwise(zero).cast(DEC)
    return v.select(*SPINE_KEY, "subscription_id", "effective_from_dt", flag(act).alias("active_flag"),
                    rack.alias("rack_rate"), ic.alias("in_contract_discount"), sw.alias("software_offer"),
                    (rack + ic + sw).cast(DEC).alias("net_revenue"))


def _each_month(pairs: DataFrame, monthly: DataFrame, grid: PeriodGrid, columns: list[str]) -> DataFrame:
    """Every pair at every month end, with the rows that ``monthly`` holds for its account there, or else nulls.

    Pairs meet an account's rows once, and only the months without any are spread
    from the grid: no join moves a row for each month.
    """
    pair = ["account_number", "portfolio_id"]
    monthly = monthly.where(grid.contains(F.col("event_dt")))
    found = pairs.join(monthly.hint("merge"), "account_number").select(*SPINE_KEY, *columns)
    known = monthly.groupBy("account_number").agg(F.collect_set("event_dt").alias("known"))
    ends = F.array(*(F.lit(end) for _, end in grid.periods())).cast("array<date>")
    rest = pairs.join(known.hint("merge"), "account_number", "left").select(
        *pair, F.explode(F.array_except(ends, F.coalesce("known", F.array().cast("array<date>")))).alias("event_dt"))
    return found.unionByName(rest, allowMissingColumns=True)


def tv_contact_enrich_monthly(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    """Monthly contact counters and sales routes on the monthly TV spine."""
    contacts = read_table(spark, source_dir, "contact_monthly", ["account_number", "event_dt"] + CONTACT_COLUMNS)
    return _each_month(tv_eligible_accounts(spark, source_dir, TV_MONTHLY, as_of), contacts, TV_MONTHLY.grid(as_of), CONTACT_COLUMNS)


def bb_customer_attrs_monthly(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    """Monthly customer attributes on the monthly broadband spine."""
    attrs = read_table(spark, source_dir, "customer_monthly", ["account_number", "event_dt"] + ATTRIBUTE_COLUMNS)
    return _each_month(bb_eligible_accounts(spark, source_dir, BB_MONTHLY, as_of), attrs, BB_MONTHLY.grid(as_of), ATTRIBUTE_COLUMNS)
