"""Broadband and talk revenue-change jobs (monthly, quarterly).

Same three stages as the TV jobs, on broadband, boost, talk and line-rental
holdings:

1. **Holdings** (``bb_base``): versions of eligible broadband accounts at each
   period end with agreement, speed/technology/rental from the product rate
   map, TV-funded, in-contract and other discounts, account sub-type and
   (monthly) customer attributes; ranked with ties kept; free talk dropped.
2. **Product facts**: line rental folded into broadband.
3. **Movement**: twenty ordered labels; the monthly job adds previous-year
   columns twelve rows back.

Histories meet by subscription or account, and only the result is spread onto
the grid (see :func:`revshift.plans.inputs.holdings_at`). They are dealt by
account before that, so all later steps by account find their rows in place.
Spark broadcasts the catalogue lookups (rate map, funded offers) while they are
small. The product ranking keeps ties.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from revshift.functions.dates import month_end, quarter_end, utc_date
from revshift.functions.rules import (
    BB_ACTIVE, BB_CHURNED, bb_movement, bb_product, bb_rack_rate, flag, upper_in,
)
from revshift.operators.dealing import deal, with_matches
from revshift.operators.dedupe import rank_one, window_rank
from revshift.operators.lookback import add_lags
from revshift.operators.periods import PeriodGrid
from revshift.plans import inputs
from revshift.plans.stages import kept
from revshift.sources.schemas import ATTRIBUTE_COLUMNS, SOURCE_SCHEMAS
from revshift.sources.shared import saved
from revshift.sources.tables import read_table

DEC = "decimal(18,2)"


@dataclass(frozen=True)
class BbOptions:
    grain: str
    monthly: bool = False
    grid_start: _dt.date = _dt.date(2018, 10, 1)
    report_start: _dt.date = _dt.date(2019, 1, 1)

    def grid(self, as_of=None) -> PeriodGrid:
        return PeriodGrid.of(self.grain, self.grid_start, as_of)


BB_MONTHLY = BbOptions("month", monthly=True)
BB_QUARTERLY = BbOptions("quarter")


def bb_eligible_accounts(spark: SparkSession, source_dir: str, opts: BbOptions, as_of=None) -> DataFrame:
    grid = opts.grid(as_of)
    bb = inputs.read_versions(spark, source_dir, "subscription_broadband")
    return inputs.eligible_pairs(inputs.bb_spine_test(bb), grid, closed=True)


def rate_map(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "product_rate_map",
                      ["entitlement", "effective_month", "bb_speed_category", "bb_tech_category", "speed", "rate"])


def funded_offer_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct funded offer ids as text, to match offer_detail_id exactly."""
    return (read_table(spark, source_dir, "funded_offer", ["offer_id"])
            .select(F.col("offer_id").cast("string").alias("funded_id")).distinct())


def bb_offers(spark: SparkSession, source_dir: str, grid: PeriodGrid, place: list[str] = inputs.PLACE) -> DataFrame:
    """Per subscription over time: TV-funded, in-contract and other discounts."""
    funded = funded_offer_ids(spark, source_dir)
    offers = inputs.live_offers(spark, source_dir)
    offers = offers.join(funded, offers["offer_detail_id"] == funded["funded_id"], "left")
    is_funded, ic = F.col("funded_id").isNotNull(), F.coalesce(F.col("in_contract_offer_flag"), F.lit(False))
    return inputs.offers_by_place(offers, grid, place, _fund=is_funded, _ic=~is_funded & ic, _sw=~is_funded & ~ic)


def bb_holdings(spark: SparkSession, source_dir: str, opts: BbOptions, as_of=None,
                holdings_from=None, accounts: DataFrame | None = None) -> DataFrame:
    """Priced broadband/talk holdings before ranking: one row per distinct key tuple, without customer attributes.

    ``holdings_from`` (a period start) limits the holdings to the period ends
    from it on; eligibility is still read over the whole grid. ``accounts``
    (one column, account_number) keeps only those accounts.
    """
    bb = inputs.read_versions(spark, source_dir, "subscription_broadband")
    eligible = inputs.eligible_pairs(inputs.bb_spine_test(bb), opts.grid(as_of), closed=True)
    if accounts is not None:
        eligible = eligible.join(accounts, ["account_number"], "left_semi")
    grid = opts.grid(as_of) if holdings_from is None else PeriodGrid.of(opts.grain, holdings_from, as_of)

    keys = ["account_number", "portfolio_id", "subscription_id", "subscription_created_dt", "history_order",
            "status", "status_code", "bundle", "entitlement", "sub_type", "product", "rack_rate", "_active"]
    v = inputs.read_bb_talk_versions(spark, source_dir)
    v = grid.span(v, F.col("from_date"), F.col("to_date"), closed=True).select(
        "account_number", "portfolio_id", "subscription_id", "subscription_created_dt", "history_order",
        "status", "status_code", F.col("catalogue_product_name").alias("bundle"), "entitlement", "sub_type",
        bb_product().alias("product"), bb_rack_rate().alias("rack_rate"),
        F.coalesce(upper_in("status_code", BB_ACTIVE), F.lit(False)).alias("_active"), "first", "last")
    # Versions that differ only in their dates are one holding where they overlap.
    v = inputs.by_key(v, keys, "held", [])
    rows = inputs.holdings_at(spark, source_dir, grid, v, eligible, bb_offers(spark, source_dir, grid, ["subscription_id"]), ["_fund", "_ic", "_sw"],
                              utc_date("created_dt"), with_period_start=True)

    rates = ["bb_speed_category", "bb_tech_category", "speed", "rate"]
    rm = rate_map(spark, source_dir).groupBy("entitlement", "effective_month", *rates).agg(F.count(F.lit(1)).alias("_mr"))
    rows = rows.withColumn("effective_month", F.last_day("event_dt")).join(rm, ["entitlement", "effective_month"], "left")

    zero, a = F.lit(0).cast(DEC), F.col("_active")
    mult = F.col("_mv") * F.col("_me") * F.coalesce("_mc", F.lit(1)) * F.coalesce("_mr", F.lit(1))

    def share(c):
        return F.when(a, (F.col(c) * mult).cast(DEC)).otherwise(zero)

    return rows.select(
        "account_number", "portfolio_id", "account_sub_type", "period_start",
        "event_dt", "subscription_id", "subscription_created_dt", "history_order", "status", "status_code",
        "bundle", "entitlement", "sub_type", "bb_speed_category", "bb_tech_category", F.col("speed").alias("bb_speed"),
        F.coalesce(F.when(a, F.col("rate")).otherwise(zero), zero).cast(DEC).alias("or_rental"),
        "product", F.col("c_created").alias("contract_created_dt"), F.col("c_start").alias("contract_start_date"),
        F.col("c_end").alias("contract_end_date"), flag(F.col("_mc").isNotNull() & a).alias("in_contract_flag"),
        flag(a).alias("active_flag"),
        flag(upper_in("status_code", BB_CHURNED)).alias("churned_flag"),
        "rack_rate",
        share("_fund").alias("tvfbbo"),
        share("_ic").alias("in_contract_discount"),
        share("_sw").alias("software_offer"),
    )


def _with_attributes(holdings: DataFrame, spark: SparkSession, source_dir: str) -> DataFrame:
    """Add the customer attributes of the month; repeated rows multiply discounts, as every other joined row does."""
    month = ["account_number", "event_dt"]
    attributes = deal(read_table(spark, source_dir, "customer_monthly", [*month, *ATTRIBUTE_COLUMNS]), "account_number")
    attributes = attributes.groupBy(*month, *ATTRIBUTE_COLUMNS).agg(F.count(F.lit(1)).alias("_ma"))
    out = with_matches(holdings, attributes, "account_number", ["event_dt"])
    out = out.withColumns({c: (F.col(c) * F.coalesce("_ma", F.lit(1))).cast(DEC) for c in ("tvfbbo", "in_contract_discount", "software_offer")})
    at = holdings.columns.index("period_start") + 1
    return out.select(*holdings.columns[:at], *ATTRIBUTE_COLUMNS, *holdings.columns[at:])


BASE_LAGS = {"prev_rack": "rack_rate", "prev_bundle": "bundle", "prev_entitlement": "entitlement"}


def bb_base_unlagged(spark: SparkSession, source_dir: str, opts: BbOptions, as_of=None,
                     holdings_from=None, accounts: DataFrame | None = None) -> DataFrame:
    """Ranked holdings with the contract-added flag, before the look-backs."""
    h = bb_holdings(spark, source_dir, opts, as_of, holdings_from, accounts)
    cols = h.columns
    ranked = window_rank(h, ["account_number", "event_dt", "subscription_id"],
                         [("contract_created_dt", True), ("contract_end_date", True), ("contract_start_date", False)],
                         "_rk_contract", fn="rank")
    ranked = ranked.where(F.col("product").isNotNull())
    ranked = ranked.withColumn("_talk_first", flag((F.col("product") == "Talk") & upper_in("status_code", BB_ACTIVE)))
    kept = rank_one(ranked, ["account_number", "event_dt", "product"],
                    [("_talk_first", True), ("subscription_created_dt", True), ("history_order", True)])
    kept = kept.where(F.col("_rk_contract") == 1)
    free_talk = (F.col("product") == "Talk") & (F.col("rack_rate") == 0) & upper_in("status_code", BB_ACTIVE)
    kept = kept.where(~F.coalesce(free_talk, F.lit(False)))
    kept = kept.withColumn("contract_added",
                           flag(F.col("contract_start_date").between(F.col("period_start"), F.col("event_dt"))))
    kept = kept.select(*cols, "contract_added")
    return _with_attributes(kept, spark, source_dir) if opts.monthly else kept


def bb_base_lags(unlagged: DataFrame) -> DataFrame:
    """Previous rack rate, bundle and entitlement of each account and product series."""
    return add_lags(unlagged, ["account_number", "product"], BASE_LAGS)


def bb_base(spark: SparkSession, source_dir: str, opts: BbOptions, as_of=None) -> DataFrame:
    """The first written table of a broadband job."""
    return bb_base_lags(bb_base_unlagged(spark, source_dir, opts, as_of))


def bridging_accounts(spark: SparkSession, source_dir: str, grain: str) -> DataFrame:
    """Distinct (account, period end) of the offer-end bridging cohort."""
    b = read_table(spark, source_dir, "bridging_cohort", ["account_number", "eow", "cohort_2", "weeks_rel_eoo"])
    end = month_end("eow") if grain == "month" else quarter_end("eow")
    return (deal(b, "account_number").where(F.col("cohort_2").isin(1, 3) & (F.col("weeks_rel_eoo") == 0))
            .select("account_number", end.alias("event_dt")).distinct())


def bb_line_state(base: DataFrame, opts: BbOptions) -> DataFrame:
    cols = ["account_number", "portfolio_id", "event_dt",
            F.col("contract_added").alias("bb_contract_added"),
            F.col("in_contract_flag").alias("bb_in_contract_flag"),
            F.col("active_flag").alias("bb_active_flag"),
            F.col("churned_flag").alias("bb_churned_flag"),
            F.col("contract_end_date").alias("bb_contract_end_date"),
            "bb_speed_category", "bb_tech_category", "bb_speed"]
    if opts.monthly:
        cols += ATTRIBUTE_COLUMNS
    line = base.where(F.col("product") == "BB").select(*cols)
    # Holdings can tie, for example on repeated rate-map keys; one of them stands for the line.
    keys, first = ["account_number", "portfolio_id", "event_dt"], ["bb_active_flag", "bb_in_contract_flag", "bb_contract_end_date"]
    order = [F.col(c).desc_nulls_last() for c in first + [c for c in line.columns if c not in keys + first]]
    return line.withColumn("_rn", F.row_number().over(Window.partitionBy(*keys).orderBy(*order))).where("_rn = 1").drop("_rn")


def bb_product_facts(base: DataFrame) -> DataFrame:
    """Facts per account, date and product; line rental counts as broadband.

    Flags and contract dates come from the non-rental rows only.
    """
    lr = F.col("product") == "LR"
    folded = base.withColumn("_is_lr", lr).withColumn(
        "product", F.when(F.col("product").isin("BB", "LR"), F.lit("BB")).otherwise(F.col("product")))

    def masked(c):
        return F.max(F.when(F.col("_is_lr"), F.lit(None)).otherwise(F.col(c))).alias(c)

    return folded.groupBy("account_number", "portfolio_id", "account_sub_type", "event_dt", "product").agg(
        masked("contract_start_date"), masked("contract_end_date"), masked("in_contract_flag"),
        masked("contract_added"), masked("active_flag"),
        F.sum("rack_rate").cast(DEC).alias("rack_rate"),
        F.max(flag((F.col("rack_rate") > F.col("prev_rack")) & (F.col("entitlement") == F.col("prev_entitlement"))
                   & ~F.col("_is_lr"))).alias("PINC_flag"),
        F.sum("in_contract_discount").cast(DEC).alias("in_contract_discount"),
        F.sum("tvfbbo").cast(DEC).alias("tvfbbo"),
        F.sum("software_offer").cast(DEC).alias("software_offer"),
        F.sum("or_rental").cast(DEC).alias("or_rental"),
        F.sum(F.col("rack_rate") + F.col("in_contract_discount") + F.col("software_offer") + F.col("tvfbbo"))
        .cast(DEC).alias("net_revenue"),
    )


PREVIOUS_YEAR_LAGS = {"prev_year_nr": "net_revenue", "prev_year_tvfbbo": "tvfbbo",
                      "prev_year_or_rental": "or_rental", "prev_year_bb_movement": "bb_movement"}


def add_previous_year(res: DataFrame) -> DataFrame:
    """Values twelve rows back in each account's series of reported rows."""
    return add_lags(res, ["account_number"], PREVIOUS_YEAR_LAGS, offset=12)


def bb_revenue_change_from_base(spark: SparkSession, source_dir: str, base: DataFrame, opts: BbOptions,
                                previous_year: bool = True) -> DataFrame:
    base = deal(base, "account_number")
    line = bb_line_state(base, opts)
    facts = bb_product_facts(base)
    prod_lags = {f"prev_{c}": c for c in ["in_contract_flag", "active_flag", "rack_rate", "in_contract_discount",
                                          "tvfbbo", "software_offer", "or_rental", "net_revenue", "contract_end_date"]}
    products = add_lags(facts, ["account_number", "product"], prod_lags)
    acc_lags = {f"prev_bb_{c}": f"bb_{c}" for c in ["in_contract_flag", "active_flag", "churned_flag",
                                                  "contract_end_date", "speed_category", "tech_category", "speed"]}
    if opts.monthly:
        acc_lags.update({f"prev_{c}": c for c in ATTRIBUTE_COLUMNS})
    lines = add_lags(line, ["account_number"], acc_lags)
    bridged = bridging_accounts(spark, source_dir, opts.grain).withColumn("bridged_account", F.col("account_number"))

    j = with_matches(products, lines, "account_number", ["portfolio_id", "event_dt"])
    j = with_matches(j, bridged, "account_number", ["event_dt"])
    j = j.withColumn("bb_movement", bb_movement())

    def z(c):
        return F.coalesce(F.col(c), F.lit(0))

    def zd(c):
        return F.coalesce(F.col(c), F.lit(0).cast(DEC)).cast(DEC)

    out = [F.col(c) for c in facts.columns]
    out += [z(c).alias(c) for c in ["bb_in_contract_flag", "bb_contract_added", "bb_active_flag", "bb_churned_flag",
                                    "prev_in_contract_flag", "prev_active_flag"]]
    out += [zd(c).alias(c) for c in ["prev_rack_rate", "prev_in_contract_discount", "prev_tvfbbo",
                                     "prev_software_offer", "prev_or_rental", "prev_net_revenue"]]
    out += [z(c).alias(c) for c in ["prev_bb_in_contract_flag", "prev_bb_active_flag", "prev_bb_churned_flag"]]
    if opts.monthly:
        out += [F.coalesce(F.col(c), F.col(f"prev_{c}")).alias(c) for c in ATTRIBUTE_COLUMNS]
    out += [F.col(c) for c in ["bb_speed_category", "bb_tech_category", "bb_speed", "prev_bb_speed_category",
                               "prev_bb_tech_category", "prev_bb_speed"]]
    out.append((zd("net_revenue") - zd("prev_net_revenue")).cast(DEC).alias("nr_delta"))
    out.append(F.col("bb_movement"))
    res = j.select(*out)
    res = res.where(((F.col("bb_active_flag") == 1) | (F.col("prev_bb_active_flag") == 1))
                    & (F.col("event_dt") >= F.lit(opts.report_start)))
    if opts.monthly and previous_year:
        res = add_previous_year(res)
    return res


def bb_revenue_change(spark: SparkSession, source_dir: str, opts: BbOptions, as_of=None) -> DataFrame:
    """The whole job, from the session's base table."""
    return bb_revenue_change_from_base(spark, source_dir, kept_bb_base(spark, source_dir, opts, as_of), opts)


def kept_bb_base(spark: SparkSession, source_dir: str, opts: BbOptions, as_of=None) -> DataFrame:
    """The base table, made once in a session for the job and all reports on it."""
    tables, name = [t for t in SOURCE_SCHEMAS if t not in ("subscription_tv", "contact_monthly")], f"bb_base_{opts.grain}"
    return kept(spark, name, source_dir, tables, lambda: saved(bb_base(spark, source_dir, opts, as_of)), opts, opts.grid(as_of))


# ------------------------------------------------------------ registered queries

def bb_revenue_change_monthly(spark, source_dir, as_of=None):
    """Monthly broadband and talk job, with previous-year columns."""
    return bb_revenue_change(spark, source_dir, BB_MONTHLY, as_of)


def bb_revenue_change_quarterly(spark, source_dir, as_of=None):
    """Quarterly broadband and talk job."""
    return bb_revenue_change(spark, source_dir, BB_QUARTERLY, as_of)


def bb_base_monthly(spark, source_dir, as_of=None):
    return bb_base(spark, source_dir, BB_MONTHLY, as_of)


def bb_base_quarterly(spark, source_dir, as_of=None):
    return bb_base(spark, source_dir, BB_QUARTERLY, as_of)
