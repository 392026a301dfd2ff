"""TV revenue-change jobs (monthly, quarterly, weekly).

Three stages, as a data team runs them:

1. **Holdings** -- every TV subscription version of an eligible account at
   each period end, with its contract, discounts and account sub-type,
   grouped and deduplicated to one priced holding per account, period end,
   product and sub-product (``tv_base``).
2. **Product facts** -- one row per account, period end and product with
   contract dates, flags, rack rate, discounts and net revenue.
3. **Movement** -- facts compared with the previous row of the series and
   labelled (``tv_movement``, ``product_movement``).

The grains differ in a few switches, carried by :class:`TvOptions`:
the monthly job is base-TV-only and active-only, excludes a version's end
day, sums the rack rate over joined offer rows (so two offers double it),
adds contact counters, a date-based contract flag and portfolio columns.

Scale notes: no range join and no accounts x periods cross join. Versions,
agreements, offers and account versions meet by subscription or account, and
only their result is spread onto the grid ends; the repeat factor that joins of
monthly rows would have produced is restored exactly by row counts. Rows are dealt
by account before they are spread, so all later steps by account find them in place.
Accounts with very many versions are dealt over several tasks until few rows are left.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from revshift.functions.rules import (
    TV_ACTIVE, TV_CHURNED, flag, product_movement, tv_bundle_category, tv_movement,
    tv_product, tv_sub_product, upper_in,
)
from revshift.operators.dealing import deal, with_matches
from revshift.operators.dedupe import top_one, window_rank
from revshift.operators.lookback import add_lags
from revshift.operators.periods import PeriodGrid
from revshift.plans import inputs
from revshift.plans.stages import kept
from revshift.sources.schemas import COUNTER_COLUMNS, ROUTE_COLUMNS
from revshift.sources.shared import saved
from revshift.sources.tables import read_table

DEC = "decimal(18,2)"


@dataclass(frozen=True)
class TvOptions:
    grain: str
    monthly: bool = False
    grid_start: _dt.date = _dt.date(2019, 9, 1)
    report_start: _dt.date = _dt.date(2020, 1, 1)

    def grid(self, as_of=None) -> PeriodGrid:
        return PeriodGrid.of(self.grain, self.grid_start, as_of)

    @property
    def closed(self) -> bool:
        # The monthly job excludes the day a version ends; the others include it.
        return not self.monthly


TV_MONTHLY = TvOptions("month", monthly=True)
TV_QUARTERLY = TvOptions("quarter")
TV_WEEKLY = TvOptions("week")

CONTACT_COLUMNS = ROUTE_COLUMNS + COUNTER_COLUMNS

# Order of the first choice: newest subscription, then latest version.
_VERSION_ORDER = [("subscription_created_dt", True), ("history_order", True),
                  ("effective_from_dt", True), ("effective_to_dt", True)]
# Order of the contract choice: newest agreement, latest end, earliest start.
_CONTRACT_ORDER = [("contract_created_dt", True), ("contract_end_date", True), ("contract_start_date", False)]
_TAIL = [("account_type", True), ("account_sub_type", True), ("portfolio_id", True)]


def tv_eligible_accounts(spark: SparkSession, source_dir: str, opts: TvOptions, as_of=None) -> DataFrame:
    grid = opts.grid(as_of)
    sub = inputs.read_versions(spark, source_dir, "subscription_tv", with_account_type=True)
    return inputs.eligible_pairs(inputs.tv_spine_test(sub), grid, opts.closed)


def tv_offers(spark: SparkSession, source_dir: str, grid: PeriodGrid, place: list[str] = inputs.PLACE) -> DataFrame:
    """Per subscription over time: in-contract and other discounts."""
    ic = F.coalesce(F.col("in_contract_offer_flag"), F.lit(False))
    return inputs.offers_by_place(inputs.live_offers(spark, source_dir), grid, place, _ic=ic, _sw=~ic)


def tv_holdings(spark: SparkSession, source_dir: str, opts: TvOptions, as_of=None,
                holdings_from=None, crowded: bool | None = None) -> DataFrame:
    """Priced holdings before deduplication: one row per distinct key tuple, without contacts.

    ``holdings_from`` (a period start) limits the holdings to the period ends
    from it on, while eligibility is still read over the whole grid; an
    incremental refresh uses it to price only the newest period.

    The job joins versions, agreements and account versions and groups the
    result on every non-summed column. Here each side is first reduced to
    distinct key tuples with a repeat count, so the joined rows are already
    distinct; ``mult`` (the product of the side counts) restores exactly the sums
    the group-by over repeated rows gives.

    ``crowded`` limits them to accounts with very many versions, or to all others.
    The former come in parts, numbered ``_part``, that hold whole subscriptions.
    """
    sub = inputs.read_versions(spark, source_dir, "subscription_tv", with_account_type=True)
    if crowded is not None:
        sub = sub.join(F.broadcast(inputs.crowded_accounts(sub)), "account_number", "left_semi" if crowded else "left_anti")
    eligible = inputs.eligible_pairs(inputs.tv_spine_test(sub), opts.grid(as_of), opts.closed)
    grid = opts.grid(as_of) if holdings_from is None else PeriodGrid.of(opts.grain, holdings_from, as_of)
    versions = inputs.tv_spine_test(sub) if opts.monthly else sub

    # A null status is not active (and must not drop the row when splitting).
    active = F.coalesce(upper_in("status_code", TV_ACTIVE), F.lit(False))
    zero = F.lit(0).cast(DEC)
    vkeys = ["account_number", "portfolio_id", "account_type", "subscription_id", "subscription_created_dt",
             "effective_from_dt", "effective_to_dt", "history_order", "status", "status_code", "bundle",
             "entitlement", "sub_type", "sub_product", "product", "_active"]
    v = grid.span(deal(versions, "subscription_id"), F.col("from_date"), F.col("to_date"), opts.closed).select(
        *[c for c in versions.columns if c != "catalogue_product_name"], "first", "last",
        F.col("catalogue_product_name").alias("bundle"),
        tv_sub_product(monthly=opts.monthly).alias("sub_product"),
        tv_product(monthly=opts.monthly).alias("product"),
        active.alias("_active"),
    ).withColumn("_rack", F.when(F.col("_active"), F.coalesce(F.col("catalogue_product_price"), zero)).otherwise(zero))
    # The monthly job sums the rack rate over joined rows; the price is not a
    # key there, so repeated versions add their prices.
    price = [] if opts.monthly else ["_rack"]
    v = v.groupBy(*vkeys, *price, "first", "last").agg(F.count(F.lit(1)).alias("n"), *([F.sum("_rack").alias("_rack")] if opts.monthly else []))
    v = v.select(*vkeys, "_rack", F.array(F.struct("first", "last", "n")).alias("held"))

    rows = inputs.holdings_at(spark, source_dir, grid, v, eligible, tv_offers(spark, source_dir, grid, ["subscription_id"]), ["_ic", "_sw"], F.col("created_dt"),
                              parts=int(spark.conf.get("spark.sql.shuffle.partitions")) if crowded else 0)

    a = F.col("_active")
    keys = ["account_number", "portfolio_id", "account_type", "account_sub_type", "event_dt",
            "subscription_id", "subscription_created_dt", "effective_from_dt", "effective_to_dt",
            "history_order", "status", "status_code", "bundle", "entitlement", "sub_type", "sub_product", "product"]
    joined = F.coalesce(F.col("_mc"), F.lit(1)) * F.col("_me")
    if opts.monthly:
        # Each key tuple stands for mult x max(1, offers) joined rows.
        rack = (F.col("_rack") * joined * F.greatest(F.col("n_offers"), F.lit(1))).cast(DEC)
    else:
        rack = F.col("_rack").cast(DEC)
    return rows.select(
        *keys, *["_part"] if crowded else [],
        F.col("c_created").alias("contract_created_dt"),
        F.col("c_start").alias("contract_start_date"),
        F.col("c_end").alias("contract_end_date"),
        flag(F.col("_mc").isNotNull() & a).alias("in_contract_flag"),
        flag(a).alias("active_flag"),
        flag(upper_in("status_code", TV_CHURNED)).alias("churned_flag"),
        rack.alias("rack_rate"),
        *(F.when(a, (F.col(c) * F.col("_mv") * joined).cast(DEC)).otherwise(zero).alias(name)
          for name, c in (("in_contract_discount", "_ic"), ("software_offer", "_sw"))),
    )


def _with_contract_rank(holdings: DataFrame) -> DataFrame:
    """Holdings of a known product, numbered within their subscription and date by contract."""
    part = [c for c in holdings.columns if c == "_part"]
    tail_rest = [(c, True) for c in holdings.columns if c not in {k for k, _ in _VERSION_ORDER + _CONTRACT_ORDER + _TAIL}
                 and c not in ("account_number", "event_dt", "subscription_id", *part)]
    ranked = window_rank(holdings, [*part, "account_number", "event_dt", "subscription_id"],
                         _CONTRACT_ORDER + _VERSION_ORDER + _TAIL + tail_rest, "_rn_contract")
    return ranked.where(F.col("product").isNotNull())


def chosen_holdings(spark: SparkSession, source_dir: str, opts: TvOptions, as_of=None, holdings_from=None) -> DataFrame:
    """One holding per (account, date, product, sub-product) and per (account, date, subscription).

    Both choices are made on the same rows; a holding is kept only when it
    wins both. An account with very many versions first has its product choice
    made in each part of its subscriptions, so only a few rows of it ever meet.
    """
    ranked, crowded = (_with_contract_rank(tv_holdings(spark, source_dir, opts, as_of, holdings_from, c)) for c in (False, True))
    one, order = ["account_number", "event_dt", "product", "sub_product"], _VERSION_ORDER + _CONTRACT_ORDER + [("subscription_id", True)] + _TAIL
    crowded = deal(top_one(crowded, ["_part", *one], order).drop("_part"), "account_number")
    best = top_one(ranked.unionByName(crowded), one, order)
    return best.where(F.col("_rn_contract") == 1).drop("_rn_contract")


BASE_LAGS = {"prev_rack": "rack_rate", "prev_bundle": "bundle"}


def tv_base_unlagged(spark: SparkSession, source_dir: str, opts: TvOptions, as_of=None,
                     holdings_from=None) -> DataFrame:
    """Deduplicated holdings, before the look-backs of the base table."""
    kept = chosen_holdings(spark, source_dir, opts, as_of, holdings_from)
    return _with_contacts(kept, spark, source_dir) if opts.monthly else kept


def _with_contacts(holdings: DataFrame, spark: SparkSession, source_dir: str) -> DataFrame:
    """Add each account's contacts of the month to its chosen holdings.

    Of several different rows for one month the greatest counts. Repeated ones
    multiply the amounts, as every other joined row does.
    """
    month = ["account_number", "event_dt"]
    contacts = deal(read_table(spark, source_dir, "contact_monthly", [*month, *CONTACT_COLUMNS]), "account_number")
    contacts = contacts.groupBy(*month, *CONTACT_COLUMNS).agg(F.count(F.lit(1)).alias("_mg"))
    contacts = top_one(contacts, month, [(c, True) for c in CONTACT_COLUMNS])
    out = with_matches(holdings, contacts, "account_number", ["event_dt"])
    return out.withColumns({c: (F.col(c) * F.coalesce("_mg", F.lit(1))).cast(DEC) for c in ("rack_rate", "in_contract_discount", "software_offer")}).drop("_mg")


def tv_base_columns(opts: TvOptions) -> list[str]:
    order = ["account_number", "portfolio_id", "account_type", "account_sub_type", "event_dt",
             "subscription_id", "subscription_created_dt", "effective_from_dt", "effective_to_dt",
             "history_order", "status", "status_code", "bundle", "entitlement", "sub_type"]
    if opts.monthly:
        order += CONTACT_COLUMNS
    order += ["sub_product", "product", "contract_created_dt", "contract_start_date", "contract_end_date",
              "in_contract_flag", "active_flag", "churned_flag", "rack_rate", "in_contract_discount",
              "software_offer", "prev_rack", "prev_bundle"]
    return order


def tv_base_lags(unlagged: DataFrame, opts: TvOptions) -> DataFrame:
    """Previous rack rate and bundle of each account and product series."""
    return add_lags(unlagged, ["account_number", "product"], BASE_LAGS).select(*tv_base_columns(opts))


def tv_base(spark: SparkSession, source_dir: str, opts: TvOptions, as_of=None) -> DataFrame:
    """The first written table of a TV job: deduplicated holdings with look-backs."""
    return tv_base_lags(tv_base_unlagged(spark, source_dir, opts, as_of), opts)


def tv_base_state(base: DataFrame, opts: TvOptions) -> DataFrame:
    """Account state from the base-TV holding at each period end."""
    cols = [
        "account_number", "portfolio_id", "account_type", "event_dt",
        tv_bundle_category().alias("tv_bundle_category"),
        F.col("in_contract_flag").alias("tv_in_contract_flag"),
        F.col("active_flag").alias("tv_active_flag"),
        F.col("churned_flag").alias("tv_churned_flag"),
    ]
    if opts.monthly:
        cols.append(F.col("contract_start_date").alias("tv_contract_start_date"))
    cols.append(F.col("contract_end_date").alias("tv_contract_end_date"))
    if opts.monthly:
        cols.append(flag(F.col("event_dt").between(F.col("contract_start_date"), F.col("contract_end_date")))
                    .alias("tv_in_contract_flag_v2"))
    return base.where(F.col("product") == "Base TV").select(*cols)


def _portfolio_sums(opts: TvOptions) -> dict[str, Column]:
    sums = {
        "tv_soip_flag": F.max(flag((F.col("tv_active_flag") == 1) & (F.upper(F.col("account_type")) == "SOIP"))),
        "tv_any_active_flag": F.max("tv_active_flag"),
    }
    return sums | ({"tv_bundle_category_portfolio": F.max("tv_bundle_category")} if opts.monthly else {})


def tv_portfolio_state(base: DataFrame, opts: TvOptions) -> DataFrame:
    """Portfolio roll-up per period end: any IP-TV, any active base, greatest category."""
    sums = _portfolio_sums(opts)
    return tv_base_state(base, opts).groupBy("portfolio_id", "event_dt").agg(*(s.alias(name) for name, s in sums.items()))


def tv_product_facts(base: DataFrame, opts: TvOptions) -> DataFrame:
    """One row per account, portfolio, account type and sub-type, period end and product."""
    keys = ["account_number", "portfolio_id", "account_type", "account_sub_type", "event_dt", "product"]
    if opts.monthly:
        keys += CONTACT_COLUMNS
    return base.groupBy(*keys).agg(
        F.max("contract_start_date").alias("contract_start_date"),
        F.max("contract_end_date").alias("contract_end_date"),
        F.max("in_contract_flag").alias("in_contract_flag"),
        F.max("active_flag").alias("active_flag"),
        F.sum("rack_rate").cast(DEC).alias("rack_rate"),
        F.max(flag((F.col("rack_rate") > F.col("prev_rack")) & (F.col("bundle") == F.col("prev_bundle")))).alias("PINC_flag"),
        F.sum("in_contract_discount").cast(DEC).alias("in_contract_discount"),
        F.sum("software_offer").cast(DEC).alias("software_offer"),
        F.sum(F.col("rack_rate") + F.col("in_contract_discount") + F.col("software_offer")).cast(DEC).alias("net_revenue"),
    )


def tv_revenue_change_from_base(base: DataFrame, opts: TvOptions) -> DataFrame:
    """Stages 2 and 3 on a written (or planned) TV base table."""
    base = deal(base, "account_number")
    state = tv_base_state(base, opts)
    facts = tv_product_facts(base, opts)

    prod_lags = {f"prev_{c}": c for c in ["in_contract_flag", "active_flag", "rack_rate", "in_contract_discount",
                                          "software_offer", "net_revenue", "contract_end_date"]}
    if opts.monthly:
        prod_lags.update({f"prev_{c}": c for c in CONTACT_COLUMNS})
    products = add_lags(facts, ["account_number", "product"], prod_lags)
    if opts.monthly:
        products = add_lags(products, ["portfolio_id"], {"prev_net_revenue_portfolio": "net_revenue"})

    acc_lags = {"prev_tv_bundle_category": "tv_bundle_category", "prev_tv_in_contract_flag": "tv_in_contract_flag"}
    if opts.monthly:
        acc_lags["prev_tv_in_contract_flag_v2"] = "tv_in_contract_flag_v2"
    acc_lags.update({"prev_tv_active_flag": "tv_active_flag", "prev_tv_churned_flag": "tv_churned_flag",
                     "prev_tv_contract_end_date": "tv_contract_end_date"})
    if opts.monthly:
        acc_lags["prev_tv_contract_start_date"] = "tv_contract_start_date"
    look_acc = deal(add_lags(state, ["account_number"], acc_lags), "portfolio_id")
    same_end = Window.partitionBy("portfolio_id", "event_dt")
    look_acc = look_acc.select("*", *(s.over(same_end).alias(name) for name, s in _portfolio_sums(opts).items()))
    port_lags = {}
    if opts.monthly:
        port_lags["prev_tv_bundle_category_portfolio"] = "tv_bundle_category_portfolio"
    port_lags.update({"prev_tv_soip_flag": "tv_soip_flag", "prev_tv_any_active_flag": "tv_any_active_flag"})
    look_acc = add_lags(look_acc, ["portfolio_id"], port_lags)
    j = with_matches(products, deal(look_acc.drop("account_type"), "account_number"), "account_number", ["portfolio_id", "event_dt"])
    # Report window and live rows, read on the raw flags; the account totals
    # below are taken after this filter. It leaves out accounts without a base pack.
    j = j.where(((F.col("tv_active_flag") == 1) | (F.col("prev_tv_active_flag") == 1))
                & (F.col("event_dt") >= F.lit(opts.report_start)))

    contract_flag = "tv_in_contract_flag_v2" if opts.monthly else "tv_in_contract_flag"
    j = j.withColumn("tv_movement", tv_movement(contract_flag)).withColumn("product_movement", product_movement())

    def z(c):
        return F.coalesce(F.col(c), F.lit(0))

    def zd(c):
        return F.coalesce(F.col(c), F.lit(0).cast(DEC)).cast(DEC)

    nr_delta = (zd("net_revenue") - zd("prev_net_revenue")).cast(DEC)
    w_acc = Window.partitionBy("account_number", "event_dt")
    is_base = F.col("product") == "Base TV"

    out = [F.col(c) for c in facts.columns]
    out.append(F.col("tv_bundle_category"))
    if opts.monthly:
        out.append(F.col("tv_bundle_category_portfolio"))
    out.append(z("tv_in_contract_flag").alias("tv_in_contract_flag"))
    if opts.monthly:
        out.append(z("tv_in_contract_flag_v2").alias("tv_in_contract_flag_v2"))
    out += [z(c).alias(c) for c in ["tv_active_flag", "tv_churned_flag", "tv_soip_flag", "tv_any_active_flag"]]
    out.append(F.col("prev_tv_bundle_category"))
    if opts.monthly:
        out.append(F.col("prev_tv_bundle_category_portfolio"))
    out += [z("prev_in_contract_flag").alias("prev_in_contract_flag"), z("prev_active_flag").alias("prev_active_flag")]
    out += [zd(c).alias(c) for c in ["prev_rack_rate", "prev_in_contract_discount", "prev_software_offer", "prev_net_revenue"]]
    if opts.monthly:
        out.append(zd("prev_net_revenue_portfolio").alias("prev_net_revenue_portfolio"))
        out += [F.col(f"prev_{c}") for c in ROUTE_COLUMNS]
        out += [z(f"prev_{c}").alias(f"prev_{c}") for c in COUNTER_COLUMNS]
    out.append(z("prev_tv_in_contract_flag").alias("prev_tv_in_contract_flag"))
    if opts.monthly:
        out.append(z("prev_tv_in_contract_flag_v2").alias("prev_tv_in_contract_flag_v2"))
    out += [z(c).alias(c) for c in ["prev_tv_active_flag", "prev_tv_churned_flag", "prev_tv_soip_flag", "prev_tv_any_active_flag"]]
    out.append(nr_delta.alias("nr_delta"))
    if opts.monthly:
        out.append((zd("net_revenue") - zd("prev_net_revenue_portfolio")).cast(DEC).alias("nr_delta_portfolio"))
    out += [
        F.when(is_base, F.sum(zd("net_revenue")).over(w_acc)).cast(DEC).alias("net_revenue_all_products"),
        F.when(is_base, F.sum(zd("prev_net_revenue")).over(w_acc)).cast(DEC).alias("prev_net_revenue_all_products"),
        F.when(is_base, F.sum(nr_delta).over(w_acc)).cast(DEC).alias("nr_delta_all_products"),
        F.col("tv_movement"), F.col("product_movement"),
    ]
    return j.select(*out)


def tv_revenue_change(spark: SparkSession, source_dir: str, opts: TvOptions, as_of=None) -> DataFrame:
    """The whole job, from the session's base table."""
    return tv_revenue_change_from_base(kept_tv_base(spark, source_dir, opts, as_of), opts)


def kept_tv_base(spark: SparkSession, source_dir: str, opts: TvOptions, as_of=None) -> DataFrame:
    """The base table, made once in a session for the job and all reports on it."""
    tables, name = ["subscription_tv", "agreement_item", "offer_history", "account_history", "contact_monthly"], f"tv_base_{opts.grain}"
    return kept(spark, name, source_dir, tables, lambda: saved(tv_base(spark, source_dir, opts, as_of)), opts, opts.grid(as_of))


# ------------------------------------------------------------ registered queries

def tv_revenue_change_quarterly(spark, source_dir, as_of=None):
    """Quarterly TV job: every TV product at quarter ends, labelled against the previous quarter."""
    return tv_revenue_change(spark, source_dir, TV_QUARTERLY, as_of)


def tv_revenue_change_monthly(spark, source_dir, as_of=None):
    """Monthly TV job: active base-TV holdings at month ends with contact counters."""
    return tv_revenue_change(spark, source_dir, TV_MONTHLY, as_of)


def tv_revenue_change_weekly(spark, source_dir, as_of=None):
    """Weekly TV job: the quarterly job on Saturday week ends."""
    return tv_revenue_change(spark, source_dir, TV_WEEKLY, as_of)


def tv_base_quarterly(spark, source_dir, as_of=None):
    return tv_base(spark, source_dir, TV_QUARTERLY, as_of)


def tv_base_monthly(spark, source_dir, as_of=None):
    return tv_base(spark, source_dir, TV_MONTHLY, as_of)


def tv_base_weekly(spark, source_dir, as_of=None):
    return tv_base(spark, source_dir, TV_WEEKLY, as_of)
