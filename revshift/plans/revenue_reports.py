"""What customers are worth: by line technology, segment, package and contract, and in the year to come.

Every report reads the stored subscription revenue (``subscription_revenue``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from revshift.functions.dates import utc_date
from revshift.functions.rules import tv_bundle_category
from revshift.operators.dealing import deal
from revshift.operators.periods import PeriodGrid
from revshift.plans import inputs
from revshift.plans.asof import minimum_terms
from revshift.plans.bb import rate_map
from revshift.plans.series import SUBSCRIPTION, all_cells, at_step, months, placed, spans_of
from revshift.plans.subscription_revenue import DEC, SOURCES, month_grid, revenue_rows, revenue_spans
from revshift.sources.tables import read_table

SEGMENTS = ["customer_affluence", "customer_income_band", "customer_age_band"]
OUTCOMES = ["renewed", "no contract", "left"]
#: Months that the outlook covers, and months before it whose losses set the rate of leaving.
OUTLOOK_MONTHS = 12


def _with_month_before(states: DataFrame, grid: PeriodGrid, *columns: str) -> DataFrame:
    """Each account's ``columns`` at a month end as ``after``, and at the one before as ``before``.

    ``states`` has one row for each account and month ``k`` that the account is
    held in. An account also gets a row in the month after its last; what is
    missing is null.
    """
    both = states.select("account_number", F.struct(*columns).alias("state"), F.explode(F.array("k", F.col("k") + 1)).alias("at"), "k")
    here = F.col("at") == F.col("k")
    return (both.where(F.col("at").between(1, grid.size - 1)).groupBy("account_number", F.col("at").alias("k"))
            .agg(F.max(F.when(~here, F.col("state"))).alias("before"), F.max(F.when(here, F.col("state"))).alias("after")))


def broadband_margin(revenue: DataFrame, rates: DataFrame) -> DataFrame:
    """Revenue, wholesale line rental and losses of broadband and talk customers, by the technology of their fastest line.

    ``rates`` holds each item's line rental by month. Of several rows for one
    month the dearest counts, so that repeated rows change nothing.
    """
    tech = F.upper("bb_tech_category").alias("tech")
    rates = (rates.groupBy(F.col("entitlement").alias("item"), F.col("effective_month").alias("event_dt"))
             .agg(F.max(F.struct("rate", "speed", tech)).alias("line")).select("item", "event_dt", "line.*"))
    rows = revenue.where(F.col("source").isin("broadband", "talk")).join(rates, ["item", "event_dt"], "left")
    fastest = F.max(F.when(F.col("tech").isNotNull(), F.struct("speed", "tech")))
    accounts = rows.groupBy("account_number", "event_dt").agg(
        F.coalesce(fastest.tech, F.lit("NONE")).alias("technology"), F.sum("net_revenue").alias("net_revenue"), F.coalesce(F.sum("rate"), F.lit(0)).alias("line_rental"))
    margin = F.col("net_revenue") - F.col("line_rental")
    sums = {"net_revenue": F.col("net_revenue"), "line_rental": F.col("line_rental"), "margin": margin}
    return accounts.groupBy("event_dt", "technology").agg(
        F.count("*").alias("accounts"), *(F.sum(c).cast(DEC).alias(name) for name, c in sums.items()),
        F.count_if(margin < 0).alias("losing_accounts"), F.sum(F.least(margin, F.lit(0))).cast(DEC).alias("loss"))


def contract_end_outcomes(revenue: DataFrame, terms: DataFrame, grid: PeriodGrid) -> DataFrame:
    """What became of subscriptions three months after the month in which their contract ended.

    A contract has ended if none of the minimum terms in force at one month end
    still is at the next, be it over or replaced. Months whose outcome isn't known
    yet are left out.
    """
    spark, last = revenue.sparkSession, grid.size - 4
    rows = inputs.with_terms(placed(revenue, grid), terms, grid, "contract_start_date", "contract_end_date", "bound_to")
    # Rows stand at the month end before the contract's end, so the outcome is four steps away.
    rows = rows.withColumn("later", at_step(SUBSCRIPTION, 4, "k", "net_revenue", "bound_to")).withColumn("k", F.col("k") + 1)
    ended = rows.where((F.col("bound_to") <= grid.event_dt_of(F.col("k"))) & (F.col("k") <= last))
    outcome = F.when(F.col("later").isNull(), "left").when(F.col("later.bound_to").isNotNull(), "renewed").otherwise("no contract")
    cells = ended.select("source", "k", outcome.alias("outcome"), F.lit(1).alias("one"), F.col("net_revenue").alias("old"), F.col("later.net_revenue").alias("new"))
    cells = cells.unionByName(months(spark, 1, last, source=SOURCES, outcome=OUTCOMES), allowMissingColumns=True)
    return all_cells(spark, cells, grid, ["source", "outcome"], {
        "subscriptions": (F.col("one"), "long"), "revenue_before": (F.col("old"), DEC), "revenue_after": (F.col("new"), DEC)})


def revenue_by_segment(revenue: DataFrame, attributes: DataFrame, grid: PeriodGrid) -> DataFrame:
    """Each month's opening and closing customers and revenue, by every attribute of the customer.

    A customer's segment is the latest known one, and holds for both ends of the
    month: who moves to another segment moves no revenue.
    """
    accounts = placed(revenue, grid).groupBy("account_number", "k").agg(F.sum("net_revenue").alias("net_revenue"))
    accounts = _with_month_before(accounts, grid, "net_revenue").withColumn("event_dt", grid.event_dt_of(F.col("k")))
    dated = accounts.unionByName(attributes.select("account_number", "event_dt", *SEGMENTS), allowMissingColumns=True)
    so_far = Window.partitionBy("account_number").orderBy("event_dt").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    known = [F.max(F.when(F.col(c).isNotNull(), F.struct("event_dt", F.col(c).alias("segment")))).over(so_far) for c in SEGMENTS]
    known = F.array(*(F.struct(F.lit(c).alias("attribute"), latest.segment.alias("segment")) for c, latest in zip(SEGMENTS, known)))
    rows = dated.withColumn("known", known).where("k is not null").select("event_dt", "before", "after", F.inline("known"))
    opening, closing = (F.coalesce(F.sum(f"{end}.net_revenue"), F.lit(0)).cast(DEC) for end in ("before", "after"))
    return rows.groupBy("event_dt", "attribute", "segment").agg(
        F.count("before").alias("opening_accounts"), F.count("after").alias("closing_accounts"),
        opening.alias("opening_revenue"), closing.alias("closing_revenue"), (closing - opening).cast(DEC).alias("revenue_change"))


def revenue_outlook(revenue: DataFrame, offers: DataFrame, grid: PeriodGrid) -> DataFrame:
    """Expected revenue of the next twelve months from the subscriptions held at the last month end.

    Subscriptions go at the mean monthly rate of the year before, and discounts
    when they run out. ``offers`` are those in force at the last month end, with
    the discount ``v`` as a negative amount and the end date ``ends``.
    """
    spark, last = revenue.sparkSession, grid.size - 1
    rows = placed(revenue, grid).where(F.col("k") >= last - OUTLOOK_MONTHS).withColumn("after", at_step(SUBSCRIPTION, 1, "k"))
    earlier, today = F.col("k") < last, F.col("k") == last
    # One row for each source from here on.
    now = months(spark, last, last, source=SOURCES).select("source").join(rows.groupBy("source").agg(
        (F.count_if(earlier & F.col("after").isNull()) / F.nullif(F.count_if(earlier), F.lit(0))).alias("leave_rate"),
        F.count_if(today).cast("double").alias("held"), F.sum(F.when(today, F.col("rack_rate"))).cast("double").alias("rack")), "source", "left").fillna(0.0)

    place, steps = ["account_number", "portfolio_id", "subscription_id"], range(1, OUTLOOK_MONTHS + 1)
    ahead = F.filter(F.array(*map(F.lit, steps)), lambda step: grid.event_dt_of(step + last) < F.col("ends"))
    lasting = (placed(revenue, grid).where(today).join(offers, place).select("source", "v", F.explode(ahead).alias("step"))
               .groupBy("source", "step").agg(F.sum("v").cast("double").alias("off")))
    out = now.withColumn("step", F.explode(F.array(*map(F.lit, steps)))).join(lasting, ["source", "step"], "left").fillna(0.0, ["off"])
    stay = F.pow(1 - F.col("leave_rate"), F.col("step"))
    return out.select("source", grid.event_dt_of(F.col("step") + last).alias("event_dt"), "leave_rate", (stay * F.col("held")).alias("subscriptions"),
                      (stay * F.col("rack")).alias("rack_revenue"), (stay * F.col("off")).alias("discount"), (stay * (F.col("rack") + F.col("off"))).alias("expected_revenue"))


def tv_package_moves(revenue: DataFrame, versions: DataFrame, grid: PeriodGrid) -> DataFrame:
    """Customers by their TV package at two neighbouring month ends, with their TV revenue at both.

    ``versions`` are the base packs in force, with a row for each month end or each
    span of them. An account's package is that of the subscription created last;
    without one it is ``None``.
    """
    order = ["subscription_created_dt", "history_order", "effective_from_dt", "effective_to_dt", "account_type", "catalogue_product_name"]
    package = F.coalesce(tv_bundle_category("account_type", "catalogue_product_name"), F.lit("Unnamed"))
    span = ["account_number", "first", "last"]
    # Of the versions with the same span one can count, so even an account with very many has a short array.
    packs = spans_of(versions, grid).withColumn("package", package).groupBy(*span).agg(F.max(F.struct(*order, "package")).alias("newest"))
    earned = spans_of(revenue.where("source = 'tv'"), grid).groupBy(*span).agg(F.sum("net_revenue").alias("earned"))
    held = F.struct("first", "last", "newest", F.coalesce("earned", F.lit(0)).cast("decimal(28,2)").alias("earned"))
    moves = packs.unionByName(earned, allowMissingColumns=True).groupBy("account_number").agg(F.collect_list(held).alias("held"))
    moves = moves.withColumn("k", F.explode(F.sequence(F.array_min("held.first"), F.array_max("held.last") + 1))).where(F.col("k").between(1, grid.size - 1))

    def state(k):
        now = inputs.at_end("held", k)
        return F.struct(F.array_max(F.transform(now, lambda s: s["newest"]))["package"].alias("package"), inputs.total(now, "earned", "decimal(28,2)").alias("net_revenue"))

    moves = moves.select("k", state(F.col("k") - 1).alias("before"), state(F.col("k")).alias("after")).where("before.package is not null or after.package is not null")
    package = {name: F.coalesce(f"{end}.package", F.lit("None")).alias(name) for name, end in (("from_package", "before"), ("to_package", "after"))}
    return moves.groupBy(grid.event_dt_of(F.col("k")).alias("event_dt"), *package.values()).agg(
        F.count("*").alias("accounts"), *(F.coalesce(F.sum(f"{end}.net_revenue"), F.lit(0)).cast(DEC).alias(f"revenue_{end}") for end in ("before", "after")))


def broadband_margin_monthly(spark: SparkSession, source_dir: str, as_of=None, table: str | None = None) -> DataFrame:
    """What broadband and talk customers earn after line rental."""
    return broadband_margin(revenue_rows(spark, source_dir, as_of, table, "account_number"), rate_map(spark, source_dir))


def contract_end_outcomes_monthly(spark: SparkSession, source_dir: str, as_of=None, table: str | None = None) -> DataFrame:
    """What customers do when their contract ends."""
    return contract_end_outcomes(revenue_rows(spark, source_dir, as_of, table), minimum_terms(spark, source_dir), month_grid(as_of))


def revenue_change_by_segment_monthly(spark: SparkSession, source_dir: str, as_of=None, table: str | None = None) -> DataFrame:
    """Which customer segments drive each month's change in revenue."""
    attributes = read_table(spark, source_dir, "customer_monthly", ["account_number", "event_dt", *SEGMENTS])
    return revenue_by_segment(revenue_rows(spark, source_dir, as_of, table, "account_number"), attributes, month_grid(as_of))


def revenue_outlook_monthly(spark: SparkSession, source_dir: str, as_of=None, table: str | None = None) -> DataFrame:
    """Expected revenue of the next twelve months."""
    grid = month_grid(as_of)
    end = F.lit(grid.periods()[-1][1])
    offers = inputs.live_offers(spark, source_dir).where((utc_date("effective_from_dt") <= end) & (end < utc_date("effective_to_dt")))
    offers = offers.select("account_number", "portfolio_id", "subscription_id", F.round(-F.coalesce("discount_value", F.lit(0)), 2).alias("v"), utc_date("effective_to_dt").alias("ends"))
    return revenue_outlook(revenue_rows(spark, source_dir, as_of, table), offers, grid)


def tv_package_moves_monthly(spark: SparkSession, source_dir: str, as_of=None, table: str | None = None) -> DataFrame:
    """Which TV packages customers move between, join and leave."""
    grid = month_grid(as_of)
    versions = inputs.tv_spine_test(inputs.read_versions(spark, source_dir, "subscription_tv", with_account_type=True))
    return tv_package_moves(revenue_spans(spark, source_dir, as_of, table, "account_number"), grid.span(deal(versions, "account_number"), F.col("from_date"), F.col("to_date"), closed=False), grid)
