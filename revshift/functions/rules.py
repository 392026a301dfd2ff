"""Status sets and ordered rule lists, turned into ``CASE WHEN`` columns.

A rule list is data: ``[(label, predicate), ...]``; the first predicate that
is true wins, and a null predicate counts as false, exactly as SQL ``CASE``
does. ``first_match`` folds a list into one ``F.when`` chain, so every label
is computed JVM-side inside whole-stage codegen.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Status codes read as an active TV subscription.
TV_ACTIVE = ("AC", "AB", "PC", "ACTIVE", "PENDING_CEASE", "BLOCKED")
# Status codes read as a churned TV subscription.
TV_CHURNED = ("PO", "SC", "TERMINATED", "CEASED")
# Status codes that make a broadband line count for the account spine.
BB_SPINE_ACTIVE = ("AC", "A", "AB", "PC", "BCRQ", "ACTIVE", "PENDING_CEASE", "BLOCKED")
# Status codes read as an active broadband or talk subscription.
BB_ACTIVE = BB_SPINE_ACTIVE + ("RI", "PR", "FBP", "FBI", "R", "CRQ")
# Status codes read as a churned broadband or talk subscription.
BB_CHURNED = ("PO", "SC", "TERMINATED", "CEASED", "CN")
# Sub-types of a base TV pack.
TV_BASE_SUBTYPES = ("DTV Primary Viewing", "SOIP BASEPACK")
BB_LINE_SUBTYPE = "Broadband DSL Line"

Rule = tuple[str, Column]


def first_match(rules: Sequence[Rule], otherwise=None) -> Column:
    """Fold an ordered rule list into ``CASE WHEN ... END``."""
    expr = None
    for label, cond in rules:
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    if expr is None:
        return F.lit(otherwise)
    return expr.otherwise(F.lit(otherwise)) if otherwise is not None else expr


def flag(cond: Column) -> Column:
    """1 when the condition holds, else 0 (null counts as 0)."""
    return F.when(cond, F.lit(1)).otherwise(F.lit(0))


def upper_in(col, codes: Sequence[str]) -> Column:
    """Case-folded (upper, untrimmed) membership, as the flags test status."""
    c = F.col(col) if isinstance(col, str) else col
    return F.upper(c).isin(*codes)


# ---------------------------------------------------------------- TV products

def _tv_tests(sub_type: Column, name: Column, entitlement: Column, monthly: bool):
    s, n = F.lower(sub_type), F.lower(name)
    bt_sport = s.isin("bt sport", "btsport")
    if monthly:
        # The monthly job also catches channels renamed to TNT Sports.
        bt_sport = bt_sport | F.lower(entitlement).like("%tnt sport%") | n.like("%tnt sport%")
    return {
        "base": s.isin("dtv primary viewing", "soip basepack"),
        "dtv_hd": sub_type.isin("DTV HD"),
        "hd_pack": sub_type.isin("HD Pack"),
        "whole_home": n.like("%multiscreen%") | n.like("%whole home%"),
        # '_' is the LIKE single-character wildcard: 'box sets' matches too.
        "boxsets": s.like("%box_sets%"),
        "disney": n.isin("disney+", "disney+ (legacy)"),
        "bt_sport": bt_sport,
        "kids": s.like("%kids%"),
        "netflix": n.isin("netflix basic", "netflix standard", "netflix premium"),
        "ultimate_tv": n.isin("ultimate tv add on"),
        "orbit_go": n.like("%orbit go%"),
        "uod": n.like("%ultimate on demand%"),
        "cinema": s == "cinema",
        "sports": s == "sports",
        "uhd": s.like("%uhd%"),
    }


def tv_sub_product(sub_type="sub_type", name="catalogue_product_name",
                   entitlement="entitlement", monthly=False) -> Column:
    t = _tv_tests(F.col(sub_type), F.col(name), F.col(entitlement), monthly)
    rules = [
        ("Base TV", t["base"]),
        ("DTV HD", t["dtv_hd"]),
        ("HD Pack", t["hd_pack"]),
        ("Whole Home/MS", t["whole_home"]),
        ("Boxsets", t["boxsets"]),
        ("Disney+", t["disney"]),
        ("BT Sports", t["bt_sport"]),
        ("Kids", t["kids"]),
        ("Netflix", t["netflix"]),
        ("Ultimate TV Add On", t["ultimate_tv"]),
        ("SGE", t["orbit_go"]),
        ("UoD", t["uod"]),
        ("Cinema", t["cinema"]),
        ("Sports", t["sports"]),
        ("UHD", t["uhd"]),
    ]
    return first_match(rules)


def tv_product(sub_type="sub_type", name="catalogue_product_name",
               entitlement="entitlement", monthly=False) -> Column:
    t = _tv_tests(F.col(sub_type), F.col(name), F.col(entitlement), monthly)
    rules = [
        ("Base TV", t["base"]),
        ("HD", t["dtv_hd"] | t["hd_pack"]),
        ("Whole Home/MS", t["whole_home"]),
        ("Boxsets", t["boxsets"]),
        ("Disney+", t["disney"]),
        ("BT Sports", t["bt_sport"]),
        ("Kids", t["kids"]),
        ("Netflix", t["netflix"] | t["ultimate_tv"]),
        ("SGE", t["orbit_go"]),
        ("UoD", t["uod"]),
        ("Cinema", t["cinema"]),
        ("Sports", t["sports"]),
        ("UHD", t["uhd"]),
    ]
    return first_match(rules)


def tv_bundle_category(account_type="account_type", bundle="bundle") -> Column:
    """Bundle category used by the migration labels; name tests are case-sensitive."""
    b = F.col(bundle)
    return (
        F.when(F.upper(F.col(account_type)) == "SOIP", F.lit("SOIP"))
        .when(b.like("%Entertainment%"), F.lit("Ents"))
        .when(b.like("%TV Essentials%"), F.lit("Essentials"))
        .when(b.like("%Signature%"), F.lit("Orbit Signature"))
        .when(b.like("%Basics%"), F.lit("Orbit Basics"))
        .when(b.isNull(), F.lit(None).cast("string"))
        .otherwise(F.lit("Legacy"))
    )


# ------------------------------------------------------- broadband products

def bb_product(sub_type="sub_type", name="catalogue_product_name") -> Column:
    s, n = F.col(sub_type), F.col(name)
    return first_match([
        ("BB", s == BB_LINE_SUBTYPE),
        ("Boost", (s == "BBBOOST") & (n == "Orbit Broadband Boost")),
        ("Talk", s == "ORBIT TALK SELECT"),
        ("LR", s == "ORBIT TALK LINE RENTAL"),
    ])


def bb_rack_rate(sub_type="sub_type", entitlement="entitlement", status_code="status_code",
                 price="catalogue_product_price") -> Column:
    """List price when active; pay-as-you-talk plans are free."""
    return (
        F.when((F.col(sub_type) == "ORBIT TALK SELECT") & F.lower(F.col(entitlement)).like("%pay as you%"),
               F.lit(0).cast("decimal(18,2)"))
        .when(upper_in(status_code, BB_ACTIVE), F.coalesce(F.col(price), F.lit(0).cast("decimal(18,2)")))
        .otherwise(F.lit(0).cast("decimal(18,2)"))
    )


# ----------------------------------------------------------- movement labels

def _z(c: str) -> Column:
    """ifnull(c, 0)."""
    return F.coalesce(F.col(c), F.lit(0))


def tv_movement(contract_flag: str = "tv_in_contract_flag") -> Column:
    """Account-level TV movement; ``contract_flag`` is the contract flag the grain uses."""
    both_active = (_z("prev_tv_active_flag") == 1) & (_z("tv_active_flag") == 1)
    pc, c = _z("prev_" + contract_flag), _z(contract_flag)
    return first_match([
        ("Reinstate", (_z("prev_tv_churned_flag") == 1) & (_z("prev_tv_any_active_flag") == 0) & (_z("tv_active_flag") == 1)),
        ("New Customer", (_z("prev_tv_any_active_flag") == 0) & (_z("tv_active_flag") == 1)),
        ("Legacy to Signature Migration", (F.col("prev_tv_bundle_category") == "Legacy")
         & F.col("tv_bundle_category").like("%Signature%") & both_active),
        ("Ents to Signature Migration", (F.col("prev_tv_bundle_category") == "Ents")
         & F.col("tv_bundle_category").like("%Signature%") & both_active),
        ("DTH to SOIP Migration", (_z("prev_tv_soip_flag") == 0) & (_z("tv_soip_flag") == 1)
         & (_z("prev_tv_any_active_flag") == 1) & (_z("tv_any_active_flag") == 1)),
        ("Churned Customer", (_z("tv_churned_flag") == 1) & (_z("tv_any_active_flag") == 0)),
        ("TV Contract Added", (pc == 0) & (c == 1) & both_active),
        ("TV Contract Ended", (pc == 1) & (c == 0) & both_active),
        ("TV Recontract", (pc == 1) & (c == 1) & both_active
         & (F.col("tv_contract_end_date") > F.col("prev_tv_contract_end_date"))),
    ], otherwise="No TV Movement")


def product_movement() -> Column:
    both_active = (_z("prev_tv_active_flag") == 1) & (_z("tv_active_flag") == 1)
    same_category = F.col("prev_tv_bundle_category") == F.col("tv_bundle_category")
    prev_soft = F.coalesce(F.abs(F.col("prev_software_offer")), F.lit(0))
    soft = F.coalesce(F.abs(F.col("software_offer")), F.lit(0))
    return first_match([
        ("Product Upgrade", (_z("prev_active_flag") == 0) & (_z("active_flag") == 1) & both_active),
        ("Product Downgrade", (_z("prev_active_flag") == 1) & (_z("active_flag") == 0) & both_active),
        ("Offer Starting", (prev_soft < soft) & both_active & same_category),
        ("Offer Ending", (prev_soft > soft) & both_active & same_category),
        ("Product Contract Ending", (_z("prev_in_contract_flag") == 1) & (_z("in_contract_flag") == 0) & both_active),
        ("Product Contract Starting", (_z("prev_in_contract_flag") == 0) & (_z("in_contract_flag") == 1) & both_active),
        ("Product Recontract", (_z("prev_in_contract_flag") == 1) & (_z("in_contract_flag") == 1) & both_active
         & (F.col("contract_end_date") > F.col("prev_contract_end_date"))),
        ("PINC", both_active & (F.col("PINC_flag") == 1)),
    ], otherwise="No Product Movement")


def bb_movement() -> Column:
    """Twenty ordered broadband/talk labels, else null.

    Offers are negative amounts, so a larger ``software_offer`` is a smaller
    discount. Speed and technology comparisons fail on a null side.
    """
    added = _z("bb_contract_added")
    speed, p_speed = F.col("bb_speed"), F.col("prev_bb_speed")
    tech, p_tech = F.col("bb_tech_category"), F.col("prev_bb_tech_category")
    p_soft, soft = _z("prev_software_offer"), F.col("software_offer")
    p_rack = _z("prev_rack_rate")
    return first_match([
        ("New Customer", (_z("prev_bb_active_flag") == 0) & (_z("active_flag") == 1)),
        ("Churn BB Keep Talk", (_z("prev_bb_active_flag") == 1) & (_z("bb_active_flag") == 0)
         & (_z("active_flag") == 1) & (F.col("product") == "Talk")),
        ("Churned Customer", (_z("prev_bb_active_flag") == 1) & (_z("bb_active_flag") == 0)),
        ("FTTP Upgrade Customer", (speed > p_speed) & (added == 1) & (tech == "FTTP")),
        ("FTTC Upgrade Customer", (speed > p_speed) & (added == 1) & tech.isin("FTTC", "SOGEA")),
        ("FTTP Downgrade Customer", (speed < p_speed) & (added == 1) & (tech == "FTTP")),
        ("FTTC Downgrade Customer", (speed < p_speed) & (added == 1) & tech.isin("FTTC", "SOGEA")),
        ("Regrade", (p_tech != tech) & (added == 1)),
        ("Bridged Customer", F.col("bridged_account").isNotNull()),
        ("Recontracted BB Customer", (speed == p_speed) & (added == 1)),
        ("OOC Customer", (_z("prev_in_contract_flag") == 1) & (_z("in_contract_flag") == 0)),
        ("Offer Roll-off", (p_soft < 0) & (soft == 0)),
        ("Free BB Roll-off", (F.col("product") == "BB") & (p_soft == -p_rack) & (p_soft < soft)),
        ("Talk Spin Up", (F.col("product") == "Talk") & (F.col("rack_rate") > p_rack)),
        ("Call Offer Reduction", (F.col("product") == "Talk") & (soft > p_soft) & (soft < 0)),
        ("Spin Down", (_z("prev_active_flag") == 1) & (_z("active_flag") == 0) & (_z("bb_active_flag") == 1)),
        ("Regrade without contract", (p_tech != tech) & (added == 0)),
        ("Speed change without contract", (F.col("prev_bb_speed_category") != F.col("bb_speed_category")) & (added == 0)),
        ("Offer Starting", p_soft > soft),
        ("Offer Ending", p_soft < soft),
    ])
