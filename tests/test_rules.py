"""Golden input states for every movement label, including rule-order and null cases."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import types as T

from revshift.functions.rules import bb_movement, product_movement, tv_movement

D = dt.date.fromisoformat

TV_DEFAULTS = dict(prev_tv_churned_flag=0, prev_tv_any_active_flag=1, prev_tv_active_flag=1, tv_active_flag=1,
                   tv_any_active_flag=1, tv_churned_flag=0, prev_tv_soip_flag=0, tv_soip_flag=0,
                   prev_tv_bundle_category="Orbit Signature", tv_bundle_category="Orbit Signature",
                   prev_tv_in_contract_flag=0, tv_in_contract_flag=0,
                   prev_tv_contract_end_date=None, tv_contract_end_date=None)
TV_CASES = [
    (dict(prev_tv_churned_flag=1, prev_tv_any_active_flag=0, prev_tv_active_flag=0), "Reinstate"),
    (dict(prev_tv_any_active_flag=0, prev_tv_active_flag=0), "New Customer"),
    (dict(prev_tv_bundle_category="Legacy"), "Legacy to Signature Migration"),
    (dict(prev_tv_bundle_category="Ents"), "Ents to Signature Migration"),
    (dict(tv_soip_flag=1, tv_bundle_category="SOIP"), "DTH to SOIP Migration"),
    (dict(tv_active_flag=0, tv_any_active_flag=0, tv_churned_flag=1), "Churned Customer"),
    (dict(tv_in_contract_flag=1, tv_contract_end_date=D("2001-06-30")), "TV Contract Added"),
    (dict(prev_tv_in_contract_flag=1, prev_tv_contract_end_date=D("2001-03-01")), "TV Contract Ended"),
    (dict(prev_tv_in_contract_flag=1, tv_in_contract_flag=1, prev_tv_contract_end_date=D("2001-03-01"),
          tv_contract_end_date=D("2002-03-01")), "TV Recontract"),
    (dict(), "No TV Movement"),
    (dict(prev_tv_bundle_category="Ents", tv_in_contract_flag=1, tv_contract_end_date=D("2001-06-30")),
     "Ents to Signature Migration"),
    (dict(prev_tv_bundle_category="Legacy", prev_tv_any_active_flag=0, prev_tv_active_flag=0), "New Customer"),
    (dict(tv_active_flag=0, tv_churned_flag=1, tv_any_active_flag=1), "No TV Movement"),
    (dict(prev_tv_in_contract_flag=1, tv_in_contract_flag=1, prev_tv_contract_end_date=None,
          tv_contract_end_date=D("2002-03-01")), "No TV Movement"),
    # Null flags read as 0.
    (dict(prev_tv_any_active_flag=None, prev_tv_active_flag=None, prev_tv_churned_flag=None), "New Customer"),
]

PM_DEFAULTS = dict(prev_tv_active_flag=1, tv_active_flag=1, prev_active_flag=1, active_flag=1,
                   prev_software_offer=Decimal("0.00"), software_offer=Decimal("0.00"),
                   prev_tv_bundle_category="Ents", tv_bundle_category="Ents", prev_in_contract_flag=0,
                   in_contract_flag=0, prev_contract_end_date=None, contract_end_date=None, PINC_flag=0)
PM_CASES = [
    (dict(prev_active_flag=0), "Product Upgrade"),
    (dict(active_flag=0), "Product Downgrade"),
    (dict(software_offer=Decimal("-5.00")), "Offer Starting"),
    (dict(prev_software_offer=Decimal("-5.00")), "Offer Ending"),
    (dict(prev_in_contract_flag=1), "Product Contract Ending"),
    (dict(in_contract_flag=1), "Product Contract Starting"),
    (dict(prev_in_contract_flag=1, in_contract_flag=1, prev_contract_end_date=D("2001-03-01"),
          contract_end_date=D("2002-03-01")), "Product Recontract"),
    (dict(PINC_flag=1), "PINC"),
    (dict(), "No Product Movement"),
    (dict(software_offer=Decimal("-5.00"), prev_tv_bundle_category=None), "No Product Movement"),
    (dict(software_offer=Decimal("-5.00"), in_contract_flag=1), "Offer Starting"),
    (dict(prev_active_flag=0, prev_tv_active_flag=0), "No Product Movement"),
    (dict(prev_software_offer=Decimal("-5.00"), prev_tv_bundle_category="Legacy", prev_in_contract_flag=1),
     "Product Contract Ending"),
]

BB_DEFAULTS = dict(prev_bb_active_flag=1, bb_active_flag=1, prev_active_flag=1, active_flag=1, product="BB",
                   prev_bb_speed=Decimal("60.00"), bb_speed=Decimal("60.00"), bb_contract_added=0,
                   prev_bb_tech_category="FTTC", bb_tech_category="FTTC", bridged_account=None,
                   prev_in_contract_flag=0, in_contract_flag=0, prev_software_offer=Decimal("0.00"),
                   software_offer=Decimal("0.00"), prev_rack_rate=Decimal("30.00"), rack_rate=Decimal("30.00"),
                   prev_bb_speed_category="Fast", bb_speed_category="Fast")
BB_CASES = [
    (dict(prev_bb_active_flag=0, prev_active_flag=0, prev_bb_speed=None, prev_bb_tech_category=None), "New Customer"),
    (dict(bb_active_flag=0, product="Talk"), "Churn BB Keep Talk"),
    (dict(bb_active_flag=0, active_flag=0), "Churned Customer"),
    (dict(bb_speed=Decimal("150"), bb_contract_added=1, bb_tech_category="FTTP"), "FTTP Upgrade Customer"),
    (dict(bb_speed=Decimal("80"), bb_contract_added=1), "FTTC Upgrade Customer"),
    (dict(prev_bb_speed=Decimal("150"), bb_speed=Decimal("100"), bb_contract_added=1, prev_bb_tech_category="FTTP",
          bb_tech_category="FTTP"), "FTTP Downgrade Customer"),
    (dict(bb_speed=Decimal("40"), bb_contract_added=1, bb_tech_category="SOGEA"), "FTTC Downgrade Customer"),
    (dict(bb_contract_added=1, bb_tech_category="FTTP"), "Regrade"),
    (dict(bridged_account="1"), "Bridged Customer"),
    (dict(bb_contract_added=1), "Recontracted BB Customer"),
    (dict(prev_in_contract_flag=1), "OOC Customer"),
    (dict(prev_software_offer=Decimal("-5")), "Offer Roll-off"),
    (dict(prev_software_offer=Decimal("-30"), software_offer=Decimal("-10")), "Free BB Roll-off"),
    (dict(product="Talk", rack_rate=Decimal("35")), "Talk Spin Up"),
    (dict(product="Talk", prev_software_offer=Decimal("-10"), software_offer=Decimal("-5")), "Call Offer Reduction"),
    (dict(product="Boost", active_flag=0), "Spin Down"),
    (dict(bb_tech_category="FTTP"), "Regrade without contract"),
    (dict(bb_speed_category="Slow"), "Speed change without contract"),
    (dict(software_offer=Decimal("-5")), "Offer Starting"),
    (dict(prev_software_offer=Decimal("-10"), software_offer=Decimal("-5")), "Offer Ending"),
    (dict(), None),
    (dict(bridged_account="1", bb_contract_added=1), "Bridged Customer"),
    (dict(bb_contract_added=1, bb_tech_category="FTTP", bridged_account="1"), "Regrade"),
    (dict(prev_bb_speed=None, bb_contract_added=1), None),
    (dict(bb_speed=Decimal("150"), bb_contract_added=1, bb_tech_category="ADSL", prev_bb_tech_category="ADSL"), None),
]


def _types(defaults):
    out = []
    for k, v in defaults.items():
        if k.endswith("_date"):
            t = T.DateType()
        elif "offer" in k or "rack" in k or "speed" == k[-5:]:
            t = T.DecimalType(18, 2)
        elif k.endswith("flag") or k.endswith("added"):
            t = T.IntegerType()
        else:
            t = T.StringType()
        out.append(T.StructField(k, t, True))
    return T.StructType(out)


def _labels(spark, defaults, cases, column):
    schema = _types(defaults)
    rows = [tuple({**defaults, **changes}[f.name] for f in schema.fields) for changes, _ in cases]
    schema = schema.add(T.StructField("_i", T.IntegerType(), False))
    df = spark.createDataFrame([r + (i,) for i, r in enumerate(rows)], schema)
    return [r["label"] for r in df.select("_i", column.alias("label")).orderBy("_i").collect()]


def test_tv_movement_golden_states(spark):
    got = _labels(spark, TV_DEFAULTS, TV_CASES, tv_movement("tv_in_contract_flag"))
    assert got == [want for _, want in TV_CASES]


def test_product_movement_golden_states(spark):
    got = _labels(spark, PM_DEFAULTS, PM_CASES, product_movement())
    assert got == [want for _, want in PM_CASES]


def test_bb_movement_golden_states(spark):
    got = _labels(spark, BB_DEFAULTS, BB_CASES, bb_movement())
    assert got == [want for _, want in BB_CASES]


@pytest.mark.parametrize("labels, count", [(TV_CASES, 10), (PM_CASES, 9), (BB_CASES, 21)])
def test_every_label_is_covered(labels, count):
    assert len({want for _, want in labels}) == count
