"""The revenue jobs on a few accounts whose rows are worked out by hand from the rules. All accounts are made up."""

import datetime as dt
from decimal import Decimal

import pytest

from revshift.plans import bb, tv
from revshift.sources.schemas import SOURCE_SCHEMAS

OPEN = "9999-12-31"


def when(day):
    return dt.datetime.fromisoformat(day).replace(hour=9, tzinfo=dt.timezone.utc)


def version(account, start, end=OPEN, price=0, status="AC", sub_type="DTV Primary Viewing", name="Entertainment", order=1, sub=None, **more):
    subscription = sub or f"{account}-{sub_type}"
    return dict(account_number=account, portfolio_id=f"p{account}", account_type="DTH", subscription_id=subscription, subscription_created_dt=when("2019-01-01"),
                effective_from_dt=when(start), effective_to_dt=when(end), history_order=order, status=status, status_code=status, catalogue_product_name=name,
                entitlement=name, sub_type=sub_type, catalogue_product_price=Decimal(price), currency_code="GBP") | more


def line(account, start, end=OPEN, price=0, speed="F40", **more):
    return version(account, start, end, price, sub_type="Broadband DSL Line", **({"entitlement": speed} | more))


def agreement(name, subscription, start, end, created=None):
    return dict(id=name, subscription_id=subscription, created_dt=when(created or start), start_dt=when(start), calculated_minimum_term_end_dt=when(end), minimum_term_months=3)


def offer(account, subscription, start, end, value, in_contract=False, number="1"):
    return dict(account_number=account, portfolio_id=f"p{account}", subscription_id=subscription, offer_detail_id=number, effective_from_dt=when(start), effective_to_dt=when(end),
                discount_type="STANDARD", active_flag=True, in_contract_offer_flag=in_contract, discount_value=Decimal(value))


@pytest.fixture(scope="module")
def write(spark, tmp_path_factory):
    def tables(**rows):
        folder = tmp_path_factory.mktemp("source")
        for table, columns in SOURCE_SCHEMAS.items():
            values = [tuple(r.get(c) for c, _ in columns) for r in rows.get(table, [])]
            spark.createDataFrame(values, ", ".join(f"`{c}` {kind}" for c, kind in columns)).write.parquet(str(folder / f"{table}.parquet"))
        return str(folder)

    return tables


@pytest.fixture(scope="module")
def television(write):
    base = "DTV Primary Viewing"
    return write(
        subscription_tv=[
            # a: a discount for a while, then a higher price; films from February to August.
            version("a", "2019-10-10", "2020-05-01", 20), version("a", "2020-05-01", price=22, order=2),
            version("a", "2020-02-01", "2020-08-10", 10, sub_type="Cinema", name="Films"),
            # b: leaves in April and comes back in July.
            version("b", "2019-08-01", "2020-04-15", 30), version("b", "2020-04-15", "2020-07-20", 30, "PO", order=2), version("b", "2020-07-20", price=31, order=3),
            # c: changes its pack on the last day of a quarter, when both versions are in force.
            version("c", "2019-11-01", "2020-03-31", 18), version("c", "2020-03-31", price=25, name="Orbit Signature", order=2),
            # d: signs a contract, and a longer one before it ends.
            version("d", "2019-10-01", price=40),
            # e: joins in May. A version in euros and one of no length don't count.
            version("e", "2020-05-05", price=15), version("f", "2019-10-01", price=9, currency_code="EUR"), version("g", "2020-03-31", "2020-03-31", 9)],
        agreement_item=[agreement("1", f"d-{base}", "2020-02-01", "2020-07-01"), agreement("2", f"d-{base}", "2020-05-01", "2020-11-01")],
        offer_history=[offer("a", f"a-{base}", "2020-01-05", "2020-04-20", 3), offer("a", f"a-{base}", "2020-01-05", "2020-04-20", 2)],
        account_history=[dict(account_number="a", portfolio_id="pa", effective_from_dt=when("2019-01-01"), effective_to_dt=when(OPEN), account_sub_type="Normal")],
        contact_monthly=[dict(account_number="a", event_dt=dt.date(2020, 5, 31), ta_calls=2)])


def facts(frame, account, *columns, product="Base TV"):
    rows = frame.where(f"account_number = '{account}' and product = '{product}'").collect()
    found = {str(r.event_dt)[2:]: tuple(int(r[c]) if isinstance(r[c], Decimal) else r[c] for c in columns) for r in rows}
    assert len(found) == len(rows)
    return found


def test_tv_by_quarter(spark, television):
    rows = tv.tv_revenue_change_quarterly(spark, television, "2020-12-31").cache()
    assert facts(rows, "a", "rack_rate", "software_offer", "net_revenue", "prev_net_revenue", "nr_delta", "PINC_flag", "product_movement") == {
        "20-03-31": (20, -5, 15, 20, -5, 0, "Offer Starting"), "20-06-30": (22, 0, 22, 15, 7, 1, "Offer Ending"),
        "20-09-30": (22, 0, 22, 22, 0, 0, "No Product Movement"), "20-12-31": (22, 0, 22, 22, 0, 0, "No Product Movement")}
    assert facts(rows, "a", "net_revenue", "prev_active_flag", "product_movement", product="Cinema") == {"20-03-31": (10, 0, "Product Upgrade"), "20-06-30": (10, 1, "No Product Movement")}
    totals = facts(rows, "a", "net_revenue_all_products", "prev_net_revenue_all_products", "nr_delta_all_products")
    assert totals["20-03-31"] == (25, 20, 5) and totals["20-09-30"] == (22, 22, 0)
    assert facts(rows, "b", "net_revenue", "nr_delta", "tv_any_active_flag", "tv_movement") == {
        "20-03-31": (30, 0, 1, "No TV Movement"), "20-06-30": (0, -30, 0, "Churned Customer"), "20-09-30": (31, 31, 1, "Reinstate"), "20-12-31": (31, 0, 1, "No TV Movement")}
    assert facts(rows, "c", "net_revenue", "prev_net_revenue", "tv_movement")["20-03-31"] == (25, 18, "Ents to Signature Migration")
    assert facts(rows, "d", "net_revenue", "tv_in_contract_flag", "tv_movement", "product_movement") == {
        "20-03-31": (40, 1, "TV Contract Added", "Product Contract Starting"), "20-06-30": (40, 1, "TV Recontract", "Product Recontract"),
        "20-09-30": (40, 1, "No TV Movement", "No Product Movement"), "20-12-31": (40, 0, "TV Contract Ended", "Product Contract Ending")}
    assert facts(rows, "e", "net_revenue", "tv_movement")["20-06-30"] == (15, "New Customer")
    assert {r.account_number for r in rows.select("account_number").distinct().collect()} == set("abcde")


def test_tv_by_month(spark, television):
    rows = tv.tv_revenue_change_monthly(spark, television, "2020-08-31").cache()
    found = facts(rows, "a", "net_revenue", "prev_net_revenue_portfolio", "nr_delta_portfolio", "ta_calls", "prev_ta_calls")
    # The monthly job adds up the rack rate over a holding's offers: two of them in March make 2 x 20 - 5.
    assert found["20-03-31"][:3] == (35, 35, 0)
    assert found["20-04-30"] == (20, 35, -15, None, 0) and found["20-05-31"] == (22, 20, 2, 2, 0) and found["20-06-30"] == (22, 22, 0, None, 2)
    # Only active base packs have rows, so the look-back of August skips the months away.
    assert set(facts(rows, "b", "net_revenue")) == {"20-01-31", "20-02-29", "20-03-31", "20-07-31", "20-08-31"}
    assert facts(rows, "b", "prev_net_revenue", "nr_delta")["20-07-31"] == (30, 1)
    assert facts(rows, "d", "tv_in_contract_flag_v2", "prev_tv_in_contract_flag_v2", "tv_movement")["20-02-29"] == (1, 0, "TV Contract Added")


def test_tv_by_week(spark, television):
    rows = tv.tv_revenue_change_weekly(spark, television, "2020-05-16").cache()
    found = facts(rows, "a", "net_revenue", "prev_net_revenue", "PINC_flag")
    assert found["20-05-02"] == (22, 20, 1) and found["20-04-25"] == (20, 15, 0) and max(found) == "20-05-16"


@pytest.fixture(scope="module")
def broadband(write):
    talk, rental = "ORBIT TALK SELECT", "ORBIT TALK LINE RENTAL"
    ends = [dt.date(y + (m == 12), m % 12 + 1, 1) - dt.timedelta(days=1) for y in (2018, 2019, 2020) for m in range(1, 13)]
    speeds = [("F40", "FTTC", 40, 12), ("F100", "FTTP", 100, 15), ("Rental", None, None, 7)]
    return write(
        subscription_broadband=[
            line("h", "2019-01-10", price=30),
            line("j", "2019-01-10", "2019-07-05", 30), line("j", "2019-07-05", price=35, order=2),
            line("k", "2019-01-10", "2019-05-15", 30), line("k", "2019-05-15", price=45, order=2, speed="F100"),
            line("m", "2019-01-10", "2019-08-10", 30), line("m", "2019-08-10", price=30, order=2, status="CN")],
        subscription_talk=[
            version("h", "2019-01-10", price=20, sub_type=rental, entitlement="Rental"), version("h", "2019-01-10", price=8, sub_type=talk, entitlement="Anytime"),
            version("j", "2019-01-10", price=5, sub_type=talk, entitlement="Pay As You Talk"), version("m", "2019-01-10", price=6, sub_type=talk, entitlement="Anytime")],
        agreement_item=[agreement("1", "k-Broadband DSL Line", "2019-05-15", "2020-05-15")],
        offer_history=[offer("h", "h-Broadband DSL Line", "2019-02-05", "2019-04-10", 4, number="77"), offer("h", "h-Broadband DSL Line", "2019-02-05", "2019-04-10", 3, in_contract=True),
                       offer("h", "h-Broadband DSL Line", "2019-02-05", "2019-03-10", 2)],
        product_rate_map=[dict(entitlement=e, effective_month=end, bb_speed_category=e, bb_tech_category=t, speed=s and Decimal(s), rate=Decimal(r)) for end in ends for e, t, s, r in speeds],
        funded_offer=[dict(offer_id=77), dict(offer_id=77)],
        customer_monthly=[dict(account_number="h", event_dt=dt.date(2019, 1, 31), customer_affluence="High")],
        bridging_cohort=[dict(account_number="j", eow=dt.date(2019, 6, 8), cohort_2=1, weeks_rel_eoo=0), dict(account_number="j", eow=dt.date(2019, 6, 15), cohort_2=1, weeks_rel_eoo=1),
                         dict(account_number="h", eow=dt.date(2019, 6, 8), cohort_2=2, weeks_rel_eoo=0)])


def test_broadband_by_month(spark, broadband):
    rows = bb.bb_revenue_change_monthly(spark, broadband, "2020-02-29").cache()
    found = facts(rows, "h", "rack_rate", "tvfbbo", "in_contract_discount", "software_offer", "net_revenue", "or_rental", "nr_delta", "bb_movement", "customer_affluence", product="BB")
    # Line rental counts as broadband, in price and cost.
    assert found["19-01-31"] == (50, 0, 0, 0, 50, 19, 50, "New Customer", "High")
    assert found["19-02-28"] == (50, -4, -3, -2, 41, 19, -9, "Offer Starting", "High")
    assert found["19-03-31"] == (50, -4, -3, 0, 43, 19, 2, "Offer Roll-off", None)
    assert found["19-04-30"] == (50, 0, 0, 0, 50, 19, 7, None, None)
    assert facts(rows, "h", "net_revenue", product="Talk")["19-02-28"] == (8,)
    assert facts(rows, "j", "net_revenue", product="Talk") == {}

    found = facts(rows, "j", "net_revenue", "PINC_flag", "bb_movement", "prev_year_nr", "prev_year_or_rental", "prev_year_bb_movement", product="BB")
    assert found["19-06-30"] == (30, 0, "Bridged Customer", None, None, None) and found["19-07-31"] == (35, 1, None, None, None, None)
    assert found["20-01-31"] == (35, 0, None, 30, 12, "New Customer") and found["20-02-29"][3:] == (30, 12, None)

    found = facts(rows, "k", "bb_contract_added", "bb_tech_category", "prev_bb_tech_category", "nr_delta", "bb_movement", product="BB")
    assert found["19-05-31"] == (1, "FTTP", "FTTC", 15, "FTTP Upgrade Customer") and found["19-06-30"] == (0, "FTTP", "FTTP", 0, None)

    assert facts(rows, "m", "net_revenue", "nr_delta", "bb_movement", product="BB")["19-08-31"] == (0, -30, "Churned Customer")
    assert facts(rows, "m", "net_revenue", "nr_delta", "bb_movement", product="Talk")["19-08-31"] == (6, 0, "Churn BB Keep Talk")
    assert "19-09-30" not in facts(rows, "m", "net_revenue", product="BB")


def test_broadband_by_quarter(spark, broadband):
    rows = bb.bb_revenue_change_quarterly(spark, broadband, "2019-12-31").cache()
    assert facts(rows, "h", "net_revenue", "nr_delta", "bb_movement", product="BB") == {
        "19-03-31": (43, 43, "New Customer"), "19-06-30": (50, 7, None), "19-09-30": (50, 0, None), "19-12-31": (50, 0, None)}
    assert facts(rows, "j", "bb_movement", product="BB")["19-06-30"] == ("Bridged Customer",)
    assert facts(rows, "k", "bb_movement", product="BB")["19-06-30"] == ("FTTP Upgrade Customer",)
