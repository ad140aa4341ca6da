"""Hand-made edge cases for cleaning, baskets and the bank ledger (all rows are made up
for the test)."""

import datetime as dt
from decimal import Decimal

from casebook.plans import apparel, bank, property as property_sales
from casebook.sources.schemas import BASKET_LINES, LEDGER_ENTRIES, NODE_ASSIGNMENTS, PROPERTY_SALES

D = dt.date
T = dt.datetime


def sale(uid, parcel, addr, owner=None, vacant="N", price="100.00", ref="R1", when=T(2015, 1, 1)):
    return (uid, parcel, "SINGLE FAMILY", addr, when, Decimal(price), ref, vacant, None, owner, None, None, None, None,
            None, None, None)


def test_cleaning_fills_before_removing_repeats(spark):
    rows = [
        sale(1, "P1", None),                                      # filled from the smallest donor
        sale(2, "P1", "B ST, TOWN"),
        sale(3, "P1", "A ST, TOWN"),                              # same sale as 1 once 1 is filled
        sale(4, "P2", None),                                      # no donor at all
        sale(5, None, None),                                      # NULL parcel never filled
        sale(6, "P3", "NO COMMA", owner="1 OAK, TOWN, ST", vacant="y "),
        sale(7, "P4", "12 MAIN ST., CITY", owner="a.b, c, d, e", vacant="Yes"),
        sale(8, "P5", "X, Y, Z", owner="ONLY", vacant=None),
    ]
    clean = property_sales.clean_sales(spark.createDataFrame(rows, PROPERTY_SALES))
    got = {r.unique_id: r for r in clean.collect()}
    assert sorted(got) == [1, 2, 4, 5, 6, 7, 8]               # 3 repeats 1 after the fill
    assert (got[1].property_split_address, got[1].property_split_city) == ("A ST", " TOWN")
    assert got[4].property_split_address is None and got[5].property_split_address is None
    assert (got[6].property_split_address, got[6].property_split_city) == ("NO COMMA", None)
    assert (got[6].owner_split_address, got[6].owner_split_city, got[6].owner_split_state) == ("1 OAK", " TOWN", " ST")
    assert got[6].sold_as_vacant == "Yes" and got[7].sold_as_vacant == "Yes" and got[8].sold_as_vacant is None
    # "a.b, c, d, e" has five parts once commas become dots: all three fields are NULL.
    assert (got[7].owner_split_address, got[7].owner_split_city, got[7].owner_split_state) == (None, None, None)
    assert (got[8].owner_split_address, got[8].owner_split_city, got[8].owner_split_state) == (None, None, "ONLY")
    assert (got[8].property_split_address, got[8].property_split_city) == ("X", " Y, Z")
    audit = {r.parcel_id: (r.missing, r.donors, r.fill_address, r.status)
             for r in property_sales.parcel_fill_audit(spark.createDataFrame(rows, PROPERTY_SALES)).collect()}
    assert audit == {"P1": (1, 2, "A ST, TOWN", "conflicting"), "P2": (1, 0, None, "unfillable")}


def _products(spark):
    tree = spark.createDataFrame(
        [(1, None, "Cat", "Category"), (2, 1, "SegA", "Segment"), (3, 1, "SegB", "Segment"),
         (4, 2, "S1", "Style"), (5, 3, "S2", "Style"), (6, 2, "S3", "Style")],
        "id int, parent_id int, level_text string, level_name string")
    prices = spark.createDataFrame([(4, "p1", 10), (5, "p2", 10), (6, "p3", 5)], "id int, product_id string, price int")
    return apparel.product_details(tree, prices)


def test_baskets_large_sums_ties_and_repeats(spark):
    big = 2_000_000_000
    lines = spark.createDataFrame(
        [("p1", 2, big, 20, "t", "b1", T(2023, 12, 1)), ("p1", 2, big, 20, "t", "b1", T(2023, 12, 1)),
         ("p2", 4, big, 20, "f", "b2", T(2023, 12, 2)), ("p3", 1, 5, 0, None, "b3", T(2023, 11, 30))],
        BASKET_LINES)
    products = _products(spark)
    totals = {r.product_name: (r.total_qty, r.revenue, r.discount_amount)
              for r in apparel.product_totals(lines, products).collect()}
    assert totals["S1 SegA - Cat"] == (4, 4 * big, 4 * big * 20 // 100)
    # Equal revenue in two segments: each segment keeps its own leader only.
    leaders = sorted(tuple(r) for r in apparel.level_leaders(lines, products, "segment_name").collect())
    assert leaders == [("SegA", "S1 SegA - Cat", 4 * big), ("SegB", "S2 SegB - Cat", 4 * big)]
    share = {r.segment_name: r.revenue_pct for r in apparel.segment_share(lines, products).collect()}
    assert share == {"SegA": 50, "SegB": 49}
    assert apparel.basket_size(lines).first().avg_prod_num == 1
    month = {r.product_name: r.penetration for r in apparel.month_report(lines, products, D(2023, 12, 1)).collect()}
    assert month == {"S1 SegA - Cat": 50.0, "S2 SegB - Cat": 50.0}


def test_baskets_empty_input(spark):
    lines = spark.createDataFrame([], BASKET_LINES)
    assert apparel.transactions(lines).first().trans_num == 0
    assert apparel.basket_size(lines).first().avg_prod_num is None
    assert apparel.product_totals(lines, _products(spark)).count() == 0
    assert apparel.basket_quartiles(lines).first().median_50th is None


def test_ledger_balances_idle_months_and_negative(spark):
    ledger = spark.createDataFrame(
        [(1, D(2021, 1, 5), "deposit", 100, T(2021, 1, 5)), (1, D(2021, 1, 9), "Purchase ", 30, T(2021, 1, 9)),
         (1, D(2021, 1, 20), "purchase", 30, T(2021, 1, 20)), (1, D(2021, 3, 2), "withdrawl", 200, T(2021, 3, 2)),
         (1, D(2021, 3, 3), "deposit", None, T(2021, 3, 3))],
        LEDGER_ENTRIES)
    rows = sorted((r.txn_month, r.txn_amount if r.txn_amount is not None else -1, r.net_transaction_amt,
                   r.closing_balance, r.month_end_balance) for r in bank.closing_balance(ledger).collect())
    assert rows == [(1, 30, -60, -60, 40), (1, 100, 100, 40, 40), (3, -1, None, 40, -160), (3, 200, -200, -160, -160)]
    rng = bank.balance_range(ledger).first()
    assert (rng.days, rng.min_balance, rng.max_balance) == (5, -160, 100)


def test_nodes_open_interval_and_return_to_a_node(spark):
    nodes = spark.createDataFrame(
        [(1, 1, 1, D(2020, 1, 1), D(2020, 1, 10)), (1, 1, 2, D(2020, 1, 11), D(2020, 1, 20)),
         (1, 1, 1, D(2020, 1, 21), D(9999, 12, 31))],
        NODE_ASSIGNMENTS)
    regions = spark.createDataFrame([(1, "North")], "region_id int, region_name string")
    assert bank.reallocation_days(nodes).first().avg_change_node_days == 9
    p = bank.reallocation_percentiles(nodes, regions).first()
    # First arrivals on node 1 (Jan 1) and node 2 (Jan 11): one gap of ten days.
    assert (p.median, p.percentile_80, p.percentile_95) == (10.0, 10.0, 10.0)
    ledger = spark.createDataFrame([], LEDGER_ENTRIES)
    prof = bank.customer_profile(nodes, regions, ledger).first()
    assert (prof.region_name, prof.current_node, prof.allocations, prof.balance) == ("North", 1, 3, 0)
