"""A small hand-worked feed read from CSV with export-style headers.

The rows are made up for the test.  They reach every cleaning rule (bad
dates, ids and amounts, zero and fractional quantities, cancelled lines with
raw spellings, a missing address, padded skus, an unpadded date), all six
segments and a spike of exactly 200%.
"""

import datetime
import decimal
import os

import pytest

from orderlens.operators import cleaning, rfm
from orderlens.plans import reports
from orderlens.sources.feed import MissingColumnsError, read_feed_csv

HAND_CSV = """index,Order ID,Date,Status,Fulfilment,Style,SKU,Category,Qty,Amount ,ship-city,ship-state,ship-postal-code,ship-country,B2B,Unnamed: 15
0,A1,04-01-22,Shipped,Merchant,S1,S1-M,Set,1,100,,MAHARASHTRA,411001.0,IN,False,
1,A2,04-10-22,Shipped,Merchant,S1,S1-M,Set,1,100,PUNE,MAHARASHTRA,411001.0,IN,False,
2,A3,05-01-22,Pending,Merchant,S1,S1-M,Set,1,100,PUNE,MAHARASHTRA,411001.0,IN,True,
3,A4,06-29-22,Shipped,Merchant,S1,S1-M,Set,2,500,PUNE,MAHARASHTRA,411001.0,IN,False,
4,A4,06-29-22,Shipped,Merchant,K1,K1-L,kurta,1,400,PUNE,MAHARASHTRA,411001.0,IN,False,
5,B1,4-1-22,,Merchant,K1, K1-L ,kurta,2.7,300,mohali,punjab/mohali,140301,,False,
6,B2,04-05-22,Shipped,Merchant,K1,K1-L,kurta,1,300.25,mohali,PUNJAB,140301,IN,False,
7,C1,06-20-22,Shipped,Merchant,S1,S1-M,Set,1,250,NEW DELHI, delhi ,110001,IN,False,
8,C1,06-20-22,Shipped,Merchant,S1,S1-M,Set,1,250,NEW DELHI, delhi ,110001,IN,False,
9,D1,04-05-22,Shipped,Merchant,K1,K1-L,kurta,1,50,PANAJI,GOA,099999,IN,False,
10,E1,05-20-22,Shipped,Merchant,K1,K1-L,kurta,1,75,KOCHI,KERALA,682001,IN,False,
11,F1,06-25-22,Shipped,Merchant,K1,K1-L,kurta,1,80,PATNA,BIHAR,800001,IN,False,
12,G1,03-31-22,Shipped,Merchant,K1,K1-L,kurta,1,60,JAIPUR,RAJASTHAN,302001,IN,False,
13,H1,05-05-22,Shipped,Merchant,K1,K1-L,kurta,1,40,,,,,False,
14,X1,05-06-22,Cancelled,Merchant,S1,S1-M,Set,0,200,NEW DELHI,DELHI,110001,IN,False,
15,X1,05-06-22,CANCELLED by buyer,Merchant,K1,K1-L,kurta,1,150,NEW DELHI,Delhi ,110001,IN,False,
16,X2,05-07-22,Cancelled,Merchant,S1,S1-M,Set,0,90,,,,,False,
17,X3,05-07-22,Cancelled,Merchant,S1,S1-M,Set,0,,PANAJI,GOA,403001,IN,False,
18,Y1,13-45-22,Shipped,Merchant,S1,S1-M,Set,1,10,PANAJI,GOA,403001,IN,False,
19,NA,05-08-22,Shipped,Merchant,S1,S1-M,Set,1,10,PANAJI,GOA,403001,IN,False,
20,Y3,05-08-22,Shipped,Merchant,S1,S1-M,Set,1,abc,PANAJI,GOA,403001,IN,False,
21,Y4,05-08-22,Shipped,Merchant,S1,S1-M,Set,1,0,PANAJI,GOA,403001,IN,False,
22,Y5,05-08-22,Shipped,Merchant,S1,S1-M,Set,0.5,10,PANAJI,GOA,403001,IN,False,
"""


@pytest.fixture(scope="module")
def hand(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("hand")
    path = os.path.join(folder, "feed.csv")
    with open(path, "w") as fh:
        fh.write(HAND_CSV)
    raw = read_feed_csv(spark, path)
    tx = cleaning.clean_transactions(raw)
    cancelled = cleaning.cancelled_lines(raw)
    customers = rfm.customer_rfm(tx)
    return raw, tx, cancelled, customers


def test_row_counts(hand):
    raw, tx, cancelled, customers = hand
    assert raw.count() == 23
    assert tx.count() == 14
    assert cancelled.count() == 3
    assert customers.count() == 7
    assert reports.product_summary(tx).count() == 2
    assert cleaning.feed_quarantine(raw).count() == 6


def test_quarantine_reasons(hand):
    raw = hand[0]
    got = {r["row_order"]: r["reason"] for r in cleaning.feed_quarantine(raw).collect()}
    assert got == {17: "bad_amount", 18: "bad_date", 19: "missing_order_id", 20: "bad_amount",
                   21: "not_positive", 22: "not_positive"}


def test_customers_table(hand):
    customers = hand[3]
    got = {r["customer_id"]: (r["recency_days"], r["frequency"], float(r["monetary"]), r["country"],
                              r["state"], r["city"], r["rfm_score"], r["segment"], r["is_high_value"])
           for r in customers.collect()}
    assert got == {
        "110001": (10, 1, 500.0, "IN", "Delhi", "New Delhi", "414", "New / Promising", 0),
        "140301": (86, 2, 600.25, "IN", "Punjab/Mohali", "Mohali", "255", "At Risk", 1),
        "302001": (91, 1, 60.0, "IN", "Rajasthan", "Jaipur", "111", "Lost", 0),
        "411001": (1, 4, 1200.0, "IN", "Maharashtra", "Nan", "555", "Champions", 1),
        "682001": (41, 1, 75.0, "IN", "Kerala", "Kochi", "322", "Potential", 0),
        "800001": (5, 1, 80.0, "IN", "Bihar", "Patna", "533", "Loyal", 0),
        "99999": (86, 1, 50.0, "IN", "Goa", "Panaji", "141", "At Risk", 0),
    }


def test_high_value_cutoff(hand):
    row = rfm.high_value_cutoff(hand[3]).first()
    assert row["cutoff"] == pytest.approx(580.2)
    assert (row["n_customers"], row["n_high_value"]) == (7, 2)


def test_reports(hand):
    raw, tx, cancelled, customers = hand
    assert [tuple(r) for r in reports.monthly_revenue(tx).collect()] == [
        ("2022-03", 2022, 3, 60.0, 1, 1, 60.0), ("2022-04", 2022, 4, 850.25, 5, 3, 170.05),
        ("2022-05", 2022, 5, 215.0, 3, 3, 71.67), ("2022-06", 2022, 6, 1480.0, 3, 3, 493.33)]
    assert [tuple(r) for r in reports.top_products(reports.product_summary(tx)).collect()] == [
        ("K1-L", "K1", "kurta", 9, 8, 1305.25), ("S1-M", "S1", "Set", 7, 5, 1300.0)]
    assert [tuple(r) for r in reports.country_spend(tx).collect()] == [
        ("IN", 10, 7, 2265.25), (None, 2, 2, 340.0)]
    assert [tuple(r) for r in reports.anomalous_customers(tx, customers).collect()] == [
        ("411001", 4, 300.0, 900.0, 200.0, "Champions", "Maharashtra", 1)]
    assert [tuple(r) for r in reports.cancellation_by_state(cancelled).collect()] == [
        ("DELHI", 1, 200.0), ("Delhi ", 1, 150.0)]
    assert [tuple(r) for r in reports.kpis(tx, cancelled).collect()] == [
        (2605.25, 12, 8, 217.1, 3, 20.0)]


def test_cleaned_values(hand):
    tx = hand[1]
    row = tx.filter("row_order = 5").first()
    assert (row["sku"], row["qty"], row["status"], row["ship_state"], row["date"],
            row["ship_country"], row["customer_id"]) == \
        ("K1-L", 2, None, "Punjab/Mohali", datetime.date(2022, 4, 1), None, "140301")
    no_address = tx.filter("row_order = 13").first()
    assert (no_address["customer_id"], no_address["ship_state"], no_address["ship_city"]) == \
        ("<NA>", "Nan", "Nan")
    assert tx.filter("row_order = 0").first()["amount"] == decimal.Decimal("100.0000")


def test_empty_kpis(spark, hand):
    tx, cancelled = hand[1].limit(0), hand[2].limit(0)
    assert tuple(reports.kpis(tx, cancelled).first()) == (None, 0, 0, None, 0, None)


def test_missing_required_column(spark, tmp_path):
    path = os.path.join(tmp_path, "bad.csv")
    with open(path, "w") as fh:
        fh.write("Order ID,Date\nA1,04-01-22\n")
    with pytest.raises(MissingColumnsError):
        read_feed_csv(spark, path)


def test_csv_quoting_blank_header_and_tokens(spark, tmp_path):
    # Made-up rows: a quoted city with a comma and doubled quotes, a column
    # with a blank header, NA tokens and outer spaces that must survive.
    text = (
        'index,Order ID,Date,Status,Style,SKU,Category,Qty,Amount,ship-city,ship-state,'
        'ship-postal-code,ship-country,\n'
        '7,Z1,04-01-22,N/A,S1, S1-M ,Set,1,"1,299.00","Port ""Old"" Town, East", goa ,411001.0,IN,x\n'
    )
    path = os.path.join(tmp_path, "quoted.csv")
    with open(path, "w") as fh:
        fh.write(text)
    raw = read_feed_csv(spark, path)
    assert "_c13" not in raw.columns and "index" not in raw.columns
    row = raw.first()
    assert row["row_order"] == 7
    assert row["status"] is None
    assert row["ship_city"] == 'Port "Old" Town, East'
    assert row["ship_state"] == " goa "
    assert row["sku"] == " S1-M "
    assert row["amount"] == "1,299.00"
    assert row["fulfilment"] is None
