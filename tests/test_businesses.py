"""Views of whole businesses and revenue forecasts, on rows made up for the tests."""

import datetime as dt
import os

from bizlens.operators import businesses as bs


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_spellings_of_a_customer_are_one_account(spark):
    day = lambda d: dt.datetime(2025, 3, d)
    lines = spark.createDataFrame([(1, "ANN Lee", 5.0, day(2)), (1, "Ann Lee", 1.5, day(9)), (1, "ann lee", None, None), (1, "Bo", None, None),
                                   (1, None, 7.0, day(1)), (2, "Bo", -3.0, day(4))], "business_id long, customer string, revenue double, sold_at timestamp")
    assert rows(bs.customer_accounts(lines)) == [
        (1, "ANN Lee", 3, 3, 6.5, day(2).date(), day(9).date()), (1, "Bo", 1, 1, None, None, None), (2, "Bo", 1, 1, -3.0, day(4).date(), day(4).date())]


def test_pairs_of_a_basket_are_counted_once(spark):
    lines = spark.createDataFrame([(1, 1, "a", "Tea"), (1, 1, "a", "tea"), (1, 1, "a", "Cup"), (1, 1, "a", "Cup"), (1, 1, "b", "Tea"), (1, 2, "a", "Pot"),
                                   (1, 1, None, "Pot"), (1, 1, "c", None), (2, 3, "a", "Tea")], "business_id long, upload_id long, invoice_id string, product string")
    assert rows(bs.bought_together(lines)) == [(1, "cup", "tea", 1, 1, 2, 3, 1.5)]


def test_cover_uses_the_latest_count_and_recent_sales(spark):
    counts = spark.createDataFrame([(1, 1, "Tea", 9.0, dt.datetime(2025, 1, 1)), (2, 1, "TEA", 30.0, dt.datetime(2025, 5, 1)), (3, 1, "tea", 10.0, dt.datetime(2025, 5, 1)),
                                    (4, 1, "Tea", None, dt.datetime(2025, 6, 1)), (5, 1, "Cup", 4.0, dt.datetime(2025, 1, 1))],
                                   "count_id long, business_id long, product string, stock_level double, counted_at timestamp")
    lines = spark.createDataFrame([(1, "tea", 8.0, dt.datetime(2025, 3, 3)), (1, "Tea", 100.0, dt.datetime(2025, 3, 2)), (1, "Tea", 1.0, dt.datetime(2025, 5, 1)),
                                   (1, None, None, dt.datetime(2025, 5, 31, 23)), (1, "Cup", 5.0, None)], "business_id long, product string, quantity double, sold_at timestamp")
    assert rows(bs.stock_cover(lines, counts)) == [(1, "cup", 4.0, 0.0, None), (1, "tea", 10.0, 9.0, 100.0)]


def test_standing_among_peers(spark):
    metrics = spark.createDataFrame([(1, "m", 5.0), (2, "m", 5.0), (3, "m", 8.0), (4, "m", 1.0), (5, "m", 2.0)], "business_id long, metric string, value double")
    kinds = spark.createDataFrame([(1, "a"), (2, "a"), (3, "a"), (4, "a"), (5, "b")], "business_id long, vertical string")
    found = {r.business_id: (r.peers, r.median, r.standing) for r in bs.peer_benchmark(metrics, kinds).collect()}
    assert found == {1: (4, 5.0, 33.3), 2: (4, 5.0, 33.3), 3: (4, 5.0, 100.0), 4: (4, 5.0, 0.0), 5: (1, 2.0, None)}
