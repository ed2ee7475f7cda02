"""Rental reports: subtotal equivalences, thresholds, balances and copy
status on the sf0.01 tables and on hand-made rows."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tessera.plans import rental, rental_star
from tessera.sources.tables import Tables


@pytest.fixture(scope="module")
def t(spark, sf001):
    return Tables(spark, sf001)


def test_cube_equals_grouping_sets_equals_union(t):
    cube = {tuple(r) for r in rental.olap_cube_month_country(t).collect()}
    sets = {tuple(r) for r in rental.olap_grouping_sets_month_country(t).collect()}
    union = [(None if m is None else str(m), c, v) for m, c, _, v in cube]
    assert cube == sets
    got = [tuple(r) for r in rental.olap_union_month_country(t).collect()]
    assert sorted(union, key=str) == sorted(got, key=str)


def test_fact_total_equals_matched_payment_total(t):
    fact = rental_star.fact_sales(t).agg(F.sum("sales_amount")).first()[0]
    cube_total = [r.revenue for r in rental.olap_cube_month_country(t).collect() if r.grouping_id == 3][0]
    assert fact == cube_total


def test_rewards_report_rejects_zero_thresholds(t):
    with pytest.raises(ValueError):
        rental.rewards_report(t, min_monthly_purchases=0)
    with pytest.raises(ValueError):
        rental.rewards_report(t, min_dollar_amount_purchased=Decimal("0"))


def test_array_literal_text(spark):
    df = spark.createDataFrame([(["Previews", "Making Of"],), ([],), (None,), (['a"b', "c,d"],)],
                               "f array<string>")
    from tessera.functions.text import array_literal_text
    got = [r[0] for r in df.select(array_literal_text("f")).collect()]
    assert got == ['{Previews,"Making Of"}', "{}", None, '{"a\\"b","c,d"}']


class Small:
    """A tiny rental database built in the test; names are made up."""

    def __init__(self, spark):
        ts = lambda s: dt.datetime.fromisoformat(s)
        self.spark = spark
        self.tables = {
            "rental": spark.createDataFrame([
                (1, ts("2022-11-01 10:00:00"), 10, 100, ts("2022-11-09 09:00:00"), 1, ts("2022-11-09 09:00:00")),
                (2, ts("2022-11-20 10:00:00"), 10, 101, None, 1, ts("2022-11-20 10:00:00")),
                (3, ts("2022-11-25 10:00:00"), 11, 100, ts("2022-12-30 10:00:00"), 1, ts("2022-12-30 10:00:00")),
            ], "rental_id long, rental_date timestamp_ntz, inventory_id long, customer_id long, "
               "return_date timestamp_ntz, staff_id long, last_update timestamp_ntz"),
            "inventory": spark.createDataFrame([(10, 1, 1, None), (11, 1, 1, None), (12, 1, 2, None)],
                                               "inventory_id long, film_id long, store_id long, last_update timestamp_ntz"),
            "film": spark.createDataFrame([(1, Decimal("2.99"), 3)],
                                          "film_id long, rental_rate decimal(4,2), rental_duration smallint"),
            "rental_payment": spark.createDataFrame([
                (1, 100, 1, 1, Decimal("2.99"), ts("2022-11-01 10:05:00")),
                (2, 100, 1, 3, Decimal("1.00"), ts("2022-12-05 10:05:00")),
            ], "payment_id long, customer_id long, staff_id long, rental_id long, amount decimal(5,2), "
               "payment_date timestamp_ntz"),
            "rental_customer": spark.createDataFrame([(100,), (101,), (102,)], "customer_id long"),
        }

    def __getattr__(self, name):
        return self.tables[name]

    def __getitem__(self, name):
        return self.tables[name]


def test_copy_status_and_holder(spark):
    small = Small(spark)
    stock = {r.inventory_id: r.in_stock for r in rental.inventory_in_stock(small).collect()}
    assert stock == {10: False, 11: True, 12: True}          # 12 never rented
    holder = {r.inventory_id: r.customer_id for r in rental.inventory_holder(small).collect()}
    assert holder == {10: 101, 11: None, 12: None}


def test_customer_balance_late_fee_uses_actual_return(spark):
    small = Small(spark)
    got = {r.customer_id: r.balance for r in rental.customer_balance(small, dt.datetime(2022, 12, 1)).collect()}
    # customer 100: fees 2.99 + 2.99; overdue: rental 1 is 7 days (4 late), rental 3 returned
    # after the date, 35 days (32 late); paid 2.99 before the date.
    assert got[100] == Decimal("2.99") * 2 + 4 + 32 - Decimal("2.99")
    assert got[101] == Decimal("2.99")                       # still out: no late fee
    assert got[102] == Decimal("0.00")
