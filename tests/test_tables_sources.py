"""Table maintenance and file readers: period loads, backfills, routing,
staging and JSON trees, each with reruns and odd input."""

import json
import os

import pytest
from pyspark.sql import functions as F

from tessera.plans import rental_tables, trips
from tessera.sources.tables import read_table


@pytest.fixture(scope="module")
def bike(spark, sf001):
    return read_table(spark, sf001, "bike_trips")


def _snapshot(spark, path):
    return sorted(map(tuple, spark.read.parquet(path).collect()), key=str)


def test_month_load_is_idempotent_and_local(spark, bike, tmp_path):
    out = str(tmp_path / "trips")
    trips.load_month(bike, out, 2018, 5)
    trips.load_month(bike, out, 2018, 6)
    first = _snapshot(spark, out)
    trips.load_month(bike, out, 2018, 6)
    assert _snapshot(spark, out) == first
    months = {(r.year, r.month) for r in spark.read.parquet(out).select("year", "month").distinct().collect()}
    assert months == {(2018, 5), (2018, 6)}


def test_backfill_rerun_and_restart_match_clean_run(spark, bike, tmp_path):
    clean, restarted = str(tmp_path / "clean"), str(tmp_path / "restarted")
    trips.backfill(bike, clean, "2018-01", "2018-12")
    trips.backfill(bike, restarted, "2018-01", "2018-04")     # a run stopped part-way
    trips.backfill(bike, restarted, "2018-01", "2018-12")
    trips.backfill(bike, restarted, "2018-01", "2018-12")     # and a rerun
    assert _snapshot(spark, clean) == _snapshot(spark, restarted)
    assert spark.read.parquet(clean).count() == bike.where(F.year("start_time") == 2018).count()


def test_route_by_month_sees_every_payment(spark, sf001, tmp_path):
    payments = read_table(spark, sf001, "rental_payment")
    stored = rental_tables.route_by_month(payments, str(tmp_path / "p"))
    assert stored.count() == payments.count()
    assert stored.select("payment_id").distinct().count() == payments.count()
    june = spark.read.parquet(str(tmp_path / "p" / "partition=p2022_06"))
    assert june.where((F.month("payment_date") != 6) | (F.year("payment_date") != 2022)).count() == 0
