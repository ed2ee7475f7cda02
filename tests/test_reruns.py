"""Loads that run twice, months that lose their rows, and facts without parents, on small made-up rows."""

import pytest
from pyspark.sql import functions as F
from tessera.plans import  trips
from tessera.sources.tables import read_table


@pytest.fixture
def inputs(spark, odd_dir):
    return read_table(spark, odd_dir, "activity_log"), read_table(spark, odd_dir, "song_catalog")


def test_months_are_replaced_whole(spark, sf001, tmp_path):
    table, out = read_table(spark, sf001, "bike_trips"), str(tmp_path / "trips")
    assert trips.load_month(table.where("false"), out, 2018, 6).count() == 0
    june, july = (trips.load_month(table, out, 2018, m).count() for m in (6, 7))
    assert june and july
    assert trips.load_month(table.where(F.month("start_time") != 6), out, 2018, 6).count() == 0
    assert spark.read.parquet(out).count() == july
    assert trips.backfill(table.where("false"), out, "2018-07", "2018-08").count() == 0
