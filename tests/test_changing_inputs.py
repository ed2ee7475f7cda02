"""Changing layouts, checked JSON, change logs, several keys in one scan, and a dimension in two roles.

All trips, songs and customers are made up for the tests.
"""

import decimal
import random

import pytest
from pyspark.sql import functions as F

from tessera.operators import quality
from tessera.plans import stations
from tessera.session import run_folder
from tessera.sources import deliveries

COLUMNS = [("id", "bigint"), ("name", "string"), ("fee", "decimal(6,2)"), ("at", "timestamp_ntz"), ("n", "int")]


def rows(df):
    return sorted(map(str, map(tuple, df.collect())))


def test_layouts_meet_in_one_table(spark):
    text = spark.createDataFrame([("1", "", "2.50", "2020-01-02 03:04:05.678901", ""), ("2", None, "", "", " 7 ")],
                                 "id string, name string, fee string, at string, n string")
    shouted = spark.createDataFrame([(9, decimal.Decimal("1.5"), 3)], "EXTRA int, FEE decimal(3,1), ID int")
    got = deliveries.load_deliveries(spark, [text, shouted], COLUMNS, run_folder(spark, "deliveries"))
    assert got.dtypes == COLUMNS
    assert [r[:3] + (r["n"],) for r in map(lambda r: r, got.orderBy("id").collect())] == [
        (1, "", decimal.Decimal("2.50"), None), (2, None, None, 7), (3, None, decimal.Decimal("1.50"), None)]
    assert got.where("id = 1").first()["at"].microsecond == 678901


def test_columns_with_one_name_are_refused(spark):
    with pytest.raises(ValueError):
        deliveries.conform_delivery(spark.createDataFrame([(1, 2)], ["a", "b"]).toDF("id", "ID"), COLUMNS)


def test_keys_of_one_table_share_a_scan(spark, tmp_path):
    spark.createDataFrame([(1, None, 1), (1, None, 2), (2, 5, 3), (3, 5, 3)], "a int, b int, c int").write.parquet(f"{tmp_path}/t")
    df = spark.read.parquet(f"{tmp_path}/t")
    got = quality.unique([("t", df, ["a"]), ("t", df, ["b", "a"]), ("t", df, ["c"]), ("t", df, ["b"])])
    assert [(r["key_columns"], r["observed"]) for r in got.collect()] == [("a", 1), ("b,a", 1), ("c", 1), ("b", 2)]
    assert got._jdf.queryExecution().optimizedPlan().toString().count("parquet") == 1


def test_trips_meet_both_their_stations(spark):
    places = spark.createDataFrame([(1, "A", 10, 41.9, -87.6), (2, "B", 20, 42.0, -87.7)],
                                   "id long, city string, dpcapacity int, latitude double, longitude double")
    trips = spark.createDataFrame([(1, 1, 2), (2, 2, 1), (3, 1, 1), (4, 1, 9), (5, None, 2)],
                                  "trip_id long, from_station_id long, to_station_id long")
    trips = trips.select("*", *[F.lit(None).alias(c) for c in ("start_time", "end_time", "bikeid", "usertype")])
    got = {r["trip_id"]: r for r in stations.trip_history(trips, places).collect()}
    assert (got[1]["from_city"], got[1]["to_docks"], got[2]["from_city"]) == ("A", 20, "B")
    assert got[1]["km"] == got[2]["km"] == pytest.approx(13.855, abs=1e-2)
    assert got[3]["km"] == 0 and got[4]["km"] is None and got[4]["from_docks"] == 10 and got[5]["to_city"] == "B"
    kept = stations.with_role(trips, places, "station_id", "to", {"id": "", "city": "to_city"}, required=True)
    assert kept.count() == 4
