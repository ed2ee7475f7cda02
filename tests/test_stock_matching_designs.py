"""Station stock, film stockouts, song matching and storage comparisons on made-up rows."""

import datetime as dt

import pytest
from tessera.plans import matching, stations, stockouts


def at(hour, minute=0, day=1):
    return dt.datetime(2020, 1, day, hour, minute)


def test_stock_by_hand(spark):
    trips = [(1, at(8), 2, at(9)), (1, at(8), 2, at(9)), (2, at(9), 1, at(10)), (2, at(9), 1, None), (1, at(23), 2, at(1, day=2))]
    got = stations.station_morning_stock(
        spark.createDataFrame(trips, "from_station_id long, start_time timestamp_ntz, to_station_id long, end_time timestamp_ntz"),
        spark.createDataFrame([(1, 1)], "id long, dpcapacity int"))
    day = dt.date(2020, 1, 1)
    assert sorted(map(tuple, got.collect())) == [(1, day, 2, 0, 1, False), (2, day, 0, 0, None, None), (2, dt.date(2020, 1, 2), 0, 1, None, None)]


def test_stockouts_by_hand(spark):
    inventory = spark.createDataFrame([(1, 7, 1), (2, 7, 1), (3, 8, 1)], "inventory_id long, film_id long, store_id long")
    rentals = [(1, at(8), at(12)), (1, at(10), at(13)),  # overlap: out from 8 to 13
               (2, at(9), at(10)), (2, at(10), at(11)),  # no gap: out from 9 to 11
               (2, at(12), at(12)), (2, at(12, 30), None), (99, at(8), at(20))]
    got = stockouts.film_stockouts(spark.createDataFrame(
        rentals, "inventory_id long, rental_date timestamp_ntz, return_date timestamp_ntz"), inventory)
    assert sorted(map(tuple, got.collect())) == [(7, 1, 2, 2, 2.5 * 3600), (8, 1, 1, 0, 0.0)]


def test_names_meet_despite_case_and_spaces(spark):
    log = [("NextSong", "The  Band ", "Song\tOne", 10.0), ("NextSong", "the band", "song one", None), ("NextSong", "X", "Y", 1.0),
           ("NextSong", "The  Band ", "Song\tOne", 10.0), ("Home", "the band", "song one", 1.0), ("NextSong", None, "song one", 1.0)]
    songs = [("s2", "a1", "song one", "THE BAND", 12.0), ("s3", "a1", "Song One", "The Band", 9.0), ("s3", "a1", "Song One", "The Band", 9.0)]
    got = matching.match_plays_to_catalog(
        spark.createDataFrame(log, "page string, artist string, song string, length double"),
        spark.createDataFrame(songs, "song_id string, artist_id string, title string, artist_name string, duration double"))
    assert sorted(map(tuple, got.collect())) == [
        ("The  Band ", "Song\tOne", 10.0, 2, "s3", "a1"), ("X", "Y", 1.0, 1, None, None), ("the band", "song one", None, 1, "s2", "a1")]
