"""Clickstream reports and the play-star variants on hand-made event rows.
The users, songs and sessions below are made up for the tests."""

import pytest
from pyspark.sql import functions as F

from tessera.plans import activity
from tessera.sources.tables import ACTIVITY_LOG, ddl

H = 3_600_000


def event(user="7", ts=0, page="NextSong", artist="A", song="S", length=200.0, level="free",
          session=1, item=0, first="Ann", last="Lee", gender="F"):
    return (artist if page == "NextSong" else None, "Logged In", first, gender, item, last,
            length if page == "NextSong" else None, level, "Town, ST", "PUT", page, 1.0, session,
            song if page == "NextSong" else None, 200, ts, "agent", user)


@pytest.fixture
def log(spark):
    rows = [
        event(ts=2 * H), event(ts=10 * H, item=1), event(ts=10 * H, item=1),   # exact repeat
        event(ts=5, page="Home"), event(ts=6, page="NextSong"), event(ts=6, page="Submit Downgrade"),
        event(user="", ts=1, page="Home", first=None, last=None, gender=None),
        event(user="", ts=2, page="NextSong", first=None, last=None, gender=None),
        event(user="9", ts=3, page="About", first="Bo", gender="M", artist="B "),
        event(user="9", ts=23 * H, artist="B ", level="paid", first="Bo", gender="M"),
    ]
    return spark.createDataFrame(rows, ddl(ACTIVITY_LOG))


def test_plays_by_hour_numeric_order(log):
    got = [tuple(r) for r in activity.plays_by_hour(log).collect()]
    assert got == [(0, 2), (2, 1), (10, 2), (23, 1)]


def test_downgrade_phase_shares_instant(log):
    rows = activity.user_downgrade_phase(log).where(F.col("user_id") == "7").collect()
    phase = {(r.ts, r.page): r.phase for r in rows}
    assert phase[(6, "NextSong")] == 1 and phase[(6, "Submit Downgrade")] == 1
    assert phase[(5, "Home")] == 1 and phase[(2 * H, "NextSong")] == 0


def test_pages_not_visited_anonymous(log):
    got = {r.page for r in activity.pages_not_visited_anonymous(log).collect()}
    assert got == {"Submit Downgrade", "About"}


def test_most_played_artist_and_ties(log):
    assert [tuple(r) for r in activity.most_played_artist(log).collect()] == [("A", 5)]
    assert [tuple(r) for r in activity.top_artists_with_ties(log).collect()] == [("A", 5)]


def test_describe_single_value_has_null_stddev(spark):
    df = spark.createDataFrame([event(length=3.0)], ddl(ACTIVITY_LOG))
    r = activity.describe_song_length(df).first()
    assert (r.n, r.mean, r.stddev, r.min, r.max) == (1, 3.0, None, 3.0, 3.0)


def test_avg_songs_between_home_brute_force(log):
    got = activity.avg_songs_between_home(log).first().avg_songs
    # user 7: home at 5 splits plays {2h, 10h, 10h, 6} -> after: 3 plays (period 0), before: none;
    # the play at 6 is after the home visit. '' user: 1 play after its home visit. user 9: 1 play.
    assert got == pytest.approx((4 + 1 + 1) / 3)


def test_dense_play_ids(log):
    ids = sorted(r.play_id for r in activity.dense_play_ids(log).collect())
    assert ids == list(range(1, 7))
