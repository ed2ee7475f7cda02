"""Clickstream reports over the player's activity log.

Plays are events whose page is exactly 'NextSong'.  Per-user running counts
(downgrade phases, periods between home-page visits) use the bucketed
two-level running count of ``tessera.operators.windows`` so that the heavy
user, or the shared empty id of signed-out visitors, is split across tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.keys import dense_ids
from tessera.operators.relational import top_k, top_with_ties
from tessera.operators.windows import count_markers_from_here, previous_value
from tessera.sources.tables import read_table

NEXT_SONG = "NextSong"
HOME = "Home"
DOWNGRADE = "Submit Downgrade"


def plays(log: DataFrame) -> DataFrame:
    return log.where(F.col("page") == NEXT_SONG)


def signed_in(log: DataFrame) -> DataFrame:
    """Events of identified users: userId neither NULL nor empty."""
    return log.where(F.col("userId").isNotNull() & (F.col("userId") != ""))


# --- plays per hour ---------------------------------------------------------

def plays_by_hour(log: DataFrame) -> DataFrame:
    """Song plays per UTC hour of day, in numeric hour order."""
    hour = F.pmod(F.floor(F.col("ts") / F.lit(3_600_000)), F.lit(24)).cast("int")
    return (plays(log).groupBy(hour.alias("hour"))
            .agg(F.count(F.lit(1)).alias("plays"))
            .orderBy("hour"))


PLAYS_BY_HOUR_SQL = """
SELECT CAST(hour(epoch_ms(ts)) AS INTEGER) AS hour, COUNT(*) AS plays
FROM activity_log WHERE page = 'NextSong' GROUP BY 1 ORDER BY 1
"""


def run_plays_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    return plays_by_hour(read_table(spark, tables_dir, "activity_log"))


# --- downgrade phases -------------------------------------------------------

def downgrade_phase(log: DataFrame, bucket: int | None = None) -> DataFrame:
    """Every signed-in event with ``phase``: the number of that user's
    downgrades at or after its timestamp (equal timestamps share a phase)."""
    events = signed_in(log).select(
        F.col("userId").alias("user_id"), "ts", F.col("sessionId").alias("session_id"),
        F.col("itemInSession").alias("item_in_session"), "page", "level",
        F.col("firstName").alias("first_name"), "song")
    kwargs = {"bucket": bucket} if bucket else {}
    return count_markers_from_here(events, ["user_id"], "ts",
                                   F.col("page") == DOWNGRADE, "phase", **kwargs)


def user_downgrade_phase(log: DataFrame) -> DataFrame:
    return downgrade_phase(log).select("user_id", "ts", "session_id", "item_in_session",
                                       "page", "level", "phase")


USER_DOWNGRADE_PHASE_SQL = """
SELECT userId AS user_id, ts, sessionId AS session_id, itemInSession AS item_in_session,
       page, level,
       SUM(CASE WHEN page = 'Submit Downgrade' THEN 1 ELSE 0 END) OVER (
           PARTITION BY userId ORDER BY ts DESC
           RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS phase
FROM activity_log WHERE userId IS NOT NULL AND userId <> ''
"""


def run_user_downgrade_phase(spark: SparkSession, tables_dir: str) -> DataFrame:
    return user_downgrade_phase(read_table(spark, tables_dir, "activity_log"))


def busiest_user(log: DataFrame) -> DataFrame:
    """One row: the non-empty userId with the most events (ties: smallest)."""
    counts = (log.where(F.col("userId").isNotNull() & (F.col("userId") != ""))
                 .groupBy("userId").agg(F.count(F.lit(1)).alias("_n")))
    return top_k(counts, [F.col("_n").desc(), F.col("userId")], 1).select("userId")


def user_timeline(log: DataFrame, user_id: str | None = None) -> DataFrame:
    """One user's events in time order with level and downgrade phase.

    By default the busiest user.  The user filter is applied before the
    running count, so only that user's events are windowed.
    """
    if user_id is None:
        mine = log.join(F.broadcast(busiest_user(log)), "userId", "left_semi")  # one row
    else:
        mine = log.where(F.col("userId") == F.lit(user_id))
    # ts and item order the timeline; the rest only make ties repeatable.
    return (downgrade_phase(mine)
            .orderBy("ts", "item_in_session", "first_name", "page", "level", "song", "phase")
            .select("ts", "first_name", "page", "level", "song", "phase"))


USER_TIMELINE_SQL = """
WITH busiest AS (
    SELECT userId FROM activity_log WHERE userId IS NOT NULL AND userId <> ''
    GROUP BY userId ORDER BY COUNT(*) DESC, userId LIMIT 1),
phased AS (
    SELECT ts, itemInSession, firstName AS first_name, page, level, song,
           SUM(CASE WHEN page = 'Submit Downgrade' THEN 1 ELSE 0 END) OVER (
               PARTITION BY userId ORDER BY ts DESC
               RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS phase
    FROM activity_log WHERE userId = (SELECT userId FROM busiest))
SELECT ts, first_name, page, level, song, phase FROM phased
ORDER BY ts, itemInSession, first_name NULLS FIRST, page NULLS FIRST, level NULLS FIRST,
         song NULLS FIRST, phase
"""


def run_user_timeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    return user_timeline(read_table(spark, tables_dir, "activity_log"))


# --- songs between home-page visits ----------------------------------------

def _mean_songs_per_period(periods: DataFrame) -> DataFrame:
    per_period = (periods.groupBy("userId", "period")
                  .agg(F.count_if(F.col("page") == NEXT_SONG).alias("songs")))
    return (per_period.where(F.col("songs") > 0)
            .agg(F.avg(F.col("songs").cast("double")).alias("avg_songs")))


def avg_songs_between_home(log: DataFrame) -> DataFrame:
    """Mean songs per (user, period between home visits); songless periods are
    left out; rows sharing a timestamp share a period.  The empty user id is
    one user."""
    rows = log.where(F.col("page").isin(NEXT_SONG, HOME)).select("userId", "ts", "page")
    periods = count_markers_from_here(rows, ["userId"], "ts",
                                      F.col("page") == HOME, "period")
    return _mean_songs_per_period(periods)


AVG_SONGS_BETWEEN_HOME_SQL = """
WITH t AS (
    SELECT userId, page,
           SUM(CASE WHEN page = 'Home' THEN 1 ELSE 0 END) OVER (
               PARTITION BY userId ORDER BY ts DESC
               RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS period
    FROM activity_log WHERE page IN ('NextSong', 'Home')),
g AS (SELECT userId, period, COUNT(*) FILTER (WHERE page = 'NextSong') AS n
      FROM t GROUP BY userId, period)
SELECT CAST(AVG(n) AS DOUBLE) AS avg_songs FROM g WHERE n > 0
"""


def run_avg_songs_between_home(spark: SparkSession, tables_dir: str) -> DataFrame:
    return avg_songs_between_home(read_table(spark, tables_dir, "activity_log"))


def avg_songs_between_home_rows(log: DataFrame) -> DataFrame:
    """The same average with a row-by-row running count: each user's rows
    ordered newest first with (itemInSession, sessionId, page) descending as
    tie-breakers, and every row counting the home visits up to itself."""
    rows = (log.where(F.col("page").isin(NEXT_SONG, HOME))
               .select("userId", "ts", "itemInSession", "sessionId", "page"))
    periods = count_markers_from_here(
        rows, ["userId"], "ts", F.col("page") == HOME, "period",
        tiebreak=[F.col("itemInSession").desc(), F.col("sessionId").desc(),
                  F.col("page").desc()])
    return _mean_songs_per_period(periods)


AVG_SONGS_BETWEEN_HOME_ROWS_SQL = """
WITH t AS (
    SELECT userId, page,
           SUM(CASE WHEN page = 'Home' THEN 1 ELSE 0 END) OVER (
               PARTITION BY userId
               ORDER BY ts DESC, itemInSession DESC, sessionId DESC, page DESC
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS period
    FROM activity_log WHERE page IN ('NextSong', 'Home')),
g AS (SELECT userId, period, COUNT(*) FILTER (WHERE page = 'NextSong') AS n
      FROM t GROUP BY userId, period)
SELECT CAST(AVG(n) AS DOUBLE) AS avg_songs FROM g WHERE n > 0
"""


def run_avg_songs_between_home_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return avg_songs_between_home_rows(read_table(spark, tables_dir, "activity_log"))


# --- small profile questions -----------------------------------------------

def pages_not_visited_anonymous(log: DataFrame) -> DataFrame:
    """Distinct pages never reached by the signed-out (empty id) visitor.
    A NULL page counts as a page.  Visits are counted before the shuffle, so a
    busy page costs no single task."""
    return (log.groupBy("page").agg(F.count_if(F.col("userId") == "").alias("visits"))
               .where("visits = 0").select("page"))


PAGES_NOT_VISITED_ANONYMOUS_SQL = """
SELECT page FROM activity_log EXCEPT SELECT page FROM activity_log WHERE userId = ''
"""


def run_pages_not_visited_anonymous(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pages_not_visited_anonymous(read_table(spark, tables_dir, "activity_log"))


def female_user_count(log: DataFrame) -> DataFrame:
    return (log.where(F.col("gender") == "F")
               .agg(F.count_distinct("userId").alias("female_users")))


FEMALE_USER_COUNT_SQL = """
SELECT COUNT(DISTINCT userId) AS female_users FROM activity_log WHERE gender = 'F'
"""


def run_female_user_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return female_user_count(read_table(spark, tables_dir, "activity_log"))


def artist_play_counts(log: DataFrame) -> DataFrame:
    return (plays(log).where(F.col("artist").isNotNull())
            .groupBy("artist").agg(F.count(F.lit(1)).alias("plays")))


def most_played_artist(log: DataFrame) -> DataFrame:
    return top_k(artist_play_counts(log), [F.col("plays").desc(), F.col("artist")], 1)


MOST_PLAYED_ARTIST_SQL = """
SELECT artist, COUNT(*) AS plays FROM activity_log
WHERE page = 'NextSong' AND artist IS NOT NULL
GROUP BY artist ORDER BY plays DESC, artist LIMIT 1
"""


def run_most_played_artist(spark: SparkSession, tables_dir: str) -> DataFrame:
    return most_played_artist(read_table(spark, tables_dir, "activity_log"))


def top_artists_with_ties(log: DataFrame) -> DataFrame:
    return top_with_ties(artist_play_counts(log), "plays").select("artist", "plays")


TOP_ARTISTS_WITH_TIES_SQL = """
WITH c AS (SELECT artist, COUNT(*) AS plays FROM activity_log
           WHERE page = 'NextSong' AND artist IS NOT NULL GROUP BY artist)
SELECT artist, plays FROM c WHERE plays = (SELECT MAX(plays) FROM c)
"""


def run_top_artists_with_ties(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_artists_with_ties(read_table(spark, tables_dir, "activity_log"))


def describe_song_length(log: DataFrame) -> DataFrame:
    """count, mean, sample standard deviation, min and max of ``length``."""
    length = F.col("length")
    return (log.where(length.isNotNull())
               .agg(F.count(length).alias("n"), F.avg(length).alias("mean"),
                    F.stddev_samp(length).alias("stddev"),
                    F.min(length).alias("min"), F.max(length).alias("max")))


DESCRIBE_SONG_LENGTH_SQL = """
SELECT COUNT(length) AS n, AVG(length) AS mean, STDDEV_SAMP(length) AS stddev,
       MIN(length) AS min, MAX(length) AS max
FROM activity_log WHERE length IS NOT NULL
"""


def run_describe_song_length(spark: SparkSession, tables_dir: str) -> DataFrame:
    return describe_song_length(read_table(spark, tables_dir, "activity_log"))


def distinct_user_levels(log: DataFrame) -> DataFrame:
    return (signed_in(log).groupBy(F.col("userId").alias("user_id"), "level")
            .agg(F.count(F.lit(1)).alias("events")))


DISTINCT_USER_LEVELS_SQL = """
SELECT userId AS user_id, level, COUNT(*) AS events FROM activity_log
WHERE userId IS NOT NULL AND userId <> '' GROUP BY userId, level
"""


def run_distinct_user_levels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return distinct_user_levels(read_table(spark, tables_dir, "activity_log"))


def play_counts(log: DataFrame, fold_case: bool = False) -> DataFrame:
    """Plays per song title, exact or case-folded (map-side combined, so a
    popular title is counted in parallel)."""
    song = F.lower(F.col("song")) if fold_case else F.col("song")
    return plays(log).groupBy(song.alias("song")).agg(F.count(F.lit(1)).alias("plays"))


PLAY_COUNTS_SQL = """
SELECT song, COUNT(*) AS plays FROM activity_log WHERE page = 'NextSong' GROUP BY song
"""


def run_play_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return play_counts(read_table(spark, tables_dir, "activity_log"))


def dense_play_ids(log: DataFrame) -> DataFrame:
    """Gap-free play ids 1..n in (ts, sessionId, itemInSession) order."""
    p = plays(log).select("ts", F.col("sessionId").alias("session_id"),
                          F.col("itemInSession").alias("item_in_session"),
                          F.col("userId").alias("user_id"))
    order = [F.col("ts"), F.col("session_id"), F.col("item_in_session")]
    return dense_ids(p, order, "play_id").select("play_id", "ts", "session_id",
                                                 "item_in_session", "user_id")


DENSE_PLAY_IDS_SQL = """
SELECT ROW_NUMBER() OVER (ORDER BY ts, sessionId, itemInSession) AS play_id,
       ts, sessionId AS session_id, itemInSession AS item_in_session, userId AS user_id
FROM activity_log WHERE page = 'NextSong'
"""


def run_dense_play_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dense_play_ids(read_table(spark, tables_dir, "activity_log"))


def plays_by_hour_sql(spark: SparkSession, log: DataFrame) -> DataFrame:
    """plays_by_hour in Spark SQL, with the hour taken by a SQL-bodied
    temporary function (evaluated in the JVM, not in Python)."""
    spark.sql("CREATE OR REPLACE TEMPORARY FUNCTION hour_of_epoch_ms(ms BIGINT) RETURNS INT "
              "RETURN CAST(hour(timestamp_millis(ms)) AS INT)")
    log.createOrReplaceTempView("activity_events")
    return spark.sql("SELECT hour_of_epoch_ms(ts) AS hour, COUNT(*) AS plays FROM activity_events "
                     "WHERE page = 'NextSong' GROUP BY hour_of_epoch_ms(ts) ORDER BY hour")


PLAYS_BY_HOUR_SQL_SQL = PLAYS_BY_HOUR_SQL


def run_plays_by_hour_sql(spark: SparkSession, tables_dir: str) -> DataFrame:
    return plays_by_hour_sql(spark, read_table(spark, tables_dir, "activity_log"))


def session_summary(log: DataFrame) -> DataFrame:
    """Per signed-in (user, session): events, plays, first and last event
    time and the span between them in milliseconds."""
    return (signed_in(log).groupBy(F.col("userId").alias("user_id"), F.col("sessionId").alias("session_id"))
            .agg(F.count(F.lit(1)).alias("events"),
                 F.count_if(F.col("page") == NEXT_SONG).alias("plays"),
                 F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))
            .withColumn("span_ms", F.col("last_ts") - F.col("first_ts")))


SESSION_SUMMARY_SQL = """
SELECT userId AS user_id, sessionId AS session_id, COUNT(*) AS events,
       COUNT(*) FILTER (WHERE page = 'NextSong') AS plays, MIN(ts) AS first_ts, MAX(ts) AS last_ts,
       MAX(ts) - MIN(ts) AS span_ms
FROM activity_log WHERE userId IS NOT NULL AND userId <> '' GROUP BY userId, sessionId
"""


def run_session_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return session_summary(read_table(spark, tables_dir, "activity_log"))


def daily_active_users(log: DataFrame) -> DataFrame:
    """Per UTC day: distinct signed-in users, events and plays."""
    day = F.to_date(F.timestamp_millis("ts")).alias("day")
    signed = F.when(F.col("userId") != "", F.col("userId"))
    return (log.groupBy(day)
            .agg(F.count_distinct(signed).alias("active_users"), F.count(F.lit(1)).alias("events"),
                 F.count_if(F.col("page") == NEXT_SONG).alias("plays"))
            .orderBy("day"))


DAILY_ACTIVE_USERS_SQL = """
SELECT CAST(epoch_ms(ts) AS DATE) AS day,
       COUNT(DISTINCT CASE WHEN userId <> '' THEN userId END) AS active_users, COUNT(*) AS events,
       COUNT(*) FILTER (WHERE page = 'NextSong') AS plays
FROM activity_log GROUP BY 1 ORDER BY 1
"""


def run_daily_active_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    return daily_active_users(read_table(spark, tables_dir, "activity_log"))


def level_changes(log: DataFrame) -> DataFrame:
    """Per signed-in user: upgrades (free to paid) and downgrades (paid to
    free) between consecutive events in (ts, sessionId, itemInSession) order;
    events tied on all three are ordered by level."""
    events = signed_in(log).select(F.col("userId").alias("user_id"), "ts", "sessionId",
                                   "itemInSession", "level")
    paired = previous_value(events, ["user_id"], "ts", ["sessionId", "itemInSession", "level"],
                            "level", "previous_level")
    return (paired.groupBy("user_id")
            .agg(F.count_if((F.col("previous_level") == "free") & (F.col("level") == "paid")).alias("upgrades"),
                 F.count_if((F.col("previous_level") == "paid") & (F.col("level") == "free")).alias("downgrades")))


LEVEL_CHANGES_SQL = """
WITH e AS (SELECT userId, level, LAG(level) OVER (PARTITION BY userId
               ORDER BY ts, sessionId, itemInSession, level) AS prev
           FROM activity_log WHERE userId IS NOT NULL AND userId <> '')
SELECT userId AS user_id, COUNT(*) FILTER (WHERE prev = 'free' AND level = 'paid') AS upgrades,
       COUNT(*) FILTER (WHERE prev = 'paid' AND level = 'free') AS downgrades
FROM e GROUP BY userId
"""


def run_level_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return level_changes(read_table(spark, tables_dir, "activity_log"))
