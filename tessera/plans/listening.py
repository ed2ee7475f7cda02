"""Listener reports over the activity log and lookups in the song catalogue:
users with their history, weekly retention, songs played together, and a
music library stored for lookups by year, artist and title."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.time import epoch_ms_to_timestamp
from tessera.operators.keys import dense_ids
from tessera.operators.relational import pick_per_key
from tessera.operators.tables import write_parquet
from tessera.operators.windows import previous_value
from tessera.session import run_folder
from tessera.sources.tables import read_table

#: Pairs of songs that one task counts; it holds each of them with its count.
PAIRS_PER_TASK = 1_000_000


def user_plays(log: DataFrame) -> DataFrame:
    """Plays by known users."""
    return log.where((F.col("page") == "NextSong") & (F.col("userId") != ""))


def dim_users_history(log: DataFrame) -> DataFrame:
    """One row per user and period in which name and level stay the same.

    A play meets the attributes of its time where valid_from <= ts < valid_to.
    Of plays at one instant the last by session, item and attributes counts.
    """
    attributes = ["firstName", "lastName", "level"]
    plays = pick_per_key(user_plays(log), ["userId", "ts"], ["sessionId", "itemInSession", *attributes], [], attributes)
    plays = previous_value(plays.withColumn("now", F.struct(*attributes)), ["userId"], "ts", [], "now", "before")
    # Only the few rows that open a period reach the window over a whole user.
    opened = plays.where(F.col("before").isNull() | ~F.col("now").eqNullSafe(F.col("before")))
    following = F.lead("ts").over(Window.partitionBy("userId").orderBy("ts"))
    return (opened.withColumn("next", following)
            .select(F.col("userId").alias("user_id"), F.col("firstName").alias("first_name"),
                    F.col("lastName").alias("last_name"), "level", epoch_ms_to_timestamp("ts").alias("valid_from"),
                    epoch_ms_to_timestamp("next").alias("valid_to"), F.col("next").isNull().alias("is_current")))


DIM_USERS_HISTORY_SQL = """
WITH ranked AS (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY userId, ts ORDER BY sessionId DESC NULLS LAST,
        itemInSession DESC NULLS LAST, firstName DESC NULLS LAST, lastName DESC NULLS LAST, level DESC NULLS LAST) AS rn
    FROM activity_log WHERE page = 'NextSong' AND userId <> ''),
plays AS (
    SELECT userId, ts, firstName, lastName, level, LAG(ts) OVER w AS p, LAG(firstName) OVER w AS f,
           LAG(lastName) OVER w AS l, LAG(level) OVER w AS v
    FROM ranked WHERE rn = 1 WINDOW w AS (PARTITION BY userId ORDER BY ts)),
opened AS (
    SELECT *, LEAD(ts) OVER (PARTITION BY userId ORDER BY ts) AS n FROM plays
    WHERE p IS NULL OR firstName IS DISTINCT FROM f OR lastName IS DISTINCT FROM l OR level IS DISTINCT FROM v)
SELECT userId AS user_id, firstName AS first_name, lastName AS last_name, level, epoch_ms(ts) AS valid_from,
       epoch_ms(n) AS valid_to, n IS NULL AS is_current FROM opened
"""


def weekly_retention(log: DataFrame) -> DataFrame:
    """Per week of first play and week since, the users of that cohort who play."""
    week = F.to_date(F.date_trunc("week", epoch_ms_to_timestamp("ts")))
    # One row per user and week, so the window sees a user's weeks and not their plays.
    weeks = user_plays(log).select("userId", week.alias("week")).distinct()
    weeks = weeks.withColumn("cohort_week", F.min("week").over(Window.partitionBy("userId")))
    counts = (weeks.withColumn("week_number", (F.datediff("week", "cohort_week") / 7).cast("int"))
              .groupBy("cohort_week", "week_number").agg(F.count(F.lit(1)).alias("listeners")))
    size = F.max(F.when(F.col("week_number") == 0, F.col("listeners"))).over(Window.partitionBy("cohort_week"))
    return counts.withColumn("cohort_size", size).select(
        "cohort_week", "week_number", "cohort_size", "listeners", (F.col("listeners") / F.col("cohort_size")).alias("retention"))


WEEKLY_RETENTION_SQL = """
WITH weeks AS (SELECT DISTINCT userId, CAST(date_trunc('week', epoch_ms(ts)) AS DATE) AS week
               FROM activity_log WHERE page = 'NextSong' AND userId <> ''),
cohorts AS (SELECT userId, MIN(week) AS cohort_week FROM weeks GROUP BY userId),
sizes AS (SELECT cohort_week, COUNT(*) AS cohort_size FROM cohorts GROUP BY cohort_week)
SELECT cohort_week, CAST((week - cohort_week) / 7 AS INTEGER) AS week_number, cohort_size, COUNT(*) AS listeners,
       COUNT(*) / CAST(MAX(cohort_size) AS DOUBLE) AS retention
FROM weeks JOIN cohorts USING (userId) JOIN sizes USING (cohort_week)
GROUP BY cohort_week, week, cohort_size
"""


def _pair_tasks(sessions: DataFrame) -> int:
    """How many tasks the pairs of songs within ``sessions`` need."""
    songs = F.size("heard").cast("bigint")
    pairs = sessions.agg(F.sum(songs * (songs - 1))).first()[0] or 0
    return max(int(sessions.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-pairs // PAIRS_PER_TASK))


def songs_played_together(log: DataFrame, out: str, k: int = 10) -> DataFrame:
    """For each song the ``k`` others that share most sessions with it.

    A song is an (artist, title) pair.  Songs are numbered by artist and title
    in a table under ``out`` first, so that numbers stand for names in counting
    and in ties.  Each song gets the song lists of its sessions, which move
    between tasks at a fraction of the size of single pairs; the pairs are
    made, counted and ranked where the lists arrive.  The lists are dealt to as
    many tasks as their pairs need, which the size of the lists does not tell.
    """
    plays = log.where((F.col("page") == "NextSong") & F.col("artist").isNotNull() & F.col("song").isNotNull())
    numbered = dense_ids(plays.select("artist", "song").distinct(), [F.col("artist"), F.col("song")], "id")
    write_parquet(numbered.withColumn("id", F.col("id").cast("int")), f"{out}/songs")
    songs = log.sparkSession.read.parquet(f"{out}/songs")
    sessions = plays.join(songs, ["artist", "song"]).groupBy("sessionId").agg(F.collect_set("id").alias("heard"))
    sessions = sessions.select("heard").where(F.size("heard") > 1).checkpoint()
    lists = sessions.select(F.explode("heard").alias("one"), "heard").repartition(_pair_tasks(sessions), "one")
    pairs = (lists.select("one", F.explode("heard").alias("other")).where("one != other")
             .groupBy("one", "other").agg(F.count(F.lit(1)).alias("sessions")))
    best = Window.partitionBy("one").orderBy(F.desc("sessions"), "other")
    ranked = (pairs.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
              .join(songs.toDF("other_artist", "other_song", "other"), "other"))
    return (ranked.join(songs.withColumnRenamed("id", "one"), "one")
            .select("artist", "song", "rank", "other_artist", "other_song", "sessions"))


SONGS_PLAYED_TOGETHER_SQL = """
WITH heard AS (SELECT DISTINCT sessionId, artist, song FROM activity_log
               WHERE page = 'NextSong' AND artist IS NOT NULL AND song IS NOT NULL),
pairs AS (SELECT a.artist, a.song, b.artist AS other_artist, b.song AS other_song, COUNT(*) AS sessions
          FROM heard a JOIN heard b ON a.sessionId = b.sessionId AND (a.artist <> b.artist OR a.song <> b.song)
          GROUP BY ALL)
SELECT artist, song, CAST(ROW_NUMBER() OVER (PARTITION BY artist, song
           ORDER BY sessions DESC, other_artist, other_song) AS INTEGER) AS rank, other_artist, other_song, sessions
FROM pairs QUALIFY rank <= 10
"""


def store_music_library(catalogue: DataFrame, out: str) -> DataFrame:
    """Store one row per (year, artist, title, song id) with its greatest
    duration, in a folder per year and in artist and title order within it."""
    order = ["year", "artist_name", "title", "song_id"]
    library = (catalogue.where(F.col("year").isNotNull()).groupBy(*order).agg(F.max("duration").alias("duration"))
               .repartitionByRange(*order).sortWithinPartitions(*order))
    write_parquet(library, out, partition_by=["year"])
    return catalogue.sparkSession.read.schema(library.schema).parquet(out).select(*order, "duration")


def busiest_year(catalogue: DataFrame) -> int | None:
    """The known year with most catalogue records; the earliest of several."""
    years = catalogue.where("year != 0").groupBy("year").count()
    first = years.orderBy(F.desc("count"), "year").first()
    return first["year"] if first else None


def library_lookup(library: DataFrame, year: int | None, artist_name: str | None = None,
                   title: str | None = None) -> DataFrame:
    """Library rows of a year, of an artist in it, or of one title of theirs.

    Key columns are given in storage order, so a title needs its artist.
    """
    if title is not None and artist_name is None:
        raise ValueError("A lookup by title needs the artist too.")
    rows = library.where(F.col("year") == F.lit(year).cast("int"))
    for name, value in (("artist_name", artist_name), ("title", title)):
        if value is not None:
            rows = rows.where(F.col(name) == F.lit(value))
    return rows.orderBy("artist_name", "title", "song_id")


MUSIC_LIBRARY_LOOKUP_SQL = """
SELECT year, artist_name, title, song_id, MAX(duration) AS duration FROM song_catalog
WHERE year = (SELECT year FROM song_catalog WHERE year <> 0 GROUP BY year ORDER BY COUNT(*) DESC, year LIMIT 1)
GROUP BY year, artist_name, title, song_id ORDER BY artist_name, title, song_id
"""


# --- entry points ------------------------------------------------------------

def run_dim_users_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dim_users_history(read_table(spark, tables_dir, "activity_log"))


def run_weekly_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    return weekly_retention(read_table(spark, tables_dir, "activity_log"))


def run_songs_played_together(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    return songs_played_together(read_table(spark, tables_dir, "activity_log"), out or run_folder(spark, "played_together"))


def run_music_library_lookup(spark: SparkSession, tables_dir: str, out: str | None = None, year: int | None = None,
                             artist_name: str | None = None, title: str | None = None) -> DataFrame:
    catalogue = read_table(spark, tables_dir, "song_catalog")
    library = store_music_library(catalogue, out or run_folder(spark, "music_library"))
    return library_lookup(library, busiest_year(catalogue) if year is None else year, artist_name, title)
