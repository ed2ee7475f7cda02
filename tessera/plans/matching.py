"""Find the catalogue song behind the names that players report."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.plans.activity import plays
from tessera.sources.tables import read_table


def plain_name(name: str) -> Column:
    """A name in lower case, without white space around it and with one space for each run within."""
    return F.regexp_replace(F.regexp_replace(F.lower(name), r"[ \t\r\n]+", " "), "^ | $", "")


def match_plays_to_catalog(log: DataFrame, catalog: DataFrame) -> DataFrame:
    """Each distinct (artist, song, length) played, with its plays and the ids of the catalogue song it means.

    Of the songs whose title and artist are alike, the one nearest in length is
    meant; ties, and plays without a length, go to the least ids.  Songs that the
    catalogue lacks have no ids.
    """
    played = (plays(log).where("artist is not null and song is not null").groupBy("artist", "song", "length")
              .agg(F.count(F.lit(1)).alias("plays")).withColumn("_title", plain_name("song")).withColumn("_by", plain_name("artist")))
    songs = catalog.select(plain_name("title").alias("_title"), plain_name("artist_name").alias("_by"), "duration",
                           F.struct("song_id", "artist_id").alias("_ids")).distinct()
    apart = F.when(F.col("length").isNull() | F.isnan("length"), 0.0).otherwise(F.abs(F.col("duration") - F.col("length")))
    nearest = F.min(F.when(F.col("_ids").isNotNull(), F.struct(apart.alias("apart"), "_ids"))).alias("_best")
    return (played.join(songs, ["_title", "_by"], "left").groupBy("artist", "song", "length", "plays").agg(nearest)
            .select("artist", "song", "length", "plays", "_best._ids.song_id", "_best._ids.artist_id"))


MATCH_PLAYS_TO_CATALOG_SQL = r"""
WITH played AS (SELECT artist, song, length, COUNT(*) AS plays FROM activity_log
                WHERE page = 'NextSong' AND artist IS NOT NULL AND song IS NOT NULL GROUP BY ALL),
ranked AS (
    SELECT p.*, c.song_id, c.artist_id, ROW_NUMBER() OVER (PARTITION BY p.artist, p.song, p.length ORDER BY
        CASE WHEN p.length IS NULL OR isnan(p.length) THEN 0 ELSE abs(c.duration - p.length) END, c.song_id, c.artist_id) AS place
    FROM played p LEFT JOIN song_catalog c
      ON trim(regexp_replace(lower(p.song), '[ \t\r\n]+', ' ', 'g')) = trim(regexp_replace(lower(c.title), '[ \t\r\n]+', ' ', 'g'))
     AND trim(regexp_replace(lower(p.artist), '[ \t\r\n]+', ' ', 'g')) = trim(regexp_replace(lower(c.artist_name), '[ \t\r\n]+', ' ', 'g')))
SELECT artist, song, length, plays, song_id, artist_id FROM ranked WHERE place = 1
"""


def run_match_plays_to_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    return match_plays_to_catalog(read_table(spark, tables_dir, "activity_log"), read_table(spark, tables_dir, "song_catalog"))
