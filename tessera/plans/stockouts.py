"""When all copies of a film at a store are out at once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.sources.tables import read_table


def _running(changes: DataFrame, keys: list[str]) -> DataFrame:
    """``changes`` (keys, at, change) summed by instant, with ``n``, their sum so far, and ``until``, the next instant."""
    own = Window.partitionBy(*keys).orderBy("at")
    return (changes.groupBy(*keys, "at").agg(F.sum("change").alias("change")).where("change != 0")
            .withColumn("n", F.sum("change").over(own.rowsBetween(Window.unboundedPreceding, 0)))
            .withColumn("until", F.lead("at").over(own)))


def _ends(stretches: DataFrame, keys: list[str], start: str, end: str) -> DataFrame:
    """+1 where a stretch starts and -1 where it ends: keys, at, change."""
    both = F.array(F.struct(F.col(start).alias("at"), F.lit(1).alias("change")),
                   F.struct(F.col(end).alias("at"), F.lit(-1).alias("change")))
    return stretches.select(*keys, F.explode(both).alias("e")).select(*keys, "e.*")


def film_stockouts(rentals: DataFrame, inventory: DataFrame) -> DataFrame:
    """How often, and for how many seconds, all copies of a film at a store were out.

    Rentals of one copy that overlap, or follow without a gap, are one absence.  A
    copy that is not back yet is out until the latest date in the records.
    """
    last = rentals.agg(F.greatest(F.max("rental_date"), F.max("return_date")).alias("_last"))
    out = (rentals.join(F.broadcast(last)).select("inventory_id", F.col("rental_date").alias("start"),
                                                  F.coalesce("return_date", "_last").alias("end")).where("end > start"))
    # Where a copy's rentals overlap, only the first start and the last end change whether it is out.
    copy = Window.partitionBy("inventory_id").orderBy("at")
    absences = (_running(_ends(out, ["inventory_id"], "start", "end"), ["inventory_id"])
                .withColumn("_before", F.coalesce(F.lag("n").over(copy), F.lit(0)))
                .select("inventory_id", "at", ((F.col("n") > 0).cast("int") - (F.col("_before") > 0).cast("int")).alias("change"))
                .where("change != 0"))
    place = ["film_id", "store_id"]
    copies = inventory.groupBy(*place).agg(F.count(F.lit(1)).alias("copies"))
    levels = _running(absences.join(inventory.select("inventory_id", *place), "inventory_id"), place)
    seconds = F.expr("timestampdiff(MICROSECOND, at, until)") / 1e6
    none_left = (levels.join(copies, place).where(F.col("n") == F.col("copies")).groupBy(*place)
                 .agg(F.count(F.lit(1)).alias("stockouts"), F.sum(seconds).alias("seconds_out")))
    return (copies.join(none_left, place, "left")
            .select(*place, "copies", F.coalesce("stockouts", F.lit(0)).alias("stockouts"),
                    F.coalesce("seconds_out", F.lit(0.0)).alias("seconds_out")))


FILM_STOCKOUTS_SQL = """
WITH last AS (SELECT greatest(MAX(rental_date), MAX(return_date)) AS latest FROM rental),
out AS (SELECT inventory_id, rental_date AS s, COALESCE(return_date, latest) AS e FROM rental, last
        WHERE COALESCE(return_date, latest) > rental_date),
reach AS (SELECT *, MAX(e) OVER (PARTITION BY inventory_id ORDER BY s, e ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before FROM out),
numbered AS (SELECT *, SUM(CASE WHEN before >= s THEN 0 ELSE 1 END)
                       OVER (PARTITION BY inventory_id ORDER BY s, e ROWS UNBOUNDED PRECEDING) AS absence FROM reach),
absences AS (SELECT inventory_id, MIN(s) AS s, MAX(e) AS e FROM numbered GROUP BY inventory_id, absence),
copies AS (SELECT film_id, store_id, COUNT(*) AS copies FROM inventory GROUP BY ALL),
ends AS (SELECT film_id, store_id, s AS moment, 1 AS change FROM absences JOIN inventory USING (inventory_id)
         UNION ALL SELECT film_id, store_id, e, -1 FROM absences JOIN inventory USING (inventory_id)),
instants AS (SELECT film_id, store_id, moment, SUM(change) AS change FROM ends GROUP BY ALL HAVING SUM(change) <> 0),
levels AS (SELECT *, SUM(change) OVER w AS n, LEAD(moment) OVER w AS until FROM instants
           WINDOW w AS (PARTITION BY film_id, store_id ORDER BY moment)),
found AS (SELECT film_id, store_id, COUNT(*) AS stockouts, SUM(epoch_us(until) - epoch_us(moment)) / 1e6 AS seconds_out
          FROM levels JOIN copies USING (film_id, store_id) WHERE n = copies GROUP BY ALL)
SELECT film_id, store_id, copies, COALESCE(stockouts, 0) AS stockouts, CAST(COALESCE(seconds_out, 0) AS DOUBLE) AS seconds_out
FROM copies LEFT JOIN found USING (film_id, store_id)
"""


def run_film_stockouts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return film_stockouts(read_table(spark, tables_dir, "rental"), read_table(spark, tables_dir, "inventory"))
