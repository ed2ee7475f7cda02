"""Rentals joined for reporting, and what each store had at the end of a month."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.time import whole_days_between
from tessera.operators.tables import write_parquet
from tessera.session import run_folder
from tessera.sources.tables import Tables


def rental_history(t: Tables) -> DataFrame:
    """Every rental with its customer, copy, film, payments and days late.

    What is missing leaves its columns NULL; no rental is lost or repeated.
    """
    paid = t.rental_payment.groupBy("rental_id").agg(F.sum("amount").alias("paid"))
    customers = t.rental_customer.select("customer_id", F.concat("first_name", F.lit(" "), "last_name").alias("customer"), "city")
    late = whole_days_between("rental_date", "return_date") - F.col("rental_duration")
    return (t.rental.select("rental_id", "rental_date", "return_date", "customer_id", "inventory_id")
            .join(customers, "customer_id", "left")
            .join(t.inventory.select("inventory_id", "store_id", "film_id"), "inventory_id", "left")
            .join(t.film.select("film_id", "title", "rental_duration"), "film_id", "left")
            .join(paid, "rental_id", "left")
            .select("rental_id", "rental_date", "return_date", "customer_id", "customer", "city", "store_id", "film_id", "title",
                    F.coalesce("paid", F.lit(0)).cast("decimal(18,2)").alias("paid"),
                    F.when(late.isNotNull(), F.greatest(late, F.lit(0))).cast("int").alias("days_late")))


RENTAL_HISTORY_SQL = """
SELECT r.rental_id, r.rental_date, r.return_date, r.customer_id, c.first_name || ' ' || c.last_name AS customer, c.city,
       i.store_id, i.film_id, f.title, CAST(COALESCE(p.paid, 0) AS DECIMAL(18, 2)) AS paid,
       CAST(CASE WHEN r.return_date IS NULL OR f.film_id IS NULL THEN NULL
            ELSE GREATEST(0, FLOOR((epoch_us(r.return_date) - epoch_us(r.rental_date)) / 86400000000.0) - f.rental_duration)
            END AS INTEGER) AS days_late
FROM rental r LEFT JOIN rental_customer c USING (customer_id) LEFT JOIN inventory i USING (inventory_id)
LEFT JOIN film f ON f.film_id = i.film_id
LEFT JOIN (SELECT rental_id, SUM(amount) AS paid FROM rental_payment GROUP BY rental_id) p ON p.rental_id = r.rental_id
"""


def _month(value: str | Column) -> Column:
    return F.trunc(F.to_date(value), "month")


def _months(first: Column, last: Column) -> Column:
    """The months from ``first`` to ``last``; none if they are out of order."""
    return F.when(first <= last, F.sequence(first, last, F.expr("interval 1 month")))


def store_month_close(t: Tables) -> DataFrame:
    """Rentals, returns, takings and copies still out per store and month.

    Each rental and payment becomes a count in its month, so only sums per store
    and month meet the calendar.
    """
    dates = (t.rental.select(F.explode(F.array("rental_date", "return_date")).alias("at"))
             .union(t.rental_payment.select("payment_date")))
    span = dates.agg(_month(F.min("at")).alias("first"), _month(F.max("at")).alias("last"))
    # One row of bounds against the fixed list of stores.
    calendar = t.rental_store.select("store_id").join(F.broadcast(span)).select(
        "store_id", F.explode(_months(F.col("first"), F.col("last"))).alias("month"))
    rentals = t.rental.join(t.inventory.select("inventory_id", "store_id"), "inventory_id").select(
        "rental_id", "store_id", "inventory_id", "rental_date", "return_date")

    def counted(column: str, name: str) -> DataFrame:
        return rentals.groupBy("store_id", _month(column).alias("month")).agg(F.count(column).alias(name))

    # A copy is out at the end of every month from its rental to the one before its return.
    until = F.coalesce(F.add_months(_month("return_date"), -1), F.col("last"))
    out = (rentals.join(F.broadcast(span))
           .select("store_id", "inventory_id", F.explode(_months(_month("rental_date"), until)).alias("month")).distinct()
           .groupBy("store_id", "month").agg(F.count(F.lit(1)).alias("copies_out")))
    takings = (t.rental_payment.select("rental_id", "amount", "payment_date").join(rentals.select("rental_id", "store_id"), "rental_id")
               .groupBy("store_id", _month("payment_date").alias("month")).agg(F.sum("amount").alias("takings")))
    closed = calendar
    for part in (counted("rental_date", "rentals"), counted("return_date", "returned"), out, takings):
        closed = closed.join(part, ["store_id", "month"], "left")
    return closed.select("store_id", F.last_day("month").alias("month_end"),
                         *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("rentals", "returned", "copies_out")],
                         F.coalesce("takings", F.lit(0)).cast("decimal(18,2)").alias("takings"))


STORE_MONTH_CLOSE_SQL = """
WITH dates AS (SELECT rental_date AS instant FROM rental UNION ALL SELECT return_date FROM rental
               UNION ALL SELECT payment_date FROM rental_payment),
months AS (SELECT CAST(m AS TIMESTAMP) AS m, CAST(m + INTERVAL 1 MONTH AS TIMESTAMP) AS n FROM (
    SELECT UNNEST(generate_series(date_trunc('month', MIN(instant)), date_trunc('month', MAX(instant)), INTERVAL 1 MONTH)) AS m FROM dates)),
r AS (SELECT rental.*, i.store_id FROM rental JOIN inventory i USING (inventory_id))
SELECT s.store_id, CAST(n - INTERVAL 1 DAY AS DATE) AS month_end,
  (SELECT COUNT(*) FROM r WHERE r.store_id = s.store_id AND rental_date >= m AND rental_date < n) AS rentals,
  (SELECT COUNT(*) FROM r WHERE r.store_id = s.store_id AND return_date >= m AND return_date < n) AS returned,
  (SELECT COUNT(DISTINCT inventory_id) FROM r WHERE r.store_id = s.store_id AND rental_date < n
      AND (return_date IS NULL OR return_date >= n)) AS copies_out,
  CAST(COALESCE((SELECT SUM(amount) FROM rental_payment p JOIN r USING (rental_id)
      WHERE r.store_id = s.store_id AND payment_date >= m AND payment_date < n), 0) AS DECIMAL(18, 2)) AS takings
FROM rental_store s, months
"""


# --- entry points ------------------------------------------------------------

def run_rental_history(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    out = out or run_folder(spark, "rental_history")
    write_parquet(rental_history(Tables(spark, tables_dir)), out)
    return spark.read.parquet(out)


def run_store_month_close(spark: SparkSession, tables_dir: str) -> DataFrame:
    return store_month_close(Tables(spark, tables_dir))
