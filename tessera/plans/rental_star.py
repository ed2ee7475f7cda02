"""The rental sales star: date, customer, movie and store dimensions and a
sales fact built from the normalised rental tables, plus the OLAP questions
asked of it (slice, dice, roll-up, drill-down).

The fact is keyed by payment and resolved through rental and copy; every
dimension is keyed by the id it flattens, so the fact keys need no lookup.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.text import array_literal_text
from tessera.functions.time import date_key, ntz
from tessera.operators import quality
from tessera.operators.relational import top_k
from tessera.operators.tables import run_concurrently, write_parquet
from tessera.plans.rental import MONEY, sales
from tessera.session import run_folder
from tessera.sources.tables import Tables

DEFAULT_AS_OF = dt.datetime(2023, 3, 1)


def fact_sales(t: Tables) -> DataFrame:
    """One row per payment with a rental and copy: date, customer, movie and
    store keys and the amount.  Identical payments stay separate rows."""
    s = sales(t.rental_payment, t.rental, t.inventory)
    return s.select("payment_id", date_key("payment_date").alias("date_key"),
                    F.col("customer_id").alias("customer_key"),
                    F.col("film_id").alias("movie_key"), F.col("store_id").alias("store_key"),
                    F.col("amount").alias("sales_amount"))


FACT_SALES_SQL = """
SELECT p.payment_id, CAST(strftime(p.payment_date, '%Y%m%d') AS INTEGER) AS date_key,
       p.customer_id AS customer_key, i.film_id AS movie_key, i.store_id AS store_key,
       p.amount AS sales_amount
FROM rental_payment p JOIN rental r ON p.rental_id = r.rental_id
JOIN inventory i ON r.inventory_id = i.inventory_id
"""


def run_fact_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fact_sales(Tables(spark, tables_dir))


def dim_date(t: Tables) -> DataFrame:
    """One row per calendar date with a payment."""
    days = t.rental_payment.select(F.to_date("payment_date").alias("date")).distinct()
    d = F.col("date")
    return days.select(date_key(d).alias("date_key"), "date", F.year(d).alias("year"),
                       F.quarter(d).alias("quarter"), F.month(d).alias("month"),
                       F.dayofmonth(d).alias("day"), F.weekofyear(d).alias("week"),
                       (F.weekday(d) >= 5).alias("is_weekend"))


DIM_DATE_SQL = """
SELECT DISTINCT CAST(strftime(CAST(payment_date AS DATE), '%Y%m%d') AS INTEGER) AS date_key,
       CAST(payment_date AS DATE) AS date, CAST(year(payment_date) AS INTEGER) AS year,
       CAST(quarter(payment_date) AS INTEGER) AS quarter, CAST(month(payment_date) AS INTEGER) AS month,
       CAST(day(payment_date) AS INTEGER) AS day, CAST(weekofyear(payment_date) AS INTEGER) AS week,
       isodow(payment_date) >= 6 AS is_weekend
FROM rental_payment
"""


def run_dim_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dim_date(Tables(spark, tables_dir))


def dim_customer(t: Tables, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Customers flattened with their place, stamped with the load time."""
    at = ntz(as_of)
    return t.rental_customer.select(
        F.col("customer_id").alias("customer_key"), "customer_id", "first_name", "last_name",
        "email", "address", "address2", "district", "city", "country", "postal_code", "phone",
        "active", at.alias("create_date"), F.to_date(at).alias("start_date"),
        F.to_date(at).alias("end_date"))


DIM_CUSTOMER_SQL = """
SELECT customer_id AS customer_key, customer_id, first_name, last_name, email, address, address2,
       district, city, country, postal_code, phone, active,
       TIMESTAMP '2023-03-01 00:00:00' AS create_date, DATE '2023-03-01' AS start_date,
       DATE '2023-03-01' AS end_date
FROM rental_customer
"""


def run_dim_customer(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dim_customer(Tables(spark, tables_dir))


def dim_movie(t: Tables) -> DataFrame:
    """Films with their language names and features as array-literal text."""
    return t.film.select(
        F.col("film_id").alias("movie_key"), "film_id", "title", "description", "release_year",
        "language", "original_language", "rental_duration", "length", "rating",
        array_literal_text("special_features").alias("special_features"))


def run_dim_movie(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dim_movie(Tables(spark, tables_dir))


def dim_store(t: Tables, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Stores with their address and manager, stamped with the load date."""
    day = F.to_date(ntz(as_of))
    return t.rental_store.select(
        F.col("store_id").alias("store_key"), "store_id", "address", "address2", "district",
        "city", "country", "postal_code", "manager_first_name", "manager_last_name",
        day.alias("start_date"), day.alias("end_date"))


DIM_STORE_SQL = """
SELECT store_id AS store_key, store_id, address, address2, district, city, country, postal_code,
       manager_first_name, manager_last_name, DATE '2023-03-01' AS start_date,
       DATE '2023-03-01' AS end_date
FROM rental_store
"""


def run_dim_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dim_store(Tables(spark, tables_dir))


def build_sales_star(t: Tables, out: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Store the four dimensions and the fact under ``out``, verify every
    fact key has its dimension row, and return the stored fact."""
    spark = t.spark
    dims = {"dim_date": dim_date(t), "dim_customer": dim_customer(t, as_of),
            "dim_movie": dim_movie(t), "dim_store": dim_store(t, as_of)}
    fact = fact_sales(t).select(F.col("payment_id").alias("sales_key"), "date_key",
                                "customer_key", "movie_key", "store_key", "sales_amount")
    run_concurrently(*[(lambda n=name, d=df: write_parquet(d, f"{out}/{n}"))
                       for name, df in list(dims.items()) + [("fact_sales", fact)]])
    stored = {name: spark.read.parquet(f"{out}/{name}") for name in list(dims) + ["fact_sales"]}
    f = stored["fact_sales"]
    quality.enforce(quality.references([
        ("fact_sales.date_key", f, "date_key", "dim_date.date_key", stored["dim_date"], "date_key"),
        ("fact_sales.customer_key", f, "customer_key", "dim_customer.customer_key",
         stored["dim_customer"], "customer_key"),
        ("fact_sales.movie_key", f, "movie_key", "dim_movie.movie_key", stored["dim_movie"], "movie_key"),
        ("fact_sales.store_key", f, "store_key", "dim_store.store_key", stored["dim_store"], "store_key"),
    ]))
    return f


# --- OLAP over the star ----------------------------------------------------------

def star_sales(t: Tables) -> DataFrame:
    """The fact joined to the dimension attributes the OLAP questions use.
    The planner replicates a dimension if its size in bytes allows."""
    f = fact_sales(t)
    movie = dim_movie(t).select("movie_key", "rating")
    store = dim_store(t).select("store_key", F.col("city").alias("store_city"))
    return (f.join(movie, "movie_key").join(store, "store_key")
             .withColumn("day", (F.col("date_key") % 100).cast("int")))


def _with_customer(t: Tables, s: DataFrame, cols: list[str]) -> DataFrame:
    cust = dim_customer(t).select("customer_key", *cols)
    return s.join(cust, "customer_key")


def revenue_by(s: DataFrame, dims: list[str]) -> DataFrame:
    return s.groupBy(*dims).agg(F.sum("sales_amount").cast(MONEY).alias("revenue"))


def _top20(df: DataFrame, dims: list[str]) -> DataFrame:
    return top_k(df, [F.col("revenue").desc()] + [F.col(c).asc_nulls_first() for c in dims], 20)


def olap_revenue_by_day_rating_city(t: Tables) -> DataFrame:
    return (revenue_by(star_sales(t), ["day", "rating", "store_city"])
            .withColumnRenamed("store_city", "city"))


def olap_slice_rating(t: Tables, rating: str = "PG-13") -> DataFrame:
    s = star_sales(t).where(F.col("rating") == rating)
    g = revenue_by(s, ["day", "rating", "store_city"]).withColumnRenamed("store_city", "city")
    return _top20(g, ["day", "rating", "city"])


def olap_dice(t: Tables, ratings=("PG-13", "PG"), store_ids=(1, 2), days=(1, 15, 30)) -> DataFrame:
    cities = (t.rental_store.where(F.col("store_id").isin(*store_ids))
              .select(F.col("city").alias("store_city")).distinct())
    s = (star_sales(t).where(F.col("rating").isin(*ratings) & F.col("day").isin(*days))
         .join(F.broadcast(cities), "store_city", "left_semi"))  # at most one city per store id
    g = revenue_by(s, ["day", "rating", "store_city"]).withColumnRenamed("store_city", "city")
    return _top20(g, ["day", "rating", "city"])


def olap_roll_up_country(t: Tables) -> DataFrame:
    s = _with_customer(t, star_sales(t), ["country"])
    return _top20(revenue_by(s, ["day", "rating", "country"]), ["day", "rating", "country"])


def olap_drill_down_district(t: Tables) -> DataFrame:
    s = _with_customer(t, star_sales(t), ["district"])
    return _top20(revenue_by(s, ["day", "rating", "district"]), ["day", "rating", "district"])


_STAR_BASE = """
WITH s AS (
    SELECT CAST(day(p.payment_date) AS INTEGER) AS day, f.rating, st.city AS store_city,
           c.country, c.district, p.amount
    FROM rental_payment p JOIN rental r ON p.rental_id = r.rental_id
    JOIN inventory i ON r.inventory_id = i.inventory_id JOIN film f ON i.film_id = f.film_id
    JOIN rental_store st ON i.store_id = st.store_id
    JOIN rental_customer c ON p.customer_id = c.customer_id)
"""
OLAP_REVENUE_BY_DAY_RATING_CITY_SQL = _STAR_BASE + """
SELECT day, rating, store_city AS city, CAST(SUM(amount) AS DECIMAL(18,2)) AS revenue
FROM s GROUP BY 1, 2, 3
"""
OLAP_SLICE_RATING_SQL = _STAR_BASE + """
SELECT day, rating, store_city AS city, CAST(SUM(amount) AS DECIMAL(18,2)) AS revenue
FROM s WHERE rating = 'PG-13' GROUP BY 1, 2, 3
ORDER BY revenue DESC, day NULLS FIRST, rating NULLS FIRST, city NULLS FIRST LIMIT 20
"""
OLAP_DICE_SQL = _STAR_BASE + """
SELECT day, rating, store_city AS city, CAST(SUM(amount) AS DECIMAL(18,2)) AS revenue
FROM s WHERE rating IN ('PG-13', 'PG') AND day IN (1, 15, 30)
  AND store_city IN (SELECT city FROM rental_store WHERE store_id IN (1, 2))
GROUP BY 1, 2, 3
ORDER BY revenue DESC, day NULLS FIRST, rating NULLS FIRST, city NULLS FIRST LIMIT 20
"""
OLAP_ROLL_UP_COUNTRY_SQL = _STAR_BASE + """
SELECT day, rating, country, CAST(SUM(amount) AS DECIMAL(18,2)) AS revenue
FROM s GROUP BY 1, 2, 3
ORDER BY revenue DESC, day NULLS FIRST, rating NULLS FIRST, country NULLS FIRST LIMIT 20
"""
OLAP_DRILL_DOWN_DISTRICT_SQL = _STAR_BASE + """
SELECT day, rating, district, CAST(SUM(amount) AS DECIMAL(18,2)) AS revenue
FROM s GROUP BY 1, 2, 3
ORDER BY revenue DESC, day NULLS FIRST, rating NULLS FIRST, district NULLS FIRST LIMIT 20
"""


def run_olap_revenue_by_day_rating_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    return olap_revenue_by_day_rating_city(Tables(spark, tables_dir))


def run_olap_slice_rating(spark: SparkSession, tables_dir: str) -> DataFrame:
    return olap_slice_rating(Tables(spark, tables_dir))


def run_olap_dice(spark: SparkSession, tables_dir: str) -> DataFrame:
    return olap_dice(Tables(spark, tables_dir))


def run_olap_roll_up_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    return olap_roll_up_country(Tables(spark, tables_dir))


def run_olap_drill_down_district(spark: SparkSession, tables_dir: str) -> DataFrame:
    return olap_drill_down_district(Tables(spark, tables_dir))


def run_rental_sales_star(spark: SparkSession, tables_dir: str, out: str | None = None,
                          as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Build and store the sales star under ``out`` (a fresh run folder by default)."""
    out = out or run_folder(spark, "rental_sales_star")
    return build_sales_star(Tables(spark, tables_dir), out, as_of)


DIM_MOVIE_SQL = r"""
SELECT film_id AS movie_key, film_id, title, description, release_year, language, original_language,
       rental_duration, length, rating,
       CASE WHEN special_features IS NULL THEN NULL ELSE '{' || array_to_string(list_transform(special_features,
            lambda x: CASE WHEN regexp_matches(x, '[\s,"{}\\]') OR x = '' THEN
                '"' || replace(replace(x, '\', '\\'), '"', '\"') || '"' ELSE x END), ',') || '}' END
       AS special_features
FROM film
"""


RENTAL_SALES_STAR_SQL = """
SELECT p.payment_id AS sales_key, CAST(strftime(p.payment_date, '%Y%m%d') AS INTEGER) AS date_key,
       p.customer_id AS customer_key, i.film_id AS movie_key, i.store_id AS store_key,
       p.amount AS sales_amount
FROM rental_payment p JOIN rental r ON p.rental_id = r.rental_id
JOIN inventory i ON r.inventory_id = i.inventory_id
"""
