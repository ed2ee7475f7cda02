"""Reports, directory views and per-copy functions over the normalised
film-rental database (payments, rentals, copies, films, customers, stores).

Everything is set-based: functions that the source database evaluates once
per row (is this copy in stock? who holds it? what is this customer's
balance?) are computed for every row at once with joins and aggregates.
Money is summed as decimals and widened to decimal(18,2).
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.text import array_literal_text, ascii_terms, capitalize_first, full_name
from tessera.functions.time import ntz, whole_days_between
from tessera.operators.relational import stack_frames, top_k
from tessera.sources.tables import Tables

MONEY = "decimal(18,2)"


def money_sum(col: str = "amount", name: str = "revenue"):
    return F.sum(col).cast(MONEY).alias(name)


def sales(payment: DataFrame, rental: DataFrame, inventory: DataFrame) -> DataFrame:
    """Payments resolved to the rented copy: payment x rental x inventory.
    Payments without a rental or copy drop out; every payment counts once."""
    return (payment.join(rental.select("rental_id", "inventory_id"), "rental_id")
                   .join(inventory.select("inventory_id", "film_id", "store_id"), "inventory_id"))


def _sales(t: Tables) -> DataFrame:
    return sales(t.rental_payment, t.rental, t.inventory)


# --- month x country subtotals --------------------------------------------

def month_country_sales(t: Tables) -> DataFrame:
    stores = t.rental_store.select("store_id", "country")
    return (_sales(t).join(stores, "store_id")
            .select(F.month("payment_date").alias("month"), "country", "amount"))


def olap_grouping_sets_month_country(t: Tables) -> DataFrame:
    """Total, per month, per store country and per both, in one pass."""
    s = month_country_sales(t)
    return (s.groupingSets([["month", "country"], ["month"], ["country"], []], "month", "country")
             .agg(F.grouping_id().cast("int").alias("grouping_id"), money_sum())
             .select("month", "country", "grouping_id", "revenue"))


def olap_cube_month_country(t: Tables) -> DataFrame:
    """All 2^2 groupings of (month, country)."""
    return (month_country_sales(t).cube("month", "country")
            .agg(F.grouping_id().cast("int").alias("grouping_id"), money_sum())
            .select("month", "country", "grouping_id", "revenue"))


def olap_union_month_country(t: Tables) -> DataFrame:
    """The four aggregates computed separately and stacked; month as text."""
    s = month_country_sales(t).withColumn("month", F.col("month").cast("string"))
    return stack_frames(
        s.agg(money_sum()),
        s.groupBy("month").agg(money_sum()),
        s.groupBy("country").agg(money_sum()),
        s.groupBy("month", "country").agg(money_sum()),
    ).select("month", "country", "revenue")


_MONTH_COUNTRY_BASE = """
WITH s AS (
    SELECT CAST(month(p.payment_date) AS INTEGER) AS month, st.country, p.amount
    FROM rental_payment p JOIN rental r ON p.rental_id = r.rental_id
    JOIN inventory i ON r.inventory_id = i.inventory_id
    JOIN rental_store st ON i.store_id = st.store_id)
"""
OLAP_GROUPING_SETS_MONTH_COUNTRY_SQL = _MONTH_COUNTRY_BASE + """
SELECT month, country, CAST(GROUPING(month, country) AS INTEGER) AS grouping_id,
       CAST(SUM(amount) AS DECIMAL(18,2)) AS revenue
FROM s GROUP BY GROUPING SETS ((month, country), (month), (country), ())
"""
OLAP_CUBE_MONTH_COUNTRY_SQL = _MONTH_COUNTRY_BASE + """
SELECT month, country, CAST(GROUPING(month, country) AS INTEGER) AS grouping_id,
       CAST(SUM(amount) AS DECIMAL(18,2)) AS revenue
FROM s GROUP BY CUBE (month, country)
"""
OLAP_UNION_MONTH_COUNTRY_SQL = _MONTH_COUNTRY_BASE + """
SELECT NULL::VARCHAR AS month, NULL::VARCHAR AS country, CAST(SUM(amount) AS DECIMAL(18,2)) AS revenue FROM s
UNION ALL SELECT CAST(month AS VARCHAR), NULL, CAST(SUM(amount) AS DECIMAL(18,2)) FROM s GROUP BY month
UNION ALL SELECT NULL, country, CAST(SUM(amount) AS DECIMAL(18,2)) FROM s GROUP BY country
UNION ALL SELECT CAST(month AS VARCHAR), country, CAST(SUM(amount) AS DECIMAL(18,2)) FROM s GROUP BY month, country
"""


def run_olap_grouping_sets_month_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    return olap_grouping_sets_month_country(Tables(spark, tables_dir))


def run_olap_cube_month_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    return olap_cube_month_country(Tables(spark, tables_dir))


def run_olap_union_month_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    return olap_union_month_country(Tables(spark, tables_dir))


# --- top-ten reports ---------------------------------------------------------

def top_titles(t: Tables, k: int = 10) -> DataFrame:
    per_title = (_sales(t).join(t.film.select("film_id", "title"), "film_id")
                 .groupBy("title").agg(money_sum()))
    return top_k(per_title, [F.col("revenue").desc(), F.col("title")], k)


TOP_TITLES_SQL = """
SELECT f.title, CAST(SUM(p.amount) AS DECIMAL(18,2)) AS revenue
FROM rental_payment p JOIN rental r ON p.rental_id = r.rental_id
JOIN inventory i ON r.inventory_id = i.inventory_id JOIN film f ON i.film_id = f.film_id
GROUP BY f.title ORDER BY revenue DESC, f.title LIMIT 10
"""


def run_top_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_titles(Tables(spark, tables_dir))


def top_cities(t: Tables, k: int = 10) -> DataFrame:
    """Revenue per customer city name; same-named cities merge."""
    per_city = (t.rental_payment.join(t.rental_customer.select("customer_id", "city"), "customer_id")
                .groupBy("city").agg(money_sum()))
    return top_k(per_city, [F.col("revenue").desc(), F.col("city")], k)


TOP_CITIES_SQL = """
SELECT c.city, CAST(SUM(p.amount) AS DECIMAL(18,2)) AS revenue
FROM rental_payment p JOIN rental_customer c ON p.customer_id = c.customer_id
GROUP BY c.city ORDER BY revenue DESC, c.city LIMIT 10
"""


def run_top_cities(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_cities(Tables(spark, tables_dir))


def top_districts(t: Tables, k: int = 10) -> DataFrame:
    """Districts with the most distinct addresses of customers and stores."""
    addresses = stack_frames(t.rental_customer.select("address_id", "district"),
                             t.rental_store.select("address_id", "district"))
    per_district = addresses.groupBy("district").agg(F.count_distinct("address_id").alias("addresses"))
    return top_k(per_district, [F.col("addresses").desc(), F.col("district").asc_nulls_last()], k)


TOP_DISTRICTS_SQL = """
WITH a AS (SELECT address_id, district FROM rental_customer
           UNION ALL SELECT address_id, district FROM rental_store)
SELECT district, COUNT(DISTINCT address_id) AS addresses FROM a
GROUP BY district ORDER BY addresses DESC, district ASC NULLS LAST LIMIT 10
"""


def run_top_districts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_districts(Tables(spark, tables_dir))


def revenue_by_month(t: Tables, k: int = 10) -> DataFrame:
    per_month = (t.rental_payment.groupBy(F.month("payment_date").alias("month"))
                 .agg(money_sum()))
    return top_k(per_month, [F.col("revenue").desc(), F.col("month")], k)


REVENUE_BY_MONTH_SQL = """
SELECT CAST(month(payment_date) AS INTEGER) AS month, CAST(SUM(amount) AS DECIMAL(18,2)) AS revenue
FROM rental_payment GROUP BY 1 ORDER BY revenue DESC, month LIMIT 10
"""


def run_revenue_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return revenue_by_month(Tables(spark, tables_dir))


def revenue_title_city_month(t: Tables, k: int = 10) -> DataFrame:
    s = (_sales(t).join(t.film.select("film_id", "title"), "film_id")
         .join(t.rental_customer.select("customer_id", "city"), "customer_id"))
    per = (s.groupBy("title", "city", F.month("payment_date").alias("month"))
           .agg(money_sum()))
    return top_k(per, [F.col("month"), F.col("revenue").desc(), F.col("title"), F.col("city")], k)


REVENUE_TITLE_CITY_MONTH_SQL = """
SELECT f.title, c.city, CAST(month(p.payment_date) AS INTEGER) AS month,
       CAST(SUM(p.amount) AS DECIMAL(18,2)) AS revenue
FROM rental_payment p JOIN rental r ON p.rental_id = r.rental_id
JOIN inventory i ON r.inventory_id = i.inventory_id JOIN film f ON i.film_id = f.film_id
JOIN rental_customer c ON p.customer_id = c.customer_id
GROUP BY f.title, c.city, 3 ORDER BY month, revenue DESC, f.title, c.city LIMIT 10
"""


def run_revenue_title_city_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return revenue_title_city_month(Tables(spark, tables_dir))


# --- sales views -------------------------------------------------------------

def sales_by_category(t: Tables) -> DataFrame:
    """A payment for a film in two categories counts in both."""
    s = (_sales(t).join(t.film.select("film_id"), "film_id")
         .join(t.film_category.select("film_id", F.col("name").alias("category")), "film_id"))
    return (s.groupBy("category").agg(money_sum(name="total_sales"))
             .orderBy(F.col("total_sales").desc()))


SALES_BY_CATEGORY_SQL = """
SELECT fc.name AS category, CAST(SUM(p.amount) AS DECIMAL(18,2)) AS total_sales
FROM rental_payment p JOIN rental r ON p.rental_id = r.rental_id
JOIN inventory i ON r.inventory_id = i.inventory_id JOIN film f ON i.film_id = f.film_id
JOIN film_category fc ON f.film_id = fc.film_id
GROUP BY fc.name ORDER BY total_sales DESC
"""


def run_sales_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales_by_category(Tables(spark, tables_dir))


def sales_by_store(t: Tables) -> DataFrame:
    """Sales per store labelled 'city,country' with the manager's name."""
    stores = t.rental_store.select(
        "store_id", "city", "country",
        F.concat("city", F.lit(","), "country").alias("store"),
        full_name("manager_first_name", "manager_last_name").alias("manager"))
    per_store = _sales(t).groupBy("store_id").agg(money_sum(name="total_sales"))
    return (per_store.join(stores, "store_id")
            .orderBy("country", "city", "store_id")
            .select("store", "manager", "total_sales"))


SALES_BY_STORE_SQL = """
SELECT st.city || ',' || st.country AS store,
       st.manager_first_name || ' ' || st.manager_last_name AS manager,
       CAST(SUM(p.amount) AS DECIMAL(18,2)) AS total_sales
FROM rental_payment p JOIN rental r ON p.rental_id = r.rental_id
JOIN inventory i ON r.inventory_id = i.inventory_id
JOIN rental_store st ON i.store_id = st.store_id
GROUP BY st.store_id, st.city, st.country, st.manager_first_name, st.manager_last_name
ORDER BY st.country, st.city
"""


def run_sales_by_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales_by_store(Tables(spark, tables_dir))


# --- directories ---------------------------------------------------------------

def customer_list(t: Tables) -> DataFrame:
    c = t.rental_customer
    return c.select(
        F.col("customer_id").alias("id"), full_name("first_name", "last_name").alias("name"),
        "address", F.col("postal_code").alias("zip_code"), "phone", "city", "country",
        F.when(F.col("activebool"), F.lit("active")).otherwise(F.lit("")).alias("notes"),
        F.col("store_id").alias("sid"))


CUSTOMER_LIST_SQL = """
SELECT customer_id AS id, first_name || ' ' || last_name AS name, address,
       postal_code AS zip_code, phone, city, country,
       CASE WHEN activebool THEN 'active' ELSE '' END AS notes, store_id AS sid
FROM rental_customer
"""


def run_customer_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customer_list(Tables(spark, tables_dir))


def staff_list(t: Tables) -> DataFrame:
    s = t.rental_store
    return s.select(
        F.col("manager_staff_id").alias("id"),
        full_name("manager_first_name", "manager_last_name").alias("name"),
        "address", F.col("postal_code").alias("zip_code"), "phone", "city", "country",
        F.col("store_id").alias("sid"))


STAFF_LIST_SQL = """
SELECT manager_staff_id AS id, manager_first_name || ' ' || manager_last_name AS name,
       address, postal_code AS zip_code, phone, city, country, store_id AS sid
FROM rental_store
"""


def run_staff_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    return staff_list(Tables(spark, tables_dir))


def _film_casts(t: Tables, proper_case: bool) -> DataFrame:
    """One row per film with at least one actor: its cast as one string.
    Actors are de-duplicated per film and sorted, so the text is stable."""
    fa = t.film_actor.where(F.col("film_id").isNotNull())
    first, last = F.col("first_name"), F.col("last_name")
    if proper_case:
        first, last = capitalize_first(first), capitalize_first(last)
    names = (fa.select("film_id", "actor_id", F.concat(first, F.lit(" "), last).alias("actor"))
               .dropDuplicates(["film_id", "actor_id"]))
    return (names.groupBy("film_id")
            .agg(F.array_join(F.array_sort(F.collect_list("actor")), ", ").alias("actors")))


def film_list(t: Tables, proper_case: bool = False) -> DataFrame:
    """One row per (film, category) of films that have a cast."""
    cats = t.film_category.select("film_id", F.col("name").alias("category")).dropDuplicates()
    films = t.film.select("film_id", "title", "description", "rental_rate", "length", "rating")
    return (cats.join(films, "film_id").join(_film_casts(t, proper_case), "film_id")
            .select(F.col("film_id").alias("fid"), "title", "description", "category",
                    F.col("rental_rate").alias("price"), "length", "rating", "actors"))


def nicer_film_list(t: Tables) -> DataFrame:
    return film_list(t, proper_case=True)


def _film_list_sql(name: str) -> str:
    return f"""
WITH casts AS (
    SELECT film_id, string_agg(name, ', ' ORDER BY name) AS actors
    FROM (SELECT DISTINCT ON (film_id, actor_id) film_id, actor_id, {name} AS name
          FROM film_actor WHERE film_id IS NOT NULL)
    GROUP BY film_id)
SELECT f.film_id AS fid, f.title, f.description, c.name AS category, f.rental_rate AS price, f.length,
       f.rating, casts.actors
FROM (SELECT DISTINCT film_id, name FROM film_category) c JOIN film f ON c.film_id = f.film_id
JOIN casts ON casts.film_id = f.film_id
"""


FILM_LIST_SQL = _film_list_sql("first_name || ' ' || last_name")
NICER_FILM_LIST_SQL = _film_list_sql(
    "upper(left(first_name, 1)) || lower(substr(first_name, 2)) || ' ' || "
    "upper(left(last_name, 1)) || lower(substr(last_name, 2))")


def run_film_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    return film_list(Tables(spark, tables_dir))


def run_nicer_film_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    return nicer_film_list(Tables(spark, tables_dir))


def actor_info(t: Tables) -> DataFrame:
    """Per actor: 'Category: title, title, ...' entries joined by ', ';
    NULL when none of the actor's films has a category."""
    fa = t.film_actor
    actors = fa.groupBy("actor_id").agg(F.min("first_name").alias("first_name"),
                                        F.min("last_name").alias("last_name"))
    links = (fa.where(F.col("film_id").isNotNull()).select("actor_id", "film_id").dropDuplicates()
             .join(t.film.select("film_id", "title"), "film_id")
             .join(t.film_category.select("film_id", F.col("name").alias("category")).dropDuplicates(),
                   "film_id"))
    entries = (links.groupBy("actor_id", "category")
               .agg(F.array_join(F.array_sort(F.collect_list("title")), ", ").alias("titles"))
               .select("actor_id", F.concat("category", F.lit(": "), "titles").alias("entry")))
    info = (entries.groupBy("actor_id")
            .agg(F.array_join(F.array_sort(F.collect_list("entry")), ", ").alias("film_info")))
    return actors.join(info, "actor_id", "left").select("actor_id", "first_name", "last_name", "film_info")


ACTOR_INFO_SQL = """
WITH links AS (SELECT DISTINCT actor_id, film_id FROM film_actor WHERE film_id IS NOT NULL),
t AS (SELECT l.actor_id, fc.name AS category, f.title FROM links l
      JOIN film f ON f.film_id = l.film_id
      JOIN (SELECT DISTINCT film_id, name FROM film_category) fc ON fc.film_id = l.film_id),
e AS (SELECT actor_id, category || ': ' || string_agg(title, ', ' ORDER BY title) AS entry
      FROM t GROUP BY actor_id, category),
info AS (SELECT actor_id, string_agg(entry, ', ' ORDER BY entry) AS film_info FROM e GROUP BY actor_id),
a AS (SELECT actor_id, min(first_name) AS first_name, min(last_name) AS last_name
      FROM film_actor GROUP BY actor_id)
SELECT a.actor_id, a.first_name, a.last_name, info.film_info FROM a LEFT JOIN info ON info.actor_id = a.actor_id
"""


def run_actor_info(spark: SparkSession, tables_dir: str) -> DataFrame:
    return actor_info(Tables(spark, tables_dir))


# --- per-copy and per-customer functions, for all rows at once --------------

def _open_rentals(rental: DataFrame) -> DataFrame:
    return rental.where(F.col("return_date").isNull())


def inventory_in_stock(t: Tables) -> DataFrame:
    """in_stock: the copy has no rental with a NULL return date."""
    out = _open_rentals(t.rental).select("inventory_id").distinct().withColumn("_out", F.lit(True))
    return (t.inventory.join(out, "inventory_id", "left")
            .select("inventory_id", "film_id", "store_id", F.col("_out").isNull().alias("in_stock")))


INVENTORY_IN_STOCK_SQL = """
SELECT i.inventory_id, i.film_id, i.store_id,
       NOT EXISTS (SELECT 1 FROM rental r WHERE r.inventory_id = i.inventory_id
                   AND r.return_date IS NULL) AS in_stock
FROM inventory i
"""


def run_inventory_in_stock(spark: SparkSession, tables_dir: str) -> DataFrame:
    return inventory_in_stock(Tables(spark, tables_dir))


def inventory_holder(t: Tables) -> DataFrame:
    """The customer of each copy's latest open rental (ties: greatest id)."""
    holder = (_open_rentals(t.rental).groupBy("inventory_id")
              .agg(F.max(F.struct("rental_date", "rental_id", "customer_id")).alias("_h"))
              .select("inventory_id", F.col("_h.customer_id").alias("customer_id")))
    return t.inventory.select("inventory_id").join(holder, "inventory_id", "left")


INVENTORY_HOLDER_SQL = """
WITH o AS (SELECT inventory_id, customer_id,
                  ROW_NUMBER() OVER (PARTITION BY inventory_id
                                     ORDER BY rental_date DESC, rental_id DESC) AS rn
           FROM rental WHERE return_date IS NULL)
SELECT i.inventory_id, o.customer_id FROM inventory i
LEFT JOIN o ON o.inventory_id = i.inventory_id AND o.rn = 1
"""


def run_inventory_holder(spark: SparkSession, tables_dir: str) -> DataFrame:
    return inventory_holder(Tables(spark, tables_dir))


DEFAULT_BALANCE_AS_OF = dt.datetime(2022, 12, 1)


def customer_balance(t: Tables, as_of: dt.datetime = DEFAULT_BALANCE_AS_OF) -> DataFrame:
    """Rental fees plus one per whole overdue day, less payments, up to
    ``as_of``.  The overdue days use the actual return even when it is after
    ``as_of``; an unreturned rental adds no late fee."""
    at = ntz(as_of)
    rentals = (t.rental.where(F.col("rental_date") <= at)
               .join(t.inventory.select("inventory_id", "film_id"), "inventory_id")
               .join(t.film.select("film_id", "rental_rate", "rental_duration"), "film_id"))
    days = whole_days_between(F.col("rental_date"), F.col("return_date"))
    overdue = F.when(F.col("return_date").isNotNull(),
                     F.greatest(F.lit(0), days - F.col("rental_duration"))).otherwise(F.lit(0))
    fees = (rentals.groupBy("customer_id")
            .agg(F.sum("rental_rate").cast(MONEY).alias("_fees"),
                 F.sum(overdue).cast(MONEY).alias("_overdue")))
    paid = (t.rental_payment.where(F.col("payment_date") <= at)
            .groupBy("customer_id").agg(F.sum("amount").cast(MONEY).alias("_paid")))
    zero = F.lit(Decimal("0.00")).cast(MONEY)
    return (t.rental_customer.select("customer_id")
            .join(fees, "customer_id", "left").join(paid, "customer_id", "left")
            .select("customer_id",
                    (F.coalesce("_fees", zero) + F.coalesce("_overdue", zero)
                     - F.coalesce("_paid", zero)).cast(MONEY).alias("balance")))


CUSTOMER_BALANCE_SQL = """
WITH r AS (
    SELECT r.customer_id, f.rental_rate,
           CASE WHEN r.return_date IS NULL THEN 0 ELSE GREATEST(0,
               CAST(floor(epoch_us(r.return_date - r.rental_date) / 86400000000.0) AS BIGINT)
               - f.rental_duration) END AS overdue
    FROM rental r JOIN inventory i ON r.inventory_id = i.inventory_id
    JOIN film f ON i.film_id = f.film_id
    WHERE r.rental_date <= TIMESTAMP '2022-12-01 00:00:00'),
fees AS (SELECT customer_id, SUM(rental_rate) AS fees, SUM(overdue) AS overdue FROM r GROUP BY 1),
paid AS (SELECT customer_id, SUM(amount) AS paid FROM rental_payment
         WHERE payment_date <= TIMESTAMP '2022-12-01 00:00:00' GROUP BY 1)
SELECT c.customer_id,
       CAST(COALESCE(fees.fees, 0) + COALESCE(fees.overdue, 0) - COALESCE(paid.paid, 0) AS DECIMAL(18,2)) AS balance
FROM rental_customer c LEFT JOIN fees ON fees.customer_id = c.customer_id
LEFT JOIN paid ON paid.customer_id = c.customer_id
"""


def run_customer_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customer_balance(Tables(spark, tables_dir))


def rewards_report(t: Tables, min_monthly_purchases: int = 3,
                   min_dollar_amount_purchased: Decimal = Decimal("10.00"),
                   as_of: dt.date = dt.date(2023, 1, 15), months_back: int = 3) -> DataFrame:
    """Customers above both thresholds (strictly) in the calendar month
    ``months_back`` months before ``as_of``.  A zero threshold is an error."""
    if min_monthly_purchases == 0:
        raise ValueError("min_monthly_purchases must be greater than 0")
    if Decimal(min_dollar_amount_purchased) == 0:
        raise ValueError("min_dollar_amount_purchased must be greater than 0")
    y, m = as_of.year, as_of.month - months_back
    while m < 1:
        y, m = y - 1, m + 12
    start = dt.datetime(y, m, 1)
    end = dt.datetime(y + (m == 12), m % 12 + 1, 1)
    # A payment's date is in the month exactly when its timestamp is in
    # [first midnight, next month's first midnight): a range on the stored
    # column, which the scan can use.
    in_month = (F.col("payment_date") >= ntz(start)) & (F.col("payment_date") < ntz(end))
    qualifying = (t.rental_payment.where(in_month)
                  .groupBy("customer_id")
                  .agg(F.count(F.lit(1)).alias("_n"), F.sum("amount").alias("_sum"))
                  .where((F.col("_n") > min_monthly_purchases)
                         & (F.col("_sum") > F.lit(Decimal(min_dollar_amount_purchased))))
                  .select("customer_id"))
    return t.rental_customer.join(qualifying, "customer_id", "left_semi")


REWARDS_REPORT_SQL = """
WITH q AS (SELECT customer_id FROM rental_payment
           WHERE CAST(payment_date AS DATE) >= DATE '2022-10-01'
             AND CAST(payment_date AS DATE) < DATE '2022-11-01'
           GROUP BY customer_id HAVING COUNT(*) > 3 AND SUM(amount) > 10.00)
SELECT * FROM rental_customer WHERE customer_id IN (SELECT customer_id FROM q)
"""


def run_rewards_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rewards_report(Tables(spark, tables_dir))


def big_spenders(t: Tables, threshold: Decimal = Decimal("8.00")) -> DataFrame:
    """Each payment above ``threshold`` joined on customer alone to the
    customer and to every title that customer rented (rows multiply)."""
    big = t.rental_payment.where(F.col("amount") > F.lit(threshold)).select("customer_id")
    items = (t.rental.select("customer_id", "inventory_id")
             .join(t.inventory.select("inventory_id", "film_id"), "inventory_id")
             .join(t.film.select("film_id", "title"), "film_id")
             .select("customer_id", "title"))
    cust = t.rental_customer.select("customer_id",
                                    full_name("first_name", "last_name").alias("name"), "activebool")
    return (big.join(cust, "customer_id").join(items, "customer_id")
            .select("customer_id", "name", "title", "activebool"))


BIG_SPENDERS_SQL = """
SELECT c.customer_id, c.first_name || ' ' || c.last_name AS name, f.title, c.activebool
FROM rental_payment p JOIN rental_customer c ON p.customer_id = c.customer_id
JOIN rental r ON r.customer_id = p.customer_id
JOIN inventory i ON r.inventory_id = i.inventory_id JOIN film f ON i.film_id = f.film_id
WHERE p.amount > 8.00
"""


def run_big_spenders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return big_spenders(Tables(spark, tables_dir))


# --- normal forms and search ----------------------------------------------------

def film_features_1nf(t: Tables) -> DataFrame:
    """One row per film and special feature, with its 1-based position."""
    return (t.film.select("film_id", F.posexplode("special_features").alias("pos", "feature"))
            .select("film_id", (F.col("pos") + 1).cast("int").alias("position"), "feature"))


FILM_FEATURES_1NF_SQL = """
SELECT film_id, CAST(generate_subscripts(special_features, 1) AS INTEGER) AS position,
       unnest(special_features) AS feature
FROM film WHERE special_features IS NOT NULL AND len(special_features) > 0
"""


def run_film_features_1nf(spark: SparkSession, tables_dir: str) -> DataFrame:
    return film_features_1nf(Tables(spark, tables_dir))


def fulltext_search(films: DataFrame, terms: list[str]) -> DataFrame:
    """Films whose title-and-description terms include every query term."""
    doc_terms = ascii_terms(F.concat_ws(" ", F.col("title"), F.coalesce(F.col("description"), F.lit(""))))
    staged = films.select("film_id", "title", doc_terms.alias("_terms"))
    cond = F.lit(True)
    for term in terms:
        cond = cond & F.array_contains("_terms", term.lower())
    return staged.where(cond).select("film_id", "title")


FULLTEXT_SEARCH_FILMS_SQL = """
WITH t AS (SELECT film_id, title,
                  regexp_extract_all(lower(title || ' ' || COALESCE(description, '')), '[a-z0-9]+') AS terms
           FROM film)
SELECT film_id, title FROM t
WHERE list_contains(terms, 'curious') AND list_contains(terms, 'beekeeper')
"""


def run_fulltext_search_films(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fulltext_search(Tables(spark, tables_dir).film, ["curious", "beekeeper"])


def movie_features_text(film: DataFrame) -> DataFrame:
    return film.select("film_id", array_literal_text("special_features").alias("special_features"))


def film_stock(t: Tables) -> DataFrame:
    """Per film and store: copies, copies on the shelf and copies out."""
    return (inventory_in_stock(t).groupBy("film_id", "store_id")
            .agg(F.count(F.lit(1)).alias("copies"),
                 F.count_if(F.col("in_stock")).alias("in_stock"),
                 F.count_if(~F.col("in_stock")).alias("out")))


FILM_STOCK_SQL = """
WITH s AS (SELECT i.film_id, i.store_id,
                  NOT EXISTS (SELECT 1 FROM rental r WHERE r.inventory_id = i.inventory_id
                              AND r.return_date IS NULL) AS in_stock
           FROM inventory i)
SELECT film_id, store_id, COUNT(*) AS copies, COUNT(*) FILTER (WHERE in_stock) AS in_stock,
       COUNT(*) FILTER (WHERE NOT in_stock) AS out
FROM s GROUP BY film_id, store_id
"""


def run_film_stock(spark: SparkSession, tables_dir: str) -> DataFrame:
    return film_stock(Tables(spark, tables_dir))
