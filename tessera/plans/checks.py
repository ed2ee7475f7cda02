"""Data-quality gates over the input tables: non-empty inputs, required
columns filled, keys unique, references resolved, values in their domain,
schemas as declared, and (query, expected value) expectations.

Each ``*_report`` returns one row per check with a ``passed`` flag; the
matching ``gate_*`` raises ``DataQualityError`` when any check fails.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import quality
from tessera.sources.tables import DECLARED, Tables

LOADED_TABLES = ["activity_log", "song_catalog", "access_log", "bike_trips", "film", "film_category",
                 "film_actor", "inventory", "rental_store", "rental_customer", "rental", "rental_payment"]

REQUIRED_COLUMNS = [
    ("activity_log", ["ts", "userId", "page"]),
    ("song_catalog", ["song_id", "title"]),
    ("bike_trips", ["end_time", "birthyear"]),
    ("rental", ["return_date"]),
    ("rental_payment", ["rental_id"]),
    ("rental_customer", ["email"]),
    ("film", ["title", "original_language_id"]),
]

KEYS = [
    ("activity_log", ["sessionId", "itemInSession"]),
    ("song_catalog", ["song_id"]),
    ("bike_trips", ["trip_id"]),
    ("rental", ["rental_id"]),
    ("rental_payment", ["payment_id"]),
    ("rental_customer", ["customer_id"]),
    ("film", ["film_id"]),
    ("inventory", ["inventory_id"]),
    ("film_category", ["film_id", "category_id"]),
    ("film_actor", ["actor_id", "film_id"]),
]

REFERENCES = [
    ("rental", "inventory_id", "inventory", "inventory_id"),
    ("rental", "customer_id", "rental_customer", "customer_id"),
    ("rental", "staff_id", "rental_store", "manager_staff_id"),
    ("rental_payment", "rental_id", "rental", "rental_id"),
    ("rental_payment", "customer_id", "rental_customer", "customer_id"),
    ("inventory", "film_id", "film", "film_id"),
    ("inventory", "store_id", "rental_store", "store_id"),
    ("film_category", "film_id", "film", "film_id"),
    ("film_actor", "film_id", "film", "film_id"),
    ("rental_customer", "store_id", "rental_store", "store_id"),
]

# Allowed values of the enumerated columns.
FILM_RATINGS = ["G", "PG", "PG-13", "R", "NC-17"]
FILM_FEATURES = ["Previews", "Director Notes", "Extra Scenes", "Making Of"]
LOG_LEVELS = ["free", "paid"]
LOG_METHODS = ["GET", "PUT"]
TRIP_USERTYPES = ["Subscriber", "Customer"]


def domain_rules(t: Tables) -> list:
    features_ok = F.forall("special_features",
                           lambda x: F.coalesce(x.isin(*FILM_FEATURES), F.lit(True)))
    film, log, trips = t.film, t.activity_log, t.bike_trips
    return [
        ("film_rating", "film", film, F.col("rating").isin(*FILM_RATINGS)),
        ("film_features", "film", film, features_ok),
        ("log_level", "activity_log", log, F.col("level").isin(*LOG_LEVELS)),
        ("log_method", "activity_log", log, F.col("method").isin(*LOG_METHODS)),
        ("trip_usertype", "bike_trips", trips, F.col("usertype").isin(*TRIP_USERTYPES)),
        ("trip_birthyear", "bike_trips", trips, F.col("birthyear").between(1900, 2018)),
        ("payment_amount", "rental_payment", t.rental_payment, F.col("amount") >= 0),
        ("category_name", "film_category", t.film_category, F.char_length("name") <= 25),
        ("customer_first_name", "rental_customer", t.rental_customer,
         F.char_length("first_name") <= 45),
    ]


EXPECTATIONS = [
    ("SELECT COUNT(*) FROM song_catalog WHERE title IS NULL", 0),
    ("SELECT COUNT(*) FROM activity_log WHERE ts IS NULL", 0),
    ("SELECT COUNT(*) FROM rental_payment WHERE amount < 0", 0),
    ("SELECT COUNT(*) FROM no_such_table", 0),
]


def has_rows_report(t: Tables) -> DataFrame:
    return quality.has_rows({name: t[name] for name in LOADED_TABLES})


def not_null_report(t: Tables) -> DataFrame:
    return quality.not_null({name: (t[name], cols) for name, cols in REQUIRED_COLUMNS})


def unique_report(t: Tables) -> DataFrame:
    return quality.unique([(name, t[name], keys) for name, keys in KEYS])


def references_report(t: Tables) -> DataFrame:
    return quality.references([
        (f"{c}.{cc}", t[c], cc, f"{p}.{pc}", t[p], pc) for c, cc, p, pc in REFERENCES])


def domain_report(t: Tables) -> DataFrame:
    return quality.domain(domain_rules(t))


def schema_report(t: Tables) -> DataFrame:
    return quality.schema_matches(t.spark, {name: t[name] for name in LOADED_TABLES}, DECLARED)


def expectations_report(t: Tables, checks=EXPECTATIONS) -> DataFrame:
    for name in ["song_catalog", "activity_log", "rental_payment"]:
        t[name].createOrReplaceTempView(name)
    return quality.expectations(t.spark, checks)


def gate(report: DataFrame) -> DataFrame:
    """Fail the run when any check failed; return the report otherwise."""
    return quality.enforce(report)


HAS_ROWS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{n}' AS table_name, COUNT(*) AS observed, COUNT(*) > 0 AS passed FROM {n}"
    for n in LOADED_TABLES)
NOT_NULL_SQL = "\nUNION ALL\n".join(
    f"SELECT '{n}' AS table_name, '{c}' AS column_name, COUNT(*) FILTER (WHERE \"{c}\" IS NULL) AS observed, "
    f"COUNT(*) FILTER (WHERE \"{c}\" IS NULL) = 0 AS passed FROM {n}"
    for n, cols in REQUIRED_COLUMNS for c in cols)
UNIQUE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{n}' AS table_name, '{','.join(k)}' AS key_columns, COUNT(*) AS observed, COUNT(*) = 0 AS passed "
    f"FROM (SELECT {', '.join(k)} FROM {n} GROUP BY {', '.join(k)} HAVING COUNT(*) > 1)"
    for n, k in KEYS)
REFERENCES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}.{cc}' AS child, '{p}.{pc}' AS parent, COUNT(*) AS observed, COUNT(*) = 0 AS passed "
    f"FROM {c} WHERE {cc} IS NOT NULL AND {cc} NOT IN (SELECT {pc} FROM {p} WHERE {pc} IS NOT NULL)"
    for c, cc, p, pc in REFERENCES)


def _in_list(values):
    return ", ".join("'" + v + "'" for v in values)


DOMAIN_SQL = f"""
SELECT 'film_rating' AS rule, 'film' AS table_name, COUNT(*) FILTER (WHERE rating NOT IN ({_in_list(FILM_RATINGS)})) AS observed FROM film
UNION ALL SELECT 'film_features', 'film', COUNT(*) FILTER (WHERE len(list_filter(special_features,
    lambda x: x IS NOT NULL AND x NOT IN ({_in_list(FILM_FEATURES)}))) > 0) FROM film
UNION ALL SELECT 'log_level', 'activity_log', COUNT(*) FILTER (WHERE level NOT IN ({_in_list(LOG_LEVELS)})) FROM activity_log
UNION ALL SELECT 'log_method', 'activity_log', COUNT(*) FILTER (WHERE method NOT IN ({_in_list(LOG_METHODS)})) FROM activity_log
UNION ALL SELECT 'trip_usertype', 'bike_trips', COUNT(*) FILTER (WHERE usertype NOT IN ({_in_list(TRIP_USERTYPES)})) FROM bike_trips
UNION ALL SELECT 'trip_birthyear', 'bike_trips', COUNT(*) FILTER (WHERE NOT (birthyear BETWEEN 1900 AND 2018)) FROM bike_trips
UNION ALL SELECT 'payment_amount', 'rental_payment', COUNT(*) FILTER (WHERE amount < 0) FROM rental_payment
UNION ALL SELECT 'category_name', 'film_category', COUNT(*) FILTER (WHERE length(name) > 25) FROM film_category
UNION ALL SELECT 'customer_first_name', 'rental_customer', COUNT(*) FILTER (WHERE length(first_name) > 45) FROM rental_customer
"""
DOMAIN_SQL = f"SELECT rule, table_name, observed, observed = 0 AS passed FROM ({DOMAIN_SQL})"


def run_check_has_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return has_rows_report(Tables(spark, tables_dir))


def run_check_not_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    return not_null_report(Tables(spark, tables_dir))


def run_check_unique(spark: SparkSession, tables_dir: str) -> DataFrame:
    return unique_report(Tables(spark, tables_dir))


def run_check_references(spark: SparkSession, tables_dir: str) -> DataFrame:
    return references_report(Tables(spark, tables_dir))


def run_check_domain(spark: SparkSession, tables_dir: str) -> DataFrame:
    return domain_report(Tables(spark, tables_dir))


def run_check_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    return schema_report(Tables(spark, tables_dir))


def run_check_expectations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return expectations_report(Tables(spark, tables_dir))
