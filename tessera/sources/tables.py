"""Access to the input tables: one Parquet dataset per table under a folder.

Reads are lazy, so Catalyst prunes columns and pushes filters into the scan.
The declared schemas document what each table must carry; ``check_schema``
compares them with what is actually stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Declared column types of the inputs, in Spark's short type names.
ACTIVITY_LOG = [
    ("artist", "string"), ("auth", "string"), ("firstName", "string"),
    ("gender", "string"), ("itemInSession", "int"), ("lastName", "string"),
    ("length", "double"), ("level", "string"), ("location", "string"),
    ("method", "string"), ("page", "string"), ("registration", "double"),
    ("sessionId", "bigint"), ("song", "string"), ("status", "int"),
    ("ts", "bigint"), ("userAgent", "string"), ("userId", "string"),
]
SONG_CATALOG = [
    ("num_songs", "int"), ("artist_id", "string"), ("artist_latitude", "double"),
    ("artist_longitude", "double"), ("artist_location", "string"),
    ("artist_name", "string"), ("song_id", "string"), ("title", "string"),
    ("duration", "double"), ("year", "int"),
]
ACCESS_LOG = [("line", "string")]
BIKE_TRIPS = [
    ("trip_id", "bigint"), ("start_time", "timestamp"), ("end_time", "timestamp"),
    ("bikeid", "bigint"), ("tripduration", "decimal(16,2)"),
    ("from_station_id", "bigint"), ("from_station_name", "string"),
    ("to_station_id", "bigint"), ("to_station_name", "string"),
    ("usertype", "string"), ("gender", "string"), ("birthyear", "int"),
]
FILM = [
    ("film_id", "bigint"), ("title", "string"), ("description", "string"),
    ("release_year", "int"), ("language_id", "bigint"), ("language", "string"),
    ("original_language_id", "bigint"), ("original_language", "string"),
    ("rental_duration", "smallint"), ("rental_rate", "decimal(4,2)"),
    ("length", "smallint"), ("replacement_cost", "decimal(5,2)"),
    ("rating", "string"), ("special_features", "array<string>"),
    ("last_update", "timestamp"),
]
FILM_CATEGORY = [("film_id", "bigint"), ("category_id", "bigint"),
                 ("name", "string"), ("last_update", "timestamp")]
FILM_ACTOR = [("actor_id", "bigint"), ("first_name", "string"),
              ("last_name", "string"), ("film_id", "bigint"),
              ("last_update", "timestamp")]
INVENTORY = [("inventory_id", "bigint"), ("film_id", "bigint"),
             ("store_id", "bigint"), ("last_update", "timestamp")]
RENTAL_STORE = [
    ("store_id", "bigint"), ("manager_staff_id", "bigint"),
    ("manager_first_name", "string"), ("manager_last_name", "string"),
    ("address_id", "bigint"), ("address", "string"), ("address2", "string"),
    ("district", "string"), ("city_id", "bigint"), ("city", "string"),
    ("country_id", "bigint"), ("country", "string"), ("postal_code", "string"),
    ("phone", "string"), ("last_update", "timestamp"),
]
RENTAL_CUSTOMER = [
    ("customer_id", "bigint"), ("store_id", "bigint"), ("first_name", "string"),
    ("last_name", "string"), ("email", "string"), ("address_id", "bigint"),
    ("address", "string"), ("address2", "string"), ("district", "string"),
    ("city_id", "bigint"), ("city", "string"), ("country_id", "bigint"),
    ("country", "string"), ("postal_code", "string"), ("phone", "string"),
    ("activebool", "boolean"), ("create_date", "date"), ("active", "int"),
    ("last_update", "timestamp"),
]
RENTAL = [
    ("rental_id", "bigint"), ("rental_date", "timestamp"),
    ("inventory_id", "bigint"), ("customer_id", "bigint"),
    ("return_date", "timestamp"), ("staff_id", "bigint"),
    ("last_update", "timestamp"),
]
RENTAL_PAYMENT = [
    ("payment_id", "bigint"), ("customer_id", "bigint"), ("staff_id", "bigint"),
    ("rental_id", "bigint"), ("amount", "decimal(5,2)"),
    ("payment_date", "timestamp"),
]

DECLARED = {
    "activity_log": ACTIVITY_LOG,
    "song_catalog": SONG_CATALOG,
    "access_log": ACCESS_LOG,
    "bike_trips": BIKE_TRIPS,
    "film": FILM,
    "film_category": FILM_CATEGORY,
    "film_actor": FILM_ACTOR,
    "inventory": INVENTORY,
    "rental_store": RENTAL_STORE,
    "rental_customer": RENTAL_CUSTOMER,
    "rental": RENTAL,
    "rental_payment": RENTAL_PAYMENT,
}


def ddl(columns: list[tuple[str, str]]) -> str:
    """A DDL schema string such as ``"a bigint, b string"``."""
    return ", ".join(f"`{name}` {kind}" for name, kind in columns)


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Lazily read one input table stored as ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(table_path(tables_dir, name))


class Tables:
    """Named access to the tables of one folder: ``Tables(spark, d).rental``."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.tables_dir, name)

    def __getitem__(self, name: str) -> DataFrame:
        return read_table(self.spark, self.tables_dir, name)
