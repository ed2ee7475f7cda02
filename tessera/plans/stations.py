"""Bike traffic per city and trips with both their stations: trips meet the station directory by station id."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.operators import quality
from tessera.operators.tables import write_parquet
from tessera.operators.versions import VersionedTable
from tessera.session import run_folder
from tessera.sources.tables import read_table


def traffic_per_station(trips: DataFrame) -> DataFrame:
    """Departures, arrivals and trips (a round trip is one) per station id."""
    loop = F.col("from_station_id").eqNullSafe(F.col("to_station_id")).cast("long")
    ends = F.array(F.struct(F.col("from_station_id").alias("id"), F.lit(1).alias("departs"), F.lit(0).cast("long").alias("loop")),
                   F.struct(F.col("to_station_id").alias("id"), F.lit(0).alias("departs"), loop.alias("loop")))
    return (trips.select(F.explode(ends).alias("e")).select("e.*").groupBy("id")
            .agg(F.sum("departs").alias("departures"), F.sum(1 - F.col("departs")).alias("arrivals"),
                 (F.count(F.lit(1)) - F.sum("loop")).alias("trips")))


def city_bike_traffic(trips: DataFrame, stations: DataFrame, out: str) -> DataFrame:
    """Stations, docks, departures and arrivals per city.

    Stops if either input is empty.  Traffic at stations that the directory does
    not list stands in a row without a city; ``out``/unlisted names them.
    """
    quality.enforce(quality.has_rows({"trips": trips, "stations": stations}))
    traffic = traffic_per_station(trips)
    unlisted = traffic.join(stations.select("id"), "id", "left_anti")
    write_parquet(unlisted.select(F.col("id").alias("station_id"), "trips"), f"{out}/unlisted")
    sums = [F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c) for c in ("departures", "arrivals")]
    cities = (stations.join(traffic, "id", "left").groupBy("city")
              .agg(F.count(F.lit(1)).alias("stations"), F.coalesce(F.sum("dpcapacity"), F.lit(0)).alias("docks"), *sums))
    rest = (unlisted.agg(F.count(F.lit(1)).alias("n"), *sums).where("n > 0")
            .select(F.lit(None).cast("string").alias("city"), F.lit(0).cast("long").alias("stations"),
                    F.lit(0).cast("long").alias("docks"), "departures", "arrivals"))
    write_parquet(cities.unionByName(rest), f"{out}/cities")
    return trips.sparkSession.read.parquet(f"{out}/cities")


CITY_BIKE_TRAFFIC_SQL = """
WITH ends AS (SELECT from_station_id AS id, 1 AS d, 0 AS a FROM bike_trips
              UNION ALL SELECT to_station_id, 0, 1 FROM bike_trips),
traffic AS (SELECT id, SUM(d) AS d, SUM(a) AS a FROM ends GROUP BY id)
SELECT city, COUNT(*) AS stations, CAST(SUM(dpcapacity) AS BIGINT) AS docks, CAST(COALESCE(SUM(d), 0) AS BIGINT) AS departures,
       CAST(COALESCE(SUM(a), 0) AS BIGINT) AS arrivals
FROM bike_stations LEFT JOIN traffic USING (id) GROUP BY city
UNION ALL
SELECT NULL, 0, 0, CAST(SUM(d) AS BIGINT), CAST(SUM(a) AS BIGINT) FROM traffic
WHERE id IS NULL OR id NOT IN (SELECT id FROM bike_stations) HAVING COUNT(*) > 0
"""


def run_city_bike_traffic(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    return city_bike_traffic(read_table(spark, tables_dir, "bike_trips"), read_table(spark, tables_dir, "bike_stations"),
                             out or run_folder(spark, "city_bike_traffic"))


#: Radius of the Earth as a sphere, in kilometres.
EARTH_KM = 6371


def distance_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Great-circle distance between two places in degrees; the same both ways, exact for near places too."""
    lat1, lon1, lat2, lon2 = (F.radians(c.cast("double")) for c in (lat1, lon1, lat2, lon2))
    across = F.pow(F.sin((lat2 - lat1) / 2), 2) + F.cos(lat1) * F.cos(lat2) * F.pow(F.sin((lon2 - lon1) / 2), 2)
    return 2 * EARTH_KM * F.asin(F.sqrt(F.when(across > 1, 1.0).otherwise(across)))


def with_role(facts: DataFrame, dimension: DataFrame, key: str, role: str, columns: dict[str, str],
              required: bool = False) -> DataFrame:
    """``facts`` with columns of a ``dimension`` that plays one of several roles.

    The fact column ``<role>_<key>`` finds the dimension row by the first of
    ``columns``; the others are added under their new names.  Facts without such
    a row stay with NULLs, or go if the role is ``required``.
    """
    own, *others = columns
    part = dimension.select(F.col(own).alias("_role_key"), *[F.col(c).alias(columns[c]) for c in others])
    return facts.join(part, F.col(f"{role}_{key}") == F.col("_role_key"), "inner" if required else "left").drop("_role_key")


def trip_history(trips: DataFrame, stations: DataFrame) -> DataFrame:
    """Every trip with city and docks of its departure and arrival stations and the kilometres between them.

    The directory is joined once for each end; a station that it does not list
    leaves that end's columns and the distance NULL.
    """
    both = trips
    for end in ("from", "to"):
        both = with_role(both, stations, "station_id", end, {
            "id": "", "city": f"{end}_city", "dpcapacity": f"{end}_docks",
            "latitude": f"_{end}_lat", "longitude": f"_{end}_lon"})
    km = distance_km(*[F.col(f"_{end}_{c}") for end in ("from", "to") for c in ("lat", "lon")])
    return both.select("trip_id", "start_time", "end_time", "bikeid", "usertype", "from_station_id", "from_city",
                       "from_docks", "to_station_id", "to_city", "to_docks", km.alias("km"))


TRIP_HISTORY_SQL = """
SELECT trip_id, start_time, end_time, bikeid, usertype, from_station_id, a.city AS from_city, a.dpcapacity AS from_docks,
       to_station_id, b.city AS to_city, b.dpcapacity AS to_docks,
       2 * 6371 * asin(sqrt(pow(sin(radians(CAST(b.latitude AS DOUBLE) - CAST(a.latitude AS DOUBLE)) / 2), 2)
           + cos(radians(CAST(a.latitude AS DOUBLE))) * cos(radians(CAST(b.latitude AS DOUBLE)))
           * pow(sin(radians(CAST(b.longitude AS DOUBLE) - CAST(a.longitude AS DOUBLE)) / 2), 2))) AS km
FROM bike_trips LEFT JOIN bike_stations a ON from_station_id = a.id LEFT JOIN bike_stations b ON to_station_id = b.id
"""


def run_trip_history(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Store the trip history in place of the last one; readers keep the old one until the new one is whole."""
    history = trip_history(read_table(spark, tables_dir, "bike_trips"), read_table(spark, tables_dir, "bike_stations"))
    return VersionedTable(spark, out or run_folder(spark, "trip_history")).replace(history)


def station_morning_stock(trips: DataFrame, stations: DataFrame) -> DataFrame:
    """Bikes and free docks that each station needs at midnight to serve every trip of the day.

    A departure takes a bike and an arrival brings one; those of one instant
    cancel out.  The highest net loss of the day is the bikes needed, the highest
    net gain the docks.  ``enough`` says whether the station has docks for both.
    """
    ends = F.array(F.struct(F.col("from_station_id").alias("station_id"), F.col("start_time").alias("at"), F.lit(1).alias("taken")),
                   F.struct(F.col("to_station_id").alias("station_id"), F.col("end_time").alias("at"), F.lit(-1).alias("taken")))
    instants = (trips.select(F.explode(ends).alias("e")).select("e.*").where("at is not null")
                .groupBy("station_id", F.to_date("at").alias("day"), "at").agg(F.sum("taken").alias("taken")))
    # A window holds one station's day, so it does not grow with the years.
    so_far = Window.partitionBy("station_id", "day").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    needs = (instants.withColumn("loss", F.sum("taken").over(so_far)).groupBy("station_id", "day")
             .agg(F.greatest(F.max("loss"), F.lit(0)).alias("bikes_needed"), F.greatest(-F.min("loss"), F.lit(0)).alias("docks_needed")))
    return (needs.join(stations.select(F.col("id").alias("station_id"), F.col("dpcapacity").alias("docks")), "station_id", "left")
            .withColumn("enough", F.col("bikes_needed") + F.col("docks_needed") <= F.col("docks")))


STATION_MORNING_STOCK_SQL = """
WITH ends AS (SELECT from_station_id AS station_id, start_time AS moment, 1 AS taken FROM bike_trips
              UNION ALL SELECT to_station_id, end_time, -1 FROM bike_trips WHERE end_time IS NOT NULL),
instants AS (SELECT station_id, moment, SUM(taken) AS taken FROM ends GROUP BY ALL),
losses AS (SELECT station_id, CAST(moment AS DATE) AS day,
                  SUM(taken) OVER (PARTITION BY station_id, CAST(moment AS DATE) ORDER BY moment) AS loss FROM instants),
needs AS (SELECT station_id, day, CAST(greatest(MAX(loss), 0) AS BIGINT) AS bikes_needed,
                 CAST(greatest(-MIN(loss), 0) AS BIGINT) AS docks_needed FROM losses GROUP BY ALL)
SELECT needs.*, dpcapacity AS docks, bikes_needed + docks_needed <= dpcapacity AS enough
FROM needs LEFT JOIN bike_stations ON station_id = id
"""


def run_station_morning_stock(spark: SparkSession, tables_dir: str) -> DataFrame:
    return station_morning_stock(read_table(spark, tables_dir, "bike_trips"), read_table(spark, tables_dir, "bike_stations"))
