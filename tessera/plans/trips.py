"""Bike-trip loads and reports: month-partitioned loads and backfills that
replace only their own partitions, station traffic, rider cohorts and
per-bike duration facts, with a gated load that stops on empty input."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.time import month_range, ntz
from tessera.operators import quality
from tessera.operators.versions import VersionedTable
from tessera.operators.tables import replace_partitions, write_parquet
from tessera.session import run_folder
from tessera.sources.tables import BIKE_TRIPS, read_table

TRIP_COLUMNS = [name for name, _ in BIKE_TRIPS]


def _in_range(col: str, start: str, end: str):
    return (F.col(col) >= ntz(start)) & (F.col(col) < ntz(end))


def _with_month(trips: DataFrame) -> DataFrame:
    return (trips.withColumn("year", F.year("start_time").cast("int"))
                 .withColumn("month", F.month("start_time").cast("int")))


def load_month(trips: DataFrame, out: str, year: int, month: int) -> DataFrame:
    """Replace partition year/month of the table at ``out`` with the trips
    that start in that month; other partitions stay as they are."""
    name = f"{year}-{month:02d}"
    return backfill(trips, out, name, name)


def backfill(trips: DataFrame, out: str, start: str = "2018-01", end: str = "2018-12") -> DataFrame:
    """Load every month from ``start`` to ``end`` (inclusive, 'YYYY-MM').

    Each month's partition is replaced whole, also by nothing if it has no
    trips any more, and months outside the range are untouched.  So a rerun or
    a restart after a failure gives the table a single clean run would.
    """
    spark = trips.sparkSession
    first, last = ((int(y) * 12 + int(m) - 1) for y, m in (start.split("-"), end.split("-")))
    lo, hi = month_range(first // 12, first % 12 + 1)[0], month_range(last // 12, last % 12 + 1)[1]
    rows = _with_month(trips.where(_in_range("start_time", lo, hi)))
    replace_partitions(rows, out, ["year", "month"])
    filled = {(r["year"], r["month"]) for r in rows.select("year", "month").distinct().collect()}
    nothing = spark.createDataFrame([], trips.schema)
    for n in range(first, last + 1):
        if (n // 12, n % 12 + 1) not in filled:
            write_parquet(nothing, f"{out}/year={n // 12}/month={n % 12 + 1}")
    return (spark.read.schema(rows.schema).parquet(out)
            .where((F.col("year") * 12 + F.col("month") - 1).between(first, last))
            .select(*TRIP_COLUMNS, "year", "month"))


def station_traffic(trips: DataFrame) -> DataFrame:
    """Departures and arrivals per station id, under each departure name;
    stations need both to appear."""
    dep = trips.groupBy(F.col("from_station_id").alias("station_id")).agg(
        F.count(F.lit(1)).alias("num_departures"))
    arr = trips.groupBy(F.col("to_station_id").alias("station_id")).agg(
        F.count(F.lit(1)).alias("num_arrivals"))
    names = trips.select(F.col("from_station_id").alias("station_id"),
                         F.col("from_station_name").alias("station_name")).distinct()
    return (names.join(dep, "station_id").join(arr, "station_id")
            .select("station_id", "station_name", "num_departures", "num_arrivals"))


STATION_TRAFFIC_SQL = """
WITH d AS (SELECT from_station_id AS station_id, COUNT(*) AS num_departures FROM bike_trips GROUP BY 1),
a AS (SELECT to_station_id AS station_id, COUNT(*) AS num_arrivals FROM bike_trips GROUP BY 1),
n AS (SELECT DISTINCT from_station_id AS station_id, from_station_name AS station_name FROM bike_trips)
SELECT n.station_id, n.station_name, d.num_departures, a.num_arrivals
FROM n JOIN d USING (station_id) JOIN a USING (station_id)
"""

def is_older():
    """Born after year 0 and up to 1945."""
    return (F.col("birthyear") > 0) & (F.col("birthyear") <= 1945)


def is_younger():
    """Born after 2000."""
    return F.col("birthyear") > 2000


def rider_cohorts(trips: DataFrame) -> DataFrame:
    cohort = F.when(is_older(), F.lit("older")).when(is_younger(), F.lit("younger"))
    return trips.withColumn("cohort", cohort).where(F.col("cohort").isNotNull())


RIDER_COHORTS_SQL = """
SELECT *, CASE WHEN birthyear > 0 AND birthyear <= 1945 THEN 'older' ELSE 'younger' END AS cohort
FROM bike_trips WHERE (birthyear > 0 AND birthyear <= 1945) OR birthyear > 2000
"""


def cohort_extremes(trips: DataFrame) -> DataFrame:
    """Earliest birth year of the older cohort, latest of the younger one."""
    c = rider_cohorts(trips)
    return (c.groupBy("cohort").agg(F.min("birthyear").alias("_lo"), F.max("birthyear").alias("_hi"))
             .select("cohort", F.when(F.col("cohort") == "older", F.col("_lo"))
                     .otherwise(F.col("_hi")).alias("birthyear")))


COHORT_EXTREMES_SQL = """
SELECT 'older' AS cohort, MIN(birthyear) AS birthyear FROM bike_trips
WHERE birthyear > 0 AND birthyear <= 1945 HAVING COUNT(*) > 0
UNION ALL
SELECT 'younger', MAX(birthyear) FROM bike_trips WHERE birthyear > 2000 HAVING COUNT(*) > 0
"""


def exact_mean(col: str):
    """Mean as a double from the exact decimal sum (a decimal ``avg`` keeps
    only six decimal places).  NULLs are skipped; no rows give NULL."""
    return F.sum(col).cast("double") / F.count(col)


def duration_facts(trips: DataFrame, by: str = "bikeid", fact: str = "tripduration") -> DataFrame:
    """max_, min_ and average_ of a measure per group; the mean is exact
    decimal arithmetic turned into a double at the end."""
    return trips.groupBy(by).agg(
        F.max(fact).alias(f"max_{fact}"), F.min(fact).alias(f"min_{fact}"),
        exact_mean(fact).alias(f"average_{fact}"))


TRIP_FACTS_BY_BIKE_SQL = """
SELECT bikeid, MAX(tripduration) AS max_tripduration, MIN(tripduration) AS min_tripduration,
       CAST(AVG(tripduration) AS DOUBLE) AS average_tripduration
FROM bike_trips GROUP BY bikeid
"""
CHECKED_TRIPS_LOAD_SQL = TRIP_FACTS_BY_BIKE_SQL


def lifetime_rides(trips: DataFrame) -> DataFrame:
    return trips.groupBy("bikeid").agg(F.count(F.lit(1)).alias("rides"))


LIFETIME_RIDES_SQL = "SELECT bikeid, COUNT(*) AS rides FROM bike_trips GROUP BY bikeid"


def avg_duration_by_start_station(trips: DataFrame, year: int = 2018) -> DataFrame:
    start, end = f"{year:04d}-01-01 00:00:00", f"{year + 1:04d}-01-01 00:00:00"
    return (trips.where(_in_range("start_time", start, end))
            .groupBy("from_station_id")
            .agg(F.count(F.lit(1)).alias("trips"),
                 exact_mean("tripduration").alias("avg_tripduration")))


AVG_DURATION_BY_START_STATION_SQL = """
SELECT from_station_id, COUNT(*) AS trips, CAST(AVG(tripduration) AS DOUBLE) AS avg_tripduration
FROM bike_trips WHERE start_time >= TIMESTAMP '2018-01-01' AND start_time < TIMESTAMP '2019-01-01'
GROUP BY from_station_id
"""

TRIPS_MONTHLY_LOAD_SQL = """
SELECT *, CAST(year(start_time) AS INTEGER) AS year, CAST(month(start_time) AS INTEGER) AS month
FROM bike_trips WHERE start_time >= TIMESTAMP '2018-06-01' AND start_time < TIMESTAMP '2018-07-01'
"""
TRIPS_BACKFILL_SQL = """
SELECT *, CAST(year(start_time) AS INTEGER) AS year, CAST(month(start_time) AS INTEGER) AS month
FROM bike_trips WHERE start_time >= TIMESTAMP '2018-01-01' AND start_time < TIMESTAMP '2019-01-01'
"""


def checked_trips_load(trips: DataFrame, out: str) -> DataFrame:
    """Create and stage the trips table, stop if it is empty, then rebuild
    the per-bike duration facts from the staged table."""
    spark = trips.sparkSession
    write_parquet(spark.createDataFrame([], trips.schema), f"{out}/trips")
    write_parquet(trips, f"{out}/trips")
    staged = spark.read.parquet(f"{out}/trips")
    quality.enforce(quality.has_rows({"trips": staged}))
    return VersionedTable(spark, f"{out}/trips_facts").replace(duration_facts(staged))


# --- entry points ------------------------------------------------------------

def _trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "bike_trips")


def run_trips_monthly_load(spark: SparkSession, tables_dir: str, out: str | None = None,
                           year: int = 2018, month: int = 6) -> DataFrame:
    out = out or run_folder(spark, "trips")
    return load_month(_trips(spark, tables_dir), out, year, month)


def run_trips_backfill(spark: SparkSession, tables_dir: str, out: str | None = None,
                       start: str = "2018-01", end: str = "2018-12") -> DataFrame:
    out = out or run_folder(spark, "trips")
    return backfill(_trips(spark, tables_dir), out, start, end)


def run_station_traffic(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    out = out or run_folder(spark, "station_traffic")
    return VersionedTable(spark, out).replace(station_traffic(_trips(spark, tables_dir)))


def run_rider_cohorts(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    out = out or run_folder(spark, "rider_cohorts")
    cohorts = rider_cohorts(_trips(spark, tables_dir))
    write_parquet(cohorts.where(F.col("cohort") == "older").drop("cohort"), f"{out}/older_riders")
    write_parquet(cohorts.where(F.col("cohort") == "younger").drop("cohort"), f"{out}/younger_riders")
    older = spark.read.parquet(f"{out}/older_riders").withColumn("cohort", F.lit("older"))
    younger = spark.read.parquet(f"{out}/younger_riders").withColumn("cohort", F.lit("younger"))
    return older.unionByName(younger)


def run_cohort_extremes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cohort_extremes(_trips(spark, tables_dir))


def run_trip_facts_by_bike(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    out = out or run_folder(spark, "trip_facts")
    return VersionedTable(spark, out).replace(duration_facts(_trips(spark, tables_dir)))


def run_lifetime_rides(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    out = out or run_folder(spark, "lifetime_rides")
    return VersionedTable(spark, out).replace(lifetime_rides(_trips(spark, tables_dir)))


def run_checked_trips_load(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    out = out or run_folder(spark, "checked_trips_load")
    return checked_trips_load(_trips(spark, tables_dir), out)


def run_avg_duration_by_start_station(spark: SparkSession, tables_dir: str) -> DataFrame:
    return avg_duration_by_start_station(_trips(spark, tables_dir))
