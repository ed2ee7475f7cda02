"""Land a stream of events once each, in daily partitions.

Deliveries repeat, sometimes months later, so no watermark may forget an event.
Instead each micro-batch is compared with the days that its events belong to, and
only events that are not there yet are added.  The table changes with one commit
a batch; a batch that runs again after a stop finds its events there and adds
nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tessera.operators.versions import PART, VersionedTable, part_names
from tessera.sources.tables import ACTIVITY_LOG, ddl

#: Additions to a day before its files are written anew as one.
ADDITIONS = 12


def event_date(ts: str = "ts") -> Column:
    """UTC date of an epoch in milliseconds, whatever the session's zone."""
    return F.date_from_unix_date(F.floor(F.col(ts) / F.lit(86_400_000)).cast("int"))


def day_part(day: str = "event_date") -> Column:
    """The name of a day's part of the table."""
    return F.coalesce(F.date_format(day, "yyyy-MM-dd"), F.lit("undated"))


def land_events(table: VersionedTable, batch: DataFrame) -> None:
    """Add the events of ``batch`` that ``table`` does not hold; rows that are equal in every column are one event.

    Events are moved once, into ranges of time: copies meet there, and the few
    days of a range are written where they lie.
    """
    events = batch.withColumn("event_date", event_date())
    days = part_names(events, day_part())
    folders = table.folders()
    crowded = [d for d in days if len(folders.get(d, [])) >= ADDITIONS]
    landed = table.read(days)
    rows = events.withColumn("_landed", F.lit(False))
    if landed is not None:
        rows = rows.unionByName(landed.withColumn("_landed", F.lit(True)))
    time = ["ts", "sessionId", "itemInSession"]
    # Sorted by part first, the rows are written without another sort.
    same = [PART, *time, *[c for c in events.columns if c not in time]]
    copy = F.row_number().over(Window.partitionBy(*same).orderBy(F.desc("_landed")))
    first = rows.repartitionByRange(*time).withColumn(PART, day_part()).withColumn("_copy", copy).where("_copy = 1")
    fresh = first.where(~F.col("_landed") | F.col(PART).isin(crowded)).select(*events.columns, PART)
    table.commit(fresh, F.col(PART), replaced=crowded, gathered=True)


def start_landing(spark: SparkSession, source: str, out: str, files_per_batch: int = 1000,
                  available_now: bool = True) -> StreamingQuery:
    """Land the activity events that arrive as Parquet files in ``source``.

    ``out``/events is the table (see ``VersionedTable``), ``out``/progress what the
    stream has taken; started again with the same ``out`` it goes on from there.
    """
    table = VersionedTable(spark, f"{out}/events")
    events = (spark.readStream.schema(ddl(ACTIVITY_LOG)).option("maxFilesPerTrigger", files_per_batch).parquet(source))
    writer = (events.writeStream.option("checkpointLocation", f"{out}/progress")
              .foreachBatch(lambda batch, _: land_events(table, batch)))
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start()
