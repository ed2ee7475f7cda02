"""Incremental ingest of the delivered activity log.

New JSON-lines files landing under the source folder (any depth) are parsed
under the declared schema and appended to a Parquet table partitioned by
event year and month.  The checkpoint records which files were taken, so a
restarted or repeated run appends each file exactly once; an
``availableNow`` trigger processes everything present and stops, which
suits a scheduled load.
"""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tessera.sources.files import parse_json_lines
from tessera.sources.tables import ACTIVITY_LOG


def start_activity_ingest(spark: SparkSession, source: str, target: str, checkpoint: str,
                          max_files_per_trigger: int = 1000, available_now: bool = True) -> StreamingQuery:
    """Start the stream; returns the query (``awaitTermination`` to wait)."""
    lines = (spark.readStream.format("text").option("recursiveFileLookup", "true")
             .option("lineSep", "\n").option("maxFilesPerTrigger", max_files_per_trigger)
             .load(source))
    events = parse_json_lines(lines, ACTIVITY_LOG)
    start = F.timestamp_millis("ts")
    typed = events.withColumn("year", F.year(start)).withColumn("month", F.month(start))
    writer = (typed.writeStream.format("parquet").option("checkpointLocation", checkpoint)
              .partitionBy("year", "month").outputMode("append"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start(target)


def ingest_available(spark: SparkSession, source: str, target: str, checkpoint: str) -> int:
    """Append every file not yet taken and return the rows now in the table."""
    start_activity_ingest(spark, source, target, checkpoint).awaitTermination()
    return spark.read.parquet(target).count()
