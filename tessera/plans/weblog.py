"""Web access log jobs: parse Common Log Format lines into a typed request
table (unparsable lines go, unchanged, to a reject output) and rank hosts,
endpoints and response sizes."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.relational import top_k
from tessera.operators.tables import write_parquet
from tessera.operators.windows import count_markers_from_here, previous_value
from tessera.session import run_folder
from tessera.sources.tables import read_table

# Common Log Format: host, identity, user, [time], "method endpoint protocol",
# status, size.  A line is accepted when this matches from its first
# character; the rest of the line is ignored.  Character classes follow
# Unicode rules, as the pattern's Python origin does.
CLF_PATTERN = (r'^(\S+) (\S+) (\S+) \[([\w:/]+\s[+\-]\d{4})\] "(\S+) (\S+)\s*(\S*)" (\d{3}) (\S+)')
# One match rewrites an accepted line to its fields, one per line and the time,
# which holds white space, last.  A leading line break tells it from a raw line.
_WHOLE_LINE = "(?Us)" + CLF_PATTERN + ".*"
_REWRITTEN = "\n$1\n$2\n$3\n$5\n$6\n$7\n$8\n$9\n$4"
FIELDS = ["host", "client_identd", "user_id", "method", "endpoint", "protocol", "response_code",
          "content_size", "date_time"]
#: Groups of the pattern that hold fields which every accepted line has.
_GROUPS = {"host": 1, "endpoint": 6}
REQUEST_COLUMNS = ["host", "client_identd", "user_id", "date_time", "ts", "method", "endpoint",
                   "protocol", "response_code", "content_size"]

#: Slots of a host that are numbered together.
SLOTS_PER_BUCKET = 1000


def _matched(lines: DataFrame) -> DataFrame:
    """``lines`` with ``accepted`` and, of accepted ones, the list ``_fields``."""
    rewritten = lines.withColumn("_text", F.regexp_replace("line", _WHOLE_LINE, _REWRITTEN))
    accepted = F.coalesce(F.col("_text") != F.col("line"), F.lit(False))
    return (rewritten.withColumn("accepted", accepted)
            .withColumn("_fields", F.when(F.col("accepted"), F.split("_text", "\n", len(FIELDS) + 1))).drop("_text"))


def _request_columns() -> list[Column]:
    """The typed request fields of an accepted line, in output order."""
    g = {name: F.col("_fields")[i + 1] for i, name in enumerate(FIELDS)}
    size = g["content_size"]
    typed = {
        "ts": F.try_to_timestamp(g["date_time"], F.lit("dd/MMM/yyyy:HH:mm:ss Z")),
        "response_code": g["response_code"].try_cast("int"),
        "content_size": F.when(size == "-", F.lit(0).cast("bigint"))
                         .when(size.rlike(r"^[0-9]+$"), size.try_cast("bigint")),
    }
    return [typed.get(name, g.get(name)).alias(name) for name in REQUEST_COLUMNS]


def split_requests(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accepted requests, rejected lines), lazily.  Together they hold every
    line once."""
    matched = _matched(lines)
    return matched.where("accepted").select(*_request_columns()), matched.where("not accepted").select("line")


def parse_access_log(lines: DataFrame, out: str) -> DataFrame:
    """Parse every line once and store both outputs under ``out`` in one
    pass: ``accepted=true`` holds the typed requests, ``accepted=false`` the
    rejected lines unchanged.  Returns the stored requests."""
    both = _matched(lines).select("accepted", F.when(~F.col("accepted"), F.col("line")).alias("line"), *_request_columns())
    write_parquet(both, out, partition_by=["accepted"])
    spark = lines.sparkSession
    return read_stored(spark, out, "accepted=true", REQUEST_COLUMNS)


def read_stored(spark: SparkSession, out: str, part: str, cols: list[str]) -> DataFrame:
    """One side of a stored parse; an empty side has no folder and reads as
    an empty frame."""
    try:
        return spark.read.parquet(f"{out}/{part}").select(*cols)
    except AnalysisException:
        return spark.read.parquet(out).where(F.lit(False)).select(*cols)


def rejected_lines(spark: SparkSession, out: str) -> DataFrame:
    """The rejected lines stored by ``parse_access_log``."""
    return read_stored(spark, out, "accepted=false", ["line"])


def top_fields(lines: DataFrame, field: str, k: int = 10) -> DataFrame:
    """The ``k`` most frequent values of ``field`` (a text that is never empty) in raw lines.

    Each line is matched once, for this field alone.  Lines that do not parse
    give an empty text, whose requests do not count.
    """
    value = F.regexp_extract("line", "(?U)" + CLF_PATTERN, _GROUPS[field]).alias(field)
    counts = lines.select(value).groupBy(field).agg(F.count_if(F.col(field) != "").alias("requests"))
    return top_k(counts.where("requests > 0"), [F.col("requests").desc(), F.col(field)], k)


def largest_responses(requests: DataFrame, k: int = 10) -> DataFrame:
    return top_k(requests.select("endpoint", "content_size"),
                 [F.col("content_size").desc_nulls_last(), F.col("endpoint")], k)


def host_visits(requests: DataFrame, gap_seconds: int = 1800) -> DataFrame:
    """Group each host's requests into visits.

    A request more than ``gap_seconds`` after the one before it starts a new
    visit.  So a host's requests within one slot of that length are always of
    one visit, and visits are numbered over slots: however many requests a host
    sends, it has few of them.  Requests without host or time are of no visit.
    """
    gap = gap_seconds * 1000
    slot = lambda at: F.floor(F.col(at) / F.lit(max(gap, 1))).alias("_slot")
    timed = (requests.where(F.col("host").isNotNull() & F.col("ts").isNotNull())
             .withColumn("_at", F.unix_millis("ts")).select("*", slot("_at")))
    slots = timed.groupBy("host", "_slot").agg(F.min("_at").alias("_from"), F.max("_at").alias("_to"))
    # Moved by host once, the slots serve every step of the numbering.
    slots = slots.drop("_slot").repartition("host")
    span = SLOTS_PER_BUCKET * max(gap, 1)
    slots = previous_value(slots, ["host"], "_from", [], "_to", "earlier", span)
    opens = F.col("earlier").isNull() | (F.col("_from") - F.col("earlier") > gap)
    slots = slots.select("host", "_from", opens.cast("long").alias("_opens"))
    # Slots of one visit have the same number of visits that open after them.
    numbered = count_markers_from_here(slots, ["host"], "_from", F.col("_opens"), "ahead", bucket=span)
    visits = numbered.select("host", slot("_from"), (F.col("ahead") - F.col("_opens")).alias("_visit"))
    return (timed.join(visits, ["host", "_slot"]).groupBy("host", "_visit")
            .agg(F.min("ts").alias("visit_start"), F.max("ts").alias("visit_end"), F.count(F.lit(1)).alias("requests"),
                 F.countDistinct("endpoint").alias("endpoints"), F.count_if(F.col("response_code") >= 400).alias("errors"),
                 F.coalesce(F.sum("content_size"), F.lit(0)).alias("bytes"))
            .drop("_visit"))


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "access_log")


def run_parse_access_log(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    out = out or run_folder(spark, "parse_access_log")
    return parse_access_log(_lines(spark, tables_dir), out)


def run_top_hosts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_fields(_lines(spark, tables_dir), "host")


def run_top_endpoints(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_fields(_lines(spark, tables_dir), "endpoint")


def run_largest_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return largest_responses(split_requests(_lines(spark, tables_dir))[0])


def run_host_visits(spark: SparkSession, tables_dir: str) -> DataFrame:
    return host_visits(split_requests(_lines(spark, tables_dir))[0])
