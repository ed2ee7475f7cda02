"""Writers for stored tables: plain, directory-partitioned, period-replacing,
bucketed (co-located joins), keyed (one row per key, sorted) and routed by
month.  Only these functions touch storage for the jobs."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException


def run_concurrently(*writes) -> None:
    """Run independent write actions (zero-argument callables) as concurrent
    Spark jobs, so small jobs share the executors instead of queueing; the
    first error is raised after all have finished."""
    if len(writes) <= 1:
        for w in writes:
            w()
        return
    with ThreadPoolExecutor(max_workers=len(writes)) as pool:
        futures = [pool.submit(w) for w in writes]
    for f in futures:
        f.result()


def write_parquet(df: DataFrame, path: str, mode: str = "overwrite",
                  partition_by: list[str] | None = None, many_folders: bool = False) -> None:
    """Write a Parquet dataset, optionally in one directory per value of the
    ``partition_by`` columns.

    Into a handful of directories each task writes its own rows, so nothing is
    shuffled and a large directory gets files from many tasks.  With
    ``many_folders`` the rows of a directory are brought together first, which
    leaves one file in each instead of one per task; use it only where no
    single directory holds much of the table.
    """
    if partition_by and many_folders:
        # An explicit count keeps adaptive execution from merging it all into one task.
        tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        df = df.repartition(tasks, *partition_by)
    w = df.write.mode(mode)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def replace_partitions(df: DataFrame, path: str, partition_by: list[str]) -> None:
    """Overwrite only the partitions present in ``df``; all others stay.

    Re-running with the same rows leaves the table unchanged.
    """
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
       .partitionBy(*partition_by).parquet(path))


def save_bucketed(df: DataFrame, name: str, path: str, buckets: int,
                  bucket_by: list[str] | None = None,
                  sort_by: list[str] | None = None) -> DataFrame:
    """Store ``df`` as a catalog table at ``path``, hashed into ``buckets`` on
    ``bucket_by`` and sorted by ``sort_by`` inside each bucket.

    Two tables bucketed the same way on a join key join without moving rows.
    Without ``bucket_by`` rows are range-partitioned on the sort key so file
    min/max statistics let scans skip blocks.
    """
    spark = df.sparkSession
    if bucket_by:
        # Hashing rows into the bucket count first gives each task exactly one
        # bucket, so the table has one file per bucket instead of one per
        # (task, bucket).
        clustered = df.repartition(buckets, *[F.col(c) for c in bucket_by])
        w = clustered.write.mode("overwrite").option("path", path).bucketBy(buckets, *bucket_by)
        if sort_by:
            w = w.sortBy(*sort_by)
        w.format("parquet").saveAsTable(name)
    else:
        out = df
        if sort_by:
            out = df.repartitionByRange(buckets, *sort_by).sortWithinPartitions(*sort_by)
        out.write.mode("overwrite").option("path", path).format("parquet").saveAsTable(name)
    return spark.table(name)


def keyed_table(df: DataFrame, name: str, path: str, partition_key: list[str],
                clustering: list[str], buckets: int) -> DataFrame:
    """A query-shaped table: unique on (partition key, clustering), hashed on
    the partition key and sorted by it and the clustering columns, so a lookup
    on the partition key prunes to one bucket and reads rows in order."""
    return save_bucketed(df, name, path, buckets, bucket_by=partition_key,
                         sort_by=partition_key + clustering)


def read_if_exists(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet dataset at ``path``, or ``None`` when there is none yet."""
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def conform_schema(df: DataFrame, schema: str, defaults: dict | None = None) -> DataFrame:
    """Rows shaped to a target table: columns matched by name without regard
    to case, cast to the target types (an empty string becomes NULL before a
    non-text cast; values that do not fit become NULL), and columns missing
    from ``df`` filled from ``defaults`` or NULL."""
    spark = df.sparkSession
    target = spark.createDataFrame([], schema).schema
    by_lower = {c.lower(): c for c in df.columns}
    cols = []
    for field in target.fields:
        kind = field.dataType.simpleString()
        source = by_lower.get(field.name.lower())
        if source is None:
            value = (defaults or {}).get(field.name)
            cols.append(F.lit(value).cast(kind).alias(field.name))
            continue
        c = F.col(source)
        if kind != "string" and dict(df.dtypes)[source] == "string":
            c = F.when(c != "", c)
        cols.append(c.try_cast(kind).alias(field.name))
    return df.select(*cols)


def reset_tables(spark: SparkSession, root: str, schemas: dict[str, str]) -> dict[str, DataFrame]:
    """Leave an empty typed table for every (name, DDL schema) under ``root``."""
    out = {}
    for name, schema in schemas.items():
        spark.createDataFrame([], schema).write.mode("overwrite").parquet(f"{root}/{name}")
        out[name] = spark.read.parquet(f"{root}/{name}")
    return out
