"""Running counts of marker events per key that stay balanced under skew.

A per-key window (``partitionBy(user).orderBy(ts)``) puts every row of a key in
one task; with one key holding a large share of all rows that task dominates
the job.  The functions here split each key's timeline into fixed time buckets
and compute the running count in two levels:

1. inside each (key, bucket) with an ordinary window, and
2. across buckets from a small per-(key, bucket) total table, whose suffix sum
   is a window over at most ``span / bucket`` rows per key.

The result is the same count a single per-key window would give.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.operators.relational import null_safe_join

#: Default bucket width in the unit of the ordering column (10 minutes of ms).
DEFAULT_BUCKET = 600_000


def count_markers_from_here(df: DataFrame, keys: list[str], ts: str,
                            marker: Column, out: str,
                            tiebreak: list[Column] | None = None,
                            bucket: int = DEFAULT_BUCKET) -> DataFrame:
    """Per row, how many marker rows of its key lie at or after it in time.

    Newest-first running count.  Without ``tiebreak`` the frame is a RANGE
    frame: rows sharing ``ts`` share a count.  With ``tiebreak`` (extra
    descending-order columns) it is a ROWS frame over the total order
    ``ts desc, *tiebreak`` and each row counts markers up to itself.
    """
    flag = marker.cast("bigint")
    b = F.floor(F.col(ts) / F.lit(bucket)).alias("_bucket")
    staged = df.withColumn("_flag", flag).withColumn("_bucket", b)

    order = [F.col(ts).desc()] + list(tiebreak or [])
    w_local = Window.partitionBy(*keys, "_bucket").orderBy(*order)
    w_local = (w_local.rowsBetween(Window.unboundedPreceding, Window.currentRow)
               if tiebreak else
               w_local.rangeBetween(Window.unboundedPreceding, Window.currentRow))
    local = staged.withColumn("_local", F.sum("_flag").over(w_local))

    totals = staged.groupBy(*keys, "_bucket").agg(F.sum("_flag").alias("_m"))
    w_later = (Window.partitionBy(*keys).orderBy(F.col("_bucket").desc())
               .rowsBetween(Window.unboundedPreceding, -1))
    later = totals.select(*keys, "_bucket",
                          F.coalesce(F.sum("_m").over(w_later), F.lit(0)).alias("_later"))

    joined = null_safe_join(local, later, list(keys) + ["_bucket"])
    return (joined.withColumn(out, (F.col("_local") + F.col("_later")).cast("bigint"))
                  .drop("_flag", "_bucket", "_local", "_later"))


def previous_value(df: DataFrame, keys: list[str], ts: str, order: list[str], value: str,
                   out: str, bucket: int = DEFAULT_BUCKET) -> DataFrame:
    """Per row, ``value`` of the row before it within its key, in the total
    order (ts, *order); NULL for a key's first row.

    Same split as ``count_markers_from_here``: a lag inside each (key, time
    bucket), and for a bucket's first row the last value of the key's
    previous non-empty bucket, taken from a per-bucket table.
    """
    staged = df.withColumn("_bucket", F.floor(F.col(ts) / F.lit(bucket)))
    sort = [F.col(ts)] + [F.col(c) for c in order]
    w = Window.partitionBy(*keys, "_bucket").orderBy(*sort)
    local = (staged.withColumn("_rn", F.row_number().over(w))
                   .withColumn("_lag", F.lag(value).over(w)))
    last = (staged.groupBy(*keys, "_bucket")
            .agg(F.max(F.struct(*[F.col(c) for c in [ts] + order], F.col(value).alias("_v")))
                 .alias("_last")))
    wb = Window.partitionBy(*keys).orderBy("_bucket")
    before = last.select(*keys, "_bucket", F.lag("_last._v").over(wb).alias("_before"))
    joined = null_safe_join(local, before, list(keys) + ["_bucket"])
    return (joined.withColumn(out, F.when(F.col("_rn") == 1, F.col("_before")).otherwise(F.col("_lag")))
                  .drop("_bucket", "_rn", "_lag", "_before"))
