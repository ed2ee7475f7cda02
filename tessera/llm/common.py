"""What several corpus operators share: the word rule, staged tables, group ranks."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import run_folder

#: A word is a run of characters other than the space and the controls tab to carriage return.
WORD = r"[^\x20\x09-\x0D]+"

#: Hashed parts that a group's rows are dealt over where they must be numbered.
PARTS = 256


def staged(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once under the session's shared folder and read back.

    Cuts the lineage: later jobs read the files, whichever executors are lost.
    """
    path = f"{run_folder(df.sparkSession, name)}/rows"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` mentions it."""
    return F.element_at(F.transform(F.array(value), use), 1)


def hashed_part(*columns: str | Column) -> Column:
    """One of ``PARTS`` parts by hash; the same for the same values on every run."""
    return F.pmod(F.xxhash64(*columns), F.lit(PARTS)).cast("int")


def ranked(df: DataFrame, key: str, parts: list[str], order: list[str | Column], rank: str) -> DataFrame:
    """Number the rows of each ``key`` from 0 in the column ``rank``.

    The order is by ``parts``, then by ``order`` within the finest part.  No task
    sorts a whole key: rows are numbered per part, and parts are shifted by the
    sizes of those before them, level by level.  ``key`` and ``parts`` must not
    be null.
    """
    cell = [key, *parts]
    numbered = df.withColumn(rank, F.row_number().over(Window.partitionBy(*cell).orderBy(*order)) - F.lit(1).cast("long"))
    counts = df.groupBy(*cell).agg(F.count(F.lit(1)).alias("_rows"))
    shifts = counts.withColumn("_shift", F.lit(0).cast("long"))
    for depth in range(len(parts), 0, -1):
        outer, level = cell[:depth], cell[depth]
        sizes = counts.groupBy(*outer, level).agg(F.sum("_rows").alias("_size"))
        before = Window.partitionBy(*outer).orderBy(level).rowsBetween(Window.unboundedPreceding, -1)
        sizes = sizes.select(*outer, level, F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_before"))
        shifts = (shifts.join(sizes, [*outer, level])
                  .withColumn("_shift", F.col("_shift") + F.col("_before")).drop("_before"))
    return (numbered.join(shifts.drop("_rows"), cell)
            .withColumn(rank, F.col(rank) + F.col("_shift")).drop("_shift"))
