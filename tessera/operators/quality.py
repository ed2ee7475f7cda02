"""Data-quality checks.

Every check returns a small DataFrame with one row per checked item and a
``passed`` flag, computed with one aggregate pass per table.  ``enforce``
is the gate: it raises ``DataQualityError`` if any row failed.  Only the check
table (one row per check) is brought to the driver.
"""

from __future__ import annotations


from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.operators.relational import stack_frames


class DataQualityError(RuntimeError):
    """Raised when a gated load fails one of its checks."""


def enforce(checks: DataFrame) -> DataFrame:
    """Raise if any check row has ``passed`` false; return the rows otherwise."""
    failed = checks.filter(~F.coalesce(F.col("passed"), F.lit(False))).collect()
    if failed:
        raise DataQualityError(f"{len(failed)} check(s) failed: {[r.asDict() for r in failed]}")
    return checks


def has_rows(tables: dict[str, DataFrame]) -> DataFrame:
    """Row count of every table; passes when it is above zero."""
    parts = [df.agg(F.count(F.lit(1)).alias("observed"))
               .select(F.lit(name).alias("table_name"), "observed")
             for name, df in tables.items()]
    return stack_frames(*parts).withColumn("passed", F.col("observed") > 0)


def not_null(tables: dict[str, tuple[DataFrame, list[str]]]) -> DataFrame:
    """NULL count of each required column, one aggregate pass per table."""
    parts = []
    for name, (df, cols) in tables.items():
        agg = df.agg(*[F.count_if(F.col(c).isNull()).alias(f"c{i}") for i, c in enumerate(cols)])
        stacked = agg.select(F.explode(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(f"c{i}").alias("observed"))
            for i, c in enumerate(cols)])).alias("r"))
        parts.append(stacked.select(F.lit(name).alias("table_name"), "r.column_name", "r.observed"))
    return stack_frames(*parts).withColumn("passed", F.col("observed") == 0)


def unique(tables: list[tuple[str, DataFrame, list[str]]]) -> DataFrame:
    """Number of key values held by more than one row (NULL equals NULL).

    All keys of one table (by its label) are counted in one scan of it.
    """
    by_table: dict[str, tuple[DataFrame, list[list[str]]]] = {}
    for name, df, keys in tables:
        by_table.setdefault(name, (df, []))[1].append(keys)
    parts = []
    for name, (df, sets) in by_table.items():
        columns = list(dict.fromkeys(c for keys in sets for c in keys))
        # The grouping id has a bit for each column that a row is not grouped by, the last column's first.
        ids = [sum(1 << i for i, c in enumerate(reversed(columns)) if c not in keys) for keys in sets]
        # A single key needs no copy of each row for every set of columns.
        several = len(sets) > 1
        grouped = df.groupingSets([[F.col(c) for c in keys] for keys in sets], *columns) if several else df.groupBy(*columns)
        counts = grouped.agg((F.grouping_id() if several else F.lit(0)).alias("_set"), F.count(F.lit(1)).alias("_n"))
        repeated = counts.agg(*[F.count_if((F.col("_set") == i) & (F.col("_n") > 1)).alias(f"k{n}") for n, i in enumerate(ids)])
        parts.append(repeated.select(F.explode(F.array(*[
            F.struct(F.lit(name).alias("table_name"), F.lit(",".join(keys)).alias("key_columns"), F.col(f"k{n}").alias("observed"))
            for n, keys in enumerate(sets)])).alias("r")).select("r.*"))
    return stack_frames(*parts).withColumn("passed", F.col("observed") == 0)


def references(pairs: list[tuple[str, DataFrame, str, str, DataFrame, str]]) -> DataFrame:
    """Orphan count per (child, parent) pair; a NULL child key is no orphan.

    ``pairs`` holds (child label, child frame, child column, parent label,
    parent frame, parent column).  Pairs with the same parent label share
    one scan of its distinct keys and one anti-join: the children's keys are
    stacked with their pair label first.  Pairs without orphans report 0.
    """
    spark = pairs[0][1].sparkSession
    groups: dict[str, list] = {}
    for pair in pairs:
        groups.setdefault(pair[3], []).append(pair)
    counted = []
    for members in groups.values():
        parent, pcol = members[0][4], members[0][5]
        keys = parent.select(F.col(pcol).alias("_k")).where(F.col("_k").isNotNull()).distinct()
        children = stack_frames(*[
            child.select(F.lit(f"{c}\u0000{p}").alias("_pair"), F.col(ccol).alias("_k"))
            for c, child, ccol, p, _, _ in members])
        counted.append(children.where(F.col("_k").isNotNull()).join(keys, "_k", "left_anti")
                       .groupBy("_pair").agg(F.count(F.lit(1)).alias("observed")))
    labels = spark.createDataFrame([(f"{c}\u0000{p}", c, p) for c, _, _, p, _, _ in pairs],
                                   "_pair string, child string, parent string")
    return (labels.join(stack_frames(*counted), "_pair", "left")
            .select("child", "parent", F.coalesce("observed", F.lit(0)).cast("bigint").alias("observed"))
            .withColumn("passed", F.col("observed") == 0))


def domain(rules: list[tuple[str, str, DataFrame, Column]]) -> DataFrame:
    """Rows breaking each rule.  A rule is (name, table label, frame, a
    condition that is true for a good row); NULL outcomes pass."""
    by_table: dict[int, list] = {}
    frames = {}
    for rule, label, df, ok in rules:
        by_table.setdefault(id(df), []).append((rule, label, ok))
        frames[id(df)] = df
    parts = []
    for key, items in by_table.items():
        df = frames[key]
        agg = df.agg(*[F.count_if(~F.coalesce(ok, F.lit(True))).alias(f"r{i}")
                       for i, (_, _, ok) in enumerate(items)])
        parts.append(agg.select(F.explode(F.array(*[
            F.struct(F.lit(rule).alias("rule"), F.lit(label).alias("table_name"),
                     F.col(f"r{i}").alias("observed"))
            for i, (rule, label, _) in enumerate(items)])).alias("r")).select("r.*"))
    return stack_frames(*parts).withColumn("passed", F.col("observed") == 0)


def _short_type(dt: T.DataType) -> str:
    return dt.simpleString()


def schema_matches(spark: SparkSession, tables: dict[str, DataFrame],
                   expected: dict[str, list[tuple[str, str]]]) -> DataFrame:
    """Compare stored column names and types with the declared ones.

    Only schemas are compared (no data is read).  Timestamps with and without
    a zone are treated alike.
    """
    rows = []
    for name, df in tables.items():
        observed = {f.name: _short_type(f.dataType) for f in df.schema.fields}
        declared = dict(expected.get(name, []))
        names = list(declared) + [c for c in observed if c not in declared]
        for col in names:
            e, o = declared.get(col), observed.get(col)
            same = e is not None and o is not None and (
                e == o or {e, o} <= {"timestamp", "timestamp_ntz"})
            rows.append((name, col, e, o, same))
    schema = "table_name string, column_name string, expected_type string, observed_type string, passed boolean"
    return spark.createDataFrame(rows, schema)


def expectations(spark: SparkSession, checks: list[tuple[str, object]]) -> DataFrame:
    """Run (SQL, expected value) checks.  A query that fails, or whose single
    value differs from the expected one (compared as text), fails its check.

    The queries run over whatever views are registered in the session.
    """
    schema = "check string, observed string, expected string, passed boolean"
    rows = []
    for sql, expected in checks:
        exp = None if expected is None else str(expected)
        try:
            got = spark.sql(sql).first()
            value = None if got is None or got[0] is None else str(got[0])
            rows.append((sql, value, exp, value is not None and value == exp))
        except Exception:
            rows.append((sql, None, exp, False))
    return spark.createDataFrame(rows, schema)
