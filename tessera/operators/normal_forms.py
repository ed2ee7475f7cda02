"""Normal forms derived from data: list columns to rows (1NF), repeated
parent attributes to their own keyed table (2NF), and transitively dependent
attributes to their own keyed table (3NF).  Joining the parts back on the
generated key restores the input as a multiset."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators.keys import dense_ids
from tessera.operators.relational import null_safe_join


def normalize_1nf(df: DataFrame, keys: list[str], array_col: str, value: str = "value") -> DataFrame:
    """One row per element of ``array_col`` with its 1-based ``position``."""
    return (df.select(*keys, F.posexplode(array_col).alias("_pos", value))
              .select(*keys, (F.col("_pos") + 1).cast("int").alias("position"), value))


def split_off(df: DataFrame, attrs: list[str], key: str) -> tuple[DataFrame, DataFrame]:
    """(attribute table with dense ``key`` 1..n over the distinct ``attrs``,
    the input with ``attrs`` replaced by ``key``).  NULLs count as equal."""
    distinct = df.select(*attrs).distinct()
    table = dense_ids(distinct, [F.col(c).asc_nulls_first() for c in attrs], key).select(key, *attrs)
    rest = [c for c in df.columns if c not in attrs]
    return table, null_safe_join(df, table, attrs).select(*rest, key)


def normalize_2nf(df: DataFrame, parent_attrs: list[str], key: str) -> tuple[DataFrame, DataFrame]:
    """Parent attributes repeated on child rows (album on each song) move to
    their own table keyed by ``key``; children keep only the key."""
    return split_off(df, parent_attrs, key)


def normalize_3nf(df: DataFrame, dependent_attrs: list[str], key: str) -> tuple[DataFrame, DataFrame]:
    """Attributes that depend on a non-key attribute (an artist's place on a
    song) move to their own table keyed by ``key``."""
    return split_off(df, dependent_attrs, key)


def denormalize(root: DataFrame, *steps: tuple[DataFrame, list[str], str]) -> DataFrame:
    """Follow (table, join columns, how) steps from ``root``: a pre-joined
    table shaped for one query."""
    out = root
    for table, on, how in steps:
        out = out.join(table, on, how)
    return out
