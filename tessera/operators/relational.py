"""Joins, top-k and related helpers."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

def top_k(df: DataFrame, order: list[Column], k: int) -> DataFrame:
    """The first ``k`` rows in ``order``; add tie-breakers to make it total.

    Planned as ``TakeOrderedAndProject``: each partition keeps its own top k
    and only ``k x partitions`` rows reach the final merge.
    """
    return df.orderBy(*order).limit(k)


def top_with_ties(df: DataFrame, measure: str) -> DataFrame:
    """Every row whose ``measure`` equals the maximum, ties all kept.

    The maximum is a one-row aggregate, so the join replicates one row.
    """
    best = df.agg(F.max(measure).alias("_best"))
    return (df.join(F.broadcast(best), F.col(measure) == F.col("_best"))
              .drop("_best"))


def null_safe_join(left: DataFrame, right: DataFrame, keys: list[str],
                   how: str = "inner") -> DataFrame:
    """Equi-join on ``keys`` where NULL matches NULL; keeps one copy of the keys."""
    r = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys],
                     *[c for c in right.columns if c not in keys])
    cond = reduce(lambda a, b: a & b,
                  [left[k].eqNullSafe(r[f"_r_{k}"]) for k in keys])
    return left.join(r, cond, how).drop(*[f"_r_{k}" for k in keys])


def first_per_key(df: DataFrame, keys: list[str], order: list[str],
                  values: list[str], latest: bool = False) -> DataFrame:
    """One row per key: the values of the earliest (or latest) row by ``order``.

    Uses ``min``/``max`` over a struct (order columns first), which aggregates
    partially on the map side, so a hot key costs no more than any other.
    NULLs in the order columns sort first.
    """
    return pick_per_key(df, keys, order, [] if latest else values, values if latest else [])


def pick_per_key(df: DataFrame, keys: list[str], order: list[str],
                 first: list[str], last: list[str]) -> DataFrame:
    """One row per key with ``first`` columns from the earliest row and
    ``last`` columns from the latest row by ``order``, in a single aggregate."""
    def packed(values):
        # Positional field names: an order column may also be a value column.
        return F.struct(*[F.col(c).alias(f"_o{i}") for i, c in enumerate(order)],
                        *[F.col(c).alias(f"_v{i}") for i, c in enumerate(values)])
    aggs = []
    if first:
        aggs.append(F.min(packed(first)).alias("_first"))
    if last:
        aggs.append(F.max(packed(last)).alias("_last"))
    return (df.groupBy(*keys).agg(*aggs)
              .select(*keys, *[F.col(f"_first._v{i}").alias(c) for i, c in enumerate(first)],
                      *[F.col(f"_last._v{i}").alias(c) for i, c in enumerate(last)]))


def stack_frames(*frames: DataFrame) -> DataFrame:
    """UNION ALL by column name, padding absent columns with NULL."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)
