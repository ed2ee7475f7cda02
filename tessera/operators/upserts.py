"""Keyed table maintenance without MERGE: three upsert flavours.

Each function takes the current table (or ``None`` for an empty one) and a
batch, and returns the new table as a DataFrame, to be written to a new
location and swapped in.  Arrival order is made explicit with ``order``
columns, since Spark rows have no order of their own.  The per-key choice is
a ``min``/``max`` over a struct, which aggregates partially before the
shuffle, so a hot key does not land whole in one task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.operators.relational import first_per_key, pick_per_key


def _same(keys: list[str], prefix: str) -> Column:
    """Equality of the keys with their prefixed copies, where NULL equals NULL."""
    return reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(prefix + k)) for k in keys])


def insert_ignore(target: DataFrame | None, batch: DataFrame, keys: list[str],
                  order: list[str], values: list[str]) -> DataFrame:
    """INSERT ... ON CONFLICT DO NOTHING: the first row per key is kept.

    Within the batch the earliest row by ``order`` wins; a key already in the
    target keeps the target's row.
    """
    first = first_per_key(batch, keys, order, values)
    if target is None:
        return first
    target = target.select(*keys, *values)
    present = target.select(*[F.col(k).alias(f"_t_{k}") for k in keys])
    return target.unionByName(first.join(present, _same(keys, "_t_"), "left_anti"))


def upsert_rows(target: DataFrame | None, batch: DataFrame, keys: list[str],
                order: list[str], values: list[str]) -> DataFrame:
    """Whole-row replacement: the latest write per key wins (NULLs included)."""
    incoming = batch.select(*keys, *values, *[c for c in order if c not in values + keys],
                            F.lit(1).alias("_src"))
    if target is not None:
        current = target.select(*keys, *values, F.lit(0).alias("_src"))
        for c in order:
            if c not in values + keys:
                current = current.withColumn(c, F.lit(None).cast(batch.schema[c].dataType))
        incoming = current.unionByName(incoming)
    return first_per_key(incoming, keys, ["_src"] + order, values, latest=True)


def upsert_columns(target: DataFrame | None, batch: DataFrame, keys: list[str],
                   order: list[str], keep: list[str], update: list[str]) -> DataFrame:
    """ON CONFLICT DO UPDATE SET <update> = EXCLUDED.<update>.

    Columns in ``keep`` come from the first row ever written for the key;
    columns in ``update`` from the latest, NULLs included.
    """
    merged = pick_per_key(batch, keys, order, keep, update)
    if target is None:
        return merged.select(*keys, *keep, *update)
    t = target.select(*keys, *keep, *update)
    b = merged.select(*[F.col(k).alias(f"_b_{k}") for k in keys], *[F.col(c).alias(f"_b_{c}") for c in keep + update],
                      F.lit(True).alias("_in_batch"))
    j = t.withColumn("_in_target", F.lit(True)).join(b, _same(keys, "_b_"), "full_outer")
    cols = [F.when(F.col("_in_target"), F.col(k)).otherwise(F.col(f"_b_{k}")).alias(k) for k in keys]
    for c in keep:
        cols.append(F.when(F.col("_in_target"), F.col(c)).otherwise(F.col(f"_b_{c}")).alias(c))
    for c in update:
        cols.append(F.when(F.col("_in_batch"), F.col(f"_b_{c}")).otherwise(F.col(c)).alias(c))
    return j.select(*cols)


def stamp_updates(target: DataFrame, changes: DataFrame, keys: list[str],
                  stamp_col: str, at) -> DataFrame:
    """Apply column updates by key and set ``stamp_col`` to ``at`` on every
    updated row; rows without a change keep every value."""
    changed_cols = [c for c in changes.columns if c not in keys]
    ch = changes.select(*keys, *[F.col(c).alias(f"_new_{c}") for c in changed_cols],
                        F.lit(True).alias("_hit"))
    j = target.join(ch, keys, "left")
    out = []
    for c in target.columns:
        if c in changed_cols:
            out.append(F.when(F.col("_hit"), F.col(f"_new_{c}")).otherwise(F.col(c)).alias(c))
        elif c == stamp_col:
            out.append(F.when(F.col("_hit"), F.lit(at).cast(target.schema[c].dataType))
                       .otherwise(F.col(c)).alias(c))
        else:
            out.append(F.col(c))
    return j.select(*out)
