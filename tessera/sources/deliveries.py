"""Deliveries whose layout changes from one to the next, brought into one typed table."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.versions import VersionedTable

#: Types whose values must come through a cast unchanged, and the type they are compared in.
_COUNTS, _EXACT = ("tinyint", "smallint", "int", "bigint", "decimal"), "decimal(38,18)"


def strict_cast(name: str, source: str, target: str) -> Column:
    """Column ``name`` of type ``source`` as ``target``.

    An empty text is no value, unless the target is text.  The job fails on any
    other value that the target cannot hold as it is: no text that is not a
    number, no number out of range, no digit lost.
    """
    value = F.col(f"`{name}`")
    if source == target or target == "string":
        return value.cast(target)
    if source == "string":
        value = F.when(F.trim(value) != "", value)
    cast = value.try_cast(target)
    lost = cast.isNull()
    if target.startswith(_COUNTS) and (source == "string" or source.startswith((*_COUNTS, "float", "double"))):
        lost |= ~cast.cast(_EXACT).eqNullSafe(value.try_cast(_EXACT))
    problem = F.concat(F.lit(f"{name} does not fit {target}: "), value.cast("string"))
    return F.when(value.isNotNull() & lost, F.raise_error(problem).cast(target)).otherwise(cast)


def conform_delivery(df: DataFrame, columns: list[tuple[str, str]]) -> DataFrame:
    """``df`` with exactly ``columns``, matched by name whatever their case or place.

    Missing columns are NULL and unknown ones are left out.  Two columns whose
    names differ in case only are refused.
    """
    there: dict[str, tuple[str, str]] = {}
    for name, source in df.dtypes:
        if name.lower() in there:
            raise ValueError(f"Columns {there[name.lower()][0]} and {name} have the same name")
        there[name.lower()] = (name, source)
    return df.select(*[
        (strict_cast(*there[name.lower()], kind) if name.lower() in there else F.lit(None).cast(kind)).alias(name)
        for name, kind in columns])


def load_deliveries(spark: SparkSession, deliveries: list[DataFrame], columns: list[tuple[str, str]], out: str) -> DataFrame:
    """Store all ``deliveries`` as one table at ``out``; a value that does not fit leaves the table as it was."""
    together = reduce(DataFrame.unionByName, [conform_delivery(d, columns) for d in deliveries])
    return VersionedTable(spark, out).replace(together)
