"""The extension surface: SQL-bodied scalar and table functions, a string
aggregate, and the Python escape hatches.

Prefer the SQL-bodied functions: their bodies are ordinary Spark SQL and run
in the JVM inside generated code.  ``vectorized`` wraps a pandas function as
an Arrow-batched UDF for logic no built-in expresses; ``row_udf`` is the
row-at-a-time path, kept only for callers that need it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf, udf


def sql_function(spark: SparkSession, name: str, params: str, returns: str, body: str) -> None:
    """Register ``name(params)`` returning ``returns`` computed by the SQL
    expression ``body``, e.g. ``sql_function(spark, "get_hour", "ms BIGINT",
    "INT", "hour(timestamp_millis(ms))")``."""
    spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}({params}) RETURNS {returns} RETURN {body}")


def table_function(spark: SparkSession, name: str, params: str, columns: str, query: str) -> None:
    """Register a parameterised query returning rows: ``SELECT * FROM
    name(args)``.  ``query`` may use the parameters and any registered view."""
    spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}({params}) "
              f"RETURNS TABLE ({columns}) RETURN {query}")


def group_concat(col: str, sep: str = ", ", order_by: str | None = None) -> Column:
    """String aggregate: non-NULL values joined by ``sep`` in ``order_by``
    (default: the values themselves) order; NULL when every value is NULL."""
    order = order_by or col
    return F.expr(f"listagg({col}, '{sep}') WITHIN GROUP (ORDER BY {order})")


def vectorized(fn: Callable, return_type: str) -> Callable:
    """A pandas (Series -> Series) function as an Arrow-batched UDF."""
    return pandas_udf(fn, return_type)


def row_udf(fn: Callable, return_type: str) -> Callable:
    """A per-row Python function as an Arrow-transferred UDF (the slow path)."""
    return udf(fn, return_type, useArrow=True)
