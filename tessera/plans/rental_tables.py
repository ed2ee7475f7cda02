"""Physical maintenance of rental tables: payments routed into monthly
partitions with a default partition for the rest, and customer updates that
stamp the audit time only on the rows they change."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.time import month_range, ntz
from tessera.operators.tables import write_parquet
from tessera.operators.upserts import stamp_updates
from tessera.operators.versions import VersionedTable, apply_changes
from tessera.session import run_folder
from tessera.sources.tables import read_table

#: Monthly partitions of the payment table, as (year, month).
PAYMENT_MONTHS = [(2022, 6), (2022, 7), (2022, 8), (2022, 9), (2022, 10), (2022, 11)]


def partition_label(ts_col: str, months: list[tuple[int, int]]):
    """'pYYYY_MM' for rows in one of ``months`` (half-open), else 'default'."""
    label = F.lit("default")
    for year, month in reversed(months):
        lo, hi = month_range(year, month)
        label = F.when((F.col(ts_col) >= ntz(lo)) & (F.col(ts_col) < ntz(hi)),
                       F.lit(f"p{year:04d}_{month:02d}")).otherwise(label)
    return label


def route_by_month(payments: DataFrame, out: str,
                   months: list[tuple[int, int]] = PAYMENT_MONTHS) -> DataFrame:
    """Store payments under ``out`` in one directory per month plus a default
    directory; reading ``out`` whole returns every payment once."""
    routed = payments.withColumn("partition", partition_label("payment_date", months))
    write_parquet(routed, out, partition_by=["partition"])
    return payments.sparkSession.read.parquet(out)


ROUTE_PAYMENTS_BY_MONTH_SQL = """
SELECT *, CASE WHEN payment_date >= TIMESTAMP '2022-06-01' AND payment_date < TIMESTAMP '2022-12-01'
               THEN 'p' || strftime(payment_date, '%Y_%m') ELSE 'default' END AS partition
FROM rental_payment
"""


def run_route_payments_by_month(spark: SparkSession, tables_dir: str,
                                out: str | None = None) -> DataFrame:
    out = out or run_folder(spark, "payments_by_month")
    return route_by_month(read_table(spark, tables_dir, "rental_payment"), out)


def apply_customer_updates(customers: DataFrame, changes: DataFrame, at: dt.datetime,
                           out: str) -> DataFrame:
    """Apply ``changes`` (customer_id plus changed columns) and set
    last_update = ``at`` on every changed row; store and return the table."""
    updated = stamp_updates(customers, changes, ["customer_id"], "last_update",
                            at.isoformat(sep=" "))
    write_parquet(updated, out)
    return customers.sparkSession.read.parquet(out)


def store_customers(customers: DataFrame, out: str) -> None:
    """Start a stored customer table at ``out`` that ``apply_customer_changes`` keeps up to date."""
    first = customers.withColumn("change", F.lit(0).cast("long")).withColumn("deleted", F.lit(False))
    apply_changes(VersionedTable(customers.sparkSession, out), first, ["customer_id"])


def apply_customer_changes(spark: SparkSession, changes: DataFrame, out: str) -> None:
    """Apply inserts, updates and deletes to the stored customers.

    ``changes`` has each customer's whole row, the ``change`` number and whether
    the customer is ``deleted``.  They may come late, repeated and in any order:
    the highest number decides, so a deleted customer does not come back through
    an older change.  Only files with a changed customer are written again.
    """
    apply_changes(VersionedTable(spark, out), changes, ["customer_id"])


def stored_customers(spark: SparkSession, out: str) -> DataFrame:
    """The customers stored at ``out``, without deleted ones."""
    return VersionedTable(spark, out).read().where("not deleted").drop("change", "deleted")
