"""Whiten vectors by covariances that are counted exactly, bit by bit.

Components become whole numbers.  A task shifts each dimension to start at 0 and
cuts it into bit planes, one bit a row, 64 rows a word.  The set bits of two
planes' AND say in how many rows both are set; weighted with the planes' powers
of two they add up to the exact sum of products.  Sums and products of all tasks
are added, centred as whole numbers, and only then become the floating-point
matrix that is taken apart into eigenvectors.
"""

from __future__ import annotations

import dataclasses
from collections.abc import Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.common import staged
from tessera.sources.tables import read_table

#: Vector components are multiplied by this and rounded down.
SCALE = 256
#: Components returned for each vector.
KEPT = 4
#: Rows whose bit planes are made at a time.
BLOCK = 8_192
#: Directions with less than this share of the variance count as having none.
LEAST_SHARE = 1e-14


@dataclasses.dataclass
class Whitening:
    """What ``fit`` learns: counts and sums of the fit list, and scaled eigenvectors as columns."""
    n: int
    sums: list[int]
    directions: np.ndarray
    explained: list[float]
    identity_error: float = 0.0


def fixed_point(rows: DataFrame, vector: str = "embedding", scale: int = SCALE) -> DataFrame:
    """``vec_id, x`` with whole components; rows whose vector or a component is null or not finite go."""
    def finite(c):
        return c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf"))

    return (rows.where(F.col(vector).isNotNull()).where(F.forall(vector, lambda c: finite(c.cast("double"))))
            .select("vec_id", F.transform(vector, lambda c: F.floor(c.cast("double") * scale)).alias("x")))


def _matrix(x: pa.Array, dims: int) -> np.ndarray:
    """Rows of whole numbers; shorter vectors are filled up with zeros."""
    values = x.flatten().to_numpy(zero_copy_only=False)
    if len(values) == len(x) * dims:
        return values.reshape(len(x), dims)
    sizes = np.diff(x.offsets.to_numpy())
    full = np.zeros((len(x), dims), np.int64)
    full[np.arange(dims) < sizes[:, None]] = values
    return full


def bit_planes(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The least value of each column, and its bits above that: column, bit, word of 64 rows."""
    least = x.min(0)
    above = x.astype("u8") - least.astype("u8")  # right even where the difference needs all 64 bits
    bits = max(1, int(above.max()).bit_length())
    padded = np.zeros((x.shape[1], bits, -(-len(x) // 64) * 64), bool)
    for b in range(bits):
        padded[:, b, :len(x)] = (above.T >> np.uint64(b)) & np.uint64(1)
    return least, np.packbits(padded, axis=-1).view("u8")


def scatter(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Exact column sums and sums of products of two columns, as Python integers."""
    least, planes = bit_planes(x)
    dims, bits, words = planes.shape
    flat = planes.reshape(dims * bits, words)
    both = np.zeros((dims * bits, dims * bits), np.int64)
    for plane in range(len(flat)):
        both[plane, plane:] = np.bitwise_count(flat[plane:] & flat[plane]).sum(1)
    both += np.triu(both, 1).T
    # A count of up to 2^13 rows times two planes' weights fits 64 bits if each has up to 25.
    kind = np.int64 if bits <= 25 else object
    weight = np.array([1 << b for b in range(bits)], kind)
    products = (both.reshape(dims, bits, dims, bits).astype(kind) * weight[:, None, None] * weight).sum((1, 3))
    ones = (np.bitwise_count(planes).sum(2).astype(kind) * weight).sum(1)
    # Shift back: x = least + above in every row.
    least, ones, products = least.astype(object), ones.astype(object), products.astype(object)
    cross = np.outer(least, ones)
    return ones + len(x) * least, products + cross + cross.T + len(x) * np.outer(least, least)


def _totals(vectors: DataFrame, dims: int) -> tuple[list[int], np.ndarray]:
    """Column sums and sums of products over all rows.  The driver gets one number for each pair of dimensions."""
    def totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = products = 0
        for batch in batches:
            for first in range(0, batch.num_rows, BLOCK):
                s, p = scatter(_matrix(batch["x"].slice(first, BLOCK), dims))
                sums, products = sums + s, products + p
        if isinstance(sums, int):
            return
        left, right = np.tril_indices(dims)
        values = [Decimal(v) for v in [*products[left, right], *sums]]
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.r_[left, range(dims)], pa.int32()), pa.array(np.r_[right, [-1] * dims], pa.int32()),
             pa.array(values, pa.decimal128(38, 0))], ["i", "j", "value"])

    added = (vectors.select("x").mapInArrow(totals, "i int, j int, value decimal(38,0)")
             .groupBy("i", "j").agg(F.sum("value").cast("decimal(38,0)").alias("value")).collect())
    sums, products = [0] * dims, np.zeros((dims, dims), object)
    for i, j, value in added:
        if j < 0:
            sums[i] = int(value)
        else:
            products[i, j] = products[j, i] = int(value)
    return sums, products


def directions(n: int, sums: list[int], products: np.ndarray, kept: int) -> tuple[np.ndarray, list[float]]:
    """Unit eigenvectors of the covariance over the roots of their eigenvalues, and shares of the variance."""
    centred = n * products - np.outer(np.array(sums, object), np.array(sums, object))
    covariance = np.array([[int(v) / (n * n) for v in row] for row in centred], float)
    values, vectors = np.linalg.eigh(covariance)
    values, vectors = values[::-1][:kept], vectors[:, ::-1][:, :kept]
    trace = float(np.trace(covariance))
    there = values > trace * LEAST_SHARE
    scaled = np.where(there, vectors / np.sqrt(np.where(there, values, 1)), 0)
    return scaled, [float(v) / trace if t else 0.0 for v, t in zip(values, there)]


def project(vectors: DataFrame, model: Whitening) -> DataFrame:
    """``vectors`` (vec_id, x) with ``deviation`` from the mean (times n, squared, exact) and ``whitened`` values."""
    dims = len(model.sums)

    def projected(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            x = _matrix(batch["x"], dims)
            most = max(abs(int(x.max())), abs(int(x.min()))) * model.n + max(map(abs, model.sums))
            kind = np.int64 if dims * most**2 < 2**63 else object
            off = x.astype(kind) * model.n - np.array(model.sums, kind)
            whitened = (off.astype(float) / model.n) @ model.directions
            yield pa.RecordBatch.from_arrays(
                [batch["vec_id"], pa.array([Decimal(int(v)) for v in (off * off).sum(1)], pa.decimal128(38, 0)),
                 pa.array(list(whitened), pa.list_(pa.float64()))], ["vec_id", "deviation", "whitened"])

    kind = vectors.schema["vec_id"].dataType.simpleString()
    return vectors.select("vec_id", "x").mapInArrow(
        projected, f"vec_id {kind}, deviation decimal(38,0), whitened array<double>")


def fit(vectors: DataFrame, kept: int = KEPT) -> Whitening | None:
    """Learn from each distinct ``x`` of ``vectors`` once; None if there is nothing to learn from.

    ``identity_error`` is measured on the whitened vectors: how far their
    covariances are from 1 on the diagonal and 0 elsewhere.
    """
    distinct = staged(vectors.select("x").distinct(), "whitening-fit")
    n, least, dims = distinct.agg(F.count("x"), F.min(F.size("x")), F.max(F.size("x"))).first()
    if least != dims:  # vectors that are equal once filled up with zeros count once
        filled = F.concat("x", F.array_repeat(F.lit(0).cast("long"), F.lit(dims) - F.size("x")))
        distinct = staged(distinct.select(filled.alias("x")).distinct(), "whitening-fit")
        n = distinct.count()
    if not n or not dims:
        return None
    sums, products = _totals(distinct, dims)
    scaled, explained = directions(n, sums, products, kept)
    model = Whitening(n, sums, scaled, explained)
    there = [c for c, share in enumerate(explained) if share]
    pairs = [(a, b) for a in there for b in there if a <= b]
    if pairs:
        white = project(distinct.select(F.lit(0).alias("vec_id"), "x"), model)
        measured = white.agg(*[F.covar_pop(F.col("whitened")[a], F.col("whitened")[b]) for a, b in pairs]).first()
        model.identity_error = max(abs(value - (a == b)) for value, (a, b) in zip(measured, pairs))
    return model


def whiten(rows: DataFrame, vector: str = "embedding", kept: int = KEPT, scale: int = SCALE) -> DataFrame:
    """A row for each vector and each of the ``kept`` strongest components.

    Columns: vec_id, component (from 1), n (distinct vectors fitted on),
    deviation (exact, of n times the vector from the sum of all), whitened,
    explained (share of the variance), identity_error.  Repeated rows are
    returned each for itself; other columns are ignored.  A component without
    variance is 0 everywhere.  No vectors give no rows.
    """
    vectors = fixed_point(rows, vector, scale)
    model = fit(vectors, kept)
    if model is None:
        model, vectors = Whitening(0, [], np.zeros((0, 0)), []), vectors.limit(0)
    explained = F.array(*map(F.lit, model.explained)).cast("array<double>")
    return (project(vectors, model).select("vec_id", "deviation", F.posexplode("whitened").alias("_at", "whitened"))
            .select("vec_id", (F.col("_at") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"), "deviation",
                    "whitened", F.get(explained, F.col("_at")).alias("explained"),
                    F.lit(float(model.identity_error)).alias("identity_error")))


def run_whitening(spark: SparkSession, tables: str) -> DataFrame:
    """Whiten all embeddings.  A deviation too large for 64 bits is null."""
    found = whiten(read_table(spark, tables, "embeddings"))
    return found.withColumn("deviation", F.col("deviation").try_cast("long"))
