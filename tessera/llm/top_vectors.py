"""Exact top-k inner products over an impact-ordered index.

Vectors become whole numbers.  Per dimension, a block of them is indexed in
segments of equal quantised value.  A query takes segments in the order of what
they add to its scores at least; it stops only when the bounds prove that few
vectors can still be among its best, and scores exactly those.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.sources.tables import read_table

#: Components are multiplied by this and rounded down.
SCALE = 256
#: Values that share a segment of the index.
STEP = 8
#: Vectors in a block of the index, and queries that meet it in one task.
BLOCK, QUERIES = 16_384, 1_024


class ImpactIndex:
    """Segments of one block of vectors (rows of whole numbers)."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, step: int = STEP):
        self.ids, self.vectors, self.step = ids, vectors, step
        levels = np.floor_divide(vectors, step)
        dims, values, self.rows = [], [], []
        for d in range(vectors.shape[1]):
            order = np.argsort(levels[:, d], kind="stable")
            found, starts = np.unique(levels[order, d], return_index=True)
            self.rows += np.split(order, starts[1:])
            dims += [d] * len(found)
            values += found.tolist()
        self.dims, self.values = np.array(dims, int), np.array(values, float) * step

    def search(self, query: np.ndarray, own: int | None, k: int) -> list[tuple[int, int]]:
        """(id, score) of the ``k`` best vectors but ``own``; smaller ids win ties."""
        weight = query[self.dims]
        # The least that a segment's vectors score in its dimension, over the least of all.
        least = np.minimum(weight * self.values, weight * (self.values + self.step - 1))
        floor = np.full(len(query), np.inf)
        np.minimum.at(floor, self.dims, least)
        gain = least - floor[self.dims]
        width = np.abs(query).sum() * (self.step - 1)
        order = np.argsort(-gain, kind="stable")
        scores = np.zeros(len(self.ids))
        others = self.ids != own
        wanted = min(k, int(others.sum()))
        if not wanted:
            return []
        batch = max(1, len(order) // 8)
        for start in range(0, len(order), batch):
            for s in order[start:start + batch]:
                scores[self.rows[s]] += gain[s]
            # What a vector may still gain: the best segment left in each dimension.
            rest = order[start + batch:]
            ahead = np.zeros(len(query))
            np.maximum.at(ahead, self.dims[rest], gain[rest])
            sure = np.partition(scores[others], -wanted)[-wanted]
            possible = np.flatnonzero(others & (scores + ahead.sum() + width >= sure))
            if len(possible) <= max(8 * k, len(scores) // 64):
                break
        exact = self.vectors[possible] @ query
        best = np.lexsort((self.ids[possible], -exact))[:k]
        return [(int(self.ids[possible[i]]), int(exact[i])) for i in best]


def whole_vectors(rows: DataFrame, vector: str = "embedding", scale: int = SCALE) -> DataFrame:
    """``vec_id, vector`` in whole numbers; rows with a null id, vector or component or one that is not finite go."""
    def finite(x: Column) -> Column:
        return x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))

    whole = F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("double"))
    return (rows.where(F.col("vec_id").isNotNull() & F.col(vector).isNotNull() & (F.size(vector) > 0))
            .where(F.forall(vector, lambda x: finite(x.cast("double")))).select("vec_id", whole.alias("vector")))


def top_vectors(queries: DataFrame, vectors: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` highest inner products of each query with all vectors but its own.

    Both sides hold ``vec_id, vector`` of whole numbers (see ``whole_vectors``);
    shorter vectors count as filled up with zeros.  Returns ``query_id, rank,
    vec_id, score``; ties go to the smaller id, and a query has fewer rows if
    there are fewer vectors.  Of rows that repeat a vec_id one counts, that with
    the greatest vector.
    """
    blocks = max(1, math.ceil(vectors.count() / BLOCK))
    groups = max(1, math.ceil(queries.count() / QUERIES))

    def dealt(df: DataFrame, own: str, n: int, other: str, m: int) -> DataFrame:
        return (df.withColumn(own, F.pmod(F.xxhash64("vec_id"), F.lit(n)))
                .withColumn(other, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(m - 1).cast("long")))))

    def single(rows: pd.DataFrame) -> pd.DataFrame:
        """Rows with one id are all here, since an id is dealt to one group."""
        if not rows["vec_id"].duplicated().any():
            return rows
        return rows.sort_values("vector", key=lambda v: v.map(tuple)).drop_duplicates("vec_id", keep="last")

    def best(asked: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        names = ["query_id", "vec_id", "score"]
        asked, held = single(asked), single(held)
        if asked.empty or held.empty:
            return pd.DataFrame(columns=names)
        size = max(max(map(len, asked["vector"])), max(map(len, held["vector"])))

        def matrix(rows: pd.Series) -> np.ndarray:
            return np.array([np.pad(v, (0, size - len(v))) if len(v) < size else v for v in rows], float)
        index = ImpactIndex(held["vec_id"].to_numpy(), matrix(held["vector"]))
        return pd.DataFrame([(q, *hit) for q, v in zip(asked["vec_id"], matrix(asked["vector"]))
                             for hit in index.search(v, q, k)], columns=names)

    left = dealt(queries, "group", groups, "block", blocks).groupBy("group", "block")
    right = dealt(vectors, "block", blocks, "group", groups).groupBy("group", "block")
    found = left.cogroup(right).applyInPandas(best, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")


def run_top_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one, searched among all."""
    vectors = whole_vectors(read_table(spark, tables, "embeddings"))
    return top_vectors(vectors.where("vec_id % 50 = 0"), vectors)
