"""Mix a corpus from its sources to target weights by systematic sampling.

Each source gets a target number of words from its weight.  Its documents are
laid end to end, each as long as its expected copies (target over source size);
one random offset per source starts a ruler with marks one unit apart, and a
document is taken once for every mark it covers.  So a document is taken the
expected number of times rounded down or up, and reruns agree.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.common import WORD, hashed_part, ranked, staged
from tessera.sources.tables import read_table

#: Weights of the sources in the order of their names, repeating.
WEIGHTS = (3, 1, 2)
#: Words of the mix as a share of the words of the corpus.
SHARE = 1.5
#: Most copies of one document, and so of a source's words.
MOST = 2.0


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = SHARE,
                   most: float = MOST) -> DataFrame:
    """Target words per source: ``source_key, source_size, target``.

    Targets follow the weights, but none exceeds ``most`` times its source's
    size; what is over goes to the others by weight until none is above.  One
    row per source: the two global windows run over that small table alone.
    """
    sources = sizes.groupBy("source_key").agg(F.sum("size").alias("source_size"))
    place = F.row_number().over(Window.orderBy("source_key")) - 1
    listed = F.array(*[F.lit(float(w)) for w in weights])
    sources = (sources.withColumn("weight", F.element_at(listed, (place % len(weights) + 1).cast("int")))
               .withColumn("most", F.col("source_size") * F.lit(float(most))))
    # Sources reach their limits in the order of limit per weight.  Before each
    # stands the level that is left if all earlier ones are at their limits.
    everything = Window.partitionBy()
    order = Window.orderBy(F.col("most") / F.col("weight"), "source_key").rowsBetween(Window.unboundedPreceding, -1)
    total = F.sum("source_size").over(everything) * F.lit(float(share))
    spent = F.coalesce(F.sum("most").over(order), F.lit(0.0))
    used = F.coalesce(F.sum("weight").over(order), F.lit(0.0))
    left = (total - spent) / (F.sum("weight").over(everything) - used)
    sources = sources.withColumn("level", left)
    free = F.col("most") > F.col("level") * F.col("weight")
    final = F.max(F.when(free, F.col("level"))).over(everything)
    target = F.when(final.isNull(), F.col("most")).otherwise(F.least("most", final * F.col("weight")))
    return sources.select("source_key", "source_size", target.alias("target"))


def mix_sources(docs: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = SHARE,
                most: float = MOST, seed: int = 17) -> DataFrame:
    """Copies that the mix takes of each row of ``docs`` (doc_id, text, source).

    Returns ``doc_id, size, source_size, target, taken, copies, source``, one row
    per input row.  ``size`` counts words; null and empty texts have 0 and add
    nothing.  A null source is a source of its own and comes last.  Ties and
    repeated rows are dealt by hash.  An empty table gives an empty result.
    """
    # The leading digit keeps names in code-point order and puts null last.
    key = F.when(F.col("source").isNull(), F.lit("1")).otherwise(F.concat(F.lit("0"), F.col("source").cast("string")))
    sizes = staged(docs.select("doc_id", key.alias("source_key"),
                               F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size")),
                   "mixing-sizes")
    targets = source_targets(sizes, weights, share, most)
    # Rows stand in the order of size, so every stretch of sizes is taken at the same rate.
    rows = (sizes.withColumn("stretch", F.floor(F.log2(F.col("size") + 1.0) * 8).cast("int"))
            .withColumn("part", hashed_part("doc_id", F.lit(seed))))
    placed = ranked(rows, "source_key", ["stretch", "part"], ["size", F.xxhash64("doc_id", F.lit(seed))], "place")
    offset = F.pmod(F.xxhash64("source_key", F.lit(seed)), F.lit(1 << 30)) / F.lit(float(1 << 30))
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    marks = F.floor(offset + rate * (F.col("place") + 1)) - F.floor(offset + rate * F.col("place"))
    return (placed.join(targets, "source_key").withColumn("copies", marks.cast("long"))
            .select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"),
                    "copies", F.when(F.col("source_key") != "1", F.expr("substring(source_key, 2)")).alias("source")))


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The mix itself: the rows of ``docs``, each repeated as often as it is taken.

    All columns stay.  Rows that share a doc_id are taken equally often.
    """
    copies = (mix_sources(docs.select("doc_id", "text", "source"), **options)
              .groupBy("doc_id").agg(F.max("copies").alias("_copies"))
              .withColumnRenamed("doc_id", "_id").where("_copies > 0"))
    joined = docs.join(copies, docs["doc_id"].eqNullSafe(copies["_id"]))
    return joined.withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("long"), "_copies"))).select(*docs.columns)


def run_mixing(spark: SparkSession, tables: str) -> DataFrame:
    """Mix all documents to the standard weights: words taken per document."""
    return mix_sources(read_table(spark, tables, "documents"))
