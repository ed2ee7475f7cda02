"""Find near copies among documents with MinHash bands and odd sketches.

1. Every text becomes the set of its word shingles.  Texts with equal sets form
   one class, which goes on as a single representative.
2. MinHash values in bands bring candidates together.  Within a band's bucket
   each text meets a few pivots, never all others.
3. An odd sketch folds a text's MinHash values into a bitmap by parity.  The
   bits in which two differ estimate their similarity; hopeless pairs end here.
4. The others are compared on their full sets, and links are joined up.
5. Texts of one family that are still apart are compared in blocks, again by
   sketch first, so links that missed every pivot are found as well.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.common import staged
from tessera.llm.linking import components
from tessera.llm.words import shingle_hashes, word_hashes
from tessera.sources.tables import read_table

#: Least similarity of linked texts, in per cent of the union of their shingles.
SIMILARITY = 80
#: Bands of MinHash values: pairs at 80 % share one of them but for 3 in a million.
BANDS, ROWS = 32, 5
#: 64-bit words of an odd sketch.
SKETCH = 8
#: Estimates fall short of the truth by less than this (five standard errors).
MARGIN = 0.16
#: Pairs at least this similar belong to one family.
FAMILY = 55
#: Most entries of the filter for texts with candidates.
FILTER = 1 << 20
#: Texts on either side of one block comparison.
BLOCK = 512

_SAMPLES = BANDS * ROWS
_random = np.random.default_rng(20240229)
_FACTORS = (_random.integers(0, 1 << 32, (_SAMPLES, 1), np.uint64) | np.uint64(1)).astype(np.uint32)
_SHIFTS = _random.integers(0, 1 << 32, (_SAMPLES, 1), np.uint64).astype(np.uint32)


def shingle_set(text: str | None, n: int) -> np.ndarray:
    """Sorted distinct shingles of a text as 64-bit hashes; empty without words."""
    return np.unique(shingle_hashes(word_hashes(text), n))


def signature(shingles: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Band keys and odd sketch of a shingle set that is not empty."""
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(_SAMPLES, np.uint32(0xFFFFFFFF))
    for start in range(0, len(short), 1 << 15):  # bounds the memory for very long texts
        part = short[start:start + (1 << 15)]
        least = np.minimum(least, (_FACTORS * part + _SHIFTS).min(axis=1))
    band = np.arange(BANDS, dtype=np.uint64)
    for row in least.astype(np.uint64).reshape(BANDS, ROWS).T:
        band = (band ^ row) * np.uint64(0x9E3779B97F4A7C15)
        band ^= band >> np.uint64(31)
    spots = (least.astype(np.uint64) ^ (np.arange(_SAMPLES, dtype=np.uint64) << np.uint64(33))) * np.uint64(0xC2B2AE3D27D4EB4F)
    spots = (spots ^ (spots >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(32)
    sketch = np.zeros(SKETCH, np.uint64)
    np.bitwise_xor.at(sketch, (spots >> np.uint64(6)) % np.uint64(SKETCH), np.uint64(1) << (spots & np.uint64(63)))
    return band.view(np.int64), sketch.view(np.int64)


def _sketch_limit(similarity: float) -> int:
    """Most differing bits with which a pair can still have the given similarity (0 to 1)."""
    bits = 64 * SKETCH
    apart = 2 * _SAMPLES * (1 - similarity + MARGIN)
    return int(bits * (1 - (1 - 2 / bits) ** apart) / 2)


def _signatures(docs: DataFrame, n: int) -> DataFrame:
    """doc_id, n_shingles, set_key, bands, sketch of each row; the last three null without words."""
    names = ["doc_id", "n_shingles", "set_key", "bands", "sketch"]

    def signed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc, text in zip(batch["doc_id"], batch["text"]):
                found = shingle_set(text, n)
                whole = hashlib.blake2b(found.tobytes(), digest_size=16).digest()
                rows.append((doc, len(found), whole, *signature(found)) if len(found) else (doc, 0, None, None, None))
            yield pd.DataFrame(rows, columns=names)

    return docs.select("doc_id", "text").where("doc_id is not null").mapInPandas(
        signed, "doc_id long, n_shingles long, set_key binary, bands array<long>, sketch array<long>")


def _candidates(texts: DataFrame) -> DataFrame:
    """Pairs ``low, high`` of texts that meet as member and pivot of a bucket and have like sketches."""
    members = texts.select("id", F.explode("bands").alias("key"))
    mixed = F.xxhash64("id")
    pivots = members.groupBy("key").agg(
        F.count(F.lit(1)).alias("size"), F.array_distinct(F.array(
            F.min("id"), F.max("id"), F.min_by("id", mixed))).alias("pivots"))
    met = members.join(pivots.where("size > 1"), "key").select("id", F.explode("pivots").alias("pivot"))
    pairs = (met.where("id != pivot").select(F.least("id", "pivot").alias("low"), F.greatest("id", "pivot").alias("high"))
             .distinct())
    low = texts.select(F.col("id").alias("low"), F.col("sketch").alias("_a"))
    high = texts.select(F.col("id").alias("high"), F.col("sketch").alias("_b"))
    apart = sum((F.bit_count(F.col("_a")[i].bitwiseXOR(F.col("_b")[i])) for i in range(SKETCH)), F.lit(0))
    return pairs.join(low, "low").join(high, "high").where(apart <= _sketch_limit(FAMILY / 100)).select("low", "high")


def _compared(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """``pairs`` with ``shared`` and ``union``, the sizes of the intersection and union of their full sets."""
    low = sets.select(F.col("id").alias("low"), F.col("shingles").alias("_a"))
    high = sets.select(F.col("id").alias("high"), F.col("shingles").alias("_b"))
    both = pairs.join(low, "low").join(high, "high").select(
        "low", "high", F.size(F.array_intersect("_a", "_b")).cast("long").alias("shared"),
        (F.size("_a") + F.size("_b")).cast("long").alias("_total"))
    return both.select("low", "high", "shared", (F.col("_total") - F.col("shared")).alias("union"))


def _like(similarity: int) -> Column:
    return 100 * F.col("shared") >= similarity * F.col("union")


def links_between(few: pd.DataFrame, many: pd.DataFrame, similarity: int) -> list[tuple[int, int]]:
    """A link (low, high) from each of ``few`` to each other component of ``many`` that holds a like text.

    Both have ``id, component, sketch, shingles``.
    """
    if few.empty or many.empty:
        return []
    sketches = np.stack(many["sketch"].to_numpy()).view(np.uint64)
    ids, owners = many["id"].to_numpy(), many["component"].to_numpy()
    sets = many["shingles"].to_numpy()
    sizes = np.array([len(s) for s in sets])
    limit, links = _sketch_limit(similarity / 100), []
    for doc, owner, sketch, own in zip(few["id"], few["component"], few["sketch"], few["shingles"]):
        apart = np.bitwise_count(sketches ^ np.asarray(sketch).view(np.uint64)).sum(axis=1)
        near = np.flatnonzero((apart <= limit) & (owners != owner)
                              & (100 * np.minimum(sizes, len(own)) >= similarity * np.maximum(sizes, len(own))))
        if not len(near):
            continue
        starts = np.concatenate([[0], np.cumsum(sizes[near])[:-1]])
        every = np.concatenate([sets[i] for i in near])
        at = np.minimum(np.searchsorted(own, every), len(own) - 1)
        shared = np.add.reduceat((own[at] == every).astype(np.int64), starts)
        fits = near[100 * shared >= similarity * (sizes[near] + len(own) - shared)]
        for i in fits[np.unique(owners[fits], return_index=True)[1]]:
            links.append((min(doc, int(ids[i])), max(doc, int(ids[i]))))
    return links


def _family_links(compared: DataFrame, groups: DataFrame, texts: DataFrame, sets: DataFrame, similarity: int) -> DataFrame:
    """Links ``high, low`` within families that no pivot has shown."""
    linked = groups.where("graph = 0").select("node", "component")
    families = staged(groups.where("graph = 1").select("node", F.col("component").alias("family")).join(linked, "node", "left")
                      .select("node", "family", F.coalesce("component", "node").alias("component")), "families")
    # The largest component of a family is compared with the rest, the rest with all.
    parts = families.groupBy("family", "component").agg(F.count(F.lit(1)).alias("n"))
    sizes = parts.groupBy("family").agg(F.sum("n").alias("members"), F.max_by("component", F.struct("n", "component")).alias("main"),
                                        F.max("n").alias("largest"))
    pairs = (compared.join(families.select(F.col("node").alias("low"), F.col("family").alias("family")), "low")
             .join(families.select(F.col("node").alias("high"), F.col("family").alias("_family")), "high")
             .where("family = _family").groupBy("family").agg(F.count(F.lit(1)).alias("pairs")))
    # Small families have often met in full already.  Stored, since both sides below
    # read it and a join with a stored table lets a large family be split over tasks.
    unsure = staged(sizes.join(pairs, "family").where("members > largest and pairs < members * (members - 1) / 2")
                    .withColumn("blocks", F.ceil(F.col("members") / BLOCK))
                    .withColumn("fews", F.ceil((F.col("members") - F.col("largest")) / BLOCK)), "families-unsure")
    members = (families.join(unsure, "family")
               .join(texts.select(F.col("id").alias("node"), "sketch"), "node")
               .join(sets.select(F.col("id").alias("node"), "shingles"), "node")
               .withColumnRenamed("node", "id"))

    def dealt(rows: DataFrame, own: str, count: str, other: str, others: str) -> DataFrame:
        return (rows.withColumn(own, F.pmod(F.xxhash64("id"), F.col(count)))
                .withColumn(other, F.explode(F.sequence(F.lit(0).cast("long"), F.col(others) - 1)))
                .select(*names).toDF(*names))  # new columns on each side, as both come from one table

    names = ["family", "few", "block", "id", "component", "sketch", "shingles"]
    few = dealt(members.where("component != main"), "few", "fews", "block", "blocks").groupBy("family", "few", "block")
    many = dealt(members, "block", "blocks", "few", "fews").groupBy("family", "few", "block")

    def missed(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame(links_between(left, right, similarity), columns=["low", "high"]).astype("int64")

    return few.cogroup(many).applyInPandas(missed, "low long, high long").select("high", "low")


def near_copies(docs: DataFrame, shingle: int = 5, similarity: int = SIMILARITY) -> DataFrame:
    """The group of near copies of each row of ``docs`` (doc_id, text).

    Returns ``doc_id, n_shingles, component_id, kept``: the size of the text's
    set of shingles of ``shingle`` words, the least doc_id that links lead to,
    and whether that is the row's own.  Texts with fewer words are one shingle;
    texts without words link with nothing.  Rows without doc_id are left out.
    """
    signed = staged(_signatures(docs, shingle), "near-copies-signatures")
    classes = signed.where("set_key is not null").groupBy("set_key").agg(
        F.min("doc_id").alias("id"), F.first("bands").alias("bands"), F.first("sketch").alias("sketch"))
    texts = staged(classes, "near-copies-texts")
    pairs = staged(_candidates(texts), "near-copies-pairs")
    needed = pairs.select(F.col("low").alias("doc_id")).union(pairs.select("high")).distinct()

    def full_sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"id": batch["doc_id"], "shingles": [
                np.sort(shingle_set(t, shingle).view(np.int64)) for t in batch["text"]]})

    # Most texts have no candidate.  A filter of bounded size stops those before the texts are shuffled.
    spot = F.pmod(F.xxhash64("doc_id"), F.lit(FILTER))
    likely = docs.select("doc_id", "text").withColumn("spot", spot).join(
        F.broadcast(needed.select(spot.alias("spot")).distinct()), "spot", "left_semi")
    sets = staged(likely.join(needed, "doc_id", "left_semi").dropDuplicates(["doc_id"])
                  .mapInPandas(full_sets, "id long, shingles array<long>"), "near-copies-sets")
    compared = staged(_compared(pairs, sets), "near-copies-compared")
    levels = F.explode(F.when(_like(similarity), F.array(F.lit(0), F.lit(1))).when(_like(FAMILY), F.array(F.lit(1))))
    solved = staged(components(compared.select(levels.alias("graph"), "high", "low")), "near-copies-groups")
    linked = solved.where("graph = 0").select("node", "component")
    more = staged(_family_links(compared, solved, texts, sets, similarity), "near-copies-missed")
    if not more.isEmpty():
        stars = linked.where("node > component").select(F.col("node").alias("high"), F.col("component").alias("low"))
        linked = components(stars.union(more).withColumn("graph", F.lit(0))).select("node", "component")
    groups = texts.select("set_key", "id").join(linked.withColumnRenamed("node", "id"), "id", "left").select(
        "set_key", F.coalesce("component", "id").alias("_component"))
    return (signed.select("doc_id", "n_shingles", "set_key").join(groups, "set_key", "left")
            .select("doc_id", "n_shingles", F.coalesce("_component", "doc_id").alias("component_id"))
            .withColumn("kept", F.col("doc_id") == F.col("component_id")))


def drop_near_copies(docs: DataFrame, **options) -> DataFrame:
    """``docs`` with one document of each group of near copies; rows without doc_id stay."""
    gone = near_copies(docs, **options).where(~F.col("kept")).select("doc_id")
    return docs.join(gone, "doc_id", "left_anti").select(*docs.columns)


def run_near_copies(spark: SparkSession, tables: str) -> DataFrame:
    """Group all documents by near copies on pairs of words."""
    return near_copies(read_table(spark, tables, "documents"), shingle=2)
