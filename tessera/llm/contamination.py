"""Find the phrases of benchmark items in training documents with a positional index.

The index lists, for each term, the documents and positions that hold it.  It is
stored, and holds the terms that the items have, since no other can be part of a
match.  A phrase is looked up from its rarest terms: their lists, each moved back
by the term's place in the phrase, must name the same start in the same document.
The few starts that are left are compared with the text, word by word.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.common import staged
from tessera.sources.tables import read_table

#: Words of texts in which A to Z are lower case: letters, digits and all characters beyond ASCII.
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: Words in a phrase; an item with fewer is one phrase.
WINDOW = 10
#: Lists that are intersected for each phrase, rarest term first.
LISTS = 2


def words(text: Column) -> Column:
    """The words of a text in order; a null has none."""
    lower = F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    return F.regexp_extract_all(lower, F.lit(WORD), F.lit(0))


def phrases(items: DataFrame, window: int = WINDOW) -> DataFrame:
    """Each distinct run of ``window`` words of ``items`` (item_id, text): phrase, terms, items (the ids that have it).

    An item without id is listed as ''.
    """
    size = F.least(F.size("_words"), F.lit(window))
    runs = F.transform(F.sequence(F.lit(1), F.size("_words") - size + 1), lambda at: F.slice("_words", at, size))
    return (items.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item"), words(F.col("text")).alias("_words"))
            .where(F.size("_words") > 0).select("item", F.explode(runs).alias("terms"))
            .groupBy("terms").agg(F.collect_set("item").alias("items"))
            .select(F.array_join("terms", " ").alias("phrase"), "terms", "items"))


def postings(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """The index of ``docs`` (doc_id, text) for ``terms`` (term): term, doc_id, position (from 0)."""
    return docs.select("doc_id", F.posexplode(words(F.col("text"))).alias("position", "term")).join(terms, "term")


def rarest(found: DataFrame, index: DataFrame, lists: int = LISTS) -> DataFrame:
    """The ``lists`` rarest terms of each phrase: term, key (of the phrase), place (in it), list (from 0), lists.

    Phrases with a term that no document has are left out.
    """
    frequencies = index.groupBy("term").agg(F.count(F.lit(1)).alias("n"))
    ranked = (found.select("phrase", F.size("terms").alias("_size"), F.posexplode("terms").alias("place", "term"))
              .join(frequencies, "term").groupBy("phrase", "_size")
              .agg(F.sort_array(F.collect_list(F.struct("n", "place", "term"))).alias("_terms"))
              .where(F.size("_terms") == F.col("_size")))
    few = F.slice("_terms", 1, lists)
    return (ranked.select(F.xxhash64("phrase").alias("key"), F.size(few).alias("lists"), F.posexplode(few).alias("list", "_t"))
            .select("_t.term", "key", "_t.place", "list", "lists"))


def starts(index: DataFrame, probes: DataFrame) -> DataFrame:
    """Where all of a phrase's rarest terms stand as in the phrase: doc_id, key, start."""
    moved = index.join(probes, "term").select("doc_id", "key", "list", "lists", (F.col("position") - F.col("place")).alias("start"))
    # One bit a list, so that repeated rows of a document count once.
    named = moved.where("start >= 0").groupBy("doc_id", "key", "start").agg(
        F.expr("bit_or(shiftleft(1, list))").alias("_lists"), F.first("lists").alias("lists"))
    return named.where("_lists = shiftleft(1, lists) - 1").select("doc_id", "key", "start")


def _covered(hits: Column) -> Column:
    """Words inside any of ``hits`` (start, size), sorted by start."""
    first = F.struct(F.lit(0).alias("n"), F.lit(0).alias("end"))

    def add(state: Column, hit: Column) -> Column:
        end = hit["start"] + hit["size"]
        new = F.greatest(F.lit(0), end - F.greatest(hit["start"], state["end"]))
        return F.struct((state["n"] + new).alias("n"), F.greatest(end, state["end"]).alias("end"))
    return F.aggregate(hits, first, add, lambda state: state["n"])


def _possible(docs: DataFrame, found: DataFrame, at: DataFrame) -> DataFrame:
    """``docs`` as ``_doc, words`` with the phrases that may start in them: _hits (start, size, phrase, terms, items)."""
    hits = (at.join(found.withColumn("key", F.xxhash64("phrase")), "key")
            .groupBy("doc_id").agg(F.sort_array(F.collect_set(F.struct(
                "start", F.size("terms").alias("size"), "phrase", "terms", "items"))).alias("_hits")))
    hits = hits.withColumnRenamed("doc_id", "_of")
    # Texts are cut into words after the join, since they take less room in the shuffle.
    return (docs.select(F.col("doc_id").alias("_doc"), "text").join(hits, F.col("_doc").eqNullSafe(F.col("_of")), "left")
            .select("_doc", words(F.col("text")).alias("words"), "_hits"))


def contaminated(docs: DataFrame, items: DataFrame, window: int = WINDOW) -> DataFrame:
    """Words of each row of ``docs`` (doc_id, text) that stand in a run of ``window`` words of ``items`` (item_id, text).

    Columns: doc_id, n_words, n_hit, n_items (items with a run in the document),
    items_sha256 (of their ids, sorted as text and joined by commas),
    contaminated.  Null and empty texts have no words.  Rows that repeat an id,
    or have none, are each judged by their own text; other columns are ignored.
    """
    found = staged(phrases(items, window), "benchmark-phrases")
    terms = staged(found.select(F.explode("terms").alias("term")).distinct(), "benchmark-terms")
    index = staged(postings(docs, terms), "benchmark-index")
    at = staged(starts(index, staged(rarest(found, index), "benchmark-rarest")), "benchmark-starts")
    real = F.filter(F.coalesce("_hits", F.array()), lambda h: F.array_join(
        F.slice("words", h["start"] + 1, h["size"]), " ") == h["phrase"])
    judged = _possible(docs, found, at).select(
        "_doc", F.size("words").cast("long").alias("n_words"), real.alias("_real"))
    ids = F.array_sort(F.array_distinct(F.flatten(F.transform("_real", lambda h: h["items"]))))
    return (judged.select("_doc", "n_words", _covered(F.col("_real")).cast("long").alias("n_hit"), ids.alias("_ids"))
            .select(F.col("_doc").alias("doc_id"), "n_words", "n_hit", F.size("_ids").cast("long").alias("n_items"),
                    F.sha2(F.array_join("_ids", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated")))


def nearby(docs: DataFrame, items: DataFrame, reach: int, window: int = WINDOW) -> DataFrame:
    """Documents that hold all words of a run of ``items`` within ``reach`` words, in any order.

    A row for each document and run: doc_id, phrase, items.  The lists of a run's
    two rarest terms are cut into cells of ``reach`` words; a document stays
    possible where both stand in the same cell or in neighbouring ones.
    """
    found = staged(phrases(items, window), "benchmark-phrases")
    terms = staged(found.select(F.explode("terms").alias("term")).distinct(), "benchmark-terms")
    index = staged(postings(docs, terms), "benchmark-index")
    placed = staged(index.join(rarest(found, index), "term")
                    .select("doc_id", "key", "list", "lists", "position", F.expr(f"position div {reach}").alias("cell")),
                    "benchmark-places")
    second = placed.where("list = 1").select(
        F.col("doc_id").alias("_of"), F.col("key").alias("_key"), F.explode(F.expr("sequence(cell - 1, cell + 1)")).alias("_cell"))
    first = placed.where("list = 0")
    both = first.where("lists > 1").join(
        second, F.col("doc_id").eqNullSafe(F.col("_of")) & F.expr("key = _key and cell = _cell"), "left_semi")
    at = both.unionByName(first.where("lists = 1")).select("doc_id", "key", F.col("position").alias("start"))

    def close(h: Column) -> Column:
        begins = F.sequence(F.greatest(F.lit(1), h["start"] + 2 - reach), h["start"] + 1)
        return F.exists(begins, lambda b: F.size(F.array_except(h["terms"], F.slice("words", b, reach))) == 0)
    return (_possible(docs, found, at).where("_hits is not null")
            .select(F.col("_doc").alias("doc_id"), F.explode(F.filter("_hits", close)).alias("_h"))
            .select("doc_id", "_h.phrase", "_h.items").distinct())


def run_contamination(spark: SparkSession, tables: str) -> DataFrame:
    """Find benchmark items in all documents."""
    return contaminated(read_table(spark, tables, "documents"), read_table(spark, tables, "benchmark"))
