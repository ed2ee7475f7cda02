"""Text jobs over the document collection: whitespace token frequencies and
a lexicon-and-shape part-of-speech annotator with proper-noun counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.text import whitespace_tokens
from tessera.sources.tables import read_table


def word_count(docs: DataFrame, col: str = "text") -> DataFrame:
    """Occurrences of every whitespace-separated token, case and punctuation
    kept, empty tokens included; counted map-side before the shuffle."""
    tokens = docs.where(F.col(col).isNotNull()).select(F.explode(whitespace_tokens(col)).alias("word"))
    return tokens.groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def run_word_count_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return word_count(read_table(spark, tables_dir, "documents"))


WORD_COUNT_DOCUMENTS_SQL = r"""
SELECT word, COUNT(*) AS count FROM (
    SELECT unnest(regexp_split_to_array(text, '[ \t\n\x0B\f\r]+')) AS word
    FROM documents WHERE text IS NOT NULL)
GROUP BY word
"""


#: (language, word, tag) rows that tag a few articles and conjunctions.
FUNCTION_WORDS = [
    ("en", "the", "DT"), ("en", "and", "CC"), ("en", "of", "IN"),
    ("de", "der", "DT"), ("de", "die", "DT"), ("de", "und", "CC"),
    ("fr", "le", "DT"), ("fr", "la", "DT"), ("fr", "et", "CC"),
    ("es", "el", "DT"), ("es", "la", "DT"), ("es", "y", "CC"),
]


def tag_by_lexicon(docs: DataFrame, lexicon: DataFrame) -> DataFrame:
    """``doc_id, text`` and ``tags``: the words of each text with their tags.

    ``lexicon`` has ``language, word, tag``; case plays no part, and of several
    tags for a word the smallest counts.  Unlisted words and languages get NULL.
    A word is a run of letters and combining marks.
    """
    words = (lexicon.where("language is not null and word is not null")
             .groupBy(F.lower("language").alias("_language"), F.lower("word").alias("word")).agg(F.min("tag").alias("tag"))
             .groupBy("_language").agg(F.map_from_entries(F.collect_list(F.struct("word", "tag"))).alias("_known")))
    found = F.regexp_extract_all("text", F.lit(r"[\p{L}\p{M}]+"), F.lit(0))
    tagged = F.transform(found, lambda w: F.struct(w.alias("word"), F.try_element_at("_known", F.lower(w)).alias("tag")))
    # One row per language in the word list.
    return docs.join(words, F.lower(docs["lang"]) == words["_language"], "left").select("doc_id", "text", tagged.alias("tags"))


def run_tag_posts_by_lexicon(spark: SparkSession, tables_dir: str) -> DataFrame:
    lexicon = spark.createDataFrame(FUNCTION_WORDS, "language string, word string, tag string")
    return tag_by_lexicon(read_table(spark, tables_dir, "documents"), lexicon)
