"""Scan texts for secrets and drop false findings with a random forest.

Long runs of key-like characters are the candidates.  A forest trained on
labelled findings keeps the real ones by length, character transitions,
dictionary coverage, the document's path and the words next to the candidate.
The dictionary and how often one letter follows another are counted in the
texts themselves, so they suit their languages.  Everything runs as built-in functions and JVM-side model code.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass

from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.common import bound, staged
from tessera.llm.personal_data import running_totals

#: A candidate: 16 or more characters that keys are written with.
CANDIDATE = r"[A-Za-z0-9+/_=-]{16,}+"
#: Characters kept on either side of a candidate for its neighbouring words.
NEARBY = 40
#: Most labelled findings that the forest is fitted on.
SAMPLE = 50_000
#: Most words in the dictionary, the most frequent ones, and the letters of each.
WORDS, WORD_LETTERS = 400, (4, 30)
#: Share of all letter pairs that unseen pairs count as, in natural logarithms about -14.
UNSEEN = 1e-6

_LETTERS = "abcdefghijklmnopqrstuvwxyz"

FEATURES = ["length", "changes", "transitions", "digits", "capitals", "distinct", "coverage", "test_path", "key_before",
            "id_before", "assigned", "quoted"]


@dataclass(frozen=True)
class Language:
    """What words look like: frequent ``words``, and the log share of each letter ``pairs`` holds."""
    words: tuple[str, ...]
    pairs: dict[str, float]


def learn_language(docs: DataFrame, words: int = WORDS) -> Language:
    """Count the words and letter pairs of all texts; a corpus without words gives an empty language.

    Only the dictionary and the at most 676 pairs of letters leave the executors.
    """
    shortest, longest = WORD_LETTERS
    word = F.explode(F.split(F.lower("text"), "[^a-z]+")).alias("word")
    counts = staged(docs.select(word).where(F.length("word").between(2, longest)).groupBy("word")
                    .agg(F.count(F.lit(1)).alias("n")), "secret-words")
    frequent = counts.where(F.length("word") >= shortest).orderBy(F.desc("n"), "word").limit(words).collect()
    pair = F.transform(F.sequence(F.lit(1), F.length("word") - 1), lambda i: F.substr(F.col("word"), i, F.lit(2)))
    pairs = counts.select(F.explode(pair).alias("pair"), "n").groupBy("pair").agg(F.sum("n").alias("n")).collect()
    total = sum(r["n"] for r in pairs)
    return Language(tuple(r["word"] for r in frequent), {r["pair"]: math.log(r["n"] / total + UNSEEN) for r in pairs})


def _transitions(value: Column, language: Language) -> Column:
    """Mean log share of the letter pairs in ``value``; pairs with other characters count as unseen."""
    symbols = " " + _LETTERS
    shares = F.split(F.lit(",".join(str(language.pairs.get(a + b, math.log(UNSEEN))) for a in symbols for b in symbols)),
                     ",").cast("array<double>")
    codes = F.transform(F.split(F.lower(value), ""), lambda c: F.position(c, F.lit(_LETTERS)))
    steps = F.length(value) - 1
    each = bound(codes, lambda c: F.zip_with(F.slice(c, F.lit(1), steps), F.slice(c, F.lit(2), steps),
                                             lambda a, b: F.element_at(shares, a * len(symbols) + b + 1)))
    return F.aggregate(each, F.lit(0.0), lambda total, share: total + share) / steps


def secret_candidates(docs: DataFrame, language: Language, path: str = "source") -> DataFrame:
    """One row per candidate in ``docs`` (doc_id, text and the ``path`` column).

    Returns ``doc_id, start, value`` and the features.  ``start`` counts
    characters from 0.  Null and empty texts have no candidates; a null path
    counts as plain.  Repeated rows give repeated candidates.
    """
    text = F.coalesce(F.col("text"), F.lit(""))

    def located(values: Column) -> Column:
        # The text between finds has one piece more than there are finds.
        def joined(gaps: Column) -> Column:
            steps = F.zip_with(values, F.slice(gaps, 1, F.size(values)),
                               lambda v, gap: (F.length(v) + F.length(gap)).cast("long"))
            return F.arrays_zip(values.alias("value"), running_totals(steps).alias("end"),
                                F.slice(gaps, 1, F.size(values)).alias("before"),
                                F.slice(gaps, 2, F.size(values)).alias("after"))
        return bound(F.split(text, CANDIDATE, -1), joined)

    zipped = bound(F.regexp_extract_all(text, F.lit(CANDIDATE), F.lit(0)), located)
    # Most texts hold none: only the rest are cut at their candidates.
    found = (docs.where(text.rlike(CANDIDATE))
             .select("doc_id", F.col(path).cast("string").alias("_path"), F.explode(zipped).alias("_c"))
             .select("doc_id", "_path", F.col("_c.value").alias("value"),
                     (F.col("_c.end") - F.length("_c.value")).alias("start"), F.right("_c.before", F.lit(NEARBY)).alias("_before"),
                     F.left("_c.after", F.lit(NEARBY)).alias("_after")))
    value = F.col("value")
    classed = F.translate(value, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "A" * 26)
    classed = F.translate(classed, "bcdefghijklmnopqrstuvwxyz", "a" * 25)
    classed = F.translate(classed, "123456789", "0" * 9)
    runs = F.length(F.regexp_replace(classed, r"(.)\1+", "$1")) - 1
    length = F.length(value)
    # The longest word that fits is taken; an empty dictionary covers nothing.
    words = "|".join(sorted(map(re.escape, language.words), key=lambda w: (-len(w), w))) or "(?!)"
    share = lambda pattern: F.length(F.regexp_replace(value, pattern, "")) / length
    features = {
        "length": length.cast("double"),
        "changes": runs / length,
        "transitions": _transitions(value, language),
        "digits": share("[^0-9]"),
        "capitals": share("[^A-Z]"),
        "distinct": F.size(F.array_distinct(F.split(value, ""))) / length,
        "coverage": 1 - F.length(F.regexp_replace(F.lower(value), words, "")) / length,
        "test_path": F.coalesce(F.col("_path").rlike("(?i)test|example|sample|doc|mock"), F.lit(False)).cast("double"),
        "key_before": F.col("_before").rlike("(?i)key|token|secret|passw|pwd|auth|bearer|credential").cast("double"),
        "id_before": F.col("_before").rlike("(?i)sha|hash|commit|uuid|digest|card|order|id\\W*$").cast("double"),
        "assigned": F.col("_before").rlike("[=:]\\s*[\"']?$").cast("double"),
        "quoted": (F.col("_before").rlike("[\"']$") & F.col("_after").rlike("^[\"']")).cast("double"),
    }
    return found.select("doc_id", "start", "value", *[c.alias(n) for n, c in features.items()])


def fit(findings: DataFrame, sample: int = SAMPLE) -> RandomForestClassificationModel | None:
    """A forest for ``findings``: candidates with a ``label`` of 0 (false) or 1 (secret).

    At most ``sample`` of them are used, picked by hash.  None if they do not
    hold both labels, since nothing can be told apart then.
    """
    picked = staged(findings.where("label in (0, 1)").select(F.col("label").cast("double").alias("label"), *FEATURES)
                    .orderBy(F.xxhash64("doc_id", "start")).limit(sample), "secret-findings")
    if picked.select("label").distinct().count() < 2:
        return None
    rows = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(picked)
    return RandomForestClassifier(numTrees=30, maxDepth=6, minInstancesPerNode=2, seed=11).fit(rows)


def confirmed_secrets(candidates: DataFrame, forest: RandomForestClassificationModel | None,
                      least: float = 0.5) -> DataFrame:
    """Candidates that the forest takes for secrets: ``doc_id, start, length, probability``.

    Without a forest every candidate stays, with a null probability.
    """
    if forest is None:
        return candidates.select("doc_id", "start", F.length("value").alias("length"),
                                 F.lit(None).cast("double").alias("probability"))
    rows = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(candidates)
    scored = forest.transform(rows).withColumn("probability", F.element_at(vector_to_array("probability"), 2))
    return (scored.where(F.col("probability") >= least)
            .select("doc_id", "start", F.length("value").alias("length"), "probability"))
