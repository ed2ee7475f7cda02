"""Score texts for toxicity with a character n-gram linear classifier.

Features are the n-grams present in a text, and once more those that are
frequent in it, scaled by their naive Bayes log-count ratios: how much likelier
toxic texts hold them than others.  A logistic regression over the scaled
features gives the score.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from tessera.sources.tables import read_table

#: Lengths of the n-grams, in bytes of the lower-cased text.
SIZES = (4, 5, 6, 8)
#: Hashed n-grams fall into 2 ** BITS features.
BITS = 20
#: An n-gram is frequent in a text if it comes twice or more, and in one of so many words.
FREQUENT = 200
#: N-grams count if so many texts hold them and their log ratio is this far from 0.
LEAST_TEXTS, LEAST_RATIO = 4, 2.0
#: Most labelled texts that the model is fitted on, chosen by hash of the id.
SAMPLE = 6_000


def _distinct(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct values in order and how often each comes."""
    values = np.sort(values)
    first = np.flatnonzero(np.append(True, values[1:] != values[:-1])[:len(values)])
    return values[first], np.diff(first, append=len(values))


def _feature(codes: np.ndarray) -> np.ndarray:
    """The features of n-grams with these hash codes; that of a frequent one is the next."""
    return ((codes ^ (codes >> np.uint32(15))) * np.uint32(0x9E3779B1) >> np.uint32(32 - BITS)) & ~np.uint32(1)


def _with_pairs(flags: np.ndarray) -> np.ndarray:
    """A flag per feature: whether its n-gram has one, as a present or as a frequent one."""
    return np.repeat(flags.reshape(-1, 2).any(axis=1), 2)


def ngrams(text: str | None, used: np.ndarray | None = None) -> np.ndarray:
    """The features of a text, each once; none for null and empty texts.

    N-grams start at every byte, so no part of a word goes unread; those that
    start at the space before a word tell its beginning from the same letters
    inside other words.  Long texts hold most common n-grams somewhere; a
    frequent one is a feature of its own, whatever the length.  With ``used``,
    a flag per feature, n-grams without the flag are left out.
    """
    if not text:
        return np.empty(0, np.uint32)
    data = b" " + text.lower().encode("utf-8", "surrogatepass")
    size = len(data)
    data = np.frombuffer(data + b" " * max(SIZES), np.uint8)
    words = np.count_nonzero((data[:-1] <= 32) & (data[1:] > 32))
    found, code = [], np.zeros(size, np.uint32)
    for n in range(1, max(SIZES) + 1):
        code = code * np.uint32(0x01000193) + data[n - 1:n - 1 + size]
        if n in SIZES:
            found.append(code if used is None else code[used[_feature(code)]])
    codes, times = _distinct(np.concatenate(found))
    frequent = codes[(times > 1) & (times * FREQUENT >= words)]
    return _distinct(np.concatenate([_feature(codes), _feature(frequent) + np.uint32(1)]))[0]


@dataclass(frozen=True)
class ToxicityModel:
    """Feature weights (ratio times coefficient) and the intercept."""
    weights: np.ndarray
    intercept: float

    def score(self, text: str | None) -> float:
        """Likelihood from 0 to 1 that the text is toxic."""
        return float(1 / (1 + np.exp(-(self.intercept + self.weights[ngrams(text, self.used)].sum()))))

    @cached_property
    def used(self) -> np.ndarray:
        """Which features belong to n-grams that have a weight."""
        return _with_pairs(self.weights != 0)


def fit(texts: list[str | None], toxic: np.ndarray, rounds: int = 150, decay: float = 3e-3) -> ToxicityModel:
    """Fit on texts and 0/1 labels, which weigh the same in all however rare one is.

    Without both labels, every text gets the share of 1s (smoothed).
    """
    toxic = np.asarray(toxic, float)
    share = (toxic.sum() + 0.5) / (len(toxic) + 1.0)
    base = float(np.log(share / (1 - share)))
    if toxic.sum() in (0, len(toxic)):
        return ToxicityModel(np.zeros(1 << BITS), base)
    counts = np.ones((2, 1 << BITS))
    for text, label in zip(texts, toxic):
        counts[0 if label else 1, ngrams(text)] += 1
    ratio = np.log(counts[0] / counts[0].sum()) - np.log(counts[1] / counts[1].sum())
    # N-grams of a single text say nothing about others; weak ones add up to noise in long texts.
    ratio[(counts[0] + counts[1] < LEAST_TEXTS + 2) | (np.abs(ratio) < LEAST_RATIO)] = 0
    # Read again, as all n-grams of all texts would take much memory.
    used = _with_pairs(ratio != 0)
    rows = [found[ratio[found] != 0] for found in (ngrams(t, used) for t in texts)]
    features, owner = np.concatenate(rows), np.repeat(np.arange(len(rows)), [len(r) for r in rows])
    scale = ratio[features]
    kept = np.flatnonzero(ratio)
    features = np.searchsorted(kept, features)
    # Equal weights are naive Bayes itself; the regression starts halfway there.
    w, b = np.full(len(kept), 0.5), base
    weight = np.where(toxic == 1, (1 - share) / share, 1.0) / len(rows)
    m, v, mb, vb = np.zeros_like(w), np.zeros_like(w), 0.0, 0.0
    for step in range(1, rounds + 1):
        margin = b + np.bincount(owner, weights=w[features] * scale, minlength=len(rows))
        error = (1 / (1 + np.exp(-np.clip(margin, -50, 50))) - toxic) * weight
        slope = np.bincount(features, weights=error[owner] * scale, minlength=len(kept)) + decay * w
        m, v = 0.9 * m + 0.1 * slope, 0.99 * v + 0.01 * slope ** 2
        mb, vb = 0.9 * mb + 0.1 * error.sum(), 0.99 * vb + 0.01 * error.sum() ** 2
        rate = 0.01
        w -= rate * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.99 ** step)) + 1e-8)
        b -= rate * (mb / (1 - 0.9 ** step)) / (np.sqrt(vb / (1 - 0.99 ** step)) + 1e-8)
    ratio[kept] *= w
    return ToxicityModel(ratio, float(b))


def learn(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> ToxicityModel:
    """Fit on the texts of ``docs`` that ``labels`` (doc_id, toxic) marks 0 or 1.

    At most ``sample`` labelled ids, picked by hash, are used; rows with a null
    id or label are not.
    """
    picked = (labels.where("doc_id is not null and toxic in (0, 1)").select("doc_id", "toxic").distinct()
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample))
    # At most ``sample`` small rows, so the texts need no shuffle.
    rows = docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id").orderBy("doc_id", "text").toPandas()
    return fit(rows["text"].tolist(), rows["toxic"].to_numpy(float))


def toxicity_score(model: ToxicityModel, text: Column) -> Column:
    """The model's score of a text column; null and empty texts get a score too."""
    @F.pandas_udf(DoubleType())
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([model.score(t) for t in texts], dtype=float)
    return score(text)


def held_out() -> Column:
    """Whether a document is kept from learning: a fifth of all ids, by checksum."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def drop_toxic(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``docs`` without the rows that score 0.5 or more; all columns stay."""
    return docs.where(toxicity_score(model, F.col("text")) < 0.5)


def run_toxicity(spark: SparkSession, tables: str) -> DataFrame:
    """Score all documents with a model learnt from the labelled ones that are not held out."""
    docs = read_table(spark, tables, "documents")
    model = learn(docs, read_table(spark, tables, "labels").where(~held_out()))
    return (docs.select("doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"),
                        toxicity_score(model, F.col("text")).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))
