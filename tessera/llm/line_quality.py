"""Decide from their lines which documents to keep.

A linear-chain conditional random field marks each line of a text as content or
boilerplate: line features speak for one of the two, and neighbouring lines
tend to agree.  Viterbi decoding finds the likeliest marks of the whole
document, and the share of its characters in content lines decides.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.words import encoded, shingle_hashes, word_hashes
from tessera.sources.tables import read_table

#: Most labelled documents that the field is fitted on, picked by hash of the id.
SAMPLE = 4_000
#: Least share of a document's characters in content lines.
CONTENT_SHARE = 0.5
#: Consecutive lines that training takes as one sequence.
CHAIN = 32

_SYMBOLS = b"#*$%&|<>"
_UPPER = bytes(range(65, 91))
_DIGITS = b"0123456789"
_ENDS = (b".", b"!", b"?", b":", b'"', b"\xe2\x80\x9d")


def _count(data: bytes, characters: bytes) -> int:
    return len(data) - len(data.translate(None, characters))


def line_features(lines: list[bytes]) -> np.ndarray:
    """One row of 0/1 features per line; ``lines`` hold at least one word each."""
    seen, rows = set(), []
    for line in lines:
        size, words = len(line), line.count(b" ") + 1
        symbols, upper, marks = _count(line, _SYMBOLS), _count(line, _UPPER), line.count(b"!")
        rows.append((1, symbols * 20 > size, symbols * 8 > size, upper * 5 > size, upper * 2 > size,
                     _count(line, _DIGITS) * 5 > size, marks * 20 > size, line.count(b"|") > 1, words < 4, words > 20,
                     size > 12 * words, not line.rstrip().endswith(_ENDS), line in seen))
        seen.add(line)
    return np.array(rows, float).reshape(len(rows), 13)


@dataclass(frozen=True)
class LineField:
    """Weights of the field: per feature and mark (0 boilerplate, 1 content), and per pair of marks."""
    features: np.ndarray
    moves: np.ndarray

    def decode(self, rows: np.ndarray) -> np.ndarray:
        """The likeliest marks of a document's lines (Viterbi); content wins ties."""
        points = (rows @ self.features).tolist()
        (a, b), (c, d) = self.moves.tolist()
        bad, good, back = 0.0, 0.0, []
        for x, y in points:
            from_bad, from_good = (bad + a > good + c), (bad + b > good + d)
            back.append((0 if from_bad else 1, 0 if from_good else 1))
            bad, good = (bad + a if from_bad else good + c) + x, (bad + b if from_good else good + d) + y
        marks, at = np.zeros(len(points), bool), int(good >= bad)
        for i in range(len(points) - 1, -1, -1):
            marks[i] = at
            at = back[i][at]
        return marks

    def content_share(self, text: str | None) -> float:
        """Share of characters in content lines; 0 for a text without words."""
        lines = [line for line in encoded(text).split(b"\n") if line.strip()]
        if not lines:
            return 0.0
        sizes = np.array([len(line) for line in lines], float)
        return float(sizes[self.decode(line_features(lines))].sum() / sizes.sum())


def fit(texts: list[str | None], good: np.ndarray, rounds: int = 200, decay: float = 1e-3) -> LineField:
    """Fit by gradient ascent of the likelihood; each line is taught the label of its document.

    Most lines of any plain kind stand in good documents, so plain lines within
    bad ones are outvoted.  Without labelled texts all lines count as content.
    """
    chains, marks = [], []
    for text, label in zip(texts, good):
        rows = line_features([line for line in encoded(text).split(b"\n") if line.strip()])
        chains += [rows[i:i + CHAIN] for i in range(0, len(rows), CHAIN)]
        marks += [int(label)] * (len(chains) - len(marks))
    if not chains:
        return LineField(np.zeros((13, 2)), np.zeros((2, 2)))
    length = np.array([len(c) for c in chains])
    rows = np.zeros((len(chains), length.max(), 13))
    for i, chain in enumerate(chains):
        rows[i, :len(chain)] = chain
    held = np.arange(length.max()) < length[:, None]
    label = np.eye(2)[marks]
    # Both labels weigh the same in total, however rare one is.
    share = label.sum(0) / len(label)
    weight = (label / np.maximum(share, 1e-9)).sum(1) / len(label) / 2
    w, moves = np.zeros((13, 2)), np.zeros((2, 2))
    state = [np.zeros_like(w), np.zeros_like(w), np.zeros_like(moves), np.zeros_like(moves)]
    for step in range(1, rounds + 1):
        points = rows @ w
        forward, backward = np.zeros_like(points), np.zeros_like(points)
        forward[:, 0] = points[:, 0]
        for t in range(1, points.shape[1]):
            forward[:, t] = points[:, t] + np.logaddexp(forward[:, t - 1, :1] + moves[0], forward[:, t - 1, 1:] + moves[1])
        for t in range(points.shape[1] - 2, -1, -1):
            ahead = points[:, t + 1] + backward[:, t + 1]
            reach = np.logaddexp(moves[:, 0] + ahead[:, :1], moves[:, 1] + ahead[:, 1:])
            backward[:, t] = np.where(held[:, t + 1, None], reach, 0)
        total = np.logaddexp(*forward[np.arange(len(rows)), length - 1].T)[:, None, None]
        here = np.exp(np.minimum(forward + backward - total, 0)) * held[..., None]
        slope_w = np.einsum("btf,btk,b->fk", rows, label[:, None] * held[..., None] - here, weight) - decay * w
        pairs = np.exp(np.minimum(forward[:, :-1, :, None] + moves + (points + backward)[:, 1:, None, :] - total[..., None], 0))
        same = label[:, :, None] * label[:, None, :] * (length - 1)[:, None, None]
        slope_m = np.einsum("bij,b->ij", same - (pairs * held[:, 1:, None, None]).sum(1), weight) - decay * moves
        for i, (value, slope) in enumerate(((w, slope_w), (moves, slope_m))):
            state[2 * i] = 0.9 * state[2 * i] + 0.1 * slope
            state[2 * i + 1] = 0.99 * state[2 * i + 1] + 0.01 * slope ** 2
            value += 0.1 * state[2 * i] / (1 - 0.9 ** step) / (np.sqrt(state[2 * i + 1] / (1 - 0.99 ** step)) + 1e-8)
    return LineField(w, moves)


def learn(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> LineField:
    """Fit on the texts of ``docs`` that ``labels`` (doc_id, quality) marks 0 or 1, ``sample`` of them at most."""
    picked = (labels.where("doc_id is not null and quality in (0, 1)").select("doc_id", "quality").distinct()
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample))
    # At most ``sample`` small rows, so the texts need no shuffle.
    rows = docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id").orderBy("doc_id", "text").toPandas()
    return fit(rows["text"].tolist(), rows["quality"].to_numpy(int))


def text_counts(text: str | None) -> tuple[int, int, int, int, int]:
    """Words, characters in words, symbols, repeated lines, and words in repeated runs of three."""
    data = encoded(text)
    hashes = word_hashes(text, fold_case=False)
    seen, again = set(), 0
    for line in data.split(b"\n"):
        if line.strip():
            again += line in seen
            seen.add(line)
    repeated = 0
    if len(hashes) > 3:
        _, kind, times = np.unique(shingle_hashes(hashes, 3), return_inverse=True, return_counts=True)
        twice = np.flatnonzero(times[kind] > 1)
        covered = np.zeros(len(hashes), bool)
        for i in range(3):
            covered[twice + i] = True
        repeated = int(covered.sum())
    return (len(hashes), len(text or "") - _count(data, b"\t\n\v\f\r "), _count(data, _SYMBOLS), again, repeated)


def line_quality(docs: DataFrame, field: LineField, share: float = CONTENT_SHARE) -> DataFrame:
    """Counts and the verdict for each row of ``docs`` (doc_id, text).

    ``base_failed`` marks texts under 50 words and those with over half of their
    words in repeated runs of three; they are never kept.  Null and empty texts
    have no words and fail.  Repeated rows are judged each for itself.
    """
    names = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "content_share"]

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame([(doc, *text_counts(text), field.content_share(text))
                                for doc, text in zip(batch["doc_id"], batch["text"])], columns=names)

    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = "doc_id string, " + ", ".join(f"{n} long" for n in names[1:-1]) + ", content_share double"
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    # As text, since pandas turns whole numbers next to a null into floating-point ones.
    return (docs.select(F.col("doc_id").cast("string"), "text").mapInPandas(counted, schema)
            .withColumn("doc_id", F.col("doc_id").cast(kind)).withColumn("base_failed", failed)
            .withColumn("kept", ~F.col("base_failed") & (F.col("content_share") >= share)))


def run_line_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Judge all documents by their lines, with a field learnt from the labelled ones."""
    docs = read_table(spark, tables, "documents")
    return line_quality(docs, learn(docs, read_table(spark, tables, "labels")))
