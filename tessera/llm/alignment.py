"""Align the tokens that two tokenizers make of the same texts.

A tokenizer's tokens and the bytes they cover form a sparse matrix.  The product
of one tokenizer's matrix with the other's turned over links tokens that share
bytes.  Offsets where tokens of both end cut a text into groups; the product of
the two token-and-group matrices links tokens that share a group.

Neither tokenizer merges across the white space before a word, so a text's links
are those of its words, one after the other.  A worker remembers them by word.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.common import staged
from tessera.llm.tokens import ByteEncoder, remembered
from tessera.sources.tables import read_table

_OTHER = "".join(map(chr, [9, 11, 12, 13, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F,
                           0x205F, 0x3000]))
#: White space as tokenizers see it.
_SPACE = " \n" + _OTHER
#: A word with the white space before it.  Tokens may go across other white space than spaces and line feeds.
_CHUNK = re.compile(f"[ \n][{_SPACE}]*[^{_SPACE}]*(?:[{_OTHER}][{_SPACE}]*[^{_SPACE}]*)*")
#: Words whose links a worker remembers.
_REMEMBERED = 250_000
#: Documents that a task aligns at a time.
_HANDED = 500


class SparseRows(NamedTuple):
    """A matrix of ones and zeros: row i has ones in ``columns[starts[i]:starts[i + 1]]``."""
    starts: np.ndarray
    columns: np.ndarray
    width: int

    def times(self, other: SparseRows) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Row, column and value of the product's entries, sorted.

        Each row of the product is the sum of those rows of ``other`` that the
        same row here names, so only entries that count are ever formed.
        """
        row = np.repeat(np.arange(len(self.starts) - 1), np.diff(self.starts))
        sizes = np.diff(other.starts)[self.columns]
        begin = np.repeat(other.starts[self.columns] - (np.cumsum(sizes) - sizes), sizes)
        column = other.columns[begin + np.arange(len(begin))]
        cell, value = np.unique(np.repeat(row, sizes) * other.width + column, return_counts=True)
        return cell // other.width, cell % other.width, value


class Links(NamedTuple):
    """Links between the tokens of one text (or of several, end to end)."""
    groups_a: np.ndarray  # the group of each token of the first tokenizer
    groups_b: np.ndarray
    ending: tuple[np.ndarray, np.ndarray]  # tokens that end at the same byte
    overlapping: tuple[np.ndarray, np.ndarray, np.ndarray]  # tokens that share bytes, and how many
    grouped: tuple[np.ndarray, np.ndarray]  # tokens that share a group


def link(sizes_a: np.ndarray, sizes_b: np.ndarray) -> Links:
    """Links between two ways to cut the same bytes, given the tokens' sizes in bytes."""
    ends_a, ends_b = np.cumsum(sizes_a), np.cumsum(sizes_b)
    size = int(ends_a[-1]) if len(ends_a) else 0
    bytes_of_a = SparseRows(np.r_[0, ends_a], np.arange(size), size)
    b_of_byte = SparseRows(np.arange(size + 1), np.repeat(np.arange(len(sizes_b)), sizes_b), max(1, len(sizes_b)))
    a, b, shared = bytes_of_a.times(b_of_byte)
    together = ends_a[a] == ends_b[b]
    cuts = ends_a[a[together]]
    groups_a, groups_b = np.searchsorted(cuts, ends_a), np.searchsorted(cuts, ends_b)
    group_of_a = SparseRows(np.arange(len(ends_a) + 1), groups_a, len(cuts))
    b_of_group = SparseRows(np.searchsorted(groups_b, np.arange(len(cuts) + 1)), np.arange(len(ends_b)), max(1, len(ends_b)))
    in_group = group_of_a.times(b_of_group)
    return Links(groups_a, groups_b, (a[together], b[together]), (a, b, shared), in_group[:2])


class Aligner:
    """Links between the tokens of a byte-level tokenizer (A) and a sentence-piece model (B)."""

    #: A text without tokens.
    NOTHING = (0, 0, 0, 0, 0, "", b"")

    def __init__(self, path_a: str, path_b: str):
        import sentencepiece
        self.a = ByteEncoder.of(path_a)
        self.b = sentencepiece.SentencePieceProcessor(model_file=path_b)
        pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        if any(re.search("[^▁]▁|\n", p) for p in pieces):
            raise ValueError(f"{path_b} has pieces that go across white space")
        self.bytes_b = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode()
                        for i, p in enumerate(pieces)]
        #: Ids of a pair make one number below this times the number of A's ids.
        self.width = len(pieces)
        self.number = np.dtype("<u4" if (max(self.a.bytes) + 1) * self.width <= 2**32 else "<u8")
        self.known: dict[str, tuple | None] = {}

    @classmethod
    def of(cls, path_a: str, path_b: str) -> Aligner:
        """The worker's aligner for two tokenizers."""
        return remembered(("aligner", path_a, path_b), lambda: cls(path_a, path_b))

    def _learn(self, chunks: list[str]) -> None:
        """Align words that are new, all in one go."""
        ids_a = [self.a.encode_plain(c) for c in chunks]
        # The model puts a space before a text: it stands for the one there, or is taken off again.
        ids_b = [ids[c[0] != " ":] or [self.b.piece_to_id("▁")] for c, ids in
                 zip(chunks, self.b.encode([c.removeprefix(" ") for c in chunks], num_threads=1))]
        for c, b in zip(chunks, ids_b):
            if b"".join(map(self.bytes_b.__getitem__, b)) != c.encode():
                self.known[c] = None
        good = [i for i, c in enumerate(chunks) if self.known.get(c, ()) is not None]
        a, b = [t for i in good for t in ids_a[i]], [t for i in good for t in ids_b[i]]
        if not a:
            return
        found = link(np.array([len(self.a.bytes[t]) for t in a]), np.array([len(self.bytes_b[t]) for t in b]))
        pairs = (np.array(a)[found.ending[0]] * self.width + np.array(b)[found.ending[1]]).astype(self.number)
        starts = np.cumsum([0] + [len(ids_a[i]) for i in good])
        overlaps = np.diff(np.searchsorted(found.overlapping[0], starts)).tolist()
        grouped = np.diff(np.searchsorted(found.grouped[0], starts)).tolist()
        groups = np.r_[found.groups_a, len(pairs)][starts].tolist()  # the first group of each word
        text_a, text_b = [""] * len(pairs), [""] * len(pairs)
        for texts, tokens, own in ((text_a, a, found.groups_a.tolist()), (text_b, b, found.groups_b.tolist())):
            for token, group in zip(tokens, own):
                texts[group] += f",{token}" if texts[group] else str(token)
        for at, i in enumerate(good):
            own = slice(groups[at], groups[at + 1])
            text = ";".join(map("|".join, zip(text_a[own], text_b[own])))
            self.known[chunks[i]] = (len(ids_a[i]), len(ids_b[i]), own.stop - own.start, overlaps[at], grouped[at],
                                     text, pairs[own].tobytes())

    def align(self, texts: list[str | None]) -> list[tuple]:
        """For each text: tokens of A and of B, groups, overlapping and grouped links, groups as text, pairs that end together.

        A text has no tokens if it is null or empty or if a tokenizer changes its bytes.
        """
        split = [_CHUNK.findall(" " + text) if text else [] for text in texts]
        if len(self.known) > _REMEMBERED:
            self.known.clear()
        self._learn([c for c in {c for chunks in split for c in chunks} if c not in self.known])
        out = []
        for chunks in split:
            held = [self.known[c] for c in chunks]
            if not held or None in held:
                out.append(self.NOTHING)
                continue
            *counts, groups, pairs = zip(*held)
            out.append((*map(sum, counts), ";".join(groups), b"".join(pairs)))
        return out


def _slices(batches: Iterator[pa.RecordBatch], rows: int) -> Iterator[pa.RecordBatch]:
    """The same rows, at most ``rows`` at a time, so that what a task makes of them stays small."""
    return (batch.slice(first, rows) for batch in batches for first in range(0, batch.num_rows, rows))


def aligned_tokens(docs: DataFrame, path_a: str, path_b: str) -> DataFrame:
    """Each row of ``docs`` (doc_id, text) aligned: doc_id, n_a, n_b, n_groups, n_overlaps, n_grouped, groups_sha256, pairs.

    ``pairs`` holds a number for each link between tokens that end together:
    A's id times the size of B's vocabulary plus B's id.
    """
    def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner.of(path_a, path_b)
        for part in _slices(batches, _HANDED):
            *counts, groups, pairs = zip(*aligner.align(part["text"].to_pylist()))
            digests = [hashlib.sha256(g.encode()).hexdigest() if g else "" for g in groups]
            yield pa.RecordBatch.from_arrays(
                [part["doc_id"], *[pa.array(c, pa.int64()) for c in counts], pa.array(digests),
                 pa.array(pairs, pa.binary())], names)

    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = (f"doc_id {kind}, n_a long, n_b long, n_groups long, n_overlaps long, n_grouped long, "
              "groups_sha256 string, pairs binary")
    names = [c.split()[0] for c in schema.split(", ")]
    return docs.select("doc_id", "text").mapInArrow(aligned, schema)


def pair_counts(aligned: DataFrame, number: np.dtype) -> DataFrame:
    """How often each pair of ids is linked in all texts: pair, n."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches, 4 * _HANDED):
            found = pd.Series(np.frombuffer(b"".join(batch["pairs"].to_pylist()), number)).value_counts(sort=False)
            yield pa.RecordBatch.from_arrays([pa.array(found.index.to_numpy().astype("i8")),
                                              pa.array(found.to_numpy().astype("i8"))], ["pair", "n"])

    return (aligned.select("pairs").mapInArrow(counted, "pair long, n long")
            .groupBy("pair").agg(F.sum("n").alias("n")))


def align_documents(docs: DataFrame, path_a: str, path_b: str) -> DataFrame:
    """Token counts and links of every row of ``docs``, links weighed by how common they are in all of them.

    Columns: doc_id, n_a, n_b, n_groups, n_links (tokens that end together),
    n_best (links to the id of A that B's id is linked with most; ties count),
    count_sum (how common each link's pair of ids is, summed), groups_sha256, and
    the numbers of overlapping and of grouped links.  Texts that are null, empty
    or changed by a tokenizer have zeros and no digest.  Repeated rows count each.
    """
    aligner = Aligner.of(path_a, path_b)
    width, number = aligner.width, aligner.number
    aligned = staged(aligned_tokens(docs, path_a, path_b), "aligned-tokens")
    # Of two tokens that end together, one is the other's end.  So there are no more
    # pairs than bytes in the two vocabularies, whatever the number of documents.
    counts = pair_counts(aligned, number).toPandas().sort_values("pair")
    pairs, n = counts["pair"].to_numpy("i8"), counts["n"].to_numpy("i8")
    best = (counts["n"] == counts["n"].groupby(counts["pair"] % width).transform("max")).to_numpy(bool)

    def weighed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches, _HANDED):
            held = batch["pairs"].to_pylist()
            ends = np.cumsum([0] + [len(h) // number.itemsize for h in held])
            at = np.searchsorted(pairs, np.frombuffer(b"".join(held), number).astype("i8"))
            sums = [np.diff(np.r_[0, np.cumsum(of[at], dtype="i8")][ends]) for of in (best, n)]
            columns = [batch[c] if c in batch.schema.names else None for c in names]
            columns[4:7] = map(pa.array, [np.diff(ends), *sums])
            yield pa.RecordBatch.from_arrays(columns, names)

    kind = aligned.schema["doc_id"].dataType.simpleString()
    schema = (f"doc_id {kind}, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, "
              "groups_sha256 string, n_overlaps long, n_grouped long")
    names = [c.split()[0] for c in schema.split(", ")]
    return aligned.mapInArrow(weighed, schema)


def run_alignment(spark: SparkSession, tables: str) -> DataFrame:
    """Align a byte-level and a sentence-piece tokenizer on all documents."""
    folder = os.environ["TOKENIZER_DIR"]
    return align_documents(read_table(spark, tables, "documents"), os.path.join(folder, "byte_bpe_50k.json"),
                           os.path.join(folder, "piece_bpe_32k.model"))
