"""Pack tokenised documents into as few sequences of fixed length as possible.

Only the counts of each piece length matter for the plan, and there are at most
as many lengths as tokens in a sequence.  So the plan is made from that small
table: combinations that fill a sequence exactly come first, found by the sums
of one, two and three lengths; what is left goes where it fits best.  Pieces
then look up their places by length and number.
"""

from __future__ import annotations

import os
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.common import hashed_part, ranked, staged
from tessera.llm.tokens import ByteEncoder
from tessera.sources.tables import read_table

#: Tokens in a sequence.
SIZE = 1024
#: Id put after each document.
END = 2
#: Documents whose pieces a task hands back at a time.
_HANDED = 500


def cut(tokens: int, size: int) -> list[tuple[int, int]]:
    """(start, length) of the pieces of a document: whole sequences, but for a shorter first piece."""
    first = tokens % size if tokens > size else tokens
    return [(0, first)] * (first > 0) + [(start, size) for start in range(first, tokens, size)]


def tokenised_pieces(docs: DataFrame, tokenizer: str, size: int = SIZE, end: int = END,
                     with_ids: bool = False) -> DataFrame:
    """Pieces of each row of ``docs`` (doc_id, text): doc_id, piece, start, length, ids_crc32.

    A null text counts as empty and so is just the end token.  ``with_ids``
    adds the token ids.
    """
    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = ByteEncoder.of(tokenizer)
        for batch in batches:
            for first in range(0, batch.num_rows, _HANDED):
                part = batch.slice(first, _HANDED)
                tokens = [np.append(encoder.encode(text or ""), np.uint32(end)) for text in part["text"].to_pylist()]
                rows = [(doc, n, start, length, zlib.crc32(ids[start:start + length]))
                        for doc, ids in enumerate(tokens) for n, (start, length) in enumerate(cut(len(ids), size))]
                doc, n, start, length, crc = (np.array(column) for column in zip(*rows))
                columns = [part["doc_id"].take(pa.array(doc)), pa.array(n, pa.int32()), start, length, crc]
                if with_ids:
                    ends = np.concatenate([[0], np.cumsum(length)]).astype("i4")
                    columns.append(pa.ListArray.from_arrays(ends, np.concatenate(tokens).astype("i4")))
                yield pa.RecordBatch.from_arrays([pa.array(c) if isinstance(c, np.ndarray) else c for c in columns],
                                                 names)

    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, piece int, start long, length long, ids_crc32 long"
    schema += ", ids array<int>" * with_ids
    names = [c.split()[0] for c in schema.split(", ")]
    return docs.select("doc_id", "text").mapInArrow(pieces, schema)


def _filling(gap: int, there: np.ndarray, most: int = 3) -> tuple[int, ...] | None:
    """One to ``most`` (three at most) available lengths with the sum ``gap``, longest first."""
    if most and there[gap]:
        return (gap,)
    if most < 2:
        return None

    def pair(total: int, longest: int) -> tuple[int, int] | None:
        low = np.arange(max(1, total - longest), total // 2 + 1)
        fits = low[there[low] & there[total - low]]
        return (total - int(fits[0]), int(fits[0])) if len(fits) else None

    if two := pair(gap, gap):
        return two
    if most < 3:
        return None
    for first in np.flatnonzero(there[:gap - 1])[::-1]:
        if first * 3 < gap:
            break
        if two := pair(gap - int(first), int(first)):
            return (int(first), *two)
    return None


def packing_plan(counts: dict[int, int], size: int = SIZE) -> list[tuple[int, tuple[int, ...]]]:
    """How often to fill a sequence with which lengths, given how many pieces have each length.

    Filling gaps exactly takes small pieces that could close others later.  So
    the plan is made with three, two, one and no lengths allowed in a gap, and
    the shortest is kept: exact fills never cost a sequence over best fit alone.
    """
    return min((_plan(counts, size, most) for most in (3, 2, 1, 0)), key=lambda plan: sum(times for times, _ in plan))


def _plan(counts: dict[int, int], size: int, most: int) -> list[tuple[int, tuple[int, ...]]]:
    """A plan whose exact fills close a gap with ``most`` lengths at most; the rest goes where it fits best.

    Every entry uses up one of the lengths or one kind of gap, so the plan has a
    few entries for each length at most, however many pieces there are.
    """
    left = np.zeros(size + 1, np.int64)
    for length, count in counts.items():
        left[length] = count
    plan: list[tuple[int, tuple[int, ...]]] = []
    for longest in range(size, 0, -1):
        while left[longest]:
            left[longest] -= 1  # one is placed, the rest may fill its gap
            there = left > 0
            left[longest] += 1
            fill = _filling(size - longest, there, most) if longest < size else ()
            if fill is None:
                break
            need = Counter((longest, *fill))
            times = min(int(left[k]) // n for k, n in need.items())
            if not times:  # it takes one length more often than it is there
                break
            for k, n in need.items():
                left[k] -= times * n
            plan.append((times, (longest, *fill)))
    open_at: dict[int, list[tuple[int, tuple[int, ...]]]] = {}
    for length in range(size, 0, -1):
        count = int(left[length])
        while count:
            gap = min((g for g, bins in open_at.items() if g >= length and bins), default=None)
            if gap is None:
                each = min(size // length, count)
                times, held = count // each, (length,) * each
                count -= times * each
                open_at.setdefault(size - each * length, []).append((times, held))
                continue
            times, held = open_at[gap].pop()
            if times > count:
                open_at[gap].append((times - count, held))
                times = count
            count -= times
            open_at.setdefault(gap - length, []).append((times, (*held, length)))
    return plan + [entry for bins in open_at.values() for entry in bins]


def pack(pieces: DataFrame, size: int = SIZE) -> DataFrame:
    """``pieces`` (any rows with a ``length`` of 1 to ``size``) with ``sequence_id`` and ``offset``.

    Pieces of a sequence lie end to end from 0.  ``pieces`` should be a stored
    table, since it is read twice.
    """
    spark = pieces.sparkSession
    # One row per length: at most ``size`` rows reach the driver.
    counts = {r["length"]: r["n"] for r in pieces.groupBy("length").agg(F.count(F.lit(1)).alias("n")).collect()}
    slots, used, sequence = [], Counter(), 0
    for times, lengths in packing_plan(counts, size):
        offset = 0
        for length in lengths:
            slots.append((length, used[length], used[length] + times, sequence, offset))
            used[length] += times
            offset += length
        sequence += times
    places = spark.createDataFrame(slots, "length long, _first long, _behind long, _sequence long, offset long")
    keys = [c for c in ("doc_id", "piece") if c in pieces.columns] or ["length"]
    numbered = ranked(pieces.withColumn("_part", hashed_part(*keys)), "length", ["_part"], keys, "_place")
    # The slots are as few as the plan's entries, so every task can hold them.
    placed = numbered.join(F.broadcast(places), "length").where("_place >= _first and _place < _behind")
    return (placed.withColumn("sequence_id", F.col("_sequence") + F.col("_place") - F.col("_first"))
            .select(*pieces.columns, "sequence_id", "offset"))


def pack_documents(docs: DataFrame, tokenizer: str, size: int = SIZE, end: int = END,
                   with_ids: bool = False) -> DataFrame:
    """Tokenise and pack every row of ``docs``; see ``tokenised_pieces`` and ``pack``.

    Repeated rows are packed each for itself; an empty table gives no pieces.
    """
    return pack(staged(tokenised_pieces(docs, tokenizer, size, end, with_ids), "packing-pieces"), size)


def standard_tokenizer() -> str:
    """The byte-level tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def run_packing(spark: SparkSession, tables: str) -> DataFrame:
    """Pack all documents into sequences of 1,024 tokens."""
    return pack_documents(read_table(spark, tables, "documents"), standard_tokenizer())
