"""Find and mask personal data in texts, with built-in SQL functions only.

Regular expressions propose spans, checksums (Luhn, mod 97) and number ranges
confirm them, and words nearby adjust their scores.  Offsets count characters
(code points) from 0; ends are exclusive.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.common import bound
from tessera.sources.tables import read_table

#: Characters looked at on either side of a span for context words.
NEARBY = 40
#: Elements summed in one go when a long list of spans is placed.
BLOCK = 128


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0).cast("long"), lambda total, v: total + v)


def luhn(digits: Column) -> Column:
    """Whether a string of digits passes the Luhn check."""
    figures = F.transform(F.split(F.reverse(digits), ""), lambda d: d.cast("int"))
    weighed = F.transform(figures, lambda d, i: F.when(i % 2 == 0, d).when(d < 5, d * 2).otherwise(d * 2 - 9))
    return _sum(weighed) % 10 == 0


def mod_97(account: Column) -> Column:
    """Whether an international account number leaves 1 when divided by 97."""
    moved = F.concat(F.substr(account, F.lit(5)), F.left(account, F.lit(4)))
    # A to Z stand for 10 to 35.
    figures = F.transform(F.split(moved, ""), lambda c: F.conv(c, 36, 10).cast("long"))
    rest = F.aggregate(figures, F.lit(0).cast("long"),
                       lambda r, v: F.pmod(r * F.when(v > 9, 100).otherwise(10) + v, F.lit(97).cast("long")))
    return rest == 1


@dataclass(frozen=True)
class Kind:
    """One kind of personal data.

    ``prior`` is the score of a confirmed span with no context; a context word
    adds 0.3.  Spans scoring under 0.5 are left out.
    """
    name: str
    hint: str
    pattern: str
    valid: Callable[[Column], Column]
    prior: float
    context: str


_ADDRESS = "A-Za-z0-9._%+-"

#: In the order in which spans that start together are listed.  Look-behinds
#: and possessive repeats keep each search linear on long runs without a match;
#: \G lets a find begin right behind the one before it.
KINDS = (
    Kind("email", "@", rf"(?:\G|(?<![{_ADDRESS}]))[{_ADDRESS}]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
         lambda v: F.lit(True), 0.9, "mail|contact|write"),
    Kind("ip", ".", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
         lambda v: F.forall(F.split(v, r"\."), lambda p: F.length(F.ltrim(p, F.lit("0"))).between(0, 3)
                            & (F.coalesce(F.right(p, F.lit(3)).cast("int"), F.lit(0)) <= 255)),
         0.6, r"\bip\b|address|host|server"),
    Kind("card", "", r"[0-9](?:[\x20-]?[0-9])++",
         lambda v: F.length(_digits(v)).between(12, 19) & luhn(_digits(v)), 0.7, "card|visa|credit|pay"),
    Kind("phone", "+", r"\+[0-9][\x20().0-9-]+[0-9]",
         lambda v: F.length(_digits(v)).between(9, 15), 0.7, "phone|call|tel|mobile|fax"),
    Kind("iban", "", r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){2,7}(?:\x20?[A-Z0-9]{1,3})?(?![A-Za-z0-9])",
         lambda v: mod_97(F.regexp_replace(v, " ", "")), 0.8, "iban|account|bank|konto|compte|cuenta"),
    Kind("ssn", "-", r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
         lambda v: ~v.rlike("^(?:000|666|9)|-00-|-0000$"), 0.3, "ssn|social|security"),
)


def running_totals(values: Column) -> Column:
    """Sums of each element and all before it, in blocks so that long lists stay cheap."""
    def extended(start: Column, block: Column) -> Column:
        return F.aggregate(block, F.array(start), lambda done, v: F.concat(done, F.array(F.element_at(done, -1) + v)))

    def placed(blocks: Column) -> Column:
        starts = extended(F.lit(0).cast("long"), F.transform(blocks, _sum))
        return F.flatten(F.zip_with(blocks, F.slice(starts, 1, F.size(blocks)),
                                    lambda b, start: F.slice(extended(start, b), 2, F.size(b))))

    def cut(all_values: Column) -> Column:
        last = F.floor((F.size(all_values) - 1) / BLOCK).cast("int")
        return F.transform(F.sequence(F.lit(0), last), lambda i: F.slice(all_values, i * BLOCK + 1, F.lit(BLOCK)))

    return bound(values, lambda v: bound(cut(v), placed))


_SPAN = "array<struct<start:bigint,rank:int,end:bigint,kind:string,score:double>>"


def _spans(text: Column, rank: int, kind: Kind) -> Column:
    """The confirmed spans of one kind."""
    nothing = F.array().cast(_SPAN)

    def located(values: Column) -> Column:
        # The text between finds has one piece more than there are finds.
        def joined(gaps: Column) -> Column:
            steps = F.zip_with(values, F.slice(gaps, 1, F.size(values)),
                               lambda v, gap: (F.length(v) + F.length(gap)).cast("long"))
            rows = F.arrays_zip(values.alias("value"), running_totals(steps).alias("end"),
                                F.slice(gaps, 1, F.size(values)).alias("before"),
                                F.slice(gaps, 2, F.size(values)).alias("after"))
            good = F.filter(rows, lambda r: kind.valid(r["value"]))
            near = f"(?i){kind.context}"
            scored = F.transform(good, lambda r: F.struct(
                (r["end"] - F.length(r["value"])).alias("start"), F.lit(rank).alias("rank"), r["end"].alias("end"),
                F.lit(kind.name).alias("kind"),
                (F.lit(kind.prior) + F.when(F.right(r["before"], F.lit(NEARBY)).rlike(near)
                                            | F.left(r["after"], F.lit(NEARBY)).rlike(near), 0.3)
                 .otherwise(0.0)).alias("score")))
            return F.filter(scored, lambda s: s["score"] >= 0.5).cast(_SPAN)
        return bound(F.split(text, kind.pattern, -1), joined)

    found = F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0))
    placed = bound(found, lambda v: F.when(F.size(v) == 0, nothing).otherwise(located(v)))
    return F.when(F.contains(text, F.lit(kind.hint)), placed).otherwise(nothing) if kind.hint else placed


def find_personal_data(docs: DataFrame, kinds: tuple[Kind, ...] = KINDS, into: str = "personal_data") -> DataFrame:
    """``docs`` with ``personal_data``: its spans by start, then by kind.

    Each span has ``start, rank, end, kind, score``.  A null or empty text has
    none.  Equal rows get equal spans; an empty table stays empty.  A column
    named ``into`` is replaced.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    every = F.concat(*[_spans(text, i, kind) for i, kind in enumerate(kinds)])
    return docs.withColumn(into, F.array_sort(every))


def mask_personal_data(docs: DataFrame, kinds: tuple[Kind, ...] = KINDS) -> DataFrame:
    """``docs`` with every span in ``text`` replaced by its kind, as in ``<email>``.

    Where spans overlap, the one that starts first (the longer, if several do)
    names the mask and everything that they cover goes.  Null texts stay null.
    """
    found = find_personal_data(docs.withColumn("_source_text", F.col("text")), kinds, into="_spans")

    def masked(text: Column, spans: Column) -> Column:
        start = F.struct(F.lit("").alias("done"), F.lit(0).cast("long").alias("at"))

        def step(state: Column, span: Column) -> Column:
            between = F.substr(text, (state["at"] + 1).cast("int"), (span["start"] - state["at"]).cast("int"))
            fresh = F.concat(state["done"], between, F.lit("<"), span["kind"], F.lit(">"))
            return F.struct(F.when(span["start"] < state["at"], state["done"]).otherwise(fresh).alias("done"),
                            F.greatest(state["at"], span["end"]).alias("at"))
        return F.aggregate(spans, start, step, lambda s: F.concat(s["done"], F.substr(text, (s["at"] + 1).cast("int"))))

    changed = F.when(F.size("_spans") > 0, masked(F.col("_source_text"), F.col("_spans")))
    return found.withColumn("text", F.coalesce(changed, F.col("_source_text"))).select(*docs.columns)


def _of_kinds(spans: Column, names: list[str]) -> Column:
    return F.filter(spans, lambda s: s["kind"].isin(names))


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def run_personal_data(spark: SparkSession, tables: str) -> DataFrame:
    """Personal data in all documents: counts per kind, a digest and all spans."""
    found = find_personal_data(read_table(spark, tables, "documents").select("doc_id", "text"))
    spans = F.col("personal_data")
    main = [k.name for k in KINDS[:4]]
    counts = [F.size(_of_kinds(spans, [k])).cast("long").alias(f"n_{k}") for k in main]
    digest = F.sha2(_listed(_of_kinds(spans, main)), 256)
    return found.select("doc_id", *counts, digest.alias("base_sha256"), _listed(spans).alias("spans"))
