"""Running counts, dense keys, upserts and top-k on small hand-made rows,
checked against brute-force Python."""

import random

from pyspark.sql import functions as F
from pyspark.sql import Row
from tessera.operators.relational import top_with_ties
from tessera.operators.upserts import insert_ignore, upsert_columns, upsert_rows
from tessera.operators.windows import count_markers_from_here


def _brute_range(rows):
    out = {}
    for i, (k, ts, m) in enumerate(rows):
        out[i] = sum(1 for (k2, ts2, m2) in rows if k2 == k and ts2 >= ts and m2)
    return out


def test_running_count_range_frame_across_buckets(spark):
    rnd = random.Random(7)
    rows = []
    for i in range(400):
        key = rnd.choice(["a", "b", "", None])      # '' and NULL are keys too
        rows.append((key, rnd.randint(0, 60), rnd.random() < 0.2))
    rows += [("a", 30, True), ("a", 30, False), ("a", 30, True)]  # shared instant
    df = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "id int, k string, ts long, m boolean")
    got = count_markers_from_here(df, ["k"], "ts", F.col("m"), "phase", bucket=7)
    got = {r.id: r.phase for r in got.collect()}
    assert got == _brute_range(rows)


def test_running_count_rows_frame_with_tiebreak(spark):
    rows = [("u", 10, 1, "NextSong"), ("u", 10, 2, "Home"), ("u", 10, 3, "NextSong"),
            ("u", 5, 1, "Home"), ("u", 5, 1, "NextSong"), ("u", 1, 0, "NextSong"), ("v", 3, 0, "NextSong")]
    df = spark.createDataFrame(rows, "k string, ts long, item int, page string")
    got = count_markers_from_here(df, ["k"], "ts", F.col("page") == "Home", "period",
                                  tiebreak=[F.col("item").desc(), F.col("page").desc()], bucket=4)
    ordered = sorted(rows, key=lambda r: (r[0], -r[1], -r[2], [-ord(c) for c in r[3]]))
    expect, running, last_key = {}, 0, None
    for r in ordered:
        if r[0] != last_key:
            running, last_key = 0, r[0]
        running += r[3] == "Home"
        expect[r] = running
    assert {(r.k, r.ts, r.item, r.page): r.period for r in got.collect()} == expect


def test_upsert_rows_two_batches_equal_one(spark):
    schema = "k string, ts long, v string"
    early = spark.createDataFrame([("a", 1, "x"), ("b", 2, "y")], schema)
    late = spark.createDataFrame([("a", 3, None), ("c", 4, "z")], schema)   # update to NULL
    once = upsert_rows(None, early.unionByName(late), ["k"], ["ts"], ["v"])
    twice = upsert_rows(upsert_rows(None, early, ["k"], ["ts"], ["v"]), late, ["k"], ["ts"], ["v"])
    assert sorted(map(tuple, once.collect()), key=str) == sorted(map(tuple, twice.collect()), key=str)
    assert dict(map(tuple, once.collect())) == {"a": None, "b": "y", "c": "z"}


def test_insert_ignore_keeps_first(spark):
    schema = "k string, ts long, v string"
    target = spark.createDataFrame([("a", 0, "old")], schema).select("k", "v")
    batch = spark.createDataFrame([("a", 1, "new"), ("b", 5, "late"), ("b", 2, "early")], schema)
    got = dict(map(tuple, insert_ignore(target, batch, ["k"], ["ts"], ["v"]).collect()))
    assert got == {"a": "old", "b": "early"}


def test_upsert_columns_first_and_last(spark):
    schema = "k string, ts long, name string, level string"
    batch = spark.createDataFrame([("u", 1, "Ann", "free"), ("u", 2, "Anne", "paid"),
                                   ("u", 3, None, None)], schema)
    got = upsert_columns(None, batch, ["k"], ["ts"], keep=["name"], update=["level"]).collect()
    assert [tuple(r) for r in got] == [("u", "Ann", None)]


def test_top_with_ties_keeps_all(spark):
    df = spark.createDataFrame([Row(a="x", n=3), Row(a="y", n=3), Row(a="z", n=1)])
    assert sorted(r.a for r in top_with_ties(df, "n").collect()) == ["x", "y"]


def test_previous_value_across_buckets(spark):
    from tessera.operators.windows import previous_value
    rnd = random.Random(3)
    rows = [(i, rnd.choice(["a", "b"]), rnd.choice([0, 1, 2, 50, 51, 200, 201, 202]) * 10 + rnd.randint(0, 3),
             rnd.choice(["free", "paid", None])) for i in range(300)]
    df = spark.createDataFrame(rows, "id int, k string, ts long, v string")
    got = {r.id: r.prev for r in previous_value(df, ["k"], "ts", ["id"], "v", "prev", bucket=25).collect()}
    expect = {}
    for key in {"a", "b"}:
        ordered = sorted((r for r in rows if r[1] == key), key=lambda r: (r[2], r[0]))
        for before, row in zip([None] + ordered, ordered):
            expect[row[0]] = None if before is None else before[3]
    assert got == expect
