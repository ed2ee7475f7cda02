"""Every check seen to pass and to fail, and the physical plans of key jobs."""

import re

import pytest
from pyspark.sql import functions as F

from tessera.operators import quality
from tessera.plans import activity, listening, tagging
from tessera.sources.tables import read_table


def test_checks_fail_on_bad_input(spark):
    df = spark.createDataFrame([(1, "a"), (1, None), (None, "b")], "k int, v string")
    parent = spark.createDataFrame([(2,)], "k int")
    assert quality.has_rows({"empty": df.limit(0)}).first().passed is False
    assert quality.not_null({"t": (df, ["v"])}).first().observed == 1
    assert quality.unique([("t", df, ["k"])]).first().observed == 1
    assert quality.references([("t.k", df, "k", "p.k", parent, "k")]).first().observed == 2
    rule = quality.domain([("v_len", "t", df, F.length("v") <= 0)]).first()
    assert (rule.observed, rule.passed) == (2, False)
    with pytest.raises(quality.DataQualityError):
        quality.enforce(quality.unique([("t", df, ["k"])]))


def test_expectations_broken_query_fails(spark):
    spark.createDataFrame([(1,)], "x int").createOrReplaceTempView("tiny_check_table")
    rows = quality.expectations(spark, [("SELECT COUNT(*) FROM tiny_check_table", 1),
                                        ("SELECT COUNT(*) FROM missing_check_table", 0)]).collect()
    assert [r.passed for r in rows] == [True, False]
    assert rows[1].observed is None
    assert quality.expectations(spark, []).count() == 0


def test_schema_check_accepts_both_timestamp_kinds(spark):
    df = spark.createDataFrame([], "a bigint, t timestamp_ntz, extra string")
    rows = {r.column_name: r for r in quality.schema_matches(
        spark, {"x": df}, {"x": [("a", "bigint"), ("t", "timestamp"), ("gone", "int")]}).collect()}
    assert rows["a"].passed and rows["t"].passed
    assert not rows["extra"].passed and rows["extra"].expected_type is None
    assert not rows["gone"].passed and rows["gone"].observed_type is None


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_play_filter_reaches_the_scan(spark, sf001):
    plan = _plan(activity.plays_by_hour(read_table(spark, sf001, "activity_log")))
    assert "PushedFilters: [IsNotNull(page), EqualTo(page,NextSong)]" in plan
    assert "ReadSchema: struct<page:string,ts:bigint>" in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_running_count_never_windows_a_whole_user(spark, sf001):
    plan = _plan(activity.user_downgrade_phase(read_table(spark, sf001, "activity_log")))
    windows = [line.strip() for line in plan.splitlines() if "Window [" in line]
    # Event rows are windowed per (user, time bucket); only the small table of
    # per-bucket totals is windowed per user.
    rows = [w for w in windows if "sum(_flag" in w]
    totals = [w for w in windows if "sum(_m" in w]
    assert rows and all("], [user_id#" in w and "_bucket#" in w.split("], [")[1] for w in rows)
    assert totals and all("sum(_flag" not in w for w in totals)


def test_hot_user_is_split_over_buckets(spark):
    from tessera.operators.windows import count_markers_from_here
    # One made-up user holds a third of the rows.
    rows = [("hot" if i % 3 == 0 else f"u{i % 50}", i * 1000, i % 17 == 0) for i in range(3000)]
    df = spark.createDataFrame(rows, "k string, ts long, m boolean")
    staged = df.withColumn("_bucket", F.floor(F.col("ts") / 60_000))
    groups = staged.where(F.col("k") == "hot").select("_bucket").distinct().count()
    assert groups > 40          # the hot user's rows fall into many window partitions
    got = {(r.k, r.ts): r.phase for r in count_markers_from_here(df, ["k"], "ts", F.col("m"), "phase",
                                                                 bucket=60_000).collect()}
    hot = sorted((ts, m) for k, ts, m in rows if k == "hot")
    suffix, expect = 0, {}
    for ts, m in reversed(hot):
        suffix += m
        expect[ts] = suffix
    assert all(got[("hot", ts)] == expect[ts] for ts, _ in hot)


def test_hot_partition_value_is_written_by_many_tasks(spark, tmp_path):
    import os
    from tessera.operators.tables import write_parquet
    # A made-up table where one month holds a third of the rows.
    rows = spark.range(3000).select(
        F.when(F.col("id") % 3 == 0, F.lit(1)).otherwise((F.col("id") % 40) + 2).alias("month"),
        F.col("id"))
    out = tmp_path / "t"
    write_parquet(rows, str(out), partition_by=["month"])
    files = lambda m: [f for f in os.listdir(out / f"month={m}") if f.endswith(".parquet")]
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert len(files(1)) > n // 2              # the hot value is spread over most tasks
    assert spark.read.parquet(str(out)).count() == 3000


def test_unvisited_pages_take_one_aggregate(spark, sf001):
    plan = _plan(activity.pages_not_visited_anonymous(read_table(spark, sf001, "activity_log")))
    assert "Join" not in plan and plan.count("Exchange hashpartitioning") == 1


def test_song_pairs_are_counted_where_the_lists_arrive(spark, sf001, tmp_path):
    plan = _plan(listening.songs_played_together(read_table(spark, sf001, "activity_log"), str(tmp_path)))
    assert re.search(r"Exchange hashpartitioning\(one#\d+, \d+\)", plan)
    assert not re.search(r"Exchange hashpartitioning\(one#\d+L?, other", plan)


def test_tasks_that_count_song_pairs_grow_with_the_pairs(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(listening, "PAIRS_PER_TASK", 100)
    # One session of 40 songs, each played twice, one without a number and one of a single song.
    plays = [(1, f"s{i % 40}") for i in range(80)] + [(None, "s0"), (None, "s1"), (2, "alone")]
    log = spark.createDataFrame([("NextSong", "a", song, session) for session, song in plays],
                                "page string, artist string, song string, sessionId long")
    together = listening.songs_played_together(log, str(tmp_path / "some"))
    assert re.search(r"Exchange hashpartitioning\(one#\d+, 16\)", _plan(together))  # 40 * 39 + 2 pairs
    rows = together.collect()
    assert len(rows) == 400 and [r.sessions for r in rows if {r.song, r.other_song} == {"s0", "s1"}] == [2, 2]
    assert listening.songs_played_together(log.limit(0), str(tmp_path / "none")).count() == 0


def test_equal_tokens_are_counted_before_they_are_tagged(spark):
    posts = spark.createDataFrame([("We met Anna. Then we met Anna again.",)], "text string")
    counts = tagging.proper_noun_counts(posts)
    assert [tuple(r) for r in counts.collect()] == [("Anna", 2)]
    assert re.search(r"Exchange hashpartitioning\([^\n]*\btoken#", _plan(counts))
