"""Access-log parsing and tokenising on hand-made lines.  The hosts, paths
and lines below are made up for the tests; some are deliberately broken."""

import re

from pyspark.sql import functions as F

from tessera.functions.text import ascii_terms
from tessera.plans import rental, text, weblog

LINES = [
    '10.0.0.1 - - [01/Mar/2021:10:00:00 -0400] "GET /a HTTP/1.1" 200 9',
    '10.0.0.1 - - [01/Mar/2021:10:00:01 -0400] "GET /b HTTP/1.1" 200 10',
    '10.0.0.2 - - [01/Mar/2021:10:00:02 -0400] "GET /a" 304 -',
    '10.0.0.3 - bob [01/Mar/2021:10:00:03 -0400] "POST /c?x=1 HTTP/1.0" 404 - extra fields',
    '10.0.0.3 - - [01/Mar/2021:10:00:0',
    '',
    '\x00\x01 junk',
    ' 10.0.0.4 - - [01/Mar/2021:10:00:04 -0400] "GET /d HTTP/1.1" 200 5',
]


def test_parse_accepts_and_rejects_every_line_once(spark):
    lines = spark.createDataFrame([(l,) for l in LINES], "line string")
    accepted, rejected = weblog.split_requests(lines)
    acc = accepted.collect()
    rej = [r.line for r in rejected.collect()]
    assert len(acc) + len(rej) == len(LINES)
    assert sorted(rej) == sorted(LINES[4:])
    by_endpoint = {r.endpoint: r for r in acc}
    assert by_endpoint["/a"].protocol in ("HTTP/1.1", "")
    assert [r.content_size for r in acc if r.response_code == 304] == [0]
    assert str(by_endpoint["/b"].ts) == "2021-03-01 14:00:01"


def test_largest_responses_compare_numbers(spark):
    lines = spark.createDataFrame([(l,) for l in LINES], "line string")
    top = [tuple(r) for r in weblog.largest_responses(weblog.split_requests(lines)[0]).collect()]
    assert top[:2] == [("/b", 10), ("/a", 9)]


def test_word_count_keeps_empty_and_case(spark):
    docs = spark.createDataFrame([(" The the,\tthe",), ("",), (None,), ("a b",)], "text string")
    got = {r.word: r["count"] for r in text.word_count(docs).collect()}
    expected = {}
    for doc in [" The the,\tthe", "", "a b"]:
        for tok in re.split(r"[ \t\n\x0b\x0c\r]+", doc):
            expected[tok] = expected.get(tok, 0) + 1
    assert got == expected


def test_fulltext_terms(spark):
    films = spark.createDataFrame([(1, "A Curious-Beekeeper", None), (2, "Curious", "beekeepers"),
                                   (3, "x", "A BEEKEEPER, curious!")], "film_id long, title string, description string")
    got = sorted(r.film_id for r in rental.fulltext_search(films, ["curious", "beekeeper"]).collect())
    assert got == [1, 3]
    terms = films.select(ascii_terms(F.lit("Ab-c9 d")).alias("t")).first().t
    assert terms == ["ab", "c9", "d"]


def test_stored_parse_keeps_every_line_once(spark, tmp_path):
    lines = spark.createDataFrame([(l,) for l in LINES], "line string")
    out = str(tmp_path / "parsed")
    stored = weblog.parse_access_log(lines, out)
    lazy, _ = weblog.split_requests(lines)
    assert sorted(map(tuple, stored.collect()), key=str) == sorted(map(tuple, lazy.collect()), key=str)
    assert sorted(r.line for r in weblog.rejected_lines(spark, out).collect()) == sorted(LINES[4:])


def _python_parse(lines):
    """Brute-force parse with Python's re, whose classes are Unicode-aware."""
    import datetime as dt
    pattern = re.compile(weblog.CLF_PATTERN)
    out = []
    for line in lines:
        m = pattern.match(line) if line is not None else None
        if not m:
            continue
        g = m.groups()
        size = 0 if g[8] == "-" else (int(g[8]) if g[8].isascii() and g[8].isdigit() else None)
        try:
            ts = dt.datetime.strptime(g[3], "%d/%b/%Y:%H:%M:%S %z").astimezone(dt.timezone.utc).replace(tzinfo=None)
        except ValueError:
            ts = None
        out.append((g[0], g[1], g[2], g[3], ts, g[4], g[5], g[6], int(g[7]) if g[7].isascii() else None, size))
    return out


def test_log_jobs_match_brute_force(spark, sf001):
    import collections
    import pyarrow.parquet as pq
    lines = pq.read_table(f"{sf001}/access_log.parquet").column("line").to_pylist()
    expected = _python_parse(lines)
    frame = weblog._lines(spark, sf001)
    accepted, rejected = weblog.split_requests(frame)
    assert collections.Counter(map(tuple, accepted.collect())) == collections.Counter(expected)
    assert rejected.count() + len(expected) == len(lines)
    hosts = collections.Counter(e[0] for e in expected)
    assert [tuple(r) for r in weblog.run_top_hosts(spark, sf001).collect()] == \
        sorted(hosts.items(), key=lambda x: (-x[1], x[0]))[:10]
    ends = collections.Counter(e[6] for e in expected)
    assert [tuple(r) for r in weblog.run_top_endpoints(spark, sf001).collect()] == \
        sorted(ends.items(), key=lambda x: (-x[1], x[0]))[:10]
    big = sorted(((e[6], e[9]) for e in expected), key=lambda x: (x[1] is None, -(x[1] or 0), x[0]))[:10]
    assert [tuple(r) for r in weblog.run_largest_responses(spark, sf001).collect()] == big
