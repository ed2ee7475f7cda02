"""Visits end after thirty minutes without a request; expected values are worked out by hand."""

import datetime as dt
import re

from tessera.plans.weblog import host_visits, parse_access_log, rejected_lines, split_requests


def line(host, time, endpoint="/", status=200, size="10"):
    return (f'{host} - - [01/Mar/2021:{time} +0000] "GET {endpoint} HTTP/1.0" {status} {size}',)


def test_gap_decides_where_visits_end(spark):
    lines = [line("a", "10:00:00"), line("a", "10:30:00", "/x", 404, "-"), line("a", "11:00:01"), line("b", "10:00:00"),
             line("a", "10:00:00"), line("a", "10:30:00", "/y", 500, "7"), ("not a request",), (None,)]
    visits = host_visits(split_requests(spark.createDataFrame(lines, "line string"))[0])
    at = lambda h, m, s=0: dt.datetime(2021, 3, 1, h, m, s)
    assert sorted(tuple(r) for r in visits.collect()) == [
        ("a", at(10, 0), at(10, 30), 4, 3, 2, 27), ("a", at(11, 0, 1), at(11, 0, 1), 1, 1, 0, 10),
        ("b", at(10, 0), at(10, 0), 1, 1, 0, 10)]


def test_visits_are_numbered_over_slots_and_not_over_instants(spark):
    start = dt.datetime(2021, 3, 1, 10)
    # Made-up requests: one host sends one a second for two hours, rests for longer than the gap and comes back.
    seconds = [*range(7200), 7200 + 1800, 7200 + 1801, 20_000, 20_000]
    rows = [("busy", start + dt.timedelta(seconds=s), f"/{s % 7}", 200, None) for s in seconds]
    rows += [(None, start, "/", 200, 1), ("idle", None, "/", 200, 1)]
    requests = spark.createDataFrame(rows, "host string, ts timestamp, endpoint string, response_code int, content_size long")
    for gap in (1800, 1801, 1, 0):
        found = host_visits(requests, gap)
        expected, last = [], None
        for s in seconds:
            if last is None or s - last > gap:
                expected.append(0)
            expected[-1] += 1
            last = s
        assert [r.requests for r in found.orderBy("visit_start").collect()] == expected
    plan = host_visits(requests)._jdf.queryExecution().executedPlan().toString()
    assert "keys=[host#" in plan and "_slot#" in plan and not re.search(r"HashAggregate\(keys=\[host#\d+, _at#", plan)


def test_odd_digits_do_not_stop_a_load(spark, tmp_path):
    lines = [line("a", "10:00:00", status="٢٠٠"), ("junk",), ("\nfirst\n2\n3\n4\n5\n6\n7\n8\n9",)]
    requests = parse_access_log(spark.createDataFrame(lines, "line string"), str(tmp_path / "log"))
    assert [(r.host, r.response_code) for r in requests.collect()] == [("a", None)]
    assert rejected_lines(spark, str(tmp_path / "log")).count() == 2
