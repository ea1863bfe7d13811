"""The SLA window join against a brute-force check of every request against every window.

All rows are made up for the test.
"""

from __future__ import annotations

import datetime as dt

from banqueteer.operators import quotes

D = dt.date


def _brute_force(requests, windows):
    out = []
    for rid, req_day, event_day in requests:
        days = (event_day - req_day).days if req_day and event_day else None
        hits = [(lo, hi, code) for code, lo, hi in windows
                if days is not None and lo is not None and hi is not None and lo <= days <= hi]
        out.append((rid, days, min(hits)[2] if hits else None))
    return sorted(out, key=repr)


def test_windows_match_like_a_brute_force_check(spark):
    windows = [
        ("SAME_DAY", 0, 0),
        ("SHORT", 0, 29),          # overlaps SAME_DAY
        ("MID", 20, 89),           # overlaps SHORT on 20..29
        ("INVERTED", 50, 10),      # holds no day
        ("NO_END", 5, None),       # a missing bound holds no day
        ("LONG", 120, 2_000_000_000),
    ]
    base = D(2026, 1, 1)
    requests = [
        (1, base, base),                              # 0 days: SAME_DAY and SHORT
        (2, base, base + dt.timedelta(days=25)),      # SHORT and MID
        (3, base, base + dt.timedelta(days=100)),     # no window
        (4, base, base + dt.timedelta(days=400)),     # LONG
        (5, base + dt.timedelta(days=3), base),       # negative: no window
        (6, None, base),                              # no request date
        (7, base, None),                              # no event date
        (8, base, base + dt.timedelta(days=25)),      # same day count as request 2
    ]
    w = spark.createDataFrame(windows, "window_code string, min_days int, max_days int")
    r = spark.createDataFrame(requests, "request_id bigint, request_date date, event_date date")
    got = sorted((tuple(row) for row in quotes.assign_sla_window(r, w).collect()), key=repr)
    assert got == _brute_force(requests, windows)


def test_no_requests_gives_no_rows(spark):
    w = spark.createDataFrame([("A", 0, 9)], "window_code string, min_days int, max_days int")
    r = spark.createDataFrame([], "request_id bigint, request_date date, event_date date")
    assert quotes.assign_sla_window(r, w).count() == 0
