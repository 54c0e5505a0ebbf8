"""Sessionization equals a brute-force replay, whatever the bucket size."""

import datetime as dt
import random

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tessera.operators.sessions import session_totals, sessionize

BASE = dt.datetime(2026, 2, 2)


def brute(rows, gap):
    out = {}
    by_key = {}
    for r in rows:
        by_key.setdefault(r[0], []).append(r)
    for k, rs in by_key.items():
        rs.sort(key=lambda r: (r[1], r[2]))
        prev = None
        session = 0
        count = 0
        for i, r in enumerate(rs, 1):
            if prev is None or (r[1] - prev).total_seconds() > gap:
                session += 1
                count = 0
            count += 1
            prev = r[1]
            out[(k, r[2])] = (i, session, count)
    return out


@pytest.mark.parametrize("bucket", [1, 7, 60, 3600])
def test_sessionize_matches_replay(spark, bucket):
    rnd = random.Random(7)
    rows = []
    ident = 0
    # One hot key with many rows; gaps straddle the threshold, with exact-gap
    # and equal-time rows (made-up events for the test).
    for key, n in [("hot", 400), ("a", 5), ("b", 1), ("c", 30)]:
        t = BASE
        for _ in range(n):
            step = rnd.choice([0, 1, 2, 5, 10, 10, 11, 30])
            t = t + dt.timedelta(seconds=step)
            ident += 1
            rows.append((key, t, ident))
    df = spark.createDataFrame(rows, "k string, ts timestamp, id long")
    got = {(r.k, r.id): (r.seq, r.session, r["count"])
           for r in sessionize(df, "k", "ts", ["id"], gap_seconds=10, bucket_seconds=bucket).collect()}
    assert got == brute(rows, 10)



@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(gaps=st.lists(st.lists(st.integers(min_value=0, max_value=25), min_size=1, max_size=30), min_size=1,
                     max_size=4),
       bucket=st.sampled_from([1, 3, 10, 60]))
def test_session_totals_agree_with_row_sessions(spark, gaps, bucket):
    # Made-up arrivals: per key, a list of gaps in seconds between events.
    rows, ident = [], 0
    for k, steps in enumerate(gaps):
        t = BASE
        for step in steps:
            t = t + dt.timedelta(seconds=step)
            ident += 1
            rows.append((f"k{k}", t, ident))
    df = spark.createDataFrame(rows, "k string, ts timestamp, id long")
    expected = {}
    for (k, _), (seq, session, count) in brute(rows, 10).items():
        e = expected.setdefault((k, session), [0])
        e[0] += 1
    got = {(r.k, r.session): [r.n_results]
           for r in session_totals(df, "k", "ts", 10, bucket_seconds=bucket).collect()}
    assert got == expected
