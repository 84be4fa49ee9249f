"""Outings against a brute-force sequential reference on made-up trips,
including open trips, trips that end before they start, equal start
times and one rider with most of the rows."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

from dashprep.plans.activity import trip_sessions

GAP = timedelta(minutes=30)


def brute_force(rows):
    out = []
    for rider in sorted({r[0] for r in rows}):
        seq = sorted((r for r in rows if r[0] == rider), key=lambda r: (r[2], r[1]))
        no, start, last_end, n = 0, None, None, 0
        for _, _, started, ended in seq:
            if start is not None:
                end = last_end if last_end is not None else start
                if started > end + GAP:
                    out.append((rider, no, start, end, n))
                    start = None
            if start is None:
                no, start, last_end, n = no + 1, started, None, 0
            if ended is not None:
                last_end = ended if last_end is None else max(last_end, ended)
            n += 1
        out.append((rider, no, start, last_end if last_end is not None else start, n))
    return sorted(out)


def test_sessions_match_sequential_rule(spark):
    rng = random.Random(5)
    rows = []
    t0 = datetime(2025, 3, 1)
    trip_id = 0
    for rider, n_trips in [(1, 900), (2, 40), (3, 25), (4, 1)]:
        t = t0
        for _ in range(n_trips):
            t += timedelta(minutes=rng.choice([1, 5, 12, 25, 29, 31, 45, 90, 600]))
            kind = rng.random()
            if kind < 0.1:
                ended = None
            elif kind < 0.15:
                ended = t - timedelta(minutes=rng.randrange(1, 20))
            else:
                ended = t + timedelta(minutes=rng.randrange(1, 70))
            trip_id += 1
            rows.append((rider, trip_id, t, ended))
            if rng.random() < 0.05:
                trip_id += 1
                rows.append((rider, trip_id, t, t + timedelta(minutes=3)))
    df = spark.createDataFrame(rows, "rider_id bigint, trip_id bigint, started_at timestamp_ntz, "
                                     "ended_at timestamp_ntz")
    got = sorted(tuple(r) for r in trip_sessions(df.repartition(5)).collect())
    assert got == brute_force(rows)
