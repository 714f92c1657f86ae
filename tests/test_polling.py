"""The polled dashboard feed against a loop that really polls."""

import datetime as dt
import random

from cellscope.operators.status import polled_feed
from cellscope.plans import status

from helpers import at

DDL = "device_id long, seq long, received_at timestamp, ts timestamp, voltage double"


def polls(rows, seconds):
    """Ask every few seconds for the newest row stored so far, and append it if it is newer than all before."""
    shown = []
    for device in {r[0] for r in rows}:
        own = [r for r in rows if r[0] == device and r[2] and r[3]]
        if not own:
            continue
        time, held = at(-60), None
        while time < max(r[2] for r in own) + dt.timedelta(seconds=seconds):
            stored = [r for r in own if r[2] <= time]
            newest = max(stored, key=lambda r: (r[3], r[1]), default=None)
            if newest and (held is None or newest[3] > held):
                held = newest[3]
                shown.append((device, time, newest[1], newest[3], newest[4]))
            time += dt.timedelta(seconds=seconds)
    return sorted(shown)


def test_against_polls(spark):
    rng = random.Random(1)
    rows = []
    for device in range(5):
        for seq in range(80):
            sampled = seq * 2 - (rng.randint(5, 40) if rng.random() < 0.2 else 0)  # some rows are late
            arrived = at(seq * 2 + rng.choice([0, 0.000001, 0.5, 3, 5, 20]))
            rows.append((device, seq, arrived, at(sampled), rng.choice([None, 3.7, 3.8])))
    rows += rng.sample(rows, 60)  # exact copies
    rows += [(9, 1, at(5), at(1), 3.0), (9, 2, at(5), at(1), 3.1), (9, 3, at(6), at(1), 3.2), (10, 1, None, at(1), 3.0), (10, 2, at(1), None, 3.0)]
    got = polled_feed(spark.createDataFrame(rows, DDL).repartition(7), chunk_seconds=20).collect()
    assert sorted((r.device_id, r.polled_at, r.seq, r.ts, r.voltage) for r in got) == polls(rows, 5)


def test_feed_of_uploads(spark, small):
    feed = status.dashboard_poll_feed(spark, small).collect()
    assert len(feed) > 100 and len({(r.device_id, r.polled_at) for r in feed}) == len(feed)
    assert all(r.polled_at.second % 5 == 0 and r.polled_at.microsecond == 0 for r in feed)
    last = {}
    for row in sorted(feed, key=lambda r: (r.device_id, r.polled_at)):
        assert row.device_id not in last or row.ts > last[row.device_id]
        last[row.device_id] = row.ts
