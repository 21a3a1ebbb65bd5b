"""Visits come out alike from any order of arrival."""

import os
import random
from datetime import timedelta

import duckdb
import pytest

from marketlens.streaming.visits import event_sessions


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_any_order_of_arrival(spark, data_root, scratch, scale):
    folder, con = f"{data_root}/{scale}", duckdb.connect()
    con.execute(f"CREATE TABLE events AS SELECT * FROM '{folder}/events.parquet'")
    # Made-up events: steps of exactly half an hour and just over, a repeat, and one that joins two visits.
    for i, (minutes, micros) in enumerate([(0, 0), (30, 0), (60, 1), (120, 0), (90, 0), (200, 0), (200, 0)]):
        con.execute(f"INSERT INTO events VALUES ({-min(i, 5)}, TIMESTAMP '2024-01-01' + INTERVAL {minutes} MINUTE + INTERVAL {micros} MICROSECOND, -1, 'purchase', 1.5, NULL)")
    users = {}
    for user, ts, kind, value in con.execute("SELECT user_id, ts, event_type, value FROM (SELECT DISTINCT * FROM events) WHERE ts IS NOT NULL AND user_id IS NOT NULL ORDER BY ts").fetchall():
        visits = users.setdefault(user, [])
        if not visits or ts - visits[-1][1] > timedelta(minutes=30):
            visits.append([ts, ts, 0, 0, 0.0])
        visits[-1][1] = ts
        visits[-1][2] += 1
        visits[-1][3] += kind == "purchase"
        visits[-1][4] += (value or 0.0) if kind == "purchase" else 0.0
    want = sorted((user, *visit[:4], round(visit[4], 6)) for user, visits in users.items() for visit in visits)
    os.makedirs(f"{scratch}/feed")
    for i in random.Random(2).sample(range(3), 3):
        con.execute(f"COPY (SELECT * FROM events WHERE hash(ts) % 3 = {i} OR (ts IS NULL AND {i} = 0)) TO '{scratch}/feed/{i}.parquet' (FORMAT parquet)")
    got = event_sessions(spark, folder, output=f"{scratch}/out", feed=f"{scratch}/feed", max_files_per_trigger=1)
    assert sorted((*tuple(r)[:5], round(r.purchase_value, 6)) for r in got.collect()) == want
