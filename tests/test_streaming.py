"""Streams must end where one batch over the whole feed ends, across restarts and replays."""

import os
import shutil

import duckdb
from pyspark.sql import functions as F

from marketlens.streaming import feeds, sales_stream
from oracle import duck, rows_of_duck, rows_of_spark, same_rows
from serial_sales import serial_decisions


def _split_feed(folder: str, target: str, parts: int) -> list[str]:
    os.makedirs(target, exist_ok=True)
    con = duckdb.connect()
    n = con.execute(f"select count(*) from '{folder}/sale_requests.parquet'").fetchone()[0]
    size = n // parts + 1
    paths = []
    for i in range(parts):
        p = f"{target}/part-{i:03d}.parquet"
        con.execute(
            f"copy (select * from '{folder}/sale_requests.parquet' order by request_seq limit {size} offset {i * size}) "
            f"to '{p}' (format parquet)"
        )
        os.utime(p, (1_000_000 + i, 1_000_000 + i))
        paths.append(p)
    return paths


def test_stream_equals_batch_across_restart(spark, data_root, scratch):
    folder = f"{data_root}/sf0.001"
    staged = _split_feed(folder, f"{scratch}/staged", 4)
    feed = f"{scratch}/feed"
    os.makedirs(feed)
    out, ckpt = f"{scratch}/out", f"{scratch}/ckpt"
    for p in staged[:2]:
        os.link(p, f"{feed}/{os.path.basename(p)}")
    sales_stream.sale_recording_stream(spark, folder, output=out, checkpoint=ckpt, feed=feed, max_files_per_trigger=1)
    for p in staged[2:]:
        os.link(p, f"{feed}/{os.path.basename(p)}")
    got = sales_stream.sale_recording_stream(spark, folder, output=out, checkpoint=ckpt, feed=feed, max_files_per_trigger=1)
    rows = {r.request_seq: r.status for r in got.collect()}
    assert rows == {k: v[0] for k, v in serial_decisions(folder).items()}
    # A rerun with nothing new changes nothing.
    again = sales_stream.sale_recording_stream(spark, folder, output=out, checkpoint=ckpt, feed=feed)
    assert sorted(tuple(r) for r in again.collect()) == sorted(rows.items())


def test_a_batch_reads_no_outcomes_of_earlier_ones(spark, data_root, scratch, monkeypatch):
    monkeypatch.setattr(sales_stream, "MERGED_BATCHES", 3)
    monkeypatch.setattr(sales_stream, "RANGE_IDS", 200)
    folder, feed, out = f"{data_root}/sf0.001", f"{scratch}/feed", f"{scratch}/out"
    _split_feed(folder, feed, 4)
    got = sales_stream.sale_recording_stream(spark, folder, output=out, feed=feed, max_files_per_trigger=1)
    files = {name for path in got.inputFiles() for name in path.split("/") if name.isdigit()}
    assert files == {"000000000002", "000000000003"}  # three merged batches, and the last one
    assert {r.request_seq: r.status for r in got.collect()} == {k: v[0] for k, v in serial_decisions(folder).items()}
    asked = spark.createDataFrame([(1,), (None,)], "order_id long")
    assert sales_stream._used_ids(spark, out, "order_id", asked, 99) is None
    used = {int(name.split("=")[1]) for name in os.listdir(f"{out}/used/order_id") if name.startswith("range=")}
    asked = spark.createDataFrame([(min(used) * 200,)], "order_id long")
    found = sales_stream._used_ids(spark, out, "order_id", asked, 99)
    assert {r.order_id // 200 for r in found.collect()} == {min(used)}


def test_low_stock_alerts_follow_serial_levels(spark, data_root, scratch):
    folder = f"{data_root}/sf0.01"
    feed = f"{scratch}/feed"
    _split_feed(folder, feed, 3)
    got = sales_stream.low_stock_alert_stream(spark, folder, output=f"{scratch}/o", feed=feed, max_files_per_trigger=1)
    want = sorted(k for k, v in serial_decisions(folder).items() if v[0] == "accepted" and v[1] >= 20 and v[2] < 20)
    assert sorted(r.request_seq for r in got.collect()) == want


def test_retry_dedup_and_hourly_counts_in_micro_batches(spark, data_root, scratch):
    folder = f"{data_root}/sf0.01"
    feed = f"{scratch}/feed"
    _split_feed(folder, feed, 3)
    con = duck(folder)
    got = feeds.sale_request_retry_dedup(spark, folder, output=f"{scratch}/d", feed=feed, max_files_per_trigger=1)
    ok, msg = same_rows(rows_of_spark(got), rows_of_duck(con, feeds.SALE_REQUEST_RETRY_DEDUP_SQL))
    assert ok, msg
    got = feeds.hourly_request_counts(spark, folder, output=f"{scratch}/h", feed=feed, max_files_per_trigger=1)
    ok, msg = same_rows(rows_of_spark(got), rows_of_duck(con, feeds.HOURLY_REQUEST_COUNTS_SQL))
    assert ok, msg
    # What a broken-off attempt would leave: a second copy of some late requests.
    attempt = feeds._committed(spark, f"{scratch}/h", "late_requests")[0]
    shutil.copytree(attempt.removeprefix("file:"), f"{attempt.removeprefix('file:')}-left")
    late = feeds.late_requests(spark, f"{scratch}/h")
    n_late = con.execute("select count(*) from sale_requests where received_at > requested_at + interval 24 hour").fetchone()[0]
    assert late.count() == n_late
    assert late.where(F.col("received_at") <= F.col("requested_at") + F.expr("INTERVAL 24 HOURS")).count() == 0
