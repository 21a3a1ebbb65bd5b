"""Streaming aggregates over the sale-request feed: retry collapsing and hourly counts.

Both run as Structured Streaming queries in update mode.  Each micro-batch
writes the groups it changed, tagged with the batch id, under a committed
folder; the current result is the latest version of every group.  Spark's
state store keeps the running aggregates, and the watermark lets it drop
hourly windows that no on-time request can still reach.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from marketlens.plans.sales import committed_attempt, path_exists, write_marker
from marketlens.session import output_dir
from marketlens.sources.schemas import TABLES
from marketlens.sources.tables import Tables
from marketlens.streaming.sales_stream import request_stream

RETRY_KEY = ["requested_at", "order_id", "customer_id", "seller_id", "order_item_id", "product_id", "quantity"]
LATE_AFTER = "24 hours"
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"


def _versioned_sink(root: str, name: str):
    """foreachBatch writer: each batch's rows go to ``root/name/batch=<id>``, then a marker commits it."""

    def write(df: DataFrame, batch_id: int) -> None:
        spark = df.sparkSession
        target = f"{root}/{name}/batch={batch_id:012d}"
        if path_exists(spark, f"{target}/_COMMITTED"):
            return
        attempt = f"{target}/attempt-{uuid.uuid4().hex}"
        df.withColumn("_batch", F.lit(batch_id)).write.parquet(attempt)
        write_marker(spark, f"{target}/_COMMITTED", {"attempt": attempt})

    return write


def _committed(spark: SparkSession, root: str, name: str) -> list[str]:
    jvm = spark.sparkContext._jvm
    base = jvm.org.apache.hadoop.fs.Path(f"{root}/{name}")
    fs = base.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(base):
        return []
    out = []
    for status in fs.listStatus(base):
        folder = status.getPath().toString()
        attempt = committed_attempt(spark, folder) if status.isDirectory() else None
        if attempt:
            out.append(attempt)
    return sorted(out)


def latest_versions(spark: SparkSession, root: str, name: str, key: list[str], schema: str) -> DataFrame:
    """The newest row of every group across committed batches (NULL key parts compare equal)."""
    paths = _committed(spark, root, name)
    if not paths:
        return spark.createDataFrame([], schema)
    rows = spark.read.parquet(*paths)
    newest = F.max_by(F.struct(*[c for c in rows.columns if c not in key and c != "_batch"]), F.col("_batch"))
    return rows.groupBy(*key).agg(newest.alias("_v")).select(*key, "_v.*")


def latest_table(spark: SparkSession, root: str, name: str, schema: str) -> DataFrame:
    """What the last committed batch stored, for queries that store their whole result each time."""
    paths = _committed(spark, root, name)
    return spark.read.parquet(paths[-1]).drop("_batch") if paths else spark.createDataFrame([], schema)


def run_query(query_df: DataFrame, root: str, name: str, checkpoint: str | None, mode: str = "update") -> None:
    """Run a query over what has arrived, keeping its state on disk instead of in the executors' memory."""
    conf = query_df.sparkSession.conf
    before = conf.get(STATE_STORE, None)
    conf.set(STATE_STORE, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    try:
        q = _start(query_df, root, name, checkpoint, mode)
    finally:
        conf.unset(STATE_STORE) if before is None else conf.set(STATE_STORE, before)
    q.awaitTermination()


def _start(query_df: DataFrame, root: str, name: str, checkpoint: str | None, mode: str) -> StreamingQuery:
    return (
        query_df.writeStream.outputMode(mode)
        .foreachBatch(_versioned_sink(root, name))
        .option("checkpointLocation", checkpoint or f"{root}/_checkpoint_{name}")
        .trigger(availableNow=True)
        .start()
    )


# ---------------------------------------------------------------------------
def retry_groups(requests: DataFrame) -> DataFrame:
    """Identical requests collapsed: first request_seq and received_at, and the number of copies."""
    first = F.min(F.struct("request_seq", "received_at"))
    return requests.groupBy(*RETRY_KEY).agg(first.alias("_first"), F.count(F.lit(1)).alias("copies")).select(
        "_first.request_seq", "_first.received_at", *RETRY_KEY, "copies"
    )


def sale_request_retry_dedup(spark: SparkSession, source, output: str | None = None, checkpoint: str | None = None,
                             feed: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Collapse client retries in the request feed, read as a stream; keeps the first arrival of each request."""
    t = Tables.of(spark, source)
    root = output_dir(spark, "sale_request_retry_dedup", output)
    path = feed or f"{t.folder.rstrip('/')}/sale_requests.parquet"
    run_query(retry_groups(request_stream(spark, path, max_files_per_trigger)), root, "groups", checkpoint)
    schema = (
        "requested_at TIMESTAMP, order_id BIGINT, customer_id BIGINT, seller_id BIGINT, order_item_id BIGINT, "
        "product_id BIGINT, quantity INT, request_seq BIGINT, received_at TIMESTAMP, copies BIGINT"
    )
    latest = latest_versions(spark, root, "groups", RETRY_KEY, schema)
    return latest.select("request_seq", "requested_at", "received_at", *RETRY_KEY[1:], "copies")


SALE_REQUEST_RETRY_DEDUP_SQL = """
SELECT min(request_seq) AS request_seq, requested_at, arg_min(received_at, request_seq) AS received_at,
       order_id, customer_id, seller_id, order_item_id, product_id, quantity, count(*)::BIGINT AS copies
FROM sale_requests
GROUP BY requested_at, order_id, customer_id, seller_id, order_item_id, product_id, quantity
"""


# ---------------------------------------------------------------------------
def is_late(max_delay: str = LATE_AFTER) -> F.Column:
    return F.col("received_at") > F.col("requested_at") + F.expr(f"INTERVAL {max_delay}")


def hourly_counts(requests: DataFrame) -> DataFrame:
    """Requests and units per product and event-time hour (on-time requests only)."""
    return (
        requests.groupBy(F.window("requested_at", "1 hour").alias("w"), "product_id")
        .agg(F.count(F.lit(1)).alias("requests"), F.coalesce(F.sum("quantity"), F.lit(0)).cast("bigint").alias("units"))
        .select(F.col("w.start").alias("window_start"), "product_id", "requests", "units")
    )


def hourly_request_counts(spark: SparkSession, source, output: str | None = None, checkpoint: str | None = None,
                          feed: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Requests and units per product per event-time hour, setting aside requests over a day late.

    Late requests (received more than 24 hours after they were made) go to
    a side table.  Every on-time request is at most 24 hours older than
    any request received before it, so a 24-hour watermark on the event
    time never drops an on-time request, and an hour's window is final once
    the watermark passes its end.
    """
    t = Tables.of(spark, source)
    root = output_dir(spark, "hourly_request_counts", output)
    path = feed or f"{t.folder.rstrip('/')}/sale_requests.parquet"
    stream = request_stream(spark, path, max_files_per_trigger)
    late = stream.where(is_late())
    run_query(late, root, "late_requests", f"{checkpoint}_late" if checkpoint else None, mode="append")
    on_time = stream.where(~is_late()).withWatermark("requested_at", LATE_AFTER)
    run_query(hourly_counts(on_time), root, "hourly", checkpoint)
    schema = "window_start TIMESTAMP, product_id BIGINT, requests BIGINT, units BIGINT"
    return latest_versions(spark, root, "hourly", ["window_start", "product_id"], schema)


def late_requests(spark: SparkSession, output: str) -> DataFrame:
    """The requests that :func:`hourly_request_counts` set aside under ``output``, each once.

    Only committed micro-batches count; what a broken-off attempt left behind is not read.
    """
    paths = _committed(spark, output.rstrip("/"), "late_requests")
    rows = spark.read.parquet(*paths).drop("_batch") if paths else None
    return rows if rows is not None else spark.createDataFrame([], TABLES["sale_requests"].schema)


HOURLY_REQUEST_COUNTS_SQL = """
SELECT time_bucket(INTERVAL 1 HOUR, requested_at) AS window_start, product_id,
       count(*)::BIGINT AS requests, coalesce(sum(quantity), 0)::BIGINT AS units
FROM sale_requests
WHERE NOT (received_at > requested_at + INTERVAL 24 HOUR)
GROUP BY 1, 2
"""

FEEDS_SQL = {
    "sale_request_retry_dedup": SALE_REQUEST_RETRY_DEDUP_SQL,
    "hourly_request_counts": HOURLY_REQUEST_COUNTS_SQL,
}
FEEDS = {
    "sale_request_retry_dedup": sale_request_retry_dedup,
    "hourly_request_counts": hourly_request_counts,
}
