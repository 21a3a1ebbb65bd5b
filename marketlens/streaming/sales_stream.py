"""Recording sale requests continuously with Structured Streaming.

Requests are read as a file stream.  Each micro-batch is decided against
the store as left by all earlier committed micro-batches, and written as
its own committed folder (``batches/<batch id>``).  What a micro-batch reads
does not grow with the number of earlier ones:

- Stock levels are the starting levels minus everything sold so far, which
  each batch rewrites as one row per product.
- The order and line ids that earlier batches appended are stored by ranges of
  ids (``used/<column>/range=<n>``); a batch reads the ranges of its own ids.
- The outcomes of every ``MERGED_BATCHES`` batches are merged into one folder,
  so that readers of all outcomes open few files.

Spark's checkpoint records which input each batch id covered; a batch id
that is replayed after a restart finds its folder committed and is skipped,
so no request is lost or applied twice.  Late requests are decided when
they arrive, like any other.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from marketlens.plans.sales import (
    apply_sales,
    committed_attempt,
    decide_requests,
    path_exists,
    starting_levels,
    write_marker,
)
from marketlens.session import output_dir
from marketlens.sources.schemas import TABLES
from marketlens.sources.tables import Tables

LOW_STOCK_THRESHOLD = 20
#: Batches whose outcomes are merged into one folder.
MERGED_BATCHES = 50
#: Ids that share a folder of used ids. New ids mostly follow each other, so a batch touches few ranges.
RANGE_IDS = 1_000_000

OUTCOMES = "request_seq BIGINT, product_id BIGINT, status STRING, level_before BIGINT, stock_left BIGINT"
ALERTS = "request_seq BIGINT, product_id BIGINT, level_before BIGINT, level_after BIGINT"


def request_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The sale-request feed at ``path`` (a Parquet file or folder) as a streaming DataFrame."""
    return file_stream(spark, path, TABLES["sale_requests"].schema, max_files_per_trigger)


def file_stream(spark: SparkSession, path: str, schema: StructType, max_files_per_trigger: int | None = None) -> DataFrame:
    """The Parquet file or folder at ``path`` as a streaming DataFrame."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(p) and fs.getFileStatus(p).isFile():
        # A single file: watch its folder for files of that name only.
        reader = reader.option("pathGlobFilter", p.getName())
        path = p.getParent().toString()
    return reader.parquet(path)


def _batch_folder(root: str, batch_id: int) -> str:
    return f"{root}/batches/{batch_id:012d}"


def committed_folders(spark: SparkSession, base: str) -> dict[int, str]:
    """The committed folders under ``base``, by the number that names them."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(base)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = [s.getPath().getName() for s in fs.listStatus(path) if s.isDirectory()] if fs.exists(path) else []
    found = {int(name): committed_attempt(spark, f"{base}/{name}") for name in sorted(names)}
    return {number: attempt for number, attempt in found.items() if attempt}


def _stream_table(spark: SparkSession, root: str, table: str, schema: str) -> DataFrame:
    """``table`` of all committed micro-batches: merged ones, and those after the last merge."""
    merged = committed_folders(spark, f"{root}/merged")
    last = max(merged, default=-1)
    later = {n: attempt for n, attempt in committed_folders(spark, f"{root}/batches").items() if n > last}
    paths = [f"{attempt}/{table}" for attempt in (*merged.values(), *later.values())]
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def _merge_batches(spark: SparkSession, root: str, batch_id: int) -> None:
    """Merge the outcomes and alerts of the last batches, up to ``batch_id``, under its number."""
    target = f"{root}/merged/{batch_id:012d}"
    if path_exists(spark, f"{target}/_COMMITTED"):
        return
    attempt = f"{target}/attempt-{uuid.uuid4().hex}"
    numbers = range(batch_id - MERGED_BATCHES + 1, batch_id + 1)
    parts = [a for a in (committed_attempt(spark, _batch_folder(root, n)) for n in numbers) if a]
    for table, schema in (("outcomes", OUTCOMES), ("alerts", ALERTS)):
        spark.read.schema(schema).parquet(*[f"{part}/{table}" for part in parts]).coalesce(8).write.parquet(f"{attempt}/{table}")
    write_marker(spark, f"{target}/_COMMITTED", {"attempt": attempt})


def _store_used_ids(root: str, appended: DataFrame, batch_id: int) -> None:
    """Add a batch's new order and line ids to the ranges they fall in.

    A batch that is tried again finds the same ids, as its decisions are exact, so leftovers do no harm: only
    ids of earlier batches count as used.
    """
    for col in ("order_id", "order_item_id"):
        ids = appended.select(F.col(col).alias("id"), F.lit(batch_id).alias("batch"), F.floor(F.col(col) / RANGE_IDS).alias("range"))
        ids.repartition("range").write.partitionBy("range").mode("append").parquet(f"{root}/used/{col}")


def _used_ids(spark: SparkSession, root: str, col: str, requests: DataFrame, batch_id: int) -> DataFrame | None:
    """The ids that earlier batches appended, in the ranges that ``requests`` fall in."""
    ranges = requests.where(F.col(col).isNotNull()).select(F.floor(F.col(col) / RANGE_IDS).alias("range")).distinct()
    paths = [f"{root}/used/{col}/range={row.range}" for row in ranges.collect()]
    paths = [path for path in paths if path_exists(spark, path)]
    if not paths:
        return None
    used = spark.read.schema("id BIGINT, batch BIGINT").parquet(*paths)
    return used.where(F.col("batch") < batch_id).select(F.col("id").alias(col))


def _process_batch(t: Tables, root: str, batch: DataFrame, batch_id: int, threshold: int) -> None:
    spark = t.spark
    target = _batch_folder(root, batch_id)
    if not path_exists(spark, f"{target}/_COMMITTED"):
        _record_batch(t, root, batch, batch_id, threshold)
    if (batch_id + 1) % MERGED_BATCHES == 0:
        _merge_batches(spark, root, batch_id)


def _record_batch(t: Tables, root: str, batch: DataFrame, batch_id: int, threshold: int) -> None:
    spark = t.spark
    before = next((a for n in range(batch_id - 1, -1, -1) if (a := committed_attempt(spark, _batch_folder(root, n)))), None)
    sold_before = spark.read.parquet(f"{before}/sold_total") if before else None
    levels = starting_levels(t)
    if sold_before is not None:
        levels = levels.join(sold_before, "product_id", "left").select(
            "product_id", (F.col("level") - F.coalesce(F.col("sold"), F.lit(0))).alias("level")
        )
    requests = batch.checkpoint(eager=True)
    extra_orders, extra_items = (_used_ids(spark, root, c, requests, batch_id) for c in ("order_id", "order_item_id"))
    decisions = decide_requests(t, requests, levels, extra_orders, extra_items)

    def state_and_alerts(attempt: str, outcomes: DataFrame) -> None:
        batch_sold = (
            requests.join(outcomes.where(F.col("status") == "accepted").select("request_seq"), "request_seq", "left_semi")
            .groupBy("product_id")
            .agg(F.sum(F.col("quantity").cast("bigint")).alias("sold"))
        )
        total = batch_sold if sold_before is None else sold_before.unionByName(batch_sold)
        total.groupBy("product_id").agg(F.sum("sold").alias("sold")).write.parquet(f"{attempt}/sold_total")
        outcomes.where(
            (F.col("status") == "accepted") & (F.col("level_before") >= threshold) & (F.col("stock_left") < threshold)
        ).select("request_seq", "product_id", "level_before", F.col("stock_left").alias("level_after")).write.parquet(
            f"{attempt}/alerts"
        )
        _store_used_ids(root, spark.read.parquet(f"{attempt}/appended"), batch_id)

    apply_sales(_with_prior_sales(t, sold_before), _batch_folder(root, batch_id), decisions, requests, before_commit=state_and_alerts)


def _with_prior_sales(t: Tables, sold_before: DataFrame | None) -> Tables:
    """The store whose inventory already reflects earlier batches' sales."""
    if sold_before is None:
        return t
    inv = t.clean("inventory").join(sold_before, "product_id", "left").select(
        "inventory_id",
        "product_id",
        (F.col("stock").cast("bigint") - F.coalesce(F.col("sold"), F.lit(0))).cast("int").alias("stock"),
        "warehouse_id",
        "last_stock_date",
    )
    return t.replaced(inventory=inv)


def run_sales_stream(
    spark: SparkSession,
    source,
    feed: str | None = None,
    output: str | None = None,
    checkpoint: str | None = None,
    max_files_per_trigger: int | None = None,
    threshold: int = LOW_STOCK_THRESHOLD,
) -> str:
    """Process every request available in ``feed`` (default: the store's sale_requests) and stop.

    Returns the output folder.  Calling it again with the same ``output`` and
    ``checkpoint`` resumes where the last run stopped.
    """
    t = Tables.of(spark, source)
    root = output_dir(spark, "sale_stream", output)
    ckpt = checkpoint or f"{root}/_checkpoint"
    path = feed or f"{t.folder.rstrip('/')}/sale_requests.parquet"
    query = (
        request_stream(spark, path, max_files_per_trigger)
        .writeStream.foreachBatch(lambda df, bid: _process_batch(t, root, df, bid, threshold))
        .option("checkpointLocation", ckpt)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return root


def stream_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """Outcomes of all committed micro-batches."""
    return _stream_table(spark, root, "outcomes", OUTCOMES).select("request_seq", "status")


def stream_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Low-stock alerts of all committed micro-batches."""
    return _stream_table(spark, root, "alerts", ALERTS)


def sale_recording_stream(spark: SparkSession, source, output: str | None = None, checkpoint: str | None = None,
                          feed: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Record the sale-request feed as a stream; returns each request's outcome."""
    root = run_sales_stream(spark, source, feed, output, checkpoint, max_files_per_trigger)
    return stream_outcomes(spark, root)


def low_stock_alert_stream(spark: SparkSession, source, output: str | None = None, checkpoint: str | None = None,
                           feed: str | None = None, max_files_per_trigger: int | None = None,
                           threshold: int = LOW_STOCK_THRESHOLD) -> DataFrame:
    """Alert each time an accepted sale takes a product from ``threshold`` or more to below it."""
    root = run_sales_stream(spark, source, feed, output, checkpoint, max_files_per_trigger, threshold)
    return stream_alerts(spark, root)
