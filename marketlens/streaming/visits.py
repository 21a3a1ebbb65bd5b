"""Grouping events into visits as they stream in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.session import output_dir
from marketlens.sources.schemas import SIDE_TABLES
from marketlens.sources.tables import Tables
from marketlens.streaming.feeds import latest_table, run_query
from marketlens.streaming.sales_stream import file_stream

SESSIONS = (
    "user_id BIGINT, session_start TIMESTAMP_NTZ, session_end TIMESTAMP_NTZ, events BIGINT, purchases BIGINT, purchase_value DOUBLE"
)


def sessions(events: DataFrame, minutes: int = 30) -> DataFrame:
    """Visits of each user: events linked by steps of at most ``minutes``. Works on streams and tables alike."""
    rows = events.where("ts IS NOT NULL AND user_id IS NOT NULL").dropDuplicates()
    window = F.session_window("ts", f"{minutes} minutes").alias("w")  # steps of exactly the gap are joined too
    bought = F.col("event_type") == "purchase"
    return rows.groupBy("user_id", window).agg(
        F.min("ts").alias("session_start"),
        F.max("ts").alias("session_end"),
        F.count("*").alias("events"),
        F.count(F.when(bought, 1)).alias("purchases"),
        F.coalesce(F.sum(F.when(bought, F.col("value"))), F.lit(0.0)).alias("purchase_value"),
    ).drop("w")


def event_sessions(spark: SparkSession, source, output: str | None = None, checkpoint: str | None = None,
                   feed: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Group the event feed, read as a stream, into visits; returns all visits after what has arrived.

    No event is dropped as late: the state keeps every visit, on disk, and a late event can extend one or
    merge two.  Each micro-batch stores the whole table anew, and readers take the last one.
    """
    t = Tables.of(spark, source)
    root = output_dir(spark, "event_sessions", output)
    stream = file_stream(spark, feed or f"{t.folder.rstrip('/')}/events.parquet", SIDE_TABLES["events"].schema, max_files_per_trigger)
    run_query(sessions(stream), root, "sessions", checkpoint, mode="complete")
    return latest_table(spark, root, "sessions", SESSIONS)
