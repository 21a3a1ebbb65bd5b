"""The history of records that come as full extracts: which values held from when to when."""

from __future__ import annotations

import datetime
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.plans.sales import write_marker
from marketlens.streaming.sales_stream import committed_folders


def _applied(spark: SparkSession, root: str) -> dict[int, str]:
    """Stored versions by the day of their extract, as a number like 20250131."""
    return dict(sorted(committed_folders(spark, f"{root}/extracts").items()))


def apply_extract(extract: DataFrame, root: str, day: datetime.date) -> None:
    """Apply the full extract of ``day`` to the history stored under ``root``.

    A record that is in the history with equal values in all columns (NULL equals NULL) goes on; what is not in
    the extract ends, and what is new begins.  Only records that still hold are read and written; ended ones
    stay where they are.  Applying an extract again changes nothing; one older than the last is refused.
    """
    spark = extract.sparkSession
    number = int(day.strftime("%Y%m%d"))
    applied = _applied(spark, root)
    if number in applied:
        return
    if applied and max(applied) > number:
        raise ValueError(f"an extract of a later day than {day} has been applied already")
    columns = extract.columns
    rows = extract.select("*", F.lit(None).cast("date").alias("valid_from"), F.lit(True).alias("held"))
    if applied:
        before = spark.read.parquet(f"{applied[max(applied)]}/rows").where("valid_to IS NULL")
        rows = rows.unionByName(before.select(*columns, "valid_from", F.lit(False).alias("held")))
    merged = rows.groupBy(*columns).agg(F.min("valid_from").alias("valid_from"), F.max("held").alias("held"))
    today = F.lit(day)
    target = f"{root}/extracts/{number}"
    attempt = f"{target}/attempt-{uuid.uuid4().hex}"
    merged.select(*columns, F.coalesce("valid_from", today).alias("valid_from"), F.when(~F.col("held"), today).alias("valid_to")).write.parquet(
        f"{attempt}/rows"
    )
    write_marker(spark, f"{target}/_COMMITTED", {"attempt": attempt})


def read_history(spark: SparkSession, root: str) -> DataFrame:
    """All records with ``valid_from`` and ``valid_to``, the day they ended or NULL."""
    folders = list(_applied(spark, root).values())
    last = spark.read.parquet(f"{folders[-1]}/rows")
    return spark.read.parquet(*[f"{folder}/rows" for folder in folders]).where("valid_to IS NOT NULL").union(last.where("valid_to IS NULL"))


def read_state(spark: SparkSession, root: str, day: datetime.date) -> DataFrame:
    """The records as they were on ``day``."""
    rows = read_history(spark, root).where((F.col("valid_from") <= F.lit(day)) & (F.col("valid_to").isNull() | (F.col("valid_to") > F.lit(day))))
    return rows.drop("valid_from", "valid_to")
