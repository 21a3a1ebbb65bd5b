"""Buyers and order values of any date range, from small stored summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.plans.common import order_rollup
from marketlens.session import output_dir
from marketlens.sources.tables import Tables

#: Sizes of the sketches: about 0.8% of error in buyers, and 0.7% in the rank of a value.
BUYER_BITS, VALUE_ITEMS = 14, 400


def store_daily_summaries(t: Tables, path: str) -> DataFrame:
    """Store one row per order date: the number of orders, and sketches of their buyers and values."""
    values = order_rollup(t).select("order_id", F.col("rev").cast("double").alias("value"))
    orders = t.clean("order_headers").where("order_date IS NOT NULL").join(values, "order_id", "left")
    orders.groupBy("order_date").agg(
        F.count("*").alias("orders"),
        F.hll_sketch_agg("customer_id", BUYER_BITS).alias("buyers"),
        F.kll_sketch_agg_double("value", VALUE_ITEMS).alias("values"),
    ).write.parquet(path)
    return t.spark.read.parquet(path)


def range_figures(summaries: DataFrame, ranges: DataFrame) -> DataFrame:
    """Orders, estimated buyers and estimated median value of each of ``ranges(first_day, last_day)``."""
    inside = F.col("order_date").between(F.col("first_day"), F.col("last_day"))
    merged = ranges.join(F.broadcast(summaries), inside, "left").groupBy("first_day", "last_day").agg(
        F.coalesce(F.sum("orders"), F.lit(0)).alias("orders"),
        F.hll_union_agg("buyers").alias("buyers"),
        F.kll_merge_agg_double("values", VALUE_ITEMS).alias("values"),
    )
    median = F.when(F.kll_sketch_get_n_double("values") > 0, F.kll_sketch_get_quantile_double("values", F.lit(0.5)))
    return merged.select(
        "first_day", "last_day", "orders", F.coalesce(F.hll_sketch_estimate("buyers"), F.lit(0)).alias("buyers"), median.alias("median_value")
    )


def date_range_buyers(spark: SparkSession, source, output: str | None = None, first: str = "2021-01-01", last: str = "2025-06-30") -> DataFrame:
    """Figures of every range of whole months between two dates, answered from daily summaries alone.

    The summaries are stored under ``output`` and have one small row per day, however many orders there are.
    Days are first merged into months, as all ranges consist of these.
    """
    path = f"{output_dir(spark, 'date_range_buyers', output)}/daily"
    daily = store_daily_summaries(Tables.of(spark, source), path)
    monthly = daily.groupBy(F.trunc("order_date", "month").alias("order_date")).agg(
        F.sum("orders").alias("orders"),
        F.hll_union_agg("buyers").alias("buyers"),
        F.kll_merge_agg_double("values", VALUE_ITEMS).alias("values"),
    )
    month = F.explode(F.sequence(F.to_date(F.lit(first)), F.to_date(F.lit(last)), F.expr("INTERVAL 1 MONTH")))
    starts = spark.range(1).select(month.alias("first_day"))
    ends = starts.select(F.last_day("first_day").alias("last_day"))
    return range_figures(monthly, starts.join(F.broadcast(ends), F.col("first_day") <= F.col("last_day")))
