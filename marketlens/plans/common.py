"""Building blocks shared by the reports.

Line tables are de-duplicated on ``order_id``, so joining them to orders
(also clustered on ``order_id``) needs no further exchange.  Reports that
group by a customer, seller or product first aggregate at that key and only
then join the dimension, so a hot key is combined map-side instead of being
shuffled row by row through a join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions.columns import line_revenue
from marketlens.sources.tables import Tables

# The extract ends on this date; date-relative reports default to it.
DEFAULT_AS_OF = "2025-06-30"


def lines(t: Tables, by_key: bool = False) -> DataFrame:
    """Distinct order lines with their revenue ``rev`` (DECIMAL, NULL-able).

    ``by_key`` spreads them on the line id, for jobs that do not join orders.
    """
    return t.clean("order_items", by_key=by_key).withColumn("rev", line_revenue())


def order_lines(t: Tables, orders: DataFrame | None = None, order_columns: list[str] | None = None) -> DataFrame:
    """Distinct lines whose order exists, with the order's columns.

    ``order_columns`` (which must include ``order_id``) limits the order
    columns read; ``orders`` replaces the orders outright (e.g. a filtered set).
    Where the lines are stored with their orders, these rows are read instead.
    """
    if orders is None and t.order_lines is not None:
        return t.order_lines.drop("n_ship", "n_returned").withColumn("rev", line_revenue())
    o = t.clean("order_headers", order_columns) if orders is None else orders
    return lines(t).join(o, "order_id")


def order_rollup(t: Tables) -> DataFrame:
    """Per order id: line count, non-NULL revenue count, revenue and units."""
    return lines(t).groupBy("order_id").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.sum("rev").alias("rev"),
        F.count("rev").alias("n_rev"),
        F.sum("quantity").alias("units"),
    )


def shipment_rollup(t: Tables) -> DataFrame:
    """Per order id: number of shipments and of shipments marked 'Returned'."""
    return t.clean("shipments").where(F.col("order_id").isNotNull()).groupBy("order_id").agg(
        F.count(F.lit(1)).alias("n_ship"),
        F.count(F.when(F.col("delivery_status") == "Returned", F.lit(1))).alias("n_returned"),
    )


def shipped_lines(t: Tables, order_columns: list[str]) -> DataFrame:
    """Distinct lines whose order has shipments, with the order's columns and its counts of :func:`shipment_rollup`."""
    if t.order_lines is not None:
        return t.order_lines.where(F.col("n_ship").isNotNull()).withColumn("rev", line_revenue())
    return order_lines(t, order_columns=order_columns).join(shipment_rollup(t), "order_id")
