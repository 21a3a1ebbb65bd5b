"""What customers did over time: earlier orders, ways of an order, visits that end in a purchase."""

from __future__ import annotations

import sys
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from marketlens.functions.columns import utc_date
from marketlens.plans.sales import decide_requests
from marketlens.sources.tables import Tables

# Ship this module's code with the tasks, so Python workers need not have
# the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

REQUEST_BUYER_HISTORY_SQL = """
WITH o AS (SELECT DISTINCT * FROM order_headers),
r AS (SELECT request_seq, customer_id, (requested_at AT TIME ZONE 'UTC')::DATE AS day FROM sale_requests)
SELECT r.request_seq, any_value(r.customer_id) AS customer_id, count(o.order_date)::BIGINT AS earlier_orders,
       arg_max(o.order_id, (o.order_date, o.order_id)) AS last_order_id, max(o.order_date) AS last_order_date,
       (any_value(r.day) - max(o.order_date))::INTEGER AS days_since
FROM r LEFT JOIN o ON o.customer_id = r.customer_id AND o.order_date < r.day
GROUP BY r.request_seq
"""


def request_buyer_history(spark: SparkSession, source) -> DataFrame:
    """Beside each sale request, what its customer had ordered before that day.

    Orders and requests are first reduced to one row per customer and day.  However many orders a customer
    has, the days are few, so the running totals over them are small; each request then looks up its day.
    """
    t = Tables.of(spark, source)
    day = F.struct(F.col("order_date").alias("date"), "order_id")
    orders = t.clean("order_headers", by_key=True).where("customer_id IS NOT NULL AND order_date IS NOT NULL")
    orders = orders.groupBy("customer_id", F.col("order_date").alias("day")).agg(F.count("*").alias("n"), F.max(day).alias("last"))
    requests = t.raw("sale_requests").select("request_seq", "customer_id", utc_date(F.col("requested_at")).alias("day"))
    asked = requests.where("customer_id IS NOT NULL").select("customer_id", "day").distinct()
    days = orders.unionByName(asked, allowMissingColumns=True).groupBy("customer_id", "day").agg(F.sum("n").alias("n"), F.max("last").alias("last"))
    before = Window.partitionBy("customer_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    known = days.select("customer_id", "day", F.sum("n").over(before).alias("n"), F.max("last").over(before).alias("last"))
    return requests.join(known, ["customer_id", "day"], "left").select(
        "request_seq",
        "customer_id",
        F.coalesce("n", F.lit(0)).cast("bigint").alias("earlier_orders"),
        F.col("last.order_id").alias("last_order_id"),
        F.col("last.date").alias("last_order_date"),
        F.datediff("day", "last.date").alias("days_since"),
    )


# ---------------------------------------------------------------------------
ORDER_PATH_COUNTS_SQL = """
WITH o AS (SELECT *, row_number() OVER () AS n FROM (SELECT DISTINCT * FROM order_headers)),
p AS (SELECT DISTINCT * FROM payments), s AS (SELECT DISTINCT * FROM shipments),
steps AS (
  SELECT n, order_date AS day, 0 AS kind, 0 AS id, 'ordered' AS step FROM o
  UNION ALL SELECT n, payment_date, 1, payment_id, 'payment ' || coalesce(payment_status, '?') FROM o JOIN p USING (order_id)
  UNION ALL SELECT n, shipping_date, 2, 0, 'shipped' FROM o JOIN s USING (order_id)
  UNION ALL SELECT n, return_date, 3, 0, 'returned' FROM o JOIN s USING (order_id)
), paths AS (
  SELECT n, string_agg(step, ' > ' ORDER BY day, kind, id) AS path, max(day) - min(day) AS days
  FROM steps WHERE day IS NOT NULL GROUP BY n
)
SELECT coalesce(path, '') AS path, count(*)::BIGINT AS orders, avg(days) AS avg_days
FROM o LEFT JOIN paths USING (n) GROUP BY 1
"""


def order_path_counts(spark: SparkSession, source) -> DataFrame:
    """The ways orders take from purchase over payment and shipping to return: how many, and how long.

    Payments and shipments are gathered per order id, which all three tables are shuffled on once.
    """
    t = Tables.of(spark, source)

    def step(day: str, kind: int, id_column, name) -> F.Column:
        return F.struct(F.col(day).alias("day"), F.lit(kind).alias("kind"), id_column.cast("bigint").alias("id"), name.alias("name"))

    status = F.concat(F.lit("payment "), F.coalesce("payment_status", F.lit("?")))
    payments = t.clean("payments").select("order_id", step("payment_date", 1, F.col("payment_id"), status).alias("step"))
    shipments = t.clean("shipments")
    moves = [shipments.select("order_id", step(day, kind, F.lit(0), F.lit(name)).alias("step"))
             for day, kind, name in (("shipping_date", 2, "shipped"), ("return_date", 3, "returned"))]
    later = payments.unionAll(moves[0]).unionAll(moves[1]).where("order_id IS NOT NULL AND step.day IS NOT NULL")
    later = later.groupBy("order_id").agg(F.collect_list("step").alias("later"))
    ordered = F.array(step("order_date", 0, F.lit(0), F.lit("ordered")))
    steps = F.concat(F.when(F.col("order_date").isNotNull(), ordered).otherwise(F.slice(ordered, 1, 0)), F.coalesce("later", F.slice(ordered, 1, 0)))
    paths = t.clean("order_headers").join(later, "order_id", "left").select(F.sort_array(steps).alias("steps"))
    days = F.datediff(F.get("steps", F.size("steps") - 1)["day"], F.get("steps", F.lit(0))["day"])
    return (
        paths.select(F.array_join(F.transform("steps", lambda s: s["name"]), " > ").alias("path"), days.alias("days"))
        .groupBy("path")
        .agg(F.count("*").alias("orders"), F.avg("days").alias("avg_days"))
    )


# ---------------------------------------------------------------------------
def stockout_losses(spark: SparkSession, source) -> DataFrame:
    """Per product, the wishes to buy that could not be met from stock.

    Requests equal in all but their sequence number and arrival are retries of one wish.  It is lost if none
    was accepted and the first one found too little stock.
    """
    t = Tables.of(spark, source)
    wish = ["requested_at", "order_id", "customer_id", "seller_id", "order_item_id", "product_id", "quantity"]
    requests = t.raw("sale_requests").join(decide_requests(t).select("request_seq", "status"), "request_seq")
    wishes = requests.groupBy(*wish).agg(
        F.min_by("status", "request_seq").alias("first"), F.max(F.col("status") == "accepted").alias("met")
    )
    lost = wishes.where("first = 'insufficient_stock' AND NOT met").groupBy("product_id").agg(
        F.count("*").alias("lost_requests"),
        F.coalesce(F.sum("quantity"), F.lit(0)).cast("bigint").alias("lost_units"),
        F.min("requested_at").alias("first_lost_at"),
    )
    return lost.join(t.clean("products").select("product_id", "price"), "product_id").select(
        "product_id", "lost_requests", "lost_units", (F.col("lost_units") * F.col("price")).cast("double").alias("lost_revenue"), "first_lost_at"
    )


# ---------------------------------------------------------------------------
FUNNEL_SCHEMA = "user_id BIGINT, viewed_at TIMESTAMP_NTZ, clicked_at TIMESTAMP_NTZ, purchased_at TIMESTAMP_NTZ"


def _runs(batches: Iterator[pd.DataFrame], limit: pd.Timedelta) -> Iterator[pd.DataFrame]:
    """Follow events sorted by user and time; only the current run is remembered."""
    user = viewed = clicked = ended = None
    for pdf in batches:
        found = []
        for who, at, kind in zip(pdf["user_id"], pdf["ts"], pdf["event_type"]):
            if viewed is not None and (who != user or at > viewed + limit):
                found.append((user, viewed, clicked, None))
                viewed, ended = None, viewed + limit
            if who != user:
                user, ended = who, None
            if viewed is None:
                if kind == "view" and (ended is None or at > ended):
                    viewed, clicked = at, None
            elif kind == "click" and clicked is None and at > viewed:
                clicked = at
            elif kind == "purchase" and clicked is not None and at > clicked:
                found.append((user, viewed, clicked, at))
                viewed, ended = None, at
        yield _run_rows(found)
    yield _run_rows([] if viewed is None else [(user, viewed, clicked, None)])


def _run_rows(found: list[tuple]) -> pd.DataFrame:
    times = ["viewed_at", "clicked_at", "purchased_at"]
    return pd.DataFrame(found, columns=["user_id", *times]).astype(dict.fromkeys(times, "datetime64[us]"))


def purchase_funnel(spark: SparkSession, source, hours: int = 72) -> DataFrame:
    """Each user's runs from a view over a click to a purchase, every step within ``hours`` of the view.

    Steps must follow each other in time.  A run ends at its purchase or when its time is over, and the next
    starts with the first view after that.  Users are followed in parallel, with one run of each in memory.
    """
    events = Tables.of(spark, source).raw("events").select("user_id", "ts", "event_type")
    events = events.where("user_id IS NOT NULL AND ts IS NOT NULL AND event_type IN ('view', 'click', 'purchase')").distinct()
    ordered = events.repartition("user_id").sortWithinPartitions("user_id", "ts")
    limit = pd.Timedelta(hours=hours)
    return ordered.mapInPandas(lambda batches: _runs(batches, limit), FUNNEL_SCHEMA)


JOURNEYS = {
    "request_buyer_history": request_buyer_history,
    "order_path_counts": order_path_counts,
    "stockout_losses": stockout_losses,
    "purchase_funnel": purchase_funnel,
}
JOURNEYS_SQL = {
    "request_buyer_history": REQUEST_BUYER_HISTORY_SQL,
    "order_path_counts": ORDER_PATH_COUNTS_SQL,
}
