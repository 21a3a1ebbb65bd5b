"""Reports as their descriptions read, where the original SQL computes something else.

The original reports count lines where the text speaks of orders, merge
namesakes where it speaks of customers, and so on.  These variants compute
the described figure, each under its own name, leaving the originals as
they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.functions.columns import as_double, count_if, full_name, months_before, percentage
from marketlens.operators.ranking import global_rank
from marketlens.plans.common import DEFAULT_AS_OF, lines, order_lines, order_rollup, shipment_rollup
from marketlens.plans.reports import SQL_DISTINCT, state_category_sales
from marketlens.sources.tables import Tables


def _orders_with_revenue(t: Tables, columns: list[str]) -> DataFrame:
    """Distinct orders (chosen columns) with their line revenue, 0 without lines.

    Lines are summed per order on the order-id partitioning both sides
    already share, then left-joined, so orders without lines stay.
    """
    per_order = order_rollup(t).select("order_id", "rev")
    return t.clean("order_headers", columns).join(per_order, "order_id", "left").withColumn(
        "rev", F.coalesce(F.col("rev"), F.lit(0).cast("decimal(33,2)"))
    )


# ---------------------------------------------------------------------------
TOP_PRODUCTS_BY_UNITS_SQL = SQL_DISTINCT + """
SELECT p.product_id, p.product_name, sum(oi.quantity)::BIGINT AS units_sold,
       sum(oi.quantity * oi.price_per_unit)::DOUBLE AS total_revenue
FROM oi JOIN oh ON oi.order_id = oh.order_id JOIN products p ON oi.product_id = p.product_id
GROUP BY p.product_id, p.product_name
ORDER BY total_revenue DESC NULLS LAST, p.product_id
LIMIT 10
"""


def top_products_by_units(spark: SparkSession, source, n: int = 10) -> DataFrame:
    """The ``n`` products (by id) with the most revenue, with units sold."""
    t = Tables.of(spark, source)
    per_product = (
        lines(t)
        .join(t.raw("order_headers").select("order_id"), "order_id", "left_semi")
        .groupBy("product_id")
        .agg(F.sum("quantity").alias("units_sold"), F.sum("rev").alias("rev"))
        .join(t.clean("products").select("product_id", "product_name"), "product_id")
    )
    return (
        per_product.select(
            "product_id", "product_name", F.col("units_sold").cast("bigint"), as_double(F.col("rev")).alias("total_revenue")
        )
        .orderBy(F.col("total_revenue").desc_nulls_last(), "product_id")
        .limit(n)
    )


# ---------------------------------------------------------------------------
AVERAGE_ORDER_VALUE_PER_ORDER_SQL = SQL_DISTINCT + """
, r AS (SELECT order_id, sum(quantity * price_per_unit) AS rev FROM oi GROUP BY order_id)
SELECT cu.customer_id, coalesce(cu.first_name, '') || ' ' || coalesce(cu.last_name, '') AS full_name,
       count(*)::BIGINT AS order_count, coalesce(sum(r.rev), 0)::DOUBLE AS revenue,
       coalesce(sum(r.rev), 0)::DOUBLE / count(*) AS aov
FROM oh JOIN cu ON oh.customer_id = cu.customer_id LEFT JOIN r ON r.order_id = oh.order_id
GROUP BY 1, 2 HAVING count(*) > 5
"""


def average_order_value_per_order(spark: SparkSession, source, more_than: int = 5) -> DataFrame:
    """Average revenue per order for customers with more than ``more_than`` orders."""
    t = Tables.of(spark, source)
    per_customer = (
        _orders_with_revenue(t, ["order_id", "customer_id"])
        .groupBy("customer_id")
        .agg(F.count(F.lit(1)).alias("order_count"), F.sum("rev").alias("rev"))
        .where(F.col("order_count") > more_than)
    )
    return per_customer.join(t.clean("customers"), "customer_id").select(
        "customer_id",
        full_name().alias("full_name"),
        "order_count",
        as_double(F.col("rev")).alias("revenue"),
        (as_double(F.col("rev")) / F.col("order_count")).alias("aov"),
    )


# ---------------------------------------------------------------------------
MONTHLY_SALES_CALENDAR_LAG_SQL = SQL_DISTINCT + """
, m AS (
  SELECT year(oh.order_date) AS y, month(oh.order_date) AS m,
         round(sum(oi.quantity * oi.price_per_unit), 2) AS sale
  FROM oi JOIN oh ON oi.order_id = oh.order_id GROUP BY 1, 2
), cal AS (
  SELECT year(d)::INTEGER AS y, month(d)::INTEGER AS m
  FROM range(DATE '2023-06-01', DATE '2025-07-01', INTERVAL 1 MONTH) t(d)
), s AS (
  SELECT cal.y, cal.m, coalesce(m.sale, 0)::DOUBLE AS sale FROM cal LEFT JOIN m ON cal.y = m.y AND cal.m = m.m
)
SELECT y AS year, m AS month, sale AS current_month_sale,
       lag(sale) OVER (ORDER BY y, m) AS last_month_sale
FROM s QUALIFY (y, m) <> (2023, 6)
"""


def monthly_sales_calendar_lag(spark: SparkSession, source, as_of: str = DEFAULT_AS_OF, months: int = 24) -> DataFrame:
    """Revenue of each of the ``months`` calendar months to ``as_of``, beside the previous calendar month.

    Months without sales show 0.  The calendar is generated from the
    parameters (``months`` + 1 rows), not from the data.
    """
    t = Tables.of(spark, source)
    first = F.trunc(months_before(as_of, months), "month")
    end = F.trunc(F.to_date(F.lit(as_of)), "month")
    orders = t.clean("order_headers", ["order_id", "order_date"]).where(
        (F.col("order_date") >= first) & (F.col("order_date") < F.add_months(end, 1))
    )
    monthly = (
        order_lines(t, orders)
        .groupBy(F.trunc("order_date", "month").alias("month_start"))
        .agg(F.round(F.sum("rev"), 2).alias("sale"))
    )
    calendar = t.spark.range(1).select(F.explode(F.sequence(first, end, F.expr("interval 1 month"))).alias("month_start"))
    filled = calendar.join(F.broadcast(monthly), "month_start", "left").withColumn(
        "sale", as_double(F.coalesce(F.col("sale"), F.lit(0)))
    )
    w = Window.orderBy("month_start")
    return (
        filled.withColumn("last_month_sale", F.lag("sale").over(w))
        .where(F.col("month_start") > first)
        .select(
            F.year("month_start").alias("year"),
            F.month("month_start").alias("month"),
            F.col("sale").alias("current_month_sale"),
            "last_month_sale",
        )
        .orderBy("year", "month")
    )


# ---------------------------------------------------------------------------
WEAKEST_CATEGORY_PER_STATE_SQL = SQL_DISTINCT + """
SELECT state, category_id, category_name, total_sale FROM (
  SELECT cu.state, c.category_id, c.category_name,
         sum(oi.quantity * oi.price_per_unit)::DOUBLE AS total_sale,
         rank() OVER (PARTITION BY cu.state ORDER BY sum(oi.quantity * oi.price_per_unit) ASC NULLS LAST) AS r
  FROM oi JOIN oh ON oi.order_id = oh.order_id JOIN cu ON oh.customer_id = cu.customer_id
  JOIN products p ON oi.product_id = p.product_id JOIN product_categories c ON p.category_id = c.category_id
  GROUP BY cu.state, c.category_id, c.category_name
) x WHERE r = 1 AND total_sale IS NOT NULL
"""


def weakest_category_per_state(spark: SparkSession, source) -> DataFrame:
    """For each customer state, the category or categories with the lowest revenue."""
    t = Tables.of(spark, source)
    totals = state_category_sales(t).where(F.col("rev").isNotNull())
    w = Window.partitionBy("state").orderBy(F.col("rev").asc())
    return (
        totals.withColumn("r", F.rank().over(w))
        .where(F.col("r") == 1)
        .select("state", "category_id", "category_name", as_double(F.col("rev")).alias("total_sale"))
    )


# ---------------------------------------------------------------------------
CUSTOMER_LIFETIME_VALUE_BY_ID_SQL = SQL_DISTINCT + """
SELECT customer_id, full_name, lifetime_value,
       dense_rank() OVER (ORDER BY lifetime_value DESC)::INTEGER AS customer_rank
FROM (
  SELECT cu.customer_id, coalesce(cu.first_name, '') || ' ' || coalesce(cu.last_name, '') AS full_name,
         coalesce(sum(oi.quantity * oi.price_per_unit), 0)::DOUBLE AS lifetime_value
  FROM oi JOIN oh ON oi.order_id = oh.order_id JOIN cu ON oh.customer_id = cu.customer_id
  GROUP BY 1, 2
) s
"""


def customer_lifetime_value_by_id(spark: SparkSession, source) -> DataFrame:
    """Each customer (namesakes apart) with its revenue and dense rank by it."""
    t = Tables.of(spark, source)
    per_customer = (
        order_lines(t, order_columns=["order_id", "customer_id"])
        .groupBy("customer_id")
        .agg(F.coalesce(F.sum("rev"), F.lit(0)).alias("rev"))
        .join(t.clean("customers"), "customer_id")
        .select("customer_id", full_name().alias("full_name"), as_double(F.col("rev")).alias("lifetime_value"))
    )
    return global_rank(per_customer, "lifetime_value", "customer_rank", ascending=False)


# ---------------------------------------------------------------------------
PRODUCT_RETURN_RATES_TOP10_SQL = SQL_DISTINCT + """
, sh AS (
  SELECT order_id, bool_or(delivery_status = 'Returned') AS returned FROM shipments GROUP BY order_id
)
SELECT p.product_id, p.product_name,
       coalesce(sum(oi.quantity), 0)::BIGINT AS units_sold,
       coalesce(sum(oi.quantity) FILTER (WHERE sh.returned), 0)::BIGINT AS units_returned,
       CASE WHEN coalesce(sum(oi.quantity), 0) = 0 THEN NULL
            ELSE coalesce(sum(oi.quantity) FILTER (WHERE sh.returned), 0)::DOUBLE / sum(oi.quantity)::DOUBLE * 100 END
         AS return_rate
FROM oi JOIN oh ON oi.order_id = oh.order_id JOIN sh ON sh.order_id = oh.order_id
JOIN products p ON oi.product_id = p.product_id
GROUP BY p.product_id, p.product_name
ORDER BY units_returned DESC, p.product_id
LIMIT 10
"""


def product_return_rates_top10(spark: SparkSession, source, n: int = 10) -> DataFrame:
    """The ``n`` products with the most returned units, with units sold and the unit return rate.

    A line counts once however many shipments its order has; it is returned
    when any of them is marked 'Returned'.
    """
    t = Tables.of(spark, source)
    shipped = order_lines(t, order_columns=["order_id"]).join(shipment_rollup(t), "order_id")
    per_product = shipped.groupBy("product_id").agg(
        F.coalesce(F.sum("quantity"), F.lit(0)).alias("units_sold"),
        F.coalesce(F.sum(F.when(F.col("n_returned") > 0, F.col("quantity"))), F.lit(0)).alias("units_returned"),
    )
    return (
        per_product.join(t.clean("products").select("product_id", "product_name"), "product_id")
        .select(
            "product_id",
            "product_name",
            F.col("units_sold").cast("bigint"),
            F.col("units_returned").cast("bigint"),
            percentage(F.col("units_returned"), F.col("units_sold")).alias("return_rate"),
        )
        .orderBy(F.col("units_returned").desc(), "product_id")
        .limit(n)
    )


# ---------------------------------------------------------------------------
INACTIVE_SELLERS_TOTAL_SALES_SQL = SQL_DISTINCT + """
, r AS (SELECT order_id, sum(quantity * price_per_unit) AS rev FROM oi GROUP BY order_id)
SELECT s.seller_id, s.seller_name, max(oh.order_date) AS last_sale_date,
       coalesce(sum(r.rev), 0)::DOUBLE AS total_sales
FROM sellers s LEFT JOIN oh ON oh.seller_id = s.seller_id LEFT JOIN r ON r.order_id = oh.order_id
WHERE NOT EXISTS (SELECT 1 FROM order_headers x WHERE x.seller_id = s.seller_id
                  AND x.order_date >= DATE '2025-06-30' - INTERVAL 6 MONTH)
GROUP BY s.seller_id, s.seller_name
"""


def inactive_sellers_total_sales(spark: SparkSession, source, as_of: str = DEFAULT_AS_OF, months: int = 6) -> DataFrame:
    """Sellers without an order in the last ``months`` months, including those that never sold.

    Orders with no seller are ignored rather than emptying the result.
    """
    t = Tables.of(spark, source)
    cutoff = months_before(as_of, months)
    per_seller = (
        _orders_with_revenue(t, ["order_id", "seller_id", "order_date"])
        .where(F.col("seller_id").isNotNull())
        .groupBy("seller_id")
        .agg(
            F.max("order_date").alias("last_sale_date"),
            F.sum("rev").alias("rev"),
            count_if(F.col("order_date") >= cutoff).alias("recent"),
        )
    )
    return (
        t.clean("sellers")
        .join(per_seller, "seller_id", "left")
        .where(F.coalesce(F.col("recent"), F.lit(0)) == 0)
        .select(
            "seller_id",
            "seller_name",
            "last_sale_date",
            as_double(F.coalesce(F.col("rev"), F.lit(0))).alias("total_sales"),
        )
    )


# ---------------------------------------------------------------------------
CUSTOMER_SEGMENTS_BY_ORDERS_SQL = SQL_DISTINCT + """
SELECT cu.customer_id, coalesce(cu.first_name, '') || ' ' || coalesce(cu.last_name, '') AS full_name,
       count(*)::BIGINT AS order_count,
       count(*) FILTER (WHERE oh.order_status = 'returned')::BIGINT AS returned_orders,
       CASE WHEN count(*) FILTER (WHERE oh.order_status = 'returned') > 5 THEN 'Returning' ELSE 'New' END AS segment
FROM oh JOIN cu ON oh.customer_id = cu.customer_id
GROUP BY 1, 2
"""


def customer_segments_by_orders(
    spark: SparkSession, source, more_than: int = 5, returned_status: str = "returned"
) -> DataFrame:
    """Label each customer 'Returning' or 'New' by its number of returned orders."""
    t = Tables.of(spark, source)
    per_customer = (
        t.clean("order_headers", ["order_id", "customer_id", "order_status"])
        .groupBy("customer_id")
        .agg(F.count(F.lit(1)).alias("order_count"), count_if(F.col("order_status") == returned_status).alias("returned_orders"))
    )
    return per_customer.join(t.clean("customers"), "customer_id").select(
        "customer_id",
        full_name().alias("full_name"),
        "order_count",
        "returned_orders",
        F.when(F.col("returned_orders") > more_than, F.lit("Returning")).otherwise(F.lit("New")).alias("segment"),
    )


# ---------------------------------------------------------------------------
TOP_CUSTOMERS_BY_STATE_ORDERS_SQL = SQL_DISTINCT + """
, r AS (SELECT order_id, sum(quantity * price_per_unit) AS rev FROM oi GROUP BY order_id)
SELECT * FROM (
  SELECT cu.state, cu.customer_id, coalesce(cu.first_name, '') || ' ' || coalesce(cu.last_name, '') AS full_name,
         count(*)::BIGINT AS order_count, coalesce(sum(r.rev), 0)::DOUBLE AS total_sales,
         row_number() OVER (PARTITION BY cu.state ORDER BY count(*) DESC, coalesce(sum(r.rev), 0) DESC,
                            cu.customer_id)::INTEGER AS position
  FROM oh JOIN cu ON oh.customer_id = cu.customer_id LEFT JOIN r ON r.order_id = oh.order_id
  GROUP BY cu.state, cu.customer_id, 3
) x WHERE position <= 5
"""


def top_customers_by_state_orders(spark: SparkSession, source, n: int = 5) -> DataFrame:
    """Per state, the ``n`` customers (by id) with the most orders."""
    t = Tables.of(spark, source)
    per_customer = (
        _orders_with_revenue(t, ["order_id", "customer_id"])
        .groupBy("customer_id")
        .agg(F.count(F.lit(1)).alias("order_count"), F.sum("rev").alias("rev"))
        .join(t.clean("customers"), "customer_id")
    )
    w = Window.partitionBy("state").orderBy(F.col("order_count").desc(), F.col("rev").desc(), F.col("customer_id"))
    return (
        per_customer.withColumn("position", F.row_number().over(w))
        .where(F.col("position") <= n)
        .select(
            "state",
            "customer_id",
            full_name().alias("full_name"),
            "order_count",
            as_double(F.col("rev")).alias("total_sales"),
            F.col("position").cast("int"),
        )
    )


# ---------------------------------------------------------------------------
REVENUE_DECLINE_LARGEST_SQL = SQL_DISTINCT + """
, y AS (
  SELECT oi.product_id,
         sum(oi.quantity * oi.price_per_unit) FILTER (WHERE year(oh.order_date) = 2022) AS base,
         coalesce(sum(oi.quantity * oi.price_per_unit) FILTER (WHERE year(oh.order_date) = 2023), 0) AS later
  FROM oi JOIN oh ON oi.order_id = oh.order_id JOIN products p ON oi.product_id = p.product_id
  GROUP BY oi.product_id
)
SELECT y.product_id, p.product_name, c.category_name, base::DOUBLE AS base_revenue, later::DOUBLE AS later_revenue,
       (base - later)::DOUBLE / base::DOUBLE * 100 AS decline_ratio
FROM y JOIN products p ON y.product_id = p.product_id
LEFT JOIN product_categories c ON p.category_id = c.category_id
WHERE base > 0 AND later < base
ORDER BY decline_ratio DESC, y.product_id
LIMIT 10
"""


def revenue_decline_largest(spark: SparkSession, source, base_year: int = 2022, year: int = 2023, n: int = 10) -> DataFrame:
    """The ``n`` products with the largest relative revenue fall, with product and category names."""
    t = Tables.of(spark, source)
    lo, hi = min(base_year, year), max(base_year, year)
    orders = t.clean("order_headers", ["order_id", "order_date"]).where(
        (F.col("order_date") >= F.lit(f"{lo}-01-01").cast("date")) & (F.col("order_date") < F.lit(f"{hi + 1}-01-01").cast("date"))
    )
    yr = F.year("order_date")
    per_product = (
        order_lines(t, orders)
        .groupBy("product_id")
        .agg(F.sum(F.when(yr == base_year, F.col("rev"))).alias("base"), F.sum(F.when(yr == year, F.col("rev"))).alias("later"))
        .withColumn("later", F.coalesce(F.col("later"), F.lit(0)))
        .where((F.col("base") > 0) & (F.col("later") < F.col("base")))
    )
    products = t.clean("products").select("product_id", "product_name", "category_id")
    ratio = as_double(F.col("base") - F.col("later")) / as_double(F.col("base")) * 100
    top = (
        per_product.join(products, "product_id")
        .select("product_id", "product_name", "category_id", "base", "later", ratio.alias("decline_ratio"))
        .orderBy(F.col("decline_ratio").desc(), "product_id")
        .limit(n)
    )
    return top.join(F.broadcast(t.clean("product_categories")), "category_id", "left").select(
        "product_id",
        "product_name",
        "category_name",
        as_double(F.col("base")).alias("base_revenue"),
        as_double(F.col("later")).alias("later_revenue"),
        "decline_ratio",
    )


VARIANTS = {
    "top_products_by_units": top_products_by_units,
    "average_order_value_per_order": average_order_value_per_order,
    "monthly_sales_calendar_lag": monthly_sales_calendar_lag,
    "weakest_category_per_state": weakest_category_per_state,
    "customer_lifetime_value_by_id": customer_lifetime_value_by_id,
    "product_return_rates_top10": product_return_rates_top10,
    "inactive_sellers_total_sales": inactive_sellers_total_sales,
    "customer_segments_by_orders": customer_segments_by_orders,
    "top_customers_by_state_orders": top_customers_by_state_orders,
    "revenue_decline_largest": revenue_decline_largest,
}

VARIANT_SQL = {
    "top_products_by_units": TOP_PRODUCTS_BY_UNITS_SQL,
    "average_order_value_per_order": AVERAGE_ORDER_VALUE_PER_ORDER_SQL,
    "monthly_sales_calendar_lag": MONTHLY_SALES_CALENDAR_LAG_SQL,
    "weakest_category_per_state": WEAKEST_CATEGORY_PER_STATE_SQL,
    "customer_lifetime_value_by_id": CUSTOMER_LIFETIME_VALUE_BY_ID_SQL,
    "product_return_rates_top10": PRODUCT_RETURN_RATES_TOP10_SQL,
    "inactive_sellers_total_sales": INACTIVE_SELLERS_TOTAL_SALES_SQL,
    "customer_segments_by_orders": CUSTOMER_SEGMENTS_BY_ORDERS_SQL,
    "top_customers_by_state_orders": TOP_CUSTOMERS_BY_STATE_ORDERS_SQL,
    "revenue_decline_largest": REVENUE_DECLINE_LARGEST_SQL,
}
