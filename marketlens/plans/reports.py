"""The eighteen business reports over orders, lines, customers and stock.

Each report is ``name(spark, source, **params) -> DataFrame``.  Beside each
one sits a DuckDB SQL statement over the same tables stating what the report
returns; the tests compare the two.  Money is summed as DECIMAL and returned
as DOUBLE.

Functions marked ``kept_sums`` hold the part of a report that reads orders and
lines.  Its result can be stored and grown with new sales (see
:mod:`marketlens.plans.refresh`); the report then starts from there.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.functions.columns import as_double, count_if, day_first_date, full_name, months_before, percentage
from marketlens.operators.antijoin import not_in
from marketlens.operators.kept_sums import kept_sums
from marketlens.operators.ranking import global_rank
from marketlens.plans.common import DEFAULT_AS_OF, lines, order_lines, order_rollup, shipped_lines
from marketlens.sources.tables import Tables

# Common table expressions for the SQL statements: distinct rows of the
# tables that carry exact repeats.
SQL_DISTINCT = """
WITH oh AS (SELECT DISTINCT * FROM order_headers),
     oi AS (SELECT DISTINCT * FROM order_items),
     cu AS (SELECT DISTINCT * FROM customers)
"""


@kept_sums("customer_id", line_count=F.sum, rev=F.sum, returned_lines=F.sum)
def customer_totals(t: Tables, returned_status: str = "returned") -> DataFrame:
    """Per customer id with lines: line count, revenue, returned-status lines."""
    return order_lines(t, order_columns=["order_id", "customer_id", "order_status"]).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("line_count"),
        F.sum("rev").alias("rev"),
        count_if(F.col("order_status") == returned_status).alias("returned_lines"),
    )


@kept_sums("product_id", of_matched=False, rev=F.sum, units=F.sum, n_rev=F.sum)
def product_line_totals(t: Tables) -> DataFrame:
    """Per product id, over all lines with or without an order: revenue, and units and number of lines that have one."""
    return lines(t, by_key=True).groupBy("product_id").agg(
        F.sum("rev").alias("rev"),
        F.sum(F.when(F.col("rev").isNotNull(), F.col("quantity"))).alias("units"),
        F.count("rev").alias("n_rev"),
    )


@kept_sums("seller_id", rev=F.sum, last_sale_date=F.max, largest=F.max)
def seller_line_totals(t: Tables) -> DataFrame:
    """Per seller id with lines: revenue, last order date and largest line."""
    return order_lines(t, order_columns=["order_id", "seller_id", "order_date"]).groupBy("seller_id").agg(
        F.sum("rev").alias("rev"), F.max("order_date").alias("last_sale_date"), F.max("rev").alias("largest")
    )


# ---------------------------------------------------------------------------
TOP_PRODUCTS_SQL = SQL_DISTINCT + """
SELECT p.product_name, count(*)::BIGINT AS line_count,
       sum(oi.quantity * oi.price_per_unit)::DOUBLE AS total_revenue
FROM oi JOIN oh ON oi.order_id = oh.order_id JOIN products p ON oi.product_id = p.product_id
GROUP BY p.product_name
ORDER BY total_revenue DESC NULLS FIRST, p.product_name ASC NULLS LAST
LIMIT 10
"""


@kept_sums("product_id", n=F.sum, rev=F.sum)
def ordered_product_totals(t: Tables) -> DataFrame:
    """Per product id: lines of existing orders and their revenue."""
    return order_lines(t, order_columns=["order_id"]).groupBy("product_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("rev").alias("rev")
    )


def top_products(spark: SparkSession, source, n: int = 10) -> DataFrame:
    """The ``n`` product names with the highest line revenue, and their line counts.

    Products sharing a name merge.  Lines count only when their order and
    product exist.  Ties go to the smaller name.
    """
    t = Tables.of(spark, source)
    named = ordered_product_totals(t).join(t.clean("products").select("product_id", "product_name"), "product_id")
    return (
        named.groupBy("product_name")
        .agg(F.sum("n").alias("line_count"), as_double(F.sum("rev")).alias("total_revenue"))
        .orderBy(F.col("total_revenue").desc_nulls_first(), F.col("product_name").asc_nulls_last())
        .limit(n)
    )


# ---------------------------------------------------------------------------
CATEGORY_REVENUE_SQL = SQL_DISTINCT + """
SELECT c.category_id, c.category_name,
       sum(oi.quantity * oi.price_per_unit)::DOUBLE AS total_sale,
       sum(oi.quantity * oi.price_per_unit)::DOUBLE
         / (SELECT sum(quantity * price_per_unit) FROM oi)::DOUBLE * 100 AS contribution
FROM oi JOIN products p ON oi.product_id = p.product_id
JOIN product_categories c ON p.category_id = c.category_id
GROUP BY c.category_id, c.category_name
ORDER BY c.category_id
"""


def category_revenue(spark: SparkSession, source) -> DataFrame:
    """Revenue per category and its share of the revenue of all distinct lines."""
    t = Tables.of(spark, source)
    per_product = product_line_totals(t).select("product_id", "rev")
    # The category table has a fixed, small number of rows.
    categories = F.broadcast(t.clean("product_categories").withColumn("known", F.lit(True)))
    per_category = (
        per_product.join(t.clean("products").select("product_id", "category_id"), "product_id", "left")
        .join(categories, "category_id", "left")
        .groupBy(F.when(F.col("known"), F.col("category_id")).alias("category_id"), "category_name", "known")
        .agg(F.sum("rev").alias("rev"))
    )
    # One row per category is left, and one for lines of no known category, which count in the total only.
    return (
        per_category.withColumn("all_rev", F.sum("rev").over(Window.partitionBy()))
        .where("known")
        .select(
            "category_id",
            "category_name",
            as_double(F.col("rev")).alias("total_sale"),
            percentage(F.col("rev"), F.col("all_rev")).alias("contribution"),
        )
        .orderBy("category_id")
    )


# ---------------------------------------------------------------------------
AVERAGE_ORDER_VALUE_SQL = SQL_DISTINCT + """
SELECT cu.customer_id,
       coalesce(cu.first_name, '') || ' ' || coalesce(cu.last_name, '') AS full_name,
       sum(oi.quantity * oi.price_per_unit)::DOUBLE / count(*) AS aov,
       count(*)::BIGINT AS line_count
FROM oi JOIN oh ON oi.order_id = oh.order_id JOIN cu ON oh.customer_id = cu.customer_id
GROUP BY 1, 2
HAVING count(*) > 5
"""


def average_order_value(spark: SparkSession, source, more_than: int = 5) -> DataFrame:
    """Average revenue per line for customers with more than ``more_than`` lines."""
    t = Tables.of(spark, source)
    totals = customer_totals(t).where(F.col("line_count") > more_than)
    return totals.join(t.clean("customers"), "customer_id").select(
        "customer_id",
        full_name().alias("full_name"),
        (as_double(F.col("rev")) / F.col("line_count")).alias("aov"),
        "line_count",
    )


# ---------------------------------------------------------------------------
MONTHLY_SALES_TREND_SQL = SQL_DISTINCT + """
SELECT year, month, current_month_sale,
       lag(current_month_sale) OVER (ORDER BY year, month) AS last_month_sale
FROM (
  SELECT year(oh.order_date)::INTEGER AS year, month(oh.order_date)::INTEGER AS month,
         round(sum(oi.quantity * oi.price_per_unit), 2)::DOUBLE AS current_month_sale
  FROM oi JOIN oh ON oi.order_id = oh.order_id
  WHERE oh.order_date >= DATE '2025-06-30' - INTERVAL 24 MONTH
  GROUP BY 1, 2
) m
ORDER BY year, month
"""


@kept_sums("order_date", rev=F.sum)
def daily_revenue(t: Tables) -> DataFrame:
    """Per order date with lines: revenue."""
    return order_lines(t, order_columns=["order_id", "order_date"]).groupBy("order_date").agg(F.sum("rev").alias("rev"))


def monthly_sales_trend(spark: SparkSession, source, as_of: str = DEFAULT_AS_OF, months: int = 24) -> DataFrame:
    """Monthly revenue from ``as_of`` minus ``months`` on, beside the previous month with sales."""
    t = Tables.of(spark, source)
    monthly = (
        daily_revenue(t)
        .where(F.col("order_date") >= months_before(as_of, months))
        .groupBy(F.year("order_date").alias("year"), F.month("order_date").alias("month"))
        .agg(F.round(F.sum("rev"), 2).alias("sale"))
    )
    # One row per calendar month: a bounded, tiny input for the ordered window.
    w = Window.orderBy("year", "month")
    return monthly.select(
        "year",
        "month",
        as_double(F.col("sale")).alias("current_month_sale"),
        as_double(F.lag("sale").over(w)).alias("last_month_sale"),
    ).orderBy("year", "month")


# ---------------------------------------------------------------------------
CUSTOMERS_WITHOUT_ORDERS_SQL = """
SELECT DISTINCT c.* FROM customers c
WHERE NOT EXISTS (SELECT 1 FROM order_headers o WHERE o.customer_id = c.customer_id)
"""

CUSTOMERS_WITHOUT_ORDERS_NULL_AWARE_SQL = """
SELECT DISTINCT c.* FROM customers c
WHERE c.customer_id NOT IN (SELECT customer_id FROM order_headers)
"""


@kept_sums("customer_id")
def ordering_customers(t: Tables) -> DataFrame:
    """Distinct customer ids that orders name, combined map-side: a busy account becomes one row per task."""
    return t.raw("order_headers").select("customer_id").where(F.col("customer_id").isNotNull()).distinct()


def customers_without_orders(spark: SparkSession, source) -> DataFrame:
    """Distinct customer rows whose id no order names.

    Orders with a NULL or unknown customer do not matter here; compare
    :func:`customers_without_orders_null_aware`.
    """
    t = Tables.of(spark, source)
    return t.clean("customers").join(ordering_customers(t), "customer_id", "left_anti")


def customers_without_orders_null_aware(spark: SparkSession, source) -> DataFrame:
    """The NOT IN form: empty as soon as any order lacks a customer."""
    t = Tables.of(spark, source)
    return not_in(t.clean("customers"), "customer_id", t.raw("order_headers"), "customer_id")


# ---------------------------------------------------------------------------
def customer_category_sales(t: Tables) -> DataFrame:
    """Per customer id and category id (existing category): lines and revenue.

    Lines are joined to products first and summed per customer and category,
    so the later join to customers sees at most one row per category for
    even the busiest account.
    """
    products = t.clean("products").select("product_id", "category_id")
    return (
        order_lines(t, order_columns=["order_id", "customer_id"])
        .select("customer_id", "product_id", "rev")
        .where(F.col("customer_id").isNotNull())
        .join(products, "product_id")
        .join(F.broadcast(t.clean("product_categories").select("category_id")), "category_id")
        .groupBy("customer_id", "category_id")
        .agg(F.count(F.lit(1)).alias("line_count"), F.sum("rev").alias("rev"))
    )


def state_category_sales(t: Tables) -> DataFrame:
    """Per customer state and category: category name, lines, revenue, buyers."""
    per_customer = customer_category_sales(t).join(t.clean("customers").select("customer_id", "state"), "customer_id")
    return (
        per_customer.groupBy("state", "category_id")
        .agg(
            F.sum("line_count").alias("line_count"),
            F.sum("rev").alias("rev"),
            F.count(F.lit(1)).alias("buyers"),
        )
        .join(F.broadcast(t.clean("product_categories")), "category_id")
    )


LEAST_SELLING_CATEGORY_SQL = SQL_DISTINCT + """
SELECT * FROM (
  SELECT cu.state, c.category_name,
         sum(oi.quantity * oi.price_per_unit)::DOUBLE AS total_sale,
         rank() OVER (PARTITION BY c.category_name
                      ORDER BY sum(oi.quantity * oi.price_per_unit) ASC NULLS LAST)::INTEGER AS rank
  FROM oi JOIN oh ON oi.order_id = oh.order_id JOIN cu ON oh.customer_id = cu.customer_id
  JOIN products p ON oi.product_id = p.product_id JOIN product_categories c ON p.category_id = c.category_id
  GROUP BY cu.state, c.category_name
) r WHERE rank = 1
"""


@kept_sums("state", "category_name", rev=F.sum)
def state_category_revenue_sums(t: Tables) -> DataFrame:
    """Per customer state and category name: revenue."""
    return state_category_sales(t).groupBy("state", "category_name").agg(F.sum("rev").alias("rev"))


def least_selling_category(spark: SparkSession, source) -> DataFrame:
    """For each category name, the state or states with the lowest revenue in it."""
    t = Tables.of(spark, source)
    totals = state_category_revenue_sums(t)
    w = Window.partitionBy("category_name").orderBy(F.col("rev").asc_nulls_last())
    return (
        totals.withColumn("rank", F.rank().over(w))
        .where(F.col("rank") == 1)
        .select("state", "category_name", as_double(F.col("rev")).alias("total_sale"), F.col("rank").cast("int"))
    )


# ---------------------------------------------------------------------------
CUSTOMER_LIFETIME_VALUE_SQL = SQL_DISTINCT + """
SELECT full_name, lifetime_value,
       dense_rank() OVER (ORDER BY lifetime_value DESC NULLS FIRST)::INTEGER AS customer_rank
FROM (
  SELECT coalesce(cu.first_name, '') || ' ' || coalesce(cu.last_name, '') AS full_name,
         sum(oi.quantity * oi.price_per_unit)::DOUBLE AS lifetime_value
  FROM oi JOIN oh ON oi.order_id = oh.order_id JOIN cu ON oh.customer_id = cu.customer_id
  GROUP BY 1
) s
"""


def customer_lifetime_value(spark: SparkSession, source) -> DataFrame:
    """Customer full names (namesakes merged) ranked densely by total revenue."""
    t = Tables.of(spark, source)
    per_name = (
        customer_totals(t)
        .join(t.clean("customers"), "customer_id")
        .groupBy(full_name().alias("full_name"))
        .agg(as_double(F.sum("rev")).alias("lifetime_value"))
    )
    return global_rank(per_name, "lifetime_value", "customer_rank", ascending=False, nulls_first=True)


# ---------------------------------------------------------------------------
LOW_STOCK_ALERTS_SQL = """
SELECT i.inventory_id, p.product_name, i.stock AS current_stock_left,
       CASE WHEN regexp_full_match(i.last_stock_date, '[0-9]{2}/[0-9]{2}/[0-9]{2}')
            THEN try_cast('20' || substr(i.last_stock_date, 7, 2) || '-' || substr(i.last_stock_date, 4, 2)
                          || '-' || substr(i.last_stock_date, 1, 2) AS DATE) END AS last_stock_date,
       i.warehouse_id
FROM inventory i JOIN products p ON i.product_id = p.product_id
WHERE i.stock < 20
"""


def low_stock_alerts(spark: SparkSession, source, below: int = 20) -> DataFrame:
    """Stock rows under ``below`` units, per warehouse, with product name and stock date."""
    t = Tables.of(spark, source)
    return (
        t.clean("inventory")
        .where(F.col("stock") < below)
        .join(t.clean("products").select("product_id", "product_name"), "product_id")
        .select(
            "inventory_id",
            "product_name",
            F.col("stock").alias("current_stock_left"),
            day_first_date(F.col("last_stock_date")).alias("last_stock_date"),
            "warehouse_id",
        )
    )


# ---------------------------------------------------------------------------
SHIPPING_DELAYS_SQL = SQL_DISTINCT + """
SELECT s.shipping_id, cu.customer_id, cu.first_name, cu.last_name, cu.state, cu.address,
       oh.order_id, oh.order_date, oh.seller_id, oh.order_status, s.shipping_providers,
       (s.shipping_date - oh.order_date)::INTEGER AS days_to_ship
FROM shipments s JOIN oh ON s.order_id = oh.order_id JOIN cu ON oh.customer_id = cu.customer_id
WHERE s.shipping_date - oh.order_date > 5
"""


@kept_sums()
def late_shipments(t: Tables, more_than_days: int = 5) -> DataFrame:
    """Shipments sent more than ``more_than_days`` days after their order, with the order's columns."""
    return (
        t.clean("shipments")
        .join(t.clean("order_headers"), "order_id")
        .withColumn("days_to_ship", F.datediff("shipping_date", "order_date"))
        .where(F.col("days_to_ship") > more_than_days)
    )


def shipping_delays(spark: SparkSession, source, more_than_days: int = 5) -> DataFrame:
    """Shipments sent more than ``more_than_days`` days after their order."""
    t = Tables.of(spark, source)
    return late_shipments(t, more_than_days).join(t.clean("customers"), "customer_id").select(
        "shipping_id",
        "customer_id",
        "first_name",
        "last_name",
        "state",
        "address",
        "order_id",
        "order_date",
        "seller_id",
        "order_status",
        "shipping_providers",
        F.col("days_to_ship").cast("int"),
    )


# ---------------------------------------------------------------------------
PAYMENT_STATUS_RATES_SQL = """
SELECT p.payment_status, count(*)::BIGINT AS total_cnt,
       count(*)::DOUBLE / (SELECT count(*) FROM payments)::DOUBLE * 100 AS percentage
FROM payments p WHERE p.order_id IN (SELECT order_id FROM order_headers)
GROUP BY p.payment_status
"""


@kept_sums("payment_status", total_cnt=F.sum)
def order_payment_counts(t: Tables) -> DataFrame:
    """Per payment status: payments of existing orders."""
    joined = t.clean("payments").join(t.raw("order_headers").select("order_id"), "order_id", "left_semi")
    return joined.groupBy("payment_status").agg(F.count(F.lit(1)).alias("total_cnt"))


@kept_sums(of_matched=False, all_payments=F.sum)
def payment_count(t: Tables) -> DataFrame:
    """One row: the number of payments, with or without an order."""
    return t.clean("payments").agg(F.count(F.lit(1)).alias("all_payments"))


def payment_status_rates(spark: SparkSession, source) -> DataFrame:
    """Payments of existing orders per status, and their share of all payments."""
    t = Tables.of(spark, source)
    return (
        order_payment_counts(t)
        .crossJoin(F.broadcast(payment_count(t)))
        .select("payment_status", "total_cnt", percentage(F.col("total_cnt"), F.col("all_payments")).alias("percentage"))
    )


# ---------------------------------------------------------------------------
TOP_SELLERS_SQL = SQL_DISTINCT + """
, rev AS (
  SELECT s.seller_id, sum(oi.quantity * oi.price_per_unit) AS revenue
  FROM oh JOIN sellers s ON oh.seller_id = s.seller_id JOIN oi ON oi.order_id = oh.order_id
  GROUP BY s.seller_id
  ORDER BY revenue DESC NULLS FIRST, s.seller_id LIMIT 5
)
SELECT s.seller_id, s.seller_name,
       count(*) FILTER (WHERE oh.order_status = 'Completed')::BIGINT AS completed_orders,
       count(*) FILTER (WHERE oh.order_status = 'Inprogress')::BIGINT AS inprogress_orders,
       count(*)::BIGINT AS total_orders,
       (count(*) FILTER (WHERE oh.order_status = 'Completed'))::DOUBLE / count(*)::DOUBLE * 100 AS success_percentage
FROM rev JOIN sellers s ON rev.seller_id = s.seller_id JOIN oh ON oh.seller_id = rev.seller_id
GROUP BY s.seller_id, s.seller_name
"""


@kept_sums(
    "seller_id", completed_orders=F.sum, inprogress_orders=F.sum, total_orders=F.sum, last_order_date=F.max
)
def seller_order_counts(t: Tables) -> DataFrame:
    """Per seller id, NULL included: orders by outcome, with or without lines, and the last order date."""
    return t.clean("order_headers").groupBy("seller_id").agg(
        count_if(F.col("order_status") == "Completed").alias("completed_orders"),
        count_if(F.col("order_status") == "Inprogress").alias("inprogress_orders"),
        F.count(F.lit(1)).alias("total_orders"),
        F.max("order_date").alias("last_order_date"),
    )


def top_sellers(spark: SparkSession, source, n: int = 5) -> DataFrame:
    """Order outcomes of the ``n`` sellers with the highest line revenue."""
    t = Tables.of(spark, source)
    sellers = t.clean("sellers").select("seller_id", "seller_name")
    revenue = (
        seller_line_totals(t)
        .join(sellers.select("seller_id"), "seller_id", "left_semi")
        .orderBy(F.col("rev").desc_nulls_first(), F.col("seller_id").asc())
        .limit(n)
    )
    # At most n rows: safe to broadcast.
    outcomes = seller_order_counts(t).join(F.broadcast(revenue.select("seller_id")), "seller_id")
    return outcomes.join(sellers, "seller_id").select(
        "seller_id",
        "seller_name",
        "completed_orders",
        "inprogress_orders",
        "total_orders",
        percentage(F.col("completed_orders"), F.col("total_orders")).alias("success_percentage"),
    )


# ---------------------------------------------------------------------------
PRODUCT_PROFIT_MARGIN_SQL = SQL_DISTINCT + """
SELECT product_id, product_name, profit, profit_margin,
       dense_rank() OVER (ORDER BY profit_margin ASC NULLS LAST)::INTEGER AS product_rank
FROM (
  SELECT p.product_id, p.product_name,
         sum(oi.quantity * oi.price_per_unit - p.cogs * oi.quantity)::DOUBLE AS profit,
         CASE WHEN sum(oi.quantity * oi.price_per_unit) = 0 THEN NULL
              ELSE (sum(oi.quantity * oi.price_per_unit - p.cogs * oi.quantity) * 100)::BIGINT::DOUBLE
                   / (sum(oi.quantity * oi.price_per_unit) * 100)::BIGINT::DOUBLE * 100 END AS profit_margin
  FROM oi JOIN products p ON oi.product_id = p.product_id
  GROUP BY p.product_id, p.product_name
) s
"""


def product_profit_margin(spark: SparkSession, source) -> DataFrame:
    """Profit and margin per product, densely ranked from the lowest margin.

    A product's cost is the same on each of its lines, so lines are summed
    per product first (revenue, and units of lines with a revenue) and the
    cost applied once: profit = revenue − cogs × those units, exactly.
    Margins divide whole cents, which doubles hold exactly, so equal margins
    are equal numbers and share a rank.
    """
    t = Tables.of(spark, source)
    joined = product_line_totals(t).join(t.clean("products").select("product_id", "product_name", "cogs"), "product_id")
    profit = F.when((F.col("n_rev") > 0) & F.col("cogs").isNotNull(), F.col("rev") - F.col("cogs") * F.col("units"))

    def in_cents(money: str) -> Column:
        return (F.col(money) * 100).cast("bigint").cast("double")

    scored = joined.select(
        "product_id",
        "product_name",
        profit.alias("profit_exact"),
        "rev",
    ).select(
        "product_id",
        "product_name",
        as_double(F.col("profit_exact")).alias("profit"),
        F.when(F.col("rev") != 0, in_cents("profit_exact") / in_cents("rev") * 100).alias("profit_margin"),
    )
    return global_rank(scored, "profit_margin", "product_rank", ascending=True, nulls_first=False)


# ---------------------------------------------------------------------------
PRODUCT_RETURN_RATES_SQL = SQL_DISTINCT + """
SELECT p.product_id, p.product_name, count(*)::BIGINT AS line_count,
       count(*) FILTER (WHERE s.delivery_status = 'Returned')::BIGINT AS total_returned,
       (count(*) FILTER (WHERE s.delivery_status = 'Returned'))::DOUBLE / count(*)::DOUBLE * 100 AS return_percentage
FROM oi JOIN oh ON oi.order_id = oh.order_id JOIN shipments s ON s.order_id = oh.order_id
JOIN products p ON oi.product_id = p.product_id
GROUP BY p.product_id, p.product_name
ORDER BY return_percentage DESC
"""


@kept_sums("product_id", line_count=F.sum, total_returned=F.sum)
def product_shipment_counts(t: Tables) -> DataFrame:
    """Per product id: pairs of a line and a shipment of its order, and those returned.

    Shipments are counted per order first; each line then carries its
    order's counts, so no line-by-shipment product is materialised.
    """
    return shipped_lines(t, ["order_id"]).groupBy("product_id").agg(
        F.sum("n_ship").alias("line_count"), F.sum("n_returned").alias("total_returned")
    )


def product_return_rates(spark: SparkSession, source) -> DataFrame:
    """Per product: line-and-shipment pairs, returned pairs and their percentage."""
    t = Tables.of(spark, source)
    return (
        product_shipment_counts(t).join(t.clean("products").select("product_id", "product_name"), "product_id")
        .select(
            "product_id",
            "product_name",
            "line_count",
            "total_returned",
            percentage(F.col("total_returned"), F.col("line_count")).alias("return_percentage"),
        )
        .orderBy(F.col("return_percentage").desc(), "product_id")
    )


# ---------------------------------------------------------------------------
INACTIVE_SELLERS_SQL = SQL_DISTINCT + """
SELECT s.seller_id, max(oh.order_date) AS last_sale_date,
       max(oi.quantity * oi.price_per_unit)::DOUBLE AS largest_line_amount
FROM sellers s JOIN oh ON oh.seller_id = s.seller_id JOIN oi ON oi.order_id = oh.order_id
WHERE s.seller_id NOT IN (SELECT seller_id FROM order_headers
                          WHERE order_date >= DATE '2025-06-30' - INTERVAL 6 MONTH)
GROUP BY s.seller_id
"""


def inactive_sellers(spark: SparkSession, source, as_of: str = DEFAULT_AS_OF, months: int = 6) -> DataFrame:
    """Sellers without an order in the last ``months`` months, with last order date and largest line.

    Uses NOT IN: one recent order with no seller makes the result empty.
    """
    t = Tables.of(spark, source)
    recent = seller_order_counts(t).where(F.col("last_order_date") >= months_before(as_of, months))
    inactive = not_in(t.clean("sellers").select("seller_id"), "seller_id", recent, "seller_id")
    return seller_line_totals(t).join(inactive, "seller_id").select(
        "seller_id", "last_sale_date", as_double(F.col("largest")).alias("largest_line_amount")
    )


# ---------------------------------------------------------------------------
CUSTOMER_SEGMENTS_SQL = SQL_DISTINCT + """
SELECT coalesce(cu.first_name, '') || ' ' || coalesce(cu.last_name, '') AS full_name,
       count(*)::BIGINT AS line_count,
       count(*) FILTER (WHERE oh.order_status = 'returned')::BIGINT AS total_return,
       CASE WHEN count(*) FILTER (WHERE oh.order_status = 'returned') > 5 THEN 'Returning' ELSE 'New' END AS segment
FROM oi JOIN oh ON oi.order_id = oh.order_id JOIN cu ON oh.customer_id = cu.customer_id
GROUP BY 1
"""


def customer_segments(spark: SparkSession, source, more_than: int = 5, returned_status: str = "returned") -> DataFrame:
    """Label full names 'Returning' or 'New' by their lines on returned orders."""
    t = Tables.of(spark, source)
    per_name = (
        customer_totals(t, returned_status)
        .join(t.clean("customers"), "customer_id")
        .groupBy(full_name().alias("full_name"))
        .agg(F.sum("line_count").alias("line_count"), F.sum("returned_lines").alias("total_return"))
    )
    return per_name.withColumn(
        "segment", F.when(F.col("total_return") > more_than, F.lit("Returning")).otherwise(F.lit("New"))
    )


# ---------------------------------------------------------------------------
TOP_CUSTOMERS_BY_STATE_SQL = SQL_DISTINCT + """
SELECT * FROM (
  SELECT cu.state, coalesce(cu.first_name, '') || ' ' || coalesce(cu.last_name, '') AS full_name,
         count(*)::BIGINT AS line_count, sum(oi.quantity * oi.price_per_unit)::DOUBLE AS total_sales,
         dense_rank() OVER (PARTITION BY cu.state ORDER BY count(*) DESC)::INTEGER AS rank
  FROM oi JOIN oh ON oi.order_id = oh.order_id JOIN cu ON oh.customer_id = cu.customer_id
  GROUP BY 1, 2
) r WHERE rank <= 5
"""


def top_customers_by_state(spark: SparkSession, source, n: int = 5) -> DataFrame:
    """Within each state, full names with the most lines: the top ``n`` dense ranks."""
    t = Tables.of(spark, source)
    per_name = (
        customer_totals(t)
        .join(t.clean("customers"), "customer_id")
        .groupBy("state", full_name().alias("full_name"))
        .agg(F.sum("line_count").alias("line_count"), F.sum("rev").alias("rev"))
    )
    w = Window.partitionBy("state").orderBy(F.col("line_count").desc())
    return (
        per_name.withColumn("rank", F.dense_rank().over(w))
        .where(F.col("rank") <= n)
        .select("state", "full_name", "line_count", as_double(F.col("rev")).alias("total_sales"), F.col("rank").cast("int"))
    )


# ---------------------------------------------------------------------------
SHIPPING_PROVIDER_REVENUE_SQL = SQL_DISTINCT + """
SELECT s.shipping_providers, count(*)::BIGINT AS line_count,
       sum(oi.quantity * oi.price_per_unit)::DOUBLE AS total_revenue,
       coalesce(avg(s.return_date - s.shipping_date), 0)::DOUBLE AS average_days
FROM oi JOIN oh ON oi.order_id = oh.order_id JOIN shipments s ON s.order_id = oh.order_id
GROUP BY s.shipping_providers
"""


@kept_sums("shipping_providers", line_count=F.sum, rev=F.sum, day_sum=F.sum, day_n=F.sum)
def carrier_totals(t: Tables) -> DataFrame:
    """Per carrier: line-and-shipment pairs, their revenue, and days to return with the number of pairs that have them.

    Lines are summed per order first; each shipment then stands for as many
    pairs as its order has lines.
    """
    per_order = order_rollup(t).join(t.clean("order_headers", ["order_id"]), "order_id")
    pairs = t.clean("shipments").join(per_order, "order_id")
    days = F.datediff("return_date", "shipping_date")
    both = F.col("return_date").isNotNull() & F.col("shipping_date").isNotNull()
    return pairs.groupBy("shipping_providers").agg(
        F.sum("n_lines").alias("line_count"),
        F.sum("rev").alias("rev"),
        F.sum(F.when(both, days * F.col("n_lines"))).alias("day_sum"),
        F.sum(F.when(both, F.col("n_lines"))).alias("day_n"),
    )


def shipping_provider_revenue(spark: SparkSession, source) -> DataFrame:
    """Per carrier: line-and-shipment pairs, their revenue, and mean days to return."""
    t = Tables.of(spark, source)
    return carrier_totals(t).select(
        "shipping_providers",
        "line_count",
        as_double(F.col("rev")).alias("total_revenue"),
        F.coalesce(F.col("day_sum").cast("double") / F.col("day_n").cast("double"), F.lit(0.0)).alias("average_days"),
    )


# ---------------------------------------------------------------------------
REVENUE_DECLINE_SQL = SQL_DISTINCT + """
, y AS (
  SELECT oi.product_id,
         sum(oi.quantity * oi.price_per_unit) FILTER (WHERE year(oh.order_date) = 2022) AS base,
         sum(oi.quantity * oi.price_per_unit) FILTER (WHERE year(oh.order_date) = 2023) AS later
  FROM oi JOIN oh ON oi.order_id = oh.order_id JOIN shipments s ON s.order_id = oh.order_id
  JOIN products p ON oi.product_id = p.product_id
  GROUP BY oi.product_id
), k AS (
  SELECT product_id, base, later,
         ((later - base) * 1000000)::HUGEINT AS num, (base * 100)::HUGEINT AS b
  FROM y WHERE base IS NOT NULL AND later IS NOT NULL AND base > later
)
SELECT product_id, base::DOUBLE AS last_year_revenue, later::DOUBLE AS current_year_revenue,
       (base - later)::DOUBLE AS rev_diff,
       CASE WHEN b = 0 THEN NULL
            ELSE sign(num) * sign(b) * ((2 * abs(num) + abs(b)) // (2 * abs(b)))::DOUBLE / 100 END AS revenue_dec_ratio
FROM k
ORDER BY revenue_dec_ratio DESC NULLS FIRST, product_id
LIMIT 10
"""


@kept_sums("product_id", base=F.sum, later=F.sum)
def shipped_revenue_of_years(t: Tables, base_year: int = 2022, year: int = 2023) -> DataFrame:
    """Per product id: revenue of the two years, each line counted once per shipment of its order."""
    lo, hi = min(base_year, year), max(base_year, year)
    weighted = (
        shipped_lines(t, ["order_id", "order_date"])
        .where(F.col("order_date") >= F.lit(f"{lo}-01-01").cast("date"))
        .where(F.col("order_date") < F.lit(f"{hi + 1}-01-01").cast("date"))
        .withColumn("w", F.col("rev") * F.col("n_ship"))
    )
    yr = F.year("order_date")
    return weighted.groupBy("product_id").agg(
        F.sum(F.when(yr == base_year, F.col("w"))).alias("base"), F.sum(F.when(yr == year, F.col("w"))).alias("later")
    )


def revenue_decline(spark: SparkSession, source, base_year: int = 2022, year: int = 2023, n: int = 10) -> DataFrame:
    """Shipped products whose revenue fell from ``base_year`` to ``year``; the ``n`` smallest declines.

    Each line counts once per shipment of its order.  The ratio is rounded
    half away from zero on exact integers, since the rounded value decides
    which products make the list.
    """
    t = Tables.of(spark, source)
    per_product = (
        shipped_revenue_of_years(t, base_year, year)
        .join(t.clean("products").select("product_id"), "product_id", "left_semi")
        .where(F.col("base").isNotNull() & F.col("later").isNotNull() & (F.col("base") > F.col("later")))
    )
    # In cents: ratio × 100 = (later − base) × 10000 / base, as exact integers.
    num = ((F.col("later") - F.col("base")) * 1000000).cast("decimal(38,0)")
    b = (F.col("base") * 100).cast("decimal(38,0)")
    rounded = F.expr("(2 * abs(_num) + abs(_b)) div (2 * abs(_b))")
    ratio = F.when(F.col("_b") != 0, F.signum(F.col("_num")) * F.signum(F.col("_b")) * rounded.cast("double") / 100)
    return (
        per_product.withColumn("_num", num)
        .withColumn("_b", b)
        .select(
            "product_id",
            as_double(F.col("base")).alias("last_year_revenue"),
            as_double(F.col("later")).alias("current_year_revenue"),
            as_double(F.col("base") - F.col("later")).alias("rev_diff"),
            ratio.alias("revenue_dec_ratio"),
        )
        .orderBy(F.col("revenue_dec_ratio").desc_nulls_first(), F.col("product_id"))
        .limit(n)
    )


REPORTS = {
    "top_products": top_products,
    "category_revenue": category_revenue,
    "average_order_value": average_order_value,
    "monthly_sales_trend": monthly_sales_trend,
    "customers_without_orders": customers_without_orders,
    "least_selling_category": least_selling_category,
    "customer_lifetime_value": customer_lifetime_value,
    "low_stock_alerts": low_stock_alerts,
    "shipping_delays": shipping_delays,
    "payment_status_rates": payment_status_rates,
    "top_sellers": top_sellers,
    "product_profit_margin": product_profit_margin,
    "product_return_rates": product_return_rates,
    "inactive_sellers": inactive_sellers,
    "customer_segments": customer_segments,
    "top_customers_by_state": top_customers_by_state,
    "shipping_provider_revenue": shipping_provider_revenue,
    "revenue_decline": revenue_decline,
}

REPORT_SQL = {
    "top_products": TOP_PRODUCTS_SQL,
    "category_revenue": CATEGORY_REVENUE_SQL,
    "average_order_value": AVERAGE_ORDER_VALUE_SQL,
    "monthly_sales_trend": MONTHLY_SALES_TREND_SQL,
    "customers_without_orders": CUSTOMERS_WITHOUT_ORDERS_SQL,
    "customers_without_orders_null_aware": CUSTOMERS_WITHOUT_ORDERS_NULL_AWARE_SQL,
    "least_selling_category": LEAST_SELLING_CATEGORY_SQL,
    "customer_lifetime_value": CUSTOMER_LIFETIME_VALUE_SQL,
    "low_stock_alerts": LOW_STOCK_ALERTS_SQL,
    "shipping_delays": SHIPPING_DELAYS_SQL,
    "payment_status_rates": PAYMENT_STATUS_RATES_SQL,
    "top_sellers": TOP_SELLERS_SQL,
    "product_profit_margin": PRODUCT_PROFIT_MARGIN_SQL,
    "product_return_rates": PRODUCT_RETURN_RATES_SQL,
    "inactive_sellers": INACTIVE_SELLERS_SQL,
    "customer_segments": CUSTOMER_SEGMENTS_SQL,
    "top_customers_by_state": TOP_CUSTOMERS_BY_STATE_SQL,
    "shipping_provider_revenue": SHIPPING_PROVIDER_REVENUE_SQL,
    "revenue_decline": REVENUE_DECLINE_SQL,
}
