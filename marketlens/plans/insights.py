"""Operational analytics: scorecards, profiles, stock cover, gaps, trends and cohorts.

Same conventions as the reports: distinct rows, joins on equal non-NULL
keys, money summed as DECIMAL and returned as DOUBLE.  Where a figure is per
order, lines and shipments are first rolled up per order on the shared
order-id partitioning, and only then joined and regrouped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.functions.columns import as_double, count_if
from marketlens.operators.ranking import global_rank
from marketlens.plans.common import DEFAULT_AS_OF, lines, order_lines, order_rollup
from marketlens.plans.reports import SQL_DISTINCT, state_category_sales
from marketlens.sources.tables import Tables


def _zero_money() -> F.Column:
    return F.lit(0).cast("decimal(33,2)")


def _money_or_zero(col: str) -> F.Column:
    return as_double(F.coalesce(F.col(col), _zero_money()))


def _zero(col: str) -> F.Column:
    return F.coalesce(F.col(col), F.lit(0)).cast("bigint")


# ---------------------------------------------------------------------------
SELLER_SCORECARD_SQL = SQL_DISTINCT + """
, r AS (SELECT order_id, sum(quantity * price_per_unit) AS rev FROM oi GROUP BY order_id),
  sh AS (
  SELECT s.order_id, count(*) AS n_ship,
         count(*) FILTER (WHERE s.shipping_date - oh.order_date > 5) AS n_late,
         count(*) FILTER (WHERE s.delivery_status = 'Returned') AS n_ret,
         sum(s.shipping_date - oh.order_date) AS day_sum,
         count(s.shipping_date - oh.order_date) AS day_n
  FROM shipments s JOIN oh ON s.order_id = oh.order_id GROUP BY s.order_id
), per_order AS (
  SELECT oh.seller_id, oh.order_status, r.rev, sh.* EXCLUDE (order_id)
  FROM oh LEFT JOIN r ON r.order_id = oh.order_id LEFT JOIN sh ON sh.order_id = oh.order_id
)
SELECT s.seller_id, s.seller_name, count(p.seller_id)::BIGINT AS order_count,
       coalesce(sum(p.rev), 0)::DOUBLE AS revenue,
       count(*) FILTER (WHERE p.order_status = 'Completed')::BIGINT AS completed_orders,
       coalesce(sum(p.n_ship), 0)::BIGINT AS shipments, coalesce(sum(p.n_late), 0)::BIGINT AS late_shipments,
       coalesce(sum(p.n_ret), 0)::BIGINT AS returned_shipments,
       (sum(p.day_sum)::DOUBLE / nullif(sum(p.day_n), 0)::DOUBLE) AS avg_days_to_ship
FROM sellers s LEFT JOIN per_order p ON p.seller_id = s.seller_id
GROUP BY s.seller_id, s.seller_name
"""


def _shipments_per_order(t: Tables, late_days: int = 5) -> DataFrame:
    """Per existing order: shipments, late ones, returned ones and shipping-day totals."""
    days = F.datediff("shipping_date", "order_date")
    return (
        t.clean("shipments")
        .join(t.clean("order_headers", ["order_id", "order_date"]), "order_id")
        .groupBy("order_id")
        .agg(
            F.count(F.lit(1)).alias("n_ship"),
            count_if(days > late_days).alias("n_late"),
            count_if(F.col("delivery_status") == "Returned").alias("n_returned"),
            F.sum(days).alias("day_sum"),
            F.count(days).alias("day_n"),
        )
    )


def seller_scorecard(spark: SparkSession, source) -> DataFrame:
    """One row per seller: orders, revenue, completions, shipments, late and returned ones, mean days to ship."""
    t = Tables.of(spark, source)
    per_order = (
        t.clean("order_headers", ["order_id", "seller_id", "order_status"])
        .join(order_rollup(t).select("order_id", "rev"), "order_id", "left")
        .join(_shipments_per_order(t), "order_id", "left")
    )
    per_seller = per_order.where(F.col("seller_id").isNotNull()).groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("order_count"),
        F.sum("rev").alias("rev"),
        count_if(F.col("order_status") == "Completed").alias("completed_orders"),
        F.sum("n_ship").alias("shipments"),
        F.sum("n_late").alias("late_shipments"),
        F.sum("n_returned").alias("returned_shipments"),
        F.sum("day_sum").alias("day_sum"),
        F.sum("day_n").alias("day_n"),
    )
    return t.clean("sellers").join(per_seller, "seller_id", "left").select(
        "seller_id",
        "seller_name",
        _zero("order_count").alias("order_count"),
        _money_or_zero("rev").alias("revenue"),
        _zero("completed_orders").alias("completed_orders"),
        _zero("shipments").alias("shipments"),
        _zero("late_shipments").alias("late_shipments"),
        _zero("returned_shipments").alias("returned_shipments"),
        F.try_divide(F.col("day_sum").cast("double"), F.col("day_n").cast("double")).alias("avg_days_to_ship"),
    )


# ---------------------------------------------------------------------------
PRODUCT_PERFORMANCE_SQL = SQL_DISTINCT + """
, l AS (
  SELECT oi.product_id, sum(oi.quantity) AS units, sum(oi.quantity * oi.price_per_unit) AS rev,
         sum(oi.quantity * oi.price_per_unit - p.cogs * oi.quantity) AS profit
  FROM oi JOIN oh ON oi.order_id = oh.order_id JOIN products p ON p.product_id = oi.product_id
  GROUP BY oi.product_id
), inv AS (
  SELECT product_id, sum(stock) AS stock, count(*) FILTER (WHERE stock < 20) AS low_rows
  FROM inventory GROUP BY product_id
)
SELECT p.product_id, p.product_name, coalesce(l.units, 0)::BIGINT AS units,
       coalesce(l.rev, 0)::DOUBLE AS revenue, l.profit::DOUBLE AS profit,
       CASE WHEN l.profit IS NULL OR coalesce(l.rev, 0) = 0 THEN NULL
            ELSE l.profit::DOUBLE / l.rev::DOUBLE * 100 END AS margin,
       inv.stock::BIGINT AS stock, coalesce(inv.low_rows, 0)::BIGINT AS low_rows
FROM products p LEFT JOIN l ON l.product_id = p.product_id LEFT JOIN inv ON inv.product_id = p.product_id
"""


def product_performance(spark: SparkSession, source, low_below: int = 20) -> DataFrame:
    """One row per product: units, revenue, profit, margin, stock and low-stock rows."""
    t = Tables.of(spark, source)
    per_product = (
        lines(t)
        .join(t.raw("order_headers").select("order_id"), "order_id", "left_semi")
        .groupBy("product_id")
        .agg(
            F.sum("quantity").alias("units"),
            F.sum("rev").alias("rev"),
            F.sum(F.when(F.col("rev").isNotNull(), F.col("quantity"))).alias("units_rev"),
            F.count("rev").alias("n_rev"),
        )
    )
    stock = t.clean("inventory").groupBy("product_id").agg(
        F.sum("stock").alias("stock"), count_if(F.col("stock") < low_below).alias("low_rows")
    )
    joined = (
        t.clean("products")
        .select("product_id", "product_name", "cogs")
        .join(per_product, "product_id", "left")
        .join(stock, "product_id", "left")
    )
    profit = F.when((F.col("n_rev") > 0) & F.col("cogs").isNotNull(), F.col("rev") - F.col("cogs") * F.col("units_rev"))
    return joined.select(
        "product_id",
        "product_name",
        _zero("units").alias("units"),
        _money_or_zero("rev").alias("revenue"),
        as_double(profit).alias("profit"),
        F.when(F.coalesce(F.col("rev"), _zero_money()) != 0, as_double(profit) / as_double(F.col("rev")) * 100).alias("margin"),
        F.col("stock").cast("bigint"),
        _zero("low_rows").alias("low_rows"),
    )


# ---------------------------------------------------------------------------
CUSTOMER_SUMMARY_SQL = SQL_DISTINCT + """
, r AS (SELECT order_id, count(*) AS n_lines, sum(quantity * price_per_unit) AS rev FROM oi GROUP BY order_id),
  pf AS (SELECT order_id, count(*) FILTER (WHERE payment_status = 'Failed') AS n_failed FROM payments GROUP BY order_id)
SELECT cu.customer_id, count(oh.order_id)::BIGINT AS order_count,
       min(oh.order_date) AS first_order, max(oh.order_date) AS last_order,
       coalesce(sum(r.n_lines), 0)::BIGINT AS line_count, coalesce(sum(r.rev), 0)::DOUBLE AS revenue,
       count(*) FILTER (WHERE lower(trim(oh.order_status)) = 'returned')::BIGINT AS returned_orders,
       coalesce(sum(pf.n_failed), 0)::BIGINT AS failed_payments
FROM cu LEFT JOIN oh ON oh.customer_id = cu.customer_id
LEFT JOIN r ON r.order_id = oh.order_id LEFT JOIN pf ON pf.order_id = oh.order_id
GROUP BY cu.customer_id
"""


def customer_summary(spark: SparkSession, source) -> DataFrame:
    """One profile row per customer: orders, first and last order, lines, revenue, returns, failed payments."""
    t = Tables.of(spark, source)
    failed = (
        t.clean("payments")
        .where(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(count_if(F.col("payment_status") == "Failed").alias("n_failed"))
    )
    per_order = (
        t.clean("order_headers", ["order_id", "customer_id", "order_date", "order_status"])
        .join(order_rollup(t).select("order_id", "n_lines", "rev"), "order_id", "left")
        .join(failed, "order_id", "left")
    )
    per_customer = per_order.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("order_count"),
        F.min("order_date").alias("first_order"),
        F.max("order_date").alias("last_order"),
        F.sum("n_lines").alias("line_count"),
        F.sum("rev").alias("rev"),
        count_if(F.lower(F.trim(F.col("order_status"))) == "returned").alias("returned_orders"),
        F.sum("n_failed").alias("failed_payments"),
    )
    return t.clean("customers", ["customer_id"]).join(per_customer, "customer_id", "left").select(
        "customer_id",
        _zero("order_count").alias("order_count"),
        "first_order",
        "last_order",
        _zero("line_count").alias("line_count"),
        _money_or_zero("rev").alias("revenue"),
        _zero("returned_orders").alias("returned_orders"),
        _zero("failed_payments").alias("failed_payments"),
    )


# ---------------------------------------------------------------------------
STATE_CATEGORY_REVENUE_SQL = SQL_DISTINCT + """
SELECT cu.state, c.category_id, c.category_name, count(*)::BIGINT AS line_count,
       sum(oi.quantity * oi.price_per_unit)::DOUBLE AS revenue, count(DISTINCT cu.customer_id)::BIGINT AS buyers
FROM oi JOIN oh ON oi.order_id = oh.order_id JOIN cu ON oh.customer_id = cu.customer_id
JOIN products p ON oi.product_id = p.product_id JOIN product_categories c ON p.category_id = c.category_id
GROUP BY cu.state, c.category_id, c.category_name
"""


def state_category_revenue(spark: SparkSession, source) -> DataFrame:
    """Revenue, lines and distinct buyers per customer state and category with sales."""
    t = Tables.of(spark, source)
    return state_category_sales(t).select(
        "state", "category_id", "category_name", "line_count", as_double(F.col("rev")).alias("revenue"), "buyers"
    )


# ---------------------------------------------------------------------------
STOCK_COVER_DAYS_SQL = SQL_DISTINCT + """
, u AS (
  SELECT oi.product_id, sum(oi.quantity) AS units
  FROM oi JOIN oh ON oi.order_id = oh.order_id
  WHERE oh.order_date BETWEEN DATE '2025-04-01' AND DATE '2025-06-30'
  GROUP BY oi.product_id
), s AS (SELECT product_id, sum(stock) AS stock FROM inventory GROUP BY product_id)
SELECT s.product_id, s.stock::BIGINT AS stock, coalesce(u.units, 0)::BIGINT AS units_recent,
       coalesce(u.units, 0)::DOUBLE / 91 AS daily_rate,
       CASE WHEN s.stock IS NULL OR coalesce(u.units, 0) <= 0 THEN NULL
            ELSE s.stock::DOUBLE / (coalesce(u.units, 0)::DOUBLE / 91) END AS cover_days
FROM s LEFT JOIN u ON u.product_id = s.product_id
"""


def stock_cover_days(spark: SparkSession, source, as_of: str = DEFAULT_AS_OF, window_days: int = 91) -> DataFrame:
    """Days of stock left per stocked product at its sales rate over the last ``window_days`` days."""
    t = Tables.of(spark, source)
    end = F.to_date(F.lit(as_of))
    start = F.date_sub(end, window_days - 1)
    orders = t.clean("order_headers", ["order_id", "order_date"]).where(F.col("order_date").between(start, end))
    recent = order_lines(t, orders).groupBy("product_id").agg(F.sum("quantity").alias("units"))
    stock = t.clean("inventory").groupBy("product_id").agg(F.sum("stock").alias("stock"))
    rate = _zero("units").cast("double") / F.lit(float(window_days))
    return stock.join(recent, "product_id", "left").select(
        "product_id",
        F.col("stock").cast("bigint"),
        _zero("units").alias("units_recent"),
        rate.alias("daily_rate"),
        F.when(F.col("stock").isNotNull() & (rate > 0), F.col("stock").cast("double") / rate).alias("cover_days"),
    )


# ---------------------------------------------------------------------------
ORDER_FULFILMENT_GAPS_SQL = SQL_DISTINCT + """
, l AS (SELECT order_id, count(*) AS n FROM oi GROUP BY order_id),
  p AS (SELECT order_id, count(*) FILTER (WHERE payment_status = 'Succeeded') AS n FROM payments GROUP BY order_id),
  s AS (SELECT order_id, count(*) AS n FROM shipments GROUP BY order_id)
SELECT oh.order_id, oh.order_date, oh.order_status, coalesce(l.n, 0)::BIGINT AS line_count,
       coalesce(p.n, 0)::BIGINT AS succeeded_payments, coalesce(s.n, 0)::BIGINT AS shipment_count
FROM oh LEFT JOIN l ON l.order_id = oh.order_id LEFT JOIN p ON p.order_id = oh.order_id
LEFT JOIN s ON s.order_id = oh.order_id
WHERE coalesce(l.n, 0) = 0 OR coalesce(p.n, 0) = 0
   OR (coalesce(s.n, 0) = 0 AND oh.order_status IS DISTINCT FROM 'Cancelled')
"""


def order_fulfilment_gaps(spark: SparkSession, source) -> DataFrame:
    """Orders missing lines, a successful payment, or (unless cancelled) a shipment."""
    t = Tables.of(spark, source)
    pays = (
        t.clean("payments")
        .where(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(count_if(F.col("payment_status") == "Succeeded").alias("succeeded_payments"))
    )
    ships = t.clean("shipments").where(F.col("order_id").isNotNull()).groupBy("order_id").agg(
        F.count(F.lit(1)).alias("shipment_count")
    )
    per_order = (
        t.clean("order_headers", ["order_id", "order_date", "order_status"])
        .join(order_rollup(t).select("order_id", "n_lines"), "order_id", "left")
        .join(pays, "order_id", "left")
        .join(ships, "order_id", "left")
        .select(
            "order_id",
            "order_date",
            "order_status",
            _zero("n_lines").alias("line_count"),
            _zero("succeeded_payments").alias("succeeded_payments"),
            _zero("shipment_count").alias("shipment_count"),
        )
    )
    not_cancelled = ~F.col("order_status").eqNullSafe(F.lit("Cancelled"))
    return per_order.where(
        (F.col("line_count") == 0) | (F.col("succeeded_payments") == 0) | ((F.col("shipment_count") == 0) & not_cancelled)
    )


# ---------------------------------------------------------------------------
PAYMENT_RECONCILIATION_SQL = SQL_DISTINCT + """
SELECT oh.order_status, p.payment_status, count(*)::BIGINT AS payments, count(DISTINCT oh.order_id)::BIGINT AS orders
FROM payments p JOIN oh ON p.order_id = oh.order_id
GROUP BY oh.order_status, p.payment_status
"""


def payment_reconciliation(spark: SparkSession, source) -> DataFrame:
    """Cross-count of order status against payment status (payments and distinct orders)."""
    t = Tables.of(spark, source)
    per_order = (
        t.clean("payments")
        .where(F.col("order_id").isNotNull())
        .groupBy("order_id", "payment_status")
        .agg(F.count(F.lit(1)).alias("n"))
        .join(t.clean("order_headers", ["order_id", "order_status"]), "order_id")
    )
    # Each (order, payment status) pair is one row here, so distinct orders per
    # status pair is a plain count.
    return per_order.groupBy("order_status", "payment_status").agg(
        F.sum("n").alias("payments"), F.count(F.lit(1)).alias("orders")
    )


# ---------------------------------------------------------------------------
PRICE_DEVIATION_LINES_SQL = SQL_DISTINCT + """
SELECT oi.order_item_id, oi.product_id, p.price AS list_price, oi.price_per_unit,
       CASE WHEN p.price = 0 THEN NULL
            ELSE (oi.price_per_unit - p.price)::DOUBLE / p.price::DOUBLE * 100 END AS deviation_pct
FROM oi JOIN products p ON oi.product_id = p.product_id
WHERE oi.price_per_unit IS NOT NULL AND p.price IS NOT NULL AND oi.price_per_unit <> p.price
"""


def price_deviation_lines(spark: SparkSession, source) -> DataFrame:
    """Order lines sold at a unit price other than the list price, with the deviation in percent."""
    t = Tables.of(spark, source)
    priced = t.clean("products").select("product_id", F.col("price").alias("list_price")).where(F.col("list_price").isNotNull())
    return (
        t.clean("order_items", by_key=True)
        .where(F.col("price_per_unit").isNotNull())
        .join(priced, "product_id")
        .where(F.col("price_per_unit") != F.col("list_price"))
        .select(
            "order_item_id",
            "product_id",
            "list_price",
            "price_per_unit",
            F.when(
                F.col("list_price") != 0,
                as_double(F.col("price_per_unit") - F.col("list_price")) / as_double(F.col("list_price")) * 100,
            ).alias("deviation_pct"),
        )
    )


# ---------------------------------------------------------------------------
YEARLY_PRODUCT_REVENUE_SQL = SQL_DISTINCT + """
SELECT oi.product_id, year(oh.order_date)::INTEGER AS year, count(*)::BIGINT AS line_count,
       coalesce(sum(oi.quantity), 0)::BIGINT AS units, sum(oi.quantity * oi.price_per_unit)::DOUBLE AS revenue
FROM oi JOIN oh ON oi.order_id = oh.order_id JOIN products p ON oi.product_id = p.product_id
GROUP BY 1, 2
"""


def yearly_product_revenue(spark: SparkSession, source) -> DataFrame:
    """Revenue, units and lines per product and order year."""
    t = Tables.of(spark, source)
    return (
        order_lines(t, order_columns=["order_id", "order_date"])
        .groupBy("product_id", F.year("order_date").alias("year"))
        .agg(F.count(F.lit(1)).alias("line_count"), F.sum("quantity").alias("units"), F.sum("rev").alias("rev"))
        .join(t.clean("products").select("product_id"), "product_id", "left_semi")
        .select("product_id", "year", "line_count", _zero("units").alias("units"), as_double(F.col("rev")).alias("revenue"))
    )


# ---------------------------------------------------------------------------
SELLER_MONTHLY_REVENUE_SQL = SQL_DISTINCT + """
SELECT seller_id, year, month, revenue,
       lag(revenue) OVER (PARTITION BY seller_id ORDER BY year, month) AS previous_revenue
FROM (
  SELECT oh.seller_id, year(oh.order_date)::INTEGER AS year, month(oh.order_date)::INTEGER AS month,
         coalesce(sum(oi.quantity * oi.price_per_unit), 0)::DOUBLE AS revenue
  FROM oi JOIN oh ON oi.order_id = oh.order_id WHERE oh.seller_id IS NOT NULL
  GROUP BY 1, 2, 3
) m
"""


def seller_monthly_revenue(spark: SparkSession, source) -> DataFrame:
    """Revenue per seller and month beside the seller's previous month with sales."""
    t = Tables.of(spark, source)
    monthly = (
        order_lines(t, order_columns=["order_id", "seller_id", "order_date"])
        .where(F.col("seller_id").isNotNull())
        .groupBy("seller_id", F.year("order_date").alias("year"), F.month("order_date").alias("month"))
        .agg(_money_or_zero_sum("rev").alias("revenue"))
    )
    # A month of orders without a date has no place in time: it sorts last.
    w = Window.partitionBy("seller_id").orderBy(F.col("year").asc_nulls_last(), F.col("month").asc_nulls_last())
    return monthly.withColumn("previous_revenue", F.lag("revenue").over(w))


def _money_or_zero_sum(col: str) -> F.Column:
    return as_double(F.coalesce(F.sum(col), _zero_money()))


# ---------------------------------------------------------------------------
WAREHOUSE_STOCK_SUMMARY_SQL = """
SELECT warehouse_id, count(*)::BIGINT AS stock_rows, count(DISTINCT product_id)::BIGINT AS products,
       sum(stock)::BIGINT AS units, count(*) FILTER (WHERE stock < 20)::BIGINT AS low_rows,
       count(*) FILTER (WHERE stock < 0)::BIGINT AS negative_rows,
       count(*) FILTER (WHERE stock IS NULL)::BIGINT AS unknown_stock
FROM inventory GROUP BY warehouse_id
"""


def warehouse_stock_summary(spark: SparkSession, source, low_below: int = 20) -> DataFrame:
    """Stock position per warehouse: rows, products, units, low, negative and unknown rows."""
    t = Tables.of(spark, source)
    return t.clean("inventory").groupBy("warehouse_id").agg(
        F.count(F.lit(1)).alias("stock_rows"),
        F.countDistinct("product_id").alias("products"),
        F.sum("stock").cast("bigint").alias("units"),
        count_if(F.col("stock") < low_below).alias("low_rows"),
        count_if(F.col("stock") < 0).alias("negative_rows"),
        count_if(F.col("stock").isNull()).alias("unknown_stock"),
    )


# ---------------------------------------------------------------------------
CATEGORY_MONTHLY_TREND_SQL = SQL_DISTINCT + """
SELECT category_id, year, month, revenue,
       sum(revenue) OVER (PARTITION BY category_id, year ORDER BY month) AS year_to_date
FROM (
  SELECT p.category_id, year(oh.order_date)::INTEGER AS year, month(oh.order_date)::INTEGER AS month,
         coalesce(sum(oi.quantity * oi.price_per_unit), 0)::DOUBLE AS revenue
  FROM oi JOIN oh ON oi.order_id = oh.order_id JOIN products p ON oi.product_id = p.product_id
  GROUP BY 1, 2, 3
) m
"""


def category_monthly_trend(spark: SparkSession, source) -> DataFrame:
    """Monthly revenue per category with the running total within each year.

    Lines are summed per product and month before the product lookup, so
    the best seller's lines do not all pass through one join partition.
    """
    t = Tables.of(spark, source)
    per_product = (
        order_lines(t, order_columns=["order_id", "order_date"])
        .groupBy("product_id", F.year("order_date").alias("year"), F.month("order_date").alias("month"))
        .agg(F.sum("rev").alias("rev"))
    )
    monthly = (
        per_product.join(t.clean("products").select("product_id", "category_id"), "product_id")
        .groupBy("category_id", "year", "month")
        .agg(F.sum("rev").alias("rev"))
        .withColumn("revenue", _money_or_zero("rev"))
    )
    w = Window.partitionBy("category_id", "year").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    # Months run 1-12 within a year, so the exact decimal running sum is cheap.
    return monthly.select(
        "category_id",
        "year",
        "month",
        "revenue",
        as_double(F.sum(F.coalesce(F.col("rev"), _zero_money())).over(w)).alias("year_to_date"),
    )


# ---------------------------------------------------------------------------
SHIPPING_DELAY_HISTOGRAM_SQL = SQL_DISTINCT + """
SELECT s.shipping_providers, (s.shipping_date - oh.order_date)::INTEGER AS days, count(*)::BIGINT AS shipments
FROM shipments s JOIN oh ON s.order_id = oh.order_id
WHERE s.shipping_date IS NOT NULL AND oh.order_date IS NOT NULL
GROUP BY 1, 2
"""


def shipping_delay_histogram(spark: SparkSession, source) -> DataFrame:
    """Shipments per carrier and whole days from order to shipping."""
    t = Tables.of(spark, source)
    days = F.datediff("shipping_date", "order_date")
    return (
        t.clean("shipments")
        .join(t.clean("order_headers", ["order_id", "order_date"]), "order_id")
        .where(days.isNotNull())
        .groupBy("shipping_providers", days.cast("int").alias("days"))
        .agg(F.count(F.lit(1)).alias("shipments"))
    )


# ---------------------------------------------------------------------------
NAMESAKE_CUSTOMERS_SQL = """
WITH cu AS (SELECT DISTINCT * FROM customers),
k AS (SELECT lower(trim(coalesce(first_name, ''))) || ' ' || lower(trim(coalesce(last_name, ''))) AS name_key,
             customer_id, state FROM cu)
SELECT name_key, count(DISTINCT customer_id)::BIGINT AS customers, count(DISTINCT state)::BIGINT AS states
FROM k GROUP BY name_key HAVING count(DISTINCT customer_id) >= 2
"""


def _name_part(col: str) -> F.Column:
    return F.lower(F.regexp_replace(F.coalesce(F.col(col), F.lit("")), r"^\s+|\s+$", ""))


def namesake_customers(spark: SparkSession, source) -> DataFrame:
    """Names shared by several customer ids, ignoring case and surrounding spaces."""
    t = Tables.of(spark, source)
    keyed = t.clean("customers").select(
        F.concat(_name_part("first_name"), F.lit(" "), _name_part("last_name")).alias("name_key"), "customer_id", "state"
    )
    return (
        keyed.groupBy("name_key")
        .agg(F.countDistinct("customer_id").alias("customers"), F.countDistinct("state").alias("states"))
        .where(F.col("customers") >= 2)
    )


# ---------------------------------------------------------------------------
DAILY_SALES_SUMMARY_SQL = SQL_DISTINCT + """
, r AS (SELECT order_id, count(*) AS n, sum(quantity) AS units, sum(quantity * price_per_unit) AS rev
        FROM oi GROUP BY order_id)
SELECT oh.order_date, count(*)::BIGINT AS orders, coalesce(sum(r.n), 0)::BIGINT AS lines,
       coalesce(sum(r.units), 0)::BIGINT AS units, coalesce(sum(r.rev), 0)::DOUBLE AS revenue,
       count(DISTINCT oh.customer_id)::BIGINT AS buyers
FROM oh LEFT JOIN r ON r.order_id = oh.order_id
GROUP BY oh.order_date
"""


def daily_sales_summary(spark: SparkSession, source) -> DataFrame:
    """Per order date: orders, lines, units, revenue and distinct buyers."""
    t = Tables.of(spark, source)
    per_order = t.clean("order_headers", ["order_id", "order_date", "customer_id"]).join(
        order_rollup(t).select("order_id", "n_lines", "units", "rev"), "order_id", "left"
    )
    return per_order.groupBy("order_date").agg(
        F.count(F.lit(1)).alias("orders"),
        F.coalesce(F.sum("n_lines"), F.lit(0)).cast("bigint").alias("lines"),
        F.coalesce(F.sum("units"), F.lit(0)).cast("bigint").alias("units"),
        _money_or_zero_sum("rev").alias("revenue"),
        F.countDistinct("customer_id").alias("buyers"),
    )


# ---------------------------------------------------------------------------
REPEAT_PURCHASE_COHORTS_SQL = """
WITH o AS (SELECT DISTINCT customer_id, date_trunc('month', order_date)::DATE AS m
           FROM order_headers WHERE customer_id IS NOT NULL AND order_date IS NOT NULL),
c AS (SELECT customer_id, min(m) AS cohort_month FROM o GROUP BY customer_id),
s AS (SELECT cohort_month, count(*) AS cohort_size FROM c GROUP BY cohort_month)
SELECT c.cohort_month, date_diff('month', c.cohort_month, o.m)::INTEGER AS months_since,
       count(DISTINCT o.customer_id)::BIGINT AS active, s.cohort_size::BIGINT AS cohort_size
FROM o JOIN c ON o.customer_id = c.customer_id JOIN s ON s.cohort_month = c.cohort_month
GROUP BY 1, 2, s.cohort_size
"""


def repeat_purchase_cohorts(spark: SparkSession, source) -> DataFrame:
    """Customers active in each month after their first-order month, per first-order month.

    Orders are reduced to distinct (customer, month) pairs first, so even
    the busiest account contributes one row per month.
    """
    t = Tables.of(spark, source)
    active = (
        t.raw("order_headers")
        .where(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())
        .select("customer_id", F.trunc("order_date", "month").alias("m"))
        .distinct()
    )
    first = active.groupBy("customer_id").agg(F.min("m").alias("cohort_month"))
    sizes = first.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    per_cell = (
        active.join(first, "customer_id")
        .groupBy("cohort_month", F.months_between("m", "cohort_month").cast("int").alias("months_since"))
        .agg(F.count(F.lit(1)).alias("active"))
    )
    # One row per calendar month of first orders: bounded by the calendar.
    return per_cell.join(F.broadcast(sizes), "cohort_month")


# ---------------------------------------------------------------------------
def distinct_buyers_by_state_approx(spark: SparkSession, source, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct ordering customers per state (HyperLogLog++, ``rsd`` relative error).

    Customer ids of orders are reduced map-side to distinct ids before the
    join, so the shared guest account adds one row, not one per order.
    """
    t = Tables.of(spark, source)
    buyers = t.raw("order_headers").select("customer_id").where(F.col("customer_id").isNotNull()).distinct()
    return (
        t.clean("customers", ["customer_id", "state"])
        .join(buyers, "customer_id", "left_semi")
        .groupBy("state")
        .agg(F.approx_count_distinct("customer_id", rsd).alias("buyers"))
    )


DISTINCT_BUYERS_BY_STATE_EXACT_SQL = SQL_DISTINCT + """
SELECT cu.state, count(DISTINCT cu.customer_id)::BIGINT AS buyers
FROM oh JOIN cu ON oh.customer_id = cu.customer_id GROUP BY cu.state
"""


def order_value_quantiles(spark: SparkSession, source, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of order value per month.

    ``percentile_approx`` keeps a bounded sketch per month; with ``accuracy``
    10000 the rank error is at most 0.01% of the month's orders, and each
    answer is an actual order value.
    """
    t = Tables.of(spark, source)
    values = (
        order_rollup(t)
        .where(F.col("n_rev") > 0)
        .join(t.clean("order_headers", ["order_id", "order_date"]), "order_id")
        .select(F.year("order_date").alias("year"), F.month("order_date").alias("month"), as_double(F.col("rev")).alias("v"))
    )
    q = F.percentile_approx("v", [0.5, 0.9], accuracy)
    return (
        values.groupBy("year", "month")
        .agg(F.count(F.lit(1)).alias("orders"), q.alias("q"))
        .select("year", "month", "orders", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))
    )


def heavy_hitter_products(spark: SparkSession, source, share: float = 0.01) -> DataFrame:
    """Products on at least ``share`` of all order lines that name a product, with their line counts.

    Counts are exact: the per-product count is a map-side combined
    aggregation, so the best seller costs one partial row per task.
    """
    t = Tables.of(spark, source)
    per_product = (
        t.clean("order_items", ["order_item_id", "product_id"], by_key=True)
        .where(F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(F.count(F.lit(1)).alias("line_count"))
    )
    total = per_product.agg(F.sum("line_count").alias("n"))
    return (
        per_product.crossJoin(F.broadcast(total))
        .where(F.col("line_count") >= F.col("n") * F.lit(share))
        .select("product_id", "line_count")
    )


HEAVY_HITTER_PRODUCTS_SQL = """
WITH oi AS (SELECT DISTINCT * FROM order_items WHERE product_id IS NOT NULL),
c AS (SELECT product_id, count(*) AS line_count FROM oi GROUP BY product_id)
SELECT product_id, line_count::BIGINT AS line_count FROM c
WHERE line_count >= 0.01 * (SELECT count(*) FROM oi)
"""


def customer_value_percentile(spark: SparkSession, source) -> DataFrame:
    """Each ordering customer's revenue and the share of customers with strictly lower revenue."""
    t = Tables.of(spark, source)
    per_customer = (
        t.clean("order_headers", ["order_id", "customer_id"])
        .where(F.col("customer_id").isNotNull())
        .join(order_rollup(t).select("order_id", "rev"), "order_id", "left")
        .groupBy("customer_id")
        .agg(_money_or_zero_sum("rev").alias("lifetime_value"))
    )
    ranked = global_rank(per_customer, "lifetime_value", "_rank", ascending=True, dense=False)
    n = per_customer.agg(F.count(F.lit(1)).alias("_n"))
    return ranked.crossJoin(F.broadcast(n)).select(
        "customer_id", "lifetime_value", ((F.col("_rank") - 1).cast("double") / F.col("_n")).alias("percentile")
    )


CUSTOMER_VALUE_PERCENTILE_SQL = SQL_DISTINCT + """
, r AS (SELECT order_id, sum(quantity * price_per_unit) AS rev FROM oi GROUP BY order_id),
v AS (SELECT oh.customer_id, coalesce(sum(r.rev), 0)::DOUBLE AS lifetime_value
      FROM oh LEFT JOIN r ON r.order_id = oh.order_id WHERE oh.customer_id IS NOT NULL GROUP BY oh.customer_id)
SELECT customer_id, lifetime_value,
       (rank() OVER (ORDER BY lifetime_value) - 1)::DOUBLE / count(*) OVER () AS percentile
FROM v
"""


INSIGHTS = {
    "seller_scorecard": seller_scorecard,
    "product_performance": product_performance,
    "customer_summary": customer_summary,
    "state_category_revenue": state_category_revenue,
    "stock_cover_days": stock_cover_days,
    "order_fulfilment_gaps": order_fulfilment_gaps,
    "payment_reconciliation": payment_reconciliation,
    "price_deviation_lines": price_deviation_lines,
    "yearly_product_revenue": yearly_product_revenue,
    "seller_monthly_revenue": seller_monthly_revenue,
    "warehouse_stock_summary": warehouse_stock_summary,
    "category_monthly_trend": category_monthly_trend,
    "shipping_delay_histogram": shipping_delay_histogram,
    "namesake_customers": namesake_customers,
    "daily_sales_summary": daily_sales_summary,
    "repeat_purchase_cohorts": repeat_purchase_cohorts,
    "distinct_buyers_by_state_approx": distinct_buyers_by_state_approx,
    "order_value_quantiles": order_value_quantiles,
    "heavy_hitter_products": heavy_hitter_products,
    "customer_value_percentile": customer_value_percentile,
}

INSIGHT_SQL = {
    "seller_scorecard": SELLER_SCORECARD_SQL,
    "product_performance": PRODUCT_PERFORMANCE_SQL,
    "customer_summary": CUSTOMER_SUMMARY_SQL,
    "state_category_revenue": STATE_CATEGORY_REVENUE_SQL,
    "stock_cover_days": STOCK_COVER_DAYS_SQL,
    "order_fulfilment_gaps": ORDER_FULFILMENT_GAPS_SQL,
    "payment_reconciliation": PAYMENT_RECONCILIATION_SQL,
    "price_deviation_lines": PRICE_DEVIATION_LINES_SQL,
    "yearly_product_revenue": YEARLY_PRODUCT_REVENUE_SQL,
    "seller_monthly_revenue": SELLER_MONTHLY_REVENUE_SQL,
    "warehouse_stock_summary": WAREHOUSE_STOCK_SUMMARY_SQL,
    "category_monthly_trend": CATEGORY_MONTHLY_TREND_SQL,
    "shipping_delay_histogram": SHIPPING_DELAY_HISTOGRAM_SQL,
    "namesake_customers": NAMESAKE_CUSTOMERS_SQL,
    "daily_sales_summary": DAILY_SALES_SUMMARY_SQL,
    "repeat_purchase_cohorts": REPEAT_PURCHASE_COHORTS_SQL,
    "heavy_hitter_products": HEAVY_HITTER_PRODUCTS_SQL,
    "customer_value_percentile": CUSTOMER_VALUE_PERCENTILE_SQL,
}
