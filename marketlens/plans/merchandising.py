"""Jobs that help decide what to offer together and where to move stock."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pyspark.sql.window import Window

from marketlens.operators.components import connected_components
from marketlens.sources.tables import Tables, distinct_rows

FREQUENTLY_BOUGHT_TOGETHER_SQL = """
WITH b AS (
  SELECT DISTINCT order_id, product_id FROM order_items
  WHERE product_id IS NOT NULL AND order_id IN (SELECT order_id FROM order_headers)
), n AS (SELECT product_id, count(*) AS orders FROM b GROUP BY product_id),
pairs AS (
  SELECT x.product_id AS a, y.product_id AS b, count(*) AS together
  FROM b x JOIN b y ON x.order_id = y.order_id AND x.product_id < y.product_id GROUP BY 1, 2
)
SELECT pairs.a AS product_a, pairs.b AS product_b, together::BIGINT AS orders_together,
       na.orders::BIGINT AS orders_a, nb.orders::BIGINT AS orders_b,
       together::DOUBLE * (SELECT count(DISTINCT order_id) FROM b) / (na.orders::DOUBLE * nb.orders) AS lift
FROM pairs JOIN n na ON na.product_id = pairs.a JOIN n nb ON nb.product_id = pairs.b
"""


def frequently_bought_together(spark: SparkSession, source) -> DataFrame:
    """Product pairs bought in the same order, with their lift over chance.

    Baskets are the distinct products of each existing order.  They are
    shuffled once on the order id; the distinct, the join with orders and the
    pairing of a basket with itself all use that partitioning, and pairs are
    counted map-side before they move.
    """
    t = Tables.of(spark, source)
    bought = t.raw("order_items").select("order_id", "product_id").where("order_id IS NOT NULL AND product_id IS NOT NULL")
    baskets = distinct_rows(bought, "order_id").join(t.raw("order_headers").select("order_id"), "order_id", "left_semi")
    pairs = (
        baskets.withColumnRenamed("product_id", "product_a")
        .join(baskets.withColumnRenamed("product_id", "product_b"), "order_id")
        .where(F.col("product_a") < F.col("product_b"))
        .groupBy("product_a", "product_b")
        .agg(F.count(F.lit(1)).alias("orders_together"))
    )
    per_product = baskets.groupBy("product_id").agg(F.count(F.lit(1)).alias("n"))
    n_baskets = baskets.groupBy("order_id").agg(F.lit(1).alias("one")).agg(F.count("one").alias("n_baskets"))
    return (
        pairs.join(per_product.select(F.col("product_id").alias("product_a"), F.col("n").alias("orders_a")), "product_a")
        .join(per_product.select(F.col("product_id").alias("product_b"), F.col("n").alias("orders_b")), "product_b")
        # One row.
        .crossJoin(F.broadcast(n_baskets))
        .select(
            "product_a",
            "product_b",
            "orders_together",
            "orders_a",
            "orders_b",
            (
                F.col("orders_together").cast("double")
                * F.col("n_baskets")
                / (F.col("orders_a").cast("double") * F.col("orders_b"))
            ).alias("lift"),
        )
    )


# ---------------------------------------------------------------------------
STOCK_TRANSFER_SUGGESTIONS_SQL = """
WITH s AS (
  SELECT product_id, warehouse_id, sum(stock)::BIGINT AS stock FROM inventory
  WHERE product_id IS NOT NULL AND warehouse_id IS NOT NULL AND stock IS NOT NULL GROUP BY 1, 2
)
SELECT p.product_id, p.product_name, f.warehouse_id AS from_warehouse, w.warehouse_id AS to_warehouse,
       f.stock AS from_stock, w.stock AS to_stock, 20 - w.stock AS shortfall
FROM s f JOIN s w ON f.product_id = w.product_id AND f.stock >= 100 AND w.stock < 20
JOIN products p ON p.product_id = f.product_id
"""


def stock_transfer_suggestions(
    spark: SparkSession, source, alert_level: int = 20, plenty: int = 100
) -> DataFrame:
    """Warehouse pairs where one holds ``plenty`` of a product and the other less than ``alert_level``.

    ``shortfall`` is what lifts the receiving warehouse to the alert level.
    Stock is summed per product and warehouse before warehouses are paired.
    """
    t = Tables.of(spark, source)
    held = (
        t.clean("inventory")
        .where("product_id IS NOT NULL AND warehouse_id IS NOT NULL AND stock IS NOT NULL")
        .groupBy("product_id", "warehouse_id")
        .agg(F.sum("stock").alias("stock"))
    )
    givers = held.where(F.col("stock") >= plenty).select(
        "product_id", F.col("warehouse_id").alias("from_warehouse"), F.col("stock").alias("from_stock")
    )
    takers = held.where(F.col("stock") < alert_level).select(
        "product_id", F.col("warehouse_id").alias("to_warehouse"), F.col("stock").alias("to_stock")
    )
    return (
        givers.join(takers, "product_id")
        .join(t.clean("products").select("product_id", "product_name"), "product_id")
        .select(
            "product_id",
            "product_name",
            "from_warehouse",
            "to_warehouse",
            "from_stock",
            "to_stock",
            (F.lit(alert_level) - F.col("to_stock")).alias("shortfall"),
        )
    )


# ---------------------------------------------------------------------------
def stock_transfer_plan(spark: SparkSession, source, alert_level: int = 20) -> DataFrame:
    """How many units of each product to move between which warehouses.

    Warehouses above ``alert_level`` give what they hold beyond it, the others get what they lack.  Per
    product, the units given and those lacking are laid out on two lines, one warehouse after another; where
    a giver's stretch overlaps a taker's, the overlap is moved.  So nobody gives or gets too much, all that
    can be covered is, and a product needs fewer transfers than it has warehouses.
    """
    t = Tables.of(spark, source)
    held = (
        t.clean("inventory")
        .where("product_id IS NOT NULL AND warehouse_id IS NOT NULL AND stock IS NOT NULL")
        .join(t.raw("products").select("product_id"), "product_id", "left_semi")
        .groupBy("product_id", "warehouse_id")
        .agg((F.sum("stock") - alert_level).alias("over"))
    )

    def laid_out(rows: DataFrame, warehouse: str, first: str, last: str) -> DataFrame:
        line = Window.partitionBy("product_id").orderBy("warehouse_id")
        rows = rows.withColumn(last, F.sum(F.abs("over")).over(line))
        return rows.select("product_id", F.col("warehouse_id").alias(warehouse), (F.col(last) - F.abs("over")).alias(first), last)

    givers = laid_out(held.where("over > 0"), "from_warehouse", "g0", "g1")
    takers = laid_out(held.where("over < 0"), "to_warehouse", "t0", "t1")
    units = F.least("g1", "t1") - F.greatest("g0", "t0")
    return givers.join(takers, "product_id").select("product_id", "from_warehouse", "to_warehouse", units.alias("units")).where("units > 0")


# ---------------------------------------------------------------------------
PRODUCT_GROUPS_SQL = f"""
WITH RECURSIVE pairs AS ({FREQUENTLY_BOUGHT_TOGETHER_SQL}),
links AS (
  SELECT product_a AS a, product_b AS b FROM pairs WHERE orders_together >= 5 AND lift >= 4
  UNION ALL SELECT product_b, product_a FROM pairs WHERE orders_together >= 5 AND lift >= 4
), reached AS (
  SELECT a AS product_id, a AS other FROM links
  UNION SELECT r.product_id, l.b FROM reached r JOIN links l ON l.a = r.other
), groups AS (SELECT product_id, min(other) AS group_id, count(*)::BIGINT AS group_size FROM reached GROUP BY product_id)
SELECT g.group_id, g.product_id, (SELECT count(*) FROM links WHERE a = g.product_id)::BIGINT AS links, g.group_size
FROM groups g
"""


def product_groups(spark: SparkSession, source, least_orders: int = 5, least_lift: float = 4.0) -> DataFrame:
    """Groups of products that are bought together, for bundles and shelf layout.

    Two products are linked if they share at least ``least_orders`` orders and at least ``least_lift`` times
    as many as by chance, so a best-seller does not join everything.  A group is what links connect; its id
    is its smallest product.
    """
    pairs = frequently_bought_together(spark, source)
    pairs = pairs.where((F.col("orders_together") >= least_orders) & (F.col("lift") >= least_lift))
    links = pairs.select(F.col("product_a").alias("a"), F.col("product_b").alias("b")).checkpoint()
    groups = connected_components(links).select(F.col("node").alias("product_id"), F.col("component").alias("group_id"))
    degrees = links.union(links.select("b", "a")).groupBy(F.col("a").alias("product_id")).agg(F.count("*").alias("links"))
    sizes = groups.groupBy("group_id").agg(F.count("*").alias("group_size"))
    return groups.join(degrees, "product_id").join(sizes, "group_id").select("group_id", "product_id", "links", "group_size")


MERCHANDISING = {
    "frequently_bought_together": frequently_bought_together,
    "stock_transfer_suggestions": stock_transfer_suggestions,
    "stock_transfer_plan": stock_transfer_plan,
    "product_groups": product_groups,
}
MERCHANDISING_SQL = {
    "frequently_bought_together": FREQUENTLY_BOUGHT_TOGETHER_SQL,
    "stock_transfer_suggestions": STOCK_TRANSFER_SUGGESTIONS_SQL,
    "product_groups": PRODUCT_GROUPS_SQL,
}
