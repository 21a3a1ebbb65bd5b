"""Declared schemas, keys, references and text limits of the ten tables."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql.types import StructType, _parse_datatype_string


@dataclass(frozen=True)
class TableSpec:
    """One table: its declared columns, key and how repeats are spread.

    ``unique`` says the key is never held by two rows, so the table has no
    exact repeats and needs no de-duplication.  ``cluster_by`` is the column a
    de-duplication shuffles on; for order lines it is the order id, so the
    same partitioning serves the join to orders.
    """

    name: str
    ddl: str
    key: str
    unique: bool
    cluster_by: str
    defaults: dict = field(default_factory=dict)

    @property
    def schema(self) -> StructType:
        return _parse_datatype_string(self.ddl)

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]


TABLES: dict[str, TableSpec] = {
    spec.name: spec
    for spec in [
        TableSpec("product_categories", "category_id BIGINT, category_name STRING", "category_id", True, "category_id"),
        TableSpec(
            "customers",
            "customer_id BIGINT, first_name STRING, last_name STRING, state STRING, address STRING",
            "customer_id",
            False,
            "customer_id",
            defaults={"address": "xxxx"},
        ),
        TableSpec("sellers", "seller_id BIGINT, seller_name STRING, origin STRING", "seller_id", True, "seller_id"),
        TableSpec(
            "products",
            "product_id BIGINT, product_name STRING, price DECIMAL(12,2), cogs DECIMAL(12,2), category_id BIGINT",
            "product_id",
            True,
            "product_id",
        ),
        TableSpec(
            "order_headers",
            "order_id BIGINT, order_date DATE, customer_id BIGINT, seller_id BIGINT, order_status STRING",
            "order_id",
            False,
            "order_id",
        ),
        TableSpec(
            "order_items",
            "order_item_id BIGINT, order_id BIGINT, product_id BIGINT, quantity INT, price_per_unit DECIMAL(12,2)",
            "order_item_id",
            False,
            "order_id",
        ),
        TableSpec(
            "payments",
            "payment_id BIGINT, order_id BIGINT, payment_date DATE, payment_status STRING",
            "payment_id",
            True,
            "order_id",
        ),
        TableSpec(
            "shipments",
            "shipping_id BIGINT, order_id BIGINT, shipping_date DATE, return_date DATE, "
            "shipping_providers STRING, delivery_status STRING",
            "shipping_id",
            True,
            "order_id",
        ),
        TableSpec(
            "inventory",
            "inventory_id BIGINT, product_id BIGINT, stock INT, warehouse_id BIGINT, last_stock_date STRING",
            "inventory_id",
            True,
            "product_id",
        ),
        TableSpec(
            "sale_requests",
            "request_seq BIGINT, requested_at TIMESTAMP, received_at TIMESTAMP, order_id BIGINT, "
            "customer_id BIGINT, seller_id BIGINT, order_item_id BIGINT, product_id BIGINT, quantity INT",
            "request_seq",
            True,
            "request_seq",
        ),
    ]
}

# Tables that some jobs read beside the ten: a session is recorded when its
# order is placed and never changed later.
SIDE_TABLES: dict[str, TableSpec] = {
    "checkout_sessions": TableSpec(
        "checkout_sessions",
        "session_id BIGINT, order_id BIGINT, device STRING, pages_viewed INT, option_changes INT, "
        "basket_seconds INT, gift BOOLEAN",
        "session_id",
        True,
        "order_id",
    ),
    "events": TableSpec(
        "events",
        "event_id BIGINT, ts TIMESTAMP_NTZ, user_id BIGINT, event_type STRING, value DOUBLE, props STRING",
        "event_id",
        False,
        "user_id",
    ),
}

# The eight declared references: (child table, column, parent table).  Each
# parent is referenced through its first column.
FOREIGN_KEYS: list[tuple[str, str, str]] = [
    ("products", "category_id", "product_categories"),
    ("order_headers", "customer_id", "customers"),
    ("order_headers", "seller_id", "sellers"),
    ("order_items", "order_id", "order_headers"),
    ("order_items", "product_id", "products"),
    ("payments", "order_id", "order_headers"),
    ("shipments", "order_id", "order_headers"),
    ("inventory", "product_id", "products"),
]

# Declared character limits of text columns: (table, column, limit).  The
# sellers origin limit is the widened one; ORIGIN_LIMIT_BEFORE is the old one.
TEXT_LIMITS: list[tuple[str, str, int]] = [
    ("product_categories", "category_name", 20),
    ("customers", "first_name", 20),
    ("customers", "last_name", 20),
    ("customers", "state", 20),
    ("customers", "address", 5),
    ("sellers", "seller_name", 25),
    ("sellers", "origin", 15),
    ("products", "product_name", 50),
    ("order_headers", "order_status", 15),
    ("payments", "payment_status", 20),
    ("shipments", "shipping_providers", 15),
    ("shipments", "delivery_status", 15),
]
ORIGIN_LIMIT_BEFORE = 5
ORIGIN_LIMIT_AFTER = 15

# Tables that make up the store (the sale-request feed is an input to it).
STORE_TABLES = [name for name in TABLES if name != "sale_requests"]
