"""A plain serial loop over sale requests: the behaviour the Spark admission must reproduce."""

from __future__ import annotations

import duckdb


def serial_decisions(folder: str) -> dict[int, tuple[str, int | None, int | None]]:
    """request_seq -> (status, level_before, level_after), deciding one request at a time."""
    con = duckdb.connect()

    def q(sql: str) -> list:
        return con.execute(sql.replace("{d}", folder)).fetchall()

    levels = dict(q("SELECT product_id, max(stock) FROM '{d}/inventory.parquet' WHERE stock IS NOT NULL AND product_id IS NOT NULL GROUP BY 1"))
    products = {r[0] for r in q("SELECT product_id FROM '{d}/products.parquet'")}
    customers = {r[0] for r in q("SELECT customer_id FROM '{d}/customers.parquet'")}
    sellers = {r[0] for r in q("SELECT seller_id FROM '{d}/sellers.parquet'")}
    orders = {r[0] for r in q("SELECT order_id FROM '{d}/order_headers.parquet'")}
    items = {r[0] for r in q("SELECT order_item_id FROM '{d}/order_items.parquet'")}
    out = {}
    for seq, oid, cid, sid, iid, pid, qty in q(
        "SELECT request_seq, order_id, customer_id, seller_id, order_item_id, product_id, quantity "
        "FROM '{d}/sale_requests.parquet' ORDER BY request_seq"
    ):
        level = levels.get(pid)
        before = level
        if level is None or qty is None or level < qty:
            status = "insufficient_stock"
        elif (
            pid not in products
            or oid is None
            or iid is None
            or oid in orders
            or iid in items
            or (cid is not None and cid not in customers)
            or (sid is not None and sid not in sellers)
        ):
            status = "constraint_violation"
        else:
            status = "accepted"
            levels[pid] = level - qty
            orders.add(oid)
            items.add(iid)
        out[seq] = (status, before, levels.get(pid))
    return out
