"""Jobs over time and allocation, against plain Python."""

from collections import defaultdict
from datetime import timedelta

import duckdb
import pytest

from marketlens.plans import date_ranges, journeys, merchandising
from oracle import duck, rows_of_duck, rows_of_spark, same_rows
from serial_sales import serial_decisions

SQL_CASES = [(journeys.JOURNEYS[name], sql) for name, sql in journeys.JOURNEYS_SQL.items()]
SQL_CASES.append((merchandising.product_groups, merchandising.PRODUCT_GROUPS_SQL))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", SQL_CASES, ids=lambda x: getattr(x, "__name__", ""))
def test_matches_sql(spark, data_root, scale, job, sql):
    folder = f"{data_root}/{scale}"
    ok, message = same_rows(rows_of_spark(job(spark, folder)), rows_of_duck(duck(folder), sql))
    assert ok, message


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_transfer_plan_covers_all_it_can(spark, data_root, scale):
    folder = f"{data_root}/{scale}"
    over = defaultdict(dict)
    for product, warehouse, stock in duck(folder).execute(
        "SELECT product_id, warehouse_id, sum(stock) FROM (SELECT DISTINCT * FROM inventory) WHERE stock IS NOT NULL "
        "AND warehouse_id IS NOT NULL AND product_id IN (SELECT product_id FROM products) GROUP BY 1, 2"
    ).fetchall():
        over[product][warehouse] = int(stock) - 20
    moved = defaultdict(list)
    for row in merchandising.stock_transfer_plan(spark, folder).collect():
        moved[row.product_id].append(row)
    for product, warehouses in over.items():
        rows = moved.pop(product, [])
        gives, lacks = (sum(max(0, sign * x) for x in warehouses.values()) for sign in (1, -1))
        assert sum(r.units for r in rows) == min(gives, lacks) and len(rows) < len(warehouses)
        for row in rows:
            warehouses[row.from_warehouse] -= row.units
            warehouses[row.to_warehouse] += row.units
            assert row.units > 0 and warehouses[row.from_warehouse] >= 0 >= warehouses[row.to_warehouse]
    assert not moved


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_funnel_equals_a_search_of_all_events(spark, data_root, scale):
    folder = f"{data_root}/{scale}"
    users = defaultdict(lambda: defaultdict(list))
    for user, ts, kind in duckdb.sql(f"SELECT user_id, ts, event_type FROM '{folder}/events.parquet' WHERE ts IS NOT NULL AND user_id IS NOT NULL ORDER BY ts").fetchall():
        users[user][kind].append(ts)
    want = []
    for user, events in users.items():
        end = None
        while True:
            view = next((t for t in events["view"] if end is None or t > end), None)
            if view is None:
                break
            limit = view + timedelta(hours=72)
            click = next((t for t in events["click"] if view < t <= limit), None)
            purchase = next((t for t in events["purchase"] if click and click < t <= limit), None)
            want.append((user, view, click, purchase))
            end = purchase or limit
    got = [tuple(r) for r in journeys.purchase_funnel(spark, folder).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)


def test_stockout_losses_follow_serial_decisions(spark, data_root):
    folder = f"{data_root}/sf0.01"
    status = {seq: found[0] for seq, found in serial_decisions(folder).items()}
    con = duck(folder)
    prices = dict(con.execute("SELECT product_id, any_value(price) FROM products GROUP BY 1").fetchall())
    wishes = defaultdict(list)
    for seq, *wish in con.execute(
        "SELECT request_seq, requested_at, order_id, customer_id, seller_id, order_item_id, product_id, quantity FROM sale_requests ORDER BY 1"
    ).fetchall():
        wishes[tuple(wish)].append(status[seq])
    want = defaultdict(lambda: [0, 0])
    for (*_, product, quantity), found in wishes.items():
        if found[0] == "insufficient_stock" and "accepted" not in found and product in prices:
            want[product][0] += 1
            want[product][1] += quantity or 0
    got = {r.product_id: r for r in journeys.stockout_losses(spark, folder).collect()}
    assert {p: [r.lost_requests, r.lost_units] for p, r in got.items()} == want
    for product, row in got.items():
        price = prices[product]
        assert row.lost_revenue == (None if price is None else pytest.approx(float(price) * row.lost_units))


def test_date_ranges_stay_within_their_error(spark, data_root):
    folder = f"{data_root}/sf0.01"
    con = duck(folder)
    rows = date_ranges.date_range_buyers(spark, folder).collect()
    assert len(rows) == 54 * 55 // 2
    con.execute(
        "CREATE TABLE o AS SELECT order_date, customer_id, (SELECT sum(quantity * price_per_unit) FROM (SELECT DISTINCT * FROM order_items) i "
        "WHERE i.order_id = h.order_id)::DOUBLE AS v FROM (SELECT DISTINCT * FROM order_headers) h WHERE order_date IS NOT NULL"
    )
    for row in rows[::7]:
        n, buyers, valued, low, high = con.execute(
            "SELECT count(*), count(DISTINCT customer_id), count(v), count(*) FILTER (v <= $3), count(*) FILTER (v >= $3) FROM o "
            "WHERE order_date BETWEEN $1 AND $2", [row.first_day, row.last_day, row.median_value]
        ).fetchone()
        assert row.orders == n and abs(row.buyers - buyers) <= 0.05 * buyers
        assert min(low, high) >= 0.48 * valued and (row.median_value is None) == (valued == 0)
