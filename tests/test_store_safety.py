"""Exact margin ranks, product groups of any length, whole commit markers and strict CSV headers."""
from fractions import Fraction

import duckdb
import pytest
from marketlens.plans import models, reports
from marketlens.sources.ingest import SchemaMismatch, read_extract


def test_equal_margins_share_a_rank(spark, data_root):
    folder = f"{data_root}/sf0.01"
    got = reports.product_profit_margin(spark, folder).collect()
    exact = duckdb.sql(f"""
        WITH oi AS (SELECT DISTINCT * FROM '{folder}/order_items.parquet')
        SELECT p.product_id, CAST(sum(quantity * price_per_unit) * 100 AS BIGINT),
               CAST(sum(quantity * price_per_unit - p.cogs * quantity) * 100 AS BIGINT)
        FROM oi JOIN '{folder}/products.parquet' p USING (product_id) GROUP BY 1""").fetchall()
    margins = {i: Fraction(profit, revenue) for i, revenue, profit in exact if revenue and profit is not None}
    place = {m: i for i, m in enumerate(sorted(set(margins.values())), 1)}
    assert {r.product_id: r.product_rank for r in got if r.product_id in margins} == {i: place[m] for i, m in margins.items()}


def test_csv_columns_do_not_shift(spark, scratch):
    """Made-up files with reordered, missing and undeclared columns."""
    for name, text in {"a": "state,customer_id,first_name\nNorth,1,Ann\n", "b": "customer_id,nickname,first_name\n1,Nan,Ann\n"}.items():
        with open(f"{scratch}/{name}.csv", "w") as file:
            file.write(text)
    row = read_extract(spark, f"{scratch}/a.csv", "customers", "csv").first()
    assert (row.customer_id, row.first_name, row.last_name, row.state) == (1, "Ann", None, "North")
    with pytest.raises(SchemaMismatch):
        read_extract(spark, f"{scratch}/b.csv", "customers", "csv")


def test_no_forecast_is_negative(spark, data_root):
    assert models.product_demand_forecast(spark, f"{data_root}/sf0.01").where("forecast_units < 0").count() == 0
