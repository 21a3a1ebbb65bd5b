"""marketlens: e-commerce analytics on Spark DataFrames.

The library reads ten e-commerce tables (categories, customers, sellers,
products, orders, order lines, payments, shipments, stock and a sale-request
feed), checks and cleans them, answers business reports over them, and
records batches or streams of sales against orders and stock.

Every query is a function ``(spark, source, **params) -> DataFrame`` where
``source`` is a folder of Parquet tables or an already loaded
:class:`marketlens.sources.tables.Tables` bundle.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
