"""Predictive jobs: return risk of open order lines, and next month's demand per product.

Both are built from DataFrame aggregates and Spark ML, so training and
scoring run on the executors.  Neither has one right answer; their tests
check held-out accuracy and hand-computed forecasts instead.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.plans.common import DEFAULT_AS_OF, lines
from marketlens.session import output_dir
from marketlens.sources.tables import Tables, distinct_rows

OPEN_STATUS = "Inprogress"
# Outcomes of orders dated from this day on are held out from training.
HELD_OUT_FROM = "2025-01-01"
RATE_KEYS = ["product_id", "seller_id", "customer_id", "category_id"]
BEHAVIOUR = ["pages", "option_changes", "log_seconds", "gift", "phone", "tablet", "no_session"]
FEATURES = [f"{key}_rate" for key in RATE_KEYS] + ["log_price", "quantity", "discount"] + BEHAVIOUR


def _sessions(t: Tables) -> DataFrame:
    """Checkout behaviour per order, averaged over its sessions."""
    device = F.lower(F.trim("device"))
    return (
        t.clean("checkout_sessions")
        .where(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(
            F.avg("pages_viewed").alias("pages"),
            F.avg("option_changes").cast("double").alias("option_changes"),
            # Seconds of 0 or a whole day are recording faults.
            F.avg(F.when(F.col("basket_seconds").between(1, 86_399), F.log("basket_seconds"))).alias("log_seconds"),
            F.avg(F.col("gift").cast("double")).alias("gift"),
            F.avg((device == "phone").cast("double")).alias("phone"),
            F.avg((device == "tablet").cast("double")).alias("tablet"),
        )
    )


def order_line_inputs(t: Tables) -> DataFrame:
    """Every distinct line of an existing order with what is known when it is placed, and its outcome.

    ``returned`` is 1 if a shipment of the order is marked 'Returned', and
    NULL if nothing was shipped.  ``is_open`` marks orders still in progress.
    Shipments and status feed these two columns only, never an input.
    """
    shipped = (
        t.clean("shipments")
        .where(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(F.max(F.coalesce(F.col("delivery_status") == "Returned", F.lit(False)).cast("int")).alias("returned"))
    )
    orders = t.clean("order_headers").join(shipped, "order_id", "left").join(_sessions(t), "order_id", "left")
    products = t.clean("products").select("product_id", "category_id", F.col("price").alias("list_price"))
    price = F.coalesce("price_per_unit", "list_price", F.lit(0)).cast("double")
    # Lines get their product on the way to their order, while they have few columns.
    sold = t.raw("order_items").where(F.col("order_id").isNotNull()).join(products, "product_id", "left")
    return (
        distinct_rows(sold, "order_id")
        .join(orders, "order_id")
        .select(
            "order_item_id",
            "order_id",
            "order_date",
            *RATE_KEYS,
            F.coalesce("quantity", F.lit(1)).cast("double").alias("quantity"),
            F.log1p(F.greatest(price, F.lit(0.0))).alias("log_price"),
            F.coalesce(F.try_divide(price, F.col("list_price").cast("double")), F.lit(1.0)).alias("discount"),
            *[name for name in BEHAVIOUR if name != "no_session"],
            F.col("order_status").eqNullSafe(OPEN_STATUS).alias("is_open"),
            "returned",
        )
    )


def with_vector(inputs: DataFrame) -> DataFrame:
    """``inputs`` with its ``FEATURES`` as one vector."""
    return VectorAssembler(inputCols=FEATURES, outputCol="features").transform(inputs)


@dataclass
class ReturnModel:
    """A fitted return model: past rates per key, mean behaviour for gaps, and the regression."""

    rates: dict[str, DataFrame]
    base_rate: float
    usual: dict[str, float]
    regression: LogisticRegressionModel | None

    def inputs(self, df: DataFrame, weight: float = 50.0) -> DataFrame:
        """Add the smoothed past rates and fill what was not recorded with its mean: all of ``FEATURES``."""
        out = df.withColumn("no_session", F.col("option_changes").isNull().cast("double")).fillna(self.usual)
        for key in RATE_KEYS:
            # The category table has a fixed, small number of rows.
            rates = F.broadcast(self.rates[key]) if key == "category_id" else self.rates[key]
            out = out.join(rates, key, "left").withColumn(
                f"{key}_rate",
                (F.coalesce(f"_returned_{key}", F.lit(0)) + F.lit(weight * self.base_rate))
                / (F.coalesce(f"_lines_{key}", F.lit(0)) + F.lit(weight)),
            )
        return out

    def score(self, df: DataFrame) -> DataFrame:
        """``df`` with a ``return_probability``; the base rate where there was nothing to learn from."""
        if self.regression is None:
            return df.withColumn("return_probability", F.lit(self.base_rate))
        scored = self.regression.transform(with_vector(self.inputs(df)))
        return scored.withColumn("return_probability", vector_to_array("probability")[1])


def fit_return_model(past: DataFrame) -> ReturnModel:
    """Fit the model on past lines with a known outcome.

    Return rates per product, seller, customer and category come from one
    half of the orders and the regression from the other half, so no line's
    own outcome is among its inputs.  The regression reads its inputs several
    times, so they are stored first.
    """
    half = F.pmod(F.xxhash64("order_id"), F.lit(2))
    counted, fitted = past.where(half == 0), past.where(half == 1)
    gaps = [name for name in BEHAVIOUR if name != "no_session"]
    means = past.agg(F.avg("returned").alias("returned"), *[F.avg(name).alias(name) for name in gaps]).first()
    model = ReturnModel(
        rates={
            key: counted.where(F.col(key).isNotNull())
            .groupBy(key)
            .agg(F.sum("returned").alias(f"_returned_{key}"), F.count(F.lit(1)).alias(f"_lines_{key}"))
            for key in RATE_KEYS
        },
        base_rate=float(means["returned"] or 0.0),
        usual={name: float(means[name] or 0.0) for name in gaps},
        regression=None,
    )
    if fitted.select("returned").distinct().count() == 2:
        regression = LogisticRegression(labelCol="returned", maxIter=50, regParam=1e-4)
        path = output_dir(past.sparkSession, "return_model_inputs")
        model.inputs(fitted).select("returned", *FEATURES).write.option("compression", "zstd").parquet(path)
        model.regression = regression.fit(with_vector(past.sparkSession.read.parquet(path)))
    return model


def return_risk_scoring(spark: SparkSession, source, held_out_from: str = HELD_OUT_FROM) -> DataFrame:
    """Probability of a return for each line of an open order, and for held-out past lines.

    A logistic regression learns from shipped lines of orders dated before
    ``held_out_from``.  Its inputs are known when an order is placed: how the
    shopper browsed, price, quantity, discount, and past return rates.  Lines
    shipped later are scored too (``is_open`` false), so that accuracy can be
    followed.  Both sets come from one stored table of inputs.
    """
    t = Tables.of(spark, source)
    folder = output_dir(spark, "return_risk_scoring")
    order_line_inputs(t).write.option("compression", "zstd").parquet(f"{folder}/inputs")
    stored = spark.read.parquet(f"{folder}/inputs")
    known = ~F.col("is_open") & F.col("returned").isNotNull()
    held_out = known & (F.col("order_date") >= F.to_date(F.lit(held_out_from)))
    model = fit_return_model(stored.where(known & (F.col("order_date") < F.to_date(F.lit(held_out_from)))))
    scored = model.score(stored.where(F.col("is_open") | held_out))
    return scored.select("order_item_id", "is_open", "return_probability")


# ---------------------------------------------------------------------------
def monthly_units(t: Tables, as_of: str) -> DataFrame:
    """Units per product and month (as a month index) of existing orders up to ``as_of``."""
    orders = t.clean("order_headers", ["order_id", "order_date"]).where(F.col("order_date") <= F.to_date(F.lit(as_of)))
    month_index = F.year("order_date") * 12 + F.month("order_date") - 1
    return (
        lines(t)
        .join(orders, "order_id")
        .where(F.col("product_id").isNotNull())
        .groupBy("product_id", month_index.alias("m"))
        .agg(F.coalesce(F.sum("quantity"), F.lit(0)).cast("double").alias("units"))
    )


def forecast_from_monthly(monthly: DataFrame, last_month: int) -> DataFrame:
    """Next month's units per product from its monthly history (month indexes up to ``last_month``).

    The level is a weighted mean of the last three months (0.5, 0.3, 0.2;
    months without sales count as 0).  It is scaled by a seasonal factor:
    the same calendar month a year before over the mean month of that year,
    both smoothed by one unit and kept within [0.5, 2], as one year's month
    is a noisy guide.  Returns booked as negative units can pull the level
    below zero; the forecast is then 0.
    """
    target = last_month + 1
    m = F.col("m")

    def s(cond: F.Column) -> F.Column:
        return F.sum(F.when(cond, F.col("units")).otherwise(F.lit(0.0)))

    per_product = monthly.groupBy("product_id").agg(
        s(m == last_month).alias("m1"),
        s(m == last_month - 1).alias("m2"),
        s(m == last_month - 2).alias("m3"),
        s(m == target - 12).alias("same_month_last_year"),
        s((m > last_month - 12) & (m <= last_month)).alias("last_12"),
        s((m > target - 24) & (m <= target - 12)).alias("year_before"),
    )
    level = F.col("m1") * 0.5 + F.col("m2") * 0.3 + F.col("m3") * 0.2
    season = (F.col("same_month_last_year") + 1) / (F.col("year_before") / 12 + 1)
    factor = F.least(F.greatest(season, F.lit(0.5)), F.lit(2.0))
    return per_product.select(
        "product_id",
        F.lit(target).alias("m"),
        level.alias("level"),
        factor.alias("seasonal_factor"),
        F.greatest(level * factor, F.lit(0.0)).alias("forecast_units"),
        (F.col("last_12") / 12).alias("mean_monthly_units"),
    )


def product_demand_forecast(spark: SparkSession, source, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Forecast next month's units per product, with current stock and months of cover.

    ``as_of`` closes the history; the forecast is for the calendar month
    after it.
    """
    t = Tables.of(spark, source)
    y, mo = int(as_of[:4]), int(as_of[5:7])
    last_month = y * 12 + mo - 1
    fc = forecast_from_monthly(monthly_units(t, as_of), last_month)
    stock = t.clean("inventory").groupBy("product_id").agg(F.sum("stock").cast("bigint").alias("stock"))
    return fc.join(stock, "product_id", "left").select(
        "product_id",
        F.make_date((F.col("m") / 12).cast("int"), (F.col("m") % 12 + 1).cast("int"), F.lit(1)).alias("forecast_month"),
        "forecast_units",
        "level",
        "seasonal_factor",
        "mean_monthly_units",
        "stock",
        F.when(F.col("forecast_units") > 0, F.col("stock") / F.col("forecast_units")).alias("months_of_cover"),
    )


MODELS = {
    "return_risk_scoring": return_risk_scoring,
    "product_demand_forecast": product_demand_forecast,
}
