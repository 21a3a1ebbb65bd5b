"""Approximate queries within their error bounds; models checked on held-out and hand-built data."""

import pytest
from pyspark.sql import functions as F

from marketlens.plans import insights, models
from oracle import duck


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_distinct_buyers_within_five_percent(spark, data_root, scale):
    folder = f"{data_root}/{scale}"
    got = {r.state: r.buyers for r in insights.distinct_buyers_by_state_approx(spark, folder).collect()}
    exact = dict(duck(folder).execute(insights.DISTINCT_BUYERS_BY_STATE_EXACT_SQL).fetchall())
    assert set(got) == set(exact)
    for state, n in exact.items():
        assert abs(got[state] - n) <= 0.05 * n


def test_order_value_quantiles_are_actual_values_near_the_rank(spark, data_root):
    folder = f"{data_root}/sf0.01"
    got = insights.order_value_quantiles(spark, folder).collect()
    con = duck(folder)
    vals = con.execute(
        """WITH oh AS (SELECT DISTINCT * FROM order_headers), oi AS (SELECT DISTINCT * FROM order_items),
        v AS (SELECT oh.order_id, year(oh.order_date) y, month(oh.order_date) m,
                     sum(oi.quantity * oi.price_per_unit)::DOUBLE AS v
              FROM oi JOIN oh ON oi.order_id = oh.order_id GROUP BY 1, 2, 3 HAVING count(oi.quantity * oi.price_per_unit) > 0)
        SELECT y, m, v FROM v"""
    ).fetchdf()
    for r in got:
        month = sorted(vals[(vals.y == r.year) & (vals.m == r.month)].v.tolist())
        assert r.orders == len(month)
        for q, p in [(0.5, r.p50), (0.9, r.p90)]:
            assert p in month
            lo = sum(x < p for x in month)
            hi = sum(x <= p for x in month)
            target = q * len(month)
            assert lo - 0.01 * len(month) - 1 <= target <= hi + 0.01 * len(month) + 1


def test_forecast_matches_hand_computation(spark):
    # Made-up history: product 1 sells 10, 20, 30 in the last three months and
    # 12 in the target month a year before; product 2 only sold long ago.
    last = 2025 * 12 + 5
    rows = [(1, last, 30.0), (1, last - 1, 20.0), (1, last - 2, 10.0), (1, last + 1 - 12, 12.0), (2, last - 30, 5.0)]
    for k in range(last - 23, last - 11):
        if k != last + 1 - 12:
            rows.append((1, k, 6.0))
    monthly = spark.createDataFrame(rows, "product_id BIGINT, m INT, units DOUBLE")
    got = {r.product_id: r for r in models.forecast_from_monthly(monthly, last).collect()}
    level = 30 * 0.5 + 20 * 0.3 + 10 * 0.2
    year_before = sum(u for p, k, u in rows if p == 1 and last - 23 < k <= last - 11)
    season = min(max((12 + 1) / (year_before / 12 + 1), 0.5), 2.0)
    assert got[1].forecast_units == pytest.approx(level * season)
    assert got[2].forecast_units == 0


def _area_under_curve(scored):
    from pyspark.ml.evaluation import BinaryClassificationEvaluator

    labelled = scored.withColumn("label", F.col("returned").cast("double"))
    return BinaryClassificationEvaluator(rawPredictionCol="return_probability", labelCol="label").evaluate(labelled)


def test_return_model_finds_a_planted_signal(spark):
    import random

    rnd = random.Random(3)
    # Made-up past lines: products 1-4 come back 80% of the time, the rest 5%.
    rows = []
    for i in range(6000):
        p = rnd.randint(1, 20)
        ret = int(rnd.random() < (0.8 if p <= 4 else 0.05))
        rows.append((i, i, p, rnd.randint(1, 5), rnd.randint(1, 300), p % 3, 2.0, 1.0 + rnd.random(), 1.0, ret))
    df = spark.createDataFrame(
        rows,
        "order_item_id BIGINT, order_id BIGINT, product_id BIGINT, seller_id BIGINT, customer_id BIGINT, "
        "category_id BIGINT, quantity DOUBLE, log_price DOUBLE, discount DOUBLE, returned INT",
    )
    # No checkout session was recorded for any of them.
    for name in models.BEHAVIOUR[:-1]:
        df = df.withColumn(name, F.lit(None).cast("double"))
    train, test = df.where("order_item_id % 4 != 0"), df.where("order_item_id % 4 = 0")
    # The best possible ranking (hot products first) scores 0.875 here; chance is 0.5.
    assert _area_under_curve(models.fit_return_model(train).score(test)) > 0.80


def test_return_model_is_accurate_on_later_orders(spark, data_root):
    folder = f"{data_root}/sf0.1"
    outcome = models.order_line_inputs(models.Tables.of(spark, folder)).select("order_item_id", "returned")
    scored = models.return_risk_scoring(spark, folder)
    later = scored.where("NOT is_open").join(outcome, "order_item_id").checkpoint()
    assert _area_under_curve(later) >= 0.75
    row = later.agg(
        F.avg("return_probability").alias("p"),
        F.avg("returned").alias("y"),
        F.avg(F.pow(F.col("return_probability") - F.col("returned"), F.lit(2))).alias("error"),
    ).first()
    assert abs(row.p - row.y) < 0.02
    assert row.error <= 0.92 * row.y * (1 - row.y)


def test_return_scores_ignore_what_happens_after_ordering(spark, data_root):
    t = models.Tables.of(spark, f"{data_root}/sf0.001")
    later = t.raw("order_headers").where("order_date >= '2025-01-01'").select("order_id").distinct()
    shipments = t.raw("shipments").join(later.withColumn("later", F.lit(True)), "order_id", "left")
    turned = shipments.withColumn(
        "delivery_status", F.when(F.col("later"), F.lit("Returned")).otherwise(F.col("delivery_status"))
    ).select(*t.raw("shipments").columns)
    before = models.return_risk_scoring(spark, t)
    after = models.return_risk_scoring(spark, t.replaced(shipments=turned, checkout_sessions=t.raw("checkout_sessions")))
    a = {r.order_item_id: r.return_probability for r in before.collect()}
    b = {r.order_item_id: r.return_probability for r in after.collect()}
    assert a and a.keys() == b.keys()
    assert all(abs(a[k] - b[k]) < 1e-6 for k in a)


def test_return_scoring_covers_odd_tables(spark, data_root):
    rows = models.return_risk_scoring(spark, f"{data_root}/odd").collect()
    assert len({r.order_item_id for r in rows}) == len(rows) > 0
    assert all(0 <= r.return_probability <= 1 for r in rows)


def test_return_model_learns_from_stored_inputs(spark, monkeypatch):
    seen = []
    fit = models.LogisticRegression.fit
    monkeypatch.setattr(models.LogisticRegression, "fit", lambda self, df: seen.append(df) or fit(self, df))
    past = spark.range(200).selectExpr(
        "id AS order_id", *[f"id % {n} AS {key}" for n, key in enumerate(models.RATE_KEYS, 3)], "1D AS log_price",
        "1D AS quantity", "1D AS discount", *[f"1D AS {name}" for name in models.BEHAVIOUR[:-1]], "CAST(id % 7 = 0 AS INT) AS returned",
    )
    models.fit_return_model(past)
    assert "Join" not in seen[0]._jdf.queryExecution().toString()  # it reads them several times
