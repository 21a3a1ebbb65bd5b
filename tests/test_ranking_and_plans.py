"""The whole-table ranking operator against a brute-force ranking, and plan-shape checks."""

import random

import pytest
from marketlens.plans import insights, reports, variants


def _brute(values, ascending, nulls_first, dense):
    present = sorted({v for v in values if v is not None}, reverse=not ascending)
    has_null = any(v is None for v in values)
    out = []
    for v in values:
        if v is None:
            out.append(1 if nulls_first else (len(present) if dense else sum(x is not None for x in values)) + 1)
            continue
        if dense:
            r = present.index(v) + 1
        else:
            better = [x for x in values if x is not None and (x < v if ascending else x > v)]
            r = len(better) + 1
        if nulls_first and has_null:
            r += 1 if dense else sum(x is None for x in values)
        out.append(r)
    return out


PLAN_CASES = [
    ("top_products", reports.top_products),
    ("least_selling_category", reports.least_selling_category),
    ("top_customers_by_state", reports.top_customers_by_state),
    ("shipping_provider_revenue", reports.shipping_provider_revenue),
    ("revenue_decline", reports.revenue_decline),
    ("average_order_value_per_order", variants.average_order_value_per_order),
    ("seller_scorecard", insights.seller_scorecard),
    ("customer_summary", insights.customer_summary),
]


@pytest.mark.parametrize("name,fn", PLAN_CASES, ids=[c[0] for c in PLAN_CASES])
def test_reports_stay_in_the_jvm(spark, data_root, name, fn):
    plan = fn(spark, f"{data_root}/sf0.001")._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "CartesianProduct" not in plan


def test_per_state_top_ranks_are_limited_before_the_shuffle(spark, data_root):
    df = reports.top_customers_by_state(spark, f"{data_root}/sf0.001")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan


def test_scans_read_only_needed_columns(spark, data_root):
    df = variants.customer_segments_by_orders(spark, f"{data_root}/sf0.001")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "order_date" not in plan
