"""Reports without exact SQL: checked against brute force, round trips and error bounds."""

from __future__ import annotations

import datetime as dt
import json
import math

from marketlake.plans import customer_reports, order_reports
from marketlake.tables import read_table
from duck_compare import duck


def test_order_sample_is_repeatable_and_within_bounds(spark, sf001):
    ids = read_table(spark, sf001, "shop_orders").where("order_id IS NOT NULL") \
        .select("order_id").distinct()
    n = ids.count()
    first = order_reports.order_sample(spark, sf001, fraction=0.1, seed=42)
    again = order_reports.order_sample(spark, sf001, fraction=0.1, seed=42)
    got = first.count()
    assert first.exceptAll(again).count() == 0
    assert first.groupBy("order_id").count().where("count > 1").count() == 0
    assert first.join(ids, "order_id", "left_anti").count() == 0
    assert abs(got - 0.1 * n) <= 4 * math.sqrt(n * 0.1 * 0.9)


def test_orders_as_json_parses_back_to_the_row(spark, odd_dir):
    docs = order_reports.orders_as_json(spark, odd_dir).collect()
    cleaned = duck(odd_dir).execute(
        "SELECT DISTINCT * FROM shop_orders WHERE NOT (order_id IS NULL AND customer_id IS NULL "
        "AND order_status IS NULL AND order_purchase_timestamp IS NULL "
        "AND order_approved_at IS NULL AND order_delivered_carrier_date IS NULL "
        "AND order_delivered_customer_date IS NULL AND order_estimated_delivery_date IS NULL)")
    cols = [d[0] for d in cleaned.description]
    want = sorted(json.dumps({c: (v.isoformat() if isinstance(v, dt.datetime) else v)
                              for c, v in zip(cols, row) if v is not None}, sort_keys=True)
                  for row in cleaned.fetchall())

    def parsed(doc: str) -> str:
        obj = json.loads(doc)
        for key, value in obj.items():
            if key.startswith("order_") and key not in ("order_id", "order_status"):
                obj[key] = dt.datetime.fromisoformat(value).isoformat()
        return json.dumps(obj, sort_keys=True)

    assert sorted(parsed(d.document) for d in docs) == want
    assert all(json.loads(d.document).get("order_id") == d.order_id for d in docs)


def test_orders_preview_rows_come_from_the_metrics(spark, sf001):
    preview = order_reports.orders_preview(spark, sf001)
    metrics = order_reports.order_delivery_metrics(spark, sf001)
    assert preview.count() == 5 and preview.columns == metrics.columns
    assert preview.exceptAll(metrics).count() == 0


def test_approx_distinct_people_within_ten_percent(spark, sf001):
    got = {r.customer_state: r.people
           for r in customer_reports.approx_distinct_customers_by_state(spark, sf001).collect()}
    exact = dict(duck(sf001).execute(
        "SELECT customer_state, count(DISTINCT customer_unique_id) FROM shop_customers "
        "GROUP BY 1").fetchall())
    assert set(got) == set(exact)
    for state, n in exact.items():
        assert abs(got[state] - n) <= 0.1 * n


def test_approx_percentiles_are_values_of_the_state_within_rank_error(spark, sf001):
    rows = customer_reports.approx_lead_time_percentiles(spark, sf001).collect()
    leads = {}
    for r in customer_reports.customer_orders_with_leads(spark, sf001).collect():
        leads.setdefault(r.customer_state, []).append(r.delivery_lead_time)
    for r in rows:
        values = sorted(leads[r.customer_state])
        assert r.orders == len(values)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert v in values
            lo = sum(x < v for x in values)
            hi = sum(x <= v for x in values)
            target = q * len(values)
            assert lo - 0.01 * len(values) - 1 <= target <= hi + 0.01 * len(values) + 1
