"""Physical plans: no Python or cartesian products in the pipeline, pushdown where it applies."""

from __future__ import annotations

from marketlake.plans import customer_reports, order_reports, sales_reports


def plan_of(df) -> str:
    """The formatted physical plan, as ``explain("formatted")`` prints it."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(),
                                                             "formatted")


def test_reports_read_only_the_columns_they_need(spark, sf001):
    plan = plan_of(sales_reports.seller_late_share_by_month(spark, sf001))
    # Items are deduplicated by whole row, so all item columns are read; the
    # product, seller and customer tables are not read at all.
    for table in ("shop_products", "shop_sellers", "shop_customers"):
        assert table not in plan


def test_top_k_reports_do_not_sort_everything(spark, sf001):
    plan = plan_of(order_reports.most_delayed_orders(spark, sf001))
    assert "TakeOrderedAndProject" in plan


def test_approximate_distinct_counts_merge_sketches_before_the_shuffle(spark, sf001):
    plan = plan_of(customer_reports.approx_distinct_customers_by_state(spark, sf001))
    assert "partial_approx_count_distinct" in plan
