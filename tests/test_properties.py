"""Properties over random small inputs: idempotence, order-independence, row counts."""

from __future__ import annotations

import datetime as dt
from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from marketlake.operators.cleaning import clean_table
from marketlake.operators.current_state import current_state, merge_upsert
from marketlake.schemas import ORDERS

SETTINGS = settings(max_examples=12, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])

ids = st.sampled_from(["o1", "o2", "o3", None])
statuses = st.sampled_from(["delivered", "Delivered ", "shipped", " SHIPPED", None])
times = st.one_of(st.none(), st.datetimes(min_value=dt.datetime(2018, 1, 1),
                                          max_value=dt.datetime(2018, 1, 3)).map(
    lambda t: t.replace(microsecond=0, second=0)))
order_rows = st.lists(st.tuples(ids, st.sampled_from(["c1", "c2", None]), statuses,
                                times, times, times, times, times), max_size=12)


def multiset(df):
    return Counter(tuple(r) for r in df.collect())


@SETTINGS
@given(rows=order_rows)
def test_cleaning_is_idempotent(spark, rows):
    df = spark.createDataFrame(rows, ORDERS)
    once = clean_table(df)
    assert multiset(clean_table(once)) == multiset(once)
    assert set(multiset(once)) == {r for r in set(rows) if any(v is not None for v in r)}


@SETTINGS
@given(rows=order_rows, cut=st.integers(min_value=0, max_value=12))
def test_current_state_ignores_order_and_batches(spark, rows, cut):
    whole = multiset(current_state(spark.createDataFrame(rows, ORDERS)))
    reversed_rows = multiset(current_state(spark.createDataFrame(rows[::-1] + rows, ORDERS)))
    first = current_state(spark.createDataFrame(rows[:cut], ORDERS))
    merged = multiset(merge_upsert(first, spark.createDataFrame(rows[cut:], ORDERS)))
    assert whole == reversed_rows == merged
    assert len(whole) == len({r[0] for r in rows if r[0] is not None})
