"""Keys that hold many rows: their work is spread over tasks and their rows are not multiplied on the way."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tailorbook.operators import marketing as MK
from tailorbook.operators import relational as R

DAY = dt.datetime(2018, 5, 1)


@pytest.fixture()
def plain_shuffles(spark):
    """Partitions stay as they were dealt."""
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {k: spark.conf.get(k) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    yield
    for k, v in before.items():
        spark.conf.set(k, v)


def _store(spark, carts: int, visits: int):
    """Made-up tables: one user's carts and visits, each visit from a campaign of its own, and a cart without a user."""
    orders = spark.createDataFrame(
        [(i, 7 if i else None, ("cart", "payment", "complete")[i % 3], Decimal(10), "USD", DAY) for i in range(carts + 1)],
        "order_id long, user_id long, state string, total decimal(18,4), currency string, created_at timestamp_ntz")
    touches = spark.createDataFrame(
        [(i, "visit", None, 7, "mail", None, f"c{i}", DAY) for i in range(visits)]
        + [(visits, "order", 1, None, "Mail ", None, "own", DAY), (visits + 1, "order", 0, None, "mail", None, "own", DAY)],
        "touch_id long, touch_type string, order_id long, user_id long, utm_source string, utm_medium string, "
        "utm_campaign string, created_at timestamp_ntz")
    return orders, orders.select("order_id"), touches


def test_pairs_of_a_large_user_are_spread_over_tasks(spark, plain_shuffles, monkeypatch):
    monkeypatch.setattr(R, "PAIR_BLOCK", 10, raising=False)
    got = MK.touch_points(*_store(spark, 60, 80))
    assert got.count() == got.select("order_id", "touch_id").distinct().count() == 60 * 80 + 2
    per_task = [r["count"] for r in got.groupBy(F.spark_partition_id()).count().collect()]
    assert max(per_task) < 60 * 80 / 2


def _rows_made(plan) -> int:
    """The most rows that one operator of an executed plan put out."""
    own = plan.metrics().get("numOutputRows")
    below = plan.children()
    return max([own.get().value() if own.isDefined() else 0, *(_rows_made(below.apply(i)) for i in range(below.size()))])


def test_funnel_does_not_copy_carts_for_every_campaign(spark, plain_shuffles):
    got = MK.funnel_by_campaign(*_store(spark, 90, 100))
    rows = {(r.dimension, r.value, r.step): (r.reached, r["rank"]) for r in got.collect()}
    assert len(rows) == 3 * 102
    assert [rows["source", "mail", s] for s in ("Cart", "Checkout", "Purchase")] == [(91, 1), (60, 1), (30, 1)]
    assert [rows["campaign", "c5", s][0] for s in ("Cart", "Checkout", "Purchase")] == [90, 60, 30]
    assert [rows["campaign", "own", s] for s in ("Cart", "Checkout", "Purchase")] == [(2, 101), (1, 101), (0, 101)]
    assert _rows_made(got._jdf.queryExecution().executedPlan()) < 1000
