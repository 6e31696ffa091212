"""The board and budget reports on small inputs made up for the tests, with results worked by hand."""

import datetime as dt

import pytest

from tailorbook.operators import finance, planning
from test_worked_examples import D, LINE_COLS, ORDER_COLS, TS, line, order


def test_board_engagement_counts_people_and_dresses_once(spark):
    at = TS(2018, 1, 1)
    invited = [("A@x.example ", None, "pending", at), ("a@x.example", None, "accepted", at), ("b@x.example", None, "declined", at)]
    boards = spark.createDataFrame(
        [(1, 5, dt.date(2018, 6, 1), at, [(7, 5, at), (7, 6, at), (8, 5, at)], invited), (2, 5, None, at, None, None)],
        "board_id long, owner_id long, event_date date, created_at timestamp_ntz, "
        "items array<struct<product_id long, added_by long, created_at timestamp_ntz>>, "
        "invitations array<struct<email string, role string, state string, created_at timestamp_ntz>>")
    chats = spark.createDataFrame([(1, 5, at), (1, None, at)], "board_id long, user_id long, created_at timestamp_ntz")
    users = spark.createDataFrame([("a@x.example",), (None,)], "email string")
    got = {r.board_id: (r.saved_dresses, r.invited, r.accepted, r.signed_up, r.member_messages)
           for r in planning.board_engagement(boards, chats, users).collect()}
    assert got == {1: (2, 2, 1, 1, 1), 2: (0, 0, 0, 0, 0)}


def test_budget_variance_recomputes_ratios_from_sums(spark):
    o, l = [], []
    for i, (year, item) in enumerate([(2017, 100), (2018, 200), (2018, 100)], 1):
        order(o, i, item=item, total=item, completed=TS(year, 3, 1, 12))
        line(l, i, i, price=item)
    shipments = spark.createDataFrame(
        [(1, "shipped", TS(2017, 3, 5)), (2, "shipped", TS(2018, 3, 5)), (3, "shipped", TS(2018, 2, 5))],
        "order_id long, state string, shipped_at timestamp_ntz")
    products = spark.createDataFrame([(1, D(50))], "product_id long, unit_cost decimal(18,4)")
    returns = spark.createDataFrame(
        [(1, 2, TS(2018, 3, 20), TS(2018, 4, 1), 5000, "USD", "accepted")],
        "return_id long, line_id long, requested_at timestamp_ntz, refunded_at timestamp_ntz, refund_amount long, "
        "order_paid_currency string, acceptance_status string")
    budgets = spark.createDataFrame(
        [("2018-03", D(400), 4, D(100), None), ("2018-02", D(100), 1, D(50), D(0)), ("2018-05", D(9), 1, D(1), D(0))],
        "month string, gross_usd decimal(18,4), units long, cogs_usd decimal(18,4), returns_usd decimal(18,4)")
    rows = finance.budget_variance(spark.createDataFrame(o, ORDER_COLS), spark.createDataFrame(l, LINE_COLS), products,
                                   shipments, returns, budgets).collect()
    got = {(r.period, r.metric): r for r in rows}
    assert {p for p, _ in got} == {"2018-02", "2018-03", "2018-Q1", "2018"}
    assert (got["2018-03", "gross"].prior, got["2018-03", "gross"].change, got["2018-03", "gross"].budget_share) == (100, 1, 0.5)
    assert got["2018-02", "gross"].prior is None and got["2018-Q1", "asp"].actual == 150
    assert got["2018", "cogs"].actual == pytest.approx(2 * 52.8 + 0.029 * 300)
    assert got["2018", "return_rate"].actual == pytest.approx(50 / 300) and got["2018", "gross"].budget == 509
