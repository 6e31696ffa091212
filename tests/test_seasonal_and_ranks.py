"""The seasonal fabric models against NumPy, exact ranks and percentiles, and rules that must not depend on the session."""

import datetime as dt
import os
import random
import subprocess
import sys

import numpy as np
import pytest

from tailorbook.functions import columns as C
from tailorbook.operators import finance, planning, quality, seasonal
from tailorbook.operators import relational as R
from test_worked_examples import D, LINE_COLS, ORDER_COLS, TS, line, order


@pytest.fixture(scope="module")
def shop(spark):
    """Three made-up years of orders for two fabrics, and one that is too small; some weeks sell nothing."""
    draw, o, l = random.Random(4), [], []
    for i in range(2_500):
        day = dt.datetime(2016, 1, 1, 20) + dt.timedelta(days=draw.randrange(1096))
        if day.timetuple().tm_yday // 7 % 11 != 5:
            order(o, i, completed=day, state=draw.choice(["complete", "complete", "returned", "canceled"]))
            line(l, i, i, pid=draw.choice([1, 1, 2, 3]), qty=draw.choice([1, 2]) * (1 + day.month // 5))
    products = spark.createDataFrame(
        [(1, [("main", " silk", 2.5), ("trim", None, 1.0)]), (2, [("main", "Silk", 1.5), ("lining", "wool", 3.0)]), (3, [("main", "lace", 0.01)])],
        "product_id long, materials array<struct<role string, fabric string, usage_m double>>")
    metres, units = {}, {}
    bought = {r[0]: r[14] for r in o if r[2] != "canceled"}
    for lid, oid, pid, qty, *_ in l:
        if oid in bought:
            day = bought[oid].date()  # 20:00 UTC is the same day in Los Angeles
            week = (day.year, (day.timetuple().tm_yday - 1) // 7 + 1)
            units[week] = units.get(week, 0) + qty
            for fabric, use in {1: [("SILK", 2.5)], 2: [("SILK", 1.5), ("WOOL", 3.0)], 3: [("LACE", 0.01)]}[pid]:
                metres[fabric, *week] = metres.get((fabric, *week), 0) + qty * use
    return spark.createDataFrame(o, ORDER_COLS), spark.createDataFrame(l, LINE_COLS), products, metres, units


def test_forecast_of_the_coming_year_equals_a_numpy_fit(shop):
    orders, lines, products, metres, units = shop
    by_week = {w: np.mean([u for (_, x), u in units.items() if x == w]) for _, w in units}
    season = {w: m / np.mean([*units.values()]) for w, m in by_week.items()}
    term = lambda f, year, w: [1, metres[f, year - 1, w], metres[f, year - 1, w] * season[w]]
    rows = [(term(f, y, w), m) for (f, y, w), m in metres.items() if f != "LACE" and (f, y - 1, w) in metres]
    x, y = np.array([r for r, _ in rows], float), np.array([m for _, m in rows])
    beta = np.linalg.lstsq(x, y, rcond=None)[0]
    s2 = ((y - x @ beta) ** 2).sum() / (len(y) - 3)
    inverse = np.linalg.inv(x.T @ x)
    weeks = {(d.timetuple().tm_yday - 1) // 7 + 1 for d in (dt.date(2019, 1, 1) + dt.timedelta(i) for i in range(31, 365))}
    quantile = seasonal.FC.t_quantile(0.995, len(y) - 3, orders.sparkSession)
    want = {}
    for f, year, w in metres:
        if f != "LACE" and year == 2018 and w in weeks:
            t = np.array(term(f, 2019, w), float)
            half = quantile * np.sqrt(s2 * t @ inverse @ t)
            if t @ beta > half:
                want[f, 2019, w] = (t @ beta, t @ beta - half, t @ beta + half)
    got = {(r.fabric, r.year, r.week): (r.forecast, r.lower, r.upper) for r in seasonal.fabric_forecast_next_year(orders, lines, products).collect()}
    assert got.keys() == want.keys() and len(got) > 50 and 5 in {w for *_, w in got}
    assert all(got[k] == pytest.approx(want[k], rel=1e-8) for k in want)
    assert seasonal.fabric_forecast_next_year(orders.limit(0), lines, products).count() == 0


def test_season_test_equals_a_numpy_fit(shop):
    orders, lines, products, metres, units = shop
    z = {}
    for year in (2016, 2017, 2018):
        own = {w: u for (y, w), u in units.items() if y == year}
        for w, u in own.items():
            z.setdefault(w, []).append((u - np.mean([*own.values()])) / np.std([*own.values()], ddof=1))
    rows, last = [], {}
    for f, year, w in sorted(metres):
        if f in last:
            rows.append((1, last[f], np.mean(z[w]), metres[f, year, w]))
        last[f] = metres[f, year, w]
    a = np.array(rows)
    rss = [((a[:, 3] - a[:, :k] @ np.linalg.lstsq(a[:, :k], a[:, 3], rcond=None)[0]) ** 2).sum() for k in (2, 3)]
    r = seasonal.seasonal_model_test(orders, lines, products).first()
    f = (rss[0] - rss[1]) * (len(a) - 3) / rss[1]
    assert (r.n, r.rss_plain, r.rss_seasonal, r.f) == pytest.approx((len(a), *rss, f), rel=1e-8)
    assert 0 < r.p_value < 1e-3
    empty = seasonal.seasonal_model_test(orders.limit(0), lines, products).first()
    assert (empty.n, empty.f, empty.p_value) == (0, None, None)


def test_tail_of_the_f_distribution(spark):
    assert seasonal.f_tail(4.964603, 1, 10, spark) == pytest.approx(0.05, rel=1e-5)  # from a printed table
    assert seasonal.f_tail(0.0, 1, 10, spark) == 1.0 and 0 < seasonal.f_tail(5_000.0, 1, 400, spark) < 1e-200


def test_ranks_and_percentiles_equal_whole_sorts(spark):
    draw = random.Random(1)
    rows = [(draw.choice(["a", "a", "a", None]), draw.choice([None, *range(-5, 40)])) for _ in range(900)] + [("b", 7)]
    df = spark.createDataFrame(rows, "g string, v int").repartition(6)
    of = lambda g: sorted(v for k, v in rows if k == g and v is not None)
    for r in R.average_rank(df.filter("v is not null"), ["g"], "v").collect():
        own = of(r.g)
        assert r["rank"] == own.index(r.v) + (own.count(r.v) + 1) / 2
    got = R.percentiles(df.filter("g is not null"), ["g"], "v", [0, 25, 50, 90, 100]).collect()
    assert len(got) == 10
    for r in got:
        assert (r.v, r.rows, r["mean"]) == pytest.approx((np.percentile(of(r.g), r.percent), len(of(r.g)), np.mean(of(r.g))))


def test_days_do_not_depend_on_the_time_zone_of_the_session(spark):
    df = spark.createDataFrame([(TS(2018, 3, 12), TS(2018, 3, 10, 12, 0, 0, 500_000)), (TS(2018, 1, 1), TS(2018, 1, 2, 6))],
                               "b timestamp_ntz, a timestamp_ntz")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("America/New_York", "UTC"):  # in New York, the clock changed in between
            spark.conf.set("spark.sql.session.timeZone", zone)
            got = [r[0] for r in df.select(C.days_between("b", "a")).collect()]
            assert got == pytest.approx([1.5 - 0.5 / 86_400, -1.25], abs=1e-12)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_promotions_of_orders_without_lines_do_not_count(spark):
    o, l = [], []
    order(o, 1), order(o, 2)
    line(l, 1, 1)
    adjustments = spark.createDataFrame([(1, D(-10), True, "Promotion"), (2, D(-99), True, "Promotion")],
                                        "order_id long, amount decimal(18,4), eligible boolean, originator_type string")
    row = finance.demand_kpis_daily(spark.createDataFrame(o, ORDER_COLS), spark.createDataFrame(l, LINE_COLS), adjustments).first()
    assert (row.orders, row.discounts_usd) == (1, -10)


def test_every_sold_line_is_accepted_or_set_aside_with_all_reasons(spark):
    o, l = [], []
    order(o, 1)
    order(o, 2, email=" ", item=0, total=0)
    order(o, 3, email="Staff@x.example", state="canceled")
    order(o, 4, state="cart")
    for i, of in enumerate((1, 1, 2, 3, 4)):
        line(l, i, of, price=50)
    payments = spark.createDataFrame([(1, D(100), "completed"), (3, D(50), "failed")], "order_id long, amount decimal(18,4), state string")
    shipments = spark.createDataFrame([(1, "shipped", TS(2017, 5, 9))], "order_id long, state string, shipped_at timestamp_ntz")
    asked = spark.createDataFrame([(1, "pending"), (1, "approved"), (0, None)], "line_id long, acceptance_status string")
    rows = quality.reviewed_sales_lines(spark.createDataFrame(o, ORDER_COLS), spark.createDataFrame(l, LINE_COLS), payments, shipments,
                                        asked, excluded_emails=["staff@X.example"]).collect()
    assert {r.line_id: (r.review, r.reasons, r.shipping_usd) for r in rows} == {
        0: ("accepted", [], 10), 1: ("accepted", [], 15), 2: ("set_aside", ["no_email", "odd_adjustment", "unpaid"], 20),
        3: ("set_aside", ["listed", "unpaid"], 20)}
    assert len(rows) == 4


def test_event_lead_times_worked_by_hand(spark):
    o = []
    order(o, 1, email="A@x.example ", completed=TS(2018, 1, 1, 23)), order(o, 2, email="a@x.example", completed=TS(2018, 3, 1))
    users = spark.createDataFrame([(5, " a@X.example"), (6, None)], "user_id long, email string")
    items = [(7, 5, TS(2018, 2, 3)), (8, 5, TS(2018, 2, 1, 5))]
    boards = spark.createDataFrame(
        [(1, 5, dt.date(2018, 1, 11), TS(2018, 2, 1, 1), items), (2, 5, dt.date(2017, 12, 31), TS(2018, 2, 1), []), (3, 6, dt.date(2018, 1, 1), TS(2018, 2, 1), None)],
        "board_id long, owner_id long, event_date date, created_at timestamp_ntz, items array<struct<product_id long, added_by long, created_at timestamp_ntz>>")
    got = {(r.measure, r.percent): (r.days, r.boards, r.mean_days) for r in planning.event_lead_times(boards, users, spark.createDataFrame(o, ORDER_COLS)).collect()}
    assert len(got) == 33
    assert [got["purchase_to_event", p] for p in (0, 50, 100)] == [(-1, 2, 4.5), (4.5, 2, 4.5), (10, 2, 4.5)]
    assert got["board_to_first_item", 30] == (0, 1, 0) and got["board_to_last_item", 30] == (2, 1, 2)


def test_signups_by_the_hour_leave_no_gap(spark):
    users = spark.createDataFrame([(1, "completed", TS(2018, 3, 11, 1, 59)), (2, None, TS(2018, 3, 11, 4)), (None, None, TS(2018, 3, 11, 4, 30))],
                                  "user_id long, signup_step string, created_at timestamp_ntz")
    o = []
    order(o, 1, user=1, completed=TS(2018, 3, 11, 1, 58)), order(o, 2, user=2, completed=TS(2018, 3, 11, 4)), order(o, 3, user=None)
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")  # where the hour from 2 to 3 is missing on this day
        rows = planning.signups_timeline(users, spark.createDataFrame(o, ORDER_COLS), "hour").orderBy("period").collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert [tuple(r) for r in rows] == [
        (TS(2018, 3, 11, 1), 1, 1, 0, 1, 0.0), (TS(2018, 3, 11, 2), 0, 0, 0, 1, None), (TS(2018, 3, 11, 3), 0, 0, 0, 1, None),
        (TS(2018, 3, 11, 4), 2, 0, 1, 3, 0.5)]


def test_staged_jobs_run_without_a_configured_working_folder():
    code = """
from pyspark.sql import SparkSession
from tailorbook.sources import publish
spark = SparkSession.builder.master("local[1]").config("spark.ui.enabled", "false").getOrCreate()
assert publish.stage(spark.range(3)).count() == publish.cut_lineage(spark.range(3)).count() == 3
assert publish.work_dir(spark) == publish.work_dir(spark)"""
    top = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    done = subprocess.run([sys.executable, "-c", code], cwd=top, capture_output=True, text=True, timeout=200)
    assert done.returncode == 0, done.stderr[-2000:]
