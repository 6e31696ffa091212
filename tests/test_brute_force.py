"""Reports without reference SQL, checked against plain pandas over the odd table copy."""

import os

import pandas as pd
import pytest

from tailorbook.plans import reports

from conftest import data_root

SOLD = {"complete", "canceled", "awaiting_return", "returned"}
PURCHASED = {"complete", "awaiting_return", "returned"}


@pytest.fixture(scope="module")
def odd():
    return os.path.join(data_root(), "..", "odd") if not os.path.isdir(
        os.path.join(data_root(), "odd")) else os.path.join(data_root(), "odd")


def load(folder, name):
    return pd.read_parquet(os.path.join(folder, f"{name}.parquet"))


def src(s):
    if s is None or (isinstance(s, float) and pd.isna(s)):
        return None
    s = s.strip().lower()
    return s or None


def test_last_touch_attribution(spark, odd):
    o = load(odd, "shop_orders")
    t = load(odd, "touches").drop_duplicates("touch_id")
    o = o[o.completed_at.notna() & o.state.isin(PURCHASED)]
    t = t.assign(source=t.utm_source.map(src))
    t = t[t.source.notna()]
    want = {}
    for r in o.itertuples():
        cand = t[((t.touch_type == "order") & (t.order_id == r.order_id))
                 | ((t.touch_type == "visit") & t.user_id.notna() & (t.user_id == r.user_id))]
        cand = cand[cand.created_at <= r.completed_at]
        if len(cand):
            best = max(zip(cand.created_at, cand.source))[1]
        else:
            best = "none"
        key = (r.completed_at.strftime("%Y-%m"), best)
        usd = float(r.total) * (0.74 if str(r.currency).upper() == "AUD" else 1)
        n, v = want.get(key, (0, 0.0))
        want[key] = (n + 1, v + usd)
    got = {(x.month, x.source): (x.orders, x.revenue_usd)
           for x in reports.last_touch_attribution(spark, odd).collect()}
    assert set(got) == set(want)
    for k in want:
        assert got[k][0] == want[k][0] and got[k][1] == pytest.approx(want[k][1])


def test_touch_paths(spark, odd):
    o = load(odd, "shop_orders")
    t = load(odd, "touches").drop_duplicates("touch_id")
    users = set(o[o.completed_at.notna() & o.user_id.notna()].user_id)
    t = t[t.user_id.isin(users)].sort_values(["created_at", "touch_id"])
    want = {}
    for u, g in t.groupby("user_id"):
        span = (g.created_at.iloc[-1] - g.created_at.iloc[0]).total_seconds() / 86400
        if span > 0:
            want[int(u)] = (" > ".join(src(s) or "direct" for s in g.utm_source), len(g), span)
    got = {x.user_id: (x.path, x.touches, x.span_days)
           for x in reports.touch_paths(spark, odd).collect()}
    assert set(got) == set(want)
    for k, v in want.items():
        assert got[k][:2] == v[:2] and got[k][2] == pytest.approx(v[2])


def test_purchase_history(spark, odd):
    o = load(odd, "shop_orders")
    lines = load(odd, "order_lines")
    o = o[o.completed_at.notna() & o.state.isin(SOLD)].copy()
    o["customer"] = o.email.map(src)
    o = o[o.customer.notna()]
    local = o.completed_at.dt.tz_localize("UTC").dt.tz_convert("America/Los_Angeles")
    o["order_date"] = local.dt.date
    ln = lines.merge(o[["order_id", "customer", "completed_at", "order_date", "currency"]],
                     on="order_id", suffixes=("", "_o"))
    orders_rank = (o[["customer", "order_id", "completed_at"]]
                   .sort_values(["customer", "completed_at", "order_id"]))
    orders_rank["purchase_no"] = orders_rank.groupby("customer").cumcount() + 1
    got = {x.line_id: x for x in reports.purchase_history(spark, odd).collect()}
    ln = ln.merge(orders_rank[["order_id", "purchase_no"]], on="order_id")
    assert set(got) == set(ln.line_id)
    life = ln.assign(v=ln.price.astype(float) * ln.quantity
                     * ln.currency_o.map(lambda c: 0.74 if str(c).upper() == "AUD" else 1.0)) \
        .groupby("customer").v.sum()
    prod_rank = (ln[["customer", "product_id", "order_id", "completed_at"]].drop_duplicates()
                 .sort_values(["customer", "product_id", "completed_at", "order_id"]))
    prod_rank["product_purchase_no"] = prod_rank.groupby(["customer", "product_id"]).cumcount() + 1
    ln = ln.merge(prod_rank[["order_id", "product_id", "product_purchase_no"]], on=["order_id", "product_id"])
    first = o.groupby("customer").order_date.min()
    last = o.groupby("customer").order_date.max()
    for r in ln.itertuples():
        g = got[r.line_id]
        assert g.purchase_no == r.purchase_no
        assert g.product_purchase_no == r.product_purchase_no
        assert (g.first_order_date, g.last_order_date) == (first[r.customer], last[r.customer])
        assert g.lifetime_usd == pytest.approx(life[r.customer])


def test_all_reports_run_on_odd_rows(spark, odd):
    import inspect

    for name, fn in inspect.getmembers(reports, inspect.isfunction):
        if fn.__module__ == reports.__name__:
            fn(spark, odd).collect()


def test_dormant_products_against_pandas(spark, odd):
    import datetime as dt

    from tailorbook.operators import merchandising as MD
    from tailorbook.sources.tables import Store

    as_of, idle = dt.date(2018, 12, 31), 25
    p, o, ln = load(odd, "products"), load(odd, "shop_orders"), load(odd, "order_lines")
    o = o[o.completed_at.notna() & o.state.isin(SOLD)]
    local = (o.completed_at.dt.tz_localize("UTC").dt.tz_convert("America/Los_Angeles").dt.date)
    o = o.assign(order_date=local)
    last = ln.merge(o[["order_id", "order_date"]], on="order_id").groupby("product_id").order_date.max()
    end = pd.Timestamp(as_of + dt.timedelta(days=1))
    live = p[~p.hidden & p.available_on.notna() & (p.available_on < end)
             & (p.deleted_at.isna() | (p.deleted_at >= end))]
    cutoff = as_of - dt.timedelta(days=idle)
    want = {}
    for r in live.itertuples():
        ls = last.get(r.product_id)
        if ls is None or ls < cutoff:
            want[r.product_id] = (ls, None if ls is None else (as_of - ls).days)
    s = Store(spark, odd)
    got = {r.product_id: (r.last_sale, r.idle_days)
           for r in MD.dormant_products(s.products, s.orders, s.lines, as_of, idle).collect()}
    assert want and got == want
