"""Small hand-built tables, including odd rows, checked against worked examples."""

import datetime as dt
import math
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tailorbook.operators import customers as CU
from tailorbook.operators import marketing as MK
from tailorbook.operators import merchandising as MD
from tailorbook.operators import sales as S
from tailorbook.operators import statistics as ST

TS = dt.datetime

ORDER_COLS = ("order_id long, number string, state string, payment_state string, shipment_state string, "
              "email string, user_id long, currency string, item_total decimal(18,4), "
              "adjustment_total decimal(18,4), total decimal(18,4), ship_city string, "
              "ship_country string, created_at timestamp_ntz, completed_at timestamp_ntz, "
              "updated_at timestamp_ntz")
LINE_COLS = ("line_id long, order_id long, product_id long, quantity int, price decimal(18,4), "
             "currency string, size string, color string, height string, "
             "customization_value_ids string, making_option string, created_at timestamp_ntz, "
             "updated_at timestamp_ntz")


def D(x):
    return Decimal(str(x))


def order(spark_rows, oid, state="complete", email="a@x.example", user=1, cur="USD", item=100,
          adj=0, total=100, completed=TS(2017, 5, 1, 12), city="Sydney"):
    spark_rows.append((oid, f"R{oid:010d}", state, "paid", "shipped", email, user, cur, D(item), D(adj),
                       D(total), city, "AU", completed or TS(2017, 5, 1), completed, completed or TS(2017, 5, 1)))


def line(rows, lid, oid, pid=1, qty=1, price=100, ids=None, size="US8/AU12", height="tall"):
    rows.append((lid, oid, pid, qty, D(price), "USD", size, "red", height, ids, None,
                 TS(2017, 5, 1), TS(2017, 5, 1)))


def test_revenue_allocation_worked_order(spark):
    # AUD order, item_total 330, promotion -33, total 297, lines 100 and 200.
    o, l = [], []
    order(o, 1, cur="AUD", item=330, adj=-33, total=297, completed=TS(2017, 1, 1, 7, 59))
    line(l, 1, 1, price=100)
    line(l, 2, 1, price=200)
    orders = spark.createDataFrame(o, ORDER_COLS)
    lines = spark.createDataFrame(l, LINE_COLS)
    got = {r.line_id: r for r in S.line_revenue_allocation(orders, lines).collect()}
    assert got[1].gross_usd == pytest.approx(85.10)
    assert got[2].gross_usd == pytest.approx(159.10)
    assert got[1].sales_usd == pytest.approx(72.89)
    assert got[2].sales_usd == pytest.approx(146.89)
    assert got[1].adjustments_usd == pytest.approx(-8.51)
    assert got[2].adjustments_usd == pytest.approx(-15.91)
    assert got[1].order_date == dt.date(2016, 12, 31)


def test_customization_ids_every_item(spark):
    l = []
    line(l, 1, 1, ids="---\n- 1023\n- 2045\n- 3001\n- 4002\n- 5003\n- 6004\n")
    line(l, 2, 1, ids="--- []\n")
    line(l, 3, 1, ids=None)
    line(l, 4, 1, ids="---\n- 1023\n- 1023\n")
    got = S.line_customization_ids(spark.createDataFrame(l, LINE_COLS)).collect()
    assert sorted((r.line_id, r.customization_id) for r in got) == (
        [(1, i) for i in (1023, 2045, 3001, 4002, 5003, 6004)] + [(4, 1023)])


def test_reason_labels(spark):
    df = spark.createDataFrame(
        [(1, "poor_quality_or_faulty"), (2, " none "), (3, None), (4, "N/A"), (5, "too_long"),
         (6, "Looks different to image shown on the website"), (7, ""), (8, "No Reason")],
        "return_id long, reason_category string")
    got = {r.return_id: r.reason for r in S.return_reason_labels(df).collect()}
    assert got == {1: "Poor quality", 2: "No reason", 3: "No reason", 4: "No reason",
                   5: "Too long", 6: "Looks different", 7: "No reason", 8: "No reason"}


def test_size_levels(spark):
    l = []
    line(l, 1, 1, size=" US8/AU12 ", height="Tall")
    line(l, 2, 1, size="8", height="short")
    line(l, 3, 1, size="US8/AU10", height=None)
    line(l, 4, 1, size="US22/AU26", height=" petite")
    got = {r.line_id: (r.size_label, r.us_size, r.height)
           for r in S.line_size_normalization(spark.createDataFrame(l, LINE_COLS)).collect()}
    assert got == {1: ("US8/AU12", 8, "tall"), 2: (None, None, None), 3: (None, None, None),
                   4: ("US22/AU26", 22, "petite")}


def test_new_and_repeat_in_one_month(spark):
    # First order on the 3rd, another on the 20th: one new and one repeat customer.
    o, l = [], []
    order(o, 1, email=" A@X.example", completed=TS(2017, 3, 3, 20))
    order(o, 2, email="a@x.example", completed=TS(2017, 3, 20, 20))
    line(l, 1, 1)
    line(l, 2, 2)
    orders, lines = spark.createDataFrame(o, ORDER_COLS), spark.createDataFrame(l, LINE_COLS)
    returns = spark.createDataFrame([], "line_id long, acceptance_status string")
    r = CU.new_vs_repeat(orders, lines, returns).collect()
    assert [(x.month, x.new_customers, x.repeat_customers, x.repeat_rate) for x in r] == [
        ("2017-03", 1, 1, 0.5)]


def test_nps_example(spark):
    o = []
    order(o, 1, email="a@x.example")
    surveys = spark.createDataFrame(
        [(i, "A@x.example ", s, TS(2017, 6, 1), None) for i, s in enumerate([10, 9, 8, 7, 6])]
        + [(9, "a@x.example", None, TS(2017, 6, 1), None)],
        "response_id long, email string, score int, answered_at timestamp_ntz, extra string")
    r = CU.nps_monthly(surveys, spark.createDataFrame(o, ORDER_COLS)).collect()
    assert [(x.month, x.responses, x.nps) for x in r] == [("2017-05", 5, 20.0)]


def test_engagement_same_style_twice_is_new(spark):
    o, l = [], []
    order(o, 1, completed=TS(2018, 2, 1, 12))
    order(o, 2, completed=TS(2018, 3, 1, 12))
    line(l, 1, 1, pid=7)
    line(l, 2, 2, pid=7)
    r = CU.engagement_levels(spark.createDataFrame(o, ORDER_COLS),
                             spark.createDataFrame(l, LINE_COLS)).collect()
    assert [(x.n_orders, x.level) for x in r] == [(1, "new")]


def test_funnel_counts_later_steps(spark):
    o, l = [], []
    states = ["cart"] * 5 + ["address"] * 3 + ["complete"] * 2
    for i, s in enumerate(states):
        order(o, i + 1, state=s, completed=None if s != "complete" else TS(2017, 5, 2))
        line(l, i + 1, i + 1)
    r = MK.conversion_funnel(spark.createDataFrame(o, ORDER_COLS), spark.createDataFrame(l, LINE_COLS))
    got = {x.step: x.reached for x in r.collect()}
    assert got == {"Cart": 10, "Checkout": 5, "Purchase": 2}



def _brute_binomial(k, n, p):
    pmf = [math.comb(n, j) * p ** j * (1 - p) ** (n - j) for j in range(n + 1)]
    return sum(x for x in pmf if x <= pmf[k] * (1 + 1e-7))


def test_binomial_test_matches_brute_force(spark):
    g = spark.createDataFrame([("a", 515, 1456), ("b", 3, 10), ("c", 0, 7), ("d", 40, 40)],
                              "size string, successes long, trials long")
    base = F.lit(11678 / 29789)
    got = {r["size"]: r.p_value for r in ST.binomial_test(g, "successes", "trials", base, ["size"]).collect()}
    assert got["a"] == pytest.approx(0.002642, abs=5e-6)
    for name, k, n in (("b", 3, 10), ("c", 0, 7), ("d", 40, 40)):
        assert got[name] == pytest.approx(_brute_binomial(k, n, 11678 / 29789), rel=1e-9)


def _brute_binomial_log(k, n, p):
    def lp(j):
        return (math.lgamma(n + 1) - math.lgamma(j + 1) - math.lgamma(n - j + 1)
                + j * math.log(p) + (n - j) * math.log1p(-p))
    cut = lp(k) + math.log1p(1e-7)
    return math.fsum(math.exp(lp(j)) for j in range(n + 1) if lp(j) <= cut)


def test_binomial_test_large_groups_match_full_enumeration(spark):
    # Large groups: only a window around the mean is generated, the full sum is the reference.
    cases = (("near", 78500, 200000), ("tail", 76000, 200000), ("high", 81500, 200000))
    g = spark.createDataFrame(list(cases), "size string, successes long, trials long")
    p = 11678 / 29789
    got = {r["size"]: r.p_value for r in ST.binomial_test(g, "successes", "trials", F.lit(p), ["size"]).collect()}
    for name, k, n in cases:
        assert got[name] == pytest.approx(_brute_binomial_log(k, n, p), rel=1e-9)


def test_binomial_test_small_chunks_give_the_same_sums(spark, monkeypatch):
    # Windows cut into many small chunks (as a very large group would be) sum to the same p-values.
    monkeypatch.setattr(ST, "_CHUNK", 997)
    cases = (("near", 78500, 200000), ("tail", 76000, 200000), ("b", 3, 10), ("c", 0, 7))
    g = spark.createDataFrame(list(cases), "size string, successes long, trials long")
    p = 11678 / 29789
    got = {r["size"]: r.p_value for r in ST.binomial_test(g, "successes", "trials", F.lit(p), ["size"]).collect()}
    for name, k, n in cases:
        assert got[name] == pytest.approx(_brute_binomial_log(k, n, p), rel=1e-9)


def _brute_dbscan(points, eps, min_pts):
    ids = list(points)
    nb = {i: [j for j in ids if math.dist(points[i], points[j]) <= eps] for i in ids}
    core = {i for i in ids if len(nb[i]) >= min_pts}
    comp, label = {}, 0
    for c in sorted(core):
        if c in comp:
            continue
        label += 1
        stack = [c]
        while stack:
            x = stack.pop()
            if x in comp:
                continue
            comp[x] = label
            stack.extend(j for j in nb[x] if j in core and j not in comp)
    return core, comp, nb


def test_dbscan_partition_matches_brute_force(spark):
    import random

    rnd = random.Random(5)
    pts = {}
    for i in range(120):
        cx, cy = rnd.choice([(0.1, 0.1), (0.7, 0.2), (0.3, 0.6)])
        pts[i] = (cx + rnd.gauss(0, 0.05), cy + rnd.gauss(0, 0.05))
    for i in range(120, 130):
        pts[i] = (rnd.random(), rnd.random())
    pts[130] = pts[0]  # an exact duplicate point
    df = spark.createDataFrame([(k, *v) for k, v in pts.items()], "id long, x double, y double")
    got = {r.id: r.cluster for r in ST.dbscan(df, "id", ["x", "y"], 0.14, 5).collect()}
    core, comp, nb = _brute_dbscan(pts, 0.14, 5)
    # Core points: same partition up to renaming.
    mapping = {}
    for c in core:
        assert got[c] != 0
        assert mapping.setdefault(comp[c], got[c]) == got[c]
    assert len(set(mapping.values())) == len(mapping)
    for i in pts:
        if i in core:
            continue
        core_nb = [j for j in nb[i] if j in core]
        if core_nb:
            assert got[i] in {mapping[comp[j]] for j in core_nb}
        else:
            assert got[i] == 0


def test_style_ranking_slicer_empty_keeps_nulls(spark):
    from tailorbook.operators.relational import facet_filter

    df = spark.createDataFrame([(1, "US"), (2, None), (3, "AU")], "id long, c string")
    assert facet_filter(df, selections={"c": []}).count() == 3
    assert sorted(r.id for r in facet_filter(df, selections={"c": ["US"]}).collect()) == [1]


def test_top_countries_fold_other(spark):
    o, l = [], []
    for i, (country, amount) in enumerate([("US", 600), ("AU", 500), (None, 400), ("GB", 300),
                                           ("NZ", 200), ("CA", 100), ("FR", 100)]):
        order(o, i + 1)
        o[-1] = o[-1][:12] + (country,) + o[-1][13:]
        line(l, i + 1, i + 1, price=amount)
    r = {x.country: x.sales_usd for x in MD.sales_by_country(
        spark.createDataFrame(o, ORDER_COLS), spark.createDataFrame(l, LINE_COLS)).collect()}
    assert r == {"US": 600, "AU": 500, "Unknown": 400, "GB": 300, "NZ": 200, "Other": 200}


def test_slicer_search_and_tags(spark):
    from tailorbook.operators.relational import facet_filter

    df = spark.createDataFrame([(1, "Ava Maxi Gown", ["Maxi", "bridal"]), (2, "Bea mini", ["mini"]),
                                (3, None, None), (4, "ava", [])], "id int, name string, taxons array<string>")

    def ids(d):
        return sorted(r.id for r in d.collect())

    assert ids(facet_filter(df, search={"name": " AVA "})) == [1, 4]
    assert ids(facet_filter(df, tags={"taxons": ["maxi", "MINI"]})) == [1, 2]
    assert ids(facet_filter(df, search={"name": ""}, tags={"taxons": []})) == [1, 2, 3, 4]


def test_style_ranking_slicer_matches_sql(spark, data_dir):
    from helpers import assert_same_rows, duckdb_conn, rows_of_duckdb, rows_of_spark

    from tailorbook.operators import merchandising as MD
    from tailorbook.operators.reference_sql import STYLE_RANKING_DASHBOARD
    from tailorbook.sources.tables import Store

    s = Store(spark, data_dir)
    df = MD.style_ranking(s.orders, s.lines, s.products, s.returns, tags=["maxi", "Midi"], search="e")
    sql = STYLE_RANKING_DASHBOARD.replace(
        "WHERE confirmed AND price > 0",
        "WHERE confirmed AND price > 0 AND list_has_any(list_transform(p.taxons, lambda x: lower(x)), ['maxi', 'midi'])"
        " AND contains(lower(p.name), 'e')")
    assert sql != STYLE_RANKING_DASHBOARD
    cols, got = rows_of_spark(df)
    want = rows_of_duckdb(duckdb_conn(data_dir), sql, cols)
    assert got and len(got) < len(rows_of_duckdb(duckdb_conn(data_dir), STYLE_RANKING_DASHBOARD, cols))
    assert_same_rows(got, want, 1)
