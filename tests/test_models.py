"""Model and approximate reports against exact computations."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tailorbook.operators import forecasting as FC
from tailorbook.operators import sales as S
from tailorbook.plans import reports
from tailorbook.sources.tables import Store


def test_pooled_fit_matches_numpy(spark, data_dir):
    s = Store(spark, data_dir)
    m, p, y, season, cut = FC.fabric_monthly_features(s.orders, s.lines, s.products,
                                                      FC.config.DEFAULT_AS_OF)
    train = (m.join(p, ["fabric", "mi"]).join(y, ["fabric", "mi"])
             .withColumn("cal", (F.col("mi") % 12 + 1).cast("int")).join(season, "cal"))
    train = FC._with_terms(train)
    beta, inv, s2, n = FC.ols(train, "metres", FC.MONTHLY_TERMS)
    pdf = train.select(*FC.MONTHLY_TERMS, "metres").toPandas()
    x = pdf[FC.MONTHLY_TERMS].to_numpy(float)
    want, *_ = np.linalg.lstsq(x, pdf["metres"].to_numpy(float), rcond=None)
    assert n == len(pdf)
    np.testing.assert_allclose(beta, want, rtol=1e-6, atol=1e-8)


def test_forecast_interval_contains_fit(spark, data_dir):
    rows = reports.fabric_demand_forecast(spark, data_dir).collect()
    assert rows
    for r in rows:
        assert r.lower <= r.forecast <= r.upper


def _t_cdf(x, v, n=20000):
    import math

    def pdf(t):
        return (math.gamma((v + 1) / 2) / (math.sqrt(v * math.pi) * math.gamma(v / 2))
                * (1 + t * t / v) ** (-(v + 1) / 2))

    h = x / n
    return 0.5 + h * (0.5 * (pdf(0) + pdf(x)) + sum(pdf(i * h) for i in range(1, n)))


def test_t_quantile(spark):
    q = FC.t_quantile(0.875, 10, spark)
    assert _t_cdf(q, 10) == pytest.approx(0.875, abs=1e-9)


def test_approx_customers_within_five_percent(spark, data_dir):
    s = Store(spark, data_dir)
    o = S.sold_orders(s.orders).filter("confirmed").withColumn("month", F.date_format("order_date", "yyyy-MM"))
    exact = {r.month: r for r in o.groupBy("month").agg(
        F.count_distinct("customer").alias("c"), F.count_distinct("order_id").alias("o")).collect()}
    got = {r.month: r for r in reports.approx_monthly_customers(spark, data_dir).collect()}
    assert set(got) == set(exact)
    for k, e in exact.items():
        assert abs(got[k].customers - e.c) <= 0.05 * e.c
        assert abs(got[k].orders - e.o) <= 0.05 * e.o


def test_approx_quantiles_rank_within_one_percent(spark, data_dir):
    s = Store(spark, data_dir)
    o = S.sold_orders(s.orders).filter("confirmed").select(
        F.year("completed_at").alias("year"),
        F.when(F.upper("currency") == "AUD", F.col("total").cast("double") * 0.74)
        .otherwise(F.col("total").cast("double")).alias("v")).toPandas()
    got = {r.year: r for r in reports.approx_order_value_quantiles(spark, data_dir).collect()}
    for year, g in o.groupby("year"):
        vals = np.sort(g.v.to_numpy())
        n = len(vals)
        for q, name in ((0.25, "q25"), (0.5, "q50"), (0.75, "q75"), (0.9, "q90")):
            v = getattr(got[year], name)
            lo, hi = np.searchsorted(vals, v, "left"), np.searchsorted(vals, v, "right")
            target = q * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1


def test_least_squares_does_not_depend_on_units(spark):
    import numpy as np
    from tailorbook.operators import forecasting

    rows = [(1.0, float(x), float(z), 3.0 + 2.0 * x - 0.5 * z) for x, z in zip(range(1, 40), np.random.default_rng(1).integers(0, 50, 39).tolist())]
    for factor in (1.0, 100.0, 1e6):
        df = spark.createDataFrame([(c, x * factor, z * factor, y * factor) for c, x, z, y in rows], "one double, x double, z double, y double")
        beta = forecasting.ols(df, "y", ["one", "x", "z"])[0]
        assert np.allclose(beta, [3.0 * factor, 2.0, -0.5], rtol=1e-4)
