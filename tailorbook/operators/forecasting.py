"""Material demand, seasonality and forecasting models.

Every pass over rows runs on Spark. Least squares is solved from one
aggregate of X'X and X'y: only that small matrix of terms by terms reaches
the driver; fitted values and intervals are then plain column expressions.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tailorbook import config
from tailorbook.functions import columns as C
from tailorbook.operators import sales as S


def fabric_use(orders: DataFrame, lines: DataFrame, products: DataFrame) -> DataFrame:
    """Confirmed lines expanded into one row per fabric of their product's bill of materials."""
    sl = S.sold_lines(orders, lines).filter("confirmed").select(
        "line_id", "product_id", "quantity", "order_date")
    bom = (products.select("product_id", F.inline("materials"))
           .filter(F.col("fabric").isNotNull())
           .select("product_id", F.upper(F.trim("fabric")).alias("fabric"), "usage_m"))
    return sl.join(bom, "product_id").withColumn("metres", F.col("quantity") * F.col("usage_m"))


def material_demand(orders: DataFrame, lines: DataFrame, products: DataFrame,
                    grain: str = "week") -> DataFrame:
    """Metres of each fabric needed by confirmed orders per fabric and period."""
    u = fabric_use(orders, lines, products)
    keys = [F.year("order_date").alias("year")]
    if grain == "week":
        keys.append(C.week_block("order_date").alias("week"))
    elif grain == "month":
        keys.append(F.month("order_date").alias("month"))
    # A line may list the same fabric in several roles; its units count once.
    per_line = u.groupBy("fabric", "line_id", *keys).agg(
        F.sum("metres").alias("metres"), F.first("quantity").alias("quantity"))
    names = [k for k in ("year", "week", "month") if k in per_line.columns]
    return per_line.groupBy("fabric", *names).agg(
        F.sum("metres").alias("metres"), F.sum("quantity").cast("bigint").alias("units"))


def monthly_units(orders: DataFrame, lines: DataFrame) -> DataFrame:
    sl = S.sold_lines(orders, lines).filter("confirmed")
    return sl.groupBy(F.year("order_date").alias("year"), F.month("order_date").alias("month")) \
        .agg(F.sum("quantity").alias("units"))


def seasonality_index(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Each calendar month's mean units across years over the mean of all (year, month) units."""
    m = monthly_units(orders, lines).withColumn(
        "overall", F.avg("units").over(Window.partitionBy()))
    g = m.groupBy("month").agg(F.avg("units").alias("mean_units"), F.first("overall").alias("overall"))
    return g.select(F.col("month").cast("int"), F.col("mean_units").cast("double"),
                    (F.col("mean_units") / F.col("overall")).alias("index"))


def moments(df: DataFrame, target: str, terms: list[str]) -> tuple[int, float, np.ndarray, np.ndarray]:
    """What least squares needs of the rows, from one Spark aggregate: n, y'y, X'X and X'y."""
    k = len(terms)
    aggs = [F.count(F.lit(1)).alias("n"), F.sum(F.col(target) * F.col(target)).alias("yy")]
    for i in range(k):
        aggs.append(F.sum(F.col(terms[i]) * F.col(target)).alias(f"xy{i}"))
        for j in range(i, k):
            aggs.append(F.sum(F.col(terms[i]) * F.col(terms[j])).alias(f"xx{i}_{j}"))
    r = df.agg(*aggs).first()
    if r["n"] == 0:
        return 0, 0.0, np.zeros((k, k)), np.zeros(k)
    xtx = np.zeros((k, k))
    for i in range(k):
        for j in range(i, k):
            xtx[i, j] = xtx[j, i] = r[f"xx{i}_{j}"]
    return int(r["n"]), float(r["yy"]), xtx, np.array([r[f"xy{i}"] for i in range(k)], float)


def solve(xtx: np.ndarray, xty: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Coefficients and the inverse of X'X; a part of both matrices gives the model with those terms alone."""
    # Terms are brought to one scale first, so that small ones don't vanish beside large ones.
    scale = np.sqrt(np.diag(xtx))
    scale[scale == 0] = 1.0
    inv = np.linalg.pinv(xtx / np.outer(scale, scale)) / np.outer(scale, scale)
    return inv @ xty, inv


def ols(df: DataFrame, target: str, terms: list[str]):
    """Least squares of target on the given term columns (include a constant term yourself).

    Returns (coefficients, inverse of X'X, residual variance, n), or None when there are no rows.
    """
    n, yy, xtx, xty = moments(df, target, terms)
    if n == 0:
        return None
    beta, inv = solve(xtx, xty)
    sse = float(yy - 2 * beta @ xty + beta @ xtx @ beta)
    dof = max(n - len(terms), 1)
    return beta, inv, max(sse, 0.0) / dof, n


def t_quantile(p: float, dof: int, spark) -> float:
    """Student t quantile from the Commons Math library that Spark ships with."""
    jvm = spark.sparkContext._jvm
    return float(jvm.org.apache.commons.math3.distribution.TDistribution(float(dof))
                 .inverseCumulativeProbability(p))


def linear_combination(beta, terms):
    out = F.lit(0.0)
    for b, t in zip(beta, terms):
        out = out + F.lit(float(b)) * F.col(t)
    return out


def quadratic_form(inv, terms):
    out = F.lit(0.0)
    for i, ti in enumerate(terms):
        for j, tj in enumerate(terms):
            if inv[i, j] != 0:
                out = out + F.lit(float(inv[i, j])) * F.col(ti) * F.col(tj)
    return out


def _month_index(d):
    return F.year(d) * 12 + F.month(d) - 1


def fabric_monthly_features(orders: DataFrame, lines: DataFrame, products: DataFrame,
                            as_of: dt.date, min_year_metres: float = 500.0) -> DataFrame:
    """Monthly metres per fabric before as_of's month with last month, last year and the index.

    The monthly table (fabrics x months) and the seasonality index (12 rows) are
    checkpointed once, so the fit and the forecast month read them instead of
    scanning the sold lines again each.
    """
    from tailorbook.sources import publish

    u = fabric_use(orders, lines, products).withColumn("mi", _month_index(F.col("order_date")))
    cut = as_of.year * 12 + as_of.month - 1
    m = u.filter(F.col("mi") < cut).groupBy("fabric", "mi").agg(F.sum("metres").alias("metres"))
    big = (m.groupBy("fabric", F.floor(F.col("mi") / 12).alias("y")).agg(F.sum("metres").alias("ym"))
           .filter(F.col("ym") > min_year_metres).select("fabric").distinct())
    m = publish.cut_lineage(m.join(big, "fabric", "left_semi"))
    season = publish.cut_lineage(seasonality_index(orders, lines).select(
        F.col("month").alias("cal"), F.col("index").alias("d")))
    p = m.select("fabric", (F.col("mi") + 1).alias("mi"), F.col("metres").alias("p"))
    y = m.select("fabric", (F.col("mi") + 12).alias("mi"), F.col("metres").alias("y"))
    return m, p, y, season, cut


MONTHLY_TERMS = ["one", "p", "y", "py", "pyd"]


def _with_terms(df):
    return df.withColumns({"one": F.lit(1.0), "py": F.col("p") * F.col("y"),
                           "pyd": F.col("p") * F.col("y") * F.col("d")})


def fabric_demand_forecast(orders: DataFrame, lines: DataFrame, products: DataFrame,
                           as_of: dt.date = config.DEFAULT_AS_OF, level: float = 0.75) -> DataFrame:
    """Pooled least squares of monthly metres on 1, p, y, p*y, p*y*d; next month with a CI of the mean."""
    m, p, y, season, cut = fabric_monthly_features(orders, lines, products, as_of)
    train = (m.join(p, ["fabric", "mi"]).join(y, ["fabric", "mi"])
             .withColumn("cal", (F.col("mi") % 12 + 1).cast("int")).join(season, "cal"))
    train = _with_terms(train)
    fitted = ols(train, "metres", MONTHLY_TERMS)
    if fitted is None:
        return orders.sparkSession.createDataFrame(
            [], "fabric string, forecast double, lower double, upper double")
    beta, inv, s2, n = fitted
    t = t_quantile(0.5 + level / 2, max(n - len(MONTHLY_TERMS), 1), orders.sparkSession)
    target = (p.filter(F.col("mi") == cut).join(y.filter(F.col("mi") == cut), ["fabric", "mi"])
              .withColumn("cal", F.lit(as_of.month)).join(season, "cal"))
    target = _with_terms(target)
    fit = linear_combination(beta, MONTHLY_TERMS)
    half = F.lit(t * float(np.sqrt(s2))) * F.sqrt(F.greatest(quadratic_form(inv, MONTHLY_TERMS), F.lit(0.0)))
    return target.select("fabric", fit.alias("forecast"), (fit - half).alias("lower"),
                         (fit + half).alias("upper"))


def weekly_demand(orders: DataFrame, lines: DataFrame, products: DataFrame) -> DataFrame:
    """Weekly metres per fabric with a running week index ``wi``, checkpointed once:
    the weekly models read it for the fit, the lagged series and the forecast."""
    from tailorbook.sources import publish

    return publish.cut_lineage(material_demand(orders, lines, products, "week").withColumn(
        "wi", F.col("year") * 53 + F.col("week") - 1))


def weekly_fabric_series(orders: DataFrame, lines: DataFrame, products: DataFrame,
                         weekly: DataFrame | None = None) -> DataFrame:
    """Weekly metres per fabric with the previous week's metres (consecutive weeks of a year)."""
    w = weekly if weekly is not None else weekly_demand(orders, lines, products)
    prev = w.select("fabric", (F.col("wi") + 1).alias("wi"), F.col("metres").alias("prev_metres"))
    return w.join(prev, ["fabric", "wi"])


def demand_tree_model(orders: DataFrame, lines: DataFrame, products: DataFrame,
                      max_depth: int = 5, seed: int = 7) -> DataFrame:
    """Regression tree of weekly metres on last week's metres, with predictions and residuals."""
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.regression import DecisionTreeRegressor

    s = weekly_fabric_series(orders, lines, products)
    if s.limit(1).count() == 0:
        return s.select("fabric", "year", "week", "prev_metres", "metres",
                        F.lit(None).cast("double").alias("prediction"),
                        F.lit(None).cast("double").alias("residual"))
    feats = VectorAssembler(inputCols=["prev_metres"], outputCol="features").transform(s)
    model = DecisionTreeRegressor(featuresCol="features", labelCol="metres", maxDepth=max_depth,
                                  seed=seed).fit(feats)
    pred = model.transform(feats)
    return pred.select("fabric", "year", "week", "prev_metres", "metres",
                       F.col("prediction"), (F.col("metres") - F.col("prediction")).alias("residual"))


def recursive_weekly_forecast(orders: DataFrame, lines: DataFrame, products: DataFrame,
                              steps: int = 3) -> DataFrame:
    """A pooled one-lag weekly model fed its own output for three steps from each month's first week.

    metres_t = a + b * metres_(t-1). From the first week block of each month
    (the block holding the 1st), f1 = a + b * x0 with x0 that week's metres,
    f2 = a + b * f1, f3 = a + b * f2; ``forecast`` is their sum, set beside the
    actual metres of the following three weeks.
    """
    w = weekly_demand(orders, lines, products)
    s = weekly_fabric_series(orders, lines, products, w).withColumn("one", F.lit(1.0))
    fitted = ols(s, "metres", ["one", "prev_metres"])
    (a, b) = fitted[0] if fitted is not None else (0.0, 0.0)
    firsts = w.withColumn("start", F.make_date("year", F.lit(1), F.lit(1))) \
        .withColumn("last_day", F.date_add("start", F.col("week") * 7 - 1)) \
        .filter((F.dayofmonth("last_day") <= 7) & (F.year("last_day") == F.col("year")))
    f = F.col("metres")
    total = F.lit(0.0)
    for _ in range(steps):
        f = F.lit(float(a)) + F.lit(float(b)) * f
        total = total + f
    nxt = w.select("fabric", "wi", "metres")
    actual = None
    for k in range(1, steps + 1):
        part = nxt.select("fabric", (F.col("wi") - k).alias("wi"), F.col("metres").alias(f"a{k}"))
        actual = part if actual is None else actual.join(part, ["fabric", "wi"], "full")
    out = firsts.join(actual, ["fabric", "wi"], "left")
    return out.select("fabric", "year", "week", F.month("last_day").alias("month"),
                      F.col("metres").alias("start_metres"), total.alias("forecast"),
                      sum((F.coalesce(F.col(f"a{k}"), F.lit(0.0)) for k in range(1, steps + 1)),
                          F.lit(0.0)).alias("actual_next"))


def seasonality_zscore(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Each calendar month's mean within-year z-score of confirmed units."""
    m = monthly_units(orders, lines)
    w = Window.partitionBy("year")
    z = m.withColumn("z", (F.col("units") - F.avg("units").over(w)) / F.stddev_samp("units").over(w))
    return z.groupBy(F.col("month").cast("int").alias("month")).agg(F.avg("z").alias("mean_z"))


def compare_models(orders: DataFrame, lines: DataFrame, products: DataFrame,
                   tiles: int = 5) -> DataFrame:
    """In-sample MSE and RMSE of weekly fabric models per fabric-volume quintile, with the winner.

    Models: last week's value, the pooled one-lag linear model, and each fabric's mean.
    """
    s = weekly_fabric_series(orders, lines, products).withColumn("one", F.lit(1.0))
    fitted = ols(s, "metres", ["one", "prev_metres"])
    a, b = fitted[0] if fitted is not None else (0.0, 0.0)
    vol = s.groupBy("fabric").agg(F.sum("metres").alias("v"), F.avg("metres").alias("fabric_mean"))
    vol = vol.withColumn("quintile", F.ntile(tiles).over(Window.orderBy(F.desc("v"), "fabric")))
    j = s.join(vol, "fabric").withColumns({
        "last_value": F.col("prev_metres"),
        "linear": F.lit(float(a)) + F.lit(float(b)) * F.col("prev_metres"),
        "fabric_mean": F.col("fabric_mean")})
    long = j.select("quintile", "metres", "last_value", "linear", "fabric_mean").unpivot(
        ["quintile", "metres"], ["last_value", "linear", "fabric_mean"], "model", "prediction")
    g = long.groupBy("quintile", "model").agg(
        F.avg((F.col("metres") - F.col("prediction")) ** 2).alias("mse"), F.count(F.lit(1)).alias("n"))
    best = F.min("mse").over(Window.partitionBy("quintile"))
    return g.withColumns({"rmse": F.sqrt("mse"), "winner": F.col("mse") == best})
