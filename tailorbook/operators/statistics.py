"""Statistical screens: exact binomial outlier tests, DBSCAN style clusters, quantiles."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tailorbook import config
from tailorbook.functions import columns as C
from tailorbook.operators import customers as CU
from tailorbook.operators import marketing as MK
from tailorbook.operators import sales as S

# Coefficients of the Stirling series for log Gamma: 1/12, -1/360, 1/1260, -1/1680.
_STIRLING = (1.0 / 12, -1.0 / 360, 1.0 / 1260, -1.0 / 1680)


def log_gamma(x: Column) -> Column:
    """log Gamma(x) for x >= 1 as a column expression (shift by 8, then Stirling; ~1e-15)."""
    shifted = x + F.lit(8.0)
    prod = F.lit(0.0)
    for i in range(8):
        prod = prod + F.log(x + F.lit(float(i)))
    z = shifted
    series = (F.lit(_STIRLING[0]) / z + F.lit(_STIRLING[1]) / F.pow(z, 3)
              + F.lit(_STIRLING[2]) / F.pow(z, 5) + F.lit(_STIRLING[3]) / F.pow(z, 7))
    stirling = ((z - F.lit(0.5)) * F.log(z) - z + F.lit(0.5 * math.log(2 * math.pi)) + series)
    return stirling - prod


def binomial_log_pmf(k: Column, n: Column, p: Column) -> Column:
    kk, nn = k.cast("double"), n.cast("double")
    comb = log_gamma(nn + 1) - log_gamma(kk + 1) - log_gamma(nn - kk + 1)
    return comb + kk * F.log(p) + (nn - kk) * F.log1p(-p)


# Outcomes further than sqrt(_TAIL * n) from the mean have probability below
# exp(-2 * _TAIL) = exp(-746) (Hoeffding), which is 0.0 in double precision.
_TAIL = 373.0
# Outcomes per generated chunk: the unit of work a large group is split into.
_CHUNK = 1 << 16


def binomial_test(groups: DataFrame, successes: str, trials: str, baseline: Column,
                  keys: list[str], tolerance: float = 1e-7) -> DataFrame:
    """Exact two-sided binomial p-value of each group against a baseline rate.

    The p-value sums the probabilities of every outcome k in 0..n no likelier
    than the observed one (times 1 + tolerance). Only outcomes within
    sqrt(373 n) of the mean n p are generated: every other one has a probability
    that rounds to 0.0 in double precision, so the sum is the same as over all
    of 0..n while the work per group is O(sqrt n). Each group's window is cut
    into chunks of _CHUNK outcomes; the chunk rows are shuffled by (group,
    chunk) before they expand, so one very large group spreads over many tasks
    and nothing is broadcast or read back to the driver, however many groups
    there are.
    """
    g = groups.withColumn("p0", baseline)
    interior = (F.col("p0") > 0) & (F.col("p0") < 1)
    g = g.withColumn("obs", F.when(interior, binomial_log_pmf(F.col(successes), F.col(trials),
                                                              F.col("p0"))))
    n = F.col(trials)
    mean = n.cast("double") * F.col("p0")
    spread = F.ceil(F.sqrt(n.cast("double") * F.lit(_TAIL))).cast("long") + 1
    lo = F.greatest(F.lit(0).cast("long"), F.floor(mean).cast("long") - spread)
    hi = F.least(n.cast("long"), F.ceil(mean).cast("long") + spread)
    chunks = (g.filter(interior)
              .select(*keys, trials, "p0", "obs", lo.alias("lo"), hi.alias("hi"))
              .withColumn("chunk", F.explode(F.sequence(
                  F.lit(0).cast("long"), F.floor((F.col("hi") - F.col("lo")) / _CHUNK).cast("long"))))
              .repartition(*[F.col(c) for c in keys], F.col("chunk")))
    first = F.col("lo") + F.col("chunk") * _CHUNK
    pairs = chunks.withColumn("k", F.explode(F.sequence(
        first, F.least(F.col("hi"), first + F.lit(_CHUNK - 1)))))
    lp = binomial_log_pmf(F.col("k"), F.col(trials), F.col("p0"))
    # Compare in log space: P(k) <= P(obs) * (1 + tol)  <=>  lp <= obs + log1p(tol).
    sums = (pairs.filter(lp <= F.col("obs") + F.lit(math.log1p(tolerance)))
            .groupBy(*keys).agg(F.sum(F.exp(lp)).alias("p_value")))
    out = g.join(sums, keys, "left")
    degenerate = F.when(F.col(successes) == F.col(trials) * F.col("p0"), F.lit(1.0)).otherwise(F.lit(0.0))
    return out.withColumn("p_value", F.when(interior, F.least(F.coalesce("p_value", F.lit(0.0)),
                                                              F.lit(1.0))).otherwise(degenerate))


def return_rate_outliers(orders: DataFrame, lines: DataFrame, returns: DataFrame,
                         min_rate: float = 0.35, alpha: float = 0.05) -> DataFrame:
    """Sizes whose return-request rate is high and significantly off the pooled rate."""
    label, _ = S.normalize_size()
    sl = (S.sold_lines(orders, lines).filter("confirmed").withColumn("size_l", label)
          .filter(F.col("size_l").isNotNull())
          .join(CU.requested_lines(returns).withColumn("req", F.lit(1)), "line_id", "left"))
    g = sl.groupBy(F.col("size_l").alias("size")).agg(
        F.count(F.lit(1)).alias("trials"), F.count("req").alias("successes"))
    w = Window.partitionBy()
    base = F.sum("successes").over(w) / F.sum("trials").over(w)
    t = binomial_test(g, "successes", "trials", base, ["size"])
    return t.select("size", "trials", "successes", C.ratio("successes", "trials").alias("rate"),
                    "p_value",
                    ((F.col("successes") / F.col("trials") > min_rate)
                     & (F.col("p_value") < alpha)).alias("flagged"))


def approx_order_value_quantiles(orders: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles and 90th percentile of confirmed order totals in USD per year."""
    o = S.sold_orders(orders).filter("confirmed").withColumn("v", C.usd("total", "currency"))
    q = F.percentile_approx("v", [0.25, 0.5, 0.75, 0.9], accuracy)
    g = o.groupBy(F.year("completed_at").alias("year")).agg(q.alias("q"))
    return g.select("year", *[F.col("q")[i].alias(n) for i, n in enumerate(("q25", "q50", "q75", "q90"))])


def style_cohort_shares(orders: DataFrame, lines: DataFrame, touches: DataFrame) -> DataFrame:
    """Per product, shares of confirmed units bought in the Prom, Contemporary and Bridal cohorts."""
    coh = MK.order_cohorts(orders, touches, config.STYLE_COHORT_RULES, default=None) \
        .filter(F.col("cohort").isNotNull())
    sl = S.sold_lines(orders, lines).filter("confirmed").join(coh, "order_id")
    names = [c for c, _ in config.STYLE_COHORT_RULES]
    g = sl.groupBy("product_id").pivot("cohort", names).agg(F.sum("quantity"))
    total = sum((F.coalesce(F.col(n), F.lit(0)) for n in names), F.lit(0))
    return g.select("product_id", *[(F.coalesce(F.col(n), F.lit(0)) / total).alias(f"{n.lower()}_share")
                                    for n in names])


def dbscan(points: DataFrame, id_col: str, dims: list[str], eps: float,
           min_points: int) -> DataFrame:
    """DBSCAN clusters of points in Euclidean space (cluster 0 is noise).

    Identical points are merged into weighted points first. Neighbours are found
    with an equi-join on grid cells of side eps (each point probes the 3^d
    adjacent cells), then a distance filter. Core points are those whose
    weighted neighbourhood holds at least ``min_points``; clusters are connected
    components of core points found by iterative minimum-label propagation, with
    lineage cut by a checkpoint each round. Border points join their smallest
    adjacent cluster label.
    """
    import itertools

    from tailorbook.sources import publish

    spark = points.sparkSession
    pts = points.select(id_col, *dims)
    uniq = (pts.groupBy(*dims).agg(F.count(F.lit(1)).alias("w"), F.min(id_col).alias("pid")))
    cells = [F.floor(F.col(d) / eps).cast("long").alias(f"c{i}") for i, d in enumerate(dims)]
    a = uniq.select("pid", "w", *[F.col(d).alias(f"a{i}") for i, d in enumerate(dims)], *cells)
    offsets = list(itertools.product((-1, 0, 1), repeat=len(dims)))
    probe = a.select("pid", *[F.col(f"a{i}") for i in range(len(dims))],
                     F.explode(F.array(*[F.array(*[F.lit(o) for o in off]) for off in offsets])).alias("off"),
                     *[F.col(f"c{i}") for i in range(len(dims))])
    probe = probe.select(F.col("pid").alias("src"), *[F.col(f"a{i}").alias(f"s{i}") for i in range(len(dims))],
                         *[(F.col(f"c{i}") + F.col("off")[i]).alias(f"c{i}") for i in range(len(dims))])
    dist2 = sum(((F.col(f"s{i}") - F.col(f"a{i}")) ** 2 for i in range(len(dims))), F.lit(0.0))
    nb = (probe.join(a.withColumnRenamed("pid", "dst"), [f"c{i}" for i in range(len(dims))])
          .filter(dist2 <= F.lit(eps * eps) * (1 + 1e-12)).select("src", "dst", "w"))
    counts = nb.groupBy("src").agg(F.sum("w").alias("n"))
    core = counts.filter(F.col("n") >= min_points).select(F.col("src").alias("pid"))
    core = publish.cut_lineage(core)
    edges = (nb.join(core.withColumnRenamed("pid", "src"), "src", "left_semi")
             .join(core.withColumnRenamed("pid", "dst"), "dst", "left_semi").select("src", "dst"))
    edges = publish.cut_lineage(edges)
    labels = core.withColumn("label", F.col("pid"))
    while True:
        cand = (edges.join(labels.withColumnRenamed("pid", "src"), "src")
                .groupBy(F.col("dst").alias("pid")).agg(F.min("label").alias("cand")))
        new = (labels.join(cand, "pid", "left")
               .select("pid", F.least("label", F.coalesce("cand", F.col("label"))).alias("label")))
        new = publish.cut_lineage(new)
        changed = new.join(labels.withColumnRenamed("label", "old"), "pid") \
            .filter(F.col("label") != F.col("old")).limit(1).count()
        labels = new
        if changed == 0:
            break
    border = (nb.join(core.withColumnRenamed("pid", "src"), "src", "left_semi")
              .join(core.withColumnRenamed("pid", "dst"), "dst", "left_anti")
              .join(labels.withColumnRenamed("pid", "src"), "src")
              .groupBy(F.col("dst").alias("pid")).agg(F.min("label").alias("label")))
    all_labels = labels.unionByName(border)
    dense = all_labels.select("label").distinct().withColumn(
        "cluster", F.dense_rank().over(Window.orderBy("label")).cast("int"))
    lab = all_labels.join(dense, "label").select("pid", "cluster")
    back = uniq.join(lab, "pid", "left").select(*dims, F.coalesce("cluster", F.lit(0)).alias("cluster"))
    return pts.join(back, dims, "left")


def style_cohort_clusters(orders: DataFrame, lines: DataFrame, touches: DataFrame,
                          eps: float = 0.14, min_points: int = 5) -> DataFrame:
    """DBSCAN clusters (eps 0.14, 5 points; noise as 0) of products by their unit shares across
    the Prom, Contemporary and Bridal cohorts."""
    shares = style_cohort_shares(orders, lines, touches)
    dims = ["prom_share", "contemporary_share", "bridal_share"]
    return dbscan(shares, "product_id", dims, eps, min_points).select("product_id", *dims, "cluster")
