"""Customer metrics: acquisitions, new against repeat, purchase history, NPS.

A customer is a normalised e-mail. Per-customer results are computed with
grouped aggregates (partial aggregation absorbs hot customers such as staff
addresses); windows are used only at order grain, never over raw lines.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tailorbook import config
from tailorbook.functions import columns as C
from tailorbook.operators import relational as R
from tailorbook.operators import sales as S
from tailorbook.sources import publish


def requested_lines(returns: DataFrame) -> DataFrame:
    """Distinct line ids that have a return request (an acceptance status)."""
    return returns.filter(F.col("acceptance_status").isNotNull()).select("line_id").distinct()


def order_requested(lines: DataFrame, returns: DataFrame) -> DataFrame:
    """Distinct order ids with at least one requested line."""
    return (lines.select("line_id", "order_id").join(requested_lines(returns), "line_id", "left_semi")
            .select("order_id").distinct())


def customer_acquisitions(orders: DataFrame, lines: DataFrame, returns: DataFrame) -> DataFrame:
    """First sold order date per customer, overall and over orders with no return request."""
    o = S.sold_orders(orders).filter(F.col("customer").isNotNull())
    req = order_requested(lines, returns).withColumn("has_request", F.lit(True))
    o = o.join(req, "order_id", "left")
    return o.groupBy("customer").agg(
        F.min("order_date").alias("first_order_date"),
        F.min(F.when(F.col("has_request").isNull(), F.col("order_date")))
        .alias("first_clean_order_date"))


def first_orders(orders: DataFrame) -> DataFrame:
    """Per customer, the first sold order (by completion time, then id) and its date."""
    o = S.sold_orders(orders).filter(F.col("customer").isNotNull())
    return o.groupBy("customer").agg(
        F.min("order_date").alias("first_order_date"),
        F.min_by("order_id", F.struct("completed_at", "order_id")).alias("first_order_id"),
        F.min_by("ship_city", F.struct("completed_at", "order_id")).alias("first_ship_city"))


def to_orders(orders: DataFrame, per_customer: DataFrame, how: str = "left") -> DataFrame:
    """Per-customer columns carried onto each of the customer's sold orders
    (``order_id`` plus those columns).

    Line-grain reports join these on ``order_id``, the key their lines are
    already partitioned by for revenue allocation, rather than on the customer.
    The customer-keyed join happens at order grain and spreads hot customers, so
    one that holds a large share of the orders never puts them all in one task.
    """
    o = S.sold_orders(orders).filter(F.col("customer").isNotNull()).select("order_id", "customer")
    return R.join_per_key(o, per_customer, "customer", "order_id", how).drop("customer")


def new_vs_repeat(orders: DataFrame, lines: DataFrame, returns: DataFrame,
                  grain: str = "month") -> DataFrame:
    """Distinct new and repeat customers per period among confirmed, unrequested lines."""
    acq = first_orders(orders).select("customer", "first_order_date")
    sl = (S.sold_lines(orders, lines).filter("confirmed").filter(F.col("customer").isNotNull())
          .join(requested_lines(returns), "line_id", "left_anti")
          .join(to_orders(orders, acq), "order_id", "left"))
    period = C.year_month("order_date") if grain == "month" else F.col("order_date")
    is_new = F.col("first_order_date").isNull() | (F.col("order_date") <= F.col("first_order_date"))
    g = sl.groupBy(period.alias(grain)).agg(
        F.count_distinct(F.when(is_new, F.col("customer"))).alias("new_customers"),
        F.count_distinct(F.when(~is_new, F.col("customer"))).alias("repeat_customers"))
    return g.withColumn("repeat_rate", C.ratio(
        "repeat_customers", F.col("new_customers") + F.col("repeat_customers")))


def purchase_history(orders: DataFrame, lines: DataFrame,
                     rate: float = config.AUD_TO_USD) -> DataFrame:
    """Per sold line: purchase number overall and for the product, first/last dates, lifetime value.

    Ranks and dates are taken over all sold orders, those without lines included (products: over
    distinct (product, order) pairs),
    which are far fewer rows than lines, with a skew-safe positioning that
    spreads a hot customer over many tasks. Customer totals are joined at order
    grain; lines then join on order keys only, so no line-level join is keyed
    on a customer and a hot customer's lines spread like any others.
    """
    # The order-line join feeds four branches; it runs once into a narrow staged table.
    sl = publish.stage(S.sold_lines(orders, lines, rate=rate).filter(F.col("customer").isNotNull())
                       .select("line_id", "customer", "order_id", "product_id", "completed_at",
                               "order_date", "value_usd"))
    sold = S.sold_orders(orders).filter(F.col("customer").isNotNull())
    od = sold.select("customer", "order_id", "completed_at")
    od = R.ordered_positions(od, ["customer"], ["completed_at", "order_id"],
                             position="purchase_no").drop("completed_at")
    po = sl.select("customer", "product_id", "order_id", "completed_at").distinct()
    po = R.ordered_positions(po, ["customer", "product_id"], ["completed_at", "order_id"],
                             position="product_purchase_no")
    dates = sold.groupBy("customer").agg(
        F.min("order_date").alias("first_order_date"), F.max("order_date").alias("last_order_date"))
    cust = dates.join(sl.groupBy("customer").agg(F.sum("value_usd").alias("lifetime_usd")), "customer")
    od = R.join_per_key(od, cust, "customer", "order_id", "inner").drop("customer")
    return (sl.select("line_id", "customer", "order_id", "product_id")
            .join(od, "order_id")
            .join(po.select("order_id", "product_id", "product_purchase_no"), ["order_id", "product_id"])
            .select("line_id", "customer", "purchase_no", "product_purchase_no",
                    "first_order_date", "last_order_date", "lifetime_usd"))


def engagement_levels(orders: DataFrame, lines: DataFrame,
                      since: dt.date = dt.date(2018, 1, 1)) -> DataFrame:
    """Repeat, recent repeat or new, counting only the last order of each re-bought style."""
    sl = S.sold_lines(orders, lines).filter("confirmed").filter(F.col("customer").isNotNull())
    last = sl.groupBy("customer", "product_id").agg(
        F.max_by(F.struct("order_id", "order_date"), F.struct("completed_at", "order_id"))
        .alias("o"))
    g = last.groupBy("customer").agg(
        F.count_distinct("o.order_id").alias("n_orders"),
        F.count_distinct(F.when(F.col("o.order_date") >= F.lit(since), F.col("o.order_id")))
        .alias("n_recent"))
    level = (F.when(F.col("n_recent") >= 2, "recent repeat").when(F.col("n_orders") >= 2, "repeat")
             .otherwise("new"))
    return g.withColumn("level", level)


def purchase_intervals(orders: DataFrame) -> DataFrame:
    """Mean days from first to second order, and between later orders, at order grain."""
    o = S.sold_orders(orders).filter(F.col("customer").isNotNull()) \
        .select("customer", "order_id", "completed_at", "order_date")
    o = R.ordered_positions(o, ["customer"], ["completed_at", "order_id"], carry=["order_date"],
                            position="n")
    o = o.withColumn("gap", F.datediff("order_date", "prev_order_date"))
    gaps = o.filter(F.col("n") >= 2).withColumn(
        "kind", F.when(F.col("n") == 2, "first_to_second").otherwise("later"))
    return gaps.groupBy("kind").agg(
        F.count_distinct("customer").alias("customers"), F.count(F.lit(1)).alias("gaps"),
        F.avg("gap").alias("mean_days"))


def nps_scores(scored: DataFrame, period: str) -> DataFrame:
    g = scored.groupBy(period).agg(
        F.count(F.lit(1)).alias("responses"),
        F.count_if(F.col("score") >= 9).alias("promoters"),
        F.count_if(F.col("score") <= 6).alias("detractors"))
    return g.withColumn("nps", F.lit(100.0) * (F.col("promoters") - F.col("detractors"))
                        / F.col("responses"))


def scored_responses(surveys: DataFrame, orders: DataFrame) -> DataFrame:
    """Scored survey rows of customers with a sold order, dated by their first order."""
    acq = first_orders(orders).select("customer", "first_order_date")
    s = (surveys.filter(F.col("score").isNotNull())
         .withColumn("customer", C.customer_key("email")).filter(F.col("customer").isNotNull()))
    return s.join(acq, "customer")


def nps_monthly(surveys: DataFrame, orders: DataFrame) -> DataFrame:
    """Net promoter score per month of the respondent's first sold order: responses, promoters
    (9-10) and detractors (0-6)."""
    s = scored_responses(surveys, orders).withColumn("month", C.year_month("first_order_date"))
    return nps_scores(s, "month")


def approx_monthly_customers(orders: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimates of distinct customers and orders per order month."""
    o = S.sold_orders(orders).filter("confirmed")
    return o.groupBy(C.year_month("order_date").alias("month")).agg(
        F.approx_count_distinct("customer", rsd).cast("double").alias("customers"),
        F.approx_count_distinct("order_id", rsd).cast("double").alias("orders"))


def ltv_by_city(orders: DataFrame, lines: DataFrame, k: int = 5,
                rate: float = config.AUD_TO_USD) -> DataFrame:
    """Mean lifetime value per acquisition quarter for the k cities with most repeat revenue."""
    fo = first_orders(orders).withColumn("city", F.initcap(F.trim("first_ship_city"))) \
        .filter(F.col("city").isNotNull())
    sl = S.sold_lines(orders, lines, rate=rate).filter("confirmed") \
        .filter(F.col("customer").isNotNull())
    per_cust = (sl.join(to_orders(orders, fo.select("customer", "first_order_id"), "inner"),
                        "order_id")
                .groupBy("customer").agg(
                    F.sum("value_usd").alias("ltv"),
                    F.sum(F.when(F.col("order_id") != F.col("first_order_id"), F.col("value_usd")))
                    .alias("repeat_usd")))
    cust = fo.join(per_cust, "customer", "left")
    cities = cust.groupBy("city").agg(F.sum("repeat_usd").alias("repeat_usd"))
    top = R.top_k(cities.filter(F.col("repeat_usd").isNotNull()),
                  [F.desc("repeat_usd"), F.asc("city")], k).select("city")
    return (cust.join(F.broadcast(top), "city")
            .groupBy("city", F.to_date(F.date_trunc("quarter", "first_order_date")).alias("quarter"))
            .agg(F.count(F.lit(1)).alias("customers"),
                 F.avg(F.coalesce("ltv", F.lit(0.0))).alias("mean_ltv")))


def monthly_repeat_rate(orders: DataFrame, lines: DataFrame, shipments: DataFrame,
                        since: dt.date = dt.date(2018, 1, 1),
                        rate: float = config.AUD_TO_USD) -> DataFrame:
    """Per ship month: revenue by engagement level, share of customers who ever repeat,
    and orders and customers past their first order."""
    lv = engagement_levels(orders, lines, since).select("customer", "level")
    fo = first_orders(orders).select("customer", "first_order_id")
    sl = (S.sold_lines(orders, lines, rate=rate).filter("confirmed")
          .filter(F.col("customer").isNotNull())
          .join(S.order_ship_dates(shipments), "order_id")
          .join(to_orders(orders, fo.join(lv, "customer", "left")), "order_id", "left")
          .withColumn("ship_month", C.year_month("ship_date")))
    later = F.col("order_id") != F.col("first_order_id")
    g = sl.groupBy("ship_month").agg(
        F.sum(F.when(F.col("level") == "new", F.col("value_usd"))).alias("new_usd"),
        F.sum(F.when(F.col("level") == "repeat", F.col("value_usd"))).alias("repeat_usd"),
        F.sum(F.when(F.col("level") == "recent repeat", F.col("value_usd"))).alias("recent_repeat_usd"),
        F.count_distinct("customer").alias("customers"),
        F.count_distinct(F.when(F.col("level") != "new", F.col("customer"))).alias("ever_repeat"),
        F.count_distinct(F.when(later, F.col("order_id"))).alias("later_orders"),
        F.count_distinct(F.when(later, F.col("customer"))).alias("later_customers"))
    return g.withColumn("ever_repeat_share", C.ratio("ever_repeat", "customers")).fillna(
        0.0, ["new_usd", "repeat_usd", "recent_repeat_usd"])


def size_survey_comparison(orders: DataFrame, lines: DataFrame, surveys: DataFrame) -> DataFrame:
    """How the lines of all customers, and of those who answered the survey, spread over dress sizes."""
    answered = (surveys.select(C.customer_key("email").alias("customer")).filter(F.col("customer").isNotNull()).distinct()
                .withColumn("answered", F.lit(True)))
    sold = R.join_per_key(S.sold_orders(orders).select("order_id", "customer"), answered, "customer", "order_id")
    samples = F.when(F.col("answered"), F.array(F.lit("Customers"), F.lit("Survey"))).otherwise(F.array(F.lit("Customers")))
    _, us_size = S.normalize_size()
    sizes = (lines.select("order_id", us_size.alias("us_size")).filter(F.col("us_size").isNotNull())
             .join(sold, "order_id").groupBy("answered", "us_size").agg(F.count(F.lit(1)).alias("entries"))
             .select(F.explode(samples).alias("sample"), "us_size", "entries")
             .groupBy("sample", "us_size").agg(F.sum("entries").alias("entries")))
    sizes = publish.stage(sizes)
    middle = R.percentiles(sizes, ["sample"], "us_size", [50], weight="entries").select(
        "sample", F.col("us_size").alias("median_size"), F.col("mean").alias("mean_size"))
    return R.share_of_total(sizes, "entries", ["sample"]).join(middle, "sample").select(
        "sample", "us_size", "entries", "share", "mean_size", "median_size")


def subscriber_retention(orders: DataFrame, surveys: DataFrame, unhappy_score: int = 6) -> DataFrame:
    """Per calendar month of their first order: customers, those who left the mailing list, and how soon they did.

    Nobody records who leaves, so a survey score of ``unhappy_score`` or less stands for it, the first one counting.
    """
    first = (S.sold_orders(orders).filter(F.col("customer").isNotNull()).groupBy("customer")
             .agg(F.min("order_date").alias("first_order")))
    left = (surveys.filter(F.col("score") <= unhappy_score).groupBy(C.customer_key("email").alias("customer"))
            .agg(F.to_date(F.min("answered_at")).alias("left_on")))
    people = publish.stage(first.join(left, "customer", "left").select(
        F.month("first_order").alias("month"), F.datediff("left_on", "first_order").alias("days")))
    median = R.percentiles(people, ["month"], "days", [50]).select("month", F.col("days").alias("median_days"))
    return (people.groupBy("month").agg(F.count(F.lit(1)).alias("customers"), F.count("days").alias("lost"))
            .join(median, "month", "left")
            .select("month", "customers", "lost", C.ratio(F.col("customers") - F.col("lost"), "customers").alias("retained_share"),
                    "median_days"))


def make_time_vs_score(surveys: DataFrame, orders: DataFrame, shipments: DataFrame) -> DataFrame:
    """Rank correlation per year between the days that an order took and the score that its customer gave next.

    A response rates the order that was shipped last before it. Ranks and their correlation come from the counts of
    each pair of days and score, so it doesn't matter how many responses share them.
    """
    shipped = (shipments.filter((F.col("state") == "shipped") & F.col("shipped_at").isNotNull())
               .groupBy("order_id").agg(F.max("shipped_at").alias("at")))
    none = F.lit(None).cast("int")
    sent = orders.filter(C.is_purchased()).select("order_id", "email", "completed_at").join(shipped, "order_id").select(
        C.customer_key("email").alias("customer"), "at", F.lit(0).alias("kind"), F.col("order_id").alias("id"),
        F.datediff(F.to_date("at"), F.to_date("completed_at")).alias("own_days"), none.alias("score"))
    rated = surveys.filter(F.col("score").isNotNull()).select(
        C.customer_key("email").alias("customer"), F.col("answered_at").alias("at"), F.lit(1).alias("kind"),
        F.col("response_id").alias("id"), none.alias("own_days"), F.col("score").cast("int").alias("score"))
    both = sent.union(rated).filter(F.col("customer").isNotNull())
    judged = R.running_last(both, ["customer"], ["at", "kind", "id"], "own_days", "days").filter("kind = 1 and days is not null")
    cells = publish.stage(judged.groupBy(F.year("at").alias("year"), "days", "score").agg(F.count(F.lit(1)).alias("n")))
    ranked = cells
    for name in ("days", "score"):
        ranks = R.ordered_values(cells, ["year"], name, weight="n")
        ranked = ranked.join(ranks.select("year", name, (F.col("before") + (F.col("rows") + 1) / 2).alias(f"{name}_rank")), ["year", name])
    # The mean rank is known, so ranks are taken from it before they are multiplied.
    middle = cells.groupBy("year").agg(F.sum("n").alias("responses"), ((F.sum("n") + 1) / 2).alias("middle"))
    a, b, n = F.col("days_rank") - F.col("middle"), F.col("score_rank") - F.col("middle"), F.col("n")
    together = F.try_divide(F.sum(a * b * n), F.nullif(F.sqrt(F.sum(a * a * n)) * F.sqrt(F.sum(b * b * n)), F.lit(0.0)))
    return (ranked.join(middle, "year").groupBy("year", "responses")
            .agg((F.sum(F.col("days") * n) / F.sum(n)).alias("mean_days"), together.alias("correlation"))
            .withColumn("correlation", F.when(F.col("correlation").isNotNull(), F.greatest(F.lit(-1.0), F.least(F.lit(1.0), "correlation")))))
