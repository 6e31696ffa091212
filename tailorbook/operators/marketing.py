"""Marketing: touch points, funnels, attribution, cohorts and ad performance.

Touches are copied on delivery, so every operator first reduces them to one
row per ``touch_id``. Attribution reduces visits to one row per user (or uses
an as-of window over a user's time line) instead of joining every order to
every visit of its user.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tailorbook import config
from tailorbook.functions import columns as C
from tailorbook.operators import relational as R
from tailorbook.operators import sales as S

ACTIONS_SCHEMA = T.ArrayType(T.StructType([
    T.StructField("action_type", T.StringType()), T.StructField("value", T.StringType())]))


def unique_touches(touches: DataFrame, condition=None) -> DataFrame:
    """One row per touch_id. Copies are identical rows, so the optional filter is
    applied first, where it can be pushed into the scan."""
    if condition is not None:
        touches = touches.filter(condition)
    return touches.dropDuplicates(["touch_id"])


def carts(orders: DataFrame, lines: DataFrame, rate: float = config.CART_AUD_TO_USD) -> DataFrame:
    """Orders with at least one line and a positive total, with their funnel step and USD value."""
    has_line = lines.select("order_id").distinct()
    o = orders.filter(F.col("total") > 0).join(has_line, "order_id", "left_semi")
    return o.withColumns({
        "step": C.cart_step("state"),
        "revenue_usd": C.usd_decimal("total", "currency", rate).cast("decimal(38,6)"),
    })


def touch_points(orders: DataFrame, lines: DataFrame, touches: DataFrame,
                 rate: float = config.CART_AUD_TO_USD) -> DataFrame:
    """Every cart joined to its order touches and its user's visits; untouched carts kept once."""
    c = carts(orders, lines, rate).select("order_id", "user_id", "step",
                                          F.col("created_at").alias("ordered_at"), "revenue_usd")
    t = unique_touches(touches).select(
        "touch_id", "touch_type", "order_id", "user_id", F.col("created_at").alias("touch_time"),
        "utm_source", "utm_medium", "utm_campaign", C.source_label("utm_source").alias("source_label"))
    is_order = F.col("touch_type") == "order"
    is_visit = (F.col("touch_type") == "visit") & F.col("user_id").isNotNull()
    by_order = c.join(t.filter(is_order).drop("user_id"), "order_id")
    by_user = R.join_all_pairs(c, t.filter(is_visit).drop("order_id"), "user_id", "order_id", "touch_id",
                               orders, touches.filter(is_visit))
    # Whether a cart was touched takes only the keys of the touches, one row each.
    visited = touches.filter(is_visit).select("user_id").distinct().withColumn("visited", F.lit(True))
    untouched = R.join_per_key(
        c.join(touches.filter(is_order).select("order_id"), "order_id", "left_anti"),
        visited, "user_id", "order_id").filter(F.col("visited").isNull()).drop("visited")
    allrows = by_order.unionByName(by_user).unionByName(untouched, allowMissingColumns=True)
    return allrows.select(
        "order_id", "touch_id", "touch_type", "touch_time", "utm_source", "utm_medium",
        "utm_campaign", "source_label", "step", "ordered_at", "revenue_usd")


def conversion_funnel(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Per month, carts that reached at least each step, as a share of all carts."""
    c = carts(orders, lines).withColumn("month", C.year_month("created_at")) \
        .withColumn("depth", F.array_position(F.array(*[F.lit(s) for s in config.FUNNEL_STEPS]),
                                              F.col("step")))
    g = c.groupBy("month").agg(
        F.count_distinct("order_id").alias("carts"),
        *[F.count_distinct(F.when(F.col("depth") >= i + 1, F.col("order_id"))).alias(s)
          for i, s in enumerate(config.FUNNEL_STEPS)])
    long = g.unpivot(["month", "carts"], list(config.FUNNEL_STEPS), "step", "reached")
    return long.select("month", "step", F.col("reached").cast("bigint").alias("reached"),
                       C.ratio("reached", "carts").alias("rate"))


def _purchased(orders: DataFrame) -> DataFrame:
    return orders.filter(C.is_purchased())


def last_touch_attribution(orders: DataFrame, touches: DataFrame,
                           rate: float = config.AUD_TO_USD) -> DataFrame:
    """Orders and USD revenue per month and source of each order's latest sourced touch.

    Order touches are reduced per order. Visits are matched to a user's orders
    with an as-of lookup over the user's merged time line (visits sort before an
    order at the same instant), linear in the user's rows and spread over tasks
    even for a user with a large share of the visits.
    """
    o = _purchased(orders).select("order_id", "user_id", "completed_at", "total", "currency")
    sourced = C.source_label("utm_source", None).isNotNull()
    t_order = unique_touches(touches, sourced & (F.col("touch_type") == "order")) \
        .withColumn("source", C.source_label("utm_source", None))
    t_visit = unique_touches(touches, sourced & (F.col("touch_type") == "visit")
                             & F.col("user_id").isNotNull()) \
        .withColumn("source", C.source_label("utm_source", None))
    ot = (t_order.select("order_id", "created_at", "source")
          .join(o.select("order_id", "completed_at"), "order_id")
          .filter(F.col("created_at") <= F.col("completed_at"))
          .groupBy("order_id").agg(F.max(F.struct("created_at", "source")).alias("by_order")))
    visits = t_visit.select(
        "user_id", F.col("created_at").alias("ts"), F.lit(0).alias("kind"),
        F.struct("created_at", "source").alias("visit"), F.lit(None).cast("bigint").alias("order_id"))
    events = o.filter(F.col("user_id").isNotNull()).select(
        "user_id", F.col("completed_at").alias("ts"), F.lit(1).alias("kind"),
        F.lit(None).cast(visits.schema["visit"].dataType).alias("visit"), "order_id")
    timeline = visits.unionByName(events).withColumn("vsrc", F.col("visit.source"))
    asof = (R.running_last(timeline, ["user_id"], ["ts", "kind", "vsrc"], "visit", "by_user")
            .filter(F.col("kind") == 1).select("order_id", "by_user"))
    j = o.join(ot, "order_id", "left").join(asof, "order_id", "left")
    best = F.greatest("by_order", "by_user")
    return (j.withColumn("source", F.coalesce(best.getField("source"), F.lit("none")))
            .groupBy(C.year_month("completed_at").alias("month"), "source")
            .agg(F.count(F.lit(1)).alias("orders"),
                 F.sum(C.usd("total", "currency", rate)).alias("revenue_usd")))


def first_touch_attribution(orders: DataFrame, touches: DataFrame) -> DataFrame:
    """Paid orders placed on a later day, credited to the user's earliest lettered-source visit."""
    lettered = unique_touches(touches, (F.col("touch_type") == "visit") & F.col("user_id").isNotNull()
                              & F.col("utm_source").rlike("[A-Za-z]"))
    first_at = lettered.groupBy("user_id").agg(F.min("created_at").alias("visit_at"))
    # Ties on the first instant go to the greatest source.
    v = (lettered.select("user_id", F.col("created_at").alias("visit_at"), "utm_source")
         .join(first_at, ["user_id", "visit_at"])
         .groupBy("user_id", "visit_at").agg(F.max("utm_source").alias("utm_source")))
    o = orders.filter(F.col("completed_at").isNotNull() & (F.col("payment_state") == "paid")
                      & F.col("user_id").isNotNull())
    j = R.join_per_key(o, v, "user_id", "order_id", "inner").filter(F.to_date("completed_at") > F.to_date("visit_at"))
    return j.groupBy(C.year_month("visit_at").alias("touch_month"), "utm_source").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("total").cast("decimal(38,4)").alias("revenue"),
        F.avg(F.datediff(F.to_date("completed_at"), F.to_date("visit_at"))).alias("mean_days"))


def _first_touch_times(orders: DataFrame, touches: DataFrame) -> DataFrame:
    """Per purchased order, the earliest of its order touches and its user's visits, any time."""
    # Minimums are unchanged by identical copies, so no de-duplication is needed.
    by_order = (touches.filter(F.col("touch_type") == "order").groupBy("order_id")
                .agg(F.min("created_at").alias("t_order")))
    by_user = (touches.filter((F.col("touch_type") == "visit") & F.col("user_id").isNotNull())
               .groupBy("user_id").agg(F.min("created_at").alias("t_user")))
    o = _purchased(orders).select("order_id", "user_id", "completed_at")
    return (R.join_per_key(o.join(by_order, "order_id", "left"), by_user, "user_id", "order_id")
            .withColumn("first_touch", F.least("t_order", "t_user"))
            .filter(F.col("first_touch").isNotNull()))


SALES_CYCLE_BUCKETS = (("<1", 1, False), ("1-7", 7, True), ("8-14", 14, True),
                       ("15-30", 30, True), ("31-60", 60, True))


def sales_cycle_buckets(orders: DataFrame, touches: DataFrame) -> DataFrame:
    """Purchased orders bucketed by fractional days from the user's first touch to the
    purchase."""
    o = _first_touch_times(orders, touches).withColumn(
        "days", C.days_between("completed_at", "first_touch"))
    b = None
    for label, bound, inclusive in SALES_CYCLE_BUCKETS:
        cond = (F.col("days") <= bound) if inclusive else (F.col("days") < bound)
        b = F.when(cond, label) if b is None else b.when(cond, label)
    g = o.groupBy(b.otherwise(">60").alias("bucket")).agg(F.count(F.lit(1)).alias("orders"))
    return R.share_of_total(g, "orders")


def label_touches(touches: DataFrame, rules=config.TOUCH_COHORT_RULES) -> DataFrame:
    text = C.utm_text("utm_source", "utm_medium", "utm_campaign")
    # Earliest-touch minimums are unchanged by identical copies; no de-duplication needed.
    return touches.withColumn("cohort", C.keyword_label(text, rules)) \
        .filter(F.col("cohort").isNotNull())


def order_cohorts(orders: DataFrame, touches: DataFrame, rules=config.TOUCH_COHORT_RULES,
                  default: str | None = "Not Assigned") -> DataFrame:
    """Each completed order's cohort: the label of its earliest labelled touch (ties: smaller id)."""
    lt = label_touches(touches, rules)
    key = F.struct("created_at", "touch_id")
    by_order = (lt.filter(F.col("touch_type") == "order").groupBy("order_id")
                .agg(F.min(F.struct(key.alias("k"), F.col("cohort").alias("c"))).alias("a")))
    by_user = (lt.filter((F.col("touch_type") == "visit") & F.col("user_id").isNotNull())
               .groupBy("user_id")
               .agg(F.min(F.struct(key.alias("k"), F.col("cohort").alias("c"))).alias("b")))
    o = orders.filter(F.col("completed_at").isNotNull()).select("order_id", "user_id")
    j = R.join_per_key(o.join(by_order, "order_id", "left"), by_user, "user_id", "order_id")
    c = F.least("a", "b").getField("c")
    if default is not None:
        c = F.coalesce(c, F.lit(default))
    return j.select("order_id", c.alias("cohort"))


def touch_paths(touches: DataFrame, orders: DataFrame) -> DataFrame:
    """Per ordering user, the time-ordered source path, its length and span in days."""
    buyers = orders.filter(F.col("completed_at").isNotNull() & F.col("user_id").isNotNull()) \
        .select("user_id").distinct()
    t = (unique_touches(touches, F.col("user_id").isNotNull())
         .join(buyers, "user_id", "left_semi")
         .select("user_id", F.struct("created_at", "touch_id",
                                     C.source_label("utm_source").alias("s")).alias("t")))
    # Partial paths are built per (user, day), then the day paths of each user
    # are joined in day order, so a user with many touches is spread over tasks.
    r = t.withColumn("day", F.to_date("t.created_at"))
    parts = r.groupBy("user_id", "day").agg(
        F.array_join(F.transform(F.array_sort(F.collect_list("t")), lambda x: x["s"]), " > ")
        .alias("part"),
        F.count(F.lit(1)).alias("n"), F.min("t.created_at").alias("first_at"),
        F.max("t.created_at").alias("last_at"))
    g = parts.groupBy("user_id").agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("day", "part"))),
                                 lambda x: x["part"]), " > ").alias("path"),
        F.sum("n").cast("bigint").alias("touches"),
        C.days_between(F.max("last_at"), F.min("first_at")).alias("span_days"))
    return g.filter(F.col("span_days") > 0)


def ad_attributes(ads: DataFrame) -> DataFrame:
    """One row per ad: its name split into the fifteen attributes, and its audience."""
    a = ads.groupBy("ad_id").agg(F.min("ad_name").alias("ad_name"))
    parts = F.split("ad_name", "_", len(config.AD_NAME_PARTS))
    cols = [F.get(parts, i).alias(n) for i, n in enumerate(config.AD_NAME_PARTS)]
    out = a.select("ad_id", *cols)
    return out.withColumn("audience", F.when(F.coalesce(F.contains("cohort", F.lit("-RE")),
                                                        F.lit(False)), "retargeting")
                          .otherwise("prospecting"))


def action_value(actions: str, action_type: str):
    """Sum of one action type's values in an insight's JSON action list (0 when absent)."""
    arr = F.from_json(F.col(actions), ACTIONS_SCHEMA)
    vals = F.transform(F.filter(arr, lambda a: a["action_type"] == action_type),
                       lambda a: F.coalesce(a["value"].try_cast("bigint"), F.lit(0).cast("bigint")))
    return F.coalesce(F.aggregate(vals, F.lit(0).cast("bigint"), lambda acc, x: acc + x),
                      F.lit(0).cast("bigint"))


def ad_kpis_by_attribute(ads: DataFrame, attribute: str = "theme") -> DataFrame:
    """Spend, reach, clicks and purchases per value of one ad-name attribute, with click-
    through rate and cost per click and per purchase."""
    idx = config.AD_NAME_PARTS.index(attribute)
    parts = F.split("ad_name", "_", len(config.AD_NAME_PARTS))
    a = ads.withColumns({"value": F.get(parts, idx), "purchases": action_value("actions", "purchase")})
    g = a.groupBy("value").agg(
        F.sum("spend").cast("decimal(38,4)").alias("spend"), F.sum("reach").cast("bigint").alias("reach"),
        F.sum("clicks").cast("bigint").alias("clicks"), F.sum("purchases").cast("bigint").alias("purchases"))
    return g.filter(F.col("spend") > 0).withColumns({
        "ctr": C.ratio("clicks", "reach"), "cpc": C.ratio("spend", "clicks"),
        "cpp": C.ratio("spend", "purchases")})


def ad_action_totals(ads: DataFrame) -> DataFrame:
    """Per day and ad: purchases and cart adds read from the insight's JSON actions, beside
    reach, impressions, spend and clicks."""
    a = ads.withColumns({
        "impr": F.regexp_replace("impressions", r'[",]', "").try_cast("bigint"),
        "purchases": action_value("actions", "purchase"),
        "cart_adds": action_value("actions", "add_to_cart")})
    g = a.groupBy("date_start", "ad_id").agg(
        F.sum("reach").cast("bigint").alias("reach"), F.sum("impr").cast("bigint").alias("impressions"),
        F.sum("spend").cast("decimal(38,4)").alias("spend"), F.sum("clicks").cast("bigint").alias("clicks"),
        F.sum("purchases").cast("bigint").alias("purchases"),
        F.sum("cart_adds").cast("bigint").alias("cart_adds"))
    return g.filter((F.col("purchases") > 0) | (F.col("cart_adds") > 0))


def campaign_products(ads: DataFrame, max_products: int = 7) -> DataFrame:
    """Distinct (ad, product id) pairs from the hyphen-joined product list that ends each ad
    name."""
    parts = F.split("ad_name", "_", len(config.AD_NAME_PARTS))
    pieces = F.slice(F.split(F.get(parts, len(config.AD_NAME_PARTS) - 1), "-"), 1, max_products)
    e = ads.select("ad_id", F.explode(pieces).alias("p"))
    return (e.filter(F.col("p").rlike(r"^\d+$"))
            .select("ad_id", F.col("p").try_cast("bigint").alias("product_id")).distinct())


def referrer_domains(touches: DataFrame, source: str = "google") -> DataFrame:
    """Visits per referrer origin (scheme and host) and day for one traffic source."""
    v = unique_touches(touches, (F.col("touch_type") == "visit")
                       & (C.source_label("utm_source", None) == F.lit(source)))
    ref = F.nullif(F.trim("referrer"), F.lit(""))
    scheme = F.try_parse_url(ref, F.lit("PROTOCOL"))
    host = F.try_parse_url(ref, F.lit("HOST"))
    origin = F.when(scheme.isNotNull() & host.isNotNull() & (host != ""),
                    F.concat(scheme, F.lit("://"), host, F.lit("/")))
    return v.groupBy(F.to_date("created_at").alias("day"), origin.alias("origin")).agg(
        F.count(F.lit(1)).alias("visits"))


def ad_yoy_monthly(ads: DataFrame, as_of: dt.date = config.DEFAULT_AS_OF,
                   ignore_days: int = 24) -> DataFrame:
    """Per year and month: ad spend, clicks, purchases, cost per click and per purchase,
    leaving out the last days before a cut-off."""
    a = ads.filter(F.col("date_start") < F.lit(as_of - dt.timedelta(days=ignore_days))) \
        .withColumn("purchases", action_value("actions", "purchase"))
    g = a.groupBy(F.year("date_start").alias("year"), F.month("date_start").alias("month")).agg(
        F.sum("spend").cast("decimal(38,4)").alias("spend"), F.sum("clicks").cast("bigint").alias("clicks"),
        F.sum("purchases").cast("bigint").alias("purchases"))
    return g.withColumns({"cpc": C.ratio("spend", "clicks"), "cpp": C.ratio("spend", "purchases"),
                          "purchases_per_click": C.ratio("purchases", "clicks")})


def duplicate_touch_ids(touches: DataFrame) -> DataFrame:
    """Touch ids logged more than once, with how many times."""
    return R.duplicate_keys(touches, ["touch_id"])


def cohort_order_mix(orders: DataFrame, touches: DataFrame) -> DataFrame:
    """Distinct purchased orders per completion month and named cohort, with the month share."""
    coh = order_cohorts(orders, touches, default=None).filter(F.col("cohort").isNotNull())
    o = _purchased(orders).select("order_id", C.year_month("completed_at").alias("month"))
    g = o.join(coh, "order_id").groupBy("month", "cohort").agg(F.count(F.lit(1)).alias("orders"))
    return R.share_of_total(g, "orders", ["month"])


# Channel segments as (name, include pattern, exclude pattern) over lower-cased UTM text.
DEFAULT_SEGMENTS = (
    ("Bridal", r"bridal|wedding|bride", r"guest|bridesmaid|bridal.party"),
    ("Bridesmaid", r"bridesmaid|bridal.party", None),
    ("Prom", r"prom|formal", None),
    ("Paid social", r"paid_social|facebook|instagram|tiktok|fb", None),
    ("Search", r"cpc|google|bing", None),
)


def segment_conversion(touches: DataFrame, segments=DEFAULT_SEGMENTS) -> DataFrame:
    """Touches, order touches and their ratio per month and channel segment."""
    text = C.utm_text("utm_source", "utm_medium", "utm_campaign")
    names = []
    for name, inc, exc in segments:
        cond = text.rlike(inc)
        if exc:
            cond = cond & ~text.rlike(exc)
        names.append(F.when(cond, F.lit(name)))
    t = unique_touches(touches).withColumn("segment", F.explode(
        F.filter(F.array(*names), lambda x: x.isNotNull())))
    g = t.groupBy(C.year_month("created_at").alias("month"), "segment").agg(
        F.count(F.lit(1)).alias("touches"),
        F.count_if(F.col("touch_type") == "order").alias("order_touches"))
    return g.withColumn("order_rate", C.ratio("order_touches", "touches"))


PAID_MEDIA = r"cpc|paid|display|ppc"


def traffic_kpis(touches: DataFrame) -> DataFrame:
    """Sessions (visits), transactions (order touches) and conversion per month and channel."""
    t = unique_touches(touches).withColumn(
        "channel", F.when(F.lower(F.coalesce("utm_medium", F.lit(""))).rlike(PAID_MEDIA), "Paid")
        .otherwise("Organic & Direct"))
    g = t.groupBy(C.year_month("created_at").alias("month"), "channel").agg(
        F.count_if(F.col("touch_type") == "visit").alias("sessions"),
        F.count_if(F.col("touch_type") == "order").alias("transactions"))
    return g.withColumn("conversion", C.ratio("transactions", "sessions"))


def collection_share_by_cohort(orders: DataFrame, lines: DataFrame, products: DataFrame,
                               touches: DataFrame) -> DataFrame:
    """Each collection's share of confirmed units within each purchase-occasion cohort
    (products without a collection as 'No collection')."""
    coh = order_cohorts(orders, touches)
    sl = (S.sold_lines(orders, lines).filter("confirmed")
          .join(coh, "order_id", "left")
          .join(products.select("product_id", "collection"), "product_id", "left"))
    g = sl.groupBy(F.coalesce("cohort", F.lit("Not Assigned")).alias("cohort"),
                   F.coalesce("collection", F.lit("No collection")).alias("collection")) \
        .agg(F.sum("quantity").cast("bigint").alias("units"))
    return R.share_of_total(g, "units", ["cohort"])


def nps_by_cohort(surveys: DataFrame, orders: DataFrame, touches: DataFrame,
                  min_respondents: int = 50) -> DataFrame:
    """The board's NPS per year of first order and purchase-occasion cohort of that
    order: each person counts once, with their latest scored answer, and the score
    is given only where more than ``min_respondents`` people answered."""
    from tailorbook.operators import customers as CU

    fo = CU.first_orders(orders).select("customer", "first_order_date", "first_order_id")
    coh = order_cohorts(orders, touches).withColumnRenamed("order_id", "first_order_id")
    latest = (surveys.filter(F.col("score").isNotNull())
              .withColumn("customer", C.customer_key("email")).filter(F.col("customer").isNotNull())
              .groupBy("customer")
              .agg(F.max_by("score", F.struct("answered_at", "response_id")).alias("score")))
    people = latest.join(fo, "customer").join(coh, "first_order_id", "left")
    g = people.groupBy(F.year("first_order_date").alias("year"),
                       F.coalesce("cohort", F.lit("Not Assigned")).alias("cohort")).agg(
        F.count(F.lit(1)).alias("respondents"),
        F.count_if(F.col("score") >= 9).alias("promoters"),
        F.count_if(F.col("score") <= 6).alias("detractors"))
    nps = F.lit(100.0) * (F.col("promoters") - F.col("detractors")) / F.col("respondents")
    return g.withColumn("nps", F.when(F.col("respondents") > min_respondents, nps))


def funnel_by_campaign(orders: DataFrame, lines: DataFrame, touches: DataFrame) -> DataFrame:
    """Per marketing source, medium and campaign, the carts it touched that reached at least each step.

    A cart counts once under each value of its order touches and of its user's visits, at any time.
    """
    depth = F.array_position(F.array(*[F.lit(s) for s in config.FUNNEL_STEPS]), F.col("step"))
    c = carts(orders, lines).select("order_id", "user_id", depth.alias("depth")).filter(F.col("depth") > 0).distinct()
    named = F.array(*[F.struct(F.lit(d).alias("dimension"), F.lower(F.trim(f"utm_{d}")).alias("value"))
                      for d in ("source", "medium", "campaign")])
    t = (touches.select("touch_type", "order_id", "user_id", F.explode(named).alias("v"))
         .select("touch_type", "order_id", "user_id", "v.*").filter(F.col("value") != ""))
    by_order = t.filter(F.col("touch_type") == "order").select("order_id", "dimension", "value").distinct()
    by_user = (t.filter((F.col("touch_type") == "visit") & F.col("user_id").isNotNull())
               .select("user_id", "dimension", "value", F.lit(True).alias("visited")).distinct())
    # A value of a user's visits counts all carts of the user, any other value those that it touched itself. So
    # counts meet, and no cart is copied for each value.
    steps = config.FUNNEL_STEPS
    reached = [F.count_if(F.col("depth") > i).alias(s) for i, s in enumerate(steps)]
    touched = c.join(by_order, "order_id").groupBy("user_id", "dimension", "value").agg(*reached)
    values = touched.unionByName(by_user, allowMissingColumns=True).groupBy("user_id", "dimension", "value").agg(
        *[F.max(s).alias(s) for s in steps], F.max("visited").alias("visited"))
    whole = c.filter(F.col("user_id").isNotNull()).groupBy("user_id").agg(*reached)
    counts = values.join(whole.select("user_id", *[F.col(s).alias(f"all_{s}") for s in steps]), "user_id", "left")
    g = counts.groupBy("dimension", "value").agg(
        *[F.sum(F.when(F.col("visited"), F.col(f"all_{s}")).otherwise(F.col(s))).alias(s) for s in steps])
    g = g.withColumn("carts", F.col(steps[0])).filter(F.col("carts") > 0)
    order = F.struct(-F.col("carts"), F.substring("value", 1, 4))
    g = R.ordered_positions(g.withColumn("fewer", -F.col("carts")), ["dimension"], ["fewer", "value"],
                            bucket=order, position="rank")
    long = g.unpivot(["dimension", "value", "carts", "rank"], list(config.FUNNEL_STEPS), "step", "reached")
    return long.select("dimension", "value", "step", "reached", C.ratio("reached", "carts").alias("rate"), "rank")


def cohort_plan_scorecard(orders: DataFrame, touches: DataFrame, budgets: DataFrame, year: int = 2018,
                          rate: float = config.AUD_TO_USD) -> DataFrame:
    """A year's retail revenue per purchase-occasion cohort against the financial plan.

    The plan isn't made per cohort; each cohort is given the share of it that it had of the previous year's revenue.
    """
    sold = orders.filter(C.is_purchased()).withColumns({
        "year": F.year(C.local_date("completed_at")), "customer": C.customer_key("email")}).filter(F.col("year").isin(year - 1, year))
    sold = sold.select("order_id", "year", "customer", C.usd("item_total", "currency", rate).alias("usd")).join(
        order_cohorts(orders, touches), "order_id")
    now = F.col("year") == year
    sums = sold.groupBy("cohort").agg(
        F.count_if(now).alias("orders"), F.count_distinct(F.when(now, F.col("customer"))).alias("customers"),
        F.sum(F.when(now, F.col("usd"))).alias("gross_usd"), F.coalesce(F.sum(F.when(~now, F.col("usd"))), F.lit(0.0)).alias("before"))
    plan = budgets.filter(F.col("month").startswith(f"{year}-")).agg(F.coalesce(F.sum("gross_usd").cast("double"), F.lit(0.0)).alias("plan"))
    share = F.coalesce(C.ratio("before", F.sum("before").over(Window.partitionBy())), F.lit(0.0))  # one row per cohort
    return (sums.withColumn("share", share).crossJoin(F.broadcast(plan)).filter(F.col("orders") > 0)
            .select("cohort", "orders", "customers", "gross_usd", (F.col("plan") * F.col("share")).alias("plan_usd"))
            .withColumn("plan_share", C.ratio("gross_usd", "plan_usd")))


def ad_days(ads: DataFrame) -> DataFrame:
    """(ad_id, date, reach, impressions, clicks, spend) of every ad and day on which it was seen."""
    seen = ads.withColumn("seen", F.regexp_replace("impressions", r'[",\s]', "").try_cast("bigint")).filter(
        (F.col("reach") > 0) & (F.col("seen") > 0))
    return seen.groupBy("ad_id", F.col("date_start").alias("date")).agg(
        F.sum("reach").cast("bigint").alias("reach"), F.sum("seen").alias("impressions"),
        F.coalesce(F.sum("clicks"), F.lit(0)).cast("bigint").alias("clicks"), F.sum("spend").cast("decimal(38,4)").alias("spend"))


def ad_page_traffic(ads: DataFrame, touches: DataFrame) -> DataFrame:
    """(ad_id, date, visits, orders): touches on the pages of an ad's products, which are added up before they meet ads."""
    product = F.regexp_extract("landing_path", r"-(\d+)$", 1).try_cast("bigint")
    pages = (unique_touches(touches).select(product.alias("product_id"), F.to_date("created_at").alias("date"), "touch_type")
             .filter(F.col("product_id").isNotNull()).groupBy("product_id", "date")
             .agg(F.count_if(F.col("touch_type") == "visit").alias("visits"), F.count_if(F.col("touch_type") == "order").alias("orders")))
    return (campaign_products(ads).join(pages, "product_id").groupBy("ad_id", "date")
            .agg(F.sum("visits").alias("visits"), F.sum("orders").alias("orders")))


def ad_spend_traffic(daily: DataFrame, traffic: DataFrame) -> DataFrame:
    """``ad_days`` beside the ``ad_page_traffic`` of the same day, where there is both."""
    return daily.join(traffic, ["ad_id", "date"]).withColumn("spend_per_visit", C.ratio("spend", "visits"))


def untracked_ads(daily: DataFrame, traffic: DataFrame, as_of: dt.date = config.DEFAULT_AS_OF, days: int = 14) -> DataFrame:
    """(ad_id, clicks) of the ads seen in the last ``days`` days that never had a touch on a page of their products."""
    recent = F.col("date").between(F.lit(as_of - dt.timedelta(days=days - 1)), F.lit(as_of))
    return (daily.filter(recent).groupBy("ad_id").agg(F.sum("clicks").alias("clicks"))
            .join(traffic.select("ad_id").distinct(), "ad_id", "left_anti"))
