"""Finance and board KPIs over sold lines: demand, returns, shipped actuals, margins."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tailorbook import config
from tailorbook.functions import columns as C
from tailorbook.operators import customers as CU
from tailorbook.operators import relational as R
from tailorbook.operators import sales as S


def _costed(sl: DataFrame, products: DataFrame, packaging: bool = False) -> DataFrame:
    """Add per-line COGS: unit cost (or the default) plus processing, optionally packaging."""
    j = sl.join(products.select("product_id", "unit_cost"), "product_id", "left")
    cogs = S.manufacturing_cost() + S.processing_cost()
    if packaging:
        cogs = cogs + F.lit(config.PACKAGING_COST)
    return j.withColumn("cogs_usd", cogs)


def demand_kpis_daily(orders: DataFrame, lines: DataFrame, adjustments: DataFrame,
                      rate: float = config.AUD_TO_USD) -> DataFrame:
    """Confirmed demand per order date: gross, orders, units, customized units, discounts, taxes."""
    sl = S.sold_lines(orders, lines, rate=rate).filter("confirmed")
    day = sl.groupBy("order_date").agg(
        F.sum("gross_usd").alias("gross_usd"),
        F.count_distinct("order_id").alias("orders"),
        F.sum("quantity").cast("bigint").alias("units"),
        F.sum(F.when(F.col("customized"), F.col("quantity")).otherwise(0)).cast("bigint")
        .alias("customized_units"))
    o = (S.sold_orders(orders).filter("confirmed").select("order_id", "order_date", "currency")
         .join(lines.select("order_id"), "order_id", "left_semi"))
    a = (adjustments.filter(F.col("eligible") & F.col("originator_type").isin("Promotion", "Tax"))
         .join(o, "order_id")
         .groupBy("order_date").agg(
             F.sum(F.when(F.col("originator_type") == "Promotion",
                          C.usd("amount", "currency", rate))).alias("discounts_usd"),
             F.sum(F.when(F.col("originator_type") == "Tax",
                          C.usd("amount", "currency", rate))).alias("taxes_usd")))
    return (day.join(a, "order_date", "left")
            .fillna(0.0, ["discounts_usd", "taxes_usd"]))


def demand_returns_monthly(orders: DataFrame, lines: DataFrame, returns: DataFrame,
                           estimate_from: str = "2018-11",
                           rate: float = config.AUD_TO_USD) -> DataFrame:
    """Refunds by order month: actual USD refunds when settled, 0.9 of requested sales after."""
    sl = S.sold_lines(orders, lines, rate=rate)
    months = sl.filter("confirmed").select("order_month").distinct()
    settled = (returns.filter(F.col("refund_amount").isNotNull())
               .join(sl.select("line_id", "order_month"), "line_id")
               .groupBy("order_month").agg(F.sum(F.abs(C.usd(
                   F.col("refund_amount") / 100, "order_paid_currency", rate))).alias("settled")))
    est = (sl.filter("confirmed").join(CU.requested_lines(returns), "line_id", "left_semi")
           .groupBy("order_month").agg(
               (F.lit(config.EXPECTED_REFUND_SHARE) * F.sum(C.usd("price", "order_currency", rate)))
               .alias("estimated")))
    is_est = F.col("order_month") >= F.lit(estimate_from)
    return (months.join(settled, "order_month", "left").join(est, "order_month", "left")
            .select("order_month",
                    F.when(is_est, "estimated").otherwise("settled").alias("basis"),
                    F.coalesce(F.when(is_est, F.col("estimated")).otherwise(F.col("settled")),
                               F.lit(0.0)).alias("returns_usd")))


def factory_performance(orders: DataFrame, lines: DataFrame, products: DataFrame,
                        shipments: DataFrame) -> DataFrame:
    """Confirmed and shipped units and mean days to ship per order month and factory, plus 'All'."""
    sl = (S.sold_lines(orders, lines).filter("confirmed")
          .join(S.order_ship_dates(shipments), "order_id", "left")
          .join(products.select("product_id", "factory_name"), "product_id", "left")
          .withColumn("factory", F.coalesce("factory_name", F.lit("Unknown"))))
    shipped = F.col("ship_date").isNotNull()
    g = sl.groupingSets([["order_month", "factory"], ["order_month"]], "order_month", "factory").agg(
        F.sum("quantity").cast("bigint").alias("units"),
        F.sum(F.when(shipped, F.col("quantity")).otherwise(0)).cast("bigint").alias("shipped_units"),
        F.avg(F.when(shipped, F.datediff("ship_date", "order_date"))).alias("mean_days_to_ship"),
        F.grouping("factory").alias("g"))
    return g.select("order_month",
                    F.when(F.col("g") == 1, F.lit("All")).otherwise(F.col("factory")).alias("factory"),
                    "units", "shipped_units", "mean_days_to_ship")


def shipped_lines(orders: DataFrame, lines: DataFrame, shipments: DataFrame,
                  rate: float = config.AUD_TO_USD) -> DataFrame:
    """Confirmed lines whose order has a shipped shipment, with the ship month."""
    return (S.sold_lines(orders, lines, rate=rate).filter("confirmed")
            .join(S.order_ship_dates(shipments), "order_id")
            .withColumn("ship_month", C.year_month("ship_date")))


def shipped_actuals_monthly(orders: DataFrame, lines: DataFrame, products: DataFrame,
                            shipments: DataFrame, returns: DataFrame,
                            rate: float = config.AUD_TO_USD) -> DataFrame:
    """Confirmed shipped sales per ship month: gross, units, cost of goods, refunds, return
    rate and margin."""
    sl = _costed(shipped_lines(orders, lines, shipments, rate), products, packaging=True)
    sl = sl.join(S.line_returns(returns, rate).select("line_id", "refunds_usd"), "line_id", "left")
    g = sl.groupBy("ship_month").agg(
        F.sum("gross_usd").alias("gross_usd"), F.sum("quantity").cast("bigint").alias("units"),
        F.sum("cogs_usd").alias("cogs_usd"),
        F.coalesce(F.sum("refunds_usd"), F.lit(0.0)).alias("refunds_usd"))
    return g.withColumns({
        "return_rate": C.ratio("refunds_usd", "gross_usd"),
        "margin": C.ratio(F.col("gross_usd") - F.col("cogs_usd") - F.col("refunds_usd"),
                          F.col("gross_usd") - F.col("refunds_usd"))})


def currency_summary(orders: DataFrame, lines: DataFrame, shipments: DataFrame,
                     rate: float = config.AUD_TO_USD) -> DataFrame:
    """Confirmed shipped gross in USD and in AUD, and units, per ship month and order currency."""
    sl = shipped_lines(orders, lines, shipments, rate)
    g = sl.groupBy("ship_month", F.col("order_currency").alias("currency")).agg(
        F.sum("gross_local").alias("gross_local"), F.sum("quantity").cast("bigint").alias("units"))
    aud = C.is_aud("currency")
    return g.select("ship_month", "currency", "gross_local",
                    F.when(aud, F.col("gross_local") * rate).otherwise(F.col("gross_local"))
                    .alias("gross_usd"),
                    F.when(aud, F.col("gross_local")).otherwise(F.col("gross_local") / rate)
                    .alias("gross_aud"),
                    "units")


def customer_contribution(orders: DataFrame, lines: DataFrame, products: DataFrame,
                          shipments: DataFrame, returns: DataFrame,
                          rate: float = config.AUD_TO_USD) -> DataFrame:
    """Shipped sales per order month, returns estimated as 0.9 of requested sales, and the
    margin after returns and cost."""
    sl = _costed(shipped_lines(orders, lines, shipments, rate), products)
    sl = sl.join(CU.requested_lines(returns).withColumn("req", F.lit(True)), "line_id", "left")
    g = sl.groupBy("order_month").agg(
        F.sum("sales_usd").alias("net_usd"),
        F.coalesce(F.lit(config.EXPECTED_REFUND_SHARE) *
                   F.sum(F.when(F.col("req"), F.col("sales_usd"))), F.lit(0.0))
        .alias("est_returns_usd"),
        F.sum("cogs_usd").alias("cogs_usd"))
    return g.withColumn("margin", C.ratio(
        F.col("net_usd") - F.col("est_returns_usd") - F.col("cogs_usd"),
        F.col("net_usd") - F.col("est_returns_usd")))


def order_revenue_cash_basis(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Paid orders by UTC completion day and currency, beside the completed payments received."""
    p = (payments.filter(F.col("state") == "completed").groupBy("order_id")
         .agg(F.sum("amount").alias("received")))
    o = orders.filter(F.col("completed_at").isNotNull() & (F.col("payment_state") == "paid"))
    g = o.join(p, "order_id", "left").groupBy(
        F.to_date("completed_at").alias("day"), "currency").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("total").cast("decimal(38,4)").alias("order_total"),
        F.coalesce(F.sum("received"), F.lit(0)).cast("decimal(38,4)").alias("payments_received"))
    return g


def promotion_costs_yearly(orders: DataFrame, adjustments: DataFrame) -> DataFrame:
    """Per year and promotion label over paid orders: promotion totals and orders given away at
    zero total."""
    o = orders.filter(F.col("completed_at").isNotNull() & (F.col("payment_state") == "paid")) \
        .select("order_id", F.year("completed_at").alias("year"), "total")
    a = adjustments.filter((F.col("originator_type") == "Promotion") & F.col("eligible"))
    return (a.join(o, "order_id").groupBy("year", "label").agg(
        F.sum("amount").cast("decimal(38,4)").alias("promotion_total"),
        F.count_distinct("order_id").alias("orders"),
        F.count_distinct(F.when(F.col("total") == 0, F.col("order_id"))).alias("gifted_orders")))


def monthly_ad_spend(ads: DataFrame, rate: float = config.AUD_TO_USD) -> DataFrame:
    """Ad spend (exported in AUD) in USD per month of the ad day."""
    return ads.groupBy(C.year_month("date_start").alias("month")).agg(
        (F.sum("spend").cast("double") * rate).alias("spend_usd"))


def contribution_margin_monthly(orders: DataFrame, lines: DataFrame, products: DataFrame,
                                returns: DataFrame, ads: DataFrame,
                                rate: float = config.AUD_TO_USD) -> DataFrame:
    """Per order month: margin after refunds, cost of goods and ad spend, and ad spend per
    order. Orders count whether or not they have lines."""
    sl = _costed(S.sold_lines(orders, lines, rate=rate).filter("confirmed"), products)
    sl = sl.join(S.line_returns(returns, rate).select("line_id", "refunds_usd"), "line_id", "left")
    g = sl.groupBy(F.col("order_month").alias("month")).agg(
        F.sum("sales_usd").alias("net_usd"),
        F.coalesce(F.sum("refunds_usd"), F.lit(0.0)).alias("refunds_usd"),
        F.sum("cogs_usd").alias("cogs_usd"))
    placed = (S.sold_orders(orders).filter("confirmed").groupBy(C.year_month("order_date").alias("month"))
              .agg(F.count_distinct("order_id").alias("orders")))
    j = g.join(monthly_ad_spend(ads, rate), "month", "full").join(placed, "month", "left")
    j = j.select("month", *[F.coalesce(c, F.lit(0.0)).alias(c)
                            for c in ("net_usd", "refunds_usd", "cogs_usd", "spend_usd")],
                 F.coalesce("orders", F.lit(0)).cast("bigint").alias("orders"))
    return j.withColumns({
        "margin": C.ratio(F.col("net_usd") - F.col("refunds_usd") - F.col("cogs_usd")
                          - F.col("spend_usd"), F.col("net_usd") - F.col("refunds_usd")),
        "cac": C.ratio("spend_usd", "orders")})


def daily_kpis(orders: DataFrame, lines: DataFrame, returns: DataFrame, surveys: DataFrame,
               rate: float = config.AUD_TO_USD) -> DataFrame:
    """The wide daily board table, one row for every date from first to last confirmed order.

    Orders count whether or not they have lines."""
    sl = S.sold_lines(orders, lines, rate=rate)
    conf = sl.filter("confirmed")
    demand = conf.groupBy("order_date").agg(
        F.sum(C.usd_decimal(F.col("price") * F.col("quantity"), "order_currency", rate))
        .alias("gross_usd"),
        F.sum("quantity").cast("bigint").alias("units"))
    placed = S.sold_orders(orders).filter("confirmed")
    counts = placed.groupBy("order_date").agg(F.count_distinct("order_id").alias("orders"))
    fo = CU.first_orders(orders)
    new = fo.groupBy(F.col("first_order_date").alias("order_date")).agg(
        F.count(F.lit(1)).alias("new_customers"))
    so = placed.filter(F.col("customer").isNotNull()).select("order_id", "customer", "order_date")
    rep = (R.join_per_key(so, fo.select("customer", "first_order_id"), "customer", "order_id", "inner")
           .filter(F.col("order_id") != F.col("first_order_id"))
           .groupBy("order_date").agg(F.count_distinct("customer").alias("repeat_customers")))
    refunds = (returns.filter(F.col("refund_amount").isNotNull())
               .join(sl.select("line_id", "order_date"), "line_id")
               .groupBy("order_date").agg(F.sum(C.usd_decimal(
                   F.col("refund_amount").cast("decimal(20,0)") / 100, "order_paid_currency", rate))
                   .alias("refunds_usd")))
    nps = (CU.nps_scores(CU.scored_responses(surveys, orders)
                         .withColumnRenamed("first_order_date", "order_date"), "order_date")
           .select("order_date", "nps"))
    bounds = placed.agg(F.min("order_date").alias("lo"), F.max("order_date").alias("hi"))
    spine = bounds.select(F.explode(F.sequence("lo", "hi")).alias("order_date"))
    out = (spine.join(demand, "order_date", "left").join(counts, "order_date", "left").join(new, "order_date", "left")
           .join(rep, "order_date", "left").join(refunds, "order_date", "left")
           .join(nps, "order_date", "left"))
    return out.select(
        "order_date",
        F.coalesce("gross_usd", F.lit(0)).cast("decimal(38,4)").alias("gross_usd"),
        F.coalesce("orders", F.lit(0)).cast("bigint").alias("orders"),
        F.coalesce("units", F.lit(0)).cast("bigint").alias("units"),
        F.coalesce("new_customers", F.lit(0)).cast("bigint").alias("new_customers"),
        F.coalesce("repeat_customers", F.lit(0)).cast("bigint").alias("repeat_customers"),
        F.coalesce("refunds_usd", F.lit(0)).cast("decimal(38,4)").alias("refunds_usd"),
        F.coalesce("nps", F.lit(0.0)).alias("nps"))


def monthly_board_measures(orders: DataFrame, lines: DataFrame, products: DataFrame,
                           returns: DataFrame, shipments: DataFrame, surveys: DataFrame,
                           touches: DataFrame, rate: float = config.AUD_TO_USD) -> DataFrame:
    """Wide monthly measures behind the board ledger, one row per order month."""
    sl = _costed(S.sold_lines(orders, lines, rate=rate).filter("confirmed"), products)
    sl = (sl.join(S.line_returns(returns, rate).select("line_id", "refunds_usd"), "line_id", "left")
          .join(S.order_ship_dates(shipments), "order_id", "left"))
    shipped = F.col("ship_date").isNotNull()
    rev = sl.groupBy(F.col("order_month").alias("month")).agg(
        F.sum("gross_usd").alias("gross_usd"), F.sum("sales_usd").alias("net_usd"),
        F.sum("adjustments_usd").alias("adjustments_usd"),
        F.count_distinct("order_id").cast("double").alias("orders"),
        F.sum("quantity").cast("double").alias("units"),
        F.sum("manufacturing_usd" if "manufacturing_usd" in sl.columns else S.manufacturing_cost())
        .alias("product_cost_usd"),
        F.sum("cogs_usd").alias("cogs_usd"),
        (F.count(F.lit(1)) * F.lit(config.PACKAGING_COST)).alias("packaging_usd"),
        F.coalesce(F.sum("refunds_usd"), F.lit(0.0)).alias("refunds_usd"),
        F.sum(F.when(shipped, F.col("quantity")).otherwise(0)).cast("double").alias("shipped_units"),
        F.avg(F.when(shipped, F.datediff("ship_date", "order_date"))).alias("mean_days_to_ship"))
    visits = (touches.dropDuplicates(["touch_id"]).filter(F.col("touch_type") == "visit")
              .groupBy(C.year_month("created_at").alias("month"))
              .agg(F.count(F.lit(1)).cast("double").alias("visits"),
                   F.count_distinct("user_id").cast("double").alias("visitors")))
    nps = CU.nps_scores(CU.scored_responses(surveys, orders)
                        .withColumn("month", C.year_month("first_order_date")), "month") \
        .select("month", F.col("nps"), F.col("responses").cast("double").alias("nps_responses"))
    return rev.join(visits, "month", "left").join(nps, "month", "left")


# Ledger sections: (measure column, a, b, c, d) in statement order.
LEDGER_LABELS = (
    ("visits", "Traffic", "Sessions", "All", "Visits"),
    ("visitors", "Traffic", "Users", "All", "Visitors"),
    ("gross_usd", "Net Revenue", "Gross", "USD", "Gross revenue"),
    ("adjustments_usd", "Net Revenue", "Adjustments", "USD", "Discounts and extras"),
    ("net_usd", "Net Revenue", "Net", "USD", "Net revenue"),
    ("refunds_usd", "Net Revenue", "Returns", "USD", "Refunds"),
    ("orders", "Net Revenue", "Volume", "Count", "Orders"),
    ("units", "Net Revenue", "Volume", "Count", "Units"),
    ("product_cost_usd", "Cost of Sales", "Product", "USD", "Manufacturing"),
    ("packaging_usd", "Cost of Sales", "Packaging", "USD", "Packaging"),
    ("cogs_usd", "Cost of Sales", "Total", "USD", "Cost of goods"),
    ("shipped_units", "Factory Performance", "Shipped", "Count", "Shipped units"),
    ("mean_days_to_ship", "Factory Performance", "Make time", "Days", "Mean days to ship"),
    ("nps", "NPS Score", "NPS", "Score", "Net promoter score"),
    ("nps_responses", "NPS Score", "NPS", "Count", "Responses"),
)


def kpi_ledger(measures: DataFrame) -> DataFrame:
    """Monthly measures as a long ledger (a, b, c, d, month, value), nulls dropped."""
    cols = [m for m, *_ in LEDGER_LABELS]
    long = measures.select("month", *[F.col(c).cast("double") for c in cols]).unpivot(
        "month", cols, "measure", "value").filter(F.col("value").isNotNull())
    labels = measures.sparkSession.createDataFrame(
        [(m, a, b, c, d, i) for i, (m, a, b, c, d) in enumerate(LEDGER_LABELS)],
        "measure string, a string, b string, c string, d string, line int")
    return long.join(F.broadcast(labels), "measure").select(
        "a", "b", "c", "d", "month", "value", "line")


def board_scorecard(orders: DataFrame, lines: DataFrame, products: DataFrame,
                    shipments: DataFrame, returns: DataFrame, surveys: DataFrame,
                    ads: DataFrame, grain: str = "month",
                    rate: float = config.AUD_TO_USD) -> DataFrame:
    """Scorecard by ship period (month, quarter or year).

    Sums are rolled up from ship-month aggregates and ratios recomputed from
    the sums: gross, net, COGS, refunds, margin, return rate, orders, AOV,
    unit cost, NPS, repeat rate, contribution margin after ad spend and
    mean make time.
    """
    sl = _costed(shipped_lines(orders, lines, shipments, rate), products)
    sl = sl.join(S.line_returns(returns, rate).select("line_id", "refunds_usd"), "line_id", "left")
    fo = CU.first_orders(orders).select("customer", "first_order_id")
    sl = sl.join(CU.to_orders(orders, fo), "order_id", "left")

    def period(c):
        d = F.to_date(F.concat(c, F.lit("-01")))
        if grain == "quarter":
            return F.date_format(F.date_trunc("quarter", d), "yyyy-MM")
        if grain == "year":
            return F.date_format(d, "yyyy")
        return c

    base = sl.withColumn("period", period(F.col("ship_month")))
    g = base.groupBy("period").agg(
        F.sum("gross_usd").alias("gross_usd"), F.sum("sales_usd").alias("net_usd"),
        F.sum("cogs_usd").alias("cogs_usd"),
        F.coalesce(F.sum("refunds_usd"), F.lit(0.0)).alias("refunds_usd"),
        F.count_distinct("order_id").alias("orders"),
        F.sum("quantity").cast("bigint").alias("units"),
        F.count_distinct("customer").alias("customers"),
        F.count_distinct(F.when(F.col("order_id") != F.col("first_order_id"), F.col("customer")))
        .alias("repeat_customers"),
        F.avg(F.datediff("ship_date", "order_date")).alias("mean_make_days"))
    spend = monthly_ad_spend(ads, rate).withColumn("period", period(F.col("month"))) \
        .groupBy("period").agg(F.sum("spend_usd").alias("spend_usd"))
    nps = CU.nps_scores(CU.scored_responses(surveys, orders).withColumn(
        "period", period(C.year_month("first_order_date"))), "period").select("period", "nps")
    j = g.join(spend, "period", "left").join(nps, "period", "left").fillna(0.0, ["spend_usd"])
    return j.withColumns({
        "margin": C.ratio(F.col("net_usd") - F.col("refunds_usd") - F.col("cogs_usd"),
                          F.col("net_usd") - F.col("refunds_usd")),
        "return_rate": C.ratio("refunds_usd", "gross_usd"),
        "aov": C.ratio("gross_usd", "orders"),
        "unit_cost": C.ratio("cogs_usd", "units"),
        "repeat_rate": C.ratio("repeat_customers", "customers"),
        "contribution_margin": C.ratio(
            F.col("net_usd") - F.col("refunds_usd") - F.col("cogs_usd") - F.col("spend_usd"),
            F.col("net_usd") - F.col("refunds_usd")),
    })


def demand_kpis_monthly_by_cohort(orders: DataFrame, lines: DataFrame, touches: DataFrame,
                                  rate: float = config.AUD_TO_USD) -> DataFrame:
    """Confirmed gross, net, orders and units per order month and purchase-occasion cohort."""
    from tailorbook.operators import marketing as MK

    coh = MK.order_cohorts(orders, touches)
    sl = S.sold_lines(orders, lines, rate=rate).filter("confirmed").join(coh, "order_id", "left") \
        .withColumn("cohort", F.coalesce("cohort", F.lit("Not Assigned")))
    return sl.groupBy("order_month", "cohort").agg(
        F.sum("gross_usd").alias("gross_usd"), F.sum("sales_usd").alias("net_usd"),
        F.count_distinct("order_id").alias("orders"), F.sum("quantity").cast("bigint").alias("units"),
        F.sum(F.when(F.col("customized"), F.col("quantity")).otherwise(0)).cast("bigint")
        .alias("customized_units"))


def order_revenue_recognised(orders: DataFrame, shipments: DataFrame, payments: DataFrame,
                             rate: float = config.AUD_TO_USD) -> DataFrame:
    """Recognised-basis revenue: confirmed orders in USD by last ship date (else completion + 10)."""
    o = S.sold_orders(orders).filter("confirmed")
    p = (payments.filter(F.col("state") == "completed").groupBy("order_id")
         .agg(F.sum("amount").alias("received")))
    j = o.join(S.order_ship_dates(shipments), "order_id", "left").join(p, "order_id", "left")
    j = j.withColumn("recognised", F.coalesce("ship_date", F.date_add(F.to_date("completed_at"), 10)))
    return j.groupBy(C.year_month("recognised").alias("month")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum(C.usd("total", "currency", rate)).alias("revenue_usd"),
        F.coalesce(F.sum(C.usd("received", "currency", rate)), F.lit(0.0)).alias("payments_usd"))


# Label values the board statement shows under another name.
MATRIX_RELABEL = {"Bridal": "Bridesmaid"}


def kpi_matrix(ledger: DataFrame, months: list[str],
               relabel: dict[str, str] | None = None) -> DataFrame:
    """The ledger as a statement: one row per label (a, b, c, d) in statement order,
    one column per listed month ('YYYY-MM', named m<YYYY>_<MM>), empty cells null.

    The months are given, so the pivot needs no pass to find them. Label values
    in ``relabel`` (by default Bridal shown as Bridesmaid) are renamed.
    """
    mapping = MATRIX_RELABEL if relabel is None else relabel
    led = ledger.filter(F.col("month").isin(*months))
    if mapping:
        m = F.create_map(*[F.lit(x) for kv in mapping.items() for x in kv])
        led = led.withColumns({c: F.coalesce(F.try_element_at(m, F.col(c)), F.col(c))
                               for c in ("a", "b", "c", "d")})
    wide = led.groupBy("line", "a", "b", "c", "d").pivot("month", months).agg(F.sum("value"))
    return wide.select("line", "a", "b", "c", "d",
                       *[F.col(f"`{mo}`").alias("m" + mo.replace("-", "_")) for mo in months])


def budget_variance(orders: DataFrame, lines: DataFrame, products: DataFrame, shipments: DataFrame,
                    returns: DataFrame, budgets: DataFrame, year: int = 2018,
                    rate: float = config.AUD_TO_USD) -> DataFrame:
    """Shipped sales against budget and the year before, per month, quarter and year of ``year``.

    Every ratio is recomputed from the period's sums.
    """
    per_order = (
        lines.select("line_id", "order_id", "product_id", "quantity")
        .join(S.line_returns(returns, rate).select("line_id", "refunds_usd"), "line_id", "left")
        .join(products.select("product_id", "unit_cost"), "product_id", "left")
        .groupBy("order_id").agg(
            F.sum("quantity").alias("units"), F.sum("refunds_usd").alias("returns"),
            F.sum(S.manufacturing_cost() + config.PACKAGING_COST + config.PROCESSING_FIXED).alias("made")))
    o = (orders.filter(C.is_purchased()).select("order_id", "currency", "item_total", "total")
         .join(S.order_ship_dates(shipments), "order_id").join(per_order, "order_id"))
    sums = ("gross", "units", "cogs", "returns")
    actual = o.groupBy(C.year_month("ship_date").alias("month")).agg(
        F.sum(C.usd("item_total", "currency", rate)).alias("gross"), F.sum("units").alias("units"),
        F.sum(F.col("made") + config.PROCESSING_RATE * C.usd("total", "currency", rate)).alias("cogs"),
        F.sum("returns").alias("returns"))
    budget = budgets.select("month", F.col("gross_usd").alias("gross"), "units", F.col("cogs_usd").alias("cogs"),
                            F.col("returns_usd").alias("returns"))

    def periods(monthly: DataFrame, of: int, name: str) -> DataFrame:
        number = F.substring("month", 6, 2)
        quarter = F.concat(F.lit("-Q"), F.ceil(number.cast("int") / 3).cast("string"))
        grains = F.array(*[F.struct(F.lit(g).alias("grain"), F.concat(F.lit(str(year)), p).alias("period")) for g, p in (
            ("month", F.concat(F.lit("-"), number)), ("quarter", quarter), ("year", F.lit("")))])
        g = (monthly.filter(F.col("month").startswith(f"{of}-")).withColumn("p", F.explode(grains))
             .groupBy("p.grain", "p.period")
             .agg(*[F.coalesce(F.sum(c).cast("double"), F.lit(0.0)).alias(c) for c in sums]))
        left = F.col("gross") - F.col("returns")
        g = g.withColumns({"asp": C.ratio("gross", "units"), "unit_cogs": C.ratio("cogs", "units"),
                           "return_rate": C.ratio("returns", "gross"), "margin": C.ratio(left - F.col("cogs"), left)})
        return g.unpivot(["grain", "period"], [*sums, "asp", "unit_cogs", "return_rate", "margin"], "metric", name)

    key = ["grain", "period", "metric"]
    j = (periods(actual, year, "actual").join(periods(budget, year, "budget"), key)
         .join(periods(actual, year - 1, "prior"), key, "left"))
    return j.select(*key, "prior", "actual", "budget", C.ratio(F.col("actual") - F.col("prior"), "prior").alias("change"),
                    C.ratio("actual", "budget").alias("budget_share"))
