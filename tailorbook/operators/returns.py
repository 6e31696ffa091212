"""Returns and refund reconciliation against the payment processors' feeds."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tailorbook import config
from tailorbook.functions import columns as C
from tailorbook.operators import customers as CU
from tailorbook.operators import finance as FI
from tailorbook.operators import relational as R
from tailorbook.operators import sales as S

PREFIX_LEN = 24


def monthly_return_rates(orders: DataFrame, lines: DataFrame, shipments: DataFrame,
                         returns: DataFrame, as_of: dt.date = config.DEFAULT_AS_OF,
                         recent_days: int = 90, rate: float = config.AUD_TO_USD) -> DataFrame:
    """Per ship month: shipped, requested and refunded line values, their rates over gross, and
    an estimate for months still settling."""
    sl = FI.shipped_lines(orders, lines, shipments, rate).join(
        S.line_returns(returns, rate).select("line_id", "requested", "refunds_usd"), "line_id", "left")
    req = F.coalesce("requested", F.lit(False))
    recent = F.col("ship_date") >= F.lit(as_of - dt.timedelta(days=recent_days))
    estimate = F.coalesce(F.col("refunds_usd"), F.when(req & recent, F.lit(
        config.RECENT_REFUND_SHARE) * F.col("value_usd")), F.lit(0.0))
    g = sl.groupBy("ship_month").agg(
        F.sum("value_usd").alias("gross_usd"),
        F.coalesce(F.sum(F.when(req, F.col("value_usd"))), F.lit(0.0)).alias("requested_usd"),
        F.coalesce(F.sum("refunds_usd"), F.lit(0.0)).alias("refunded_usd"),
        F.sum(estimate).alias("estimated_usd"))
    return g.select("ship_month", "gross_usd", "requested_usd", "refunded_usd",
                    C.ratio("requested_usd", "gross_usd").alias("requested_rate"),
                    C.ratio("refunded_usd", "gross_usd").alias("refunded_rate"), "estimated_usd")


def return_rate_by_product(orders: DataFrame, lines: DataFrame, returns: DataFrame,
                           min_lines: int = 20) -> DataFrame:
    """Share of each product's sold lines with a return request, for products with enough
    lines."""
    sl = S.sold_lines(orders, lines).filter("confirmed") \
        .join(CU.requested_lines(returns).withColumn("req", F.lit(1)), "line_id", "left")
    g = sl.groupBy("product_id").agg(F.count(F.lit(1)).alias("lines"),
                                     F.count("req").alias("requested_lines"))
    return g.filter(F.col("lines") >= min_lines).withColumn(
        "rate", C.ratio("requested_lines", "lines"))


def return_reason_mix(lines: DataFrame, returns: DataFrame, keep: int = 9,
                      rate: float = config.AUD_TO_USD) -> DataFrame:
    """Requests per cleaned reason; reasons ranked 10th and below fold into 'Other reasons'."""
    r = (returns.filter(F.col("acceptance_status").isNotNull())
         .select("line_id", S.return_reason(shorten=False).alias("reason")).distinct()
         .join(lines.select("line_id", C.usd("price", "currency", rate).alias("price_usd")),
               "line_id", "left"))
    g = r.groupBy("reason").agg(F.count(F.lit(1)).alias("lines"),
                                F.sum("price_usd").alias("value_usd"))
    g = R.top_k_other(g, "reason", ["lines", "value_usd"], keep, "Other reasons")
    return R.share_of_total(g.withColumn("lines", F.col("lines").cast("bigint")), "lines")


def fit_return_rates(orders: DataFrame, lines: DataFrame, products: DataFrame,
                     returns: DataFrame) -> DataFrame:
    """Per height and product length: units sold, units returned as too long or too short, and
    their shares."""
    fit = returns.groupBy("line_id").agg(
        F.bool_or(F.col("reason_category") == "too_long").alias("too_long"),
        F.bool_or(F.col("reason_category") == "too_short").alias("too_short"))
    sl = (S.sold_lines(orders, lines).filter("confirmed")
          .join(S.product_length_tags(products).select("product_id", "length"), "product_id", "left")
          .join(fit, "line_id", "left")
          .withColumn("height", S.normalize_height()))
    g = sl.groupBy("height", "length").agg(
        F.sum("quantity").cast("bigint").alias("units"),
        F.sum(F.when(F.col("too_long"), F.col("quantity")).otherwise(0)).cast("bigint")
        .alias("too_long_units"),
        F.sum(F.when(F.col("too_short"), F.col("quantity")).otherwise(0)).cast("bigint")
        .alias("too_short_units"))
    return g.withColumns({"too_long_share": C.ratio("too_long_units", "units"),
                          "too_short_share": C.ratio("too_short_units", "units")})


def is_refund_kind(kind: str = "kind"):
    return F.lower(F.col(kind)) == "refund"


def unify_processor_refunds(feed: DataFrame) -> DataFrame:
    """Per refund code across the processor feeds: amounts, latest date, currencies, sources."""
    r = feed.filter(is_refund_kind())
    return r.groupBy("response_code").agg(
        F.sum(F.abs("amount")).cast("decimal(38,4)").alias("total_abs"),
        F.min(F.abs("amount")).cast("decimal(38,4)").alias("min_abs"),
        F.max("event_date").alias("last_date"),
        F.array_join(F.array_sort(F.collect_set(F.upper("currency"))), ",").alias("currencies"),
        F.array_join(F.array_sort(F.collect_set("source")), ",").alias("sources"),
        F.count(F.lit(1)).alias("rows"))


def refund_discrepancies(returns: DataFrame, feed: DataFrame) -> DataFrame:
    """How often the store's recorded refund equals the processor's amount, twice it, or
    neither, to the dollar."""
    store = (returns.filter(F.col("refund_ref").isNotNull())
             .groupBy(F.col("refund_ref").alias("code"))
             .agg(F.sum(F.col("refund_amount").cast("decimal(20,0)") / 100).alias("store")))
    proc = (feed.filter(is_refund_kind()).groupBy(F.col("response_code").alias("code"))
            .agg(F.sum(F.abs("amount")).alias("proc")))
    j = store.join(proc, "code").select(F.bround("store", 0).alias("s"),
                                        F.bround("proc", 0).alias("p"))
    cls = (F.when(F.col("s") == F.col("p"), "equal").when(F.col("s") == 2 * F.col("p"), "double")
           .otherwise("other"))
    g = j.groupBy(cls.alias("class")).agg(F.count(F.lit(1)).alias("pairs"))
    return R.share_of_total(g, "pairs")


def return_timing_deciles(lines: DataFrame, shipments: DataFrame, returns: DataFrame) -> DataFrame:
    """Deciles of days from shipment to refund over refunded lines."""
    r = (returns.filter(F.col("refunded_at").isNotNull() & F.col("refund_amount").isNotNull())
         .join(lines.select("line_id", "order_id"), "line_id")
         .join(S.order_ship_dates(shipments), "order_id")
         .withColumn("days", F.datediff(F.to_date("refunded_at"), "ship_date")))
    probs = [round(0.1 * i, 1) for i in range(1, 11)]
    g = r.agg(F.percentile("days", F.array(*[F.lit(p) for p in probs])).alias("q"))
    return g.select(F.inline(F.arrays_zip(F.array(*[F.lit(p) for p in probs]).alias("p"),
                                          F.col("q").alias("days_at"))))


def duplicate_charges(feed: DataFrame, payments: DataFrame) -> DataFrame:
    """Processor charge codes charged more than once, the amount beyond one charge, and whether
    the store knows the code."""
    c = feed.filter(F.lower("kind") == "charge").withColumn(
        "code_prefix", F.substring("response_code", 1, PREFIX_LEN))
    g = c.groupBy("code_prefix").agg(
        F.count(F.lit(1)).alias("charges"), F.sum("amount").alias("total"),
        F.max("amount").alias("largest")).filter(F.col("charges") > 1)
    known = payments.select(F.substring("response_code", 1, PREFIX_LEN).alias("code_prefix"))
    g = R.mark_join(g, known, ["code_prefix"], "in_store")
    return g.select("code_prefix", "charges", F.col("total").cast("decimal(38,4)").alias("total"),
                    (F.col("total") - F.col("largest")).cast("decimal(38,4)").alias("excess"),
                    "in_store")


def recover_refund_amounts(returns: DataFrame, shipments: DataFrame, lines: DataFrame) -> DataFrame:
    """Dollar amounts written in comments of unrefunded returns, in cents, by ship month."""
    amount = F.regexp_replace(F.regexp_extract("comments", r"\$\s?(\d[\d,]*(?:\.\d+)?)", 1), ",", "")
    r = (returns.filter(F.col("refund_amount").isNull())
         .withColumn("amount", F.nullif(amount, F.lit("")).try_cast("decimal(20,4)"))
         .filter(F.col("amount").isNotNull())
         .join(lines.select("line_id", "order_id"), "line_id", "left")
         .join(S.order_ship_dates(shipments), "order_id", "left"))
    month = F.coalesce(C.year_month("ship_date"), F.lit("unknown"))
    return r.groupBy(month.alias("ship_month")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(F.round(F.col("amount") * 100, 0).cast("bigint")).alias("cents"))


SOURCE_PRIORITY = {"item_return": 1, "card": 2, "wallet": 3}


def payment_reference_index(orders: DataFrame, payments: DataFrame, returns: DataFrame) -> DataFrame:
    """Distinct (code, source, order) references the store holds for processor codes."""
    ret = (returns.filter(F.col("refund_ref").isNotNull())
           .join(orders.select(F.col("number").alias("order_number"), "order_id"), "order_number", "left")
           .select(F.col("refund_ref").alias("code"), F.lit("item_return").alias("source"), "order_id"))
    pay = payments.filter(F.col("response_code").isNotNull()).select(
        F.col("response_code").alias("code"),
        F.when(F.col("source_type") == "card", "card").otherwise("wallet").alias("source"),
        "order_id")
    prio = F.create_map(*[F.lit(x) for kv in SOURCE_PRIORITY.items() for x in kv])
    return ret.unionByName(pay).distinct().withColumn("priority", F.try_element_at(prio, F.col("source")))


def _best_reference(refs: DataFrame, key: str) -> DataFrame:
    """One reference per key, so that refunds meet a single row: by source priority, then smallest order id."""
    return refs.groupBy(key).agg(
        F.min_by(F.struct("order_id", "source"),
                 F.struct("priority", F.coalesce("order_id", F.lit(1 << 62)))).alias("m"))


def reconcile_refunds(feed: DataFrame, orders: DataFrame, payments: DataFrame,
                      returns: DataFrame, shipments: DataFrame,
                      rate: float = config.AUD_TO_USD) -> DataFrame:
    """Match each refund code to a store reference: exactly, else on its first 24 characters."""
    refunds = feed.filter(is_refund_kind()).groupBy("response_code").agg(
        F.sum(F.abs(C.usd_decimal("amount", "currency", rate))).cast("decimal(38,6)").alias("amount_usd"),
        F.max("event_date").alias("refund_date"), F.count(F.lit(1)).alias("rows"))
    refs = payment_reference_index(orders, payments, returns)
    exact = refunds.select("response_code").join(
        _best_reference(refs.withColumnRenamed("code", "response_code"), "response_code"), "response_code")
    left = refunds.select("response_code").join(exact, "response_code", "left_anti")
    by_prefix = refs.withColumn("prefix", F.substring("code", 1, PREFIX_LEN)).drop("code")
    prefix = (left.withColumn("prefix", F.substring("response_code", 1, PREFIX_LEN))
              .join(_best_reference(by_prefix, "prefix"), "prefix").drop("prefix"))
    matched = (exact.withColumn("match_status", F.lit("exact"))
               .unionByName(prefix.withColumn("match_status", F.lit("prefix"))))
    j = (refunds.join(matched, "response_code", "left")
         .select("response_code", "amount_usd", "refund_date", "rows",
                 F.col("m.order_id").alias("order_id"), F.col("m.source").alias("source"),
                 F.coalesce("match_status", F.lit("unmatched")).alias("match_status"))
         .join(S.order_ship_dates(shipments), "order_id", "left"))
    ship = (F.when(F.col("match_status") == "unmatched", F.date_sub("refund_date", 35))
            .otherwise(F.coalesce("ship_date", F.date_sub("refund_date", 45))))
    return j.select("response_code", "amount_usd", "refund_date", "rows", "order_id", "source",
                    "match_status", ship.alias("ship_date"))


def key_coverage(orders: DataFrame, returns: DataFrame) -> DataFrame:
    """Distinct order numbers of returns found in orders, and of orders found in returns."""
    r = returns.select(F.col("order_number").alias("k")).distinct().withColumn("in_r", F.lit(True))
    o = orders.select(F.col("number").alias("k")).distinct().withColumn("in_o", F.lit(True))
    j = r.join(o, "k", "full")
    g = j.agg(F.count_if(F.col("in_r")).alias("r_n"), F.count_if(F.col("in_r") & F.col("in_o")).alias("r_m"),
              F.count_if(F.col("in_o")).alias("o_n"), F.count_if(F.col("in_o") & F.col("in_r")).alias("o_m"))
    return g.select(F.inline(F.array(
        F.struct(F.lit("returns").alias("side"), F.col("r_n").alias("distinct_keys"),
                 F.col("r_m").alias("matched"), (F.col("r_n") - F.col("r_m")).alias("unmatched")),
        F.struct(F.lit("orders").alias("side"), F.col("o_n").alias("distinct_keys"),
                 F.col("o_m").alias("matched"), (F.col("o_n") - F.col("o_m")).alias("unmatched")))))


def return_details(returns: DataFrame, lines: DataFrame, orders: DataFrame,
                   shipments: DataFrame, rate: float = config.AUD_TO_USD) -> DataFrame:
    """Return and exchange requests with reason, amounts, personalization and dates."""
    ln = lines.select("line_id", "order_id", "product_id", "quantity", "size",
                      C.usd("price", "currency", rate).alias("price_usd"),
                      C.has_customization("customization_value_ids").alias("customized"))
    o = orders.select("order_id", "number", "completed_at")
    r = (returns.filter(F.col("acceptance_status").isNotNull())
         .join(ln, "line_id", "left").join(o, "order_id", "left")
         .join(S.order_ship_dates(shipments), "order_id", "left"))
    return r.select(
        "return_id", "line_id", "order_id", "number", "product_id", "size", "customized",
        F.lower(F.trim("requested_action")).alias("requested_action"), "acceptance_status",
        S.return_reason().alias("reason"), "price_usd",
        C.usd(F.col("refund_amount") / 100, "order_paid_currency", rate).alias("refund_usd"),
        F.to_date("completed_at").alias("ordered_on"), F.col("ship_date").alias("shipped_on"),
        F.to_date("requested_at").alias("requested_on"), F.to_date("refunded_at").alias("refunded_on"))


def order_refund_summary(orders: DataFrame, lines: DataFrame, returns: DataFrame,
                         rate: float = config.AUD_TO_USD) -> DataFrame:
    """Per sold order: requested and processed flags, dates, original value and recorded refund.

    Returns are reduced to one row per line before they meet the order's lines,
    so a line with two returns is not counted twice.
    """
    per_line = returns.groupBy("line_id").agg(
        F.bool_or(F.col("acceptance_status").isNotNull()).alias("requested"),
        F.bool_or(F.col("refund_amount").isNotNull()).alias("processed"),
        F.min("requested_at").alias("requested_at"), F.max("refunded_at").alias("refunded_at"),
        F.sum(C.usd(F.col("refund_amount") / 100, "order_paid_currency", rate)).alias("refund_usd"))
    sl = S.sold_lines(orders, lines, rate=rate).join(per_line, "line_id", "left")
    return sl.groupBy("order_id").agg(
        F.coalesce(F.bool_or("requested"), F.lit(False)).alias("requested"),
        F.coalesce(F.bool_or("processed"), F.lit(False)).alias("processed"),
        F.min("requested_at").alias("first_requested_at"), F.max("refunded_at").alias("last_refunded_at"),
        F.sum("value_usd").alias("order_value_usd"),
        F.coalesce(F.sum("refund_usd"), F.lit(0.0)).alias("recorded_refund_usd"))


def reconcile_payments(feed: DataFrame, payments: DataFrame) -> DataFrame:
    """Processor charges against completed store payments on the first 24 characters of the code."""
    ch = (feed.filter(F.lower("kind") == "charge")
          .groupBy(F.substring("response_code", 1, PREFIX_LEN).alias("code_prefix"))
          .agg(F.count(F.lit(1)).alias("charges"), F.sum("amount").alias("charged")))
    st = (payments.filter((F.col("state") == "completed") & F.col("response_code").isNotNull())
          .groupBy(F.substring("response_code", 1, PREFIX_LEN).alias("code_prefix"))
          .agg(F.count(F.lit(1)).alias("payments"), F.sum("amount").alias("paid")))
    j = ch.join(st, "code_prefix", "full")
    status = (F.when(F.col("charges").isNull(), "missing_charge")
              .when(F.col("payments").isNull(), "absent_in_store")
              .when(F.col("charges") > 1, "duplicate_charge").otherwise("matched"))
    return j.select("code_prefix", F.coalesce("charges", F.lit(0)).alias("charges"),
                    F.col("charged").cast("decimal(38,4)").alias("charged"),
                    F.coalesce("payments", F.lit(0)).alias("payments"),
                    F.col("paid").cast("decimal(38,4)").alias("paid"),
                    (F.coalesce("charged", F.lit(0)) - F.coalesce("paid", F.lit(0)))
                    .cast("decimal(38,4)").alias("difference"),
                    status.alias("status"))


def reconciled_returns_monthly(reconciled: DataFrame) -> DataFrame:
    """USD refunds of reconciled refund codes per estimated ship month and match status."""
    return reconciled.groupBy(C.year_month("ship_date").alias("ship_month"), "match_status").agg(
        F.count(F.lit(1)).alias("refunds"),
        F.sum("amount_usd").cast("decimal(38,6)").alias("amount_usd"))


def return_request_rates_yearly(orders: DataFrame, lines: DataFrame, returns: DataFrame,
                                rate: float = config.AUD_TO_USD) -> DataFrame:
    """Per order year over confirmed lines: lines, units and USD value, the parts with a
    return request, and the requested share of each."""
    sl = (S.sold_lines(orders, lines, rate=rate).filter("confirmed")
          .join(CU.requested_lines(returns).withColumn("req", F.lit(True)), "line_id", "left"))
    req = F.coalesce(F.col("req"), F.lit(False))
    g = sl.groupBy(F.year("order_date").alias("year")).agg(
        F.count(F.lit(1)).alias("lines"), F.count_if(req).alias("requested_lines"),
        F.sum("quantity").cast("bigint").alias("units"),
        F.sum(F.when(req, F.col("quantity")).otherwise(0)).cast("bigint").alias("requested_units"),
        F.sum("value_usd").alias("value_usd"),
        F.coalesce(F.sum(F.when(req, F.col("value_usd"))), F.lit(0.0)).alias("requested_usd"))
    return g.withColumns({
        "line_rate": C.ratio("requested_lines", "lines"),
        "unit_rate": C.ratio("requested_units", "units"),
        "value_rate": C.ratio("requested_usd", "value_usd")})
