"""Building the line-level sales fact.

Each function reduces one child table to the grain it is joined at (order or
line) before it is joined, so no join can multiply a line. Joins and windows
that share the ``order_id`` key reuse one hash partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tailorbook import config
from tailorbook.functions import columns as C


def sold_orders(orders: DataFrame, zone: str = config.BUSINESS_ZONE) -> DataFrame:
    """Orders that were sold, with their local order date, customer and confirmation flag."""
    return (orders.filter(C.is_sold())
            .withColumns({
                "order_date": C.local_date("completed_at", zone),
                "customer": C.customer_key("email"),
                "confirmed": F.col("state") != F.lit("canceled"),
            }))


def sold_lines(orders: DataFrame, lines: DataFrame, *, rate: float = config.AUD_TO_USD,
               zone: str = config.BUSINESS_ZONE, keep: tuple = ()) -> DataFrame:
    """Lines of sold orders with order attributes and revenue allocated per line.

    With n lines in the order and S the sum of their unit prices:
    gross = price + (item_total - S) / n and sales = price + (total - S) / n,
    in the order currency and in USD; ``adj_pct`` is adjustment_total / item_total
    and ``adjustments_usd`` = gross_usd * adj_pct. ``keep`` names extra columns of
    ``lines`` to carry along.
    """
    o = sold_orders(orders, zone).select(
        "order_id", "number", "state", "payment_state", "shipment_state", "customer",
        "user_id", F.col("currency").alias("order_currency"), "item_total",
        "adjustment_total", "total", "ship_city", "ship_country", "completed_at",
        "order_date", "confirmed")
    ln = lines.select("line_id", "order_id", "product_id", "quantity", "price", "size",
                      "color", "height", "customization_value_ids", "making_option", *keep)
    w = Window.partitionBy("order_id")
    j = ln.join(o, "order_id").withColumns({
        "n_lines": F.count(F.lit(1)).over(w),
        "price_sum": F.sum("price").over(w),
    })
    gross = F.col("price") + (F.col("item_total") - F.col("price_sum")) / F.col("n_lines")
    sales = F.col("price") + (F.col("total") - F.col("price_sum")) / F.col("n_lines")
    j = j.withColumns({
        "gross_local": gross.cast("double"),
        "sales_local": sales.cast("double"),
        "gross_usd": C.usd(gross, "order_currency", rate),
        "sales_usd": C.usd(sales, "order_currency", rate),
        "value_usd": C.usd(F.col("price") * F.col("quantity"), "order_currency", rate),
        "adj_pct": C.ratio("adjustment_total", "item_total"),
        "customized": C.has_customization("customization_value_ids"),
        "order_month": C.year_month("order_date"),
    })
    return j.withColumn("adjustments_usd", F.col("gross_usd") * F.col("adj_pct"))


def line_revenue_allocation(orders: DataFrame, lines: DataFrame,
                            rate: float = config.AUD_TO_USD) -> DataFrame:
    """Each sold line's gross and net USD revenue, order-level extras spread evenly over the
    order's lines, and its adjustments."""
    return sold_lines(orders, lines, rate=rate).select(
        "line_id", "order_id", "order_date", "gross_usd", "sales_usd", "adj_pct",
        "adjustments_usd")


ADJUSTMENT_KINDS = {"tax": "Tax", "shipping": "Shipping", "promotion": "Promotion"}


def _coupon_label():
    return F.regexp_replace(F.replace(F.col("label"), F.lit("Promotion "), F.lit("")), r"[()]", "")


def _is_coupon():
    return ((F.col("originator_type") == "Promotion") & F.col("eligible")
            & F.col("label").isNotNull())


def order_adjustments(adjustments: DataFrame, with_coupons: bool = False) -> DataFrame:
    """Per order, eligible non-zero adjustments summed into tax, shipping, promotion and other.

    A kind with no qualifying row is null; "other" is a manual credit (null originator).
    With ``with_coupons`` the order's coupon text is computed in the same aggregate.
    """
    q = F.col("eligible") & (F.col("amount") != 0)
    aggs = [F.sum(F.when(q & (F.col("originator_type") == v), F.col("amount"))).alias(k)
            for k, v in ADJUSTMENT_KINDS.items()]
    aggs.append(F.sum(F.when(q & F.col("originator_type").isNull(), F.col("amount"))).alias("other"))
    if with_coupons:
        coupons = F.array_join(F.array_sort(F.collect_set(F.when(_is_coupon(), _coupon_label()))), " ")
        aggs.append(F.nullif(coupons, F.lit("")).alias("coupons"))
        a = adjustments.filter(q | _is_coupon())
    else:
        a = adjustments.filter(q)
    return a.groupBy("order_id").agg(*aggs)


def line_adjustment_allocation(orders: DataFrame, lines: DataFrame, adjustments: DataFrame,
                               rate: float = config.AUD_TO_USD) -> DataFrame:
    """Each line's value-weighted share of its order's adjustments, in USD."""
    sl = sold_lines(orders, lines, rate=rate)
    j = sl.join(order_adjustments(adjustments), "order_id", "left")
    share = {f"{k}_usd": C.usd(F.col("gross_local") * F.try_divide(
        F.col(k).cast("double"), F.nullif(F.col("item_total").cast("double"), F.lit(0.0))),
        "order_currency", rate) for k in ("tax", "shipping", "promotion", "other")}
    return j.select("line_id", *[v.alias(k) for k, v in share.items()])


def order_coupons(adjustments: DataFrame) -> DataFrame:
    """An order's eligible promotion codes, cleaned, distinct, sorted and space-joined."""
    return (adjustments.filter(_is_coupon()).groupBy("order_id")
            .agg(F.array_join(F.array_sort(F.collect_set(_coupon_label())), " ").alias("coupons")))


def order_payment_summary(orders: DataFrame, lines: DataFrame, payments: DataFrame) -> DataFrame:
    """Per line of a completed order: its order's completed payments and the line's share of them."""
    p = (payments.filter(F.col("state") == "completed").groupBy("order_id")
         .agg(F.count(F.lit(1)).alias("payments"), F.sum("amount").alias("paid_amount")))
    o = orders.filter(F.col("completed_at").isNotNull()).select("order_id")
    w = Window.partitionBy("order_id")
    j = (lines.select("line_id", "order_id").join(o, "order_id").join(p, "order_id", "left")
         .withColumn("n_lines", F.count(F.lit(1)).over(w)))
    pay = F.coalesce(F.col("payments"), F.lit(0)).cast("bigint")
    return j.select(
        "line_id", "order_id", pay.alias("payments"),
        F.col("paid_amount").cast("decimal(38,4)").alias("paid_amount"),
        (pay / F.col("n_lines")).cast("double").alias("line_payment_share"))


def line_customization_ids(lines: DataFrame) -> DataFrame:
    """One row per (line, customization id) parsed from the YAML id list."""
    return (lines.select("line_id", F.explode(C.customization_ids("customization_value_ids"))
                         .alias("customization_id")))


def line_personalization_flags(lines: DataFrame) -> DataFrame:
    """Per line: whether it is physically customized, its making option and its cleaned colour."""
    return lines.select(
        "line_id",
        C.has_customization("customization_value_ids").alias("customized"),
        "making_option",
        F.lower(F.trim("color")).alias("color_clean"))


def product_length_tags(products: DataFrame, keep: tuple = ()) -> DataFrame:
    """Length tag, Short/Long class and style flags from a product's category tags.

    ``keep`` names further product columns to carry along."""
    tags = F.transform("taxons", lambda t: F.lower(t))
    lengths = F.filter(tags, lambda t: t.isin(*config.LENGTH_TAGS))
    has_short = F.exists(tags, lambda t: t.isin(*config.SHORT_LENGTHS))
    has_long = F.exists(tags, lambda t: t.isin(*config.LONG_LENGTHS))
    cls = (F.when(has_short & ~has_long, "Short").when(has_long & ~has_short, "Long")
           .otherwise("Not Specified"))

    def flag(word):
        return F.coalesce(F.array_contains(tags, word), F.lit(False))

    return products.select(
        "product_id", *keep, F.get(lengths, 0).alias("length"), cls.alias("length_class"),
        flag("bridal").alias("is_bridal"), flag("evening").alias("is_evening"),
        flag("cocktail").alias("is_cocktail"), flag("skirt").alias("is_skirt"),
        flag("jumpsuit").alias("is_jumpsuit"))


def return_reason(reason: str = "reason_category", shorten: bool = True):
    """Readable return reason: placeholders become 'No reason', the rest sentence case; long ones may be shortened."""
    r = F.replace(F.trim(F.col(reason)), F.lit("_"), F.lit(" "))
    placeholder = r.isNull() | (r == "") | F.lower(r).isin(*config.NO_REASON_PLACEHOLDERS)
    label = F.when(placeholder, F.lit("No reason")).otherwise(C.sentence_case(r))
    for long, short in config.REASON_ALIASES.items() if shorten else ():
        label = F.when(label == long, F.lit(short)).otherwise(label)
    return label


def return_reason_labels(returns: DataFrame) -> DataFrame:
    """Each return row's reason cleaned into a readable label, placeholders as 'No reason'."""
    return returns.select("return_id", return_reason().alias("reason"))


def size_labels() -> list[str]:
    return [f"US{n}/AU{n + 4}" for n in config.US_SIZES]


def normalize_size(size: str = "size"):
    s = F.trim(F.col(size))
    label = F.when(s.isin(*size_labels()), s)
    us = F.regexp_extract(label, r"^US(\d+)/", 1).cast("int")
    return label, us


def normalize_height(height: str = "height"):
    h = F.lower(F.trim(F.col(height)))
    return F.when(h.isin(*config.HEIGHTS), h)


def line_size_normalization(lines: DataFrame) -> DataFrame:
    """Each line's allowed size label, its US size number and its allowed height (null outside
    the levels)."""
    label, us = normalize_size()
    return lines.select("line_id", label.alias("size_label"), us.alias("us_size"),
                        normalize_height().alias("height"))


def order_ship_dates(shipments: DataFrame) -> DataFrame:
    """Per order, the UTC date of its latest shipped shipment."""
    return (shipments.filter((F.col("state") == "shipped") & F.col("shipped_at").isNotNull())
            .groupBy("order_id").agg(F.to_date(F.max("shipped_at")).alias("ship_date")))


def line_ship_dates(orders: DataFrame, lines: DataFrame, shipments: DataFrame) -> DataFrame:
    """Each sold line's ship date from its order's shipments, and the estimate falling back to
    the order date plus ten days."""
    o = sold_orders(orders).select("order_id", "order_date")
    j = (lines.select("line_id", "order_id").join(o, "order_id")
         .join(order_ship_dates(shipments), "order_id", "left"))
    return j.select(
        "line_id", "order_id", "ship_date",
        F.coalesce("ship_date", F.date_add("order_date", 10)).alias("estimated_ship_date"),
        F.col("ship_date").isNotNull().alias("is_shipped"))


def line_returns(returns: DataFrame, rate: float = config.AUD_TO_USD) -> DataFrame:
    """Returns reduced to one row per line.

    requested: some row has an acceptance status; refunded: some row has a refund;
    refund_cents / refund_usd: the refund of the latest refunded row (ties: larger
    return_id); refunds_usd: all of the line's refunds summed.
    """
    refunded = F.col("refund_amount").isNotNull()
    latest = F.max_by(F.when(refunded, F.struct("refund_amount", "order_paid_currency")),
                      F.when(refunded, F.struct("refunded_at", "return_id")))
    g = returns.groupBy("line_id").agg(
        F.bool_or(F.col("acceptance_status").isNotNull()).alias("requested"),
        F.bool_or(refunded).alias("refunded"),
        latest.alias("latest_refund"),
        F.sum(C.usd(F.col("refund_amount") / 100, "order_paid_currency", rate)).alias("refunds_usd"),
        F.sum(C.usd_decimal(F.col("refund_amount").cast("decimal(20,0)") / 100,
                            "order_paid_currency", rate)).alias("refunds_usd_dec"),
        F.greatest(F.max("requested_at"), F.max("refunded_at")).alias("last_event_at"))
    return g.select(
        "line_id", "requested", "refunded",
        F.col("latest_refund.refund_amount").alias("refund_cents"),
        C.usd(F.col("latest_refund.refund_amount") / 100,
              F.col("latest_refund.order_paid_currency"), rate).alias("refund_usd"),
        "refunds_usd", "refunds_usd_dec", "last_event_at")


def line_status(orders: DataFrame, lines: DataFrame, returns: DataFrame,
                shipments: DataFrame, rate: float = config.AUD_TO_USD) -> DataFrame:
    """Each sold line's status by precedence Canceled, Returned, Refund Requested, Shipped,
    Paid, with its USD refund."""
    o = sold_orders(orders).select("order_id", "state")
    j = (lines.select("line_id", "order_id").join(o, "order_id")
         .join(order_ship_dates(shipments), "order_id", "left")
         .join(line_returns(returns, rate), "line_id", "left"))
    req = F.coalesce("requested", F.lit(False))
    ret = F.coalesce("refunded", F.lit(False))
    status = (F.when(F.col("state") == "canceled", "Canceled").when(ret, "Returned")
              .when(req, "Refund Requested").when(F.col("ship_date").isNotNull(), "Shipped")
              .otherwise("Paid"))
    return j.select("line_id", status.alias("status"), req.alias("requested"),
                    ret.alias("returned"), "refund_usd")


def manufacturing_cost(unit_cost: str = "unit_cost",
                       default: float = config.DEFAULT_UNIT_COST):
    return F.coalesce(F.col(unit_cost).cast("double"), F.lit(default))


def processing_cost(sales_usd: str = "sales_usd"):
    return F.lit(config.PROCESSING_RATE) * F.col(sales_usd) + F.lit(config.PROCESSING_FIXED)


def line_costs(orders: DataFrame, lines: DataFrame, products: DataFrame,
               rate: float = config.AUD_TO_USD) -> DataFrame:
    """Per sold line: manufacturing (unit cost, else the default), processing, packaging, COGS."""
    sl = sold_lines(orders, lines, rate=rate)
    j = sl.join(products.select("product_id", "unit_cost"), "product_id", "left")
    m, p = manufacturing_cost(), processing_cost()
    return j.select("line_id", m.alias("manufacturing_usd"), p.alias("processing_usd"),
                    F.lit(config.PACKAGING_COST).alias("packaging_usd"),
                    (m + p).alias("cogs_usd"))


def sales_fact(orders: DataFrame, lines: DataFrame, products: DataFrame,
               adjustments: DataFrame, payments: DataFrame, shipments: DataFrame,
               returns: DataFrame, *, rate: float = config.AUD_TO_USD,
               require_payment: bool = False) -> DataFrame:
    """The line-level sales fact: revenue, adjustments, costs, shipment, return and product.

    Children are reduced to order or line grain first; line-keyed joins come
    before order-keyed ones so the order-keyed window and joins share a shuffle.
    """
    # Line-keyed join first; then one shuffle on order_id serves the order join,
    # the allocation window and every order-keyed join that follows.
    returned = lines.join(line_returns(returns, rate), "line_id", "left")
    sl = sold_lines(orders, returned, rate=rate,
                    keep=("requested", "refunded", "refund_usd", "refunds_usd"))
    adj = order_adjustments(adjustments, with_coupons=True)
    pay = (payments.filter(F.col("state") == "completed").groupBy("order_id")
           .agg(F.count(F.lit(1)).alias("payments"), F.sum("amount").alias("paid_amount")))
    prod = product_length_tags(
        products, keep=("style_number", "factory_name", "collection", "unit_cost"))
    label, us = normalize_size()
    j = (sl.join(adj, "order_id", "left").join(pay, "order_id", "left")
         .join(order_ship_dates(shipments), "order_id", "left")
         .join(prod, "product_id", "left"))
    if require_payment:
        j = j.filter(F.col("payments") > 0)

    def share(k):
        return C.usd(F.col("gross_local") * C.ratio(k, "item_total"), "order_currency", rate)

    m, p = manufacturing_cost(), processing_cost()
    req = F.coalesce("requested", F.lit(False))
    ret = F.coalesce("refunded", F.lit(False))
    status = (F.when(F.col("state") == "canceled", "Canceled").when(ret, "Returned")
              .when(req, "Refund Requested").when(F.col("ship_date").isNotNull(), "Shipped")
              .otherwise("Paid"))
    return j.select(
        "line_id", "order_id", "number", "product_id", "style_number", "factory_name",
        "collection", "length", "length_class", "customer", "user_id", "order_currency",
        "state", "confirmed", "completed_at", "order_date", "order_month",
        "ship_city", "ship_country", "quantity", "price", "gross_usd", "sales_usd",
        "value_usd", "adj_pct", "adjustments_usd",
        share("tax").alias("tax_usd"), share("shipping").alias("shipping_usd"),
        share("promotion").alias("promotion_usd"), share("other").alias("other_usd"),
        "coupons",
        F.coalesce("payments", F.lit(0)).alias("payments"),
        label.alias("size_label"), us.alias("us_size"), normalize_height().alias("height"),
        "customized", "making_option",
        "ship_date", F.coalesce("ship_date", F.date_add("order_date", 10))
        .alias("estimated_ship_date"),
        req.alias("requested"), ret.alias("returned"), "refund_usd", "refunds_usd",
        status.alias("status"),
        m.alias("manufacturing_usd"), p.alias("processing_usd"), (m + p).alias("cogs_usd"))
