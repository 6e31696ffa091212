"""Data-quality audits of the store tables."""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tailorbook import config
from tailorbook.functions import columns as C
from tailorbook.operators import sales as S


def payment_state_audit(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Orders whose payment state disagrees with their completed payments."""
    p = payments.groupBy("order_id").agg(
        F.sum(F.when(F.col("state") == "completed", F.col("amount"))).alias("completed_sum"),
        F.count_if(F.col("state") == "completed").alias("n_completed"),
        F.array_join(F.array_sort(F.collect_set("state")), ",").alias("states"))
    o = orders.filter(F.col("completed_at").isNotNull()).join(p, "order_id", "left")
    paid = F.coalesce(F.col("payment_state") == "paid", F.lit(False))
    issue = (F.when(paid & (F.coalesce("n_completed", F.lit(0)) == 0), "paid_without_payment")
             .when(~paid & (F.col("completed_sum") >= F.col("total")), "unpaid_with_payment"))
    return (o.withColumn("issue", issue).filter(F.col("issue").isNotNull())
            .select("order_id", "payment_state", "states",
                    F.col("completed_sum").cast("decimal(38,4)").alias("completed_sum"), "issue"))


# Tracking codes of the known carriers: '1Z' then letters and digits, 'TRK' then digits.
CARRIER_PATTERNS = (r"^1Z[0-9A-Za-z]+$", r"^TRK[0-9]+$")


def shipment_audit(shipments: DataFrame, patterns=CARRIER_PATTERNS) -> DataFrame:
    """Shipped orders whose ship date is missing or whose tracking code is empty or fits no
    carrier pattern."""
    s = shipments.filter(F.col("state") == "shipped")
    t = F.col("tracking")
    fits = None
    for p in patterns:
        c = t.rlike(p)
        fits = c if fits is None else fits | c
    issue = (F.when(F.col("shipped_at").isNull(), "no_ship_date")
             .when(t.isNull() | (t == ""), "no_tracking")
             .when(t.rlike("[A-Za-z]") & ~fits, "bad_tracking"))
    return s.withColumn("issue", issue).filter(F.col("issue").isNotNull()) \
        .select("shipment_id", "order_id", "issue")


def order_total_audit(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Completed orders whose item total differs from the sum of price times quantity."""
    ls = lines.groupBy("order_id").agg(
        F.sum(F.col("price") * F.col("quantity")).cast("decimal(38,4)").alias("line_sum"),
        F.bool_or(C.has_customization("customization_value_ids")).alias("customized"))
    o = orders.filter(F.col("completed_at").isNotNull()).join(ls, "order_id")
    d = (F.col("item_total") - F.col("line_sum")).cast("decimal(38,4)")
    return o.withColumn("diff", d).filter(F.col("diff") != 0).select(
        "order_id", "item_total", "line_sum", "diff", "customized")


def empty_carts(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Orders never completed that have no lines."""
    return (orders.filter(F.col("completed_at").isNull())
            .join(lines.select("order_id"), "order_id", "left_anti"))


def purge_empty_carts(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """The orders table without never-completed orders that have no lines, rows unchanged."""
    keep = (F.col("completed_at").isNotNull())
    with_lines = orders.join(lines.select("order_id"), "order_id", "left_semi")
    return orders.filter(keep).unionByName(with_lines.filter(~keep))


def order_status_counts(orders: DataFrame, returns: DataFrame) -> DataFrame:
    """Paid orders per derived status: the shipment state unless canceled; canceled orders as
    Returned or Canceled."""
    paid = orders.filter(F.col("payment_state") == "paid")
    has_ret = returns.select(F.col("order_number").alias("number")).distinct() \
        .withColumn("has_return", F.lit(True))
    o = paid.join(has_ret, "number", "left")
    status = (F.when(F.col("state") != "canceled",
                     F.when(F.col("shipment_state").isNull() | (F.col("shipment_state") == "partial"),
                            "Paid").otherwise(F.col("shipment_state")))
              .when(F.col("has_return"), "Returned").otherwise("Canceled"))
    return o.groupBy(status.alias("status")).agg(F.count(F.lit(1)).alias("orders"))


def completeness(df: DataFrame, keys, checks: dict) -> DataFrame:
    """Rows against populated rows per key, for each named check expression."""
    aggs = [F.count(F.lit(1)).alias("rows")]
    aggs += [F.count_if(c).alias(n) for n, c in checks.items()]
    return df.groupBy(*keys).agg(*aggs)


def order_completeness(orders: DataFrame) -> DataFrame:
    """Per completion month: completed orders against those with an e-mail, city and country."""
    o = orders.filter(F.col("completed_at").isNotNull())
    return completeness(o.withColumn("month", C.year_month("completed_at")), ["month"], {
        "with_email": C.customer_key("email").isNotNull(),
        "with_city": F.nullif(F.trim("ship_city"), F.lit("")).isNotNull(),
        "with_country": F.col("ship_country").isNotNull()})


def exclusion_reasons(excluded_emails: Sequence[str] = (), excluded_orders: Sequence[int] = ()) -> dict[str, Column]:
    """Why a sold order stays out of the sales reports, as conditions on its columns, ``customer`` and ``paid``.

    ``listed``: named by a parameter; ``no_email``; ``odd_adjustment``: adjustments below -90 % or above 100 % of
    the items, or no item total; ``unpaid``: completed payments (``paid``) add up to nothing.
    """
    share = F.try_divide("adjustment_total", "item_total")
    known = lambda condition: F.coalesce(condition, F.lit(False))
    emails = [e.strip().lower() for e in excluded_emails]
    return {
        "listed": F.col("order_id").isin(*excluded_orders) | known(F.col("customer").isin(*emails)),
        "no_email": F.col("customer").isNull(),
        "odd_adjustment": known((share < Decimal("-0.9")) | (share > 1) | (F.col("item_total") == 0)),
        "unpaid": F.coalesce("paid", F.lit(0)) == 0}


def completed_payments(payments: DataFrame) -> DataFrame:
    """(order_id, paid): the sum of each order's completed payments."""
    return payments.filter(F.col("state") == "completed").groupBy("order_id").agg(F.sum("amount").alias("paid"))


def sales_exclusions(orders: DataFrame, lines: DataFrame, payments: DataFrame,
                     excluded_emails: Sequence[str] = (), excluded_orders: Sequence[int] = (),
                     rate: float = config.AUD_TO_USD) -> DataFrame:
    """Sold orders that must stay out of the sales reports, with a flag for each of ``exclusion_reasons``."""
    o = (S.sold_orders(orders).join(lines.select("order_id"), "order_id", "left_semi")
         .join(completed_payments(payments), "order_id", "left"))
    reasons = exclusion_reasons(excluded_emails, excluded_orders)
    flagged = o.select("order_id", *[c.alias(name) for name, c in reasons.items()],
                       C.usd("total", "currency", rate).alias("total_usd"))
    return flagged.filter(" or ".join(reasons))


def reviewed_sales_lines(orders: DataFrame, lines: DataFrame, payments: DataFrame, shipments: DataFrame, returns: DataFrame,
                         excluded_emails: Sequence[str] = (), excluded_orders: Sequence[int] = (),
                         order_cost_usd: float = 20.0, return_cost_usd: float = 5.0,
                         rate: float = config.AUD_TO_USD) -> DataFrame:
    """Every sold line once, with its revenue, ship date and shipping cost, and whether reports may use it.

    ``review`` is ``accepted`` or ``set_aside``; ``reasons`` names each of ``exclusion_reasons`` that holds for the
    line's order. An order's lines share the mean cost of shipping an order; a requested return costs extra.
    """
    asked = returns.filter(F.col("acceptance_status").isNotNull()).groupBy("line_id").agg(F.lit(True).alias("asked"))
    sold = (S.sold_lines(orders, lines.join(asked, "line_id", "left"), rate=rate, keep=("asked",))
            .join(completed_payments(payments), "order_id", "left").join(S.order_ship_dates(shipments), "order_id", "left"))
    reasons = F.array_compact(F.array(*[
        F.when(holds, F.lit(name)) for name, holds in exclusion_reasons(excluded_emails, excluded_orders).items()]))
    shipping = F.lit(order_cost_usd) / F.col("n_lines") + F.when(F.col("asked"), F.lit(return_cost_usd)).otherwise(0.0)
    return sold.select(
        "line_id", "order_id", "product_id", "order_date", "ship_date", "gross_usd", "sales_usd",
        shipping.alias("shipping_usd"), reasons.alias("reasons"),
        F.when(F.size(reasons) == 0, "accepted").otherwise("set_aside").alias("review"))
