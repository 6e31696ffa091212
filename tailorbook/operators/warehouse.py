"""Parcels that come back to the warehouses, matched to orders by hand-typed numbers."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tailorbook.operators import relational as R
from tailorbook.operators import sales as S


def order_number(reference: str = "reference"):
    """The order number in a typed reference such as 'RA#123', 'rr123' or 'R123/2 items'."""
    number = F.upper(reference)
    for typed, meant in (("RA#", "R"), ("RR", "R"), ("A#", "")):
        number = F.replace(number, F.lit(typed), F.lit(meant))
    return F.trim(F.substring_index(number, "/", 1))


def unmatched_receipts(receipts: DataFrame, orders: DataFrame) -> DataFrame:
    """Receipts whose number is missing or belongs to no order."""
    return receipts.withColumn("order_number", order_number()).join(
        orders.select(F.col("number").alias("order_number")), "order_number", "left_anti")


def return_transit_days(receipts: DataFrame, orders: DataFrame, shipments: DataFrame,
                        policy_days: int = 30, max_days: int = 90) -> DataFrame:
    """Returns by days from shipping to the return label, with their mean days on the way."""
    parcels = (receipts.filter((F.col("created_on") < F.col("arrived_on")) & (F.col("arrived_on") < F.col("added_on")))
               .select(order_number().alias("number"), "created_on", "arrived_on").distinct())
    sent = orders.select("order_id", "number").join(S.order_ship_dates(shipments), "order_id")
    counts = (parcels.join(sent, "number").withColumn("days", F.datediff("created_on", "ship_date"))
              .filter(F.col("days").between(0, max_days)).groupBy("days")
              .agg(F.count(F.lit(1)).alias("returns"),
                   F.avg(F.datediff("arrived_on", "created_on")).alias("mean_transit_days")))
    # One row per day from here on.
    so_far = F.sum("returns").over(Window.orderBy("days")) / F.sum("returns").over(Window.partitionBy())
    return R.share_of_total(counts, "returns").select(
        "days", "returns", "share", so_far.alias("cumulative_share"), "mean_transit_days",
        (F.col("days") <= policy_days).alias("within_policy"))


def reconcile_warehouse_returns(receipts: DataFrame, returns: DataFrame, orders: DataFrame) -> DataFrame:
    """Requested orders whose parcel came back without a refund, or that were refunded without a parcel."""
    numbers = orders.select(F.col("number").alias("order_number"))
    asked = returns.groupBy("order_number").agg(
        F.bool_or(F.col("acceptance_status").isNotNull()).alias("requested"),
        F.bool_or(F.col("refund_amount").isNotNull()).alias("refunded"),
        F.count(F.lit(1)).alias("return_rows"),
        F.coalesce(F.bool_or(F.lower("comments").rlike(r"\$|refund|exchange")), F.lit(False)).alias("has_keywords"))
    came = receipts.groupBy(order_number().alias("order_number")).agg(F.count(F.lit(1)).alias("receipts"))
    j = (asked.filter("requested").join(numbers, "order_number", "left_semi").join(came, "order_number", "left")
         .fillna(0, ["receipts"]))
    received = F.col("receipts") > 0
    return j.filter(received != F.col("refunded")).select(
        "order_number", F.when(received, "missing refund").otherwise("missing receipt").alias("finding"),
        "return_rows", "receipts", "has_keywords")
