"""Incremental per-line refund table, merged batch by batch.

The merge is associative, commutative and idempotent (flags are OR-ed, the
latest refund is a maximum, the last event a greatest), so batches may arrive
in any order and a batch applied twice changes nothing. Each applied batch is
committed with a marker after its state version is published. The marker names
the batch's contents, so a restarted job skips what it has merged, while a batch
that new or changed rows have reached since is merged again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tailorbook.plans.refresh import output_root
from tailorbook.sources import publish
from tailorbook.sources.tables import Store

STATE = "line_refunds"


def refund_state(returns: DataFrame) -> DataFrame:
    """Per line state of a batch of returns rows."""
    refunded = F.col("refund_amount").isNotNull()
    return returns.groupBy("line_id").agg(
        F.bool_or(F.col("acceptance_status").isNotNull()).alias("requested"),
        F.bool_or(refunded).alias("refunded"),
        F.max(F.when(refunded, F.struct(F.col("refunded_at").alias("at"),
                                        F.col("return_id").alias("return_id"),
                                        F.col("refund_amount").alias("cents")))).alias("latest"),
        F.greatest(F.max("requested_at"), F.max("refunded_at")).alias("last_event_at"))


def merge_refund_state(state: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Merge a batch's per-line state into the stored state, keyed by line_id."""
    rows = batch if state is None else state.unionByName(batch)
    return rows.groupBy("line_id").agg(
        F.bool_or("requested").alias("requested"), F.bool_or("refunded").alias("refunded"),
        F.max("latest").alias("latest"), F.max("last_event_at").alias("last_event_at"))


def refund_view(state: DataFrame) -> DataFrame:
    return state.select("line_id", "requested", "refunded",
                        F.col("latest.cents").alias("refund_cents"), "last_event_at")


def line_refund_upsert(spark: SparkSession, folder: str, out: str | None = None,
                       batches: int = 4, order: list[int] | None = None,
                       stop_after: int | None = None) -> DataFrame:
    """Apply the returns table as ``batches`` hash batches of return_id, then return the state.

    ``order`` fixes the order in which batches are applied (repeats allowed);
    ``stop_after`` stops after that many applied batches, as a stopped job would.
    """
    root = output_root(spark, folder, out)
    commits = f"{root}/{STATE}/_commits"
    returns = Store(spark, folder).returns
    number = F.pmod(F.xxhash64("return_id"), F.lit(batches))
    contents = {r.batch: f"{r.rows}-{r.sum & (2 ** 64 - 1):016x}" for r in returns.groupBy(number.alias("batch")).agg(
        F.count(F.lit(1)).alias("rows"), F.bit_xor(F.xxhash64(*returns.columns)).alias("sum")).collect()}
    applied = 0
    for b in (order if order is not None else range(batches)):
        if stop_after is not None and applied >= stop_after:
            break
        marker = f"{commits}/batch-{b}-of-{batches}-{contents.get(b, 'empty')}"
        if publish.exists(spark, marker):
            continue
        part = returns.filter(number == b)
        current = publish.latest_version(spark, root, STATE)
        state = spark.read.parquet(current) if current else None
        merged = merge_refund_state(state, refund_state(part))
        publish.publish_table(merged, root, STATE)
        publish.touch(spark, marker)
        applied += 1
    current = publish.latest_version(spark, root, STATE)
    if current is None:
        return refund_view(refund_state(returns.limit(0)))
    return refund_view(spark.read.parquet(current))
