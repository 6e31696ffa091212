"""Structured Streaming over the order and touch feeds.

Both jobs run with ``availableNow`` triggers and a checkpoint in the shared
working folder, so a restart continues from the last committed micro-batch.
Sinks are written in ``foreachBatch`` in a way that a replayed batch cannot
double count.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tailorbook.functions import columns as C
from tailorbook.operators import relational as R
from tailorbook.plans.refresh import output_root
from tailorbook.sources import publish
from tailorbook.sources.tables import table_path


# New feed files are taken in batches of this size, so that a backlog of many small files needs few batches.
BATCH_BYTES = 64 << 30


def _stream(spark: SparkSession, path: str) -> DataFrame:
    """A file stream over a table folder, or over one Parquet file inside a folder."""
    schema = spark.read.parquet(path).schema
    r = spark.readStream.schema(schema).option("maxBytesPerTrigger", BATCH_BYTES)
    if path.endswith(".parquet") and publish.is_file(spark, path):
        folder, name = path.rsplit("/", 1)
        return r.option("pathGlobFilter", name).parquet(folder)
    return r.parquet(path)


def _checkpoint(root: str, name: str, source: str) -> str:
    return f"{root}/_streams/{name}-{hashlib.sha1(source.encode()).hexdigest()[:10]}"


def daily_revenue_updates(orders: DataFrame) -> DataFrame:
    """Streaming aggregate of completed, not canceled orders per UTC day and currency."""
    o = orders.filter(F.col("completed_at").isNotNull() & (F.col("state") != "canceled"))
    return o.groupBy(F.to_date("completed_at").alias("day"), "currency").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("item_total").cast("decimal(38,4)").alias("item_total"),
        F.sum("total").cast("decimal(38,4)").alias("total"))


def order_stream_daily_revenue(spark: SparkSession, folder: str, out: str | None = None,
                               source: str | None = None) -> DataFrame:
    """Maintain daily completed revenue per currency from the order stream; return the table.

    The aggregation runs in update mode: each micro-batch carries the new totals
    of the days that changed, which replace those days in a new table version.
    """
    root = output_root(spark, folder, out)
    src = source or table_path(folder, "shop_orders")
    name = "order_daily_revenue-" + hashlib.sha1(src.encode()).hexdigest()[:10]

    def upsert(batch: DataFrame, batch_id: int) -> None:
        table = batch.withColumn("batch", F.lit(1))
        current = publish.latest_version(spark, root, name)
        if current:
            table = table.unionByName(batch.sparkSession.read.parquet(current).withColumn("batch", F.lit(0)))
        table = R.keep_first(table, ["day", "currency"], ["batch"], latest=True)
        # A shuffle into the one file: every part of the running totals is then read and closed by a task of its own.
        publish.publish_table(table.select(batch.columns).repartition(1), root, name)

    q = (daily_revenue_updates(_stream(spark, src)).writeStream.outputMode("update")
         .option("checkpointLocation", _checkpoint(root, "orders", src))
         .foreachBatch(upsert).trigger(availableNow=True).start())
    q.awaitTermination()
    current = publish.latest_version(spark, root, name)
    if current is None:
        return daily_revenue_updates(spark.read.parquet(src).limit(0))
    return spark.read.parquet(current)


def accepted_touches(touches: DataFrame, max_late_days: int = 30) -> DataFrame:
    """Touch rows that landed within the lateness bound, with their day and source."""
    late = C.days_between("received_at", "created_at") > F.lit(float(max_late_days))
    return touches.filter(~late).select(
        "touch_id", "touch_type", "user_id", "received_at",
        F.to_date("created_at").alias("day"), C.source_label("utm_source").alias("source"))


def daily_source_counts(rows: DataFrame) -> DataFrame:
    u = rows.dropDuplicates(["touch_id"])
    return u.groupBy("day", "source").agg(
        F.count(F.lit(1)).alias("touches"),
        F.count_if(F.col("touch_type") == "visit").alias("visits"),
        F.count_if(F.col("touch_type") == "order").alias("order_touches"),
        F.count_distinct("user_id").alias("users"))


def touch_stream_daily_sources(spark: SparkSession, folder: str, out: str | None = None,
                               source: str | None = None, max_late_days: int = 30) -> DataFrame:
    """Daily touch counts by source from the touch stream, late rows dropped, copies once.

    Each micro-batch drops its own repeated deliveries and lands the accepted
    rows in a ledger tagged with the batch id; the daily counts are taken over
    the ledger with one row per touch_id, so copies that arrive in different
    batches, and batches replayed after a restart, add nothing. The stream keeps
    no per-key state, so nothing is lost if feed files arrive out of order.
    """
    root = output_root(spark, folder, out)
    src = source or table_path(folder, "touches")
    ledger = f"{root}/touch_ledger-{hashlib.sha1(src.encode()).hexdigest()[:10]}"

    def land(batch: DataFrame, batch_id: int) -> None:
        batch.dropDuplicates(["touch_id"]).withColumn("batch_id", F.lit(batch_id)) \
            .write.mode("append").parquet(ledger)

    rows = accepted_touches(_stream(spark, src), max_late_days)
    q = (rows.writeStream.option("checkpointLocation", _checkpoint(root, "touches", src))
         .foreachBatch(land).trigger(availableNow=True).start())
    q.awaitTermination()
    if not publish.exists(spark, ledger):
        return daily_source_counts(accepted_touches(spark.read.parquet(src).limit(0)))
    return daily_source_counts(spark.read.parquet(ledger))
