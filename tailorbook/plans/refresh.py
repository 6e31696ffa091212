"""Jobs that write tables: the sales fact refresh, published KPI tables and the hourly run.

Output goes under ``<root>/<table>/v=<stamp>`` (see :mod:`tailorbook.sources.publish`);
``root`` defaults to ``<spark.checkpoint.dir>/tables``. The hourly run records a
marker per finished step, so a run stopped half way resumes at the first
unfinished step when started again with the same run id.
"""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tailorbook import config
from tailorbook.operators import finance as FI
from tailorbook.operators import marketing as MK
from tailorbook.operators import merchandising as MD
from tailorbook.operators import quality as QA
from tailorbook.operators import returns as RT
from tailorbook.operators import sales as S
from tailorbook.operators import warehouse as WH
from tailorbook.sources import publish, tuning
from tailorbook.sources.tables import Store


def output_root(spark: SparkSession, folder: str, out: str | None = None) -> str:
    """Where a job publishes: the given folder, else a per-input folder in the work dir."""
    if out:
        return out.rstrip("/")
    tag = hashlib.sha1(folder.encode()).hexdigest()[:10]
    return f"{publish.work_dir(spark)}/tables/{tag}"


def build_sales_fact(store: Store) -> DataFrame:
    s = store
    return S.sales_fact(s.orders, s.lines, s.products, s.adjustments, s.payments, s.shipments,
                        s.returns)


# Nominal number of order months, for sizing files per month.
FACT_MONTHS = 36


def sales_fact_refresh(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Rebuild the line-level sales fact and publish it partitioned by order month.

    Rows are shuffled on (order month, a hash bucket of the line id), so a month
    is written by as many tasks as its size needs (one file each, about
    ``tuning.FILE_BYTES``) rather than by one task per month.
    """
    root = output_root(spark, folder, out)
    buckets = tuning.files_per_group(tuning.input_bytes(spark, folder), FACT_MONTHS)
    fact = build_sales_fact(Store(spark, folder))
    fact = fact.repartition("order_month", F.pmod(F.xxhash64("line_id"), F.lit(buckets)))
    path = publish.publish_table(fact, root, "sales_fact", partition_by=["order_month"])
    return spark.read.parquet(path)


def daily_kpis_published(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Compute the wide daily board table and publish it as the new version."""
    s = Store(spark, folder)
    root = output_root(spark, folder, out)
    df = FI.daily_kpis(s.orders, s.lines, s.returns, s.surveys)
    return spark.read.parquet(publish.publish_table(df.repartition(1), root, "daily_kpis"))


CULL_SCHEMA = T.StructType([
    T.StructField("product_id", T.LongType()), T.StructField("style_number", T.StringType()),
    T.StructField("net_units", T.LongType()), T.StructField("sessions", T.LongType()),
    T.StructField("owner", T.StringType())])


def product_cull_export(spark: SparkSession, folder: str, out: str | None = None,
                        as_of: dt.date = dt.date(2019, 1, 1)) -> DataFrame:
    """Delisting candidates, written as a CSV file with a header, and read back typed."""
    s = Store(spark, folder)
    root = output_root(spark, folder, out)
    df = MD.product_cull(s.products, s.orders, s.lines, s.returns, s.touches, as_of)
    path = publish.export_csv(df.repartition(1), root, "product_cull")
    return spark.read.schema(CULL_SCHEMA).option("header", True).csv(path)


def touch_points_published(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    s = Store(spark, folder)
    root = output_root(spark, folder, out)
    df = MK.touch_points(s.orders, s.lines, s.touches)
    return spark.read.parquet(publish.publish_table(df, root, "touch_points"))


def returns_reconciliation(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    s = Store(spark, folder)
    root = output_root(spark, folder, out)
    df = RT.reconcile_refunds(s.refund_feed, s.orders, s.payments, s.returns, s.shipments)
    return spark.read.parquet(publish.publish_table(df, root, "reconciled_refunds"))


def warehouse_returns_reconciliation(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Orders with a parcel but no refund, or the reverse; parcels of no order are set aside in a table."""
    s = Store(spark, folder)
    root = output_root(spark, folder, out)
    publish.publish_table(WH.unmatched_receipts(s.warehouse_receipts, s.orders), root, "unmatched_receipts")
    return WH.reconcile_warehouse_returns(s.warehouse_receipts, s.returns, s.orders)


def accepted_sales_fact(spark: SparkSession, folder: str, out: str | None = None, **rules) -> DataFrame:
    """Publish every sold line once, parted into those that reports may read and those set aside with their reasons.

    One pass writes both: the folders ``review=accepted`` and ``review=set_aside`` of the new version are a table each.
    Returns the accepted lines. ``rules`` are those of ``quality.reviewed_sales_lines``.
    """
    s = Store(spark, folder)
    root = output_root(spark, folder, out)
    lines = QA.reviewed_sales_lines(s.orders, s.lines, s.payments, s.shipments, s.returns, **rules)
    path = publish.publish_table(lines, root, "reviewed_sales_lines", partition_by=["review"])
    written = spark.read.schema(lines.schema).parquet(path)
    return written.filter(F.col("review") == "accepted").drop("reasons", "review")


def ad_spend_traffic(spark: SparkSession, folder: str, out: str | None = None,
                     as_of: dt.date = config.DEFAULT_AS_OF) -> DataFrame:
    """Ads' spend beside the traffic on their products' pages; recent ads that brought none go to a table of their own."""
    s = Store(spark, folder)
    root = output_root(spark, folder, out)
    daily = publish.stage(MK.ad_days(s.ads))
    traffic = publish.stage(MK.ad_page_traffic(s.ads, s.touches))
    publish.publish_table(MK.untracked_ads(daily, traffic, as_of), root, "untracked_ads")
    return MK.ad_spend_traffic(daily, traffic)


def purge_empty_carts(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write the orders table without empty abandoned carts, and a one-row removal report."""
    s = Store(spark, folder)
    root = output_root(spark, folder, out)
    orders = s.orders
    empty = QA.empty_carts(orders, s.lines).select("order_id")
    kept = orders.join(empty, "order_id", "left_anti")
    path = publish.publish_table(kept, root, "shop_orders_purged")
    survivors = spark.read.parquet(path)
    report = (orders.agg(F.count(F.lit(1)).alias("before"))
              .join(survivors.agg(F.count(F.lit(1)).alias("after")), how="inner")
              .select("before", "after", (F.col("before") - F.col("after")).alias("removed")))
    publish.publish_table(report.repartition(1), root, "purge_report")
    return survivors.select("order_id", "number", "state", "completed_at")


def fact_daily(fact: DataFrame) -> DataFrame:
    """Daily demand from the published fact: confirmed gross, net, orders, units, refunds."""
    c = fact.filter("confirmed")
    return c.groupBy("order_date").agg(
        F.sum("gross_usd").alias("gross_usd"), F.sum("sales_usd").alias("net_usd"),
        F.count_distinct("order_id").alias("orders"), F.sum("quantity").cast("bigint").alias("units"),
        F.sum(F.when(F.col("customized"), F.col("quantity")).otherwise(0)).cast("bigint")
        .alias("customized_units"),
        F.sum(F.coalesce("promotion_usd", F.lit(0.0))).alias("discounts_usd"),
        F.sum(F.coalesce("refunds_usd", F.lit(0.0))).alias("refunds_usd"),
        F.sum("cogs_usd").alias("cogs_usd"))


def fact_monthly(fact: DataFrame) -> DataFrame:
    """Monthly board measures by order month and factory, from the published fact."""
    c = fact.filter("confirmed").withColumn("factory", F.coalesce("factory_name", F.lit("Unknown")))
    shipped = F.col("ship_date").isNotNull()
    return c.groupBy("order_month", "factory").agg(
        F.sum("gross_usd").alias("gross_usd"), F.sum("sales_usd").alias("net_usd"),
        F.sum("adjustments_usd").alias("adjustments_usd"),
        F.count_distinct("order_id").alias("orders"), F.sum("quantity").cast("bigint").alias("units"),
        F.sum(F.when(shipped, F.col("quantity")).otherwise(0)).cast("bigint").alias("shipped_units"),
        F.avg(F.when(shipped, F.datediff("ship_date", "order_date"))).alias("mean_days_to_ship"),
        F.sum("cogs_usd").alias("cogs_usd"),
        F.sum(F.coalesce("refunds_usd", F.lit(0.0))).alias("refunds_usd"))


FINISHED = "_finished"


def open_run(spark: SparkSession, root: str, hour: str) -> str:
    """The hour's run that a stop left unfinished, or else a new one, which sees the current input."""
    run, number = hour, 1
    while publish.exists(spark, f"{root}/_runs/{run}/{FINISHED}"):
        number += 1
        run = f"{hour}-{number}"
    return run


def hourly_kpi_refresh(spark: SparkSession, folder: str, out: str | None = None,
                       run_id: str | None = None, stop_after: str | None = None) -> DataFrame:
    """Rebuild the fact, derive and publish daily and monthly KPIs and the touch points.

    Each step writes a marker ``<root>/_runs/<run_id>/<step>`` when its table is
    published. Starting the same run again skips finished steps and reads their
    published tables. Without a ``run_id``, a run stopped within this hour goes on; a
    finished one is followed by a new run. ``stop_after`` ends the run after the named step (used to
    exercise resuming). Returns one row per published table with its path and rows.
    """
    root = output_root(spark, folder, out)
    run_id = run_id or open_run(spark, root, dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H"))
    runs = f"{root}/_runs/{run_id}"
    store = Store(spark, folder)
    tuning.configure(spark, folder)
    buckets = tuning.files_per_group(tuning.input_bytes(spark, folder), FACT_MONTHS)

    def step(name, build, **kw):
        marker = f"{runs}/{name}"
        if publish.exists(spark, marker):
            return publish.latest_version(spark, root, name)
        path = publish.publish_table(build(), root, name, **kw)
        publish.touch(spark, marker)
        return path

    done = {}
    plan = [
        ("sales_fact", lambda: build_sales_fact(store).repartition(
            "order_month", F.pmod(F.xxhash64("line_id"), F.lit(buckets))),
         {"partition_by": ["order_month"]}),
        ("kpi_daily", lambda: fact_daily(spark.read.parquet(done["sales_fact"])), {}),
        ("kpi_monthly", lambda: fact_monthly(spark.read.parquet(done["sales_fact"])), {}),
        ("kpi_ledger", lambda: FI.kpi_ledger(FI.monthly_board_measures(
            store.orders, store.lines, store.products, store.returns, store.shipments,
            store.surveys, store.touches)), {}),
        ("touch_points", lambda: MK.touch_points(store.orders, store.lines, store.touches), {}),
    ]
    for name, build, kw in plan:
        done[name] = step(name, build, **kw)
        if stop_after == name:
            break
    else:
        publish.touch(spark, f"{runs}/{FINISHED}")
    parts = [spark.read.parquet(p).agg(F.count(F.lit(1)).alias("rows"))
             .select(F.lit(n).alias("table"), F.lit(p).alias("path"), "rows")
             for n, p in done.items()]
    out_df = parts[0]
    for p in parts[1:]:
        out_df = out_df.unionByName(p)
    return out_df
