"""Restartable jobs: refund upsert, hourly refresh and the two streams give the full recompute."""

import os

from pyspark.sql import functions as F

from tailorbook.operators import sales as S
from tailorbook.plans import incremental, refresh
from tailorbook.sources.tables import Store
from tailorbook.streaming import feeds

from helpers import assert_same_rows, rows_of_spark


def _rows(df, cols):
    return [tuple(r[c] for c in cols) for r in df.collect()]


def test_refund_upsert_any_order_repeats_and_restart(spark, data_dir, out_dir):
    cols = ["line_id", "requested", "refunded", "refund_cents", "last_event_at"]
    full = incremental.refund_view(incremental.refund_state(Store(spark, data_dir).returns))
    want = sorted(_rows(full, cols))
    # Stop after two batches, then resume with a reordered list that repeats a batch.
    incremental.line_refund_upsert(spark, data_dir, out_dir, batches=4, order=[2, 0, 1, 3], stop_after=2)
    got = incremental.line_refund_upsert(spark, data_dir, out_dir, batches=4, order=[3, 2, 1, 0, 3])
    assert sorted(_rows(got, cols)) == want
    # Re-running everything changes nothing.
    again = incremental.line_refund_upsert(spark, data_dir, out_dir, batches=4)
    assert sorted(_rows(again, cols)) == want


def test_refund_upsert_merges_rows_that_land_after_a_run(spark, data_dir, out_dir):
    """Half of the returns are held back at first, as if they landed late."""
    returns = Store(spark, data_dir).returns
    folder = f"{out_dir}/in"
    early = F.col("requested_at") < "2018-07-01"
    returns.filter(early).write.parquet(f"{folder}/returns.parquet")
    incremental.line_refund_upsert(spark, folder, f"{out_dir}/out")
    returns.filter(~early).write.mode("append").parquet(f"{folder}/returns.parquet")
    spark.catalog.refreshByPath(f"{folder}/returns.parquet")
    got = incremental.line_refund_upsert(spark, folder, f"{out_dir}/out")
    want = incremental.refund_view(incremental.refund_state(returns))
    assert sorted(map(str, got.collect())) == sorted(map(str, want.collect()))


def test_refund_state_matches_line_returns(spark, data_dir):
    r = Store(spark, data_dir).returns
    a = incremental.refund_view(incremental.refund_state(r)).select("line_id", "refund_cents")
    b = S.line_returns(r).select("line_id", "refund_cents")
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_hourly_refresh_resumes(spark, data_dir, out_dir):
    first = refresh.hourly_kpi_refresh(spark, data_dir, out_dir, run_id="t1", stop_after="kpi_daily")
    assert {r.table for r in first.collect()} == {"sales_fact", "kpi_daily"}
    done = refresh.hourly_kpi_refresh(spark, data_dir, out_dir, run_id="t1")
    got = {r.table: r for r in done.collect()}
    assert set(got) == {"sales_fact", "kpi_daily", "kpi_monthly", "kpi_ledger", "touch_points"}
    assert got["sales_fact"].path == {r.table: r for r in first.collect()}["sales_fact"].path
    s = Store(spark, data_dir)
    assert got["sales_fact"].rows == S.sold_lines(s.orders, s.lines).count()


def test_sales_fact_is_unique_per_line(spark, data_dir, out_dir):
    fact = refresh.sales_fact_refresh(spark, data_dir, out_dir)
    assert fact.count() == fact.select("line_id").distinct().count()
    s = Store(spark, data_dir)
    assert fact.count() == S.sold_lines(s.orders, s.lines).count()


def _split_by_month(spark, data_dir, name, ts_col, folder):
    """Copy a table into one file per month of a timestamp, as a feed would land it."""
    df = spark.read.parquet(os.path.join(data_dir, f"{name}.parquet"))
    df.withColumn("_m", F.date_format(ts_col, "yyyyMM")).repartition(1, "_m") \
        .sortWithinPartitions(ts_col).write.partitionBy("_m").parquet(folder)
    return df


def test_order_stream_equals_batch_after_restart(spark, data_dir, out_dir):
    src = os.path.join(out_dir, "orders_feed")
    batch = _split_by_month(spark, data_dir, "shop_orders", "updated_at", src)
    flat = os.path.join(out_dir, "orders_flat")
    spark.read.parquet(src).drop("_m").write.parquet(flat)
    got = feeds.order_stream_daily_revenue(spark, data_dir, out_dir, source=flat)
    again = feeds.order_stream_daily_revenue(spark, data_dir, out_dir, source=flat)
    want = feeds.daily_revenue_updates(batch)
    cols, g = rows_of_spark(got)
    _, w = rows_of_spark(want.select(*cols))
    assert_same_rows(g, w, 2)
    _, a = rows_of_spark(again.select(*cols))
    assert_same_rows(a, w, 2)


def test_touch_stream_drops_late_and_copies(spark, data_dir, out_dir):
    feed = os.path.join(out_dir, "touch_feed")
    batch = _split_by_month(spark, data_dir, "touches", "received_at", feed)
    src = os.path.join(out_dir, "touch_flat")
    spark.read.parquet(feed).drop("_m").repartition(6).write.parquet(src)
    got = feeds.touch_stream_daily_sources(spark, data_dir, out_dir, source=src)
    want = feeds.daily_source_counts(feeds.accepted_touches(batch))
    cols, g = rows_of_spark(got)
    _, w = rows_of_spark(want.select(*cols))
    assert_same_rows(g, w, 2)
    again = feeds.touch_stream_daily_sources(spark, data_dir, out_dir, source=src)
    _, a = rows_of_spark(again.select(*cols))
    assert_same_rows(a, w, 2)


def test_purge_keeps_every_other_row(spark, data_dir, out_dir):
    s = Store(spark, data_dir)
    kept = refresh.purge_empty_carts(spark, data_dir, out_dir)
    lines = s.lines.select("order_id").distinct()
    empty = s.orders.filter(F.col("completed_at").isNull()).join(lines, "order_id", "left_anti")
    assert kept.count() == s.orders.count() - empty.count()
    assert kept.join(empty, "order_id", "left_semi").count() == 0


def test_tuning_sizes_partitions_and_files(spark, data_dir):
    from tailorbook.sources import tuning

    nbytes = tuning.input_bytes(spark, data_dir)
    assert nbytes > 0
    assert tuning.shuffle_partitions(0, 8) == 16
    assert tuning.shuffle_partitions(100 * 2 ** 40, 8000) == 819_200
    assert tuning.files_per_group(10 * 2 ** 30, 10) == 2
    assert tuning.files_per_group(1, 36) == 1


def test_kpi_matrix_round_trips_to_the_ledger(spark, data_dir):
    from pyspark.sql import functions as F

    from tailorbook.operators import finance as FI
    from tailorbook.plans import reports

    months = [f"2018-{m:02d}" for m in range(1, 13)]
    ledger = reports.kpi_ledger(spark, data_dir).filter(F.col("month").isin(*months))
    wide = FI.kpi_matrix(ledger, months, relabel={})
    back = wide.unpivot(["line", "a", "b", "c", "d"], ["m" + m.replace("-", "_") for m in months],
                        "month", "value").filter(F.col("value").isNotNull()) \
        .withColumn("month", F.regexp_replace(F.substring("month", 2, 7), "_", "-"))
    cols = ["line", "a", "b", "c", "d", "month", "value"]
    assert back.select(cols).exceptAll(ledger.select(cols)).count() == 0
    assert ledger.select(cols).exceptAll(back.select(cols)).count() == 0
    assert wide.count() == ledger.select("line").distinct().count()


def test_kpi_matrix_relabels(spark):
    from tailorbook.operators import finance as FI

    led = spark.createDataFrame([("Cohort", "Units", "Bridal", None, "2018-01", 3.0, 7),
                                 ("Cohort", "Units", "Prom", None, "2018-02", 4.0, 8)],
                                "a string, b string, c string, d string, month string, value double, line int")
    got = {(r["c"], r["m2018_01"], r["m2018_02"]) for r in FI.kpi_matrix(led, ["2018-01", "2018-02"]).collect()}
    assert got == {("Bridesmaid", 3.0, None), ("Prom", None, 4.0)}


def test_published_versions_read_newest(spark, out_dir):
    from tailorbook.sources import publish

    publish.publish_table(spark.range(3), out_dir, "t")
    publish.publish_table(spark.range(5), out_dir, "t")
    assert publish.read_published(spark, out_dir, "t").count() == 5


def test_tuning_configure_sets_adaptive_execution(spark, data_dir):
    from tailorbook.sources import tuning

    key = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
    before = spark.conf.get(key, None)
    applied = tuning.configure(spark, data_dir)
    assert spark.conf.get("spark.sql.adaptive.skewJoin.enabled") == "true"
    assert spark.conf.get("spark.sql.files.maxPartitionBytes") == str(tuning.PARTITION_BYTES)
    if before is None:
        assert int(applied[key]) >= tuning.MIN_PARTITIONS
    else:
        assert key not in applied and spark.conf.get(key) == before


def test_stage_round_trips_exactly_under_the_working_folder(spark):
    from tailorbook.sources import publish

    df = spark.createDataFrame(
        [(1, "a", 1.5), (1, "a", 1.5), (2, None, None), (None, "c", -0.0)],
        "id int, name string, value double")
    staged = publish.stage(df)
    assert staged.schema == df.schema
    assert sorted(map(tuple, staged.collect()), key=str) == sorted(map(tuple, df.collect()), key=str)
    files = staged.inputFiles()
    assert files and all(publish.work_dir(spark) in f for f in files)
