"""The running daily totals of the order stream."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql.streaming import StreamingQueryListener

from tailorbook.streaming import feeds

DAY = dt.datetime(2018, 5, 1)


class _Runs(StreamingQueryListener):
    def __init__(self):
        self.ids = []

    def onQueryStarted(self, event):
        self.ids.append(str(event.runId))

    def onQueryProgress(self, event):
        pass

    def onQueryIdle(self, event):
        pass

    def onQueryTerminated(self, event):
        pass


def test_running_totals_are_kept_by_many_tasks_and_replaced_by_day(spark, out_dir):
    # Made-up orders.
    def land(day: int, currency: str | None, mode: str):
        spark.createDataFrame(
            [(DAY + dt.timedelta(day), "complete", currency, Decimal(5), Decimal(6))],
            "completed_at timestamp_ntz, state string, currency string, item_total decimal(18,4), total decimal(18,4)",
        ).coalesce(1).write.mode(mode).parquet(f"{out_dir}/feed")

    runs, tracker = _Runs(), spark.sparkContext.statusTracker()
    spark.streams.addListener(runs)
    try:
        land(0, None, "error")
        feeds.order_stream_daily_revenue(spark, out_dir, out_dir, source=f"{out_dir}/feed")
        stages = [s for j in tracker.getJobIdsForGroup(runs.ids[0]) for s in tracker.getJobInfo(j).stageIds]
        assert max(tracker.getStageInfo(s).numTasks for s in stages) == int(spark.conf.get("spark.sql.shuffle.partitions"))
        land(0, None, "append")
        land(1, "USD", "append")
        got = feeds.order_stream_daily_revenue(spark, out_dir, out_dir, source=f"{out_dir}/feed")
    finally:
        spark.streams.removeListener(runs)
    assert sorted((r.day.day, r.currency, r.orders, int(r.total)) for r in got.collect()) == [(1, None, 2, 12), (2, "USD", 1, 6)]
