"""Skew-safe positioning and as-of helpers against plain window functions."""

import datetime as dt
import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from tailorbook.operators import relational as R


def _events(spark):
    rnd = random.Random(3)
    rows = []
    for i in range(3000):
        # One hot key holds about a third of the rows; several rows share a day.
        k = 0 if i % 3 == 0 else rnd.randint(1, 50)
        ts = dt.datetime(2017, 1, 1) + dt.timedelta(hours=rnd.randint(0, 24 * 400))
        v = rnd.randint(0, 9) if rnd.random() < 0.3 else None
        rows.append((k, ts, i, v))
    return spark.createDataFrame(rows, "k long, ts timestamp_ntz, id long, v long")


def test_ordered_positions_equal_row_number_and_lag(spark):
    df = _events(spark)
    got = R.ordered_positions(df, ["k"], ["ts", "id"], carry=["id"], position="pos")
    w = Window.partitionBy("k").orderBy("ts", "id")
    want = df.withColumns({"pos": F.row_number().over(w).cast("int"),
                           "prev_id": F.lag("id").over(w)})
    cols = ["k", "id", "pos", "prev_id"]
    assert got.select(cols).exceptAll(want.select(cols)).count() == 0
    assert want.select(cols).exceptAll(got.select(cols)).count() == 0


def test_running_last_equals_window(spark):
    df = _events(spark)
    got = R.running_last(df, ["k"], ["ts", "id"], "v", "last_v")
    w = Window.partitionBy("k").orderBy("ts", "id").rowsBetween(Window.unboundedPreceding, 0)
    want = df.withColumn("last_v", F.last("v", ignorenulls=True).over(w))
    cols = ["k", "id", "last_v"]
    assert got.count() == df.count()
    assert got.select(cols).exceptAll(want.select(cols)).count() == 0


def _scores(spark):
    rnd = random.Random(5)
    rows = []
    # Keys of 1 to 4 rows (fewer rows than tiles), a key of many ties, and mixed keys.
    for k, n in [(1, 1), (2, 3), (3, 4), (4, 57), (5, 400), (6, 1200)]:
        for i in range(n):
            v = 1 if k == 5 else (0 if rnd.random() < 0.3 else rnd.randint(0, 12))
            rows.append((k, i, v))
    return spark.createDataFrame(rows, "k long, id long, v long")


def test_tile_totals_equal_ntile(spark):
    from tailorbook.operators.merchandising import tile_totals

    df = _scores(spark)
    hist = df.groupBy("k", "v").agg(F.count(F.lit(1)).alias("n"))
    got = tile_totals(hist, ["k"], "v", "n", 5)
    w = Window.partitionBy("k").orderBy(F.desc("v"), F.asc("id"))
    want = (df.withColumn("tile", F.ntile(5).over(w).cast("int")).groupBy("k", "tile")
            .agg(F.count(F.lit(1)).alias("rows"), F.sum("v").cast("bigint").alias("v")))
    cols = ["k", "tile", "rows", "v"]
    assert got.select(cols).exceptAll(want.select(cols)).count() == 0
    assert want.select(cols).exceptAll(got.select(cols)).count() == 0


def test_top_k_with_ties_keeps_the_cut(spark):
    rows = [(i, v) for i, v in enumerate([9, 9, 7, 5, 5, 5, 3, 1, None])]
    df = spark.createDataFrame(rows, "id long, v long")
    got = {(r["id"], r["rank"]) for r in R.top_k_with_ties(df, "v", 4).collect()}
    assert got == {(0, 1), (1, 1), (2, 3), (3, 4), (4, 4), (5, 4)}


def test_top_k_other_folds_the_rest(spark):
    rows = [("a", 5.0), ("b", 5.0), ("c", 4.0), (None, 9.0), ("d", 1.0)]
    df = spark.createDataFrame(rows, "dim string, x double")
    got = {r["dim"]: r["x"] for r in R.top_k_other(df, "dim", "x", 2, "Other").collect()}
    assert got == {None: 9.0, "a": 5.0, "Other": 10.0}


def test_ranks_and_tiles_equal_dense_rank_and_ntile(spark):
    rnd = random.Random(11)
    rows = []
    for k in range(1, 5):
        for i in range(rnd.randint(1, 900)):
            # Ids cross several id buckets; most rows of key 4 tie on one value.
            pid = k * 100000 + i * 37
            v = 1 if (k == 4 and rnd.random() < 0.8) else rnd.randint(0, 15)
            rows.append((k, pid, v))
    df = spark.createDataFrame(rows, "k long, pid long, v long")
    got = R.ranks_and_tiles(df, ["k"], "v", "pid", 10, "rank", "decile")
    w = Window.partitionBy("k").orderBy(F.desc("v"), F.asc("pid"))
    want = df.withColumns({
        "rank": F.dense_rank().over(Window.partitionBy("k").orderBy(F.desc("v"))).cast("int"),
        "decile": F.ntile(10).over(w).cast("int")})
    cols = ["k", "pid", "v", "rank", "decile"]
    assert got.count() == df.count()
    assert got.select(cols).exceptAll(want.select(cols)).count() == 0


def test_histogram_bins_shares_and_running_share(spark):
    df = spark.createDataFrame([(v,) for v in [0, 1, 6, 7, 13, 14, -1, None]], "x int")
    got = {r["bin"]: (r["rows"], r["share"], r["cumulative_share"])
           for r in R.histogram(df, "x", 7).collect()}
    assert got == {-7: (1, 1 / 7, 1 / 7), 0: (3, 3 / 7, 4 / 7), 7: (2, 2 / 7, 6 / 7), 14: (1, 1 / 7, 1.0)}
