"""Readers, date parsing, label ladders, pattern joins, drill-down and sampling."""

import datetime as dt
import json
import os
import tempfile

from pyspark.sql import functions as F
from pyspark.sql import types as T

from tailorbook.functions import columns as C
from tailorbook.operators import relational as R
from tailorbook.sources import files


def test_read_export_folder_skips_preamble_and_tags_files(spark):
    folder = tempfile.mkdtemp(prefix="tailorbook-exports-")
    # Made-up export files: six preamble lines, a header, data rows and a blank line.
    pre = "".join(f"# preamble {i}\n" for i in range(6))
    with open(os.path.join(folder, "a.csv"), "w") as f:
        f.write(pre + "Source,Sessions\ngoogle,12\nfacebook,3\n\n")
    with open(os.path.join(folder, "b.csv"), "w") as f:
        f.write(pre + "Source,Sessions\r\n\"news, weekly\",7\r\n")
    schema = T.StructType([T.StructField("Source", T.StringType()),
                           T.StructField("Sessions", T.LongType())])
    got = sorted(tuple(r) for r in files.read_export_folder(spark, folder, schema, 6).collect())
    assert got == [("facebook", 3, "a.csv"), ("google", 12, "a.csv"), ("news, weekly", 7, "b.csv")]


def test_flatten_report_pages_by_header_name(spark):
    # A made-up report page: headers carry a prefix, metrics arrive as text.
    page = {"columnHeader": {"dimensions": ["ga:yearMonth", "ga:country"],
                             "metricHeader": {"metricHeaderEntries": [
                                 {"name": "ga:transactions", "type": "INTEGER"},
                                 {"name": "ga:sessions", "type": "INTEGER"}]}},
            "data": {"rows": [{"dimensions": ["201701", "Australia"], "metrics": [{"values": ["4", "120"]}]},
                              {"dimensions": ["201702", "Chile"], "metrics": [{"values": ["0", "9"]}]}]}}
    df = spark.createDataFrame([(json.dumps(page),)], "body string")
    got = [tuple(r) for r in files.flatten_report_pages(
        df, "body", ["country", "yearMonth"], ["sessions", "transactions"]).orderBy("yearMonth").collect()]
    assert got == [("Australia", "201701", 120, 4), ("Chile", "201702", 9, 0)]


def test_parse_dates_tries_each_layout(spark):
    rows = [("2017-03-04",), ("3/4/2017",), ("1/2/17",), ("4.3.2017",), ("20170304",), ("junk",), (None,)]
    df = spark.createDataFrame(rows, "t string")
    got = [r[0] for r in df.select(C.parse_dates("t")).collect()]
    assert got == [dt.date(2017, 3, 4), dt.date(2017, 3, 4), dt.date(2017, 1, 2), dt.date(2017, 3, 4),
                   dt.date(2017, 3, 4), None, None]


def test_classify_first_rule_wins(spark):
    df = spark.createDataFrame([(5,), (50,), (500,), (None,)], "x int")
    label = C.classify([(F.col("x") < 10, "small"), (F.col("x") < 100, "medium")], "large")
    assert [r[0] for r in df.select(label).collect()] == ["small", "medium", "large", "large"]


def test_regex_join_null_pattern_matches_anything(spark):
    left = spark.createDataFrame([(1, "DS123-red"), (1, "DS999-blue"), (2, "DS5")], "k int, sku string")
    right = spark.createDataFrame([(1, "red$", "R"), (2, None, "ANY"), (3, ".*", "NONE")],
                                  "k int, pat string, tag string")
    got = sorted((r["sku"], r["tag"]) for r in R.regex_join(left, right, ["k"], "sku", "pat").collect())
    assert got == [("DS123-red", "R"), ("DS5", "ANY")]


def test_top_k_drilldown_splits_leaders(spark):
    rows = [("a", "x", 5.0), ("a", "y", 5.0), ("b", "x", 7.0), ("c", "x", 1.0), ("c", "y", 1.0)]
    df = spark.createDataFrame(rows, "dim string, by string, v double")
    got = sorted(tuple(r) for r in R.top_k_drilldown(df, "dim", "v", 2, ["by"]).collect())
    assert got == [("a", "x", 5.0), ("a", "y", 5.0), ("b", "x", 7.0)]


def test_sample_n_is_exact_and_repeatable(spark):
    df = spark.range(0, 5000).withColumnRenamed("id", "k").repartition(7)
    a = sorted(r["k"] for r in R.sample_n(df, 100, 42, "k").collect())
    b = sorted(r["k"] for r in R.sample_n(df.repartition(3), 100, 42, "k").collect())
    c = sorted(r["k"] for r in R.sample_n(df, 100, 7, "k").collect())
    assert len(a) == 100 and len(set(a)) == 100 and a == b and a != c
    assert R.sample_n(df.limit(10), 100, 42, "k").count() == 10


def test_keep_first_and_latest(spark):
    rows = [(1, 3, "c"), (1, 1, "a"), (1, 2, "b"), (2, 5, None), (2, 4, "x")]
    df = spark.createDataFrame(rows, "k int, t int, v string")
    first = {r["k"]: (r["t"], r["v"]) for r in R.keep_first(df, ["k"], ["t"]).collect()}
    last = {r["k"]: (r["t"], r["v"]) for r in R.keep_first(df, ["k"], ["t"], latest=True).collect()}
    assert first == {1: (1, "a"), 2: (4, "x")} and last == {1: (3, "c"), 2: (5, None)}


def test_average_rank_splits_ties(spark):
    df = spark.createDataFrame([("g", v) for v in [10, 20, 20, 30, 30, 30]], "g string, v int")
    got = sorted((r["v"], r["rank"]) for r in R.average_rank(df, ["g"], "v").collect())
    assert got == [(10, 1.0), (20, 2.5), (20, 2.5), (30, 5.0), (30, 5.0), (30, 5.0)]


def test_date_spine_is_inclusive(spark):
    got = [r["day"] for r in R.date_spine(spark, dt.date(2018, 2, 27), dt.date(2018, 3, 2)).collect()]
    assert got == [dt.date(2018, 2, 27), dt.date(2018, 2, 28), dt.date(2018, 3, 1), dt.date(2018, 3, 2)]


def test_flatten_json_records_picks_nested_fields(spark):
    # Made-up landed survey records.
    docs = [(json.dumps({"answer": {"email": "A@x.test", "score": 9}, "id": 1}),), (None,)]
    schema = T.StructType([T.StructField("id", T.LongType()), T.StructField("answer", T.StructType([
        T.StructField("email", T.StringType()), T.StructField("score", T.IntegerType())]))])
    df = spark.createDataFrame(docs, "body string")
    got = [tuple(r) for r in files.flatten_json_records(
        df, "body", schema, {"email": "answer.email", "score": "answer.score"}).collect()]
    assert got == [("A@x.test", 9), (None, None)]
