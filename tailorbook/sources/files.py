"""Typed CSV exports and landed JSON records."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def read_typed_csv(spark: SparkSession, path: str, schema: T.StructType,
                   date_formats: Mapping[str, list[str]] | None = None) -> DataFrame:
    """CSV read as text, then typed per column: '$', '%' and thousands commas are
    stripped from numbers, empty and 'NA' become null, dates try each format in turn."""
    raw = spark.read.option("header", True).csv(path)
    out = []
    for f in schema.fields:
        c = F.nullif(F.nullif(F.trim(F.col(f.name)), F.lit("")), F.lit("NA"))
        if isinstance(f.dataType, (T.NumericType,)):
            c = F.regexp_replace(c, r"[$%,]", "").try_cast(f.dataType.simpleString())
        elif isinstance(f.dataType, T.DateType):
            fmts = (date_formats or {}).get(f.name, ["yyyy-MM-dd"])
            c = F.coalesce(*[F.try_to_timestamp(c, F.lit(x)) for x in fmts]).cast("date")
        elif isinstance(f.dataType, (T.TimestampType, T.TimestampNTZType)):
            fmts = (date_formats or {}).get(f.name, ["yyyy-MM-dd HH:mm:ss"])
            c = F.coalesce(*[F.try_to_timestamp(c, F.lit(x)) for x in fmts]).cast(f.dataType)
        elif not isinstance(f.dataType, T.StringType):
            c = c.try_cast(f.dataType.simpleString())
        out.append(c.alias(f.name))
    return raw.select(*out)


def flatten_json_records(df: DataFrame, column: str, schema: T.DataType,
                         fields: Mapping[str, str]) -> DataFrame:
    """Parse a JSON text column and pick nested fields by dotted path."""
    parsed = df.withColumn("_j", F.from_json(F.col(column), schema))
    return parsed.select(*[F.col(f"_j.{p}").alias(n) for n, p in fields.items()])


def read_export_folder(spark: SparkSession, path: str, schema: T.StructType,
                       skip_lines: int = 0, file_col: str = "file") -> DataFrame:
    """Stack every CSV file under a folder, each with ``skip_lines`` lines of
    preamble before its header, and tag each row with its file name.

    Each file is read whole (exports are bounded pages), split into lines, and
    the lines after the preamble and header are parsed against ``schema`` by
    position; blank lines are dropped. Values are typed by the schema, so a
    caller that needs lenient number or date parsing reads strings and types
    them with :func:`read_typed_csv`-style rules.
    """
    raw = (spark.read.text(path, wholetext=True)
           .select(F.col("_metadata.file_name").alias(file_col), "value"))
    lines = raw.select(file_col, F.posexplode(F.split("value", r"\r?\n")).alias("n", "line"))
    body = lines.filter((F.col("n") > skip_lines) & (F.trim("line") != ""))
    ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    parsed = body.select(file_col, F.from_csv("line", F.lit(ddl)).alias("r"))
    return parsed.select(*[F.col(f"r.{f.name}").alias(f.name) for f in schema.fields], file_col)


# Layout of one landed web-analytics report page (JSON).
REPORT_PAGE_SCHEMA = T.StructType([
    T.StructField("columnHeader", T.StructType([
        T.StructField("dimensions", T.ArrayType(T.StringType())),
        T.StructField("metricHeader", T.StructType([
            T.StructField("metricHeaderEntries", T.ArrayType(T.StructType([
                T.StructField("name", T.StringType()), T.StructField("type", T.StringType())])))]))])),
    T.StructField("data", T.StructType([
        T.StructField("rows", T.ArrayType(T.StructType([
            T.StructField("dimensions", T.ArrayType(T.StringType())),
            T.StructField("metrics", T.ArrayType(T.StructType([
                T.StructField("values", T.ArrayType(T.StringType()))])))])))]))])


def flatten_report_pages(pages: DataFrame, column: str, dimensions: list[str],
                         metrics: list[str]) -> DataFrame:
    """Landed report pages (one JSON document per row) to one row per report
    row: the named dimensions as text and the named metrics as integers.

    Names are matched against the page's headers without their ``prefix:``
    part, so columns are found by name whatever order the page lists them in.
    """
    p = pages.select(F.from_json(F.col(column), REPORT_PAGE_SCHEMA).alias("p"))
    dim_names = F.transform("p.columnHeader.dimensions", lambda d: F.element_at(F.split(d, ":"), -1))
    met_names = F.transform("p.columnHeader.metricHeader.metricHeaderEntries",
                            lambda m: F.element_at(F.split(m["name"], ":"), -1))
    rows = p.select(dim_names.alias("dn"), met_names.alias("mn"),
                    F.explode("p.data.rows").alias("r"))
    dims = [F.get(F.col("r.dimensions"), F.array_position("dn", F.lit(d)).cast("int") - 1).alias(d)
            for d in dimensions]
    mets = [F.get(F.get(F.col("r.metrics"), 0)["values"],
                  F.array_position("mn", F.lit(m)).cast("int") - 1).try_cast("bigint").alias(m)
            for m in metrics]
    return rows.select(*dims, *mets)
