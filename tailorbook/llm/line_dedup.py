"""Removing boilerplate lines that spread over many sites."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tailorbook.llm.text import fresh, lines, without_lines
from tailorbook.sources.publish import stage


def spread_lines(found: DataFrame, *, min_sites: int = 10, log_size: int = 12) -> DataFrame:
    """Hashes of the lines that occur on at least ``min_sites`` distinct sites.

    ``found`` has a row (hash, site) for each line of a document. A HyperLogLog sketch per line
    estimates its sites; Spark merges the sketches of all tasks. The estimate settles the lines whose
    distance from the limit exceeds four standard errors, and an exact distinct count the others.
    """
    error = 4 * 1.04 / 2 ** (log_size / 2) * min_sites + 0.5
    sites = stage(
        found.groupBy("hash").agg(F.hll_sketch_estimate(F.hll_sketch_agg("site", log_size)).alias("sites"))
        .where(F.col("sites") >= min_sites - error))
    near = sites.where(F.col("sites") <= min_sites + error).select("hash")
    exact = (found.join(near, "hash", "left_semi").distinct().groupBy("hash").count()
             .where(F.col("count") >= min_sites).select("hash"))
    return sites.where(F.col("sites") > min_sites + error).select("hash").union(exact)


def line_dedup(docs: DataFrame, *, min_sites: int = 10, min_texts: int = 10, log_size: int = 12) -> DataFrame:
    """``docs`` (doc_id, text, source and any others) with cross-site boilerplate lines taken out.

    Adds ``removed_lines``, how many lines a text lost (under another name if taken). Lines are equal
    when their lower-cased words are. A line is boilerplate if it stands on ``min_sites`` distinct sites or more,
    and there in ``min_texts`` different texts or more. So copies of one page on many sites do not turn its lines
    into boilerplate: they are left for document deduplication to judge.

    A null source is no site. Null and empty texts stay, and very long ones are read whole. Repeated rows are
    treated alike, and an empty table gives an empty result.
    """
    row = [F.col("doc_id"), F.xxhash64("text").alias("text_hash")]
    parsed = stage(docs.where("text is not null").select(
        *row, F.col("source").cast("string").alias("site"), lines(F.col("text")).alias("lines")))
    found = (parsed.where("site is not null")
             .select("site", F.explode(F.array_distinct(F.filter("lines", lambda x: x["words"] > 0)["hash"])).alias("hash")))
    spread = stage(spread_lines(found, min_sites=min_sites, log_size=log_size).distinct())
    page = F.xxhash64(F.filter("lines", lambda x: x["words"] > 0)["hash"])
    carried = stage(
        parsed.select("doc_id", "text_hash", "site", page.alias("page"), F.posexplode("lines").alias("pos", "line"))
        .select("doc_id", "text_hash", "site", "page", "pos", "line.hash")
        .join(spread, "hash", "left_semi"))
    boilerplate = stage(carried.where("site is not null").select("hash", "page").distinct()
                        .groupBy("hash").count().where(F.col("count") >= min_texts).select("hash"))
    drop = (
        carried.join(boilerplate, "hash", "left_semi").groupBy("doc_id", "text_hash")
        .agg(F.sort_array(F.collect_set("pos")).alias("gone_lines"))
        .select(F.col("doc_id").alias("gone_id"), F.col("text_hash").alias("gone_hash"), "gone_lines"))
    names = {c: fresh(docs, c) for c in drop.columns}
    drop = drop.toDF(*names.values())
    gone = F.col(names["gone_lines"])
    joined = docs.join(drop, docs["doc_id"].eqNullSafe(drop[names["gone_id"]])
                       & (F.xxhash64(docs["text"]) == drop[names["gone_hash"]]), "left")
    split = fresh(joined, "split_lines")
    joined = joined.withColumn(split, F.when(gone.isNotNull(), F.split(docs["text"], "\n")))
    text = F.when(gone.isNull(), docs["text"]).otherwise(without_lines(F.col(split), gone))
    return joined.select(*(text.alias(c) if c == "text" else docs[c] for c in docs.columns),
                         F.coalesce(F.array_size(gone), F.lit(0)).alias(fresh(docs, "removed_lines")))


def cleaned(docs: DataFrame, **limits) -> DataFrame:
    """``line_dedup`` with the columns of ``docs`` alone; ``n_chars``, if there, counts the new text."""
    count = fresh(docs, "removed_lines")
    out = line_dedup(docs, **limits)
    if "n_chars" in docs.columns:
        out = out.withColumn("n_chars", F.when(F.col(count) > 0, F.length("text")).otherwise(F.col("n_chars"))
                             .cast(docs.schema["n_chars"].dataType))
    return out.select(docs.columns)
