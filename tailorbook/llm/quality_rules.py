"""Document quality rules: measures of each text, and lines that a host repeats on many pages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tailorbook.llm.text import SPACES, fresh, has_word, lines, without_lines, words
from tailorbook.sources.publish import stage

SYMBOLS = "#*$%&|<>"


def _repeated_words(sorted_grams: Column) -> Column:
    """Words covered by 3-word windows found twice or more, from (hash, position) sorted by hash."""
    at = lambda i: F.get(sorted_grams, i)
    repeated = F.filter(
        F.transform(F.sequence(F.lit(0), F.size(sorted_grams) - 1), lambda i: F.when(
            (at(i)["gram"] == at(i - 1)["gram"]) | (at(i)["gram"] == at(i + 1)["gram"]), at(i)["pos"])),
        lambda p: p.isNotNull())
    return F.size(F.array_distinct(F.flatten(F.transform(repeated, lambda p: F.array(p, p + 1, p + 2)))))


def measures(docs: DataFrame) -> DataFrame:
    """Per row of ``docs`` (doc_id, text, source): a row number, its key, the measures and the hashed lines.

    ``n_words``, ``word_chars`` (characters in words), ``n_symbols``, ``n_dup_lines`` (lines with a
    word that equal an earlier line) and ``n_repeat_words`` (words inside 3-word windows that the
    text holds at least twice). ``page`` is equal for texts with the same words in the same lines,
    whatever their case. A null text has no words and no lines.
    """
    text, grams = F.col("text"), F.col("grams")
    window = lambda i: F.xxhash64(*(F.get(F.col("words"), i + k) for k in range(3)))
    full = F.filter(F.split(text, "\n"), has_word)
    return (
        docs.select(*_key(docs), F.coalesce("text", F.lit("")).alias("text"))
        .withColumn("words", words(text))
        .withColumn("grams", F.when(F.size("words") >= 3, F.transform(
            F.sequence(F.lit(0), F.size("words") - 3), window)))
        .withColumn("sorted", F.when(F.size(F.array_distinct(grams)) < F.size(grams), F.sort_array(
            F.transform(grams, lambda g, i: F.struct(g.alias("gram"), i.alias("pos"))))))
        .select(
            F.monotonically_increasing_id().alias("row"), "key_id", "host", "text_hash",
            F.size("words").cast("long").alias("n_words"),
            F.length(F.translate(text, SPACES, "")).cast("long").alias("word_chars"),
            (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("long").alias("n_symbols"),
            (F.size(full) - F.size(F.array_distinct(full))).cast("long").alias("n_dup_lines"),
            F.when(F.col("sorted").isNotNull(), _repeated_words(F.col("sorted")))
            .otherwise(0).cast("long").alias("n_repeat_words"),
            F.filter(F.transform(lines(text), lambda x, i: F.struct(x["hash"], x["words"], i.alias("pos"))),
                     lambda x: x["words"] > 0).alias("lines"))
        .withColumn("page", F.xxhash64("lines.hash"))
    )


def _key(docs: DataFrame) -> list[Column]:
    """What tells rows apart: equal ones get the same verdict."""
    return [F.col("doc_id").alias("key_id"), F.coalesce("source", F.lit("")).alias("host"),
            F.xxhash64(F.coalesce("text", F.lit(""))).alias("text_hash")]


def _judged(docs: DataFrame, verdict: str, *, min_words: int = 50, max_repeat_percent: int = 50,
            max_host_documents: int = 100, min_left: float = 0.3) -> DataFrame:
    """``docs`` without the furniture in their texts, and with a struct ``verdict``; see ``quality_rules``."""
    measured = stage(measures(docs))
    lines_of = (measured.select("row", "host", "page", F.explode("lines").alias("line"))
                .select("row", "host", "page", "line.*"))
    # Lines in so many rows may be in as many distinct texts; only those are looked at closely.
    frequent = stage(
        measured.select("host", F.explode(F.array_distinct("lines.hash")).alias("hash"))
        .groupBy("host", "hash").count().where(F.col("count") > max_host_documents).drop("count"))
    carried = stage(lines_of.join(frequent, ["host", "hash"]))
    furniture = stage(
        carried.select("host", "hash", "page").distinct().groupBy("host", "hash").count()
        .where(F.col("count") > max_host_documents).drop("count"))
    removed = (carried.join(furniture, ["host", "hash"], "left_semi").groupBy("row")
               .agg(F.sum("words").alias("n_removed_words"), F.sort_array(F.collect_list("pos")).alias("gone")))
    failed = ((F.col("n_words") < min_words)
              | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words")))
    left = F.col("n_words") - F.col("n_removed_words")
    verdicts = (
        measured.drop("lines", "page").join(removed, "row", "left")
        .withColumn("n_removed_words", F.coalesce("n_removed_words", F.lit(0)).cast("long"))
        .select("key_id", "host", "text_hash", F.struct(
            "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", failed.alias("base_failed"),
            (~failed & (left >= min_left * F.col("n_words"))).alias("kept"), "n_removed_words", "gone").alias(verdict))
        .dropDuplicates(["key_id", "host", "text_hash"]))
    key = _key(docs)
    names = {c: fresh(docs, c) for c in ("key_id", "host", "text_hash")}
    verdicts = verdicts.withColumnsRenamed(names)
    same = [column.eqNullSafe(verdicts[name]) for column, name in zip(key, names.values())]
    joined = docs.join(verdicts, same, "left")
    gone, split = F.col(verdict)["gone"], fresh(joined, "split_lines")
    return (joined.withColumn(split, F.when(gone.isNotNull(), F.split("text", "\n")))
            .withColumn("text", F.when(gone.isNull(), F.col("text")).otherwise(without_lines(F.col(split), gone)))
            .drop(split, *names.values()))


def quality_rules(docs: DataFrame, **rules) -> DataFrame:
    """One verdict per row of ``docs`` (doc_id, text, source): ``kept``, beside its measures and its cleaned ``text``.

    A document fails the base rules with fewer than ``min_words`` words (50) or with more than
    ``max_repeat_percent`` percent (50) of them in repeated windows. Beyond that, a line is a host's
    furniture when more than ``max_host_documents`` (100) distinct texts of the host carry it; copies of
    one text count once. Furniture is taken out of ``text``, and a document left with less than
    ``min_left`` (0.3) of its words is rejected. The measures are those of the whole text.

    Repeated rows are judged alike; documents without a source form one host; a null or empty
    text fails the base rules; an empty table gives an empty result. Other columns are ignored.
    """
    judged = _judged(docs.select("doc_id", "source", "text"), "verdict", **rules)
    return judged.select("doc_id", "verdict.*", "text").drop("gone")


def passing(docs: DataFrame, **rules) -> DataFrame:
    """``docs`` without those that ``quality_rules`` rejects and without the furniture in their texts.

    ``n_chars``, if there, counts the new text. Rows without an id stay.
    """
    verdict = fresh(docs, "verdict")
    out = _judged(docs, verdict, **rules).where(F.col(verdict)["kept"] | F.col("doc_id").isNull())
    if "n_chars" in docs.columns:
        out = out.withColumn("n_chars", F.when(F.col(verdict)["gone"].isNotNull(), F.length("text"))
                             .otherwise(F.col("n_chars")).cast(docs.schema["n_chars"].dataType))
    return out.select(docs.columns)
