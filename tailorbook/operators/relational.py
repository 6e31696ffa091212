"""Generic relational building blocks the domain operators share."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tailorbook.sources import publish


def facet_filter(df: DataFrame, selections: Mapping[str, Sequence] | None = None,
                 ranges: Mapping[str, tuple] | None = None,
                 flags: Sequence[str] = (), search: Mapping[str, str] | None = None,
                 tags: Mapping[str, Sequence[str]] | None = None) -> DataFrame:
    """The dashboard slicer: a conjunction of only the predicates actually supplied.

    An empty selection keeps every row, nulls included; a non-empty one keeps
    only listed values. A range bound that is None is open; a closed range
    drops nulls. A ticked flag requires the column to be true. A search text
    keeps rows whose column contains it, ignoring case; tags keep rows whose
    array column holds any of the picked tags, ignoring case. Every predicate
    is a plain column expression, so it reaches the scan where it can.
    """
    cond: Column | None = None

    def add(c):
        nonlocal cond
        cond = c if cond is None else cond & c

    for name, values in (selections or {}).items():
        if values:
            add(F.col(name).isin(*values))
    for name, (lo, hi) in (ranges or {}).items():
        if lo is not None:
            add(F.col(name) >= F.lit(lo))
        if hi is not None:
            add(F.col(name) <= F.lit(hi))
    for name in flags:
        add(F.col(name))
    for name, text in (search or {}).items():
        if text:
            add(F.coalesce(F.contains(F.lower(F.col(name)), F.lit(text.strip().lower())), F.lit(False)))
    for name, picked in (tags or {}).items():
        if picked:
            wanted = [t.strip().lower() for t in picked]
            add(F.coalesce(F.exists(name, lambda t: F.lower(t).isin(*wanted)), F.lit(False)))
    return df if cond is None else df.filter(cond)


# Over how many groups a key's rows are dealt where they meet the key's own row.
KEY_GROUPS = 8


def join_per_key(df: DataFrame, per_key: DataFrame, key: str, row: str, how: str = "left") -> DataFrame:
    """``df`` joined (``left`` or ``inner``) with ``per_key``, which holds one or a few rows per ``key``, hot keys spread.

    The rows of a key are dealt over groups by the column ``row``, and the key's own rows are copied to each
    group. Rows without a key match nothing and are dealt freely, so neither fills a task.
    """
    dealt = F.when(F.col(key).isNull(), F.xxhash64(row)).otherwise(F.pmod(F.xxhash64(row), F.lit(KEY_GROUPS)))
    copies = per_key.withColumn("_group", F.explode(F.array(*[F.lit(i).cast("bigint") for i in range(KEY_GROUPS)])))
    return df.withColumn("_group", dealt).join(copies, [key, "_group"], how).drop("_group")


# About how many rows of a key, from either side, meet in one group when all its rows are paired. Small, as many groups
# are dealt more evenly than few.
PAIR_BLOCK = 250


def join_all_pairs(left: DataFrame, right: DataFrame, key: str, left_row: str, right_row: str,
                   left_keys: DataFrame | None = None, right_keys: DataFrame | None = None) -> DataFrame:
    """Inner join in which a key may have many rows on both sides: its pairs are spread over many groups.

    A key's rows are dealt into blocks by the columns ``left_row`` and ``right_row``, and every block of one side meets
    every block of the other. Keys with at most ``PAIR_BLOCK`` rows on each side have one block. The rows are counted
    in ``left_keys`` and ``right_keys``, which default to the two sides; cheaper tables whose counts are near will do.
    """
    counted = (left if left_keys is None else left_keys).select(key, F.lit(1).alias("_l"), F.lit(0).alias("_r")).unionAll(
        (right if right_keys is None else right_keys).select(key, F.lit(0), F.lit(1)))
    # Few keys are that large: at most one for every PAIR_BLOCK rows of the input.
    large = F.broadcast(
        counted.filter(F.col(key).isNotNull()).groupBy(key).agg(F.sum("_l").alias("_l"), F.sum("_r").alias("_r"))
        .filter(F.greatest("_l", "_r") > PAIR_BLOCK)
        .select(key, *[F.greatest(F.ceil(F.col(c) / PAIR_BLOCK), F.lit(1)).alias(c) for c in ("_l", "_r")]))

    def dealt(df: DataFrame, row: str, own: str, other: str) -> DataFrame:
        blocks = lambda c: F.coalesce(F.col(c), F.lit(1).cast("bigint"))
        return (df.filter(F.col(key).isNotNull()).join(large, key, "left")
                .withColumns({f"{own}_block": F.pmod(F.xxhash64(row), blocks(own)),
                              f"{other}_block": F.explode(F.sequence(F.lit(0).cast("bigint"), blocks(other) - 1))})
                .drop("_l", "_r"))

    return dealt(left, left_row, "_l", "_r").join(
        dealt(right, right_row, "_r", "_l"), [key, "_l_block", "_r_block"]).drop("_l_block", "_r_block")


def keep_first(df: DataFrame, keys: Sequence[str], order_by: Sequence[str],
               latest: bool = False) -> DataFrame:
    """One row per key: the first (or with ``latest`` the last) by the given
    columns, which should end in a unique one.

    An aggregate rather than a window: each task keeps its best row per key
    before the shuffle, so a key holding many rows costs no big sort.
    """
    keys = list(keys)
    rest = [c for c in df.columns if c not in keys]
    pick = F.max_by if latest else F.min_by
    row = pick(F.struct(*[F.col(c) for c in rest]), F.struct(*[F.col(c) for c in order_by]))
    return df.groupBy(*keys).agg(row.alias("_r")).select(*keys, *[F.col(f"_r.{c}") for c in rest])


def top_k(df: DataFrame, order_by: Sequence[Column], k: int) -> DataFrame:
    """The first k rows by the ordering (which should end in a unique column).

    Planned as a distributed top-k: each task keeps its own k best rows and
    only those are merged, so no task sorts the whole input.
    """
    return df.orderBy(*order_by).limit(k)


def top_k_other(df: DataFrame, dim: str, value: str | Sequence[str], k: int,
                label: str = "Other") -> DataFrame:
    """Keep the k largest values of a dimension (ties by name) and fold the rest into one label.

    ``df`` is already aggregated to one row per dimension value; ``value`` names
    the ranking measure first, then any further measures to sum. The k winners
    are found with a distributed top-k and broadcast (k rows) to relabel.
    """
    values = [value] if isinstance(value, str) else list(value)
    top = top_k(df, [F.desc(values[0]), F.asc(dim)], k).select(
        F.col(dim).alias("_top"), F.lit(True).alias("_hit"))
    marked = df.join(F.broadcast(top), df[dim].eqNullSafe(top["_top"]), "left")
    relabeled = marked.withColumn(dim, F.when(F.col("_hit"), F.col(dim)).otherwise(F.lit(label)))
    return relabeled.groupBy(dim).agg(*[F.sum(v).alias(v) for v in values])


def top_k_with_ties(df: DataFrame, value: str, k: int) -> DataFrame:
    """Rows whose rank (1 + number of rows with a larger value) is at most k.

    The k-th largest value is the cut: rows at or above it are exactly those
    ranked k or better. Ranks come from the (at most k) distinct values above
    the cut, so no step sorts the whole input in one task.
    """
    cut = top_k(df.select(value).filter(F.col(value).isNotNull()), [F.desc(value)], k) \
        .agg(F.min(value).alias("_cut"))
    kept = df.join(F.broadcast(cut), F.col(value) >= F.col("_cut")).drop("_cut")
    counts = kept.groupBy(value).agg(F.count(F.lit(1)).alias("_n"))
    above = Window.orderBy(F.desc(value)).rowsBetween(Window.unboundedPreceding, -1)
    ranks = counts.select(value, (F.coalesce(F.sum("_n").over(above), F.lit(0)) + 1)
                          .cast("int").alias("rank"))
    return kept.join(F.broadcast(ranks), value)


def top_k_drilldown(df: DataFrame, dim: str, value: str, k: int,
                    by: Sequence[str]) -> DataFrame:
    """The k largest values of ``dim`` by total ``value`` (ties by name), each
    split by the ``by`` columns. The k leaders are broadcast (k rows)."""
    totals = df.groupBy(dim).agg(F.sum(value).alias(value))
    top = top_k(totals, [F.desc(value), F.asc(dim)], k).select(dim)
    return (df.join(F.broadcast(top), dim, "left_semi")
            .groupBy(dim, *by).agg(F.sum(value).alias(value)))


def sample_n(df: DataFrame, n: int, seed: int, key: str) -> DataFrame:
    """A repeatable sample of exactly n rows (all rows when there are fewer).

    Rows are ranked by a seeded hash of their unique ``key`` and the first n
    kept, with a distributed top-n, so the same seed gives the same rows on
    any cluster layout.
    """
    h = F.xxhash64(F.lit(seed), F.col(key))
    return top_k(df.withColumn("_h", h), [F.col("_h"), F.col(key)], n).drop("_h")


def regex_join(left: DataFrame, right: DataFrame, keys: Sequence[str], text: str,
               pattern: str, how: str = "inner") -> DataFrame:
    """Equi-join on ``keys`` whose residual is a pattern held on the right side:
    a row matches when ``text`` (left) matches ``pattern`` (right) anywhere, and a
    null pattern matches anything. The equi keys drive the shuffle."""
    cond = [left[k] == right[k] for k in keys]
    cond.append(right[pattern].isNull() | F.coalesce(
        F.regexp_like(left[text], right[pattern]), F.lit(False)))
    out = left.join(right, cond, how)
    return out.drop(*[right[k] for k in keys])


def histogram(df: DataFrame, value: str, width: float, count: str = "rows") -> DataFrame:
    """Rows per fixed-width bin of ``value`` (bin = floor(value / width) * width; nulls
    skipped), with each bin's share and the cumulative share up to it. The
    aggregate is partial per task; the running share is over the bins only."""
    b = (F.floor(F.col(value) / F.lit(width)) * F.lit(width)).alias("bin")
    if float(width).is_integer():
        b = b.cast("bigint").alias("bin")
    g = df.filter(F.col(value).isNotNull()).groupBy(b).agg(F.count(F.lit(1)).alias(count))
    upto = Window.orderBy("bin").rowsBetween(Window.unboundedPreceding, 0)
    total = F.sum(count).over(Window.partitionBy())
    return g.withColumns({"share": F.col(count) / total,
                          "cumulative_share": F.sum(count).over(upto) / total})


def share_of_total(df: DataFrame, value: str, keys: Sequence[str] = (), name: str = "share"):
    w = Window.partitionBy(*keys)
    return df.withColumn(name, F.try_divide(F.col(value).cast("double"),
                                            F.sum(value).over(w).cast("double")))


def ordered_values(df: DataFrame, keys: Sequence[str], value: str, weight: str | None = None) -> DataFrame:
    """One row per key and distinct ``value``: how many rows have it (``rows``) and how many a smaller one (``before``).

    ``weight`` names a column that says how many rows a row stands for. No task sorts a key: the distinct values are
    dealt out by range and counted within their range, and the sums of the ranges before it are added. The ranges are
    written out once, so that a lost executor cannot move a value to another one.
    """
    keys = list(keys)
    n = F.count(F.lit(1)) if weight is None else F.sum(weight)
    placed = publish.stage(df.groupBy(*keys, value).agg(n.alias("rows")).repartitionByRange(*keys, value)
                           .withColumn("_range", F.spark_partition_id()))
    sums = placed.groupBy(*keys, "_range").agg(F.sum("rows").alias("_sum"))
    earlier = Window.partitionBy(*keys).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    sums = sums.select(*[F.col(k).alias(f"_{k}") for k in keys], F.col("_range").alias("_of"), F.sum("_sum").over(earlier).alias("_earlier"))
    same = F.col("_range") == F.col("_of")
    for k in keys:
        same = same & F.col(k).eqNullSafe(F.col(f"_{k}"))
    inside = Window.partitionBy("_range", *keys).orderBy(value).rowsBetween(Window.unboundedPreceding, -1)
    before = F.coalesce("_earlier", F.lit(0)) + F.coalesce(F.sum("rows").over(inside), F.lit(0))
    return placed.join(sums, same).select(*keys, value, "rows", before.alias("before"))


def average_rank(df: DataFrame, keys: Sequence[str], value: str, name: str = "rank") -> DataFrame:
    """Add each row's rank by ``value`` within its key, equal values sharing the mean of their ranks."""
    keys = list(keys)
    ranks = ordered_values(df, keys, value).select(
        *[F.col(c).alias(f"_{c}") for c in (*keys, value)], (F.col("before") + (F.col("rows") + 1) / 2.0).alias(name))
    same = F.lit(True)
    for c in (*keys, value):
        same = same & F.col(c).eqNullSafe(F.col(f"_{c}"))
    return df.join(ranks, same, "left").drop(*[f"_{c}" for c in (*keys, value)])


def percentiles(df: DataFrame, keys: Sequence[str], value: str, percents: Sequence[int],
                weight: str | None = None) -> DataFrame:
    """Exact percentiles of ``value`` per key, interpolated between the closest ranks, with the key's ``rows`` and ``mean``.

    One row per key and ``percent``, the result being named like ``value``. They come from the counts of distinct
    values, so no task holds a key's rows; nulls are left out. ``weight`` is as in ``ordered_values``.
    """
    keys = list(keys)
    counts = ordered_values(df.filter(F.col(value).isNotNull()), keys, value, weight)
    whole = counts.groupBy(*keys).agg(F.sum("rows").alias("_n"), (F.sum(F.col(value) * F.col("rows")) / F.sum("rows")).alias("mean"))
    counts = counts.join(whole, keys) if keys else counts.crossJoin(whole)
    place = F.col("percent") * (F.col("_n") - 1)  # in hundredths of a rank, from 0
    low = F.floor(place / 100)
    at = lambda rank: F.max(F.when((F.col("before") <= rank) & (rank < F.col("before") + F.col("rows")), F.col(value)))
    out = counts.withColumn("percent", F.explode(F.array(*[F.lit(p) for p in percents]))).groupBy(*keys, "percent").agg(
        at(low).alias("_a"), at(F.least(low + 1, F.col("_n") - 1)).alias("_b"), F.first((place % 100) / 100).alias("_part"),
        F.first("_n").alias("rows"), F.first("mean").alias("mean"))
    return out.select(*keys, "percent", (F.col("_a") + (F.col("_b") - F.col("_a")) * F.col("_part")).cast("double").alias(value),
                      "rows", F.col("mean").cast("double").alias("mean"))


def mark_join(left: DataFrame, right: DataFrame, keys: Sequence[str], flag: str) -> DataFrame:
    """Add a boolean column telling whether the row's key occurs in the other table."""
    marks = right.select(*keys).distinct().withColumn(flag, F.lit(True))
    return left.join(marks, list(keys), "left").fillna(False, [flag])


def duplicate_keys(df: DataFrame, keys: Sequence[str], name: str = "occurrences") -> DataFrame:
    """Keys that occur on more than one row, with their row count."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name)).filter(F.col(name) > 1)


def date_spine(spark, start, end, name: str = "day") -> DataFrame:
    """One row per calendar day from start to end inclusive."""
    return spark.range(1).select(F.explode(F.sequence(F.lit(start), F.lit(end))).alias(name))



def _bucket(order_by, bucket):
    if bucket is not None:
        return bucket
    first = order_by[0]
    return F.to_date(F.col(first) if isinstance(first, str) else first)


def ordered_positions(df: DataFrame, keys: Sequence[str], order_by: Sequence[str],
                      carry: Sequence[str] = (), bucket: Column | None = None,
                      position: str = "position") -> DataFrame:
    """Position of each row within its key by the given (unique) ordering, and the
    previous row's values of the ``carry`` columns as ``prev_<col>``.

    Skew-safe replacement for ``row_number()`` / ``lag()`` over
    ``Window.partitionBy(keys)``: rows are numbered within (key, bucket), where
    the bucket is a deterministic, order-preserving function of the ordering
    (by default the day of the first order column), so a key holding a large
    share of the rows is spread over many tasks. A small table of per-(key,
    bucket) counts and last values supplies the offset and the previous value
    across bucket borders.
    """
    keys, order_by = list(keys), list(order_by)
    r = df.withColumn("_b", _bucket(order_by, bucket))
    local = Window.partitionBy(*keys, "_b").orderBy(*order_by)
    r = r.withColumn("_local", F.row_number().over(local))
    for c in carry:
        r = r.withColumn(f"prev_{c}", F.lag(c).over(local))
    aggs = [F.count(F.lit(1)).alias("_cnt")]
    if carry:
        aggs.append(F.max_by(F.struct(*[F.col(c) for c in carry]), F.col("_local")).alias("_last"))
    per_b = r.groupBy(*keys, "_b").agg(*aggs)
    before = Window.partitionBy(*keys).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    per_b = per_b.withColumn("_offset", F.coalesce(F.sum("_cnt").over(before), F.lit(0)))
    if carry:
        per_b = per_b.withColumn("_carried", F.last("_last", ignorenulls=True).over(before))
    per_b = per_b.drop("_cnt", "_last")
    j = r.join(per_b, [*keys, "_b"])
    j = j.withColumn(position, (F.col("_local") + F.col("_offset")).cast("int"))
    for c in carry:
        j = j.withColumn(f"prev_{c}", F.when(F.col("_local") == 1, F.col(f"_carried.{c}"))
                         .otherwise(F.col(f"prev_{c}")))
    return j.drop("_b", "_local", "_offset", *(["_carried"] if carry else []))


def running_last(df: DataFrame, keys: Sequence[str], order_by: Sequence, value: str,
                 name: str, bucket: Column | None = None) -> DataFrame:
    """The latest non-null ``value`` at or before each row within its key (an as-of lookup).

    Skew-safe form of ``last(value, ignorenulls) over (partition by keys order by ...)``:
    the value is carried forward within (key, bucket), with the bucket an
    order-preserving function of the ordering (by default the day of the first
    order column); the last value of earlier buckets of the same key comes from
    a small per-(key, bucket) table.
    """
    keys = list(keys)
    r = df.withColumn("_b", _bucket(order_by, bucket))
    local = (Window.partitionBy(*keys, "_b").orderBy(*order_by)
             .rowsBetween(Window.unboundedPreceding, 0))
    r = r.withColumn("_local_last", F.last(value, ignorenulls=True).over(local))
    order_struct = F.struct(*[(F.col(c) if isinstance(c, str) else c).alias(f"o{i}")
                              for i, c in enumerate(order_by)])
    per_b = r.groupBy(*keys, "_b").agg(
        F.max_by(F.col(value), F.when(F.col(value).isNotNull(), order_struct)).alias("_b_last"))
    before = Window.partitionBy(*keys).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    per_b = per_b.withColumn("_carried", F.last("_b_last", ignorenulls=True).over(before)) \
        .drop("_b_last")
    j = r.join(per_b, [*keys, "_b"])
    return j.withColumn(name, F.coalesce("_local_last", "_carried")) \
        .drop("_b", "_local_last", "_carried")


def ranks_and_tiles(df: DataFrame, keys: Sequence[str], value: str, tie: str, tiles: int,
                    rank: str = "rank", tile: str = "tile") -> DataFrame:
    """Per row: the dense rank of ``value`` (descending) within its key, and its
    ``ntile(tiles)`` by ``value`` descending, then ``tie`` ascending.

    Skew-safe form of those two windows over ``Window.partitionBy(keys)``. The
    rows ahead of a value and the dense rank come from a histogram of the
    distinct values (one row per value), and the position within a run of
    equal values from ``ordered_positions`` with buckets of ``tie``, so neither
    a key nor a run of ties is sorted in one task. ``tie`` must be an integer
    column that is unique within the key.
    """
    keys = list(keys)
    hist = df.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_n"))
    by_value = Window.partitionBy(*keys).orderBy(F.desc(value))
    hist = hist.withColumns({
        "_before": F.coalesce(F.sum("_n").over(
            by_value.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
        "_total": F.sum("_n").over(Window.partitionBy(*keys)),
        rank: F.row_number().over(by_value).cast("int")}).drop("_n")
    pos = ordered_positions(df, [*keys, value], [tie], bucket=F.shiftright(F.col(tie), 12),
                            position="_pos")
    j = pos.join(hist, [*keys, value])
    r = F.col("_before") + F.col("_pos")
    base = F.floor(F.col("_total") / tiles)
    rem = F.col("_total") % tiles
    big = rem * (base + 1)
    t = F.when(r <= big, F.ceil(r / (base + 1))).otherwise(rem + F.ceil((r - big) / base))
    return j.withColumn(tile, t.cast("int")).drop("_before", "_total", "_pos")
