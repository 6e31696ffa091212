"""Merchandising: style rankings, headline KPIs, mixes, concentration and delisting."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tailorbook import config
from tailorbook.functions import columns as C
from tailorbook.operators import customers as CU
from tailorbook.operators import relational as R
from tailorbook.operators import sales as S
from tailorbook.sources import publish


def style_ranking(orders: DataFrame, lines: DataFrame, products: DataFrame, returns: DataFrame,
                  start: dt.date | None = None, end: dt.date | None = None,
                  ship_countries: Sequence[str] = (), collections: Sequence[str] = (),
                  tags: Sequence[str] = (), search: str | None = None,
                  styles: Sequence[str] = (), rate: float = config.AUD_TO_USD) -> DataFrame:
    """The dashboard's style ranking on the lines its slicer keeps: order dates, ship
    countries, collections, category tags (any of them), a search in the product
    name, and picked style numbers narrowing further."""
    sl = (S.sold_lines(orders, lines, rate=rate).filter("confirmed").filter(F.col("price") > 0)
          .join(products.select("product_id", "style_number", "collection", "name", "taxons"),
                "product_id", "left"))
    sl = R.facet_filter(sl, selections={"ship_country": ship_countries, "collection": collections,
                                        "style_number": styles},
                        ranges={"order_date": (start, end)}, search={"name": search},
                        tags={"taxons": tags})
    sl = sl.join(CU.requested_lines(returns).withColumn("req", F.lit(True)), "line_id", "left")
    value = C.usd_decimal(F.col("price") * F.col("quantity"), "order_currency", rate)
    g = sl.groupBy("product_id").agg(
        F.first("style_number", ignorenulls=True).alias("style_number"),
        F.sum("quantity").cast("bigint").alias("units"), F.count(F.lit(1)).alias("lines"),
        F.sum(value).cast("decimal(38,6)").alias("gross_usd"),
        F.sum(F.when(F.col("req"), value)).alias("requested_usd"),
        F.sum(F.when(F.col("customized"), F.col("quantity")).otherwise(0)).alias("custom_units"))
    return g.select(
        "product_id", "style_number", "units", "lines", "gross_usd",
        C.ratio("gross_usd", "lines").alias("mean_line_usd"),
        F.coalesce(C.ratio("requested_usd", "gross_usd"),
                   F.when(F.col("gross_usd") != 0, F.lit(0.0))).alias("request_rate"),
        C.ratio("custom_units", "units").alias("customized_rate"),
    ).orderBy(F.desc("gross_usd"), "product_id")


def headline_kpis(orders: DataFrame, lines: DataFrame,
                  rate: float = config.AUD_TO_USD) -> DataFrame:
    """One row: units, gross, orders, ASP, AOV and the share of units in customized orders."""
    sl = S.sold_lines(orders, lines, rate=rate).filter("confirmed").filter(F.col("price") > 0)
    per_order = sl.groupBy("order_id").agg(
        F.sum("quantity").alias("units"), F.sum("value_usd").alias("gross_usd"),
        F.bool_or("customized").alias("customized"))
    g = per_order.agg(
        F.coalesce(F.sum("units"), F.lit(0)).cast("bigint").alias("units"),
        F.coalesce(F.sum("gross_usd"), F.lit(0.0)).alias("gross_usd"),
        F.count(F.lit(1)).alias("orders"),
        F.avg("gross_usd").alias("aov"),
        F.sum(F.when(F.col("customized"), F.col("units")).otherwise(0)).alias("custom_units"))
    return g.select("units", "gross_usd", "orders", C.ratio("gross_usd", "units").alias("asp"),
                    "aov", C.ratio("custom_units", "units").alias("customized_unit_share"))


def sales_by_country(orders: DataFrame, lines: DataFrame, k: int = 5,
                     rate: float = config.AUD_TO_USD) -> DataFrame:
    """Confirmed USD sales per ship country (missing as 'Unknown'); the k largest keep their
    name, the rest fold into 'Other'."""
    sl = S.sold_lines(orders, lines, rate=rate).filter("confirmed") \
        .withColumn("country", F.coalesce("ship_country", F.lit("Unknown")))
    by = sl.groupBy("country").agg(F.sum("value_usd").alias("sales_usd"))
    folded = R.top_k_other(by, "country", "sales_usd", k, "Other")
    return folded.withColumn("share", F.col("sales_usd") / F.sum("sales_usd").over(Window.partitionBy()))


def weekly_sales_yoy(orders: DataFrame, lines: DataFrame,
                     rate: float = config.AUD_TO_USD) -> DataFrame:
    """Confirmed units and USD sales per year and 7-day week block, with the change against the
    same block a year before."""
    sl = S.sold_lines(orders, lines, rate=rate).filter("confirmed")
    g = sl.groupBy(F.year("order_date").alias("year"), C.week_block("order_date").alias("week")) \
        .agg(F.sum("quantity").cast("bigint").alias("units"), F.sum("value_usd").alias("sales_usd"))
    prev = g.select((F.col("year") + 1).alias("year"), "week",
                    F.col("sales_usd").alias("prev_sales_usd"))
    w = Window.partitionBy("year").orderBy("week").rowsBetween(Window.unboundedPreceding, 0)
    return (g.join(prev, ["year", "week"], "left")
            .withColumns({"growth": C.ratio("sales_usd", "prev_sales_usd") - 1,
                          "ytd_units": F.sum("units").over(w).cast("bigint")}))


def top_customizations(orders: DataFrame, lines: DataFrame, k: int = 10) -> DataFrame:
    """Customization ids on the most distinct confirmed lines, ties at the cut kept."""
    conf = S.sold_orders(orders).filter("confirmed").select("order_id")
    ids = S.line_customization_ids(lines.join(conf, "order_id", "left_semi"))
    g = ids.groupBy("customization_id").agg(F.count_distinct("line_id").alias("lines"))
    return R.top_k_with_ties(g, "lines", k).select("customization_id", "lines", "rank")


def monthly_customization_share(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Per order month: confirmed units, physically customized units and their share."""
    sl = S.sold_lines(orders, lines).filter("confirmed")
    g = sl.groupBy(F.col("order_month").alias("month")).agg(
        F.sum("quantity").cast("bigint").alias("units"),
        F.sum(F.when(F.col("customized"), F.col("quantity")).otherwise(0)).cast("bigint")
        .alias("customized_units"))
    return g.withColumn("share", C.ratio("customized_units", "units"))


def _net_line_units(orders: DataFrame, lines: DataFrame, returns: DataFrame) -> DataFrame:
    """Confirmed lines, each worth 1 net unit, or 0 when a return was requested."""
    sl = S.sold_lines(orders, lines).filter("confirmed")
    return (sl.join(CU.requested_lines(returns).withColumn("req", F.lit(True)), "line_id", "left")
            .withColumn("net", F.when(F.col("req"), 0).otherwise(1)))


def tile_totals(hist: DataFrame, keys: list[str], value: str, count: str,
                tiles: int) -> DataFrame:
    """Per key and tile: the rows and the summed value of ``ntile(tiles)`` over
    the value descending, worked out from a histogram of the value.

    ``hist`` holds one row per (keys, value) with how many rows carry it. Rows
    with an equal value are interchangeable for the totals, so each value is a
    run of ranks and each tile takes its overlap with the run. Tiles follow
    ntile: equal sizes, the first N mod tiles one larger. The histogram has
    one row per distinct value, so the windows below stay small however many
    rows the key holds.
    """
    w = Window.partitionBy(*keys)
    upto = w.orderBy(F.desc(value)).rowsBetween(Window.unboundedPreceding, 0)
    h = hist.withColumns({"_end": F.sum(count).over(upto), "_total": F.sum(count).over(w)})
    h = h.withColumn("_start", F.col("_end") - F.col(count) + 1)
    t = h.withColumn("tile", F.explode(F.sequence(F.lit(1), F.lit(tiles))))
    base = F.floor(F.col("_total") / tiles)
    rem = F.col("_total") % tiles
    t_start = (F.col("tile") - 1) * base + F.least(F.col("tile") - 1, rem) + 1
    t_end = t_start + base + F.when(F.col("tile") <= rem, 1).otherwise(0) - 1
    overlap = F.greatest(F.lit(0), F.least("_end", t_end) - F.greatest("_start", t_start) + 1)
    t = t.withColumn("_overlap", overlap).filter(F.col("_overlap") > 0)
    return t.groupBy(*keys, F.col("tile").cast("int").alias("tile")).agg(
        F.sum("_overlap").cast("bigint").alias("rows"),
        F.sum(F.col("_overlap") * F.col(value)).cast("bigint").alias(value))


def sales_concentration(orders: DataFrame, lines: DataFrame, products: DataFrame,
                        returns: DataFrame, tiles: int = 5) -> DataFrame:
    """Yearly share of net units held by each fifth of products, live unsold ones as zero.

    Live products without sales in a year are counted, not listed: the year's
    zero run grows by the live total less the live products that sold.
    """
    nl = _net_line_units(orders, lines, returns).withColumn("year", F.year("order_date"))
    # One row per (year, product), read by two branches: built once.
    sold = publish.cut_lineage(
        nl.groupBy("year", "product_id").agg(F.sum("net").cast("bigint").alias("net_units")))
    live = products.filter(F.col("deleted_at").isNull() & ~F.col("hidden")).select("product_id")
    live_total = live.agg(F.count(F.lit(1))).scalar()
    live_sold = sold.join(live, "product_id", "left_semi").groupBy("year") \
        .agg(F.count(F.lit(1)).alias("live_sold"))
    hist = sold.groupBy("year", "net_units").agg(F.count(F.lit(1)).alias("n"))
    idle = (hist.select("year").distinct().join(live_sold, "year", "left")
            .select("year", F.lit(0).cast("bigint").alias("net_units"),
                    (live_total - F.coalesce("live_sold", F.lit(0))).alias("n")))
    hist = hist.unionByName(idle).groupBy("year", "net_units").agg(F.sum("n").alias("n")) \
        .filter(F.col("n") > 0)
    g = tile_totals(hist, ["year"], "net_units", "n", tiles) \
        .select("year", F.col("tile").alias("quintile"), F.col("rows").alias("products"),
                "net_units")
    return g.withColumn("share", C.ratio("net_units", F.sum("net_units").over(
        Window.partitionBy("year"))))


def quarterly_style_ranks(orders: DataFrame, lines: DataFrame, returns: DataFrame,
                          as_of: dt.date = config.DEFAULT_AS_OF) -> DataFrame:
    """Per quarter, each selling product's net units (lines with a return request count 0),
    dense rank, decile and the previous quarter's net units."""
    cutoff = as_of - dt.timedelta(days=30)
    nl = _net_line_units(orders, lines, returns).filter(F.col("order_date") < F.lit(cutoff))
    q = nl.groupBy(F.to_date(F.date_trunc("quarter", "order_date")).alias("quarter"), "product_id") \
        .agg(F.sum("net").cast("bigint").alias("net_units"))
    prev = q.select(F.add_months("quarter", 3).alias("quarter"), "product_id",
                    F.col("net_units").alias("prev_net_units"))
    ranked = R.ranks_and_tiles(q, ["quarter"], "net_units", "product_id", 10, "rank", "decile")
    return ranked.join(prev, ["quarter", "product_id"], "left").select(
        "quarter", "product_id", "net_units", "rank", "decile", "prev_net_units")


def product_page_traffic(touches: DataFrame, as_of: dt.date = config.DEFAULT_AS_OF,
                         start_days: int = 120, end_days: int = 30) -> DataFrame:
    """Visit sessions per product page in [as_of - 120, as_of - 30), from the path's trailing id."""
    lo, hi = as_of - dt.timedelta(days=start_days), as_of - dt.timedelta(days=end_days)
    v = (touches.filter((F.col("touch_type") == "visit") & (F.col("created_at") >= F.lit(lo))
                        & (F.col("created_at") < F.lit(hi)))
         .dropDuplicates(["touch_id"])
         .withColumn("product_id", F.regexp_extract("landing_path", r"-(\d+)$", 1)))
    return (v.filter(F.col("product_id") != "")
            .groupBy(F.col("product_id").try_cast("bigint").alias("product_id"))
            .agg(F.count(F.lit(1)).alias("sessions")))


def product_first_last_sale(products: DataFrame, orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Per product: first and last sale date, lines sold, and days from creation to the first
    sale."""
    sl = S.sold_lines(orders, lines).filter("confirmed")
    g = sl.groupBy("product_id").agg(F.min("order_date").alias("first_sale"),
                                     F.max("order_date").alias("last_sale"),
                                     F.count(F.lit(1)).alias("lines"))
    return g.join(products.select("product_id", "created_at"), "product_id", "left").select(
        "product_id", "first_sale", "last_sale", "lines",
        F.datediff("first_sale", F.to_date("created_at")).cast("int").alias("days_to_first_sale"))


def make_time_by_product(orders: DataFrame, lines: DataFrame, shipments: DataFrame) -> DataFrame:
    """Median order-to-ship days per product and order month (exact, interpolated)."""
    sl = (S.sold_lines(orders, lines).filter("confirmed")
          .join(S.order_ship_dates(shipments), "order_id")
          .withColumn("days", F.datediff("ship_date", "order_date")))
    return sl.groupBy("product_id", F.col("order_month").alias("month")).agg(
        F.count(F.lit(1)).alias("lines"), F.median("days").cast("double").alias("median_days"))


def is_live(products: DataFrame, on: dt.date):
    end = F.lit(on + dt.timedelta(days=1)).cast("timestamp_ntz")
    return (~F.col("hidden") & F.col("available_on").isNotNull() & (F.col("available_on") < end)
            & (F.col("deleted_at").isNull() | (F.col("deleted_at") >= end)))


def catalog_live_on_date(products: DataFrame, on: dt.date = dt.date(2018, 6, 30)) -> DataFrame:
    """Products live on a date (visible, available, not yet deleted) with style, collection,
    factory and cost."""
    return products.filter(is_live(products, on)).select(
        "product_id", "style_number", "collection", "factory_name", "unit_cost")


def product_cull(products: DataFrame, orders: DataFrame, lines: DataFrame, returns: DataFrame,
                 touches: DataFrame, as_of: dt.date = config.DEFAULT_AS_OF,
                 max_units: int = 3, merch_sessions: int = 500) -> DataFrame:
    """Live products older than 120 days with at most 3 net units from as_of-120 to as_of-30."""
    lo, hi = as_of - dt.timedelta(days=120), as_of - dt.timedelta(days=30)
    as_of_ts = F.lit(as_of).cast("timestamp_ntz")
    live = products.filter(~F.col("hidden") & F.col("available_on").isNotNull()
                           & (F.col("deleted_at").isNull() | (F.col("deleted_at") > as_of_ts)))
    sl = S.sold_lines(orders, lines)
    first_sale = sl.groupBy("product_id").agg(F.min("completed_at").alias("first_sale_at"))
    eligible = (live.join(first_sale, "product_id", "left")
                .filter(F.least("available_on", "first_sale_at") < F.lit(lo).cast("timestamp_ntz")))
    window_lines = (sl.filter("confirmed")
                    .filter((F.to_date("completed_at") >= F.lit(lo))
                            & (F.to_date("completed_at") < F.lit(hi)))
                    .join(CU.requested_lines(returns).withColumn("req", F.lit(True)), "line_id", "left")
                    .groupBy("product_id")
                    .agg(F.sum(F.when(F.col("req"), 0).otherwise(1)).alias("net_units")))
    traffic = product_page_traffic(touches, as_of)
    j = (eligible.join(window_lines, "product_id", "left").join(traffic, "product_id", "left")
         .select("product_id", "style_number",
                 F.coalesce("net_units", F.lit(0)).cast("bigint").alias("net_units"),
                 F.coalesce("sessions", F.lit(0)).cast("bigint").alias("sessions")))
    owner = (F.when(F.col("sessions") > merch_sessions, "Merchandising")
             .when(F.col("sessions") >= 1, "Marketing"))
    return j.filter(F.col("net_units") <= max_units).withColumn("owner", owner)


def style_tier_stats(ranks: DataFrame) -> DataFrame:
    """Per quarter and decile of the quarterly style ranks: count, total, best, worst, mean,
    deviation, quartiles and share of the quarter's net units."""
    g = ranks.groupBy("quarter", "decile").agg(
        F.count(F.lit(1)).alias("styles"), F.sum("net_units").alias("net_units"),
        F.max("net_units").alias("best"), F.min("net_units").alias("worst"),
        F.avg("net_units").alias("mean"), F.stddev_samp("net_units").alias("sd"),
        F.percentile("net_units", F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))).alias("q"))
    g = g.select("quarter", "decile", "styles", "net_units", "best", "worst", "mean", "sd",
                 F.col("q")[0].alias("q1"), F.col("q")[1].alias("median"), F.col("q")[2].alias("q3"))
    return R.share_of_total(g, "net_units", ["quarter"])


def collection_comparison(orders: DataFrame, lines: DataFrame, products: DataFrame,
                          shipments: DataFrame, returns: DataFrame,
                          rate: float = config.AUD_TO_USD) -> DataFrame:
    """Shipped confirmed lines per collection: mean weekly units, net sales, ASP and the
    margin after actual refunds and cost."""
    sl = (S.sold_lines(orders, lines, rate=rate).filter("confirmed")
          .join(S.order_ship_dates(shipments), "order_id")
          .join(products.select("product_id", "collection", "unit_cost"), "product_id", "left")
          .join(S.line_returns(returns, rate).select("line_id", "refunds_usd"), "line_id", "left")
          .withColumn("cogs", S.manufacturing_cost() + S.processing_cost()))
    g = sl.groupBy(F.coalesce("collection", F.lit("No collection")).alias("collection")).agg(
        F.sum("quantity").cast("bigint").alias("units"), F.sum("sales_usd").alias("net_usd"),
        F.coalesce(F.sum("refunds_usd"), F.lit(0.0)).alias("refunds_usd"),
        F.sum("cogs").alias("cogs_usd"),
        ((F.datediff(F.max("ship_date"), F.min("ship_date")) / 7).cast("int") + 1).alias("weeks"))
    return g.withColumns({
        "mean_weekly_units": F.col("units") / F.col("weeks"),
        "asp": C.ratio("net_usd", "units"),
        "margin": C.ratio(F.col("net_usd") - F.col("refunds_usd") - F.col("cogs_usd"),
                          F.col("net_usd") - F.col("refunds_usd"))})


def make_time_curve(orders: DataFrame, lines: DataFrame, shipments: DataFrame) -> DataFrame:
    """Median order-to-ship days per product and month, against the previous month's units
    (cuts 25, 50) and the units made before the month (cuts 0, 10, 25, 50)."""
    sl = (S.sold_lines(orders, lines).filter("confirmed")
          .join(S.order_ship_dates(shipments), "order_id")
          .withColumn("days", F.datediff("ship_date", "order_date"))
          .withColumn("month", F.to_date(F.date_trunc("month", "order_date"))))
    g = sl.groupBy("product_id", "month").agg(
        F.median("days").cast("double").alias("median_days"),
        F.sum("quantity").cast("bigint").alias("units"))
    prev = g.select("product_id", F.add_months("month", 1).alias("month"),
                    F.col("units").alias("prev_units"))
    w = Window.partitionBy("product_id").orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    j = g.join(prev, ["product_id", "month"], "left") \
        .withColumn("made_before", F.coalesce(F.sum("units").over(w), F.lit(0)))
    pu = F.coalesce("prev_units", F.lit(0))
    mb = F.col("made_before")
    return j.withColumns({
        "prev_units_band": F.when(pu < 25, "<25").when(pu <= 50, "25-50").otherwise(">50"),
        "made_before_band": F.when(mb == 0, "0").when(mb <= 10, "1-10").when(mb <= 25, "11-25")
        .when(mb <= 50, "26-50").otherwise(">50")})


def colour_sales(orders: DataFrame, lines: DataFrame, k: int = 10,
                 rate: float = config.AUD_TO_USD) -> DataFrame:
    """Confirmed lines, units and USD sales per colour (trimmed, lower case; missing
    as 'unknown'). The k colours on most lines keep their name (ties by name), the
    rest fold into 'Other'; share is each row's part of all lines."""
    colour = F.coalesce(F.nullif(F.lower(F.trim("color")), F.lit("")), F.lit("unknown"))
    sl = S.sold_lines(orders, lines, rate=rate).filter("confirmed").withColumn("colour", colour)
    g = sl.groupBy("colour").agg(F.count(F.lit(1)).alias("lines"),
                                 F.sum("quantity").cast("bigint").alias("units"),
                                 F.sum("value_usd").alias("sales_usd"))
    folded = R.top_k_other(g, "colour", ["lines", "units", "sales_usd"], k, "Other")
    return R.share_of_total(folded, "lines").select("colour", "lines", "units", "sales_usd", "share")


def collection_sales_by_year(orders: DataFrame, lines: DataFrame, products: DataFrame,
                             k: int = 10, rate: float = config.AUD_TO_USD) -> DataFrame:
    """The k collections with most confirmed USD sales overall, split by order year,
    with the launch year taken from the collection name ('YYYY - Name')."""
    sl = (S.sold_lines(orders, lines, rate=rate).filter("confirmed")
          .join(products.select("product_id", "collection"), "product_id")
          .filter(F.col("collection").isNotNull())
          .select("collection", F.year("order_date").alias("year"),
                  F.col("value_usd").alias("sales_usd")))
    d = R.top_k_drilldown(sl, "collection", "sales_usd", k, ["year"])
    return d.select("collection", F.substring("collection", 1, 4).try_cast("int").alias("launch_year"),
                    "year", "sales_usd")


def customization_trend_weekly(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Per year and 7-day week block: confirmed units, physically customized units and
    their share, labelled by the week's last order date."""
    sl = S.sold_lines(orders, lines).filter("confirmed")
    g = sl.groupBy(F.year("order_date").alias("year"), C.week_block("order_date").alias("week")).agg(
        F.max("order_date").alias("week_end"),
        F.sum("quantity").cast("bigint").alias("units"),
        F.sum(F.when(F.col("customized"), F.col("quantity")).otherwise(0)).cast("bigint")
        .alias("customized_units"))
    return g.withColumn("share", C.ratio("customized_units", "units"))


def dormant_products(products: DataFrame, orders: DataFrame, lines: DataFrame,
                     as_of: dt.date = config.DEFAULT_AS_OF, idle_days: int = 90) -> DataFrame:
    """Products live on as_of with no sale since as_of - idle_days: their last sale
    date (null if never sold) and the days since it."""
    last = (lines.select("order_id", "product_id")
            .join(S.sold_orders(orders).select("order_id", "order_date"), "order_id")
            .groupBy("product_id").agg(F.max("order_date").alias("last_sale")))
    cutoff = F.lit(as_of - dt.timedelta(days=idle_days))
    live = products.filter(is_live(products, as_of)).select("product_id", "style_number")
    return (live.join(last, "product_id", "left")
            .filter(F.col("last_sale").isNull() | (F.col("last_sale") < cutoff))
            .select("product_id", "style_number", "last_sale",
                    F.datediff(F.lit(as_of), "last_sale").alias("idle_days")))


def customization_margin_yearly(orders: DataFrame, lines: DataFrame, products: DataFrame,
                                rate: float = config.AUD_TO_USD) -> DataFrame:
    """Per order year, customized against plain confirmed lines: lines, units, gross
    USD, cost (manufacturing, else the default, plus card processing, per line) and
    the margin (gross - cost) / gross."""
    sl = (S.sold_lines(orders, lines, rate=rate).filter("confirmed")
          .join(products.select("product_id", "unit_cost"), "product_id", "left")
          .withColumn("cost", S.manufacturing_cost() + S.processing_cost()))
    kind = F.when(F.col("customized"), F.lit("Customized")).otherwise(F.lit("Plain"))
    g = sl.groupBy(F.year("order_date").alias("year"), kind.alias("kind")).agg(
        F.count(F.lit(1)).alias("lines"), F.sum("quantity").cast("bigint").alias("units"),
        F.sum("gross_usd").alias("gross_usd"), F.sum("cost").alias("cost_usd"))
    return g.withColumn("margin", C.ratio(F.col("gross_usd") - F.col("cost_usd"), "gross_usd"))


def ship_time_histogram(orders: DataFrame, shipments: DataFrame, width: int = 7) -> DataFrame:
    """Confirmed shipped orders per bin of days from order date to ship date (bins of
    ``width`` days), with each bin's share and the cumulative share."""
    o = (S.sold_orders(orders).filter("confirmed").select("order_id", "order_date")
         .join(S.order_ship_dates(shipments), "order_id")
         .withColumn("days", F.datediff("ship_date", "order_date")))
    return R.histogram(o, "days", width, "orders").select(
        F.col("bin").alias("days_from"), "orders", "share", "cumulative_share")


# Material roles of a product's bill of materials, in statement order.
MATERIAL_ROLES = ("main", "lining", "contrast", "trim")


def _has_role(role: str):
    return lambda x: x["role"] == F.lit(role)


def product_fabrics(products: DataFrame) -> DataFrame:
    """Per product, each material role's fabrics (in list order, comma-joined, null
    when none is named) and metres per unit (summed, missing usage as 0).

    Worked out per row with array functions on the materials list, so it needs
    no shuffle."""
    out = [F.col("product_id")]
    for role in MATERIAL_ROLES:
        mats = F.filter("materials", _has_role(role))
        fabrics = F.nullif(F.array_join(F.transform(mats, lambda x: x["fabric"]), ", "), F.lit(""))
        metres = F.aggregate(mats, F.lit(0.0), lambda acc, x: acc + F.coalesce(x["usage_m"], F.lit(0.0)))
        out += [fabrics.alias(f"{role}_fabric"), metres.alias(f"{role}_m")]
    return products.select(*out)


def catalog_launches(products: DataFrame, start: dt.date = dt.date(2018, 1, 1),
                     end: dt.date = dt.date(2018, 6, 30)) -> DataFrame:
    """Products first available between start and end (inclusive, by date): style,
    name, collection, factory, cost, length tag and fabrics per material role."""
    day = F.to_date("available_on")
    launched = products.filter(day.between(F.lit(start), F.lit(end)))
    tags = S.product_length_tags(launched).select("product_id", "length", "length_class")
    return (launched.select("product_id", "style_number", "name", "collection", "factory_name",
                            "unit_cost", day.alias("available_on"))
            .join(tags, "product_id").join(product_fabrics(launched), "product_id"))


def units_by_size_height(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Confirmed lines and units per height and size (values outside the allowed
    levels as 'Unknown'), with each cell's share of all units and the size's US
    number for ordering."""
    label, us = S.normalize_size()
    sl = S.sold_lines(orders, lines).filter("confirmed")
    g = sl.groupBy(F.coalesce(S.normalize_height(), F.lit("Unknown")).alias("height"),
                   F.coalesce(label, F.lit("Unknown")).alias("size"), us.alias("us_size")).agg(
        F.count(F.lit(1)).alias("lines"), F.sum("quantity").cast("bigint").alias("units"))
    return R.share_of_total(g, "units")


def units_by_length_year(orders: DataFrame, lines: DataFrame, products: DataFrame) -> DataFrame:
    """Confirmed units per order year and product length tag ('Not Specified' when the
    product has none), with the tag's share of the year's units."""
    tags = S.product_length_tags(products).select("product_id", "length")
    sl = S.sold_lines(orders, lines).filter("confirmed").join(tags, "product_id", "left")
    g = sl.groupBy(F.year("order_date").alias("year"),
                   F.coalesce("length", F.lit("Not Specified")).alias("length")).agg(
        F.sum("quantity").cast("bigint").alias("units"))
    return R.share_of_total(g, "units", ["year"])


def customization_option_counts(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Confirmed lines carrying customization ids, per number of distinct ids on the
    line: lines, share and cumulative share."""
    conf = S.sold_orders(orders).filter("confirmed").select("order_id")
    n = F.size(C.customization_ids("customization_value_ids"))
    sl = (lines.join(conf, "order_id", "left_semi").select(n.alias("options"))
          .filter(F.col("options") > 0))
    return R.histogram(sl, "options", 1, "lines").select(
        F.col("bin").alias("options"), "lines", "share", "cumulative_share")


def style_profitability(orders: DataFrame, lines: DataFrame, products: DataFrame, shipments: DataFrame,
                        returns: DataFrame, rate: float = config.AUD_TO_USD, kept_if_requested: float = 0.1) -> DataFrame:
    """Per style: sales, days to ship, and the margin after costs and expected returns, as a share and per unit.

    A line with a return request keeps ``kept_if_requested`` of its sales.
    """
    style = F.upper(F.trim("style_number"))
    requested = CU.requested_lines(returns).withColumn("requested", F.lit(True))
    sl = (S.sold_lines(orders, lines, rate=rate).filter(F.col("confirmed") & (F.col("sales_usd") > 0))
          .join(products.filter(style.isNotNull()).select("product_id", style.alias("style"), "unit_cost"), "product_id")
          .join(S.order_ship_dates(shipments), "order_id", "left").join(requested, "line_id", "left"))
    cost = S.manufacturing_cost() + S.processing_cost() + config.PACKAGING_COST
    kept = F.when(F.col("requested"), F.col("sales_usd") * kept_if_requested).otherwise(F.col("sales_usd"))
    g = sl.groupBy("style").agg(
        F.sum("quantity").cast("bigint").alias("units"), F.sum("sales_usd").alias("sales_usd"),
        F.sum(kept).alias("kept"), F.sum(cost).alias("cost"),
        F.avg(F.datediff("ship_date", "order_date")).alias("days_to_ship"))
    margin = F.col("kept") - F.col("cost")
    return g.select("style", "units", "sales_usd", C.ratio(margin, "kept").alias("margin_share"),
                    C.ratio(margin, "units").alias("unit_margin_usd"), "days_to_ship")


def daily_sales_split(orders: DataFrame, lines: DataFrame, products: DataFrame, shipments: DataFrame, returns: DataFrame,
                      rate: float = config.AUD_TO_USD) -> DataFrame:
    """Units and USD sales per day, once by what became of the lines and once by style.

    Lines are added up per day, product and status before the products' styles are looked up.
    """
    returned = lines.join(S.line_returns(returns, rate).select("line_id", "requested", "refunded"), "line_id", "left")
    sold = (S.sold_lines(orders, returned, rate=rate, keep=("requested", "refunded"))
            .join(S.order_ship_dates(shipments), "order_id", "left"))
    status = C.classify([(F.col("state") == "canceled", "Canceled"), (F.col("refunded"), "Returned"),
                         (F.col("requested"), "Refund Requested"), (F.col("ship_date").isNotNull(), "Shipped")], "Paid")
    sums = [F.sum("units").cast("bigint").alias("units"), F.sum("sales_usd").alias("sales_usd")]
    daily = (sold.groupBy("order_date", "product_id", status.alias("status"))
             .agg(F.sum("quantity").alias("units"), F.sum("sales_usd").alias("sales_usd"))
             .join(products.select("product_id", F.upper(F.trim("style_number")).alias("style")), "product_id", "left"))
    both = F.array(F.struct(F.lit("status").alias("dimension"), F.col("status").alias("value")),
                   F.struct(F.lit("style").alias("dimension"), F.coalesce("style", F.lit("Unknown")).alias("value")))
    return daily.select("order_date", "units", "sales_usd", F.inline(both)).groupBy("order_date", "dimension", "value").agg(*sums)


def custom_colour_rate(orders: DataFrame, lines: DataFrame,
                       custom_colours: Sequence[str] = ("sage", "dusty blue", "lilac", "mocha")) -> DataFrame:
    """The value of paid and shipped lines in colours dyed to order, per month and currency, and its share."""
    shipped = orders.filter(F.col("completed_at").isNotNull() & (F.col("state") == "complete") & (F.col("payment_state") == "paid")
                            & (F.col("shipment_state") == "shipped"))
    shipped = shipped.select("order_id", C.year_month(F.to_date("completed_at")).alias("month"), "currency")
    custom = F.lower(F.trim("color")).isin(*[c.strip().lower() for c in custom_colours])
    value = F.col("price") * F.col("quantity")
    money = lambda column: F.coalesce(F.sum(column), F.lit(0)).cast("decimal(38,4)")
    return (lines.select("order_id", "color", "price", "quantity").join(shipped, "order_id").groupBy("month", "currency")
            .agg(money(value).alias("value"), money(F.when(custom, value)).alias("custom_value"))
            .withColumn("rate", C.ratio("custom_value", "value")))


def customization_revenue(orders: DataFrame, lines: DataFrame, price=lambda option: 5 * (option % 4),
                          rate: float = config.AUD_TO_USD) -> DataFrame:
    """Per month: lines with paid, only free, or no customization, what was charged for it, and their sales.

    ``price`` gives the price of a customization option, a column, in the currency of the order.
    """
    bought = orders.filter(C.is_purchased()).select(
        "order_id", C.year_month(C.local_date("completed_at")).alias("month"), F.col("currency").alias("order_currency"))
    prices = F.transform(F.coalesce(C.customization_ids("customization_value_ids"), F.array().cast("array<bigint>")), price)
    kind = C.classify([(F.exists(prices, lambda p: p > 0), "Paid"), (F.size(prices) > 0, "Free")], "None")
    extras = F.aggregate(prices, F.lit(0).cast("bigint"), lambda total, p: total + p)
    sums = lines.join(bought, "order_id").groupBy("month", kind.alias("kind")).agg(
        F.count(F.lit(1)).alias("lines"), F.sum(C.usd(extras, "order_currency", rate)).alias("extras_usd"),
        F.sum(C.usd(F.col("price") * F.col("quantity"), "order_currency", rate)).alias("sales_usd"))
    return R.share_of_total(sums, "lines", ["month"]).select("month", "kind", "lines", "share", "extras_usd", "sales_usd")
