"""Weekly fabric models that know the season: a forecast of the coming year, and whether the season helps at all.

Units are added up per product and week before products turn into fabrics, so a best-selling product is one row a
week. Only the sums that least squares needs reach the driver.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tailorbook import config
from tailorbook.functions import columns as C
from tailorbook.operators import forecasting as FC
from tailorbook.operators import relational as R
from tailorbook.sources import publish


def weekly_product_units(orders: DataFrame, lines: DataFrame, before: dt.date | None = None) -> DataFrame:
    """(product_id, year, week, units) of purchased lines, up to the day before ``before``."""
    bought = orders.filter(C.is_purchased()).select("order_id", C.local_date("completed_at").alias("day"))
    if before is not None:
        bought = bought.filter(F.col("day") < F.lit(before))
    return (lines.select("order_id", "product_id", "quantity").join(bought, "order_id")
            .groupBy("product_id", F.year("day").alias("year"), C.week_block("day").alias("week"))
            .agg(F.sum("quantity").alias("units")))


def weekly_metres(units: DataFrame, products: DataFrame) -> DataFrame:
    """(fabric, year, week, metres) from units per product and week and the products' materials."""
    materials = (products.select("product_id", F.inline("materials")).filter(F.col("fabric").isNotNull())
                 .select("product_id", F.upper(F.trim("fabric")).alias("fabric"), "usage_m"))
    return (units.join(materials, "product_id").groupBy("fabric", "year", "week")
            .agg(F.sum(F.col("units") * F.col("usage_m")).alias("metres")).filter(F.col("metres").isNotNull()))


def weekly_season(units: DataFrame) -> DataFrame:
    """(week, d): a week's mean units over the years that sell in it, over the mean of all weeks with sales."""
    weeks = units.groupBy("year", "week").agg(F.sum("units").alias("units"))
    overall = F.avg("units").over(Window.partitionBy())  # one row per week of the calendar
    return (weeks.withColumn("overall", overall).groupBy("week")
            .agg((F.avg("units") / F.first("overall")).alias("d")))


def weekly_zscores(units: DataFrame) -> DataFrame:
    """(week, z): how many standard deviations a week's units lie above its year's mean, on average over the years.

    Years of one week, or whose weeks all sell the same, say nothing about the season and are left out.
    """
    weeks = units.groupBy("year", "week").agg(F.sum("units").alias("units"))
    year = Window.partitionBy("year")
    z = F.try_divide(F.col("units") - F.avg("units").over(year), F.nullif(F.stddev_samp("units").over(year), F.lit(0.0)))
    return weeks.withColumn("z", z).filter(F.col("z").isNotNull()).groupBy("week").agg(F.avg("z").alias("z"))


TERMS = ["one", "y", "yd"]


def fabric_forecast_next_year(orders: DataFrame, lines: DataFrame, products: DataFrame,
                              as_of: dt.date = config.DEFAULT_AS_OF, level: float = 0.99,
                              min_year_metres: float = 500.0) -> DataFrame:
    """The metres of each fabric needed in every week of the year from ``as_of`` on, with an interval for the mean.

    A pooled least-squares fit of a week's metres on those of the same week a year earlier (y) and on y times the
    week's season. Left out are fabrics that never pass ``min_year_metres`` in a year, the rest of the month of
    ``as_of``, which is bought already, and weeks whose interval reaches zero.
    """
    spark = orders.sparkSession
    units = publish.stage(weekly_product_units(orders, lines, as_of))
    metres = weekly_metres(units, products)
    large = (metres.groupBy("fabric", "year").agg(F.sum("metres").alias("sum")).filter(F.col("sum") > min_year_metres)
             .select("fabric").distinct())
    metres = publish.stage(metres.join(large, "fabric", "left_semi"))
    year_later = metres.select("fabric", (F.col("year") + 1).alias("year"), "week", F.col("metres").alias("y"))
    known = year_later.join(weekly_season(units), "week").withColumns({"one": F.lit(1.0), "yd": F.col("y") * F.col("d")})
    fitted = FC.ols(metres.join(known, ["fabric", "year", "week"]), "metres", TERMS)
    schema = "fabric string, year int, week int, forecast double, lower double, upper double"
    if fitted is None:
        return spark.createDataFrame([], schema)
    beta, inverse, variance, n = fitted
    t = FC.t_quantile(0.5 + level / 2, max(n - len(TERMS), 1), spark)
    day = F.col("day")
    weeks = (R.date_spine(spark, as_of, as_of + dt.timedelta(days=364))
             .filter((F.year(day) != as_of.year) | (F.month(day) != as_of.month))
             .select(F.year(day).alias("year"), C.week_block(day).alias("week")).distinct())
    fit = FC.linear_combination(beta, TERMS)
    half = F.lit(t * float(np.sqrt(variance))) * F.sqrt(F.greatest(FC.quadratic_form(inverse, TERMS), F.lit(0.0)))
    return (known.join(F.broadcast(weeks), ["year", "week"])
            .select("fabric", "year", "week", fit.alias("forecast"), (fit - half).alias("lower"), (fit + half).alias("upper"))
            .filter(F.col("lower") > 0))


def f_tail(f: float, free: int, left: int, spark) -> float:
    """P(F >= f) for the F distribution, however small, from the Commons Math library that Spark ships with."""
    beta = spark.sparkContext._jvm.org.apache.commons.math3.special.Beta
    return float(beta.regularizedBeta(left / (left + free * f), left / 2.0, free / 2.0))


def seasonal_model_test(orders: DataFrame, lines: DataFrame, products: DataFrame) -> DataFrame:
    """An F test of the one-lag weekly fabric model against the same model with the season's z-score.

    Both models are solved from one matrix of sums over the same rows; a second pass adds up their squared residuals,
    which subtracting large sums would blur. One row: n, rss_plain, rss_seasonal, f and p_value, the last two null if
    three rows or fewer remain or the seasonal model fits exactly.
    """
    spark = orders.sparkSession
    units = publish.stage(weekly_product_units(orders, lines))
    weeks = Window.partitionBy("fabric").orderBy("year", "week")  # one row per week of the calendar
    rows = publish.stage(
        weekly_metres(units, products).withColumn("p", F.lag("metres").over(weeks)).filter(F.col("p").isNotNull())
        .join(weekly_zscores(units), "week").select(F.lit(1.0).alias("one"), "p", "z", "metres"))
    terms = ["one", "p", "z"]
    n, _, products_of_terms, with_target = FC.moments(rows, "metres", terms)
    squares = []
    for size in (2, 3):
        beta, _ = FC.solve(products_of_terms[:size, :size], with_target[:size])
        squares.append(F.sum((F.col("metres") - FC.linear_combination(beta, terms[:size])) ** 2))
    plain, seasonal = (x or 0.0 for x in rows.agg(*squares).first())
    f = p = None
    if n > 3 and seasonal > 0:
        f = max(plain - seasonal, 0.0) * (n - 3) / seasonal
        p = f_tail(f, 1, n - 3, spark)
    return spark.createDataFrame([(n, plain, seasonal, f, p)],
                                 "n long, rss_plain double, rss_seasonal double, f double, p_value double")
