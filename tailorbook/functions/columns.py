"""Reusable column expressions for money, dates, customers and text."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from tailorbook import config


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_aud(currency: str | Column) -> Column:
    return F.coalesce(F.upper(F.trim(col(currency))) == F.lit("AUD"), F.lit(False))


def usd(amount: str | Column, currency: str | Column, rate: float = config.AUD_TO_USD) -> Column:
    """Amount in US dollars as a double: AUD times the fixed rate, others unchanged."""
    a = col(amount).cast("double")
    return F.when(is_aud(currency), a * F.lit(rate)).otherwise(a)


def usd_decimal(amount: str | Column, currency: str | Column,
                rate: float = config.AUD_TO_USD) -> Column:
    """Like :func:`usd` but keeps decimal arithmetic, for exact money sums."""
    a = col(amount)
    return F.when(is_aud(currency), a * F.lit(Decimal(str(rate)))).otherwise(a)


def local_date(ts: str | Column, zone: str = config.BUSINESS_ZONE) -> Column:
    """Date of a UTC wall-clock timestamp seen from the business time zone."""
    return F.to_date(F.convert_timezone(F.lit("UTC"), F.lit(zone), col(ts)))


def year_month(d: str | Column) -> Column:
    return F.date_format(col(d), "yyyy-MM")


def week_block(d: str | Column) -> Column:
    """7-day week counted from 1 January: days 1-7 are week 1, 365/366 is week 53."""
    return (F.floor((F.dayofyear(col(d)) - 1) / 7) + 1).cast("int")


def customer_key(email: str | Column) -> Column:
    """A customer is an e-mail, trimmed and lower-cased; empty means nobody."""
    return F.nullif(F.lower(F.trim(col(email))), F.lit(""))


def is_sold(state: str | Column = "state", completed_at: str | Column = "completed_at") -> Column:
    return col(completed_at).isNotNull() & col(state).isin(*config.SOLD_STATES)


def is_purchased(state: str | Column = "state",
                 completed_at: str | Column = "completed_at") -> Column:
    return col(completed_at).isNotNull() & col(state).isin(*config.PURCHASED_STATES)


def has_customization(ids_text: str | Column) -> Column:
    """A line is physically customized when its id list holds any digit 1-9."""
    return F.coalesce(col(ids_text).rlike("[1-9]"), F.lit(False))


def customization_ids(ids_text: str | Column) -> Column:
    """Every integer item of a YAML list such as '---\\n- 1023\\n- 2045\\n'."""
    found = F.regexp_extract_all(col(ids_text), F.lit(r"(?m)^\s*-\s*(\d+)\s*$"), 1)
    return F.array_distinct(F.transform(found, lambda x: x.try_cast("bigint")))


def source_label(utm_source: str | Column, empty_as: str | None = "direct") -> Column:
    s = F.nullif(F.lower(F.trim(col(utm_source))), F.lit(""))
    return s if empty_as is None else F.coalesce(s, F.lit(empty_as))


def sentence_case(text: str | Column) -> Column:
    t = col(text)
    return F.concat(F.upper(F.substring(t, 1, 1)), F.lower(F.substring(t, 2, 1 << 30)))


def cart_step(state: str | Column) -> Column:
    m = F.create_map(*[F.lit(x) for kv in config.CART_STEPS.items() for x in kv])
    return F.try_element_at(m, col(state))


def ratio(num: str | Column, den: str | Column) -> Column:
    """num / den as a double, null when the divisor is 0 or null."""
    return F.try_divide(col(num).cast("double"), F.nullif(col(den).cast("double"), F.lit(0.0)))


def days_between(later: str | Column, earlier: str | Column) -> Column:
    """Fractional days between two timestamps without a time zone, whatever the session's zone."""
    span = col(later) - col(earlier)
    part = lambda unit: F.extract(F.lit(unit), span)
    return part("DAY") + (part("HOUR") * 3600 + part("MINUTE") * 60 + part("SECOND").cast("double")) / F.lit(86400.0)


def keyword_label(text: Column, rules) -> Column:
    """First rule whose keywords occur in the text wins; null when none does."""
    out = None
    for label, words in rules:
        cond = None
        for w in words:
            c = F.contains(text, F.lit(w))
            cond = c if cond is None else (cond | c)
        out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
    return out


def utm_text(*cols: str | Column) -> Column:
    """UTM fields joined by spaces and lower-cased, nulls as empty text."""
    return F.lower(F.concat_ws(" ", *[F.coalesce(col(c), F.lit("")) for c in cols]))


def classify(rules, default=None) -> Column:
    """A label ladder: the first (condition, label) pair whose condition holds wins."""
    out = None
    for cond, label in rules:
        out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
    return out if default is None else out.otherwise(F.lit(default))


# Date layouts met in exports and typed-in fields, tried in this order: ISO,
# month-first with four- and two-digit years, day-first, compact.
DATE_FORMATS = ("yyyy-MM-dd", "M/d/yyyy", "M/d/yy", "d.M.yyyy", "yyyyMMdd")


def parse_dates(text: str | Column, formats=DATE_FORMATS) -> Column:
    """Date from text: the first layout that parses wins. A year below 100 (a
    two-digit year read by a four-digit layout) is taken as 2000 + year."""
    t = F.trim(col(text))
    d = F.coalesce(*[F.try_to_date(t, f) for f in formats])
    return F.when(F.year(d) < 100, F.add_months(d, 12 * 2000)).otherwise(d)
