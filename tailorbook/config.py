"""Business constants shared by every operator.

The defaults are the shop's published reporting rules; each operator takes the
ones it needs as keyword arguments so a caller can override them.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

# Order states that count as a sale (the order was placed and paid for).
SOLD_STATES = ("complete", "canceled", "awaiting_return", "returned")
# Order states that count as a purchase for marketing (a sale not canceled).
PURCHASED_STATES = ("complete", "awaiting_return", "returned")

# Cart step of each order state, for funnels and touch points.
CART_STEPS = {
    "cart": "Cart",
    "address": "Checkout",
    "payment": "Checkout",
    "confirm": "Checkout",
    "canceled": "Checkout",
    "resumed": "Checkout",
    "complete": "Purchase",
    "awaiting_return": "Purchase",
    "returned": "Purchase",
}
FUNNEL_STEPS = ("Cart", "Checkout", "Purchase")

# Fixed conversion rate of Australian dollars to US dollars for reporting,
# and the slightly different one the cart report uses.
AUD_TO_USD = 0.74
CART_AUD_TO_USD = 0.75

# Business time zone: an order's date is its completion time seen from here.
BUSINESS_ZONE = "America/Los_Angeles"

# Line cost rules: missing manufacturing cost, card processing fee and
# packaging per line, all USD.
DEFAULT_UNIT_COST = 70.0
PROCESSING_RATE = 0.029
PROCESSING_FIXED = 0.30
PACKAGING_COST = 2.50

# Share of requested returns expected to be refunded, used where refunds
# have not settled yet.
EXPECTED_REFUND_SHARE = 0.9
RECENT_REFUND_SHARE = 0.65

# Length tags among product taxons, shortest first; the first three are
# short lengths, the last four long ones.
LENGTH_TAGS = ("mini", "knee", "petti", "midi", "ankle", "maxi", "long")
SHORT_LENGTHS = ("mini", "knee", "petti")
LONG_LENGTHS = ("midi", "ankle", "maxi", "long")

# Allowed heights, and the US sizes that make up the allowed size labels
# 'US<n>/AU<n+4>'.
HEIGHTS = ("petite", "standard", "tall")
US_SIZES = tuple(range(0, 23, 2))

# Return reasons that mean "no reason given" (compared lower-cased), and
# long reasons shortened for reports.
NO_REASON_PLACEHOLDERS = ("n/a", "na", "none", "no reason", "other")
REASON_ALIASES = {
    "Poor quality or faulty": "Poor quality",
    "Looks different to image shown on the website": "Looks different",
}

# Purchase-occasion cohort rules over lower-cased UTM text; first match wins.
TOUCH_COHORT_RULES = (
    ("Prom", ("formal", "prom")),
    ("Bridesmaid", ("bridal party", "bridal_party", "bridesmaid")),
    ("Contemporary", ("contemporary", "cocktail", "wedding guest", "wedding_guest")),
    ("Bridal", ("wedding", "bridal")),
)
# The three cohorts used for style clustering, with their keyword rules.
STYLE_COHORT_RULES = (
    ("Prom", ("formal", "prom")),
    ("Contemporary", ("contemporary", "cocktail", "wedding guest")),
    ("Bridal", ("wedding", "bridal")),
)

# The fifteen '_'-separated parts of an ad name, in order.
AD_NAME_PARTS = (
    "cohort", "country", "region", "age", "target", "device_type",
    "creative_type", "creative_strategy", "theme", "ad_format", "pic_source",
    "copy_type", "landing_page", "product_category", "products",
)

DEFAULT_AS_OF = dt.date(2019, 1, 1)


@dataclass(frozen=True)
class Settings:
    """One bundle of the reporting rules, for jobs that need several."""

    as_of: dt.date = DEFAULT_AS_OF
    aud_to_usd: float = AUD_TO_USD
    zone: str = BUSINESS_ZONE
    default_unit_cost: float = DEFAULT_UNIT_COST
    estimate_from: str = "2018-11"
    since: dt.date = dt.date(2018, 1, 1)
    extra: dict = field(default_factory=dict)
