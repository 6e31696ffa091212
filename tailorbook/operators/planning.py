"""The group-planning app: its members' purchases, boards and conversations."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tailorbook import config
from tailorbook.functions import columns as C
from tailorbook.operators import customers as CU
from tailorbook.operators import relational as R


def signup_to_purchase(app_users: DataFrame, orders: DataFrame) -> DataFrame:
    """Customers per range of days from their sign-up to their first order, and each range's share.

    Who had ordered before signing up doesn't count.
    """
    joined = (app_users.select(C.customer_key("email").alias("customer"), C.local_date("created_at").alias("joined"))
              .filter(F.col("customer").isNotNull()).groupBy("customer").agg(F.min("joined").alias("joined")))
    days = F.datediff("first_order_date", "joined")
    label = (F.when(days == 0, "Same Day").when(days <= 7, "1 - 7 Days").when(days <= 14, "8 - 14 Days")
             .when(days <= 30, "15 - 30 Days").otherwise("30+ Days"))
    counts = (joined.join(CU.first_orders(orders), "customer").filter(days >= 0)
              .groupBy(label.alias("days_range")).agg(F.count(F.lit(1)).alias("customers")))
    return R.share_of_total(counts, "customers")


def member_sales_mix(app_users: DataFrame, orders: DataFrame, lines: DataFrame, products: DataFrame,
                     rate: float = config.AUD_TO_USD) -> DataFrame:
    """Units and sales per collection of members' orders since they signed up, beside all other orders."""
    members = app_users.filter(F.col("user_id").isNotNull()).groupBy("user_id").agg(
        F.min(F.to_date("created_at")).alias("joined"))
    bought = orders.filter(C.is_purchased()).select(
        "order_id", "user_id", F.col("currency").alias("order_currency"), F.to_date("completed_at").alias("day"))
    buyer = F.when(F.col("day") >= F.col("joined"), "Member").otherwise("Other")
    bought = R.join_per_key(bought, members, "user_id", "order_id").select(
        "order_id", "order_currency", buyer.alias("buyer"))
    sold = (lines.select("order_id", "product_id", "quantity", "price").join(bought, "order_id")
            .join(products.select("product_id", "collection"), "product_id", "left"))
    mix = sold.groupBy("buyer", F.coalesce("collection", F.lit("No collection")).alias("collection")).agg(
        F.sum("quantity").cast("bigint").alias("units"),
        F.sum(C.usd_decimal(F.col("price") * F.col("quantity"), "order_currency", rate)).cast("double").alias("sales_usd"))
    return mix.withColumn("share", C.ratio(
        "sales_usd", F.sum("sales_usd").over(R.Window.partitionBy("buyer"))))


def chat_transcripts(messages: DataFrame, keywords: Sequence[str] = ("fabric", "swatch")) -> DataFrame:
    """Whole conversations of the boards on which a customer's message contains a keyword, in reading order."""
    simple = messages.filter(F.col("message_type") == "simple")
    body = F.lower("body")
    asked = F.lit(False)
    for word in keywords:
        asked = asked | body.contains(word.lower())
    boards = simple.filter(F.col("user_id").isNotNull() & asked).select("board_id").distinct()
    found = simple.join(boards, "board_id", "left_semi").select("board_id", "message_id", "author", "body", "created_at")
    return R.ordered_positions(found, ["board_id"], ["created_at", "message_id"]).select(
        "board_id", "position", "message_id", "author", "body", "created_at")


def board_engagement(boards: DataFrame, messages: DataFrame, app_users: DataFrame) -> DataFrame:
    """Per board: saved dresses, people invited, accepted and signed up, and its members' messages.

    A person invited twice counts once, and so does a dress saved by several members.
    """
    guests = (boards.select("board_id", F.inline("invitations"))
              .select("board_id", C.customer_key("email").alias("guest"), (F.col("state") == "accepted").alias("accepted"))
              .filter(F.col("guest").isNotNull())
              .groupBy("board_id", "guest").agg(F.bool_or("accepted").alias("accepted")))
    accounts = app_users.select(C.customer_key("email").alias("guest")).distinct().withColumn("member", F.lit(True))
    invited = guests.join(accounts, "guest", "left").groupBy("board_id").agg(
        F.count(F.lit(1)).alias("invited"), F.count_if("accepted").alias("accepted"),
        F.count_if("member").alias("signed_up"))
    talk = messages.filter(F.col("user_id").isNotNull()).groupBy("board_id").agg(
        F.count(F.lit(1)).alias("member_messages"), F.max("created_at").alias("last_message_at"))
    saved = F.size(F.array_distinct(F.coalesce("items.product_id", F.array().cast("array<bigint>"))))
    out = boards.select("board_id", "owner_id", "event_date", "created_at", saved.alias("saved_dresses"))
    return (out.join(invited, "board_id", "left").join(talk, "board_id", "left")
            .fillna(0, ["invited", "accepted", "signed_up", "member_messages"]))


def event_lead_times(boards: DataFrame, app_users: DataFrame, orders: DataFrame) -> DataFrame:
    """Deciles and means of three spans in whole days per board, for timing campaigns.

    ``purchase_to_event``: from the owner's first order to the party; ``board_to_first_item`` and
    ``board_to_last_item``: from creating the board to the first and last dress saved. Boards that lack one of the
    dates are out of that span; a party may lie before the first order.
    """
    first = (orders.filter(C.is_purchased()).groupBy(C.customer_key("email").alias("customer"))
             .agg(F.to_date(F.min("completed_at")).alias("first_order")))
    owners = (app_users.select(F.col("user_id").alias("owner_id"), C.customer_key("email").alias("customer"))
              .join(first, "customer").groupBy("owner_id").agg(F.min("first_order").alias("first_order")))
    made, saved = F.to_date("created_at"), F.col("items.created_at")
    spans = (R.join_per_key(boards.select("board_id", "owner_id", "event_date", "created_at", "items"), owners, "owner_id", "board_id")
             .select(F.inline(F.array(*[F.struct(F.lit(name).alias("measure"), days.alias("days")) for name, days in (
                 ("purchase_to_event", F.datediff("event_date", "first_order")),
                 ("board_to_first_item", F.datediff(F.to_date(F.array_min(saved)), made)),
                 ("board_to_last_item", F.datediff(F.to_date(F.array_max(saved)), made)))]))))
    return R.percentiles(spans, ["measure"], "days", range(0, 101, 10)).select(
        "measure", "percent", "days", F.col("rows").alias("boards"), F.col("mean").alias("mean_days"))


def chat_engagement(messages: DataFrame, app_users: DataFrame, orders: DataFrame,
                    excluded_users: Sequence[int] = ()) -> DataFrame:
    """Boards by how many people wrote on them, and how many members and buyers ever wrote.

    Only people's own messages count: not those of bots and stylists, nor of ``excluded_users`` such as staff. Each
    member is flagged once as a writer and a buyer, and both groups are counted from these flags.
    """
    own = messages.filter((F.col("message_type") == "simple") & F.col("user_id").isNotNull())
    if excluded_users:
        own = own.filter(~F.col("user_id").isin(*excluded_users))
    wrote = own.groupBy("board_id", "user_id").agg(F.count(F.lit(1)).alias("messages"))
    people = F.col("people")
    boards = (wrote.groupBy("board_id").agg(F.count(F.lit(1)).alias("people"), F.sum("messages").alias("messages"))
              .groupBy(F.lit("boards").alias("section"), F.when(people >= 3, "3+").otherwise(people.cast("string")).alias("label"))
              .agg(F.count(F.lit(1)).alias("number"), F.avg("messages").alias("mean_messages")))
    flag = lambda df, name: df.select("user_id").distinct().withColumn(name, F.lit(True))
    members = (app_users.filter(F.col("user_id").isNotNull()).select("user_id").distinct()
               .join(flag(wrote, "chatted"), "user_id", "left").join(flag(orders.filter(C.is_purchased()), "buyer"), "user_id", "left"))
    groups = F.when(F.col("buyer"), F.array(F.lit("members"), F.lit("buyers"))).otherwise(F.array(F.lit("members")))
    users = (members.select(F.explode(groups).alias("section"), F.when(F.col("chatted"), "chatted").otherwise("silent").alias("label"))
             .groupBy("section", "label").agg(F.count(F.lit(1)).alias("number"), F.lit(None).cast("double").alias("mean_messages")))
    return R.share_of_total(boards.unionByName(users), "number", ["section"]).select(
        "section", "label", "number", "share", "mean_messages")


def signups_timeline(app_users: DataFrame, orders: DataFrame, grain: str = "day") -> DataFrame:
    """Sign-ups per ``day`` or ``hour`` without gaps, and how many of these people bought at or after signing up.

    A person's last order tells whether they bought, so each person meets one row of orders.
    """
    if grain not in ("day", "hour"):
        raise ValueError(f"grain must be day or hour, not {grain!r}")
    start = F.to_date("created_at").cast("timestamp_ntz")
    if grain == "hour":
        start = start + F.make_dt_interval(F.lit(0), F.hour("created_at"))
    last = orders.filter(C.is_purchased() & F.col("user_id").isNotNull()).groupBy("user_id").agg(F.max("completed_at").alias("last_order"))
    counts = (app_users.select("user_id", "created_at", "signup_step", start.alias("period")).join(last, "user_id", "left")
              .groupBy("period").agg(
                  F.count(F.lit(1)).alias("signups"), F.count_if(F.col("signup_step") == "completed").alias("completed"),
                  F.count_if(F.col("last_order") >= F.col("created_at")).alias("buyers")))
    step = F.expr(f"interval 1 {grain}")
    periods = app_users.select(start.alias("period")).agg(F.min("period").alias("a"), F.max("period").alias("b")).select(
        F.explode(F.sequence("a", "b", step)).alias("period"))
    upto = R.Window.orderBy("period").rowsBetween(R.Window.unboundedPreceding, 0)  # one row per period of the calendar
    return periods.join(counts, "period", "left").fillna(0, ["signups", "completed", "buyers"]).select(
        "period", "signups", "completed", "buyers", F.sum("signups").over(upto).alias("total_signups"),
        C.ratio("buyers", "signups").alias("buyer_share"))


def board_activity(boards: DataFrame, app_users: DataFrame, roles: Sequence[str] = ("bridesmaid", "maid of honor")) -> DataFrame:
    """Per day: the boards created, the people on them, and the dresses saved to them.

    A person is an e-mail and counts once a day, be it on several boards, invited twice, or owner and guest. Owners and
    guests are brought to one row per day and person, which carries a flag for each way to count them.
    """
    day = F.to_date("created_at").alias("date")
    per_owner = boards.groupBy(day, "owner_id").agg(
        F.count(F.lit(1)).alias("boards"), F.sum(F.coalesce(F.size("items"), F.lit(0))).alias("items"))
    accounts = app_users.select("user_id", C.customer_key("email").alias("person"))
    owners = per_owner.select("date", F.col("owner_id").alias("user_id")).join(accounts, "user_id").select(
        "date", "person", F.lit(True).alias("owner"), F.lit(False).alias("guest"), F.lit(False).alias("attendant"))
    attends = F.coalesce(F.lower("role").isin(*roles), F.lit(False))
    guests = (boards.select(day, F.inline("invitations")).filter(F.col("state") == "accepted")
              .select("date", C.customer_key("email").alias("person"), F.lit(False).alias("owner"), F.lit(True).alias("guest"),
                      attends.alias("attendant")))
    people = (owners.union(guests).filter(F.col("person").isNotNull()).groupBy("date", "person")
              .agg(*[F.bool_or(c).alias(c) for c in ("owner", "guest", "attendant")])
              .join(accounts.select("person").distinct().withColumn("account", F.lit(True)), "person", "left"))
    found = people.filter("guest").groupBy("date").agg(
        F.count(F.lit(1)).alias("guests"), F.count_if("attendant").alias("attendants"), F.count_if("account").alias("registered"),
        F.count_if(~F.col("owner")).alias("others"))
    counts = ["guests", "attendants", "registered", "others"]
    return (per_owner.groupBy("date").agg(F.sum("boards").alias("boards"), F.count(F.lit(1)).alias("owners"), F.sum("items").alias("items"))
            .join(found, "date", "left").fillna(0, counts)
            .select("date", "boards", "owners", "guests", "attendants", "registered", (F.col("owners") + F.col("others")).alias("people"), "items"))
