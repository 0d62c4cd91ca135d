"""Game operators: packets and grabs joined to their money entries, payouts and volume.

Packets and grabs of ``[start - 1 h, end)`` are matched to entries of
``[start, end)``.  Every join is an equi-join on tenant plus a packet, grab or
user id, so a hot user never forms one hot join key: the keys include the
packet or grab id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from packetlake import codes
from packetlake.operators.ledger import money_sum, zero_money
from packetlake.operators.segments import TENANT, TENANT_DAY, TENANT_DAY_SEGMENT, segment_of
from packetlake.schemas import MONEY_SUM

PACKET_OUT = ["unique_id", "app_code", "owner_code", "id", "user_id", "chatg_id", "bill_id", "version", "money",
              "total", "type", "ip", "create_time"]
GRAB_OUT = ["unique_id", "app_code", "owner_code", "id", "user_id", "redb_id", "bill_id", "create_by", "money",
            "order", "create_time"]


def packet_details(packets: DataFrame, details: DataFrame, sender_types=codes.SENDER_ENTRY_TYPES) -> DataFrame:
    """Packets joined to their sender's settling entries, with the sender's flags; distinct.

    ``packets`` are stored packets of the window, ``details`` ledger details
    of the range.
    """
    entries = details.where(F.col("billt_id").isin(list(sender_types))).select(
        *TENANT, "user_id", F.col("biz_id").alias("id"), "is_real", "death_flag", "billt_id",
        F.col("money").alias("bill_money"), F.col("create_time").alias("bill_create_time"))
    return (
        packets.select(*[F.col(f"`{c}`") for c in PACKET_OUT])
        .join(entries, on=TENANT + ["user_id", "id"], how="inner")
        .select(*PACKET_OUT, "is_real", "death_flag", "billt_id", "bill_money", "bill_create_time")
        .distinct()
    )


def grab_details(packet_rows: DataFrame, grabs: DataFrame, details: DataFrame,
                 grabber_types=codes.GRABBER_ENTRY_TYPES) -> DataFrame:
    """Grabs of the packets joined to the grabber's settling entries; cross-segment pairs only.

    Kept where exactly one of sender and grabber is real.  The row is dated by
    the packet's time.  Equal rows count once, so two entries of equal type
    and money on one grab give one row.  The packet side is first reduced to
    one row per packet, since no sender-entry column reaches the output.
    """
    senders = packet_rows.select(
        *TENANT, F.col("id").alias("redb_id"), "type", F.col("is_real").alias("redb_is_real"),
        F.col("death_flag").alias("redb_death_flag"), F.col("money").alias("redb_money"),
        F.col("user_id").alias("redb_user_id"), F.col("create_time").alias("bill_create_time"),
    ).distinct()
    entries = details.where(F.col("billt_id").isin(list(grabber_types))).select(
        *TENANT, "user_id", F.col("biz_id").alias("id"), "is_real", "death_flag", "billt_id",
        F.col("biz_id").alias("biz_id"), F.col("money").alias("bill_money"),
        F.col("user_id").alias("bill_user_id"))
    return (
        grabs.select(*[F.col(f"`{c}`") for c in GRAB_OUT])
        .join(senders, on=TENANT + ["redb_id"], how="inner")
        .join(entries, on=TENANT + ["user_id", "id"], how="inner")
        .where(F.col("is_real") != F.col("redb_is_real"))
        .select(*GRAB_OUT, "is_real", "death_flag", "type", "redb_is_real", "redb_death_flag", "redb_money",
                "redb_user_id", "bill_create_time", "billt_id", "biz_id", "bill_money", "bill_user_id")
        .distinct()
    )


def _sum_when(cond: Column, value: Column) -> Column:
    return F.coalesce(money_sum(F.when(cond, value)), zero_money())


def _on_packet_day(rows: DataFrame) -> DataFrame:
    return rows.withColumn("create_date", F.to_date("bill_create_time"))


def bull_net_per_grab(grab_rows: DataFrame) -> DataFrame:
    """Net bull stake and settlement per grabber and grab, with the latest packet time."""
    rows = grab_rows.where((F.col("type") == codes.GAME_BULL) &
                           F.col("billt_id").isin(codes.BULL_STAKE, codes.BULL_SETTLEMENT))
    return rows.groupBy(*TENANT, "user_id", "is_real", "biz_id").agg(
        money_sum("bill_money").alias("net_money"), F.max("bill_create_time").alias("bill_create_time"))


def bull_payouts(net: DataFrame) -> DataFrame:
    """Bull money the platform takes in (real losses, house wins) and pays out, per tenant and day."""
    real, net_money = F.col("is_real"), F.col("net_money")
    taken = (real & (net_money < 0)) | (~real & (net_money > 0))
    paid = (real & (net_money > 0)) | (~real & (net_money < 0))
    return _on_packet_day(net).groupBy(*TENANT_DAY).agg(
        _sum_when(taken, F.abs(net_money)).alias("niu_payout_money_in"),
        _sum_when(paid, F.abs(net_money)).alias("niu_payout_money_out"),
    )


# Per tenant and day money of grab rows: (column, row condition, amount), as SQL.
_REAL, _HOUSE = "is_real", "NOT is_real"
_DEATH, _OTHER = "death_flag = 1", "death_flag = 0"
_MINE_PENALTY = f"type = {codes.GAME_MINE} AND billt_id = {codes.MINE_PENALTY}"
_MINE_GRAB = f"type = {codes.GAME_MINE} AND billt_id = {codes.MINE_GRAB}"
GRAB_MONEY_TERMS = [
    ("lei_payout_money_death_in", f"{_MINE_PENALTY} AND {_REAL} AND {_DEATH}", "abs(bill_money)"),
    ("lei_payout_money_other_in", f"{_MINE_PENALTY} AND {_REAL} AND {_OTHER}", "abs(bill_money)"),
    ("lei_payout_money_death_out", f"{_MINE_PENALTY} AND {_HOUSE} AND {_DEATH}", "abs(bill_money)"),
    ("lei_payout_money_other_out", f"{_MINE_PENALTY} AND {_HOUSE} AND {_OTHER}", "abs(bill_money)"),
    ("lei_payout_real_total", f"{_MINE_PENALTY} AND {_REAL}", "abs(bill_money)"),
    ("lei_payout_house_total", f"{_MINE_PENALTY} AND {_HOUSE}", "abs(bill_money)"),
    ("lei_grab_money_death_in", f"{_MINE_GRAB} AND {_HOUSE} AND {_DEATH}", "money"),
    ("lei_grab_money_other_in", f"{_MINE_GRAB} AND {_HOUSE} AND {_OTHER}", "money"),
    ("lei_grab_money_out", f"{_MINE_GRAB} AND {_REAL}", "money"),
    ("jin_grab_money_in", f"type = {codes.GAME_NO_GRAB} AND billt_id = {codes.NO_GRAB_GRAB} AND redb_is_real",
     "money"),
    ("reward_grab_money_in", f"billt_id = {codes.WELFARE_GRAB} AND {_HOUSE}", "money"),
    ("reward_grab_money_out", f"billt_id = {codes.WELFARE_GRAB} AND {_REAL}", "money"),
]
MINE_PAYOUT_COLUMNS = [t[0] for t in GRAB_MONEY_TERMS[:6]]
MINE_GRAB_COLUMNS = [t[0] for t in GRAB_MONEY_TERMS[6:9]]


def grab_money_by_day(grab_rows: DataFrame, terms=GRAB_MONEY_TERMS, where: str | None = None) -> DataFrame:
    """Mine penalties and grabs, no-grab grabs and welfare grabs per tenant and day, in one aggregation."""
    rows = _on_packet_day(grab_rows if where is None else grab_rows.where(where))
    aggs = [F.expr(f"CAST(coalesce(sum(CASE WHEN {cond} THEN {amount} END), 0) AS {MONEY_SUM}) AS {name}")
            for name, cond, amount in terms]
    return rows.groupBy(*TENANT_DAY).agg(*aggs)


def mine_payouts(grab_rows: DataFrame) -> DataFrame:
    """Mine penalties per tenant and day by grabber segment and immunity, plus segment totals."""
    return grab_money_by_day(grab_rows, GRAB_MONEY_TERMS[:6], _MINE_PENALTY)


def mine_grabs(grab_rows: DataFrame) -> DataFrame:
    """Money grabbed from mine packets per tenant and day, by grabber segment and immunity."""
    return grab_money_by_day(grab_rows, GRAB_MONEY_TERMS[6:9], _MINE_GRAB)


def nograb_payouts(packet_rows: DataFrame) -> DataFrame:
    """No-grab payouts to real senders per tenant and day of the payout entry itself."""
    rows = packet_rows.where((F.col("type") == codes.GAME_NO_GRAB) & (F.col("billt_id") == codes.NO_GRAB_PAYOUT)
                             & F.col("is_real"))
    return rows.withColumn("create_date", F.to_date("bill_create_time")).groupBy(*TENANT_DAY).agg(
        money_sum("bill_money").alias("jin_payout_money_out"))


def nograb_grabs(grab_rows: DataFrame) -> DataFrame:
    """Money grabbed from real senders' no-grab packets per tenant and day."""
    term = GRAB_MONEY_TERMS[9]
    return grab_money_by_day(grab_rows, [term], term[1])


def welfare_grabs(grab_rows: DataFrame) -> DataFrame:
    """Welfare-packet money grabbed per tenant and day: house grabbers in, real grabbers out."""
    return grab_money_by_day(grab_rows, GRAB_MONEY_TERMS[10:], f"billt_id = {codes.WELFARE_GRAB}")


GAME_METRICS = [("send_money", MONEY_SUM), ("grab_money", MONEY_SUM), ("send_count_user", "bigint"),
                ("grab_count_user", "bigint"), ("send_count", "bigint"), ("grab_count", "bigint"),
                ("game_count_user", "bigint")]


def game_stats(grab_rows: DataFrame, pairs=codes.GAME_VOLUME_PAIRS) -> DataFrame:
    """Cross-segment game volume per tenant, day, game and segment from both roles.

    Each row counts once for its sender (in the sender's segment) and once
    for its grabber (in the grabber's).  Every role contributes two tagged
    items: its user (``u``) and its packet (``p``, sender) or grab (``g``,
    grabber), the latter carrying the grab money.  One aggregation makes the
    items distinct per group, a second counts them: two hash aggregations with
    map-side steps and no per-distinct row copies.
    """
    cond = " OR ".join(f"(type = {game} AND billt_id = {billt})" for game, billt in pairs)
    rows = _on_packet_day(grab_rows.where(cond))
    real, house = codes.SEGMENT_REAL, codes.SEGMENT_HOUSE
    items = rows.selectExpr(
        *TENANT_DAY, "type",
        "inline(array("
        f"named_struct('user_flag', CASE WHEN redb_is_real THEN {real} ELSE {house} END, 'tag', 'u', "
        "'item', CAST(redb_user_id AS string), 'send', true, 'amount', CAST(NULL AS decimal(20,2))), "
        f"named_struct('user_flag', CASE WHEN redb_is_real THEN {real} ELSE {house} END, 'tag', 'p', "
        "'item', CAST(redb_id AS string), 'send', true, 'amount', money), "
        f"named_struct('user_flag', CASE WHEN is_real THEN {real} ELSE {house} END, 'tag', 'u', "
        "'item', CAST(user_id AS string), 'send', false, 'amount', CAST(NULL AS decimal(20,2))), "
        f"named_struct('user_flag', CASE WHEN is_real THEN {real} ELSE {house} END, 'tag', 'g', "
        "'item', unique_id, 'send', false, 'amount', money)))")
    keys = TENANT_DAY + ["user_flag", "type"]
    distinct_items = items.groupBy(*keys, "tag", "item").agg(
        F.expr("max(send) AS s"), F.expr("max(NOT send) AS g"), F.expr("sum(amount) AS m"))
    out = distinct_items.groupBy(*keys).agg(*[F.expr(e) for e in (
        f"CAST(coalesce(sum(CASE WHEN tag = 'p' THEN m END), 0) AS {MONEY_SUM}) AS send_money",
        f"CAST(coalesce(sum(CASE WHEN tag = 'g' THEN m END), 0) AS {MONEY_SUM}) AS grab_money",
        "count_if(tag = 'u' AND s) AS send_count_user",
        "count_if(tag = 'u' AND g) AS grab_count_user",
        "count_if(tag = 'p') AS send_count",
        "count_if(tag = 'g') AS grab_count",
        "count_if(tag = 'u') AS game_count_user")])
    return out.select(*TENANT_DAY_SEGMENT, "type", *[c for c, _ in GAME_METRICS])


def game_pivot(stats: DataFrame) -> DataFrame:
    """Game volume per tenant, day and segment with one column set per game (lei, niu, jin)."""
    types = list(codes.GAME_PREFIX)
    wide = (stats.groupBy(*TENANT_DAY_SEGMENT).pivot("type", types)
            .agg(*[F.first(c).alias(c) for c, _ in GAME_METRICS]))
    days = stats.select(*TENANT_DAY).distinct()
    grid = days.withColumn("user_flag", F.explode(F.array(*[F.lit(s) for s in codes.SEGMENTS])))
    joined = grid.join(wide, TENANT_DAY_SEGMENT, "left")
    cols = [f"CAST(coalesce(`{t}_{c}`, 0) AS {typ}) AS {codes.GAME_PREFIX[t]}_{c}"
            for t in types for c, typ in GAME_METRICS]
    return joined.selectExpr(*TENANT_DAY_SEGMENT, *cols)


def mirror_payouts(bull: DataFrame, mine: DataFrame) -> DataFrame:
    # ``mine`` may be any frame with the mine payout totals per tenant and day.
    """Bull and mine payouts spread over the three segments as paid and received money.

    Segment 1 gets (0, 0); segment 2 gets (x, y) and segment 3 (y, x), where
    for bull x, y are money in and out, and for mine the real and house totals.
    """
    zero = zero_money()
    both = bull.join(mine, TENANT_DAY, "full_outer").select(
        *TENANT_DAY,
        *[F.coalesce(F.col(c), zero).alias(c) for c in ("niu_payout_money_in", "niu_payout_money_out",
                                                        "lei_payout_real_total", "lei_payout_house_total")])
    ni, no = F.col("niu_payout_money_in"), F.col("niu_payout_money_out")
    lx, ly = F.col("lei_payout_real_total"), F.col("lei_payout_house_total")

    def row(flag, a, b, c, d):
        return F.struct(F.lit(flag).cast("int").alias("user_flag"), a.alias("niu_payout_money"),
                        b.alias("niu_get_payout_money"), c.alias("lei_payout_money"), d.alias("lei_get_payout_money"))

    return both.select(*TENANT_DAY, F.inline(F.array(
        row(codes.SEGMENT_ALL, zero, zero, zero, zero),
        row(codes.SEGMENT_REAL, ni, no, lx, ly),
        row(codes.SEGMENT_HOUSE, no, ni, ly, lx),
    )))
