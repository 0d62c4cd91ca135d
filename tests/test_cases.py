"""Hand-built cases, including odd rows, for the operators' decisions."""

import datetime as dt
import hashlib
from decimal import Decimal

from pyspark.sql import functions as F

from packetlake import schemas
from packetlake.functions import calendar, text
from packetlake.operators import games, ledger, ordinal, recharge, segments
from packetlake.sources import cdc, sinks, stored
from packetlake.sources.tables import as_timestamp

T = dt.datetime
D = Decimal
LEDGER_DDL = schemas.ddl_of(schemas.LEDGER_COLUMNS + schemas.LANDED)
MEMBER_DDL = schemas.ddl_of(schemas.MEMBER_COLUMNS + schemas.LANDED)


def entry(uid, user, billt, money, when, biz=0, intro="", owner="op1", app="rbx", landed=None, id_=None):
    id_ = id_ if id_ is not None else int(uid.split("_")[-1])
    return (uid, app, owner, "sk_bill", id_, user, billt, biz, None, money, None, None, intro, when, landed or when)


def member(user, real=True, owner="op1", app="rbx", created=T(2024, 1, 1), death=0):
    robot = 0 if real else 1
    return (f"{owner}_{user}", app, owner, "sk_user_baseinfo", user, user, f"n{user}", None, None, None, None, None,
            None, 0, 0, robot, death, 0, 0, 0, 0, 0, None, None, created, created, created)


def details_of(spark, entries, members, start=None, end=None):
    led = spark.createDataFrame(entries, LEDGER_DDL)
    mem = spark.createDataFrame(members, MEMBER_DDL)
    kept, rejects = ledger.normalize_withdrawals(stored.read_ledger(led, start, end))
    return ledger.ledger_details(kept, ledger.user_dimension(mem)), rejects


def test_withdrawal_text_is_read_and_unreadable_text_rejected(spark):
    rows = [entry("op1_1", 1, 14, D("0.00"), T(2024, 1, 2), intro="提现成功1,234.50元"),
            entry("op1_2", 1, 11, D("-1234.50"), T(2024, 1, 2)),
            entry("op1_3", 1, 14, D("0.00"), T(2024, 1, 2), intro="n/a"),
            entry("op1_4", 1, 14, D("0.00"), T(2024, 1, 2), intro="")]
    d, rejects = details_of(spark, rows, [member(1)])
    money = {r["unique_id"]: r["money"] for r in d.collect()}
    assert money == {"op1_1": D("-1234.50"), "op1_2": D("0.00"), "op1_4": D("0.00")}
    assert [(r["ref"], r["reason"]) for r in rejects.collect()] == [("op1_3", "bad_withdrawal_text")]
    cash = {r["user_flag"]: r for r in ledger.daily_withdrawals(d).collect()}
    assert cash[1]["cash_money"] == D("1234.50") and cash[1]["cash_count"] == 2 and cash[1]["cash_user_count"] == 1


def test_first_landed_version_wins_and_repeats_count_once(spark):
    rows = [entry("op1_1", 1, 8, D("5.00"), T(2024, 1, 2), landed=T(2024, 1, 3)),
            entry("op1_1", 1, 8, D("9.00"), T(2024, 1, 2), landed=T(2024, 1, 2, 1)),
            entry("op1_1", 1, 8, D("9.00"), T(2024, 1, 2), landed=T(2024, 1, 2, 1)),
            entry("_2", 1, 8, D("1.00"), T(2024, 1, 2), owner=""),
            entry("op1_3", -1, 8, D("1.00"), T(2024, 1, 2))]
    got = stored.read_ledger(spark.createDataFrame(rows, LEDGER_DDL)).collect()
    assert [(r["unique_id"], r["money"]) for r in got] == [("op1_1", D("9.00"))]


def test_recharge_ranks_follow_ids_over_all_history(spark):
    rows = [entry("op1_1", 1, 1, D("10.00"), T(2024, 1, 10)),
            entry("op1_2", 1, 42, D("20.00"), T(2024, 1, 20)),
            entry("op1_3", 1, 2, D("30.00"), T(2024, 1, 19))]
    led = spark.createDataFrame(rows, LEDGER_DDL)
    users = ledger.user_dimension(spark.createDataFrame([member(1)], MEMBER_DDL), recharge.CONTACT_COLUMNS)
    det = recharge.recharge_details(recharge.filter_recharges(stored.read_ledger(led)), users, "2024-02-01")
    ranked = recharge.rank_recharges(det, "2024-01-16", "2024-02-01")
    assert {r["unique_id"]: r["rank"] for r in ranked.collect()} == {"op1_2": 2, "op1_3": 3}
    m = {(r["create_date"], r["user_flag"]): r for r in recharge.recharge_metrics(ranked).collect()}
    day19, day20 = m[(dt.date(2024, 1, 19), 1)], m[(dt.date(2024, 1, 20), 1)]
    assert day20["second_recharge_money"] == D("20.00") and day20["first_recharge_count"] == 0
    assert day19["renewal_recharge_money"] + day20["renewal_recharge_money"] == D("50.00")
    assert day20["recharge_money_2"] == D("20.00") and day19["recharge_money_3"] == D("30.00")


def test_bucketed_ordinal_equals_plain_row_number(spark):
    rows = [(k % 3, i * 7 % 101) for k, i in enumerate(range(300))]
    df = spark.createDataFrame(rows, "g int, v bigint").dropDuplicates(["g", "v"])
    got = ordinal.ordinal_within(df, ["g"], "v", bucket_width=4)
    want = df.selectExpr("g", "v", "row_number() OVER (PARTITION BY g ORDER BY v) AS rank")
    assert sorted(got.collect()) == sorted(want.collect())


def test_balances_keep_the_first_day_and_open_at_zero(spark):
    rows = [entry("op1_1", 1, 8, D("100.00"), T(2024, 1, 2)), entry("op1_2", 1, 36, D("-30.00"), T(2024, 1, 3))]
    d, _ = details_of(spark, rows, [member(1, created=T(2024, 1, 2))])
    mem = spark.createDataFrame([member(1, created=T(2024, 1, 2))], MEMBER_DDL)
    spine = segments.report_spine(segments.tenant_registry(mem), "2024-01-01", "2024-01-04")
    assert spine.count() == 6
    b = {(r["create_date"].day, r["user_flag"]): r for r in
         ledger.running_balances(ledger.daily_user_profit(d), spine).collect()}
    assert (b[(2, 2)]["initial_balance"], b[(2, 2)]["final_balance"]) == (D("0.00"), D("100.00"))
    assert (b[(3, 2)]["initial_balance"], b[(3, 2)]["final_balance"]) == (D("100.00"), D("70.00"))
    assert b[(3, 3)]["final_balance"] == D("0.00")


def test_type_pivot_counts_each_type_itself(spark):
    rows = [entry("op1_1", 1, 40, D("-1.00"), T(2024, 1, 2)), entry("op1_2", 2, 40, D("-2.00"), T(2024, 1, 2)),
            entry("op1_3", 1, 36, D("-3.00"), T(2024, 1, 2)), entry("op1_4", 1, 7, D("5.00"), T(2024, 1, 2)),
            entry("op1_5", 1, 7, D("-2.00"), T(2024, 1, 2))]
    d, _ = details_of(spark, rows, [member(1), member(2)])
    p = {r["user_flag"]: r for r in ledger.ledger_type_pivot(ledger.ledger_by_type(d)).collect()}
    assert p[1]["count_id_40"] == 2 and p[1]["count_id_36"] == 1 and p[1]["sumall_7"] == D("3.00")
    adj = ledger.manual_adjustments(d).collect()[0]
    assert adj["increase_member_money_out"] == D("5.00") and adj["reduce_member_money_In"] == D("2.00")


def _packet(pid, user, typ, when, owner="op1"):
    return (f"{owner}_{pid}", "rbx", owner, "sk_redbonus", pid, user, 1, None, 0, D("100.00"), 3, typ, "", when, when)


def _grab(gid, user, pid, when, owner="op1", money=D("10.00")):
    return (f"{owner}_{gid}", "rbx", owner, "sk_redbonus_grab", gid, user, pid, None, None, money, 1, when, when)


PACKET_DDL = schemas.ddl_of(schemas.PACKET_COLUMNS + schemas.LANDED)
GRAB_DDL = schemas.ddl_of(schemas.GRAB_COLUMNS + schemas.LANDED)


def test_bull_net_is_mirrored_and_tenants_do_not_cross_match(spark):
    t0 = T(2024, 1, 2, 10)
    members = [member(1, real=False), member(2), member(1, real=False, owner="op2"), member(2, owner="op2"),
               member(3), member(4)]
    rows = [entry("op1_1", 1, 25, D("0.00"), t0, biz=1),
            entry("op1_2", 2, 24, D("-50.00"), t0, biz=11), entry("op1_3", 2, 25, D("80.00"), t0, biz=11),
            entry("op2_1", 1, 25, D("0.00"), t0, biz=1, owner="op2"),
            entry("op1_4", 3, 5, D("-10.00"), t0, biz=2), entry("op1_5", 4, 3, D("10.00"), t0, biz=12)]
    d, _ = details_of(spark, rows, members)
    packets = spark.createDataFrame([_packet(1, 1, 2, t0), _packet(1, 1, 2, t0, owner="op2"), _packet(2, 3, 1, t0)],
                                    PACKET_DDL)
    grabs = spark.createDataFrame([_grab(11, 2, 1, t0), _grab(12, 4, 2, t0)], GRAB_DDL)
    prow = games.packet_details(packets, d)
    grow = games.grab_details(prow, grabs, d)
    assert sorted((r["owner_code"], r["billt_id"]) for r in grow.collect()) == [("op1", 24), ("op1", 25)]
    bull = games.bull_payouts(games.bull_net_per_grab(grow)).collect()[0]
    assert (bull["niu_payout_money_in"], bull["niu_payout_money_out"]) == (D("0.00"), D("30.00"))
    mirror = {r["user_flag"]: r for r in games.mirror_payouts(games.bull_payouts(games.bull_net_per_grab(grow)),
                                                               games.mine_payouts(grow)).collect()}
    assert (mirror[2]["niu_payout_money"], mirror[2]["niu_get_payout_money"]) == (D("0.00"), D("30.00"))
    assert (mirror[3]["niu_payout_money"], mirror[3]["niu_get_payout_money"]) == (D("30.00"), D("0.00"))
    assert (mirror[1]["niu_payout_money"], mirror[1]["niu_get_payout_money"]) == (D("0.00"), D("0.00"))


def test_hashes_and_text_cleaning(spark):
    df = spark.createDataFrame([("", "a", 1, " a\tb　c\n", "x1,234.50y")], "app_code string, owner_code string, "
                               "user_id bigint, nick string, intro string")
    r = text.with_surrogate_key(df).select("tenant_id", "key_id", text.strip_whitespace(F.col("nick")).alias("n"),
                                           text.extract_first_number(F.col("intro")).alias("d")).collect()[0]
    assert r["tenant_id"] == "cc175b9c0f1b6a831c399e269772661"
    assert r["key_id"] == hashlib.md5(b"a1").hexdigest()
    assert r["n"] == "ab　c" and r["d"] == "1234"


def test_time_text_and_calendar_rules(spark):
    df = spark.createDataFrame([("0000-00-00 00:00:00",), ("2024-01-01 10:00:00.0",), ("20240101",)], "t string")
    got = [r[0] for r in df.select(calendar.parse_time_text(F.col("t"))).collect()]
    assert got == [None, T(2024, 1, 1, 10), None]
    days = spark.createDataFrame([(T(2020, 12, 28),), (T(2021, 1, 4),), (T(2018, 11, 7, 8, 30),)], "t timestamp")
    w = days.select(calendar.week_of_year(F.col("t")).alias("w"), calendar.week_start(F.col("t")).alias("ws"),
                    calendar.week_end(F.col("t")).alias("we"), calendar.month_end(F.col("t")).alias("me")).collect()
    assert [r["w"] for r in w[:2]] == [1, 2]
    assert (w[2]["ws"], w[2]["we"], w[2]["me"]) == (T(2018, 11, 4, 8, 30), T(2018, 11, 10, 8, 30), T(2018, 11, 30, 8, 30))
    months = spark.createDataFrame([(T(2014, 2, 28), T(2014, 5, d)) for d in (27, 28, 29)], "a timestamp, b timestamp")
    assert [r[0] for r in months.select(calendar.months_elapsed(F.col("a"), F.col("b"))).collect()] == [3, 3, 4]
    age = spark.createDataFrame([(T(2000, 1, 20),)], "b timestamp").select(
        *calendar.age_parts(F.col("b"), F.to_date(F.lit("2024-03-10")))).collect()[0]
    assert tuple(age) == (24, 1, 19)
    el = spark.createDataFrame([(T(2024, 1, 1, 1), T(2024, 1, 1, 13))], "a timestamp, b timestamp").select(
        calendar.elapsed_seconds(F.col("a"), F.col("b"))).collect()[0][0]
    assert el == 43200


def test_cdc_rows_keep_double_pipes_and_updates_win(spark, tmp_path):
    # Made-up binlog envelopes for this test: insert, update and delete of one ledger id.
    ins = ('{"database":"op1","table":"sk_bill","type":"INSERT","id":1,"es":1000,"isDdl":false,'
           '"data":[{"id":"5","user_id":"1","billt_id":"7","money":"1.00","intro":"a||b","create_time":"2024-01-01 00:00:00"}]}')
    upd = ins.replace('"INSERT"', '"UPDATE"').replace('"es":1000', '"es":2000').replace('"1.00"', '"2.00"')
    dele = ins.replace('"INSERT"', '"DELETE"').replace('"es":1000', '"es":3000').replace('"1.00"', '"0.00"')
    msgs = spark.createDataFrame([("b", 0, i, T(2024, 1, 1), None, v) for i, v in enumerate([ins, upd, dele, "{oops"])],
                                 schemas.ddl_of(schemas.MESSAGE_COLUMNS))
    rows = cdc.stamp_lineage(cdc.cdc_flatten(cdc.cdc_filter(msgs)))
    table = sinks.KeyedTable(str(tmp_path / "ledger"), "unique_id", ["es", "envelope_id", "pos"])
    table.write_batch(rows, 0)
    table.write_batch(rows, 0)
    final = table.read(spark).collect()
    assert len(final) == 1 and final[0]["money"] == D("2.00") and final[0]["intro"] == "a||b"
    assert final[0]["unique_id"] == "op1_5"
    assert cdc.envelope_rejects(msgs).count() == 1


def test_spine_is_empty_for_an_empty_range(spark):
    mem = spark.createDataFrame([member(1, created=T(2024, 1, 2))], MEMBER_DDL)
    assert segments.report_spine(segments.tenant_registry(mem), "2024-01-05", "2024-01-05").count() == 0
    assert segments.report_spine(segments.tenant_registry(mem), "2023-12-01", "2024-01-02").count() == 0


def test_time_bounds_accept_text_and_dates(spark):
    df = spark.createDataFrame([(T(2024, 1, 1, 23, 59, 59),)], "t timestamp")
    assert df.where(F.col("t") < as_timestamp("2024-01-02")).count() == 1


def test_text_after_a_json_object_is_rejected(spark):
    """Made-up message values: only one object with nothing after it counts."""
    from packetlake.sources.messages import is_json_object
    good = ['{"a": 1}', ' {"a": {"b": [1, "]}"]}} ', "{}"]
    bad = ['{"a": 1} junk', '{"a": 1}{"b": 2}', '{"a": 1}, {"b": 2}', '{"a": 1}]', '{"a": 1}}', '{"a": 1}] []', "[1]", "", None, "x", '{"a"']
    rows = spark.createDataFrame([(v,) for v in good + bad], "value string")
    assert [r[0] for r in rows.select(is_json_object(rows.value)).collect()] == [True] * len(good) + [False] * len(bad)


def test_small_user_counts_are_exact(spark):
    from pyspark.sql import functions as F
    users = spark.range(20_000 * 20).select((F.col("id") % 20_000).alias("g"), F.xxhash64("id").alias("user_id"))
    counts = users.groupBy("g").agg(F.hll_sketch_estimate(F.hll_sketch_agg("user_id", 14)).alias("n"))
    assert counts.where("n != 20").count() == 0


def test_short_slices_hold_every_row_of_their_overlap(spark):
    from pyspark.sql import functions as F
    from packetlake.sources import extract
    feed = spark.sql("SELECT 'a' app_code, 'o' owner_code, 'sk_bill' event_code, 'd' data_source, timestamp'2024-06-01 00:00:00' last_etime")
    rows = spark.range(-400, 1300, 7).select(F.lit("a").alias("app_code"), F.lit("o").alias("owner_code"),
                                             F.timestamp_seconds(F.unix_seconds(F.lit("2024-06-01").cast("timestamp")) + F.col("id")).alias("create_time"))
    for step in (100, 300, 3600):
        slices = extract.incremental_slices(feed, "2024-06-01 00:20:00", step)
        counted = extract.count_slices(slices, extract.rows_in_slices(rows, slices, step, ["app_code", "owner_code"]), ["app_code", "owner_code"])
        times = [r[0] for r in rows.select("create_time").collect()]
        assert all(r.data_count == sum(r.condition_stime <= t < r.condition_etime for t in times) for r in counted.collect())


def test_retries_load_every_event_code(spark, sf001):
    from packetlake.jobs.extraction import retry_failed_windows_reload
    found = retry_failed_windows_reload(spark, sf001).collect()
    assert all(r.status == 1 and r.data_count is not None and r.retry > 0 for r in found)
    assert len({r.event_code for r in found if r.data_count}) > 1
