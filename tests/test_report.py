"""The daily report agrees with its parts and keeps its laws."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from packetlake.jobs import report
from packetlake.operators.segments import TENANT_DAY_SEGMENT
from packetlake.plans import daily_report as plan
from packetlake.sources.stored import pick_version

KEYS = TENANT_DAY_SEGMENT


@pytest.fixture(scope="module")
def rows(spark, sf001):
    return {tuple(r[k] for k in KEYS): r for r in report.daily_report(spark, sf001).collect()}


def test_shape(spark, sf001, rows):
    assert len(plan.REPORT_COLUMNS) == 141 and len(set(plan.REPORT_COLUMNS)) == 141
    spine = report.report_spine(spark, sf001).collect()
    assert set(rows) == {tuple(r[k] for k in KEYS) for r in spine}
    assert all(v is not None for r in rows.values() for v in r)


@pytest.mark.parametrize("part, columns", [
    ("cumulative_registrations", ["regi_user_count", "regi_user_count_all"]),
    ("daily_balances", ["user_profit", "initial_balance", "final_balance"]),
    ("daily_withdrawals", ["cash_money", "cash_user_count", "cash_count"]),
    ("daily_activity", ["active_user_count", "reward_user_count", "commision_user_count"]),
    ("recharge_totals", ["recharge_user_count", "recharge_count", "recharge_money"]),
    ("recharge_by_channel", ["recharge_money_1", "recharge_count_2", "recharge_user_count_3"]),
    ("game_pivot", ["lei_send_money", "niu_grab_count", "jin_game_count_user"]),
    ("mirror_payouts", ["niu_payout_money", "lei_get_payout_money"]),
])
def test_report_agrees_with_parts(spark, sf001, rows, part, columns):
    for r in getattr(report, part)(spark, sf001).collect():
        key = tuple(r[k] for k in KEYS)
        if key in rows:
            for c in columns:
                assert rows[key][c] == r[c], (part, key, c)


def test_segment_one_is_real_plus_house(rows):
    additive = ["regi_user_count", "regi_user_count_all", "recharge_user_count", "recharge_count", "recharge_money",
                "cash_money", "cash_count", "active_user_count", "user_profit", "final_balance", "sumall_36",
                "count_id_40", "count_8"]
    for (a, o, d, flag), r in rows.items():
        if flag != 1:
            continue
        for c in additive:
            assert r[c] == rows[(a, o, d, 2)][c] + rows[(a, o, d, 3)][c], (a, o, d, c)


def test_balance_and_recharge_laws(rows):
    for r in rows.values():
        assert r["final_balance"] == r["initial_balance"] + r["user_profit"]
        assert r["first_recharge_count"] + r["renewal_recharge_count"] == r["recharge_count"]
        assert r["recharge_money_1"] + r["recharge_money_2"] + r["recharge_money_3"] == r["recharge_money"]
        flow = (abs(r["sumall_40"]) + abs(r["sumall_36"]) + r["niu_payout_money_in"] + r["lei_payout_money_death_in"]
                + r["lei_payout_money_other_in"] + r["lei_grab_money_death_in"] + r["lei_grab_money_other_in"]
                + r["jin_grab_money_in"] + r["reward_grab_money_in"] + r["reduce_member_money_In"])
        assert flow == r["platform_money_in"]


def test_history_continues_the_running_totals(spark, sf001, rows):
    tables = report._inputs(report.Tables(spark, sf001))
    first = plan.daily_report(tables, "2024-06-01", "2024-06-16")
    second = plan.daily_report(tables, "2024-06-16", "2024-07-01", history=first)
    for r in second.collect():
        full = rows[tuple(r[k] for k in KEYS)]
        for c in ["regi_user_count_all", "final_balance", "initial_balance", "user_profit", "recharge_count",
                  "first_recharge_money", "cash_money", "sumall_8"]:
            assert r[c] == full[c], (c, r["create_date"])


def test_refresh_upserts_recomputed_days(spark, sf001, tmp_path):
    path = str(tmp_path / "st_day")
    once = report.refresh_daily_report(spark, sf001, now="2024-06-20 00:10:00", report_path=path)
    twice = report.refresh_daily_report(spark, sf001, now="2024-06-20 00:10:00", report_path=path)
    assert sorted(once.collect()) == sorted(twice.collect())
    days = {r[0] for r in twice.select(F.col("create_date")).distinct().collect()}
    assert {d.day for d in days} == {19, 20}
    later = report.refresh_daily_report(spark, sf001, now="2024-06-21 00:10:00", report_path=path)
    assert later.select("id").distinct().count() == later.count() > twice.count()
    assert all(isinstance(r["final_balance"], Decimal) for r in later.collect())


@pytest.mark.parametrize("keep_ledger", [False, True])
def test_a_series_of_refreshes_equals_one_full_run(spark, sf0001, tmp_path, keep_ledger):
    """Users, entries and a whole tenant that land days late change every day that they belong to.

    Users keep one version here, since stored days show the flags of their time.
    """
    tables = report.Tables(spark, sf0001)
    late = F.when(F.pmod(F.xxhash64("unique_id"), F.lit(40)) == 0, F.col("create_time") + F.expr("INTERVAL 3 DAYS 5 HOURS")).otherwise(F.col("create_time"))
    tenant = F.when(F.col("owner_code") == "gd02", F.greatest(late, F.lit("2024-06-05 12:00:00").cast("timestamp"))).otherwise(late)
    landed = {name: pick_version(getattr(tables, name), "unique_id", ["landed_at"], latest=False).withColumn("landed_at", tenant) for name in ("members", "ledger", "packets", "grabs")}
    report_path, ledger_path = str(tmp_path / "st_day"), str(tmp_path / "days") if keep_ledger else None
    for now in ("2024-06-03 00:10:00", "2024-06-04 00:10:00", "2024-06-06 00:10:00", "2024-06-09 00:10:00"):
        folder = str(tmp_path / now[:10])
        for name, rows in landed.items():
            rows.where(F.col("landed_at") < F.lit(now).cast("timestamp")).write.parquet(f"{folder}/{name}.parquet")
        series = report.refresh_daily_report(spark, folder, now, report_path, ledger_path)
    days = series.where("create_date >= '2024-06-02'")
    full = report.daily_report(spark, folder, "2024-06-02", "2024-06-10")
    got, want = ({tuple(r[k] for k in KEYS): r.asDict() for r in x.collect()} for x in (days, full))
    assert set(got) == set(want) and len(want) > 100
    wrong = {(k, c): (got[k][c], want[k][c]) for k in want for c in want[k] if got[k][c] != want[k][c]}
    assert not wrong


def test_json_export_round_trips(spark, sf001, rows):
    import json
    docs = report.report_json_export(spark, sf001).collect()
    assert len(docs) == len(rows)
    by_id = {r["id"]: r for r in rows.values()}
    for d in docs:
        doc = json.loads(d["value"])
        r = by_id[d["key"]]
        assert set(doc) == set(plan.REPORT_COLUMNS)
        assert doc["create_date"] == r["create_date"].isoformat() + " 00:00:00"
        for c in ("final_balance", "platform_money_out", "sumall_7"):
            assert Decimal(str(doc[c])) == r[c]
        assert doc["regi_user_count_all"] == r["regi_user_count_all"]
