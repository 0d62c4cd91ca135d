"""Repaired reports: balances follow each other, and a second repair changes nothing."""

from packetlake.jobs import report


def test_repairing_again_changes_no_figure(spark, sf001, tmp_path):
    path = str(tmp_path / "report")
    first = report.repair_stored_report(spark, sf001, path=path).drop("recomputed").collect()
    again = report.repair_stored_report(spark, sf001, path=path).drop("recomputed").collect()
    assert sorted(first) == sorted(again)
    series = {}
    for r in sorted(first):
        series.setdefault((r.app_code, r.owner_code, r.user_flag), []).append(r)
    assert all(a.final_balance == b.initial_balance for days in series.values() for a, b in zip(days, days[1:]))
