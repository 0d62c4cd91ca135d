"""Jobs checked against straightforward Python versions computed on the driver from small tables."""

import bisect
import datetime as dt
import ipaddress
import json

import pytest

from packetlake.jobs import report, streams
from tests.compare import duck


def _hex(ip):
    if ip is None:
        return None
    s = ip.strip(" \t\n\r\x0b\x0c")
    try:
        addr = ipaddress.ip_address(s)
    except ValueError:
        return None
    if isinstance(addr, ipaddress.IPv4Address):
        if s.count(".") != 3 or any(len(p) > 3 for p in s.split(".")):
            return None
        return f"{int(addr):08x}"
    if "." in s or "%" in s:
        return None
    return f"{int(addr):032x}"


def open_sql(name):
    from packetlake.jobs import oracles
    return oracles.oracle_queries()[name]


def _months(a, at):
    if a >= at:
        return 0
    cur, day, k = a, a.day, 0
    while cur < at:
        k += 1
        y, m = divmod(a.month - 1 + k, 12)
        y += a.year
        m += 1
        last = (dt.date(y + (m == 12), m % 12 + 1, 1) - dt.timedelta(days=1)).day
        day = min(day, last)
        cur = a.replace(year=y, month=m, day=day)
    return k


def test_approx_active_users_within_bounds(spark, sf001):
    got = {tuple(r[:4]): r[4] for r in report.approx_daily_active_users(spark, sf001).collect()}
    con = duck(sf001)
    sql = open_sql("daily_activity").split("SELECT app_code, owner_code, create_date, user_flag,")[0]
    exact = con.sql(sql + "SELECT app_code, owner_code, create_date, user_flag, count(DISTINCT user_id) FROM seg GROUP BY ALL"
                    ).fetchall()
    assert len(got) == len(exact)
    for a, o, d, f, n in exact:
        est = got[(a, o, d, f)]
        if n <= 20:
            assert est == n
        else:
            assert abs(est - n) <= 0.05 * n


@pytest.mark.parametrize("name", ["stream_resume", "stream_ingest"])
def test_stream_results_have_one_row_per_key(spark, sf001, name):
    df = getattr(streams, name)(spark, sf001)
    assert df.count() == df.select("unique_id").distinct().count()

